"""Tests for substring deduplication against a brute-force lookup of all word windows."""

import random
from itertools import groupby

import pyarrow as pa
import pytest

from roadtally.llm import substring_dedup
from roadtally.llm.substring_dedup import remove_repeated_passages
from tests.comparing import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, make_texts_df


def brute_force_substring_dedup(texts, width):
    seen = set()
    for text in texts:
        words = (text or "").encode().split()
        windows = [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
        removed = {
            i + offset
            for i, window in enumerate(windows)
            if window in seen
            for offset in range(width)
        }
        seen.update(windows)
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(words)), removed.__contains__)
            if is_removed
        ]
        remaining_words = [word for i, word in enumerate(words) if i not in removed]
        yield remaining_words, len(words), len(removed), [
            (run[0], run[-1] + 1) for run in runs
        ]


@pytest.mark.usefixtures("many_partitions", "tiny_batches")
@pytest.mark.parametrize(("width", "fan_out"), [(1, 8192), (6, 6)])
def test_removed_spans_match_brute_force(spark, width, fan_out):
    rng = random.Random(width)
    texts = [
        "".join(
            rng.choice("abcA") + rng.choice(" \n\t") for _ in range(rng.randrange(60))
        )
        for _ in range(80)
    ]
    texts += EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    docs_df = make_texts_df(spark, enumerate(texts, -40))
    deduplicated_df = remove_repeated_passages(
        docs_df, window_words=width, bucket_bytes=50, fan_out=fan_out
    )
    actual = [
        (row.text.encode().split(), row.n_words, row.n_removed, row.spans)
        for row in deduplicated_df.sort("doc_id").collect()
    ]
    assert actual == list(brute_force_substring_dedup(texts, width))


@pytest.mark.usefixtures("many_partitions", "tiny_batches")
@pytest.mark.parametrize(
    ("n_texts", "repeats", "fan_out"), [(90, 300, 8192), (1500, 3, 8)]
)
def test_window_repeated_in_all_texts_does_not_skew_buckets(
    spark, monkeypatch, n_texts, repeats, fan_out
):
    original_repeated_windows = substring_dedup._repeated_windows
    n_windows = n_texts * (repeats - 2)

    def repeated_windows_with_size_limit(bucket, routes):
        if (
            sum(
                int.from_bytes(pack[:4], "little")
                for pack in bucket["pack"].to_pylist()
            )
            > n_windows / 6
        ):
            raise MemoryError("a bucket holds too many of the windows")
        return original_repeated_windows(bucket, routes)

    monkeypatch.setattr(
        substring_dedup, "_repeated_windows", repeated_windows_with_size_limit
    )
    docs_df = make_texts_df(spark, enumerate(["la " * repeats] * n_texts))
    deduplicated_df = remove_repeated_passages(
        docs_df, window_words=3, bucket_bytes=n_texts * repeats // 20, fan_out=fan_out
    )
    assert_rows_equal(
        deduplicated_df.groupBy("n_removed").count(), [(0, 1), (repeats, n_texts - 1)]
    )


def test_repeated_windows_output_is_independent_of_input_order():
    router = substring_dedup._BucketRouter(buckets=4, fan_out=2)
    batches = [
        pa.record_batch({"doc_id": [doc_id], "text": [b"a b c a b d"]})
        for doc_id in range(9)
    ]
    packed_batches = list(substring_dedup._hash_and_bucket_windows(2, router, batches))
    outputs = [
        substring_dedup._repeated_windows(pa.Table.from_batches(ordering), router)
        for ordering in (packed_batches, packed_batches[::-1])
    ]
    assert len(outputs[0]) > 0 and outputs[0].equals(outputs[1])


def test_preserves_remaining_whitespace_and_ignores_matches_from_null_or_same_id(spark):
    rows = [
        (None, "p q"),
        (7, "x y x y"),
        (7, "x y x y"),
        (2**62, "p q\n\nx  y\tand\tmore"),
        (None, "x y"),
    ]
    deduplicated_df = remove_repeated_passages(
        make_texts_df(spark, rows), window_words=2
    )
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [*rows[:3], (2**62, "p q\n\nand\tmore"), rows[4]],
    )
