"""Tests that winnowing finds exactly the same matches as a brute-force n-gram search."""

import random

import pytest

from roadtally.llm.decontamination import find_contamination
from tests.building import make_df
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    TABLE_SCHEMAS,
    make_texts_df,
    with_conflicting_columns,
    generate_words,
)


def brute_force_hits(doc, items, width):
    hit_positions, matched_item_ids = set(), set()
    for item_id, item in enumerate(items):
        size = min(width, len(item))
        ngrams = {
            tuple(item[start : start + size]) for start in range(len(item) - size + 1)
        } - {()}
        for start in range(len(doc)):
            if tuple(doc[start : start + size]) in ngrams:
                hit_positions.update(range(start, start + size))
                matched_item_ids.add(item_id)
    return len(doc), len(hit_positions), sorted(hit_positions), sorted(matched_item_ids)


@pytest.mark.usefixtures("many_partitions", "tiny_batches")
@pytest.mark.parametrize(
    ("alphabet", "width", "filter_bits"), [("ab", 10, 26), ("abcde", 4, 6)]
)
def test_hits_match_brute_force_regardless_of_filter_size(
    spark, alphabet, width, filter_bits
):
    rng = random.Random(width)
    items = [
        rng.choices(alphabet, k=rng.randint(width - 2, 2 * width)) for _ in range(12)
    ] + [[], ["z"], ["a"] * 30]
    docs = [rng.choices(alphabet, k=rng.randrange(50)) for _ in range(80)]
    docs += [*items, ["a"] * 90, ["z", "z", "b", "z"]]
    benchmark = with_conflicting_columns(
        make_df(spark, enumerate(map(" ".join, items)), TABLE_SCHEMAS["benchmark"])
    )
    texts = make_texts_df(spark, enumerate(map(" ".join, docs)))
    rows = (
        find_contamination(
            texts, benchmark, window_words=width, filter_bits=filter_bits
        )
        .sort("doc_id")
        .collect()
    )
    actual = [
        (
            row.n_words,
            row.n_hit,
            [pos for span in row.spans for pos in range(*span)],
            row.item_ids,
        )
        for row in rows
    ]
    assert actual == [brute_force_hits(doc, items, width) for doc in docs]


def test_matches_only_full_ngrams_ignoring_case_and_punctuation(spark):
    item = generate_words(random.Random(2), 60)
    docs = [
        (size, f"before {', '.join(item[start : start + size]).upper()}-after")
        for size in (12, 13)
        for start in range(48)
    ]
    result_df = find_contamination(
        make_texts_df(spark, docs),
        make_df(spark, [(1, " ".join(item))], TABLE_SCHEMAS["benchmark"]),
    )
    assert_rows_equal(
        result_df.groupBy("doc_id", "n_hit").count(), [(12, 0, 48), (13, 13, 48)]
    )


def test_shared_prompt_reports_each_matching_item_once(spark):
    rng = random.Random(3)
    prompts = [generate_words(rng, 20), generate_words(rng, 20)]
    items = [
        " ".join(
            [*prompts[item_id % 2], f"question{item_id}", *generate_words(rng, 15)]
        )
        for item_id in range(400)
    ]
    docs = make_texts_df(
        spark, enumerate([items[0], f"{items[1]} {items[2]}", "clean"])
    )
    rows = (
        find_contamination(
            docs, make_df(spark, enumerate(items), TABLE_SCHEMAS["benchmark"])
        )
        .sort("doc_id")
        .collect()
    )
    assert [row.item_ids for row in rows] == [[*range(0, 400, 2)], [*range(400)], []]


def test_handles_null_and_duplicate_ids_and_empty_benchmark(spark):
    docs = make_texts_df(spark, [(None, "p q"), (1, "p q r s"), (1, None)])
    benchmark = make_df(
        spark,
        [(None, "p q"), ("twice", "r"), ("twice", "s"), ("blank", None)],
        "item_id STRING, text STRING",
    )
    result_df = find_contamination(docs, benchmark).selectExpr(
        "doc_id", "n_hit", "size(spans)", "array_join(item_ids, ',')"
    )
    assert_rows_equal(result_df, [(None, 2, 1, ""), (1, 4, 1, "twice"), (1, 0, 0, "")])
    assert_rows_equal(
        find_contamination(docs, benchmark.limit(0)).select("n_words", "n_hit"),
        [(2, 0), (4, 0), (0, 0)],
    )
