"""Tests for token records: parity with the tokenizer, lossless round trips and binary layout."""

import os
import random
import struct
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from roadtally.llm import jobs, token_records
from roadtally.llm.crc32c import crc32c
from roadtally.llm.encoding import Encoder
from tests.comparing import assert_rows_equal, collect_rows, run_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, make_texts_df


@pytest.fixture(scope="module")
def tokenizer_file():
    return str(Path(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_NAME))


def pack_token_ids(tokenizer_file, texts, end_id):
    encodings = Tokenizer.from_file(tokenizer_file).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [
        np.array([*encoding.ids, end_id], "<u4").tobytes() for encoding in encodings
    ]


def crc32c_bit_by_bit(message):
    crc = 0xFFFFFFFF
    for byte in message:
        crc ^= byte
        for _ in range(8):
            crc = (crc >> 1) ^ (0x82F63B78 * (crc & 1))
    return crc ^ 0xFFFFFFFF


def test_crc32c_matches_standard_check_value_and_bitwise_reference():
    rng = random.Random(1)
    messages = [
        rng.randbytes(length)
        for length in (*range(70), 1019, 1020, 1021, 16_380, 40_000)
    ] + [bytes(64)]
    assert crc32c([b"123456789"]).tolist() == [0xE3069283]
    assert crc32c(messages).tolist() == list(map(crc32c_bit_by_bit, messages))
    assert crc32c([]).tolist() == []


def test_frame_has_length_and_masked_checksums_and_detects_bit_flips():
    def pack_masked_crc(message):
        checksum = crc32c_bit_by_bit(message)
        return struct.pack(
            "<I", ((checksum >> 15 | checksum << 17) + 0xA282EAD8) % 2**32
        )

    (record,), length = token_records.frame_records([b"payload"]), struct.pack("<Q", 7)
    assert record == length + pack_masked_crc(length) + b"payload" + pack_masked_crc(
        b"payload"
    )
    for offset in range(len(record)):
        with pytest.raises(token_records.CorruptRecord):
            token_records.unframe_records(
                [record[:offset] + bytes([record[offset] ^ 4]) + record[offset + 1 :]]
            )


@pytest.mark.parametrize("name", [jobs.TOKENIZER_NAME, "word_bpe_49k.json"])
@pytest.mark.parametrize("remembered_bytes", [0, 300, 1 << 20])
def test_per_word_encoding_matches_full_text_tokenization(name, remembered_bytes):
    rng = random.Random(5)
    path = Path(os.environ["TOKENIZER_DIR"], name)
    parts = [
        *"     \n\t.,'<1é中\u00a0\u2003\u0085\u3000\x1c\x00\U0001f6a6",
        "the",
        "s",
        "ll",
        "ing",
        "<|endoftext|>",
    ]
    encoder = Encoder(path.read_text(encoding="utf-8"), remembered_bytes)
    tokenizer = Tokenizer.from_file(str(path))
    batches = [
        ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(500)]
        for _ in range(6)
    ]
    for texts in ([""], *batches, batches[0], ["", ""]):
        actual = [
            ids.tolist() for ids in encoder.encode([text.encode() for text in texts])
        ]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]


@pytest.mark.usefixtures("tiny_batches")
@pytest.mark.parametrize("end_id", [0, 2**16])
def test_records_round_trip_in_id_order_and_in_seeded_shuffle_order(
    spark, tokenizer_file, out_dir, end_id
):
    rng = random.Random(3)
    rows = [
        (None, "no id"),
        *enumerate([*EDGE_CASE_TEXTS, *(prose(rng, 4) for _ in range(60))], -3),
        *[(99, "again")] * 9,
    ]
    manifest_df = token_records.write_token_records(
        make_texts_df(spark, rows),
        out_dir,
        tokenizer_file,
        end_id=end_id,
        shard_bytes=2000,
    )
    sequences = pack_token_ids(tokenizer_file, [text for _, text in rows], end_id)
    starts = accumulate((len(ids) // 4 for ids in sequences), initial=0)
    expected = [
        (doc_id, ids, start)
        for (doc_id, _), ids, start in zip(rows, sequences, starts, strict=False)
    ]
    assert manifest_df.count() > 5
    assert_rows_equal(token_records.read_token_records(spark, out_dir), expected)

    shuffled_rows, same_seed_rows, other_seed_rows = (
        collect_rows(token_records.read_shuffled(spark, out_dir, seed))
        for seed in (1, 1, 2)
    )
    assert shuffled_rows == same_seed_rows != other_seed_rows
    assert (
        sorted(shuffled_rows, key=repr)
        == sorted(other_seed_rows, key=repr)
        == sorted((row[:2] for row in expected), key=repr)
    )


@pytest.mark.parametrize("suffix", ["records", "index"])
def test_truncated_file_raises_corrupt_record(spark, tokenizer_file, out_dir, suffix):
    manifest_df = token_records.write_token_records(
        make_texts_df(spark, [(1, "a"), (2, "b")]), out_dir, tokenizer_file, end_id=0
    )
    path = Path(out_dir, f"{manifest_df.first().shard}.{suffix}")
    path.write_bytes(path.read_bytes()[:-16])
    with pytest.raises(Exception, match="CorruptRecord"):
        token_records.read_token_records(spark, out_dir).collect()


def test_job_output_matches_tokenizer_on_sample(spark, sample_dir, tokenizer_file):
    doc_ids, texts = zip(
        *collect_rows(
            run_sql("SELECT doc_id, text FROM documents ORDER BY doc_id", sample_dir)
        ),
        strict=True,
    )
    sequences = pack_token_ids(tokenizer_file, texts, 0)
    lengths = [len(ids) // 4 for ids in sequences]
    expected = zip(
        doc_ids,
        accumulate(lengths, initial=0),
        lengths,
        map(zlib.crc32, sequences),
        strict=False,
    )
    assert_rows_equal(jobs.token_files(spark, sample_dir), expected)
