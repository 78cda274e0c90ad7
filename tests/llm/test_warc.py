"""Tests for WARC archives: lossless round trips and binary layout."""

import random
import struct
from pathlib import Path

import pytest
import zstandard

from roadtally.llm import warc
from tests.building import at, make_df
from tests.comparing import assert_rows_equal
from tests.llm.corpus import TABLE_SCHEMAS, prose, with_conflicting_columns


@pytest.fixture(scope="module")
def pages():
    rng = random.Random(6)
    template = f"<html><nav>{prose(rng, 20)}</nav><p>{{}}</p><footer>{prose(rng, 10)}</footer></html>"
    return [
        (page_id, f"https://site.example/{page_id}", template.format(prose(rng, 3)))
        for page_id in range(300)
    ]


def write(spark, rows, output_dir, **options):
    return warc.write_archives(
        with_conflicting_columns(make_df(spark, rows, TABLE_SCHEMAS["pages"])).coalesce(
            2
        ),
        output_dir,
        **options,
    )


def test_pages_round_trip_across_multiple_files(spark, pages, tmp_path, tiny_batches):
    output_dir = str(tmp_path / "with space")
    index = write(spark, pages, output_dir, file_bytes=100_000)
    assert index.select("file").distinct().count() > 4
    assert_rows_equal(
        warc.read_archives(spark, output_dir).selectExpr(
            "page_id", "url", "string(payload)"
        ),
        pages,
    )


def test_file_starts_with_dictionary_and_has_one_frame_per_record(
    spark, pages, out_dir
):
    index = write(spark, pages, out_dir, captured_at=at("07:05:09")).collect()
    for entry in index[::50]:
        data = Path(out_dir, entry.file).read_bytes()
        magic, length = struct.unpack_from("<II", data)
        dictionary = zstandard.ZstdCompressionDict(data[8 : 8 + length])
        compressed = data[entry.offset : entry.offset + entry.length]
        record = zstandard.ZstdDecompressor(dictionary).decompress(
            compressed, allow_extra_data=False
        )
        header, block = record.split(b"\r\n\r\n", 1)
        assert magic == 0x184D2A5D
        assert (
            zstandard.get_frame_parameters(compressed).dict_id
            == dictionary.dict_id()
            != 0
        )
        assert header.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
        assert b"WARC-Date: 2025-04-02T07:05:09Z" in header
        assert header.endswith(b"Content-Length: %d" % (len(block) - 4))
        assert block.endswith(f"\r\n\r\n{pages[entry.page_id][2]}\r\n\r\n".encode())
        assert 3 * len(compressed) < len(zstandard.compress(record))
        with open(Path(out_dir, entry.file), "rb") as archive:
            assert warc.fetch_record(archive, entry.offset, entry.length) == record


def test_deduplicates_large_payloads_and_keeps_headers_valid_for_edge_cases(
    spark, out_dir, many_partitions
):
    large = "é" * 500
    small = "x" * 999
    forged_header = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    rows = [
        (1, "a", large),
        (1, "a", large),
        (3, "c", large),
        (None, "d", large),
        (4, None, small),
        (5, "", small),
    ]
    write(
        spark, [*rows, (6, "u\r\nWARC-Type: é", forged_header), (7, "g", None)], out_dir
    )
    records = warc.read_archives(spark, out_dir).collect()
    page_id_by_record_id = {record.record_id: record.page_id for record in records}
    actual = [
        (
            row.page_id,
            row.url,
            row.payload,
            page_id_by_record_id.get(row.refers_to_record),
        )
        for row in records
    ]
    assert sorted(actual, key=repr) == [
        *[(1, "a", None, 3)] * 2,
        (3, "c", large.encode(), None),
        (4, "about:blank", small.encode(), None),
        (5, "about:blank", small.encode(), None),
        (6, "u%0D%0AWARC-Type:%20%C3%A9", forged_header.encode(), None),
        (7, "g", b"", None),
        (None, "d", large.encode(), None),
    ]


def test_ignores_orphan_files_detects_corruption_and_rejects_overwrite(
    spark, pages, out_dir
):
    entry = write(spark, pages, out_dir).first()
    data = bytearray(Path(out_dir, entry.file).read_bytes())
    Path(out_dir, "shard-00000000-00000-lost.warc.zst").write_bytes(data[:-9])
    assert warc.read_archives(spark, out_dir).count() == len(pages)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write(spark, pages, out_dir)
    # Simulate corruption by flipping a bit in one record.
    data[entry.offset + entry.length - 1] ^= 1
    Path(out_dir, entry.file).write_bytes(data)
    with pytest.raises(Exception, match="checksum"):
        warc.read_archives(spark, out_dir).collect()
