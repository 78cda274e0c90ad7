"""Read and write Zstandard WARC 1.1 archives: a dictionary in a leading skippable frame, then one frame per record.

Per-record frames allow random access by offset, and the dictionary compensates for their lower compression ratio.
"""

import hashlib
import io
import struct
import uuid
from base64 import b32encode
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from roadtally.functions.clock import to_utc
from roadtally.llm.batches import rebatch_by_size
from roadtally.llm.frames import materialise, limit_text_batch_size
from roadtally.llm.shards import ShardFolder, split_into_shards, shard_name
from roadtally.llm.words import utf8_bytes
from roadtally.sources.files import write_parquet

# Defined by the spec: the dictionary frame's magic number and the revisit profile for identical payloads.
_DICTIONARY_MAGIC = 0x184D2A5D
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_URI_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="
_BATCH_BYTES = 4 << 20
# Larger records are excluded from dictionary training because they compress well on their own.
_MAX_SAMPLE_BYTES = 32 << 10

_INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "record_type": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    path: str,
    *,
    captured_at: datetime | None = None,
    revisit_bytes: int = 1000,
    sample_records: int = 1000,
    dictionary_bytes: int = 110 << 10,
    level: int = 3,
    file_bytes: int = 4 << 30,
) -> DataFrame:
    """Archive every row (page_id, url, html) in a new folder and return the index of files, offsets and lengths.

    Identical html payloads of at least `revisit_bytes` are deduplicated: the page with the largest page_id is
    stored in full and the others become revisit records. The compression dictionary is trained on at most
    `sample_records` records, and is omitted if there are too few to train on. Each file holds about
    `file_bytes` of html.

    Null html becomes an empty payload, a null url becomes `about:blank`, and invalid URI characters are
    percent-encoded. Duplicate rows each get a record. A row without a page_id is always a response record.
    Other columns are ignored, and empty input produces an empty index and no archives.
    """
    spark = pages.sparkSession
    encoded_pages = pages.select(
        F.col("page_id").cast("long"), utf8_bytes("url"), utf8_bytes("html")
    )
    with_originals = _with_revisit_targets(encoded_pages, revisit_bytes)
    crawl = _CrawlContext(
        uuid.uuid4(), f"{to_utc(captured_at or datetime.now(UTC)):%Y-%m-%dT%H:%M:%SZ}"
    )
    with limit_text_batch_size(spark):
        dictionary = _train_dictionary(
            encoded_pages, crawl, sample_records, dictionary_bytes, level
        )
        write_partition = partial(
            _write_files,
            ShardFolder.at(spark, path),
            crawl,
            dictionary,
            level,
            file_bytes,
        )
        write_parquet(
            with_originals.mapInArrow(
                write_partition, from_arrow_schema(_INDEX_SCHEMA)
            ),
            f"{path}/index",
        )
    return read_index(spark, path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the index that maps each page to its record's archive file, offset and length."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(f"{path}/index")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the response and revisit records of all archives in a folder's index, streaming file by file.

    A revisit has a null payload and references the record that holds it. Frame checksums detect corruption.
    """
    files = read_index(spark, path).select("file").distinct()
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    read_partition = partial(_read_files, ShardFolder.at(spark, path))
    return files.repartition(num_partitions).mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def fetch_record(archive: BinaryIO, offset: int, length: int) -> bytes:
    """Read and decompress one record from an open archive, given its offset and length from the index."""
    decompressor = _create_decompressor(archive)
    archive.seek(offset)
    return decompressor.decompress(archive.read(length))


@dataclass(frozen=True)
class _CrawlContext:
    """Metadata shared by one run's records. IDs derive from the page, so revisits reference originals without a lookup."""

    namespace: uuid.UUID
    date: str

    def page(
        self,
        page_id: int | None,
        url: bytes,
        html: bytes,
        original_id: int | None = None,
        original_url: bytes = b"",
    ) -> bytes:
        digest = b32encode(hashlib.sha1(html).digest()).decode()
        headers = {
            "WARC-Type": _record_type(original_id),
            "WARC-Record-ID": self._id(f"{page_id} {url!r} {digest}"),
            "WARC-Date": self.date,
            "WARC-Target-URI": _to_target_uri(url),
            "WARC-Page-ID": page_id,
            "WARC-Payload-Digest": f"sha1:{digest}",
            "Content-Type": "application/http; msgtype=response",
        }
        http_header = (
            b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
            % len(html)
        )
        if original_id is None:
            return _serialise_record(headers, http_header + html)
        revisit_headers = {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": self._id(f"{original_id} {original_url!r} {digest}"),
            "WARC-Refers-To-Target-URI": _to_target_uri(original_url),
            "WARC-Refers-To-Date": self.date,
        }
        return _serialise_record(headers | revisit_headers, http_header)

    def info(self, filename: str) -> bytes:
        headers = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": self._id(filename),
            "WARC-Date": self.date,
            "WARC-Filename": filename,
            "Content-Type": "application/warc-fields",
        }
        return _serialise_record(
            headers, b"software: roadtally\r\nformat: WARC File Format 1.1\r\n"
        )

    def _id(self, name: str) -> str:
        return f"<{uuid.uuid5(self.namespace, name).urn}>"


def _serialise_record(headers: Mapping[str, object], block: bytes) -> bytes:
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"WARC/1.1\r\n%bContent-Length: %d\r\n\r\n%b\r\n\r\n" % (
        header_text.encode(),
        len(block),
        block,
    )


def _record_type(original_id: int | None) -> str:
    return "response" if original_id is None else "revisit"


def _to_target_uri(url: bytes) -> str:
    return quote(url, safe=_URI_SAFE_CHARS) if url else "about:blank"


def _with_revisit_targets(pages: DataFrame, revisit_bytes: int) -> DataFrame:
    """Add the page_id and url of the original page for each revisit. Only duplicated payloads are joined."""
    is_candidate = (F.octet_length("html") >= revisit_bytes) & F.col(
        "page_id"
    ).isNotNull()
    # Give rows that cannot be revisits evenly distributed, non-matching join keys to avoid skew.
    fallback_key = F.xxhash64("page_id", "url").cast("string").cast("binary")
    join_key = F.when(is_candidate, F.unhex(F.sha2("html", 256))).otherwise(
        fallback_key
    )
    originals = materialise(
        pages.where(is_candidate)
        .groupBy(join_key.alias("key"))
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .where(F.col("copies") > 1)
    )
    original_id = F.nullif(F.col("original.page_id"), F.col("page_id"))
    return (
        pages.withColumn("key", join_key)
        .join(originals, "key", "left")
        .select(
            "page_id",
            "url",
            "html",
            original_id.alias("original_id"),
            F.col("original.url").alias("original_url"),
        )
    )


def _train_dictionary(
    pages: DataFrame,
    crawl: _CrawlContext,
    sample_records: int,
    dictionary_bytes: int,
    level: int,
) -> bytes:
    stride = max(1, pages.count() // sample_records)
    is_sampled = F.pmod(F.xxhash64("page_id"), F.lit(stride)) == 0
    is_small = F.octet_length("html") + F.octet_length("url") <= _MAX_SAMPLE_BYTES
    samples = [
        crawl.page(**page)
        for page in pages.where(is_sampled & is_small)
        .limit(sample_records)
        .toArrow()
        .to_pylist()
    ]
    try:
        return zstandard.train_dictionary(
            dictionary_bytes, samples, k=256, d=8, level=level
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _write_files(
    folder: ShardFolder,
    crawl: _CrawlContext,
    dictionary: bytes,
    level: int,
    file_bytes: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    compression_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compress = zstandard.ZstdCompressor(
        level=level, dict_data=compression_dict, write_checksum=True
    ).compress
    dictionary_frame = (
        struct.pack("<II", _DICTIONARY_MAGIC, len(dictionary)) + dictionary
        if dictionary
        else b""
    )
    for shard_index, shard in enumerate(
        split_into_shards(rebatch_by_size(batches, "html", _BATCH_BYTES), file_bytes)
    ):
        filename = f"{shard_name(shard_index)}.warc.zst"
        with folder.create(filename) as archive:
            offset = archive.write(dictionary_frame + compress(crawl.info(filename)))
            for batch in shard:
                index_entries = []
                for page in batch.to_pylist():
                    length = archive.write(compress(crawl.page(**page)))
                    index_entries.append(
                        (
                            page["page_id"],
                            _record_type(page["original_id"]),
                            filename,
                            offset,
                            length,
                        )
                    )
                    offset += length
                yield pa.record_batch(
                    list(zip(*index_entries, strict=True)), _INDEX_SCHEMA
                )


def _create_decompressor(archive: BinaryIO) -> zstandard.ZstdDecompressor:
    """Create a decompressor using the archive's dictionary, if any, and position the file at its first record."""
    archive.seek(0)
    magic, length = struct.unpack("<II", archive.read(8))
    if magic != _DICTIONARY_MAGIC:
        archive.seek(0)
        return zstandard.ZstdDecompressor()
    return zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(archive.read(length))
    )


def _read_files(
    folder: ShardFolder, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffered_rows, buffered_bytes = [], 0
    for filename in (
        filename for batch in batches for filename in batch["file"].to_pylist()
    ):
        with folder.open(filename) as archive:
            for headers, block in _iter_records(archive):
                if headers["WARC-Type"] == "warcinfo":
                    continue
                buffered_rows.append(_record_to_row(headers, block))
                buffered_bytes += len(block)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffered_rows, _RECORD_SCHEMA)
                    buffered_rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffered_rows, _RECORD_SCHEMA)


def _iter_records(archive: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the headers and content block of each record."""
    stream = io.BufferedReader(
        _create_decompressor(archive).stream_reader(
            archive, read_across_frames=True, closefd=False
        )
    )
    while version := stream.readline():
        header_lines = iter(lambda: stream.readline().decode().rstrip("\r\n"), "")
        headers = dict(line.split(": ", 1) for line in header_lines)
        block = stream.read(int(headers["Content-Length"]))
        if not version.startswith(b"WARC/") or stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"malformed WARC record {headers.get('WARC-Record-ID')}")
        yield headers, block


def _record_to_row(headers: dict[str, str], block: bytes) -> dict[str, object]:
    return {
        "page_id": int(headers["WARC-Page-ID"]) if "WARC-Page-ID" in headers else None,
        "url": headers["WARC-Target-URI"],
        "record_type": headers["WARC-Type"],
        "record_id": headers["WARC-Record-ID"],
        "refers_to_record": headers.get("WARC-Refers-To"),
        "payload": (
            block.partition(b"\r\n\r\n")[2]
            if headers["WARC-Type"] == "response"
            else None
        ),
    }
