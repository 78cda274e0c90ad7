"""Token sequences stored as length-delimited binary records, with an offset index for shuffled reads.

All numbers are little-endian. A `.records` file uses TFRecord framing:

    uint64 length | uint32 masked CRC-32C of the length | payload | uint32 masked CRC-32C of the payload

A payload contains an int64 doc_id, a one-byte non-null flag for it, a one-byte token id width (2 or 4), and
the token ids. A sidecar `.index` file stores a uint64 offset and a uint64 size per record. The `manifest`
Parquet table lists each shard with its record count, token count and global token offset.
"""

import struct
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.llm.batches import lengths_to_offsets, slices_by_weight, rebatch_by_size
from roadtally.llm.crc32c import masked_crc32c
from roadtally.llm.encoding import Encoder
from roadtally.llm.frames import with_running_total, limit_text_batch_size, total_bytes
from roadtally.llm.shards import ShardFolder, split_into_shards, shard_name
from roadtally.llm.words import utf8_bytes
from roadtally.sources.files import write_parquet

_HEADER_FORMAT = "<q?B"
_BATCH_BYTES = 4 << 20


class CorruptRecord(ValueError):
    """Raised when a record fails length or checksum validation, or a shard does not match the manifest."""


def write_token_records(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    *,
    end_id: int,
    shard_bytes: int = 64 << 20,
) -> DataFrame:
    """Tokenise each text, append `end_id`, and write the records to a new directory in ascending doc_id order.

    Returns the manifest. `tokenizer_file` is a `tokenizers` JSON file and is only needed on the driver.
    Each shard covers about `shard_bytes` of input text.

    Null text is treated as empty and produces only `end_id`; invalid UTF-8 is replaced with U+FFFD. Every row
    produces a record, including duplicates. Null doc_ids sort first, and ties are broken by a hash of the
    text. Other columns are ignored, and empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    texts = docs.withColumn("text", F.make_valid_utf8("text")).select(
        F.col("doc_id").cast("long"), utf8_bytes("text")
    )
    input_bytes = total_bytes(docs, "text")
    n_partitions = max(
        1,
        -(-input_bytes // shard_bytes),
        min(input_bytes // _BATCH_BYTES, spark.sparkContext.defaultParallelism),
    )
    # Break ties on the input partition id, so that identical rows can be spread across range partitions.
    sort_keys = ["doc_id", F.xxhash64("text"), "origin"]
    sorted_texts = (
        texts.withColumn("origin", F.spark_partition_id())
        .repartitionByRange(n_partitions, *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    write_partition = partial(
        _write_shards, ShardFolder.at(spark, path), definition, end_id, 2 * shard_bytes
    )
    shard_stats = sorted_texts.drop("origin").mapInArrow(
        write_partition, "shard string, n_records long, n_tokens long"
    )
    with limit_text_batch_size(spark):
        write_parquet(shard_stats, f"{path}/shards")
    shards = with_running_total(
        spark.read.parquet(f"{path}/shards"), ["shard"], F.col("n_tokens"), "start"
    )
    write_parquet(
        shards.withColumn("start", F.col("start") - F.col("n_tokens")),
        f"{path}/manifest",
    )
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the manifest (shard, n_records, n_tokens, start). Shard names sort in record order."""
    return spark.read.parquet(f"{path}/manifest")


def read_token_records(spark: SparkSession, path: str) -> DataFrame:
    """Read and validate all records, returning doc_id, ids (packed as uint32) and start (the global token offset)."""
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    read_partition = partial(_read_shards, ShardFolder.at(spark, path))
    return (
        read_manifest(spark, path)
        .repartition(n_partitions)
        .mapInArrow(read_partition, "doc_id long, ids binary, start long")
    )


def read_shuffled(spark: SparkSession, path: str, seed: int) -> DataFrame:
    """Read all records (doc_id, ids) in a seeded random order. Only record addresses are sorted, not payloads."""
    folder = ShardFolder.at(spark, path)
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shards = read_manifest(spark, path).repartition(n_partitions)
    addresses = shards.mapInArrow(
        partial(_list_record_addresses, folder),
        "shard string, start long, offset long, size long",
    )
    sort_keys = [F.xxhash64(F.lit(seed), "start", "offset"), "start", "offset"]
    shuffled = addresses.repartitionByRange(
        n_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    return shuffled.mapInArrow(
        partial(_fetch_record_batches, folder), "doc_id long, ids binary"
    )


def frame_records(payloads: list[bytes]) -> list[bytes]:
    """Frame each payload with its length prefix and both checksums."""
    lengths = [struct.pack("<Q", len(payload)) for payload in payloads]
    return list(
        map(
            b"".join,
            zip(
                lengths,
                _checksums(lengths),
                payloads,
                _checksums(payloads),
                strict=True,
            ),
        )
    )


def unframe_records(records: list[bytes]) -> list[bytes]:
    """Extract each record's payload, raising `CorruptRecord` on a length or checksum mismatch."""
    payloads = [record[12:-4] for record in records]
    if frame_records(payloads) != records:
        raise CorruptRecord("a record does not match its length or checksums")
    return payloads


def _checksums(messages: list[bytes]) -> list[bytes]:
    return [
        struct.pack("<I", checksum) for checksum in masked_crc32c(messages).tolist()
    ]


def _write_shards(
    folder: ShardFolder,
    definition: Broadcast,
    end_id: int,
    max_bytes: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(definition.value)
    for shard_number, shard_batches in enumerate(
        split_into_shards(rebatch_by_size(batches, "text", _BATCH_BYTES), max_bytes)
    ):
        shard = shard_name(shard_number)
        n_records = 0
        n_tokens = 0
        with folder.create(f"{shard}.records") as data_file, folder.create(
            f"{shard}.index"
        ) as index_file:
            for batch in shard_batches:
                sequences = [
                    np.append(ids, np.uint32(end_id))
                    for ids in encoder.encode(batch["text"].to_pylist())
                ]
                records = frame_records(
                    list(map(_serialise, batch["doc_id"].to_pylist(), sequences))
                )
                bounds = data_file.tell() + lengths_to_offsets(
                    [len(record) for record in records]
                )
                index_file.write(
                    np.column_stack([bounds[:-1], np.diff(bounds)])
                    .astype("<u8")
                    .tobytes()
                )
                data_file.write(b"".join(records))
                n_records += len(records)
                n_tokens += sum(map(len, sequences))
        yield pa.record_batch(
            {"shard": [shard], "n_records": [n_records], "n_tokens": [n_tokens]}
        )


def _serialise(doc_id: int | None, ids: np.ndarray) -> bytes:
    width = 2 if ids.max() < 2**16 else 4
    return (
        struct.pack(_HEADER_FORMAT, doc_id or 0, doc_id is not None, width)
        + ids.astype(f"<u{width}").tobytes()
    )


def _deserialise(records: list[bytes]) -> pa.RecordBatch:
    doc_ids, sequences = [], []
    for payload in unframe_records(records):
        doc_id, has_id, width = struct.unpack_from(_HEADER_FORMAT, payload)
        doc_ids.append(doc_id if has_id else None)
        sequences.append(
            np.frombuffer(payload, f"<u{width}", offset=struct.calcsize(_HEADER_FORMAT))
            .astype("<u4")
            .tobytes()
        )
    return pa.record_batch(
        {
            "doc_id": pa.array(doc_ids, pa.int64()),
            "ids": pa.array(sequences, pa.binary()),
        }
    )


def _read_index(folder: ShardFolder, shard: dict) -> tuple[np.ndarray, np.ndarray]:
    """Read a shard's record offsets and sizes, validating the entry count against its manifest row."""
    with folder.open(f"{shard['shard']}.index") as index_file:
        entries = index_file.read()
    if len(entries) != 16 * shard["n_records"]:
        raise CorruptRecord(
            f"the index of {shard['shard']} does not have {shard['n_records']} entries"
        )
    offsets, sizes = (
        np.frombuffer(entries, "<u8").reshape(-1, 2).T.astype(np.int64, order="C")
    )
    return offsets, sizes


def _read_shards(
    folder: ShardFolder, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in (shard for batch in batches for shard in batch.to_pylist()):
        (offsets, sizes), token_offset = _read_index(folder, shard), shard["start"]
        with folder.open(f"{shard['shard']}.records") as data_file:
            for chunk in slices_by_weight(sizes, _BATCH_BYTES):
                bounds = lengths_to_offsets(sizes[chunk]).tolist()
                block = data_file.read_at(bounds[-1], offsets[chunk.start])
                records = _deserialise(
                    [block[start:stop] for start, stop in pairwise(bounds)]
                )
                token_offsets = token_offset + lengths_to_offsets(
                    pc.binary_length(records["ids"]).to_numpy() // 4
                )
                yield records.append_column("start", pa.array(token_offsets[:-1]))
                token_offset = token_offsets[-1]


def _list_record_addresses(
    folder: ShardFolder, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in (shard for batch in batches for shard in batch.to_pylist()):
        offsets, sizes = _read_index(folder, shard)
        shard_cols = {
            name: pa.repeat(shard[name], len(sizes)) for name in ("shard", "start")
        }
        yield pa.record_batch(shard_cols | {"offset": offsets, "size": sizes})


def _fetch_record_batches(
    folder: ShardFolder, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slices_by_weight(batch["size"].to_numpy(), _BATCH_BYTES):
            yield _deserialise(_fetch_records(folder, batch[chunk].to_pylist()))


def _fetch_records(folder: ShardFolder, addresses: list[dict]) -> list[bytes]:
    """Return records in the order given by `addresses`. Each shard is opened once and read in offset order."""
    address_key = itemgetter("shard", "offset")
    records = {}
    for shard, shard_addresses in groupby(
        sorted(addresses, key=address_key), itemgetter("shard")
    ):
        with folder.open(f"{shard}.records") as data_file:
            records.update(
                (
                    address_key(address),
                    data_file.read_at(address["size"], address["offset"]),
                )
                for address in shard_addresses
            )
    return [records[address_key(address)] for address in addresses]
