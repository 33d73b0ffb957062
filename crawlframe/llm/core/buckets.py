"""Bucketed shuffle for fixed-width records, of which a corpus produces about one per word.

Storing each record as a Spark row would take several times its size. Instead, each task packs its
records for a bucket into a single binary value. The bucket count is chosen so that each bucket fits
in one task.

With very many buckets, a block would hold only one or two records per bucket, so a block is never
split into more than `fan_out` rows. Above that limit, each row targets a span of adjacent buckets,
and an intermediate shuffle (a relay) merges rows from many tasks and repartitions them more finely.
At the default fan-out, one relay supports 67 million buckets.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from crawlframe.llm.core.arrays import (
    segment_sums,
    run_start_mask,
    run_lengths,
    count_unique,
)
from crawlframe.llm.core.texts import to_binary_array, flatten_bytes
from crawlframe.settings import ConfigError

BUCKET_BYTES_SETTING = "spark.crawlframe.llm.bucketBytes"
FAN_OUT_SETTING = "spark.crawlframe.llm.fanOut"
_DEFAULT_BUCKET_BYTES = 12 << 20
_DEFAULT_FAN_OUT = 1 << 13
_BLOCK_BYTES = 8 << 20
_RELAY_BYTES = 64 << 20

# Before a relay, `bucket` identifies a span of buckets and `onward` holds each record's bucket id.
PACKED_SCHEMA = "bucket long, records binary, onward binary, compressed boolean"
KEY_COUNT_DTYPE = np.dtype([("key", "u8"), ("count", "u4")])


def assign_buckets(hashes: np.ndarray, num_buckets: int | np.ndarray) -> np.ndarray:
    """Distribute 64-bit hashes evenly across buckets by their high bits, preserving sort order."""
    return (hashes >> 32).view(np.int64) * num_buckets >> 32


def build_records(dtype: np.dtype, **fields: np.ndarray | int) -> np.ndarray:
    """Build a structured array from field values. The first value must be an array."""
    records = np.empty(len(next(iter(fields.values()))), dtype)
    for name in dtype.names:
        records[name] = fields[name]
    return records


def concat_into_blocks(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate small arrays into blocks of a few MB for efficient aggregation and packing."""
    buffer, buffered_bytes = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        buffered_bytes += chunk.nbytes
        if buffered_bytes >= _BLOCK_BYTES:
            block = np.concatenate(buffer)
            buffer = []
            buffered_bytes = 0
            yield block
    if buffered_bytes:
        yield np.concatenate(buffer)


def pack_by_key(name: str, keys: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Return one row per distinct key, packing each column's values as bytes in input order."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    is_run_start = run_start_mask(keys)
    lengths = run_lengths(is_run_start)
    packed = {
        column: to_binary_array(values.take(order), lengths)
        for column, values in columns.items()
    }
    return pa.record_batch({name: keys[is_run_start], **packed})


def unpack(batches: Iterable[pa.RecordBatch], dtype: np.dtype) -> np.ndarray:
    """Unpack `PACKED_SCHEMA` batches from one bucket into a single array of records."""
    chunks = [_record_bytes(batch) for batch in batches if len(batch)]
    return np.concatenate([np.empty(0, np.uint8), *chunks]).view(dtype)


@dataclass(frozen=True)
class Buckets:
    """A plan for shuffling about `size` bytes into `count` buckets.

    Bucket ids -1 to -count form a second set, for another record type. Within a set, all records
    must have the same width and the same compression setting.
    """

    count: int
    size: float
    fan_out: int = _DEFAULT_FAN_OUT

    @classmethod
    def for_bytes(cls, spark: SparkSession, total_bytes: float) -> Buckets:
        """Create a plan with enough buckets for about `total_bytes` of records."""
        bucket_bytes = int(
            spark.conf.get(BUCKET_BYTES_SETTING, str(_DEFAULT_BUCKET_BYTES))
        )
        fan_out = int(spark.conf.get(FAN_OUT_SETTING, str(_DEFAULT_FAN_OUT)))
        if fan_out < 2:
            raise ConfigError(f"{FAN_OUT_SETTING} must be 2 or more")
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        return cls(
            max(math.ceil(total_bytes / bucket_bytes), num_partitions),
            total_bytes,
            fan_out,
        )

    def spans(self) -> list[int]:
        """Return the number of buckets a packed row spans in each shuffle, ending with 1."""
        num_shuffles = 1
        while self.fan_out**num_shuffles < self.count:
            num_shuffles += 1
        branching_factor = min(
            math.ceil(self.count ** (1 / num_shuffles)), self.fan_out
        )
        return [
            branching_factor**remaining for remaining in reversed(range(num_shuffles))
        ]

    def send(
        self, records: np.ndarray, bucket_ids: np.ndarray, compressed: bool = False
    ) -> pa.RecordBatch:
        """Pack records into `PACKED_SCHEMA` rows by target bucket. Use `compressed` for text."""
        return _pack(records, bucket_ids, self.spans()[0], compressed)

    def spread(self, records: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
        """Hash-partition records into buckets and pack them with `send`."""
        return self.send(records, assign_buckets(hashes, self.count))

    def send_counts(self, keys: np.ndarray, at_least: int = 1) -> pa.RecordBatch:
        """Pre-aggregate a block of hashes into packed `KEY_COUNT_DTYPE` records for the shuffle."""
        keys, counts = count_unique(keys)
        records = build_records(KEY_COUNT_DTYPE, key=keys, count=counts).compress(
            counts >= at_least
        )
        return self.spread(records, records["key"])

    def relayed(self, packed_df: DataFrame) -> DataFrame:
        """Apply any intermediate shuffles so that each row targets a single bucket."""
        for span, next_span in pairwise(self.spans()):
            num_salts = math.ceil(self.size * span / self.count / _RELAY_BYTES)
            packed_df = _reshuffle(packed_df, max(num_salts, 1), next_span)
        return packed_df

    def each(
        self,
        packed_df: DataFrame,
        dtype: np.dtype,
        func: Callable[[int, np.ndarray], Iterable[pa.RecordBatch]],
        schema: str = PACKED_SCHEMA,
    ) -> DataFrame:
        """Group records by bucket and apply `func(bucket, records)` to each group."""

        def process_bucket(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            yield from func(key[0].as_py(), unpack(batches, dtype))

        return (
            self.relayed(packed_df)
            .groupBy("bucket")
            .applyInArrow(process_bucket, schema)
        )


def _pack(
    records: np.ndarray, bucket_ids: np.ndarray, span: int, compressed: bool
) -> pa.RecordBatch:
    routing = {"onward": bucket_ids.astype(np.int32)} if span > 1 else {}
    batch = pack_by_key(
        "bucket", bucket_ids.astype(np.int64) // span, records=records, **routing
    )
    if not routing:
        batch = batch.append_column("onward", pa.nulls(len(batch), pa.binary()))
    if compressed:
        codec = pa.Codec("zstd", 1)
        frames = [
            codec.compress(value.as_buffer(), asbytes=True)
            for value in batch["records"]
        ]
        batch = batch.set_column(1, "records", pa.array(frames, pa.binary()))
    return batch.append_column("compressed", pa.repeat(compressed, len(batch)))


def _record_bytes(batch: pa.RecordBatch) -> np.ndarray:
    data = flatten_bytes(batch["records"])[0]
    if not batch["compressed"][0].as_py():
        return data
    return np.frombuffer(pa.input_stream(pa.py_buffer(data), "zstd").read(), np.uint8)


def _reshuffle(packed_df: DataFrame, num_salts: int, span: int) -> DataFrame:
    """Group rows by current span and salt, then repack each block for the narrower `span`."""

    def unpack_with_bucket_ids(batch: pa.RecordBatch) -> np.ndarray:
        data = _record_bytes(batch)
        bucket_ids = flatten_bytes(batch["onward"])[0].view(np.int32)
        dtype = np.dtype([("to", "i4"), ("record", f"V{len(data) // len(bucket_ids)}")])
        return build_records(dtype, to=bucket_ids, record=data.view(dtype["record"]))

    def repack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches)
        for block in concat_into_blocks(
            map(unpack_with_bucket_ids, chain([first_batch], batches))
        ):
            yield _pack(
                block["record"], block["to"], span, first_batch["compressed"][0].as_py()
            )

    # Salt by partition id: a retried task may batch its rows differently, but keeps the same salt.
    salted_df = packed_df.withColumn("lane", spark_partition_id() % num_salts)
    return salted_df.groupBy("bucket", "lane").applyInArrow(repack, PACKED_SCHEMA)


def sum_counts(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys of `KEY_COUNT_DTYPE` records and their total counts."""
    records = records.take(np.argsort(records["key"]))
    is_run_start = run_start_mask(records["key"])
    return records["key"][is_run_start], segment_sums(
        records["count"].astype(np.int64), run_lengths(is_run_start)
    )
