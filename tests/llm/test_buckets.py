"""Tests that packed shuffles preserve every record and stay packed at any bucket count."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from crawlframe.llm.core.arrays import column, mix
from crawlframe.llm.core.buckets import (
    FAN_OUT_SETTING,
    PACKED_SCHEMA,
    Buckets,
    assign_buckets,
)
from crawlframe.llm.core.staging import stage
from crawlframe.llm.core.texts import flatten_bytes
from crawlframe.session import configured
from crawlframe.settings import ConfigError
from tests.support import index_by_key


@given(st.integers(1, 2**31), st.integers(2, 10_000))
def test_shuffle_stages_respect_fan_out_limit(num_buckets, fan_out):
    spans = Buckets(num_buckets, 0, fan_out).spans()
    assert spans[-1] == 1 and (len(spans) == 1) == (num_buckets <= fan_out)
    assert all(
        span <= next_span * fan_out
        for span, next_span in zip([num_buckets, *spans], spans)
    )


def test_records_stay_packed_with_100k_buckets(spark):
    num_records = 3_000_000
    buckets = Buckets(100_000, 8 * num_records)

    def pack_batches(batches):
        for batch in batches:
            hashes = mix(column(batch, "id"))
            yield buckets.spread(hashes, hashes)

    packed = stage(
        spark.range(num_records, numPartitions=6).mapInArrow(
            pack_batches, PACKED_SCHEMA
        )
    )
    shuffled = buckets.relayed(packed).toArrow()
    assert num_records / packed.count() > 25 and num_records / len(shuffled) > 25

    data, sizes = flatten_bytes(shuffled["records"].combine_chunks())
    hashes = data.view(np.uint64)
    assert (
        assign_buckets(hashes, 100_000)
        == np.repeat(column(shuffled, "bucket"), sizes // 8)
    ).all()
    assert (np.sort(hashes) == np.sort(mix(np.arange(num_records)))).all()


@pytest.mark.parametrize("fan_out", [3, 100])
def test_multi_lane_shuffle_supports_two_record_types(spark, fan_out):
    buckets = Buckets(20, 1e10, fan_out)

    def pack_batches(batches):
        for ids in (column(batch, "id") for batch in batches):
            yield buckets.send(ids, ids % 20, compressed=True)
            yield buckets.send(ids.astype(np.int16), ~(ids % 20))
            yield buckets.send(ids[:0], ids[:0])

    def unpack_ids(bucket, data):
        ids = np.sort(data.view(np.int16 if bucket < 0 else np.int64))
        yield pa.record_batch({"bucket": [bucket], "ids": [ids.tolist()]})

    packed = spark.range(500, numPartitions=5).mapInArrow(pack_batches, PACKED_SCHEMA)
    actual = buckets.each(
        packed, np.dtype("u1"), unpack_ids, "bucket long, ids array<long>"
    )
    expected = {
        bucket: list(range(max(bucket, ~bucket), 500, 20)) for bucket in range(-20, 20)
    }
    assert index_by_key(actual, "bucket", "ids") == expected


def test_rejects_fan_out_of_one(spark):
    with configured(spark, {FAN_OUT_SETTING: 1}), pytest.raises(ConfigError):
        Buckets.for_bytes(spark, 1)
