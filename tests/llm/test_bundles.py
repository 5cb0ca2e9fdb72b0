"""Tests that bundling preserves every record and co-locates records with the same key."""

import numpy as np
from pyspark.sql.functions import col

from foldfit.llm.bundles import (
    assign_buckets,
    pack_records,
    choose_bucket_count,
    unpack_records,
)
from foldfit.sources.tables import create_small_dataframe

RECORD_DTYPE = np.dtype([("key", "<i8"), ("number", "<i4")])


def test_packed_records_match_spark_bucket_assignment(spark):
    keys = np.array([-(2**63), -(2**31), -1, 0, 1, 2**31 - 1, 2**63 - 1] * 2)
    bundles = pack_records(
        np.rec.fromarrays([keys, np.arange(len(keys))], RECORD_DTYPE), keys, 300
    )
    actual = [
        (bucket, *record)
        for i, bucket in enumerate(bundles["bucket"].to_pylist())
        for record in unpack_records(bundles.slice(i, 1), RECORD_DTYPE).tolist()
    ]
    records_df = create_small_dataframe(
        spark, enumerate(keys.tolist()), "number int, key long"
    )
    expected = records_df.select(
        assign_buckets(col("key"), 300), "key", "number"
    ).collect()
    assert sorted(actual) == sorted(map(tuple, expected))


def test_strided_ids_do_not_skew_buckets():
    assert np.bincount(assign_buckets(np.arange(10_000) * 1000, 100)).max() < 200


def test_bucket_size_stays_bounded_as_record_count_grows():
    assert all(
        n / choose_bucket_count(n) < 1_000_000 for n in (0, 10**6, 10**9, 10**12)
    )
