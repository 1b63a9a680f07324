"""Repeated records: stable hashes whatever the column types, and dates by the latest arrival."""

from __future__ import annotations

from strata.operators import dedupe


def test_hash_is_the_same_in_wider_columns(spark):
    def hashes(rows, schema):
        df = spark.createDataFrame(rows, schema)
        return [r[0] for r in dedupe.with_record_hash(df, df.columns).select("_input_record_hash").collect()]

    narrow = hashes([(5, (1, None), [2]), (None, None, None)], "a int, s struct<x: bigint, y: string>, l array<int>")
    wide = hashes([(5.0, (1.0, None, None), [2.0]), (None, None, None)], "a double, s struct<x: double, y: string, z: int>, l array<double>")
    text = hashes([("5", ("1", None), ["2"])], "a string, s struct<x: string, y: string>, l array<string>")
    assert narrow == wide and text == narrow[:1] and narrow[0] != narrow[1]
    zeros = hashes([(0.0,), (-0.0,), (0.5,), (-0.5,), (float("nan"),), (1e300,)], "a double")
    assert zeros[0] == zeros[1] and len(set(zeros)) == 5
