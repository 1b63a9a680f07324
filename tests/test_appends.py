"""Appends whose values outgrow a table's types, and tables that are reopened and replaced."""

from __future__ import annotations

import pytest

from strata.operators.sinks import append_with_new_columns, qualified
from strata.session import new_database


def test_appends_widen_types_and_keep_all_values(spark, scratch):
    name = qualified(new_database(spark, "bronze", scratch), "parcels")
    loads = [
        spark.createDataFrame([(5, 1, ("x",), "d1")], "amt int, ref long, route struct<hub: string>, day string"),
        spark.createDataFrame([(12.75, 2, ("y", 3), "d1")], "amt double, ref long, route struct<hub: string, lane: int>, day string"),
        spark.createDataFrame([(1.5, "A7", None, "d2", "new")], "amt double, ref string, route struct<hub: string>, day string, more string"),
        spark.createDataFrame([(4, None, None, "d2")], "amt int, ref string, route struct<lane: int>, day string"),
    ]
    for load in loads:
        append_with_new_columns(load, name, f"{scratch}/parcels", partition_by=["day"])
    rows = spark.table(name).selectExpr("amt", "ref", "route.hub", "route.lane", "more", "day").collect()
    assert sorted(map(tuple, rows)) == [
        (1.5, "A7", None, None, "new", "d2"), (4.0, None, None, None, None, "d2"), (5.0, "1", "x", None, None, "d1"), (12.75, "2", "y", 3, None, "d1")]


def test_large_whole_numbers_survive_fractions(spark, scratch):
    database = new_database(spark, "bronze", scratch)
    for table, values, kind in [("exact", [0.5, 1e-3], "decimal(38,18)"), ("text", [0.5, 1e300], "string")]:
        name = qualified(database, table)
        append_with_new_columns(spark.createDataFrame([(9007199254740993, (7,))], "n long, s struct<k: long>"), name, f"{scratch}/{table}")
        append_with_new_columns(spark.createDataFrame([(v, (v,)) for v in values], "n double, s struct<k: double>"), name, f"{scratch}/{table}")
        assert spark.table(name).schema["n"].dataType.simpleString() == kind
        assert spark.table(name).where("cast(n AS string) like '9007199254740993%'").count() == 1


def test_numbers_hash_alike_in_every_type(spark):
    from strata.functions.hashing import record_hash

    for value in ("5", "0.5", "-12.25", "1000000"):
        hashes = set()
        for kind in ("double", "decimal(18,4)", "decimal(38,18)", *(["int", "long"] if "." not in value else [])):
            df = spark.sql(f"SELECT cast('{value}' AS {kind}) AS n")
            hashes.add(df.select(record_hash(df.schema, ["n"])).first()[0])
        assert len(hashes) == 1, value


@pytest.mark.parametrize("fails_at", ["CREATE TABLE", "RENAME TO"])
def test_table_stays_usable_when_widening_is_cut_short(spark, scratch, monkeypatch, fails_at):
    name = qualified(new_database(spark, "bronze", scratch), "t")
    append_with_new_columns(spark.createDataFrame([(1, "a")], "n int, day string"), name, f"{scratch}/t", partition_by=["day"])
    wide = spark.createDataFrame([("x", "b")], "n string, day string")
    run = type(spark).sql

    def cut_short(self, query, *args, **kwargs):
        if fails_at in query and "__" in query and "IF EXISTS" not in query:
            raise RuntimeError("cut short")
        return run(self, query, *args, **kwargs)

    with monkeypatch.context() as m:
        m.setattr(type(spark), "sql", cut_short)
        with pytest.raises(RuntimeError):
            append_with_new_columns(wide, name, f"{scratch}/t", partition_by=["day"])
        assert [tuple(r) for r in spark.table(name).collect()] == [(1, "a")]
    append_with_new_columns(wide, name, f"{scratch}/t", partition_by=["day"])
    assert sorted(tuple(r) for r in spark.table(name).collect()) == [("1", "a"), ("x", "b")]
