"""The header-bound CSV reader on small files written by the tests.

The order lines, names and values below are made up for the tests.
"""

from __future__ import annotations

import os

from pyspark.sql import types as T

from strata.sources import csv_lines


def write(folder: str, rel: str, text: str) -> str:
    path = os.path.join(folder, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_binds_by_header_name_across_layouts(spark, scratch):
    write(scratch, "t/a.csv", "k,v\n1,10\n2,20\n")
    write(scratch, "t/b.csv", "v,k\n30,3\n")
    write(scratch, "t/sub/c.CSV", "k,v,w\n4,40,x\n")
    recs, cols = csv_lines.read_csv_records(spark, [scratch + "/t"], csv_lines.CsvOptions(), recursive=True,
                                            glob="*.[cC][sS][vV]")
    got = sorted((r["k"], r["v"], r["w"]) for r in recs.collect())
    assert got == [(1, 10, None), (2, 20, None), (3, 30, None), (4, 40, "x")]
    assert set(cols) == {"k", "v", "w"}


def test_malformed_lines_keep_raw_text_and_line_numbers(spark, scratch):
    schema = T.StructType([T.StructField("k", T.IntegerType()), T.StructField("v", T.IntegerType())])
    write(scratch, "m/x.csv", "k,v\n1,2\n3,oops\n5,6,7\n8\n\n9,10\n")
    recs, _ = csv_lines.read_csv_records(spark, [scratch + "/m/x.csv"], csv_lines.CsvOptions(schema=schema))
    rows = {r["_line"]: (r["k"], r["v"], r["_malformed"], r["_raw_line"]) for r in recs.collect()}
    assert rows[2] == (1, 2, False, "1,2")
    assert rows[3][2] and rows[3][3] == "3,oops"
    assert rows[4][2] and rows[4][3] == "5,6,7"
    assert rows[5][2] and rows[5][3] == "8"
    assert 6 not in rows  # blank line is not a record
    assert rows[7] == (9, 10, False, "9,10")


def test_quoted_delimiter_and_leading_zeros(spark, scratch):
    write(scratch, "p/a.csv", 'code|name|qty\n007|"a | b"|5\n010|c|6\n')
    text, _ = csv_lines.read_csv_records(spark, [scratch + "/p/a.csv"],
                                         csv_lines.CsvOptions(delimiter="|", infer=False))
    assert sorted((r["code"], r["name"]) for r in text.collect()) == [("007", "a | b"), ("010", "c")]
    typed, _ = csv_lines.read_csv_records(spark, [scratch + "/p/a.csv"], csv_lines.CsvOptions(delimiter="|"))
    assert dict((f.name, f.dataType.simpleString()) for f in typed.schema.fields)["code"] == "int"


def test_physical_lines_are_records(spark, scratch):
    # A quoted field broken over two lines gives two records, each checked on its own.
    write(scratch, "q/a.csv", 'k,note\n1,"first\nsecond"\n2,ok\n')
    recs, _ = csv_lines.read_csv_records(spark, [scratch + "/q/a.csv"], csv_lines.CsvOptions(infer=False))
    rows = {r["_line"]: (r["k"], r["note"], r["_malformed"]) for r in recs.collect()}
    assert rows[2] == ("1", "first", False)
    assert rows[3][2] is True
    assert rows[4] == ("2", "ok", False)


def test_line_numbers_survive_file_splits(spark, scratch):
    body = "k,v\n" + "".join(f"{i},{i * 2}\n" for i in range(1, 20001))
    path = write(scratch, "big/a.csv", body)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        lines = csv_lines.numbered_lines(spark, [path])
        assert lines.rdd.getNumPartitions() > 1
        got = {r["_line"]: r["_raw_line"] for r in lines.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(got) == 20001
    assert got[1] == "k,v" and got[2] == "1,2" and got[20001] == "20000,40000"


def test_cast_text_columns_to_narrowest(spark):
    from strata.plans.landing import cast_to_narrowest

    df = spark.createDataFrame([(" 007 ", "1.5", "x"), ("12", "2", None)], "a string, b string, c string")
    out = cast_to_narrowest(df, ["a", "b", "c"])
    assert {f.name: f.dataType.simpleString() for f in out.schema.fields} == {"a": "int", "b": "double", "c": "string"}
    assert sorted(r["a"] for r in out.collect()) == [7, 12]


def test_line_breaks_in_quotes_across_splits(spark, scratch):
    notes = [None, "one line", "two\nlines", 'a "word", \n\n and more', "ends\r\nhere", "x" * 900 + "\n" + "y, " * 900, "\n", '"\n"']
    rows = [(i, notes[i * 7 % len(notes)]) for i in range(3000)]
    body = '"k",note\n' + "".join(f"{i}," + ("" if n is None else '"' + n.replace('"', '""') + '"') + "\n" for i, n in rows)
    path = os.path.join(scratch, "notes.csv")
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(body)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    try:
        opts = csv_lines.CsvOptions(multiline=True)
        assert csv_lines.raw_lines(spark, [path], opts).rdd.getNumPartitions() > 100
        recs, _ = csv_lines.read_csv_records(spark, [path], opts)
        found = {r["k"]: (r["note"], r["_malformed"]) for r in recs.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert recs.schema["k"].dataType.simpleString() == "int"
    assert found == {k: (n, False) for k, n in rows}


def test_files_without_header(spark, scratch):
    write(scratch, "h/a.csv", "1,x\n2,\n")
    write(scratch, "h/b.csv", "3,y,9\n")
    recs, cols = csv_lines.read_csv_records(spark, [scratch + "/h"], csv_lines.CsvOptions(header=False))
    assert cols == ["_c0", "_c1", "_c2"]
    assert sorted((r["_c0"], r["_c1"], r["_c2"]) for r in recs.collect()) == [(1, "x", None), (2, None, None), (3, "y", 9)]
    schema = T.StructType().add("n", "long").add("word", "string")
    recs, _ = csv_lines.read_csv_records(spark, [scratch + "/h"], csv_lines.CsvOptions(header=False, schema=schema))
    assert sorted((r["n"], r["word"], r["_malformed"]) for r in recs.collect()) == [(1, "x", False), (2, None, False), (3, "y", True)]


def test_settings_that_cannot_be_honoured_fail_the_table(spark, scratch):
    from strata.plans import bronze
    from strata.session import new_database

    write(scratch, "land/a/x.csv", "k\n1\n")
    write(scratch, "land/b/y.json", '{"k": 1}\nbroken {\n')
    db = new_database(spark, "settings", scratch)
    settings = {"a": bronze.TableOptions(extra={"encoding": "latin1"}), "b": bronze.TableOptions(delimiter="|")}
    rows = bronze.run_bronze(spark, f"{scratch}/land", db, scratch, options=settings).collect()
    assert {r["status"] for r in rows} == {"ERROR"} and all("honour" in r["exception"] for r in rows)
    bronze.run_bronze(spark, f"{scratch}/land", db, scratch)
    assert sorted((r["k"] or 0, r["_rescued_data"] or "") for r in spark.table(f"{db}.b").collect()) == [(0, "broken {"), (1, "")]
