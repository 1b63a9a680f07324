"""Bronze load, re-load, streams and silver clean-up on small landing folders.

Every file and value here is made up for the tests.
"""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F
from strata.plans import bronze
from strata.session import new_database
from tests.test_csv_reader import write

T0 = datetime.datetime(2026, 1, 10, 12, 0, tzinfo=datetime.timezone.utc)


def test_batch_load_lineage_hash_and_reload(spark, scratch):
    root = scratch + "/land"
    write(root, "orders/a b.csv", "k,ts\n1,2024-01-01 00:00:00.000001\n1,2024-01-01 00:00:00.000001\n2,x\n")
    write(root, "orders/b.csv", "ts,k\n2024-01-01 00:00:00.000002,1\n")
    write(root, "---.csv", "a\n1\n")
    db = new_database(spark, "bronze", scratch + "/db")
    first = {r["table_name"]: r for r in bronze.run_bronze(spark, root, db, scratch + "/db", load_ts=T0).collect()}
    assert first[""]["status"] == "ERROR" and first[""]["file_count"] is None
    assert first["orders"]["rows_written"] == 3  # the repeated line counts once
    t = spark.table(f"{db}.orders")
    row = t.filter(F.col("_ingest_file_name") == "a b.csv").first()
    assert row["_ingest_file_path"].endswith("/orders/a b.csv")
    assert row["p_ingest_date"] == datetime.date(2026, 1, 10)
    assert len(row["_input_record_hash"]) == 40
    # Loading the same files again at a later time adds nothing new after de-duplication on the hash.
    later = T0 + datetime.timedelta(days=1)
    again = bronze.run_bronze(spark, root, db, scratch + "/db", load_ts=later).collect()
    hashes = spark.table(f"{db}.orders").groupBy("_input_record_hash").count()
    assert hashes.count() == 3
    assert {r["table_name"]: r["table_rows"] for r in again}["orders"] == 6


def _all_paths(root):
    import os

    for d, _, fs in os.walk(root):
        for f in fs:
            yield os.path.join(d, f)


def test_partition_override_and_none(spark, scratch):
    root = scratch + "/land"
    write(root, "a/x.csv", "k,region\n1,eu\n2,us\n")
    write(root, "b/y.csv", "k\n1\n")
    db = new_database(spark, "parts", scratch + "/db")
    opts = {"a": bronze.TableOptions(partition_by=["region"]), "b": bronze.TableOptions(partition_by=[])}
    bronze.run_bronze(spark, root, db, scratch + "/db", options=opts).collect()
    parts = {t: [c.name for c in spark.catalog.listColumns(f"{db}.{t}") if c.isPartition] for t in ("a", "b")}
    assert parts == {"a": ["region"], "b": []}
    props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {db}.a").collect()}
    assert props.get("layer") == "bronze"
    assert "Bronze rows" in (spark.catalog.getTable(f"{db}.a").description or "")


def test_csv_read_plan_stays_in_the_jvm(spark, scratch):
    from strata.sources import csv_lines
    from tests.plans import assert_no_python

    write(scratch, "p/a.csv", "k,v\n1,2\n")
    recs, _ = csv_lines.read_csv_records(spark, [scratch + "/p/a.csv"], csv_lines.CsvOptions())
    assert_no_python(recs)
