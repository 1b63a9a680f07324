"""Table naming, collisions and JSON shapes on small folders the tests write."""

from __future__ import annotations

import os

from strata.sources import files
from tests.test_csv_reader import write


def test_clean_names_and_collisions(spark, scratch):
    for rel in ["Sales-EU/2024/p1.csv", "Sales-EU/p2.CSV", "top.json", "notes.txt", "A-B.csv", "a_b.csv",
                "---.csv", "_SUCCESS", "empty.csv"]:
        write(scratch, rel, "" if rel in ("_SUCCESS", "empty.csv") else "a\n1\n")
    manifest = files.list_files(spark, scratch)
    assert {r["relpath"] for r in manifest.collect()} >= {"_SUCCESS", "empty.csv", "Sales-EU/2024/p1.csv"}
    named = files.resolve_collisions(files.with_table_names(files.ingestible(manifest), "folder"))
    got = {r["relpath"]: r["table_name"] for r in named.collect()}
    assert got["Sales-EU/2024/p1.csv"] == "sales_eu" and got["Sales-EU/p2.CSV"] == "sales_eu"
    assert got["top.json"] == "top"
    assert got["A-B.csv"] == "a_b" and got["a_b.csv"] == "a_b_2"  # 'A' sorts before 'a'
    assert got["---.csv"] is None
    assert "notes.txt" not in got
    by_name = files.with_table_names(files.ingestible(manifest), "filename")
    assert {r["clean_name"] for r in by_name.collect()} >= {"p1", "p2", "top"}
