"""strata: a Spark-native bronze / silver / gold pipeline for landed CSV and JSON files.

The package turns a landing folder of CSV and JSON files into bronze tables
(lineage columns, payload hash, ingest-date partitions, batch or streaming
ingest), cleans them into silver tables (empty rows, NULL keys, repeated
payloads and stale key versions removed) and builds gold sales metrics
(monthly rollup by channel and product hierarchy, per-customer summaries).

Everything is expressed with the DataFrame, SQL and Structured Streaming APIs
so that Catalyst plans the work and executors do it.

Sub-packages:

* ``functions`` - column expressions (name cleaning, payload hash, date keys).
* ``sources``   - readers: source tables, file listing, CSV lines, JSON records.
* ``operators`` - DataFrame -> DataFrame transforms (lineage, de-duplication,
  cleaning, sales base, metrics, table diffs, compaction) and table sinks.
* ``plans``     - the composite jobs and reports built from the operators.
* ``streaming`` - incremental file ingest with Structured Streaming.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
