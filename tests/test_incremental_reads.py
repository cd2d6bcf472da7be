"""Jobs that read only what is new or asked for: stored profiles, landing buckets, sets of lineage seeds."""

from __future__ import annotations
from trialforge.sources.tables import read_table
from trialforge.streaming.landing import rows_from_buckets, store_by_file


def test_a_batch_reads_only_the_buckets_of_its_files(spark, sf0001, run_dir):
    vitals = read_table(spark, sf0001, "bronze_vs")
    stored = store_by_file(vitals, f"{run_dir}/vs")
    assert sorted(map(str, stored.drop("_file_bucket").collect())) == sorted(map(str, vitals.collect()))
    key = vitals.first()["_source_key"]
    batch = spark.createDataFrame([(key,)], "object_key string")
    rows = rows_from_buckets({"VS": stored})(batch)["VS"]
    assert rows.columns == vitals.columns
    assert rows.count() == vitals.filter(vitals["_source_key"] == key).count()
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(_file_bucket" in plan or "PartitionFilters: [(_file_bucket" in plan
    assert rows_from_buckets({"VS": stored})(batch.limit(0))["VS"].count() == 0
