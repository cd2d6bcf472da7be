"""Replaying tables as streams, landing files of any domain, and contracts kept as files."""

from __future__ import annotations

import json
import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tests.compare import diff, duck_views
from tests.conftest import TABLES
from trialforge.operators import contracts
from trialforge.plans import oracle_sql as sql
from trialforge.plans import streams
from trialforge.sources.contract_files import read_contract_files, write_contract_files
from trialforge.sources.tables import read_table
from trialforge.streaming.landing import LISTING_SCHEMA, landed_objects, rows_from_landed_files, start_incremental_landing
from trialforge.streaming.replay import write_in_arrival_order


def test_replayed_files_follow_arrival(spark, run_dir):
    days = [datetime(2024, 3, 1), None, datetime(2023, 12, 31), datetime(2024, 3, 9), datetime(2024, 1, 5)]
    rows = spark.createDataFrame(list(enumerate(days)), "id int, arrived timestamp")
    write_in_arrival_order(rows, "arrived", f"{run_dir}/files")
    files = spark.read.parquet(f"{run_dir}/files").select("id", F.col("_metadata.file_modification_time").alias("written"))
    order = [(r.written, days[r.id].strftime("%Y-%m") if days[r.id] else "") for r in files.collect()]
    assert len(order) == len(days)
    assert [month for _, month in sorted(order)] == ["", "2023-12", "2024-01", "2024-03", "2024-03"]


def test_an_empty_table_replays_as_an_empty_stream(spark, run_dir):
    write_in_arrival_order(spark.createDataFrame([], "id int, arrived timestamp"), "arrived", f"{run_dir}/files")
    assert spark.read.parquet(f"{run_dir}/files").count() == 0


@pytest.mark.parametrize("job, expected", [
    (streams.incremental_landing, sql.INCREMENTAL_LANDING_SQL),
    (streams.streaming_domain_metrics, sql.STREAMING_DOMAIN_METRICS_SQL),
])
def test_streams_equal_their_reference_sql(spark, sf0001, job, expected):
    problem = diff(job(spark, sf0001), duck_views(sf0001, TABLES), expected)
    assert problem is None, problem


def test_files_of_a_further_domain_land_in_their_own_folder(spark, run_dir):
    key = "landing/edc/qs/answers.csv"
    path = f"{run_dir}/bucket/{key}"
    os.makedirs(os.path.dirname(path))
    with open(path, "w") as file:
        file.write("USUBJID,QSORRES\nS-1,3\nS-2,4\n")
    listing = [(key, "bucket", os.path.getsize(path), datetime(2024, 1, 2, 8, tzinfo=timezone.utc), "e", "STANDARD")]
    spark.createDataFrame(listing, LISTING_SCHEMA).write.parquet(f"{run_dir}/listing")
    start_incremental_landing(spark, f"{run_dir}/listing", rows_from_landed_files(f"{run_dir}/bucket"), f"{run_dir}/out",
                              f"{run_dir}/checkpoint").awaitTermination()
    assert [(r.object_key, r.rows_ingested) for r in landed_objects(spark, f"{run_dir}/out").collect()] == [(key, 2)]
    assert spark.read.parquet(f"{run_dir}/out/bronze/qs").count() == 2


def test_contracts_survive_their_files(spark, sf0001, run_dir):
    specs = read_table(spark, sf0001, "contract_specs")
    write_contract_files(specs, f"{run_dir}/contracts")
    by_version = lambda table: sorted(contracts.load_contracts(table), key=lambda c: (c.contract_name, c.version))
    assert by_version(read_contract_files(spark, f"{run_dir}/contracts")) == by_version(specs) != []


def test_a_contract_file_written_by_hand(spark, run_dir):
    contract = {"name": "visits", "version": "2.1", "domain": "SV", "owner": "data team", "compatibility_mode": "full",
                "columns": [{"name": "VISIT", "dtype": "string", "nullable": False, "description": "visit name"}]}
    with open(f"{run_dir}/visits.json", "w") as file:
        json.dump(contract, file, indent=2)
    [loaded] = contracts.load_contracts(read_contract_files(spark, run_dir))
    assert (loaded.contract_name, loaded.version, loaded.primary_key) == ("visits", "2.1", ())
    assert loaded.columns == (contracts.ColumnSpec(name="VISIT", dtype="string", nullable=False, unique=False),)
