"""Reruns into a used folder, files without rows, and values at the limits of a rule."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from trialforge.functions.columns import round_half_up
from trialforge.operators import contracts
from trialforge.plans import derivations, pipeline
from trialforge.sources.storage import runs_locally, write_parquet

DAYS = (datetime(2025, 1, 1), datetime(2025, 1, 2))


def test_an_overwrite_replaces_every_partition(spark, run_dir):
    for day in (1, 2):
        write_parquet(spark.createDataFrame([(day, day)], "v int, day int"), f"{run_dir}/t", ["day"])
    assert [r.v for r in spark.read.parquet(f"{run_dir}/t").collect()] == [2]


def test_gold_of_the_next_day_replaces_that_of_the_first(spark, sf0001, run_dir):
    first, second = ({r["table_name"]: r for r in pipeline.silver_to_gold(spark, sf0001, run_dir, day).collect()} for day in DAYS)
    rows = lambda result: sorted(str([v for v in row if isinstance(v, int)]) for row in result.values())
    assert rows(first) == rows(second)


def test_large_values_survive_rounding(spark):
    row = spark.createDataFrame([(1e30, 2.25)], "a double, b double").select(round_half_up("a", 1), round_half_up("b", 1)).first()
    assert tuple(row) == (1e30, 2.3)


def test_versions_order_by_their_first_digits():
    assert contracts.version_key("1.0.0-rc1") == (1, 0, 0)


def test_only_a_local_session_may_use_a_local_folder():
    assert [runs_locally(m) for m in ("local", "local[4]", "local-cluster[2,1,1024]", "yarn")] == [True, True, False, False]


def test_a_release_needs_a_salt(spark, sf0001):
    salt = spark.conf.get(derivations.RELEASE_SALT_SETTING)
    spark.conf.unset(derivations.RELEASE_SALT_SETTING)
    try:
        with pytest.raises(ValueError, match="salt"):
            derivations.deidentify(spark, sf0001)
    finally:
        spark.conf.set(derivations.RELEASE_SALT_SETTING, salt)


def test_vital_signs_are_standardised(spark, sf0001):
    rows = derivations.standardize_vital_signs(spark, sf0001).filter("std_value is not null")
    temperature = rows.filter("test_code = 'TEMP'").agg(F.max(F.abs(F.col("std_value") * 10 - F.round(F.col("std_value") * 10)))).first()[0]
    assert temperature < 1e-6
    wrong = rows.filter("(derived_nrind = 'LOW') <> (std_value < std_low) or (derived_nrind = 'HIGH') <> (std_value > std_high)")
    assert wrong.count() == 0 < rows.count()


def test_vital_sign_numbers_are_dense(spark, sf0001):
    subjects = derivations.vs_sequence_numbers(spark, sf0001).groupBy("USUBJID").agg(
        F.count("*").alias("n"), F.countDistinct("derived_seq").alias("d"), F.max("derived_seq").alias("m"))
    assert subjects.filter("n <> d or n <> m").count() == 0 < subjects.count()


def test_numbers_are_rounded_once(spark):
    """Rounding to more digits first would lift these values to the next step."""
    row = spark.createDataFrame([(70.4999999999, 36.64999999999, -0.5)], "a double, b double, c double").select(
        round_half_up("a", 0), round_half_up("b", 1), round_half_up("c", 0)).first()
    assert tuple(row) == (70.0, 36.6, -1.0)
