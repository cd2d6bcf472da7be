"""Safety monitoring against its reference SQL and on small rows with stated results."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.compare import diff, duck_views
from tests.conftest import TABLES
from trialforge.operators.safety import ae_signals, time_to_serious_event
from trialforge.plans import safety
from trialforge.plans import safety_sql as sql


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,reference", [
    (safety.ae_signal_detection, sql.AE_SIGNAL_DETECTION_SQL), (safety.time_to_serious_event, sql.TIME_TO_SERIOUS_EVENT_SQL),
    (safety.site_monitoring, sql.SITE_MONITORING_SQL), (safety.death_reconciliation, sql.DEATH_RECONCILIATION_SQL),
], ids=lambda value: getattr(value, "__name__", ""))
def test_query_matches_reference_sql(spark, data_root, scale, query, reference):
    problem = diff(query(spark, f"{data_root}/{scale}"), duck_views(f"{data_root}/{scale}", TABLES), reference)
    assert problem is None, problem


def test_signal_of_a_term_seen_in_one_arm_only(spark):
    # Made-up subjects: ten in each arm; five of the high dose report a rash, one twice, and everybody reports fatigue.
    arms = ["PLACEBO", "TREATMENT_LOW", "TREATMENT_HIGH"]
    dim = spark.createDataFrame([(f"{arm}{i}", arm) for arm in arms for i in range(10)], "usubjid string, treatment_arm string")
    rash = dim.filter("usubjid in ('TREATMENT_HIGH0', 'TREATMENT_HIGH1', 'TREATMENT_HIGH2', 'TREATMENT_HIGH3', 'TREATMENT_HIGH4')")
    events = rash.union(rash.limit(1)).selectExpr("*", "'Rash' as ae_preferred_term").union(dim.selectExpr("*", "'Fatigue'"))
    got = {row.ae_preferred_term: row for row in ae_signals(events, dim).collect()}
    # Expected are 5/3 affected and 25/3 unaffected subjects per arm, which gives a distance of 12.
    assert got["Rash"][1:4] == (0.0, 0.0, 50.0) and got["Rash"].p_value == pytest.approx(0.00247875, abs=1e-8) and got["Rash"].signal
    assert got["Fatigue"][1:] == (100.0, 100.0, 100.0, None, False)


def test_subjects_count_only_while_followed(spark):
    # Made-up subjects: A has a serious event on day 10, B leaves on day 5, C has one on day 20, as the last of its arm.
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(n)
    dim = spark.createDataFrame([("A", "X", day(0), None), ("B", "X", day(0), day(5)), ("C", "X", day(0), None), ("D", "X", None, None)],
                                "usubjid string, treatment_arm string, enrollment_date date, end_date date")
    ae = spark.createDataFrame([("A", "Y", day(10)), ("A", "Y", day(-3)), ("A", "N", day(2)), ("C", "Y", day(20)), ("E", "Y", day(1))],
                               "usubjid string, is_serious string, start_date date")
    none = spark.createDataFrame([], "usubjid string, measurement_date date, collection_date date")
    got = sorted(map(tuple, time_to_serious_event(dim, ae, none, none).collect()))
    assert got == [("X", 10, 2, 1, pytest.approx(0.5)), ("X", 20, 1, 1, 0.0)]
