"""Tests that sketch-based distinct counts stay within their error bounds."""

from __future__ import annotations

from brewlake.operators import reports
from brewlake.queries import fleet, sql
from tests.support import collect_sorted_rows, run_sql


def test_approx_monthly_distincts_are_within_tolerance(spark, tables):
    exact_counts = (
        run_sql(tables, sql.statement("monthly_distincts"))
        .sort_by("month_start")
        .to_pylist()
    )
    estimates = (
        fleet.approx_monthly_distincts(spark, tables).orderBy("month_start").collect()
    )
    for exact, estimate in zip(exact_counts, estimates, strict=True):
        for name in ("machines", "pairs", "drinks"):
            assert abs(estimate[name] - exact[name]) <= max(2, 0.05 * exact[name])


def test_high_cardinality_estimates_are_within_tolerance(spark):
    keys_df = spark.range(2_000_000).selectExpr(
        "id % 200000 AS machine_id",
        "int(id DIV 200000 % 2) AS prod_type",
        "make_timestamp_ntz(2022, 5, 1, 0, 0, id DIV 400000) AS event_time",
    )
    (estimates,) = collect_sorted_rows(
        reports.monthly_distinct_estimates(keys_df), "machines", "pairs", "drinks"
    )
    for estimate, exact in zip(estimates, (200_000, 400_000, 2_000_000)):
        assert abs(estimate - exact) <= 0.05 * exact
