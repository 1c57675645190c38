"""The demand models' rolling features and target are computed from running totals."""

from __future__ import annotations

import re

from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, when

from brewlake.operators import features
from tests.support import collect_sorted_rows


def test_demand_features_use_running_totals_and_match_sliding_windows(spark):
    daily_df = spark.range(90).selectExpr(
        "IF(id < 5, 1L, 2L) AS machine_id",
        "int(1 + id % 2) AS prod_type",
        "date_add(DATE '2020-01-01', int(id)) AS event_date",
        "1L + pmod(hash(id), 1000) AS products",
    )
    series_window = Window.partitionBy(*features.SERIES_KEY).orderBy("event_date")
    trailing_windows = {n: series_window.rowsBetween(-n, -1) for n in (7, 14, 30)}
    target_window = series_window.rowsBetween(1, 7)
    sliding_exprs = {
        **{
            f"rolling_{n}d": avg("products").over(window)
            for n, window in trailing_windows.items()
        },
        "last_7d_total": F.sum("products").over(trailing_windows[7]),
        "target_7d": when(
            count("*").over(target_window) == 7, F.sum("products").over(target_window)
        ),
    }
    features_df = features.demand_features(daily_df)
    columns = ("event_date", *sliding_exprs)
    assert collect_sorted_rows(features_df, *columns) == collect_sorted_rows(
        daily_df.withColumns(sliding_exprs), *columns
    )

    spark.conf.set("spark.sql.debug.maxToStringFields", 100)
    plan = features_df._jdf.queryExecution().optimizedPlan().toString()
    spark.conf.unset("spark.sql.debug.maxToStringFields")
    frame_starts = re.findall(r"(?:sum|avg)\(products.*?RowFrame, ([-\w]+)", plan)
    assert set(frame_starts) == {"unboundedpreceding"}
