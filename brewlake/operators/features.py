"""Features and targets for the demand and cleaning forecasts, built from the key histories.

Drink keys are ``(machine_id, event_time, prod_type)`` and cleaning starts are
``(machine_id, timestamp_start)``. Both may contain duplicates, but neither may contain nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc,
    get,
    hour,
    lead,
    least,
    lit,
    month,
    quarter,
    row_number,
    size,
    sort_array,
    try_divide,
    weekday,
    weekofyear,
    when,
)

from brewlake.functions import clock
from brewlake.functions.values import indicator
from brewlake.sources.scratch import materialize

# Product types excluded from demand, and the types covered by each demand model.
EXCLUDED_PRODUCTS = (0, 4, 6, 7)
TIERS = {
    "HIGH": (1, 2, 3, 5, 8, 10, 11, 12, 13),
    "LOW": (9, 14, 15, 16, 17),
}

TRAIN_YEARS = (2020, 2021)
TEST_YEARS = (2022,)

# Only series active within this many days of the end of the history get a forecast.
ACTIVE_DAYS = 30

# Shorter gaps between cleanings are restarts, longer ones mean that the site was closed.
MIN_GAP_SECONDS = 360
MAX_GAP_SECONDS = 1_440 * clock.SECONDS_PER_HOUR

# The longest rolling mean covers five gaps, which requires six start times.
NUM_RECENT_STARTS = 6

SERIES_KEY = ("machine_id", "prod_type")


def filter_demand_drinks(drink_keys_df: DataFrame) -> DataFrame:
    """Filter drink keys to the product types that count as demand."""
    return drink_keys_df.filter(~col("prod_type").isin(*EXCLUDED_PRODUCTS))


def daily_counts(drink_keys_df: DataFrame, already_distinct: bool = False) -> DataFrame:
    """Count distinct drinks per machine, product and day. Days with no drinks are omitted."""
    drinks_df = filter_demand_drinks(drink_keys_df).select(*SERIES_KEY, "event_time")
    if not already_distinct:
        drinks_df = drinks_df.distinct()
    event_date = clock.date_of("event_time").alias("event_date")
    return drinks_df.groupBy(*SERIES_KEY, event_date).agg(count("*").alias("products"))


def demand_features(daily_df: DataFrame) -> DataFrame:
    """Add lags, rolling means, calendar features, target and split to ``daily_counts`` rows.

    Offsets count a series' active days, not calendar days. A series has at most one row per day
    regardless of event volume, so window partition size is bounded by the date range.
    """
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("event_date")

    def lag(offset: int) -> Column:
        return F.lag("products", offset).over(series_window)

    def running_sum(offset: int) -> Column:
        return F.sum("products").over(
            series_window.rowsBetween(Window.unboundedPreceding, offset)
        )

    def trailing_sum(num_rows: int) -> Column:
        # Spark recomputes a sliding frame for every row, but updates a running sum incrementally.
        return running_sum(-1) - coalesce(running_sum(-num_rows - 1), lit(0))

    def trailing_mean(num_rows: int) -> Column:
        num_preceding = row_number().over(series_window) - 1
        return try_divide(trailing_sum(num_rows), least(num_preceding, lit(num_rows)))

    has_target = lead("products", 7).over(series_window).isNotNull()
    features_df = daily_df.select(
        *SERIES_KEY,
        "event_date",
        "products",
        *(lag(offset).alias(f"lag_{offset}") for offset in (1, 2, 3, 7, 14)),
        *(
            trailing_mean(num_rows).alias(f"rolling_{num_rows}d")
            for num_rows in (7, 14, 30)
        ),
        lag(7).alias("same_day_last_week"),
        lag(365).alias("same_day_last_year"),
        trailing_sum(7).alias("last_7d_total"),
        (lag(1) - trailing_mean(7)).alias("trend"),
        weekday("event_date").alias("day_of_week"),
        indicator(clock.is_weekend("event_date")).alias("is_weekend"),
        weekofyear("event_date").alias("week_of_year"),
        month("event_date").alias("month"),
        quarter("event_date").alias("quarter"),
        when(has_target, running_sum(7) - running_sum(0)).alias("target_7d"),
        _product_tier().alias("tier"),
    )
    is_eligible = col("tier").isNotNull() & col("target_7d").isNotNull()
    return features_df.withColumn("split", when(is_eligible, _split("event_date")))


def demand_scoring_rows(daily_df: DataFrame) -> DataFrame:
    """Return each active series' latest features, forecast week and count for the last week.

    "Active" and "last week" are relative to the latest date in the whole history, so ``daily_df``
    is read twice.
    """
    days_ago = datediff(daily_df.select(F.max("event_date")).scalar(), "event_date")
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("event_date")
    last_week_products = when(col("days_since_active") < 7, col("products")).otherwise(
        0
    )
    return (
        demand_features(daily_df.filter(_product_tier().isNotNull()))
        .withColumn("days_since_active", days_ago)
        .withColumns(
            {
                "last_7d_actual": F.sum(last_week_products).over(
                    series_window.rowsBetween(-6, 0)
                ),
                "is_last": lead("event_date").over(series_window).isNull(),
                "week_start": date_add("event_date", 1),
                "week_end": date_add("event_date", 7),
            }
        )
        .filter(col("is_last") & (col("days_since_active") <= ACTIVE_DAYS))
        .withColumnRenamed("event_date", "last_active_date")
        .drop("is_last", "target_7d", "split")
    )


def cleaning_features(starts: DataFrame) -> DataFrame:
    """Build a feature row per cleaning followed by a valid gap, with that gap as the target.

    Within an interval of ``MIN_GAP_SECONDS``, only the last start can qualify, and its successor
    is the first start of the next non-empty interval. Pre-aggregating to these two before the
    shuffle bounds each machine's window partition by the time range, regardless of log volume.
    """
    interval = clock.interval_index("timestamp_start", MIN_GAP_SECONDS)
    intervals_df = starts.groupBy("machine_id", interval.alias("interval")).agg(
        F.min("timestamp_start").alias("first_start"),
        F.max("timestamp_start").alias("timestamp_start"),
    )
    machine_window = Window.partitionBy("machine_id").orderBy("timestamp_start")
    gap = clock.seconds_between(
        "timestamp_start", lead("first_start").over(machine_window)
    )
    valid_df = (
        intervals_df.withColumn("gap", gap)
        .filter(col("gap").between(MIN_GAP_SECONDS, MAX_GAP_SECONDS))
        .withColumn("hours_until_next", col("gap") / clock.SECONDS_PER_HOUR)
    )
    return valid_df.select(
        "machine_id",
        "timestamp_start",
        "hours_until_next",
        *_cleaning_calendar_features("timestamp_start"),
        avg("hours_until_next")
        .over(machine_window.rowsBetween(-3, -1))
        .alias("rolling_avg_3"),
        avg("hours_until_next")
        .over(machine_window.rowsBetween(-5, -1))
        .alias("rolling_avg_5"),
        (row_number().over(machine_window) - 1).cast("bigint").alias("cleaning_count"),
        _split("timestamp_start").alias("split"),
    )


def recent_starts(distinct_starts_df: DataFrame) -> DataFrame:
    """Collect each machine's latest ``NUM_RECENT_STARTS`` starts into an array, newest first.

    Spark applies the rank limit in each task before the shuffle, so busy machines cause no skew.
    """
    recency_window = Window.partitionBy("machine_id").orderBy(desc("timestamp_start"))
    return (
        distinct_starts_df.withColumn("recency", row_number().over(recency_window))
        .filter(col("recency") <= NUM_RECENT_STARTS)
        .groupBy("machine_id")
        .agg(
            sort_array(collect_list("timestamp_start"), asc=False).alias(
                "recent_starts"
            )
        )
    )


def with_cleaning_intervals(recent_starts_df: DataFrame) -> DataFrame:
    """Add the last cleaning and the mean of the last 1, 3 and 5 gaps to ``recent_starts``."""
    last_start = get("recent_starts", 0)

    def mean_gap(max_gaps: int) -> Column:
        num_gaps = least(size("recent_starts") - 1, lit(max_gaps))
        return try_divide(
            clock.hours_between(get("recent_starts", num_gaps), last_start), num_gaps
        )

    return recent_starts_df.withColumns(
        {
            "last_cleaning_date": last_start,
            "last_gap_hours": mean_gap(1),
            "rolling_avg_3": mean_gap(3),
            "rolling_avg_5": mean_gap(5),
        }
    )


def cleaning_scoring_rows(starts: DataFrame) -> DataFrame:
    """Build features for each active machine's latest cleaning, without filtering out any gaps."""
    distinct_df = materialize(starts.select("machine_id", "timestamp_start").distinct())
    counts_df = distinct_df.groupBy("machine_id").agg(
        (count("*") - 1).alias("cleaning_count")
    )
    end_of_history = distinct_df.select(F.max("timestamp_start")).scalar()
    idle_days = (
        clock.seconds_between("last_cleaning_date", end_of_history)
        / clock.SECONDS_PER_DAY
    )
    return (
        with_cleaning_intervals(recent_starts(distinct_df))
        .join(counts_df, "machine_id")
        .select(
            "machine_id",
            "last_cleaning_date",
            idle_days.cast("int").alias("days_since_last_cleaning"),
            *_cleaning_calendar_features("last_cleaning_date"),
            "rolling_avg_3",
            "rolling_avg_5",
            "cleaning_count",
        )
        .filter(col("days_since_last_cleaning") <= ACTIVE_DAYS)
    )


def demand_profile(drink_keys_df: DataFrame) -> DataFrame:
    """Summarize the demand history's size, time range, target and splits in one row."""
    drinks_df = (
        filter_demand_drinks(drink_keys_df).select(*SERIES_KEY, "event_time").distinct()
    )
    event_date = clock.date_of("event_time").alias("event_date")
    daily_df = materialize(
        drinks_df.groupBy(*SERIES_KEY, event_date).agg(
            *_count_and_range_aggs("event_time")
        )
    )
    series_stats_df = daily_df.groupBy(*SERIES_KEY).agg(
        F.sum("keys").alias("keys"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )
    features_df = demand_features(daily_df.withColumnRenamed("keys", "products"))
    return _build_profile("product", series_stats_df, features_df, "target_7d")


def cleaning_profile(starts: DataFrame) -> DataFrame:
    """Summarize the cleaning history's size, time range, target and splits in one row."""
    starts = materialize(starts.select("machine_id", "timestamp_start").distinct())
    series_stats_df = starts.groupBy("machine_id").agg(
        *_count_and_range_aggs("timestamp_start")
    )
    return _build_profile(
        "cleaning", series_stats_df, cleaning_features(starts), "hours_until_next"
    )


def _count_and_range_aggs(time_col: str) -> list[Column]:
    return [
        count("*").alias("keys"),
        F.min(time_col).alias("first"),
        F.max(time_col).alias("last"),
    ]


def _build_profile(
    name: str, series_stats_df: DataFrame, features_df: DataFrame, target_col: str
) -> DataFrame:
    combined_df = series_stats_df.unionByName(
        features_df.select(target_col, "split"), allowMissingColumns=True
    )
    return combined_df.select(
        lit(name).alias("history"),
        coalesce(F.sum("keys"), lit(0)).alias("history_rows"),
        count_distinct("machine_id").alias("machines"),
        count("keys").alias("series"),
        F.min("first").alias("first_time"),
        F.max("last").alias("last_time"),
        count(target_col).alias("target_rows"),
        avg(target_col).alias("target_mean"),
        F.min(target_col).cast("double").alias("target_min"),
        F.max(target_col).cast("double").alias("target_max"),
        count_if(col("split") == "train").alias("train_rows"),
        count_if(col("split") == "test").alias("test_rows"),
    )


def _product_tier() -> Column:
    product = col("prod_type")
    return coalesce(
        *(when(product.isin(*types), tier) for tier, types in TIERS.items())
    )


def _split(time_col: str) -> Column:
    year = F.year(time_col)
    return when(year.isin(*TRAIN_YEARS), "train").when(year.isin(*TEST_YEARS), "test")


def _cleaning_calendar_features(time_col: str) -> list[Column]:
    return [
        hour(time_col).alias("hour_of_day"),
        weekday(time_col).alias("day_of_week"),
        month(time_col).alias("month"),
        indicator(clock.is_weekend(time_col)).alias("is_weekend"),
    ]
