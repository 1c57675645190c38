"""Fleet reports built from stored or freshly derived facts and the code dimensions.

Facts are aggregated before dimension joins and window functions. This bounds the rows per machine
by the date range, even for the skewed factory default ID that many unconfigured machines share.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    lag,
    lit,
    percentile_approx,
    row_number,
    substring,
    try_divide,
    when,
    xxhash64,
)

from brewlake.functions import clock
from brewlake.functions.values import weighted_count_if, indicator
from brewlake.operators import dimensions
from brewlake.operators.facts import ALERTS, CLEANING, PRODUCTION, RINSE, Fact
from brewlake.operators.frames import union_all
from brewlake.operators.skew import lookup_join
from brewlake.operators.timeline import with_adjacent_cleanings
from brewlake.sources.scratch import materialize

# Alert code raised when a machine needs cleaning.
CLEANING_PROMPT = "S-017"

# Maximum gap between consecutive alerts in the same episode.
EPISODE_GAP_SECONDS = 300

TOP_ALERTS = 5

EXTRACTION_MEASURES = ("grind_time_sec", "extraction_time_sec", "water_temp_c")
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000

# With 2^14 registers, the standard error of a distinct count is below 1%.
_SKETCH_LG_K = 14

_MACHINE_MONTH = ["machine_id", "month_start"]


def daily_activity(facts: Mapping[Fact, DataFrame]) -> DataFrame:
    """Count drinks, rinses, cleanings and alerts per machine and day."""
    metrics_by_fact = {
        PRODUCTION: {
            "products": lit(1),
            "coffee_extractions": col("is_coffee_extraction"),
            "milk_events": col("is_milk_event"),
        },
        RINSE: {"rinses": lit(1)},
        CLEANING: {"cleanings": lit(1), "cleaning_seconds": col("duration_sec")},
        ALERTS: {"alerts": lit(1), "error_alerts": indicator(_is_error())},
    }
    group_keys = ["machine_id", "date_key"]
    events = union_all(
        facts[fact].select(
            *group_keys, *(expr.alias(name) for name, expr in metrics.items())
        )
        for fact, metrics in metrics_by_fact.items()
    )
    metric_names = [name for metrics in metrics_by_fact.values() for name in metrics]
    return events.groupBy(*group_keys).agg(
        *(_sum_or_zero(name).alias(name) for name in metric_names)
    )


def drinks_per_minute(drinks: DataFrame) -> DataFrame:
    """Return the time dimension with the all-time drink count for each minute of the day."""
    counts = drinks.groupBy("time_key").agg(count("*").alias("production_facts"))
    time_dim = dimensions.build_time_dimension(drinks.sparkSession)
    return time_dim.join(counts, "time_key", "left").fillna(0, ["production_facts"])


def ingredient_consumption(
    drinks: DataFrame, machines: DataFrame, codes: DataFrame
) -> DataFrame:
    """Roll up drink counts and coffee, water and milk usage by location, month and category."""
    counts = drinks.groupBy("machine_id", _month_start(), "prod_type").agg(
        count("*").alias("made")
    )
    locations = dimensions.current_machines(machines).selectExpr(
        "machine_id", "coalesce(location, 'Unknown') AS location"
    )
    ingredients = ("coffee", "water", "milk")
    recipe_cols = ["detail", *(f"{name}_amount" for name in ingredients)]
    enriched = dimensions.with_code_attributes(
        counts.join(locations, "machine_id", "left"),
        col("prod_type"),
        codes,
        "product",
        recipe_cols,
        spread_by=_MACHINE_MONTH,
    )
    rollup_cols = {
        "location": coalesce("location", lit(dimensions.UNKNOWN_LOCATION)),
        "month": substring(col("month_start").cast("string"), 1, 7),
        "product_category": coalesce("detail", lit("Unknown")),
    }
    agg_exprs = {
        "products": F.sum("made"),
        "machines": count_distinct("machine_id"),
        **{
            f"{name}_total": _sum_or_zero(col("made") * col(f"{name}_amount")).cast(
                "decimal(20,2)"
            )
            for name in ingredients
        },
    }
    depth = sum(1 - grouping(name) for name in rollup_cols)
    # A rollup of empty input has no grand total, so add a placeholder row with a zero count.
    return (
        union_all(
            [
                enriched.withColumns(rollup_cols),
                drinks.sparkSession.sql("SELECT 0L AS made"),
            ]
        )
        .rollup(*rollup_cols)
        .agg(
            depth.alias("depth"),
            *(expr.alias(name) for name, expr in agg_exprs.items()),
        )
        .filter("products > 0 OR depth = 0")
        .select(
            "depth",
            *(coalesce(name, lit("ALL")).alias(name) for name in rollup_cols),
            *agg_exprs,
        )
    )


def peak_demand(drinks: DataFrame) -> DataFrame:
    """Count drinks per machine and half hour for weekdays and weekends, and flag each peak."""
    group_keys = ["machine_id", "is_weekend"]
    group_window = Window.partitionBy(*group_keys)
    binned = drinks.withColumns(
        {
            "is_weekend": clock.is_weekend("source_timestamp"),
            "half_hour": clock.floor_time_key("time_key", 30),
        }
    )
    # Grouping sets aggregate each machine by half hour and by active day in a single pass.
    grouping_sets = [[*group_keys, "half_hour"], [*group_keys, "date_key"]]
    half_hour_counts = (
        binned.groupingSets(grouping_sets, *group_keys, "half_hour", "date_key")
        .agg(count("*").alias("products"))
        .withColumn("active_days", count("date_key").over(group_window))
        .filter("half_hour IS NOT NULL")
    )
    rank_window = group_window.orderBy(desc("products"), "half_hour")
    return half_hour_counts.select(
        *group_keys,
        clock.format_time_key("half_hour").alias("thirty_min_group"),
        "products",
        (col("products") / col("active_days")).alias("per_active_day"),
        (row_number().over(rank_window) == 1).alias("is_peak"),
    )


def abort_rates(drinks: DataFrame, codes: DataFrame) -> DataFrame:
    """Compute the monthly rate of drinks aborted by a fault, per machine and fleet-wide."""
    stops = (
        drinks.filter("stopped IS NOT NULL")
        .groupBy("machine_id", _month_start(), "stopped")
        .count()
    )
    monthly = materialize(
        _with_code_flag(stops, "stopped", codes, "stop")
        .groupBy(*_MACHINE_MONTH)
        .agg(
            F.sum("count").alias("products"),
            weighted_count_if(col("stopped") != 0).alias("unfinished"),
            weighted_count_if(col("stopped_flag")).alias("error_stops"),
        )
    )
    fleet_rates = monthly.groupBy("month_start").agg(
        (F.sum("error_stops") / F.sum("products")).alias("fleet_error_rate")
    )
    # Safe to broadcast: the fleet rates have one row per calendar month.
    return monthly.join(broadcast(fleet_rates), "month_start").selectExpr(
        *monthly.columns, "error_stops / products AS error_rate", "fleet_error_rate"
    )


def cleaning_compliance(cleanings: DataFrame, codes: DataFrame) -> DataFrame:
    """Summarize tablet and detergent compliance and cleaning duration per machine and month."""
    status_cols = [column for column in CLEANING.codes if column.dimension != "powder"]
    pump_failed = greatest("milk_pump_error_left", "milk_pump_error_right") > 0
    by_status = cleanings.groupBy(
        "machine_id",
        _month_start(),
        "machine_type",
        *(column.name for column in status_cols),
    ).agg(
        count("*").alias("count"),
        count_if(pump_failed).alias("pump_errors"),
        F.sum("duration_sec").alias("seconds"),
        count("duration_sec").alias("timed"),
    )
    for column in status_cols:
        by_status = _with_code_flag(by_status, column.name, codes, column.dimension)

    def is_compliant(agent: str) -> Column:
        right_side_ok = (col("machine_type") == "Simple") | col(
            f"{agent}_status_right_flag"
        )
        return col(f"{agent}_status_left_flag") & right_side_ok

    return by_status.groupBy(*_MACHINE_MONTH).agg(
        F.sum("count").alias("cleanings"),
        weighted_count_if(is_compliant("tabs")).alias("tabs_ok"),
        weighted_count_if(is_compliant("detergent")).alias("detergent_ok"),
        weighted_count_if(is_compliant("tabs") & is_compliant("detergent")).alias(
            "compliant"
        ),
        F.sum("pump_errors").alias("pump_errors"),
        try_divide(F.sum("seconds"), F.sum("timed")).alias("mean_duration_sec"),
    )


def rinse_flow_health(rinses: DataFrame, codes: DataFrame) -> DataFrame:
    """Summarize rinse flow per machine, side and month, with the previous observed month's mean."""
    unpivoted_sides = F.expr(
        "stack(2, 'left', flow_rate_left, status_left, 'right', flow_rate_right, status_right)"
    )
    group_keys = ["machine_id", "side", "month_start"]
    by_status = (
        rinses.select(
            "machine_id",
            _month_start(),
            unpivoted_sides.alias("side", "flow", "status"),
        )
        .filter("flow IS NOT NULL")
        .groupBy(*group_keys, "status")
        .agg(
            count("*").alias("count"),
            F.sum("flow").alias("sum"),
            F.min("flow").alias("least"),
        )
    )
    month_window = Window.partitionBy("machine_id", "side").orderBy("month_start")
    return (
        _with_code_flag(by_status, "status", codes, "flow")
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("readings"),
            (F.sum("count") - weighted_count_if(col("status_flag"))).alias("not_ok"),
            (F.sum("sum") / F.sum("count")).alias("mean_flow"),
            F.min("least").alias("min_flow"),
        )
        .withColumn("previous_mean_flow", lag("mean_flow").over(month_window))
    )


def top_alerts(
    alerts: DataFrame, codes: DataFrame, top_n: int = TOP_ALERTS
) -> DataFrame:
    """Return each machine's most frequent alert codes, with their severity and percentage share."""
    code_stats = materialize(
        alerts.filter("alert_code IS NOT NULL")
        .groupBy("machine_id", "alert_code")
        .agg(
            count("*").alias("alerts"),
            count_distinct("date_key").alias("alert_days"),
            F.max("source_timestamp").alias("last_seen"),
        )
    )
    # Malformed codes have unbounded cardinality. The rank limit and the sum both reduce rows map-side.
    rank_window = Window.partitionBy("machine_id").orderBy(desc("alerts"), "alert_code")
    top_codes = (
        code_stats.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .join(
            code_stats.groupBy("machine_id").agg(F.sum("alerts").alias("total")),
            "machine_id",
        )
    )
    severities = dimensions.select_dimension_codes(
        codes, "alert", "code AS alert_code", "severity"
    )
    return lookup_join(
        top_codes, severities, ["alert_code"], ["machine_id"]
    ).selectExpr(
        "machine_id",
        "place",
        "alert_code",
        "severity",
        "alerts",
        "alert_days",
        "100 * alerts / total AS share_pct",
        "last_seen",
    )


def alert_episodes(alerts: DataFrame) -> DataFrame:
    """Sessionize each machine's alerts into episodes, so that each incident is counted once.

    Alerts in the same ``EPISODE_GAP_SECONDS`` interval always belong to the same episode. The window
    therefore runs over intervals, and only their aggregates are merged, however long an episode is.
    """
    interval_index = clock.interval_index("source_timestamp", EPISODE_GAP_SECONDS)
    interval_keys = ["machine_id", "interval"]
    code_stats = materialize(
        alerts.groupBy(
            "machine_id", interval_index.alias("interval"), "alert_code"
        ).agg(
            F.min("source_timestamp").alias("first"),
            F.max("source_timestamp").alias("last"),
            count("*").alias("alerts"),
            count_if(_is_error()).alias("error_alerts"),
        )
    )
    machine_window = Window.partitionBy("machine_id").orderBy("interval")
    gap_seconds = clock.seconds_between(lag("last").over(machine_window), "first")
    episode_start = when(
        gap_seconds.isNull() | (gap_seconds > EPISODE_GAP_SECONDS), col("first")
    )
    episodes = (
        code_stats.groupBy(*interval_keys)
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn("opening", episode_start)
        .select(
            *interval_keys, F.max("opening").over(machine_window).alias("episode_start")
        )
    )
    return (
        code_stats.join(episodes, interval_keys)
        .groupBy("machine_id", "episode_start")
        .agg(
            F.max("last").alias("episode_end"),
            F.sum("alerts").alias("alerts"),
            count_distinct("alert_code").alias("codes"),
            F.sum("error_alerts").alias("error_alerts"),
        )
    )


def drinks_between_cleanings(drinks: DataFrame, cleanings: DataFrame) -> DataFrame:
    """Count each machine's drinks from the start of one cleaning to the start of the next."""
    timeline = with_adjacent_cleanings(
        drinks.selectExpr("machine_id", "source_timestamp AS at", "is_milk_event"),
        _cleaning_starts(cleanings),
        F.sum("is_milk_event").alias("milk_events"),
    )
    return (
        timeline.filter("last_cleaning IS NOT NULL")
        .groupBy("machine_id", col("last_cleaning").alias("cleaned_at"))
        .agg(
            F.max("next_cleaning").alias("next_cleaned_at"),
            F.sum("events").alias("products"),
            _sum_or_zero("milk_events").alias("milk_events"),
        )
    )


def prompt_response(alerts: DataFrame, cleanings: DataFrame) -> DataFrame:
    """Compute the wait time from each cleaning prompt until a cleaning starts."""
    prompts = alerts.filter(col("alert_code") == CLEANING_PROMPT)
    timeline = with_adjacent_cleanings(
        prompts.selectExpr("machine_id", "source_timestamp AS at"),
        _cleaning_starts(cleanings),
    )
    cleaned_at = when(col("is_cleaning"), col("at")).otherwise(col("next_cleaning"))
    return timeline.filter("events > 0").select(
        "machine_id",
        col("at").alias("prompted_at"),
        cleaned_at.alias("cleaned_at"),
        clock.seconds_between("at", cleaned_at).alias("wait_seconds"),
    )


def monthly_distinct_estimates(drink_keys: DataFrame) -> DataFrame:
    """Count lines and estimate distinct machines, machine-product pairs and drinks per month.

    Only fixed-size HyperLogLog sketches are shuffled.
    """

    def approx_distinct(*columns: str) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(xxhash64(*columns), _SKETCH_LG_K))

    return drink_keys.groupBy(clock.month_start("event_time").alias("month_start")).agg(
        count("*").alias("lines"),
        approx_distinct("machine_id").alias("machines"),
        approx_distinct("machine_id", "prod_type").alias("pairs"),
        approx_distinct("machine_id", "event_time", "prod_type").alias("drinks"),
    )


def extraction_quantiles(drinks: DataFrame) -> DataFrame:
    """Compute the min, max and approximate quantiles of each extraction measure per coffee product."""
    quantiles = percentile_approx("value", list(QUANTILES.values()), _QUANTILE_ACCURACY)
    return (
        drinks.filter("is_coffee_extraction = 1 AND prod_type IS NOT NULL")
        .unpivot(["prod_type"], list(EXTRACTION_MEASURES), "measure", "value")
        .filter("value IS NOT NULL")
        .groupBy("prod_type", "measure")
        .agg(
            count("*").alias("readings"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def _month_start() -> Column:
    return clock.month_start(clock.date_from_key("date_key")).alias("month_start")


def _is_error() -> Column:
    return col("typography") == "E"


def _sum_or_zero(value: Column | str) -> Column:
    return coalesce(F.sum(value), lit(0))


def _with_code_flag(
    df: DataFrame, column: str, codes: DataFrame, dimension: str
) -> DataFrame:
    attributes = [f"flag AS {column}_flag"]
    code = col(column)
    return dimensions.with_code_attributes(
        df, code, codes, dimension, attributes, _MACHINE_MONTH
    )


def _cleaning_starts(cleanings: DataFrame) -> DataFrame:
    return cleanings.selectExpr("machine_id", "source_timestamp_start AS at")
