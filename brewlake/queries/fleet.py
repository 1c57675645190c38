"""Queries on fleet usage and maintenance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brewlake.operators import dimensions, reports
from brewlake.operators.facts import ALERTS, CLEANING, PRODUCTION, RINSE
from brewlake.plans import history
from brewlake.queries.inputs import Inputs


def machine_daily_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize drinks, rinses, cleanings and alerts per machine and day."""
    return reports.daily_activity(Inputs(spark, sf_dir).facts())


def ingredient_consumption(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum drinks, coffee, water and milk by location, month and product category with subtotals."""
    inputs = Inputs(spark, sf_dir)
    drinks = inputs.facts_of(PRODUCTION)
    return reports.ingredient_consumption(drinks, inputs["dim_machine"], inputs.codes())


def peak_demand_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each machine's half-hourly and peak demand on weekdays and weekends."""
    return reports.peak_demand(Inputs(spark, sf_dir).facts_of(PRODUCTION))


def machine_abort_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each machine's monthly rate of drinks aborted by a fault with the fleet rate."""
    inputs = Inputs(spark, sf_dir)
    return reports.abort_rates(inputs.facts_of(PRODUCTION), inputs.codes())


def cleaning_compliance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report tablet and detergent compliance and cleaning duration per machine and month."""
    inputs = Inputs(spark, sf_dir)
    return reports.cleaning_compliance(inputs.facts_of(CLEANING), inputs.codes())


def rinse_flow_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Track month-over-month rinse flow per machine side to detect clogging."""
    inputs = Inputs(spark, sf_dir)
    return reports.rinse_flow_health(inputs.facts_of(RINSE), inputs.codes())


def top_alerts_per_machine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each machine's five most frequent alerts, with their severity."""
    inputs = Inputs(spark, sf_dir)
    codes = dimensions.merge_codes(
        inputs.codes(), dimensions.extract_used_codes(inputs.events([ALERTS]))
    )
    return reports.top_alerts(inputs.facts_of(ALERTS), codes)


def alert_episodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize each machine's alerts into episodes so that each incident is counted once."""
    return reports.alert_episodes(Inputs(spark, sf_dir).facts_of(ALERTS))


def products_between_cleanings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the drinks that each machine made between consecutive cleanings."""
    inputs = Inputs(spark, sf_dir)
    cleanings = inputs.events([CLEANING])[CLEANING]
    return reports.drinks_between_cleanings(inputs.facts_of(PRODUCTION), cleanings)


def cleaning_prompt_response(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure staff response time from a machine's cleaning prompt to the start of cleaning."""
    events = Inputs(spark, sf_dir).events([ALERTS, CLEANING])
    return reports.prompt_response(events[ALERTS], events[CLEANING])


def approx_monthly_distincts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate monthly distinct counts of machines, machine-product pairs and drinks."""
    return reports.monthly_distinct_estimates(
        Inputs(spark, sf_dir).keys(history.DRINKS)
    )


def approx_extraction_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate grind time, extraction time and water temperature quantiles per coffee product."""
    return reports.extraction_quantiles(Inputs(spark, sf_dir).facts_of(PRODUCTION))
