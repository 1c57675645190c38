"""Queries that load the warehouse, maintain its dimensions and read its reporting views."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, explode, expr, hour, lit

from brewlake.categories import LogCategory
from brewlake.functions.clock import utc_now
from brewlake.functions.values import category_column, to_hex
from brewlake.operators import dimensions, reports, silver, views
from brewlake.operators.facts import ALERTS, CLEANING, FACTS, PRODUCTION, RINSE, Fact
from brewlake.operators.frames import union_all
from brewlake.plans import gold, runs, warehouse
from brewlake.queries.inputs import SNAPSHOT_TIME, Inputs, open_lake
from brewlake.session import map_concurrently, run_concurrently
from brewlake.sources.folders import listed_files
from brewlake.sources.lake import Lake
from brewlake.sources.scratch import ScratchFolder, materialize

# Inclusive file timestamp hour ranges. ``gold_compaction`` loads one batch per range.
LOAD_HOURS = ((0, 5), (6, 11), (12, 17), (18, 23))


def share_to_gold_run(
    spark: SparkSession,
    sf_dir: str,
    lake_dir: str | None = None,
    now: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Ingest, clean and load new files (the five-minute job); count facts by machine and day."""
    inputs = Inputs(spark, sf_dir)
    lake = inputs.warehouse(lake_dir)
    runs.share_to_gold(lake, inputs["share_files"], now, inputs.bookkeeping())
    group_cols = ["category", "machine_key", "date_key"]
    facts_df = union_all(
        lake.read(table)
        .withColumn("category", lit(fact.category.name))
        .select(*group_cols)
        for fact, table in warehouse.FACT_TABLES.items()
    )
    counts_df = facts_df.groupBy(*group_cols).agg(count("*").alias("facts"))
    enriched_df = counts_df.join(lake.read(warehouse.MACHINES), "machine_key")
    return enriched_df.select(
        "category", "machine_id", "date_key", "machine_name", "facts"
    )


def warehouse_go_live(
    spark: SparkSession,
    sf_dir: str,
    lake_dir: str | None = None,
    now: datetime = SNAPSHOT_TIME,
    database: str | None = None,
) -> DataFrame:
    """Bootstrap the warehouse, backfill all history, then run the first five-minute job.

    Returns per-machine row counts from the reporting views in ``database`` after each of the three
    stages. The views are queried by name from a separate session.
    """
    inputs = Inputs(spark, sf_dir)
    lake = open_lake(spark, lake_dir)
    reader_session = spark.newSession()
    database = database or spark.catalog.currentDatabase()
    seed_dfs = inputs["code_catalog"], inputs["dim_machine"], inputs["dim_codes"]
    share_df = inputs["share_files"]
    legacy_state = inputs.bookkeeping()
    stages = {
        "rows_at_start": lambda: warehouse.bootstrap(lake, *seed_dfs, database),
        "rows_after_backfill": lambda: runs.backfill(lake, inputs.lines(), now),
        "rows_after_run": lambda: runs.share_to_gold(lake, share_df, now, legacy_state),
    }

    def count_rows_by_machine(fact: Fact) -> DataFrame:
        view_df = reader_session.table(f"`{database}`.{warehouse.view_name(fact)}")
        by_machine = view_df.groupBy(
            category_column(fact.category), "machine_id", "machine_name"
        )
        return by_machine.agg(
            count("*").alias("rows"), F.max("full_date").alias("last_date")
        )

    counts_path = ScratchFolder(spark).path
    for name, run_stage in stages.items():
        run_stage()
        counts_df = union_all(
            map_concurrently(spark, FACTS, count_rows_by_machine).values()
        )
        counts_df.write.parquet(f"{counts_path}/stage={name}")
    stage_totals = (
        expr(f"sum(IF(stage = '{name}', rows, 0)) AS {name}") for name in stages
    )
    by_machine = spark.read.parquet(counts_path).groupBy(
        "category", "machine_id", "machine_name"
    )
    return by_machine.agg(*stage_totals, F.max("last_date").alias("last_date"))


def gold_bootstrap(
    spark: SparkSession, sf_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Bootstrap the warehouse and merge the code catalogs without overwriting existing values."""
    inputs = Inputs(spark, sf_dir)
    lake = open_lake(spark, lake_dir)
    catalog_df = inputs["code_catalog"]
    machines_df = inputs["dim_machine"]
    codes_df = inputs["dim_codes"]
    return warehouse.bootstrap(lake, catalog_df, machines_df, codes_df)


def gold_production_load(
    spark: SparkSession, sf_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load deduplicated drink events into the production fact table, with lineage."""
    return _load_and_read_facts(spark, sf_dir, lake_dir, PRODUCTION)


def gold_cleaning_load(
    spark: SparkSession, sf_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load cleaning facts, correcting swapped day and month values and deriving machine types."""
    return _load_and_read_facts(spark, sf_dir, lake_dir, CLEANING)


def gold_rinse_load(
    spark: SparkSession, sf_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load deduplicated rinse events into the rinse fact table, with lineage."""
    return _load_and_read_facts(spark, sf_dir, lake_dir, RINSE)


def gold_alerts_load(
    spark: SparkSession, sf_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load deduplicated alerts into the alert fact table, with lineage."""
    return _load_and_read_facts(spark, sf_dir, lake_dir, ALERTS)


def gold_incremental_append(
    spark: SparkSession, sf_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Incrementally load new files into the warehouse and return per-file row counts.

    A new lake is first seeded with the files that the saved ingestion state lists as loaded.
    """
    inputs = Inputs(spark, sf_dir)
    lake = inputs.warehouse(lake_dir)
    lines = inputs.lines()

    def get_loaded_lines(category: LogCategory) -> DataFrame:
        state_df = inputs["ingest_state"].filter(col("category") == category.name)
        files_df = state_df.select(
            "feed_id", explode("loaded_files").alias("source_file")
        ).distinct()
        return silver.filter_by_file_two_pass(lines[category], files_df, "left_semi")

    if not lake.exists(gold.LOADED_FILES):
        gold.load_lines(
            lake,
            {category: get_loaded_lines(category) for category in lines},
            utc_now(),
        )
    return gold.load_lines(lake, lines, utc_now()).summary.drop("gold_loaded_utc")


def gold_compaction(
    spark: SparkSession, sf_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load facts in four batches by file hour, then compact the resulting small files.

    Returns daily fact counts with each table's data file count before and after compaction.
    """
    inputs = Inputs(spark, sf_dir)
    lake, silver_dfs = inputs.warehouse(lake_dir), inputs.silver()
    silver_dfs = map_concurrently(
        spark, FACTS, lambda fact: materialize(silver_dfs[fact])
    )
    for hour_range in LOAD_HOURS:
        in_hour_range = hour("file_timestamp").between(*hour_range)
        gold.load(
            lake,
            {fact: silver_dfs[fact].filter(in_hour_range) for fact in FACTS},
            utc_now(),
        )

    def compact_and_summarize(fact: Fact) -> DataFrame:
        table = warehouse.FACT_TABLES[fact]
        file_count_before = listed_files(lake.read(table)).count()
        lake.compact(table)
        compacted_df = lake.read(table)
        return compacted_df.groupBy(category_column(fact.category), "date_key").agg(
            count("*").alias("facts"),
            count_distinct("machine_id").alias("machines"),
            count_distinct(*silver.FILE_KEY).alias("source_files"),
            lit(file_count_before).cast("bigint").alias("table_files_before"),
            lit(listed_files(compacted_df).count())
            .cast("bigint")
            .alias("table_files_after"),
        )

    return union_all(map_concurrently(spark, FACTS, compact_and_summarize).values())


def gold_constraint_check(
    spark: SparkSession, sf_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load all four fact tables, then check referential integrity and fact uniqueness."""
    return warehouse.check_constraints(_load_lake(spark, sf_dir, lake_dir, *FACTS))


def view_production_enriched(
    spark: SparkSession, sf_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return production facts with machine, date, product, hopper and stop reason labels."""
    return _load_and_read_view(spark, sf_dir, lake_dir, PRODUCTION)


def view_cleaning_enriched(
    spark: SparkSession, sf_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return cleaning facts with machine, date and powder, tablet and detergent status labels."""
    return _load_and_read_view(spark, sf_dir, lake_dir, CLEANING)


def view_rinse_enriched(
    spark: SparkSession, sf_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return rinse facts with machine, date, rinse type and the four flow status labels."""
    return _load_and_read_view(spark, sf_dir, lake_dir, RINSE)


def view_alerts_enriched(
    spark: SparkSession, sf_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return alert facts with machine, date, message, severity and module."""
    return _load_and_read_view(spark, sf_dir, lake_dir, ALERTS)


def dim_date_build(
    spark: SparkSession, sf_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Populate the date dimension with every date referenced by a fact."""
    lake = open_lake(spark, lake_dir)
    with lake.batch("dates") as batch:
        warehouse.add_dates(batch, Inputs(spark, sf_dir).events())
    return lake.read(warehouse.DATES)


def dim_time_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the minute-grain time dimension with its time buckets and drink counts."""
    return reports.drinks_per_minute(Inputs(spark, sf_dir).facts_of(PRODUCTION))


def dim_machine_upsert(
    spark: SparkSession, sf_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert reporting machines, inserting a placeholder for any with no current dimension row."""
    inputs = Inputs(spark, sf_dir)
    lake = open_lake(spark, lake_dir)
    warehouse.set_up(lake, machines=inputs["dim_machine"])
    with lake.batch("machines") as batch:
        warehouse.add_machines(batch, inputs.events(), utc_now())
    current_df = dimensions.current_machines(lake.read(warehouse.MACHINES))
    return dimensions.with_is_new(
        current_df, inputs["dim_machine"], ["machine_key"]
    ).select(
        "machine_id",
        "machine_key",
        "machine_name",
        "location",
        "model",
        "install_date",
        "is_active",
        "is_new",
    )


def dim_code_upsert(
    spark: SparkSession, sf_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert the product, hopper and status codes used by facts, labeling unknown codes."""
    kinds = (PRODUCTION, CLEANING, RINSE)
    codes_df, used_codes_df = _upsert_codes(spark, sf_dir, lake_dir, kinds)
    dimension_names = {column.dimension for fact in kinds for column in fact.codes}
    return (
        codes_df.filter(col("dimension").isin(dimension_names))
        .join(
            used_codes_df.selectExpr(*dimensions.CODE_NATURAL_KEY, "true AS is_used"),
            list(dimensions.CODE_NATURAL_KEY),
            "left",
        )
        .select(
            *dimensions.CODE_NATURAL_KEY,
            "code_key",
            "label",
            "detail",
            "flag",
            "is_used",
            "is_new",
        )
        .fillna(False, ["is_used"])
    )


def dim_alert_upsert(
    spark: SparkSession, sf_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert alert codes used by facts, deriving message, type and severity for unknown codes."""
    codes_df, _ = _upsert_codes(spark, sf_dir, lake_dir, (ALERTS,))
    output_cols = (
        "code AS alert_code",
        "code_key",
        *dimensions.ALERT_ATTRIBUTES,
        "is_new",
    )
    return dimensions.select_dimension_codes(codes_df, "alert", *output_cols)


def _load_lake(
    spark: SparkSession, sf_dir: str, lake_dir: str | None, *kinds: Fact
) -> Lake:
    inputs = Inputs(spark, sf_dir)
    lake, silver_dfs = run_concurrently(
        spark, lambda: inputs.warehouse(lake_dir), lambda: inputs.silver(kinds)
    )
    gold.load(lake, silver_dfs, utc_now())
    return lake


def _load_and_read_facts(
    spark: SparkSession, sf_dir: str, lake_dir: str | None, fact: Fact
) -> DataFrame:
    facts_df = _load_lake(spark, sf_dir, lake_dir, fact).read(
        warehouse.FACT_TABLES[fact]
    )
    return facts_df.select(
        *fact.all_columns, to_hex("source_row_hash").alias("source_row_hash")
    )


def _load_and_read_view(
    spark: SparkSession, sf_dir: str, lake_dir: str | None, fact: Fact
) -> DataFrame:
    lake = _load_lake(spark, sf_dir, lake_dir, fact)
    warehouse.define_views(lake, [fact])
    return warehouse.view(lake, fact).drop(*views.METADATA_COLUMNS)


def _upsert_codes(
    spark: SparkSession, sf_dir: str, lake_dir: str | None, kinds: tuple[Fact, ...]
) -> tuple[DataFrame, DataFrame]:
    """Upsert the codes used by facts and return (all codes with ``is_new``, used codes)."""
    inputs = Inputs(spark, sf_dir)
    lake = open_lake(spark, lake_dir)
    warehouse.set_up(lake, inputs["code_catalog"], codes=inputs["dim_codes"])
    used_codes_df = materialize(dimensions.extract_used_codes(inputs.events(kinds)))
    with lake.batch("codes") as batch:
        warehouse.add_codes(batch, used_codes_df)
    codes_df = lake.read(warehouse.CODES)
    return (
        dimensions.with_is_new(
            codes_df, inputs["dim_codes"], dimensions.CODE_NATURAL_KEY
        ),
        used_codes_df,
    )
