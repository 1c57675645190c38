"""Access to the input tables and the datasets that queries derive from them."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from brewlake.categories import CATEGORIES, LogCategory
from brewlake.operators import dimensions, facts, silver
from brewlake.operators.facts import FACTS, Fact
from brewlake.operators.learning import ModelSpec
from brewlake.plans import warehouse
from brewlake.plans.bronze import LegacyIngestionState
from brewlake.plans.history import HISTORY_BY_MODEL, KeyHistory
from brewlake.session import map_concurrently
from brewlake.sources.lake import Lake
from brewlake.sources.scratch import ScratchFolder
from brewlake.sources.tables import read_table, stream_table

# Default run times: the input snapshot time and that day's scheduled forecast runs.
SNAPSHOT_TIME = datetime(2023, 3, 12, 12)
WEEKLY_RUN = datetime(2023, 3, 12, 4)
DAILY_RUN = datetime(2023, 3, 12, 2)

# Start of the manifest history. Earlier files are treated as backlog.
MANIFEST_HISTORY_START = datetime(2023, 1, 1)


def open_lake(spark: SparkSession, lake_dir: str | None) -> Lake:
    """Open the lake at ``lake_dir``, defaulting to a temporary lake scoped to the application."""
    return Lake(spark, lake_dir or ScratchFolder(spark).path)


class Inputs:
    """Reads input tables from a directory and derives downstream layers without persisting them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._tables: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.folder, name)
        return self._tables[name]

    def stream(self, name: str) -> DataFrame:
        """Read an input table as a streaming DataFrame."""
        return stream_table(self.spark, self.folder, name)

    def lines(self) -> dict[LogCategory, DataFrame]:
        """Return the raw log lines for each category."""
        return map_concurrently(
            self.spark, CATEGORIES, lambda category: self[category.history_table]
        )

    def bookkeeping(self) -> LegacyIngestionState:
        """Return the manifests and saved state from previous ingestion runs."""
        return LegacyIngestionState(self["ingest_manifests"], self["ingest_state"])

    def silver(self, kinds: Iterable[Fact] = FACTS) -> dict[Fact, DataFrame]:
        """Return the silver rows for each fact type."""
        return self._each(
            kinds, lambda lines_df, fact: silver.clean(lines_df, fact.category)
        )

    def events(self, kinds: Iterable[Fact] = FACTS) -> dict[Fact, DataFrame]:
        """Return accepted fact rows without deduplication, enough to find the values facts use."""

        def build_accepted_rows(lines_df: DataFrame, fact: Fact) -> DataFrame:
            return facts.accepted(
                facts.build_fact_candidates(
                    silver.readings(lines_df, fact.category), fact
                )
            )

        return self._each(kinds, build_accepted_rows)

    def facts(self, kinds: Iterable[Fact] = FACTS) -> dict[Fact, DataFrame]:
        """Return the deduplicated rows for each fact type."""

        def build_distinct_facts(lines_df: DataFrame, fact: Fact) -> DataFrame:
            return facts.distinct_facts(silver.readings(lines_df, fact.category), fact)

        return self._each(kinds, build_distinct_facts)

    def facts_of(self, fact: Fact) -> DataFrame:
        """Return the deduplicated rows for a single fact type."""
        return self.facts([fact])[fact]

    def keys(self, history: KeyHistory) -> DataFrame:
        """Return the source keys for a history, including duplicates."""
        return history.keys(history.key_columns(self[history.category.history_table]))

    def features(self, model_spec: ModelSpec) -> DataFrame:
        """Build the training features for a forecast model."""
        return model_spec.features(self.keys(HISTORY_BY_MODEL[model_spec]))

    def codes(self) -> DataFrame:
        """Return the existing code dimensions merged with the code catalog."""
        existing_df = dimensions.deduplicate_codes(self["dim_codes"])
        return dimensions.merge_codes(existing_df, self["code_catalog"]).drop("outcome")

    def warehouse(self, lake_dir: str | None) -> Lake:
        """Open a lake and set up its star schema from the existing dimensions and the catalog."""
        lake = open_lake(self.spark, lake_dir)
        warehouse.set_up(
            lake, self["code_catalog"], self["dim_machine"], self["dim_codes"]
        )
        return lake

    def _each(
        self, kinds: Iterable[Fact], transform: Callable[[DataFrame, Fact], DataFrame]
    ) -> dict[Fact, DataFrame]:
        return map_concurrently(
            self.spark,
            kinds,
            lambda fact: transform(self[fact.category.history_table], fact),
        )
