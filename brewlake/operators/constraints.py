"""Referential integrity and uniqueness checks for the star schema."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, stack, when, xxhash64

from brewlake.functions.values import category_column
from brewlake.operators.facts import Fact
from brewlake.operators.frames import union_all
from brewlake.operators.skew import with_may_match

_COLUMN_KEY = ["category", "column_name"]


class Dimensions(NamedTuple):
    """The stored dimension tables."""

    machines: DataFrame
    dates: DataFrame
    times: DataFrame
    codes: DataFrame


def find_orphan_keys(
    fact_tables: Mapping[Fact, DataFrame], machines: DataFrame, codes: DataFrame
) -> DataFrame:
    """Return the machine IDs and codes in the facts that have no matching dimension row."""

    def unpivot_references(fact: Fact) -> DataFrame:
        # Treat a machine ID as a code with a null dimension so both use the same lookup.
        columns = [
            lit("machine_id"),
            lit(None).cast("string"),
            expr("string(machine_id)"),
        ]
        for column in fact.codes:
            columns += [lit(column.name), lit(column.dimension), column.code()]
        stacked = stack(lit(1 + len(fact.codes)), *columns)
        return fact_tables[fact].select(
            category_column(fact.category),
            "date_key",
            stacked.alias("column_name", "needs", "missing_value"),
        )

    referenced_keys = (
        union_all(map(unpivot_references, fact_tables))
        .filter("missing_value IS NOT NULL")
        .groupBy(*_COLUMN_KEY, "needs", "missing_value")
        .agg(
            count("*").alias("facts"),
            F.min("date_key").alias("first_date_key"),
            F.max("date_key").alias("last_date_key"),
        )
    )
    current_machine_ids = (
        machines.filter("is_current")
        .selectExpr("string(machine_id) AS code")
        .distinct()
    )
    dimension_keys = union_all([codes.select("dimension", "code"), current_machine_ids])
    join_condition = expr("needs <=> dimension AND missing_value = code")
    return referenced_keys.join(dimension_keys, join_condition, "left_anti").drop(
        "needs"
    )


def violations(
    fact_tables: Mapping[Fact, DataFrame], dimensions: Dimensions
) -> DataFrame:
    """Count constraint violations for each key column of each stored fact table.

    Parquet does not enforce constraints, so this checks that every foreign key resolves and that
    row hashes are unique. A foreign key may be null only if the corresponding code is null.
    """
    dimensions_by_key = {
        "machine_key": dimensions.machines,
        "date_key": dimensions.dates,
        "time_key": dimensions.times,
    }
    primary_keys = (
        df.selectExpr(f"'{key}' AS target", f"bigint({key}) AS key")
        for key, df in dimensions_by_key.items()
    )
    code_keys = dimensions.codes.selectExpr("dimension AS target", "code_key AS key")
    dimension_keys = union_all([*primary_keys, code_keys]).withColumn(
        "resolves", lit(True)
    )

    def unpivot_foreign_keys(fact: Fact) -> DataFrame:
        keys = [(key, key, lit(True)) for key in dimensions_by_key]
        keys += [
            (column.key, column.dimension, column.code().isNotNull())
            for column in fact.codes
        ]
        values = (
            value
            for key, target, is_required in keys
            for value in (lit(key), lit(target), col(key).cast("bigint"), is_required)
        )
        stacked = stack(lit(len(keys)), *values).alias(
            "column_name", "target", "key", "needed"
        )
        return fact_tables[fact].select(category_column(fact.category), stacked)

    def count_duplicate_hashes(fact: Fact) -> DataFrame:
        # Hashes do not compress, so shuffle the full hash only if its short fingerprint repeats.
        row_hash = col("source_row_hash")
        hashes = fact_tables[fact].select(
            row_hash, xxhash64(row_hash).alias("fingerprint")
        )
        duplicate_fingerprints = (
            hashes.groupBy("fingerprint").count().filter("count > 1")
        )
        flagged_hashes = with_may_match(hashes, duplicate_fingerprints, ["fingerprint"])
        candidate_hash = when(col("may_match"), row_hash)
        hash_counts = flagged_hashes.groupBy(
            category_column(fact.category), "may_match", candidate_hash
        ).count()
        return hash_counts.selectExpr(
            "category",
            "'source_row_hash' AS column_name",
            "count",
            "IF(may_match, count - 1, 0) AS violations",
        )

    foreign_key_checks = (
        union_all(map(unpivot_foreign_keys, fact_tables))
        .filter("needed")
        .groupBy(*_COLUMN_KEY, "target", "key")
        .count()
        .join(dimension_keys, ["target", "key"], "left")
        .selectExpr(*_COLUMN_KEY, "count", "IF(resolves, 0, count) AS violations")
    )
    return (
        union_all([foreign_key_checks, *map(count_duplicate_hashes, fact_tables)])
        .groupBy(*_COLUMN_KEY)
        .agg(F.sum("count").alias("checked"), F.sum("violations").alias("violations"))
    )
