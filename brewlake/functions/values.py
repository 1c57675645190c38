"""Column expressions for comparing, hashing and labelling typed values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnan,
    lit,
    lower,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from brewlake.categories import LogCategory

# Measures that agree to this many decimals differ only by floating point noise.
MEASURE_DECIMALS = 8


def round_measure(measure: str) -> Column:
    """Round a measure to ``MEASURE_DECIMALS`` decimal places."""
    # round() uses BigDecimal, so skip it for the many values that are already rounded.
    scale = f"1e{MEASURE_DECIMALS}D"
    is_rounded = f"rint({measure} * {scale}) / {scale} = {measure}"
    return expr(f"IF({is_rounded}, {measure}, round({measure}, {MEASURE_DECIMALS}))")


def row_hash(fields: Sequence[Column]) -> Column:
    """Hash named fields with SHA-256, using JSON to keep nulls and separators unambiguous.

    The digest is 32 raw bytes: it does not compress, and as text it would be larger than its row.
    """
    options = {"ignoreNullFields": "true", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss"}
    return unhex(sha2(to_json(struct(*fields), options), 256))


def to_hex(digest: str) -> Column:
    """Encode a digest as a lowercase hex string."""
    return lower(F.hex(digest))


def category_column(category: LogCategory) -> Column:
    """Return the category name as a literal column named ``category``."""
    return lit(category.name).alias("category")


def nan_to_null(column: str) -> Column:
    """Replace NaN with null."""
    return when(~isnan(column), col(column))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), value)


def indicator(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def weighted_count_if(condition: Column) -> Column:
    """Compute ``count_if`` over pre-aggregated rows, weighted by their ``count`` column."""
    return F.sum(when(condition, col("count")).otherwise(0))


def translate(value: Column, labels: Mapping, default: object = None) -> Column:
    """Map a value to its label, using ``default`` for null and unmapped values."""
    cases = (when(value == key, label) for key, label in labels.items())
    return coalesce(*cases, lit(default))
