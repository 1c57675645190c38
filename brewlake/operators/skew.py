"""Skew-resistant joins and running totals for data with hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
)

from brewlake.sources.scratch import materialize
from brewlake.sources.sizes import (
    estimated_bytes,
    has_small_input,
    input_bytes,
    is_estimated_broadcastable,
)

# Maximum row count for broadcasting a lookup table.
BROADCAST_ROWS = 400_000

_MAX_SALT_BUCKETS = 64

# Size, in 64-bit words, of the Bloom filter used when a table is too large to broadcast.
SIEVE_WORDS = 400_000


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join a large DataFrame with skewed keys to a lookup table with one row per key.

    The table is broadcast only after a row count check. Spark's size estimate uses compressed bytes
    and ignores exploded arrays, so it only decides whether that check is worthwhile. Otherwise the
    join key is salted with a hash of ``spread_by``, which is deterministic across task retries.
    The table is replicated per salt, so the number of salts is capped to keep the replicas within
    a quarter of the size of ``rows``.

    Salting also puts a shuffle directly below both sides of the join. Adaptive query execution needs
    this to split any remaining skewed partitions; it cannot if one side is grouped by the join key.
    """
    num_salts = min(
        max(input_bytes(rows) // (4 * input_bytes(table) + 1), 1), _MAX_SALT_BUCKETS
    )
    if is_estimated_broadcastable(table):
        if estimated_bytes(table) == 0 or table.offset(BROADCAST_ROWS).isEmpty():
            return rows.join(broadcast(table), list(on), how)
        # Force a sort-merge join, or Spark would broadcast the table based on the same underestimate.
        table, num_salts = table.hint("merge"), 1
    salted = rows.withColumn("salt", pmod(F.hash(*spread_by), lit(num_salts)))
    replicated = table.withColumn("salt", explode(sequence(lit(0), lit(num_salts - 1))))
    return salted.join(replicated, [*on, "salt"], how).drop("salt")


def with_may_match(
    rows: DataFrame, table: DataFrame, key: Sequence[Column | str]
) -> DataFrame:
    """Add ``may_match``, which is true for every row whose key is in ``table``, plus false positives.

    The keys are broadcast as a bounded, single-hash Bloom filter, so ``rows`` is not shuffled. The
    false positive rate grows with the number of keys, so an exact comparison must follow.
    """
    key_hash = xxhash64(*key)
    word_index = pmod(shiftright(key_hash, 6), lit(SIEVE_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(key_hash, 64).cast("int")
    )
    bitmap = table.groupBy(word_index.alias("word")).agg(bit_or(bit_mask).alias("bits"))
    joined = rows.withColumn("word", word_index).join(broadcast(bitmap), "word", "left")
    is_set = coalesce("bits", lit(0)).bitwiseAND(bit_mask) != 0
    return joined.select(*rows.columns, is_set.alias("may_match"))


def two_pass_filter_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str,
) -> DataFrame:
    """Run a ``left_semi`` or ``left_anti`` ``lookup_join`` on wide rows that are cheap to rescan.

    Only the distinct keys are joined to the full table. The rows are then filtered against the
    matched or unmatched keys, whichever set is smaller, and only candidate matches are shuffled.
    """
    if has_small_input(rows) or estimated_bytes(table) == 0:
        return lookup_join(rows, table, on, spread_by, how)
    lookup_keys = table.selectExpr(*on, "true AS is_listed").hint("merge")
    keys = rows.select(*on).distinct().join(lookup_keys, list(on), "left")
    keys = materialize(keys.fillna(False, ["is_listed"]))
    counts = {True: 0, False: 0, **dict(keys.groupBy("is_listed").count().collect())}
    use_matched = min(counts, key=counts.get)
    how = "left_semi" if use_matched == (how == "left_semi") else "left_anti"

    # Join on a struct for null-safe equality, since unmatched keys may contain nulls.
    key = struct(*on).alias("whole_key")
    filter_keys = keys.filter(col("is_listed") == use_matched).select(key)
    keyed = rows.select("*", key)
    if counts[use_matched] <= BROADCAST_ROWS:
        return keyed.join(broadcast(filter_keys), "whole_key", how).select(
            *rows.columns
        )
    flagged = with_may_match(keyed, filter_keys, ["whole_key"])
    filtered = lookup_join(
        flagged.filter("may_match"), filter_keys, ["whole_key"], spread_by, how
    )
    if how == "left_anti":
        filtered = filtered.unionByName(flagged.filter("NOT may_match"))
    return filtered.select(*rows.columns)


def running_total(
    rows: DataFrame,
    name: str,
    value: Column,
    group: Sequence[str],
    order: Sequence[Column | str],
    block: Column,
) -> DataFrame:
    """Add the running sum of ``value`` per group, without shuffling a whole group into one task.

    ``block`` splits each group into contiguous ranges of ``order``. Blocks are summed independently,
    and only the block totals are combined to compute each block's offset.
    """
    block_keys = [*group, "block"]
    rows = rows.withColumn("block", block)
    offset_window = (
        Window.partitionBy(*group)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        rows.groupBy(*block_keys)
        .agg(F.sum(value).alias("total"))
        .select(
            *block_keys,
            coalesce(F.sum("total").over(offset_window), lit(0)).alias("offset"),
        )
    )
    block_window = (
        Window.partitionBy(*block_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        rows.join(offsets, block_keys)
        .withColumn(name, col("offset") + F.sum(value).over(block_window))
        .drop("block", "offset")
    )


def with_global_row_number(
    rows: DataFrame, name: str, order: Sequence[Column]
) -> DataFrame:
    """Add a 1-based global row number by ``order``, sorting range partitions in parallel."""
    # Range bounds are sampled, so materialize to keep them stable between counting and numbering.
    partitioned = rows.repartitionByRange(*order).withColumn(
        "range", spark_partition_id()
    )
    partitioned = materialize(partitioned)
    return running_total(partitioned, name, lit(1), [], order, col("range")).drop(
        "range"
    )
