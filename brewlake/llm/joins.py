"""Skew-resistant join helpers that check row counts before broadcasting.

Tables that these functions count should be materialized first, so that counting is cheap.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, expr

from brewlake.sources.scratch import materialize

# Maximum row count for a broadcast join, assuming narrow rows of a few numeric columns.
BROADCAST_ROWS = 400_000

_MAX_HOT_GROUPS = 10_000
_MAX_FILTER_BITS = 2**27


def broadcast_if_small(table: DataFrame, entries: Column | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow table if it has at most ``BROADCAST_ROWS`` rows.

    For rows that contain arrays, ``entries`` gives the number of rows each one counts as.
    """
    count = (
        table.count() if entries is None else table.agg(F.sum(entries)).first()[0] or 0
    )
    return broadcast(table) if count <= BROADCAST_ROWS else table


def join_groups(
    rows: DataFrame, groups: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``groups``, a narrow table with one row per key and a ``size`` column.

    If ``groups`` is too large to broadcast, only the hot keys are broadcast. Their rows skip the
    shuffle, so no shuffled key accounts for more than 1/10,000 of all rows.
    """
    if groups.count() <= BROADCAST_ROWS:
        return rows.join(broadcast(groups), key, how)
    max_hot_groups = min(_MAX_HOT_GROUPS, BROADCAST_ROWS)
    hot_groups = broadcast(
        materialize(groups.orderBy(desc("size"), key).limit(max_hot_groups))
    )
    cold_rows = rows.join(hot_groups, key, "left_anti").join(groups, key, how)
    return rows.join(hot_groups, key).unionByName(cold_rows)


class KeyFilter:
    """A broadcast bitset of at most 16 MiB, used to prefilter rows before an exact join.

    Every 64-bit hash in the key column passes the filter; false positives are possible.
    """

    def __init__(self, table: DataFrame, key: str):
        self._mask = min(64 << table.count().bit_length(), _MAX_FILTER_BITS) - 1
        nonzero_words = (
            table.selectExpr(f"{key} & {self._mask} AS bit")
            .groupBy(expr("bit div 64").alias("place"))
            .agg(expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits"))
            .toArrow()
        )
        bits = np.zeros(self._mask // 64 + 1, "<i8")
        bits[nonzero_words["place"].to_numpy()] = nonzero_words["bits"].to_numpy()
        self._bits = table.sparkSession.sparkContext.broadcast(bits.view(np.uint8))

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the table."""
        bit = hashes.view(np.int64) & self._mask
        return np.flatnonzero(
            self._bits.value[bit >> 3] >> (bit & 7).astype(np.uint8) & 1
        )
