"""Resolve a crawl's "not modified" revisit records to their original content.

When a conditional request returns HTTP 304, the crawler stores a revisit record without a payload.
Its content comes from the latest earlier full response for the same URL, provided the validators
match, with the 304's headers overriding the stored ones (RFC 9111, section 4.3.4).
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    last,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from brewlake.llm.documents import let
from brewlake.llm.warc import canonical_url, get_header
from brewlake.operators.frames import with_pushdown_barrier, deduplicate_by_key
from brewlake.sources.scratch import materialize

NOT_MODIFIED_PROFILE = "/revisit/server-not-modified"

# The headers that a 304 may update. All others describe the stored bytes or a single connection.
PERMITTED_HEADERS = (
    "age",
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)

_COLUMNS = (
    "record_id",
    "kind",
    "url",
    "date",
    "profile",
    "is_truncated",
    "status",
    "headers",
)


def resolve_revisits(
    records: DataFrame, permitted_headers: Collection[str] = PERMITTED_HEADERS
) -> DataFrame:
    """Return one row per not-modified revisit in ``records``, the output of ``warc.parse_records``.

    Each row has ``record_id``, the canonical ``url``, ``date``, ``original_id``, ``original_date``,
    the merged ``headers``, the ``payload``, and one of these ``outcome`` values:

    - ``validated``: the ETags match or, if either is missing, the Last-Modified dates match.
    - ``unvalidated``: the revisit has neither validator, so the match is based on time alone.
    - ``mismatch``: the page changed in between without being captured. Headers and payload are null.
    - ``no_original``: there is no earlier original, or the revisit has no URL or date.

    An original is a non-truncated response with status 200 and an id. It must be strictly earlier
    than the revisit, and ties on date go to the largest id. Duplicate responses are deduplicated;
    duplicate revisits produce duplicate rows.
    """
    is_original = expr(
        "kind = 'response' AND status = 200 AND is_truncated IS NOT TRUE"
    )
    is_original &= col("record_id").isNotNull()
    is_revisit = (col("kind") == "revisit") & col("profile").endswith(
        NOT_MODIFIED_PROFILE
    )
    events = with_pushdown_barrier(records.select(*_COLUMNS), _COLUMNS).filter(
        is_original | is_revisit
    )
    events = events.select(
        canonical_url(col("url")).alias("url"),
        "date",
        (col("kind") == "response").alias("is_original"),
        "record_id",
        monotonically_increasing_id().alias("serial"),
        when(is_revisit, col("headers")).alias("fresh"),
    )
    revisits, carryovers = _as_of_join(materialize(events))

    # Replicate each original: one copy for its own range, and one per range it carries over into.
    carryover_ranges = carryovers.groupBy("carried.record_id").agg(
        collect_list("range").alias("ranges")
    )
    original_cols = [
        "record_id",
        "kind",
        "status",
        "is_truncated",
        "headers",
        "payload",
    ]
    originals = (
        with_pushdown_barrier(records.select(*original_cols), original_cols)
        .filter(is_original)
        .join(broadcast(carryover_ranges), "record_id", "left")
        .selectExpr(
            "record_id AS original_id",
            "explode(array_append(nvl(ranges, array()), -1)) AS copy",
            "headers AS stored",
            "payload",
        )
    )
    join_keys = ["original_id", "copy"]
    originals = deduplicate_by_key(
        originals.repartition(*join_keys), join_keys, "payload", "stored"
    )
    joined = revisits.filter("original_id IS NOT NULL").join(originals, join_keys)
    joined = joined.unionByName(
        revisits.filter("original_id IS NULL"), allowMissingColumns=True
    )

    revisit_headers, stored_headers = (
        coalesce(name, array()) for name in ("fresh", "stored")
    )
    is_usable = col("outcome").isin("validated", "unvalidated")
    return joined.withColumn(
        "outcome", _validation_outcome(revisit_headers, stored_headers)
    ).select(
        "record_id",
        "url",
        "date",
        "outcome",
        "original_id",
        "original_date",
        when(
            is_usable,
            _merge_headers(revisit_headers, stored_headers, permitted_headers),
        ).alias("headers"),
        when(is_usable, col("payload")).alias("payload"),
    )


def _as_of_join(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """As-of join revisits to originals, and also return the originals that cross range boundaries.

    Events are range-partitioned into equal-sized partitions, so a hot URL spans many of them. A
    window finds the original within a partition. Only a partition's first URL can have its original
    in an earlier one, so there is at most one ``carried`` original per partition, few enough to
    broadcast.
    """
    order_cols = ["date", "is_original", "record_id"]
    partitioned = events.repartitionByRange("url", *order_cols, "serial").drop("serial")
    # Range bounds are sampled, so materialize the partition ids before anything depends on them.
    partitioned = materialize(partitioned.withColumn("range", spark_partition_id()))
    is_matchable = expr("is_original AND url IS NOT NULL AND date IS NOT NULL")
    partitioned = partitioned.withColumn(
        "own", when(is_matchable, struct("url", "date", "record_id"))
    )

    preceding_ranges = Window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    boundaries = partitioned.groupBy("range").agg(
        F.min("url").alias("url"), F.max("own").alias("last")
    )
    boundaries = boundaries.select(
        "range", "url", F.max("last").over(preceding_ranges).alias("carried")
    )
    carryovers = materialize(boundaries.filter("carried.url = url"))

    url_window = Window.partitionBy("range", "url").orderBy(*order_cols)
    url_window = url_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    revisits = (
        partitioned.withColumn("near", last("own", ignorenulls=True).over(url_window))
        .filter("NOT is_original")
        .join(broadcast(carryovers), ["range", "url"], "left")
        .selectExpr(
            "record_id",
            "url",
            "date",
            "fresh",
            "nvl(near, carried).record_id AS original_id",
            "nvl(near, carried).date AS original_date",
            "if(near IS NULL, range, -1) AS copy",
        )
    )
    return revisits, carryovers


def _validation_outcome(revisit_headers: Column, stored_headers: Column) -> Column:
    etag = get_header(revisit_headers, "etag")
    stored_etag = get_header(stored_headers, "etag")
    modified = get_header(revisit_headers, "last-modified")
    stored_modified = get_header(stored_headers, "last-modified")
    # A weak revisit ETag also matches its strong form; a strong one requires an exact match.
    etags_match = (etag == stored_etag) | (etag == concat(lit("W/"), stored_etag))
    return (
        when(col("original_id").isNull(), "no_original")
        .when(etag.isNull() & modified.isNull(), "unvalidated")
        .when(coalesce(etags_match, modified == stored_modified), "validated")
        .otherwise("mismatch")
    )


def _merge_headers(
    revisit_headers: Column, stored_headers: Column, permitted_headers: Collection[str]
) -> Column:
    """Return the stored headers that are not overridden, then the updates, preserving order."""

    def apply_updates(updates: Column) -> Column:
        unchanged = F.filter(
            stored_headers, lambda h: ~array_contains(updates["name"], h["name"])
        )
        return concat(unchanged, updates)

    permitted_names = sorted(name.lower() for name in permitted_headers)
    return let(
        F.filter(revisit_headers, lambda h: h["name"].isin(permitted_names)),
        apply_updates,
    )
