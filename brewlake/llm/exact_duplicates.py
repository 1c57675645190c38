"""Exact duplicates: grouping by a content hash, then comparing bytes within each group.

Only built-in functions are used, and only the texts whose hash repeats are compared.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lit,
    pmod,
    sha2,
    sqrt,
    substring,
    unhex,
    when,
    xxhash64,
)

from brewlake.llm.documents import texts_by_id
from brewlake.llm.joins import broadcast_if_small, join_groups
from brewlake.sources.scratch import materialize

_KEEP_AGGREGATES = {"smallest": F.min, "largest": F.max}


def find_exact_duplicates(
    docs: DataFrame,
    keep: Literal["smallest", "largest"] = "smallest",
    normalise: Callable[[Column], Column] = lambda text: text,
    hash_bytes: int = 16,
) -> DataFrame:
    """Per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the ``sha256`` as bytes.

    Documents are copies if their texts are equal byte for byte after ``normalise``; the one with
    the smallest or largest id stays. Groups are found by the first ``hash_bytes`` of the digest,
    and a collision changes no result. Null and empty texts are copies of each other. Rows with
    the same id are one document, and rows without an id are left out.
    """
    content = coalesce(normalise(col("text")), lit("")).cast("binary")
    contents = texts_by_id(docs).select("doc_id", content.alias("content"))
    digests = materialize(
        contents.select("doc_id", unhex(sha2("content", 256)).alias("sha256"))
    )
    digests = digests.withColumn("hash", substring("sha256", 1, hash_bytes))

    shared = digests.groupBy("hash").agg(count("*").alias("size")).filter("size > 1")
    marked = materialize(join_groups(digests, materialize(shared), "hash", "left"))
    alone = marked.filter("size IS NULL")
    alone = alone.selectExpr(
        "doc_id", "sha256", "doc_id AS keep_id", "1L AS group_size"
    )
    suspects = contents.join(
        broadcast_if_small(marked.filter("size IS NOT NULL")), "doc_id"
    )

    return alone.unionByName(
        _resolve_hash_collisions(suspects, _KEEP_AGGREGATES[keep])
    ).selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept", "sha256"
    )


def _resolve_hash_collisions(
    suspects: DataFrame, choose: Callable[[str], Column]
) -> DataFrame:
    """Split the groups of equal hashes into groups of equal bytes.

    A group of n is cut into √n parts. Bytes are compared within each part and then between the
    parts' leaders, so that no task sees much more than √n documents of one group.
    """
    part = pmod(xxhash64("doc_id"), floor(sqrt("size")))
    in_part = Window.partitionBy("hash", "part", "content")
    members = suspects.withColumn("part", part).withColumns(
        {
            "leader": choose("doc_id").over(in_part),
            "part_size": count("*").over(in_part),
        }
    )
    is_leader = col("doc_id") == col("leader")
    members = materialize(
        members.withColumn("content", when(is_leader, col("content")))
    )

    in_group = Window.partitionBy("hash", "content")
    leaders = members.filter(is_leader).select(
        "leader",
        choose("leader").over(in_group).alias("keep_id"),
        F.sum("part_size").over(in_group).alias("group_size"),
    )
    return members.join(leaders, "leader").select(
        "doc_id", "sha256", "keep_id", "group_size"
    )
