"""Connected components of a document graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from brewlake.llm.joins import join_groups
from brewlake.sources.scratch import ScratchFolder


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Label each document with the smallest ID reachable via (``doc_id``, ``other_id``) edges.

    The result has ``doc_id`` and ``component_id``, and omits the document with the smallest ID in
    each component. Each iteration connects a node's smaller neighbours to the smallest of them,
    then redirects every edge to its target's smallest neighbour (pointer jumping), until every
    component is a star graph. Iterations are checkpointed to the shared scratch folder, so losing
    an executor only requires rerunning its own tasks.
    """
    scratch = ScratchFolder(pairs_df.sparkSession)
    edges_df = pairs_df.selectExpr(
        "greatest(doc_id, other_id) AS high", "least(doc_id, other_id) AS low"
    )
    edges_df = scratch.keep(edges_df.filter("high > low").distinct())
    while True:
        endpoints_df = edges_df.selectExpr("explode(array(high, low)) AS node", "low")
        nodes_df = scratch.keep(
            endpoints_df.groupBy("node").agg(
                expr("min(low) parent"), expr("count(*) size")
            )
        )
        if nodes_df.filter("parent < node AND size > 1").isEmpty():
            return edges_df.selectExpr("high AS doc_id", "low AS component_id")
        relinked_df = join_groups(
            edges_df.withColumnRenamed("high", "node"), nodes_df, "node"
        )
        relinked_df = relinked_df.selectExpr(
            "if(low = parent, node, low) AS high", "parent AS node"
        )
        shortcut_df = join_groups(relinked_df, nodes_df, "node").selectExpr(
            "high", "parent AS low"
        )
        previous_scratch = scratch
        scratch = ScratchFolder(pairs_df.sparkSession)
        edges_df = scratch.keep(shortcut_df.distinct())
        previous_scratch.discard()
