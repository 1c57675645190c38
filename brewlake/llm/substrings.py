"""Exact substring deduplication across documents using suffix automata.

The corpus is matched against itself. Streaming every document through every shard would be
quadratic, so candidate passages are first routed to the shard that could contain a match:

1. A window's *anchor* is the minimum hash of its word n-grams. Identical windows have identical
   anchors, so a window whose anchor appears in no other document cannot be a duplicate.
2. Each shared anchor has an *owner*, the first document containing it. Adjacent windows of a
   document with the same owner form a passage, and all of an owner's passages go to the same shard.
3. A skewed owner that exceeds the shard size, such as that of a licence on every third page, is
   split by repeating both steps on its passages, with whole windows as anchors.

A suffix automaton is built from each shard's reference passages. Passages are streamed through it
to compute matching statistics, and every maximal match that meets the minimum length is removed.
Hashes are used only for routing; the automata compare the actual words.

The automata with the most streamed text are broadcast, up to a size limit. Each remaining shard
is needed by only a few tasks and is shuffled to just those.
"""

from __future__ import annotations

import pickle
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from brewlake.llm import arrays
from brewlake.llm.automaton import SuffixAutomaton
from brewlake.llm.documents import extract_word_spans, texts_by_id
from brewlake.llm.joins import broadcast_if_small, join_groups
from brewlake.llm.tasks import Columns, map_groups, map_texts, text_bytes
from brewlake.operators.frames import isin_dates, create_small_df
from brewlake.sources.scratch import materialize

# Very long documents are split into one owner per segment of this many words.
_OWNER_WORDS = 32_768

_MAX_BROADCAST_OWNERS = 10_000
_MAX_HOT_ANCHORS = 10_000
_SAMPLED_ONE_IN = 256

_MATCH_SCHEMA = "doc_id long, start int, end int"


def deduplicate_substrings(
    docs: DataFrame,
    min_words: int = 50,
    shard_bytes: int = 512 * 1024,
    broadcast_bytes: int = 1024**2,
) -> DataFrame:
    """Return each document's ``doc_id``, ``removed`` spans, ``n_removed`` and remaining ``text``.

    A word is removed if it is part of a run of ``min_words`` words that also occurs in an input
    document with a smaller id. The first occurrence is therefore kept, as are repeats within one
    document. Spans are disjoint, zero-based word ranges with an exclusive ``end``. Remaining words
    keep their leading whitespace.

    Each shard holds about ``shard_bytes`` of text, and at most ``broadcast_bytes`` are broadcast.
    An automaton needs about 50 times the memory of its text. Null text is treated as empty. Rows
    with the same id are treated as one document, and rows with a null id are dropped.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    texts = texts_by_id(docs)
    passages = _route_passages(texts, min_words, shard_bytes)
    matches = _match_passages(passages, min_words, shard_bytes, broadcast_bytes)
    removed = _merge_spans(matches, ["doc_id"]).groupBy("doc_id")
    removed = removed.agg(
        sort_array(collect_list(struct("start", "end"))).alias("removed")
    )
    removed = broadcast_if_small(materialize(removed), size("removed"))
    text = col("text")
    spans = coalesce("removed", array())
    n_removed = aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span["end"] - span["start"]
    )
    remaining_text = when(
        size(spans) > 0,
        extract_word_spans(text, _complement_spans(spans, octet_length(text))),
    )
    return texts.join(removed, "doc_id", "left").select(
        "doc_id",
        spans.alias("removed"),
        n_removed.alias("n_removed"),
        remaining_text.otherwise(text).alias("text"),
    )


def _route_passages(texts: DataFrame, window: int, shard_bytes: int) -> DataFrame:
    """Return candidate passages with ``owner``, ``is_reference`` and ``is_streamed`` columns."""
    full_texts = texts.select("doc_id", lit(0).alias("start"), "text")
    passages = _extract_shared_passages(
        full_texts, window, anchor_words=max(window // 3, 1)
    )
    owners = passages.groupBy("owner").agg(
        F.expr("sum(bytes) size"), F.expr("max(doc_id) last_id")
    )
    owners = materialize(owners)
    passages = join_groups(passages, owners, "owner")

    columns = [
        "owner",
        "doc_id",
        "start",
        "text",
        "bytes",
        "doc_id > owner_id AS is_streamed",
    ]
    is_skewed = col("size") > shard_bytes
    routed = passages.filter(~is_skewed).selectExpr(
        *columns, "doc_id < last_id AS is_reference"
    )
    if owners.filter(is_skewed).isEmpty():
        return routed
    # The owner of a whole-window anchor contains that window, so it is the only reference needed.
    skewed = passages.filter(is_skewed).select("doc_id", "start", "text")
    rerouted = _extract_shared_passages(skewed, window, anchor_words=window)
    return routed.unionByName(
        rerouted.selectExpr(*columns, "doc_id = owner_id AS is_reference")
    )


def _extract_shared_passages(
    texts: DataFrame, window: int, anchor_words: int
) -> DataFrame:
    """Extract the windows with a shared anchor. Each text begins at word offset ``start``."""
    anchors = map_texts(
        texts,
        partial(_compute_anchors, window=window, anchor_words=anchor_words),
        "anchor long, doc_id long, origin int, start int, end int",
    )
    keys = ["doc_id", "origin"]
    windows = _with_owners(materialize(anchors)).repartition(*keys)
    span = struct(
        xxhash64("owner_id", "stretch").alias("owner"), "owner_id", "start", "end"
    )
    spans = _merge_spans(windows, [*keys, "owner_id", "stretch"]).groupBy(*keys)
    spans = materialize(spans.agg(collect_list(span).alias("cuts")))
    candidates = texts.withColumnRenamed("start", "origin")
    candidates = candidates.join(broadcast_if_small(spans, size("cuts")), keys)
    passages = map_texts(
        candidates,
        _slice_passages,
        "owner long, owner_id long, doc_id long, start int, text binary",
    )
    return materialize(passages.withColumn("bytes", octet_length("text")))


def _with_owners(anchors: DataFrame) -> DataFrame:
    """Keep rows whose anchor occurs in multiple documents, adding ``owner_id`` and ``stretch``.

    A single shuffle co-locates each anchor's rows. To avoid skew, hot anchors found by sampling are
    aggregated separately and their rows are salted. Sampling affects only the plan, not the result.
    """
    agg_exprs = {
        "owner_id": F.min("doc_id"),
        "last_id": F.max("doc_id"),
        "stretch": F.min(F.expr(f"start div {_OWNER_WORDS}")),
    }
    row_hash = xxhash64("doc_id", "start")
    sample = (
        anchors.filter(row_hash % _SAMPLED_ONE_IN == 0)
        .groupBy("anchor")
        .count()
        .filter("count > 2")
    )
    hot_anchors = sample.orderBy(desc("count"), "anchor").take(_MAX_HOT_ANCHORS)
    hot_stats = anchors.filter(
        isin_dates("anchor", (row.anchor for row in hot_anchors))
    ).groupBy("anchor")
    aliased_exprs = (expr.alias(name) for name, expr in agg_exprs.items())
    hot_stats = hot_stats.agg(struct(*aliased_exprs).alias("hot"))

    salted_window = Window.partitionBy("anchor", when(col("hot").isNotNull(), row_hash))
    with_owners = anchors.join(broadcast(hot_stats), "anchor", "left").withColumns(
        {
            name: coalesce(f"hot.{name}", expr.over(salted_window))
            for name, expr in agg_exprs.items()
        }
    )
    return with_owners.filter("owner_id < last_id")


def _match_passages(
    passages: DataFrame, min_words: int, shard_bytes: int, broadcast_bytes: int
) -> DataFrame:
    """Find matches, broadcasting owners with the best streamed/reference ratio and sharding the rest."""
    owners = passages.groupBy("owner").agg(
        F.expr("sum(bytes) FILTER (WHERE is_reference) AS held"),
        F.expr("sum(bytes) FILTER (WHERE is_streamed) AS streamed"),
    )
    owners = materialize(owners)
    top_owners = owners.orderBy(F.expr("held / streamed"), "owner").take(
        _MAX_BROADCAST_OWNERS
    )
    assignments = [
        (row.owner, cumulative_bytes // shard_bytes)
        for row, cumulative_bytes in zip(
            top_owners, accumulate(row.held for row in top_owners)
        )
        if cumulative_bytes <= broadcast_bytes
    ]
    broadcast_owners = broadcast(
        create_small_df(
            owners.sparkSession, assignments, {"owner": "long", "shard": "long"}
        )
    )
    matches = _match_with_broadcast(passages.join(broadcast_owners, "owner"), min_words)

    n_owners, reference_bytes = owners.agg(count("*"), F.sum("held")).first()
    if n_owners == len(assignments):
        return matches
    shard = pmod("owner", lit(reference_bytes // shard_bytes + 1))
    remaining = passages.join(broadcast_owners, "owner", "left_anti").withColumn(
        "shard", shard
    )
    return matches.union(
        _match_by_shard(remaining, min_words, slice_bytes=8 * shard_bytes)
    )


def _match_with_broadcast(passages: DataFrame, min_words: int) -> DataFrame:
    """Build each shard's automaton in a task and broadcast it, so streamed passages need no shuffle."""

    def build_shard(shard: pa.Table) -> Columns:
        return shard["shard"][:1], [pickle.dumps(_build_automaton(shard))]

    def match_chunk(chunk: pa.RecordBatch) -> Columns:
        return _find_maximal_matches(automata.value, chunk.to_pylist(), min_words)

    shards = map_groups(
        passages.filter("is_reference"),
        ["shard"],
        build_shard,
        "shard long, data binary",
    )
    automata = passages.sparkSession.sparkContext.broadcast(
        {shard: pickle.loads(data) for shard, data in shards.collect()}
    )
    return map_texts(passages.filter("is_streamed"), match_chunk, _MATCH_SCHEMA)


def _match_by_shard(passages: DataFrame, min_words: int, slice_bytes: int) -> DataFrame:
    """Match each shard's streamed passages in slices, replicating its references to every slice."""

    def match_group(group: pa.Table) -> Columns:
        automata = {
            group["shard"][0].as_py(): _build_automaton(
                group.filter(group["is_reference"])
            )
        }
        return _find_maximal_matches(
            automata, group.filter(group["is_streamed"]).to_pylist(), min_words
        )

    shard_sizes = (
        passages.filter("is_streamed")
        .groupBy("shard")
        .agg(F.sum("bytes").alias("size"))
    )
    large_shards = materialize(shard_sizes.filter(col("size") >= slice_bytes))
    replicated = (
        join_groups(passages, large_shards, "shard", "left")
        .withColumn("slices", F.expr(f"nvl(size, 0) div {slice_bytes} + 1"))
        .withColumn("own", pmod(xxhash64("doc_id", "start"), "slices"))
        .withColumn(
            "slice",
            F.expr("explode(if(is_reference, sequence(0, slices - 1), array(own)))"),
        )
        .withColumn("is_streamed", F.expr("is_streamed AND slice = own"))
        .select(
            "shard", "slice", "doc_id", "start", "text", "is_reference", "is_streamed"
        )
    )
    return map_groups(replicated, ["shard", "slice"], match_group, _MATCH_SCHEMA)


def _merge_spans(spans: DataFrame, keys: list[str]) -> DataFrame:
    """Merge overlapping or adjacent spans for each key."""
    window_spec = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    group_start = when(
        prev_max_end.isNull() | (prev_max_end < col("start")), col("start")
    )
    return (
        spans.withColumn("opens", group_start)
        .select(*keys, F.max("opens").over(window_spec).alias("start"), "end")
        .groupBy(*keys, "start")
        .agg(F.max("end").alias("end"))
    )


def _complement_spans(spans: Column, end: Column) -> Column:
    """Return the ranges from 0 to ``end`` that ``spans`` does not cover."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], end)
    return zip_with(starts, ends, lambda a, b: struct(a.alias("start"), b.alias("end")))


def _compute_anchors(chunk: pa.RecordBatch, window: int, anchor_words: int) -> Columns:
    """Return one row per run of consecutive windows with the same anchor, with its word span."""
    words = arrays.tokenise_words(text_bytes(chunk))
    min_hashes = arrays.rolling_hashes(words.hashes, anchor_words)
    covered = 1
    while step := min(covered, window - anchor_words + 1 - covered):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step

    windows = words.run_starts(window)
    anchors = min_hashes[windows]
    rows = words.rows[windows]
    is_run_start = np.ones(len(windows), bool)
    is_run_start[1:] = (anchors[1:] != anchors[:-1]) | (rows[1:] != rows[:-1])
    run_starts = np.flatnonzero(is_run_start)
    rows = rows[run_starts]
    origins = chunk["start"].to_numpy()[rows]
    starts = origins + windows[run_starts] - words.bounds[rows]
    ends = starts + np.diff(run_starts, append=len(windows)) + window - 1
    return (
        anchors[run_starts].view(np.int64),
        chunk["doc_id"].take(rows),
        origins,
        starts,
        ends,
    )


def _slice_passages(chunk: pa.RecordBatch) -> Columns:
    words = arrays.tokenise_words(text_bytes(chunk))
    rows = np.repeat(np.arange(len(chunk)), chunk["cuts"].value_lengths())
    owners, owner_ids, starts, ends = chunk["cuts"].flatten().flatten()
    offsets = words.bounds[rows] - chunk["origin"].to_numpy()[rows]
    spans = zip(
        words.starts[offsets + starts.to_numpy()],
        words.ends[offsets + ends.to_numpy() - 1],
    )
    texts = [words.units[start:end].tobytes() for start, end in spans]
    return owners, owner_ids, chunk["doc_id"].take(rows), starts, texts


def _build_automaton(references: pa.Table) -> SuffixAutomaton:
    first_id_by_text: dict[bytes, int] = {}
    for doc_id, text in sorted(
        zip(references["doc_id"].to_pylist(), text_bytes(references))
    ):
        first_id_by_text.setdefault(text, doc_id)
    automaton = SuffixAutomaton()
    for text, doc_id in first_id_by_text.items():
        automaton.add(text.split(), doc_id)
    return automaton


def _find_maximal_matches(
    automata: dict[int, SuffixAutomaton], passages: list[dict], min_words: int
) -> Columns:
    """Return maximal matches against earlier documents, as spans in each passage's own document."""
    matches = []
    for passage in passages:
        automaton = automata[passage["shard"]]
        doc_id = passage["doc_id"]
        origin = passage["start"]
        lengths = np.array(
            [*automaton.match_lengths(passage["text"].split(), doc_id), 0]
        )
        for last in np.flatnonzero(
            (lengths[:-1] >= min_words) & (lengths[1:] <= lengths[:-1])
        ):
            matches.append(
                (doc_id, origin + last + 1 - lengths[last], origin + last + 1)
            )
    return list(np.array(matches, np.int64).reshape(-1, 3).T)
