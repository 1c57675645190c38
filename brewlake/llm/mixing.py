"""Mixing sources to target weights, in fixed-length blocks of words.

1. Each source's documents are laid end to end in a pseudorandom order and cut into blocks.
2. Every output shard draws how many of its slots each source fills.
3. A source's slots read its blocks through a pseudorandom permutation, a new one in each epoch.
4. Slots and blocks are joined by index.

All of this uses built-in functions on word counts, and all chance comes from hashes of the seed,
so reruns and repeated tasks agree. Texts are joined in only at the end.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    md5,
    pmod,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from brewlake.llm.documents import (
    let,
    deduplicate_by_id,
    extract_word_spans,
    texts_by_id,
    split_words,
)
from brewlake.llm.joins import broadcast_if_small, join_groups
from brewlake.operators.skew import with_global_row_number, running_total
from brewlake.sources.scratch import materialize

_SHUFFLE_ROUNDS = 48

# A source is summed up in 2 ** _RANGE_BITS ranges of its documents, side by side.
_RANGE_BITS = 12


@dataclass(frozen=True)
class MixConfig:
    """How much to take, as a share of all words, and how to cut and deal it."""

    budget: float = 1.0
    max_epochs: float = 2.0
    block_words: int = 1024
    shard_blocks: int = 8192
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.block_words, self.shard_blocks) < 1
            or min(self.budget, self.max_epochs) < 0
        ):
            raise ValueError(f"{self} has a size out of range")


@dataclass(frozen=True)
class MixPlan:
    """Which words go where.

    ``spans`` has a row for each stretch of a document in a slot: ``shard``, ``slot``, ``epoch``,
    ``offset`` in the block, ``doc_id``, and the words from ``start`` up to ``end``.
    """

    sizes: DataFrame
    sources: DataFrame
    spans: DataFrame

    def shares(self) -> DataFrame:
        """Per document: ``size``, its source's ``source_size`` and ``target``, and ``taken``."""
        sized = self.sizes.withColumnRenamed("size", "words")
        taken = self.spans.groupBy("doc_id").agg(expr("sum(end - start) AS taken"))
        return (
            join_groups(
                sized, self.sources.select("source", "size", "target"), "source"
            )
            .join(taken, "doc_id", "left")
            .selectExpr(
                "doc_id",
                "words AS size",
                "size AS source_size",
                "target",
                "nvl(taken, 0) AS taken",
            )
        )

    def blocks(self, docs: DataFrame) -> DataFrame:
        """The ``words`` in each ``shard`` and ``slot``."""
        wanted = self.spans.groupBy("doc_id").agg(
            collect_list(struct("shard", "slot", "offset", "start", "end")).alias(
                "spans"
            )
        )

        def cut(tokens: Column) -> Column:
            return transform(
                "spans",
                lambda s: s.withField(
                    "words", F.slice(tokens, s["start"] + 1, s["end"] - s["start"])
                ),
            )

        parts = (
            texts_by_id(docs)
            .join(wanted, "doc_id")
            .select(inline(let(split_words("text"), cut)))
        )
        in_order = sort_array(collect_list(struct("offset", "words")))
        return parts.groupBy("shard", "slot").agg(
            flatten(in_order["words"]).alias("words")
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """The mix with the columns of ``docs``: a row for each epoch that takes from a document.

        A document that is taken whole is unchanged. Of any other, ``text`` has the words taken.
        """
        taken = self.spans.groupBy("doc_id", "epoch", "doc_size").agg(
            sort_array(collect_list(struct("start", "end"))).alias("spans"),
            expr("sum(end - start) AS taken"),
        )
        taken = taken.selectExpr("doc_id", "if(taken < doc_size, spans, NULL) AS spans")
        taken = broadcast_if_small(
            materialize(taken), greatest(F.size("spans"), lit(1))
        )
        text, spans = col("row.text"), col("spans")
        text = when(spans.isNull(), text).otherwise(extract_word_spans(text, spans))
        rows = deduplicate_by_id(docs).select("doc_id", struct("*").alias("row"))
        rows = rows.join(taken, "doc_id").select(
            col("row").withField("text", text).alias("row")
        )
        return rows.select("row.*")


def plan_mix(
    docs: DataFrame, weights: DataFrame, recipe: MixConfig = MixConfig()
) -> MixPlan:
    """Plan a mix of ``docs`` by their ``source``, given a ``weight`` for each ``source``.

    Sources share the budget by weight. None gives more than ``max_epochs`` times its size; what it
    cannot give is shared among the others. Each source gives its target, rounded to a word, so its
    last block of an epoch and the last one taken may be short.

    Null is a source like any other. A source without a positive weight gives nothing, nor does a
    null or empty text. Rows with the same id are one document, and rows without an id are left out.
    """
    rows = deduplicate_by_id(docs.select("doc_id", "source", "text"))
    size = F.size(split_words("text")).cast("long")
    sizes = materialize(rows.select("doc_id", _source_key(), size.alias("size")))
    weights = weights.filter("weight > 0").groupBy(_source_key())
    sources = sizes.groupBy("source").agg(F.sum("size").alias("size"))
    sources = sources.join(
        weights.agg(expr("double(max(weight)) AS weight")), "source", "left"
    )
    sources = materialize(
        _with_draw_ranges(_with_targets(materialize(sources), recipe), recipe)
    )

    slots = _fill_slots(_sample_shard_counts(sources, recipe), sources, recipe)
    spans = (
        slots.join(_split_into_blocks(sizes, recipe), ["source", "index"])
        .filter("offset < room")
        .withColumn("end", expr("least(end, start + room - offset)"))
        .select(
            "shard", "slot", "epoch", "offset", "doc_id", "doc_size", "start", "end"
        )
    )
    return MixPlan(sizes, sources, spans)


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Weights from ``cycle``, dealt in turn to the sources in code point order, null last."""
    sources = materialize(docs.select("source").distinct())
    ranked = with_global_row_number(sources, "rank", [asc_nulls_last("source")])
    weight = lit([float(weight) for weight in cycle])[(col("rank") - 1) % len(cycle)]
    return ranked.select("source", weight.alias("weight"))


def permute_index(index: Column, count: Column, key: Column) -> Column:
    """The image of ``index`` under a pseudorandom permutation of 0 to ``count`` - 1.

    This is the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012). Each pass pairs every index
    with a partner and lets a hash decide whether the two swap, so it is a bijection for any count.
    """

    def swap_or_not(place: Column, turn: Column) -> Column:
        def decided(partner: Column) -> Column:
            swaps = xxhash64(key, turn, greatest(place, partner)) < 0
            return when(swaps, partner).otherwise(place)

        return let(pmod(pmod(xxhash64(key, turn), count) - place, count), decided)

    passes = sequence(lit(1), lit(_SHUFFLE_ROUNDS))
    return aggregate(passes, index.cast("long"), swap_or_not)


def _source_key() -> Column:
    """A key of fixed size that is never null, and differs between a null and an empty source."""
    name = coalesce(concat(lit("="), col("source").cast("string")), lit(""))
    return unhex(md5(name)).alias("source")


def _with_targets(sources: DataFrame, recipe: MixConfig) -> DataFrame:
    """Raise the words per unit of weight until the sources below their cap fill the budget."""
    cap = col("size") * float(recipe.max_epochs)
    level = 0.0
    while True:
        is_capped = col("weight") * level > cap
        total, capped_words, free_weight = sources.agg(
            F.sum("size"),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        raised = (
            (recipe.budget * total - (capped_words or 0)) / free_weight
            if free_weight
            else 0
        )
        if raised <= level:
            break
        level = raised
    target = least(coalesce(col("weight") * level, lit(0.0)), cap)
    quota = least(F.round(target).cast("long"), floor(cap))
    return sources.select(
        "source", "size", target.alias("target"), quota.alias("quota")
    )


def _with_draw_ranges(sources: DataFrame, recipe: MixConfig) -> DataFrame:
    """Add how many blocks each source gives, and number all those draws consecutively."""
    length = recipe.block_words
    sources = sources.withColumn("blocks", expr(f"(size + {length - 1}) div {length}"))
    draws = f"quota div size * blocks + (quota % size + {length - 1}) div {length}"
    sources = sources.withColumn("draws", expr(f"if(size = 0, 0, {draws})"))
    stretch = substring("source", 1, 1)
    return running_total(sources, "draws_end", col("draws"), [], ["source"], stretch)


def _sample_shard_counts(sources: DataFrame, recipe: MixConfig) -> DataFrame:
    """The ``count`` of each source in each shard: multinomial, given every source's total.

    Independent draws would let a source drift from its target or beyond its last epoch. So there
    is one ticket for each block that a source gives, and the tickets are dealt out at random.
    """
    total = sources.agg(F.sum("draws")).first()[0] or 1
    step = recipe.shard_blocks
    bundles = sources.filter("draws > 0").selectExpr(
        "source",
        "draws_end",
        f"explode(sequence(draws_end - draws, draws_end - 1, {step})) AS first",
    )
    tasks = min(
        total // step + 1, 4 * sources.sparkSession.sparkContext.defaultParallelism
    )
    tickets = bundles.repartition(tasks, "first").selectExpr(
        "source",
        f"explode(sequence(first, least(first + {step}, draws_end) - 1)) AS ticket",
    )
    place = permute_index(col("ticket"), lit(total).cast("long"), lit(recipe.seed))
    tickets = tickets.select("source", place.alias("place"))
    counts = tickets.groupBy(expr(f"place div {step} AS shard"), "source").count()
    so_far = Window.partitionBy("source").orderBy("shard")
    return counts.withColumn("drawn", F.sum("count").over(so_far)).repartition(
        tasks, "shard"
    )


def _fill_slots(counts: DataFrame, sources: DataFrame, recipe: MixConfig) -> DataFrame:
    """For each slot, the ``index`` of its source's block, and the words it has ``room`` for."""
    length = recipe.block_words
    slots = (
        counts.join(
            broadcast_if_small(sources.select("source", "size", "quota", "blocks")),
            "source",
        )
        .withColumn("draw", expr("explode(sequence(drawn - count, drawn - 1))"))
        .withColumns({"epoch": expr("draw div blocks"), "turn": expr("draw % blocks")})
    )
    # A source's short block stays last, so that the words before any draw follow from its number.
    turn = col("turn")
    full_blocks = expr(f"size div {length}")
    key = xxhash64(lit(recipe.seed), "source", "epoch")
    index = let(
        key, lambda bound: permute_index(turn, greatest(full_blocks, lit(1)), bound)
    )
    order = [xxhash64(lit(recipe.seed), "source", "draw"), "source", "draw"]
    return slots.select(
        "shard",
        (row_number().over(Window.partitionBy("shard").orderBy(*order)) - 1).alias(
            "slot"
        ),
        "source",
        "epoch",
        when(turn < full_blocks, index).otherwise(turn).alias("index"),
        expr(f"quota - epoch * size - turn * {length} AS room"),
    )


def _split_into_blocks(sizes: DataFrame, recipe: MixConfig) -> DataFrame:
    """The stretches of documents that make up each source's blocks."""
    length = recipe.block_words
    order = xxhash64(lit(recipe.seed), "doc_id")
    stretch = shiftright(order, 64 - _RANGE_BITS)
    laid_out = running_total(
        sizes.filter("size > 0"),
        "after",
        col("size"),
        ["source"],
        [order, "doc_id"],
        stretch,
    )
    indexes = (
        f"explode(sequence((after - size) div {length}, (after - 1) div {length}))"
    )
    return (
        laid_out.withColumn("index", expr(indexes))
        .withColumn("lead", expr(f"after - size - index * {length}"))
        .selectExpr(
            "source",
            "index",
            "doc_id",
            "size AS doc_size",
            "greatest(lead, 0) AS offset",
            "greatest(-lead, 0) AS start",
            f"least({length} - lead, size) AS end",
        )
    )
