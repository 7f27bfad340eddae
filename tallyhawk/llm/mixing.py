"""Mixing sources to target weights by capped water-filling, with built-in functions only.

`plan_mix` works on word counts and ends in one row per source. How often a document is taken is then a function of
that row and the document's id, so the texts themselves are never sorted or grouped.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    nanvl,
    regexp_count,
    struct,
    try_divide,
    when,
)

from tallyhawk.functions.draws import SeededRandom
from tallyhawk.operators.joins import join_lookup
from tallyhawk.operators.ordering import number_summary_rows
from tallyhawk.operators.sizing import repartition_if_small
from tallyhawk.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixPlan:
    """A planned mix of the documents whose `sizes` it holds.

    `sources` has each source's `source_size`, `target`, `whole_epochs` and `last_draw`: documents whose seeded draw
    is at most that are taken once more.
    """

    sizes: DataFrame
    sources: DataFrame
    seed: int

    def report(self) -> DataFrame:
        """Per input row: `doc_id`, `size`, `source_size`, `target`, `taken` (size × repeats), `source`, `repeats`."""
        taken = (col("size") * col("repeats")).alias("taken")
        return self._with_repeats(self.sizes).select(
            "doc_id", "size", "source_size", "target", taken, "key.source", "repeats"
        )

    def apply(self, documents: DataFrame) -> DataFrame:
        """The mixed corpus: each row, with all its columns, as often as the mix takes it."""
        rows = documents.select(
            "doc_id", _null_safe_source_key(), struct("*").alias("row")
        )
        return (
            self._with_repeats(rows)
            .select("row", explode(array_repeat(lit(0), "repeats")))
            .select("row.*")
        )

    def _with_repeats(self, rows: DataFrame) -> DataFrame:
        once_more = when(_sampling_key(self.seed) <= col("last_draw"), 1).otherwise(0)
        joined = join_lookup(rows, self.sources, ["key"], "inner", row_id="doc_id")
        return joined.withColumn("repeats", col("whole_epochs") + once_more)


def plan_mix(
    documents: DataFrame,
    weights: DataFrame | Sequence[float],
    *,
    budget_share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 42,
) -> MixPlan:
    """Decide how often to take each document (`doc_id`, `text`, `source`) so that sources get their share of words.

    `weights` is a table of `source` and `weight`, or a list that is dealt out, repeating, to the sources in code point
    order with null last. Sources share `budget_share` of all words by weight. No target exceeds `max_epochs` times its
    source's size; the excess goes to the other sources, and is dropped only when all are at their limit.

    Each document is taken once per whole epoch. For the fraction that remains, documents are taken in a seeded order
    until the source is nearest its target, which it then misses by at most half a document. The result does not
    depend on partitioning.

    A null source is a source of its own. A null or empty text has size 0. A source without words, or without a
    positive weight, has target 0 and is not taken. Rows of one source with the same id, null included, all count and
    are drawn together. A very long text is counted whole. No other column is read, and no rows give an empty mix.
    """
    if budget_share < 0 or max_epochs <= 0:
        raise ValueError(
            "the budget must not be negative, and the epoch limit must be positive"
        )
    size = regexp_count(coalesce("text", lit("")), lit(WORD_PATTERN)).cast("long")
    sizes = materialize(
        repartition_if_small(documents, "doc_id").select(
            "doc_id", _null_safe_source_key(), size.alias("size")
        )
    )
    totals = sizes.groupBy("key").agg(
        F.sum("size").alias("source_size"), count("*").alias("n_rows")
    )
    sources = materialize(_with_weights(totals, weights))
    n_words, most_rows = sources.agg(F.sum("source_size"), F.max("n_rows")).first()

    limit = col("source_size") * float(max_epochs)
    level = _solve_words_per_weight(sources, limit, budget_share * (n_words or 0))
    target = least(limit, col("weight") * level)
    whole_epochs = coalesce(floor(try_divide(target, "source_size")), lit(0)).cast(
        "int"
    )
    targets = sources.select(
        "key", "source_size", target.alias("target"), whole_epochs.alias("whole_epochs")
    )
    last_draws = _find_sampling_cutoffs(
        sizes, targets, seed, n_bands=math.isqrt(most_rows or 1)
    )
    return MixPlan(sizes, materialize(targets.join(last_draws, "key", "left")), seed)


def _null_safe_source_key() -> Column:
    """Structs are equal when their fields are both null, so a null source joins like any other."""
    return struct(col("source").cast("string").alias("source")).alias("key")


def _sampling_key(seed: int) -> Column:
    return SeededRandom(seed, ["doc_id"]).uniform("mix")


def _with_weights(
    sources: DataFrame, weights: DataFrame | Sequence[float]
) -> DataFrame:
    if isinstance(weights, DataFrame):
        given = weights.groupBy(_null_safe_source_key()).agg(
            F.sum(col("weight").cast("double")).alias("weight")
        )
        weighted = sources.join(given, "key", "left")
    else:
        numbered = number_summary_rows(
            sources, [isnull("key.source"), "key.source"], "position"
        )
        turn = ((col("position") - 1) % len(weights)).cast("int")
        weighted = numbered.withColumn(
            "weight", get(lit([float(weight) for weight in weights]), turn)
        )
    return weighted.withColumn("weight", greatest(nanvl("weight", lit(0.0)), lit(0.0)))


def _solve_words_per_weight(sources: DataFrame, limit: Column, budget: float) -> float:
    """The words per unit of weight that sources below their limit get.

    Each pass clamps the sources that are over their limit and shares what is left among the others. The level only
    rises, and stops when a pass clamps no further source.
    """
    level = 0.0
    while True:
        is_clamped = col("weight") * level > limit
        sums = sources.agg(
            F.sum(when(is_clamped, limit)), F.sum(when(~is_clamped, col("weight")))
        )
        clamped_words, open_weight = sums.first()
        raised = (
            (budget - (clamped_words or 0.0)) / open_weight if open_weight else level
        )
        if raised <= level:
            return level
        level = raised


def _find_sampling_cutoffs(
    sizes: DataFrame, targets: DataFrame, seed: int, n_bands: int
) -> DataFrame:
    """For each source, the draw of the last document of its fractional epoch.

    Running totals over bands of the draw find the band in which the epoch ends, and only that band's documents are
    put in order. Either window sees about the square root of a source's rows.
    """
    draws = sizes.select("key", "size", _sampling_key(seed).alias("draw")).withColumn(
        "band", floor(col("draw") * n_bands)
    )
    wanted = targets.select(
        "key", expr("target - whole_epochs * source_size").alias("wanted")
    )

    def words_before(order: str) -> Column:
        return F.sum("words").over(Window.partitionBy("key").orderBy(order)) - col(
            "words"
        )

    bands = (
        draws.groupBy("key", "band")
        .agg(F.sum("size").alias("words"))
        .join(wanted, "key")
    )
    bands = bands.withColumn("wanted", col("wanted") - words_before("band"))
    last_bands = bands.filter("wanted > 0 AND wanted <= words").select(
        "key", "band", "wanted"
    )

    undecided = join_lookup(draws, last_bands, ["key", "band"], "inner", row_id="draw")
    undecided = undecided.groupBy("key", "wanted", "draw").agg(
        F.sum("size").alias("words")
    )
    decided = undecided.withColumn(
        "is_taken", words_before("draw") + col("words") / 2 <= col("wanted")
    )
    # Draws are multiples of 2^-53, so this is the greatest one below the band's first.
    before_band = F.min("draw") - 2.0**-53
    last_draw = coalesce(F.max(when(col("is_taken"), col("draw"))), before_band)
    return decided.groupBy("key").agg(last_draw.alias("last_draw"))
