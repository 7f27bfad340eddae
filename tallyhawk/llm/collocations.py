"""Collocation mining: find phrases that are frequent relative to their parts at every split point."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    expr,
    lit,
    sequence,
    size,
    when,
)

from tallyhawk.llm.phrase_graph import PhraseGraph, build_phrase_graph, word_ngrams
from tallyhawk.operators.joins import join_lookup, join_skewed
from tallyhawk.operators.ordering import get_top_n_rows
from tallyhawk.sources.scratch import materialize

# The score of a phrase whose parts only ever occur together.
MAX_SCORE = 1_000_000


def mine_collocations(
    documents: DataFrame,
    *,
    max_words: int = 4,
    min_count: int = 30,
    nested_percent: int = 80,
    top: int = 2000,
) -> DataFrame:
    """Return the `top` phrases per language that have 2 to `max_words` words and occur at least `min_count` times.

    Only `text` and `lang` are read, so other column names cannot collide. See `build_phrase_graph` for how phrases
    are counted and `rank_collocations` for the output schema.

    A null `lang` is treated as `und`, and a null or blank text has no words. Long texts are not truncated, and
    overlapping occurrences and duplicate rows are all counted. The result is empty if the input is empty or has no
    frequent phrases.
    """
    graph = build_phrase_graph(documents, edge_words=max_words, min_count=min_count)
    return rank_collocations(graph, nested_percent=nested_percent, top=top)


def rank_collocations(
    graph: PhraseGraph, *, nested_percent: int = 80, top: int = 2000
) -> DataFrame:
    """Score and rank a graph's phrases, returning `lang`, `rank` (1-based), `phrase`, `a`, `l`, `r`, `n` and `score`.

    `a` is the phrase count and `n` is the language's total word count. Each split gives two parts with counts `l` and
    `r`, and is scored by the Dice coefficient 2a / (l + r), in millionths and rounded down. The lowest-scoring split
    is used, with ties going to the earliest. A phrase is dropped if a longer phrase containing it has at least
    `nested_percent` percent of its count.

    Ranking ties are broken by `a` descending, then by phrase in byte order.
    """
    counts = materialize(graph.counts())
    phrases = counts.filter("n_words >= 2").selectExpr(
        "lang", "phrase", "split(phrase, ' ') AS words", "weight AS a"
    )
    scored = materialize(
        _score_weakest_splits(
            _drop_nested_phrases(phrases, graph.edge_words, nested_percent), counts
        )
    )
    ranked = get_top_n_rows(scored, ["lang"], [-col("score"), -col("a"), "phrase"], top)
    word_totals = counts.filter("n_words = 0").selectExpr("lang", "weight AS n")
    with_totals = join_lookup(ranked, word_totals, ["lang"], "inner", row_id="phrase")
    return with_totals.selectExpr(
        "lang", "bigint(rank) AS rank", "phrase", "a", "l", "r", "n", "score"
    )


def _drop_nested_phrases(
    phrases: DataFrame, max_words: int, nested_percent: int
) -> DataFrame:
    ngrams = (
        when(size("words") > n, word_ngrams("words", n)).otherwise(array())
        for n in range(2, max_words)
    )
    nested = phrases.select(
        "lang",
        explode(concat(array().cast("array<string>"), *ngrams)).alias("phrase"),
        "a",
    )
    parent_counts = nested.groupBy("lang", "phrase").agg(F.max("a").alias("host"))
    is_standalone = f"host IS NULL OR 100 * {_widen_count('host')} < {nested_percent} * {_widen_count('a')}"
    return (
        phrases.join(parent_counts, ["lang", "phrase"], "left")
        .filter(is_standalone)
        .drop("host")
    )


def _score_weakest_splits(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    splits = phrases.withColumn(
        "k", explode(sequence(lit(1), size("words") - 1))
    ).selectExpr(
        "lang",
        "phrase",
        "a",
        "k",
        "substring_index(phrase, ' ', k) AS l_part",
        "substring_index(phrase, ' ', k - size(words)) AS r_part",
    )
    joined = splits
    for side in "lr":
        part_counts = counts.selectExpr(
            "lang", f"phrase AS {side}_part", f"weight AS {side}"
        )
        joined = join_skewed(
            joined,
            part_counts,
            ["lang", f"{side}_part"],
            "inner",
            row_id="phrase",
            same_keys=splits,
        )
    score = f"{2 * MAX_SCORE} * {_widen_count('a')} DIV ({_widen_count('l')} + r)"
    min_splits = joined.groupBy("lang", "phrase", "a").agg(
        expr(f"min(struct({score} AS score, k, l, r)) AS cut")
    )
    return min_splits.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def _widen_count(count_col: str) -> str:
    """Return SQL that casts a count to decimal so that multiplying it does not overflow."""
    return f"cast({count_col} AS decimal(20, 0))"
