"""Score thresholds and ranking metrics, grouped by `keys` or computed over the whole table if there are no keys.

Ranking metrics use only rows with a score and an `is_anomaly` label of 0 or 1. The exact metrics all aggregate the
output of `build_threshold_table`, so any number of them can share a single ranking.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    inline,
    lit,
    percentile_approx,
    posexplode_outer,
    rank,
    struct,
    when,
)

from tallyhawk.operators.joins import join_lookup
from tallyhawk.operators.ordering import (
    add_running_aggregates,
    running_sum,
    get_top_n_rows,
)
from tallyhawk.operators.quantiles import RankedValues
from tallyhawk.operators.slicing import plan_slices

MIN_ROC_AUC = 0.85
REVIEW_DEPTHS = (50, 100, 200, 500)
SKETCH_ACCURACY = 10_000

_RANKED_SCORES = RankedValues(
    "score", position="selected_total - selected", size="selected_total"
)


def build_threshold_table(
    df: DataFrame,
    keys: Sequence[str] = (),
    score: str = "anomaly_score",
    *,
    numbered: bool = False,
    n_rows: int | None = None,
) -> DataFrame:
    """Return one row per group and distinct `score`, with `n_scored`, `n_positive` and `n_negative` counts.

    `selected`, `true_positives`, `false_positives` and, if `numbered`, `step_no` are running sums in descending score
    order, each with a `_total` column. Null scores produce a row with zero counts, so their group is preserved.
    Pass `n_rows` if the row count is already known.
    """
    label = "is_anomaly" if "is_anomaly" in df.columns else "NULL"
    count_conditions = {
        "n_scored": "true",
        "n_positive": f"{label} <=> 1",
        "n_negative": f"{label} <=> 0",
    }
    scores = df.selectExpr(
        *keys,
        f"{score} AS score",
        *(
            f"int({score} IS NOT NULL AND {condition}) AS {name}"
            for name, condition in count_conditions.items()
        ),
    )
    score_counts = scores.groupBy(*keys, "score").agg(
        *(F.sum(name).alias(name) for name in count_conditions)
    )
    slicing = plan_slices(scores, keys, [expr("-score")], n_rows)
    running_totals = {
        "selected": running_sum("n_scored"),
        "true_positives": running_sum("n_positive"),
        "false_positives": running_sum("n_negative"),
    }
    if numbered:
        return add_running_aggregates(
            score_counts,
            slicing,
            {**running_totals, "step_no": running_sum(expr("int(score IS NOT NULL)"))},
        )
    return add_running_aggregates(
        score_counts, slicing, running_totals, aggregated_from=scores
    )


def sum_or_zero(count_expr: str) -> Column:
    """Sum `count_expr` over a threshold table, returning 0 if the table is empty."""
    return expr(f"coalesce(sum({count_expr}), 0L)")


def roc_auc() -> Column:
    """Compute ROC-AUC over a threshold table, counting ties as half. Null unless both classes are present."""
    concordant_pairs = (
        "sum(n_positive * (false_positives_total - false_positives + n_negative / 2))"
    )
    return expr(
        f"try_divide({concordant_pairs}, double(sum(n_positive)) * sum(n_negative))"
    )


def average_precision() -> Column:
    """Compute non-interpolated average precision over a threshold table. Null if there are no positives."""
    precision = "try_divide(true_positives, true_positives + false_positives)"
    return expr(f"try_divide(sum(n_positive * {precision}), sum(n_positive))")


def threshold(contamination: float) -> Column:
    """Compute the interpolated `1 - contamination` quantile of all scored rows from a threshold table."""
    return _RANKED_SCORES.quantile(1 - contamination)


def count_above_threshold(contamination: float, count_col: str = "n_scored") -> Column:
    """Sum `count_col` over the threshold table rows whose score is strictly above `threshold`."""
    return coalesce(
        F.sum(when(_RANKED_SCORES.is_above(1 - contamination), col(count_col))), lit(0)
    )


def passes_gate(min_roc_auc: float = MIN_ROC_AUC) -> Column:
    """Return whether `roc_auc` meets the minimum for model promotion. A null `roc_auc` fails."""
    return coalesce(col("roc_auc") >= min_roc_auc, lit(False))


def evaluate_ranking(
    df: DataFrame, keys: Sequence[str] = (), score: str = "anomaly_score"
) -> DataFrame:
    """Compute label counts, exact ROC-AUC, average precision (`pr_auc`) and the promotion gate result per group."""
    metrics = (
        build_threshold_table(df, keys, score).groupBy(*keys).agg(*ranking_aggregates())
    )
    return metrics.withColumn("passes_gate", passes_gate())


def ranking_aggregates() -> list[Column]:
    """Return the aliased threshold table aggregates used by `evaluate_ranking`."""
    return [
        sum_or_zero("n_positive + n_negative").alias("n_labelled"),
        sum_or_zero("n_positive").alias("n_positive"),
        sum_or_zero("n_negative").alias("n_negative"),
        roc_auc().alias("roc_auc"),
        average_precision().alias("pr_auc"),
    ]


def compute_contamination_cutoff(
    df: DataFrame,
    keys: Sequence[str] = (),
    contamination: float = 0.03,
    score: str = "anomaly_score",
) -> DataFrame:
    """Compute each group's exact `threshold`, score count and number of scores above the threshold."""
    return (
        build_threshold_table(df.drop("is_anomaly"), keys, score)
        .groupBy(*keys)
        .agg(*cutoff_aggregates(contamination))
    )


def cutoff_aggregates(contamination: float) -> list[Column]:
    """Return the aliased threshold table aggregates used by `compute_contamination_cutoff`."""
    return [
        sum_or_zero("n_scored").alias("n_scores"),
        threshold(contamination).alias("threshold"),
        count_above_threshold(contamination).alias("n_above"),
    ]


def sweep_contamination(
    df: DataFrame, percentages: Sequence[int], score: str = "raw_score"
) -> DataFrame:
    """Compute the threshold, flagged row count, precision and recall for each contamination percentage."""
    metric_structs = [
        struct(
            lit(percentage).alias("contamination_pct"),
            threshold(percentage / 100).alias("threshold"),
            count_above_threshold(percentage / 100).alias("n_flagged"),
            count_above_threshold(percentage / 100, "n_positive").alias(
                "true_positives"
            ),
            count_above_threshold(percentage / 100, "n_negative").alias(
                "false_positives"
            ),
        )
        for percentage in percentages
    ]
    return (
        build_threshold_table(df, score=score)
        .agg(
            array(*metric_structs).alias("settings"),
            sum_or_zero("n_positive").alias("n_positive"),
        )
        .select(inline("settings"), "n_positive")
        .withColumn(
            "precision",
            expr("try_divide(true_positives, true_positives + false_positives)"),
        )
        .withColumn("recall", expr("try_divide(true_positives, n_positive)"))
        .drop("n_positive")
    )


def precision_recall_points(
    df: DataFrame, keys: Sequence[str] = (), score: str = "anomaly_score"
) -> DataFrame:
    """Compute each group's precision-recall curve, with one point per distinct score, numbered from the highest."""
    return build_threshold_table(
        df.filter(_has_score_and_label(score)), keys, score, numbered=True
    ).selectExpr(
        *keys,
        "step_no AS point_no",
        "score AS threshold",
        "selected AS n_selected",
        "true_positives",
        "true_positives / selected AS precision",
        "try_divide(true_positives, true_positives_total) AS recall",
    )


def precision_recall_at(
    df: DataFrame,
    keys: Sequence[str] = (),
    depths: Sequence[int] = REVIEW_DEPTHS,
    score: str = "anomaly_score",
) -> DataFrame:
    """Compute precision@k and recall@k on each group's labelled rows. Precision divides by k even in smaller groups."""
    top_rows = get_top_n_rows(
        df.filter(_has_score_and_label(score)),
        keys,
        [-col(score), "invoice_id"],
        max(depths),
    )
    positive_ranks = top_rows.filter("is_anomaly = 1").select(*keys, "rank")
    positive_flags = df.selectExpr(
        *keys, f"{score} IS NOT NULL AND is_anomaly = 1 AS is_positive"
    )
    hits_at_k = array(
        *(
            expr(f"struct({k:d} AS k, count_if(rank <= {k:d}) AS true_positives)")
            for k in depths
        )
    )
    return (
        positive_flags.unionByName(positive_ranks, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(hits_at_k.alias("hits"), count_if("is_positive").alias("n_positive"))
        .select(*keys, inline("hits"), "n_positive")
        .withColumn("precision", expr("true_positives / k"))
        .withColumn("recall", expr("try_divide(true_positives, n_positive)"))
        .drop("n_positive")
    )


def approximate_cutoff(
    df: DataFrame,
    keys: Sequence[str],
    contamination: float = 0.03,
    score: str = "anomaly_score",
) -> DataFrame:
    """Approximate `compute_contamination_cutoff` with a quantile sketch instead of a sort. Requires at least one key.

    The threshold is an observed score with a relative rank error of at most `1 / SKETCH_ACCURACY`. Both counts are exact.
    """
    cutoffs = df.groupBy(*keys).agg(
        percentile_approx(score, 1 - contamination, SKETCH_ACCURACY).alias("threshold")
    )
    return (
        join_lookup(df, cutoffs, keys)
        .groupBy(*keys)
        .agg(
            count(score).alias("n_scores"),
            F.max("threshold").alias("threshold"),
            count_if(col(score) > col("threshold")).alias("n_above"),
        )
    )


def approximate_roc_auc(
    df: DataFrame,
    keys: Sequence[str] = (),
    score: str = "anomaly_score",
    n_points: int = 1_000,
) -> DataFrame:
    """Estimate ROC-AUC to within about `1 / n_points` in one scan, without sorting the input. Label counts are exact.

    Each class's scores are summarized as `n_points` evenly spaced quantiles, which are then compared exactly.
    """
    quantile_levels = (
        f"array({', '.join(f'{(i + 0.5) / n_points}D' for i in range(n_points))})"
    )
    positive_score, negative_score = (
        f"if(is_anomaly = {label}, {score}, NULL)" for label in (1, 0)
    )
    sketches = df.groupBy(*keys).agg(
        expr(f"count({positive_score}) AS n_positive"),
        expr(f"count({negative_score}) AS n_negative"),
        expr(
            f"percentile_approx({positive_score}, {quantile_levels}, {SKETCH_ACCURACY}) AS positives"
        ),
        expr(
            f"percentile_approx({negative_score}, {quantile_levels}, {SKETCH_ACCURACY}) AS negatives"
        ),
    )
    group_cols = [*keys, "n_positive", "n_negative"]
    points = sketches.select(
        *group_cols,
        posexplode_outer(concat("positives", "negatives")).alias("i", "score"),
    )
    score_window = Window.partitionBy(*group_cols).orderBy("score")
    mid_rank = (rank().over(score_window) + count("*").over(score_window)) / 2
    rank_sum = f"sum(if(i < {n_points}, mid_rank, NULL))"
    return (
        points.withColumn("mid_rank", mid_rank)
        .groupBy(*group_cols)
        .agg(
            expr(
                f"({rank_sum} - {n_points * (n_points + 1) // 2}) / {n_points**2} AS roc_auc"
            )
        )
    )


def _has_score_and_label(score: str) -> str:
    return f"{score} IS NOT NULL AND is_anomaly IN (0, 1)"
