"""Evaluation jobs for validating a detector and tuning its hyperparameters."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    max_by,
    struct,
)

from tallyhawk.operators import metrics
from tallyhawk.operators.features import FULL_FEATURE_SET, add_feature_variants
from tallyhawk.operators.forest import (
    ForestParams,
    fit_forest,
    mean_path_length,
    raw_score,
)
from tallyhawk.operators.planting import MUTATIONS, plant_anomalies
from tallyhawk.operators.scoring import Bundle, Models, score_invoices
from tallyhawk.operators.sizing import repartition_if_small
from tallyhawk.operators.training import (
    bundle_detector,
    fit_detector,
    materialize_training_features,
)
from tallyhawk.schemas import INVOICE_FIELDS
from tallyhawk.session import run_concurrently
from tallyhawk.sources.bundles import load_bundle, publish_bundle
from tallyhawk.sources.scratch import materialize

FOREST_SIZES = (50, 100, 200, 400)


def evaluate_on_holdout(
    ledger: DataFrame, holdout: DataFrame, params: ForestParams = ForestParams()
) -> DataFrame:
    """Train on the ledger and report in-sample ("train") and out-of-sample ("holdout") metrics."""
    (features, lookups), holdout = run_concurrently(
        ledger.sparkSession,
        lambda: materialize_training_features(ledger),
        lambda: materialize(holdout),
    )
    detector = fit_detector(features, params=params)
    scores = materialize(
        score_invoices(holdout, bundle_detector(detector, lookups)).select(
            "raw_score", "is_anomaly"
        )
    )
    n_flagged = metrics.sum_or_zero(
        f"if(score > {detector.threshold!r}D, n_scored, 0)"
    ).alias("n_flagged")
    holdout_stats = metrics.build_threshold_table(scores, score="raw_score").agg(
        metrics.sum_or_zero("n_scored").alias("n_rows"),
        n_flagged,
        *metrics.ranking_aggregates(),
    )
    train_stats = vars(detector.metrics)
    splits = array(
        struct(
            lit("train").alias("split_name"),
            *(lit(stat).alias(name) for name, stat in train_stats.items()),
        ),
        struct(lit("holdout").alias("split_name"), *train_stats),
    )
    report = holdout_stats.withColumnRenamed("n_positive", "n_anomalies").select(
        inline(splits)
    )
    return report.withColumn("passes_gate", metrics.passes_gate())


def sweep_forest_sizes(
    ledger: DataFrame,
    sizes: Sequence[int] = FOREST_SIZES,
    params: ForestParams = ForestParams(),
) -> DataFrame:
    """Report the threshold, ROC AUC and `overlap` with the largest forest's flagged rows for each forest size.

    Each forest is a prefix of the next, so every tree is fitted and evaluated only once.
    """
    spark, sizes = ledger.sparkSession, sorted(set(sizes))
    features, _ = materialize_training_features(ledger)
    largest_forest = fit_forest(
        features, FULL_FEATURE_SET.columns, replace(params, n_trees=sizes[-1])
    )
    increments = {
        f"added_{stop}": mean_path_length(spark, largest_forest.trees(start, stop))
        * (stop - start)
        for start, stop in pairwise([0, *sizes])
    }
    scores = {
        size: raw_score(expr(f"({' + '.join(list(increments)[: i + 1])}) / {size}"))
        for i, size in enumerate(sizes)
    }
    by_size = materialize(
        _unpivot_model_scores(features.withColumns(increments), "n_trees", scores)
    )

    thresholds = metrics.build_threshold_table(by_size, ["n_trees"], "score").groupBy(
        "n_trees"
    )
    stats = materialize(
        thresholds.agg(
            *metrics.cutoff_aggregates(params.contamination),
            metrics.roc_auc().alias("roc_auc"),
        )
    )
    reference_threshold = stats.agg(max_by("threshold", "n_trees")).scalar()
    # `stats` has one row per forest size, so it is safe to broadcast.
    agreement = (
        by_size.filter(col("last_score") > reference_threshold)
        .join(broadcast(stats.select("n_trees", "threshold")), "n_trees")
        .groupBy("n_trees")
        .agg(expr("avg(int(score > threshold)) AS overlap"))
    )
    return stats.join(agreement, "n_trees", "left").selectExpr(
        "n_trees",
        "n_scores AS n_rows",
        "threshold",
        "n_above AS n_flagged",
        "roc_auc",
        "overlap",
    )


def backtest_models(ledger: DataFrame, models: Models) -> DataFrame:
    """Report each version's flag count, AUCs, quality gate and disagreements with the latest, on a labelled ledger."""
    latest = max(models.published)

    def backtest_group(bundles: list[Bundle]) -> DataFrame:
        if bundles[-1].version == latest:
            return _backtest(ledger, bundles)
        return _backtest(ledger, [*bundles, *models.load([latest])]).filter(
            col("model_version") != latest
        )

    return models.in_groups(models.published, backtest_group)


def _backtest(ledger: DataFrame, bundles: Sequence[Bundle]) -> DataFrame:
    """Compare each bundle with the last one. All bundles score a row in a single pass to avoid joining the results."""
    models = {f"model_{i}": bundle for i, bundle in enumerate(bundles)}
    variants = {
        name: (bundle.lookups, bundle.feature_set) for name, bundle in models.items()
    }
    features = add_feature_variants(repartition_if_small(ledger), variants)

    def anomaly_score(name: str, bundle: Bundle) -> Column:
        vector = array(*(f"{name}.{feature}" for feature in bundle.feature_set.columns))
        return (
            raw_score(mean_path_length(ledger.sparkSession, bundle.forest, vector))
            - bundle.threshold
        )

    scored = features.withColumns(
        {name: anomaly_score(name, bundle) for name, bundle in models.items()}
    )
    scores = {bundle.version: col(name) for name, bundle in models.items()}
    by_version = materialize(_unpivot_model_scores(scored, "model_version", scores))

    counts = by_version.groupBy("model_version").agg(
        expr("count(*) AS n_rows"),
        expr("count_if(score > 0) AS n_flagged"),
        expr("count_if((score > 0) != (last_score > 0)) AS n_disagree"),
    )
    ranking_metrics = metrics.evaluate_ranking(by_version, ["model_version"], "score")
    versions = ledger.sparkSession.range(1).select(
        explode(lit(list(scores))).alias("model_version")
    )
    report = versions.join(
        counts.join(ranking_metrics, "model_version"), "model_version", "left"
    )
    return (
        report.select(*counts.columns, "roc_auc", "pr_auc", "passes_gate")
        .fillna(0, counts.columns)
        .fillna(False)
    )


def verify_saved_bundles(
    invoices: DataFrame, models: Models, model_dir: str
) -> DataFrame:
    """Save and reload each bundle, then report the reloaded bundle's contents and its scores on the invoices."""
    spark = invoices.sparkSession

    def verify_bundle(original: Bundle) -> DataFrame:
        publish_bundle(spark, original, model_dir)
        bundle = load_bundle(spark, model_dir, original.version)
        return score_invoices(invoices, bundle).agg(
            lit(bundle.version).alias("model_version"),
            lit(list(bundle.feature_set.columns)).alias("feature_columns"),
            lit(bundle.threshold).alias("threshold"),
            lit(bundle.forest.n_trees).alias("n_trees"),
            lit(len(bundle.forest.nodes)).cast("bigint").alias("n_nodes"),
            lit(bundle.lookups.category_index.count())
            .cast("bigint")
            .alias("n_categories"),
            lit(bundle.lookups.vendor_counts.count()).cast("bigint").alias("n_vendors"),
            avg("raw_score").alias("mean_raw_score"),
            expr("count_if(is_flagged = 1) AS n_flagged"),
        )

    def verify_group(bundles: list[Bundle]) -> DataFrame:
        return reduce(
            DataFrame.union,
            run_concurrently(
                spark, *(partial(verify_bundle, bundle) for bundle in bundles)
            ),
        )

    return models.in_groups(models.published, verify_group)


def measure_injected_anomaly_recall(
    ledger: DataFrame, rate: float = 0.03, params: ForestParams = ForestParams()
) -> DataFrame:
    """Drop known anomalies, inject synthetic ones, train without labels, and report recall per anomaly type."""
    injected = plant_anomalies(ledger.filter("NOT is_anomaly <=> 1"), rate, params.seed)
    unlabelled = materialize(
        injected.selectExpr(
            *INVOICE_FIELDS, "if(planted, anomaly_type, 'untouched') AS kind"
        )
    )
    features, _ = materialize_training_features(unlabelled, keep=("invoice_id", "kind"))
    scores = fit_detector(features, params=params).scores
    all_kinds = ledger.sparkSession.range(1).select(
        explode(lit([*MUTATIONS, "untouched"])).alias("kind")
    )
    return (
        scores.unionByName(all_kinds, allowMissingColumns=True)
        .groupBy("kind")
        .agg(
            count("raw_score").alias("n_rows"),
            expr("count_if(is_flagged = 1) AS n_flagged"),
            avg("is_flagged").alias("flagged_share"),
            avg("raw_score").alias("mean_raw_score"),
        )
    )


def _unpivot_model_scores(
    df: DataFrame, model_col: str, scores: dict[int | str, Column]
) -> DataFrame:
    """Unpivot to one row per input row and model: the label, that model's `score` and the last model's `last_score`."""
    structs = (
        struct(lit(model).alias(model_col), score.alias("score"))
        for model, score in scores.items()
    )
    *_, last_score = scores.values()
    return df.select(
        "is_anomaly", last_score.alias("last_score"), inline(array(*structs))
    )
