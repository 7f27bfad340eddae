"""Score invoices, stored features and precomputed feature vectors with trained models."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import reduce
from itertools import batched
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    explode,
    expr,
    get,
    isnull,
    lit,
    when,
)

from tallyhawk.functions.times import timestamp_literal
from tallyhawk.operators.features import FeatureSet, add_features
from tallyhawk.operators.forest import (
    MAX_FORESTS_AT_ONCE,
    Forest,
    mean_path_length,
    mean_path_length_by_choice,
    raw_score,
)
from tallyhawk.operators.lookups import Lookups
from tallyhawk.operators.sizing import repartition_if_small
from tallyhawk.sources.scratch import materialize

_CHOICE = "_bundle"


@dataclass(frozen=True)
class Bundle:
    """All model artifacts needed for scoring, frozen at training time. Versions sort from oldest to newest."""

    version: str
    published_at: datetime
    feature_set: FeatureSet
    lookups: Lookups
    forest: Forest
    contamination: float
    threshold: float
    training: Mapping[str, Any] = field(default_factory=dict)


@dataclass(frozen=True)
class Models:
    """The `published` timestamp of each model version, and a function to `load` the bundles of given versions."""

    published: Mapping[str, datetime]
    load: Callable[[Sequence[str]], list[Bundle]]

    @classmethod
    def of(cls, bundles: Iterable[Bundle]) -> "Models":
        """Create an instance from bundles that are already loaded."""
        by_version = {bundle.version: bundle for bundle in bundles}
        published = {
            version: bundle.published_at for version, bundle in by_version.items()
        }
        return cls(
            published, lambda versions: [by_version[version] for version in versions]
        )

    def in_groups(
        self, versions: Iterable[str], func: Callable[[list[Bundle]], DataFrame]
    ) -> DataFrame:
        """Apply `func` to the versions' bundles in small groups and union the results.

        Each group's result is materialized before the next is loaded, so memory does not grow with the version count.
        """
        *earlier_groups, last_group = [
            *batched(sorted(versions), MAX_FORESTS_AT_ONCE)
        ] or [()]
        results = [materialize(func(self.load(group))) for group in earlier_groups]
        return reduce(DataFrame.unionByName, results, func(self.load(last_group)))


def score_invoices(invoices: DataFrame, bundle: Bundle) -> DataFrame:
    """Add the features, `raw_score`, `anomaly_score` and `is_flagged`. Supports streaming, as nothing is refitted."""
    features = add_features(
        repartition_if_small(invoices), bundle.lookups, bundle.feature_set
    )
    return apply_threshold(add_raw_score(features, bundle.forest), bundle.threshold)


def add_raw_score(features: DataFrame, forest: Forest) -> DataFrame:
    """Add the forest's `raw_score`. The input must have the forest's feature columns."""
    return features.withColumn(
        "raw_score", raw_score(mean_path_length(features.sparkSession, forest))
    )


def apply_threshold(scored: DataFrame, threshold: float | Column) -> DataFrame:
    """Add `anomaly_score` (the raw score minus the threshold) and `is_flagged` (1 where that is positive)."""
    anomaly_score = col("raw_score") - threshold
    return scored.withColumns(
        {"anomaly_score": anomaly_score, "is_flagged": (anomaly_score > 0).cast("int")}
    )


def filter_flagged(scored: DataFrame) -> DataFrame:
    """Return the flagged rows with their `raw_score`. A plain filter would make Spark evaluate the forest twice."""
    score_if_flagged = when(col("is_flagged") == 1, array("raw_score"))
    return scored.withColumn("raw_score", explode(score_if_flagged)).drop(
        "anomaly_score", "is_flagged"
    )


def predict_vectors(requests: DataFrame, models: Models) -> DataFrame:
    """Score each distinct request's `feature_values` with its requested `model_version`.

    `status` is "unknown_model", "bad_width" or "ok". Only "ok" rows have an `anomaly_score` and a `prediction`
    (-1 for an anomaly, 1 otherwise); an invalid request never fails the job.
    """

    def predict(df: DataFrame, bundles: list[Bundle]) -> DataFrame:
        expected_width = _at(
            _CHOICE, [len(bundle.feature_set.columns) for bundle in bundles], "int"
        )
        has_valid_width = array_size("feature_values") == expected_width
        status = (
            when(isnull(_CHOICE), "unknown_model")
            .when(has_valid_width, "ok")
            .otherwise("bad_width")
        )
        validated = df.withColumns(
            {"status": status, _CHOICE: when(has_valid_width, col(_CHOICE))}
        )
        return _score_with_selected_bundle(validated, bundles, col("feature_values"))

    return _score_by_version(requests.distinct(), models, predict).withColumn(
        "prediction", expr("1 - 2 * is_flagged")
    )


def score_with_live_model(
    features: DataFrame, models: Models, timestamp_col: str, scorable: Column
) -> DataFrame:
    """Add the latest `model_version` as of each row's `timestamp_col`, and its scores where `scorable` is true."""

    def score(df: DataFrame, bundles: list[Bundle]) -> DataFrame:
        vectors = (
            when(col(_CHOICE) == i, array(*bundle.feature_set.columns))
            for i, bundle in enumerate(bundles)
        )
        masked = df.withColumn(_CHOICE, when(scorable, col(_CHOICE)))
        return _score_with_selected_bundle(
            masked, bundles, coalesce(*vectors, lit(None))
        )

    versions = sorted(models.published)
    live_index = _last_match_index(
        [
            col(timestamp_col) >= timestamp_literal(models.published[version])
            for version in versions
        ]
    )
    return _score_by_version(
        features.withColumn("model_version", _at(live_index, versions, "string")),
        models,
        score,
    )


def _score_by_version(
    df: DataFrame, models: Models, score: Callable[[DataFrame, list[Bundle]], DataFrame]
) -> DataFrame:
    """Pass each row to `score` once, with a bundle list and its `model_version`'s index in that list in `_CHOICE`.

    If the versions do not fit in one group, only those referenced by the input are loaded.
    """

    def score_group(group_df: DataFrame, bundles: list[Bundle]) -> DataFrame:
        bundle_index = _last_match_index(
            [col("model_version") == bundle.version for bundle in bundles]
        )
        return score(group_df.withColumn(_CHOICE, bundle_index), bundles)

    if len(models.published) <= MAX_FORESTS_AT_ONCE:
        return score_group(df, models.load(sorted(models.published)))
    # Sort by version so that each group's scan can skip the other groups' rows.
    materialized = materialize(df.sortWithinPartitions("model_version"))
    version = col("model_version")
    is_known = version.isin(*models.published).eqNullSafe(True)
    used_versions = [
        name
        for (name,) in materialized.filter(is_known)
        .select(version)
        .distinct()
        .collect()
    ]
    scored = models.in_groups(
        used_versions,
        lambda bundles: score_group(
            materialized.filter(version.isin([bundle.version for bundle in bundles])),
            bundles,
        ),
    )
    return scored.unionByName(score_group(materialized.filter(~is_known), []))


def _score_with_selected_bundle(
    df: DataFrame, bundles: Sequence[Bundle], vector: Column
) -> DataFrame:
    """Score each row's vector with the bundle indexed by its `_CHOICE` column, unless that is null."""
    forests = [bundle.forest for bundle in bundles]
    path_length = mean_path_length_by_choice(
        df.sparkSession, forests, col(_CHOICE), vector
    )
    threshold = _at(_CHOICE, [bundle.threshold for bundle in bundles], "double")
    return apply_threshold(
        df.withColumn("raw_score", raw_score(path_length)), threshold
    ).drop(_CHOICE)


def _last_match_index(conditions: Sequence[Column]) -> Column:
    """Return the index of the last true condition, or null if none is true."""
    matches = [
        when(condition, position) for position, condition in enumerate(conditions)
    ]
    return coalesce(*reversed(matches), lit(None).cast("int"))


def _at(position: Column | str, constants: list, sql_type: str) -> Column:
    """Return the constant at `position`, or null if `position` is null."""
    return get(lit(constants).cast(f"array<{sql_type}>"), position)
