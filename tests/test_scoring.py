"""Tests for scoring with multiple published model versions."""

from dataclasses import replace
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql.functions import col, lit, timestamp_micros

from tallyhawk.operators import scoring
from tallyhawk.operators.features import (
    COMPACT_FEATURE_SET,
    FULL_FEATURE_SET,
    add_features,
    add_feature_variants,
)
from tallyhawk.operators.forest import MAX_FORESTS_AT_ONCE
from tallyhawk.operators.lookups import fit_lookups
from tallyhawk.operators.scoring import (
    Models,
    add_raw_score,
    predict_vectors,
    score_with_live_model,
)
from tallyhawk.plans.evaluation import backtest_models
from tallyhawk.schemas import FEATURES
from tallyhawk.sources.bundles import read_models, read_latest_bundle
from tallyhawk.sources.tables import read_table
from tests.support import assert_same_rows, collect_column, collect_records


@pytest.fixture(scope="module")
def bundle(spark, hostile_dir):
    return read_latest_bundle(spark, hostile_dir)


@pytest.fixture
def loads():
    return []


@pytest.fixture
def daily_models(bundle, loads):
    """Return 300 single-tree model versions, published daily from 1970-01-01. Load calls are recorded in `loads`."""

    def load(versions):
        loads.append(list(versions))
        return [
            replace(
                bundle,
                version=v,
                forest=bundle.forest.trees(int(v) % 97, int(v) % 97 + 1),
            )
            for v in versions
        ]

    return Models(
        {
            f"{day:03d}": datetime(1970, 1, 1, tzinfo=UTC) + timedelta(day)
            for day in range(300)
        },
        load,
    )


def test_loads_only_requested_versions_in_bounded_groups(spark, daily_models, loads):
    versions = [f"{29 * i:03d}" for i in range(MAX_FORESTS_AT_ONCE + 2)]
    rows = [
        (i, version, [1.0] * len(FEATURES))
        for i, version in enumerate([*versions, *versions, "unknown", None])
    ]
    requests = spark.createDataFrame(
        rows + rows[:3], "id long, model_version string, feature_values array<double>"
    )
    predicted = collect_column(
        predict_vectors(requests, daily_models), "raw_score", order="id"
    )
    assert sum(loads, []) == versions and max(map(len, loads)) == MAX_FORESTS_AT_ONCE

    features_df = spark.range(1).withColumns({name: lit(1.0) for name in FEATURES})
    expected = [
        add_raw_score(features_df, model.forest).first().raw_score
        for model in daily_models.load(versions)
    ]
    assert len(set(expected)) > 1 and predicted == [*expected, *expected, None, None]


def test_live_model_is_latest_published_as_of_timestamp(spark, daily_models):
    day_us = 86_400 * 10**6
    times_df = spark.createDataFrame(
        [(-1,), (0,), (7 * day_us - 1,), (7 * day_us,), (999 * day_us,)], "micros long"
    )
    df = times_df.withColumns(
        {"at": timestamp_micros("micros"), **{name: lit(1.0) for name in FEATURES}}
    )
    scored = (
        score_with_live_model(df, daily_models, "at", scorable=col("micros") != 0)
        .orderBy("micros")
        .collect()
    )
    assert [row.model_version for row in scored] == [None, "000", "006", "007", "299"]
    assert [row.raw_score is not None for row in scored] == [
        False,
        False,
        True,
        True,
        True,
    ]


def test_grouped_backtest_matches_single_pass(spark, hostile_dir, monkeypatch):
    ledger = read_table(spark, hostile_dir, "invoices")
    models = read_models(spark, hostile_dir)
    expected = collect_records(backtest_models(ledger, models))
    monkeypatch.setattr(scoring, "MAX_FORESTS_AT_ONCE", 2)
    assert_same_rows(collect_records(backtest_models(ledger, models)), expected)


def test_rejects_all_requests_when_no_models_exist(spark, hostile_dir):
    rejected_df = predict_vectors(
        read_table(spark, hostile_dir, "inference_requests"), Models.of([])
    )
    assert rejected_df.select("status", "prediction").distinct().collect() == [
        ("unknown_model", None)
    ]


def test_feature_variants_match_individually_computed_features(
    spark, any_scale, hostile_dir, bundle
):
    batches = read_table(spark, hostile_dir, "new_invoices")
    variants = {
        "frozen": (bundle.lookups, FULL_FEATURE_SET),
        "fresh": (fit_lookups(batches.limit(40)), COMPACT_FEATURE_SET),
    }
    combined_df = add_feature_variants(batches, variants)
    for name, (lookups, feature_set) in variants.items():
        expected_df = add_features(batches, lookups, feature_set)
        assert_same_rows(
            collect_records(combined_df.select(*batches.columns, f"{name}.*")),
            collect_records(expected_df),
        )
