"""Tests that water-filling allocation matches an exact reference and that sampling meets per-source targets."""

import random
from collections import Counter
from fractions import Fraction

import pytest

from tallyhawk.llm.mixing import plan_mix
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    reference_tokenize,
    collect_sorted_tuples,
)
from tests.support import collect_records


def corpus():
    """Return a skewed corpus with one dominant source and several small ones that successively hit the epoch cap."""
    rng = random.Random(0)
    sources = (
        ["big"] * 400
        + ["Z"] * 8
        + ["mid"] * 120
        + ["é"] * 70
        + ["😀"] * 40
        + [None] * 60
    )
    return [
        (i, "w " * rng.randint(0, 60), "aa", source) for i, source in enumerate(sources)
    ] + [(-1, " ", "aa", "￿")]


def reference_targets(sizes, weights, budget, max_epochs=3):
    targets = {}
    while remaining_sources := sizes.keys() - targets.keys():
        level = Fraction(
            budget - sum(targets.values()),
            sum(weights[source] for source in remaining_sources),
        )
        capped_targets = {
            s: max_epochs * sizes[s]
            for s in remaining_sources
            if level * weights[s] > max_epochs * sizes[s]
        }
        targets |= capped_targets or {
            source: level * weights[source] for source in remaining_sources
        }
    return targets


def test_targets_match_water_filling_and_are_met_within_half_a_document(
    spark, any_scale
):
    rows, sizes = corpus(), Counter()
    for _, text, _, source in rows:
        sizes[source] += len(reference_tokenize(text))
    weights = dict(zip(["Z", "big", "mid", "é", "￿", "😀", None], [5, 2, 1] * 3))
    targets = reference_targets(sizes, weights, sizes.total())
    assert (
        targets["Z"] == 3 * sizes["Z"]
        and targets["é"] == 3 * sizes["é"]
        and targets["big"] < sizes["big"]
    )

    report = collect_records(plan_mix(documents(spark, rows), [5, 2, 1]).report())
    sampled_sizes = Counter()
    assert sorted((row["doc_id"], row["size"]) for row in report) == sorted(
        (r[0], r[1].count("w")) for r in rows
    )
    for row in report:
        assert (row["source_size"], row["target"]) == (
            sizes[row["source"]],
            pytest.approx(targets[row["source"]]),
        )
        assert row["taken"] == row["size"] * row["repeats"] and row["repeats"] <= 3
        sampled_sizes[row["source"]] += row["taken"]
    assert all(
        abs(sampled_sizes[source] - target) <= 30 for source, target in targets.items()
    )


def test_mix_matches_report_regardless_of_partitioning_and_varies_with_seed(spark):
    docs_df = documents(spark, corpus())
    repeats = Counter(
        dict(
            collect_sorted_tuples(
                plan_mix(docs_df, [5, 2, 1]).report(), "doc_id", "repeats"
            )
        )
    )
    mixed_df = plan_mix(docs_df.repartition(5), [5, 2, 1]).apply(docs_df)
    assert (
        mixed_df.columns == docs_df.columns
        and Counter(row.doc_id for row in mixed_df.collect()) == repeats
    )
    assert dict(
        collect_sorted_tuples(
            plan_mix(docs_df, [5, 2, 1], seed=1).report(), "doc_id", "repeats"
        )
    ) != dict(repeats)


def test_handles_edge_case_rows_with_weights_table_and_infeasible_budget(spark):
    rows = [
        *make_edge_case_rows(),
        (1, "not weighted", None, "other"),
        (2, "weighted zero", None, "zero"),
    ]
    weights_df = spark.createDataFrame(
        [(None, 1.0), ("zero", 0.0), ("absent", 9.0)], "source string, weight double"
    )
    report = collect_records(
        plan_mix(
            documents(spark, rows), weights_df, budget_share=5, max_epochs=2
        ).report()
    )
    assert sorted(row["size"] for row in report) == sorted(
        len(reference_tokenize(row[1])) for row in rows
    )
    assert all(row["repeats"] == (2 if row["source"] is None else 0) for row in report)


def test_empty_input_returns_empty_mix(spark):
    empty_df = documents(spark, [])
    mix = plan_mix(empty_df, [1])
    assert mix.report().collect() == mix.apply(empty_df).collect() == []
