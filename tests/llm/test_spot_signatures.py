"""Test spot signatures against a pure-Python reference, and grouping against brute-force pairwise comparison."""

import random
import string
from collections import Counter
from textwrap import wrap

import pytest
import regex

from tallyhawk.llm import spot_matching
from tallyhawk.llm.spot_matching import spot_groups
from tallyhawk.llm.spot_signatures import (
    ANCHORS,
    STOP_WORDS,
    SpotSignatureConfig,
    compare_texts,
)
from tallyhawk.sources.scratch import materialize
from tests.event_log import recorded_work
from tests.llm.support import (
    make_edge_case_texts,
    documents,
    sort_rows,
    make_synthetic_text,
    make_edge_case_rows,
    reference_component_ids,
    collect_sorted_tuples,
)


def reference_signatures(text, chain_words=4, distance=1):
    anchors, content_words, segments = [], [], [[]]
    for word in regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower()):
        if word in ANCHORS:
            anchors.append((word, len(content_words)))
            segments.append([])
        elif word not in STOP_WORDS:
            content_words.append(word)
            segments[-1].append((word, len(content_words)))
    anchors += [
        anchor
        for segment in segments
        if len(segment) >= 40 or len(content_words) < 40
        for anchor in segment
    ]
    chains = Counter(
        (word, *content_words[n + distance - 1 : n + distance * chain_words : distance])
        for word, n in anchors
    )
    if not chains and (text or "").strip(string.whitespace):
        return {text}
    return {
        (*chain, occurrence) for chain, n in chains.items() for occurrence in range(n)
    }


def jaccard(left, right):
    return len(left & right) / len(left | right) if left or right else 1


def generate_text(seed, n_words):
    """Generate synthetic words interleaved with English function words."""
    rng = random.Random(seed)
    fillers = ["", "", "The ", "a ", "of ", "is, of the "]
    return " ".join(
        rng.choice(fillers) + word
        for word in make_synthetic_text(seed, n_words).split()
    )


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(3)}"
    return " ".join(words)


def test_similarity_ignores_boilerplate_and_matches_text_without_anchors(spark):
    article = f"The {generate_text(0, 100)} all ends right here"
    foreign_text = make_synthetic_text(0, 300, "cc")
    pairs = [
        (article, f"Home | News | Sport\n{article}\nImprint | Contact"),
        (foreign_text, f"{foreign_text} {generate_text(1, 30)}"),
    ]
    df = spark.createDataFrame(pairs, "text string, other string")
    similarity_with_menu, similarity_with_prose = (
        row.other_likeness for row in compare_texts(df, ["other"]).collect()
    )
    assert similarity_with_menu == 1 and 0.9 < similarity_with_prose < 1


@pytest.mark.parametrize("options", [{}, {"chain_words": 3, "distance": 2}])
def test_fingerprints_and_similarities_match_reference(spark, options):
    texts = [generate_text(i, n) for i, n in enumerate([1, 3, 8, 20, 200, 900])]
    pairs = [
        (text, other)
        for text in texts
        for other in (
            text,
            apply_random_edits(text, 0, 2),
            f"MENU | {text}",
            texts[4][:99],
        )
    ]
    edge_cases = [text for _, text in make_edge_case_rows()] + make_edge_case_texts(40)
    pairs += [*zip(edge_cases, edge_cases[1:]), *zip(edge_cases, edge_cases)]
    df = spark.createDataFrame(
        [(*pair, "taken") for pair in pairs],
        "text string, other string, fingerprint string",
    )
    actual = compare_texts(
        df, ["other"], spots=SpotSignatureConfig(**options)
    ).collect()
    assert [(row.text, row.other) for row in actual] == pairs
    for row in actual:
        left, right = (
            reference_signatures(text, **options) for text in (row.text, row.other)
        )
        assert (len(row.fingerprint), len(row.other_fingerprint)) == (
            16 * len(left),
            16 * len(right),
        )
        assert (row.fingerprint == row.other_fingerprint) == (left == right)
        is_prunable = min(len(left), len(right)) < max(len(left), len(right)) / 4
        assert row.other_likeness == jaccard(left, right) or (
            is_prunable and row.other_likeness == 0
        )


def test_prunes_signature_sets_of_very_different_sizes(spark):
    df = spark.createDataFrame(
        [(generate_text(0, 4000), generate_text(0, 60))], "text string, start string"
    )
    (row,) = compare_texts(df, ["start"]).collect()
    assert row.start_likeness == 0 and set(wrap(row.fingerprint, 16)) & set(
        wrap(row.start_fingerprint, 16)
    )


def test_texts_without_content_words_match_only_exact_duplicates(spark):
    pairs = [
        ("#$%!", "#$%!"),
        ("#$%!", "★★★"),
        ("#$%!", None),
        ("or not", "for that"),
        (" \n", None),
    ]
    actual = compare_texts(
        spark.createDataFrame(pairs, "text string, other string"), ["other"]
    ).collect()
    assert [row.other_likeness for row in actual] == [1, 0, 0, 0, 1]


@pytest.mark.parametrize("threshold", [0.8, 0.5])
def test_groups_match_brute_force_without_python_workers(
    spark, as_if_huge, monkeypatch, threshold
):
    monkeypatch.setattr(spot_matching, "TILE_ROWS", 8)
    texts = [
        apply_random_edits(generate_text("crowd", 60), i, i % 12) for i in range(70)
    ]
    texts += [generate_text("growing", n) for n in range(10, 200, 19)] + [
        f"{generate_text(0, 50)} {generate_text(i, i)}" for i in range(30)
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    ids = [doc_id for doc_id, _ in rows]
    signatures = [reference_signatures(text) for _, text in rows]
    expected = reference_component_ids(
        ids, lambda i, j: jaccard(signatures[i], signatures[j]) >= threshold
    )
    with recorded_work(spark) as work:
        actual = collect_sorted_tuples(
            spot_groups(documents(spark, rows), threshold=threshold),
            "doc_id",
            "component_id",
        )
    assert actual == sort_rows(zip(ids, expected))
    assert not [
        plan
        for plan in work.plans
        if regex.search("EvalPython|InArrow|InPandas|Cartesian|NestedLoop", plan)
    ]


def test_dense_cluster_near_threshold_avoids_all_pairs_comparison(spark, monkeypatch):
    # Synthetic variants of one passage: drop a few leading words and add rare ones. Each word is a signature.
    rng = random.Random(0)
    passage = [f"word{i}" for i in range(15)]
    texts = []
    for _ in range(900):
        rare_words = [f"rare{i}" for i in rng.sample(range(2000), rng.randrange(1, 4))]
        texts.append(
            " ".join(
                rng.sample(passage[:6], rng.randrange(3, 6)) + passage[6:] + rare_words
            )
        )
    signatures = [set(text.split()) for text in texts]
    pair_counts = []
    find_candidates = spot_matching._candidates_across_groups

    def find_and_count_candidates(*args):
        pairs_df = materialize(find_candidates(*args))
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(
        spot_matching, "_candidates_across_groups", find_and_count_candidates
    )
    groups_df = spot_groups(
        documents(spark, list(enumerate(texts))),
        spots=SpotSignatureConfig(chain_words=0),
    )
    expected = reference_component_ids(
        list(range(len(texts))),
        lambda i, j: jaccard(signatures[i], signatures[j]) >= 0.8,
    )
    assert collect_sorted_tuples(groups_df, "doc_id", "component_id") == sort_rows(
        enumerate(expected)
    )
    assert sum(pair_counts) < 2 * len(texts)


def test_empty_input_returns_no_rows(spark):
    assert (
        compare_texts(documents(spark, [])).collect()
        == spot_groups(documents(spark, [])).collect()
        == []
    )
