"""Tests for the linear-chain CRF against brute-force enumeration, and for its predictions on unseen text."""

import tracemalloc
from dataclasses import replace
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from tallyhawk.llm import crf
from tallyhawk.llm.crf import (
    HASH_BITS,
    LinearChainCRF,
    split_into_chains,
    forward_backward,
    likelihood_gradient,
)
from tallyhawk.llm.language_id import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from tallyhawk.llm.queries import document_languages
from tallyhawk.sources.tables import table_path
from tests.llm.support import (
    SYLLABLES,
    documents,
    make_synthetic_text,
    make_edge_case_rows,
)

LABELLED_ROWS = [
    (i, make_synthetic_text(i, 60, lang), lang)
    for i, lang in enumerate(list(SYLLABLES) * 15)
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        documents(
            spark,
            [
                *LABELLED_ROWS,
                *make_edge_case_rows(),
                (99, None, "dd"),
                (98, "1 2 3", "dd"),
            ],
        )
    )


def enumerate_path_weights(potentials, transitions):
    """Return the unnormalized weight of every possible label sequence for one chain."""
    paths = product(range(len(transitions)), repeat=potentials.shape[1])
    return {
        path: potentials[path, range(len(path))].prod()
        * np.prod([transitions[step] for step in pairwise(path)])
        for path in paths
    }


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    chain_lengths = np.array([2, 5, 1, 5, 3])
    potentials = rng.uniform(0.1, 2, (3, chain_lengths.sum()))
    transitions = rng.uniform(0.1, 2, (3, 3))
    marginals = np.zeros_like(potentials)
    transition_counts = np.zeros_like(transitions)
    for start, end in pairwise([0, *np.cumsum(chain_lengths)]):
        weights = enumerate_path_weights(potentials[:, start:end], transitions)
        for path, weight in weights.items():
            marginals[path, range(start, end)] += weight / sum(weights.values())
            for step in pairwise(path):
                transition_counts[step] += weight / sum(weights.values())
    actual = forward_backward(potentials, transitions, chain_lengths)
    assert np.allclose(actual[0], marginals) and np.allclose(
        actual[1], transition_counts
    )


def test_log_likelihood_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    vocabulary = pa.array(["ab", "é", "abcab"])
    codes = np.array([0, 1, 2, 0])
    labels = np.array([0, 1, 1, 0])
    parameters = rng.normal(0, 0.2, (2, 2**HASH_BITS + 2)), rng.normal(0, 1, (2, 2))
    model = LinearChainCRF(("x", "y"), (pa.array(["ab"]), pa.array(["é"])), *parameters)

    def log_likelihood():
        weights = enumerate_path_weights(
            np.exp(model.scores(vocabulary))[:, codes], np.exp(model.transitions)
        )
        return np.log(weights[tuple(labels)] / sum(weights.values()))

    for values, gradient in zip(
        parameters, likelihood_gradient(model, vocabulary, codes, labels, np.array([4]))
    ):
        baseline = log_likelihood()
        delta = rng.normal(0, 1e-7, values.shape)
        values += delta
        assert log_likelihood() - baseline == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_chains_cover_every_word():
    assert split_into_chains(np.array([0, 3, 9, 4]), 4).tolist() == [3, 3, 3, 3, 4]


def test_training_favors_self_transitions_and_is_partition_invariant(spark, model):
    assert model.languages == ("aa", "bb", "cc")
    assert (model.transitions.argmax(axis=1) == range(3)).all()
    retrained = train_language_model(
        documents(spark, LABELLED_ROWS[::-1]).repartition(3)
    )
    assert np.array_equal(retrained.weights, model.weights)


def test_detects_word_level_language_spans_and_scores_full_text(spark, model):
    parts = [
        (lang, make_synthetic_text(seed, n, lang))
        for seed, n, lang in zip("abc", (700, 12, 1288), ("cc", "bb", "aa"))
    ]
    text = ", ".join(part for _, part in parts)
    (row,) = identify_languages(documents(spark, [(1, text, "cc")]), model).collect()
    assert (row.lang_pred, row.score) == ("aa", pytest.approx(1288 / 2000, abs=0.01))
    assert [
        (span.lang, text.encode()[span.start_byte : span.end_byte].decode())
        for span in row.spans
    ] == parts


@pytest.mark.parametrize("max_cells", [crf.MAX_CELLS, 3 * 37])
def test_long_text_matches_single_chain_inference(spark, model, monkeypatch, max_cells):
    monkeypatch.setattr(crf, "MAX_CELLS", max_cells)
    # Scale down the emission weights so that every label depends on its neighbors.
    model = replace(model, weights=model.weights / 30)
    words = " ".join(
        make_synthetic_text(i, 25, lang)
        for i, lang in enumerate(["aa", "bb", "cc", "bb"] * 50)
    ).split()
    potentials = np.exp(model.scores(pa.array(words)).T)
    transitions = np.exp(model.transitions.astype(float))
    forward, backward = [potentials[0]], [np.ones(3)]
    for forward_potential, backward_potential in zip(potentials[1:], potentials[::-1]):
        forward.append(
            forward[-1] @ transitions * forward_potential / forward[-1].sum()
        )
        backward.append(
            transitions @ (backward[-1] * backward_potential) / backward[-1].sum()
        )
    joint = np.array(forward) * backward[::-1]
    mean_marginals = (joint / joint.sum(axis=1, keepdims=True)).mean(axis=0)
    (row,) = identify_languages(
        documents(spark, [(1, " ".join(words))]), model
    ).collect()
    assert (row.lang_pred, row.score) == (
        model.languages[mean_marginals.argmax()],
        pytest.approx(mean_marginals.max(), abs=1e-5),
    )


def test_training_drops_oversized_texts_instead_of_truncating(spark):
    rows = [
        (1, "ka " * 2000 + "finale " * 2, "aa"),
        (2, "ein " * 900_000, "bb"),
        (3, "ung " * 5, "bb"),
    ]
    model = train_language_model(documents(spark, rows), max_bytes=10_000)
    assert [lexicon.to_pylist() for lexicon in model.lexicons] == [
        ["ka", "finale"],
        ["ung"],
    ]


def test_scales_to_300_languages_with_bounded_memory(spark, monkeypatch):
    monkeypatch.setattr(crf, "TRAINING_STEPS", 12)
    docs_df = documents(
        spark, [(i, f"{chr(0x4E00 + i) * 3} " * 20, f"l{i:03d}") for i in range(300)]
    ).coalesce(1)
    model = train_language_model(docs_df)
    assert identify_languages(docs_df, model).filter("lang = lang_pred").count() == 300
    tracemalloc.start()
    batches = model.label(
        pa.array(["一一一"]), np.zeros(200_000, int), np.full(2000, 100)
    )
    assert sum(batch.shape[1] for batch in batches) == 200_000
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 100 * 2**20 and model.n_bytes < 40 * 2**20


def test_tie_predicts_first_language_and_is_filtered_out(spark):
    uniform_model = LinearChainCRF(
        ("aa", "bb"), (), np.zeros((2, 18), np.float32), np.zeros((2, 2), np.float32)
    )
    docs_df = documents(spark, [(1, "either way")])
    assert identify_languages(docs_df, uniform_model).select(
        "lang_pred", "score"
    ).collect() == [("aa", 0.5)]
    assert filter_by_language(docs_df, uniform_model).collect() == []


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = [
        *make_edge_case_rows(),
        (1, "12 — 34 € 😀 ×"),
        (2, "語"),
        (3, "µ"),
        (4, "ka" * 50_000),
    ]
    predictions = identify_languages(documents(spark, rows), model).collect()
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    undetermined = {
        (row.doc_id, row.lang_pred, row.score)
        for row in predictions
        if row.lang_pred not in model.languages
    }
    assert undetermined == {(i, "und", 0) for i in (1, 900, 901, 902)}


def test_filter_drops_texts_without_majority_language(spark, model):
    multilingual_text = " ".join(
        make_synthetic_text("x", 50, lang) for lang in SYLLABLES
    )
    docs_df = documents(
        spark,
        [
            (1, make_synthetic_text("y", 8, "bb")),
            (2, multilingual_text),
            (3, "42"),
            (4, None),
        ],
    )
    assert (
        filter_by_language(docs_df, model).collect()
        == docs_df.filter("doc_id = 1").collect()
    )


def test_handles_empty_input_and_empty_model(spark):
    empty_df = documents(spark, [])
    empty_model = train_language_model(empty_df)
    assert identify_languages(empty_df, empty_model).collect() == []
    assert (
        identify_languages(documents(spark, [(1, "words")]), empty_model)
        .first()
        .lang_pred
        == "und"
    )
    filtered_df = filter_by_language(
        documents(spark, [(1, "words"), (2, "42"), (3, None)]), empty_model
    )
    assert [row.doc_id for row in filtered_df.collect()] == [1]


def test_held_out_accuracy_on_sample_corpus(spark, small_dir):
    ground_truth_df = spark.read.parquet(table_path(small_dir, "documents"))
    held_out_df = (
        document_languages(spark, small_dir)
        .filter("held_out")
        .join(ground_truth_df, "doc_id")
    )
    n_rows, accuracy = held_out_df.selectExpr(
        "count(*)", "avg(int(lang = lang_pred))"
    ).first()
    assert n_rows > 200 and accuracy >= 0.97
