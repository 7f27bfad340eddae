"""Tests for Stupid Backoff scoring against a recursive reference implementation."""

import math
import random
from collections import Counter

import pytest

from tallyhawk.llm.lm_scoring import count_ngrams, score_by_counts, score_documents
from tallyhawk.sources.scratch import materialize
from tests.event_log import recorded_work
from tests.llm.support import (
    documents,
    make_synthetic_text,
    make_edge_case_rows,
    reference_tokenize,
)
from tests.support import assert_same_rows, get_physical_plan, collect_records


def ngram_counts(words, order):
    return Counter(
        tuple(words[end - n : end])
        for end in range(1, len(words) + 1)
        for n in range(min(order, end) + 1)
    )


def stupid_backoff(ngram, counts):
    if not ngram:
        return 1 / max(counts[()], 1)
    return (
        counts[ngram] / counts[ngram[:-1]]
        if counts[ngram]
        else 0.4 * stupid_backoff(ngram[1:], counts)
    )


def expected_row(doc_id, text, counts, order):
    words = reference_tokenize(text)
    ngrams = [
        tuple(words[max(end - order, 0) : end]) for end in range(1, len(words) + 1)
    ]
    log10_score = math.fsum(
        math.log10(stupid_backoff(ngram, counts)) for ngram in ngrams
    )
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "n_top_order": sum(
            len(ngram) == order and counts[ngram] > 0 for ngram in ngrams
        ),
        "log10_score": log10_score,
        "perplexity": 10 ** (-log10_score / len(words)) if words else None,
    }


def test_score_matches_hand_computed_example(spark):
    corpus_df = documents(spark, [(1, "a b c a b d"), (2, "b d")])
    (row,) = score_documents(documents(spark, [(7, "A b d c z")]), corpus_df).collect()
    word_scores = [2 / 8, 2 / 2, 1 / 2, 0.4**2 * 1 / 8, 0.4**3 / 8]
    assert (row.n_words, row.n_top_order) == (5, 1)
    assert row.log10_score == pytest.approx(math.log10(math.prod(word_scores)))


@pytest.mark.parametrize("order", [1, 4])
def test_leave_one_out_scores_match_reference(spark, order):
    rows = [
        (i, make_synthetic_text(i if i % 3 else 0, 5 + i % 40)) for i in range(90)
    ] + make_edge_case_rows()
    per_doc_counts = [ngram_counts(reference_tokenize(text), order) for _, text in rows]
    corpus_counts = sum(per_doc_counts, Counter())
    expected = []
    for row, counts in zip(rows, per_doc_counts):
        leave_one_out_counts = Counter(
            {ngram: corpus_counts[ngram] - count for ngram, count in counts.items()}
        )
        expected.append(expected_row(*row, leave_one_out_counts, order))
    assert_same_rows(
        collect_records(
            score_documents(documents(spark, rows), order=order, shard_bytes=30_000)
        ),
        expected,
    )
    counts = materialize(count_ngrams(documents(spark, rows), order=order))
    assert_same_rows(
        collect_records(
            score_by_counts(
                documents(spark, rows), counts, are_counted=True, order=order
            )
        ),
        expected,
    )


def test_stored_counts_score_new_batches_via_join(spark):
    corpus = [(i, make_synthetic_text(i, 200)) for i in range(20)]
    counts_df = count_ngrams(documents(spark, corpus))
    corpus_counts = sum(
        (ngram_counts(text.split(), 3) for _, text in corpus), Counter()
    )
    stored_counts_df = materialize(counts_df)
    for batch in ([(1, make_synthetic_text("new", 50)), (2, None)], corpus[:2], []):
        scored_df = score_by_counts(documents(spark, batch), stored_counts_df)
        assert "HashAggregate" in get_physical_plan(
            counts_df
        ) and "Join" in get_physical_plan(scored_df)
        assert_same_rows(
            collect_records(scored_df),
            [expected_row(*row, corpus_counts, 3) for row in batch],
        )


def test_stored_counts_have_bounded_io_per_word(spark):
    rng = random.Random(0)
    n_texts = 200
    n_words = 1000
    texts = [
        " ".join(f"w{rng.randrange(2000)}" for _ in range(n_words))
        for _ in range(n_texts)
    ]
    corpus_df = materialize(documents(spark, list(enumerate(texts))))
    with recorded_work(spark) as metrics:
        scored_rows = collect_records(
            score_by_counts(
                corpus_df, materialize(count_ngrams(corpus_df)), are_counted=True
            )
        )
    assert_same_rows(scored_rows, collect_records(score_documents(corpus_df)))
    assert metrics.bytes_moved < 55 * n_texts * n_words


@pytest.mark.parametrize(
    "text",
    [None, "", "two words", make_synthetic_text(0, 300)],
    ids=["none", "blank", "short", "long"],
)
def test_scores_large_batch_against_small_counts_table(spark, text):
    stored_counts_df = materialize(
        count_ngrams(documents(spark, [] if text is None else [(0, text)]))
    )
    batch = [(i, f"two words {make_synthetic_text(i, 200)}") for i in range(40)]
    counts = ngram_counts(reference_tokenize(text), 3)
    scored_df = score_by_counts(
        documents(spark, batch), stored_counts_df, shard_bytes=3_000
    )
    assert_same_rows(
        collect_records(scored_df), [expected_row(*row, counts, 3) for row in batch]
    )


def test_handles_empty_input_and_empty_corpus(spark):
    assert score_documents(documents(spark, [])).collect() == []
    scored_df = score_documents(
        documents(spark, [(1, "lone word"), (2, None)]), documents(spark, [])
    )
    assert_same_rows(
        collect_records(scored_df),
        [
            expected_row(1, "lone word", Counter(), 3),
            expected_row(2, None, Counter(), 3),
        ],
    )
