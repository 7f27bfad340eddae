"""Test the phrase graph and collocation mining against brute-force n-gram counts."""

import random
import re
from collections import Counter, defaultdict

import pytest

from tallyhawk.llm import phrase_graph, queries
from tallyhawk.llm.collocations import mine_collocations, rank_collocations
from tallyhawk.llm.phrase_graph import PhraseGraph, build_phrase_graph
from tallyhawk.sources.tables import table_path
from tests.llm.support import (
    make_edge_case_texts,
    documents,
    make_synthetic_text,
    make_edge_case_rows,
)

PASSAGE = "one two three four five six seven eight nine ten eleven"


def reference_counts(rows, max_words):
    counts = defaultdict(Counter)
    for _, text, lang, *_ in ((*row, None) for row in rows):
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            spans = (
                (i, i + n)
                for i in range(len(words))
                for n in range(max_words + 1)
                if i + n <= len(words)
            )
            counts["und" if lang is None else lang].update(
                tuple(words[i:j]) for i, j in spans
            )
    return counts


def reference_collocations(rows, max_words=4, min_count=30, top=2000):
    result = []
    for lang, counts in reference_counts(rows, max_words).items():
        candidates = [
            phrase
            for phrase, count in counts.items()
            if len(phrase) >= 2 and count >= min_count
        ]
        subphrase_pairs = (
            (p, p[i : i + n])
            for p in candidates
            for n in range(2, len(p))
            for i in range(len(p) - n + 1)
        )
        subsumed = {
            subphrase
            for phrase, subphrase in subphrase_pairs
            if 100 * counts[phrase] >= 80 * counts[subphrase]
        }
        scored = []
        for p in set(candidates) - subsumed:
            score, k = min(
                (2_000_000 * counts[p] // (counts[p[:k]] + counts[p[k:]]), k)
                for k in range(1, len(p))
            )
            scored.append(
                (
                    " ".join(p),
                    counts[p],
                    counts[p[:k]],
                    counts[p[k:]],
                    counts[()],
                    score,
                )
            )
        scored.sort(key=lambda row: (-row[5], -row[1], row[0].encode()))
        result += [(lang, rank, *row) for rank, row in enumerate(scored[:top], 1)]
    return sorted(result)


@pytest.fixture(scope="module")
def corpus():
    """Small-vocabulary synthetic texts with a bigram starting a third of the segments, a shared passage and a cycle."""
    rng = random.Random(0)
    fragments = [*"abcdeÉé", "Of The", "of\tthe", ",", ".\n", "x\x00y", "rare"]
    texts = [
        " ".join(rng.choices(fragments, k=60)) + f" of the w{i} v{i % 7}"
        for i in range(90)
    ]
    texts += (
        [f"{i} {PASSAGE} {i}" for i in range(12)]
        + ["four five six"] * 3
        + ["la " * 50] * 3
        + make_edge_case_texts(50)
    )
    rows = [(i, text, ["aa", "und", None][i % 3]) for i, text in enumerate(texts)]
    return [
        *rows,
        *make_edge_case_rows(),
        (950, "!!! ...", "no words"),
        (951, "one word", "few words"),
    ]


@pytest.mark.parametrize(("edge_words", "min_count"), [(4, 3), (2, 1), (5, 12)])
def test_frequent_phrase_counts_match_reference(spark, corpus, edge_words, min_count):
    graph = build_phrase_graph(
        documents(spark, corpus),
        edge_words=edge_words,
        min_count=min_count,
        shard_bytes=3000,
    )
    expected = [
        (lang, " ".join(phrase), len(phrase), n)
        for lang, counts in reference_counts(corpus, edge_words).items()
        for phrase, n in counts.items()
        if n >= min_count or not phrase
    ]
    assert sorted(graph.counts().collect()) == sorted(expected)


def test_collocations_match_reference_with_oversized_shards(
    spark, as_if_huge, corpus, monkeypatch
):
    monkeypatch.setattr(phrase_graph, "MAX_FOLDED_ROWS", 2200)
    actual = mine_collocations(documents(spark, corpus), min_count=4, top=1100)
    assert sorted(actual.collect()) == reference_collocations(
        corpus, min_count=4, top=1100
    )


def test_repeated_passage_is_single_path_unless_partially_overlapped(spark):
    texts = [f"{make_synthetic_text(i, 3)} {i} {PASSAGE} {i}" for i in range(5)]
    rows = [
        (i, text, lang) for i, text in enumerate(texts) for lang in ("whole", "cut")
    ]
    paths = build_phrase_graph(
        documents(spark, [*rows, (9, "five six seven", "cut")]), min_count=5
    ).paths.collect()
    assert sorted((path.lang, " ".join(path.words), path.weight) for path in paths) == [
        ("cut", "five six seven eight nine ten eleven", 5),
        ("cut", "one two three four five six seven", 5),
        ("whole", PASSAGE, 5),
    ]


def test_scores_are_exact_when_products_overflow_int64(spark):
    count, extra_count = 2**61 + 1, 3
    paths = spark.createDataFrame(
        [("aa", ["x", "y"], count)], "lang string, words array<string>, weight long"
    )
    ends = spark.createDataFrame(
        [("aa", "y", 1, count + extra_count)],
        "lang string, phrase string, n_words int, weight long",
    )
    (row,) = rank_collocations(
        PhraseGraph(paths, ends, edge_words=2, min_count=1)
    ).collect()
    assert row == (
        "aa",
        1,
        "x y",
        count,
        count,
        count + extra_count,
        2 * count + extra_count,
        999_999,
    )


def test_empty_input_returns_no_collocations(spark):
    assert mine_collocations(documents(spark, [])).collect() == []


def test_phrase_collocations_query_matches_reference(spark, small_dir):
    rows = (
        spark.read.parquet(table_path(small_dir, "documents"))
        .select("doc_id", "text", "lang")
        .collect()
    )
    expected = reference_collocations(rows)
    assert (
        expected
        and sorted(queries.phrase_collocations(spark, small_dir).collect()) == expected
    )
