"""Tests for SimHash fingerprints, covering masks and near-duplicate groups against brute-force references."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tallyhawk.llm import simhash
from tallyhawk.llm.components import label_components
from tallyhawk.llm.simhash import covering_masks, drop_near_duplicates, simhash_groups
from tests.llm.support import (
    documents,
    sort_rows,
    make_synthetic_text,
    make_edge_case_rows,
    reference_tokenize,
    reference_component_ids,
    collect_sorted_tuples,
)
from tests.support import get_physical_plan


def reference_fingerprint(text):
    words = reference_tokenize(text)
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    bits = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * column.count("1") > len(bits)] for column in zip(*bits)),
        2,
    )


@pytest.fixture(scope="module")
def corpus():
    """Return rows, fingerprints and group IDs for successive one-word edits, duplicates, unrelated texts and edge cases."""
    rng = random.Random(0)
    words = make_synthetic_text("base", 400).split()
    texts = []
    for _ in range(70):
        words[rng.randrange(len(words))] = "edit"
        texts.append(" ".join(words))
    texts += [texts[5].upper().replace(" ", "\n ")] * 50 + [
        make_synthetic_text(i, i) for i in range(1, 30)
    ]
    rows = [*zip(rng.sample(range(800), len(texts)), texts), *make_edge_case_rows()]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = reference_component_ids(
        [doc_id for doc_id, _ in rows],
        lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= 4,
    )
    assert len(set(groups[:70])) < len(set(fingerprints[:70])) / 2
    return rows, fingerprints, groups


def test_groups_match_brute_force_with_tiled_buckets(spark, corpus):
    rows, fingerprints, groups = corpus
    result_df = simhash_groups(documents(spark, rows), tile_rows=2)
    expected = [
        (row[0], f"{fingerprint:016x}", group)
        for row, fingerprint, group in zip(rows, fingerprints, groups)
    ]
    assert collect_sorted_tuples(
        result_df, "doc_id", "fingerprint", "component_id"
    ) == sort_rows(expected)


@pytest.mark.parametrize("max_broadcast_keys", [simhash.MAX_BROADCAST_KEYS, 0])
def test_deduplication_keeps_one_row_per_group(
    spark, corpus, monkeypatch, max_broadcast_keys
):
    monkeypatch.setattr(simhash, "MAX_BROADCAST_KEYS", max_broadcast_keys)
    rows, _, groups = corpus
    docs_df = documents(spark, rows).withColumnRenamed("size", "_key")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == sort_rows(
        {row for row, group in zip(rows, groups) if row[0] == group}
    )


def test_dropping_few_duplicates_does_not_shuffle_text(spark):
    deduplicated_df = drop_near_duplicates(
        documents(spark, [(i, make_synthetic_text(i % 9, 30)) for i in range(12)])
    )
    assert ") Exchange" not in get_physical_plan(
        deduplicated_df
    ) and collect_sorted_tuples(deduplicated_df, "doc_id") == [(i,) for i in range(9)]


def test_empty_input_returns_no_groups(spark):
    assert simhash_groups(documents(spark, [])).collect() == []


@pytest.mark.parametrize("distance", range(5))
def test_masks_cover_every_bit_difference_at_hamming_distance(distance):
    masks = covering_masks(distance)
    differences = np.array(
        [sum(bits) for bits in combinations([1 << bit for bit in range(64)], distance)],
        np.uint64,
    )
    assert np.any([differences & np.uint64(mask) == 0 for mask in masks], axis=0).all()
    assert min(mask.bit_count() for mask in masks) >= 32


def test_connected_components_of_sorted_path_star_and_self_loop(spark, as_if_huge):
    edges = (
        [(i, i + 1) for i in range(30)]
        + [(500, leaf) for leaf in range(100, 200)]
        + [(-7, -7), (3, 2)]
    )
    labels = dict(
        label_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    components = {
        frozenset(node for node in labels if labels[node] == label)
        for label in labels.values()
    }
    assert components == {frozenset(range(31)), frozenset([500, *range(100, 200)])}
    assert all(labels[label] == label for label in labels.values())
