"""Tests for dominance reduction and best-fit decreasing against naive references, and for packed token IDs."""

import functools
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhawk.llm.bin_patterns import best_fit_decreasing, fix_dominant_sets, plan_bins
from tallyhawk.llm.packing import assemble_sequences, pack_documents
from tallyhawk.llm.tokens import default_tokenizer_path
from tests.llm.support import (
    documents,
    sort_rows,
    make_synthetic_text,
    make_edge_case_rows,
)
from tests.support import collect_records

CAPACITY = 30


def count_bins(patterns):
    return sum(pattern.repeats for pattern in patterns)


@functools.cache
def fewest_bins(lengths, rooms=()):
    if not lengths:
        return len(rooms)
    choices = [
        (*rooms[:i], residual - lengths[0], *rooms[i + 1 :])
        for i, residual in enumerate((*rooms, CAPACITY))
    ]
    return min(
        fewest_bins(lengths[1:], tuple(sorted(choice)))
        for choice in choices
        if min(choice) >= 0
    )


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(3, CAPACITY), max_size=10))
def test_dominance_reduction_preserves_optimal_bin_count(lengths):
    fixed_patterns, remainder = fix_dominant_sets(Counter(lengths), CAPACITY)
    remaining_lengths, all_lengths = (
        tuple(sorted(items, reverse=True))
        for items in (Counter(remainder).elements(), lengths)
    )
    assert count_bins(fixed_patterns) + fewest_bins(remaining_lengths) == fewest_bins(
        all_lengths
    )


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, CAPACITY), st.integers(1, 12)))
def test_histogram_best_fit_matches_per_item_best_fit(histogram):
    residual_capacities = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        if feasible := [
            residual for residual in residual_capacities if residual >= length
        ]:
            residual_capacities[residual_capacities.index(min(feasible))] -= length
        else:
            residual_capacities.append(CAPACITY - length)
    patterns = best_fit_decreasing(histogram, CAPACITY)
    assert sorted(
        pattern.room for pattern in patterns for _ in range(pattern.repeats)
    ) == sorted(residual_capacities)


def test_plan_size_is_independent_of_counts_and_simple_case_is_fully_reduced():
    histogram = {
        length: count * 10**12 for length, count in {14: 1, 12: 1, 9: 2, 8: 2}.items()
    }
    patterns = plan_bins(histogram, CAPACITY)
    assert len(patterns) <= 2 * len(histogram) and count_bins(patterns) <= count_bins(
        best_fit_decreasing(histogram, CAPACITY)
    )
    assert fix_dominant_sets({30: 5, 20: 4, 10: 3, 9: 1}, CAPACITY)[1] == {}


def test_packs_every_token_exactly_once_into_contiguous_sequences(spark, as_if_huge):
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    capacity = 64
    rows = [
        (i, make_synthetic_text(i, 9 if i % 3 else i)) for i in range(120)
    ] + make_edge_case_rows()
    rows += [(1000 + n, " a" * n) for n in (62, 63, 64, 127)]
    expected = []
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for piece_index, end in enumerate(range(len(token_ids), 0, -capacity)[::-1]):
            chunk = token_ids[max(end - capacity, 0) : end]
            checksum = zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk))
            expected.append(
                (doc_id, piece_index, end - len(chunk), len(chunk), checksum, chunk)
            )

    docs_df = documents(spark, rows)
    packed_df = pack_documents(
        docs_df, default_tokenizer_path(), end_id=2, capacity=capacity, keep_ids=True
    )
    pieces = collect_records(packed_df)
    columns = ("doc_id", "piece", "start", "length", "ids_crc32", "ids")
    assert sort_rows(
        tuple(piece[name] for name in columns) for piece in pieces
    ) == sort_rows(expected)

    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == len(sequences[piece["sequence_id"]])
        sequences[piece["sequence_id"]] += piece["ids"]
    assert (
        sorted(sequences) == list(range(len(sequences)))
        and max(map(len, sequences.values())) == capacity
    )
    assert len(sequences) <= sum(map(len, sequences.values())) / capacity + 5
    assert {
        row["sequence_id"]: row["ids"]
        for row in collect_records(assemble_sequences(packed_df))
    } == sequences


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_documents(
            documents(spark, []), default_tokenizer_path(), end_id=2
        ).collect()
        == []
    )


def test_rejects_zero_capacity(spark):
    with pytest.raises(ValueError, match="at least one token"):
        pack_documents(
            documents(spark, []), default_tokenizer_path(), end_id=2, capacity=0
        )
