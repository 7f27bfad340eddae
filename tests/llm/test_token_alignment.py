"""Test cross-tokenizer alignment against a per-document reference implementation."""

from collections import Counter
from hashlib import sha256
from itertools import accumulate, pairwise, product

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyhawk.llm import queries
from tallyhawk.llm.spelled_tokens import ByteLevelAdapter, SentencePieceAdapter
from tallyhawk.llm.token_alignment import align_tokenizers
from tallyhawk.llm.tokens import default_tokenizer_path
from tallyhawk.sources.tables import table_path
from tests.llm.support import (
    make_edge_case_texts,
    documents,
    sort_rows,
    make_synthetic_text,
    make_edge_case_rows,
)


def piece_bytes(model, token_id):
    piece = model.id_to_piece(token_id)
    return (
        bytes([int(piece[1:-1], 16)])
        if model.is_byte(token_id)
        else piece.replace("▁", " ").encode()
    )


def token_index_by_offset(tokens):
    return {
        offset: index
        for index, offset in enumerate(accumulate(map(len, tokens), initial=0))
    }


def reference_groups(text, tokenizer_a, tokenizer_b):
    encoding = tokenizer_a.encode(f" {text}", add_special_tokens=False)
    a_ids = encoding.ids
    b_ids = tokenizer_b.encode(text or "")
    b_bytes = [piece_bytes(tokenizer_b, token_id) for token_id in b_ids]
    if not text or b"".join(b_bytes) != f" {text}".encode():
        return []
    # Each character of a byte-level token represents one byte.
    a_index = token_index_by_offset(encoding.tokens)
    b_index = token_index_by_offset(b_bytes)
    return [
        (a_ids[a_index[i] : a_index[j]], b_ids[b_index[i] : b_index[j]])
        for i, j in pairwise(sorted(a_index.keys() & b_index))
    ]


def load_reference_tokenizers():
    tokenizer_a = Tokenizer.from_file(default_tokenizer_path())
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, SentencePieceProcessor(
        model_file=default_tokenizer_path(queries.PIECE_TOKENIZER)
    )


def reference_alignment(rows):
    tokenizer_a, tokenizer_b = load_reference_tokenizers()
    groups_per_doc = [
        reference_groups(text, tokenizer_a, tokenizer_b) for _, text in rows
    ]
    links_per_doc = [
        [pair for group in groups for pair in product(*group)]
        for groups in groups_per_doc
    ]
    counts = Counter(pair for links in links_per_doc for pair in set(links))
    max_counts = {a: n for (a, _), n in reversed(counts.most_common())}
    return [
        (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            len(links),
            sum(counts[pair] == max_counts[pair[0]] for pair in links),
            sum(counts[pair] for pair in links),
            ";".join(
                "|".join(",".join(map(str, side)) for side in group) for group in groups
            )
            or None,
        )
        for (doc_id, _), groups, links in zip(
            rows, groups_per_doc, links_per_doc, strict=True
        )
    ]


@pytest.fixture(scope="module")
def spellers(spark):
    sentencepiece_path = default_tokenizer_path(queries.PIECE_TOKENIZER)
    return ByteLevelAdapter(spark, default_tokenizer_path()), SentencePieceAdapter(
        spark, sentencepiece_path
    )


def test_edge_cases_and_duplicates_match_reference(spark, any_scale, spellers):
    texts = [
        make_synthetic_text(i % 9, 30, lang)
        for i in range(12)
        for lang in ("aa", "bb", "cc")
    ] + ["a copy"] * 150
    texts += [
        *make_edge_case_texts(300),
        "a mark ▁ that B reads as a space",
        "<s> <0x41> </s>",
        " ",
        "a ",
        " a",
        "a  ",
    ]
    texts += [
        "#" * 3_000,
        f"{'_' * 2_000} between {'#' * 900} rules {'#' * 901}",
        "#" * 20,
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    expected = reference_alignment(rows)
    alignment = align_tokenizers(documents(spark, rows), *spellers)
    for max_broadcast_pairs in (400, 2**20):
        assert sort_rows(
            map(tuple, alignment.per_document(max_broadcast_pairs).collect())
        ) == sort_rows(expected)
    assert alignment.texts.count() == len({row[-1] for row in expected} - {None})


def test_counts_billions_of_links_without_overflow(spark, spellers):
    long_text = "#" * 1_600_000
    groups = reference_groups(long_text, *load_reference_tokenizers())
    n_links = sum(len(a) * len(b) for a, b in groups)
    actual_df = align_tokenizers(
        documents(spark, [(1, long_text), (2, long_text)]), *spellers, details={}
    ).per_document()
    expected = (len(groups), n_links, n_links, 2 * n_links)
    assert (
        n_links > 2**32
        and actual_df.select("n_groups", "n_links", "n_best", "count_sum").collect()
        == [expected] * 2
    )


@pytest.mark.parametrize("texts", [[], [None, "", "▁"]])
def test_documents_without_tokens_have_zero_counts(spark, spellers, texts):
    actual = (
        align_tokenizers(documents(spark, list(enumerate(texts))), *spellers)
        .per_document()
        .collect()
    )
    assert sorted(actual) == [
        (doc_id, 0, 0, 0, 0, 0, 0, None) for doc_id in range(len(texts))
    ]


def test_alignment_query_matches_reference(spark, tiny_dir):
    rows = (
        spark.read.parquet(table_path(tiny_dir, "documents"))
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (*row, sha256(ids.encode()).hexdigest() if ids else "")
        for *row, ids in reference_alignment(rows)
    ]
    assert sorted(queries.tokenizer_alignment(spark, tiny_dir).collect()) == sorted(
        expected
    )
