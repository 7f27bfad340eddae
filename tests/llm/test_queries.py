"""Tests that built-in queries match their reference SQL or, where there is none, account for every input row."""

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tallyhawk.llm import queries, queries_sql
from tallyhawk.llm.tokens import default_tokenizer_path
from tallyhawk.sources.tables import table_path
from tests.llm.support import reference_tokenize
from tests.support import assert_same_table, run_sql

SQL_BY_QUERY = {
    queries.nearest_vectors: queries_sql.NEAREST_VECTORS,
    queries.backoff_scores: queries_sql.BACKOFF_SCORES,
    queries.stored_backoff_scores: queries_sql.BACKOFF_SCORES,
}


def read_values_by_id(data_dir, table_name, *columns):
    return dict(
        zip(
            *pq.read_table(table_path(data_dir, table_name), columns=list(columns))
            .to_pydict()
            .values()
        )
    )


@pytest.fixture(scope="module")
def texts(tiny_dir):
    return read_values_by_id(tiny_dir, "documents", "doc_id", "text")


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, tiny_dir, query):
    assert_same_table(
        query(spark, tiny_dir).toArrow(),
        run_sql(tiny_dir, SQL_BY_QUERY[query], ["documents", "embeddings"]),
    )


def test_source_mix_reports_every_document_size_and_caps_repeats_at_three(
    spark, tiny_dir, texts
):
    rows = queries.source_mix(spark, tiny_dir).collect()
    assert {row.doc_id: row.size for row in rows} == {
        doc_id: len(reference_tokenize(text)) for doc_id, text in texts.items()
    }
    assert all(0 <= row.taken <= 3 * row.size for row in rows)


def test_exact_duplicates_share_simhash_group(spark, tiny_dir, texts):
    rows = queries.simhash_duplicates(spark, tiny_dir).collect()
    assert (
        len({(texts[row.doc_id], row.component_id) for row in rows})
        == len(set(texts.values()))
        < len(rows)
    )


def test_groups_every_embedding_and_keeps_group_representatives(spark, tiny_dir):
    rows = queries.embedding_duplicates(spark, tiny_dir).collect()
    assert sorted(row.vec_id for row in rows) == sorted(
        read_values_by_id(tiny_dir, "embeddings", "vec_id", "embedding")
    )
    assert {row.component_id for row in rows} == {
        row.vec_id for row in rows if row.kept
    }


def test_archive_round_trip_preserves_pages_and_payload_sizes(spark, tiny_dir):
    sizes = {
        page_id: len((html or "").encode())
        for page_id, html in read_values_by_id(
            tiny_dir, "pages", "page_id", "html"
        ).items()
    }
    assert (
        dict(
            queries.archived_pages(spark, tiny_dir)
            .select("page_id", "payload_bytes")
            .collect()
        )
        == sizes
    )


def test_every_token_is_packed(spark, tiny_dir, texts):
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    lengths = {
        doc_id: len(tokenizer.encode(text or "", add_special_tokens=False)) + 1
        for doc_id, text in texts.items()
    }
    assert (
        dict(
            queries.packed_pieces(spark, tiny_dir)
            .groupBy("doc_id")
            .sum("length")
            .collect()
        )
        == lengths
    )
