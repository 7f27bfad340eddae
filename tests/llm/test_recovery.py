"""Tests that results are unchanged when every task reading the input fails once and is retried."""

import pytest

from tallyhawk.llm.collocations import mine_collocations
from tallyhawk.llm.licenses import scan_licenses
from tallyhawk.llm.lm_scoring import score_documents
from tallyhawk.llm.mixing import plan_mix
from tallyhawk.llm.packing import pack_documents
from tallyhawk.llm.queries import PIECE_TOKENIZER
from tallyhawk.llm.simhash import simhash_groups
from tallyhawk.llm.spelled_tokens import ByteLevelAdapter, SentencePieceAdapter
from tallyhawk.llm.spot_matching import spot_groups
from tallyhawk.llm.token_alignment import align_tokenizers
from tallyhawk.llm.tokens import default_tokenizer_path
from tallyhawk.llm.warc import write_archive
from tallyhawk.sources.scratch import materialize, new_scratch_path
from tests.llm.support import documents, make_synthetic_text
from tests.support import assert_same_rows, collect_records
from tests.test_recovery import fail_first_task_attempt


def packed(table):
    return pack_documents(table, default_tokenizer_path(), end_id=2, capacity=32)


def archived(table):
    pages_df = table.selectExpr("doc_id AS page_id", "source AS url", "text AS html")
    return write_archive(
        pages_df, new_scratch_path(table.sparkSession, "archive"), n_shards=2
    )


def mixed(table):
    return plan_mix(table, (5, 2, 1)).report()


def collocations(table):
    return mine_collocations(table, min_count=2)


def aligned(table):
    byte_level_adapter = ByteLevelAdapter(table.sparkSession, default_tokenizer_path())
    sentencepiece_adapter = SentencePieceAdapter(
        table.sparkSession, default_tokenizer_path(PIECE_TOKENIZER)
    )
    return align_tokenizers(
        table, byte_level_adapter, sentencepiece_adapter
    ).per_document()


JOBS = [
    score_documents,
    packed,
    archived,
    mixed,
    simhash_groups,
    scan_licenses,
    collocations,
    aligned,
    spot_groups,
]


@pytest.mark.parametrize("job", JOBS)
def test_task_retries_do_not_change_results(spark, job):
    docs_df = materialize(
        documents(
            spark, [(i, make_synthetic_text(i % 30, 20)) for i in range(40)]
        ).coalesce(2)
    )
    assert_same_rows(
        collect_records(job(fail_first_task_attempt(docs_df))),
        collect_records(job(docs_df)),
    )
