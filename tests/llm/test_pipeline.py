"""Tests that each corpus pipeline stage's output propagates to the next stage."""

from collections import Counter

import corpus_pipeline
from tallyhawk.session import overridden
from tallyhawk.sources.scratch import materialize
from tallyhawk.sources.tables import table_path
from tests.llm.support import (
    SYLLABLES,
    documents,
    make_synthetic_text,
    make_edge_case_rows,
)


def test_stages_filter_deduplicate_mix_and_pack(spark):
    clean_rows = [
        (i, make_synthetic_text(i, 200, lang), lang, f"s{i % 4}")
        for i, lang in enumerate(list(SYLLABLES) * 16)
    ]
    duplicate_rows = [
        (100, *clean_rows[0][1:]),
        (101, clean_rows[3][1].upper() + " ka", "aa", "s1"),
    ]
    docs_df = documents(
        spark,
        [
            *clean_rows,
            *duplicate_rows,
            (200, "404 ... 404", "aa", "s0"),
            *make_edge_case_rows(),
        ],
    )
    input_dtypes = docs_df.dtypes
    id_counts_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, "unused"))
        assert docs_df.dtypes == input_dtypes
        id_counts_by_stage.append(
            Counter(row.doc_id for row in docs_df.select("doc_id").collect())
        )
    filtered, deduplicated, mixed = id_counts_by_stage

    assert filtered.keys() >= {*range(48), 100, 101, 904} and not filtered.keys() & {
        200,
        900,
        901,
        902,
    }
    assert filtered.keys() - deduplicated.keys() == {100, 101}
    assert (
        mixed.keys() <= deduplicated.keys()
        and {mixed[i] for i in range(48)} == {3}
        and mixed[904] <= 1
    )
    pieces = corpus_pipeline.pack_sequences(spark, docs_df, "unused").collect()
    assert Counter(piece.doc_id for piece in pieces if piece.piece == 0) == mixed


def test_keeps_only_configured_languages(spark):
    docs_df = documents(
        spark,
        [
            (i, make_synthetic_text(i, 50, lang), lang)
            for i, lang in enumerate(list(SYLLABLES) * 8)
        ],
    )
    with overridden(spark, {corpus_pipeline.LANGUAGES_SETTING: "aa, cc"}):
        filtered_df = corpus_pipeline.filter_languages(spark, docs_df, "unused")
    assert Counter(row.lang for row in filtered_df.collect()) == {"aa": 8, "cc": 8}


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(table_path(str(tmp_path), "documents"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
