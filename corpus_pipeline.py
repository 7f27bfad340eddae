"""Build packed training sequences from raw documents: language filtering, near-deduplication, mixing and packing.

Each stage is a function of `(spark, docs, sf_dir)`. All stages except the last preserve their input columns,
regardless of column names. No stage truncates long texts, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhawk.llm.language_id import filter_by_language, train_language_model
from tallyhawk.llm.mixing import plan_mix
from tallyhawk.llm.packing import pack_documents
from tallyhawk.llm.queries import END_OF_DOCUMENT_ID, SOURCE_WEIGHTS
from tallyhawk.llm.simhash import drop_near_duplicates
from tallyhawk.llm.tokens import default_tokenizer_path
from tallyhawk.sources.scratch import materialize
from tallyhawk.sources.tables import table_path

# Spark config key for a comma-separated list of languages to keep. If unset, all languages are kept.
LANGUAGES_SETTING = "spark.tallyhawk.corpus.languages"
# Earlier stages have already grown the executor heaps when packing runs, leaving less memory for the tokenizer.
PACKING_BATCH_BYTES = 8 * 2**20


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose dominant language by word count is allowed, using a model trained on rows with a `lang`.

    Null texts, texts without letters and texts where two languages tie are dropped. Duplicate rows are kept or dropped
    together. A null `lang` does not exclude a row; if no row has a `lang` and no languages are configured, all other
    texts are kept.
    """
    allowed_languages = spark.conf.get(LANGUAGES_SETTING, "").replace(",", " ").split()
    return filter_by_language(
        docs, train_language_model(docs), languages=allowed_languages or None
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group.

    Null and blank texts form a single group.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each document 0 to 3 times, preserving its id, to match the target source weights.

    A null source is its own group, a null text has zero words, and duplicate rows count as separate documents. Ties
    are broken by a seeded hash.
    """
    return plan_mix(docs, SOURCE_WEIGHTS).apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every chunk of every row, including duplicates, into sequences of 1024 tokens.

    Null texts are treated as empty, and chunks of equal length are interchangeable.
    """
    return pack_documents(
        docs,
        default_tokenizer_path(),
        end_id=END_OF_DOCUMENT_ID,
        slice_bytes=PACKING_BATCH_BYTES,
    )


STAGES = [
    ("language_id", filter_languages),
    ("simhash_near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result in the shared scratch directory."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
