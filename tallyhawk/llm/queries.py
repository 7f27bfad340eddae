"""Queries that run each operator with its production settings on a directory of tables, given `(spark, data_dir)`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2, size

from tallyhawk.llm.collocations import mine_collocations
from tallyhawk.llm.embedding_dedup import embedding_groups
from tallyhawk.llm.language_id import identify_languages, train_language_model
from tallyhawk.llm.licenses import scan_licenses
from tallyhawk.llm.lm_scoring import count_ngrams, score_by_counts, score_documents
from tallyhawk.llm.mixing import plan_mix
from tallyhawk.llm.packing import pack_documents
from tallyhawk.llm.simhash import simhash_groups
from tallyhawk.llm.spelled_tokens import ByteLevelAdapter, SentencePieceAdapter
from tallyhawk.llm.token_alignment import align_tokenizers
from tallyhawk.llm.tokens import default_tokenizer_path
from tallyhawk.llm.top_k import quantize_vector, top_inner_products
from tallyhawk.llm.warc import read_archive, write_archive
from tallyhawk.sources.scratch import materialize, new_scratch_path
from tallyhawk.sources.tables import table_path

SOURCE_WEIGHTS = (5, 2, 1)
END_OF_DOCUMENT_ID = 2
PIECE_TOKENIZER = "piece_bpe_32k.model"


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five other embeddings by quantized inner product for each embedding whose id is divisible by 50."""
    vectors = _read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize_vector("embedding").alias("vector")
    )
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors)


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram backoff model built from all other documents (leave-one-out)."""
    return score_documents(_read_table(spark, data_dir, "documents"))


def stored_backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute `backoff_scores` from materialized n-gram counts, which can be reused to score later batches."""
    documents = _read_table(spark, data_dir, "documents")
    return score_by_counts(
        documents, materialize(count_ngrams(documents)), are_counted=True
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a corpus-sized mix, with at most three epochs per source."""
    return plan_mix(_read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS).report()


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return simhash_groups(_read_table(spark, data_dir, "documents"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's matches at a cosine similarity of at least 0.95, and its near-duplicate group."""
    return embedding_groups(_read_table(spark, data_dir, "embeddings"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the `held_out` quarter of the documents from training."""
    documents = _read_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
    model = train_language_model(documents.filter(~held_out))
    return identify_languages(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        size("spans").alias("n_spans"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document, if any."""
    return scan_licenses(_read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive and read back the record metadata."""
    path = new_scratch_path(spark, "archive")
    write_archive(_read_table(spark, data_dir, "pages"), path)
    records = read_archive(spark, path, with_payloads=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return the position of each document chunk."""
    return pack_documents(
        _read_table(spark, data_dir, "documents"),
        default_tokenizer_path(),
        end_id=END_OF_DOCUMENT_ID,
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's 2,000 strongest collocations of two to four words that occur at least 30 times."""
    return mine_collocations(_read_table(spark, data_dir, "documents"))


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and report how frequent those alignments are."""
    byte_level = ByteLevelAdapter(spark, default_tokenizer_path())
    sentence_piece = SentencePieceAdapter(
        spark, default_tokenizer_path(PIECE_TOKENIZER)
    )
    details = {"groups_sha256": sha2("groups", 256)}
    alignment = align_tokenizers(
        _read_table(spark, data_dir, "documents"), byte_level, sentence_piece, details
    )
    return alignment.per_document().fillna("", list(details))


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))
