"""Word-level language identification, which detects language switches within a text."""

from collections.abc import Collection

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import array, col, exists, octet_length, pmod, xxhash64

from tallyhawk.functions.draws import SeededRandom
from tallyhawk.llm.arrays import lengths_to_offsets, segment_ids
from tallyhawk.llm.columns import UNDETERMINED, clean_text, map_texts
from tallyhawk.llm.crf import LinearChainCRF, fit_crf
from tallyhawk.llm.words import TokenizedTexts, split_words
from tallyhawk.operators.joins import join_lookup
from tallyhawk.operators.ordering import get_top_n_rows
from tallyhawk.operators.sizing import repartition_if_small
from tallyhawk.sources.scratch import materialize

LETTER = r"\p{L}"
MAX_MODEL_BYTES = 256 * 2**20

_SPAN_TYPE = "struct<lang: string, start_byte: long, end_byte: long>"
_PREDICTION_TYPE = (
    f"struct<lang_pred: string, score: double, spans: array<{_SPAN_TYPE}>>"
)


def train_language_model(
    documents: DataFrame,
    *,
    documents_per_language: int = 500,
    max_documents: int = 5_000,
    max_bytes: int = 8 * 2**20,
    seed: int = 42,
) -> LinearChainCRF:
    """Fit a model on the full texts of a bounded sample of documents (`doc_id`, `text`, `lang`).

    Documents are sampled at random, round-robin by language, up to `documents_per_language` each and `max_documents` in
    total. A document that would push the sample over `max_bytes` is skipped, never truncated. The id is used only to
    seed sampling, so the model does not depend on partitioning. Rows with a null `lang` or no letters are ignored,
    duplicate rows count once, and no other columns are read. With no valid training rows, the model has no languages.
    """
    texts = documents.select(
        "doc_id", col("lang").cast("string"), clean_text().alias("text")
    )
    valid_texts = texts.filter(col("lang").isNotNull() & col("text").rlike(LETTER))
    keyed_texts = valid_texts.withColumn(
        "draw", SeededRandom(seed, ["doc_id", "lang", "text"]).bits("sample")
    )
    sample = _sample_training_documents(
        keyed_texts, documents_per_language, max_documents, max_bytes
    )
    languages = sorted({row.lang for row in sample})
    words = split_words(
        pa.array([row.text for row in sample], pa.string()), at_punctuation=True
    )
    vocabulary, token_ids, word_indices = _filter_words_with_letters(words)
    labels = np.repeat(
        np.array([languages.index(row.lang) for row in sample], int), words.per_text
    )
    return fit_crf(languages, vocabulary, token_ids, labels[word_indices], seed)


def identify_languages(documents: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Predict the language of every word in `text`, and add or replace three columns.

    `lang_pred` is the language with the largest expected fraction of the words, with ties broken alphabetically, and
    `score` is that fraction. `spans` lists each run of words with the same most probable `lang`, with its UTF-8 offsets
    `start_byte` and `end_byte` (exclusive).

    If the text is null or has no letters, or the model has no languages, the result is `und` with score 0 and no spans.
    Each text is labeled as one sequence regardless of length. All rows are preserved, including duplicates, and empty
    input produces empty output. No other columns are read.
    """
    prediction = _prediction_column(documents.sparkSession, model)
    fields = {name: prediction[name] for name in ("lang_pred", "score", "spans")}
    return repartition_if_small(documents, "text").withColumns(fields)


def filter_by_language(
    documents: DataFrame,
    model: LinearChainCRF,
    *,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows whose predicted language scores above `min_score` and is in `languages`, if given.

    Rows are scored as in `identify_languages`, but no input column is replaced and none is added. Texts with no letters
    are dropped. If the model has no languages and `languages` is not given, all other rows are kept.
    """
    if not model.languages and languages is None:
        return documents.filter(clean_text().rlike(LETTER))
    allowed_languages = list(model.languages if languages is None else languages)
    # The prediction is referenced twice; wrapping it in an array ensures it is evaluated only once.
    should_keep = exists(
        array(_prediction_column(documents.sparkSession, model)),
        lambda prediction: (prediction["score"] > min_score)
        & prediction["lang_pred"].isin(allowed_languages),
    )
    return repartition_if_small(documents, "text").filter(should_keep)


def _sample_training_documents(
    texts: DataFrame, per_language: int, max_documents: int, max_bytes: int
) -> list[Row]:
    """Select documents by random key (`draw`) and size, so only the selected texts are shuffled and collected.

    Regardless of a language's size, only about twice the requested number of keys are ranked.
    """
    sizes = materialize(
        texts.select("lang", "draw", octet_length("text").alias("n_bytes")).distinct()
    )
    with_counts = join_lookup(
        sizes, sizes.groupBy("lang").count(), ["lang"], "inner", row_id="draw"
    )
    candidates = with_counts.filter(
        pmod(xxhash64("draw"), "count") < 2 * per_language + 32
    )
    selected_keys, remaining_bytes = [], max_bytes
    for row in (
        get_top_n_rows(candidates, ["lang"], ["draw"], per_language)
        .orderBy("rank", "draw")
        .take(max_documents)
    ):
        if row.n_bytes <= remaining_bytes:
            selected_keys.append(f"{row.draw}L")
            remaining_bytes -= row.n_bytes
    return sorted(
        texts.filter(f"draw IN ({', '.join(selected_keys) or 'NULL'})")
        .select("lang", "text")
        .distinct()
        .collect()
    )


def _prediction_column(spark: SparkSession, model: LinearChainCRF) -> Column:
    if model.n_bytes > MAX_MODEL_BYTES:
        raise ValueError(f"a model of {model.n_bytes} bytes is too large to broadcast")
    broadcast_params = spark.sparkContext.broadcast(vars(model))
    return map_texts(
        lambda texts: _predict(LinearChainCRF(**broadcast_params.value), texts),
        _PREDICTION_TYPE,
    )


def _filter_words_with_letters(
    words: TokenizedTexts,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the lowercased vocabulary, and the token ids and indices of the words that contain a letter."""
    token_ids, vocabulary = words.encode()
    word_indices = np.flatnonzero(
        np.asarray(pc.match_substring_regex(vocabulary, LETTER))[token_ids]
    )
    return pc.utf8_lower(vocabulary), token_ids[word_indices], word_indices


def _predict(model: LinearChainCRF, texts: pa.Array) -> pa.Array:
    words = split_words(texts, at_punctuation=True)
    vocabulary, token_ids, word_indices = _filter_words_with_letters(words)
    if not model.languages:
        word_indices = word_indices[:0]
    n_words = np.diff(np.searchsorted(word_indices, words.firsts))
    text_ids = segment_ids(n_words)
    label_names = pa.array([*model.languages, UNDETERMINED])
    labels = np.zeros(len(word_indices), int)
    scores = np.zeros((len(label_names), len(texts)))
    offset = 0
    for probabilities in (
        model.label(vocabulary, token_ids, n_words) if len(word_indices) else ()
    ):
        batch = slice(offset, offset := offset + probabilities.shape[1])
        labels[batch] = probabilities.argmax(axis=0)
        scores[:-1] += [
            np.bincount(text_ids[batch], row, len(texts)) for row in probabilities
        ]
    scores /= np.maximum(n_words, 1)
    best_labels = np.where(n_words > 0, scores.argmax(axis=0), len(model.languages))

    boundaries = np.flatnonzero(
        np.diff(text_ids * len(label_names) + labels, prepend=-1, append=-1)
    )
    span_starts = boundaries[:-1]
    end_bytes = words.ends_of(word_indices[boundaries[1:] - 1])
    spans = pa.StructArray.from_arrays(
        [
            label_names.take(labels[span_starts]),
            words.origins[word_indices[span_starts]],
            end_bytes,
        ],
        ["lang", "start_byte", "end_byte"],
    )
    spans_per_text = pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(text_ids[span_starts], minlength=len(texts))),
        spans,
    )
    return pa.StructArray.from_arrays(
        [
            label_names.take(best_labels),
            np.minimum(scores.max(axis=0), 1.0),
            spans_per_text,
        ],
        ["lang_pred", "score", "spans"],
    )
