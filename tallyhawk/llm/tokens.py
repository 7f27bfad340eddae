"""Encode text columns as token ids using a `tokenizers` JSON file."""

import json
import os
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.models import BPE

from tallyhawk.llm.arrays import unflatten_bytes, flatten_bytes, lengths_to_offsets
from tallyhawk.llm.columns import text_slices

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
MAX_TOKENIZER_BYTES = 64 * 2**20
# Words are deduplicated within slices of this size. Ids are emitted in much smaller batches to save memory.
VOCABULARY_BYTES = 32 * 2**20
OUTPUT_BATCH_BYTES = 2**20
WORDS_PER_CALL = 1024

# A batch of rows, their flattened token ids, and each text's offset into those ids.
EncodedBatch = tuple[pa.RecordBatch, np.ndarray, np.ndarray]


def default_tokenizer_path(name: str = DEFAULT_TOKENIZER) -> str:
    """Return the path of a tokenizer file under `$TOKENIZER_DIR`. Defaults to the byte-level BPE."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> bytes:
    """Read a tokenizer file, which must be small enough to broadcast."""
    if Path(path).stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is larger than {MAX_TOKENIZER_BYTES} bytes")
    return Path(path).read_bytes()


class TextEncoder:
    """Produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`, without truncation or padding.

    Create it on the driver and use it in tasks. The definition is broadcast, so executors do not need the file. With
    `specials_as_text`, special token strings in the input are encoded as plain text.
    """

    def __init__(
        self,
        spark: SparkSession,
        tokenizer_path: str,
        *,
        specials_as_text: bool = False,
        slice_bytes: int = VOCABULARY_BYTES,
    ):
        definition = read_tokenizer(tokenizer_path).decode()
        self._by_word = _encodes_words_separately(json.loads(definition))
        self._definition = spark.sparkContext.broadcast(definition)
        self._specials_as_text = specials_as_text
        self._slice_bytes = slice_bytes

    def encode(self, batches: Iterable[pa.RecordBatch]) -> Iterator[EncodedBatch]:
        """Encode rows with a non-null `text`, `slice_bytes` at a time. Smaller slices use less memory but are slower."""
        encode = None
        for batch in batches:
            encode = encode or self.bound_to(self.tokenizer())
            for row_slice in text_slices(batch["text"], self._slice_bytes):
                yield from encode(batch[row_slice])

    def tokenizer(self) -> Tokenizer:
        """Load the tokenizer inside a task."""
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self._specials_as_text
        # The BPE word cache outlives the model even if cleared, so each task would leak megabytes in a reused worker.
        if isinstance(tokenizer.model, BPE) and hasattr(BPE, "_resize_cache"):
            tokenizer.model._resize_cache(0)
        return tokenizer

    def bound_to(
        self, tokenizer: Tokenizer
    ) -> Callable[[pa.RecordBatch], Iterator[EncodedBatch]]:
        """Return a function that encodes one slice of rows with the loaded `tokenizer`."""
        if self._by_word:
            return partial(_by_word, tokenizer, _token_lengths(tokenizer))
        return partial(_encode_by_text, tokenizer)


def _encodes_words_separately(definition: dict) -> bool:
    """Return whether this is plain byte-level BPE, where no token spans a word and the whitespace after it."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or definition.get("normalizer"))
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(
            all("!" <= character <= "~" for character in token["content"])
            and not (token["lstrip"] or token["rstrip"])
            for token in definition.get("added_tokens", [])
        )
    )


def _token_lengths(tokenizer: Tokenizer) -> np.ndarray:
    """Return token lengths in characters, indexed by id. In a byte-level vocabulary, a character represents one byte."""
    vocabulary = tokenizer.get_vocab()
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
    lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    return lengths


def _encode_by_text(
    tokenizer: Tokenizer, batch: pa.RecordBatch
) -> Iterator[EncodedBatch]:
    for row_slice in text_slices(batch["text"], OUTPUT_BATCH_BYTES):
        encodings = tokenizer.encode_batch_fast(
            batch["text"][row_slice].to_pylist(), add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        yield batch[row_slice], ids, lengths_to_offsets(list(map(len, encodings)))


def _by_word(
    tokenizer: Tokenizer, token_bytes: np.ndarray, batch: pa.RecordBatch
) -> Iterator[EncodedBatch]:
    """Encode each distinct word, including its leading whitespace, only once."""
    data, offsets = flatten_bytes(batch["text"])
    boundaries = find_word_boundaries(data, offsets)
    word_offsets = np.searchsorted(boundaries, offsets)
    words = unflatten_bytes(data, boundaries, pa.large_string()).dictionary_encode()
    distinct_words = words.dictionary
    chunks = (
        distinct_words.slice(start, WORDS_PER_CALL)
        for start in range(0, len(distinct_words), WORDS_PER_CALL)
    )
    encode = partial(
        tokenizer.encode_batch_fast, is_pretokenized=True, add_special_tokens=False
    )
    encodings = (
        encode([chunk.to_numpy(zero_copy_only=False).tolist()])[0].ids
        for chunk in chunks
    )
    ids = np.fromiter(chain.from_iterable(encodings), np.int32)
    id_offsets = np.searchsorted(
        lengths_to_offsets(token_bytes[ids]), flatten_bytes(distinct_words)[1]
    )
    ids_by_word = pa.LargeListArray.from_arrays(id_offsets, ids)
    for row_slice in text_slices(batch["text"], OUTPUT_BATCH_BYTES):
        slice_offsets = word_offsets[row_slice.start : row_slice.stop + 1]
        slice_ids = ids_by_word.take(
            words.indices[slice_offsets[0] : slice_offsets[-1]]
        )
        yield batch[
            row_slice
        ], slice_ids.values.to_numpy(), slice_ids.offsets.to_numpy()[
            slice_offsets - slice_offsets[0]
        ]


def find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries and of spaces or line feeds after visible ASCII or U+00C0 to U+07FF."""
    is_visible = (data > 0x20) & (data < 0x7F)
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & (
        (data[1:] == ord(" ")) | (data[1:] == ord("\n"))
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
