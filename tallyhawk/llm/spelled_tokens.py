"""Tokenizer adapters that map every token to its bytes, so that the output of two tokenizers can be aligned."""

import re
from collections.abc import Callable
from functools import partial
from itertools import chain
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor

from tallyhawk.llm.arrays import unflatten_bytes, flatten_bytes, lengths_to_offsets
from tallyhawk.llm.columns import text_slices
from tallyhawk.llm.tokens import TextEncoder, read_tokenizer, find_word_boundaries
from tallyhawk.llm.words import SPACE

# The symbol SentencePiece uses to represent a space.
SPACE_MARK = "▁"
BYTES_PER_CALL = 2**18

_EMPTY_IDS = pa.array([], pa.large_list(pa.int32()))


class TokenCodec(NamedTuple):
    """An `encode` function from space-prefixed texts to token id lists, and a `token_bytes` lookup indexed by id."""

    encode: Callable[[pa.Array], pa.LargeListArray]
    token_bytes: pa.BinaryArray


class TokenizerAdapter(Protocol):
    """A tokenizer created on the driver. Executors do not need a copy of its file."""

    def load(self) -> TokenCodec:
        """Initialize the tokenizer inside a task."""


class ByteLevelAdapter:
    """Adapter for a byte-level BPE tokenizer loaded from a `tokenizers` JSON file."""

    def __init__(self, spark: SparkSession, tokenizer_path: str):
        self._encoder = TextEncoder(spark, tokenizer_path, specials_as_text=True)

    def load(self) -> TokenCodec:
        """Build the codec. The vocabulary keeps printable Latin-1 bytes as is and maps the rest to U+0100 onward."""
        printable = [
            code for code in range(256) if chr(code).isprintable() and code != SPACE
        ]
        unicode_to_byte = dict(
            enumerate(sorted(set(range(256)) - set(printable)), 0x100)
        )
        tokenizer = self._encoder.tokenizer()
        vocab = (
            tokenizer.id_to_token(token_id) or ""
            for token_id in range(tokenizer.get_vocab_size())
        )
        encode_rows = self._encoder.bound_to(tokenizer)

        def encode(texts: pa.Array) -> pa.LargeListArray:
            chunks = encode_rows(pa.record_batch({"text": texts}))
            return pa.concat_arrays(
                [
                    _EMPTY_IDS,
                    *(
                        pa.LargeListArray.from_arrays(offsets, ids)
                        for _, ids, offsets in chunks
                    ),
                ]
            )

        return TokenCodec(
            encode,
            pa.array(
                token.translate(unicode_to_byte).encode("latin-1", "replace")
                for token in vocab
            ),
        )


class SentencePieceAdapter:
    """Adapter for a SentencePiece model that prepends a space. Each text's leading space is removed to compensate."""

    def __init__(self, spark: SparkSession, model_path: str):
        self._model = spark.sparkContext.broadcast(read_tokenizer(model_path))

    def load(self) -> TokenCodec:
        """Build the codec. Repeated words are encoded once if the model preserves spaces and no piece spans words."""
        model = SentencePieceProcessor(model_proto=self._model.value)
        pieces = model.id_to_piece(list(range(len(model))))
        token_bytes = [
            (
                bytes.fromhex(piece[3:5])
                if model.is_byte(token_id)
                else piece.replace(SPACE_MARK, " ").encode()
            )
            for token_id, piece in enumerate(pieces)
        ]
        preserves_spaces = (
            b"".join(token_bytes[token_id] for token_id in model.encode(" a  a "))
            == b"  a  a "
        )
        can_encode_by_word = preserves_spaces and not any(
            re.search(f"[^{SPACE_MARK}]{SPACE_MARK}", piece) for piece in pieces
        )
        return TokenCodec(
            partial(
                _encode_pieces_by_word if can_encode_by_word else _encode_pieces, model
            ),
            pa.array(token_bytes),
        )


def _encode_pieces(model: SentencePieceProcessor, texts: pa.Array) -> pa.LargeListArray:
    def encode(batch: pa.Array) -> pa.LargeListArray:
        ids = model.encode(
            [text[1:] for text in batch.to_numpy(zero_copy_only=False)], num_threads=1
        )
        offsets = lengths_to_offsets(list(map(len, ids)))
        return pa.LargeListArray.from_arrays(
            offsets, np.fromiter(chain.from_iterable(ids), np.int32)
        )

    return pa.concat_arrays(
        [
            _EMPTY_IDS,
            *(encode(texts[rows]) for rows in text_slices(texts, BYTES_PER_CALL)),
        ]
    )


def _encode_pieces_by_word(
    model: SentencePieceProcessor, texts: pa.Array
) -> pa.LargeListArray:
    """Encode each distinct space-prefixed word once, then reassemble the token ids for each text.

    A text's trailing space stays attached to the preceding word, since it would be lost if encoded alone.
    """
    data, offsets = flatten_bytes(texts)
    starts = find_word_boundaries(data, offsets)[:-1]
    starts = starts[
        (data[starts] == SPACE) & ~np.isin(starts + 1, offsets, kind="table")
    ]
    words = unflatten_bytes(
        data, np.append(starts, len(data)), pa.large_string()
    ).dictionary_encode()
    encoded = _encode_pieces(model, words.dictionary).take(words.indices)
    return pa.LargeListArray.from_arrays(
        encoded.offsets.to_numpy()[np.searchsorted(starts, offsets)], encoded.values
    )
