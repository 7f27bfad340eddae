"""Vectorised word tokenization of a text column, without allocating a Python object per word."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhawk.llm.arrays import unflatten_bytes, flatten_bytes

SPACE = ord(" ")
_WHITESPACE = string.whitespace.encode()
_NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
# The trailing UTF-8 bytes of U+00AA, U+00B5 and U+00BA, the only letters from U+0080 to U+00BF.
_LATIN_1_LETTERS = (0xAA, 0xB5, 0xBA)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, in order, with ASCII letters lowercased.

    `joined` holds the bytes of every word, each followed by one space, and word i starts at `bounds[i]`. Text t spans
    the word indices `firsts[t]:firsts[t + 1]`. `origins` holds each word's byte offset in its source text.
    """

    joined: np.ndarray
    bounds: np.ndarray
    firsts: np.ndarray
    origins: np.ndarray

    @property
    def per_text(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.firsts)

    def encode(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return the indices and the vocabulary."""
        encoded = unflatten_bytes(
            self.joined, self.bounds, pa.large_binary()
        ).dictionary_encode()
        return encoded.indices.to_numpy(), pc.ascii_rtrim(
            encoded.dictionary.cast(pa.string()), " "
        )

    def places_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's index in `vocabulary`, or -1 if it is missing."""
        padded_vocab = pc.binary_join_element_wise(vocabulary, "", " ").cast(
            pa.large_binary()
        )
        return (
            pc.index_in(
                unflatten_bytes(self.joined, self.bounds, pa.large_binary()),
                padded_vocab,
            )
            .fill_null(-1)
            .to_numpy()
        )

    def ends_of(self, word_indices: np.ndarray | int) -> np.ndarray:
        """Return the exclusive end byte offset of each given word in its source text."""
        return (
            self.origins[word_indices]
            + self.bounds[word_indices + 1]
            - self.bounds[word_indices]
            - 1
        )


def split_words(texts: pa.Array, *, at_punctuation: bool = False) -> TokenizedTexts:
    """Split non-null texts on ASCII whitespace and, optionally, on ASCII, Latin-1 and typographic punctuation."""
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    )
    separators = _NOT_ALPHANUMERIC if at_punctuation else _WHITESPACE
    translation_table = bytes.maketrans(
        string.ascii_uppercase.encode() + separators,
        string.ascii_lowercase.encode() + b" " * len(separators),
    )
    data = np.frombuffer(bytearray(data).translate(translation_table), np.uint8)
    if at_punctuation:
        _replace_unicode_punctuation(data)

    in_word = data != SPACE
    prev_in_word = np.roll(in_word, 1)
    word_starts = np.flatnonzero(in_word & ~prev_in_word)
    joined = data[in_word | prev_in_word]
    first_word_idx = np.searchsorted(word_starts, offsets)
    bounds = np.concatenate([[0], np.flatnonzero(joined == SPACE) + 1])
    return TokenizedTexts(
        joined,
        bounds,
        first_word_idx,
        word_starts - np.repeat(offsets[:-1], np.diff(first_word_idx)),
    )


def _replace_unicode_punctuation(data: np.ndarray) -> None:
    """Replace non-letter characters in U+0080-U+00BF and U+2000-U+203F with spaces, in place."""
    latin1_starts = np.flatnonzero(data == 0xC2)
    general_punct_starts = np.flatnonzero(data == 0xE2)
    data[
        latin1_starts[~np.isin(data[latin1_starts + 1], _LATIN_1_LETTERS), None]
        + np.arange(2)
    ] = SPACE
    data[
        general_punct_starts[data[general_punct_starts + 1] == 0x80, None]
        + np.arange(3)
    ] = SPACE
