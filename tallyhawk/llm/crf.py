"""A linear-chain conditional random field for word-level language ID (Lafferty, McCallum and Pereira, 2001).

A word's emission score for a language is the sum of its feature weights: hashed prefixes, suffixes and character
n-grams, plus lexicon membership. A transition matrix scores each pair of adjacent labels. Score and probability arrays
have one row per language and one column per word.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhawk.llm.arrays import (
    bounded_slices,
    flatten_bytes,
    lengths_to_offsets,
    segment_ids,
    segment_positions,
)

# Feature hash width. With many languages, fewer bits are used to stay within MAX_HASHED_WEIGHTS.
HASH_BITS = 17
MAX_HASHED_WEIGHTS = 2**23
# Maximum size of an inference batch, measured as words times languages.
MAX_CELLS = 2**21
LONGEST_NGRAM = 3
LONGEST_AFFIX = 4
LEXICON_WORDS = 500

MEAN_RUN_WORDS = 20
TRAINING_CHAIN_WORDS = 64
TRAINING_STEPS = 80
WORDS_PER_STEP = 8192
LEARNING_RATE = 0.3
WEIGHT_DECAY = 0.05

# Fibonacci hashing multiplier: an odd number close to 2^64 divided by the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_NGRAM, _PREFIX, _SUFFIX = range(3)


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF over `languages`, with `lexicons` of their most frequent words, feature `weights` and `transitions`."""

    languages: tuple[str, ...]
    lexicons: tuple[pa.Array, ...]
    weights: np.ndarray
    transitions: np.ndarray

    @property
    def n_bytes(self) -> int:
        """The model's in-memory size in bytes."""
        return sum(
            values.nbytes for values in (*self.lexicons, self.weights, self.transitions)
        )

    def features(self, words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the word indices and corresponding weight columns for each feature template."""
        lengths = pc.utf8_length(words).to_numpy()
        code_points = np.frombuffer(
            flatten_bytes(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        word_idx = segment_ids(lengths)
        offsets = lengths_to_offsets(lengths)
        hashes = np.zeros(len(code_points) + 1, np.uint64)
        hash_bits = (self.weights.shape[1] - len(self.languages) - 1).bit_length()
        for n in range(1, LONGEST_AFFIX + 1):
            hashes = (hashes[:-1] + code_points[n - 1 :]) * _MULTIPLIER
            columns = (hashes >> np.uint64(64 - hash_bits)).view(np.int64)
            eligible_idx = np.flatnonzero(lengths >= n)
            yield eligible_idx, columns[offsets[eligible_idx]] ^ _PREFIX
            yield eligible_idx, columns[offsets[eligible_idx + 1] - n] ^ _SUFFIX
            if n <= LONGEST_NGRAM:
                is_within_word = word_idx[n - 1 :] == word_idx[: len(columns)]
                yield word_idx[n - 1 :][is_within_word], columns[
                    is_within_word
                ] ^ _NGRAM
        for lexicon_idx, lexicon in enumerate(self.lexicons):
            matched_idx = np.flatnonzero(pc.is_in(words, lexicon))
            yield matched_idx, np.full(len(matched_idx), 2**hash_bits + lexicon_idx)

    def scores(self, words: pa.Array) -> np.ndarray:
        """Return each word's emission score for each language, ignoring neighbouring words."""
        scores = np.zeros((len(self.languages), len(words)))
        for word_idx, columns in self.features(words):
            for label_scores, weights in zip(scores, self.weights):
                label_scores += np.bincount(word_idx, weights[columns], len(words))
        return scores

    def infer(
        self, vocabulary: pa.Array, word_ids: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run `forward_backward` on chains of the given `lengths`, with words encoded as vocabulary indices."""
        return forward_backward(
            self._potentials(vocabulary, word_ids), np.exp(self.transitions), lengths
        )

    def label(
        self, vocabulary: pa.Array, word_ids: np.ndarray, lengths: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield per-word label marginals in batches of at most `MAX_CELLS`, treating each text as one chain."""
        offsets = lengths_to_offsets(lengths)
        max_words = MAX_CELLS // len(self.languages)
        for batch in bounded_slices(offsets, max_words):
            words = word_ids[offsets[batch.start] : offsets[batch.stop]]
            if len(words) > max_words:
                yield from self._label_in_parts(
                    vocabulary, np.split(words, range(max_words, len(words), max_words))
                )
            elif len(words):
                yield self.infer(vocabulary, words, lengths[batch][lengths[batch] > 0])[
                    0
                ]

    def _label_in_parts(
        self, vocabulary: pa.Array, chunks: Sequence[np.ndarray]
    ) -> Iterator[np.ndarray]:
        """Label an oversized chain in chunks, passing forward and backward messages across chunk boundaries."""
        transition_potentials = np.exp(self.transitions)
        uniform = np.ones(len(self.languages), np.float32)

        def infer_chunk(
            chunk: np.ndarray, forward_message: np.ndarray, backward_message: np.ndarray
        ) -> np.ndarray:
            potentials = self._potentials(vocabulary, chunk)
            potentials[:, 0] *= forward_message
            potentials[:, -1] *= backward_message
            return forward_backward(
                potentials, transition_potentials, np.array([len(chunk)])
            )[0]

        backward, forward = [uniform], uniform
        for chunk in reversed(chunks[1:]):
            backward.append(
                transition_potentials @ infer_chunk(chunk, uniform, backward[-1])[:, 0]
            )
        for chunk in chunks:
            yield infer_chunk(chunk, forward, backward.pop())
            forward = (
                transition_potentials.T @ infer_chunk(chunk, forward, uniform)[:, -1]
            )

    def _potentials(self, vocabulary: pa.Array, word_ids: np.ndarray) -> np.ndarray:
        is_used = np.bincount(word_ids, minlength=len(vocabulary)) > 0
        scores = self.scores(vocabulary.filter(is_used))
        return (
            np.exp(scores - scores.max(axis=0))
            .astype(np.float32)
            .take(np.cumsum(is_used)[word_ids] - 1, axis=1)
        )


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-word label marginals and the expected transition count for each pair of labels.

    `emissions` and `transitions` are potentials (exponentiated scores), and `lengths` holds the lengths of consecutive
    chains of words. All chains are processed together: words are packed in time-major order, longest chain first, so
    that each step operates on one contiguous slice.
    """
    longest_first = np.argsort(-lengths, kind="stable")
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    order = lengths_to_offsets(lengths)[longest_first][
        segment_positions(batch_sizes)
    ] + segment_ids(batch_sizes)
    offsets = lengths_to_offsets(batch_sizes).tolist()
    step_slices = [
        (slice(a, a + c - b), slice(b, c))
        for a, b, c in zip(offsets, offsets[1:], offsets[2:])
    ]
    emissions = emissions.take(order, axis=1)

    forward = emissions.copy()
    for prev, curr in step_slices:
        alpha = (transitions.T @ forward[:, prev]) * emissions[:, curr]
        forward[:, curr] = alpha / alpha.sum(axis=0)

    backward = np.ones_like(forward)
    expected_transitions = np.zeros_like(transitions)
    for prev, curr in reversed(step_slices):
        weighted_backward = emissions[:, curr] * backward[:, curr]
        beta = transitions @ weighted_backward
        expected_transitions += (
            forward[:, prev] / (forward[:, prev] * beta).sum(axis=0)
        ) @ weighted_backward.T
        backward[:, prev] = beta / beta.sum(axis=0)

    forward *= backward
    forward /= forward.sum(axis=0)
    inverse_order = np.empty_like(order)
    inverse_order[order] = np.arange(len(order))
    return forward.take(inverse_order, axis=1), expected_transitions * transitions


def split_into_chains(lengths: np.ndarray, max_length: int) -> np.ndarray:
    """Split each sequence into the fewest near-equal chains of at most `max_length` words, and return their lengths."""
    n_chains = -(-lengths // max_length)
    sequence_idx = segment_ids(n_chains)
    return (lengths[sequence_idx] + segment_positions(n_chains)) // n_chains[
        sequence_idx
    ]


def fit_crf(
    languages: Sequence[str],
    vocabulary: pa.Array,
    word_ids: np.ndarray,
    labels: np.ndarray,
    seed: int,
) -> LinearChainCRF:
    """Fit a CRF by maximising the conditional likelihood of labelled words with AdaGrad.

    Single-label texts contain no language switches, so each step concatenates random spans of words to simulate them.
    """
    n_labels = len(languages)
    hash_bits = min(
        HASH_BITS, (MAX_HASHED_WEIGHTS // max(n_labels, 1)).bit_length() - 1
    )
    counts = (
        np.bincount(word_ids[labels == label], minlength=len(vocabulary))
        for label in range(n_labels)
    )
    model = LinearChainCRF(
        tuple(languages),
        tuple(
            vocabulary.take(
                np.argsort(-n, kind="stable")[: min(LEXICON_WORDS, (n > 1).sum())]
            )
            for n in counts
        ),
        np.zeros((n_labels, 2**hash_bits + n_labels), np.float32),
        np.zeros((n_labels, n_labels), np.float32),
    )
    rng = np.random.default_rng(seed)
    parameters = (model.weights, model.transitions)
    accumulators = [np.ones_like(param) for param in parameters]
    for _ in range(TRAINING_STEPS if len(word_ids) else 0):
        spans = rng.geometric(1 / MEAN_RUN_WORDS, WORDS_PER_STEP // MEAN_RUN_WORDS)
        batch = (
            np.repeat(rng.integers(len(word_ids), size=len(spans)), spans)
            + segment_positions(spans)
        ) % len(word_ids)
        unique_ids, local_ids = np.unique(word_ids[batch], return_inverse=True)
        chain_lengths = split_into_chains(np.array([len(batch)]), TRAINING_CHAIN_WORDS)
        gradients = likelihood_gradient(
            model, vocabulary.take(unique_ids), local_ids, labels[batch], chain_lengths
        )
        for param, accumulator, grad in zip(parameters, accumulators, gradients):
            grad -= WEIGHT_DECAY * param
            accumulator += grad**2
            param += LEARNING_RATE * grad / np.sqrt(accumulator)
    return model


def likelihood_gradient(
    model: LinearChainCRF,
    vocabulary: pa.Array,
    word_ids: np.ndarray,
    labels: np.ndarray,
    chain_lengths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-likelihood gradients for the feature weights and transitions: observed minus expected counts."""
    marginals, expected_transitions = model.infer(vocabulary, word_ids, chain_lengths)
    word_idx, columns = map(np.concatenate, zip(*model.features(vocabulary)))
    feature_grad = np.empty_like(model.weights)
    for label, expected in enumerate(marginals):
        word_grad = np.bincount(word_ids, (labels == label) - expected, len(vocabulary))
        feature_grad[label] = np.bincount(
            columns, word_grad[word_idx], feature_grad.shape[1]
        )
    successor_idx = np.flatnonzero(segment_positions(chain_lengths))
    transition_grad = -expected_transitions
    np.add.at(transition_grad, (labels[successor_idx - 1], labels[successor_idx]), 1)
    return feature_grad, transition_grad
