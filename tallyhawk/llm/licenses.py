"""Detect license texts and statements in documents and measure their coverage. Matching requires no shuffle."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import get, when

from tallyhawk.llm.arrays import segment_ids
from tallyhawk.llm.columns import map_texts
from tallyhawk.llm.license_templates import (
    KINDS,
    MENTION,
    TEXT,
    Template,
    default_templates,
)
from tallyhawk.llm.patience import Pair, align
from tallyhawk.llm.words import split_words
from tallyhawk.operators.sizing import repartition_if_small

# Minimum consecutive words that count towards a full-text match. Shorter runs occur by chance in any long document.
MIN_RUN_WORDS = 3

_MATCH_FIELDS = {
    "license": pa.string(),
    "family": pa.string(),
    "kind": pa.string(),
    "coverage": pa.float64(),
    "start_byte": pa.int64(),
    "end_byte": pa.int64(),
}
_MATCHES_TYPE = """array<struct<
    license: string, family: string, kind: string, coverage: double, start_byte: long, end_byte: long>>"""
_UNKNOWN = -1


@dataclass(frozen=True, eq=False)
class _EncodedTemplate:
    """A template with its token ids, the positions of each required span, and the minimum number of words to match."""

    template: Template
    codes: np.ndarray
    required: Sequence[Sequence[int]]
    n_needed: int


class _Match(NamedTuple):
    wording: _EncodedTemplate
    pairs: Sequence[Pair]

    @property
    def rank(self) -> tuple:
        """Sort key (lower is better): kind, skipped minus matched words, template length, then document position."""
        n_skipped = self.pairs[-1][1] + 1 - self.pairs[0][1] - len(self.pairs)
        kind_priority = KINDS.index(self.wording.template.kind)
        return (
            kind_priority,
            n_skipped - len(self.pairs),
            len(self.wording.codes),
            self.pairs[0][0],
        )


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] | None = None,
    *,
    min_coverage: float = 0.8,
    min_text_coverage: float = 0.25,
) -> DataFrame:
    """Align each document (`doc_id`, `text`) with the templates, ignoring punctuation, whitespace and ASCII case.

    Coverage is the fraction of a template's words that appear in order in the document. A full license text is aligned
    with the entire document, allowing any number of insertions, and must reach `min_text_coverage`. A statement or
    mention must reach `min_coverage` after subtracting inserted words from matched words.

    Each word belongs to at most one match. Full texts take priority over statements, and statements over mentions.
    Within a kind, matches are ranked by matched minus skipped words. Ties are broken by shorter template, then earlier
    position, then template order.

    Returns one row per input row: `doc_id`; the `license`, `family`, `kind` and `coverage` of the best match other than
    a mention, or nulls; and all `matches`, best first, each with its UTF-8 offsets `start_byte` and `end_byte`. Null or
    empty texts have no matches, and long texts are not truncated. Null and duplicate ids pass through. No other columns
    are read, and empty input produces empty output.
    """
    if not (0 < min_coverage <= 1 and 0 < min_text_coverage <= 1):
        raise ValueError("a coverage must lie between 0 and 1")
    scanner = _Scanner(
        default_templates() if templates is None else templates,
        min_coverage,
        min_text_coverage,
    )
    matches = map_texts(scanner.scan, _MATCHES_TYPE).alias("matches")
    best_match = get("matches", 0)
    declared_license = when(best_match["kind"] != MENTION, best_match)
    license_cols = [
        declared_license[name].alias(name)
        for name in ("license", "family", "kind", "coverage")
    ]
    return (
        repartition_if_small(documents, "doc_id")
        .select("doc_id", matches)
        .select("doc_id", *license_cols, "matches")
    )


class _Scanner:
    """Matches texts against encoded templates on the executors. Its prefilters never discard a possible match."""

    def __init__(
        self,
        templates: Sequence[Template],
        min_coverage: float,
        min_text_coverage: float,
    ):
        words = split_words(
            pa.array([template.text for template in templates], pa.string()),
            at_punctuation=True,
        )
        if not words.per_text.all():
            raise ValueError("every template needs a word")
        token_ids, self.vocabulary = words.encode()
        self.n_codes = max(len(self.vocabulary), 1)
        self.texts = []
        self.phrases = []
        for template, start, end in zip(templates, words.firsts, words.firsts[1:]):
            text_bytes, byte_offsets = (
                np.frombuffer(template.text.encode(), np.uint8),
                words.origins[start:end],
            )
            opened, closed = (
                np.cumsum(text_bytes == ord(brace))[byte_offsets] for brace in "{}"
            )
            required = [
                np.flatnonzero((opened == n) & (closed < n)).tolist()
                for n in set(opened[opened > closed])
            ]
            threshold, group = (
                (min_text_coverage, self.texts)
                if template.kind == TEXT
                else (min_coverage, self.phrases)
            )
            group.append(
                _EncodedTemplate(
                    template,
                    token_ids[start:end],
                    required,
                    math.ceil(threshold * (end - start) - 1e-9),
                )
            )
        ngram_keys = [self._runs(encoded.codes)[1] for encoded in self.texts]
        self.known_runs = np.unique(np.concatenate([[_UNKNOWN], *ngram_keys]))
        self.runs_of_texts = [
            np.searchsorted(self.known_runs, keys) for keys in ngram_keys
        ]

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the license matches for each text."""
        words = split_words(texts, at_punctuation=True)
        token_ids = words.places_in(self.vocabulary).copy()
        text_ids = segment_ids(words.per_text)
        candidates: list[list[_Match]] = [[] for _ in range(len(texts))]
        for row in self._may_hold_texts(token_ids, text_ids):
            candidates[row] += self._take_texts(
                token_ids[words.firsts[row] : words.firsts[row + 1]]
            )
        for row, encoded in self._may_hold_phrases(token_ids, text_ids):
            candidates[row] += _find_phrase(
                token_ids[words.firsts[row] : words.firsts[row + 1]], encoded
            )

        def to_record(match: _Match, offset: int) -> tuple:
            template = match.wording.template
            coverage = len(match.pairs) / len(match.wording.codes)
            span = words.origins[offset + match.pairs[0][0]], words.ends_of(
                offset + match.pairs[-1][0]
            )
            return template.license, template.family, template.kind, coverage, *span

        records = [
            [
                to_record(match, offset)
                for match in _select_non_overlapping_matches(matches)
            ]
            for matches, offset in zip(candidates, words.firsts)
        ]
        return pa.array(records, pa.list_(pa.struct(_MATCH_FIELDS)))

    def _runs(self, token_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and integer key of each n-gram of `MIN_RUN_WORDS` in-vocabulary words."""
        starts = np.flatnonzero(
            token_ids[: max(len(token_ids) + 1 - MIN_RUN_WORDS, 0)] != _UNKNOWN
        )
        ngram_keys = np.int64(0)
        for offset in range(1, MIN_RUN_WORDS):
            starts = starts[token_ids[starts + offset] != _UNKNOWN]
        for offset in range(MIN_RUN_WORDS):
            ngram_keys = ngram_keys * self.n_codes + token_ids[starts + offset]
        return starts, ngram_keys

    def _may_hold_texts(
        self, token_ids: np.ndarray, text_ids: np.ndarray
    ) -> np.ndarray:
        starts, ngram_keys = self._runs(token_ids)
        n_shared = np.bincount(text_ids[starts[np.isin(ngram_keys, self.known_runs)]])
        return np.flatnonzero(
            MIN_RUN_WORDS * n_shared
            >= min((encoded.n_needed for encoded in self.texts), default=math.inf)
        )

    def _take_texts(self, token_ids: np.ndarray) -> Iterator[_Match]:
        """Repeatedly yield the best full-text match and mask its words in place, as a document may contain several."""
        while True:
            ngram_keys = self._runs(token_ids)[1]
            indices = np.searchsorted(self.known_runs, ngram_keys, "right") - 1
            is_shared = np.zeros(len(self.known_runs), bool)
            is_shared[indices[self.known_runs[indices] == ngram_keys]] = True
            n_covered = (
                _count_covered_words(np.flatnonzero(is_shared[ngram_ids]))
                for ngram_ids in self.runs_of_texts
            )
            candidates = (
                _align_text(token_ids, encoded)
                for encoded, n in zip(self.texts, n_covered)
                if n >= encoded.n_needed
            )
            matches = [
                match
                for match in candidates
                if len(match.pairs) >= match.wording.n_needed
                and _has_required_spans(match)
            ]
            if not matches:
                return
            best_match = min(matches, key=lambda match: match.rank)
            token_ids[[pos for pos, _ in best_match.pairs]] = _UNKNOWN
            yield best_match

    def _may_hold_phrases(
        self, token_ids: np.ndarray, text_ids: np.ndarray
    ) -> Iterator[tuple[int, _EncodedTemplate]]:
        """Yield (text index, phrase template) pairs where the text has enough of the template's words, in any order."""
        pair_keys, counts = np.unique(
            (text_ids * self.n_codes + token_ids)[token_ids != _UNKNOWN],
            return_counts=True,
        )
        rows, known_ids = np.divmod(pair_keys, self.n_codes)
        is_present = np.bincount(known_ids, minlength=self.n_codes) > 0

        def count_overlap(query_ids: np.ndarray) -> np.ndarray:
            return np.bincount(
                rows,
                np.minimum(
                    counts, np.bincount(query_ids, minlength=self.n_codes)[known_ids]
                ),
            )

        for encoded in self.phrases:
            required = encoded.codes[[pos for span in encoded.required for pos in span]]
            if is_present[required].all():
                is_candidate = (count_overlap(required) == len(required)) & (
                    count_overlap(encoded.codes) >= encoded.n_needed
                )
                yield from ((row, encoded) for row in np.flatnonzero(is_candidate))


def _count_covered_words(starts: np.ndarray) -> int:
    """Count the words covered by the n-grams at the given start positions, which must be in ascending order."""
    return np.minimum(np.diff(starts, prepend=-MIN_RUN_WORDS), MIN_RUN_WORDS).sum()


def _align_text(token_ids: np.ndarray, encoded: _EncodedTemplate) -> _Match:
    pairs = align(token_ids.tolist(), encoded.codes.tolist())
    runs = (
        list(run)
        for _, run in groupby(
            enumerate(pairs), lambda x: (x[1][0] - x[0], x[1][1] - x[0])
        )
    )
    return _Match(
        encoded, [pair for run in runs if len(run) >= MIN_RUN_WORDS for _, pair in run]
    )


def _find_phrase(token_ids: np.ndarray, encoded: _EncodedTemplate) -> Iterator[_Match]:
    """Yield the matches of a phrase template using a sliding window.

    Insertions are penalized, so a match is no longer than the template plus the number of words it may omit.
    """
    template_tokens = encoded.codes.tolist()
    window_size = 2 * len(encoded.codes) - encoded.n_needed
    for start in _find_candidate_starts(token_ids, encoded, window_size).tolist():
        pairs = [
            (start + i, j)
            for i, j in align(
                token_ids[start : start + window_size].tolist(), template_tokens
            )
        ]
        n_inserted = pairs[-1][0] + 1 - pairs[0][0] - len(pairs)
        if len(pairs) - n_inserted >= encoded.n_needed and _has_required_spans(
            match := _Match(encoded, pairs)
        ):
            yield match


def _has_required_spans(match: _Match) -> bool:
    """Return whether every required span is fully matched, with no insertions."""
    offsets = {j: i - j for i, j in match.pairs}
    return all(
        offsets.get(j, "missing") == offsets.get(span[0])
        for span in match.wording.required
        for j in span
    )


def _find_candidate_starts(
    token_ids: np.ndarray, encoded: _EncodedTemplate, window_size: int
) -> np.ndarray:
    """Return the start positions of windows that begin with a template word and contain enough template words.

    Each word's count is capped at its frequency in the template: an occurrence counts only for windows that contain it
    and have not already reached that cap.
    """
    positions = np.flatnonzero(np.isin(token_ids, encoded.codes))
    positions_by_token = positions[np.argsort(token_ids[positions], kind="stable")]
    lag_indices = (
        np.arange(len(positions_by_token))
        - np.bincount(encoded.codes)[token_ids[positions_by_token]]
    )
    lag_positions = positions_by_token[np.maximum(lag_indices, 0)]
    lag_positions[
        (lag_indices < 0) | (token_ids[lag_positions] != token_ids[positions_by_token])
    ] = -1
    lower_bounds = np.sort(np.maximum(lag_positions, positions_by_token - window_size))
    n_present = np.searchsorted(lower_bounds, positions) - np.arange(len(positions))
    return positions[n_present >= encoded.n_needed]


def _select_non_overlapping_matches(matches: Sequence[_Match]) -> Iterator[_Match]:
    used_positions: set[int] = set()
    for match in sorted(matches, key=lambda candidate: candidate.rank):
        if used_positions.isdisjoint(positions := [pos for pos, _ in match.pairs]):
            used_positions.update(positions)
            yield match
