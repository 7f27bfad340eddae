"""Document fingerprinting with SpotSigs (Theobald, Siddharth and Paepcke, 2008), using only built-in functions.

Articles and auxiliary verbs are frequent in prose and rare in menus, tables and advertisements. Each occurrence
anchors a signature, the chain of content words that follows it. A text's fingerprint is its set of signatures.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_intersect,
    array_join,
    array_prepend,
    ceil,
    coalesce,
    col,
    concat,
    flatten,
    floor,
    get,
    greatest,
    lit,
    log,
    log2,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from tallyhawk.llm.columns import clean_text

# The articles and most common auxiliary verbs of English, German, French and Spanish.
ANCHORS = tuple("""a an the is are was were be been can will have has had do does
    der die das den dem des ein eine ist sind wird hat
    le la les un une est sont ont
    el los las una son fue""".split())
# Other common function words in the same languages.
STOP_WORDS = tuple("""of and to in that it for on with as by at from or this not
    und zu von mit sich auf für nicht als im auch
    de du et en que qui dans pour pas au sur par
    y del se por con no para al""".split())
# Anchors are too sparse in a text with fewer than this many content words, or in a span of at least this many without
# an anchor (such as a table or another language). In those cases, every content word starts a chain.
SPARSE_WORDS = 40

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class SpotSignatureConfig:
    """SpotSigs settings. A signature is an anchor followed by `chain_words` content words, spaced `distance` apart.

    Content words are those in neither `anchors` nor `stop_words`.
    """

    anchors: Sequence[str] = ANCHORS
    stop_words: Sequence[str] = STOP_WORDS
    chain_words: int = 4
    distance: int = 1

    def signatures(self, text_col: str = "text") -> Column:
        """Return a text's sorted signature hashes. Words are lowercased runs of letters and digits.

        Each occurrence of a signature gets a distinct hash, so set Jaccard similarity equals that of the multisets.
        A non-blank text with no signatures, such as a row of symbols, falls back to a hash of the full text.
        """
        words = regexp_extract_all(lower(clean_text(text_col)), lit(_WORD_PATTERN), 0)
        excluded_words = sorted(set(self.stop_words) - set(self.anchors))
        chains = _evaluate_once(
            F.filter(words, lambda word: ~word.isin(excluded_words)), self._chains
        )

        def hash_with_fallback(chains: Column) -> Column:
            needs_fallback = (F.size(chains) == 0) & clean_text(text_col).rlike(r"\S")
            return when(
                needs_fallback, array(xxhash64(clean_text(text_col)))
            ).otherwise(_hash_occurrences(chains))

        return sort_array(_evaluate_once(sort_array(chains), hash_with_fallback))

    def _chains(self, words: Column) -> Column:
        def hash_chains(anchors: Column, offsets: Column, content: Column) -> Column:
            def hash_chain(anchor: Column, offset: Column) -> Column:
                steps = range(
                    self.distance - 1, self.distance * self.chain_words, self.distance
                )
                return xxhash64(
                    anchor, *(get(content, offset + step) for step in steps)
                )

            def get_sparse_positions(start: Column, stop: Column) -> Column:
                is_sparse = (stop - start >= SPARSE_WORDS) | (
                    F.size(content) < SPARSE_WORDS
                )
                return when(
                    is_sparse & (stop > start), sequence(start, stop - 1)
                ).otherwise(array())

            spans = zip_with(
                array_prepend(offsets, 0),
                array_append(offsets, F.size(content)),
                get_sparse_positions,
            )
            unanchored = transform(
                flatten(spans), lambda pos: hash_chain(content[pos], pos + 1)
            )
            return concat(zip_with(anchors, offsets, hash_chain), unanchored)

        def build_chains(anchor_positions: Column) -> Column:
            anchors = transform(anchor_positions, lambda pos: words[pos])
            content_offsets = transform(
                anchor_positions, lambda pos, n_anchors: pos - n_anchors
            )
            content = F.filter(words, lambda word: ~word.isin(*self.anchors))
            return _evaluate_once(
                content, lambda content: hash_chains(anchors, content_offsets, content)
            )

        anchor_positions = transform(
            words, lambda word, pos: when(word.isin(*self.anchors), pos)
        )
        return _evaluate_once(array_compact(anchor_positions), build_chains)


def compare_texts(
    df: DataFrame,
    other_cols: Sequence[str] = (),
    *,
    threshold: float = 0.25,
    spots: SpotSignatureConfig = SpotSignatureConfig(),
) -> DataFrame:
    """Add a `fingerprint` for `text`, plus `<name>_fingerprint` and `<name>_likeness` for each of `other_cols`.

    A fingerprint has 16 hex digits per signature. It depends only on the text, so it is deterministic across runs.
    `<name>_likeness` is the `pruned_jaccard` similarity between the signatures of that column and those of `text`.

    Null or blank texts get an empty fingerprint. Texts with only symbols and stop words match only exact duplicates.
    Long texts are not truncated. All rows are kept, including duplicates, and the new columns overwrite existing
    columns of the same name. No shuffle is required.
    """
    fingerprint_cols = {
        "fingerprint": "text",
        **{f"{name}_fingerprint": name for name in other_cols},
    }
    similarities = {
        f"{name}_likeness": pruned_jaccard(
            col("fingerprint"), col(f"{name}_fingerprint"), threshold
        )
        for name in other_cols
    }
    signatures_df = df.withColumns(
        {
            name: spots.signatures(text_col)
            for name, text_col in fingerprint_cols.items()
        }
    )
    return signatures_df.withColumns(similarities).withColumns(
        {name: _to_hex(col(name)) for name in fingerprint_cols}
    )


def length_partition(size: Column, threshold: float) -> Column:
    """Bucket sets by size, so that sets with similarity of at least `threshold` get the same or adjacent buckets."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return floor(log(greatest(size, lit(1))) / (1e-6 - math.log(threshold)))


def pruned_jaccard(left: Column, right: Column, threshold: float) -> Column:
    """Return the Jaccard similarity of two signature sets, or 1 if both are empty.

    Pairs whose length partitions are too far apart to reach the threshold are skipped and score 0.
    """

    def jaccard(n_shared: Column) -> Column:
        return coalesce(
            try_divide(n_shared, F.size(left) + F.size(right) - n_shared), lit(1.0)
        )

    is_candidate = (
        F.abs(
            length_partition(F.size(left), threshold)
            - length_partition(F.size(right), threshold)
        )
        <= 1
    )
    return when(
        is_candidate, _evaluate_once(F.size(array_intersect(left, right)), jaccard)
    ).otherwise(0.0)


def _hash_occurrences(chains: Column) -> Column:
    """Rehash each duplicate in a sorted array with its offset from the first occurrence, found by binary search."""

    def hash_occurrence(chain: Column, pos: Column) -> Column:
        def extend_offset(offset: Column, exponent: Column) -> Column:
            next_offset = offset + F.pow(2, exponent).cast("int")
            return when(get(chains, pos - next_offset) == chain, next_offset).otherwise(
                offset
            )

        offset = aggregate(sequence(ceil(log2(pos)), lit(0)), lit(0), extend_offset)
        return when(get(chains, pos - 1) == chain, xxhash64(chain, offset)).otherwise(
            chain
        )

    return transform(chains, hash_occurrence)


def _to_hex(signatures: Column) -> Column:
    return lower(
        array_join(
            transform(signatures, lambda signature: lpad(F.hex(signature), 16, "0")), ""
        )
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Inside a lambda, Spark would otherwise recompute it per element."""
    return transform(array(value), func)[0]
