"""Align two word sequences using the patience diff algorithm."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Sequence
from itertools import pairwise

Pair = tuple[int, int]


def align(text: Sequence[Hashable], template: Sequence[Hashable]) -> list[Pair]:
    """Return the index pairs of matching words, strictly increasing in both sequences.

    Words that occur exactly once on each side are candidate anchors. Their longest increasing subsequence is matched,
    and the gaps between anchors are aligned the same way, since a word that is common overall is often unique within
    a gap. Existing matches are first extended over adjacent equal words.
    """
    sentinels = (-1, -1), (len(text), len(template))
    matches, gaps = [], [sentinels]

    def extend_match(start: Pair, stop: Pair, step: int) -> Pair:
        i, j = start[0] + step, start[1] + step
        while (
            start not in sentinels
            and i != stop[0]
            and j != stop[1]
            and text[i] == template[j]
        ):
            matches.append((i, j))
            i, j = i + step, j + step
        return i - step, j - step

    while gaps:
        left, right = gaps.pop()
        left = extend_match(left, right, 1)
        right = extend_match(right, left, -1)
        if min(right[0] - left[0], right[1] - left[1]) > 1:
            local_anchors = _find_anchors(
                text[left[0] + 1 : right[0]],
                template[left[1] + 1 : right[1]],
                left[0] < 0,
            )
            if anchors := [
                (left[0] + 1 + i, left[1] + 1 + j) for i, j in local_anchors
            ]:
                matches += anchors
                gaps += pairwise([left, *anchors, right])
    return sorted(matches)


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return a longest subsequence whose second elements are strictly increasing, using patience sorting."""
    pile_tops: list[int] = []
    predecessors: list[int | None] = []
    for index, (_, value) in enumerate(pairs):
        pile = bisect_left(pile_tops, value, key=lambda top: pairs[top][1])
        predecessors.append(pile_tops[pile - 1] if pile else None)
        pile_tops[pile : pile + 1] = [index]
    subsequence = []
    index = pile_tops[-1] if pile_tops else None
    while index is not None:
        subsequence.append(pairs[index])
        index = predecessors[index]
    return subsequence[::-1]


def _find_anchors(
    text: Sequence[Hashable], template: Sequence[Hashable], is_leading: bool
) -> list[Pair]:
    """Anchor a gap on unique words, falling back to the rarest shared word's occurrence nearest the existing matches."""
    text_counts = Counter(text)
    template_counts = Counter(template)
    template_indices = {word: index for index, word in enumerate(template)}
    if unique_pairs := [
        (i, template_indices[word])
        for i, word in enumerate(text)
        if text_counts[word] == template_counts[word] == 1
    ]:
        return longest_increasing_subsequence(unique_pairs)
    shared = [word for word in template_counts if word in text_counts]
    if not shared:
        return []
    rarest = min(shared, key=lambda word: text_counts[word] + template_counts[word])
    if is_leading:
        return [(len(text) - 1 - text[::-1].index(rarest), template_indices[rarest])]
    return [(text.index(rarest), template.index(rarest))]
