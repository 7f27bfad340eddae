"""Tests for patience diff alignment and license detection on synthetic documents."""

import math
import random
import re
from itertools import combinations, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhawk.llm.license_templates import TEXT, Template, default_templates
from tallyhawk.llm.licenses import scan_licenses
from tallyhawk.llm.patience import align, longest_increasing_subsequence
from tallyhawk.llm.queries import document_licenses
from tallyhawk.sources.tables import table_path
from tests.llm.support import documents, make_synthetic_text, make_edge_case_rows

FILLER = make_synthetic_text("filler", 300)
LICENSE_TEXTS = {
    template.license: template.text
    for template in default_templates()
    if template.kind == TEXT
}
WORD_LISTS = st.lists(st.sampled_from("abcde"), max_size=12)


def wording(template):
    return template.text.replace("{", "").replace("}", "")


def scan(spark, texts, *args, **options):
    return sorted(
        scan_licenses(
            documents(spark, list(enumerate(texts))), *args, **options
        ).collect()
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 20), unique=True, max_size=9))
def test_longest_increasing_subsequence_is_optimal(values):
    subsequence = [
        value for _, value in longest_increasing_subsequence(list(enumerate(values)))
    ]
    assert subsequence == sorted(subsequence) and tuple(subsequence) in combinations(
        values, len(subsequence)
    )
    assert not any(
        list(longer) == sorted(longer)
        for longer in combinations(values, len(subsequence) + 1)
    )


@settings(deadline=None, database=None)
@given(WORD_LISTS, WORD_LISTS)
def test_align_pairs_equal_words_in_order_and_fully_matches_identical_input(
    text, template
):
    pairs = align(text, template)
    assert all(text[i] == template[j] for i, j in pairs) and all(
        a < c and b < d for (a, b), (c, d) in pairwise(pairs)
    )
    assert len(align(template, template)) == len(template)


def test_align_matches_common_words_between_anchors():
    pairs = align(
        "the x the cat and the dog the end".split(), "the cat or the dog".split()
    )
    assert pairs == [(2, 0), (3, 1), (5, 3), (6, 4)]


def test_distinguishes_each_template_from_similar_templates(spark):
    templates = default_templates()
    texts = [
        f"é {FILLER}\n# {wording(template).upper()}\n{FILLER}" for template in templates
    ]
    for template, text, row in zip(templates, texts, scan(spark, texts), strict=True):
        assert [match[:4] for match in row.matches] == [
            (template.license, template.family, template.kind, 1)
        ]
        assert row.license == (None if template.kind == "mention" else template.license)
        assert (
            text.encode()[row.matches[0].start_byte : row.matches[0].end_byte].decode()
            in wording(template).upper()
        )


def test_coverage_is_fraction_of_template_matched_in_order(spark):
    template = Template(
        "Own", "test", "one two three {four} five six seven eight nine ten"
    )
    coverage_by_text = {
        "one two NEW three four five seven eight nine ten": 0.9,
        "one two NEW three four five seven eight NEW NEW nine ten": None,
        "two three four five six seven eight nine": 0.8,
        "three four five six seven eight nine": None,
        "one two three five six seven eight nine ten": None,
        "ten nine eight seven six five four three two one": None,
        f"one two three four five {FILLER} six seven eight nine ten": None,
    }
    assert [row.coverage for row in scan(spark, coverage_by_text, [template])] == list(
        coverage_by_text.values()
    )


def test_detects_repeated_and_distinct_licenses_at_end_of_long_text(spark):
    mit = LICENSE_TEXTS["MIT"]
    notices = (
        f"{mit} {mit}\n"
        + "Released under the MIT License.\n" * 3
        + "Photos: CC BY-NC 4.0. All rights reserved."
    )
    (row,) = scan(
        spark,
        [f"{'the license of the software is under review ' * 9000}{FILLER} {notices}"],
    )
    assert [match.license for match in row.matches] == [
        *["MIT"] * (2 + 3),
        "LicenseRef-All-Rights-Reserved",
        "CC-BY-NC-4.0",
    ]
    assert {match.coverage for match in row.matches} == {1}


def test_detects_license_texts_despite_insertions_and_truncation(spark):
    mit = LICENSE_TEXTS["MIT"].split()
    gpl = LICENSE_TEXTS["GPL-3.0"].split()
    padded_mit = " ".join(
        [*mit[:70], "of the people and " * 150, make_synthetic_text(0, 400), *mit[70:]]
    )
    texts = [
        padded_mit,
        " ".join(gpl[: len(gpl) // 2]),
        f"{LICENSE_TEXTS['GPL-2.0']} {LICENSE_TEXTS['LGPL-2.1']} {LICENSE_TEXTS['ISC']}",
    ]
    actual = [
        [(match.license, round(match.coverage, 1)) for match in row.matches]
        for row in scan(spark, texts)
    ]
    assert actual == [
        [("MIT", 1)],
        [("GPL-3.0", 0.5)],
        [("LGPL-2.1", 1), ("GPL-2.0", 1), ("ISC", 1)],
    ]
    assert scan(spark, [padded_mit])[0].coverage == 1


def test_ordinary_sentences_are_not_assigned_a_license(spark):
    texts = [
        "Please cc me by 4.0 pm",
        "Not all of these rights are reserved.",
        "I dislike the MIT License.",
    ]
    assert [(row.license, len(row.matches)) for row in scan(spark, texts)] == [
        (None, 0),
        (None, 0),
        (None, 1),
    ]


def reference_matches(text, template):
    """Yield (rank, (license, coverage)) per match by aligning the full text or every window, without prefiltering."""
    words, template_words = (
        re.findall(r"[^\W_]+", content.lower()) for content in (text, template.text)
    )
    required_phrases = [
        " ".join(re.findall(r"\w+", phrase.lower()))
        for phrase in re.findall(r"{(.*?)}", template.text)
    ]
    if template.kind == TEXT:
        pairs = set(align(words, template_words))
        runs = ({(i + step, j + step) for step in range(3)} for i, j in pairs)
        alignments = [sorted(set().union(*(run for run in runs if run <= pairs)))]
        alignments = [
            pairs for pairs in alignments if len(pairs) >= 0.25 * len(template_words)
        ]
    else:
        alignments, min_matched = [], math.ceil(0.8 * len(template_words))
        for start in range(len(words)):
            pairs = [
                (start + i, j)
                for i, j in align(
                    words[start : start + 2 * len(template_words) - min_matched],
                    template_words,
                )
            ]
            span = words[pairs[0][0] : pairs[-1][0] + 1] if pairs else []
            has_required = all(
                f" {phrase} " in f" {' '.join(span)} " for phrase in required_phrases
            )
            if has_required and 2 * len(pairs) - len(span) >= min_matched:
                alignments.append(pairs)
    for pairs in alignments:
        score = pairs[-1][1] + 1 - pairs[0][1] - 2 * len(pairs)
        yield (template.kind != TEXT, score, len(template_words), pairs[0][0]), (
            template.license,
            len(pairs) / len(template_words),
        )


def test_scan_matches_brute_force_alignment(spark):
    names = (
        "MIT",
        "ISC",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "LGPL-3.0",
        "LGPL-3.0-or-later",
        "GPL-2.0-or-later",
    )
    templates = [
        template
        for template in default_templates()
        if template.license in names and template.kind != "mention"
    ]
    rng, texts = random.Random(0), []
    for template in templates * 2:
        words = wording(template).split()
        for _ in range(rng.randint(0, len(words) // 5 + 1)):
            position = rng.randrange(len(words))
            words[position : position + rng.randint(0, 3)] = rng.choices(
                ["the", "or", "odd"], k=rng.randint(1, 2)
            )
        texts.append(" ".join(["the", "end", "of", *words, "license"]))
    for text, row in zip(texts, scan(spark, texts, templates), strict=True):
        matches = [
            match
            for template in templates
            for match in reference_matches(text, template)
        ]
        assert (row.license, row.coverage) == min(
            matches, key=lambda match: match[0], default=(0, (None, None))
        )[1]


def test_breaks_ties_by_position_then_template_order(spark):
    templates = [
        Template(name, "test", text)
        for name, text in (("A", "x y"), ("B", "p q"), ("C", "p q"))
    ]
    assert [
        match.license for match in scan(spark, ["p q . x y"], templates)[0].matches
    ] == ["B", "A"]


def test_query_detects_license_notices_in_sample_corpus(spark, small_dir):
    notices = {
        "MIT": "under the MIT License",
        "CC-BY-NC-4.0": "under CC BY-NC 4.0",
        "GPL-3.0": "License, version 3",
    }
    result_df = document_licenses(spark, small_dir).join(
        spark.read.parquet(table_path(small_dir, "documents")), "doc_id"
    )
    rows = result_df.collect()
    for name, notice in notices.items():
        assert {row.doc_id for row in rows if row.license == name} >= {
            row.doc_id for row in rows if notice in row.text
        }
    assert 0 < sum(row.license is not None for row in rows) < len(rows) / 10


def test_edge_case_rows_are_preserved_with_no_license(spark):
    rows = scan_licenses(documents(spark, make_edge_case_rows())).collect()
    assert [tuple(row)[1:] for row in rows] == [(None, None, None, None, [])] * len(
        make_edge_case_rows()
    )
    assert scan(spark, []) == []


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="needs a word"):
        scan(spark, ["text"], [Template("None", "test", "...")])
