"""Small synthetic corpora and brute-force reference implementations."""

import random
import re

from tests.support import collect_records

# Extra columns whose names collide with the operators' internal columns.
CONFLICTING_COLUMNS = "size node score shard n matches coverage piece length offset phrase weight digest copies signatures".split()
DOCUMENT_COLUMNS = ", ".join(
    [
        "doc_id long",
        *(
            f"{name} string"
            for name in ("text", "lang", "source", *CONFLICTING_COLUMNS)
        ),
    ]
)

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tu", "ne", "ra"],
    "bb": ["sch", "ung", "ein", "für", "öl", "tz"],
    "cc": ["да", "ни", "ко", "ст", "ов", "ле"],
}


def documents(spark, rows):
    """Build a documents DataFrame from tuples of id, text and, optionally, language and source."""
    return spark.createDataFrame(
        [(*row, *[None] * (4 - len(row)), *CONFLICTING_COLUMNS) for row in rows],
        DOCUMENT_COLUMNS,
    )


def make_synthetic_text(seed, n_words, lang="aa"):
    """Generate `n_words` random words in a synthetic language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def make_edge_case_texts(n_texts):
    """Generate random strings from fragments that exercise tokenizer boundary rules."""
    fragments = [
        *"aZ9é×ж語😀.'\x00\x1c\x85\u00a0\u2003\u2028\u3000\t\r\n\n    ",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    rng = random.Random(0)
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(n_texts)
    ]


def make_edge_case_rows():
    """Return rows with nulls, blanks, unusual whitespace, a very long text, a duplicate row and a duplicate id."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c "),
        (903, "Ünï çode \x00 NUL wide 😀 É"),
        (904, make_synthetic_text("long", 70_000)),
        (905, "the same row twice over"),
        (905, "the same row twice over"),
        (905, "another text under that id"),
        (None, "a row that has no id at all"),
    ]


def reference_tokenize(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def collect_sorted_tuples(df, *columns):
    """Collect the given columns as tuples in a deterministic order."""
    return sort_rows(
        tuple(row[name] for name in columns) for row in collect_records(df)
    )


def sort_rows(rows):
    return sorted(rows, key=repr)


def reference_component_ids(ids, has_edge):
    """Return the smallest non-null id in each row's connected component, by BFS. `has_edge` takes two row indices."""
    component_ids, unvisited = {}, set(range(len(ids)))
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            neighbors = {other for other in unvisited if has_edge(node, other)}
            unvisited -= neighbors
            component += neighbors
        component_ids |= dict.fromkeys(
            component,
            min((ids[row] for row in component if ids[row] is not None), default=None),
        )
    return [component_ids[row] for row in range(len(ids))]
