"""Tests for precedent search and lookalike vendor matching against brute-force reference implementations."""

import random
import unicodedata
from collections import Counter

import numpy as np
import pytest

from tallyhawk.operators import lookalikes
from tallyhawk.operators.precedents import find_precedents, find_nearest_neighbours
from tallyhawk.operators.scoring import score_invoices
from tallyhawk.queries.scoring import similar_past_invoices
from tallyhawk.queries.vendors import lookalike_vendors
from tallyhawk.session import ROWS_PER_TASK_SETTING, overridden
from tallyhawk.sources.bundles import read_latest_bundle
from tallyhawk.sources.scratch import materialize
from tallyhawk.sources.tables import read_table
from tests.event_log import recorded_work
from tests.support import batches, invoices


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
        if min(row) > 2:
            return 3
    return row[-1]


def reference_matches(new, known):
    known, matches = Counter(name for name in known if name is not None), []
    normalized = {
        name: unicodedata.normalize("NFC", name.lower())
        for name in {*known, *new} - {None}
    }
    for name, n_new in Counter(
        name for name in new if name is not None and name not in known
    ).items():
        candidates = (
            other
            for other in known
            if abs(len(normalized[other]) - len(normalized[name])) <= 2
        )
        distance, n, best = min(
            (
                (edit_distance(normalized[name], normalized[v]), -known[v], v)
                for v in candidates
            ),
            default=[3] * 3,
        )
        matches.append(
            (name, n_new, *((best, distance, -n) if distance <= 2 else [None] * 3))
        )
    return sorted(matches)


def test_precedents_match_brute_force_nearest_neighbours(spark, as_if_huge, tiny_dir):
    bundle = read_latest_bundle(spark, tiny_dir)
    scaler = bundle.forest.scaler
    new, past = (
        score_invoices(read_table(spark, tiny_dir, n), bundle).collect()
        for n in ("new_invoices", "invoices")
    )

    def to_vector(row):
        return [
            mean if row[name] is None else row[name]
            for name, mean in zip(scaler.columns, scaler.mean)
        ]

    expected = []
    matrix = np.array(list(map(to_vector, past)))
    for row in (row for row in new if row.is_flagged):
        distances = np.linalg.norm(
            (matrix - to_vector(row)) / scaler.scale, axis=1
        ).tolist()
        candidates = [
            (round(d, 9), p.invoice_id, p, d)
            for p, d in zip(past, distances)
            if p.invoice_id != row.invoice_id
        ]
        for rank, (_, _, p, d) in enumerate(sorted(candidates)[:8], 1):
            precedent_fields = (
                p.invoice_id,
                p.vendor,
                p.amount_czk,
                p.is_anomaly,
                pytest.approx(d),
            )
            expected.append((row.batch_date, row.invoice_id, rank, *precedent_fields))
    assert expected and sorted(
        map(tuple, similar_past_invoices(spark, tiny_dir).collect())
    ) == sorted(expected)


def test_precedents_break_ties_by_id_and_handle_short_history(spark, tiny_dir):
    bundle = read_latest_bundle(spark, tiny_dir)
    anomaly = {"amount_czk": 9e6, "po_number": None, "category": None}
    flagged_df = batches(spark, [{**anomaly, "invoice_id": "I002"}])
    for n_rows, expected_ids in ((30, [0, 1, 3, 4, 5, 6, 7, 8]), (3, [0, 1]), (0, [])):
        precedents = (
            find_precedents(flagged_df, invoices(spark, [anomaly] * n_rows), bundle)
            .orderBy("rank")
            .collect()
        )
        assert [(row.past_invoice_id, row.distance) for row in precedents] == [
            (f"I{i:03d}", 0) for i in expected_ids
        ]


def test_probe_searches_only_nearby_cells(spark):
    grid = spark.range(20_000).selectExpr(
        "string(id) AS invoice_id", "array(id % 200 * 1D, id DIV 200 * 1D) AS vector"
    )
    probes = materialize(
        grid.filter("int(invoice_id) % 7 = 0").selectExpr(
            "*", "bigint(invoice_id) AS probe"
        )
    )
    with overridden(spark, {ROWS_PER_TASK_SETTING: "2000"}), recorded_work(
        spark
    ) as metrics:
        hits = find_nearest_neighbours(probes, grid, np.ones(2), k=2).collect()
    # Replicating every probe to all 128 cells would by itself shuffle 366,000 rows.
    assert (
        Counter(hit.distance for hit in hits) == {1.0: 2 * probes.count()}
        and metrics.shuffled_rows < 100_000
    )


def test_outlier_probes_do_not_search_every_cell(spark):
    # One point in 400 and all probes are outliers on the third axis. Half the probes, but no points, are on the fourth.
    rng = np.random.default_rng(0)
    past, new = (
        np.pad(rng.normal(size=(n, 2)), [(0, 0), (0, 2)]) for n in (8_000, 1_000)
    )
    past[::400, 2], new[:, 2], new[::2, 3] = 20, 20, 30
    schema = "probe long, invoice_id string, vector array<double>"
    points, probes = (
        materialize(
            spark.createDataFrame(
                [(i, f"{prefix}{i}", row) for i, row in enumerate(vectors.tolist())],
                schema,
            )
        )
        for prefix, vectors in (("past", past), ("new", new))
    )
    with overridden(spark, {ROWS_PER_TASK_SETTING: "100"}), recorded_work(
        spark
    ) as metrics:
        hits = find_nearest_neighbours(
            probes, points.drop("probe"), np.ones(4), k=3
        ).collect()
    nearest = (np.argsort(np.linalg.norm(past - vector, axis=1))[:3] for vector in new)
    expected = [
        (probe, rank, f"past{i}")
        for probe, ids in enumerate(nearest)
        for rank, i in enumerate(ids, 1)
    ]
    assert sorted((hit.probe, hit.rank, hit.invoice_id) for hit in hits) == expected
    assert metrics.shuffled_rows < 60_000


def test_large_cell_search_is_exact_with_ties_duplicates_and_outliers(spark):
    vectors = np.random.default_rng(1).standard_cauchy((6_000, 3)).round()
    scales = np.array([1, 2, 0.5])
    rows = [(i, f"{i:04d}", vector) for i, vector in enumerate(vectors.tolist())]
    points = materialize(
        spark.createDataFrame(
            rows, "probe long, invoice_id string, vector array<double>"
        )
    )
    hits = find_nearest_neighbours(
        points.filter("probe < 500"), points.drop("probe"), scales, k=8
    ).collect()
    expected = []
    for probe in range(500):
        order = np.argsort(
            np.linalg.norm((vectors - vectors[probe]) / scales, axis=1).round(9),
            kind="stable",
        )
        expected += [
            (probe, rank, f"{i:04d}")
            for rank, i in enumerate(order[order != probe][:8], 1)
        ]
    assert sorted((hit.probe, hit.rank, hit.invoice_id) for hit in hits) == expected


def test_lookalikes_match_brute_force_with_many_similar_names(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(lookalikes, "NAMES_PER_KEY", 3)
    rng = random.Random(0)

    def add_typos(name):
        for _ in range(rng.randint(1, 3)):
            pos = rng.randint(0, len(name))
            name = (
                name[:pos]
                + rng.choice(["", "1", "😀", "É"])
                + name[pos + rng.randint(0, 1) :]
            )
        return name

    known = [f"Café {rng.randrange(400)} s.r.o." for _ in range(300)] + [
        "",
        "x",
        "ΟΔΟΣ",
        None,
    ]
    new = [
        *map(add_typos, known[100:-1]),
        *known[:5],
        "CAFÉ 7 S.R.O.",
        "οδος",
        "οδος",
        "ab",
        "nothing alike",
        None,
    ]
    tables = batches(spark, [{"vendor": name} for name in new]), invoices(
        spark, [{"vendor": name} for name in known]
    )
    assert sorted(lookalikes.match_new_vendors(*tables).collect()) == reference_matches(
        new, known
    )


def test_lookalike_query_matches_brute_force(spark, tiny_dir):
    names = (
        [row.vendor for row in read_table(spark, tiny_dir, n).collect()]
        for n in ("new_invoices", "invoices")
    )
    assert sorted(lookalike_vendors(spark, tiny_dir).collect()) == reference_matches(
        *names
    )
