"""Distinguish new vendors from misspellings and impersonations of known ones using an exact edit-distance join.

When a known name is split into segments, two edits affect at most two of them. The remaining segments also appear in
the other name, shifted by at most two characters. Candidate pairs are therefore joined on blocking keys that omit two
segments. When many names share a key (e.g. a common legal suffix), the two omitted segments are halved to produce more
selective keys, until each block is small.
"""

import unicodedata
from functools import reduce
from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, levenshtein, make_valid_utf8

from tallyhawk.operators.joins import join_lookup, join_skewed
from tallyhawk.operators.lookups import count_vendors
from tallyhawk.sources.scratch import materialize

MAX_EDITS = 2
# A blocking key shared by more known names than this is refined, unless its segments are already single characters.
NAMES_PER_KEY = 64


def match_new_vendors(batches: DataFrame, history: DataFrame) -> DataFrame:
    """Return each `vendor` not in `history`, its invoice count `n_new` and the closest `known_vendor` within two edits.

    `known_vendor` is null if there is no match. `distance` is the Levenshtein distance in code points after case and
    Unicode normalization. Ties are broken by highest invoice count (`n_known`), then by vendor name.
    """
    known = materialize(
        count_vendors(history).withColumn("name", _normalize_name("vendor"))
    )
    unknown = count_vendors(batches).join(known, "vendor", "left_anti")
    unknown = materialize(unknown.withColumn("name", _normalize_name("vendor")))
    canonical_vendors = known.groupBy(col("name").alias("match")).agg(
        expr("min(struct(-n_invoices AS n, vendor)) AS best")
    )
    pairs = fuzzy_match_names(
        unknown.select("name").distinct(), known.select("name").distinct()
    )
    candidates = join_lookup(
        materialize(pairs), canonical_vendors, ["match"], "inner", row_id="name"
    )
    nearest = candidates.groupBy("name").agg(
        expr("min(struct(distance, best.*)) AS nearest")
    )
    return join_lookup(unknown, nearest, ["name"], row_id="vendor").selectExpr(
        "vendor",
        "n_invoices AS n_new",
        "nearest.vendor AS known_vendor",
        "nearest.distance",
        "-nearest.n AS n_known",
    )


def fuzzy_match_names(probes: DataFrame, known: DataFrame) -> DataFrame:
    """Pair each probe `name` with every known `match` at a `distance` up to `MAX_EDITS`. May return duplicates."""
    lengths = f"explode(sequence(greatest(length(name) - {MAX_EDITS}, 0), length(name) + {MAX_EDITS})) AS size"
    probes = probes.selectExpr("name", lengths, "0L AS i", "1L AS j")
    known = known.selectExpr("name", "length(name) AS size", "0L AS i", "1L AS j")
    candidate_dfs, n_segments = [], 2
    while not candidate_dfs or not probes.isEmpty():
        n_segments *= 2
        known = materialize(
            _split_omitted_segments(known).withColumn(
                "key", expr(_key(n_segments, "0"))
            )
        )
        shifts = f"filter(sequence(-2, 2), shift -> abs(shift) + abs(length(name) - size - shift) <= {MAX_EDITS})"
        blocking_keys = expr(
            f"explode(array_distinct(transform({shifts}, shift -> {_key(n_segments, 'shift')})))"
        )
        keyed_probes = _split_omitted_segments(probes).withColumn("key", blocking_keys)
        matched_probes = materialize(
            join_lookup(
                keyed_probes,
                known.groupBy("key").count(),
                ["key"],
                "inner",
                row_id="name",
            )
        )

        needs_refinement = expr(f"count > {NAMES_PER_KEY} AND size > {n_segments}")
        matches = known.selectExpr("key", "name AS match")
        candidate_dfs.append(
            join_skewed(
                matched_probes.filter(~needs_refinement),
                matches,
                ["key"],
                "inner",
                row_id="name",
            )
        )
        probes = matched_probes.filter(needs_refinement)
        known = known.join(probes.select("key").distinct(), "key", "left_semi")
    distance = levenshtein("name", "match", MAX_EDITS).alias("distance")
    return (
        reduce(DataFrame.union, candidate_dfs)
        .select("name", "match", distance)
        .filter("distance >= 0")
    )


def _split_omitted_segments(names: DataFrame) -> DataFrame:
    """Halve the omitted segments `i` and `j`, and emit one row for each way to omit two of the four halves."""
    pairs = combinations(("2 * i", "2 * i + 1", "2 * j", "2 * j + 1"), 2)
    pair_structs = ", ".join(f"struct({i} AS i, {j} AS j)" for i, j in pairs)
    return names.selectExpr("name", "size", f"inline(array({pair_structs}))").distinct()


def _key(n_segments: int, shift: str) -> str:
    """Build the SQL for a blocking key that hashes the text before, between and after segments `i` and `j`.

    Segment boundaries are those of a known name with `size` characters.
    """
    i_start, i_end, j_start, j_end = (
        f"int(({boundary}) * size DIV {n_segments})"
        for boundary in ("i", "i + 1", "j", "j + 1")
    )
    between = f"substr(name, {i_end} + {shift} + 1, {j_start} - {i_end})"
    return f"xxhash64(size, i, j, left(name, {i_start}), {between}, right(name, size - {j_end}))"


def _normalize_name(name_col: str) -> Column:
    """Lowercase and NFC-normalize a column. Uses a UDF because Spark has no built-in Unicode normalization."""

    @arrow_udf("string")
    def normalize(names: pa.Array) -> pa.Array:
        return pa.array(
            [unicodedata.normalize("NFC", text.lower()) for text in names.to_pylist()],
            pa.string(),
        )

    return normalize(make_valid_utf8(name_col))
