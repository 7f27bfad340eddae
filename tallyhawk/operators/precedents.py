"""Exact nearest-neighbour search for the historical invoices most similar to a flagged one, across all vendors.

The feature space is partitioned into cells with bounded row counts, with rare invoice types in separate cells. Each
flagged invoice first searches its own (home) cell, which bounds the search radius, and then searches only the cells
whose bounding boxes are within that radius.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from tallyhawk.operators.cells import Cells
from tallyhawk.operators.features import add_features
from tallyhawk.operators.joins import join_skewed, prefilter_by_keys
from tallyhawk.operators.ordering import get_top_n_rows
from tallyhawk.operators.scoring import Bundle, filter_flagged, score_invoices
from tallyhawk.session import get_rows_per_task
from tallyhawk.sources.scratch import materialize

N_PRECEDENTS = 8
CELLS_PER_TASK = 2
# Maximum number of vectors sampled to choose cell boundaries. Larger tables get larger cells, split into tiles.
MAX_SAMPLES = 2**14 * 16
SAMPLES_PER_CELL = 16

_PRECEDENT_COLUMNS = ("invoice_id", "vendor", "amount_czk", "is_anomaly")


def find_precedents(
    batches: DataFrame, history: DataFrame, bundle: Bundle, k: int = N_PRECEDENTS
) -> DataFrame:
    """Return the `k` nearest historical invoices with a different id for each flagged new invoice, ranked from 1.

    The `distance` is Euclidean over the bundle's scaled features, with missing values imputed with the training mean.
    Distances equal to nine decimals are tie-broken by id. `history` must have one row per id.
    """
    scaler = bundle.forest.scaler
    vector = array(
        *(coalesce(name, lit(mean)) for name, mean in zip(scaler.columns, scaler.mean))
    )
    flagged = filter_flagged(score_invoices(batches, bundle)).select(
        "batch_date", "invoice_id", vector.alias("vector")
    )
    probes = materialize(flagged.withColumn("probe", monotonically_increasing_id()))
    points = add_features(history, bundle.lookups, bundle.feature_set).select(
        "invoice_id", vector.alias("vector")
    )

    neighbours = materialize(
        find_nearest_neighbours(
            probes.drop("batch_date"), points, np.array(scaler.scale), k
        )
    )
    details = prefilter_by_keys(
        history.select(*_PRECEDENT_COLUMNS), neighbours, ["invoice_id"]
    )
    enriched = join_skewed(neighbours, details, ["invoice_id"], "inner", row_id="probe")
    precedents = enriched.selectExpr(
        "probe",
        "rank",
        *(f"{name} AS past_{name}" for name in _PRECEDENT_COLUMNS),
        "distance",
    )
    return probes.drop("vector").join(precedents, "probe").drop("probe")


def find_nearest_neighbours(
    probes: DataFrame, points: DataFrame, scales: np.ndarray, k: int
) -> DataFrame:
    """Return the `invoice_id`, `distance` and `rank` of the `k` nearest points to each `probe` (query vector).

    `probes` must be materialized. Both inputs need `vector` and `invoice_id` columns.
    """
    points = materialize(points)
    cells = _plan_cells(
        points,
        scales,
        max(get_rows_per_task(points.sparkSession) // CELLS_PER_TASK, 2 * k),
    )

    @arrow_udf("long")
    def assign_cell(vectors: pa.Array) -> pa.Array:
        return cells.home(vectors)

    points = materialize(
        _limit_duplicate_vectors(points, k).withColumn("cell", assign_cell("vector"))
    )
    cell_bounds = materialize(_compute_cell_bounds(points, len(scales)))
    lower_bounds, upper_bounds = cells.boxes(cell_bounds.toArrow())

    @arrow_udf("array<long>")
    def find_cells_in_radius(vectors: pa.Array, radii: pa.Array) -> pa.Array:
        return cells.within(vectors, radii, lower_bounds, upper_bounds)

    home_probes = materialize(probes.withColumn("cell", assign_cell("vector")))
    home_matches = materialize(
        _search_cells(
            home_probes.withColumn("radius", lit(math.inf)),
            points,
            cell_bounds,
            cells,
            k,
        )
    )
    radii = home_matches.filter(col("rank") == k).selectExpr(
        "probe", "rounded AS radius"
    )
    with_radius = (
        home_probes.withColumnRenamed("cell", "home")
        .join(radii, "probe", "left")
        .fillna(math.inf, "radius")
    )
    probe_cells = (
        with_radius.withColumn(
            "cell", explode(find_cells_in_radius("vector", "radius"))
        )
        .filter("cell != home")
        .drop("home")
    )
    nearby_matches = _search_cells(
        materialize(probe_cells), points, cell_bounds, cells, k
    )
    return _best(home_matches.union(nearby_matches).drop("rank"), k).drop("rounded")


def _limit_duplicate_vectors(points: DataFrame, k: int) -> DataFrame:
    """Keep the lowest `k + 1` ids per distinct vector: `k` possible neighbours, plus one for the probe's own id.

    Hashes are counted first, so that only vectors with more duplicates than that are sorted.
    """
    hashed = points.withColumn("digest", xxhash64("vector"))
    frequent_hashes = materialize(
        hashed.groupBy("digest").count().filter(col("count") > k + 1)
    )
    if frequent_hashes.isEmpty():
        return points
    with_counts = join_skewed(hashed, frequent_hashes, ["digest"])
    capped = get_top_n_rows(
        with_counts.filter("count IS NOT NULL"),
        ["digest", "vector"],
        ["invoice_id"],
        k + 1,
    )
    return (
        with_counts.filter("count IS NULL")
        .select(*points.columns)
        .union(capped.select(*points.columns))
    )


def _plan_cells(points: DataFrame, scales: np.ndarray, rows_per_cell: int) -> Cells:
    fraction = min(
        1.0, SAMPLES_PER_CELL / rows_per_cell, MAX_SAMPLES / max(points.count(), 1)
    )
    sample = points.select("vector").sample(fraction, seed=0).toArrow()
    return Cells.of_sample(
        np.reshape(sample["vector"].to_pylist(), (-1, len(scales))),
        scales,
        SAMPLES_PER_CELL,
    )


def _compute_cell_bounds(points: DataFrame, n_dims: int) -> DataFrame:
    """Return each cell's point count and bounding box (minimum and maximum on each axis)."""
    low, high = (
        array(*(agg_fn(col("vector")[axis]) for axis in range(n_dims)))
        for agg_fn in (F.min, F.max)
    )
    return points.groupBy("cell").agg(
        count("*").alias("count"), low.alias("low"), high.alias("high")
    )


def _search_cells(
    probe_cells: DataFrame,
    points: DataFrame,
    cell_bounds: DataFrame,
    cells: Cells,
    k: int,
) -> DataFrame:
    """Find each probe's `k` nearest points in its candidate cells. Cells with many points or probes are tiled."""
    n_tiles = ceil(col("count") / get_rows_per_task(points.sparkSession))
    heights = (
        probe_cells.groupBy("cell").count().select("cell", n_tiles.alias("height"))
    )
    # Safe to broadcast: one row per cell.
    grids = broadcast(
        heights.join(cell_bounds.select("cell", n_tiles.alias("width")), "cell")
    )
    probe_tile_exprs = (
        "pmod(xxhash64(probe), height) AS y",
        "explode(sequence(0L, width - 1)) AS x",
    )
    point_tile_exprs = (
        "explode(sequence(0L, height - 1)) AS y",
        "pmod(xxhash64(invoice_id), width) AS x",
    )
    probes_by_tile = (
        probe_cells.join(grids, "cell")
        .selectExpr(*probe_cells.columns, *probe_tile_exprs)
        .groupBy("cell", "y", "x")
    )
    points_by_tile = (
        points.join(grids, "cell")
        .selectExpr(*points.columns, *point_tile_exprs)
        .groupBy("cell", "y", "x")
    )

    def search_tile(probes: pa.Table, candidates: pa.Table) -> pa.Table:
        return cells.nearest(probes, candidates, k)

    output_schema = "probe long, invoice_id string, distance double, rounded double"
    return _best(
        probes_by_tile.cogroup(points_by_tile).applyInArrow(search_tile, output_schema),
        k,
    )


def _best(matches: DataFrame, k: int) -> DataFrame:
    return get_top_n_rows(matches, ["probe"], ["rounded", "invoice_id"], k)
