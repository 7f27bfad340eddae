"""Model bundle storage: one self-contained directory per version, or four shared tables holding all versions.

A bundle directory contains Parquet tables for the trees, vendors and categories, plus a JSON manifest with the
remaining metadata. Nothing is pickled, so loading a bundle cannot execute code from it.
"""

import logging
import re
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta
from functools import partial

import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, desc, unix_micros

from tallyhawk.operators.features import FeatureSet
from tallyhawk.operators.forest import MAX_NODES, Forest, collect_nodes
from tallyhawk.operators.lookups import Lookups
from tallyhawk.operators.scaling import Scaler
from tallyhawk.operators.scoring import Bundle, Models
from tallyhawk.schemas import CATEGORIES, TREE_NODES, VENDOR_COUNTS, to_ddl
from tallyhawk.session import run_concurrently
from tallyhawk.sources.files import Folder
from tallyhawk.sources.tables import read_table

log = logging.getLogger(__name__)

MANIFEST = "manifest.json"
BUNDLE_TABLES = {
    "nodes": TREE_NODES,
    "vendor_counts": VENDOR_COUNTS,
    "categories": CATEGORIES,
}
_VERSION_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9._-]*")


class IncompleteBundleError(Exception):
    """Raised when a bundle's manifest is missing or its files do not match the manifest."""


def publish_bundle(spark: SparkSession, bundle: Bundle, model_dir: str) -> bool:
    """Save a bundle to `<model_dir>/<version>` unless that version already exists. Return whether it was saved.

    Files are written to a hidden staging directory that is then renamed, so a crash leaves no partial version.
    """
    if not _VERSION_PATTERN.fullmatch(bundle.version):
        raise ValueError(
            f"{bundle.version!r} cannot name a folder; use letters, digits, '.', '_' and '-'"
        )
    folder = Folder(spark, model_dir)
    if folder.exists(f"{bundle.version}/{MANIFEST}"):
        log.warning(
            "version %s is already published in %s, and stays as it is",
            bundle.version,
            model_dir,
        )
        return False
    tables = {
        "nodes": bundle.forest.node_table(spark).coalesce(1),
        "vendor_counts": bundle.lookups.vendor_counts,
        "categories": bundle.lookups.categories,
    }
    with folder.staging() as staging_dir:

        def write_table(name: str) -> tuple[str, dict[str, int]]:
            cast_exprs = (
                f"cast({column} AS {sql_type})"
                for column, sql_type in BUNDLE_TABLES[name].items()
            )
            tables[name].selectExpr(*cast_exprs).write.parquet(
                folder.child(f"{staging_dir}/{name}")
            )
            return name, folder.sizes(f"{staging_dir}/{name}")

        file_sizes = dict(
            run_concurrently(
                spark, *(partial(write_table, name) for name in BUNDLE_TABLES)
            )
        )
        folder.create_json(
            f"{staging_dir}/{MANIFEST}",
            {**_build_manifest(bundle), "files": file_sizes},
        )
        folder.rename(staging_dir, bundle.version)
    log.info("published %s", folder.child(bundle.version))
    return True


def list_published_versions(spark: SparkSession, model_dir: str) -> list[str]:
    """List the published versions in a model directory, oldest first."""
    folder = Folder(spark, model_dir)
    return sorted(
        name for name in folder.sizes() if folder.exists(f"{name}/{MANIFEST}")
    )


def load_bundle(
    spark: SparkSession, model_dir: str, version: str | None = None
) -> Bundle:
    """Load a version (the latest by default) from its directory, validating its files against the manifest."""
    version = version or max(list_published_versions(spark, model_dir), default=None)
    if version is None:
        raise FileNotFoundError(f"no model is published in {model_dir}")
    folder = Folder(spark, f"{model_dir}/{version}")
    if not folder.exists(MANIFEST):
        raise IncompleteBundleError(f"{folder.path} has no {MANIFEST}")
    manifest = folder.read_json(MANIFEST)
    for name in BUNDLE_TABLES:
        if folder.sizes(name) != manifest["files"].get(name):
            raise IncompleteBundleError(
                f"{folder.child(name)} does not hold the files that were published"
            )

    tables = {
        name: spark.read.schema(to_ddl(BUNDLE_TABLES[name])).parquet(folder.child(name))
        for name in BUNDLE_TABLES
    }
    holidays = tuple(date.fromisoformat(day) for day in manifest["holidays"])
    return Bundle(
        version=manifest["model_version"],
        published_at=datetime.fromisoformat(manifest["published_at"]),
        feature_set=FeatureSet(
            tuple(manifest["feature_columns"]),
            holidays,
            manifest["round_sum_to_the_cent"],
        ),
        lookups=Lookups(
            tables["vendor_counts"], tables["categories"], tables["categories"]
        ),
        forest=Forest(
            _scaler_from_manifest(manifest),
            collect_nodes(tables["nodes"]),
            manifest["max_samples"],
        ),
        contamination=manifest["contamination"],
        threshold=manifest["threshold"],
        training=manifest["training"],
    )


def open_models(spark: SparkSession, model_dir: str) -> Models:
    """Return all versions in a model directory. Manifests are read up front and bundles are loaded lazily."""
    folder = Folder(spark, model_dir)
    versions = list_published_versions(spark, model_dir)
    if not versions:
        raise FileNotFoundError(f"no model is published in {model_dir}")
    return Models(
        {
            name: datetime.fromisoformat(
                folder.read_json(f"{name}/{MANIFEST}")["published_at"]
            )
            for name in versions
        },
        lambda requested: run_concurrently(
            spark,
            *(partial(load_bundle, spark, model_dir, version) for version in requested),
        ),
    )


def read_latest_bundle(spark: SparkSession, data_dir: str) -> Bundle:
    """Read the bundle with the highest version from the `model_*` tables in a data directory."""
    return _read_bundles(spark, data_dir, [_read_latest_manifest(spark, data_dir)])[0]


def read_latest_lookups(spark: SparkSession, data_dir: str) -> Lookups:
    """Read the same lookups as `read_latest_bundle` without loading the trees."""
    return _read_lookups(
        spark, data_dir, _read_latest_manifest(spark, data_dir).model_version
    )


def read_models(spark: SparkSession, data_dir: str) -> Models:
    """Return all versions in the `model_*` tables. Manifests are read up front and bundles are loaded lazily."""
    manifests = {
        manifest.model_version: manifest
        for manifest in _read_manifests(spark, data_dir).collect()
    }
    return Models(
        {
            version: _parse_published_at(manifest)
            for version, manifest in manifests.items()
        },
        lambda requested: _read_bundles(
            spark, data_dir, [manifests[version] for version in requested]
        ),
    )


def _parse_published_at(manifest: Row) -> datetime:
    return datetime.fromtimestamp(0, UTC) + timedelta(
        microseconds=manifest.published_at
    )


def _read_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_versions").withColumn(
        "published_at", unix_micros("published_at")
    )


def _read_latest_manifest(spark: SparkSession, data_dir: str) -> Row:
    latest = _read_manifests(spark, data_dir).orderBy(desc("model_version")).first()
    if latest is None:
        raise FileNotFoundError(f"no model is published in {data_dir}")
    return latest


def _read_lookups(spark: SparkSession, data_dir: str, version: str) -> Lookups:
    matches_version = col("model_version") == version
    vendor_counts = (
        read_table(spark, data_dir, "model_vendor_counts")
        .filter(matches_version)
        .select(*VENDOR_COUNTS)
    )
    categories = (
        read_table(spark, data_dir, "model_categories")
        .filter(matches_version)
        .select(*CATEGORIES)
    )
    return Lookups(vendor_counts, categories, categories)


def _read_bundles(
    spark: SparkSession, data_dir: str, manifests: Sequence[Row]
) -> list[Bundle]:
    nodes = read_table(spark, data_dir, "model_nodes")
    # One scan usually collects all the forests. If their total exceeds MAX_NODES, collect each one separately.
    all_nodes = collect_nodes(
        nodes.filter(
            col("model_version").isin([row.model_version for row in manifests])
        )
    )

    def build_bundle(manifest: Row) -> Bundle:
        if len(all_nodes) <= MAX_NODES:
            version_nodes = all_nodes.filter(
                pc.field("model_version") == manifest.model_version
            )
        else:
            version_nodes = collect_nodes(
                nodes.filter(col("model_version") == manifest.model_version)
            )
        return Bundle(
            version=manifest.model_version,
            published_at=_parse_published_at(manifest),
            feature_set=FeatureSet(tuple(manifest.feature_columns)),
            lookups=_read_lookups(spark, data_dir, manifest.model_version),
            forest=Forest(
                _scaler_from_manifest(manifest),
                version_nodes.select(list(TREE_NODES)),
                manifest.max_samples,
            ),
            contamination=manifest.contamination,
            threshold=manifest.threshold,
        )

    return [build_bundle(manifest) for manifest in manifests]


def _build_manifest(bundle: Bundle) -> dict:
    return {
        "model_version": bundle.version,
        "published_at": bundle.published_at.isoformat(),
        "feature_columns": bundle.feature_set.columns,
        "holidays": [day.isoformat() for day in bundle.feature_set.holidays],
        "round_sum_to_the_cent": bundle.feature_set.round_sum_to_the_cent,
        "scaler_mean": bundle.forest.scaler.mean,
        "scaler_scale": bundle.forest.scaler.scale,
        "max_samples": bundle.forest.max_samples,
        "contamination": bundle.contamination,
        "threshold": bundle.threshold,
        "training": dict(bundle.training),
    }


def _scaler_from_manifest(manifest: dict | Row) -> Scaler:
    return Scaler(
        tuple(manifest["feature_columns"]),
        tuple(manifest["scaler_mean"]),
        tuple(manifest["scaler_scale"]),
    )
