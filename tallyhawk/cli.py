"""Command-line interface: `python -m tallyhawk <command> --help`. Paths may be any URI that Spark can read."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tallyhawk import queries
from tallyhawk.functions.holidays import czech_holidays
from tallyhawk.operators.drift import measure_batch_drift
from tallyhawk.operators.features import FeatureSet
from tallyhawk.operators.feedback import rerank_by_feedback
from tallyhawk.operators.forest import ForestParams
from tallyhawk.operators.lookalikes import match_new_vendors
from tallyhawk.operators.lookups import Lookups
from tallyhawk.operators.metrics import MIN_ROC_AUC
from tallyhawk.operators.precedents import find_precedents
from tallyhawk.operators.review import QUEUE_LENGTH
from tallyhawk.operators.scoring import predict_vectors
from tallyhawk.plans import (
    evaluation,
    exploration,
    feature_publishing,
    history,
    ingestion,
    nightly_review,
    training,
)
from tallyhawk.plans.retraining import HELD_OUT_NIGHTS, challenge_live_model
from tallyhawk.schemas import BATCH, FEATURE_LOG, FEATURES, SCORED_QUEUE, TABLES
from tallyhawk.session import build_session
from tallyhawk.sources.bundles import load_bundle, open_models
from tallyhawk.sources.chat_backends import configured_backend
from tallyhawk.sources.csv_files import export_csv
from tallyhawk.sources.export_files import ExportFolder, Exports
from tallyhawk.sources.headered_files import HeaderedFolder
from tallyhawk.sources.ledgers import read_batches, read_ledger
from tallyhawk.sources.store import TableStore
from tallyhawk.streaming.csv_landing import BatchSource, CsvLanding
from tallyhawk.streaming.csv_scoring import read_output, score_landed_csv
from tallyhawk.streaming.decisions import answer_requests
from tallyhawk.streaming.duplicates import alert_on_duplicates
from tallyhawk.streaming.features import (
    read_refreshed_lookups,
    refresh_lookups,
    refresh_snapshot,
)
from tallyhawk.streaming.landing import read_landing
from tallyhawk.streaming.scoring import refresh_standing_queue, score_arrivals

Command = Callable[[SparkSession, argparse.Namespace], None]

EXIT_QUALITY_GATE_FAILED = 3
INVOICES_HELP = "Parquet, *.csv, or the output of ingest, merge-history or export"
BATCH_OPTIONS = ("batches", "by-header", "batch-date")
FOREST_OPTIONS = ("trees", "max-samples", "contamination", "seed")
OPTIONS = {
    "exports": {"required": True, "help": "a raw CSV export, or a folder of them"},
    "by-header": {
        "action": "store_true",
        "help": "take CSV files of mixed layouts, and set aside what is unreadable",
    },
    "ledger": {
        "required": True,
        "help": f"the invoice history, one row per id: {INVOICES_HELP}",
    },
    "batches": {"required": True, "help": f"the new invoices: {INVOICES_HELP}"},
    "batch-date": {
        "type": date.fromisoformat,
        "help": "for invoices without a batch_date or a dated file name",
    },
    "models": {"required": True, "help": "a folder of published versions of one model"},
    "lookups": {
        "help": "the output of stream-lookups, to use instead of counting the ledger again"
    },
    "landing": {"required": True, "help": "the folder in which files arrive"},
    "format": {
        "choices": ["parquet", "csv"],
        "default": "parquet",
        "help": "the format of the batch files",
    },
    "requests": {"required": True, "help": "the requests, as Parquet"},
    "queues": {
        "required": True,
        "help": "the scored queues with the controllers' verdicts, as Parquet",
    },
    "feature-store": {"required": True, "help": "the folder of a feature store"},
    "feature-log": {
        "required": True,
        "help": "the pushed feature rows: Parquet, or the output of push-features",
    },
    "features": {
        "nargs": "+",
        "choices": FEATURES,
        "default": FEATURES,
        "metavar": "NAME",
        "help": "what to serve",
    },
    "until": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "an instant such as 2025-01-01T00:00Z",
    },
    "query": {
        "required": True,
        "choices": list(queries.catalog()),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
    "tables": {
        "required": True,
        "help": "a folder with one <table>.parquet per input table",
    },
    "output": {
        "required": True,
        "help": "the folder that the job keeps its results in",
    },
    "version": {
        "help": "the model version; by default the current time when training, the newest when scoring"
    },
    "model-name": {
        "default": training.DEFAULT_MODEL_NAME,
        "help": "the name to publish under",
    },
    "holiday-years": {
        "nargs": "+",
        "type": int,
        "default": [2025],
        "help": "the years that the model will see",
    },
    "trees": {
        "type": int,
        "default": ForestParams.n_trees,
        "help": "the number of trees",
    },
    "max-samples": {
        "type": int,
        "default": ForestParams.max_samples,
        "help": "the rows per tree",
    },
    "contamination": {
        "type": float,
        "default": ForestParams.contamination,
        "help": "the share of anomalies",
    },
    "seed": {
        "type": int,
        "default": ForestParams.seed,
        "help": "the seed of all random draws",
    },
    "min-roc-auc": {"type": float, "default": MIN_ROC_AUC, "help": "the quality gate"},
    "held-out-nights": {
        "type": int,
        "default": HELD_OUT_NIGHTS,
        "help": "the latest batches to compare models on",
    },
    "queue-length": {
        "type": int,
        "default": QUEUE_LENGTH,
        "help": "how many invoices a queue holds",
    },
}
COMMANDS: dict[Command, Sequence[str]] = {}


def command(*options: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand of the same name, accepting the given `OPTIONS` plus --output."""

    def register(func: Command) -> Command:
        COMMANDS[func] = (*options, "output")
        return func

    return register


@command("exports", "by-header")
def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage raw exports and reconcile record counts."""
    ingestion.stage_exports(_open_exports(spark, args), args.output).account().show()


@command("exports", "by-header")
def explore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report spend, amounts and red flags in raw exports."""
    reports = exploration.explore_exports(_open_exports(spark, args), args.output)
    reports.read("category_summary").orderBy("rank").show()


@command(
    "ledger",
    "by-header",
    "lookups",
    "model-name",
    "version",
    "holiday-years",
    *FOREST_OPTIONS,
)
def train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish a ledger's features, fit a detector and save its bundle."""
    training.train_bundle(
        read_ledger(spark, _resolve_input_path(spark, args, "ledger")),
        args.output,
        _build_forest_params(args),
        feature_set=_build_feature_set(args),
        given=(
            read_refreshed_lookups(spark, args.lookups) if args.lookups else Lookups()
        ),
        model_name=args.model_name,
        version=args.version,
    )


@command(
    "exports", "by-header", "model-name", "version", "min-roc-auc", *FOREST_OPTIONS
)
def train_gated(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train on raw exports and publish the model if it passes the quality gate; otherwise exit with code 3."""
    run = training.train_with_quality_gate(
        _open_exports(spark, args),
        args.output,
        _build_forest_params(args),
        min_roc_auc=args.min_roc_auc,
        model_name=args.model_name,
        version=args.version,
    )
    if not run.promoted:
        raise SystemExit(EXIT_QUALITY_GATE_FAILED)


@command(
    "models",
    "ledger",
    *BATCH_OPTIONS,
    "held-out-nights",
    "min-roc-auc",
    "holiday-years",
    *FOREST_OPTIONS,
)
def retrain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train a candidate and publish it if it is as good as the live model on recent batches; else exit with code 3."""
    comparison = challenge_live_model(
        read_ledger(spark, args.ledger),
        _load_batches(spark, args),
        args.models,
        args.output,
        _build_forest_params(args),
        held_out_nights=args.held_out_nights,
        min_roc_auc=args.min_roc_auc,
        feature_set=_build_feature_set(args),
    )
    if not comparison.promoted:
        raise SystemExit(EXIT_QUALITY_GATE_FAILED)


@command("models", "version", *BATCH_OPTIONS, "ledger", "queue-length")
def score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score batches and export a review queue with explanations for each."""
    review = nightly_review.score_and_export(
        load_bundle(spark, args.models, args.version),
        _load_batches(spark, args),
        read_ledger(spark, args.ledger),
        args.output,
        configured_backend(spark, f"{args.output}/chat_replies"),
        args.queue_length,
    )
    review.load.orderBy(desc("batch_date")).show()


@command("ledger", *BATCH_OPTIONS, "queue-length", "holiday-years", *FOREST_OPTIONS)
def train_and_review(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train on a ledger and rank new invoices in one run."""
    queue = nightly_review.train_then_review(
        read_ledger(spark, args.ledger),
        _load_batches(spark, args),
        args.output,
        _build_forest_params(args),
        args.queue_length,
        feature_set=_build_feature_set(args),
    )
    queue.orderBy("rank").show(args.queue_length)


@command("models", "ledger")
def backtest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Evaluate every published version of a model on a labelled ledger."""
    _write_and_show(
        evaluation.backtest_models(
            read_ledger(spark, args.ledger), open_models(spark, args.models)
        ),
        args.output,
    )


@command("models", "version", "ledger", *BATCH_OPTIONS)
def drift(spark: SparkSession, args: argparse.Namespace) -> None:
    """Measure each batch's feature and score drift relative to the ledger."""
    bundle = load_bundle(spark, args.models, args.version)
    store = TableStore(spark, args.output)
    drift_metrics = store.replace(
        "drift",
        measure_batch_drift(
            _load_batches(spark, args), read_ledger(spark, args.ledger), bundle
        ),
    )
    store.commit(model_version=bundle.version)
    drift_metrics.orderBy(desc("psi")).show()


@command("models", "version", "ledger", *BATCH_OPTIONS)
def precedents(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the eight most similar historical invoices and their labels for each flagged new invoice."""
    bundle = load_bundle(spark, args.models, args.version)
    store = TableStore(spark, args.output)
    store.replace(
        "precedents",
        find_precedents(
            _load_batches(spark, args), read_ledger(spark, args.ledger), bundle
        ),
    ).show()
    store.commit(model_version=bundle.version)


@command("ledger", "batches")
def lookalikes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Identify new vendors in the batches that are spelling variants or imitations of known vendors."""
    batches = read_batches(spark, args.batches, date.today())
    _write_and_show(
        match_new_vendors(batches, read_ledger(spark, args.ledger)), args.output
    )


@command("queues")
def rerank(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rerank scored queues, downweighting vendors whose earlier alerts were false positives."""
    _write_and_show(rerank_by_feedback(spark.read.parquet(args.queues)), args.output)


@command("models", "requests")
def predict(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score requests that have a request_id, a model_version and precomputed feature_values."""
    predictions = predict_vectors(
        spark.read.parquet(args.requests), open_models(spark, args.models)
    )
    _write_and_show(
        predictions.select("request_id", "status", "anomaly_score", "prediction"),
        args.output,
    )


@command("feature-store", "requests", "features")
def look_up_features(spark: SparkSession, args: argparse.Namespace) -> None:
    """Serve the current features for requests that have a request_id and an invoice_id."""
    requests = spark.read.parquet(args.requests)
    _write_and_show(
        feature_publishing.serve_features(requests, args.feature_store, args.features),
        args.output,
    )


@command("feature-log")
def push_features(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append feature rows to a feature store's log, which is partitioned by event month."""
    feature_publishing.append_pushes(spark.read.parquet(args.feature_log), args.output)


@command("feature-log", "until")
def materialize_features(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally load the feature log into the serving snapshot by event time."""
    feature_log = feature_publishing.read_pushes(spark, args.feature_log)
    feature_publishing.materialize_until(feature_log, args.output, args.until)


@command("ledger", *BATCH_OPTIONS)
def merge_history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge batches into the stored history, which is initialized from the ledger."""
    history.merge_batches(
        _load_batches(spark, args), args.output, read_ledger(spark, args.ledger)
    )


@command()
def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact a job's appended tables and print the superseded directories."""
    store = TableStore(spark, args.output)
    store.compact()
    print(*store.superseded_paths(), sep="\n")


@command("ledger")
def export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export a ledger as CSV, replacing the previous export."""
    print(export_csv(read_ledger(spark, args.ledger), args.output))


@command("query", "tables")
def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query and write its result."""
    _write_and_show(queries.catalog()[args.query](spark, args.tables), args.output)


@command("landing", "format", "models", "version")
def stream_scores(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score the batch files that have landed since the last run."""
    score_arrivals(
        _load_landed_batches(spark, args),
        args.output,
        load_bundle(spark, args.models, args.version),
    )


@command("landing", "models", "version")
def stream_csv_scores(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score the raw CSV files that have landed since the last run, and quarantine malformed records."""
    score_landed_csv(
        spark, args.landing, args.output, load_bundle(spark, args.models, args.version)
    )
    read_output(spark, args.output, "files").orderBy(desc("file_name")).show(
        truncate=False
    )


@command("landing", "feature-store", "models", "version")
def stream_predictions(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score landed requests using the stored features for their invoice ids, and log each decision."""
    requests = read_landing(spark, args.landing, TABLES["feature_requests"])
    answer_requests(
        requests,
        args.output,
        args.feature_store,
        load_bundle(spark, args.models, args.version),
    )


@command("landing", "queue-length")
def stream_queue(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update the persistent review queue with newly landed scoring runs."""
    refresh_standing_queue(
        read_landing(spark, args.landing, SCORED_QUEUE), args.output, args.queue_length
    )


@command("landing", "format")
def stream_duplicates(spark: SparkSession, args: argparse.Namespace) -> None:
    """Raise alerts for possible duplicate payments in the landed batch files."""
    alert_on_duplicates(_load_landed_batches(spark, args), args.output)


@command("landing")
def stream_features(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge newly landed feature rows into the serving snapshot."""
    refresh_snapshot(read_landing(spark, args.landing, FEATURE_LOG), args.output)


@command("landing", "format", "ledger")
def stream_lookups(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update the lookup tables for the next training run with newly landed batch files."""
    refresh_lookups(
        _load_landed_batches(spark, args), args.output, read_ledger(spark, args.ledger)
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subparser for each registered command."""
    parser = argparse.ArgumentParser(
        prog="tallyhawk", description="Find and explain suspicious supplier invoices."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for func, options in COMMANDS.items():
        name = func.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=func.__doc__, description=func.__doc__
        )
        subparser.set_defaults(command=func)
        for option in options:
            subparser.add_argument(f"--{option}", **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, reusing the active Spark session if there is one."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhawk").setLevel(logging.INFO)
    args.command(SparkSession.getActiveSession() or build_session(), args)


def _build_forest_params(args: argparse.Namespace) -> ForestParams:
    return ForestParams(args.trees, args.max_samples, args.contamination, args.seed)


def _build_feature_set(args: argparse.Namespace) -> FeatureSet:
    return FeatureSet(holidays=czech_holidays(*args.holiday_years))


def _open_exports(spark: SparkSession, args: argparse.Namespace) -> Exports:
    return (HeaderedFolder if args.by_header else ExportFolder)(spark, args.exports)


def _resolve_input_path(
    spark: SparkSession, args: argparse.Namespace, option: str
) -> str:
    """Return the option's path. With --by-header, stage its files under --output and return the staging directory."""
    if not args.by_header:
        return getattr(args, option)
    staging_dir = f"{args.output}/staged_{option}"
    ingestion.stage_exports(HeaderedFolder(spark, getattr(args, option)), staging_dir)
    return staging_dir


def _load_batches(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return read_batches(
        spark,
        _resolve_input_path(spark, args, "batches"),
        args.batch_date or date.today(),
    )


def _load_landed_batches(spark: SparkSession, args: argparse.Namespace) -> BatchSource:
    return (
        CsvLanding(spark, args.landing)
        if args.format == "csv"
        else read_landing(spark, args.landing, BATCH)
    )


def _write_and_show(df: DataFrame, output_dir: str) -> None:
    """Write `df` as Parquet and show its first rows. `output_dir` must not already exist."""
    df.write.parquet(output_dir)
    df.sparkSession.read.parquet(output_dir).show()
