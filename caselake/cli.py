"""Build, update and query a data lake of case records. A failed job prints its error and exits non-zero."""

import inspect
import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from caselake import files
from caselake.catalog import discover_queries
from caselake.models import predictors
from caselake.operators.cleaning import drop_empty_rows
from caselake.operators.decoding import Codebook
from caselake.operators.partitioning import DEFAULT_THRESHOLD
from caselake.operators.sampling import SplitRule
from caselake.operators.validation import require_no_nulls
from caselake.plans import bronze, gold, inventory, maintenance, silver
from caselake.plans.adhoc import run_sql_file
from caselake.plans.build import build_lake
from caselake.plans.lake import LAYERS, SILVER, Lake
from caselake.records import REVISION_SCHEMA, SILVER_CASE_SCHEMA, SPLITS
from caselake.runtime import build_session, literal_table
from caselake.sources.csv_files import load_schema, read_csv, read_csv_stream
from caselake.sources.csv_lines import CsvLines, read_lines
from caselake.sources.inference import score_csv_partition_columns
from caselake.sources.table import Table
from caselake.streaming import layers, revisions, services
from caselake.streaming.runner import StreamSettings, read_parquet_stream

Command = Callable[[SparkSession, Namespace], DataFrame | None]

PREDICTORS = {
    "serious-illness": predictors.SERIOUS_ILLNESS,
    "homelessness": predictors.HOMELESSNESS,
    "employment": predictors.EMPLOYMENT,
    "mental-health-days": predictors.MENTAL_HEALTH_DAYS,
}

OPTIONS = {
    "--lake": dict(required=True, help="root folder of the lake"),
    "--input": dict(required=True, help="folder of input files"),
    "--codebook": dict(
        help="labels, as a .json document or a Parquet table; needed until silver is first built"
    ),
    "--schema": dict(
        help="JSON document that declares the records, in place of the packaged one"
    ),
    "--silver-schema": dict(help="JSON document that the silver tables must meet"),
    "--decoded": dict(
        nargs="*", metavar="COLUMN", help="columns that silver holds as labels"
    ),
    "--strata": dict(
        nargs="+", metavar="COLUMN", help="columns by which the splits are compared"
    ),
    "--silver-layout": dict(
        nargs="*",
        metavar="COLUMN",
        help="silver's partition columns; default: the strata",
    ),
    "--train-fraction": dict(
        type=float, help="share that is not testing; default: 0.8"
    ),
    "--validation-fraction": dict(type=float, help="share of that share; default: 0.1"),
    "--seed": dict(type=int),
    "--keep-together": dict(
        metavar="COLUMN", help="rows that share this column's value share a split"
    ),
    "--read": dict(
        choices=("by-position", "by-header", "strict", "zip"), default="by-position"
    ),
    "--all-or-nothing": dict(
        action="store_true",
        help="fail on any null instead of leaving its state year out",
    ),
    "--datasets": dict(nargs="+", choices=gold.ALL_DATASETS, default=gold.ALL_DATASETS),
    "--splits": dict(nargs="+", choices=SPLITS, default=SPLITS),
    **{
        f"--{split}": dict(required=True, help=f"Parquet table of the {split} rows")
        for split in SPLITS
    },
    "--file": dict(required=True, help="SQL statement that reads from 'table'"),
    "--layer": dict(required=True, choices=LAYERS),
    "--split": dict(choices=SPLITS, help="default: training"),
    "--dataset": dict(choices=gold.ALL_DATASETS),
    "--threshold": dict(
        type=float, default=DEFAULT_THRESHOLD, help="most distinct values per row"
    ),
    "--max-folders": dict(type=int),
    "--model": dict(required=True, help="folder of the stored model"),
    "--health-days": dict(
        help="Parquet table of questionnaire answers; needed for mental-health-days"
    ),
    "--target": dict(required=True, help="folder of the table to keep current"),
    "--checkpoint": dict(
        required=True, help="folder in which the stream keeps its progress"
    ),
    "--interval": dict(help="keep running with a batch this often, like '5 minutes'"),
    "--files-per-batch": dict(type=int),
    "--state-partitions": dict(
        type=int,
        help="fixed at the first start; default: the session's shuffle partitions",
    ),
    "--set": dict(
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="an argument of the query",
    ),
    "--data": dict(required=True, help="folder of Parquet extracts, or a lake's root"),
    "--output": dict(help="new folder to write the result to, instead of showing it"),
    "--show": dict(
        type=int, default=50, metavar="ROWS", help="rows of the result to show"
    ),
    "outcome": dict(choices=PREDICTORS),
    "table": dict(choices=("current-cases", "daily-revisions", "service-counts")),
    "name": dict(choices=discover_queries(), metavar="NAME"),
}
# Omitted options default to the settings used for the lake's last silver build.
LAKE_OPTIONS = (
    "--lake",
    "--schema",
    "--silver-schema",
    "--decoded",
    "--strata",
    "--silver-layout",
)
SPLIT_OPTIONS = (
    "--codebook",
    "--train-fraction",
    "--validation-fraction",
    "--seed",
    "--keep-together",
)
STREAM_OPTIONS = ("--input", "--checkpoint", "--interval", "--files-per-batch")
RESULT_OPTIONS = ("--output", "--show")

COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        COMMANDS[name] = handler, options
        return handler

    return register


def _load_schema(spark: SparkSession, path: str | None) -> StructType | None:
    if not path:
        return None
    schema = load_schema(spark, path)
    return StructType(
        [
            StructField(field.name.lower(), field.dataType, field.nullable)
            for field in schema
        ]
    )


def _open_lake(spark: SparkSession, args: Namespace) -> Lake:
    schemas = {
        "schema": _load_schema(spark, args.schema),
        "silver_schema": _load_schema(spark, args.silver_schema),
    }
    columns = {
        "silver_layout": args.silver_layout,
        "decoded": args.decoded,
        "strata": args.strata,
    }
    return Lake.open(spark, args.lake, **schemas, **columns)


def _load_codebook(spark: SparkSession, args: Namespace) -> Codebook:
    if not args.codebook:
        if stored := Lake(spark, args.lake).stored_codebook():
            return stored
        raise SystemExit("This lake has no codebook yet; name one with --codebook")
    if args.codebook.lower().endswith(".json"):
        return Codebook.from_json(files.read_text(spark, args.codebook))
    return Codebook.from_table(spark.read.parquet(args.codebook))


def _build_silver_kwargs(spark: SparkSession, args: Namespace) -> dict:
    """Return the ``codebook`` and split ``rule`` keyword arguments for jobs that write to silver."""
    defaults = asdict(Lake(spark, args.lake).stored_rule())
    overrides = {
        name: value
        for name, value in vars(args).items()
        if name in defaults and value is not None
    }
    return {
        "codebook": _load_codebook(spark, args),
        "rule": SplitRule(**(defaults | overrides)),
    }


def _with_health_days(cases: DataFrame, args: Namespace) -> DataFrame:
    if PREDICTORS[args.outcome] is not predictors.MENTAL_HEALTH_DAYS:
        return cases
    if not args.health_days:
        raise SystemExit(f"{args.outcome} needs --health-days")
    return predictors.with_mental_health_days(
        cases, cases.sparkSession.read.parquet(args.health_days)
    )


@command("build", "--input", *LAKE_OPTIONS, *SPLIT_OPTIONS, *RESULT_OPTIONS)
def _build(spark, args):
    """Build all layers from CSV files, or resume an interrupted build."""
    lake = _open_lake(spark, args)
    build_lake(lake, args.input, **_build_silver_kwargs(spark, args))
    return inventory.count_table_rows(lake)


@command("bronze", "--input", "--read", *LAKE_OPTIONS, *RESULT_OPTIONS)
def _bronze(spark, args):
    """Build only the bronze layer. The strict and zip readers also report rejected input."""
    lake = _open_lake(spark, args)
    if args.read == "by-position":
        return bronze.build_bronze(lake, args.input)
    if args.read == "zip":
        return bronze.build_bronze_from_archives(lake, args.input)
    lines = CsvLines(read_lines(spark, args.input))
    if args.read == "by-header":
        return bronze.write_bronze(
            lake, lines.by_header(lake.bronze_schema).drop("file_id")
        )
    accepted = Table(spark, f"{lake.root}/accepted", lake.bronze_schema)
    rejected = bronze.ingest_with_quarantine(lines, accepted, f"{lake.root}/quarantine")
    bronze.write_bronze(lake, accepted.read())
    return rejected


@command("admit", "--input", *LAKE_OPTIONS, "--all-or-nothing", *RESULT_OPTIONS)
def _admit(spark, args):
    """Build bronze from CSV files, skipping any state-year that contains nulls."""
    lake = _open_lake(spark, args)
    records = read_csv(spark, args.input, lake.bronze_schema)
    if args.all_or_nothing:
        require_no_nulls(drop_empty_rows(records))
    return bronze.ingest_null_free_deliveries(lake, records)


@command("silver", *LAKE_OPTIONS, *SPLIT_OPTIONS)
def _silver(spark, args):
    """Build only the silver layer from the existing bronze table."""
    silver.build_silver(_open_lake(spark, args), **_build_silver_kwargs(spark, args))


@command("publish", "--training", "--testing", "--validation", *LAKE_OPTIONS)
def _publish(spark, args):
    """Publish three pre-split tables as the silver layer if all of them pass schema validation."""
    silver.publish_splits(
        _open_lake(spark, args),
        **{split: spark.read.parquet(getattr(args, split)) for split in SPLITS},
    )


@command("gold", *LAKE_OPTIONS, "--datasets", "--splits")
def _gold(spark, args):
    """Build all or selected gold tables from the existing silver layer."""
    gold.build_gold(_open_lake(spark, args), args.datasets, args.splits)


@command("upsert", "--input", *LAKE_OPTIONS)
def _upsert(spark, args):
    """Merge a Parquet table of revisions into bronze."""
    maintenance.apply_revisions(
        _open_lake(spark, args).bronze(), spark.read.parquet(args.input)
    )


@command("revise", "--input", *LAKE_OPTIONS, *SPLIT_OPTIONS)
def _revise(spark, args):
    """Apply a Parquet table of revisions to bronze, silver and gold."""
    maintenance.apply_revisions_to_lake(
        _open_lake(spark, args),
        spark.read.parquet(args.input),
        **_build_silver_kwargs(spark, args),
    )


@command("reconcile", *LAKE_OPTIONS, "--codebook", *RESULT_OPTIONS)
def _reconcile(spark, args):
    """Reconcile silver against bronze: show row totals, then missing and extra records per stratum."""
    reconciliation = silver.reconcile_silver(
        _open_lake(spark, args), _load_codebook(spark, args)
    )
    reconciliation.totals.show()
    return reconciliation.strata


@command("resubmit", "--input", *LAKE_OPTIONS, *RESULT_OPTIONS)
def _resubmit(spark, args):
    """Load CSV files into bronze, overwriting the state-years they contain."""
    table = _open_lake(spark, args).bronze()
    return maintenance.replace_deliveries(
        table, read_csv(spark, args.input, table.schema)
    )


@command("compact", *LAKE_OPTIONS)
def _compact(spark, args):
    """Compact small files in the bronze table."""
    maintenance.compact(_open_lake(spark, args).bronze())


@command("append", "--input", *LAKE_OPTIONS, *SPLIT_OPTIONS)
def _append(spark, args):
    """Append a release of CSV files to silver, keeping existing rows in their splits."""
    lake = _open_lake(spark, args)
    silver.append_release(
        lake,
        read_csv(spark, args.input, lake.bronze_schema),
        **_build_silver_kwargs(spark, args),
    )


@command("refresh", *LAKE_OPTIONS, *RESULT_OPTIONS)
def _refresh(spark, args):
    """Refresh gold from silver, appending incrementally where possible."""
    actions = gold.refresh_gold(_open_lake(spark, args))
    rows = [(*table_key, action) for table_key, action in actions.items()]
    return literal_table(spark, rows, "dataset string, split string, action string")


@command("inventory", *LAKE_OPTIONS, *RESULT_OPTIONS)
def _inventory(spark, args):
    """Count the rows of all sixteen tables."""
    return inventory.count_table_rows(_open_lake(spark, args))


@command(
    "sql", *LAKE_OPTIONS, "--file", "--layer", "--split", "--dataset", *RESULT_OPTIONS
)
def _sql(spark, args):
    """Run a SQL file against one lake table."""
    return run_sql_file(
        _open_lake(spark, args), args.file, args.layer, args.split, args.dataset
    )


@command("advise", "--input", "--threshold", "--max-folders", *RESULT_OPTIONS)
def _advise(spark, args):
    """Recommend a partition column for CSV files with no declared schema."""
    return score_csv_partition_columns(
        spark, args.input, args.threshold, args.max_folders
    )


@command("train", "outcome", *LAKE_OPTIONS, "--model", "--health-days")
def _train(spark, args):
    """Train a model on silver and save it."""
    PREDICTORS[args.outcome].train(
        _with_health_days(_open_lake(spark, args).load_all_splits(SILVER), args),
        args.model,
    )


@command(
    "score",
    "outcome",
    *LAKE_OPTIONS,
    "--model",
    "--split",
    "--health-days",
    *RESULT_OPTIONS,
)
def _score(spark, args):
    """Score a silver split with a saved model."""
    predictor = PREDICTORS[args.outcome]
    return predictor.score(
        predictor.load(args.model),
        _with_health_days(_open_lake(spark, args).load(SILVER, args.split), args),
    )


@command("stream-bronze", *STREAM_OPTIONS, *LAKE_OPTIONS)
def _stream_bronze(spark, args):
    """Stream incoming CSV files into bronze."""
    lake = _open_lake(spark, args)
    stream_df = read_csv_stream(
        spark, args.input, lake.bronze_schema, args.files_per_batch
    )
    layers.ingest_bronze(
        lake, stream_df, StreamSettings(args.checkpoint, args.interval)
    ).awaitTermination()


@command("stream-silver", *STREAM_OPTIONS, *LAKE_OPTIONS, *SPLIT_OPTIONS)
def _stream_silver(spark, args):
    """Stream incoming Parquet files of typed records, such as bronze data files, into silver."""
    lake = _open_lake(spark, args)
    settings = StreamSettings(args.checkpoint, args.interval)
    stream_df = read_parquet_stream(
        spark, args.input, lake.bronze_schema, args.files_per_batch
    )
    layers.ingest_silver(
        lake, stream_df, settings=settings, **_build_silver_kwargs(spark, args)
    ).awaitTermination()


@command("track", "table", *STREAM_OPTIONS, "--state-partitions", "--target")
def _track(spark, args):
    """Incrementally update a table from a Parquet stream of revisions (or silver rows, for service-counts)."""
    start_stream, schema = {
        "current-cases": (revisions.track_current_cases, REVISION_SCHEMA),
        "daily-revisions": (revisions.track_daily_revisions, REVISION_SCHEMA),
        "service-counts": (services.track_service_counts, SILVER_CASE_SCHEMA),
    }[args.table]
    stream_df = read_parquet_stream(spark, args.input, schema, args.files_per_batch)
    settings = StreamSettings(args.checkpoint, args.interval, args.state_partitions)
    start_stream(stream_df, args.target, settings).awaitTermination()


@command("query", "name", "--data", "--set", *RESULT_OPTIONS)
def _query(spark, args):
    """Run a named check, report or model. 'query --help' lists them."""
    query = discover_queries()[args.name]
    query_kwargs = dict(args.set)
    if not query_kwargs.keys() <= (
        valid_params := set(list(inspect.signature(query).parameters)[2:])
    ):
        raise SystemExit(
            f"{args.name} takes {', '.join(sorted(valid_params)) or 'no arguments'}"
        )
    return query(spark, args.data, **query_kwargs)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="caselake", description=__doc__)
    parser.add_argument(
        "--master", help="such as local[*]; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=RawDescriptionHelpFormatter,
        )
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    query_help = (
        f"  {name:29}{query.__doc__}"
        for name, query in sorted(discover_queries().items())
    )
    subparsers.choices["query"].epilog = "\n".join(["queries:", *query_help])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("caselake").setLevel(logging.INFO)
    handler, _ = COMMANDS[args.command]
    result = handler(build_session(args.master), args)
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)
