"""Command-line interface for the patient-record lakehouse jobs."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial
from pathlib import Path
from pprint import pprint

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardlake.governance import queries as governance_queries
from wardlake.ml import queries as ml_queries
from wardlake.ml.forests import Forest
from wardlake.ml.scoring import score_cost, score_unbilled_patients
from wardlake.operators.outliers import Baseline
from wardlake.plans import queries as layer_queries
from wardlake.plans.bronze import bronze_schema
from wardlake.plans.flows import run_release, run_stream_to_gold
from wardlake.plans.nightly import run_lakehouse
from wardlake.plans.silver import read_silver
from wardlake.plans.stages import Stages
from wardlake.quality import queries as quality_queries
from wardlake.reports import queries as report_queries
from wardlake.schemas import OUTCOME_SCHEMA, SCORE_REQUEST_SCHEMA
from wardlake.session import build_session
from wardlake.sources.lake import Lake
from wardlake.sources.synthetic import generate_synthetic_patients
from wardlake.sources.tables import read_table
from wardlake.sources.versions import MAX_RETAINED_VERSIONS, Versions
from wardlake.streaming import feeds, monitors
from wardlake.streaming import queries as stream_queries
from wardlake.streaming.silver import start_silver_window_updates, start_silver_upsert
from wardlake.streaming.sinks import StreamRun
from wardlake.streaming.sources import read_messages, stream_table

_AddCommand = Callable[..., argparse.ArgumentParser]

_QUERY_MODULES = (
    layer_queries,
    quality_queries,
    report_queries,
    governance_queries,
    ml_queries,
    stream_queries,
)
# Maps each job name to its start function and the transform type recorded in the lineage log.
_STREAM_JOBS = {
    "ingest": (feeds.start_ingestion, "INGEST"),
    "mask": (feeds.start_masked_feed, "MASK"),
    "alerts": (feeds.start_cost_alerts, "FILTER"),
    "score": (feeds.start_cost_scoring, "SCORE"),
    "windows": (monitors.start_sender_windows, "AGGREGATE"),
    "spikes": (monitors.start_spike_detection, "AGGREGATE"),
    "quality": (monitors.start_quality_monitor, "AGGREGATE"),
    "summary": (monitors.start_live_summary, "AGGREGATE"),
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Find the public functions in the `queries` modules that return a DataFrame."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }


def _generate(spark: SparkSession, args: Namespace) -> None:
    """Write synthetic patient records as CSV."""
    generate_synthetic_patients(spark, args.rows, args.seed).write.csv(
        args.output, header=True
    )


def _parse_extra_fields(args: Namespace) -> StructType | None:
    return StructType.fromDDL(args.extra_fields) if args.extra_fields else None


def _run(spark: SparkSession, args: Namespace) -> None:
    """Run the full batch pipeline on a source file or landing directory."""
    source_args = (args.source, args.source_system)
    pprint(
        run_lakehouse(
            spark,
            *source_args,
            args.lake,
            args.at,
            args.strict,
            _parse_extra_fields(args),
        )
    )


def _create_stages(spark: SparkSession, args: Namespace) -> Stages:
    return Stages(spark, args.lake, "command line", getattr(args, "at", None))


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Append a source file or landing directory to Bronze."""
    source_args = (args.source, args.source_system)
    _create_stages(spark, args).ingest(
        *source_args, _parse_extra_fields(args), args.infer
    ).show(truncate=False)


def _silver(spark: SparkSession, args: Namespace) -> None:
    """Merge new days of batch and streaming Bronze data into Silver."""
    if args.full:
        _create_stages(spark, args).refresh_silver()
    else:
        pprint(_create_stages(spark, args).merge_new_days(args.before))


def _gold(spark: SparkSession, args: Namespace) -> None:
    """Rebuild Gold from Silver."""
    _create_stages(spark, args).refresh_gold()


def _release(spark: SparkSession, args: Namespace) -> None:
    """Refresh Silver and Gold, quarantine invalid rows, then mask and export the valid rows."""
    run_release(spark, args.lake, args.salt)


def _extract(spark: SparkSession, args: Namespace) -> None:
    """Export a masked copy of the full record history for a study."""
    _create_stages(spark, args).export_history(args.output, args.salt)


def _train(spark: SparkSession, args: Namespace) -> None:
    """Train, save and log a model; with 'both', a failure of one doesn't stop the other."""
    stages = _create_stages(spark, args)
    if args.model == "both":
        is_saved = stages.retrain_models()
    else:
        outcomes = (
            read_table(spark, args.outcomes, OUTCOME_SCHEMA) if args.outcomes else None
        )
        is_cost = args.model == "cost"
        result = (
            stages.train_cost_model()
            if is_cost
            else stages.train_readmission_model(outcomes)
        )
        pprint(result.run)
        is_saved = result.forest is not None
    if not is_saved:
        raise SystemExit(f"A training failed; see the log in {args.lake.run_log}.")


def _score(spark: SparkSession, args: Namespace) -> None:
    """Score a Parquet table of prediction requests with the saved models."""
    requests = read_table(spark, args.requests, SCORE_REQUEST_SCHEMA)
    cost_model = Forest.load(spark, args.lake.cost_model)
    if args.risk:
        risk_model = Forest.load(spark, args.lake.readmission_model)
        score_unbilled_patients(cost_model, risk_model, requests).write.parquet(
            args.output
        )
    else:
        score_cost(cost_model, requests).write.parquet(args.output)
    model_paths = [
        args.lake.cost_model,
        *([args.lake.readmission_model] if args.risk else []),
    ]
    _create_stages(spark, args).record(
        "SCORE", [args.requests, *model_paths], args.output
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on patient messages, resuming from its checkpoint."""
    if not args.output and args.name != "ingest":
        raise SystemExit(f"The {args.name} job needs an output path.")
    (job, transform_type), output = (
        _STREAM_JOBS[args.name],
        args.output or args.lake.streamed,
    )
    start = partial(
        job, read_messages(spark, args.format, args.messages, dict(args.option))
    )
    if args.name == "score":
        start = partial(start, args.lake.cost_model)
    elif args.name in ("alerts", "spikes"):
        start = partial(
            start, Baseline.of(read_silver(spark, args.lake.silver), "cost")
        )
    elif args.name == "mask":
        start = partial(start, salt=args.salt)
    elif args.name == "windows":
        start = partial(start, max_lead_hours=args.max_lead_hours)
    query = start(output, _build_stream_config(args))
    # Record lineage at startup because a streaming query may never terminate.
    _create_stages(spark, args).record(transform_type, [args.messages], output)
    query.awaitTermination()


def _messages(spark: SparkSession, args: Namespace) -> None:
    """Ingest pending messages into Bronze, then refresh Silver and Gold."""
    source_args = (args.format, args.messages)
    run_stream_to_gold(
        spark, *source_args, args.lake, args.checkpoint, dict(args.option)
    )


def _upsert(spark: SparkSession, args: Namespace) -> None:
    """Continuously upsert Bronze records into Silver as new files arrive."""
    records = stream_table(
        spark, args.lake.bronze, bronze_schema(spark, args.lake.bronze)
    )
    query = start_silver_upsert(
        records, args.lake.silver, _build_stream_config(args), args.keep
    )
    _create_stages(spark, args).record(
        "NORMALIZE", [args.lake.bronze], args.lake.silver
    )
    query.awaitTermination()


def _follow(spark: SparkSession, args: Namespace) -> None:
    """Log sliding-window cost updates for each new Silver version."""
    paths = (args.lake.silver, args.output)
    start_silver_window_updates(
        spark, *paths, _build_stream_config(args), args.late_minutes
    ).awaitTermination()


def _build_stream_config(args: Namespace) -> StreamRun:
    return StreamRun(
        args.checkpoint, args.catch_up, args.interval, args.state_partitions
    )


def _unused(spark: SparkSession, args: Namespace) -> None:
    """List the directories of old table and model versions for a retention job to expire."""
    lake = args.lake
    tables = (lake.silver, lake.valid, lake.quarantine, lake.gold, lake.research_export)
    for location in (*tables, lake.cost_model, lake.readmission_model):
        for folder in Versions(spark, location).unused_folders(args.keep):
            print(folder)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a dataset directory."""
    result = discover_queries()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _format_query_catalogue() -> str:
    summaries = (
        (name, query.__doc__.partition("\n")[0])
        for name, query in discover_queries().items()
    )
    return "\n".join(f"{name}\n    {summary}" for name, summary in summaries)


def _lake(root: str) -> Lake:
    try:
        return Lake.under(root)
    except ValueError as error:
        raise argparse.ArgumentTypeError(error) from error


def _add_salt_argument(parser: argparse.ArgumentParser, required: bool) -> None:
    parser.add_argument(
        "--salt-file",
        dest="salt",
        type=lambda path: Path(path).read_text().strip(),
        required=required,
        metavar="FILE",
        help="holds the secret that keeps masked ids unguessable",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wardlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Callable, on_lake: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        if on_lake:
            subparser.add_argument(
                "lake", type=_lake, help="root folder of the lakehouse"
            )
        return subparser

    _add_layer_commands(add_command)
    _add_model_commands(add_command)
    _add_stream_commands(add_command)
    _add_query_command(add_command)
    return parser


def _add_layer_commands(add_command: _AddCommand) -> None:
    generate = add_command("generate", _generate, on_lake=False)
    generate.add_argument(
        "output", help="new folder for the parts; its name must end in .csv"
    )
    generate.add_argument("--rows", type=int, default=2000)
    generate.add_argument("--seed", type=int, default=42)

    run = add_command("run", _run)
    run.add_argument(
        "--strict", action="store_true", help="stop when a quality check fails"
    )
    ingest = add_command("ingest", _ingest)
    ingest.add_argument(
        "--infer", action="store_true", help="also keep all delivered columns"
    )
    for subparser in (run, ingest):
        subparser.add_argument(
            "source", help="a .csv or .json delivery, or a folder of them"
        )
        subparser.add_argument("source_system", help="who sent it")
        subparser.add_argument(
            "--at", type=datetime.fromisoformat, help="run time; default is now"
        )
        subparser.add_argument(
            "--extra-fields", help="more fields to keep, like 'readmitted int'"
        )

    scope_group = add_command("silver", _silver).add_mutually_exclusive_group()
    scope_group.add_argument(
        "--before", type=date.fromisoformat, help="first load day to leave out"
    )
    scope_group.add_argument(
        "--full", action="store_true", help="read all of Bronze again"
    )

    add_command("gold", _gold)

    extract = add_command("extract", _extract)
    extract.add_argument(
        "output", help="location of the extract, best below the lake's exports/"
    )
    for subparser in (add_command("release", _release), extract):
        _add_salt_argument(subparser, required=True)

    unused = add_command("unused", _unused)
    unused.add_argument(
        "--keep", type=int, default=2, help="newest versions to leave out"
    )


def _add_model_commands(add_command: _AddCommand) -> None:
    train = add_command("train", _train)
    train.add_argument("model", choices=["cost", "readmission", "both"])
    train.add_argument("--outcomes", help="Parquet table of observed readmissions")

    score = add_command("score", _score)
    score.add_argument("requests")
    score.add_argument("output", help="new folder for the answers")
    score.add_argument(
        "--risk", action="store_true", help="add the readmission probability"
    )


def _add_stream_commands(add_command: _AddCommand) -> None:
    stream = add_command("stream", _stream)
    stream.add_argument("name", choices=_STREAM_JOBS)
    messages = add_command("messages", _messages)
    messages.add_argument(
        "--checkpoint", required=True, help="folder for the stream's progress"
    )
    for subparser in (stream, messages):
        subparser.add_argument(
            "messages", help="folder or file of messages, or the Kafka topic"
        )
        subparser.add_argument(
            "--format", default="parquet", help="kafka, text or a file format"
        )
        subparser.add_argument(
            "--option",
            action="append",
            default=[],
            type=lambda setting: setting.partition("=")[::2],
            metavar="NAME=VALUE",
            help="for Spark's reader, such as kafka.bootstrap.servers",
        )
    stream.add_argument(
        "output", nargs="?", help="'ingest' writes to the lake's Bronze without it"
    )
    stream.add_argument(
        "--max-lead-hours", type=float, help="'windows' skips clocks so far ahead"
    )
    _add_salt_argument(stream, required=False)
    upsert = add_command("upsert", _upsert)
    follow = add_command("follow", _follow)
    upsert.add_argument(
        "--keep", type=int, default=MAX_RETAINED_VERSIONS, help="own versions to keep"
    )
    follow.add_argument("output")
    follow.add_argument(
        "--late-minutes", type=int, help="close the windows so far behind"
    )
    for subparser in (stream, upsert, follow):
        subparser.add_argument(
            "--checkpoint", required=True, help="folder for the job's progress"
        )
        subparser.add_argument(
            "--catch-up", action="store_true", help="stop at the input's end"
        )
        subparser.add_argument("--interval", default="10 seconds")
        subparser.add_argument(
            "--state-partitions", type=int, help="fixed at the first start"
        )


def _add_query_command(add_command: _AddCommand) -> None:
    query = add_command("query", _query, on_lake=False)
    query.formatter_class, query.epilog = (
        argparse.RawDescriptionHelpFormatter,
        _format_query_catalogue(),
    )
    query.add_argument(
        "name", choices=discover_queries(), metavar="name", help="one of those below"
    )
    query.add_argument(
        "data_dir", help="folder with one <table>.parquet for each input"
    )
    query.add_argument(
        "--output", help="new folder for the whole result; else its top is shown"
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line. Job errors propagate to the caller."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("wardlake").setLevel(logging.INFO)
    args.job(build_session(), args)
