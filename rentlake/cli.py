"""Command-line interface for listing and running jobs, building zones and maintaining tables."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame

from rentlake.inputs import ARCHIVE, Inputs
from rentlake.modeling import evaluation, preparation, training
from rentlake.plans import (
    building_ages,
    builds,
    curation,
    documents,
    exploitation,
    history,
    kpis,
    landing,
    listings,
    lookups,
    market,
    quality,
    reconciliation,
    withdrawal,
)
from rentlake.plans.imports import Delivery, import_tables
from rentlake.session import build_session
from rentlake.sources.database import Database
from rentlake.sources.tables import Format, Table
from rentlake.sources.zones import Zone, Zones
from rentlake.streaming import figures, ingest, scoring
from rentlake.streaming.batches import run_available_now, read_listing_stream

_JOB_MODULES = [
    landing,
    building_ages,
    lookups,
    documents,
    listings,
    reconciliation,
    exploitation,
    withdrawal,
    builds,
    kpis,
    market,
    history,
    curation,
    quality,
    preparation,
    training,
    evaluation,
]

_FORMAT_HELP = "a Spark format and its options, such as: csv header=true sep=';'"

# Job name -> (streaming job, target zone, optional function that selects its static input).
STREAMS = {
    "collect_feed": (ingest.collect_feed, "persistent", None),
    "land_snapshots": (
        ingest.land_snapshots,
        "persistent",
        lambda inputs: partial(inputs.zone.read, "snapshot_files"),
    ),
    "pass_first_sightings": (ingest.pass_first_sightings, "formatted", None),
    "keep_current_listings": (ingest.keep_current_listings, "formatted", None),
    "keep_daily_counts": (
        figures.keep_daily_counts,
        "exploitation",
        lambda inputs: inputs.neighborhoods,
    ),
    "keep_price_income_kpi": (
        figures.keep_price_income_kpi,
        "exploitation",
        lambda inputs: inputs,
    ),
    "score_listings": (scoring.score_listings, "exploitation", lambda inputs: inputs),
}


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover the public functions that take a session and an input directory, keyed by name."""
    return {
        name: func
        for module in _JOB_MODULES
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and not name.startswith("_")
        and func.__module__ == module.__name__
        if _takes_session_and_folder(func)
    }


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rentlake").setLevel(logging.INFO)
    options = _parser().parse_args(argv)
    options.command(options)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rentlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)

    run = subparsers.add_parser("run", help="run one job")
    run.add_argument("job", choices=jobs(), metavar="job")
    run.add_argument("source", help="the folder that the job reads")
    run.add_argument(
        "--zones",
        help="the folder of the three zones; without it, a job's tables are not kept",
    )
    run.add_argument(
        "--output",
        help="a new folder for the result, as Parquet; without it, the first rows are shown",
    )
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    run.set_defaults(command=_run_job)

    build = subparsers.add_parser(
        "build", help="run actions that each read what the earlier ones stored"
    )
    build.add_argument("actions", nargs="+", choices=builds.ALL_ACTIONS)
    build.add_argument("--zones", required=True, help="the folder of the three zones")
    build.add_argument(
        "--persistent", help="a folder of input tables to use as the persistent zone"
    )
    build.add_argument(
        "--listings",
        default=ARCHIVE,
        help="the persistent table of listings (default: %(default)s)",
    )
    build.add_argument(
        "--run-name",
        help="record completed actions under this name, and skip them when run again",
    )
    build.set_defaults(command=_build_zones)

    load = subparsers.add_parser(
        "import", help="make delivered files a table of the persistent zone"
    )
    load.add_argument("name", help="the table's name, such as income_docs")
    load.add_argument("path", help="the delivered file or folder")
    load.add_argument("--zones", required=True, help="the folder of the three zones")
    load.add_argument(
        "--from",
        dest="delivered",
        nargs="+",
        default=["parquet"],
        metavar="FORMAT",
        help=_FORMAT_HELP,
    )
    load.set_defaults(command=_import_table)

    for subparser in (build, load):
        help_text = f"of the persistent zone; {_FORMAT_HELP}"
        subparser.add_argument(
            "--format", nargs="+", default=["parquet"], metavar="FORMAT", help=help_text
        )
    for subparser in (run, build):
        subparser.add_argument(
            "--database",
            type=_database,
            help="a JSON file with a JDBC 'url' and its 'properties'",
        )

    stream = subparsers.add_parser(
        "stream", help="run a streaming job, from where it last stopped"
    )
    stream.add_argument("job", choices=STREAMS, metavar="job")
    stream.add_argument(
        "inbox", help="the folder in which feed rows arrive as Parquet files"
    )
    stream.add_argument("--zones", required=True, help="the folder of the three zones")
    stream.add_argument(
        "--inputs",
        help="the folder of the other input tables (default: the persistent zone)",
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="the most files that one batch takes"
    )
    stream.add_argument(
        "--every",
        help="keep running at an interval such as '5 minutes', rather than just catch up",
    )
    stream.set_defaults(command=_run_stream)

    table = subparsers.add_parser(
        "table",
        help="show or compact a stored table, or list the folders it no longer uses",
    )
    table.add_argument("action", choices=["show", "compact", "unused"])
    table.add_argument(
        "path", help="the table's folder, such as <zones>/exploitation/kpi1_2"
    )
    table.set_defaults(command=_tend_table)
    return parser


def _list_jobs(_: argparse.Namespace) -> None:
    streaming_jobs = {name: job for name, (job, *_) in STREAMS.items()}
    for command, jobs_by_name in {"run": jobs(), "stream": streaming_jobs}.items():
        for name, job in jobs_by_name.items():
            print(f"{command:6} {name:34} {inspect.getdoc(job).splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    job, spark = jobs()[options.job], build_session()
    parameters = inspect.signature(job).parameters
    overrides = dict(setting.partition("=")[::2] for setting in options.set)
    provided_params = [
        *overrides,
        *(name for name in ("zones", "database") if getattr(options, name)),
    ]
    if unknown_params := [name for name in provided_params if name not in parameters]:
        raise SystemExit(f"{options.job} takes no {', '.join(unknown_params)}.")

    job_kwargs = {
        name: _parse_value(text, parameters[name].default)
        for name, text in overrides.items()
    }
    if options.zones:
        job_kwargs["zones"] = Zones.under(spark, options.zones)
    if options.database:
        job_kwargs["database"] = options.database
    result_df = job(spark, options.source, **job_kwargs)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


def _build_zones(options: argparse.Namespace) -> None:
    spark = build_session()
    zones = Zones.under(spark, options.zones)
    persistent = Zone(
        spark,
        options.persistent or zones.persistent.path,
        _parse_format(*options.format),
    )
    build = builds.ZoneBuild(
        replace(zones, persistent=persistent), options.listings, options.database
    )
    if options.run_name:
        build.run_to_completion(options.run_name, *options.actions)
    else:
        build.run(*options.actions)


def _import_table(options: argparse.Namespace) -> None:
    zone = replace(
        Zones.under(build_session(), options.zones).persistent,
        storage=_parse_format(*options.format),
    )
    import_tables(
        zone, {options.name: Delivery(options.path, _parse_format(*options.delivered))}
    )


def _run_stream(options: argparse.Namespace) -> None:
    job, zone_name, get_static_input = STREAMS[options.job]
    spark = build_session()
    zones = Zones.under(spark, options.zones)
    sources = [read_listing_stream(spark, options.inbox, options.files_per_batch)]
    if get_static_input:
        sources.append(
            get_static_input(Inputs(spark, options.inputs or zones.persistent.path))
        )
    writer = job(*sources, getattr(zones, zone_name))
    if options.every:
        writer.trigger(processingTime=options.every).start().awaitTermination()
    else:
        run_available_now(writer)


def _tend_table(options: argparse.Namespace) -> None:
    table = Table(build_session(), options.path)
    if options.action == "show":
        table.read().show()
    elif options.action == "compact":
        table.compact()
    else:
        for folder in table.unused_folders():
            print(folder)


def _takes_session_and_folder(func: Callable) -> bool:
    parameters = list(inspect.signature(func).parameters.values())
    return (
        len(parameters) >= 2
        and parameters[0].name == "spark"
        and parameters[1].annotation is str
    )


def _parse_format(name: str, *options: str) -> Format:
    return Format(name, dict(option.partition("=")[::2] for option in options))


def _database(settings_file: str) -> Database:
    return Database(**json.loads(Path(settings_file).read_text()))


def _parse_value(text: str, default: object) -> object:
    """Parse a job parameter as a date or string if its default is one, otherwise as JSON (numbers and lists)."""
    if isinstance(default, date):
        return date.fromisoformat(text)
    return text if isinstance(default, str) else json.loads(text)
