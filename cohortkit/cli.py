"""Run a cohortkit job or report. Function parameters are exposed as command-line options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import NoneType, UnionType
from typing import get_args, get_origin, get_type_hints

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from cohortkit.audiences import feeds
from cohortkit.ingest import export_feeds
from cohortkit.period import Period
from cohortkit.plans.catalog import JOBS, reports
from cohortkit.quality.probes import CheckFailed
from cohortkit.scoring.predictions import RETENTION_TASKS, RetentionTask
from cohortkit.scoring.segments import SEGMENT_TYPES, SegmentType
from cohortkit.scoring.supplied_scores import MODEL_KINDS, ModelKind
from cohortkit.session import build_session
from cohortkit.sources.location import Location
from cohortkit.sources.workspace import Workspace

log = logging.getLogger("cohortkit")

# EX_TEMPFAIL from sysexits.h: temporary failure, retry later.
EXIT_NOT_READY = 75

_PARSERS = {
    int: int,
    float: float,
    str: str,
    Location: str,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Period: Period.parse,
}
_CHOICES = {
    export_feeds.ExportFeed: export_feeds.FEEDS,
    feeds.AudienceFeed: feeds.FEEDS,
    ModelKind: MODEL_KINDS,
    RetentionTask: RETENTION_TASKS,
    SegmentType: SEGMENT_TYPES,
}


def _argparse_options(hint: type) -> dict | None:
    """Return ``add_argument`` options for a type hint, or None if the CLI does not support it."""
    if isinstance(hint, UnionType):
        (hint,) = set(get_args(hint)) - {NoneType}
    if get_origin(hint) is Sequence:
        item_options = _argparse_options(get_args(hint)[0])
        return item_options and {**item_options, "nargs": "*"}
    if hint is bool:
        return {"action": "store_true"}
    if hint in _CHOICES:
        return {"choices": list(_CHOICES[hint])}
    return (
        {"type": _PARSERS[hint], "metavar": hint.__name__.upper()}
        if hint in _PARSERS
        else None
    )


def _add_command(subparsers, function: Callable, group: str) -> argparse.ArgumentParser:
    docstring = inspect.getdoc(function)
    command = subparsers.add_parser(
        function.__name__,
        help=f"[{group}] {docstring.splitlines()[0]}",
        description=docstring,
    )
    command.set_defaults(function=function)
    command.add_argument("--input", required=True, help="folder of the raw tables")
    hints = get_type_hints(function)
    for name, parameter in inspect.signature(function).parameters.items():
        if name != "data_dir" and (arg_options := _argparse_options(hints[name])):
            required = parameter.default is parameter.empty
            command.add_argument(
                "--" + name.replace("_", "-"),
                required=required,
                default=argparse.SUPPRESS,
                help=None if required else f"default: {parameter.default}",
                **arg_options,
            )
    return command


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cohortkit",
        description=__doc__,
        epilog="A PERIOD is a date, FIRST..LAST with either end optional, or '..' for all time.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for group, jobs in JOBS.items():
        for job in jobs:
            command = _add_command(subparsers, job, group)
            command.add_argument(
                "--output", required=True, help="folder of the maintained tables"
            )
            command.add_argument(
                "--lenient", action="store_true", help="only log failed checks"
            )
            command.add_argument(
                "--as-of",
                help="see only input that arrived before this day",
                **_argparse_options(date),
            )
            command.set_defaults(run=_run_job)
    for report in reports().values():
        command = _add_command(subparsers, report, "report")
        command.add_argument(
            "--output", help="new folder for the result; without it, show a sample"
        )
        command.set_defaults(run=_run_report)
    return parser


def _run_job(spark: SparkSession, job: Callable, options: dict) -> None:
    paths = options.pop("input"), options.pop("output")
    ws = Workspace.open(spark, *paths, strict=not options.pop("lenient"))
    ws = ws.as_of(options.pop("as_of"))
    for name, hint in get_type_hints(job).items():
        if hint is Location:
            options[name] = Location(spark, options[name])
        elif hint in _CHOICES:
            options[name] = _CHOICES[hint][options[name]]
    result = job(ws, **options)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    log.info("%s finished", job.__name__)


def _run_report(spark: SparkSession, report: Callable, options: dict) -> None:
    data_dir = options.pop("input")
    output_dir = options.pop("output")
    result = report(spark, data_dir, **options)
    if output_dir:
        result.write.parquet(output_dir)
    else:
        result.show(truncate=False)


def main(argv: Sequence[str] | None = None) -> int:
    options = vars(build_parser().parse_args(argv))
    run = options.pop("run")
    function = options.pop("function")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        run(
            SparkSession.getActiveSession() or build_session(function.__name__),
            function,
            options,
        )
    except CheckFailed as exc:
        log.error("%s stopped: %s", function.__name__, exc)
        return EXIT_NOT_READY
    return 0
