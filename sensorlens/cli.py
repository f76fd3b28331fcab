"""Command-line interface with one subcommand per job in :mod:`sensorlens.plans`.

A job's keyword-only parameters become its CLI options. The exit code is 1 if a gate rejects its input,
2 if missing or invalid input prevents the job from running, and 0 otherwise.
"""

import argparse
import dataclasses
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import UnionType
from typing import get_args, get_origin

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row

from sensorlens.models.registry import UnknownModel
from sensorlens.operators.labels import UnusableSplit
from sensorlens.plans import (
    evaluation,
    features,
    files,
    ingestion,
    labels,
    monitoring,
    quality,
    release,
    serving,
    streams,
    training,
)
from sensorlens.session import build_session, materialize
from sensorlens.sources.landed import TABLE_SCHEMAS, Landed, MissingColumns
from sensorlens.specs import SpecViolation
from sensorlens.stores.datasets import UnknownDataset
from sensorlens.streaming.feeds import FeedError
from sensorlens.workspace import Workspace

log = logging.getLogger("sensorlens")

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        ingestion,
        files,
        quality,
        features,
        labels,
        training,
        evaluation,
        serving,
        monitoring,
        streams,
        release,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and "spark" in inspect.signature(job).parameters
}

# Maps each gate job to the SQL predicate that selects rejections from its result.
REJECTION_FILTERS = {
    "contract_gate": "NOT passed",
    "gate_files": "NOT passed",
    "publish_files": "NOT passed",
    "table_contract_report": "NOT passed",
    "promotion_gate": "outcome != 'passed'",
    "retrain_and_promote": "outcome != 'passed'",
    "full_model_release": "step = 'gate' AND outcome != 'passed'",
    "train_and_register": "train_rows = 0",
    "train_from_published_version": "train_rows = 0",
}

_INPUT_ERRORS = (
    AnalysisException,
    FeedError,
    FileNotFoundError,
    MissingColumns,
    SpecViolation,
    UnknownDataset,
    UnknownModel,
    UnusableSplit,
)
_PARSERS = {
    int: int,
    float: float,
    str: str,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def main(argv: Sequence[str] | None = None) -> int:
    args = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session(f"sensorlens {args['job']}")
    job_name = args["job"]

    options = {
        option.name: _resolve_option_value(option, args)
        for option in _get_job_options(JOBS[job_name])
    }
    if "data" in args:
        landing = Landed(spark, args["data"] or {})
        options["data"] = {
            table: args[table] or landing.location(table)
            for table in TABLE_SCHEMAS
            if args[table] or landing.has(table)
        }
    workspace = Workspace(spark, options.get("data", {}), args.get("out"))
    if "out" in args:
        options["out_dir"] = workspace.out_dir
    try:
        result_df = JOBS[job_name](spark, **options)
    except _INPUT_ERRORS as exc:
        log.error("%s", exc)
        return 2

    if args["save"]:
        result_df.write.parquet(args["save"])
        result_df = spark.read.parquet(args["save"])
    elif job_name in REJECTION_FILTERS:
        result_df = materialize(result_df)
    result_df.show(args["show"], truncate=False)
    if rejection := _find_first_rejection(job_name, result_df, workspace):
        log.error("rejected: %s", rejection.asDict())
        return 1
    return 0


def _find_first_rejection(
    job_name: str, result_df: DataFrame, workspace: Workspace
) -> Row | None:
    if job_name == "publish_datasets":
        return (
            workspace.datasets.rejections()
            .join(workspace.deliveries, "delivery_id", "left_semi")
            .first()
        )
    return (
        result_df.where(REJECTION_FILTERS[job_name]).first()
        if job_name in REJECTION_FILTERS
        else None
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="sensorlens",
        description="Anomaly analytics for fleets of vibration sensors.",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for job_name, job in JOBS.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job_name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        if "data" in inspect.signature(job).parameters:
            inputs = subparser.add_argument_group("inputs")
            inputs.add_argument(
                "--data",
                metavar="DIR",
                help="the folder that holds each table as NAME.parquet",
            )
            for table in TABLE_SCHEMAS:
                inputs.add_argument(
                    _to_cli_flag(table),
                    metavar="PATH",
                    help="this table, wherever it lies",
                )
        outputs = subparser.add_argument_group("outputs")
        if "out_dir" in inspect.signature(job).parameters:
            outputs.add_argument(
                "--out",
                metavar="DIR",
                help="the workspace of datasets, features, models and results",
            )
        outputs.add_argument(
            "--save",
            metavar="DIR",
            help="also write the result to this new Parquet folder",
        )
        outputs.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="how many rows to print",
        )
        for option in _get_job_options(job):
            if dataclasses.is_dataclass(option.annotation):
                for field in dataclasses.fields(option.annotation):
                    _add_option(
                        subparser,
                        field.name,
                        field.type,
                        getattr(option.default, field.name),
                    )
            else:
                _add_option(subparser, option.name, option.annotation, option.default)
    return parser


def _get_job_options(job: Callable) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(job).parameters.values()
        if param.kind is param.KEYWORD_ONLY
    ]


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _add_option(
    parser: argparse.ArgumentParser, name: str, option_type: object, default: object
) -> None:
    """Add a CLI option. Types other than bool, number, string, date or datetime take a ``module:name`` reference."""
    if option_type is bool:
        parser.add_argument(
            _to_cli_flag(name), action=argparse.BooleanOptionalAction, default=default
        )
        return
    if isinstance(option_type, UnionType):
        option_type = get_args(option_type)[0]
    if is_tuple := get_origin(option_type) is tuple:
        option_type = get_args(option_type)[0]
    required = default is inspect.Parameter.empty
    parser.add_argument(
        _to_cli_flag(name),
        type=_PARSERS.get(option_type, pkgutil.resolve_name),
        nargs="+" if is_tuple else None,
        required=required,
        default=default,
        help=None if required or default is None else "default: %(default)s",
    )


def _resolve_option_value(option: inspect.Parameter, args: dict) -> object:
    if dataclasses.is_dataclass(option.annotation):
        return option.annotation(
            **{
                field.name: args[field.name]
                for field in dataclasses.fields(option.annotation)
            }
        )
    return args[option.name]
