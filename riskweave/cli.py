"""Command-line interface that exposes each job as a subcommand, with its parameters and settings as options."""

import inspect
import json
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial
from typing import Any

from pyspark.sql import SparkSession

from riskweave.catalog import Job, discover_jobs
from riskweave.features.behaviour import ExtraFeature
from riskweave.plans.modelling.settings import JobSettings
from riskweave.session import build_session
from riskweave.workspace import disposable_stages

PREVIEW_ROWS = 20

OPTION_HELP = {
    "csv_dir": "a folder of raw CSV files to read in place of export_lines",
    "every": "keep running, with a batch at this interval, such as '1 minute'",
    "excluded": "accounts whose events are left out",
    "extra_features": "a flag for a value, or the mean of an attribute",
    "file_names": "tables that have another name in the input folder, as TABLE=FILE",
    "folds": "the number of validation folds",
    "learner": "boosted or forest",
    "models": "any of logistic, boosted and subsampled",
    "models_dir": "the models folder of an earlier run, to score without training",
    "run_id": "the run's name in the run log; by default derived from the inputs and settings",
    "search": "also search each model setting and report the winners",
    "selectors": "any of boosted, forest and logistic",
    "single_file": "write each submission as one file",
    "weights": "target false-positive rates with their weights, as RATE=WEIGHT",
}

logger = logging.getLogger("riskweave")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and clean up its intermediate tables. Return exit code 1 for invalid inputs or settings."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    spark = build_session(f"riskweave {args.job.__name__}")
    with disposable_stages():
        try:
            result = args.job(spark, args.input, **build_job_kwargs(spark, args))
        except ValueError as exc:
            logger.error("%s", exc)
            return 1
        if args.result:
            result.write.parquet(args.result)
        else:
            result.show(PREVIEW_ROWS)
    return 0


def build_parser() -> ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = ArgumentParser(
        prog="riskweave", description="Account risk scoring from event logs."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--input",
            required=True,
            metavar="FOLDER",
            help="the folder of input tables",
        )
        subparser.add_argument(
            "--result", metavar="PATH", help="write the result as a new Parquet table"
        )
        _add_options(subparser, _get_parameter_defaults(job))
    return parser


def build_job_kwargs(spark: SparkSession, args: Namespace) -> dict[str, Any]:
    """Build the selected job's keyword arguments from the parsed CLI arguments."""

    def resolve(name: str, default: Any) -> Any:
        if isinstance(default, JobSettings):
            return replace(
                default,
                **{
                    setting: resolve(setting, value)
                    for setting, value in vars(default).items()
                },
            )
        if name == "model_settings":
            return _resolve_model_settings(spark, args)
        return (
            dict(getattr(args, name))
            if isinstance(default, Mapping)
            else getattr(args, name)
        )

    return {
        name: resolve(name, default)
        for name, default in _get_parameter_defaults(args.job).items()
    }


def _get_parameter_defaults(job: Job) -> dict[str, Any]:
    parameters = inspect.signature(job).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.default is not parameter.empty
    }


def _add_options(parser: ArgumentParser, defaults: Mapping[str, Any]) -> None:
    for name, default in defaults.items():
        if isinstance(default, JobSettings):
            _add_options(parser, vars(default))
        elif name == "out_dir":
            parser.add_argument(
                "--output",
                dest=name,
                required=True,
                metavar="FOLDER",
                help="the folder to write to",
            )
        elif name == "model_settings":
            add_list_arg = partial(
                parser.add_argument, nargs="+", action="extend", default=[]
            )
            add_list_arg(
                "--settings-from",
                metavar="PATH",
                help="apply the winners that a tuning job saved",
            )
            add_list_arg(
                "--set",
                type=_assignment,
                metavar="MODEL.SETTING=VALUE",
                help="change a model's setting",
            )
        else:
            display_default = (
                " ".join(map(str, default)) if isinstance(default, tuple) else default
            )
            help_text = OPTION_HELP.get(name, "") + (
                f" (default: {display_default})" if display_default else ""
            )
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                default=default,
                help=help_text,
                **_infer_argparse_kwargs(default),
            )


def _infer_argparse_kwargs(default: Any) -> dict[str, Any]:
    """Infer ``add_argument`` keyword arguments from the type of an option's default value."""
    match default:
        case None:
            return {}
        case bool():
            return {"action": "store_true"}
        case Mapping():
            return {"nargs": "+", "type": _assignment, "metavar": "KEY=VALUE"}
        case (ExtraFeature(), *_):
            return {
                "nargs": "*",
                "type": _extra_feature,
                "metavar": "LOG.ATTRIBUTE[=VALUE]",
            }
        case (tuple(), *_):
            return {
                "nargs": "+",
                "type": lambda text: tuple(text.split(",")),
                "metavar": "A,B",
            }
        case (first, *_):
            return {"nargs": "*", "type": type(first)}
        case _:
            return {"type": type(default)}


def _resolve_model_settings(
    spark: SparkSession, args: Namespace
) -> dict[str, dict[str, Any]]:
    model_settings = defaultdict(dict)
    for path in args.settings_from:
        for model, settings in json.loads(
            spark.read.text(path, wholetext=True).first().value
        ).items():
            model_settings[model] |= settings
    for key, value in args.set:
        model, _, setting = key.partition(".")
        model_settings[model][setting] = value
    return dict(model_settings)


def _value(text: str) -> Any:
    """Parse the text as JSON (such as a number, boolean or list), falling back to the raw string."""
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return text


def _assignment(text: str) -> tuple[Any, Any]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return _value(key), _value(value)


def _extra_feature(text: str) -> ExtraFeature:
    key, separator, value = text.partition("=")
    log_name, _, attribute = key.partition(".")
    try:
        return ExtraFeature(log_name, attribute, value if separator else None)
    except ValueError as exc:
        raise ArgumentTypeError(str(exc)) from exc
