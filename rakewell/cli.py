"""Run the survey jobs and predefined queries from the command line or with spark-submit."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from rakewell.jobs import intake, modelling, quality, release, sampling, weighting
from rakewell.plans.catalog import QUERIES
from rakewell.session import build_session
from rakewell.sources.tables import write_table

# Each option is passed to the command's function as a keyword argument of the same name.
_OPTIONS = {
    "frame": {"required": True, "help": "the panel members, as Parquet"},
    "responses": {
        "required": True,
        "help": "the interviews, as Parquet or (except to screen) headered CSV",
    },
    "delivery_lines": {
        "required": True,
        "help": "the lines of suppliers' deliveries, as Parquet",
    },
    "changes": {
        "required": True,
        "help": "the corrections and withdrawals, as Parquet",
    },
    "targets": {
        "required": True,
        "help": "the population margins, as Parquet or nested JSON",
    },
    "weighted": {"required": True, "help": "the output folder of the weight command"},
    "output": {"required": True, "help": "the folder to write under"},
    "size": {"type": int, "help": f"members to keep (default {sampling.SAMPLE_SIZE})"},
    "seed": {"type": int, "help": "seed of the random draws"},
    "table_format": {
        "choices": list(weighting.WRITERS),
        "help": "format of the interview table (default csv)",
    },
    "per_wave": {
        "action": "store_true",
        "help": "fit a separate logistic model for every wave, and no forest",
    },
}
# These parameters are dataclasses whose fields are each exposed as a CLI option.
_SETTINGS = {
    "rule": "raking and trimming",
    "settings": "models",
    "limits": "quality thresholds",
}
_JOBS = {
    "sample": (sampling.run, "draw and number a sample of the panel"),
    "consolidate": (
        intake.consolidate,
        "combine interviews, deliveries and corrections, then weight and check",
    ),
    "screen": (
        intake.screen,
        "set aside impossible, contradictory and repeat interviews, then weight and check",
    ),
    "weight": (weighting.run, "rake and trim every wave"),
    "model": (modelling.run, "fit, validate and apply the support models"),
    "check": (quality.run, "run the quality checks on weighted waves"),
    "release": (release.run, "weight, model and check, then publish the passing waves"),
}


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("rakewell").setLevel(logging.INFO)
    run = args.pop("run")
    try:
        for name, defaults in _get_default_settings(run).items():
            args[name] = type(defaults)(
                **{option: args.pop(option) for option in vars(defaults)}
            )
        run(build_session(), **args)
    except (FileNotFoundError, FileExistsError, ValueError) as error:
        raise SystemExit(f"rakewell: {error}") from error


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> None:
    """Run a predefined query and show its first rows, or write the full result to ``output/result``."""
    query = QUERIES[name]
    writes_files = "output" in inspect.signature(query).parameters
    result = (
        query(spark, data_dir, output=output)
        if writes_files
        else query(spark, data_dir)
    )
    if output:
        write_table(result, output, "result")
    else:
        result.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rakewell", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (run, help_text) in _JOBS.items():
        job_parser = subparsers.add_parser(
            name,
            help=help_text,
            description=help_text,
            argument_default=argparse.SUPPRESS,
        )
        job_parser.set_defaults(run=run)
        for option in inspect.signature(run).parameters:
            if option in _OPTIONS:
                job_parser.add_argument(_to_cli_flag(option), **_OPTIONS[option])
        for parameter, defaults in _get_default_settings(run).items():
            group = job_parser.add_argument_group(
                _SETTINGS[parameter], inspect.getdoc(defaults)
            )
            for option, value in dataclasses.asdict(defaults).items():
                group.add_argument(
                    _to_cli_flag(option),
                    type=type(value),
                    default=value,
                    metavar="N",
                    help=f"default {value}",
                )

    query_parser = subparsers.add_parser(
        "query",
        help="run a standing query; its --help lists them",
        epilog="queries:\n"
        + "\n".join(
            f"  {name}\n      {_get_docstring_summary(run)}"
            for name, run in QUERIES.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query_parser.set_defaults(run=run_query)
    query_parser.add_argument("name", choices=list(QUERIES), metavar="name")
    query_parser.add_argument(
        "--data-dir",
        required=True,
        help="the folder of <table>.parquet files or folders",
    )
    query_parser.add_argument(
        "--output",
        help="the folder to write under; without it, the first rows are shown",
    )
    return parser


def _get_default_settings(run: Callable) -> dict[str, object]:
    parameters = inspect.signature(run).parameters
    return {
        name: parameter.default
        for name, parameter in parameters.items()
        if name in _SETTINGS
    }


def _to_cli_flag(option: str) -> str:
    return f"--{option.replace('_', '-')}"


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
