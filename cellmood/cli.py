"""Command-line interface: ``python -m cellmood JOB --input FOLDER [--output FOLDER]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from cellmood.jobs import BATCH_JOBS, STREAM_JOBS
from cellmood.models.boosting import BoostingParams
from cellmood.session import build_session
from cellmood.streaming.sinks import await_all

MAX_DISPLAY_ROWS = 20

# Maps job parameters to CLI options. Each job exposes only the options in its signature.
_OPTIONS = {
    "input_dir": (
        "--input",
        {"help": "folder of the raw tables, as Parquet or as exports"},
    ),
    "landing_dir": ("--input", {"help": "folder in which the files arrive"}),
    "output_dir": ("--output", {"help": "folder for what the job stores"}),
    "kpis_dir": (
        "--kpis",
        {"help": "folder with a stored KPI lookup, to use for the reports"},
    ),
    "stored_dir": (
        "--input",
        {"help": "folder of the ingested tables and the merged KPI lookup"},
    ),
    "model_dir": ("--model", {"help": "folder in which the scorer was saved"}),
    "delivery": ("--delivery", {"help": "name under which this input is merged, once"}),
    "seed": ("--seed", {"type": int}),
    "n_rows": ("--rows", {"type": int, "help": "rows to take of each input"}),
    "interval": (
        "--every",
        {"help": "keep running, with a batch every, say, '5 minutes'"},
    ),
    "preprocess": ("--preprocess", {"action": argparse.BooleanOptionalAction}),
}
_BOOSTING_DEFAULTS = vars(BoostingParams())


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and display its result or write it to Parquet."""
    arguments = vars(_build_parser().parse_args(argv))
    job, master, result_path = (
        arguments.pop(name) for name in ("job", "master", "result")
    )
    if "params" in inspect.signature(job).parameters:
        arguments["params"] = BoostingParams(
            **{n: arguments.pop(n) for n in _BOOSTING_DEFAULTS}
        )

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session(master)
    if job in STREAM_JOBS:
        await_all(job(spark, **arguments))
        result_df = STREAM_JOBS[job](spark, arguments["output_dir"])
    else:
        result_df = job(spark, **arguments)

    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show(MAX_DISPLAY_ROWS)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cellmood")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in (*BATCH_JOBS, *STREAM_JOBS):
        docstring = inspect.getdoc(job)
        summary = docstring.splitlines()[0].replace("%", "%%")
        _add_options(
            subparsers.add_parser(job.__name__, help=summary, description=docstring),
            job,
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    parser.set_defaults(job=job)
    for name, parameter in inspect.signature(job).parameters.items():
        if name in _OPTIONS:
            flag, kwargs = _OPTIONS[name]
            required = parameter.default is parameter.empty
            parser.add_argument(
                flag, dest=name, required=required, default=parameter.default, **kwargs
            )
        elif name == "params":
            for field, default in _BOOSTING_DEFAULTS.items():
                flag = "--" + field.replace("_", "-")
                parser.add_argument(
                    flag, type=type(default), default=default, help=f"({default})"
                )
    parser.add_argument("--result", help="write the result to this new Parquet folder")
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not name one"
    )
