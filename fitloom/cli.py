"""Run a job from the command line. Its parameters become options, so `data_dir` is `--data-dir`."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from fitloom import jobs, streaming
from fitloom.session import build_session
from fitloom.sources.tables import CHECK_INPUTS_SETTING

_OPTION_TYPES = {str: str, str | None: str, int: int, int | None: int}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified in `argv`, then print or save its result."""
    options = vars(build_parser().parse_args(argv))
    job_name, master, n_rows, result_dir = (
        options.pop(key) for key in ("job", "master", "show", "result_dir")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("fitloom").setLevel(logging.INFO)
    result_df = jobs.JOBS[job_name](
        build_session(master, {CHECK_INPUTS_SETTING: "true"}), **options
    )
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show(n_rows, truncate=60)


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    for package in (jobs, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    parser = argparse.ArgumentParser(prog="fitloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job_func in sorted(jobs.JOBS.items()):
        description = inspect.getdoc(job_func)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_options(
            subparsers.add_parser(name, help=summary, description=description), job_func
        )
    return parser


def _add_options(subparser: argparse.ArgumentParser, job_func: Callable) -> None:
    for name, parameter in inspect.signature(job_func).parameters.items():
        if parameter.annotation in _OPTION_TYPES:
            subparser.add_argument(
                f"--{name.replace('_', '-')}",
                type=_OPTION_TYPES[parameter.annotation],
                required=parameter.default is parameter.empty,
                default=argparse.SUPPRESS,
            )
    subparser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many result rows to print",
    )
    subparser.add_argument(
        "--result-dir",
        help="write the whole result to this new folder instead of printing",
    )
