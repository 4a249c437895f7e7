"""Built-in jobs, grouped by domain.

A job takes the session and an input location, usually `data_dir`, and returns a DataFrame. Jobs that save tables
also take `output_dir` as their workspace. If it is omitted, each run gets a new workspace in the shared directory.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

JOBS: dict[str, Callable[..., DataFrame]] = {}


def job(function: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Register a function as a CLI job named `<domain>.<module>.<function>`."""
    domain, module = function.__module__.split(".")[-2:]
    JOBS[f"{domain}.{module}.{function.__name__}"] = function
    return function
