"""Run any job from the command line."""

import argparse
import datetime
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

from lurewatch import plans, streaming
from lurewatch.session import build_session
from lurewatch.sources.csv_files import write_csv
from lurewatch.streaming.runner import AVAILABLE_NOW, Pace

_PARSERS = {
    int: int,
    int | None: int,
    float: float,
    datetime.date: datetime.date.fromisoformat,
}


def _is_job(func: Callable) -> bool:
    """Return whether a function is public, requires only a SparkSession and paths, and returns a DataFrame."""
    signature = inspect.signature(func)
    required = [
        name for name, p in signature.parameters.items() if p.default is p.empty
    ]
    is_public = not func.__name__.startswith("_")
    takes_paths = len(required) > 1 and all(
        name.endswith(("_dir", "_path")) for name in required[1:]
    )
    return (
        is_public
        and takes_paths
        and required[0] == "spark"
        and signature.return_annotation is DataFrame
    )


def find_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs defined in ``modules``, keyed by name. Defaults to all batch and streaming jobs."""
    modules = modules or [
        import_module(f"{package.__name__}.{module.name}")
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__)
    ]
    return {
        name: func
        for module in modules
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and func.__module__ == module.__name__
        and _is_job(func)
    }


def _add_job_subcommand(subparsers, name: str, job: Callable) -> None:
    """Add a subcommand whose arguments are derived from the job's signature."""
    description = inspect.getdoc(job).replace("``", "")
    subparser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    _, *params = inspect.signature(job).parameters.values()
    for param in params:
        flag = "--" + param.name.replace("_", "-")
        if param.default is param.empty:
            subparser.add_argument(param.name)
        elif param.annotation is Pace:
            subparser.add_argument(
                "--files-per-batch", type=int, default=AVAILABLE_NOW.files_per_batch
            )
            subparser.add_argument(
                "--interval",
                help="keep running and look for files this often, e.g. '1 minute'",
            )
        elif param.annotation is bool:
            subparser.add_argument(
                flag, action=argparse.BooleanOptionalAction, default=param.default
            )
        else:
            subparser.add_argument(
                flag, type=_PARSERS.get(param.annotation, str), default=param.default
            )
    subparser.add_argument(
        "--result",
        help="write the result to this new folder, as CSV if its name ends in .csv",
    )
    subparser.set_defaults(job=job)


def main(argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = ()) -> None:
    parser = argparse.ArgumentParser(
        prog="lurewatch", description="Phishing-URL analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in find_jobs(*modules).items():
        _add_job_subcommand(subparsers, name, job)
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    result_path = options.pop("result")
    if "interval" in options:
        options["pace"] = Pace(options.pop("files_per_batch"), options.pop("interval"))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lurewatch").setLevel(logging.INFO)
    spark = build_session()
    spark.sparkContext.setLogLevel("WARN")
    result = job(spark, **options)
    if result_path is None:
        result.show(truncate=60)
    elif result_path.endswith(".csv"):
        write_csv(result, result_path)
    else:
        result.write.parquet(result_path)
