"""Run a built-in job by name: ``python -m semgraph JOB DATA_DIR... [--out OUT_DIR]``."""

import argparse
import importlib
import inspect
import json
import pkgutil
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from semgraph import plans
from semgraph.session import build_session
from semgraph.sources.versions import publish

Jobs = dict[str, Callable[..., DataFrame]]


def jobs() -> Jobs:
    """Return the jobs from all modules under ``semgraph.plans``."""
    module_names = (
        module.name
        for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    )
    return discover_jobs(*map(importlib.import_module, module_names))


def discover_jobs(*modules: ModuleType) -> Jobs:
    """Find functions whose required parameters are exactly ``spark`` and ``data_dir``."""

    def get_required_params(function: Callable) -> list[str]:
        parameters = inspect.signature(function).parameters.values()
        return [
            parameter.name
            for parameter in parameters
            if parameter.default is parameter.empty
        ]

    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if get_required_params(function) == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None, available: Jobs | None = None) -> None:
    available = available or jobs()
    summaries = {
        name: inspect.getdoc(job).splitlines()[0] for name, job in available.items()
    }
    help_lines = (
        f"  {name:28}{summary}" for name, summary in sorted(summaries.items())
    )
    parser = argparse.ArgumentParser(
        prog="semgraph",
        description="Run a job over a folder of Parquet tables.",
        epilog="\n".join(["jobs:", *help_lines]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=available, metavar="JOB")
    parser.add_argument(
        "data_dir",
        metavar="DATA_DIR",
        nargs="+",
        help="plain folders or outputs of jobs; each table comes from the first that has it",
    )
    parser.add_argument(
        "--out", help="commit the job's tables and its 'result' to this folder"
    )
    parser.add_argument(
        "--options", type=json.loads, default={}, help="job arguments, as JSON"
    )
    parser.add_argument(
        "--master", help="Spark master; by default, that of spark-submit"
    )
    args = parser.parse_args(argv)

    job, options = available[args.job], args.options
    allowed_options = list(inspect.signature(job).parameters)[2:]
    if not isinstance(options, dict) or options.keys() - allowed_options:
        parser.error(
            f"--options must be a JSON object with keys among {allowed_options}"
        )
    if "out_dir" in allowed_options:
        options = {"out_dir": args.out, **options}
    spark = build_session(args.master)
    result = job(spark, args.data_dir, **options)
    if args.out:
        publish(spark, args.out, result=result)
    else:
        result.show()
