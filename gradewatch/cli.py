"""Run a job: gradewatch JOB --data DIR --output DIR [--config FILE].

The exit code is 0 on success and 1 on an error. It is also 1 when a validation job finds invalid
input or a promotion job promotes no model, so that a scheduler can skip downstream tasks.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from gradewatch.jobs import JOBS
from gradewatch.session import build_session
from gradewatch.settings import load_settings
from gradewatch.sources.store import Outputs

logger = logging.getLogger("gradewatch")


def _all_valid(reports: DataFrame) -> bool:
    return reports.filter("NOT valid").isEmpty()


def _any_promoted(decisions: DataFrame) -> bool:
    return not decisions.filter("outcome = 'PROMOTED'").isEmpty()


# Success checks for jobs whose result determines the exit code.
_SUCCESS_CHECKS: dict[str, Callable[[DataFrame], bool]] = {
    "validate_csv_files": _all_valid,
    "validate_dataset_files": _all_valid,
    "validate_quality_records": _all_valid,
    "promote_champion": _any_promoted,
    "promote_latest_experiment": _any_promoted,
    "promote_reviewed_champion": _any_promoted,
}


def _add_job_subcommand(subparsers, name: str, job: Callable) -> None:
    """Register a job as a subcommand, deriving its options from the job's signature."""
    description = inspect.getdoc(job)
    summary = description.splitlines()[0].replace("%", "%%")
    subparser = subparsers.add_parser(name, help=summary, description=description)
    parameters = inspect.signature(job).parameters
    if "paths" in parameters:
        subparser.add_argument(
            "paths", nargs="+", metavar="PATH", help="files or folders to read"
        )
    if "data_dir" in parameters:
        subparser.add_argument(
            "--data", dest="data_dir", required=True, help="folder of input tables"
        )
    subparser.add_argument(
        "--output",
        dest="output_dir",
        required="output_dir" in parameters,
        help="folder for what the job saves",
    )
    if "settings" in parameters:
        subparser.add_argument(
            "--config", help="TOML file with settings that replace the defaults"
        )
    for param in parameters.values():
        if param.kind is param.KEYWORD_ONLY:
            kwargs_by_type = {
                bool: {"action": "store_true"},
                Sequence[str]: {"nargs": "+"},
            }
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}",
                default=param.default,
                required=param.default is param.empty,
                **kwargs_by_type.get(param.annotation, {"type": param.annotation}),
            )
    subparser.add_argument(
        "--rows", type=int, default=20, help="result rows to print (default 20)"
    )


def _run_job(args: dict) -> bool:
    name = args["job"]
    parameters = inspect.signature(JOBS[name]).parameters
    if args.get("config"):
        args["settings"] = load_settings(args["config"])
    spark = SparkSession.getActiveSession() or build_session()
    result = JOBS[name](spark, **{key: args[key] for key in parameters if key in args})
    if args["output_dir"] and "output_dir" not in parameters:
        result = Outputs(spark, args["output_dir"]).table(name).replace(result).read()
    result.show(args["rows"], truncate=False)
    return name not in _SUCCESS_CHECKS or _SUCCESS_CHECKS[name](result)


def main(argv: Sequence[str] | None = None) -> int:
    """Parse command-line arguments, run the selected job and return the exit code."""
    parser = argparse.ArgumentParser(prog="gradewatch", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        _add_job_subcommand(subparsers, name, job)
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        return 0 if _run_job(vars(args)) else 1
    except Exception:
        logger.exception("%s failed", args.job)
        return 1
