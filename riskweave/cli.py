"""Run a job from the command line."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from riskweave.plans import (
    chain,
    evaluation,
    evidence,
    features,
    ingest,
    labels,
    profiles,
    scoring,
    training,
)
from riskweave.session import create_session
from riskweave.sources.releases import publish
from riskweave.streaming import outcomes, requests, transactions

Job = Callable[..., DataFrame]

_PLAN_MODULES = (
    ingest,
    profiles,
    features,
    labels,
    evidence,
    training,
    evaluation,
    scoring,
    chain,
)
_JOB_MODULES = (*_PLAN_MODULES, transactions, requests, outcomes)
_OPTIONS = {
    "model": {"help": "where the saved model lies"},
    "segments": {
        "type": int,
        "help": "how many segments to cluster the customers into",
    },
    "seed": {"type": int, "help": "the seed of the clustering"},
    "bins": {"type": int, "help": "how many quantile bins to cut each feature into"},
    "for_requests": {
        "action": "store_true",
        "help": "use only the features that a request holds",
    },
    "runs": {"type": int, "help": "in how many commits to apply the new deliveries"},
    "every": {
        "help": "keep running, and look for new input at this interval, such as '1 minute'"
    },
}


def discover_jobs(modules: Sequence[ModuleType] = _JOB_MODULES) -> dict[str, Job]:
    """Return jobs by name: public functions whose first parameters are ``spark`` and ``source``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> None:
    """Run the job named in ``argv`` and print the first rows of its result."""
    jobs = discover_jobs(modules)
    parsed_args = vars(_build_parser(jobs).parse_args(argv))
    options = {name: value for name, value in parsed_args.items() if value is not None}
    job = jobs[options.pop("job")]
    rows_to_show = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("riskweave").setLevel(logging.INFO)
    spark = spark or create_session()

    if "output" in options and "output" not in inspect.signature(job).parameters:
        with publish(spark, options.pop("output")) as release:
            result = release.write("result", job(spark, **options))
    else:
        result = job(spark, **options)
    result.show(rows_to_show)


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="riskweave", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        command.add_argument(
            "source", help="the folder of input tables, or one table's path"
        )
        command.add_argument(
            "--output", help="where to publish; by default in scratch space"
        )
        for option in inspect.signature(job).parameters:
            if option in _OPTIONS:
                command.add_argument(
                    f"--{option.replace('_', '-')}", **_OPTIONS[option]
                )
        command.add_argument(
            "--show", type=int, default=20, help="how many rows to print"
        )
    return parser
