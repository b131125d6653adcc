"""Command-line interface: ``python -m ratewright JOB --source FOLDER ...``.

Each job's options are derived from its function signature.
"""

import argparse
import inspect
import logging
import sys
import typing
from collections.abc import Callable, Mapping, Sequence
from itertools import chain

from ratewright.errors import PricingError
from ratewright.jobs import JOB_GROUPS
from ratewright.session import build_session

OPTION_HELP = {
    "source": "folder with the input tables, or a warehouse that files were loaded into",
    "warehouse": "folder for tables, models and reports; without it nothing is kept",
    "models": "warehouse or folder with the saved models; by default the source",
    "combination": "frequency and severity method, such as 'GLM x GBM'; by default the one that quotes use",
    "unreliable_up_to": "highest policy id whose claims are recounted; by default 24500, or that of a loaded warehouse",
    "policy_files": "policy CSV file, folder or glob",
    "claim_files": "claim CSV file, folder or glob",
    "strict": "exit with an error if a data test fails",
    "tuned": "use the settings that boost_parameter_search left in the warehouse",
    "files_per_batch": "most input files per micro-batch",
    "follow": "keep running and wait for new files",
    "mode": "'strict' to refuse claims of unknown policies, 'quarantine' to set them aside",
    "thresholds": "values of unreliable-up-to to compare",
    "low_share": "share of the portfolio in the tier LOW",
    "high_share": "share of the portfolio below the tier HIGH",
    "low_limit": "premium at which LOW ends, instead of a share",
    "high_limit": "premium at which HIGH begins, instead of a share",
    "patience": "trees without a lower loss after which the search ends",
    "size": "policies per model",
    "n": "policies per region",
    "n_resamples": "number of resamples",
    "n_policies": "number of policies, and of requests",
    "seed": "seed of the random draws",
    "target": "new folder to write the tables to",
    "name": "name of the table",
    "quarantine": "show the rejected rows instead",
}


def main(
    argv: Sequence[str] | None = None,
    topics: Mapping[str, Sequence[Callable]] = JOB_GROUPS,
    option_help: Mapping[str, str] = OPTION_HELP,
) -> int:
    """Run the selected job, show or save its result, and return the exit code."""
    options = vars(_build_parser(topics, option_help).parse_args(argv))
    job, master, output_path, n_rows = (
        options.pop(name) for name in ("job", "master", "output", "show")
    )
    logging.basicConfig(format="%(message)s")
    logging.getLogger("ratewright").setLevel(logging.INFO)
    try:
        result_df = job(build_session(master), **options)
    except PricingError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(n_rows, truncate=40)
    return 0


def _build_parser(
    topics: Mapping[str, Sequence[Callable]], option_help: Mapping[str, str]
) -> argparse.ArgumentParser:
    overview = "\n\n".join(
        f"{topic}:\n"
        + "\n".join(
            f"  {job.__name__:28}{inspect.getdoc(job).splitlines()[0]}" for job in jobs
        )
        for topic, jobs in topics.items()
    )
    parser = argparse.ArgumentParser(
        "ratewright", epilog=overview, formatter_class=argparse.RawTextHelpFormatter
    )
    subparsers = parser.add_subparsers(
        required=True, metavar="JOB", help="one of the jobs below"
    )
    for job in chain(*topics.values()):
        subparser = subparsers.add_parser(
            job.__name__, description=inspect.getdoc(job).replace("``", "")
        )
        subparser.set_defaults(job=job)
        _add_job_arguments(subparser, job, option_help)
        subparser.add_argument(
            "--master", help="Spark master; by default that of spark-submit"
        )
        subparser.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing it",
        )
        subparser.add_argument(
            "--show", type=int, default=30, help="rows to show (default: 30)"
        )
    return parser


def _add_job_arguments(
    parser: argparse.ArgumentParser, job: Callable, option_help: Mapping[str, str]
) -> None:
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        option = "--" + parameter.name.replace("_", "-")
        description = option_help[parameter.name]
        value_type, *_ = typing.get_args(parameter.annotation) or (
            parameter.annotation,
        )
        if parameter.default is parameter.empty:
            parser.add_argument(
                option, type=value_type, required=True, help=description.split(";")[0]
            )
        elif value_type is bool:
            # Schedulers only check the exit code, so data test failures fail the command by default.
            default = parameter.default or parameter.name == "strict"
            parser.add_argument(
                option,
                action=argparse.BooleanOptionalAction,
                default=default,
                help=description,
            )
        else:
            help_suffix = (
                "" if parameter.default is None else f" (default: {parameter.default})"
            )
            nargs = "+" if isinstance(parameter.default, tuple) else None
            parser.add_argument(
                option,
                type=value_type,
                nargs=nargs,
                default=parameter.default,
                help=description + help_suffix,
            )
