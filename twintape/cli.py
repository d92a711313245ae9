"""Command-line interface. Each query or job is a subcommand whose keyword-only parameters become options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, is_dataclass, replace
from datetime import date

from pyspark.sql import DataFrame

from twintape import plans, streaming
from twintape.session import build_session
from twintape.storage.editions import VersionedOutput

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    name: getattr(package, name)
    for package in (plans, streaming)
    for name in package.__all__
}

_OPTION_HELP = {
    "block_size": "pairs in each of the two blocks that a task correlates",
    "buckets": "partitions of a new table that is stored by pair",
    "clean_up": "after each batch, remove the editions that this run has superseded",
    "count": "how many pairs, neighbours or clusters",
    "cutoff": "first day to predict; earlier days are for training",
    "files_per_batch": "most files of each table in one micro-batch",
    "first_wave": "pages of each history to request at first",
    "interval_seconds": "length of the intervals whose returns are compared",
    "lags": "intervals by which to shift the target, either way",
    "largest_wave": "most pages of each history to request at once",
    "max_age_ms": "age of the oldest anchor trade that still matches",
    "max_deviation": "deviation from the median price beyond which a trade is listed",
    "max_distance": "distance from normal candles beyond which one is an anomaly",
    "max_passes": "most repair passes for one pair",
    "min_common_days": "days with returns that two pairs must share",
    "min_correlation": "correlation that links two pairs",
    "min_history": "shared days that a pair must exceed to be repaired",
    "min_matches": "matched returns that a correlation needs",
    "min_trades": "trades that a bar needs for its median to count",
    "pause_minutes": "longest pause within a burst",
    "places": "pairs to list for each month",
    "poll_seconds": "keep running and look for files this often; 0 catches up and stops",
    "recall": "share of the strong correlations that hashing should find",
    "seed": "seed of all random choices",
    "session_hour": "UTC hour at which a trading day starts",
    "stop_at_short_page": "end a history at its first page that isn't full",
    "strict": "fail at a malformed page instead of skipping it",
    "strong": "correlation from which the recall applies",
    "threshold": "absolute z-score beyond which a deviation is flagged",
    "thresholds": "z-scores to try",
    "tile_size": "pairs on each side of one matrix of correlations",
    "trim": "days to drop from the start of each repaired pair",
    "unsettled_days": "days to drop from the end of each history",
}


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Job] = JOBS,
    option_help: Mapping[str, str] = _OPTION_HELP,
) -> None:
    """Run a job and publish its result as Parquet under `results` in the output directory."""
    args = _build_parser(jobs, option_help).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("twintape").setLevel(logging.INFO)
    job = jobs[args.job]
    spark = build_session(args.master)
    result_df = job(spark, args.input, **_build_job_kwargs(job, args))
    output = VersionedOutput(spark, f"{args.output}/results/{args.job}")
    with output.publish() as staging:
        result_df.write.mode("append").parquet(staging.path)
    print(output.current())


def _build_parser(
    jobs: Mapping[str, Job], option_help: Mapping[str, str]
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="twintape", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "--input", required=True, help="folder with the input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="folder for all that the job writes"
        )
        subparser.add_argument(
            "--master", help="Spark master URL, unless spark-submit sets it"
        )
        for param_name, default in _get_defaults(job).items():
            for option_name, value in (
                asdict(default) if is_dataclass(default) else {param_name: default}
            ).items():
                _add_option(subparser, option_name, value, option_help[option_name])
    return parser


def _add_option(
    parser: argparse.ArgumentParser, name: str, default: object, description: str
) -> None:
    if isinstance(default, bool):
        argument_kwargs = {"action": argparse.BooleanOptionalAction}
    elif isinstance(default, tuple):
        argument_kwargs = {"type": type(default[0]), "nargs": "+"}
    else:
        argument_kwargs = {
            "type": date.fromisoformat if isinstance(default, date) else type(default)
        }
    help_text = f"{description} (default: %(default)s)"
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        default=default,
        help=help_text,
        **argument_kwargs,
    )


def _get_defaults(job: Job) -> dict[str, object]:
    return job.__kwdefaults__ or {}


def _build_job_kwargs(job: Job, args: argparse.Namespace) -> dict[str, object]:
    """Build the job's keyword arguments, reconstructing settings dataclasses from their per-field options."""
    job_kwargs = (
        {"output_dir": args.output}
        if "output_dir" in inspect.signature(job).parameters
        else {}
    )
    for name, default in _get_defaults(job).items():
        if is_dataclass(default):
            job_kwargs[name] = replace(
                default, **{field: getattr(args, field) for field in asdict(default)}
            )
        else:
            job_kwargs[name] = getattr(args, name)
    return job_kwargs
