"""The command line: ``python -m bidloom JOB --data-dir DIR [--output-dir DIR]``."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
from collections.abc import Callable, Mapping, Sequence

from bidloom.jobs.catalog import JOBS
from bidloom.policy import StatePolicy
from bidloom.session import build_session
from bidloom.sources.outputs import publish


def _get_job_options(job: Callable) -> dict[str, int | bool | None]:
    """Return job-specific options and their defaults. Each policy field is an option; ``stages`` is Python-only."""
    options = {}
    for name, parameter in inspect.signature(job).parameters.items():
        if isinstance(parameter.default, StatePolicy):
            options.update(dataclasses.asdict(parameter.default))
        elif name not in ("spark", "data_dir", "output_dir", "stages"):
            options[name] = parameter.default
    return options


def _build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="bidloom", description="Run one job over a folder of input tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        summary = inspect.getdoc(job).splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(
            name, help=summary, description=inspect.getdoc(job)
        )
        command.add_argument(
            "--data-dir", required=True, help="the folder with the NAME.parquet tables"
        )
        command.add_argument(
            "--output-dir",
            help="where to write; without it, the first rows of the result are shown",
        )
        command.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        for option, default in _get_job_options(job).items():
            kwargs = {
                bool: {"action": "store_true"},
                int: {"type": int, "metavar": "N"},
            }.get(type(default), {})
            command.add_argument(
                f"--{option.replace('_', '-')}",
                default=default,
                help=f"default: {default}",
                **kwargs,
            )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    args = vars(_build_parser(jobs).parse_args(argv))
    job = jobs[args["job"]]
    output_dir = args["output_dir"]
    job_params = inspect.signature(job).parameters
    if "policy" in job_params:
        args["policy"] = StatePolicy(
            *(args[field.name] for field in dataclasses.fields(StatePolicy))
        )
    result = job(
        build_session(args["master"]),
        **{name: args[name] for name in job_params if name in args},
    )
    if output_dir:
        publish(result, f"{output_dir}/result")
    else:
        result.show()
