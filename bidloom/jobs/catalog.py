"""Registry of all jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from bidloom.jobs import (
    auction_reports,
    auctions,
    inventory,
    models,
    replays,
    reports,
    requests,
    state,
    streams,
    telemetry,
    topics,
)

MODULES = (
    inventory,
    requests,
    auctions,
    auction_reports,
    replays,
    state,
    topics,
    streams,
    telemetry,
    reports,
    models,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
