"""Registry of jobs that run on a data directory. Some also require a model keyword argument."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from wardlens.plans import (
    evaluation,
    layers,
    monitoring,
    notes,
    quality,
    reports,
    risk,
    streams,
)

Job = Callable[..., DataFrame]


def _discover_jobs(module: ModuleType) -> dict[str, Job]:
    def is_job(name: str, value: object) -> bool:
        if name.startswith("_") or not inspect.isfunction(value):
            return False
        parameters = inspect.signature(value).parameters.values()
        required = [
            p for p in parameters if p.default is p.empty and p.kind != p.KEYWORD_ONLY
        ]
        return [p.name for p in required] == ["spark", "data_dir"]

    return {name: value for name, value in vars(module).items() if is_job(name, value)}


def get_job_summary(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


JOBS: dict[str, Job] = {
    name: job
    for module in (
        layers,
        quality,
        reports,
        monitoring,
        streams,
        notes,
        risk,
        evaluation,
    )
    for name, job in _discover_jobs(module).items()
}
