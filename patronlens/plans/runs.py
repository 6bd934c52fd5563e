"""Run labels and result reporting shared by all batch jobs."""

import hashlib
import logging
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame

from patronlens.functions.times import to_naive_utc

logger = logging.getLogger("patronlens")


@dataclass(frozen=True)
class JobResult:
    """A job's main output and the stored DataFrames whose row counts it reports."""

    rows: DataFrame
    reported: dict[str, DataFrame]

    @cached_property
    def counts(self) -> dict[str, int]:
        """Row counts computed from stored output, so a resumed run reports totals for the entire run."""
        return {name: df.count() for name, df in self.reported.items()}


def run_label(job_name: str, as_of: datetime, *settings: object) -> str:
    """Build a run's batch label. Runs that differ in any of the ``settings`` get different labels."""
    label = f"{job_name}-{to_naive_utc(as_of).isoformat().replace('-', '').replace(':', '')}"
    return (
        f"{label}-{hashlib.sha256(repr(settings).encode()).hexdigest()[:12]}"
        if settings
        else label
    )


def finish_run(label: str, df: DataFrame, **reported: DataFrame) -> JobResult:
    """Build a run's result and log its row counts if INFO logging is enabled."""
    result = JobResult(df, reported)
    if logger.isEnabledFor(logging.INFO):
        logger.info("%s finished %s", label, result.counts or "")
    return result
