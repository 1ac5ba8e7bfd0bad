"""Shared entry point for running batch jobs and reporting their outcomes."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from wordkin.jobs import archive, kmeans, similarity

log = logging.getLogger(__name__)

ACTIONS = {
    "combine": similarity.combine,
    "deliver": archive.deliver,
    "sim": similarity.score,
    "resume": similarity.resume,
    "merge": similarity.merge,
    "kmeans": kmeans.cluster_table,
}


@dataclass(frozen=True)
class ActionReport:
    """The outcome of an action: a ``result`` on success or an ``error`` on failure."""

    action: str
    location: str | None
    result: Any = None
    error: Exception | None = None

    @property
    def succeeded(self) -> bool:
        return self.error is None

    def __str__(self) -> str:
        if not self.succeeded:
            return f"{self.action} failed to write {self.location}: {self.error}"
        if not isinstance(self.result, similarity.Results):
            return f"{self.action} wrote {self.location}"
        totals = f"{self.result.n_words} words and {self.result.n_pairs} pairs"
        return f"{self.action} wrote {self.location} from {self.result.n_units} units, {totals}"

    def or_raise(self) -> Any:
        """Return the job's result, or raise its error if it failed."""
        if self.error is not None:
            raise self.error
        return self.result


def run_action(spark: SparkSession, action: str, **arguments: Any) -> ActionReport:
    """Run one of :data:`ACTIONS`. A failing job is reported; an unknown action is an error."""
    if action not in ACTIONS:
        raise ValueError(f"unknown action {action!r}; choose from {', '.join(ACTIONS)}")
    location = arguments.get("output", arguments.get("target"))
    try:
        report = ActionReport(
            action, location, result=ACTIONS[action](spark, **arguments)
        )
    except Exception as error:
        report = ActionReport(action, location, error=error)
        log.error("%s", report, exc_info=log.isEnabledFor(logging.INFO))
    else:
        log.info("%s", report)
    return report
