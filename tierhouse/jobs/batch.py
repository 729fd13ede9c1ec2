"""Batch orchestration: run a DAG of jobs period by period and persist its state in the warehouse.

Each run processes whatever is currently due, then returns. Scheduling is left to an external tool such as cron.
"""

from __future__ import annotations

import logging
import math
import threading
import time
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from enum import IntEnum
from functools import partial
from graphlib import TopologicalSorter
from itertools import takewhile
from typing import Any, Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.periods import Grain
from tierhouse.session import run_concurrently
from tierhouse.sources.feeds import MissingDeliveryError
from tierhouse.sources.files import CommitLog
from tierhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class Status(IntEnum):
    """The status of a job for a period, or the result of a run. The integer codes are persisted."""

    DONE = 0
    FAILED = 1
    FILE_MISSING = 2
    WAITING = 3
    OUT_OF_TIME = 4
    RUNNING = 9


# Statuses that block a period from completing, most severe first.
_BLOCKING_STATUSES = (Status.FAILED, Status.FILE_MISSING, Status.WAITING)


class UpstreamNotReady(Exception):
    """Raised when an upstream batch has not yet completed the required period."""


class Job(Protocol):
    """The interface a job must implement to run in a batch.

    A job whose data has its own periods also implements `reached(warehouse)`, returning the latest one loaded.
    """

    def run(self, warehouse: Warehouse, period: str) -> DataFrame:
        """Process the period and return a DataFrame whose row count is recorded in the batch state."""


@dataclass(frozen=True)
class Step:
    """A job with its dependencies and scheduling options. Among ready jobs, the lowest `priority` value starts first.

    `after` lists hard dependencies, which must succeed first. `uses` lists soft dependencies, which run first but do
    not block the job if their data has not arrived. In that case the period stays open, and once they succeed, the
    job and its downstream jobs are rerun.
    """

    job: Job
    after: Sequence[str] = ()
    uses: Sequence[str] = ()
    retries: int = 0
    priority: int = 0

    @property
    def prerequisites(self) -> list[str]:
        """The names of this job's hard and soft dependencies."""
        return [*self.after, *self.uses]


@dataclass(frozen=True)
class Batch:
    """A DAG of named jobs and its period schedule. A run starts no new period after `max_minutes` have elapsed."""

    name: str
    grain: Grain
    first_period: str
    steps: Mapping[str, Step]
    parallel_jobs: int = 1
    retry_wait_seconds: float = 0
    max_minutes: float = math.inf

    def __post_init__(self) -> None:
        self.grain.start(self.first_period)
        job_names = TopologicalSorter(
            {name: step.prerequisites for name, step in self.steps.items()}
        ).static_order()
        if unknown_jobs := set(job_names) - set(self.steps):
            raise ValueError(f"batch {self.name} has no jobs {sorted(unknown_jobs)}")


class BatchState:
    """The persisted state of a batch: its current `period` and the full status history of its jobs."""

    _SCHEMA = "number long, run_period string, job_name string, status int, attempt int, row_count long"

    def __init__(self, warehouse: Warehouse, batch_name: str):
        self._journal = CommitLog(
            warehouse.spark, warehouse.path(f"batches.{batch_name}")
        )
        self._lock = threading.Lock()
        self._number = self._journal.last_number()
        self.period: str | None = (
            self._journal.read(self._number)["run_period"] if self._number else None
        )

    def open(self, period: str) -> None:
        """Set the current period and reset all jobs to pending."""
        self.period = period
        self.record(None)

    def record(
        self,
        job: str | None,
        status: Status | None = None,
        attempt: int = 0,
        **metadata: Any,
    ) -> None:
        """Commit a job's status for the current period. Raises FileExistsError if a concurrent run committed first."""
        with self._lock:
            entry = {
                "run_period": self.period,
                "job_name": job,
                "status": status,
                "attempt": attempt,
            }
            self._journal.add(
                self._number + 1, {"number": self._number + 1, **entry, **metadata}
            )
            self._number += 1

    def finished_jobs(self) -> dict[str, int]:
        """Map each job completed since the current period was opened to the commit number of its latest success."""
        finished = {}
        for entry in takewhile(lambda entry: entry["job_name"], self._newest_first()):
            if entry["status"] == Status.DONE:
                finished.setdefault(entry["job_name"], entry["number"])
        return finished

    def reached_by(self, job: str) -> str:
        """Return the data period of the job's latest successful run, or an empty string if there is none."""
        done = (
            entry
            for entry in self._newest_first()
            if (entry["job_name"], entry["status"]) == (job, Status.DONE)
        )
        return next((entry.get("reached", entry["run_period"]) for entry in done), "")

    def _newest_first(self) -> Iterator[dict[str, Any]]:
        return map(self._journal.read, range(self._number, 0, -1))

    def statuses(self) -> DataFrame:
        """Return the latest status, attempt and row count per job and attempted period. A null status means not run."""
        folder = self._journal.folder
        return (
            folder.spark.read.schema(self._SCHEMA)
            .json(folder.path)
            .filter(F.col("job_name").isNotNull())
            .groupBy("run_period", "job_name")
            .agg(
                *(
                    F.max_by(name, "number").alias(name)
                    for name in ("status", "attempt", "row_count")
                )
            )
        )


@dataclass(frozen=True)
class WaitFor:
    """A sensor that checks the persisted state of an upstream `batch` of any grain.

    By default, the upstream batch must have advanced past the end of the period. If `jobs` is set, each listed job
    only needs to have completed a period that falls within, contains or follows this one.
    """

    batch: str
    jobs: Sequence[str] = ()

    def run(self, warehouse: Warehouse, period: str) -> DataFrame:
        """Return an empty DataFrame if the dependency is met, otherwise raise UpstreamNotReady."""
        state = BatchState(warehouse, self.batch)
        if self.jobs:
            ready = all(
                reached and reached >= period[: len(reached)]
                for reached in map(state.reached_by, self.jobs)
            )
        else:
            upstream_period = state.period or ""
            ready = upstream_period[: len(period)] > period[: len(upstream_period)]
        if not ready:
            raise UpstreamNotReady(f"batch {self.batch} has not finished {period}")
        return warehouse.spark.range(0)


def advance_batch(
    batch: Batch,
    warehouse: Warehouse,
    first: str | None = None,
    last: str | None = None,
) -> Status:
    """Resume a batch and run each due period in order. Returns DONE, or the status that blocked the run.

    Jobs completed by an earlier run are skipped, and interrupted jobs are rerun. `first` resets the batch to that
    period to reprocess it. The run stops after `last` or, by default, before the period still in progress.
    A second-grain batch runs one period per call and takes its next period from the wall clock.
    """
    grain = batch.grain
    if not all(grain.accepts(period) for period in (first, last) if period):
        raise ValueError(
            f"the periods of batch {batch.name} are written like {batch.first_period}"
        )
    state = BatchState(warehouse, batch.name)
    start_period = first or state.period or batch.first_period
    if start_period != state.period:
        state.open(start_period)

    def is_due(period: str) -> bool:
        return (
            period <= last
            if last
            else grain is Grain.SECOND or period < grain.label(datetime.now())
        )

    deadline = time.monotonic() + batch.max_minutes * 60
    while is_due(state.period):
        if time.monotonic() >= deadline:
            log.warning(
                "batch %s has used up its time with %s still due",
                batch.name,
                state.period,
            )
            return Status.OUT_OF_TIME
        if blocking_status := _most_severe_status(
            _run_period(batch, warehouse, state).values()
        ):
            return blocking_status
        if grain is Grain.SECOND:
            state.open(max(grain.label(datetime.now()), grain.after(state.period)))
            break
        state.open(grain.after(state.period))
    return Status.DONE


def _most_severe_status(statuses: Iterable[Status]) -> Status | None:
    return min(
        set(statuses) & set(_BLOCKING_STATUSES),
        key=_BLOCKING_STATUSES.index,
        default=None,
    )


def _run_period(
    batch: Batch, warehouse: Warehouse, state: BatchState
) -> dict[str, Status]:
    """Run unfinished or stale jobs in dependency order. A blocked job inherits the status of its blocker."""
    statuses: dict[str, Status] = {}
    jobs_by_priority = sorted(batch.steps, key=lambda name: batch.steps[name].priority)

    def is_ready(name: str) -> bool:
        return name not in statuses and all(
            dep in statuses for dep in batch.steps[name].prerequisites
        )

    while ready_jobs := list(filter(is_ready, jobs_by_priority)):
        finished, jobs_to_run = state.finished_jobs(), []
        for name in ready_jobs:
            step = batch.steps[name]
            failed_soft_deps = [
                dep for dep in step.uses if statuses[dep] is Status.FAILED
            ]
            if blocking_status := _most_severe_status(
                statuses[dep] for dep in (*step.after, *failed_soft_deps)
            ):
                statuses[name] = blocking_status
                state.record(name)
            elif finished.get(name, 0) > max(
                (finished.get(dep, 0) for dep in step.prerequisites), default=0
            ):
                statuses[name] = Status.DONE
            else:
                jobs_to_run.append(name)
        tasks = [
            partial(_run_job, batch, name, warehouse, state) for name in jobs_to_run
        ]
        statuses.update(
            zip(
                jobs_to_run,
                run_concurrently(warehouse.spark, tasks, batch.parallel_jobs),
            )
        )
    return statuses


def _run_job(
    batch: Batch, name: str, warehouse: Warehouse, state: BatchState
) -> Status:
    """Run a job until it succeeds or exhausts its retries."""
    step = batch.steps[name]
    for attempt in range(1, step.retries + 2):
        if attempt > 1:
            time.sleep(batch.retry_wait_seconds)
        state.record(name, Status.RUNNING, attempt)
        try:
            metadata = {"row_count": step.job.run(warehouse, state.period).count()}
        except (MissingDeliveryError, UpstreamNotReady) as exc:
            log.warning("%s, attempt %d for %s: %s", name, attempt, state.period, exc)
            status = (
                Status.WAITING
                if isinstance(exc, UpstreamNotReady)
                else Status.FILE_MISSING
            )
        except Exception:
            log.exception("%s, attempt %d for %s, failed", name, attempt, state.period)
            status = Status.FAILED
        else:
            if hasattr(step.job, "reached"):
                metadata["reached"] = step.job.reached(warehouse)
            state.record(name, Status.DONE, attempt, **metadata)
            return Status.DONE
        state.record(name, status, attempt)
    return status
