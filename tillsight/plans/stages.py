"""Pipeline stages that persist their results, with progress tracking to skip completed stages."""

from __future__ import annotations

import functools
import inspect
import json
import logging
import threading
import uuid
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tillsight.session import enable_skew_splitting, map_concurrently
from tillsight.sources import files
from tillsight.sources.scratch import make_unique_path
from tillsight.sources.store import Store

log = logging.getLogger(__name__)

PROGRESS_FOLDER = "_progress"


class Run(Store):
    """An output folder together with a record of the stages that finished in it.

    Stages count as finished only for the ``input_id`` under which they ran. By default that id is new,
    so everything is built again and replaces what the folder held.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        input_id: str | None = None,
    ) -> None:
        super().__init__(spark, folder or make_unique_path(spark, "run"))
        self._input_id = input_id or uuid.uuid4().hex
        self._locks: dict[str, threading.Lock] = {}
        records = self._read_progress() if input_id else {}
        self.attempt = 1 + max(
            (record["attempt"] for record in records.values()), default=0
        )
        self.finished_in = {
            name: record["attempt"]
            for name, record in records.items()
            if record["finished"]
        }

    @classmethod
    def resuming(cls, spark: SparkSession, folder: str | None, source: str) -> Run:
        """Create a run that reuses stages completed by earlier attempts, unless the source files have changed."""
        return cls(spark, folder, files.fingerprint(spark, source))

    def once(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Build a stage, or read the table of the same name if the stage has already completed."""
        with self._locks.setdefault(name, threading.Lock()):
            if name in self.finished_in:
                return self.read(name)
            log.info("Starting %s", name)
            self._record(name, finished=False)
            result = build()
            self._record(name, finished=True)
            self.finished_in[name] = self.attempt
            return result

    def has_begun(self, job: Callable[..., DataFrame]) -> bool:
        """Return whether a stage has started or already completed."""
        return job.__name__ in self._locks or self.has_finished(job)

    def has_finished(self, job: Callable[..., DataFrame]) -> bool:
        """Return whether a stage's output has been written and is up to date."""
        return job.__name__ in self.finished_in

    def all(self, source: str, *stages: Callable[..., DataFrame]) -> list[DataFrame]:
        """Run stages concurrently and return their results. Shared dependencies are built only once."""
        return map_concurrently(
            self.spark, lambda job: job(self.spark, source, self), stages
        )

    def _record(self, name: str, finished: bool) -> None:
        record = {
            "input_id": self._input_id,
            "attempt": self.attempt,
            "finished": finished,
        }
        files.write_text(
            self.spark, self.path(PROGRESS_FOLDER, name), json.dumps(record)
        )

    def _read_progress(self) -> dict[str, dict]:
        records = {}
        for entry in files.list_entries(self.spark, self.path(PROGRESS_FOLDER)):
            try:
                records[entry.name] = json.loads(
                    files.read_text(self.spark, entry.path)
                )
            except json.JSONDecodeError:
                log.warning(
                    "The progress record of %s is cut short; the stage will run again",
                    entry.name,
                )
        return {
            name: record
            for name, record in records.items()
            if record["input_id"] == self._input_id
        }


def stage(
    job: Callable[[SparkSession, str, Run], DataFrame],
) -> Callable[..., DataFrame]:
    """Wrap a job that writes a table of the same name, making it callable as ``job(spark, source, output)``.

    ``output`` is a folder and defaults to a new one under the session's checkpoint folder. A job passes its
    ``Run`` to its upstream jobs, so each of them is built only once.
    """

    @functools.wraps(job)
    def run_stage(
        spark: SparkSession, source: str, output: str | Run | None = None
    ) -> DataFrame:
        enable_skew_splitting(spark)
        run = output if isinstance(output, Run) else Run(spark, output)
        return run.once(job.__name__, lambda: job(spark, source, run))

    run_stage.__signature__ = inspect.signature(run_stage, follow_wrapped=False)
    return run_stage


def list_stages(module: ModuleType) -> list[Callable[..., DataFrame]]:
    """Return the stages defined in a module, in definition order."""
    return [
        job
        for job in vars(module).values()
        if hasattr(job, "__wrapped__") and job.__module__ == module.__name__
    ]
