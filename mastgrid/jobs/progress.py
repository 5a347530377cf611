"""Checkpoint the completed steps of a long-running job so that an interrupted run can resume."""

import logging
from collections.abc import Callable

from pyspark.sql import SparkSession

from mastgrid.sources import files

log = logging.getLogger(__name__)

_STARTED_MARKER = "started"
_FINISHED_MARKER = "finished"


class RunCheckpoint:
    """The state of one run, stored as marker files in ``<checkpoint_dir>/<run number>``.

    The latest run is resumed if it did not finish and has the same ``fingerprint``, a string that should identify
    the inputs and settings. Otherwise a new run starts and every step is rerun.
    """

    def __init__(self, spark: SparkSession, checkpoint_dir: str, fingerprint: str):
        self._spark = spark
        last_run_id = max(map(int, files.list_names(spark, checkpoint_dir)), default=0)
        self._run = f"{checkpoint_dir}/{last_run_id}"
        self._done = set(files.list_names(spark, self._run))
        is_incomplete = (
            _STARTED_MARKER in self._done and _FINISHED_MARKER not in self._done
        )
        if (
            not is_incomplete
            or files.read_text(spark, f"{self._run}/{_STARTED_MARKER}") != fingerprint
        ):
            self._run = f"{checkpoint_dir}/{last_run_id + 1}"
            self._done = set()
            files.write_text_atomic(spark, self._run, _STARTED_MARKER, fingerprint)

    def step(self, name: str, task: Callable[[], object]) -> None:
        """Run ``task`` unless the step completed before this run was resumed. It must overwrite any partial output."""
        if name in self._done:
            log.info("Keeping %s from before the stop", name)
        else:
            task()
            files.write_text_atomic(self._spark, self._run, name, "")

    def finish(self) -> None:
        """Mark the run as finished, so that the next one starts from scratch."""
        files.write_text_atomic(self._spark, self._run, _FINISHED_MARKER, "")
