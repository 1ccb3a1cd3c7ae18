"""Run artifacts for monitoring and troubleshooting: reports, logs and control events."""

from __future__ import annotations

import logging
import traceback
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from tallyvolt import runs
from tallyvolt.storage.control_log import RunControl
from tallyvolt.storage.files import FileSystemClient
from tallyvolt.storage.workspace import generate_unique_name, materialize_to_parquet

log = logging.getLogger(__name__)

QUARANTINE = "set_aside"
CORRUPT_ARCHIVES = "damaged_archives"


class RunFolder:
    """A unique output folder under ``reports`` for a single job run."""

    def __init__(
        self, spark: SparkSession, reports: str, job: str, mode: str | None = None
    ):
        self.spark = spark
        self.job = job
        mode_prefix = f"{mode}-" if mode in runs.MODES else ""
        self.path = f"{reports}/{job}/{datetime.now():%Y%m%dT%H%M%S}-{mode_prefix}{generate_unique_name()[:8]}"

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        """Write a report to Parquet under the given name and return the materialized DataFrame."""
        return materialize_to_parquet(df, f"{self.path}/{name}")

    def warn_of(self, name: str, df: DataFrame) -> int:
        """Write rows that need attention, log a warning if there are any, and return the count."""
        observation = Observation()
        self.keep(name, df.observe(observation, count("*").alias("rows")))
        row_count = observation.get["rows"]
        if row_count:
            log.warning("%s: %d rows in %s/%s", self.job, row_count, self.path, name)
        return row_count

    @contextmanager
    def failures_recorded(
        self, control: RunControl, routine: int, mode: str
    ) -> Iterator[None]:
        """If the block raises, write an error log and a control event, then re-raise.

        The writes are attempted independently, and a failure in either cannot mask the error.
        """
        try:
            yield
        except Exception as error:
            with _log_and_suppress_errors("write the error log"):
                path = f"{self.path}/{self.job}.log"
                FileSystemClient(self.spark, path).write_text(
                    path, "".join(traceback.format_exception(error))
                )
            with _log_and_suppress_errors("record the failure in run control"):
                control.record_failure(
                    routine, mode, f"{self.job}.py", str(error) or repr(error)
                )
            raise


@contextmanager
def _log_and_suppress_errors(step: str) -> Iterator[None]:
    try:
        yield
    except Exception:
        log.exception("could not %s", step)
