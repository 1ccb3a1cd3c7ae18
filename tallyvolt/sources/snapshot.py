"""A snapshot of the whole pipeline: one Parquet table per stage, all in a single folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyvolt import layout
from tallyvolt.operators.frames import spread
from tallyvolt.storage.files import escape_glob


@dataclass(frozen=True)
class Snapshot:
    """Reads the ``<folder>/<name>.parquet`` tables, each a single file or a folder of files."""

    spark: SparkSession
    folder: str

    def source_docs(self) -> DataFrame:
        """Read the source table: key, receipt time, issuer, status and XML of every document."""
        return self._read("source_docs", layout.SOURCE_SCHEMA)

    def source_for_parsing(self) -> DataFrame:
        """Return ``source_docs`` with enough partitions to parse XML on every core."""
        return spread(self.source_docs())

    def landing_files(self) -> DataFrame:
        """Read the path, mode, modification time and content of every landing file."""
        return self._read("landing_files", layout.LANDING_SCHEMA)

    def parsed_docs(self) -> DataFrame:
        """Read the staged documents for all modes, merging file schemas because fields vary."""
        return self.spark.read.option("mergeSchema", "true").parquet(
            self._path("parsed_docs")
        )

    def receipts(self) -> DataFrame:
        """Read the staged receipts for all modes."""
        return self._read("receipts", layout.RECEIPTS_SCHEMA)

    def tax_totals(self) -> DataFrame:
        """Read the target table as populated by previous loads."""
        return self._read("tax_totals", layout.TOTALS_SCHEMA)

    def removal_ids(self) -> DataFrame:
        """Read the removal lists for all modes."""
        return self._read("removal_ids", layout.REMOVAL_SCHEMA)

    def run_control(self) -> DataFrame:
        """Read the control log of run events."""
        return self._read("run_control", layout.CONTROL_SCHEMA)

    def job_errors(self) -> DataFrame:
        """Read raw errors not yet recorded in the control log."""
        return self._read("job_errors", layout.JOB_ERRORS_SCHEMA)

    def field_map(self) -> DataFrame:
        """Read the named mappings from document paths to columns."""
        return self._read("field_map", layout.FIELD_MAP_SCHEMA)

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(name))

    def _path(self, name: str) -> str:
        return escape_glob(f"{self.folder}/{name}.parquet")
