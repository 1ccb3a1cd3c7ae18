"""Export the totals for reporting tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, arrays_zip, col, inline

from tallyvolt.functions.times import month_name, period_or_unknown
from tallyvolt.functions.values import amount_names
from tallyvolt.layout import AMOUNTS, KEY, RECEIVED_AT
from tallyvolt.operators.frames import repartition_for_write
from tallyvolt.storage.files import FileSystemClient, escape_glob
from tallyvolt.storage.workspace import generate_unique_name

MONTH_COLUMN = "receipt_month"


def build_monthly_ledger(totals_df: DataFrame) -> DataFrame:
    """Unpivot the totals to one row per non-null, non-zero amount, repartitioned by month.

    The shuffle runs before the unpivot, while each invoice is still a single row.
    """
    monthly_df = totals_df.select(
        period_or_unknown(month_name(col(RECEIVED_AT))).alias(MONTH_COLUMN),
        KEY,
        *AMOUNTS,
    )
    amounts = arrays_zip(
        amount_names().alias("column_name"), array(*AMOUNTS).alias("amount")
    )
    ledger_df = repartition_for_write(monthly_df, MONTH_COLUMN).select(
        MONTH_COLUMN, KEY, inline(amounts)
    )
    return ledger_df.filter(col("amount") != 0)


def export_monthly_ledger(totals_df: DataFrame, path: str) -> DataFrame:
    """Write the ledger to ``<path>/receipt_month=<month>`` and return it as read back from there.

    New partitions are written to a temporary directory and then renamed into place one by one;
    rerunning an interrupted export completes it. Existing partitions are not deleted but moved under
    ``<path>/_replaced``, which Parquet readers ignore. Run only one export per path at a time.
    """
    spark = totals_df.sparkSession
    ledger_df = build_monthly_ledger(totals_df)
    fs = FileSystemClient(spark, path)
    export_id = generate_unique_name()
    temp_dir = f"{path}/_draft-{export_id}"
    backup_dir = f"{path}/_replaced/{export_id}"
    try:
        ledger_df.write.partitionBy(MONTH_COLUMN).parquet(temp_dir)
        old_partitions, new_partitions = (
            set(_list_month_partitions(fs, folder)) for folder in (path, temp_dir)
        )
        if old_partitions:
            fs.make_folder(backup_dir)
        for partition in sorted(old_partitions | new_partitions):
            if partition in old_partitions:
                fs.move(f"{path}/{partition}", f"{backup_dir}/{partition}")
            if partition in new_partitions:
                fs.move(f"{temp_dir}/{partition}", f"{path}/{partition}")
    finally:
        fs.remove_own(temp_dir)
    return (
        spark.read.schema(ledger_df.schema)
        .parquet(escape_glob(path))
        .select(*ledger_df.columns)
    )


def list_month_partitions(spark: SparkSession, path: str) -> list[str]:
    """Return the partition directories of the ledger most recently exported to ``path``."""
    return [
        f"{path}/{name}"
        for name in _list_month_partitions(FileSystemClient(spark, path), path)
    ]


def _list_month_partitions(fs: FileSystemClient, folder: str) -> list[str]:
    return [name for name in fs.names(folder) if name.startswith(f"{MONTH_COLUMN}=")]
