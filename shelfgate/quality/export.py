"""CSV export of tables for downstream systems, in a format that round-trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfgate.schema import CUSTOMERS, Table
from shelfgate.sources.csv_files import publish_csv
from shelfgate.sources.retail import RetailData, Source
from shelfgate.workspace import resolve_output_folder


def export_table(data: RetailData, table: Table, folder: str) -> DataFrame:
    """Overwrite a table's CSV export in `folder` and read it back with the standard loader."""
    publish_csv(data.raw(table), f"{folder}/{table.file_name}")
    return RetailData(data.spark, folder).raw(table)


def customers_csv_round_trip(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Export all customers as CSV and return the rows read back from the files.

    All values are preserved, except text the CSV reader treats as null, such as `N/A` or an empty
    string.
    """
    return export_table(
        RetailData(spark, source), CUSTOMERS, resolve_output_folder(spark, output_dir)
    )
