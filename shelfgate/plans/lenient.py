"""A pipeline that always publishes, after cleaning values and quarantining invalid rows."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfgate.operators.frames import union_all
from shelfgate.quality.cleaners import CLEANERS
from shelfgate.quality.quarantine import write_accepted_and_quarantined
from shelfgate.reports.definitions import REPORTS, Report, aggregate_product_sales
from shelfgate.reports.publishing import write_report
from shelfgate.schema import CATEGORIES, ORDER_ITEMS, PRODUCTS, STOCKS, Table
from shelfgate.session import run_concurrently
from shelfgate.sources.retail import RetailData, Source
from shelfgate.workspace import materialize, resolve_output_folder

_REPORT_INPUTS = (CATEGORIES, PRODUCTS, ORDER_ITEMS, STOCKS)


def clean_and_publish_reports(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Clean the exports, quarantine the rows that are still invalid, and publish all four reports.

    Rows are validated after cleaning: a discount of 1.5 is clipped to 1, and categories whose names
    differ only in case or surrounding whitespace are merged. The quarantine holds the raw values in
    `as_exported`, and the text of CSV records with too many fields. Returns the union of all
    reports, identified by the `report` column.
    """
    data = RetailData(spark, source)
    folder = resolve_output_folder(spark, output_dir)

    def clean_and_quarantine(table: Table) -> tuple[Table, DataFrame]:
        accepted_df, _ = write_accepted_and_quarantined(
            data, table, f"{folder}/lenient", CLEANERS[table].clean
        )
        return table, accepted_df

    input_dfs = dict(
        run_concurrently(
            spark, (partial(clean_and_quarantine, table) for table in _REPORT_INPUTS)
        )
    )
    input_dfs[ORDER_ITEMS] = materialize(
        aggregate_product_sales(input_dfs[ORDER_ITEMS])
    )

    def publish(report: Report) -> DataFrame:
        report_df = write_report(
            report, [input_dfs[table] for table in report.inputs], folder
        )
        renamed_df = report_df.withColumnRenamed(report.keys[-1], "name")
        return renamed_df.withColumn("report", lit(report.name))

    combined_df = union_all(
        run_concurrently(spark, (partial(publish, report) for report in REPORTS))
    )
    keys = ["report", "product_id", "name"]
    return combined_df.select(
        *keys, *(name for name in combined_df.columns if name not in keys)
    )
