"""Entry point for reading the retail tables as raw rows, accepted rows or streams."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    assert_true,
    col,
    concat,
    count,
    isnull,
    lit,
    struct,
    substring_index,
)

from shelfgate.functions.measures import sales_totals
from shelfgate.functions.names import deduplicate_names
from shelfgate.functions.values import read_id
from shelfgate.operators.acceptance import NUMBER_PARSERS, get_accepted_rows
from shelfgate.operators.joins import join_dimension
from shelfgate.schema import (
    AS_EXPORTED,
    BRANDS,
    CATEGORIES,
    MALFORMED,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    UNDECLARED,
    ColumnKind,
    MissingColumnsError,
    Table,
)
from shelfgate.session import run_concurrently
from shelfgate.sources.csv_files import read_csv
from shelfgate.storage import Location

# A folder containing `<table>.parquet` or `<table>.csv`, or a mapping from table name to such a
# folder or a DataFrame.
Source = str | Mapping[str, str | DataFrame]


class RetailData:
    """The tables of one source, conformed to their declared schemas.

    Tables listed in `reads` are opened concurrently and checked for their required columns before
    any processing starts. Other tables are opened lazily.
    """

    def __init__(
        self, spark: SparkSession, source: Source, reads: Iterable[Table] = ()
    ):
        self.spark = spark
        self._source = source
        self._opened: dict[Table, DataFrame] = {}
        self.require({table: table.required for table in reads})

    def require(self, needs: Mapping[Table, Iterable[str]]) -> None:
        """Raise `MissingColumnsError` if any columns in `needs` are missing, listing them all."""
        unopened_tables = [table for table in needs if table not in self._opened]
        if len(unopened_tables) > 1:
            run_concurrently(
                self.spark, (partial(self._open, table) for table in unopened_tables)
            )
        missing_by_table = {}
        for table, columns in needs.items():
            actual_columns = self._open(table).columns
            if missing_columns := [
                name for name in columns if name not in actual_columns
            ]:
                missing_by_table[table.name] = missing_columns
        if missing_by_table:
            raise MissingColumnsError(missing_by_table)

    def delivered(
        self,
        table: Table,
        needs: Iterable[str] | None = None,
        with_malformed: bool = False,
    ) -> DataFrame:
        """Return all source rows, with any columns outside the schema in the `UNDECLARED` struct.

        The columns in `needs`, by default the required ones, must exist; others are null if absent.
        A malformed CSV record fails the read unless `with_malformed` is set, in which case its text
        is returned in the `MALFORMED` column.
        """
        self.require({table: table.required if needs is None else needs})
        df = _conform_to_schema(self._open(table), table)
        if with_malformed or MALFORMED not in df.columns:
            return df
        record_prefix = substring_index(MALFORMED, ",", 1)
        error_message = concat(
            lit(f"malformed record in {table.name}, starting with "), record_prefix
        )
        return df.where(assert_true(isnull(MALFORMED), error_message).isNull()).drop(
            MALFORMED
        )

    def raw(self, table: Table, needs: Iterable[str] | None = None) -> DataFrame:
        """Return only the declared columns of `delivered`."""
        df = self.delivered(table, needs)
        return df.drop(UNDECLARED) if UNDECLARED in df.columns else df

    def unjudged(self, table: Table) -> DataFrame:
        """Like `raw`, for jobs that set bad rows aside: a malformed record is a row of nulls."""
        return self.delivered(table, with_malformed=True).drop(MALFORMED, UNDECLARED)

    def as_delivered(self, table: Table, df: DataFrame) -> DataFrame:
        """Restore the source column layout of rows from `delivered`, with added columns last."""
        source_columns = _get_source_columns(self._open(table))
        added_columns = [
            name for name in df.columns if name not in (*table.columns, UNDECLARED)
        ]
        undeclared_indices = [
            index for index, name in source_columns.items() if name not in table.columns
        ]
        aliases = deduplicate_names(
            (source_columns[index] for index in undeclared_indices),
            taken=[*table.columns, *added_columns],
        )
        undeclared = {
            i: col(UNDECLARED)[f"_{i}"].alias(name)
            for i, name in zip(undeclared_indices, aliases)
        }
        return df.select(
            *(undeclared.get(index, name) for index, name in source_columns.items()),
            *added_columns,
        )

    def accepted(self, table: Table, **derived_columns: Column) -> DataFrame:
        """Return the rows that pass the table's validation rules, with numbers and times parsed.

        `derived_columns` are computed from the raw values before rows are grouped by id, so that
        a flag can be shuffled instead of the text it is derived from.
        """
        self.require({table: table.required})
        df = _conform_to_schema(self._open(table), table, keep_numbers=True)
        return get_accepted_rows(df, table, derived_columns).drop(MALFORMED, UNDECLARED)

    def lines(self) -> DataFrame:
        """Return the accepted order lines."""
        # An accepted discount has at most five digits, so Spark can sum it as an unscaled integer.
        discount = col("discount").cast("decimal(5,4)")
        return self.accepted(ORDER_ITEMS).withColumn("discount", discount)

    def with_sales(self, orders_df: DataFrame) -> DataFrame:
        """Add line_count and sales totals to accepted orders; orders without lines get nulls."""
        lines_by_order = self.lines().groupBy("order_id")
        order_totals_df = lines_by_order.agg(
            count("*").alias("line_count"), *sales_totals()
        )
        return orders_df.join(order_totals_df, "order_id", "left")

    def dated_orders(self, **derived_columns: Column) -> DataFrame:
        """Return accepted orders with a parseable order_date, adding its date as order_day."""
        orders_df = self.accepted(ORDERS, **derived_columns).where(
            col("order_date").isNotNull()
        )
        return orders_df.withColumn("order_day", col("order_date").cast("date"))

    def dated_lines(self, *order_columns: str) -> DataFrame:
        """Return the accepted lines of dated orders, joined with the given order columns."""
        orders_df = self.dated_orders().select("order_id", *order_columns)
        return join_dimension(
            self.lines(), orders_df, "order_id", keys_like=self.unjudged(ORDER_ITEMS)
        )

    def catalogue(self, *columns: str) -> DataFrame:
        """Return product_id and the given columns for accepted products.

        Requesting brand_name or category_name drops products with no matching brand or category.
        """
        products_df = self.accepted(PRODUCTS)
        for table, name_column in (
            (BRANDS, "brand_name"),
            (CATEGORIES, "category_name"),
        ):
            if name_column in columns:
                dimension_df = self.accepted(table)
                raw_products_df = self.unjudged(PRODUCTS)
                products_df = join_dimension(
                    products_df,
                    dimension_df,
                    table.unique_id,
                    keys_like=raw_products_df,
                )
        return products_df.select("product_id", *columns)

    def with_product(
        self, df: DataFrame, *columns: str, origin: Table = ORDER_ITEMS
    ) -> DataFrame:
        """Join `df`, which is derived from `origin`, many-to-one to the `catalogue`."""
        return join_dimension(
            df, self.catalogue(*columns), "product_id", keys_like=self.unjudged(origin)
        )

    def stream(self, table: Table, options: Mapping[str, str]) -> DataFrame:
        """Read a Parquet table as a file stream, or use the supplied streaming DataFrame."""
        table_source = self._origin(table)
        if isinstance(table_source, DataFrame):
            return self.raw(table)
        path = f"{table_source}/{table.name}.parquet"
        if Location(self.spark, path).is_file():
            # Spark's file stream source accepts folders and globs, but not single files.
            path = f"{table_source}/{{{table.name}.parquet}}"
        return self.spark.readStream.schema(table.ddl).options(**options).parquet(path)

    def _origin(self, table: Table) -> str | DataFrame:
        if not isinstance(self._source, Mapping):
            return self._source
        if table.name not in self._source:
            raise FileNotFoundError(f"no table {table.name} among the inputs")
        return self._source[table.name]

    def _open(self, table: Table) -> DataFrame:
        if table not in self._opened:
            table_source = self._origin(table)
            is_dataframe = isinstance(table_source, DataFrame)
            self._opened[table] = (
                table_source
                if is_dataframe
                else _read_table(self.spark, table_source, table)
            )
        return self._opened[table]


def _read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    if Location(spark, path := f"{folder}/{table.name}.parquet").exists():
        return spark.read.parquet(path)
    for file_name in (table.file_name, f"{table.name}.csv"):
        if Location(spark, path := f"{folder}/{file_name}").exists():
            return read_csv(spark, path)
    raise FileNotFoundError(f"no {table.name}.parquet or {table.file_name} in {folder}")


def _get_source_columns(source_df: DataFrame) -> dict[int, str]:
    """Return the source column names by position, excluding shelfgate's internal columns."""
    internal_columns = MALFORMED, AS_EXPORTED
    return {
        index: name
        for index, name in enumerate(source_df.columns)
        if name not in internal_columns
    }


def _conform_to_schema(
    source_df: DataFrame, table: Table, keep_numbers: bool = False
) -> DataFrame:
    """Select and cast the declared columns; `keep_numbers` preserves already parsed numbers."""
    if source_df.dtypes == [
        (name, kind.stored_type) for name, kind in table.columns.items()
    ]:
        return source_df
    # Select columns by position, since names that differ only in case are ambiguous to Spark.
    positional_names = [f"_{index}" for index in range(len(source_df.columns))]
    dtypes = dict(source_df.dtypes)
    aliases = dict(zip(source_df.columns, positional_names))

    def conform_column(name: str, kind: ColumnKind) -> Column:
        value = col(aliases[name]) if name in dtypes else lit(None)
        is_parsed = kind in NUMBER_PARSERS and dtypes.get(name) == kind.read_type
        if dtypes.get(name) == kind.stored_type or (keep_numbers and is_parsed):
            return value
        if kind in (ColumnKind.ID, ColumnKind.FLAG):
            value = read_id(value.cast("string"))
        return value.try_cast(kind.stored_type)

    columns = {name: conform_column(name, kind) for name, kind in table.columns.items()}
    if undeclared := [
        positional_names[i]
        for i, name in _get_source_columns(source_df).items()
        if name not in columns
    ]:
        columns[UNDECLARED] = struct(*undeclared)
    if MALFORMED in aliases:
        columns[MALFORMED] = col(aliases[MALFORMED])
    return source_df.toDF(*positional_names).select(
        *(value.alias(name) for name, value in columns.items())
    )
