"""Cleaning steps for each export, and the checks a cleaned table must pass to be published.

These checks intentionally differ from validation: a discount of 1.5 is clipped instead of rejected
and a missing price is allowed, while a price of zero, which validation allows, is rejected.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if

from shelfgate import schema
from shelfgate.functions.text import clean_code, clean_email, clean_name, strip
from shelfgate.functions.values import (
    clip,
    read_count,
    read_number,
    read_time,
    read_year,
)
from shelfgate.operators import checks
from shelfgate.operators.frames import compute_once
from shelfgate.schema import UNDECLARED, Range, Table


@dataclass(frozen=True, eq=False)
class Cleaner:
    """Per-column cleaning steps and the checks on their result; `ranges` is keyed by rule name.

    If `complete` is set, the table's undeclared columns must also be non-null.
    """

    table: Table
    steps: Mapping[str, Callable[[Column], Column]]
    not_null: tuple[str, ...]
    ranges: Mapping[str, Range] = field(default_factory=dict)
    clipped: Mapping[str, tuple[int, int]] = field(default_factory=dict)
    unique_email: bool = False
    complete: bool = False

    def clean(self, df: DataFrame) -> DataFrame:
        """Clean the values; no row is added or dropped, and nulls stay null."""
        cleaned_df = compute_once(
            df, {name: step(col(name)) for name, step in self.steps.items()}
        )
        return cleaned_df.withColumns(
            {name: clip(col(name), *bounds) for name, bounds in self.clipped.items()}
        )

    def check(self, df: DataFrame) -> checks.CheckReport:
        """Validate the rows as if cleaned, applying only the steps that affect the checks."""
        rules = [
            checks.in_range(valid_range, rule)
            for rule, valid_range in self.ranges.items()
        ]
        if self.table.unique_id:
            rules.append(checks.unique(self.table.unique_id, "unique_id"))
        if self.unique_email:
            rules.append(checks.unique(self.table.email, "unique_email"))

        # Text cleaning never adds or removes nulls, so the null check only needs numbers parsed.
        parsed_cols = (name for name in self.not_null if not self.stays_text(name))
        cols_to_clean = {*parsed_cols, *(rule.column_name for rule in rules)}
        exprs = {
            name: step(col(name))
            for name, step in self.steps.items()
            if name in cols_to_clean
        }
        cleaned_df = compute_once(df, exprs)
        if self.complete and UNDECLARED in df.columns:
            undeclared_cols = (
                f"{UNDECLARED}.{name}" for name in df.schema[UNDECLARED].dataType.names
            )
            rules.append(
                checks.Check(
                    "complete", UNDECLARED, count_if(checks.any_null(undeclared_cols))
                )
            )
        results_df = checks.run_checks(
            cleaned_df, [checks.not_null(*self.not_null), *rules]
        )
        return checks.CheckReport(self.table.name, results_df.collect())

    def stays_text(self, column: str) -> bool:
        return self.table.columns[column] is schema.ColumnKind.TEXT


_PERSON_CLEANING_STEPS = {
    "first_name": clean_name,
    "last_name": clean_name,
    "email": clean_email,
}
_POSITIVE_PRICE = {"price_range": Range("list_price", above=0)}

_CLEANERS = (
    Cleaner(schema.BRANDS, {"brand_name": clean_name}, schema.BRANDS.required),
    Cleaner(
        schema.CATEGORIES, {"category_name": clean_name}, schema.CATEGORIES.required
    ),
    Cleaner(
        schema.PRODUCTS,
        {
            "product_name": clean_name,
            "model_year": read_year,
            "list_price": read_number,
        },
        not_null=("product_id", "product_name", "list_price"),
        ranges=_POSITIVE_PRICE,
    ),
    Cleaner(
        schema.STORES,
        dict.fromkeys(("store_name", "street", "city"), clean_name)
        | {
            "email": clean_email,
            "state": clean_code,
            "phone": strip,
            "zip_code": strip,
        },
        not_null=schema.STORES.required,
    ),
    Cleaner(
        schema.STAFFS, _PERSON_CLEANING_STEPS, schema.STAFFS.required, unique_email=True
    ),
    Cleaner(
        schema.STOCKS,
        {"quantity": read_count},
        not_null=tuple(schema.STOCKS.columns),
        ranges={"quantity_range": Range("quantity", at_least=0)},
        complete=True,
    ),
    Cleaner(
        schema.CUSTOMERS,
        _PERSON_CLEANING_STEPS,
        not_null=tuple(schema.CUSTOMERS.columns),
        complete=True,
    ),
    Cleaner(
        schema.ORDERS,
        {"order_status": clean_code}
        | dict.fromkeys(("order_date", "required_date", "shipped_date"), read_time),
        not_null=("order_id", "customer_id", "order_status"),
    ),
    Cleaner(
        schema.ORDER_ITEMS,
        {"quantity": read_count, "list_price": read_number, "discount": read_number},
        not_null=("order_id", "item_id", "product_id", "quantity"),
        ranges={"quantity_range": Range("quantity", above=0)} | _POSITIVE_PRICE,
        clipped={"discount": (0, 1)},
    ),
)

CLEANERS: Mapping[Table, Cleaner] = {cleaner.table: cleaner for cleaner in _CLEANERS}
