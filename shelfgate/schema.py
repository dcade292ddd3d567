"""Retail table definitions: schemas, validation rules and dependencies."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from enum import Enum, auto

# Metadata columns added by shelfgate: the raw text of a CSV record with too many fields, a struct
# of source columns not declared in the schema, and a rejected row's values before cleaning.
MALFORMED = "malformed_record"
UNDECLARED = "undeclared"
AS_EXPORTED = "as_exported"


class ColumnKind(Enum):
    """A column's logical type. Numbers and order times are exported as text and parsed on use."""

    ID = auto()
    FLAG = auto()
    TEXT = auto()
    NUMBER = auto()
    COUNT = auto()
    YEAR = auto()
    TIME = auto()
    BOOLEAN = auto()
    TIMESTAMP = auto()

    @property
    def stored_type(self) -> str:
        return _STORED_TYPES.get(self, "string")

    @property
    def read_type(self) -> str:
        return _PARSED_TYPES.get(self, self.stored_type)


_STORED_TYPES = {
    ColumnKind.ID: "bigint",
    ColumnKind.FLAG: "int",
    ColumnKind.BOOLEAN: "boolean",
    ColumnKind.TIMESTAMP: "timestamp_ntz",
}
_PARSED_TYPES = {
    ColumnKind.NUMBER: "decimal(12,4)",
    ColumnKind.COUNT: "bigint",
    ColumnKind.YEAR: "int",
    ColumnKind.TIME: "timestamp_ntz",
}


@dataclass(frozen=True)
class Range:
    """The valid range of a numeric column."""

    column: str
    above: int | None = None
    at_least: int | None = None
    at_most: int | None = None


@dataclass(frozen=True, eq=False)
class Table:
    """A table's schema and validation rules.

    `needs` lists the upstream tables that must pass validation first.
    """

    name: str
    columns: Mapping[str, ColumnKind]
    required: tuple[str, ...]
    unique_id: str | None = None
    email: str | None = None
    ranges: tuple[Range, ...] = ()
    needs: tuple[str, ...] = ()
    exported_as: str | None = None

    @property
    def file_name(self) -> str:
        return f"{self.exported_as or self.name}.csv"

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {kind.stored_type}" for name, kind in self.columns.items()
        )

    @property
    def typed_ddl(self) -> str:
        """The DDL schema after numbers and timestamps are parsed."""
        return ", ".join(
            f"{name} {kind.read_type}" for name, kind in self.columns.items()
        )


class MissingColumnsError(ValueError):
    """Raised when a job's inputs lack required columns. Lists every missing column."""

    def __init__(self, missing: Mapping[str, Iterable[str]]):
        self.missing = {table: list(columns) for table, columns in missing.items()}
        messages = (
            f"{table} lacks {', '.join(columns)}"
            for table, columns in self.missing.items()
        )
        super().__init__(f"missing columns: {'; '.join(messages)}")


def _text_columns(*names: str) -> dict[str, ColumnKind]:
    return dict.fromkeys(names, ColumnKind.TEXT)


def _id_columns(*names: str) -> dict[str, ColumnKind]:
    return dict.fromkeys(names, ColumnKind.ID)


_CONTACT_COLUMNS = _text_columns(
    "phone", "email", "street", "city", "state", "zip_code"
)
_FEED_TIMESTAMP_COLUMNS = {
    "changed_at": ColumnKind.TIMESTAMP,
    "arrived_at": ColumnKind.TIMESTAMP,
}

BRANDS = Table(
    "brands",
    _id_columns("brand_id") | _text_columns("brand_name"),
    required=("brand_id", "brand_name"),
    unique_id="brand_id",
)
CATEGORIES = Table(
    "categories",
    _id_columns("category_id") | _text_columns("category_name"),
    required=("category_id", "category_name"),
    unique_id="category_id",
)
PRODUCTS = Table(
    "products",
    _id_columns("product_id")
    | _text_columns("product_name")
    | _id_columns("brand_id", "category_id")
    | {"model_year": ColumnKind.YEAR, "list_price": ColumnKind.NUMBER},
    required=("product_id", "product_name", "brand_id", "category_id"),
    unique_id="product_id",
    needs=("brands", "categories"),
)
STORES = Table(
    "stores",
    _id_columns("store_id") | _text_columns("store_name") | _CONTACT_COLUMNS,
    required=("store_id", "store_name"),
    unique_id="store_id",
)
STAFFS = Table(
    "staffs",
    _id_columns("staff_id")
    | _text_columns("first_name", "last_name", "email", "phone")
    | {"active": ColumnKind.FLAG}
    | _id_columns("store_id", "manager_id"),
    required=("staff_id", "first_name", "last_name", "email"),
    unique_id="staff_id",
    email="email",
    needs=("stores",),
)
STOCKS = Table(
    "stocks",
    _id_columns("store_id", "product_id") | {"quantity": ColumnKind.COUNT},
    required=("store_id", "product_id", "quantity"),
    ranges=(Range("quantity", at_least=0),),
    needs=("stores", "products"),
)
CUSTOMERS = Table(
    "customers",
    _id_columns("customer_id")
    | _text_columns("first_name", "last_name")
    | _CONTACT_COLUMNS,
    required=("customer_id", "first_name", "last_name", "email"),
    unique_id="customer_id",
    email="email",
)
ORDERS = Table(
    "customer_orders",
    _id_columns("order_id", "customer_id")
    | _text_columns("order_status")
    | dict.fromkeys(("order_date", "required_date", "shipped_date"), ColumnKind.TIME)
    | _id_columns("store_id", "staff_id"),
    required=("order_id", "customer_id", "order_status", "order_date"),
    unique_id="order_id",
    needs=("customers",),
    exported_as="orders",
)
ORDER_ITEMS = Table(
    "order_items",
    _id_columns("order_id", "item_id", "product_id")
    | {
        "quantity": ColumnKind.COUNT,
        "list_price": ColumnKind.NUMBER,
        "discount": ColumnKind.NUMBER,
    },
    required=(
        "order_id",
        "item_id",
        "product_id",
        "quantity",
        "list_price",
        "discount",
    ),
    ranges=(
        Range("quantity", above=0),
        Range("list_price", at_least=0),
        Range("discount", at_least=0, at_most=1),
    ),
    needs=("products", "customer_orders"),
)

# The nine export tables, in dependency order.
EXPORTS = (
    BRANDS,
    CATEGORIES,
    PRODUCTS,
    STORES,
    STAFFS,
    STOCKS,
    CUSTOMERS,
    ORDERS,
    ORDER_ITEMS,
)

STOCK_UPDATES = Table(
    "stock_updates",
    {
        "update_id": ColumnKind.ID,
        **STOCKS.columns,
        "deleted": ColumnKind.BOOLEAN,
        **_FEED_TIMESTAMP_COLUMNS,
    },
    required=("update_id", *STOCKS.columns, *_FEED_TIMESTAMP_COLUMNS),
)
PRODUCT_UPDATES = Table(
    "product_updates",
    {"update_id": ColumnKind.ID, **PRODUCTS.columns, **_FEED_TIMESTAMP_COLUMNS},
    required=("update_id", *PRODUCTS.required, "list_price", *_FEED_TIMESTAMP_COLUMNS),
    ranges=(Range("list_price", above=0),),
)
UPLOAD_FILES = Table(
    "upload_files",
    _id_columns("file_id", "upload_id")
    | {
        "file_name": ColumnKind.TEXT,
        "arrived_at": ColumnKind.TIMESTAMP,
        "body": ColumnKind.TEXT,
    },
    required=("file_id", "upload_id", "file_name", "arrived_at", "body"),
)
