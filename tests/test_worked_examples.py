"""Test every job against small, hand-calculated examples that cover its edge cases.

All names and contact details are fictional. Tables that an example does not list are empty.
"""

from dataclasses import dataclass
from datetime import date, datetime

import pytest

from shelfgate import jobs
from tests.sample_tables import make_empty_tables, make_source

day = date.fromisoformat
moment = datetime.fromisoformat


@dataclass
class Example:
    tables: dict
    expected: list
    options: dict
    where: str


EXAMPLES = {}


def register_example(job, expected, options=None, where="true", **tables):
    EXAMPLES[job.__name__] = Example(tables, expected, options or {}, where)


def product(key, category=1, brand=1, price="10", year="2021", name="Chain"):
    return key, name, brand, category, year, price


def store(key, name="East"):
    return key, name, *[None] * 6


def staff(key, manager=None, email="a@b"):
    return key, "Ana", "Ulm", email, None, 1, 1, manager


def customer(key, email=None, phone=None, first="Cy", street=None, city=None):
    return key, first, "Vel", phone, email, street, city, None, None


def order(
    key,
    order_date,
    required_date=None,
    shipped_date=None,
    status="Placed",
    buyer=1,
    at=1,
    seller=1,
):
    return key, buyer, status, order_date, required_date, shipped_date, at, seller


def order_item(order_id, product_id, quantity=1, price="10", discount="0"):
    return order_id, 1, product_id, str(quantity), price, discount


def count(key, at, product_id, quantity, changed_at, arrived_at="2025-03-01"):
    """Build a stock update row. A quantity of None marks the stock record as deleted."""
    quantity_str = None if quantity is None else str(quantity)
    return (
        key,
        at,
        product_id,
        quantity_str,
        quantity is None,
        moment(changed_at),
        moment(arrived_at),
    )


def product_update(key, product_id, price, changed_at):
    return (
        key,
        *product(product_id, price=price),
        moment(changed_at),
        moment("2025-03-01"),
    )


def upload(key, name, content):
    return key, key, name, moment("2025-01-01"), content


# Validation and cleaning

VIOLATIONS_FILTER = "violations > 0"
register_example(
    jobs.validate_brands,
    [("not_null", "brand_id", 2, 3, False), ("unique", "brand_id", 1, 3, False)],
    where=VIOLATIONS_FILTER,
    brands=[(None, ""), (None, "a"), (1, "a")],
)
register_example(
    jobs.validate_categories, [("not_empty", "*", 1, 0, False)], where=VIOLATIONS_FILTER
)
register_example(
    jobs.validate_products,
    [("not_null", "category_id", 1, 2, False)],
    where=VIOLATIONS_FILTER,
    products=[product(1, price="$5"), product(2, category=None)],
)
register_example(
    jobs.validate_staffs,
    [("has_at", "email", 1, 3, False), ("unique", "staff_id", 1, 3, False)],
    where=VIOLATIONS_FILTER,
    staffs=[staff(1, manager=9), staff(1, manager=9), staff(2, email="")],
)
register_example(
    jobs.validate_customers,
    [("not_null", "email", 1, 2, False)],
    where=VIOLATIONS_FILTER,
    customers=[customer(1, "@"), customer(2)],
)
register_example(
    jobs.validate_customer_orders,
    [("not_null", "order_date", 1, 2, False)],
    where=VIOLATIONS_FILTER,
    customer_orders=[order(1, "31.01.2023"), order(2, None)],
)
register_example(
    jobs.clean_categories,
    [(1, "Tubes/Tyres", True), (2, "Tubes/Tyres", True), (3, "", True)],
    categories=[(1, "tubes/TYRES "), (2, "Tubes/Tyres"), (3, " ")],
)
register_example(
    jobs.clean_products,
    [(1, "29Er Xl 3X9", 1, 1, None, 150.0, True)],
    products=[product(1, name="29er XL 3x9", year="2021.5", price="1.5e+02")],
)
register_example(
    jobs.clean_stores,
    [(1, "East End", "555", "a@b", "1 Mill Row", None, "ZK", "012", True)],
    stores=[(1, "east END", " 555", "A@B ", "1 mill row", None, "zk", " 012")],
)
register_example(
    jobs.clean_customers,
    [(1, "Mcvel-O'Dor", "Vel", " 5", "a@b", None, None, None, None, False)],
    customers=[customer(1, " A@B", " 5", first="mcVEL-o'dor")],
)
register_example(
    jobs.clean_customer_orders,
    [(1, 1, "PLACED", None, moment("2024-01-05 10:00"), None, 1, 1, True)],
    customer_orders=[
        order(1, "2023-02-30", "2024-01-05T10:00:00", "9999-12-31", " placed")
    ],
)

# Audits

register_example(
    jobs.order_item_rejects,
    [
        (*order_item(1, 1, price="0"), "", "list_price"),
        (*order_item(2, 1, price=None, discount="1.5"), "list_price,discount", ""),
        (*order_item(None, 1, 0), "order_id,quantity", "order_id,quantity"),
    ],
    order_items=[
        order_item(1, 1, price="0"),
        order_item(2, 1, 1, None, "1.5"),
        order_item(None, 1, 0),
        order_item(3, 1),
    ],
)
register_example(
    jobs.cleaning_impact,
    [("brands", "brand_name", 0, 2, 2, 1), ("order_items", "discount", 1, 1, 3, 1)],
    where="column_name IN ('brand_name', 'discount')",
    brands=[(1, "Ab"), (2, " ab"), (2, " ab"), (3, None)],
    order_items=[
        order_item(1, 1, discount=discount) for discount in ("1.5", "1.0", "10%", None)
    ],
)
register_example(
    jobs.column_profile,
    [
        ("brands", "brand_id", 4, 0, 0, 2, 2, "10", 2),
        ("brands", "brand_name", 4, 1, 2, 2, 3, " ", 2),
        ("stocks", "quantity", 0, 0, 0, 0, None, None, 0),
    ],
    where="table_name = 'brands' OR (table_name = 'stocks' AND column_name = 'quantity')",
    brands=[(9, " "), (9, " "), (10, "🚲🚲🚲"), (10, None)],
)
register_example(
    jobs.foreign_key_orphans,
    [("products", "brand_id", 4, 1, 2, 1), ("staffs", "manager_id", 2, 0, 1, 1)],
    where="child_column IN ('brand_id', 'manager_id')",
    brands=[(1, "a"), (1, None), (None, "b")],
    products=[product(key, brand=brand) for key, brand in enumerate([1, 7, 7, None])],
    staffs=[staff(1, manager=1), staff(2, manager=9)],
)
register_example(
    jobs.repeated_key_audit,
    [("stocks", 1, 1, 3, 2), ("products", 5, None, 2, 1)],
    stocks=[
        (1, 1, "2"),
        (1, 1, "2"),
        (1, 1, "2.0"),
        (1, 2, "2"),
        (None, 1, "2"),
        (None, 1, "2"),
    ],
    products=[product(5, price=None)] * 2,
)
register_example(
    jobs.sales_reconciliation,
    [("multiplied", "once", 1, 2, 10.0), ("dropped", "dropped", 2, 4, 10.0)],
    categories=[(1, "Locks")],
    products=[product(1), product(1, category=9)],
    order_items=[
        order_item(1, 1, 2, discount="0.5"),
        order_item(1, 7),
        order_item(1, None, 3, "$5"),
    ],
)
register_example(
    jobs.monthly_line_quality,
    [
        (1, day("2024-01-01"), 2, 1, 1, 0.5),
        (1, None, 1, 0, 0, 0.0),
        (None, None, 1, 0, 1, 1.0),
    ],
    customer_orders=[order(1, "2024-01-31"), order(2, "soon")],
    order_items=[
        order_item(1, 1),
        order_item(1, None, 0),
        order_item(2, 1),
        order_item(9, 1, discount="2"),
    ],
)
register_example(
    jobs.line_price_outliers,
    [(1, 1, 1, 1.99, 10.0, "low"), (1, 1, 1, 50.01, 10.0, "high")],
    order_items=[
        order_item(1, 1, price=price)
        for price in ("1.99", "2", "9", "11", "50", "50.01")
    ],
)
register_example(
    jobs.unreadable_value_shapes,
    [
        ("order_items", "list_price", "$9.9", 2, "$12.50"),
        ("customer_orders", "order_date", "9 a 9", 1, "5 März 2024"),
    ],
    order_items=[
        order_item(1, 1, price=price) for price in ("$5.0", "$12.50", "5", None)
    ],
    customer_orders=[order(1, "5 März 2024")],
)
register_example(
    jobs.name_collisions,
    [("categories", "Locks", 3, 2, 2)],
    categories=[
        (2, "Locks"),
        (3, "Locks"),
        (4, " LOCKS"),
        (None, "locks"),
        (5, "a"),
        (5, "A"),
    ],
    brands=[(1, "Locks")],
)
register_example(
    jobs.order_date_audit,
    [(1, 3, 1, 1, 1, 1, 1)],
    customer_orders=[
        order(1, "2024-01-05", "2024-01-04", "2024-01-03"),
        order(2, "soon", status=" shipped"),
        order(3, "2024-01-05 18:00:00", "2024-01-05", "2024-01-05 09:00:00", "Shipped"),
    ],
)
register_example(
    jobs.order_line_drift,
    [
        (day("2023-01-01"), "quantity", 2, 0, None, None),
        (day("2024-01-01"), "quantity", 2, 2, 0.5, 1.0),
        (day("2024-02-01"), "quantity", 3, 2, 2 / 3, 4.0),
    ],
    where="column_name = 'quantity'",
    customer_orders=[
        order(1, "2023-01-01"),
        order(2, "2024-01-31"),
        order(3, "2024-02-01"),
    ],
    order_items=[
        order_item(key, 1, units)
        for key, units in zip([1, 1, 2, 2, 3, 3, 3], "1324255")
    ],
)

# Uploads

register_example(
    jobs.upload_header_check,
    [
        (1, 1, "brands.csv", 1, 0, "", True),
        (2, 2, "stocks.csv", 2, 1, "product_id,quantity", False),
        (3, 3, "brands.csv", 0, 0, "brand_id,brand_name", False),
    ],
    upload_files=[
        upload(1, "brands.csv", 'brand_name,brand_id\n\n"a\nb"\n'),
        upload(2, "stocks.csv", "store_id,QUANTITY\n1,2\n1,2,3"),
        upload(3, "brands.csv", ""),
        upload(4, "notes.txt", "brand_id"),
    ],
)
register_example(
    jobs.upload_schema_drift,
    [
        ("stocks.csv", "a", "integer", 2, 0),
        ("stocks.csv", "b", "float", 1, 1),
        ("stocks.csv", "b", "text", 1, 0),
        ("stocks.csv", "c", "empty", 1, 2),
    ],
    upload_files=[
        upload(1, "stocks.csv", "a,b,c,a\n+1,2,NA,x\n 2\nx,x,x,x,x"),
        upload(2, "stocks.csv", "a,b\n7,2024-01-01"),
    ],
)

# Change feeds and history

register_example(
    jobs.feed_health,
    [("stock_updates", day("2025-01-09"), 2, 2, 1, 8)],
    stock_updates=[count(1, 1, 1, 5, "2025-01-01 23:00", "2025-01-09")] * 3
    + [count(2, 1, 1, -1, "2025-01-09", "2025-01-09 08:00")],
)
PRICE_UPDATES = [
    product_update(1, 1, "9.9", "2024-01-01"),
    product_update(2, 1, "9.90", "2024-02-01"),
    product_update(4, 1, "12", "2024-03-01 12:00"),
    product_update(3, 1, "99", "2024-03-01 12:00"),
    product_update(5, 1, "0", "2024-03-15"),
    product_update(6, 1, "9.9", "2024-04-01"),
]
register_example(
    jobs.product_price_history,
    [
        (1, 1, 9.9, moment("2024-01-01"), moment("2024-03-01 12:00")),
        (1, 2, 12.0, moment("2024-03-01 12:00"), moment("2024-04-01")),
        (1, 3, 9.9, moment("2024-04-01"), None),
    ],
    product_updates=PRICE_UPDATES * 2,
)
register_example(
    jobs.line_price_audit,
    [(1, 1, 1, 1, 1, 2 * 0.1 + 3 * -2), (2, 1, 0, 0, 0, 0.0)],
    product_updates=PRICE_UPDATES,
    customer_orders=[
        order(1, "2023-12-31 23:59:59"),
        order(2, "2024-03-01"),
        order(3, "2024-03-01 12:00:00"),
        order(4, "2024-03-20"),
        order(5, "soon"),
    ],
    order_items=[
        *(order_item(key, 1, key) for key in (1, 2, 3, 5)),
        order_item(4, 1, 1, "12.0"),
        order_item(4, 2),
    ],
)
register_example(
    jobs.stockout_periods,
    [
        (1, 1, moment("2025-01-01"), moment("2025-01-03"), "restocked", 2),
        (1, 1, moment("2025-01-04"), moment("2025-01-05"), "dropped", 1),
        (1, 1, moment("2025-01-06"), None, None, 1),
    ],
    stock_updates=[
        *(
            count(n, 1, 1, units, f"2025-01-0{n}")
            for n, units in enumerate([0, 0, 4, 0, None, 0], 1)
        ),
        count(0, 1, 1, 9, "2025-01-02"),
        count(1, 1, 1, 0, "2025-01-01"),
    ],
)
register_example(
    jobs.stock_report_changes,
    [
        (1, "changed", 5, 5, 1, 2),
        (2, "removed", 1, None, 1, None),
        (3, "added", None, 4, None, 1),
    ],
    products=list(map(product, (1, 2, 3, 4))),
    stocks=[(1, 1, "2"), (1, 1, "3"), (1, 2, "1"), (1, 4, "6")],
    stock_updates=[
        count(key, store_id, key, units, "2025-01-01")
        for key, store_id, units in [
            (1, 2, 0),
            (2, 1, None),
            (3, 1, 4),
            (4, 1, 6),
            (5, 1, 1),
        ]
    ],
)
register_example(
    jobs.daily_category_stocks,
    [
        (day("2025-01-01"), "Locks", 5, 1, 1),
        (day("2025-01-02"), "Locks", 5, 2, 2),
        (day("2025-01-03"), "Locks", 0, 1, 1),
        (day("2025-01-05"), "Locks", 7, 1, 1),
    ],
    options={"last_day": day("2025-01-05")},
    categories=[(1, "Locks"), (2, "Locks")],
    products=[product(1), product(2, category=2)],
    stocks=[(1, 1, "2"), (1, 1, "3"), (1, 9, "3")],
    stock_updates=[
        count(1, 2, 2, 0, "2025-01-02 23:59:59"),
        count(2, 1, 1, None, "2025-01-03"),
        count(3, 2, 2, None, "2025-01-04"),
        count(5, 1, 1, 7, "2025-01-05"),
        count(4, 1, 1, 8, "2025-01-05"),
    ],
)

# Sales

CATALOGUE_TABLES = {
    "brands": [(1, "Fen")],
    "categories": [(1, "Locks")],
    "products": [*map(product, range(4))],
}
register_example(
    jobs.brand_category_sales_cube,
    [
        (base_grouping_id + year_grouping_bit, brand, category, *measures)
        for base_grouping_id, brand, category in [
            (0, "Fen", "Locks"),
            (2, "Fen", None),
            (4, None, "Locks"),
            (6, None, None),
        ]
        for year_grouping_bit, *measures in [
            (0, 2021, 3, 25.0, 0.25, 2),
            (0, None, 4, 36.0, 0.1, 1),
            (1, None, 7, 61.0, 0.2, 2),
        ]
    ],
    **CATALOGUE_TABLES
    | {"products": [product(1), product(2, year="?"), product(3, brand=9)]},
    order_items=[
        order_item(1, 1, 2),
        order_item(2, 1, 1, "10", "0.5"),
        order_item(1, 2, 4, "10", "0.1"),
        order_item(3, 3),
    ],
)
register_example(
    jobs.monthly_category_sales,
    [
        ("Locks", day("2023-02-01"), 2, 20.0, 20.0, None),
        ("Locks", day("2024-01-01"), 1, 10.0, 10.0, None),
        ("Locks", day("2024-02-01"), 0, 0.0, 10.0, 0.0),
        ("Locks", day("2024-03-01"), 3, 30.0, 40.0, None),
    ],
    where="order_month NOT BETWEEN '2023-03-01' AND '2023-12-01'",
    **CATALOGUE_TABLES,
    customer_orders=[
        order(2, "2023-02-28"),
        order(1, "2024-01-15"),
        order(3, "2024-03-01"),
    ],
    order_items=[order_item(key, 1, key) for key in (1, 2, 3)],
)
register_example(
    jobs.category_sales_bridge,
    # Product 1 goes from 8 units (0.20 in total) to 9, so the volume effect is 0.025, a rounding tie.
    [("Locks", 2024, 10.2, 24.5, 20.0, 10.0, 0.02, 8.78, -4.5)],
    **CATALOGUE_TABLES,
    customer_orders=[order(1, "2023-12-31"), order(2, "2024-01-01")],
    order_items=[
        order_item(1, 1, 8, "0.025"),
        order_item(2, 1, 9, "1", "0.5"),
        order_item(1, 2),
        order_item(2, 3, 2),
    ],
)
register_example(
    jobs.product_rolling_sales,
    [
        (1, day("2024-01-01"), 1, 10.0, 1, 1, 10.0),
        (1, day("2024-01-07"), 7, 70.0, 8, 8, 80.0),
        (1, day("2024-01-08"), 8, 80.0, 15, 16, 160.0),
        (1, day("2024-01-29"), 29, 290.0, 29, 44, 440.0),
    ],
    customer_orders=[order(n, f"2024-01-{n:02}") for n in (1, 7, 8, 29)],
    order_items=[order_item(n, 1, n) for n in (1, 7, 8, 29)],
)
register_example(
    jobs.top_products_by_category,
    [("Locks", key + 1, key, "Chain", 1, 10.0, 1 / 12) for key in range(10)],
    **CATALOGUE_TABLES | {"products": [*map(product, range(12))]},
    order_items=[order_item(1, key) for key in range(13)],
)
register_example(
    jobs.product_abc_classes,
    [
        (2, 800.0, 1, 0.8, "A"),
        (0, 150.0, 2, 0.95, "B"),
        (1, 50.0, 3, 1.0, "C"),
        (3, 0.0, 4, 1.0, "C"),
    ],
    **CATALOGUE_TABLES,
    order_items=[
        order_item(1, 2, 80),
        order_item(1, 0, 15),
        order_item(1, 1, 5),
        order_item(1, 9, 99),
    ],
)
register_example(
    jobs.discount_response,
    [(1, 3, 3.0, 0.5, 0.75), (2, 2, None, None, None), (3, 2, 0.0, 4.0, None)],
    products=[product(key, category=key) for key in (1, 2, 3)],
    order_items=[
        order_item(1, key, units, discount=discount)
        for key, units, discount in zip(
            [1, 1, 1, 2, 2, 3, 3], "1141244", "0 .5 1 0 0 0 1".split()
        )
    ],
)
BASKETS = [
    order_item(n, item)
    for n, items in enumerate([(1, 2, 3, 3)] * 3 + [(1, 4), (5,)])
    for item in items
]
register_example(
    jobs.products_bought_together,
    [
        (1, 2, 3, 0.75, 1.0, 1.25),
        (1, 3, 3, 0.75, 1.0, 1.25),
        (2, 3, 3, 1.0, 1.0, 5 / 3),
    ],
    order_items=BASKETS,
)
register_example(
    jobs.frequent_product_sets,
    [(a, b, None, None, 2, 3) for a, b in [(1, 2), (1, 3), (2, 3)]]
    + [(1, 2, 3, None, 3, 3)],
    options={"min_orders": 3},
    order_items=BASKETS,
)

# Stock and shipping

register_example(
    jobs.stock_valuation,
    [(1, 1, 9, 50.0, 4, 30.0)],
    products=[product(1), product(2), product(3, price="0")],
    stocks=[(1, 1, "2"), (1, 2, "3"), (1, 3, "4"), (1, 9, "5")],
    order_items=[order_item(1, 1), order_item(1, 2, 0)],
)
register_example(
    jobs.store_stock_gaps,
    [(1, 1, 2, "sold_out", 2, 4), (1, 2, 1, "not_carried", None, None)],
    stores=list(map(store, (1, 2, 3))),
    stocks=[
        (1, 1, "0"),
        (3, 1, "4"),
        (2, 1, "4"),
        (9, 1, "8"),
        (2, 2, "0"),
        (1, 3, "1"),
    ],
    customer_orders=[order(1, "2024-10-03"), order(2, "2024-10-02")],
    order_items=[
        order_item(1, 1, 2),
        order_item(1, 2),
        order_item(1, 3),
        order_item(2, 1),
        order_item(2, 4),
    ],
)
register_example(
    jobs.shipping_performance,
    [
        (1, day("2024-01-01"), 5, 4, 1, 2.5, 1, 7),
        (None, day("2024-01-01"), 1, 0, 0, None, None, None),
    ],
    customer_orders=[
        *(
            order(n, "2024-01-02 18:00:00", "2024-01-04", f"2024-01-0{n}")
            for n in (1, 2, 3, 4, 9)
        ),
        order(0, "2024-01-02", at=None),
    ],
)
register_example(
    jobs.open_order_backlog,
    [
        (1, day(f"2024-01-0{n}"), *counts)
        for n, counts in enumerate([(1, 0), (2, 1), (1, 0)], 1)
    ],
    options={"first_day": day("2024-01-01"), "last_day": day("2024-01-03")},
    customer_orders=[
        order(1, "2023-06-01", "2024-01-01", "2024-01-03 20:00:00"),
        order(2, "2024-01-02", None, "never"),
        order(3, "2024-01-01", status="cancelled "),
        order(4, "2024-01-02", None, "2024-01-02"),
    ],
)
register_example(
    jobs.open_order_allocation,
    [
        (3, 1, 1, 2, 2, 0, False),
        (3, 2, 1, 1, 0, 1, False),
        (1, 1, 1, 2, 2, 0, True),
        (2, 1, 1, 2, 1, 1, False),
    ],
    stocks=[(1, 1, "2"), (1, 1, "3"), (2, 2, "9")],
    customer_orders=[
        order(3, "2024-12-30"),
        order(1, "2024-12-30 08:00:00", None, "2025-01-01"),
        order(2, "2024-12-30 08:00:00"),
        order(4, "2024-01-01", None, "2024-12-31"),
    ],
    order_items=[order_item(key, 1) for key in (1, 2, 3, 4)] * 2 + [order_item(3, 2)],
)

# Customers and staff

register_example(
    jobs.customer_cohort_retention,
    [(day("2023-12-01"), 0, 2, 2, 2, 1.0), (day("2023-12-01"), 2, 1, 2, 2, 0.5)],
    customer_orders=[
        order(1, "2023-12-31"),
        order(2, "2023-12-01", buyer=2),
        order(3, "2024-02-01"),
        order(4, "2024-02-29"),
    ],
)
CUSTOMER_ROWS = [
    customer(1, "a@x", "555 0100", first="al", street="1 Row", city="Eastby"),
    customer(2, " A@X", "(555) 0101", first="bo", street="2 Row"),
    customer(3, "none@x", "555-0101", first=" "),
    customer(4, "none@x", "555"),
    customer(5, "none@x", "555"),
]
register_example(
    jobs.customer_identity_groups,
    [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1)],
    options={"placeholder_above": 2},
    customers=CUSTOMER_ROWS,
)
register_example(
    jobs.merge_duplicate_customers,
    [
        (1, 3, "Bo", "Vel", "a@x", "555-0101", "1 Row", "Eastby", None, None, 2),
        *((key, 1, "Cy", "Vel", *[None] * 6, 0) for key in (4, 5)),
    ],
    options={"placeholder_above": 2},
    customers=CUSTOMER_ROWS * 2,
    customer_orders=[order(key, "soon", buyer=key) for key in (2, 3, 3, 9)],
)
STAFF_ROWS = [
    staff(1),
    staff(2, 1),
    staff(3, 7),
    staff(3, 2),
    staff(4, 9),
    staff(5, 6),
    staff(6, 5),
]
register_example(
    jobs.staff_reporting_chains,
    [
        (1, None, "ok", 1, 0),
        (2, 1, "ok", 1, 1),
        (3, 2, "ok", 1, 2),
        (4, 9, "broken", 4, 0),
    ]
    + [(5, 6, "loop", None, None), (6, 5, "loop", None, None)],
    staffs=STAFF_ROWS,
)
register_example(
    jobs.manager_team_sales,
    [
        (1, 3, 0.0, 2, 30.0),
        (2, 2, 0.0, 1, 30.0),
        (3, 1, 30.0, 1, 30.0),
        (4, 1, 0.0, 0, 0.0),
    ]
    + [(5, 2, 50.0, 1, 50.0), (6, 2, 0.0, 1, 50.0)],
    staffs=STAFF_ROWS,
    customer_orders=[order(key, "soon", seller=key) for key in (1, 3, 5, 9)],
    order_items=[order_item(key, 1, key) for key in (3, 5, 9)],
)


@pytest.fixture(scope="module")
def results(run_ahead, spark):
    empty_source = make_source(spark, **make_empty_tables())

    def run_example(job):
        example = EXAMPLES[job]
        source = empty_source | make_source(spark, **example.tables)
        return (
            getattr(jobs, job)(spark, source, **example.options)
            .where(example.where)
            .collect()
        )

    return run_ahead("test_job_gives_the_rows_worked_out_by_hand", run_example)


def normalize_rows(rows):
    rounded = (
        tuple(round(v, 9) + 0 if isinstance(v, float) else v for v in row)
        for row in rows
    )
    return sorted(rounded, key=repr)


@pytest.mark.parametrize("job", EXAMPLES)
def test_job_gives_the_rows_worked_out_by_hand(request, results, job):
    assert normalize_rows(results[request.node.name].result()) == normalize_rows(
        EXAMPLES[job].expected
    )
