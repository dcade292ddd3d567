"""Small sample tables for tests. All names, contact details and invalid values are synthetic."""

import csv
import io
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shelfgate.schema import EXPORTS
from tests.comparison import TABLES

TABLES_BY_NAME = {table.name: table for table in TABLES}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
MAX_ID = 2**63 - 1


def make_arrow_table(name, rows):
    columns = TABLES_BY_NAME[name].columns
    schema = pa.schema(
        (column, _ARROW_TYPES[column_type.stored_type])
        for column, column_type in columns.items()
    )
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def make_source(spark, **tables):
    """Build a mapping of table name to DataFrame from lists of rows."""
    return {
        name: spark.createDataFrame(make_arrow_table(name, rows))
        for name, rows in tables.items()
    }


def write_tables(data_dir, tables):
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), Path(data_dir, f"{name}.parquet"))
    return str(data_dir)


def add_file(data_dir, name, rows):
    """Add a part file to a table directory, simulating a streaming producer."""
    table_dir = Path(data_dir, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    # Spark ignores the file while its name starts with an underscore.
    pq.write_table(make_arrow_table(name, rows), table_dir / "_arriving")
    (table_dir / "_arriving").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def to_csv_text(header, rows, **dialect):
    buffer = io.StringIO()
    csv.writer(buffer, **{"lineterminator": "\n", **dialect}).writerows([header, *rows])
    return buffer.getvalue()


def read_csv_rows(csv_dir):
    """Read a CSV output directory without Spark. Return one header, then the rows in file order."""
    header, rows = None, []
    for file in sorted(Path(csv_dir).glob("part-*.csv")):
        with file.open(newline="", encoding="utf-8") as lines:
            header, *records = csv.reader(lines)
        rows += records
    return [header, *rows]


def make_valid_tables():
    """Return nine export tables that pass every validation rule."""
    contact = ("555 0100", "a@shop.example", "1 Mill Row", "Eastby", "ZK", "01234")
    return {
        "brands": [(1, " o'neil 2wheel"), (2, "Fenwick")],
        "categories": [(1, "Locks"), (2, 'Wheels, 20"')],
        "products": [
            (1, "Chain", 1, 1, "2021", "10.00"),
            (2, "Rim", 2, 2, "2022", "40"),
            (10, "Cable", 2, 1, "2022", "5.5"),
        ],
        "stores": [(1, "East", *contact), (2, "West", *contact)],
        "staffs": [
            (1, "Ana", "Ulm", "ana@shop.example", "555 0101", 1, 1, None),
            (2, "Bo", "Teb", "bo@shop.example", "555 0102", 1, 2, 1),
        ],
        "stocks": [(1, 1, "3"), (2, 1, "0"), (1, 2, "7"), (2, 10, "2.0")],
        "customers": [(1, "Cy", "Vel", *contact), (2, "Di", "Osk", *contact)],
        "customer_orders": [
            (1, 1, "Shipped", "2024-01-05", "2024-01-08", "2024-01-06 09:30:00", 1, 1),
            (2, 2, "Placed", "2024-02-10", "2024-02-12", None, 2, 2),
        ],
        "order_items": [
            (1, 1, 1, "2", "10.00", "0.1"),
            (1, 2, 2, "1", "39.99", "0"),
            (2, 1, 10, "4", "5.50", "0.25"),
        ],
    }


def make_empty_tables():
    return {name: [] for name in TABLES_BY_NAME}


def make_edge_case_tables(seed=0):
    """Generate all tables with nulls, duplicates, conflicts, hot keys, ties, cycles and extreme values."""
    return _EdgeCaseTableGenerator(seed).build()


class _EdgeCaseTableGenerator:
    NAMES = (
        *(
            "Locks",
            "locks\t",
            " LOCKS",
            "",
            " ",
            "NULL",
            "#1",
            "a,b",
            'say "hi"',
            '"',
            "\\",
        ),
        *("two\nlines", "cr\r\nlf", "lone\rreturn", "\xa0vélo\N{IDEOGRAPHIC SPACE}"),
        *("o'neil 29er", "straße", "ßeta", "軽量a", "жук", "🚲x", "～", "long " * 900),
    )
    COUNTS = (
        *(
            "2.0",
            "+3",
            "007",
            " 4\t",
            "1e1",
            "99999999",
            "100000000",
            "2.5",
            "2.00004",
            "-1",
        ),
        *("0", "-0", "two", "", "٣", "1 2", "5d", "NaN", "\x015"),
    )
    PRICES = (
        *(
            "0",
            "-5",
            "$5",
            "1,5",
            "1.5e+02",
            "99999999.9999",
            "1e8",
            "0.00005",
            "0.00004",
            ".",
        ),
        *(
            "5.",
            ".5",
            "999.9",
            "0.12",
            "9.9\xa0",
            "Infinity",
            "1.2.3",
            "12.34565",
            "1e-7",
        ),
    )
    DISCOUNTS = ("1", "1.5", "-0.1", "10%", ".05", "1.00004", "0.0001", "-99999999")
    TIMES = (
        *(
            "2023-02-30",
            "31.01.2023",
            "9999-12-31",
            "1677-12-31",
            "2021-06-01",
            "2025-02-01",
            "",
        ),
        *(
            "2024-1-5",
            "2024-01-05 24:00:00",
            "2024-01-05 10:00",
            " 2024-02-29T23:59:59\t",
        ),
        *(
            "2024-03-10 02:30:00",
            "2024-10-03",
            "2024-10-02 23:59:59",
            "2024-12-31 23:59:59",
        ),
    )
    AUTUMN = datetime(2024, 9, 1)
    EARLIER_YEARS = (datetime(2022, 1, 1), 999)

    def __init__(self, seed):
        self.random = random.Random(seed)
        self.products = [-3, 0, *range(1, 38), MAX_ID]

    def build(self):
        exports = {
            "brands": [(n, self.name()) for n in range(1, 8)],
            "categories": list(enumerate(self.NAMES[:14] + ("Locks",), 1)),
            "products": [self.product(n) for n in self.products],
            "stores": [(n, self.name(), *self.contact(n)) for n in range(1, 8)],
            "staffs": [self.staff(n) for n in range(1, 41)],
            "stocks": [(*self.pair(), self.count(0)) for _ in range(150)],
            "customers": [
                (n, self.name(), self.name(), *self.contact(n)) for n in range(90)
            ],
            "customer_orders": [self.order(n) for n in range(300)],
            "order_items": [line for n in range(310) for line in self.lines(n)],
        }
        feeds = {
            "stock_updates": [self.stock_update(n) for n in range(400)],
            "product_updates": [self.product_update(n) for n in range(200)],
        }
        return (
            {name: self.damaged(rows) for name, rows in exports.items()}
            | {name: rows + rows[::7] + rows[:1] * 40 for name, rows in feeds.items()}
            | {"upload_files": self.upload_files()}
        )

    def mostly(self, default, alternatives, probability=0.12):
        return (
            self.random.choice(alternatives)
            if self.random.random() < probability
            else default
        )

    def damaged(self, rows):
        """Inject duplicates, one heavily duplicated row, key conflicts and rows with nulls."""
        sample_size = max(len(rows) // 15, 1)
        duplicates = self.random.sample(rows, sample_size) + [
            self.random.choice(rows)
        ] * (len(rows) // 3)
        conflicts = [
            (row[0], *rows[0][1:]) for row in self.random.sample(rows[3:], sample_size)
        ]
        rows_with_nulls = []
        for row in self.random.sample(rows, 2 * sample_size):
            null_index = self.random.randrange(len(row))
            rows_with_nulls.append((*row[:null_index], None, *row[null_index + 1 :]))
        all_rows = [
            *rows,
            *duplicates,
            *conflicts,
            *rows_with_nulls,
            (None,) * len(rows[0]),
        ]
        self.random.shuffle(all_rows)
        return all_rows

    def name(self):
        return self.random.choice(self.NAMES)

    def count(self, minimum):
        return self.mostly(str(self.random.randint(minimum, 3)), self.COUNTS)

    def price(self):
        return self.mostly(
            self.random.choice(["9.9", "9.90", "12.25", "20.01"]), self.PRICES
        )

    def product_id(self):
        return self.mostly(1, [*self.products, 77], 0.7)

    def pair(self):
        return self.mostly(1, range(1, 9), 0.6), self.product_id()

    def product(self, product_id):
        year = self.mostly(
            self.random.choice(["2021", "2022"]), [*self.COUNTS, None], 0.3
        )
        foreign_keys = self.random.randint(1, 8), self.random.randint(1, 16)
        return product_id, self.name(), *foreign_keys, year, self.price()

    def contact(self, entity_id):
        """Generate contacts where neighbours in a permutation share a phone or email, forming long match chains."""
        position = entity_id * 37 % 90
        phone = self.mostly(
            f"(555) 010-{position // 2:04}", ["12-34", f"555010{position // 2:04}"]
        )
        email = self.mostly(
            f"p{(position + 1) // 2}@x.example", ["no at", f" P{position}@X.example\t"]
        )
        if position > 64:
            phone = "000 000 0000"
        return (
            phone,
            email,
            self.name(),
            self.name(),
            self.random.choice([" zk", "ßx"]),
            " 01234",
        )

    def staff(self, staff_id):
        manager_overrides = {1: None, 20: 22, 30: 30, 35: 99}
        manager_id = manager_overrides.get(
            staff_id, self.mostly(staff_id - 1, [1], 0.1)
        )
        email = self.mostly(f"s{staff_id}@x.example", ["S1@x.example ", "none"])
        return (
            staff_id,
            self.name(),
            self.name(),
            email,
            None,
            staff_id % 2,
            staff_id % 9,
            manager_id,
        )

    def moment(self, start, days):
        return start + timedelta(
            days=self.random.randrange(days), hours=self.mostly(0, [9, 23])
        )

    def order(self, order_id):
        placed = self.moment(
            *self.mostly((self.AUTUMN, 122), [self.EARLIER_YEARS], 0.7)
        )
        required, shipped = (
            placed + timedelta(self.random.randint(-1, 6)) for _ in range(2)
        )
        timestamps = [
            self.mostly(str(ts), self.TIMES) for ts in (placed, required, shipped)
        ]
        timestamps[2] = self.mostly(timestamps[2], [None])
        status = self.mostly(
            "Shipped", ["Placed", " cancelled\xa0", "CANCELLED", ""], 0.25
        )
        customer_id = self.mostly(1, range(-2, 95), 0.7)
        return (
            order_id,
            customer_id,
            status,
            *timestamps,
            self.mostly(self.pair()[0], [None]),
            order_id % 43,
        )

    def lines(self, order_id):
        basket = [self.product_id() for _ in range(self.random.randrange(4))]
        if order_id % 7 == 0:
            basket += [2, 3, 4, 5]
        if order_id % 100 == 1:
            basket += self.products * 4
        typical_discounts = ["0", "0.05", "0.1", "0.125"]
        return [
            (order_id, item_id % 50, product_id, self.count(1), self.price())
            + (self.mostly(self.random.choice(typical_discounts), self.DISCOUNTS),)
            for item_id, product_id in enumerate(basket, 1)
        ]

    def message(self, index, values, changed_at):
        values = [self.mostly(value, [None], 0.04) for value in values]
        delay = timedelta(seconds=self.random.choice([1, 3600, 3600.000001, 1_300_000]))
        return index * 211 % 401, *values, changed_at, changed_at + delay

    def stock_update(self, index):
        stock_row = *self.pair(), self.mostly(self.count(0), ["0"], 0.3)
        values = *stock_row, self.mostly(False, [True], 0.2)
        return self.message(index, values, self.moment(datetime(2024, 12, 29), 66))

    def product_update(self, index):
        changed_at = self.moment(
            *self.mostly((self.AUTUMN, 60), [self.EARLIER_YEARS], 0.5)
        )
        return self.message(index, self.product(self.product_id()), changed_at)

    def upload_files(self):
        files = [(0, "notes.txt", "not an export"), (0, "Brands.csv", "brand_id\n1\n")]
        for upload_id in range(1, 60):
            for table in EXPORTS:
                if self.random.random() > 0.02:
                    files.append((upload_id, table.file_name, self.body(table)))
        return [
            (file_id, upload_id, name, self.moment(datetime(2025, 1, 1), 9), body)
            for file_id, (upload_id, name, body) in enumerate(files)
        ]

    def body(self, table):
        """Render an export as CSV with random valid formatting, occasionally injecting an error."""
        header = list(table.columns)
        rows = [list(row) for row in make_valid_tables()[table.name]]
        for row in rows:
            row[0] = self.mostly(row[0], [f"{row[0]}.0", f" {row[0]}"])
            if header[1].endswith("_name"):
                row[1] = self.mostly(
                    row[1], [n for n in self.NAMES[6:] if "lone" not in n], 0.4
                )
        self.spoil(header, rows)
        column_order = self.random.sample(range(len(header)), len(header))
        header, *rows = (
            [row[index] for index in column_order] for row in [header, *rows]
        )
        if self.random.random() < 0.3:
            header += ["remark", "", header[0]]
            rows = [
                row + ["x, y", "1", "other"][: self.random.randrange(4)] for row in rows
            ]
        rows += self.mostly([], [[[]], [[], []]]) + self.mostly(
            [], [[[*header, ""]]], 0.03
        )
        quoting = self.random.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        line_ending = self.mostly("\n", ["\r\n"], 0.4)
        text = to_csv_text(header, rows, quoting=quoting, lineterminator=line_ending)
        text = self.mostly("", [BOM, "\n", f"{BOM}\r\n"], 0.3) + text
        return self.mostly(
            self.mostly(text, [text.rstrip("\r\n")]), ["", BOM, "\n\n"], 0.02
        )

    def spoil(self, header, rows):
        fault_type = self.random.randrange(40)
        index = self.random.randrange(len(header))
        if fault_type == 0:
            rows.clear()
        elif fault_type == 1:
            rows.append(rows[0])
        elif fault_type == 2:
            header[index] = self.random.choice(
                [header[index].upper(), f"{header[index]} "]
            )
        elif fault_type == 3:
            header[-1] = "renamed"
        elif fault_type < 7:
            rows[0][index] = self.random.choice(
                ["N/A", "", "-1", "7.5", "1e30", str(2**63)]
            )
