"""Test column expressions against Python's built-in string, decimal and CSV implementations."""

import csv
import io
import random
import re
import sys
import unicodedata
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, transform

from shelfgate.functions import csv_text, measures, text, values
from tests import sample_tables


def apply_to_inputs(spark, function, inputs):
    df = spark.createDataFrame(pa.table({"value": pa.array(inputs, pa.string())}))
    results = df.select(function(col("value"))).toArrow().column(0).to_pylist()
    return dict(zip(inputs, results, strict=True))


def make_random_texts(alphabet, longest, count=3_000):
    rng = random.Random(0)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(0, longest))) for _ in range(count)
    ]


def test_strip_removes_only_surrounding_unicode_whitespace(spark):
    separators = "\x1c\x1d\x1e\x1f"
    whitespace = {chr(n) for n in range(sys.maxunicode) if chr(n).isspace()} - set(
        separators
    )
    assert set(text.WHITE_SPACE) == whitespace
    inputs = make_random_texts(
        [*sorted(whitespace), "a", "é", "\x01", "\N{ZERO WIDTH SPACE}"], 6
    )
    assert apply_to_inputs(spark, text.strip, inputs) == {
        value: value.strip() for value in inputs
    }


def test_title_case_capitalises_every_run_of_letters(spark):
    inputs = make_random_texts("aBßéЖǆﬁŉİ軽 '’-9\n🚲$\\", 10) + [
        "ΟΔΟΣ ΟΔΟΣ",
        "mcVEL-o'dor  29er",
    ]
    assert apply_to_inputs(spark, text.title_case, inputs) == {
        value: value.title() for value in inputs
    }


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (text.clean_name, str.title),
        (text.clean_email, str.lower),
        (text.clean_code, str.upper),
    ],
)
def test_case_conversion_covers_unicode_3_2_letters(spark, function, expected):
    # Python and Spark use different Unicode versions, and new versions can add uppercase mappings to old letters.
    category = unicodedata.ucd_3_2_0.category
    letters = [chr(n) for n in range(0x11000) if category(chr(n)) in ("Lu", "Ll", "Lt")]
    unmapped = [letter for letter in letters if letter.upper() == letter.lower()]
    assert {
        len(result) for result in apply_to_inputs(spark, function, unmapped).values()
    } == {1}
    inputs = [f"{letter}x{letter}x" for letter in letters if letter not in unmapped]
    assert apply_to_inputs(spark, function, inputs) == {
        value: expected(value) for value in inputs
    }
    assert apply_to_inputs(spark, function, [None, " \t"]) == {None: None, " \t": ""}


def parse_reference_number(raw_value):
    if not re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", raw_value.strip(), re.ASCII
    ):
        return None
    number = Decimal(raw_value.strip())
    if number.copy_abs() >= Decimal("99999999.99995"):
        return None
    return number.quantize(Decimal("0.0001"), ROUND_HALF_UP)


def test_numbers_are_parsed_as_exact_decimals(spark):
    inputs = make_random_texts("00159..e-+ ", 8, 8_000) + [
        *(
            "NaN",
            "Infinity",
            "$5",
            "1,5",
            "10%",
            "5d",
            "0x10",
            "1_0",
            "٣",
            "\x015",
            "5\n",
            "\xa05",
        ),
        *(
            "99999999.9999",
            "99999999.99995",
            "100000000",
            "-1e8",
            "000000000007",
            "0.00005",
        ),
        *(
            "1e-999999999",
            "1e999999999",
            "0e999",
            "0." + "0" * 60 + "1e62",
            "1." + "0" * 60 + "1",
        ),
    ]
    numbers = {value: parse_reference_number(value) for value in inputs}
    counts = {
        value: n if n is not None and n % 1 == 0 else None
        for value, n in numbers.items()
    }
    assert apply_to_inputs(spark, values.read_number, inputs) == numbers
    assert apply_to_inputs(spark, values.read_count, inputs) == counts


def test_ids_preserve_64_bit_precision(spark):
    max_id = sample_tables.MAX_ID
    expected = {
        "7": 7,
        "7.0": 7,
        " +7 ": 7,
        "7e2": 700,
        "0.0": 0,
        "-0": 0,
        f"{max_id}.0": max_id,
    }
    expected |= {str(-max_id - 1): -max_id - 1}
    expected |= dict.fromkeys([str(max_id + 1), "7.5", "7.00001", "seven", "", None])
    assert apply_to_inputs(spark, values.read_id, list(expected)) == expected


def test_timestamps_require_strict_format_and_valid_values(spark):
    expected = {
        "2024-02-29": datetime(2024, 2, 29),
        " 2024-03-10 02:30:00\xa0": datetime(2024, 3, 10, 2, 30),
        "1678-01-01T00:00:01": datetime(1678, 1, 1, 0, 0, 1),
        "2261-12-31 23:59:59": datetime(2261, 12, 31, 23, 59, 59),
    }
    invalid_dates = (
        "2023-02-30",
        "31.01.2023",
        "2024-1-5",
        "2024-01",
        "today",
        "",
        None,
    )
    expected |= dict.fromkeys(invalid_dates)
    invalid_times = (
        " 24:00:00",
        " 23:59:60",
        " 10:00",
        " 10:00:00Z",
        " 10:00:00.5",
        "t10:00:00",
    )
    expected |= dict.fromkeys(f"2024-01-05{time}" for time in invalid_times)
    expected |= {
        f"{year:04}-06-01": datetime(year, 6, 1) if 1678 <= year <= 2261 else None
        for year in range(10_000)
    }
    assert apply_to_inputs(spark, values.read_time, list(expected)) == expected


def test_clip_preserves_nulls(spark):
    expected = {"-0.1": 0, "0.25": Decimal("0.25"), "1.5": 1, None: None}
    clipped = apply_to_inputs(
        spark, lambda v: values.clip(values.read_number(v), 0, 1), list(expected)
    )
    assert clipped == expected


def test_rounded_mean_distinguishes_exact_ties_from_near_ties(spark):
    sums_df = spark.sql(
        "SELECT cast(s AS decimal(38, 4)) AS s, n FROM VALUES (0.125, 1), (0.135, 1), (-0.125, 1), "
        "(125000000000.0001, 1000000000000), (1, 0) AS sums (s, n)"
    )
    means = [
        str(mean)
        for (mean,) in sums_df.select(measures.rounded_mean("s", "n")).collect()
    ]
    assert means == ["0.12", "0.14", "-0.12", "0.13", "None"]


def split_file(body):
    return transform(
        csv_text.split_records(body), lambda record: csv_text.split_fields(record)
    )


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_csv_parsing_matches_python_csv_module(spark, quoting, ending):
    rng = random.Random(1)
    fields = make_random_texts([*'a,"\\ é\n', "\r\n"], 5)
    bodies = []
    for _ in range(400):
        header, *rows = (
            rng.sample(fields, rng.randrange(4)) for _ in range(rng.randint(1, 5))
        )
        body = sample_tables.to_csv_text(
            header, rows, quoting=quoting, lineterminator=ending
        )
        bodies += [body, csv_text.BYTE_ORDER_MARK + body.removesuffix(ending)]

    def parse_reference_csv(body):
        lines = io.StringIO(body.removeprefix(csv_text.BYTE_ORDER_MARK), newline="")
        return [record for record in csv.reader(lines) if record]

    assert apply_to_inputs(spark, split_file, bodies) == {
        body: parse_reference_csv(body) for body in bodies
    }


def test_csv_parsing_handles_long_records_and_unescaped_quotes(spark):
    long_field = 'x""\n,' * 200_000
    expected = {
        f'a,"{long_field}"': [["a", long_field.replace('""', '"')]],
        "," * 100_000: [[""] * 100_001],
        '1,Wheel 26"\n2,Wheel 29"\n': [["1", 'Wheel 26"'], ["2", 'Wheel 29"']],
    }
    assert apply_to_inputs(spark, split_file, list(expected)) == expected
