"""Split CSV files into records using multiple tasks per file, including multiline records.

Files are always read as lines. Whether a line starts inside a quoted field depends on all preceding
lines, but each line can only preserve, toggle or reset the quote state. A running count over the
lines that toggle or reset it identifies the multiline records, and only their lines are shuffled
for merging.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    when,
)

from shelfgate.functions.csv_text import ends_inside_quotes
from shelfgate.functions.measures import zero_if_null
from shelfgate.operators.frames import compute_once
from shelfgate.operators.joins import join_dimension
from shelfgate.operators.sequences import (
    partition_and_order,
    next_value,
    previous_value,
    sum_preceding,
)
from shelfgate.workspace import materialize


def read_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read LF-delimited lines as `text`, with their `file` and the sort keys `block` and `place`."""
    return spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("place"),
        col("value").alias("text"),
    )


def merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Merge lines separated by quoted line breaks. An unterminated quote merges no lines."""
    # `place` depends on how the files are split, so materialize it to keep the values stable.
    materialized_df = materialize(lines_df)
    numbered_df = _assign_line_numbers(materialized_df)
    parts_df = materialize(_find_multiline_record_parts(numbered_df))
    tagged_df = join_dimension(
        numbered_df, parts_df, ["file", "place"], "left", keys_like=materialized_df
    )
    ordered_lines = sort_array(collect_list(struct("place", "text")))["text"]
    lines_by_record = tagged_df.dropna(subset=["first"]).groupBy("file", "first")
    merged_df = lines_by_record.agg(
        F.min("block"), F.min("place"), array_join(ordered_lines, "\n")
    )
    return (
        tagged_df.where(isnull("first"))
        .select(*lines_df.columns)
        .union(merged_df.drop("first"))
    )


def _assign_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Replace `place` with the line number within the file."""
    blocks_df = lines_df.groupBy("file", "block").agg(
        F.max("place").alias("last"), count("*").alias("lines")
    )
    running_count = F.sum("lines").over(Window.partitionBy("file").orderBy("block"))
    offsets_df = materialize(
        blocks_df.select("file", "block", (running_count - col("last")).alias("shift"))
    )
    joined_df = join_dimension(lines_df, offsets_df, ["file", "block"])
    return joined_df.withColumn("place", col("place") + col("shift")).drop("shift")


def _find_multiline_record_parts(lines_df: DataFrame) -> DataFrame:
    """Map each line of a multiline record, by `file` and `place`, to the record's `first` line."""
    text = col("text")
    quote_flags = {
        "opens": ends_inside_quotes(text),
        "stays": ends_inside_quotes(concat(lit('"'), text)),
    }
    quoted_df = compute_once(lines_df.where(text.contains('"')), quote_flags).drop(
        "text", "block"
    )
    opens_quote = col("opens")
    stays_quoted = col("stays")
    # Subtract the preceding toggle count from each reset, so that adding a later line's toggle
    # count yields that line's quote state.
    reset_offset = when(
        opens_quote == stays_quoted, opens_quote.cast("int") - col("flips")
    )
    quote_states = (
        partition_and_order(
            quoted_df.where(opens_quote | ~stays_quoted), ["file"], ["place"]
        )
        .scan(flips=sum_preceding((opens_quote & ~stays_quoted).cast("int")))
        .scan(reset=previous_value(reset_offset))
    )
    starts_in_quotes = (zero_if_null("reset") + col("flips")) % 2 == 1
    boundaries = quote_states.where(
        when(starts_in_quotes, ~stays_quoted).otherwise(opens_quote)
    )
    spans_df = boundaries.scan(last=next_value(col("place"))).rows.where(
        ~starts_in_quotes
    )
    line_numbers = explode(sequence("place", "last"))
    return spans_df.select("file", "place", line_numbers).toDF("file", "first", "place")
