"""Data quality reports for the hotel CSV files, based on a table of their numbered lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoenrich.functions.columns import first_matching_label
from geoenrich.functions.coordinates import DECIMAL_PATTERN
from geoenrich.functions.csv_lines import (
    field_count,
    has_unclosed_quote,
    parse_integer,
    parse_fields,
)
from geoenrich.functions.text import is_blank
from geoenrich.operators.joins import skew_join
from geoenrich.sources.hotel_csv import COLUMNS

# Ordered narrowest to widest. A column takes the widest type required by any of its values.
_TYPES = ["int", "bigint", "double", "string"]


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return lines that a permissive read would skip, pad or truncate, with the `reason`.

    The first line of each file is its header and is not checked.
    """
    line = F.col("line_text")
    reason = first_matching_label(
        {
            "blank": is_blank(line),
            "header": line == F.col("header"),
            "open_quote": has_unclosed_quote(line),
            "too_few_fields": field_count(line) < len(COLUMNS),
            "too_many_fields": field_count(line) > len(COLUMNS),
            "bad_id": parse_integer(parse_fields(line, COLUMNS)["id"]).isNull(),
        }
    )
    classified_lines = _join_lines_with_headers(lines).select(
        "file_name", "line_no", reason.alias("reason"), line
    )
    return classified_lines.filter(F.isnotnull("reason"))


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type and count non-null values (`filled`) for each file and column.

    The file name '*' denotes all files combined. Columns with no values default to string.
    """
    line = F.col("line_text")
    data_lines = _join_lines_with_headers(lines).filter(
        ~is_blank(line) & ~line.eqNullSafe(F.col("header"))
    )
    records = data_lines.select(
        "file_name", F.inline(F.array(parse_fields(line, COLUMNS)))
    )
    # Add a row of nulls per file so that files with no records still appear in the result.
    files = lines.select("file_name").distinct()
    file_stats = (
        records.unionByName(files, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            *(
                _column_stats_struct(name, F.count(name), F.max(_width(F.col(name))))
                for name in COLUMNS
            )
        )
    )
    overall_stats = file_stats.agg(
        F.lit("*").alias("file_name"),
        *(
            _column_stats_struct(name, F.sum(f"{name}.filled"), F.max(f"{name}.width"))
            for name in COLUMNS
        ),
    )
    column_stats = file_stats.unionByName(overall_stats).unpivot(
        "file_name", COLUMNS, "column_name", "tally"
    )
    return column_stats.select(
        "file_name",
        "column_name",
        F.coalesce("tally.filled", F.lit(0)).alias("filled"),
        F.coalesce(F.get(F.lit(_TYPES), "tally.width"), F.lit("string")).alias(
            "inferred_type"
        ),
    )


def _join_lines_with_headers(lines: DataFrame) -> DataFrame:
    is_header = F.col("line_no") == 1
    headers = lines.filter(is_header).select(
        "file_name", F.col("line_text").alias("header")
    )
    return skew_join(lines.filter(~is_header), headers, ["file_name"], "left")


def _column_stats_struct(
    name: str, non_null_count: Column, type_index: Column
) -> Column:
    return F.struct(non_null_count.alias("filled"), type_index.alias("width")).alias(
        name
    )


def _width(value: Column) -> Column:
    """Return the `_TYPES` index of the narrowest type that fits `value`, or null for null input."""
    return (
        F.when(parse_integer(value, "int").isNotNull(), 0)
        .when(parse_integer(value).isNotNull(), 1)
        .when(
            value.rlike(DECIMAL_PATTERN) | value.isin("NaN", "Infinity", "-Infinity"), 2
        )
        .when(value.isNotNull(), 3)
    )
