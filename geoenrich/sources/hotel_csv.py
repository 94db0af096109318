"""Ingestion of raw hotel data: a directory of CSV files with headers, one hotel per line."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoenrich import schemas
from geoenrich.functions.csv_lines import parse_integer, split_fields, parse_fields
from geoenrich.operators.joins import skew_join
from geoenrich.sources.storage import materialize, stage

COLUMNS = schemas.names(schemas.HOTEL)

# A line with this prefix always has a valid ID, so the scan for rejects can skip parsing it.
_PLAIN_ID = r"^\d{1,18},"
_RESERVED_OUTPUT_COLUMNS = {
    *schemas.names(schemas.CELL_DAY),
    "year",
    "month",
    "day",
    "folder",
}


def land_hotels(
    spark: SparkSession, folder: str, staged: str, rejects: str
) -> DataFrame:
    """Stage the lines that start with a 64-bit integer ID as Parquet and return the staged table.

    Fields are mapped to `COLUMNS` by position, and coordinates remain strings. Headers are detected
    by content rather than line number, because exports may be concatenated or split.
    All other lines are written to `rejects` with their source file path.
    """
    lines = _read_text_lines(spark, folder)
    is_header = F.lower(F.concat_ws(",", *COLUMNS)) == ",".join(COLUMNS)
    fields = parse_fields(F.col("line"), COLUMNS)
    reject_candidates = _with_fields(
        lines.filter(~F.col("line").rlike(_PLAIN_ID)), fields
    )
    _write_rejects(reject_candidates.filter(~is_header), rejects)
    return _stage_hotels(_with_fields(lines, fields), COLUMNS, staged)


def land_by_header(
    spark: SparkSession,
    folder: str,
    staged: str,
    rejects: str,
    line_end: str | None = None,
) -> DataFrame:
    """Like `land_hotels`, but map columns by each file's header, ignoring order and case.

    Raises ValueError if a header is missing one of `COLUMNS` or has duplicate names. Extra columns
    are kept as strings (see `schemas.map_extra_columns`) and are null for files without them. Set
    `line_end` to the record delimiter if quoted fields may contain other line breaks.
    """
    lines = _read_text_lines(spark, folder, line_end)
    first_blocks = lines.filter("opens_file").withColumn(
        "place", F.monotonically_increasing_id()
    )
    headers = first_blocks.groupBy("file").agg(
        F.min_by("line", "place").alias("header")
    )
    headers = materialize(headers, "headers")
    distinct_headers = (
        headers.groupBy("header")
        .agg(F.min("file"), split_fields(F.col("header")))
        .collect()
    )
    layouts = {
        header: _normalize_column_names(raw_names, file)
        for header, file, raw_names in distinct_headers
    }
    columns = [*COLUMNS, *sorted(set().union(*layouts.values()) - set(COLUMNS))]

    def parse_with_header(header: str) -> Column:
        layout = layouts[header]
        parsed = F.array(parse_fields(F.col("line"), layout))
        aligned = F.transform(
            parsed, lambda fields: _align_fields(fields, layout, columns)
        )
        return F.when(F.col("header") == header, aligned[0])

    records = skew_join(lines, headers, ["file"]).filter(
        F.col("line") != F.col("header")
    )
    fields = F.coalesce(
        *map(parse_with_header, layouts), _align_fields(F.lit(None), [], columns)
    )
    _write_rejects(_with_fields(records, fields), rejects)
    return _stage_hotels(_with_fields(records, fields), columns, staged)


def _normalize_column_names(raw_names: list[str], file: str) -> list[str]:
    """Normalize and validate header names. Reserved or digit-leading ones get a 'hotel_' prefix."""
    names = []
    for raw_name in raw_names:
        name = "_".join(re.findall("[a-z0-9]+", raw_name.lower())) or str(
            len(names) + 1
        )
        if name in _RESERVED_OUTPUT_COLUMNS or name[0].isdigit():
            name = f"hotel_{name}"
        names.append(name if name in COLUMNS else schemas.EXTRA_COLUMN_PREFIX + name)
    if missing := [name for name in COLUMNS if name not in names]:
        raise ValueError(f"the header of {file} lacks {', '.join(missing)}")
    if len(set(names)) < len(names):
        raise ValueError(f"the header of {file} names a column twice")
    return names


def _align_fields(fields: Column, layout: list[str], columns: list[str]) -> Column:
    null = F.lit(None).cast("string")
    return F.struct(
        *((fields[name] if name in layout else null).alias(name) for name in columns)
    )


def _read_text_lines(
    spark: SparkSession, folder: str, line_end: str | None = None
) -> DataFrame:
    return spark.read.text(folder, lineSep=line_end, recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file"),
        (F.col("_metadata.file_block_start") == 0).alias("opens_file"),
        F.col("value").alias("line"),
    )


def _with_fields(lines: DataFrame, fields: Column) -> DataFrame:
    # The generator blocks predicate pushdown on the fields, which would parse each line twice.
    return lines.select("file", "line", F.inline(F.array(fields)))


def _write_rejects(records: DataFrame, rejects: str) -> None:
    invalid_records = records.filter(parse_integer(F.col("id")).isNull())
    invalid_records.select("file", "line").write.mode("overwrite").parquet(rejects)


def _stage_hotels(records: DataFrame, columns: list[str], staged: str) -> DataFrame:
    hotels = records.withColumn("id", parse_integer(F.col("id"))).select(columns)
    return stage(hotels.filter(F.isnotnull("id")), staged)
