"""Strict parsing of CSV deliveries whose files differ in column order, quoting and null tokens.

Spark's CSV reader applies one column order to all files and silently repairs malformed quoting.
This module stages files as a table of lines (`line_id`, `file_name`, `line`), then validates each line
against its own file's header. Multiline records are not supported, which keeps large files splittable.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.functions.columns import any_of, evaluate_once, make_struct
from tillbook.functions.parsing import parse_field, invalid_value_reason
from tillbook.operators.joins import lookup
from tillbook.schema import Field, TableSpec
from tillbook.sources import folders

# Field values treated as null, whether quoted or not.
NULL_TOKENS = ("", "NULL", "NA", "N/A")

# Column types, ordered from narrowest to widest.
INFERRED_TYPES = ("unknown", "integer", "number", "text")

# Matches one RFC 4180 field. Possessive quantifiers keep matching time linear in the line length.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


class CsvLoadResult(NamedTuple):
    accepted: DataFrame
    rejected: DataFrame


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the UTF-8 files under a folder as a table of lines. `file_name` is the path relative to the folder.

    `line_id` sorts by file name, then by position in the file. The result is materialised because the generated
    IDs depend on how the scan is partitioned.
    """
    raw_df = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
    path = F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )
    prefix = folders.qualified_path(spark, folder) + "/"
    file_name = F.when(
        path.startswith(prefix), F.substr(path, F.lit(len(prefix) + 1))
    ).otherwise(path)
    line_id = make_struct(
        file=file_name,
        block=F.col("_metadata.file_block_start"),
        number=F.monotonically_increasing_id(),
    )
    return folders.spooled(
        raw_df.select(
            line_id.alias("line_id"),
            file_name.alias("file_name"),
            raw_df.value.alias("line"),
        )
    )


def filter_table_lines(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the lines from files in the subfolder named after the table."""
    return lines.filter(F.col("file_name").startswith(f"{spec.name}/"))


def read_folder(
    spark: SparkSession,
    folder: str,
    spec: TableSpec,
    output_dir: str,
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> CsvLoadResult:
    """Parse a folder of CSV files against `spec`, writing accepted and rejected records to `output_dir`."""
    return load(read_lines(spark, folder), spec, output_dir, null_tokens)


def load(
    lines: DataFrame,
    spec: TableSpec,
    output_dir: str,
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> CsvLoadResult:
    """Parse lines in one pass and write them to the `outcome=accepted` and `outcome=rejected` partitions."""
    is_rejected = F.col("reason").isNotNull()
    outcome = F.when(is_rejected, "rejected").otherwise("accepted")
    parsed_df = parse_typed_lines(lines, spec, null_tokens).withColumn(
        "line", F.when(is_rejected, F.col("line"))
    )
    stored_df = folders.publish(
        parsed_df.withColumn("outcome", outcome), output_dir, partition_by="outcome"
    )
    return CsvLoadResult(
        accepted=stored_df.filter(stored_df.outcome == "accepted").select(
            "line_id", "file_name", *spec.columns
        ),
        rejected=stored_df.filter(stored_df.outcome == "rejected").select(
            "line_id", "file_name", "line", "reason"
        ),
    )


def parse_lines_as_text(
    lines: DataFrame, spec: TableSpec, null_tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Parse data lines into string-typed staging rows, with any structural error in `fault`.

    If a file omits a column that has a default, the default is applied and its rows are flagged as `defaulted`.
    """
    records, raw_values = _extract_field_texts(lines, spec, null_tokens)
    omitted = {
        field: F.get("indexes", i) < 0
        for i, field in enumerate(spec.fields)
        if field.default is not None
    }
    for field, is_omitted in omitted.items():
        raw_values[field] = F.when(is_omitted, str(field.default)).otherwise(
            raw_values[field]
        )
    values = [raw.alias(field.name) for field, raw in raw_values.items()]
    return records.select(
        "line_id",
        "file_name",
        "line",
        "fault",
        any_of(omitted.values()).alias("defaulted"),
        *values,
    )


def parse_typed_lines(
    lines: DataFrame, spec: TableSpec, null_tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Parse data lines into typed columns, with a rejection `reason` for invalid rows.

    Columns match by exact name. Undeclared columns are ignored, missing ones are null, and values are not trimmed.
    """
    records, raw_values = _extract_field_texts(lines, spec, null_tokens)
    parse_errors = [
        F.when(
            raw.isNotNull() & F.isnull(field.name),
            f"{field.name} {invalid_value_reason(field)}",
        )
        for field, raw in raw_values.items()
        if not field.is_text
    ]
    return records.withColumns(
        {field.name: parse_field(raw, field) for field, raw in raw_values.items()}
    ).select(
        "line_id",
        "file_name",
        "line",
        F.coalesce("fault", *parse_errors).alias("reason"),
        *spec.columns,
    )


def _extract_field_texts(
    lines: DataFrame, spec: TableSpec, null_tokens: Sequence[str]
) -> tuple[DataFrame, dict[Field, Column]]:
    """Return the data lines and a mapping from each declared field to an expression for its raw string value."""
    headers = _parse_headers(lines).withColumn(
        "indexes", F.array(*map(_header_index, spec.columns))
    )
    raw_values = F.transform(
        "indexes",
        lambda index: _replace_null_tokens(F.get("fields", index), null_tokens),
    )
    records = _split_lines(lines, folders.spooled(headers)).withColumn(
        "texts", raw_values
    )
    return records, {field: F.get("texts", i) for i, field in enumerate(spec.fields)}


def infer_columns(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values, and count nulls, for each column of each file."""
    headers = folders.spooled(_parse_headers(lines))
    fields_df = _valid_records(lines, headers).select(
        "file_name", F.posexplode("fields").alias("index", "field")
    )
    value = _replace_null_tokens(F.col("field"))
    type_index = (
        F.when(value.isNull(), INFERRED_TYPES.index("unknown"))
        .when(value.rlike(r"\A[+-]?[0-9]+\z"), INFERRED_TYPES.index("integer"))
        .when(value.rlike(r"\A[+-]?[0-9]+\.[0-9]+\z"), INFERRED_TYPES.index("number"))
        .otherwise(INFERRED_TYPES.index("text"))
    )
    profile = (
        fields_df.withColumn("type", type_index)
        .groupBy("file_name", "index")
        .agg(
            F.max("type").alias("widest"),
            F.count("*").alias("record_count"),
            F.count_if(F.col("type") == INFERRED_TYPES.index("unknown")).alias(
                "null_count"
            ),
        )
    )
    columns = headers.select(
        "file_name", F.posexplode("names").alias("index", "column_name")
    )
    return (
        columns.join(profile, ["file_name", "index"], "left")
        .fillna(0)
        .select(
            "file_name",
            (F.col("index") + 1).alias("position"),
            "column_name",
            F.lit(list(INFERRED_TYPES))[F.col("widest")].alias("inferred_type"),
            "record_count",
            "null_count",
        )
    )


def summarise_default_usage(lines: DataFrame, field: Field) -> DataFrame:
    """Count defaulted, supplied, null and invalid values per file for a column that has a default.

    The default applies only when a file omits the column; an explicit null is still a constraint violation.
    `default_valued_rows` counts records whose final value equals the default, whether supplied or defaulted.
    """
    headers = folders.spooled(
        _parse_headers(lines).withColumn("index", _header_index(field.name))
    )
    has_column = F.col("index") >= 0
    raw_value = _replace_null_tokens(F.get("fields", "index"))
    value = F.when(has_column, parse_field(raw_value, field)).otherwise(field.default)
    counts = (
        _valid_records(lines, headers)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("record_count"),
            F.count_if(~has_column).alias("defaulted_rows"),
            F.count_if(has_column & value.isNotNull()).alias("given_rows"),
            F.count_if(has_column & raw_value.isNull()).alias("null_rows"),
            F.count_if(raw_value.isNotNull() & value.isNull()).alias("unfit_rows"),
            F.count_if(value == field.default).alias("default_valued_rows"),
        )
    )
    return (
        headers.select("file_name", has_column.alias("has_column"))
        .join(counts, "file_name", "left")
        .fillna(0)
    )


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return one header row per file. `names` is null if the first line is empty or malformed."""
    if isinstance(lines.schema["line_id"].dataType, StructType):
        # `read_lines` records each line's block offset, and the header can only be in a file's first block.
        lines = lines.filter(F.col("line_id.block") == 0)
    first_lines = lines.groupBy("file_name").agg(
        F.min("line_id").alias("header_id"), F.min_by("line", "line_id").alias("line")
    )
    header = _strip_carriage_return(F.col("line"))
    column_names = F.when(header != "", _parse_fields(header))
    return (
        first_lines.withColumn("is_crlf", F.col("line").endswith("\r"))
        .withColumn("names", column_names)
        .drop("line")
    )


def _split_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Split non-empty data lines into `fields`, with any structural error in `fault`."""
    data_lines = (
        lookup(lines, headers, "file_name", "inner")
        .withColumn("line", _strip_carriage_return(F.col("line")))
        .filter((F.col("line_id") != F.col("header_id")) & (F.col("line") != ""))
    )
    structural_error = (
        F.when(F.col("names").isNull(), "invalid_header")
        .when(F.col("fields").isNull(), "broken_quoting")
        .when(F.size("fields") != F.size("names"), "field_count")
    )
    return data_lines.select(
        "*", evaluate_once(fields=_parse_fields(F.col("line")))
    ).withColumn("fault", structural_error)


def _valid_records(lines: DataFrame, headers: DataFrame) -> DataFrame:
    return _split_lines(lines, headers).filter(F.col("fault").isNull())


def _strip_carriage_return(line: Column) -> Column:
    """Strip a trailing carriage return only if the file's header also has a CRLF line ending."""
    return F.when(
        F.col("is_crlf") & line.endswith("\r"), F.left(line, F.length(line) - 1)
    ).otherwise(line)


def _parse_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    is_valid = line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        is_valid, F.transform(raw_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    unquoted = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def _replace_null_tokens(
    field: Column, null_tokens: Sequence[str] = NULL_TOKENS
) -> Column:
    return F.when(~field.isin(*null_tokens), field)


def _header_index(name: str) -> Column:
    """Return a column's zero-based index in the header, or -1 if it is missing."""
    return (F.coalesce(F.array_position("names", name), F.lit(0)) - 1).cast("int")
