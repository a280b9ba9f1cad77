"""Read and write findings documents: nested JSON in files, flattened to one row per document in Spark."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.functions.columns import all_of, evaluate_once
from tillbook.functions.dates import is_year_month
from tillbook.sources.folders import output_writer

# Maps each flattened column to its JSON path and data type.
LAYOUT = {
    "cleaned_revenue": ("cleaned_total_revenue_inr", "double"),
    "raw_revenue": ("raw_total_revenue_inr", "double"),
    "delta": ("duplicate_reconciliation_delta_inr", "double"),
    "rates": ("return_rate_by_payment", "map<string, double>"),
    "segment_method": ("highest_risk_segment.payment_method", "string"),
    "segment_tier": ("highest_risk_segment.city_tier", "int"),
    "segment_rate": ("highest_risk_segment.return_rate_pct", "double"),
    "true_peak_month": ("true_peak_month.month", "string"),
    "true_peak_revenue": ("true_peak_month.revenue_inr", "double"),
    "inflated_month": ("outlier_inflated_month.month", "string"),
    "apparent_revenue": ("outlier_inflated_month.apparent_revenue_inr", "double"),
    "corrected_revenue": ("outlier_inflated_month.corrected_revenue_inr", "double"),
}

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def write_findings(
    findings: DataFrame, folder: str, by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a folder with the findings as JSON Lines, keeping explicit nulls, and read them back."""

    def build_field(source: str | dict[str, str]) -> Column:
        return (
            F.col(source)
            if isinstance(source, str)
            else F.struct(*(F.col(source[name]).alias(name) for name in source))
        )

    documents = findings.select(
        *by,
        *(
            build_field(source).alias(name)
            for name, source in _document_layout().items()
        ),
    )
    output_writer(documents, folder).json(folder, ignoreNullFields=False)
    return read_findings(
        findings.sparkSession,
        folder,
        keys=StructType([findings.schema[key] for key in by]),
    )


def read_findings(
    spark: SparkSession,
    path: str,
    keys: StructType | None = None,
    indented: bool = False,
) -> DataFrame:
    """Read findings and any grouping `keys` from JSON Lines, or from one document per file if `indented` is set."""
    keys = keys or StructType()
    schema = StructType(
        [*keys.fields, *StructType.fromDDL(_build_json_schema("string")).fields]
    )
    documents = spark.read.schema(schema).json(path, multiLine=indented)
    return documents.select(
        *keys.names,
        *(F.col(json_path).alias(name) for name, (json_path, _) in LAYOUT.items()),
    )


def drop_null_rates(findings: DataFrame) -> DataFrame:
    """Drop the null rates of unused payment methods, so they do not make written findings incomplete."""
    return findings.withColumn(
        "rates", F.map_filter("rates", lambda _, rate: rate.isNotNull())
    )


def parse_documents(
    documents: DataFrame, json_col: str = "findings_json", own: bool = False
) -> DataFrame:
    """Parse untrusted JSON, adding a `status` and the flattened findings. Malformed input never fails the job.

    A document is `corrupt` unless it is a single well-formed JSON object. It is `complete` if every `LAYOUT` field
    is present with the expected type, the months are valid and COD has a rate. Otherwise it is `incomplete`.
    Findings are null unless the document is complete. Set `own` for documents written by this library,
    in which null rates are treated as absent.
    """
    # Spark coerces any JSON value to a string, so read string fields as variants to preserve their original type.
    document = F.from_json(
        json_col,
        _build_json_schema("variant") + ", misfit string",
        {**_STRICT_JSON, "columnNameOfCorruptRecord": "misfit"},
    )
    parsed = evaluate_once(
        is_object=_is_json_object(F.col(json_col)), document=document
    )
    flat_df = documents.select("*", parsed).withColumns(
        {
            name: _to_finding_column(F.col(f"document.{json_path}"), data_type)
            for name, (json_path, data_type) in LAYOUT.items()
        }
    )
    if own:
        flat_df = drop_null_rates(flat_df)
    status = (
        F.when(~F.col("is_object"), "corrupt")
        .when(F.col("document.misfit").isNull() & is_complete(), "complete")
        .otherwise("incomplete")
    )
    finding_cols = [
        F.when(F.col("status") == "complete", F.col(name)).alias(name)
        for name in LAYOUT
    ]
    return flat_df.select("*", evaluate_once(status=status)).select(
        *documents.columns, "status", *finding_cols
    )


def get_complete_findings(documents: DataFrame) -> DataFrame:
    """Return the `report_id` and flattened findings of each complete document."""
    return (
        parse_documents(documents)
        .filter(F.col("status") == "complete")
        .select("report_id", *LAYOUT)
    )


def is_complete() -> Column:
    """Return whether every finding in a flattened row is present and valid. The result is never null."""

    def is_finite(value: Column) -> Column:
        return F.abs(value) < float("inf")

    presence_checks = [
        is_finite(F.col(name)) if data_type == "double" else F.col(name).isNotNull()
        for name, (_, data_type) in LAYOUT.items()
    ]
    month_checks = [
        is_year_month(F.col(name)) for name in ("true_peak_month", "inflated_month")
    ]
    rate_checks = [
        F.map_contains_key("rates", "COD"),
        F.forall(F.map_values("rates"), is_finite),
    ]
    return all_of([*presence_checks, *month_checks, *rate_checks]).eqNullSafe(True)


def _to_finding_column(value: Column, data_type: str) -> Column:
    """Convert a parsed field to its flattened column, keeping the last value for duplicate map keys."""
    if data_type == "string":
        return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))
    if data_type.startswith("map"):
        entries = F.reverse(F.map_entries(value))
        deduplicated = F.filter(
            entries,
            lambda entry, index: F.array_position(entries.key, entry.key) == index + 1,
        )
        has_duplicate_keys = F.array_distinct(entries.key) != entries.key
        return F.when(has_duplicate_keys, F.map_from_entries(deduplicated)).otherwise(
            value
        )
    return value


def _is_json_object(text: Column) -> Column:
    """Return whether a string is exactly one JSON object.

    The parser ignores trailing content after the first value. To detect it, the input is wrapped in an array
    followed by a checksum that the input cannot forge. The checksum is the second and last element only if
    exactly one valid value precedes it.
    """
    checksum = F.xxhash64(text).cast("string")
    elements = F.from_json(
        F.concat(F.lit("["), text, F.lit(', "'), checksum, F.lit('"]')),
        "array<string>",
        _STRICT_JSON,
    )
    starts_with_brace = F.btrim(text, F.lit(" \t\r\n")).startswith("{")
    return (
        starts_with_brace & (F.slice(elements, 2, 2) == F.array(checksum))
    ).eqNullSafe(True)


def _document_layout() -> dict[str, str | dict[str, str]]:
    """Invert `LAYOUT`, mapping each top-level JSON field to its column, or to a dict of nested fields to columns."""
    fields: dict = {}
    for column, (json_path, _) in LAYOUT.items():
        parent, _, child = json_path.partition(".")
        fields[parent] = {**fields.get(parent, {}), child: column} if child else column
    return fields


def _build_json_schema(string_type: str) -> str:
    def to_ddl_type(source: str | dict[str, str]) -> str:
        if isinstance(source, dict):
            return (
                "struct<"
                + ", ".join(
                    f"{name}: {to_ddl_type(column)}" for name, column in source.items()
                )
                + ">"
            )
        data_type = LAYOUT[source][1]
        return string_type if data_type == "string" else data_type

    return ", ".join(
        f"{name} {to_ddl_type(source)}" for name, source in _document_layout().items()
    )
