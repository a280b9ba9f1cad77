"""Read and write narratives as human-readable text files that round-trip losslessly through Spark.

Each file holds many records to avoid the small files problem. A record is one line of JSON metadata followed by
the text, terminated by the ASCII record separator. The files are splittable like any line-delimited file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.sources.folders import output_writer

SEPARATOR = "\x1e"

# Escape sequences for the escape character and the record separator.
_ESCAPES = (("\x1b", "\x1be"), (SEPARATOR, "\x1bs"))


def write_texts(
    df: DataFrame,
    folder: str,
    text_col: str = "narrative",
    partition_by: str | None = None,
) -> DataFrame:
    """Overwrite a folder with one text record per row, with the other columns as metadata, and read them back."""
    metadata_df = df.drop(text_col)
    body = F.col(text_col)
    for char, escaped in _ESCAPES:
        body = F.replace(body, F.lit(char), F.lit(escaped))
    record = F.concat_ws("\n", F.to_json(F.struct(*metadata_df.columns)), body)
    partition_cols = [partition_by] if partition_by else []
    writer = output_writer(df.select(record, *partition_cols), folder)
    writer.partitionBy(*partition_cols).text(folder, lineSep=SEPARATOR)
    return read_texts(df.sparkSession, folder, metadata_df.schema, text_col).select(
        *df.columns
    )


def read_texts(
    spark: SparkSession,
    folder: str,
    metadata_schema: StructType | str,
    text_col: str = "narrative",
) -> DataFrame:
    """Read the records written by `write_texts`, returning the full text and the `metadata_schema` columns."""
    records = spark.read.text(folder, lineSep=SEPARATOR, recursiveFileLookup=True)
    parts = F.split("value", "\n", 2)
    body = F.get(parts, 1)
    for char, escaped in reversed(_ESCAPES):
        body = F.replace(body, F.lit(escaped), F.lit(char))
    return records.select(
        F.inline(F.array(F.from_json(F.get(parts, 0), metadata_schema))),
        body.alias(text_col),
    )


def read_whole_files(
    spark: SparkSession, path: str, text_col: str = "narrative"
) -> DataFrame:
    """Read each file as one row with its `file_name`, for narratives that were saved or edited manually.

    Multi-record files from `write_texts` are rejected, since one valid record would let the whole file pass validation.
    """
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    if not files.filter(files.value.contains(SEPARATOR)).isEmpty():
        raise ValueError(
            f"{path} holds files of many saved texts, which have to be read text by text"
        )
    return files.select("_metadata.file_name", files.value.alias(text_col))
