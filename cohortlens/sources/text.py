"""Comma-separated text: write a result with a header, read text into typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortlens.sources.casts import cast_columns, conform_columns

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as UTF-8 CSV with a header row.

    Fields holding a comma, quote or line break are quoted with inner quotes
    doubled; blanks around values are kept. NULL is an empty field.
    """
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def read_csv_typed(spark: SparkSession, path: str, schema: StructType, header: bool = True) -> DataFrame:
    """Read CSV text as strings and type it by the declared schema.

    Columns are named by position (a header name overrides the declared one),
    text stays text with empty fields as '', other types parse strictly and a
    value that does not parse fails the job.
    """
    raw = spark.read.options(**{**CSV_OPTIONS, "header": str(header).lower(), "multiLine": "true"}).option(
        "inferSchema", "false"
    )
    text = raw.csv(path)
    header_names = text.columns if header else None
    as_text = text.select(*[text[c].cast("string") for c in text.columns])
    conformed, effective = conform_columns(as_text, schema, header_names)
    return cast_columns(conformed, effective)
