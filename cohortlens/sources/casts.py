"""Typing of text input by a declared column list.

Declared columns are positional: column N takes the N-th declared name and type,
a header name overrides the declared name, a column beyond the declaration is
text named by its header (or ``F<n>`` without one). Empty text is NULL for every
type except text, where it stays ''. A value that does not convert fails the
job: every cast is a ``try_`` parse followed by ``raise_error`` on a non-empty
value that did not parse, so the check holds whatever the session's ANSI mode.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

DATE_PATTERN = "yyyy-MM-dd"
TIMESTAMP_FORM = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"


def conform_columns(df: DataFrame, schema: StructType, header: list[str] | None = None) -> tuple[DataFrame, StructType]:
    """Name the text columns of ``df`` by position.

    Returns the renamed frame and the effective schema (declared types, header
    names where given, text for extra columns).
    """
    fields = []
    for i in range(len(df.columns)):
        head = header[i] if header is not None and i < len(header) and header[i] else None
        if i < len(schema.fields):
            declared = schema.fields[i]
            fields.append(StructField(head or declared.name, declared.dataType, True))
        else:
            fields.append(StructField(head or f"F{i + 1}", StringType(), True))
    effective = StructType(fields)
    return df.toDF(*[f.name for f in fields]), effective


def _fail(name: str, raw: Column, kind: str) -> Column:
    return F.raise_error(F.concat(F.lit(f"cannot read {kind} in column {name}: "), raw))


def parse_text(raw: Column, data_type: DataType, name: str) -> Column:
    """One column from text to ``data_type``; empty text is NULL (except for text)."""
    if isinstance(data_type, StringType):
        return F.coalesce(raw, F.lit(""))
    value = F.nullif(raw, F.lit(""))
    if isinstance(data_type, BooleanType):
        return F.when(value.isNull(), F.lit(None).cast("boolean")).otherwise(F.lower(value).isin("true", "1"))
    if isinstance(data_type, DateType):
        parsed = F.try_to_date(value, DATE_PATTERN)
        kind = "date"
    elif isinstance(data_type, TimestampNTZType):
        # Straight to the zone-less type: some local times don't exist in the session's zone.
        parsed = F.when(value.rlike(TIMESTAMP_FORM), value.try_cast("timestamp_ntz"))
        kind = "timestamp"
    else:
        parsed = F.trim(value).try_cast(data_type)
        kind = data_type.simpleString()
    return F.when(value.isNotNull() & parsed.isNull(), _fail(name, value, kind).cast(data_type)).otherwise(parsed)


def cast_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Convert every text column of ``df`` to its type in ``schema``."""
    return df.select(*[parse_text(F.col(f.name), f.dataType, f.name).alias(f.name) for f in schema.fields])


def normalize_empty(df: DataFrame, schema: StructType) -> DataFrame:
    """NULL text becomes '' (the text round trip cannot tell them apart)."""
    return df.select(
        *[
            F.coalesce(F.col(f.name), F.lit("")).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
            for f in schema.fields
        ]
    )


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Put a typed frame's columns into the declared order and types; the names must be the declared ones."""
    if sorted(df.columns) != sorted(schema.names):
        raise ValueError(f"expected the columns {schema.names}, got {df.columns}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


SIMPLE_TYPES = {
    "bigint": LongType(),
    "int": IntegerType(),
    "double": DoubleType(),
    "string": StringType(),
    "date": DateType(),
    "boolean": BooleanType(),
    "timestamp_ntz": TimestampNTZType(),
}


def _type_of(name: str) -> DataType:
    found = re.fullmatch(r"decimal\((\d+),\s*(\d+)\)", name)
    if found:
        return DecimalType(int(found.group(1)), int(found.group(2)))
    return SIMPLE_TYPES[name]


def schema_of(columns: str) -> StructType:
    """``"a bigint, b decimal(18,6)"`` as a nullable ``StructType``."""
    fields = []
    for part in re.split(r",(?![^()]*\))", columns):
        name, type_name = part.strip().rsplit(" ", 1)
        fields.append(StructField(name.strip(), _type_of(type_name.strip()), True))
    return StructType(fields)
