"""Serialize entity rows for external systems, with ISO timestamps and optionally the service's field names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from studyframe.functions import timestamps
from studyframe.functions.naming import camel_case
from studyframe.functions.quoting import identifier, literal

_EMPTY_VALUES = {
    StringType: "''",
    LongType: "0",
    BooleanType: "FALSE",
    ArrayType: "array()",
}


def _serialize_value(value: str, data_type: DataType, service_style: bool) -> str:
    if isinstance(data_type, TimestampNTZType):
        return timestamps.to_iso(value)
    if isinstance(data_type, StructType):
        field_exprs = (
            f"{literal(camel_case(field.name) if service_style else field.name)},"
            f" {_serialize_value(f'{value}.{identifier(field.name)}', field.dataType, service_style)}"
            for field in data_type
        )
        return f"IF({value} IS NULL, NULL, named_struct({', '.join(field_exprs)}))"
    if isinstance(data_type, ArrayType):
        value = f"transform({value}, element -> {_serialize_value('element', data_type.elementType, service_style)})"
    default = _EMPTY_VALUES.get(type(data_type)) if service_style else None
    return f"coalesce({value}, {default})" if default else value


def _serialize_table(df: DataFrame, service_style: bool) -> DataFrame:
    return df.selectExpr(
        *(
            f"{_serialize_value(identifier(field.name), field.dataType, service_style)}"
            f" AS {identifier(camel_case(field.name) if service_style else field.name)}"
            for field in df.schema
        )
    )


def with_iso_timestamps(df: DataFrame) -> DataFrame:
    """Convert all timestamps, including nested ones, to ISO strings in UTC."""
    return _serialize_table(df, service_style=False)


def to_service_format(df: DataFrame) -> DataFrame:
    """Serialize like ``with_iso_timestamps``, with camelCase names and empty values instead of nulls."""
    return _serialize_table(df, service_style=True)
