"""Map source columns to target columns by exact name, never by position."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from loadwright.operators.conform import conform
from loadwright.operators.rejects import data_columns, marker_columns
from loadwright.schema import column, named, get_source_fields, require_columns


@dataclass(frozen=True)
class Mapping:
    """A source-to-target column mapping, with the target type and whether overlong values are truncated."""

    source: str
    target: str
    type_name: str
    width: int | None = None
    allow_truncate: bool = False


def map_by_source(df: DataFrame, schema: StructType) -> DataFrame:
    """Map to the schema, requiring a target for every source column. Unmapped target columns are null."""
    source_columns = data_columns(df)
    require_columns(source_columns, schema.names, "no target column for source column")
    columns = [
        (
            named(field.name)
            if field.name in source_columns
            else lit(None).cast(field.dataType).alias(field.name)
        )
        for field in schema
    ]
    return df.select(*columns, *marker_columns(df))


def map_by_target(df: DataFrame, schema: StructType) -> DataFrame:
    """Map to the schema, requiring a source for every target column. Extra source columns are dropped."""
    required_columns = [field.name for field in get_source_fields(schema)]
    require_columns(required_columns, df.columns, "no source column for target column")
    return df.select(
        *(named(name) for name in schema.names if name in df.columns),
        *marker_columns(df)
    )


def mapped_schema(mappings: Sequence[Mapping]) -> StructType:
    return StructType(
        [
            column(m.target, m.type_name, width=m.width, truncate=m.allow_truncate)
            for m in mappings
        ]
    )


def map_explicit(df: DataFrame, mappings: Sequence[Mapping]) -> DataFrame:
    """Rename, cast and truncate columns according to the mappings, flagging nonconforming rows as rejected."""
    require_columns(
        [m.source for m in mappings], df.columns, "the source lacks mapped column"
    )
    renamed_df = df.select(
        *(named(m.source).alias(m.target) for m in mappings), *marker_columns(df)
    )
    return conform(renamed_df, mapped_schema(mappings))
