"""Flag invalid rows so that they are rejected instead of loaded.

Rejected rows stay in the DataFrame with a non-null ``ERROR_COLUMN``, so a load reads its source once and writes
valid and rejected rows in the same pass. ``RAW_RECORD_COLUMN`` holds a row's source, line number and raw text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from loadwright.schema import named
from loadwright.storage.scratch import materialize

ERROR_COLUMN = "_fault"
RAW_RECORD_COLUMN = "_origin"


def origin(
    source: Column | None, line_no: Column | None, raw_text: Column | None
) -> Column:
    return struct(
        lit(source).cast("string").alias("source"),
        lit(line_no).cast("bigint").alias("line_no"),
        lit(raw_text).cast("string").alias("raw_text"),
    )


def error_struct(
    reason: Column | str,
    error_column: Column | str | None = None,
    error_count: Column | int = 1,
) -> Column:
    return struct(
        lit(reason).alias("reason"),
        lit(error_column).cast("string").alias("error_column"),
        lit(error_count).alias("error_count"),
    )


def data_columns(df: DataFrame) -> list[str]:
    return [
        name for name in df.columns if name not in (ERROR_COLUMN, RAW_RECORD_COLUMN)
    ]


def marker_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name in (ERROR_COLUMN, RAW_RECORD_COLUMN)]


def updated_marker_columns(df: DataFrame, new_error: Column) -> dict[str, Column]:
    """Return the marker columns updated with the result of another validation check.

    An existing error takes precedence. Rejected rows with no raw record are serialized as JSON.
    """
    first_error = (
        coalesce(ERROR_COLUMN, new_error) if ERROR_COLUMN in df.columns else new_error
    )
    row_json = to_json(struct(*map(named, data_columns(df))))
    fallback_record = when(new_error.isNotNull(), origin(None, None, row_json))
    return {
        ERROR_COLUMN: first_error,
        RAW_RECORD_COLUMN: (
            coalesce(RAW_RECORD_COLUMN, fallback_record)
            if RAW_RECORD_COLUMN in df.columns
            else fallback_record
        ),
    }


def reject_where(
    df: DataFrame, condition: Column, reason: str, error_column: str | None = None
) -> DataFrame:
    return df.withColumns(
        updated_marker_columns(df, when(condition, error_struct(reason, error_column)))
    )


def filter_valid_rows(df: DataFrame, predicate: Column | str = "true") -> DataFrame:
    """Return the rows with no error, optionally filtered by a predicate.

    Uses the ``inline`` generator because Spark would push a filter down and repeat all the parsing inside it.
    """
    is_valid = isnull(ERROR_COLUMN) & (
        expr(predicate) if isinstance(predicate, str) else predicate
    )
    return df.select(
        inline(when(is_valid, array(struct(*map(named, data_columns(df))))))
    )


def rejected_rows(df: DataFrame) -> DataFrame:
    """Return source, line_no, raw_text, reason, error_column and error_count for each rejected row."""
    return df.select(
        inline(
            when(
                isnotnull(ERROR_COLUMN),
                array(struct(f"{RAW_RECORD_COLUMN}.*", f"{ERROR_COLUMN}.*")),
            )
        )
    )


def split_rejects(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a DataFrame into valid and rejected rows, evaluating the source only once."""
    materialized_df = materialize(df)
    return filter_valid_rows(materialized_df), rejected_rows(materialized_df)
