"""Set-based table mutations. Each returns the contents of the table after the change."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, expr, isnull, max_by, min_by, struct, when

from loadwright.operators.conform import convert_or_fail
from loadwright.operators.joins import lookup_join
from loadwright.schema import named, require_columns


def _pick_per_key(
    df: DataFrame, keys: list[str], order_by: list[str], agg_func: Callable
) -> DataFrame:
    non_key_struct = struct(*(named(name) for name in df.columns if name not in keys))
    deduplicated_df = df.groupBy(*keys).agg(
        agg_func(non_key_struct, struct(*map(named, order_by))).alias("_row")
    )
    return deduplicated_df.select(*keys, "_row.*")


def first_per_key(df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """Return the first row for each key. Unlike a window, an aggregation reduces hot keys before the shuffle."""
    return _pick_per_key(df, keys, order_by, min_by)


def last_per_key(df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    return _pick_per_key(df, keys, order_by, max_by)


def update_where(
    target: DataFrame, assignments: Mapping[str, Column], predicate: Column
) -> DataFrame:
    """Update the rows that match the predicate, evaluating every assignment against the original values.

    The update fails if a value cannot be converted to fit its target column.
    """
    require_columns(assignments, target.columns, "the table has no column")
    value_schema = target.select(*assignments.values()).schema
    return target.withColumns(
        {
            name: when(
                predicate, convert_or_fail(value, field.dataType, target.schema[name])
            ).otherwise(named(name))
            for (name, value), field in zip(assignments.items(), value_schema)
        }
    )


def delete_where(target: DataFrame, predicate: Column) -> DataFrame:
    """Delete the rows that match the predicate. As in SQL, rows for which it evaluates to null are kept."""
    return target.filter(~predicate.eqNullSafe(True))


def select_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.select(*map(named, keys))


def find_existing_keys(
    target: DataFrame, source: DataFrame, keys: list[str], *extra_columns: str
) -> DataFrame:
    """Return the distinct target keys that also occur in the source, with any ``extra_columns``.

    No other columns are read. Both sides are deduplicated before the shuffle, so hot keys need no skew handling.
    """
    return (
        select_keys(target, [*keys, *extra_columns])
        .distinct()
        .join(select_keys(source, keys).distinct(), keys, "left_semi")
    )


def delete_by_key(
    target: DataFrame, deletes: DataFrame, keys: list[str], unique: bool = False
) -> DataFrame:
    """Delete the target rows whose key occurs in ``deletes``. Null keys on either side never match.

    Set ``unique`` to skip hot key detection when the target's keys are unique.
    """
    join_args = (select_keys(deletes, keys).distinct(), keys, "left_anti")
    remaining_df = (
        target.join(*join_args) if unique else lookup_join(target, *join_args)
    )
    return remaining_df.select(*map(named, target.columns))


def flag_key_conflicts(
    df: DataFrame,
    target: DataFrame,
    claims: DataFrame,
    keys: list[str],
    order_column: str,
) -> DataFrame:
    """Add is_stored (the row's key exists in ``target``) and is_claimed (an earlier row in ``claims`` has the key).

    This detects the same conflicts as processing the rows sequentially, but needs only one minimum per key.
    """
    key_states = (
        find_existing_keys(target, df, keys)
        .unionByName(claims.select(*keys, order_column), allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            bool_or(isnull(order_column)).alias("is_stored"),
            F.min(order_column).alias("first_claim"),
        )
    )
    flags = {
        "is_stored": expr("is_stored IS TRUE"),
        "is_claimed": expr(f"(first_claim < {order_column}) IS TRUE"),
    }
    return (
        lookup_join(df, key_states, keys, "left").withColumns(flags).drop("first_claim")
    )
