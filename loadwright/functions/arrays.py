"""Helpers for array columns with few elements per row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    explode,
    flatten,
    reverse,
    size,
    transform,
    when,
)

Lambda = Callable[[Column], Column]


def let(value: Column, body: Lambda) -> Column:
    """Bind an expensive expression so it is evaluated once, no matter how often ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def prevent_pushdown(value: Column) -> Column:
    """Block predicate pushdown so downstream filters reuse an expensive expression instead of re-evaluating it."""
    return explode(array(value))


def null_to_empty_array(items: Column) -> Column:
    return coalesce(items, array())


def flat_map(items: Column, func: Lambda) -> Column:
    """Apply ``func`` to each element and flatten the results. Null arrays are treated as empty."""
    return flatten(
        transform(
            null_to_empty_array(items), lambda item: null_to_empty_array(func(item))
        )
    )


def has_duplicates(items: Column) -> Column:
    return size(array_distinct(items)) < size(items)


def _deduplicate_if_needed(items: Column, key: str, deduplicate: Lambda) -> Column:
    return let(
        items,
        lambda structs: when(
            has_duplicates(structs[key]), deduplicate(structs)
        ).otherwise(structs),
    )


def _filter_first_occurrences(structs: Column, key: str) -> Column:
    return F.filter(
        structs, lambda item, index: array_position(structs[key], item[key]) > index
    )


def deduplicate_keep_first(items: Column, key: str) -> Column:
    """Deduplicate an array of structs by a non-null key field, keeping the first occurrence."""
    return _deduplicate_if_needed(
        items, key, lambda structs: _filter_first_occurrences(structs, key)
    )


def deduplicate_keep_last(items: Column, key: str) -> Column:
    """Deduplicate an array of structs by a non-null key field, keeping the last occurrence."""

    def filter_last_occurrences(structs: Column) -> Column:
        return reverse(
            let(
                reverse(structs),
                lambda reversed_items: _filter_first_occurrences(reversed_items, key),
            )
        )

    return _deduplicate_if_needed(items, key, filter_last_occurrences)
