"""Array expressions, plus two helpers that prevent repeated evaluation of expensive expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass the result to `body`.

    Spark does not eliminate common subexpressions inside higher-order functions, so an array referenced in a lambda
    would otherwise be rebuilt for every item. Aggregating an empty array binds the initial value without copying it.
    """
    return F.aggregate(F.array(), value, lambda acc, _: acc, lambda acc: body(acc))


def once(value: Column) -> Column:
    """Wrap a `select` expression so the optimizer cannot inline it into later filters and projections.

    Predicate pushdown through a projection duplicates the projected expression. A generator blocks the pushdown.
    """
    return F.explode(F.array(value))


def run_spans(
    array: Column, is_run_start: Callable[[Column, Column], Column]
) -> Column:
    """Return the 1-based `start` and `length` of each run. A run begins where `is_run_start(item, index)` is true.

    `array` must be a plain column, or bound with `let`.
    """

    def build_spans(starts: Column) -> Column:
        def build_span(start: Column, run_index: Column) -> Column:
            end = F.coalesce(F.get(starts, run_index + 1), F.array_size(array))
            return F.struct((start + 1).alias("start"), (end - start).alias("length"))

        return F.transform(starts, build_span)

    return let(
        F.array_compact(
            F.transform(array, lambda item, i: F.when(is_run_start(item, i), i))
        ),
        build_spans,
    )


def slice_span(array: Column, span: Column) -> Column:
    """Return the slice of `array` covered by a span from `run_spans`."""
    return F.slice(array, span["start"], span["length"])


def split_before(
    items: Column, is_run_start: Callable[[Column, Column], Column]
) -> Column:
    """Split an array into runs in linear time. Items before the first run are dropped."""
    return let(
        items,
        lambda array: F.transform(
            run_spans(array, is_run_start), lambda span: slice_span(array, span)
        ),
    )


def group_by_field(items: Column, field: str) -> Column:
    """Sort an array of structs and group it by `field`, which must be the first struct field."""

    def split_groups(sorted_items: Column) -> Column:
        return split_before(
            sorted_items,
            lambda item, i: (i == 0)
            | (item[field] != F.get(sorted_items, i - 1)[field]),
        )

    return let(F.sort_array(items), split_groups)


def count_where(items: Column, condition: Callable[[Column], Column]) -> Column:
    """Count the items that satisfy `condition`. Returns 0 for a null array."""
    return count_items(F.filter(items, lambda item: condition(item)))


def count_items(items: Column) -> Column:
    """Return the array length as a bigint, or 0 for a null array."""
    return F.coalesce(F.array_size(items), F.lit(0)).cast("bigint")
