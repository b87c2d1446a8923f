"""Helpers for array columns that treat null arrays as empty and skip null elements."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_size,
    coalesce,
    concat,
    element_at,
    flatten,
    get,
    lit,
    sequence,
    size,
    transform,
    when,
)

_SCAN_BLOCK_SIZE = 96


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark does not eliminate common subexpressions in lambdas."""
    return get(transform(array(value), func), 0)


def total(values: Column, func: Callable[[Column], Column]) -> Column:
    """Sum ``func`` over the elements as a bigint, treating nulls as zero."""
    zero = lit(0).cast("bigint")
    return coalesce(
        aggregate(values, zero, lambda acc, value: acc + coalesce(func(value), zero)),
        zero,
    )


def count_non_null(values: Column) -> Column:
    """Count the non-null elements."""
    return coalesce(array_size(array_compact(values)), lit(0))


def flatten_null_safe(arrays: Column) -> Column:
    """Flatten nested arrays, skipping null ones. Spark's ``flatten`` returns null if any inner array is null."""
    return flatten(array_compact(arrays))


def prefix_scan(
    values: Column, initial: Column, merge: Callable[[Column, Column], Column]
) -> Column:
    """Return ``initial`` followed by the state after each ``merge(state, value)``.

    Appending to an array copies it, so long inputs are scanned in blocks to keep the cost near linear.
    """

    def scan_block(block: Column, initial_states: Column) -> Column:
        return aggregate(
            block,
            initial_states,
            lambda states, value: concat(
                states, array(merge(element_at(states, -1), value))
            ),
        )

    def scan_array(values: Column) -> Column:
        def append_block(acc: Column, block_start: Column) -> Column:
            states = scan_block(
                F.slice(values, block_start, _SCAN_BLOCK_SIZE),
                F.slice(element_at(acc, -1), -1, 1),
            )
            return concat(acc, array(F.slice(states, 2, _SCAN_BLOCK_SIZE)))

        block_starts = sequence(lit(1), size(values), lit(_SCAN_BLOCK_SIZE))
        blockwise_scan = flatten(
            aggregate(block_starts, array(array(initial)), append_block)
        )
        return when(size(values) > _SCAN_BLOCK_SIZE, blockwise_scan).otherwise(
            scan_block(values, array(initial))
        )

    return let(values, scan_array)


def offsets(lengths: Column, base_offset: Column) -> Column:
    """Return the start offsets of consecutive segments beginning at ``base_offset``, plus the final end offset."""
    return prefix_scan(lengths, base_offset, lambda start, length: start + length)
