"""Column expressions over the words of a single text. They run in the JVM and require no shuffle."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    concat,
    flatten,
    get,
    lit,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

# Words are delimited by ASCII whitespace, the only whitespace that JVM regexes recognize by default.
WORD_PATTERN = r"\S+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    A named column does not guarantee this: the optimizer may inline it into a lambda, which then recomputes the whole
    array for each of its elements.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def matches(text: Column, pattern: str) -> Column:
    """Return all matches of ``pattern``, or an empty array if ``text`` is null."""
    return regexp_extract_all(null_to_empty(text), lit(pattern), 0)


def hash_elements(items: Column) -> Column:
    return transform(items, lambda item: xxhash64(item))


def positions(count: Column) -> Column:
    """Return the indexes 0 to ``count - 1``, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def sliding_reduce(
    items: Column, width: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Reduce each sliding window of ``width`` items in log2(width) passes. ``combine`` may get overlapping ranges."""

    def reduce_subwindows(size: int) -> Column:
        """Reduce ``size`` items at every index so that no pass has to slice. Results that overrun the end are unused."""
        step = size // 2
        if not step:
            return items
        return let(
            reduce_subwindows(size - step),
            lambda partials: transform(
                partials, lambda x, i: combine(x, get(partials, i + step))
            ),
        )

    def reduce_full_windows(partials: Column) -> Column:
        return transform(
            positions(F.size(partials) - width + 1),
            lambda i: combine(partials[i], partials[i + width // 2]),
        )

    return (
        items
        if width == 1
        else let(reduce_subwindows(width - width // 2), reduce_full_windows)
    )


def run_starts(
    items: Column, is_same_run: Callable[[Column, Column], Column]
) -> Column:
    """Return the start index of each run of adjacent items satisfying ``is_same_run``, followed by the array size."""
    starts = F.filter(
        positions(F.size(items)),
        lambda i: (i == 0) | ~is_same_run(get(items, i - 1), items[i]),
    )
    return concat(starts, array(F.size(items)))


def covered_positions(spans: Column) -> Column:
    """Return the distinct positions covered by ``spans``, each of which has a ``start`` and an exclusive ``end``."""
    return array_distinct(
        flatten(transform(spans, lambda span: sequence(span["start"], span["end"] - 1)))
    )


def span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))
