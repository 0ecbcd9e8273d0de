"""Text-processing column expressions that run entirely in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    btrim,
    coalesce,
    greatest,
    lit,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark does not apply subexpression elimination inside higher-order function lambdas, so an
    array indexed by such a lambda would otherwise be rebuilt for every element.
    """
    return transform(array(value), lambda x: body(x))[0]


def words(text: Column, delimiter: str = r"[\x20\x09-\x0D]+") -> Column:
    """Split text on the ``delimiter`` regex and drop empty tokens. Null text yields an empty array."""
    return array_remove(split(coalesce(text, lit("")), delimiter), "")


def lines(text: Column) -> Column:
    """Split text on line feeds. Null text yields one empty line."""
    return split(coalesce(text, lit("")), "\n")


def strip_whitespace(text: Column) -> Column:
    """Trim leading and trailing whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def indices(count: Column) -> Column:
    """Return the integers in ``[0, count)``, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def window_hashes(items: Column, width: int) -> Column:
    """Return the 64-bit hash of each sliding window of ``width`` items, in order. Shorter arrays yield no hashes."""

    def hash_windows(hashes: Column) -> Column:
        starts = indices(size(hashes) - (width - 1))
        return transform(
            starts, lambda start: xxhash64(F.slice(hashes, start + 1, width))
        )

    return let(transform(items, lambda item: xxhash64(item)), hash_windows)


def ratio(count: Column, total: Column) -> Column:
    """Return ``count / total``, clamping the denominator to at least 1 so that 0 / 0 is 0."""
    return count / greatest(total, lit(1))
