"""Column expressions for set operations on arrays."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    coalesce,
    expr,
    lit,
    regexp_extract_all,
    size,
    try_divide,
)


def item_set(items: Column | str) -> Column:
    """Return the distinct non-null elements in order of first occurrence; a null array is treated as empty."""
    return coalesce(array_except(items, expr("array(null)")), array())


def list_length(items: Column | str) -> Column:
    """Return the array length, including duplicates and nulls, or 0 for a null array."""
    return coalesce(array_size(items), lit(0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator`, or 0.0 if the denominator is zero or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def intersection_size(set_a: Column | str, set_b: Column | str) -> Column:
    """Count the common elements of two deduplicated arrays. `array_except` is twice as fast as `array_intersect`."""
    return array_size(set_a) - array_size(array_except(set_a, set_b))


def jaccard(set_a: Column | str, set_b: Column | str) -> Column:
    """Return the Jaccard similarity of two deduplicated arrays, or 0.0 if both are empty."""
    overlap = intersection_size(set_a, set_b)
    return safe_divide(overlap, size(set_a) + size(set_b) - overlap)


def words(text: Column | str) -> Column:
    """Tokenize text on spaces, tabs and line breaks, keeping duplicates."""
    return regexp_extract_all(text, lit("[^ \t\n\r]+"), lit(0))
