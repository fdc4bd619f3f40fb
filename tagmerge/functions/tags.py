"""Column expressions for tag lists and tag sets.

A feed carries tags as one comma-separated string. Splitting keeps everything: order,
repeats, empty elements and surrounding spaces ('a,,b,' gives ['a', '', 'b', '']).
A stored tag set is the distinct non-NULL elements in code-point order; a set with no
element is stored as NULL, so NULL and "no tags" are the same value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagmerge.functions._cols import as_col

TAG_SEPARATOR = ","


def empty_tags() -> Column:
    return F.array().cast("array<string>")


def split_tags(c: Column | str) -> Column:
    """Split on every ',' with no trimming; NULL stays NULL and '' gives ['']."""
    return F.split(as_col(c), TAG_SEPARATOR, -1)


def to_set(c: Column | str) -> Column:
    """Distinct non-NULL elements in code-point order, NULL when none is left.

    `array_except` with a one-NULL array drops NULLs and repeats in one native pass,
    and `sort_array` sorts with the type's own ordering; both stay in generated code,
    where `array_sort` without a comparator would run an interpreted lambda.
    """
    s = F.sort_array(F.array_except(as_col(c), F.array(F.lit(None).cast("string"))))
    return F.when(F.size(s) > 0, s)


def set_union(a: Column | str, b: Column | str) -> Column:
    """Union of two tag lists as a set; NULL on either side counts as no tags."""
    return to_set(F.array_union(F.coalesce(as_col(a), empty_tags()), F.coalesce(as_col(b), empty_tags())))


def set_minus(a: Column | str, b: Column | str) -> Column:
    """Elements of a that are not in b, as a set; NULL counts as no tags."""
    return to_set(F.array_except(F.coalesce(as_col(a), empty_tags()), F.coalesce(as_col(b), empty_tags())))


def tag_count(c: Column | str) -> Column:
    """Number of elements; 0 for NULL, whatever `size` gives NULL in the session's mode."""
    c = as_col(c)
    return F.when(c.isNull(), F.lit(0)).otherwise(F.size(c)).cast("int")


def join_tags(c: Column | str, sep: str = "|") -> Column:
    return F.array_join(as_col(c), sep)
