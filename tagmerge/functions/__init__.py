"""Scalar column functions: id normalisation, tag splitting, tag sets, integer narrowing."""

from tagmerge.functions.ids import (
    MIN_LOOKUP_LENGTH,
    is_lookup_line,
    is_valid_key,
    normalize_id,
    normalize_lookup_id,
)
from tagmerge.functions.numbers import low_int32, outside_int32, utc_day
from tagmerge.functions.tags import (
    empty_tags,
    join_tags,
    set_minus,
    set_union,
    split_tags,
    tag_count,
    to_set,
)

__all__ = [
    "MIN_LOOKUP_LENGTH",
    "empty_tags",
    "is_lookup_line",
    "is_valid_key",
    "join_tags",
    "low_int32",
    "normalize_id",
    "normalize_lookup_id",
    "outside_int32",
    "set_minus",
    "set_union",
    "split_tags",
    "tag_count",
    "to_set",
    "utc_day",
]
