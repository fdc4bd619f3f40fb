"""Column expressions for device ids.

Two rules coexist on purpose. The loader keys a device by its id upper-cased when the id
contains a dash and unchanged otherwise; the lookup client first lower-cases every listed
id and then applies the same dash rule. An id stored without a dash but with upper-case
letters can therefore never be found by a lookup.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagmerge.functions._cols import as_col

# A listed line is an id only if it is longer than this many characters.
MIN_LOOKUP_LENGTH = 4


def normalize_id(c: Column | str) -> Column:
    """Key of a feed id: upper case if it contains '-', else unchanged. Never trimmed."""
    c = as_col(c)
    return F.when(c.contains("-"), F.upper(c)).otherwise(c)


def normalize_lookup_id(c: Column | str) -> Column:
    """Key a listed id is looked up by: lower case, then upper case if it contains '-'."""
    # Spark shortens upper(lower(x)) to upper(x), which differs for letters such as 'ẞ'.
    return normalize_id(F.concat(F.lower(as_col(c)), F.lit("")))


def is_lookup_line(c: Column | str, min_length: int = MIN_LOOKUP_LENGTH) -> Column:
    """True for lines long enough to be ids, counted in code points as stored."""
    return F.length(as_col(c)) >= F.lit(min_length)


def is_valid_key(c: Column | str) -> Column:
    """A key must be present and non-empty; white space alone is a valid key."""
    c = as_col(c)
    return c.isNotNull() & (c != F.lit(""))
