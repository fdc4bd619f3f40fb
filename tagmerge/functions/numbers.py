"""Integer narrowing as the loader's typed records do it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagmerge.functions._cols import as_col

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1


def low_int32(c: Column | str) -> Column:
    """The low 32 bits of a 64-bit integer read as a signed INT; NULL stays NULL.

    4294967298 gives 2 and 2147483648 gives -2147483648. Computed with a bit mask so
    that no intermediate value can overflow under ANSI arithmetic.
    """
    low = as_col(c).cast("bigint").bitwiseAND(F.lit(0xFFFFFFFF))
    return F.when(low > F.lit(INT_MAX), low - F.lit(2**32)).otherwise(low).cast("int")


def outside_int32(c: Column | str) -> Column:
    c = as_col(c)
    return (c < F.lit(INT_MIN)) | (c > F.lit(INT_MAX))


def utc_day(c: Column | str) -> Column:
    """The calendar day (UTC) of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(as_col(c)) / F.lit(86400)).cast("int"))
