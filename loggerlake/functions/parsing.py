"""Time and number parsing as JVM-side column expressions.

ANSI mode makes plain casts throw on junk, so every parse here is a
``try_*`` call, and numbers are guarded by a pattern because ``try_cast``
also accepts ``NaN``, ``Infinity`` and suffixes such as ``1d``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction, optional exponent.
PLAIN_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# Logger time formats, as Spark datetime patterns.
RAIN_FORMATS = ("M/d/yy h:m:s a", "M/d/yyyy H:m", "d/M/yy H:m:s")
CUMULATIVE_FORMATS = ("M/d/yy h:m:s a", "M/d/yyyy H:m")
PRESSURE_FORMAT = "d.M.yyyy H:m"
SOIL_FORMAT = "yyyy-M-d H:m:s"
LEVEL_FORMAT = "d/M/yyyy H:m:s"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: Column | str, fmt: str) -> Column:
    """Parse text with one pattern; null when it does not match."""
    return F.try_to_timestamp(F.trim(_col(c)), F.lit(fmt))


def first_parsed(c: Column | str, fmts: Sequence[str]) -> Column:
    """Parse text with the first of several patterns that matches."""
    return F.coalesce(*[parse_timestamp(c, f) for f in fmts])


def format_index(c: Column | str, fmts: Sequence[str]) -> Column:
    """1-based position of the first pattern that parses the text, else null."""
    expr = None
    for i, f in reversed(list(enumerate(fmts, start=1))):
        hit = parse_timestamp(c, f).isNotNull()
        expr = F.when(hit, F.lit(i)) if expr is None else F.when(hit, F.lit(i)).otherwise(expr)
    return expr


def plain_number(c: Column | str) -> Column:
    """Text to double when it is a plain decimal number, else null."""
    text = F.trim(_col(c))
    return F.when(text.rlike(PLAIN_NUMBER), text.try_cast("double"))
