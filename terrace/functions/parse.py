"""Parsing landed text into typed values without failing the job.

ANSI mode stays on, so every parse uses a ``try_*`` form: text that does not
parse becomes NULL instead of aborting the stage.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_number(col, strip: str | None = None, keep_only_numeric: bool = False, dtype: str = "double") -> Column:
    """Remove characters, then cast.

    ``strip`` is a set of literal characters to delete (such as '$' or '%');
    ``keep_only_numeric`` deletes everything but digits, '.' and '-'.
    """
    c = _c(col)
    if keep_only_numeric:
        c = F.regexp_replace(c, r"[^0-9.\-]", "")
    elif strip:
        c = F.translate(c, strip, "")
    return c.try_cast(dtype)


def parse_quantity(col, words: dict | None = None) -> Column:
    """A number word (exact text, such as 'Two') or digits -> int."""
    c = _c(col)
    words = words or {"Two": 2}
    expr = None
    for word, value in words.items():
        expr = F.when(c == word, F.lit(value)) if expr is None else expr.when(c == word, F.lit(value))
    return expr.otherwise(c.try_cast("int"))


def parse_date(col, fmt: str = "yyyy-MM-dd") -> Column:
    """Text in ``fmt`` -> date, else NULL."""
    return F.try_to_date(_c(col), fmt)


def parse_timestamp(col, formats=("yyyy-MM-dd HH:mm:ss",)) -> Column:
    """The first format that parses, as a session-time-zone (UTC) timestamp."""
    return F.coalesce(*[F.try_to_timestamp(_c(col), F.lit(f)) for f in formats])
