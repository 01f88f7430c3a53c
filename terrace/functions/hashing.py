"""Change-detection hashes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def change_hash(cols) -> Column:
    """SHA-256 (lower-case hex) over an unambiguous encoding of ``cols``.

    Each value is written as ``N`` when NULL, else ``V<length>:<text>``, so NULL,
    the empty string and the text 'NULL' all differ, and moving characters
    between adjacent columns changes the digest. Doubles are encoded by their
    canonical string form, so equal values hash equally.
    """
    pieces = []
    for c in cols:
        text = _c(c).cast("string")
        pieces.append(
            F.when(text.isNull(), F.lit("N")).otherwise(
                F.concat(F.lit("V"), F.length(text).cast("string"), F.lit(":"), text)
            )
        )
    return F.sha2(F.concat_ws("|", *pieces), 256)
