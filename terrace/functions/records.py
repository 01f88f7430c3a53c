"""Decoding binary JSON payloads of record streams."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_utf8(col) -> Column:
    """True when the binary payload is valid UTF-8."""
    return F.is_valid_utf8(_c(col).cast("string"))


def is_json_object(text) -> Column:
    """True when the text is exactly one JSON object (NULL input gives false).

    The parser ignores what follows an object, so the text is parsed as the only
    element of an array, where anything after it is an error."""
    options = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    one = F.from_json(F.concat(F.lit("["), _c(text), F.lit("]")), "array<map<string,string>>", options)
    return F.coalesce((F.size(one) == 1) & one[0].isNotNull() & F.json_object_keys(_c(text)).isNotNull(), F.lit(False))


def json_fields(text, names) -> Column:
    """A struct of the named top-level keys, each as text.

    Strings come back as their value; numbers, booleans and nested values as
    their JSON text; a missing key or JSON null gives NULL. Key matching is
    case-sensitive and extra keys are ignored. One parse per row.
    """
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    return F.from_json(_c(text), schema)


def pack_struct(cols: dict) -> Column:
    """Nest columns under new names in one struct."""
    return F.struct(*[(_c(v)).alias(k) for k, v in cols.items()])
