"""Text cleansing expressions (Column -> Column), all JVM-side built-ins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def normalize_text(col, case: str | None = None) -> Column:
    """Trim spaces, then optionally change case: 'upper', 'lower' or 'title'."""
    c = F.trim(_c(col))
    if case == "upper":
        return F.upper(c)
    if case == "lower":
        return F.lower(c)
    if case == "title":
        return title_case(c)
    return c


def clean_code(col) -> Column:
    """Keep only ASCII letters and digits, then upper-case ('zn-07' -> 'ZN07')."""
    return F.upper(F.regexp_replace(_c(col), "[^A-Za-z0-9]", ""))


def title_case(col) -> Column:
    """Each space-separated word: first letter upper case, the rest lower.

    Unlike ``initcap`` the first letter is upper-cased, not title-cased, so
    a digraph such as 'ǆ' becomes 'Ǆ'; runs of spaces are kept.
    """
    words = F.split(_c(col), " ")
    return F.array_join(F.transform(words, lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.lower(F.substring(w, 2, 1 << 30)))), " ")


def person_name(col) -> Column:
    """Normalise a person's name.

    With exactly one comma the value is read as ``last, first`` and becomes
    ``First Last``; otherwise the trimmed value is title-cased.
    """
    t = F.trim(_c(col))
    parts = F.split(t, ",")
    swapped = F.concat(title_case(F.trim(F.get(parts, 1))), F.lit(" "), title_case(F.trim(F.get(parts, 0))))
    return F.when(F.size(parts) == 2, swapped).otherwise(title_case(t))


def name_token(col, index: int) -> Column:
    """The index-th single-space-separated token, NULL when absent."""
    return F.get(F.split(_c(col), " "), index)


def concat_fields(cols, sep: str) -> Column:
    """Join fields with a separator; NULL if any field is NULL."""
    pieces = []
    for i, c in enumerate(cols):
        if i:
            pieces.append(F.lit(sep))
        pieces.append(_c(c))
    return F.concat(*pieces)


def period_label(prefix: str, part, year) -> Column:
    """Labels like 'Q3-2025' or 'Week31-2025'; the empty string if a part is NULL."""
    return F.coalesce(F.concat(F.lit(prefix), _c(part).cast("string"), F.lit("-"), _c(year).cast("string")), F.lit(""))


def format_thousands(col) -> Column:
    """Thousands separators and no decimals (round half to even)."""
    return F.format_number(_c(col), 0)


def path_class_label(col) -> Column:
    """Class label of a training image's path, lower-cased: what follows the number in
    the file name ('/00/12-minor (1).png'), else the folder ('/minor/front-left.png').
    NULL if neither names one."""
    in_name = F.regexp_extract(_c(col), r"/[0-9]+-([^/]+?)( \([0-9]+\))?\.[^./]+$", 1)
    folder = F.regexp_extract(_c(col), r"/([^/0-9][^/]*)/[^/]+\.png$", 1)
    return F.lower(F.coalesce(F.nullif(in_name, F.lit("")), F.nullif(folder, F.lit(""))))


def path_file_name(col) -> Column:
    """File name of a path: everything after the last '/'."""
    return F.regexp_extract(_c(col), r"([^/]*)$", 1)
