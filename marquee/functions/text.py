"""Formatting columns as text lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text written for a missing value in joined lines.
NONE_TOKEN = "None"
# Text written for a missing value in escaped exports.
NULL_TOKEN = "\\N"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number_text(c) -> Column:
    """A double as plain text that reads back as the same value (5, 4.5, 0.0005).

    Whole values have no decimal point. Only what 38 digits can't hold keeps
    its exponent.
    """
    s = _c(c).cast("string")
    plain = F.when(s.contains("E"), s.try_cast("decimal(38,18)"))
    exact = F.when(plain.cast("double") == _c(c), F.regexp_replace(F.format_string("%s", plain.cast("string")), r"\.?0+$", ""))
    return F.coalesce(exact, F.regexp_replace(s, r"\.0$", ""))


def joined_fields(cols, sep: str) -> Column:
    """Fields joined by ``sep``, a NULL written as ``None``, nothing escaped.

    ``concat_ws`` alone would skip NULL fields, shifting later ones.
    """
    return F.concat_ws(sep, *[F.coalesce(_c(c).cast("string"), F.lit(NONE_TOKEN)) for c in cols])


def escape_text(c) -> Column:
    """Backslash-escape a text field for delimited export.

    Backslash first, then the delimiters and control characters.
    """
    s = _c(c).cast("string")
    s = F.replace(s, F.lit("\\"), F.lit("\\\\"))
    for raw, esc in ((",", "\\,"), ("\n", "\\n"), ("\r", "\\r"), ("\t", "\\t")):
        s = F.replace(s, F.lit(raw), F.lit(esc))
    return s


def escaped_line(cols, sep: str = ",") -> Column:
    """A headerless delimited line: NULL as ``\\N``, special characters escaped.

    Format numbers first (``number_text``) where ``5.0`` must print as ``5``.
    """
    parts = []
    for c in cols:
        parts.append(F.coalesce(escape_text(c), F.lit(NULL_TOKEN)))
    return F.concat_ws(sep, *parts)


def strip_trailing_spaces(c) -> Column:
    """Remove trailing U+0020 spaces only (not tabs or other blanks)."""
    return F.rtrim(_c(c))
