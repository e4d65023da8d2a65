"""Scalar column expressions with the parsing rules of the export format.

Every helper returns a Spark ``Column`` built from built-in functions, so the work stays inside
whole-stage code generation; nothing here runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Timestamp layout of every date in the exports, e.g. 2019-12-25T07:15:04.615+0100.
TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSZ"

# A plain decimal integer: optional sign and ASCII digits, nothing else (no blanks).
_INT_TEXT = r"\A[+-]?[0-9]+\z"
# Any character that is not Java whitespace; its absence makes a text blank.
_NON_BLANK = r"\P{javaWhitespace}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """True for null, empty or whitespace-only text (tabs and other Java whitespace included)."""
    c = _col(c)
    return c.isNull() | ~c.rlike(_NON_BLANK)


def not_blank(c: Column | str) -> Column:
    c = _col(c)
    return c.isNotNull() & c.rlike(_NON_BLANK)


def parse_int32(c: Column | str) -> Column:
    """Strict 32-bit integer parse: null unless the text is a plain decimal that fits."""
    c = _col(c)
    return F.when(c.rlike(_INT_TEXT), c.try_cast("int"))


def int32_ok(c: Column | str) -> Column:
    """True when ``parse_int32`` succeeds."""
    return parse_int32(c).isNotNull()


def parse_ts(c: Column | str) -> Column:
    """Parse an export date; invalid or absent text gives null (month 13, February 30, ...)."""
    return F.try_to_timestamp(_col(c), F.lit(TS_FORMAT))


def parse_bool(c: Column | str) -> Column:
    """True only for ``true`` in any case; anything else, including a missing value, is false."""
    return F.coalesce(F.lower(_col(c)) == F.lit("true"), F.lit(False))


def parse_exact_true(c: Column | str) -> Column:
    """True only for exactly lower-case ``true``; used by the script and HTTP switches."""
    return F.coalesce(_col(c) == F.lit("true"), F.lit(False))


def strip_slashes(c: Column | str) -> Column:
    """Remove one enclosing pair of slashes, as in ``/.../`` conditions."""
    c = _col(c)
    return F.when(
        (F.length(c) >= 2) & c.startswith("/") & c.endswith("/"),
        c.substr(F.lit(2), F.length(c) - 2),
    ).otherwise(c)


def regex_is_valid(c: Column | str) -> Column:
    """True when the text compiles as a Java regular expression (null text is not valid).

    Compilation runs in the JVM through ``try_reflect``, so the check uses exactly the dialect
    that ``rlike`` and ``regexp_replace`` apply later.
    """
    c = _col(c)
    return F.coalesce(
        F.call_function("try_reflect", F.lit("java.util.regex.Pattern"), F.lit("compile"), c).isNotNull(),
        F.lit(False),
    )
