"""Text column expressions: Unicode stripping, null tokens, report formatting.

Every helper returns a ``Column`` built from Spark's own functions, so it runs
inside whole-stage code generation with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character that Python's ``str.isspace`` treats as whitespace: ASCII
# controls, the information separators, NEL, no-break space and the Unicode
# space separators.  Stripping removes exactly these from both ends.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Java-regex character class matching the same set, for use inside patterns.
WS_CLASS = r"[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"

# Text that extracts use for "no value".
NULL_TOKENS = ("", "nan", "None")


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; null stays null."""
    return F.btrim(col_(c), F.lit(WHITESPACE))


def null_if_token(c: Column | str, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """Null for values equal to one of ``tokens`` (after the caller's stripping)."""
    c = col_(c)
    return F.when(c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def clean_key(c: Column | str, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """Stripped join key with blank and null tokens turned into null."""
    return null_if_token(strip_ws(c), tokens)


def ellipsis(c: Column | str, width: int) -> Column:
    """Text longer than ``width`` code points becomes its first ``width - 3`` plus '...'."""
    c = col_(c)
    return F.when(
        F.length(c) > width, F.concat(F.substring(c, 1, width - 3), F.lit("..."))
    ).otherwise(c)


def fixed(c: Column | str, decimals: int) -> Column:
    """Fixed-point text without thousands separators.

    ``format_number`` rounds the exact binary value half-to-even, which is how
    Python's ``format(x, '.Nf')`` rounds, so report text matches that style.
    """
    return F.regexp_replace(F.format_number(col_(c), decimals), ",", "")


def py_round(c: Column | str, decimals: int) -> Column:
    """Round a double half-to-even on its exact binary value (Python ``round``)."""
    return fixed(c, decimals).try_cast("double")


def percent(c: Column | str, decimals: int = 1) -> Column:
    """``0.4832`` -> ``'48.3%'``."""
    return F.concat(fixed(col_(c) * 100.0, decimals), F.lit("%"))


def percent_or_na(c: Column | str, decimals: int = 0) -> Column:
    """Whole-number percentage for report cells; null gives ``'N/A'``."""
    return F.coalesce(percent(c, decimals), F.lit("N/A"))


def thousands(c: Column | str) -> Column:
    """``12345`` -> ``'12,345'``; null gives ``'N/A'``."""
    return F.coalesce(F.format_number(col_(c), 0), F.lit("N/A"))


def percent_compact(c: Column | str) -> Column:
    """Rate as a percentage to one place with a trailing ``.0`` dropped.

    ``0.582`` -> ``'58.2'``, ``0.5`` -> ``'50'``, ``1`` -> ``'100'``.
    """
    s = fixed(col_(c) * 100.0, 1)
    return F.when(s.contains("."), F.regexp_replace(F.regexp_replace(s, "0+$", ""), r"\.$", "")).otherwise(s)


def signed(c: Column | str, decimals: int = 1) -> Column:
    """Number with an explicit sign, ``+2.3`` or ``-1.7``."""
    c = col_(c)
    return F.concat(F.when(c >= 0, F.lit("+")).otherwise(F.lit("")), fixed(c, decimals))
