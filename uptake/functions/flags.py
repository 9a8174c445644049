"""Raw flag coercion and the funnel flags derived from it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from uptake.functions.text import col_, strip_ws

# A plain decimal number, optionally signed, with an optional exponent.
NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def coerce_stripped(c: Column | str) -> Column:
    """Stripped flag text read as a number and truncated toward zero; junk or null gives 0."""
    s = col_(c)
    as_double = F.when(s.rlike(NUMBER), s.try_cast("double"))
    return F.coalesce(as_double.try_cast("int"), F.lit(0))


def coerce_flag(c: Column | str) -> Column:
    """Flag text read as a number and truncated toward zero; junk or null gives 0.

    ``'1'`` and ``'1.0'`` give 1, ``'1.9'`` gives 1, ``'2'`` gives 2, ``'x'`` gives 0.
    """
    return coerce_stripped(strip_ws(col_(c)))


def is_one(c: Column | str) -> Column:
    """1 when the coerced flag equals 1, else 0."""
    return (col_(c) == 1).cast("int")


def funnel_flags(actioned: Column, dismissed: Column, completed: Column) -> dict[str, Column]:
    """The five funnel flags from coerced raw flags.

    accepted = actioned or completed; adhered = accepted or dismissed;
    executed = actioned; ignored = 1 - adhered. A suggestion can be both
    accepted and dismissed.
    """
    act = actioned == 1
    dis = dismissed == 1
    comp = completed == 1
    accepted = act | comp
    adhered = accepted | dis
    return {
        "is_accepted": accepted.cast("int"),
        "is_dismissed": dis.cast("int"),
        "is_adhered": adhered.cast("int"),
        "is_executed": act.cast("int"),
        "is_ignored": (~adhered).cast("int"),
    }
