"""Column expressions shared by the study rules.

All helpers return native Spark ``Column`` expressions, so they run inside
whole-stage code generation.  They pin down the missing-value semantics the
rules need, which differ from Spark's defaults in a few places:

* set membership of a missing value is false, not null (``in_set``);
* a conditional with a missing test stays missing (``if_else``);
* a clamp keeps missing values missing (``clamp_low`` / ``clamp_high``);
* ordered recode rules let the last matching rule win (``recode``).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


#: White space that may surround a code.
BLANK = " \t\n\r\f\v"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag(cond: Column) -> Column:
    """Boolean to 1/0, null when the condition is null."""
    return cond.cast("int")


def in_set(c: str | Column, values: Iterable[Any]) -> Column:
    """True when the value is in ``values``; false (never null) otherwise."""
    return F.coalesce(col(c).isin(list(values)), F.lit(False))


def clean_code(c: str | Column) -> Column:
    """Code text trimmed of surrounding white space and upper-cased."""
    return F.upper(F.btrim(col(c), F.lit(BLANK)))


def _sql_text(value: str) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def any_code(cols: Sequence[str], codes: Iterable[str]) -> Column:
    """1 if any of the code slots, cleaned, is in ``codes``; never null.

    Built as one SQL expression so the whole test is a single call into the
    JVM while the plan is assembled.
    """
    listed = ", ".join(_sql_text(str(x).upper()) for x in codes)
    blank = _sql_text(BLANK)
    slots = ", ".join(f"upper(btrim(`{c}`, {blank}))" for c in cols)
    return F.expr(
        f"cast(exists(array({slots}), x -> coalesce(x IN ({listed}), false)) as int)"
    )


def if_else(test: Column, yes: Any, no: Any) -> Column:
    """``yes`` when true, ``no`` when false, null when the test is null."""
    return F.when(test, yes).when(~test, no)


def recode(rules: Sequence[tuple[Column, Any]]) -> Column:
    """Ordered rules ``(condition, value)``; the last matching rule wins.

    Unmatched rows (and rows whose matching tests are all null) are null.
    """
    out = None
    for cond, value in reversed(rules):
        out = F.when(cond, value) if out is None else out.when(cond, value)
    return out


def clamp_low(c: str | Column, low: float) -> Column:
    """Raise values below ``low`` to ``low``; nulls stay null."""
    c = col(c)
    return F.when(c < low, F.lit(low)).otherwise(c)


def clamp_high(c: str | Column, high: float) -> Column:
    """Lower values above ``high`` to ``high``; nulls stay null."""
    c = col(c)
    return F.when(c > high, F.lit(high)).otherwise(c)
