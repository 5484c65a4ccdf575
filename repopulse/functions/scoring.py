"""Normalisations, rounding and flags used by every component score.

Notation used throughout the package:

* ``S(x) = x / (1 + x)``    squashes a non-negative count into [0, 1)
* ``L(x) = ln(1 + x)``      log scale that is 0 at 0
* ``N(x) = S(L(x))``        log, then squash
* ``R2(x)``                 two-place rounding with halves to even on ``x * 100``
* ``ratio(a, b) = S(a / b)`` with ``S(0)`` when ``b`` is 0
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def s_shape(c: Column | str) -> Column:
    x = _col(c).cast("double")
    return x / (F.lit(1.0) + x)


def log_scale(c: Column | str) -> Column:
    """``ln(1 + x)``; NULL for ``x <= -1``."""
    return F.log1p(_col(c).cast("double"))


def normalized(c: Column | str) -> Column:
    return s_shape(log_scale(c))


def round2(c: Column | str) -> Column:
    """Round to two places, halves to even on ``x * 100``; ``-0.0`` becomes ``0.0``.

    ``rint`` works on the binary double, which is how array libraries round, while
    Spark's ``round`` and ``bround`` round the decimal expansion and disagree on
    thousands of ordinary values.
    """
    return F.rint(_col(c).cast("double") * 100.0) / 100.0 + F.lit(0.0)


def ratio(a: Column | str, b: Column | str) -> Column:
    """``S(a / b)``, 0 when ``b`` is 0 and NULL when either side is NULL."""
    num, den = _col(a).cast("double"), _col(b).cast("double")
    return F.when(den.isNull() | num.isNull(), F.lit(None).cast("double")).when(den == 0, F.lit(0.0)).otherwise(
        s_shape(num / den))


def presence_flag(c: Column | str) -> Column:
    """1 when a string holds a non-white-space character (Unicode), else 0; NULL is 0."""
    return F.when(_col(c).rlike(r"(?U)\S"), F.lit(1)).otherwise(F.lit(0))


def trim_ws(c: Column | str) -> Column:
    """Strip leading and trailing Unicode white space (``trim`` only strips spaces)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def match_key(c: Column | str) -> Column:
    """Search-term matching key: surrounding white space removed, lower-cased."""
    return F.lower(trim_ws(c))


def clean_count(c: Column | str) -> Column:
    """A count collected as text, such as ``'11,000'``, as a bigint; 0 where it is missing or no number."""
    digits = F.regexp_replace(trim_ws(c), ",", "")
    return F.coalesce(F.when(digits.rlike(r"^[+-]?[0-9]+$"), digits.try_cast("bigint")), F.lit(0).cast("bigint"))
