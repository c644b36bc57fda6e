"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Run statuses the service API treats as failed, compared lower-cased.
FAILED_STATUSES = ("error", "failed")
# Billing statuses of a live subscription.
LIVE_STATUSES = ("trialing", "active", "past_due")

# All Unicode white space, for trimming the way JavaScript's trim() does
# (Spark's trim() strips only the space character).
_WS = r"[\s\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000\ufeff]"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_failed(status="status") -> Column:
    """Failed by the API rule: lower-cased status is 'error' or 'failed'; NULL is not."""
    return F.coalesce(F.lower(col(status)).isin(*FAILED_STATUSES), F.lit(False))


def is_status(status, value: str) -> Column:
    """Exact, case-sensitive status match; NULL is no match."""
    return F.coalesce(col(status) == F.lit(value), F.lit(False))


def is_live(status="status") -> Column:
    return F.coalesce(col(status).isin(*LIVE_STATUSES), F.lit(False))


def duration_micros(started="started_at", stopped="stopped_at") -> Column:
    """stopped - started in microseconds; 0 when either is NULL, negatives kept."""
    s, e = col(started), col(stopped)
    return F.when(s.isNotNull() & e.isNotNull(), F.unix_micros(e) - F.unix_micros(s)).otherwise(
        F.lit(0).cast("long")
    )


def duration_ms(started="started_at", stopped="stopped_at") -> Column:
    """stopped - started in fractional milliseconds; 0.0 when either is NULL."""
    return duration_micros(started, stopped) / F.lit(1000.0)


def idiv(a: Column, b: Column) -> Column:
    """Exact floor division of non-negative longs, as a long."""
    return ((a - F.pmod(a, b)) / b).cast("long")


def rate_2dp(n, d) -> Column:
    """100 * n / d rounded half up to 2 decimals, computed in integers; 0.0 when d = 0.

    Doubles would round 1.005 the wrong way; ``(20000 n + d) div 2d`` does not.
    """
    n, d = col(n).cast("long"), col(d).cast("long")
    return F.when(d > 0, idiv(n * 20000 + d, d * 2) / F.lit(100.0)).otherwise(F.lit(0.0))


def round_half_up_int(x) -> Column:
    """Round a double half up to an int (89.5 -> 90)."""
    return F.floor(col(x) + F.lit(0.5)).cast("int")


def js_trim(c) -> Column:
    """Strip leading and trailing white space of any kind."""
    return F.regexp_replace(col(c), rf"^{_WS}+|{_WS}+$", "")


def blank_to_null(c) -> Column:
    c = col(c)
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def cut(c, n: int) -> Column:
    """First n characters (code points)."""
    return F.substring(col(c), 1, n)


def ellipsize(c, limit: int) -> Column:
    """Text longer than ``limit`` becomes its first ``limit - 3`` characters plus '...'."""
    c = col(c)
    return F.when(F.length(c) > limit, F.concat(F.substring(c, 1, limit - 3), F.lit("..."))).otherwise(c)


def bool_true(c) -> Column:
    """True only when the flag is true (NULL counts as false)."""
    return F.coalesce(col(c), F.lit(False))


def active_or_null(c="is_active") -> Column:
    """Seat rule: a user with a NULL active flag still holds a seat."""
    return F.coalesce(col(c), F.lit(True))


def well_formed(text: str | None) -> str | None:
    """``text`` with every unpaired surrogate replaced by U+FFFD.

    Escapes in valid JSON can name half a character, which no encoding stores.
    """
    if text is None:
        return None
    try:
        text.encode("utf-8")
        return text
    except UnicodeEncodeError:
        return text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
