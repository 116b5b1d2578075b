"""Integer parsing and exact rounding of ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Signed decimal text: optional sign, digits with an optional fraction, or a bare fraction.
INTEGER_TEXT_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_integer_text(col: Column | str) -> Column:
    """True when the text is signed decimal text that fits a 64-bit integer after rounding."""
    return integer_text(col).isNotNull()


def integer_text(col: Column | str) -> Column:
    """Signed decimal text as a 64-bit integer, rounded half away from zero.

    Text is cast to an exact decimal, rounded once: no float can shift a tie
    ('2.4999999' stays 2, '50.5' is 51, '-2.5' is -3). Null for text that is not
    signed decimal text or does not fit a long.
    """
    c = _c(col)
    plain = c.try_cast("decimal(18,0)")
    # Nearly all text equals its own number written out. The rest is worked out as the only
    # element of an array: a lambda adds little to the generated code, which the JVM interprets
    # instead of compiling where it gets long.
    return F.when(plain.cast("string") == c, plain.cast("long")).when(c.isNotNull(), F.transform(F.array(c), _any_form)[0])


def _any_form(c: Column) -> Column:
    return F.when(c.rlike(INTEGER_TEXT_PATTERN), c.try_cast("decimal(38,0)").try_cast("long"))


def round_ratio(num: Column, den: Column, digits: int = 0) -> Column:
    """num / den rounded half away from zero to ``digits`` places, exactly.

    Computed in integers, sign(n) * ((2|n| * 10^k + d) div 2d) / 10^k with d > 0,
    so 14.375 rounds to 14.38 where a double would give 14.37. Null when either
    side is null or den is 0. Inputs must be integral.
    """
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    scale = F.lit(10**digits).cast("decimal(38,0)")
    sign = F.when(n * d < 0, F.lit(-1)).otherwise(F.lit(1))
    top = F.abs(n) * scale * 2 + F.abs(d)
    bottom = F.abs(d) * 2
    # Exact integer division: subtracting the remainder first makes the quotient whole.
    q = ((top - F.pmod(top, bottom)) / bottom).cast("decimal(38,0)")
    value = sign * q
    out = value.cast("double") / F.lit(float(10**digits)) if digits else value.cast("long")
    return F.when(d.isNotNull() & n.isNotNull() & (d != 0), out)


def percent_change_text(current: Column, previous: Column) -> Column:
    """(current - previous) * 100 / previous, rounded to a whole number, as text with '%'.

    Null when previous is null or 0, so the first month and a zero base show no change.
    """
    pct = round_ratio((current - previous) * 100, previous, 0)
    return F.when(previous.isNotNull() & (previous != 0), F.concat(pct.cast("string"), F.lit("%")))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double; null when den is null or 0 instead of failing."""
    return F.when(den.isNotNull() & (den != 0), num.cast("double") / den.cast("double"))


def correlation(x: Column, y: Column) -> Column:
    """Aggregate: Pearson correlation over rows with both values; null where either is constant.

    Spark's own ``corr`` divides by zero there, which is an error in ANSI mode.
    """
    both = x.isNotNull() & y.isNotNull()
    a, b = F.when(both, x), F.when(both, y)
    varies = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    return F.when(varies, F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b)))
