"""Column expressions shared by the jobs.  All are JVM-side built-ins except
``normal_form``, which needs Unicode normalization that Spark SQL lacks."""

from __future__ import annotations

import datetime as dt
import re
import unicodedata
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def trimmed_length(col: Column | str) -> Column:
    """Length in characters after removing trailing blanks only."""
    c = F.col(col) if isinstance(col, str) else col
    return F.char_length(F.rtrim(c))


def too_long(col: Column | str, max_length: int) -> Column:
    """True when a non-NULL string exceeds its declared length (NULL is never too long)."""
    return F.coalesce(trimmed_length(col) > F.lit(max_length), F.lit(False))


def any_too_long(lengths: dict[str, int]) -> Column:
    cond = F.lit(False)
    for name, n in lengths.items():
        cond = cond | too_long(name, n)
    return cond


def month_start(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(c, "month")


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from one wall-clock timestamp to a later one, whatever the session time zone."""
    gap = end - start
    part = lambda unit: F.extract(F.lit(unit), gap).cast("decimal(18,6)")
    seconds = part("DAY") * 86400 + part("HOUR") * 3600 + part("MINUTE") * 60 + part("SECOND")
    return (seconds * 1_000_000).cast("long")


def as_date_literal(value: dt.date | str | None) -> Column:
    """A date literal; None stands for the session's current date."""
    if value is None:
        return F.current_date()
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def money(value: Decimal | str | float) -> Column:
    """An exact decimal(10,2) literal for fines and thresholds."""
    return F.lit(Decimal(str(value))).cast(T.DecimalType(10, 2))


def round_half_away(numerator_cents: Column, denominator: Column, digits: int = 1) -> Column:
    """Exactly round ``(numerator_cents / 100) / denominator`` to ``digits`` places,
    halves away from zero, using integer arithmetic only.

    Spark's decimal division rounds to six places first, which can turn
    6.2499999 into 6.3; this never rounds twice.
    """
    scale = 10 ** (2 - digits)  # cents per unit of the last kept digit
    den = (denominator.cast("long") * F.lit(scale) * 2).cast("decimal(38,0)")
    num = (F.abs(numerator_cents.cast("long")) * 2 + denominator.cast("long") * F.lit(scale)).cast("decimal(38,0)")
    # floor(num / den) with exact integers: subtract the remainder, then divide evenly.
    q = ((num - F.pmod(num, den)) / den).cast("decimal(38,0)")
    sign = F.when(numerator_cents < 0, F.lit(-1)).otherwise(F.lit(1)).cast("decimal(38,0)")
    return (sign * q / F.lit(10**digits)).cast(T.DecimalType(20, digits))


_NON_ALNUM = re.compile(r"[\W_]+")


def normalize_text(value: str | None) -> str | None:
    """NFKC, full case folding, every run of non-letters/digits to one blank, trimmed."""
    if value is None:
        return None
    s = unicodedata.normalize("NFKC", value).casefold()
    s = _NON_ALNUM.sub(" ", s).strip()
    return s


@F.pandas_udf(T.StringType())
def normal_form(values: pd.Series) -> pd.Series:
    """Vectorised wrapper of ``normalize_text`` (Arrow batches, not per-row calls)."""
    return values.map(normalize_text, na_action="ignore")
