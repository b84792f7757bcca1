"""Small column expressions, built only from ``pyspark.sql.functions``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Probabilities are clipped to [EPS, 1 - EPS] before taking logs, so that a
# confident wrong prediction costs a large but finite amount.
LOG_LOSS_EPS = 1e-15

MICROS_PER_DAY = 86_400_000_000


def safe_div(num: Column, den: Column) -> Column:
    """``num / den`` as a double, or 0 when the denominator is 0 or null.

    Spark 4 runs in ANSI mode, where a plain division by zero raises.
    """
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def sigmoid(margin: Column) -> Column:
    """Logistic function of a margin."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def clipped_log_loss(label: Column, probability: Column) -> Column:
    """Per-row log loss of the probability of class 1, clipped away from 0 and 1."""
    q = F.when(label == 1, probability).otherwise(F.lit(1.0) - probability)
    q = F.least(F.greatest(q, F.lit(LOG_LOSS_EPS)), F.lit(1.0 - LOG_LOSS_EPS))
    return -F.log(q)


def md5_order_key(text: Column, seed: int) -> Column:
    """Lower-case hex MD5 of ``'<seed>:' || text``: the split order of a row. Null texts come first."""
    return F.coalesce(F.md5(F.concat(F.lit(f"{seed}:"), text)), F.lit("0" * 32))


def utc_day(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))
