"""Exact money arithmetic. Amounts are passed as column names or other SQL expressions.

Amounts are stored as doubles but summed as integer cents. Floating-point sums are order-dependent,
so ties, ranks and results at band boundaries would otherwise vary with partitioning.

Cents are 64-bit integers, which Spark sums several times faster than wide decimals. They cover
amounts up to about 9e16; beyond that, Spark's ANSI mode fails the job on overflow. Totals sum very
large amounts separately, as doubles, so that one mistyped amount cannot break every later run.
Use `overflow_safe_total` for metrics that must never fail a job, regardless of row count.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Below this limit, every amount with two decimal places maps to a distinct double.
_FAST_PATH_LIMIT = 1e13

# At or above this threshold, a double no longer has cent precision.
_LARGE_AMOUNT_THRESHOLD = 1e14

# For amounts below this limit, the sum in cents fits in 38 digits regardless of row count.
_WIDE_DECIMAL_LIMIT = 1e22


def finite_or_null(amount: str) -> Column:
    """Return the amount, or null if it is NaN or infinite."""
    return F.expr(f"if({_is_finite(amount)}, {amount}, NULL)")


def cents(amount: str) -> Column:
    """Convert an amount to cents, rounding its decimal form half-up; null if not finite."""
    return F.expr(_to_cents_sql(amount))


def from_cents(amount_cents: str) -> Column:
    """Convert cents to an amount."""
    return F.expr(f"({amount_cents}) / 100")


def partial_totals(amount: str) -> tuple[Column, Column]:
    """Return mergeable partial aggregates: a sum in cents and a separate sum of large amounts."""
    cents_sum, large_sum = _partial_totals_sql(amount)
    return F.expr(cents_sum), F.expr(large_sum)


def total(amount: str) -> Column:
    """Return the exact sum of the finite amounts, or null if there are none."""
    return F.expr(total_sql(amount))


def total_sql(amount: str) -> str:
    cents_sum, large_sum = _partial_totals_sql(amount)
    return f"({cents_sum} / 100 + {large_sum})"


def overflow_safe_total(amount: str, condition: str = "true") -> Column:
    """Sum finite amounts into a struct: exact `cents`, plus a double `excess` for large amounts."""
    decimal_cents = f"""CASE
        WHEN abs({amount}) < {_FAST_PATH_LIMIT}D THEN CAST({_to_cents_sql(amount)} AS decimal(28))
        WHEN abs({amount}) < {_WIDE_DECIMAL_LIMIT}D
            THEN CAST(CAST({amount} AS decimal(25, 2)) * 100 AS decimal(28)) END"""
    is_large = f"abs({amount}) >= {_WIDE_DECIMAL_LIMIT}D AND {_is_finite(amount)}"
    return F.expr(
        f"""struct(coalesce(sum(if({condition}, {decimal_cents}, NULL)), 0) AS cents,
                   coalesce(sum(if({condition} AND {is_large}, {amount}, NULL)), 0) AS excess)"""
    )


def total_or_zero(amount: str) -> Column:
    """Like `total`, but return 0 if there are no finite amounts."""
    return F.coalesce(total(amount), F.lit(0.0))


def delta_cents(new: str, old: str) -> Column:
    """Return `new - old` in cents, treating a missing value as 0."""
    return F.expr(
        f"coalesce({_to_cents_sql(new)}, 0) - coalesce({_to_cents_sql(old)}, 0)"
    )


def _is_finite(amount: str) -> str:
    """Build a finiteness check. Spark orders NaN above infinity, so one comparison rejects both."""
    return f"abs({amount}) < double('Infinity')"


def _partial_totals_sql(amount: str) -> tuple[str, str]:
    is_large = f"abs({amount}) >= {_LARGE_AMOUNT_THRESHOLD}D AND {_is_finite(amount)}"
    return (
        f"sum(if({is_large}, 0L, {_to_cents_sql(amount)}))",
        f"sum(if({is_large}, {amount}, 0D))",
    )


def _to_cents_sql(amount: str) -> str:
    """Build the SQL that converts an amount to cents.

    Casting to decimal goes through a string, so it is only a fallback for amounts that have more
    than two decimal places or are too large for the fast path.
    """
    rounded = f"rint({amount} * 100)"
    return f"""CASE
        WHEN abs({amount}) < {_FAST_PATH_LIMIT}D AND {rounded} / 100 = {amount} THEN bigint({rounded})
        WHEN {_is_finite(amount)} THEN bigint(CAST({amount} AS decimal(20,2)) * 100) END"""
