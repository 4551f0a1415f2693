"""Parse, aggregate and divide monetary amounts without losing precision."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgermill.functions.text import first_match, is_full_match, strip

AMOUNT_TYPE = "decimal(18,2)"
TOTAL = "decimal(28,2)"

# Transaction amount ranges, each with its exclusive upper bound.
AMOUNT_RANGES = (("SMALL", 100), ("MEDIUM", 1_000), ("LARGE", 10_000))
LARGEST_RANGE = "VERY_LARGE"

_MANTISSA_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_NUMBER_PATTERN = _MANTISSA_PATTERN + r"(?:[eE][+-]?0*[0-9]{1,4})?"
# Numbers that round to zero at two decimal places but whose exponent is out of range for a cast.
_EFFECTIVE_ZERO_PATTERN = (
    rf"{_MANTISSA_PATTERN}[eE]-0*+[0-9]{{5,}}|[+-]?(?:0++\.?0*+|\.0++)[eE][+-]?[0-9]+"
)


def parse_amount(cell: Column) -> Column:
    """Parse a statement cell as an amount: 0 if null or empty, null if not numeric.

    All commas are removed, so any digit grouping is accepted.
    """
    text = F.replace(strip(cell), F.lit(","))
    zero = F.lit(0).cast(AMOUNT_TYPE)
    return F.coalesce(
        F.when(cell.isNull() | (cell == ""), zero),
        F.when(is_full_match(text, _NUMBER_PATTERN), text.try_cast(AMOUNT_TYPE)),
        F.when(is_full_match(text, _EFFECTIVE_ZERO_PATTERN), zero),
    )


def amount_range(debit: Column, credit: Column) -> Column:
    """Return the amount range of the debit if it is positive, otherwise of the credit."""
    amount = F.when(debit > 0, debit).otherwise(credit)
    return first_match(
        ((amount < limit, name) for name, limit in AMOUNT_RANGES), LARGEST_RANGE
    )


def log_bucket(amount: Column, buckets_per_log_unit: int) -> Column:
    """Return an integer log-scale bucket that increases monotonically with the amount."""
    return F.floor(
        F.signum(amount) * F.log1p(F.abs(amount) * 100) * buckets_per_log_unit
    )


def turnover() -> Column:
    """Return the sum of a ledger row's debit and credit."""
    return F.col("debit") + F.col("credit")


def total(amount: Column | str) -> Column:
    """Aggregate to an exact sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL)


def mean(amount: Column | str) -> Column:
    """Aggregate to the mean as a double; ``avg`` would round a decimal mean to six places."""
    return safe_divide(F.sum(amount), F.count(amount))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as a double, or null if the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def divide_half_even(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide decimals exactly, rounding once to ``scale`` decimal places with half-even rounding.

    Decimal division already rounds, so ``bround(a / b)`` can mistake a near tie for a tie. To avoid
    double rounding, compute the even part of the quotient exactly, then add 0, 1 or 2 depending on
    the remainder.
    """
    dividend = F.abs(numerator) * 10**scale
    divisor = F.abs(denominator)
    remainder = dividend % (divisor * 2)
    increment = (
        F.when(remainder * 2 <= divisor, 0)
        .when(remainder * 2 < divisor * 3, 1)
        .otherwise(2)
    )
    unscaled_quotient = ((dividend - remainder) / divisor).cast(
        "decimal(32,0)"
    ) + increment
    scale_factor = Decimal(1).scaleb(-scale)
    return unscaled_quotient * F.when(
        (numerator < 0) == (denominator < 0), scale_factor
    ).otherwise(-scale_factor)


def label_by_sign(amount: Column, positive: str, negative: str, zero: str) -> Column:
    """Return the ``positive``, ``negative`` or ``zero`` label based on the sign of the amount."""
    return F.when(amount > 0, positive).when(amount < 0, negative).otherwise(zero)
