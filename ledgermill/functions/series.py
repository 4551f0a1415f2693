"""Statistics for monthly time series, stored as arrays of amounts in chronological order."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgermill.functions.money import (
    TOTAL,
    label_by_sign,
    divide_half_even,
    safe_divide,
)

GROWTH_TYPE = "decimal(28,4)"
GROWTH_SCALE = 4
RECENT_MONTHS = 3
STABLE_THRESHOLD = Decimal("0.1")


def fill_missing_months(months: Column, amount_by_month: Column) -> Column:
    """Convert a month-to-amount map to a series, filling missing months with 0."""
    zero = F.lit(0).cast(TOTAL)
    return F.transform(months, lambda month: F.coalesce(amount_by_month[month], zero))


def total(series: Column, data_type: str = TOTAL) -> Column:
    """Return the exact sum as the decimal type ``data_type``."""
    return F.aggregate(
        series, F.lit(0).cast(data_type), lambda acc, x: (acc + x).cast(data_type)
    )


def mean(series: Column) -> Column:
    """Return the mean over all months."""
    return safe_divide(total(series), F.size(series))


def median(amounts: Column) -> Column:
    """Return the exact median, averaging the two middle values if the count is even."""
    sorted_amounts = F.sort_array(amounts)
    size = F.size(amounts)
    return (
        F.get(sorted_amounts, F.shiftright(size - 1, 1))
        + F.get(sorted_amounts, F.shiftright(size, 1))
    ) / 2


def volatility(series: Column) -> Column:
    """Return the sample standard deviation, or 0 for a single month."""

    def add_squared_deviation(acc: Column, amount: Column) -> Column:
        deviation = amount.cast("double") - acc["mean"]
        return acc.withField("squares", acc["squares"] + deviation * deviation)

    initial = F.struct(mean(series).alias("mean"), F.lit(0.0).alias("squares"))
    sum_of_squares = F.aggregate(series, initial, add_squared_deviation)["squares"]
    return F.sqrt(sum_of_squares / F.greatest(F.size(series) - 1, F.lit(1)))


def growth(series: Column) -> Column:
    """Return month-over-month growth rates, rounded to four decimal places.

    The rate is 0 for the first month and whenever the previous month's amount is 0.
    """

    def compute_growth_rate(amount: Column, index: Column) -> Column:
        previous = F.get(series, index - 1)
        rate = divide_half_even(amount - previous, previous, GROWTH_SCALE)
        no_baseline = (index == 0) | (previous == 0)
        return (
            F.when(no_baseline, 0)
            .when(amount == 0, -1)
            .otherwise(rate)
            .cast(GROWTH_TYPE)
        )

    return F.transform(series, compute_growth_rate)


def growth_rate(series: Column) -> Column:
    """Return the mean monthly growth rate as a percentage."""
    return safe_divide(total(growth(series), GROWTH_TYPE) * 100, F.size(series))


def take_last(series: Column, count: int = RECENT_MONTHS) -> Column:
    """Return the last ``count`` elements, or the whole series if it is shorter."""
    return F.slice(series, -F.least(F.size(series), F.lit(count)), count)


def peak_month(months: Column, series: Column) -> Column:
    """Return the month with the highest amount, taking the earliest on ties."""
    return _find_first_month(months, series, F.array_max(series))


def lowest_month(months: Column, series: Column) -> Column:
    """Return the month with the lowest amount, taking the earliest on ties."""
    return _find_first_month(months, series, F.array_min(series))


def direction(series: Column) -> Column:
    """Return the trend direction between the last two months; a single month is ``stable``."""
    change = F.element_at(series, -1) - F.try_element_at(series, F.lit(-2))
    return label_by_sign(change, "increasing", "decreasing", "stable")


def trend_direction_with_tolerance(previous: Column, current: Column) -> Column:
    """Return the trend direction between two values, treating changes up to 10% as ``stable``."""
    return (
        F.when(current > previous * (1 + STABLE_THRESHOLD), "increasing")
        .when(current < previous * (1 - STABLE_THRESHOLD), "decreasing")
        .otherwise("stable")
    )


def _find_first_month(months: Column, series: Column, amount: Column) -> Column:
    return F.element_at(months, F.array_position(series, amount).cast("int"))
