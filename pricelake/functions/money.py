"""Money and percentage expressions, exact in decimal."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelake.schemas import MONEY, PERCENT


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pct(a: Column | str, b: Column | str) -> Column:
    """100 * (a - b) / b rounded to 2 places, half away from zero; null when b is null or 0."""
    a, b = _col(a), _col(b)
    return F.round(F.try_divide((a - b) * F.lit(100), b), 2).cast(PERCENT)


def sorted_median(sorted_prices: Column | str) -> Column:
    """Median of an ascending array of decimals, the mean of the two middle values for even
    sizes, rounded half up to cents; null for an empty array."""
    arr = _col(sorted_prices)
    n = F.size(arr)
    middle = F.floor(n / 2).cast("int")
    odd = F.get(arr, middle)
    even = F.round((F.get(arr, middle - 1) + F.get(arr, middle)) / F.lit(2), 2)
    return (
        F.when(n <= 0, F.lit(None))
        .when(n % 2 == 1, odd)
        .otherwise(even)
        .cast(MONEY)
    )


def second_smallest(sorted_prices: Column | str) -> Column:
    """Second element of an ascending array, repeats included; null with fewer than two."""
    return F.get(_col(sorted_prices), 1).cast(MONEY)


def sorted_quantile(sorted_prices: Column | str, quarter: int) -> Column:
    """The quarter/4 quantile of an ascending decimal array with linear interpolation between
    neighbours (as percentile_cont), rounded half up to cents; null for an empty array."""
    arr = F.col(sorted_prices) if isinstance(sorted_prices, str) else sorted_prices
    n = F.size(arr)
    scaled = (n - 1) * quarter
    lo = F.floor(scaled / 4).cast("int")
    step = (scaled % 4).cast("int")
    low = F.get(arr, lo)
    high = F.coalesce(F.get(arr, lo + 1), low)
    value = F.round(low + (high - low) * step / F.lit(4), 2)
    return F.when(n > 0, value).cast(MONEY)
