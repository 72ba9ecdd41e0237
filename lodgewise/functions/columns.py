"""Column expressions used across the jobs.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation on the executors; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# First number in a text: a signed decimal with a dot, or else unsigned digits.
# The sign belongs to the decimal form only, as in the ranking-page scraper.
NUMBER_PATTERN = r"[-+]?[0-9]*\.[0-9]+|[0-9]+"

# Leading or trailing Unicode white space (tabs, newlines, no-break spaces).
EDGE_SPACE_PATTERN = r"(?U)^\s+|\s+$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; other values pass through."""
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def nan_free(df: DataFrame) -> DataFrame:
    """Every float and double column with NaN turned into NULL."""
    fixed = {
        f.name: nan_to_null(f.name).cast(f.dataType)
        for f in df.schema.fields
        if isinstance(f.dataType, (T.DoubleType, T.FloatType))
    }
    return df.withColumns(fixed) if fixed else df


def is_missing(c: str | Column, dtype: T.DataType | None = None) -> Column:
    """NULL, or NaN for floating columns."""
    c = col_of(c)
    if dtype is not None and not isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull()
    return c.isNull() | F.isnan(c)


def flag_is_one(c: str | Column) -> Column:
    """True only for exactly 1; NULL and every other value give false."""
    return col_of(c).eqNullSafe(F.lit(1))


def exact_mean(c: str | Column) -> Column:
    """Sum divided by count, kept in decimal when the input is decimal.

    Spark's ``avg`` of a decimal rounds to a few places before any later
    rounding; dividing the exact sum avoids a second rounding step.
    """
    c = col_of(c)
    return F.try_divide(F.sum(c), F.count(c))


def rounded_mean(c: str | Column, digits: int = 2) -> Column:
    """Exact mean rounded half up once, as a double."""
    return F.round(exact_mean(c), digits).cast("double")


def ratio_half_up(num: str | Column, den: str | Column, digits: int) -> Column:
    """num / den for whole-number inputs, rounded half up to ``digits`` places, as a double.

    The rounding is done in integer arithmetic, so a quotient never passes
    through a decimal of limited scale that would round it a first time.
    NULL when den is zero or NULL.
    """
    whole = T.DecimalType(38, 0)
    n, d = col_of(num).cast(whole), col_of(den).cast(whole)
    twice = F.abs(d) * F.lit(2)
    scaled = F.abs(n) * F.lit(2 * 10 ** digits) + F.abs(d)
    steps = F.try_divide(scaled - scaled % twice, F.when(twice != 0, twice))
    return (F.signum(n) * F.signum(d) * steps / F.lit(10 ** digits)).cast("double")


def extract_number(c: str | Column) -> Column:
    """First number in the text as a double, NULL when there is none."""
    c = col_of(c)
    found = F.regexp_extract(c, NUMBER_PATTERN, 0)
    return F.when(found != "", found.try_cast("double"))


def strip_text(c: str | Column) -> Column:
    """Missing text becomes '' and Unicode white space is trimmed at both ends."""
    return F.regexp_replace(F.coalesce(col_of(c), F.lit("")), EDGE_SPACE_PATTERN, "")


def match_key(c: str | Column) -> Column:
    """Lower-cased, stripped text for matching names across sources."""
    return F.lower(strip_text(c))


def cell_at(cells: str | Column, index: str | Column) -> Column:
    """Bounds-checked lookup in an array; NULL when the index is out of range."""
    cells = col_of(cells)
    index = col_of(index)
    return F.when((index >= 0) & (index < F.size(cells)), F.get(cells, index))


def pearson_from_moments(n, sx, sy, sxy, sxx, syy) -> Column:
    """(n*Sxy - Sx*Sy) / sqrt((n*Sxx - Sx^2) * (n*Syy - Sy^2)); NULL on a zero denominator."""
    n, sx, sy, sxy, sxx, syy = (col_of(v) for v in (n, sx, sy, sxy, sxx, syy))
    den = F.sqrt((n * sxx - sx * sx) * (n * syy - sy * sy))
    return F.try_divide(n * sxy - sx * sy, F.when(den != 0, den))


def population_correlation(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation from Spark's stable moment aggregates.

    Equals the raw-moment formula, but a constant input gives an exactly zero
    standard deviation and so a NULL result instead of rounding noise.
    """
    x, y = col_of(x), col_of(y)
    den = F.stddev_pop(x) * F.stddev_pop(y)
    return F.try_divide(F.covar_pop(x, y), F.when(den != 0, den))


def fits_decimal(c: str | Column, precision: int, scale: int) -> Column:
    """True when the value is NULL or narrows to decimal(p, s) after rounding half up."""
    c = col_of(c)
    return c.isNull() | c.try_cast(T.DecimalType(precision, scale)).isNotNull()
