"""Column expressions with the null rules of the survey analysis.

Spark's defaults differ from the analysis rules in a few places: a CASE with
an unknown condition takes the ELSE branch, a sum of only nulls is null and a
division by zero fails under ANSI mode. The helpers here state the rule the
features need and compile to plain Catalyst expressions (no Python per row).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Display labels of the highest education code; code 9 ("does not know") is
# shown as primary, as in the survey's published tables.
EDUCATION_LABELS = {
    1: "0. Ninguno",
    2: "1. Preescolar",
    3: "2. Primaria",
    4: "3. Secundaria",
    5: "4. Media",
    6: "5. Superior",
    9: "2. Primaria",
}

# Display labels of the dwelling tenure code P5090.
TENURE_LABELS = {
    1: "1. Propia, pagada",
    2: "2. Propia, la están pagando",
    3: "3. En arriendo",
    4: "4. En usufructo",
    5: "5. Ocupante",
    6: "6. Otra",
}

# Class names of the 0/1 poverty label used by the classifiers.
CLASS_NAMES = {0: "No", 1: "Yes"}


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def if_else(cond: Column, yes, no) -> Column:
    """Two-way choice where an unknown condition gives an unknown result."""
    return F.when(cond, yes).when(~cond, no)


def case_when(*branches: tuple[Column, object], default=None) -> Column:
    """First branch whose condition is true; an unknown condition falls through to the next."""
    expr = None
    for cond, value in branches:
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default) if not isinstance(default, Column) else default)


def fill_missing(c: str | Column, value=0) -> Column:
    """Replace null, and NaN for floating columns, by ``value``."""
    c = col(c)
    return F.when(c.isNull() | F.isnan(c), F.lit(value)).otherwise(c)


def cap_upper(c: str | Column, cap: float = 1.0) -> Column:
    """Values above ``cap`` become ``cap``; nulls stay null (unlike ``least``)."""
    c = col(c)
    return F.when(c > cap, F.lit(cap)).otherwise(c)


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """Floating division that is null where the denominator is 0 or null."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def recode(c: str | Column, mapping: Mapping, default=None) -> Column:
    """Map codes to values with a CASE chain; unmatched and null codes give ``default``."""
    c = col(c)
    expr = None
    for code, value in mapping.items():
        expr = F.when(c == code, F.lit(value)) if expr is None else expr.when(c == code, F.lit(value))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def strict_sum(c: str | Column) -> Column:
    """Sum that is null as soon as any input is null (aggregate)."""
    c = col(c)
    return F.when(F.count(c) == F.count(F.lit(1)), F.sum(c))


def zero_sum(c: str | Column) -> Column:
    """Sum that ignores nulls and is 0 when every input is null (aggregate)."""
    return F.coalesce(F.sum(col(c)), F.lit(0))


def uniform_draw(*cols: str | Column, seed: int = 123) -> Column:
    """A reproducible uniform number in [0, 1) from key columns and a seed.

    The draw depends only on the key values, never on partitioning or task
    order, so reruns and retried tasks give the same numbers.
    """
    h = F.xxhash64(F.lit(seed), *[col(c) for c in cols])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
