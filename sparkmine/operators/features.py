"""Tabular feature engineering: imputation, binning, group sizes, titles, indicators, scaling.

Fitted quantities (means, ranges, category levels) come from the training
rows only and are applied to every row; they are small and travel as literals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmine.functions.strings import extract_title


def column_means(df: DataFrame, cols: list[str]) -> dict[str, float | None]:
    """Means of the non-null values (a fitted, driver-sized result)."""
    row = df.agg(*[F.avg(c).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}


def impute_constant(df: DataFrame, values: dict[str, float | None]) -> DataFrame:
    """Replace nulls by the given constants."""
    return df.select(*[F.coalesce(F.col(c), F.lit(values[c])).alias(c) if c in values else F.col(c)
                       for c in df.columns])


def bin_age(age: Column) -> Column:
    """Age bands (13, 28], (28, 44], above 44; anything else is null."""
    return (F.when((age > 13) & (age <= 28), F.lit("b. (13,28]"))
            .when((age > 28) & (age <= 44), F.lit("c. (28,44]"))
            .when(age > 44, F.lit("d. (44,80]")))


def bin_fare(fare: Column) -> Column:
    """0 for a zero fare, 1 below 48, else 2."""
    return F.when(fare == 0, F.lit(0)).when(fare < 48, F.lit(1)).when(fare >= 48, F.lit(2))


SIZE_LABELS = ["a. alone", "b. 2 ppl", "c. 3 ppl", "d. 4 ppl", "e. 5+ ppl"]


def group_size_label(n: Column) -> Column:
    """Distinct members sharing a key: alone, 2, 3, 4, 5+."""
    return (F.when(n == 1, F.lit(SIZE_LABELS[0])).when(n == 2, F.lit(SIZE_LABELS[1]))
            .when(n == 3, F.lit(SIZE_LABELS[2])).when(n == 4, F.lit(SIZE_LABELS[3]))
            .when(n >= 5, F.lit(SIZE_LABELS[4])))


def correct_travel_size(size: Column, sibsp: Column) -> Column:
    """Raise the group size where the sibling/spouse count shows a larger party."""
    a, b, c, d, e = SIZE_LABELS
    return (F.when((size == a) & (sibsp == 1), F.lit(b))
            .when((size == a) & (sibsp == 2), F.lit(c))
            .when((size == a) & (sibsp == 4), F.lit(e))
            .when((size == b) & (sibsp == 2), F.lit(c))
            .when((size == b) & (sibsp == 3), F.lit(d))
            .when((size == c) & (sibsp == 3), F.lit(d))
            .otherwise(size))


def travel_type(size: Column, sibsp: Column, parch: Column) -> Column:
    """Alone, with family (more than one relative) or with a friend (one relative)."""
    rel = sibsp + parch
    return (F.when(size == SIZE_LABELS[0], F.lit("a. alone"))
            .when(rel > 1, F.lit("b. with family"))
            .when(rel == 1, F.lit("c. with friend")))


TITLE_GROUPS = ["Mr", "Miss", "Mrs", "Master"]


def title_group(title: Column) -> Column:
    """The four common titles stay; anything else (null included) is ``other``."""
    return F.when(title.isin(*TITLE_GROUPS), title).otherwise(F.lit("other"))


def distinct_members(df: DataFrame, keys: list[str], member: str, out: str = "n_members") -> DataFrame:
    """Join each row to the number of distinct non-null ``member`` values sharing its ``keys``.

    A grouped count joined back, not a collect per group, so a very large group
    is aggregated partially on every executor.
    """
    counts = df.groupBy(*keys).agg(F.count_distinct(member).alias(out))
    return df.join(counts, keys, "left")


def passenger_title(name: Column) -> Column:
    """Title of a ``Surname, Title. Given`` name."""
    return extract_title(name)


def indicator(c: Column) -> Column:
    """1.0 when the condition holds, 0.0 otherwise (null counts as 0)."""
    return F.when(c, F.lit(1.0)).otherwise(F.lit(0.0))


def fit_ranges(df: DataFrame, cols: list[str]) -> dict[str, tuple[float, float]]:
    """Minimum and maximum per column (a fitted, driver-sized result)."""
    row = df.agg(*[F.min(c).alias(f"lo_{c}") for c in cols], *[F.max(c).alias(f"hi_{c}") for c in cols]).first()
    return {c: (row[f"lo_{c}"], row[f"hi_{c}"]) for c in cols}


def min_max_scale(c: Column, lo: float | None, hi: float | None) -> Column:
    """(x - lo) / (hi - lo), dividing by 1 when hi = lo; values are not clipped."""
    if lo is None or hi is None:
        return c.cast("double")
    span = (hi - lo) if hi != lo else 1.0
    return (c - F.lit(float(lo))) / F.lit(float(span))
