"""Data-quality checks: uniqueness, not-null and length rules, gathered into
one report table so a load or build can fail before (or right after) it
writes.

Not-null and length rules of one table are answered by a single aggregation
pass; each uniqueness rule is one partially aggregated group-by.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class DataQualityError(RuntimeError):
    """Raised when a check finds violations; ``failures`` lists them."""

    def __init__(self, message: str, failures: list[tuple]):
        super().__init__(message)
        self.failures = failures


def duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` that occur more than once, with counts."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("count")).where(F.col("count") > 1))


def _unpivot(one_row: DataFrame, labels: list[tuple], label_cols: Sequence[str],
             value_name: str) -> DataFrame:
    """Turn a one-row frame of counts (columns ``c0, c1, ...``) into one row
    per label tuple."""
    structs = [F.struct(*[F.lit(v).alias(n) for n, v in zip(label_cols, lab)],
                        F.col(f"c{i}").cast("long").alias(value_name))
               for i, lab in enumerate(labels)]
    return one_row.select(F.inline(F.array(*structs)))


def constraint_violations(tables: dict[str, DataFrame],
                          rules: Iterable[tuple[str, str, str]]) -> DataFrame:
    """``table_name, column_name, rule, violations`` for each rule, zero counts
    included.  Rules: ``not_null``, ``unique`` and ``max_length_<n>``
    (characters).

    All not-null and length rules of a table share one aggregation; each
    uniqueness rule is one group-by.  The parts are unioned, so a single job
    runs them side by side.
    """
    label_cols = ["table_name", "column_name", "rule"]
    parts: list[DataFrame] = []
    for table, df in tables.items():
        mine = [(t, c, r) for t, c, r in rules if t == table]
        simple, exprs = [], []
        for t, c, r in mine:
            if r == "not_null":
                simple.append((t, c, r))
                exprs.append(F.count_if(F.col(c).isNull()))
            elif r.startswith("max_length_"):
                simple.append((t, c, r))
                exprs.append(F.count_if(F.length(c) > int(r.rsplit("_", 1)[1])))
            elif r == "unique":
                counted = duplicate_values(df, c).agg(F.count(F.lit(1)).alias("c0"))
                parts.append(_unpivot(counted, [(t, c, r)], label_cols, "violations"))
            else:
                raise ValueError(f"unknown rule {r}")
        if simple:
            one = df.agg(*[e.alias(f"c{i}") for i, e in enumerate(exprs)])
            parts.append(_unpivot(one, simple, label_cols, "violations"))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report


def quality_report(models: dict[str, DataFrame],
                   checks: Iterable[tuple[str, str, str]]) -> DataFrame:
    """``model, column_name, test, failures`` for each (model, column, test)
    check; ``test`` is ``unique`` (distinct non-NULL values occurring more
    than once) or ``not_null`` (NULL rows)."""
    report = constraint_violations(models, list(checks))
    return report.select(F.col("table_name").alias("model"), "column_name",
                         F.col("rule").alias("test"), F.col("violations").alias("failures"))


def require_clean(report: DataFrame, count_column: str, what: str) -> DataFrame:
    """Raise ``DataQualityError`` when any row of ``report`` has a positive
    count; otherwise return the report."""
    bad = [tuple(r) for r in report.where(F.col(count_column) > 0).collect()]
    if bad:
        raise DataQualityError(f"{what}: {len(bad)} check(s) failed: {bad}", bad)
    return report
