"""Missing-value report per column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _missing(field: T.StructField) -> F.Column:
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, T.StringType):
        return F.count_if(c.isNull() | (c == ""))
    return F.count_if(c.isNull())


def missing_report(tables) -> DataFrame:
    """Per (dataset, column): n_missing, pct_missing (4 places; 0 when empty) and n_rows.

    ``tables`` is a sequence of (dataset name, DataFrame).  A null counts once;
    in string columns the empty string also counts; blanks do not.  Each table
    is scanned once, by one aggregation.
    """
    parts = []
    for name, df in tables:
        fields = df.schema.fields
        agg = df.agg(F.count(F.lit(1)).alias("n_rows"),
                     *[_missing(f).alias(f"m{i}") for i, f in enumerate(fields)])
        entries = F.array(*[
            F.struct(F.lit(f.name).alias("column"), F.col(f"m{i}").alias("n_missing"))
            for i, f in enumerate(fields)
        ])
        parts.append(
            agg.select(F.lit(name).alias("dataset"), "n_rows", F.inline(entries))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    pct = F.when(F.col("n_rows") == 0, F.lit(0.0)).otherwise(
        F.bround(F.lit(100.0) * F.col("n_missing") / F.col("n_rows"), 4)
    )
    return out.select("dataset", "column", "n_missing", pct.alias("pct_missing"), "n_rows")
