"""Splits and samples: exact time split, seeded random split, seeded sample.

The exact split never ranks all rows in one task.  It locates the cut row by
repeated histograms: each pass counts rows per value bucket (a small
aggregation), keeps the bucket holding the cut and narrows it, until the cut
key is known exactly; the split itself is then a pair of filters.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BUCKETS = 65536
_LONG_MAX = 2**63 - 1


def kth_smallest_key(df: DataFrame, key_cols, k: int, buckets: int = _BUCKETS):
    """Key of the k-th smallest row (1-based) in the order of ``key_cols``.

    ``key_cols`` are non-null integral columns that together order the rows
    totally.  Returns (key values, rows strictly before the key).  Each pass
    brings at most ``buckets`` counts to the driver, so memory is bounded by
    the parameter, not by the data, and a hot value costs nothing extra.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    cur = df.select(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(key_cols)])
    cur = cur.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        below = 0
        fixed = []
        view = cur
        for i in range(len(key_cols)):
            c = F.col(f"_k{i}")
            lo, hi = view.agg(F.min(c), F.max(c)).first()
            while lo < hi:
                width = -(-(hi - lo + 1) // buckets)
                # decimal arithmetic: keys may span the whole signed 64-bit range
                wide = c.cast("decimal(21,0)")
                b = F.floor((wide - F.lit(lo).cast("decimal(21,0)")) / F.lit(width).cast("decimal(21,0)")).cast("long")
                counts = sorted(
                    tuple(r) for r in view.filter(c.between(lo, hi)).groupBy(b.alias("b")).count().collect()
                )
                acc = below
                chosen = counts[-1][0]
                for bucket, n in counts:
                    if acc + n >= k:
                        chosen = bucket
                        break
                    acc += n
                below = acc
                new_lo = lo + chosen * width
                hi = min(hi, new_lo + width - 1)
                lo = new_lo
                if width == 1:
                    break
            fixed.append(lo)
            view = view.filter(c == F.lit(lo))
        return tuple(fixed), below
    finally:
        cur.unpersist()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage, for inputs scanned several times.

    Uses the session's checkpoint folder (shared by all executors) when one
    is set, otherwise keeps the rows in executor memory and disk.
    """
    if df.sparkSession.sparkContext.getCheckpointDir() or df.sparkSession.conf.get("spark.checkpoint.dir", None):
        from marquee.session import shared_root

        shared_root(df.sparkSession)
        return df.checkpoint()
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def time_split(ratings: DataFrame, ratio: float = 0.8, ts_col: str = "timestamp", order_col: str = "seq") -> DataFrame:
    """Label rows ``train`` or ``test``: the earliest floor(n * ratio) rows train.

    Rows are ordered by time, then by file order (``seq``); null times sort
    last.  The cut is exact and both sides are plain filters of the input.
    """
    if not 0.0 < ratio < 1.0:
        raise ValueError("ratio must lie strictly between 0 and 1")
    t = F.coalesce(F.unix_micros(F.col(ts_col)), F.lit(_LONG_MAX)) if dict(ratings.dtypes)[ts_col].startswith("timestamp") \
        else F.coalesce(F.col(ts_col), F.lit(_LONG_MAX))
    keyed = materialize(ratings.withColumn("_t", t))
    n = keyed.count()
    cut = math.floor(n * ratio)
    if cut == 0:
        train = F.lit(False)
    else:
        (t_cut, s_cut), _ = kth_smallest_key(keyed, ["_t", order_col], cut)
        train = (F.col("_t") < F.lit(t_cut)) | ((F.col("_t") == F.lit(t_cut)) & (F.col(order_col) <= F.lit(s_cut)))
    return keyed.withColumn("split", F.when(train, "train").otherwise("test")).drop("_t")


def _unit_hash(seed: int, *cols) -> F.Column:
    """A seeded, non-negative 63-bit hash of the given columns."""
    return F.xxhash64(F.lit(seed), *cols).bitwiseAND(F.lit(_LONG_MAX))


def random_split(df: DataFrame, row_key: str, seed: int = 42, test_fraction: float = 0.2) -> DataFrame:
    """Seeded, unstratified split: ``split`` is ``test`` for floor(n * fraction) rows.

    Each row is placed by a seeded hash of its own identity ``row_key``, so
    equal rows may land on different sides, labels play no part, and the same
    seed and input give the same split whatever the partitioning.  The test
    side is the rows with the smallest hashes, located exactly by histograms.
    """
    if not 0.0 < test_fraction < 1.0:
        raise ValueError("test_fraction must lie strictly between 0 and 1")
    keyed = materialize(df.withColumn("_h", _unit_hash(seed, F.col(row_key))))
    n = keyed.count()
    n_test = math.floor(n * test_fraction)
    if n_test == 0:
        test = F.lit(False)
    else:
        (h_cut, k_cut), _ = kth_smallest_key(keyed, ["_h", row_key], n_test)
        test = (F.col("_h") < F.lit(h_cut)) | ((F.col("_h") == F.lit(h_cut)) & (F.col(row_key) <= F.lit(k_cut)))
    return keyed.withColumn("split", F.when(test, "test").otherwise("train")).drop("_h")


def seeded_sample(df: DataFrame, n: int, seed: int = 42, key: str = "user_id") -> DataFrame:
    """Exactly min(n, rows) rows without replacement, each with equal chance.

    Rows are ranked by a seeded hash of ``key`` and the first n kept; the top-n
    selection keeps only n rows per partition before merging.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    h = _unit_hash(seed, F.col(key))
    return df.withColumn("_h", h).orderBy("_h", key).limit(n).drop("_h")
