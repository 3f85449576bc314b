"""Rating cleaning: valid range, catalogue check, keep-last deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.columns import utc_timestamp
from marquee.functions.vocab import HALF_RANGE, STAR_RANGE

RATING_COLUMNS = ("user_id", "movie_id", "rating", "timestamp", "seq")


def in_range(ratings: DataFrame, low: float, high: float) -> DataFrame:
    """Rows whose rating lies in [low, high]; a null rating is dropped."""
    return ratings.filter(F.col("rating").between(low, high))


def filter_rating_range(star: DataFrame, half: DataFrame) -> DataFrame:
    """Valid ratings of both scales, tagged ``star`` or ``half``, rating as double.

    Nothing but out-of-range and null ratings is removed: repeated lines,
    re-ratings, orphans and null timestamps stay.
    """
    def tagged(df: DataFrame, name: str, bounds) -> DataFrame:
        return in_range(df, *bounds).select(
            F.lit(name).alias("dataset"), "user_id", "movie_id",
            F.col("rating").cast("double").alias("rating"), "timestamp", "seq",
        )

    return tagged(star, "star", STAR_RANGE).unionByName(tagged(half, "half", HALF_RANGE))


def drop_orphans(ratings: DataFrame, raters: DataFrame, films: DataFrame) -> DataFrame:
    """Ratings whose user and film both exist in the catalogues.

    Two semi joins; the optimiser broadcasts a catalogue side only when its
    measured size is under the broadcast threshold, and shuffles otherwise.
    """
    return (
        ratings.join(raters.select("user_id"), "user_id", "left_semi")
        .join(films.select("movie_id"), "movie_id", "left_semi")
        .select(*ratings.columns)
    )


def dedup_keep_last(ratings: DataFrame, keys=("user_id", "movie_id"), order: str = "seq") -> DataFrame:
    """One row per key: the row with the highest ``order`` value (last in file order).

    ``max_by`` aggregates partially before the shuffle, so a key repeated on
    many lines is reduced map-side and a hot key does not land whole in one task.
    """
    keys = list(keys)
    rest = [c for c in ratings.columns if c not in keys]
    # One max_by per column: rows equal in ``order`` are identical, so the
    # values come from one line, and columns no caller uses are pruned
    # from the aggregation and from the scan.
    lasts = [(F.max(F.col(c)) if c == order else F.max_by(F.col(c), F.col(order))).alias(c) for c in rest]
    return ratings.groupBy(*keys).agg(*lasts).select(*keys, *rest)


def clean_star_ratings(star: DataFrame, raters: DataFrame, films: DataFrame) -> DataFrame:
    """Whole-star ratings: range [1, 5], known users and films, last line per pair, UTC times."""
    valid = drop_orphans(in_range(star, *STAR_RANGE), raters, films)
    return dedup_keep_last(valid.select(*RATING_COLUMNS)).select(
        "user_id", "movie_id", "rating", utc_timestamp("timestamp").alias("timestamp"), "seq"
    )


def clean_half_ratings(half: DataFrame) -> DataFrame:
    """Half-star ratings: range [0.5, 5], last line per pair, UTC times.  No catalogue check."""
    valid = in_range(half, *HALF_RANGE)
    return dedup_keep_last(valid.select(*RATING_COLUMNS)).select(
        "user_id", "movie_id", "rating", utc_timestamp("timestamp").alias("timestamp"), "seq"
    )


def _left_out(rows: DataFrame, name: str, bounds, raters: DataFrame | None = None, films: DataFrame | None = None) -> DataFrame:
    """Rows that cleaning one rating set leaves out, with the first reason that applies."""
    orphan = F.lit(False)
    for catalogue, key in ((raters, "user_id"), (films, "movie_id")):
        if catalogue is not None:
            known = catalogue.select(key, F.lit(True).alias(f"known_{key}")).distinct()
            rows = rows.join(known, key, "left")
            orphan = orphan | F.col(f"known_{key}").isNull()
    wrong = ~F.coalesce(F.col("rating").between(*bounds), F.lit(False))
    early = F.when(wrong, "bad_rating").when(orphan, "orphan")
    # equal rows are counted and repeated at the end, so that one copy of the kept row can be taken away
    counted = rows.select(*RATING_COLUMNS, early.alias("reason")).groupBy(*RATING_COLUMNS, "reason").agg(F.count("*").alias("n"))
    last = counted.where("reason is null").groupBy("user_id", "movie_id").agg(F.max("seq").alias("last"))
    joined = counted.join(last, ["user_id", "movie_id"], "left")
    kept = F.col("reason").isNull() & (F.col("seq") == F.col("last"))
    reason = F.coalesce("reason", F.when(kept, "copy").otherwise("superseded"))
    times = F.col("n") - F.when(kept, 1).otherwise(0)
    return joined.select(F.lit(name).alias("dataset"), "user_id", "movie_id", F.col("rating").cast("double").alias("rating"), "timestamp", "seq",
                         reason.alias("reason"), F.explode(F.array_repeat(F.lit(0), times.cast("int"))).alias("copy")).drop("copy")


def rejected_lines(star: DataFrame, half: DataFrame, raters: DataFrame, films: DataFrame) -> DataFrame:
    """Every rating line that the clean tables lack, with the reason.

    ``bad_rating``: null, NaN or out of range.  ``orphan``: unknown user or film
    of a whole-star line.  ``superseded``: a later valid line rates the same
    film.  ``copy``: a further copy of the line that is kept.  Per dataset,
    these rows and the clean ones are as many as the lines read.
    """
    return _left_out(star, "star", STAR_RANGE, raters, films).unionByName(_left_out(half, "half", HALF_RANGE))


def cleaning_audit(star: DataFrame, raters: DataFrame, films: DataFrame,
                   half: DataFrame, tags: DataFrame) -> DataFrame:
    """Rows entering, surviving each cleaning step and leaving, per source.

    The star counts come from one conditional aggregation over the ratings
    flagged by two left joins against the (unique) catalogue keys.
    """
    from marquee.operators.clean.catalog import clean_film_tags

    known_u = raters.select("user_id", F.lit(True).alias("_u"))
    known_m = films.select("movie_id", F.lit(True).alias("_m"))
    flagged = star.join(known_u, "user_id", "left").join(known_m, "movie_id", "left")
    ok = F.col("rating").between(*STAR_RANGE)
    steps = flagged.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(ok).alias("rows_after_rating_filter"),
        F.count_if(ok & F.col("_u").isNotNull() & F.col("_m").isNotNull()).alias("rows_after_referential_filter"),
    )
    star_out = clean_star_ratings(star, raters, films).agg(F.count(F.lit(1)).alias("rows_out"))
    star_row = steps.crossJoin(star_out).select(
        F.lit("star").alias("dataset"), "rows_in", "rows_after_rating_filter",
        "rows_after_referential_filter", "rows_out",
        (F.col("rows_in") - F.col("rows_after_rating_filter")).alias("dropped_bad_rating"),
        (F.col("rows_after_rating_filter") - F.col("rows_after_referential_filter")).alias("dropped_orphans"),
    )

    def in_out(name: str, raw: DataFrame, out: DataFrame) -> DataFrame:
        n_in = raw.agg(F.count(F.lit(1)).alias("rows_in"))
        n_out = out.agg(F.count(F.lit(1)).alias("rows_out"))
        nul = F.lit(None).cast("bigint")
        return n_in.crossJoin(n_out).select(
            F.lit(name).alias("dataset"), "rows_in", nul.alias("rows_after_rating_filter"),
            nul.alias("rows_after_referential_filter"), "rows_out",
            nul.alias("dropped_bad_rating"), nul.alias("dropped_orphans"),
        )

    return (
        star_row.unionByName(in_out("half", half, clean_half_ratings(half)))
        .unionByName(in_out("tags", tags, clean_film_tags(tags)))
    )
