"""Cleaning, profiling of missing values and splitting of the raw rating tables."""

from marquee.operators.clean.ratings import (
    filter_rating_range, in_range, drop_orphans, dedup_keep_last,
    clean_star_ratings, clean_half_ratings, cleaning_audit, rejected_lines,
)
from marquee.operators.clean.catalog import (
    clean_raters, parse_film_titles, film_genre_flags, clean_film_tags, clean_films,
)
from marquee.operators.clean.missing import missing_report
from marquee.operators.clean.split import (
    time_split, random_split, seeded_sample, kth_smallest_key,
)
