"""Closed vocabularies of the whole-star data set.

These values must equal the published code tables of the rating source, so
they are stated here as given, in their natural order.
"""

# The 18 known genres of the whole-star catalogue, in the source's order.
GENRES = (
    "Action", "Adventure", "Animation", "Children's", "Comedy", "Crime",
    "Documentary", "Drama", "Fantasy", "Film-Noir", "Horror", "Musical",
    "Mystery", "Romance", "Sci-Fi", "Thriller", "War", "Western",
)

# Age codes with their labels and the midpoints used as a numeric feature.
AGE_LABELS = {
    1: "Under 18",
    18: "18-24",
    25: "25-34",
    35: "35-44",
    45: "45-49",
    50: "50-55",
    56: "56+",
}
AGE_MIDPOINTS = {1: 15, 18: 21, 25: 30, 35: 40, 45: 47, 50: 53, 56: 60}

# Occupation codes 0..20 with their labels.
OCCUPATIONS = {
    0: "other",
    1: "academic/educator",
    2: "artist",
    3: "clerical/admin",
    4: "college/grad student",
    5: "customer service",
    6: "doctor/health care",
    7: "executive/managerial",
    8: "farmer",
    9: "homemaker",
    10: "K-12 student",
    11: "lawyer",
    12: "programmer",
    13: "retired",
    14: "sales/marketing",
    15: "scientist",
    16: "self-employed",
    17: "technician/engineer",
    18: "tradesman/craftsman",
    19: "unemployed",
    20: "writer",
}

NO_GENRES_MARKER = "(no genres listed)"

# User feature layout: 18 genre means, 18 genre shares, two demographics and
# one indicator per occupation, the indicators ordered by name (code points).
RMEAN_COLUMNS = tuple(f"rmean_{g}" for g in GENRES)
RSHARE_COLUMNS = tuple(f"rshare_{g}" for g in GENRES)
OCC_COLUMNS = tuple(sorted(f"occ_{label}" for label in OCCUPATIONS.values()))
FEATURE_COLUMNS = RMEAN_COLUMNS + RSHARE_COLUMNS + ("age_midpoint", "is_female") + OCC_COLUMNS

# Rating scales (inclusive bounds).
STAR_RANGE = (1, 5)
HALF_RANGE = (0.5, 5.0)
