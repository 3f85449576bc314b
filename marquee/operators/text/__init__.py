"""Tag sentiment: word-list labelling, TF-IDF features and a logistic classifier.

The word lists replace a per-row tagger and a rule-based sentiment engine:
a tag is opinionated when one of its tokens is listed as an adjective or
adverb, and its score is the sum of listed valences with simple negation,
squashed into (-1, 1).  A word list ignores context, so these labels differ
from a real tagger's or a full rule engine's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.columns import WHITE_SPACE_CLASS, strip_ws

# Part-of-speech tags that mark an opinion word: adjectives and adverbs.
OPINION_POS = ("JJ", "JJR", "JJS", "RB", "RBR", "RBS")
# Words that negate the token right after them, and the negation factor.
NEGATIONS = ("not", "never", "no", "isn't", "wasn't", "aren't", "don't", "doesn't", "didn't")
NEGATION_SCALE = -0.74
# The compound normalisation constant: x / sqrt(x^2 + alpha).
COMPOUND_ALPHA = 15.0
POSITIVE_AT = 0.05
NEGATIVE_AT = -0.05

_PUNCT = "[!\"#$%&'()*+,\\-./:;<=>?@\\[\\\\\\]^_`{|}~]"
WORD_RUN = "[\\p{L}\\p{N}_]{2,}"
MAX_BROADCAST_WORDS = 1_000_000


def pieces(text: str | Column) -> Column:
    """White-space separated pieces of a text, empty ones dropped."""
    t = F.col(text) if isinstance(text, str) else text
    return F.filter(F.split(t, f"{WHITE_SPACE_CLASS}+"), lambda p: F.length(p) > 0)


def strip_punct(piece: Column) -> Column:
    return F.regexp_replace(piece, f"^{_PUNCT}+|{_PUNCT}+$", "")


def tokens(text: str | Column) -> Column:
    """Pieces stripped of punctuation at both ends; empty results dropped."""
    return F.filter(F.transform(pieces(text), strip_punct), lambda p: F.length(p) > 0)


def _checked_small(df: DataFrame, what: str) -> DataFrame:
    n = df.count()
    if n > MAX_BROADCAST_WORDS:
        raise ValueError(f"{what} has {n} entries, above the broadcast bound {MAX_BROADCAST_WORDS}")
    return df


def opinion_words(pos_lexicon: DataFrame) -> DataFrame:
    """One row: the set of tokens listed with an adjective or adverb tag (size-checked)."""
    words = pos_lexicon.filter(F.col("pos").isin(list(OPINION_POS))).select("token").distinct()
    _checked_small(words, "the opinion word list")
    return words.agg(F.collect_set("token").alias("_opinion"))


def opinion_filter(tags: DataFrame, pos_lexicon: DataFrame) -> DataFrame:
    """Rows whose tag holds a listed adjective or adverb; repeated rows stay."""
    words = opinion_words(pos_lexicon)
    return tags.crossJoin(F.broadcast(words)).filter(
        F.arrays_overlap(tokens("tag"), F.col("_opinion"))).drop("_opinion")


def valence_map(valence_lexicon: DataFrame) -> DataFrame:
    """One row: token -> mean valence (size-checked before it is broadcast)."""
    _checked_small(valence_lexicon, "the valence lexicon")
    return valence_lexicon.agg(
        F.map_from_entries(F.collect_list(F.struct("token", F.col("mean_valence").cast("double")))).alias("_val"))


def compound_score(text: str | Column, lexicon: Column) -> Column:
    """Lexicon score of a text in (-1, 1); 0 when no token matches.

    A piece listed as it is (such as an emoticon) matches unstripped; other
    pieces are stripped of punctuation first.  A token right after a
    negation word counts with factor -0.74.
    """
    toks = F.filter(
        F.transform(pieces(text), lambda p: F.when(F.try_element_at(lexicon, p).isNotNull(), p).otherwise(strip_punct(p))),
        lambda p: F.length(p) > 0,
    )
    negations = F.array(*[F.lit(w) for w in NEGATIONS])

    def add(total, t):
        val = F.coalesce(F.try_element_at(lexicon, t), F.lit(0.0))
        negated = F.coalesce(F.array_contains(negations, total["before"]), F.lit(False))
        return F.struct((total["x"] + F.when(negated, val * F.lit(NEGATION_SCALE)).otherwise(val)).alias("x"), t.alias("before"))

    # the text is split wherever ``toks`` stands, so the token before is carried along and the sum is squashed in the same expression
    return F.aggregate(toks, F.struct(F.lit(0.0).alias("x"), F.lit(None).cast("string").alias("before")), add,
                       lambda total: total["x"] / F.sqrt(total["x"] * total["x"] + F.lit(COMPOUND_ALPHA)))


def lexicon_score(tags: DataFrame, valence_lexicon: DataFrame) -> DataFrame:
    """Adds ``compound``, scored per row against the broadcast one-row lexicon map."""
    lex = valence_map(valence_lexicon)
    return tags.crossJoin(F.broadcast(lex)).withColumn("compound", compound_score(F.col("tag"), F.col("_val"))).drop("_val")


def label_3class(scored: DataFrame) -> DataFrame:
    label = lambda c: F.when(c >= POSITIVE_AT, "positive").when(c <= NEGATIVE_AT, "negative").otherwise("neutral")
    # within a list the score is one value: a filter on the label does not work it out for each comparison
    return scored.withColumn("sentiment", F.element_at(F.transform(F.array("compound"), label), 1))


def weak_label_binary(tags: DataFrame, pos_lexicon: DataFrame, valence_lexicon: DataFrame) -> DataFrame:
    """Opinionated tags labelled positive or negative; neutral rows dropped."""
    labelled = label_3class(lexicon_score(opinion_filter(tags, pos_lexicon), valence_lexicon))
    return labelled.filter(F.col("sentiment") != "neutral").drop("compound")


def clean_text(text: str | Column) -> Column:
    t = F.col(text) if isinstance(text, str) else text
    return F.lower(strip_ws(t))
