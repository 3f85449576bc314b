"""Tag sentiment jobs: word-list labels, TF-IDF, logistic classifier, scoring.

Tags are read with a per-row key taken at the scan, so repeated rows stay
separate documents and the seeded split places each row on its own.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import explore
from marquee.operators import text as T
from marquee.operators.clean import clean_film_tags, random_split
from marquee.operators.text import classifier as CL
from marquee.operators.text import tfidf
from marquee.plans.data import RatingData
from marquee.plans.segment import job_releases
from marquee.sources.store import Store

TAG_COLUMNS = ["user_id", "movie_id", "tag", "timestamp"]
DOC_COLUMNS = ["user_id", "movie_id", "timestamp", "tag"]
KEY = "row_key"


class TagData(RatingData):
    @cached_property
    def pos(self) -> DataFrame:
        return self.raw.pos_lexicon

    @cached_property
    def valence(self) -> DataFrame:
        return self.raw.valence_lexicon

    @cached_property
    def keyed_tags(self) -> DataFrame:
        return clean_film_tags(self.raw.with_row_key("film_tags", KEY))

    @cached_property
    def weak(self) -> DataFrame:
        """Labelled tags, scored once for the job's several passes."""
        return T.weak_label_binary(self.keyed_tags, self.pos, self.valence).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def split(self) -> DataFrame:
        return random_split(self.weak, KEY, seed=42, test_fraction=0.2)


def _docs_out(weights: DataFrame, docs: DataFrame) -> DataFrame:
    return weights.join(docs.select(KEY, *DOC_COLUMNS), KEY).select(*DOC_COLUMNS, "term", "weight")


def opinion_tag_filter(spark: SparkSession, folder: str) -> DataFrame:
    d = TagData(spark, folder)
    return T.opinion_filter(d.tags_clean, d.pos)


def lexicon_sentiment_score(spark: SparkSession, folder: str) -> DataFrame:
    d = TagData(spark, folder)
    return T.lexicon_score(d.tags_clean, d.valence)


def weak_label_3class(spark: SparkSession, folder: str) -> DataFrame:
    d = TagData(spark, folder)
    return T.label_3class(T.lexicon_score(d.tags_clean, d.valence))


def weak_label_binary(spark: SparkSession, folder: str) -> DataFrame:
    return TagData(spark, folder).weak.select(*TAG_COLUMNS, "sentiment")


def film_reception(spark: SparkSession, folder: str) -> DataFrame:
    """Half-star ratings of every film beside the sentiment of its tags."""
    d = TagData(spark, folder)
    return explore.film_reception(d.titles, d.half_clean, T.weak_label_binary(d.tags_clean, d.pos, d.valence))


def random_split_tags(spark: SparkSession, folder: str) -> DataFrame:
    return TagData(spark, folder).split.select(*TAG_COLUMNS, "sentiment", "split")


def tfidf_words(spark: SparkSession, folder: str) -> DataFrame:
    docs = TagData(spark, folder).weak
    w, _ = tfidf.fit_words(docs, KEY)
    return _docs_out(w, docs)


def _bounded_weights(docs: DataFrame, terms: Column) -> DataFrame:
    w, _ = tfidf.fit_bounded(docs, KEY, terms)
    return _docs_out(w, docs)


def tfidf_word_ngrams(spark: SparkSession, folder: str) -> DataFrame:
    return _bounded_weights(TagData(spark, folder).weak, tfidf.word_ngram_terms(F.col("tag")))


def tfidf_char_ngrams(spark: SparkSession, folder: str) -> DataFrame:
    return _bounded_weights(TagData(spark, folder).weak, tfidf.char_ngram_terms(F.col("tag")))


def tfidf_union(spark: SparkSession, folder: str) -> DataFrame:
    docs = TagData(spark, folder).weak
    words = _bounded_weights(docs, tfidf.word_ngram_terms(F.col("tag"))).withColumn("term", F.concat(F.lit("w:"), "term"))
    chars = _bounded_weights(docs, tfidf.char_ngram_terms(F.col("tag"))).withColumn("term", F.concat(F.lit("c:"), "term"))
    return words.unionByName(chars)


def fit_sentiment(spark: SparkSession, folder: str, refit: bool = False) -> Store:
    """The current tag classifier of these tables, or a new one (always with ``refit``)."""
    return job_releases(spark, folder, "train_tag_sentiment").current_or_new(lambda store: _save_sentiment(spark, folder, store), refit)


def _save_sentiment(spark: SparkSession, folder: str, store: Store) -> None:
    """Weak labels, seeded split, TF-IDF on train only, logistic fit, saved model and report."""
    d = TagData(spark, folder)
    split = d.split
    train = split.filter(F.col("split") == "train")
    test = split.filter(F.col("split") == "test")
    _, idf = tfidf.fit_words(train, KEY)
    vocab = store.write("vocabulary", CL.vocabulary_index(idf))
    model = CL.fit_documents(train, KEY, vocab)
    coef, intercept = CL.coefficient_table(model, spark)
    store.write("coefficients", coef)
    store.write_json("intercept", {"intercept": intercept, "classes": list(CL.CLASSES)})
    scored = CL.p_positive(CL.doc_vectors(test, KEY, vocab), store.read("coefficients"), intercept, vocab.count())
    preds = scored.select(
        "user_id", "movie_id", "tag", F.col("sentiment").alias("label"),
        F.when(F.col("p_positive") > 0.5, "positive").otherwise("negative").alias("predicted"), "p_positive")
    preds = store.write("test_predictions", preds)
    store.write("report", CL.classification_report(preds))


def sentiment_classifier_train(spark: SparkSession, folder: str) -> DataFrame:
    return fit_sentiment(spark, folder, refit=True).read("test_predictions")


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    return CL.classification_report(sentiment_classifier_train(spark, folder))


def train_tag_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    return fit_sentiment(spark, folder, refit=True).read("report")


def score_texts(texts: DataFrame, store: Store, key: str = KEY) -> DataFrame:
    """Score raw texts with a saved classifier: label and class probabilities.

    Texts are stripped and lower-cased first; null or blank texts get no row.
    """
    docs = texts.withColumn("_clean", T.clean_text("tag")).filter(F.length("_clean") > 0)
    vocab = store.read("vocabulary")
    intercept = store.read_json("intercept")["intercept"]
    vec = CL.doc_vectors(docs, key, vocab, text="_clean")
    scored = CL.p_positive(vec, store.read("coefficients"), intercept, vocab.count())
    p = F.col("p_positive")
    return scored.select(
        *[c for c in texts.columns if c != key],
        F.when(p > 0.5, "positive").otherwise("negative").alias("label"),
        F.create_map(F.lit("negative"), F.lit(1.0) - p, F.lit("positive"), p).alias("probabilities"),
    )


def sentiment_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Score every raw tag with the saved classifier."""
    d = TagData(spark, folder)
    store = fit_sentiment(spark, folder)
    return score_texts(d.raw.with_row_key("film_tags", KEY), store).select(
        "user_id", "movie_id", "tag", "label", "probabilities")
