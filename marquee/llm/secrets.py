"""Secret scanning with a trigram index, in DataFrame expressions only.

From each rule's regular expression follow the character triples that any match
must contain, as a choice of sets.  An inverted index of those triples over the
corpus yields the texts that a rule has to be tried on; rules without such
triples, like a run of hexadecimal digits, are tried on every text.
"""

from __future__ import annotations

from itertools import product
from re import _parser as regex
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """A kind of secret: its pattern, and how long the given group has to be at least."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
MARK = "[removed]"
#: A part of a pattern with more spellings than this isn't spelled out.
_SPELLINGS = 64


def _spell(node) -> set[str] | None:
    """All strings that a part of a pattern matches, if they are few."""
    op, arg = node
    if op is regex.LITERAL:
        return {chr(arg)}
    if op is regex.SUBPATTERN:
        return _spell_all(arg[-1])
    if op is regex.BRANCH:
        parts = [_spell_all(x) for x in arg[1]]
        return None if None in parts else set().union(*parts)
    if op is regex.IN and all(x[0] is regex.LITERAL for x in arg):
        return {chr(x[1]) for x in arg}
    if op is regex.MAX_REPEAT and arg[1] == 1:
        inner = _spell_all(arg[2])
        return inner if inner is None or arg[0] else inner | {""}
    return None


def _spell_all(nodes) -> set[str] | None:
    strings = {""}
    for node in nodes:
        more = _spell(node)
        if more is None or len(strings) * len(more) > _SPELLINGS:
            return None
        strings = {a + b for a, b in product(strings, more)}
    return strings


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams, one of which every matching text holds in full.

    An empty list means that nothing is certain and all texts must be scanned.
    """
    best, run = [], {""}
    for node in [*regex.parse(pattern), None]:
        more = _spell(node) if node else None
        if more is not None and len(run) * len(more) <= _SPELLINGS:
            run = {a + b for a, b in product(run, more)}
            continue
        sets = {frozenset(s[i : i + 3].lower() for i in range(len(s) - 2)) for s in run}
        sets = [s for s in sets if not any(o < s for o in sets)]
        if all(sets) and (not best or min(map(len, sets)) > min(map(len, best))):
            best = sets
        run = more if more is not None else {""}
    return sorted(best, key=sorted)


def candidates(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(text_key, kinds): by hash of the text, the indexed rules that may match it.

    Postings are (trigram, text_key); a text is a candidate if they hold all
    trigrams of one of the rule's sets.  Texts with equal hashes share
    postings, which can only add candidates.
    """
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    indexed = sorted({t for q in queries.values() for s in q for t in s})
    folded = F.lower("text")
    postings = docs.select(F.xxhash64("text").alias("text_key"), F.explode(F.array_compact(F.array(
        *(F.when(F.contains(folded, F.lit(t)), F.lit(t)) for t in indexed)))).alias("trigram")) if indexed else None
    if postings is None:
        return docs.select(F.xxhash64("text").alias("text_key"), F.array().cast("array<string>").alias("kinds")).limit(0)
    held = postings.groupBy("text_key").agg(F.collect_set("trigram").alias("held"))
    has = lambda s: F.size(F.array_intersect("held", F.array(*map(F.lit, sorted(s))))) == len(s)
    found = []
    for kind, sets in queries.items():
        any_set = has(sets[0])
        for s in sets[1:]:
            any_set = any_set | has(s)
        found.append(F.when(any_set, F.lit(kind)))
    return held.select("text_key", F.array_compact(F.array(*found)).alias("kinds")).where(F.size("kinds") > 0)


def _tried(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """The rows with ``_kinds``, the indexed rules to try on them."""
    text = docs.withColumn("text", F.coalesce(F.col("text").cast("string"), F.lit("")))
    found = candidates(text, rules).select(F.col("text_key").alias("_key"), F.col("kinds").alias("_kinds"))
    return text.withColumn("_text", F.xxhash64("text")).join(found, F.col("_text") == F.col("_key"), "left")


def _verified(rule: Rule, text: Column) -> tuple[Column, Column, Column]:
    """The text between a rule's matches, the matches, and which candidates the index leaves."""
    tried = F.array_contains("_kinds", rule.kind) if trigram_query(rule.pattern) else F.lit(True)
    tried = F.coalesce(tried, F.lit(False))
    return F.split(text, rule.pattern, -1), F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)), tried


def _long_enough(rule: Rule, match: Column) -> Column:
    return F.length(F.regexp_extract(match, rule.pattern, rule.group)) >= rule.least


def _spans(rule: Rule, order: int) -> Column:
    """Sorted (start, order, end, kind) of a rule's matches, in code points."""
    between, matches, tried = _verified(rule, F.col("text"))
    empty = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")
    steps = F.transform(matches, lambda m, i: F.struct(F.length(F.get(between, i)).alias("gap"), F.length(m).alias("size"), _long_enough(rule, m).alias("good")))

    def step(acc, s):
        start = acc["at"] + s["gap"]
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), (start + s["size"]).alias("end"), F.lit(rule.kind).alias("kind"))
        return F.struct((start + s["size"]).alias("at"), F.when(s["good"], F.concat(acc["spans"], F.array(span))).otherwise(acc["spans"]).alias("spans"))

    found = F.aggregate(steps, F.struct(F.lit(0).alias("at"), empty.alias("spans")), step, lambda acc: acc["spans"])
    return F.when(tried & F.col("text").rlike(rule.pattern), found).otherwise(empty)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Secrets of every row: doc_id, n_<kind> for each rule, spans and their hash.

    Matches of a rule are leftmost and don't overlap; those whose group is too
    short are dropped.  ``spans`` lists kind:start:end by start, then by the
    rules' order, in code points with the end exclusive.  Null texts count as
    empty; repeated rows are reported each.
    """
    rows = _tried(docs.select("doc_id", "text"), rules)
    found = rows.select("doc_id", *(_spans(r, i).alias(r.kind) for i, r in enumerate(rules)))
    spelled = F.transform(F.array_sort(F.concat(*(r.kind for r in rules))), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    return (found.select("doc_id", *(F.size(r.kind).cast("long").alias(f"n_{r.kind}") for r in rules), F.array_join(spelled, ",").alias("spans"))
            .withColumn("base_sha256", F.sha2(F.col("spans").cast("binary"), 256)))


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Assigned passwords and tokens, access keys and long hexadecimal runs in all documents."""
    return find_secrets(spark.read.parquet(f"{folder}/documents.parquet"))


def remove_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, mark: str = MARK) -> DataFrame:
    """The same rows and columns with each secret in ``text`` replaced by ``mark``.

    ``n_chars``, if there is one, follows the new text; null texts become empty.
    """
    rows = _tried(docs.select(F.struct("*").alias("row"), "text"), rules)
    for rule in rules:
        between, matches, tried = _verified(rule, F.col("text"))
        glue = lambda i: F.coalesce(F.get(matches, i), F.lit(""))
        joined = F.array_join(F.transform(between, lambda part, i: F.concat(part, F.when(_long_enough(rule, glue(i)), F.lit(mark)).otherwise(glue(i)))), "")
        rows = rows.withColumn("text", F.when(tried & F.col("text").rlike(rule.pattern), joined).otherwise(F.col("text")))
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return rows.select(row.alias("row")).select("row.*")
