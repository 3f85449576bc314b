"""Near-duplicate documents by SetSketch registers over five-word shingles.

A document's sketch holds, for each register, the least of exponential values
drawn for its shingles, rounded to exponentially spaced steps.  Sketches of two
parts merge by taking the larger register; two documents agree in a register
about as often as their shingle sets overlap.  Groups of registers name the
buckets in which candidates meet; a likelihood estimate from both sketches
discards the unlikely ones and the full shingle sets decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.arrays import Words, chunks, distinct_shingles, mix
from marquee.llm.components import connected
from marquee.llm.storage import saved

REGISTERS = 128
STEP = 1.001
#: Part of the pairs at the least similarity that may share no band.
MISSED = 1e-6
_SHIFT = 4096


def registers(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """SetSketch registers of each row's distinct values, as uint16 (rows, REGISTERS).

    Every value starts a Poisson process over the registers whose arrivals
    follow from its hash.  Drawing stops once later arrivals can't lower any
    register, so large sets need little more than one draw for each value.
    """
    n = len(offsets) - 1
    row = np.repeat(np.arange(n), np.diff(offsets))
    low = np.full(n * REGISTERS, np.inf)
    time, alive, drawn, width = np.zeros(len(values)), np.arange(len(values)), 0, 1
    while len(alive):
        for part in np.array_split(alive, max(1, len(alive) * width // 2_000_000)):
            arrival = np.arange(drawn + 1, drawn + width + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)
            h = mix(values[part][:, None] + arrival)
            at = time[part][:, None] - np.log1p((h >> np.uint64(11)) * -(2.0**-53)).cumsum(axis=1) / REGISTERS
            slot = row[part][:, None] * REGISTERS + (h & np.uint64(REGISTERS - 1)).astype(np.int64)
            np.minimum.at(low, slot.ravel(), at.ravel())
            time[part] = at[:, -1]
        drawn += width
        width = min(2 * width, 64)
        alive = alive[time[alive] < low.reshape(n, REGISTERS).max(axis=1)[row[alive]]]
    with np.errstate(divide="ignore"):
        steps = np.floor(-np.log(low) / np.log(STEP)) + _SHIFT
    return np.clip(steps, 0, 65535).astype(np.uint16).reshape(n, REGISTERS)


def estimate(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of pairs, from their registers and set sizes."""
    above, below = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    u = (size_a / (size_a + size_b))[:, None]
    v = 1 - u
    j = np.linspace(0, 1, 201)[None, :] * np.minimum(u / v, v / u)
    chance = lambda x: np.clip(-np.log1p(-np.clip(x, 0, 1) * (STEP - 1) / STEP) / np.log(STEP), 1e-12, 1)
    up, down = chance(u - v * j), chance(v - u * j)
    fit = above * np.log(up) + below * np.log(down) + (REGISTERS - above - below) * np.log(np.clip(1 - up - down, 1e-12, 1))
    return np.take_along_axis(j, fit.argmax(axis=1)[:, None], axis=1)[:, 0]


def _as_long(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def _sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingles, row offsets and one hash for each row's whole set."""
    values, offsets = distinct_shingles(Words(texts, lower=True))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values, 7))])
    return values, offsets, mix(sums[offsets[1:]] - sums[offsets[:-1]], 8)


def sketches(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, n_shingles, node, registers) for each row.

    ``node`` identifies the shingle set: documents with equal sets share it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            values, offsets, node = _sets(batch.column("text"))
            packed = registers(values, offsets)
            binary = pa.FixedSizeBinaryArray.from_buffers(pa.binary(2 * REGISTERS), len(packed), [None, pa.py_buffer(packed)]).cast(pa.binary())
            yield pa.record_batch([batch.column("doc_id"), batch.column("text_key"), pa.array(np.diff(offsets)), _as_long(node), binary],
                                  ["doc_id", "text_key", "n_shingles", "node", "registers"])

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    return rows.mapInArrow(run, "doc_id long, text_key long, n_shingles long, node long, registers binary")


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint16).reshape(-1, REGISTERS)


def banding(percent: int) -> tuple[int, int]:
    """How many bands, of how many registers: the longest that miss few enough pairs of that similarity.

    At 85 % they are 25 of five registers, at 80 % 32 of four.
    """
    for size in range(REGISTERS, 1, -1):
        if (1 - (percent / 100) ** size) ** (REGISTERS // size) < MISSED:
            return REGISTERS // size, size
    return REGISTERS, 1


def buckets(nodes: DataFrame, percent: int) -> DataFrame:
    """(bucket, node) for each band of each sketch."""
    count, size = banding(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bands = _matrix(batch.column("registers"))[:, : count * size].reshape(-1, count, size).astype(np.uint64)
            key = np.broadcast_to(np.arange(count, dtype=np.uint64), bands.shape[:2])
            for i in range(size):
                key = mix(key ^ bands[:, :, i], i)
            yield pa.record_batch([_as_long(np.ascontiguousarray(key).ravel()), pa.array(np.repeat(batch.column("node").to_numpy(), count))], ["bucket", "node"])

    return nodes.select("node", "registers").mapInArrow(run, "bucket long, node long")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The (a, b) pairs whose full shingle sets overlap by ``percent`` or more.

    Pairs estimated more than five standard errors below it aren't compared.
    """
    left, right = (sets.select(F.col("node").alias(k), *(F.col(c).alias(f"{k}_{c}") for c in ("n_shingles", "registers", "text"))) for k in "ab")
    least = percent / 100
    margin = least - 5 * (least * (1 - least) / REGISTERS) ** 0.5

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (x for y in chunks(batches, "a_text") for x in chunks([y], "b_text")):
            guess = estimate(*(_matrix(batch.column(f"{k}_registers")) for k in "ab"), *(batch.column(f"{k}_n_shingles").to_numpy() for k in "ab"))
            batch = batch.take(pa.array(np.flatnonzero(guess >= margin)))
            (va, oa, _), (vb, ob, _) = (_sets(batch.column(f"{k}_text")) for k in "ab")
            shared = np.array([len(np.intersect1d(va[oa[i] : oa[i + 1]], vb[ob[i] : ob[i + 1]], assume_unique=True)) for i in range(batch.num_rows)], dtype=np.int64)
            yield batch.select(["a", "b"]).filter(pa.array(100 * shared >= percent * (np.diff(oa) + np.diff(ob) - shared)))

    near = F.least("a_n_shingles", "b_n_shingles") * 100 >= F.greatest("a_n_shingles", "b_n_shingles") * percent
    return pairs.join(left, "a").join(right, "b").where(near).mapInArrow(run, "b long, a long").select("a", "b")


def widespread(sets: DataFrame, documents: int = 4096) -> np.ndarray:
    """Shingles that several of a bounded number of candidates hold, sorted.

    They only decide in which order shingles are looked at.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            yield pa.record_batch([_as_long(_sets(batch.column("text"))[0])], ["shingle"])

    some = sets.select("node", "text").orderBy(F.xxhash64("node")).limit(documents).select("text")
    found = some.mapInArrow(run, "shingle long").groupBy("shingle").count().where("count > 1").select("shingle").toPandas()
    return np.sort(found["shingle"].to_numpy(dtype=np.int64).view(np.uint64))


def telling_shingles(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The shingles by which members of a hub's buckets can recognise copies: those that few others hold come first.

    ``members`` has hub, node and component.  All members of a hub order their
    shingles alike, so two sets that overlap by ``percent`` share one among the
    first few of each.  The larger set needs more of them than the smaller, for
    which those marked ``few`` are enough.
    """
    text = lambda name: sets.select(F.col("node").alias(name), F.col("text").alias(f"{name}_text"))
    shared = sets.sparkSession.sparkContext.broadcast(widespread(sets))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (x for y in chunks(batches, "hub_text") for x in chunks([y], "node_text")):
            (vh, oh, _), (vn, on, _) = (_sets(batch.column(f"{k}_text")) for k in ("hub", "node"))
            row, shingle, place = [], [], []
            for i in range(batch.num_rows):
                own = vn[on[i] : on[i + 1]]
                common = np.isin(own, vh[oh[i] : oh[i + 1]])
                if len(shared.value):
                    common |= shared.value[np.minimum(np.searchsorted(shared.value, own), len(shared.value) - 1)] == own
                order = np.lexsort((mix(own, 9), common))
                first = own[order[: len(own) - -(-percent * len(own) // 100) + 1]]
                row.append(np.full(len(first), i))
                shingle.append(first)
                place.append(np.arange(len(first)))
            row, place = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (row, place))
            size = np.diff(on)[row]
            few = place <= size - -(-2 * percent * size // (100 + percent))
            yield pa.record_batch([*(batch.column(c).take(pa.array(row)) for c in ("hub", "node", "component")), _as_long(np.concatenate([np.zeros(0, np.uint64), *shingle])),
                                   pa.array(size), pa.array(place), pa.array(few)], ["hub", "node", "component", "shingle", "size", "place", "few"])

    rows = members.join(text("hub"), "hub").join(text("node"), "node").select("hub", "node", "component", "hub_text", "node_text")
    return rows.mapInArrow(run, "hub long, node long, component long, shingle long, size long, place long, few boolean")


def possible_links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of different components that share a telling shingle early enough to overlap by ``percent``.

    Seen from the first shingle that two sets share, the rest of the shorter
    remainder bounds their overlap.
    """
    found = saved(telling_shingles(members, sets, percent), "telling")
    small, large = (found.select("hub", "shingle", *(F.col(c).alias(f"{k}_{c}") for c in ("node", "component", "size", "place", "few"))) for k in "ab")
    left = F.least(F.col("a_size") - F.col("a_place"), F.col("b_size") - F.col("b_place"))
    met = ((F.col("a_component") != F.col("b_component")) & (F.struct("a_size", "a_node") < F.struct("b_size", "b_node"))
           & (left * (100 + percent) >= (F.col("a_size") + F.col("b_size")) * percent))
    pairs = small.where("a_few").join(large, ["hub", "shingle"]).where(met)
    return pairs.select(F.least("a_node", "b_node").alias("a"), F.greatest("a_node", "b_node").alias("b")).distinct()


def near_copies(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Group documents linked by a shingle similarity of ``percent`` or more.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable),
    kept (whether that is the row's own) and text_key, a hash of the text that
    tells rows with a repeated doc_id apart.  Null and empty texts have no
    shingles and link with nothing.  A row without a doc_id can link others but
    never names a group; if nothing else is in its group, component_id is null
    and the row is kept.

    Documents with equal sets are one node.  In each bucket every node meets
    the hub, the one that shares most buckets with others.  Where a bucket's
    nodes end in several components, those of different components are compared
    if they share shingles that tell them from the hub.  So neither a group of
    copies nor one of merely similar texts is expanded into its pairs, and no
    link is lost.
    """
    rows = saved(sketches(docs), "sketches")
    nodes = rows.where("n_shingles > 0").groupBy("node").agg(F.min_by(F.struct("doc_id", "text_key", "n_shingles", "registers"), "text_key").alias("s")).select("node", "s.*")
    nodes = saved(nodes, "nodes")
    keyed = buckets(nodes, percent)
    shared = saved(keyed.join(keyed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "bucket"), "buckets")
    weight = shared.groupBy("node").agg(F.sum("n").alias("weight"))
    # texts of candidates only, found by id and hash
    wanted = nodes.join(weight, "node").select("node", F.col("doc_id").alias("id"), F.col("text_key").alias("key"), "n_shingles", "registers")
    texts = docs.select(F.col("doc_id").cast("long"), "text").withColumn("text_key", F.xxhash64("text"))
    sets = texts.join(wanted, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")))
    # rows repeated with the same id and text are one candidate
    sets = saved(sets.select("node", "n_shingles", "registers", "text").dropDuplicates(["node"]), "candidates")

    hubs = shared.join(weight, "node").groupBy("bucket").agg(F.max(F.struct("weight", "node")).alias("h")).select("bucket", F.col("h.node").alias("hub"))
    pair = lambda x, y: (F.least(x, y).alias("a"), F.greatest(x, y).alias("b"))
    first = saved(confirmed(shared.join(hubs, "bucket").where("node != hub").select(*pair("node", "hub")).distinct(), sets, percent), "confirmed")
    labels = connected(first)

    at = shared.join(labels, "node", "left").select("bucket", "node", F.coalesce("component", "node").alias("component"))
    divided = at.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    members = at.join(divided, "bucket").join(hubs, "bucket").select("hub", "node", "component").distinct()
    across = possible_links(members, sets, percent)
    labels = connected(first.union(confirmed(across, sets, percent)))

    grouped = rows.drop("registers").join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    ids = grouped.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    joined = grouped.join(ids, "component", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("smallest")).otherwise(F.col("doc_id"))
    return joined.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"), "text_key")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the documents at a similarity of 0.85."""
    return near_copies(spark.read.parquet(f"{folder}/documents.parquet"))


def drop_near_copies(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Keep one document of each near-duplicate group, with all its columns.

    Rows repeated with the same id and text count as copies too.
    """
    kept = near_copies(docs, percent).where("kept").select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct()
    same_row = Window.partitionBy("key", "id").orderBy(F.lit(0))
    return (docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("key"))
            .join(kept, F.col("id").eqNullSafe(F.col("_id")) & (F.col("key") == F.col("_key")), "left_semi")
            .withColumn("copy", F.row_number().over(same_row)).where("copy = 1").select("row.*"))
