"""Near-duplicate embeddings by nearest-neighbour descent.

Vectors start with neighbours from leaves that hyperplanes cut.  In each round,
the neighbours of a vector and the vectors that list it are introduced to one
another and keep the closest, until the lists hardly change.  Some vectors are
then compared with all others; if their lists lack too many links, new
hyperplanes are drawn.

Listed pairs at the threshold or above are links.  A list that is full of links
may have missed some, so its vector searches again outside its linked group
until no groups merge; all links within a group are then counted block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.components import connected
from marquee.llm.storage import saved

THRESHOLD = 0.95
LISTED = 8
TREES = 10
#: Rounds end when a smaller part of the listed pairs is new.
CHANGED = 0.02
#: Vectors compared with all others, and the part of their links that the lists have to hold.
AUDITED, RECALL = 4096, 0.99
#: Hyperplanes that cut a leaf with too many rows at once.
CUTS = 3
#: Vectors compared with one another at once; larger groups are cut into blocks.
BLOCK = 512


def _matrix(column: pa.Array, rows: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.float64).reshape(rows, -1)


def unit_vectors(embeddings: DataFrame) -> DataFrame:
    """(vec_id, node, unit) with the vector scaled to length one, as packed doubles.

    Equal directions share a node.  node and unit are null for vectors that are
    null, empty or zero or hold a null or non-finite component.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = []
            for vector in batch.column("embedding"):
                x = vector.values.cast(pa.float64()).to_numpy(zero_copy_only=False) if vector.is_valid else np.zeros(0)
                top = np.abs(x).max(initial=0)  # nan if a component is
                packed.append((x / top / np.linalg.norm(x / top)).tobytes() if 0 < top < np.inf else None)
            yield pa.record_batch([batch.column("vec_id").cast(pa.int64()), pa.array(packed, pa.binary())], ["vec_id", "unit"])

    rows = embeddings.select("vec_id", "embedding").mapInArrow(run, "vec_id long, unit binary")
    return rows.withColumn("node", F.when(F.col("unit").isNotNull(), F.xxhash64("unit")))


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows of each ``part`` of a partition that is sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        part = batch.column("part").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
        for a, b in zip(cuts, cuts[1:]):
            if held and b > a and held[-1].column("part")[0].as_py() != part[a]:
                yield pa.Table.from_batches(held)
                held = []
            if b > a:
                held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def _closest(rows: DataFrame, listed: int) -> DataFrame:
    """(node, other, cosine): for each row of (part, node, apart, unit) the closest in its part with another ``apart``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches):
            n = group.num_rows
            if n < 2:
                continue
            node, apart, x = group["node"].to_numpy(), group["apart"].to_numpy(), _matrix(group["unit"], n)
            cosine = x @ x.T
            cosine[apart[:, None] == apart] = -2
            k = min(listed, n - 1)
            top = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
            found = np.take_along_axis(cosine, top, axis=1).ravel()
            good = found > -2
            yield pa.record_batch([pa.array(np.repeat(node, k)[good]), pa.array(node[top].ravel()[good]), pa.array(found[good])], ["node", "other", "cosine"])

    return rows.select("part", "node", "apart", "unit").repartition("part").sortWithinPartitions("part").mapInArrow(run, "node long, other long, cosine double")


def _best(lists: DataFrame, listed: int) -> DataFrame:
    """The closest of (node, other, cosine, new) rows; a pair that was there before isn't new."""
    order = Window.partitionBy("node").orderBy(F.desc("cosine"), "other")
    pairs = lists.groupBy("node", "other").agg(F.max("cosine").alias("cosine"), F.min("new").alias("new"))
    return pairs.withColumn("place", F.row_number().over(order)).where(F.col("place") <= listed).drop("place")


def _in_blocks(rows: DataFrame, key: str) -> DataFrame:
    """Name a part for each row: its key, cut at random into blocks if the key has many rows."""
    sizes = rows.groupBy(key).agg(F.count("*").alias("_n"))
    block = F.pmod(F.xxhash64("node", key), F.ceil(F.col("_n") / BLOCK))
    return rows.join(sizes, key).withColumn("part", F.xxhash64(key, block))


def leaves(vectors: DataFrame, trees: int = TREES, seed: int = 0) -> DataFrame:
    """(part, node): each tree deals all (node, unit) rows to leaves of at most BLOCK rows.

    Hyperplanes through the origin hardly cut a dense region.  Leaves that stay
    too large are cut halfway between members of their own, again and again.
    """
    depth = max(0, int(np.ceil(np.log2(max(1, vectors.count()) / (BLOCK / 4)))))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column("unit"), batch.num_rows)
            planes = np.random.default_rng([3, seed]).standard_normal((x.shape[1], trees * depth))
            side = (x @ planes > 0).reshape(len(x), trees, depth)
            part = (side << np.arange(depth)).sum(axis=2) * trees + np.arange(trees)
            yield pa.record_batch([pa.array(part.ravel()), pa.array(np.repeat(batch.column("node").to_numpy(), trees))], ["part", "node"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column("unit"), batch.num_rows)
            ends = batch.column("ends").flatten()
            ends = _matrix(ends, len(ends)).reshape(len(x), CUTS, 2, -1)
            toward = np.einsum("nd,ncd->nc", x, ends[:, :, 0] - ends[:, :, 1])
            # members too close to tell apart are dealt by a hash
            chance = (batch.column("chance").to_numpy()[:, None] >> np.arange(CUTS) & 1).astype(bool)
            side = np.where(np.abs(toward) > 1e-12, toward > 0, chance) & (np.arange(CUTS) < batch.column("cuts").to_numpy()[:, None])
            yield pa.record_batch([batch.column("part"), batch.column("node"), pa.array((side << np.arange(CUTS)).sum(axis=1))], ["part", "node", "side"])

    rows, small = saved(vectors.select("node", "unit").mapInArrow(deal, "part long, node long"), "leaves"), None
    while True:
        ends = F.array(*(F.min_by("node", F.xxhash64("node", "part", F.lit(i))) for i in range(2 * CUTS)))
        large = saved(rows.groupBy("part").agg(F.count("*").alias("n"), ends.alias("ends")).where(F.col("n") > BLOCK), "large_leaves")
        fits = rows.join(large, "part", "left_anti")
        small = fits if small is None else small.union(fits)
        if large.isEmpty():
            return small
        ends = large.select("part", "n", F.posexplode("ends").alias("i", "node")).join(vectors.select("node", "unit"), "node")
        ends = ends.groupBy("part", "n").agg(F.array_sort(F.collect_list(F.struct("i", "unit"))).getField("unit").alias("ends"))
        cuts = F.least(F.lit(CUTS), F.ceil(F.log2(F.col("n") / (BLOCK / 4)))).cast("long")
        met = rows.join(ends, "part").join(vectors.select("node", "unit"), "node")
        met = met.select("part", "node", "unit", "ends", cuts.alias("cuts"), F.xxhash64("part", "node").alias("chance"))
        rows = saved(met.mapInArrow(cut, "part long, node long, side long").select(F.xxhash64("part", "side").alias("part"), "node"), "leaves")


def recall(lists: DataFrame, vectors: DataFrame, threshold: float, listed: int, seed: int = 0) -> float:
    """Part of the links of AUDITED vectors that their lists hold.

    They are drawn from the vectors whose lists have room for further links, and
    compared with all vectors.
    """
    links = lists.where(F.col("cosine") >= threshold).groupBy("node").agg(F.count("*").alias("n"))
    room = vectors.join(links, "node", "left").where(F.coalesce("n", F.lit(0)) < listed)
    asked = room.select("node", "apart", "unit", F.coalesce("n", F.lit(0)).alias("n")).orderBy(F.xxhash64("node", F.lit(seed))).limit(AUDITED).collect()
    if not asked:
        return 1.0
    shared = vectors.sparkSession.sparkContext.broadcast((np.array([r["apart"] for r in asked]), np.array([np.frombuffer(r["unit"]) for r in asked])))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apart, x = shared.value
        total = np.zeros(len(x), dtype=np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                some = batch.slice(at, BLOCK)
                near = x @ _matrix(some.column("unit"), some.num_rows).T >= threshold
                total += (near & (apart[:, None] != some.column("apart").to_numpy())).sum(axis=1)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["i", "n"])

    counted = vectors.select("apart", "unit").mapInArrow(run, "i long, n long").groupBy("i").agg(F.sum("n").alias("n")).collect()
    there = sum(min(r["n"], listed) for r in counted)
    return sum(r["n"] for r in asked) / there if there else 1.0


def neighbour_lists(vectors: DataFrame, threshold: float = THRESHOLD, listed: int = LISTED, trees: int = TREES, mates: DataFrame | None = None) -> DataFrame:
    """(node, other, cosine): nearest neighbours of distinct (node, apart, unit) rows among those with another ``apart``.

    ``mates`` are (node, other) pairs that are introduced to each other's neighbours as well.
    """
    lists, seed = None, 0
    while True:
        met = _closest(leaves(vectors, trees, seed).join(vectors, "node"), listed).withColumn("new", F.lit(1))
        lists = saved(_best(lists.withColumn("new", F.lit(0)).union(met) if lists else met, listed), "neighbours")
        while True:
            pairs = lists.select("node", "other").union(mates) if mates else lists.select("node", "other")
            own = pairs.select(F.col("node").alias("host"), F.col("other").alias("node"))
            guests = own.union(pairs.select(F.col("other").alias("host"), "node")).union(pairs.select(F.col("node").alias("host"), "node")).distinct()
            met = _closest(_in_blocks(guests, "host").join(vectors, "node"), listed).withColumn("new", F.lit(1))
            lists = saved(_best(lists.withColumn("new", F.lit(0)).union(met), listed), "neighbours")
            if (lists.agg(F.avg("new")).first()[0] or 0) < CHANGED:
                break
        seed += 1
        if recall(lists, vectors, threshold, listed, seed) >= RECALL:
            return lists.drop("new")


def linked_groups(vectors: DataFrame, threshold: float, listed: int = LISTED) -> DataFrame:
    """(node, component) for linked (node, unit) rows, without the smallest node of each component.

    A link that neither of its vectors lists joins two lists full of closer
    links.  Such vectors search for the closest outside their own component,
    until none of them finds a link there.
    """
    near = F.col("cosine") >= threshold
    links = saved(neighbour_lists(vectors.withColumn("apart", F.col("node")), threshold, listed).where(near).select("node", "other"), "near")
    full = links.groupBy("node").agg(F.count("*").alias("n")).where(F.col("n") >= listed).select("node")
    full = saved(vectors.select("node", "unit").join(full, "node"), "full_lists")
    mates = links.join(full.select("node"), "node", "left_semi").join(full.select(F.col("node").alias("other")), "other", "left_semi").select("node", "other")
    while True:
        found = saved(connected(links.select(F.col("node").alias("a"), F.col("other").alias("b"))), "components")
        apart = full.join(found, "node", "left").select("node", F.coalesce("component", "node").alias("apart"), "unit")
        if apart.select("apart").distinct().limit(2).count() < 2:
            return found
        more = saved(neighbour_lists(saved(apart, "apart"), threshold, listed, mates=mates).where(near).select("node", "other"), "near")
        if more.isEmpty():
            return found
        links = links.union(more)


def links_within(groups: DataFrame, threshold: float) -> DataFrame:
    """(node, n_links): for (component, node, copies, unit) rows, links in the whole component.

    Blocks of a component meet in pairs, so a large one is spread over tasks.
    """
    blocks = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    rows = groups.join(blocks, "component").withColumn("own", F.pmod(F.xxhash64("node"), "blocks"))
    rows = rows.withColumn("met", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    left = rows.select(F.xxhash64("component", "own", "met").alias("part"), F.lit(True).alias("asks"), "node", "copies", "unit")
    right = rows.select(F.xxhash64("component", "met", "own").alias("part"), F.lit(False).alias("asks"), "node", "copies", "unit")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches):
            asks, x = group["asks"].to_numpy(), _matrix(group["unit"], group.num_rows)
            node, copies = group["node"].to_numpy(), group["copies"].to_numpy()
            linked = (x[asks] @ x[~asks].T >= threshold) | (node[asks][:, None] == node[~asks])
            yield pa.record_batch([pa.array(node[asks]), pa.array(linked @ copies[~asks])], ["node", "n"])

    met = left.union(right).repartition("part").sortWithinPartitions("part").mapInArrow(run, "node long, n long")
    return met.groupBy("node").agg((F.sum("n") - 1).alias("n_links"))


def near_vectors(embeddings: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of (vec_id, embedding).

    Links join vectors whose cosine is ``threshold`` or more.  Unusable vectors
    (see unit_vectors) have none and are kept.  Repeated rows link with one
    another; rows without a vec_id never name a group.
    """
    rows = saved(unit_vectors(embeddings), "vectors")
    vectors = saved(rows.where("node is not null").groupBy("node").agg(F.first("unit").alias("unit"), F.count("*").alias("copies")), "distinct_vectors")
    found = linked_groups(vectors.select("node", "unit"), threshold)
    labels = found.union(found.select("component", "component").distinct())
    counts = links_within(vectors.join(labels, "node"), threshold)
    nodes = vectors.select("node", "copies").join(labels, "node", "left").join(counts, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"), F.coalesce("n_links", F.col("copies") - 1).alias("n_links"))
    joined = rows.drop("unit").join(nodes, "node", "left")
    smallest = joined.where("node is not null").groupBy("component").agg(F.min("vec_id").alias("smallest"))
    component = F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("smallest"))
    return joined.join(smallest, "component", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all embeddings at a cosine of 0.95."""
    return near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
