"""Exact top-k search by inner product over one KD-tree per shard of the vectors.

A sample cuts space into regions, at means, which fall between clusters more often than
medians do. Each region's vectors are dealt out to shards of bounded size. In every shard a tree halves the vectors at the median of the widest
dimension until few are left in a leaf, and keeps each leaf's tight bounding box. A box
gives the highest inner product that it can hold for a query. Leaves are visited from
the best bound down until it falls below the query's kth score so far. A query starts in
a shard of its own region; the kth score found there goes with it to the other regions,
of which those whose box can't reach it are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hailyard.llm.common import written

SHARD_VECTORS, QUERY_BLOCK, LEAF_VECTORS = 8192, 4096, 128
# Space is cut into at most so many regions, by a sample of at most so many vectors for each.
REGIONS, SAMPLE_PER_REGION = 512, 32
# Inner products of vectors shorter than this are exact in floating point; others take a slower way.
LONG_VECTOR = float(1 << 20)
# Lower than any score of two such vectors.
NO_SCORE = -(1 << 42)


def _matrix(values: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of whole numbers, shorter ones padded with zeros."""
    sizes = pc.list_value_length(values).to_numpy(zero_copy_only=False) if isinstance(values, pa.Array) else pc.list_value_length(values).to_numpy()
    out = np.zeros((len(values), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = pc.list_flatten(values).to_numpy()
    return out


def _is_long(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors.astype(float), axis=1) >= LONG_VECTOR


def _highest(queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The highest inner product of each query with any point of each box."""
    return np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T


def cut_space(sample: np.ndarray, count: int) -> np.ndarray:
    """Cuts at means of the sample's widest dimensions, into up to `count` regions.

    A cut is a dimension, a value, and what follows below it and from it on: another
    cut's row, or -1 - r for region r.
    """
    cuts: list[tuple] = []
    regions = 0

    def cut(rows: np.ndarray, count: int) -> int:
        nonlocal regions
        spread = np.ptp(rows, axis=0) if rows.size else np.zeros(1)
        if count < 2 or not spread.any():
            regions += 1
            return -regions
        values = rows[:, spread.argmax()]
        here, value = len(cuts), values.mean()
        cuts.append(())
        below = values < value
        share = min(max(round(count * below.mean()), 1), count - 1)
        cuts[here] = spread.argmax(), value, cut(rows[below], share), cut(rows[~below], count - share)
        return here

    cut(sample[~_is_long(sample)], count)
    return np.array(cuts, float).reshape(-1, 4)


def regions_of(vectors: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """The region in which each vector lies. Long vectors have one of their own, the last."""
    at = np.full(len(vectors), 0 if len(cuts) else -1)
    while (going := np.flatnonzero(at >= 0)).size:
        dimension, value, below, above = cuts[at[going]].T
        at[going] = np.where(vectors[going, dimension.astype(int)] < value, below, above)
    return np.where(_is_long(vectors), len(cuts) + 1, -1 - at)


def _leaves(vectors: np.ndarray) -> list[np.ndarray]:
    """Row numbers of each leaf of the KD-tree; equal vectors are halved too."""
    done, todo = [], [np.arange(len(vectors))]
    while todo:
        rows = todo.pop()
        if len(rows) <= LEAF_VECTORS:
            done.append(rows)
            continue
        part = vectors[rows]
        widest = int(np.argmax(part.max(axis=0) - part.min(axis=0))) if part.shape[1] else 0
        half = len(rows) // 2
        order = np.argpartition(part[:, widest], half) if part.shape[1] else np.arange(len(rows))
        todo += [rows[order[:half]], rows[order[half:]]]
    return done


def search_tree(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """For each query its k best vectors with a score of `least` or more: query row, id and score.

    Equal scores go to the smaller id. A vector with the query's own id is left out.
    """
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    leaves = _leaves(vectors)
    low, high = (np.array([f(vectors[rows], axis=0) for rows in leaves]) for f in (np.min, np.max))
    bounds = _highest(queries, low, high)
    # One number orders candidates by score, then by smaller id.
    size = 1 << int(len(ids)).bit_length()
    nothing = np.int64(NO_SCORE * size)
    best = np.full((len(queries), k), nothing)
    turns = np.argsort(-bounds, axis=1, kind="stable")
    active = np.arange(len(queries))
    for turn in range(len(leaves)):
        leaf = turns[active, turn]
        kth = np.maximum(least[active], best[active].min(axis=1) // size)
        going = bounds[active, leaf] >= kth
        active, leaf = active[going], leaf[going]
        if not len(active):
            break
        found = np.full((len(active), LEAF_VECTORS), nothing)
        for number in np.unique(leaf):
            rows, mine = leaves[number], np.flatnonzero(leaf == number)
            scores = (queries[active[mine]] @ vectors[rows].T).astype(np.int64)
            keys = scores * size + (size - 1 - rows)
            keys[(scores < least[active[mine], None]) | (ids[rows] == query_ids[active[mine], None])] = nothing
            found[mine, : len(rows)] = keys
        merged = np.concatenate([best[active], found], axis=1)
        best[active] = np.partition(merged, merged.shape[1] - k, axis=1)[:, -k:]
    query, at = np.nonzero(best > nothing)
    keys = best[query, at]
    return query, ids[size - 1 - keys % size], keys // size


def search_plainly(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Like `search_tree` without a least score, for whole numbers of any size; scores are held within 64 bits."""
    limits, found = np.iinfo(np.int64), []
    columns = vectors.T.astype(object)
    for row, query in enumerate(queries.astype(object)):
        scores = np.clip(query @ columns, limits.min, limits.max).astype(np.int64)
        others = np.flatnonzero(ids != query_ids[row])
        best = others[np.lexsort((ids[others], ~scores[others]))[:k]]
        found.append((np.full(len(best), row), ids[best], scores[best]))
    return tuple(np.concatenate(column) for column in zip(*found, strict=True))


def _search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The k best of a shard's vectors for each query, or more where some vectors are long."""
    found = [(np.zeros(0, np.int64),) * 3]
    long_vector, long_query = _is_long(vectors), _is_long(queries)
    for those, asked in ((~long_vector, ~long_query), (long_vector, ~long_query), (np.full(len(ids), True), long_query)):
        if not those.any() or not asked.any():
            continue
        if (long_vector & those).any() or long_query[asked].any():
            row, *rest = search_plainly(ids[those], vectors[those], query_ids[asked], queries[asked], k)
        else:
            row, *rest = search_tree(ids[those], vectors[those].astype(float), query_ids[asked], queries[asked].astype(float), least[asked], k)
        found.append((np.flatnonzero(asked)[row], *rest))
    return tuple(np.concatenate(column) for column in zip(*found, strict=True))


class _Shards:
    """The vectors' regions with their boxes, and the shards into which each is dealt."""

    def __init__(self, vectors: DataFrame, width: int):
        self.width = width
        count = vectors.count()
        regions = min(REGIONS, -(-count // SHARD_VECTORS))
        size = regions * SAMPLE_PER_REGION
        share = F.pmod(F.xxhash64("number"), F.lit(1 << 30)) < int(min(1.0, 2 * size / max(count, 1)) * (1 << 30))
        self.cuts = cut_space(_matrix(vectors.where(share).select("vector").limit(size).toArrow()["vector"], width), regions)
        numbers = [F.coalesce(F.get("vector", F.lit(i)), F.lit(0)) for i in range(width)]
        boxes = self.placed(vectors).groupBy("region").agg(F.count("*"), *map(F.min, numbers), *map(F.max, numbers)).collect()
        self.sizes = np.zeros(len(self.cuts) + 2, np.int64)
        self.low, self.high = np.zeros((2, len(self.sizes), width))
        for region, size, *box in boxes:
            self.sizes[region], self.low[region], self.high[region] = size, box[:width], box[width:]
        self.first = np.concatenate([[0], np.cumsum(-(-self.sizes // SHARD_VECTORS))]).tolist()

    def placed(self, rows: DataFrame) -> DataFrame:
        """Rows with the region of their vector."""
        cuts, width = self.cuts, self.width

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                regions = regions_of(_matrix(batch["vector"], width), cuts)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(regions, pa.int32())], [*batch.schema.names, "region"])

        return rows.mapInArrow(place, "number long, vec_id long, vector array<long>, region int")

    def range_of(self, region: Column) -> tuple[Column, Column]:
        """A region's first shard and the one after its last."""
        first = F.lit(self.first)
        return F.get(first, region).cast("long"), F.get(first, region + 1).cast("long")

    def own(self) -> Column:
        """The shard of a placed row, dealt out evenly also where ids or vectors repeat."""
        first, end = self.range_of(F.col("region"))
        return first + F.pmod(F.xxhash64("number"), F.greatest(end - first, F.lit(1)))

    def within_reach(self, asked: DataFrame) -> DataFrame:
        """Each query once for every shard whose region may hold a score of `least` or more."""
        sizes, low, high, width = self.sizes, self.low, self.high, self.width

        def reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for start in range(0, whole.num_rows, 1024):
                    batch = whole.slice(start, 1024)
                    queries = _matrix(batch["vector"], width)
                    going = _highest(queries.astype(float), low, high) >= batch["least"].to_numpy()[:, None]
                    going[_is_long(queries)] = True
                    going[:, -1] = True
                    going &= sizes > 0
                    ends = np.concatenate([[0], np.cumsum(going.sum(axis=1))])
                    regions = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.nonzero(going)[1], pa.int32()))
                    yield pa.RecordBatch.from_arrays([*batch.columns, regions], [*batch.schema.names, "regions"])

        found = asked.mapInArrow(reach, "number long, vec_id long, vector array<long>, least long, own long, regions array<int>")
        first, end = self.range_of(F.col("region"))
        found = found.withColumn("region", F.explode("regions")).withColumn("shard", F.explode(F.sequence(first, end - 1)))
        return found.where("shard != own").select("number", "vec_id", "vector", "least", "shard")


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k highest inner products of each query with any vector but its own.

    Both tables have vec_id and `vector`, an array of whole numbers (long). Rows with
    a null id or vector, or with a null in it, take no part. Returns query_id, rank
    (from 1), vec_id and score, ties to the smaller id; fewer rows if there are fewer
    vectors. Shorter vectors count as padded with zeros. Repeated rows count one by
    one: each row of `queries` has its own k results, and each row of `vectors` can be
    one. Scores beyond a long's range are held at its ends.
    """
    usable = "vec_id IS NOT NULL AND vector IS NOT NULL AND NOT exists(vector, x -> x IS NULL)"
    number = F.monotonically_increasing_id().alias("number")
    vectors, queries = (written(t.where(usable).select(number, F.col("vec_id").cast("long"), "vector"), "vectors") for t in (vectors, queries))
    width = max(t.agg(F.coalesce(F.max(F.size("vector")), F.lit(0))).first()[0] for t in (vectors, queries))
    shards = _Shards(vectors, width)
    sharded = shards.placed(vectors).select(shards.own().alias("shard"), "vec_id", "vector")

    def search(query: pa.Table, shard: pa.Table) -> pa.Table:
        names = ["number", "query_id", "vec_id", "score"]
        if not query.num_rows or not shard.num_rows:
            return pa.table({name: pa.array([], pa.int64()) for name in names})
        query_ids = query["vec_id"].to_numpy()
        row, ids, scores = _search(
            shard["vec_id"].to_numpy(), _matrix(shard["vector"], width), query_ids, _matrix(query["vector"], width), query["least"].to_numpy(), k
        )
        return pa.table(dict(zip(names, (query["number"].to_numpy()[row], query_ids[row], ids, scores), strict=True)))

    def searched(asked: DataFrame) -> DataFrame:
        """Search each shard for its queries, in blocks; a shard's vectors are sent once for each block."""
        blocks = asked.groupBy("shard").agg(F.ceil(F.count("*") / QUERY_BLOCK).alias("blocks"))
        asked = asked.join(blocks, "shard").withColumn("block", F.pmod(F.xxhash64("number", F.lit(1)), "blocks"))
        each_block = F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)).alias("copy")
        copies = sharded.join(blocks.toDF("of_shard", "copies"), F.col("shard") == F.col("of_shard")).select("of_shard", each_block, "vec_id", "vector")
        groups = asked.groupBy("shard", "block").cogroup(copies.groupBy("of_shard", "copy"))
        return written(groups.applyInArrow(search, "number long, query_id long, vec_id long, score long"), "found")

    asked = shards.placed(queries).select("number", "vec_id", "vector", F.lit(NO_SCORE).alias("least"), shards.own().alias("own"))
    first = searched(asked.withColumnRenamed("own", "shard"))
    kth = first.groupBy("number").agg(F.min("score").alias("kth"), F.count("*").alias("n")).where(F.col("n") >= k).select("number", "kth")
    bounded = asked.join(kth, "number", "left").select("number", "vec_id", "vector", F.coalesce("kth", "least").alias("least"), "own")
    rest = searched(shards.within_reach(bounded))
    rank = F.row_number().over(Window.partitionBy("number").orderBy(F.desc("score"), "vec_id"))
    return first.unionByName(rest).withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
