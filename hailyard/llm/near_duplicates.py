"""Near-duplicate groups of documents by MinHash, banding and exact confirmation.

1. Every document's set of distinct five-word shingles is hashed, and minima of
   universal hash functions are taken in bands, 28 of 7 for a similarity of 0.85.
   A pair at the wanted similarity shares no band once in 50,000 cases.
2. Documents with the same set are one class and go on as one row.
3. Within a band's bucket each class is confirmed against the bucket's smallest
   id on the full sets. This joins nearly all true groups with one row per member.
4. Buckets that still hold several components are compared completely, in tiles
   of bounded size; a tile returns one link for each two components it joins.
5. Components are found by alternating large-star and small-star.

No step lists the pairs of a group, and no candidate is dropped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailyard.llm.common import BROADCAST_IDS, WHITE_SPACE, Words, groups_of, map_texts, mixed, utf8, written
from hailyard.llm.components import connected_components

SHINGLE_WORDS = 5
MISSED = 1 / 50_000
# A tile holds two blocks, each of at most about this many documents and shingles.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 512, 500_000


def bands_for(percent: int) -> tuple[int, int]:
    """How many bands, of how many minima each, miss at most the share MISSED of pairs at this similarity."""
    rows = max(1, round(percent / 12.5))
    return math.ceil(math.log(MISSED) / math.log(1 - min(percent / 100, 0.99) ** rows)), rows


def _shingle_sets(texts: list[bytes]) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; fewer words than five are one shingle."""
    for start, end in groups_of(texts):
        words = Words(texts[start:end], WHITE_SPACE)
        shingles = words.windows(SHINGLE_WORDS)
        for first, last in zip(words.first[:-1], words.first[1:], strict=True):
            if last - first >= SHINGLE_WORDS:
                yield np.unique(shingles[first : last - SHINGLE_WORDS + 1])
            else:
                short = np.array([last - first], np.uint64)
                for value in words.hashes[first:last]:
                    short = mixed(short ^ value)
                yield short[: last - first]


def _minima(shingles: np.ndarray, factors: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    lowest = np.full(len(factors), (1 << 64) - 1, np.uint64)
    for at in range(0, len(shingles), 1024):
        np.minimum(lowest, (factors * shingles[at : at + 1024] + offsets).min(axis=1), out=lowest)
    return lowest >> np.uint64(32)


def _sketches(percent: int):
    bands, rows = bands_for(percent)
    random = np.random.default_rng(20_26)
    factors = random.integers(0, 1 << 63, (bands * rows, 1), np.uint64) * np.uint64(2) + np.uint64(1)
    offsets = random.integers(0, 1 << 63, (bands * rows, 1), np.uint64) * np.uint64(2)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per document: its id, set size, a 128-bit key of the set and a bucket for each band."""
        for batch in batches:
            size, keys, minima = [], [], []
            for shingles in _shingle_sets(batch.column(1).to_pylist()):
                size.append(len(shingles))
                keys.append((np.bitwise_xor.reduce(shingles), shingles.sum(dtype=np.uint64)))
                minima.append(_minima(shingles, factors, offsets))
            buckets = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), (len(size), bands))
            values = np.array(minima, np.uint64).reshape(len(size), bands, rows)
            for row in range(rows):
                buckets = mixed(buckets ^ values[:, :, row])
            key = np.array(keys, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(size, pa.int64()),
                    pa.array(key[:, 0]),
                    pa.array(key[:, 1]),
                    pa.ListArray.from_arrays(np.arange(0, buckets.size + 1, bands, dtype=np.int32), pa.array(buckets.view(np.int64).ravel())),
                ],
                ["id", "n_shingles", "set_a", "set_b", "buckets"],
            )

    return sketch


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            sets = [shingles.view(np.int64) for shingles in _shingle_sets(part.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sets, pa.list_(pa.int64()))], ["id", "shingles"])


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (id, leader) whose full sets are similar enough."""
    left = sets.select("id", F.col("shingles").alias("own"))
    right = sets.select(F.col("id").alias("leader"), F.col("shingles").alias("other"))
    common = F.size(F.array_intersect("own", "other"))
    return (
        pairs.join(left, "id")
        .join(right, "leader")
        .where(100 * common >= percent * (F.size("own") + F.size("other") - common))
        .select("id", "leader")
    )


def _tile_links(percent: int):
    """Compare a tile's documents on their full sets; one link for each two components."""

    def links(tile: pa.Table) -> pa.Table:
        ids, components = tile["id"].to_numpy(), tile["component_id"].to_numpy()
        sets = pa.concat_arrays(tile["shingles"].chunks)
        sizes = np.diff(sets.offsets.to_numpy())
        owner = np.repeat(np.arange(len(ids)), sizes)
        _, shingle, counts = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
        shared = counts[shingle] > 1
        column = (np.cumsum(counts > 1) - 1)[shingle[shared]]
        owner = owner[shared]
        order = np.argsort(column, kind="stable")
        column, owner = column[order], owner[order]
        common = np.zeros((len(ids), len(ids)), np.float32)
        for at in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
            lo, hi = np.searchsorted(column, (at, at + 4096))
            has = np.zeros((len(ids), min(4096, int(column[-1]) + 1 - at)), np.float32)
            has[owner[lo:hi], column[lo:hi] - at] = 1
            common += has @ has.T
        # 100 * common >= percent * union, with the union written out
        alike = np.multiply(common, 100 + percent, dtype=np.float64) >= percent * (sizes[:, None] + sizes[None, :])
        a, b = np.nonzero(alike & (components[:, None] < components[None, :]))
        joined = np.unique(np.stack([components[a], components[b]], axis=1), axis=0).reshape(-1, 2)
        return pa.table({"id": joined[:, 1], "leader": joined[:, 0]})

    return links


def _rest_links(members: DataFrame, components: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between components that still share a bucket, found by comparing all its documents."""
    members = members.join(components, "id", "left").withColumn("component_id", F.coalesce("component_id", "id"))
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_DOCUMENTS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")
    open_buckets = (
        members.groupBy("bucket")
        .agg(blocks.alias("blocks"), F.count("*").alias("n"), F.min("component_id").alias("low"), F.max("component_id").alias("high"))
        .where("n > 2 AND low < high")  # the pair of a bucket of two has been confirmed or refused
        .select("bucket", "blocks")
    )
    tiles = (
        members.join(open_buckets, "bucket")
        .withColumn("own", F.pmod(F.xxhash64("id"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("bucket", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), "id", "component_id")
    )
    return tiles.join(sets, "id").groupBy("bucket", "a", "b").applyInArrow(_tile_links(percent), "id long, leader long").distinct()


def near_duplicate_groups(docs: DataFrame, percent: int = 85, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents whose shingle sets overlap by `percent` of their union or more.

    Returns one row per document: the id column, `n_shingles` (set size),
    `component_id` (smallest id that links lead to, the document's own included)
    and `kept` (whether the document is that one). Words are split at white space,
    with A-Z in lower case. A null or wordless text has no shingles and is linked
    with nothing. Rows with the same id are linked with each other; a row without
    an id is kept, with a null component. Other columns are ignored.
    """
    source = docs.select(F.col(f"`{id_column}`").cast("long").alias("id"), utf8(F.col(f"`{text_column}`")).alias("text"))
    sketches = written(
        map_texts(source, _sketches(percent), "id long, n_shingles long, set_a long, set_b long, buckets array<long>"), "sketches"
    )
    usable = sketches.where("id IS NOT NULL AND n_shingles > 0")
    key = ["n_shingles", "set_a", "set_b"]
    classes = written(usable.groupBy(*key).agg(F.min(F.struct("id", "buckets")).alias("first")).select(*key, "first.*"), "classes")

    rows = classes.select("id", "n_shingles", F.explode("buckets").alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.min("id").alias("leader"), F.count("*").alias("n")).where("n > 1")
    members = written(rows.join(shared.drop("n"), "bucket"), "members")
    wanted = written(members.select("id").distinct(), "wanted")
    if wanted.count() <= BROADCAST_IDS:
        wanted = F.broadcast(wanted)
    sets = written(map_texts(source.join(wanted, "id", "left_semi"), _sets, "id long, shingles array<long>"), "sets")

    links = _confirmed(members.where("id <> leader").select("id", "leader").distinct(), sets, percent)
    components = connected_components(links)
    rest = written(_rest_links(members.drop("leader"), components, sets, percent), "links")
    if not rest.isEmpty():
        components = connected_components(components.union(rest))

    of_class = classes.select(*key, "id").join(components, "id", "left")
    of_class = of_class.select(*key, F.coalesce("component_id", "id").alias("component_id"))
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id"))
    return (
        sketches.select("id", *key)
        .join(of_class, key, "left")
        .select(
            F.col("id").alias(id_column),
            "n_shingles",
            F.when(F.col("id").isNotNull(), component).alias("component_id"),
            F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
        )
    )
