"""Benchmark decontamination: find benchmark passages in training documents.

The benchmark's windows of 13 normalised words form a hash set that every
executor holds. Documents are scanned once, window by window; a hash that is in
the set is confirmed word by word. A benchmark with more windows than one set
may hold is scanned for in blocks, each in a pass of its own.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailyard.llm.common import NOT_ALPHANUMERIC, Words, groups_of, map_texts, utf8, written

WINDOW_WORDS = 13
# Windows in one broadcast set, at 100 to 200 bytes each.
BLOCK_WINDOWS = 250_000

_SPANS = pa.list_(pa.struct([(name, pa.int32()) for name in ("first_word", "end_word", "start_byte", "end_byte")]))
_SPANS_DDL = "array<struct<first_word:int,end_word:int,start_byte:int,end_byte:int>>"


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of every item: hash, length, words and item id."""
    for batch in batches:
        rows = []
        for item, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            words = Words([text], NOT_ALPHANUMERIC)
            length = min(WINDOW_WORDS, len(words.hashes))
            for at, value in enumerate(words.windows(length).view(np.int64).tolist() if length else ()):
                rows.append((value, length, b" ".join(map(words.word, range(at, at + length))), item))
        columns = zip(*rows, strict=True) if rows else ((), (), (), ())
        kinds = (pa.int64(), pa.int32(), pa.binary(), pa.string())
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(c), kind) for c, kind in zip(columns, kinds, strict=True)], ["hash", "length", "words", "item_id"]
        )


class _WindowSet:
    """Benchmark windows of one block, found by hash and confirmed by their words."""

    def __init__(self, rows: list):
        self.items: dict[bytes, set[str]] = defaultdict(set)
        by_length = defaultdict(set)
        for value, length, words, item in rows:
            by_length[length].add(value)
            self.items[bytes(words)].update([item] if item is not None else [])
        self.hashes = {length: np.sort(np.array([*values], np.int64).view(np.uint64)) for length, values in by_length.items()}
        self.seen = {}
        for length, hashes in self.hashes.items():
            self.seen[length] = np.zeros(1 << 21, bool)
            self.seen[length][hashes >> np.uint64(43)] = True

    def hits(self, words: Words) -> Iterator[tuple[int, int, int, set[str]]]:
        """Text, first word, end word and items of each window that occurs in a group of texts."""
        for length, hashes in self.hashes.items():
            windows = words.windows(length)
            at = np.flatnonzero(self.seen[length][windows >> np.uint64(43)])
            at = at[hashes[np.searchsorted(hashes, windows[at]) % len(hashes)] == windows[at]]
            text = np.searchsorted(words.first, at, side="right") - 1
            inside = at + length <= words.first[text + 1]
            for k, i in zip(text[inside].tolist(), at[inside].tolist(), strict=True):
                items = self.items.get(b" ".join(map(words.word, range(i, i + length))))
                if items is not None:
                    yield k, i, i + length, items


def _scan(block, keep_text: bool):
    """Add a block's hits to what earlier blocks have found in each document."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = block.value
        for batch in batches:
            texts = batch.column("text").to_pylist()
            spans, items, counts = batch.column("spans").to_pylist(), batch.column("items").to_pylist(), []
            for start, end in groups_of(texts):
                words = Words(texts[start:end], NOT_ALPHANUMERIC)
                counts.extend(np.diff(words.first).tolist())
                covered: dict[int, np.ndarray] = {}
                for k, first, last, found in windows.hits(words):
                    begin = words.first[k]
                    if k not in covered:
                        covered[k] = np.zeros(words.first[k + 1] - begin + 2, np.int8)
                        for span in spans[start + k]:
                            covered[k][span["first_word"] + 1 : span["end_word"] + 1] = 1
                        items[start + k] = set(items[start + k])
                    covered[k][first - begin + 1 : last - begin + 1] = 1
                    items[start + k].update(found)
                for k, flags in covered.items():
                    edges = np.flatnonzero(np.diff(flags))
                    first, last = edges[::2], edges[1::2]
                    begin, byte = words.first[k], words.begins[k]
                    columns = (first, last, words.starts[begin + first] - byte, words.ends[begin + last - 1] - byte)
                    spans[start + k] = [dict(zip([f.name for f in _SPANS.value_type], row, strict=True)) for row in zip(*(c.tolist() for c in columns), strict=True)]
            out = {
                "id": batch.column("id"),
                "text": batch.column("text") if keep_text else pa.array([b""] * len(texts), pa.binary()),
                "n_words": pa.array(counts, pa.int64()),
                "spans": pa.array(spans, _SPANS),
                "items": pa.array([sorted(found) for found in items], pa.list_(pa.string())),
            }
            yield pa.RecordBatch.from_arrays([*out.values()], [*out])

    return scan


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark windows that occur in each document of `docs` (doc_id, text).

    Returns one row per document: doc_id, n_words, `spans` (disjoint runs of hit
    words, by word number and by byte of the UTF-8 text) and `items` (sorted ids of
    the benchmark items found). An item with fewer than 13 words is one window; an
    item without words is none. A null text has no words; an item without an id
    hits words but isn't listed. Repeated rows are each judged; other columns are ignored.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string"), utf8(F.col("text")).alias("text"))
    windows = written(items.mapInArrow(_item_windows, "hash long, length int, words binary, item_id string").distinct(), "windows")
    blocks = max(1, -(-windows.count() // BLOCK_WINDOWS))
    frame = docs.select(
        F.col("doc_id").alias("id"),
        utf8(F.col("text")).alias("text"),
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast(_SPANS_DDL).alias("spans"),
        F.array().cast("array<string>").alias("items"),
    )
    for k in range(blocks):
        rows = windows.where(F.pmod("hash", F.lit(blocks)) == k).collect()
        scan = _scan(spark.sparkContext.broadcast(_WindowSet([tuple(row) for row in rows])), keep_text=k < blocks - 1)
        frame = map_texts(frame, scan, frame.schema)
        if k < blocks - 1:
            frame = written(frame, "scanned")
    return frame.select(F.col("id").alias("doc_id"), "n_words", "spans", "items")


def hit_words(spans: Column) -> Column:
    """Number of words in the spans."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda total, span: total + span["end_word"] - span["first_word"])


def is_contaminated(hits: DataFrame) -> Column:
    """Whether hit words make up a twentieth of the document or more."""
    n_hit = hit_words(hits["spans"])
    return (n_hit > 0) & (20 * n_hit >= hits["n_words"])


def without_spans(text: Column, spans: Column) -> Column:
    """The text with the spans cut out; a null text stays null."""
    raw = text.cast("binary")

    def part(k: Column) -> Column:
        begin = F.coalesce(F.get(spans, k - 1)["end_byte"], F.lit(0))
        end = F.coalesce(F.get(spans, k)["start_byte"], F.octet_length(raw))
        return F.decode(raw.substr(begin + 1, end - begin), "UTF-8")

    return F.when(text.isNotNull(), F.array_join(F.transform(F.sequence(F.lit(0), F.size(spans)), part), ""))
