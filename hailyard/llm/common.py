"""What the corpus operators share: written tables, held-out splits and word hashing."""

from __future__ import annotations

import ctypes
import gc
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailyard.sources.warehouse import shared_folder

# Texts are hashed in groups of about this many bytes; working arrays take some 50 times as much.
GROUP_BYTES = 1 << 18
# The same for work that is costly to begin for each group, such as adding its new words to a large memory,
# and whose working arrays are small.
LARGE_GROUP_BYTES = 1 << 20

# Whole texts go to Python workers in batches of about this many bytes; a longer text is a batch of its own.
BATCH_BYTES = 4 << 20

# Up to so many ids (16 bytes each) are sent to every executor rather than shuffling texts.
BROADCAST_IDS = 1_000_000

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
NOT_ALPHANUMERIC = bytes(c for c in range(0x80) if not chr(c).isalnum())
NOT_ALPHABETIC = bytes(c for c in range(0x80) if not chr(c).isalpha())


def written(df: DataFrame, label: str) -> DataFrame:
    """`df` written to a new table in the cluster's shared folder and read back.

    This cuts the lineage: a lost executor never makes earlier steps run again.
    """
    path = f"{shared_folder(df.sparkSession)}/hailyard/{label}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_texts(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """`df.mapInArrow` for rows that hold whole texts, in batches of bounded size.

    The bound is a setting of the session (`spark.sql.execution.arrow.maxBytesPerBatch`),
    which this changes: by default a batch holds 10,000 rows, however long.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        _return_memory()

    return df.mapInArrow(mapped, schema)


def _return_memory() -> None:
    """Give freed memory back to the system, as Spark keeps Python workers from task to task."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only in the GNU C library
    if trim:
        trim(0)


def is_held_out(row_id: Column, modulus: int) -> Column:
    """Whether crc32 of the id as text leaves 2 when divided by `modulus`; false without an id."""
    return F.coalesce(F.crc32(row_id.cast("string").cast("binary")) % modulus == 2, F.lit(False))


def without(docs: DataFrame, ids: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The documents whose id is not in the one-column table `ids`; its size decides how they are joined."""
    ids = written(ids.toDF("_unwanted").where("_unwanted IS NOT NULL").distinct(), "unwanted")
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    return docs.join(ids, docs[id_column] == ids["_unwanted"], "left_anti")


def utf8(text: Column) -> Column:
    """The text's UTF-8 bytes; a null text is an empty one."""
    return F.coalesce(text, F.lit("")).cast("binary")


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that each output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def groups_of(texts: list[bytes], group_bytes: int = GROUP_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about so many bytes each; a longer text stands alone."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > group_bytes:
            yield start, i
            start, size = i, 0
        size += len(text) + 1
    if start < len(texts):
        yield start, len(texts)


class Words:
    """The words of a group of texts, hashed all at once; A-Z count as lower case if `fold`.

    `hashes`, `starts` and `ends` have one entry per word (byte positions in `data`);
    text i begins at byte `begins[i]` and has the words from `first[i]` to `first[i + 1]`.
    Where a byte of one of the two sets in `apart` meets one of the other, a word ends
    and the next one begins.
    """

    _powers = np.ones(1, np.uint64)
    _inverses = np.ones(1, np.uint64)
    _values = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))
    _lower = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))

    def __init__(self, texts: list[bytes], separators: bytes, fold: bool = True, apart: tuple[bytes, bytes] | None = None):
        self.data = b"\n".join([*texts, b""])
        if fold:
            self.data = self.data.translate(self._lower)
        raw = np.frombuffer(self.data, np.uint8)
        inside = np.ones(256, bool)
        inside[list(separators)] = False
        flags = np.zeros(len(raw) + 2, np.int8)
        flags[1:-1] = inside[raw]
        edges = np.flatnonzero(np.diff(flags))
        starts, ends = edges[::2], edges[1::2]
        if apart:
            kinds = np.zeros(256, np.int8)
            kinds[list(apart[0])], kinds[list(apart[1])] = 1, 2
            kinds = kinds[raw]
            cuts = np.flatnonzero(kinds[1:] + kinds[:-1] == 3) + 1
            starts, ends = np.sort(np.append(starts, cuts)), np.sort(np.append(ends, cuts))
        self._measure(texts, raw, starts, ends)

    def _measure(self, texts: list[bytes], raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        self.starts, self.ends = starts, ends
        self._grow(len(raw) + 1)
        sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(self._values[raw] * self._powers[: len(raw)], out=sums[1:])
        self.hashes = mixed((sums[self.ends] - sums[self.starts]) * self._inverses[self.starts])
        self.begins = np.cumsum([0, *(len(text) + 1 for text in texts)])
        self.first = np.searchsorted(self.starts, self.begins)

    @classmethod
    def _grow(cls, size: int) -> None:
        if len(cls._powers) < size:
            size = max(size, GROUP_BYTES + (1 << 16))
            for name, factor in (("_powers", _MULTIPLIER), ("_inverses", _INVERSE)):
                steps = np.full(size, factor, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))

    def windows(self, length: int) -> np.ndarray:
        """A hash for each run of `length` words, also for those that cross from text to text."""
        count = max(0, len(self.hashes) - length + 1)
        sums = np.zeros(count, np.uint64)
        for k in range(length):
            sums = sums * np.uint64(_MULTIPLIER) + self.hashes[k : k + count]
        return mixed(sums)

    def word(self, index: int) -> bytes:
        return self.data[self.starts[index] : self.ends[index]]


def ragged(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The indexes begins[i], begins[i] + 1, ... of each run of sizes[i], one run after the other."""
    indexes = np.repeat(begins - np.cumsum(sizes) + sizes, sizes)
    indexes += np.arange(len(indexes))
    return indexes


class WordMemory:
    """What `compute` finds for each distinct word, remembered by the word's 64-bit hash.

    `compute` takes a list of words and returns columns: the values of all words in one
    flat array, and how many of them each word has. Beyond `limit` words, those that
    weren't seen again are forgotten.
    """

    def __init__(self, compute: Callable[[list[bytes]], list[tuple[np.ndarray, np.ndarray]]], limit: int):
        self.compute, self.limit = compute, limit
        self.hashes, self.rows = np.zeros(0, np.uint64), np.zeros(0, np.int64)  # by rising hash; rows are in order of arrival
        self.used = np.zeros(0, bool)
        self.columns = [(values, np.zeros(1, np.int64)) for values, _ in compute([])]  # values, and the bounds of each row's

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each hash is, or would be, among the remembered ones; and whether it is there."""
        places = np.searchsorted(self.hashes, hashes)
        known = places < len(self.hashes)
        known[known] = self.hashes[places[known]] == hashes[known]
        return places, known

    def _forget(self) -> None:
        keep = self.used if self.used.sum() <= self.limit // 2 else np.zeros(len(self.used), bool)
        kept = keep[self.rows]
        self.hashes, self.rows = self.hashes[kept], (np.cumsum(keep) - 1)[self.rows[kept]]
        self.used = np.zeros(len(self.rows), bool)
        for k, (values, bounds) in enumerate(self.columns):
            sizes = np.diff(bounds)
            self.columns[k] = values[np.repeat(keep, sizes)], np.append(0, np.cumsum(sizes[keep]))

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        places = np.searchsorted(self.hashes, hashes)
        for k, (new, count) in enumerate(self.compute(words)):
            values, bounds = self.columns[k]
            self.columns[k] = np.append(values, new), np.append(bounds, bounds[-1] + np.cumsum(count))
        self.rows = np.insert(self.rows, places, len(self.rows) + np.arange(len(hashes)))
        self.hashes, self.used = np.insert(self.hashes, places, hashes), np.append(self.used, np.zeros(len(hashes), bool))

    def look_up(self, words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each column, the values of all words in their order, and where those of each text begin and end."""
        hashes, at, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.hashes) > self.limit:
            self._forget()
        places, known = self._places(hashes)
        self.used[self.rows[places[known]]] = True
        if not known.all():
            self._learn(hashes[~known], [words.word(i) for i in at[~known].tolist()])
            places, _ = self._places(hashes)
        found, rows = [], self.rows[places][inverse]
        for values, bounds in self.columns:
            begins = bounds[rows]
            counts = bounds[rows + 1] - begins
            found.append((values[ragged(begins, counts)], np.concatenate([[0], np.cumsum(counts)])[words.first]))
        return found
