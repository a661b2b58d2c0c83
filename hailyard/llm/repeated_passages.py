"""Passages that repeat in later documents, found by seeds and extended word by word.

1. Seeds: in every window of 13 words the five words with the lowest hash are its
   anchor, so equal windows have equal anchors wherever they stand. Neighbouring
   windows mostly share one, which leaves about one anchor for five words.
2. Documents meet at their anchors: each anchor carries the hashes of the windows
   around it, and goes to the task that looks after its hash.
3. Extension: from the anchor, a match goes on in both directions as long as the
   windows agree. Joined up, they are the maximal repeats of 13 words or more.

A window that a smaller document of the same group of texts holds is settled where it
is read, so a passage that very many documents share arrives once per group at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailyard.llm.common import LARGE_GROUP_BYTES, WHITE_SPACE, Words, groups_of, map_texts, ragged, utf8

WINDOW_WORDS = 13
ANCHOR_WORDS = 5
# Texts whose windows one task matches at a time, in bytes; they take about twice that as hashes.
BUCKET_BYTES = 8 << 20


def _smallest_holder(windows: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each window the smallest id that the same window occurs with."""
    order = np.argsort(windows)
    ordered = windows[order]
    begins = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(order) else order
    smallest = np.empty_like(ids)
    if len(order):
        smallest[order] = np.repeat(np.minimum.reduceat(ids[order], begins), np.diff(np.append(begins, len(order))))
    return smallest


def _anchors(words: Words, at: np.ndarray) -> np.ndarray:
    """The lowest hash of five words in a row within the window that begins at each word of `at`."""
    grams = words.windows(ANCHOR_WORDS)
    lowest = grams[at]
    for k in range(1, WINDOW_WORDS - ANCHOR_WORDS + 1):
        np.minimum(lowest, grams[at + k], out=lowest)
    return lowest


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(values))


def _anchored(buckets: int):
    """Send the windows around each anchor to the anchor's bucket.

    A row holds runs of successive windows: document, first word and number of windows,
    and the hashes of all windows. A negative number stands for windows already known as
    repeats, which come without hashes.
    """

    def anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, ids, parts = batch.column(2).to_pylist(), batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for start, end in groups_of(texts, LARGE_GROUP_BYTES):
                words = Words(texts[start:end], WHITE_SPACE, fold=False)
                windows = words.windows(WINDOW_WORDS)
                text = np.repeat(np.arange(end - start), np.diff(words.first))[: len(windows)]
                at = np.flatnonzero(np.arange(len(windows)) + WINDOW_WORDS <= words.first[text + 1])
                if not len(at):
                    continue
                windows, text, anchors = windows[at], text[at], _anchors(words, at)
                own = ids[start:end][text]
                known = own > _smallest_holder(windows, own)
                new_run = (np.diff(at) != 1) | (np.diff(text) != 0) | (np.diff(known) != 0) | ((np.diff(anchors) != 0) & ~known[1:])
                begins = np.append(0, np.flatnonzero(new_run) + 1)
                sizes = np.diff(np.append(begins, len(at)))
                bucket = (anchors[begins] % np.uint64(buckets)).astype(np.int32)
                order = np.argsort(bucket, kind="stable")
                bucket, begins, sizes = bucket[order], begins[order], sizes[order]
                sent = np.where(known[begins], 0, sizes)
                rows = np.append(np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])), len(bucket))
                runs = np.diff(rows)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(bucket[rows[:-1]]),
                        _lists(own[begins], runs),
                        _lists(parts[start:end][text[begins]], runs),
                        _lists((at[begins] - words.first[text[begins]]).astype(np.int32), runs),
                        _lists(np.where(known[begins], -sizes, sizes).astype(np.int32), runs),
                        _lists(windows[ragged(begins, sent)].view(np.int64), np.add.reduceat(sent, rows[:-1])),
                    ],
                    ["bucket", "ids", "parts", "starts", "sizes", "windows"],
                )

    return anchored


def _matched(bucket: pa.Table) -> pa.Table:
    """The repeats among a bucket's runs, as words from `first` to before `last` of a document."""
    ids, parts, starts, sizes, windows = (
        pa.concat_arrays(bucket[name].chunks).flatten().to_numpy() for name in ("ids", "parts", "starts", "sizes", "windows")
    )
    sent = np.maximum(sizes, 0)
    run = np.repeat(np.arange(len(ids)), sent)
    word = ragged(starts, sent)
    own = ids[run]
    repeated = np.flatnonzero(own > _smallest_holder(windows, own))
    run, word = run[repeated], word[repeated]
    begins = np.flatnonzero(np.append(True, (np.diff(run) != 0) | (np.diff(word) != 1))) if len(run) else run
    ends = np.append(begins[1:], len(run)) - 1 if len(run) else run
    known = np.flatnonzero(sizes < 0)
    owner = np.append(run[begins], known)
    first = np.append(word[begins], starts[known])
    last = np.append(word[ends], starts[known] - sizes[known] - 1) + WINDOW_WORDS
    return pa.table({"id": ids[owner], "part": parts[owner], "first": first.astype(np.int32), "last": last.astype(np.int32)})


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the repeats out of the texts; the words that stay are joined by one space."""
    for batch in batches:
        counts, removed, kept = [], [], []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("repeats").to_pylist(), strict=True):
            words = text.split()  # bytes are split at the six white-space characters of ASCII
            counts.append(len(words))
            stay, end = [], 0
            for first, last in sorted((span["first"], span["last"]) for span in spans or ()):
                stay += words[end : max(first, end)]
                end = max(last, end)
            stay += words[end:]
            removed.append(len(words) - len(stay))
            kept.append(b" ".join(stay))
        columns = [batch.column("id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "kept"])


def repeated_passages(source: DataFrame) -> DataFrame:
    """Maximal repeats of source (id, part, text as bytes), one row per document and part with `repeats`."""
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    runs = map_texts(
        source.where("id IS NOT NULL"),
        _anchored(1 + size // BUCKET_BYTES),
        "bucket int, ids array<long>, parts array<int>, starts array<int>, sizes array<int>, windows array<long>",
    )
    found = runs.groupBy("bucket").applyInArrow(_matched, "id long, part int, first int, last int")
    return found.groupBy("id", "part").agg(F.collect_list(F.struct("first", "last")).alias("repeats"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """Remove from docs (doc_id, text) every passage of 13 words or more that a smaller doc_id holds too.

    Returns for each row doc_id, n_words, n_removed and `kept`, the UTF-8 bytes of the
    words that stay, joined by one space. Words are split at ASCII white space and
    compared unchanged. What is repeated is judged on the texts as given, not on what is
    left of them. A null text has no words. Rows with the same id are parts of one
    document and don't repeat each other. A row without an id loses nothing and is no
    source for others. Other columns are ignored.
    """
    text = utf8(F.col("text"))
    source = docs.select(F.col("doc_id").cast("long").alias("id"), F.hash(text).alias("part"), text.alias("text"))
    joined = source.join(repeated_passages(source), ["id", "part"], "left").select("id", "text", "repeats")
    return map_texts(joined, _cut, "doc_id long, n_words long, n_removed long, kept binary")
