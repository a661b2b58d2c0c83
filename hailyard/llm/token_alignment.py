"""Align the tokens of two tokenizers over the bytes that both of them cover.

A byte-level tokenizer reads a space and the text; a piece tokenizer reads the text and
adds that space itself. Where tokens of both end at the same byte, the text is cut:
between two such ends lie groups of tokens that stand for the same bytes, and the two
tokens that end a group are linked. Links are counted over the whole corpus, so that each
document shows how usual its links are.

Neither tokenizer has a token that goes on after the end of a word followed by a single
space, so texts are aligned word by word and each distinct word once.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailyard.llm.common import WordMemory, Words, groups_of, map_texts, ragged, utf8, written

# Words whose alignment a Python worker remembers, at about 130 bytes each.
REMEMBERED_WORDS = 400_000
# New words are tokenised so many at a time: a tokenizer's own record of a word is much larger than its ids.
ENCODED_WORDS = 4096
# Pairs whose counts are sent to the executors at a time, at 17 bytes each.
BLOCK_PAIRS = 2_000_000
# First bytes of the characters that are white space outside ASCII.
_WIDE_SPACE = bytes([0xC2, 0xE1, 0xE2, 0xE3])

_ALIGNED = "doc_id {id}, n_a long, n_b long, n_groups long, groups_sha256 string, a array<int>, b array<int>, n_best long, count_sum long"


def byte_values() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, the other bytes in turn for the
    characters from 256 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + k): byte for k, byte in enumerate(others)}


class SpacedWords(Words):
    """Texts cut before every single space between two characters that aren't white space."""

    def __init__(self, texts: list[bytes]):
        self.data = b"\n".join([*texts, b""])
        raw = np.frombuffer(self.data, np.uint8)
        wide = np.zeros(256, bool)
        wide[list(_WIDE_SPACE)] = True
        before = np.concatenate([np.zeros(3, np.uint8), raw])  # before[i + 3 - k] is k bytes before raw[i]
        at = np.flatnonzero(raw == 0x20)
        at = at[(at > 0) & (at + 1 < len(raw))]
        last, following = before[at + 2], raw[at + 1]
        plain = (last < 0x80) | ~(wide[before[at + 1]] | wide[before[at]])
        cuts = at[(last > 0x20) & plain & (following > 0x20) & ~wide[following]]
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        begins = np.cumsum(sizes + 1) - sizes - 1
        filled = sizes > 0
        edges = np.zeros(len(raw), bool)
        edges[cuts] = edges[begins[filled]] = True
        starts = np.flatnonzero(edges)
        edges[begins[filled]] = False
        edges[(begins + sizes)[filled]] = True
        self._measure(texts, raw, starts, np.flatnonzero(edges))


class ByteStrings:
    """Byte strings by number, of which many are joined at once."""

    def __init__(self, strings: list[bytes]):
        self.data, self.sizes = np.frombuffer(b"".join(strings), np.uint8), _sizes(strings)
        self.begins = np.cumsum(self.sizes) - self.sizes

    def joined(self, numbers: np.ndarray) -> np.ndarray:
        return self.data[ragged(self.begins[numbers], self.sizes[numbers])]

    def give_back(self, numbers: np.ndarray, counts: np.ndarray, words: list[bytes]) -> np.ndarray:
        """For each word, whether its strings, so many of `numbers` as `counts` says, are the word when joined."""
        sizes, ends = _sizes(words), np.append(0, np.cumsum(self.sizes[numbers]))
        same = np.diff(ends[np.cumsum(counts)], prepend=0) == sizes
        expected = np.frombuffer(b"".join(words), np.uint8)[np.repeat(same, sizes)]
        different = np.flatnonzero(self.joined(numbers[np.repeat(same, counts)]) != expected)
        same[np.flatnonzero(same)[np.searchsorted(np.cumsum(sizes[same]), different, side="right")]] = False
        return same


def _sizes(items: list) -> np.ndarray:
    return np.fromiter(map(len, items), np.int64, len(items))


def _ids(encode: Callable[[list[str]], list[list[int]]], texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in one array, and how many each text has."""
    ids, sizes = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
    for start in range(0, len(texts), ENCODED_WORDS):
        lists = encode(texts[start : start + ENCODED_WORDS])
        sizes.append(_sizes(lists))
        ids.append(np.fromiter(chain.from_iterable(lists), np.int32, int(sizes[-1].sum())))
    return np.concatenate(ids), np.concatenate(sizes)


class Aligner:
    """Both tokenizers with the bytes of their tokens."""

    def __init__(self, definition: str, model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.byte_level, self.pieces = Tokenizer.from_str(definition), SentencePieceProcessor(model_proto=model)
        self.byte_level.encode_special_tokens = True
        values, vocabulary = byte_values(), json.loads(definition)["model"]["vocab"]
        self.a_bytes = {number: bytes(values[c] for c in token) for token, number in vocabulary.items()}
        self.b_bytes = [self._piece(number) for number in range(self.pieces.vocab_size())]
        if any(b" " in piece.lstrip(b" ") for piece in self.b_bytes) or not all([*self.a_bytes.values(), *self.b_bytes]):
            raise ValueError("tokens must not be empty, and a piece must not go on after a space")
        n_a = max(self.a_bytes) + 1
        self.a_strings, self.b_strings = ByteStrings([self.a_bytes.get(i, b"") for i in range(n_a)]), ByteStrings(self.b_bytes)
        self.names = ByteStrings([b"%d," % i for i in range(max(n_a, len(self.b_bytes)))])
        self.memory = WordMemory(self._aligned, REMEMBERED_WORDS)

    def _piece(self, number: int) -> bytes:
        piece = self.pieces.id_to_piece(number)
        return bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(number) else piece.replace("▁", " ").encode()

    def _aligned(self, words: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Of each word: token counts (-1 if the tokens' bytes differ from it), linked ids, and its groups as text."""
        texts = [word.decode("utf-8", "replace") for word in words]
        a, n_a = _ids(lambda some: [e.ids for e in self.byte_level.encode_batch_fast(some, add_special_tokens=False)], texts)
        b, n_b = _ids(lambda some: self.pieces.encode([text[1:] for text in some], num_threads=1), texts)
        whole = self.a_strings.give_back(a, n_a, words) & self.b_strings.give_back(b, n_b, words)
        a, b = a[np.repeat(whole, n_a)], b[np.repeat(whole, n_b)]
        # Both lists now end at the same byte, so each end of an `a` has a place among those of b.
        a_ends, b_ends = np.cumsum(self.a_strings.sizes[a]), np.cumsum(self.b_strings.sizes[b])
        places = np.searchsorted(b_ends, a_ends)
        a_last = np.flatnonzero(b_ends[places] == a_ends)
        b_last = places[a_last]
        groups, group_ends = self._groups(a, b, a_last, b_last)
        # All words end where tokens of both end, so the groups of one word follow each other.
        upto = np.searchsorted(a_ends[a_last], np.cumsum(_sizes(words) * whole), side="right")
        counts, n_links = np.where(whole, [n_a, n_b], -1).T.ravel(), np.diff(upto, prepend=0)
        return [
            (counts, np.full(len(words), 2)),
            (a[a_last], n_links),
            (b[b_last], n_links),
            (groups, np.diff(np.append(0, group_ends)[upto], prepend=0)),
        ]

    def _groups(self, a: np.ndarray, b: np.ndarray, a_last: np.ndarray, b_last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The groups as text, like `a1,a2|b1;`, and where each ends; given the last token of each group in both lists."""
        of_a, of_b = np.diff(a_last, prepend=-1), np.diff(b_last, prepend=-1)
        a_places = np.arange(len(a)) + np.repeat(b_last + 1 - of_b, of_a)
        b_places = np.arange(len(b)) + np.repeat(a_last + 1, of_b)
        tokens = np.zeros(len(a) + len(b), np.int32)
        tokens[a_places], tokens[b_places] = a, b
        text, ends = self.names.joined(tokens), np.cumsum(self.names.sizes[tokens])
        group_ends = ends[b_places[b_last]]
        text[ends[a_places[a_last]] - 1], text[group_ends - 1] = ord("|"), ord(";")
        return text, group_ends

    def documents(self, texts: list[bytes]) -> Iterator[tuple[int, int, str, np.ndarray, np.ndarray]]:
        """Per text: both token counts, the hash of its groups and the linked ids; nothing if the bytes differ."""
        for start, end in groups_of(texts):
            spaced = [b" " + text if text else b"" for text in texts[start:end]]
            (counts, c), (a, i), (b, _), (groups, g) = self.memory.look_up(SpacedWords(spaced))
            for k in range(end - start):
                own = counts[c[k] : c[k + 1]].reshape(-1, 2)
                if len(own) and own.min() >= 0:
                    digest = hashlib.sha256(groups[g[k] : g[k + 1] - 1].tobytes()).hexdigest()
                    yield *own.sum(axis=0).tolist(), digest, a[i[k] : i[k + 1]], b[i[k] : i[k + 1]]
                else:
                    yield 0, 0, "", a[:0], b[:0]


@lru_cache(maxsize=1)
def _worker_aligner(definition: str, model: bytes) -> Aligner:
    """The aligner of this Python worker, kept with its words from task to task."""
    return Aligner(definition, model)


def _aligned_documents(files):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _worker_aligner(*files.value)
        for batch in batches:
            rows = [*aligner.documents(batch.column(1).to_pylist())]
            n_a, n_b, digests, a, b = zip(*rows, strict=True) if rows else ((),) * 5
            sizes = pa.array(np.cumsum([0, *map(len, a)]), pa.int32())
            flat = [pa.ListArray.from_arrays(sizes, pa.array(np.concatenate([np.zeros(0, np.int32), *ids]))) for ids in (a, b)]
            groups, zeros = pa.array(np.fromiter(map(len, a), np.int64, len(a))), pa.array(np.zeros(len(a), np.int64))
            columns = [batch.column(0), pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()), groups, pa.array(digests, pa.string()), *flat, zeros, zeros]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "a", "b", "n_best", "count_sum"])

    return align


def _pairs(batch: pa.RecordBatch) -> np.ndarray:
    """The links of a batch as one number each."""
    a, b = (batch.column(name).flatten().to_numpy().astype(np.int64) for name in ("a", "b"))
    return a << 32 | b


def _pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each pair is linked in a task's documents, in a few parts."""
    pairs, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array((pairs & 0xFFFFFFFF).astype(np.int32)), pa.array(counts)], ["pair", "b", "links"])

    for batch in batches:
        new, n = np.unique(_pairs(batch), return_counts=True)
        pairs, inverse = np.unique(np.append(pairs, new), return_inverse=True)
        merged = np.zeros(len(pairs), np.int64)
        np.add.at(merged, inverse, np.append(counts, n))
        counts = merged
        if len(pairs) > BLOCK_PAIRS:
            yield rows()
            pairs, counts = pairs[:0], counts[:0]
    yield rows()


def _with_counts(block):
    """Add what a block of pair counts says of each document's links."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts, best = block.value
        for batch in batches:
            links = _pairs(batch)
            place = np.minimum(np.searchsorted(pairs, links), max(0, len(pairs) - 1))
            found = pairs[place] == links if len(pairs) else np.zeros(len(links), bool)
            bounds = batch.column("a").offsets.to_numpy() - batch.column("a").offsets[0].as_py()
            columns = dict(zip(batch.schema.names, batch.columns, strict=True))
            for name, values in (("n_best", best), ("count_sum", counts)):
                sums = np.append(0, np.cumsum(np.where(found, values[place], 0) if len(pairs) else found, dtype=np.int64))
                columns[name] = pa.array(batch.column(name).to_numpy() + sums[bounds[1:]] - sums[bounds[:-1]])
            yield pa.RecordBatch.from_arrays([*columns.values()], [*columns])

    return add


def aligned_documents(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """Align both tokenizers over each text of docs (doc_id, text).

    Returns for each row doc_id, n_a and n_b (tokens), n_groups, groups_sha256 (of the
    groups as `a1,a2|b1;a3|b2,b3`), `a` and `b` (the linked ids, group by group), n_best
    (links whose pair is its b's most frequent one in the corpus, ties included) and
    count_sum (how often the document's links occur in the corpus, added up).
    A null or empty text, and one whose tokens don't give back its bytes, has no tokens
    and an empty groups_sha256. Repeated rows each count. Other columns are ignored.

    Both files are read where the job starts and sent to the executors. Pair counts go to
    the executors in blocks, each in a pass of its own over the links.
    """
    spark = docs.sparkSession
    with open(byte_level_file, encoding="utf-8") as definition, open(piece_file, "rb") as model:
        files = spark.sparkContext.broadcast((definition.read(), model.read()))
    schema = _ALIGNED.format(id=docs.schema["doc_id"].dataType.simpleString())
    source = docs.select("doc_id", utf8(F.col("text")).alias("text"))
    links = written(map_texts(source, _aligned_documents(files), schema), "links")
    counts = map_texts(links.select("a", "b"), _pair_counts, "pair long, b int, links long")
    counts = written(counts.groupBy("pair", "b").agg(F.sum("links").alias("links")), "pairs")
    most = counts.groupBy("b").agg(F.max("links").alias("most"))  # a row for each id of the vocabulary at most
    counts = counts.join(F.broadcast(most), "b").select("pair", "links", (F.col("links") == F.col("most")).alias("best"))
    blocks = max(1, -(-counts.count() // BLOCK_PAIRS))
    for k in range(blocks):
        rows = counts.where(F.pmod(F.xxhash64("pair"), F.lit(blocks)) == k).orderBy("pair").toArrow()
        block = spark.sparkContext.broadcast(tuple(rows[name].to_numpy() for name in ("pair", "links", "best")))
        links = map_texts(links, _with_counts(block), schema)
        if k < blocks - 1:
            links = written(links, "links")
    return links
