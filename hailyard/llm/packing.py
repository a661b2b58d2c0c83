"""Pack tokenised documents into training sequences by vector best-fit.

A sequence has three capacities: tokens, documents and attention cost (the sum of
squared piece lengths). Pieces are dealt out evenly to tasks; each task takes its
pieces from long to short and puts each into the open sequence that it fills best
under every capacity.
"""

from __future__ import annotations

import os
import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailyard.llm.common import LARGE_GROUP_BYTES, WHITE_SPACE, WordMemory, Words, groups_of, map_texts, utf8, written

END_OF_DOCUMENT = 0
# Words whose ids a Python worker remembers, at about 40 bytes each.
REMEMBERED_WORDS = 1_000_000
LETTERS = string.ascii_letters.encode()
PUNCTUATION = string.punctuation.replace("'", "").encode()  # an apostrophe may belong to the letters after it
# Pieces packed by one task; more pack slightly denser, and take longer by the square.
PIECES_PER_TASK = 20_000
# Weights of tokens, documents and attention cost when sequences are compared.
WEIGHTS = (1.0, 1e-6, 1e-6)


@dataclass(frozen=True)
class Capacity:
    """What one sequence can hold. The defaults bind on tokens alone."""

    tokens: int = 2048
    documents: int | None = None
    attention: int | None = None

    def limits(self) -> np.ndarray:
        return np.array([self.tokens, self.documents or self.tokens, self.attention or self.tokens**2], float)


class WordTokenizer:
    """Token ids of whole texts for a tokenizer that drops white space, ignores the case of
    A-Z and splits letters from punctuation.

    So texts fall into short words that recur, and each is encoded once.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        # Names of tokens such as <|endoftext|>, which must stay in one piece and in their own case.
        self.named = [token.content.lower().encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.memory = WordMemory(self._word_ids, REMEMBERED_WORDS)

    def _encoded(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _word_ids(self, words: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
        ids = self._encoded([word.decode("utf-8", "replace") for word in words])
        return [(np.fromiter(chain.from_iterable(ids), np.uint32), np.fromiter(map(len, ids), np.int64))]

    def require_plain_words(self) -> None:
        """Fail for a tokenizer that doesn't split texts as this class does."""
        whole, parts = self._encoded(["Ab, (cD)\n--ef.'s \"It's\"", "ab , ( cd ) -- ef .'s \" it's \""])
        if whole != parts:
            raise ValueError("the tokenizer must drop white space, ignore case and split letters from punctuation")

    def ids(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        for start, end in groups_of(texts, LARGE_GROUP_BYTES):
            words = Words(texts[start:end], WHITE_SPACE, apart=(LETTERS, PUNCTUATION))
            if any(name in words.data for name in self.named):
                words = Words(texts[start:end], WHITE_SPACE, fold=False)
            [(ids, bounds)] = self.memory.look_up(words)
            for first, last in zip(bounds[:-1], bounds[1:], strict=True):
                yield ids[first:last]


@lru_cache(maxsize=1)
def _worker_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of this Python worker, kept with its words from task to task."""
    return WordTokenizer(definition)


def token_pieces(docs: DataFrame, tokenizer_file: str, tokens: int = 2048) -> DataFrame:
    """Tokenise docs (doc_id, text) and cut the longer ones into pieces of `tokens` ids.

    A document's ids end with id 0, so a null or empty text is one piece of length
    one. Returns doc_id, piece (from 0), start, length and the CRC-32 of the ids as
    little-endian unsigned 32-bit numbers. The file is read where the job starts and
    sent to the executors. It must belong to a tokenizer of the kind `WordTokenizer` names.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        text = file.read()
    WordTokenizer(text).require_plain_words()
    definition = docs.sparkSession.sparkContext.broadcast(text)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _worker_tokenizer(definition.value)
        for batch in batches:
            row, piece, length, crc = [], [], [], []
            for k, ids in enumerate(tokenizer.ids(batch.column(1).to_pylist())):
                ids = np.append(ids, np.uint32(END_OF_DOCUMENT)).astype("<u4")
                for number, start in enumerate(range(0, len(ids), tokens)):
                    part = ids[start : start + tokens]
                    row.append(k)
                    piece.append(number)
                    length.append(len(part))
                    crc.append(zlib.crc32(part.tobytes()))
            number = np.array(piece, np.int64)
            columns = [batch.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()), number * tokens, np.array(length, np.int64), np.array(crc, np.int64)]
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], ["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    source = docs.select("doc_id", utf8(F.col("text")).alias("text"))
    return map_texts(source, cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset there of each piece, pieces being placed from long to short."""
    limits, weights = capacity.limits(), np.array(WEIGHTS)
    items = np.stack([lengths, np.ones(len(lengths)), lengths.astype(float) ** 2], axis=1) / limits
    order = np.argsort(-lengths, kind="stable")
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    rest, names, opened = np.ones((1024, 3)), np.zeros(1024, np.int64), 0
    smallest = items.min(axis=0) if len(items) else None
    count = 0
    for i in order:
        left = rest[:opened] - items[i]
        norm = (left * left) @ weights
        norm[(left < -1e-12).any(axis=1)] = np.inf
        best = int(norm.argmin()) if opened else 0
        if not opened or norm[best] == np.inf:
            if opened == len(rest):
                rest, names = np.concatenate([rest, np.ones_like(rest)]), np.concatenate([names, names])
            best, opened = opened, opened + 1
            rest[best], names[best] = 1, count
            count += 1
        sequence[i], offset[i] = names[best], round((1 - rest[best, 0]) * capacity.tokens)
        rest[best] -= items[i]
        if (rest[best] < smallest - 1e-12).any():  # full: no piece can follow
            opened -= 1
            rest[best], names[best] = rest[opened], names[opened]
    return sequence, offset


def pack(pieces: DataFrame, capacity: Capacity | None = None) -> DataFrame:
    """Place pieces (with a `length` of at most the capacity) in as few sequences as best-fit finds.

    Adds sequence_id (unique, in no order) and offset, the piece's place in its
    sequence; sequences have no gaps. No pieces give no sequences.
    """
    capacity = capacity or Capacity()
    pieces = written(pieces, "pieces")
    tasks = max(1, -(-pieces.count() // PIECES_PER_TASK))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [batch for batch in batches if batch.num_rows]
        if batches:
            table = pa.Table.from_batches(batches)
            sequence, offset = best_fit(table["length"].to_numpy(), capacity)
            sequence += TaskContext.get().partitionId() << 32
            yield from table.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset)).to_batches()

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return pieces.repartition(tasks).mapInArrow(place, f"{fields}, sequence_id long, offset long")
