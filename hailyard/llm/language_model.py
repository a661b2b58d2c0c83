"""Log-likelihoods of whole documents under word counts and a recurrent model.

Every training word is counted. The most frequent ones are the recurrent model's
vocabulary; the others share its last class by their counts. The model is trained
in shards side by side, whose weights are averaged after each round; every document
takes part in one round, whatever the corpus's size. Words that
make up a fixed share of all tokens are few whatever the corpus's size, so every
task holds them; rarer ones meet their counts in a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailyard.llm import recurrent_model as rnn
from hailyard.llm.common import WHITE_SPACE, Words, groups_of, utf8, written

# At most so many words (18 bytes each) can make up this share of all tokens or more.
FREQUENT_WORDS = 2_000_000
SHARD_DOCUMENTS, ROUNDS = 1_500, 3
# The number that stands for a text's end among the words' hashes.
END = 0


@dataclass
class FrequentWords:
    """Hashes in order, their counts, and their numbers in the vocabulary (REST outside it)."""

    hashes: np.ndarray
    counts: np.ndarray
    numbers: np.ndarray

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Counts (0 for words that aren't frequent) and vocabulary numbers."""
        if not len(self.hashes):
            return np.zeros(len(hashes), np.int64), np.full(len(hashes), rnn.REST)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        same = self.hashes[at] == hashes
        return np.where(same, self.counts[at], 0), np.where(same, self.numbers[at], rnn.REST)


def _tokens(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For groups of texts: all tokens' hashes, each text's end included, and where each text begins."""
    for start, end in groups_of(texts):
        words = Words(texts[start:end], WHITE_SPACE)
        first = words.first + np.arange(end - start + 1)
        yield np.insert(words.hashes.view(np.int64), words.first[1:], END), first


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = (np.array([], np.int64), np.array([], np.int64))

    def batch_of(found: tuple) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1])], ["hash", "n"])

    for batch in batches:
        for tokens, _ in _tokens(batch.column(0).to_pylist()):
            hashes, counts = np.unique(tokens, return_counts=True)
            both = np.concatenate([held[0], hashes])
            merged, at = np.unique(both, return_inverse=True)
            held = merged, np.bincount(at, np.concatenate([held[1], counts]), len(merged)).astype(np.int64)
            if len(merged) > 400_000:
                yield batch_of(held)
                held = (held[0][:0], held[1][:0])
    yield batch_of(held)


@dataclass
class LanguageModel:
    """Counts of all training tokens (a table), the frequent ones, and the recurrent model's weights."""

    counts: DataFrame
    tokens: int
    distinct: int
    frequent: FrequentWords
    weights: np.ndarray
    rest_mass: float


def _trainer(start):
    """One pass over a shard, from the broadcast weights."""

    def train(shard: pa.Table) -> pa.Table:
        documents = [np.asarray(row.values, np.int32) for chunk in shard["numbers"].chunks for row in chunk]
        weights = rnn.trained(start.value, documents)
        return pa.table({"place": np.arange(len(weights), dtype=np.int32), "weight": weights.astype(np.float64)})

    return train


def learn_language_model(docs: DataFrame) -> LanguageModel:
    """Count the words of docs (doc_id, text) and train the recurrent model. Null texts are empty."""
    spark = docs.sparkSession
    source = docs.select(F.col("doc_id").alias("id"), utf8(F.col("text")).alias("text"))
    counts = written(source.select("text").mapInArrow(_count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n")), "counts")
    tokens, distinct, texts = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.coalesce(F.sum(F.when(F.col("hash") == END, F.col("n"))), F.lit(0))
    ).first()
    table = counts.where(F.col("n") >= max(2, tokens / FREQUENT_WORDS)).toArrow()
    hashes, found = table["hash"].to_numpy(), table["n"].to_numpy()
    numbers = np.full(len(hashes), rnn.REST)
    order = np.lexsort((hashes, -found, hashes != END))[: rnn.VOCABULARY]  # a text's end is number 0
    numbers[order] = np.arange(len(order))
    sorted_ = np.argsort(hashes)
    frequent = FrequentWords(hashes[sorted_], found[sorted_], numbers[sorted_].astype(np.int16))
    share = np.zeros(rnn.VOCABULARY + 1)
    share[: len(order)] = found[order]
    share[rnn.REST] = tokens - share.sum()
    rest_mass = tokens + distinct + 1 - float((found[order] + 1).sum())
    weights = rnn.initial_weights(share)

    shards = max(1, round(texts / ROUNDS / SHARD_DOCUMENTS))
    lookup = spark.sparkContext.broadcast(frequent)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for hashes, first in _tokens(batch.column(1).to_pylist()):
                found += np.split(lookup.value.find(hashes)[1].astype(np.int16), first[1:-1])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int16()))], ["shard", "numbers"])

    # Shards 0, ROUNDS, 2 * ROUNDS and so on train in the first round. The text spreads documents without an id.
    shard = F.pmod(F.xxhash64("id", "text"), F.lit(shards * ROUNDS)).alias("shard")
    numbered = written(source.select(shard, "text").mapInArrow(number, "shard long, numbers array<short>"), "numbered")
    for turn in range(ROUNDS):
        train = _trainer(spark.sparkContext.broadcast(weights))
        trained = numbered.where(F.col("shard") % ROUNDS == turn).groupBy("shard").applyInArrow(train, "place int, weight double")
        mean = trained.groupBy("place").agg(F.avg("weight").alias("weight")).toArrow()
        if mean.num_rows:
            weights = mean["weight"].to_numpy()[np.argsort(mean["place"].to_numpy())].astype(np.float32)
    return LanguageModel(counts, tokens, distinct, frequent, weights, rest_mass)


def document_likelihoods(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each whole text of docs (doc_id, text).

    Returns doc_id, n_tokens, n_known (tokens seen in training), base_score (log10
    probability under add-one word counts) and score (log10 probability under the
    recurrent model). A null or empty text is its end alone. Repeated rows are each
    scored; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.frequent, model.weights))
    rest_mass = math.log10(max(1.0, model.rest_mass))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, weights = shared.value
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            documents, columns, rare = [], [], []
            for hashes, first in _tokens(batch.column(1).to_pylist()):
                counts, numbers = frequent.find(hashes)
                logs = np.log10(counts + 1.0)
                outside = numbers == rnn.REST
                starts = first[:-1]
                sums = (np.add.reduceat(x.astype(float), starts) for x in (counts > 0, logs, logs * outside, outside))
                columns.append(np.stack([np.diff(first), *sums]))
                documents += np.split(numbers.astype(np.int16), first[1:-1])
                unknown = counts == 0
                sizes = np.add.reduceat(unknown.astype(np.int64), starts)
                rare += np.split(hashes[unknown], np.cumsum(sizes)[:-1])
            tokens, known, logs, rest_logs, rest = np.concatenate(columns, axis=1) if columns else np.zeros((5, 0))
            score = rnn.log_likelihoods(weights, documents) / math.log(10) + rest_logs - rest * rest_mass
            rows = number + np.arange(len(tokens))
            number += len(tokens)
            out = {"row": rows, "n_tokens": tokens.astype(np.int64), "n_known": known.astype(np.int64), "logs": logs, "score": score}
            arrays = [batch.column(0), *map(pa.array, out.values()), pa.array(rare, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", *out, "rare"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    source = docs.select("doc_id", utf8(F.col("text")).alias("text"))
    schema = f"doc_id {kind}, row long, n_tokens long, n_known long, logs double, score double, rare array<long>"
    scanned = written(source.mapInArrow(scan, schema), "scanned")
    found = scanned.select("row", F.explode("rare").alias("hash")).join(model.counts, "hash").groupBy("row")
    found = found.agg(F.sum(F.log10(F.col("n") + 1)).alias("rare_logs"), F.count("*").alias("rare_known"))
    rare_logs = F.coalesce("rare_logs", F.lit(0.0))
    mass = F.lit(math.log10(model.tokens + model.distinct + 1))
    return scanned.drop("rare").join(found, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        (F.col("logs") + rare_logs - F.col("n_tokens") * mass).alias("base_score"),
        (F.col("score") + rare_logs).alias("score"),
    )
