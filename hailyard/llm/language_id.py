"""Language identification by rank-order n-gram profiles.

Each language's profile ranks its most frequent letter sequences. A text is ranked
the same way, and the language whose profile has its sequences least out of place
is predicted.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hailyard.llm.common import written

# Labelled documents that the profiles are learned from, chosen by the id's hash.
TRAINING_DOCUMENTS = 20_000
PROFILE_SIZE = 400
UNDETERMINED = "und"


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct sequences of one to three letters, as numbers, and their counts; 0 stands for a word's edge."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    letters = np.where(_letters()[points], points, 0).astype(np.uint64)
    letters = np.concatenate([[0], letters, [0]]).astype(np.uint64)
    letters = letters[np.concatenate([[True], (letters[1:] > 0) | (letters[:-1] > 0)])]
    pairs = letters[:-1] << np.uint64(21) | letters[1:]
    triples = pairs[:-1] << np.uint64(21) | letters[2:]
    return np.unique(np.concatenate([letters[letters > 0], pairs, triples]), return_counts=True) if letters.any() else (letters[:0], letters[:0])


def _ranked(text: str) -> np.ndarray:
    """The text's most frequent sequences, by falling count, then number."""
    grams, counts = ngram_counts(text)
    return grams[np.argsort(-counts.astype(np.int64), kind="stable")[:PROFILE_SIZE]]


def learn_profiles(docs: DataFrame) -> dict[str, list[int]]:
    """Each language's most frequent sequences, from docs (doc_id, text, lang).

    Of more than TRAINING_DOCUMENTS rows an even share of about that many is used.
    Rows without a text or a language are left out.
    """
    usable = docs.where("text IS NOT NULL AND lang IS NOT NULL")
    share = TRAINING_DOCUMENTS / max(TRAINING_DOCUMENTS, usable.count())
    sample = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * share)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_language: dict[str, list] = {}
            for language, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                by_language.setdefault(language, []).append(text)
            for language, texts in by_language.items():
                grams, counts = ngram_counts("\n".join(texts))
                yield pa.RecordBatch.from_pydict({"lang": [language] * len(grams), "gram": grams.astype(np.int64), "n": counts.astype(np.int64)})

    counts = sample.select("lang", "text").mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    best = written(counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= PROFILE_SIZE), "profiles")
    profiles: dict[str, list[int]] = {}
    for row in best.orderBy("lang", "rank").collect():
        profiles.setdefault(row.lang, []).append(row.gram)
    return profiles


def predicted_languages(docs: DataFrame, profiles: dict[str, list[int]]) -> DataFrame:
    """Predict the language of each whole text of docs (doc_id, text): doc_id, lang_pred, score.

    The score is 1 less the distance's share of the greatest possible one. A text
    that is null or has no letter is undetermined (`und`) with score 0, as is every
    text without profiles. Ties go to the first language by name.
    """
    names = sorted(profiles)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = []
        for name in names:
            grams = np.array(profiles[name], np.uint64)
            order = np.argsort(grams)
            tables.append((grams[order], order))
        for batch in batches:
            languages, scores = [], []
            for text in batch.column(1):
                ranked = _ranked(text.as_py() or "")
                place, distances = np.arange(len(ranked)), []
                for grams, ranks in tables:
                    at = np.minimum(np.searchsorted(grams, ranked), len(grams) - 1)
                    distances.append(np.where(grams[at] == ranked, np.abs(ranks[at] - place), PROFILE_SIZE).sum())
                found = bool(len(ranked) and distances)
                best = int(np.argmin(distances)) if found else -1
                languages.append(names[best] if found else UNDETERMINED)
                scores.append(1 - float(distances[best]) / (PROFILE_SIZE * len(ranked)) if found else 0.0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(languages, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")
