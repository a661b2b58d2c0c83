"""Toxicity scores from a learned lexicon, misspellings and the context of each hit.

The lexicon holds words and word stems that set toxic training documents apart.
They form a trie, and one automaton follows all their Levenshtein automata along
it at once, so each word of a text is read once whatever the lexicon's size. A
close word that clean documents use is an ordinary word, not a misspelling. Hits
inside quotation marks or after a reporting word weigh less. A logistic model
turns a document's hits into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailyard.llm.common import NOT_ALPHABETIC, WordMemory, Words, groups_of, map_texts, utf8, written

# Labelled documents that the model is fitted on: those with the lowest hash of their id.
TRAINING_DOCUMENTS = 20_000
MAX_TERMS = 1_000
# Least log-likelihood ratio between a term that marks toxic documents and chance.
MIN_EVIDENCE = 10
# Prefixes of these lengths are tried as stems.
STEM_LETTERS = range(3, 11)
CONTEXT_WORDS = 8
# Terms that a task counts before it passes the counts on, at about 150 bytes each.
COUNTED_TERMS = 200_000
# Words whose matches a task remembers, at about 45 bytes each.
REMEMBERED_WORDS = 300_000
QUOTED_WEIGHT = 0.25
_REPORTING = re.compile(rb"\b(said|says|quote[ds]?|quoting|called|wrote|writes|reported|the (word|term|phrase|insult))\b")
_QUOTES = re.compile("\"|“|”|„|«|»".encode())


def allowed_edits(length: int) -> int:
    """Edits that a misspelling of a term of so many letters may have."""
    return 0 if length < 5 else 1 if length < 9 else 2


class TermAutomaton:
    """Finds the term that a word is, begins with (stems) or misspells.

    A state is the set of trie nodes that the letters so far can have reached, each
    with its fewest edits. States and their transitions are built when first needed.
    """

    def __init__(self, words: list[str], stems: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.term: list[int] = [-1]
        self.stem = [False]
        self.edits = [0]
        for index, (text, is_stem) in enumerate([*((w, False) for w in words), *((s, True) for s in stems)]):
            limit, node = 0 if is_stem else allowed_edits(len(text)), 0
            for letter in text:
                self.edits[node] = max(self.edits[node], limit)
                node = self.children[node].setdefault(letter, len(self.children))
                if node == len(self.term):
                    self.children.append({})
                    self.term.append(-1)
                    self.stem.append(False)
                    self.edits.append(0)
            self.edits[node] = max(self.edits[node], limit)
            self.term[node], self.stem[node] = index, is_stem
        self.limits = [allowed_edits(len(w)) for w in words] + [0] * len(stems)
        self.states: dict[frozenset, int] = {}
        self.nodes: list[dict[int, int]] = []
        self.moves: list[dict[str, int]] = []
        self.found: list[tuple[int, int] | None] = []
        self.begin = self._state({0: 0})

    def _state(self, reached: dict[int, int]) -> int:
        todo = list(reached.items())
        while todo:  # letters of the term that the word leaves out
            node, edits = todo.pop()
            for child in self.children[node].values():
                if edits < self.edits[child] and edits + 1 < reached.get(child, 99):
                    reached[child] = edits + 1
                    todo.append((child, edits + 1))
        key = frozenset(reached.items())
        if key not in self.states:
            self.states[key] = len(self.nodes)
            self.nodes.append(reached)
            self.moves.append({})
            ends = [(edits, self.term[n]) for n, edits in reached.items() if self.term[n] >= 0 and edits <= self.limits[self.term[n]]]
            self.found.append((min(ends)[1], min(ends)[0]) if ends else None)
        return self.states[key]

    def _move(self, state: int, letter: str) -> int:
        reached: dict[int, int] = {}

        def reach(node: int, edits: int) -> None:
            if edits <= self.edits[node] and edits < reached.get(node, 99):
                reached[node] = edits

        for node, edits in self.nodes[state].items():
            if self.stem[node] and edits == 0:
                return state
            if letter in self.children[node]:
                reach(self.children[node][letter], edits)
            if edits < self.edits[node]:
                reach(node, edits + 1)
                for child in self.children[node].values():
                    reach(child, edits + 1)
        return self._state(reached)

    def match(self, word: str) -> tuple[int, int] | None:
        """The closest term's number and its distance from the word."""
        state = self.begin
        for letter in word:
            moves = self.moves[state]
            if letter not in moves:
                moves[letter] = self._move(state, letter)
            state = moves[letter]
            if not self.nodes[state]:
                return None
        return self.found[state]


@dataclass
class ToxicityModel:
    """A lexicon with weights, ordinary words that resemble its terms, and the logistic model."""

    words: list[str]
    stems: list[str]
    weights: list[float]
    ordinary: set[str] = field(default_factory=set)
    coefficients: np.ndarray = field(default_factory=lambda: np.array([-3.0, 0.0, 0.0, 0.0]))

    def matches(self) -> WordMemory:
        """For each word the term that it matches and its edits, or -1 and 0."""
        automaton = TermAutomaton(self.words, self.stems)

        def match(words: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
            texts = (word.decode("utf-8", "replace").lower() for word in words)
            found = [(None if text in self.ordinary else automaton.match(text)) or (-1, 0) for text in texts]
            return [(np.array(found, np.int32).ravel(), np.full(len(words), 2))]

        return WordMemory(match, REMEMBERED_WORDS)

    def features(self, texts: list[bytes], memory: WordMemory) -> np.ndarray:
        """Per text: 1, and logarithms of the hits' weight, their density and the number of terms."""
        out = np.zeros((len(texts), 4))
        out[:, 0] = 1
        for start, end in groups_of(texts):
            words = Words(texts[start:end], NOT_ALPHABETIC)
            [(matches, _)] = memory.look_up(words)
            matches = matches.reshape(-1, 2)
            hits = np.flatnonzero(matches[:, 0] >= 0)
            owners = np.searchsorted(words.first, hits, side="right") - 1
            total, terms = np.zeros(end - start), [set() for _ in range(end - start)]
            quoted = _is_quoted(words, owners, hits)
            for k, i, inside in zip(owners.tolist(), hits.tolist(), quoted.tolist(), strict=True):
                term, edits = matches[i].tolist()
                total[k] += self.weights[term] * 0.7**edits * (QUOTED_WEIGHT if inside or _is_reported(words, k, i) else 1)
                terms[k].add(term)
            out[start:end, 1] = np.log1p(total)
            out[start:end, 2] = np.log1p(100 * total / np.maximum(1, np.diff(words.first)))
            out[start:end, 3] = np.log1p([len(t) for t in terms])
        return out

    def fit(self, features: np.ndarray, toxic: np.ndarray) -> None:
        """Fit the logistic model by Newton steps, with a slight pull towards few toxic documents."""
        start, prior = self.coefficients, np.array([0.1, 0.05, 0.05, 0.05])

        def loss(w: np.ndarray) -> float:
            margin = features @ w
            return float(np.sum(np.logaddexp(0, margin) - toxic * margin) + prior @ (w - start) ** 2 / 2)

        for _ in range(50):
            w = self.coefficients
            p = 1 / (1 + np.exp(-np.clip(features @ w, -30, 30)))
            slope = features.T @ (toxic - p) - prior * (w - start)
            step = np.linalg.solve((features * (p * (1 - p))[:, None]).T @ features + np.diag(prior), slope)
            size = next((0.5**k for k in range(30) if loss(w + 0.5**k * step) < loss(w)), None)
            if size is None:
                break
            self.coefficients = w + size * step


def _is_quoted(words: Words, texts: np.ndarray, indexes: np.ndarray) -> np.ndarray:
    """Whether a quotation is open before each word, by all marks since its text's start."""
    marks = np.array([m.start() for m in _QUOTES.finditer(words.data)] if len(indexes) else [], np.int64)
    return (np.searchsorted(marks, words.starts[indexes]) - np.searchsorted(marks, words.begins[texts])) % 2 == 1


def _is_reported(words: Words, text: int, index: int) -> bool:
    """Whether a reporting word stands shortly before the word."""
    first = max(index - CONTEXT_WORDS, words.first[text])
    before = words.data[words.starts[first] : words.starts[index]]
    return _REPORTING.search(before) is not None


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Toxic and clean documents with each word (ending in $) and each stem of a word.

    A task passes its counts on in parts, which are added up afterwards.
    """
    counts = {0: Counter(), 1: Counter()}

    def part() -> pa.RecordBatch:
        terms = [*(counts[0].keys() | counts[1].keys())]
        return pa.RecordBatch.from_pydict({"term": pa.array(terms, pa.string()), "clean": [counts[0][t] for t in terms], "toxic": [counts[1][t] for t in terms]})

    for batch in batches:
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
            words = Words([text], NOT_ALPHABETIC)
            _, at = np.unique(words.hashes, return_index=True)
            found = {words.word(i).decode("utf-8", "replace").lower() for i in at.tolist()}
            counts[toxic].update({word[:n] for word in found for n in STEM_LETTERS if n < len(word)})
            counts[toxic].update(f"{word}$" for word in found)
            if len(counts[0]) + len(counts[1]) > COUNTED_TERMS:
                yield part()
                counts[0].clear()
                counts[1].clear()
    if counts[0] or counts[1]:
        yield part()


def _lexicon(rows: list) -> ToxicityModel:
    """Terms by falling evidence; of a word, its stems and longer forms only the best is taken."""
    words, stems, taken = {}, {}, set()
    for term, weight in rows:
        plain = term.rstrip("$")
        if any(plain.startswith(t) or t.startswith(plain) for t in taken):
            continue
        taken.add(plain)
        (words if term.endswith("$") else stems)[plain] = float(weight)
    return ToxicityModel([*words], [*stems], [*words.values(), *stems.values()])


def _resembling(model: ToxicityModel):
    def resembling(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = TermAutomaton(model.words, model.stems)
        for batch in batches:
            words = [w[:-1] for w in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_pydict({"word": pa.array([w for w in words if (automaton.match(w) or (0, 0))[1] > 0], pa.string())})

    return resembling


def _per_document(model: ToxicityModel, result, names: list[str]):
    def per_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = model.matches()
        for batch in batches:
            features = model.features(batch.column("text").to_pylist(), memory)
            yield pa.RecordBatch.from_arrays([batch.column(0), result(features)], names)

    return per_document


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from docs (doc_id, text) and labels (doc_id, toxic), where toxic is 0 or 1.

    Of more than TRAINING_DOCUMENTS labels, an even share of about that many is
    used, chosen by the id's hash. Other labels and null texts are left out. Without
    toxic rows the lexicon is empty and every score is low.
    """
    chosen = labels.where("toxic IN (0, 1)").select(F.col("doc_id").alias("id"), F.col("toxic").cast("int").alias("toxic"))
    share = TRAINING_DOCUMENTS / max(TRAINING_DOCUMENTS, chosen.count())
    chosen = F.broadcast(chosen.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < 1_000_000 * share))
    texts = docs.where("text IS NOT NULL").select(F.col("doc_id").alias("id"), F.col("text").cast("binary").alias("text"))
    sample = written(texts.join(chosen, "id").select("toxic", "text"), "labelled")
    toxic_rows, rows = sample.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    counts = written(
        map_texts(sample, _term_counts, "term string, clean long, toxic long").groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")),
        "terms",
    )
    weight = F.log((F.col("toxic") + 0.5) / (toxic_rows + 1)) - F.log((F.col("clean") + 0.5) / (rows - toxic_rows + 1))
    found = F.col("toxic") + F.col("clean")
    expected = found * (toxic_rows / max(1, rows))
    evidence = F.col("toxic") * F.log(F.col("toxic") / expected) + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / (found - expected))).otherwise(0)
    best = (
        counts.where(F.col("toxic") >= max(3, toxic_rows / 50))
        .where((evidence > MIN_EVIDENCE) & (weight > 1.5))
        .orderBy(F.desc(evidence), F.desc(F.length("term")), "term")
        .select("term", weight.alias("weight"))
        .limit(MAX_TERMS * len(STEM_LETTERS))
    )
    model = _lexicon(best.collect())
    ordinary = counts.where("clean > 0 AND endswith(term, '$')").select("term").mapInArrow(_resembling(model), "word string")
    model.ordinary = {row.word for row in ordinary.collect()}
    measured = map_texts(
        sample, _per_document(model, lambda x: pa.array([*x], pa.list_(pa.float64())), ["toxic", "features"]), "toxic int, features array<double>"
    )
    fitted = measured.collect()
    if fitted:
        model.fit(np.array([row.features for row in fitted]), np.array([row.toxic for row in fitted], float))
    return model


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The probability that each whole text is toxic, as (doc_id, score), for docs (doc_id, text).

    Null and empty texts get the score of a text without hits. Repeated rows are
    each scored; other columns are ignored.
    """
    scores = _per_document(model, lambda x: pa.array(1 / (1 + np.exp(-np.clip(x @ model.coefficients, -30, 30)))), ["doc_id", "score"])
    source = docs.select("doc_id", utf8(F.col("text")).alias("text"))
    return map_texts(source, scores, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")
