"""Document operators against brute-force versions, on small rows with odd ones among them."""

from __future__ import annotations

import math
import os
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from hailyard.llm import decontamination, language_id, language_model, near_duplicates, packing, secret_scan, toxicity
from hailyard.llm import recurrent_model as rnn
from hailyard.llm.components import connected_components

DOCS = "doc_id long, text string"
LETTERS = "abcdefghijklmnopqrstuvwxyz"


def prose(seed: int, words: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices(LETTERS, k=pick.randint(2, 9))) for _ in range(words)]


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def edited(words: list[str], every: int, mark: str) -> str:
    return " ".join(mark if i % every == every - 1 else w for i, w in enumerate(words))


def near_copies() -> list[tuple[int | None, str | None]]:
    base, rows = prose(1, 400), []
    rows += [(i, edited(base, 90 + i, f"edit{i}")) for i in range(40)]  # near copies, some linked only through others
    rows += [(100 + i, " ".join(base[: 300 + 4 * i])) for i in range(25)]  # a chain of growing texts
    rows += [(200 + i, " ".join(prose(50 + i, 120) + base[:60])) for i in range(30)]  # one shared passage
    rows += [(300, "ONE two"), (301, "one  two"), (302, "one"), (303, ""), (304, None), (305, " \n\t"), (306, "é É x"), (None, "one two")]
    return rows + [(307, " ".join(base)), (308, " ".join(base).upper())]


def components_of(rows: list) -> dict:
    sets = {i: shingles(t) for i, t in rows if i is not None}
    parent = {i: i for i in sets}

    def find(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                parent[high] = low
    return {i: (len(sets[i]), find(i)) for i in sets}


def test_near_duplicates_match_all_pairs(spark):
    rows = near_copies()
    docs = spark.createDataFrame([(*r, 5, "x") for r in rows], f"{DOCS}, n_shingles int, id string").repartition(5)
    found = near_duplicates.near_duplicate_groups(docs).collect()
    expected = components_of(rows)
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == expected
    assert all(r.kept == (r.doc_id == r.component_id) for r in found if r.doc_id is not None)
    assert [(r.component_id, r.kept) for r in found if r.doc_id is None] == [(None, True)]


def test_near_duplicates_in_tiles(spark, monkeypatch):
    """Buckets split into many tiles give the same groups."""
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 7)
    rows = near_copies()
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, DOCS)).where("doc_id IS NOT NULL").collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == components_of(rows)


def test_pipeline_drops_near_duplicates_from_80_percent(spark):
    import corpus_pipeline

    words = prose(2, 204)
    rows = [(1, " ".join(words)), (2, " ".join(words[:164])), (3, " ".join(words[:120]))]  # 160 and 116 of 200 shingles
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, DOCS), "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]
    for percent in (80, 85):
        bands, size = near_duplicates.bands_for(percent)
        assert (1 - (percent / 100) ** size) ** bands <= 1 / 50_000


def test_components_of_long_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**{i: 0 for i in range(1, 61)}, **{i: 100 for i in range(101, 160)}}


def test_empty_tables(spark, tokenizer_file):
    docs, items = spark.createDataFrame([], DOCS), spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates.near_duplicate_groups(docs).count() == 0
    assert decontamination.benchmark_hits(docs, items).count() == 0
    assert secret_scan.masked_documents(docs).count() == 0
    assert packing.pack(packing.token_pieces(docs, tokenizer_file)).count() == 0
    model = toxicity.learn_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    some = spark.createDataFrame([(1, "a b"), (2, None)], DOCS)
    assert all(r.score < 0.3 for r in toxicity.toxicity_scores(some, model).collect())
    assert {r.lang_pred for r in language_id.predicted_languages(some, language_id.learn_profiles(docs.withColumn("lang", F.lit("x")))).collect()} == {"und"}
    assert language_model.document_likelihoods(some, language_model.learn_language_model(docs)).count() == 2


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_decontamination_matches_word_search(spark, monkeypatch):
    words = prose(3, 60)
    items = [(1, " ".join(words[:20])), (2, "short, one"), (3, ""), (4, None), (None, " ".join(words[30:50])), (5, " ".join(words[:20]))]
    docs = [
        (1, " ".join(prose(4, 80) + words[:20]).upper()),
        (2, ", ".join(words[2:15]) + "! " + " ".join(prose(5, 300))),
        (3, " ".join(words[2:14])),  # one word short of a window
        (4, "a short one"), (5, None), (6, ""), (7, " ".join(words[28:45])), (8, " ".join(words[7:20]) + " " + " ".join(words[:13])), (8, "repeated"),
    ]

    def tokens(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())

    def expected(text: str | None) -> tuple:
        own, hit, found = tokens(text), set(), set()
        for item, passage in items:
            whole = tokens(passage)
            size = min(13, len(whole))
            for window in [whole[i : i + size] for i in range(len(whole) - size + 1)] if size else []:
                for at in range(len(own) - size + 1):
                    if own[at : at + size] == window:
                        hit.update(range(at, at + size))
                        found.update([str(item)] if item else [])
        return len(own), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(own)

    for block in (250_000, 5):  # in one pass, and in several
        monkeypatch.setattr(decontamination, "BLOCK_WINDOWS", block)
        hits = decontamination.benchmark_hits(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string"))
        found = hits.select("doc_id", "n_words", decontamination.hit_words(F.col("spans")), "items", decontamination.is_contaminated(hits)).collect()
        assert sorted(map(repr, map(tuple, found))) == sorted(repr((i, *expected(text))) for i, text in docs)


def test_hit_spans_can_be_cut_out(spark):
    passage = " ".join(prose(6, 13))
    docs = spark.createDataFrame([(1, f"före {passage}, efter {passage}"), (2, "clean"), (3, None)], DOCS)
    hits = decontamination.benchmark_hits(docs, spark.createDataFrame([(1, passage)], "item_id long, text string"))
    cut = docs.join(hits, "doc_id").select("doc_id", decontamination.without_spans(F.col("text"), F.col("spans")))
    assert dict(cut.collect()) == {1: "före , efter ", 2: "clean", 3: None}


def test_secrets_and_mask(spark):
    """All keys and passwords here are made up for the test."""
    key, mixed = "0123456789abcdef01234567", "Zq8Rk2Lw9Xv4Tn7Bc1Md5Hj3"
    texts = [
        f"é😀 Password: 'hunter22' and token=abc, {key}",
        f"secret={key} AKIA{'Z' * 16} AKIASHORT", f"value {mixed} here", "id 123e4567-e89b-12d3-a456-426614174000", "an/ordinary/path/of/some/length",
        "", None, "api_key=" * 3 + "x", "token = " + "a1" * 3000, "tOkEn=\"x\" passwd='123456'", "reallyratherunusuallylongword",
    ]
    pattern = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    docs = spark.createDataFrame([*enumerate(texts)], DOCS).withColumn("spans", F.lit("kept"))
    found = {r.row.doc_id: r for r in secret_scan.with_secrets(docs).collect()}
    for i, text in enumerate(texts):
        base = [(m.start(), 0, m.end()) for m in pattern.finditer(text or "") if len(m[2]) >= 6]
        base += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 20]
        base += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 24]
        assert [tuple(s)[:3] for s in found[i].spans if s.kind < 3] == sorted(base)
        assert found[i].row.spans == "kept"
    assert [[s.value for s in found[i].spans if s.kind == 3] for i in (2, 3, 4, 10)] == [[mixed], [], [], []]
    masked = dict(secret_scan.masked_documents(docs).select("doc_id", "text").collect())
    assert masked[0] == "é😀 [SECRET]' and token=abc, [SECRET]"
    assert masked[1] == "[SECRET] [SECRET] AKIASHORT" and masked[2] == "value [SECRET] here"
    assert masked[5] == "" and masked[6] is None


def test_packing_round_trip(spark, tokenizer_file):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    texts = ["", None, "One two's three!", " \n", "é É\u2003ﬁ <|endoftext|> <|ENDOFTEXT|>", *(" ".join(prose(i, 10 + 37 * i)) for i in range(40))]
    rows = packing.pack(packing.token_pieces(spark.createDataFrame([*enumerate(texts)], DOCS), tokenizer_file, 256), packing.Capacity(256)).collect()
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        cut = [ids[at : at + 256] for at in range(0, len(ids), 256)]
        assert [(r.start, r.length, r.ids_crc32) for r in own] == [
            (256 * k, len(part), zlib.crc32(b"".join(x.to_bytes(4, "little") for x in part))) for k, part in enumerate(cut)
        ]
    by_sequence: dict[int, list] = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by_sequence.values():
        places.sort()
        assert [at for at, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 256
    assert len(by_sequence) <= -(-sum(r.length for r in rows) // 256) + 1


def test_packing_keeps_every_capacity():
    import numpy as np

    lengths = np.array([1, 2, 3, 50, 60, 100, 7, 7, 7, 7])
    sequence, _ = packing.best_fit(lengths, packing.Capacity(100, documents=3, attention=5000))
    for s in set(sequence):
        own = lengths[sequence == s]
        assert own.sum() <= 100 and len(own) <= 3 and ((own**2).sum() <= 5000 or len(own) == 1)


def test_term_automaton_agrees_with_edit_distance():
    def distance(a: str, b: str) -> int:
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            before, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
        return row[-1]

    terms, pick = ["banana", "band", "cabbage", "raspberry", "cucumber"], random.Random(1)
    automaton = toxicity.TermAutomaton(terms, ["xyz"])
    for _ in range(3000):
        word = list(pick.choice(terms))
        for _ in range(pick.randint(0, 3)):
            at = pick.randrange(len(word) + 1)
            word[at : at + pick.randint(0, 1)] = pick.choice(["", "a", "b", "r"])
        word = "".join(word)
        close = [(distance(word, t), k) for k, t in enumerate(terms) if distance(word, t) <= toxicity.allowed_edits(len(t))]
        assert automaton.match(word) == ((min(close)[1], min(close)[0]) if close else None)
    assert automaton.match("xyzabc") == (5, 0) and automaton.match("xy") is None


def test_toxicity_learns_terms_stems_and_misspellings(spark):
    """The insults are invented words."""
    rows, labels = [], []
    for i in range(300):
        toxic = i % 5 == 0
        words = prose(1000 + i, 40) + ["harmless", "gruntel"]
        if toxic:
            words[7], words[20] = "grunzelig", f"quexi{LETTERS[i % 26]}{LETTERS[i % 7]}"
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame(rows, DOCS)
    model = toxicity.learn_toxicity(docs, spark.createDataFrame(labels + [(5000, None), (5001, 1)], "doc_id long, toxic int"))
    assert "grunzelig" in model.words and any(s.startswith("quex") or "quexi".startswith(s) for s in model.stems)
    plain = " ".join(prose(9, 40))
    texts = [f"{plain} Grunzelig quexifoo", f"{plain} grunzelik", plain, "", None, f'{plain} "grunzelig"']
    scores = dict(toxicity.toxicity_scores(spark.createDataFrame([*enumerate(texts)], DOCS), model).collect())
    assert scores[0] > 0.5 and scores[1] > scores[2] and scores[0] > scores[5] > scores[2]
    assert scores[2] < 0.3 and scores[3] == scores[4] < 0.3


def test_quotations_of_any_length():
    """The insult is an invented word."""
    model = toxicity.ToxicityModel(["grunzelig"], [], [2.0])
    long = " ".join(["word"] * 12)
    texts = ["grunzelig", f'one "{long}" grunzelig', f'one "{long} grunzelig" two', '"grunzelig" one', 'an open " mark', f"“{long}” grunzelig"]
    found = model.features([t.encode() for t in texts], model.matches())[:, 1]
    assert found == pytest.approx([math.log1p(x) for x in (2, 2, 0.5, 0.5, 0, 2)])


def test_languages_of_held_out_texts(spark):
    rows = [(i, " ".join(w + ("ung" if i % 2 else "ity") for w in prose(i, 30)), "de" if i % 2 else "en") for i in range(80)]
    profiles = language_id.learn_profiles(spark.createDataFrame(rows + [(90, None, "en"), (91, "x", None)], f"{DOCS}, lang string"))
    held = [(i, " ".join(w + ("ung" if i % 2 else "ity") for w in prose(500 + i, 30))) for i in range(20)]
    odd = [(100, None), (101, ""), (102, "123 ?!"), (103, "😀")]
    found = {r.doc_id: r for r in language_id.predicted_languages(spark.createDataFrame(held + odd, DOCS), profiles).collect()}
    assert all(found[i].lang_pred == ("de" if i % 2 else "en") and 0 < found[i].score <= 1 for i, _ in held)
    assert {found[i].lang_pred for i, _ in odd} == {"und"}


def test_word_counts_and_recurrent_model(spark, monkeypatch):
    from collections import Counter

    monkeypatch.setattr(language_model, "FREQUENT_WORDS", 100)  # so that rare words take the join
    texts = [" ".join(["the Cat sat"] * 5 + prose(i % 20, 10)) for i in range(120)]
    counts = Counter(w for t in texts for w in [*t.lower().split(), None])
    model = language_model.learn_language_model(spark.createDataFrame([*enumerate(texts)], DOCS))
    scored = ["the cat", "", None, "the unseen cat " * 30, texts[3], texts[3]]
    rows = language_model.document_likelihoods(spark.createDataFrame([(1, t) for t in scored], DOCS), model).collect()
    mass = sum(counts.values()) + len(counts) + 1
    expected = []
    for text in scored:
        tokens = [*(text or "").lower().split(), None]
        expected.append((len(tokens), sum(w in counts for w in tokens), round(sum(math.log10((counts[w] + 1) / mass) for w in tokens), 6)))
    assert sorted((r.n_tokens, r.n_known, round(r.base_score, 6)) for r in rows) == sorted(expected)
    own = max(rows, key=lambda r: (r.n_tokens < 50, r.n_tokens))
    assert own.score > own.base_score


def test_counts_beyond_32_bits(spark, monkeypatch):
    import pyarrow as pa

    counted = language_model._count

    def count(batches):
        for batch in counted(batches):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([n << 32 for n in batch.column(1).to_pylist()], pa.int64())], ["hash", "n"])

    monkeypatch.setattr(language_model, "_count", count)
    docs = spark.createDataFrame([(1, "one two"), (2, "one")], DOCS)
    found = language_model.document_likelihoods(docs, language_model.learn_language_model(docs)).where("doc_id = 2").first()
    assert found.base_score == pytest.approx(2 * math.log10(2 / 5), abs=1e-6)


def test_every_document_trains_the_recurrent_model(spark, monkeypatch, scratch):
    import pickle
    import uuid

    import numpy as np
    import pyarrow as pa

    def trainer(start):
        def train(shard: pa.Table) -> pa.Table:
            with open(os.path.join(scratch, uuid.uuid4().hex), "wb") as file:
                pickle.dump([(count, *x) for x in shard["numbers"].to_pylist()], file)
            return pa.table({"place": np.arange(len(start.value), dtype=np.int32), "weight": start.value.astype(np.float64)})

        return train

    monkeypatch.setattr(language_model, "_trainer", trainer)
    for count in (40, 9_500):
        docs = spark.range(count).select(F.when(F.col("id") % 2 == 0, F.col("id")).alias("doc_id"), F.regexp_replace(F.col("id").cast("string"), "(.)", "$1 ").alias("text"))
        language_model.learn_language_model(docs)
        seen = set()
        for name in os.listdir(scratch):
            with open(os.path.join(scratch, name), "rb") as file:
                seen.update(pickle.load(file))
        assert sum(x[0] == count for x in seen) == count


@pytest.mark.parametrize("count", [40, 9_500])
def test_training_is_the_same_at_every_size(spark, monkeypatch, scratch, count):
    import uuid

    import numpy as np
    import pyarrow as pa

    def trainer(start):
        def train(shard: pa.Table) -> pa.Table:
            with open(os.path.join(scratch, uuid.uuid4().hex), "w") as file:
                file.write(str(shard.num_rows))
            return pa.table({"place": np.arange(len(start.value), dtype=np.int32), "weight": start.value.astype(np.float64)})

        return train

    monkeypatch.setattr(language_model, "_trainer", trainer)
    language_model.learn_language_model(spark.range(count).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text")))
    trained = 0
    for name in os.listdir(scratch):
        with open(os.path.join(scratch, name)) as file:
            trained += int(file.read())
    assert trained == count  # each document once


def test_recurrent_model_carries_its_state():
    """Scores don't depend on which documents share a batch, and slopes match differences."""
    import numpy as np

    pick = np.random.default_rng(3)
    weights = rnn.initial_weights(np.ones(rnn.VOCABULARY + 1)).astype(float)
    documents = [pick.integers(0, rnn.VOCABULARY + 1, n) for n in (1, 40, 90, 5, 33, 200)]
    together = rnn.log_likelihoods(weights, documents)
    assert np.allclose(together, [rnn.log_likelihoods(weights, [d])[0] for d in documents], atol=1e-3)
    lanes = rnn.Lanes(documents[:2], 4)
    state = np.zeros((lanes.count, rnn.HIDDEN))
    slope = rnn.slopes_of(weights, lanes, 0, state)[0]
    for place in pick.choice(np.flatnonzero(slope), 8):
        moved = [weights.copy(), weights.copy()]
        moved[0][place] += 1e-3
        moved[1][place] -= 1e-3
        up, down = (rnn.slopes_of(w, lanes, 0, state)[2] for w in moved)
        assert abs((up - down) / 2e-3 - slope[place]) < 1e-3
