"""Repeated passages, token alignment and conversation repair against brute-force versions."""

from __future__ import annotations

import hashlib
import heapq
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from hailyard.llm import conversation_repair, repeated_passages, token_alignment
from hailyard.llm.common import WordMemory, Words

DOCS = "doc_id long, text string, ids string, repeats int"


def prose(seed: int, words: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdefghij", k=pick.randint(2, 6))) for _ in range(words)]


def texts_with_repeats() -> list[tuple[int | None, str | None]]:
    shared = prose(1, 60)
    rows = [(i, " ".join(prose(10 + i, 30) + shared[i : i + 12 + i % 4] + prose(50 + i, 20))) for i in range(40)]
    rows += [(100 + i, "  ".join(shared) + "\n") for i in range(50)]  # exact copies, with other white space
    rows += [(200, "a " * 40), (201, "a " * 13), (202, "a " * 12), (203, " ".join(shared[:13] * 3))]
    return rows + [(300, None), (301, ""), (302, " \t"), (None, " ".join(shared)), (100, " ".join(shared)), (100, " ".join(prose(3, 20)))]


def test_removes_what_a_smaller_document_holds(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "BUCKET_BYTES", 2000)
    rows = texts_with_repeats()
    holder: dict[tuple, int] = {}
    for doc, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        for i in range(len(words) - 12) if doc is not None else ():
            window = tuple(words[i : i + 13])
            holder[window] = min(doc, holder.get(window, doc))
    expected = []
    for doc, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        covered = {k for i in range(len(words) - 12) if doc is not None and holder[tuple(words[i : i + 13])] < doc for k in range(i, i + 13)}
        expected.append((doc, len(words), len(covered), " ".join(w for k, w in enumerate(words) if k not in covered).encode()))
    docs = spark.createDataFrame([(*row, "other", 1) for row in rows], DOCS).repartition(5)
    found = [(r.doc_id, r.n_words, r.n_removed, bytes(r.kept)) for r in repeated_passages.without_repeats(docs).collect()]
    assert Counter(found) == Counter(expected)
    assert repeated_passages.without_repeats(docs.limit(0)).count() == 0


ODD_TEXTS = [
    None, "", " ", "  a", "a  b  ", " x\n y", "é é … x  y  z", " <|endoftext|> <s> hi", "▁ a b", "あ い　う え\xa0 f",
    "don't 'S it 's\t\t tab  .", "á b́ ́c", "12 345 6", "x" * 300 + " y", "the cat, the cat.", "the cat, the cat.",
]


@pytest.mark.parametrize("block", [3, 1000])
def test_aligns_both_tokenizers(spark, monkeypatch, block):
    monkeypatch.setattr(token_alignment, "BLOCK_PAIRS", block)
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    with open(files[0], encoding="utf-8") as definition, open(files[1], "rb") as model:
        aligner = token_alignment.Aligner(definition.read(), model.read())
    expected, links = {}, {}
    for doc, text in enumerate(ODD_TEXTS):
        expected[doc], links[doc] = (0, 0, 0, ""), []
        if text:
            a = aligner.byte_level.encode(" " + text, add_special_tokens=False).ids
            b = aligner.pieces.encode(text)
            a_bytes, b_bytes = [aligner.a_bytes[i] for i in a], [aligner.b_bytes[i] for i in b]
            if b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
                groups, rest = [([], [])], (list(zip(a, a_bytes)), list(zip(b, b_bytes)))
                sizes = [0, 0]
                while rest[0] or rest[1]:  # take a token from the list that is behind
                    side = 0 if sizes[0] <= sizes[1] and rest[0] else 1
                    token, raw = rest[side].pop(0)
                    groups[-1][side].append(token)
                    sizes[side] += len(raw)
                    if sizes[0] == sizes[1]:
                        groups.append(([], []))
                text_form = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups[:-1])
                expected[doc] = (len(a), len(b), len(groups) - 1, hashlib.sha256(text_form.encode()).hexdigest())
                links[doc] = [(x[-1], y[-1]) for x, y in groups[:-1]]
    counts = Counter(pair for own in links.values() for pair in own)
    most = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    docs = spark.createDataFrame([(i, text, "other", 1) for i, text in enumerate(ODD_TEXTS)], DOCS).repartition(3)
    found = {r.doc_id: r for r in token_alignment.aligned_documents(docs, *files).collect()}
    assert {i: (r.n_a, r.n_b, r.n_groups, r.groups_sha256) for i, r in found.items()} == expected
    assert {i: r.count_sum for i, r in found.items()} == {i: sum(counts[p] for p in own) for i, own in links.items()}
    assert {i: r.n_best for i, r in found.items()} == {i: sum(counts[p] == most[p[1]] for p in own) for i, own in links.items()}
    assert sum(n > 0 for n, *_ in expected.values()) >= 11
    assert token_alignment.aligned_documents(docs.limit(0), *files).count() == 0


def test_aligns_many_texts_in_little_memory():
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    with open(files[0], encoding="utf-8") as definition, open(files[1], "rb") as model:
        aligner = token_alignment.Aligner(definition.read(), model.read())
    texts = [" ".join(prose(seed, 2000)).encode() for seed in range(200)]  # 2 MB, nearly all words new
    tracemalloc.start()
    try:
        assert sum(n_a > 0 for n_a, *_ in aligner.documents(texts)) == len(texts)
        assert tracemalloc.get_traced_memory()[1] < 80e6
    finally:
        tracemalloc.stop()


def test_remembers_words_while_it_forgets_others():
    asked = []

    def spelled(words: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
        asked.extend(words)
        sizes = np.array([len(word) for word in words], np.int64)
        return [(np.frombuffer(b"".join(words), np.uint8), sizes), (sizes, np.ones(len(words), np.int64))]

    memory = WordMemory(spelled, limit=40)
    for seed in range(30):
        words = ["often", "again", *prose(seed, 15), "often"]
        (letters, ends), (sizes, _) = memory.look_up(Words([" ".join(words).encode(), b"", b"again"], b" \n"))
        assert letters.tobytes().decode() == "".join([*words, "again"])
        assert sizes.tolist() == [len(word) for word in [*words, "again"]]
        assert ends.tolist() == [0, len("".join(words)), len("".join(words)), len(letters)]
    assert asked.count(b"often") == 1 and len(memory.hashes) < 60


def test_compares_the_bytes_of_many_words_at_once():
    strings = token_alignment.ByteStrings([b"a", b"bc", b"", b" d"])
    words = [b"abc", b"", b"abd", b"a d", b"bc", b"bca", b"a"]
    numbers = [[0, 1], [], [0, 1], [0, 3], [1, 0], [1, 0], []]  # of other bytes, and longer and shorter than their words
    flat, counts = np.array([n for own in numbers for n in own]), np.array([len(own) for own in numbers])
    assert strings.give_back(flat, counts, words).tolist() == [True, True, False, True, False, True, False]
    assert strings.joined(flat).tobytes() == b"abcabca dbcabca"


def cheapest_repair(turns: list[tuple[str, str, str | None]]) -> tuple[int, str, tuple[str, ...]]:
    """All edits by rising cost and then by name; the first that leads to a sound conversation is the answer."""
    heap = [(0, "", 0, "", ())]
    while True:
        cost, audit, i, roles, lines = heapq.heappop(heap)
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, lines
        steps = [(2, "I", 0, r, f"{conversation_repair.ROLES[r]}:") for r in "ua"]
        if i < len(turns):
            role, text, fault = turns[i]
            steps.append((3, "D", 1, "", None))
            if fault not in ("blank", "duplicate"):
                late = fault == "truncated"
                steps += [(late, "K", 1, role[:1], f"{role}:{text}")]
                steps += [(2 + late, "R", 1, r, f"{conversation_repair.ROLES[r]}:{text}") for r in "ua"]
        for more, letter, taken, role, line in steps:
            after = roles + role
            if re.fullmatch("s?(ua)*u?", after) and (letter == "D" or role):
                heapq.heappush(heap, (cost + more, audit + letter, i + taken, after, lines + ((line,) if line is not None else ())))


def made_up_chats() -> list[tuple]:
    """Chat turns made up for the tests, with nulls, repeats and wrong roles among them."""
    pick = random.Random(4)
    rows = [(c, pick.choice([None, *range(9)]), pick.choice(["user", "assistant", "assistant", "user", "system", None]), pick.choice(["Yes.", "No", "Why?", None, " ", "Go!"]))
            for c in range(120) for _ in range(pick.randint(1, 5))]
    return rows + [(None, 1, "user", "Hi."), (None, 2, "assistant", "Hello."), (500, 3, "user", "Hi.")]


@pytest.mark.parametrize(("modulus", "nodes"), [((1 << 61) - 1, 20_000), (7, 12)])  # the second brings collisions and early writing
def test_repairs_conversations_at_the_lowest_cost(spark, monkeypatch, modulus, nodes):
    monkeypatch.setattr(conversation_repair, "MAX_NODES", nodes)
    chats: dict = {}
    for conversation, turn, role, text in made_up_chats():
        chats.setdefault(conversation, []).append((-1 if turn is None else turn, role or " ", text or " "))
    for turns in chats.values():
        seen, judged = set(), []
        repair = conversation_repair.Repair()
        repair.audits.modulus = modulus
        for turn, role, text in sorted(turns):
            repeated = (role, text) in seen
            seen.add((role, text))
            fault = "blank" if not text.strip() else "duplicate" if repeated else None if text[-1] in ".!?" else "truncated"
            judged.append((role, text, fault))
            repair.add(None if turn < 0 else turn, role, text, repeated)
        cost, audit, lines = cheapest_repair(judged)
        found = repair.result()
        assert (found["cost"], found["audit"]) == (cost, audit)
        assert found["repaired_sha256"] == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        assert [found[k] for k in ("blank", "duplicate", "truncated")] == [sum(f == k for *_, f in judged) for k in ("blank", "duplicate", "truncated")]


def test_repaired_turns_are_what_the_audits_say(spark):
    turns = spark.createDataFrame([(*row, 0) for row in made_up_chats()], "conv_id long, turn long, role string, text string, repeated int")
    repairs = conversation_repair.conversation_repairs(turns)
    hashes = {r.conv_id: r.repaired_sha256 for r in repairs.collect()}
    lines: dict = {conversation: [] for conversation in hashes}
    for r in conversation_repair.repaired_turns(turns, repairs).orderBy("conv_id", "place").collect():
        lines[r.conv_id].append(f"{r.role}:{r.text}")
    assert len(hashes) == 122
    assert {c: hashlib.sha256("\n".join(own).encode()).hexdigest() for c, own in lines.items()} == hashes
    assert all(re.fullmatch("(s?(ua)+)?", "".join(line[0] for line in own)) for own in lines.values())
    assert conversation_repair.conversation_repairs(turns.limit(0)).count() == 0
