"""The stages of the corpus pipeline on small made-up documents, odd rows among them."""

from __future__ import annotations

import random

import pytest

from corpus_pipeline import STAGES

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int, row string, number int"


def prose(seed: int, words: int = 60) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefgh", k=pick.randint(3, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    """A folder with a benchmark and labelled documents; the word `zorgle` stands for abuse."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    labelled = [(i, f"{prose(i, 30)} {'you zorgle zorgle' if i % 4 == 0 else 'you there'} {prose(900 + i, 30)}") for i in range(200)]
    spark.createDataFrame(labelled, "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("item", prose(5000, 20))], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def kept(spark, source, stage: str, texts: list[tuple[int | None, str | None]]) -> list[tuple]:
    rows = [(doc, text, "en", "web", len(text or ""), "other", 7) for doc, text in texts]
    docs = spark.createDataFrame(rows, COLUMNS)
    out = dict(STAGES)[stage](spark, docs, source)
    assert out.columns == docs.columns
    assert dict(STAGES)[stage](spark, docs.limit(0), source).count() == 0
    return sorted(((r.doc_id, r.text) for r in out.collect()), key=str)


def test_drops_toxic_rows_whatever_their_id(spark, source):
    clean = [(1, prose(1)), (None, prose(2)), (3, None), (4, "")]
    toxic = [(1, f"{prose(3, 10)} zorgle zorgle you zorgle"), (None, f"you zorgle zorgle {prose(4, 10)}")]
    assert kept(spark, source, "toxicity", clean + toxic) == sorted(clean, key=str)


def test_keeps_one_row_of_each_group(spark, source):
    single = [(1, prose(1)), (None, prose(2)), (3, None), (4, None)]
    found = kept(spark, source, "near_duplicates", single + [(5, prose(9)), (5, prose(9)), (None, prose(9) + " more"), (6, prose(9))])
    assert [row for row in found if not (row[1] or "").startswith(prose(9))] == sorted(single, key=str)
    assert len(found) == 5


def test_drops_contaminated_rows_whatever_their_id(spark, source):
    clean = [(1, prose(1)), (None, prose(2)), (3, None)]
    assert kept(spark, source, "decontamination", clean + [(1, f"x {prose(5000, 20)}"), (None, prose(5000, 20))]) == sorted(clean, key=str)


def test_masks_made_up_secrets(spark, source):
    [(_, text), other] = kept(spark, source, "secrets", [(1, "password = hunter2hunter2 end"), (2, "plain words")])
    assert "hunter2" not in text and text.endswith(" end") and other == (2, "plain words")
