"""Clean a document corpus and pack it into training sequences, stage by stage.

Each stage takes (spark, docs, source_dir) and returns what goes on: documents with
their columns unchanged, and from the last stage the packed pieces. `run` writes
every stage's result to the cluster's shared folder and reads it again, so a lost
executor repeats one stage at most.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailyard.llm import decontamination, jobs, near_duplicates, packing, secret_scan, toxicity
from hailyard.llm.common import without, written

TOXIC_FROM = 0.3


def _without(docs: DataFrame, unwanted: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """`docs` without the rows whose numbers `unwanted` returns, columns unchanged.

    Every row is numbered and judged as a document of its own, so a null or repeated
    doc_id neither saves a row nor takes other rows with it.
    """
    rows = written(docs.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("row")), "rows")
    numbers = unwanted(rows.select(F.col("number").alias("doc_id"), F.col("row.text").alias("text")))
    return without(rows, numbers.select("doc_id"), "number").select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the model, learned from the corpus's labels, finds toxic."""
    model = jobs.trained_toxicity(spark, source_dir)
    return _without(docs, lambda rows: toxicity.toxicity_scores(rows, model).where(F.col("score") >= TOXIC_FROM))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document, the first one stored, of each group linked by overlaps of 80 % or more."""
    return _without(docs, lambda rows: near_duplicates.near_duplicate_groups(rows, percent=80).where("NOT kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    benchmark = spark.read.parquet(f"{source_dir.rstrip('/')}/benchmark.parquet")

    def contaminated(rows: DataFrame) -> DataFrame:
        hits = decontamination.benchmark_hits(rows, benchmark)
        return hits.where(decontamination.is_contaminated(hits))

    return _without(docs, contaminated)


def mask_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace passwords, keys and tokens in the texts by a mask."""
    masked = secret_scan.masked_documents(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of at most 2,048 tokens."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(packing.token_pieces(docs, file, 2048), packing.Capacity(tokens=2048))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table in `source_dir`."""
    docs = spark.read.parquet(f"{source_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, source_dir), f"stage-{name}")
    return docs
