"""Runnable corpus jobs, each taking (spark, source_dir) and covering its whole tables.

`source_dir` holds `documents`, `labels`, `benchmark`, `embeddings` and `pages` as
Parquet. Jobs that write tables on the way use the cluster's shared folder
(`spark.checkpoint.dir`).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailyard.llm import decontamination, language_id, language_model, near_duplicates, packing, repeated_passages, secret_scan, token_alignment, toxicity, url_filter, vector_search, warc_bundles
from hailyard.llm.common import is_held_out, written

# Rules of the url filter: host and path, and the verdict for what they fit.
URL_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block")]


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, the secrets found by pattern and by entropy, with their places."""
    found = secret_scan.with_secrets(_table(spark, source_dir, "documents").select("doc_id", "text"))
    base = F.array_sort(F.concat(*(kind for kind, *_ in secret_scan.BASE_KINDS)))
    return found.select(
        "row.doc_id",
        *(F.size(kind).cast("long").alias(f"n_{kind}") for kind, *_ in secret_scan.BASE_KINDS),
        F.sha2(secret_scan.span_list(base).cast("binary"), 256).alias("base_sha256"),
        secret_scan.span_list(F.col("spans")).alias("spans"),
    )


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group documents whose five-word shingles overlap by 85 % or more; keep the smallest id of each group."""
    return near_duplicates.near_duplicate_groups(_table(spark, source_dir, "documents"), percent=85)


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, the words and benchmark items that shared 13-word windows hit, and the verdict."""
    hits = decontamination.benchmark_hits(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))
    return hits.select(
        "doc_id",
        "n_words",
        decontamination.hit_words(F.col("spans")).alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ",").cast("binary"), 256).alias("items_sha256"),
        decontamination.is_contaminated(hits).alias("contaminated"),
    )


def trained_toxicity(spark: SparkSession, source_dir: str) -> toxicity.ToxicityModel:
    """The toxicity model learned from the labels of documents that aren't held out."""
    labels = _table(spark, source_dir, "labels")
    return toxicity.learn_toxicity(_table(spark, source_dir, "documents"), labels.where(~is_held_out(F.col("doc_id"), 4)))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document's toxicity; a score of 0.3 or more predicts the label 1."""
    docs = _table(spark, source_dir, "documents")
    scores = toxicity.toxicity_scores(docs, trained_toxicity(spark, source_dir))
    return scores.select(
        "doc_id", is_held_out(F.col("doc_id"), 4).alias("held_out"), "score", F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted")
    )


def packed_sequences(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into training sequences of at most 2,048 tokens.

    The tokenizer is `word_bpe_49k.json` in `tokenizer_dir`, by default in the folder
    that the environment variable TOKENIZER_DIR names.
    """
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(packing.token_pieces(_table(spark, source_dir, "documents"), file, 2048), packing.Capacity(tokens=2048))


def judged_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Judge every page's url by the longest fitting rule; urls that no rule lists are allowed."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return url_filter.judged_urls(_table(spark, source_dir, "pages").select("page_id", "url"), rules).select("row.page_id", "host", "path", "rule", "verdict")


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages into seekable WARC bundles and return the records read back from them."""
    return warc_bundles.bundle_records(written(warc_bundles.page_bundles(_table(spark, source_dir, "pages")), "warc"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict every document's language, learning from those that aren't held out."""
    docs = _table(spark, source_dir, "documents")
    held_out = is_held_out(F.col("doc_id"), 4)
    found = language_id.predicted_languages(docs, language_id.learn_profiles(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def similar_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every 20th vector, the 20 others with the highest inner product in steps of 1/64."""
    steps = F.transform("embedding", lambda x: F.when(~F.isnan(x) & (F.abs(x) < float("inf")), F.floor(64 * x.cast("double"))))
    vectors = _table(spark, source_dir, "embeddings").select("vec_id", steps.alias("vector"))
    return vector_search.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), 20)


def document_likelihood(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document with a language model learned from those that aren't held out."""
    docs = _table(spark, source_dir, "documents")
    held_out = is_held_out(F.col("doc_id"), 7)
    model = language_model.learn_language_model(docs.where(~held_out))
    scores = language_model.document_likelihoods(docs, model)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def deduplicated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove from every document the passages of 13 words or more that an earlier one holds too."""
    cut = repeated_passages.without_repeats(_table(spark, source_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align a byte-level and a piece tokenizer over every document and count their links in the corpus.

    The tokenizers are `byte_bpe_50k.json` and `piece_bpe_32k.model` in `tokenizer_dir`, by
    default in the folder that the environment variable TOKENIZER_DIR names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    files = (os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    aligned = token_alignment.aligned_documents(_table(spark, source_dir, "documents"), *files)
    n_links = F.col("n_groups").alias("n_links")  # one link ends each group
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", n_links, "n_best", "count_sum", "groups_sha256")
