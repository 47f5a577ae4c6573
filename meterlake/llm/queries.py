"""Queries that apply each corpus operator to a full table in a corpus directory (see `meterlake.llm.corpus`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, length, lit, lower, lpad, size

from meterlake.llm import corpus
from meterlake.llm.backoff import score_documents
from meterlake.llm.bpe import round_trip
from meterlake.llm.corpus import is_held_out, read_table
from meterlake.llm.language import identify_languages
from meterlake.llm.line_rules import evaluate_document_quality
from meterlake.llm.main_text import extract_main_text, fit_block_labeller
from meterlake.llm.mixing import add_size_and_quality, mix_sources
from meterlake.llm.sharding import (
    assign_shards,
    build_uniform_shard_tree,
    shard_for_key,
)
from meterlake.llm.simhash import group_near_duplicates
from meterlake.llm.top_k import quantize, top_inner_products
from meterlake.llm.toxicity import score_toxicity
from meterlake.storage.scratch import materialize

NUM_SHARDS = 16


def nearest_vectors(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the top five neighbors by inner product for each vector whose id is divisible by 50.

    Embeddings are quantized in steps of 1/256, and self-matches are excluded.
    """
    vectors = read_table(spark, corpus_dir, "embeddings").withColumn(
        "embedding", quantize(col("embedding"), 256)
    )
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS v FROM embeddings
    WHERE embedding IS NOT NULL AND len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 50 = 0 AND q.vec_id <> c.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""


def page_main_text(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate such as menus, ads and comments."""
    pages = read_table(spark, corpus_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, fit_block_labeller(pages)).drop("html")


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the sampled word count per document, using round-robin source weights 5, 2, 1 and at most three epochs."""
    metrics = add_size_and_quality(read_table(spark, corpus_dir, "documents")).select(
        "doc_id", "source", "size", "quality"
    )
    mixed = mix_sources(materialize(metrics), corpus.SOURCE_WEIGHTS)
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def simhash_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its connected component.

    Two documents are connected if their fingerprints have a Hamming distance of at most 2.
    """
    documents = read_table(spark, corpus_dir, "documents")
    groups = group_near_duplicates(
        documents, corpus.SHINGLE_WORDS, corpus.MAX_HAMMING_DISTANCE
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it is kept after per-source boilerplate removal."""
    results = evaluate_document_quality(read_table(spark, corpus_dir, "documents"))
    return results.withColumn(
        "n_removed_lines", size("removed_lines").cast("bigint")
    ).drop("removed_lines")


def document_shards(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's shard and slot across 16 shards, and its shard after adding a 17th in a new region."""
    content = coalesce(col("text"), lit("")).cast("binary")
    documents = read_table(spark, corpus_dir, "documents").select(
        "doc_id",
        (length(content).cast("bigint") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("key").alias("law"),
    )
    assigned = assign_shards(documents, build_uniform_shard_tree(NUM_SHARDS))
    return assigned.withColumn(
        "grown_shard",
        shard_for_key(col("doc_id"), build_uniform_shard_tree(NUM_SHARDS + 1)),
    )


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's dominant language, its fraction of the words, and the number of monolingual spans."""
    documents = read_table(spark, corpus_dir, "documents")
    predictions = identify_languages(
        documents.select("doc_id", "text"), corpus.train_language_model(documents)
    )
    span_count = size("spans").alias("n_spans")
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", span_count
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it meets the removal threshold."""
    documents = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(
        documents, corpus.train_toxicity_model(documents, corpus_dir)
    )
    predicted = (col("score") >= corpus.TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def token_digests(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    documents = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    return round_trip(documents, corpus.load_tokenizer()).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256"
    )


def backoff_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram backoff model built from all other documents."""
    return score_documents(read_table(spark, corpus_dir, "documents"))
