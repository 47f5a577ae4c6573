"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory (see
`meterlake.llm.corpus`). All stages except the last preserve the input schema and do not truncate text. Empty input
produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from meterlake.llm import corpus
from meterlake.llm.bpe import round_trip
from meterlake.llm.language import filter_by_language_score
from meterlake.llm.mixing import add_size_and_quality, mix_sources, explode_copies
from meterlake.llm.simhash import drop_near_duplicates
from meterlake.llm.toxicity import drop_toxic
from meterlake.storage.scratch import materialize


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has no language covering at least half of its words."""
    return filter_by_language_score(docs, corpus.train_language_model(docs))


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null and empty texts are treated as non-toxic."""
    return drop_toxic(
        docs, corpus.train_toxicity_model(docs, sf_dir), corpus.TOXICITY_THRESHOLD
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs, corpus.SHINGLE_WORDS, corpus.MAX_HAMMING_DISTANCE)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the source weights, emitting zero to three rows per document. Null counts as its own source."""
    scored_df = add_size_and_quality(
        docs.select("doc_id", "source", "text", struct("*").alias("document"))
    )
    return explode_copies(mix_sources(scored_df, corpus.SOURCE_WEIGHTS)).select(
        "document.*"
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids (none for null text), with SHA-256 hashes of the ids and the decoded text."""
    encoded_df = round_trip(
        docs.select("doc_id", "lang", "source", "text"), corpus.load_tokenizer()
    )
    return encoded_df.select(
        "doc_id",
        "lang",
        "source",
        "n_tokens",
        "token_ids",
        "ids_sha256",
        "decoded_sha256",
    )


STAGES = [
    ("language_id", filter_languages),
    ("toxicity", filter_toxicity),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result to the shared directory."""
    docs = corpus.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
