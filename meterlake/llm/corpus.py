"""Corpus table access and settings for the built-in jobs. Each table is stored as `<folder>/<name>.parquet`.

documents    doc_id, text, lang, source, n_chars
labels       doc_id, quality, toxic (for a subset of the documents)
pages        page_id, url, html
embeddings   vec_id, embedding
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from meterlake.llm.bpe import Tokenizer
from meterlake.llm.language import LanguageModel, fit_language_model
from meterlake.llm.toxicity import ToxicityModel, fit_toxicity_model
from meterlake.storage.files import literal_path

SOURCE_WEIGHTS = (5, 2, 1)
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
TOXICITY_THRESHOLD = 0.3
TOKENIZER_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(literal_path(f"{str(folder).rstrip('/')}/{name}.parquet"))


def is_held_out() -> Column:
    """Return a predicate for the 25% holdout split by `doc_id`, whose labels must not be used for training.

    Null IDs are never held out.
    """
    return (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def train_language_model(documents: DataFrame) -> LanguageModel:
    return fit_language_model(documents.filter(~is_held_out()))


def train_toxicity_model(documents: DataFrame, folder: str) -> ToxicityModel:
    """Train on votes from all `documents` and the labels in `folder`, excluding held-out labels."""
    return fit_toxicity_model(
        documents,
        read_table(documents.sparkSession, folder, "labels").filter(~is_held_out()),
    )


def load_tokenizer(folder: str | None = None) -> Tokenizer:
    """Load the tokenizer from `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return Tokenizer.from_file(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
