"""Builders for small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_DDL = "doc_id bigint, text string, lang string, source string, n_chars bigint"

_SYLLABLES = {
    "aa": "ka lo mi tu ra ne so",
    "bb": "sch ung ver ach eit pfl ö",
    "cc": "eau oi qué ill ré ç ien",
}

# Output and intermediate column names used by the operators.
CLASHING_NAMES = """block cell component_id copies count document fingerprint host id identity key label line lines
    n_words pattern quality rank root SCORE Shard size slot target token_ids""".split()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(n_words: int, seed: int, lang: str = "aa") -> str:
    rng = random.Random(seed)
    syllables = _SYLLABLES[lang].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_documents_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Build a documents DataFrame from `(doc_id, text[, lang[, source]])` tuples."""
    rows_with_defaults = [(*row, *("aa", "web")[len(row) - 2 :]) for row in rows]
    return spark.createDataFrame(
        [(*row, len(row[1] or "")) for row in rows_with_defaults], DOCUMENTS_DDL
    )


EDGE_CASE_ROWS = [
    (1, generate_text(80, 1), "aa", "web"),
    (1, generate_text(80, 1), "aa", "web"),
    (2, generate_text(80, 1), None, None),
    (3, None, "bb", "web"),
    (4, "", None, "books"),
    (5, " \t\r\n\x0b\x0c", "aa", None),
    (6, "One", "aa", "Web"),
    (7, "TWO\xa0parts, ÄÖ", "bb", ""),
    (8, "12 + 3 = 15 !!! 🚕", "cc", "é"),
    (-9, generate_text(60_000, 2, "bb"), "bb", "books"),
    (2**62, "x" * 200_000, "aa", "web"),
    (None, generate_text(70, 3, "cc"), "cc", "web"),
    (None, None, None, None),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add string columns whose names collide with operator columns, plus one whose name needs quoting."""
    return df.withColumns({name: lit("theirs") for name in [*CLASHING_NAMES, "a.b c"]})
