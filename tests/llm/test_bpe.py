"""Test BPE token IDs and decoded text against the `tokenizers` library. Edge-case texts are synthetic."""

import hashlib
import json
import os
import unicodedata
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tokenizers
from hypothesis import given, settings, strategies

from meterlake.llm.bpe import Tokenizer, decode, encode, round_trip
from meterlake.llm.bpe_merges import SHORT_WORD_BYTES
from meterlake.llm.queries import token_digests
from tests.builders import collect_multiset
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text

WORD_FILE = "word_bpe_49k.json"
BYTE_FILE = "byte_bpe_50k.json"

EDGE_CASE_TEXTS = [
    "",
    "It's 12,345 — isn't it?! 'S ''ll",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext",
    "ΟΔΟΣ İstanbul ǅ ẞ e\u0301 \u212b",
    "a\x00b\x1cc\x85d\xa0e\u200bf\u2028g\ufeff  \r\n\t",
    "日本語のテキスト 한국어 🚕👩\u200d👩\u200d👧 ½ ٣",
    *("a" * length for length in range(SHORT_WORD_BYTES - 2, SHORT_WORD_BYTES + 3)),
    generate_text(3000, 1).replace(" ", ""),
    "!" * 1001,
]


def get_tokenizer_path(filename):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


@pytest.fixture(scope="module", params=[WORD_FILE, BYTE_FILE])
def pair(request):
    return Tokenizer.from_file(
        get_tokenizer_path(request.param)
    ), tokenizers.Tokenizer.from_file(get_tokenizer_path(request.param))


def assert_tokenizers_match(pair, texts):
    tokenizer, reference = pair
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    encoded = tokenizer.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == expected
    assert tokenizer.decode(encoded).to_pylist() == [
        reference.decode(ids, skip_special_tokens=False) for ids in expected
    ]


def test_matches_reference_on_edge_cases(pair):
    assert_tokenizers_match(pair, EDGE_CASE_TEXTS)


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    texts=strategies.lists(
        strategies.text() | strategies.text("ab' s\n1é!"), max_size=6
    )
)
def test_matches_reference_on_arbitrary_text(pair, texts):
    assert_tokenizers_match(pair, texts)


def test_matches_reference_on_combining_marks_and_unicode_version_differences(pair):
    characters = [
        chr(codepoint)
        for codepoint in range(0x1F000)
        if unicodedata.combining(chr(codepoint)) or codepoint % 41 == 0
    ]
    characters += [
        "\u1c89",
        "\ua7cb",
        "\U00010d50",
        "\U00011935\U00011930",
        "\U00010940",
    ]
    assert_tokenizers_match(
        pair,
        [f"a{c}\u0323 !{c}1" for c in characters if unicodedata.category(c[0]) != "Cs"],
    )


def test_byte_level_round_trip_is_lossless(odd_documents, no_documents):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_FILE))
    decoded_df = decode(encode(odd_documents, tokenizer), tokenizer)
    assert decoded_df.filter(
        "decoded = coalesce(text, '') AND rank = 'theirs'"
    ).count() == len(EDGE_CASE_ROWS)
    assert round_trip(no_documents, tokenizer).isEmpty()


def test_decode_skips_null_and_unknown_ids(spark):
    df = spark.createDataFrame(
        [([1883, None, -5, 10**6, 49407],), (None,), ([],)], "token_ids array<int>"
    )
    decoded_df = decode(df, Tokenizer.from_file(get_tokenizer_path(WORD_FILE)))
    assert collect_multiset(decoded_df, "decoded") == {
        ("hi</w> <|endoftext|>",): 1,
        ("",): 2,
    }


def test_rejects_unsupported_normalizer():
    spec = json.loads(Path(get_tokenizer_path(WORD_FILE)).read_text(encoding="utf-8"))
    with pytest.raises(ValueError, match="unsupported normalizer"):
        Tokenizer(spec | {"normalizer": {"type": "StripAccents"}})


def test_sample_digests_match_reference(spark, sample_dir):
    reference = tokenizers.Tokenizer.from_file(get_tokenizer_path(WORD_FILE))
    expected = {}
    for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        ids = reference.encode(row["text"] or "", add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        expected[
            (
                row["doc_id"],
                len(ids),
                *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
            )
        ] = 1
    assert collect_multiset(token_digests(spark, sample_dir)) == expected
