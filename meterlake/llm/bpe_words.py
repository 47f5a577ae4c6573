"""Pre-tokenization: split text into words before BPE merging, as configured in a tokenizer file."""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable
from functools import cached_property, partial

import regex
import tokenizers

# The split pattern built into the ByteLevel pre-tokenizer.
_BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NON_LATIN_PATTERN = re.compile("[^\x00-\u02ff]")


def bytes_to_unicode() -> list[str]:
    """Return each byte's vocabulary character: printable non-space bytes map to themselves, others to U+0100 and up."""
    fallback_code_points = iter(range(256, 512))
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != ord(" ")
            else next(fallback_code_points)
        )
        for byte in range(256)
    ]


def added_word(content: str) -> bytes:
    """Return the placeholder word for an added token. It is invalid UTF-8, so it cannot collide with a real word."""
    return b"\xff" + content.encode()


class PreTokenizer:
    """Applies a tokenizer file's added tokens, normalizer and pre-tokenizer. Raises ValueError for unsupported ones."""

    def __init__(self, spec: dict) -> None:
        self._steps = {name: spec[name] for name in ("normalizer", "pre_tokenizer")}
        self._normalizers = [
            _build_normalizer(step)
            for step in _flatten_steps(spec["normalizer"], "normalizers")
        ]
        self._word = regex.compile(
            _get_pre_tokenizer_pattern(
                _flatten_steps(spec["pre_tokenizer"], "pretokenizers")
            )
        )
        added_tokens = spec["added_tokens"]
        if any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        ):
            raise ValueError("only added tokens that match verbatim are supported")
        longest_first = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def split(self, text: str) -> list[str | bytes]:
        segments = self._added.split(text)
        words = self._plain_words(segments[0])
        for added_token, plain_text in zip(segments[1::2], segments[2::2]):
            words += [added_word(added_token), *self._plain_words(plain_text)]
        return words

    def _plain_words(self, text: str) -> list[str | bytes]:
        if not text.isascii() and any(
            map(_depends_on_unicode_version, set(_NON_LATIN_PATTERN.findall(text)))
        ):
            return self._words_by_library_tables(text)
        for normalize in self._normalizers:
            text = normalize(text)
        return self._word.findall(text)

    def _words_by_library_tables(self, text: str) -> list[str]:
        """Normalize and split using the `tokenizers` library's Unicode tables. This fallback is several times slower."""
        if self._library.normalizer:
            text = self._library.normalizer.normalize_str(text)
        return [
            text[start:stop]
            for _, (start, stop) in self._library.pre_tokenizer.pre_tokenize_str(text)
        ]

    @cached_property
    def _library(self) -> tokenizers.Tokenizer:
        empty_model = {"model": {"type": "BPE", "vocab": {}, "merges": []}}
        return tokenizers.Tokenizer.from_str(json.dumps(self._steps | empty_model))


def _depends_on_unicode_version(character: str) -> bool:
    """Return whether a character's normalization, lowercasing or category may differ between Unicode versions.

    This covers combining marks added after Unicode 3.2 and code points unassigned in Python's Unicode database.
    """
    category = unicodedata.category(character)
    return category == "Cn" or (
        category.startswith("M") and unicodedata.ucd_3_2_0.category(character) == "Cn"
    )


def _flatten_steps(step: dict | None, children_key: str) -> list[dict]:
    if step is None:
        return []
    if step["type"] != "Sequence":
        return [step]
    return [
        leaf
        for child in step[children_key]
        for leaf in _flatten_steps(child, children_key)
    ]


def _build_normalizer(step: dict) -> Callable[[str], str]:
    match step:
        case {"type": "NFC" | "NFD" as form}:
            return partial(unicodedata.normalize, form)
        case {"type": "Lowercase"}:
            return _lower_each_character
        case {"type": "Replace", "pattern": {"Regex": pattern}, "content": content}:
            return partial(regex.compile(pattern).sub, content.replace("\\", r"\\"))
    raise ValueError(f"unsupported normalizer: {step}")


def _lower_each_character(text: str) -> str:
    """Lowercase each character independently. `str.lower` alone would use the final sigma form at the end of a word."""
    return text.replace("Σ", "σ").lower()


def _get_pre_tokenizer_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError(f"unsupported pre-tokenizer: {steps}")
