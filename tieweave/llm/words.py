"""Pre-tokenize texts into words according to a byte-level tokenizer file, matching ``tokenizers`` exactly."""

from __future__ import annotations

import json
import re
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers

# The two pre-tokenization patterns used by public byte-level tokenizers: one keeps whitespace, the other drops it.
_SPACED_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_BARE_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# A fragment that matches this is a single word under both patterns.
_LATIN_WORD_PATTERN = r"^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"

# Byte-level vocabularies map printable bytes to themselves, and other bytes to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_TO_UNICODE = {
    byte: 0x100 + i
    for i, byte in enumerate(sorted({*range(0x100)} - {*_PRINTABLE_BYTES}))
}
_UNICODE_TO_BYTE = {code_point: byte for byte, code_point in _BYTE_TO_UNICODE.items()}
BYTE_ALPHABET = [chr(byte).translate(_BYTE_TO_UNICODE) for byte in range(0x100)]

# Byte pairs that are word boundaries in any context: whitespace after a byte that cannot end a whitespace character,
# and punctuation after a letter. Each lookup table has one bit per rule, set if the byte matches that side of it.
_WHITESPACE_LAST_BYTES = {
    character.encode()[-1]
    for character in map(chr, range(0x3001))
    if character.isspace()
}
_BREAK_RULES = [
    ({*range(0x100)} - _WHITESPACE_LAST_BYTES, b" \t\n\r"),
    (string.ascii_letters.encode(), b".,;:!?"),
]
_BEFORE_BREAK, _AFTER_BREAK = (
    bytes(
        sum((byte in byte_set) << bit for bit, byte_set in enumerate(byte_sets))
        for byte in range(0x100)
    )
    for byte_sets in zip(*_BREAK_RULES)
)

# Normalizers that leave Latin-script words unchanged, apart from their case.
_NFC = {"type": "NFC"}
_LOWERCASE = {"type": "Lowercase"}
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}


def unspell(token: str) -> bytes:
    """Decode a byte-level vocabulary token to its raw bytes."""
    return token.translate(_UNICODE_TO_BYTE).encode("latin-1")


def find_word_breaks(data: bytes) -> np.ndarray:
    """Flag each adjacent byte pair where the text can be split into fragments that pre-tokenize independently."""
    before, after = (
        np.frombuffer(data.translate(table), np.uint8)
        for table in (_BEFORE_BREAK, _AFTER_BREAK)
    )
    return (before[:-1] & after[1:]) > 0


class WordSplitter:
    """Normalizes and splits fragments. Raises ``ValueError`` for a tokenizer config it cannot reproduce exactly.

    Results for non-Latin scripts depend on the Unicode version, so such text is delegated to the normalizer and
    pre-tokenizer from ``tokenizers``.
    """

    def __init__(self, config: dict) -> None:
        self._pattern = regex.compile(_get_word_pattern(config["pre_tokenizer"]))
        self._keeps_spaces = self._pattern.pattern == _SPACED_WORD_PATTERN
        self._lowercase = _LOWERCASE in _get_component_steps(
            config["normalizer"], "normalizers"
        )
        self.added = {token["content"]: token["id"] for token in config["added_tokens"]}
        self._check(config)

        added_token_pattern = (
            "|".join(map(re.escape, sorted(self.added, key=len, reverse=True)))
            or "(?!)"
        )
        self._at_added = re.compile(f"({added_token_pattern})")
        self._beyond_latin = re.compile(f"[^\\x00-\\u02ff]|{added_token_pattern}")
        empty_model_config = {
            **config,
            "model": {**config["model"], "vocab": {}, "merges": []},
        }
        tokenizer = tokenizers.Tokenizer.from_str(json.dumps(empty_model_config))
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer

    def single_words(self, fragments: pa.Array) -> pa.Array:
        """Return the normalized word for fragments that are a single Latin word, or null if they need ``split``."""
        words = pc.if_else(
            pc.match_substring_regex(fragments, _LATIN_WORD_PATTERN), fragments, None
        )
        words = words if self._keeps_spaces else pc.ascii_ltrim_whitespace(words)
        return pc.utf8_lower(words) if self._lowercase else words

    def split(self, fragment: str) -> list[str]:
        """Split any fragment into words. Added tokens become separate words and are not normalized."""
        if self._beyond_latin.search(fragment):
            return [
                word
                for part in self._at_added.split(fragment)
                for word in self._split_any_script(part)
            ]
        return self._pattern.findall(fragment.lower() if self._lowercase else fragment)

    def _split_any_script(self, part: str) -> list[str]:
        if part in self.added:
            return [part]
        words = self._pre_tokenizer.pre_tokenize_str(
            self._normalizer.normalize_str(part) if self._normalizer else part
        )
        return [unspell(word).decode() for word, _ in words]

    def _check(self, config: dict) -> None:
        supported_normalizers = (
            [_NFC, _LOWERCASE]
            if self._keeps_spaces
            else [_NFC, _LOWERCASE, _COLLAPSE_WHITESPACE]
        )
        unsupported_options = [
            "single_word",
            "lstrip",
            "rstrip",
            *(["normalized"] if config["normalizer"] else []),
        ]
        unsupported = [
            *(
                step["type"]
                for step in _get_component_steps(config["normalizer"], "normalizers")
                if step not in supported_normalizers
            ),
            *(
                option
                for option in unsupported_options
                if any(token[option] for token in config["added_tokens"])
            ),
            *(
                token
                for token in self.added
                if find_word_breaks(token.encode()).any()
                or self._pattern.fullmatch(token)
            ),
        ]
        if unsupported:
            raise ValueError(
                f"the tokenizer file uses what is not supported: {', '.join(unsupported)}"
            )


def _get_component_steps(component: dict | None, steps_key: str) -> list[dict]:
    return [] if component is None else component.get(steps_key, [component])


def _get_word_pattern(pre_tokenizer: dict | None) -> str:
    match _get_component_steps(pre_tokenizer, "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _SPACED_WORD_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if (
            pattern == _BARE_WORD_PATTERN
        ):
            return pattern
    raise ValueError("the tokenizer file splits words in a way that is not supported")
