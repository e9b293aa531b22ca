"""Batch encoder for a tokenizer file that caches the token IDs of each distinct word."""

from __future__ import annotations

import json
import os
from functools import cached_property
from itertools import islice, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from studyframe.llm.text_arrays import RaggedArray, lengths_to_bounds, utf8_bytes

# These limits cap the word cache at about 100 MB.
_REMEMBERED_WORDS = 650_000
_MAX_CACHED_TOKENS = 2**22
_WORDS_PER_CALL = 256

# Split pattern used by word-level BPE tokenizers. Like the byte-level pattern, it splits where
# whitespace or punctuation follows a letter.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Normalizer and pre-tokenizer step configs that never operate across word boundaries.
_PER_WORD_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)

_ASCII_WHITESPACE = " \t\n\r"
_PUNCTUATION = ".,!?;:*#$%&"

# Non-ASCII code points classified as whitespace in any Unicode version.
_UNICODE_SPACES = (
    0x85,
    0xA0,
    0x1680,
    0x180E,
    *range(0x2000, 0x200C),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code_point).encode()[-2:]) for code_point in _UNICODE_SPACES
]


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _get_pipeline_steps(stage: dict | None) -> list[dict]:
    if stage is None:
        return []
    return stage.get("normalizers", stage.get("pretokenizers", [stage]))


def _find_word_starts(text: RaggedArray) -> np.ndarray:
    """Return byte offsets of text boundaries, whitespace after a visible character, and punctuation after a letter."""
    data = text.values
    is_space, is_punct = (
        np.isin(np.arange(256), list(chars.encode()))
        for chars in (_ASCII_WHITESPACE, _PUNCTUATION)
    )
    offsets = np.flatnonzero((is_space | is_punct).take(data[1:])) + 1
    prev = data[offsets - 1]
    is_visible = (prev > ord(" ")) & ~np.isin(
        data[offsets - 2].astype(np.uint16) << 8 | prev, _UNICODE_SPACE_SUFFIXES
    )
    is_letter = ((prev | 0x20) >= ord("a")) & ((prev | 0x20) <= ord("z"))
    is_start = np.zeros(len(data) + 1, bool)
    is_start[offsets[np.where(is_space.take(data[offsets]), is_visible, is_letter)]] = (
        True
    )
    is_start[text.bounds] = True
    return np.flatnonzero(is_start)


class Vocabulary:
    """Encoder that matches the ``tokenizers`` library exactly, with no special tokens added, truncation or padding.

    If the tokenizer config shows that words are encoded independently, only uncached words are passed
    to the library. Otherwise, each text is passed to it in full.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        steps = _get_pipeline_steps(config["normalizer"]) + _get_pipeline_steps(
            config["pre_tokenizer"]
        )
        added_tokens = config["added_tokens"]
        self._wordwise = (
            all(
                any(
                    supported.items() <= step.items()
                    for supported in _PER_WORD_NORMALIZERS
                )
                for step in steps
            )
            and any(step["type"] == "Split" or step.get("use_regex") for step in steps)
            and not config["model"].get("dropout")
            and not any(
                token["lstrip"] or token["rstrip"] or token["single_word"]
                for token in added_tokens
            )
            and not any(
                set(token["content"]) & set(_ASCII_WHITESPACE + _PUNCTUATION)
                for token in added_tokens
            )
        )
        self._lossless = self._wordwise and [step["type"] for step in steps] == [
            "ByteLevel"
        ]
        self.longest_added_token = max(
            (len(token["content"].encode()) for token in added_tokens), default=0
        )
        self._known_words: dict[bytes, int] = {}
        self._known_ids = RaggedArray(np.empty(0, np.int32), np.zeros(1, np.int64))

    @classmethod
    def byte_level(cls, path: str) -> Vocabulary:
        """Load a lossless byte-level vocabulary, raising ``ValueError`` for any other tokenizer."""
        vocabulary = cls(path)
        if not vocabulary._lossless:
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        return vocabulary

    @cached_property
    def _library(self) -> Tokenizer:
        # Disable tokenizer parallelism by default because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def token_bytes(self) -> RaggedArray:
        """The byte sequence for each token ID in a byte-level vocabulary."""
        # Byte-level tokenizers store printable bytes as is and map the rest to code points starting at U+0100.
        printable = [
            byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
        ]
        non_printable = sorted(set(range(256)) - set(printable))
        unescape = dict(enumerate(non_printable, start=256))
        added = self._library.get_added_tokens_decoder()
        token_to_id = self._library.get_vocab()
        id_to_bytes = [b""] * (max(token_to_id.values()) + 1)
        for token, token_id in token_to_id.items():
            id_to_bytes[token_id] = (
                token.encode()
                if token_id in added
                else token.translate(unescape).encode("latin-1")
            )
        return utf8_bytes(pa.array(id_to_bytes))

    def encode_one(self, text: str) -> np.ndarray:
        """Return the token IDs for a single text."""
        return np.array(
            self._library.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            np.int32,
        )

    def _learn(self, words: np.ndarray) -> None:
        cached = self._known_ids
        ids, lengths = [cached.values], [cached.lengths]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = [word.decode() for word in words[start : start + _WORDS_PER_CALL]]
            encoding = self._library.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.int32))
            lengths.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
            )
        self._known_words.update(
            zip(words, range(len(cached), len(cached) + len(words)), strict=True)
        )
        self._known_ids = RaggedArray(
            np.concatenate(ids), lengths_to_bounds(np.concatenate(lengths))
        )

    def _make_room(self) -> None:
        """Trim a full cache to at most its oldest half, since frequent words tend to be cached first."""
        cached = self._known_ids
        if len(cached) > _REMEMBERED_WORDS or len(cached.values) > _MAX_CACHED_TOKENS:
            keep_count = min(
                len(cached) // 2,
                np.searchsorted(cached.bounds, _MAX_CACHED_TOKENS // 2) - 1,
            )
            self._known_words = dict(islice(self._known_words.items(), keep_count))
            self._known_ids = RaggedArray(
                cached.values[: cached.bounds[keep_count]],
                cached.bounds[: keep_count + 1],
            )

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token IDs for each text in a batch. The batch must not contain nulls."""
        if not self._wordwise:
            return RaggedArray.of_lists(
                pa.array(map(self.encode_one, texts.to_pylist()), pa.list_(pa.int32()))
            )
        self._make_room()
        text_bytes = utf8_bytes(texts)
        starts = _find_word_starts(text_bytes)
        dict_encoded = (
            RaggedArray(text_bytes.values, starts).to_binaries().dictionary_encode()
        )
        unique_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        cache_indices = np.fromiter(
            map(self._known_words.get, unique_words, repeat(-1)),
            np.int64,
            len(unique_words),
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._known_ids) + np.arange(
            len(cache_misses)
        )
        self._learn(unique_words[cache_misses])
        words = RaggedArray(
            cache_indices[dict_encoded.indices.to_numpy()],
            np.searchsorted(starts, text_bytes.bounds),
        )
        return words.spelled_out(self._known_ids)
