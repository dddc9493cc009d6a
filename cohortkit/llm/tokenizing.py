"""Executor-side wrappers for Hugging Face (``.json``) and SentencePiece (``.model``) tokenizers."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import filterfalse, islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import sentencepiece_model_pb2

from cohortkit.llm.arrays import TextBuffer, sizes_to_bounds
from cohortkit.sources.scratch import ship_library

# Approximate number of bytes of text encoded per batch.
ENCODE_BATCH_BYTES = 2 << 20
# Maximum number of words in each worker's token ID cache (about 50 MB).
WORD_CACHE_SIZE = 340_000
_MAX_CACHED_WORD_LENGTH = 32
_WORDS_PER_CALL = 8192

# Normalizers that never use context across whitespace boundaries.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
# Pre-tokenizers that drop whitespace, keep runs of letters intact, and split off punctuation.
_WORD_SPLITTERS = (
    {"type": "Whitespace"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)
_WORD_END = re.compile(r"[!-~][ \n]")
_BRACKETED = re.compile(r"[<\[][^\s.,]*[>\]]")


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer file, broadcast so that executors do not need a copy on local disk."""

    suffix: str
    content: Broadcast

    @classmethod
    def ship(cls, spark: SparkSession, path: str) -> TokenizerFile:
        """Broadcast a tokenizer file, resolving a bare file name against ``TOKENIZER_DIR``."""
        file = (
            Path(path)
            if os.path.dirname(path)
            else Path(os.environ["TOKENIZER_DIR"], path)
        )
        if file.suffix not in (".json", ".model"):
            raise ValueError(f"Expected a .json or .model tokenizer, not {path}")
        ship_library(spark)
        return cls(file.suffix, spark.sparkContext.broadcast(file.read_bytes()))

    def load(self) -> JsonTokenizer | PieceTokenizer:
        return _load_tokenizer(self.suffix, self.content.value)


@lru_cache(maxsize=1)
def _load_tokenizer(suffix: str, content: bytes) -> JsonTokenizer | PieceTokenizer:
    return JsonTokenizer(content) if suffix == ".json" else PieceTokenizer(content)


def encode_documents(
    tokenizer: JsonTokenizer | PieceTokenizer, texts: pa.Array, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return flattened token IDs, with ``end_id`` appended to each text, and per-text offsets."""
    ids, offsets = tokenizer.encode(texts)
    return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


def pack_token_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Serialize each token ID sequence as little-endian unsigned 32-bit integers."""
    return TextBuffer(
        ids.astype("<u4", copy=False).view(np.uint8), 4 * offsets
    ).to_arrow()


def _flatten_encodings(encodings: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    ids = array("I")
    for encoding in encodings:
        ids.fromlist(encoding)
    return np.array(ids, np.uint32), sizes_to_bounds(
        [len(encoding) for encoding in encodings]
    )


class JsonTokenizer:
    """Encoder matching Hugging Face tokenizers without special tokens, truncation or padding."""

    def __init__(self, content: bytes):
        self._library = tokenizers.Tokenizer.from_buffer(content)
        self._library.no_truncation()
        self._library.no_padding()
        self._remembered: dict[bytes, bytes] = {}
        self.id_count = self._library.get_vocab_size()

        config = json.loads(content)
        normalizers = _get_component_steps(config["normalizer"], "normalizers")
        splitter, *rest = _get_component_steps(
            config["pre_tokenizer"], "pretokenizers"
        ) or [{}]
        is_word_local = (
            all(step in _LOCAL_NORMALIZERS for step in normalizers)
            and all(
                step["type"] == "ByteLevel" and not step["add_prefix_space"]
                for step in rest
            )
            and all(_BRACKETED.fullmatch(t["content"]) for t in config["added_tokens"])
            and not any(t["rstrip"] for t in config["added_tokens"])
        )
        is_byte_level_splitter = (
            splitter.get("type") == "ByteLevel"
            and splitter.get("use_regex", True)
            and not splitter["add_prefix_space"]
        )
        self._lower_cases = {"type": "Lowercase"} in normalizers
        self._word_by_word = is_word_local and splitter in _WORD_SPLITTERS
        self._splits_after_words = self._word_by_word or (
            is_word_local and is_byte_level_splitter
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token IDs and per-text offsets.

        If the tokenizer encodes words independently, each distinct word is encoded only once.
        """
        if not self._word_by_word:
            return _flatten_encodings(self._ids(texts.to_pylist()))
        word_lists = pc.ascii_split_whitespace(
            _separate_punctuation(TextBuffer.of(texts))
        )
        words = word_lists.flatten().cast(pa.binary()).dictionary_encode()
        encoded = TextBuffer.of(
            self._ids_of_words(words.dictionary).take(words.indices)
        )
        word_offsets = sizes_to_bounds(word_lists.value_lengths().to_numpy())
        return encoded.data.view(np.uint32), encoded.bounds[word_offsets] // 4

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [
            e.ids
            for e in self._library.encode_batch_fast(texts, add_special_tokens=False)
        ]

    def _ids_of_words(self, distinct_words: pa.Array) -> pa.Array:
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        encoded = list(map(self._remembered.get, words))
        cache_misses = {words[i]: i for i, ids in enumerate(encoded) if ids is None}
        for word, ids in self._encode_words(cache_misses):
            encoded[cache_misses[word]] = ids
            if (
                len(self._remembered) < WORD_CACHE_SIZE
                and len(word) <= _MAX_CACHED_WORD_LENGTH
            ):
                self._remembered[word] = ids
        return pa.array(encoded, pa.large_binary())

    def _encode_words(self, words: Collection[bytes]) -> Iterator[tuple[bytes, bytes]]:
        # Lowercasing is the only preprocessing step that can change a word of ASCII letters.
        tokenize = self._library.model.tokenize
        for word in filter(bytes.isalpha, words):
            tokens = tokenize((word.lower() if self._lower_cases else word).decode())
            yield word, array("I", [token.id for token in tokens]).tobytes()
        non_alpha_words = filterfalse(bytes.isalpha, words)
        while batch := list(islice(non_alpha_words, _WORDS_PER_CALL)):
            texts = [word.decode() for word in batch]
            encoding = self._library.encode(
                texts, is_pretokenized=True, add_special_tokens=False
            )
            ids = array("I", encoding.ids).tobytes()
            offsets = 4 * np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
            yield from zip(
                batch, (ids[start:end] for start, end in pairwise(offsets.tolist()))
            )

    def token_texts(self) -> list[str]:
        """Decode each token ID in the vocabulary individually."""
        suffix = getattr(self._library.model, "end_of_word_suffix", None) or ""
        texts = self._library.decode_batch(
            [[token_id] for token_id in range(self.id_count)]
        )
        return [text.removesuffix(suffix) for text in texts]

    def token_ends(self, text: str) -> np.ndarray:
        """Return the end offset of each token, in characters."""
        offsets = self._library.encode(text, add_special_tokens=False).offsets
        return np.array([end for _, end in offsets], np.int64)

    def never_joins(self, pair: str) -> bool:
        """Return whether both sides of a split within this character pair encode independently."""
        return self._splits_after_words and bool(_WORD_END.fullmatch(pair))


def _separate_punctuation(texts: TextBuffer) -> pa.StringArray:
    """Insert a space before each comma or period that follows a-z, to reduce distinct words."""
    splits = 1 + np.flatnonzero(
        (texts.data[1:] == ord(",")) | (texts.data[1:] == ord("."))
    )
    splits = splits[
        (texts.data[splits - 1] >= ord("a")) & (texts.data[splits - 1] <= ord("z"))
    ]
    offsets = texts.bounds + np.searchsorted(splits, texts.bounds)
    return (
        TextBuffer(np.insert(texts.data, splits, ord(" ")), offsets)
        .to_arrow()
        .view(pa.string())
    )


def _get_component_steps(component: dict | None, steps_key: str) -> list[dict]:
    return component.get(steps_key, [component]) if component else []


class PieceTokenizer:
    """Encoder matching SentencePiece without BOS or EOS tokens."""

    def __init__(self, content: bytes):
        self._library = sentencepiece.SentencePieceProcessor(model_proto=content)
        self._model = sentencepiece_model_pb2.ModelProto.FromString(content)
        self.id_count = len(self._model.pieces)
        trainer = self._model.trainer_spec
        normalizer = self._model.normalizer_spec
        self._merges_raw_text = (
            trainer.model_type == trainer.BPE
            and trainer.byte_fallback
            and not trainer.treat_whitespace_as_suffix
            and not normalizer.precompiled_charsmap
            and not normalizer.remove_extra_whitespaces
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token IDs and per-text offsets."""
        return _flatten_encodings(
            [self._library.encode(text) for text in texts.to_pylist()]
        )

    @cached_property
    def _characters(self) -> np.ndarray:
        """Character count per token ID; UTF-8 continuation bytes from byte fallback count as 0."""
        return np.array(
            [
                (
                    int(p.piece[1:-1], 16) & 0xC0 != 0x80
                    if p.type == p.BYTE
                    else len(p.piece)
                )
                for p in self._model.pieces
            ]
        )

    @cached_property
    def _joined_pairs(self) -> set[str]:
        pieces = (
            p.piece.replace("▁", " ") for p in self._model.pieces if p.type != p.BYTE
        )
        return {piece[i : i + 2] for piece in pieces for i in range(len(piece) - 1)}

    def token_texts(self) -> list[str]:
        """Decode each token ID in the vocabulary individually."""
        return [self._library.decode([token_id]) for token_id in range(self.id_count)]

    def token_ends(self, text: str) -> np.ndarray:
        """Return the end offset of each token, in characters."""
        token_lengths = self._characters[np.array(self._library.encode(text), np.int64)]
        return np.cumsum(token_lengths) - self._model.normalizer_spec.add_dummy_prefix

    def never_joins(self, pair: str) -> bool:
        """Return whether both sides of a split within this character pair encode independently.

        If no vocabulary piece contains the pair, no BPE merge can cross the split.
        """
        return (
            self._merges_raw_text and pair.replace("▁", " ") not in self._joined_pairs
        )
