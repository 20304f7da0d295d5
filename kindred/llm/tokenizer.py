"""Encode texts as token ids using a vocabulary file from the `tokenizers` library."""

import json
import os
import re
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from kindred.llm.arrays import lengths_to_offsets, concat_ranges
from kindred.llm.words import BATCH_BYTES, map_chunks, is_space, to_space_prefixed_bytes

# Limits for each worker's word cache: the number of words and their total size in bytes.
REMEMBERED_WORDS = 1_000_000
MAX_CACHE_BYTES = 16 << 20

# Maximum number of texts or words whose token ids are held as Python lists at once.
_TEXTS_PER_BATCH = 256

# The preprocessing config of word-level BPE vocabularies. It drops whitespace and never merges a letter
# with the punctuation after it, so a text can be split at both boundaries without changing its token ids.
_WORD_SPLITTABLE_CONFIG = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}

# For a word of Latin-1 letters, this preprocessing only lowercases it and maps each byte to a printable character.
_PLAIN_WORD = re.compile(r" ([A-Za-zÀ-ÖØ-öø-ÿ]+)")
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_UNPRINTABLE_TO_CODE_POINT = {
    byte: 256 + index for index, byte in enumerate(_UNPRINTABLE_BYTES)
}


def _word_boundary_mask(definition: dict) -> np.ndarray | None:
    """Return a mask of the byte values that are safe split points after a letter, or None if texts cannot be split."""
    added_tokens = definition["added_tokens"]
    added_token_chars = set("".join(token["content"] for token in added_tokens))
    if (
        any(
            definition[component] != expected
            for component, expected in _WORD_SPLITTABLE_CONFIG.items()
        )
        or any(
            token["single_word"] or token["content"][:1].isalpha()
            for token in added_tokens
        )
        or added_token_chars & set(string.whitespace)
    ):
        return None
    return np.isin(
        np.arange(256),
        [ord(char) for char in set(string.punctuation) - added_token_chars],
    )


class Encoder:
    """Produces the same token ids as tokenizing each full text, without special tokens, truncation or padding.

    If the vocabulary allows it, each distinct word is encoded once and cached, which is
    several times faster.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._ends_word = _word_boundary_mask(json.loads(definition))
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))
        self._uses = np.zeros(0, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit them. Null texts count as empty.

        Every call scans the word cache, so pass several megabytes of text at a time.
        """
        token_ids = (
            self._encode_each(texts.fill_null(""))
            if self._ends_word is None
            else self._encode_by_words(texts)
        )
        pa.default_memory_pool().release_unused()
        return token_ids.values.to_numpy(), token_ids.offsets.to_numpy().astype(
            np.int64
        )

    def _encode_by_words(self, texts: pa.Array) -> pa.Array:
        words = map_chunks(self._cut, texts)
        dict_encoded = words.values.dictionary_encode()
        word_indices = pa.ListArray.from_arrays(words.offsets, dict_encoded.indices)
        cache_indices = self._look_up(dict_encoded.dictionary)
        cached_ids = self._word_ids.take(cache_indices)
        offsets = cached_ids.offsets.to_numpy()
        values = cached_ids.values.to_numpy()
        self._forget_rare_words()

        def gather_token_ids(_: pa.Array, chunk_indices: pa.Array) -> pa.Array:
            flat_indices = chunk_indices.flatten().to_numpy()
            lengths = np.diff(offsets).take(flat_indices)
            bounds = lengths_to_offsets(lengths)[
                lengths_to_offsets(chunk_indices.value_lengths())
            ].astype(np.int32)
            return pa.ListArray.from_arrays(
                bounds, values.take(concat_ranges(offsets.take(flat_indices), lengths))
            )

        return map_chunks(gather_token_ids, texts, word_indices)

    def _ids(self, text: str) -> list[int]:
        if self._ends_word is not None and (word_match := _PLAIN_WORD.fullmatch(text)):
            normalized = (
                word_match[1]
                .lower()
                .encode()
                .decode("latin-1")
                .translate(_UNPRINTABLE_TO_CODE_POINT)
            )
            return [token.id for token in self._model.tokenize(normalized)]
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        encoded_batches = [self._word_ids[:0]]
        for start in range(0, len(texts), _TEXTS_PER_BATCH):
            batch = texts[start : start + _TEXTS_PER_BATCH].to_pylist()
            encoded_batches.append(
                pa.array([self._ids(text) for text in batch], self._word_ids.type)
            )
        return pa.concat_arrays(encoded_batches)

    def _cut(self, texts: pa.Array) -> pa.Array:
        """Split each text into words and trailing punctuation, keeping any leading whitespace with each piece.

        To reduce the number of distinct words, whitespace is normalized to spaces and an initial capital
        followed by a letter is lowercased, as the tokenizer would do anyway.
        """
        data, byte_bounds = to_space_prefixed_bytes(texts)
        data, split_mask = np.append(data, np.full(3, ord(" "), np.uint8)), np.append(
            is_space(data), True
        )
        spaces = np.flatnonzero(split_mask)
        is_letter = (data | 0x20) - ord("a") < 26
        data[spaces] = ord(" ")
        data[spaces[is_letter[spaces + 1] & is_letter[spaces + 2]] + 1] |= 0x20
        split_candidates = (
            np.flatnonzero(is_letter[:-3] & ~is_letter[1:-2] & ~split_mask[1:]) + 1
        )
        split_mask[split_candidates] = self._ends_word[data[split_candidates]]
        offsets = np.flatnonzero(split_mask).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(offsets, byte_bounds).astype(np.int32), words
        )

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, encoding and caching any misses. `words` must be distinct."""
        input_indices = pc.index_in(self._words, value_set=words)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = np.flatnonzero(
            input_indices.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        self._word_ids = pa.concat_arrays(
            [self._word_ids, self._encode_each(words.take(misses))]
        )
        self._uses = np.pad(self._uses, (0, len(misses)))
        self._uses[cache_indices] += 1
        return cache_indices

    def _forget_rare_words(self) -> None:
        sizes = pc.binary_length(self._words).to_numpy()
        if len(sizes) > REMEMBERED_WORDS or sizes.sum() > MAX_CACHE_BYTES:
            keep_indices = np.argsort(-self._uses, kind="stable")[
                : REMEMBERED_WORDS // 2
            ]
            keep_indices = keep_indices[
                np.cumsum(sizes[keep_indices]) <= MAX_CACHE_BYTES // 2
            ]
            self._words, self._word_ids = self._words.take(
                keep_indices
            ), self._word_ids.take(keep_indices)
            self._uses = self._uses[keep_indices] // 2


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str
) -> Callable[[], Encoder]:
    """Return a function that tasks call to get their worker process's cached encoder.

    The file's size depends only on the vocabulary. It is read on the driver and broadcast, so executors need no local copy.
    """
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )

    def get_encoder() -> Encoder:
        worker_state = broadcast_state.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = Encoder(worker_state["definition"])
        return worker_state["encoder"]

    return get_encoder


def token_count(spark: SparkSession, text: Column | str, tokenizer_file: str) -> Column:
    """Return the number of tokens in the full text, or 0 if it is null."""
    get_encoder = broadcast_encoder(spark, tokenizer_file)

    @arrow_udf("bigint")
    def count_tokens(texts: pa.Array) -> pa.Array:
        return map_chunks(
            lambda chunk: pa.array(np.diff(get_encoder().encode(chunk)[1])),
            texts,
            chunk_bytes=BATCH_BYTES,
        )

    return count_tokens(text)
