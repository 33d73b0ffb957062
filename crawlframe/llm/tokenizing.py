"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from crawlframe.llm.core.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    segment_sums,
    ranges,
)
from crawlframe.llm.core.sharing import share
from crawlframe.llm.core.texts import (
    to_binary_array,
    flatten_bytes,
    readable,
    slice_batches,
)
from crawlframe.settings import ConfigError

_SLICE_BYTES = 4 << 20
_MAX_REMEMBERED_WORDS = 400_000
_WORDS_PER_CALL = 2_000


def token_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize (doc_id, text) rows, append `end_id`, and split into pieces of up to `capacity` ids.

    Returns one row per piece: doc_id, `piece` (zero-based), `start` (token offset in the document),
    `length`, and `ids` as little-endian uint32 values. Only a document's first piece can be short.
    `tokenizer_file` uses the JSON format of the tokenizers library and is only read on the driver.

    Null or empty text produces only `end_id`. Each row is a separate document, regardless of its
    doc_id. Other columns are ignored. Empty input produces empty output.
    """
    if capacity < 1:
        raise ConfigError("the capacity must be at least 1")
    # Workers reuse broadcasts across tasks, which also preserves the encoder's word cache.
    tokenizer_json = Path(tokenizer_file).read_text("utf-8")
    broadcast_encoder = share(docs.sparkSession, Encoder(tokenizer_json))

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Spark already runs one task per core, so tokenizer threads would oversubscribe the CPU.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        for batch in slice_batches(batches, _SLICE_BYTES):
            ids, token_counts = broadcast_encoder.value.encode(batch["text"])
            ids = np.insert(ids, lengths_to_offsets(token_counts)[1:], end_id)
            piece_counts = token_counts // capacity + 1
            row_indices = lengths_to_segment_ids(piece_counts)
            piece_indices = ranges(0, piece_counts)
            ends = token_counts[row_indices] % capacity + 1 + piece_indices * capacity
            lengths = np.minimum(ends, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": to_binary_array(ids, lengths),
                }
            )

    texts = docs.select(col("doc_id").cast("long"), readable("text").alias("text"))
    return texts.mapInArrow(
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


class Encoder:
    """Tokenizer wrapper that caches token ids per word when this cannot change the output.

    Caching is safe for plain byte-level BPE, whose pre-tokenizer never joins a space to preceding
    non-whitespace, or a full stop or comma to a letter. Other tokenizers fall back to encoding the
    full texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_word = _splits_at_spaces(json.loads(tokenizer_json))
        self.known_words = self.known_ids = pa.array([], pa.binary())
        # A byte-level vocabulary represents each byte as one character.
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of non-null texts and the token count per text."""
        if not self.by_word:
            return self._encode_each(texts.to_pylist())
        data, sizes = flatten_bytes(texts)
        is_word_start = _safe_split_mask(data)
        is_word_start[lengths_to_offsets(sizes)[:-1][sizes > 0]] = True
        starts = np.flatnonzero(is_word_start)
        words = to_binary_array(
            data, np.diff(starts, append=len(data))
        ).dictionary_encode()
        ids, id_bytes = flatten_bytes(
            self._ids_of(words.dictionary).take(words.indices)
        )
        words_per_text = np.diff(np.searchsorted(starts, lengths_to_offsets(sizes)))
        return ids.view("<u4"), segment_sums(id_bytes // 4, words_per_text)

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return each distinct word's token ids as bytes, encoding only the cache misses."""
        # Keep the oldest cache entries, since frequent words tend to be seen first.
        cached_words = self.known_words[:_MAX_REMEMBERED_WORDS]
        cache_indices = pc.index_in(words, cached_words).fill_null(-1).to_numpy().copy()
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(cached_words) + np.arange(len(new_words))
        chunks = (
            new_words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(new_words), _WORDS_PER_CALL)
        )
        encoded = map(self._encode_words, chunks)
        self.known_ids = pa.concat_arrays(
            [self.known_ids[: len(cached_words)], *encoded]
        )
        self.known_words = pa.concat_arrays([cached_words, new_words])
        return self.known_ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as bytes, concatenating words to halve tokenizer overhead.

        Words are joined only at safe split points, and ids are mapped back to words by byte offset.
        """
        data, sizes = flatten_bytes(words)
        starts = lengths_to_offsets(sizes)[:-1]
        run_starts = starts[~_safe_split_mask(data)[starts]]
        texts = to_binary_array(data, np.diff(run_starts, append=len(data))).cast(
            pa.string()
        )
        ids = self._encode_each(texts.to_pylist())[0]
        token_offsets = np.searchsorted(
            lengths_to_offsets(self.token_bytes[ids]), lengths_to_offsets(sizes)
        )
        return to_binary_array(ids, np.diff(token_offsets))

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            encoding.ids
            for encoding in self.tokenizer.encode_batch_fast(texts, False, False)
        ]
        return np.fromiter(chain.from_iterable(ids), "<u4"), np.array(
            [*map(len, ids)], np.int64
        )


def _splits_at_spaces(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config["normalizer"]
        and config["model"].get("type") == "BPE"
        and not config["model"].get("dropout")
        and not config["model"].get("continuing_subword_prefix")
        and not config["model"].get("end_of_word_suffix")
        and set(ByteLevel.alphabet()) <= set(config["model"]["vocab"])
        and all(map(_is_plain_token, config["added_tokens"]))
    )


def _is_plain_token(added_token: dict) -> bool:
    has_boundary_options = any(
        added_token[option] for option in ("lstrip", "rstrip", "single_word")
    )
    return not has_boundary_options and bool(
        re.fullmatch(r"[\w<|>/\[\]]+", added_token["content"], re.ASCII)
    )


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Flag safe split points: spaces known not to follow whitespace, and '.' or ',' after a-z."""
    is_split = data == ord(" ")
    is_split[:1] = False
    is_split[1:] &= data[:-1] > ord(" ")
    # In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
    after_multibyte = np.flatnonzero(is_split[2:] & (data[1:-1] >= 0x80))
    is_split[after_multibyte + 2] = ~np.isin(
        data[after_multibyte], (0x80, 0x81, 0x9A, 0xA0, 0xC2)
    )
    is_split[1:] |= (data[:-1] - ord("a") < 26) & (
        (data[1:] == ord(".")) | (data[1:] == ord(","))
    )
    return is_split
