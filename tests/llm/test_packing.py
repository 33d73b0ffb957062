"""Exact round-trip tests for tokenization and sequence packing."""

import math
import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from crawlframe.llm import queries, tokenizing
from crawlframe.llm.packing import (
    assemble_sequences,
    minimum_slack_bins,
    pack_pieces,
    pack_with_ids,
)
from crawlframe.llm.tokenizing import Encoder, token_pieces
from crawlframe.settings import ConfigError
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import to_multiset, records

FRAGMENTS = [
    *"    \n\n\t\r\x1c\x85\xa0 ᠎   　aZ9.,'éàß😀",
    "'s",
    "the",
    "<|endoftext|>",
]


def tokenizer_file(name="byte_bpe_50k"):
    return str(Path(os.environ["TOKENIZER_DIR"], f"{name}.json"))


@pytest.fixture(scope="module", params=["byte_bpe_50k", "word_bpe_49k"])
def encoder_and_tokenizer(request):
    path = tokenizer_file(request.param)
    return Encoder(Path(path).read_text("utf-8")), Tokenizer.from_file(path)


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), min_size=1)
)
def test_per_word_encoding_matches_reference_tokenizer(encoder_and_tokenizer, texts):
    encoder, tokenizer = encoder_and_tokenizer
    ids, counts = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == expected


def test_full_word_cache_does_not_change_token_ids(encoder_and_tokenizer, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MAX_REMEMBERED_WORDS", 20)
    encoder, tokenizer = encoder_and_tokenizer
    for seed in range(3):
        text = generate_text(random.Random(seed), 5_000)
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode(pa.array([text]))[0].tolist() == expected


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), max_size=10))
def test_each_bin_minimizes_slack_over_remaining_pieces(lengths):
    remaining = Counter(lengths)
    for contents, n_bins in minimum_slack_bins(Counter(lengths), 20):
        for _ in range(n_bins):
            *others, longest = sorted(remaining.elements())
            sums = (
                longest + sum(subset)
                for n in range(10)
                for subset in combinations(others, n)
            )
            assert contents <= remaining and contents[longest]
            assert sum(contents.elements()) == max(
                total for total in sums if total <= 20
            )
            remaining -= contents
    assert not remaining


def test_plan_for_ten_billion_pieces_is_compact_and_near_optimal():
    rng = random.Random(1)
    counts = {
        n: int(rng.uniform(1, 2) * 1e7 * math.exp(-n / 700)) for n in range(1, 2049)
    }
    plan = list(minimum_slack_bins(counts, 2048))
    assert len(plan) < 3 * 2048
    assert (
        sum(n_bins for _, n_bins in plan)
        < 1.001 * sum(n * c for n, c in counts.items()) / 2048
    )


def test_packed_sequences_round_trip_every_document(spark, as_if_large):
    rng = random.Random(2)
    texts = [*EDGE_CASE_TEXTS, *(" a" * n for n in (62, 63, 64, 127, 128))]
    texts += [generate_text(rng, rng.randint(1, 40)) for _ in range(200)]
    pieces_df = token_pieces(
        with_clashing_columns(documents(spark, texts)), tokenizer_file(), 64, end_id=7
    )
    pieces_by_doc = defaultdict(dict)
    for sequence in records(assemble_sequences(pack_pieces(pieces_df, 64))):
        ids = np.frombuffer(sequence["ids"], "<u4").tolist()
        assert sum(piece["length"] for piece in sequence["pieces"]) == len(ids) <= 64
        for piece in sequence["pieces"]:
            pieces_by_doc[piece["doc_id"]][piece["piece"]] = ids[piece["offset"] :][
                : piece["length"]
            ]
    tokenizer = Tokenizer.from_file(tokenizer_file())
    for doc_id, text in enumerate(texts):
        parts = [
            pieces_by_doc[doc_id][piece] for piece in range(len(pieces_by_doc[doc_id]))
        ]
        assert sum(parts, []) == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            7,
        ]
        assert all(len(part) == 64 for part in parts[1:])


def test_duplicate_rows_get_distinct_deterministic_positions(spark):
    pieces_df = spark.range(60).selectExpr(
        "nullif(id % 3, 0) AS row", "id % 2 + 4 AS length", "'old' AS offset"
    )
    packed_rows = records(pack_pieces(pieces_df, 9))
    assert {(row["sequence_id"], row["offset"]) for row in packed_rows} == {
        (n, offset) for n in range(30) for offset in (0, 5)
    }
    assert to_multiset(packed_rows) == to_multiset(
        records(pack_pieces(pieces_df.repartition(5), 9))
    )


def test_preserves_tokens_for_duplicate_and_null_doc_ids(spark):
    texts = ["a b c", "a b c", "d e f", "a b c", None]
    ids = [1, 1, 1, None, None]
    pieces_df = token_pieces(documents(spark, texts, doc_id=ids), tokenizer_file(), 8)
    packed_df = pack_with_ids(pieces_df, 8)
    assert to_multiset(records(packed_df.select(pieces_df.columns))) == to_multiset(
        records(pieces_df)
    )
    positions = records(packed_df.select("sequence_id", "offset", "length"))
    assert to_multiset(positions) == to_multiset(
        [(0, 0, 4), (0, 4, 4), (1, 0, 4), (1, 4, 4), (2, 0, 1)]
    )


@pytest.mark.parametrize("length", ["0", "10", "int(NULL)"])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ConfigError):
        pack_pieces(spark.sql(f"SELECT {length} AS length"), 9)


def test_empty_input_returns_no_pieces(spark):
    assert records(pack_pieces(queries.training_pieces(documents(spark, [])))) == []


def test_sequence_packing_on_stored_documents(spark, data_dir, stored_documents):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    expected = []
    for doc_id, row in stored_documents.items():
        ids = np.array(
            [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 0], "<u4"
        )
        bounds = [0, *reversed(range(len(ids), 0, -2048))]
        for piece, (start, end) in enumerate(zip(bounds, bounds[1:])):
            expected.append(
                (doc_id, piece, start, end - start, zlib.crc32(ids[start:end]))
            )
    rows = records(queries.sequence_packing(spark, data_dir))
    sequence_lengths = Counter()
    assert to_multiset(tuple(row.values())[:5] for row in rows) == to_multiset(expected)
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert max(sequence_lengths.values()) <= 2048
    assert len(sequence_lengths) <= 1.01 * math.ceil(sequence_lengths.total() / 2048)
