"""Shared document and configuration fixtures for the corpus tests."""

import pytest

from crawlframe.llm.core import similarity, staging
from crawlframe.llm.core.buckets import BUCKET_BYTES_SETTING, FAN_OUT_SETTING
from crawlframe.operators.core.skew import SLICE_ROWS_CONFIG_KEY
from crawlframe.session import configured
from tests.support import read_distinct_rows


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force large-table plans on small tables: multi-stage shuffles, salted keys, no broadcast."""
    monkeypatch.setattr(staging, "_MAX_BROADCAST_ROWS", -1)
    overrides = {
        BUCKET_BYTES_SETTING: 8_000,
        FAN_OUT_SETTING: 7,
        SLICE_ROWS_CONFIG_KEY: 40,
    }
    with configured(spark, overrides):
        yield


@pytest.fixture
def tiled_rows(monkeypatch):
    """Record the number of rows that each step of a similarity join sends to its tiles."""
    counts = []
    original_in_tiles = similarity.in_tiles

    def in_tiles_spy(*args):
        tiles = original_in_tiles(*args)
        counts.append(tiles.count())
        return tiles

    monkeypatch.setattr(similarity, "in_tiles", in_tiles_spy)
    return counts


@pytest.fixture(scope="session")
def stored_documents(data_dir):
    return {row["doc_id"]: row for row in read_distinct_rows(data_dir, "documents")}


@pytest.fixture(scope="session")
def stored_labels(data_dir):
    return {row["doc_id"]: row for row in read_distinct_rows(data_dir, "labels")}
