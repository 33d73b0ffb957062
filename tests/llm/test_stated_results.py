"""Tests that compare queries with their reference SQL on stored and adversarial data."""

import math
import random
import zlib

import duckdb
import pyarrow.parquet as pq
import pytest

from crawlframe.llm import queries
from tests.llm.support import documents, generate_adversarial_texts
from tests.support import to_multiset, make_df, records


@pytest.fixture(scope="module")
def knotty_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("knotty")
    rng = random.Random(1)
    pq.write_table(
        documents(spark, generate_adversarial_texts(1)).toArrow(),
        folder / "documents.parquet",
    )
    vectors = [[rng.randint(-3, 3) / 7 for _ in range(3)] for _ in range(30)]
    vectors += [
        None,
        [],
        [0.0] * 3,
        [1.0],
        [1.0, None, 1.0],
        [math.nan] * 3,
        [math.inf] * 3,
    ]
    labels = [None, -1, 0, 1, 9, 2**31 - 1]
    tables = {
        "labels": [
            {"doc_id": n, "quality": n % 2, "toxic": n % 5 // 4}
            for n in range(0, 600, 3)
        ],
        "embeddings": [
            {
                "vec_id": 20 * n,
                "embedding": rng.choice(vectors),
                "label": rng.choice(labels),
            }
            for n in range(-20, 200)
        ],
    }
    for name, rows in tables.items():
        table = make_df(spark, queries.SCHEMAS[name], rows).toArrow()
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("folder", ["data_dir", "knotty_dir"])
@pytest.mark.parametrize(
    ("query", "name"),
    [
        (queries.quality_verdicts, "quality_verdicts"),
        (queries.shingle_groups, "shingle_groups"),
        (queries.ngram_scores, "unigram_scores"),
        (queries.filter_interactions, "filter_interactions"),
        (queries.training_triplets, "training_triplets"),
        (queries.top_neighbours, "top_neighbours"),
    ],
)
def test_query_matches_reference_sql(spark, request, folder, query, name):
    folder = request.getfixturevalue(folder)
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), [str], int
        )
        for table in ("documents", "labels", "embeddings"):
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        expected = connection.sql(queries.load_sql(name)).to_arrow_table()
    assert len(expected) > 0
    assert to_multiset(
        records(query(spark, folder).select(expected.column_names))
    ) == to_multiset(expected.to_pylist())
