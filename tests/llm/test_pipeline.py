"""Tests for each stage of the corpus pipeline."""

import os
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from crawlframe.llm.core.staging import stage
from crawlframe.sources.scratch import scratch_scope
from crawlframe.sources.tables import Table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    mutate_text,
    generate_text,
    with_clashing_columns,
)
from tests.support import to_multiset, index_by_key, records


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    passage, texts = generate_text(rng, 60), [
        generate_text(rng, 200) for _ in range(60)
    ]
    texts += [
        None,
        "123",
        generate_text(rng, 90, ("wy", "fq", "zz")),
        texts[0],
        mutate_text(rng, texts[1], 1),
    ]
    content = generate_text(rng, 100)
    texts += [f"{generate_text(rng, 100)}:{passage}", f"{content};{passage}", passage]
    sources = ["b" if n % 4 == 0 else "a" for n in range(len(texts))]
    docs = documents(spark, texts, lang=["xx"] * 60 + [None] * 8, source=sources)
    pq.write_table(docs.toArrow(), tmp_path / "documents.parquet")

    results = []
    for _, stage_fn in corpus_pipeline.STAGES:
        results.append(docs := stage(stage_fn(spark, docs, str(tmp_path))))
    assert all(result.columns == corpus_pipeline.COLUMNS for result in results[:-1])
    language_filtered, deduplicated, trimmed = (
        index_by_key(result, "doc_id") for result in results[:3]
    )
    assert set(range(68)) - language_filtered.keys() == {60, 61, 62}
    assert language_filtered.keys() - deduplicated.keys() == {63, 64}
    unchanged = {n: texts[n] for n in (*range(60), 65)}
    assert {doc_id: row["text"] for doc_id, row in trimmed.items()} == unchanged | {
        66: f"{content};"
    }
    assert trimmed[66]["n_chars"] == len(content) + 1

    mixed_rows = records(results[3])
    word_counts = Counter()
    for row in mixed_rows:
        word_counts[row["source"]] += len(row["text"].split())
    assert 1.8 < word_counts["b"] / word_counts["a"] < 2.2
    packed_rows = records(results[4])
    assert Counter(row["doc_id"] for row in packed_rows) == Counter(
        row["doc_id"] for row in mixed_rows
    )
    with scratch_scope():
        pipeline_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
        assert to_multiset(records(pipeline_df)) == to_multiset(packed_rows)

    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    decoded = []
    for sequence in records(Table(spark, f"{tmp_path}/out/sequences").read()):
        ids = np.frombuffer(sequence["ids"], "<u4").tolist()
        for piece in sequence["pieces"]:
            *content, end_id = ids[piece["offset"] : piece["offset"] + piece["length"]]
            decoded.append((piece["doc_id"], tokenizer.decode(content), end_id))
    assert to_multiset(decoded) == to_multiset(
        (row["doc_id"], row["text"], 0) for row in mixed_rows
    )
    assert to_multiset(
        records(Table(spark, f"{tmp_path}/out/mixed_documents").read())
    ) == to_multiset(mixed_rows)


def test_language_filter_keeps_all_rows_without_language_labels(spark):
    docs = documents(spark, ["some words", None, "123"])
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, with_clashing_columns(docs), ""
    )
    assert to_multiset(records(filtered_df)) == to_multiset(records(docs))


def test_every_stage_handles_edge_cases_and_empty_input(spark):
    texts = EDGE_CASE_TEXTS * 2
    ids = [None, *range(1, len(EDGE_CASE_TEXTS))] * 2
    edge_case_df = with_clashing_columns(
        documents(spark, texts, doc_id=ids, lang=["xx", None] * len(EDGE_CASE_TEXTS))
    )
    id_counts_by_stage = []
    for name, stage_fn in corpus_pipeline.STAGES:
        rows = records(stage_fn(spark, edge_case_df, ""))
        id_counts_by_stage.append(
            Counter(row["doc_id"] for row in rows if not row.get("piece"))
        )
        assert records(stage_fn(spark, documents(spark, []), "")) == [], name
    language_filtered, deduplicated, trimmed, mixed, packed = id_counts_by_stage
    assert (
        language_filtered
        and not language_filtered.keys() & {None, 1, 2, 7}
        and set(language_filtered.values()) == {2}
    )
    assert deduplicated == Counter(range(1, len(EDGE_CASE_TEXTS))) - Counter(
        [EDGE_CASE_TEXTS.index("ONE")]
    )
    assert trimmed == packed == Counter(ids)
    assert all(mixed[doc_id] == 2 for doc_id in range(3, len(EDGE_CASE_TEXTS)))
