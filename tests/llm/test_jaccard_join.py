"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from fractions import Fraction

import pytest

from crawlframe.llm import jaccard_join
from crawlframe.llm.core.texts import WORD_PATTERN
from crawlframe.llm.jaccard_join import drop_near_duplicates, jaccard_groups
from crawlframe.settings import ConfigError
from tests.llm.support import (
    documents,
    generate_adversarial_texts,
    brute_force_components,
    generate_text,
    with_clashing_columns,
)
from tests.support import index_by_key, records


def brute_force_groups(texts, threshold, shingle_length):
    shingles, threshold = [], Fraction(str(threshold))
    for text in texts:
        words = re.findall(WORD_PATTERN.encode(), (text or "").encode().lower())
        starts = range(max(len(words) - shingle_length + 1, 1) if words else 0)
        shingles.append({tuple(words[i : i + shingle_length]) for i in starts})

    def is_link(left, right):
        overlap = len(shingles[left] & shingles[right])
        return overlap and overlap >= threshold * (
            len(shingles[left]) + len(shingles[right]) - overlap
        )

    groups = brute_force_components(range(len(texts)), is_link)
    return {doc_id: (len(shingles[doc_id]), *group) for doc_id, group in groups.items()}


def collect_groups(docs, *args, **kwargs):
    rows_by_id = index_by_key(jaccard_groups(docs, *args, **kwargs), "doc_id")
    return {doc_id: tuple(row.values())[1:] for doc_id, row in rows_by_id.items()}


@pytest.mark.parametrize(("threshold", "length"), [(0.9, 3), (0.5, 1), (1.0, 2)])
def test_every_link_is_found_and_counted_once(spark, threshold, length):
    texts = generate_adversarial_texts(length)
    assert collect_groups(
        documents(spark, texts), threshold, length
    ) == brute_force_groups(texts, threshold, length)


def test_splitting_hot_posting_lists_and_large_groups_does_not_change_results(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "_CROWDED_LENGTH", 10)
    texts = generate_adversarial_texts(5)
    assert collect_groups(
        documents(spark, texts), tile_words=4_000
    ) == brute_force_groups(texts, 0.8, 5)


def test_saturated_probe_bitset_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_MAX_PROBED_BITS", 64)
    texts = generate_adversarial_texts(3)
    assert collect_groups(documents(spark, texts), 0.9, 3) == brute_force_groups(
        texts, 0.9, 3
    )


def test_links_pairs_exactly_at_threshold_for_every_size(spark):
    texts = []
    for size in range(10, 600, 10):
        words = [f"w{size}-{n}" for n in range(size)]
        texts += [" ".join(words[:end]) for end in (size, size * 9 // 10)]
        texts.append(" ".join(words[size // 10 + 1 :]))
    assert collect_groups(documents(spark, texts), 0.9, 1) == brute_force_groups(
        texts, 0.9, 1
    )


def test_shared_boilerplate_generates_few_candidates(spark, monkeypatch):
    rng, candidate_counts = random.Random(1), []
    boilerplate = generate_text(rng, 80)
    texts = [f"{boilerplate} {generate_text(rng, 40)}" for _ in range(600)]
    find_links = jaccard_join.find_links

    def find_links_spy(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return find_links(candidates_df, *args)

    monkeypatch.setattr(jaccard_join, "find_links", find_links_spy)
    assert (
        jaccard_groups(documents(spark, texts), 0.9, 3).filter("n_links > 0").isEmpty()
    )
    assert candidate_counts[0] < 60


def test_tiled_row_count_is_linear_in_dense_group_size(spark, tiled_rows):
    page = generate_text(random.Random(2), 200)
    actual = collect_groups(
        documents(spark, [f"{page} {n}" for n in range(600)]), tile_words=4_000
    )
    assert {
        (component_id, n_links) for _, component_id, n_links in actual.values()
    } == {(0, 599)}
    assert sum(tiled_rows) < 4 * 600


def mutate_page(rng, page, n_edits):
    words = page.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


def test_cells_resolve_near_duplicates_of_multiple_page_versions(spark, tiled_rows):
    rng = random.Random(3)
    page = generate_text(rng, 200)
    versions = [page, mutate_page(rng, page, 12)]
    texts = [mutate_page(rng, versions[n % 2], 2) for n in range(600)]
    actual = collect_groups(documents(spark, texts), tile_words=6_000)
    assert actual == brute_force_groups(texts, 0.8, 5)
    assert sum(tiled_rows) < 4 * 600


def test_link_counts_are_exact_for_partially_linked_group(spark):
    rng = random.Random(4)
    page = generate_text(rng, 200)
    versions = [mutate_page(rng, page, n_edits) for n_edits in (0, 2, 5, 9)]
    texts = [
        mutate_page(rng, rng.choice(versions), rng.randrange(5)) for _ in range(500)
    ]
    assert collect_groups(
        documents(spark, texts), tile_words=6_000
    ) == brute_force_groups(texts, 0.8, 5)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    texts = ["a b c", "A b  C", "a b c", "x", "y", "z", None, None]
    docs = with_clashing_columns(
        documents(spark, texts, doc_id=[2, 3, 2, 4, 4, None, 6, -7])
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert index_by_key(deduplicated_df, "doc_id", "text") == {
        2: "a b c",
        4: "x",
        6: None,
        -7: None,
    }


def test_empty_input_returns_no_groups(spark):
    assert records(jaccard_groups(documents(spark, []))) == []


def test_invalid_threshold_raises_config_error(spark):
    with pytest.raises(ConfigError):
        jaccard_groups(documents(spark, []), threshold=0)
