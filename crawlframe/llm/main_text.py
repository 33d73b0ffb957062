"""Extract the main text of web pages using a suffix array per host.

A site's template is detected as text repeated across its pages. The token streams of a host's pages
are concatenated and their suffixes sorted. Adjacent suffixes that share a long prefix on enough
distinct pages mark boilerplate. Blocks covered by boilerplate are removed, leaving the unique text.

A host too large for one task is split into shards, each with its own suffix array. A page
duplicated across shards is counted only in the first. A substring that is frequent across the host
is also frequent in enough shards to become a candidate, so recounting the candidates in all shards
gives no false negatives (based on Savasere et al., 1995). A notice that appears on a small fraction
of a large host is not frequent in any shard, so substrings outside articles are also counted with
a shuffle.

Repetition cannot detect reader comments or ads that change on every page, so a final pass uses the
markup to keep only the unique blocks inside the page's content region.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    isnull,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)

from crawlframe.functions.columns import fill_null
from crawlframe.functions.urls import host_of
from crawlframe.llm.core.arrays import (
    GOLDEN_GAMMA,
    HashCountTable,
    lengths_to_offsets,
    column,
    to_list_array,
    flatten_list_array,
    mix,
    lengths_to_segment_ids,
    segment_sums,
    ranges,
    count_unique,
)
from crawlframe.llm.core.staging import join_lookup_table, stage
from crawlframe.llm.core.suffixes import suffix_array
from crawlframe.llm.core.texts import readable, slice_batches, split_words
from crawlframe.llm.page_blocks import (
    ARTICLE,
    BODY,
    FURNITURE,
    ITEM,
    MAIN,
    TITLE,
    extract_visible_blocks,
)
from crawlframe.settings import ConfigError

_MIN_SHARD_PAGES = 100
_CONTENT_ZONES = (BODY, MAIN, ARTICLE)
# Sentinel substring hash under which a host's total page count is stored.
_ANY_PAGE = 0
# A shard reports a substring once it reaches this fraction of the host-level frequency threshold.
_REPORT_THRESHOLD_RATIO = 0.75

_BLOCKS_SCHEMA = """page_id long, url string, host long, shards long, shard long, lines string,
    zone array<tinyint>, kind array<tinyint>, box array<array<int>>"""
_BYTES = pa.list_(pa.int8())
_RANGES = pa.list_(pa.list_(pa.int32()))
_REPEATS_SCHEMA = "host long, shards long, shard long, substring long, pages long"
_RESULT_SCHEMA = """page_id long, url string, text string, n_blocks long, n_repeated_blocks long,
    n_furniture_blocks long"""


@dataclass(frozen=True)
class BoilerplateConfig:
    """Thresholds for detecting a host's boilerplate.

    A repeated substring is `min_tokens` tokens long, where tokens are words and block start and end
    markers. It must occur on at least `min_pages` distinct pages and `min_share` of the host's
    pages. Articles quote and copy each other, so article elements use the stricter `*_in_article`
    thresholds, and main elements also use `min_pages_in_article`. Outside articles, `enough_pages`
    is sufficient regardless of host size, unless such repeats make up most of a page's text. A
    block is removed only when repeats cover `min_coverage` of it, so a common phrase is never cut
    out of a paragraph.
    """

    min_tokens: int = 8
    min_pages: int = 2
    min_share: float = 0.02
    min_pages_in_article: int = 5
    min_share_in_article: float = 0.8
    min_coverage: float = 0.7
    enough_pages: int = 10

    def __post_init__(self) -> None:
        min_page_threshold = min(
            self.min_pages, self.min_pages_in_article, self.enough_pages
        )
        if self.min_tokens < 1 or min_page_threshold < 2:
            raise ConfigError("a repeat needs at least one token and two pages")


def extract_main_text(
    pages: DataFrame,
    boilerplate: BoilerplateConfig = BoilerplateConfig(),
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Extract the main `text` of each (page_id, url, html) row as space-joined content blocks.

    Also returns the number of blocks in total, removed as repeats, and then removed based on markup.
    Each suffix array covers about `shard_bytes` of HTML or 100 pages, whichever is larger.

    Null HTML gives empty text. Pages without a host are processed in isolation. Pages with the same
    visible text are counted once per host, so duplicates are not mistaken for boilerplate. Every
    row produces a result regardless of page_id. Other columns are ignored, and empty input gives
    empty output.
    """
    row_hash = xxhash64("page_id", "url", octet_length("html"))
    keyed_pages = pages.select(
        col("page_id").cast("long"),
        "url",
        col("html").alias("text"),
        row_hash.alias("draw"),
        when(host_of("url") != "", xxhash64(host_of("url")))
        .otherwise(row_hash)
        .alias("host"),
    )
    shards_by_size = ceil(F.sum(fill_null(octet_length("text"), 0) + 100) / shard_bytes)
    num_shards = least(shards_by_size, floor(count("*") / _MIN_SHARD_PAGES))
    large_hosts = stage(
        keyed_pages.groupBy("host").agg(num_shards.alias("shards")).filter("shards > 1")
    )
    sharded = join_lookup_table(keyed_pages, large_hosts, ["host"], "draw").select(
        "page_id",
        "url",
        "host",
        fill_null("shards", 1).alias("shards"),
        pmod("draw", fill_null("shards", 1)).alias("shard"),
        readable("text").alias("text"),
    )
    # All steps reuse the same shuffle, so each page is parsed and shuffled only once.
    parsed = sharded.mapInArrow(_read_blocks, _BLOCKS_SCHEMA).withColumn(
        "digest", xxhash64("lines")
    )
    blocks_by_shard = parsed.groupBy("host", "shard")
    shard_metadata = _build_shard_metadata(
        blocks_by_shard.applyInArrow(
            _list_distinct_pages, "host long, shard long, digest long"
        )
    )

    def apply_per_shard(
        func: Callable[..., pa.Table], given: DataFrame, schema: str
    ) -> DataFrame:
        cogrouped = blocks_by_shard.cogroup(given.groupBy("host", "shard"))
        return cogrouped.applyInArrow(
            lambda shard, side_input: func(shard, side_input, boilerplate), schema
        )

    def replicate_to_shards(df: DataFrame) -> DataFrame:
        return df.withColumn("shard", explode(sequence(lit(0), col("shards") - 1)))

    group_keys = ["host", "shards", "substring"]
    total_pages = F.sum("pages").alias("pages")
    reported = apply_per_shard(
        _find_frequent_substrings, shard_metadata, f"{_REPEATS_SCHEMA}, needed double"
    ).groupBy(group_keys)
    # Replicate only substrings that are frequent across the host, which bounds the fan-out.
    candidates = reported.agg(total_pages, F.max("needed").alias("needed")).filter(
        "pages >= needed"
    )
    count_inputs = replicate_to_shards(candidates.select(group_keys)).unionByName(
        shard_metadata, True
    )
    totals = (
        apply_per_shard(_count_pages, count_inputs, _REPEATS_SCHEMA)
        .groupBy(group_keys)
        .agg(total_pages)
    )
    notices = (
        apply_per_shard(_count_outside_articles, shard_metadata, _REPEATS_SCHEMA)
        .withColumn(
            "pages", F.sum("pages").over(Window.partitionBy("host", "substring"))
        )
        .filter(col("pages") >= boilerplate.enough_pages)
        .withColumn("is_notice", lit(True))
    )
    repeats = (
        replicate_to_shards(totals)
        .withColumn("is_notice", lit(False))
        .unionByName(notices)
    )
    return apply_per_shard(_extract_shard_text, repeats, _RESULT_SCHEMA)


def _list_distinct_pages(shard: pa.Table) -> pa.Table:
    """Return the digests of a shard's distinct non-empty pages, for multi-shard hosts only."""
    eligible_pages = shard.filter((pc.field("shards") > 1) & (pc.field("lines") != ""))
    return eligible_pages.group_by(
        ["host", "shard", "digest"], use_threads=False
    ).aggregate([])


def _build_shard_metadata(pages: DataFrame) -> DataFrame:
    """Return each shard's digests counted in another shard (`elsewhere`) and its `host_pages`."""
    is_duplicate = col("shard") > F.min("shard").over(
        Window.partitionBy("host", "digest")
    )
    return (
        pages.withColumn("copy", when(is_duplicate, col("digest")))
        .groupBy("host", "shard")
        .agg(
            collect_list("copy").alias("elsewhere"),
            count_if(isnull("copy")).alias("own"),
        )
        .withColumn("host_pages", F.sum("own").over(Window.partitionBy("host")))
        .drop("own")
    )


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each page's HTML with a text line and metadata per block, before the shuffle."""
    for batch in slice_batches(batches):
        pages = [extract_visible_blocks(html) for html in batch["text"].to_pylist()]
        lines = pa.array(
            ["\n".join(block.text for block in blocks) for blocks in pages]
        )
        block_metadata = {
            "zone": pa.array(
                [[block.zone for block in blocks] for blocks in pages], _BYTES
            ),
            "kind": pa.array(
                [[block.kind for block in blocks] for blocks in pages], _BYTES
            ),
            "box": pa.array(
                [[block.box for block in blocks] for blocks in pages], _RANGES
            ),
        }
        passthrough = batch.drop_columns("text")
        yield pa.record_batch(
            dict(
                zip(passthrough.column_names, passthrough.columns),
                lines=lines,
                **block_metadata,
            )
        )


class _TokenStream:
    """The concatenated tokens of a shard's pages, and their substrings of a fixed `length`.

    Per block, `page` is the page index and `sizes` is the token count. Per token, `version` is the
    ID of its deduplicated page, and `is_whole` is true if the substring starting there stays within
    the page. If shard metadata (`notes`) is provided, `is_whole` is false on pages that are counted
    in another shard.
    """

    def __init__(
        self, shard: pa.Table, length: int, notes: pa.Table | None = None
    ) -> None:
        lines = shard["lines"].combine_chunks()
        self.zones, self.block_counts = flatten_list_array(shard["zone"])
        self.blocks = pc.split_pattern(
            lines.filter(self.block_counts > 0), "\n"
        ).flatten()
        self.length, self.page = length, lengths_to_segment_ids(self.block_counts)
        self.words = split_words(self.blocks)
        self.sizes = self.words.counts + 2

        duplicate_digests = (
            [] if notes is None else pc.list_flatten(notes["elsewhere"]).to_numpy()
        )
        is_counted = ~np.isin(column(shard, "digest"), duplicate_digests)
        content_ids = lines.dictionary_encode().indices.to_numpy().astype(np.int64)
        page_lengths = segment_sums(self.sizes, self.block_counts)
        self.different_pages = len(
            count_unique(content_ids[is_counted & (page_lengths > 0)])[0]
        )
        self.version = np.repeat(content_ids, page_lengths)
        self.is_whole = (ranges(length - page_lengths, page_lengths) <= 0) & np.repeat(
            is_counted, page_lengths
        )

    def tokens(self, words: np.ndarray) -> np.ndarray:
        """Build the token array from per-word values, with 1 marking each block's start and end."""
        tokens = np.ones(len(self.version), words.dtype)
        tokens[
            ranges(lengths_to_offsets(self.sizes)[:-1] + 1, self.words.counts)
        ] += words
        return tokens

    def page_tokens(self, block_mask: np.ndarray) -> np.ndarray:
        """Return, for each block, the token count of the selected blocks on its page."""
        return segment_sums(self.sizes * block_mask, self.block_counts)[self.page]

    def names(self) -> np.ndarray:
        """Return a 64-bit hash of each substring, which identifies it across shards."""
        tokens = np.pad(self.tokens(self.words.hashes()), (0, self.length))
        hashes = np.zeros(len(self.version), np.uint64)
        for offset in range(self.length):
            hashes *= GOLDEN_GAMMA
            hashes += tokens[offset : offset + len(hashes)]
        return mix(hashes)

    def spread(self, repeats: pa.Table) -> np.ndarray:
        """Return, for each token, the highest page count of any substring that covers it."""
        count_table = HashCountTable(
            column(repeats, "substring"), column(repeats, "pages")
        )
        page_counts = count_table[self.names()] * self.is_whole
        starts = np.flatnonzero(page_counts)
        max_counts = np.ones(len(page_counts), np.int64)
        for offset in range(self.length):
            max_counts[starts + offset] = np.maximum(
                max_counts[starts + offset], page_counts[starts]
            )
        return max_counts

    def count_pages(
        self, starts: np.ndarray, substring: np.ndarray, num_substrings: int
    ) -> np.ndarray:
        """Count the distinct pages on which each substring ID occurs."""
        unique_pairs = count_unique(
            (substring << 32 | self.version[starts])[self.is_whole[starts]]
        )[0]
        return np.bincount(unique_pairs >> 32, minlength=num_substrings)


def _with_shard_keys(shard: pa.Table, **columns: np.ndarray) -> pa.Table:
    first_row_indices = np.zeros(len(columns["substring"]), int)
    return pa.table(
        {key: shard[key].take(first_row_indices) for key in ("host", "shards", "shard")}
        | columns
    )


def _find_frequent_substrings(
    shard: pa.Table, notes: pa.Table, rule: BoilerplateConfig
) -> pa.Table:
    """Return a shard's frequent substrings and the threshold their summed `pages` must reach.

    The threshold allows for the bounded number of pages in shards that do not report a substring.
    """
    stream = _TokenStream(shard, rule.min_tokens, notes)
    is_single_shard = shard["shards"][0].as_py() == 1
    suffixes, is_group_start = suffix_array(
        stream.tokens(stream.words.numbers()), rule.min_tokens
    )
    page_counts = stream.count_pages(
        suffixes, np.cumsum(is_group_start) - 1, is_group_start.sum()
    )
    min_share = min(rule.min_share, rule.min_share_in_article)
    host_pages = column(notes, "host_pages").max(initial=stream.different_pages)
    host_threshold = max(2, min_share * host_pages) - (
        0 if is_single_shard else _REPORT_THRESHOLD_RATIO * min_share * host_pages
    )
    shard_threshold = (
        host_threshold
        if is_single_shard
        else _REPORT_THRESHOLD_RATIO * min_share * stream.different_pages
    )
    is_frequent = page_counts >= max(shard_threshold, 1)
    hashes = stream.names()[suffixes[is_group_start][is_frequent]].view(np.int64)
    host_threshold = np.full(len(hashes), float(host_threshold))
    return _with_shard_keys(
        shard, substring=hashes, pages=page_counts[is_frequent], needed=host_threshold
    )


def _count_pages(shard: pa.Table, given: pa.Table, rule: BoilerplateConfig) -> pa.Table:
    """Count a shard's distinct pages, both per candidate substring and in total."""
    stream = _TokenStream(shard, rule.min_tokens, given)
    hashes = given["substring"].drop_null().to_numpy()
    candidate_ids = HashCountTable(hashes, np.arange(1, len(hashes) + 1))[
        stream.names()
    ]
    starts = np.flatnonzero(candidate_ids)
    page_counts = stream.count_pages(starts, candidate_ids[starts], len(hashes) + 1)
    page_counts[0], hashes = stream.different_pages, np.insert(hashes, 0, _ANY_PAGE)
    return _with_shard_keys(
        shard, substring=hashes[page_counts > 0], pages=page_counts[page_counts > 0]
    )


def _count_outside_articles(
    shard: pa.Table, notes: pa.Table, rule: BoilerplateConfig
) -> pa.Table:
    """Count a shard's distinct pages on which each substring overlaps text outside an article.

    A substring found only on duplicate pages is emitted with a count of zero, so the shard still
    receives its host-level total.
    """
    stream = _TokenStream(shard, rule.min_tokens, notes)
    outside_cumsum = lengths_to_offsets(
        np.repeat(np.isin(stream.zones, (BODY, MAIN)), stream.sizes)
    )
    starts = np.flatnonzero(
        outside_cumsum[rule.min_tokens :] > outside_cumsum[: -rule.min_tokens]
    )
    hashes, substring_ids = np.unique(
        stream.names()[starts].view(np.int64), return_inverse=True
    )
    page_counts = stream.count_pages(starts, substring_ids, len(hashes))
    should_emit = page_counts >= (
        rule.enough_pages if shard["shards"][0].as_py() == 1 else 0
    )
    return _with_shard_keys(
        shard, substring=hashes[should_emit], pages=page_counts[should_emit]
    )


def _extract_shard_text(
    shard: pa.Table, found: pa.Table, rule: BoilerplateConfig
) -> pa.Table:
    """Extract the main text of a shard's pages, given the host-level page count of each repeat."""
    stream = _TokenStream(shard, rule.min_tokens)
    totals = found.filter(pc.invert(found["is_notice"]))
    notices = found.filter(found["is_notice"])
    is_repeated = _mark_repeated_blocks(stream, totals, notices, rule)
    is_content = _mark_content_blocks(shard, stream, ~is_repeated)
    texts = to_list_array(
        stream.blocks.filter(is_content), segment_sums(is_content, stream.block_counts)
    )
    return pa.table(
        {
            "page_id": shard["page_id"],
            "url": shard["url"],
            "text": pc.binary_join(texts, " "),
            "n_blocks": stream.block_counts.astype(np.int64),
            "n_repeated_blocks": segment_sums(is_repeated, stream.block_counts),
            "n_furniture_blocks": segment_sums(
                ~is_repeated & ~is_content, stream.block_counts
            ),
        }
    )


def _mark_repeated_blocks(
    stream: _TokenStream, totals: pa.Table, notices: pa.Table, rule: BoilerplateConfig
) -> np.ndarray:
    """Return a mask of the blocks covered by the host's boilerplate."""
    hashes = column(totals, "substring")
    page_counts = column(totals, "pages")
    host_pages = page_counts[hashes == _ANY_PAGE].sum()
    block_lengths = stream.sizes
    in_article = stream.zones == ARTICLE
    in_content_zone = stream.zones > FURNITURE

    token_doc_freq = stream.spread(totals)
    thresholds = np.maximum(
        np.where(stream.zones >= MAIN, rule.min_pages_in_article, rule.min_pages),
        np.where(in_article, rule.min_share_in_article, rule.min_share) * host_pages,
    )
    is_covered = token_doc_freq >= np.repeat(thresholds, block_lengths)
    is_repeated = (
        segment_sums(is_covered, block_lengths) >= rule.min_coverage * block_lengths
    )

    # An article that is mostly repeats is a near-duplicate of other pages, not template text.
    is_near_duplicate = 2 * stream.page_tokens(
        in_article & is_repeated
    ) > stream.page_tokens(in_article)
    is_repeated &= ~(in_article & is_near_duplicate)
    # Likewise, if a page would lose all its content, keep its least frequent blocks.
    in_main_or_article = stream.zones >= MAIN
    is_content = np.where(
        stream.page_tokens(in_main_or_article) > 0, in_main_or_article, in_content_zone
    )
    block_doc_freq = np.where(
        is_content,
        segment_sums(token_doc_freq, block_lengths) // block_lengths,
        host_pages + 1,
    )
    min_doc_freq = np.full(len(stream.block_counts), host_pages)
    np.minimum.at(min_doc_freq, stream.page, block_doc_freq)
    retained_tokens = stream.page_tokens(~is_repeated & is_content)
    is_repeated &= (retained_tokens > 0) | (
        2 * block_doc_freq > min_doc_freq[stream.page] + host_pages
    )
    # Keep repeats on under half the pages as republished content if over 3x the retained text.
    is_infrequent_repeat = is_repeated & (2 * block_doc_freq < host_pages)
    is_repeated &= ~is_infrequent_repeat | (
        stream.page_tokens(is_infrequent_repeat) <= 3 * retained_tokens
    )

    # Remove notices unless they are most of the remaining text, which indicates a near-duplicate.
    is_covered |= stream.spread(notices) >= rule.enough_pages
    is_remaining = in_content_zone & ~is_repeated
    is_notice = (
        is_remaining
        & ~in_article
        & (segment_sums(is_covered, block_lengths) >= rule.min_coverage * block_lengths)
    )
    return is_repeated | is_notice & (
        2 * stream.page_tokens(is_notice) <= stream.page_tokens(is_remaining)
    )


def _mark_content_blocks(
    shard: pa.Table, stream: _TokenStream, is_unique: np.ndarray
) -> np.ndarray:
    """Return a mask of the unique blocks inside their page's content region.

    The region is the innermost zone with over 10% of the unique text. An article must also contain
    the title or at least half of the main element's unique text. If no article qualifies and one
    container (`box`) holds most of the text, the region is narrowed. In the body, only that
    container and the title are kept. In a main element, only repeated items after the container,
    such as comments, are dropped.
    """
    kinds = flatten_list_array(shard["kind"])[0]
    content_zone = np.full(len(is_unique), BODY)
    body_tokens, main_tokens, article_tokens = (
        stream.page_tokens(is_unique & (stream.zones >= z)) for z in _CONTENT_ZONES
    )
    has_title = stream.page_tokens((stream.zones == ARTICLE) & (kinds == TITLE)) > 0
    content_zone[10 * main_tokens > body_tokens] = MAIN
    content_zone[
        (10 * article_tokens > body_tokens)
        & (has_title | (2 * article_tokens >= main_tokens))
    ] = ARTICLE
    is_candidate = is_unique & (stream.zones >= content_zone)

    spans = pc.list_flatten(shard["box"], recursive=True).to_numpy().reshape(-1, 2)
    box_starts, box_ends = (
        spans.T + lengths_to_offsets(stream.block_counts)[stream.page]
    )
    _, first_idx, box_ids = np.unique(
        box_starts << 32 | box_ends, return_index=True, return_inverse=True
    )
    dominant_idx = first_idx[
        2 * np.bincount(box_ids, stream.sizes * is_candidate)
        > stream.page_tokens(is_candidate)[first_idx]
    ]
    starts, ends = np.full((2, len(stream.block_counts)), [[0], [len(is_unique)]])
    starts[stream.page[dominant_idx]], ends[stream.page[dominant_idx]] = (
        box_starts[dominant_idx],
        box_ends[dominant_idx],
    )
    block_idx = np.arange(len(is_unique))
    is_before = block_idx < starts[stream.page]
    is_after = block_idx >= ends[stream.page]
    is_peripheral = (content_zone == BODY) & (is_before | is_after) & (kinds != TITLE)
    return (
        is_candidate
        & ~is_peripheral
        & ~((content_zone == MAIN) & is_after & (kinds == ITEM))
    )
