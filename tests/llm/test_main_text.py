"""Tests for main text extraction. All sites here are synthetic."""

import html
import random
import re
from collections import Counter

import pytest

from crawlframe.llm import main_text, queries
from crawlframe.llm.main_text import extract_main_text
from tests.llm.support import mutate_text, generate_text, with_clashing_columns
from tests.support import (
    to_multiset,
    index_by_key,
    make_df,
    records,
    read_distinct_rows,
)

COOKIE_NOTICE = "We use small biscuits to remember who you are and what you like"
COPYRIGHT_NOTICE = "Made by the Example Company, all rights kept, since the year 1999"


def pages(spark, bodies, hosts=None, ids=None):
    hosts = hosts or ["a.example"] * len(bodies)
    rows = (
        {"page_id": page_id, "url": host and f"https://{host}/{page_id}", "html": body}
        for page_id, host, body in zip(
            ids or range(len(bodies)), hosts, bodies, strict=True
        )
    )
    return make_df(spark, queries.SCHEMAS["pages"], rows)


def extract_main_texts(spark, bodies, hosts=None, **options):
    text_by_id = index_by_key(
        extract_main_text(pages(spark, bodies, hosts), **options), "page_id", "text"
    )
    return [text_by_id[page_id] for page_id in range(len(bodies))]


def unmarked(text, number=0):
    return f"<div>{COOKIE_NOTICE}</div><div><p>{text}</div><div>Page {number}: {COPYRIGHT_NOTICE}</div>"


@pytest.mark.parametrize("shard_bytes", [1 << 20, 10_000])
def test_detects_boilerplate_by_repetition_without_semantic_markup(
    spark, as_if_large, shard_bytes
):
    rng = random.Random(1)
    texts = [generate_text(rng, rng.randint(3, 60)) for _ in range(320)]
    texts[0] = f"{generate_text(rng, 30)} {COOKIE_NOTICE} {generate_text(rng, 30)}"
    bodies = [unmarked(text, number) for number, text in enumerate(texts)]
    assert extract_main_texts(spark, bodies, shard_bytes=shard_bytes) == texts


def test_counts_repeats_across_all_shards_of_a_host(spark, capsys):
    rng = random.Random(4)
    texts = [generate_text(rng, 20) for _ in range(1_000)]
    # The cookie notice is on 2% of pages. The copyright notice is below 2% but on over ten pages.
    footers = [COOKIE_NOTICE] * 20 + [COPYRIGHT_NOTICE] * 19 + [""] * 961
    bodies = [f"<p>{text}<p>{footer}" for text, footer in zip(texts, footers)]
    result_df = extract_main_text(pages(spark, bodies), shard_bytes=1)
    assert {row.page_id: row.text for row in result_df.collect()} == dict(
        enumerate(texts)
    )
    result_df.explain()
    assert (
        capsys.readouterr().out.partition("Initial Plan")[0].count("_read_blocks") == 1
    )


@pytest.mark.parametrize(
    ("size", "bar", "shard_bytes"), [(400, 8, 1), (1_200, 10, 1), (1_200, 10, 1 << 20)]
)
def test_boilerplate_threshold_is_two_percent_or_ten_pages(
    spark, size, bar, shard_bytes
):
    rng = random.Random(5)
    texts = [generate_text(rng, 20) for _ in range(size)]
    footers = (
        [f"{n}: {COOKIE_NOTICE}" for n in range(bar)]
        + [COPYRIGHT_NOTICE] * (bar - 1)
        + [""] * size
    )
    bodies = [f"<p>{text}<p>{footer}" for text, footer in zip(texts, footers)]
    texts[bar : 2 * bar - 1] = [
        f"{text} {COPYRIGHT_NOTICE}" for text in texts[bar : 2 * bar - 1]
    ]
    assert extract_main_texts(spark, bodies, shard_bytes=shard_bytes) == texts


def test_keeps_infrequent_duplicates_and_quotes_on_large_host(spark):
    rng = random.Random(6)
    duplicate_text = generate_text(rng, 40)
    story = generate_text(rng, 60)
    page_blocks = [(duplicate_text, COPYRIGHT_NOTICE)] * 30 + [
        (f"Edition {n}", story) for n in range(15)
    ]
    page_blocks += [(generate_text(rng, 20),) for _ in range(2_000)]
    quoting_pages = [(generate_text(rng, 40), COOKIE_NOTICE) for _ in range(15)]
    bodies = ["<p>".join(page) for page in page_blocks]
    bodies += [f"<article>{'<p>'.join(page)}</article>" for page in quoting_pages]
    assert extract_main_texts(spark, bodies, shard_bytes=1) == [
        " ".join(page) for page in page_blocks + quoting_pages
    ]


def test_counts_repeats_only_across_pages_of_same_host(spark):
    texts = [generate_text(random.Random(seed), 20) for seed in range(5)]
    bodies = [f"<p>{COOKIE_NOTICE}<p>{text}<p>{COOKIE_NOTICE}" for text in texts]
    actual = extract_main_texts(
        spark, bodies, ["a.example", "A.example:80", "b.example", None, None]
    )
    assert actual == texts[:2] + [
        f"{COOKIE_NOTICE} {text} {COOKIE_NOTICE}" for text in texts[2:]
    ]


def test_duplicate_pages_keep_their_main_text(spark):
    texts = [
        generate_text(random.Random(seed), 40) for seed in (1, 1, 2, 2, 3, 4, 5, 6)
    ]
    bodies = [unmarked(text, max(number, 1)) for number, text in enumerate(texts)]
    assert extract_main_texts(spark, bodies) == texts


def test_article_keeps_text_shared_with_few_pages_but_drops_boilerplate(spark):
    rng = random.Random(2)
    original = generate_text(rng, 80)
    articles = [[generate_text(rng, 50), COPYRIGHT_NOTICE] for _ in range(5)] + [
        [generate_text(rng, 50)] for _ in range(5)
    ]
    near_duplicates = [[mutate_text(rng, original, 1)] for _ in range(8)]
    bodies = [
        f"<article><p>{'<p>'.join(blocks)}<p>{COOKIE_NOTICE}</article>"
        for blocks in articles
    ]
    bodies += [f"<article>{text}</article>" for (text,) in near_duplicates]
    actual = extract_main_texts(spark, bodies, ["a.example"] * 10 + ["b.example"] * 8)
    assert actual == [" ".join(blocks) for blocks in articles + near_duplicates]


def test_markup_rules_remove_unique_boilerplate_and_keep_article(spark):
    article = """<header><h1>The  title</h1></header><p>One <b>bo</b>ld &amp;
        &#233;<br>line.<!-- no -->
        <div class="ad-slot">Buy</div><ul><li>a<li>b</ul><p hidden>no<script>"</p>no"</script>
        <pre><span class=comment># kept</span></pre><form>Your mail</form>"""
    page_template = """<title>no</title><style>p{}</style><body class="has-sidebar"><header>Site</header>
        <div><a href=/>Home</a> <a href=/b>Blog</a></div><div id="cookieBar">Accept</div>%s
        <section class="comments"><article><p>First!</article></section>
        <aside>More</aside><footer>c"""
    wrappers = [
        "<article>%s</article>By the way",
        "<div role=main>%s</div>",
        "<div class='with-sidebar'>%s</div>",
    ]
    actual = extract_main_texts(
        spark, [page_template % (wrapper % article) for wrapper in wrappers], [None] * 3
    )
    assert actual == ["The title One bold & é line. a b # kept"] * 3


def test_falls_back_to_container_with_most_unique_text(spark):
    first_section, second_section, comment = (
        generate_text(random.Random(n_words), n_words) for n_words in (90, 20, 15)
    )
    body = f"""<div class=x1><h1><a href=/>Title</a></h1>{comment}</div><div class=x2>
        <section id=a><p>{first_section}</section><section id=b><div class=x3>{second_section}</div></section></div>
        <div class=x4><div class=x5><p>{comment}</div><div class=x5><p>{comment}</div></div>"""
    assert extract_main_texts(spark, [body]) == [
        f"Title {first_section} {second_section}"
    ]


def test_keeps_article_with_boilerplate_keyword_in_class(spark):
    comments = "<div class=comment><p>Me too</div>" * 5
    body = f"<article class='post has-comments'><h1>Title</h1><p>{COPYRIGHT_NOTICE}</article>{comments}"
    assert extract_main_texts(spark, [body]) == [f"Title {COPYRIGHT_NOTICE}"]


def test_extracts_full_story_across_markup_variants(spark):
    rng = random.Random(7)
    story = generate_text(rng, 130)
    lead = generate_text(rng, 30)
    teaser = generate_text(rng, 20)
    links = f"<a href=/a>{teaser}</a>"
    cases = {
        f"<main><p>{story}</main><article>{teaser}</article>": story,
        f"<main><p>{teaser}</main><article>{story}</article>": story,
        f"<main><p>{story}<article>{teaser}</article></main>": f"{story} {teaser}",
        f"""<main><div class=lead>{lead}</div><div class=body>{story}</div>
            <div class=x><div class=y>Nice</div><div class=y>Agreed</div></div></main>""": (
            f"{lead} {story}"
        ),
        f"""<article><h2 id=share-prices>Prices</h2><p>{story}<section id=related-work>{lead}
            </section><section id=related-posts>{links}</section>
            <section id=reader-comments>First!</section></article>""": f"Prices {story} {lead}",
        f"<article><section><header><h2>Part</h2></header><p>{story}": f"Part {story}",
    }
    assert extract_main_texts(spark, list(cases), [None] * len(cases)) == list(
        cases.values()
    )


def test_keeps_widely_duplicated_story_and_quote_shared_by_two_pages(spark):
    rng = random.Random(8)
    story, other_story, quote = (
        generate_text(rng, n_words) for n_words in (130, 130, 30)
    )
    fragments = [f"<main>{story}</main>"] * 60 + [
        f"<div class=z>{other_story}</div>"
    ] * 60
    fragments += [f"<main>{generate_text(rng, 40)}</main>" for _ in range(880)]
    fragments += [
        f"<main><p>{generate_text(rng, 80)} <p>{quote}</main>" for _ in range(2)
    ]
    bodies = [
        f"<p>{COOKIE_NOTICE}<p>You are visitor {n}</p>{fragment}"
        for n, fragment in enumerate(fragments)
    ]
    actual = extract_main_texts(
        spark, bodies, ["a.example"] * 1_000 + ["b.example"] * 2
    )
    assert actual == [re.sub("<[^>]*>", "", fragment) for fragment in fragments]


def reference_repeated_block_counts(host_pages):
    """Yield the number of repeated blocks on each of a host's pages, given as tuples of blocks."""

    def tokenize(page):
        return [
            (i, word)
            for i, block in enumerate(page)
            for word in ["", *block.split(), ""]
        ]

    def get_shingles(page):
        words = [word.lower() for _, word in tokenize(page)]
        return [tuple(words[i : i + 8]) for i in range(len(words) - 7)]

    page_counts = Counter(
        shingle for page in set(host_pages) for shingle in set(get_shingles(page))
    )
    threshold = min(max(2, 0.02 * len(set(host_pages))), 10)
    for page in host_pages:
        starts = (
            i
            for i, shingle in enumerate(get_shingles(page))
            if page_counts[shingle] >= threshold
        )
        block_ids = [block for block, _ in tokenize(page)]
        covered = Counter(
            block_ids[i] for i in {i + offset for i in starts for offset in range(8)}
        )
        yield sum(
            covered[block] >= 0.7 * size for block, size in Counter(block_ids).items()
        )


@pytest.mark.parametrize("shard_bytes", [1, 1 << 20])
def test_repeated_block_counts_match_brute_force_with_duplicate_pages(
    spark, shard_bytes
):
    rng = random.Random(9)
    footers = [text for n in range(1, 13) for text in [generate_text(rng, 12)] * n]
    host_pages = [
        (generate_text(rng, 30), footer)
        for footer in footers + [generate_text(rng, 9) for _ in range(220)]
    ]
    host_pages += [host_pages[1]] * 300 + [host_pages[70]] * 40
    pages_df = pages(spark, ["<p>".join(page) for page in host_pages])
    actual = index_by_key(
        extract_main_text(pages_df, shard_bytes=shard_bytes),
        "page_id",
        "n_repeated_blocks",
    )
    assert actual == dict(enumerate(reference_repeated_block_counts(host_pages)))
    assert (actual[2], actual[70]) == (0, 1)


def test_rows_sent_to_shards_scale_linearly_with_host_size(spark, monkeypatch):
    rng = random.Random(10)
    count_pages = main_text._count_pages
    row_counts = []
    for size in (1_000, 4_000):
        rows_received = spark.sparkContext.accumulator(0)

        def count_pages_spy(shard, received_rows, rule):
            rows_received.add(len(received_rows))
            return count_pages(shard, received_rows, rule)

        monkeypatch.setattr(main_text, "_count_pages", count_pages_spy)
        texts = [
            generate_text(rng, 80) if n % 5 < 2 else "Sorry, no such page"
            for n in range(size)
        ]
        assert (
            extract_main_texts(spark, list(map(unmarked, texts)), shard_bytes=1)
            == texts
        )
        row_counts.append(rows_received.value)
    assert row_counts[0] < 1_000 and row_counts[1] < 5 * row_counts[0]


def test_handles_edge_case_pages(spark):
    long_text = generate_text(random.Random(3), 200_000)
    bodies = [
        None,
        "",
        "<",
        "<p",
        "plain",
        "plain",
        "<div>" * 5_000 + "deep",
        f"<p>{long_text}",
    ]
    result_df = extract_main_text(
        with_clashing_columns(pages(spark, bodies, ids=[None, 1, 2, 3, 4, 4, 5, 6]))
    )
    expected = [
        (None, ""),
        (1, ""),
        (2, "<"),
        (3, ""),
        (4, "plain"),
        (4, "plain"),
        (5, "deep"),
        (6, long_text),
    ]
    assert to_multiset(records(result_df.select("page_id", "text"))) == to_multiset(
        expected
    )
    assert extract_main_texts(spark, [None, None]) == ["", ""]
    assert extract_main_texts(spark, []) == []


def test_extracts_articles_from_stored_pages(spark, data_dir):
    expected = {}
    for page in read_distinct_rows(data_dir, "pages"):
        article = page["html"].partition("<article>")[2].partition("</article>")[0]
        text = " ".join(
            html.unescape(re.sub("<[^>]*>?", " ", article.replace("<b>", ""))).split()
        )
        expected[page["page_id"]] = (page["url"], text, len(text))
    actual = index_by_key(queries.page_main_text(spark, data_dir), "page_id")
    assert {page: tuple(row.values())[1:4] for page, row in actual.items()} == expected
