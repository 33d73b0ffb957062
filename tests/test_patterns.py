"""Test indexed pattern and rule matching against brute-force evaluation on every URL."""

import random
import re

import pytest
from pyspark.sql.functions import lit, rlike

from crawlframe.operators.core import patterns
from crawlframe.operators.core.patterns import PatternIndex, required_literals
from crawlframe.plans.requests import jobs
from crawlframe.plans.serving.jobs import resume_report
from crawlframe.sources.config import find_invalid_patterns
from tests.support import (
    to_multiset,
    attempt,
    index_by_key,
    make_df,
    records,
    request,
    run_reference_sql,
    read_distinct_rows,
    write_tables,
)


@pytest.mark.parametrize(
    ("pattern", "expected"),
    [
        (r"^https?://Ads\.example/", [{"http"}, {"://ads.example/"}]),
        (r"\.(png|jpeg|webp)$", [{"png", "jpeg", "webp"}]),
        (r"(?i)/track(ing)?/[a-z|(]+/pixel", [{"/track"}, {"/pixel"}]),
        (r"(?!private)public(?<=lic)x{0}", [{"public"}]),
        (r"one|t.o", []),
        (r"(?x)spaced out", []),
        (r"(?iu)kelvin", []),
        (r"[a[bcd]efg]", []),
        (r"\x61bcd", []),
    ],
)
def test_extracts_required_literals(pattern, expected):
    assert [
        {literal.decode() for literal in alternatives}
        for alternatives in required_literals(pattern)
    ] == expected


def random_pattern(rng, depth=0):
    atoms = r"abc aB Cab c é \. \( ] . [ab] [^a|(] \w ^ $".split()
    rare_atoms = [
        r"\Qa|b\E",
        "[]abc]",
        r"\x61",
        "[a-c&&[^b]]",
        "(?i)c",
        "(?x) a",
        r"\p{Lu}",
        r"\\",
    ]
    parts = []
    for _ in range(rng.randint(1, 3)):
        part = rng.choice(rare_atoms if rng.random() < 0.08 else atoms)
        if depth < 2 and rng.random() < 0.25:
            group_prefix = rng.choice(["(", "(?:", "(?i:", "(?=", "(?!", "(?>"])
            part = f"{group_prefix}{random_pattern(rng, depth + 1)})"
        parts.append(
            part + rng.choice([""] * 12 + ["?", "*", "+", "{0}", "{1,2}", "*?", "?+"])
        )
    return "".join(parts) + (f"|{random_pattern(rng, 2)}" if rng.random() < 0.2 else "")


def test_pattern_index_matches_brute_force(spark):
    rng = random.Random(2)
    tokens = "abc aB Cab ABC c é É . ( ] |".split()
    regexes = [random_pattern(rng) for _ in range(3_000)]
    assert not find_invalid_patterns(spark, regexes)
    texts = {"".join(rng.choices(tokens, k=rng.randrange(7))) for _ in range(400)}
    urls_df = make_df(spark, "url string", [{"url": text} for text in [*texts, None]])
    index = PatternIndex(dict(enumerate(regexes)))
    indexed_patterns = [
        {"pattern_no": i, "pattern": f"(?d){regexes[i]}"} for i in index.numbers
    ]
    cross_joined_df = urls_df.join(
        make_df(spark, "pattern_no int, pattern string", indexed_patterns)
    )
    expected = records(cross_joined_df.filter(rlike("url", "pattern")).drop("pattern"))
    actual = records(index.matches(urls_df, "url").distinct())
    assert len(indexed_patterns) > 300 and len(expected) > 5_000
    assert to_multiset(
        row for row in actual if row["pattern_no"] is not None
    ) == to_multiset(expected)
    assert {row["url"] for row in actual} == {*texts, None}


def test_pattern_index_prunes_ten_thousand_patterns_to_few_candidates(
    spark, monkeypatch
):
    index = PatternIndex(
        {n: rf"^https://www\.shop\.example/.*/item-{n}\b" for n in range(10_000)}
    )
    urls = [
        {"url": f"https://www.shop.example/a/item-{n}"} for n in range(0, 20_000, 100)
    ]
    monkeypatch.setattr(patterns.F, "rlike", lambda *_: lit(True))
    candidate_count = (
        index.matches(make_df(spark, "url string", urls), "url").dropna().count()
    )
    assert len(urls) <= candidate_count <= 6 * len(urls)


@pytest.fixture(scope="module")
def crowded(spark, tmp_path_factory):
    """Write request tables with 2,000 intercept rules and 4,000 scope patterns.

    Some rules are negated, and some patterns have no indexable literal.
    """
    rng = random.Random(3)

    def make_pattern():
        n = rng.randrange(3_000)
        templates = ["/p/{}/", r"(?i)/P/{}\b", r"/(p|q)/{}/\w+\.(png|css)$"]
        return rng.choice(templates).format(n) if n % 50 else rf"/\d{n // 50}/"

    def make_request_fields(n):
        path = f"{rng.choice('pqP')}/{rng.randrange(4_000)}/{rng.choice(['a.png', ''])}"
        method = rng.choice(["GET", "GET", "POST", "PUT"])
        return {"url": f"http://h{n % 3}/{path}", "host": f"h{n % 3}", "method": method}

    rules = [
        {"priority": priority, "rule_name": f"rule{priority}", "status_code": 200}
        | {
            "url_regex": make_pattern(),
            "method": rng.choice([None, "", "GET"]),
            "negate": False,
        }
        | ({"method": "PUT", "negate": True} if priority % 700 == 0 else {})
        for priority in rng.sample(range(-1_000, 1_000), 2_000)
    ]
    rows = [make_request_fields(n) for n in range(400)]
    return write_tables(
        tmp_path_factory.mktemp("crowded") / "in",
        intercept_rules=rules,
        queued_requests=[request(f"r{n}", **row) for n, row in enumerate(rows)] * 2,
        request_log=[attempt(f"r{n}", **row) for n, row in enumerate(rows)] * 2,
        crawl_starts=[{"crawl_id": 1, "allowed_hosts": ["h0"]}],
        config_lines=[
            {
                "line_id": n,
                "list_name": "allow" if n % 4 else "deny",
                "entry": make_pattern(),
            }
            for n in range(4_000)
        ],
    )


@pytest.mark.parametrize(
    "job", [jobs.intercept_requests, jobs.rule_usage, resume_report]
)
def test_jobs_match_brute_force_with_two_thousand_rules(spark, crowded, job):
    assert to_multiset(records(job(spark, crowded))) == to_multiset(
        run_reference_sql(crowded, job.__name__)
    )


def test_scope_filter_matches_brute_force_with_thousands_of_patterns(spark, crowded):
    lines = read_distinct_rows(crowded, "config_lines")
    expected = {}
    compiled = [(line["list_name"], re.compile(line["entry"])) for line in lines]
    for row in read_distinct_rows(crowded, "queued_requests"):
        matched_lists = {
            name for name, pattern in compiled if pattern.search(row["url"])
        }
        if "deny" not in matched_lists and (matched_lists or row["host"] == "h0"):
            expected[row["rid"]] = "host" if row["host"] == "h0" else "pattern"
    assert 100 < len(expected) < 300
    assert (
        index_by_key(jobs.scope_filter(spark, crowded), value="allowed_by") == expected
    )
