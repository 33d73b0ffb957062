"""Validate approximate results against exact values and evaluate models on holdout data."""

import math
import random
import re
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, count_if

from crawlframe.models.block_risk import build_fetch_features, score_block_risk
from crawlframe.models.challenge_pages import score_challenges
from crawlframe.operators.reports import sketches
from crawlframe.operators.reports.url_patterns import discover_url_patterns
from crawlframe.plans.estimates import jobs
from crawlframe.sources.config import Rule
from crawlframe.sources.model_store import load_model
from crawlframe.sources.tables import Table
from tests.support import (
    attempt,
    index_by_key,
    make_df,
    records,
    run_reference_sql,
    read_distinct_rows,
)


@pytest.fixture(scope="module")
def attempts(any_dir):
    return run_reference_sql(any_dir, "attempts")


def test_approx_distinct_requests_are_within_tolerance(spark, any_dir, attempts):
    estimates = records(jobs.approx_distinct_requests(spark, any_dir))
    assert len(estimates) == len({(row["instance"], row["dt"]) for row in attempts})
    for estimate in estimates:
        rows = [row for row in attempts if row["instance"] == estimate["instance"]]
        for column, days in (("gids_day", 1), ("gids_week", 7), ("gids_to_date", 9999)):
            exact = {
                row["gid"]
                for row in rows
                if 0 <= (estimate["dt"] - row["dt"]).days < days
            }
            assert estimate[column] == pytest.approx(len(exact), rel=0.05, abs=1)


def test_approx_size_quantiles_are_within_rank_error(spark, any_dir, attempts):
    sizes_by_host = defaultdict(list)
    for row in attempts:
        if (
            row["fetched"]
            and row["response_length"] is not None
            and row["response_length"] >= 0
        ):
            sizes_by_host[row["host"]].append(row["response_length"])
    quantiles = index_by_key(jobs.approx_size_quantiles(spark, any_dir), "host")
    assert set(quantiles) == set(sizes_by_host)
    for host, row in quantiles.items():
        sizes = sorted(sizes_by_host[host])
        assert (row["responses"], row["min_bytes"], row["max_bytes"]) == (
            len(sizes),
            sizes[0],
            sizes[-1],
        )
        for percent in (50, 90, 99):
            ranks = [
                rank
                for rank, size in enumerate(sizes, 1)
                if size == row[f"p{percent}_bytes"]
            ]
            assert (
                min(abs(rank - len(sizes) * percent / 100) for rank in ranks)
                <= len(sizes) / 100 + 1
            )


@pytest.mark.parametrize("keys", [3, 2_000, 60_000])
def test_key_filter_is_compact_and_has_no_false_negatives(spark, tmp_path, keys):
    probe_df = spark.range(2 * keys).selectExpr(
        "id AS rid", "string(id % 2) AS instance", "string(id div 2) AS gid"
    )
    filter_df = sketches.build_key_filter(probe_df.filter(col("instance") == "0"))
    result_df = sketches.probe_key_filter(
        probe_df, Table(spark, str(tmp_path)).replace(filter_df)
    )
    positives = index_by_key(
        result_df.groupBy("instance").agg(count_if("maybe_cached").alias("n")),
        "instance",
        "n",
    )
    assert positives["0"] == keys and positives["1"] <= 0.02 * keys + 3
    assert (
        sum(path.stat().st_size for path in tmp_path.rglob("*.parquet"))
        <= 2 * keys + 1024
    )


def assert_overlaps(df, visited):
    estimates = {
        (row["instance_a"], row["instance_b"]): row["overlap"] for row in records(df)
    }
    assert estimates and set(estimates) <= set(combinations(sorted(visited), 2))
    for a, b in combinations(sorted(visited), 2):
        jaccard = len(visited[a] & visited[b]) / len(visited[a] | visited[b])
        if jaccard >= 0.1 or (a, b) in estimates:
            assert jaccard >= 0.02 and estimates[a, b] == pytest.approx(
                jaccard, abs=0.04
            )


def test_instance_overlap_on_request_log(spark, any_dir, attempts):
    visited = defaultdict(set)
    for row in attempts:
        visited[row["instance"]].add(row["url"])
    assert_overlaps(jobs.instance_overlap(spark, any_dir), visited)


def test_instance_overlap_on_small_and_sampled_sets(spark):
    rng = random.Random(3)
    spans = [
        (0, 22_000),
        (18_000, 40_000),
        (0, 2_200),
        (5_000, 25_000),
        (0, 1),
        (0, 10),
    ]
    visited = {f"span{n}": set(range(*span)) for n, span in enumerate(spans)}
    visited |= {
        f"few{n}": {0, *rng.sample(range(90), rng.randrange(30))} for n in range(30)
    }
    rows = [
        {"instance": name, "url": str(url)}
        for name, urls in visited.items()
        for url in urls
    ]
    assert_overlaps(
        sketches.instance_overlap(make_df(spark, "instance string, url string", rows)),
        visited,
    )


def test_url_templates_get_proposals_and_matching_patterns(spark):
    image = {
        "response_headers": '{"Content-Type":["image/png"]}',
        "response_length": 10**6,
    }
    cases = {
        "/img/{name}.png": ("stub", image),
        "/old/{name}/v{n}": ("deny", {"status_code": 500}),
        "/ads/{name}": ("covered", image),
        "/w(i)ki/{name}/": ("keep", {}),
    }
    urls = {
        "http://a.example" + template.format(name=name, n=len(name)) + "?q": template
        for template in cases
        for name in ("ash", "birch", "cedar", "elm", "hawthorn")
    }
    log_df = make_df(
        spark,
        "request_log",
        [attempt(url, url=url, **cases[t][1]) for url, t in urls.items()] * 2,
    )
    patterns = index_by_key(
        discover_url_patterns(log_df, [Rule(1, "ads", "/ads/")]), "template"
    )
    assert {t: (row["proposal"], row["attempts"]) for t, row in patterns.items()} == {
        template: (proposal, 5) for template, (proposal, _) in cases.items()
    }
    for url, template in urls.items():
        assert [
            t for t, row in patterns.items() if re.search(row["url_regex"], url)
        ] == [template]


def test_block_risk_ranks_blocked_fetches_higher_in_holdout_week(
    spark, any_dir, attempts, tmp_path
):
    scored = index_by_key(jobs.block_risk_model(spark, any_dir, str(tmp_path)))
    last_day = max(row["dt"] for row in attempts)
    assert set(scored) == {
        r["rid"] for r in attempts if r["fetched"] and (last_day - r["dt"]).days < 7
    }
    assert all(0 <= row["risk"] <= 1 for row in scored.values())
    negatives = sorted(row["risk"] for row in scored.values() if not row["blocked"])
    positives = [row["risk"] for row in scored.values() if row["blocked"]]
    ranks = [
        (bisect_left(negatives, p) + bisect_right(negatives, p)) / 2 for p in positives
    ]
    assert statistics.mean(ranks) / len(negatives) >= 0.68

    def score_with_status(status):
        rows = [attempt("a", status_code=status), attempt("tied"), attempt("later", 1)]
        features_df = build_fetch_features(make_df(spark, "request_log", rows))
        return index_by_key(score_block_risk(model, features_df), value="risk")

    model = load_model(spark, f"{tmp_path}/block_risk_model")
    ok_risks = score_with_status(200)
    blocked_risks = score_with_status(429)
    assert (ok_risks["a"], ok_risks["tied"]) == (
        blocked_risks["a"],
        blocked_risks["tied"],
    )
    assert ok_risks["later"] < blocked_risks["later"]


def test_classifier_detects_challenge_pages_in_holdout_week(spark, data_dir, tmp_path):
    pages = {
        p["page_id"]: p
        for p in read_distinct_rows(data_dir, "crawled_pages")
        if p["status_code"] == 200
    }
    scored = index_by_key(
        jobs.challenge_page_classifier(spark, data_dir, str(tmp_path)), "page_id"
    )
    assert set(scored) == set(pages)
    correct = defaultdict(list)
    for page_id, row in scored.items():
        if row["held_out"]:
            correct[pages[page_id]["is_challenge"]].append(
                row["flagged"] == pages[page_id]["is_challenge"]
            )
    assert (
        statistics.mean(correct[True]) + statistics.mean(correct[False])
    ) / 2 >= 0.85

    blank_df = make_df(spark, "body string", [{"body": None}, {"body": ""}])
    first, second = records(
        score_challenges(
            load_model(spark, f"{tmp_path}/challenge_page_model"), blank_df
        )
    )
    assert first == second


def test_fetch_time_model_beats_median_baseline_on_holdout_day(spark, data_dir):
    predicted = index_by_key(jobs.fetch_time_model(spark, data_dir))
    response_ts = {
        row["rid"]: row["response_ts"]
        for row in run_reference_sql(data_dir, "first_responses")
    }
    requests = read_distinct_rows(data_dir, "queued_requests")
    last_day = max(row["ts"] for row in requests).date()
    assert set(predicted) == {
        row["rid"] for row in requests if row["ts"].date() == last_day
    }
    latencies_s = {
        r["rid"]: (response_ts.get(r["rid"], r["ts"]) - r["ts"]).total_seconds()
        for r in requests
    }
    labels = {
        rid: latency for rid, latency in latencies_s.items() if 0 < latency <= 120
    }
    assert all(
        r["actual_s"] == labels.get(rid) and r["predicted_s"] > 0
        for rid, r in predicted.items()
    )
    median = statistics.median(
        latency for rid, latency in labels.items() if rid not in predicted
    )
    test_rows = [row for row in predicted.values() if row["actual_s"]]
    model_error = sum(
        abs(math.log(row["predicted_s"] / row["actual_s"])) for row in test_rows
    )
    assert model_error <= 0.9 * sum(
        abs(math.log(median / row["actual_s"])) for row in test_rows
    )


def test_change_rates_are_maximum_likelihood_estimates(spark, any_dir, small_slices):
    versions = [
        row
        for row in read_distinct_rows(any_dir, "cache_versions")
        if row["status_code"] == 200
    ]
    versions.sort(
        key=lambda row: (row["instance"], row["gid"], row["stored_at"], row["rid"])
    )
    gaps = defaultdict(lambda: {True: [], False: []})
    for old, new in pairwise(versions):
        gap = (new["stored_at"] - old["stored_at"]) / timedelta(days=1)
        if (old["instance"], old["gid"]) == (new["instance"], new["gid"]) and gap > 0:
            gaps[new["host"]][
                (old["response_body"] or b"") != (new["response_body"] or b"")
            ].append(gap)

    estimates = index_by_key(jobs.change_rate_model(spark, any_dir), "host")
    assert set(estimates) == set(gaps)
    for host, row in estimates.items():
        changed, unchanged, rate = (
            gaps[host][True],
            gaps[host][False],
            row["changes_per_day"],
        )
        assert (row["pairs"], row["changed"]) == (
            len(changed + unchanged),
            len(changed),
        )
        if changed and unchanged:
            slope = sum(gap / math.expm1(min(rate * gap, 700)) for gap in changed)
            assert slope == pytest.approx(sum(unchanged), rel=1e-9)
            assert math.exp(-rate * row["max_age_s"] / 86_400) == pytest.approx(0.9)
        else:
            assert (rate, row["max_age_s"]) == (0 if unchanged else None, None)


def test_traffic_forecast_matches_least_squares_fit(spark, any_dir, attempts):
    first_day = min(row["dt"] for row in attempts)
    last_day = max(row["dt"] for row in attempts)
    num_days = (last_day - first_day).days + 1
    counts = Counter(
        (r["instance"], (r["dt"] - first_day).days)
        for r in attempts
        if not r["cache_hit"]
    )
    design = np.array(
        [
            [day, *(day % 7 == weekday for weekday in range(7))]
            for day in range(num_days + 7)
        ]
    )
    forecasts = records(jobs.traffic_forecast(spark, any_dir))
    assert len(forecasts) == 7 * len({row["instance"] for row in attempts})
    for row in forecasts:
        coeffs = np.linalg.lstsq(
            design[:num_days], [counts[row["instance"], day] for day in range(num_days)]
        )[0]
        expected = (
            max(design[num_days:][(row["dt"] - last_day).days - 1] @ coeffs, 0),
            coeffs[0],
        )
        assert (row["forecast"], row["slope"]) == pytest.approx(expected, abs=1e-6)


def test_host_clusters_have_low_within_cluster_variance(spark, any_dir, attempts):
    hosts = records(jobs.host_clusters(spark, any_dir))
    features = defaultdict(list)
    for row in attempts:
        status = row["status_code"] or 0
        features[row["host"]].append(
            (row["cache_hit"], row["refused"], status // 100 == 5, not status)
        )
    assert {host["host"]: host["attempts"] for host in hosts} == {
        h: len(vectors) for h, vectors in features.items()
    }
    points = np.array([list(host.values())[2:6] for host in hosts])
    assert points == pytest.approx(
        np.array([np.mean(features[host["host"]], axis=0) for host in hosts])
    )
    labels = np.array([host["cluster"] for host in hosts])
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.6 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
