"""Tests for the column helpers. The truncated JSON and credentials are synthetic test data."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col, lit

from crawlframe.functions import display, headers, strict_json, times, urls
from crawlframe.functions.responses import is_success, status_text
from crawlframe.session import configured
from crawlframe.sources.inputs import read_table
from tests.support import make_df, make_headers, records


@pytest.fixture
def check(spark):
    """Return a function that asserts a column helper maps each input to its expected output."""

    def assert_cases(helper, cases, data_type="string"):
        cases = list(cases.items()) if isinstance(cases, dict) else cases
        df = make_df(
            spark, f"given {data_type}", [{"given": value} for value, _ in cases]
        )
        actual = records(df.withColumn("found", helper(col("given"))))
        assert [(row["given"], row["found"]) for row in actual] == cases

    return assert_cases


def test_success_is_2xx_3xx_and_404(check):
    cases = {
        199: False,
        200: True,
        399: True,
        400: False,
        404: True,
        999: False,
        None: False,
    }
    check(is_success, cases, "int")
    check(
        lambda code: is_success(code, only_2xx=True),
        {299: True, 301: False, 404: False},
        "int",
    )
    check(status_text, {200: "200 OK", 999: "999", None: None}, "int")


def test_extracts_url_components(check):
    check(
        urls.host_of,
        {
            "https://user:p@ss@WWW.a_b.Example:81/x?y=@z": "www.a_b.example",
            "http://[2001:DB8::1]:8080/": "2001:db8::1",
            "socks5://10.0.0.1": "10.0.0.1",
            "proxy.example:3128": "proxy.example",
            None: None,
        },
    )
    check(urls.origin_of, {"HTTP://me:pw@Host:81/a": "HTTP://Host:81"})
    check(
        urls.request_target,
        {"http://h": "/", "http://h?q#f": "/?q", "http://h//a b": "//a b"},
    )


def test_url_resolution_matches_rfc_3986_examples(check):
    cases = {
        "g:h": "g:h",
        "g": "http://a/b/c/g",
        "./g": "http://a/b/c/g",
        "g/": "http://a/b/c/g/",
        "/g": "http://a/g",
        "//g": "http://g",
        "?y": "http://a/b/c/d;p?y",
        "g?y#s": "http://a/b/c/g?y",
        "#s": "http://a/b/c/d;p?q",
        "": "http://a/b/c/d;p?q",
        ".": "http://a/b/c/",
        "..": "http://a/b/",
        "../..": "http://a/",
        "../../../../g": "http://a/g",
        "/./g": "http://a/g",
        "g.": "http://a/b/c/g.",
        "..g": "http://a/b/c/..g",
        "./g/.": "http://a/b/c/g/",
        "g;x=1/../y": "http://a/b/c/y",
        "g?y/../x": "http://a/b/c/g?y/../x",
        "g//h/../?": "http://a/b/c/g//?",
        "HTTPS://X/é/../a b": "HTTPS://X/a b",
        None: None,
    }
    check(lambda reference: urls.resolve(lit("http://a/b/c/d;p?q"), reference), cases)
    check(lambda base: urls.resolve(base, lit("g")), {"http://a?x=/y": "http://a/g"})


def test_formats_sizes_names_and_fingerprints_for_display(check):
    sizes = {
        -1: "-1 B",
        999: "999 B",
        1000: "1.00 kB",
        1125: "1.13 kB",
        999_999: "1000.00 kB",
    }
    check(
        display.size_text,
        sizes | {10**6: "1.00 MB", 2**63 - 1: "9.22 EB", None: None},
        "bigint",
    )
    names = {
        "http://h/a/b?x=1": "b?x=1",
        "http://me@h:81/a/": "h:81",
        "http://h/a?p=/z": "z",
    }
    check(display.short_name, names | {"http://h/" + "é" * 200: "é" * 120})
    check(
        display.short_gid,
        {"a-b-0123456": "01234", "h-ab": "ab", "h-a.b": "", "plain": ""},
    )


def test_strict_json_returns_null_for_malformed_input_and_type_mismatches(check):
    malformed = ['{"a":"x","b":', '{"a":"x"} more', '{"a":"x"}}', "{'a':'x'}", "", None]
    malformed += [
        '{"a":"x"},"y":1',
        '{"a":"x"}}]} junk',
        '{"a":"x"},1',
        '{"a":"x"}]',
        '{"a":"x"},',
    ]
    duplicate_keys = ['{"a":"first","a":"é"}', '{"m":{"b":1,"b":2},"a":"é"}']
    mismatched = ['{"a":1}', '{"a":["x"]}', '{"a":null}', '{"A":"x"}', '["a"]']
    check(
        lambda text: strict_json.text_at(strict_json.parse(text), "$.a"),
        dict.fromkeys([' {"a":"\\u00e9"} ', *duplicate_keys], "é")
        | dict.fromkeys(malformed + mismatched),
    )
    check(
        lambda text: strict_json.integer_at(strict_json.parse(text)),
        {
            "-12": -12,
            '"12"': None,
            "1.5": None,
            "1.0": None,
            "true": None,
            "9" * 20: None,
        },
    )
    check(
        lambda text: strict_json.boolean_at(strict_json.parse(text)),
        {"true": True, "false": False, '"true"': None, "1": None},
    )


def test_read_table_configures_session_but_column_helpers_do_not(spark, data_dir):
    conf_key = "spark.sql.variant.allowDuplicateKeys"
    with configured(spark, {conf_key: "false"}):
        value_col = strict_json.integer_at(
            strict_json.parse(lit('{"a":1,"a":2}')), "$.a"
        )
        assert spark.conf.get(conf_key) == "false"
        assert (
            read_table(spark, data_dir, "instance_feed").select(value_col).first()[0]
            == 2
        )


def test_logged_headers_are_parsed_strictly(check):
    check(
        lambda text: headers.get_first_logged_header(text, "User-Agent"),
        {
            '{"User-Agent":["a","b"]}': "a",
            '{"User-Agent":["12"]}': "12",
            '{"User-Agent":["a"],"Acc': None,
            '{"User-Agent":"a"}': None,
            '{"User-Agent":[12]}': None,
            '{"User-Agent":[null,"b"]}': None,
            '{"user-agent":["a"]}': None,
        },
    )


def test_header_lists_ignore_case_and_unnamed_entries(check):
    raw = make_headers(
        ("x-a", "1"), ("", "no"), (None, "no"), ("B", None), ("X-A", "2")
    )
    check(
        headers.to_json,
        [(raw, '{"X-A":["1","2"],"B":[""]}'), (None, "{}")],
        headers.HEADERS_SCHEMA,
    )
    check(
        headers.joined,
        [(raw, make_headers(("x-a", "1,2"), ("b", "")))],
        headers.HEADERS_SCHEMA,
    )
    check(
        lambda headers_col: headers.from_json(headers.to_json(headers_col)),
        [(raw, make_headers(("X-A", "1"), ("X-A", "2"), ("B", "")))],
        headers.HEADERS_SCHEMA,
    )
    check(
        lambda headers_col: headers.with_header(headers_col, "X-a", lit("3")),
        [
            (raw, make_headers(("B", ""), ("X-a", "3"))),
            (None, make_headers(("X-a", "3"))),
        ],
        headers.HEADERS_SCHEMA,
    )


def test_timestamps_are_parsed_and_formatted_in_utc(check):
    new_year = datetime(2024, 1, 1, tzinfo=UTC)
    check(
        times.from_rfc_3339,
        {
            "2024-01-01T01:00:00+01:00": new_year,
            "2024-01-01T00:00:00.0000009Z": new_year,
        }
        | {"2023-12-31T00:01:00-23:59": new_year, "2023-12-31T23:30:00-00:30": new_year}
        | dict.fromkeys(
            ["2024-01-01", "2024-01-01T00:00:00", "2024-02-30T00:00:00Z", "1704067200"]
        ),
    )
    epoch_cases = {1_704_067_200: new_year, 1_704_067_200_000: new_year, 2**62: None}
    check(times.from_epoch_number, epoch_cases, "bigint")
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC)
    check(
        times.utc_day,
        {before_epoch: date(1969, 12, 31), new_year: date(2024, 1, 1)},
        "timestamp",
    )
    check(times.utc_text, {before_epoch: "1969-12-31 23:59:59"}, "timestamp")
