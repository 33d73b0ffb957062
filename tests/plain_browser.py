"""Reference cookie jar that follows section 5 of RFC 6265, used to validate job output."""

import math
import re
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from itertools import count
from urllib.parse import urlsplit

MONTHS = "jan feb mar apr may jun jul aug sep oct nov dec".split()


def to_epoch_micros(timestamp):
    return (timestamp - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(microseconds=1)


def parse_cookie_date(text):
    time_parts = day = month = year = None
    for token in re.split(r"[\t -/;-@\[-`{-~]", text):
        digits = re.match("[0-9]*", token)[0]
        if time_parts is None and (
            time_match := re.match(r"(\d\d?):(\d\d?):(\d\d?)(\D|$)", token)
        ):
            time_parts = [int(part) for part in time_match.groups()[:3]]
        elif day is None and 1 <= len(digits) <= 2:
            day = int(digits)
        elif month is None and token[:3].lower() in MONTHS:
            month = MONTHS.index(token[:3].lower()) + 1
        elif year is None and 2 <= len(digits) <= 4:
            year = int(digits) + (
                2000 if int(digits) < 70 else 1900 if int(digits) < 100 else 0
            )
    try:
        return (
            to_epoch_micros(datetime(year, month, day, *time_parts, tzinfo=UTC))
            if year > 1600
            else None
        )
    except (TypeError, ValueError):
        return None


def is_public(domain, suffix_rules):
    labels = domain.split(".")[::-1]
    match_lengths = [1]
    for rule in suffix_rules:
        rule_labels = rule.lstrip("!").split(".")[::-1]
        if len(rule_labels) <= len(labels) and all(
            pattern in ("*", label) for pattern, label in zip(rule_labels, labels)
        ):
            if rule.startswith("!"):
                return False
            match_lengths.append(len(rule_labels))
    return max(match_lengths) == len(labels)


def matches_domain(host, domain):
    return (
        host == domain
        or host.endswith(f".{domain}")
        and not re.fullmatch("[0-9.]+", host)
    )


def parse_cookie(text, host, path, now_us, suffix_rules):
    (name, separator, value), *attributes = (
        [token.strip(" \t") for token in part.partition("=")]
        for part in text.split(";")
    )
    default_path = path.rpartition("/")[0] or "/"
    cookie = {
        "name": name,
        "value": value,
        "domain": "",
        "path": default_path,
        "secure": False,
    }
    for key, _, attr_value in ((key.lower(), *rest) for key, *rest in attributes):
        if key == "expires" and parse_cookie_date(attr_value) is not None:
            cookie["expires"] = parse_cookie_date(attr_value)
        elif key == "max-age" and re.fullmatch("-?[0-9]+", attr_value):
            cookie["max-age"] = now_us + int(attr_value) * 10**6
        elif key == "domain" and attr_value:
            cookie["domain"] = attr_value.removeprefix(".").lower()
        elif key == "path":
            cookie["path"] = attr_value if attr_value.startswith("/") else default_path
        elif key == "secure":
            cookie["secure"] = True
    domain = cookie["domain"]
    host_only = not domain or is_public(domain, suffix_rules)
    domain_allowed = domain in ("", host) if host_only else matches_domain(host, domain)
    expires_at = cookie.get("max-age", cookie.get("expires", math.inf))
    cookie |= {"domain": domain or host, "host_only": host_only, "ends": expires_at}
    return cookie if name and separator and domain_allowed else None


def replay(requests, results, suffix_lines):
    """Replay requests in time order and return the (cookie, cookie_count) sent for each rid."""
    suffix_rules = [re.match(r"\S*", line["entry"])[0].lower() for line in suffix_lines]
    suffix_rules = [rule for rule in suffix_rules if rule and not rule.startswith("//")]
    response_headers = {}
    jars = defaultdict(dict)
    cookies_by_rid = {}
    creation_order = count()
    for row in sorted(results, key=lambda row: (row["response_ts"], row["result_id"])):
        if row["status_code"] is not None:
            response_headers.setdefault(row["rid"], row["response_headers"] or [])
    for row in sorted(requests, key=lambda row: (row["ts"], row["rid"])):
        now_us, host, url = (
            to_epoch_micros(row["ts"]),
            row["host"],
            urlsplit(row["url"]),
        )
        path, session_key = url.path or "/", (row["instance"], row["session_id"])
        jar = {
            key: cookie
            for key, cookie in jars[session_key].items()
            if cookie["ends"] > now_us
        }
        if row["session_id"] and row["sticky_cookies"]:
            jars[session_key] = jar
        else:
            jar = {}
        matching_cookies = sorted(
            (-len(c["path"]), c["created"], f"{c['name']}={c['value']}")
            for c in jar.values()
            if (
                host == c["domain"]
                if c["host_only"]
                else matches_domain(host, c["domain"])
            )
            and (
                path == c["path"] or path.startswith(c["path"].removesuffix("/") + "/")
            )
            and (url.scheme == "https" or not c["secure"])
        )
        cookies_by_rid[row["rid"]] = "; ".join(
            pair for *_, pair in matching_cookies
        ), len(matching_cookies)
        for header in response_headers.get(row["rid"], []):
            cookie = parse_cookie(
                header["value"] or "", host, path, now_us, suffix_rules
            )
            if cookie and (header["name"] or "").lower() == "set-cookie":
                key = cookie["domain"], cookie["path"], cookie["name"]
                jar[key] = cookie | {
                    "created": jar.get(key, {"created": next(creation_order)})[
                        "created"
                    ]
                }
    return cookies_by_rid
