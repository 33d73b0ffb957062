"""Filtering and cursor-based pagination for the request log."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, lit, substr, when

from crawlframe.functions.columns import all_of
from crawlframe.functions.responses import has_response
from crawlframe.functions.times import RFC_3339, floor_div, utc_day
from crawlframe.operators.core.timeline import Timeline, count_after, count_before
from crawlframe.settings import raise_if_invalid

PAGE_SIZE = 100

_STATUS_CODE_PATTERN = r"!?[0-9]{3}"


def _matches_status_code(code: Column) -> Column:
    negated = code.startswith("!")
    digits = when(negated, substr(code, lit(2))).otherwise(code)
    number = digits.try_cast("int")
    is_equal = col("status_code").eqNullSafe(number) & (number.cast("string") == digits)
    return has_response() & when(negated, ~is_equal).otherwise(is_equal)


# The row predicate for each filter. Range bounds are inclusive; both cursors are exclusive.
_FILTER_PREDICATES: dict[str, Callable[[Column], Column]] = {
    "from_length": lambda bound: col("response_length") >= bound,
    "to_length": lambda bound: col("response_length") <= bound,
    "from_time": lambda bound: col("ts") >= bound,
    "to_time": lambda bound: col("ts") <= bound,
    "start_after": lambda cursor: col("rid") > cursor,
    "end_before": lambda cursor: col("rid") < cursor,
    "gid": lambda value: col("gid") == value,
    "session_id": lambda value: col("session_id") == value,
    "cache_hit": lambda value: col("cache_hit") == value,
    "method": lambda value: col("method") == value,
    "url": lambda text: col("url").contains(text),
    "code": _matches_status_code,
}
FILTER_NAMES = tuple(_FILTER_PREDICATES)


def passes(filters: Mapping[str, Column]) -> Column:
    """Return a predicate that is true when a log row matches every non-null filter."""
    return all_of(
        value.isNull() | _FILTER_PREDICATES[name](value)
        for name, value in filters.items()
    )


# The validation regex and parser for each string parameter.
_PARAMETERS: dict[str, tuple[str, Callable[[str], object]]] = {
    "from_length": (r"-?[0-9]{1,18}", int),
    "to_length": (r"-?[0-9]{1,18}", int),
    "from_time": (RFC_3339, datetime.fromisoformat),
    "to_time": (RFC_3339, datetime.fromisoformat),
    "code": (_STATUS_CODE_PATTERN, str),
    "cache": (r"HIT|MISS", lambda text: text == "HIT"),
    **{name: (r"(?s).*", str) for name in ("url", "gid", "session_id", "method")},
}


def _is_size(value: object) -> bool:
    return type(value) is int


def _is_aware_datetime(value: object) -> bool:
    return isinstance(value, datetime) and value.tzinfo is not None


@dataclass(frozen=True)
class LogFilter:
    """Optional, combinable log filters. `url` is a substring; `code` is e.g. '404' or '!404'."""

    from_length: int | None = None
    to_length: int | None = None
    from_time: datetime | None = None
    to_time: datetime | None = None
    url: str | None = None
    code: str | None = None
    gid: str | None = None
    session_id: str | None = None
    cache_hit: bool | None = None
    method: str | None = None

    def __post_init__(self) -> None:
        validators = {
            "from_length": _is_size,
            "to_length": _is_size,
            "from_time": _is_aware_datetime,
            "to_time": _is_aware_datetime,
            "code": lambda code: isinstance(code, str)
            and re.fullmatch(_STATUS_CODE_PATTERN, code),
            "cache_hit": lambda hit: isinstance(hit, bool),
        }
        values = {name: getattr(self, name) for name in validators}
        invalid = [
            name
            for name, value in values.items()
            if value is not None and not validators[name](value)
        ]
        raise_if_invalid(
            "log filters",
            (f"{name} is malformed: {values[name]!r}" for name in invalid),
        )

    @classmethod
    def parse(cls, **parameters: str) -> LogFilter:
        """Parse string parameters (`cache` is HIT or MISS), raising if any are invalid.

        The error lists every invalid parameter.
        """
        values, errors = {}, []
        for name, text in parameters.items():
            if name not in _PARAMETERS:
                errors.append(f"there is no filter {name!r}")
            elif text:
                pattern, parser = _PARAMETERS[name]
                try:
                    if not re.fullmatch(pattern, text):
                        raise ValueError(text)
                    values["cache_hit" if name == "cache" else name] = parser(text)
                except ValueError:
                    errors.append(f"{name} is malformed: {text!r}")
        raise_if_invalid("log filters", errors)
        return cls(**values)


def _non_empty_literals(values: Mapping[str, object]) -> dict[str, Column]:
    return {
        name: lit(value) for name, value in values.items() if value not in (None, "")
    }


def search(log: DataFrame, filters: LogFilter) -> DataFrame:
    """Return the log rows matching the filters, pruning partitions if the log is split by date."""
    values = _non_empty_literals(asdict(filters))
    if "dt" in log.columns and "from_time" in values:
        log = log.filter(col("dt") >= utc_day(values["from_time"]))
    if "dt" in log.columns and "to_time" in values:
        log = log.filter(col("dt") <= utc_day(values["to_time"]))
    return log.filter(passes(values))


def fetch_page(
    log: DataFrame,
    start_after: str | None = None,
    end_before: str | None = None,
    size: int = PAGE_SIZE,
) -> DataFrame:
    """Return the page just newer than `start_after` or just older than `end_before`, newest first.

    Every row includes the page's own `start_after` and `end_before` cursors, which are null when
    there is no further page in that direction.
    """
    cursors = _non_empty_literals(
        {"start_after": start_after, "end_before": end_before}
    )
    scan_order = asc("rid") if start_after else desc("rid")
    rids = (
        log.filter(passes(cursors))
        .select("rid")
        .distinct()
        .orderBy(scan_order)
        .limit(size)
    )
    min_rid, max_rid = rids.agg(F.min("rid"), F.max("rid")).first()

    def build_cursor(rid: str | None, is_beyond_page: Column) -> Column:
        return lit(None if log.filter(is_beyond_page).isEmpty() else rid).cast("string")

    page = log.filter(col("rid").between(min_rid, max_rid)).dropDuplicates(["rid"])
    return page.withColumns(
        {
            "start_after": build_cursor(max_rid, col("rid") > max_rid),
            "end_before": build_cursor(min_rid, col("rid") < min_rid),
        }
    ).orderBy(desc("rid"))


def _with_page_numbers(df: DataFrame, like: DataFrame, size: int) -> DataFrame:
    numbered = Timeline(like, ["instance"], ["rid"]).scan(
        df, distinct=True, newer=count_after(), older=count_before()
    )
    return numbered.withColumn("page_no", floor_div("newer", size) + 1)


def with_pagination(df: DataFrame, like: DataFrame, size: int = PAGE_SIZE) -> DataFrame:
    """Add `page_no` and page cursors to `df`. `like` is the log that `df` was derived from."""
    page_window = Window.partitionBy("instance", "page_no")
    cursors = {
        "start_after": when(
            F.min("newer").over(page_window) > 0, F.max("rid").over(page_window)
        ),
        "end_before": when(
            F.min("older").over(page_window) > 0, F.min("rid").over(page_window)
        ),
    }
    return (
        _with_page_numbers(df, like, size).withColumns(cursors).drop("newer", "older")
    )


def page_index(log: DataFrame, size: int = PAGE_SIZE) -> DataFrame:
    """Return one row per page of each instance's log, with cursors to the adjacent pages."""
    rids = log.select("instance", "rid")
    pages = _with_page_numbers(rids, rids, size).groupBy("instance", "page_no")
    return pages.agg(
        count("*").cast("int").alias("items"),
        F.max("rid").alias("newest_rid"),
        F.min("rid").alias("oldest_rid"),
        when(F.min("newer") > 0, F.max("rid")).alias("start_after"),
        when(F.min("older") > 0, F.min("rid")).alias("end_before"),
    )
