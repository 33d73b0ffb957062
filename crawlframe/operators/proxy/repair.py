"""Repair the cache from the log, which holds a second copy of every fetched response."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    isnotnull,
    isnull,
    struct,
    when,
)

from crawlframe.functions import headers, strict_json
from crawlframe.functions.responses import body_digest, is_fetch
from crawlframe.keys import CACHE_KEY, VERSION_ORDER
from crawlframe.operators.core.skew import SaltedLookup
from crawlframe.operators.core.versions import get_latest_records
from crawlframe.operators.proxy.cache import PROTOCOL_COLUMNS, as_versions
from crawlframe.sources.pruning import lookup_rows
from crawlframe.sources.scratch import materialize


class RepairResult(NamedTuple):
    """The output of `repair_cache`.

    `mended` is the repaired cache, `actions` has each rid's `action` and `logged` protocol fields,
    and `unreadable` has the missing versions whose logged headers could not be parsed.
    """

    mended: DataFrame
    actions: DataFrame
    unreadable: DataFrame


def repair_cache(versions: DataFrame, log: DataFrame) -> RepairResult:
    """Restore missing cache versions from the log and backfill protocol columns on existing ones.

    A version is 'completed' if the log has its fetch with the same key and status, else 'kept'. A
    missing version is 'restored' if its logged headers can be parsed. Actions are computed on a
    narrow projection, so bodies are read from the log only for missing versions.
    """
    key_and_status = struct(*CACHE_KEY, "status_code")
    cached = versions.select("rid", key_and_status.alias("stored")).dropDuplicates(
        ["rid"]
    )
    fetches = log.filter(is_fetch()).select(
        "rid",
        key_and_status.alias("fetched"),
        struct(*PROTOCOL_COLUMNS).alias("logged"),
    )
    matches_log = col("stored") == col("fetched")
    action = (
        when(isnull("stored"), "restored")
        .when(matches_log, "completed")
        .otherwise("kept")
    )
    actions = materialize(
        cached.join(fetches.dropDuplicates(["rid"]), "rid", "full").select(
            "rid",
            action.alias("action"),
            when(action != "kept", col("logged")).alias("logged"),
        )
    )

    has_valid_headers = strict_json.is_object(strict_json.parse("response_headers"))
    missing = lookup_rows(
        log, actions.filter(col("action") == "restored").select("rid")
    )
    missing = materialize(
        as_versions(missing, "ts").withColumn("readable", has_valid_headers)
    )
    decoded = headers.from_json("response_headers")
    restored = (
        missing.filter("readable")
        .withColumn("response_headers", decoded)
        .drop("readable")
    )
    backfilled = (
        versions.dropDuplicates(["rid"])
        .join(actions, "rid")
        .withColumns(
            {name: coalesce(name, f"logged.{name}") for name in PROTOCOL_COLUMNS}
        )
    )
    unreadable = missing.filter(~col("readable")).drop("readable", "response_body")
    return RepairResult(
        backfilled.select(restored.columns).union(restored), actions, unreadable
    )


def repair_report(repaired: DataFrame, actions: DataFrame) -> DataFrame:
    """Report each version's repair action, backfilled fields and whether it is current.

    `repaired` is the repaired cache after it has been written.
    """
    version_keys = repaired.select(*CACHE_KEY, *VERSION_ORDER)
    current = get_latest_records(version_keys, CACHE_KEY, VERSION_ORDER).selectExpr(
        *CACHE_KEY, "rid AS entry"
    )
    df = repaired.withColumn("body_sha256", body_digest("response_body")).join(
        actions, "rid"
    )
    encodings = array_join(
        strict_json.texts_at(strict_json.parse("transfer_encoding")), ","
    )
    protocol_cols = {
        "proto": col("proto"),
        "status": col("status"),
        "transfer_encoding": encodings,
    }
    return (
        SaltedLookup(repaired, CACHE_KEY)
        .join(df, current)
        .select(
            "rid",
            *CACHE_KEY,
            "stored_at",
            "action",
            "status_code",
            *(
                when(isnotnull("logged"), value).alias(name)
                for name, value in protocol_cols.items()
            ),
            "body_sha256",
            (col("rid") == col("entry")).alias("is_current"),
        )
    )
