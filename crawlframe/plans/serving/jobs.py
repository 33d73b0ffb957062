"""Request-serving jobs: the end-to-end proxy job, and planning and replay of a restarted crawl."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count, count_if, lit, lower

from crawlframe.actions import run_concurrently
from crawlframe.functions import headers
from crawlframe.functions.responses import has_response
from crawlframe.functions.urls import host_of
from crawlframe.keys import SESSION_KEY
from crawlframe.operators.log import search, views
from crawlframe.operators.log.entries import build_log_entries
from crawlframe.operators.proxy import counters, identity, outbound, outcomes, sessions
from crawlframe.plans import output_folder
from crawlframe.plans.sessions.jobs import session_expiry
from crawlframe.session import small_files_conf
from crawlframe.settings import DEFAULT_SETTINGS, ProxySettings
from crawlframe.sources.config import Rule, load_identities, load_rules
from crawlframe.sources.inputs import read_table, read_tables
from crawlframe.sources.request_log import DAY_KEY, RequestLog
from crawlframe.sources.scratch import materialize, materialize_concurrently
from crawlframe.sources.session_store import RESTORED_SESSIONS_TABLE, SessionStore
from crawlframe.sources.tables import Table
from crawlframe.streaming.proxy import ProxyJob

_OUTCOME_COLUMNS = ("rid", "instance", "gid", "outcome", "status_code", "source_rid")
_TRAFFIC_TABLES = ("raw_requests", "cache_versions", "fetch_results")


class _RestartInputs(NamedTuple):
    requests: DataFrame
    rules: list[Rule]
    versions: DataFrame


def _read_restart_inputs(spark: SparkSession, data_dir: str) -> _RestartInputs:
    requests, rules, versions = read_tables(
        spark, data_dir, "queued_requests", "intercept_rules", "cache_versions"
    )
    return _RestartInputs(requests, load_rules(rules), versions)


def _load_saved_sessions(
    log: DataFrame, output_dir: str, store_dir: str | None
) -> DataFrame:
    store = SessionStore.for_restart(log.sparkSession, output_dir, store_dir)
    return sessions.restore_sessions(log) if store is None else store.sessions()


def _build_proxy_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    settings: ProxySettings,
    *pool_files: str | None,
) -> ProxyJob:
    rules, config_lines = read_tables(
        spark, data_dir, "intercept_rules", "config_lines"
    )
    validated_config = load_rules(rules), load_identities(config_lines, *pool_files)
    return ProxyJob(
        spark, output_folder(spark, output_dir), *validated_config, settings
    )


def serve_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ProxySettings = DEFAULT_SETTINGS,
    proxy_file: str | None = None,
    agent_file: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Run captured requests through the full proxy pipeline.

    Each valid request gets one outcome: stubbed by a rule, served from cache, fetched or
    unanswered. Fetched responses are cached for later requests. Writes replies, rejected requests,
    log rows, new cache versions, sessions and counters; see `ProxyJob`. Session state is loaded
    from `store_dir`, falling back to sessions restored into the output folder, then to empty state.
    """
    job = _build_proxy_job(
        spark, data_dir, output_dir, settings, proxy_file, agent_file
    )
    job.start_from(SessionStore.for_restart(spark, job.output_dir, store_dir))
    job.serve(*read_tables(spark, data_dir, *_TRAFFIC_TABLES))
    return job.replies.read().select(*_OUTCOME_COLUMNS)


def serve_restart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ProxySettings = DEFAULT_SETTINGS,
    proxy_file: str | None = None,
    agent_file: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Restart the proxy from saved session state so that active sessions stay signed in.

    The store is resolved as in `serve_requests`; if there is none, `session_expiry` builds it from
    the log. The result shows the session used for each cache miss: 'restored', 'new' or 'none'.
    The `sessions` output folder, which includes unused sessions, is the store for the next restart.
    """
    job = _build_proxy_job(
        spark, data_dir, output_dir, settings, proxy_file, agent_file
    )
    if (store := SessionStore.for_restart(spark, job.output_dir, store_dir)) is None:
        session_expiry(spark, data_dir, job.output_dir)
        store = SessionStore(spark, f"{job.output_dir}/{RESTORED_SESSIONS_TABLE}")
    job.start_from(store)
    job.serve(*read_tables(spark, data_dir, *_TRAFFIC_TABLES))
    return job.sent().withColumn("proxy_host", host_of("proxy_url")).drop("proxy_url")


def serve_and_inspect(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ProxySettings = DEFAULT_SETTINGS,
    proxy_file: str | None = None,
    agent_file: str | None = None,
) -> DataFrame:
    """Run `serve_requests` and return a paginated view of the resulting request log.

    Each attempt includes its page number in the instance's log, the page cursors and a full session
    snapshot taken just after the attempt. Proxy credentials appear only in the persisted log.
    """
    output_path = output_folder(spark, output_dir)
    serve_requests(spark, data_dir, output_path, settings, proxy_file, agent_file)
    log = read_table(spark, output_path, "request_log")
    log_columns = ("rid", "instance", "gid", "cache_hit", "status_code")
    paginated = search.with_pagination(views.with_session(log, *log_columns), like=log)
    page_columns = ("page_no", "start_after", "end_before")
    return paginated.select(
        *log_columns, *page_columns, "created_at", "cookies", "proxy_host"
    )


def resume_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the per-host cost of resuming a stopped crawl.

    Counts queued requests as stubs, cache hits or cache misses by reason, along with the bytes
    saved by cache hits. The report is also written as a table.
    """
    report = outcomes.resume_report(*_read_restart_inputs(spark, data_dir))
    return Table(spark, f"{output_folder(spark, output_dir)}/resume_report").replace(
        report
    )


def resume_plan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the minimal set of fetches needed to finish a stopped crawl.

    Requests not served by a rule or the cache are deduplicated by fingerprint, keeping the first
    request and any that bypass the cache. Dropped duplicates are counted as folded. A rerun
    overwrites the saved plan.
    """
    plan = outcomes.resume_plan(*_read_restart_inputs(spark, data_dir))
    return Table(spark, f"{output_folder(spark, output_dir)}/resume_plan").replace(plan)


def outbound_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ProxySettings = DEFAULT_SETTINGS,
    proxy_file: str | None = None,
    agent_file: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Build outbound requests for the fetchers from the resume plan.

    Strips control headers and takes the user agent, proxy and cookies from saved sessions or
    deterministic sampling. The output table has bodies and full proxy URLs; the returned DataFrame
    omits credentials. Requests with an unknown user-agent type are quarantined in `unsendable`.

    Sessions come from `store_dir`, then from those restored into the output folder, then the log.
    """
    output_path = output_folder(spark, output_dir)
    inputs = _read_restart_inputs(spark, data_dir)
    log, config_lines = read_tables(spark, data_dir, "request_log", "config_lines")
    pools = load_identities(config_lines, proxy_file, agent_file)
    plan = outcomes.resume_plan(*inputs).select("rid")
    planned, saved_sessions = materialize_concurrently(
        outcomes.with_requests(plan, inputs.requests),
        _load_saved_sessions(log, output_path, store_dir),
    )
    is_unknown_ua_type = identity.has_unknown_agent_type(pools.agents)
    fetches = outbound.prepare_fetches(
        planned.filter(~is_unknown_ua_type), saved_sessions, pools, settings
    )
    rejected = planned.filter(is_unknown_ua_type).withColumn(
        "reject_reason", lit("ua_type")
    )
    written_fetches, _ = run_concurrently(
        spark,
        partial(Table(spark, f"{output_path}/fetches").replace, fetches),
        partial(Table(spark, f"{output_path}/unsendable").replace, rejected),
    )
    return written_fetches.select(
        "rid",
        "method",
        "url",
        array_join(
            headers.format_header_lines(headers.normalize_headers("headers", lower)),
            "\n",
        ).alias("headers"),
        "content_length",
        "cookie",
        "user_agent",
        host_of("proxy_url").alias("proxy_host"),
    )


def crawl_replay(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ProxySettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Replay all queued requests after the fetches in the resume plan have run.

    Returns one outcome per rid. Writes the replies with their content, and the unanswered requests
    as input for the next plan.
    """
    output_path = output_folder(spark, output_dir)
    inputs = _read_restart_inputs(spark, data_dir)
    fetch_results = read_table(spark, data_dir, "fetch_results")
    request_outcomes = materialize(outcomes.replay(*inputs, fetch_results))
    responses = outcomes.attach_content(
        request_outcomes, inputs.rules, inputs.versions, fetch_results
    )
    replies = outcomes.as_replies(responses.filter(has_response()), settings).select(
        *_OUTCOME_COLUMNS,
        col("reply_headers").alias("headers"),
        col("response_body").alias("body"),
    )
    unanswered = outcomes.with_requests(
        request_outcomes.filter(~has_response()).select("rid"), inputs.requests
    )
    run_concurrently(
        spark,
        partial(Table(spark, f"{output_path}/replayed_replies").replace, replies),
        partial(Table(spark, f"{output_path}/unanswered_requests").replace, unanswered),
    )
    return request_outcomes.select(*_OUTCOME_COLUMNS)


def traffic_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the six traffic counters of a replayed crawl by instance.

    Stubbed requests count only as intercepted, and unanswered requests are excluded.
    """
    fetch_results = read_table(spark, data_dir, "fetch_results")
    request_outcomes = outcomes.replay(
        *_read_restart_inputs(spark, data_dir), fetch_results
    )
    return counters.count_outcomes(request_outcomes, "instance").drop("unanswered")


def request_log_write(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ProxySettings = DEFAULT_SETTINGS,
    proxy_file: str | None = None,
    agent_file: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Append a replayed crawl to the request log, partitioned by instance and day.

    Each fetch is logged with the user agent and session proxy assigned by `outbound_requests`,
    using the same sessions. Files of the existing log are copied only if not already ingested, and
    no rid is logged twice. Returns a daily summary of the output log.
    """
    output_path = output_folder(spark, output_dir)
    inputs = _read_restart_inputs(spark, data_dir)
    fetch_results, existing_log, config_lines = read_tables(
        spark, data_dir, "fetch_results", "request_log", "config_lines"
    )
    pools = load_identities(config_lines, proxy_file, agent_file)
    request_outcomes, saved_sessions = materialize_concurrently(
        outcomes.replay(*inputs, fetch_results),
        _load_saved_sessions(existing_log, output_path, store_dir),
    )
    exchanges = sessions.cache_miss_exchanges(
        request_outcomes, inputs.requests, fetch_results
    )
    identities = identity.resolve_session_identities(
        exchanges.filter("planned"), saved_sessions, pools, settings.seed
    )
    active_keys = exchanges.select(*SESSION_KEY).distinct()
    initial_state = sessions.as_state(
        saved_sessions.join(active_keys, list(SESSION_KEY), "semi")
    )
    state = sessions.apply_identities(
        sessions.advance_state(exchanges, initial_state, pools, settings.seed),
        identities,
    )
    responses = outcomes.attach_content(
        request_outcomes, inputs.rules, inputs.versions, fetch_results
    )
    attempts = outcomes.with_requests(responses, inputs.requests)
    snapshots = sessions.session_snapshots(exchanges, state)

    logged_rids = existing_log.select("rid", lit(True).alias("logged")).distinct()
    new_entries = build_log_entries(attempts, snapshots, pools, settings).join(
        logged_rids, "rid", "anti"
    )
    log = RequestLog(spark, f"{output_path}/request_log")
    uningested = log.source_files.untaken(existing_log).select(new_entries.columns)
    log.append_new(
        uningested.union(new_entries),
        like=uningested.unionByName(inputs.requests, True),
    )
    log.source_files.take(existing_log)
    with small_files_conf(spark):
        return materialize(
            _summarize_by_day(log.read().join(logged_rids, "rid", "left"))
        )


def _summarize_by_day(log: DataFrame) -> DataFrame:
    return log.groupBy(*DAY_KEY).agg(
        count("*").alias("attempts"),
        count_if(col("logged").isNull()).alias("appended"),
        count_if("cache_hit").alias("hits"),
        count_if(~has_response()).alias("unanswered"),
        F.min("rid").alias("first_rid"),
        F.max("rid").alias("last_rid"),
    )
