"""Session storage, with one row per session identity and one row per cookie."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull, struct

from crawlframe.keys import SESSION_KEY
from crawlframe.operators.proxy.cookies import WRITE_ORDER, latest_cookie_writes
from crawlframe.operators.proxy.sessions import SessionState, as_sessions, as_state
from crawlframe.settings import ConfigError
from crawlframe.sources.scratch import materialize
from crawlframe.sources.state import StateTable, keep_latest

# Location of the store rebuilt from the log, relative to a job's output folder.
RESTORED_SESSIONS_TABLE = "restored_sessions"


class SessionStore:
    """Persists user agents, proxies and cookies across batches and restarts.

    Identity and cookie rows share one table so that saves and expiry are atomic. The table is
    bucketed by session, so joining a batch to it does not shuffle the stored sessions.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        merge_fn = keep_latest("identity.requests", *WRITE_ORDER)
        self.table = StateTable(
            spark, path, SESSION_KEY, merge_fn, subkey=["host", "name"]
        )

    @classmethod
    def checked(cls, spark: SparkSession, path: str) -> SessionStore:
        """Open and validate an existing store, raising `ConfigError` if it is missing or corrupt."""
        store = cls(spark, path)
        try:
            df = store.table.read().select(*SESSION_KEY, "identity", "name", "value")
            df.write.format("noop").mode("append").save()
        except (
            OSError,
            ValueError,
            LookupError,
            PySparkException,
            Py4JJavaError,
        ) as error:
            raise ConfigError(f"the sessions in {path} are unreadable") from error
        return store

    @classmethod
    def for_restart(
        cls, spark: SparkSession, output_dir: str, store_dir: str | None
    ) -> SessionStore | None:
        """Return the store in `store_dir` if given, else one restored to `output_dir`, else None."""
        restored_path = f"{output_dir}/{RESTORED_SESSIONS_TABLE}"
        if store_dir is None and not cls(spark, restored_path).table.exists():
            return None
        return cls.checked(spark, restored_path if store_dir is None else store_dir)

    def read(self, requests_df: DataFrame | None = None) -> SessionState | None:
        """Read all sessions, or only those in `requests_df`. Return None before the first save."""
        if not self.table.exists():
            return None
        df = (
            self.table.read()
            if requests_df is None
            else materialize(self.table.matching(requests_df))
        )
        return SessionState(
            df.filter(isnull("name")).select(*SESSION_KEY, "identity.*"),
            df.filter(isnotnull("name")).drop("identity"),
        )

    def sessions(self) -> DataFrame:
        """Return one row per session, with its typed cookies and full proxy URL."""
        return as_sessions(self.read())

    def save(self, state: SessionState, label: str) -> None:
        """Upsert session state into the store. Idempotent per label."""
        self.table.merge(
            _state_to_rows(state._replace(cookies=latest_cookie_writes(state.cookies))),
            label,
        )

    def replace(self, sessions_df: DataFrame) -> None:
        """Overwrite the store with rows in the `sessions` schema. Later requests take precedence."""
        self.table.replace(_state_to_rows(as_state(sessions_df)))

    def drop(self, condition: Column) -> None:
        """Delete the sessions whose identity matches `condition`, along with their cookies."""
        to_delete_df = self.read().identities.filter(condition)
        self.table.replace(
            self.table.read().join(to_delete_df, list(SESSION_KEY), "anti")
        )


def _state_to_rows(state: SessionState) -> DataFrame:
    identity = struct(*state.identities.drop(*SESSION_KEY).columns).alias("identity")
    return state.identities.select(*SESSION_KEY, identity).unionByName(
        state.cookies, True
    )
