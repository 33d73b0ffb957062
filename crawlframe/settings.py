"""Proxy job settings, validated on construction so that a misconfigured job fails fast."""

from __future__ import annotations

import re
import tomllib
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field, fields
from pathlib import Path

UA_TYPES = ("desktop", "mobile")

_HEADER_NAME_PATTERN = re.compile(r"[A-Za-z0-9!#$%&'*+.^_`|~-]+")
_DURATION_PATTERN = re.compile(r"[0-9]+ (second|minute|hour|day|week)s?")


class ConfigError(ValueError):
    """Raised for an invalid setting, rule, pattern, filter or pool. Lists every error found."""


def raise_if_invalid(subject: str, errors: Iterable[str]) -> None:
    """Raise a single `ConfigError` listing all validation errors, if there are any."""
    errors = list(errors)
    if errors:
        raise ConfigError(f"invalid {subject}: " + "; ".join(errors))


def _check_boolean_flags(settings) -> list[str]:
    return [
        f"{setting.name} must be true or false"
        for setting in fields(settings)
        if setting.type == "bool"
        and not isinstance(getattr(settings, setting.name), bool)
    ]


@dataclass(frozen=True)
class RequestDefaults:
    """Default options for requests without control headers.

    A `max_age_s` of 0 never accepts a cached response, and None accepts one of any age.
    """

    force_ua: bool = True
    ua_type: str = "desktop"
    use_proxy: bool = True
    session_id: str | None = None
    sticky_ua: bool = True
    sticky_cookies: bool = True
    max_age_s: int | None = None
    serve_failures: bool = False

    def __post_init__(self) -> None:
        errors = _check_boolean_flags(self)
        if self.ua_type not in UA_TYPES:
            errors.append(f"ua_type must be one of {', '.join(UA_TYPES)}")
        if not isinstance(self.session_id, str | None):
            errors.append("session_id must be text")
        if self.max_age_s is not None and (
            type(self.max_age_s) is not int or self.max_age_s < 0
        ):
            errors.append("max_age_s must be a whole number of seconds, 0 or more")
        raise_if_invalid("request defaults", errors)


@dataclass(frozen=True)
class ControlHeaders:
    """Names of the request headers that control the proxy and of the response header it adds.

    Headers that start with `prefix` are never forwarded to the target site.
    """

    prefix: str = "X-CP"
    ua_type: str = "X-CP-UA-Type"
    session_id: str = "X-CP-Session-ID"
    sticky_ua: str = "X-CP-Sticky-UA"
    sticky_cookies: str = "X-CP-Sticky-Cookies"
    max_age_s: str = "X-CP-Cache-Freshness"
    serve_failures: str = "X-CP-Cache-Serve-Failures"
    gid: str = "X-CP-GID"

    def __post_init__(self) -> None:
        header_names = asdict(self)
        errors = [
            f"{option} is not a header name: {name!r}"
            for option, name in header_names.items()
            if not (isinstance(name, str) and _HEADER_NAME_PATTERN.fullmatch(name))
        ]
        if len({str(name).lower() for name in header_names.values()}) < len(
            header_names
        ):
            errors.append("two options share a header name")
        raise_if_invalid("control headers", errors)


@dataclass(frozen=True)
class ProxySettings:
    """Top-level proxy job settings. `seed` makes proxy and user-agent sampling reproducible."""

    defaults: RequestDefaults = field(default_factory=RequestDefaults)
    headers: ControlHeaders = field(default_factory=ControlHeaders)
    seed: int = 0
    cache_enabled: bool = True
    log_enabled: bool = True
    sessions_enabled: bool = True

    def __post_init__(self) -> None:
        errors = _check_boolean_flags(self)
        if type(self.seed) is not int:
            errors.append("seed must be a whole number")
        raise_if_invalid("settings", errors)

    @classmethod
    def from_file(cls, path: str | Path) -> ProxySettings:
        """Load a TOML file with top-level settings and `[defaults]` and `[headers]` sections."""
        values = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        values["defaults"] = _build_section(RequestDefaults, values.get("defaults", {}))
        values["headers"] = _build_section(ControlHeaders, values.get("headers", {}))
        return _build_section(cls, values)


@dataclass(frozen=True)
class StreamSettings:
    """Settings for replaying stored tables through a streaming job.

    Each micro-batch reads about `batch_bytes`. There are at least `min_batches`, and the batch size
    grows to stay within `max_batches`, which bounds how often a job's state is rewritten.

    Spark fixes `state_partitions` when a job first starts; the default is one per cluster core.
    State is stored in RocksDB unless `state_on_disk` is False. `lateness` is the watermark delay,
    such as '3 days': windowed jobs drop rows that arrive later than that and evict older state.
    """

    batch_bytes: int = 2**30
    min_batches: int = 3
    max_batches: int = 32
    state_partitions: int | None = None
    state_on_disk: bool = True
    lateness: str | None = None

    def __post_init__(self) -> None:
        int_settings = {
            n: getattr(self, n) for n in ("batch_bytes", "min_batches", "max_batches")
        }
        if self.state_partitions is not None:
            int_settings["state_partitions"] = self.state_partitions
        errors = [
            f"{name} must be a whole number, 1 or more"
            for name, value in int_settings.items()
            if type(value) is not int or value < 1
        ]
        if self.lateness is not None and not _DURATION_PATTERN.fullmatch(
            str(self.lateness)
        ):
            errors.append("lateness must be a duration such as '3 days'")
        raise_if_invalid("stream settings", errors + _check_boolean_flags(self))

    @classmethod
    def of(cls, values: Mapping[str, object]) -> StreamSettings:
        """Build settings from a mapping, raising `ConfigError` for unknown keys."""
        return _build_section(cls, values)


def _build_section(section_cls: type, values: Mapping[str, object]):
    field_names = {setting.name for setting in fields(section_cls)}
    raise_if_invalid(
        "settings",
        (f"unknown setting {name!r}" for name in values if name not in field_names),
    )
    return section_cls(**values)


DEFAULT_SETTINGS = ProxySettings()
DEFAULT_STREAM = StreamSettings()
