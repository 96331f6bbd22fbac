"""Validation of user configuration, performed before any data is read."""

import math
import re
from collections.abc import Mapping, Sequence
from typing import Any

from millrace.functions.times import SECOND

Settings = Mapping[str, Any]


class ConfigError(ValueError):
    """Raised when a configuration is invalid."""


def require_keys(config: Any, *keys: str) -> list:
    """Return the values of `keys`, raising `ConfigError` if `config` is not a mapping or a key is missing."""
    if not isinstance(config, Mapping):
        raise ConfigError(f"expected an object, got {config!r}")
    if missing := [key for key in keys if key not in config]:
        raise ConfigError(f"missing {', '.join(map(repr, missing))}")
    return [config[key] for key in keys]


def validate_allowed_keys(config: Any, *keys: str) -> None:
    """Raise `ConfigError` if `config` contains a key that is not in `keys`."""
    require_keys(config)
    for key in config:
        validate_choice(key, keys, "option")


def validate_choice(
    value: Any, choices: Sequence[str] | Mapping[str, Any], label: str
) -> str:
    if not isinstance(value, str) or value not in choices:
        raise ConfigError(
            f"unknown {label} {value!r}; choose from {', '.join(choices)}"
        )
    return value


def validate_number(value: Any, label: str) -> float:
    if (
        isinstance(value, bool)
        or not isinstance(value, (int, float))
        or math.isnan(value)
    ):
        raise ConfigError(f"{label} must be a number, got {value!r}")
    return float(value)


def text(value: Any, label: str) -> str:
    if not isinstance(value, str) or not value:
        raise ConfigError(f"{label} must be a non-empty text, got {value!r}")
    return value


def items(value: Any, label: str, length: int | None = None) -> list:
    """Validate and return a non-empty list, with exactly `length` elements if specified."""
    if (
        not isinstance(value, (list, tuple))
        or not value
        or length not in (None, len(value))
    ):
        raise ConfigError(
            f"{label} must be a list of {length or 'one or more'} elements, got {value!r}"
        )
    return list(value)


def names(value: Any, label: str) -> tuple[str, ...]:
    """Validate a possibly empty list of strings and return it as a tuple."""
    if not isinstance(value, (list, tuple)) or not all(
        isinstance(name, str) for name in value
    ):
        raise ConfigError(f"{label} must be a list of texts, got {value!r}")
    return tuple(value)


def validate_folder_name(value: Any, label: str) -> str:
    """Validate that a table, topic or stream name is safe to use as a path segment."""
    if not isinstance(value, str) or not re.fullmatch(
        r"[A-Za-z0-9][A-Za-z0-9_.-]*", value
    ):
        raise ConfigError(
            f"{label} must consist of letters, digits, '_', '.' and '-', got {value!r}"
        )
    return value


def sample_count(value: Any) -> int:
    return count(value, "samples")


def count(value: Any, unit: str) -> int:
    """Parse a positive integer given as `5` or `"5"`."""
    if not re.fullmatch(r"[0-9]{1,9}", str(value)) or int(value) == 0:
        raise ConfigError(f"expected a positive number of {unit}, got {value!r}")
    return int(value)


def duration_micros(value: Any) -> int:
    """Convert a positive duration in seconds, given as `0.5`, `"5"` or `"5s"`, to microseconds."""
    seconds = value
    if isinstance(value, str) and re.fullmatch(r"[0-9]{1,9}s?", value):
        seconds = int(value.removesuffix("s"))
    if (
        isinstance(seconds, bool)
        or not isinstance(seconds, (int, float))
        or not 1e-6 <= seconds < 1e9
    ):
        raise ConfigError(f"expected a positive number of seconds, got {value!r}")
    return round(seconds * SECOND)
