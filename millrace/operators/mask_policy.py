"""Masking policy for the anonymizer. Each entry specifies its method under `name`:

    hider         drops all samples
    skip_n        {"N": 5} keeps samples 5, 10, 15 and so on
    thresholder   {"window": 5, "threshold": [3, 7], "substitution": [3, 7]} replaces out-of-range values;
                  a substitute is a number, "delete", or "mean" for the block mean
    randomizer    {"window": 5, "distribution": {"name": "random", "range": [1, 100]}} adds a random integer
                  (upper bound exclusive); {"name": "win_dist", "std": 1} adds Gaussian noise scaled to the block
    categorizer   {"cats": [0, 10, 20], "labels": ["low", "high"]} returns the label of a right-closed bin, or
                  its index if there are no labels; "out_of_range" is "clamp" or "null";
                  {"cats": {"low": 0, "high": 10, "num": 3}} counts the evenly spaced edges below the value
    null          passes all samples through unchanged

`window` is the number of samples that are emitted together. Methods that replace values drop samples
with no numeric value, while the other methods keep them. Set "keep_nulls" in the entry to override this.
"""

import json
from collections.abc import Mapping
from itertools import pairwise
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace import config
from millrace.config import ConfigError
from millrace.operators.policies import PASS, PASS_THROUGH_NAMES, WITHHOLD, SensorPolicy

THIN = "thin"
THRESHOLD = "threshold"
UNIFORM_NOISE = "uniform_noise"
BLOCK_NOISE = "block_noise"
BINS = "bins"
EVEN_BINS = "even_bins"

DELETE = "delete"
MEAN = "mean"


class MaskPolicy(SensorPolicy):
    COMPONENT = "anonymizer"
    SCHEMA = """
        method string, block bigint, keep_nulls boolean, low double, high double, scale double,
        below struct<action: string, constant: double>, above struct<action: string, constant: double>,
        edges array<double>, n_edges int, labels array<struct<text: string, number: double>>, clamp boolean,
        by_block_statistics boolean
    """
    FLAGS = ("by_block_statistics",)
    OPTIONS = (
        "name",
        "keep_nulls",
        "N",
        "window",
        "threshold",
        "substitution",
        "distribution",
        "cats",
        "labels",
        "out_of_range",
    )

    @classmethod
    def parse_entry(cls, settings: Any) -> dict[str, Any]:
        return _entry(settings)

    @classmethod
    def parse_row(cls) -> Column:
        """Parse policy table rows in a UDF that applies the config validation once per entry."""
        parse_udf = F.arrow_udf(_parse_policy_rows, "entry string, error string")
        parsed = parse_udf("method_name", "window_size", "settings")
        return parsed.withField("entry", F.from_json(parsed["entry"], cls.SCHEMA))

    @property
    def needs_seed(self) -> bool:
        return UNIFORM_NOISE in self.methods or BLOCK_NOISE in self.methods

    @property
    def needs_block_statistics(self) -> bool:
        return "by_block_statistics" in self.flags

    def check_seed(self, seed: str | None) -> None:
        if self.needs_seed and seed in (None, ""):
            raise ConfigError("a policy that adds noise needs a secret seed")


def _entry(settings: Any) -> dict[str, Any]:
    (name,) = config.require_keys(settings, "name")
    fields = {"method": PASS}
    if name not in PASS_THROUGH_NAMES:
        fields = _PARSERS[config.validate_choice(name, _PARSERS, "method")](settings)
    return {
        "keep_nulls": bool(
            settings.get("keep_nulls", fields["method"] in (PASS, THIN))
        ),
        **fields,
    }


def _parse_policy_rows(
    names: pa.Array, windows: pa.Array, further: pa.Array
) -> pa.Array:
    parsed = map(
        _parse_policy_row, names.to_pylist(), windows.to_pylist(), further.to_pylist()
    )
    return pa.array(parsed, pa.struct({"entry": pa.string(), "error": pa.string()}))


def _parse_policy_row(
    name: str | None, window: str | None, further: str | None
) -> tuple[str | None, str | None]:
    """Return `(entry_json, None)` for a valid row, or `(None, error_message)` for an invalid one."""
    try:
        settings = json.loads(further or "{}")
        config.require_keys(settings)
        return json.dumps(_entry({"window": window, **settings, "name": name})), None
    except json.JSONDecodeError as error:
        return None, f"settings are not JSON: {error}"
    except ConfigError as error:
        return None, str(error)


def _parse_thinning(settings: Mapping[str, Any]) -> dict[str, Any]:
    (step,) = config.require_keys(settings, "N")
    return {"method": THIN, "block": config.sample_count(step)}


def _parse_threshold(settings: Mapping[str, Any]) -> dict[str, Any]:
    window, bounds, substitutes = config.require_keys(
        settings, "window", "threshold", "substitution"
    )
    low, high = _parse_range(bounds, "threshold")
    below, above = map(
        _parse_substitute, config.items(substitutes, "substitution", length=2)
    )
    fields = {
        "method": THRESHOLD,
        "block": config.sample_count(window),
        "by_block_statistics": MEAN in substitutes,
    }
    return fields | {"low": low, "high": high, "below": below, "above": above}


def _parse_substitute(choice: Any) -> dict[str, Any]:
    if isinstance(choice, str):
        return {"action": config.validate_choice(choice, (DELETE, MEAN), "substitute")}
    return {"constant": config.validate_number(choice, "a substitute")}


def _noise(settings: Mapping[str, Any]) -> dict[str, Any]:
    window, distribution = config.require_keys(settings, "window", "distribution")
    (name,) = config.require_keys(distribution, "name")
    block_size = config.sample_count(window)
    if (
        config.validate_choice(name, ("random", "win_dist"), "distribution")
        == "win_dist"
    ):
        scale = config.validate_number(distribution.get("std", 1), "std")
        return {
            "method": BLOCK_NOISE,
            "block": block_size,
            "scale": scale,
            "by_block_statistics": True,
        }
    low, high = _parse_range(*config.require_keys(distribution, "range"), "range")
    if low == high or not (low.is_integer() and high.is_integer()):
        raise ConfigError("range must be two different whole numbers")
    return {"method": UNIFORM_NOISE, "block": block_size, "low": low, "high": high}


def _parse_bins(settings: Mapping[str, Any]) -> dict[str, Any]:
    (bin_spec,) = config.require_keys(settings, "cats")
    if isinstance(bin_spec, Mapping):
        return _parse_even_bins(bin_spec)
    edges = [
        config.validate_number(edge, "an edge")
        for edge in config.items(bin_spec, "cats")
    ]
    if len(edges) < 2 or any(left > right for left, right in pairwise(edges)):
        raise ConfigError("cats must be two or more rising edges")
    labels = config.items(
        settings.get("labels") or list(range(len(edges) - 1)), "labels", len(edges) - 1
    )
    out_of_range = config.validate_choice(
        settings.get("out_of_range", "clamp"), ("clamp", "null"), "out_of_range"
    )
    return {
        "method": BINS,
        "edges": edges,
        "labels": [_parse_label(label) for label in labels],
        "clamp": out_of_range == "clamp",
    }


def _parse_label(label: Any) -> dict[str, Any]:
    return {
        "text": str(label),
        "number": (
            None if isinstance(label, str) else config.validate_number(label, "a label")
        ),
    }


def _parse_even_bins(bin_spec: Mapping[str, Any]) -> dict[str, Any]:
    low, high, n_edges = config.require_keys(bin_spec, "low", "high", "num")
    low, high = _parse_range([low, high], "cats")
    if low == high or config.sample_count(n_edges) < 2:
        raise ConfigError("evenly spaced bins need two or more different edges")
    return {"method": EVEN_BINS, "low": low, "high": high, "n_edges": int(n_edges)}


def _parse_range(bounds: Any, field_name: str) -> tuple[float, float]:
    low, high = (
        config.validate_number(bound, field_name)
        for bound in config.items(bounds, field_name, length=2)
    )
    if low > high:
        raise ConfigError(f"{field_name} must give its lower end first")
    return low, high


_PARSERS = {
    "hider": lambda _: {"method": WITHHOLD},
    "skip_n": _parse_thinning,
    "skipN": _parse_thinning,
    "thresholder": _parse_threshold,
    "randomizer": _noise,
    "categorizer": _parse_bins,
}
