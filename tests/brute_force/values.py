"""JSON, number and timestamp parsing, plus row helpers, for the reference implementations."""

import json
import math
import re
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
YEAR_10000_EPOCH_SECONDS = 253402300800
ABSENT = object()


def parse_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return ABSENT


def get(value, *keys):
    for key in keys:
        value = value.get(key, ABSENT) if isinstance(value, dict) else ABSENT
    return value


def string(value):
    return value if isinstance(value, str) else None


def number(value):
    if isinstance(value, str):
        if value in ("true", "false"):
            return float(value == "true")
        if not re.fullmatch(
            r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", value
        ):
            return None
    elif not isinstance(value, (int, float)):
        return None
    return float(value) if math.isfinite(float(value)) else None


def parse_iso_timestamp(value):
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?",
        string(value) or "",
        re.ASCII,
    ):
        return None
    try:
        return datetime.fromisoformat(value).replace(tzinfo=timezone.utc)
    except ValueError:
        return None


def parse_timestamp(value):
    if type(value) in (int, float) and 0 <= value < YEAR_10000_EPOCH_SECONDS:
        return EPOCH + timedelta(
            microseconds=int((Decimal(str(value)) * 10**6).quantize(1, ROUND_HALF_UP))
        )
    return parse_iso_timestamp(value)


def mean(values):
    non_null = [value for value in values if value is not None]
    return sum(non_null) / len(non_null) if non_null else None


def deduplicate(rows, key="msg_id"):
    return list({row[key]: row for row in rows}.values())


def pick(row, *columns, **source_columns):
    return {column: row[source_columns.get(column, column)] for column in columns}


def group_by(rows, key):
    groups = {}
    for row in rows:
        groups.setdefault(key(row), []).append(row)
    return groups


def group_by_series(rows):
    return group_by(rows, lambda row: (row["device_id"], row["sensor"]))


def last_per_key(rows, *key_cols):
    return list(
        {tuple(row[column] for column in key_cols): row for row in rows}.values()
    )
