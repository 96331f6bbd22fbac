"""Reference implementations of the jobs that validate and classify facts."""

from collections import Counter

from tests.brute_force import values as v

LEVELS = ("vibration_level_1", "vibration_level_2", "vibration_level_3")
LIMITS = {"1": (41, 41, 201), "2": (61, 61, 301), "3": (201, 401, 361)}


def _is_text(value):
    return isinstance(value, str)


WORKPIECE_FIELDS = dict.fromkeys(
    ("id", "machine_id", "quality_class", "timestamp"), _is_text
)
WORKPIECE_FIELDS |= dict.fromkeys(
    LEVELS, lambda value: type(value) is int and -(2**31) <= value < 2**31
)
PRODUCT_FIELDS = dict.fromkeys(("id", "category", "status", "timestamp"), _is_text)
PRODUCT_FIELDS |= {"price": lambda value: type(value) in (int, float)}
FIELDS_BY_TOPIC = {
    "inspection-a": WORKPIECE_FIELDS,
    "inspection-b": WORKPIECE_FIELDS,
    "products": PRODUCT_FIELDS,
}


def _check(message):
    schema = FIELDS_BY_TOPIC.get(message["topic"])
    fact = v.parse_json(message["payload"])
    if not schema or not isinstance(fact, dict):
        return "bad_json" if schema else "unrouted", None
    if schema.keys() - fact.keys():
        return "missing_field", min(schema.keys() - fact.keys())
    if fact.keys() - schema.keys():
        return "extra_field", min(fact.keys() - schema.keys())
    type_mismatches = [
        name
        for name, value in fact.items()
        if value is not None and not schema[name](value)
    ]
    return ("bad_type", min(type_mismatches)) if type_mismatches else ("ok", None)


def valid_facts(landing, schema):
    messages = (
        row
        for row in v.deduplicate(landing["fact_messages"])
        if FIELDS_BY_TOPIC.get(row["topic"]) is schema
    )
    return [
        row | v.parse_json(row["payload"]) for row in messages if _check(row)[0] == "ok"
    ]


def _grade(workpiece):
    levels = [workpiece[name] for name in LEVELS]
    limits = LIMITS.get(workpiece["machine_id"])
    if (
        not limits
        or None in levels
        or any(abs(level) == limit for level, limit in zip(levels, limits))
    ):
        return None
    return ["A", "B", "C", None][
        sum(abs(level) > limit for level, limit in zip(levels, limits))
    ]


def fact_validation(landing):
    for message in v.deduplicate(landing["fact_messages"]):
        yield v.pick(message, "msg_id", "topic") | dict(
            zip(("status", "field"), _check(message))
        )


def workpiece_grading(landing):
    for workpiece in valid_facts(landing, WORKPIECE_FIELDS):
        yield v.pick(
            workpiece,
            "msg_id",
            "topic",
            "workpiece_id",
            "machine_id",
            workpiece_id="id",
        ) | {
            "ts": v.parse_iso_timestamp(workpiece["timestamp"]),
            "quality_class": _grade(workpiece) or workpiece["quality_class"],
            "graded": _grade(workpiece) is not None,
        }


def quality_yield(landing):
    inspections = (
        row
        for row in workpiece_grading(landing)
        if None not in (row["workpiece_id"], row["machine_id"], row["ts"])
    )
    by_machine_hour = v.group_by(
        v.last_per_key(inspections, "workpiece_id"),
        lambda row: (
            row["machine_id"],
            row["ts"].replace(minute=0, second=0, microsecond=0),
        ),
    )
    for (machine, hour), rows in by_machine_hour.items():
        grades = Counter(
            row["quality_class"] if row["graded"] else None for row in rows
        )
        counts = {
            "n_workpieces": len(rows),
            "n_a": grades["A"],
            "n_b": grades["B"],
            "n_c": grades["C"],
            "n_ungraded": grades[None],
        }
        yield {
            "machine_id": machine,
            "hour_start": hour,
            **counts,
            "yield_share": grades["A"] / len(rows),
        }


def _matching_rules(product):
    """Map each matching rule to the status it sets, highest priority first."""
    price = product["price"]
    rules = [
        (
            "unsaleable",
            "blocked",
            (price is not None and price <= 0) or product["status"] == "returned",
        ),
        ("spare", "stock", product["category"] == "spare"),
        ("expensive", "review", price is not None and price > 500),
    ]
    return {name: status for name, status, matches in rules if matches}


def product_rules(landing):
    for product in valid_facts(landing, PRODUCT_FIELDS):
        price = v.number(product["price"])
        fired_rules = _matching_rules(product)
        yield v.pick(product, "msg_id", "product_id", "category", product_id="id") | {
            "price": (
                0.9 * price if "spare" in fired_rules and price is not None else price
            ),
            "status": next(iter(fired_rules.values()), product["status"]),
            "n_fired": len(fired_rules),
        }


def rule_fan_in(landing):
    fact_counts = Counter()
    for workpiece in valid_facts(landing, WORKPIECE_FIELDS):
        rule = (
            _grade(workpiece)
            and f"machine {workpiece['machine_id']}, grade {_grade(workpiece)}"
        )
        fact_counts[workpiece["topic"], "graded-workpieces", rule] += 1
    for product in valid_facts(landing, PRODUCT_FIELDS):
        fact_counts.update(
            ("products", "checked-products", rule)
            for rule in _matching_rules(product) or [None]
        )
    return [
        dict(zip(("input_topic", "output_topic", "rule"), key), n_facts=n)
        for key, n in fact_counts.items()
    ]
