"""Deterministic pseudorandom noise derived from a secret seed and each sample's key columns.

Task retries and batch replays add the same noise, so averaging multiple copies of the output reveals
nothing. Anyone who knows the seed can subtract the noise: this is obfuscation, not a formal privacy
guarantee.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform_integer(
    seed: str, key_columns: Sequence[str], low: Column, high: Column
) -> Column:
    """Draw a uniformly distributed integer from `low` (inclusive) to `high` (exclusive)."""
    return low + F.pmod(_seeded_hash(seed, key_columns, "integer"), high - low)


def standard_normal(seed: str, key_columns: Sequence[str]) -> Column:
    """Draw from the standard normal distribution using the Box-Muller transform."""
    radius = F.sqrt(-2 * F.log(_uniform_fraction(seed, key_columns, "radius")))
    return radius * F.cos(2 * math.pi * _uniform_fraction(seed, key_columns, "angle"))


def _uniform_fraction(seed: str, key_columns: Sequence[str], salt: str) -> Column:
    return (
        F.shiftrightunsigned(_seeded_hash(seed, key_columns, salt), 11) + 1
    ) / float(2**53)


def _seeded_hash(seed: str, key_columns: Sequence[str], salt: str) -> Column:
    salted_seed = F.lit(f"{salt}:{seed}")
    return F.xxhash64(salted_seed, *key_columns, salted_seed)
