"""Deterministic random values derived from a seed and a row key.

``rand(seed)`` depends on partitioning and row order, so task retries or a different file layout change its output.
These functions hash the key instead. ``salt`` keeps values independent across steps that share a seed.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    cos,
    floor,
    lit,
    log,
    shiftrightunsigned,
    sqrt,
    xxhash64,
)

DEFAULT_SEED = 42
_MANTISSA_BITS = 53


def uniform(seed: int, salt: str, *key_cols: Column) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    key_hash = xxhash64(lit(seed), lit(salt), *key_cols)
    return shiftrightunsigned(key_hash, 64 - _MANTISSA_BITS) / float(2**_MANTISSA_BITS)


def uniform_int(
    upper_bound: Column | int, seed: int, salt: str, *key_cols: Column
) -> Column:
    """Return a uniformly distributed integer in ``[0, upper_bound)``."""
    return floor(uniform(seed, salt, *key_cols) * upper_bound)


def standard_normal(seed: int, salt: str, *key_cols: Column) -> Column:
    """Return a standard normal double using the Box-Muller transform."""
    radius = sqrt(-2.0 * log(1.0 - uniform(seed, f"{salt} radius", *key_cols)))
    return radius * cos(2 * math.pi * uniform(seed, f"{salt} angle", *key_cols))
