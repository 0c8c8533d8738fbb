"""Deterministic pseudorandom values derived from a seed and a row key.

Unlike ``rand``, they are unaffected by row order, partitioning or task retries. Each caller passes
its own salt, so the rows sampled by one step are independent of those sampled by the next.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def random_key(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a pseudorandom 64-bit integer, collision-free for a single 64-bit key."""
    return F.xxhash64(F.lit(f"{seed}:{salt}"), *keys)


def uniform(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a pseudorandom double uniformly distributed in [0, 1)."""
    return F.shiftrightunsigned(random_key(seed, salt, *keys), 11) * 2.0**-53
