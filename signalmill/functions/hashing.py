"""Feature hashing and deterministic, hash-based random sampling.

Random values depend only on the seed and row key, so they are stable across runs, partitionings and task retries.
"""

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    conv,
    lit,
    md5,
    pmod,
    shiftrightunsigned,
    substring,
    xxhash64,
)

from signalmill.functions.columns import ColumnLike
from signalmill.functions.numeric import bin_label


def md5_bucket(text: ColumnLike, num_buckets: int) -> Column:
    """Return the MD5 hash of UTF-8 text, read as an unsigned 128-bit integer, modulo ``num_buckets``."""
    if not 0 < num_buckets < 2**31:
        raise ValueError("buckets must lie between 1 and 2^31 - 1")
    digest = md5(text)
    words = [
        conv(substring(digest, start, 8), 16, 10).cast("long")
        for start in (1, 9, 17, 25)
    ]
    if 2**32 % num_buckets == 0:
        words = words[-1:]
    remainder = lit(0)
    for word in words:
        remainder = (remainder * 2**32 + word) % num_buckets
    return remainder.cast("int")


def random_sort_key(seed: str, *keys: ColumnLike) -> Column:
    """Return a 64-bit hash for sorting rows in pseudorandom order. Different seeds give independent orderings."""
    return xxhash64(lit(seed), *keys)


def uniform(seed: str, *keys: ColumnLike) -> Column:
    """Sample a value uniformly from [0, 1)."""
    return shiftrightunsigned(random_sort_key(seed, *keys), 11) / float(2**53)


def random_below(upper_bound: Column | int, seed: str, *keys: ColumnLike) -> Column:
    """Sample an integer uniformly from 0 to ``upper_bound - 1``."""
    return pmod(random_sort_key(seed, *keys), lit(upper_bound))


def random_choice(weights: Mapping[str, float], seed: str, *keys: ColumnLike) -> Column:
    """Sample a label with probability proportional to its weight. Rows with equal keys get the same label."""
    total_weight = sum(weights.values())
    edges = [edge / total_weight for edge in accumulate(weights.values())][:-1]
    return bin_label(uniform(seed, *keys), edges, list(weights), closed="left")
