"""Seeded draws derived from a row's key, identical on every run and every engine.

A key-derived draw replaces ``rand()``: it is reproducible, does not depend on
partitioning, and does not block predicate pushdown.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillsight.functions.parse import _col

# Park-Miller style multiplier and a prime modulus for the key hash.
KEY_HASH_MODULUS = 1000003
KEY_HASH_MULTIPLIER = 48271


def key_hash(key, seed: int) -> Column:
    """((key mod 1000003) * 48271 + seed) mod 1000003, always non-negative."""
    k = F.pmod(_col(key).cast("long"), F.lit(KEY_HASH_MODULUS))
    return F.pmod(k * F.lit(KEY_HASH_MULTIPLIER) + F.lit(seed), F.lit(KEY_HASH_MODULUS))


def key_draw(key, seed: int, buckets: int) -> Column:
    """A value in 0..buckets-1 drawn from the key."""
    return F.pmod(key_hash(key, seed), F.lit(buckets))


def train_test_label(key, seed: int = 42, train_percent: int = 80) -> Column:
    """'train' for about ``train_percent`` percent of keys, else 'test'."""
    return F.when(key_draw(key, seed, 100) < train_percent, F.lit("train")).otherwise(F.lit("test"))
