"""Repeatable train / test assignment from a row key.

``u`` is the first 8 hexadecimal digits of ``md5('<seed>:<key>')`` divided by
2^32, so a row's side depends only on its key, never on partitioning or
row order.  Rows with ``u < train_fraction`` are training rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 123
DEFAULT_TRAIN_FRACTION = 0.8


def holdout_hash(key: Column, seed: int = DEFAULT_SEED) -> Column:
    """A whole number from 0 to 2^32 - 1 that depends on seed and key alone."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def holdout_u(key: Column, seed: int = DEFAULT_SEED) -> Column:
    return holdout_hash(key, seed) / F.lit(4294967296.0)


def in_train(key: Column, seed: int = DEFAULT_SEED,
             train_fraction: float = DEFAULT_TRAIN_FRACTION) -> Column:
    return holdout_u(key, seed) < F.lit(train_fraction)
