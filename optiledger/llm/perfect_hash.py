"""Minimal perfect hashing: n distinct keys get the numbers 0 to n-1.

Keys are dealt to shards, and each shard is hashed in a task of its own. A
level is a row of bits, about two for each key; keys that land on a bit alone
keep it, the others go on to the next level. The number of a key is the count
of set bits before its own, over all levels of all shards. A key that was not
in the set gets some number or -1, so callers compare the key they find there.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from optiledger.llm.text import mix
from optiledger.session import ship_package

SHARDS = 64
BITS_PER_KEY = 2


def place(keys: np.ndarray, level: int, size: int | np.ndarray) -> np.ndarray:
    """Where each key lands among the ``size`` bits of a level."""
    salt = np.uint64((0x9E3779B97F4A7C15 * (level + 1)) % (1 << 64))
    return (mix(keys.view(np.uint64) ^ salt) >> np.uint64(33)).astype(np.int64) % size


def levels(keys: np.ndarray) -> list[np.ndarray]:
    """The bits of each level, for distinct keys."""
    found = []
    while len(keys):
        at = place(keys, len(found), BITS_PER_KEY * len(keys))
        alone = np.bincount(at, minlength=BITS_PER_KEY * len(keys)) == 1
        found.append(alone)
        keys = keys[~alone[at]]
    return found


@dataclass
class PerfectHash:
    """Looks keys up; holds about five bits and some ranks for each."""

    bits: np.ndarray
    rank: np.ndarray
    start: np.ndarray
    size: np.ndarray

    @property
    def count(self) -> int:
        return int(self.bits.sum())

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; -1 for keys that were surely not in the set."""
        out = np.full(len(keys), -1, np.int64)
        open_ = np.arange(len(keys))
        for level in range(self.size.shape[1]):
            key = keys[open_]
            shard = key % SHARDS
            size = self.size[shard, level]
            open_, key, shard, size = open_[size > 0], key[size > 0], shard[size > 0], size[size > 0]
            at = self.start[shard, level] + place(key, level, size)
            hit = self.bits[at]
            out[open_[hit]] = self.rank[at[hit]]
            open_ = open_[~hit]
        return out


def perfect_hash(keys: DataFrame) -> PerfectHash:
    """Hash the distinct non-negative numbers in the column ``key``."""
    ship_package(keys.sparkSession)

    def build(shard: pd.DataFrame) -> pd.DataFrame:
        found = levels(shard["key"].to_numpy())
        return pd.DataFrame({"shard": shard["shard"].iloc[0], "level": range(len(found)),
                             "size": [len(b) for b in found], "bits": [np.packbits(b).tobytes() for b in found]})

    rows = keys.select("key").distinct().withColumn("shard", F.col("key") % SHARDS).groupBy("shard").applyInPandas(
        build, "shard long, level int, size long, bits binary").collect()
    shape = (SHARDS, 1 + max((r.level for r in rows), default=0))
    start, size = np.zeros(shape, np.int64), np.zeros(shape, np.int64)
    parts, total = [np.zeros(0, bool)], 0
    for r in rows:
        start[r.shard, r.level], size[r.shard, r.level] = total, r["size"]
        parts.append(np.unpackbits(np.frombuffer(r.bits, np.uint8), count=r["size"]).astype(bool))
        total += r["size"]
    bits = np.concatenate(parts)
    return PerfectHash(bits, (np.cumsum(bits) - bits).astype(np.int32), start, size)
