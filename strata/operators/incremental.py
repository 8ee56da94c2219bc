"""Incremental selection and keyed maintenance of stage tables.

The stage table is large and the daily batch is small. When the batch has a
proven size bound, both maintenance strategies run without shuffling the
target: its rows stream once through a broadcast anti join against the batch
keys, and only the (at most batch-sized) matched rows are joined back. Above the
bound the plan falls back to a shuffled full outer join, which adaptive
execution can split on skew. Either way the target is only read, never modified
in place; the caller publishes the result as a new version.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.contracts import SchemaDrift

# Broadcast the batch only when its estimated size is at most this many bytes.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
# Target size of the files a merge writes. A target smaller than this is
# merged by one shuffled join: two broadcast builds would cost more than
# shuffling it.
TARGET_FILE_BYTES = 128 * 1024 * 1024


@dataclass(frozen=True)
class BatchSize:
    """Row count and estimated bytes of a batch, measured before joining."""

    rows: int
    bytes: int

    def broadcastable(self, limit: int = DEFAULT_BROADCAST_BYTES) -> bool:
        return self.bytes <= limit


def batch_size(rows: int, key_bytes: int) -> BatchSize:
    """Size of the key side a merge would broadcast: the keys plus row overhead."""
    return BatchSize(rows, int(key_bytes) + 32 * int(rows))


def high_water_mark(df: DataFrame | None, column: str):
    """Maximum of ``column`` as a scalar; None for a missing or empty table."""
    if df is None:
        return None
    return df.agg(F.max(column).alias("m")).first()["m"]


def incremental_filter_strict(src: DataFrame, mark, column: str, target_exists: bool) -> DataFrame:
    """Rows later than the target's mark.

    A missing target means no filter. An existing but empty target has no mark,
    and a comparison with NULL keeps nothing.
    """
    if not target_exists:
        return src
    if mark is None:
        return src.where(F.lit(False))
    return src.where(F.col(column) > _literal(mark))


def incremental_filter_floor(
    src: DataFrame, mark, column: str, target_exists: bool, floor: Column
) -> DataFrame:
    """Rows later than the target's mark, or than ``floor`` when the target is empty."""
    if not target_exists:
        return src
    bound = _literal(mark) if mark is not None else floor
    return src.where(F.col(column) > bound)


def _literal(value) -> Column:
    if isinstance(value, Column):
        return value
    return F.lit(value)


def _file_count(target_bytes: int | None, size: BatchSize | None) -> int | None:
    if target_bytes is None:
        return None
    total = target_bytes + (size.bytes if size else 0)
    return max(1, math.ceil(total / TARGET_FILE_BYTES))


def _use_broadcast(size: BatchSize | None, limit: int, target_bytes: int | None) -> bool:
    if size is None or not size.broadcastable(limit):
        return False
    return target_bytes is None or target_bytes > TARGET_FILE_BYTES


def _compact(df: DataFrame, files: int | None) -> DataFrame:
    """Bound the number of output files of a map-only plan without a shuffle."""
    return df.coalesce(files) if files else df


def merge_upsert(
    target: DataFrame | None,
    batch: DataFrame,
    key: list[str],
    preserve: tuple[str, ...] = (),
    size: BatchSize | None = None,
    broadcast_limit: int = DEFAULT_BROADCAST_BYTES,
    target_bytes: int | None = None,
) -> DataFrame:
    """Update matched keys except ``preserve``, insert new keys, keep the rest.

    Matched keys take every column from the batch, NULLs included (no
    coalescing with the old value); preserved columns keep the target's value,
    even when it is NULL. Batch keys must be unique and non-NULL.
    """
    if target is None:
        return batch
    cols = target.columns
    batch = batch.select(*cols)
    if _use_broadcast(size, broadcast_limit, target_bytes):
        keys = F.broadcast(batch.select(*key))
        untouched = target.join(keys, key, "left_anti")
        if preserve:
            # At most one target row per batch key (the target's key is unique),
            # so ``prior`` is bounded by the batch and safe to broadcast.
            prior = target.join(keys, key, "left_semi").select(
                *key, F.lit(True).alias("__matched"), *[F.col(c).alias(f"__old_{c}") for c in preserve]
            )
            matched = F.coalesce(F.col("__matched"), F.lit(False))
            updated = batch.join(F.broadcast(prior), key, "left").select(
                *[
                    F.when(matched, F.col(f"__old_{c}")).otherwise(F.col(c)).alias(c)
                    if c in preserve
                    else F.col(c)
                    for c in cols
                ]
            )
        else:
            updated = batch
        merged = untouched.select(*cols).unionByName(updated)
        return _compact(merged, _file_count(target_bytes, size))
    t = target.withColumn("__in_target", F.lit(True))
    s = batch.select(
        *[F.col(c) if c in key else F.col(c).alias(f"__new_{c}") for c in cols]
    ).withColumn("__in_batch", F.lit(True))
    joined = t.join(s, key, "full")
    in_batch = F.coalesce(F.col("__in_batch"), F.lit(False))
    in_target = F.coalesce(F.col("__in_target"), F.lit(False))
    out = []
    for c in cols:
        if c in key:
            out.append(F.col(c))
        elif c in preserve:
            out.append(F.when(in_target, F.col(c)).otherwise(F.col(f"__new_{c}")).alias(c))
        else:
            out.append(F.when(in_batch, F.col(f"__new_{c}")).otherwise(F.col(c)).alias(c))
    return joined.select(*out)


def _all_present(key: list[str]) -> Column:
    cond = F.lit(True)
    for k in key:
        cond = cond & F.col(k).isNotNull()
    return cond


def delete_insert_upsert(
    target: DataFrame | None,
    batch: DataFrame,
    key: list[str],
    size: BatchSize | None = None,
    broadcast_limit: int = DEFAULT_BROADCAST_BYTES,
    target_bytes: int | None = None,
) -> DataFrame:
    """Replace whole rows by key: target rows whose key is in the batch go, batch rows come in."""
    if target is None:
        return batch
    batch = batch.select(*target.columns)
    keys = batch.select(*key).where(_all_present(key))
    if _use_broadcast(size, broadcast_limit, target_bytes):
        keys = F.broadcast(keys)
        kept = target.join(keys, key, "left_anti")
        return _compact(kept.unionByName(batch), _file_count(target_bytes, size))
    kept = target.join(keys.distinct(), key, "left_anti")
    return kept.unionByName(batch)


def upsert_schema_guard(target: DataFrame | None, batch: DataFrame, policy: str) -> DataFrame:
    """Line a drifted batch up with the target's columns, or fail.

    ``fail``: any added or removed column raises ``SchemaDrift``.
    ``ignore``: added columns are dropped; a removed column still fails, since
    the target would need a value for it.
    """
    if target is None:
        return batch
    have, want = batch.columns, target.columns
    added = [c for c in have if c not in want]
    removed = [c for c in want if c not in have]
    if policy == "fail" and (added or removed):
        raise SchemaDrift("schema", [f"added {c}" for c in added] + [f"removed {c}" for c in removed])
    if policy == "ignore":
        if removed:
            raise SchemaDrift("schema", [f"removed {c}" for c in removed])
        return batch.select(*want)
    if policy != "fail":
        raise ValueError(f"unknown schema policy {policy!r}")
    return batch.select(*want)
