"""Versioned Parquet tables with atomic publishing.

A table is a folder of versions::

    <root>/<layer>/<name>/data/<tag>-<attempt>/     Parquet files of one write
    <root>/<layer>/<name>/_commits/<tag>-<attempt>.json

A version becomes visible only when its commit record exists, and the record is
written after Spark has committed every file of the write. A job stopped at any
point therefore leaves the previous version readable, and a failed write is
removed by the run that made it. ``replace`` versions hold the whole table;
``append`` versions add rows to the last replace version (or to nothing), one
version per tag, so rerunning an append with the same tag cannot double rows.

Older versions stay readable by tag, which gives as-of reads of any table.
Parquet tables cannot be updated in place; a keyed merge computes the next state
and publishes it as a new version. Where a catalog supports ``MERGE INTO`` the
same operators can feed ``DataFrame.mergeInto`` instead.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sources.fs import Files

COMMITS = "_commits"
DATA = "data"
#: In files that several versions share: the tag that brought a row in, and the one that replaced it.
SINCE, UNTIL = "__since", "__until"


@dataclass(frozen=True)
class Commit:
    tag: str
    attempt: str
    mode: str
    path: str
    schema: T.StructType
    stats: dict = field(default_factory=dict)

    @property
    def name(self) -> str:
        return f"{self.tag}-{self.attempt}"

    @property
    def parts(self) -> dict[str, str]:
        """Folder of each part, for a version written in parts."""
        return self.stats.get("parts", {})

    @property
    def paths(self) -> list[str]:
        return sorted(self.parts.values()) or [self.path]


class PublishInterrupted(RuntimeError):
    """Raised by an interrupt hook to stop a job part-way through a write."""


class TableStore:
    """Publishes and reads the versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = Files(spark)
        # Commit records seen or written by this process, per table folder.
        # A table has one writer, so the cache only grows by our own commits.
        self._commit_cache: dict[str, dict[str, Commit]] = {}
        self._lock = threading.Lock()
        # Called as hook(event, layer, name, tag) with event "written" (files
        # written, commit record not yet) or "committed"; may raise to stop.
        self.hooks: list[Callable[[str, str, str, str], None]] = []

    # -- paths --------------------------------------------------------------
    def table_path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def _fire(self, event: str, layer: str, name: str, tag: str) -> None:
        for hook in list(self.hooks):
            hook(event, layer, name, tag)

    # -- writing ------------------------------------------------------------
    def publish(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        tag: str,
        mode: str = "replace",
        metrics: dict[str, Column] | None = None,
        extra: dict | None = None,
    ) -> Commit:
        """Write ``df`` as a new version and commit it.

        ``metrics`` are aggregates computed while the rows are written (one
        pass, no extra job) and stored in the commit record with ``extra``.
        """
        if mode not in ("replace", "append"):
            raise ValueError(f"unknown publish mode {mode!r}")
        attempt = uuid.uuid4().hex[:12]
        base = self.table_path(layer, name)
        data_path = f"{base}/{DATA}/{tag}-{attempt}"
        observed = df
        obs = None
        if metrics:
            obs = Observation(f"publish_{uuid.uuid4().hex[:8]}")
            observed = df.observe(obs, *[c.alias(k) for k, c in metrics.items()])
        try:
            observed.write.mode("errorifexists").parquet(data_path)
            self._fire("written", layer, name, tag)
        except BaseException:
            self.files.delete_tree(data_path)
            raise
        stats = dict(obs.get) if obs is not None else {}
        stats = {k: _jsonable(v) for k, v in stats.items()}
        if extra:
            stats.update(extra)
        record = {
            "tag": tag,
            "attempt": attempt,
            "mode": mode,
            "schema": df.schema.json(),
            "stats": stats,
        }
        self.files.write_text(f"{base}/{COMMITS}/{tag}-{attempt}.json", json.dumps(record))
        commit = Commit(tag, attempt, mode, data_path, df.schema, stats)
        with self._lock:
            self._load_commits(base).setdefault(f"{tag}-{attempt}.json", commit)
        self._fire("committed", layer, name, tag)
        return commit

    def publish_many(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        tag_column: str,
        tags: list[str],
        stats: dict[str, dict],
        mode: str = "replace",
    ) -> list[Commit]:
        """Write several versions in one job, one per value of ``tag_column``.

        The rows are written once, partitioned by tag; each tag then gets its
        own commit record pointing at its partition (an empty folder for a tag
        without rows), in tag order. Every version is published as if written
        alone, but the input is scanned and the plan compiled only once.
        """
        attempt = uuid.uuid4().hex[:12]
        base = self.table_path(layer, name)
        data_path = f"{base}/{DATA}/many-{attempt}"
        try:
            df.write.mode("errorifexists").partitionBy(tag_column).parquet(data_path)
        except BaseException:
            self.files.delete_tree(data_path)
            raise
        schema = df.drop(tag_column).schema
        commits = []
        for tag in sorted(tags):
            path = f"{data_path}/{tag_column}={tag}"
            if not self.files.exists(path):
                self.files.mkdirs(path)
            self._fire("written", layer, name, tag)
            record = {
                "tag": tag,
                "attempt": attempt,
                "mode": mode,
                "schema": schema.json(),
                "stats": stats.get(tag, {}),
                "path": path,
            }
            self.files.write_text(f"{base}/{COMMITS}/{tag}-{attempt}.json", json.dumps(record))
            commit = Commit(tag, attempt, mode, path, schema, stats.get(tag, {}))
            with self._lock:
                self._load_commits(base).setdefault(f"{tag}-{attempt}.json", commit)
            self._fire("committed", layer, name, tag)
            commits.append(commit)
        return commits

    def publish_parts(self, df: DataFrame, layer: str, name: str, tag: str, part: str, keep: dict[str, str], extra: dict | None = None) -> Commit:
        """A new version from rewritten parts, one for each value of column ``part``, and folders kept as they are.

        ``keep`` maps the values of the parts that stay to their folders, as ``Commit.parts``
        of an earlier version names them.
        """
        attempt = uuid.uuid4().hex[:12]
        base = self.table_path(layer, name)
        data_path = f"{base}/{DATA}/{tag}-{attempt}"
        try:
            df.write.mode("errorifexists").partitionBy(part).parquet(data_path)
            self._fire("written", layer, name, tag)
        except BaseException:
            self.files.delete_tree(data_path)
            raise
        written = {n.split("=", 1)[1]: f"{data_path}/{n}" for n in self.files.list_names(data_path) if n.startswith(f"{part}=")}
        schema, stats = df.drop(part).schema, {**(extra or {}), "parts": {**keep, **written}}
        record = {"tag": tag, "attempt": attempt, "mode": "replace", "schema": schema.json(), "stats": stats}
        self.files.write_text(f"{base}/{COMMITS}/{tag}-{attempt}.json", json.dumps(record))
        commit = Commit(tag, attempt, "replace", data_path, schema, stats)
        with self._lock:
            self._load_commits(base).setdefault(f"{tag}-{attempt}.json", commit)
        self._fire("committed", layer, name, tag)
        return commit

    def publish_successive(self, df: DataFrame, layer: str, name: str, stats: dict[str, dict]) -> list[Commit]:
        """Several versions that follow one another, from rows that are written once.

        ``df`` holds every row of any version, with the tag that brought it in column ``SINCE``
        and the tag that replaced it, or null, in ``UNTIL``. The versions, one per tag in
        ``stats``, share the files, and each reads the rows that it held. So many small changes
        of a large table cost one write of it. The rows of each version are counted into its record.
        """
        attempt = uuid.uuid4().hex[:12]
        base = self.table_path(layer, name)
        data_path = f"{base}/{DATA}/successive-{attempt}"
        try:
            df.write.mode("errorifexists").parquet(data_path)
        except BaseException:
            self.files.delete_tree(data_path)
            raise
        moves = self.spark.read.schema(df.schema).parquet(data_path).selectExpr(f"stack(2, {SINCE}, 1, {UNTIL}, -1) AS (tag, n)")
        moved = moves.where("tag IS NOT NULL").groupBy("tag").agg(F.sum("n")).collect()
        schema = df.drop(SINCE, UNTIL).schema
        commits = []
        for tag in sorted(stats):
            self._fire("written", layer, name, tag)
            own = {**stats[tag], "rows": sum(n for t, n in moved if t <= tag), "held_at": tag}
            record = {"tag": tag, "attempt": attempt, "mode": "replace", "schema": schema.json(), "stats": own, "path": data_path}
            self.files.write_text(f"{base}/{COMMITS}/{tag}-{attempt}.json", json.dumps(record))
            commit = Commit(tag, attempt, "replace", data_path, schema, own)
            with self._lock:
                self._load_commits(base).setdefault(f"{tag}-{attempt}.json", commit)
            self._fire("committed", layer, name, tag)
            commits.append(commit)
        return commits

    def branch_from(self, other: "TableStore", layer: str, name: str, as_of: str | None = None) -> bool:
        """Start this store's table from ``other``'s table as of a tag, without copying data.

        The new commit records point at the other store's files, which are never
        modified or removed by a store (versions are immutable), so the branch
        stays valid while both evolve separately. Returns False when there is
        nothing to branch from or this table already has versions.
        """
        if self.commits(layer, name):
            return False
        parts = other.current(layer, name, as_of)
        if not parts:
            return False
        base = self.table_path(layer, name)
        for c in parts:
            record = {
                "tag": c.tag,
                "attempt": c.attempt,
                "mode": c.mode,
                "schema": c.schema.json(),
                "stats": c.stats,
                "path": c.path,
            }
            self.files.write_text(f"{base}/{COMMITS}/{c.tag}-{c.attempt}.json", json.dumps(record))
            with self._lock:
                self._load_commits(base).setdefault(f"{c.tag}-{c.attempt}.json", c)
        return True

    # -- reading ------------------------------------------------------------
    def _load_commits(self, base: str) -> dict[str, Commit]:
        cached = self._commit_cache.get(base)
        if cached is not None:
            return cached
        found: dict[str, Commit] = {}
        for entry in self.files.list_names(f"{base}/{COMMITS}"):
            if not entry.endswith(".json") or entry.startswith("."):
                continue
            rec = json.loads(self.files.read_text(f"{base}/{COMMITS}/{entry}"))
            found[entry] = Commit(
                rec["tag"],
                rec["attempt"],
                rec["mode"],
                rec.get("path") or f"{base}/{DATA}/{rec['tag']}-{rec['attempt']}",
                T.StructType.fromJson(json.loads(rec["schema"])),
                rec.get("stats", {}),
            )
        self._commit_cache[base] = found
        return found

    def refresh(self) -> None:
        """Forget cached commit records (after another process wrote to this root)."""
        with self._lock:
            self._commit_cache.clear()

    def commits(self, layer: str, name: str) -> list[Commit]:
        """Committed versions in tag order; one per tag (the first attempt)."""
        base = self.table_path(layer, name)
        with self._lock:
            entries = dict(self._load_commits(base))
        by_tag: dict[str, Commit] = {}
        for entry in sorted(entries):
            commit = entries[entry]
            by_tag.setdefault(commit.tag, commit)
        return [by_tag[t] for t in sorted(by_tag)]

    def current(self, layer: str, name: str, as_of: str | None = None) -> list[Commit]:
        """The versions making up the table, optionally as of a tag (inclusive)."""
        chosen = [c for c in self.commits(layer, name) if as_of is None or c.tag <= as_of]
        start = 0
        for i, c in enumerate(chosen):
            if c.mode == "replace":
                start = i
        return chosen[start:]

    def exists(self, layer: str, name: str, as_of: str | None = None) -> bool:
        return bool(self.current(layer, name, as_of))

    def latest(self, layer: str, name: str, as_of: str | None = None) -> Commit | None:
        parts = self.current(layer, name, as_of)
        return parts[-1] if parts else None

    def has_tag(self, layer: str, name: str, tag: str) -> bool:
        return any(c.tag == tag for c in self.commits(layer, name))

    def read(self, layer: str, name: str, as_of: str | None = None) -> DataFrame | None:
        """The table as a DataFrame, or None when it was never published."""
        parts = self.current(layer, name, as_of)
        if not parts:
            return None
        schema = parts[0].schema
        whole = [path for c in parts if "held_at" not in c.stats for path in c.paths]
        frames = [self.spark.read.schema(schema).parquet(*whole)] if whole else []
        for c in parts:
            if "held_at" in c.stats:
                held = (F.col(SINCE) <= c.stats["held_at"]) & (F.col(UNTIL).isNull() | (F.col(UNTIL) > c.stats["held_at"]))
                frames.append(self._tagged(schema, c.path).where(held).drop(SINCE, UNTIL))
        return reduce(DataFrame.unionByName, frames)

    def _tagged(self, schema: T.StructType, path: str) -> DataFrame:
        tags = [T.StructField(x, T.StringType()) for x in (SINCE, UNTIL)]
        return self.spark.read.schema(T.StructType([*schema.fields, *tags])).parquet(path)

    def read_brought_in(self, layer: str, name: str, tags: Iterable[str]) -> DataFrame:
        """The rows that some versions of ``publish_successive`` brought in, each with its version's tag in ``SINCE``."""
        shared: dict[str, list[Commit]] = {}
        for c in self.commits(layer, name):
            if c.tag in tags:
                shared.setdefault(c.path, []).append(c)
        frames = [self._tagged(own[0].schema, path).where(F.col(SINCE).isin([c.tag for c in own])) for path, own in shared.items()]
        return reduce(DataFrame.unionByName, frames).drop(UNTIL)

    def row_count(self, layer: str, name: str, as_of: str | None = None) -> int | None:
        """Rows of the table from commit records, when every version recorded it."""
        parts = self.current(layer, name, as_of)
        if not parts:
            return None
        if all("rows" in c.stats for c in parts):
            return int(sum(int(c.stats["rows"]) for c in parts))
        df = self.read(layer, name, as_of)
        return df.count() if df is not None else None


def _jsonable(value):
    if value is None or isinstance(value, (int, float, str, bool)):
        return value
    return str(value)
