"""Run identity and session settings.

A run (one raw load, one stage run or one snapshot) has a single clock reading,
run id, batch id and actor. They are fixed on the driver before any data is
read and enter plans as literals, so every row of a run carries the same values
and a rerun with the same context reproduces the same output.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class RunContext:
    """Clock, ids and actor of one run. ``now`` is a naive UTC wall-clock time."""

    now: datetime
    run_id: str
    batch_id: str
    actor: str

    @property
    def now_utc(self) -> datetime:
        """The run instant as an aware UTC datetime, for ``timestamp`` columns."""
        return self.now.replace(tzinfo=timezone.utc)

    @property
    def tag(self) -> str:
        """Sortable version tag of the run instant."""
        return self.now.strftime("%Y%m%dT%H%M%S")


def day_text(day: date) -> str:
    return day.strftime("%Y-%m-%d")


def load_context(day: date, actor: str = "ingest") -> RunContext:
    """Context of the raw load of ``day``: midnight, ids ``load-D`` and ``batch-D``."""
    d = day_text(day)
    return RunContext(datetime.combine(day, time(0)), f"load-{d}", f"batch-{d}", actor)


def stage_context(day: date, actor: str = "stage") -> RunContext:
    """Context of the stage run of ``day``: 01:00, run and batch id ``stage-D``."""
    d = day_text(day)
    return RunContext(datetime.combine(day, time(1)), f"stage-{d}", f"stage-{d}", actor)


def snapshot_context(day: date, actor: str = "snapshot") -> RunContext:
    """Context of the history snapshot of ``day``: 02:00."""
    d = day_text(day)
    return RunContext(datetime.combine(day, time(2)), f"snapshot-{d}", f"snapshot-{d}", actor)


def day_range(first: date, last: date) -> list[date]:
    return [first + timedelta(days=i) for i in range((last - first).days + 1)]


def configure_session(spark: SparkSession) -> None:
    """Settings the pipelines rely on.

    Load stamps are UTC instants, so the session reads and shows them in UTC.
    Parquet timestamps are written as INT64 micros (min/max statistics usable for
    skipping, unlike INT96). Adaptive execution re-plans joins and coalesces
    shuffle partitions at run time; skew-join splitting handles hot keys.
    """
    conf = spark.conf
    conf.set("spark.sql.session.timeZone", "UTC")
    conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    conf.set("spark.sql.adaptive.enabled", "true")
    conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    conf.set("spark.sql.adaptive.skewJoin.enabled", "true")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the running context or ``spark.checkpoint.dir``; only when neither
    is set (a local session) is a private folder created and registered.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="strata-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def warehouse_root(spark: SparkSession, source_dir: str, scenario: str) -> str:
    """Folder holding the layer tables built from ``source_dir`` for one scenario.

    Keyed by the source folder, so that jobs over the same sources share one set
    of published tables. ``spark.strata.warehouse`` names the folder that keeps
    them from one application to the next; without it they live under the
    session's checkpoint folder and end with the application.
    """
    key = hashlib.sha1(os.path.abspath(source_dir).encode()).hexdigest()[:12]
    kept = spark.conf.get("spark.strata.warehouse", None) or f"{checkpoint_dir(spark).rstrip('/')}/strata"
    return f"{kept.rstrip('/')}/{key}/{scenario}"
