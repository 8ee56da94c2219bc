"""Snapshots of many days in one pass against a snapshot for each day."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from strata.context import snapshot_context, stage_context
from strata.plans import replay, steps
from strata.plans.entities import CHARGES
from strata.sources.store import PublishInterrupted, TableStore

DAYS = [date(2024, 3, d) for d in range(1, 8)]
# Made-up charges (status, amount): changes, one back to an older status, null statuses, a day without a file.
CHARGED = {
    1: {"a": ("open", "1"), "b": ("open", "1")}, 2: {"a": ("paid", "1"), "c": (None, "1")}, 3: {"a": ("paid", "1"), "b": ("open", "2")},
    5: {"a": ("open", "1"), "c": (None, "1"), "d": ("open", "3")}, 6: {"c": ("paid", "1"), "b": (None, None)}, 7: {"a": ("paid", "1"), "b": (None, None)},
}


def rows(df):
    return None if df is None else sorted(map(tuple, df.select(sorted(df.columns)).collect()), key=repr)


def staged(spark, root):
    """A store whose charge stage took all days in one pass."""
    data = [(key, *values, date(2024, 3, d)) for d, lines in CHARGED.items() for key, values in lines.items()]
    lines = spark.createDataFrame(data, f"{CHARGES.key} string, status string, amount string, extract_date date")
    lines = lines.select(*[F.col(c) if c in lines.columns else F.lit(None).cast("string").alias(c) for c in CHARGES.columns], "extract_date")
    store = TableStore(spark, root)
    steps.load_days(store, CHARGES, lines, DAYS)
    steps.stage_days(store, CHARGES, DAYS)
    return store


def test_snapshots_of_many_days_equal_single_ones_and_write_the_open_versions_once(spark, scratch):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    single, many = staged(spark, f"{scratch}/single"), staged(spark, f"{scratch}/many")
    expected = [replay.hospital_snapshot_step(single, d) for d in DAYS]

    # Stopped after the closed versions of all days and the open ones of three are published.
    def stop(event, layer, name, tag):
        if (event, name, tag) == ("written", f"{replay.HOSPITAL_HISTORY}_open", snapshot_context(DAYS[4]).tag):
            raise PublishInterrupted("stopped")

    many.hooks.append(stop)
    with pytest.raises(PublishInterrupted):
        replay.hospital_snapshots(many, DAYS)
    many.hooks.clear()
    assert replay.hospital_snapshots(many, DAYS) == expected
    for d in DAYS:
        a, b = (steps.read_history(s, replay.HOSPITAL_HISTORY, as_of=snapshot_context(d).tag) for s in (single, many))
        assert rows(a) == rows(b)
    brief = lambda s: [(c.tag, c.stats["stage_mark"], c.stats["rows"]) for c in s.commits("history", f"{replay.HOSPITAL_HISTORY}_open")]
    assert brief(single) == brief(many)
    # The first snapshot, those before the stop and those after it.
    assert len({c.path for c in many.commits("history", f"{replay.HOSPITAL_HISTORY}_open")}) == 3
    assert stage_context(DAYS[3]).tag not in {c.tag for c in many.commits("stage", CHARGES.name)}
