"""Stage runs of many days in one pass against a run for each day."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from strata.context import load_context, stage_context
from strata.plans import steps
from strata.plans.entities import CHARGES, CUSTOMERS
from strata.sources.store import PublishInterrupted, TableStore

DAYS = [date(2024, 3, d) for d in range(1, 8)]
# Made-up keys and statuses: changes, a key that stays away, a repeated key, an empty first and third day.
STATUS = {2: {"a": "on", "b": "on"}, 4: {"a": "off", "c": "on"}, 5: {"a": "on", None: "on"}, 6: {"b": None, "d": "on"}, 7: {"a": "off"}}


def rows(df):
    return sorted(map(tuple, df.select(sorted(df.columns)).collect()), key=repr)


def loaded(spark, root, entity):
    """A store whose raw layer holds the daily files, as daily loads leave it."""
    retail = entity is CUSTOMERS
    columns = [f.name for f in entity.business_fields] if retail else entity.columns
    data = [(key, status, date(2024, 3, d)) for d, lines in STATUS.items() for key, status in lines.items()]
    lines = spark.createDataFrame(data, f"{entity.key} string, status string, extract_date date")
    lines = lines.select(*[F.col(c) if c in lines.columns else F.lit(None).cast("string").alias(c) for c in columns], "extract_date")
    store = TableStore(spark, root)
    steps.load_days(store, entity, lines, DAYS)
    return store


@pytest.mark.parametrize("entity, run", [(CUSTOMERS, steps.retail_stage_run), (CHARGES, steps.hospital_stage_run)])
def test_many_days_equal_single_runs_and_are_written_once(spark, scratch, entity, run):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    single, many = loaded(spark, f"{scratch}/single", entity), loaded(spark, f"{scratch}/many", entity)
    expected = [run(single, entity, stage_context(d), d) for d in DAYS]
    # Stopped before the version of the sixth day is published, then run again with the days left.
    def stop(event, layer, name, tag):
        if (event, layer, tag) == ("written", "stage", stage_context(DAYS[5]).tag):
            raise PublishInterrupted("stopped")

    many.hooks.append(stop)
    with pytest.raises(PublishInterrupted):
        steps.stage_days(many, entity, DAYS)
    many.hooks.clear()
    assert not many.has_tag("stage", entity.name, stage_context(DAYS[5]).tag)
    got = steps.stage_days(many, entity, DAYS)
    brief = lambda r: (r.extract_date, r.batch_rows, r.outcome, r.stage_rows)
    assert list(map(brief, got)) == list(map(brief, expected))
    for d in DAYS:
        a, b = (s.read("stage", entity.name, as_of=stage_context(d).tag) for s in (single, many))
        assert (a is None) == (b is None) and (a is None or rows(a) == rows(b))
    assert [(c.tag, c.stats["mark"], c.stats["batch_rows"]) for c in single.commits("stage", entity.name)] == [
        (c.tag, c.stats["mark"], c.stats["batch_rows"]) for c in many.commits("stage", entity.name)]
    assert len({c.path for c in many.commits("stage", entity.name)}) == 2
    # The table goes on by single runs from there.
    assert run(many, entity, stage_context(DAYS[-1]), DAYS[-1]).batch_rows == 0
    assert many.latest("raw", entity.name).tag == load_context(DAYS[-1]).tag
