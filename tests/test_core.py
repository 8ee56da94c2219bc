"""The order fact, the change feed and unmerged keys, against plain Python over the tables they follow from."""

import os
from collections import defaultdict
from datetime import datetime, time

import pytest

from strata.functions.missing import MISSING_TOKENS
from strata.plans import core, replay, retail
from strata.plans.entities import HOSPITAL, RETAIL
from strata.plans.hospital import hospital_stage
from strata.sources.store import TableStore


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01"])
def folder(data_dir, request):
    return os.path.join(data_dir, request.param)


def test_order_fact_keeps_the_customer_of_the_day(spark, folder):
    versions, products = defaultdict(list), {r.product_id: r for r in retail.retail_stage_products(spark, folder).collect()}
    for r in retail.retail_customer_history(spark, folder).collect():
        versions[r.customer_id].append((r.valid_from, r.valid_to, r.customer_type, r.status))
    expected = {}
    for o in retail.retail_stage_orders(spark, folder).collect():
        day = o.dw_created_date.date()
        at, known = datetime.combine(day, time(2)), sorted(versions[o.customer_id], key=lambda v: v[0])
        valid = [v for v in known if v[0] <= at and (v[1] is None or v[1] > at)] or known[:1] or [(None,) * 4]
        p = products.get(o.product_id)
        expected[o.order_id] = (o.customer_id, o.product_id, o.order_date, o.order_status, o.quantity, o.total_amount, day, *valid[0][2:], p and p.category, p and p.brand)
    got = core.retail_order_fact(spark, folder).collect()
    assert len(got) == len(expected) and {r[0]: tuple(r[1:]) for r in got} == expected


def test_feed_equals_differences_between_daily_stage_versions(spark, data_dir, scratch):
    folder, expected = os.path.join(data_dir, "sf0.001"), set()
    store = TableStore(spark, scratch)
    replay.replay_retail(spark, folder, store, source_checks=False)
    text = lambda v: None if v is None else str(v).lower() if isinstance(v, bool) else str(v)
    for e in RETAIL:
        before, names = {}, [f.name for f in e.business_fields]
        for commit in store.commits("stage", e.name):
            now = {r[e.key]: r for r in store.read("stage", e.name, as_of=commit.tag).collect()}
            day = datetime.strptime(commit.tag[:8], "%Y%m%d").date()
            for key, row in now.items():
                if key not in before:
                    expected.add((e.name, day, key, e.key, None, key))
                else:
                    expected |= {(e.name, day, key, c, text(before[key][c]), text(row[c])) for c in names if row[c] != before[key][c]}
            before = now
    got = core.retail_change_feed(spark, folder)
    assert got.columns == ["table_name", "extract_date", "key_value", "column_name", "old_value", "new_value"]
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_missing_keys_are_those_absent_from_stage(spark, folder):
    found = core.unmerged_updates(spark, folder).collect()
    assert all((r.status == "missing") == (r.last_merged is None) and (r.last_merged is None or r.last_merged < r.last_seen) for r in found)
    tokens = {None, ""}
    for e in (*RETAIL, *HOSPITAL):
        stage = {r[0] for r in (retail.retail_stage if e in RETAIL else hospital_stage)(spark, folder, e.name).select(e.key).collect()}
        delivered = {r[0] for r in spark.read.parquet(f"{folder}/{e.source}.parquet").select(e.key).distinct().collect()} - tokens
        if e in RETAIL:
            delivered -= set(MISSING_TOKENS)
        assert {r.key_value for r in found if r.table_name == e.source and r.status == "missing"} == delivered - stage
