"""Reports and sketches checked against brute-force computations on small data."""

import math
import os
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest

from pyspark.sql import functions as F

from strata.plans import hospital, identity, learning, reports, retail, sketches
from strata.plans.entities import ORDERS


@pytest.fixture(scope="module")
def mid(data_dir):
    return os.path.join(data_dir, "sf0.01")


def frame(df):
    return df.toPandas()


def dec(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else Decimal(str(v)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def test_distinct_customers_within_five_percent(spark, mid):
    orders = pd.read_parquet(os.path.join(mid, "retail_order_extract.parquet"))
    exact = orders.groupby("extract_date").agg(c=("customer_id", "nunique"), n=("order_id", "size"))
    got = frame(sketches.approx_distinct_customers_per_day(spark, mid)).set_index("extract_date")
    for day, row in exact.iterrows():
        assert abs(got.loc[day, "customers"] - row.c) <= 0.05 * row.c
        assert got.loc[day, "lines"] == row.n


def test_amount_quantiles_within_five_percent(spark, mid):
    orders = pd.read_parquet(os.path.join(mid, "retail_order_extract.parquet"))
    got = frame(sketches.approx_order_amount_quantiles(spark, mid)).set_index("extract_date")
    for day, g in orders.groupby("extract_date"):
        vals = sorted(float(dec(v)) for v in pd.to_numeric(g.total_amount, errors="coerce").dropna())
        assert got.loc[day, "n"] == len(vals)
        for q, col in ((0.5, "p50"), (0.95, "p95")):
            exact = vals[math.ceil(q * len(vals)) - 1]
            assert abs(got.loc[day, col] - exact) <= 0.05 * abs(exact)


def test_heavy_customers_exact_shares(spark, mid):
    orders = pd.read_parquet(os.path.join(mid, "retail_order_extract.parquet")).dropna(subset=["customer_id"])
    shares = orders.customer_id.value_counts() / len(orders)
    got = frame(sketches.approx_heavy_customers(spark, mid)).set_index("customer_id")
    assert set(shares[shares >= 0.01].index) <= set(got.index)
    for cid, row in got.iterrows():
        assert shares[cid] >= 0.009 and abs(row.share - shares[cid]) <= 0.001


def test_reconciliation(spark, mid):
    o = frame(retail.retail_stage_orders(spark, mid))
    t = frame(retail.retail_stage_transactions(spark, mid))
    kind, state = t.transaction_type.str.strip().str.lower(), t.transaction_status.str.strip().str.lower()
    paid = t[(kind == "payment") & (state == "success")].groupby("order_id").amount.apply(lambda s: sum(x for x in s if x is not None))
    refunded = t[(kind == "refund") | (state == "refunded")].groupby("order_id").amount.apply(lambda s: sum(x for x in s if x is not None))
    got = frame(reports.retail_order_payment_reconciliation(spark, mid)).set_index("order_id")
    assert len(got) == len(o)
    for _, r in o.iterrows():
        p = dec(paid.get(r.order_id, 0)) or Decimal("0.00")
        f = dec(refunded.get(r.order_id, 0)) or Decimal("0.00")
        g = got.loc[r.order_id]
        assert dec(g.paid_amount) == p and dec(g.refunded_amount) == f
        if r.total_amount is None:
            assert g.balance is None and g.outcome is None
        else:
            bal = dec(r.total_amount) - p + f
            assert dec(g.balance) == bal
            assert g.outcome == ("settled" if bal == 0 else "due" if bal > 0 else "excess")


def test_customer_profile(spark, mid):
    c = frame(retail.retail_stage_customers(spark, mid))
    ct = frame(retail.retail_stage_contact(spark, mid))
    a = frame(retail.retail_stage_address(spark, mid))
    got = frame(reports.retail_customer_profile(spark, mid)).set_index("customer_id")
    assert len(got) == len(c)
    for cid in c.customer_id.sample(200, random_state=1):
        mine = ct[ct.customer_id == cid]
        addr = a[a.customer_id == cid]
        defaults = addr[addr.is_default.map(lambda x: x is True).astype(bool)].sort_values("address_id")
        g = got.loc[cid]
        assert g.contacts == len(mine) and g.verified_contacts == int(sum(1 for x in mine.is_verified if x is True))
        assert g.addresses == len(addr)
        expected_city = defaults.city.iloc[0] if len(defaults) else None
        assert (g.default_city if isinstance(g.default_city, str) else None) == (expected_city if isinstance(expected_city, str) else None)


def test_top_products(spark, mid):
    o = frame(retail.retail_stage_orders(spark, mid))
    p = frame(retail.retail_stage_products(spark, mid)).set_index("product_id")
    counts = o.dropna(subset=["product_id"]).groupby("product_id").size().reset_index(name="n")
    counts["key"] = counts.product_id.map(lambda s: s.encode())
    top = counts.sort_values(["n", "key"], ascending=[False, True]).head(10)
    got = frame(reports.retail_top_products(spark, mid)).sort_values("rank")
    assert list(got.product_id) == list(top.product_id)
    assert list(got["rank"]) == list(range(1, len(top) + 1))
    for _, r in got.iterrows():
        assert r["name"] == (p.loc[r.product_id, "name"] if r.product_id in p.index else None)


def test_patient_billing_and_stay(spark, mid):
    ch = frame(hospital.hospital_stage_transactions(spark, mid))
    got = frame(reports.hospital_patient_billing(spark, mid)).set_index("patient_id")
    plain = ch.amount.where(ch.amount.fillna("").str.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)"))
    ch = ch.assign(a=plain.map(lambda v: dec(v) if isinstance(v, str) else None), s=ch.status.str.strip().str.lower())
    for pid, g in ch.dropna(subset=["patient_id"]).groupby("patient_id"):
        row = got.loc[pid]
        assert row.charges == len(g)
        assert dec(row.billed) == sum((x for x in g.a if x is not None), Decimal("0.00"))
        assert dec(row.paid) == sum((x for x, s in zip(g.a, g.s) if x is not None and s == "paid"), Decimal("0.00"))
    stay = frame(reports.hospital_patient_stay(spark, mid))
    assert set(stay.status) <= {"open", "closed", "invalid"}
    closed = stay[stay.status == "closed"]
    assert ((pd.to_datetime(closed.discharge_date) - pd.to_datetime(closed.admission_date)).dt.days == closed.stay_days).all()


def test_identity_clusters_against_union_find(spark, mid):
    cust = frame(retail.retail_stage_customers(spark, mid))
    ct = frame(retail.retail_stage_contact(spark, mid))
    got = frame(identity.customer_identity_clusters(spark, mid)).set_index("customer_id")
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for n in list(cust.customer_id) + list(ct.customer_id.dropna()):
        find(n)
    groups = {}
    for _, r in ct.dropna(subset=["customer_id"]).iterrows():
        email = r.email.strip().lower() if isinstance(r.email, str) else ""
        digits = "".join(ch for ch in (r.phone if isinstance(r.phone, str) else "") if ch.isdigit())
        if email:
            groups.setdefault("e:" + email, []).append(r.customer_id)
        if len(digits) >= 7:
            groups.setdefault("p:" + digits, []).append(r.customer_id)
    for members in groups.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b, key=lambda s: s.encode())] = min(a, b, key=lambda s: s.encode())
    comps = {}
    for n in parent:
        comps.setdefault(find(n), []).append(n)
    assert len(got) == len(parent)
    for root, members in comps.items():
        smallest = min(members, key=lambda s: s.encode())
        for m in members:
            assert got.loc[m, "cluster_id"] == smallest and got.loc[m, "cluster_size"] == len(members)


def test_volume_anomalies_against_median_and_mad(spark, mid):
    got = frame(sketches.daily_volume_anomalies(spark, mid))
    for table, g in got.groupby("table_name"):
        df = pd.read_parquet(os.path.join(mid, f"{table}.parquet"))
        counts = df.groupby("extract_date").size()
        days = pd.date_range(got.extract_date.min(), got.extract_date.max()).date
        lines = pd.Series([int(counts.get(d, 0)) for d in days], index=days)
        med = lines.median()
        mad = (lines - med).abs().median()
        scale = max(mad * 1.4826, 1.0)
        g = g.set_index("extract_date")
        for d in days:
            z = (lines[d] - med) / scale
            assert g.loc[d, "lines"] == lines[d]
            assert abs(g.loc[d, "robust_z"] - z) < 1e-9
            assert bool(g.loc[d, "anomaly"]) == (abs(z) > 3.5)


def test_classifier_not_worse_than_majority_on_held_out_lines(spark, mid):
    from strata.plans import learning

    accuracy, baseline = learning.holdout_accuracy(spark, mid)
    assert accuracy >= baseline - 1e-9
    scored = frame(learning.dq_flag_classifier(spark, mid))
    assert set(scored.predicted_flag) <= {"valid", "invalid", "duplicate"}
    assert scored.confidence.between(0, 1).all()


def test_repeated_lines_and_keys_are_counted_in_narrow_features(spark):
    # Made-up lines: one comes twice, its order has a third line; two lines without an order are alike.
    lines = [("a", "x"), ("a", "x"), ("a", "y"), ("b", "x"), (None, "x"), (None, "x")]
    fields = [f.name for f in ORDERS.business_fields]
    df = spark.createDataFrame(lines, "order_id string, order_status string")
    df = df.select(*[F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c) for c in fields], F.lit("2024-03-01").cast("date").alias("extract_date"))
    found = learning.order_line_features(df)
    assert not {"product_id", "customer_id", "line_id"} & set(found.columns)
    assert sorted((r.order_id or "", r.line_copies, r.key_lines) for r in found.collect()) == [
        ("", 2, 0), ("", 2, 0), ("a", 1, 3), ("a", 2, 3), ("a", 2, 3), ("b", 1, 1)]
