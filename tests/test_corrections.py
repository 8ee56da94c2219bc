"""Redelivered order files: which count, and what they change."""

import os
from datetime import date

from strata.plans.corrections import corrected_orders, retail_order_corrections, stage_differences
from strata.plans.entities import ORDERS

NAMES = [f.name for f in ORDERS.business_fields]


def table(spark, files):
    """Made-up order lines: (day, delivered on or None) to {order: (quantity, status)} or a list of such pairs."""
    rows = []
    for (day, sent), lines in files.items():
        for order, (quantity, status) in lines.items() if isinstance(lines, dict) else lines:
            line = {"order_id": order, "product_id": "p", "customer_id": "c", "quantity": quantity, "order_status": status, "total_amount": "1.5"}
            rows.append((*(line.get(n) for n in NAMES), date(2024, 3, day), sent and date(2024, 3, sent)))
    return spark.createDataFrame(rows, ", ".join(f"{n} string" for n in NAMES) + ", extract_date date, delivered_on date")


def test_newest_good_file_of_each_day_counts(spark):
    first = table(spark, {(1, None): {"a": ("1", "PLACED"), "b": ("1", "PLACED")}, (2, None): {"a": ("2", "SHIPPED")}, (3, None): {"c": ("x", "PLACED")}})
    again = table(spark, {
        (1, 5): {"a": ("9", "PLACED"), "b": ("7", "PLACED")}, (1, 6): {"a": ("1", "PLACED"), "d": ("1", "PLACED")}, (1, 7): {"b": ("12 pcs", "PLACED")},
        (2, 4): [("a", ("3", "SHIPPED")), ("a", ("3", "SHIPPED"))], (3, 4): {"c": ("1", None)}, (4, 9): {"a": ("2", "DELIVERED")},
    })
    stage, outcomes = corrected_orders(first.drop("delivered_on"), again)
    assert outcomes == {
        "2024-03-01/": "replaced", "2024-03-02/": "used", "2024-03-03/": "refused", "2024-03-01/2024-03-05": "replaced", "2024-03-01/2024-03-06": "used",
        "2024-03-01/2024-03-07": "refused", "2024-03-02/2024-03-04": "refused", "2024-03-03/2024-03-04": "used", "2024-03-04/2024-03-09": "used",
    }
    assert {(r.order_id, r.quantity, r.order_status) for r in stage.collect()} == {("a", 2, "DELIVERED"), ("c", 1, None), ("d", 1, "PLACED")}
    before, _ = corrected_orders(first.drop("delivered_on"), again.limit(0))
    found = {r.order_id: (r.effect, r.status_before, r.status_after) for r in stage_differences(before, stage).collect()}
    assert found == {"a": ("changed", "SHIPPED", "DELIVERED"), "b": ("removed", "PLACED", None), "c": ("added", None, None), "d": ("added", None, "PLACED")}


def test_corrections_lead_from_one_stage_to_the_other(spark, data_dir):
    for scale in ("sf0.01", "odd"):
        found = retail_order_corrections(spark, os.path.join(data_dir, scale)).collect()
        assert len({r.order_id for r in found}) == len(found)
        assert {r.effect for r in found} <= {"added", "removed", "changed"}
