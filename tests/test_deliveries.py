"""Seller and clinic files loaded one after another in plain Python, against the jobs."""

import csv
import io
import os
import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest

from strata.functions.missing import MISSING_TOKENS
from strata.plans.deliveries import clinic_roster_load, load_roster_files, load_seller_files, seller_catalogue_load
from strata.plans.entities import EMPLOYEES, PRODUCTS
from strata.sources.store import TableStore

PRODUCT_COLUMNS = [f.name for f in PRODUCTS.business_fields]


def table(text, columns):
    """Header and lines of a well-quoted file, or None if its columns or fields do not fit."""
    rows = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
    if not rows or set(rows[0]) - set(columns) or len(set(rows[0])) < len(rows[0]) or any(len(r) > len(rows[0]) for r in rows):
        return None
    return [dict(zip(rows[0], r)) for r in rows[1:]]


def product(line):
    out = []
    for c in PRODUCT_COLUMNS:
        v = line.get(c)
        v = None if v in ("", *MISSING_TOKENS) else v
        if v is not None and c == "unit_price":
            assert re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", v) and abs(Decimal(v)) < 10**8
            v = Decimal(v).quantize(Decimal("0.01"), ROUND_HALF_UP)
        if v is not None and c == "available_quantity":
            assert re.fullmatch(r"[+-]?\d+", v) and abs(int(v)) < 1 << 31
            v = int(v)
        out.append(v)
    return tuple(out)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_catalogue_equals_loading_file_by_file(spark, data_dir, scale):
    folder, held = os.path.join(data_dir, scale), {}
    for f in sorted(spark.read.parquet(f"{folder}/seller_catalogue_file.parquet").collect(), key=lambda f: (f.extract_date, f.file_name)):
        try:
            lines = table(f.content, PRODUCT_COLUMNS)
            if lines is not None:
                held[f.seller] = [(f.seller, f.file_name, *product(line)) for line in lines]
        except AssertionError:
            pass
    got = seller_catalogue_load(spark, folder)
    assert got.columns == ["seller", "file_name", *PRODUCT_COLUMNS]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(sum(held.values(), []), key=repr)


def day_first(v):
    m = re.fullmatch(r"(\d{1,2})([-/.])(\d{1,2})\2(\d{4})", v or "") or re.fullmatch(r"(?P<y>\d{4})-(?P<m>\d\d)-(?P<d>\d\d)", v or "")
    try:
        return m and (date(int(m["y"]), int(m["m"]), int(m["d"])) if "y" in m.groupdict() else date(int(m[4]), int(m[3]), int(m[1]))).isoformat()
    except ValueError:
        return None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_roster_equals_applying_file_by_file(spark, data_dir, scale):
    folder, stage = os.path.join(data_dir, scale), {}
    for f in sorted(spark.read.parquet(f"{folder}/clinic_roster_file.parquet").collect(), key=lambda f: (f.extract_date, f.file_name)):
        text = "".join(r for r in re.findall(r'(?:"(?:[^"]|"")*"|[^"\n])*\n?', f.content) if r.strip('\r\n,"'))
        lines = table(text, EMPLOYEES.columns)
        ids = [line["employee_id"] for line in lines or []]
        if lines is None or "" in ids or len(set(ids)) < len(ids):
            continue
        for line in lines:
            row = [line.get(c) or None for c in EMPLOYEES.columns]
            row[EMPLOYEES.columns.index("hire_date")] = day_first(line.get("hire_date"))
            stage[row[0]] = (*row, datetime.combine(f.extract_date, datetime.min.time()))
    got = clinic_roster_load(spark, folder)
    assert got.columns == [*EMPLOYEES.columns, "load_ts"]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(stage.values(), key=repr)


# Made-up seller files: a good one, one with an open quote, surplus fields, a number with a line break, a header alone.
SELLER = [
    ("a1", 1, "a", 'product_id,name,unit_price\nP1,"two\r\nlines",1.005\nP1,NA,\n'), ("a2", 2, "a", 'product_id\nP9\n"P8'), ("a3", 2, "a", "product_id\nP9,1"),
    ("a4", 3, "a", 'available_quantity\n"12\n"\n'), ("b1", 1, "b", "product_id\nP5\n"), ("b2", 1, "b", "name,product_id\r\n"), ("c1", 1, "c", ""),
]


def test_a_failed_file_keeps_the_sellers_lines_in_any_number_of_runs(spark, scratch):
    rows = [(n, date(2024, 3, d), s, c) for n, d, s, c in SELLER]
    files = spark.createDataFrame(rows, "file_name string, extract_date date, seller string, content string")
    outcomes = {"a1": (2, None), "a2": (0, "unclosed quote"), "a3": (0, "surplus fields"), "a4": (0, "available_quantity does not convert"),
                "b1": (1, None), "b2": (0, None), "c1": (0, "no header")}
    for runs in ([files], [files.where("file_name < 'a2'"), files.where("file_name < 'b2'"), files], [files.where("file_name > 'a1'"), files]):
        store = TableStore(spark, f"{scratch}/{len(runs)}-{id(runs)}")
        for part in runs:
            receipts = load_seller_files(store, part)
        assert {r.file_name: (r.rows_loaded, r.problem) for r in receipts.collect()} == outcomes
        held = [(r.seller, r.file_name, r.product_id, r.name, r.unit_price) for r in store.read("raw", "seller_catalogue").collect()]
        assert sorted(held, key=repr) == [("a", "a1", "P1", "two\r\nlines", Decimal("1.01")), ("a", "a1", "P1", None, None)]


def test_empty_lines_refuse_a_roster_unless_dropped(spark, scratch):
    rows = [("1", date(2024, 3, 1), "employee_id,role\nE1,nurse\n,\n"), ("2", date(2024, 3, 2), "employee_id,role\nE1,\nE2,x\n,,,\n"), ("3", date(2024, 3, 3), "employee_id\nE1\nE1\n")]
    files = spark.createDataFrame(rows, "file_name string, extract_date date, content string")
    kept = load_roster_files(TableStore(spark, f"{scratch}/kept"), files, drop_empty_lines=False)
    assert {r.file_name: r.problem for r in kept.collect()} == {"1": "no employee_id", "2": "surplus fields", "3": "repeated employee_id"}
    store = TableStore(spark, f"{scratch}/dropped")
    assert {r.file_name: r.rows_loaded for r in load_roster_files(store, files).collect()} == {"1": 1, "2": 2, "3": 0}
    assert sorted((r.employee_id, r.role) for r in store.read("stage", "clinic_roster").collect()) == [("E1", None), ("E2", "x")]
