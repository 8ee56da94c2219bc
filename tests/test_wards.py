"""The census and the research extract against plain Python over the stage tables."""

import os
from collections import Counter
from datetime import date, timedelta

import pytest

from strata.plans import wards
from strata.plans.hospital import hospital_stage
from strata.plans.reports import hospital_patient_billing, hospital_patient_stay


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def folder(data_dir, request):
    return os.path.join(data_dir, request.param)


def day(text):
    return date.fromisoformat(text) if text else None


def census(patients, departments, last):
    present, admitted = Counter(), Counter()
    for doctor, begin, end in patients:
        d = begin
        while d and d <= last and (end is None or d < end):
            present[d, departments.get(doctor)] += 1
            admitted[d, departments.get(doctor)] += d == begin
            d += timedelta(1)
    return {k: (n, admitted[k]) for k, n in present.items()}


def test_census_counts_every_day_of_every_stay(spark, folder):
    patients = [(p.assigned_doctor_id, day(p.admission_date), day(p.discharge_date)) for p in hospital_stage(spark, folder, "patients").collect()]
    departments = {d.doctor_id: d.department for d in hospital_stage(spark, folder, "doctors").collect()}
    got = wards.hospital_daily_census(spark, folder).collect()
    assert {tuple(r[:2]): tuple(r[2:]) for r in got} == census(patients, departments, date(2024, 3, 14))


def test_census_of_odd_stays(spark):
    # Made-up stays: none, discharged at once or before, open, past the last day, a doctor who is unknown or without department.
    stays = [("a", None, None), ("a", 3, 3), ("a", 5, 2), ("a", 3, 5), ("b", 4, None), ("x", 1, 30), (None, 9, 10), ("c", 20, None), ("a", 5, 6), ("a", 8, 9)]
    text = lambda d: d and f"2024-03-{d:02d}"
    patients = spark.createDataFrame([(k, text(a), text(b)) for k, a, b in stays], "assigned_doctor_id string, admission_date string, discharge_date string")
    doctors = spark.createDataFrame([("a", "A"), ("b", None), ("c", "C")], "doctor_id string, department string")
    got = wards.daily_census(patients, doctors, date(2024, 3, 12)).collect()
    assert {tuple(r[:2]): tuple(r[2:]) for r in got} == census([(k, day(text(a)), day(text(b))) for k, a, b in stays], {"a": "A", "c": "C"}, date(2024, 3, 12))


def test_research_extract_hides_small_groups(spark, folder):
    stays = {r.patient_id: r.stay_days for r in hospital_patient_stay(spark, folder).collect()}
    bills = {r.patient_id: r.billed for r in hospital_patient_billing(spark, folder).collect()}
    rows = []
    for p in hospital_stage(spark, folder, "patients").collect():
        born, at = day(p.date_of_birth), day(p.admission_date)
        age = at.year - born.year - ((at.month, at.day) < (born.month, born.day)) if born and at and born <= at else None
        rows.append((None if age is None else age // 10 * 10, p.gender, p.city, p.diagnosis, stays[p.patient_id], bills.get(p.patient_id, 0)))
    n = Counter(r[:3] for r in rows)
    rows = [(*r[:2], r[2] if n[r[:3]] >= 5 else None, *r[3:]) for r in rows]
    n = Counter(r[:3] for r in rows)
    canon = lambda rows: sorted((*map(str, r[:5]), float(r[5])) for r in rows)
    assert canon(wards.hospital_research_extract(spark, folder).collect()) == canon(r for r in rows if n[r[:3]] >= 5)


def test_leap_day_birthdays(spark):
    df = spark.sql("SELECT DATE'2000-02-29' b, explode(array(DATE'2001-02-28', DATE'2001-03-01', DATE'2004-02-28', DATE'2004-02-29')) a")
    assert [r[0] for r in df.select(wards.completed_years(df.b, df.a)).collect()] == [0, 1, 3, 4]
