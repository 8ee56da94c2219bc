"""Who is in house on which day, and what research may know about patients."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.plans.hospital import hospital_stage
from strata.plans.reports import MONEY, hospital_patient_billing, hospital_patient_stay


def _day(column: str) -> Column:
    return F.try_to_date(F.col(column), "yyyy-MM-dd")


def daily_census(patients: DataFrame, doctors: DataFrame, last: date) -> DataFrame:
    """Patients in house and admitted, per day up to ``last`` and department of the assigned doctor.

    A stay is two changes, one more on the day of admission and one less on the day of discharge.
    Changes are summed by doctor before the department is looked up, and a department's
    numbers follow from one running sum, so long stays cost no more than short ones.
    """
    after = F.date_add(F.lit(last), 1)
    stays = patients.select("assigned_doctor_id", _day("admission_date").alias("begin"), F.least(F.coalesce(_day("discharge_date"), after), after).alias("end"))
    moves = F.inline(F.array(F.struct(F.col("begin").alias("day"), F.lit(1).alias("change")), F.struct(F.col("end").alias("day"), F.lit(-1).alias("change"))))
    by_doctor = stays.where("begin < end").select("assigned_doctor_id", moves).groupBy("assigned_doctor_id", "day").agg(
        F.sum("change").alias("change"), F.count_if(F.col("change") > 0).alias("admitted")
    )
    roster = doctors.select(F.col("doctor_id").alias("assigned_doctor_id"), "department")
    changes = by_doctor.join(roster, "assigned_doctor_id", "left").groupBy("department", "day").agg(F.sum("change").alias("change"), F.sum("admitted").alias("admitted"))
    order = Window.partitionBy("department").orderBy("day")
    levels = changes.select("*", F.sum("change").over(order).alias("patients"), F.date_sub(F.lead("day").over(order), 1).alias("until")).where("patients > 0")
    days = levels.select("department", "day", "patients", "admitted", F.explode(F.sequence("day", "until")).alias("census_date"))
    admitted = F.when(F.col("census_date") == F.col("day"), F.col("admitted")).otherwise(0)
    return days.select("census_date", "department", "patients", admitted.alias("admitted"))


def hospital_daily_census(spark: SparkSession, source_dir: str, last: date = date(2024, 3, 14)) -> DataFrame:
    """Patients in house on each day in each department, for bed and staff planning."""
    return daily_census(hospital_stage(spark, source_dir, "patients"), hospital_stage(spark, source_dir, "doctors"), last)


def completed_years(birth: Column, at: Column) -> Column:
    """Age in whole years; someone born on 29 February completes a year on 1 March in common years."""
    in_year = lambda day: F.month(day) * 100 + F.dayofmonth(day)
    return F.year(at) - F.year(birth) - F.when(in_year(at) < in_year(birth), 1).otherwise(0)


def _shared_by(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``rows`` with ``_n``, the number of rows alike in ``columns``; null is a value of its own."""
    counts = rows.groupBy(*[F.col(c).alias(f"_{c}") for c in columns]).agg(F.count("*").alias("_n"))
    alike = F.lit(True)
    for c in columns:
        alike = alike & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return rows.join(counts, alike).select(*rows.columns, "_n")


def unrecognisable(rows: DataFrame, fine: str, coarse: list[str], least: int) -> DataFrame:
    """``rows`` such that at least ``least`` share every combination of ``coarse`` and ``fine``.

    Where fewer do, ``fine`` becomes null; rows that are still too few are left out.
    """
    columns = [*coarse, fine]
    hidden = _shared_by(rows, columns).withColumn(fine, F.when(F.col("_n") >= least, F.col(fine))).drop("_n")
    return _shared_by(hidden, columns).where(F.col("_n") >= least).drop("_n")


def hospital_research_extract(spark: SparkSession, source_dir: str, least: int = 5) -> DataFrame:
    """Diagnoses, stays and bills without identities; every age band, gender and city is shared by ``least`` patients."""
    born, admitted = _day("date_of_birth"), _day("admission_date")
    band = F.when(born <= admitted, F.floor(completed_years(born, admitted) / 10) * 10).cast("int").alias("age_band")
    patients = hospital_stage(spark, source_dir, "patients").select("patient_id", band, "gender", "city", "diagnosis")
    stays = hospital_patient_stay(spark, source_dir).select("patient_id", "stay_days")
    bills = hospital_patient_billing(spark, source_dir).select("patient_id", "billed")
    known = patients.join(stays, "patient_id", "left").join(bills, "patient_id", "left")
    known = known.select("age_band", "gender", "city", "diagnosis", "stay_days", F.coalesce("billed", F.lit(0).cast(MONEY)).alias("billed"))
    return unrecognisable(known, "city", ["age_band", "gender"], least)
