"""Reports over the final stage tables.

Joins between tables always come after aggregation: child rows are first
grouped by the referencing value (partial aggregation absorbs hot values such
as the marketplace account, which places a tenth of all orders), so each join
sees at most one row per key on either side and no task receives a hot group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.plans import hospital, retail

MONEY = "decimal(20,2)"


def _zero_money() -> F.Column:
    return F.lit(0).cast(MONEY)


def orphan_reference(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """Rows and distinct values of ``child.column`` matching no ``parent.key`` (NULLs excluded)."""
    per_value = child.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    keys = parent.select(F.col(key).alias(column)).where(F.col(column).isNotNull()).distinct()
    orphans = per_value.join(keys, column, "left_anti")
    return orphans.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("orphan_rows"),
        F.count(F.lit(1)).cast("long").alias("orphan_values"),
    )


def _orphan_rows(specs: list[tuple[str, DataFrame, str, str, DataFrame, str]]) -> DataFrame:
    parts = []
    for table, child, column, ref_table, parent, key in specs:
        parts.append(
            orphan_reference(child, column, parent, key).select(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.lit(ref_table).alias("referenced_table"),
                "orphan_rows",
                "orphan_values",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def retail_orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage rows referencing customers, contacts, products or orders missing from stage."""
    cust = retail.retail_stage(spark, source_dir, "customers")
    contact = retail.retail_stage(spark, source_dir, "contact")
    address = retail.retail_stage(spark, source_dir, "address")
    products = retail.retail_stage(spark, source_dir, "products")
    orders = retail.retail_stage(spark, source_dir, "orders")
    payments = retail.retail_stage(spark, source_dir, "transactions")
    return _orphan_rows(
        [
            ("contact", contact, "customer_id", "customers", cust, "customer_id"),
            ("address", address, "customer_id", "customers", cust, "customer_id"),
            ("address", address, "contact_id", "contact", contact, "contact_id"),
            ("orders", orders, "customer_id", "customers", cust, "customer_id"),
            ("orders", orders, "product_id", "products", products, "product_id"),
            ("transactions", payments, "order_id", "orders", orders, "order_id"),
            ("transactions", payments, "customer_id", "customers", cust, "customer_id"),
        ]
    )


def hospital_orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patients naming unknown doctors and charges naming unknown patients."""
    doctors = hospital.hospital_stage(spark, source_dir, "doctors")
    patients = hospital.hospital_stage(spark, source_dir, "patients")
    charges = hospital.hospital_stage(spark, source_dir, "transactions")
    return _orphan_rows(
        [
            ("patients", patients, "assigned_doctor_id", "doctors", doctors, "doctor_id"),
            ("transactions", charges, "patient_id", "patients", patients, "patient_id"),
        ]
    )


def retail_order_payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each staged order's total against its successful payments and refunds."""
    orders = retail.retail_stage(spark, source_dir, "orders")
    payments = retail.retail_stage(spark, source_dir, "transactions")
    kind = F.lower(F.trim("transaction_type"))
    state = F.lower(F.trim("transaction_status"))
    paid = payments.groupBy("order_id").agg(
        F.sum(F.when((kind == "payment") & (state == "success"), F.col("amount"))).alias("paid"),
        F.sum(F.when((kind == "refund") | (state == "refunded"), F.col("amount"))).alias("refunded"),
    )
    joined = orders.select("order_id", "total_amount").join(paid, "order_id", "left")
    paid_amount = F.coalesce(F.col("paid").cast(MONEY), _zero_money())
    refunded_amount = F.coalesce(F.col("refunded").cast(MONEY), _zero_money())
    balance = (F.col("total_amount") - F.col("paid_amount") + F.col("refunded_amount")).cast(MONEY)
    out = joined.select(
        "order_id",
        "total_amount",
        paid_amount.alias("paid_amount"),
        refunded_amount.alias("refunded_amount"),
    ).withColumn("balance", balance)
    outcome = (
        F.when(F.col("balance").isNull(), F.lit(None))
        .when(F.col("balance") == 0, "settled")
        .when(F.col("balance") > 0, "due")
        .otherwise("excess")
    )
    return out.withColumn("outcome", outcome)


def retail_customer_order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged orders per customer; partial aggregation keeps the marketplace account's tenth cheap."""
    orders = retail.retail_stage(spark, source_dir, "orders")
    return orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units"),
        F.coalesce(F.sum("total_amount").cast(MONEY), _zero_money()).alias("amount"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )


def retail_daily_order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order counts and value per order day and normalised status."""
    orders = retail.retail_stage(spark, source_dir, "orders")
    return (
        orders.select(
            F.to_date("order_date").alias("order_day"),
            F.upper(F.trim("order_status")).alias("order_status"),
            "total_amount",
        )
        .groupBy("order_day", "order_status")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.coalesce(F.sum("total_amount").cast(MONEY), _zero_money()).alias("amount"),
        )
    )


def retail_top_products(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most ordered products with their catalogue names.

    A top-k over per-product counts: each task keeps its best ``k`` and only
    those are merged, so the ranking never sorts all products in one place.
    """
    orders = retail.retail_stage(spark, source_dir, "orders")
    products = retail.retail_stage(spark, source_dir, "products")
    counts = orders.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("orders")
    )
    top = counts.orderBy(F.col("orders").desc(), F.col("product_id").asc()).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("orders").desc(), F.col("product_id").asc())).cast("int")
    )
    # At most ``k`` names are needed: filter the catalogue by a broadcast of the top ids.
    names = products.join(F.broadcast(ranked.select("product_id")), "product_id", "left_semi").select(
        "product_id", "name"
    )
    named = ranked.join(names, "product_id", "left")
    return named.select("rank", "product_id", "orders", "name")


def retail_customer_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per staged customer with contact counts and the default address city."""
    customers = retail.retail_stage(spark, source_dir, "customers")
    contacts = retail.retail_stage(spark, source_dir, "contact")
    addresses = retail.retail_stage(spark, source_dir, "address")
    c = contacts.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("contacts"),
        F.count_if(F.col("is_verified") == F.lit(True)).alias("verified_contacts"),
    )
    a = addresses.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("addresses"),
        F.min_by(
            F.when(F.col("is_default") == F.lit(True), F.col("city")),
            F.when(F.col("is_default") == F.lit(True), F.col("address_id")),
        ).alias("default_city"),
    )
    out = customers.select("customer_id", "first_name", "last_name", "status").join(c, "customer_id", "left").join(
        a, "customer_id", "left"
    )
    return out.select(
        "customer_id",
        "first_name",
        "last_name",
        "status",
        F.coalesce("contacts", F.lit(0)).cast("long").alias("contacts"),
        F.coalesce("verified_contacts", F.lit(0)).cast("long").alias("verified_contacts"),
        F.coalesce("addresses", F.lit(0)).cast("long").alias("addresses"),
        "default_city",
    )


def retail_payment_gateway_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily payment attempts, successes, failures and successful amount per gateway."""
    payments = retail.retail_stage(spark, source_dir, "transactions")
    state = F.lower(F.trim("transaction_status"))
    return (
        payments.select(
            F.to_date("transaction_date").alias("transaction_day"),
            "payment_gateway",
            state.alias("state"),
            "amount",
        )
        .groupBy("transaction_day", "payment_gateway")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_if(F.col("state") == "success").alias("successes"),
            F.count_if(F.col("state") == "failed").alias("failures"),
            F.coalesce(F.sum(F.when(F.col("state") == "success", F.col("amount"))).cast(MONEY), _zero_money()).alias(
                "amount_success"
            ),
        )
    )


PLAIN_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"


def hospital_patient_billing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Charges per patient: count, billed, paid and pending amounts, latest charge date."""
    charges = hospital.hospital_stage(spark, source_dir, "transactions")
    amount = F.when(F.col("amount").rlike(PLAIN_NUMBER), F.col("amount").try_cast("decimal(18,2)"))
    state = F.lower(F.trim("status"))
    return (
        charges.where(F.col("patient_id").isNotNull())
        .select("patient_id", amount.alias("amount"), state.alias("state"), "transaction_date")
        .groupBy("patient_id")
        .agg(
            F.count(F.lit(1)).alias("charges"),
            F.coalesce(F.sum("amount").cast(MONEY), _zero_money()).alias("billed"),
            F.coalesce(F.sum(F.when(F.col("state") == "paid", F.col("amount"))).cast(MONEY), _zero_money()).alias("paid"),
            F.coalesce(F.sum(F.when(F.col("state") == "pending", F.col("amount"))).cast(MONEY), _zero_money()).alias(
                "pending"
            ),
            F.max("transaction_date").alias("last_charge_date"),
        )
    )


def hospital_doctor_caseload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patients per assigned doctor, open admissions, and whether the doctor is on the roster."""
    patients = hospital.hospital_stage(spark, source_dir, "patients")
    doctors = hospital.hospital_stage(spark, source_dir, "doctors")
    load = patients.where(F.col("assigned_doctor_id").isNotNull()).groupBy("assigned_doctor_id").agg(
        F.count(F.lit(1)).alias("patients"), F.count_if(F.col("discharge_date").isNull()).alias("admitted_open")
    )
    roster = doctors.select(
        F.col("doctor_id").alias("assigned_doctor_id"), "specialization", F.lit(True).alias("known")
    )
    return load.join(roster, "assigned_doctor_id", "left").select(
        "assigned_doctor_id",
        "patients",
        "admitted_open",
        F.coalesce("known", F.lit(False)).alias("known"),
        "specialization",
    )


def hospital_patient_stay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Length of stay per staged patient from the normalised admission and discharge dates."""
    patients = hospital.hospital_stage(spark, source_dir, "patients")
    adm = F.try_to_date(F.col("admission_date"), "yyyy-MM-dd")
    dis = F.try_to_date(F.col("discharge_date"), "yyyy-MM-dd")
    out = patients.select("patient_id", adm.alias("admission_date"), dis.alias("discharge_date"))
    days = F.datediff("discharge_date", "admission_date")
    return out.select(
        "patient_id",
        "admission_date",
        "discharge_date",
        F.when(F.col("admission_date").isNotNull() & F.col("discharge_date").isNotNull() & (days >= 0), days)
        .cast("int")
        .alias("stay_days"),
        F.when(F.col("discharge_date").isNull(), "open")
        .when(F.col("admission_date").isNull() | (days < 0), "invalid")
        .otherwise("closed")
        .alias("status"),
    )

