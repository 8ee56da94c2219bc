"""Declarations of the retail and hospital entities.

Each retail entity has a stage contract: columns in order, types, text length
limits and required columns, followed by the shared source and audit columns.
Each hospital entity keeps its file's columns as text, names its day-first date
columns and gets a load timestamp. Pipelines are generic over these
declarations, so the ten near-identical jobs are one code path.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

from strata.operators.contracts import Contract, Field

S = T.StringType()
TS = T.TimestampNTZType()
DEC = T.DecimalType(10, 2)
INT = T.IntegerType()
BOOL = T.BooleanType()
DATE = T.DateType()


def _text(name: str, limit: int, required: bool = False) -> Field:
    return Field(name, S, limit, required)


# Columns every retail table ends with: the feeding system and its quality
# label, then six audit columns stamped by each load or stage run.
SHARED = (
    _text("source_system", 50),
    _text("dq_flag", 20),
    Field("dw_created_date", TS),
    Field("dw_modified_date", TS),
    _text("dw_created_by", 100),
    _text("dw_modified_by", 100),
    _text("run_id", 36),
    _text("batch_id", 36),
)

ACCEPTED_DQ_FLAGS = ("valid", "invalid", "duplicate")


@dataclass(frozen=True)
class RetailEntity:
    name: str  # entity name used in reports: customers, contact, ...
    source: str  # extract table
    contract: Contract
    history_checks: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        return self.contract.key[0]

    @property
    def business_fields(self) -> tuple[Field, ...]:
        audit = {f.name for f in SHARED[2:]}
        return tuple(f for f in self.contract.fields if f.name not in audit)

    @property
    def required(self) -> list[str]:
        return self.contract.required


def _retail(name: str, source: str, key: str, fields: tuple[Field, ...], history: tuple[str, ...] = ()) -> RetailEntity:
    return RetailEntity(name, source, Contract(f"{name}_stage", fields + SHARED, (key,)), history)


CUSTOMERS = _retail(
    "customers",
    "retail_customer_extract",
    "customer_id",
    (
        _text("customer_id", 36, True),
        _text("first_name", 100),
        _text("last_name", 100),
        _text("gender", 10),
        Field("date_of_birth", DATE),
        Field("registration_date", DATE),
        _text("customer_type", 20),
        _text("status", 20),
    ),
    history=("status", "customer_type"),
)

CONTACT = _retail(
    "contact",
    "retail_contact_extract",
    "contact_id",
    (
        _text("contact_id", 36, True),
        _text("customer_id", 36, True),
        _text("email", 100),
        _text("phone", 15),
        _text("contact_type", 20),
        Field("is_verified", BOOL),
    ),
)

ADDRESS = _retail(
    "address",
    "retail_address_extract",
    "address_id",
    (
        _text("address_id", 36, True),
        _text("customer_id", 36, True),
        _text("contact_id", 36),
        _text("address_type", 20),
        _text("address_line1", 200),
        _text("address_line2", 200),
        _text("city", 100),
        _text("state", 100),
        _text("country", 100),
        _text("postal_code", 20),
        Field("is_default", BOOL),
    ),
)

PRODUCTS = _retail(
    "products",
    "retail_product_extract",
    "product_id",
    (
        _text("product_id", 36, True),
        _text("name", 200),
        _text("category", 100),
        _text("brand", 100),
        Field("unit_price", DEC),
        Field("available_quantity", INT),
        _text("status", 20),
    ),
)

ORDERS = _retail(
    "orders",
    "retail_order_extract",
    "order_id",
    (
        _text("order_id", 36, True),
        _text("product_id", 36, True),
        _text("customer_id", 36, True),
        Field("order_date", TS),
        Field("quantity", INT),
        Field("unit_price", DEC),
        Field("total_amount", DEC),
        _text("order_status", 20),
        _text("payment_method", 20),
    ),
    history=("order_status",),
)

TRANSACTIONS = _retail(
    "transactions",
    "retail_payment_extract",
    "transaction_id",
    (
        _text("transaction_id", 36, True),
        _text("order_id", 36, True),
        _text("customer_id", 36, True),
        Field("transaction_date", TS),
        Field("amount", DEC),
        _text("payment_method", 20),
        _text("transaction_type", 20),
        _text("transaction_status", 20),
        _text("payment_gateway", 50),
        _text("gateway_reference_id", 100),
        _text("currency", 10),
    ),
)

RETAIL = (CUSTOMERS, CONTACT, ADDRESS, PRODUCTS, ORDERS, TRANSACTIONS)

# Not-null source checks per retail raw table (besides accepted dq_flag values).
RETAIL_SOURCE_NOT_NULL = {
    "customers": ("customer_id",),
    "contact": ("contact_id", "customer_id"),
    "address": ("address_id", "customer_id"),
    "products": ("product_id",),
    "orders": ("order_id", "customer_id", "product_id"),
    "transactions": ("transaction_id", "order_id"),
}


@dataclass(frozen=True)
class HospitalEntity:
    name: str  # doctors, employees, patients, transactions
    source: str  # daily file table
    columns: tuple[str, ...]
    date_columns: tuple[str, ...] = ()
    history_checks: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def raw_schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(c, S) for c in self.columns] + [T.StructField("load_ts", T.TimestampType())]
        )


DOCTORS = HospitalEntity(
    "doctors",
    "hospital_doctor_file",
    (
        "doctor_id", "first_name", "last_name", "specialization", "license_number",
        "department", "years_experience", "phone", "email", "consultation_fee",
    ),
)

EMPLOYEES = HospitalEntity(
    "employees",
    "hospital_employee_file",
    (
        "employee_id", "first_name", "last_name", "role", "department", "hire_date",
        "salary", "phone", "email", "shift",
    ),
    date_columns=("hire_date",),
)

PATIENTS = HospitalEntity(
    "patients",
    "hospital_patient_file",
    (
        "patient_id", "first_name", "last_name", "date_of_birth", "gender", "blood_group",
        "phone", "address", "city", "admission_date", "discharge_date", "diagnosis",
        "assigned_doctor_id",
    ),
    date_columns=("date_of_birth", "admission_date", "discharge_date"),
)

CHARGES = HospitalEntity(
    "transactions",
    "hospital_charge_file",
    ("transaction_id", "patient_id", "transaction_date", "service_type", "amount", "payment_method", "status"),
    date_columns=("transaction_date",),
    history_checks=("status", "payment_method", "amount"),
)

HOSPITAL = (DOCTORS, EMPLOYEES, PATIENTS, CHARGES)


def retail_entity(name: str) -> RetailEntity:
    for e in RETAIL:
        if e.name == name:
            return e
    raise KeyError(name)


def hospital_entity(name: str) -> HospitalEntity:
    for e in HOSPITAL:
        if e.name == name:
            return e
    raise KeyError(name)
