"""The hospital model as data: declared columns, keys, references and checks.

Every column of the model is required.  Entity ids are 64-bit.  Money is
``decimal(12,2)``.  The order of ``MODEL_TABLES`` is the load order: a parent
always comes before its children.
"""

from __future__ import annotations

from pyspark.sql import types as T

MODEL_TABLES: tuple[str, ...] = (
    "departments",
    "providers",
    "patients",
    "encounters",
    "diagnoses",
    "procedures",
    "prescriptions",
    "billing",
)

MONEY = T.DecimalType(12, 2)

_L, _S, _D, _I, _B = T.LongType(), T.StringType(), T.DateType(), T.IntegerType(), T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "departments": _struct(("department_id", _L), ("department_name", _S), ("department_type", _S), ("floor", _I)),
    "providers": _struct(
        ("provider_id", _L), ("first_name", _S), ("last_name", _S), ("specialty", _S),
        ("department_id", _L), ("hire_date", _D),
    ),
    "patients": _struct(
        ("patient_id", _L), ("first_name", _S), ("last_name", _S), ("gender", _S), ("birth_date", _D),
        ("city", _S), ("state", _S), ("insurance_provider", _S), ("registration_date", _D),
    ),
    "encounters": _struct(
        ("encounter_id", _L), ("patient_id", _L), ("provider_id", _L), ("department_id", _L),
        ("admit_date", _D), ("discharge_date", _D), ("admission_type", _S), ("discharge_disposition", _S),
    ),
    "diagnoses": _struct(
        ("diagnosis_id", _L), ("encounter_id", _L), ("icd10_code", _S), ("diagnosis_description", _S),
        ("is_primary", _B),
    ),
    "procedures": _struct(("procedure_id", _L), ("encounter_id", _L), ("procedure_name", _S), ("procedure_date", _D)),
    "prescriptions": _struct(("prescription_id", _L), ("encounter_id", _L), ("medication_name", _S), ("route", _S)),
    "billing": _struct(
        ("encounter_id", _L), ("total_charge", MONEY), ("insurance_paid", MONEY), ("patient_paid", MONEY),
        ("payment_status", _S),
    ),
}

# Primary key of each table: its first column (billing holds one claim per encounter).
PRIMARY_KEYS: dict[str, str] = {name: SCHEMAS[name].fieldNames()[0] for name in MODEL_TABLES}

# Foreign keys as (child table, child column, parent table, parent column), in load order.
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("providers", "department_id", "departments", "department_id"),
    ("encounters", "patient_id", "patients", "patient_id"),
    ("encounters", "provider_id", "providers", "provider_id"),
    ("encounters", "department_id", "departments", "department_id"),
    ("diagnoses", "encounter_id", "encounters", "encounter_id"),
    ("procedures", "encounter_id", "encounters", "encounter_id"),
    ("prescriptions", "encounter_id", "encounters", "encounter_id"),
    ("billing", "encounter_id", "encounters", "encounter_id"),
)


def columns(table: str) -> list[str]:
    """Declared column names of a model table, in declared order."""
    return SCHEMAS[table].fieldNames()
