"""Explicit schemas for the input tables, so that no job depends on schema inference.

Identifiers, ZIP codes and times of day are strings to preserve leading zeros. Dates that the
records system exports without validation remain strings until the silver layer casts them.
Timestamps are in UTC.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


VITAL_SIGN_TYPES = {
    "heart_rate": INT,
    "systolic_bp": INT,
    "diastolic_bp": INT,
    "temperature_f": DOUBLE,
    "respiratory_rate": INT,
    "spo2_percent": INT,
    "pain_level": INT,
}

# Schemas of the records system's nightly exports, with columns in file order.
EXPORT_SCHEMAS = {
    "patients": _build_schema(
        patient_id=TEXT,
        first_name=TEXT,
        last_name=TEXT,
        date_of_birth=TEXT,
        age=INT,
        gender=TEXT,
        race=TEXT,
        zip_code=TEXT,
        city=TEXT,
        state=TEXT,
        insurance_type=TEXT,
        primary_care_provider=TEXT,
        risk_score=DOUBLE,
    ),
    "encounters": _build_schema(
        encounter_id=TEXT,
        patient_id=TEXT,
        encounter_date=DATE,
        encounter_time=TEXT,
        discharge_date=DATE,
        encounter_type=TEXT,
        facility_id=TEXT,
        facility_name=TEXT,
        department=TEXT,
        primary_diagnosis_code=TEXT,
        primary_diagnosis_description=TEXT,
        attending_provider=TEXT,
        discharge_disposition=TEXT,
        length_of_stay_days=INT,
        total_charges=DOUBLE,
    ),
    "conditions": _build_schema(
        condition_id=TEXT,
        patient_id=TEXT,
        encounter_id=TEXT,
        condition_code=TEXT,
        condition_description=TEXT,
        condition_type=TEXT,
        date_diagnosed=TEXT,
        status=TEXT,
    ),
    "medications": _build_schema(
        medication_id=TEXT,
        patient_id=TEXT,
        encounter_id=TEXT,
        medication_name=TEXT,
        medication_class=TEXT,
        dosage=TEXT,
        frequency=TEXT,
        prescriber=TEXT,
        start_date=TEXT,
        end_date=TEXT,
        status=TEXT,
    ),
    "vitals": _build_schema(
        vital_id=TEXT,
        patient_id=TEXT,
        encounter_id=TEXT,
        facility_name=TEXT,
        department=TEXT,
        reading_time=TEXT,
        **VITAL_SIGN_TYPES,
    ),
    "clinical_notes": _build_schema(
        note_id=TEXT,
        patient_id=TEXT,
        encounter_id=TEXT,
        note_date=TEXT,
        note_type=TEXT,
        provider=TEXT,
        note_text=TEXT,
    ),
    "claims": _build_schema(
        claim_id=TEXT,
        patient_id=TEXT,
        encounter_id=TEXT,
        claim_date=TEXT,
        payer=TEXT,
        payer_type=TEXT,
        claim_amount=DOUBLE,
        paid_amount=DOUBLE,
        denied_amount=DOUBLE,
        patient_responsibility=DOUBLE,
        denial_reason=TEXT,
        claim_status=TEXT,
        days_to_payment=INT,
    ),
}

INPUT_SCHEMAS = {
    **EXPORT_SCHEMAS,
    "monitor_readings": _build_schema(
        patient_id=TEXT,
        facility_name=TEXT,
        department=TEXT,
        patient_condition=TEXT,
        reading_time=TIMESTAMP,
        **VITAL_SIGN_TYPES,
        received_at=TIMESTAMP,
    ),
    "monitor_messages": _build_schema(
        message_id=LONG, received_at=TIMESTAMP, body=TEXT
    ),
    "note_replies": _build_schema(
        reply_id=LONG,
        note_id=TEXT,
        task=TEXT,
        replied_at=TIMESTAMP,
        reply_text=TEXT,
        error_text=TEXT,
    ),
    "clinical_terms": _build_schema(
        term_id=LONG,
        term=TEXT,
        term_kind=TEXT,
        preferred_name=TEXT,
        code=TEXT,
        confidence=TEXT,
    ),
    "eval_cases": _build_schema(
        case_id=LONG,
        evaluation_id=LONG,
        agent_name=TEXT,
        run_at=TIMESTAMP,
        question=TEXT,
        expected_answer=TEXT,
        actual_answer=TEXT,
        judge_reply=TEXT,
        expected_verdict=TEXT,
    ),
}
