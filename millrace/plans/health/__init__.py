"""Hospital admissions: bronze, silver and gold layers, and diagnosis reports.

Hospitals deliver a daily admissions file. The data is stored raw, typed and enriched with diagnosis
descriptions, and then aggregated for care planning.
"""

from millrace.plans.health.layers import (
    patient_expectations_drop,
    patient_gold_statistics,
    patient_silver_stream,
)
from millrace.plans.health.reports import (
    diagnosis_age_bands,
    diagnosis_gender_ratio,
    diagnosis_top3,
    patient_null_profile,
    patient_senior_flags,
)

__all__ = [
    "diagnosis_age_bands",
    "diagnosis_gender_ratio",
    "diagnosis_top3",
    "patient_expectations_drop",
    "patient_gold_statistics",
    "patient_null_profile",
    "patient_senior_flags",
    "patient_silver_stream",
]
