"""Cross-domain constraint checks and schema inference.

Files enforce neither types nor keys, so these jobs profile and validate the actual data.
"""

from millrace.plans.governance.constraints import (
    constraint_offending_rows,
    constraint_violations,
)
from millrace.plans.governance.inference import csv_schema_inference

__all__ = [
    "constraint_offending_rows",
    "constraint_violations",
    "csv_schema_inference",
]
