"""Employee jobs: salary analysis, the reporting hierarchy and staff tables.

The reporting hierarchy is not a strict tree: it has multiple roots, missing links and cycles.
"""

from millrace.plans.staff.analysis import (
    department_pay_ranks,
    employee_node_types,
    employee_search,
    org_chart_levels,
)
from millrace.plans.staff.tables import (
    attrition_risk_versions,
    delimited_collections_load,
    employee_catalog_load,
    employee_update_delete,
    high_earners_export,
)

__all__ = [
    "attrition_risk_versions",
    "delimited_collections_load",
    "department_pay_ranks",
    "employee_catalog_load",
    "employee_node_types",
    "employee_search",
    "employee_update_delete",
    "high_earners_export",
    "org_chart_levels",
]
