"""Strict parsing of CSV lines into typed columns, for batch and streaming queries.

Each record is one comma-delimited line. Fields may be double-quoted, with embedded quotes escaped
by doubling, and empty fields are null. Spark's CSV reader repairs unbalanced quotes and ignores
field count mismatches after column pruning; this parser treats both as malformed records.
"""

from pyspark.sql import DataFrame

from millrace.functions.sql_text import build_eval_once_expr, quote_name
from millrace.sources.fields import WELL_FORMED, Layout

WELL_TYPED = "well_typed"

# Possessive quantifiers match in linear time and constant stack space, regardless of line length.
_UNQUOTED_FIELD = r'[^",\r\n]*+'
_QUOTED_CONTENT = r'[^"\r\n]*+(?:""[^"\r\n]*+)*+'
_FIELD = f'(?:"{_QUOTED_CONTENT}"|{_UNQUOTED_FIELD})'
_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_CONTENT = f'"?+((?<="){_QUOTED_CONTENT}|{_UNQUOTED_FIELD})"?+,'


def fields_sql(line: str) -> str:
    """Build SQL that splits a line into a field array (null for invalid CSV). See ``value_sql``."""
    no_special_chars = rf"""NOT (contains({line}, '"') OR contains({line}, '\n') OR contains({line}, '\r'))"""
    return (
        f"CASE WHEN {no_special_chars} THEN split({line}, ',') WHEN {line} RLIKE r'{_LINE}' "
        f"THEN regexp_extract_all(concat({line}, ','), r'{_CONTENT}', 1) END"
    )


def value_sql(field: str) -> str:
    """Build SQL that unescapes an element of ``fields_sql`` and converts empty strings to null."""
    return f"""IF({field} = '', NULL, replace({field}, '""', '"'))"""


def parse_csv(rows: DataFrame, column: str, layout: Layout) -> DataFrame:
    """Parse CSV lines, adding the layout's fields and the ``well_formed`` and ``well_typed`` flags.

    ``well_typed`` is true if the record is well-formed and every non-empty field matches its type.
    Empty fields and type mismatches are null, as are all fields of a malformed record.
    """
    split_df = rows.selectExpr(
        "*", build_eval_once_expr({"_fields": fields_sql(quote_name(column))})
    )
    is_well_formed = f"size(_fields) <=> {len(layout)}"
    field_exprs, checks = [], [is_well_formed]
    for position, (name, field) in enumerate(layout.items()):
        text_expr = value_sql(f"get(_fields, {position})")
        field_exprs.append(
            f"IF({is_well_formed}, {field.from_text(text_expr)}, NULL) AS {quote_name(name)}"
        )
        checks.append(
            f"({text_expr} IS NULL OR {field.from_text(text_expr)} IS NOT NULL)"
        )
    return split_df.selectExpr(
        *map(quote_name, rows.columns),
        f"{is_well_formed} AS {WELL_FORMED}",
        f"{' AND '.join(checks)} AS {WELL_TYPED}",
        *field_exprs,
    )
