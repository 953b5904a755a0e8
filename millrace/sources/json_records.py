"""Strict parsing of JSON strings into typed columns, for batch and streaming queries.

``from_json`` coerces numbers to strings, ignores trailing content, and reports a single invalid
field as a malformed record. Parsing through ``variant`` distinguishes these cases, parses each
record once, and supports code generation.
"""

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.sql_text import build_eval_once_expr, quote_name
from millrace.sources.fields import ANY, WELL_FORMED, Field, FieldType, Layout, type_sql

_END_MARKER = "_end_of_record"

# Epoch millisecond range covering years 1 through 9999.
_MILLIS_RANGE = "-62135596800000 AND 253402300799999"

# Strings are the only JSON values that can be cast to binary, so the cast doubles as a type check.
_RAW_TYPES = {"string": "binary", "any": "string"}

_TYPE_PREDICATES = {
    "integer": "= 'BIGINT'",
    "millis": "= 'BIGINT'",
    "number": "NOT IN ('STRING', 'BOOLEAN')",
    "boolean": "= 'BOOLEAN'",
}


def parse_json(rows: DataFrame, column: str, layout: Layout) -> DataFrame:
    """Parse JSON strings, adding the layout's fields and a ``well_formed`` flag.

    A record is well-formed if it is exactly one JSON object. Missing fields and type mismatches are
    null, as are all fields of a malformed record. For duplicate keys, the last value is used.
    """
    allow_duplicate_json_keys(rows.sparkSession)
    input_columns = [quote_name(name) for name in rows.columns]
    for projection in _build_parsing_steps(column, layout):
        rows = rows.selectExpr(*input_columns, *projection)
    return rows


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate keys in the variant parser. This can only be configured at session level."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def json_view_query(relation: str, column: str, layout: Layout) -> str:
    """Build a query for a view definition that selects a SQL relation's well-formed records."""
    for projection in _build_parsing_steps(column, layout):
        relation = f"(SELECT {', '.join(projection)} FROM {relation})"
    return f"SELECT {', '.join(map(quote_name, layout))} FROM {relation} WHERE {WELL_FORMED}"


def _build_parsing_steps(column: str, layout: Layout) -> list[list[str]]:
    """Build the sequence of projections that parses a JSON string into typed columns."""
    # Parsing stops after one value, so wrap it in an array with a sentinel to detect trailing text.
    wrapped_json = f"""try_parse_json(concat('[', {quote_name(column)}, ',{{"{_END_MARKER}":[]}}]'))"""
    element_layout = {**layout, _END_MARKER: [ANY]}
    raw_type = type_sql(
        [element_layout], lambda leaf: _RAW_TYPES.get(leaf.json_kind, "variant")
    )
    is_single_value = f"size(_pair) = 2 AND get(_pair, 1).{_END_MARKER} IS NOT NULL"
    field_exprs = {
        name: _cast_field_sql(f"_record.{quote_name(name)}", field)
        for name, field in layout.items()
    }
    output_exprs = {WELL_FORMED: "_record IS NOT NULL", **field_exprs}
    return [
        [build_eval_once_expr({"_pair": f"try_cast({wrapped_json} AS {raw_type})"})],
        [
            build_eval_once_expr(
                {"_record": f"IF({is_single_value}, get(_pair, 0), NULL)"}
            )
        ],
        [f"{expr} AS {quote_name(name)}" for name, expr in output_exprs.items()],
        [build_eval_once_expr({name: quote_name(name) for name in output_exprs})],
    ]


def _cast_field_sql(expr: str, field: Field) -> str:
    if isinstance(field, FieldType):
        return _cast_scalar_sql(expr, field)
    if isinstance(field, list):
        return f"transform({expr}, element -> {_cast_field_sql('element', field[0])})"
    struct_fields = ", ".join(
        f"{_cast_field_sql(f'{expr}.{quote_name(name)}', child)} AS {quote_name(name)}"
        for name, child in field.items()
    )
    return f"IF({expr} IS NULL, NULL, struct({struct_fields}))"


def _cast_scalar_sql(expr: str, field: FieldType) -> str:
    if field.json_kind in _RAW_TYPES:
        return field.from_text(f"CAST({expr} AS string)")
    matches_type = f"schema_of_variant({expr}) {_TYPE_PREDICATES[field.json_kind]}"
    if field.json_kind != "millis":
        return f"CASE WHEN {matches_type} THEN try_cast({expr} AS {field.sql_type}) END"
    millis = f"try_cast({expr} AS bigint)"
    return (
        f"CASE WHEN {matches_type} AND {millis} BETWEEN {_MILLIS_RANGE} "
        f"THEN timestampadd(MILLISECOND, {millis}, TIMESTAMP_NTZ '1970-01-01') END"
    )
