"""What each job returns, stated as one plain DuckDB query over the input tables.

The statement of a job is the ``.sql`` file of its name beside its module. It is a second,
single-machine definition of the result that the tests hold the Spark job against.

In a statement, ``{{name}}`` stands for the file ``name.sql`` in the same folder, and ``{{NAME}}``
for the well-formed records of the feed or topic that the job's module knows by that name.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

from millrace.sources import fields
from millrace.sources.feeds import Feed
from millrace.sources.topics import Topic

_TEXT_PATTERNS = {
    fields.DATE: r"\d{4}-\d{2}-\d{2}",
    fields.TIME: r"\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d",
    fields.ISO_TIME: r"\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ?",
    fields.INT: r"[-+]?\d+",
    fields.BIGINT: r"[-+]?\d+",
    fields.DOUBLE: r"[-+]?[0-9.]+([eE][-+]?\d+)?",
}
_CSV_FIELD = r'("(?:[^"\r\n]|"")*"|[^",\r\n]*)'


def get_job_sql(job: Callable) -> str | None:
    """The statement of a job, or None if SQL can't state its result."""
    module = inspect.getmodule(job)
    folder = Path(module.__file__).parent

    def statement(name: str) -> str:
        if name.isupper():
            return _json_records_sql(getattr(module, name))
        text = (folder / f"{name}.sql").read_text(encoding="utf-8")
        return re.sub(r"\{\{(\w+)\}\}", lambda match: f"({statement(match[1])})", text)

    return (
        statement(job.__name__) if (folder / f"{job.__name__}.sql").exists() else None
    )


def _json_records_sql(source: Feed | Topic) -> str:
    if isinstance(source, Topic):
        kept, text = "message_id, arrived_at", "payload"
        rows = f"topic_messages WHERE topic = '{source.name}'"
    else:
        kept, text = "record_id, file_date", "body"
        rows = f"landing_records WHERE feed = '{source.name}'"
        if source.file_format == "csv":
            return _csv_records_sql(kept, rows, source.layout)
    document = (
        f"CASE WHEN NOT json_valid({text}) THEN NULL "
        f"WHEN json_type({text}) = 'OBJECT' THEN {text}::JSON END"
    )
    typed = ", ".join(
        _json_fields_sql("document", source.layout, '{value} AS "{name}"')
    )
    return (
        f"SELECT {kept}, document, {typed} FROM (SELECT *, {document} AS document FROM {rows}) "
        "WHERE document IS NOT NULL"
    )


def _csv_records_sql(kept: str, rows: str, layout: fields.Layout) -> str:
    line = ",".join([_CSV_FIELD] * len(layout))
    unquoted = """nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')"""
    texts = f"[{unquoted} FOR f IN regexp_extract_all(body || ',', '{_CSV_FIELD},', 1)]"
    typed = ", ".join(
        f'{_cast_text_sql(f"texts[{position}]", field)} AS "{name}"'
        for position, (name, field) in enumerate(layout.items(), start=1)
    )
    return (
        f"SELECT {kept}, texts, {typed} FROM (SELECT *, {texts} AS texts FROM {rows} "
        f"AND line_no <> 0 AND regexp_full_match(body, '{line}'))"
    )


def _cast_text_sql(text: str, field: fields.FieldType) -> str:
    if field not in _TEXT_PATTERNS:
        return text
    fits = f"regexp_full_match({text}, '{_TEXT_PATTERNS[field]}')"
    return f"CASE WHEN {fits} THEN try_cast({text} AS {field.sql_type.removesuffix('_ntz')}) END"


def _json_fields_sql(document: str, layout: fields.Layout, template: str) -> list[str]:
    return [
        template.format(
            name=name,
            value=_cast_json_sql(f"json_extract({document}, '{name}')", field),
        )
        for name, field in layout.items()
    ]


def _cast_json_sql(value: str, field: fields.Field) -> str:
    text = f"json_extract_string({value}, '$')"
    if isinstance(field, list):
        element = f"e{len(value)}"
        kinds = "'ARRAY'"
        typed = f"[{_cast_json_sql(element, field[0])} FOR {element} IN json_extract({value}, '$[*]')]"
    elif isinstance(field, dict):
        kinds = "'OBJECT'"
        typed = f"""struct_pack({", ".join(_json_fields_sql(value, field, '"{name}" := {value}'))})"""
    elif field.json_kind == "any":
        return text
    else:
        kinds, typed = {
            "string": ("'VARCHAR'", _cast_text_sql(text, field)),
            "integer": ("'BIGINT', 'UBIGINT'", f"try_cast({text} AS {field.sql_type})"),
            "number": (
                "'BIGINT', 'UBIGINT', 'DOUBLE'",
                f"try_cast({text} AS {field.sql_type})",
            ),
            "boolean": ("'BOOLEAN'", f"{text} = 'true'"),
            "millis": ("'BIGINT', 'UBIGINT'", f"epoch_ms(try_cast({text} AS bigint))"),
        }[field.json_kind]
    return f"CASE WHEN json_type({value}) IN ({kinds}) THEN {typed} END"
