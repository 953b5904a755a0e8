"""Helpers for building SQL strings."""

from collections.abc import Mapping


def quote_name(name: str) -> str:
    """Quote and escape a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_sql_string(text: str) -> str:
    """Quote and escape a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def build_eval_once_expr(columns: Mapping[str, str]) -> str:
    """Build a select expression that outputs the named expressions as columns, each evaluated once.

    The optimizer inlines a regular column's expression into every filter that references it. It
    cannot inline through a generator, even one that yields a single row.
    """
    fields = ", ".join(
        f"{expr} AS {quote_name(name)}" for name, expr in columns.items()
    )
    return f"inline(array(struct({fields})))"
