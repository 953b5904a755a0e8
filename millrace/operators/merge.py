"""MERGE and other SQL-style DML statements as DataFrame transformations."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Self

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.functions.sql_text import quote_name
from millrace.operators.joins import salted_join

# Boolean tombstone column that marks a source row's key for deletion.
DELETED_COLUMN = "_deleted"

# Struct columns that hold the full target row and the full source row of a match.
STORED, NEW = "_stored", "_new"

_DUPLICATE_KEY_MESSAGE = "a merge was given several rows for the key "


class DuplicateKeyError(ValueError):
    """Raised when the source of a merge has more than one row for a key."""


def stored(name: str) -> Column:
    """Reference a column of the target row in a ``MergeRule``."""
    return F.col(f"{STORED}.{quote_name(name)}")


def new(name: str) -> Column:
    """Reference a column of the source row in a ``MergeRule``."""
    return F.col(f"{NEW}.{quote_name(name)}")


@dataclass(frozen=True, eq=False)
class MergeRule:
    """The WHEN MATCHED behavior of a merge. Expressions use ``stored`` and ``new``.

    Attributes:
        update: Columns to copy from the source, or a mapping of columns to new values. Defaults to
            all source columns. If set, the source may have extra columns, which aren't stored.
        when: Condition that a matched row must meet to be updated or deleted.
        remove_when: Additional condition under which the row is deleted instead of updated.
    """

    update: Sequence[str] | Mapping[str, Column] | None = None
    when: Column | None = None
    remove_when: Column | None = None

    @classmethod
    def latest_wins(cls, order: Sequence[str]) -> Self:
        """Keep the latest row by the ``order`` columns, so batches can arrive out of order."""
        return cls(when=F.struct(*map(new, order)) >= F.struct(*map(stored, order)))

    @classmethod
    def earliest_wins(cls, order: Sequence[str]) -> Self:
        """Keep the earliest row by the ``order`` columns."""
        return cls(when=~cls.latest_wins(order).when)

    @classmethod
    def adding(cls, columns: Iterable[str], remove_when: Column | None = None) -> Self:
        """Add the source values to the target values in ``columns``, which must be non-null."""
        return cls(
            {name: stored(name) + new(name) for name in columns},
            remove_when=remove_when,
        )

    def assignments(self, default_columns: Iterable[str]) -> dict[str, Column]:
        """Return a mapping from each updated column to its new value."""
        if isinstance(self.update, Mapping):
            return dict(self.update)
        return {
            name: new(name)
            for name in (default_columns if self.update is None else self.update)
        }


def join_target_and_source(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    bucket_spec: tuple[int, str] | None = None,
) -> DataFrame:
    """Return a null-safe full outer join as the keys plus the ``STORED`` and ``NEW`` structs.

    Both sides share one shuffle. ``bucket_spec`` gives its partition count and a partition ID
    column derived from the keys, so the result can be written by that column without another
    shuffle. Evaluating the result fails if the source has duplicate keys.
    """
    keys = [*bucket_spec[1:], *keys] if bucket_spec else keys
    quoted_keys = list(map(quote_name, keys))
    union_df = target.selectExpr(*quoted_keys, f"struct(*) AS {STORED}").unionByName(
        source.selectExpr(*quoted_keys, f"struct(*) AS {NEW}"), allowMissingColumns=True
    )
    window = f"OVER (PARTITION BY {', '.join(quoted_keys)})"
    error_expr = f"raise_error('{_DUPLICATE_KEY_MESSAGE}' || to_json(struct({', '.join(quoted_keys)})))"
    source_expr = (
        f"IF(count({NEW}) {window} > 1, {error_expr}, first({NEW}, true) {window})"
    )
    return (
        (union_df.repartitionById(*bucket_spec) if bucket_spec else union_df)
        .selectExpr(
            *quoted_keys,
            STORED,
            f"{source_expr} AS {NEW}",
            f"count({STORED}) {window} AS _held",
        )
        .filter(f"{STORED} IS NOT NULL OR _held = 0")
        .drop("_held")
    )


def merge_rows(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    rule: MergeRule = MergeRule(),
    bucket_spec: tuple[int, str] | None = None,
) -> DataFrame:
    """Return the result of a MERGE of ``source`` into ``target``.

    The source must have all target columns and may include ``DELETED_COLUMN``. Source nulls
    overwrite target values, and a condition that evaluates to null is treated as false.
    """
    is_tombstone = F.expr(
        f"{NEW}.{DELETED_COLUMN} IS TRUE"
        if DELETED_COLUMN in source.columns
        else "false"
    )
    should_apply = F.col(NEW).isNotNull() & (True if rule.when is None else rule.when)
    should_delete = (
        is_tombstone if rule.remove_when is None else is_tombstone | rule.remove_when
    )
    assignments = rule.assignments(target.columns)

    def build_row(values: Iterable[Column]) -> Column:
        return F.struct(*values).cast(target.schema.toNullable())

    updated_row = build_row(
        assignments[n] if n in assignments else stored(n) for n in target.columns
    )
    merged_row = (
        F.when(
            F.col(STORED).isNull(),
            F.when(~is_tombstone, build_row(map(new, target.columns))),
        )
        .when(should_apply & should_delete, None)
        .when(should_apply, updated_row)
        .otherwise(F.col(STORED))
    )
    merged_df = join_target_and_source(target, source, keys, bucket_spec).select(
        merged_row.alias("_row")
    )
    return merged_df.filter("_row IS NOT NULL").select("_row.*")


@contextmanager
def refusing_repeated_keys() -> Iterator[None]:
    """Raise ``DuplicateKeyError`` when an action on ``merge_rows`` output hits a duplicate key."""
    try:
        yield
    except PySparkException as error:
        if _DUPLICATE_KEY_MESSAGE not in str(error):
            raise
        raise DuplicateKeyError(
            _DUPLICATE_KEY_MESSAGE
            + str(error).partition(_DUPLICATE_KEY_MESSAGE)[2].split("\n")[0]
        ) from error


def replace_by_key(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Delete all target rows for each source key, then insert the source. Null keys never match."""
    unmatched_df = salted_join(
        target, source.select(*keys).distinct(), keys, "left_anti"
    )
    inserts_df = (
        source.filter(f"{DELETED_COLUMN} IS NOT TRUE")
        if DELETED_COLUMN in source.columns
        else source
    )
    return inserts_df.select(*target.columns).unionByName(unmatched_df)


def upsert_totals(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add source rows to the target totals, inserting new keys. All non-key columns are summed."""
    sums = [
        F.sum(field.name).cast(field.dataType).alias(field.name)
        for field in target.schema
        if field.name not in keys
    ]
    return target.unionByName(source).groupBy(*keys).agg(*sums)


def with_defaults(
    df: DataFrame, schema: StructType, defaults: Mapping[str, object]
) -> DataFrame:
    """Conform rows to ``schema`` as INSERT does, filling missing columns with a default or null."""
    unknown_columns = [name for name in df.columns if name not in schema.names]
    if unknown_columns:
        raise ValueError(f"the table has no column {', '.join(unknown_columns)}")
    values = {name: F.lit(defaults.get(name)) for name in schema.names}
    values.update({name: F.col(name) for name in df.columns})
    return df.select(*(values[f.name].cast(f.dataType).alias(f.name) for f in schema))


def apply_update(df: DataFrame, assignments: Mapping[str, Column]) -> DataFrame:
    """Apply assignments as UPDATE does: each reads the old values and keeps its column's type."""
    return df.withColumns(
        {
            name: value.cast(df.schema[name].dataType)
            for name, value in assignments.items()
        }
    )
