"""Row-level expressions that span multiple fields."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_codegen_barrier(value: Column) -> Column:
    """Wrap a column in a no-op that excludes the enclosing operator from whole-stage codegen.

    Whole-stage codegen fuses adjacent operators into one method. The JVM does not JIT-compile methods
    over 8000 bytes, so they run at a third of the speed, and operators over all fields of a wide row
    exceed that limit. An operator with a higher-order function is split into small methods instead.
    """
    return F.transform(F.array(value), lambda x: x)[0]


def _count_true(conditions: Iterable[str]) -> Column:
    return F.expr(" + ".join(f"int({condition})" for condition in conditions))


def count_non_null_fields(fields: Iterable[str]) -> Column:
    """Count how many of the given fields are non-null in each row."""
    return _count_true(f"`{field}` IS NOT NULL" for field in fields)


def count_differing_fields(left: str, right: str, fields: Iterable[str]) -> Column:
    """Count the fields that differ between two struct columns, using null-safe comparison."""
    return _count_true(
        f"{left}.`{field}` IS DISTINCT FROM {right}.`{field}`" for field in fields
    )


def count_exclusive_fields(left: str, right: str, fields: Iterable[str]) -> Column:
    """Count the fields that are non-null in the struct column ``left`` but null in ``right``."""
    return _count_true(
        f"{left}.`{field}` IS NOT NULL AND {right}.`{field}` IS NULL"
        for field in fields
    )
