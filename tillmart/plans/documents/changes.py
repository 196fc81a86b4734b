"""Change data capture for document headers. Compares two snapshots because the source logs no updates or deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, struct, when

from tillmart.errors import SchemaError
from tillmart.sinks import Target, publish
from tillmart.sources import Source, Tables

EARLIER = "vista_documento"
LATER = "vista_documento_posterior"
_DOCUMENT_KEY = "cod_documento"


def document_change_capture(
    spark: SparkSession, source: Source, target: Target | None = None
) -> DataFrame:
    """Return the headers inserted, deleted or updated between the snapshots, with their changed columns.

    Comparisons are exact and null-safe. The table at ``target`` also stores the full ``old`` and ``new``
    header for each change.
    """
    tables = Tables(spark, source)
    if mismatched_columns := set(tables.column_names(EARLIER)) ^ set(
        tables.column_names(LATER)
    ):
        raise SchemaError(
            f"Only one of the two readings has the column(s) {', '.join(sorted(mismatched_columns))}"
        )
    old_snapshot = tables.read(EARLIER)
    new_snapshot = tables.read(LATER)
    value_columns = old_snapshot.drop(_DOCUMENT_KEY).columns
    old = col("old")
    new = col("new")
    diff = old_snapshot.select(_DOCUMENT_KEY, struct(*value_columns).alias("old"))
    diff = diff.join(
        new_snapshot.select(_DOCUMENT_KEY, struct(*value_columns).alias("new")),
        _DOCUMENT_KEY,
        "full",
    ).filter(~old.eqNullSafe(new))

    change_kind = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .otherwise("updated")
    )
    changed_columns = (
        when((change_kind == "updated") & ~old[name].eqNullSafe(new[name]), name)
        for name in sorted(value_columns)
    )
    changes = diff.withColumns(
        {
            "change_kind": change_kind,
            "changed_columns": array_compact(array(*changed_columns)),
        }
    )
    return publish(changes, target, "header-changes").selectExpr(
        _DOCUMENT_KEY,
        "change_kind",
        "changed_columns",
        "old.estado AS old_estado",
        "new.estado AS new_estado",
    )


def apply_changes(headers: DataFrame, changes: DataFrame) -> DataFrame:
    """Reconstruct the later snapshot by applying the stored change table to the earlier one."""
    upserts = changes.filter("new IS NOT NULL").select(_DOCUMENT_KEY, "new.*")
    return headers.join(changes, _DOCUMENT_KEY, "left_anti").unionByName(upserts)
