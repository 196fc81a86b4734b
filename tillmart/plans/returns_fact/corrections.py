"""Apply header changes to the fact table. A load reads only its window and can't detect documents that have left it."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_overlap, col, lit

from tillmart.functions.clock import midnight
from tillmart.functions.codes import has_type
from tillmart.plans.returns_fact.rows import HEADER_COLUMNS, FactRowBuilder
from tillmart.plans.returns_fact.rules import LoadRules
from tillmart.plans.returns_fact.table import DOCUMENT_KEY, FactTable
from tillmart.scratch import ScratchDirectory, releasing_scratch
from tillmart.sources import Source, Tables

log = logging.getLogger(__name__)


@releasing_scratch()
def apply_header_changes(
    source: Source,
    fact: FactTable,
    changes: DataFrame,
    rules: LoadRules | None = None,
    since: date | None = None,
) -> int:
    """Reload the returns listed in a change table written by ``document_change_capture`` and return their count.

    Each document's rows are rebuilt from its new header, regardless of age. It gets no rows if it was deleted, is no
    longer a return, has no date, or is dated before ``since``, the first day that the fact table covers. Updates to
    columns that the load doesn't read, such as the remark, leave the stored rows and their surrogate keys unchanged.

    Headers come from ``changes``, so the source headers are not read. The result is published as a single version,
    and reapplying the same changes produces the same rows.
    """
    rules = replace(rules or LoadRules(), months=None)
    relevant_changes = changes.filter(
        (col("change_kind") != "updated")
        | arrays_overlap("changed_columns", lit(HEADER_COLUMNS))
    )
    old, new = (
        relevant_changes.select("cod_documento", f"{side}.*") for side in ("old", "new")
    )
    return_keys = (
        old.union(new)
        .filter(has_type(rules.document_type))
        .select(col("cod_documento").alias(DOCUMENT_KEY))
    )
    changed_keys, changed_count = ScratchDirectory(
        fact.spark, "changed-returns"
    ).keep_counting(return_keys.distinct())
    if changed_count:
        date_filter = (
            None if since is None else col("fecha_documento") >= midnight(since)
        )
        rows = FactRowBuilder(
            Tables(fact.spark, source).replacing(vista_documento=new),
            rules,
            date_filter,
        ).build()
        fact.replace_documents(changed_keys, rows, rules.as_of)
    log.info("Reloaded %d changed returns", changed_count)
    return changed_count
