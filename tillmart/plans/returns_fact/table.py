"""The returns fact table and its write operations. Each rewrites only the affected month partitions."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_distinct,
    array_sort,
    bool_and,
    coalesce,
    col,
    collect_set,
    count_if,
    flatten,
    lit,
    when,
)
from pyspark.sql.types import StructType

from tillmart.functions.clock import date_key, month_key, month_of_date_key
from tillmart.operators.columns import collect_calendar_keys, require_columns
from tillmart.operators.narrowing import split_by_bloom_filter
from tillmart.plans.returns_fact.rows import FACT_SCHEMA
from tillmart.plans.returns_fact.rules import LoadRules
from tillmart.scratch import materialize, scratch_path, temporary_scratch
from tillmart.sinks import Table, Target
from tillmart.sources.schemas import DAY, INT, LONG, columns

log = logging.getLogger(__name__)

DOCUMENT_KEY = "devolucion_clave_alterna"
DATE_KEY = "devolucion_fecha_clave"
CLIENT_KEY = "devolucion_cliente_clave"
NET_VALUE_COLUMN = "devolucion_valor_neto_total"
MONTH_KEY = "month_key"

STORED_SCHEMA = StructType(
    [*columns(devolucion_clave=LONG, as_of=DAY), *FACT_SCHEMA, *columns(month_key=INT)]
)


@dataclass(frozen=True)
class MergeReport:
    """Document counts per merge action, and the ``merge_action`` of each document in the batch."""

    inserted: int
    updated: int
    unchanged: int
    actions: DataFrame


class FactTable(Table):
    """Fact table partitioned by month. Each row has an identity key and the ``as_of`` of the load that wrote it."""

    def __init__(self, spark: SparkSession, path: Target | None = None) -> None:
        path = path or scratch_path(spark, "returns-fact")
        super().__init__(
            spark,
            path,
            schema=STORED_SCHEMA,
            partition_by=MONTH_KEY,
            identity="devolucion_clave",
        )

    def facts(self) -> DataFrame:
        """Read the fact rows without the identity, ``as_of`` and partition columns."""
        return self.read().select(*FACT_SCHEMA.names)

    def read_window(self, rules: LoadRules) -> DataFrame:
        """Read the rows in a load's date window, pruning month partitions outside it."""
        if rules.months is None:
            return self.read()
        bounds = add_months(lit(rules.as_of), -rules.months), lit(rules.as_of)
        month_rows = self.read().filter(col(MONTH_KEY).between(*map(month_key, bounds)))
        return month_rows.filter(col(DATE_KEY).between(*map(date_key, bounds)))

    def append_load(self, rows: DataFrame, as_of: date, **commit_metadata) -> None:
        """Append the rows without deduplicating against existing data."""
        self.append(_with_load_metadata(rows, as_of), **commit_metadata)

    def replace_months(
        self, months: Iterable[int], rows: DataFrame, as_of: date, **commit_metadata
    ) -> None:
        self.replace_partitions(
            months, _with_load_metadata(rows, as_of), **commit_metadata
        )

    def replace_days(self, rows: DataFrame, as_of: date, **commit_metadata) -> None:
        """Overwrite the days present in ``rows``, leaving all other days unchanged."""
        with self.change(**commit_metadata) as transaction:
            transaction.add(_with_load_metadata(rows, as_of))
            days = collect_calendar_keys(transaction.added(), DATE_KEY)
            months = self.partitions & {day // 100 for day in days}
            if months:
                transaction.retire(months)
                transaction.add(
                    self.read_partitions(months).filter(~col(DATE_KEY).isin(days))
                )

    def merge(self, rows: DataFrame, as_of: date, **commit_metadata) -> MergeReport:
        """Upsert by document, replacing each document's rows with its batch rows. Unchanged documents are skipped."""
        with temporary_scratch(self.spark, "merge") as scratch:
            batch = scratch.keep(_with_load_metadata(rows, as_of))
            merge_actions = materialize(self._compare(batch), "merge-actions")
            action = col("merge_action")
            *counts, months = merge_actions.agg(
                *(
                    count_if(action == name)
                    for name in ("inserted", "updated", "unchanged")
                ),
                array_distinct(
                    flatten(
                        collect_set(when(action == "updated", col("stored_months")))
                    )
                ),
            ).first()
            changed_keys = merge_actions.filter(action != "unchanged").select(
                DOCUMENT_KEY
            )
            retained_rows = self.read_partitions(months).join(
                changed_keys, DOCUMENT_KEY, "left_anti"
            )
            upsert_rows = batch.join(changed_keys, DOCUMENT_KEY, "left_semi")
            self.replace_partitions(
                months,
                retained_rows.unionByName(upsert_rows, allowMissingColumns=True),
                **commit_metadata,
            )
        log.info("Merged documents: %d inserted, %d updated, %d unchanged", *counts)
        return MergeReport(*counts, merge_actions.drop("stored_months"))

    def replace_documents(
        self, document_keys: DataFrame, rows: DataFrame, as_of: date, **commit_metadata
    ) -> None:
        """Replace all stored rows for ``document_keys`` with ``rows``. Documents with no new rows are deleted.

        Only months containing these documents are rewritten, and a Bloom filter avoids shuffling most of their rows.
        """
        document_months, _ = split_by_bloom_filter(
            self.read().select(DOCUMENT_KEY, MONTH_KEY), DOCUMENT_KEY, document_keys
        )
        months = collect_calendar_keys(
            document_months.distinct().join(document_keys, DOCUMENT_KEY, "left_semi"),
            MONTH_KEY,
        )
        candidate_rows, unmatched_rows = split_by_bloom_filter(
            self.read_partitions(months), DOCUMENT_KEY, document_keys
        )
        retained_rows = unmatched_rows.unionByName(
            candidate_rows.join(document_keys, DOCUMENT_KEY, "left_anti")
        )
        self.replace_partitions(
            months,
            retained_rows.unionByName(
                _with_load_metadata(rows, as_of), allowMissingColumns=True
            ),
            **commit_metadata,
        )

    def drop_superseded_loads(self) -> int:
        """Keep only the rows from each document's latest ``as_of`` and return the number of rows removed.

        Identical rows within a load come from tax rows or repeated source lines, so they must not be deduplicated.
        """
        load_counts = self.read().groupBy(DOCUMENT_KEY, MONTH_KEY, "as_of").count()
        latest_as_of = F.max("as_of").over(Window.partitionBy(DOCUMENT_KEY))
        with temporary_scratch(self.spark, "cleanup") as scratch:
            stale_loads = scratch.keep(
                load_counts.withColumn("latest", latest_as_of).filter("as_of < latest")
            )
            removed_count, months = stale_loads.agg(
                coalesce(F.sum("count"), lit(0)), collect_set(MONTH_KEY)
            ).first()
            if removed_count:
                current_rows = self.read_partitions(months).join(
                    stale_loads, [DOCUMENT_KEY, "as_of"], "left_anti"
                )
                self.replace_partitions(months, current_rows)
        log.info("Removed %d rows of superseded loads", removed_count)
        return removed_count

    def fill_client_keys(self, clients: DataFrame) -> None:
        """Fill null client keys from ``clients``, which must have one ``cliente_clave`` per document and month."""
        months = collect_calendar_keys(clients, MONTH_KEY)
        if months:
            rows = self.read_partitions(months).join(
                clients, [DOCUMENT_KEY, MONTH_KEY], "left"
            )
            filled_rows = rows.withColumn(
                CLIENT_KEY, coalesce(CLIENT_KEY, "cliente_clave")
            )
            self.replace_partitions(months, filled_rows.select(*STORED_SCHEMA.names))

    def _compare(self, batch: DataFrame) -> DataFrame:
        """Return the merge action and existing month partitions for each document in the batch.

        A document is unchanged if each distinct row has the same count in the table and the batch. All partitions
        are searched because its date may have changed, but that scan reads only the document key.
        """
        document_months = self.read().select(DOCUMENT_KEY, MONTH_KEY).distinct()
        months = collect_calendar_keys(
            document_months.join(batch.select(DOCUMENT_KEY).distinct(), DOCUMENT_KEY),
            MONTH_KEY,
        )
        combined_rows = self.read_partitions(months).unionByName(
            batch, allowMissingColumns=True
        )
        is_stored = col("devolucion_clave").isNotNull()
        row_counts = combined_rows.groupBy(*FACT_SCHEMA.names, MONTH_KEY).agg(
            count_if(is_stored).alias("stored"), count_if(~is_stored).alias("arriving")
        )
        stored_count = col("stored")
        incoming_count = col("arriving")
        action = (
            when(F.sum(incoming_count) == 0, None)
            .when(F.sum(stored_count) == 0, "inserted")
            .when(bool_and(stored_count == incoming_count), "unchanged")
            .otherwise("updated")
        )
        stored_months = array_sort(collect_set(when(stored_count > 0, col(MONTH_KEY))))
        merge_actions = row_counts.groupBy(DOCUMENT_KEY).agg(
            action.alias("merge_action"), stored_months.alias("stored_months")
        )
        return merge_actions.dropna(subset="merge_action")


def _with_load_metadata(rows: DataFrame, as_of: date) -> DataFrame:
    require_columns(rows.columns, FACT_SCHEMA.names, "The load")
    return rows.withColumns(
        {"as_of": lit(as_of), MONTH_KEY: month_of_date_key(col(DATE_KEY))}
    )
