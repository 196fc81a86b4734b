"""Push filters down to the operational database to avoid fetching lines and tax rows of unrelated documents.

Spark pushes the load window down to the header scan, but lines and tax rows have no date column and would be
fetched in full. These predicates only need to select a superset of the load's rows; Spark applies the exact rules.
"""

from __future__ import annotations

from datetime import timedelta

from tillmart.plans.returns_fact.rules import LoadRules
from tillmart.sources import Database, Tables
from tillmart.sources.database import FilteredTable, to_sql_literal

HEADERS = "vista_documento"
LINES = "vista_documento_detalle"
TAXES = "documento_detalle_impuesto"


def prefilter_tables(tables: Tables, rules: LoadRules) -> Tables:
    """Filter lines and tax rows to the load's returns if they are in the same indexed database as the headers."""
    database = tables.place_of(HEADERS)
    is_colocated = database is tables.place_of(LINES) is tables.place_of(TAXES)
    if not (is_colocated and isinstance(database, Database) and database.indexed):
        return tables

    def qualify(table: str, column: str) -> str:
        return f"{database.table_name(table)}.{database.column_name(tables.spark, table, column)}"

    def build_exists_clause(
        child: str, join_key: str, parent: str, condition: str
    ) -> str:
        join_condition = f"{qualify(parent, join_key)} = {qualify(child, join_key)}"
        return f"EXISTS (SELECT 1 FROM {database.table_name(parent)} WHERE {join_condition} AND {condition})"

    type_literal = to_sql_literal(rules.document_type.strip(" ").upper())
    header_filter = f"UPPER(LTRIM(RTRIM({qualify(HEADERS, 'cod_documento_tipo')}))) = {type_literal}"
    if rules.months is not None:
        start = rules.as_of - timedelta(days=31 * rules.months)
        end = rules.as_of + timedelta(days=1)
        header_filter += f" AND {qualify(HEADERS, 'fecha_documento')} BETWEEN {to_sql_literal(start)} AND {to_sql_literal(end)}"
    line_filter = build_exists_clause(LINES, "cod_documento", HEADERS, header_filter)
    tax_filter = build_exists_clause(TAXES, "cod_documento_detalle", LINES, line_filter)
    return tables.replacing(
        **{
            LINES: FilteredTable(database, line_filter),
            TAXES: FilteredTable(database, tax_filter),
        }
    )
