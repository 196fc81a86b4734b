"""Transform operational documents into returns fact rows.

Headers are filtered and joined to accounts and contacts first, at document grain. They are then materialized
in the scratch directory: the planner can't estimate a join's output size, and with accurate statistics it avoids
shuffling the lines when the date window is small. Lines and tax rows have no date column, so each table is scanned
once with a Bloom filter on the window's keys, and only the rows that pass are shuffled. Totals are computed after
the last shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, greatest, lit
from pyspark.sql.types import DecimalType

from tillmart.functions import codes
from tillmart.functions.amounts import line_net, line_total, unit_net
from tillmart.functions.clock import date_key, in_trailing_months, time_key
from tillmart.functions.keys import canonical, identification_number, verbatim
from tillmart.operators.columns import fill_blank_text, prefix_columns, rename_columns
from tillmart.operators.copies import HotKeyDeduplicator, count_with_duplicates
from tillmart.operators.joins import LookupTable
from tillmart.operators.narrowing import BucketedTable, prefilter_by_keys
from tillmart.plans.returns_fact.prefilter import (
    HEADERS,
    LINES,
    TAXES,
    prefilter_tables,
)
from tillmart.plans.returns_fact.rules import LoadRules
from tillmart.scratch import ScratchDirectory, materialize
from tillmart.sources import Tables
from tillmart.sources.schemas import AMOUNT, INT, LONG, TEXT, columns

_LINE_KEY = "cod_documento_detalle"
_TOTAL_TYPE = DecimalType(38, 8)

# The only header columns that a load reads.
HEADER_COLUMNS = [
    "cod_documento",
    "cod_documento_tipo",
    "cod_almacen",
    "estado",
    "forma_pago",
    "cod_cuenta",
    "cod_responsable",
    "prefijo_numero",
    "fecha_documento",
]

FACT_SCHEMA = columns(
    devolucion_empresa_clave=INT,
    devolucion_numero_documento=TEXT,
    devolucion_estado=TEXT,
    devolucion_tipo=TEXT,
    devolucion_clave_alterna=TEXT,
    devolucion_cantidad=AMOUNT,
    devolucion_numero_linea=INT,
    devolucion_valor_costo_unidad=AMOUNT,
    devolucion_valor_lista_unidad=AMOUNT,
    devolucion_valor_descuento_unidad=AMOUNT,
    devolucion_valor_bruto_unidad=AMOUNT,
    devolucion_valor_iva_unidad=AMOUNT,
    devolucion_valor_neto_unidad=DecimalType(19, 4),
    devolucion_valor_costo_total=_TOTAL_TYPE,
    devolucion_valor_bruto_total=_TOTAL_TYPE,
    devolucion_valor_neto_total=_TOTAL_TYPE,
    devolucion_valor_lista_total=_TOTAL_TYPE,
    devolucion_valor_descuento_total=_TOTAL_TYPE,
    devolucion_valor_iva_total=_TOTAL_TYPE,
    devolucion_tipo_iva=TEXT,
    devolucion_fecha_clave=INT,
    devolucion_hora_clave=INT,
    devolucion_empleado_clave=LONG,
    devolucion_cliente_clave=LONG,
    devolucion_producto_clave=LONG,
)

StageObserver = Callable[[DataFrame, str], DataFrame]


def _noop_observer(rows: DataFrame, stage: str) -> DataFrame:
    return rows


def return_headers(tables: Tables, rules: LoadRules) -> DataFrame:
    """Read one row per return in the load, with its labels and its employee and account identification numbers."""
    documents = tables.read(HEADERS, *HEADER_COLUMNS)
    accounts = tables.read("cuenta", "cod_cuenta", "numero_identificacion")
    contacts = tables.read("contacto", "cod_contacto", "numero_identificacion")
    doc_date = col("fecha_documento")
    in_window = (
        doc_date.isNotNull()
        if rules.months is None
        else in_trailing_months(doc_date, rules.as_of, rules.months)
    )
    return (
        documents.filter(codes.has_type(rules.document_type) & in_window)
        .select(
            "cod_documento",
            "cod_cuenta",
            "cod_responsable",
            "fecha_documento",
            codes.company_key(rules.first_company_store).alias("empresa_clave"),
            col("prefijo_numero").alias("numero_documento"),
            codes.status_label().alias("estado"),
            codes.payment_label().alias("tipo"),
        )
        .join(
            contacts.toDF("cod_responsable", "identificacion_empleado"),
            "cod_responsable",
            "left",
        )
        .join(
            accounts.toDF("cod_cuenta", "identificacion_cuenta"), "cod_cuenta", "left"
        )
        .drop("cod_responsable", "cod_cuenta")
    )


class FactRowBuilder:
    """Builds fact rows from document lines in stages. ``only`` is an additional filter on the headers."""

    def __init__(
        self, tables: Tables, rules: LoadRules, only: Column | None = None
    ) -> None:
        self.tables = prefilter_tables(tables, rules)
        self.rules = rules
        self._headers = return_headers(tables, rules).filter(
            lit(True) if only is None else only
        )
        self._comparable = verbatim if rules.exact_keys else canonical
        self.employee_key = self._comparable("identificacion_empleado")
        self.client_key = self._comparable(
            identification_number("identificacion_cuenta")
        )
        self.product_key = self._comparable("cod_producto")

    @cached_property
    def headers(self) -> DataFrame:
        return materialize(self._headers, "return-headers")

    @cached_property
    def _likely_lines(self) -> DataFrame:
        return prefilter_by_keys(
            self.tables.read(LINES), "cod_documento", lambda: self.headers
        )

    @cached_property
    def _lines(self) -> HotKeyDeduplicator:
        return HotKeyDeduplicator(self._likely_lines, "cod_documento")

    @cached_property
    def _tax_rows(self) -> DataFrame:
        return prefilter_by_keys(
            self.tables.read(TAXES), _LINE_KEY, lambda: self._likely_lines
        )

    @cached_property
    def employees(self) -> LookupTable:
        return self._dimension("dim_empleado", "empleado_clave")

    @cached_property
    def clients(self) -> LookupTable:
        return self._dimension("dim_cliente", "cliente_clave")

    @cached_property
    def products(self) -> LookupTable:
        return self._dimension("dim_producto", "producto_clave")

    def extract(self) -> DataFrame:
        """Extract one row per return line and tax row, with computed amounts. A line with no tax rows appears once."""
        return self._lines.expand(self._taxed_lines()).select(*_extract_columns())

    def keyed_lines(self, observer: StageObserver = _noop_observer) -> DataFrame:
        """Add taxes and the three surrogate keys to the return lines. ``observer`` receives each stage's output."""
        return self._lines.expand(
            self._with_keys(observer(self._taxed_lines(), "extract"), observer)
        )

    def build(self, observer: StageObserver = _noop_observer) -> DataFrame:
        """Build the load's fact rows, conforming to ``FACT_SCHEMA``."""
        return self._as_fact(self.keyed_lines(observer))

    def batch_builder(
        self, rows_per_bucket: int
    ) -> Callable[[DataFrame, ScratchDirectory], DataFrame]:
        """Return a function that builds fact rows from a micro-batch of lines, at a cost that scales with the batch.

        Employee and client keys are added to the headers up front. Headers, tax rows and products are bucketed, and
        each call reads only the buckets that its lines reference. A table smaller than the batch is joined in full.
        """
        keyed_headers = self.clients.optional(
            self.employees.optional(self._headers, self.employee_key), self.client_key
        )
        headers = BucketedTable(
            materialize(keyed_headers, "return-headers"),
            "cod_documento",
            rows_per_bucket,
        )
        taxes = BucketedTable(self.tables.read(TAXES), _LINE_KEY, rows_per_bucket)
        product_dim = self.tables.read(
            "dim_producto", "producto_clave", "producto_clave_alterna"
        )
        product_dim = product_dim.select(
            self._comparable("producto_clave_alterna").alias("product"),
            "producto_clave",
        )
        products = BucketedTable(product_dim, "product", rows_per_bucket)

        def build_batch(lines: DataFrame, scratch: ScratchDirectory) -> DataFrame:
            if not headers.is_smaller_than(lines):
                # The header lookup scans the lines again, so materialize them to read the source only once.
                lines = scratch.keep(lines)
            return_lines = lines.join(headers.matching(lines), "cod_documento")
            return_lines = scratch.keep(
                return_lines.withColumn("product", self.product_key)
            )
            # The left join holds tax rows in memory, so use the full table only if it is smaller than the line IDs.
            taxed_lines = _with_taxes(
                return_lines,
                scratch.keep(taxes.matching(return_lines.select(_LINE_KEY))),
            )
            return self._as_fact(
                taxed_lines.join(products.matching(return_lines), "product")
            )

        return build_batch

    def lines_with_matches(self) -> DataFrame:
        """Add ``employees``, ``clients`` and ``products`` match counts to the return lines. Duplicates may remain."""
        headers = self._headers.drop(
            "empresa_clave", "numero_documento", "estado", "tipo"
        )
        headers = self.employees.count_matches(headers, self.employee_key, "employees")
        headers = materialize(
            self.clients.count_matches(headers, self.client_key, "clients"),
            "return-headers",
        )
        lines = self._lines.collapsed.join(headers, "cod_documento")
        return self.products.count_matches(lines, self.product_key, "products")

    def match_counts(self) -> DataFrame:
        """Compute the ``net`` value and per-stage match counts for each distinct return line.

        ``copies`` counts the line's occurrences in the source; ``tax_rows``, ``employees``, ``clients`` and
        ``products`` count its join matches. Fact totals can be derived from these without any join fan-out.
        """
        attribute_cols = [
            "cod_documento",
            "fecha_documento",
            "identificacion_cuenta",
            "employees",
            "clients",
            "products",
        ]
        source_lines = self.lines_with_matches()
        lines = source_lines.groupBy(
            _LINE_KEY, *attribute_cols, line_net().alias("net")
        ).agg(count_with_duplicates(source_lines).alias("copies"))
        tax_counts = self._tax_rows.groupBy(_LINE_KEY).agg(count("*").alias("tax_rows"))
        return lines.join(tax_counts, _LINE_KEY, "left").fillna(0, ["tax_rows"])

    def _taxed_lines(self) -> DataFrame:
        return _with_taxes(
            self._lines.collapsed.join(self.headers, "cod_documento"), self._tax_rows
        )

    def _with_keys(self, rows: DataFrame, observer: StageObserver) -> DataFrame:
        """Look up surrogate keys. Duplicate business keys cause fan-out; rows with an unknown product are dropped."""
        rows = observer(self.employees.optional(rows, self.employee_key), "employee")
        rows = observer(self.clients.optional(rows, self.client_key), "client")
        return observer(self.products.required(rows, self.product_key), "product")

    def _as_fact(self, keyed_lines: DataFrame) -> DataFrame:
        datetime_keys = date_key("fecha_documento").alias("fecha_clave"), time_key(
            "fecha_documento"
        ).alias("hora_clave")
        rows = keyed_lines.select(
            *_extract_columns(),
            *datetime_keys,
            "empleado_clave",
            "cliente_clave",
            "producto_clave",
        )
        rows = rename_columns(
            rows,
            {"cod_documento": "clave_alterna", "valor_costo": "valor_costo_unidad"},
        )
        rows = prefix_columns(rows, "devolucion_").select(*FACT_SCHEMA.names)
        return fill_blank_text(rows) if self.rules.fill_blank else rows

    def _dimension(self, table: str, surrogate_key: str) -> LookupTable:
        business_key = f"{surrogate_key}_alterna"
        return LookupTable(
            self.tables.read(table, surrogate_key, business_key),
            self._comparable(business_key),
            [surrogate_key],
        )


def left_join_fanout(match_count_col: str) -> Column:
    """Return the number of rows a left join produces per input row, given its match count column."""
    return greatest(match_count_col, lit(1))


def _with_taxes(lines: DataFrame, tax_rows: DataFrame) -> DataFrame:
    return LookupTable(tax_rows, col(_LINE_KEY), ["tarifa"]).optional(
        lines, col(_LINE_KEY)
    )


def _extract_columns() -> list[Column | str]:
    return [
        "empresa_clave",
        "identificacion_cuenta",
        "identificacion_empleado",
        "numero_documento",
        "fecha_documento",
        "estado",
        "tipo",
        "cod_documento_detalle",
        "cod_documento",
        "cod_producto",
        "cantidad",
        col("orden").alias("numero_linea"),
        col("costo").alias("valor_costo"),
        col("precio_lista_unidad").alias("valor_lista_unidad"),
        col("descuento_unidad").alias("valor_descuento_unidad"),
        col("precio_bruto_unidad").alias("valor_bruto_unidad"),
        col("iva_unidad").alias("valor_iva_unidad"),
        col("impuesto_unidad").alias("valor_impuesto_unidad"),
        col("retencion_unidad").alias("valor_retencion_unidad"),
        unit_net().alias("valor_neto_unidad"),
        line_total(col("costo")).alias("valor_costo_total"),
        line_total(col("precio_bruto_unidad")).alias("valor_bruto_total"),
        line_net().alias("valor_neto_total"),
        line_total(col("precio_lista_unidad")).alias("valor_lista_total"),
        line_total(col("descuento_unidad")).alias("valor_descuento_total"),
        line_total(col("iva_unidad")).alias("valor_iva_total"),
        codes.tax_class(col("tarifa")).alias("tipo_iva"),
    ]
