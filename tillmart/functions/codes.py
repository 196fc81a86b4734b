"""Source system codes and their corresponding warehouse labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, signum, when

from tillmart.functions.keys import canonical

# Operational database IDs for the document types and the store that belongs to company 1.
RETURN_TYPE = "DE70C5A1-6E2B-4F90-8A14-5B7C90E2D003"
INVOICE_TYPE = "FAC70B18-52E6-4D0A-9B33-6C1E84A7F001"
FIRST_COMPANY_STORE = "A1BAC3E0-93D7-4B21-85CE-7F20A6D4B100"

# Labels for document status, payment type and tax class, spelled exactly as stored in the warehouse.
STATUS_LABELS = {
    1: "Borrador",
    2: "En Espera",
    3: "Finalizado",
    4: "Cancelado",
    5: "Anulado",
}
OTHER_STATUS = "No procesado"
PAYMENT_LABELS = {1: "Contado", 2: "Credito"}
OTHER_PAYMENT = "Sin forma pago"
EXEMPT = "Excento"
TAXED = "Gravado"
EXCLUDED = "Excluido"

FINISHED_STATUS, VOIDED_STATUS = 3, 5

# Call statuses. Comparisons are case- and whitespace-sensitive.
ANSWERED = "Contestada"
MISSED = "No contestada"


def has_type(document_type: str) -> Column:
    return canonical("cod_documento_tipo") == canonical(lit(document_type))


def company_key(first_company_store: str = FIRST_COMPANY_STORE) -> Column:
    """Return 1 for documents from the first company's store, and 2 for any other or null store."""
    return when(
        canonical("cod_almacen") == canonical(lit(first_company_store)), 1
    ).otherwise(2)


def code_to_label(code: Column, labels: Mapping[int, str], default: str) -> Column:
    """Map a code to its label, falling back to ``default`` for unknown and null codes."""
    return coalesce(
        *(when(code == key, label) for key, label in labels.items()), lit(default)
    )


def status_label() -> Column:
    return code_to_label(col("estado"), STATUS_LABELS, OTHER_STATUS)


def payment_label() -> Column:
    return code_to_label(col("forma_pago"), PAYMENT_LABELS, OTHER_PAYMENT)


def tax_class(rate: Column) -> Column:
    """Classify a tax rate as exempt (zero), taxed (positive) or excluded (negative or null)."""
    return code_to_label(signum(rate), {0: EXEMPT, 1: TAXED}, EXCLUDED)


def was_answered() -> Column:
    return col("atencion_telefonica_estado").eqNullSafe(ANSWERED)


def was_missed() -> Column:
    return col("atencion_telefonica_estado").eqNullSafe(MISSED)
