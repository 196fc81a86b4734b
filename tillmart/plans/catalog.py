"""Registry of jobs that require only a source, keyed by name for the CLI."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillmart.plans.calls.returns import calls_before_returns, client_month_activity
from tillmart.plans.calls.service import (
    calls_peak_concurrency,
    calls_service_by_hour,
    missed_call_recovery,
)
from tillmart.plans.calls.yearly import calls_answered_vs_not, calls_by_status_year
from tillmart.plans.dimensions.history import dim_cliente_history, returns_client_as_of
from tillmart.plans.dimensions.identity import (
    account_identity_groups,
    unmatched_client_suggestions,
)
from tillmart.plans.dimensions.upkeep import (
    dim_cliente_upsert,
    dim_producto_inferred_members,
)
from tillmart.plans.documents.cases import (
    document_chain_roots,
    duplicate_return_documents,
)
from tillmart.plans.documents.changes import document_change_capture
from tillmart.plans.documents.invoices import (
    invoice_return_cohorts,
    over_returned_products,
    return_invoice_match,
)
from tillmart.plans.documents.margins import product_margin_after_returns
from tillmart.plans.documents.taxes import returns_line_tax_rates, returns_vat_summary
from tillmart.plans.documents.totals import (
    account_trailing_returns,
    employee_returns_scorecard,
    product_return_rate,
    returning_accounts_approx,
    returns_monthly_rollup,
    top_returned_products_by_month,
)
from tillmart.plans.models.call_answer import call_answer_model
from tillmart.plans.models.demand import product_demand_forecast
from tillmart.plans.models.return_risk import return_risk_model
from tillmart.plans.models.segments import account_segments
from tillmart.plans.quality.arrivals import calls_loaded_twice, returns_arrival_delay
from tillmart.plans.quality.keys import (
    dimension_duplicate_keys,
    document_number_gaps,
    frequent_products_approx,
    source_orphan_check,
)
from tillmart.plans.quality.till_codes import product_file_conflicts, unknown_till_codes
from tillmart.plans.quality.values import document_column_profile, line_price_check
from tillmart.plans.returns_fact.audit import (
    returns_fact_reconciliation,
    returns_load_audit,
    returns_load_quarantine,
)
from tillmart.plans.returns_fact.load import (
    returns_extract,
    returns_fact_load,
    returns_fill_blank,
    returns_lookup_null_safe,
)
from tillmart.plans.sales.baskets import basket_product_pairs, frequent_product_sets
from tillmart.plans.sales.ingest import sales_nan_to_null
from tillmart.plans.sales.price_history import product_price_history
from tillmart.plans.sales.prices import (
    price_elasticity_fit,
    price_quantity_correlation,
    price_quantity_pairs,
    price_quantity_sample,
    sale_price_outliers,
    sale_value_quantiles_approx,
)
from tillmart.plans.sales.rankings import (
    product_sales_summary,
    sales_exclusion_audit,
    top_products_by_mean_value,
    top_products_by_quantity,
)
from tillmart.plans.sales.trends import product_abc_classes, product_monthly_growth

REPORTS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        client_month_activity,
        calls_before_returns,
        calls_service_by_hour,
        missed_call_recovery,
        calls_peak_concurrency,
        calls_answered_vs_not,
        calls_by_status_year,
        dim_cliente_history,
        returns_client_as_of,
        unmatched_client_suggestions,
        account_identity_groups,
        dim_cliente_upsert,
        dim_producto_inferred_members,
        duplicate_return_documents,
        document_chain_roots,
        document_change_capture,
        product_margin_after_returns,
        return_invoice_match,
        over_returned_products,
        invoice_return_cohorts,
        returns_line_tax_rates,
        returns_vat_summary,
        returns_monthly_rollup,
        top_returned_products_by_month,
        product_return_rate,
        employee_returns_scorecard,
        account_trailing_returns,
        returning_accounts_approx,
        call_answer_model,
        product_demand_forecast,
        return_risk_model,
        account_segments,
        returns_arrival_delay,
        calls_loaded_twice,
        dimension_duplicate_keys,
        source_orphan_check,
        document_number_gaps,
        frequent_products_approx,
        product_file_conflicts,
        unknown_till_codes,
        document_column_profile,
        line_price_check,
        returns_load_audit,
        returns_load_quarantine,
        returns_fact_reconciliation,
        returns_extract,
        returns_fact_load,
        returns_lookup_null_safe,
        returns_fill_blank,
        basket_product_pairs,
        frequent_product_sets,
        sales_nan_to_null,
        price_quantity_pairs,
        price_quantity_correlation,
        sale_price_outliers,
        sale_value_quantiles_approx,
        price_quantity_sample,
        price_elasticity_fit,
        product_price_history,
        top_products_by_quantity,
        top_products_by_mean_value,
        product_sales_summary,
        sales_exclusion_audit,
        product_abc_classes,
        product_monthly_growth,
    )
}
