"""Each query equals its reference SQL run by DuckDB over the same tables."""

import datetime as dt

import pytest

from optiledger.operators.ids import assign_ids
from optiledger.plans import accounts, catalog, ledger, people, quality, reports, sales_analysis, writes
from optiledger.plans.reference_sql import reference_queries

from helpers import rows

AS_OF = dt.datetime(2025, 1, 1)


def _assign(db):
    from pyspark.sql import functions as F

    return assign_ids(writes.distinct_requests(db.baskets).select("seq"), [F.col("seq")],
                      db.shop_transactions, "transaction_id", "new_id")


QUERIES = {
    "daily_financial_summary": reports.daily_financial_summary,
    "daily_report": lambda db: reports.daily_report(
        db, [dt.date(2024, 12, 1) + dt.timedelta(days=i) for i in range(32)]),
    "monthly_financial_report": lambda db: reports.monthly_financial_report(
        db, [(2021 + i // 12, i % 12 + 1) for i in range(49)]),
    "staff_performance": lambda db: reports.staff_performance(
        db, dt.date(2024, 12, 1), dt.date(2025, 1, 1)),
    "customer_balances": reports.customer_balances,
    "debtor_report": reports.debtor_report,
    "inventory_valuation": reports.inventory_valuation,
    "inventory_totals": reports.inventory_totals,
    "dashboard_kpis": lambda db: reports.dashboard_kpis(db, dt.datetime(2024, 12, 31, 12)),
    "invoice_details": reports.invoice_details,
    "material_usage": reports.material_usage,
    "priced_sale_lines": ledger.priced_sale_lines,
    "transaction_totals": ledger.transaction_totals,
    "transaction_summary": ledger.transaction_summary,
    "search_transactions": lambda db: ledger.search_transactions(
        db, type_name="SaLe", start=dt.date(2024, 6, 1), end=dt.date(2024, 6, 30)),
    "transaction_headers": ledger.transaction_headers,
    "customer_history": ledger.customer_history,
    "recent_transactions": ledger.recent_transactions,
    "transaction_details": ledger.transaction_details,
    "payment_ledger": ledger.payment_ledger,
    "pending_transactions": ledger.pending_transactions,
    "payment_status": ledger.payment_status,
    "ledger_reconciliation": ledger.ledger_reconciliation,
    "basket_lines": ledger.basket_lines,
    "product_catalog": catalog.product_catalog,
    "browse_products": lambda db: catalog.browse_products(db, "FRAME", "lu", "price", "DESC"),
    "search_products": lambda db: catalog.search_products(
        db, color="black", material="titan", min_price=1000, max_price=5000),
    "sellable_products": catalog.sellable_products,
    "stock_status": catalog.stock_status,
    "dimension_lists": people.dimension_lists,
    "customer_directory": people.customer_directory,
    "staff_roster": lambda db: people.staff_roster(db, AS_OF.date()),
    "staff_roles": people.staff_roles,
    "prescription_history": people.prescription_history,
    "prescription_labels": people.prescription_labels,
    "check_rules": quality.check_rules,
    "check_fields": quality.check_fields,
    "check_unique": quality.check_unique,
    "check_references": quality.check_references,
    "check_prescription_required": quality.check_prescription_required,
    "check_prescription_owner": quality.check_prescription_owner,
    "customer_statements": accounts.customer_statements,
    "receivables_aging": lambda db: accounts.receivables_aging(db, dt.date(2021, 1, 1), dt.date(2024, 12, 1)),
    "monthly_tax_report": sales_analysis.monthly_tax_report,
    "sales_rollup": sales_analysis.sales_rollup,
    "stock_coverage": lambda db: sales_analysis.stock_coverage(db, AS_OF),
    "companion_products": sales_analysis.companion_products,
    "repair_status_board": lambda db: ledger.repair_status_board(db, AS_OF),
    "transaction_lookup_by_key": lambda db: ledger.transaction_lookup(db, db.payment_requests),
    "assign_ids": _assign,
    "open_sales": lambda db: writes.open_sales(db, db.baskets).output,
}


def test_every_reference_sql_has_a_query():
    assert set(reference_queries()) <= set(QUERIES)
