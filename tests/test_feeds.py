"""JSON feeds parse back to the values of the queries they come from."""

import json
from decimal import Decimal

from optiledger.plans import catalog, ledger
from optiledger.plans.feeds import json_feeds
from optiledger.sources.tables import load_db


def test_feeds_parse_to_their_source_rows(spark, sf001):
    db = load_db(spark, sf001)
    feeds = {}
    for r in json_feeds(db).collect():
        feeds.setdefault(r.feed, {})[r.key] = json.loads(r.json, parse_float=Decimal)
    pending = {r.transaction_id: r for r in ledger.pending_transactions(db).collect()}
    assert set(feeds["open_transactions"]) == set(pending)
    for key, doc in list(feeds["open_transactions"].items())[:200]:
        row = pending[key]
        assert list(doc) == ["transactionID", "totalAmount", "remainingBalance",
                             "transactionDate", "customerName"]
        assert Decimal(doc["totalAmount"]) == row.total_amount
        assert Decimal(doc["remainingBalance"]) == row.remaining_balance
        assert doc["transactionDate"] == row.date_text
        assert doc["customerName"] == row.customer_name
    assert len(feeds["prescriptions"]) == db.prescription.count()
    assert all(doc["doctor"] is not None for doc in feeds["prescriptions"].values())
    sellable = {r.product_id: r.product_type_id for r in catalog.sellable_products(db).collect()}
    assert {k: d["typeId"] for k, d in feeds["product_types"].items()} == sellable
