"""A clean snapshot passes every check and accounts for every stored row."""

import os
import tempfile

import pytest

from optiledger.plans import quality
from optiledger.plans.batch_jobs import clean_snapshot_job
from optiledger.sources.snapshots import read_snapshot
from optiledger.sources.tables import load_db


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_no_check_finds_anything(spark, folder, request):
    source = request.getfixturevalue(folder)
    db = load_db(spark, source)
    target = os.path.join(tempfile.mkdtemp(prefix="clean-"), "snapshot")
    report = {r.table_name: r for r in clean_snapshot_job(spark, source, target).collect()}
    clean = read_snapshot(spark, target)
    for name, found in quality.audit(clean).items():
        assert found.isEmpty(), (name, found.first())
    reduced = db.replace(**{t: db[t].dropDuplicates() for t in report})
    found = {(r[0], r[1]) for check in (quality.check_fields, quality.check_rules, quality.check_references)
             for r in check(reduced).select("table_name", "row_key").distinct().collect()}
    assert found
    for t, r in report.items():
        removed = spark.read.parquet(f"{target}/removed/{t}").collect()
        rows = reduced[t].count()
        assert r.stored_rows == db[t].count() and r.repeated_rows == r.stored_rows - rows
        assert r.clean_rows == clean[t].count() and len(removed) == r.faulty_rows + r.orphaned_rows == rows - r.clean_rows
        faulty = [x for x in removed if not x.orphaned]
        assert {key for table, key in found if table == t} <= {x[0] for x in faulty}
        assert all((t, x[0]) in found or ": repeated" in x.reason for x in faulty)


def test_quarantine_leaves_no_orphans(spark, sf0001):
    db = load_db(spark, sf0001)
    clean, _ = quality.quarantine(db)
    assert quality.check_references(db.replace(**clean)).isEmpty()
