"""Product details and the customer profile equal a row-by-row reading of the tables."""

import os

import pyarrow.parquet as pq

from optiledger.plans import catalog, people
from optiledger.sources.tables import load_db

KINDS = ["FRAME", "SUNGLASSES", "CONTACTLENS", "LENS"]
TYPES = {1: "FRAME", 2: "SUNGLASSES", 3: "CONTACTLENS", 4: "LENS"}


def table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def first(spec, pid, field, kinds):
    for k in kinds:
        v = spec.get((pid, k), {}).get(field)
        if v is not None:
            return v
    return None


def test_product_details_match_the_tables(spark, odd):
    spec = {(r["product_id"], r["spec_kind"]): r for r in table(odd, "product_spec")}
    names = {r["material_id"]: r["material_name"] for r in table(odd, "materials")}
    links = {}
    for r in table(odd, "product_materials"):
        if r["material_id"] in names:
            links.setdefault(r["product_id"], []).append(
                (r["material_id"], names[r["material_id"]], r["component_part"]))
    expected = {}
    for p in table(odd, "product"):
        if p["product_type_id"] not in TYPES:
            continue
        pid = p["product_id"]
        mats = sorted(links.get(pid, []), key=lambda m: (m[0], m[2] is not None, m[2] or ""))
        expected[pid] = (
            TYPES[p["product_type_id"]], first(spec, pid, "model_or_serial", KINDS),
            first(spec, pid, "colour", KINDS[:3]), first(spec, pid, "size", ["SUNGLASSES"]),
            first(spec, pid, "lens_type", ["CONTACTLENS", "LENS"]), mats)
    got = {r.product_id: (r.product_type, r.model_or_serial, r.colour_code, r.size, r.lens_type,
                          [tuple(m) for m in r.materials])
           for r in catalog.product_details(load_db(spark, odd)).collect()}
    assert got == expected


def test_customer_profile_keeps_five_latest(spark, sf001):
    tx = [r for r in table(sf001, "shop_transactions") if r["transaction_type_id"] in (1, 2)]
    latest = {}
    for r in sorted(tx, key=lambda r: (r["transaction_date"] is not None,
                                       r["transaction_date"] or 0, r["transaction_id"]),
                    reverse=True):
        latest.setdefault(r["customer_id"], [])
        if len(latest[r["customer_id"]]) < 5:
            latest[r["customer_id"]].append(r["transaction_id"])
    got = {r.customer_id: [t.transaction_id for t in r.recent_transactions]
           for r in people.customer_profile(load_db(spark, sf001)).collect()}
    for cid, ids in got.items():
        assert ids == latest.get(cid, [])
    assert len(got[1]) == 5


def test_customer_profile_lists_all_prescriptions(spark, sf001):
    listed = {}
    for r in table(sf001, "prescription"):
        listed.setdefault(r["customer_id"], []).append((r["prescription_id"], r["doctor_name"], r["right_sph"]))
    got = {r.customer_id: r for r in people.customer_profile(load_db(spark, sf001)).collect()}
    assert any(len(r.prescriptions) > 1 for r in got.values())
    for cid, r in got.items():
        own = [(p.prescription_id, p.doctor_name, p.right_sph) for p in r.prescriptions]
        assert sorted(own, key=repr) == sorted(listed.get(cid, []), key=repr)
        assert len(own) == r.prescription_count
        dates = [p.date_of_prescription for p in r.prescriptions if p.date_of_prescription]
        assert dates == sorted(dates, reverse=True)
