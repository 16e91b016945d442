"""First accepted claims equal a sequential pass, and new staff are decided by them."""

import datetime as dt
import random

from optiledger.operators.claims import rejected_claims
from optiledger.plans.maintenance import upsert_staff
from optiledger.sources.tables import load_db


def one_by_one(claims):
    requests = {}
    for seq, owner, value in claims:
        requests.setdefault((seq, owner), set()).update({value} - {None})
    held, rejected = {}, set()
    for (seq, owner), values in sorted(requests.items()):
        if any(held.get(v, owner) != owner for v in values):
            rejected.add(seq)
        else:
            held.update(dict.fromkeys(values, owner))
    return rejected


def test_claims_equal_a_sequential_pass(spark):
    r = random.Random(5)
    chain = [(i, i, f"v{i + d}") for i in range(8) for d in (0, 1)]
    random_ = [(100 + i, r.choice([100 + i, 1000 + i % 7]), r.choice([None, f"x{r.randrange(60)}"])) for i in range(120) for _ in "ab"]
    owners = {}
    random_ = [(seq, owners.setdefault(seq, owner), value) for seq, owner, value in random_]
    hot = [(500 + i, 500 + i, "same") for i in range(300)]
    claims = chain + random_ + hot
    got = rejected_claims(spark.createDataFrame(claims, "seq long, owner long, value string")).collect()
    assert sorted(r.seq for r in got) == sorted(one_by_one(claims))


def test_a_rejected_request_blocks_no_later_one(spark, sf0001):
    db = load_db(spark, sf0001)
    taken = db.staff.first().email
    # made up for the test: 2 loses to 1, so 3 may have the phone number of 2
    rows = [(0, taken.upper(), "1"), (1, "a@x", "2"), (2, "A@x", "3"), (3, "b@x", "3"), (4, "b.x", "4"), (5, "c@x", "4")]
    requests = spark.createDataFrame(
        [(seq, None, "F", "L", mail, 10.0, None, None, phone, dt.date(2024, 1, 1)) for seq, mail, phone in rows],
        "seq long, staff_id long, first_name string, last_name string, email string, salary double, position string, "
        "date_of_birth date, phone_number string, job_start_date date")
    added = upsert_staff(db, requests).added["staff"].orderBy("seq").collect()
    top = max(r.staff_id for r in db.staff.collect())
    assert [(r.seq, r.staff_id) for r in added] == [(1, top + 1), (3, top + 2), (5, top + 3)]
