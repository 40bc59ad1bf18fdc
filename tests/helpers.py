"""Small hand-built tables for the unit tests (all values are made up for the tests)."""

import datetime as dt
from decimal import Decimal

from txnrisk import schemas

T0 = dt.datetime(2026, 4, 22, 8, 0, 0)


def txn(tid, user="U1", ts=T0, amount="10.00", seq=None, city="Rome", device=100,
        ip="10.0.0.1", beneficiary="B1", referrer="https://shop.example/", ttype="PAYMENT",
        country="Italy", card=None):
    return {
        "transaction_id": tid, "user_id": user, "card_number": card, "transaction_type": ttype,
        "beneficiary": beneficiary, "timestamp": ts,
        "amount": None if amount is None else Decimal(amount), "country": country, "city": city,
        "device_id": device, "ip_address": ip, "http_referrer": referrer, "ingest_seq": seq,
        "event_date": ts.date() if ts else None,
    }


def stored(spark, rows):
    out = []
    for i, r in enumerate(rows):
        r = dict(r)
        if r["ingest_seq"] is None:
            r["ingest_seq"] = i + 1
        out.append(tuple(r[f.name] for f in schemas.TRANSACTIONS.fields))
    return spark.createDataFrame(out, schemas.TRANSACTIONS)


def table(spark, name, rows):
    return spark.createDataFrame(rows, schemas.TABLES[name])


def users(spark, rows):
    full = []
    for r in rows:
        base = {f.name: None for f in schemas.USERS.fields}
        base.update(r)
        full.append(tuple(base[f.name] for f in schemas.USERS.fields))
    return spark.createDataFrame(full, schemas.USERS)
