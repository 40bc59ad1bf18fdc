"""JSON score records and the audit trail (decision rows are made up for the tests)."""

import datetime as dt
import os

from tests.helpers import table
from txnrisk.sources import sinks


def test_score_records_round_trip(spark, scratch):
    rows = [(1, "a", "LOW", "APPROVED", 0.0, 0.0656, 0.0656, [], dt.datetime(2026, 3, 1)),
            (2, "b", "HIGH", "REJECTED", 0.75, None, 0.75, ["pii_change_velocity", "impossible_travel"],
             dt.datetime(2026, 3, 2)),
            (2, "b", "HIGH", "REJECTED", 0.75, None, 0.75, ["pii_change_velocity", "impossible_travel"],
             dt.datetime(2026, 3, 2))]
    sd = table(spark, "system_decisions", rows)
    path = os.path.join(scratch, "records")
    back = sinks.export_score_records(sd, path)
    assert sorted(tuple(r) for r in back.collect()) == [
        (1, "a", 0.0656, 0.0, 0.0656, "LOW", []),
        (2, "b", None, 0.75, 0.75, "HIGH", ["pii_change_velocity", "impossible_travel"])]
    text = "".join(open(os.path.join(path, f)).read() for f in os.listdir(path) if f.endswith(".json"))
    assert '"ml_prob":null' in text


def test_audit_lines(spark, scratch):
    sd = table(spark, "system_decisions", [
        (7, "TXN-1", "MEDIUM", "QUARANTINED", 0.5, 0.6229, 0.6229, [],
         dt.datetime(2026, 4, 22, 11, 4, 3, 250000)),
        (8, "TXN-2", "LOW", "APPROVED", 0.0, None, 0.0001, [], dt.datetime(2026, 4, 22, 12, 0, 0))])
    lines = sinks.audit_lines(sd)
    got = {(r.seq, r.kind): r.line for r in lines.collect()}
    assert got[(7, "ANALYZED")] == ("2026-04-22T11:04:03.250000Z ANALYZED txn=TXN-1 risk_level=MEDIUM "
                                    "final_score=0.6229 ml_prob=0.6229 ioc_prob=0.5")
    assert got[(7, "DB_UPDATED")] == ("2026-04-22T11:04:03.250000Z DB_UPDATED txn=TXN-1 "
                                      "risk_level=MEDIUM action=QUARANTINED final_score=0.6229")
    assert got[(8, "ANALYZED")].endswith("final_score=0.0001 ml_prob=null ioc_prob=0.0")
    path = os.path.join(scratch, "log")
    sinks.write_audit_log(lines, path)
    text = "".join(open(os.path.join(path, f)).read() for f in sorted(os.listdir(path)) if f.startswith("part"))
    assert text.splitlines()[0].startswith("2026-04-22T11:04:03.250000Z ANALYZED")
    assert len(text.splitlines()) == 4
