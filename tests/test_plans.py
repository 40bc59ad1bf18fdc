"""Physical plans of the main jobs stay distributed and JVM-side."""

import os
import re

import pytest

from txnrisk.operators import state as st
from txnrisk.operators.model import LogisticModel
from txnrisk.plans import queries as q
#: What jobs that return a stored table write there.
WRITTEN = {
    "score_transactions": lambda t, d: q.scores(t, d, LogisticModel.default()),
    "replay_decisions": q.replayed,
    "build_transaction_iocs": q.ioc_table,
    "state_change_log": lambda t, d: st.state_change_log(t.system_decisions, t.analyst_actions),
}
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "PythonUDF"]


def gathers_rows(plan: str) -> bool:
    """True when a single-partition exchange is fed by anything but a partial aggregate.

    A global aggregate gathers one partial row per task, which is fine; an
    unpartitioned window or sort would gather whole rows.
    """
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            child = lines[i + 1] if i + 1 < len(lines) else ""
            if "Aggregate" not in child:
                return True
    return False


@pytest.mark.parametrize("name", [*WRITTEN])
def test_plan_has_no_forbidden_operators(spark, data_dir, name):
    root = os.path.join(data_dir, "sf0.001")
    df = WRITTEN[name](*q._tables(spark, root)) if name in WRITTEN else getattr(q, name)(spark, root)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for op in FORBIDDEN:
        assert op not in plan, (name, op)
    assert not gathers_rows(plan), name


def test_scans_prune_columns(spark, data_dir):
    df = q.volume_per_user(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas and all("http_referrer" not in s for s in schemas)
