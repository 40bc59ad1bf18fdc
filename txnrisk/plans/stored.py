"""The operational tables as kept in a warehouse: each function brings some of them up to date.

Running one again with the same inputs leaves the tables as they are: rows that are
already stored stay, a debit is taken once, and a snapshot is replaced by its equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk import schemas
from txnrisk.functions.materialize import materialize
from txnrisk.operators import state as st
from txnrisk.sources.warehouse import Warehouse

CHANGE_KEYS = ["transaction_id", "source", "change_seq"]
BALANCE = "user_id string, balance decimal(22,2)"


def add_new(w: Warehouse, table: str, rows: DataFrame, keys: list[str]) -> DataFrame:
    """Add the rows whose keys aren't stored; existing rows are never rewritten. Returns the table."""
    w.commit(append={table: w.new_rows(table, rows, keys)})
    return w.read(table)


def replace(w: Warehouse, table: str, rows: DataFrame) -> DataFrame:
    """Make ``rows`` the table's new version and return it."""
    w.commit(replace={table: rows})
    return w.read(table)


def upsert_state(w: Warehouse, system_decisions: DataFrame) -> DataFrame:
    """Upsert the scorer's newest writes into ``transaction_state`` and log them.

    A stored ``analyst_action`` is kept, and so are rows without a write. Returns the upserted rows.
    """
    old = w.read("transaction_state", schemas.TRANSACTION_STATE)
    reviews = old.where(F.col("analyst_action").isNotNull()).select("transaction_id", "analyst_action")
    writes = materialize(st.upsert_state(system_decisions))
    state = writes.drop("writes").join(reviews, "transaction_id", "left").unionByName(old.join(writes, "transaction_id", "left_anti"))
    log = st.state_change_log(system_decisions, w.spark.createDataFrame([], schemas.ANALYST_ACTIONS)).drop("analyst_action", "is_fraud")
    log = log.join(reviews, "transaction_id", "left").withColumn("is_fraud", st.label_rule(F.col("system_action"), F.col("analyst_action")))
    w.commit(replace={"transaction_state": state.select(*schemas.TRANSACTION_STATE.names)},
             append={"state_changes": w.new_rows("state_changes", log, CHANGE_KEYS)})
    return writes


def refresh_state(w: Warehouse, system_decisions: DataFrame, analyst_actions: DataFrame) -> DataFrame:
    """Bring ``transaction_state`` up to both logs and add their changes to ``state_changes``. Returns the state."""
    log = st.state_change_log(system_decisions, analyst_actions)
    w.commit(replace={"transaction_state": st.current_decision_state(system_decisions, analyst_actions)},
             append={"state_changes": w.new_rows("state_changes", log, CHANGE_KEYS)})
    return w.read("transaction_state")


def sync_fraud_labels(w: Warehouse, d: DataFrame, state: DataFrame) -> DataFrame:
    """Store the ``fraud_labels`` of all transactions, also in the feature table if it is stored. Returns the labels."""
    labels = materialize(st.sync_fraud_labels(d, state))
    tables = {"fraud_labels": labels}
    if w.has("transaction_features"):
        old = w.read("transaction_features")
        new = labels.select("transaction_id", F.struct("is_fraud").alias("label"))
        is_fraud = F.when(F.col("label").isNull(), F.col("is_fraud")).otherwise(F.col("label.is_fraud"))
        tables["transaction_features"] = old.join(new, "transaction_id", "left").withColumn("is_fraud", is_fraud).select(*old.columns)
    w.commit(replace=tables)
    return w.read("fraud_labels")


def debit_once(w: Warehouse, users: DataFrame, debits: DataFrame, keys: list[str], ledger: str, balances: str) -> DataFrame:
    """Take the debits that ``ledger`` doesn't hold yet off the stored balances, both in one step. Returns the balances.

    Users without a stored balance start from the one in ``users``.
    """
    new = materialize(w.new_rows(ledger, debits, keys))
    stored = w.read(balances, BALANCE).select("user_id", F.struct("balance").alias("stored"))
    balance = F.when(F.col("stored").isNull(), F.col("balance")).otherwise(F.col("stored.balance"))
    start = users.select("user_id", "balance").join(stored, "user_id", "left").select("user_id", balance.alias("balance"))
    w.commit(append={ledger: new}, replace={balances: st.apply_ledger(start, new)})
    return w.read(balances)


def settle(w: Warehouse, d: DataFrame, state: DataFrame, users: DataFrame) -> DataFrame:
    """Store each transaction's settlement and charge every approved one once. Returns the outcomes."""
    outcomes = replace(w, "settlements", st.settle_transactions(d, state, users)[0])
    charges = outcomes.where(F.col("outcome") == "APPROVED").select("transaction_id", "user_id", "amount")
    debit_once(w, users, charges, ["transaction_id"], "settled_charges", "settled_balances")
    return outcomes
