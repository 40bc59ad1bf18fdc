"""Decision state, its change log, fraud labels and the balance ledger.

The live system updates one state row per transaction in place. Here the
scorer's writes (``system_decisions``) and the analysts' reviews
(``analyst_actions``) are append-only logs, and every state is derived from
them: the current snapshot, the log of versions, the labels and the debits.
Each derivation is an aggregate or a per-transaction scan; transactions have
a handful of changes each, and duplicated writes are folded by aggregation
before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk import config
from txnrisk.functions.history import Agg, bucketed_prefix_aggregate, crowded_keys, prefix_aggregate
from txnrisk.functions.materialize import materialize
from txnrisk.functions.timefn import micros

WRITE_COLUMNS = ["risk_level", "system_action", "ioc_prob", "ml_prob", "final_score", "decided_at"]


def distinct_writes(system_decisions: DataFrame) -> DataFrame:
    """One row per ``decision_seq`` (verbatim replays are one write)."""
    return system_decisions.dropDuplicates(["decision_seq"])


def valid_reviews(analyst_actions: DataFrame) -> DataFrame:
    """Reviews whose action is exactly APPROVED or REJECTED and whose id is known."""
    return analyst_actions.where(
        F.col("analyst_action").isin(*config.ANALYST_ACTIONS) & F.col("transaction_id").isNotNull()
    )


def latest_writes(system_decisions: DataFrame) -> DataFrame:
    """Per transaction: the write with the highest ``decision_seq`` and the write count."""
    w = distinct_writes(system_decisions)
    return w.groupBy("transaction_id").agg(
        F.max_by(F.struct(*[F.col(c) for c in WRITE_COLUMNS]), F.col("decision_seq")).alias("_w"),
        F.count(F.lit(1)).alias("writes"),
    ).select("transaction_id", "_w.*", "writes")


def upsert_state(system_decisions: DataFrame) -> DataFrame:
    """State from the scorer's writes alone: the newest write per transaction wins."""
    return latest_writes(system_decisions).select(
        "transaction_id", "risk_level", "system_action", "ioc_prob", "ml_prob", "final_score",
        F.col("decided_at").alias("last_updated"), F.col("writes").cast("long"),
    )


def upsert_into(state: DataFrame, scores: DataFrame, now) -> DataFrame:
    """Upsert score records into an existing state table; ``analyst_action`` is kept.

    ``scores`` has ``transaction_id, risk_level, system_action, ioc_prob,
    ml_prob, final_score`` and at most one row per id; ``now`` stamps
    ``last_updated`` of the upserted rows.
    """
    s = scores.select(
        "transaction_id", *[F.col(c).alias(f"_n_{c}") for c in
                            ("risk_level", "system_action", "ioc_prob", "ml_prob", "final_score")]
    )
    j = state.join(s, "transaction_id", "full_outer")
    hit = F.col("_n_risk_level").isNotNull()
    out = j.select(
        "transaction_id",
        *[F.when(hit, F.col(f"_n_{c}")).otherwise(F.col(c)).alias(c)
          for c in ("risk_level", "system_action")],
        F.col("analyst_action"),
        F.when(hit, F.lit(now).cast("timestamp_ntz")).otherwise(F.col("last_updated"))
        .alias("last_updated"),
        *[F.when(hit, F.col(f"_n_{c}")).otherwise(F.col(c)).alias(c)
          for c in ("ioc_prob", "ml_prob", "final_score")],
    )
    return out


def review_outcome(system_decisions: DataFrame, analyst_actions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split reviews into ``(accepted, refused)``; refused rows carry ``reason``."""
    known = distinct_writes(system_decisions).select("transaction_id").distinct() \
        .withColumn("_known", F.lit(True))
    a = analyst_actions.join(known, "transaction_id", "left")
    reason = (
        F.when(~F.coalesce(F.col("analyst_action").isin(*config.ANALYST_ACTIONS), F.lit(False)),
               F.lit("invalid_action"))
        .when(F.col("transaction_id").isNull() | F.col("_known").isNull(),
              F.lit("unknown_transaction"))
    )
    a = a.withColumn("reason", reason).drop("_known")
    return a.where(F.col("reason").isNull()).drop("reason"), a.where(F.col("reason").isNotNull())


def current_decision_state(system_decisions: DataFrame, analyst_actions: DataFrame) -> DataFrame:
    """The current state of every decided transaction (the snapshot ``S``).

    Scores, band and action from the newest write; ``analyst_action`` from the
    last valid review by ``(acted_at, action_seq)``; ``last_updated`` the
    later of the two times. Rescoring never clears a review.
    """
    writes = latest_writes(system_decisions)
    reviews = (
        valid_reviews(analyst_actions)
        .groupBy("transaction_id")
        .agg(F.max_by(F.struct("analyst_action", "acted_at"),
                      F.struct("acted_at", "action_seq")).alias("_r"))
        .select("transaction_id", "_r.analyst_action", "_r.acted_at")
    )
    s = writes.join(reviews, "transaction_id", "left")
    return s.select(
        "transaction_id", "risk_level", "system_action", "analyst_action",
        F.greatest(F.col("decided_at"), F.col("acted_at")).alias("last_updated"),
        "ioc_prob", "ml_prob", "final_score",
    )


def label_rule(system_action: Column, analyst_action: Column) -> Column:
    """Fraud label from two actions: a rejection wins, then an approval, else NULL."""
    rejected = (system_action == "REJECTED") | (analyst_action == "REJECTED")
    approved = (system_action == "APPROVED") | (analyst_action == "APPROVED")
    return (
        F.when(F.coalesce(rejected, F.lit(False)), F.lit(True))
        .when(F.coalesce(approved, F.lit(False)), F.lit(False))
        .otherwise(F.lit(None).cast("boolean"))
    )


def sync_fraud_labels(d: DataFrame, state: DataFrame) -> DataFrame:
    """Each transaction's fraud label from its current decisions; false with no state."""
    s = state.select("transaction_id", "system_action", "analyst_action",
                     F.lit(True).alias("_has_state"))
    j = d.select("transaction_id").join(s, "transaction_id", "left")
    return j.select(
        "transaction_id",
        F.when(F.col("_has_state").isNull(), F.lit(False))
        .otherwise(label_rule(F.col("system_action"), F.col("analyst_action")))
        .alias("is_fraud"),
    )


def changes(system_decisions: DataFrame, analyst_actions: DataFrame) -> DataFrame:
    """Every state change in order: distinct writes and accepted reviews.

    Columns ``transaction_id, source, change_seq, changed_at, rank`` plus the
    value set by the change (``new_system_action`` or ``new_analyst_action``).
    A review before the id's first write, or of an id with no write, is left
    out. ``rank`` orders changes: time, then system before analyst, then seq.
    """
    w = distinct_writes(system_decisions)
    first = system_decisions.groupBy("transaction_id").agg(F.min("decided_at").alias("_first"))
    sys_ch = w.select(
        "transaction_id", F.lit("system").alias("source"), F.col("decision_seq").alias("change_seq"),
        F.col("decided_at").alias("changed_at"), F.lit(0).alias("src_rank"),
        F.col("system_action").alias("new_system_action"),
        F.lit(None).cast("string").alias("new_analyst_action"),
    )
    rev = valid_reviews(analyst_actions).join(first, "transaction_id")
    rev_ch = rev.where(F.col("acted_at") >= F.col("_first")).select(
        "transaction_id", F.lit("analyst").alias("source"), F.col("action_seq").alias("change_seq"),
        F.col("acted_at").alias("changed_at"), F.lit(1).alias("src_rank"),
        F.lit(None).cast("string").alias("new_system_action"),
        F.col("analyst_action").alias("new_analyst_action"),
    )
    return sys_ch.unionByName(rev_ch).withColumn("_cus", micros("changed_at"))


def _versioned(v: str) -> Column:
    """``struct(time, source rank, seq, value)`` when this change sets ``v``."""
    return F.when(
        F.col(v).isNotNull(),
        F.struct(F.col("_cus").alias("t"), F.col("src_rank").alias("r"),
                 F.col("change_seq").alias("s"), F.col(v).alias("v")),
    )


def change_versions(system_decisions: DataFrame, analyst_actions: DataFrame,
                    crowded: int = config.CROWDED_KEY_ROWS) -> DataFrame:
    """Every change with both actions before and after it.

    The carried value of an action is the one set by the latest earlier
    change: the maximum of ``struct(order, value)`` over the changes before
    this one. Each change is shuffled once, to the others of its transaction.
    Only a transaction with more than ``crowded`` changes is spread over tasks,
    by the bucketed prefix scan. The value after a change is the greater of
    the carried one and its own.
    """
    ch = changes(system_decisions, analyst_actions)
    ids = system_decisions.select("transaction_id").unionAll(analyst_actions.select("transaction_id"))
    crowd = crowded_keys(ids, ["transaction_id"], crowded)
    if crowd is None:
        found = _carried_actions(ch)
    else:
        ch = materialize(ch)
        found = _carried_actions(ch.join(crowd, "transaction_id", "left_anti")).unionByName(
            _crowded_carried_actions(ch.join(crowd, "transaction_id", "left_semi")))
    return found.select(
        "transaction_id", "source", "change_seq", "changed_at", "src_rank",
        F.col("sys")["v"].alias("prev_system_action"),
        F.col("ana")["v"].alias("prev_analyst_action"),
        F.greatest(F.col("sys"), _versioned("new_system_action"))["v"].alias("system_action"),
        F.greatest(F.col("ana"), _versioned("new_analyst_action"))["v"].alias("analyst_action"),
    ).withColumn("is_fraud", label_rule(F.col("system_action"), F.col("analyst_action")))


def _carried_actions(ch: DataFrame) -> DataFrame:
    """``ch`` plus ``sys`` and ``ana``, the latest earlier value of each action; one sort per transaction."""
    # A change looks back before it counts itself, and before any other of the same time and number counts.
    turned = ch.repartition("transaction_id").select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("_tag"))
    before = Window.partitionBy("transaction_id").orderBy("_cus", "src_rank", "change_seq", "_tag").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    counts = (F.col("_tag") == 1) & F.col("transaction_id").isNotNull()
    return turned.select(
        "*", F.max(F.when(counts, _versioned("new_system_action"))).over(before).alias("sys"),
        F.max(F.when(counts, _versioned("new_analyst_action"))).over(before).alias("ana"),
    ).where(F.col("_tag") == 0).drop("_tag")


def _crowded_carried_actions(ch: DataFrame) -> DataFrame:
    """``_carried_actions`` of transactions with very many changes, which are split into time buckets."""
    order = [F.col("_cus").alias("o0"), F.col("src_rank").alias("o1"), F.col("change_seq").alias("o2")]
    events = ch.select("transaction_id", *order, _versioned("new_system_action").alias("sys"), _versioned("new_analyst_action").alias("ana"))
    probes = ch.select("transaction_id", *order, F.struct(*ch.columns).alias("change"))
    found = bucketed_prefix_aggregate(events, probes, keys=["transaction_id"], order=["o0", "o1", "o2"],
                                      aggs=[Agg("sys", "max", "sys"), Agg("ana", "max", "ana")], carry=["change"],
                                      bucket_us=config.MICROS_PER_DAY)
    return found.select("change.*", "sys", "ana")


def state_change_log(system_decisions: DataFrame, analyst_actions: DataFrame) -> DataFrame:
    """One row per change with both actions and the fraud label after it."""
    return change_versions(system_decisions, analyst_actions).select(
        "transaction_id", "source", "change_seq", "changed_at", "system_action",
        "analyst_action", "is_fraud",
    )


def _became_approved(new: str, old: str) -> Column:
    return (F.col(new) == "APPROVED") & ~F.coalesce(F.col(old) == "APPROVED", F.lit(False))


def ledger_debits(versions: DataFrame, d: DataFrame, once: bool = False) -> DataFrame:
    """Debits caused by decision changes.

    A change debits when it makes the system action APPROVED (from anything
    else, or from nothing) or the analyst action APPROVED. This mirrors the
    live ledger: a later rejection refunds nothing, CASH_IN is debited like
    any other type, and a system approval followed by an analyst approval
    debits twice. ``once=True`` keeps only each transaction's first debit.
    ``versions`` is the output of ``change_versions``.
    """
    debit = (
        ((F.col("source") == "system") & _became_approved("system_action", "prev_system_action"))
        | ((F.col("source") == "analyst")
           & _became_approved("analyst_action", "prev_analyst_action"))
    )
    deb = versions.where(debit).join(d.select("transaction_id", "user_id", "amount"), "transaction_id")
    deb = deb.select("transaction_id", "source", "change_seq", "user_id", "amount",
                     F.col("changed_at").alias("debited_at"), "src_rank")
    if once:
        key = F.struct("debited_at", "src_rank", "change_seq")
        first = deb.groupBy("transaction_id").agg(F.min(key).alias("_k"))
        deb = deb.join(first, "transaction_id").where(F.col("_k") == key).drop("_k")
    deb = deb.drop("src_rank")
    return deb


def apply_ledger(users: DataFrame, debits: DataFrame) -> DataFrame:
    """Balances after the debits: per-user totals first, then one join to ``users``.

    A NULL debit amount makes the balance NULL, as a chain of subtractions
    would; there is no overdraft check.
    """
    per_user = debits.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.sum("amount").alias("_debit"),
        F.max(F.col("amount").isNull().cast("int")).alias("_null_debit"),
    )
    j = users.select("user_id", "balance").join(per_user, "user_id", "left")
    bal = F.when(F.col("_debit").isNull() & F.col("_null_debit").isNull(), F.col("balance")) \
        .when(F.col("_null_debit") == 1, F.lit(None)) \
        .otherwise(F.col("balance") - F.col("_debit"))
    return j.select("user_id", bal.cast("decimal(22,2)").alias("balance"))


def fraud_label_changes(versions: DataFrame, d: DataFrame) -> DataFrame:
    """Label deltas of each transaction: +1 when it becomes fraud, -1 when it stops.

    Columns ``transaction_id, user_id, ingest_seq, changed_at, delta`` for
    transactions of ``d`` with a user.
    """
    before = label_rule(F.col("prev_system_action"), F.col("prev_analyst_action"))
    after = F.col("is_fraud")
    delta = F.coalesce(after, F.lit(False)).cast("int") - F.coalesce(before, F.lit(False)).cast("int")
    x = d.where(F.col("user_id").isNotNull()).select("transaction_id", "user_id", "ingest_seq")
    return versions.select("transaction_id", "changed_at", delta.alias("delta")) \
        .where(F.col("delta") != 0).join(x, "transaction_id")


def previous_fraud(d: DataFrame, versions: DataFrame, bucket_us: int = config.HISTORY_BUCKET_US,
                   rows: DataFrame | None = None) -> DataFrame:
    """Per transaction of ``rows`` (default ``d``), ``previous_fraud_flag``: another
    transaction of the user in ``d`` is labelled fraud at the moment this one arrives.

    A change at time ``c`` of transaction ``x`` is visible to ``y`` at ``t``
    when ``c < t``, or ``c = t`` and ``x`` arrived first. The running sum of
    label deltas over the user's changes, in that order, counts the user's
    fraud-labelled transactions as of ``y``; ``y``'s own label is removed.
    """
    # The label deltas feed both the running count and the own-label term.
    deltas = materialize(fraud_label_changes(versions, d))
    events = deltas.select("user_id", micros("changed_at").alias("o0"),
                           F.col("ingest_seq").alias("o1"), "delta")
    dd = (d if rows is None else rows).where(F.col("user_id").isNotNull())
    probes = dd.select("transaction_id", "user_id", micros("timestamp").alias("o0"),
                       F.col("ingest_seq").alias("o1"))
    seen = prefix_aggregate(events, probes, keys=["user_id"], order=["o0", "o1"],
                            aggs=[Agg("fraud_n", "sum", "delta")], carry=["transaction_id"],
                            bucket_us=bucket_us)
    # The transaction's own label as of its own arrival (changes strictly before t).
    own = (
        deltas.join(dd.select("transaction_id", F.col("timestamp").alias("_t")), "transaction_id")
        .where(F.col("changed_at") < F.col("_t"))
        .groupBy("transaction_id").agg(F.sum("delta").alias("own_n"))
    )
    res = seen.join(own, "transaction_id", "left")
    flag = (F.coalesce(F.col("fraud_n"), F.lit(0)) - F.coalesce(F.col("own_n"), F.lit(0))) > 0
    return res.select("transaction_id", flag.alias("previous_fraud_flag"))


def previous_fraud_all(d: DataFrame, versions: DataFrame) -> DataFrame:
    """``previous_fraud`` for every row of ``d`` (false for NULL users)."""
    return d.select("transaction_id").join(previous_fraud(d, versions), "transaction_id", "left") \
        .withColumn("previous_fraud_flag", F.coalesce(F.col("previous_fraud_flag"), F.lit(False)))


def settle_transactions(d: DataFrame, state: DataFrame, users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Batch gate: LOW approved and debited, HIGH rejected, MEDIUM or unscored held.

    Returns ``(outcomes, balances)``. Analyst actions do not change the
    outcome; each approved transaction is debited once.
    """
    j = d.select("transaction_id", "user_id", "amount").join(
        state.select("transaction_id", "risk_level"), "transaction_id", "left")
    outcome = (
        F.when(F.col("risk_level") == "LOW", F.lit("APPROVED"))
        .when(F.col("risk_level") == "HIGH", F.lit("REJECTED"))
        .otherwise(F.lit(config.DEFAULT_ACTION))
    )
    outcomes = j.select("transaction_id", "user_id", "amount", "risk_level", outcome.alias("outcome"))
    debits = outcomes.where(F.col("outcome") == "APPROVED")
    return outcomes, apply_ledger(users, debits)
