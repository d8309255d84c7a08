"""Named queries for ATM withdrawals, transfer admission, settlement, closing balances and the saga."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pesoflow.operators import audit as AU
from pesoflow.operators import events as EO
from pesoflow.operators import ledger as L
from pesoflow.operators import saga as SG
from pesoflow.operators.decisions import decide
from pesoflow.plans.events import events
from pesoflow.session import new_run_dir
from pesoflow.sources.tables import TableStore, read_input, staged

ACCOUNTS = "bank_accounts"
WITHDRAWALS = "withdrawal_requests"
SESSIONS = "atm_sessions"
TRANSFERS = "transfer_requests"


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_input(spark, data_dir, name)


# ----------------------------------------------------------------------- ATM


def screen_withdrawals(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.screen_withdrawals(_read(spark, data_dir, WITHDRAWALS))


def atm_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.atm_withdrawals(
        _read(spark, data_dir, WITHDRAWALS), _read(spark, data_dir, SESSIONS), _read(spark, data_dir, ACCOUNTS)
    )


def match_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return atm_decisions(spark, data_dir).select("seq", "session_account", F.col("session_outcome").alias("outcome"))


def apply_withdrawals(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.apply_withdrawals(_read(spark, data_dir, WITHDRAWALS), _read(spark, data_dir, ACCOUNTS)).select(
        "seq", "account_id", "outcome", "balance_after"
    )


def publish_withdrawals(store: TableStore, decided: DataFrame) -> None:
    """Record the sessions that an authorised withdrawal has closed."""
    store.publish("closed_sessions", decided.where(F.col("outcome") == "AUTORIZADO").select(
        "session_id", F.col("ts").alias("closed_at"), F.col("seq").alias("closed_by")))


def run_atm_job(store: TableStore, requests: DataFrame, sessions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Decide all requests, then publish new balances and the sessions closed by a withdrawal."""
    screened = staged(L.screened_withdrawals(requests, sessions, accounts), "screened")
    outcome = decide(L.withdrawal_operations(screened))
    decided = store.publish("atm_decisions", L.atm_outcomes(screened, outcome))
    store.publish("accounts", L.balances_after(accounts, outcome.moves))
    publish_withdrawals(store, decided)
    return decided.select("seq", "account_id", "outcome", "balance_after")


def atm_withdrawal_job(spark: SparkSession, data_dir: str) -> DataFrame:
    store = TableStore(spark, new_run_dir(spark, "atm"))
    return run_atm_job(
        store, _read(spark, data_dir, WITHDRAWALS), _read(spark, data_dir, SESSIONS), _read(spark, data_dir, ACCOUNTS)
    )


# ----------------------------------------------------------------- admission


def screen_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.screen_transfers(_read(spark, data_dir, TRANSFERS))


def admitted(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.admit_transfers(_read(spark, data_dir, TRANSFERS))


def run_admission(store: TableStore, requests: DataFrame) -> DataFrame:
    """Decide all requests; store a pending transfer and queue a Requested event for each accepted one, and the caps in use."""
    decided = store.publish("admissions", L.admit_transfers(requests))
    store.append_new("outbox", SG.saga_events(decided, settled=False), "event_id")
    store.append_new("transfers", SG.stored_transfers(decided, settled=False), "transfer_id")
    store.publish("cap_usage", SG.daily_usage(decided.withColumn("applied", F.lit(True))))
    return decided


def admit_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    store = TableStore(spark, new_run_dir(spark, "admission"))
    return run_admission(store, _read(spark, data_dir, TRANSFERS)).select(
        "seq", "origin", F.col("admission").alias("outcome"), "original_seq", "cap_day", "reserved_after"
    )


def resolve_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    return admitted(spark, data_dir).select("seq", "original_seq")


def admission_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    a = admitted(spark, data_dir)
    ok = F.col("admission").isin("ACEPTADA", "REPETIDA")
    return a.agg(F.count_if(ok).alias("accepted"), F.count_if(~ok).alias("refused")).withColumn(
        "total", F.col("accepted") + F.col("refused")
    )


# ----------------------------------------------------------------- settlement


def settled(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return L.settle_transfers(events(spark, data_dir), _read(spark, data_dir, ACCOUNTS))


def run_settlement(store: TableStore, delivered: DataFrame, accounts: DataFrame) -> DataFrame:
    """Settle Requested events; publish balances, the settlement of each event id and its Applied or Rejected event."""
    out, moves = L.settle_transfers(delivered, accounts)
    out = store.append_new("settlements", out.withColumn("response_id", response_id(F.col("event_id"))), "event_id")
    store.append_new("result_events", L.result_events(out), "event_id")
    store.publish("accounts", L.balances_after(accounts, moves))
    return out


def settle_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    store = TableStore(spark, new_run_dir(spark, "settlement"))
    return run_settlement(store, events(spark, data_dir), _read(spark, data_dir, ACCOUNTS)).select(
        "event_id", "transfer_id", "applied", "reason", "origin_balance", "destination_balance")


def response_id(event_id: F.Column) -> F.Column:
    """Stable id of the settlement of an event, derived from the event id."""
    return F.sha2(F.concat(F.lit("settlement|"), event_id), 256).substr(1, 32)


def dedupe_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    out, _ = settled(spark, data_dir)
    deliveries = events(spark, data_dir).where(F.col("type") == L.REQUESTED).select("seq", "event_id")
    first = deliveries.groupBy("event_id").agg(F.min("seq").alias("_first"))
    return deliveries.join(first, "event_id").join(out.select("event_id", "applied", "reason"), "event_id", "left").select(
        "seq", "event_id", (F.col("seq") != F.col("_first")).alias("is_duplicate"), "applied", "reason",
        response_id(F.col("event_id")).alias("response_id"),
    )


def reconcile_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    accounts = _read(spark, data_dir, ACCOUNTS)
    out, moves = settled(spark, data_dir)
    after = L.balances_after(accounts, moves)
    return AU.reconcile_balances(accounts, after, out)


def account_balance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account's balance after each withdrawal and settled transfer, in time order."""
    return L.account_history(_read(spark, data_dir, WITHDRAWALS), L.requested_events(events(spark, data_dir)), _read(spark, data_dir, ACCOUNTS))


def ledger_closing_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Withdrawals and transfer settlements on one running balance per account, in time order."""
    return L.closing_balances(_read(spark, data_dir, ACCOUNTS), account_balance_history(spark, data_dir))


# ----------------------------------------------------------------------- saga


def publish_saga(store: TableStore, decided: DataFrame) -> DataFrame:
    """Append the saga's events to the audit log, by event date, and store its transfers and the caps in use; returns the log.

    Events and transfers that a run before this one has stored are not stored again.
    """
    # Requests are brought together by day, before each of them becomes three events.
    by_day = decided.withColumn("event_date", F.to_date("ts")).hint("rebalance", "event_date")
    dated = SG.saga_events(by_day).withColumn("event_date", F.to_date("occurred_at"))
    log = store.append_new("audit_log", dated, "event_id", partition_by=("event_date",))
    store.append_new("transfers", SG.stored_transfers(decided), "transfer_id")
    store.publish("cap_usage", SG.daily_usage(decided))
    return log.select(*SG.EVENT_COLUMNS)


def run_transfer_saga(store: TableStore, requests: DataFrame, accounts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The whole saga: every request is admitted, settled and closed before the next one.

    Publishes transfers, cap usage, balances and the audit log. Returns the decisions and the log.
    """
    decided, moves = L.run_saga(requests, accounts)
    decided = store.publish("saga_decisions", decided)
    store.publish("accounts", L.balances_after(accounts, moves))
    return decided, publish_saga(store, decided)


def _saga(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    store = TableStore(spark, new_run_dir(spark, "saga"))
    return run_transfer_saga(store, _read(spark, data_dir, TRANSFERS), _read(spark, data_dir, ACCOUNTS))


def transfer_saga_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.saga_outcomes(_saga(spark, data_dir)[0])


def saga_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event of a run of the saga, as stored in the audit log."""
    return _saga(spark, data_dir)[1]


def saga_cap_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily cap per origin as the saga leaves it: reserved, freed by rejections, and available."""
    decided, _ = L.run_saga(_read(spark, data_dir, TRANSFERS), _read(spark, data_dir, ACCOUNTS))
    return SG.daily_usage(decided)


def run_bank_operations(
    store: TableStore, withdrawals: DataFrame, sessions: DataFrame, transfers: DataFrame, accounts: DataFrame, blocks: int | None = None,
) -> DataFrame:
    """Both channels together: every cash request and every transfer request by time, on one balance per account.

    Publishes balances, closed sessions, transfers, cap usage and the audit log. Returns one row per request.
    """
    cash = staged(L.screened_withdrawals(withdrawals, sessions, accounts), "cash")
    requests = staged(L.screened_transfers(transfers, accounts), "transfers")
    outcome = decide(L.withdrawal_operations(cash).unionByName(L.transfer_operations(requests)), blocks)
    withdrawn = store.publish("atm_decisions", L.atm_outcomes(cash, outcome))
    decided = store.publish("saga_decisions", L.transfer_outcomes(requests, outcome, accounts))
    store.publish("accounts", L.balances_after(accounts, outcome.moves))
    publish_withdrawals(store, withdrawn)
    publish_saga(store, decided)
    none = F.lit(None).cast("string").alias("reason")
    authorised = F.when(F.col("outcome") == "AUTORIZADO", F.col("balance_after"))
    state = F.when(F.col("admission") == "ACEPTADA", SG.final_state(F.col("applied"))).otherwise(F.col("admission"))
    return withdrawn.select(F.lit("CAJERO").alias("channel"), "seq", "outcome", none, authorised.alias("balance_after")).unionByName(
        decided.select(F.lit("TRANSFERENCIA").alias("channel"), "seq", state.alias("outcome"), F.col("settle_reason").alias("reason"),
                       F.col("src_after").alias("balance_after")))


def bank_operations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    store = TableStore(spark, new_run_dir(spark, "bank-operations"))
    return run_bank_operations(store, *[_read(spark, data_dir, t) for t in (WITHDRAWALS, SESSIONS, TRANSFERS, ACCOUNTS)])


# ------------------------------------------------------------- after an outage


def run_pending_transfers(store: TableStore, records: DataFrame, delivered: DataFrame, accounts: DataFrame) -> DataFrame:
    """Finish every stored transfer that is pending: by its result on the bus, or else by settling it now.

    Outcomes are recorded before anything else changes, and balances and transfers follow from the recorded ones. So a run
    that died midway is completed by the next one, without moving money twice, and a further run finds nothing to do.
    """
    stored = store.read("transfers")
    stored = records if stored is None else stored
    pending = staged(stored.where(F.col("state") == "PENDIENTE"), "pending")
    before = store.read_appended("finished")
    new = pending if before is None else pending.join(before.select("transfer_id"), "transfer_id", "left_anti")
    balances = accounts if before is None else L.balances_after(accounts, L.settled_changes(before))
    answered = EO.close_transfers(new, delivered).withColumn("source", F.when(F.col("changed"), "BUS").otherwise("LIQUIDACION"))
    finished = store.append_new("finished", L.finish_pending(staged(answered, "answered"), balances), "transfer_id")

    done = finished.select("transfer_id", F.col("state").alias("_state"), F.col("reason").alias("_reason"), F.col("closed_at").alias("_at"))
    found = F.col("_state").isNotNull() & (F.col("state") == "PENDIENTE")
    replaced = {"state": F.col("_state"), "reason": F.col("_reason"), "updated_at": F.greatest("updated_at", "_at"), "version": F.col("version") + 1}
    after = stored.join(done, "transfer_id", "left").select(
        *[F.when(found, replaced[c]).otherwise(F.col(c)).alias(c) if c in replaced else c for c in stored.columns])
    result = finished.join(pending.select("transfer_id"), "transfer_id", "left_semi")
    request = EO.stable_id(F.col("transfer_id"), EO.REQUESTED)
    store.append_new("result_events", L.result_events(result.where("source = 'LIQUIDACION'").withColumn("event_id", request)), "event_id")
    closed = EO.encode_events(after.join(pending.select("transfer_id"), "transfer_id", "left_semi")).where(F.col("type") == EO.CLOSED)
    store.append_new("closed_events", closed, "event_id")
    store.publish("accounts", L.balances_after(accounts, L.settled_changes(finished)))
    store.publish("released_caps", finished.where("released > 0").groupBy("origin", F.col("requested_on").alias("day")).agg(
        F.sum("released").cast("decimal(19,2)").alias("released")))
    store.publish("transfers", after)
    return result.select("transfer_id", "source", "state", "reason", "released")


def pending_transfers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finish the transfers that an outage has left pending."""
    store = TableStore(spark, new_run_dir(spark, "pending-transfers"))
    return run_pending_transfers(store, _read(spark, data_dir, "transfer_records"), events(spark, data_dir), _read(spark, data_dir, ACCOUNTS))


# ------------------------------------------------------ reference SQL (DuckDB)

SCREEN_WITHDRAWALS_SQL = """
SELECT seq, CASE WHEN amount IS NULL OR amount <= 0 THEN 'MONTO_INVALIDO'
                 WHEN amount % 10000 <> 0 THEN 'MONTO_NO_DISPENSABLE'
                 WHEN amount > 200000 THEN 'SOBRE_TOPE' ELSE 'OK' END AS outcome
FROM withdrawal_requests
"""

SCREEN_TRANSFERS_SQL = """
SELECT DISTINCT seq, CASE WHEN amount IS NULL OR amount <= 0 THEN 'MONTO_INVALIDO'
                          WHEN origin IS NULL OR destination IS NULL THEN 'CUENTA_REQUERIDA'
                          WHEN origin = destination THEN 'MISMA_CUENTA' ELSE 'OK' END AS outcome
FROM transfer_requests
"""
