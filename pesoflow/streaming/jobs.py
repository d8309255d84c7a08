"""Structured Streaming forms of the audit log, state reconstruction, settlement statistics, settlement and the transfer saga.

Each micro-batch is handled as a whole on what earlier batches have left: copies within it are reduced by an aggregate, and
events that the tables hold already are dropped by a join. There is no time limit, as duplicates may come at any time. The
tables are partitioned by batch, so a batch that is run again after a stop completes its own rows and sees only those of
earlier ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pesoflow.operators import audit as AU
from pesoflow.operators import events as E
from pesoflow.operators import ledger as L
from pesoflow.operators import saga as SG
from pesoflow.plans import events as EV
from pesoflow.session import new_run_dir
from pesoflow.sources.tables import BatchTables, read_input, read_input_stream

MESSAGES = "bus_messages"
ACCOUNTS = "bank_accounts"
TRANSFERS = "transfer_requests"


def write_files(stream: DataFrame, root: str, table: str) -> None:
    """Append everything that a stream has now to the files of `table`."""
    (stream.writeStream.format("parquet").option("checkpointLocation", f"{root}/checkpoints/{table}").trigger(availableNow=True)
     .start(f"{root}/{table}").awaitTermination())


def for_each_batch(stream: DataFrame, root: str, handle: Callable[[DataFrame, int], None], name: str = "batches") -> None:
    """Handle everything that a stream has now in micro-batches, then stop."""
    (stream.writeStream.foreachBatch(handle).option("checkpointLocation", f"{root}/checkpoints/{name}")
     .trigger(availableNow=True).start().awaitTermination())


# ------------------------------------------------------------------ audit log


def run_audit_stream(messages: DataFrame, root: str) -> DataFrame:
    """Bring the audit log, by event date, and the table of dead letters up to date; returns the log."""
    # A batch gets every column of its stream, used or not.
    events = E.decode_events(messages, keep=("topic", "payload", "received_at")).select(
        "event_id", "seq", "type", "topic", "transfer_id", "payload", "occurred_at", "received_at")
    tables = BatchTables(messages.sparkSession, root, {"audit_log": AU.log_rows(events).schema})

    def log(batch: DataFrame, number: int) -> None:
        new = tables.unseen("audit_log", number, AU.audit_log(batch), "event_id").select(*AU.LOG_COLUMNS)
        tables.append("audit_log", number, new.withColumn("event_date", F.to_date("occurred_at")), ["event_id"], "event_date")

    for_each_batch(events, root, log, "audit_log")
    write_files(E.dead_letters(messages), root, "dead_letters")
    return tables.read("audit_log").select(*AU.LOG_COLUMNS)


def audit_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    log = run_audit_stream(read_input_stream(spark, data_dir, MESSAGES), new_run_dir(spark, "audit-stream"))
    return log.drop("step")


def reconstruct_state_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state of every transfer by the streamed log, which holds late events too."""
    return AU.reconstruct_state(run_audit_stream(read_input_stream(spark, data_dir, MESSAGES), new_run_dir(spark, "state-stream")))


# ------------------------------------------------------------ settlement stats


def run_stats_stream(messages: DataFrame, root: str) -> DataFrame:
    """Store how often each batch delivers a result, by processor; returns the statistics over all batches."""
    tables = BatchTables(messages.sparkSession, root)

    def count(batch: DataFrame, number: int) -> None:
        tables.append("result_counts", number, E.result_deliveries(batch), ["processed_by", "event_id"])

    results = E.decode_events(messages).where(F.col("type").isin(E.APPLIED, E.REJECTED)).select("processed_by", "event_id", "type", "seq")
    for_each_batch(results, root, count, "result_counts")
    return E.delivery_stats(tables.read("result_counts"))


def settlement_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_stats_stream(read_input_stream(spark, data_dir, MESSAGES), new_run_dir(spark, "stats-stream"))


# ------------------------------------------------------------------ settlement


def run_settlement_stream(messages: DataFrame, accounts: DataFrame, root: str) -> DataFrame:
    """Settle the Requested events of a stream, in seq order within a batch, on the balances that earlier batches left."""
    tables = BatchTables(messages.sparkSession, root)

    def settle(batch: DataFrame, number: int) -> None:
        requested = tables.unseen("requested", number, L.requested_events(batch), "event_id")
        first = tables.append("requested", number, requested, ["event_id"])
        moved = tables.before("moves", number)
        out, moves = L.settle_first(first, accounts if moved is None else L.balances_after(accounts, moved))
        settled = tables.append("settlements", number, out, ["event_id"])
        tables.append("result_events", number, L.result_events(settled), ["event_id"])
        tables.append("moves", number, moves.select("op_id", "account", "change"), ["op_id", "account"])

    for_each_batch(E.decode_events(messages).where(F.col("type") == E.REQUESTED), root, settle)
    return tables.read("settlements")


def settlement_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    settled = run_settlement_stream(read_input_stream(spark, data_dir, MESSAGES), read_input(spark, data_dir, ACCOUNTS), new_run_dir(spark, "settlement-stream"))
    return settled.select("event_id", "transfer_id", "applied", "reason", "origin_balance", "destination_balance")


# ----------------------------------------------------------------------- saga


def run_saga_stream(requests: DataFrame, accounts: DataFrame, root: str) -> DataFrame:
    """Decide the requests of a stream on the balances, reserved caps and accepted keys that earlier batches left.

    Requests are expected in (ts, seq) order across batches; a decision is never revised.
    """
    tables = BatchTables(requests.sparkSession, root)

    def decide(batch: DataFrame, number: int) -> None:
        decided, moved = tables.before("decisions", number), tables.before("moves", number)
        prior = {} if decided is None else {"prior_keys": L.accepted_keys(decided), "prior_reserved": L.reserved_by_day(decided)}
        new = tables.unseen("decisions", number, batch, "seq")
        out, moves = L.run_saga(new, accounts if moved is None else L.balances_after(accounts, moved), **prior)
        stored = tables.append("decisions", number, out, ["seq"])
        tables.append("transfers", number, SG.stored_transfers(stored), ["transfer_id"])
        tables.append("saga_events", number, SG.saga_events(stored), ["event_id"])
        tables.append("moves", number, moves.select("op_id", "account", "change"), ["op_id", "account"])

    for_each_batch(requests, root, decide)
    return L.saga_outcomes(tables.read("decisions"))


def transfer_saga_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_saga_stream(read_input_stream(spark, data_dir, TRANSFERS), read_input(spark, data_dir, ACCOUNTS), new_run_dir(spark, "saga-stream"))


# ------------------------------------------------------ reference SQL (DuckDB)
# Once the whole bus has been consumed, the streamed results equal their batch forms.

AUDIT_LOG_STREAM_SQL = f"""
SELECT event_id, seq, type, topic, transfer_id, payload, occurred_at, received_at FROM ({EV.AUDIT_LOG_SQL})
"""

SETTLEMENT_STATS_STREAM_SQL = EV.SETTLEMENT_STATS_SQL

RECONSTRUCT_STATE_STREAM_SQL = EV.RECONSTRUCT_STATE_SQL
