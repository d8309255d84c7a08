"""Audit log of transfer events, timelines, state reconstruction and reconciliation.

The log keeps the first delivery of each event id, however late it arrives. Reconstruction does
not replay rows one by one: "the last event decides" is a `max_by` over the timeline order, so it
is a single aggregate per transfer with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pesoflow.operators.events import APPLIED, CLOSED, EVENT_TYPES, REJECTED, REQUESTED, STEPS, with_payload_fields

LOG_COLUMNS = ["event_id", "seq", "type", "topic", "step", "transfer_id", "payload", "occurred_at", "received_at"]


def step_of(type_col: F.Column) -> F.Column:
    return (
        F.when(type_col == REQUESTED, F.lit(STEPS[REQUESTED]))
        .when(type_col.isin(APPLIED, REJECTED), F.lit(2))
        .when(type_col == CLOSED, F.lit(STEPS[CLOSED]))
    ).cast("int")


def audit_log(events: DataFrame) -> DataFrame:
    """First copy of each event id; occurred_at falls back to the arrival time.

    `events` is decode_events output carrying topic, payload and received_at.
    """
    row = F.struct("seq", "type", "topic", "transfer_id", "payload", "occurred_at", "received_at")
    first = events.groupBy("event_id").agg(F.min_by(row, F.col("seq")).alias("_r"))
    return first.select(
        "event_id", "_r.seq", "_r.type", "_r.topic", step_of(F.col("_r.type")).alias("step"),
        "_r.transfer_id", "_r.payload",
        F.coalesce(F.col("_r.occurred_at"), F.col("_r.received_at")).alias("occurred_at"),
        "_r.received_at",
    )


def log_rows(events: DataFrame) -> DataFrame:
    """Decoded events in the columns of the audit log, every copy of them."""
    return events.select(
        "event_id", "seq", "type", "topic", step_of(F.col("type")).alias("step"), "transfer_id", "payload",
        F.coalesce("occurred_at", "received_at").alias("occurred_at"), "received_at")


def _timeline_key() -> F.Column:
    return F.struct("occurred_at", "step", "received_at", "seq")


def transfer_timeline(log: DataFrame) -> DataFrame:
    """Events per transfer numbered by event time, step, arrival and seq.

    A transfer's timeline is a handful of saga events, so a window per transfer is bounded.
    """
    w = Window.partitionBy("transfer_id").orderBy("occurred_at", "step", "received_at", "seq")
    return log.where(F.col("transfer_id").isNotNull()).select(
        "transfer_id", F.row_number().over(w).cast("int").alias("ordinal"), "event_id", "type", "step",
        "occurred_at", "received_at", "payload",
    )


def _payload_fields(log: DataFrame) -> DataFrame:
    fields = {"monto": "number", "procesadoPor": "text", "motivo": "text", "estadoFinal": "text", "cupoLiberado": "number"}
    return with_payload_fields(log, "_f", fields)


def state_of(type_col: F.Column, final_state: F.Column) -> F.Column:
    return (
        F.when(type_col == REQUESTED, F.lit("PENDIENTE"))
        .when(type_col == APPLIED, F.lit("APLICADA_EN_CUENTAS"))
        .when(type_col == REJECTED, F.lit("RECHAZADA_EN_CUENTAS"))
        .when(type_col == CLOSED, F.coalesce(final_state, F.lit("DESCONOCIDO")))
    )


def reconstruct_state(log: DataFrame) -> DataFrame:
    """Per transfer: state set by the last event, amount of the last Requested, processor of the last
    result, reason of the last Rejected, compensation flag and the ordered list of event types.
    """
    f = _payload_fields(log.where(F.col("transfer_id").isNotNull()))
    key = _timeline_key()
    t = F.col("type")
    return f.groupBy("transfer_id").agg(
        F.max_by(state_of(t, F.col("_f.estadoFinal")), key).alias("state"),
        F.max_by(F.when(t == REQUESTED, F.col("_f.monto")), F.when(t == REQUESTED, key)).alias("amount"),
        F.max_by(F.when(t.isin(APPLIED, REJECTED), F.col("_f.procesadoPor")), F.when(t.isin(APPLIED, REJECTED), key)).alias("processed_by"),
        F.max_by(F.when(t == REJECTED, F.col("_f.motivo")), F.when(t == REJECTED, key)).alias("reason"),
        F.coalesce(F.max((t == CLOSED) & (F.col("_f.cupoLiberado") > 0)), F.lit(False)).alias("compensated"),
        F.transform(F.array_sort(F.collect_list(F.struct(key.alias("k"), t.alias("t")))), lambda x: x["t"]).alias("steps"),
    )


def saga_durations(log: DataFrame) -> DataFrame:
    """When each transfer was first requested, settled and closed, and the seconds from request to either.

    A time is null without such an event. Events may be logged out of order, so a duration can be negative.
    """
    first = lambda step: F.min(F.when(F.col("step") == step, F.col("occurred_at")))
    times = log.where("transfer_id is not null").groupBy("transfer_id").agg(
        first(1).alias("requested_at"), first(2).alias("settled_at"), first(3).alias("closed_at"))
    seconds = lambda end: (F.unix_micros(end) - F.unix_micros("requested_at")) / 1_000_000
    return times.withColumn("settle_seconds", seconds("settled_at")).withColumn("total_seconds", seconds("closed_at"))


def event_counts(log: DataFrame) -> DataFrame:
    t = F.col("type")
    return log.agg(
        F.count_if(t.isin(EVENT_TYPES)).alias("total"),
        F.count_if(t == REQUESTED).alias("requested"),
        F.count_if(t == APPLIED).alias("applied"),
        F.count_if(t == REJECTED).alias("rejected"),
        F.count_if(t == CLOSED).alias("closed"),
    )


def reconcile_states(records: DataFrame, states: DataFrame) -> DataFrame:
    """Transfers stored only, logged only, or with a different state (step-2 states read as pending)."""
    logged = states.select(
        "transfer_id",
        F.when(F.col("state").isin("APLICADA_EN_CUENTAS", "RECHAZADA_EN_CUENTAS"), F.lit("PENDIENTE"))
        .otherwise(F.col("state")).alias("log_state"),
        F.lit(True).alias("_in_log"),
    )
    stored = records.select("transfer_id", F.col("state").alias("stored_state"), F.lit(True).alias("_in_store"))
    j = stored.join(logged, "transfer_id", "full_outer")
    issue = (
        F.when(F.col("_in_log").isNull(), F.lit("SOLO_ALMACENADA"))
        .when(F.col("_in_store").isNull(), F.lit("SOLO_EN_LOG"))
        .when(~F.col("stored_state").eqNullSafe(F.col("log_state")), F.lit("ESTADO_DISTINTO"))
    )
    return j.withColumn("issue", issue).where(F.col("issue").isNotNull()).select(
        "transfer_id", "stored_state", "log_state", "issue"
    )


def reconcile_balances(before: DataFrame, after: DataFrame, settlements: DataFrame) -> DataFrame:
    """Balance change per account against the net of applied transfers (credits - debits).

    `settlements` has origin, destination, amount and applied; each applied one becomes two legs.
    """
    applied = settlements.where("applied")
    legs = applied.select(
        F.explode(F.array(
            F.struct(F.col("origin").alias("account_id"), (-F.col("amount")).alias("delta")),
            F.struct(F.col("destination").alias("account_id"), F.col("amount").alias("delta")),
        )).alias("l")
    ).select("l.account_id", "l.delta")
    net = legs.groupBy("account_id").agg(F.sum("delta").cast("decimal(19,2)").alias("net_applied"))
    j = net.join(before.select("account_id", F.col("balance").alias("balance_before")), "account_id", "left").join(
        after.select("account_id", F.col("balance").alias("balance_after")), "account_id", "left"
    )
    diff = (F.col("balance_after") - F.col("balance_before") - F.col("net_applied")).cast("decimal(19,2)")
    return j.select(
        "account_id", "balance_before", "balance_after", "net_applied", diff.alias("difference"),
        (diff == 0).alias("matches"),
    )
