"""Named queries over the message bus, the outbox and the stored transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pesoflow.operators import audit as AU
from pesoflow.operators import events as E
from pesoflow.session import new_run_dir
from pesoflow.sources.tables import TableStore, read_input

MESSAGES = "bus_messages"
RECORDS = "transfer_records"
OUTBOX = "outbox_events"


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded events carrying topic, payload and arrival time."""
    return E.decode_events(read_input(spark, data_dir, MESSAGES), keep=("topic", "payload", "received_at"))


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.decode_events(read_input(spark, data_dir, MESSAGES))


def dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that can't be consumed, put into a quarantine table."""
    store = TableStore(spark, new_run_dir(spark, "dead-letters"))
    return store.append_new("quarantine", E.dead_letters(read_input(spark, data_dir, MESSAGES)), "seq")


def encode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outbound messages of all stored transfers, put into a table that takes each event id once."""
    store = TableStore(spark, new_run_dir(spark, "outbound-events"))
    return store.append_new("outbound", E.encode_events(read_input(spark, data_dir, RECORDS)), "event_id")


def logged_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return AU.audit_log(events(spark, data_dir))


def append_audit_log(store: TableStore, log: DataFrame) -> DataFrame:
    """Append the events that the stored log lacks, in one folder per event date; returns the whole log."""
    dated = log.withColumn("event_date", F.to_date("occurred_at"))
    return store.append_new("audit_log", dated.hint("rebalance", "event_date"), "event_id", partition_by=("event_date",)).select(*log.columns)


def audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return append_audit_log(TableStore(spark, new_run_dir(spark, "audit-log")), logged_events(spark, data_dir))


def transfer_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return AU.transfer_timeline(logged_events(spark, data_dir))


def reconstruct_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return AU.reconstruct_state(logged_events(spark, data_dir))


def saga_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each transfer took to be settled and closed."""
    return AU.saga_durations(logged_events(spark, data_dir))


def outbox_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which outbox events reached the bus, and which were lost, never marked, or are still waiting."""
    return E.delivery_audit(read_input(spark, data_dir, OUTBOX), events(spark, data_dir))


def event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return AU.event_counts(logged_events(spark, data_dir))


def reconcile_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return AU.reconcile_states(read_input(spark, data_dir, RECORDS), reconstruct_state(spark, data_dir))


def closed_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.close_transfers(read_input(spark, data_dir, RECORDS), events(spark, data_dir))


def run_close_transfers(store: TableStore, records: DataFrame, results: DataFrame) -> DataFrame:
    """Close the stored transfers, or `records` on the first run, and queue a Closed event per change.

    Events are queued before the transfers change and each event id is taken once, so a run that dies
    between the two writes is completed by the next one.
    """
    stored = store.read("transfers")
    closed = store.publish("closing", E.close_transfers(records if stored is None else stored, results))
    latest = closed.withColumn("updated_at", F.greatest("updated_at", "closed_at"))
    queued = E.encode_events(latest.where("changed")).where(F.col("type") == E.CLOSED)
    store.append_new("closed_events", queued, "event_id")
    store.publish("transfers", latest.select(*records.columns))
    return closed.select("transfer_id", "state", "reason", "closing_event_id", "changed")


def close_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    store = TableStore(spark, new_run_dir(spark, "close-transfers"))
    return run_close_transfers(store, read_input(spark, data_dir, RECORDS), events(spark, data_dir))


def release_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.release_caps(closed_transfers(spark, data_dir))


def cap_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.cap_usage(closed_transfers(spark, data_dir))


def transfer_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.transfer_status(closed_transfers(spark, data_dir))


def settlement_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.settlement_stats(decode_events(spark, data_dir))


def pending_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.pending_outbox(read_input(spark, data_dir, OUTBOX), n=100)


def transfer_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.transfer_backlog(read_input(spark, data_dir, OUTBOX), read_input(spark, data_dir, RECORDS))


def run_outbox_publish(store: TableStore, outbox: DataFrame) -> DataFrame:
    """Send every unpublished outbox row once and mark exactly those rows published.

    The outbound sink is keyed by event id: rows already in it are not sent again, so a rerun (or a
    retried attempt after a crash between the two writes) sends nothing twice.
    """
    current = store.read("outbox")
    if current is None:
        current = store.publish("outbox", outbox)
    sent = store.read("outbound")
    pending = current.where(F.col("published_at").isNull())
    if sent is not None:
        pending = pending.join(sent.select("event_id"), "event_id", "left_anti")
    batch = store.publish(
        "outbound_batch",
        pending.select("event_id", "topic", "type", "transfer_id", "payload", "created_at"),
    )
    outbound = batch.drop("created_at") if sent is None else sent.unionByName(batch.drop("created_at"))
    outbound = store.publish("outbound", outbound)
    marked = current.join(outbound.select("event_id", F.lit(True).alias("_sent")), "event_id", "left").select(
        *[
            F.when(F.col("_sent") & F.col("published_at").isNull(), F.current_timestamp()).otherwise(F.col("published_at")).alias(c)
            if c == "published_at"
            else F.when(F.col("_sent") & F.col("published_at").isNull(), F.col("attempts") + 1).otherwise(F.col("attempts")).alias(c)
            if c == "attempts"
            else F.col(c)
            for c in current.columns
        ]
    )
    store.publish("outbox", marked)
    return batch.orderBy("created_at", "event_id").drop("created_at")


def outbox_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    store = TableStore(spark, new_run_dir(spark, "outbox-publish"))
    return run_outbox_publish(store, read_input(spark, data_dir, OUTBOX))


# ------------------------------------------------------ reference SQL (DuckDB)

TRANSFER_BACKLOG_SQL = """
SELECT (SELECT count(*) FILTER (WHERE published_at IS NOT NULL) FROM outbox_events) AS published,
       (SELECT count(*) FILTER (WHERE published_at IS NULL) FROM outbox_events) AS unpublished,
       (SELECT count(*) FILTER (WHERE state = 'PENDIENTE') FROM transfer_records) AS pending,
       (SELECT count(*) FILTER (WHERE state = 'COMPLETADA') FROM transfer_records) AS completed,
       (SELECT count(*) FILTER (WHERE state = 'RECHAZADA') FROM transfer_records) AS rejected
"""

PENDING_OUTBOX_SQL = """
SELECT row_number() OVER (ORDER BY created_at, event_id)::INTEGER AS position,
       event_id, topic, type, transfer_id, created_at, attempts
FROM outbox_events WHERE published_at IS NULL ORDER BY created_at, event_id LIMIT 100
"""

# Settlement results that decode: a known type, a JSON object payload and a non-empty text eventoId.
_RESULTS_SQL = """
SELECT seq, type, json_extract_string(payload, '$.eventoId') AS event_id,
       CASE WHEN json_type(payload, '$.transferenciaId') = 'VARCHAR' THEN json_extract_string(payload, '$.transferenciaId') END AS transfer_id,
       CASE WHEN json_type(payload, '$.motivo') = 'VARCHAR' THEN json_extract_string(payload, '$.motivo') END AS reason
FROM bus_messages
WHERE type IN ('TransferenciaAplicada', 'TransferenciaRechazada') AND json_valid(payload)
  AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.eventoId') = 'VARCHAR'
  AND json_extract_string(payload, '$.eventoId') <> ''
"""

CLOSE_TRANSFERS_SQL = f"""
WITH first AS (
    SELECT transfer_id, type, reason, event_id FROM ({_RESULTS_SQL})
    WHERE transfer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transfer_id ORDER BY seq) = 1)
SELECT r.transfer_id,
       CASE WHEN r.state = 'PENDIENTE' AND f.type IS NOT NULL
            THEN CASE WHEN f.type = 'TransferenciaAplicada' THEN 'COMPLETADA' ELSE 'RECHAZADA' END
            ELSE r.state END AS state,
       CASE WHEN r.state = 'PENDIENTE' AND f.type IS NOT NULL
            THEN CASE WHEN f.type = 'TransferenciaAplicada' THEN NULL ELSE f.reason END
            ELSE r.reason END AS reason,
       CASE WHEN r.state = 'PENDIENTE' AND f.type IS NOT NULL THEN f.event_id END AS closing_event_id,
       (r.state = 'PENDIENTE' AND f.type IS NOT NULL) AS changed
FROM transfer_records r LEFT JOIN first f ON r.transfer_id = f.transfer_id
"""

CAP_USAGE_SQL = f"""
SELECT c.origin, c.requested_on AS day, 500000.00::DECIMAL(19,2) AS cap,
       coalesce(sum(CASE WHEN k.state <> 'RECHAZADA' THEN c.amount ELSE 0 END), 0)::DECIMAL(19,2) AS reserved,
       (500000.00 - coalesce(sum(CASE WHEN k.state <> 'RECHAZADA' THEN c.amount ELSE 0 END), 0))::DECIMAL(19,2) AS available
FROM transfer_records c JOIN ({CLOSE_TRANSFERS_SQL}) k ON c.transfer_id = k.transfer_id
GROUP BY c.origin, c.requested_on
"""

RELEASE_CAPS_SQL = f"""
SELECT c.origin, c.requested_on AS day,
       sum(CASE WHEN k.state = 'RECHAZADA' THEN c.amount ELSE 0 END)::DECIMAL(19,2) AS released,
       count(*) AS closed_count
FROM transfer_records c JOIN ({CLOSE_TRANSFERS_SQL}) k ON c.transfer_id = k.transfer_id
WHERE k.changed
GROUP BY c.origin, c.requested_on
"""

# Every message that decodes (any of the four known types).
_DECODED_SQL = """
SELECT seq, type, json_extract_string(payload, '$.eventoId') AS event_id,
       CASE WHEN json_type(payload, '$.procesadoPor') = 'VARCHAR' THEN json_extract_string(payload, '$.procesadoPor') END AS processed_by
FROM bus_messages
WHERE type IN ('TransferenciaSolicitada', 'TransferenciaAplicada', 'TransferenciaRechazada', 'TransferenciaCerrada')
  AND json_valid(payload) AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.eventoId') = 'VARCHAR'
  AND json_extract_string(payload, '$.eventoId') <> ''
"""

SETTLEMENT_STATS_SQL = f"""
WITH e AS (
    SELECT processed_by, event_id, arg_min(type, seq) AS type, count(*) AS n
    FROM ({_DECODED_SQL}) WHERE type IN ('TransferenciaAplicada', 'TransferenciaRechazada')
    GROUP BY 1, 2)
SELECT processed_by,
       count(*) FILTER (WHERE type = 'TransferenciaAplicada') AS applied,
       count(*) FILTER (WHERE type = 'TransferenciaRechazada') AS rejected,
       sum(n - 1)::BIGINT AS duplicates,
       (count(*) + sum(n - 1))::BIGINT AS total
FROM e GROUP BY processed_by
"""

EVENT_COUNTS_SQL = f"""
WITH first AS (SELECT event_id, arg_min(type, seq) AS type FROM ({_DECODED_SQL}) GROUP BY event_id)
SELECT count(*) AS total,
       count(*) FILTER (WHERE type = 'TransferenciaSolicitada') AS requested,
       count(*) FILTER (WHERE type = 'TransferenciaAplicada') AS applied,
       count(*) FILTER (WHERE type = 'TransferenciaRechazada') AS rejected,
       count(*) FILTER (WHERE type = 'TransferenciaCerrada') AS closed
FROM first
"""

AUDIT_LOG_SQL = """
SELECT event_id, seq, type, topic,
       CASE WHEN type = 'TransferenciaSolicitada' THEN 1 WHEN type = 'TransferenciaCerrada' THEN 3 ELSE 2 END AS step,
       transfer_id, payload, coalesce(occurred, received_at) AS occurred_at, received_at
FROM (
    SELECT seq, type, topic, payload, received_at, json_extract_string(payload, '$.eventoId') AS event_id,
           CASE WHEN json_type(payload, '$.transferenciaId') = 'VARCHAR' THEN json_extract_string(payload, '$.transferenciaId') END AS transfer_id,
           CASE WHEN json_type(payload, '$.ocurridoEn') = 'VARCHAR' THEN try_cast(json_extract_string(payload, '$.ocurridoEn') AS TIMESTAMPTZ) END AS occurred
    FROM bus_messages
    WHERE type IN ('TransferenciaSolicitada', 'TransferenciaAplicada', 'TransferenciaRechazada', 'TransferenciaCerrada')
      AND json_valid(payload) AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.eventoId') = 'VARCHAR'
      AND json_extract_string(payload, '$.eventoId') <> ''
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq) = 1)
"""

TRANSFER_TIMELINE_SQL = f"""
SELECT transfer_id,
       row_number() OVER (PARTITION BY transfer_id ORDER BY occurred_at, step, received_at, seq)::INTEGER AS ordinal,
       event_id, type, step, occurred_at, received_at, payload
FROM ({AUDIT_LOG_SQL}) WHERE transfer_id IS NOT NULL
"""

RECONCILE_STATES_SQL = f"""
WITH last AS (
    SELECT transfer_id, type, payload FROM ({AUDIT_LOG_SQL}) WHERE transfer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transfer_id ORDER BY occurred_at DESC, step DESC, received_at DESC, seq DESC) = 1),
logged AS (
    SELECT transfer_id,
           CASE WHEN type = 'TransferenciaCerrada'
                THEN coalesce(CASE WHEN json_type(payload, '$.estadoFinal') = 'VARCHAR'
                                   THEN json_extract_string(payload, '$.estadoFinal') END, 'DESCONOCIDO')
                ELSE 'PENDIENTE' END AS log_state
    FROM last)
SELECT coalesce(r.transfer_id, l.transfer_id) AS transfer_id, r.state AS stored_state, l.log_state,
       CASE WHEN l.transfer_id IS NULL THEN 'SOLO_ALMACENADA' WHEN r.transfer_id IS NULL THEN 'SOLO_EN_LOG'
            ELSE 'ESTADO_DISTINTO' END AS issue
FROM transfer_records r FULL OUTER JOIN logged l ON r.transfer_id = l.transfer_id
WHERE l.transfer_id IS NULL OR r.transfer_id IS NULL OR r.state IS DISTINCT FROM l.log_state
"""

RECONSTRUCT_STATE_SQL = f"""
WITH f AS (
    SELECT transfer_id, type, occurred_at, step, received_at, seq,
           CASE WHEN json_type(payload, '$.monto') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN round(json_extract(payload, '$.monto')::DECIMAL(38,10), 2)::DECIMAL(19,2) END AS monto,
           CASE WHEN json_type(payload, '$.procesadoPor') = 'VARCHAR' THEN json_extract_string(payload, '$.procesadoPor') END AS processor,
           CASE WHEN json_type(payload, '$.motivo') = 'VARCHAR' THEN json_extract_string(payload, '$.motivo') END AS motivo,
           CASE WHEN json_type(payload, '$.estadoFinal') = 'VARCHAR' THEN json_extract_string(payload, '$.estadoFinal') END AS final_state,
           CASE WHEN json_type(payload, '$.cupoLiberado') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN json_extract(payload, '$.cupoLiberado')::DOUBLE END AS released,
           row_number() OVER (PARTITION BY transfer_id ORDER BY occurred_at DESC, step DESC, received_at DESC, seq DESC) AS back,
           row_number() OVER (PARTITION BY transfer_id, type IN ('TransferenciaAplicada', 'TransferenciaRechazada'), type
                              ORDER BY occurred_at DESC, step DESC, received_at DESC, seq DESC) AS back_of_type,
           row_number() OVER (PARTITION BY transfer_id, type IN ('TransferenciaAplicada', 'TransferenciaRechazada')
                              ORDER BY occurred_at DESC, step DESC, received_at DESC, seq DESC) AS back_of_result
    FROM ({AUDIT_LOG_SQL}) WHERE transfer_id IS NOT NULL)
SELECT transfer_id,
       max(CASE WHEN back = 1 THEN CASE type WHEN 'TransferenciaSolicitada' THEN 'PENDIENTE'
                                             WHEN 'TransferenciaAplicada' THEN 'APLICADA_EN_CUENTAS'
                                             WHEN 'TransferenciaRechazada' THEN 'RECHAZADA_EN_CUENTAS'
                                             ELSE coalesce(final_state, 'DESCONOCIDO') END END) AS state,
       max(CASE WHEN type = 'TransferenciaSolicitada' AND back_of_type = 1 THEN monto END) AS amount,
       max(CASE WHEN type IN ('TransferenciaAplicada', 'TransferenciaRechazada') AND back_of_result = 1 THEN processor END) AS processed_by,
       max(CASE WHEN type = 'TransferenciaRechazada' AND back_of_type = 1 THEN motivo END) AS reason,
       coalesce(bool_or(type = 'TransferenciaCerrada' AND released > 0), false) AS compensated,
       list(type ORDER BY occurred_at, step, received_at, seq) AS steps
FROM f GROUP BY transfer_id
"""
