"""Transfer events on the message bus: decoding, dead letters, encoding, closing and cap figures.

Messages carry a `type` property and a JSON payload. Decoding is a projection (`from_json` over the
union schema of the four events), so it runs in the scan stage of any batch or streaming query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pesoflow.functions.text import MONEY
from pesoflow.sources.tables import top_n

REQUESTED = "TransferenciaSolicitada"
APPLIED = "TransferenciaAplicada"
REJECTED = "TransferenciaRechazada"
CLOSED = "TransferenciaCerrada"
EVENT_TYPES = [REQUESTED, APPLIED, REJECTED, CLOSED]
# Saga step of each event type.
STEPS = {REQUESTED: 1, APPLIED: 2, REJECTED: 2, CLOSED: 3}
# Topic of each event type.
TOPICS = {
    REQUESTED: "banco.transferencia.solicitada",
    APPLIED: "banco.transferencia.aplicada",
    REJECTED: "banco.transferencia.rechazada",
    CLOSED: "banco.transferencia.cerrada",
}
DAILY_CAP = "500000.00"

# Payload fields of all four events (Spanish names as on the wire) and the JSON kind each must have.
PAYLOAD_FIELDS = {
    "eventoId": "text", "transferenciaId": "text", "ocurridoEn": "text", "cuentaOrigen": "integer",
    "cuentaDestino": "integer", "monto": "number", "causaEventoId": "text", "saldoOrigen": "number",
    "saldoDestino": "number", "procesadoPor": "text", "motivo": "text", "estadoFinal": "text",
    "cupoLiberado": "number",
}
_INTEGER_KINDS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def payload_field(parsed: F.Column, name: str, kind: str) -> F.Column:
    """One payload field read from a parsed JSON value (`try_parse_json`); null when absent, null,
    or of another JSON kind (a number where text is expected, quoted digits where a number is)."""
    path = f"$.{name}"
    found = F.schema_of_variant(F.try_variant_get(parsed, path, "variant"))
    if kind == "text":
        return F.when(found == "STRING", F.try_variant_get(parsed, path, "string"))
    if kind == "integer":
        return F.when(found.isin(_INTEGER_KINDS), F.try_variant_get(parsed, path, "bigint"))
    numeric = found.isin(*_INTEGER_KINDS, "FLOAT", "DOUBLE") | found.startswith("DECIMAL")
    return F.when(numeric, F.round(F.try_variant_get(parsed, path, "decimal(38,10)"), 2).try_cast(MONEY))


def parsed_payload(df: DataFrame) -> F.Column:
    """The JSON payload of a table, null where it can't be read. Of a repeated key the last value counts.

    Spark refuses repeated keys unless the session allows them, so this sets `spark.sql.variant.allowDuplicateKeys`.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return F.try_parse_json(F.col("payload"))


def with_payload_fields(df: DataFrame, alias: str, fields: dict[str, str] = PAYLOAD_FIELDS) -> DataFrame:
    """Adds `alias`, a struct of the named payload fields each checked for its JSON kind. The payload
    is parsed once per row into a staged column, which the field extractions then read."""
    staged = df.withColumn("_parsed", parsed_payload(df))
    fields_col = F.struct(*[payload_field(F.col("_parsed"), n, k).alias(n) for n, k in fields.items()])
    return staged.withColumn(alias, fields_col).drop("_parsed")
# Which decoded fields belong to which event type.
_FIELDS = {
    "origin": ("cuentaOrigen", [REQUESTED, APPLIED]),
    "destination": ("cuentaDestino", [REQUESTED, APPLIED]),
    "amount": ("monto", [REQUESTED, APPLIED]),
    "cause_event_id": ("causaEventoId", [APPLIED, REJECTED]),
    "origin_balance": ("saldoOrigen", [APPLIED]),
    "destination_balance": ("saldoDestino", [APPLIED]),
    "processed_by": ("procesadoPor", [APPLIED, REJECTED]),
    "reason": ("motivo", [REJECTED, CLOSED]),
    "final_state": ("estadoFinal", [CLOSED]),
    "released": ("cupoLiberado", [CLOSED]),
}
EVENT_COLUMNS = [
    "seq", "type", "event_id", "transfer_id", "occurred_at", "origin", "destination", "amount",
    "cause_event_id", "origin_balance", "destination_balance", "processed_by", "reason", "final_state",
    "released",
]


#: A full date and time with its offset; anything less would depend on the day or the session's time zone.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"


def classify(messages: DataFrame) -> DataFrame:
    """Adds every payload field under its own name, and `cause`: null when the message decodes, else why it does not."""
    staged = messages.withColumn("_v", parsed_payload(messages))
    is_object = F.col("payload").rlike(r"^\s*\{") & F.col("_v").isNotNull()
    fields = [payload_field(F.col("_v"), n, k).alias(n) for n, k in PAYLOAD_FIELDS.items()]
    event_id = F.col("eventoId")
    cause = (
        F.when(~F.coalesce(F.col("type").isin(EVENT_TYPES), F.lit(False)), F.lit("TIPO_DESCONOCIDO"))
        .when(~F.col("_obj"), F.lit("JSON_INVALIDO"))
        .when(event_id.isNull() | (event_id == ""), F.lit("SIN_ID"))
    )
    return staged.select(*messages.columns, is_object.alias("_obj"), *fields).withColumn("cause", cause)


def _only(classified: DataFrame, condition: F.Column) -> DataFrame:
    """The rows that meet a condition on the payload. As a filter it would be moved to the scan and parse every payload again."""
    return classified.withColumn("_met", F.explode(F.when(condition, F.array(F.lit(True))))).drop("_met")


def decoded_columns(classified: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    t = F.col("type")
    cols = [
        "seq", "type",
        F.col("eventoId").alias("event_id"),
        F.col("transferenciaId").alias("transfer_id"),
        F.when(F.col("ocurridoEn").rlike(ISO_INSTANT), F.col("ocurridoEn").try_cast("timestamp")).alias("occurred_at"),
    ]
    for name, (wire, types) in _FIELDS.items():
        cols.append(F.when(t.isin(types), F.col(wire)).alias(name))
    return _only(classified, F.col("cause").isNull()).select(*cols, *keep)


def decode_events(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed events from bus messages of the four known types with a readable, non-empty eventoId.

    `keep` names message columns to carry along (e.g. topic, payload, received_at).
    """
    return decoded_columns(classify(messages), keep)


def dead_letters(messages: DataFrame) -> DataFrame:
    """Messages decode_events does not accept, with topic, type, payload and cause."""
    return _only(classify(messages), F.col("cause").isNotNull()).select("seq", "topic", "type", "payload", "cause")


def _iso(ts: F.Column) -> F.Column:
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def stable_id(cause: F.Column, kind: str) -> F.Column:
    """An id derived from its cause, such as a transfer and the type of its event, shaped like a UUID."""
    h = F.sha2(F.concat_ws("|", F.lit(kind), cause), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def encode_events(records: DataFrame) -> DataFrame:
    """Outbound messages for stored transfers: Requested for each, Closed for each finished one."""
    req_id = stable_id(F.col("transfer_id"), REQUESTED)
    requested = records.select(
        "transfer_id", F.lit(REQUESTED).alias("type"), F.lit(TOPICS[REQUESTED]).alias("topic"),
        req_id.alias("event_id"),
        F.to_json(F.struct(
            req_id.alias("eventoId"), F.col("transfer_id").alias("transferenciaId"),
            F.col("origin").alias("cuentaOrigen"), F.col("destination").alias("cuentaDestino"),
            F.col("amount").alias("monto"), _iso(F.col("created_at")).alias("ocurridoEn"),
        ), {"ignoreNullFields": "false"}).alias("payload"),
    )
    done = records.where(F.col("state").isin("COMPLETADA", "RECHAZADA"))
    close_id = stable_id(F.col("transfer_id"), CLOSED)
    closed = done.select(
        "transfer_id", F.lit(CLOSED).alias("type"), F.lit(TOPICS[CLOSED]).alias("topic"),
        close_id.alias("event_id"),
        F.to_json(F.struct(
            close_id.alias("eventoId"), F.col("transfer_id").alias("transferenciaId"),
            F.col("state").alias("estadoFinal"),
            F.when(F.col("state") == "RECHAZADA", F.col("reason")).alias("motivo"),
            F.when(F.col("state") == "RECHAZADA", F.col("amount")).otherwise(F.lit(0).cast(MONEY)).alias("cupoLiberado"),
            _iso(F.col("updated_at")).alias("ocurridoEn"),
        ), {"ignoreNullFields": "false"}).alias("payload"),
    )
    return requested.unionByName(closed)


# ------------------------------------------------------------- closing and caps


def first_results(events: DataFrame) -> DataFrame:
    """Per transfer, the settlement result (Applied or Rejected) with the lowest seq."""
    results = events.where(F.col("type").isin(APPLIED, REJECTED))
    return results.groupBy("transfer_id").agg(
        F.min_by(F.struct("type", "reason", "event_id", "received_at"), F.col("seq")).alias("_first")
    )


def close_transfers(records: DataFrame, events: DataFrame) -> DataFrame:
    """Pending transfers take the state of their first result; others keep theirs.

    Returns every record's columns with state and reason updated, plus closing_event_id,
    closed_at (arrival of the deciding result) and changed.
    """
    first = first_results(events)
    j = records.join(first, "transfer_id", "left")
    decides = (F.col("state") == "PENDIENTE") & F.col("_first").isNotNull()
    applied = F.col("_first.type") == APPLIED
    return j.select(
        *[c for c in records.columns if c not in ("state", "reason")],
        F.when(decides, F.when(applied, F.lit("COMPLETADA")).otherwise(F.lit("RECHAZADA"))).otherwise(F.col("state")).alias("state"),
        F.when(decides, F.when(applied, F.lit(None).cast("string")).otherwise(F.col("_first.reason"))).otherwise(F.col("reason")).alias("reason"),
        F.when(decides, F.col("_first.event_id")).alias("closing_event_id"),
        F.when(decides, F.col("_first.received_at")).alias("closed_at"),
        decides.alias("changed"),
    )


def release_caps(closed: DataFrame) -> DataFrame:
    """Per (origin, request day) with a changed transfer: amount freed by rejections and count."""
    changed = closed.where("changed")
    return changed.groupBy("origin", F.col("requested_on").alias("day")).agg(
        F.coalesce(F.sum(F.when(F.col("state") == "RECHAZADA", F.col("amount")).otherwise(F.lit(0))), F.lit(0))
        .cast(MONEY).alias("released"),
        F.count(F.lit(1)).alias("closed_count"),
    )


def cap_usage(closed: DataFrame, cap: str = DAILY_CAP) -> DataFrame:
    """Per (origin, request day): cap, reserved by transfers not rejected, and what is left."""
    per = closed.groupBy("origin", F.col("requested_on").alias("day")).agg(
        F.coalesce(F.sum(F.when(F.col("state") != "RECHAZADA", F.col("amount")).otherwise(F.lit(0))), F.lit(0))
        .cast(MONEY).alias("reserved")
    )
    c = F.lit(cap).cast(MONEY)
    return per.select("origin", "day", c.alias("cap"), "reserved", (c - F.col("reserved")).cast(MONEY).alias("available"))


def transfer_status(closed: DataFrame) -> DataFrame:
    return closed.select(
        "transfer_id", "state", "origin", "destination", "amount", "reason", "requested_on", "created_at",
        F.when(F.col("changed"), F.greatest(F.col("updated_at"), F.col("closed_at"))).otherwise(F.col("updated_at")).alias("updated_at"),
    )


def result_deliveries(results: DataFrame) -> DataFrame:
    """Per processor and result event: the type and seq of its first delivery, and the number of deliveries."""
    return results.groupBy("processed_by", "event_id").agg(
        F.min_by("type", "seq").alias("type"), F.min("seq").alias("seq"), F.count(F.lit(1)).alias("n"))


def delivery_stats(deliveries: DataFrame) -> DataFrame:
    """Settlement statistics from `result_deliveries`, also from those of several parts of the bus together."""
    per_event = deliveries.groupBy("processed_by", "event_id").agg(F.min_by("type", "seq").alias("type"), F.sum("n").alias("n"))
    out = per_event.groupBy("processed_by").agg(
        F.count_if(F.col("type") == APPLIED).alias("applied"),
        F.count_if(F.col("type") == REJECTED).alias("rejected"),
        F.sum(F.col("n") - 1).cast("bigint").alias("duplicates"),
    )
    return out.withColumn("total", F.col("applied") + F.col("rejected") + F.col("duplicates"))


def settlement_stats(events: DataFrame) -> DataFrame:
    """Per processor: distinct applied and rejected result events, and redeliveries beyond the first."""
    return delivery_stats(result_deliveries(events.where(F.col("type").isin(APPLIED, REJECTED))))


def pending_outbox(outbox: DataFrame, n: int = 100) -> DataFrame:
    """The n oldest unpublished outbox rows by (created_at, event_id), numbered 1..n."""
    rows = top_n(outbox.where(F.col("published_at").isNull()), n, [F.col("created_at"), F.col("event_id")], "position")
    return rows.select(F.col("position").cast("int").alias("position"), "event_id", "topic", "type", "transfer_id", "created_at", "attempts")


def transfer_backlog(outbox: DataFrame, records: DataFrame) -> DataFrame:
    o = outbox.agg(
        F.count_if(F.col("published_at").isNotNull()).alias("published"),
        F.count_if(F.col("published_at").isNull()).alias("unpublished"),
    )
    r = records.agg(
        F.count_if(F.col("state") == "PENDIENTE").alias("pending"),
        F.count_if(F.col("state") == "COMPLETADA").alias("completed"),
        F.count_if(F.col("state") == "RECHAZADA").alias("rejected"),
    )
    return o.crossJoin(r)


def delivery_audit(outbox: DataFrame, events: DataFrame) -> DataFrame:
    """Every outbox event with its deliveries on the bus and what they say about its mark.

    ENTREGADO: marked as published and delivered; PERDIDO: marked, never delivered; SIN_MARCAR: delivered, never marked;
    PENDIENTE: neither.
    """
    delivered = events.groupBy("event_id").agg(F.count("*").alias("deliveries"), F.min("received_at").alias("first_received_at"))
    marked, arrived = F.col("published_at").isNotNull(), F.col("deliveries").isNotNull()
    status = F.when(marked & arrived, "ENTREGADO").when(marked, "PERDIDO").when(arrived, "SIN_MARCAR").otherwise("PENDIENTE")
    return outbox.join(delivered, "event_id", "left").select(
        "event_id", "topic", "type", "transfer_id", F.coalesce("deliveries", F.lit(0)).alias("deliveries"), "first_received_at", status.alias("status"))
