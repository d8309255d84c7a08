"""Tables that the event queries keep: closed transfers, the audit log, outbound messages."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from pesoflow.operators import audit as AU
from pesoflow.operators import events as E
from pesoflow.plans import events as EV
from pesoflow.session import new_run_dir
from pesoflow.sources.tables import TableStore

MESSAGE = "seq bigint, topic string, type string, payload string, received_at timestamp"
RECORD = ("transfer_id string, origin bigint, destination bigint, amount decimal(19,2), state string, reason string, "
          "requested_on date, created_at timestamp, updated_at timestamp")
NOON = dt.datetime(2024, 5, 1, 12)


def message(seq, kind, **payload):
    return (seq, E.TOPICS[kind], kind, json.dumps(payload), NOON + dt.timedelta(minutes=seq))


def decoded(spark, rows):
    return E.decode_events(spark.createDataFrame(rows, MESSAGE), keep=("topic", "payload", "received_at"))


def test_closing_updates_transfers_and_queues_each_event_once(spark):
    store = TableStore(spark, new_run_dir(spark, "test-closing"))
    records = spark.createDataFrame(
        [(t, 1, 2, Decimal("10.00"), state, None, NOON.date(), NOON, NOON)
         for t, state in (("a", "PENDIENTE"), ("b", "PENDIENTE"), ("c", "COMPLETADA"))], RECORD)
    first = decoded(spark, [message(1, E.REJECTED, eventoId="r1", transferenciaId="a", motivo="SALDO_INSUFICIENTE"),
                            message(2, E.APPLIED, eventoId="r2", transferenciaId="a"),
                            message(3, E.APPLIED, eventoId="r3", transferenciaId="c")])
    assert {r.transfer_id for r in EV.run_close_transfers(store, records, first).where("changed").collect()} == {"a"}
    later = decoded(spark, [message(1, E.REJECTED, eventoId="r1", transferenciaId="a", motivo="SALDO_INSUFICIENTE"),
                            message(4, E.APPLIED, eventoId="r4", transferenciaId="b")])
    assert {r.transfer_id for r in EV.run_close_transfers(store, records, later).where("changed").collect()} == {"b"}

    stored = {r.transfer_id: r for r in store.read("transfers").collect()}
    assert {t: (r.state, r.reason) for t, r in stored.items()} == {
        "a": ("RECHAZADA", "SALDO_INSUFICIENTE"), "b": ("COMPLETADA", None), "c": ("COMPLETADA", None)}
    assert stored["a"].updated_at == NOON + dt.timedelta(minutes=1) and stored["c"].updated_at == NOON
    queued = [json.loads(r.payload) for r in spark.read.parquet(f"{store.root}/closed_events/appended").collect()]
    assert sorted((q["transferenciaId"], q["cupoLiberado"], q["ocurridoEn"]) for q in queued) == [
        ("a", 10.0, "2024-05-01T12:01:00.000000Z"), ("b", 0.0, "2024-05-01T12:04:00.000000Z")]


def test_the_audit_log_grows_by_new_events_only(spark):
    from pesoflow.operators import audit as AU

    store = TableStore(spark, new_run_dir(spark, "test-audit"))
    rows = [message(1, E.APPLIED, eventoId="x", transferenciaId="a", ocurridoEn="2024-04-30T10:00:00Z"),
            message(2, E.APPLIED, eventoId="y", transferenciaId="b", ocurridoEn="10:15"),
            message(3, E.APPLIED, eventoId="z", transferenciaId="b", ocurridoEn="2024-01-01")]
    assert EV.append_audit_log(store, AU.audit_log(decoded(spark, rows[:2]))).count() == 2
    log = EV.append_audit_log(store, AU.audit_log(decoded(spark, [(9, *rows[0][1:]), *rows[1:]])))
    # Only full instants are taken from the payload; otherwise the arrival counts.
    assert {r.event_id: (r.seq, r.occurred_at) for r in log.collect()} == {
        "x": (1, dt.datetime(2024, 4, 30, 10)), "y": (2, rows[1][4]), "z": (3, rows[2][4])}
    dates = {r.event_date for r in spark.read.parquet(f"{store.root}/audit_log/appended").collect()}
    assert dates == {dt.date(2024, 4, 30), dt.date(2024, 5, 1)}


def test_messages_sent_before_a_crash_are_marked_by_the_next_run(spark):
    store = TableStore(spark, new_run_dir(spark, "test-outbox"))
    outbox = spark.createDataFrame(
        [("e1", "t", "k", "a", "{}", NOON, None, 0), ("e2", "t", "k", "b", "{}", NOON, None, 0)],
        "event_id string, topic string, type string, transfer_id string, payload string, created_at timestamp, "
        "published_at timestamp, attempts int")
    store.publish("outbound", outbox.where("event_id = 'e1'").select("event_id", "topic", "type", "transfer_id", "payload"))
    assert [r.event_id for r in EV.run_outbox_publish(store, outbox).collect()] == ["e2"]
    assert store.read("outbox").where("published_at is null").count() == 0
    assert store.read("outbound").count() == 2


def test_a_repeated_json_key_counts_once(spark):
    at = dt.datetime(2024, 1, 1, 12, 0)
    messages = spark.createDataFrame(
        [(1, E.TOPICS[E.REQUESTED], E.REQUESTED, '{"eventoId":"a","transferenciaId":"t","monto":1,"monto":2.5}', at),
         (2, E.TOPICS[E.REQUESTED], E.REQUESTED, '{"eventoId":"b",', at)],
        "seq bigint, topic string, type string, payload string, received_at timestamp")
    assert [(r["event_id"], float(r["amount"])) for r in E.decode_events(messages).collect()] == [("a", 2.5)]
    assert [r["seq"] for r in E.dead_letters(messages).collect()] == [2]


def test_deliveries_and_durations(spark):
    at = lambda seconds: dt.datetime(2024, 1, 1, 12, 0, seconds)
    outbox = spark.createDataFrame([("a", at(0)), ("b", at(0)), ("c", None), ("d", None)], "event_id string, published_at timestamp").selectExpr(
        "event_id", "'top' as topic", "'kind' as type", "'t' as transfer_id", "published_at")
    events = spark.createDataFrame([("a", at(5)), ("a", at(3)), ("c", at(1)), ("z", at(1))], "event_id string, received_at timestamp")
    got = {r["event_id"]: (r["deliveries"], r["first_received_at"], r["status"]) for r in E.delivery_audit(outbox, events).collect()}
    assert got == {"a": (2, at(3), "ENTREGADO"), "b": (0, None, "PERDIDO"), "c": (1, at(1), "SIN_MARCAR"), "d": (0, None, "PENDIENTE")}
    log = spark.createDataFrame([("t", 1, at(2)), ("t", 2, at(4)), ("t", 2, at(9)), ("t", 3, at(1)), ("u", 2, at(5)), (None, 1, at(1))],
                                "transfer_id string, step int, occurred_at timestamp")
    assert sorted(tuple(r) for r in AU.saga_durations(log).collect()) == [
        ("t", at(2), at(4), at(1), 2.0, -1.0), ("u", None, at(5), None, None, None)]


def test_ids_take_little_more_room_than_their_bytes(spark, tmp_path):
    ids = spark.range(20000).select(F.sha2(F.col("id").cast("string"), 256).alias("id"))
    TableStore(spark, str(tmp_path)).publish("ids", ids.coalesce(1))
    assert sum(f.stat().st_size for f in tmp_path.rglob("*.parquet")) < 20000 * 45
