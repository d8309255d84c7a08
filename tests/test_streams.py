"""Streams over several micro-batches: events delivered again within a batch and in later ones, and restarts."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pesoflow.operators import audit as AU
from pesoflow.operators import events as E
from pesoflow.streaming import jobs as SJ

MESSAGE = "seq bigint, topic string, type string, payload string, received_at timestamp"
NOON = dt.datetime(2024, 5, 1, 12)


def message(seq, kind, **payload):
    return (seq, E.TOPICS[kind], kind, json.dumps(payload), NOON + dt.timedelta(minutes=seq))


def deliver(spark, folder, messages):
    spark.createDataFrame(messages, MESSAGE).repartition(4).write.mode("append").parquet(folder)


def test_a_batch_leaves_one_file_for_each_day_of_the_log(spark, tmp_path):
    folder, root = str(tmp_path / "bus"), str(tmp_path / "log")
    rows = [message(i, E.APPLIED, eventoId=f"e{i % 300}", transferenciaId="t", ocurridoEn=f"2024-01-0{i % 3 + 1}T10:00:00Z") for i in range(1, 601)]
    deliver(spark, folder, rows)
    log = SJ.run_audit_stream(spark.readStream.schema(MESSAGE).parquet(folder), root)
    assert sorted(r.seq for r in log.select("seq").collect()) == list(range(1, 301))
    assert len(list((tmp_path / "log" / "audit_log").rglob("*.parquet"))) == 3


def test_a_late_event_takes_its_place_in_the_state(spark, tmp_path):
    folder, root = str(tmp_path / "bus"), str(tmp_path / "state")
    deliver(spark, folder, [message(1, E.CLOSED, eventoId="c", transferenciaId="t", estadoFinal="COMPLETADA", ocurridoEn="2024-01-01T10:00:02Z")])
    SJ.run_audit_stream(spark.readStream.schema(MESSAGE).parquet(folder), root)
    deliver(spark, folder, [message(2, E.REQUESTED, eventoId="r", transferenciaId="t", monto=5, ocurridoEn="2024-01-01T10:00:00Z")])
    state = AU.reconstruct_state(SJ.run_audit_stream(spark.readStream.schema(MESSAGE).parquet(folder), root)).collect()
    assert [(r.state, r.amount, r.steps) for r in state] == [("COMPLETADA", 5, [E.REQUESTED, E.CLOSED])]


def test_settlement_moves_money_once_across_restarts(spark, tmp_path):
    folder, root = str(tmp_path / "bus"), str(tmp_path / "settled")
    accounts = spark.createDataFrame([(1, Decimal(100)), (2, Decimal(0))], "account_id bigint, balance decimal(19,2)")
    request = lambda seq, event, amount: message(seq, E.REQUESTED, eventoId=event, transferenciaId=event, cuentaOrigen=1, cuentaDestino=2, monto=amount)
    deliver(spark, folder, [request(2, "a", 70), request(1, "a", 60), request(3, "b", 30)])
    SJ.run_settlement_stream(spark.readStream.schema(MESSAGE).parquet(folder), accounts, root)
    deliver(spark, folder, [request(4, "a", 60), request(5, "c", 20), request(6, "d", 10), request(7, "d", 10)])
    out = SJ.run_settlement_stream(spark.readStream.schema(MESSAGE).parquet(folder), accounts, root)
    assert sorted((r.event_id, r.applied, r.origin_balance) for r in out.collect()) == [
        ("a", True, 40), ("b", True, 10), ("c", False, None), ("d", True, 0)]


def test_statistics_count_results_without_a_processor(spark, tmp_path):
    folder, root = str(tmp_path / "bus"), str(tmp_path / "stats")
    deliver(spark, folder, [message(1, E.APPLIED, eventoId="a"), message(2, E.APPLIED, eventoId="a"), message(3, E.REJECTED, eventoId="b", procesadoPor="p")])
    SJ.run_stats_stream(spark.readStream.schema(MESSAGE).parquet(folder), root)
    deliver(spark, folder, [message(4, E.APPLIED, eventoId="a"), message(5, E.APPLIED, eventoId="c", procesadoPor="p")])
    out = SJ.run_stats_stream(spark.readStream.schema(MESSAGE).parquet(folder), root)
    assert {r.processed_by: tuple(r)[1:] for r in out.collect()} == {None: (1, 0, 2, 3), "p": (1, 1, 0, 2)}


def test_decoding_parses_each_payload_once(spark, capsys):
    messages = spark.createDataFrame([message(1, E.APPLIED, eventoId="a")], MESSAGE)
    for rows in (E.decode_events(messages), E.dead_letters(messages)):
        rows.explain()
        assert capsys.readouterr().out.count("parseJson") == 1


def test_only_the_payload_fields_in_use_are_read(spark, capsys):
    messages = spark.createDataFrame([message(1, E.APPLIED, eventoId="a")], MESSAGE)
    E.decode_events(messages).select("event_id", "processed_by").explain()
    plan = capsys.readouterr().out
    assert "$.procesadoPor" in plan and "$.monto" not in plan


def test_requests_read_again_later_are_decided_once_without_keyed_state(spark, tmp_path):
    folder, root = str(tmp_path / "requests"), str(tmp_path / "saga")
    columns = "seq bigint, ts timestamp, origin bigint, destination bigint, amount decimal(19,2), idempotency_key string"
    accounts = spark.createDataFrame([(1, Decimal(100)), (2, Decimal(0))], "account_id bigint, balance decimal(19,2)")
    request = lambda seq, amount: (seq, NOON + dt.timedelta(minutes=seq), 1, 2, Decimal(amount), None)
    for rows in ([request(1, 60), request(1, 60)], [request(1, 60), request(2, 40), request(3, 10)]):
        spark.createDataFrame(rows, columns).write.mode("append").parquet(folder)
        out = SJ.run_saga_stream(spark.readStream.schema(columns).parquet(folder), accounts, root)
    assert sorted((r.seq, r.final_state) for r in out.collect()) == [(1, "COMPLETADA"), (2, "COMPLETADA"), (3, "RECHAZADA")]
    assert not (tmp_path / "saga" / "checkpoints" / "batches" / "state").exists()
