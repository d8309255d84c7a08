"""Strict and lenient feed loads, rules, anomaly flags, metrics and the gate on hand-made lines."""

from __future__ import annotations

import csv
import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from pesoflow.operators import analytics as A
from pesoflow.operators import cleansing as C

from comparing import feed_lines

TXN_HEADER = "id,fecha,monto,tipo"
ACC_HEADER = "cuenta_id,nombre,saldo,edad,tipo"
MOV_HEADER = "cuenta_id,fecha,transaccion,monto,descripcion"


def by_line(df):
    return {r["line_no"]: r for r in df.collect()}


def test_dates_in_four_forms_and_impossible_ones(spark):
    lines = feed_lines(spark, {"a.csv": [
        TXN_HEADER, "1,03-04-2024,10,debito", "2,2024-13-01,10,debito", "3,2024/1/5,10,debito",
        "4,31/02/2024,10,debito", "5,2024/02/29,10,debito", "6,29/02/2024,10,debito", "7,2024-04/03,10,debito",
    ]})
    out = by_line(C.parse_transactions(lines))
    assert out[2]["date"] == dt.date(2024, 4, 3)
    assert [out[i]["reason"] for i in (3, 4, 5, 8)] == ["FECHA"] * 4
    assert out[6]["date"] == dt.date(2024, 2, 29) and out[7]["date"] == dt.date(2024, 2, 29)


def test_quoted_cells_cell_count_and_first_failure(spark):
    lines = feed_lines(spark, {"a.csv": [
        "﻿" + TXN_HEADER, '10,"2024-01-05","1,250",credito', '11,2024-01-05,"1250", credito ',
        "", "#comment", "x,bad,bad,debito", "12,bad,,debito", "13,2024-01-05,,debito", "14,2024-01-05,5,debito,extra",
        TXN_HEADER,
    ]})
    out = by_line(C.parse_transactions(lines))
    assert 1 not in out and 5 not in out
    assert out[2]["reason"] == "MONTO"
    assert out[3]["read_ok"] and out[3]["amount"] == Decimal("1250.00") and out[3]["type"] == "credito"
    assert out[4]["reason"] == "CELDAS"
    assert out[6]["reason"] == "ID" and out[7]["reason"] == "FECHA" and out[8]["reason"] == "MONTO"
    assert out[9]["reason"] == "CELDAS" and out[10]["reason"] == "ID"
    assert out[6]["id"] is None and out[6]["date"] is None


def test_lines_with_very_many_quotes_and_commas(spark):
    doubled, commas = '""' * 5000, "," * 20000
    lines = feed_lines(spark, {"m.csv": [
        "cuenta_id,fecha,transaccion,monto,descripcion", f'1,2024-01-05,compra,5,"{doubled}"', f'2,2024-01-05,compra,5,"{commas}"',
        '3,2024-01-05,compra,5,tubo 5" largo', f"4,2024-01-05,compra,5{commas}", ' 5 ,"2024-01-05" , compra,"5","a ""b"", c" ',
        "6,2024-01-05,compra,0.00000000001,",
    ]})
    out = by_line(C.parse_movements(lines))
    assert out[2]["description"] == '"' * 5000 and out[3]["description"] == commas
    assert out[4]["description"] == 'tubo 5" largo' and out[5]["reason"] == "CELDAS"
    assert out[6]["read_ok"] and out[6]["description"] == 'a "b", c'
    assert out[7]["read_ok"] and out[7]["description"] is None


def test_an_amount_below_any_cent_is_still_positive(spark):
    lines = feed_lines(spark, {"a.csv": [TXN_HEADER, "1,2024-01-01,0.00000000001,debito"]})
    assert by_line(C.validate_transactions(C.parse_transactions(lines)))[2]["outcome"] == "kept"


def test_strict_split_agrees_with_a_plain_csv_reader(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/movement_lines.parquet")
    parsed = C.parse_movements(lines).where("read_ok").select("line", "description").collect()
    for row in parsed[:2000]:
        cells = next(csv.reader([row["line"]]))
        if len(cells) == 5 and not row["line"].count('" ') and not row["line"].count(' "'):
            expected = cells[4].strip(" \t") or None
            assert row["description"] == expected


def test_transaction_rules(spark):
    lines = feed_lines(spark, {"a.csv": [
        TXN_HEADER, "1,2024-01-01,10, DEBITO ", "2,2024-01-01,0,debito", "3,2024-01-01,0,invalido",
        "4,2024-01-01,0.004,credito", "5,2024-01-01,-3,credito",
    ]})
    v = by_line(C.validate_transactions(C.parse_transactions(lines)))
    assert (v[2]["outcome"], v[2]["type"]) == ("kept", "debito")
    assert (v[3]["outcome"], v[3]["reason"]) == ("filtered", "MONTO_NO_POSITIVO")
    assert (v[4]["outcome"], v[4]["reason"]) == ("rejected", "TIPO")
    assert v[5]["outcome"] == "kept" and v[5]["amount"] == Decimal("0.00")
    assert v[6]["outcome"] == "filtered"


def test_anomaly_flags(spark):
    lines = feed_lines(spark, {"a.csv": [
        TXN_HEADER, "1,2024-01-01,2500,debito", "2,2024-01-01,2500.01,debito", "3,2024-01-02,800,credito",
        "4,2024-01-02,800.00,credito", "3,2024-01-02,800,credito", "5,2024-01-02,2600,credito", "6,02/01/2024,2600.0,credito",
    ]})
    kept = C.validate_transactions(C.parse_transactions(lines)).where(F.col("outcome") == "kept")
    f = by_line(A.flag_anomalies(kept))
    assert not f[2]["anomaly"]
    assert f[3]["anomaly_reason"] == "MONTO_ALTO"
    assert f[4]["anomaly_reason"] is None and f[5]["anomaly_reason"] == "DUPLICADO"
    assert f[6]["anomaly_reason"] is None, "the same id repeating its own values is not a duplicate"
    assert f[8]["anomaly_reason"] == "DUPLICADO_Y_MONTO_ALTO" and f[8]["owner_id"] == 5


def test_accounts_strict_and_lenient_ages(spark):
    lines = feed_lines(spark, {"q.csv": [ACC_HEADER, "1,Ana,100,150,ahorro", "2,Luis,100,,ahorro", "3,Eva,-1,30,ahorro",
                                         "4,Rut,5,30,hipoteca", '5,"Soto, Ana",7,40,Prestamo']})
    strict = by_line(C.validate_accounts(C.parse_accounts(lines)))
    assert strict[2]["outcome"] == "kept" and strict[2]["age"] == 150
    assert 3 not in strict
    assert strict[4]["reason"] == "SALDO_NEGATIVO" and strict[5]["reason"] == "TIPO"
    assert strict[6]["name"] == "Soto, Ana" and strict[6]["outcome"] == "kept"
    parsed = by_line(C.parse_accounts(lines))
    assert parsed[3]["reason"] == "EDAD"
    lenient = {r["account_id"]: r for r in C.lenient_account_rows(lines).where("usable").collect()}
    assert lenient[1]["age"] is None and lenient[2]["age"] is None
    assert lenient[4]["account_type"] == "desconocido" and lenient[3]["balance"] == Decimal("-1.00")


def test_interest_and_notes(spark):
    lines = feed_lines(spark, {"q.csv": [ACC_HEADER, "1,Ana,1.00,30,ahorro", "2,Luis,12000,85,prestamo",
                                         "3,Ana,1.00,30,ahorro", "1,Ana,1.00,30,ahorro", "4,Zoe,0.001,20,ahorro"]})
    kept = C.validate_accounts(C.parse_accounts(lines)).where(F.col("outcome") == "kept")
    rows = by_line(A.account_review_notes(A.flag_duplicate_accounts(A.accrue_interest(kept))))
    assert rows[2]["interest"] == Decimal("0.01") and rows[2]["final_balance"] == Decimal("1.01")
    assert rows[3]["interest"] == Decimal("180.00") and rows[3]["note"] == "EDAD_80"
    assert rows[4]["duplicate_of"] == 1 and rows[4]["note"] == "DUPLICADO"
    assert rows[5]["duplicate_of"] is None
    assert rows[6]["note"] == "SALDO_CERO"


def test_movement_rules_and_statements(spark):
    lines = feed_lines(spark, {"m.csv": [MOV_HEADER, "7,2024-03-01,deposito,100,x", "7,2024-03-02,retiro,-30,y",
                                         "7,2024-03-03,compra,0,", "7,2024-03-04,depósito,5,z", "7,2024-03-05,retiro,40,w",
                                         "7,2024-03-06,deposito,-2,v"]})
    v = by_line(C.validate_movements(C.parse_movements(lines)))
    assert v[4]["note"] == "CERO" and v[4]["zero_amount"]
    assert v[5]["reason"] == "TIPO" and not v[5]["zero_amount"]
    assert v[6]["note"] == "CARGO_POSITIVO" and v[7]["note"] == "DEPOSITO_NEGATIVO"
    kept = C.validate_movements(C.parse_movements(lines)).where(F.col("outcome") == "kept")
    s = A.annual_statements(kept).collect()[0]
    assert s["net_sum"] == Decimal("108.00") and s["movement_count"] == 5 and s["zero_count"] == 1
    assert A.statement_totals(A.annual_statements(kept.limit(0))).collect()[0]["net_total"] == Decimal("0.00")


def test_statement_report_layout(spark):
    from decimal import Decimal as D

    statements = spark.createDataFrame(
        [(1000075, 2024, D("100.00"), D("-30.00"), D("0.00"), D("70.00"), 2, 0),
         (12, 2023, D("123456789012.50"), D("0.00"), D("-5.25"), D("123456789007.25"), 3, 1)],
        "account_id bigint, year int, deposit_total decimal(19,2), withdrawal_total decimal(19,2), "
        "purchase_total decimal(19,2), net_sum decimal(19,2), movement_count bigint, zero_count bigint",
    )
    lines = [r["text"] for r in A.statement_report(statements).orderBy("line_no").collect()]
    assert lines[0] == "INFORME DE ESTADOS DE CUENTA ANUALES"
    assert lines[1] == "=" * 110 and lines[3] == "-" * 110 and lines[-2] == "-" * 110
    assert lines[2].startswith("CUENTA     ANIO   ") and lines[2].endswith("    MOVS    EN CERO")
    assert lines[4] == "12         2023   123456789012.50           0.00          -5.25 123456789007.25        3          1"
    assert lines[5].startswith("1000075    2024           100.00         -30.00")
    assert lines[-1] == "TOTAL GENERAL -> saldo neto 123456789077.25 sobre 5 movimientos"


def test_encoded_events_carry_stable_ids(spark):
    import json

    from pesoflow.operators import events as E

    records = spark.createDataFrame(
        [("t1", 1, 2, Decimal("100.00"), "RECHAZADA", "SALDO_INSUFICIENTE", dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 1, 1, 11)),
         ("t2", 1, 3, Decimal("5.00"), "PENDIENTE", None, dt.datetime(2024, 1, 2, 10), dt.datetime(2024, 1, 2, 10))],
        "transfer_id string, origin bigint, destination bigint, amount decimal(19,2), state string, reason string, "
        "created_at timestamp, updated_at timestamp",
    )
    first = {(r["transfer_id"], r["type"]): r for r in E.encode_events(records).collect()}
    again = {(r["transfer_id"], r["type"]): r["event_id"] for r in E.encode_events(records).collect()}
    assert set(first) == {("t1", E.REQUESTED), ("t1", E.CLOSED), ("t2", E.REQUESTED)}
    assert {k: v["event_id"] for k, v in first.items()} == again
    closed = json.loads(first[("t1", E.CLOSED)]["payload"])
    assert closed["eventoId"] == first[("t1", E.CLOSED)]["event_id"]
    assert closed["estadoFinal"] == "RECHAZADA" and closed["cupoLiberado"] == 100.0
    assert closed["ocurridoEn"] == "2024-01-01T11:00:00.000000Z"
    requested = json.loads(first[("t2", E.REQUESTED)]["payload"])
    assert requested["cuentaDestino"] == 3 and requested["monto"] == 5.0
