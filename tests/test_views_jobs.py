"""Views, the batch jobs (reruns, relaunch after failures, seeding) and a streaming restart."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pesoflow.operators import views as V
from pesoflow.plans import events as EV
from pesoflow.plans import jobs as J
from pesoflow.sources.tables import TableStore
from pesoflow.streaming import jobs as SJ

from comparing import feed_lines, rows_of

ACC = "account_id bigint, holder_name string, age int, account_type string, balance decimal(19,2)"
MOV = "file_name string, line_no int, account_id bigint, date date, type string, amount decimal(19,2), description string"


def test_profiles_detail_and_statement(spark):
    accounts = spark.createDataFrame([
        (1, "Ana", 29, "ahorro", Decimal("4650")), (2, "Bo", 30, "desconocido", Decimal("-1000")),
        (3, "Cy", 59, "ahorro", None), (4, "Di", 60, "ahorro", Decimal("1250.50")), (5, "Ed", None, "ahorro", Decimal("0")),
    ], ACC)
    movs = spark.createDataFrame([
        ("m", 2, 1, dt.date(2024, 1, 1), " Deposito", Decimal("100"), "a"),
        ("m", 3, 1, dt.date(2024, 2, 1), "retiro", Decimal("-30"), "b"),
        ("m", 4, 1, dt.date(2023, 2, 1), "compra", Decimal("-5"), "c"),
        ("m", 5, 9, dt.date(2024, 2, 1), "compra", Decimal("-5"), "c"),
    ], MOV)
    prof = {r["account_id"]: r for r in V.account_profiles(accounts, movs).collect()}
    assert prof[2]["movement_count"] == 0 and prof[2]["mean_amount"] == Decimal("0.00")
    assert prof[1]["deposit_total"] == Decimal("100.00") and prof[1]["mean_amount"] == Decimal("21.67")
    detail = {r["account_id"]: r for r in V.account_detail(accounts, movs).collect()}
    assert [detail[i]["segment"] for i in (1, 2, 3, 4, 5)] == ["joven", "adulto", "adulto", "senior", "sin informacion"]
    assert detail[1]["balance_text"] == "$4.650" and detail[2]["balance_text"] == "$-1.000"
    assert detail[3]["balance_text"] == "-" and detail[4]["balance_text"] == "$1.251"
    assert detail[2]["note"] == "TIPO_NO_CLASIFICADO" and detail[5]["note"] == "EDAD_AUSENTE"
    assert [m["date"] for m in detail[1]["recent"]] == [dt.date(2024, 2, 1), dt.date(2024, 1, 1), dt.date(2023, 2, 1)]
    stmt = {r["account_id"]: r for r in V.account_year_statement(accounts, movs).collect()}
    assert stmt[1]["net"] == Decimal("130.00") and stmt[1]["movement_count"] == 2
    assert stmt[2]["movements"] == [] and stmt[2]["net"] == Decimal("0.00")
    assert len(stmt) == 5


def test_transactions_page_clamps_and_counts(spark):
    txns = spark.createDataFrame([(i, dt.date(2024, 1, 1 + i % 28), Decimal(i), "debito") for i in range(1, 31)],
                                 "id bigint, date date, amount decimal(19,2), type string")
    page = V.transactions_page(txns, page=1, size=1000).collect()
    assert page == []
    first = V.transactions_page(txns, page=1, size=20).collect()
    assert [r["position"] for r in first] == list(range(21, 31))
    assert first[0]["total_pages"] == 2 and not first[0]["has_next"]


def _txn_lines(spark):
    return feed_lines(spark, {
        "movimientos_financieros_diarios_20240101.csv": ["id,fecha,monto,tipo", "1,2024-01-01,10,debito",
                                                         "2,2024-01-01,3000,credito", "3,2024-01-01,5,malo"],
        "movimientos_financieros_diarios_20240801.csv": ["id,fecha,monto,tipo", "1,2024-01-02,20,credito"],
    })


def test_daily_job_rerun_gives_the_same_tables(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="pesoflow-test-store-"))
    first = rows_of(J.run_daily_transactions(store, _txn_lines(spark)))
    second = rows_of(J.run_daily_transactions(store, _txn_lines(spark)))
    assert first == second
    stored = {r["id"]: r for r in store.read("transactions").collect()}
    assert stored[1]["date"] == dt.date(2024, 1, 2) and stored[1]["type"] == "credito"
    summary = {r["date"]: r for r in store.read("daily_summary").collect()}
    assert summary[dt.date(2024, 1, 1)]["credit_total"] == Decimal("3000.00")
    assert summary[dt.date(2024, 1, 1)]["anomaly_count"] == 1


def test_gate_failure_publishes_nothing(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="pesoflow-test-store-"))
    lines = feed_lines(spark, {"f.csv": ["id,fecha,monto,tipo"] + [f"{i},2024-01-01,5,malo" for i in range(9)] + ["9,2024-01-01,5,debito"]})
    with pytest.raises(J.Q.QualityGateFailed):
        J.run_daily_transactions(store, lines, tolerance=0.10)
    assert store.read("transactions") is None and not store.exists("reject_log_transactions")


def test_relaunch_after_partial_attempts_equals_a_clean_run(spark):
    lines = feed_lines(spark, {"q.csv": ["cuenta_id,nombre,saldo,edad,tipo", "1,Ana,100,30,ahorro", "2,Bo,200,85,prestamo",
                                         "1,Ana,150,30,ahorro", "3,Cy,-5,20,ahorro"]})
    clean = TableStore(spark, tempfile.mkdtemp(prefix="pesoflow-test-store-"))
    expected = rows_of(J.run_interest(clean, lines))
    store = TableStore(spark, tempfile.mkdtemp(prefix="pesoflow-test-store-"))
    publish, stops = store._next_path, iter(range(1, 20))

    def run_until(write):
        """An attempt that dies when it begins its `write`-th write."""
        left = iter(range(write - 1))

        def begin(name):
            if next(left, None) is None:
                raise InterruptedError(name)
            return publish(name)

        store._next_path = begin
        return J.run_interest(store, lines)

    got = None
    while got is None:
        try:
            got = rows_of(run_until(next(stops)))
        except InterruptedError:
            continue
    assert next(stops) > 4
    store._next_path = publish
    assert got == expected
    schema = J.Q.REJECT_LOG_SCHEMA
    assert rows_of(store.read_csv("reject_log_accounts", schema)) == rows_of(clean.read_csv("reject_log_accounts", schema))
    assert rows_of(store.read("load_metrics_accounts")) == rows_of(clean.read("load_metrics_accounts"))


def test_seed_load_runs_once(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="pesoflow-test-store-"))
    txn = _txn_lines(spark)
    acc = feed_lines(spark, {"q.csv": ["h", "1,Ana,100,30,ahorro", "x,Bo,1,1,ahorro", "", "1,Ana,5,300,otro"]})
    mov = feed_lines(spark, {"m.csv": ["h", "1,2024-01-01,deposito,5,a,b", "1,bad,deposito,5,a"]})
    counts = {r["feed"]: r for r in J.run_seed_load(store, txn, acc, mov).collect()}
    assert (counts["accounts"]["candidate_lines"], counts["accounts"]["loaded"], counts["accounts"]["dropped"]) == (3, 1, 1)
    assert (counts["movements"]["loaded"], counts["movements"]["dropped"]) == (1, 1)
    assert store.read("accounts").collect()[0]["age"] is None
    again = {r["feed"]: r["loaded"] for r in J.run_seed_load(store, txn, acc, mov).collect()}
    assert again == {"transactions": 0, "accounts": 0, "movements": 0}


def test_outbox_publish_is_idempotent(spark, sf001):
    store = TableStore(spark, tempfile.mkdtemp(prefix="pesoflow-test-store-"))
    outbox = spark.read.parquet(f"{sf001}/outbox_events.parquet")
    sent = EV.run_outbox_publish(store, outbox).count()
    assert sent == outbox.where(F.col("published_at").isNull()).count()
    assert EV.run_outbox_publish(store, outbox).count() == 0
    assert store.read("outbox").where(F.col("published_at").isNull()).count() == 0


def test_audit_stream_survives_a_restart(spark, sf001):
    """The bus split into files in seq order; the stream stops after the first files and resumes."""
    src = tempfile.mkdtemp(prefix="pesoflow-test-bus-")
    root = tempfile.mkdtemp(prefix="pesoflow-test-stream-")
    msgs = spark.read.parquet(f"{sf001}/bus_messages.parquet")
    bounds = msgs.selectExpr("percentile_approx(seq, array(0.33, 0.66))").collect()[0][0]
    parts = [msgs.where(F.col("seq") <= bounds[0]), msgs.where((F.col("seq") > bounds[0]) & (F.col("seq") <= bounds[1])),
             msgs.where(F.col("seq") > bounds[1])]
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(os.path.join(src, f"stage{i}"))
    feed = os.path.join(src, "feed")
    os.makedirs(feed)

    def move(i):
        stage = os.path.join(src, f"stage{i}")
        for f in sorted(os.listdir(stage)):
            if f.endswith(".parquet"):
                shutil.copy(os.path.join(stage, f), os.path.join(feed, f"part-{i}.parquet"))

    source = spark.readStream.schema(msgs.schema).option("maxFilesPerTrigger", 1).parquet(feed)
    move(0)
    SJ.run_audit_stream(source, root)
    SJ.run_stats_stream(source, root)
    move(1)
    move(2)
    log = SJ.run_audit_stream(source, root)
    assert rows_of(log) == rows_of(EV.logged_events(spark, sf001))
    assert rows_of(SJ.run_stats_stream(source, root)) == rows_of(EV.settlement_stats(spark, sf001))
    assert rows_of(spark.read.parquet(f"{root}/dead_letters")) == rows_of(EV.dead_letters(spark, sf001))
