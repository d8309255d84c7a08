"""Ledger folds: hand-made edge cases and random inputs checked against a serial replay."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from pesoflow.operators import audit as AU
from pesoflow.operators import events as E
from pesoflow.operators import ledger as L

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 1, 12, 0, tzinfo=UTC)
ACC = "account_id bigint, holder_name string, balance decimal(19,2)"
REQ = "seq bigint, ts timestamp, origin bigint, destination bigint, amount decimal(19,2), idempotency_key string"


def money(x):
    return None if x is None else Decimal(x).quantize(Decimal("0.01"))


def accounts_df(spark, balances: dict):
    return spark.createDataFrame([(a, f"h{a}", money(b)) for a, b in balances.items()], ACC)


# ---------------------------------------------------------------- withdrawals


def test_screen_withdrawals(spark):
    req = spark.createDataFrame([(1, 15000), (2, 210000), (3, 205000), (4, 200000), (5, None), (6, 0)],
                                "seq bigint, amount int").select("seq", F.col("amount").cast("decimal(19,2)").alias("amount"))
    out = {r["seq"]: r["outcome"] for r in L.screen_withdrawals(req).collect()}
    assert out == {1: "MONTO_NO_DISPENSABLE", 2: "SOBRE_TOPE", 3: "MONTO_NO_DISPENSABLE", 4: "OK",
                   5: "MONTO_INVALIDO", 6: "MONTO_INVALIDO"}


def test_refusals_consume_nothing(spark):
    acc = accounts_df(spark, {1: 100, 2: None})
    req = spark.createDataFrame(
        [(1, T0, 1, money(60)), (2, T0 + dt.timedelta(seconds=1), 1, money(50)), (3, T0 + dt.timedelta(seconds=2), 1, money(40)),
         (4, T0, 2, money(5)), (5, T0, 9, money(5)), (6, T0, 1, money(0))],
        "seq bigint, ts timestamp, account_id bigint, amount decimal(19,2)")
    out = {r["seq"]: (r["outcome"], r["balance_after"]) for r in L.apply_withdrawals(req, acc).collect()}
    assert out[1] == ("AUTORIZADO", money(40)) and out[2] == ("SALDO_INSUFICIENTE", money(40))
    assert out[3] == ("AUTORIZADO", money(0))
    assert out[4] == ("SIN_SALDO", None) and out[5] == ("CUENTA_INEXISTENTE", None) and out[6] == ("MONTO_INVALIDO", None)


def test_sessions_expire_at_a_fixed_time_and_close_after_a_withdrawal(spark):
    acc = accounts_df(spark, {1: 1_000_000})
    sessions = spark.createDataFrame([("s1", 1, "ATM-1", T0), ("s2", 1, "ATM-1", T0)],
                                     "session_id string, account_id bigint, terminal string, opened_at timestamp")
    rows = [
        (1, T0 + dt.timedelta(seconds=120), 1, money(10000), "s1", "ATM-1"),
        (2, T0 + dt.timedelta(seconds=121), 1, money(10000), "s2", "ATM-1"),
        (3, T0 + dt.timedelta(seconds=10), 1, money(10000), "s2", "ATM-2"),
        (4, T0 + dt.timedelta(seconds=5), 1, money(15000), "s2", "ATM-1"),
        (5, T0 + dt.timedelta(seconds=6), 1, money(10000), "s2", "ATM-1"),
        (6, T0 + dt.timedelta(seconds=7), 1, money(10000), "s2", "ATM-1"),
        (7, T0 + dt.timedelta(seconds=7), 1, money(10000), "nope", "ATM-1"),
    ]
    req = spark.createDataFrame(rows, "seq bigint, ts timestamp, account_id bigint, amount decimal(19,2), session_id string, terminal string")
    out = {r["seq"]: (r["session_outcome"], r["outcome"]) for r in L.atm_withdrawals(req, sessions, acc).collect()}
    assert out[1] == ("VALIDA", "AUTORIZADO")
    assert out[2] == ("SESION_EXPIRADA", "SESION_INVALIDA")
    assert out[3] == ("OTRO_TERMINAL", "SESION_INVALIDA")
    assert out[4] == ("VALIDA", "MONTO_NO_DISPENSABLE")
    assert out[5] == ("VALIDA", "AUTORIZADO")
    assert out[6] == ("SESION_CERRADA", "SESION_INVALIDA")
    assert out[7] == ("SESION_INEXISTENTE", "SESION_INVALIDA")


# ------------------------------------------------------------------ transfers


def requests_df(spark, rows):
    return spark.createDataFrame([(s, ts, o, d, money(a), k) for s, ts, o, d, a, k in rows], REQ)


def test_keys_caps_and_local_day(spark):
    rows = [
        (1, T0, 1, 2, 600000, "k"),
        (2, T0 + dt.timedelta(minutes=1), 1, 2, 300000, "k"),
        (3, T0 + dt.timedelta(minutes=2), 1, 2, 100000, "k"),
        (4, T0 + dt.timedelta(minutes=3), 1, 2, 250000, "K"),
        (5, dt.datetime(2024, 1, 2, 2, 0, tzinfo=UTC), 1, 2, 100000, None),
        (6, dt.datetime(2024, 1, 2, 12, 0, tzinfo=UTC), 1, 2, 100000, None),
        (7, T0 + dt.timedelta(minutes=4), 3, 3, 10, None),
        (8, T0 + dt.timedelta(minutes=5), 1, None, 10, "k"),
        (9, T0 + dt.timedelta(minutes=6), 3, 2, 10, "k"),
        (10, T0 + dt.timedelta(minutes=7), None, 2, 10, "k"),
        (11, T0 + dt.timedelta(minutes=8), 3, 2, 10, " "),
        (12, T0 + dt.timedelta(minutes=9), 3, 2, 10, " "),
    ]
    out = {r["seq"]: r for r in L.admit_transfers(requests_df(spark, rows + rows[:1])).collect()}
    assert len(out) == 12
    assert out[1]["admission"] == "CUPO_EXCEDIDO"
    assert out[2]["admission"] == "ACEPTADA" and out[2]["reserved_after"] == money(300000)
    assert out[3]["admission"] == "REPETIDA" and out[3]["original_seq"] == 2
    assert out[4]["admission"] == "CUPO_EXCEDIDO"
    assert out[5]["cap_day"] == dt.date(2024, 1, 1) and out[5]["reserved_after"] == money(400000)
    assert out[6]["cap_day"] == dt.date(2024, 1, 2) and out[6]["reserved_after"] == money(100000)
    assert out[7]["admission"] == "MISMA_CUENTA"
    assert out[8]["admission"] == "REPETIDA", "a replay is recognised before the static checks"
    assert out[9]["admission"] == "ACEPTADA", "the key of another origin is another key"
    assert out[10]["admission"] == "CUENTA_REQUERIDA" and out[12]["admission"] == "ACEPTADA"


def _first(spark, rows):
    return spark.createDataFrame(
        [(f"e{s}", s, f"t{s}", o, d, money(a)) for s, o, d, a in rows],
        "event_id string, seq bigint, transfer_id string, origin bigint, destination bigint, amount decimal(19,2)")


def test_credit_funds_a_later_debit(spark):
    acc = accounts_df(spark, {1: 100, 2: 0, 3: 0})
    out, _ = L.settle_first(_first(spark, [(1, 1, 2, 100), (2, 2, 3, 100)]), acc)
    assert all(r["applied"] for r in out.collect())
    out, _ = L.settle_first(_first(spark, [(1, 2, 3, 100), (2, 1, 2, 100)]), acc)
    got = {r["seq"]: (r["applied"], r["reason"]) for r in out.collect()}
    assert got == {1: (False, "SALDO_INSUFICIENTE"), 2: (True, None)}


def serial_settle(balances: dict, events: list):
    bal = dict(balances)
    out = {}
    for seq, o, d, a in sorted(events):
        if a is None or a <= 0:
            out[seq] = (False, "MONTO_INVALIDO")
        elif o is None or o == d:
            out[seq] = (False, "MISMA_CUENTA")
        elif o not in bal:
            out[seq] = (False, "ORIGEN_INEXISTENTE")
        elif d is None or d not in bal:
            out[seq] = (False, "DESTINO_INEXISTENTE")
        elif bal[o] is None or bal[d] is None:
            out[seq] = (False, "SIN_SALDO")
        elif bal[o] < a:
            out[seq] = (False, "SALDO_INSUFICIENTE")
        else:
            bal[o] -= a
            bal[d] += a
            out[seq] = (True, None, bal[o], bal[d])
    return out, bal


def test_settlement_equals_serial_replay_on_random_ledgers(spark):
    rng = random.Random(7)
    for blocks in (None, 1, 7):
        balances = {a: rng.choice([None, 0, 50, 100, 300]) for a in range(1, 9)}
        events = []
        for seq in rng.sample(range(1, 10_000), 150):
            o = rng.choice([None, 1, 2, 3, 4, 5, 6, 7, 8, 99])
            d = rng.choice([None, 1, 2, 3, 4, 5, 6, 7, 8, 99])
            a = rng.choice([None, -5, 0, 10, 20, 40, 80, 150])
            events.append((seq, o, d, a))
        expected, final = serial_settle(balances, events)
        out, moves = L.settle_first(_first(spark, events), accounts_df(spark, balances), blocks=blocks)
        for r in out.collect():
            e = expected[r["seq"]]
            assert (r["applied"], r["reason"]) == e[:2]
            if r["applied"]:
                assert (r["origin_balance"], r["destination_balance"]) == (money(e[2]), money(e[3]))
        after = {r["account_id"]: r["balance"] for r in L.balances_after(accounts_df(spark, balances), moves).collect()}
        assert after == {a: money(b) for a, b in final.items()}


def serial_saga(balances, requests, cap=500000, settle=True):
    zone = ZoneInfo("America/Santiago")
    bal = dict(balances)
    keys, reserved, out = {}, {}, {}
    for seq, ts, o, d, a, k in sorted(requests, key=lambda r: (r[1], r[0])):
        if o is None or not (k or "").strip():
            k = None
        if k is not None and (o, k) in keys:
            out[seq] = ("REPETIDA", keys[(o, k)])
            continue
        if a is None or a <= 0:
            out[seq] = ("MONTO_INVALIDO",)
            continue
        if o is None or d is None:
            out[seq] = ("CUENTA_REQUERIDA",)
            continue
        if o == d:
            out[seq] = ("MISMA_CUENTA",)
            continue
        day = ts.astimezone(zone).date()
        used = reserved.get((o, day), 0)
        if a > cap - used:
            out[seq] = ("CUPO_EXCEDIDO",)
            continue
        reserved[(o, day)] = used + a
        if k is not None:
            keys[(o, k)] = seq
        if not settle:
            out[seq] = ("ACEPTADA",)
            continue
        reason = None
        if o not in bal:
            reason = "ORIGEN_INEXISTENTE"
        elif d not in bal:
            reason = "DESTINO_INEXISTENTE"
        elif bal[o] is None or bal[d] is None:
            reason = "SIN_SALDO"
        elif bal[o] < a:
            reason = "SALDO_INSUFICIENTE"
        if reason is None:
            bal[o] -= a
            bal[d] += a
            out[seq] = ("ACEPTADA", "COMPLETADA", None)
        else:
            reserved[(o, day)] -= a
            out[seq] = ("ACEPTADA", "RECHAZADA", reason)
    return out


def random_requests(rng, n):
    rows = []
    for i in range(n):
        ts = T0 + dt.timedelta(hours=rng.choice([0, 1, 10, 14, 20, 30]), minutes=rng.randrange(60))
        o = rng.choice([None, 1, 2, 3, 4, 5, 99])
        d = rng.choice([None, 1, 2, 3, 4, 5, 99])
        a = rng.choice([None, 0, 50000, 100000, 200000, 300000, 450000, 600000])
        k = rng.choice([None, "", " ", "a", "b", "c", "A"])
        rows.append((1000 + i, ts, o, d, a, k))
    return rows


def test_admission_equals_serial_replay(spark):
    rng = random.Random(11)
    rows = random_requests(rng, 120)
    expected = serial_saga({}, rows, settle=False)
    for blocks in (1, 9):
        out = {r["seq"]: r for r in L.admit_transfers(requests_df(spark, rows), blocks).collect()}
        for seq, e in expected.items():
            assert out[seq]["admission"] == e[0], seq
            if e[0] == "REPETIDA":
                assert out[seq]["original_seq"] == e[1]


def test_saga_equals_serial_replay(spark):
    rng = random.Random(5)
    for blocks in (1, 9):
        balances = {a: rng.choice([None, 0, 100000, 400000, 900000]) for a in range(1, 6)}
        rows = random_requests(rng, 120)
        expected = serial_saga(balances, rows)
        decided, _ = L.run_saga(requests_df(spark, rows), accounts_df(spark, balances), blocks=blocks)
        got = {r["seq"]: r for r in L.saga_outcomes(decided).collect()}
        for seq, e in expected.items():
            g = got[seq]
            if e[0] == "REPETIDA":
                orig = expected[e[1]]
                assert (g["admission"], g["final_state"], g["reason"]) == ("REPETIDA", orig[1], orig[2])
            elif e[0] == "ACEPTADA":
                assert (g["admission"], g["final_state"], g["reason"]) == e
            else:
                assert (g["admission"], g["final_state"]) == (e[0], None)


# ---------------------------------------------------------------------- audit


def test_applied_before_requested_with_equal_event_time(spark):
    t = "2024-01-01T10:00:00Z"
    msgs = spark.createDataFrame([
        (1, "banco.transferencia.aplicada", E.APPLIED,
         '{"eventoId":"b","transferenciaId":"t","ocurridoEn":"%s","procesadoPor":"p1","monto":5}' % t, T0),
        (2, "banco.transferencia.solicitada", E.REQUESTED,
         '{"eventoId":"a","transferenciaId":"t","ocurridoEn":"%s","monto":5.0}' % t, T0 + dt.timedelta(seconds=1)),
        (3, "banco.transferencia.solicitada", E.REQUESTED,
         '{"eventoId":"a","transferenciaId":"t","ocurridoEn":"%s","monto":5.0}' % t, T0 + dt.timedelta(seconds=2)),
        (4, "banco.transferencia.cerrada", "Desconocido", '{"eventoId":"z"}', T0),
        (5, "banco.transferencia.cerrada", E.CLOSED, '{"eventoId":', T0),
        (6, "banco.transferencia.cerrada", E.CLOSED, '{"transferenciaId":"t"}', T0),
    ], "seq bigint, topic string, type string, payload string, received_at timestamp")
    log = AU.audit_log(E.decode_events(msgs, keep=("topic", "payload", "received_at")))
    assert log.count() == 2
    state = AU.reconstruct_state(log).collect()[0]
    assert state["state"] == "APLICADA_EN_CUENTAS" and state["steps"] == [E.REQUESTED, E.APPLIED]
    assert state["processed_by"] == "p1" and state["amount"] == money(5)
    causes = {r["seq"]: r["cause"] for r in E.dead_letters(msgs).collect()}
    assert causes == {4: "TIPO_DESCONOCIDO", 5: "JSON_INVALIDO", 6: "SIN_ID"}


def test_rejection_frees_the_request_day(spark):
    records = spark.createDataFrame(
        [("t1", 1, 2, money(100), "PENDIENTE", None, dt.date(2024, 1, 1), T0, T0, 1, None),
         ("t2", 1, 2, money(50), "PENDIENTE", None, dt.date(2024, 1, 1), T0, T0, 1, None)],
        "transfer_id string, origin bigint, destination bigint, amount decimal(19,2), state string, reason string, "
        "requested_on date, created_at timestamp, updated_at timestamp, version int, idempotency_key string")
    ev = spark.createDataFrame(
        [(1, E.REJECTED, "r1", "t1", "SIN_FONDOS", T0 + dt.timedelta(days=1)),
         (2, E.APPLIED, "r2", "t1", None, T0 + dt.timedelta(days=1)),
         (3, E.APPLIED, "r3", "t2", None, T0)],
        "seq bigint, type string, event_id string, transfer_id string, reason string, received_at timestamp")
    closed = E.close_transfers(records, ev)
    got = {r["transfer_id"]: (r["state"], r["reason"], r["closing_event_id"]) for r in closed.collect()}
    assert got == {"t1": ("RECHAZADA", "SIN_FONDOS", "r1"), "t2": ("COMPLETADA", None, "r3")}
    caps = E.release_caps(closed).collect()[0]
    assert caps["day"] == dt.date(2024, 1, 1) and caps["released"] == money(100) and caps["closed_count"] == 2
    usage = E.cap_usage(closed).collect()[0]
    assert usage["reserved"] == money(50) and usage["available"] == money(499950)


def test_saga_stream_in_batches_equals_the_batch_saga(spark, tmp_path):
    from pesoflow.streaming import jobs as SJ

    rng = random.Random(21)
    balances = {a: rng.choice([None, 0, 100000, 400000, 900000]) for a in range(1, 6)}
    rows = sorted(random_requests(rng, 90), key=lambda r: (r[1], r[0]))
    requests = requests_df(spark, rows + rows[:3])
    accounts = accounts_df(spark, balances)
    feed = tmp_path / "feed"
    for i, part in enumerate((rows[:30] + rows[:3], rows[30:60], rows[60:])):
        requests_df(spark, part).coalesce(1).write.parquet(str(tmp_path / f"stage{i}"))
        staged = [f for f in (tmp_path / f"stage{i}").iterdir() if f.suffix == ".parquet"]
        feed.mkdir(exist_ok=True)
        staged[0].rename(feed / f"part-{i}.parquet")
    source = spark.readStream.schema(requests.schema).option("maxFilesPerTrigger", 1).parquet(str(feed))
    append, left = SJ.BatchTables.append, iter(range(6))

    def stop_once(self, name, *rest):
        """The seventh write, in the middle of the second batch, stops the stream."""
        if next(left, None) is None and name == "saga_events":
            SJ.BatchTables.append = append
            raise InterruptedError
        return append(self, name, *rest)

    SJ.BatchTables.append = stop_once
    with pytest.raises(Exception, match="InterruptedError"):
        SJ.run_saga_stream(source, accounts, str(tmp_path / "saga"))
    outcomes = SJ.run_saga_stream(source, accounts, str(tmp_path / "saga"))
    assert SJ.BatchTables(spark, str(tmp_path / "saga")).read("decisions").select("batch").distinct().count() == 3
    rows = outcomes.select("seq", "admission", "final_state", "reason").collect()
    streamed = {r["seq"]: tuple(r) for r in rows}
    assert len(rows) == len(streamed)
    decided, _ = L.run_saga(requests, accounts)
    batch = {r["seq"]: tuple(r) for r in L.saga_outcomes(decided).collect()}
    assert streamed == batch


def test_account_history_equals_a_serial_replay(spark):
    """Withdrawals and settlements on one running balance per account, in time order."""
    rng = random.Random(3)
    balances = {a: rng.choice([None, 0, 50, 100, 300]) for a in range(1, 7)}
    withdrawals = [(i, T0 + dt.timedelta(minutes=rng.randrange(60)), rng.choice([1, 2, 3, 4, 5, 6, 99]), rng.choice([None, 0, 10, 30, 60]))
                   for i in range(60)]
    events = [(i, T0 + dt.timedelta(minutes=rng.randrange(60)), rng.choice([None, 1, 2, 3, 4, 5, 6]), rng.choice([None, 1, 2, 3, 4, 5, 99]),
               rng.choice([None, 10, 30, 60, 120])) for i in range(100)]
    operations = [(t, 0, i, a, None, m) for i, t, a, m in withdrawals] + [(t, 1, i, o, d, m) for i, t, o, d, m in events]
    balance, expected = dict(balances), []
    for t, rank, seq, source, target, amount in sorted(operations, key=lambda o: o[:3]):
        touched = [source] if rank == 0 else [source, target]
        if not amount or source == target or any(balance.get(a) is None for a in touched) or balance[source] < amount:
            continue
        for account, change in zip(touched, (-amount, amount)):
            balance[account] += change
            kind = "RETIRO" if rank == 0 else "TRANSFERENCIA_ENVIADA" if change < 0 else "TRANSFERENCIA_RECIBIDA"
            nth = 1 + sum(e[0] == account for e in expected)
            expected.append((account, nth, t.replace(tzinfo=None), kind, seq, money(change), money(balance[account])))
    requests = spark.createDataFrame([(i, t, a, money(m)) for i, t, a, m in withdrawals], "seq bigint, ts timestamp, account_id bigint, amount decimal(19,2)")
    first = spark.createDataFrame([(f"e{i}", i, f"t{i}", o, d, money(m), t) for i, t, o, d, m in events],
                                  "event_id string, seq bigint, transfer_id string, origin bigint, destination bigint, amount decimal(19,2), received_at timestamp")
    accounts = accounts_df(spark, balances)
    for blocks in (1, 11):
        history = L.account_history(requests, first, accounts, blocks)
        assert sorted(tuple(r) for r in history.collect()) == sorted(expected)
    closing = {r["account_id"]: r["closing"] for r in L.closing_balances(accounts, history).collect()}
    assert closing == {a: money(b) for a, b in balance.items()}


def test_atm_job_equals_serial_replay(spark):
    rng = random.Random(9)
    balances = {a: rng.choice([None, 0, 30000, 100000, 250000]) for a in range(1, 5)}
    sessions = [(f"s{i}", rng.choice([1, 2, 3, 4, 9]), f"ATM-{i % 3}", T0 + dt.timedelta(seconds=30 * i)) for i in range(12)]
    by_id = {s[0]: s for s in sessions}
    requests = []
    for i in range(120):
        sid = rng.choice([None, "nope"] + [s[0] for s in sessions])
        opened = by_id[sid][3] if sid in by_id else T0
        ts = opened + dt.timedelta(seconds=rng.choice([-5, 0, 30, 119, 120, 121, 300]))
        term = by_id[sid][2] if sid in by_id and rng.random() < 0.85 else "ATM-x"
        requests.append((i, ts, rng.choice([1, 2, 3, 4]), money(rng.choice([None, 0, 10000, 15000, 20000, 60000, 210000])), sid, term))

    bal, closed, expected = dict(balances), set(), {}
    for seq, ts, _acct, amount, sid, term in sorted(requests, key=lambda r: (r[1], r[0])):
        s = by_id.get(sid)
        if s is None or s[2] != term or ts < s[3] or ts > s[3] + dt.timedelta(seconds=120) or sid in closed:
            expected[seq] = "SESION_INVALIDA"
        elif amount is None or amount <= 0:
            expected[seq] = "MONTO_INVALIDO"
        elif amount % 10000 != 0:
            expected[seq] = "MONTO_NO_DISPENSABLE"
        elif amount > 200000:
            expected[seq] = "SOBRE_TOPE"
        elif s[1] not in bal:
            expected[seq] = "CUENTA_INEXISTENTE"
        elif bal[s[1]] is None:
            expected[seq] = "SIN_SALDO"
        elif bal[s[1]] < amount:
            expected[seq] = "SALDO_INSUFICIENTE"
        else:
            bal[s[1]] -= amount
            closed.add(sid)
            expected[seq] = "AUTORIZADO"
    req = spark.createDataFrame(requests, "seq bigint, ts timestamp, account_id bigint, amount decimal(19,2), session_id string, terminal string")
    ses = spark.createDataFrame(sessions, "session_id string, account_id bigint, terminal string, opened_at timestamp")
    got = {r["seq"]: r["outcome"] for r in L.atm_withdrawals(req, ses, accounts_df(spark, balances)).collect()}
    assert got == expected


def serial_bank(balances, sessions, withdrawals, transfers, cap=500000):
    """Both channels one request after another: outcome, reason and balance_after by channel and seq."""
    zone, bal = ZoneInfo("America/Santiago"), dict(balances)
    closed, keys, reserved, out = set(), set(), {}, {}
    requests = [(w[1], 0, w[0], w) for w in withdrawals] + [(t[1], 1, t[0], t) for t in transfers]
    for ts, rank, seq, request in sorted(requests, key=lambda r: r[:3]):
        outcome, reason, after = None, None, None
        if rank == 0:
            _, _, _, amount, sid, terminal = request
            session = sessions.get(sid)
            if session is None or session[1] != terminal or not 0 <= (ts - session[2]).total_seconds() <= 120 or sid in closed:
                outcome = "SESION_INVALIDA"
            elif not amount or amount < 0:
                outcome = "MONTO_INVALIDO"
            elif amount % 10000:
                outcome = "MONTO_NO_DISPENSABLE"
            elif amount > 200000:
                outcome = "SOBRE_TOPE"
            elif session[0] not in bal:
                outcome = "CUENTA_INEXISTENTE"
            elif bal[session[0]] is None:
                outcome = "SIN_SALDO"
            elif bal[session[0]] < amount:
                outcome = "SALDO_INSUFICIENTE"
            else:
                bal[session[0]] -= amount
                closed.add(sid)
                outcome, after = "AUTORIZADO", bal[session[0]]
            out["CAJERO", seq] = (outcome, None, money(after))
            continue
        _, _, origin, target, amount, key = request
        key = (origin, key) if origin is not None and (key or "").strip() else None
        day = (origin, ts.astimezone(zone).date())
        if key in keys:
            outcome = "REPETIDA"
        elif not amount or amount < 0:
            outcome = "MONTO_INVALIDO"
        elif origin is None or target is None:
            outcome = "CUENTA_REQUERIDA"
        elif origin == target:
            outcome = "MISMA_CUENTA"
        elif amount > cap - reserved.get(day, 0):
            outcome = "CUPO_EXCEDIDO"
        else:
            keys |= {key} - {None}
            reason = ("ORIGEN_INEXISTENTE" if origin not in bal else "DESTINO_INEXISTENTE" if target not in bal
                      else "SIN_SALDO" if None in (bal[origin], bal[target]) else "SALDO_INSUFICIENTE" if bal[origin] < amount else None)
            outcome = "RECHAZADA" if reason else "COMPLETADA"
            if reason is None:
                bal[origin] -= amount
                bal[target] += amount
                reserved[day] = reserved.get(day, 0) + amount
                after = bal[origin]
        out["TRANSFERENCIA", seq] = (outcome, reason, money(after))
    return out, bal


def test_bank_operations_equal_a_serial_replay(spark, tmp_path):
    from pesoflow.plans import ledger as LG
    from pesoflow.sources.tables import TableStore

    rng = random.Random(31)
    balances = {a: rng.choice([None, 0, 30000, 100000, 250000, 900000]) for a in range(1, 6)}
    sessions = {f"s{i}": (rng.choice([1, 2, 3, 4, 5, 9]), f"ATM-{i % 3}", T0 + dt.timedelta(minutes=rng.randrange(60))) for i in range(25)}
    withdrawals = []
    for i in range(110):
        sid = rng.choice([None, "nope", *sessions])
        _, terminal, opened = sessions.get(sid, (0, "ATM-9", T0))
        withdrawals.append((i, opened + dt.timedelta(seconds=rng.choice([0, 30, 60, 120, 121])), rng.choice([1, 2, 3]),
                            rng.choice([None, 10000, 15000, 20000, 60000, 210000]), sid, terminal))
    transfers = [(s, T0 + dt.timedelta(minutes=rng.randrange(60)), o, d, a, k) for s, _, o, d, a, k in random_requests(rng, 160)]
    expected, after = serial_bank(balances, sessions, withdrawals, transfers)
    cash = spark.createDataFrame([(i, t, a, money(m), s, x) for i, t, a, m, s, x in withdrawals],
                                 "seq bigint, ts timestamp, account_id bigint, amount decimal(19,2), session_id string, terminal string")
    opened = spark.createDataFrame([(s, *v) for s, v in sessions.items()], "session_id string, account_id bigint, terminal string, opened_at timestamp")
    for blocks in (1, 13):
        store = TableStore(spark, str(tmp_path / str(blocks)))
        out = LG.run_bank_operations(store, cash, opened, requests_df(spark, transfers), accounts_df(spark, balances), blocks)
        assert {(r["channel"], r["seq"]): (r["outcome"], r["reason"], r["balance_after"]) for r in out.collect()} == expected
        assert {r["account_id"]: r["balance"] for r in store.read("accounts").collect()} == {a: money(b) for a, b in after.items()}


def test_rounds_and_replays_decide_alike(spark):
    """Totals alone, totals and then a replay, and a replay of nearly everything."""
    from pesoflow.operators import decisions as D

    rng = random.Random(8)
    requests, accounts = requests_df(spark, random_requests(rng, 120)), accounts_df(spark, {a: rng.choice([0, 300000, 900000]) for a in range(1, 6)})
    operations = L.transfer_operations(L.screened_transfers(requests, accounts))
    found = [sorted(tuple(r) for r in D.decide(operations, 5, replayed).operations.collect()) for replayed in (0, 10, 10**6)]
    assert found[0] == found[1] == found[2]


def test_accounts_with_few_operations_are_replayed_at_once(spark, monkeypatch):
    """However many operations there are in all, rounds of totals are only for accounts with too many to replay."""
    from pesoflow.operators import decisions as D

    requests = requests_df(spark, random_requests(random.Random(9), 60))
    operations = L.transfer_operations(L.screened_transfers(requests))
    most = max(r["count"] for r in operations.groupBy("account").count().collect())
    assert most < operations.count()
    expected = sorted(tuple(r) for r in D.decide(operations).operations.collect())
    monkeypatch.setattr(D, "_bounded", lambda rows: pytest.fail("a round of totals"))
    assert sorted(tuple(r) for r in D.decide(operations, 3, most).operations.collect()) == expected


def test_rounds_of_totals_begin_with_the_busy_accounts(spark, monkeypatch):
    """One account with too many operations to replay doesn't put all the others through rounds."""
    from pesoflow.operators import decisions as D

    rows = [(s, T0 + dt.timedelta(minutes=s), 7 if s < 40 else s % 6 + 1, 99, 1000, f"k{s % 30}") for s in range(60)]
    operations = L.transfer_operations(L.screened_transfers(requests_df(spark, rows)))
    expected = sorted(tuple(r) for r in D.decide(operations).operations.collect())
    seen, bounded = set(), D._bounded
    monkeypatch.setattr(D, "_bounded", lambda legs: seen.update(r["account"] for r in legs.select("account").distinct().collect()) or bounded(legs))
    assert sorted(tuple(r) for r in D.decide(operations, 3, 10).operations.collect()) == expected
    assert seen == {7}


def test_saga_events_are_stored_once(spark, tmp_path):
    from pesoflow.plans import ledger as LG
    from pesoflow.sources.tables import TableStore

    store, accounts = TableStore(spark, str(tmp_path)), accounts_df(spark, {1: 100, 2: 0})
    rows = [(1, T0, 1, 2, 60, "a"), (2, T0, 1, 2, 50, None), (3, T0, 1, 2, 60, "a"), (4, T0, 1, 1, 5, None)]
    for _ in range(2):
        _, log = LG.run_transfer_saga(store, requests_df(spark, rows), accounts)
        got = {(r["seq"], r["step"]): r for r in log.collect()}
        assert log.count() == len(got) == 6
        assert got[1, 2]["type"] == E.APPLIED and (got[1, 2]["origin_balance"], got[1, 2]["destination_balance"]) == (money(40), money(60))
        assert got[2, 2]["type"] == E.REJECTED and got[2, 2]["reason"] == "SALDO_INSUFICIENTE" and got[2, 2]["amount"] is None
        assert got[1, 2]["cause_event_id"] == got[1, 1]["event_id"] and len({r["event_id"] for r in got.values()}) == 6
        assert (got[1, 3]["final_state"], got[1, 3]["released"]) == ("COMPLETADA", money(0))
        assert (got[2, 3]["final_state"], got[2, 3]["released"]) == ("RECHAZADA", money(50))
        assert store.read("cap_usage").collect()[0].asDict() == {
            "origin": 1, "day": dt.date(2024, 1, 1), "cap": money(500000), "reserved": money(60), "freed": money(50), "available": money(499940)}
        stored = spark.read.parquet(str(tmp_path / "transfers" / "appended"))
        assert sorted((r["amount"], r["state"]) for r in stored.collect()) == [(money(50), "RECHAZADA"), (money(60), "COMPLETADA")]


def test_pending_transfers_are_finished_once(spark, tmp_path):
    from pesoflow.plans import ledger as LG
    from pesoflow.sources.tables import TableStore

    day = dt.date(2024, 1, 1)
    at = lambda minutes: T0 + dt.timedelta(minutes=minutes)
    rows = [("t1", 1, 2, 60, "PENDIENTE", at(1)), ("t2", 1, 2, 60, "PENDIENTE", at(2)), ("t3", 2, 1, 90, "PENDIENTE", at(3)), ("t4", 1, 9, 5, "PENDIENTE", at(4)),
            ("t5", 1, 2, 100, "PENDIENTE", at(0)), ("t6", 1, 2, 100, "PENDIENTE", at(0)), ("t7", 1, 2, 100, "COMPLETADA", at(0))]
    records = spark.createDataFrame(
        [(i, o, d, money(a), s, None, day, t, t, 1, None) for i, o, d, a, s, t in rows],
        "transfer_id string, origin bigint, destination bigint, amount decimal(19,2), state string, reason string, "
        "requested_on date, created_at timestamp, updated_at timestamp, version int, idempotency_key string")
    results = spark.createDataFrame([(1, E.APPLIED, "r1", "t5", None, at(9)), (2, E.REJECTED, "r2", "t6", "SIN_FONDOS", at(9))],
                                    "seq bigint, type string, event_id string, transfer_id string, reason string, received_at timestamp")
    accounts = accounts_df(spark, {1: 100, 2: 40})
    expected = {"t1": ("LIQUIDACION", "COMPLETADA", None, money(0)), "t2": ("LIQUIDACION", "RECHAZADA", "SALDO_INSUFICIENTE", money(60)),
                "t3": ("LIQUIDACION", "COMPLETADA", None, money(0)), "t4": ("LIQUIDACION", "RECHAZADA", "DESTINO_INEXISTENTE", money(5)),
                "t5": ("BUS", "COMPLETADA", None, money(0)), "t6": ("BUS", "RECHAZADA", "SIN_FONDOS", money(100))}
    store = TableStore(spark, str(tmp_path))

    # The first run dies once the outcomes are recorded and before balances change.
    publish = store.publish
    store.publish = lambda *a: (_ for _ in ()).throw(InterruptedError())
    try:
        LG.run_pending_transfers(store, records, results, accounts)
    except InterruptedError:
        store.publish = publish
    got = {r["transfer_id"]: tuple(r)[1:] for r in LG.run_pending_transfers(store, records, results, accounts).collect()}
    assert got == expected
    for _ in range(2):
        assert {r["account_id"]: r["balance"] for r in store.read("accounts").collect()} == {1: money(130), 2: money(10)}
        states = store.read("transfers")
        assert states.count() == 7 and states.where("state = 'PENDIENTE'").isEmpty()
        assert spark.read.parquet(str(tmp_path / "closed_events" / "appended")).count() == 6
        assert spark.read.parquet(str(tmp_path / "result_events" / "appended")).count() == 4
        assert LG.run_pending_transfers(store, records, results, accounts).isEmpty()
