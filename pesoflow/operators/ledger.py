"""Ledger decisions: ATM withdrawals, transfer admission under a daily cap, settlement and the saga.

Static rules are column expressions. Rules that depend on earlier requests (funds, the daily cap, keys and sessions
that work once) are decided together, for all accounts and both channels, by `decisions.decide`. Requests are read once
per `seq`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pesoflow.functions.text import MONEY
from pesoflow.operators.decisions import OPERATION, Decided, decide
from pesoflow.operators.events import APPLIED, REJECTED, REQUESTED, TOPICS
from pesoflow.sources.tables import staged

NOTE_SIZE = 10000
ATM_CEILING = 200000
SESSION_TTL_SECONDS = 120
DAILY_CAP = "500000"
LOCAL_ZONE = "America/Santiago"


# ----------------------------------------------------------------- withdrawals


def screen_withdrawal_amount(amount: F.Column, note: int = NOTE_SIZE, ceiling: int = ATM_CEILING) -> F.Column:
    """MONTO_INVALIDO, MONTO_NO_DISPENSABLE (not whole notes), SOBRE_TOPE, or null when fine."""
    return (
        F.when(amount.isNull() | (amount <= 0), F.lit("MONTO_INVALIDO"))
        .when(F.pmod(amount, F.lit(note)) != 0, F.lit("MONTO_NO_DISPENSABLE"))
        .when(amount > F.lit(ceiling), F.lit("SOBRE_TOPE"))
    )


def screen_withdrawals(requests: DataFrame, note: int = NOTE_SIZE, ceiling: int = ATM_CEILING) -> DataFrame:
    return requests.select(
        "seq", F.coalesce(screen_withdrawal_amount(F.col("amount"), note, ceiling), F.lit("OK")).alias("outcome")
    )


def _with_opening(requests: DataFrame, accounts: DataFrame, account_col: str) -> DataFrame:
    acc = accounts.select(F.col("account_id").alias("_acct"), F.col("balance").alias("opening"), F.lit(True).alias("_known"))
    return requests.join(acc, requests[account_col] == acc["_acct"], "left").drop("_acct")


def _balance_rule(amount: F.Column) -> F.Column:
    """Core withdrawal refusals decided before the balance: bad amount, unknown account, no balance."""
    return (
        F.when(amount.isNull() | (amount <= 0), F.lit("MONTO_INVALIDO"))
        .when(F.col("_known").isNull(), F.lit("CUENTA_INEXISTENTE"))
        .when(F.col("opening").isNull(), F.lit("SIN_SALDO"))
    )


def _operations(df: DataFrame, **columns: F.Column) -> DataFrame:
    """Operations for `decide`. Columns not given are null; `op_id` tells withdrawals from transfers of the same seq."""
    types = {"other": "bigint", "opening": MONEY, "once": "string", "refusal": "string", "cap_day": "date", "cap": MONEY, "unsettled": "string"}
    op_id = F.col("seq") * 2 + columns["rank"]
    return df.select(*[columns.get(c, op_id if c == "op_id" else F.col(c) if c == "seq" else F.lit(None).cast(types.get(c, "string"))).alias(c)
                       for c in OPERATION]).where("refusal is null or once is not null")


def withdrawal_operations(screened: DataFrame) -> DataFrame:
    """Withdrawals with their account, opening balance, static refusal and the session that a success closes."""
    return _operations(screened, t=F.col("ts"), rank=F.lit(0), account=F.col("account"), amount=F.col("amount"), opening=F.col("opening"),
                       once=F.concat(F.lit("session "), F.col("once")), refusal=F.col("refusal"), binding=F.lit(True))


def withdrawal_outcomes(screened: DataFrame, decided: Decided) -> DataFrame:
    """The screened withdrawals with outcome and balance_after, which is set where the balance decided."""
    own = decided.operations.withColumnRenamed("op_id", "_op")
    found = screened.join(own, F.col("_op") == F.col("seq") * 2, "left")
    outcome = (F.when(F.col("taken"), "SESION_CERRADA").when(F.col("refusal").isNotNull(), F.col("refusal"))
               .when(F.col("accepted"), "AUTORIZADO").otherwise("SALDO_INSUFICIENTE"))
    after = F.when(F.col("accepted"), F.col("balance") - F.col("amount")).when(outcome == "SALDO_INSUFICIENTE", F.col("balance"))
    return found.select(*screened.columns, outcome.alias("outcome"), after.cast(MONEY).alias("balance_after"))


def plain_withdrawals(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Withdrawal requests under the core rule alone, without sessions and channel limits."""
    return _with_opening(requests, accounts, "account_id").select(
        "seq", "ts", "account_id", F.col("account_id").alias("account"), "amount", "opening", F.lit(None).cast("string").alias("once"),
        _balance_rule(F.col("amount")).alias("refusal"))


def apply_withdrawals(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Core rule in (ts, seq) order per account; refusals change nothing. Channel rules not applied."""
    screened = plain_withdrawals(requests, accounts)
    return withdrawal_outcomes(screened, decide(withdrawal_operations(screened))).select("seq", "account_id", "outcome", "balance_after")


def session_checks(requests: DataFrame, sessions: DataFrame, ttl_seconds: int = SESSION_TTL_SECONDS) -> DataFrame:
    """Adds session_account, expires_at and session_static: SESION_INEXISTENTE, OTRO_TERMINAL,
    SESION_EXPIRADA (before opening or after the fixed expiry, which is inclusive) or null."""
    s = sessions.select(
        F.col("session_id").alias("_sid"), F.col("account_id").alias("session_account"),
        F.col("terminal").alias("_s_terminal"), F.col("opened_at").alias("_opened"),
    )
    j = requests.join(s, requests["session_id"] == s["_sid"], "left")
    expires = F.col("_opened") + F.make_dt_interval(secs=F.lit(ttl_seconds))
    static = (
        F.when(F.col("_sid").isNull(), F.lit("SESION_INEXISTENTE"))
        .when(~F.col("terminal").eqNullSafe(F.col("_s_terminal")), F.lit("OTRO_TERMINAL"))
        .when((F.col("ts") < F.col("_opened")) | (F.col("ts") > expires), F.lit("SESION_EXPIRADA"))
    )
    return j.withColumn("expires_at", expires).withColumn("session_static", static).drop("_sid", "_s_terminal", "_opened")


def screened_withdrawals(requests: DataFrame, sessions: DataFrame, accounts: DataFrame) -> DataFrame:
    """ATM requests with what can be said without looking at earlier ones: session, amount and account."""
    checked = _with_opening(session_checks(requests, sessions), accounts, "session_account")
    amount, session = F.col("amount"), F.col("session_static")
    return checked.select(
        "seq", "ts", F.coalesce("session_account", "account_id").alias("account_id"), "session_account", "session_id", "session_static",
        F.col("session_account").alias("account"), "amount", "opening", F.when(session.isNull(), F.col("session_id")).alias("once"),
        F.coalesce(session, screen_withdrawal_amount(amount), _balance_rule(amount)).alias("refusal"))


def atm_outcomes(screened: DataFrame, decided: Decided) -> DataFrame:
    """seq, ts, account_id (the session's account when there is one), session_id, session_account, session_outcome
    (VALIDA or why not), amount, outcome and balance_after."""
    out = withdrawal_outcomes(screened, decided)
    closed = F.col("outcome") == "SESION_CERRADA"
    invalid = F.col("session_static").isNotNull() | closed
    return out.select(
        "seq", "ts", "account_id", "session_id", "session_account", "amount",
        F.coalesce("session_static", F.when(closed, "SESION_CERRADA"), F.lit("VALIDA")).alias("session_outcome"),
        F.when(invalid, "SESION_INVALIDA").otherwise(F.col("outcome")).alias("outcome"), "balance_after")


def atm_withdrawals(requests: DataFrame, sessions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every ATM request in (ts, seq) order: session check (a session closes after an authorised
    withdrawal), channel amount rules, then the core rule against the session's account."""
    screened = screened_withdrawals(requests, sessions, accounts)
    return atm_outcomes(screened, decide(withdrawal_operations(screened)))


# ------------------------------------------------------------------- transfers


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per seq (rows ingested twice are identical copies)."""
    return requests.dropDuplicates(["seq"])


def screen_transfer(amount: F.Column, origin: F.Column, destination: F.Column) -> F.Column:
    return (
        F.when(amount.isNull() | (amount <= 0), F.lit("MONTO_INVALIDO"))
        .when(origin.isNull() | destination.isNull(), F.lit("CUENTA_REQUERIDA"))
        .when(origin == destination, F.lit("MISMA_CUENTA"))
        .otherwise(F.lit("OK"))
    )


def screen_transfers(requests: DataFrame) -> DataFrame:
    return distinct_requests(requests).select(
        "seq", screen_transfer(F.col("amount"), F.col("origin"), F.col("destination")).alias("outcome")
    )


def local_day(ts: F.Column, zone: str = LOCAL_ZONE) -> F.Column:
    """Calendar day of an instant in `zone`, whatever the session time zone."""
    return F.to_date(F.convert_timezone(None, F.lit(zone), ts.cast("timestamp_ntz")))


def replay_key(origin: F.Column, key: F.Column) -> F.Column:
    """The key under which a request can be repeated: null without an origin and for keys of white space only."""
    return F.when(origin.isNotNull() & key.rlike(r"\S"), key)


def _settlement_static(ops: DataFrame, accounts: DataFrame) -> DataFrame:
    """Adds opening, the balance of account `src`, and settle_static: ORIGEN_INEXISTENTE, DESTINO_INEXISTENTE (null or not
    on file), SIN_SALDO (either balance null) or null."""
    acc = accounts.select("account_id", "balance")
    o = acc.select(F.col("account_id").alias("_o"), F.col("balance").alias("_ob"), F.lit(True).alias("_ok"))
    d = acc.select(F.col("account_id").alias("_d"), F.col("balance").alias("_db"), F.lit(True).alias("_dk"))
    j = ops.join(o, ops["src"] == o["_o"], "left").join(d, ops["dst"] == d["_d"], "left")
    reason = (
        F.when(F.col("_ok").isNull(), F.lit("ORIGEN_INEXISTENTE"))
        .when(F.col("_dk").isNull(), F.lit("DESTINO_INEXISTENTE"))
        .when(F.col("_ob").isNull() | F.col("_db").isNull(), F.lit("SIN_SALDO"))
    )
    return j.withColumn("settle_static", reason).withColumn("opening", F.col("_ob")).drop("_o", "_ob", "_ok", "_d", "_db", "_dk")


def screened_transfers(
    requests: DataFrame, accounts: DataFrame | None = None, cap: str = DAILY_CAP, zone: str = LOCAL_ZONE,
    prior_keys: DataFrame | None = None, prior_reserved: DataFrame | None = None,
) -> DataFrame:
    """Transfer requests, once per seq, with what can be said without looking at earlier ones of the same run.

    Without `accounts` nothing is settled. What runs before this one have left is given by `prior_keys` (origin,
    idempotency_key, original_seq) and `prior_reserved` (origin, cap_day, reserved).
    """
    key = replay_key(F.col("origin"), F.col("idempotency_key"))
    screen = screen_transfer(F.col("amount"), F.col("origin"), F.col("destination"))
    req = distinct_requests(requests).select(
        "seq", "ts", "origin", "destination", "amount", "idempotency_key", key.alias("once"),
        F.when(screen != "OK", screen).alias("refusal"), local_day(F.col("ts"), zone).alias("cap_day"),
        F.lit(cap).cast(MONEY).alias("cap"))
    if prior_keys is not None:
        known = prior_keys.select("origin", F.col("idempotency_key").alias("once"), "original_seq")
        req = req.join(known, ["origin", "once"], "left")
    else:
        req = req.withColumn("original_seq", F.lit(None).cast("bigint"))
    if prior_reserved is not None:
        req = req.join(prior_reserved.select("origin", "cap_day", "reserved"), ["origin", "cap_day"], "left").withColumn(
            "cap", (F.col("cap") - F.coalesce("reserved", F.lit(0))).cast(MONEY)).drop("reserved")
    if accounts is None:
        return req.select("*", F.lit(None).cast(MONEY).alias("opening"), F.lit(None).cast("string").alias("unsettled"))
    ops = _settlement_static(req.withColumn("src", F.col("origin")).withColumn("dst", F.col("destination")), accounts)
    return ops.withColumnRenamed("settle_static", "unsettled").drop("src", "dst")


def transfer_operations(screened: DataFrame) -> DataFrame:
    """Transfer requests as operations: replays by key, the daily cap, then the origin's funds."""
    # A request that repeats one of an earlier run is no operation of this one.
    new = screened.where("origin is not null and original_seq is null")
    return _operations(new, t=F.col("ts"), rank=F.lit(1), **{"account": F.col("origin"), "other": F.col("destination"), "binding": F.lit(False),
                          "once": F.concat(F.lit("transfer "), F.col("once"))} | {
        c: F.col(c) for c in ("amount", "opening", "refusal", "cap_day", "cap", "unsettled")})


def transfer_outcomes(screened: DataFrame, decided: Decided, accounts: DataFrame | None = None, cap: str = DAILY_CAP) -> DataFrame:
    """One row per seq: the request, admission, original_seq, cap_day and reserved_after, and for accepted ones applied,
    settle_reason, src_after and dst_after."""
    own = decided.operations.where("op_id % 2 = 1").withColumn("_seq", F.expr("(op_id - 1) div 2")).drop("op_id")
    out = screened.join(own, F.col("_seq") == F.col("seq"), "left").drop("_seq")
    accepted = out.where("accepted and once is not null").groupBy("origin", "once").agg(F.min(F.struct("ts", "seq")).alias("_first"))
    repeats = out.where("taken").select("seq", "origin", "once").join(accepted, ["origin", "once"]).select("seq", F.col("_first.seq").alias("_original"))
    out = out.join(repeats, "seq", "left").withColumn("original_seq", F.coalesce("original_seq", "_original"))
    admission = (F.when(F.col("original_seq").isNotNull(), "REPETIDA").when(F.col("refusal").isNotNull(), F.col("refusal"))
                 .when(F.col("accepted"), "ACEPTADA").otherwise("CUPO_EXCEDIDO"))
    capped = admission.isin("ACEPTADA", "CUPO_EXCEDIDO")
    before = F.lit(cap).cast(MONEY) - F.col("cap") + F.col("reserved")
    reserved = F.when(F.col("moved"), before + F.col("amount")).otherwise(before)
    request = ["seq", "ts", "origin", "destination", "amount", "idempotency_key"]
    out = out.select(*request, "moved", "unsettled", (F.col("balance") - F.col("amount")).cast(MONEY).alias("_src"), admission.alias("admission"),
                     "original_seq", F.when(capped, F.col("cap_day")).alias("cap_day"), F.when(capped, reserved).cast(MONEY).alias("reserved_after"))
    if accounts is None:
        return out.drop("moved", "unsettled", "_src")
    credited = with_balances(decided.moves.where("change > 0"), accounts).select(F.expr("(op_id - 1) div 2").alias("seq"), F.col("balance").alias("_dst"))
    applied = F.coalesce("moved", F.lit(False))
    return out.join(credited, "seq", "left").select(
        *request, "admission", "original_seq", "cap_day", "reserved_after", applied.alias("applied"),
        F.when((F.col("admission") == "ACEPTADA") & ~applied, F.coalesce("unsettled", F.lit("SALDO_INSUFICIENTE"))).alias("settle_reason"),
        F.when(applied, F.col("_src")).alias("src_after"), F.when(applied, F.col("_dst")).alias("dst_after"))


def with_balances(moves: DataFrame, accounts: DataFrame) -> DataFrame:
    """The moves with the account's balance right after each."""
    opening = accounts.select(F.col("account_id").alias("account"), F.col("balance").alias("_opening"))
    return moves.join(opening, "account").withColumn("balance", (F.col("_opening") + F.col("net")).cast(MONEY)).drop("_opening")


def run_saga(
    requests: DataFrame, accounts: DataFrame, prior_keys: DataFrame | None = None, prior_reserved: DataFrame | None = None,
    blocks: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Admission and immediate settlement of every request, each finished before the next: the rows of
    `transfer_outcomes`, and the moves of money."""
    screened = staged(screened_transfers(requests, accounts, prior_keys=prior_keys, prior_reserved=prior_reserved), "screened")
    decided = decide(transfer_operations(screened), blocks)
    return transfer_outcomes(screened, decided, accounts), decided.moves


def admit_transfers(requests: DataFrame, blocks: int | None = None) -> DataFrame:
    """Admission only: replay by key, static screen, then the per-origin local-day cap (no freeing)."""
    screened = staged(screened_transfers(requests), "screened")
    return transfer_outcomes(screened, decide(transfer_operations(screened), blocks))


def saga_outcomes(decided: DataFrame, prior_keys: DataFrame | None = None) -> DataFrame:
    """Final state per request: accepted ones by their settlement, replays by their original
    (looked up in `prior_keys` (original_seq, final_state, reason) when decided earlier)."""
    own = decided.select(
        "seq", "admission", "original_seq", F.col("settle_reason").alias("reason"),
        F.when(F.col("admission") == "ACEPTADA", F.when(F.col("applied"), "COMPLETADA").otherwise("RECHAZADA")).alias("final_state"))
    originals = own.where("final_state is not null").select(F.col("seq").alias("original_seq"), "final_state", "reason")
    if prior_keys is not None:
        originals = originals.unionByName(prior_keys.select("original_seq", "final_state", "reason"))
    # Only replays look up another request, and those are few.
    repeated = own.where("original_seq is not null").select("seq", "admission", "original_seq").join(originals, "original_seq", "left")
    columns = ["seq", "admission", "final_state", "reason"]
    return own.where("original_seq is null").select(*columns).unionByName(repeated.select(*columns))


# ------------------------------------------------------------------ settlement


def requested_events(events: DataFrame) -> DataFrame:
    """First delivery of each Requested event id (the order of settlement is that delivery's seq)."""
    req = events.where(F.col("type") == REQUESTED)
    columns = [c for c in ("seq", "transfer_id", "origin", "destination", "amount", "received_at") if c in events.columns]
    return req.groupBy("event_id").agg(
        F.min_by(F.struct(*columns), F.col("seq")).alias("_r")
    ).select("event_id", "_r.*")


def settlement_ops(first: DataFrame, accounts: DataFrame) -> DataFrame:
    """Requested events with the origin's opening balance and their static settlement reason."""
    ops = first.select("*", F.col("origin").alias("src"), F.col("destination").alias("dst"))
    ops = _settlement_static(ops, accounts)
    amount = F.col("amount")
    static = (
        F.when(amount.isNull() | (amount <= 0), F.lit("MONTO_INVALIDO"))
        .when(F.col("src").isNull() | (F.col("src") == F.col("dst")), F.lit("MISMA_CUENTA"))
        .otherwise(F.col("settle_static"))
    )
    return ops.withColumn("static_reason", static).drop("settle_static", "src", "dst")


def settle_first(first: DataFrame, accounts: DataFrame, blocks: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Settle first deliveries of Requested events in seq order against carried-forward balances.

    Returns event_id, transfer_id, applied, reason, origin_balance, destination_balance, origin, destination, amount and seq;
    and the moves of money.
    """
    screened = staged(settlement_ops(first, accounts), "screened")
    decided = decide(settlement_operations(screened, F.timestamp_seconds(F.lit(0))), blocks)
    return settlement_outcomes(screened, decided, accounts), decided.moves


def settlement_operations(screened: DataFrame, t: F.Column) -> DataFrame:
    """Requested events as operations at the times `t`: the origin's funds are all that is left to check."""
    return _operations(screened, t=t, rank=F.lit(1), account=F.col("origin"), other=F.col("destination"), amount=F.col("amount"),
                       opening=F.col("opening"), refusal=F.col("static_reason"), binding=F.lit(True))


def settlement_outcomes(screened: DataFrame, decided: Decided, accounts: DataFrame) -> DataFrame:
    own = decided.operations.select(F.expr("(op_id - 1) div 2").alias("seq"), "moved", "balance")
    credited = with_balances(decided.moves.where("change > 0"), accounts).select(F.expr("(op_id - 1) div 2").alias("seq"), F.col("balance").alias("_dst"))
    applied = F.coalesce("moved", F.lit(False))
    return screened.join(own, "seq", "left").join(credited, "seq", "left").select(
        "event_id", "transfer_id", applied.alias("applied"),
        F.when(~applied, F.coalesce("static_reason", F.lit("SALDO_INSUFICIENTE"))).alias("reason"),
        F.when(applied, F.col("balance") - F.col("amount")).cast(MONEY).alias("origin_balance"),
        F.when(applied, F.col("_dst")).alias("destination_balance"), "origin", "destination", "amount", "seq")


def finish_pending(answered: DataFrame, accounts: DataFrame, blocks: int | None = None) -> DataFrame:
    """Outcomes of pending transfers: those `changed` by a result keep it, the others are settled now, in the order of
    (created_at, transfer_id).

    Returns transfer_id, source, state, reason, released, applied (money moves now), closed_at, the request's columns and the
    balances after an application.
    """
    screened = staged(settlement_ops(answered.where(~F.col("changed")), accounts), "screened")
    decided = decide(_operations(
        screened, t=F.col("created_at"), rank=F.lit(1), seq=F.col("transfer_id"), op_id=F.col("transfer_id"), account=F.col("origin"),
        other=F.col("destination"), amount=F.col("amount"), opening=F.col("opening"), refusal=F.col("static_reason"), binding=F.lit(True)), blocks)
    own = decided.operations.select(F.col("op_id").alias("transfer_id"), F.col("moved").alias("applied"), F.col("balance").alias("_before"))
    credited = with_balances(decided.moves.where("change > 0"), accounts).select(F.col("op_id").alias("transfer_id"), F.col("balance").alias("_credited"))
    applied = F.coalesce("applied", F.lit(False))
    settled = screened.join(own, "transfer_id", "left").join(credited, "transfer_id", "left")
    columns = ["transfer_id", "source", "origin", "destination", "amount", "requested_on"]
    balance = lambda c: F.when(applied, c).cast(MONEY)
    now = settled.select(
        *columns, F.when(applied, "COMPLETADA").otherwise("RECHAZADA").alias("state"),
        F.when(~applied, F.coalesce("static_reason", F.lit("SALDO_INSUFICIENTE"))).alias("reason"), applied.alias("applied"),
        F.col("updated_at").alias("closed_at"), balance(F.col("_before") - F.col("amount")).alias("origin_balance"),
        balance(F.col("_credited")).alias("destination_balance"))
    none = F.lit(None).cast(MONEY)
    before = answered.where("changed").select(
        *columns, "state", "reason", F.lit(False).alias("applied"), "closed_at", none.alias("origin_balance"), none.alias("destination_balance"))
    released = F.when(F.col("state") == "RECHAZADA", F.col("amount")).otherwise(F.lit(0)).cast(MONEY)
    return before.unionByName(now).withColumn("released", released)


def settled_changes(finished: DataFrame) -> DataFrame:
    """What applied transfers change: account and change, one row for either side."""
    side = lambda account, change: F.struct(F.col(account).alias("account"), change.alias("change"))
    return finished.where("applied").select(F.explode(F.array(side("origin", -F.col("amount")), side("destination", F.col("amount")))).alias("m")).select("m.*")


def settle_transfers(events: DataFrame, accounts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Settle decoded Requested events: first delivery per event id, in order of that delivery."""
    return settle_first(requested_events(events), accounts)


def result_events(settlements: DataFrame, processor: str = "pesoflow-ledger") -> DataFrame:
    """Applied or Rejected messages for settlements; the event id is derived from the cause."""
    applied = F.col("applied")
    kind = F.when(applied, F.lit(APPLIED)).otherwise(F.lit(REJECTED))
    h = F.sha2(F.concat_ws("|", kind, F.col("event_id")), 256)
    event_id = F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                           F.substring(h, 17, 4), F.substring(h, 21, 12))
    payload = F.when(applied, F.to_json(F.struct(
        event_id.alias("eventoId"), F.col("transfer_id").alias("transferenciaId"),
        F.col("event_id").alias("causaEventoId"), F.col("origin").alias("cuentaOrigen"),
        F.col("destination").alias("cuentaDestino"), F.col("amount").alias("monto"),
        F.col("origin_balance").alias("saldoOrigen"), F.col("destination_balance").alias("saldoDestino"),
        F.lit(processor).alias("procesadoPor"),
    ))).otherwise(F.to_json(F.struct(
        event_id.alias("eventoId"), F.col("transfer_id").alias("transferenciaId"),
        F.col("event_id").alias("causaEventoId"), F.col("reason").alias("motivo"),
        F.lit(processor).alias("procesadoPor"),
    )))
    topic = F.when(applied, F.lit(TOPICS[APPLIED])).otherwise(F.lit(TOPICS[REJECTED]))
    return settlements.select(
        event_id.alias("event_id"), topic.alias("topic"), kind.alias("type"), "transfer_id", payload.alias("payload")
    )


def accepted_keys(decided: DataFrame) -> DataFrame:
    """Keys of accepted requests, by origin, with the request that owns each and its final state."""
    keyed = decided.where(F.col("admission") == "ACEPTADA").select(
        "origin", replay_key(F.col("origin"), F.col("idempotency_key")).alias("idempotency_key"), F.col("seq").alias("original_seq"),
        F.when(F.col("applied"), "COMPLETADA").otherwise("RECHAZADA").alias("final_state"), F.col("settle_reason").alias("reason"))
    return keyed.where("idempotency_key is not null")


def reserved_by_day(decided: DataFrame, prior_reserved: DataFrame | None = None) -> DataFrame:
    """Cap reserved per (origin, cap_day) by accepted transfers that settled, plus what was reserved before."""
    held = decided.where((F.col("admission") == "ACEPTADA") & F.col("applied")).select("origin", "cap_day", F.col("amount").alias("reserved"))
    if prior_reserved is not None:
        held = held.unionByName(prior_reserved.select("origin", "cap_day", "reserved"))
    return held.groupBy("origin", "cap_day").agg(F.sum("reserved").cast("decimal(19,2)").alias("reserved"))


def balances_after(accounts: DataFrame, moves: DataFrame) -> DataFrame:
    """Accounts with the balance that the moves of money leave."""
    changes = moves.groupBy(F.col("account").alias("account_id")).agg(F.sum("change").alias("_change"))
    balance = (F.col("balance") + F.coalesce("_change", F.lit(0))).cast(MONEY).alias("balance")
    return accounts.join(changes, "account_id", "left").select(*[balance if c == "balance" else c for c in accounts.columns])


# --------------------------------------------------------------- both together


def account_history(withdrawals: DataFrame, requested: DataFrame, accounts: DataFrame, blocks: int | None = None) -> DataFrame:
    """Every change of a balance by withdrawals and by settled transfers (first deliveries of Requested events), which
    share one balance per account and are taken by time; withdrawals come first at the same time, then the lower seq.

    Returns account_id, ordinal (from 1 within the account), happened_at, kind, operation_seq, change and the balance after it.
    """
    operations = withdrawal_operations(plain_withdrawals(withdrawals, accounts)).unionByName(
        settlement_operations(settlement_ops(requested, accounts), F.col("received_at")))
    kind = (F.when(F.col("rank") == 0, "RETIRO").when(F.col("change") < 0, "TRANSFERENCIA_ENVIADA").otherwise("TRANSFERENCIA_RECIBIDA"))
    return with_balances(decide(operations, blocks).moves, accounts).select(
        F.col("account").alias("account_id"), "ordinal", F.col("t").alias("happened_at"), kind.alias("kind"), F.col("seq").alias("operation_seq"),
        "change", "balance")


def closing_balances(accounts: DataFrame, history: DataFrame) -> DataFrame:
    """Per account: opening balance, what was withdrawn, sent and received, and the closing balance."""
    total = lambda kind: F.sum(F.when(F.col("kind") == kind, F.abs("change")))
    sums = history.groupBy("account_id").agg(
        total("RETIRO").alias("withdrawn"), total("TRANSFERENCIA_ENVIADA").alias("sent"), total("TRANSFERENCIA_RECIBIDA").alias("received"))
    none = lambda c: F.coalesce(c, F.lit(0)).cast(MONEY)
    closing = F.col("opening") - none("withdrawn") - none("sent") + none("received")
    return accounts.select("account_id", F.col("balance").alias("opening")).join(sums, "account_id", "left").select(
        "account_id", "opening", *[none(c).alias(c) for c in ("withdrawn", "sent", "received")], closing.cast(MONEY).alias("closing"))
