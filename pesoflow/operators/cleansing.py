"""Cleansing of the three CSV feeds: strict typing with read rejects, business rules, lenient loads.

Feeds arrive as one row per physical line (`file_name`, `line_no`, `line`). Every operator here is a
narrow projection or filter over those rows, so a feed of any size streams through the scan in one
stage; the position (`file_name`, `line_no`) is the order wherever "first" or "latest" matters.

Strict loads keep every data line: a line that cannot be typed becomes a read reject whose reason is
the first failing field, in column order. Amounts are kept exactly (`amount_exact`) for the rules and
returned rounded half up to 2 places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pesoflow.functions.text import (
    parse_exact_decimal,
    parse_feed_date,
    parse_int,
    parse_long,
    split_plain,
    split_quoted,
    to_money,
    trim_ws,
)

TRANSACTION_CELLS = 4
ACCOUNT_CELLS = 5
MOVEMENT_CELLS = 5

# Transaction types the rules accept (the feed's own category words).
TRANSACTION_TYPES = ["debito", "credito"]
# Account types that accrue interest: savings and loan.
ACCOUNT_TYPES = ["ahorro", "prestamo"]
# Movement types: deposit, withdrawal, purchase.
MOVEMENT_TYPES = ["deposito", "retiro", "compra"]


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines other than the header (line 1 of each file) and comment lines starting with '#'."""
    return lines.where((F.col("line_no") != 1) & ~F.col("line").startswith("#"))


def _strict_cells(lines: DataFrame, n: int) -> DataFrame:
    data = data_lines(lines).select("file_name", "line_no", "line", split_quoted(F.col("line")).alias("_cells"))
    cols = [F.get(F.col("_cells"), i).alias(f"_c{i}") for i in range(n)]
    return data.select(
        "file_name", "line_no", "line", (F.size("_cells") == n).alias("_shape_ok"), *cols
    )


def _first_failure(shape_ok: Column, checks: list[tuple[str, Column]]) -> Column:
    reason = F.when(~shape_ok, F.lit("CELDAS"))
    for code, ok in checks:
        reason = reason.when(~ok, F.lit(code))
    return reason


def _typed(reason: Column, value: Column) -> Column:
    return F.when(reason.isNull(), value)


def parse_transactions(lines: DataFrame) -> DataFrame:
    """Strict typing of transaction lines (`id,fecha,monto,tipo`).

    Returns file_name, line_no, line, read_ok, reason, id, date, amount, amount_exact, type.
    """
    cells = _strict_cells(lines, TRANSACTION_CELLS)
    typed = cells.select(
        "file_name", "line_no", "line", "_shape_ok",
        parse_long(F.col("_c0")).alias("_id"),
        parse_feed_date(F.col("_c1")).alias("_date"),
        parse_exact_decimal(F.col("_c2")).alias("_exact"),
        F.col("_c3").alias("_type"),
    ).withColumn("_money", to_money(F.col("_exact")))
    reason = _first_failure(
        F.col("_shape_ok"),
        [("ID", F.col("_id").isNotNull()), ("FECHA", F.col("_date").isNotNull()),
         ("MONTO", F.col("_money").isNotNull())],
    )
    return typed.withColumn("reason", reason).select(
        "file_name", "line_no", "line",
        F.col("reason").isNull().alias("read_ok"), "reason",
        _typed(F.col("reason"), F.col("_id")).alias("id"),
        _typed(F.col("reason"), F.col("_date")).alias("date"),
        _typed(F.col("reason"), F.col("_money")).alias("amount"),
        _typed(F.col("reason"), F.col("_exact")).alias("amount_exact"),
        _typed(F.col("reason"), F.col("_type")).alias("type"),
    )


def parse_accounts(lines: DataFrame) -> DataFrame:
    """Strict typing of account lines (`cuenta_id,nombre,saldo,edad,tipo`); age has no range check.

    Returns file_name, line_no, line, read_ok, reason, account_id, name, balance, balance_exact, age, type.
    """
    cells = _strict_cells(lines, ACCOUNT_CELLS)
    typed = cells.select(
        "file_name", "line_no", "line", "_shape_ok",
        parse_long(F.col("_c0")).alias("_id"),
        F.col("_c1").alias("_name"),
        parse_exact_decimal(F.col("_c2")).alias("_exact"),
        parse_int(F.col("_c3")).alias("_age"),
        F.col("_c4").alias("_type"),
    ).withColumn("_money", to_money(F.col("_exact")))
    reason = _first_failure(
        F.col("_shape_ok"),
        [("ID", F.col("_id").isNotNull()), ("NOMBRE", F.col("_name").isNotNull()),
         ("SALDO", F.col("_money").isNotNull()), ("EDAD", F.col("_age").isNotNull())],
    )
    return typed.withColumn("reason", reason).select(
        "file_name", "line_no", "line",
        F.col("reason").isNull().alias("read_ok"), "reason",
        _typed(F.col("reason"), F.col("_id")).alias("account_id"),
        _typed(F.col("reason"), F.col("_name")).alias("name"),
        _typed(F.col("reason"), F.col("_money")).alias("balance"),
        _typed(F.col("reason"), F.col("_exact")).alias("balance_exact"),
        _typed(F.col("reason"), F.col("_age")).alias("age"),
        _typed(F.col("reason"), F.col("_type")).alias("type"),
    )


def parse_movements(lines: DataFrame) -> DataFrame:
    """Strict typing of movement lines (`cuenta_id,fecha,transaccion,monto,descripcion`).

    Returns file_name, line_no, line, read_ok, reason, account_id, date, type, amount, amount_exact,
    description.
    """
    cells = _strict_cells(lines, MOVEMENT_CELLS)
    typed = cells.select(
        "file_name", "line_no", "line", "_shape_ok",
        parse_long(F.col("_c0")).alias("_acct"),
        parse_feed_date(F.col("_c1")).alias("_date"),
        F.col("_c2").alias("_type"),
        parse_exact_decimal(F.col("_c3")).alias("_exact"),
        F.col("_c4").alias("_desc"),
    ).withColumn("_money", to_money(F.col("_exact")))
    reason = _first_failure(
        F.col("_shape_ok"),
        [("CUENTA", F.col("_acct").isNotNull()), ("FECHA", F.col("_date").isNotNull()),
         ("MONTO", F.col("_money").isNotNull())],
    )
    return typed.withColumn("reason", reason).select(
        "file_name", "line_no", "line",
        F.col("reason").isNull().alias("read_ok"), "reason",
        _typed(F.col("reason"), F.col("_acct")).alias("account_id"),
        _typed(F.col("reason"), F.col("_date")).alias("date"),
        _typed(F.col("reason"), F.col("_type")).alias("type"),
        _typed(F.col("reason"), F.col("_money")).alias("amount"),
        _typed(F.col("reason"), F.col("_exact")).alias("amount_exact"),
        _typed(F.col("reason"), F.col("_desc")).alias("description"),
    )


def _category(c: Column) -> Column:
    return F.lower(F.coalesce(trim_ws(c), F.lit("")))


def validate_transactions(parsed: DataFrame) -> DataFrame:
    """Rules over typed transactions: unknown type is rejected (TIPO), then an exact amount <= 0 is
    filtered (MONTO_NO_POSITIVO); the rest is kept. Read rejects are dropped.
    """
    ok = parsed.where("read_ok").withColumn("type", _category(F.col("type")))
    outcome = (
        F.when(~F.col("type").isin(TRANSACTION_TYPES), F.struct(F.lit("rejected").alias("o"), F.lit("TIPO").alias("r")))
        .when(F.col("amount_exact") <= 0, F.struct(F.lit("filtered").alias("o"), F.lit("MONTO_NO_POSITIVO").alias("r")))
        .otherwise(F.struct(F.lit("kept").alias("o"), F.lit(None).cast("string").alias("r")))
    )
    return ok.withColumn("_v", outcome).select(
        "file_name", "line_no", "line", "id", "date", "amount", "amount_exact", "type",
        F.col("_v.o").alias("outcome"), F.col("_v.r").alias("reason"),
    )


def validate_accounts(parsed: DataFrame) -> DataFrame:
    """Rules over typed accounts: exact balance < 0 is rejected (SALDO_NEGATIVO), then a type other
    than savings or loan (TIPO); the rest is kept. Age has no range check.
    """
    ok = parsed.where("read_ok").withColumn("type", _category(F.col("type")))
    reason = (
        F.when(F.col("balance_exact") < 0, F.lit("SALDO_NEGATIVO"))
        .when(~F.col("type").isin(ACCOUNT_TYPES), F.lit("TIPO"))
    )
    return ok.withColumn("reason", reason).select(
        "file_name", "line_no", "line", "account_id", "name", "balance", "balance_exact", "age", "type",
        F.when(F.col("reason").isNull(), F.lit("kept")).otherwise(F.lit("rejected")).alias("outcome"),
        "reason",
    )


def validate_movements(parsed: DataFrame) -> DataFrame:
    """Rules over typed movements: a type other than deposit, withdrawal or purchase is rejected (TIPO).

    Kept rows keep their sign and get a note: CERO, DEPOSITO_NEGATIVO or CARGO_POSITIVO.
    """
    ok = parsed.where("read_ok").withColumn("type", _category(F.col("type")))
    kept = F.col("type").isin(MOVEMENT_TYPES)
    note = (
        F.when(~kept, F.lit(None).cast("string"))
        .when(F.col("amount_exact") == 0, F.lit("CERO"))
        .when((F.col("type") == "deposito") & (F.col("amount_exact") < 0), F.lit("DEPOSITO_NEGATIVO"))
        .when(F.col("type").isin("retiro", "compra") & (F.col("amount_exact") > 0), F.lit("CARGO_POSITIVO"))
    )
    return ok.select(
        "file_name", "line_no", "line", "account_id", "date", "type", "amount", "amount_exact", "description",
        F.when(kept, F.lit("kept")).otherwise(F.lit("rejected")).alias("outcome"),
        F.when(~kept, F.lit("TIPO")).alias("reason"),
        (kept & (F.col("amount_exact") == 0)).alias("zero_amount"),
        note.alias("note"),
    )


def repair_dates(*line_tables: DataFrame) -> DataFrame:
    """Every distinct raw date cell (second comma-separated cell, quotes kept, trimmed) with its date.

    The distinct is an aggregate with a map-side combine, so repeated values collapse before the shuffle.
    """
    raws = None
    for lines in line_tables:
        cells = lines.where(F.col("line_no") != 1).select(F.split(F.col("line"), ",", -1).alias("_c"))
        raw = cells.where(F.size("_c") >= 2).select(trim_ws(F.get(F.col("_c"), 1)).alias("raw"))
        raws = raw if raws is None else raws.unionByName(raw)
    return raws.distinct().select("raw", parse_feed_date(F.col("raw")).alias("date"))


# ---------------------------------------------------------------- lenient loads


def _lenient_cells(lines: DataFrame, n: int) -> DataFrame:
    """Candidate lines of a lenient load: not line 1, not blank after trimming, at least n plain cells."""
    body = lines.where(F.col("line_no") != 1).where(trim_ws(F.col("line")) != "")
    split = body.select("file_name", "line_no", split_plain(F.col("line")).alias("_cells"))
    return split.where(F.size("_cells") >= n).select(
        "file_name", "line_no", *[F.get(F.col("_cells"), i).alias(f"_c{i}") for i in range(n)]
    )


def lenient_transaction_rows(lines: DataFrame) -> DataFrame:
    """Every candidate transaction line with `usable` telling whether the lenient rules keep it."""
    c = _lenient_cells(lines, TRANSACTION_CELLS)
    typed = c.select(
        "file_name", "line_no",
        parse_long(F.col("_c0")).alias("id"),
        parse_feed_date(F.col("_c1")).alias("date"),
        parse_exact_decimal(F.col("_c2")).alias("amount_exact"),
        _category(F.col("_c3")).alias("_t"),
    ).withColumn("amount", to_money(F.col("amount_exact")))
    usable = (
        F.col("id").isNotNull() & F.col("date").isNotNull() & F.col("amount").isNotNull()
        & (F.col("amount_exact") > 0)
    )
    return typed.select(
        "file_name", "line_no", "id", "date", "amount",
        F.when(F.col("_t").isin(TRANSACTION_TYPES), F.col("_t")).otherwise(F.lit("desconocido")).alias("type"),
        usable.alias("usable"),
    )


def lenient_account_rows(lines: DataFrame) -> DataFrame:
    """Every candidate account line with `usable`: only a bad id or balance drops a row."""
    c = _lenient_cells(lines, ACCOUNT_CELLS)
    age = parse_int(F.col("_c3"))
    kind = _category(F.col("_c4"))
    typed = c.select(
        "file_name", "line_no",
        parse_long(F.col("_c0")).alias("account_id"),
        F.col("_c1").alias("name"),
        to_money(parse_exact_decimal(F.col("_c2"))).alias("balance"),
        F.when(age.between(0, 120), age).alias("age"),
        F.when(kind.isin(ACCOUNT_TYPES), kind).otherwise(F.lit("desconocido")).alias("account_type"),
    )
    return typed.withColumn("final_balance", F.col("balance")).withColumn(
        "usable", F.col("account_id").isNotNull() & F.col("balance").isNotNull()
    )


def lenient_movement_rows(lines: DataFrame) -> DataFrame:
    """Every candidate movement line with `usable`; the type is trimmed but neither lower-cased nor checked."""
    c = _lenient_cells(lines, MOVEMENT_CELLS)
    typed = c.select(
        "file_name", "line_no",
        parse_long(F.col("_c0")).alias("account_id"),
        parse_feed_date(F.col("_c1")).alias("date"),
        F.coalesce(F.col("_c2"), F.lit("")).alias("type"),
        to_money(parse_exact_decimal(F.col("_c3"))).alias("amount"),
        F.col("_c4").alias("description"),
        F.lit(False).alias("zero_amount"),
    )
    return typed.withColumn(
        "usable", F.col("account_id").isNotNull() & F.col("date").isNotNull() & F.col("amount").isNotNull()
    )
