"""Batch analytics over checked feed rows: anomaly flags, daily totals, interest, review notes,
annual statements and the fixed-width statement report.

"First seen" owners are an aggregate plus a join (see `first_owner`), never a window over the
group, so a repeated (date, amount, type) or profile that holds many rows does not sort in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pesoflow.functions.text import MONEY
from pesoflow.operators.ordering import global_positions
from pesoflow.sources.tables import first_owner

HIGH_AMOUNT = 2500
# Interest rates per period: savings (ahorro) and loan (prestamo).
SAVINGS_RATE = "0.005"
LOAN_RATE = "0.015"
REPORT_WIDTH = 110


def _money_sum(c) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)


def flag_anomalies(kept: DataFrame, threshold: float = HIGH_AMOUNT) -> DataFrame:
    """Duplicate and high-amount flags on kept transactions.

    The owner of a (date, exact amount, type) is the id of its first row by (file_name, line_no);
    a row is a duplicate when its id differs from the owner. High is amount strictly above `threshold`.
    Adds owner_id, duplicate, high, anomaly, anomaly_reason.
    """
    owned = first_owner(kept, ["date", "amount_exact", "type"], "id", ["file_name", "line_no"], "owner_id")
    dup = F.col("id") != F.col("owner_id")
    high = F.col("amount_exact") > F.lit(threshold)
    reason = (
        F.when(dup & high, F.lit("DUPLICADO_Y_MONTO_ALTO"))
        .when(dup, F.lit("DUPLICADO"))
        .when(high, F.lit("MONTO_ALTO"))
    )
    return owned.withColumns(
        {"duplicate": dup, "high": high, "anomaly": dup | high, "anomaly_reason": reason}
    )


def daily_summary(stored: DataFrame) -> DataFrame:
    """Per date: debit total, credit total (every non-debit type), row count and anomaly count."""
    debit = F.col("type") == "debito"
    return stored.groupBy("date").agg(
        _money_sum(F.when(debit, F.col("amount")).otherwise(F.lit(0))).alias("debit_total"),
        _money_sum(F.when(~debit, F.col("amount")).otherwise(F.lit(0))).alias("credit_total"),
        F.count(F.lit(1)).alias("txn_count"),
        F.count_if(F.col("anomaly")).alias("anomaly_count"),
    )


def accrue_interest(kept: DataFrame, savings_rate: str = SAVINGS_RATE, loan_rate: str = LOAN_RATE) -> DataFrame:
    """One period of interest per kept account row: opening balance rounded half up to 2 places,
    interest = opening x rate rounded half up, final = opening + interest.
    """
    rate = (
        F.when(F.col("type") == "ahorro", F.lit(savings_rate).cast("decimal(9,6)"))
        .when(F.col("type") == "prestamo", F.lit(loan_rate).cast("decimal(9,6)"))
    )
    opening = F.round(F.col("balance_exact"), 2).cast(MONEY)
    out = kept.withColumn("opening_balance", opening).withColumn("rate", rate)
    out = out.withColumn("interest", F.round(F.col("opening_balance") * F.col("rate"), 2).cast(MONEY))
    return out.withColumn("final_balance", (F.col("opening_balance") + F.col("interest")).cast(MONEY))


def flag_duplicate_accounts(kept: DataFrame) -> DataFrame:
    """duplicate_of = the account that first showed this row's (name, balance, age, type), when it
    is another account; null otherwise.
    """
    owned = first_owner(
        kept.withColumn("_bal2", F.round(F.col("balance_exact"), 2)),
        ["name", "_bal2", "age", "type"], "account_id", ["file_name", "line_no"], "_owner",
    )
    return owned.withColumn(
        "duplicate_of", F.when(F.col("_owner") != F.col("account_id"), F.col("_owner"))
    ).drop("_owner", "_bal2")


def account_review_notes(flagged: DataFrame) -> DataFrame:
    """note joins, in order, DUPLICADO, SALDO_CERO and EDAD_80 with ' ; '; null when none applies."""
    parts = F.concat_ws(
        " ; ",
        F.when(F.col("duplicate_of").isNotNull(), F.lit("DUPLICADO")),
        F.when(F.round(F.col("balance_exact"), 2) == 0, F.lit("SALDO_CERO")),
        F.when(F.col("age") >= 80, F.lit("EDAD_80")),
    )
    return flagged.withColumn("note", F.nullif(parts, F.lit("")))


def annual_statements(kept: DataFrame) -> DataFrame:
    """Per account and calendar year: signed totals by type, their plain sum, row and zero counts."""
    t = F.col("type")
    amt = F.col("amount")
    return kept.groupBy("account_id", F.year("date").alias("year")).agg(
        _money_sum(F.when(t == "deposito", amt).otherwise(F.lit(0))).alias("deposit_total"),
        _money_sum(F.when(t == "retiro", amt).otherwise(F.lit(0))).alias("withdrawal_total"),
        _money_sum(F.when(t == "compra", amt).otherwise(F.lit(0))).alias("purchase_total"),
        _money_sum(amt).alias("net_sum"),
        F.count(F.lit(1)).alias("movement_count"),
        F.count_if(F.col("zero_amount")).alias("zero_count"),
    )


def statement_totals(statements: DataFrame) -> DataFrame:
    """Exactly one row: sum of net sums and of movement counts, 0 when there are no statements."""
    return statements.agg(
        _money_sum(F.col("net_sum")).alias("net_total"),
        F.coalesce(F.sum("movement_count"), F.lit(0)).cast("bigint").alias("movement_total"),
    )


_ROW_FORMAT = "%-10s %-6s %14s %14s %14s %14s %8s %10s"


def statement_report(statements: DataFrame) -> DataFrame:
    """The fixed-width audit report, one row per line: (line_no, text).

    Heading, rule, column header, rule, one line per statement sorted by account then year, rule and
    the grand total. Statement lines are numbered with distributed positions, not a global window.
    """
    spark = statements.sparkSession
    s = F.col
    body = statements.select(
        "account_id", "year",
        F.format_string(
            _ROW_FORMAT,
            s("account_id").cast("string"), s("year").cast("string"),
            s("deposit_total").cast("string"), s("withdrawal_total").cast("string"),
            s("purchase_total").cast("string"), s("net_sum").cast("string"),
            s("movement_count").cast("string"), s("zero_count").cast("string"),
        ).alias("text"),
    )
    numbered = global_positions(body, ["account_id", "year"], "_pos").select(
        (F.col("_pos") + 4).cast("int").alias("line_no"), "text"
    )
    header = spark.createDataFrame(
        [
            (1, "INFORME DE ESTADOS DE CUENTA ANUALES"),
            (2, "=" * REPORT_WIDTH),
            (3, _ROW_FORMAT % ("CUENTA", "ANIO", "DEPOSITOS", "RETIROS", "COMPRAS", "SALDO NETO", "MOVS", "EN CERO")),
            (4, "-" * REPORT_WIDTH),
        ],
        "line_no int, text string",
    )
    totals = statement_totals(statements)
    n_lines = statements.agg(F.count(F.lit(1)).alias("n"))
    footer = totals.crossJoin(n_lines).select(
        F.explode(
            F.array(
                F.struct((F.col("n") + 5).cast("int").alias("line_no"), F.lit("-" * REPORT_WIDTH).alias("text")),
                F.struct(
                    (F.col("n") + 6).cast("int").alias("line_no"),
                    F.format_string(
                        "TOTAL GENERAL -> saldo neto %s sobre %s movimientos",
                        F.col("net_total").cast("string"), F.col("movement_total").cast("string"),
                    ).alias("text"),
                ),
            )
        ).alias("l")
    ).select("l.line_no", "l.text")
    return header.unionByName(numbered).unionByName(footer)


def write_report(report: DataFrame, path: str) -> None:
    """Write the report as one UTF-8 text file, lines in order (the report is one row per account-year)."""
    report.orderBy("line_no").select("text").coalesce(1).write.mode("errorifexists").text(path)
