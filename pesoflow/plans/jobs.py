"""The three strict batch jobs and the lenient seed load, publishing versioned tables.

Shape of a strict job: scan the lines once and stage the typed rows as Parquet (this cuts lineage
and makes every later step restartable from files), count outcomes with one aggregate, gate, and only
then publish: reject log, metrics, the upserted or replaced tables and derived summaries. A gate
failure raises before anything is published.

Publishing writes a new version of each table (see `TableStore`), so a job never overwrites what it
reads, and an attempt that dies midway leaves no visible version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pesoflow.operators import analytics as A
from pesoflow.operators import cleansing as C
from pesoflow.operators import quality as Q
from pesoflow.plans import feeds as P
from pesoflow.session import new_run_dir
from pesoflow.sources.tables import TableStore, latest_per_key, read_input, upsert_by_key

POSITION = ["file_name", "line_no"]
# First load of the transaction table: files whose names sort before this one (first half of 2024).
SECOND_HALF_FILES = "movimientos_financieros_diarios_20240701"


def _stage_and_gate(
    store: TableStore, step: str, parsed: DataFrame, tolerance: float, max_rejects: int | None,
) -> DataFrame:
    """Stage parsed rows; count outcomes (a handful of numbers reach the driver) and gate; only when
    the gate passes publish the reject log (fully quoted CSV) and the metrics. Returns staged rows."""
    spark = parsed.sparkSession
    staged = store.publish(f"staging_{step}", parsed)
    checked = Q.checked(step, staged)
    counted = Q.load_metrics([Q.step_metrics(step, checked)]).collect()
    metrics = spark.createDataFrame(counted, Q.METRICS_SCHEMA)
    Q.enforce_gate(Q.quality_gate(metrics, tolerance, max_rejects))
    store.publish_csv(f"reject_log_{step}", Q.reject_log(checked))
    store.publish(f"load_metrics_{step}", metrics)
    return staged


# ----------------------------------------------------------------- transactions


def flagged_kept_transactions(parsed: DataFrame, threshold: float = A.HIGH_AMOUNT) -> DataFrame:
    kept = C.validate_transactions(parsed).where(F.col("outcome") == "kept")
    return A.flag_anomalies(kept, threshold).select(
        "file_name", "line_no", "id", "date", "amount", "type", "anomaly", "anomaly_reason"
    )


def upsert_transactions(store: TableStore, flagged: DataFrame) -> DataFrame:
    """Upsert flagged kept rows into the stored transactions table by id (latest position wins)."""
    stored = upsert_by_key(store.read("transactions"), flagged, ["id"], POSITION)
    return store.publish("transactions", stored)


def run_daily_transactions(
    store: TableStore, lines: DataFrame, tolerance: float = 0.75, max_rejects: int | None = None,
    threshold: float = A.HIGH_AMOUNT,
) -> DataFrame:
    """Strict load, anomaly flags, gate, transactions upsert, new daily summary; returns the summary."""
    staged = _stage_and_gate(store, "transactions", C.parse_transactions(lines), tolerance, max_rejects)
    stored = upsert_transactions(store, flagged_kept_transactions(staged, threshold))
    # Replaced as a whole: a correction may have moved the last transaction of a date to another one.
    return store.publish("daily_summary", A.daily_summary(stored))


def daily_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    store = TableStore(spark, new_run_dir(spark, "daily-transactions"))
    return run_daily_transactions(store, read_input(spark, data_dir, P.TXN_LINES))


def upsert_transactions_two_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """First load: files of the first half of 2024 into an empty table; second load: the rest."""
    store = TableStore(spark, new_run_dir(spark, "upsert-transactions"))
    flagged = flagged_kept_transactions(P.parsed_transactions(spark, data_dir))
    staged = store.publish("staging_flagged", flagged)
    upsert_transactions(store, staged.where(F.col("file_name") < SECOND_HALF_FILES))
    return upsert_transactions(store, staged.where(F.col("file_name") >= SECOND_HALF_FILES))


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    stored = upsert_transactions_two_loads(spark, data_dir)
    store = TableStore(spark, new_run_dir(spark, "daily-summary"))
    return store.publish("daily_summary", A.daily_summary(stored))


# --------------------------------------------------------------------- interest


def interest_rows(staged: DataFrame) -> DataFrame:
    """Kept account rows with interest, duplicate owner and review note, judged over all kept rows."""
    kept = C.validate_accounts(staged).where(F.col("outcome") == "kept")
    noted = A.account_review_notes(A.flag_duplicate_accounts(A.accrue_interest(kept)))
    return noted.select(
        "file_name", "line_no", "account_id", "name", "opening_balance", "age",
        F.col("type").alias("account_type"), "rate", "interest", "final_balance", "note",
    )


def run_interest(
    store: TableStore, lines: DataFrame, tolerance: float = 0.75, max_rejects: int | None = None,
) -> DataFrame:
    """Strict load, interest, notes, gate and upsert of the accounts table; returns the stored table.

    After attempts that stopped anywhere, the next one leaves the tables as a single clean run would.
    """
    staged = _stage_and_gate(store, "accounts", C.parse_accounts(lines), tolerance, max_rejects)
    rows = interest_rows(staged)
    merged = upsert_by_key(store.read("accounts"), rows, ["account_id"], POSITION)
    return store.publish("accounts", merged)


def interest_accrual_job(spark: SparkSession, data_dir: str) -> DataFrame:
    store = TableStore(spark, new_run_dir(spark, "interest"))
    return run_interest(store, read_input(spark, data_dir, P.ACCOUNT_LINES))


# ----------------------------------------------------------------------- annual


def run_annual(
    store: TableStore, lines: DataFrame, tolerance: float = 0.75, max_rejects: int | None = None
) -> DataFrame:
    """Strict load, full replacement of movements and statements, and the fixed-width report."""
    staged = _stage_and_gate(store, "movements", C.parse_movements(lines), tolerance, max_rejects)
    kept = C.validate_movements(staged).where(F.col("outcome") == "kept").select(
        "file_name", "line_no", "account_id", "date", "type", "amount", "description", "zero_amount", "note"
    )
    movements = store.publish("movements", kept)
    statements = store.publish("statements", A.annual_statements(movements))
    A.write_report(A.statement_report(statements), store._next_path("statement_report"))
    return statements


def annual_statements_job(spark: SparkSession, data_dir: str) -> DataFrame:
    store = TableStore(spark, new_run_dir(spark, "annual"))
    return run_annual(store, read_input(spark, data_dir, P.MOVEMENT_LINES))


# ------------------------------------------------------------------ lenient seed


def run_seed_load(store: TableStore, txn: DataFrame, acct: DataFrame, mov: DataFrame) -> DataFrame:
    """Seed an empty store with the lenient loads; returns candidate, loaded and dropped per feed."""
    spark = txn.sparkSession
    if store.exists("accounts") and not store.read("accounts").isEmpty():
        return spark.createDataFrame(
            [(f, 0, 0, 0) for f in ("transactions", "accounts", "movements")],
            "feed string, candidate_lines bigint, loaded bigint, dropped bigint",
        )
    t_rows = store.publish("staging_seed_transactions", C.lenient_transaction_rows(txn))
    a_rows = store.publish("staging_seed_accounts", C.lenient_account_rows(acct))
    m_rows = store.publish("staging_seed_movements", C.lenient_movement_rows(mov))
    t_cols = ["id", "date", "amount", "type"]
    a_cols = ["account_id", "name", "balance", "age", "account_type", "final_balance"]
    m_cols = ["file_name", "line_no", "account_id", "date", "type", "amount", "description", "zero_amount"]
    t = store.publish("transactions", latest_per_key(
        t_rows.where("usable").select(*t_cols, *POSITION), ["id"], POSITION).select(*t_cols))
    m = store.publish("movements", m_rows.where("usable").select(*m_cols))
    a = store.publish("accounts", latest_per_key(
        a_rows.where("usable").select(*a_cols, *POSITION), ["account_id"], POSITION).select(*a_cols))

    def counts(feed: str, rows: DataFrame, loaded: DataFrame) -> DataFrame:
        c = rows.agg(F.count(F.lit(1)).alias("candidate_lines"), F.count_if(~F.col("usable")).alias("dropped"))
        n = loaded.agg(F.count(F.lit(1)).alias("loaded"))
        return c.crossJoin(n).select(F.lit(feed).alias("feed"), "candidate_lines", "loaded", "dropped")

    return counts("transactions", t_rows, t).unionByName(counts("accounts", a_rows, a)).unionByName(
        counts("movements", m_rows, m)
    )


def lenient_seed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    store = TableStore(spark, new_run_dir(spark, "seed"))
    return run_seed_load(
        store,
        read_input(spark, data_dir, P.TXN_LINES),
        read_input(spark, data_dir, P.ACCOUNT_LINES),
        read_input(spark, data_dir, P.MOVEMENT_LINES),
    )
