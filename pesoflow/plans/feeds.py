"""Named queries over the three raw feeds: strict parsing, rules, lenient loads, metrics, gate, rejects.

Each query takes the Spark session and the folder holding the input tables and returns a DataFrame
with the query's columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pesoflow.operators import analytics as A
from pesoflow.operators import cleansing as C
from pesoflow.operators import quality as Q
from pesoflow.session import new_run_dir
from pesoflow.sources.tables import TableStore, latest_per_key, read_input

TXN_LINES = "txn_lines"
ACCOUNT_LINES = "account_lines"
MOVEMENT_LINES = "movement_lines"

_POSITION = ["file_name", "line_no"]


def parsed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.parse_transactions(read_input(spark, data_dir, TXN_LINES))


def parsed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.parse_accounts(read_input(spark, data_dir, ACCOUNT_LINES))


def parsed_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.parse_movements(read_input(spark, data_dir, MOVEMENT_LINES))


def parse_transaction_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsed_transactions(spark, data_dir).select(
        "file_name", "line_no", "read_ok", "reason", "id", "date", "amount", "type"
    )


def parse_account_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsed_accounts(spark, data_dir).select(
        "file_name", "line_no", "read_ok", "reason", "account_id", "name", "balance", "age", "type"
    )


def parse_movement_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsed_movements(spark, data_dir).select(
        "file_name", "line_no", "read_ok", "reason", "account_id", "date", "type", "amount", "description"
    )


def repair_feed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.repair_dates(read_input(spark, data_dir, TXN_LINES), read_input(spark, data_dir, MOVEMENT_LINES))


def validate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.validate_transactions(parsed_transactions(spark, data_dir)).select(
        "file_name", "line_no", "id", "date", "amount", "type", "outcome", "reason"
    )


def validate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.validate_accounts(parsed_accounts(spark, data_dir)).select(
        "file_name", "line_no", "account_id", "name", "balance", "age", "type", "outcome", "reason"
    )


def validate_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.validate_movements(parsed_movements(spark, data_dir)).select(
        "file_name", "line_no", "account_id", "date", "type", "amount", "description",
        "outcome", "reason", "zero_amount", "note",
    )


def kept_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.validate_transactions(parsed_transactions(spark, data_dir)).where(F.col("outcome") == "kept")


def kept_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.validate_accounts(parsed_accounts(spark, data_dir)).where(F.col("outcome") == "kept")


def kept_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.validate_movements(parsed_movements(spark, data_dir)).where(F.col("outcome") == "kept")


def flag_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.flag_anomalies(kept_transactions(spark, data_dir)).select(
        "file_name", "line_no", "id", "owner_id", "anomaly", "anomaly_reason"
    )


# ------------------------------------------------------------------ lenient loads


def lenient_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = C.lenient_transaction_rows(read_input(spark, data_dir, TXN_LINES)).where("usable")
    return latest_per_key(rows.select("id", "file_name", "line_no", "date", "amount", "type"), ["id"], _POSITION).select(
        "id", "date", "amount", "type"
    )


def lenient_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = C.lenient_account_rows(read_input(spark, data_dir, ACCOUNT_LINES)).where("usable")
    cols = ["account_id", "name", "balance", "age", "account_type", "final_balance"]
    return latest_per_key(rows.select(*cols, *_POSITION), ["account_id"], _POSITION).select(*cols)


def lenient_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = C.lenient_movement_rows(read_input(spark, data_dir, MOVEMENT_LINES)).where("usable")
    return rows.select(
        "file_name", "line_no", "account_id", "date", "type", "amount", "description", "zero_amount"
    )


# ------------------------------------------------------------- metrics, gate, rejects


def checked_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        "transactions": Q.checked("transactions", parsed_transactions(spark, data_dir)),
        "accounts": Q.checked("accounts", parsed_accounts(spark, data_dir)),
        "movements": Q.checked("movements", parsed_movements(spark, data_dir)),
    }


def load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    checked = checked_feeds(spark, data_dir)
    return Q.load_metrics([Q.step_metrics(step, checked[step]) for step in Q.STEPS])


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.quality_gate(load_metrics(spark, data_dir), tolerance=0.75, max_rejects=None)


def all_checked(spark: SparkSession, data_dir: str) -> DataFrame:
    checked = checked_feeds(spark, data_dir)
    return checked["transactions"].unionByName(checked["accounts"]).unionByName(checked["movements"])


def reject_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which feeds degrade: rejects by day and reason over the three strict loads."""
    return Q.reject_trend(all_checked(spark, data_dir))


def reject_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejects of all three strict loads, also written as fully quoted CSV."""
    store = TableStore(spark, new_run_dir(spark, "reject-log"))
    log = store.publish("rejects", Q.reject_log(all_checked(spark, data_dir)))
    store.publish_csv("reject_log", log)
    return log


# ------------------------------------------------------ reference SQL (DuckDB)
# Each constant states a query's result in plain SQL over the input tables registered as views
# under their own names; the test suite compares the Spark query with it.

_SQL_TRIM = "' ' || chr(9)"
_SQL_INT = "'[+-]?[0-9]+'"
_SQL_DEC = "'[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'"


def _sql_date(cell: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({cell}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({cell}, '%Y-%m-%d')::DATE "
        f"WHEN regexp_full_match({cell}, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}') THEN try_strptime({cell}, '%Y/%m/%d')::DATE "
        f"WHEN regexp_full_match({cell}, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}') THEN try_strptime({cell}, '%d-%m-%Y')::DATE "
        f"WHEN regexp_full_match({cell}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN try_strptime({cell}, '%d/%m/%Y')::DATE END"
    )


def _sql_long(cell: str) -> str:
    return f"CASE WHEN regexp_full_match({cell}, {_SQL_INT}) THEN try_cast({cell} AS BIGINT) END"


def _sql_exact(cell: str) -> str:
    return f"CASE WHEN regexp_full_match({cell}, {_SQL_DEC}) THEN try_cast({cell} AS DECIMAL(38,10)) END"


def _sql_plain_cells(table: str, n: int) -> str:
    cells = ", ".join(f"nullif(trim(c[{i + 1}], {_SQL_TRIM}), '') AS c{i}" for i in range(n))
    return (
        f"SELECT file_name, line_no, {cells} FROM (SELECT file_name, line_no, string_split(line, ',') AS c "
        f"FROM {table} WHERE line_no <> 1 AND trim(line, {_SQL_TRIM}) <> '') WHERE len(c) >= {n}"
    )


LENIENT_TRANSACTION_ROWS_SQL = f"""
SELECT file_name, line_no, id, date, round(amount_exact, 2)::DECIMAL(19,2) AS amount,
       CASE WHEN t IN ('debito', 'credito') THEN t ELSE 'desconocido' END AS type
FROM (SELECT file_name, line_no, {_sql_long('c0')} AS id, {_sql_date('c1')} AS date,
             {_sql_exact('c2')} AS amount_exact, lower(coalesce(c3, '')) AS t
      FROM ({_sql_plain_cells('txn_lines', 4)}))
WHERE id IS NOT NULL AND date IS NOT NULL AND amount_exact IS NOT NULL AND amount_exact > 0
"""

LENIENT_TRANSACTIONS_SQL = f"""
SELECT id, date, amount, type FROM ({LENIENT_TRANSACTION_ROWS_SQL})
QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_name DESC, line_no DESC) = 1
"""

LENIENT_ACCOUNTS_SQL = f"""
SELECT account_id, name, balance, age, account_type, balance AS final_balance
FROM (SELECT file_name, line_no, {_sql_long('c0')} AS account_id, c1 AS name,
             round({_sql_exact('c2')}, 2)::DECIMAL(19,2) AS balance,
             CASE WHEN regexp_full_match(c3, {_SQL_INT}) AND try_cast(c3 AS INTEGER) BETWEEN 0 AND 120
                  THEN try_cast(c3 AS INTEGER) END AS age,
             CASE WHEN lower(coalesce(c4, '')) IN ('ahorro', 'prestamo') THEN lower(c4) ELSE 'desconocido' END AS account_type
      FROM ({_sql_plain_cells('account_lines', 5)}))
WHERE account_id IS NOT NULL AND balance IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY file_name DESC, line_no DESC) = 1
"""

LENIENT_MOVEMENTS_SQL = f"""
SELECT file_name, line_no, account_id, date, type, amount, description, false AS zero_amount
FROM (SELECT file_name, line_no, {_sql_long('c0')} AS account_id, {_sql_date('c1')} AS date,
             coalesce(c2, '') AS type, round({_sql_exact('c3')}, 2)::DECIMAL(19,2) AS amount, c4 AS description
      FROM ({_sql_plain_cells('movement_lines', 5)}))
WHERE account_id IS NOT NULL AND date IS NOT NULL AND amount IS NOT NULL
"""

REPAIR_FEED_DATES_SQL = f"""
SELECT raw, {_sql_date('raw')} AS date
FROM (SELECT DISTINCT trim(c[2], {_SQL_TRIM}) AS raw
      FROM (SELECT string_split(line, ',') AS c FROM txn_lines WHERE line_no <> 1
            UNION ALL SELECT string_split(line, ',') AS c FROM movement_lines WHERE line_no <> 1)
      WHERE len(c) >= 2)
"""
