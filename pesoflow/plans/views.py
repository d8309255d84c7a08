"""Named queries for the account and transaction views.

Stored accounts are `bank_accounts`; stored transactions and movements are the lenient loads of
the feeds, as the seed load writes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pesoflow.operators import views as V
from pesoflow.plans import feeds as P
from pesoflow.sources.tables import read_input

ACCOUNTS = "bank_accounts"
GRANTS = "access_grants"


def _accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, ACCOUNTS)


def account_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.account_profiles(_accounts(spark, data_dir), P.lenient_movements(spark, data_dir))


def movement_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.movement_history(_accounts(spark, data_dir), P.lenient_movements(spark, data_dir))


def recent_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.recent_movements(P.lenient_movements(spark, data_dir), n=5)


def account_year_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.account_year_statement(_accounts(spark, data_dir), P.lenient_movements(spark, data_dir), year=2024)


def account_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.account_detail(_accounts(spark, data_dir), P.lenient_movements(spark, data_dir))


def account_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.account_summary(_accounts(spark, data_dir), P.lenient_movements(spark, data_dir))


def entitled_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.entitled_accounts(read_input(spark, data_dir, GRANTS), _accounts(spark, data_dir))


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.table_counts(_accounts(spark, data_dir), P.lenient_transactions(spark, data_dir))


def latest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.latest_transactions(P.lenient_transactions(spark, data_dir), n=5)


def transaction_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    stored = P.lenient_transactions(spark, data_dir).withColumn("anomaly", F.lit(False))
    return V.transaction_detail(stored, threshold=2500)


def transactions_page(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.transactions_page(P.lenient_transactions(spark, data_dir), "2024-01-01", "2024-12-31", page=0, size=25)


# ------------------------------------------------------ reference SQL (DuckDB)

_MOVEMENTS = f"({P.LENIENT_MOVEMENTS_SQL})"
_TRANSACTIONS = f"({P.LENIENT_TRANSACTIONS_SQL})"

ACCOUNT_PROFILES_SQL = f"""
SELECT a.account_id, a.holder_name, a.balance,
       coalesce(m.n, 0)::BIGINT AS movement_count,
       coalesce(m.dep, 0)::DECIMAL(19,2) AS deposit_total,
       coalesce(m.wd, 0)::DECIMAL(19,2) AS withdrawal_total,
       coalesce(round(m.total / m.n, 2), 0)::DECIMAL(19,2) AS mean_amount
FROM bank_accounts a LEFT JOIN (
    SELECT account_id, count(*) AS n,
           sum(CASE WHEN lower(trim(type, ' ' || chr(9))) = 'deposito' THEN coalesce(amount, 0) ELSE 0 END) AS dep,
           sum(CASE WHEN lower(trim(type, ' ' || chr(9))) = 'retiro' THEN coalesce(amount, 0) ELSE 0 END) AS wd,
           sum(coalesce(amount, 0)) AS total
    FROM {_MOVEMENTS} GROUP BY account_id) m ON a.account_id = m.account_id
"""

MOVEMENT_HISTORY_SQL = f"""
SELECT account_id, row_number() OVER (PARTITION BY account_id ORDER BY date, file_name, line_no) AS ordinal,
       date, type, amount, description
FROM {_MOVEMENTS} WHERE account_id IN (SELECT account_id FROM bank_accounts)
"""

RECENT_MOVEMENTS_SQL = f"""
SELECT account_id, rank::INTEGER AS rank, date, type, amount, description FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY date DESC NULLS LAST, file_name, line_no) AS rank
    FROM {_MOVEMENTS}) WHERE rank <= 5
"""

ENTITLED_ACCOUNTS_SQL = """
SELECT g.principal, a.account_id, a.balance
FROM access_grants g JOIN bank_accounts a ON g.account_id = a.account_id
"""

TABLE_COUNTS_SQL = f"""
SELECT (SELECT count(*) FROM bank_accounts) AS accounts, (SELECT count(*) FROM {_TRANSACTIONS}) AS transactions
"""

LATEST_TRANSACTIONS_SQL = f"""
SELECT row_number() OVER (ORDER BY date DESC, id)::INTEGER AS position, id, date, amount, type
FROM {_TRANSACTIONS} ORDER BY date DESC, id LIMIT 5
"""

TRANSACTIONS_PAGE_SQL = f"""
WITH r AS (SELECT * FROM {_TRANSACTIONS} WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'),
     t AS (SELECT count(*) AS total_rows, ceil(count(*) / 25)::BIGINT AS total_pages FROM r)
SELECT p.position, p.id, p.date, p.amount, p.type, t.total_rows, t.total_pages, (1 < t.total_pages) AS has_next
FROM (SELECT row_number() OVER (ORDER BY date DESC, id) AS position, * FROM r) p, t
WHERE p.position BETWEEN 1 AND 25
"""

_PESOS = "replace(format('{:,}', abs(round({x}, 0))::BIGINT), ',', '.')"


def _sql_pesos(x: str) -> str:
    body = _PESOS.replace("{x}", x)
    return f"'$' || CASE WHEN round({x}, 0) < 0 THEN '-' ELSE '' END || {body}"


TRANSACTION_DETAIL_SQL = f"""
SELECT id, date, amount, {_sql_pesos('amount')} AS amount_text, type,
       amount > 2500 AS anomaly, type = 'desconocido' AS unknown_type
FROM {_TRANSACTIONS}
"""

_RECENT = f"""
(SELECT account_id, row_number() OVER (PARTITION BY account_id ORDER BY date DESC NULLS LAST, file_name, line_no) AS rank,
        date, type, amount, description FROM {_MOVEMENTS})
"""

ACCOUNT_SUMMARY_SQL = f"""
SELECT a.account_id, a.balance, 'CLP' AS currency,
       coalesce(r.items, []) AS last_movements
FROM bank_accounts a LEFT JOIN (
    SELECT account_id, list({{'date': date, 'amount': amount, 'type': type}} ORDER BY rank) AS items
    FROM {_RECENT} WHERE rank <= 5 GROUP BY account_id) r ON a.account_id = r.account_id
"""

ACCOUNT_YEAR_STATEMENT_SQL = f"""
SELECT a.account_id, a.holder_name, 2024 AS year,
       coalesce(m.dep, 0)::DECIMAL(19,2) AS deposit_total, coalesce(m.wd, 0)::DECIMAL(19,2) AS withdrawal_total,
       coalesce(m.pur, 0)::DECIMAL(19,2) AS purchase_total,
       (coalesce(m.dep, 0) - coalesce(m.wd, 0) - coalesce(m.pur, 0))::DECIMAL(19,2) AS net,
       coalesce(m.n, 0)::BIGINT AS movement_count, coalesce(m.items, []) AS movements
FROM bank_accounts a LEFT JOIN (
    SELECT account_id,
           sum(CASE WHEN lower(trim(type, ' ' || chr(9))) = 'deposito' THEN amount ELSE 0 END) AS dep,
           sum(CASE WHEN lower(trim(type, ' ' || chr(9))) = 'retiro' THEN amount ELSE 0 END) AS wd,
           sum(CASE WHEN lower(trim(type, ' ' || chr(9))) = 'compra' THEN amount ELSE 0 END) AS pur,
           count(*) AS n,
           list({{'date': date, 'type': type, 'amount': amount, 'description': description}}
                ORDER BY date, file_name, line_no) AS items
    FROM {_MOVEMENTS} WHERE year(date) = 2024 GROUP BY account_id) m ON a.account_id = m.account_id
"""

ACCOUNT_DETAIL_SQL = f"""
SELECT a.account_id, a.holder_name, a.account_type, a.balance,
       CASE WHEN a.balance IS NULL THEN '-' ELSE {_sql_pesos('a.balance')} END AS balance_text,
       a.age,
       CASE WHEN a.age IS NULL THEN 'sin informacion' WHEN a.age < 30 THEN 'joven'
            WHEN a.age < 60 THEN 'adulto' ELSE 'senior' END AS segment,
       p.movement_count, p.deposit_total, p.withdrawal_total, p.mean_amount,
       CASE WHEN a.account_type = 'desconocido' THEN 'TIPO_NO_CLASIFICADO'
            WHEN a.age IS NULL THEN 'EDAD_AUSENTE' END AS note,
       coalesce(r.items, []) AS recent
FROM bank_accounts a
JOIN ({ACCOUNT_PROFILES_SQL}) p ON a.account_id = p.account_id
LEFT JOIN (
    SELECT account_id, list({{'date': date, 'type': type, 'amount': amount, 'description': description}} ORDER BY rank) AS items
    FROM {_RECENT} WHERE rank <= 5 GROUP BY account_id) r ON a.account_id = r.account_id
"""
