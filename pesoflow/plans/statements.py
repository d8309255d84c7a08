"""Named queries for interest accrual, account review and annual statements over the kept feed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pesoflow.operators import analytics as S
from pesoflow.plans import feeds as P
from pesoflow.session import new_run_dir
from pesoflow.sources.tables import TableStore, latest_per_key


def annual_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.annual_statements(P.kept_movements(spark, data_dir))


def statement_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.statement_totals(annual_statements(spark, data_dir))


def statement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of the annual report, also written as one text file."""
    store = TableStore(spark, new_run_dir(spark, "statement-report"))
    report = store.publish("report_lines", S.statement_report(annual_statements(spark, data_dir)))
    S.write_report(report, f"{store.root}/statement_report")
    return report


def accrue_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.accrue_interest(P.kept_accounts(spark, data_dir)).select(
        "file_name", "line_no", "account_id", "opening_balance", "rate", "interest", "final_balance"
    )


def flag_duplicate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.flag_duplicate_accounts(P.kept_accounts(spark, data_dir)).select(
        "file_name", "line_no", "account_id", "duplicate_of"
    )


def account_review_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    flagged = S.flag_duplicate_accounts(P.kept_accounts(spark, data_dir))
    return S.account_review_notes(flagged).select("file_name", "line_no", "account_id", "note")


def interest_accrual_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interest per account and file, over all account files; the last kept row of an account in a file counts."""
    columns = ["account_type", "opening_balance", "rate", "interest", "final_balance"]
    accrued = S.accrue_interest(P.kept_accounts(spark, data_dir)).withColumn("account_type", F.lower("type")).withColumn("_line", F.col("line_no"))
    return latest_per_key(accrued.select("file_name", "account_id", "line_no", "_line", *columns), ["file_name", "account_id"], ["_line"]).select(
        "file_name", "account_id", "line_no", *columns)
