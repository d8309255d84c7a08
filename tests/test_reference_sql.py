"""Each query that plain SQL can state is compared with its DuckDB reference at sf0.01."""

from __future__ import annotations

import os

import duckdb
import pytest

from pesoflow.plans import events as EV
from pesoflow.plans import feeds as FD
from pesoflow.plans import ledger as LG
from pesoflow.plans import views as VW
from pesoflow.streaming import jobs as SJ

from comparing import normalize

CASES = {
    "lenient_transactions": (FD.lenient_transactions, FD.LENIENT_TRANSACTIONS_SQL),
    "lenient_accounts": (FD.lenient_accounts, FD.LENIENT_ACCOUNTS_SQL),
    "lenient_movements": (FD.lenient_movements, FD.LENIENT_MOVEMENTS_SQL),
    "repair_feed_dates": (FD.repair_feed_dates, FD.REPAIR_FEED_DATES_SQL),
    "account_profiles": (VW.account_profiles, VW.ACCOUNT_PROFILES_SQL),
    "movement_history": (VW.movement_history, VW.MOVEMENT_HISTORY_SQL),
    "recent_movements": (VW.recent_movements, VW.RECENT_MOVEMENTS_SQL),
    "entitled_accounts": (VW.entitled_accounts, VW.ENTITLED_ACCOUNTS_SQL),
    "table_counts": (VW.table_counts, VW.TABLE_COUNTS_SQL),
    "latest_transactions": (VW.latest_transactions, VW.LATEST_TRANSACTIONS_SQL),
    "transactions_page": (VW.transactions_page, VW.TRANSACTIONS_PAGE_SQL),
    "transaction_detail": (VW.transaction_detail, VW.TRANSACTION_DETAIL_SQL),
    "account_summary": (VW.account_summary, VW.ACCOUNT_SUMMARY_SQL),
    "account_year_statement": (VW.account_year_statement, VW.ACCOUNT_YEAR_STATEMENT_SQL),
    "account_detail": (VW.account_detail, VW.ACCOUNT_DETAIL_SQL),
    "screen_withdrawals": (LG.screen_withdrawals, LG.SCREEN_WITHDRAWALS_SQL),
    "screen_transfers": (LG.screen_transfers, LG.SCREEN_TRANSFERS_SQL),
    "transfer_backlog": (EV.transfer_backlog, EV.TRANSFER_BACKLOG_SQL),
    "pending_outbox": (EV.pending_outbox, EV.PENDING_OUTBOX_SQL),
    "close_transfers": (EV.close_transfers, EV.CLOSE_TRANSFERS_SQL),
    "cap_usage": (EV.cap_usage, EV.CAP_USAGE_SQL),
    "release_caps": (EV.release_caps, EV.RELEASE_CAPS_SQL),
    "settlement_stats": (EV.settlement_stats, EV.SETTLEMENT_STATS_SQL),
    "event_counts": (EV.event_counts, EV.EVENT_COUNTS_SQL),
    "audit_log": (EV.audit_log, EV.AUDIT_LOG_SQL),
    "transfer_timeline": (EV.transfer_timeline, EV.TRANSFER_TIMELINE_SQL),
    "reconcile_states": (EV.reconcile_states, EV.RECONCILE_STATES_SQL),
    "reconstruct_state": (EV.reconstruct_state, EV.RECONSTRUCT_STATE_SQL),
    "audit_log_stream": (SJ.audit_log_stream, SJ.AUDIT_LOG_STREAM_SQL),
    "settlement_stats_stream": (SJ.settlement_stats_stream, SJ.SETTLEMENT_STATS_STREAM_SQL),
    "reconstruct_state_stream": (SJ.reconstruct_state_stream, SJ.RECONSTRUCT_STATE_STREAM_SQL),
}


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(data_dir, f)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(normalize(v) for v in r) for r in cur.fetchall()]


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    query, sql = CASES[name]
    df = query(spark, sf001)
    cols, expected = duckdb_rows(sf001, sql)
    assert df.columns == cols
    got = sorted((tuple(normalize(v) for v in r) for r in df.collect()), key=repr)
    assert got == sorted(expected, key=repr)
