"""Account and transaction views over whole tables; a single-account lookup is a filter on them.

Per-account figures are aggregated first (partial aggregation before the shuffle) and then joined
to the accounts, so the join sees one row per account. Top-n per account uses `row_number() <= n`,
which Spark plans as a group limit applied before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pesoflow.functions.text import MONEY, peso_text, trim_ws
from pesoflow.operators.ordering import ordinals_within
from pesoflow.sources.tables import top_n

CURRENCY = "CLP"


def _money0(c) -> F.Column:
    return F.coalesce(c, F.lit(0)).cast(MONEY)


def _kind(c: F.Column) -> F.Column:
    return F.lower(trim_ws(c))


def movement_figures(movements: DataFrame) -> DataFrame:
    """Per account: count, deposit and withdrawal totals (type trimmed, any case) and the sum of all amounts."""
    amt = F.coalesce(F.col("amount"), F.lit(0))
    kind = _kind(F.col("type"))
    return movements.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("movement_count"),
        F.sum(F.when(kind == "deposito", amt).otherwise(F.lit(0))).alias("_dep"),
        F.sum(F.when(kind == "retiro", amt).otherwise(F.lit(0))).alias("_wd"),
        F.sum(amt).alias("_sum"),
    )


def account_profiles(accounts: DataFrame, movements: DataFrame) -> DataFrame:
    """Every account with movement count, deposit and withdrawal totals and mean amount (half up)."""
    figures = movement_figures(movements)
    joined = accounts.select("account_id", "holder_name", "balance").join(figures, "account_id", "left")
    count = F.coalesce(F.col("movement_count"), F.lit(0)).cast("bigint")
    mean = F.when(count > 0, F.round(F.col("_sum") / count, 2))
    return joined.select(
        "account_id", "holder_name", "balance",
        count.alias("movement_count"),
        _money0(F.col("_dep")).alias("deposit_total"),
        _money0(F.col("_wd")).alias("withdrawal_total"),
        _money0(mean).alias("mean_amount"),
    )


def movement_history(accounts: DataFrame, movements: DataFrame) -> DataFrame:
    """Movements of accounts on file, numbered per account by date then position.

    Numbering uses range partitioning on (account, date, position), so a very busy account is
    spread over many tasks instead of one window partition.
    """
    known = movements.join(accounts.select("account_id"), "account_id", "left_semi")
    numbered = ordinals_within(
        known, ["account_id"], ["account_id", "date", "file_name", "line_no"], "ordinal"
    )
    return numbered.select("account_id", "ordinal", "date", "type", "amount", "description")


def recent_movements(movements: DataFrame, n: int = 5) -> DataFrame:
    """The n newest movements per account (null dates last, ties by position), ranked 1..n."""
    w = Window.partitionBy("account_id").orderBy(
        F.col("date").desc_nulls_last(), F.col("file_name"), F.col("line_no")
    )
    ranked = movements.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select(
        "account_id", F.col("rank").cast("int").alias("rank"), "date", "type", "amount", "description"
    )


def account_year_statement(accounts: DataFrame, movements: DataFrame, year: int = 2024) -> DataFrame:
    """Per account: the year's totals by type, net = deposits - withdrawals - purchases, count and
    the dated list (by date, then position). The year filter is a date range, so it reaches the scan.
    """
    in_year = movements.where(
        (F.col("date") >= F.lit(f"{year}-01-01").cast("date")) & (F.col("date") <= F.lit(f"{year}-12-31").cast("date"))
    )
    kind = _kind(F.col("type"))
    amt = F.col("amount")
    item = F.struct("date", "file_name", "line_no", "type", "amount", "description")
    per = in_year.groupBy("account_id").agg(
        F.sum(F.when(kind == "deposito", amt).otherwise(F.lit(0))).alias("_dep"),
        F.sum(F.when(kind == "retiro", amt).otherwise(F.lit(0))).alias("_wd"),
        F.sum(F.when(kind == "compra", amt).otherwise(F.lit(0))).alias("_pur"),
        F.count(F.lit(1)).alias("_n"),
        F.array_sort(F.collect_list(item)).alias("_items"),
    )
    j = accounts.select("account_id", "holder_name").join(per, "account_id", "left")
    dep, wd, pur = _money0(F.col("_dep")), _money0(F.col("_wd")), _money0(F.col("_pur"))
    items = F.transform(
        F.coalesce(F.col("_items"), F.array()),
        lambda x: F.struct(
            x["date"].alias("date"), x["type"].alias("type"), x["amount"].alias("amount"),
            x["description"].alias("description"),
        ),
    )
    return j.select(
        "account_id", "holder_name", F.lit(year).cast("int").alias("year"),
        dep.alias("deposit_total"), wd.alias("withdrawal_total"), pur.alias("purchase_total"),
        (dep - wd - pur).cast(MONEY).alias("net"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("movement_count"),
        items.alias("movements"),
    )


def _recent_lists(recent: DataFrame, fields: list[str]) -> DataFrame:
    """Per account, its recent rows in rank order as an array of structs of `fields` (at most n)."""
    packed = recent.groupBy("account_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", *fields))).alias("_r")
    )
    return packed.select(
        "account_id",
        F.transform("_r", lambda x: F.struct(*[x[f].alias(f) for f in fields])).alias("_list"),
    )


def account_detail(accounts: DataFrame, movements: DataFrame, n: int = 5) -> DataFrame:
    """Web account view: profile figures, recent movements, age segment, quality note, peso text."""
    profiles = account_profiles(accounts, movements)
    recent = _recent_lists(recent_movements(movements, n), ["date", "type", "amount", "description"])
    base = accounts.select("account_id", "account_type", "age").join(profiles, "account_id")
    j = base.join(recent, "account_id", "left")
    age = F.col("age")
    segment = (
        F.when(age.isNull(), F.lit("sin informacion"))
        .when(age < 30, F.lit("joven"))
        .when(age < 60, F.lit("adulto"))
        .otherwise(F.lit("senior"))
    )
    note = (
        F.when(F.col("account_type") == "desconocido", F.lit("TIPO_NO_CLASIFICADO"))
        .when(age.isNull(), F.lit("EDAD_AUSENTE"))
    )
    empty = F.array().cast("array<struct<date:date,type:string,amount:decimal(19,2),description:string>>")
    return j.select(
        "account_id", "holder_name", "account_type", "balance",
        peso_text(F.col("balance"), null_text="-").alias("balance_text"),
        "age", segment.alias("segment"), "movement_count", "deposit_total", "withdrawal_total", "mean_amount",
        note.alias("note"), F.coalesce(F.col("_list"), empty).alias("recent"),
    )


def account_summary(accounts: DataFrame, movements: DataFrame, n: int = 5) -> DataFrame:
    """Mobile/ATM summary: balance, currency and the last n (date, amount, type)."""
    recent = _recent_lists(recent_movements(movements, n), ["date", "amount", "type"])
    empty = F.array().cast("array<struct<date:date,amount:decimal(19,2),type:string>>")
    return accounts.select("account_id", "balance").join(recent, "account_id", "left").select(
        "account_id", "balance", F.lit(CURRENCY).alias("currency"),
        F.coalesce(F.col("_list"), empty).alias("last_movements"),
    )


def entitled_accounts(grants: DataFrame, accounts: DataFrame) -> DataFrame:
    """Owner-only rule: each principal sees the account row with its own account id, if on file."""
    return grants.where(F.col("account_id").isNotNull()).select("principal", "account_id").join(
        accounts.select("account_id", "balance"), "account_id"
    ).select("principal", "account_id", "balance")


def table_counts(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    a = accounts.agg(F.count(F.lit(1)).alias("accounts"))
    t = transactions.agg(F.count(F.lit(1)).alias("transactions"))
    return a.crossJoin(t)


def latest_transactions(transactions: DataFrame, n: int = 5) -> DataFrame:
    """The n newest transactions (date descending, id ascending) with position 1..n."""
    out = top_n(transactions, n, [F.col("date").desc(), F.col("id").asc()], "position")
    return out.select(F.col("position").cast("int").alias("position"), "id", "date", "amount", "type")


def transaction_detail(transactions: DataFrame, threshold: float = 2500) -> DataFrame:
    """Web transaction view: anomaly (stored flag or amount above threshold), unknown type, peso text."""
    stored_flag = F.col("anomaly") if "anomaly" in transactions.columns else F.lit(False)
    return transactions.select(
        "id", "date", "amount", peso_text(F.col("amount")).alias("amount_text"), "type",
        (F.coalesce(stored_flag, F.lit(False)) | (F.col("amount") > F.lit(threshold))).alias("anomaly"),
        (F.col("type") == "desconocido").alias("unknown_type"),
    )


def transactions_page(
    transactions: DataFrame, start: str = "2024-01-01", end: str = "2024-12-31", page: int = 0, size: int = 25
) -> DataFrame:
    """One page (zero-based) of transactions in [start, end], newest first, with totals.

    The size is clamped to 1..200. The page is a sort with offset and limit (a top-k per partition),
    and the totals are one aggregate row joined to it.
    """
    size = max(1, min(200, int(size)))
    page = max(0, int(page))
    in_range = transactions.where(
        (F.col("date") >= F.lit(start).cast("date")) & (F.col("date") <= F.lit(end).cast("date"))
    )
    totals = in_range.agg(F.count(F.lit(1)).alias("total_rows")).select(
        "total_rows", F.ceil(F.col("total_rows") / F.lit(size)).cast("bigint").alias("total_pages")
    )
    rows = top_n(in_range, size, [F.col("date").desc(), F.col("id").asc()], "position", offset=page * size)
    return rows.crossJoin(totals).select(
        F.col("position").cast("bigint").alias("position"), "id", "date", "amount", "type",
        "total_rows", "total_pages", (F.lit(page + 1) < F.col("total_pages")).alias("has_next"),
    )
