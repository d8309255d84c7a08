"""Decisions that depend on everything decided before them: funds, daily caps and keys that work once.

Operations are taken in one order over all accounts. Whether one succeeds depends on what earlier ones left: the
account's balance, what its daily cap still allows, and whether an earlier success has used up its key. A transfer also
credits another account, so accounts can't be decided one by one.

Running totals give most answers without replaying anything. For every operation they say how much is left at least
and at most, whatever becomes of the earlier operations that are still open. Where both give the same answer, it is final;
each round of totals settles more, and the first open operation of all at least. Rounds begin with the accounts that have too many
operations to replay. Once no account has many open operations, those that are left are replayed account by account, until no
credit between them changes.

Accounts are spread over tasks in blocks of consecutive operations, and the totals of earlier blocks are added to a block's
own. A busy account therefore never needs one task for all its operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pesoflow.functions.text import MONEY
from pesoflow.sources.tables import staged

ORDER = ["t", "rank", "seq"]
#: What an operation is made of; see `decide`.
OPERATION = ["op_id", *ORDER, "account", "other", "amount", "opening", "once", "refusal", "cap_day", "cap", "unsettled", "binding"]
#: Operations in a block.
BLOCK = 500_000
#: Open operations of one account that a task can replay. Beyond that, rounds of totals go on while each leaves at most half.
REPLAYED = 1_000_000

_IS_OPEN = "sure_accept <> may_accept or sure_move <> may_move"
_SURE = ["sure_accept", "may_accept", "sure_move", "may_move"]


class Decided(NamedTuple):
    """`operations`: op_id, taken, accepted, moved, balance (before it) and reserved (on its day before it).

    `moves`: one row for each account that money left or reached: op_id, account, t, rank, seq, change, net (the sum of the
    account's changes up to here) and ordinal (their number).
    """
    operations: DataFrame
    moves: DataFrame


class _Legs(NamedTuple):
    rows: DataFrame          # one per operation and account, with its block
    spread: DataFrame | None  # accounts in several blocks; fewer than there are blocks


def decide(operations: DataFrame, blocks: int | None = None, replayed: int = REPLAYED) -> Decided:
    """Decide operations in the order of (t, rank, seq), each finished before the next one.

    An operation of `account` is accepted if
    1. no accepted earlier one of the account had the same `once` (null: nothing to use up),
    2. it has no `refusal`,
    3. its amount fits in what is left of `cap` on `cap_day` (null: no cap), which only operations that move money use up,
    4. the account has the funds, where it is `binding`.
    An accepted operation moves its amount to `other` (null: out of the bank) unless it has a reason in `unsettled` or the
    account lacks the funds. Funds start at `opening`; where that is null they aren't checked.

    `op_id` is unique, accounts and amounts of operations without refusal aren't null. `blocks` sets into how many blocks
    operations are dealt; by default their number follows the data. `replayed` is the number of open operations of an account
    up to which they are replayed.
    """
    number = operations.count()
    legs = _dealt(operations, blocks or 1 + number // BLOCK)
    possible = F.col("refusal").isNull()
    state = legs.rows.where("side = 0").select(
        "op_id", "account", F.lit(False).alias("sure_accept"), possible.alias("may_accept"), F.lit(False).alias("sure_move"),
        (possible & F.col("unsettled").isNull()).alias("may_move"))
    open_legs = legs.rows.where(possible)
    busy = None
    if number > replayed:
        busy = staged(open_legs.groupBy("account").count().where(F.col("count") > replayed).select("account"), "busy")
    if busy is None or busy.isEmpty():
        # Every account has few enough to replay as they are: nothing is sure before the first one.
        return _results(legs, _replayed(_to_replay(_from_nothing(open_legs)), state))

    # Rounds over the busy accounts alone: what the others send them may still arrive or not. There are few of them.
    theirs = _Legs(staged(legs.rows.join(F.broadcast(busy), "account", "left_semi"), "busy-legs"), legs.spread)
    others = state.join(F.broadcast(busy), "account", "left_anti")
    bounds, few = _narrowed(theirs, state, replayed, others)
    state = others.unionByName(bounds)
    if few:
        # All operations of the other accounts are open still, but for those that credit an account and are settled now.
        settled = bounds.where(f"not ({_IS_OPEN})").select("op_id")
        reached = staged(legs.rows.where("side = 1").join(settled, "op_id", "left_semi").select("account")
                         .unionByName(busy).distinct(), "reached")
        begun = _Legs(legs.rows.join(reached, "account", "left_semi"), legs.spread)
        fresh = _from_nothing(open_legs.join(reached, "account", "left_anti"))
        rows = _to_replay(_with_totals(begun, state).where(_IS_OPEN)).unionByName(_to_replay(fresh))
        return _results(legs, _replayed(staged(rows, "replay"), state))
    state, _ = _narrowed(legs, state, replayed)
    return _results(legs, _replayed(staged(_to_replay(_with_totals(legs, state).where(_IS_OPEN)), "replay"), state))


def _narrowed(legs: _Legs, state: DataFrame, replayed: int, others: DataFrame | None = None) -> tuple[DataFrame, bool]:
    """The state of the legs' operations after rounds of totals, and whether each account has few enough open ones to replay.

    Rounds end there, or when one leaves more than half. `others` is the state of operations that stay as they are.
    """
    left = None
    while True:
        bounds = staged(_bounded(_with_totals(legs, state)), "open")
        before = left
        left, most = bounds.where(_IS_OPEN).groupBy("account").count().agg(F.sum("count"), F.max("count")).first()
        if not left or most <= replayed or (before and 2 * left > before):
            return bounds, not left or most <= replayed
        state = bounds if others is None else others.unionByName(bounds)


def _from_nothing(open_legs: DataFrame) -> DataFrame:
    """Legs of accounts of which nothing is sure yet, with their totals."""
    return open_legs.withColumns({c: F.lit(0).cast(MONEY) for c in ("net", "held")} | {"taken": F.lit(False)})


def _dealt(operations: DataFrame, blocks: int) -> _Legs:
    """Debits (side 0) and possible credits (side 1), dealt into blocks of consecutive operations of an account."""
    debits = operations.select(*OPERATION, F.lit(0).alias("side"))
    null = {c: F.lit(None).cast(operations.schema[c].dataType).alias(c) for c in ("other", "opening", "once", "cap_day", "cap")}
    credits = operations.where("refusal is null and unsettled is null and other is not null and opening is not null").select(
        *[F.col("other").alias("account") if c == "account" else null.get(c, F.col(c)) for c in OPERATION], F.lit(1).alias("side"))
    order = ["account", *ORDER]
    both = debits.unionByName(credits)
    if blocks == 1:
        return _Legs(staged(both.withColumn("block", F.lit(0)), "legs"), None)
    rows = staged(both.repartitionByRange(blocks, *order).withColumn("block", F.spark_partition_id()), "legs")
    spread = staged(rows.groupBy("account").agg(F.min("block").alias("_a"), F.max("block").alias("_b")).where("_a < _b").select("account"), "spread")
    return _Legs(rows, None if spread.isEmpty() else F.broadcast(spread))


def _with_keys(legs: _Legs, state: DataFrame) -> DataFrame:
    """The state with taken and taking: whether an earlier operation has used the key, and whether one may have."""
    with_key = legs.rows.where("side = 0 and once is not null").select("op_id", "account", "once", F.struct(*ORDER).alias("place"))
    firsts = with_key.join(state, "op_id").groupBy("account", "once").agg(
        F.min(F.when(F.col("sure_accept"), F.col("place"))).alias("used"), F.min(F.when(F.col("may_accept"), F.col("place"))).alias("maybe"),
        F.count("*").alias("n")).where("n > 1")
    later = with_key.join(firsts, ["account", "once"]).where("maybe < place").select(
        "op_id", F.coalesce(F.col("used") < F.col("place"), F.lit(False)).alias("taken"), F.lit(True).alias("taking"))
    return state.join(later, "op_id", "left").select(
        *state.columns, *[F.coalesce(c, F.lit(False)).alias(c) for c in ("taken", "taking")])


def _or_zero(amount: Column | str) -> Column:
    return F.coalesce(amount, F.lit(0).cast(MONEY))


def _with_totals(legs: _Legs, state: DataFrame) -> DataFrame:
    """Every leg with what earlier ones of its account have moved for sure or may still move.

    net and times: sum and number of sure credits and debits; out and in_: debits and credits that are open; held and holding: sure and open
    amounts under the cap of the same day; taken and taking: an earlier operation has used the key, or may have.
    """
    rows = legs.rows.join(_with_keys(legs, state.drop("account")), "op_id")
    debit, sure, open_ = F.col("side") == 0, F.col("sure_move"), F.col("may_move") & ~F.col("sure_move")
    signed = rows.withColumn("_signed", F.when(debit, -F.col("amount")).otherwise(F.col("amount"))).withColumn("_one", F.lit(1))
    of_account = {"net": (sure, "_signed"), "times": (sure, "_one"), "out": (debit & open_, "amount"), "in_": (~debit & open_, "amount")}
    of_day = {"held": (debit & sure, "amount"), "holding": (debit & open_, "amount")}

    def running(df: DataFrame, keys: list[str], order: list[str], sums: dict[str, Column]) -> DataFrame:
        before = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        return df.select("*", *[_or_zero(F.sum(c).over(before)).alias(n) for n, c in sums.items()])

    flagged = lambda sums: {n: F.when(c, F.col(a)) for n, (c, a) in sums.items()}
    out = running(signed, ["account", "block"], ORDER, flagged(of_account))
    out = running(out, ["account", "block", "cap_day"], ORDER, flagged(of_day))
    if legs.spread is not None:
        # A few rows per account and block: the accounts here are fewer than the blocks.
        parts = staged(signed.join(legs.spread, "account").groupBy("account", "block", "cap_day").agg(
            *[_or_zero(F.sum(F.when(c, F.col(a)))).alias(n) for n, (c, a) in (of_account | of_day).items()]), "blocks")
        whole = parts.groupBy("account", "block").agg(*[F.sum(n).alias(n) for n in of_account])
        for keys, table, names in ((["account"], whole, of_account), (["account", "cap_day"], parts.where("cap_day is not null"), of_day)):
            earlier = running(table.select(*keys, "block", *[F.col(n).alias(f"_{n}") for n in names]), keys, ["block"],
                              {f"{n}_earlier": F.col(f"_{n}") for n in names}).drop(*[f"_{n}" for n in names])
            out = out.join(F.broadcast(earlier), [*keys, "block"], "left").select(
                *[(F.col(c) + _or_zero(f"{c}_earlier")).alias(c) if c in names else c for c in out.columns])
    return out


def _bounded(rows: DataFrame) -> DataFrame:
    """What is sure and what is possible for every operation, by the totals before it."""
    def verdict(taken: str, reserved: Column, funds: Column) -> tuple[Column, Column]:
        funded = F.col("opening").isNull() | (funds >= F.col("amount"))
        fits = F.col("cap_day").isNull() | (F.col("amount") <= F.col("cap") - reserved)
        accepted = F.col("refusal").isNull() & ~F.col(taken) & fits & (funded | ~F.col("binding"))
        return accepted, accepted & F.col("unsettled").isNull() & funded

    net = F.col("opening") + F.col("net")
    sure = verdict("taking", F.col("held") + F.col("holding"), net - F.col("out"))
    possible = verdict("taken", F.col("held"), net + F.col("in_"))
    false = lambda c, name: F.coalesce(c, F.lit(False)).alias(name)
    return rows.where("side = 0").select("op_id", "account", false(sure[0], "sure_accept"), false(possible[0], "may_accept"),
                                         false(sure[1], "sure_move"), false(possible[1], "may_move"))


# ------------------------------------------------------------------------ replay


def _replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Open operations of one partition, sorted by account and order, on top of what is sure before each."""
    account = day = None
    for batch in batches:
        ids, accepted, moved = [], [], []
        for row in batch.itertuples(index=False):
            if row.account != account:
                account, day, carried, reserved, used = row.account, None, 0, 0, set()
            if row.side:
                carried += row.amount if row.arrives else 0
                continue
            if row.cap_day != day:
                day, reserved = row.cap_day, 0
            funded = row.funds is None or row.funds + carried >= row.amount
            fits = row.allowed is None or row.amount + reserved <= row.allowed
            accept = not row.taken and row.once not in used and fits and (funded or not row.binding)
            move = accept and row.settles and funded
            if accept and row.once is not None:
                used.add(row.once)
            if move:
                carried -= row.amount
                reserved += row.amount
            ids.append(row.op_id)
            accepted.append(accept)
            moved.append(move)
        yield pd.DataFrame({"op_id": ids, "accepted": accepted, "moved": moved})


def _to_replay(open_rows: DataFrame) -> DataFrame:
    """What a replay needs to know of open operations, from legs with their totals."""
    return open_rows.select(
        "account", *ORDER, "side", "op_id", "amount", "once", "binding", "taken", F.col("cap_day").cast("string").alias("cap_day"),
        F.col("unsettled").isNull().alias("settles"), (F.col("opening") + F.col("net")).alias("funds"),
        (F.col("cap") - F.col("held")).alias("allowed"))


def _replayed(rows: DataFrame, state: DataFrame) -> DataFrame:
    """Decide the operations that are still open by replaying them account by account.

    A credit counts as it did in the replay before, so accounts are replayed again until none of their credits changes. The
    first open operation of all is right in the first replay, the second one in the second at the latest, and so on.
    """
    id_type = rows.schema["op_id"].dataType.simpleString()
    credits = rows.where("side = 1").select("op_id", "account")
    known, verdicts = rows.withColumn("arrives", F.lit(True)), None
    while True:
        # The bucket keeps the planner from reusing a partitioning in which an account lies in two tasks.
        dealt = known.withColumn("_bucket", F.xxhash64("account")).repartition("account", "_bucket")
        new = staged(dealt.sortWithinPartitions("account", *ORDER).select(
            "account", "side", "op_id", "amount", "once", "binding", "taken", "cap_day", "settles", "funds", "allowed", "arrives",
        ).mapInPandas(_replay, f"op_id {id_type}, accepted boolean, moved boolean"), "verdicts")
        if verdicts is None:
            verdicts = new.withColumn("changed", ~F.col("moved"))
        else:
            latest = {c: F.coalesce(c, f"_{c}") for c in ("accepted", "moved")}
            before = verdicts.select("op_id", *[F.col(c).alias(f"_{c}") for c in latest])
            verdicts = staged(before.join(new, "op_id", "left").select(
                "op_id", *[v.alias(c) for c, v in latest.items()], (latest["moved"] != F.col("_moved")).alias("changed")), "verdicts")
        touched = staged(credits.join(verdicts.where("changed"), "op_id").select("account").distinct(), "touched")
        if touched.isEmpty():
            break
        known = rows.join(touched, "account", "left_semi").join(verdicts.select("op_id", F.col("moved").alias("arrives")), "op_id")
    return staged(state.join(verdicts, "op_id", "left").select(
        "op_id", "account", *[F.coalesce("accepted" if "accept" in c else "moved", c).alias(c) for c in _SURE]), "open")


def _results(legs: _Legs, state: DataFrame) -> Decided:
    rows = staged(_with_totals(legs, state).select(
        "op_id", "account", *ORDER, "side", "amount", "taken", "sure_accept", "sure_move", "net", "times", "held",
        (F.col("opening") + F.col("net")).cast(MONEY).alias("_before")), "decided")
    operations = rows.where("side = 0").select(
        "op_id", "taken", F.col("sure_accept").alias("accepted"), F.col("sure_move").alias("moved"),
        F.col("_before").alias("balance"), F.col("held").cast(MONEY).alias("reserved"))
    change = F.when(F.col("side") == 0, -F.col("amount")).otherwise(F.col("amount"))
    moves = rows.where("sure_move").select("op_id", "account", *ORDER, change.alias("change"), (F.col("net") + change).cast(MONEY).alias("net"),
                                            (F.col("times") + 1).cast("bigint").alias("ordinal"))
    return Decided(operations, moves)
