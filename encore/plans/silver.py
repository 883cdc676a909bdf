"""Cleaning rules and keyed reduction of the three landed feeds (the silver layer).

Each feed has named not-NULL rules (rows that break one are dropped and counted) and a
key with a total order that picks the row kept per key, so the result does not depend
on arrival order, batching, repeats or replays. The same cores serve batch jobs and
the streaming jobs in :mod:`encore.streaming.silver`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions import parse_day, strict_int
from encore.operators.changes import CHANGE_TYPE
from encore.operators.dedup import by_key, latest_by_key
from encore.operators.quality import expect_or_drop


#: Folders that the stored rows of a feed are spread over, at most.
PARTS = 128
#: Whether a stored row is a batch's own or one that it replaced.
KIND = "_kind"


class Feed:
    """How one landed feed is cleaned and reduced to one row per key.

    ``apart`` is SQL over the keys. Rows are stored apart by its value, so that one load, whose rows
    mostly share few values, needs to read only a part of what is stored.
    """

    def __init__(self, name: str, columns: list[str], prepare, rules: dict[str, str],
                 keys: list[str], order: list[str], apart: str):
        self.name = name
        self.columns = columns
        self.prepare = prepare
        self.rules = rules
        self.keys = keys
        self.order = order
        self.apart = apart

    def part(self) -> Column:
        """The number of the part that a row is stored in."""
        return F.expr(f"CAST(pmod(xxhash64({self.apart}), {PARTS}) AS INT)")

    def clean(self, df: DataFrame) -> DataFrame:
        """Typed, rule-passing rows (not yet reduced)."""
        return expect_or_drop(self.prepare(df), self.rules)

    def reduce(self, df: DataFrame) -> DataFrame:
        """One row per key: greatest on ``order``, NULL losing, ties on the other columns."""
        return latest_by_key(df.select(*self.columns), self.keys, self.order)

    def reduce_with(self, df: DataFrame, extra_order: list[str]) -> DataFrame:
        """Like :meth:`reduce`, keeping ``df``'s columns, with ``extra_order`` breaking ties."""
        return latest_by_key(df, self.keys, self.order + extra_order)

    def merge(self, stored: DataFrame | None, batch: DataFrame, count: int) -> DataFrame:
        """One row per key of ``batch``, and the ``stored`` rows that these replace.

        Rows of kind "row" are the batch's own, with the change that each makes: "insert" for a new
        key, "update_postimage" where it beats the stored rows, else none. What it beats has the kind
        "change" and is its "update_preimage". One aggregation over both sides finds all of this;
        NULL keys match. ``count`` is the number of rows of both sides, which sets the number of tasks.
        """
        rest = self.order + [c for c in self.columns if c not in self.keys and c not in self.order]
        rows = batch.select(*self.columns, F.lit(True).alias("_new"))
        if stored is not None:
            rows = rows.unionByName(stored.select(*self.columns, F.lit(False).alias("_new")))
        best, new = F.struct(*rest), F.col("_new")
        sides = by_key(rows, self.keys, count).groupBy(*self.keys).agg(
            F.max(F.when(new, best)).alias("new"), F.max(F.when(~new, best)).alias("old"))
        wins = F.col("new") > F.col("old")

        def row(side: str, kind: str, change: Column) -> Column:
            return F.struct(F.lit(kind).alias(KIND), change.alias(CHANGE_TYPE), F.col(side).alias("best"))

        change = F.when(F.col("old").isNull(), "insert").when(wins, "update_postimage")
        found = F.array(row("new", "row", change), F.when(wins, row("old", "change", F.lit("update_preimage"))))
        return (sides.where("new IS NOT NULL").select(*self.keys, F.inline(F.array_compact(found)))
                .select(*[F.col(c if c in self.keys else f"best.{c}") for c in self.columns], KIND, CHANGE_TYPE))

    def silver(self, df: DataFrame, load_time: Column | None = None) -> DataFrame:
        out = self.reduce(self.clean(df))
        return out.withColumn("etl_timestamp", load_time if load_time is not None else F.current_timestamp())


def _members_prepare(df: DataFrame) -> DataFrame:
    return df


def _logs_prepare(df: DataFrame) -> DataFrame:
    return df.withColumn("num_50", strict_int("num_50"))


def _tx_prepare(df: DataFrame) -> DataFrame:
    return (df.withColumn("transaction_date", parse_day("transaction_date"))
            .withColumn("membership_expire_date", parse_day("membership_expire_date")))


MEMBERS = Feed(
    "members",
    ["msno", "city", "bd", "gender", "registered_via", "registration_init_time"],
    _members_prepare,
    {"msno_nullcheck": "msno IS NOT NULL",
     "registration_init_time_nullcheck": "registration_init_time IS NOT NULL"},
    ["msno"],
    ["registration_init_time", "city", "bd", "gender", "registered_via"],
    apart="0",  # a load's members have nothing in common, so their rows stay together
)

USER_LOGS = Feed(
    "user_logs",
    ["msno", "date", "num_25", "num_50", "num_75", "num_985", "num_100", "num_unq", "total_secs"],
    _logs_prepare,
    {"msno_nullcheck": "msno IS NOT NULL"},
    ["msno", "date"],
    ["num_25", "num_50", "num_75", "num_985", "num_100", "num_unq", "total_secs"],
    apart="substring(date, 1, 6)",
)

TRANSACTIONS = Feed(
    "transactions",
    ["msno", "payment_method_id", "payment_plan_days", "plan_list_price", "actual_amount_paid",
     "is_auto_renew", "transaction_date", "membership_expire_date", "is_cancel"],
    _tx_prepare,
    {"msno_nullcheck": "msno IS NOT NULL",
     "transaction_date_nullcheck": "transaction_date IS NOT NULL"},
    ["msno", "transaction_date", "membership_expire_date"],
    ["payment_method_id", "payment_plan_days", "plan_list_price", "actual_amount_paid",
     "is_auto_renew", "is_cancel"],
    apart="trunc(transaction_date, 'MM')",
)

FEEDS = {"members_silver": MEMBERS, "user_logs_silver": USER_LOGS, "transactions_silver": TRANSACTIONS}


def members_silver(members: DataFrame, load_time: Column | None = None) -> DataFrame:
    return MEMBERS.silver(members, load_time)


def user_logs_silver(logs: DataFrame, load_time: Column | None = None) -> DataFrame:
    return USER_LOGS.silver(logs, load_time)


def transactions_silver(transactions: DataFrame, load_time: Column | None = None) -> DataFrame:
    return TRANSACTIONS.silver(transactions, load_time)


def _latest_sql(table: str, cols: list[str], keys: list[str], order: list[str], where: str,
                select: str | None = None) -> str:
    ob = ", ".join(f"{c} DESC NULLS LAST" for c in order)
    rest = [c for c in cols if c not in keys and c not in order]
    ob += "".join(f", {c} DESC NULLS LAST" for c in rest)
    return (f"SELECT {', '.join(cols)} FROM (SELECT *, row_number() OVER (PARTITION BY "
            f"{', '.join(keys)} ORDER BY {ob}) AS rn FROM ({select or f'SELECT * FROM {table}'}) "
            f"WHERE {where}) WHERE rn = 1")


MEMBERS_SILVER_SQL = _latest_sql("subscribers", MEMBERS.columns, MEMBERS.keys, MEMBERS.order,
                                 "msno IS NOT NULL AND registration_init_time IS NOT NULL")
USER_LOGS_SILVER_SQL = _latest_sql(
    "listening_logs", USER_LOGS.columns, USER_LOGS.keys, USER_LOGS.order, "msno IS NOT NULL",
    "SELECT msno, date, num_25, CASE WHEN regexp_full_match(trim(num_50), '[+-]?[0-9]+') "
    "THEN TRY_CAST(trim(num_50) AS INTEGER) END AS num_50, num_75, num_985, num_100, num_unq, "
    "total_secs FROM listening_logs")
TRANSACTIONS_SILVER_SQL = _latest_sql(
    "member_transactions", TRANSACTIONS.columns, TRANSACTIONS.keys, TRANSACTIONS.order,
    "msno IS NOT NULL AND transaction_date IS NOT NULL",
    "SELECT msno, payment_method_id, payment_plan_days, plan_list_price, actual_amount_paid, "
    "is_auto_renew, CASE WHEN regexp_full_match(transaction_date, '[0-9]{8}') THEN "
    "try_strptime(transaction_date, '%Y%m%d')::DATE END AS transaction_date, "
    "CASE WHEN regexp_full_match(membership_expire_date, '[0-9]{8}') THEN "
    "try_strptime(membership_expire_date, '%Y%m%d')::DATE END AS membership_expire_date, "
    "is_cancel FROM member_transactions")
