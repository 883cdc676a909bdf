"""Star schema for reporting: a calendar and a member dimension, transaction and
listening facts, and summaries over them.

Facts find their member surrogate key by a left join on the natural key. The calendar has one
row a day for a fixed range, so it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions import day_key, parse_day, strict_int
from encore.operators.dedup import latest_by_key
from encore.operators.joins import lookup_key
from encore.operators.layout import TARGET_FILE_BYTES, cluster_by, files_for, stored_bytes
from encore.operators.quality import Rule, expect_or_drop, observe_rules, rule_counts
from encore.operators.ranking import with_row_index
from encore.plans import silver as S
from encore.session import new_workspace
from encore.sources.tables import load

CALENDAR_START = "2004-01-01"
CALENDAR_END = "2020-12-31"

DIM_MEMBER_RULES = {"registration_date_nullcheck": "registration_date IS NOT NULL"}
MEMBER_HISTORY_RULES = {"msno_nullcheck": "msno IS NOT NULL",
                        "valid_from_nullcheck": "valid_from IS NOT NULL"}
FACT_RULES = {"members_fk_isnull": "members_fk > 0"}
#: The columns that each stored table is clustered by.
CLUSTERED_BY = {
    "dim_date": ["DateInt"],
    "dim_member": ["members_sk", "member_num_nk", "registration_date"],
    "dim_member_history": ["member_num_nk", "valid_from"],
    "fact_transactions": ["transaction_date_fk", "members_fk"],
    "fact_user_logs": ["transaction_date_fk", "members_fk"],
}


def dim_date(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive."""
    days = spark.range(1).select(F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)),
                                                      F.expr("INTERVAL 1 DAY"))).alias("d"))
    d = F.col("d")
    return days.select(
        day_key(d).alias("DateInt"), d.alias("Date"), F.dayofmonth(d).alias("DayofMonth"),
        F.month(d).alias("MonthNumber"), F.date_format(d, "MMMM").alias("Month"),
        (F.year(d) * 100 + F.month(d)).cast("int").alias("YearMonthInt"), F.year(d).alias("Year"),
        F.dayofweek(d).alias("DayOfWeekNumber"), F.date_format(d, "EEEE").alias("DayofWeek"))


def dim_member_rows(members_silver: DataFrame) -> DataFrame:
    """Member dimension columns before the surrogate key; unparseable dates kept (NULL)."""
    g = F.col("gender")
    return members_silver.select(
        F.col("msno").alias("member_num_nk"), F.col("city").alias("city_cd"), F.col("bd").alias("age"),
        F.when(g.isNull(), F.lit("")).otherwise(g).alias("gender"), "registered_via",
        parse_day("registration_init_time").alias("registration_date"))


def dim_member(members_silver: DataFrame) -> DataFrame:
    """Member dimension: rows with a parsed registration date and a surrogate key from 1."""
    return _keyed_members(dim_member_rows(members_silver))


def _keyed_members(rows: DataFrame) -> DataFrame:
    """Number the rows that pass the rules; this computes and stores them."""
    keyed = with_row_index(expect_or_drop(rows, DIM_MEMBER_RULES), "members_sk", 1)
    return keyed.select("members_sk", *rows.columns)


def dated_members(members: DataFrame) -> DataFrame:
    """Member rows with the day they are valid from, NULL where the registration names no real day."""
    return members.withColumn("valid_from", parse_day("registration_init_time"))


def member_versions(members: DataFrame) -> DataFrame:
    """Every version of a member with the days on which it was valid.

    A version begins on its registration day and ends the day before the next one's; the last has
    no end. Of rows that share member and day, the one greatest in its attributes stays, so repeats
    and the order of arrival change nothing. The window holds a member's versions, one a day at most.
    """
    rows = expect_or_drop(dated_members(members), MEMBER_HISTORY_RULES).select(
        "msno", "valid_from", "city", "bd", "gender", "registered_via")
    rows = latest_by_key(rows, ["msno", "valid_from"], ["city", "bd", "gender", "registered_via"])
    until = F.date_sub(F.lead("valid_from").over(Window.partitionBy("msno").orderBy("valid_from")), 1)
    return rows.select(
        F.col("msno").alias("member_num_nk"), F.col("city").alias("city_cd"), F.col("bd").alias("age"),
        F.coalesce("gender", F.lit("")).alias("gender"), "registered_via", "valid_from",
        until.alias("valid_to"), until.isNull().alias("is_current"))


def dim_member_history(members: DataFrame) -> DataFrame:
    """The versions of all members with a surrogate key from 1."""
    versions = member_versions(members)
    return with_row_index(versions, "members_sk", 1).select("members_sk", *versions.columns)


def fact_transactions(tx_silver: DataFrame, dim: DataFrame) -> DataFrame:
    """Transaction fact with date keys, member surrogate key (0 when unknown), discount and flags."""
    f = lookup_key(tx_silver, dim, "msno", "member_num_nk", "members_sk", "members_fk")
    return f.select(
        day_key("transaction_date").alias("transaction_date_fk"),
        day_key("membership_expire_date").alias("membership_expire_date_fk"),
        "members_fk", "msno", "payment_method_id", "payment_plan_days",
        F.col("plan_list_price").cast("double").alias("plan_list_price"),
        (F.col("plan_list_price") - F.col("actual_amount_paid")).cast("int").alias("discount_applied"),
        F.col("actual_amount_paid").cast("double").alias("actual_amount_paid"),
        (F.col("is_auto_renew") != 0).alias("is_auto_renew_flag"),
        (F.col("is_cancel") != 0).alias("is_cancel_flag"),
        F.col("is_auto_renew").cast("int").alias("is_auto_renew_count"),
        F.col("is_cancel").cast("int").alias("is_cancel_count"))


def fact_user_logs(logs_silver: DataFrame, dim: DataFrame) -> DataFrame:
    """Listening fact with an integer day key, member surrogate key (0 when unknown) and
    descriptive names."""
    f = lookup_key(logs_silver, dim, "msno", "member_num_nk", "members_sk", "members_fk")
    return f.select(
        strict_int("date").alias("transaction_date_fk"), "members_fk", "msno",
        F.col("num_25").alias("Num_Songs_Less_25_Percent_SongLength"),
        F.col("num_50").alias("Num_Songs_Less_50_Percent_SongLength"),
        F.col("num_75").alias("Num_Songs_Less_75_Percent_SongLength"),
        F.col("num_985").alias("Num_Songs_Less_98_Percent_SongLength"),
        F.col("num_100").alias("Num_Songs_to_100_Percent_SongLength"),
        F.col("num_unq").alias("Unique_Songs_Played"),
        F.col("total_secs").alias("Total_Seconds_Played"))


def star_aggregate(fact: DataFrame, dim_members: DataFrame, calendar: DataFrame) -> DataFrame:
    """Transactions, revenue, discounts, cancellations and members per month and city.

    The fact is first reduced per (member key, month, member); the calendar (fixed size)
    is broadcast and the member dimension joins the reduced rows."""
    months = F.broadcast(calendar.select(F.col("DateInt").alias("transaction_date_fk"), "YearMonthInt"))
    per = (fact.join(months, "transaction_date_fk", "left")
           .groupBy("members_fk", "YearMonthInt", "msno")
           .agg(F.count(F.lit(1)).alias("_n"), F.sum("actual_amount_paid").alias("_paid"),
                F.sum("plan_list_price").alias("_list"), F.sum("discount_applied").alias("_disc"),
                F.count_if(F.col("is_cancel_flag")).alias("_canc")))
    cities = dim_members.select(F.col("members_sk").alias("members_fk"), "city_cd")
    j = per.join(cities, ["members_fk"], "left")
    return (j.groupBy("YearMonthInt", "city_cd")
            .agg(F.sum("_n").cast("bigint").alias("transactions"),
                 F.sum("_paid").alias("paid_amount"), F.sum("_list").alias("list_amount"),
                 F.sum("_disc").cast("bigint").alias("discount"),
                 F.sum("_canc").cast("bigint").alias("cancellations"),
                 F.countDistinct("msno").alias("members")))


# ---------------------------------------------------------------- batch builds


def star_inputs(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    members = S.members_silver(load(spark, tables_dir, "subscribers"))
    return {
        "members_silver": members,
        "transactions_silver": S.transactions_silver(load(spark, tables_dir, "member_transactions")),
        "user_logs_silver": S.user_logs_silver(load(spark, tables_dir, "listening_logs")),
    }


def store_table(spark: SparkSession, df: DataFrame, root: str, name: str, rules: dict[str, Rule] | None = None,
                target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Store star table ``name`` below ``root``, clustered, in files of about ``target_bytes``.

    The rows are written once as they come, which gives their real size and the rows that break
    each rule (they stay in the table), and then clustered. ``read_rule_counts`` has the counts.
    """
    checked, seen = observe_rules(df, rules or {}, name)
    checked.write.parquet(f"{root}/_staged/{name}")
    if rules:
        _store_counts(_observed_counts(spark, seen, rules, name), root, name)
    files = files_for(stored_bytes(spark, f"{root}/_staged/{name}"), target_bytes)
    cluster_by(spark.read.parquet(f"{root}/_staged/{name}"), CLUSTERED_BY[name], f"{root}/{name}", files)
    return spark.read.parquet(f"{root}/{name}")


def store_dim_member(spark: SparkSession, members_silver: DataFrame, root: str) -> DataFrame:
    """Store the member dimension; rows that break a rule are dropped and counted on the way."""
    rows, seen = observe_rules(dim_member_rows(members_silver), DIM_MEMBER_RULES, "dim_member")
    dim = _keyed_members(rows)
    _store_counts(_observed_counts(spark, seen, DIM_MEMBER_RULES, "dim_member"), root, "dim_member")
    return store_table(spark, dim, root, "dim_member")


def _observed_counts(spark: SparkSession, seen: Observation, rules: dict[str, Rule], name: str) -> DataFrame:
    """What ``rule_counts`` returns, from rows observed while they were stored."""
    counts = seen.get
    return spark.createDataFrame(
        [(name, rule, counts["rows"] - counts[f"failed_{rule}"], counts[f"failed_{rule}"]) for rule in rules],
        "dataset STRING, rule STRING, passed BIGINT, failed BIGINT")


def _store_counts(counts: DataFrame, root: str, name: str) -> None:
    counts.coalesce(1).write.parquet(f"{root}/_rule_counts/table={name}")


def read_rule_counts(spark: SparkSession, root: str) -> DataFrame:
    """(dataset, rule, passed, failed) of the star tables stored below ``root``."""
    return spark.read.parquet(f"{root}/_rule_counts").drop("table")


def dim_member_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the member dimension and return it."""
    return store_dim_member(spark, S.members_silver(load(spark, tables_dir, "subscribers")),
                            new_workspace(spark, "star"))


def dim_member_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the member history and the number of rows that each rule dropped; return the history."""
    members, root = load(spark, tables_dir, "subscribers"), new_workspace(spark, "star")
    _store_counts(rule_counts(dated_members(members), MEMBER_HISTORY_RULES, "dim_member_history"), root, "dim_member_history")
    return store_table(spark, dim_member_history(members), root, "dim_member_history")


# Without the surrogate key, which is free.
MEMBER_VERSIONS_SQL = """
WITH r AS (
  SELECT *, try_strptime(registration_init_time, '%Y%m%d')::DATE AS valid_from FROM subscribers
  WHERE msno IS NOT NULL AND regexp_full_match(registration_init_time, '[0-9]{8}')),
one AS (
  SELECT * FROM r WHERE valid_from IS NOT NULL QUALIFY row_number() OVER (
    PARTITION BY msno, valid_from ORDER BY city DESC NULLS LAST, bd DESC NULLS LAST, gender DESC NULLS LAST,
      registered_via DESC NULLS LAST) = 1)
SELECT a.msno AS member_num_nk, a.city AS city_cd, a.bd AS age, coalesce(a.gender, '') AS gender, a.registered_via,
       a.valid_from, (min(b.valid_from) - 1)::DATE AS valid_to, min(b.valid_from) IS NULL AS is_current
FROM one a LEFT JOIN one b ON a.msno = b.msno AND b.valid_from > a.valid_from GROUP BY ALL
"""


def fact_transactions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the member dimension and the transaction fact; return the fact."""
    s, root = star_inputs(spark, tables_dir), new_workspace(spark, "star")
    dim = store_dim_member(spark, s["members_silver"], root)
    return store_table(spark, fact_transactions(s["transactions_silver"], dim), root, "fact_transactions", FACT_RULES)


def fact_user_logs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the member dimension and the listening fact; return the fact."""
    s, root = star_inputs(spark, tables_dir), new_workspace(spark, "star")
    dim = store_dim_member(spark, s["members_silver"], root)
    return store_table(spark, fact_user_logs(s["user_logs_silver"], dim), root, "fact_user_logs", FACT_RULES)


def star_aggregate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = star_inputs(spark, tables_dir)
    dim = dim_member(s["members_silver"])
    return star_aggregate(fact_transactions(s["transactions_silver"], dim), dim, dim_date(spark))


def quality_report(spark: SparkSession, members: DataFrame, logs: DataFrame,
                   transactions: DataFrame) -> DataFrame:
    """Passed and failed rows for each named rule of the cleaning and star jobs.

    Whether a fact row finds its member depends on the member alone, so the facts are not built:
    their rows are counted per member, and those counts are joined with the members.
    """
    cleaned = dim_member_rows(S.members_silver(members)).select("member_num_nk", "registration_date").checkpoint()
    known = expect_or_drop(cleaned, DIM_MEMBER_RULES).select(F.col("member_num_nk").alias("msno"), F.lit(True).alias("known"))
    tx_prepared = S.TRANSACTIONS.prepare(transactions)
    parts = [
        rule_counts(members, S.MEMBERS.rules, "members"),
        rule_counts(logs, S.USER_LOGS.rules, "user_logs"),
        rule_counts(tx_prepared, S.TRANSACTIONS.rules, "transactions"),
        rule_counts(cleaned, DIM_MEMBER_RULES, "dim_member"),
        _member_counts(S.transactions_silver(transactions), known, "fact_transactions"),
        _member_counts(S.user_logs_silver(logs), known, "fact_user_logs"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _member_counts(rows: DataFrame, known: DataFrame, dataset: str) -> DataFrame:
    """How many fact rows have a known member and how many do not, as ``rule_counts`` returns it."""
    per_member = rows.groupBy("msno").agg(F.count(F.lit(1)).alias("n")).join(known, "msno", "left")

    def total(found: Column) -> Column:
        return F.coalesce(F.sum(F.when(found, F.col("n"))), F.lit(0))

    return per_member.agg(total(F.col("known")).alias("passed"), total(F.col("known").isNull()).alias("failed")).select(
        F.lit(dataset).alias("dataset"), F.lit(next(iter(FACT_RULES))).alias("rule"), "passed", "failed")


def quality_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality_report(spark, load(spark, tables_dir, "subscribers"),
                          load(spark, tables_dir, "listening_logs"),
                          load(spark, tables_dir, "member_transactions"))
