"""When members were subscribed, rebuilt from what they paid and cancelled.

A transaction says until when the membership runs, and the next one replaces that. The jobs
need only each transaction day's latest expiry, so a member brings at most one row per calendar
day to the windows, however many rows the feed holds for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions import month_text
from encore.plans.silver import TRANSACTIONS, TRANSACTIONS_SILVER_SQL
from encore.plans.star import MEMBER_VERSIONS_SQL, member_versions
from encore.session import new_workspace
from encore.sources.tables import load

#: Days after the end of a membership in which a payment still counts as a renewal.
GRACE_DAYS = 30


def expiries(transactions: DataFrame) -> DataFrame:
    """The latest expiry stated on each day that a member paid or cancelled: msno, day, expiry."""
    return (TRANSACTIONS.clean(transactions).where("membership_expire_date IS NOT NULL")
            .groupBy("msno", F.col("transaction_date").alias("day"))
            .agg(F.max("membership_expire_date").alias("expiry")))


def membership_periods(transactions: DataFrame) -> DataFrame:
    """One row per unbroken run of days on which a member was subscribed.

    The expiry stated on a day holds until the member's next transaction day, whether that one
    renews the membership or cuts it short.
    """
    in_time = Window.partitionBy("msno").orderBy("day")
    spells = (expiries(transactions)
              .withColumn("last_day", F.least("expiry", F.date_sub(F.lead("day").over(in_time), 1)))
              .where("last_day >= day"))
    gap = F.coalesce(F.col("day") > F.date_add(F.lag("last_day").over(in_time), 1), F.lit(True))
    return (spells.withColumn("gap", gap)
            .withColumn("period", F.count_if("gap").over(in_time))
            .groupBy("msno", "period").agg(F.min("day").alias("start_date"), F.max("last_day").alias("end_date"))
            .drop("period"))


def membership_periods_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return membership_periods(load(spark, tables_dir, "member_transactions"))


# One row per member and day, then runs of days: the plain reading of "subscribed on that day".
MEMBERSHIP_PERIODS_SQL = f"""
WITH stated AS (
  SELECT msno, transaction_date AS day, max(membership_expire_date) AS expiry
  FROM ({TRANSACTIONS_SILVER_SQL}) WHERE membership_expire_date IS NOT NULL GROUP BY ALL),
days AS (
  SELECT msno, unnest(generate_series(min(day), greatest(min(day), max(expiry)), INTERVAL 1 DAY))::DATE AS day
  FROM stated GROUP BY msno),
active AS (
  SELECT days.msno, days.day FROM days ASOF JOIN stated ON days.msno = stated.msno AND days.day >= stated.day
  WHERE stated.expiry >= days.day)
SELECT msno, min(day) AS start_date, max(day) AS end_date FROM (
  SELECT *, day - row_number() OVER (PARTITION BY msno ORDER BY day)::INT AS run FROM active)
GROUP BY msno, run
"""


def active_members_by_month(periods: DataFrame, transactions: DataFrame) -> DataFrame:
    """Members subscribed at each month's end, and how many joined or left since the last one.

    A period adds a member in the month it starts and takes them away in the month of the first
    day after it. What remains of that per member and month is the difference between two month
    ends, so no row per day or month of a membership is needed. The months run from the first
    period to the latest transaction; the running total is a window over those few rows.
    """
    first, after = F.trunc("start_date", "MM"), F.trunc(F.date_add("end_date", 1), "MM")
    steps = F.array(F.struct(first.alias("at"), F.lit(1).alias("step")),
                    F.struct(after.alias("at"), F.lit(-1).alias("step")))
    moves = (periods.select("msno", F.inline(steps)).groupBy("msno", "at").agg(F.sum("step").alias("step"))
             .groupBy("at").agg(F.count_if(F.col("step") > 0).alias("joined"),
                                F.count_if(F.col("step") < 0).alias("left_members")))
    latest = TRANSACTIONS.clean(transactions).agg(F.trunc(F.max("transaction_date"), "MM")).scalar()
    months = periods.agg(F.trunc(F.min("start_date"), "MM").alias("first")).select(
        F.explode(F.sequence("first", latest, F.expr("INTERVAL 1 MONTH"))).alias("at"))
    so_far = Window.orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    counted = months.join(moves, "at", "left").fillna(0, ["joined", "left_members"]).withColumn(
        "active_members", F.sum(F.col("joined") - F.col("left_members")).over(so_far))
    before = F.lag("active_members").over(Window.orderBy("at"))
    return counted.select(month_text("at").alias("month"), "active_members", "joined", "left_members",
                          F.when(before > 0, F.col("left_members") / before).alias("churn_rate")).orderBy("month")


def active_members_by_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the membership periods and count members over them."""
    transactions = load(spark, tables_dir, "member_transactions")
    path = f"{new_workspace(spark, 'memberships')}/periods"
    membership_periods(transactions).write.parquet(path)
    return active_members_by_month(spark.read.parquet(path), transactions)


ACTIVE_MEMBERS_BY_MONTH_SQL = f"""
WITH periods AS ({MEMBERSHIP_PERIODS_SQL}),
months AS (
  SELECT unnest(generate_series(date_trunc('month', (SELECT min(start_date) FROM periods)),
                                date_trunc('month', max(transaction_date)), INTERVAL 1 MONTH))::DATE AS m
  FROM ({TRANSACTIONS_SILVER_SQL})),
ends AS (
  SELECT m, last_day(m) AS now, (m - 1)::DATE AS before FROM months),
counts AS (
  SELECT m, count(DISTINCT msno) FILTER (WHERE now BETWEEN start_date AND end_date) AS n
  FROM ends, periods GROUP BY m),
lost AS (
  SELECT m, count(*) AS n FROM ends, periods p
  WHERE before BETWEEN start_date AND end_date
    AND NOT EXISTS (SELECT 1 FROM periods q WHERE q.msno = p.msno AND now BETWEEN q.start_date AND q.end_date)
  GROUP BY m)
SELECT strftime(m, '%Y-%m') AS month, counts.n AS active_members,
       counts.n - coalesce(lag(counts.n) OVER w, 0) + coalesce(lost.n, 0) AS joined, coalesce(lost.n, 0) AS left_members,
       coalesce(lost.n, 0) / nullif(lag(counts.n) OVER w, 0)::DOUBLE AS churn_rate
FROM counts LEFT JOIN lost USING (m) WINDOW w AS (ORDER BY m)
"""


def monthly_churn_labels(transactions: DataFrame) -> DataFrame:
    """Every month's members whose membership runs out in it, and whether they stayed away.

    What counts is what was known when the month began: the expiry stated on the latest transaction
    day before it. A member churns unless a payment within 30 days of that expiry extends it. Months
    whose outcome lies beyond the latest transaction are left out. Due dates and payments are reduced
    to a row per member and day, so their join stays small for any member.
    """
    paid = TRANSACTIONS.reduce(TRANSACTIONS.clean(transactions))
    latest = paid.agg(F.max("transaction_date")).scalar()
    next_day = F.lead("day").over(Window.partitionBy("msno").orderBy("day"))
    due = (expiries(transactions).withColumn("next_day", next_day).withColumn("month", F.trunc("expiry", "MM"))
           .where("day < month AND (next_day IS NULL OR next_day >= month)")
           .where(F.date_add(F.last_day("month"), GRACE_DAYS) <= latest).select("msno", "month", "expiry"))
    renewals = (paid.where("is_cancel = 0").groupBy("msno", F.col("transaction_date").alias("renewed_on"))
                .agg(F.max("membership_expire_date").alias("renewed_to")))
    in_time = F.col("renewed_on").between(F.col("month"), F.date_add("expiry", GRACE_DAYS)) & (
        F.col("renewed_to") > F.col("expiry"))
    return (due.join(renewals, "msno", "left").groupBy("msno", "month", "expiry")
            .agg(F.coalesce(F.max(in_time), F.lit(False)).alias("renewed"))
            .select("msno", month_text("month").alias("label_month"), F.col("expiry").alias("due_date"),
                    F.when(F.col("renewed"), 0).otherwise(1).alias("is_churn")))


def monthly_churn_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_churn_labels(load(spark, tables_dir, "member_transactions"))


# Looks at every member in every month.
MONTHLY_CHURN_LABELS_SQL = f"""
WITH t AS ({TRANSACTIONS_SILVER_SQL}),
months AS (
  SELECT unnest(generate_series(date_trunc('month', min(transaction_date)), date_trunc('month', max(transaction_date)),
                                INTERVAL 1 MONTH))::DATE AS m, max(transaction_date) AS latest FROM t),
before AS (
  SELECT msno, m, max(transaction_date) AS day FROM t JOIN months ON transaction_date < m
  WHERE membership_expire_date IS NOT NULL AND last_day(m) + 30 <= latest GROUP BY ALL),
due AS (
  SELECT before.msno, m, max(membership_expire_date) AS due_date FROM before
  JOIN t ON t.msno = before.msno AND t.transaction_date = day GROUP BY ALL
  HAVING date_trunc('month', due_date) = m)
SELECT msno, strftime(m, '%Y-%m') AS label_month, due_date, (NOT EXISTS (
  SELECT 1 FROM t WHERE t.msno = due.msno AND is_cancel = 0 AND transaction_date BETWEEN m AND due_date + 30
    AND membership_expire_date > due_date))::INT AS is_churn
FROM due
"""


def earned_revenue(transactions: DataFrame, versions: DataFrame) -> DataFrame:
    """Revenue by the month in which it is earned and the city of the member when paying.

    An amount is spread evenly over its plan's days. Days after the month of the latest transaction
    are paid for but not yet earned; they share the month NULL. ``versions`` are the member versions
    with their valid days. Payments are added up per member, day and plan before they meet the versions.
    """
    paid = TRANSACTIONS.reduce(TRANSACTIONS.clean(transactions))
    last = F.last_day(paid.agg(F.max("transaction_date")).scalar())
    days = F.greatest(F.coalesce("payment_plan_days", F.lit(1)), F.lit(1))
    sums = (paid.where("actual_amount_paid IS NOT NULL").groupBy("msno", "transaction_date", days.alias("days"))
            .agg(F.sum("actual_amount_paid").alias("amount")))
    cities = versions.select(F.col("member_num_nk").alias("msno"), "valid_from", "valid_to", "city_cd")
    day, until = F.col("transaction_date"), F.coalesce("valid_to", F.lit("9999-12-31").cast("date"))
    placed = sums.join(cities, (sums["msno"] == cities["msno"]) & day.between(F.col("valid_from"), until), "left").select(
        "transaction_date", "days", "amount", F.col("city_cd").alias("city"))
    total = placed.groupBy("transaction_date", "days", "city").agg(F.sum("amount").alias("amount"), last.alias("last"))
    open_days = F.datediff("last", "transaction_date") + 1  # from the payment to the end of the latest month
    end = F.date_add("transaction_date", F.least("days", open_days) - 1)
    months = F.explode(F.sequence(F.trunc("transaction_date", "MM"), F.trunc(end, "MM"), F.expr("INTERVAL 1 MONTH")))
    earned = total.select("*", end.alias("end"), months.alias("month")).select(
        "month", "city", "amount", "days",
        (F.datediff(F.least(F.last_day("month"), "end"), F.greatest("month", "transaction_date")) + 1).alias("held"))
    later = total.where(F.col("days") > open_days).select(
        F.lit(None).cast("date").alias("month"), "city", "amount", "days", (F.col("days") - open_days).alias("held"))
    return (earned.union(later).groupBy(month_text("month").alias("month"), "city")
            .agg(F.sum(F.col("amount") * F.col("held") / F.col("days")).alias("earned")))


def earned_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return earned_revenue(load(spark, tables_dir, "member_transactions"),
                          member_versions(load(spark, tables_dir, "subscribers")))


# Spreads every payment over its single days.
EARNED_REVENUE_SQL = f"""
WITH t AS (
  SELECT msno, transaction_date AS d, greatest(coalesce(payment_plan_days, 1), 1) AS n, actual_amount_paid AS a
  FROM ({TRANSACTIONS_SILVER_SQL}) WHERE actual_amount_paid IS NOT NULL),
last AS (SELECT last_day(max(transaction_date)) AS l FROM ({TRANSACTIONS_SILVER_SQL})),
placed AS (
  SELECT d, n, a, city_cd AS city FROM t LEFT JOIN ({MEMBER_VERSIONS_SQL}) v
    ON v.member_num_nk = t.msno AND d >= valid_from AND (valid_to IS NULL OR d <= valid_to)),
daily AS (SELECT city, a / n AS share, unnest(generate_series(d, d + n - 1, INTERVAL 1 DAY))::DATE AS day FROM placed)
SELECT CASE WHEN day <= l THEN strftime(day, '%Y-%m') END AS month, city, sum(share) AS earned FROM daily, last GROUP BY 1, 2
"""
