"""Analyst questions over members, transactions and listening logs.

Every join of the large feeds with the member table multiplies a transaction or log
row by the member's number of member rows (the member feed may hold several rows per
member). Where the answer is an aggregate, the large side is first reduced per member
(map-side partial aggregation, so a hot member costs nothing extra) and the per-member
partials are then joined with the member rows and summed, which gives the same numbers
as joining row by row.

Each query has a DuckDB reference statement beside it (``*_SQL``) over views named
like the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions import month_text, parse_day, strict_int
from encore.plans.silver import MEMBERS, MEMBERS_SILVER_SQL
from encore.sources.tables import load

# ---------------------------------------------------------------- row counts


def table_counts(transactions: DataFrame) -> DataFrame:
    """Row count of the transactions table, every row counted."""
    return transactions.agg(F.count(F.lit(1)).alias("row_count"))


TABLE_COUNTS_SQL = "SELECT count(*)::BIGINT AS row_count FROM member_transactions"

# ---------------------------------------------------------------- paid by city


def paid_by_city(transactions: DataFrame, members: DataFrame) -> DataFrame:
    """Transactions and amount paid per member city, highest amount first."""
    per_member = (transactions.where(F.col("msno").isNotNull())
                  .groupBy("msno")
                  .agg(F.count(F.lit(1)).alias("_n"), F.sum("actual_amount_paid").alias("_paid")))
    pairs = per_member.join(members.select("msno", "city"), "msno")
    return (pairs.groupBy("city")
            .agg(F.sum("_n").cast("bigint").alias("TransactionCount"),
                 F.sum("_paid").cast("bigint").alias("PaidAmount"))
            .orderBy(F.col("PaidAmount").desc()))


PAID_BY_CITY_SQL = """
SELECT m.city, count(*)::BIGINT AS TransactionCount, sum(t.actual_amount_paid)::BIGINT AS PaidAmount
FROM member_transactions t JOIN subscribers m ON t.msno = m.msno
GROUP BY m.city ORDER BY PaidAmount DESC
"""

# ---------------------------------------------------------------- growth


def members_by_month(members: DataFrame) -> DataFrame:
    """Member rows per registration month (``y-MM``), NULL for unparseable dates."""
    return (members.select(month_text(parse_day("registration_init_time")).alias("registration_month"))
            .groupBy("registration_month").agg(F.count(F.lit(1)).alias("members"))
            .orderBy(F.col("registration_month").asc_nulls_first()))


_REG_DAY_SQL = ("CASE WHEN regexp_full_match(registration_init_time, '[0-9]{8}') "
                "THEN try_strptime(registration_init_time, '%Y%m%d')::DATE END")

MEMBERS_BY_MONTH_SQL = f"""
SELECT strftime({_REG_DAY_SQL}, '%Y-%m') AS registration_month, count(*)::BIGINT AS members
FROM subscribers GROUP BY 1 ORDER BY 1 NULLS FIRST
"""


def monthly_growth(members: DataFrame) -> DataFrame:
    """New members per month, their running total and new ÷ running total.

    The running total is an unpartitioned window over the monthly counts, one row per
    calendar month, so its single task holds at most a few hundred rows.
    """
    monthly = members_by_month(members).withColumnRenamed("members", "new_members")
    w = (Window.orderBy(F.col("registration_month").asc_nulls_first())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (monthly.withColumn("running_total", F.sum("new_members").over(w).cast("bigint"))
            .withColumn("growth", F.col("new_members").cast("double") / F.col("running_total"))
            .orderBy(F.col("registration_month").asc_nulls_first()))


MONTHLY_GROWTH_SQL = f"""
WITH m AS (
  SELECT strftime({_REG_DAY_SQL}, '%Y-%m') AS registration_month, count(*)::BIGINT AS new_members
  FROM subscribers GROUP BY 1)
SELECT registration_month, new_members,
       (sum(new_members) OVER (ORDER BY registration_month NULLS FIRST
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS running_total,
       new_members::DOUBLE / (sum(new_members) OVER (ORDER BY registration_month NULLS FIRST
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS growth
FROM m ORDER BY registration_month NULLS FIRST
"""


def members_by_year(members: DataFrame, since: int = 2010) -> DataFrame:
    """Member rows per registration year from ``since`` on; unparseable dates left out."""
    year = F.year(parse_day("registration_init_time")).cast("int")
    return (members.select(year.alias("registration_year"))
            .where(F.col("registration_year") >= since)
            .groupBy("registration_year").agg(F.count(F.lit(1)).alias("members")))


MEMBERS_BY_YEAR_SQL = f"""
SELECT year({_REG_DAY_SQL})::INT AS registration_year, count(*)::BIGINT AS members
FROM subscribers WHERE year({_REG_DAY_SQL}) >= 2010 GROUP BY 1
"""


def new_vs_old(members: DataFrame, as_of: str = "2017-04-30") -> DataFrame:
    """Members registered within the year before ``as_of`` ('new') against the rest."""
    day = parse_day("registration_init_time")
    cutoff = F.add_months(F.to_date(F.lit(as_of)), -12)
    cohort = (F.when(day.isNull(), F.lit("unknown"))
              .when(day > cutoff, F.lit("new")).otherwise(F.lit("old")))
    return (members.select(cohort.alias("cohort"), "msno").groupBy("cohort")
            .agg(F.count(F.lit(1)).alias("members"),
                 F.countDistinct("msno").alias("distinct_members")))


NEW_VS_OLD_SQL = f"""
SELECT CASE WHEN {_REG_DAY_SQL} IS NULL THEN 'unknown'
            WHEN {_REG_DAY_SQL} > DATE '2016-04-30' THEN 'new' ELSE 'old' END AS cohort,
       count(*)::BIGINT AS members, count(DISTINCT msno)::BIGINT AS distinct_members
FROM subscribers GROUP BY 1
"""

# ---------------------------------------------------------------- renewals


def _renewal_partials(transactions: DataFrame, members: DataFrame) -> DataFrame:
    """Per transaction month: pairs, cancellations, renewals and new subscriptions over
    transactions paired with each member row of the same member."""
    month = month_text(parse_day("transaction_date"))
    per = (transactions.where(F.col("msno").isNotNull())
           .groupBy("msno", month.alias("transaction_month"))
           .agg(F.count(F.lit(1)).alias("_n"),
                F.sum("is_cancel").alias("_c"),
                F.sum("is_auto_renew").alias("_r"),
                F.sum(F.when((F.col("is_cancel") == 0) & (F.col("is_auto_renew") == 0), 1)
                      .otherwise(0)).alias("_new")))
    copies = members.where(F.col("msno").isNotNull()).groupBy("msno").agg(F.count(F.lit(1)).alias("_k"))
    return (per.join(copies, "msno").groupBy("transaction_month")
            .agg(F.sum(F.col("_n") * F.col("_k")).cast("bigint").alias("transactions"),
                 F.sum(F.col("_c") * F.col("_k")).cast("bigint").alias("cancellations"),
                 F.sum(F.col("_r") * F.col("_k")).cast("bigint").alias("renewals"),
                 F.sum(F.col("_new") * F.col("_k")).cast("bigint").alias("new_subscriptions")))


def renewal_breakdown(transactions: DataFrame, members: DataFrame) -> DataFrame:
    """Cancellations, renewals and new subscriptions per transaction month."""
    return (_renewal_partials(transactions, members)
            .select("transaction_month", "cancellations", "renewals", "new_subscriptions")
            .orderBy(F.col("transaction_month").asc_nulls_first()))


_TX_DAY_SQL = ("CASE WHEN regexp_full_match(t.transaction_date, '[0-9]{8}') "
               "THEN try_strptime(t.transaction_date, '%Y%m%d')::DATE END")

RENEWAL_BREAKDOWN_SQL = f"""
SELECT strftime({_TX_DAY_SQL}, '%Y-%m') AS transaction_month,
       sum(t.is_cancel)::BIGINT AS cancellations,
       sum(t.is_auto_renew)::BIGINT AS renewals,
       sum(CASE WHEN t.is_cancel = 0 AND t.is_auto_renew = 0 THEN 1 ELSE 0 END)::BIGINT AS new_subscriptions
FROM member_transactions t JOIN subscribers m ON t.msno = m.msno
GROUP BY 1 ORDER BY 1 NULLS FIRST
"""


def renewal_rates(transactions: DataFrame, members: DataFrame) -> DataFrame:
    """The renewal breakdown as shares of the month's transactions."""
    p = _renewal_partials(transactions, members)
    n = F.col("transactions").cast("double")
    return (p.select("transaction_month", "transactions",
                     (F.col("cancellations") / n).alias("cancel_rate"),
                     (F.col("renewals") / n).alias("renewal_rate"),
                     (F.col("new_subscriptions") / n).alias("new_rate"))
            .orderBy(F.col("transaction_month").asc_nulls_first()))


RENEWAL_RATES_SQL = f"""
SELECT strftime({_TX_DAY_SQL}, '%Y-%m') AS transaction_month, count(*)::BIGINT AS transactions,
       sum(t.is_cancel) / count(*)::DOUBLE AS cancel_rate,
       sum(t.is_auto_renew) / count(*)::DOUBLE AS renewal_rate,
       sum(CASE WHEN t.is_cancel = 0 AND t.is_auto_renew = 0 THEN 1 ELSE 0 END) / count(*)::DOUBLE AS new_rate
FROM member_transactions t JOIN subscribers m ON t.msno = m.msno
GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

# ---------------------------------------------------------------- distributions


def payment_distribution(transactions: DataFrame, members: DataFrame) -> DataFrame:
    """One row per (transaction, member row) pair: the member's city and the amount paid."""
    tx = transactions.select("msno", F.col("actual_amount_paid").cast("int").alias("amount_paid"))
    return tx.join(members.select("msno", "city"), ["msno"], "inner") \
        .select("city", "amount_paid")


PAYMENT_DISTRIBUTION_SQL = """
SELECT m.city, t.actual_amount_paid::INT AS amount_paid
FROM member_transactions t JOIN subscribers m ON t.msno = m.msno
"""


def _listening_time() -> F.Column:
    """``total_secs`` truncated toward zero to INT, NULL outside the INT range."""
    return F.col("total_secs").try_cast("int")


def listening_distribution(logs: DataFrame, members: DataFrame, max_secs: float = 50000) -> DataFrame:
    """One row per (log row below ``max_secs``, member row) pair: city and listening time."""
    short = logs.where(F.col("total_secs") < max_secs).select("msno", _listening_time().alias("listening_time"))
    return short.join(members.select("msno", "city"), ["msno"], "inner") \
        .select("city", "listening_time")


LISTENING_DISTRIBUTION_SQL = """
SELECT m.city, TRY_CAST(trunc(l.total_secs) AS INTEGER) AS listening_time
FROM listening_logs l JOIN subscribers m ON l.msno = m.msno
WHERE l.total_secs < 50000
"""


def box_stats(transactions: DataFrame, members: DataFrame) -> DataFrame:
    """Exact minimum, quartiles (linear interpolation) and maximum of amount paid per city.

    Transactions are first counted per (member, amount); the counts, times the member's
    rows, are the frequencies of an exact weighted percentile, so no pair row is built.
    """
    per = (transactions.where(F.col("msno").isNotNull() & F.col("actual_amount_paid").isNotNull())
           .groupBy("msno", F.col("actual_amount_paid").cast("int").alias("amount"))
           .agg(F.count(F.lit(1)).alias("_n")))
    weighted = (per.join(members.select("msno", "city"), "msno")
                .groupBy("city", "amount").agg(F.sum("_n").alias("_w")))
    q = F.percentile(F.col("amount"), [0.25, 0.5, 0.75], F.col("_w"))
    return (weighted.groupBy("city")
            .agg(F.sum("_w").cast("bigint").alias("n"), F.min("amount").alias("min_amount"),
                 q.alias("_q"), F.max("amount").alias("max_amount"))
            .select("city", "n", "min_amount",
                    F.col("_q")[0].cast("double").alias("q1"),
                    F.col("_q")[1].cast("double").alias("median"),
                    F.col("_q")[2].cast("double").alias("q3"), "max_amount"))


BOX_STATS_SQL = """
SELECT m.city, count(t.actual_amount_paid)::BIGINT AS n, min(t.actual_amount_paid)::INT AS min_amount,
       quantile_cont(t.actual_amount_paid, 0.25)::DOUBLE AS q1,
       quantile_cont(t.actual_amount_paid, 0.5)::DOUBLE AS median,
       quantile_cont(t.actual_amount_paid, 0.75)::DOUBLE AS q3,
       max(t.actual_amount_paid)::INT AS max_amount
FROM member_transactions t JOIN subscribers m ON t.msno = m.msno
WHERE t.actual_amount_paid IS NOT NULL
GROUP BY m.city
"""


def box_stats_approx(transactions: DataFrame, members: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Box-plot numbers per city with approximate quartiles (rank error about n / accuracy).

    Uses a mergeable quantile sketch, so memory per city stays bounded however many
    distinct amounts a city has; count, minimum and maximum stay exact.
    """
    rows = payment_distribution(transactions, members).where(F.col("amount_paid").isNotNull())
    # The sketch returns the value at or above a rank. The lower quartile is taken from the other
    # end, so that in small groups it errs towards the nearest rank as the upper one does.
    q = F.array(-F.percentile_approx(-F.col("amount_paid"), 0.75, accuracy),
                F.percentile_approx("amount_paid", 0.5, accuracy), F.percentile_approx("amount_paid", 0.75, accuracy))
    return (rows.groupBy("city")
            .agg(F.count(F.lit(1)).alias("n"), F.min("amount_paid").alias("min_amount"),
                 q.alias("_q"), F.max("amount_paid").alias("max_amount"))
            .select("city", "n", "min_amount", F.col("_q")[0].alias("q1"),
                    F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"), "max_amount"))


def listening_histogram(logs: DataFrame, members: DataFrame, bin_width: int = 1000,
                        max_secs: float = 50000) -> DataFrame:
    """Rows per city and ``bin_width``-second bin of listening time below ``max_secs``."""
    lt = _listening_time()
    per = (logs.where((F.col("total_secs") < max_secs) & F.col("msno").isNotNull())
           .select("msno", lt.alias("lt")).where(F.col("lt").isNotNull())
           .groupBy("msno", (F.floor(F.col("lt") / bin_width) * bin_width).cast("bigint").alias("bin_start"))
           .agg(F.count(F.lit(1)).alias("_n")))
    return (per.join(members.select("msno", "city"), "msno")
            .groupBy("city", "bin_start").agg(F.sum("_n").cast("bigint").alias("rows")))


LISTENING_HISTOGRAM_SQL = """
SELECT m.city, (floor(TRY_CAST(trunc(l.total_secs) AS INTEGER) / 1000) * 1000)::BIGINT AS bin_start,
       count(*)::BIGINT AS rows
FROM listening_logs l JOIN subscribers m ON l.msno = m.msno
WHERE l.total_secs < 50000 AND TRY_CAST(trunc(l.total_secs) AS INTEGER) IS NOT NULL
GROUP BY 1, 2
"""

# ---------------------------------------------------------------- listening


def tenure_vs_listening(logs: DataFrame, members: DataFrame, transactions: DataFrame) -> DataFrame:
    """Mean listening seconds per (member, cancel flag, days since registration).

    Registrations and cancel flags are joined first (a few rows per member), so the listening
    days are sorted for one join and held by one aggregation."""
    per_day = (logs.where(F.col("msno").isNotNull())
               .groupBy("msno", "date")
               .agg(F.sum("total_secs").alias("_s"), F.count("total_secs").alias("_c")))
    reg = members.where(F.col("msno").isNotNull()).select(
        "msno", parse_day("registration_init_time").alias("_reg"))
    churn_pairs = (transactions.where(F.col("msno").isNotNull())
                   .select("msno", F.col("is_cancel").alias("churned")).distinct())
    return (per_day.join(reg.join(churn_pairs, "msno"), "msno")
            .withColumn("days_subscriber", F.datediff(parse_day("date"), F.col("_reg")).cast("int"))
            .groupBy("msno", "churned", "days_subscriber")
            .agg(F.sum("_s").alias("_s"), F.sum("_c").alias("_c"))
            .select("msno", "churned", "days_subscriber",
                    F.when(F.col("_c") > 0, F.col("_s") / F.col("_c")).alias("daily_listen_time")))


TENURE_VS_LISTENING_SQL = """
WITH churn AS (SELECT DISTINCT msno, is_cancel FROM member_transactions WHERE msno IS NOT NULL)
SELECT l.msno, c.is_cancel AS churned,
       (CASE WHEN regexp_full_match(l.date, '[0-9]{8}') THEN try_strptime(l.date, '%Y%m%d')::DATE END
        - CASE WHEN regexp_full_match(m.registration_init_time, '[0-9]{8}')
               THEN try_strptime(m.registration_init_time, '%Y%m%d')::DATE END)::INT AS days_subscriber,
       avg(l.total_secs) AS daily_listen_time
FROM listening_logs l JOIN subscribers m ON l.msno = m.msno JOIN churn c ON l.msno = c.msno
GROUP BY 1, 2, 3
"""


def listening_by_gender(logs: DataFrame, members: DataFrame) -> DataFrame:
    """Share of songs per completion band and mean seconds played, per stored gender."""
    bands = ["num_25", "num_50", "num_75", "num_985", "num_100"]
    cols = {b: (strict_int(b) if b == "num_50" else F.col(b)) for b in bands}
    complete = cols["num_25"].isNotNull()
    for b in bands[1:]:
        complete = complete & cols[b].isNotNull()
    per = (logs.where(F.col("msno").isNotNull()).groupBy("msno")
           .agg(F.count(F.lit(1)).alias("_rows"),
                *[F.sum(F.when(complete, cols[b])).alias(f"_{b}") for b in bands],
                F.sum("total_secs").alias("_secs"), F.count("total_secs").alias("_nsecs")))
    g = (per.join(members.select("msno", "gender"), "msno").groupBy("gender")
         .agg(F.sum("_rows").cast("bigint").alias("rows"),
              *[F.sum(f"_{b}").alias(f"_{b}") for b in bands],
              F.sum("_secs").alias("_secs"), F.sum("_nsecs").alias("_nsecs")))
    total = sum((F.col(f"_{b}") for b in bands[1:]), F.col("_num_25"))
    shares = [F.when(total != 0, F.col(f"_{b}").cast("double") / total)
              .alias("share_" + b.split("_")[1]) for b in bands]
    return g.select("gender", "rows", *shares,
                    F.when(F.col("_nsecs") > 0, F.col("_secs") / F.col("_nsecs")).alias("mean_secs"))


_N50_SQL = ("CASE WHEN regexp_full_match(trim(l.num_50), '[+-]?[0-9]+') "
            "THEN TRY_CAST(trim(l.num_50) AS INTEGER) END")

LISTENING_BY_GENDER_SQL = f"""
WITH p AS (
  SELECT m.gender, l.num_25, {_N50_SQL} AS n50, l.num_75, l.num_985, l.num_100, l.total_secs
  FROM listening_logs l JOIN subscribers m ON l.msno = m.msno),
c AS (
  SELECT gender, count(*)::BIGINT AS rows,
    sum(CASE WHEN num_25 IS NOT NULL AND n50 IS NOT NULL AND num_75 IS NOT NULL AND num_985 IS NOT NULL AND num_100 IS NOT NULL THEN num_25 END)::DOUBLE AS s25,
    sum(CASE WHEN num_25 IS NOT NULL AND n50 IS NOT NULL AND num_75 IS NOT NULL AND num_985 IS NOT NULL AND num_100 IS NOT NULL THEN n50 END)::DOUBLE AS s50,
    sum(CASE WHEN num_25 IS NOT NULL AND n50 IS NOT NULL AND num_75 IS NOT NULL AND num_985 IS NOT NULL AND num_100 IS NOT NULL THEN num_75 END)::DOUBLE AS s75,
    sum(CASE WHEN num_25 IS NOT NULL AND n50 IS NOT NULL AND num_75 IS NOT NULL AND num_985 IS NOT NULL AND num_100 IS NOT NULL THEN num_985 END)::DOUBLE AS s985,
    sum(CASE WHEN num_25 IS NOT NULL AND n50 IS NOT NULL AND num_75 IS NOT NULL AND num_985 IS NOT NULL AND num_100 IS NOT NULL THEN num_100 END)::DOUBLE AS s100,
    avg(total_secs) AS mean_secs
  FROM p GROUP BY gender)
SELECT gender, rows,
  CASE WHEN s25 + s50 + s75 + s985 + s100 <> 0 THEN s25 / (s25 + s50 + s75 + s985 + s100) END AS share_25,
  CASE WHEN s25 + s50 + s75 + s985 + s100 <> 0 THEN s50 / (s25 + s50 + s75 + s985 + s100) END AS share_50,
  CASE WHEN s25 + s50 + s75 + s985 + s100 <> 0 THEN s75 / (s25 + s50 + s75 + s985 + s100) END AS share_75,
  CASE WHEN s25 + s50 + s75 + s985 + s100 <> 0 THEN s985 / (s25 + s50 + s75 + s985 + s100) END AS share_985,
  CASE WHEN s25 + s50 + s75 + s985 + s100 <> 0 THEN s100 / (s25 + s50 + s75 + s985 + s100) END AS share_100,
  mean_secs
FROM c
"""


def sample_rows(transactions: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` transaction rows, for a quick hand-off to a consumer."""
    return transactions.limit(n)


# ---------------------------------------------------------------- jobs over a folder of tables


def _tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [load(spark, tables_dir, n) for n in names]


def table_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_counts(*_tables(spark, tables_dir, "member_transactions"))


def paid_by_city_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return paid_by_city(*_tables(spark, tables_dir, "member_transactions", "subscribers"))


def members_by_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return members_by_month(*_tables(spark, tables_dir, "subscribers"))


def monthly_growth_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_growth(*_tables(spark, tables_dir, "subscribers"))


def members_by_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return members_by_year(*_tables(spark, tables_dir, "subscribers"))


def new_vs_old_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return new_vs_old(*_tables(spark, tables_dir, "subscribers"))


def renewal_breakdown_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return renewal_breakdown(*_tables(spark, tables_dir, "member_transactions", "subscribers"))


def renewal_rates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return renewal_rates(*_tables(spark, tables_dir, "member_transactions", "subscribers"))


def payment_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payment_distribution(*_tables(spark, tables_dir, "member_transactions", "subscribers"))


def listening_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listening_distribution(*_tables(spark, tables_dir, "listening_logs", "subscribers"))


def box_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return box_stats(*_tables(spark, tables_dir, "member_transactions", "subscribers"))


def box_stats_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return box_stats_approx(*_tables(spark, tables_dir, "member_transactions", "subscribers"))


def listening_histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listening_histogram(*_tables(spark, tables_dir, "listening_logs", "subscribers"))


def tenure_vs_listening_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tenure_vs_listening(*_tables(spark, tables_dir, "listening_logs", "subscribers",
                                        "member_transactions"))


def listening_by_gender_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listening_by_gender(*_tables(spark, tables_dir, "listening_logs", "subscribers"))


def sample_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sample_rows(*_tables(spark, tables_dir, "member_transactions"))


# ---------------------------------------------------------------- churn segments


def churn_by_segment(labels: DataFrame, members: DataFrame) -> DataFrame:
    """Churn share per city and sign-up channel, over every label of a member, using the
    member's most recently landed record (ties by the profile columns, NULL losing).

    Labels are reduced per member first, so the join carries one row per member."""
    from encore.plans.history import latest_member_rows

    current = latest_member_rows(members.where(F.col("msno").isNotNull())).select("msno", "city", "registered_via")
    per = (labels.where(F.col("msno").isNotNull() & F.col("is_churn").isNotNull())
           .groupBy("msno").agg(F.count(F.lit(1)).alias("_n"), F.sum("is_churn").alias("_c")))
    return (per.join(current, "msno").groupBy("city", "registered_via")
            .agg(F.sum("_n").cast("bigint").alias("labelled"), F.sum("_c").cast("bigint").alias("churned"))
            .withColumn("churn_rate", F.col("churned") / F.col("labelled")))


def churn_by_segment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return churn_by_segment(*_tables(spark, tables_dir, "churn_labels", "subscribers"))


CHURN_BY_SEGMENT_SQL = """
WITH cur AS (
  SELECT msno, city, registered_via FROM (
    SELECT *, row_number() OVER (PARTITION BY msno ORDER BY landed_at DESC NULLS LAST,
        registration_init_time DESC NULLS LAST, city DESC NULLS LAST, bd DESC NULLS LAST,
        gender DESC NULLS LAST, registered_via DESC NULLS LAST) AS rn
    FROM subscribers WHERE msno IS NOT NULL) WHERE rn = 1)
SELECT cur.city, cur.registered_via, count(*)::BIGINT AS labelled, sum(c.is_churn)::BIGINT AS churned,
       sum(c.is_churn) / count(*)::DOUBLE AS churn_rate
FROM churn_labels c JOIN cur ON c.msno = cur.msno
WHERE c.is_churn IS NOT NULL
GROUP BY 1, 2
"""


# ---------------------------------------------------------------- retention


def member_tenure_cohorts(transactions: DataFrame, members: DataFrame) -> DataFrame:
    """Of the members who signed up in a month, how many have transactions in each later month.

    ``members`` holds one row per member. Every cohort has a row for every later month in which
    anybody paid or cancelled. Transactions are reduced to one row per member and month before
    the join; the list of months, one entry per calendar month, goes to every cohort.
    """
    joined = members.select("msno", F.trunc(parse_day("registration_init_time"), "MM").alias("cohort")).dropna()
    month = F.trunc(parse_day("transaction_date"), "MM").alias("month")
    seen = transactions.select("msno", month).where("month IS NOT NULL").distinct()
    months = seen.agg(F.collect_set("month")).scalar()
    grid = (joined.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_members"))
            .withColumn("month", F.explode(months)).where("month > cohort"))
    active = joined.join(seen, "msno").groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active_members"))
    active_members = F.coalesce("active_members", F.lit(0).cast("bigint"))
    return grid.join(active, ["cohort", "month"], "left").select(
        month_text("cohort").alias("cohort_month"), month_text("month").alias("active_month"), "cohort_members",
        active_members.alias("active_members"), (active_members / F.col("cohort_members")).alias("retention"))


def member_tenure_cohorts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    transactions, members = _tables(spark, tables_dir, "member_transactions", "subscribers")
    return member_tenure_cohorts(transactions, MEMBERS.reduce(MEMBERS.clean(members)))


MEMBER_TENURE_COHORTS_SQL = f"""
WITH m AS (
  SELECT msno, date_trunc('month', {_REG_DAY_SQL}) AS cohort FROM ({MEMBERS_SILVER_SQL}) WHERE cohort IS NOT NULL),
t AS (
  SELECT msno, date_trunc('month', try_strptime(transaction_date, '%Y%m%d')) AS month FROM member_transactions
  WHERE regexp_full_match(transaction_date, '[0-9]{{8}}') AND month IS NOT NULL)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, strftime(month, '%Y-%m') AS active_month,
       count(DISTINCT m.msno) AS cohort_members,
       count(DISTINCT m.msno) FILTER (WHERE EXISTS (
         SELECT 1 FROM t WHERE t.msno = m.msno AND t.month = months.month)) AS active_members,
       active_members / cohort_members::DOUBLE AS retention
FROM m JOIN (SELECT DISTINCT month FROM t) months ON months.month > m.cohort GROUP BY cohort, month
"""
