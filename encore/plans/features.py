"""Member features for churn modelling.

Listening is summarised per member with one partially aggregated pass (a member with a
huge share of the logs is reduced inside every input task), then joined with member
attributes. Label indexes are ranked with a distributed row index instead of collecting
the labels to the driver, since free-text labels have no size bound.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions import parse_day
from encore.operators import changes as C
from encore.operators.ranking import with_row_index
from encore.plans.silver import TRANSACTIONS, TRANSACTIONS_SILVER_SQL, USER_LOGS, USER_LOGS_SILVER_SQL
from encore.session import new_workspace
from encore.sources.tables import load, register_table

SUMMARY_COLUMNS = ["no_transactions", "Total25", "Total100", "UniqueSongs", "TotalSecHeard"]
MEMBER_ATTRS = ["city", "bd", "gender", "registered_via", "registration_init_time"]
LOOKUP_FEATURES = SUMMARY_COLUMNS + ["city", "bd", "registered_via", "registration_init_time",
                                     "gender_indexed"]


def usage_summary(logs: DataFrame) -> DataFrame:
    """Per member: log rows, totals of skipped and completed songs, mean distinct songs
    and mean seconds per log row. NULL members form one group with 0 rows counted."""
    return logs.groupBy("msno").agg(
        F.count("msno").alias("no_transactions"),
        F.sum("num_25").cast("bigint").alias("Total25"),
        F.sum("num_100").cast("bigint").alias("Total100"),
        F.avg("num_unq").alias("UniqueSongs"),
        F.avg("total_secs").alias("TotalSecHeard"))


USAGE_SUMMARY_SQL = """
SELECT msno, count(msno)::BIGINT AS no_transactions, sum(num_25)::BIGINT AS Total25,
       sum(num_100)::BIGINT AS Total100, avg(num_unq) AS UniqueSongs, avg(total_secs) AS TotalSecHeard
FROM listening_logs GROUP BY msno
"""


def point_in_time_features(transactions: DataFrame, logs: DataFrame) -> DataFrame:
    """The listening summary of every transaction's member over the days before it.

    Transactions and listening days of a member are put in order of time, and each transaction
    reads the running totals just before it: one pass, whatever the number of transactions. Both
    feeds are reduced before they are brought together by member, listening to one row per member
    and day, so a member with a large share of the logs brings a row per calendar day at most.
    """
    paid = TRANSACTIONS.clean(transactions).select(*TRANSACTIONS.keys).distinct().withColumn(
        "day", F.col("transaction_date"))
    heard = USER_LOGS.reduce(USER_LOGS.clean(logs)).withColumn("day", parse_day("date")).where("day IS NOT NULL")
    heard = heard.select("msno", "day", F.col("day").alias("heard_on"), "num_25", "num_100", "num_unq", "total_secs")
    # a transaction comes before the listening of its own day, which does not count for it
    before = (Window.partitionBy("msno").orderBy("day", F.col("heard_on").asc_nulls_first())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (paid.unionByName(heard, allowMissingColumns=True)
            .select("msno", "transaction_date", "membership_expire_date",
                    F.count("heard_on").over(before).alias("no_transactions"),
                    F.sum("num_25").over(before).alias("Total25"), F.sum("num_100").over(before).alias("Total100"),
                    F.avg("num_unq").over(before).alias("UniqueSongs"),
                    F.avg("total_secs").over(before).alias("TotalSecHeard"),
                    F.max("heard_on").over(before).alias("last_listened"))
            .where("transaction_date IS NOT NULL"))


def point_in_time_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return point_in_time_features(load(spark, tables_dir, "member_transactions"),
                                  load(spark, tables_dir, "listening_logs"))


POINT_IN_TIME_FEATURES_SQL = f"""
WITH heard AS (
  SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{{8}}') THEN try_strptime(date, '%Y%m%d')::DATE END AS day
  FROM ({USER_LOGS_SILVER_SQL}))
SELECT t.msno, t.transaction_date, t.membership_expire_date, count(h.msno) AS no_transactions,
       sum(num_25)::BIGINT AS Total25, sum(num_100)::BIGINT AS Total100, avg(num_unq) AS UniqueSongs,
       avg(total_secs) AS TotalSecHeard, max(h.day) AS last_listened
FROM ({TRANSACTIONS_SILVER_SQL}) t LEFT JOIN heard h ON h.msno = t.msno AND h.day < t.transaction_date
GROUP BY ALL
"""


def index_labels(df: DataFrame, col: str, label: str = "label", missing: str = "NA") -> DataFrame:
    """Label frequencies and a frequency rank: most frequent 0.0, ties by label text."""
    counts = (df.select(F.coalesce(F.col(col), F.lit(missing)).alias(label))
              .groupBy(label).agg(F.count(F.lit(1)).alias("frequency")))
    ranked = with_row_index(counts, "label_index", 0,
                            order=[F.col("frequency").desc(), F.col(label).asc()])
    return ranked.select(label, "frequency", F.col("label_index").cast("double").alias("label_index"))


def index_category(members: DataFrame) -> DataFrame:
    """Each gender label of the member feed (NULL as 'NA') with its frequency rank."""
    return index_labels(members, "gender")


INDEX_CATEGORY_SQL = """
SELECT label, frequency, (row_number() OVER (ORDER BY frequency DESC, label) - 1)::DOUBLE AS label_index
FROM (SELECT coalesce(gender, 'NA') AS label, count(*)::BIGINT AS frequency FROM subscribers GROUP BY 1)
"""


def member_features(summary: DataFrame, members: DataFrame) -> DataFrame:
    """Listening summary joined to member rows, ages 15 to 100, missing gender 'NA',
    gender indexed by its frequency in this result.

    The joined rows, a few for each member, are stored once and read for the index and the result."""
    attrs = members.select("msno", *MEMBER_ATTRS)
    feats = (summary.join(attrs, "msno")
             .where(F.col("bd").between(15, 100))
             .withColumn("gender", F.coalesce(F.col("gender"), F.lit("NA"))).checkpoint())
    labels = index_labels(feats, "gender", label="gender").select(
        "gender", F.col("label_index").alias("gender_indexed"))
    return feats.join(labels, ["gender"], "inner").select(
        "msno", *SUMMARY_COLUMNS, *MEMBER_ATTRS, "gender_indexed")


MEMBER_FEATURES_SQL = """
WITH f AS (
  SELECT u.*, m.city, m.bd, coalesce(m.gender, 'NA') AS gender, m.registered_via, m.registration_init_time
  FROM (SELECT msno, count(msno)::BIGINT AS no_transactions, sum(num_25)::BIGINT AS Total25,
               sum(num_100)::BIGINT AS Total100, avg(num_unq) AS UniqueSongs, avg(total_secs) AS TotalSecHeard
        FROM listening_logs GROUP BY msno) u
  JOIN subscribers m ON u.msno = m.msno WHERE m.bd BETWEEN 15 AND 100),
g AS (SELECT gender, (row_number() OVER (ORDER BY count(*) DESC, gender) - 1)::DOUBLE AS gender_indexed
      FROM f GROUP BY gender)
SELECT f.*, g.gender_indexed FROM f JOIN g USING (gender)
"""


def check_feature_key(features: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Key values that are NULL or occur on more than one row, with their row counts."""
    keys = keys or ["msno"]
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    return (features.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
            .where(null_key | (F.col("row_count") > 1)))


CHECK_FEATURE_KEY_SQL = f"""
WITH mf AS ({MEMBER_FEATURES_SQL})
SELECT msno, count(*)::BIGINT AS row_count FROM mf GROUP BY msno HAVING msno IS NULL OR count(*) > 1
"""


def churn_data(transactions: DataFrame, labels: DataFrame, members: DataFrame) -> DataFrame:
    """Transactions joined with every label and member row of the member, with days on
    board (registration to expiry), discount (paid - list) and gender ('NA' when NULL).

    Labels and member rows are joined first (a few rows per member), so the large
    transactions side is shuffled once."""
    member_side = (labels.where(F.col("msno").isNotNull()).select("msno", "is_churn")
                   .join(members.select("msno", "gender", "registration_init_time"), "msno"))
    tx = transactions.select("msno", "payment_method_id", "payment_plan_days", "is_auto_renew",
                             "is_cancel", "membership_expire_date", "actual_amount_paid",
                             "plan_list_price")
    j = tx.join(member_side, ["msno"], "inner")
    return j.select(
        "msno", "payment_method_id", "payment_plan_days", "is_auto_renew", "is_cancel", "is_churn",
        F.coalesce(F.col("gender"), F.lit("NA")).alias("gender"),
        F.datediff(parse_day("membership_expire_date"), parse_day("registration_init_time"))
        .cast("int").alias("DaysOnBoard"),
        (F.col("actual_amount_paid") - F.col("plan_list_price")).cast("int").alias("Discount"))


CHURN_DATA_SQL = """
SELECT t.msno, t.payment_method_id, t.payment_plan_days, t.is_auto_renew, t.is_cancel, c.is_churn,
       coalesce(m.gender, 'NA') AS gender,
       (CASE WHEN regexp_full_match(t.membership_expire_date, '[0-9]{8}') THEN try_strptime(t.membership_expire_date, '%Y%m%d')::DATE END
        - CASE WHEN regexp_full_match(m.registration_init_time, '[0-9]{8}') THEN try_strptime(m.registration_init_time, '%Y%m%d')::DATE END)::INT AS DaysOnBoard,
       (t.actual_amount_paid - t.plan_list_price)::INT AS Discount
FROM member_transactions t JOIN churn_labels c ON t.msno = c.msno JOIN subscribers m ON t.msno = m.msno
"""


def training_set(base: DataFrame, features: DataFrame) -> DataFrame:
    """Churn rows enriched with ten member features looked up on msno (left join); rows
    whose looked-up registration is NULL are dropped, then msno is dropped."""
    lookups = features.select("msno", *LOOKUP_FEATURES)
    j = base.join(lookups, ["msno"], "left")
    cols = [c for c in base.columns if c != "msno"] + LOOKUP_FEATURES
    return j.where(F.col("registration_init_time").isNotNull()).select(*cols)


TRAINING_SET_SQL = f"""
WITH cd AS ({CHURN_DATA_SQL}), mf AS ({MEMBER_FEATURES_SQL})
SELECT cd.payment_method_id, cd.payment_plan_days, cd.is_auto_renew, cd.is_cancel, cd.is_churn, cd.gender,
       cd.DaysOnBoard, cd.Discount, mf.no_transactions, mf.Total25, mf.Total100, mf.UniqueSongs,
       mf.TotalSecHeard, mf.city, mf.bd, mf.registered_via, mf.registration_init_time, mf.gender_indexed
FROM cd LEFT JOIN mf ON cd.msno = mf.msno WHERE mf.registration_init_time IS NOT NULL
"""


# ---------------------------------------------------------------- member profile


def profile_source(summary: DataFrame, current_members: DataFrame) -> DataFrame:
    """Profile rows: one per member of ``current_members`` with a listening summary, ages
    15 to 100, the text 'null' as gender becoming '', registration parsed to DATE."""
    g = F.col("gender")
    return (summary.join(current_members.select("msno", "city", "bd", "gender", "registered_via",
                                                "registration_init_time"), "msno")
            .where(F.col("bd").between(15, 100))
            .select("msno", "city", "bd",
                    F.when(g == "null", F.lit("")).otherwise(g).alias("gender"),
                    "registered_via",
                    parse_day("registration_init_time").alias("registration_init_time"),
                    *SUMMARY_COLUMNS))


def refresh_profile(spark: SparkSession, name: str, source: DataFrame, root: str) -> DataFrame:
    """Create table ``name`` from ``source`` when absent, then upsert ``source`` on msno.

    Each refresh writes a new folder below ``root`` and re-points the table, so readers
    switch atomically and earlier files are left alone."""
    if not spark.catalog.tableExists(name):
        path = f"{root}/v0"
        source.write.mode("errorifexists").parquet(path)
        register_table(spark, name, path, comment="member profile features",
                       properties={"quality": "gold", "primary_key": "msno"})
    current = spark.table(name)
    merged, _ = C.upsert(current, source.select(*current.columns), ["msno"])
    path = f"{root}/v-{uuid.uuid4().hex[:12]}"
    merged.write.mode("errorifexists").parquet(path)
    register_table(spark, name, path, comment="member profile features",
                   properties={"quality": "gold", "primary_key": "msno"})
    return spark.table(name)


# ---------------------------------------------------------------- jobs


def usage_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the listening summary as a table and read it back."""
    path = f"{new_workspace(spark, 'usage_summary')}/usage_summary"
    usage_summary(load(spark, tables_dir, "listening_logs")).write.parquet(path)
    return spark.read.parquet(path)


def member_features_job(spark: SparkSession, tables_dir: str,
                        table_name: str = "member_features") -> DataFrame:
    """Store the feature table (overwrite, new columns accepted) and register it with its key."""
    feats = member_features(usage_summary(load(spark, tables_dir, "listening_logs")),
                            load(spark, tables_dir, "subscribers"))
    path = f"{new_workspace(spark, 'member_features')}/member_features"
    feats.write.mode("overwrite").option("mergeSchema", "true").parquet(path)
    register_table(spark, table_name, path, comment="member features for churn models",
                   properties={"primary_key": "msno", "quality": "gold"})
    return spark.table(table_name)


def index_category_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return index_category(load(spark, tables_dir, "subscribers"))


def check_feature_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    feats = member_features(usage_summary(load(spark, tables_dir, "listening_logs")),
                            load(spark, tables_dir, "subscribers"))
    return check_feature_key(feats)


def churn_data_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return churn_data(load(spark, tables_dir, "member_transactions"),
                      load(spark, tables_dir, "churn_labels"), load(spark, tables_dir, "subscribers"))


def churn_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the churn data (overwrite, new columns accepted) and read it back."""
    path = f"{new_workspace(spark, 'churn_data')}/churn_data"
    churn_data_frame(spark, tables_dir).write.mode("overwrite").option("mergeSchema", "true").parquet(path)
    return spark.read.parquet(path)


def training_set_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    feats = member_features(usage_summary(load(spark, tables_dir, "listening_logs")),
                            load(spark, tables_dir, "subscribers"))
    return training_set(churn_data_frame(spark, tables_dir), feats)


def training_set_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return training_set_frame(spark, tables_dir)


def member_profile_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    from encore.plans.silver import members_silver
    return profile_source(usage_summary(load(spark, tables_dir, "listening_logs")),
                          members_silver(load(spark, tables_dir, "subscribers")))


def member_profile_job(spark: SparkSession, tables_dir: str, table_name: str = "member_profile") -> DataFrame:
    """Create the profile table if absent and refresh it by upsert on msno (run twice)."""
    root = new_workspace(spark, "member_profile")
    source = member_profile_frame(spark, tables_dir).checkpoint()  # three writes read it
    refresh_profile(spark, table_name, source, root)
    return refresh_profile(spark, table_name, source, root)
