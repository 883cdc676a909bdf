"""Reading and storing tables.

Tables are Parquet folders. A job addresses its inputs by a folder of tables
(``<dir>/<name>.parquet``) or by a catalog name, and stores its outputs below a
workspace folder it made itself.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Column lists of the landed feeds, in their stored order.
SUBSCRIBER_COLUMNS = ["msno", "city", "bd", "gender", "registered_via",
                      "registration_init_time", "landed_at"]
TRANSACTION_COLUMNS = ["msno", "payment_method_id", "payment_plan_days", "plan_list_price",
                       "actual_amount_paid", "is_auto_renew", "transaction_date",
                       "membership_expire_date", "is_cancel", "landed_at"]
LOG_COLUMNS = ["msno", "date", "num_25", "num_50", "num_75", "num_985", "num_100",
               "num_unq", "total_secs", "landed_at"]
PROFILE_COLUMNS = ["msno", "city", "bd", "gender", "registered_via", "registration_init_time"]

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?$")


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder holding ``<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def write_partitioned(df: DataFrame, path: str, by: list[str], mode: str = "errorifexists") -> str:
    """One folder per value of ``by``, with few files instead of one per input partition.

    Rows of a value are brought together, but a value with many rows is spread over several tasks.
    """
    df.hint("rebalance", *[F.col(c) for c in by]).write.mode(mode).partitionBy(*by).parquet(path)
    return path


def _check_name(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a plain table name: {name!r}")
    return name


def _columns(schema: StructType) -> list[tuple[str, str]]:
    return [(field.name, field.dataType.simpleString()) for field in schema]


def register_table(spark: SparkSession, name: str, path: str, comment: str | None = None,
                   properties: dict[str, str] | None = None,
                   partition_by: list[str] | None = None,
                   schema: StructType | None = None) -> str:
    """Make stored files queryable by name, with a comment and table properties.

    An earlier external registration of the same name is replaced; its files stay. Where the columns
    are the same, the name is pointed at the new files in one step, so readers find the table at any
    time. With other columns or partitions it is dropped and made anew.
    """
    _check_name(name)
    if schema is None:
        schema = spark.read.parquet(path).schema
    location = path.replace("'", "\\'")
    comment = (comment or "").replace("'", "\\'")
    props = ", ".join("'{}' = '{}'".format(k.replace("'", ""), str(v).replace("'", ""))
                      for k, v in (properties or {}).items())
    if spark.catalog.tableExists(name):
        kind = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Type'").collect()
        if kind and kind[0]["data_type"].strip().upper() != "EXTERNAL":
            raise ValueError(f"{name} is a managed table; refusing to replace it")
        if not partition_by and _columns(spark.table(name).schema) == _columns(schema):
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
            spark.sql(f"COMMENT ON TABLE {name} IS '{comment}'")
            if props:
                spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({props})")
            spark.catalog.refreshTable(name)
            return name
        spark.sql(f"DROP TABLE {name}")
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = [f"CREATE TABLE {name} ({cols}) USING parquet"]
    if partition_by:
        parts.append("PARTITIONED BY (" + ", ".join(f"`{c}`" for c in partition_by) + ")")
    parts.append(f"LOCATION '{location}'")
    if comment:
        parts.append(f"COMMENT '{comment}'")
    if props:
        parts.append(f"TBLPROPERTIES ({props})")
    spark.sql(" ".join(parts))
    if partition_by:
        spark.catalog.recoverPartitions(name)
    return name
