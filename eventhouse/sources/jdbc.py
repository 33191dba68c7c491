"""Tables read from a relational database over JDBC.

Column types are declared with ``customSchema``. Credentials come from the session
configuration (``spark.eventhouse.jdbc.user`` and ``spark.eventhouse.jdbc.password`` by
default) and are passed straight to the reader, never logged or returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

USER_KEY = "spark.eventhouse.jdbc.user"
PASSWORD_KEY = "spark.eventhouse.jdbc.password"


def _reader(spark: SparkSession, url: str, driver: str | None, user_key: str, password_key: str):
    reader = spark.read.format("jdbc").option("url", url)
    if driver:
        reader = reader.option("driver", driver)
    user = spark.conf.get(user_key, None)
    if user:
        reader = reader.option("user", user)
    password = spark.conf.get(password_key, None)
    if password:
        reader = reader.option("password", password)
    return reader


def key_bounds(spark: SparkSession, url: str, table: str, column: str, driver: str | None = None,
               user_key: str = USER_KEY, password_key: str = PASSWORD_KEY) -> tuple:
    """Smallest and largest value of ``column``, computed by the database.

    The column name is quoted as an SQL identifier, so its case is kept.
    """
    quoted = '"' + column.replace('"', '""') + '"'
    query = f"(SELECT MIN({quoted}) AS lo, MAX({quoted}) AS hi FROM {table}) bounds"
    row = _reader(spark, url, driver, user_key, password_key).option("dbtable", query).load().first()
    return row[0], row[1]


def scan_jdbc_table(spark: SparkSession, url: str, table: str, column_types: str,
                    partition_column: str | None = None, num_partitions: int = 1,
                    lower_bound=None, upper_bound=None, driver: str | None = None,
                    user_key: str = USER_KEY, password_key: str = PASSWORD_KEY) -> DataFrame:
    """Read ``table`` with declared column types, optionally split into key ranges.

    With a ``partition_column``, ``num_partitions`` range queries run in parallel; the
    first and last ranges are open-ended, so every row is read exactly once whatever the
    bounds. Bounds default to the column's minimum and maximum.
    """
    reader = (_reader(spark, url, driver, user_key, password_key)
              .option("dbtable", table).option("customSchema", column_types))
    if partition_column and num_partitions > 1:
        if lower_bound is None or upper_bound is None:
            lo, hi = key_bounds(spark, url, table, partition_column, driver, user_key, password_key)
            lower_bound = lo if lower_bound is None else lower_bound
            upper_bound = hi if upper_bound is None else upper_bound
        if lower_bound is not None and upper_bound is not None and upper_bound > lower_bound:
            reader = (reader.option("partitionColumn", partition_column)
                      .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                      .option("numPartitions", str(num_partitions)))
    return reader.load()
