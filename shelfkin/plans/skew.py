"""Joins and rankings that handle data skew, where one key accounts for a large share of the rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfkin.plans.sizing import estimate_size_bytes, can_broadcast
from shelfkin.plans.workspace import materialize_with_count

ROWS_PER_TASK = 200_000
# Typical row size, used to convert a size estimate into an approximate row count.
BYTES_PER_ROW = 64
# Limits the broadcast list of salted keys. Any other key has under 1/10,000 of the rows and is joined unsalted.
MAX_SALTED_KEYS = 10_000
# Enough buckets to spread a key evenly over all partitions; more would only replicate its lookup rows further.
SALT_BUCKETS_PER_PARTITION = 8


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | list[str],
    how: str = "inner",
    counted_in: str | None = None,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Join possibly skewed `rows` to a lookup `table` with few rows per key. `how` is inner, left, semi or anti.

    A small table is broadcast, and a regular join is used if `rows` fits in one task. Otherwise each hot key
    is salted across as many tasks as it needs, and only the lookup rows for those keys are replicated.
    Detecting hot keys takes a pass over `rows`, unless `counted_in` names a column of `table` with their row counts.
    """
    join_keys = [on] if isinstance(on, str) else on
    if can_broadcast(table):
        return rows.join(F.broadcast(table), join_keys, how)
    if estimate_size_bytes(rows) <= rows_per_task * BYTES_PER_ROW:
        return rows.join(table, join_keys, how)

    # Equal values of different numeric types hash differently, so the join key types must match on both sides.
    table = table.withColumns(
        {key: F.col(key).try_cast(dict(rows.dtypes)[key]) for key in join_keys}
    )
    if counted_in:
        count_source = table.filter(F.col(counted_in) > rows_per_task)
        n_rows = F.sum(counted_in)
    else:
        count_source, n_rows = rows, F.count("*")
    max_buckets = SALT_BUCKETS_PER_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_buckets = F.least(F.ceil(n_rows / rows_per_task), F.lit(max_buckets))
    buckets_per_key = count_source.groupBy(F.xxhash64(*join_keys).alias("_key")).agg(
        n_buckets.alias("_ways")
    )
    hot_keys, n_hot_keys = materialize_with_count(
        buckets_per_key.filter("_ways > 1")
        .orderBy(F.desc("_ways"))
        .limit(MAX_SALTED_KEYS)
    )
    return (
        _salted_join(rows, table, join_keys, how, hot_keys)
        if n_hot_keys
        else rows.join(table, join_keys, how)
    )


def top_k_per_key(
    rows: DataFrame, keys: str | list[str], order_by: list[str | Column], k: int
) -> DataFrame:
    """Return the top `k` rows for each key, with a 1-based `rank` column.

    The literal bound lets Spark limit each group to `k` rows before the shuffle (`WindowGroupLimit`),
    so a hot key's full set of rows is never sent to a single task.
    """
    rank = F.row_number().over(Window.partitionBy(keys).orderBy(*order_by))
    return rows.withColumn("rank", rank).filter(F.col("rank") <= k)


def _salted_join(
    rows: DataFrame,
    table: DataFrame,
    join_keys: list[str],
    how: str,
    hot_keys: DataFrame,
) -> DataFrame:
    """Join with salting. `hot_keys` holds each hot key's hash in `_key` and its number of salt buckets in `_ways`."""

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_bucket_counts = df.join(
            F.broadcast(hot_keys), F.xxhash64(*join_keys) == F.col("_key"), "left"
        )
        return with_bucket_counts.select(*df.columns, salt.alias("_salt"))

    n_buckets = F.coalesce("_ways", F.lit(1))
    # Salts must be deterministic across task retries. Exclude doubles, as a recomputed sum may differ in its last digit.
    deterministic_cols = [
        name for name, data_type in rows.dtypes if "double" not in data_type
    ]
    left = add_salt(rows, F.pmod(F.xxhash64(*deterministic_cols), n_buckets))
    right = add_salt(table, F.explode(F.sequence(F.lit(0), n_buckets - 1)))
    return left.join(right, [*join_keys, "_salt"], how).drop("_salt")
