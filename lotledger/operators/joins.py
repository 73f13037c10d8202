"""Skew-resistant joins between a large DataFrame and a lookup table with few rows per key.

Adaptive query execution cannot split a skewed join when one side is aggregated on the join key, as
happens when joining group aggregates back to their source rows. These joins handle that case.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampNTZType

from lotledger.session import materialize

BROADCAST_SETTING = "spark.lotledger.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024

ROWS_PER_SALT_SETTING = "spark.lotledger.rowsPerSalt"
DEFAULT_ROWS_PER_SALT = 20_000

MAX_SALTS = 20_000
# Only the most frequent keys are salted; each remaining key has under 1/20,000 of the rows.
MAX_HOT_KEYS = 20_000

_FIXED_WIDTH = (NumericType, BooleanType, DateType, TimestampNTZType)


class LookupTable:
    """A materialized lookup table with few rows per key, whose size determines the join strategy.

    It is broadcast if it fits within ``spark.lotledger.maxBroadcastBytes``; otherwise both sides
    are shuffled and hot keys are salted.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        broadcast_threshold = _get_int_setting(
            table, BROADCAST_SETTING, DEFAULT_BROADCAST_BYTES
        )
        self.keys = list(keys)
        self.table = materialize(table)
        self.is_small = size_in_bytes(self.table) <= broadcast_threshold

    def join(
        self, df: DataFrame, how: str = "inner", salt_by: Sequence[str] = ()
    ) -> DataFrame:
        """Join ``df`` (left side) to the table; ``how`` is inner, left, left_semi or left_anti."""
        if self.is_small:
            return df.join(F.broadcast(self.table), self.keys, how)
        return salted_join(df, self.table, self.keys, how, salt_by)

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the distinct rows of a narrow DataFrame whose join key is in this table.

        Rows are deduplicated before any shuffle join to avoid shuffling duplicates.
        """
        if self.is_small:
            return self.join(df, "left_semi").distinct()
        return df.distinct().join(self.table, self.keys, "left_semi")


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    salt_by: Sequence[str] = (),
) -> DataFrame:
    """Join ``df`` to ``table`` through a single-use ``LookupTable``."""
    return LookupTable(table, keys).join(df, how, salt_by)


def size_in_bytes(table: DataFrame) -> int:
    """Measure a table's uncompressed size from its rows rather than from query plan estimates."""
    row_bytes = F.lit(8 * (len(table.columns) + 2)).cast("long")
    for field in table.schema:
        if not isinstance(field.dataType, _FIXED_WIDTH):
            row_bytes += F.coalesce(
                F.octet_length(F.col(field.name).cast("string")), F.lit(0)
            )
    return table.agg(F.sum(row_bytes)).first()[0] or 0


def salted_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    salt_by: Sequence[str] = (),
) -> DataFrame:
    """Run a shuffle join, salting hot keys into buckets of ``spark.lotledger.rowsPerSalt`` rows.

    The salt is a hash of the ``salt_by`` columns, which should vary within a key, and the input
    partition ID, which spreads even identical rows. Only hot-key rows of ``table`` are replicated.
    The list of hot keys is broadcast and is capped at ``MAX_HOT_KEYS`` rows.
    """
    keys = list(keys)
    rows_per_salt = _get_int_setting(df, ROWS_PER_SALT_SETTING, DEFAULT_ROWS_PER_SALT)
    salts_per_key = F.least(F.ceil(F.col("count") / rows_per_salt), F.lit(MAX_SALTS))
    hot_keys = materialize(
        df.groupBy(*keys)
        .count()
        .filter(F.col("count") > rows_per_salt)
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_KEYS)
        .select(*keys, salts_per_key.alias("_salts"))
    )
    salt_count = F.coalesce("_salts", F.lit(1))
    salt = F.pmod(F.xxhash64(F.spark_partition_id(), *salt_by), salt_count)
    salted_df = df.join(F.broadcast(hot_keys), keys, "left").select(
        *df.columns, salt.alias("_salt")
    )
    replicated_df = table.join(F.broadcast(hot_keys), keys, "left").select(
        *table.columns, F.explode(F.sequence(F.lit(0), salt_count - 1)).alias("_salt")
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def _get_int_setting(df: DataFrame, name: str, default: int) -> int:
    return int(df.sparkSession.conf.get(name, str(default)))
