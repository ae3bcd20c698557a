"""Many-to-one joins that handle data skew, where one customer or product has many of the rows."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    expr,
    floor,
    lit,
    log2,
    pmod,
    sequence,
    shiftright,
    signum,
    when,
    xxhash64,
)

from shopmart.functions.frames import null_safe_isin
from shopmart.session import shuffle_partitions

MAX_SALTS = 1024
SAMPLE_FRACTION = 0.02
FILTER_CELLS = 1 << 20
MAX_KEY_RANGES = 16
# A hash table of this many integer keys takes about 100 MB.
MAX_BROADCAST_KEYS = 2_000_000


def join_dimensions(
    facts: DataFrame,
    fact_id: str,
    dimensions: Mapping[str, DataFrame],
    how: str = "left",
    broadcast_rows: int = 0,
) -> DataFrame:
    """Join `facts` to dimension tables that are each unique on their join key.

    `dimensions` maps a join key to its table, and `how` is "left" or "inner". A dimension within
    the session's broadcast threshold, or with at most `broadcast_rows` rows, is broadcast. Others
    use a shuffle join in which hot keys, including null, are salted with a hash of `fact_id`, a
    column that distinguishes rows with the same join key.
    """

    def should_broadcast(rows: DataFrame) -> bool:
        return fits_broadcast(rows) or (
            broadcast_rows > 0 and rows.count() <= broadcast_rows
        )

    num_salts = min(4 * shuffle_partitions(facts.sparkSession), MAX_SALTS)
    shuffle_keys = [
        key for key, dimension in dimensions.items() if not should_broadcast(dimension)
    ]
    hot_keys = find_hot_keys(facts, fact_id, shuffle_keys, min_share=1 / num_salts)
    salt = pmod(_salt_hash(fact_id), lit(num_salts))
    for key, dimension in dimensions.items():
        if key not in shuffle_keys:
            facts = facts.join(broadcast(dimension), key, how)
            continue
        is_hot = null_safe_isin(key, hot_keys[key])
        all_salts = explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
        facts = (
            facts.withColumn("_salt", when(is_hot, salt).otherwise(0))
            .join(dimension.withColumn("_salt", all_salts), [key, "_salt"], how)
            .drop("_salt")
        )
    return facts


def matching(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join `rows` to the single-column `keys`, minimizing the shuffle of unmatched rows."""
    if fits_broadcast(keys):
        return rows.join(broadcast(keys), keys.columns, "left_semi").select(
            rows.columns
        )
    return (
        bloom_prefilter(rows, keys)
        .join(keys, keys.columns, "left_semi")
        .select(rows.columns)
    )


def exclude_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join `rows` to `keys`, a materialized table with a single integer column.

    The keys are broadcast to avoid a shuffle, unless there are more than `MAX_BROADCAST_KEYS`.
    """
    if keys.count() <= MAX_BROADCAST_KEYS:
        keys = broadcast(keys)
    return rows.join(keys, keys.columns, "left_anti").select(rows.columns)


def bloom_prefilter(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter `rows` by `keys` without shuffling the rows, allowing false positives.

    Uses a Bloom filter stored as a table of at most `FILTER_CELLS` 64-bit cells. The false positive
    rate is low up to ten million keys and increases beyond that.
    """
    [key] = keys.columns
    cell_index = pmod(shiftright(xxhash64(key), 24), lit(FILTER_CELLS))
    bit_exprs = [
        f"shiftleft(1L, int(shiftright(xxhash64({key}), {6 * i}) & 63))"
        for i in range(4)
    ]
    mask = expr(" | ".join(bit_exprs))
    bloom_filter = keys.groupBy(cell_index.alias("_cell")).agg(
        bit_or(mask).alias("_bits")
    )
    may_match = (cell_index == col("_cell")) & (col("_bits").bitwiseAND(mask) == mask)
    return rows.join(broadcast(bloom_filter), may_match, "left_semi")


def scan_by_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Apply `matching` to a Parquet table whose files are sorted by an integer key.

    A few range predicates covering the keys are pushed down, so the scan skips files and pages
    outside them. Since ids increase over time, a batch of recent ids skips most historical data.
    """
    if fits_broadcast(table):
        return matching(table, keys)
    key = col(keys.columns[0])
    # Eight buckets per power of two give at most about a thousand buckets.
    log_bucket = signum(key) * floor(8 * log2(F.abs(key.cast("double")) + 1))
    bucket_bounds = keys.dropna().groupBy(log_bucket).agg(F.min(key), F.max(key))
    ranges = sorted((low, high) for _, low, high in bucket_bounds.collect())
    while len(ranges) > MAX_KEY_RANGES:
        merge_idx = min(
            range(len(ranges) - 1), key=lambda i: ranges[i + 1][0] - ranges[i][1]
        )
        ranges[merge_idx : merge_idx + 2] = [
            (ranges[merge_idx][0], ranges[merge_idx + 1][1])
        ]
    range_filter = reduce(
        or_, [key.between(low, high) for low, high in ranges], lit(False)
    )
    return matching(table.filter(range_filter), keys)


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether Spark's size estimate is within `spark.sql.autoBroadcastJoinThreshold`."""
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        int(str(estimated_bytes))
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def frequent_values(column: Column | str, k: int, relative_error: float) -> Column:
    """Return the approximate `k` most frequent values in a group, as (item, count) structs.

    The error in each count is at most `relative_error` times the number of rows.
    """
    max_items_tracked = max(k, round(3.5 / relative_error))
    return call_function("approx_top_k", column, lit(k), lit(max_items_tracked))


def find_hot_keys(
    rows: DataFrame, row_id: str, keys: Sequence[str], min_share: float
) -> dict[str, set]:
    """For each key column, find the values that occur in about `min_share` of the rows or more.

    The result only affects load balancing, so a sample is sufficient. Sampling by a hash of
    `row_id` lets Spark push the filter down to the scan, ahead of any deduplication on that id.
    """
    if not keys:
        return {}
    sample = rows.filter(_salt_hash(row_id).between(0, int(SAMPLE_FRACTION * 2**32)))
    sketches = [
        frequent_values(key, round(1 / min_share), min_share / 2) for key in keys
    ]
    sample_size, *top_values = sample.agg(F.count("*"), *sketches).first()
    return {
        key: {value for value, count in values if count >= min_share * sample_size}
        for key, values in zip(keys, top_values)
    }


def _salt_hash(row_id: str) -> Column:
    """Hash an id column. Unlike a random number, the hash is deterministic across task retries.

    The constant decorrelates it from Spark's hash partitioning of the same ids.
    """
    return F.hash(lit("spread"), row_id)
