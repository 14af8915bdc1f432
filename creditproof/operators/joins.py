"""Skew-safe joins that stay balanced when a single key accounts for a large share of the rows."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    date_add,
    explode,
    get,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from creditproof.operators.ranges import with_sorted_position
from creditproof.session import task_count
from creditproof.sources.workspace import materialize, write_temp_table

# A lookup table is broadcast only if its measured size is within this threshold.
BROADCAST_BYTES = 16 * 2**20

_MIN_HOT_KEY_ROWS = 200
# Bloom filter sizing: the maximum number of 64-bit words, and the number of bits each key sets in one word.
_FILTER_WORDS = 2**19
_BLOOM_FILTER_BITS = 4
_SALT_COLUMN = "_salt"
_WORD_BYTES = 8


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup table with one or a few rows per key, using null-safe equality.

    A small lookup is broadcast to avoid shuffling ``rows``; a large one falls back to :func:`salted_join`.
    The lookup is scanned first to estimate its size, so it should be stored or materialized.
    """
    if fits_broadcast(lookup):
        return _null_safe_join(rows, broadcast(lookup), keys, how)
    return salted_join(rows, lookup, keys, how)


def sparse_join(
    rows: DataFrame, lookup: DataFrame, key: str, *, store: bool = True
) -> DataFrame:
    """Run an inner :func:`lookup_join` for a very large input with few matches. Join keys must have the same type.

    If the lookup is too large to broadcast, a Bloom filter of its keys is broadcast instead, and only the rows that
    pass it are shuffled for the exact join. Those rows are read more than once, so leave ``store`` enabled to write
    them to a temporary table unless they are cheap to recompute.
    """
    if fits_broadcast(lookup):
        return _null_safe_join(rows, broadcast(lookup), [key], "inner")
    key_hash = col("_hash")
    word_index = pmod(shiftright(key_hash, 6 * _BLOOM_FILTER_BITS), lit(_FILTER_WORDS))
    bit_positions = [
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BLOOM_FILTER_BITS)
    ]
    bits = [
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in bit_positions
    ]
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom = (
        lookup.withColumn("_hash", xxhash64(key))
        .groupBy(word_index.alias("_word"))
        .agg(bit_or(mask).alias("_bits"))
    )
    may_match = (word_index == col("_word")) & (col("_bits").bitwiseAND(mask) == mask)
    candidates = (
        rows.withColumn("_hash", xxhash64(key))
        .join(broadcast(bloom), may_match, "semi")
        .drop("_hash")
    )
    return salted_join(
        write_temp_table(candidates) if store else candidates, lookup, [key]
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of a stored or materialized table is within the broadcast threshold."""
    return (
        df.agg(F.sum(_estimate_size_bytes(struct(*df.columns), df.schema))).first()[0]
        or 0
    ) <= BROADCAST_BYTES


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like :func:`lookup_join`, but always shuffle, salting hot keys to spread them across tasks.

    Only lookup rows with hot keys are replicated. Key frequencies in ``rows`` are counted first, so ``rows``
    should be stored or materialized.
    """
    n_salts = salts_needed(rows, keys)
    if n_salts is None:
        return _null_safe_join(rows, lookup, keys, how)
    # Align the join key types, since equal values of different types can hash differently.
    lookup = lookup.withColumns(
        {key: col(key).cast(rows.schema[key].dataType.simpleString()) for key in keys}
    )
    # Salting by input partition ID spreads even identical rows and is deterministic across task retries.
    salted = rows.withColumn(_SALT_COLUMN, spark_partition_id() % n_salts)
    replicated_lookup = lookup.withColumn(
        _SALT_COLUMN, explode(sequence(lit(0), n_salts - 1))
    )
    return _null_safe_join(salted, replicated_lookup, [*keys, _SALT_COLUMN], how).drop(
        _SALT_COLUMN
    )


def salts_needed(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return an expression for the number of salts per key, or None if there are no hot keys.

    A key is hot if it has more rows than an average task. There are therefore fewer hot keys than tasks, and
    with salt counts rounded up to a power of two, they use at most twice as many salts as there are tasks.
    """
    key_hash = xxhash64(*keys)
    hot_key_threshold = max(
        rows.count() / task_count(rows.sparkSession), _MIN_HOT_KEY_ROWS
    )
    hot_keys = (
        rows.groupBy(key_hash)
        .count()
        .filter(col("count") > hot_key_threshold)
        .collect()
    )
    hashes_by_salt_count = defaultdict(list)
    for key, count in hot_keys:
        hashes_by_salt_count[
            2 ** math.ceil(math.log2(count / hot_key_threshold))
        ].append(key)
    cases = [
        when(key_hash.isin(hashes), n_salts)
        for n_salts, hashes in hashes_by_salt_count.items()
    ]
    return coalesce(*cases, lit(1)) if cases else None


def with_group_minimum(
    rows: DataFrame, key: str, salt_by: str, **values: Column
) -> DataFrame:
    """Add the per-``key`` minimum of each of ``values`` to every row. The key must not be null.

    Unlike a plain window, this avoids sending all of a key's rows to one task: they are salted by the
    ``salt_by`` column, and only the partial minima are combined.
    """
    salted = rows.withColumn(
        _SALT_COLUMN, pmod(xxhash64(salt_by), lit(task_count(rows.sparkSession)))
    )
    partial_minima = salted.groupBy(key, _SALT_COLUMN).agg(
        *(F.min(value).alias(name) for name, value in values.items())
    )
    minima = partial_minima.withColumns(
        {name: F.min(name).over(Window.partitionBy(key)) for name in values}
    )
    return salted.join(minima, [key, _SALT_COLUMN]).drop(_SALT_COLUMN)


def as_of_join(
    rows: DataFrame,
    events: DataFrame,
    key: str,
    row_date_col: str,
    event_date_col: str,
    *,
    forward: bool = False,
    skewed: bool = True,
) -> DataFrame:
    """Left-join each row to the latest event for its key on or before the row's date.

    With ``forward``, match the earliest event strictly after the row's date instead. Dates must not be null,
    and a key may have only one event per date. This bounds the number of events per key, so they are collected
    into one sorted array and matched by binary search. If the rows per key are similarly bounded, pass
    ``skewed=False`` to skip hot key detection.
    """
    event = struct(
        event_date_col,
        *(name for name in events.columns if name not in (key, event_date_col)),
    )
    timelines = events.groupBy(key).agg(
        sort_array(collect_list(event)).alias("_events")
    )
    timelines = materialize(
        timelines.withColumn("_dates", col("_events")[event_date_col])
    )
    max_events = timelines.agg(F.max(array_size("_dates"))).first()[0] or 0
    joined = (
        lookup_join(rows, timelines, [key], "left")
        if skewed
        else rows.join(timelines, key, "left")
    )
    joined = joined.withColumn("_next_day", date_add(row_date_col, 1))
    indexed = with_sorted_position(joined, "_next_day", "_dates", max_events, "_n_past")
    matched_event = get("_events", col("_n_past") - (0 if forward else 1))
    # The generator blocks predicate pushdown. A filter pushed into the binary search would double in size at each step.
    return indexed.select(*rows.columns, inline(array(matched_event)))


def _null_safe_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return rows.join(lookup.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def _estimate_size_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's in-memory size as one word plus the contents of any string, array or struct."""
    word_size = lit(_WORD_BYTES).cast("bigint")
    if isinstance(data_type, StringType):
        return word_size + zeroifnull(octet_length(value))
    if isinstance(data_type, ArrayType):
        return coalesce(
            aggregate(
                value,
                word_size,
                lambda acc, x: acc + _estimate_size_bytes(x, data_type.elementType),
            ),
            word_size,
        )
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_size_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            word_size,
        )
    return word_size
