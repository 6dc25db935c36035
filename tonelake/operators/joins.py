"""Join helpers that enable broadcasting or skew splitting based on runtime data size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 32 MB at eight bytes per key.
MAX_BROADCAST_KEYS = 4_000_000


def skew_safe_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Null-safe join a possibly skewed DataFrame to a lookup table with few rows per key.

    Adaptive query execution splits a hot key across tasks only if the join has its own shuffles. A
    join that shares its partitioning with an adjacent aggregation is not split. Null-safe equality
    always gets its own shuffles, unless the lookup table is small enough to broadcast.
    """
    key_aliases = {key: f"_{key}_looked_up" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def prefilter_by_keys(
    existing: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Filter a large table to the keys in `incoming`. Rare hash collisions may keep extra rows.

    `incoming` is counted, so it should be cached. If it has at most `max_broadcast_keys` rows, its
    key hashes are broadcast and `existing` is only scanned; otherwise `existing` is shuffled.
    """
    key_hash = F.xxhash64(*keys)
    incoming_hashes = incoming.select(key_hash.alias("_key_hash"))
    incoming_hashes = (
        F.broadcast(incoming_hashes)
        if incoming.count() <= max_broadcast_keys
        else incoming_hashes.distinct()
    )
    return existing.join(incoming_hashes, key_hash == F.col("_key_hash"), "semi")


def find_new_rows(
    incoming: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the `incoming` rows whose keys are not in the much larger `existing` table.

    Keys are compared with null-safe equality. `incoming` should be cached.
    """
    existing_keys = prefilter_by_keys(existing.select(*keys), incoming, keys)
    return skew_safe_join(incoming, existing_keys.distinct(), keys, "anti")
