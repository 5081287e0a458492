"""Left outer equi-join that keeps null keys from piling up in one task.

A null key never matches, but a plain shuffle join still hashes every null-keyed row to the same
reducer, so a feed with a share of malformed references sends all of them to one task. Here such
rows join on a substitute key spread by a hash of ``spread`` columns, and a flag column that is
false on every right-side row, so they are still unmatched yet evenly partitioned. Matching rows,
repeats and the left row order of columns are unchanged. Hot non-null keys are left to AQE's
skew-join splitting, which the two-part key keeps available.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_NULL_FLAG = "__null_key"
_JOIN_KEY = "__join_key"
_MAP, _BITS = "__map", "__bits"
# A bitmap of Spark's has 2^15 bits. All bitmaps of a join together take at most 64 MB.
_MAP_SHIFT, _MOST_BITS = 15, 2**29


def left_join_null_spread(
    left: DataFrame,
    right: DataFrame,
    key: str,
    spread: Sequence[str],
    right_key: str | None = None,
) -> DataFrame:
    """``left LEFT JOIN right ON left.key = right.right_key``, all left columns then the right's.

    ``spread`` names left columns whose hash spreads null-keyed rows over partitions; it must be
    deterministic so a retried task sends each row to the same place.
    """
    right_key = right_key or key
    k = F.col(key)
    # The join key stands for the key, which would take its room in the shuffle a second time.
    l2 = left.select(
        *[F.col(c) for c in left.columns if c != key],
        k.isNull().alias(_NULL_FLAG),
        F.coalesce(k, F.xxhash64(*[F.col(c) for c in spread])).alias(_JOIN_KEY),
    )
    payload = [c for c in right.columns if c != right_key]
    # The right flag is computed, not a literal, so it stays a join key: both sides are then
    # shuffled on (flag, key) in their own exchanges, which lets AQE split skewed partitions even
    # when the right side arrives already partitioned on the bare key.
    r2 = right.where(F.col(right_key).isNotNull()).select(
        F.col(right_key).isNull().alias(_NULL_FLAG), F.col(right_key).alias(_JOIN_KEY), *payload
    )
    # Sides are told apart by name: both may come from the same feed.
    joined = l2.alias("l").join(r2.alias("r"), [_NULL_FLAG, _JOIN_KEY], "left")
    same = F.when(~F.col(f"l.{_NULL_FLAG}"), F.col(f"l.{_JOIN_KEY}")).cast(left.schema[key].dataType).alias(key)
    return joined.select(*[same if c == key else F.col(f"l.`{c}`") for c in left.columns], *[F.col(f"r.`{c}`") for c in payload])


def possible_matches(left: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``left`` in two parts: rows that may have a match on the one column of ``keys``, and rows that have none.

    Only the first part needs to move for a left outer join. Each key sets one bit, by its hash, in bitmaps that every task
    gets; rows whose bit is not set have no match, and about one in twenty of the others without a match has its bit set.
    ``left`` is read once for each part, so it must give the same rows both times.
    """
    (key,) = keys.columns
    keys = keys.select(F.col(key).cast(left.schema[key].dataType)).where(F.col(key).isNotNull())
    bits = min(max(16 * keys.count(), 2**_MAP_SHIFT), _MOST_BITS)
    bit = F.pmod(F.xxhash64(key), F.lit(bits))
    number, place = F.shiftright(bit, _MAP_SHIFT), bit.bitwiseAND(F.lit(2**_MAP_SHIFT - 1))
    # Moved before they are grouped, keys take less room than one set of bitmaps from each task.
    maps = keys.select(number.alias(_MAP), place.alias(_BITS)).repartition(_MAP).groupBy(_MAP).agg(F.bitmap_construct_agg(_BITS).alias(_BITS))
    # As numbers of eight bytes, since Spark copies a binary value whole to look at one byte. Their first byte is the highest.
    words = F.transform(F.sequence(F.lit(0), F.lit(2**_MAP_SHIFT // 64 - 1)), lambda i: F.conv(F.hex(F.substring(_BITS, 8 * i + 1, F.lit(8))), 16, -10).cast("long"))
    maps = maps.select(_MAP, words.alias(_BITS))
    word, shift = F.shiftright(place, 6).cast("int"), place.bitwiseAND(F.lit(63)).bitwiseXOR(F.lit(56)).cast("int")
    is_set = F.col(key).isNotNull() & (number == F.col(_MAP)) & (F.getbit(F.get(_BITS, word), shift) == 1)
    return left.join(F.broadcast(maps), is_set, "left_semi"), left.join(F.broadcast(maps), is_set, "left_anti")


def filter_join(left: DataFrame, right: DataFrame, key: str, how: str) -> DataFrame:
    """``left_semi`` or ``left_anti`` join of ``left`` against the keys of ``right``.

    The right side is usually an aggregate already partitioned on the key; joined on the bare key,
    Spark would reuse that partitioning and only shuffle the left side, which leaves AQE unable to
    split a hot left key. The two-part key (a computed null flag and the key) gives both sides their
    own exchange, so a key holding a large share of the left rows is split across tasks. Left rows
    with a null key never match: a semi join drops them, an anti join keeps them.
    """
    if how not in ("left_semi", "left_anti"):
        raise ValueError(f"filter_join supports left_semi and left_anti, not {how}")
    k = F.col(key)
    l2 = left.select("*", k.isNull().alias(_NULL_FLAG), k.alias(_JOIN_KEY))
    # Repeats are removed on the bare key, before the flag: done after it, they would leave the right side partitioned for the join.
    r2 = right.select(key).where(F.col(key).isNotNull()).distinct().select(
        F.col(key).isNull().alias(_NULL_FLAG), F.col(key).alias(_JOIN_KEY))
    return l2.join(r2, [_NULL_FLAG, _JOIN_KEY], how).select(*[l2[c] for c in left.columns])
