"""Rows told apart by whether their key may be among some others.

A join deals out whole rows, texts included, even if few of them have a partner.  A
bitmap of the partners' keys leaves most rows where they lie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most bits of the bitmap, which has 16 for each key up to that; a row of it holds 2**15.
MOST_BITS = 1 << 27


def split_by_keys(rows: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The rows of ``rows`` that may have their ``key`` in ``keys``, and the others.

    Every row comes out once.  Those whose key is in ``keys`` are all in the first table,
    with a few more; rows without a key are in the second.  ``keys`` is read twice.
    """
    bits = min(MOST_BITS, 1 << max(15, (16 * keys.count()).bit_length()))
    place = F.xxhash64(key).bitwiseAND(F.lit(bits - 1))
    number = place + 1
    bitmap = F.broadcast(
        keys.where(F.col(key).isNotNull()).groupBy((F.bitmap_bucket_number(number) - 1).alias("__bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("__bitmap")))
    placed = rows.withColumn("__place", F.when(F.col(key).isNotNull(), place))
    marked = (F.expr("shiftright(__place, 15) = __bucket")
              & F.expr("getbit(cast(conv(hex(substring(__bitmap, cast(__place % 32768 div 8 as int) + 1, 1)), 16, 10) as int), cast(__place % 8 as int)) = 1"))
    return tuple(placed.join(bitmap, marked, how).drop("__place") for how in ("left_semi", "left_anti"))
