"""Rows that a join with a list of keys can touch, told from the others, which then need no shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.session import stored

#: Bits that keys are hashed to, and bits in one row of Spark's bitmap functions. All rows together take 2 MB at most.
BITS, ROW_BITS = 2**24, 2**15


def split_by_keys(rows: DataFrame, key: Column, listed: DataFrame, listed_key: Column) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose ``key`` may be among the ``listed`` ones, and those whose key surely is not.

    The keys must have the same type; nulls equal each other. Together the two
    parts are all of ``rows``, columns as they were. The first holds every row
    with a listed key and few others while the list has up to some two million
    different keys. With more keys the results stay right, but fewer rows are told apart.
    """
    place = lambda k: F.pmod(F.xxhash64(k), F.lit(BITS))
    at = listed.select(place(listed_key).alias("at"))
    maps = at.groupBy(F.expr(f"at div {ROW_BITS}").alias("part")).agg(F.expr(f"bitmap_construct_agg(at % {ROW_BITS})").alias("bits"))
    maps = stored(maps, "key-bitmaps")
    bit = place(key) % ROW_BITS
    byte = F.conv(F.hex(F.substring(maps["bits"], (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.coalesce((byte / F.pow(F.lit(2), bit % 8)).cast("int") % 2 == 1, F.lit(False))
    # The bitmaps have a fixed largest size, whatever the list's.
    met = rows.join(F.broadcast(maps), F.floor(place(key) / ROW_BITS) == maps["part"], "left")
    columns = [rows[c] for c in rows.columns]
    return met.where(is_set).select(*columns), met.where(~is_set).select(*columns)
