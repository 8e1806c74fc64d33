"""Small helpers for joining and filtering large tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, MapType, StringType, StructType

from tillroll.workspace import checkpoint_dir

#: A side of a join is sent to every executor only if it was measured and takes no more bytes.
BROADCAST_BYTES = 24 << 20
#: Bits that mark the keys of a larger side, 16 MB.
FILTER_BITS = 1 << 27


def held(df: DataFrame) -> DataFrame:
    """The rows written once to the shared checkpoint folder, from where later steps read them."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def measured_bytes(df: DataFrame) -> int:
    """About how many bytes the rows take in memory."""

    def width(name: str, kind: DataType) -> Column:
        if isinstance(kind, (StringType, BinaryType)):
            return F.coalesce(F.octet_length(name), F.lit(0)) + 16
        if isinstance(kind, (ArrayType, MapType, StructType)):
            return 2 * F.octet_length(F.to_json(F.struct(name))) + 16
        return F.lit(8)

    row = sum((width(f.name, f.dataType) for f in df.schema), F.lit(16))
    return df.agg(F.sum(row.cast("long"))).first()[0] or 0


def join_counted(large: DataFrame, side: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
    """Join with a written ``side``: sent to all executors if it is small, else both are shuffled."""
    return large.join(F.broadcast(side) if measured_bytes(side) <= BROADCAST_BYTES else side, list(on), how)


def _maybe_in(large: DataFrame, side: DataFrame, on: Sequence[str]) -> DataFrame:
    """``large`` with a column ``maybe``: false only for rows whose key ``side`` doesn't have."""
    place = F.pmod(F.xxhash64(*on), F.lit(FILTER_BITS)) + 1
    number = F.bitmap_bucket_number(place).alias("__bucket")
    bits = held(side.groupBy(number).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("__bits")))
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("__bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = large.withColumn("__bucket", number).join(F.broadcast(bits), "__bucket", "left")
    return found.withColumn("maybe", F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))).drop("__bucket", "__bits")


def join_filtered(large: DataFrame, side: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
    """``join_counted`` for long or very many rows: with a large side, only those that may have a partner are shuffled.

    ``how`` is inner, left_semi or left_anti.
    """
    if measured_bytes(side) <= BROADCAST_BYTES:
        return large.join(F.broadcast(side), list(on), how)
    marked = _maybe_in(large, side, on)
    joined = marked.where("maybe").drop("maybe").join(side, list(on), how)
    return joined.unionByName(marked.where("not maybe").drop("maybe")) if how == "left_anti" else joined
