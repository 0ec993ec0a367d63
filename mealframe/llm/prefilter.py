"""Drop rows that cannot be in a set of ids before they are moved for a join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 26
# A bitmap is gathered in pieces of so many bits, and looked up in words of 64.
PIECE_BITS = 32_768


def _bitmap(members: DataFrame, slot: Column, slots: int) -> Column:
    """The bitmap with every `slot` of `members` set, as one array of 64-bit words."""
    pieces = (members.select(F.bitmap_bucket_number(slot + 1).alias("piece"), F.bitmap_bit_position(slot + 1).alias("at"))
              .groupBy("piece").agg(F.bitmap_construct_agg("at").alias("bits")))
    words = F.transform(F.sequence(F.lit(0), F.lit(PIECE_BITS // 64 - 1)), lambda i: F.conv(
        F.hex(F.substring("bits", i * 8 + 1, F.lit(8))), 16, -10).cast("long"))
    empty = F.array_repeat(F.lit(0).cast("long"), PIECE_BITS // 64)
    every = members.sparkSession.range(1, -(-slots // PIECE_BITS) + 1).withColumnRenamed("id", "piece")
    filled = every.join(pieces, "piece", "left").select(
        "piece", F.when(F.col("bits").isNull(), empty).otherwise(words).alias("words"))
    in_order = F.sort_array(F.collect_list(F.struct("piece", "words")))
    return filled.agg(F.flatten(F.transform(in_order, lambda p: p["words"])).alias("bitmap")).scalar()


def likely_in(df: DataFrame, column: str, members: DataFrame, member_column: str,
              slots: int = SLOTS) -> DataFrame:
    """Rows of `df` whose `column` may be among the members; a join must follow.

    The members mark slots of a bitmap that goes to every task: `slots` bits, 8 MB by
    default, whatever the number of members. No member is ever lost; rows of
    others pass about as often as slots are marked.
    """
    same = df.schema[column].dataType == members.schema[member_column].dataType
    slot_of = lambda c: F.pmod(F.xxhash64(F.col(c) if same else F.col(c).cast("string")), F.lit(slots))
    slot = slot_of(column)
    word = F.get(_bitmap(members, slot_of(member_column), slots), F.shiftright(slot, 6).cast("int"))
    # The first byte of a piece is the highest of its word.
    bit = slot.bitwiseAND(F.lit(63)).bitwiseXOR(F.lit(56)).cast("int")
    return df.where(F.getbit(word, bit) == 1)
