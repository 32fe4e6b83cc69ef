"""Word shingles and the vote of their hashes, in built-in functions that compile into one loop."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_count,
    concat_ws,
    expr,
    greatest,
    inline_outer,
    lit,
    lower,
    lpad,
    size,
    xxhash64,
)

from quayside.functions.columns import named

BITS = 64


def explode_shingles(
    rows: DataFrame, keys: Sequence[str], words: Column, length: int
) -> DataFrame:
    """The ``keys`` with one ``shingle`` for each run of ``length`` words, joined by spaces, repeats included.

    Fewer words make one shingle, and no words make an empty one.
    """
    keys = [named(key) for key in keys]
    count = greatest(size("words") - (length - 1), lit(1))
    shifted = [
        F.slice("words", place + 1, count).alias(f"word_{place}")
        for place in range(length)
    ]
    runs = rows.select(*keys, words.alias("words")).select(
        *keys, inline_outer(arrays_zip(*shifted))
    )
    return runs.select(
        *keys, concat_ws(" ", *runs.columns[len(keys) :]).alias("shingle")
    )


def vote(terms: DataFrame, keys: Sequence[str], weight: Column) -> DataFrame:
    """One ``fingerprint`` for each value of ``keys``, from the XXH64 hashes of its ``shingle`` rows.

    A hash adds its ``weight`` to the bits that it has set and takes it from the others. Bits with
    a positive total are set. A document's votes are summed in its own task, before any shuffle.
    """
    keys = [named(key) for key in keys]
    hashed = terms.select(
        *keys, xxhash64("shingle").alias("hash"), weight.cast("long").alias("weight")
    )
    in_favour = [
        expr(f"sum(weight & -(shiftright(hash, {bit}) & 1))").alias(f"bit_{bit}")
        for bit in range(BITS)
    ]
    tallies = hashed.groupBy(*keys).agg(F.sum("weight").alias("all_votes"), *in_favour)
    bits = " | ".join(
        f"if(2 * bit_{bit} > all_votes, shiftleft(1L, {bit}), 0L)"
        for bit in range(BITS)
    )
    return tallies.select(*keys, expr(bits).alias("fingerprint"))


def hamming_distance(one: Column, other: Column) -> Column:
    """The number of bits in which two fingerprints differ."""
    return bit_count(one.bitwiseXOR(other))


def to_hex(fingerprint: Column | str) -> Column:
    """A fingerprint as 16 lowercase hexadecimal digits."""
    return lower(lpad(F.hex(fingerprint), BITS // 4, "0"))
