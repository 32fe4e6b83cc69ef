"""Similarity self-join for texts within edit distance 1, without an all-pairs comparison."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    overlay,
    pmod,
    posexplode,
    sequence,
    split,
    when,
    xxhash64,
)

from quayside.operators.lookup import null_safe_join, lookup
from quayside.operators.sizing import shuffle_partitions
from quayside.storage.scratch import materialize


def pairs_within_one_edit(
    df: DataFrame, key: str, text_col: str, block_size: int = 100
) -> DataFrame:
    """Find all pairs of records whose texts are equal or differ by one code point.

    Returns ``key_a``, ``key_b`` and their edit ``distance``, with ``key_a < key_b``. Keys must be
    unique. Null or empty texts never match.

    Matching runs on deduplicated texts. Matches are then expanded back to record pairs in blocks
    of about ``block_size`` records, which distributes the work for a frequent text across
    many tasks.
    """
    df = materialize(
        df.select(col(key).alias("key"), col(text_col).alias("text")), "texts"
    )
    texts = df.filter(col("text") != "").groupBy("text")
    texts = materialize(
        texts.agg(F.min("key").alias("text_id"), count("*").alias("holders")), "texts"
    )
    exact_matches_df = texts.filter(col("holders") > 1).select(
        col("text_id").alias("one"),
        col("text_id").alias("other"),
        lit(0).alias("distance"),
        "holders",
    )
    matches_df = _verify_candidate_pairs(
        _find_candidate_pairs(materialize(_compute_signatures(texts), "signatures")),
        texts,
    ).unionByName(exact_matches_df)

    num_blocks = ceil(col("holders") / block_size)
    records_df = lookup(df, texts, "text", skewed_like=df)
    left_df = records_df.select(
        col("text_id").alias("one"), col("key").alias("one_key")
    )
    right_df = records_df.select(
        col("text_id").alias("other"),
        pmod(xxhash64("key"), num_blocks).alias("block"),
        col("key").alias("other_key"),
    )
    replicated_df = null_safe_join(matches_df, left_df, ["one"], "inner").withColumn(
        "block", explode(sequence(lit(0), num_blocks - 1))
    )
    # The output is far larger than the input, so AQE must not coalesce these partitions by input size.
    num_partitions = shuffle_partitions(df)
    return (
        replicated_df.repartition(num_partitions, "other", "block")
        .join(right_df, ["other", "block"])
        .filter((col("distance") == 1) | (col("one_key") < col("other_key")))
        .select(
            least("one_key", "other_key").alias("key_a"),
            greatest("one_key", "other_key").alias("key_b"),
            "distance",
        )
    )


def _compute_signatures(texts_df: DataFrame) -> DataFrame:
    """Hash each full text and its variants with one character masked (``blanked``) or ``deleted``.

    A text's hash is the XOR of its (position, character) hashes. Each variant can then be
    derived in constant time, so long texts stay cheap.
    """
    chars_df = texts_df.repartition("text_id").select(
        "text_id", posexplode(split("text", "")).alias("at", "letter")
    )
    char_hash = xxhash64("at", "letter")
    shifted_hash = xxhash64(col("at") - 1, "letter")
    window = Window.partitionBy("text_id").orderBy("at")

    def xor_all(hashes: Column) -> Column:
        return bit_xor(hashes).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )

    def xor_prefix(hashes: Column) -> Column:
        return bit_xor(hashes).over(window.rowsBetween(Window.unboundedPreceding, 0))

    prefix_hash = xor_prefix(char_hash).bitwiseXOR(char_hash)
    suffix_hash = xor_all(shifted_hash).bitwiseXOR(xor_prefix(shifted_hash))
    return chars_df.select(
        "text_id",
        "at",
        when(col("at") == 0, xor_all(char_hash)).alias("whole"),
        xor_all(char_hash).bitwiseXOR(char_hash).alias("blanked"),
        prefix_hash.bitwiseXOR(suffix_hash).alias("deleted"),
    )


def _find_candidate_pairs(signatures_df: DataFrame) -> DataFrame:
    """Find pairs of text IDs that share a signature. Only hash collisions cause false positives.

    Equal ``blanked`` hashes indicate a substitution; a ``deleted`` hash matching ``whole`` indicates an insertion.
    """

    def join_on_signature(left_col: str, right_col: str) -> DataFrame:
        left_df = signatures_df.select(
            col(left_col).alias("signature"), col("text_id").alias("one"), "at"
        )
        right_df = signatures_df.select(
            col(right_col).alias("signature"), col("text_id").alias("other")
        )
        return left_df.join(right_df, "signature")

    substitutions_df = join_on_signature("blanked", "blanked").filter(
        col("one") < col("other")
    )
    return (
        substitutions_df.unionByName(join_on_signature("deleted", "whole"))
        .groupBy("one", "other")
        .agg(F.min("at").alias("at"))
    )


def _verify_candidate_pairs(candidates_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Verify each edit at its known position. Unlike computing a full edit distance, this takes linear time."""

    def delete_char(text_col: str) -> Column:
        return overlay(text_col, lit(""), col("at") + 1, 1)

    left_df = texts_df.select(
        col("text_id").alias("one"), col("text").alias("one_text")
    )
    right_df = texts_df.select(
        col("text_id").alias("other"), col("text").alias("other_text"), "holders"
    )
    return (
        candidates_df.join(left_df, "one")
        .join(right_df, "other")
        .filter(
            delete_char("one_text").isin(col("other_text"), delete_char("other_text"))
        )
        .select("one", "other", lit(1).alias("distance"), "holders")
    )
