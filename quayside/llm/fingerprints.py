"""SimHash document fingerprinting and neighbour search within a Hamming radius.

The search uses the permuted block tables of Manku, Jain and Das Sarma (2007). The 64 bits are split
into blocks. Fingerprints within the radius differ in at most that many blocks, so they share a key
in a table keyed on the remaining blocks. Only Spark built-in functions are used.
"""

from itertools import combinations
from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    inline,
    least,
    lit,
    lower,
    octet_length,
    pmod,
    sequence,
    split,
    struct,
    xxhash64,
)

from quayside.functions.columns import named
from quayside.llm.simhash import BITS, hamming_distance, explode_shingles, vote
from quayside.operators.lookup import null_safe_join
from quayside.storage.scratch import materialize

_MAX_TERM_WEIGHT = 48
_TILE_SIZE = 256
_MAX_TABLES = 64


def fingerprint_documents(
    docs: DataFrame, keys: tuple[str, ...] = ("doc_id",), shingle_size: int = 3
) -> DataFrame:
    """Return the ``keys`` and a 64-bit ``fingerprint`` of each full ``text``, dropping other columns.

    Shingles are sequences of ``shingle_size`` lowercased words, weighted by frequency times length
    (capped at 48 bytes). Length is a proxy for rarity, so fingerprints need no corpus statistics
    and are comparable across corpora. Null and blank texts have fingerprint 0, tied bits are 0,
    and rows with identical keys and text are deduplicated.
    """
    words = array_remove(split(lower(coalesce("text", lit(""))), r"\s+"), "")
    hashed_docs = docs.select(
        *map(named, keys), "text", xxhash64("text").alias("text_hash")
    )
    shingles = explode_shingles(hashed_docs, [*keys, "text_hash"], words, shingle_size)
    weight = least(octet_length("shingle"), lit(_MAX_TERM_WEIGHT))
    return vote(shingles, [*keys, "text_hash"], weight).drop("text_hash")


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - hamming_distance(left, right) / BITS


def find_near_fingerprint_pairs(fingerprints: DataFrame, radius: int = 3) -> DataFrame:
    """Return one row per pair of distinct fingerprints within ``radius`` bits.

    The columns are ``fingerprint`` (the smaller value), ``other`` and ``distance``. Null fingerprints are ignored.
    """
    pairs = _find_neighbours(_deduplicate_fingerprints(fingerprints), radius).select(
        "fingerprint", explode("near").alias("near")
    )
    left = col("fingerprint")
    right = col("near.fingerprint")
    return pairs.filter(left < right).select(
        left, right.alias("other"), hamming_distance(left, right).alias("distance")
    )


def count_neighbours(fingerprints: DataFrame, radius: int = 3) -> DataFrame:
    """Set ``n_near`` to the number of other rows whose ``fingerprint`` is within ``radius`` bits.

    Neither exact nor near duplicates are exploded into pairs. A null fingerprint has a null count.
    """
    distinct = _deduplicate_fingerprints(fingerprints)
    neighbour_count = aggregate(
        "near", lit(0).cast("long"), lambda acc, neighbour: acc + neighbour["copies"]
    )
    near_counts = _find_neighbours(distinct, radius).select(
        "fingerprint", neighbour_count.alias("n_near")
    )
    exact_counts = distinct.select("fingerprint", (col("copies") - 1).alias("n_near"))
    counts = (
        near_counts.unionByName(exact_counts)
        .groupBy("fingerprint")
        .agg(F.sum("n_near").alias("n_near"))
    )
    return null_safe_join(fingerprints.drop("n_near"), counts, ["fingerprint"])


def table_masks(radius: int, fingerprint_count: int) -> list[int]:
    """Return a signed bitmask of each table's key bits. Larger corpora get more tables with longer keys."""
    if not 0 <= radius < BITS:
        raise ValueError(f"the radius must be from 0 to {BITS - 1}")
    n_blocks = radius + 1
    while BITS * (n_blocks - radius) // n_blocks < fingerprint_count.bit_length() - 3:
        if comb(n_blocks + 1, radius) > _MAX_TABLES:
            break
        n_blocks += 1
    blocks = [
        (1 << BITS * (block + 1) // n_blocks) - (1 << BITS * block // n_blocks)
        for block in range(n_blocks)
    ]
    return [
        (mask + 2**63) % 2**64 - 2**63
        for mask in map(sum, combinations(blocks, n_blocks - radius))
    ]


def _deduplicate_fingerprints(fingerprints: DataFrame) -> DataFrame:
    counts = (
        fingerprints.select("fingerprint")
        .dropna()
        .groupBy("fingerprint")
        .agg(count("*").alias("copies"))
    )
    return materialize(counts, "distinct-fingerprints")


def _find_neighbours(distinct: DataFrame, radius: int) -> DataFrame:
    """Return rows of ``fingerprint`` and a partial neighbour list, ``near``, that together list each neighbour once.

    To mitigate skew, large buckets are salted into tiles of bounded size. Each pair of tiles has
    its own join key, which distributes the bucket's comparisons across the cluster.
    """
    masks = array(
        *[lit(mask).cast("long") for mask in table_masks(radius, distinct.count())]
    )
    fingerprint = col("fingerprint")
    bucket_cols = ["mask", "key"]
    entries = distinct.withColumn("mask", explode(masks)).withColumn(
        "key", fingerprint.bitwiseAND(col("mask"))
    )
    collisions = entries.groupBy(bucket_cols).count().filter(col("count") > 1)
    tiles = (
        null_safe_join(
            entries,
            collisions.select(
                *bucket_cols, ceil(col("count") / _TILE_SIZE).alias("tiles")
            ),
            bucket_cols,
            "inner",
        )
        .groupBy(
            *bucket_cols,
            "tiles",
            pmod(xxhash64(fingerprint), col("tiles")).alias("tile"),
        )
        .agg(collect_list(struct(fingerprint, "copies")).alias("members"))
        .select(
            *bucket_cols,
            "tile",
            explode(sequence(lit(0), col("tiles") - 1)).alias("opposite"),
            "members",
        )
    )
    tile_pairs = tiles.join(
        tiles.toDF(*bucket_cols, "opposite", "tile", "others"),
        [*bucket_cols, "tile", "opposite"],
    )

    def is_neighbour_in_first_shared_table(candidate: Column) -> Column:
        differing_bits = fingerprint.bitwiseXOR(candidate["fingerprint"])
        first_shared_mask = get(
            F.filter(masks, lambda mask: differing_bits.bitwiseAND(mask) == 0), 0
        )
        return bit_count(differing_bits).between(1, radius) & (
            first_shared_mask == col("mask")
        )

    probes = tile_pairs.select("mask", "others", inline("members"))
    return probes.select(
        fingerprint,
        F.filter("others", is_neighbour_in_first_shared_table).alias("near"),
    )
