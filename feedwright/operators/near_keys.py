"""Pairs of match keys that differ by at most two typed characters.

Comparing every reported key with every policy's would grow with the product of the two.  Instead each
key is cut into blocks: four short ones over its start, where the name, birth date and zip code tell
people apart, and one for the rest.  Two edits spoil at most two blocks, so two keys within that distance
agree on the other three, perhaps moved by a character or two.  Every choice of two spoilt blocks gives a
signature of the rest; equal signatures name the candidates, and only those are measured.
"""

from __future__ import annotations

from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_EDITS = 2
#: Where the blocks begin, in characters; the last one takes the rest of the key.
BLOCK_STARTS = (0, 6, 12, 18, 24)


def _signature(key: Column, spoilt: tuple[int, int], shifts: tuple[int, int]) -> Column:
    """A hash of the blocks not ``spoilt``; ``shifts`` is how far each spoilt block moves those after it."""
    kept = []
    for block, start in enumerate(BLOCK_STARTS):
        if block in spoilt:
            continue
        start += sum(s for b, s in zip(spoilt, shifts) if b < block)
        after = BLOCK_STARTS[block + 1] - BLOCK_STARTS[block] if block + 1 < len(BLOCK_STARTS) else 1 << 30
        kept.append(F.substring(key, start + 1, after))
    return F.xxhash64(F.lit(spoilt[0]), F.lit(spoilt[1]), *kept)


def _moves(spoilt: tuple[int, int]) -> list[tuple[int, int]]:
    """The shifts to look for.

    Neighbouring blocks share both edits.  Blocks apart have one each, since two edits in one block are
    found with that block and a neighbour.  Nothing comes after the last block, so its shift is not looked for.
    """
    last = len(BLOCK_STARTS) - 1
    if spoilt[1] == spoilt[0] + 1:
        return [(0, 0)] if spoilt[1] == last else [(0, s) for s in range(-MOST_EDITS, MOST_EDITS + 1)]
    return list(product((-1, 0, 1), (0,) if spoilt[1] == last else (-1, 0, 1)))


def near_keys(left: DataFrame, right: DataFrame) -> DataFrame:
    """(left_key, right_key, distance) for all distinct lower-cased ``match_key`` values at most two edits apart."""
    pairs = list(combinations(range(len(BLOCK_STARTS)), 2))

    def hashed(rows: DataFrame, name: str) -> DataFrame:
        keys = rows.select(F.lower("match_key").alias(name)).filter(F.col(name).isNotNull()).distinct()
        return keys.withColumn(f"{name}_hash", F.xxhash64(name))

    def signed(keys: DataFrame, name: str, signatures: list[Column]) -> DataFrame:
        return keys.select(f"{name}_hash", F.explode(F.array_distinct(F.array(*signatures))).alias("_signature"))

    key, left, right = F.col("left_key"), hashed(left, "left_key"), hashed(right, "right_key")
    probes = signed(left, "left_key", [_signature(key, p, m) for p in pairs for m in _moves(p)])
    index = signed(right, "right_key", [_signature(F.col("right_key"), p, (0, 0)) for p in pairs])
    # A key has dozens of signatures, which Spark's size estimate leaves out: without the hint it may broadcast them all.
    # They travel with the key's hash only; keys that share a hash are all measured.
    found = probes.join(index.hint("merge"), "_signature").select("left_key_hash", "right_key_hash").distinct()
    found = found.join(left, "left_key_hash").join(right, "right_key_hash")
    distance = F.levenshtein("left_key", "right_key", MOST_EDITS)
    return found.select("left_key", "right_key", distance.alias("distance")).filter(F.col("distance") >= 0)


def suggest_matches(feed: DataFrame, scope: DataFrame) -> DataFrame:
    """Each ``feed`` number with every policy whose match key is at most two edits from one of the number's own."""
    reported = feed.select("number", F.lower("match_key").alias("left_key")).filter(F.col("left_key").isNotNull()).distinct()
    policies = scope.select("id", F.col("number").alias("policy_number"), F.lower("match_key").alias("right_key"))
    found = reported.join(near_keys(feed, scope), "left_key").join(policies, "right_key")
    return found.groupBy("number", "id", "policy_number").agg(F.min("distance").alias("distance"))
