"""Jobs over landed-file manifests, checkpoints and text search."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import manifest as M
from .context import FeedTables

# Token searched for by the file-search job, besides every active policy number.
SEARCH_TOKEN = "AL000000000"


def _ft(spark: SparkSession, data_dir: str) -> FeedTables:
    return FeedTables(spark, data_dir, materialize=False)


def list_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ft(spark, data_dir).manifest


def rank_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ft(spark, data_dir).ranked.select("profile", "agency", "file_name", "sort_key", "rank")


def nth_newest_feed_file(spark: SparkSession, data_dir: str) -> DataFrame:
    ranked = _ft(spark, data_dir).ranked
    return M.nth_newest_feed_file(ranked, 0).unionByName(M.nth_newest_feed_file(ranked, 2))


def pending_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    ft = _ft(spark, data_dir)
    return M.pending_feed_files(ft.ranked, ft.table("checkpoints")).select(
        "profile", "agency", "file_name", "apply_order"
    )


def late_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    ft = _ft(spark, data_dir)
    return M.late_feed_files(ft.ranked, ft.table("checkpoints")).select(
        "profile", "agency", "file_name", "received_at", F.col("checkpoint_file")
    )


def feed_lag_by_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    ft = _ft(spark, data_dir)
    return M.feed_lag_by_agency(ft.ranked, ft.table("checkpoints"))


# Characters of a "word": a maximal run of letters, digits and hyphens.
WORD = r"[\p{L}\p{N}-]+"


def _shape(text: Column) -> Column:
    """``text`` with each character replaced by its kind: digit, capital, small letter, hyphen or other."""
    for kind, sign in (("[0-9]", "9"), ("[A-Z]", "A"), ("[a-z]", "a"), ("[^9Aa-]", "~")):
        text = F.regexp_replace(text, kind, sign)
    return text


def _ends(shape: Column, start: Column, length: Column) -> Column:
    """The length of a substring and the kinds of its first and last two characters, as one text."""
    few = F.least(F.lit(2), length)
    return F.concat_ws(" ", length.cast("string"), F.substring(shape, start, few), F.substring(shape, start + length - few, few))


def _pieces(units: DataFrame, column: str, ends: list[tuple[int, str]]) -> DataFrame:
    """(file, unit, piece) for every substring of ``column`` with one of the lengths and ``ends``."""
    n, lengths = F.col("n"), sorted({length for length, _ in ends})
    sized = units.select("file_name", "unit", column, _shape(F.col(column)).alias("shape"),
                         F.explode(F.array(*[F.lit(length) for length in lengths])).alias("n"))
    known = F.array(*[F.lit(e) for _, e in ends])
    starts = F.filter(F.sequence(F.lit(1), F.length(column) - n + 1), lambda p: F.array_contains(known, _ends(F.col("shape"), p, n)))
    subs = F.transform(starts, lambda p: F.substring(F.col(column), p, n))
    return sized.filter(F.length(column) >= n).select("file_name", "unit", F.explode(F.array_distinct(subs)).alias("piece"))


def search_texts(feed_lines: DataFrame, policy_xml: DataFrame, tokens: DataFrame) -> DataFrame:
    """(token, file, hits) for every file whose lines contain a token as a substring.

    Exact and fully distributed, with no token list broadcast and no pair
    of every text with every token.  Each token is anchored on its longest
    word (a maximal run of letters, digits and hyphens); every occurrence of
    the token contains its anchor inside one word of the text.  Texts are
    split into words, the words yield their substrings of the anchor
    lengths, and those join the anchors by equality.  Substrings that begin
    or end with other kinds of characters than any anchor of their length
    are left out before the join, which spares moving most of the text.  A
    token that is a single word needs no further check; any other token is
    confirmed with ``contains`` on the few candidate texts.  Tokens without
    a word character fall back to substrings of the whole text.  Only the
    distinct anchor lengths and kinds of ends reach the driver.
    """
    tokens = tokens.filter(F.col("token").isNotNull() & (F.length("token") > 0)).distinct()
    words_of = F.regexp_extract_all(F.col("token"), F.lit(WORD), 0)
    anchor = F.aggregate(words_of, F.lit(""), lambda acc, w: F.when(F.length(w) > F.length(acc), w).otherwise(acc))
    tokens = tokens.withColumn("anchor", F.nullif(anchor, F.lit(""))).withColumn(
        "anchor", F.coalesce(F.col("anchor"), F.col("token"))
    )
    tokens = tokens.withColumn("whole_text", ~F.col("token").rlike(WORD))
    length = F.length("anchor")
    ends = tokens.select("whole_text", length.alias("n"), _ends(_shape(F.col("anchor")), F.lit(1), length).alias("ends")).distinct()
    by_kind: dict[bool, list[tuple[int, str]]] = {}
    for r in ends.collect():
        by_kind.setdefault(r["whole_text"], []).append((r["n"], r["ends"]))
    texts = feed_lines.select("file_name", F.col("line_no").alias("unit"), F.col("line").alias("text")).unionByName(
        policy_xml.select("file_name", F.col("element_no").alias("unit"), F.col("fragment").alias("text"))
    )
    found = []
    if by_kind.get(False):
        words = texts.select("file_name", "unit",
                             F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(WORD), 0))).alias("w"))
        pieces = _pieces(words, "w", by_kind[False])
        found.append(pieces.join(tokens.filter(~F.col("whole_text")), F.col("piece") == F.col("anchor")))
    if by_kind.get(True):
        pieces = _pieces(texts, "text", by_kind[True])
        found.append(pieces.join(tokens.filter(F.col("whole_text")), F.col("piece") == F.col("anchor")))
    hits = found[0]
    for f in found[1:]:
        hits = hits.unionByName(f)
    single = hits.filter(F.col("token") == F.col("anchor")).select("token", "file_name", "unit")
    other = (
        hits.filter(F.col("token") != F.col("anchor")).select("token", "file_name", "unit").distinct()
        .join(texts, ["file_name", "unit"]).filter(F.col("text").contains(F.col("token")))
        .select("token", "file_name", "unit")
    )
    return single.unionByName(other).groupBy("token", "file_name").agg(
        F.count_distinct("unit").cast("bigint").alias("hits")
    )


def search_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files mentioning the search token or any active policy's number."""
    ft = _ft(spark, data_dir)
    active = ft.policies.filter(F.col("status") == "Active").select(F.col("number").alias("token"))
    tokens = active.unionByName(spark.range(1).select(F.lit(SEARCH_TOKEN).alias("token")))
    return search_texts(ft.feed_lines, ft.policy_xml, tokens)
