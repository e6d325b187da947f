"""Counts over whole texts in Spark expressions: words, symbols, repeated lines and repeated passages."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: White space between words: blank, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\f\r"
#: A passage is repeated if this many words in a row are found twice or more in a text.
WINDOW = 8

SYMBOLS = r"[#*$%&|<>]"
CAPITALS = r"[A-Z]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once for each row however often ``body`` names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def count_of(text: Column, characters: str) -> Column:
    """How many of a text's characters belong to the class ``characters``."""
    return F.length(text) - F.length(F.regexp_replace(text, f"{characters}+", ""))


def words_of(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def _covered(windows: Column) -> Column:
    """Words within the ``windows`` (hashes by place) that another window equals."""
    def places(pairs: Column) -> Column:
        def twin(pair: Column, i: Column) -> Column:
            same = [F.get(pairs, i + step)["hash"].eqNullSafe(pair["hash"]) for step in (-1, 1)]
            return same[0] | same[1]
        return F.sort_array(F.transform(F.filter(pairs, twin), lambda pair: pair["place"]))

    def total(found: Column) -> Column:
        gaps = F.transform(found, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(p - F.get(found, i - 1), F.lit(WINDOW))))
        return F.aggregate(gaps, F.lit(0), lambda a, b: a + b)

    pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
    return let(let(pairs, places), total)


def repeated_words(words: Column) -> Column:
    """Words that lie in a window of ``WINDOW`` words found twice or more in the text, its first place included."""
    def windows(hashes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(hashes) - (WINDOW - 1))
        return F.transform(starts, lambda i: F.xxhash64(F.slice(hashes, i, F.lit(WINDOW))))

    def count(found: Column) -> Column:
        return F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(_covered(found))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) <= WINDOW, 0).otherwise(let(let(hashes, windows), count))


def statistics(text: Column) -> Column:
    """A struct of counts over a whole text; a null text has no words.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (lines with a word that equal
    an earlier line), ``n_repeat_words`` (see ``repeated_words``) and ``n_capitals`` (A-Z).
    """
    def lines(found: Column) -> Column:
        return F.size(found) - F.size(F.array_distinct(found))

    def of_words(words: Column) -> Column:
        return F.struct(F.size(words).alias("n_words"), F.length(F.array_join(words, "")).alias("word_chars"),
                        repeated_words(words).alias("n_repeat_words"))

    def counts(text: Column) -> Column:
        with_words = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
        others = {"n_symbols": count_of(text, SYMBOLS), "n_dup_lines": let(with_words, lines), "n_capitals": count_of(text, CAPITALS)}
        return let(let(words_of(text), of_words), lambda own: F.struct(
            *[own[name].cast("long").alias(name) for name in ("n_words", "word_chars", "n_repeat_words")],
            *[value.cast("long").alias(name) for name, value in others.items()]))

    return let(F.coalesce(text, F.lit("")), counts)
