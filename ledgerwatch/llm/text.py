"""Row keys, word arrays and shingles as plain column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The six ASCII white-space characters; every other character belongs to a word.
SPACE = r"\x20\x09-\x0D"


def mark(doc_id: str, text: str) -> Column:
    """What tells rows with the same doc_id apart by their text."""
    return F.when(F.col(doc_id).isNull(), F.xxhash64(text)).otherwise(F.hash(text).cast("long"))


def with_keys(docs: DataFrame, *more: str) -> DataFrame:
    """doc_id, text and the columns `more`, with the keys that later joins go by.

    `doc` is the doc_id, or the largest long for a missing one; `mark` is a hash
    of the text and tells rows of one doc_id apart; it has 64 bits for rows without one.
    """
    return docs.select("doc_id", F.coalesce("doc_id", F.lit(2**63 - 1)).alias("doc"), mark("doc_id", "text").alias("mark"),
                       F.coalesce("text", F.lit("")).alias("text"), *more)


def words(text: Column, gap: str = f"[{SPACE}]+") -> Column:
    """The words between matches of `gap`, in order; none for a missing or blank text."""
    found = F.filter(F.split(text, gap), lambda w: w != "")
    return F.coalesce(found, F.array().cast("array<string>"))


def count_of(text: Column, characters: str) -> Column:
    """How many characters of a text are in a class, written as inside the brackets of a pattern."""
    return F.length(F.regexp_replace(text, f"[^{characters}]+", ""))


def shingles(word_array: Column, size: int, join: Callable[..., Column]) -> Column:
    """What `join` makes of every `size` neighbouring words, by position; none if there are fewer words."""
    n = F.size(word_array)
    every = F.transform(F.sequence(F.lit(0), n - size), lambda i: join(*(F.get(word_array, i + k) for k in range(size))))
    return F.coalesce(F.when(n >= size, every), F.array())


def shingle_hashes(word_array: Column, size: int) -> Column:
    """64-bit hashes of all shingles (see `shingles`)."""
    return shingles(word_array, size, F.xxhash64)
