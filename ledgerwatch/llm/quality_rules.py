"""Line-first cleaning of raw documents.

Each line is judged on its own: by its punctuation, as navigation, and as
boilerplate.  Lines that fail are removed, and a document that loses too much of
its text with them is rejected.  Base rules on the whole text come first: too few
words, or too many words inside phrases that the text repeats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.text import SPACE, count_of, shingle_hashes, words

SYMBOLS = "#*$%&|<>"
#: Marks that ordinary prose uses rarely; a line fails when they make up too much of it.
MARKS = SYMBOLS + r"!?=_~^{}@+\[\]\\"
MARK_SHARE = 0.1
#: What menus and bread crumbs put between their entries.
SEPARATORS = "|»›•·→"
FEWEST_SEPARATORS = 3
SEPARATOR_SHARE = 0.04
#: Phrases of notices that pages carry beside their text; they count in short lines only.
BOILERPLATE = ("all rights reserved", "privacy policy", "terms of use", "terms of service", "cookie",
               "enable javascript", "sign up for", "log in", "subscribe to", "read more", "share this", "click here")
LONGEST_NOTICE = 200
#: Share of the characters a document may lose.
MOST_LOST = 0.3
FEWEST_WORDS = 20
REPEAT_WINDOW = 8
MOST_REPEATED_PERCENT = 30


def line_fails(line: Column) -> Column:
    """Whether a line breaks the punctuation, the navigation or the boilerplate rule."""
    size = F.length(line)
    marks, separators = (F.size(F.split(line, f"[{x}]")) - 1 for x in (MARKS, SEPARATORS))
    notice = line.rlike(rf"(?i)\b(?:{'|'.join(BOILERPLATE)})")
    return ((marks > size * MARK_SHARE)
            | ((separators >= FEWEST_SEPARATORS) & (separators > size * SEPARATOR_SHARE))
            | ((size <= LONGEST_NOTICE) & notice))


def doubled(hashes: Column) -> Column:
    """Hashes with their positions in hash order; null when no hash occurs twice."""
    pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), pairs)


def covered(pairs: Column, window: int) -> Column:
    """Number of words under windows that occur more than once, from the column `doubled` gives.

    Neighbours in hash order are equal windows; their positions, put back in text order, give the cover.
    """
    same = lambda i, j: F.get(pairs, i)["h"] == F.get(pairs, j)["h"]
    repeats = F.filter(F.sequence(F.lit(0), F.size(pairs) - 1), lambda i: same(i, i - 1) | same(i, i + 1))
    places = F.array_sort(F.transform(repeats, lambda i: F.get(pairs, i)["at"]))
    start = F.struct(F.lit(0).alias("n"), F.lit(-window).alias("last"))
    step = lambda s, p: F.struct((s["n"] + F.least(F.lit(window), p - s["last"])).alias("n"), p.alias("last"))
    return F.coalesce(F.aggregate(places, start, step, lambda s: s["n"]), F.lit(0))


def cleaned(docs: DataFrame) -> DataFrame:
    """Each document with its counts, its clean text and the verdict.

    Returns doc_id, n_words, word_chars (characters in words), n_symbols,
    n_dup_lines (lines equal to an earlier one), n_repeat_words, base_failed,
    clean_text (the lines that pass, joined as before), lost_chars and kept.
    A missing or blank text has no words and fails the base rules; repeated rows
    are judged alike.  Other columns of `docs` are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    base = (docs.select("doc_id", text.alias("text"))
            .select("doc_id", "text", words(F.col("text")).alias("words"), F.split("text", "\n").alias("lines"))
            .withColumn("hashes", shingle_hashes(F.col("words"), REPEAT_WINDOW))
            .withColumn("doubled", doubled(F.col("hashes")))
            .withColumn("filled", F.filter("lines", lambda x: x.rlike(f"[^{SPACE}]")))
            .withColumn("clean_text", F.array_join(F.filter("lines", lambda x: ~line_fails(x)), "\n")))
    counted = base.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        count_of(F.col("text"), SYMBOLS).cast("long").alias("n_symbols"),
        (F.size("filled") - F.size(F.array_distinct("filled"))).cast("long").alias("n_dup_lines"),
        covered(F.col("doubled"), REPEAT_WINDOW).cast("long").alias("n_repeat_words"), "clean_text")
    lost = F.col("word_chars") - F.length(F.regexp_replace("clean_text", f"[{SPACE}]+", ""))
    failed = ((F.col("n_words") < FEWEST_WORDS)
              | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")))
    return (counted.withColumns({"base_failed": failed, "lost_chars": lost})
            .withColumn("kept", ~F.col("base_failed") & (F.col("lost_chars") <= MOST_LOST * F.col("word_chars"))))
