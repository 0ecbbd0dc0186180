"""Quality rules for training texts as one projection of column functions.

A text is measured once (counts of words, characters, lines and what repeats)
and kept when every ratio lies within its limits in ``LIMITS``. The table can be
replaced by the caller; it is compiled into one condition, with no function of
our own and no shuffle, so a filter on the verdict runs where the file is read.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = "[^\\x20\\x09-\\x0D]+"
BLANK = "[\\x20\\x09-\\x0D]+"
SYMBOLS = "[^#*$%&|<>]+"
#: Words in a window that should not occur twice in a text.
WINDOW = 8

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in is that it for was on with as at be by this are from or an a "
    "le la les de des du et un une en que qui est pour dans sur au "
    "der die das und ist von zu mit den ein eine auf im nicht für als "
    "el los las y del que por con una para se no es su al").split()

#: Smallest and largest value of each ratio in texts worth keeping (None: no limit).
LIMITS: dict[str, tuple[float | None, float | None]] = {
    "chars_per_word": (2.5, 12.0),
    "symbols_per_word": (None, 0.1),
    "stop_word_share": (0.01, None),
    "repeated_line_share": (None, 0.5),
}


def _hashes_of_windows(size: int) -> Column:
    """A hash for each run of ``size`` words, from the hashes of the words."""
    return F.transform(F.sequence(F.lit(0), F.col("n_words").cast("int") - size),
                       lambda i: F.xxhash64(*[F.get("hashed", i + k) for k in range(size)]))


def _covered(positions: Column, size: int) -> Column:
    """Words inside windows of ``size`` words that begin at the sorted ``positions``."""
    return F.aggregate(
        positions, F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach")),
        lambda seen, at: F.struct((seen["n"] + at + size - F.greatest(seen["reach"], at)).alias("n"), (at + size).alias("reach")))["n"]


def measure(docs: DataFrame) -> DataFrame:
    """Add the counts that the rules need to documents with a ``text`` column.

    n_words, word_chars, n_symbols, n_lines (lines with a word), n_dup_lines
    (those equal to an earlier one), n_stop_words and n_repeat_words (words in
    windows of eight words that occur more than once). A NULL text counts as
    empty: all counts are 0. Columns of these names are replaced, others stay.
    """
    text = F.coalesce("text", F.lit(""))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    words = docs.select(row.alias("row"), F.filter(F.split(text, BLANK), lambda w: w != "").alias("words"),
                        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
                        F.length(F.regexp_replace(text, SYMBOLS, "")).cast("long").alias("n_symbols"),
                        F.length(F.regexp_replace(text, BLANK, "")).cast("long").alias("word_chars"))
    counted = words.select(
        "row", "n_symbols", "word_chars", F.size("words").cast("long").alias("n_words"), F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("words", lambda w: w.isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashed"))
    windows = counted.withColumn("windows", F.when(F.col("n_words") > WINDOW, _hashes_of_windows(WINDOW)))
    ordered = windows.withColumn("ordered", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    twice = ordered.withColumn("twice", F.array_sort(F.transform(
        F.filter("ordered", lambda x, k: F.coalesce(F.get("ordered", k + 1)["h"] == x["h"], F.lit(False))
                 | F.coalesce(F.get("ordered", k - 1)["h"] == x["h"], F.lit(False))), lambda x: x["i"])))
    names = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_stop_words", "n_repeat_words"]
    return (twice.withColumn("n_repeat_words", F.coalesce(_covered(F.col("twice"), WINDOW), F.lit(0)).cast("long"))
            .select(*[F.col("row")[c].alias(c) for c in docs.columns if c not in names], *names))


def within(limits: Mapping[str, tuple[float | None, float | None]] = LIMITS) -> Column:
    """One condition over the counts of ``measure``: every ratio lies within its limits.

    Ratios of a text without words are 0, so such a text fails a lower limit.
    """
    per_word = F.greatest("n_words", F.lit(1))
    ratios = {
        "chars_per_word": F.col("word_chars") / per_word,
        "symbols_per_word": F.col("n_symbols") / per_word,
        "stop_word_share": F.col("n_stop_words") / per_word,
        "repeated_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
    }
    kept = F.lit(True)
    for name, (low, high) in limits.items():
        if low is not None:
            kept = kept & (ratios[name] >= low)
        if high is not None:
            kept = kept & (ratios[name] <= high)
    return kept


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the documents table; very short and very repetitive texts fail whatever the ratios say."""
    counts = measure(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return counts.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & within()).alias("kept"))
