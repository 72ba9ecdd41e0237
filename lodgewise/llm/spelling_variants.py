"""Groups the spelling variants of a corpus's words by asymmetric chunks.

Two words that differ by one edit agree in one half at least.  So each word
offers its two halves as chunks, and the words that may be its variants, those
as long as it or one code point shorter, offer their grams at the same places,
counted from the nearer end, which allows for a shift by one.  A half that very
many words have in common would pair them all.  The other half, which then holds
the edit, is therefore cut in two as well, and one of its parts must agree too.
Words that meet are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgewise.llm.components import saved

LETTER_RUN = r"[A-Za-zÀ-ÿ]+"
MIN_LENGTH = 5
MIN_COUNT = 3


def lower_ascii(text: Column) -> Column:
    """``text`` with A to Z in lower case and every other letter as it is."""
    capitals = "".join(map(chr, range(ord("A"), ord("Z") + 1)))
    return F.translate(text, capitals, capitals.lower())


def letter_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, word`` for each run of Latin letters in each text, in lower case (A to Z only)."""
    runs = F.regexp_extract_all(F.col("text"), F.lit(f"({LETTER_RUN})"), F.lit(1))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", lower_ascii(F.col("word")))


def _cuts(length: Column) -> list[tuple[Column, Column]]:
    """Start and end of the four parts of a word: either half, cut in two."""
    half = F.floor(length / 2).cast("int")
    first, second = F.floor(half / 2).cast("int"), half + F.floor((length - half) / 2).cast("int")
    return [(F.lit(0), first), (first, half), (half, second), (second, length)]


def _offers(words: DataFrame, longer: int) -> DataFrame:
    """What each word offers to words ``longer`` code points longer: all of it but one part."""
    whole = F.char_length("word") + longer
    parts = F.array(*(
        F.struct(F.xxhash64(whole, F.lit(i), F.substring("word", F.lit(1), start),
                            F.right("word", whole - end)).alias("kept"), end.cast("int").alias("end"))
        for i, (start, end) in enumerate(_cuts(whole))))
    return words.select("word", "n", F.explode(parts).alias("part")).select("word", "n", "part.kept", "part.end")


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, near, near_n`` for both orders of each two words of ``words(word, n)`` one edit apart.

    ``words`` must not repeat a word.
    """
    chunks = _offers(words, 0)
    grams = _offers(words, 0).withColumn("shorter", F.lit(False)).unionByName(
        _offers(words, 1).withColumn("shorter", F.lit(True)))
    grams = grams.select("kept", F.col("word").alias("near"), F.col("n").alias("near_n"), "shorter")
    # Words can agree outside of several parts; they meet in the one where they first differ.
    first_here = F.substring("word", F.lit(1), F.col("end")) != F.substring("near", F.lit(1), F.col("end"))
    pairs = chunks.join(grams, "kept").where(
        (F.col("shorter") | (F.col("near") < F.col("word"))) & first_here
        & (F.levenshtein("word", "near", 1) == 1)).select("word", "n", "near", "near_n")
    return pairs.select(F.explode(F.array(
        F.struct("word", "n", "near", "near_n"),
        F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"),
                 F.col("word").alias("near"), F.col("n").alias("near_n")))).alias("p")).select("p.*")


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for each word with a form: where its chain of forms ends.

    Each round doubles the steps taken.
    """
    at = saved(forms.select("word", F.col("form").alias("root")))
    while True:
        further = at.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = saved(at.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        at = moved.select("word", "root")
        if not moved.where("moved").take(1):
            return at


def spelling_variants(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """The usual spelling of every word of a corpus.

    ``words`` has a row with ``word`` for each occurrence; nulls are ignored, as are other
    columns.  Words shorter than ``min_length`` code points or with fewer than ``min_count``
    occurrences are left out.  Two words are near when one inserted, deleted or replaced
    code point turns one into the other.

    Returns ``word``, ``form`` (its most frequent near word, the least in code-point order of
    equally frequent ones, if that is at least twice as frequent as the word; else null),
    ``root`` (the last word reached from form to form), ``n`` (occurrences), ``n_near`` (near
    words) and ``form_n`` (occurrences of the form).  No words, no rows.
    """
    counted = saved(words.where(F.char_length("word") >= min_length).groupBy("word")
                    .agg(F.count("*").alias("n")).where(F.col("n") >= min_count))
    best = near_words(counted).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    usual = -F.col("best.less") >= 2 * F.col("n")
    formed = saved(counted.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n")))
    roots = _roots(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
