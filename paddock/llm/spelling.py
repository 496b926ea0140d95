"""Groups spelling variants: words that differ by one letter.

Every word is marked with a terminator and turned through all its rotations. In
the rotation that ends in some letter, everything before it is a prefix that
skips just this letter. So words that differ by one replaced letter share such a
prefix, and a word that lacks the letter has the prefix as a whole rotation.
Sorting the rotations brings these words together. Such a group holds at most
one word for each letter of the alphabet and one without, however large the
vocabulary is, and no pair of words meets twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .store import written

NOT_LETTERS = "[^A-Za-zÀ-ÿ]+"
END = "$"


def vocabulary(documents: DataFrame, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """(word, n): runs of Latin letters with A-Z in lower case, and how often
    each occurs in all texts."""
    small = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = documents.select(F.explode(F.split(small, NOT_LETTERS)).alias("word")).where(F.length("word") >= least_length)
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count)


def neighbours(words: DataFrame) -> DataFrame:
    """For every word with near words: how many, and the most frequent of them
    (ties: the first in code-point order) as ``nearest`` with its count."""
    # The rotation from place p on ends in the letter before p; the first one ends in the terminator.
    rotation = f"concat(substring(word, p), '{END}', substring(word, 1, p - 1))"
    places = "sequence(1, length(word) + 1)"
    whole = f"transform({places}, p -> named_struct('prefix', {rotation}, 'whole', true, 'first', true))"
    # Of equal letters in a row, taking out any one gives the same word: only the first counts.
    first = "p = 2 or substring(word, p - 1, 1) <> substring(word, p - 2, 1)"
    cut = f"""transform(sequence(2, length(word) + 1), p -> named_struct(
        'prefix', concat(substring(word, p), '{END}', substring(word, 1, p - 2)), 'whole', false, 'first', {first}))"""
    rotations = words.select("word", "n", F.inline(F.expr(f"concat({whole}, {cut})")))
    groups = rotations.groupBy("prefix").agg(F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("rank"), "word", "whole", "first"))).alias("members"))
    met = groups.where("size(members) > 1").select(F.explode("members").alias("own"), "members")
    near = """filter(members, m -> m.word <> own.word and (not m.whole and not own.whole or m.whole <> own.whole and m.first and own.first))"""
    found = met.select("own.word", F.expr(near).alias("near")).where("size(near) > 0")
    best = F.min(F.struct(F.col("near")[0]["rank"].alias("rank"), F.col("near")[0]["word"].alias("word"))).alias("best")
    return found.groupBy("word").agg(F.sum(F.size("near")).alias("n_near"), best).select(
        "word", "n_near", F.col("best.word").alias("nearest"), (-F.col("best.rank")).alias("nearest_n")
    )


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): the last form that following forms
    reaches. Each pass doubles the steps taken; as every form is at least twice
    as frequent as its word, a few passes are enough."""
    steps = written(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = written(steps.join(onward, "root", "left"), "roots")
        steps = joined.select("word", F.coalesce("further", "root").alias("root"))
        if joined.where("further is not null").isEmpty():
            return steps


def variants(documents: DataFrame, least_length: int = 5, least_count: int = 3, ratio: int = 2) -> DataFrame:
    """Spelling variants among the words of all texts.

    Returns one row per word of ``least_length`` letters that occurs
    ``least_count`` times: word, form (its most frequent near word, if that is
    ``ratio`` times as frequent), root (where following forms ends; the word
    itself without a form), n (occurrences), n_near (words one letter away) and
    form_n (the form's occurrences).

    Null and empty texts have no words. Repeated rows count again. No input
    gives no rows. Only the column ``text`` is read.
    """
    words = written(vocabulary(documents, least_length, least_count), "words")
    near = neighbours(words)
    known = written(words.join(near, "word", "left"), "near")
    chosen = F.col("nearest_n") >= ratio * F.col("n")
    known = known.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(chosen, F.col("nearest")).alias("form"), F.when(chosen, F.col("nearest_n")).alias("form_n"),
    )
    roots = _roots(known.where("form is not null"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
