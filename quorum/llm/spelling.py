"""Spelling variants: words that differ by one letter, led back to the form they most likely stand for.

Candidates come from an index of variable-length grams. A gram that few words hold stays short; one that
many hold is told apart by its next letter, up to a longest length. One edit touches only the grams over
its place, so two words one edit apart share all others. Each word therefore enters the lists of
its rarest grams only, one more than any edit can touch, and words that meet in a list are compared exactly.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quorum.llm.hashing import text_slices
from quorum.session import write_and_reread

SHORTEST_GRAM, LONGEST_GRAM = 2, 4
#: A gram is told apart by its next letter if more words than this hold it.
LIST_LENGTH = 50
#: Bound of the dictionary of such grams; with more words the list length grows instead.
DICTIONARY_GRAMS = 300_000
#: Stands behind the last letter of a word.
END = "$"
#: Distinct keys that a task counts before it passes them on.
KEYS_COUNTED = 300_000

#: Words have at least so many letters and so many occurrences.
LEAST_LETTERS, LEAST_COUNT = 7, 2
#: A word stands for a near word that is at least so many times as frequent.
FORM_RATIO = 10
_LOWER = {k: k + 32 for k in range(65, 91)}


def counted(rows: DataFrame, column: str, keys: Callable[[str], list[str]]) -> DataFrame:
    """``key`` and ``n``: how often each of ``keys(text)`` comes in all rows; tasks add up their own first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()
        for batch in batches:
            for part in text_slices(batch, column):
                for text in part.column(column).to_pylist():
                    held.update(keys(text))
                if len(held) > KEYS_COUNTED:
                    yield pa.RecordBatch.from_pydict({"key": list(held), "n": list(held.values())})
                    held.clear()
        yield pa.RecordBatch.from_arrays([pa.array(list(held), pa.string()), pa.array(list(held.values()), pa.int64())], ["key", "n"])

    return (rows.where(F.col(column).isNotNull()).select(column).mapInArrow(count, "key string, n long")
            .groupBy("key").agg(F.sum("n").alias("n")))


def count_words(docs: DataFrame, text_col: str = "text", least_letters: int = LEAST_LETTERS) -> DataFrame:
    """``word`` and ``n`` of all words in the texts: runs of Latin letters, with A-Z in lower case. Null texts have none."""
    find = re.compile(f"[A-Za-zÀ-ÿ]{{{least_letters},}}").findall
    words = counted(docs.select(F.col(f"`{text_col}`").alias("text")), "text", find)
    lowered = F.translate("key", "".join(map(chr, _LOWER)), "".join(map(chr, _LOWER.values())))
    return words.groupBy(lowered.alias("word")).agg(F.sum("n").alias("n"))


def all_grams(word: str) -> list[str]:
    """The grams of every length from every letter on."""
    padded = word + END * (LONGEST_GRAM - 1)
    return [padded[k:k + size] for k in range(len(word)) for size in range(SHORTEST_GRAM, LONGEST_GRAM + 1)]


def variable_grams(word: str, frequent: dict[str, int]) -> list[str]:
    """One gram from every letter on, made longer while it is frequent."""
    padded, grams = word + END * (LONGEST_GRAM - 1), []
    for k in range(len(word)):
        size = SHORTEST_GRAM
        while size < LONGEST_GRAM and padded[k:k + size] in frequent:
            size += 1
        grams.append(padded[k:k + size])
    return grams


def most_affected(grams: list[str]) -> int:
    """The most grams that one edit can touch: those over one place."""
    ended = [0] * (len(grams) + LONGEST_GRAM)
    for k, gram in enumerate(grams):
        ended[k + len(gram)] += 1
    over = most = 0
    for gone in ended[:len(grams)]:
        over += 1 - gone
        most = max(most, over)
    return most


def list_keys(word: str, frequent: dict[str, int]) -> list[str]:
    """The lists that a word enters: its rarest grams, one more than an edit can touch. A gram's repeats are numbered."""
    grams = variable_grams(word, frequent)
    numbered = grams if len(set(grams)) == len(grams) else [f"{gram}{grams[:k].count(gram) or ''}" for k, gram in enumerate(grams)]
    keys = sorted(zip([frequent.get(gram, 0) for gram in grams], numbered, strict=True))
    return [key for _, key in keys[:most_affected(grams) + 1]]


def letter_bits(word: str) -> int:
    """Which letters a word has, in 61 bits. One edit changes at most two of them."""
    bits = 0
    for letter in set(word):
        bits |= 1 << ord(letter) % 61
    return bits


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words (word, n) that one inserted, deleted or replaced letter turns into each other.

    Each pair comes in both directions: ``word``, ``near`` and ``near_n``. Words are distinct and have more than
    ``LONGEST_GRAM`` letters.
    """
    grams = write_and_reread(counted(words, "word", all_grams), "grams")
    total = grams.agg(F.sum("n")).first()[0] or 0
    least = max(LIST_LENGTH, total // DICTIONARY_GRAMS)
    frequent = words.sparkSession.sparkContext.broadcast({r["key"]: r["n"] for r in grams.where(F.col("n") > least).collect()})

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("word").to_pylist()
            keys = pa.array([list_keys(word, frequent.value) for word in own], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(map(letter_bits, own), pa.int64()), keys], ["word", "n", "bits", "keys"])

    lists = words.select("word", "n").mapInArrow(index, "word string, n long, bits long, keys array<string>").select(
        "word", "n", "bits", F.char_length("word").alias("letters"), F.explode("keys").alias("key"))
    lists = write_and_reread(lists, "gram-lists")
    # A word meets those of its own length and those one letter shorter.
    longer = lists.selectExpr("key", "letters", "word", "n", "bits")
    shorter = lists.selectExpr("key", "explode(array(letters, letters + 1)) AS letters", "letters AS own", "word AS near", "n AS near_n", "bits AS near_bits")
    pairs = (longer.join(shorter, ["key", "letters"])
             .where("(own < letters OR near < word) AND bit_count(bits ^ near_bits) <= 2 AND levenshtein(word, near, 1) = 1")
             .select("word", "n", "near", "near_n").distinct())
    pairs = write_and_reread(pairs, "near-words")
    return pairs.select("word", "near", "near_n").unionByName(pairs.selectExpr("near AS word", "word AS near", "n AS near_n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where the links (word, form) end. Each round doubles the links that are followed."""
    roots = write_and_reread(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = write_and_reread(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                           F.col("next").isNotNull().alias("moved")), "roots")
        if moved.where("moved").isEmpty():
            return roots
        roots = moved.select("word", "root")


def spelling_variants(words: DataFrame, ratio: int = FORM_RATIO) -> DataFrame:
    """Group words (word, n) by the form they stand for.

    A word's ``form`` is its most frequent near word (of equal ones the first in code-point order), if that is at
    least ``ratio`` times as frequent, else null; ``ratio`` is above 1. ``root`` is the last form that the forms lead to, the word
    itself if it has none. Also returns ``n``, ``n_near`` (how many words are near) and ``form_n``.
    """
    words = write_and_reread(words.select("word", "n"), "words")
    # The smallest of (-n, word) is the most frequent one, ties to the first in code-point order.
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    leads = -F.col("best.less") >= ratio * F.col("n")
    judged = write_and_reread(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(leads, F.col("best.near")).alias("form"),
        F.when(leads, -F.col("best.less")).alias("form_n")), "judged-words")
    roots = last_forms(judged.where("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_variants(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Spelling variants among all words of the texts that have at least 7 letters and come at least twice."""
    return spelling_variants(count_words(docs, text_col).where(F.col("n") >= LEAST_COUNT))
