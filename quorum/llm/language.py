"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts of up to three bytes. A byte is coded under the longest
context the language has seen; each context that lacks the byte adds its escape code and hands over to
the next shorter one (method C, without exclusions). The language whose frozen tree gives the text the
shortest code wins. A tree keeps only counts, so the code length of every byte after every known
context is a table entry, and whole texts are scored by table look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quorum.llm.hashing import text_bytes, text_slices

ORDER = 3
#: Bound of the training sample: texts of each language.
TEXTS_PER_LANGUAGE = 1000
#: So many languages share the same tables. Further ones have tables of their own, so memory grows with the
#: number of languages and not with its square.
LANGUAGES_PER_TABLE = 64
UNDETERMINED = "und"


class ContextTrees:
    """The trees of some languages, as tables over the strings of 1 to ``ORDER + 1`` bytes seen in training.

    ``child[k][c, b]`` numbers the string made of string c (of k bytes) and byte b, or is 0 if unseen;
    ``bits[k][l, s]`` is the code length of the last byte of string s after the others, in language l;
    ``escape[k][l, s]`` that of leaving string s as a context.
    """

    def __init__(self, languages: list[str], of: np.ndarray, grams: np.ndarray, counts: np.ndarray):
        self.languages = languages
        self.code = np.zeros(256, dtype=np.int64)
        seen = np.unique(grams & np.uint64(255)).astype(np.int64)
        self.code[seen] = np.arange(1, len(seen) + 1)
        width, many = len(seen) + 1, len(languages)
        self.child, self.bits, self.escape = [], [], []
        shorter, shorter_bits, context = np.zeros(1, dtype=np.uint64), np.full((many, 1), 8.0), np.zeros(1, dtype=np.uint64)
        for k in range(1, ORDER + 2):
            last = grams & np.uint64((1 << (8 * k)) - 1)
            strings, at = np.unique(last, return_inverse=True)
            n = np.zeros((many, len(strings)))
            np.add.at(n, (of, at), counts)
            before = np.searchsorted(context, strings >> np.uint64(8))
            known = (before < len(context)) & (context[np.minimum(before, len(context) - 1)] == strings >> np.uint64(8))
            before = np.where(known, before, 0)
            total, kinds = np.zeros((many, len(context))), np.zeros((many, len(context)))
            for row in range(many):
                total[row] = np.bincount(before, weights=n[row] * known, minlength=len(context))
                kinds[row] = np.bincount(before, weights=(n[row] > 0) * known, minlength=len(context))
            escape = np.where(total > 0, np.log2(np.maximum(total + kinds, 1)) - np.log2(np.maximum(kinds, 1)), 0.0)
            tail = np.searchsorted(shorter, strings & np.uint64((1 << (8 * (k - 1))) - 1))
            direct = np.log2(np.maximum(total + kinds, 1))[:, before] - np.log2(np.maximum(n, 1))
            bits = np.where(n > 0, direct, escape[:, before] + shorter_bits[:, tail])
            child = np.zeros((len(context) + (k > 1), width), dtype=np.int32)
            child[before + (k > 1), self.code[(strings & np.uint64(255)).astype(np.int64)]] = np.where(known, np.arange(1, len(strings) + 1), 0)
            self.child.append(child)
            self.bits.append(np.hstack([np.zeros((many, 1)), bits]).astype(np.float32))
            self.escape.append((np.hstack([np.zeros((many, 1)), escape]) if k > 1 else escape).astype(np.float32))
            shorter, shorter_bits, context = strings, bits, strings

    def code_lengths(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Bits that each language needs for each text, as rows of languages."""
        starts = offsets[:-1][np.diff(offsets) > 0]
        symbols = self.code[data]
        found, before = [np.zeros(len(data), dtype=np.int32)], []
        for child in self.child:
            context = np.zeros(len(data), dtype=np.int32)
            context[1:] = found[-1][:-1]
            context[starts] = 0
            before.append(context)
            found.append(child[context, symbols])
        steps, left = [], np.flatnonzero(found[-1] == 0)
        for k in range(ORDER, -1, -1):
            steps.append((self.escape[k], left, before[k][left]))
            known = found[k][left] > 0
            steps.append((self.bits[k - 1], left[known], found[k][left[known]]))
            left = left[~known]
        out = np.zeros((len(self.languages), len(offsets) - 1))
        for row in range(len(self.languages) if len(starts) else 0):
            bits = self.bits[-1][row][found[-1]]
            for table, where, which in steps:
                bits[where] += table[row][which]
            bits[left] += 8
            out[row, np.diff(offsets) > 0] = np.add.reduceat(bits, starts, dtype=np.float64)
        return out


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", order_col: str = "doc_id") -> list[ContextTrees] | None:
    """Build the trees from rows with a text and a language; None if there are none.

    Every language is learned. Of each, the ``TEXTS_PER_LANGUAGE`` rows with the smallest hashes of
    ``order_col`` are counted, which is a fixed random sample.
    """
    rows = labelled.select(F.col(f"`{text_col}`").alias("text"), F.col(f"`{lang_col}`").alias("lang"),
                           F.xxhash64(f"`{order_col}`").alias("draw")).where("text IS NOT NULL AND lang IS NOT NULL")
    languages = sorted(r["lang"] for r in rows.select("lang").distinct().collect())
    # Hashes are spread evenly, so a language's count tells below which hash about twice the rows needed lie; only these are ranked.
    share = 2.0 * TEXTS_PER_LANGUAGE / F.col("n")
    bounds = rows.groupBy("lang").agg(F.count("*").alias("n"), F.min("draw").alias("least")).select(
        "lang", F.when(share < 1, F.greatest("least", ((share - 0.5) * 2.0 ** 64).cast("long"))).otherwise(2 ** 63 - 1).alias("bound"))
    drawn = (rows.select("lang", "draw").join(F.broadcast(bounds), "lang").where("draw <= bound")
             .withColumn("place", F.expr("row_number() OVER (PARTITION BY lang ORDER BY draw)"))
             .where(F.col("place") <= TEXTS_PER_LANGUAGE).groupBy("lang").agg(F.max("draw").alias("most")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                data, offsets = text_bytes(part.column("text"))
                if len(data) <= ORDER:
                    continue
                gram = data[ORDER:].astype(np.uint64)
                for k in range(1, ORDER + 1):
                    gram |= data[ORDER - k:-k].astype(np.uint64) << np.uint64(8 * k)
                text = np.searchsorted(offsets, np.arange(len(gram)), side="right") - 1
                whole = np.arange(ORDER, len(data)) < offsets[text + 1]
                names = part.column("lang").dictionary_encode()
                of = names.indices.to_numpy()[text]
                for i, name in enumerate(names.dictionary.to_pylist()):
                    grams, n = np.unique(gram[whole & (of == i)], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([name] * len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(n)],
                                                     ["lang", "gram", "n"])

    if not languages:
        return None
    sample = rows.join(F.broadcast(drawn), "lang").where("draw <= most").select("text", "lang")
    counted = (sample.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow())
    if not counted.num_rows:
        return None
    of = np.searchsorted(np.array(languages, dtype=object), np.array(counted.column("lang").to_pylist(), dtype=object))
    grams, n = counted.column("gram").to_numpy().view(np.uint64), counted.column("n").to_numpy()
    trees = []
    for first in range(0, len(languages), LANGUAGES_PER_TABLE):
        own = (of >= first) & (of < first + LANGUAGES_PER_TABLE)
        trees.append(ContextTrees(languages[first:first + LANGUAGES_PER_TABLE], of[own] - first, grams[own], n[own]))
    return trees


def identify(docs: DataFrame, trees: list[ContextTrees] | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (its share of the likelihood, 0 to 1) of every row.

    Only the text is read. A null text and one without any letter are ``und`` with score 0, and so is
    every text if nothing was learned. Of equally short codes the alphabetically first language wins.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    if trees is None:
        return rows.select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(trees)
    languages = np.array([name for some in trees for name in some.languages], dtype=object)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                data, offsets = text_bytes(part.column("text"))
                bits = np.vstack([some.code_lengths(data, offsets) for some in shared.value])
                best = bits.argmin(axis=0)
                share = 1 / np.exp2(np.maximum(bits.min(axis=0) - bits, -1000)).sum(axis=0)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(languages[best], pa.string()), pa.array(share), part.column("letters")],
                    ["doc_id", "lang_pred", "score", "letters"])

    id_type = rows.schema["doc_id"].dataType.simpleString()
    scored = (rows.withColumn("letters", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
              .mapInArrow(score, f"doc_id {id_type}, lang_pred string, score double, letters boolean"))
    return scored.select("doc_id", F.when(F.col("letters"), F.col("lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
                         F.when(F.col("letters"), F.col("score")).otherwise(0.0).alias("score"))


def document_languages(spark, tables_dir: str) -> DataFrame:
    """The predicted language of every document; a fifth of them, by id, is never learned from."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return (identify(docs, train(docs.where(~held_out)))
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))
