"""Packing texts of similar length into padded batches under a token budget.

Every text is padded to the longest text of its length bucket, and each batch of a bucket holds as many
texts as the budget has room for. Dynamic programming over the histogram of all lengths chooses the
buckets that waste the fewest padding tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quorum.llm.bpe import WordBpe, tokenizer_file
from quorum.llm.hashing import span_hashes, text_bytes, text_slices, word_spans
from quorum.session import write_and_reread

BUCKETS = 16
TOKEN_BUDGET = 65_536
#: Texts of a bucket are numbered in shards of about so many, so no task sorts a whole bucket.
TEXTS_PER_SHARD = 20_000
#: Words whose token counts a worker keeps, 16 bytes each.
WORDS_KEPT = 4_000_000


def best_buckets(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper ends of at most ``buckets`` length buckets with the least padding in total.

    ``lengths`` ascend and are distinct. ``cost[j]`` is the least padding for the first j lengths. The best
    last cut never moves back as j grows, so each bucket is added by divide and conquer.
    """
    texts = np.concatenate([[0.0], np.cumsum(counts, dtype=np.float64)])
    tokens = np.concatenate([[0.0], np.cumsum(lengths * counts.astype(np.float64))])
    n = len(lengths)
    cost = np.full(n + 1, np.inf)
    cost[0] = 0
    cuts = []
    for _ in range(min(buckets, n)):
        new, cut = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=np.int64)
        new[0] = 0
        spans = [(1, n, 0, n - 1)]
        while spans:
            low, high, first, last = spans.pop()
            if low > high:
                continue
            j = (low + high) // 2
            i = np.arange(first, min(last, j - 1) + 1)
            padded = cost[i] + lengths[j - 1] * (texts[j] - texts[i]) - (tokens[j] - tokens[i])
            at = int(padded.argmin())
            new[j], cut[j] = padded[at], i[at]
            spans += [(low, j - 1, first, int(i[at])), (j + 1, high, int(i[at]), last)]
        cuts.append(cut)
        cost = new
    ends, j = [], n
    for cut in reversed(cuts):
        if j:
            ends.append(int(lengths[j - 1]))
            j = int(cut[j])
    return ends[::-1]


def pack(docs: DataFrame, id_col: str = "doc_id", length_col: str = "n_tokens", buckets: int = BUCKETS,
         token_budget: int = TOKEN_BUDGET) -> DataFrame:
    """Assign every row to a batch of texts of similar length.

    Returns, for each row of ``docs``, ``doc_id``, ``n_tokens``, ``bucket`` (from 0, short to long),
    ``padded_length``, ``batch_id`` and ``slot`` (from 0, its place in the batch). No batch exceeds the
    budget, except that a text longer than the budget has a batch of its own. Null and
    negative lengths count as 0. Rows with equal ids and lengths each get a slot. Other columns are
    ignored, whatever their names.

    The histogram has one entry for each length up to 1,024. Longer lengths share an entry if they
    agree in their first 11 binary digits, which bounds it to 1,024 entries for each doubling of the length;
    an entry counts with its longest text.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias("doc_id"),
                       F.greatest(F.coalesce(F.col(f"`{length_col}`").cast("long"), F.lit(0)), F.lit(0)).alias("n_tokens"))
    unit = F.pow(F.lit(2), F.greatest(F.floor(F.log2(F.col("n_tokens") + 0.5)) - 10, F.lit(0))).cast("long")
    histogram = (rows.groupBy((F.col("n_tokens") - F.col("n_tokens") % unit).alias("entry"))
                 .agg(F.max("n_tokens").alias("longest"), F.count("*").alias("texts")).orderBy("entry").collect())
    if not histogram:
        return rows.selectExpr("doc_id", "n_tokens", "0 AS bucket", "0L AS padded_length", "'' AS batch_id", "0L AS slot")
    longest, texts = (np.array([r[k] for r in histogram]) for k in ("longest", "texts"))
    ends = best_buckets(longest, texts, buckets)
    held = np.bincount(np.searchsorted(ends, longest), weights=texts, minlength=len(ends))
    rules = F.array(*(F.struct(F.lit(k).alias("bucket"), F.lit(end).cast("long").alias("padded_length"),
                               F.lit(max(1, token_budget // max(end, 1))).cast("long").alias("room"),
                               F.lit(int(held[k]) // TEXTS_PER_SHARD + 1).alias("shards")) for k, end in enumerate(ends)))
    placed = (rows.withColumn("rule", F.filter(rules, lambda r: r.padded_length >= F.col("n_tokens"))[0])
              .withColumn("spread", F.xxhash64("doc_id")).withColumn("shard", F.pmod("spread", F.col("rule.shards"))))
    numbered = placed.withColumn("at", F.expr(
        "row_number() OVER (PARTITION BY rule.bucket, shard ORDER BY spread, doc_id, n_tokens) - 1"))
    return numbered.selectExpr(
        "doc_id", "n_tokens", "rule.bucket AS bucket", "rule.padded_length AS padded_length",
        "concat_ws('-', rule.bucket, shard, at div rule.room) AS batch_id", "at % rule.room AS slot")


class TokenCounter:
    """Counts the tokens of texts without encoding each: words repeat, so only new ones are encoded, and found again by hash."""

    def __init__(self, coder: WordBpe):
        self.coder = coder
        self.words, self.counts = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)

    def encoded(self, texts: list[str]) -> np.ndarray:
        """Token counts by encoding."""
        return np.fromiter(map(len, self.coder.encode(texts)), dtype=np.int64, count=len(texts)) // 4

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text; a null has none. No token reaches across ASCII white space."""
        data, offsets = text_bytes(texts)
        starts, ends, owner = word_spans(data, offsets)
        words, first, of = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.words) > WORDS_KEPT:
            self.words, self.counts = self.words[:0], self.counts[:0]
        place = np.searchsorted(self.words, words)
        new = np.ones(len(words), dtype=bool)
        inside = place < len(self.words)
        new[inside] = self.words[place[inside]] != words[inside]
        if new.any():
            spans = zip(starts[first[new]].tolist(), ends[first[new]].tolist(), strict=True)
            counts = self.encoded([data[a:b].tobytes().decode() for a, b in spans])
            self.words, self.counts = np.insert(self.words, place[new], words[new]), np.insert(self.counts, place[new], counts)
        found = self.counts[np.searchsorted(self.words, words)]
        total = np.bincount(owner, weights=found[of], minlength=len(texts)).astype(np.int64)
        # Hashes ignore case, but the names of special tokens don't.
        special = np.zeros(len(texts), dtype=bool)
        for name in self.coder.special:
            special |= pc.fill_null(pc.match_substring(texts, name, ignore_case=True), False).to_numpy(zero_copy_only=False)
        if special.any():
            total[special] = self.encoded(texts.filter(pa.array(special)).to_pylist())
        return total


def with_token_counts(docs: DataFrame, id_col: str = "doc_id", tokenizer_dir: str | None = None) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every row: how many tokens its text has in the vocabulary; null text has none."""
    counter = docs.sparkSession.sparkContext.broadcast(TokenCounter(WordBpe(tokenizer_file("word_bpe_49k.json", tokenizer_dir))))
    rows = docs.select(F.col(f"`{id_col}`").alias("doc_id"), "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(counter.value.count(part.column("text")))], ["doc_id", "n_tokens"])

    return write_and_reread(rows.mapInArrow(count, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_tokens long"), "token-counts")


def packed_documents(spark, tables_dir: str) -> DataFrame:
    """All documents in padded batches."""
    return pack(with_token_counts(spark.read.parquet(f"{tables_dir}/documents.parquet")))


def pack_corpus(spark, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that are left, with all their columns, in padded batches.

    Only lengths are sorted into batches; the texts join them afterwards. Rows are told apart by id and content,
    and of equal rows one is joined to the places of all, so each row is returned once.
    """
    rows = docs.withColumn("row", F.struct("doc_id", F.xxhash64(*docs.columns).alias("content")))
    places = pack(with_token_counts(rows, "row")).withColumnRenamed("doc_id", "row")
    return (rows.dropDuplicates(["row"]).join(places, "row")
            .select(*docs.columns, "n_tokens", "bucket", "padded_length", "batch_id", "slot"))
