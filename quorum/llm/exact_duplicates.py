"""Exact deduplication of new texts against immutable snapshots.

A snapshot is the set of texts accepted earlier. It keeps one row per distinct text digest and, for
each shard of the digest range, a static binary fuse filter (Graf and Lemire, 2022) of about nine bits
a digest. A new batch is deduplicated in itself first; each digest it holds then meets the filter of
its shard, and only the few that pass are joined with the snapshot's rows and compared byte by byte.
Filters and digests meet by a shuffle on the shard, so nothing that grows with the data is broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quorum.llm.hashing import mix
from quorum.llm.selection import texts_of, without
from quorum.session import write_and_reread

DIGESTS_PER_SHARD = 50_000


class BinaryFuseFilter:
    """A static set of 64-bit keys with one byte a slot: no false negatives, one false positive in 256."""

    def __init__(self, seed: int, segment: int, segments: int, slots: np.ndarray):
        self.seed, self.segment, self.segments, self.slots = seed, segment, segments, slots

    @classmethod
    def build(cls, keys: np.ndarray) -> BinaryFuseFilter:
        """Hold all ``keys`` (repeats allowed). Keys are peeled in rounds: those alone in a slot go first."""
        keys = np.unique(keys)
        n = max(len(keys), 2)
        segment = 1 << max(2, int(np.log(n) / np.log(3.33) + 2.25))
        factor = max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(n))
        for seed in range(1000):
            segments = max(1, -(-int(n * factor + seed * n // 50) // segment) - 2)
            made = cls(seed, segment, segments, np.zeros((segments + 2) * segment, dtype=np.uint8))
            at, prints = made._places(keys)
            left, rounds = np.arange(len(keys)), []
            while len(left):
                alone = np.bincount(at[left].ravel(), minlength=len(made.slots))[at[left]] == 1
                peeled = alone.any(axis=1)
                if not peeled.any():
                    break
                rounds.append((left[peeled], alone[peeled].argmax(axis=1)))
                left = left[~peeled]
            if len(left):
                continue
            for which, own in reversed(rounds):
                places = at[which]
                target = places[np.arange(len(which)), own]
                made.slots[target] = 0
                made.slots[target] = prints[which] ^ np.bitwise_xor.reduce(made.slots[places], axis=1)
            return made
        raise ValueError("no seed gives a filter for these keys")

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mixed = mix(keys, self.seed)
        first = ((mixed >> np.uint64(32)) * np.uint64(self.segments * self.segment)) >> np.uint64(32)
        mask = np.uint64(self.segment - 1)
        second = (first + np.uint64(self.segment)) ^ ((mixed >> np.uint64(18)) & mask)
        third = (first + np.uint64(2 * self.segment)) ^ (mixed & mask)
        prints = mix(mixed, 51).astype(np.uint8)
        return np.stack([first, second, third], axis=1).astype(np.int64), prints

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Whether each key may be in the set; always true for those that are."""
        at, prints = self._places(keys)
        return np.bitwise_xor.reduce(self.slots[at], axis=1) == prints


@dataclass
class Snapshot:
    """Texts accepted earlier: ``texts`` (id, text), ``rows`` (digest, keep_id, copies) and ``filters`` by shard."""
    texts: DataFrame
    rows: DataFrame
    filters: DataFrame
    shards: int


def normalized(text: Column) -> Column:
    """The text with each run of ASCII white space replaced by one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def text_digests(docs: DataFrame) -> DataFrame:
    """``id`` and ``digest``, the SHA-256 of the normalized text, of rows (id, text)."""
    return docs.select("id", F.unhex(F.sha2(normalized(F.col("text")), 256)).alias("digest"))


def grouped(digests: DataFrame) -> DataFrame:
    """One row per distinct digest: the smallest id that has it, and how many rows do."""
    return digests.groupBy("digest").agg(F.min("id").alias("keep_id"), F.count("*").alias("copies"))


def _short(digest: str = "digest") -> Column:
    """The first eight bytes of a digest as a number, which names its shard and its key in a filter."""
    return F.conv(F.hex(F.substring(digest, 1, 8)), 16, -10).cast("long")


def _shard(shards: int) -> Column:
    return F.pmod(F.shiftrightunsigned(_short(), 32), F.lit(shards)).cast("int")


def build_snapshot(texts: DataFrame, digests: DataFrame) -> Snapshot:
    """Freeze rows (id, text), with their digests, as a snapshot with its filters."""
    rows = write_and_reread(grouped(digests), "snapshot-rows")
    shards = 1 + rows.count() // DIGESTS_PER_SHARD

    def build(table: pa.Table) -> pa.Table:
        made = BinaryFuseFilter.build(table.column("short").to_numpy().view(np.uint64))
        return pa.table({"shard": table.column("shard").slice(0, 1), "seed": [made.seed], "segment": [made.segment],
                         "segments": [made.segments], "slots": pa.array([made.slots.tobytes()], pa.binary())})

    filters = (rows.select(_shard(shards).alias("shard"), _short().alias("short")).groupBy("shard")
               .applyInArrow(build, "shard int, seed long, segment long, segments long, slots binary"))
    return Snapshot(texts, rows, write_and_reread(filters, "snapshot-filters"), shards)


def screened(groups: DataFrame, snapshot: Snapshot) -> DataFrame:
    """The digests of a batch (one row each) that the snapshot's filters let pass."""
    def screen(batch: pa.Table, filters: pa.Table) -> pa.Table:
        if not filters.num_rows:
            return batch.select(["digest"]).slice(0, 0)
        f = filters.to_pylist()[0]
        held = BinaryFuseFilter(f["seed"], f["segment"], f["segments"], np.frombuffer(f["slots"], dtype=np.uint8))
        passed = held.may_hold(batch.column("short").to_numpy().view(np.uint64))
        return batch.select(["digest"]).filter(pa.array(passed))

    return (groups.select("digest", _shard(snapshot.shards).alias("shard"), _short().alias("short")).groupBy("shard")
            .cogroup(snapshot.filters.groupBy("shard")).applyInArrow(screen, "digest binary"))


def match_snapshot(batch: DataFrame, groups: DataFrame, snapshot: Snapshot) -> DataFrame:
    """``digest``, ``old_id`` and ``old_copies`` of the batch's texts that the snapshot holds byte for byte."""
    old = snapshot.rows.select("digest", F.col("keep_id").alias("old_id"), F.col("copies").alias("old_copies"))
    near = write_and_reread(screened(groups, snapshot).join(groups, "digest").join(old, "digest"), "filter-positives")
    positives = near.count()
    new_text = (texts_of(batch, near.select(F.col("keep_id").alias("id")), positives)
                .select(F.col("id").alias("keep_id"), normalized(F.col("text")).alias("new_text")))
    old_text = (texts_of(snapshot.texts, near.select(F.col("old_id").alias("id")), positives)
                .select(F.col("id").alias("old_id"), normalized(F.col("text")).alias("old_text")))
    return (near.join(new_text, "keep_id").join(old_text, "old_id").where("new_text = old_text")
            .select("digest", "old_id", "old_copies").distinct())


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the rows whose texts are equal up to the length and kind of ASCII white space.

    The rows with the lower half of the ids become a snapshot; the others are the new batch that is
    screened against it. Returns one row for every row: ``doc_id``, ``keep_id`` (the smallest id with
    the same text), ``group_size``, ``kept`` (whether this is the row that stays) and ``text_sha256`` of the
    normalized text. A null text counts as empty, and all empty texts are equal. Ids name rows and
    aren't null; other columns are ignored, whatever their names.
    """
    docs = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    digests = write_and_reread(text_digests(docs), "text-digests")
    middle = digests.agg(F.percentile_approx("id", 0.5)).first()[0]
    if middle is None:
        middle = 0
    earlier, later = F.col("id") <= middle, F.col("id") > middle
    snapshot = build_snapshot(docs.where(earlier), digests.where(earlier))
    groups = write_and_reread(grouped(digests.where(later)), "batch-groups")
    matches = match_snapshot(docs.where(later), groups, snapshot)
    total = (snapshot.rows.unionByName(groups.join(matches, "digest", "left")
                                       .select("digest", F.coalesce("old_id", "keep_id").alias("keep_id"), "copies"))
             .groupBy("digest", "keep_id").agg(F.sum("copies").alias("group_size")))
    return (digests.join(total, "digest")
            .select(F.col("id").alias("doc_id"), "keep_id", "group_size", (F.col("id") == F.col("keep_id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def document_copies(spark, tables_dir: str) -> DataFrame:
    """Groups of equal texts among all documents."""
    return exact_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def drop_copies(spark, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents without exact copies: of equal texts the one with the smallest id stays."""
    return without(docs, exact_duplicates(docs).where("NOT kept"))
