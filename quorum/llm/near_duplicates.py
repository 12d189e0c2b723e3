"""Exact near-duplicate join on word shingles.

Two texts link when the Jaccard similarity of their shingle sets reaches a threshold. No link is
missed, and no pair list over a whole group is built:

1. Texts with equal sets fall together first, by a 128-bit digest of the set.
2. Sets are compared only inside tiles, bands of set sizes. In a tile, linked sets differ in at most
   ``d`` shingles. The hash range is cut into more than ``d`` parts, so linked sets agree on a whole
   part, and the digest of a part is the key they meet on. Sets with many empty parts also use
   the shingles of the classical prefix filter as keys.
3. Sets that share a key are compared with the key's smallest set, unless both already link with the same
   third set. Sets that fail this are tried with a few others of their key. What then is still in different
   components is compared within each key, and only where bit counts of hashed bitmaps and the two sizes
   leave room for enough overlap.
4. Every pair left is decided by intersecting the sorted shingle arrays. Only the texts of these pairs are
   shuffled; sizes and bitmaps decide about the others.

Shingles are compared as 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quorum.llm.components import connected_components
from quorum.llm.hashing import mix, shingle_sets, text_slices
from quorum.llm.selection import texts_of, without
from quorum.session import write_and_reread

BITS = [f"b{k}" for k in range(16)]
BAND_RATIO = 1.3
KEYS_PER_BUCKET = 250_000
FLUSH_KEYS = 1_000_000
#: The bits of a key that are sent. Keys that agree in these by chance only add pairs to look at.
KEY_BITS = np.uint64(2**64 - 2**16)
#: Sets of a key that a set is tried with before it is compared with all of them.
PIVOTS = 12
#: The smallest keys of a set that travel with it, so that two sets can tell where they meet first.
FIRST_KEYS = 32


def set_digests(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two independent 64-bit digests of each set; zeros for an empty one."""
    out = []
    for salt in (21, 22):
        sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(mix(values, salt), dtype=np.uint64)])
        total = sums[offsets[1:]] - sums[offsets[:-1]]
        out.append(np.where(np.diff(offsets) == 0, np.uint64(0), mix(total, salt)).view(np.int64))
    return out[0], out[1]


def bitmaps(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A bitmap of 1,024 bits of each set, as 16 columns: each shingle sets the bit of its hash."""
    seen = np.zeros((len(offsets) - 1, 1024), dtype=bool)
    seen[np.repeat(np.arange(len(seen)), np.diff(offsets)), (mix(values, 23) >> np.uint64(54)).astype(np.int64)] = True
    return np.packbits(seen, axis=1).view(np.int64)


class Tiles:
    """Bands of set sizes, and for each the number of hash parts that linked sets need."""

    def __init__(self, similarity: int):
        floors = [1]
        while floors[-1] < 2**40:
            floors.append(max(floors[-1] + 1, int(floors[-1] * BAND_RATIO)))
        self.similarity = similarity
        self.floors = np.array(floors, dtype=np.int64)
        #: The most shingles in which two linked sets differ if the larger one is of this band.
        self.differ = 2 * (self.floors[1:] - 1) * (100 - similarity) // (100 + similarity)
        self.parts = self.differ + 2 + self.differ // 12

    def keys(self, values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Keys on which linked but unequal sets meet, and the index of the set of each."""
        sizes = np.diff(offsets)
        own = np.searchsorted(self.floors, sizes, side="right") - 1
        # The highest band with sets small enough to link with this one.
        last = np.searchsorted(self.similarity * self.floors, 100 * sizes, side="right") - 1
        found, sets = [], []
        for above in range((last - own).max(initial=0) + 1):
            band = np.minimum(own + above, len(self.differ) - 1)
            chosen = np.flatnonzero((sizes > 0) & (self.differ[band] > 0) & (own + above <= last))
            if not len(chosen):
                continue
            band, size = band[chosen], sizes[chosen]
            of = np.repeat(np.arange(len(chosen)), size)
            first = np.concatenate([[0], np.cumsum(size)])
            rank = np.arange(first[-1]) - first[of]
            held = values[rank + offsets[chosen][of]]
            tile = mix(band.astype(np.uint64), 31)[of]
            part = ((held >> np.uint64(32)) * self.parts[band][of].astype(np.uint64)) >> np.uint64(32)
            new = np.ones(len(held), dtype=bool)
            new[1:] = (part[1:] != part[:-1]) | (of[1:] != of[:-1])
            starts = np.flatnonzero(new)
            found.append(mix(np.add.reduceat(mix(held, 32), starts) + mix(part[starts], 33) + tile[starts]))
            sets.append(chosen[of[starts]])
            empty = self.parts[band] - np.bincount(of[starts], minlength=len(chosen))
            prefix = np.where(empty >= self.parts[band] - self.differ[band],
                              size - (self.similarity * size + 99) // 100 + 1, 0)
            extra = rank < prefix[of]
            found.append(mix(held[extra] + tile[extra], 34))
            sets.append(chosen[of[extra]])
        if not found:
            return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        return np.concatenate(found), np.concatenate(sets)


def _runs(keys: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (key, node) pairs in order, which pairs begin a key, and which keys have several nodes."""
    order = np.lexsort((nodes, keys))
    keys, nodes = keys[order], nodes[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1])
    keys, nodes = keys[new], nodes[new]
    first = np.ones(len(keys), dtype=bool)
    first[1:] = keys[1:] != keys[:-1]
    shared = ~first
    shared[:-1] |= ~first[1:]
    return keys, nodes, first, shared


def _steps(keys: np.ndarray) -> bytes:
    """Sorted keys as their differences, first bytes first: most of these are zero, so a compressed shuffle leaves them out."""
    return np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_steps(steps: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(steps, dtype=np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel(), dtype=np.uint64)


def _packed(keys: np.ndarray, nodes: np.ndarray, buckets: int, known: bool) -> Iterator[pa.RecordBatch]:
    """Rows that each hold all pairs of one bucket. Known pairs may go anywhere, so they are spread."""
    if not len(keys):
        return
    to = ((((mix(keys ^ nodes.view(np.uint64), 41) if known else keys) >> np.uint64(32))
           * np.uint64(buckets)) >> np.uint64(32)).astype(np.int64)
    if known:
        order = np.argsort(to, kind="stable")
        keys, nodes, to = keys[order], nodes[order], to[order]
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(to)) + 1, [len(to)]])
    spans = list(zip(cuts.tolist(), cuts[1:].tolist(), strict=False))
    yield pa.RecordBatch.from_arrays(
        [pa.array(to[cuts[:-1]]), pa.array([known] * len(spans)), pa.array([_steps(keys[a:b]) for a, b in spans], pa.binary()),
         pa.array([nodes[a:b].tobytes() for a, b in spans], pa.binary())], ["bucket", "known", "keys", "nodes"])


def _shared_keys(docs: DataFrame, width: int, similarity: int, buckets: int) -> DataFrame:
    """``key`` and ``node`` for every key that several different sets have.

    Tasks sort the keys of many texts at once and pass on one set for each key, so what reaches a
    bucket for one key is bounded by the number of tasks.
    """
    def emit(keys: list[np.ndarray], nodes: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        key, node, first, shared = _runs(np.concatenate(keys), np.concatenate(nodes))
        yield from _packed(key[first], node[first], buckets, False)
        yield from _packed(key[shared], node[shared], buckets, True)

    def map_side(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles, keys, nodes, held = Tiles(similarity), [], [], 0
        for batch in batches:
            for part in text_slices(batch, "text"):
                values, offsets = shingle_sets(part.column("text"), width)
                key, of = tiles.keys(values, offsets)
                keys.append(key & KEY_BITS)
                nodes.append(set_digests(values, offsets)[0][of])
                held += len(key)
                if held >= FLUSH_KEYS:
                    yield from emit(keys, nodes)
                    keys, nodes, held = [], [], 0
        if held:
            yield from emit(keys, nodes)

    def bucket_side(table: pa.Table) -> pa.Table:
        out_keys, out_nodes = [], []
        for known in (True, False):
            rows = table.filter(pa.compute.equal(table.column("known"), known))
            keys = np.concatenate([np.zeros(0, dtype=np.uint64), *map(_from_steps, rows.column("keys").to_pylist())])
            nodes = np.frombuffer(b"".join(rows.column("nodes").to_pylist()), dtype=np.int64)
            if not known:
                keys, nodes, _, shared = _runs(keys, nodes)
                keys, nodes = keys[shared], nodes[shared]
            out_keys.append(keys.view(np.int64))
            out_nodes.append(nodes)
        return pa.table({"key": np.concatenate(out_keys), "node": np.concatenate(out_nodes)})

    packed = docs.select("text").mapInArrow(map_side, "bucket long, known boolean, keys binary, nodes binary")
    return packed.groupBy("bucket").applyInArrow(bucket_side, "key long, node long").distinct()


def _room_for_overlap(similarity: int) -> Column:
    """Whether sizes and bitmaps of the sides ``a`` and ``b`` allow the overlap that a link needs.

    A bit that only one side has set stands for a shingle at least that the other side lacks.
    """
    only_a = " + ".join(f"bit_count(a.{b} & ~b.{b})" for b in BITS)
    return F.expr(f"""100 * least(a.size, b.size) >= {similarity} * greatest(a.size, b.size)
        AND {100 + similarity} * (least(a.size, b.size - b.ones + a.ones) - ({only_a})) >= {similarity} * (a.size + b.size)""")


def _linked(pairs: DataFrame, held: DataFrame, docs: DataFrame, width: int, similarity: int) -> DataFrame:
    """The pairs (``low``, ``high``) of nodes whose sets link, with the ids of the two texts."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "a_text"):
                low, high = (part.column(c).to_numpy() for c in ("low", "high"))
                texts = part.column("b_text").dictionary_encode()
                right = texts.indices.to_numpy()
                a, a_at = shingle_sets(part.column("a_text"), width)
                b, b_at = shingle_sets(texts.dictionary, width)
                # Texts are found by id. Where an id is repeated, only the text of the pair's own set counts.
                own = (set_digests(a, a_at)[0] == high) & (set_digests(b, b_at)[0][right] == low)
                keep = []
                for i, j in enumerate(right.tolist()):
                    x, y = a[a_at[i]:a_at[i + 1]], b[b_at[j]:b_at[j + 1]]
                    common = len(np.intersect1d(x, y, assume_unique=True))
                    keep.append(100 * common >= similarity * (len(x) + len(y) - common))
                yield part.select(["low", "high", "a_id", "b_id"]).filter(pa.array(own & np.array(keep, dtype=bool)))

    id_type = held.schema["id"].dataType.simpleString()
    close = write_and_reread(
        pairs.join(held.alias("a"), F.col("a.node") == F.col("high")).join(held.alias("b"), F.col("b.node") == F.col("low"))
        .where(_room_for_overlap(similarity)).select("low", "high", F.col("a.id").alias("a_id"), F.col("b.id").alias("b_id")), "close-pairs")
    ids = close.select(F.explode(F.array("a_id", "b_id")).alias("id")).distinct()
    texts = texts_of(docs, ids, ids.count())
    return (close.join(texts.select(F.col("id").alias("a_id"), F.col("text").alias("a_text")), "a_id")
            .join(texts.select(F.col("id").alias("b_id"), F.col("text").alias("b_text")), "b_id")
            .select("low", "high", "a_id", "b_id", "a_text", "b_text")
            .mapInArrow(compare, f"low long, high long, a_id {id_type}, b_id {id_type}"))


def _apart(pairs: DataFrame, roots: DataFrame) -> DataFrame:
    """The pairs (``low``, ``high``) that are not yet joined by a common link partner."""
    low, high = (roots.select(F.col("node").alias(x), F.col("root").alias(f"{x}_root")) for x in ("low", "high"))
    return (pairs.join(high, "high", "left").join(low, "low", "left")
            .where("coalesce(high_root, high) != coalesce(low_root, low)").drop("high_root", "low_root"))


def _first_keys(members: DataFrame) -> DataFrame:
    """Each ``node`` of the pairs (``key``, ``node``) with its smallest keys."""
    return members.groupBy("node").agg(F.slice(F.sort_array(F.collect_set("key")), 1, FIRST_KEYS).alias("firsts"))


def near_duplicate_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                              width: int = 5, similarity: int = 80) -> DataFrame:
    """Group texts whose shingle sets have a Jaccard similarity of ``similarity`` percent or more.

    Returns one row for every row of ``docs``: ``doc_id``, ``n_shingles`` (the size of the set of distinct
    shingles of ``width`` words) and ``component_id``, the smallest id reachable over links, its own
    included. A text with fewer words has its whole word sequence as its only shingle. Null, empty
    and blank texts have no shingles and stay alone. Ids name rows: of rows with equal ids and
    texts each is returned. Other columns are ignored, whatever their names. ``docs`` is read several times.
    """
    docs = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    id_type = docs.schema["id"].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                values, offsets = shingle_sets(part.column("text"), width)
                digests, bits = set_digests(values, offsets), bitmaps(values, offsets)
                ones = np.bitwise_count(bits.view(np.uint64)).sum(axis=1, dtype=np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(np.diff(offsets)), *map(pa.array, digests), pa.array(ones),
                     *(pa.array(bits[:, k].copy()) for k in range(len(BITS)))], ["id", "size", "node", "check", "ones", *BITS])

    sets = write_and_reread(docs.mapInArrow(
        describe, f"id {id_type}, size long, node long, check long, ones long, {', '.join(f'{b} long' for b in BITS)}"), "shingle-sets")
    total = sets.agg(F.sum("size")).first()[0] or 0
    shared = write_and_reread(_shared_keys(docs, width, similarity, 1 + total // (3 * KEYS_PER_BUCKET)), "shared-keys")

    classes = sets.where("size > 0").groupBy("node", "check").agg(F.min("id").alias("first_id"))
    wanted = classes.join(shared.select("node").distinct(), "node").select(F.col("first_id").alias("id")).distinct()
    held = write_and_reread(sets.join(wanted, "id").select("node", "id", "size", "ones", *BITS), "held-sets")

    hubs = shared.groupBy("key").agg(F.min("node").alias("low"), F.count("*").alias("members"))
    to_hub = shared.join(hubs, "key").where("node > low").select("key", "low", F.col("node").alias("high"), "members")
    pairs = write_and_reread(to_hub.select("low", "high").distinct(), "hub-pairs")
    first = write_and_reread(_linked(pairs.groupBy("high").agg(F.min("low").alias("low")), held, docs, width, similarity), "links")
    roots = first.select(F.col("high").alias("node"), F.col("low").alias("root"))
    links = write_and_reread(first.unionByName(_linked(_apart(pairs, roots), held, docs, width, similarity)), "links")

    # Sets that do not link with the smallest set of a key may still link with its other sets. Each is first
    # tried with a few sets, drawn by hash, of its largest key; most sets of a large group find a partner there.
    unsettled = write_and_reread(_apart(to_hub.where("members > 2"), roots).join(links, ["low", "high"], "left_anti"), "unsettled")
    members = shared.join(unsettled.select("key").distinct(), "key", "left_semi")
    largest_key = unsettled.groupBy(F.col("high").alias("node")).agg(F.max_by("key", F.struct("members", "key")).alias("key"))
    drawn = members.groupBy("key").agg(F.array(*(F.min_by("node", F.xxhash64("node", F.lit(k))) for k in range(PIVOTS))).alias("pivots"))
    tries = (largest_key.join(drawn, "key").select("node", F.explode("pivots").alias("pivot"))
             .where("node != pivot").select(F.least("node", "pivot").alias("low"), F.greatest("node", "pivot").alias("high")).distinct())
    tries = write_and_reread(_apart(tries, roots).select("low", "high").distinct(), "tries")
    links = write_and_reread(links.unionByName(_linked(tries, held, docs, width, similarity)), "links")

    # Only sets of different components are still of interest. Most sets of a key are in one component by now,
    # so each set outside it is compared with the others of the key.
    merged = connected_components(links.select("low", "high")).withColumnRenamed("component", "root")
    members = write_and_reread(members.join(merged, "node", "left").select("key", "node", F.coalesce("root", "node").alias("root")), "members")
    largest = (members.groupBy("key", "root").count().groupBy("key")
               .agg(F.max_by("root", F.struct("count", "root")).alias("largest"), F.count("*").alias("roots")).where("roots > 1"))
    sides = (members.join(largest, "key").select("key", "node", "root", (F.col("root") != F.col("largest")).alias("outside"))
             .join(_first_keys(members), "node").join(held.select("node", "size", "ones", *BITS), "node"))
    # Near copies share many keys. A common key below both sets' listed keys does not exist, so two sets whose
    # lists meet are compared at their smallest common key only; if the lists do not meet, at every common key.
    meet_first = F.expr("coalesce(array_min(array_intersect(a.firsts, b.firsts)), a.key) = a.key")
    rest = (sides.where("outside").alias("a")
            .join(sides.alias("b"), (F.col("a.key") == F.col("b.key")) & (F.col("a.root") != F.col("b.root"))
                  & (~F.col("b.outside") | (F.col("a.node") < F.col("b.node"))) & _room_for_overlap(similarity) & meet_first)
            .select(F.least("a.node", "b.node").alias("low"), F.greatest("a.node", "b.node").alias("high")).distinct())
    rest = write_and_reread(rest.join(pairs.unionByName(tries), ["low", "high"], "left_anti"), "other-pairs")
    links = links.unionByName(_linked(rest, held, docs, width, similarity))

    components = connected_components(links.select("a_id", "b_id"))
    found = classes.join(components.withColumnRenamed("node", "first_id"), "first_id", "left").select("node", "check", F.coalesce("component", "first_id").alias("component_id"))
    return (sets.join(found, ["node", "check"], "left")
            .select(F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"),
                    F.when(F.col("size") == 0, F.col("id")).otherwise(F.col("component_id")).alias("component_id")))


def linked_documents(spark, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, at 85 percent of four-word shingles."""
    return near_duplicate_components(spark.read.parquet(f"{tables_dir}/documents.parquet"), width=4, similarity=85)


def keep_one_of_each_group(spark, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents without near copies: of each group the one with the smallest id stays."""
    return without(docs, near_duplicate_components(docs).where("doc_id != component_id"))
