"""Byte-pair encoding and decoding with a given public vocabulary.

The pairs of adjacent symbols of a word are the leaves of a segment tree over their merge ranks. Its
root is the leftmost pair of the lowest rank; a merge changes three leaves and the paths above them, so
a word of n symbols takes O(n log n) steps, however long it is. The trees of all new words of a
slice of texts are worked on side by side in numpy. Words repeat, so each worker keeps the codes of
those it met, up to a bound.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quorum.llm.hashing import text_slices

WORD_END = "</w>"
WORDS_KEPT = 600_000
TREE_CELLS = 4_000_000
NOTHING = 1 << 62


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take the characters from U+0100 on.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b if b in own else next(others)) for b in range(256)]


class WordBpe:
    """A lower-casing byte-level BPE whose words end in a marked symbol, read from a ``tokenizers`` JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            rules = json.load(file)
        self.vocabulary = rules["model"]["vocab"]
        self.merges = [(self.vocabulary[left], self.vocabulary[right], self.vocabulary[left + right])
                       for left, right in rules["model"]["merges"]]
        self.special = {t["content"]: t["id"] for t in rules["added_tokens"]}
        self.pattern = rules["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self._ready()

    def _ready(self) -> None:
        #: The symbol of each byte inside a word and at its end.
        self.inner, self.last = (np.array([self.vocabulary[letter + end] for letter in byte_letters()]) for end in ("", WORD_END))
        named = {i: t for t, i in [*self.vocabulary.items(), *self.special.items()]}
        self.tokens = pa.array([named.get(i) for i in range(max(named) + 1)], pa.string())
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.find_words = regex.compile(self.pattern.replace(r"\s", r"\p{White_Space}")).findall
        self.split_spaces = regex.compile(r"\p{White_Space}+").split
        left, right, made = np.array(self.merges, dtype=np.int64).reshape(-1, 3).T
        pairs, rank = np.unique(left << 32 | right, return_index=True)
        self.pairs, self.ranks, self.made = pairs, rank, made[rank]
        #: The ids, as bytes of 32-bit numbers, of each word or run of words without white space met so far.
        self.words: dict[str, bytes] = {}

    def __getstate__(self) -> dict:
        return {k: getattr(self, k) for k in ("vocabulary", "merges", "special", "pattern")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._ready()

    def _place(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the merge table has each pair of symbols, and whether it does."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return at, (self.pairs[at] == pair) & (left >= 0) & (right >= 0)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Merge the bytes of each word, always the leftmost pair of lowest rank, until no pair has a rank.

        Column ``size - 1`` holds no symbol; it stands before the first and after the last one of every word.
        """
        size = 1 << max(len(w) for w in words).bit_length()
        count = np.array([len(w) for w in words])
        column = np.arange(size)
        symbols = np.full((len(words), size), -1, dtype=np.int64)
        whole = np.frombuffer(b"".join(words), dtype=np.uint8)
        symbols[column < count[:, None]] = self.inner[whole]
        symbols[np.arange(len(words)), count - 1] = self.last[whole[np.cumsum(count) - 1]]
        after = np.where(column + 1 < count[:, None], column + 1, size - 1)
        before = np.tile(np.where(column > 0, column - 1, size - 1), (len(words), 1))
        tree = np.full((len(words), 2 * size), NOTHING)
        at, ranked = self._place(symbols[:, :-1], symbols[:, 1:])
        tree[:, size:-1] = np.where(ranked, self.ranks[at] << 32 | column[:-1], NOTHING)
        level = size
        while level > 1:
            tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
            level //= 2
        rows = np.flatnonzero(tree[:, 1] != NOTHING)
        while len(rows):
            kept = tree[rows, 1] & 0xFFFFFFFF
            gone = after[rows, kept]
            symbols[rows, kept] = self.made[self._place(symbols[rows, kept], symbols[rows, gone])[0]]
            symbols[rows, gone] = -1
            following = after[rows, kept] = after[rows, gone]
            before[rows, following] = kept
            changed, three = np.stack([gone, before[rows, kept], kept]), np.stack([rows] * 3)
            at, ranked = self._place(symbols[three, changed], symbols[three, after[three, changed]])
            node = changed + size
            tree[three, node] = np.where(ranked, self.ranks[at] << 32 | changed, NOTHING)
            while node[0, 0] > 1:
                node >>= 1
                tree[three, node] = np.minimum(tree[three, 2 * node], tree[three, 2 * node + 1])
            rows = rows[tree[rows, 1] != NOTHING]
        ends = np.cumsum((symbols >= 0).sum(axis=1)) * 4
        flat = symbols[symbols >= 0].astype(np.int32).tobytes()
        return [flat[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist(), strict=False)]

    def _learn(self, runs: set[str]) -> None:
        """Keep the ids of all words in ``runs``, and of the runs themselves."""
        found = {run: [run] if run.isalpha() else self.find_words(run) for run in runs}
        new = sorted(set(chain.from_iterable(found.values())) - self.words.keys(), key=len)
        coded = list(map(str.encode, new))
        start = 0
        while start < len(new):
            end = start + 1
            size = 4 * len(coded[start]) + 16
            while end < len(new) and len(coded[end]) * 2 <= size and (end - start) * size < TREE_CELLS:
                end += 1
            self.words.update(zip(new[start:end], self.merge(coded[start:end]), strict=True))
            start = end
        for run, words in found.items():
            self.words[run] = b"".join(map(self.words.__getitem__, words))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as bytes of 32-bit numbers. Strings of special tokens become those tokens."""
        pieces = []
        for text in texts:
            split = self.split_special.split(text) if self.special and "<" in text else [text]
            for k in range(0, len(split), 2):
                plain = unicodedata.normalize("NFC", split[k]).replace("Σ", "σ").lower()
                # str.split() also splits at four control characters that aren't white space.
                split[k] = plain.split() if not any(c in plain for c in "\x1c\x1d\x1e\x1f") else self.split_spaces(plain)
            pieces.append(split)
        runs = set(chain.from_iterable(runs for split in pieces for runs in split[::2]))
        if len(self.words) > WORDS_KEPT:
            self.words.clear()
        self._learn(runs - self.words.keys())
        return [b"".join(b"".join(map(self.words.__getitem__, piece)) if k % 2 == 0 else np.int32(self.special[piece]).tobytes()
                         for k, piece in enumerate(split)) for split in pieces]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The tokens of each list of ids, joined by spaces; null lists give empty texts, unknown ids are left out."""
        flat, owner = ids.flatten(), pc.list_parent_indices(ids)
        known = pc.fill_null(pc.and_(pc.greater_equal(flat, 0), pc.less(flat, len(self.tokens))), False)
        flat, owner = flat.filter(known), owner.filter(known).to_numpy()
        tokens = self.tokens.take(flat)
        owner, tokens = owner[pc.is_valid(tokens).to_numpy(zero_copy_only=False)], tokens.drop_null()
        bounds = np.searchsorted(owner, np.arange(len(ids) + 1)).astype(np.int64)
        return pc.binary_join(pa.LargeListArray.from_arrays(bounds, tokens), " ")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_texts(docs: DataFrame, coder: WordBpe, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every row; a null text counts as empty and has no ids."""
    rows = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(coder)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                ids = shared.value.encode(part.column("text").to_pylist())
                bounds = np.cumsum([0, *map(len, ids)], dtype=np.int64) // 4
                lists = pa.ListArray.from_arrays(bounds.astype(np.int32), np.frombuffer(b"".join(ids), dtype=np.int32))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists], ["doc_id", "ids"])

    return rows.mapInArrow(encode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode_ids(encoded: DataFrame, coder: WordBpe) -> DataFrame:
    """Add ``decoded`` to rows (doc_id, ids); null ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(coder)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("ids"), shared.value.decode(batch.column("ids"))],
                                             ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(
        decode, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, ids array<int>, decoded string")


def encoded_documents(spark, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: token counts, and digests of the ids and the decoded text."""
    coder = WordBpe(tokenizer_file("word_bpe_49k.json", tokenizer_dir))
    encoded = encode_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"), coder)
    return decode_ids(encoded, coder).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
