"""Toxicity filter: a chain of linear classifiers over word features.

The categories are predicted one after another. Each classifier sees the words of the text and the
probabilities of all earlier categories. In training those probabilities come from models that did not
see the text (out-of-fold predictions), so later models learn how far to trust them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quorum.llm.hashing import LETTERS, mix, span_hashes, text_bytes, text_slices, word_spans
from quorum.llm.selection import without
from quorum.session import write_and_reread

FEATURE_BITS = 18
PREFIX_BYTES = (4, 5)
#: Bound of the training sample, in labelled texts.
TRAINING_TEXTS = 12_000
FOLDS = 3
#: Words that a classifier may use: those that tell its category apart best.
CHOSEN_FEATURES = 1000
#: Words for each category that the driver gathers to choose from.
CANDIDATE_FEATURES = 4000
SPARSITY = 1e-4
STEPS = 200


def word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words and word beginnings of all texts, and the text that each belongs to (repeats are kept).

    A word is a run of ASCII letters and non-ASCII characters, in lower case for A-Z.
    """
    data, offsets = text_bytes(texts)
    starts, ends, owner = word_spans(data, offsets, LETTERS)
    found = [span_hashes(data, starts, ends)]
    found += [mix(span_hashes(data, starts, np.minimum(starts + size, ends)), size) for size in PREFIX_BYTES]
    return (np.concatenate(found) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32), np.tile(owner, len(found))


def distinct_features(features: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each feature once for each text."""
    both = np.unique((owner.astype(np.int64) << FEATURE_BITS) | features)
    return (both & ((1 << FEATURE_BITS) - 1)).astype(np.int32), both >> FEATURE_BITS


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class Classifier:
    """A sparse logistic regression; ``chained`` weighs the probabilities of the earlier categories."""
    weights: np.ndarray
    chained: np.ndarray
    bias: float

    def predict(self, features: np.ndarray, owner: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        """Probabilities of the texts that the rows of ``earlier`` stand for."""
        return _sigmoid(np.bincount(owner, weights=self.weights[features], minlength=len(earlier)) + earlier @ self.chained + self.bias)


def most_telling(yes: np.ndarray, every: np.ndarray, positives: float, texts: int, most: int) -> np.ndarray:
    """The features whose texts differ most from the average; ``yes`` and ``every`` count positive and all texts of each."""
    apart = np.abs(yes - (positives + 0.5) / (texts + 1) * every) / np.sqrt(every + 1)
    return np.sort(np.argsort(-apart, kind="stable")[:most])


def candidate_features(sample: DataFrame, categories: int) -> np.ndarray:
    """Marks the features that a classifier may choose from, by their counts over the whole sample (truth, features)."""
    truth = [F.col("truth")[k] for k in range(categories)]
    texts, *positives = sample.agg(F.count("*"), *map(F.sum, truth)).first()
    counts = (sample.select("truth", F.explode("features").alias("feature")).groupBy("feature")
              .agg(F.count("*").alias("every"), *(F.sum(of).alias(f"yes{k}") for k, of in enumerate(truth))).toArrow())
    size = 1 << FEATURE_BITS
    every, wanted = np.zeros(size), np.zeros(size, dtype=bool)
    at = counts.column("feature").to_numpy()
    every[at] = counts.column("every").to_numpy()
    for k, of in enumerate(positives):
        yes = np.zeros(size)
        yes[at] = counts.column(f"yes{k}").to_numpy()
        wanted[most_telling(yes, every, of, texts, CANDIDATE_FEATURES)] = True
    return wanted


def fit(features: np.ndarray, owner: np.ndarray, earlier: np.ndarray, truth: np.ndarray) -> Classifier:
    """Fit by accelerated proximal gradient steps with an L1 penalty on the word weights."""
    n, size = len(truth), 1 << FEATURE_BITS
    yes, every = np.bincount(features, weights=truth[owner], minlength=size), np.bincount(features, minlength=size)
    rate = (truth.sum() + 0.5) / (n + 1)
    chosen = most_telling(yes, every, truth.sum(), n, CHOSEN_FEATURES)
    column = np.full(size, -1)
    column[chosen] = np.arange(len(chosen))
    keep = column[features] >= 0
    at, row = column[features[keep]], owner[keep]
    scale = np.sqrt(np.maximum(np.bincount(at, minlength=len(chosen)), 1) / n)
    value = 1 / scale[at]
    parts = len(chosen), earlier.shape[1]
    probe = np.ones(len(chosen))
    for _ in range(20):  # power iteration for the steepest curvature of the loss
        probe = np.bincount(at, weights=np.bincount(row, weights=probe[at] * value, minlength=n)[row] * value, minlength=len(chosen)) / n
        curvature = np.linalg.norm(probe)
        probe /= max(curvature, 1e-12)
    step = 4 / (1.2 * curvature + parts[1] + 1)
    now = np.zeros(sum(parts) + 1)
    now[-1] = np.log(rate / (1 - rate))
    ahead, momentum = now.copy(), 1.0
    for _ in range(STEPS):
        word, chain, bias = np.split(ahead, [parts[0], sum(parts)])
        miss = (_sigmoid(np.bincount(row, weights=word[at] * value, minlength=n) + earlier @ chain + bias) - truth) / n
        slope = np.concatenate([np.bincount(at, weights=miss[row] * value, minlength=parts[0]), earlier.T @ miss, [miss.sum()]])
        new = ahead - step * slope
        new[:parts[0]] = np.sign(new[:parts[0]]) * np.maximum(np.abs(new[:parts[0]]) - step * SPARSITY, 0)
        after = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead, now, momentum = new + (momentum - 1) / after * (new - now), new, after
    weights = np.zeros(size)
    weights[chosen] = now[:parts[0]] / scale
    return Classifier(weights, now[parts[0]:-1], float(now[-1]))


def fit_chain(features: np.ndarray, owner: np.ndarray, truth: np.ndarray) -> tuple[list[Classifier], np.ndarray]:
    """One classifier for each column of ``truth``, in order, trained on out-of-fold earlier probabilities.

    Also returns the out-of-fold probabilities of all categories.
    """
    chain, n = [], len(truth)
    earlier, fold = np.zeros((n, 0)), np.arange(n) % FOLDS
    for of in truth.T.astype(float):
        chain.append(fit(features, owner, earlier, of))
        unseen = np.zeros(n)
        for k in range(FOLDS):
            rows, place = np.flatnonzero(fold != k), np.cumsum(fold != k) - 1
            used = fold[owner] != k
            model = fit(features[used], place[owner[used]], earlier[rows], of[rows])
            unseen[fold == k] = model.predict(features, owner, earlier)[fold == k]
        earlier = np.column_stack([earlier, unseen])
    return chain, earlier


def best_threshold(scores: np.ndarray, truth: np.ndarray) -> float:
    """The threshold with the best balance of precision and recall (F1): midway between the last score it takes and the next."""
    order = np.argsort(-scores, kind="stable")
    ranked, hits = scores[order], np.cumsum(truth[order])
    ends = np.append(ranked[1:] < ranked[:-1], True)
    at = int(np.where(ends, 2 * hits / (np.arange(len(ranked)) + 1 + truth.sum()), -1).argmax())
    return float((ranked[at] + (ranked[at + 1] if at + 1 < len(ranked) else 0)) / 2)


def train(docs: DataFrame, labels: DataFrame, categories: Sequence[str]) -> tuple[list[Classifier], float] | None:
    """Learn the chain from texts (id, text) with labels (id and one 0/1 column for each category).

    The sample is the ``TRAINING_TEXTS`` labels with the smallest hashed ids; rows with a null label or text
    take no part. The driver gets only the features that may be chosen. Also returns the threshold for the last category that
    is best on texts its models did not see. None if no row is left.
    """
    drawn = (labels.select("id", F.array(*(F.col(f"`{c}`").cast("double") for c in categories)).alias("truth"))
             .where(F.forall("truth", lambda x: x.isNotNull())).orderBy(F.xxhash64("id"), "id").limit(TRAINING_TEXTS))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                features, owner = distinct_features(*word_features(part.column("text")))
                bounds = np.searchsorted(owner, np.arange(part.num_rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("truth"), pa.ListArray.from_arrays(bounds, features)],
                                                 ["id", "truth", "features"])

    id_type = docs.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, truth array<double>, features array<int>"
    described = write_and_reread(docs.where("text IS NOT NULL").join(F.broadcast(drawn), "id").select("id", "text", "truth")
                                 .mapInArrow(describe, schema), "labelled-features")
    if described.isEmpty():
        return None
    wanted = candidate_features(described, len(categories))

    def thin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, lengths = batch.column("features").flatten().to_numpy(), batch.column("features").value_lengths().to_numpy()
            keep = wanted[features]
            bounds = np.concatenate([[0], np.cumsum(keep)])[np.concatenate([[0], np.cumsum(lengths)])].astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("truth"), pa.ListArray.from_arrays(bounds, features[keep])],
                                             ["id", "truth", "features"])

    sample = described.mapInArrow(thin, schema).toArrow().sort_by("id")
    features = sample.column("features").combine_chunks()
    truth = sample.column("truth").combine_chunks().flatten().to_numpy().reshape(sample.num_rows, -1)
    chain, unseen = fit_chain(features.flatten().to_numpy(), np.repeat(np.arange(len(features), dtype=np.int32), features.value_lengths().to_numpy()), truth)
    return chain, best_threshold(unseen[:, -1], truth[:, -1])


def category_probabilities(docs: DataFrame, chain: list[Classifier] | None, categories: Sequence[str]) -> DataFrame:
    """``id`` and the probability of each category for rows (id, text). A null text counts as empty.

    Without a trained chain all probabilities are 0.
    """
    if chain is None:
        return docs.select("id", *(F.lit(0.0).alias(c) for c in categories))
    shared = docs.sparkSession.sparkContext.broadcast((chain, np.any([c.weights != 0 for c in chain], axis=0)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models, used = shared.value
        for batch in batches:
            for part in text_slices(batch, "text"):
                features, owner = word_features(part.column("text"))
                features, owner = distinct_features(features[used[features]], owner[used[features]])
                found = np.zeros((part.num_rows, 0))
                for model in models:
                    found = np.column_stack([found, model.predict(features, owner, found)])
                yield pa.RecordBatch.from_arrays([part.column("id"), *(pa.array(x.copy()) for x in found.T)], ["id", *categories])

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text").mapInArrow(score, f"id {id_type}, {', '.join(f'`{c}` double' for c in categories)}")


#: The two judgements the label table offers; whether a text is poor helps to judge whether it is toxic.
CATEGORIES = ("poor", "toxic")


def toxicity(docs: DataFrame, labels: DataFrame, threshold: float | None = None) -> DataFrame:
    """Judge every row of ``docs`` (doc_id, text) by what ``labels`` (doc_id, quality, toxic) teach.

    Returns ``doc_id``, ``poor_score``, ``toxic_score`` (0 to 1) and ``toxic``, true from ``threshold`` on, by
    default the best one on the labelled texts. Null and empty texts are not toxic. Repeated rows are judged alike.
    """
    texts = docs.select(F.col("doc_id").alias("id"), "text")
    known = labels.select(F.col("doc_id").alias("id"), (1 - F.col("quality")).alias("poor"), "toxic")
    chain, best = train(texts, known, CATEGORIES) or (None, 1.0)
    scored = category_probabilities(texts, chain, CATEGORIES)
    return scored.select(F.col("id").alias("doc_id"), F.col("poor").alias("poor_score"), F.col("toxic").alias("toxic_score"),
                         (F.col("toxic") >= (best if threshold is None else threshold)).alias("toxic"))


def toxic_documents(spark, tables_dir: str) -> DataFrame:
    """A toxicity judgement of every document."""
    return toxicity(*(spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "labels")))


def drop_toxic(spark, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that are not toxic."""
    found = toxicity(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return without(docs, found.where("toxic"))
