"""Document quality by a factorisation machine.

Every pair of features interacts with a weight that is the product of two low-rank vectors, so
pairs never seen in training still get one. The sum over all pairs follows from the identity
``sum_{i<j} <v_i, v_j> x_i x_j = ((sum_i v_i x_i)^2 - sum_i (v_i x_i)^2) / 2``, summed over the
dimensions, in time linear in the features (Rendle, "Factorization Machines", 2010). Features
are hashed lower-cased words and statistics of the text's structure and size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.labelled import fold, labelled_sample
from ledgerlens.llm.textbytes import Texts, chunks, substring_hashes, words_of
from ledgerlens.session import ship_package

WORD_BUCKETS = 1 << 16
STEPS = 16
RANK = 8
SAMPLE_PER_LABEL = 6000
FOLDS, HELD_OUT = 4, 2
THRESHOLD = 0.7
_CLASSES = {
    "symbols": b"#*$%&|<>{}[]\\^~=+_@", "marks": b".,;:!?", "digits": b"0123456789",
    "capitals": bytes(range(65, 91)), "breaks": b"\n", "spaces": b" \t",
}
_MEMBER = np.array([[b in members for b in range(256)] for members in _CLASSES.values()])
N_STATISTICS = len(_CLASSES) + 5
N_FEATURES = WORD_BUCKETS + N_STATISTICS * STEPS


def _per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.concatenate(([0], np.cumsum(values, dtype=np.float64)))
    return sums[offsets[1:]] - sums[offsets[:-1]]


def features(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(index, value, first): the features of text i stand at first[i] to first[i + 1] - 1.

    Word features of a text have length 1 together. Each statistic switches on one of its steps,
    so every text, an empty one included, has the same number of them.
    """
    low = texts.lower()
    words = words_of(low)
    hashes = substring_hashes(low.data, words.starts, words.ends)
    n = np.diff(words.first)
    keys, counts = np.unique(words.doc * WORD_BUCKETS + (hashes % np.uint64(WORD_BUCKETS)).astype(np.int64),
                             return_counts=True)
    doc, value = keys // WORD_BUCKETS, np.log1p(counts)
    value /= np.sqrt(np.bincount(doc, value ** 2, len(texts)))[doc]

    size = np.maximum(np.diff(texts.offsets), 1)
    n1 = np.maximum(n, 1)
    same = np.concatenate(([False], (hashes[1:] == hashes[:-1]) & (words.doc[1:] == words.doc[:-1])))[:len(hashes)]
    shares = [_per_text(member[texts.data], texts.offsets) / size for member in _MEMBER]
    shares.append(_per_text(same, words.first) / n1)
    shares.append(np.bincount(doc, minlength=len(texts)) / n1)
    steps = [np.ceil(-np.log2(np.maximum(share, 2.0 ** (1 - STEPS)))) for share in shares]
    steps += [np.log2(n1), np.log2(size), (size / n1)]
    steps = np.clip(np.stack(steps, axis=1), 0, STEPS - 1).astype(np.int64)
    statistics = WORD_BUCKETS + np.arange(N_STATISTICS) * STEPS + steps

    index = np.concatenate([keys % WORD_BUCKETS, statistics.ravel()])
    value = np.concatenate([value, np.full(statistics.size, 0.5)])
    owner = np.concatenate([doc, np.repeat(np.arange(len(texts)), N_STATISTICS)])
    order = np.argsort(owner, kind="stable")
    return index[order], value[order].astype(np.float32), np.searchsorted(owner[order], np.arange(len(texts) + 1))


@dataclass
class FactorisationMachine:
    """``logit`` is bias + linear terms + pairwise terms."""

    bias: float
    linear: np.ndarray
    factors: np.ndarray

    def logit(self, index: np.ndarray, value: np.ndarray, first: np.ndarray) -> np.ndarray:
        scaled = self.factors[index] * value[:, None]
        total = np.add.reduceat(scaled, first[:-1])
        squares = np.add.reduceat((scaled ** 2).sum(axis=1), first[:-1])
        linear = np.add.reduceat(self.linear[index] * value, first[:-1])
        return self.bias + linear + ((total ** 2).sum(axis=1) - squares) / 2


def fit_machine(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 6, batch: int = 128,
                rate: float = 0.1, penalty: float = 1e-4, seed: int = 1) -> FactorisationMachine:
    """Minimise the logistic loss by adaptive gradient steps; rows are (index, value) pairs."""
    rng = np.random.default_rng(seed)
    model = FactorisationMachine(0.0, np.zeros(N_FEATURES, np.float32),
                                 rng.normal(0, 0.05, (N_FEATURES, RANK)).astype(np.float32))
    seen = np.full((N_FEATURES, 1 + RANK), 1e-3, dtype=np.float32)
    for _ in range(epochs if len(rows) else 0):
        order = rng.permutation(len(rows))
        for at in range(0, len(rows), batch):
            picked = order[at:at + batch]
            index = np.concatenate([rows[i][0] for i in picked])
            value = np.concatenate([rows[i][1] for i in picked])
            sizes = np.array([len(rows[i][0]) for i in picked])
            first = np.concatenate(([0], np.cumsum(sizes)))
            error = 1 / (1 + np.exp(-model.logit(index, value, first))) - labels[picked]
            model.bias -= rate * float(error.mean())
            pull = (np.repeat(error, sizes) * value)[:, None]
            scaled = model.factors[index] * value[:, None]
            total = np.repeat(np.add.reduceat(scaled, first[:-1]), sizes, axis=0)
            slope = np.concatenate([pull, pull * (total - scaled)], axis=1)
            by_index = np.argsort(index, kind="stable")
            used, starts = np.unique(index[by_index], return_index=True)
            slope = np.add.reduceat(slope[by_index], starts) / len(picked)
            slope += penalty * np.concatenate([model.linear[used, None], model.factors[used]], axis=1)
            seen[used] += slope ** 2
            step = rate * slope / np.sqrt(seen[used])
            model.linear[used] -= step[:, 0]
            model.factors[used] -= step[:, 1:]
    return model


def train_quality(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> FactorisationMachine:
    """Fit on about ``per_label`` documents of each label, without the held-out fold.

    The sample is bounded, so its ids are broadcast to the documents and its features are
    collected. The bias is then moved to the labels' true proportions.
    """
    ship_package(docs.sparkSession)
    usable = (labels.select("doc_id", F.col("quality").cast("int").alias("quality"))
              .filter(F.col("quality").isin(0, 1) & (fold(F.col("doc_id"), FOLDS) != HELD_OUT)))
    sample = labelled_sample(usable, "quality", per_label)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches):
            index, value, first = features(texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("quality"), pa.ListArray.from_arrays(first.astype(np.int32), index.astype(np.int32)),
                 pa.ListArray.from_arrays(first.astype(np.int32), value)], ["doc_id", "quality", "index", "value"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
            .mapInArrow(extract, f"doc_id {kind}, quality int, index array<int>, value array<float>").toArrow())
    # Rows arrive in any order; sort them so that training repeats exactly.
    rows = rows.sort_by("doc_id").combine_chunks()
    target = rows["quality"].to_numpy().astype(np.float64)
    lists = [rows[c].combine_chunks() if rows.num_rows else None for c in ("index", "value")]
    pairs = [tuple(column[i].values.to_numpy() for column in lists) for i in range(rows.num_rows)]
    model = fit_machine(pairs, target)
    true = {r[0]: r[1] for r in usable.groupBy("quality").count().collect()}
    if len(true) == 2 and 0 < target.sum() < len(target):
        model.bias += float(np.log(true[1] / true[0]) - np.log(target.sum() / (len(target) - target.sum())))
    return model


def score_quality(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """(doc_id, score): the probability of good quality for every document.

    A null text is scored like an empty one. Other columns of ``docs`` are ignored.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches):
            logit = np.clip(model.logit(*features(texts)), -500, 500)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array((1 / (1 + np.exp(-logit))).astype(np.float64))], ["doc_id", "score"])

    ship_package(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; held_out marks those never trained on."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = train_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_quality(docs, model).select(
        "doc_id", (fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
