"""Language identification by rank-order n-gram profiles.

A profile lists the most frequent n-grams of a language by rank. A document's own most frequent
n-grams are compared with each profile by the out-of-place distance: the sum of the rank
differences, with a fixed penalty for n-grams that a profile lacks (Cavnar and Trenkle, "N-Gram-
Based Text Categorization", 1994). N-grams are taken over the UTF-8 bytes of lower-cased text
with everything between words reduced to one space.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.labelled import fold, labelled_sample
from ledgerlens.llm.textbytes import Texts, chunks, texts_of
from ledgerlens.session import ship_package

LONGEST = 4
PROFILE_SIZE = 400
SAMPLE_PER_LANGUAGE = 3000
FOLDS, HELD_OUT = 4, 2
UNDETERMINED = "und"
# Bytes of other characters than ASCII letters and multi-byte characters separate words.
_GAP = np.array([not (97 <= b <= 122 or b >= 128) for b in range(256)])


def _grams(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of one lower-cased text and their counts, most frequent first.

    An n-gram is packed into 32 bits; ties are ordered by that value.
    """
    gap = _GAP[data]
    letters = np.where(gap, np.uint8(32), data)[~(gap & np.concatenate(([True], gap[:-1])))]
    padded = np.concatenate(([32], letters, [32] if len(letters) and letters[-1] != 32 else [])).astype(np.uint32)
    code, parts = padded, [padded[padded != 32]]
    for n in range(2, LONGEST + 1):
        code = code[:-1] | (padded[n - 1:] << np.uint32(8 * (n - 1)))
        parts.append(code)
    codes = np.sort(np.concatenate(parts))
    at = np.flatnonzero(np.concatenate(([True], codes[1:] != codes[:-1]))) if len(codes) else np.zeros(0, int)
    counts = np.diff(np.append(at, len(codes)))
    order = np.argsort(-counts, kind="stable")
    return codes[at][order], counts[order]


def _lowered(batch: pa.RecordBatch) -> Texts:
    return texts_of(pc.utf8_lower(batch.column("text").cast(pa.large_string())))


def train_profiles(docs: DataFrame, size: int = PROFILE_SIZE) -> dict[str, np.ndarray]:
    """language -> its ``size`` most frequent n-grams, from rows (text, lang).

    N-grams are counted on the executors; only the finished profiles reach the driver.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _ in chunks(batches):
            texts, langs = _lowered(batch), np.array(batch.column("lang").to_pylist())
            for lang in np.unique(langs):
                rows = np.flatnonzero(langs == lang)
                joined = np.concatenate([np.append(texts.data[texts.offsets[i]:texts.offsets[i + 1]], np.uint8(32))
                                         for i in rows])
                grams, counts = _grams(joined)
                yield pa.RecordBatch.from_pydict(
                    {"lang": [str(lang)] * len(grams), "gram": grams.astype(np.int64), "n": counts.astype(np.int64)})

    counted = (docs.select("text", "lang").mapInArrow(count, "lang string, gram long, n long")
               .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = counted.withColumn("rank", rank).filter(F.col("rank") <= size).collect()
    profiles: dict[str, list] = {}
    for row in sorted(top, key=lambda r: (r.lang, r["rank"])):
        profiles.setdefault(row.lang, []).append(row.gram)
    return {lang: np.array(grams, dtype=np.uint32) for lang, grams in profiles.items()}


def identify_languages(docs: DataFrame, profiles: dict[str, np.ndarray], size: int = PROFILE_SIZE) -> DataFrame:
    """(doc_id, lang_pred, score) for every document.

    ``score`` is near 1 if one profile is clearly closer than all others. A null text, a text
    without a letter, or an empty set of profiles gives ``und`` with score 0. Equal distances go
    to the language that sorts first.
    """
    languages = sorted(profiles)
    known = np.unique(np.concatenate([profiles[x] for x in languages])) if languages else np.zeros(0, np.uint32)
    ranks = np.full((len(known) + 1, len(languages)), -1, dtype=np.int32)
    for j, lang in enumerate(languages):
        ranks[np.searchsorted(known, profiles[lang]), j] = np.arange(len(profiles[lang]))

    def score(data: np.ndarray) -> tuple[str, float]:
        top = _grams(data)[0][:size]
        at = np.searchsorted(known, top)
        at[known[np.minimum(at, len(known) - 1)] != top] = len(known)
        found = ranks[at]
        distance = np.where(found < 0, size, np.abs(found - np.arange(len(top))[:, None])).sum(axis=0)
        best = int(distance.argmin())
        lead = (distance - distance[best]) / (0.02 * size * len(top))
        return languages[best], float(1 / np.exp(-lead).sum())

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _ in chunks(batches):
            texts = _lowered(batch)
            has_letter = pc.match_substring_regex(pc.fill_null(batch.column("text"), ""), r"\p{L}").to_numpy(False)
            found = [score(texts.data[texts.offsets[i]:texts.offsets[i + 1]])
                     if ok and languages else (UNDETERMINED, 0.0) for i, ok in enumerate(has_letter)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([x[0] for x in found]), pa.array([x[1] for x in found])],
                ["doc_id", "lang_pred", "score"])

    ship_package(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(identify, f"doc_id {kind}, lang_pred string, score double")


def learned_profiles(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> dict[str, np.ndarray]:
    """Profiles from about ``per_language`` documents per language, without the held-out fold."""
    ship_package(docs.sparkSession)
    training = docs.select("doc_id", "text", "lang").filter(fold(F.col("doc_id"), FOLDS) != HELD_OUT)
    return train_profiles(labelled_sample(training, "lang", per_language))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; held_out marks those never trained on."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return identify_languages(docs, learned_profiles(docs)).select(
        "doc_id", (fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"), "lang_pred", "score")
