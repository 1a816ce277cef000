"""Language identification with string kernels.

Two texts are as similar as the sets of byte n-grams (lengths 2 to 4 blended)
that occur in them: the kernel is the number of shared n-grams over the
geometric mean of both counts. Kernel ridge regression, one language against
the rest, learns on a Nystroem approximation of that kernel, spanned by a few
landmark texts. Whole texts are scored in batches of matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from usagelake.llm.grouping import stored
from usagelake.llm.textblock import byte_class, text_blocks

#: N-grams are told apart by this many hash values.
BUCKETS = 1 << 16
UNKNOWN = "und"

_ASCII_LETTERS = byte_class((65, 90), (97, 122))


def _presence(column: pa.Array, rows: int = 64) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Batches of n-gram presence rows: (index of the first text, 0/1 matrix, whether each text has a letter)."""
    for first, block in text_blocks(column, lower=True):
        data = block.data.astype(np.uint32)
        grams, total = [], data
        for n in (2, 3, 4):
            total = total[:-1] * np.uint32(16777619) ^ data[n - 1 :] if len(total) else total
            grams.append(((total + np.uint32(n)) * np.uint32(2654435761) >> np.uint32(16)).astype(np.uint16))
        letters = np.append(0, np.cumsum(_ASCII_LETTERS[block.data]))
        lettered = letters[block.bounds[1:]] > letters[block.bounds[:-1]]
        for i in np.flatnonzero(~lettered):
            lettered[i] = any(c.isalpha() for c in (column[first + int(i)].as_py() or ""))
        for low in range(0, len(block), rows):
            high = min(low + rows, len(block))
            matrix = np.zeros((high - low, BUCKETS), np.float32)
            for i in range(low, high):
                begin, end = block.bounds[i], block.bounds[i + 1]
                for n, codes in zip((2, 3, 4), grams):
                    matrix[i - low, codes[begin : max(begin, end - n + 1)]] = 1
            yield first + low, matrix, lettered[low:high]


def _scale(matrix: np.ndarray) -> np.ndarray:
    return 1 / np.sqrt(np.maximum(matrix.sum(axis=1), 1))


class LanguageModel:
    """Weights of every n-gram for every language, folded from the landmarks' kernel weights."""

    def __init__(self, languages: list[str], weights: np.ndarray):
        self.languages = languages
        self.weights = weights

    def predict(self, docs: DataFrame) -> DataFrame:
        """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every document, from its text alone.

        A text that is null or has no letter gets ``und`` with score 0.
        """
        languages, weights = np.array([*self.languages, UNKNOWN], object), self.weights

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for first, matrix, lettered in _presence(batch.column("text")):
                    fit = np.clip((matrix @ weights * _scale(matrix)[:, None] + 1) / 2, 1e-6, None)
                    best = np.where(lettered, fit.argmax(axis=1), len(languages) - 1)
                    score = np.where(lettered, fit.max(axis=1) / fit.sum(axis=1), 0.0)
                    yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, len(best)), pa.array(languages[best], pa.string()), pa.array(score.astype(float))], ["doc_id", "lang_pred", "score"])

        return docs.select(docs["doc_id"], docs["text"]).mapInArrow(run, "doc_id bigint, lang_pred string, score double")


def train_language_model(docs: DataFrame, usable: Column | None = None, per_language: int = 400, landmarks: int = 40, ridge: float = 0.01, most_languages: int = 200) -> LanguageModel:
    """Learn the languages in ``lang`` from ``text``.

    At most ``per_language`` labelled texts with a letter of each language take
    part, those with the smallest hashed ids; ``landmarks`` of them span the
    kernel. Of more than ``most_languages`` values of ``lang``, the most frequent
    ones are learnt. Rows without a ``doc_id`` teach nothing. ``usable`` narrows the documents that may be learnt from. Without any
    labelled text with a letter the model predicts ``und`` only.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & F.col("text").rlike(r"\p{L}") & (F.lit(True) if usable is None else usable)).select("doc_id", "lang")
    sizes = stored(labelled.groupBy("lang").agg(F.count("*").alias("texts")).orderBy(F.desc("texts"), "lang").limit(most_languages), "language-sizes")
    # The smallest hashes lie below four times their expected bound, so that only a few rows of a language meet in a task.
    place = F.shiftrightunsigned(F.xxhash64("doc_id"), 1)
    low = labelled.join(F.broadcast(sizes), "lang").where(place / 2.0**63 <= 4 * per_language / F.col("texts")).select("doc_id", "lang").distinct()
    order = Window.partitionBy("lang").orderBy(place, "doc_id")
    chosen = stored(low.withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_language), "taught-documents")
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def landmark_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, matrix, lettered in _presence(batch.column("text")):
                bits = [np.packbits(row.astype(bool)).tobytes() if ok else None for row, ok in zip(matrix, lettered)]
                yield pa.RecordBatch.from_arrays([batch.column("lang").slice(first, len(bits)), batch.column("doc_id").slice(first, len(bits)), pa.array(bits, pa.binary())], ["lang", "doc_id", "grams"])

    rows = sample.where(F.col("place") <= landmarks).select("doc_id", "lang", "text").mapInArrow(landmark_rows, "lang string, doc_id bigint, grams binary").where("grams is not null").orderBy("lang", "doc_id").collect()
    if not rows:
        return LanguageModel([], np.zeros((BUCKETS, 1), np.float32))
    packed = np.frombuffer(b"".join(r["grams"] for r in rows), np.uint8).reshape(len(rows), -1)

    def landmark_features() -> np.ndarray:
        grams = np.unpackbits(packed, axis=1).astype(np.float32)
        return grams * _scale(grams)[:, None]

    def kernel_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Tasks are sent the packed bits, a thirtieth of the features' size.
        spanned = landmark_features()
        for batch in batches:
            for first, matrix, lettered in _presence(batch.column("text")):
                kernel = (matrix @ spanned.T * _scale(matrix)[:, None])[lettered]
                names = batch.column("lang").slice(first, len(lettered)).filter(pa.array(lettered))
                yield pa.RecordBatch.from_arrays([names, pa.array(list(kernel), pa.list_(pa.float32()))], ["lang", "kernel"])

    taught = sample.select("lang", "text").mapInArrow(kernel_rows, "lang string, kernel array<float>").toPandas()
    languages = sorted(taught["lang"].unique())
    kernel = np.stack(taught["kernel"]).astype(float)
    spanned = landmark_features()
    values, vectors = np.linalg.eigh((spanned @ spanned.T).astype(float))
    kept = values > 1e-6 * values.max()
    onto = vectors[:, kept] / np.sqrt(values[kept])
    features = kernel @ onto
    targets = np.where(taught["lang"].to_numpy()[:, None] == np.array(languages, object), 1.0, -1.0)
    solved = np.linalg.solve(features.T @ features + ridge * len(features) * np.eye(features.shape[1]), features.T @ targets)
    return LanguageModel(languages, (spanned.T @ (onto @ solved)).astype(np.float32))
