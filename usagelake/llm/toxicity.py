"""Toxicity severity by cumulative-link ordinal regression.

A text's grade g is modelled through ordered thresholds: the log-odds of
reaching grade k are ``x . w - theta_k``, with the same weights ``w`` for all
thresholds. The features ``x`` are sparse: which of the telling words, and
telling word beginnings, occur in the text. The sum of the probabilities of
reaching each grade is the expected severity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelake.llm.textblock import TextBlock, byte_class, text_blocks

#: Word beginnings of this many bytes count as features, so that inflected forms share evidence.
STEM = 5

_WORD = byte_class((48, 57), (65, 90), (97, 122), (128, 255))


def _features(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature hash) of every word and every word beginning, with repeats."""
    starts, ends = block.runs(_WORD)
    owner = block.owner(starts)
    long = ends - starts > STEM
    stems = block.hashes(starts[long], starts[long] + STEM)
    return np.append(owner, owner[long]), np.append(block.hashes(starts, ends), stems)


class SeverityModel:
    """Grade k follows grade k - 1 at ``thresholds[k - 1]``; texts that score above ``cut`` count as toxic."""

    def __init__(self, features: np.ndarray, weights: np.ndarray, thresholds: np.ndarray, cut: float):
        self.features, self.weights, self.thresholds, self.cut = features, weights, thresholds, cut

    def predict(self, docs: DataFrame) -> DataFrame:
        """``doc_id``, ``severity`` (expected grade, from 0) and ``toxic`` (scored above the cut that parts the learnt texts best).

        Null and empty texts have no features; their severity is that of a text without telling words.
        """
        known, weights, thresholds, cut = self.features, self.weights, self.thresholds, self.cut

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for first, block in text_blocks(batch.column("text"), lower=True):
                    score = _scores(block, known, weights)
                    reached = 1 / (1 + np.exp(np.clip(thresholds - score[:, None], -50, 50)))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").slice(first, len(block)), pa.array(reached.sum(axis=1)), pa.array(score > cut)], ["doc_id", "severity", "toxic"]
                    )

        return docs.select(docs["doc_id"], docs["text"]).mapInArrow(run, "doc_id bigint, severity double, toxic boolean")


def _present(owner: np.ndarray, hashes: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, place in ``known``) pairs of the features that are known."""
    if not len(known):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    hit = known[place] == hashes
    return np.divmod(np.unique(owner[hit] * len(known) + place[hit]), len(known))


def _scores(block: TextBlock, known: np.ndarray, weights: np.ndarray) -> np.ndarray:
    text, place = _present(*_features(block), known)
    return np.bincount(text, weights[place] if len(place) else None, len(block))


def train_severity_model(graded: DataFrame, max_documents: int = 20_000, min_score: float = 6.0, ridge: float = 1e-3) -> SeverityModel:
    """Learn from ``doc_id``, ``text`` and an integer ``toxic`` label (0: harmless).

    At most ``max_documents`` labelled documents take part, chosen by hashed
    id. Telling features are more frequent in toxic or in harmless texts, by at
    least ``min_score`` standard errors. Labels are the grades: with 0 and 1
    only, there is one threshold, and the severity is the probability of grade 1.
    """
    rows = graded.where("toxic is not null and text is not null")
    total = rows.count()
    if total > max_documents:
        rows = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * max_documents / total))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, block in text_blocks(batch.column("text"), lower=True):
                owner, hashes = _features(block)
                order = np.lexsort((hashes, owner))
                owner, hashes = owner[order], hashes[order]
                new = np.append(True, (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1]))[: len(owner)]
                bounds = np.searchsorted(owner[new], np.arange(len(block) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(block)), batch.column("toxic").slice(first, len(block)), pa.ListArray.from_arrays(bounds, hashes[new].view(np.int64))], ["doc_id", "toxic", "features"]
                )

    shape = "doc_id bigint, toxic int, features array<bigint>"
    sample = rows.select("doc_id", F.col("toxic").cast("int").alias("toxic"), "text").mapInArrow(hashed, shape).persist()
    counts = {r["toxic"]: r["n"] for r in sample.groupBy((F.col("toxic") > 0).alias("toxic")).agg(F.count("*").alias("n")).collect()}
    bad, good = counts.get(True, 0), counts.get(False, 0)
    if not bad or not good:
        sample.unpersist()
        return SeverityModel(np.zeros(0, np.uint64), np.zeros(0), np.array([50.0 if not bad else -50.0]), np.inf if not bad else -np.inf)
    share = (F.col("bad") + F.col("good")) / (bad + good)
    error = F.sqrt(share * (1 - share) * (1 / bad + 1 / good))
    words = sample.select(F.explode("features").alias("feature"), (F.col("toxic") > 0).cast("int").alias("y")).groupBy("feature").agg(F.sum("y").alias("bad"), F.sum(1 - F.col("y")).alias("good"))
    telling = words.where("bad + good >= 5").where(F.abs(F.col("bad") / bad - F.col("good") / good) >= min_score * error).select("feature")
    known = np.sort(np.array([r["feature"] for r in telling.collect()], np.int64).view(np.uint64))
    codes = known.view(np.int64).tolist()
    table = sample.select("doc_id", "toxic", F.array_intersect("features", F.lit(codes) if codes else F.array().cast("array<bigint>")).alias("features")).orderBy("doc_id").toPandas()
    sample.unpersist()
    text = np.repeat(np.arange(len(table)), [len(f) for f in table["features"]])
    place = np.searchsorted(known, np.concatenate([np.asarray(f, np.int64) for f in table["features"]]).view(np.uint64))
    grade = table["toxic"].to_numpy().astype(int)
    weights, thresholds = fit_cumulative_link(text, place, grade, len(known), ridge)
    return SeverityModel(known, weights, thresholds, best_cut(np.bincount(text, weights[place], len(table)), grade > 0))


def best_cut(score: np.ndarray, toxic: np.ndarray) -> float:
    """The middle of the widest gap between neighbouring scores that leaves the fewest texts on the wrong side."""
    order = np.argsort(score, kind="stable")
    score, toxic = np.concatenate([[score[order[0]] - 1], score[order], [score[order[-1]] + 1]]), toxic[order]
    wrong = np.append(0, np.cumsum(toxic)) + np.append(0, np.cumsum(~toxic))[-1] - np.append(0, np.cumsum(~toxic))
    gap = np.diff(score)
    best = np.lexsort((-gap, np.where(gap > 0, wrong, len(score))))[0]
    return float(score[best : best + 2].mean())


def fit_cumulative_link(text: np.ndarray, feature: np.ndarray, grade: np.ndarray, features: int, ridge: float, steps: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds of the proportional-odds model, by accelerated gradient descent.

    ``text`` and ``feature`` are the places of the ones in the feature matrix.
    """
    grades = int(grade.max())
    weights, gaps = np.zeros(features), np.append(1.0, np.zeros(grades - 1))
    point, speed = np.append(weights, gaps), 0.0
    ahead = point.copy()
    longest = np.bincount(text, minlength=len(grade)).max(initial=0) + grades
    rate = 1.0 / (0.5 * longest + ridge)
    for _ in range(steps):
        weights, gaps = ahead[:features], ahead[features:]
        thresholds = gaps[0] + np.append(0.0, np.cumsum(np.exp(gaps[1:])))
        score = np.bincount(text, weights[feature], len(grade))
        edge = np.concatenate([np.full((len(grade), 1), 1.0), 1 / (1 + np.exp(np.clip(thresholds - score[:, None], -50, 50))), np.zeros((len(grade), 1))], axis=1)
        rows = np.arange(len(grade))
        likely = np.maximum(edge[rows, grade] - edge[rows, grade + 1], 1e-12)
        slope = edge * (1 - edge)
        upper, lower = slope[rows, grade] / likely, slope[rows, grade + 1] / likely
        by_score = (upper - lower) / len(grade)
        by_threshold = np.array([(lower[grade == k].sum() - upper[grade == k + 1].sum()) / len(grade) for k in range(grades)])
        by_gap = np.append(by_threshold.sum(), np.exp(gaps[1:]) * np.cumsum(by_threshold[::-1])[::-1][1:])
        gradient = np.append(np.bincount(feature, by_score[text], features) - ridge * weights, by_gap)
        before, point = point, ahead + rate * 4 * gradient
        speed, momentum = (1 + np.sqrt(1 + 4 * speed**2)) / 2, speed
        ahead = point + (momentum - 1) / speed * (point - before)
    gaps = point[features:]
    return point[:features], gaps[0] + np.append(0.0, np.cumsum(np.exp(gaps[1:])))
