"""Toxic passages by maximum-scoring segments of word log-odds.

Every word has a log-odds of toxic against other documents, learned from
labelled texts.  Counts of rare words are smoothed with Dirichlet priors taken
from the words that begin alike, those with priors from a shorter beginning,
and the shortest with the overall rate.  Less a small toll for each word, the
scores of ordinary text drift down, and one linear scan finds all segments
where they rise: the toxic passages.

Long texts have higher best segments by chance.  The best segments of
harmless texts follow an extreme-value law in score and text length; measured
by that law, the significant passages of a text add up to its evidence, which
a logistic curve turns into a probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapwatch.llm.texts import measured

#: At most about so many labelled texts are learned from, chosen by a hash of their id.
SAMPLE = 20_000
TOLL = 0.7
PRIOR = 6.0  # texts that a prior counts for
BEGINNINGS = (4, 5)
KEPT_WORDS = 400_000
EDGES = "".join(map(chr, range(33, 48))) + ":;<=>?@[\\]^_`{|}~“”‘’«»¡¿…"


def units(word: str) -> list[str]:
    """What is counted for a word: its beginnings, marked with a dash, then the word without marks at its ends."""
    plain = word.strip(EDGES).lower()
    return [f"{plain[:n]}-" for n in BEGINNINGS if len(plain) >= n] + [plain] if plain else []


def segments(scores: np.ndarray) -> list[tuple[float, int, int]]:
    """All maximal scoring segments, as (score, start, end), in one linear pass.

    None of them can be made longer or shorter with a higher score, and they
    do not overlap.
    """
    total = np.cumsum(scores)
    # Of each candidate: the sums before and after it, its ends, and the last one before it that starts lower.
    kept: list[tuple[float, float, int, int, int]] = []
    for i in np.flatnonzero(scores > 0).tolist():
        before, after, start = float(total[i] - scores[i]), float(total[i]), i
        at = len(kept) - 1
        while True:
            while at >= 0 and kept[at][0] >= before:
                at = kept[at][4]
            if at < 0 or kept[at][1] >= after:
                kept.append((before, after, start, i + 1, at))
                break
            before, _, start, _, lower = kept[at]
            del kept[at:]
            at = lower
    return [(after - before, start, end) for before, after, start, end, _ in kept]


@dataclass
class ToxicityModel:
    """Counts of toxic and other texts by unit, and how evidence is calibrated."""

    counts: dict[str, tuple[int, int]]
    rate: float
    slope: float = 1.0  # of the extreme-value law
    scale: float = 1.0
    weight: float = 1.0  # of the logistic curve
    shift: float = -3.0
    words: dict[str, float] = field(default_factory=dict, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"words": {}}

    def word_score(self, word: str) -> float:
        known = self.words.get(word)
        if known is None:
            share = self.rate
            for unit in units(word):
                toxic, other = self.counts.get(unit, (0, 0))
                share = (toxic + PRIOR * share) / (toxic + other + PRIOR)
            known = math.log(share / (1 - share)) - math.log(self.rate / (1 - self.rate)) - TOLL
            if len(self.words) >= KEPT_WORDS:
                self.words.clear()
            self.words[word] = known
        return known

    def passages(self, text: str) -> tuple[int, list[tuple[float, int, int]]]:
        """The text's number of words, and its scoring segments in words."""
        words = text.split()
        return len(words), segments(np.fromiter(map(self.word_score, words), float, len(words)))

    def surprise(self, score: float, words: int) -> float:
        """How far a segment's score is beyond what harmless texts of this length reach by chance."""
        return self.slope * score - math.log(max(self.scale * words, 1e-9))

    def evidence(self, text: str) -> tuple[float, int]:
        """The summed surprise of the significant passages, or the best one's, and their number."""
        words, found = self.passages(text)
        values = [self.surprise(score, words) for score, _, _ in found]
        significant = [value for value in values if value > 3]  # chance gives one in about twenty texts
        return (sum(significant) if significant else max([*values, -5.0])), len(significant)

    def score(self, text: str) -> tuple[float, int]:
        evidence, passages = self.evidence(text)
        return 1 / (1 + math.exp(-min(max(self.weight * evidence + self.shift, -30), 30))), passages


def extreme_value_law(best: np.ndarray, words: np.ndarray) -> tuple[float, float]:
    """(slope, scale) that make P(best < x) = exp(-scale * words * exp(-slope * x)) likeliest."""

    def tilt(slope: float) -> float:
        weights = words * np.exp(-slope * (best - best.min()))
        return 1 / slope - best.mean() + (best * weights).sum() / weights.sum()

    low, high = 0.05, 20.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if tilt(middle) > 0 else (low, middle)
    return low, len(best) / float((words * np.exp(-low * best)).sum())


def logistic_curve(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """(weight, shift) of the likeliest logistic curve, held back slightly so that separable classes stay finite."""
    x = np.stack([np.clip(evidence, -10, 40), np.ones(len(evidence))], axis=1)
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), x.T @ (toxic - p) - 0.1 * w)
        w = w + np.clip(step, -2, 2)
    return float(w[0]), float(w[1])


def train(
    documents: DataFrame,
    labels: DataFrame,
    sample: int = SAMPLE,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Learn from the labelled texts: two thirds of them give the words, the others the calibration.

    ``labels`` (id, label 0 or 1) may repeat rows or hold nulls, which are
    left out.  Texts beyond the ``sample`` size are not read into the model.
    Without both classes every text gets the same low score.
    """
    labels = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")).dropna().distinct()
    share = sample / max(labels.count(), 1)
    spread = F.pmod(F.xxhash64("id"), F.lit(3_000_000))
    chosen = labels.filter(F.floor(spread / 3) < F.lit(min(share, 1.0) * 1_000_000)).withColumn("fold", spread % 3)
    texts = (
        documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
        .join(F.broadcast(chosen), "id")
        .select("text", "label", "fold")
    )

    def text_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, label = [], []
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist(), strict=True):
                own = {unit for word in set(text.split()) for unit in units(word)}
                found.extend(own)
                label.extend([toxic] * len(own))
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(label, pa.int32())], ["unit", "label"])

    toxic = F.sum("label").alias("toxic")
    counted = texts.filter("fold < 2").select("text", "label").distinct()
    classes = {row.label: row["count"] for row in texts.groupBy("label").count().collect()}
    if not (classes.get(0) and classes.get(1)):
        return ToxicityModel({}, 0.1)
    # Units of two texts of a class count, harmless ones so that a word need not take the score of its beginning.
    # The bounded sample bounds their number.
    rows = (
        counted.mapInArrow(text_units, "unit string, label int")
        .groupBy("unit")
        .agg(toxic, F.count(F.lit(1)).alias("all"))
        .filter("toxic > 1 OR all - toxic > 1")
        .collect()
    )
    rate = classes[1] / (classes[0] + classes[1])
    model = ToxicityModel({row.unit: (row.toxic, row["all"] - row.toxic) for row in rows}, rate)

    def best(text: str) -> tuple:
        words, found = model.passages(text)
        return words, [score for score, _, _ in found]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, scores = zip(*map(best, batch.column("text").to_pylist())) if batch.num_rows else ([], [])
            arrays = [batch.column("label"), pa.array(words, pa.int64()), pa.array(scores, pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(arrays, ["label", "words", "scores"])

    held = texts.filter("fold = 2").select("text", "label").mapInArrow(measure, "label int, words long, scores array<double>")
    held = [row for row in held.collect() if row.words]
    harmless = [(max(row.scores, default=0.0), row.words) for row in held if not row.label]
    if len(harmless) < 10 or len(harmless) == len(held):
        return model
    model.slope, model.scale = extreme_value_law(*np.array(harmless, float).T)
    evidence = []
    for row in held:
        values = [model.surprise(score, row.words) for score in row.scores]
        significant = [value for value in values if value > 3]
        evidence.append(sum(significant) if significant else max([*values, -5.0]))
    model.weight, model.shift = logistic_curve(np.array(evidence), np.array([row.label for row in held]))
    return model


def toxicity_scores(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.3, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Score every text: id, score (0 to 1), predicted (1 from the threshold on), n_passages (significant ones).

    One row for each input row.  Null and empty texts have no passages and a low score.
    """
    made = measured(model.score, {"score": "double", "n_passages": "long"}, text_column)
    return documents.select(id_column, made.alias("made")).select(
        id_column, "made.score", (F.col("made.score") >= threshold).cast("int").alias("predicted"), "made.n_passages"
    )
