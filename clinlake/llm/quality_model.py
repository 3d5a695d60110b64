"""Quality classifier on supervised subword embeddings.

Words and character n-grams are hashed to rows of an embedding table. A
document is the mean of its rows, and a softmax layer turns the mean into the
probability of the good class. Table and layer are learned together by
stochastic gradient descent. As the mean and the layer's input are linear, a
trained table folds into one weight per row, and scoring is one look-up per
feature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASH_BITS = 17
DIMENSIONS = 8
#: Labelled documents used for training at most; they are the first in hash order of their ids.
TRAINING_ROWS = 4000
EPOCHS = 6
LEARNING_RATE = 0.3
FOLDS = 5

_MIX = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xC2B2AE3D27D4EB4F)


def feature_rows(text: str | None) -> np.ndarray:
    """Embedding rows of every character 3-gram, 4-gram and word of a text, repeats included.

    N-grams stay within a word and its two borders. A word that repeats the
    one before it adds a row that all such repeats share. Null, empty and
    blank texts have none.
    """
    points = np.frombuffer(f" {text or ''} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    space = (points == 32) | ((points >= 9) & (points <= 13))
    code = (np.where(space, 32, points).astype(np.uint64) + np.uint64(1)) * _MIX
    inner = ~space[1:-1]
    if not inner.any():
        return np.empty(0, np.int64)
    three = (code[:-2] * _STEP + code[1:-1]) * _STEP + code[2:]
    three ^= three >> np.uint64(29)
    three *= _MIX
    four = (three[:-1] * _STEP + code[3:])[inner[:-1] & inner[1:]] * _MIX
    starts = np.flatnonzero(inner & space[:-2])
    whole = np.add.reduceat(np.where(inner, three, np.uint64(0)), starts) * _STEP
    again = np.full(int((whole[1:] == whole[:-1]).sum()), _STEP)
    found = np.concatenate([three[inner], four, whole * _MIX, again])
    return (found >> np.uint64(64 - HASH_BITS)).astype(np.int64)


@dataclass
class QualityModel:
    """One weight per embedding row, and the bias of the output layer."""

    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        """Probability from 0 to 1 that the text is good; a text without words gets the bias alone."""
        rows = feature_rows(text)
        z = self.bias + (float(self.weights[rows].mean()) if rows.size else 0.0)
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def train(examples: list[tuple[np.ndarray, np.ndarray, int]], seed: int = 7) -> QualityModel:
    """Fit on (distinct rows, their shares of the document, label 0 or 1).

    With a single class or no examples at all, every text gets the smoothed share of label 1.
    """
    size = 1 << HASH_BITS
    good = sum(label for *_, label in examples)
    bias = np.log((good + 1) / (len(examples) - good + 1))
    if good in (0, len(examples)):
        return QualityModel(np.zeros(size, np.float32), float(bias))
    random = np.random.default_rng(seed)
    table = random.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (size, DIMENSIONS)).astype(np.float32)
    layer = np.zeros((DIMENSIONS, 2), np.float32)
    offset = np.array([0.0, bias], np.float32)
    steps, step = EPOCHS * len(examples), 0
    for _ in range(EPOCHS):
        for k in random.permutation(len(examples)):
            rows, shares, label = examples[k]
            rate = LEARNING_RATE * (1 - step / steps)
            step += 1
            mean = shares @ table[rows]
            logits = mean @ layer + offset
            odds = np.exp(logits - logits.max())
            slope = odds / odds.sum()
            slope[label] -= 1
            back = layer @ slope
            layer -= rate * np.outer(mean, slope)
            offset -= 0.1 * rate * slope
            # Scaled so that the mean moves by the same step in short and long documents.
            table[rows] -= np.outer(rate * shares / (shares @ shares), back)
    return QualityModel(table @ (layer[:, 1] - layer[:, 0]), float(offset[1] - offset[0]))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, to measure the classifier on: one fold in five by id."""
    return F.crc32(doc_id.cast("string")) % FOLDS == 0


def _train_in_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The model of all given (text, label) rows, whatever their order, as one row."""
    found = []
    for batch in batches:
        for text, label in zip(batch["text"], batch["label"], strict=True):
            rows, counts = np.unique(feature_rows(text), return_counts=True)
            found.append((int(label), rows.astype("<i4").tobytes(), counts.astype("<i4").tobytes()))
    examples = []
    for label, rows, counts in sorted(found):
        count = np.frombuffer(counts, "<i4").astype(np.float32)
        if count.size:
            examples.append((np.frombuffer(rows, "<i4").astype(np.int64), count / count.sum(), label))
    model = train(examples)
    yield pd.DataFrame({"weights": [model.weights.astype("<f4").tobytes()], "bias": [model.bias]})


def fit_quality_model(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> QualityModel:
    """Train on labelled documents outside the held-out fold.

    ``labels`` has doc_id and quality (0 or 1; null rows are skipped). At most
    ``training_rows`` documents take part, so one task can hold them. Only the
    model's weights reach the driver.
    """
    chosen = (
        labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id")))
        .select("doc_id", F.col("quality").cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(training_rows)
    )
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
    fitted = sample.limit(training_rows).coalesce(1).mapInPandas(_train_in_task, "weights binary, bias double").collect()
    return QualityModel(np.frombuffer(fitted[0].weights, "<f4"), fitted[0].bias) if fitted else train([])


def score_quality(docs: DataFrame, model: QualityModel, column: str = "score") -> DataFrame:
    """Add the model's score of each whole text as a double column, replacing one of that name."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        model = shared.value
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return docs.withColumn(column, score("text"))
