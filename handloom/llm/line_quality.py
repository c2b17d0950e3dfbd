"""Quality rules: keep documents whose lines are mostly content.

Fixed rules drop very short texts and texts made of repeated phrases.  For the
rest, a linear-chain conditional random field labels the sequence of lines as
content or boilerplate; Viterbi decoding finds the best labelling, and a
document stays when at least CONTENT_SHARE of its words stand on content lines.

The field is trained on the whole texts of at most TRAINING_DOCUMENTS documents
with a known quality; lines take the document's label.  Texts are cut into
stretches of STRETCH lines that are learned side by side; of more than
TRAINING_STRETCHES, a pseudo-random choice from all parts of the texts is used.
Decoding always reads whole texts.

Defined results: a null or empty text has no words and fails the fixed rules;
lines end at \\n only; without labelled documents no line is boilerplate; extra
columns are ignored or kept, as the function says.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import bound_batches

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
CONTENT_SHARE = 0.5
TRAINING_DOCUMENTS = 1000
TRAINING_STRETCHES = 20_000
STRETCH = 50
SYMBOLS = "#*$%&|<>"
FEATURES = ("always", "symbols per word", "upper case", "exclamations per word", "digits",
            "short line", "repeated line", "few distinct words")
MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, "
            "n_repeat_words long, base_failed boolean, kept boolean")


def line_features(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A row of FEATURES for each line that has a word, and each such line's number of words."""
    rows, sizes, seen = [], [], set()
    for line in lines:
        words = line.encode().split()
        if not words:
            continue
        n, chars = len(words), len(line)
        capitals = sum(map(str.isupper, line[:chars])) if line.upper() == line else 0
        digits = sum(map(line.count, "0123456789"))
        rows.append((1.0, min(2.0, sum(map(line.count, SYMBOLS)) / n), capitals / chars,
                     min(2.0, line.count("!") / n), digits / chars, float(n < 4),
                     float(line in seen), float(n >= 8 and len(set(words)) * 2 < n)))
        sizes.append(n)
        seen.add(line)
    return np.array(rows, float).reshape(-1, len(FEATURES)), np.array(sizes, int)


@dataclass(frozen=True)
class LineField:
    """A linear-chain conditional random field with the labels 0, boilerplate, and 1, content."""

    weights: np.ndarray  # features x labels
    moves: np.ndarray    # label before x label

    def labels(self, features: np.ndarray) -> np.ndarray:
        """The most probable labels, by Viterbi decoding."""
        scores = features @ self.weights
        best, back = scores[0], []
        for row in scores[1:]:
            ways = best[:, None] + self.moves
            back.append(ways.argmax(0))
            best = ways.max(0) + row
        path = [int(best.argmax())]
        for step in reversed(back):
            path.append(int(step[path[-1]]))
        return np.array(path[::-1])


ALL_CONTENT = LineField(np.outer(np.eye(len(FEATURES))[0], [0.0, 1.0]), np.zeros((2, 2)))


def train_field(stretches: list[tuple[np.ndarray, int, float]], steps: int = 100,
                rate: float = 0.1) -> LineField:
    """Fit the field to (features of the lines, label, weight of a line) by gradient ascent.

    It maximises the likelihood.  Stretches are padded to one length and run side by
    side; both labels weigh alike.
    """
    if len({y for _, y, _ in stretches}) < 2:
        return ALL_CONTENT
    length = max(len(x) for x, _, _ in stretches)
    x = np.zeros((len(stretches), length, len(FEATURES)))
    real = np.zeros((len(stretches), length))
    label = np.array([y for _, y, _ in stretches])
    weight = np.array([w for _, _, w in stretches])
    for i, (rows, _, _) in enumerate(stretches):
        x[i, :len(rows)], real[i, :len(rows)] = rows, 1
    weight = weight / (2 * np.bincount(label, weight * real.sum(1))[label])
    truth = np.eye(2)[label]
    weights, moves = np.zeros((len(FEATURES), 2)), np.zeros((2, 2))
    squares = [np.zeros_like(weights), np.zeros_like(moves)]

    def log_sum(a: np.ndarray, axis: int) -> np.ndarray:
        top = a.max(axis, keepdims=True)
        return np.log(np.exp(a - top).sum(axis)) + top.squeeze(axis)

    for _ in range(steps):
        scores = x @ weights
        ahead = [scores[:, 0]]
        for t in range(1, length):
            new = log_sum(ahead[-1][:, :, None] + moves, 1) + scores[:, t]
            ahead.append(np.where(real[:, t, None] > 0, new, ahead[-1]))
        whole = log_sum(ahead[-1], 1)
        behind = np.zeros((len(stretches), 2))
        by_weight, by_move = np.zeros_like(weights), np.zeros_like(moves)
        for t in range(length - 1, -1, -1):
            here = (weight * real[:, t])[:, None]
            chance = np.exp(ahead[t] + behind - whole[:, None])
            by_weight += x[:, t].T @ (here * (truth - chance))
            if t:
                after = scores[:, t] + behind
                pair = np.exp(ahead[t - 1][:, :, None] + moves + after[:, None] -
                              whole[:, None, None])
                by_move += (here[:, :, None] * (truth[:, :, None] * truth[:, None] - pair)).sum(0)
                behind = np.where(real[:, t, None] > 0, log_sum(moves + after[:, None], 2), behind)
        for value, slope, square in ((weights, by_weight, squares[0]), (moves, by_move, squares[1])):
            slope = slope - 1e-3 * value
            square += slope ** 2
            value += rate * slope / np.sqrt(square + 1e-12)
    return LineField(weights, moves)


def fit_line_field(docs: DataFrame, labels: DataFrame,
                   limit: int = TRAINING_DOCUMENTS) -> LineField:
    """Train on at most ``limit`` documents of ``docs`` with a ``quality`` in ``labels``.

    Half of them may be of either quality; the choice is a fixed pseudo-random one.
    """
    chosen = [labels.filter(F.col("quality") == q).select("doc_id", "quality").orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(limit // 2) for q in (0, 1)]
    picked = F.broadcast(chosen[0].unionByName(chosen[1]).select(
        F.col("doc_id").alias("picked_id"), "quality"))

    def features(batches):
        for frame in batches:
            for quality, text in zip(frame["quality"], frame["text"], strict=True):
                rows = line_features((text or "").split("\n"))[0]
                parts = [rows[i:i + STRETCH].ravel() for i in range(0, len(rows), STRETCH)]
                yield pd.DataFrame({"quality": quality, "weight": 1 / max(1, len(rows)), "rows": parts})

    bound_batches(docs.sparkSession)
    rows = docs.select("doc_id", "text").join(picked, F.col("doc_id") == F.col("picked_id")).select(
        "quality", "text").mapInPandas(
        features, "quality int, weight double, rows array<double>").orderBy(
        F.xxhash64("rows"), "quality", "weight").limit(TRAINING_STRETCHES).collect()
    return train_field([(np.array(r["rows"]).reshape(-1, len(FEATURES)), r["quality"], r["weight"])
                        for r in rows])


def repeated_words(words: list[bytes]) -> int:
    """Words that stand in a run of three words which the text has twice or more."""
    if len(words) < 4:
        return 0
    number: dict[bytes, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
    pairs = np.unique(ids[:-1] * len(number) + ids[1:], return_inverse=True)[1]
    _, which, times = np.unique(pairs[:-1] * len(number) + ids[2:], return_inverse=True,
                                return_counts=True)
    twice = times[which] > 1
    inside = np.zeros(len(words), bool)
    for shift in range(3):
        inside[shift:len(words) - 2 + shift] |= twice
    return int(inside.sum())


def measure_text(text: str | None, field: LineField) -> tuple:
    """The values of MEASURES for one whole text."""
    text = text or ""
    words = text.encode().split()
    lines = text.split("\n")
    told = [line for line in lines if line.encode().split()]
    repeated = repeated_words(words)
    failed = len(words) < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * len(words)
    kept = False
    if not failed:
        features, sizes = line_features(told)
        kept = bool(sizes[field.labels(features) == 1].sum() >= CONTENT_SHARE * sizes.sum())
    return (len(words), len(text) - sum(map(text.count, " \t\n\v\f\r")),
            sum(map(text.count, SYMBOLS)), len(told) - len(set(told)), repeated, failed, kept)


def text_measures(field: LineField) -> Column:
    """A column function from a text to the struct MEASURES."""
    names = [part.split()[0] for part in MEASURES.split(", ")]

    @F.pandas_udf(MEASURES)
    def measures(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure_text(t, field) for t in texts], columns=names)

    return measures


def measure_documents(docs: DataFrame, field: LineField) -> DataFrame:
    """doc_id, the measures of each whole text, and whether the document is kept."""
    bound_batches(docs.sparkSession)
    return docs.select("doc_id", text_measures(field)("text").alias("found")).select(
        "doc_id", "found.*")


def keep_content(docs: DataFrame, field: LineField) -> DataFrame:
    """The rows of ``docs``, with all their columns, that both the rules and the field keep."""
    bound_batches(docs.sparkSession)
    return docs.filter(text_measures(field)("text")["kept"])
