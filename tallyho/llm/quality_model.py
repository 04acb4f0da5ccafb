"""Quality classifier: a generalised additive model with pairwise interactions.

Each feature of a text has a lookup table from its bins to a share of the log-odds, and so have the
most useful pairs of features. Boosting learns the tables in turns, one shallow tree at a time, which
keeps each feature's part readable. Scoring adds up one table entry per feature and pair.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.llm.batches import compute
from tallyho.llm.samples import labelled_texts, training_fold

FEATURES = ("words", "word_length", "symbols", "bars", "exclamations", "capitals", "digits", "repeats", "distinct",
            "sentence_ends", "lines", "copied_lines")
#: Documents that the model is fitted on at most.
TRAINING_DOCUMENTS = 10_000
BINS = 32
PAIRS = 4
THRESHOLD = 0.3


def text_features(text: str) -> tuple[float, ...]:
    """The values of `FEATURES`; all but the first are rates, so long texts compare with short ones."""
    data = text.encode()
    words = data.split()
    if not words:
        return (0.0,) * len(FEATURES)
    n, size = len(words), len(data)
    count = np.bincount(np.frombuffer(data, np.uint8), minlength=256)

    def of(characters: bytes) -> int:
        return int(count[list(characters)].sum())

    lines = [line for line in data.split(b"\n") if line]
    return (np.log1p(n), size / n, of(b"#*$%&<>=@^~") / n, of(b"|") / n, of(b"!") / n, int(count[65:91].sum()) / size,
            int(count[48:58].sum()) / size, sum(map(bytes.__eq__, words, words[1:])) / n, len(set(words)) / n ** 0.9,
            of(b".?") / n, len(lines) / n, 1 - len(set(lines)) / len(lines))


@dataclass
class AdditiveModel:
    """Bin edges per feature, one table per feature and one per pair, added to a base value."""

    base: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, j], "right") for j, e in enumerate(self.edges)])

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        total = np.full(len(x), self.base)
        if self.edges:
            bins = self.bins(x)
            for table, at in zip(self.tables, bins):
                total += table[at]
            for (i, j), table in self.pairs.items():
                total += table[bins[i], bins[j]]
        return 1 / (1 + np.exp(-total))

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, rounds: int = 80, rate: float = 0.3) -> AdditiveModel:
        """Boost the tables cyclically on the logistic loss, first of single features, then of pairs."""
        if len(set(y.tolist())) < 2:
            return cls(base=0.0 if not len(y) else float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1))))
        edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
        model = cls(float(np.log(y.mean() / (1 - y.mean()))), edges, [np.zeros(len(e) + 1) for e in edges])
        bins, total = model.bins(x), np.full(len(y), model.base)

        def slopes(cells: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
            p = 1 / (1 + np.exp(-total))
            return np.bincount(cells, y - p, size), np.bincount(cells, p * (1 - p), size)

        for _ in range(rounds):
            for j, table in enumerate(model.tables):
                step = rate * _tree(*slopes(bins[j], len(table)), depth=2)
                table += step
                total += step[bins[j]]
        shapes = {(i, j): (len(edges[i]) + 1, len(edges[j]) + 1) for i, j in combinations(range(len(edges)), 2)}
        cells = {(i, j): bins[i] * shapes[i, j][1] + bins[j] for i, j in shapes}

        def quarters(pair: tuple[int, int]) -> tuple[float, np.ndarray]:
            return _quarters(*(s.reshape(shapes[pair]) for s in slopes(cells[pair], np.prod(shapes[pair]))))

        for pair in sorted(shapes, key=lambda pair: -quarters(pair)[0])[:PAIRS]:
            model.pairs[pair] = np.zeros(shapes[pair])
        for _ in range(rounds // 4):
            for pair, table in model.pairs.items():
                step = rate * quarters(pair)[1]
                table += step
                total += step.ravel()[cells[pair]]
        return model


#: Added to every leaf's curvature, so that leaves with few rows stay near zero.
SHRINK = 5.0


def _tree(slope: np.ndarray, curve: np.ndarray, depth: int) -> np.ndarray:
    """Leaf values, by bin, of the tree that splits the ordered bins best at each of `depth` levels."""
    value = slope.sum() / (curve.sum() + SHRINK)
    if depth and len(slope) > 1:
        left, below = np.cumsum(slope)[:-1], np.cumsum(curve)[:-1]
        gain = left ** 2 / (below + SHRINK) + (slope.sum() - left) ** 2 / (curve.sum() - below + SHRINK)
        if gain.max() > slope.sum() ** 2 / (curve.sum() + SHRINK) + 1e-9:
            cut = int(gain.argmax()) + 1
            return np.concatenate([_tree(slope[:cut], curve[:cut], depth - 1), _tree(slope[cut:], curve[cut:], depth - 1)])
    return np.full(len(slope), value)


def _quarters(slope: np.ndarray, curve: np.ndarray) -> tuple[float, np.ndarray]:
    """The best split of a pair's grid into four quarters: its gain and the leaf values by cell."""
    best, out = 0.0, np.zeros_like(slope)
    s, c = (np.pad(a.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for a in (slope, curve))
    rows, columns = slope.shape
    if rows < 2 or columns < 2:
        return best, out
    i, j = np.ix_(range(1, rows), range(1, columns))

    def parts(a):
        return a[i, j], a[i, columns] - a[i, j], a[rows, j] - a[i, j], a[rows, columns] - a[i, columns] - a[rows, j] + a[i, j]

    leaves = [(u, v + SHRINK) for u, v in zip(parts(s), parts(c))]
    gain = sum(u ** 2 / v for u, v in leaves) - s[rows, columns] ** 2 / (c[rows, columns] + SHRINK)
    a, b = np.unravel_index(gain.argmax(), gain.shape)
    low, high = slice(0, a + 1), slice(a + 1, None)
    near, far = slice(0, b + 1), slice(b + 1, None)
    for (u, v), where in zip(leaves, [(low, near), (low, far), (high, near), (high, far)]):
        out[where] = u[a, b] / v[a, b]
    return float(gain[a, b]), out


def fit_quality_model(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_DOCUMENTS) -> AdditiveModel:
    """Fit on at most `rows` documents with a `quality` label (0 or 1); without labels every score is 0.5."""
    def start():
        return lambda texts: ((list(map(float, text_features(t or ""))),) for t in texts)

    sample = compute(labelled_texts(documents, labels, "quality", rows), ["text"], "x array<double>", start).toArrow()
    x = np.array(sample["x"].to_pylist(), float).reshape(-1, len(FEATURES))
    return AdditiveModel.fit(x, np.array(sample["label"].to_pylist(), float))


def score_quality(df: DataFrame, text: str, model: AdditiveModel) -> DataFrame:
    """Replace column `text` by `score`, the probability that its quality label is 1. Null counts as empty."""
    def start():
        return lambda texts: zip(model.score(np.array([text_features(t or "") for t in texts]).reshape(-1, len(FEATURES))).tolist())

    return compute(df, [text], "score double", start)


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model learnt from four fifths of the labelled ones."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(training_fold())
    scored = score_quality(documents, "text", fit_quality_model(documents, labels))
    return scored.select("doc_id", (~training_fold()).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
