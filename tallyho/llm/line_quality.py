"""Quality rules: label every line as content or boilerplate, keep documents that are mostly content.

A linear-chain conditional random field scores lines by simple features and by the label of the line
before; Viterbi decoding finds the best labelling. Documents with too few words or with much repeated
text fail beforehand.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tallyho.llm.batches import compute
from tallyho.llm.samples import labelled_texts

SPACES = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MIN_CONTENT_SHARE = 0.5
#: Documents that the line model is fitted on at most.
TRAINING_DOCUMENTS = 2000
#: Long documents are learnt in segments of so many lines.
SEGMENT = 16
RESULT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, kept boolean, content_share double")


def repeated_words(words: list[bytes], size: int = WINDOW) -> int:
    """Words that lie in a window of `size` words found twice or more in `words`."""
    n = len(words) - size + 1
    if n < 2:
        return 0
    last = dict(zip(words, range(len(words))))
    codes = np.fromiter(map(last.__getitem__, words), np.int64, len(words))
    windows = codes
    for k in range(1, size):  # ranks stay below len(words), so products fit 64 bits
        _, windows, times = np.unique(windows[:-1] * len(words) + codes[k:], return_inverse=True, return_counts=True)
    twice = times[windows] > 1
    covered = np.zeros(len(words), bool)
    for k in range(size):
        covered[k:k + n] |= twice
    return int(covered.sum())


def line_features(lines: list[bytes]) -> np.ndarray:
    """One row per line: constant, symbols, shouting, exclamation, repetition, copy, short, sentence end."""
    seen: set[bytes] = set()
    rows = []
    for line in lines:
        words = line.split()
        n = len(words) or 1
        rows.append((1.0, min(1.0, (len(line) - len(line.translate(None, SYMBOLS))) / n), line.isupper(),
                     min(1.0, line.count(b"!") / n), 1 - len(set(words)) / n if words else 0.0, line in seen, n < 3,
                     line.rstrip()[-1:] in b".!?:"))
        seen.add(line)
    return np.array(rows, np.float32).reshape(-1, 8)


@dataclass
class LineModel:
    """Weights of the field: `emit` (features x 2 labels) and `follow` (label before x label); 1 is content."""

    emit: np.ndarray
    follow: np.ndarray

    def decode(self, features: np.ndarray) -> np.ndarray:
        """The best labels by Viterbi decoding; ties go to content."""
        gains = features @ self.emit
        (aa, ab), (ba, bb) = self.follow.tolist()
        best_a, best_b = gains[0].tolist()
        back = []
        for gain_a, gain_b in gains[1:].tolist():
            from_a, from_b = best_b + ba < best_a + aa, best_b + bb < best_a + ab
            back.append((0 if from_a else 1, 0 if from_b else 1))
            best_a, best_b = (gain_a + (best_a + aa if from_a else best_b + ba),
                              gain_b + (best_a + ab if from_b else best_b + bb))
        labels = [int(best_b >= best_a)]
        for step in reversed(back):
            labels.append(step[labels[-1]])
        return np.array(labels[::-1], bool)

    @classmethod
    def fit(cls, documents: list[tuple[np.ndarray, int]], steps: int = 100) -> LineModel:
        """Maximise the likelihood of line labels, each line taking its document's label."""
        model = cls(np.zeros((8, 2)), np.zeros((2, 2)))
        parts = [(rows[i:i + SEGMENT], label) for rows, label in documents for i in range(0, len(rows), SEGMENT)]
        if len({label for _, label in parts}) < 2:
            return model
        x = np.zeros((len(parts), SEGMENT, 8))
        real = np.zeros((len(parts), SEGMENT))
        for i, (rows, _) in enumerate(parts):
            x[i, :len(rows)], real[i, :len(rows)] = rows, 1
        gold = np.zeros((len(parts), 2))
        gold[np.arange(len(parts)), [label for _, label in parts]] = 1
        both = real[:, 1:, None, None] * gold[:, None, :, None] * gold[:, None, None, :]
        lines, flat = real.sum(), x.reshape(-1, 8)
        speed = [np.zeros((8, 2)), np.zeros((2, 2))]
        for _ in range(steps):
            single, pair = model._expected(x, real)
            slopes = (flat.T @ (real[..., None] * gold[:, None] - single).reshape(-1, 2) / lines - 1e-4 * model.emit,
                      (both.sum((0, 1)) - pair) / lines - 1e-4 * model.follow)
            speed = [0.9 * v + g for v, g in zip(speed, slopes)]
            model = cls(model.emit + speed[0], model.follow + 0.2 * speed[1])
        return model

    def _expected(self, x: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward-backward: each line's label probabilities, and the summed ones of neighbouring pairs."""
        gains = x @ self.emit
        gains = np.exp(gains - gains.max(2, keepdims=True))
        follow = np.exp(self.follow - self.follow.max())
        n, length, _ = x.shape
        ahead, behind = np.empty((n, length, 2)), np.ones((n, length, 2))
        ahead[:, 0] = gains[:, 0] / gains[:, 0].sum(1, keepdims=True)
        for t in range(1, length):
            step = (ahead[:, t - 1] @ follow) * gains[:, t]
            ahead[:, t] = np.where(real[:, t, None] > 0, step / step.sum(1, keepdims=True), ahead[:, t - 1])
        pair = np.zeros((2, 2))
        for t in range(length - 1, 0, -1):
            later = gains[:, t] * behind[:, t]
            joint = ahead[:, t - 1, :, None] * follow * later[:, None]
            pair += (real[:, t, None, None] * joint / joint.sum((1, 2), keepdims=True)).sum(0)
            step = later @ follow.T
            behind[:, t - 1] = np.where(real[:, t, None] > 0, step / step.sum(1, keepdims=True), 1)
        single = ahead * behind
        return real[..., None] * single / single.sum(2, keepdims=True), pair


def fit_line_model(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_DOCUMENTS) -> LineModel:
    """Fit on at most `rows` documents with a `quality` label (0 or 1); without both labels all lines are content."""
    def start():
        return lambda texts: ((line_features(_lines((t or "").encode())).tobytes(),) for t in texts)

    sample = compute(labelled_texts(documents, labels, "quality", rows), ["text"], "features binary", start)
    return LineModel.fit([(np.frombuffer(r.features, np.float32).reshape(-1, 8), int(r.label)) for r in sample.collect()])


def _lines(data: bytes) -> list[bytes]:
    return [line for line in data.split(b"\n") if line.strip()]


def judge(text: str, model: LineModel) -> tuple[int, int, int, int, int, bool, bool, float]:
    """The values of `RESULT` for one text."""
    data = text.encode()
    words, lines = data.split(), _lines(data)
    repeated = repeated_words(words)
    failed = len(words) < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * len(words)
    share = 0.0
    if lines:
        sizes = np.fromiter(map(len, lines), np.int64, len(lines))
        share = float(sizes[model.decode(line_features(lines))].sum() / sizes.sum())
    return (len(words), len(text) - len(data) + len(data.translate(None, SPACES)),
            len(data) - len(data.translate(None, SYMBOLS)), len(lines) - len(set(lines)), repeated,
            failed, not failed and share >= MIN_CONTENT_SHARE, share)


def apply_rules(df: DataFrame, text: str, model: LineModel, keep: list[str] | None = None) -> DataFrame:
    """The columns `keep` (default: all but `text`) and those of `RESULT` for every whole text.

    Words are separated by ASCII white space, lines by line feeds. A null text has no words, so it
    fails. Repeated rows are judged alike.
    """
    return compute(df, [text], RESULT, lambda: lambda texts: (judge(t or "", model) for t in texts), keep)


def document_line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by the base rules and by its share of content lines."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = fit_line_model(documents, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return apply_rules(documents, "text", model)
