"""Language identification in two steps: the language family first, then the language within it.

Both steps use linear support vector machines on the frequencies of hashed byte trigrams of the whole
text. For the families, each machine tells one from the rest. Close relatives are told apart by one
machine per pair of languages, which need not know about any other language; their votes decide.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.llm.batches import compute
from tallyho.llm.samples import labelled_texts, training_fold

#: Closely related languages by ISO 639-1 code; a language that is not listed is its own family.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "lb", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
}
UNDETERMINED = "und"
#: Documents that the machines are fitted on at most, and the number of trigram classes.
TRAINING_DOCUMENTS = 4000
WIDTH = 2048
#: Labelled documents of a text's length or longer that its score is held against, at least; all, if there are fewer.
COMPARED = 100
#: Bytes whose trigrams are counted at once; long texts are counted in overlapping pieces.
PIECE = 1 << 20


def family(language: str) -> str:
    return next((name for name, members in FAMILIES.items() if language in members), language)


def trigrams(text: str) -> np.ndarray:
    """Square roots of the frequencies of hashed byte trigrams, a vector of length 1."""
    data = np.frombuffer(f" {text.lower()} ".encode(), np.uint8)
    counts = np.zeros(WIDTH, np.int64)
    for at in range(0, len(data) - 2, PIECE):
        part = data[at:at + PIECE + 2].astype(np.uint32)
        codes = (part[:-2] << 16 | part[1:-1] << 8 | part[2:]) * np.uint32(2654435761)
        counts += np.bincount(codes >> 21, minlength=WIDTH)
    return np.sqrt(counts / max(1, counts.sum()))


@dataclass
class Machines:
    """One linear machine per class; `pick` gives the class with the largest margin and a score."""

    classes: list[str]
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, names: list[str], steps: int = 120, penalty: float = 1e-4) -> Machines:
        """Minimise the squared hinge loss of every class against the rest by accelerated descent."""
        classes = sorted(set(names))
        signs = np.where(np.array(names)[:, None] == np.array(classes), 1.0, -1.0)
        share = np.where(signs > 0, 0.5 / (signs > 0).sum(0), 0.5 / np.maximum(1, (signs < 0).sum(0)))
        x = np.hstack([x, np.ones((len(x), 1))])  # the last weight is the offset
        weights = ahead = np.zeros((x.shape[1], len(classes)))
        for step in range(steps):
            short = np.maximum(0, 1 - signs * (x @ ahead))
            moved = ahead + 0.25 * (x.T @ (2 * share * signs * short) - penalty * ahead)
            ahead = moved + step / (step + 3) * (moved - weights)
            weights = moved
        return cls(classes, weights[:-1].T, weights[-1])

    def pick(self, x: np.ndarray) -> tuple[str, float]:
        """The best class, ties to the first by name, and its logistic score against the second best."""
        if len(self.classes) == 1:
            return self.classes[0], 1.0
        margins = self.weights @ x + self.offsets
        first = int(margins.argmax())
        lead = margins[first] - np.delete(margins, first).max()
        return self.classes[first], float(1 / (1 + np.exp(-4 * lead)))


@dataclass
class Duels:
    """One linear machine per pair of classes; `pick` gives the class with the most votes and a score."""

    classes: list[str]
    machines: list[Machines]

    @classmethod
    def fit(cls, x: np.ndarray, names: list[str]) -> Duels:
        classes = sorted(set(names))
        pairs = [[i for i, name in enumerate(names) if name in pair] for pair in combinations(classes, 2)]
        return cls(classes, [Machines.fit(x[at], [names[i] for i in at]) for at in pairs])

    def pick(self, x: np.ndarray) -> tuple[str, float]:
        """The class that wins most duels, ties by the scores won, and its least certain duel's score for it."""
        votes = {name: (0, 0.0) for name in self.classes}
        least = dict.fromkeys(self.classes, 1.0)
        for machine in self.machines:
            won, score = machine.pick(x)
            votes[won] = (votes[won][0] + 1, votes[won][1] + score)
            for name in machine.classes:
                least[name] = min(least[name], score if name == won else 1 - score)
        best = max(self.classes, key=votes.__getitem__)
        return best, least[best]


@dataclass
class LanguageModel:
    """Machines for the families and for the languages of each, and the scores that known languages reach.

    `lowest[i]` is the lowest score of labelled documents with `lengths[i]` characters or more, given
    by machines that had not learnt from them. Short texts are less certain, so they may score less.
    """

    families: Machines | None = None
    members: dict[str, Duels] = field(default_factory=dict)
    lengths: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    lowest: np.ndarray = field(default_factory=lambda: np.zeros(0))

    @classmethod
    def fit(cls, x: np.ndarray, languages: list[str]) -> LanguageModel:
        if not languages:
            return cls()
        groups = [family(name) for name in languages]
        rows = {g: [i for i, other in enumerate(groups) if other == g] for g in set(groups)}
        return cls(Machines.fit(x, groups), {g: Duels.fit(x[at], [languages[i] for i in at]) for g, at in rows.items()})

    def calibrate(self, x: np.ndarray, languages: list[str], lengths: list[int]) -> None:
        """Learn which scores are too low for a known language; each half is scored by the other's machines."""
        held = []
        for half in (0, 1) if len(languages) > 1 else ():
            other = LanguageModel.fit(x[half::2], languages[half::2])
            for row, language, length in zip(x[1 - half::2], languages[1 - half::2], lengths[1 - half::2]):
                found, score = other.nearest(row)
                if found == language:
                    held.append((length, score))
        held.sort()
        self.lengths = np.array([length for length, _ in held], np.int64)
        self.lowest = np.minimum.accumulate(np.array([score for _, score in held])[::-1])[::-1]

    def least(self, length: int) -> float:
        """The score that a text of this length needs: twice the doubt of the least certain labelled one."""
        if not len(self.lengths):
            return 0.0
        at = min(int(np.searchsorted(self.lengths, length)), max(0, len(self.lengths) - COMPARED))
        return 1 - 2 * (1 - float(self.lowest[at]))

    def predict(self, text: str) -> tuple[str, float]:
        """Language and score from 0 to 1; `und` with score 0 for a text without letters.

        Once calibrated, also `und` for a text that scores less than known languages do.
        """
        if self.families is None or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        language, score = self.nearest(trigrams(text))
        return language if score >= self.least(len(text)) else UNDETERMINED, score

    def nearest(self, x: np.ndarray) -> tuple[str, float]:
        """The learnt language that is most like the trigrams `x`, however little, and its score."""
        group, sure = self.families.pick(x)
        language, within = self.members[group].pick(x)
        return language, sure * within


def fit_language_model(documents: DataFrame, rows: int = TRAINING_DOCUMENTS, calibrated: bool = False) -> LanguageModel:
    """Fit on at most `rows` documents whose `lang` is not null; with none, every text is undetermined.

    A `calibrated` model finds texts in other languages undetermined, too. That takes two languages or
    more to learn from, as one alone has nothing that it could be told from.
    """
    def start():
        return lambda texts: ((trigrams(t or "").astype(np.float32).tobytes(), len(t or "")) for t in texts)

    sample = compute(labelled_texts(documents, documents, "lang", rows), ["text"], "x binary, length long", start).toArrow()
    x = np.frombuffer(b"".join(sample["x"].to_pylist()), np.float32).reshape(-1, WIDTH)
    languages = sample["label"].to_pylist()
    model = LanguageModel.fit(x, languages)
    if calibrated:
        model.calibrate(x, languages, sample["length"].to_pylist())
    return model


def identify(df: DataFrame, text: str, model: LanguageModel, keep: list[str] | None = None) -> DataFrame:
    """The columns `keep` (default: all but `text`), `lang_pred` and `score`. A null text is undetermined."""
    return compute(df, [text], "lang_pred string, score double",
                   lambda: lambda texts: (model.predict(t or "") for t in texts), keep)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model learnt from four fifths of them."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    model = fit_language_model(documents.where(training_fold()))
    return identify(documents.drop("lang"), "text", model).select(
        "doc_id", (~training_fold()).alias("held_out"), F.col("lang_pred"), "score")
