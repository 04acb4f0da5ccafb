"""Language identification: held-out accuracy and odd inputs."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq

from tallyho.llm import language


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    truth = {r["doc_id"]: r["lang"] for r in pq.read_table(f"{folder}/documents.parquet", columns=["doc_id", "lang"]).to_pylist()}
    rows = language.document_languages(spark, folder).collect()
    assert len(rows) == len(truth)
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in rows if r.held_out]) > 0.99
    assert all(0 <= r.score <= 1 for r in rows)


def test_trigrams_of_long_texts_are_counted_in_pieces(monkeypatch):
    text = "abcdé" * 500
    whole = language.trigrams(text)
    monkeypatch.setattr(language, "PIECE", 7)
    assert np.allclose(language.trigrams(text), whole)


def test_odd_rows(spark):
    rows = [(1, None, "en", "x"), (2, "12 ###", None, "x"), (6, "²³ ½", None, "x"), (3, "the end", "en", "x"), (5, "la fin", "fr", "x"), (4, "ab", "tlh", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    model = language.fit_language_model(df)
    found = {(r.doc_id, r.lang_pred) for r in language.identify(df, "text", model, keep=["doc_id"]).collect()}
    assert found == {(1, "und"), (2, "und"), (6, "und"), (3, "en"), (5, "fr"), (4, "tlh")}
    untaught = language.fit_language_model(df.limit(0))
    assert untaught.predict("the end") == ("und", 0.0)


def test_close_languages_are_chosen_by_votes():
    draw = np.random.default_rng(5)
    centres = {name: draw.random(30) for name in ("da", "no", "sv")}  # one family
    names = [name for name in centres for _ in range(40)]
    x = np.array([centres[name] + draw.normal(0, 0.4, 30) for name in names])
    duels = language.LanguageModel.fit(x, names).members["germanic"]
    assert [m.classes for m in duels.machines] == [["da", "no"], ["da", "sv"], ["no", "sv"]]
    right = 0
    for row, name in zip(x, names):
        wins = [m.classes[int(np.argmax(m.weights @ row + m.offsets))] for m in duels.machines]
        found, score = duels.pick(row)
        assert wins.count(found) == max(map(wins.count, wins)) and 0 <= score <= 1
        right += found == name
    assert right > 0.9 * len(names)


def test_few_labelled_documents_still_set_a_least_score():
    x = np.array([[1.0, 0, 0], [0, 1, 0]] * 10)
    model = language.LanguageModel.fit(x, ["en", "fr"] * 10)
    model.calibrate(np.repeat(x[:2], 10, axis=0), ["en"] * 10 + ["fr"] * 10, [5] * 20)
    assert model.least(5) > 0.5
