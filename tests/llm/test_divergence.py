"""Source divergence against a plain recount."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from tallyho.llm import divergence

LOWER = {c: c + 32 for c in range(65, 91)}


def brute(rows: list[tuple], least: int = 3, top: int = 200) -> list[tuple]:
    counts, seen = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in ((a or "", b or "", c or "") for a, b, c in rows):
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.translate(LOWER))
        counts[lang, source].update(words)
        seen[lang].update(set(words))
    out = []
    for lang in {k[0] for k in counts}:
        kept = [w for w, n in seen[lang].items() if n >= least]
        groups = {s: c for (at, s), c in counts.items() if at == lang}
        groups[None] = sum(groups.values(), Counter())  # the whole language
        shares = {}
        for s, c in groups.items():
            total = sum(c[w] for w in kept) + len(kept)
            shares[s] = {w: 1 + 10**9 * (c[w] + 1) // total for w in kept}
        for s, p in shares.items():
            if s is not None:
                pairs = [(-sum((p[w] - q[w]) ** 2 // q[w] for w in kept), t) for t, q in shares.items() if t not in (s, None)]
                q = shares[None]
                terms = [(-((p[w] - q[w]) ** 2 // q[w]), w) for w in kept if groups[s][w] and p[w] > q[w]]
                terms.sort(key=lambda x: (x[0], x[1].encode()))
                out += [(lang, s, "pair", t, -v, i + 1) for i, (v, t) in enumerate(sorted(pairs))]
                out += [(lang, s, "term", t, -v, i + 1) for i, (v, t) in enumerate(terms[:top])]
    return sorted(out)


def test_all_documents(spark, data_dir):
    rows = [(r["lang"], r["source"], r["text"]) for r in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()]
    assert sorted(map(tuple, divergence.document_source_divergence(spark, data_dir).collect())) == brute(rows)


def test_small_blocks_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(divergence, "HELD_WORDS", 5)
    draw = random.Random(4)
    words = ["a", "B", "b", "été", "ÉTÉ", "x1y", "#", "語", *(f"w{chr(97 + i)}" for i in range(20))]
    rows = [(draw.choice(["en", None, "fr"]), draw.choice(["s", "t", "", None]), " ".join(draw.choices(words, k=draw.randrange(12))))
            for _ in range(80)]
    rows += [("one", "s", "a a a"), ("none", "s", None), ("none", "t", "!"), *[("en", "s", "a b")] * 5]
    df = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, n int")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")  # so that blocks are small
    try:
        got = sorted(map(tuple, divergence.source_divergence(df, top=6).collect()))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == brute(rows, top=6)
    assert divergence.source_divergence(df.limit(0)).count() == 0
