"""Personal data against the plain patterns. All addresses and numbers here are made up for the tests."""

from __future__ import annotations

import re
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from tallyho.llm import personal_data


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def brute(text: str) -> list[tuple[str, int, int]]:
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
    }
    return [(kind, m.start(), m.end()) for kind, (pattern, valid) in rules.items()
            for m in re.finditer(pattern, text or "") if valid(m[0])]


TEXTS = [None, "", "x", "😀 a@b.co_x@d.e.f, 1.2.3.4 1.2.3.4.5.6.7.8 999.1.1.1 007.1.1.1",
         "4111 1111-1111 1111 4111111111111112 +1 (555) 010-9999 +1(2", "@ a@ @b.c ..@-.- a@b..c",
         "1" * 20_000 + " " + "a" * 20_000 + "@", "a@b.c" * 300, "+" + "1 " * 5000 + "1", "1.1.1.1 " * 300]


@pytest.fixture(scope="module")
def trees(spark, data_root):
    return personal_data.fit_trees(spark.read.parquet(f"{data_root}/sf0.01/documents.parquet"))


def check(rows, texts):
    for r in rows:
        spans = brute(texts[r.doc_id])
        joined = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        assert r.base_sha256 == sha256(joined.encode()).hexdigest()
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(
            sum(k == kind for k, _, _ in spans) for kind in ("email", "ip", "card", "phone"))
        assert r.spans.startswith(joined)


def test_odd_texts(spark, trees):
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, spans string")
    rows = personal_data.report(df, "text", trees).collect()
    assert len(rows) == len(TEXTS)
    check(rows, TEXTS)
    assert personal_data.report(df.limit(0), "text", trees).count() == 0
    assert personal_data.fit_trees(df.limit(0)).trees == []


def test_given_documents(spark, data_dir):
    texts = {r["doc_id"]: r["text"] for r in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()}
    rows = personal_data.document_personal_data(spark, data_dir).collect()
    assert len(rows) == len(texts)
    check(rows, texts)
    assert sum("likely" in r.spans for r in rows) <= 0.01 * len(rows)


def test_trees_find_what_the_rules_miss(spark, trees):
    """Hidden forms of addresses and numbers that the trees have not seen, and harmless texts beside them."""
    hidden = [form for i in range(10) for form in (
        f"anna.k{i} (at) mail{i} (dot) example (dot) org", f"bo{i}[at]example.net", f"cy.{i} at example dot com",
        f"0049 (30) 555-01{i}7", f"1 (212) 555-01{i}4", f"44/20/555/01{i}9", f"4111.1111.1111.11{i}1", f"10[.]1{i}[.]7[.]2{i}")]
    harmless = [form for i in range(10) for form in (
        f"201{i}-03-25 10:15", f"1{i}.12.2021", f"3 1{i}5 926 535", f"0.12345678{i}", f"191{i}-1945", f"look at the dot {i}",
        f"rows_of_the_large_table_{i}", sha256(bytes([i])).hexdigest()[:40])]
    df = spark.createDataFrame([(i, f"and {t} then") for i, t in enumerate(hidden + harmless)], "doc_id long, text string")
    found = {r.doc_id for r in personal_data.report(df, "text", trees).where("spans like '%likely%'").collect()}
    missed = [t for i, t in enumerate(hidden) if i not in found]
    assert len(missed) <= 0.2 * len(hidden), missed
    wrong = [t for i, t in enumerate(harmless, len(hidden)) if i in found]
    assert len(wrong) <= 0.05 * len(harmless), wrong


def test_redaction_keeps_the_rest(spark, trees):
    texts = ["😀 mail me@example.org or +1 (555) 010-9999!", None, "nothing here", ""]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, _text string")
    out = personal_data.redact(df, "text", trees)
    assert out.columns == df.columns
    assert [r.text for r in out.orderBy("doc_id").collect()] == ["😀 mail [PRIVATE] or [PRIVATE]!", None, "nothing here", ""]
