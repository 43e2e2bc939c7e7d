"""Personal data spans against plain regular expressions. All data of persons here is made up for the test."""

from __future__ import annotations

import hashlib
import re
import time

from hypothesis import given, settings
from hypothesis import strategies as st

from quarry.llm import personal_data as pd

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def expected(text):
    text, found = text or "", []
    found += [("email", *m.span()) for m in EMAIL.finditer(text)]
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m[0])
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return [f"{kind}:{start}:{end}" for kind, start, end in found]


def check(rows, texts):
    for row in rows:
        want = expected(texts[row.doc_id])
        assert row.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
        counts = [sum(w.startswith(f"{k}:") for w in want) for k in ("email", "ip", "card", "phone")]
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == counts
        assert row.spans.split(",")[: len(want)] == want
        assert len(row.scores) == len([s for s in row.spans.split(",") if s])


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet="a9.@-+ (0é1", max_size=60))
def test_any_text_matches_the_plain_patterns(text):
    got = [f"{kind}:{start}:{end}" for kind, start, end, _ in pd.find_personal_data(text) if kind in pd.PATTERN_KINDS]
    assert got == expected(text)


def test_documents(spark, sf_medium):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_medium}/documents.parquet").collect()}
    rows = pd.document_personal_data(spark, sf_medium).collect()
    assert len(rows) == len(texts) and sum(r.n_email for r in rows) > 0 and sum(r.n_phone for r in rows) > 0
    check(rows, texts)


def test_odd_rows(spark, scratch):
    texts = [
        None, "", "é🙂 a@b.c@d.e x@y.zz.", "4111 1111-1111 1111 and 4111111111111112", "256.1.1.1 001.02.3.4.5.6.7.8",
        "+1 (499) 555-6503%% +1 2", "plain words " * 50_000, "1" * 200_000, "a" * 10_000 + "@", "mail me: q.r+s@t-u.org " * 300,
    ]
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)] + [(5, texts[5], 1, "x")]
    spark.createDataFrame(rows, "doc_id long, text string, spans int, n_ip string").write.parquet(f"{scratch}/pii/documents.parquet")
    out = pd.document_personal_data(spark, f"{scratch}/pii").collect()
    assert len(out) == len(rows)
    check(out, {**dict(enumerate(texts)), 7: "1" * 4000})
    assert pd.scan_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def kinds(text):
    return {kind: score for kind, _, _, score in pd.find_personal_data(text)}


def test_checksums_confirm_account_numbers():
    assert kinds("pay to GB82 WEST 1234 5698 7654 32 TODAY")["iban"] == 0.9
    assert [text[s:e] for text in ["DE89370400440532013000 IS"] for _, s, e, _ in pd.find_personal_data(text)] == ["DE89370400440532013000"]
    assert "iban" not in kinds("GB83 WEST 1234 5698 7654 32") and "iban" not in kinds("AB12CDEFGHIJKLMNOPQ")


def test_nearby_words_decide_on_weak_patterns():
    assert "local_phone" not in kinds("see 030 555 1234 there")
    assert kinds("Phone: 030 555 1234")["local_phone"] == 0.7
    assert "local_phone" not in kinds("phone order 030 555 1234")
    assert kinds("her SSN is 123-45-6789")["social"] == 0.8 and "social" not in kinds("part 123-45-6789")
    assert kinds("server 10.0.0.1")["ip"] > kinds("version 10.0.0.1")["ip"]


def test_time_grows_with_the_length_of_a_text():
    def seconds(n):
        text = "a1.b2-" * n + " " + "+1-" * n + "x@y " * n + "1.2.3 " * n
        start = time.perf_counter()
        pd.find_personal_data(text)
        return time.perf_counter() - start

    seconds(1000)
    assert seconds(40_000) < 40 * max(seconds(4_000), 0.01)
