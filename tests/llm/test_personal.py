"""All addresses and numbers in these texts are made up for the tests."""

import random
import re

import pytest
from corpus_rows import by_text, documents, odd_texts

from marketlens.llm import personal

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def checked(kind, value):
    digits = [int(c) for c in value if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        return 12 <= len(digits) <= 19 and sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits[::-1])) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def spans_directly(text):
    found = [(m.start(), n, m.end()) for n, (kind, p) in enumerate(PATTERNS.items()) for m in re.finditer(p, text or "") if checked(kind, m[0])]
    return sorted(found)


def random_texts():
    rng = random.Random(8)
    parts = ["a", "b.c", "@", "@x.y", ".", "1", "22", "255", "256", "007", " ", " ", "-", "(", ")", "+", "+4", "é", "\n", "_", "%", "\x01", "\x02", "😀",
             "4111111111111111", "5500 0000 0000 0004", "1.2.3.4", "+49 (30) 555-0199", "a@b.cc", "$0", "\\"]
    return ["".join(rng.choice(parts) for _ in range(rng.randint(0, 40))) for _ in range(1500)] + [" ".join(["1.2.3.4 a@b.c"] * 700)]


@pytest.mark.parametrize("chunk", [512, 3])
def test_well_formed_spans_match_the_plain_patterns(spark, monkeypatch, chunk):
    monkeypatch.setattr(personal, "CHUNK", chunk)
    rows = list(enumerate(random_texts())) + odd_texts()
    docs = documents(spark, rows).withColumnRenamed("rest", "base")
    got = personal.personal_data(docs).collect()
    assert by_text((r["doc_id"], [tuple(s) for s in r["base"]]) for r in got) == by_text((i, spans_directly(t)) for i, t in rows)
    for r in got:
        assert {tuple(s) for s in r["base"]} <= {tuple(s) for s in r["spans"]}
        more = [s for s in r["spans"] if s not in r["base"]]
        assert all(s["end"] <= b["start"] or b["end"] <= s["start"] for s in more for b in r["base"])


def test_long_runs_take_linear_time(spark):
    runs = ["a" * 300_000, "1" * 300_000, "1." * 150_000, "+1" + " " * 300_000, "a@" * 150_000, "1 " * 150_000]
    got = personal.personal_data(documents(spark, list(enumerate(runs)))).collect()
    assert sorted((r["doc_id"], len(r["base"])) for r in got) == [(0, 0), (1, 0), (2, 37_500), (3, 0), (4, 0), (5, 0)]


def test_votes_add_disguised_spans_and_leave_other_numbers(spark):
    rng = random.Random(1)

    def number(ok):
        while True:
            value = "4" + "".join(rng.choice("0123456789") for _ in range(15))
            if checked("card", value) == ok:
                return value

    plain = ["write to {a}.{b}@example.com soon", "call +49 (30) 555-01{b} now", "card {good} is mine", "serial {bad} of the part", "host 10.1.{b}.{b} is up"]
    texts = [rng.choice(plain).format(a=rng.choice("xyz"), b=rng.randint(10, 99), good=number(True), bad=number(False)) for _ in range(600)]
    hidden = ["mail x.y (at) example (dot) com today", f"card {number(False)} {number(True)} is mine", "host 10[.]1[.]2[.]33 is up"]
    rows = list(enumerate(texts)) + [(1000 + i, t) for i, t in enumerate(hidden)]
    got = {r["doc_id"]: r for r in personal.personal_data(documents(spark, rows)).select("doc_id", "base", "spans", personal.written("spans").alias("w")).collect()}
    assert got[1000]["w"] == "email:5:31" and got[1001]["w"] == "card:22:38" and got[1002]["w"] == "ip:5:20"
    assert all(got[i]["spans"] == got[i]["base"] for i in range(600))


def test_no_texts_no_spans(spark):
    assert personal.personal_data(documents(spark, [])).count() == 0
