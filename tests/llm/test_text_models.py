import math
import random

import numpy as np
import pytest
from corpus_rows import documents, odd_texts, words
from pyspark.sql import functions as F

from marketlens.llm import mixing, neighbours, toxicity


def vectors(spark, x, extra=()):
    rows = [(i, [float(c) for c in v], "s") for i, v in enumerate(x)] + list(extra)
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")


def exact(x, q, k):
    d = np.sqrt(((x - x[q]) ** 2).sum(1))
    d[q] = np.inf
    order = np.lexsort((np.arange(len(x)), d))[:k]
    return [(int(i), d[i]) for i in order if np.isfinite(d[i])]


def found(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    return out


def test_neighbour_recall_on_weakly_clustered_vectors(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(10, 64))
    x = centres[rng.integers(0, 10, 4000)] * 0.6 + rng.normal(size=(4000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    got = found(neighbours.nearest_neighbours(vectors(spark, x), F.col("vec_id") % 100 == 0))
    want = {q: exact(x, q, 10) for q in range(0, 4000, 100)}
    assert set(got) == set(want) and all(len(v) == 10 for v in got.values())
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits / (10 * len(want)) >= 0.9


def test_few_vectors_are_compared():
    """A query's buckets hold about a tenth of 100,000 weakly clustered vectors, and nine in ten of its neighbours."""
    rng = np.random.default_rng(0)
    x = rng.normal(size=(10, 64))[rng.integers(0, 10, 100_000)] * 0.3 + rng.normal(size=(100_000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    homes = [part[:, :, 0] for part in neighbours.buckets(x, neighbours.TABLES)]
    shares, hits = [], []
    for q in range(0, 100_000, 2500):
        coarse, fine = (part[0] for part in neighbours.buckets(x[q:q + 1], neighbours.TABLES, neighbours.PROBES))
        met = np.zeros(len(x), bool)
        for t in range(neighbours.TABLES):
            met |= np.isin(homes[0][:, t] * 128 + homes[1][:, t], coarse[t] * 128 + fine[t])
        shares.append(met.mean())
        hits.append(met[[i for i, _ in exact(x, q, 10)]].mean())
    assert np.mean(shares) < 0.12 and np.mean(hits) >= 0.9, (np.mean(shares), np.mean(hits))


def test_neighbours_of_odd_vectors(spark, monkeypatch):
    """Copies tie by id, unusable vectors take no part, few vectors are all returned; chunks of three change nothing."""
    monkeypatch.setattr(neighbours, "CHUNK", 3)
    x = np.array([[1.0, 0, 0], [1, 0, 0], [1, 0, 0], [0, 3, 0], [0, 3, 1e-3], [-1, 0, 0], [1, 0, 0]])
    odd = [(20, None, None), (21, [0.0, 0.0, 0.0], None), (22, [1.0, None, 0.0], None), (23, [math.nan, 1.0, 0.0], None),
           (24, [], None), (25, [1.0, 2.0], None), (None, [1.0, 0.0, 0.0], None)]
    df = vectors(spark, x, odd)
    got = found(neighbours.nearest_neighbours(df, F.lit(True), k=4))
    assert got == {q: [(i, pytest.approx(s, abs=1e-15)) for i, s in exact(x, q, 4)] for q in range(len(x))}
    assert neighbours.nearest_neighbours(df.limit(0), F.lit(True)).count() == 0


def test_repeated_rows_take_no_places_of_other_neighbours(spark):
    """Every row comes three times, and one id has a farther vector too."""
    rng = np.random.default_rng(3)
    x = rng.normal(size=8) + rng.normal(size=(40, 8)) / 1000
    rows = vectors(spark, x)
    far = vectors(spark, x[:0], [(7, [50.0] * 8, None)])
    got = found(neighbours.nearest_neighbours(rows.union(rows).union(rows).union(far), F.col("vec_id") % 10 == 0))
    assert got == {q: [(i, pytest.approx(s)) for i, s in exact(x, q, 10)] for q in range(0, 40, 10)}


def toxic_rows(seed, n):
    """Made-up documents; the insults among them are invented words."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        text, bad = words(rng, rng.randint(5, 60)).split(), rng.random() < 0.2
        for _ in range(2 * bad):
            text.insert(rng.randint(0, len(text)), rng.choice(["zorgfip", "quablat", "vexomire"]))
        rows.append((i, " ".join(text), int(bad)))
    return rows


def test_toxicity_on_held_out_documents(spark):
    rows = toxic_rows(1, 1500)
    docs = documents(spark, [(i, t) for i, t, _ in rows] + [(i, None) for i in (9001, 9002)])
    labels = spark.createDataFrame([(i, bad) for i, _, bad in rows if i % 2] + [(9001, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    got = {r["doc_id"]: r for r in toxicity.score_toxicity(docs, model).collect()}
    assert len(got) == len(rows) + 2 and all(0 <= r["score"] <= 1 for r in got.values())
    assert np.mean([got[i]["predicted"] == bad for i, _, bad in rows if i % 2 == 0]) > 0.97
    # The same insults in disguise, which no labelled document has.
    hidden = ["z0rgfip", "q u a b l a t", "vexxxomiiire", "z.o.r.g.f.i.p", "qu@bl4t", "quabla+", "quuablat", "zorgfip$$$"]
    clean = words(random.Random(5), 20)
    disguised = documents(spark, [(k, f"{clean} {w} {clean} {w}") for k, w in enumerate(hidden)] + [(99, clean), (100, "")])
    scores = {r["doc_id"]: r["predicted"] for r in toxicity.score_toxicity(disguised, model).collect()}
    assert scores == {**dict.fromkeys(range(len(hidden)), 1), 99: 0, 100: 0}


def test_short_and_slight_disguises_and_their_look_alikes(spark):
    """Signs at the end, three spelt out letters and one doubled letter; the prose is made up for the test."""
    text = " ".join(["the stupid ass sat in the shit as the class will pass less stuff to a book that it has"] * 60)
    restorer = toxicity.Restorer(toxicity.trigram_counts(documents(spark, [(1, text)])))

    def read(text):
        return [restorer.readings(token) for token in restorer.tokens(text)]

    assert [read(w)[0][0] for w in ("a$$", "sh!+", "a s s", "a.s.s", "stuupid")] == [["ass"], ["shit"], ["ass"], ["ass"], ["stupid"]]
    # The usual reading stays for words that only look disguised, and numbers are not spelt out words.
    assert all([w.rstrip("!$+")] in read(w)[0] for w in ("class", "pass!", "book", "stuff!!", "will$$$", "that+"))
    assert restorer.tokens("4.5.5 and 4-5-5") == ["4.5.5", "and", "4-5-5"]


def test_runs_of_separators_masked_letters_and_accents(spark):
    """The prose is made up for the test, and so are the disguised words."""
    text = " ".join(["the stupid ass sat in the shit and said that his idea is a good one - or so - but der blöde Möwe hört schöne Töne"] * 60)
    restorer = toxicity.Restorer(toxicity.trigram_counts(documents(spark, [(1, text)])))

    def first(text):
        return [restorer.readings(token)[0] for token in restorer.tokens(text)]

    for spelt in ("s  t  u  p  i  d", "s - t - u - p - i - d", "s--t--u--p--i--d", "s*t*u*p*i*d", "st*pid", "st**id"):
        assert first(spelt) == [["stupid"]], spelt
    assert first("sh*t blöööde mööwe") == [["shit"], ["blöde"], ["möwe"]]
    # Emphasis, dashes between words and numbers in a row are no disguise.
    assert first("**stupid** idea - or so") == [["stupid"], ["idea"], [], ["or"], ["so"]]
    assert restorer.tokens("4 - 5 - 5") == ["4", "-", "5", "-", "5"]
    assert restorer.readings("4*5") == [[]]


@pytest.mark.parametrize("settle", [3, toxicity.SETTLE])
def test_long_texts_spelt_out_are_restored(spark, monkeypatch, settle):
    """Made-up prose, letter by letter, reads the same in one long span as in short ones."""
    monkeypatch.setattr(toxicity, "SETTLE", settle)
    text = " ".join(["the garden was quiet and the river ran slowly past the old stone bridge"] * 60)
    restorer = toxicity.Restorer(toxicity.trigram_counts(documents(spark, [(1, text)])))
    spelt = ".".join(text.replace(" ", ""))
    assert len(spelt) > 5 * toxicity.SETTLE or settle == 3
    got = restorer.tokens(spelt)
    assert "".join(got) == text.replace(" ", "")
    assert np.mean([w in text.split() for w in got]) > 0.9


def test_toxicity_without_labels_or_texts(spark):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.train(documents(spark), none)
    assert {r["score"] for r in toxicity.score_toxicity(documents(spark), model).collect()} == {0.5}
    assert toxicity.score_toxicity(documents(spark, []), toxicity.train(documents(spark, []), none)).count() == 0


def test_mix_meets_the_wanted_weights(spark):
    rng = random.Random(8)
    letters = {"a": "abcdefgh", "b": "mnopqrst"}
    rows = [(i, words(rng, rng.randint(20, 80), letters["a" if i % 4 else "b"])) for i in range(600)]
    docs = documents(spark, rows)
    labelled = spark.createDataFrame([(i, "a" if i % 4 else "b") for i in range(0, 600, 3)], "doc_id long, domain string")
    got = mixing.mix(docs, labelled, {"a": 0.5, "b": 0.5}).collect()
    total, drawn = np.zeros(2), np.zeros(2)
    for r in got:
        assert r["rate"] >= 0 and r["copies"] >= 1 and abs(sum(r["domains"].values()) - 1) < 1e-9
        assert max(r["domains"], key=r["domains"].get) == ("a" if r["doc_id"] % 4 else "b")
        shares = np.array([r["domains"]["a"], r["domains"]["b"]]) * r["tokens"]
        total, drawn = total + shares * r["rate"], drawn + shares * r["copies"]
    assert total[0] / total.sum() == pytest.approx(0.5, abs=1e-3)
    assert drawn[0] / drawn.sum() == pytest.approx(0.5, abs=0.05)


def test_mix_of_odd_rows_and_without_labels(spark):
    none = spark.createDataFrame([], "doc_id long, domain string")
    plain = mixing.mix(documents(spark), none, {"a": 1.0}).collect()
    assert len(plain) == len(odd_texts()) and {(r["rate"], r["copies"]) for r in plain} == {(1.0, 1)}
    some = spark.createDataFrame([(10, "a"), (11, "b"), (11, "b"), (70, None), (999, "c"), (None, "a")], "doc_id long, domain string")
    mixed = mixing.mix(documents(spark), some, {"a": 0.3, "b": 0.7, "c": 0.5}).collect()
    assert len(mixed) == len(odd_texts()) and all(math.isfinite(r["rate"]) for r in mixed)
    assert mixing.mix(documents(spark, []), none, {"a": 1.0}).count() == 0
