import random
import re
from collections import Counter

import pytest
from corpus_rows import by_text, odd_texts

from marketlens.llm import phrases


def counted_directly(rows, longest, least, share, k):
    """The same phrases by counting every run of words of every length in every text."""
    grams, words = Counter(), Counter()
    for lang, text in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            w = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(w)
            grams.update((lang, *w[i:i + n]) for n in range(1, longest + 1) for i in range(len(w) - n + 1))
    found = {g: a for g, a in grams.items() if len(g) > 2 and a >= least}
    out = {}
    for (lang, *w), a in found.items():
        inside = any(len(g) - 1 > len(w) and g[0] == lang and 100 * n >= share * a and any(
            list(g[i:i + len(w)]) == w for i in range(1, len(g) - len(w) + 1)) for g, n in found.items())
        if not inside:
            cuts = [(grams[lang, *w[:c]], grams[lang, *w[c:]]) for c in range(1, len(w))]
            score, _, (left, right) = min((10**6 * a * a // (x * y), c, (x, y)) for c, (x, y) in enumerate(cuts))
            out.setdefault(lang, []).append((-score, -a, " ".join(w).encode(), left, right))
    for lang, rated in out.items():
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rated)[:k], 1):
            yield lang, rank, phrase.decode(), -a, left, right, words[lang], -score


def made_up_texts():
    rng = random.Random(3)
    words = ["New", "new", "york", "City", "of", "the", "ü", "É", "a", "b"]
    ends = [" ", " ", " ", "  ", "\t", " ", ". ", ",", "\n", "   ", "\x0b"]
    texts = ["".join(rng.choice(words) + rng.choice(ends) for _ in range(rng.randint(0, 60))) for _ in range(150)]
    return [(rng.choice(["en", "en", "de", None]), t) for t in texts] + [("en", t) for _, t in odd_texts()] + [("fr", None), ("fr", "..")]


@pytest.mark.parametrize("longest, k, few", [(3, 2000, False), (3, 7, True), (4, 2000, False), (2, 2000, True)])
def test_phrases_match_direct_counts(spark, monkeypatch, longest, k, few):
    """Also with several rounds of ranking, and with few words counted and remembered at a time."""
    if few:
        for name, value in {"FAN": 2, "TOGETHER": 50, "REMEMBERED": 5}.items():
            monkeypatch.setattr(phrases, name, value)
    rows = made_up_texts()
    docs = spark.createDataFrame([(lang, t, "x", 1, "y") for lang, t in rows], "lang string, text string, phrase string, n int, gram string")
    got = phrases.collocations(docs, longest=longest, least=5, k=k).collect()
    want = list(counted_directly(rows, longest, 5, 50, k))
    assert len(want) > 20 and by_text(got) == by_text(want)


def test_scores_beyond_64_bits(spark):
    """Counts of a very large corpus: the product of three of them needs more than 64 bits."""
    a, left, right = 3 * 10**12 + 1, 10**13 + 7, 3 * 10**12 + 5
    counts = spark.createDataFrame([([7, 8], a, 2), ([7], left, 1), ([8], right, 1)], "ws array<long>, n long, size int")
    row = phrases.scored(counts.where("size = 2"), counts).first()
    assert row["score"] == 10**6 * a * a // (left * right) and (row["l"], row["r"]) == (left, right)


def test_no_texts_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
