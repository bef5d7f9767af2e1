import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from corpus_rows import by_text, documents, odd_texts
from pyspark.sql import functions as F

from marketlens.llm import components, exact_dedup, line_dedup, repeats, simhash

LAST = 1 << 62


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


@pytest.mark.parametrize("words", [1 << 20, 1])
def test_exact_duplicates_match_grouping_by_text(spark, words):
    """A filter of one word suspects nearly all rows, which must not change the result."""
    rows = odd_texts()
    ids = defaultdict(list)
    for i, t in rows:
        ids[t or ""].append(i)
    want = []
    for i, t in rows:
        keep = max((x for x in ids[t or ""] if x is not None), default=None)
        want.append((i, keep, len(ids[t or ""]), i == keep, sha(t or "")))
    got = exact_dedup.exact_duplicates(documents(spark), max_words=words)
    assert by_text(got.select("doc_id", *exact_dedup.RESULT).collect()) == by_text(want)
    assert "source" in got.columns and got.columns.count("kept") == 1 and "KEPT" not in got.columns


def test_filter_never_misses_a_repeat(spark):
    hashes = [xxhash.xxh64_intdigest(str(i % 700), 42) for i in range(1000)]
    rows = spark.createDataFrame([(int(np.uint64(h).astype(np.int64)),) for h in hashes], "h long")
    words = repeats.filter_words(1000)
    seen = repeats.seen_filter(rows, "h", words).first()["words"]
    hits = repeats.suspected_values(np.array(seen, np.int64).view(np.uint64), np.array(hashes, np.uint64))
    assert hits[:300].all() and hits[700:].all() and hits[300:700].mean() < 0.2


def lines_kept(rows):
    """Line dedup written out: who holds a key, and which lines remain."""
    key = line_dedup.line_key
    holders = defaultdict(set)
    for i, t in rows:
        for line in (t or "").encode().split(b"\n"):
            if (k := key(line)) is not None:
                holders[k].add(LAST if i is None else i)
    for i, t in rows:
        lines = (t or "").encode().split(b"\n")
        kept = [x for x in lines if (k := key(x)) is None or min(holders[k]) == (LAST if i is None else i)]
        yield i, b"\n".join(kept).decode(), len(lines), len(lines) - len(kept)


def test_line_dedup_matches_brute_force(spark):
    got = line_dedup.drop_repeated_lines(documents(spark))
    assert by_text(got.select("doc_id", "text", "n_lines", "n_dropped").collect()) == by_text(lines_kept(odd_texts()))
    assert got.where("n_dropped > 0").count() >= 8 and got.columns.count("n_lines") == 1


def test_line_key_strips_ascii_blanks_and_lowers_ascii_letters_only():
    assert line_dedup.line_key(" \t\x0b ÀBC defghi \r".encode()) == "Àbc defghi".encode()
    assert line_dedup.line_key(b" 123456789 ") is None
    assert line_dedup.line_key(("é" * 9).encode()) is None and line_dedup.line_key(("é" * 10).encode()) is not None


def slow_fingerprint(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for blank in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(blank, " ")
    found = [w for w in lowered.split(" ") if w]
    parts = [" ".join(found[i:i + 3]) for i in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components_of(nodes, linked):
    """Smallest reachable node by repeated search."""
    least = {}
    for start in sorted(nodes):
        ahead = [start] if start not in least else []
        while ahead:
            n = ahead.pop()
            if n not in least:
                least[n] = start
                ahead += [m for m in nodes if m not in least and linked(n, m)]
    return least


@pytest.mark.parametrize("block", [1024, 2])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, block):
    """With blocks of two, every shared value is compared in many tasks."""
    monkeypatch.setattr(simhash.hamming_links, "__defaults__", (3, block))
    rows = odd_texts()
    prints = [slow_fingerprint(t) for _, t in rows]
    group = components_of(set(prints), lambda a, b: (a ^ b).bit_count() <= 3)
    least = defaultdict(lambda: None)
    for (i, _), p in zip(rows, prints):
        if i is not None:
            least[group[p]] = i if least[group[p]] is None else min(i, least[group[p]])
    want = [(i, f"{p:016x}", least[group[p]]) for (i, _), p in zip(rows, prints)]
    got = simhash.near_duplicates(documents(spark)).select("doc_id", "fingerprint", "component_id")
    assert by_text(got.collect()) == by_text(want)


def test_links_connect_a_dense_group_without_all_pairs(spark):
    """Fingerprints a few bits from one another, in more than one group; the links keep every connection."""
    rng = np.random.default_rng(3)
    near = [int(c) ^ (1 << int(a)) ^ (1 << int(b)) for c in rng.integers(0, 1 << 62, 3) for a, b in rng.integers(0, 62, (40, 2))]
    far = [int(x) for x in rng.integers(0, 1 << 62, 50)]
    prints = sorted(set(near + far))
    links = simhash.hamming_links(spark.createDataFrame([(p,) for p in prints], "fp long"), 3, 16)
    pairs = {tuple(r) for r in links.collect()}
    assert all((a ^ b).bit_count() <= 6 for a, b in pairs)
    got = {r["node"]: r["component"] for r in components.connected_components(links).collect()}
    want = components_of(prints, lambda a, b: (a ^ b).bit_count() <= 3)
    assert {p: got.get(p, p) for p in prints} == want


def test_components_of_a_chain_a_star_and_odd_links(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    links = chain + [(7, i) for i in range(20, 60)] + [(5, 5), (None, 3), (4, None), (21, 7)]
    got = components.connected_components(spark.createDataFrame(links, "src long, dst long"))
    want = [(i, 100) for i in range(100, 141)] + [(7, 7)] + [(i, 7) for i in range(20, 60)]
    assert by_text(got.collect()) == by_text(want)


def test_looked_up_fingerprints_are_never_broadcast(spark):
    """Each is filed under some thirty values, which Spark's size estimate doesn't count."""
    prints = spark.range(1000).select(F.xxhash64("id").alias("fp"))
    plan = simhash.hamming_links(prints)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_links_are_never_broadcast(spark):
    links = spark.range(1000).selectExpr("id + 1 AS src", "id AS dst")
    for star in (components._large_star, components._small_star):
        plan = star(links)._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
