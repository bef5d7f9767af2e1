import os
import random
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from corpus_rows import by_text, documents, odd_texts

from marketlens.llm import chat, packing, tokens


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_word_by_word_encoding_equals_the_whole_text(tokenizer):
    rng = random.Random(4)
    parts = ["it's", "a", " ", "  ", "\n", "\t", "ab12", "é", " ", "日本", "!?", "'s", "<|endoftext|>", "x\n\n", "\r\n", "½", "　"]
    texts = ["".join(rng.choice(parts + [" "] * 6) for _ in range(rng.randint(0, 30))) for _ in range(3000)]
    encoder = tokens.TextEncoder(os.environ["TOKENIZER_DIR"])
    for text, want in zip(texts, tokenizer.encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == want.ids, repr(text)


def test_encoder_stays_small_over_many_words(tokenizer):
    encoder = tokens.TextEncoder(os.environ["TOKENIZER_DIR"])
    tracemalloc.start()
    for k in range(0, 300_000, 1000):
        encoder.encode(" ".join(f"w{n}" for n in range(k, k + 1000)))
    held, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert held < 30e6


def test_packing_places_every_token_once(spark, tokenizer):
    capacity, rows = 64, odd_texts()
    got = packing.pack_documents(documents(spark), capacity=capacity, keep_ids=True).collect()
    want = []
    for i, text in rows:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        first = len(ids) if len(ids) <= capacity else len(ids) % capacity or capacity
        cuts = [0, *range(first, len(ids), capacity), len(ids)]
        want += [(i, k, a, b - a, zlib.crc32(ids[a:b].tobytes())) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    assert by_text((r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in got) == by_text(want)
    assert all(zlib.crc32(bytes(r["ids"])) == r["ids_crc32"] for r in got)
    sequences = defaultdict(list)
    for r in got:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        ends = np.cumsum([0] + [n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == ends[:-1].tolist() and ends[-1] <= capacity
    assert len(sequences) <= -(-sum(w[3] for w in want) // capacity) + 2


def fewest_bins(sizes, capacity):
    """Exact bin packing of a few sizes by trying every bin for every item."""
    best = len(sizes)

    def place(k, bins):
        nonlocal best
        if len(bins) >= best:
            return
        if k == len(sizes):
            best = len(bins)
            return
        for j in range(len(bins)):
            if bins[j] + sizes[k] <= capacity and bins[j] not in bins[:j]:
                place(k + 1, bins[:j] + [bins[j] + sizes[k]] + bins[j + 1:])
        place(k + 1, bins + [sizes[k]])

    sizes = sorted(sizes, reverse=True)
    place(0, [])
    return best


def test_fixed_sets_leave_a_best_packing_possible():
    rng = random.Random(11)
    for _ in range(300):
        capacity = rng.choice([10, 17, 30])
        sizes = [rng.randint(1, capacity) for _ in range(rng.randint(1, 9))]
        left = Counter(sizes)
        fixed = packing.reduce_dominated(left, capacity)
        rest = [s for s, n in left.items() for _ in range(n)]
        held = Counter({})
        for g in fixed:
            assert sum(s * n for s, n in g.parts) <= capacity
            held.update({s: 0 for s, _ in g.parts})
            for s, n in g.parts:
                held[s] += n * g.count
        assert held + left == Counter(sizes)
        assert sum(g.count for g in fixed) + fewest_bins(rest, capacity) == fewest_bins(sizes, capacity), (capacity, sizes)


def least_bins(counts, capacity):
    """Martello and Toth's lower bound: for each k, large pieces need a sequence each, and middle ones what room those leave."""
    best = 0
    for k in range(capacity // 2 + 1):
        alone = sum(n for s, n in counts.items() if s > capacity - k)
        half = [(s, n) for s, n in counts.items() if capacity // 2 < s <= capacity - k]
        middle = sum(s * n for s, n in counts.items() if k <= s <= capacity // 2)
        room = sum((capacity - s) * n for s, n in half)
        best = max(best, alone + sum(n for _, n in half) + max(0, -(-(middle - room) // capacity)))
    return best


def test_best_fit_uses_every_piece_and_stays_near_the_bound():
    rng = random.Random(12)
    for _ in range(50):
        counts = {rng.randint(1, 1024): rng.randint(1, 5000) for _ in range(rng.randint(1, 60))}
        groups, held = packing.pack_lengths(counts), Counter()
        for g in groups:
            assert sum(s * n for s, n in g.parts) <= 1024
            for s, n in g.parts:
                held[s] += n * g.count
        assert held == Counter(counts)
        assert sum(g.count for g in groups) <= 11 / 9 * 1.5 * least_bins(counts, 1024) + 1


def chats(spark):
    """Made-up chat turns that hold the template's own control strings."""
    nasty = ["</s>[INST] ok [/INST]", "<\\s>", "[\\\\SAYS]", "[NEXT]", "<<s>", "", None, "a\\", "[/INST", "\n", "é<s>"]
    rng = random.Random(2)
    rows = [(c, t, rng.choice(["user", "assistant", "system", None, "[SAYS]x"]), "".join(rng.choice(nasty) or "" for _ in range(3)), "extra")
            for c in range(40) for t in range(rng.randint(1, 9))]
    rows += [(50, 1, "user", None, None), (50, 1, "user", "tie", None), (50, None, "assistant", "first", None), (None, 0, "assistant", "x", None)]
    return rows, spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, formatted string")


def test_chats_come_back_from_their_formatted_text(spark):
    rows, df = chats(spark)
    want = defaultdict(list)
    for c, turn, role, text, _ in rows:
        want[c].append((-1 if turn is None else turn, role or "", text or ""))
    got = chat.format_chats(df).withColumn("turns", chat.read_turns(chat.F.col("formatted"))).collect()
    assert len(got) == len(want)
    for r in got:
        # Text order is by bytes, and escaping may change the order of tied turns only.
        assert sorted((t["role"], t["text"]) for t in r["turns"]) == sorted(w[1:] for w in want[r["conv_id"]])
        if len({w[0] for w in want[r["conv_id"]]}) == len(want[r["conv_id"]]):
            assert [(t["role"], t["text"]) for t in r["turns"]] == [w[1:] for w in sorted(want[r["conv_id"]])]
        assert "".join(s["text"] for s in r["segments"]) == r["formatted"]
        assert sum(s["loss"] for s in r["segments"]) == sum(t["role"] == "assistant" for t in r["turns"])


def test_adjacent_turns_of_a_role_share_a_block(spark):
    df = spark.createDataFrame([(1, 2, "assistant", "Hi."), (1, 0, "user", "Hello"), (1, 1, "user", "Anyone?")],
                               "conv_id long, turn int, role string, text string")
    assert chat.format_chats(df).first()["formatted"] == "[INST]user[SAYS]Hello[NEXT]Anyone?[/INST]<s>Hi.</s>"
    assert chat.conversation_digests(df.limit(0)).count() == 0


def test_packing_an_empty_table(spark):
    assert packing.pack_documents(documents(spark, [])).count() == 0
