"""Phrases whose words occur together far more often than apart, per language.

Texts become one weighted de Bruijn graph. An edge is a run of as many words as
the longest phrase has, and joins the two runs that are a word shorter. Only
edges are counted over the texts. A run of fewer words is a node: it occurs as
often as the edges that leave it, plus the times it ends a piece of text, so
counts of all shorter phrases follow from the flow.

Words travel as 64-bit hashes of language and word. They are spelt out again only for phrases
that are still in question at the end.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlens.llm.frames import stored, table
from marketlens.llm.repeats import MAX_WORDS, filter_words, seen_filter, suspected_values

#: Language of texts without one.
UNKNOWN = "und"
#: Punctuation and line ends, which no phrase crosses, become line feeds; tabs become blanks; A to Z become small.
_PLAIN = bytes.maketrans(b".,;:!?\x0b\x0c\r\tABCDEFGHIJKLMNOPQRSTUVWXYZ", b"\n" * 9 + b" abcdefghijklmnopqrstuvwxyz")
#: Word starts that are counted together before they are sent on, and words whose hashes a task remembers.
TOGETHER, REMEMBERED = 1 << 21, 1 << 18
#: Groups of rows that meet in one task when the best of all are looked for, each with its own best.
FAN = 64
_END, _GAP = 0, 1


class Words(dict):
    """Hashes of the words of one language. The empty word stands for the language itself."""

    def __init__(self, lang: str):
        super().__init__({b"\n": _END, b"": _GAP})
        self._seed = xxhash.xxh64_intdigest(lang.encode())

    def __missing__(self, word: bytes) -> int:
        if len(self) > REMEMBERED:
            self.clear()
            self.update({b"\n": _END, b"": _GAP})
        # Small numbers are taken by ends and gaps.
        h = self[word] = (xxhash.xxh64_intdigest(word, self._seed) | 2) - (1 << 63)
        return h

    def language(self) -> int:
        return (self._seed | 2) - (1 << 63)

    def of(self, text: str) -> np.ndarray:
        """Hashes of the words of a text, with an end after every piece."""
        tokens = text.encode().translate(_PLAIN).replace(b"\n", b" \n ").split(b" ")
        h = np.fromiter(map(self.__getitem__, tokens), np.int64, len(tokens))
        return np.append(h[h != _GAP], _END)


def _summed(rows: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Equal rows that lie side by side as one, with the sum of their ``n``."""
    lead = np.flatnonzero(np.r_[True, (rows[1:] != rows[:-1]).any(1)])
    return rows[lead], np.add.reduceat(n, lead)


def _frame(rows: np.ndarray, n: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=[f"w{k}" for k in range(rows.shape[1])]).assign(n=n)


def _edges(longest: int):
    """Runs of ``longest`` words, and shorter ones that end a piece, filled up with zeros; counted for many texts at once."""
    mix = np.random.default_rng(3).integers(1 << 62, size=longest) * 2 + 1

    def counted(texts: list[np.ndarray]) -> pd.DataFrame:
        h = np.concatenate([*texts, np.zeros(longest, np.int64)])
        runs = np.stack([h[k:len(h) - longest + k] for k in range(longest)], 1)
        for k in range(1, longest):
            runs[runs[:, k - 1] == _END, k] = _END
        runs = runs[runs[:, 0] != _END]
        # Equal runs have equal mixtures; others with the same one are only counted apart.
        runs = runs[np.argsort((runs * mix).sum(1))]
        return _frame(*_summed(runs, np.ones(len(runs), np.int64))) if len(runs) else _frame(runs, np.zeros(0, np.int64))

    def edges(batches):
        known: dict[str, Words] = {}
        for batch in batches:
            held, size, totals = [], 0, {}
            for lang, text in zip(batch["lang"], batch["text"]):
                words = known.setdefault(lang, Words(lang))
                held.append(words.of(text))
                size += len(held[-1])
                totals[words.language()] = totals.get(words.language(), 0) + int((held[-1] != _END).sum())
                if size > TOGETHER:
                    yield counted(held)
                    held, size = [], 0
            yield counted(held)
            languages = np.zeros((len(totals), longest), np.int64)
            languages[:, 0] = [*totals]
            yield _frame(languages, np.array([*totals.values()], np.int64))

    return edges


def _flow(longest: int, least: int):
    """Reads edges sorted by their words, and gives each node the weight of the edges that leave it.

    Only the rows of the node at the end of a batch are held over, as one sum
    for the node and one for its last edge.
    """
    def flow(batches):
        nodes = [(np.zeros((0, k), np.int64), np.zeros(0, np.int64)) for k in range(longest + 1)]
        for batch in _and_last(batches):
            for k in (longest, *range(longest - 1, 0, -1)):
                if batch is not None:
                    rows = batch[[f"w{i}" for i in range(k)]].to_numpy()
                    held = np.r_[nodes[k][0], rows], np.r_[nodes[k][1], batch["n"].to_numpy()]
                    if not len(held[0]):
                        continue
                    rows, n = _summed(*held)
                    nodes[k] = rows[-1:], n[-1:]
                    rows, n = rows[:-1], n[:-1]
                else:
                    rows, n = nodes[k]
                # Shorter runs that end a piece are no edges. Nodes below the longest meet their other parts later.
                keep = (rows[:, -1] != _END) & ((n >= least) | (k < longest - 1) | (k == 1))
                full = np.zeros((int(keep.sum()), longest), np.int64)
                full[:, :k] = rows[keep]
                yield _frame(full, n[keep])

    return flow


def _and_last(batches):
    yield from batches
    yield None


def phrase_counts(docs: DataFrame, longest: int, least: int) -> DataFrame:
    """Occurrences ``n`` of every single word, and of phrases of up to ``longest`` words found ``least`` times.

    ``ws`` lists the hashes of the words. A language as a whole is a phrase of its own hash.
    """
    columns = [f"w{k}" for k in range(longest)]
    schema = ", ".join(f"{c} long" for c in (*columns, "n"))
    node = columns[:-1]
    counts = (docs.mapInPandas(_edges(longest), schema).repartition(*node).sortWithinPartitions(*columns)
              .mapInPandas(_flow(longest, least), schema).groupBy(*columns).agg(F.sum("n").alias("n")))
    ws = F.filter(F.array(*columns), lambda w: w != _END)
    return counts.select(ws.alias("ws"), "n", F.size(ws).alias("size")).where((F.col("n") >= least) | (F.col("size") == 1))


def without_compacted(found: DataFrame, share: int) -> DataFrame:
    """Phrases less those that mostly occur inside one longer phrase.

    On an unbranched path of the graph a node occurs as often as its only edge,
    and says nothing that the edge doesn't say: such paths shrink to their
    edges. So do nodes of which one longer phrase takes ``share`` percent.
    """
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda k: F.transform(
        F.sequence(F.lit(1), F.col("size") - k + 1), lambda at: F.slice("ws", at, k))))
    strongest = (found.where("size > 2").select(F.explode(inner).alias("ws"), F.col("n").alias("flow"))
                 .groupBy("ws").agg(F.max("flow").alias("flow")))
    return (found.where("size > 1").join(strongest, "ws", "left")
            .where(F.col("flow").isNull() | (F.col("flow").cast("decimal(30,0)") * 100 < F.col("n").cast("decimal(30,0)") * share))
            .drop("flow"))


def scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Adds ``l``, ``r`` and ``score`` of the cut that speaks most against a phrase (the first such cut).

    The score of a cut is a million times n*n / (l*r), rounded down: how often
    the phrase occurs against how often its two parts do.
    """
    parts = phrases.select("ws", "n", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    left, right = (counts.select(F.col("ws").alias("part"), F.col("n").alias(c)) for c in "lr")
    both = (parts.withColumn("part", F.slice("ws", F.lit(1), F.col("cut"))).join(left, "part")
            .withColumn("part", F.slice("ws", F.col("cut") + 1, F.col("size"))).join(right, "part"))
    exact = F.expr("(1000000 * cast(n AS decimal(16,0)) * cast(n AS decimal(16,0))) div (cast(l AS decimal(19,0)) * cast(r AS decimal(19,0)))")
    worst = F.min(F.struct(exact.alias("score"), "cut", "l", "r")).alias("worst")
    return both.groupBy("ws", "n").agg(worst).select("ws", "n", "worst.l", "worst.r", "worst.score")


def _spelt(wanted):
    """Language and spelling of the words whose hashes may be in a filter, and of all languages (as an empty word)."""
    def spelt(batches):
        known: dict[str, Words] = {}
        done: set[int] = set()
        for batch in batches:
            out = []
            for lang, texts in batch.groupby("lang")["text"]:
                words = known.setdefault(lang, Words(lang))
                every = [w for w in set(b" ".join(t.encode() for t in texts).translate(_PLAIN).replace(b"\n", b" ").split(b" ")) if w]
                h = np.array([words[w] for w in every] + [words.language()], np.int64)
                wanted_here = suspected_values(wanted.value, h.view(np.uint64))
                wanted_here[-1] = True
                for i in np.flatnonzero(wanted_here):
                    if int(h[i]) not in done:
                        done.add(int(h[i]))
                        out.append((h[i], lang, every[i].decode() if i < len(every) else ""))
            yield pd.DataFrame(out, columns=["id", "lang", "word"])
            if len(done) > REMEMBERED:
                done.clear()

    return spelt


def spellings(docs: DataFrame, phrases: DataFrame, max_words: int = MAX_WORDS) -> DataFrame:
    """``id``, ``lang`` and ``word`` for at least every hash in ``phrases``, from one more pass over the texts."""
    hashes = stored(phrases.select(F.explode("ws").alias("h")).distinct(), "phrase-words")
    words = filter_words(hashes.count(), max_words)
    seen = np.array(seen_filter(hashes, "h", words, times=1).first()["words"], np.int64).view(np.uint64)
    seen = docs.sparkSession.sparkContext.broadcast(seen)
    return stored(docs.mapInPandas(_spelt(seen), "id long, lang string, word string").distinct(), "spellings")


def first_rows(rows: DataFrame, key: str, order: list[Column], k: int, spread: str) -> DataFrame:
    """The first ``k`` rows of every key with their ``rank``.

    Rows of one key are dealt into groups by a hash of ``spread``, and only the
    first ``k`` of each go on to the next round, so no task sorts all of a key.
    """
    groups = ceil(rows.count() / (FAN * k))
    while groups > 1:
        part = F.pmod(F.xxhash64(spread, F.lit(groups)), F.lit(groups))
        place = F.row_number().over(Window.partitionBy(key, "part").orderBy(*order))
        rows = rows.withColumn("part", part).withColumn("rank", place).where(F.col("rank") <= k).drop("part", "rank")
        groups = ceil(groups / FAN) if groups > FAN else 1
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(key).orderBy(*order))).where(F.col("rank") <= k)


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, share: int = 50, k: int = 2000,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``k`` phrases of 2 to ``longest`` words per language that hold together best.

    Letters A to Z are lower-cased. Words are what blanks and tabs separate, and
    phrases don't cross punctuation or line ends. A phrase takes part if it
    occurs ``least`` times, overlaps included, and no longer phrase that takes
    part accounts for ``share`` percent of it. Order: score, then occurrences
    (both falling), then the phrase in byte order.

    Returns ``lang``, ``rank``, ``phrase``, ``a`` (its occurrences), ``l`` and ``r`` (those of its parts),
    ``n`` (words of the language) and ``score``. A null text counts as empty, a null
    language as ``und``. Every row counts, repeated ones too. An empty table
    gives an empty result.
    """
    docs = docs.select(F.coalesce(F.col(lang_col), F.lit(UNKNOWN)).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    counts = stored(phrase_counts(docs, longest, least), "phrase-counts")
    frequent = counts.where(F.col("n") >= least)
    rated = stored(scored(without_compacted(frequent, share), frequent), "phrases")
    words = spellings(docs, rated)
    totals = (words.where("word = ''").select("lang", F.array("id").alias("ws")).join(counts.where("size = 1"), "ws")
              .select("lang", F.col("n").alias("total")))
    for at in range(longest):
        word = words.select(F.col("id").alias("at"), F.col("word").alias(f"word{at}"), *([F.col("lang")] if at == 0 else []))
        rated = rated.withColumn("at", F.get("ws", F.lit(at))).join(word, "at", "inner" if at < 2 else "left").drop("at")
    rated = stored(rated.withColumn("phrase", F.concat_ws(" ", *[f"word{at}" for at in range(longest)])), "spelt-phrases")
    best = first_rows(rated, "lang", [F.desc("score"), F.desc("n"), F.asc("phrase")], k, "phrase")
    return best.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("n").alias("a"), "l", "r",
        F.col("total").alias("n"), "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in each language of the corpus."""
    return collocations(table(spark, folder, "documents"))
