"""Toxicity of documents, scored on text restored from deliberate misspelling.

A noisy channel turns words into leetspeak, spaced letters and stretched
letters. Spans that look like its output become a lattice of what each
character may stand for, and Viterbi decoding under a character trigram model
of the whole corpus picks the likeliest reading. A log-odds model of words and
word beginnings, learned from labelled documents, scores the restored text.
"""

from __future__ import annotations

import functools
import math
import os
import re
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.frames import release_memory, table, without
from marketlens.session import materialize

#: What a character of leetspeak may stand for.
LEET = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
        "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "€": "e"}
SEPARATORS = " .-_*~"
#: Stands for the asterisk of a masked letter, as in f*ck, which may be any letter.
MASKED = "\x1a"
#: Log-probability that the channel adds a separator or one more of a letter, that it writes a letter
#: just twice, and that it swaps a letter. Many words have double letters of their own, so the second is rare.
ADDED, DOUBLED, SWAPPED = math.log(0.5), math.log(0.001), math.log(0.3)
#: Signs that may follow a word without being part of it.
END_SIGNS = "".join(c for c in LEET if not c.isdigit())
_SIGNS = re.escape("".join(LEET))
#: Spelt out letters, s t u p i d or s - t - u - p - i - d, and a quick sign that a text may have some.
SPELT = re.compile(rf"(?<!\w)\w(?:[{re.escape(SEPARATORS)}]{{1,3}}\w){{2,}}(?!\w)")
MAYBE_SPELT = re.compile(rf"[{re.escape(SEPARATORS)}]\w[{re.escape(SEPARATORS)}]{{1,3}}\w(?!\w)")
#: Within a token: letters and signs, and what makes them a likely disguise, as in st0pid, a$$, stuupid and sh*t.
PIECE = re.compile(rf"[\w{_SIGNS}]+(?:\*+[\w{_SIGNS}]+)*")
LETTER = re.compile(r"[^\W\d_]")
SIGN = re.compile(rf"[{_SIGNS}]")
STRETCHED = re.compile(r"([^\W\d_])\1\1")
DISGUISED = re.compile(rf"[{_SIGNS}*]|([^\W\d_])\1")
#: Longer spans are seldom met again, so their readings are not remembered.
LONGEST_REMEMBERED = 200
#: Characters decoded before the part of the reading that is settled is written out.
SETTLE = 1024
WORDS = re.compile(r"[^\W\d_]+")
#: Lengths of word beginnings that count as features of their own, so that inflected forms share evidence.
STEMS = (4, 5, 6, 7)
#: Most labelled documents that the model is fitted on, taken in the order of a hash of their ids.
MAX_LABELLED = 20_000
#: Character classes of the language model: anything else, a to z, other letters.
CLASSES = 28
RESULT = ("score", "predicted")


def _class_table() -> np.ndarray:
    """The class of every character of the basic plane. Its last one is no letter and stands for all beyond."""
    codes = np.fromiter((27 * chr(c).isalpha() for c in range(1 << 16)), np.int32)
    codes[ord("a"):ord("z") + 1] = codes[ord("A"):ord("Z") + 1] = range(1, 27)
    return codes


def trigram_counts(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """How often each trigram of character classes occurs in all texts. The result's size is fixed."""
    def counts(batches):
        total, codes = np.zeros(CLASSES ** 3, np.int64), _class_table()
        for batch in batches:
            for text in batch["text"]:
                c = codes[np.minimum(np.frombuffer(f" {text or ''} ".encode("utf-32-le"), np.uint32), len(codes) - 1)]
                for at in range(0, len(c) - 2, 1 << 20):
                    part = c[at:at + (1 << 20) + 2]
                    total += np.bincount((part[:-2] * CLASSES + part[1:-1]) * CLASSES + part[2:], minlength=len(total))
        at = np.flatnonzero(total)
        yield pd.DataFrame({"code": at, "n": total[at]})

    rows = (docs.select(F.col(text_col).alias("text")).mapInPandas(counts, "code long, n long")
            .groupBy("code").agg(F.sum("n").alias("n")).collect())
    out = np.zeros(CLASSES ** 3)
    for r in rows:
        out[r["code"]] = r["n"]
    return out.reshape(CLASSES, CLASSES, CLASSES)


def _written(path: tuple | None) -> str:
    """The text of a path, which links each piece to what stands before it."""
    out = []
    while path:
        path, piece = path
        out.append(piece)
    return "".join(reversed(out))


class Restorer:
    """Restores misspelt spans under a character model given by trigram counts."""

    def __init__(self, counts: np.ndarray):
        smooth = counts + 0.1
        self._log = np.log(smooth / smooth.sum(2, keepdims=True)).tolist()
        self.decode = functools.lru_cache(maxsize=100_000)(self._decode)

    @staticmethod
    def _class(c: str) -> int:
        return ord(c) - 96 if "a" <= c <= "z" else 27 if c.isalpha() else 0

    def _readings(self, span: str, i: int) -> list[tuple[str, float]]:
        """What the channel's character ``i`` may stand for, and the cost; an empty reading drops it."""
        c = span[i]
        if c in SEPARATORS:
            # A run of separators counts as its first one.
            return [("", 0.0)] if i and span[i - 1] in SEPARATORS else [("", ADDED), (" ", 0.0)]
        if c == MASKED:
            return [(r, 0.0) for r in string.ascii_lowercase]
        found = [(c, 0.0)] if c.isalpha() or c not in LEET else [(r, SWAPPED) for r in LEET[c]]
        if i and span[i - 1] == c:
            twice = span[i - 2:i - 1] != c and span[i + 1:i + 2] != c
            return found + [("", DOUBLED if twice else ADDED)]
        return found

    def _decode(self, span: str) -> str:
        """The likeliest reading of a lower-case span.

        What all paths begin with is settled. It is written out as decoding
        goes on, so a long span needs little more memory than its text.
        """
        best, settled, settle_at = {(0, 0): (0.0, None)}, [], SETTLE
        for i in range(len(span)):
            if i == settle_at:
                texts = {state: _written(path) for state, (_, path) in best.items()}
                shared = os.path.commonprefix([*texts.values()])
                settled.append(shared)
                best = {state: (score, (None, texts[state][len(shared):])) for state, (score, _) in best.items()}
                # Waiting for as long as the open part keeps the work linear even if paths stay apart.
                settle_at = i + max(SETTLE, max(map(len, texts.values())) - len(shared))
            ahead = {}
            for (a, b), (score, path) in best.items():
                for reading, cost in self._readings(span, i):
                    if reading:
                        k = self._class(reading)
                        state, total, way = (b, k), score + cost + self._log[a][b][k], (path, reading)
                    else:
                        state, total, way = (a, b), score + cost, path
                    if state not in ahead or total > ahead[state][0]:
                        ahead[state] = (total, way)
            best = ahead
        _, path = max(((s + self._log[a][b][0], p) for (a, b), (s, p) in best.items()), key=lambda x: x[0])
        return "".join(settled) + _written(path)

    def tokens(self, text: str | None) -> list[str]:
        """The text in lower case, cut at white space, with spelt out words put together."""
        text = (text or "").lower()
        return (SPELT.sub(self._joined, text) if MAYBE_SPELT.search(text) else text).split()

    def readings(self, token: str) -> list[list[str]]:
        """The words of a token, restored. Most tokens are one plain word, which is quickly seen.

        A second reading takes signs at the end for punctuation and double letters for the word's own.
        """
        plain = token.strip(".,;:?")
        if plain.isalpha() and not DISGUISED.search(plain):
            return [[plain]]
        restored, usual = (WORDS.findall(PIECE.sub(way, token)) for way in (self._restored, self._usual))
        return [restored] if restored == usual else [restored, usual]

    def _joined(self, found: re.Match) -> str:
        """Spelt out letters put together. Three digits are rather a date or a version."""
        span = found.group()
        return self._reading(span) if LETTER.search(span) or sum(map(str.isalnum, span)) > 3 else span

    def _restored(self, found: re.Match) -> str:
        span = found.group()
        return self._reading(span.replace("*", MASKED)) if DISGUISED.search(span) and LETTER.search(span) else span

    def _usual(self, found: re.Match) -> str:
        word = found.group().rstrip(END_SIGNS)
        return self._reading(word) if (STRETCHED.search(word) or SIGN.search(word)) and LETTER.search(word) else word

    def _reading(self, span: str) -> str:
        return self.decode(span) if len(span) <= LONGEST_REMEMBERED else self._decode(span)


def features(word: str) -> list[str]:
    """A word and, marked by a dash, its beginnings."""
    return [word, *(word[:k] + "-" for k in STEMS if len(word) > k)]


@dataclass
class ToxicityModel:
    """Character counts for restoring texts, gain and log-odds of telling features, and the weights of their summary."""

    counts: np.ndarray
    telling: dict[str, tuple[float, float]]
    weights: np.ndarray


class Remembered(dict):
    """What a function returned for each token, forgotten when it grows too large."""

    def __init__(self, find, most: int = 1_000_000):
        super().__init__()
        self._find, self._most = find, most

    def __missing__(self, token: str):
        if len(self) >= self._most:
            self.clear()
        found = self[token] = self._find(token)
        return found


class Scorer:
    """Applies a model to texts, remembering what it found out about tokens."""

    def __init__(self, model: ToxicityModel):
        self._model, self._restorer, self._evidence = model, Restorer(model.counts), Remembered(self._find)

    def _find(self, token: str) -> list[float]:
        """For each telling word of the token, the log-odds of its most telling feature, by the reading that tells most."""
        telling = self._model.telling
        own = ([[telling[f] for f in features(w) if f in telling] for w in words] for words in self._restorer.readings(token))
        return max(([max(found)[1] for found in words if found] for words in own), key=sum)

    def summary(self, text: str | None) -> list[float]:
        """What the score depends on: evidence, number of telling words, whether there are several, and length."""
        tokens = self._restorer.tokens(text)
        found = [v for own in map(self._evidence.__getitem__, tokens) if own for v in own]
        length = math.log1p(len(tokens))
        return [1.0, min(sum(found), 20.0), math.log1p(len(found)), float(len(found) > 1), length * bool(found), length]

    def score(self, text: str | None) -> float:
        return float(_logistic(np.dot(self.summary(text), self._model.weights)))


def _logistic(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Weights of a ridge logistic regression, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = _logistic(x @ w)
        curve = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        w += np.linalg.solve(curve, x.T @ (y - p) - ridge * w)
    return w


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Learn from all texts how characters follow each other, and from labelled ones which words are toxic.

    Features count once per document. One is kept if its likelihood ratio
    statistic is beyond what the best of as many random features would reach,
    so it is evidence and not luck. The final weights are fitted on a few
    numbers per document of the same bounded sample. Without labels of both classes no
    feature is kept and every text scores the share of label 1 (one half
    without labels).
    """
    counts = trigram_counts(docs, text_col)
    marks = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
             .groupBy(F.col(id_col).alias("id")).agg(F.max(F.col(label_col).cast("int")).alias("label"))
             .orderBy(F.xxhash64("id"), "id").limit(max_labelled))
    # The sample is bounded, so it can go to the texts instead of the texts to it.
    known = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
             .join(F.broadcast(marks), "id").select("text", "label"))

    def found(batches):
        """Labelled documents and toxic ones with each feature, summed as far as memory allows."""
        restorer, counted, bad = Restorer(counts), Counter(), Counter()
        own_features = Remembered(lambda token: [f for words in restorer.readings(token) for w in words for f in features(w)], 200_000)

        def frame():
            return pd.DataFrame({"feature": [*counted], "bad": [bad[f] for f in counted], "n": [*counted.values()]})

        for batch in batches:
            for label, text in zip(batch["label"], batch["text"]):
                # The empty feature is in every document, so its counts are the classes' sizes.
                own = {"", *(f for token in set(restorer.tokens(text)) for f in own_features[token])}
                counted.update(own)
                if label:
                    bad.update(own)
                if len(counted) > 1_000_000:
                    yield frame()
                    counted.clear()
                    bad.clear()
        if counted:
            yield frame()

    def entropy(k: Column, n: Column) -> Column:
        return F.when(k > 0, k * F.log(k / n)).otherwise(0.0)

    table_ = materialize(known.mapInPandas(found, "feature string, bad long, n long").groupBy("feature")
                         .agg(F.sum("bad").alias("bad"), F.sum("n").alias("n")).where("n > 1 OR feature = ''"))
    total = table_.where("feature = ''").first()
    if total is None or not 0 < total["bad"] < total["n"]:
        share = 0.5 if total is None else (total["bad"] + 0.5) / (total["n"] + 1)
        return ToxicityModel(counts, {}, np.array([math.log(share / (1 - share)), 0, 0, 0, 0, 0]))
    bad, n = F.col("bad").cast("double"), F.col("n").cast("double")
    all_bad, all_n = float(total["bad"]), float(total["n"])
    rest_bad, rest_n = F.lit(all_bad) - bad, F.lit(all_n) - n
    gain = 2 * (entropy(bad, n) + entropy(n - bad, n) + entropy(rest_bad, rest_n) + entropy(rest_n - rest_bad, rest_n)
                - all_bad * math.log(all_bad / all_n) - (all_n - all_bad) * math.log(1 - all_bad / all_n))
    odds = F.log((bad + 0.5) / (n - bad + 0.5)) - math.log(all_bad / (all_n - all_bad))
    tested = table_.where("feature <> ''").select("feature", gain.alias("gain"), odds.alias("odds"))
    # At most a few thousand features can pass: each needs its share of a bounded sample.
    least = 2 * math.log(max(tested.count(), 1)) + 2
    kept = tested.where((F.col("gain") > least) & (F.col("odds") > 1)).collect()
    model = ToxicityModel(counts, {r["feature"]: (r["gain"], r["odds"]) for r in kept}, np.zeros(6))

    def summaries(batches):
        scorer = Scorer(model)
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"], "x": pd.Series([scorer.summary(x) for x in batch["text"]], dtype=object)})

    rows = known.mapInPandas(summaries, "label int, x array<double>").toPandas()
    model.weights = fit_logistic(np.array(rows["x"].tolist()), rows["label"].to_numpy(float))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from one half on) to every row, from its whole text alone.

    Null and empty texts score as texts without any known feature. Input
    columns of the two names are replaced.
    """
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = Scorer(model)
        for texts in batches:
            yield pd.Series([scorer.score(x) for x in texts], dtype=float)
        del scorer
        release_memory()

    return without(docs, *RESULT).withColumn("score", score(F.col(text_col))).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def held_out(id_col: str = "doc_id") -> Column:
    """A fixed fifth of documents, never learned from; rows without an id belong to it."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(True))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document of the corpus, learned outside the held-out fifth."""
    docs = table(spark, folder, "documents")
    model = train(docs, table(spark, folder, "labels").where(~held_out()))
    return score_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), *RESULT)
