"""Mixing a corpus to target weights of its domains, when domains are known for some documents only."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.frames import BLANKS, release_memory, stored, table, without

#: Share of the tokens that each language should have.
LANGUAGE_WEIGHTS = {"en": 0.60, "de": 0.14, "fr": 0.14, "es": 0.12}
#: Most labelled documents that the classifier is fitted on, in the order of a hash of their ids.
MAX_LABELLED = 10_000
#: The fit ends when every domain's expected tokens are within this share of the target, or after so many steps.
TOLERANCE, MAX_STEPS = 1e-4, 200
RESULT = ("domains", "tokens", "rate", "copies")


def profile(text: str | None) -> tuple[int, np.ndarray]:
    """Number of words, and square roots of the shares of byte values with A to Z in lower case."""
    blank = np.zeros(256, bool)
    blank[list(BLANKS.encode())] = True
    data = np.frombuffer(b" " + (text or "").encode(), np.uint8)
    words = int((blank[data[:-1]] & ~blank[data[1:]]).sum())
    counts = np.bincount(data[1:], minlength=256)
    counts[97:123] += counts[65:91]
    counts[65:91] = 0
    return words, np.sqrt(counts / max(len(data) - 1, 1))


@dataclass
class DomainModel:
    """Linear discriminants that turn a text's profile into the probabilities of domains."""

    names: list[str]
    slopes: np.ndarray
    offsets: np.ndarray

    def posterior(self, x: np.ndarray) -> np.ndarray:
        z = x @ self.slopes + self.offsets
        e = np.exp(z - z.max())
        return e / e.sum()


def fit_domains(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                domain_col: str = "domain", max_labelled: int = MAX_LABELLED) -> DomainModel:
    """Fit the classifier on a bounded sample of the documents that the table ``labelled`` names a domain for."""
    marks = (labelled.where(F.col(id_col).isNotNull() & F.col(domain_col).isNotNull())
             .groupBy(F.col(id_col).alias("id")).agg(F.min(F.col(domain_col).cast("string")).alias("domain"))
             .orderBy(F.xxhash64("id"), "id").limit(max_labelled))

    def profiles(batches):
        for batch in batches:
            yield pd.DataFrame({"domain": batch["domain"], "x": pd.Series([profile(t)[1] for t in batch["text"]], dtype=object)})

    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(marks), "id")
            .select("domain", "text").mapInPandas(profiles, "domain string, x array<double>").toPandas())
    names = sorted(rows["domain"].unique())
    if not names:
        return DomainModel(["unknown"], np.zeros((256, 1)), np.zeros(1))
    x, y = np.array(rows["x"].tolist()), rows["domain"].to_numpy()
    means = np.array([x[y == n].mean(0) for n in names])
    within = x - means[np.searchsorted(names, y)]
    spread = within.T @ within / len(x)
    spread += np.eye(256) * (np.trace(spread) / 256 * 0.1 + 1e-9)
    slopes = np.linalg.solve(spread, means.T)
    shares = np.array([(y == n).mean() for n in names])
    return DomainModel(names, slopes, np.log(shares) - (means * slopes.T).sum(1) / 2)


def _rate(steps: list[np.ndarray], shares: Column) -> Column:
    """A document's rate: from one, every step moves it along its domain shares and back to zero if it fell below."""
    rate = F.lit(1.0)
    for step in steps:
        move = sum((F.get(shares, k) * float(s) for k, s in enumerate(step)), F.lit(0.0))
        rate = F.greatest(F.lit(0.0), rate - move)
    return rate


def fit_rates(profiles: DataFrame, names: list[str], weights: dict[str, float]) -> list[np.ndarray]:
    """Steps of projected gradient descent on the squared gap between expected and target tokens per domain.

    The unknowns are one rate per document and never leave the cluster: as every
    step moves a rate by its document's shares times a few common numbers, the
    steps describe all rates. Each costs one sum over the table. The targets'
    total is the smallest at which no domain has to shrink.
    """
    shares = F.col("shares")

    def totals(steps: list[np.ndarray]) -> np.ndarray:
        rate = _rate(steps, shares) * F.col("tokens")
        row = profiles.agg(*[F.sum(rate * F.get(shares, k)) for k in range(len(names))]).first()
        return np.array([v or 0.0 for v in row])

    now = totals([])
    wanted = np.array([max(weights.get(n, 0.0), 0.0) for n in names])
    there = (now > 0) & (wanted > 0)
    if not there.any():
        return []
    target = wanted / wanted[there].sum() * (now[there] * wanted[there].sum() / wanted[there]).max()
    # Dividing by a domain's tokens bounds the step by the curvature, so the gap shrinks every time.
    scale, steps = np.where(now > 0, now, 1.0), []
    while len(steps) < MAX_STEPS and np.abs(now - target)[there].max() > TOLERANCE * target[there].min():
        steps.append((now - target) / scale)
        now = totals(steps)
    return steps


def mix(docs: DataFrame, labelled: DataFrame, weights: dict[str, float], id_col: str = "doc_id", text_col: str = "text",
        domain_col: str = "domain", keep_all: bool = True) -> DataFrame:
    """Give every document the rate at which it enters a corpus with the wanted domain weights.

    A classifier learned from ``labelled`` gives each text its probabilities of
    belonging to the domains. Nonnegative rates are then fitted so that the
    expected tokens per domain match ``weights``. Adds ``domains`` (map of
    probabilities), ``tokens`` (words), ``rate`` and ``copies``: the rate rounded up or down by a hash of
    id and text, and at least one with ``keep_all``. Input columns of those
    names are replaced. A null or empty text has no tokens and the rate of a
    typical text. Domains without labelled documents are left out of the
    targets; without any labels every rate is one.
    """
    model = fit_domains(docs, labelled, id_col, text_col, domain_col)

    @F.pandas_udf("tokens long, shares array<double>")
    def describe(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            # A profile is much larger than the shares made from it, so none is kept.
            found = [(n, model.posterior(x)) for n, x in map(profile, texts)]
            yield pd.DataFrame({"tokens": [n for n, _ in found], "shares": [shares for _, shares in found]})
        release_memory()

    steps = fit_rates(stored(docs.select(describe(text_col).alias("d")).select("d.*"), "domain-shares"), model.names, weights)
    rows = without(docs, *RESULT)
    luck = F.pmod(F.xxhash64(id_col, text_col), F.lit(1 << 20)) / float(1 << 20)
    whole = F.floor("rate") + F.when(luck < F.col("rate") - F.floor("rate"), 1).otherwise(0)
    return (rows.withColumn("__d", describe(text_col))
            .withColumn("domains", F.map_from_arrays(F.array(*map(F.lit, model.names)), F.col("__d.shares")))
            .withColumn("tokens", F.col("__d.tokens")).withColumn("rate", _rate(steps, F.col("__d.shares")))
            .withColumn("copies", (F.greatest(whole, F.lit(1)) if keep_all else whole).cast("int")).drop("__d"))


def reviewed_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of the documents that have been labelled by hand: the part of the corpus whose domain is trusted."""
    return (table(spark, folder, "documents").select("doc_id", F.col("lang").alias("domain"))
            .join(table(spark, folder, "labels").select("doc_id").distinct(), "doc_id"))


def language_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Rate and copies of every document of the corpus for the wanted shares of languages."""
    done = mix(table(spark, folder, "documents"), reviewed_languages(spark, folder), LANGUAGE_WEIGHTS)
    return done.select("doc_id", *RESULT)
