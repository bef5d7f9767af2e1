"""Model training, cross-validated selection and evaluation jobs for the clinical and payment tables."""

from __future__ import annotations

import copy
import os
import warnings
from concurrent.futures import ThreadPoolExecutor
from dataclasses import astuple, dataclass, fields

import numpy as np
from pyspark.errors import AnalysisException, IllegalArgumentException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import classifiers as cl
from marketlens.operators import decomposition as dc
from marketlens.operators import metrics as mt
from marketlens.operators import sampling as sp
from marketlens.operators import trees as tr
from marketlens.operators.storage import load_model, save_model
from marketlens.plans import clinical as cp
from marketlens.plans import payments as pm
from marketlens.session import checkpoint_base, materialize

SEED = 42
BOOST_ROUNDS, GRADIENT_ROUNDS = 50, 100
#: What a fit raises when a fold lacks a class or its features are degenerate.
UNFIT = (IllegalArgumentException, KeyError, ValueError, ZeroDivisionError, np.linalg.LinAlgError)


def families(label: str = "chd") -> dict:
    """Classifier families: name -> fit(train, features) returning a model with transform(df)."""
    return {
        "logistic": lambda d, f: _logistic(d, f, label),
        "tree": lambda d, f: tr.fit_pruned_tree(d, f, label, 5, 0.01),
        "forest": lambda d, f: tr.fit_forest(d, f, label, 100),
        "adaboost": lambda d, f: tr.fit_adaboost(d, f, label, BOOST_ROUNDS, 3),
        "gradient_boosting": lambda d, f: tr.fit_gbt(d, f, label, GRADIENT_ROUNDS, 3),
        "knn": lambda d, f: cl.KnnModel(d, f, label, 5),
        "lda": lambda d, f: cl.fit_lda(d, f, label),
        "qda": lambda d, f: cl.fit_qda(d, f, label),
        "naive_bayes": lambda d, f: cl.fit_gaussian_nb(d, f, label),
        "rbf_svm": lambda d, f: tr.fit_rbf_svm(d, f, label),
    }


def _logistic(d, f, label, c: float = 1.0):
    from pyspark.ml.classification import LogisticRegression
    n = d.count()
    lr = LogisticRegression(featuresCol="features", labelCol=label, regParam=1.0 / (c * n), standardization=False)
    return tr.MLlibScorer(lr.fit(tr.assemble(d, f).withColumn(label, F.col(label).cast("double"))), f)


def cross_val_f1(fit, train: DataFrame, features, label, id_col, folds: int = 5) -> float:
    f = materialize(sp.stratified_folds(train, label, id_col, folds))
    scores = []
    for k in range(1, folds + 1):
        m = fit(f.where(F.col("fold") != k).drop("fold"), features)
        scores.append(mt.binary_metrics(m.transform(f.where(F.col("fold") == k).drop("fold")), label).first()["f1"])
    return float(np.mean(scores))


class SharedGrid(list):
    """Pairs of a setting and its fit, with ``scores(train, test, features)`` giving the F1 of every setting from shared work."""

    def __init__(self, settings: list, scores):
        super().__init__(settings)
        self.scores = scores


def leaderboard(train: DataFrame, test: DataFrame, features: list[str], label: str, id_col: str,
                fams: dict, folds: int = 5, parallel: int = 12):
    """CV F1 and test metrics per family; the single highest CV F1 is chosen (missing scores last).

    ``fams`` maps a family to a fit function, or to a list of (setting, fit)
    pairs that are tuned: each setting gets its own stratified CV F1 and the
    best one is refitted on all training rows. The settings of a :class:`SharedGrid`
    are scored together, once per fold. Every other (family, setting, fold)
    fit is submitted as its own Spark job from a thread pool, so the many
    small fits overlap on the cluster.
    """
    grids = {n: (v if isinstance(v, list) else [("default", v)]) for n, v in fams.items()}
    train = materialize(train)
    test = materialize(test)
    f = materialize(sp.stratified_folds(train, label, id_col, folds))

    def cv_task(task):
        name, settings, k = task
        rest, part = f.where(F.col("fold") != k).drop("fold"), f.where(F.col("fold") == k).drop("fold")
        grid = grids[name]
        try:
            if isinstance(grid, SharedGrid):
                found = grid.scores(rest, part, features)
            else:
                found = [mt.binary_metrics(grid[i][1](rest, features).transform(part), label).first()["f1"] for i in settings]
        except UNFIT as e:
            warnings.warn(f"{name} ({', '.join(grid[i][0] for i in settings)}), fold {k}, was not fitted: {e}")
            found = [None] * len(settings)
        return [(name, i, v) for i, v in zip(settings, found)]

    tasks = [(n, settings, k) for n, g in grids.items()
             for settings in ([range(len(g))] if isinstance(g, SharedGrid) else [[i] for i in range(len(g))]) for k in range(1, folds + 1)]
    with ThreadPoolExecutor(parallel) as pool:
        done = [score for found in pool.map(cv_task, tasks) for score in found]
    scores: dict = {}
    for name, i, v in done:
        scores.setdefault((name, i), []).append(v)
    cv = {key: (None if any(x is None for x in v) else float(np.mean(v))) for key, v in scores.items()}
    best = {}
    for n, g in grids.items():
        ok = [(cv[(n, i)], -i) for i in range(len(g)) if cv[(n, i)] is not None]
        best[n] = -max(ok)[1] if ok else 0

    def refit(name):
        i = best[name]
        model = grids[name][i][1](train, features)
        # Read several times below; a search for neighbours should run once.
        scored = materialize(model.transform(test).select(label, "score", "prediction"))
        m = mt.binary_metrics(scored, label).first()
        auc = mt.roc_auc(scored, label).first()["auc"]
        return name, m, auc, model

    with ThreadPoolExecutor(parallel) as pool:
        final = {n: (m, auc, model) for n, m, auc, model in pool.map(refit, list(grids))}
    cv_f1 = {n: cv[(n, best[n])] for n in grids}
    # Of equal scores the family named first wins.
    chosen = min(grids, key=lambda n: (cv_f1[n] is None, -(cv_f1[n] or 0.0)))
    rows = []
    for n in grids:
        m, auc, _ = final[n]
        rows.append((n, cv_f1[n], float(m["accuracy"]), float(m["precision"]), float(m["recall"]), float(m["f1"]),
                     None if auc is None else float(auc), n == chosen))
    board = train.sparkSession.createDataFrame(
        rows, "family STRING, cv_f1 DOUBLE, accuracy DOUBLE, precision DOUBLE, recall DOUBLE, f1 DOUBLE, "
              "roc_auc DOUBLE, chosen BOOLEAN")
    return board, final[chosen][2], (chosen, grids[chosen][best[chosen]][0])


def tuned_families(label: str = "chd", n_features: int = 9, thorough: bool = False) -> dict:
    """Families with their tuning grids: tree complexity, forest features per split and neighbours.

    ``thorough`` also tunes the learning rate of both boosted families, with 100
    rounds each, and the kernel width and penalty of the SVM: 28 more settings,
    and by far the most work. Otherwise these keep one setting each.
    """
    fams = families(label)

    def grid(name: str, values: list, fit) -> list:
        return [(f"{name}={v}", lambda d, f, v=v: fit(d, f, v)) for v in values]

    alphas, ks = [1.0, 0.1, 0.01, 0.001, 0.0001], [3, 5, 7, 9]

    def tree_scores(train, test, f) -> list[float]:
        """One full tree serves every complexity."""
        root = tr.fit_pruned_tree(train, f, label, 5, 0.0).root
        trees = [tr.PrunedTree(tr.prune(copy.deepcopy(root), a), f) for a in alphas]
        return [mt.binary_metrics(t.transform(test), label).first()["f1"] for t in trees]

    def neighbour_scores(train, test, f) -> list[float]:
        """One search serves every number of neighbours."""
        votes = cl.knn_scores(train, test, f, label, "patient_id", ks)
        found = {r["k"]: r["f1"] for r in mt.binary_metrics(test.join(votes, "patient_id"), label, keys=["k"]).collect()}
        return [found[k] for k in ks]

    fams["tree"] = SharedGrid(grid("ccp_alpha", alphas, lambda d, f, a: tr.fit_pruned_tree(d, f, label, 5, a)), tree_scores)
    fams["forest"] = grid("max_features", [*sorted({min(n_features, v) for v in (5, 10, 20, 30, 40, 50)}), "sqrt"],
                          lambda d, f, m: tr.fit_forest(d, f, label, 100, per_split=None if m == "sqrt" else m))
    fams["knn"] = SharedGrid(grid("k", ks, lambda d, f, k: cl.KnnModel(d, f, label, k)), neighbour_scores)
    if thorough:
        rates = [0.001, 0.01, 0.1, 1.0]
        fams["adaboost"] = grid("learning_rate", rates, lambda d, f, r: tr.fit_adaboost(d, f, label, 100, 3, r))
        fams["gradient_boosting"] = grid("learning_rate", rates, lambda d, f, r: tr.fit_gbt(d, f, label, 100, 3, r))
        fams["rbf_svm"] = grid("gamma,C", [(g, c) for g in (1.0, 0.1, 0.01, 0.001, 0.0001) for c in (1.0, 10.0, 100.0, 1000.0)],
                               lambda d, f, gc: tr.fit_rbf_svm(d, f, label, *gc))
    return fams


@dataclass
class Preparation:
    """Scaling and components fitted on training rows, applied to any rows.

    Correlated measures are standardised and replaced by the fewest components
    that explain over 70% of their variance; then all features are min-max scaled.
    """

    means: list[float]
    deviations: list[float]
    loadings: list[list[float]]
    lows: list[float]
    highs: list[float]

    @property
    def features(self) -> list[str]:
        return [c for c in cp.FEATURES if c not in cp.PCA_INPUTS] + [f"pc{i + 1}" for i in range(len(self.loadings))]

    @classmethod
    def fit(cls, train: DataFrame) -> Preparation:
        st = train.agg(*[F.avg(c) for c in cp.PCA_INPUTS], *[F.stddev_pop(c) for c in cp.PCA_INPUTS]).first()
        n = len(cp.PCA_INPUTS)
        made = cls([float(v) for v in st[:n]], [float(v) for v in st[n:]], [], [], [])
        _, vecs, share = dc.components(made._standardized(train), cp.PCA_INPUTS)
        k = int(np.argmax(np.cumsum(share) > 0.70)) + 1
        made.loadings = [[float(v) for v in vecs[:, j]] for j in range(k)]
        parts = made._components(train)
        ends = parts.agg(*[F.min(c) for c in made.features], *[F.max(c) for c in made.features]).first()
        made.lows, made.highs = [float(v) for v in ends[:len(made.features)]], [float(v) for v in ends[len(made.features):]]
        return made

    def _standardized(self, df: DataFrame) -> DataFrame:
        return df.withColumns({c: (F.col(c) - m) / s if s else F.lit(0.0) for c, m, s in zip(cp.PCA_INPUTS, self.means, self.deviations)})

    def _components(self, df: DataFrame) -> DataFrame:
        scores = dc.scores(cp.PCA_INPUTS, np.array(self.loadings).T, len(self.loadings))
        return self._standardized(df).withColumns({f"pc{i + 1}": s for i, s in enumerate(scores)})

    def transform(self, df: DataFrame) -> DataFrame:
        scaled = {c: (F.col(c) - lo) / (hi - lo) if hi > lo else F.lit(0.0) for c, lo, hi in zip(self.features, self.lows, self.highs)}
        return self._components(df).withColumns(scaled).select("patient_id", *self.features, "chd")

    def save(self, spark: SparkSession, path: str) -> None:
        kinds = {f.name: "array<array<double>>" if f.name == "loadings" else "array<double>" for f in fields(self)}
        spark.createDataFrame([astuple(self)], ", ".join(f"{n} {k}" for n, k in kinds.items())).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Preparation:
        return cls(**spark.read.parquet(path).first().asDict())


def model_leaderboard(spark, sf_dir):
    train, test = cp._split_rows(spark, sf_dir)
    return leaderboard(train, test, cp.FEATURES, "chd", "patient_id", families())[0]


def heart_records(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, DataFrame]:
    """Patients with all features, as numbers, and those that lack one."""
    pts = cp.patients(spark, sf_dir).withColumn("famhist_code", cp.famhist_code())
    bad = pts.where(F.greatest(*[F.col(c).isNull().cast("int") for c in cp.FEATURES]) == 1)
    return pts.dropna(subset=cp.FEATURES).select("patient_id", *[F.col(c).cast("double").alias(c) for c in cp.FEATURES], "chd"), bad


def _selection_folder(spark: SparkSession) -> str:
    return os.path.join(checkpoint_base(spark), "marketlens", "tables", "heart_model_selection")


def heart_model_selection(spark: SparkSession, sf_dir: str, out_dir: str | None = None, thorough: bool = False) -> DataFrame:
    """Choose among ten classifier families by stratified CV F1 and report held-out metrics.

    The chosen model is stored with its preprocessing and the split of the
    patients, beside the quarantined records and the chosen model's
    classification report and confusion matrix. ``thorough`` tunes every family (see :func:`tuned_families`).
    """
    out_dir = out_dir or _selection_folder(spark)
    good, bad = heart_records(spark, sf_dir)
    split = materialize(sp.stratified_split(good, "chd", "patient_id", 0.3, SEED))
    prepared = Preparation.fit(split.where("split = 'train'"))
    train, test = (prepared.transform(split.where(F.col("split") == part)) for part in ("train", "test"))
    bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    board, model, (family, setting) = leaderboard(train, test, prepared.features, "chd", "patient_id",
                                                  tuned_families("chd", len(prepared.features), thorough))
    save_model(spark, model, f"{out_dir}/model")
    prepared.save(spark, f"{out_dir}/preparation")
    split.select("patient_id", F.col("split").alias("sample")).write.mode("overwrite").parquet(f"{out_dir}/samples")
    scored = materialize(load_model(spark, f"{out_dir}/model").transform(test))
    mt.classification_report(scored, "chd").write.mode("overwrite").parquet(f"{out_dir}/classification_report")
    mt.confusion_matrix(scored, "chd").write.mode("overwrite").parquet(f"{out_dir}/confusion_matrix")
    board.write.mode("overwrite").parquet(f"{out_dir}/leaderboard")
    spark.createDataFrame([(sf_dir, family, setting)], "data string, family string, setting string").write.mode("overwrite").parquet(f"{out_dir}/chosen")
    return spark.read.parquet(f"{out_dir}/leaderboard")


def _chosen_for(spark: SparkSession, out_dir: str) -> str | None:
    """The data folder on which the stored model was chosen, if there is one."""
    try:
        return spark.read.parquet(f"{out_dir}/chosen").first()["data"]
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def heart_risk_scoring(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every patient's risk by the model that :func:`heart_model_selection` stored; nothing is fitted again.

    The selection runs first if it has stored no model for this data folder yet.
    Patients who lack a feature keep their row, without a score.
    """
    out_dir = out_dir or _selection_folder(spark)
    if _chosen_for(spark, out_dir) != sf_dir:
        heart_model_selection(spark, sf_dir, out_dir)
    good, _ = heart_records(spark, sf_dir)
    model, prepared = load_model(spark, f"{out_dir}/model"), Preparation.load(spark, f"{out_dir}/preparation")
    scored = model.transform(prepared.transform(good)).select("patient_id", "score", "prediction")
    samples = spark.read.parquet(f"{out_dir}/samples")
    return (cp.patients(spark, sf_dir).join(scored, "patient_id", "left").join(samples, "patient_id", "left")
            .select("patient_id", "sample", "score", F.col("prediction").cast("int").alias("prediction"), F.col("chd").cast("int").alias("chd")))


def grid_search(spark, sf_dir, depths=(2, 3, 4, 5, 6), alphas=(0.0, 0.005, 0.01, 0.02)):
    """Stratified 5-fold CV F1 of pruned trees over depth and complexity; the best is refitted on all training rows.

    ``test_f1`` is the refitted tree's on the test rows, null for the other settings.
    """
    train, test = cp._split_rows(spark, sf_dir)
    train = materialize(train)
    grid = [(d, a) for d in depths for a in alphas]

    def run(da):
        d, a = da
        return d, a, cross_val_f1(lambda t, f: tr.fit_pruned_tree(t, f, "chd", d, a), train, cp.FEATURES, "chd",
                                  "patient_id")

    with ThreadPoolExecutor(4) as pool:
        res = list(pool.map(run, grid))
    best = max(res, key=lambda r: (r[2], -r[0], -r[1]))
    tree = tr.fit_pruned_tree(train, cp.FEATURES, "chd", *best[:2])
    test_f1 = float(mt.binary_metrics(tree.transform(test), "chd").first()["f1"])
    rows = [(d, a, f, (d, a) == best[:2], test_f1 if (d, a) == best[:2] else None) for d, a, f in res]
    return spark.createDataFrame(rows, "max_depth INT, ccp_alpha DOUBLE, cv_f1 DOUBLE, best BOOLEAN, test_f1 DOUBLE")


def _heart_model(spark, sf_dir, fit):
    t = cp.training_rows(spark, sf_dir)
    return fit(t, cp.FEATURES).transform(t).select("patient_id", "chd", "score", "prediction")


def adaboost(spark, sf_dir):
    return _heart_model(spark, sf_dir, lambda d, f: tr.fit_adaboost(d, f, "chd", BOOST_ROUNDS, 3))


def gradient_boosting(spark, sf_dir):
    return _heart_model(spark, sf_dir, lambda d, f: tr.fit_gbt(d, f, "chd", GRADIENT_ROUNDS, 3))


def rbf_svm_approx(spark, sf_dir):
    return _heart_model(spark, sf_dir, lambda d, f: tr.fit_rbf_svm(d, f, "chd"))


def complete_payments(spark, sf_dir) -> DataFrame:
    return pm.payments(spark, sf_dir).dropna(subset=pm.CARD_FEATURES)


def decision_tree_pruned(spark, sf_dir):
    """Gini tree of depth 5 pruned at complexity 0.01 on all complete payments, scoring each of them."""
    p = materialize(complete_payments(spark, sf_dir))
    t = tr.fit_pruned_tree(p, pm.CARD_FEATURES, "fraud", 5, 0.01)
    return t.transform(p).select("txn_id", "fraud", "score", "prediction")


def random_forest(spark, sf_dir):
    p = materialize(complete_payments(spark, sf_dir))
    m = tr.fit_forest(p, pm.CARD_FEATURES, "fraud", 100)
    return m.transform(p).select("txn_id", "fraud", "score", "prediction")


def _fraud_sample(spark, sf_dir, seed=SEED):
    p = complete_payments(spark, sf_dir)
    s = sp.balanced_sample(p, "fraud", "txn_id", 200, seed)
    s = s.withColumn("distance_from_home", F.log1p("distance_from_home")).withColumn(
        "distance_from_last_transaction", F.log1p("distance_from_last_transaction"))
    s = cl.standardize(s, ["ratio_to_median_purchase_price"])
    return materialize(sp.stratified_split(s, "fraud", "txn_id", 0.2, seed))


def fraud_tree_job(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Balanced sample, transforms, pruned tree and forest; metrics per model and split; models saved."""
    if out_dir is None:
        out_dir = os.path.join(checkpoint_base(spark), "marketlens", "tables", "fraud_tree_job")
    s = _fraud_sample(spark, sf_dir)
    train, test = s.where("split = 'train'"), s.where("split = 'test'")
    models = {"tree": tr.fit_pruned_tree(train, pm.CARD_FEATURES, "fraud", 5, 0.01),
              "forest": tr.fit_forest(train, pm.CARD_FEATURES, "fraud", 100)}
    models["forest"].model.write().overwrite().save(f"{out_dir}/models/forest")
    tr.save_tree(spark, models["tree"], f"{out_dir}/models/tree")
    rows = None
    for name, m in models.items():
        for split, d in (("train", train), ("test", test)):
            sc = m.transform(d)
            mt.confusion_matrix(sc, "fraud").write.mode("overwrite").parquet(f"{out_dir}/confusion/{name}_{split}")
            r = mt.binary_metrics(sc, "fraud").join(mt.roc_auc(sc, "fraud").select("auc")).select(
                F.lit(name).alias("model"), F.lit(split).alias("split"), "accuracy", "precision", "recall", "f1",
                F.col("auc").alias("roc_auc"))
            rows = r if rows is None else rows.unionByName(r)
    return rows


def fraud_undersample_job(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hold out 50 per class, pick ten features, stratified-undersample to 200 per class, train tree and forest."""
    if out_dir is None:
        out_dir = os.path.join(checkpoint_base(spark), "marketlens", "tables", "fraud_undersample_job")
    t = pm.transactions(spark, sf_dir)
    roles = materialize(sp.holdout_per_class(t, "class", "txn_id", 50, SEED))
    test = roles.where("role = 'test'").drop("role")
    cand = materialize(roles.where("role = 'candidate'").drop("role"))
    feats = pm.selected_features(pm.select_k_best(spark, sf_dir, df=cand))
    sample = sp.stratified_undersample(pm.with_strata(cand, feats), "class", "stratum", "txn_id", 200, SEED)
    test.select("txn_id", "class").write.mode("overwrite").parquet(f"{out_dir}/test_sample")
    sample.select("txn_id", "class", "stratum").write.mode("overwrite").parquet(f"{out_dir}/train_sample")
    spark.createDataFrame([(i + 1, f) for i, f in enumerate(feats)], "position INT, feature STRING") \
        .write.mode("overwrite").parquet(f"{out_dir}/selected_features")
    train = spark.read.parquet(f"{out_dir}/train_sample").join(cand, ["txn_id", "class"])
    models = {"tree": tr.fit_pruned_tree(train, pm.PCA_FEATURES, "class", 5, 0.01),
              "forest": tr.fit_forest(train, pm.PCA_FEATURES, "class", 100)}
    out = None
    for name, m in models.items():
        r = mt.binary_metrics(m.transform(test), "class").select(
            F.lit(name).alias("model"), "accuracy", "precision", "recall", "f1")
        out = r if out is None else out.unionByName(r)
    return out


def validation_curve(spark, sf_dir):
    """Train and test accuracy on the balanced fraud sample, for one parameter at a time.

    Trees over complexity 0 to 0.2 and over depth 1 to 20; forests over the
    share of features per split, 0 to 0.2, and over 50 to 500 trees.
    """
    s = _fraud_sample(spark, sf_dir)
    train = materialize(s.where("split = 'train'"))
    full = tr.fit_pruned_tree(train, pm.CARD_FEATURES, "fraud", 30, 0.0)
    p = len(pm.CARD_FEATURES)

    def pruned(alpha):
        return tr.PrunedTree(tr.prune(copy.deepcopy(full.root), alpha), pm.CARD_FEATURES)

    def forest(n_trees=100, per_split=None):
        return tr.fit_forest(train, pm.CARD_FEATURES, "fraud", n_trees, per_split=per_split)

    shares = [k / 100 for k in range(21)]
    # Several shares come to the same number of features, which is fitted once.
    features = {share: max(1, int(share * p)) for share in shares}
    fits = {("features", n): (lambda n=n: forest(per_split=n)) for n in set(features.values())}
    fits |= {("ccp_alpha", k / 100): (lambda a=k / 100: pruned(a)) for k in range(21)}
    fits |= {("max_depth", d): (lambda d=d: tr.fit_pruned_tree(train, pm.CARD_FEATURES, "fraud", d, 0.0)) for d in range(1, 21)}
    fits |= {("n_trees", n): (lambda n=n: forest(n)) for n in range(50, 501, 10)}

    def accuracy(fit) -> dict[str, float]:
        scored = mt.binary_metrics(fit().transform(s), "fraud", keys=["split"]).collect()
        return {r["split"]: float(r["accuracy"]) for r in scored}

    with ThreadPoolExecutor(8) as pool:
        found = dict(zip(fits, pool.map(accuracy, fits.values())))
    found |= {("feature_share", share): found["features", n] for share, n in features.items()}
    rows = [(name, float(v), a["train"], a["test"]) for (name, v), a in found.items() if name != "features"]
    return spark.createDataFrame(sorted(rows), "parameter STRING, value DOUBLE, train_accuracy DOUBLE, test_accuracy DOUBLE")


def decision_grid(spark, sf_dir, n: int = 200, pad: float = 1.0):
    """Class of the nearest sampled payment at each point of a padded n x n grid over two features."""
    p = pm.payments(spark, sf_dir)
    s = sp.balanced_sample(p, "fraud", "txn_id", 200, SEED)
    s = cl.standardize(s.withColumn("x", F.log1p("distance_from_home")).withColumn(
        "y", F.col("ratio_to_median_purchase_price")), ["y"], ref=p.withColumn("y", F.col("ratio_to_median_purchase_price")))
    pts = materialize(s.where(F.col("x").isNotNull() & F.col("y").isNotNull()).select("txn_id", "x", "y", "fraud"))
    b = pts.agg(F.min("x"), F.max("x"), F.min("y"), F.max("y")).first()
    x0, x1, y0, y1 = b[0] - pad, b[1] + pad, b[2] - pad, b[3] + pad
    cells = spark.range(n * n).select((F.col("id") / n).cast("int").alias("gx"), (F.col("id") % n).cast("int").alias("gy"))
    grid = cells.select("gx", "gy", (F.lit(x0) + F.col("gx") * F.lit((x1 - x0) / (n - 1))).alias("x"),
                       (F.lit(y0) + F.col("gy") * F.lit((y1 - y0) / (n - 1))).alias("y"))
    ref = pts.select("txn_id", F.col("x").alias("px"), F.col("y").alias("py"), "fraud")
    d = grid.join(F.broadcast(ref)).withColumn("d2", (F.col("x") - F.col("px")) ** 2 + (F.col("y") - F.col("py")) ** 2)
    best = d.groupBy("gx", "gy", "x", "y").agg(F.min_by("fraud", F.struct("d2", "txn_id")).alias("f"))
    return best.select("gx", "gy", "x", "y", F.col("f").cast("int").alias("predicted"))
