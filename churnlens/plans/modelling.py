"""Modelling queries: boosted Cox fits, seeded searches, scores and alert export.

Search trials are fitted side by side (one model per trial, or per trial and fold).
The queries that report on one training run (importances, loss curve, hold-out
concordance, alert export) share its fit: the last few runs are kept for the session
under a checksum of the mart's rows, so a changed mart is always trained anew.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators import alerts, boosting, concordance, prepare
from churnlens.operators.boosting import BoostParams, BoostedModel
from churnlens.plans.preparation import load_mart
from churnlens.session import output_dir
from churnlens.sources.csv_handoff import hand_over
from churnlens.sources.schemas import ALERTS, MART_COLUMNS

T, E, KEY = "tenure_days", "is_churned", "user_id"
SEARCH_TRIALS = 10
SEARCH_ROUNDS = 100
FINAL_ROUNDS = 150
FOLDS = 3
SEED = 42
#: The rows that models are fitted to; the others are held out.
TRAIN = "split = 'train'"
#: Fixed parameters of the standard model whose trees and predictions are reported.
STANDARD = BoostParams(learning_rate=0.05, max_depth=4, min_child_weight=3, subsample=0.8,
                       colsample_bytree=0.8, rounds=FINAL_ROUNDS, seed=SEED)


def draw_trials(n: int = SEARCH_TRIALS, seed: int = SEED, rounds: int = SEARCH_ROUNDS) -> list[BoostParams]:
    """Seeded random search: log-uniform learning rate 0.01-0.1, depth 3-7,
    min child weight 1-5, row and column sampling 0.6-1.0."""
    rng = np.random.default_rng(seed)
    out = []
    for _ in range(n):
        lr = float(math.exp(rng.uniform(math.log(0.01), math.log(0.1))))
        depth = int(rng.integers(3, 8))
        mcw = int(rng.integers(1, 6))
        sub = float(rng.uniform(0.6, 1.0))
        col = float(rng.uniform(0.6, 1.0))
        out.append(BoostParams(lr, depth, mcw, sub, col, rounds, seed))
    return out


@dataclass
class ModelInputs:
    rows: DataFrame          # design rows with split and fold
    features: list[str]
    velocity_median: float | None
    encoder: prepare.Encoder
    mart: DataFrame


def model_inputs(mart: DataFrame) -> ModelInputs:
    design = prepare.design_matrix(mart)
    split = prepare.stratified_split(design.frame).select(KEY, "split")
    folds = prepare.stratified_folds(design.frame).select(KEY, "fold")
    rows = design.frame.join(split, KEY).join(folds, KEY).persist()
    return ModelInputs(rows, design.features, design.velocity_median, design.encoder, mart)


def _holdout_scores(margins: DataFrame, inp: ModelInputs, role: int = 0) -> DataFrame:
    return margins.filter(F.col("role") == role).join(inp.rows.select(KEY, T, E), KEY)


def run_search(inp: ModelInputs, trials: list[BoostParams]) -> tuple[dict[int, float | None], int, BoostedModel]:
    """Fit every trial to the train split; hold-out concordance of each, the best trial and its model."""
    models, margins = boosting.fit_boosted_cox_many(inp.rows, inp.features, dict(enumerate(trials)), TRAIN, KEY, T, E)
    scores = concordance.concordance_index(_holdout_scores(margins, inp), T, E, "F", by=["model_id"]).collect()
    c = {r["model_id"]: r["c_index"] for r in scores}
    best = max(range(len(trials)), key=lambda i: (c.get(i) if c.get(i) is not None else -1.0, -i))
    return c, best, models[best]


def search_table(spark: SparkSession, trials, c, best, cols=None) -> DataFrame:
    rows = []
    for i, p in enumerate(trials):
        base = (i, p.learning_rate, p.max_depth, int(p.min_child_weight), p.subsample, p.colsample_bytree)
        extra = tuple(cols[i]) if cols is not None else ()
        rows.append(base + extra + (None if c.get(i) is None else float(c[i]), i == best))
    extra_schema = "c_index_0 double, c_index_1 double, c_index_2 double, " if cols is not None else ""
    name = "c_index_mean" if cols is not None else "c_index"
    return spark.createDataFrame(rows, "trial int, learning_rate double, max_depth int, min_child_weight int, "
                                       f"subsample double, colsample_bytree double, {extra_schema}{name} double, "
                                       "is_best boolean")


def run_cross_validated_search(inp: ModelInputs, trials: list[BoostParams], k: int = FOLDS):
    """Each trial fitted to k-1 folds and scored on the held-out fold."""
    specs = {t * k + f: p for t, p in enumerate(trials) for f in range(k)}
    # Split points too come from the rows a model is fitted to, never from its held-out fold.
    _, margins = boosting.fit_boosted_cox_many(inp.rows, inp.features, specs, {m: f"fold <> {m % k}" for m in specs}, KEY, T, E)
    held = margins.filter(F.col("role") == 0).join(inp.rows.select(KEY, T, E), KEY)
    scores = {r["model_id"]: r["c_index"] for r in
              concordance.concordance_index(held, T, E, "F", by=["model_id"]).collect()}
    per_fold = {t: [scores.get(t * k + f) for f in range(k)] for t in range(len(trials))}
    mean = {t: (sum(v) / k if all(x is not None for x in v) else None) for t, v in per_fold.items()}
    best = max(range(len(trials)), key=lambda i: (mean[i] if mean[i] is not None else -1.0, -i))
    return per_fold, mean, best


def fit_on_train(inp: ModelInputs, params: BoostParams, begun: BoostedModel | None = None) -> tuple[BoostedModel, DataFrame]:
    """One model fitted to the train split; test rows are scored and tracked for the loss curve."""
    model, margins = boosting.fit_boosted_cox(inp.rows, inp.features, params, TRAIN, KEY, T, E, begun=begun)
    return model, margins.select(KEY, "role", "F")


@dataclass
class TrainingRun:
    inputs: ModelInputs
    trials: list[BoostParams]
    c_index: dict
    best: int
    model: BoostedModel
    margins: DataFrame


_FITS: dict[tuple, TrainingRun] = {}
FITS_KEPT = 2


def _checksum(mart: DataFrame) -> tuple:
    """Equal for marts with the same columns and rows, in any order."""
    rows = mart.agg(F.count("*"), F.sum(F.xxhash64(*mart.columns).cast("decimal(38,0)"))).first()
    return (mart.sparkSession.sparkContext.applicationId, *mart.columns, *rows)


def training_run(spark: SparkSession, mart: DataFrame) -> TrainingRun:
    """Split, ten-trial search, final 150-round fit on the train rows.

    The final fit has the best trial's parameters, so it goes on from that trial's trees.
    """
    key = _checksum(mart)
    inp = model_inputs(mart)
    if key in _FITS:
        return replace(_FITS[key], inputs=inp)
    trials = draw_trials()
    c, best, begun = run_search(inp, trials)
    model, margins = fit_on_train(inp, replace(trials[best], rounds=FINAL_ROUNDS), begun)
    run = TrainingRun(inp, trials, c, best, model, margins)
    _FITS[key] = run
    for old in list(_FITS)[:-FITS_KEPT]:
        del _FITS[old]
    return run


def _run(spark: SparkSession, tables_dir: str) -> TrainingRun:
    return training_run(spark, load_mart(spark, tables_dir))


def hyperparameter_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten seeded trials of 100 rounds, each scored by hold-out concordance."""
    trials = draw_trials()
    c, best, _ = run_search(model_inputs(load_mart(spark, tables_dir)), trials)
    return search_table(spark, trials, c, best)


def cross_validated_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten seeded trials, each scored by mean concordance over three stratified folds."""
    inp = model_inputs(load_mart(spark, tables_dir))
    trials = draw_trials()
    per_fold, mean, best = run_cross_validated_search(inp, trials)
    return search_table(spark, trials, mean, best, cols=[per_fold[i] for i in range(len(trials))])


def boosted_cox_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trees of the 150-round standard-parameter fit on the train rows, one row per node."""
    return tree_table(spark, fit_on_train(model_inputs(load_mart(spark, tables_dir)), STANDARD)[0])


def tree_table(spark: SparkSession, model: BoostedModel) -> DataFrame:
    rows = []
    for r, tr in enumerate(model.trees):
        for node, (f, thr) in sorted(tr.splits.items()):
            rows.append((r, node, model.features[f], float(thr), None))
        for node, v in sorted(tr.leaves.items()):
            rows.append((r, node, None, None, float(v)))
    return spark.createDataFrame(rows, "round int, node int, feature string, threshold double, leaf_value double")


def boosted_cox_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relative risk exp(margin) of every design row, from the standard-parameter model."""
    _, margins = fit_on_train(model_inputs(load_mart(spark, tables_dir)), STANDARD)
    return margins.select(KEY, F.exp("F").alias("risk"))


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split counts per feature of the final model, with shares, highest first."""
    return importance_table(spark, _run(spark, tables_dir).model)


def importance_table(spark: SparkSession, model: BoostedModel) -> DataFrame:
    counts = model.split_counts()
    total = sum(counts.values())
    order = {f: i for i, f in enumerate(model.features)}
    rows = sorted(((f, int(n), (n / total) if total else None) for f, n in counts.items()),
                  key=lambda r: (-r[1], order[r[0]]))
    return spark.createDataFrame(rows, "feature string, importance bigint, share double")


def cox_loss_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and test Breslow loss after each round of the final model."""
    m = _run(spark, tables_dir).model
    rows = [(i, float(a), float(b)) for i, (a, b) in enumerate(zip(m.train_loss, m.eval_loss))]
    return spark.createDataFrame(rows, "epoch int, train_nloglik double, test_nloglik double")


def holdout_summary(spark: SparkSession, run: TrainingRun) -> DataFrame:
    test = run.margins.filter(F.col("role") == 0).join(run.inputs.rows.select(KEY, T, E), KEY)
    r = concordance.concordance_index(test, T, E, "F").first()
    n = test.count()
    return spark.createDataFrame([(n, r["comparable"], r["concordant"], r["tied"], r["c_index"])],
                                 "test_rows bigint, comparable bigint, concordant bigint, tied bigint, c_index double")


def holdout_concordance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out concordance of the final tuned model."""
    return holdout_summary(spark, _run(spark, tables_dir))


def churn_model_training_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The modelling leg in long form: (section, item, statistic, value)."""
    run = _run(spark, tables_dir)
    out = []
    for i, p in enumerate(run.trials):
        out.append(("search", f"trial_{i}", "c_index", run.c_index.get(i)))
        for name in ("learning_rate", "max_depth", "min_child_weight", "subsample", "colsample_bytree"):
            out.append(("search", f"trial_{i}", name, float(getattr(p, name))))
    out.append(("search", "best", "trial", float(run.best)))
    h = holdout_summary(spark, run).first()
    for k in ("test_rows", "comparable", "concordant", "tied", "c_index"):
        out.append(("holdout", "final_model", k, None if h[k] is None else float(h[k])))
    for i, (a, b) in enumerate(zip(run.model.train_loss, run.model.eval_loss)):
        out.append(("loss", f"epoch_{i}", "train_nloglik", float(a)))
        out.append(("loss", f"epoch_{i}", "test_nloglik", float(b)))
    for f, n in run.model.split_counts().items():
        out.append(("importance", f, "splits", float(n)))
    return spark.createDataFrame(out, "section string, item string, statistic string, value double")


def alert_table(run: TrainingRun) -> DataFrame:
    """Imputed mart rows of the design set with the model's rescaled risk and tier."""
    imputed = prepare.impute_sentinel(run.inputs.mart, run.inputs.velocity_median)
    scored = imputed.join(run.margins.select(KEY, F.exp("F").alias("risk")), KEY)
    return alerts.risk_alerts(scored, "risk")


def export_alerts(spark: SparkSession, run: TrainingRun, csv_path: str) -> DataFrame:
    import logging

    h = holdout_summary(spark, run).first()
    logging.getLogger(__name__).info("hold-out concordance %.4f", h["c_index"] or float("nan"))
    return hand_over(alert_table(run), csv_path, ALERTS)


def churn_alert_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tuned model → risk for every design row → tiers → alert CSV (read back)."""
    return export_alerts(spark, _run(spark, tables_dir), output_dir(spark, "exports", "churn_alerts_csv"))


def end_to_end_churn_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source tables → feature mart table → tuned model → alert CSV, in one call."""
    from churnlens.plans.features import write_feature_mart

    mart_path = output_dir(spark, "tables", "end_to_end_mart")
    mart = write_feature_mart(spark, tables_dir, mart_path).select(*MART_COLUMNS)
    run = training_run(spark, mart)
    return export_alerts(spark, run, output_dir(spark, "exports", "end_to_end_alerts_csv"))
