"""Estimator goldens: a ten-row survival table and the 6-MP leukaemia trial."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlens.operators import breslow, concordance, cox, curves, diagnostics, prepare, quantiles

# A ten-row survival table made up for the test.
TEN = [
    (1, 0, 1, 1.0, 22, 9.0), (2, 0, 1, 1.0, 35, 7.0), (3, 5, 1, 1.0, 41, 7.0), (4, 5, 1, 0.6, 29, 4.0),
    (5, 12, 1, 1.0, 53, 5.0), (6, 30, 1, 0.4, 47, 2.0), (7, 90, 1, 0.5, 31, 3.0), (8, 90, 0, 1.0, 60, 3.0),
    (9, 120, 0, 0.3, 26, 1.0), (10, 200, 0, 0.2, 38, 1.5),
]
TEN_SCHEMA = ("user_id bigint, tenure_days int, is_churned int, first_day_burnout_ratio double, age int, "
              "risk double")

# Remission weeks of the 6-MP trial (Freireich et al. 1963); relapsed = 0 is censored.
SIX_MP = [6, 6, 6, -6, 7, -9, 10, -10, -11, 13, 16, -17, -19, -20, 22, 23, -25, -32, -32, -34, -35]
PLACEBO = [1, 1, 2, 2, 3, 4, 4, 5, 5, 8, 8, 8, 8, 11, 11, 12, 12, 15, 17, 22, 23]


@pytest.fixture(scope="module")
def ten(spark):
    return spark.createDataFrame(TEN, TEN_SCHEMA)


@pytest.fixture(scope="module")
def leukaemia(spark):
    rows = [(abs(w), int(w > 0), 0) for w in SIX_MP] + [(w, 1, 1) for w in PLACEBO]
    return spark.createDataFrame(rows, "weeks int, relapsed int, placebo int")


def test_kaplan_meier_ten_rows(ten):
    coh = curves.burnout_cohorts(ten)
    km = {(r["is_burnout"], r["t"]): r for r in curves.kaplan_meier(coh, "tenure_days", "is_churned",
                                                                    ["is_burnout"]).collect()}
    assert len(km) == 9
    r = km[(True, 0)]
    assert (r["at_risk"], r["events"], r["censored"]) == (5, 2, 0)
    assert r["survival"] == pytest.approx(0.6)
    assert r["lower"] == pytest.approx(0.125730, abs=1e-6)
    assert r["upper"] == pytest.approx(0.881756, abs=1e-6)
    assert km[(True, 90)]["survival"] == pytest.approx(0.2)
    assert km[(True, 12)]["lower"] == pytest.approx(0.008369, abs=1e-6)
    assert km[(False, 5)]["upper"] == pytest.approx(0.969180, abs=1e-6)
    assert km[(False, 200)]["survival"] == pytest.approx(0.4)


def test_cumulative_hazard_ten_rows(ten):
    coh = curves.burnout_cohorts(ten)
    na = {(r["is_burnout"], r["t"]): r["cumulative_hazard"]
          for r in curves.cumulative_hazard(coh, "tenure_days", "is_churned", ["is_burnout"]).collect()}
    assert na[(True, 5)] == pytest.approx(0.733333, abs=1e-6)
    assert na[(True, 90)] == pytest.approx(1.233333, abs=1e-6)
    assert na[(False, 90)] == pytest.approx(0.783333, abs=1e-6)


def test_logrank_ten_rows(ten):
    coh = curves.burnout_cohorts(ten)
    r = curves.logrank_test(coh, "tenure_days", "is_churned", F.col("is_burnout")).first()
    assert r["observed"] == 4
    assert r["expected"] == pytest.approx(2.533333, abs=1e-6)
    assert r["variance"] == pytest.approx(1.415952, abs=1e-6)
    assert r["chi2"] == pytest.approx(1.519197, abs=1e-6)
    assert r["p_value"] == pytest.approx(0.217741, abs=1e-6)


def test_logrank_is_symmetric(ten):
    coh = curves.burnout_cohorts(ten)
    a = curves.logrank_test(coh, "tenure_days", "is_churned", F.col("is_burnout")).first()
    b = curves.logrank_test(coh, "tenure_days", "is_churned", ~F.col("is_burnout")).first()
    assert a["chi2"] == pytest.approx(b["chi2"])


def test_vif_ten_rows(ten):
    feats = ["first_day_burnout_ratio", "age"]
    r = {x["feature"]: x["vif"] for x in diagnostics.variance_inflation(ten, feats).collect()}
    assert r["age"] == pytest.approx(5.645750, abs=1e-6)
    assert r["first_day_burnout_ratio"] == pytest.approx(5.645750, abs=1e-6)
    c = {x["feature"]: x["vif"] for x in diagnostics.variance_inflation(ten, feats, centered=True).collect()}
    assert c["age"] == pytest.approx(1.093606, abs=1e-6)


def test_vif_collinear_is_infinite(spark):
    df = spark.createDataFrame([(float(i), float(2 * i), float(i % 3)) for i in range(1, 20)], "a double, b double, c double")
    r = {x["feature"]: x["vif"] for x in diagnostics.variance_inflation(df, ["a", "b", "c"]).collect()}
    assert math.isinf(r["a"]) and math.isinf(r["b"]) and not math.isinf(r["c"])


def test_cox_ten_rows(ten):
    m = cox.cox_fit(ten, "tenure_days", "is_churned", ["first_day_burnout_ratio", "age"], penalizer=0.1)
    assert m.coef[0] == pytest.approx(3.397988, abs=1e-5)
    assert m.coef[1] == pytest.approx(-0.066263, abs=1e-6)
    assert m.se_coef[0] == pytest.approx(1.544989, abs=1e-5)
    assert m.se_coef[1] == pytest.approx(0.035638, abs=1e-6)
    assert m.log_likelihood == pytest.approx(-10.342828, abs=1e-6)
    assert m.log_likelihood_unpenalised == pytest.approx(-9.375078, abs=1e-6)
    assert m.null_log_likelihood == pytest.approx(-13.312653, abs=1e-6)
    assert -2 * m.log_likelihood + 2 * 2 == pytest.approx(24.685657, abs=1e-6)


def test_cox_rejects_constant_feature(spark):
    df = spark.createDataFrame([(1, 1, 3.0), (2, 0, 3.0), (3, 1, 3.0)], "t int, e int, x double")
    with pytest.raises(cox.FeatureError, match="x"):
        cox.cox_fit(df, "t", "e", ["x"])


def test_leukaemia_goldens(leukaemia):
    km = curves.kaplan_meier(leukaemia.filter("placebo = 0"), "weeks", "relapsed")
    surv = {r["t"]: r["survival"] for r in km.collect()}
    expected = [0.857143, 0.806723, 0.752941, 0.690196, 0.627451, 0.537815, 0.448179]
    for t, s in zip([6, 7, 10, 13, 16, 22, 23], expected):
        assert surv[t] == pytest.approx(s, abs=1e-6)
    placebo = {r["t"]: r["survival"] for r in curves.kaplan_meier(
        leukaemia.filter("placebo = 1"), "weeks", "relapsed").collect()}
    assert placebo[23] == 0.0
    lr = curves.logrank_test(leukaemia, "weeks", "relapsed", F.col("placebo") == 1).first()
    assert lr["chi2"] == pytest.approx(16.792941, abs=1e-5)
    assert lr["p_value"] == pytest.approx(4.168809e-05, rel=1e-5)
    m = cox.cox_fit(leukaemia, "weeks", "relapsed", ["placebo"], penalizer=0.0)
    assert m.coef[0] == pytest.approx(1.572125, abs=1e-5)
    assert m.se_coef[0] == pytest.approx(0.412397, abs=1e-5)
    assert m.log_likelihood_unpenalised == pytest.approx(-85.008425, abs=1e-5)
    r = cox.cox_fit(leukaemia, "weeks", "relapsed", ["placebo"], penalizer=0.1)
    assert r.coef[0] == pytest.approx(1.337211, abs=1e-5)
    assert r.se_coef[0] == pytest.approx(0.366934, abs=1e-5)
    assert -2 * r.log_likelihood + 2 == pytest.approx(174.273720, abs=1e-4)


def test_breslow_gradients_and_loss(ten):
    gh = {r["user_id"]: r for r in breslow.gradient_hessian(ten, "tenure_days", "is_churned").collect()}
    grads = [-0.8, -0.8, -0.55, -0.55, -0.383333, -0.183333, 0.066667, 1.066667, 1.066667, 1.066667]
    hess = [0.18, 0.18, 0.39875, 0.39875, 0.537639, 0.697639, 0.885139, 0.885139, 0.885139, 0.885139]
    for i in range(10):
        assert gh[i + 1]["grad"] == pytest.approx(grads[i], abs=1e-6)
        assert gh[i + 1]["hess"] == pytest.approx(hess[i], abs=1e-6)
    assert breslow.neg_log_partial_likelihood(ten, "tenure_days", "is_churned") == pytest.approx(1.935935, abs=1e-6)
    lm = ten.withColumn("m", F.log("risk"))
    assert breslow.neg_log_partial_likelihood(lm, "tenure_days", "is_churned", "m") == pytest.approx(1.487006, abs=1e-6)


def test_breslow_is_shift_invariant(ten):
    a = breslow.gradient_hessian(ten.withColumn("m", F.log("risk")), "tenure_days", "is_churned", "m")
    b = breslow.gradient_hessian(ten.withColumn("m", F.log("risk") + 300.0), "tenure_days", "is_churned", "m")
    ga = {r["user_id"]: (r["grad"], r["hess"]) for r in a.collect()}
    gb = {r["user_id"]: (r["grad"], r["hess"]) for r in b.collect()}
    for k in ga:
        assert ga[k] == pytest.approx(gb[k])


def brute_force_concordance(rows):
    conc = tied = comp = 0
    for ti, ei, ri in rows:
        if ei != 1:
            continue
        for tj, ej, rj in rows:
            if ti < tj or (ti == tj and ej == 0):
                comp += 1
                conc += ri > rj
                tied += ri == rj
    return conc, tied, comp


def test_closed_forms_of_the_efron_sums():
    cases = [(5.0, 5.0, 1), (7.5, 2.5, 3), (40.0, 40.0, 40), (1e7, 3.0, 2), (1e6, 9e5, 5000), (3.2, 1.1, 17)]
    s0, e0, d = (np.array(x, float) for x in zip(*cases))
    got = np.array(cox._efron_sums(s0, e0, d))
    for i, (s, e, n) in enumerate(cases):
        f = np.arange(n) / n
        phi = s - f * e
        wanted = [np.log(phi), 1 / phi, f / phi, 1 / phi**2, f / phi**2, f**2 / phi**2]
        # Each sum is used together with a power of the risk set or of the events.
        scale = [1, s, e, s * s, s * e, e * e]
        assert got[:, i] * scale == pytest.approx([w.sum() * x for w, x in zip(wanted, scale)], rel=1e-10, abs=1e-8)


def test_cox_sums_in_steps_equal_one_sum(spark, monkeypatch):
    frame = simulated(spark, n=400, ties=True).repartition(9)
    whole = cox.cox_fit(frame, "duration", "event", ["x1", "x2"])
    monkeypatch.setattr(cox, "SUMS_AT_ONCE", 2)
    steps = cox.cox_fit(frame, "duration", "event", ["x1", "x2"])
    assert steps.coef == pytest.approx(whole.coef, rel=1e-9)


def test_proportional_hazards_by_residuals_of_each_row(spark):
    rng = np.random.default_rng(8)
    rows = [(int(rng.integers(0, 12)), int(rng.random() < 0.7), float(rng.normal()), float(rng.normal())) for _ in range(60)]
    frame = spark.createDataFrame(rows, "t int, e int, a double, b double")
    model = cox.cox_fit(frame, "t", "e", ["a", "b"])
    found = {r["feature"]: (r["statistic"], r["p"]) for r in cox.proportional_hazards_test(frame, "t", "e", model).collect()}

    t, e = (np.array([r[i] for r in rows]) for i in (0, 1))
    z = (np.array([r[2:] for r in rows]) - model.means) / model.sds
    w = np.exp(z @ model.beta_z)
    churned = sorted(t[e == 1])
    u, squares = np.zeros(2), 0.0
    for i in np.flatnonzero(e):
        risk, tied = t >= t[i], (t == t[i]) & (e == 1)
        d = tied.sum()
        mean = sum((w[risk] @ z[risk] - k / d * (w[tied] @ z[tied])) / (w[risk].sum() - k / d * w[tied].sum()) for k in range(d)) / d
        g = np.mean([k for k, x in enumerate(churned) if x == t[i]]) - (len(churned) - 1) / 2
        u, squares = u + g * (z[i] - mean), squares + g * g
    cov = np.linalg.inv(model.penalised_information)
    for j, name in enumerate("ab"):
        wanted = len(churned) * (cov @ u)[j] ** 2 / (cov[j, j] * squares)
        assert found[name] == pytest.approx((wanted, math.erfc(math.sqrt(wanted / 2))))

    # Another unit changes nothing; events at a single duration say nothing.
    scaled = frame.withColumn("a", F.col("a") * 1000 + 5)
    again = cox.proportional_hazards_test(scaled, "t", "e", cox.cox_fit(scaled, "t", "e", ["a", "b"])).collect()
    assert {r["feature"]: r["statistic"] for r in again} == pytest.approx({k: v[0] for k, v in found.items()}, rel=1e-6)
    once = frame.withColumn("e", (F.col("t") == 3).cast("int"))
    assert {tuple(r) for r in cox.proportional_hazards_test(once, "t", "e", model).collect()} == {("a", None, None), ("b", None, None)}


def test_concordance_ten_rows(ten):
    r = concordance.concordance_index(ten, "tenure_days", "is_churned", "risk").first()
    assert (r["concordant"], r["tied"], r["comparable"]) == (35, 2, 40)
    assert r["c_index"] == pytest.approx(0.9)
    neg = concordance.concordance_index(ten.withColumn("risk", -F.col("risk")), "tenure_days", "is_churned",
                                        "risk").first()
    assert r["c_index"] + neg["c_index"] == pytest.approx(1.0)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_concordance_matches_brute_force_with_buckets(spark, seed):
    rng = np.random.default_rng(seed)
    n = 400
    t = rng.integers(0, 12, n)
    e = rng.integers(0, 2, n)
    risk = rng.integers(0, 25, n).astype(float)
    rows = list(zip(t.tolist(), e.tolist(), risk.tolist()))
    df = spark.createDataFrame(rows, "t int, e int, r double").repartition(5)
    got = concordance.concordance_counts(df, "t", "e", "r", rows_per_bucket=37).first()
    conc, tied, comp = brute_force_concordance(rows)
    assert (got["concordant"], got["tied"], got["comparable"]) == (conc, tied, comp)
    approx = concordance.approx_concordance_index(df, "t", "e", "r").first()["c_index"]
    assert approx == pytest.approx((conc + tied / 2) / comp, rel=3e-3)
    grid = concordance.concordance_counts(df, "t", "e", "r", approx=True, rows_per_bucket=10).first()
    assert (grid["concordant"] + grid["unknown"] / 2) / grid["comparable"] == pytest.approx((conc + tied / 2) / comp,
                                                                                        rel=3e-3)


def test_concordance_by_group(spark):
    rows = [(g, t, e, r) for g in (0, 1) for t, e, r in
            [(1, 1, 3.0), (2, 1, 2.0), (3, 0, 1.0), (4, 1, 5.0 if g else 0.5)]]
    df = spark.createDataFrame(rows, "g int, t int, e int, r double")
    out = {r["g"]: r["c_index"] for r in concordance.concordance_index(df, "t", "e", "r", by=["g"]).collect()}
    for g in (0, 1):
        sub = [(t, e, r) for gg, t, e, r in rows if gg == g]
        c, ti, cp = brute_force_concordance(sub)
        assert out[g] == pytest.approx((c + ti / 2) / cp)


def test_exact_median_refinement(spark):
    vals = [1.0, 2.0, 4.0, 10.0, 999.0]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "user_id long, cart_add_velocity_mean double")
    assert prepare.sentinel_median(df) == 3.0
    rng = np.random.default_rng(7)
    x = rng.normal(size=5001).round(3)
    big = spark.createDataFrame([(float(v),) for v in x], "v double")
    from churnlens.operators.quantiles import kth_smallest

    got = kth_smallest(big, "v", [1, 2500, 2501, 5001])
    s = np.sort(x)
    assert [got[k] for k in (1, 2500, 2501, 5001)] == [s[0], s[2499], s[2500], s[5000]]


def test_median_between_two_heavily_repeated_values(spark):
    df = spark.range(4000).select((F.when(F.col("id") < 2000, 3.0).otherwise(8.0)).alias("v"))
    assert quantiles.exact_median(df, "v") == 5.5


def test_approximate_concordance_with_two_heavy_neighbouring_scores(spark):
    # Score 2 churns first, score 1 later; a few others lie around them.
    rows = [(1, 1, 2.0)] * 500 + [(5, 1, 1.0)] * 500 + [(3, 1, i / 100) for i in range(100)]
    df = spark.createDataFrame(rows, "t int, e int, r double")
    exact = concordance.concordance_index(df, "t", "e", "r").first()["c_index"]
    assert concordance.approx_concordance_index(df, "t", "e", "r").first()["c_index"] == pytest.approx(exact, rel=3e-3)


def test_split_quotas_and_folds(spark):
    rows = [(i, int(i % 3 == 0)) for i in range(1, 1001)]
    df = spark.createDataFrame(rows, "user_id long, is_churned int")
    sp = prepare.stratified_split(df).toPandas()
    assert (sp["split"] == "test").sum() == 200
    by = sp.groupby(["is_churned", "split"]).size()
    assert by[(1, "test")] + by[(0, "test")] == 200
    assert abs(by[(1, "test")] - 200 * 333 / 1000) <= 1
    folds = prepare.stratified_folds(df).toPandas()
    sizes = folds.groupby(["is_churned", "fold"]).size()
    for s in (0, 1):
        assert sizes[s].max() - sizes[s].min() <= 1


def test_ten_row_split(ten):
    sp = {r["user_id"]: r["split"] for r in prepare.stratified_split(ten).collect()}
    assert sorted(k for k, v in sp.items() if v == "test") == [5, 8]


def simulated(spark, n=5000, seed=11, ties=False):
    """Exponential survival times with log-hazard 0.8·x1 - 0.5·x2 and uniform censoring."""
    rng = np.random.default_rng(seed)
    x1, x2, noise = rng.normal(size=n), rng.normal(size=n), rng.normal(size=n)
    t = np.floor(rng.exponential(1 / (0.01 * np.exp(0.8 * x1 - 0.5 * x2)))).astype(int)
    c = rng.integers(0, 300, n)
    d = (t <= c).astype(int)
    dur = np.minimum(t, c)
    if ties:
        dur[: n // 2], d[: n // 2] = 0, 1
    rows = [(i, float(a), float(b), float(z), int(u), int(v)) for i, (a, b, z, u, v) in
            enumerate(zip(x1, x2, noise, dur, d))]
    return spark.createDataFrame(rows, "id long, x1 double, x2 double, noise double, duration int, event int")


def test_cox_recovers_known_coefficients(spark):
    df = simulated(spark).repartition(4)
    m = cox.cox_fit(df, "duration", "event", ["x1", "x2", "noise"], penalizer=0.0)
    for got, se, want in zip(m.coef, m.se_coef, [0.8, -0.5, 0.0]):
        assert abs(got - want) < 3 * se


def test_estimators_stay_finite_with_heavy_ties_at_zero(spark):
    df = simulated(spark, n=2000, ties=True).repartition(3)
    m = cox.cox_fit(df, "duration", "event", ["x1", "x2"], penalizer=0.1)
    assert np.all(np.isfinite(m.coef)) and np.all(np.isfinite(m.se_coef))
    km = curves.kaplan_meier(df, "duration", "event").collect()
    assert all(0 <= r["lower"] <= r["survival"] <= r["upper"] <= 1 for r in km)
    surv = [r["survival"] for r in sorted(km, key=lambda r: r["t"])]
    assert all(a >= b for a, b in zip(surv, surv[1:]))
    loss = breslow.neg_log_partial_likelihood(df, "duration", "event")
    assert np.isfinite(loss)
    c = concordance.c_index_value(df.withColumn("r", F.col("x1")), "duration", "event", "r")
    assert 0.5 < c < 1.0
