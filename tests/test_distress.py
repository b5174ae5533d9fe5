"""Distress features, rule labels, the split, the forest and its explanations."""

import os
import tempfile

import pytest

from helpers import panel_row
from pyspark.sql import functions as F

from quarterlens.operators import distress as L
from quarterlens.rules.concepts import KPIS


def _row(name, period, **kw):
    base = {k: 1.0 for k in KPIS}
    base.update(company_name=name, report_period=period, **kw)
    return base


def test_features_defaults(spark):
    p = panel_row(spark, [_row("A", "2023-03-31", total_assets=0.0, equity=None, payables=None, revenue=None)])
    f = L.distress_features(p).first()
    assert (f.debt_to_assets, f.operating_margin, f.equity_multiplier, f.receivables_to_payables) == (0, 0, 1, 0)


@pytest.mark.parametrize("equity_assets,expected", [(1.8 / 1.4, 1), (3.0 / 1.4, 1), (3.1 / 1.4, 0), (1.7 / 1.4, 2)])
def test_label_boundaries(spark, equity_assets, expected):
    # Only the equity term is non-zero: z = 1.4 × equity / assets.
    row = {k: None for k in KPIS}
    row.update(company_name="A", report_period="2023-03-31", total_assets=1.0, equity=equity_assets,
               total_liabilities=None)
    z = L.risk_labels(panel_row(spark, [row])).first()
    assert z.risk_label == expected


def test_empty_row_scores_zero_and_is_high(spark):
    row = {k: None for k in KPIS}
    row.update(company_name="A", report_period="2023-03-31")
    r = L.risk_labels(panel_row(spark, [row])).first()
    assert r.z_score == 0 and r.risk_label == 2


def test_negative_equity_is_high(spark):
    r = L.risk_labels(panel_row(spark, [_row("A", "2023-03-31", equity=-1.0, total_assets=1.0,
                                             revenue=10.0)])).first()
    assert r.risk_label == 2


def test_split_quotas_and_stability(spark):
    rows = [_row(f"C{i}", "2023-03-31", equity=float(i % 3 == 0) - 0.5) for i in range(301)]
    lab = L.labelled_rows(panel_row(spark, rows))
    s1 = {(r.company_name, r.split) for r in L.stratified_split(lab, 42).collect()}
    s2 = {(r.company_name, r.split) for r in L.stratified_split(lab.repartition(7), 42).collect()}
    assert s1 == s2
    per = L.stratified_split(lab, 42).groupBy("risk_label").pivot("split").count().collect()
    for r in per:
        n = (r["test"] or 0) + (r["train"] or 0)
        assert abs((r["test"] or 0) - round(0.2 * n)) <= 1
    s3 = {(r.company_name, r.split) for r in L.stratified_split(lab, 7).collect()}
    assert s3 != s1


def test_exact_median_matches_sort(spark):
    import random

    random.seed(3)
    values = [random.choice([0.0, 0.0, 1.5, random.random()]) for _ in range(2001)] + [5.0] * 3
    df = spark.createDataFrame([("f", v) for v in values], "feature string, value double")
    got = L.exact_medians(df, accuracy=100).first().median
    s = sorted(values)
    n = len(s)
    assert got == pytest.approx((s[(n - 1) // 2] + s[n // 2]) / 2)


def test_forest_round_trip(spark, sf001):
    from quarterlens.plans.panel_jobs import build_panel

    split = L.stratified_split(L.labelled_rows(build_panel(spark, sf001)))
    path = os.path.join(tempfile.mkdtemp(prefix="model-"), "m")
    trained = L.fit_distress_model(split)
    L.save_model(spark, trained, path)
    imp = L.model_importances(spark, trained)
    vals = [r.importance for r in imp.orderBy("position").collect()]
    assert len(vals) == 8 and all(v >= 0 for v in vals) and abs(sum(vals) - 1) < 1e-9
    model, feats, classes = L.load_model(spark, path)
    assert feats == L.FEATURES and classes == L.CLASS_NAMES
    feats_df = spark.createDataFrame([("X", None, 0.45, 0.15, 0.08, 0.8, 1.8, 0.01, 1.2, 0.25)],
                                     "company_name string, report_period date, " + ", ".join(
                                         f"{f} double" for f in L.FEATURES))
    s = L.score_distress(feats_df, model).first()
    assert s.predicted_label in (0, 1, 2) and abs(s.prob_low + s.prob_medium + s.prob_high - 1) < 1e-9
    rep = {r.row_name: r for r in L.evaluate_distress_model(split, model).collect()}
    test_rows = split.filter("split = 'test'")
    majority = test_rows.groupBy("risk_label").count().agg({"count": "max"}).first()[0] / test_rows.count()
    assert rep["accuracy"].precision > majority
    assert L.score_distress(feats_df, None).count() == 0


def test_training_rows_are_dealt_by_their_number(spark, monkeypatch):
    seen = []

    class Pipeline:
        def fit(self, rows):
            seen.extend(rows.rdd.glom().map(len).collect())

    monkeypatch.setattr(L, "_pipeline", Pipeline)
    monkeypatch.setattr(L, "TRAINING_ROWS_PER_TASK", 30)
    features = [F.lit(0.5).alias(f) for f in L.FEATURES]
    L.fit_forecast(spark.range(100, numPartitions=20).select(*features, F.lit(1).alias("later_label")))
    assert len(seen) == 4 and sum(seen) == 100 and max(seen) <= 40


def test_class_weights_balance_the_training_rows(spark):
    rows = [(0, "train")] * 6 + [(0, "test")] * 2 + [(1, "train")] * 3 + [(2, "train"), (2, "test")]
    found = L.class_balance(spark.createDataFrame(rows, "risk_label long, split string")).collect()
    assert {tuple(r) for r in found} == {(0, 8, 6, 10 / 18), (1, 3, 3, 10 / 9), (2, 2, 1, 10 / 3)}


def test_serving_features_take_the_latest_filing_and_one_for_missing_bases(spark):
    old, new = "2022-12-31", "2023-03-31"
    figures = {"total_assets": 8.0, "total_liabilities": 4.0, "equity": 2.0, "revenue": 16.0, "operating_income": 4.0,
               "net_income": 2.0, "operating_cash_flow": 1.0, "receivables": 3.0, "payables": 2.0}
    rows = [
        {"company_name": "A", "report_period": old, "total_assets": 99.0},
        {"company_name": "A", "report_period": new, **figures},
        {"company_name": "B", "report_period": new, "total_assets": 0.0, "equity": 5.0, "net_income": 3.0, "receivables": 7.0,
         "payables": 0.0},
    ]
    found = {r[0]: tuple(r)[2:] for r in L.serving_features(panel_row(spark, rows)).collect()}
    assert found == {"A": (0.5, 0.25, 0.25, 2.0, 4.0, 0.125, 1.5, 0.25), "B": (1.0, 0.0, 3.0, 1.0, 0.2, 3.0, 0.0, 0.0)}


def test_contributions_follow_direction_importance_and_size(spark):
    features = ", ".join(f"{f} double" for f in L.FEATURES)
    serving = spark.createDataFrame([("A", None, *[3.0] * 7, -7.0)], f"company_name string, report_period date, {features}")
    baselines = spark.createDataFrame([(f, 1.0, 2.0) for f in L.FEATURES], "feature string, median double, std_dev double")
    weights = [0.25, 0.125, 0.0, 0.125, 0.25, 0.0625, 0.0625, 0.125]
    importances = [(f, k, w) for k, (f, w) in enumerate(zip(L.FEATURES, weights, strict=True), 1)]
    importances = spark.createDataFrame(importances, "feature string, position long, importance double")
    contributions = L.risk_contributions(serving, baselines, importances)
    # More debt, leverage or accruals than usual speak for distress; the others, when high, against it.
    assert [(r["order"], r["feature"], r["deviation"], r["contribution"]) for r in contributions.orderBy("order").collect()] == [
        (1, "roa", 1.0, 0.0),
        (2, "sloan_ratio", 1.0, 0.0625),
        (3, "receivables_to_payables", 1.0, -0.0625),
        (4, "operating_margin", 1.0, -0.125),
        (5, "asset_turnover", 1.0, -0.125),
        (6, "debt_to_assets", 1.0, 0.25),
        (7, "equity_multiplier", 1.0, 0.25),
        (8, "cash_flow_to_debt", -4.0, 0.5),
    ]
    scores = spark.createDataFrame(
        [("A", None, "High", 0.75), ("B", None, "Low", 0.25)],
        "company_name string, report_period date, risk_name string, prob_high double",
    )
    told = {tuple(r)[0]: tuple(r)[2:] for r in L.explain_latest_risk(scores, contributions).collect()}
    assert told == {"A": ("High", 0.75, "cash_flow_to_debt", 0.5), "B": ("Low", 0.25, None, None)}
