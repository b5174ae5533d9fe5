"""Distress-model jobs: labels, split, training, scoring and explanations."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarterlens.functions.columns import quarter_label
from quarterlens.operators import distress as L
from quarterlens.operators.market import market_metrics, quarter_calendar
from quarterlens.plans.panel_jobs import analysable, panel
from quarterlens.plans.store import Store, input_signature, store_of

REFERENCE_ROWS = 100


def distress_features(spark: SparkSession, folder: str) -> DataFrame:
    return L.distress_features(panel(spark, folder))


def altman_z_score(spark: SparkSession, folder: str) -> DataFrame:
    return L.altman_z_score(panel(spark, folder))


def risk_labels(spark: SparkSession, folder: str) -> DataFrame:
    return L.risk_labels(panel(spark, folder))


def split_rows(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Labelled panel rows with their features and train/test split."""
    return L.stratified_split(L.labelled_rows(panel(spark, folder)), seed)


def stratified_split(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    return split_rows(spark, folder, seed).select("company_name", "report_period", "risk_label", "split")


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    return L.class_balance(split_rows(spark, folder))


def distress_model(spark: SparkSession, store: Store, split: DataFrame, key: str) -> tuple[PipelineModel, list[dict]]:
    """Train and store a model with its record; returns it as read back, and the changes to commit.

    The record holds the evaluation on the test rows, and the scores of the first
    ``REFERENCE_ROWS`` of them as the model gave them before it was stored. A
    model that scores these differently once it is read back is an error.
    """
    model = L.fit_distress_model(split)
    folder = store.new_folder("distress_model")
    L.save_model(spark, model, f"{store.root}/{folder}")
    some = split.where("split = 'test'").orderBy("company_name", "report_period").limit(REFERENCE_ROWS)
    reference = store.write("distress_model_reference", L.score_distress(some, model), key)
    loaded = L.load_model(spark, f"{store.root}/{folder}")[0]
    changed = L.changed_predictions(store.open(reference), L.score_distress(some, loaded))
    if changed:
        raise RuntimeError(f"the stored distress model scores {changed} reference rows differently")
    evaluation = store.write("distress_model_evaluation", L.evaluate_distress_model(split, loaded), key)
    return loaded, [{"distress_model": {"path": folder, "key": key}}, reference, evaluation]


def train_distress_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the training split, store the model with its record, return importances.

    The new model goes live together with its evaluation and reference scores.
    """
    store = store_of(spark, folder)
    model, changes = distress_model(spark, store, split_rows(spark, folder), input_signature(spark, folder))
    store.commit(*changes)
    return L.model_importances(spark, model)


def stored_model(spark: SparkSession, folder: str) -> PipelineModel:
    """The live model for this folder; trained first when absent or built from older inputs."""
    store = store_of(spark, folder)
    if store.live().get("distress_model", {}).get("key") != input_signature(spark, folder):
        train_distress_model(spark, folder)
    return L.load_model(spark, f"{store.root}/{store.live()['distress_model']['path']}")[0]


def evaluate_distress_model(spark: SparkSession, folder: str) -> DataFrame:
    return L.evaluate_distress_model(split_rows(spark, folder), stored_model(spark, folder))


def serving_features(spark: SparkSession, folder: str) -> DataFrame:
    return L.serving_features(analysable(spark, folder))


def score_distress(spark: SparkSession, folder: str, features: DataFrame | None = None) -> DataFrame:
    rows = features if features is not None else serving_features(spark, folder)
    return L.score_distress(rows, stored_model(spark, folder))


def score_latest_filings(spark: SparkSession, folder: str) -> DataFrame:
    return L.score_distress(serving_features(spark, folder), stored_model(spark, folder))


def score_panel_history(spark: SparkSession, folder: str) -> DataFrame:
    return L.score_distress(distress_features(spark, folder), stored_model(spark, folder))


def feature_baselines(spark: SparkSession, folder: str) -> DataFrame:
    return L.feature_baselines(analysable(spark, folder))


def approx_feature_baselines(spark: SparkSession, folder: str) -> DataFrame:
    return L.approx_feature_baselines(analysable(spark, folder))


def importances(spark: SparkSession, folder: str) -> DataFrame:
    model = stored_model(spark, folder)
    return L.model_importances(spark, model)


def risk_contributions(spark: SparkSession, folder: str) -> DataFrame:
    return L.risk_contributions(
        serving_features(spark, folder), feature_baselines(spark, folder), importances(spark, folder)
    )


def explain_latest_risk(spark: SparkSession, folder: str) -> DataFrame:
    return L.explain_latest_risk(score_latest_filings(spark, folder), risk_contributions(spark, folder))


def prediction_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Share of panel rows whose predicted class equals the rule label, and the majority share."""
    labels = risk_labels(spark, folder)
    j = L.score_distress(split_rows(spark, folder), stored_model(spark, folder), keys=["risk_label"])
    per = labels.groupBy("risk_label").agg(F.count(F.lit(1)).alias("n"))
    total = labels.agg(F.count(F.lit(1))).scalar()
    return j.agg(F.avg((F.col("predicted_label") == F.col("risk_label")).cast("double")).alias("agreement")).select(
        "agreement", (per.agg(F.max("n")).scalar() / total).alias("majority_share")
    )


def forecast_distress(spark: SparkSession, folder: str) -> DataFrame:
    """Each company's distress class a year after its latest panel row.

    The model learns from pairs of a company's rows a year apart. Pairs that end
    in the last four calendar quarters test it; all earlier ones train it. Model
    and accuracy are stored together. Without training pairs there are no rows.
    """
    store, key = store_of(spark, folder), input_signature(spark, folder)
    rows = L.year_ahead_pairs(L.labelled_rows(panel(spark, folder))).checkpoint()
    calendar = quarter_calendar(market_metrics(analysable(spark, folder)))
    first_test = calendar.where("in_trailing").agg(F.min("quarter_label")).first()[0]
    pairs = rows.where("later_label is not null")
    testing = F.coalesce(quarter_label("later_period") >= F.lit(first_test), F.lit(False))
    train, test = pairs.where(~testing), pairs.where(testing)
    latest = rows.withColumn("place", F.row_number().over(Window.partitionBy("company_name").orderBy(F.desc("report_period"))))
    latest, keys = latest.where("place = 1"), ["company_name", "report_period", "risk_label"]
    if train.isEmpty():
        return L.score_distress(latest, None, keys).drop("risk_name")
    model, path = L.fit_forecast(train), store.new_folder("forecast_model")
    L.save_model(spark, model, f"{store.root}/{path}")
    accuracy = store.write("forecast_accuracy", L.forecast_accuracy(test, model), key)
    store.commit({"forecast_model": {"path": path, "key": key}}, accuracy)
    return L.score_distress(latest, model, keys).drop("risk_name")
