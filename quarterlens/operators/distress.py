"""Financial distress model: features, rule labels, a random forest and its explanations.

The labels are a rule (a modified Altman Z-score plus equity and cash-loss
tests) and the forest learns to reproduce it from eight ratios. Training
runs on MLlib across executors; the stored model is a ``PipelineModel``
plus a small metadata table of feature and class names.
"""

from __future__ import annotations

import json

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarterlens.functions.columns import div, one_if_missing
from quarterlens.functions.tasks import task_count
from quarterlens.operators.company import latest_rows
from quarterlens.operators.coverage import zero_fill
from quarterlens.sources.files import create_text, exists, read_text

FEATURES = [
    "debt_to_assets",
    "operating_margin",
    "roa",
    "asset_turnover",
    "equity_multiplier",
    "sloan_ratio",
    "receivables_to_payables",
    "cash_flow_to_debt",
]
CLASS_NAMES = ["Low Risk", "Medium Risk", "High Risk"]

# +1 when a higher value pushes toward distress, −1 when it pushes away.
DIRECTIONS = {
    "debt_to_assets": 1,
    "operating_margin": -1,
    "roa": -1,
    "asset_turnover": -1,
    "equity_multiplier": 1,
    "sloan_ratio": 1,
    "receivables_to_payables": -1,
    "cash_flow_to_debt": -1,
}

FOREST = {"numTrees": 100, "maxDepth": 12, "seed": 42, "featureSubsetStrategy": "sqrt"}

# Each task of a training pass sends statistics of every tree node, however few rows it has.
TRAINING_ROWS_PER_TASK = 50_000


# ---------------------------------------------------------------- features and labels


def _ratio(num: Column, den: str, default: float) -> Column:
    return F.coalesce(div(num, den), F.lit(default))


def feature_columns() -> list[Column]:
    """The eight model ratios; an undefined ratio is 0, an undefined multiplier 1."""
    c = F.col
    return [
        _ratio(c("total_liabilities"), "total_assets", 0.0).alias("debt_to_assets"),
        _ratio(c("operating_income"), "revenue", 0.0).alias("operating_margin"),
        _ratio(c("net_income"), "total_assets", 0.0).alias("roa"),
        _ratio(c("revenue"), "total_assets", 0.0).alias("asset_turnover"),
        _ratio(c("total_assets"), "equity", 1.0).alias("equity_multiplier"),
        _ratio(c("net_income") - c("operating_cash_flow"), "total_assets", 0.0).alias("sloan_ratio"),
        _ratio(c("receivables"), "payables", 0.0).alias("receivables_to_payables"),
        _ratio(c("operating_cash_flow"), "total_liabilities", 0.0).alias("cash_flow_to_debt"),
    ]


def distress_features(panel: DataFrame) -> DataFrame:
    """Eight ratios for every panel row, after zero-filling the working-capital items."""
    return zero_fill(panel).select("company_name", "report_period", *feature_columns())


def z_score_column() -> Column:
    c = F.col

    def term(weight: float, num: Column, den: str) -> Column:
        return F.coalesce(div(num, den), F.lit(0.0)) * weight

    wc = c("receivables") + c("inventory") - c("payables")
    return (
        term(1.2, wc, "total_assets")
        + term(1.4, c("equity"), "total_assets")
        + term(3.3, c("operating_income"), "total_assets")
        + term(0.6, c("equity"), "total_liabilities")
        + term(0.999, c("revenue"), "total_assets")
    )


def altman_z_score(panel: DataFrame) -> DataFrame:
    return zero_fill(panel).select("company_name", "report_period", z_score_column().alias("z_score"))


def risk_label_column(z: Column) -> Column:
    c = F.col
    high = (z < 1.8) | (c("equity") <= 0) | ((c("net_income") < 0) & (c("operating_cash_flow") < 0))
    return (
        F.when(F.coalesce(high, F.lit(False)), F.lit(2))
        .when(z <= 3.0, F.lit(1))
        .otherwise(F.lit(0))
        .cast("bigint")
    )


def labelled_rows(panel: DataFrame) -> DataFrame:
    """Panel rows with z_score, risk_label and the eight features."""
    filled = zero_fill(panel)
    z = z_score_column()
    return filled.select(
        "company_name", "report_period", z.alias("z_score"), risk_label_column(z).alias("risk_label"),
        *feature_columns(),
    )


def risk_labels(panel: DataFrame) -> DataFrame:
    return labelled_rows(panel).select("company_name", "report_period", "z_score", "risk_label")


# ---------------------------------------------------------------- split and balance


def stratified_split(labelled: DataFrame, seed: int = 42, test_fraction: float = 0.2, buckets: int = 1024) -> DataFrame:
    """Seeded split keeping each class's share: round(test_fraction × n) test rows per class.

    Rows get a seeded hash of their key (company_name, report_period) and fall
    into one of ``buckets`` hash buckets. Per-class bucket counts (a bounded
    table of classes × buckets) give each bucket's cumulative offset, so whole
    buckets below the quota go to test and above it to train without any
    sort; only rows of the single boundary bucket per class are ranked.
    """
    h = F.xxhash64(F.lit(seed), F.col("company_name"), F.col("report_period"))
    rows = labelled.withColumn("_h", h).withColumn("_b", F.pmod(F.col("_h"), F.lit(buckets)))
    counts = rows.groupBy("risk_label", "_b").agg(F.count(F.lit(1)).alias("_cnt"))
    by_bucket = Window.partitionBy("risk_label").orderBy("_b")
    counts = counts.select(
        "risk_label",
        "_b",
        "_cnt",
        F.coalesce(
            F.sum("_cnt").over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_before"),
        F.round(F.sum("_cnt").over(Window.partitionBy("risk_label")) * test_fraction).alias("_quota"),
    )
    tagged = rows.join(F.broadcast(counts), ["risk_label", "_b"])
    below = F.col("_before") + F.col("_cnt") <= F.col("_quota")
    above = F.col("_before") >= F.col("_quota")
    settled = tagged.filter(below | above).withColumn("_test", below)
    edge = tagged.filter(~(below | above))
    rank_w = Window.partitionBy("risk_label", "_b").orderBy("_h", "company_name", "report_period")
    edge = edge.withColumn("_test", F.col("_before") + F.row_number().over(rank_w) <= F.col("_quota"))
    out = settled.unionByName(edge)
    keep = [c for c in labelled.columns]
    return out.select(*keep, F.when(F.col("_test"), F.lit("test")).otherwise(F.lit("train")).alias("split"))


def class_balance(split: DataFrame) -> DataFrame:
    """Rows and training rows per class, with weight = training rows / (3 × class training rows)."""
    per = split.groupBy("risk_label").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("split") == "train").alias("train_rows")
    )
    total_train = split.filter(F.col("split") == "train").agg(F.count(F.lit(1))).scalar()
    return per.select(
        "risk_label",
        "rows",
        "train_rows",
        div(total_train.cast("double"), F.col("train_rows") * F.lit(len(CLASS_NAMES))).alias("weight"),
    )


# ---------------------------------------------------------------- model


def _pipeline() -> Pipeline:
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(
        labelCol="label", featuresCol="features", weightCol="weight", maxBins=128, **FOREST
    )
    return Pipeline(stages=[assembler, forest])


def _fit(train: DataFrame) -> PipelineModel:
    """Fit the forest on rows with features, ``label`` and ``weight``.

    They are checkpointed first, so that the forest's repeated passes read a
    materialised table instead of recomputing the consolidation lineage. Rows for
    more than one task are then dealt evenly.
    """
    rows = train.checkpoint()
    tasks = task_count(rows, TRAINING_ROWS_PER_TASK)
    return _pipeline().fit(rows.repartition(tasks) if tasks > 1 else rows)


def fit_distress_model(split: DataFrame) -> PipelineModel:
    """Fit the forest on the training rows of ``split`` (features, risk_label and split columns)."""
    balance = class_balance(split).select("risk_label", "weight")
    train = (
        split.filter(F.col("split") == "train")
        .join(F.broadcast(balance), "risk_label")
        .select(*FEATURES, F.col("risk_label").cast("double").alias("label"), "weight")
    )
    return _fit(train)


def year_ahead_pairs(labelled: DataFrame) -> DataFrame:
    """Labelled panel rows with what became of the company: ``later_label`` and ``later_period``.

    The later row is 350 to 380 days on, the latest if there are several; both are NULL without one.
    """
    ahead = Window.partitionBy("company_name").orderBy(F.unix_date("report_period")).rangeBetween(350, 380)
    later = F.last(F.struct("report_period", "risk_label")).over(ahead)
    rows = labelled.where("company_name is not null and report_period is not null").withColumn("later", later)
    return rows.withColumns({"later_label": F.col("later.risk_label"), "later_period": F.col("later.report_period")}).drop("later")


def fit_forecast(pairs: DataFrame) -> PipelineModel:
    """A forest that learns the later label from the earlier row's features."""
    train = pairs.select(*FEATURES, F.col("later_label").cast("double").alias("label"), F.lit(1.0).alias("weight"))
    return _fit(train)


def forecast_accuracy(test: DataFrame, model: PipelineModel) -> DataFrame:
    """Share of test pairs whose later label the model names, next to expecting no change and the commonest label."""
    scored = score_distress(test, model, keys=["risk_label", "later_label"])
    right = lambda c: F.avg((F.col(c) == F.col("later_label")).cast("double"))
    labels = [F.avg((F.col("later_label") == label).cast("double")) for label in range(len(CLASS_NAMES))]
    return scored.agg(
        F.count("*").alias("pairs"),
        right("predicted_label").alias("accuracy"),
        right("risk_label").alias("no_change_accuracy"),
        F.greatest(*labels).alias("majority_share"),
    )


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Store the pipeline and its metadata under a new folder ``path`` (never over an existing one)."""
    model.write().save(f"{path}/pipeline")
    meta = json.dumps({"feature_names": FEATURES, "class_names": CLASS_NAMES})
    create_text(spark, f"{path}/metadata.json", meta)


def load_model(spark: SparkSession, path: str) -> tuple[PipelineModel, list[str], list[str]] | None:
    """The stored model with its feature and class names, or None when nothing is stored."""
    if not exists(spark, f"{path}/metadata.json"):
        return None
    meta = json.loads(read_text(spark, f"{path}/metadata.json"))
    return PipelineModel.load(f"{path}/pipeline"), meta["feature_names"], meta["class_names"]


def changed_predictions(before: DataFrame, after: DataFrame) -> int:
    """Rows (with repeats) of two sets of scores that aren't in both."""
    return before.exceptAll(after).count() + after.exceptAll(before).count()


def model_importances(spark: SparkSession, model: PipelineModel) -> DataFrame:
    importances = model.stages[-1].featureImportances.toArray().tolist()
    rows = [(f, i, float(v)) for i, (f, v) in enumerate(zip(FEATURES, importances))]
    return spark.createDataFrame(rows, "feature string, position bigint, importance double")


def score_distress(features: DataFrame, model: PipelineModel | None, keys: list[str] | None = None) -> DataFrame:
    """Class probabilities and label for feature rows; no model gives no rows."""
    keys = keys or ["company_name", "report_period"]
    out_schema = ", ".join(
        [f"{k} {features.schema[k].dataType.simpleString()}" for k in keys]
        + ["prob_low double", "prob_medium double", "prob_high double", "predicted_label bigint", "risk_name string"]
    )
    if model is None:
        return features.sparkSession.createDataFrame([], out_schema)
    scored = model.transform(features.select(*keys, *FEATURES))
    p = vector_to_array("probability")
    probs = scored.select(*keys, p.alias("_p"))
    label = (F.array_position(F.col("_p"), F.array_max(F.col("_p"))) - 1).cast("bigint")
    names = F.array(*[F.lit(n) for n in CLASS_NAMES])
    return probs.select(
        *keys,
        # A class that no training row had has no place in the array.
        *[F.coalesce(F.get("_p", F.lit(i)), F.lit(0.0)).alias(c) for i, c in enumerate(("prob_low", "prob_medium", "prob_high"))],
        label.alias("predicted_label"),
    ).withColumn("risk_name", F.element_at(names, F.col("predicted_label").cast("int") + 1))


def evaluate_distress_model(split: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Accuracy and per-class precision, recall, F1 and support on the test split."""
    test = split.filter(F.col("split") == "test")
    pairs = score_distress(test, model, keys=["risk_label"])
    conf = pairs.groupBy("risk_label", "predicted_label").agg(F.count(F.lit(1)).alias("n"))
    aggs = []
    for c in range(len(CLASS_NAMES)):
        aggs += [
            F.sum(F.when((F.col("risk_label") == c) & (F.col("predicted_label") == c), F.col("n"))).alias(f"tp{c}"),
            F.sum(F.when(F.col("predicted_label") == c, F.col("n"))).alias(f"pred{c}"),
            F.sum(F.when(F.col("risk_label") == c, F.col("n"))).alias(f"sup{c}"),
        ]
    aggs.append(F.sum("n").alias("total"))
    t = conf.agg(*aggs)
    z = F.lit(0.0)
    structs = []
    for c, name in enumerate(CLASS_NAMES):
        tp = F.coalesce(F.col(f"tp{c}"), F.lit(0)).cast("double")
        pred = F.coalesce(F.col(f"pred{c}"), F.lit(0)).cast("double")
        sup = F.coalesce(F.col(f"sup{c}"), F.lit(0))
        prec = F.coalesce(div(tp, pred), z)
        rec = F.coalesce(div(tp, sup.cast("double")), z)
        f1 = F.coalesce(div(prec * rec * 2, prec + rec), z)
        structs.append((name, prec, rec, f1, sup))
    total = F.coalesce(F.col("total"), F.lit(0))
    acc = F.coalesce(div(sum((F.coalesce(F.col(f"tp{c}"), F.lit(0)) for c in range(3)), F.lit(0)).cast("double"),
                         total.cast("double")), z)
    k = float(len(CLASS_NAMES))
    macro = [sum((s[i] for s in structs), z) / k for i in (1, 2, 3)]
    weighted = [
        F.coalesce(div(sum((s[i] * s[4] for s in structs), z), total.cast("double")), z) for i in (1, 2, 3)
    ]
    rows = [F.struct(F.lit(n).alias("row_name"), p.alias("precision"), r.alias("recall"), f.alias("f1"),
                     s.cast("bigint").alias("support")) for n, p, r, f, s in structs]
    rows.append(F.struct(F.lit("macro avg").alias("row_name"), macro[0].alias("precision"), macro[1].alias("recall"),
                         macro[2].alias("f1"), total.cast("bigint").alias("support")))
    rows.append(F.struct(F.lit("weighted avg").alias("row_name"), weighted[0].alias("precision"),
                         weighted[1].alias("recall"), weighted[2].alias("f1"), total.cast("bigint").alias("support")))
    rows.append(F.struct(F.lit("accuracy").alias("row_name"), acc.alias("precision"), acc.alias("recall"),
                         acc.alias("f1"), total.cast("bigint").alias("support")))
    return t.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


# ---------------------------------------------------------------- serving and explanations


def serving_feature_columns() -> list[Column]:
    """Ratios as the company page computes them: base figures of 0 or NULL become 1."""
    a, e, r, lia = (one_if_missing(x) for x in ("total_assets", "equity", "revenue", "total_liabilities"))

    def z(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0.0))

    ni, ocf, oi, rec, pay = z("net_income"), z("operating_cash_flow"), z("operating_income"), z("receivables"), z(
        "payables"
    )
    return [
        (lia / a).alias("debt_to_assets"),
        (oi / r).alias("operating_margin"),
        (ni / a).alias("roa"),
        (r / a).alias("asset_turnover"),
        (a / e).alias("equity_multiplier"),
        ((ni - ocf) / a).alias("sloan_ratio"),
        F.coalesce(div(rec, pay), F.lit(0.0)).alias("receivables_to_payables"),
        (ocf / lia).alias("cash_flow_to_debt"),
    ]


def serving_features(analysable: DataFrame) -> DataFrame:
    return latest_rows(analysable).select("company_name", "report_period", *serving_feature_columns())


def _feature_long(df: DataFrame) -> DataFrame:
    return df.select(*FEATURES).unpivot([], FEATURES, "feature", "value")


def exact_medians(long: DataFrame, accuracy: int = 100000) -> DataFrame:
    """Exact median of ``value`` per ``feature`` without gathering a feature in one task.

    A quantile sketch (rank error at most n / accuracy) brackets the two
    middle ranks in a narrow value band; rows below the band are counted,
    rows inside it are collapsed to (value, count) pairs, and a running count
    over that small set finds the middle values exactly.
    """
    eps = 5.0 / accuracy
    stats = long.groupBy("feature").agg(
        F.count("value").alias("n"),
        F.percentile_approx("value", [max(0.0, 0.5 - eps), min(1.0, 0.5 + eps)], accuracy).alias("_band"),
    )
    stats = stats.select(
        "feature",
        "n",
        F.col("_band")[0].alias("_lo"),
        F.col("_band")[1].alias("_hi"),
        ((F.col("n") + 1) / 2).cast("bigint").alias("_k1"),
        (F.col("n") / 2 + 1).cast("bigint").alias("_k2"),
    )
    # One row per feature: a bounded lookup.
    tagged = long.join(F.broadcast(stats), "feature")
    below = tagged.filter(F.col("value") < F.col("_lo")).groupBy("feature").agg(F.count(F.lit(1)).alias("_below"))
    band = (
        tagged.filter((F.col("value") >= F.col("_lo")) & (F.col("value") <= F.col("_hi")))
        .groupBy("feature", "value")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    w = Window.partitionBy("feature").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    band = band.join(F.broadcast(stats), "feature").join(F.broadcast(below), "feature", "left")
    band = band.withColumn("_cum", F.coalesce(F.col("_below"), F.lit(0)) + F.sum("_c").over(w))
    band = band.withColumn("_start", F.col("_cum") - F.col("_c") + 1)
    pick = band.filter(
        ((F.col("_start") <= F.col("_k1")) & (F.col("_cum") >= F.col("_k1")))
        | ((F.col("_start") <= F.col("_k2")) & (F.col("_cum") >= F.col("_k2")))
    )
    return pick.groupBy("feature").agg(
        ((F.min("value") + F.max("value")) / 2).alias("median")
    )


def _baselines(analysable: DataFrame, median_of) -> DataFrame:
    feats = zero_fill(analysable).select(*feature_columns())
    long = _feature_long(feats)
    spread = long.groupBy("feature").agg(F.stddev_samp("value").alias("_sd"), F.count("value").alias("_n"))
    med = median_of(long)
    order = F.array_position(F.array(*[F.lit(f) for f in FEATURES]), F.col("feature"))
    out = spread.join(med, "feature", "left").select(
        "feature",
        "median",
        F.when(F.col("_n") < 2, F.lit(None).cast("double"))
        .when(F.col("_sd") == 0, F.lit(1.0))
        .otherwise(F.col("_sd"))
        .alias("std_dev"),
        order.alias("_pos"),
    )
    return out.orderBy("_pos").drop("_pos")


def feature_baselines(analysable: DataFrame) -> DataFrame:
    """Exact median and sample standard deviation (0 becomes 1) of each feature over the panel."""
    return _baselines(analysable, exact_medians)


def approx_feature_baselines(analysable: DataFrame, accuracy: int = 10000) -> DataFrame:
    """As feature_baselines, with a sketch median whose rank error is at most 1/accuracy of the rows."""

    def approx(long: DataFrame) -> DataFrame:
        return long.groupBy("feature").agg(F.percentile_approx("value", 0.5, accuracy).alias("median"))

    return _baselines(analysable, approx)


def risk_contributions(serving: DataFrame, baselines: DataFrame, importances: DataFrame) -> DataFrame:
    """Per company and feature: (value − median) / std_dev × direction × importance, ordered by size."""
    spark = serving.sparkSession
    dirs = spark.createDataFrame(list(DIRECTIONS.items()), "feature string, direction int")
    # Eight rows each: the lookups are bounded by the feature count.
    ref = (
        baselines.join(dirs, "feature")
        .join(importances.select("feature", "position", "importance"), "feature")
    )
    long = serving.select("company_name", "report_period", *FEATURES).unpivot(
        ["company_name", "report_period"], FEATURES, "feature", "value"
    )
    j = long.join(F.broadcast(ref), "feature")
    dev = (F.col("value") - F.col("median")) / F.col("std_dev")
    j = j.withColumn("deviation", dev).withColumn(
        "contribution", F.col("deviation") * F.col("direction") * F.col("importance")
    )
    w = Window.partitionBy("company_name").orderBy(F.abs("contribution"), "position")
    return j.select(
        "company_name", "feature", "value", "deviation", "contribution",
        F.row_number().over(w).cast("bigint").alias("order"),
    )


def explain_latest_risk(scores: DataFrame, contributions: DataFrame) -> DataFrame:
    top = contributions.filter(F.col("order") == len(FEATURES)).select(
        "company_name", F.col("feature").alias("top_feature"), F.col("contribution").alias("top_contribution")
    )
    return scores.join(top, "company_name", "left").select(
        "company_name", "report_period", "risk_name", "prob_high", "top_feature", "top_contribution"
    )
