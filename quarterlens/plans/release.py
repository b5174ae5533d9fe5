"""One run that makes every published output of a release from the same input, and publishes them together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterlens.operators import clean as C
from quarterlens.operators import company as A
from quarterlens.operators import coverage as M
from quarterlens.operators import distress as L
from quarterlens.operators import market as R
from quarterlens.operators import quality as V
from quarterlens.plans.incremental import rebuild_panel
from quarterlens.plans.model_jobs import distress_model
from quarterlens.plans.store import input_signature, store_of
from quarterlens.rules.contracts import PARTITION_COLUMN, TABLES
from quarterlens.sources.tables import ReleaseTables, read_raw_tables

CLEAN = {"sub": "clean_filings", "num": "clean_facts", "tag": "clean_taxonomy", "pre": "clean_presentation"}


def publish_quarter_release(spark: SparkSession, folder: str) -> DataFrame:
    """Clean tables, integrity, panel, coverage, histories, distress model, scores and market lists in one run.

    A table that lacks a required column ends the run before anything is written.
    Every step reads what the run itself has written. All outputs go live in one
    commit at the end, so a run that fails anywhere leaves the earlier ones in
    place, and a repeated run replaces them. Release quarters that fail their
    integrity check are published like the others.

    Returns ``output`` and its stored ``rows``.
    """
    raw, store, key = read_raw_tables(spark, folder), store_of(spark, folder), input_signature(spark, folder)
    for name in TABLES:
        C.require_contract(C.normalize_column_names(raw[name], name), name)
    made = {
        output: store.write(f"clean/{name}", C.clean_table(raw[name], name), key, [PARTITION_COLUMN])
        for name, output in CLEAN.items()
    }
    clean = ReleaseTables(*[store.open(made[CLEAN[name]]) for name in ("sub", "num", "tag", "pre")])
    integrity = V.quarter_integrity(clean.filings, clean.facts, clean.presentation)
    made["quarter_integrity"] = store.write("quarter_integrity", integrity, key)

    rows, made["consolidate_kpi_panel"], *others = rebuild_panel(store, clean, key)
    panel = store.open(made["consolidate_kpi_panel"])
    made["coverage_profile"] = store.write("coverage", M.coverage_profile(panel), key)
    companies = M.analysable_companies(panel)
    made["company_history"] = store.write("company_history", A.company_history(companies), key)

    model, record = distress_model(spark, store, L.stratified_split(L.labelled_rows(panel)), key)
    scores = L.score_distress(L.serving_features(companies), model)
    made["score_latest_filings"] = store.write("latest_scores", scores, key)
    made["market_overview"] = store.write("market_overview", R.market_overview(R.market_metrics(companies)), key)

    store.commit(*made.values(), rows, *others, *record)
    counts = [store.open(change).agg(F.lit(output).alias("output"), F.count("*").alias("rows")) for output, change in made.items()]
    return reduce(DataFrame.union, counts)
