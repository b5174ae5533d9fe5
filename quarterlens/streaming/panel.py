"""Keep the KPI panel current as release files stream in.

The streams store clean rows exactly once (see ``releases``). After each run,
the release quarters that occur in batches since the last panel update are folded into
the panel (see ``plans.incremental``). The numbers of the last batches folded in
go live together with the panel, so a stop at any point is made good by the next run.

A quarter's per-filing rows depend only on that quarter's filings, facts and
labels. A filing whose facts or labels land in a later batch is therefore
complete once all have landed, and the panel then equals a full rebuild.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from quarterlens.operators import consolidate as K
from quarterlens.operators.clean import clean_table
from quarterlens.plans.incremental import apply_quarters
from quarterlens.plans.store import Store, code_fingerprint
from quarterlens.rules.contracts import PARTITION_COLUMN, TABLES
from quarterlens.sources.tables import RAW_SCHEMAS, ReleaseTables
from quarterlens.streaming.releases import BATCH, run_release_ingest

Q = PARTITION_COLUMN


def streamed_tables(store: Store) -> ReleaseTables:
    """Everything that the streams have stored; a table that hasn't landed yet has no rows."""
    found = {name: store.read(f"stream/{name}") for name in TABLES}
    empty = lambda name: clean_table(store.spark.createDataFrame([], RAW_SCHEMAS[name]), name)
    clean = {name: empty(name) if rows is None else rows.drop(BATCH) for name, rows in found.items()}
    return ReleaseTables(clean["sub"], clean["num"], clean["tag"], clean["pre"])


def update_panel(store: Store) -> DataFrame:
    """Fold the release quarters of new batches into the panel; returns the panel."""
    live = store.live()
    batches = {name: live.get(f"stream/{name}", {}).get("parts", {}) for name in TABLES}
    before = live.get("panel_batches", {}).get("key")
    done = json.loads(before) if before and store.read("kpi_panel", code_fingerprint()) is not None else {}
    changed = set()
    for name, parts in batches.items():
        new = [batch for batch in parts if int(batch) > done.get(name, -1)]
        if new:  # the quarters in them are bounded by the release calendar
            rows = store.read(f"stream/{name}", parts=new)
            changed |= {r[0] for r in rows.select(Q).distinct().collect() if r[0]}
    last = {name: max(map(int, parts)) for name, parts in batches.items() if parts}
    return apply_quarters(store, streamed_tables(store), sorted(changed), {"panel_batches": {"key": json.dumps(last)}})


def run_panel_stream(spark: SparkSession, landing: str, store: Store) -> DataFrame:
    """Ingest whatever has landed and bring the panel up to date; returns the panel."""
    run_release_ingest(spark, landing, store)
    return update_panel(store).select(*K.PANEL_COLUMNS)
