"""Helpers shared by the tests: result comparison and small-table builders."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("sub", "num", "tag", "pre", "load_log", "peer_requests")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.9e}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat()[:26]
    return v


def rows_of(values) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in values), key=repr)


def spark_rows(df) -> list[tuple]:
    return rows_of(tuple(r) for r in df.collect())


def assert_same(spark_df, con, sql: str, rel_tol: float = 1e-9):
    """Same rows (order-insensitive) and same column names; floats within a relative tolerance."""
    got = [tuple(r) for r in spark_df.collect()]
    res = con.sql(sql)
    want = res.fetchall()
    assert list(spark_df.columns) == list(res.columns), (spark_df.columns, res.columns)
    assert len(got) == len(want), (len(got), len(want))
    g, w = sorted(got, key=_sort_key), sorted(want, key=_sort_key)
    for a, b in zip(g, w):
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (a, b)
                else:
                    assert math.isclose(x, y, rel_tol=rel_tol, abs_tol=1e-9), (a, b)
            else:
                assert _plain(x) == _plain(y), (a, b)


def _plain(v):
    if isinstance(v, (list, tuple)):
        return [_plain(x) for x in v]
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _sort_key(r):
    return tuple((0, "") if v is None else (1, repr(_norm(v))) for v in r)


def raw_table(spark, table: str, rows: list[dict]):
    """A raw release table from partial rows; unspecified columns are NULL.

    Every filing, fact and company name built with these helpers is made up for the tests.
    """
    from quarterlens.sources.tables import RAW_SCHEMAS

    names = [c.split()[0] for c in RAW_SCHEMAS[table].split(", ")]
    full = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, RAW_SCHEMAS[table])


def filing(adsh, name="ACME CORP", period="20230331", form="10-Q", quarter="2023q2", cik=1, fy=2023, fp="Q1", **kw):
    row = {"adsh": adsh, "cik": cik, "name": name, "period": period, "form": form, "fy": fy, "fp": fp,
           "filed": "20230505", "accepted": "2023-05-05 10:00:00.0", "prevrpt": 0, "source_quarter": quarter}
    row.update(kw)
    return row


def fact(adsh, tag, value, ddate="20230331", qtrs=1, quarter="2023q2", uom="USD", **kw):
    row = {"adsh": adsh, "tag": tag, "version": "us-gaap/2022", "ddate": ddate, "qtrs": qtrs, "uom": uom,
           "value": None if value is None else str(value), "source_quarter": quarter}
    row.update(kw)
    return row


def panel_row(spark, rows: list[dict]):
    """Panel rows from partial dicts (KPIs default to NULL)."""
    import datetime

    from quarterlens.operators.consolidate import PANEL_COLUMNS

    schema = (
        "filing_id string, company_id bigint, company_name string, fiscal_year bigint, fiscal_period string, "
        "form_type string, report_period date, source_quarter string, "
        + ", ".join(f"{k} double" for k in PANEL_COLUMNS[8:])
    )
    out = []
    for i, r in enumerate(rows):
        base = {"filing_id": f"f{i}", "company_id": 1, "fiscal_year": 2023, "fiscal_period": "Q1", "form_type": "10-Q",
                "source_quarter": "2023q2"}
        base.update(r)
        if isinstance(base.get("report_period"), str):
            base["report_period"] = datetime.date.fromisoformat(base["report_period"])
        out.append(tuple(float(base[c]) if c in PANEL_COLUMNS[8:] and base.get(c) is not None else base.get(c)
                         for c in PANEL_COLUMNS))
    return spark.createDataFrame(out, schema)
