"""Reference SQL for checking jobs against an independent engine.

Each ``sql/<query>.sql`` file states in plain SQL (DuckDB dialect, over the
raw tables registered as views under their names) what the job of the same
name returns. Tests run both and compare the results.
"""

from __future__ import annotations

import os
import re

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def _read(name: str) -> str:
    with open(os.path.join(SQL_DIR, name)) as fh:
        return fh.read()


def _expand(text: str) -> str:
    """Replace ``{{_fragment}}`` markers with the common table expressions of ``_fragment.sql``."""
    for part in re.findall(r"\{\{(_\w+)\}\}", text):
        text = text.replace("{{" + part + "}}", _read(part + ".sql").strip())
    return text


def reference_sql() -> dict[str, str]:
    """Query name to DuckDB SQL, with shared fragments expanded."""
    out = {}
    for name in sorted(os.listdir(SQL_DIR)):
        if name.endswith(".sql") and not name.startswith("_"):
            out[name[:-4]] = _expand(_read(name))
    return out
