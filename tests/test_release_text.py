"""Text releases: headers that differ, rejected files, archives and the panel built from them."""

import io
import zipfile

from helpers import fact, filing, raw_table
from quarterlens.operators.clean import clean_table
from quarterlens.operators.consolidate import consolidate
from quarterlens.plans.text_jobs import panel_from_text_releases, read_quarter_archives
from quarterlens.sources.release_text import file_status, table_rows

FILE = "file_id long, source_quarter string, table_name string, content string"
TAG = "TAG \tversion\tcustom\tdatatype\tcrdr\n"


def as_text(df, upper=False, end="\n", backwards=False):
    """A small table as a tab-separated release file, without its quarter."""
    names = [c for c in df.columns if c != "source_quarter"][:: -1 if backwards else 1]
    header = "\t".join(f" {c.upper()} " if upper else c for c in names)
    lines = ["\t".join("" if r[c] is None else str(r[c]) for c in names) for r in df.collect()]
    return end.join([header, *lines, ""])


def test_rows_of_files_with_different_headers(spark):
    # File contents made up for the test.
    files = spark.createDataFrame(
        [
            (1, "2023Q1", "tag", TAG + 'A"\tx\t0\t\tD\n\nB\ty\n'),
            (2, "2023q1", "tag", TAG + 'A"\tx\t0\t\tD\n\nB\ty\n'),  # delivered twice
            (3, "2023q2", "tag", "batch\tcrdr\tdatatype\tcustom\tversion\ttag\r\n7\tC\t\t1\tz\tC\r\n"),
            (4, "2023q2", "tag", "tag\tversion\nD\tw\n"),
            (5, "2023q2", "other", "tag\nE\n"),
            (6, "2023q2", "num", None),
            (7, "2023q2", None, "tag\nF\n"),
        ],
        FILE,
    )
    rows = table_rows(files, "tag").select(
        "source_quarter", "financial_tag", "taxonomy_version", "is_custom", "data_type", "normal_balance", "label"
    )
    assert sorted(map(tuple, rows.collect())) == [
        ("2023q1", 'A"', "x", "0", None, "D", None),
        ("2023q1", "B", "y", None, None, None, None),
        ("2023q2", "C", "z", "1", None, "C", None),
    ]
    status = {r["file_id"]: (r["accepted"], r["missing_columns"]) for r in file_status(files).collect()}
    assert [k for k, (accepted, _) in sorted(status.items()) if accepted] == [1, 2, 3]
    assert sorted(status[4][1]) == ["data_type", "is_custom", "normal_balance"]
    assert status[5][1] is None and status[7][1] is None and "filing_id" in status[6][1]


def releases(spark):
    raw = {
        "sub": raw_table(spark, "sub", [filing("a"), filing("b", name='B "QUOTED" CO')]),
        "num": raw_table(spark, "num", [fact("a", "Revenues", 5), fact("b", "Revenues", 7), fact("b", "Assets", 9)]),
        "pre": raw_table(spark, "pre", []),
        "tag": raw_table(spark, "tag", []),
    }
    clean = [clean_table(raw[t], t) for t in ("sub", "num", "pre", "tag")]
    return raw, sorted(map(tuple, consolidate(*clean).collect()))


def quarter_of(raw):
    return raw["sub"].first()["source_quarter"]


def test_panel_from_text_equals_the_panel_of_its_rows(spark, tmp_path):
    raw, expected = releases(spark)
    quarter = quarter_of(raw)
    files = [
        (1, quarter, "num", as_text(raw["num"].where("adsh = 'b'"), upper=True, end="\r\n")),
        (2, quarter, "num", as_text(raw["num"].where("adsh = 'a'"), backwards=True)),
        (3, quarter, "sub", as_text(raw["sub"], upper=True)),
        (4, quarter, "sub", as_text(raw["sub"], upper=True)),
        (5, quarter, "num", as_text(raw["num"].drop("ddate"))),
    ]
    spark.createDataFrame(files, FILE).write.parquet(str(tmp_path / "release_files.parquet"))
    got = panel_from_text_releases(spark, str(tmp_path))
    assert len(expected) == 2 and sorted(map(tuple, got.collect())) == expected


def test_archives_are_loaded_and_reported(spark, tmp_path):
    # Archives made up for the test; the first delivery is cut short.
    raw, _ = releases(spark)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("sub.txt", as_text(raw["sub"]))
        z.writestr("num.txt", as_text(raw["num"], end="\r\n"))
        z.writestr("readme.htm", "<html>")
    good = bytearray(out.getvalue())
    archives = [(1, "2023q1.zip", good[:90]), (2, "2023Q1.ZIP", good), (3, "2023q2.zip", None)]
    spark.createDataFrame(archives, "archive_id long, file_name string, content binary").write.parquet(
        str(tmp_path / "release_archives.parquet")
    )
    found = read_quarter_archives(spark, str(tmp_path)).collect()
    assert sorted((r["archive_id"], r["status"], r["table_name"] or "", r["rows"]) for r in found) == [
        (1, "corrupt", "", None),
        (2, "ok", "num", 3),
        (2, "ok", "sub", 2),
        (3, "corrupt", "", None),
    ]
    assert {r["source_quarter"] for r in read_quarter_archives(spark, str(tmp_path), "2023Q2").collect()} == {"2023q2"}
