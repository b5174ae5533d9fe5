"""What can't be read is reported or raised, never taken for no rows."""

import io
import zipfile

import pytest

from helpers import fact, filing, raw_table
from quarterlens.operators.clean import clean_table
from quarterlens.plans import incremental
from quarterlens.plans.store import Store
from quarterlens.plans.text_jobs import read_quarter_archives
from quarterlens.sources.archives import archive_files, archive_members, archive_status, archives_in_folder, extract_archives
from quarterlens.sources.release_text import table_rows
from quarterlens.sources.tables import ReleaseTables


def test_a_damaged_member_leaves_other_archives_alone(spark, tmp_path):
    # Both archives are made up for the test; one has its compressed bytes overwritten.
    def archive(name, damage):
        out = io.BytesIO()
        with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
            z.writestr("sub.txt", "adsh\tcik\n" + "".join(f"{k * k}\t{k}\n" for k in range(3000)))
        data = bytearray(out.getvalue())
        if damage:
            data[60:400] = b"\xff" * 340
        (tmp_path / name).write_bytes(data)

    archive("2021q1.zip", damage=True)
    archive("2021q2.zip", damage=False)
    staging = str(tmp_path / "staging")
    extract_archives(archives_in_folder(spark, str(tmp_path)), staging)
    status = {r["source_quarter"]: r["status"] for r in archive_status(spark, staging).collect()}
    assert status == {"2021q1": "corrupt", "2021q2": "ok"}
    assert {r["source_quarter"] for r in archive_files(spark, staging).collect()} == {"2021q2"}


def test_each_table_of_an_archive_file_is_a_task(spark, tmp_path):
    # Archives made up for the test: one whole, one with a damaged table beside an intact one, one that is no ZIP file,
    # one without tables.
    folder = tmp_path / "landed"
    folder.mkdir()
    text = "adsh\tcik\n" + "".join(f"{k * k}\t{k}\n" for k in range(3000))
    for name, tables in {"a b%20 2021q1.zip": "sub num tag pre", "2021q2.zip": "sub num", "2021q4.zip": ""}.items():
        with zipfile.ZipFile(folder / name, "w", zipfile.ZIP_DEFLATED) as z:
            z.writestr("readme.htm", "<html>")
            for table in tables.split():
                z.writestr(f"data/{table}.txt", text)
    damaged = bytearray((folder / "2021q2.zip").read_bytes())
    damaged[200:500] = b"\xff" * 300
    (folder / "2021q2.zip").write_bytes(damaged)
    (folder / "2021q3.zip").write_text("<html>")
    members = archive_members(archives_in_folder(spark, str(folder))).collect()
    assert sorted(r["task"] for r in members) == list(range(8))
    staging = str(tmp_path / "staging")
    extract_archives(archives_in_folder(spark, str(folder)), staging)
    status = {r["source_quarter"]: (r["status"], r["members"]) for r in archive_status(spark, staging).collect()}
    assert status == {"2021q1": ("ok", 4), "2021q2": ("corrupt", 2), "2021q3": ("corrupt", 0), "2021q4": ("ok", 0)}
    files = archive_files(spark, staging)
    assert {(r["source_quarter"], r["table_name"]) for r in files.collect()} == {("2021q1", t) for t in ("sub", "num", "tag", "pre")}
    found = read_quarter_archives(spark, str(folder), "2021Q3").collect()
    assert [(r["status"], r["rows"]) for r in found] == [("corrupt", None)]


def test_archives_keep_equal_lines_of_long_tables(spark, tmp_path):
    # Made up for the test: one line over and over, several blocks long; the same archive is there twice.
    columns = "adsh\ttag\tversion\tddate\tqtrs\tuom\tsegments\tcoreg\tvalue\tfootnote\n"
    line = "a\tRevenues\tus-gaap/2022\t20230331\t1\tUSD\t\t\t5\t\n"
    for name in ("2023q1.zip", "2023Q1.ZIP"):
        with zipfile.ZipFile(tmp_path / name, "w", zipfile.ZIP_DEFLATED) as z:
            z.writestr("num.txt", columns + 100_000 * line)
    staging = str(tmp_path / "staging")
    extract_archives(archives_in_folder(spark, str(tmp_path)), staging)
    files = archive_files(spark, staging)
    assert files.count() > 8
    assert table_rows(files, "num", carry=("archive_id",)).count() == 200_000
    assert table_rows(files, "num").count() == 100_000


def test_a_refresh_stopped_before_publishing_is_made_good(spark, tmp_path, monkeypatch):
    def release(name):
        clean = lambda table, rows: clean_table(raw_table(spark, table, rows), table)
        return ReleaseTables(
            clean("sub", [filing("a", name=name), filing("b", name="OTHER", quarter="2023q1")]),
            clean("num", [fact("a", "Revenues", 5), fact("b", "Revenues", 7, quarter="2023q1")]),
            clean("tag", []),
            clean("pre", []),
        )

    def stop(*_):
        raise InterruptedError("made up for the test")

    store = Store(spark, f"file://{tmp_path}/state")
    incremental.apply_quarters(store, release("OLD NAME"), ["2023q1", "2023q2"])
    with monkeypatch.context() as patched:
        patched.setattr(store, "commit", stop)
        with pytest.raises(InterruptedError):
            incremental.apply_quarters(store, release("NEW NAME"), ["2023q2"])
    assert sorted(r["company_name"] for r in store.read("kpi_panel").collect()) == ["OLD NAME", "OTHER"]
    panel = incremental.apply_quarters(store, release("NEW NAME"), ["2023q2"])
    assert sorted(r["company_name"] for r in panel.collect()) == ["NEW NAME", "OTHER"]
