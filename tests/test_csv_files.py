"""CSV folders: columns belong to the names in each file's own header. The records are made up for the tests."""

from __future__ import annotations

import csv

import pytest

from subledger.sources.files import read_csv_text

COLUMNS = ["id", "mail", "note"]
ROWS = [("1", "a,b", 'say "hi"'), ("2", "", "two\nlines\r\nand three"), ("3", " padded ", "C:\\temp\\"), ("4", "ü", '"'), ("4", "ü", '"')]


def write_csv(path, order, rows, **extra):
    with open(path, "w", newline="", encoding="utf-8") as out:
        writer = csv.writer(out, lineterminator="\n")
        writer.writerow(order)
        for row in rows:
            named = dict(zip(COLUMNS, row)) | extra
            writer.writerow([named[c] for c in order])


def read(spark, folder):
    return sorted((r.id, r.mail or "", r.note or "") for r in read_csv_text(spark, str(folder), COLUMNS).collect())


def test_files_with_different_orders_equal_one_table(spark, tmp_path):
    write_csv(tmp_path / "a.csv", ["id", "mail", "note"], ROWS[:2])
    write_csv(tmp_path / "b.csv", ["note", "extra", "id", "mail"], ROWS[2:4], extra="x,y")
    write_csv(tmp_path / "c.csv", ["\ufeffmail", "id", "note"], [], extra="")
    write_csv(tmp_path / "d.csv", ["mail", "note", "id"], ROWS[4:])
    (tmp_path / "empty.csv").write_text("")
    assert read(spark, tmp_path) == sorted(ROWS)


@pytest.mark.parametrize("header", [["id", "mail"], ["id", "mail", "NOTE"], ["id", "mail", "note", "note"]])
def test_unclear_header_fails(spark, tmp_path, header):
    write_csv(tmp_path / "a.csv", COLUMNS, ROWS)
    (tmp_path / "b.csv").write_text(",".join(header) + "\n" + ",".join("x" * len(header)) + "\n")
    with pytest.raises(ValueError, match="note"):
        read_csv_text(spark, str(tmp_path), COLUMNS)


def test_no_files_with_lines_give_no_records(spark, tmp_path):
    (tmp_path / "empty.csv").write_text("")
    assert read(spark, tmp_path) == []
