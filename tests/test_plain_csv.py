"""Plain CSV files read in many tasks: numbering must not depend on where files are cut."""

from __future__ import annotations

import csv

import pytest

from repolens.schema import HEADER_TO_COLUMN, MISSING_TOKENS
from repolens.sources.plain_csv import load_plain_csv

HEADERS = list(HEADER_TO_COLUMN)
ODD = ['say "hi"', "a,b", " edge ", "back\\slash", "NA", "", "née line", "x\u0085y", "tab\t", '"', "null "]


def written(folder, files=3, records=400):
    """Made-up files with odd values, other column orders, CRLF, blank lines and a byte-order mark."""
    expected = []
    for f in range(files):
        order = HEADERS[f:] + HEADERS[:f]
        with open(f"{folder}/part-{f}.csv", "w", encoding="utf-8-sig" if f == 1 else "utf-8", newline="") as out:
            writer = csv.writer(out, lineterminator="\r\n" if f == 2 else "\n")
            writer.writerow(order)
            for i in range(records):
                row = {h: ODD[(i * 7 + k) % len(ODD)] for k, h in enumerate(HEADERS)} | {"Full Name": f"o/{f}-{i}"}
                writer.writerow([row[h] for h in order])
                expected.append(tuple(None if row[h] in MISSING_TOKENS else row[h] for h in HEADERS))
                if i % 50 == 0:
                    out.write("\n")
    return expected


@pytest.mark.parametrize("split", ["2000b", "17k", "128m"])
def test_rows_and_numbers_do_not_depend_on_the_splits(spark, tmp_path, split):
    (tmp_path / "in").mkdir()
    expected = written(tmp_path / "in")
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        spark.conf.set("spark.sql.files.openCostInBytes", "0")
        rows = load_plain_csv(spark, f"{tmp_path}/in/*.csv", str(tmp_path), "raw").orderBy("src_row").collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert [tuple(r[c] for c in HEADER_TO_COLUMN.values()) for r in rows] == expected
    assert [r["src_row"] for r in rows][:3] == [2, 4, 5] and len({r["src_row"] for r in rows}) == len(rows)
    assert rows[0]["source_file"] == "part-0.csv" and rows[-1]["source_file"] == "part-2.csv"
    assert len({r["extracted_at"] for r in rows}) == 1
