"""Delivered CSV files: parsing checked against Python's csv module, file checks and export round trips."""

from __future__ import annotations

import csv
import io
import os

import pytest
from pyspark.sql import functions as F

from repolens.schema import HEADER_TO_COLUMN, MISSING_TOKENS
from repolens.sources.csv_drops import parse_records
from repolens.sources.export import export_csv, read_exported
from repolens.sources.extract import drop_file_checks, raw_from_drops
from repolens.sources.tables import read_table


def _python_parse(body: str):
    text = body[1:] if body.startswith("﻿") else body
    rows = [r for r in csv.reader(io.StringIO(text, newline="")) if any(f.strip() for f in r)]
    return rows[0], rows[1:]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_parser_matches_python_csv(spark, data_root, scale):
    drops = read_table(spark, os.path.join(data_root, scale), "csv_drops")
    got = {}
    for r in parse_records(drops).collect():
        got.setdefault(r.file_name, []).append((r.header, r.fields))
    for d in drops.collect():
        header, records = _python_parse(d.body)
        mine = got.get(d.file_name, [])
        assert len(mine) == len(records), d.file_name
        for (h, fields), rec in zip(mine, records):
            assert h == header
            assert fields == rec


def test_tricky_file(spark):
    # Made-up delivery: byte-order mark, CRLF, quoted commas, doubled quotes, a line break inside quotes,
    # a blank line, columns in another order, and missing-value tokens.
    body = ("﻿Full Name,Domain,Description,Stars Count\r\n"
            "\"o/a\",Go,\"x, \"\"y\"\"\r\nz\",12\r\n"
            "\r\n"
            "o/b,,NA,None\r\n"
            "o/c, Rust ,plain,N/A\r\n")
    drops = spark.createDataFrame([("f.csv", body)], "file_name string, body string")
    rows = raw_from_drops(drops, "2026-03-14T00:00:00").orderBy("src_row").collect()
    assert [r.full_name for r in rows] == ["o/a", "o/b", "o/c"]
    assert rows[0].description == 'x, "y"\r\nz' and rows[0].stars == "12"
    assert (rows[1].domain, rows[1].description, rows[1].stars) == (None, None, None)
    assert rows[2].domain == " Rust " and rows[2].repo_name is None
    assert rows[0].src_row < rows[1].src_row < rows[2].src_row


def test_malformed_quotes_lose_no_text(spark):
    # Made-up damaged records: text after a closing quote, quotes inside plain text, quotes never closed.
    records = ['"Go"x,1', 'a"b,"c"d"e', 'a,"b""', '"open,1\nnext,2', '"', '"a"b","c"']
    bodies = {f"{i}.csv": f"one,two\n{record}" for i, record in enumerate(records)}
    drops = spark.createDataFrame(list(bodies.items()), "file_name string, body string")
    got = {}
    for r in parse_records(drops).collect():
        got.setdefault(r.file_name, []).append(r.fields)
    assert got == {name: list(csv.reader(io.StringIO(body, newline="")))[1:] for name, body in bodies.items()}


def test_src_row_follows_file_name_then_position(spark):
    header = ",".join(HEADER_TO_COLUMN)
    body = header + "\n" + "\n".join(",".join([f"d{i}"] + ["x"] * 20) for i in range(3)) + "\n"
    drops = spark.createDataFrame([("b.csv", body), ("a.csv", body)], "file_name string, body string")
    rows = raw_from_drops(drops).orderBy("src_row").collect()
    assert [(r.source_file, r.domain) for r in rows] == [("a.csv", "d0"), ("a.csv", "d1"), ("a.csv", "d2"),
                                                         ("b.csv", "d0"), ("b.csv", "d1"), ("b.csv", "d2")]
    assert len({r.extracted_at for r in rows}) == 1


def test_drop_file_checks(spark):
    good = ",".join(HEADER_TO_COLUMN) + "\n" + ",".join(["v"] * 21) + "\n\n"
    bad = ",".join([h for h in HEADER_TO_COLUMN if h != "Topics"] + ["Extra", "Extra"]) + "\n" + ",".join(["v"] * 22)
    rows = [("a.csv", "2026-03-13 00:00:00", good), ("a_resend.csv", "2026-03-13 03:00:00", good),
            ("b.csv", "2026-03-12 00:00:00", bad)]
    drops = spark.createDataFrame(rows, "file_name string, delivered_at string, body string").withColumn(
        "delivered_at", F.to_timestamp("delivered_at"))
    out = {r.file_name: r for r in drop_file_checks(drops).collect()}
    assert (out["a.csv"].n_records, out["a.csv"].header_ok, out["a.csv"].is_resend) == (1, True, False)
    assert out["a_resend.csv"].is_resend is True
    assert out["b.csv"].missing_headers == ["Topics"] and out["b.csv"].unexpected_headers == ["Extra"]
    assert out["b.csv"].header_ok is False


def test_missing_tokens_are_the_documented_list():
    assert len(MISSING_TOKENS) == 19 and "" in MISSING_TOKENS and "nan" in MISSING_TOKENS


def test_export_round_trip(spark, scratch):
    df = spark.createDataFrame(
        [("o/a", 'quote " and, comma\nline', ["x", "y"]), ("o/b", "", [])],
        "full_name string, description string, topics_list array<string>",
    ).withColumn("created_at", F.to_timestamp(F.lit("2015-11-07 01:19:20")))
    path = f"{scratch}/csv"
    export_csv(df, path)
    export_csv(df, path)
    back = {r.full_name: r for r in read_exported(spark, path).collect()}
    assert len(back) == 2
    assert back["o/a"].description == 'quote " and, comma\nline'
    assert back["o/a"].topics_list == "x,y"
    assert back["o/a"].created_at == "2015-11-07 01:19:20+00:00"


def test_read_listing_csv_files(spark, scratch):
    # Made-up delivery files: a BOM and CRLF in one, another column order in the other.
    header = list(HEADER_TO_COLUMN)
    a = "﻿" + ",".join(header) + "\r\n" + ",".join(["Go", "r1", "o/r1", '"multi\r\nline, ""q"""'] + ["1"] * 17) + "\r\n"
    rev = list(reversed(header))
    b = ",".join(rev) + "\n" + ",".join(list(reversed(["Rust", "r2", "o/r2", "d"] + ["2"] * 17))) + "\n\n"
    os.makedirs(f"{scratch}/in")
    for name, body in (("b.csv", b), ("a.csv", a)):
        with open(f"{scratch}/in/{name}", "w", encoding="utf-8", newline="") as fh:
            fh.write(body)
    from repolens.sources.csv_files import read_listing_csv
    rows = read_listing_csv(spark, f"{scratch}/in").orderBy("src_row").collect()
    assert [(r.source_file, r.domain, r.full_name) for r in rows] == [("a.csv", "Go", "o/r1"), ("b.csv", "Rust", "o/r2")]
    assert rows[0].description == 'multi\r\nline, "q"'


def test_run_pipeline_from_files(spark, scratch):
    from repolens.plans.stages import run_pipeline
    header = ",".join(HEADER_TO_COLUMN)
    body = header + "\n" + "\n".join(
        ",".join(["Go", f"r{i}", f"o/r{i}", "d", "Go", str(100 * i), str(i), "1", "1", "True", "False", "True",
                  "10", "2020-01-01T00:00:00Z", "2026-03-01T00:00:00Z", "2026-03-01T00:00:00Z", "main", "o",
                  "Organization", "MIT", "a,b"]) for i in range(1, 6)) + "\n"
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/drop.csv", "w", encoding="utf-8") as fh:
        fh.write(body)
    first = {r.table_name: r.row_count for r in run_pipeline(spark, f"{scratch}/in", f"{scratch}/t").collect()}
    assert first["raw_repos"] == 5 and first["processed_repos"] == 5 and first["mart_kpis"] == 1
    again = {r.table_name: r.row_count for r in
             run_pipeline(spark, f"{scratch}/in", f"{scratch}/t", stages=("load",)).collect()}
    assert again == first
