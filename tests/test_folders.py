"""National model folders followed as a stream, and what their versions change, against Python's own CSV reader.

The files below are made up for the tests, odd ones included.
"""

import csv
import datetime
import io
import os

import pytest

from gridloom.plans.revisions import national_folder_changes, national_folder_changes_from
from gridloom.settings import KNOWN_PARAMETERS
from gridloom.sources.national_files import folder_stream
from gridloom.sources.tables import SCHEMAS, Inputs
from gridloom.streaming.folders import LINE_COLUMNS, read_national_folders, run_national_folders
from gridloom.streaming.national import table_stream

TEXTS = ("region", "technology", "fuel", "emission", "timeslice")
HEADER = "REGION,TECHNOLOGY,YEAR,VALUE\n"


def number(text, kind=float):
    try:
        return kind(float(text))
    except (TypeError, ValueError, OverflowError):
        return None


def plain_lines(content):
    """Typed columns of each data line by line number, and the numbers of broken lines."""
    rows = list(csv.reader(io.StringIO(content.lstrip("﻿"), newline="")))
    rows = [r for r in rows if r and (len(r) > 1 or r[0].strip())]
    good, broken = {}, []
    for i, row in enumerate(rows[1:], 2):
        if len(row) != len(rows[0]):
            broken.append(i)
            continue
        cell = dict(zip(rows[0], row))
        good[i] = (*[cell.get(c.upper()) or None for c in TEXTS], number(cell.get("MODE_OF_OPERATION"), int),
                   number(cell.get("YEAR"), int), number(cell.get("VALUE")))
    return good, broken


def plain_versions(files):
    versions = {}
    for path, at, content in files:
        country, param = path.removesuffix(".csv").split("/")
        if param in KNOWN_PARAMETERS:
            versions.setdefault((country, param), {})[at] = content
    return versions


def plain_changes(files):
    found = set()
    for (country, param), versions in plain_versions(files).items():
        order = sorted(versions)
        state = {at: {line[:-1]: line[-1] for line in plain_lines(versions[at])[0].values()} for at in order}
        for a, b in zip(order[:-1], order[1:]):
            for key in state[a].keys() | state[b].keys():
                old, new = state[a].get(key), state[b].get(key)
                kind = "removed" if key not in state[b] else "added" if key not in state[a] else "changed" if old != new else None
                if kind:
                    found.add((country, param, b, *key, kind, old, new))
    return found


def current(files):
    return {(country, param, i, max(versions), *line) for (country, param), versions in plain_versions(files).items()
            for i, line in plain_lines(versions[max(versions)])[0].items()}


def rows(df):
    found = [tuple(r) for r in df.collect()]
    assert len(set(found)) == len(found)
    return set(found)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_delivered_tables(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    files = [tuple(r) for r in Inputs(spark, root).model_files.collect()]
    got = read_national_folders(spark, root)
    assert got.columns == LINE_COLUMNS and rows(got) == current(files)
    assert rows(national_folder_changes(spark, root)) == plain_changes(files)


def stamp(day):
    return datetime.datetime(2026, 5, day)


FILES = [
    ("AAA/CapitalCost.csv", stamp(2), "﻿VALUE,NOTE,YEAR,TECHNOLOGY\r\n1.5,\"a, \"\"b\"\"\",2031.0, PP\r\n\r\n2,,x,\"P,Q\"\r\n3,short\r\n,,,\r\n"),
    ("AAA/FixedCost.csv", stamp(2), HEADER + "R,T,2030,1\nR,T,2030,2\n"),
    ("AAA/TECHNOLOGY.csv", stamp(2), "VALUE\nPP\n"),
]
LATER = [
    ("AAA/CapitalCost.csv", stamp(1), HEADER + "R,late,2030,1\n"),  # older than what is there
    ("AAA/FixedCost.csv", stamp(3), HEADER),  # all lines are gone
    ("BBB/FixedCost.csv", stamp(1), HEADER + "R,T,2030,n/a\nR,T,2030,4,5\n"),
]
LAST = [("AAA/FixedCost.csv", stamp(2), FILES[1][2]), ("BBB/FixedCost.csv", stamp(4), HEADER + "R,T,2030,7\nR,U,2031,\n")]


def test_versions_replace_files_whole_and_a_stopped_stream_goes_on(spark, tmp_path):
    landing, state, seen = str(tmp_path / "landing"), str(tmp_path / "state"), []
    for batch in (FILES, LATER, LAST):
        spark.createDataFrame(batch, SCHEMAS["model_files"]).coalesce(1).write.mode("append").parquet(landing)
        seen += batch
        lines, left_out = run_national_folders(table_stream(spark, "model_files", landing), state)
        assert rows(lines) == current(seen)
        broken = {(*key, i) for key, versions in plain_versions(seen).items() for i in plain_lines(versions[max(versions)])[1]}
        assert {(r.country, r.param, r.line_no) for r in left_out.collect()} == broken
    assert rows(national_folder_changes_from(spark.createDataFrame(seen, SCHEMAS["model_files"]))) == plain_changes(seen)


def test_real_folders_are_followed(spark, tmp_path):
    for path, _, content in FILES[:2] + LATER[2:]:
        file = tmp_path / "models" / path
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(content, newline="")
    lines, _ = run_national_folders(folder_stream(spark, str(tmp_path / "models")), str(tmp_path / "state"))
    assert {(r.country, r.param, r.line_no, r.technology, r.value) for r in lines.collect()} == {
        ("AAA", "CapitalCost", 2, " PP", 1.5), ("AAA", "CapitalCost", 3, "P,Q", 2.0), ("AAA", "CapitalCost", 5, None, None),
        ("AAA", "FixedCost", 2, "T", 1.0), ("AAA", "FixedCost", 3, "T", 2.0), ("BBB", "FixedCost", 2, "T", None)}
