"""Survey parsing against Python's csv module over the stored lines of the
small data set, cell by cell."""

from __future__ import annotations

import csv
import os

import pyarrow.parquet as pq

from neighbourly.plans import survey_jobs


def _expected_cells(small_dir):
    lines = pq.read_table(os.path.join(small_dir, "sheet_lines.parquet")).to_pylist()
    by_sheet = {}
    for row in lines:
        by_sheet.setdefault(row["sheet_id"], []).append(row)
    out = {}
    for sheet_id, rows in by_sheet.items():
        rows.sort(key=lambda r: r["line_no"])
        kept = []
        for r in rows:
            text = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
            if text != "":
                kept.append((r["line_no"], text))
        if not kept:
            continue
        header = next(csv.reader([kept[0][1]]))
        for line_no, text in kept[1:]:
            cells = next(csv.reader([text]))
            for j in range(1, len(header)):
                raw = cells[j] if j < len(cells) else ""
                out[(sheet_id, line_no, j)] = (cells[0], header[j], raw)
    return out


def test_unpivot_matches_python_csv(spark, small_dir):
    expected = _expected_cells(small_dir)
    got = {
        (r.sheet_id, r.line_no, r.col_no): (r.row_key, r.column_key, r.raw)
        for r in survey_jobs.unpivot_matrix(spark, small_dir).collect()
    }
    assert len(got) == len(expected)
    assert got == expected
