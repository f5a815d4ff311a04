"""CSV drop files read by header name into the job, end to end."""

from __future__ import annotations

import csv

import pytest

from starmart.contract import FIELDS
from starmart.sources.csv_files import MissingColumnsError, read_sales_csv


def _write(path, header, rows):
    with open(path, "w", newline="", encoding="utf-8") as fh:
        w = csv.writer(fh)
        w.writerow(header)
        w.writerows(rows)


def test_csv_names_missing_columns(spark, tmp_path):
    _write(tmp_path / "x.csv", [f for f in FIELDS if f != "brand"], [])
    with pytest.raises(MissingColumnsError, match="brand"):
        read_sales_csv(spark, str(tmp_path / "x.csv"))
