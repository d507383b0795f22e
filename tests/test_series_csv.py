import os

import pytest

from curvewise.operators import curves
from curvewise.sources.quotes import load_quotes
from curvewise.sources.series_csv import TREASURY_SERIES_FILES, read_series_files, series_file_map


def _write_series(folder, name, header, rows):
    with open(os.path.join(folder, name), "w") as fh:
        fh.write(header + "\n")
        for d, v in rows:
            fh.write(f"{d},{v}\n")


def test_series_files_become_clean_curves(spark, scratch_dir):
    # Made-up yield series for the test: three dates, one missing marker.
    for i, (tenor, name) in enumerate(TREASURY_SERIES_FILES.items()):
        rows = [("2024-01-02", f"{4 + i / 10:.2f}"), ("2024-01-03", "." if tenor == "5Y" else f"{4.05 + i / 10:.2f}"),
                ("2024-01-04", f"{4.1 + i / 10:.2f}")]
        _write_series(scratch_dir, name, f"observation_date,{name[:-4]}", rows)
    raw = read_series_files(spark, series_file_map(spark, scratch_dir, "UST"))
    assert raw.count() == 27
    quotes = load_quotes(raw)
    assert quotes.where("yield_pct IS NULL").count() == 1
    clean = curves.clean_wide(curves.align_tenors(quotes)).orderBy("obs_date").collect()
    assert len(clean) == 3 and clean[1].y_5y == clean[0].y_5y


def test_names_with_special_characters_lose_nothing(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "my rates + é [1] 100%25")
    os.mkdir(folder)
    for name in TREASURY_SERIES_FILES.values():
        _write_series(folder, name, "DATE,VALUE", [("2024-01-02", "5.1"), ("2024-01-03", "5.2")])
    assert read_series_files(spark, series_file_map(spark, folder, "UST")).count() == 18
    assert read_series_files(spark, series_file_map(spark, f"file://{folder}/", "UST")).count() == 18


def test_a_missing_series_file_fails(spark, scratch_dir):
    _write_series(scratch_dir, "DGS1MO.csv", "DATE,DGS1MO", [("2024-01-02", "5.1")])
    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist"):
        read_series_files(spark, series_file_map(spark, scratch_dir, "UST")).count()
