"""Tests for jobs on the bronze, silver and gold tables."""

from types import SimpleNamespace

import pytest
from barwright.operators import features
from barwright.plans import gold, maintenance, reports
from barwright.queries.dataset import NOW
from barwright.schemas import RAW_BARS, STORED_BARS
from barwright.sources.bars import write_raw_bars
from barwright.sources.tables import Table
from tests.support import (
    ago,
    make_bars,
    make_raw_bar,
    frame,
    random_walk,
    save,
    values,
)


@pytest.fixture
def paths(tmp_path):
    names = ("raw", "flat", "silver", "gold", "snapshot", "quarantine")
    return SimpleNamespace(**{name: f"{tmp_path}/{name}" for name in names})


def test_compaction_reports_fewer_files(spark, paths):
    for age in (1, 2, 3):
        write_raw_bars(frame(spark, RAW_BARS, [make_raw_bar("A", ago(age))]), paths.raw)

    def compact(tickers):
        return maintenance.compact_bars(
            spark, paths.raw, layer="bronze", tickers=tickers
        )

    assert compact("other") == maintenance.CompactionResult(3, 3)
    assert compact("a") == maintenance.CompactionResult(3, 1)
    assert compact(None) == maintenance.CompactionResult(1, 1)


def test_bar_history_returns_row_count_and_preview(spark, paths):
    save(spark, STORED_BARS, make_bars("A", random_walk(30, 1), ago(70)), paths.flat)
    history = reports.bar_history(spark, paths.flat, run_time=NOW)
    assert history.total_rows == 30
    assert [row.position for row in history.preview] == list(range(1, 21))
