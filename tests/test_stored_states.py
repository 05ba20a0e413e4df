"""Loads that keep older states: the search history by month and a folder of roster files. All rows are made up."""

import os
from datetime import datetime

import pytest

from gensel.sources.history import HISTORY_COLUMNS
from gensel.sources.history_states import HistoryStates
from gensel.sources.roster import FeatureCatalog

SCORE = "run_id long, generation int, candidate int, mask array<int>, fitness double, logged_at timestamp"
CATALOG = FeatureCatalog(tuple(f"f{s}" for s in range(30)) + (None,))


def scores(spark, month, *rows):
    return spark.createDataFrame([(run, 1, c, [0, 1], f, datetime(2025, month, 2)) for run, c, f in rows], SCORE)


def content(df):
    return sorted((r["run_id"], r["candidate"], r["fitness"]) for r in df.collect())


def test_readers_keep_the_old_state_while_a_load_runs(spark, tmp_path, monkeypatch):
    states = HistoryStates(spark, str(tmp_path / "h"))
    states.load(scores(spark, 1, (1, 0, 0.5), (1, 1, 0.6), (2, 0, 0.7)), 202501)
    before = states.state()
    states.load(scores(spark, 2, (1, 1, 0.2), (3, 0, 0.9)), 202502)
    january = [(1, 0, 0.5), (1, 1, 0.6), (2, 0, 0.7)]
    assert content(before) == content(states.state(202501)) == january
    february = [(1, 0, 0.5), (1, 1, 0.2), (2, 0, 0.7), (3, 0, 0.9)]
    assert content(states.state()) == february and states.state().columns == HISTORY_COLUMNS
    # A load that stops before its end leaves files, but no state.
    march = scores(spark, 3, (2, 0, 0.1))
    march.write.parquet(str(tmp_path / "h" / "n=202503"))
    os.remove(tmp_path / "h" / "n=202503" / "_SUCCESS")
    assert states.loads() == [202501, 202502] and content(states.state()) == february
    states.load(march, 202503)
    assert content(states.state()) == [*february[:2], (2, 0, 0.1), (3, 0, 0.9)]
    assert content(states.state(202502)) == february
    with pytest.raises(ValueError, match="finished already"):
        states.load(march, 202502)
    with pytest.raises(ValueError, match="no load"):
        states.state(202412)


def line(name, first=0):
    return ",".join([name, "Land", *["x"] * 13, "ST", "High", *[str(first + i) for i in range(31)]])


def rows(df, *columns):
    return sorted(tuple(r[c] for c in columns) for r in df.collect())
