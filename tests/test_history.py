"""History collapsing, selection weights, search steps and the text log round trip."""

import datetime as dt

import pytest

from gensel.operators import history_reports as H
from gensel.sources import history as HS

T0 = dt.datetime(2026, 1, 1, 12, 0, 0)


def history(spark, rows):
    return spark.createDataFrame(
        rows, "run_id bigint, generation int, candidate int, mask array<int>, fitness double, logged_at timestamp"
    )


def one_generation(spark):
    fits = [0.5, 0.875, 0.5, 0.625]
    return HS.collapse_history(history(spark, [(1, 1, c, [1, 0, 1], f, T0) for c, f in enumerate(fits)]))


def test_collapse_picks_latest_then_highest_then_smallest_mask(spark):
    later = T0 + dt.timedelta(days=2)
    rows = [
        (1, 1, 0, [1, 1], 0.9, T0),
        (1, 1, 0, [0, 1], 0.4, later),  # latest wins even with lower fitness
        (1, 1, 1, [1, 1], None, T0),
        (1, 1, 1, [0, 0], 0.1, T0),  # NULL fitness ranks lowest
        (1, 1, 2, [0, 1, 0], 0.3, T0),
        (1, 1, 2, [0, 1], 0.3, T0),  # a proper prefix is the smaller mask
        (1, 1, 3, [1, 0], None, T0),
        (1, 1, 3, [1, 0], None, T0),  # exact repeats collapse
    ]
    got = {r["candidate"]: r for r in HS.collapse_history(history(spark, rows)).collect()}
    assert got[0]["mask"] == [0, 1] and got[0]["fitness"] == 0.4
    assert got[1]["mask"] == [0, 0] and got[1]["fitness"] == 0.1
    assert got[2]["mask"] == [0, 1]
    assert got[3]["fitness"] is None and got[3]["n_selected"] == 1
    assert len(got) == 4


def test_generation_summary_and_weights(spark):
    h = one_generation(spark)
    s = H.generation_summary(h).first()
    assert s["total_fitness"] == pytest.approx(2.5) and s["mean_fitness"] == pytest.approx(0.625)
    ranks = {r["candidate"]: r["rank"] for r in H.rank_candidates(h).collect()}
    assert ranks == {0: 1, 1: 4, 2: 2, 3: 3}
    shares = {r["candidate"]: r["weight"] for r in H.share_weights(h).collect()}
    assert shares == {0: 0, 1: 1, 2: 0, 3: 1}
    probs = [r["probability"] for r in H.rank_candidates(h).collect()]
    assert sum(probs) == pytest.approx(1.0)


def test_mean_hamming_without_pairs(spark):
    rows = [(7, 1, 0, [1, 0, 1], 0.5, T0), (7, 1, 1, [1, 1, 1], 0.5, T0), (7, 1, 2, [0, 0, 1], 0.5, T0)]
    runs = spark.createDataFrame([(7, 3)], "run_id bigint, n_features int")
    r = H.mask_diversity(HS.collapse_history(history(spark, rows)), runs).first()
    # pairs: (0,1) differ 1, (0,2) differ 1, (1,2) differ 2 -> mean 4/3
    assert r["mean_hamming"] == pytest.approx(4 / 3) and r["n_distinct"] == 3


def test_export_then_parse_round_trip(spark):
    rows = [
        (5, 1, 0, [1, 0, 1], 0.8361302412497725, T0),
        (5, 1, 1, [0, 0, 0], 0.5, T0),
        (5, 2, 0, [1, 1, 1], 1e-05, T0),
        (5, 2, 1, [0, 1, 0], 1.0, T0),
    ]
    h = HS.collapse_history(history(spark, rows))
    lines = HS.export_history_log(h).orderBy("line_no").collect()
    assert [r["line_no"] for r in lines] == list(range(1, 9))
    assert lines[0]["line"] == "GENERATION 1:" and lines[3]["line"] == ""
    assert lines[1]["line"] == "[1, 0, 1] ---> 0.8361302412497725"
    log = spark.createDataFrame(
        [("host/log_ga_2_2_15.txt", r["line_no"], r["line"]) for r in lines], "log_name string, line_no bigint, line string"
    )
    parsed, bad = HS.parse_search_logs(log)
    back = {(r["generation"], r["candidate"]): (r["mask"], r["fitness"], r["complete"]) for r in parsed.collect()}
    assert back == {(g, c): (m, f, True) for _, g, c, m, f, _ in rows}
    assert bad.count() == 0


def test_parse_quarantines_and_segments(spark):
    # Made-up log text for the test: a rerun restarts at generation 1, lines end in CR,
    # and the last candidate line is cut off.
    text = [
        "[1, 0] ---> 0.5",
        "GENERATION 1:",
        "[1, 0] ---> 0.5\r",
        "[0, 1] ---> 0.25",
        "",
        "Generation 1:",
        "[1, 1] ---> 0.75",
        "[1, 1] --->",
    ]
    log = spark.createDataFrame([("w/log_ga_2_1_10.txt", i + 1, t) for i, t in enumerate(text)], "log_name string, line_no bigint, line string")
    parsed, bad = HS.parse_search_logs(log)
    got = sorted((r["segment"], r["generation"], r["candidate"], r["fitness"], r["complete"]) for r in parsed.collect())
    assert got == [(1, 1, 0, 0.5, True), (1, 1, 1, 0.25, True), (2, 1, 0, 0.75, False)]
    assert sorted(r["line_no"] for r in bad.collect()) == [1, 8]


def test_lines_with_odd_ends_are_quarantined(spark):
    # Made-up lines: one carriage return ends a line, anything more is part of it.
    text = ["GENERATION 1:", *["[1, 0] ---> 0.5" + end for end in ("\r", "\r\r", "\u0085", "\u2028", "\n", " \r")]]
    log = spark.createDataFrame([("w/log_ga_2_1_10.txt", i + 1, t) for i, t in enumerate(text)], "log_name string, line_no bigint, line string")
    parsed, bad = HS.parse_search_logs(log)
    assert parsed.count() == 2
    assert sorted(r["line_no"] for r in bad.collect()) == [3, 4, 5, 6]


SCORE = "run_id long, generation int, candidate int, mask array<int>, fitness double, logged_at timestamp"


def scores(spark, runs):
    from datetime import datetime

    return spark.createDataFrame([(r, 1, c, [0, 1], 0.5, datetime(2025, 1, 1)) for r in runs for c in range(2)], SCORE)


def test_load_after_a_stopped_copy_keeps_both_inputs(spark, tmp_path, monkeypatch):
    from gensel.sources import history as H

    table, stage = str(tmp_path / "table"), str(tmp_path / "stage")
    H.merge_into_history(scores(spark, [1]), table, spark, stage)

    def stop(*_):
        raise OSError("stopped")

    with monkeypatch.context() as m:
        m.setattr(H, "copy_stage", stop)
        with pytest.raises(OSError):
            H.merge_into_history(scores(spark, [1, 2]), table, spark, stage)
    merged = H.merge_into_history(scores(spark, [3]), table, spark, stage)
    assert sorted(r["run_id"] for r in merged.collect()) == [1, 1, 2, 2, 3, 3]


def test_stream_restarts_from_its_checkpoint_and_after_a_reset(spark, tmp_path):
    from gensel.streaming import jobs

    source, table = str(tmp_path / "in"), str(tmp_path / "table")

    def load(checkpoint):
        stream = spark.readStream.schema(SCORE).parquet(source)
        jobs.start_history_append(stream, table, str(tmp_path / "stage"), str(tmp_path / checkpoint)).awaitTermination()
        return sorted({r["run_id"] for r in spark.read.parquet(table).select("run_id").collect()})

    scores(spark, [1]).write.parquet(source)
    assert load("a") == [1]
    scores(spark, [2]).write.mode("append").parquet(source)
    assert load("a") == [1, 2]
    scores(spark, [3]).write.mode("append").parquet(source)
    assert load("b") == [1, 2, 3]


def test_search_cost_counts_first_uses_as_fits(spark):
    from gensel.operators.history_reports import search_cost

    masks = [(1, 0, [0, 1]), (1, 1, [0, 1]), (2, 0, [1, 1]), (2, 1, [0, 1]), (3, 0, [1, 1])]
    history = spark.createDataFrame([(7, *m) for m in masks], "run_id long, generation int, candidate int, mask array<int>")
    runs = spark.createDataFrame([(7, 2)], "run_id long, population int")
    times = spark.sql(
        "SELECT 7L run_id, 1 generation, TIMESTAMP '2025-01-01 00:00:00' started_at, TIMESTAMP '2025-01-01 00:00:01.5' finished_at"
        " UNION ALL SELECT 7L, 2, TIMESTAMP '2025-01-01 00:00:02', NULL"
    )
    rows = search_cost(history, runs, times).orderBy("generation").collect()
    assert [tuple(r)[1:] for r in rows] == [
        (1, 2, 2, 1, 0.5, 1.5, 2, 0.6),
        (2, 2, 2, 1, 0.5, None, 2, 0.6),
        (3, 2, 1, 0, 1.0, None, 2, 0.6),
    ]


def test_repeats_without_scores_are_consistent(spark):
    from gensel.operators.history_reports import repeated_mask_reuse

    rows = [(1, [0, 1], None), (1, [0, 1], None)]
    found = repeated_mask_reuse(spark.createDataFrame(rows, "run_id long, mask array<int>, fitness double")).first()
    assert (found["repeat_fits"], found["n_inconsistent"]) == (1, 0)
