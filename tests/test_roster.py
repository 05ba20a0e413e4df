"""Strict validation of raw roster lines."""

import pytest
from gensel.sources.roster import FeatureCatalog, parse_roster

CATALOG = FeatureCatalog(tuple(f"f{s}" for s in range(30)) + (None,))


def line(features, name="A B", positions="ST", extra=""):
    head = [name, "Nation", "", "", "Club", "LW", "7", "01/01/2020", "28", "70", "180 cm", "70 kg", "Right",
            "01/01/1990", "30", positions, "High / Low"]
    return ",".join(head + [str(f) for f in features]) + extra


def run(spark, lines):
    df = spark.createDataFrame([("feed", i, None, t) for i, t in enumerate(lines)],
                               "feed string, line_no bigint, received_at timestamp, line string")
    typed, bad = parse_roster(df, CATALOG)
    return {r["line_no"]: r for r in typed.collect()}, {r["line_no"]: r["reason"] for r in bad.collect()}


def test_reasons(spark):
    good = list(range(31))
    lines = [
        line(good),
        "",
        ",".join(["x"] * 47),
        line(good[:30] + ["7.0"]),
        line(["n/a"] + good[1:]),
        line([" 64"] + good[1:]),
        line([""] + good[1:]),
        line(["99999999999999999999"] + good[1:]),
        line(["-5", "0007"] + good[2:], extra=",extra,fields"),
        line(good, name="Comma, Name"),
    ]
    typed, bad = run(spark, lines)
    assert set(typed) == {0, 8}
    assert typed[8]["f0"] == -5 and typed[8]["f1"] == 7 and typed[8]["feature_30"] == 30
    assert bad == {1: "empty", 2: "short", 3: "bad_feature", 4: "bad_feature", 5: "bad_feature", 6: "bad_feature",
                   7: "bad_feature", 9: "bad_feature"}
    assert typed[0]["positions"] == "ST" and typed[0]["name"] == "A B"


def test_long_digit_runs_are_range_checked(spark):
    good = list(range(31))
    lines = [
        line(["9223372036854775807"] + good[1:]),
        line(["-9223372036854775808"] + good[1:]),
        line(["9223372036854775808"] + good[1:]),
        line(["0000000000000000001"] + good[1:]),
    ]
    typed, bad = run(spark, lines)
    assert typed[0]["f0"] == 9223372036854775807 and typed[1]["f0"] == -9223372036854775808
    assert typed[3]["f0"] == 1
    assert bad == {2: "bad_feature"}


@pytest.mark.parametrize("end", ["\r", "\n", "\u0085", " "])
def test_line_terminators_inside_a_line(spark, end):
    from gensel.sources.roster import FeatureCatalog, parse_roster

    plain = line([5] * 31)
    texts = [plain + end, plain + f",more{end}text", plain + f",more{end}", plain]
    df = spark.createDataFrame([(n, t) for n, t in enumerate(texts)], "line_no long, line string")
    df = df.selectExpr("'f' AS feed", "line_no", "TIMESTAMP '2025-01-01' AS received_at", "line")
    typed, quarantine = parse_roster(df, FeatureCatalog(tuple(f"f{s}" for s in range(31))))
    assert sorted(r["line_no"] for r in typed.collect()) == [1, 2, 3]
    assert [(r["line_no"], r["reason"]) for r in quarantine.collect()] == [(0, "bad_feature")]
