"""Repairs of rejected roster lines, compared with a plain version line by line."""

import re

import pytest
from test_roster import CATALOG, line

from gensel.plans.common import dataset_path, read_table
from gensel.plans.roster_jobs import repair_quarantined_lines
from gensel.sources.roster_repair import repair_lines


def valid(fields):
    whole = [f for f in fields[17:48] if re.fullmatch("-?[0-9]+", f) and -(2**63) <= int(f) < 2**63]
    return len(whole) == 31


def plain(fields):
    return [re.sub(r"\.0+\Z", "", f.strip(" ")) if 17 <= n < 48 else f for n, f in enumerate(fields)]


def expected(text):
    """(repair, name, positions, features) of a line, or None if it is valid or beyond repair."""
    fields = text.split(",")
    if valid(fields):
        return None
    tries = [("features", plain(fields))]
    if len(fields) > 1 and fields[1].startswith(" "):
        tries.append(("name", plain([",".join(fields[:2]), *fields[2:]])))
    return next(((r, f[0], f[15], [int(x) for x in f[17:48]]) for r, f in tries if valid(f)), None)


def test_only_certain_values_are_repaired(spark):
    good = list(range(31))
    texts = [  # made-up lines
        line(good),
        line([" 64", "7.0", " -3.00 "] + good[3:]),
        line(good, name="Doe, Jo"),
        line([" 1"] + good[1:], name="Doe, Jo", extra=",5,x"),
        line(good, name="Doe,Jo"),
        line(good, name="Doe, Jo, Jr"),
        line([""] + good[1:]), line(["n/a"] + good[1:]), line([".0"] + good[1:]), line(["7.5"] + good[1:]),
        line(["7."] + good[1:]), line(["7.0\n"] + good[1:]), line(["\t7"] + good[1:]), line(["9" * 20 + ".0"] + good[1:]),
        "", ",", "a, b", ",".join(["x"] * 47),
    ]
    rows = [("feed", n, None, t) for n, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "feed string, line_no bigint, received_at timestamp, line string")
    repaired, remaining = repair_lines(df, CATALOG)
    found = {r["line_no"]: (r["repair"], r["name"], r["positions"], list(r[8:])) for r in repaired.collect()}
    assert found == {n: e for n, t in enumerate(texts) if (e := expected(t))}
    assert {n: found[n][:2] for n in found} == {1: ("features", "A B"), 2: ("name", "Doe, Jo"), 3: ("name", "Doe, Jo")}
    assert sorted(r["line_no"] for r in remaining.collect()) == list(range(4, len(texts)))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_repaired_lines_leave_the_quarantine(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    lines = read_table(spark, base, "roster_lines").collect()
    repair_quarantined_lines(spark, base)
    found = repair_quarantined_lines(spark, base).collect()  # a rerun adds nothing
    want = [(r["feed"], r["line_no"], *e) for r in lines if (e := expected(r["line"]))]
    assert want
    assert sorted((r["feed"], r["line_no"], r["repair"], r["name"], r["positions"], list(r[8:])) for r in found) == sorted(want)
    typed, quarantine = (spark.read.parquet(dataset_path(spark, base, t)).count() for t in ("roster_typed", "roster_quarantine"))
    assert typed == sum(valid(r["line"].split(",")) for r in lines) + len(want)
    assert typed + quarantine == len(lines)
