"""Filters, masks, tags and splits against plain Python, on made-up rows."""

import hashlib

import pytest

from gensel.operators import examples as E
from gensel.sources.roster import FeatureCatalog

CATALOG = FeatureCatalog(tuple(f"f{s}" for s in range(30)) + (None,))
POSITIONS = ["ST", "GK", "GK/ST", "", "/", "ST/", "LW/RW/ST/CF", "CAM/CDM", "a/b/c", " ST", "gk"]


@pytest.fixture(scope="module")
def lines(spark):
    kits = ["?", "7", "", " ?", "??", "10"]
    data = [("f", n, ",".join(["x"] * 6 + [kits[n % 6]] + ["x"] * 8 + [p])) for n, p in enumerate(POSITIONS)]
    data += [("f", 50, "a,b"), ("f", 51, ""), ("f", 52, ",,,,,,?")]
    return spark.createDataFrame(data, "feed string, line_no long, line string"), [(n, t.split(",")) for _, n, t in data]


def found(df, *columns):
    return sorted(tuple(r[c] for c in columns) for r in df.collect())


def test_lines_are_kept_by_their_number_of_tags(lines):
    df, split = lines
    for lo, hi in ((1, 1), (2, 3), (3, 99)):
        want = [(n, f[15], len(f[15].split("/"))) for n, f in split if len(f) > 15 and lo <= len(f[15].split("/")) <= hi]
        assert found(E.filter_by_tag_count(df, lo, hi), "line_no", "positions", "n_tags") == sorted(want)


def test_lines_with_the_missing_value_are_dropped(lines):
    df, split = lines
    want = [(n, f[6]) for n, f in split if len(f) > 6 and f[6] != "?"]
    assert found(E.drop_sentinel_rows(df), "line_no", "club_kit") == sorted(want)


def test_tags_by_position(lines):
    df, split = lines
    want = [(n, *(f[15].split("/", 2) + [None] * 2)[:3]) for n, f in split if len(f) > 15]
    got = found(E.tag_at_position(df), "line_no", "tag_1", "tag_2", "tag_rest")
    assert got == sorted(want, key=lambda r: r[0])


def test_rows_containing_a_text_are_excluded(spark):
    df = spark.createDataFrame([(p,) for p in POSITIONS], "positions string")
    assert found(E.exclude_containing(df, "positions", "GK"), "positions") == sorted((p,) for p in POSITIONS if "GK" not in p)


def test_masks_zero_or_drop_features(spark):
    rows = [("f", n, 1, n % 2, *range(n, n + 30)) for n in range(3)]
    schema = "feed string, line_no long, slot int, label int, " + ", ".join(f"{f} long" for f in CATALOG.model_features)
    df, mask = spark.createDataFrame(rows, schema), [int(s % 7 == 0) for s in range(30)]
    zeroed = E.mask_features(df, CATALOG, mask, "zero").orderBy("line_no").collect()
    assert [r[4:] for r in zeroed] == [tuple(v * b for v, b in zip(r[4:], mask, strict=True)) for r in rows]
    dropped = E.mask_features(df, CATALOG, mask)
    assert dropped.columns == ["feed", "line_no", "slot", "label", "f0", "f7", "f14", "f21", "f28"]
    for bad in ((mask[1:], "drop"), (mask, "other"), ([2] * 30, "zero")):
        with pytest.raises(ValueError):
            E.mask_features(df, CATALOG, *bad)


def test_a_split_keeps_the_rows_of_a_key_together(spark):
    names = [f"player {n % 60}" for n in range(150)]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    train, test = E.holdout_split(df)
    side = lambda n: int(hashlib.md5(f"split:12:{n}".encode()).hexdigest()[:8], 16) / 2**32 < 0.7
    assert found(train, "name") == sorted((n,) for n in names if side(n))
    assert found(test, "name") == sorted((n,) for n in names if not side(n))
    by_row = E.holdout_split(df, key=None)
    assert sum(part.count() for part in by_row) == 150
