"""Tag rules of both modes on hand-traced position strings."""

import pytest

from gensel.operators.examples import build_labelled_examples
from gensel.sources.roster import FeatureCatalog

# (positions, labels under the original rules, labels under the corrected rules)
CASES = [
    ("ST", [1], [1]),
    ("CB", [0], [0]),
    ("GK", [], []),
    ("st", [0], [0]),
    ("CAM/CDM", [1, 0], [1, 0]),
    ("RF/ST/LF", [1, 1, 1], [1, 1, 1]),
    ("CDM/CM/CAM", [0, 0, 1], [0, 0, 1]),
    ("ST/ST", [1, 1], [1, 1]),
    ("", [0], []),
    ("ST/", [1, 0], [1]),
    ("GK/ST", [0, 1], [1]),
    ("LW/RW/ST/CF", [1, 1, 0], [1, 1, 1, 1]),
    ("A/B/ST", [0, 0], [0, 0, 1]),
    ("ABCDE/ST", [0, 1, 1], [0, 1]),
    ("DEFENDER", [0, 0], [0]),
]

CATALOG = FeatureCatalog(tuple(f"f{s}" for s in range(30)) + (None,))


def records(spark):
    rows = [("feed", i, f"player{i}", p, *range(31)) for i, (p, _, _) in enumerate(CASES)]
    cols = ["feed", "line_no", "name", "positions"] + CATALOG.all_columns
    return spark.createDataFrame(rows, cols)


@pytest.mark.parametrize("compat", [True, False])
def test_labels(spark, compat):
    ex = build_labelled_examples(records(spark), CATALOG, compat=compat).collect()
    got = {}
    for r in sorted(ex, key=lambda r: (r["line_no"], r["slot"])):
        got.setdefault(r["line_no"], []).append(r["label"])
    for i, (p, compat_labels, default_labels) in enumerate(CASES):
        want = compat_labels if compat else default_labels
        assert got.get(i, []) == want, p


def test_slots_are_positions_in_tag_list(spark):
    ex = build_labelled_examples(records(spark), CATALOG).where("line_no = 11").orderBy("slot").collect()
    assert [(r["slot"], r["tag"]) for r in ex] == [(1, "LW"), (2, "RW"), (3, "ST"), (4, "CF")]
