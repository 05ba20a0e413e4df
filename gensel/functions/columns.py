"""Column expressions shared by the jobs.

Everything here returns a ``pyspark.sql.Column`` built from Spark built-ins, so
the work stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Position codes that mark an attacking player (label 1); every other tag is 0.
ATTACKING_TAGS = ("ST", "LF", "CF", "RF", "LW", "CAM", "RW", "LM", "RM")
# Defending position codes.
DEFENDING_TAGS = ("CB", "LB", "RB", "CDM", "CM", "LWB", "RWB")
# The goalkeeper code; tags containing it never become examples.
GOALKEEPER_TAG = "GK"
# All standard position codes.
STANDARD_TAGS = ATTACKING_TAGS + (GOALKEEPER_TAG,) + DEFENDING_TAGS

# Seed text of the hold-out split and the share of hashes that go to training.
SPLIT_SALT = "split:12:"
TRAIN_SHARE = 0.7


def md5_prefix_hash(text: Column) -> Column:
    """First 8 hex digits of MD5(UTF-8 text) as an unsigned 32-bit integer (bigint)."""
    return F.conv(F.substr(F.md5(text), F.lit(1), F.lit(8)), 16, 10).cast("bigint")


def split_hash(name: Column, salt: str = SPLIT_SALT) -> Column:
    """Hash of ``salt + name`` that decides the hold-out side of a player name."""
    return md5_prefix_hash(F.concat(F.lit(salt), name))


def is_train(name: Column, salt: str = SPLIT_SALT, share: float = TRAIN_SHARE) -> Column:
    """True when the name's hash falls in the training share.

    The side depends only on the name, so every example of one player lands on
    the same side and the split is unchanged by partitioning or other rows.
    """
    return (split_hash(name, salt) / F.lit(4294967296.0)) < F.lit(share)


def attacking_label(tag: Column, positives=ATTACKING_TAGS) -> Column:
    """1 when the tag equals one of the attacking codes exactly, else 0."""
    return F.when(tag.isin(list(positives)), 1).otherwise(0).cast("int")


def tag_pieces(positions: Column) -> Column:
    """Split at '/' into at most three pieces; the third keeps any later '/'."""
    return F.split(positions, "/", 3)


def tag_at(positions: Column, n: int) -> Column:
    """The n-th piece (1-based) of :func:`tag_pieces`, NULL when absent."""
    return F.get(tag_pieces(positions), n - 1)


def default_tags(positions: Column) -> Column:
    """Tags of the corrected rules: every '/'-separated piece, in order."""
    return F.split(positions, "/", -1)


def keep_default_tag(tag: Column) -> Column:
    """Corrected rules drop empty tags and any tag containing the goalkeeper code."""
    return (tag != F.lit("")) & ~tag.contains(GOALKEEPER_TAG)


def compat_tags(positions: Column) -> Column:
    """Tags of the original rules, quirks included.

    The first two pieces when there is a '/', the only piece when it is not a
    goalkeeper, then the last piece again when the text is longer than 7
    characters (the older rules' test for a third tag).
    """
    p = F.coalesce(positions, F.lit(""))
    t = tag_pieces(p)
    head = (
        F.when(F.size(t) > 1, F.slice(t, 1, 2))
        .when(~p.contains(GOALKEEPER_TAG), t)
        .otherwise(F.array().cast("array<string>"))
    )
    tail = F.when(F.length(p) > 7, F.array(F.element_at(t, -1))).otherwise(
        F.array().cast("array<string>")
    )
    return F.concat(head, tail)


def count_ones(mask: Column) -> Column:
    """Number of elements equal to 1 in an int array."""
    return F.size(F.filter(mask, lambda b: b == 1)).cast("int")


def selected_slots(mask: Column) -> Column:
    """0-based positions whose bit is 1, ascending."""
    idx = F.sequence(F.lit(0), F.size(mask) - 1)
    return F.when(F.size(mask) > 0, F.filter(idx, lambda i: F.get(mask, i) == 1)).otherwise(
        F.array().cast("array<int>")
    )


def mask_order_key(mask: Column) -> Column:
    """A key whose maximum is the lexicographically smallest mask.

    Elements are negated and a sentinel larger than any element closes the
    array, so a proper prefix (smaller in lexicographic order) gets the larger
    key. Lets "smallest mask" ride inside a ``max(struct(...))`` aggregate,
    which Spark combines map-side before the shuffle.
    """
    neg = F.transform(mask, lambda b: -b.cast("bigint"))
    return F.concat(neg, F.array(F.lit(9223372036854775807)))


def glob_like_pattern(glob: Column) -> Column:
    """SQL LIKE pattern (escape character '\\') for a glob held in a table.

    '%', '_' and the escape character are quoted, then each '*' becomes '%',
    so every other character matches itself, case-sensitively.
    """
    quoted = F.replace(glob, F.lit("\\"), F.lit("\\\\"))
    quoted = F.replace(quoted, F.lit("%"), F.lit("\\%"))
    quoted = F.replace(quoted, F.lit("_"), F.lit("\\_"))
    return F.replace(quoted, F.lit("*"), F.lit("%"))
