"""The mark join."""

from __future__ import annotations

from panelspark.operators.joins import flag_members


def test_flag_members_neither_drops_nor_repeats_rows(spark):
    rows = spark.createDataFrame([(1, 10.0), (2, 11.0), (3, 12.0), (None, 13.0), (1, 14.0)], "u long, y double")
    members = spark.createDataFrame([(1,), (1,), (3,), (None,)], "u long")
    def key(t):
        return (t[0] is None, t[0] or 0, t[1])

    flagged = sorted(((r["u"], r["y"], r["flag"]) for r in flag_members(rows, members, "u", "flag").collect()),
                     key=key)
    assert flagged == sorted([(1, 10.0, 1), (2, 11.0, 0), (3, 12.0, 1), (None, 13.0, 0), (1, 14.0, 1)], key=key)
