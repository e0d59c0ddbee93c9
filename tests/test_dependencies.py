"""Dependencies between fields against counts in plain Python."""

from __future__ import annotations

from civicqa.operators.dependencies import FIELDS, field_dependencies


def test_nothing_to_compare_gives_zeros(spark):
    table = spark.createDataFrame([("x", "1"), ("y", "UNSPECIFIED one"), (None, "1")], "p string, q string")
    assert sorted(map(tuple, field_dependencies(table, ["p", "q"]).collect())) == [("p", "q", 0, 0, 0, 0), ("q", "p", 0, 0, 0, 0)]


def test_values_that_share_a_number_get_new_ones(spark):
    from civicqa.operators.dependencies import _numbered
    table = spark.range(40).selectExpr("cast(id as string) as p", "'x' as q")
    for bits in (10, 64):  # 40 values meet in 10 bits for about half of all seeds
        assert _numbered(table, ["p", "q"], bits).select("p").distinct().count() == 40


def test_no_task_counts_a_field_with_several_others():
    from itertools import combinations
    from civicqa.operators.dependencies import _rounds
    for fields in (FIELDS, FIELDS[:5], FIELDS[:2]):
        rounds = _rounds(fields)
        assert sorted(p for r in rounds for p in r) == sorted(combinations(fields, 2))
        assert all(len({f for p in r for f in p}) == 2 * len(r) for r in rounds)


def test_missing_values_and_repeated_rows_count_as_before(spark):
    table = spark.createDataFrame([("x", "1", None), ("x", "1", "k"), ("x", "2", ""), ("y", None, "k"), ("y", "2", "k"), (None, None, None)], "p string, q string, r string")
    found = {tuple(r)[:2]: tuple(r)[2:] for r in field_dependencies(table, ["p", "q", "r"]).collect()}
    assert found == {("p", "q"): (3, 1, 2, 2), ("q", "p"): (4, 2, 3, 3), ("p", "r"): (2, 1, 2, 2), ("r", "p"): (3, 1, 2, 2),
                     ("q", "r"): (0, 0, 0, 0), ("r", "q"): (2, 1, 1, 1)}
