"""Groups that hide their members: large enough, complete and as small as possible."""

import random

import pytest

from terrace.operators.anonymity import hiding_groups


def below(value):
    return value is not None, value if value is not None else ""


def check_groups(people, groups, k):
    """``people`` are (year, zip, claims); ``groups`` are the released rows."""
    members = [[] for _ in groups]
    for year, code, claims in people:
        inside = [i for i, g in enumerate(groups) if below(g[0]) <= below(year) <= below(g[1]) and below(g[2]) <= below(code) <= below(g[3])]
        assert len(inside) == 1
        members[inside[0]].append((year, code, claims))
    for group, rows in zip(groups, members):
        assert len(rows) == group[4] >= k and sum(r[2] for r in rows) == group[5]
        for column in (0, 1):
            values = sorted((r[column] for r in rows), key=below)
            assert (values[0], values[-1]) == (group[2 * column], group[2 * column + 1])
            sizes = [sum(below(v) <= below(cut) for v in values) for cut in set(values)]
            assert not any(k <= size <= len(rows) - k for size in sizes)


@pytest.mark.parametrize("cells_at_once", [50_000, 20])
def test_laws_hold_for_made_up_people(spark, cells_at_once):
    rnd = random.Random(8)
    people = [(rnd.choice((None, 1950, *range(1960, 2005))), rnd.choice((None, "", "10001", "é", *map(str, range(10100, 10140)))), rnd.randrange(4)) for _ in range(900)]
    people += [(1980, "10001", 1)] * 400  # a third share both values
    df = spark.createDataFrame(people, "year int, zip string, claims int")
    groups = [tuple(r) for r in hiding_groups(df, ["year", "zip"], 5, ["claims"], cells_at_once).collect()]
    assert len(groups) > 50
    check_groups(people, groups, 5)


def test_too_few_people_give_no_row(spark):
    df = spark.createDataFrame([(1980, "a")] * 4, "year int, zip string")
    assert hiding_groups(df, ["year", "zip"], 5).count() == 0 and hiding_groups(df.limit(0), ["year", "zip"], 5).count() == 0
