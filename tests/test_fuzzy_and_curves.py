"""Misspelt addresses against all pairs; files clustered by several columns."""

import os
import random
from itertools import product

from terrace.functions.curves import hilbert_index
from terrace.operators.fuzzy import closest
from terrace.plans.claims_streaming import geocode_misspelt_addresses_job


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def plain_closest(asked, known):
    digits = lambda text: [c for c in text if c in "0123456789"]
    out = {}
    for text in set(asked) - {None}:
        plain = text.strip(" ").lower()
        near = [(edits(plain, k.strip(" ").lower()), k != text, k) for k in known if k is not None and digits(k) == digits(text)]
        if near and min(near)[0] <= 2:
            out[text] = (min(near)[0], min(near)[2])
    return out


def test_closest_equals_all_pairs(spark):
    rnd = random.Random(4)
    # Made-up addresses and misspelt forms of them.
    known = ["", "a", "12", "Élm 7", "élm 7", "Main St, 10001", "MAIN ST, 10001", None] + ["".join(rnd.choices("abcé 12", k=rnd.randrange(3, 16))) for _ in range(150)]
    asked = [None, "b", "xyz", " main st, 10001", "Main Street, 10001", "main st, 10010"]
    for text in known[:-1] * 3:
        letters = list(text or "")
        for _ in range(rnd.randrange(4)):
            at = rnd.randrange(len(letters) + 1)
            letters[at : at + rnd.randrange(2)] = rnd.choice(("", "b", "Q", "1"))
        asked.append("".join(letters))
    left = spark.createDataFrame([(a, 0) for a in asked], "address string, n_edits int")
    found = closest(left, "address", spark.createDataFrame([(k, 1.0) for k in known], "name string, latitude double"), "name")
    assert {r.address: (r.n_edits, r.match.name) for r in found.collect()} == plain_closest(asked, known)


def test_geocoding_finds_misspelt_addresses(spark, odd_dir):
    rows = geocode_misspelt_addresses_job(spark, odd_dir).collect()
    known = [r.address for r in spark.read.parquet(f"{odd_dir}/gazetteer.parquet").collect()]
    expected = plain_closest([r.address for r in rows], known)
    assert {r.address: (r.n_edits, r.matched_address) for r in rows if r.matched_address is not None} == expected
    assert all((r.lat_long.latitude is None) == (r.address not in expected) for r in rows)


def test_hilbert_curve_visits_neighbours():
    for columns, bits in ((2, 3), (3, 3), (4, 2)):
        places = {hilbert_index(point, bits): point for point in product(range(1 << bits), repeat=columns)}
        assert sorted(places) == list(range(1 << bits * columns))
        assert all(sum(abs(a - b) for a, b in zip(places[i], places[i + 1])) == 1 for i in range(len(places) - 1))
