"""Space-filling curves: one order that keeps rows near in several columns together."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F


def hilbert_index(point: tuple[int, ...], bits: int) -> int:
    """The place of a grid point on the Hilbert curve through a cube of 2**bits cells a side.

    From the largest sub-cubes down, ``flip`` and ``turn`` say how the curve lies in the
    current one; the inverse Gray code of the point's corner is its place among them.
    """
    size = len(point)
    everything = (1 << size) - 1
    rotate = lambda x, by: (x << by % size | x >> size - by % size) & everything
    ones = lambda x: ((x ^ x + 1).bit_length() - 1) % size  # trailing ones
    index = flip = turn = 0
    for level in reversed(range(bits)):
        corner = rotate(sum((x >> level & 1) << i for i, x in enumerate(point)) ^ flip, size - (turn + 1) % size)
        place = corner
        for shift in range(1, size):
            place ^= corner >> shift
        index = index << size | place
        entry = (place - 1) // 2 * 2 if place else 0
        flip ^= rotate(entry ^ entry >> 1, turn + 1)
        turn += (0 if not place else ones(place) if place % 2 else ones(place - 1)) + 1
    return index


def hilbert_key(cells: list[Column], bits: int) -> Column:
    """The Hilbert index of integer columns between 0 and 2**bits - 1. The curve has
    2**(bits * columns) places, which are looked up in one constant array."""
    curve = [hilbert_index(point, bits) for point in product(range(1 << bits), repeat=len(cells))]
    place = F.lit(0)
    for cell in cells:
        place = place * (1 << bits) + cell
    return F.split(F.lit(",".join(map(str, curve))), ",").cast("array<int>")[place.cast("int")]
