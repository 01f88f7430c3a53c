"""Quality rules: boosted trees over document statistics.

``text_statistics`` measures each text. ``BoostedTrees`` learns good from bad
documents on the statistics of all labelled ones: each level of a tree needs only sums
over the rows, which are counted where the rows lie. Trees are kept as flat
arrays of nodes, through which whole batches descend together. Features with a
constraint can only move the score one way: more repetition, more symbols or
more repeated lines never make a document look better.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from terrace.llm.common import BLANKS, per_text, saved

SYMBOLS = "#*$%&|<>"
WINDOW = 5  # words in a window that counts as repeated
ROWS_PER_TASK, MOST_TASKS = 20_000, 500  # in a pass over the labelled rows

#: Feature -> direction: -1 if a greater value can only lower the score.
FEATURES = {
    "symbol_share": -1, "repeat_share": -1, "dup_line_share": -1, "capital_share": -1,
    "word_length": 0, "distinct_share": 0, "line_words": 0, "mark_share": 0, "log_words": 0,
}


def repeated_words(words: list[bytes]) -> int:
    """Words inside windows of five words that occur more than once."""
    windows = list(zip(*(words[i:] for i in range(WINDOW))))
    if len(set(windows)) == len(windows):
        return 0
    times, count, end = Counter(windows), 0, 0
    for at, window in enumerate(windows):
        if times[window] > 1:
            count += at + WINDOW - max(end, at)
            end = at + WINDOW
    return count


def _statistics(text: str | None) -> tuple:
    text = text or ""
    words = text.encode().split()  # bytes split at exactly the six ASCII blanks
    lines, seen, repeated = text.split("\n"), set(), 0
    for line in lines:
        if line in seen:
            repeated += 1
        elif line.strip(BLANKS):
            seen.add(line)
    n, characters = len(words), len(text) - sum(map(text.count, BLANKS))
    symbols, repeats = sum(map(text.count, SYMBOLS)), repeated_words(words)
    per = lambda value, of: value / of if of else 0.0
    capitals = sum(word.isupper() and len(word) > 1 for word in words)
    marks = sum(map(text.count, "!?.,;:"))
    features = [
        per(symbols, characters), per(repeats, n), per(repeated, len(lines)), per(capitals, n),
        per(characters, n), per(len(set(words)), n), per(n, len(lines)), per(marks, n), float(np.log1p(n)),
    ]
    return n, characters, symbols, repeated, repeats, features


def text_statistics(text: Column) -> Column:
    """Struct of counts and the model's features (in the order of ``FEATURES``).
    A null or empty text has no words and all features 0."""
    return per_text(
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, features array<double>", _statistics
    )(text)


#: Applies a function of (binned features, labels) to all rows, in parts, and adds up the results.
Gather = Callable[[Callable[[np.ndarray, np.ndarray], np.ndarray]], np.ndarray]


def in_bins(cuts: list[np.ndarray], x: np.ndarray) -> np.ndarray:
    """For each value, how many of its feature's cuts lie below it."""
    return np.stack([np.searchsorted(c, column) for c, column in zip(cuts, x.T)], axis=1).astype(np.uint8)


def descend(x: np.ndarray, feature: np.ndarray, limit: np.ndarray, depth: int) -> np.ndarray:
    """The node that each row reaches at a depth of a tree."""
    node, rows = np.zeros(len(x), np.int64), np.arange(len(x))
    for _ in range(depth):
        node = 2 * node + 1 + (x[rows, feature[node]] > limit[node])
    return node


class BoostedTrees:
    """Gradient-boosted trees for a yes/no label, as flat node arrays."""

    def __init__(self, directions: list[int], trees: int = 40, depth: int = 3, rate: float = 0.2, bins: int = 32, least: int = 20):
        self.directions, self.trees, self.depth, self.rate, self.bins, self.least = directions, trees, depth, rate, bins, least
        self.feature: list = []
        self.limit: list = []
        self.cut: list = []  # the limits as numbers of bins
        self.value: list = []
        self.start = 0.0

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        """Learn from rows in memory."""
        cuts = [np.unique(np.quantile(column, self.shares())) for column in x.T]
        return self.grow(cuts, lambda sums: sums(in_bins(cuts, x), y))

    def shares(self) -> np.ndarray:
        """The shares of rows below each cut between bins."""
        return np.linspace(0, 1, self.bins + 1)[1:-1]

    def grow(self, cuts: list[np.ndarray], gather: Gather) -> BoostedTrees:
        """Learn from all rows that ``gather`` reaches, a pass for each level of a tree."""
        count, good = gather(lambda x, y: np.array([len(y), y.sum()], float))
        self.start = float(np.log((good + 1) / (count - good + 1)))
        nodes = 2 ** (self.depth + 1) - 1
        for _ in range(self.trees):
            feature, limit, cut, value = np.zeros(nodes, np.int64), np.full(nodes, np.inf), np.full(nodes, self.bins), np.zeros(nodes)
            bounds = {0: (-np.inf, np.inf)}
            for level in range(self.depth):
                first = 2**level - 1
                for node, sums in enumerate(gather(self._histograms(feature, cut, level)), first):
                    low, high = bounds[node]
                    weight = lambda g, h: np.clip(g / (h + 1.0), low, high)
                    if not level:
                        value[node] = weight(*sums[:2, 0].sum(axis=1))
                    # Without a split everything goes left, to a node of equal value.
                    one, other = 2 * node + 1, 2 * node + 2
                    bounds[one] = bounds[other] = bounds[node]
                    value[one] = value[node]
                    if best := self._split(sums, weight):
                        f, cut[node], value[one], value[other] = best
                        feature[node], limit[node] = f, cuts[f][cut[node]]
                        middle = (value[one] + value[other]) / 2
                        if self.directions[f]:  # neither side may cross the middle later
                            below, above = (one, other)[:: self.directions[f]]
                            bounds[below], bounds[above] = (low, middle), (middle, high)
            self.feature.append(feature)
            self.limit.append(limit)
            self.cut.append(cut)
            self.value.append(value * self.rate)
        return self

    def _histograms(self, feature: np.ndarray, cut: np.ndarray, level: int):
        """Function of rows: slope, bend and number by node of the level, feature and bin."""

        def sums(x: np.ndarray, y: np.ndarray) -> np.ndarray:
            chance = self.score(x, self.cut)
            # Whole multiples add up to the same sum in any order.
            weights = [np.rint(w * 2.0**20) / 2.0**20 for w in (y - chance, chance * (1 - chance))] + [np.ones(len(y))]
            place = (descend(x, feature, cut, level) - 2**level + 1) * self.bins
            out = [[np.bincount(place + column, w, 2**level * self.bins) for column in x.T] for w in weights]
            return np.array(out).reshape(3, x.shape[1], 2**level, self.bins).transpose(2, 0, 1, 3)

        return sums

    def _split(self, sums: np.ndarray, weight):
        """The best (feature, cut, left value, right value), or None."""
        best, gain = None, 1e-6
        for f, direction in enumerate(self.directions):
            g, h, n = sums[:, f].cumsum(axis=1)
            (g, all_g), (h, all_h), (n, all_n) = ((s[:-1], s[-1]) for s in (g, h, n))
            left, right = weight(g, h), weight(all_g - g, all_h - h)
            loss = lambda w, g, h: w * g - w * w * (h + 1.0) / 2
            gains = loss(left, g, h) + loss(right, all_g - g, all_h - h) - loss(weight(all_g, all_h), all_g, all_h)
            allowed = (n >= self.least) & (all_n - n >= self.least) & (direction * (right - left) >= 0)
            gains = np.where(allowed, gains, -np.inf)
            if gains.max() > gain:
                cut = int(gains.argmax())
                best, gain = (f, cut, float(left[cut]), float(right[cut])), gains[cut]
        return best

    def score(self, x: np.ndarray, limits: list[np.ndarray] | None = None) -> np.ndarray:
        """Probability of the label for each row: all rows descend together. Binned
        features need ``cut`` as limits."""
        total = np.full(len(x), self.start)
        for feature, limit, value in zip(self.feature, self.limit if limits is None else limits, self.value):
            total += value[descend(x, feature, limit, self.depth)]
        return 1 / (1 + np.exp(-total))


def feature_cuts(rows: DataFrame, shares: np.ndarray) -> list[np.ndarray]:
    """Per feature, the values below which these shares of all rows lie, to within a
    half of a hundredth. Only the number of rows by rounded value comes to the driver."""

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch["x"].flatten().to_numpy(zero_copy_only=False).reshape(-1, len(FEATURES)).astype(np.float32)
            for f, column in enumerate((x.view(np.int32) & ~0x7FFF).view(np.float32).T):
                value, n = np.unique(column, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(n), f)), pa.array(value.astype(float)), pa.array(n)], ["feature", "value", "n"])

    found = rows.select("x").mapInArrow(counted, "feature long, value double, n long").groupBy("feature", "value").agg(F.sum("n").alias("n"))
    feature, value, n = (column.to_numpy() for column in found.orderBy("feature", "value").toArrow().columns)
    below = lambda at: np.cumsum(n[at]) / max(1, n[at].sum())
    return [np.unique(value[at][np.searchsorted(below(at), shares)]) for at in (feature == f for f in range(len(FEATURES)))]


def gather_rows(rows: DataFrame, cuts: list[np.ndarray]) -> Gather:
    """Passes over labelled rows, which are stored once as blocks of binned features."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = in_bins(cuts, batch["x"].flatten().to_numpy(zero_copy_only=False).reshape(-1, len(cuts)))
            yield pa.RecordBatch.from_pydict({"x": [x.tobytes()], "y": [batch["y"].to_numpy(zero_copy_only=False).astype(np.uint8).tobytes()]})

    blocks = saved(rows.mapInArrow(pack, "x binary, y binary")).rdd  # planned once for all passes

    def gather(sums):
        empty = sums(np.zeros((0, len(cuts)), np.uint8), np.zeros(0))

        def run(part: Iterable) -> Iterator[np.ndarray]:
            total = empty
            for x, y in part:
                total = total + sums(np.frombuffer(x, np.uint8).reshape(len(y), -1), np.frombuffer(y, np.uint8).astype(float))
            yield total

        return sum(blocks.mapPartitions(run).collect(), empty)

    return gather


def lowest_passing(model: BoostedTrees, gather: Gather, lost: float) -> float:
    """The score below which a share of ``lost`` of all good rows falls, interpolated
    between the two rows next to it."""
    place = lost * (gather(lambda x, y: np.array([y.sum()]))[0] - 1)
    low, high = (score_at(model, gather, rank) for rank in (np.floor(place), np.ceil(place)))
    return low + (place - np.floor(place)) * (high - low)


def score_at(model: BoostedTrees, gather: Gather, rank: float, steps: int = 4096) -> float:
    """The score of the good row with ``rank`` lower ones, narrowed down in three passes."""
    low, width = 0.0, 1.0
    for _ in range(3):

        def counts(x: np.ndarray, y: np.ndarray) -> np.ndarray:
            place = np.floor((model.score(x, model.cut)[y == 1] - low) / width * steps)
            return np.bincount(place[(place >= 0) & (place < steps)].astype(np.int64), minlength=steps).astype(float)

        below = gather(counts).cumsum()
        at = min(steps - 1, int(np.searchsorted(below, rank, side="right")))
        rank -= below[at - 1] if at else 0
        width /= steps
        low += at * width
    return low


def learn_quality(measured: DataFrame, features: str = "features", label: str = "label", lost: float = 0.002) -> tuple[BoostedTrees, float]:
    """The model and its limit, from all rows with features and a label 0 or 1.

    The limit is set so that ``lost`` of the good ones fall below it. Without both
    labels, every document passes.
    """
    known = saved(measured.select(F.col(features).alias("x"), F.col(label).cast("int").alias("y")).where("x is not null and y in (0, 1)"))
    model = BoostedTrees(list(FEATURES.values()))
    count, labels = known.agg(F.count("*"), F.count_distinct("y")).first()
    if labels < 2:
        return model, 0.0
    rows = known.coalesce(min(MOST_TASKS, 1 + count // ROWS_PER_TASK))
    cuts = feature_cuts(rows, model.shares())
    gather = gather_rows(rows, cuts)
    return model.grow(cuts, gather), lowest_passing(model, gather, lost)


def quality_score(model: BoostedTrees) -> Callable[[Column], Column]:
    """Column function: features to the probability of a good document."""

    def run(features: pa.Array) -> pa.Array:
        x = np.array(features.to_pylist(), float).reshape(len(features), len(model.directions))
        return pa.array(model.score(x))

    run.__annotations__ = {"features": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, DoubleType())
