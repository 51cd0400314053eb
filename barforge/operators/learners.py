"""Small vectorised learners for one group of rows: logistic regression and binned trees.

Spark deals the groups; these functions fit and score one of them on NumPy
arrays.  A fitted model is a dictionary of arrays that can be stored as bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from io import BytesIO

import numpy as np

BINS = 64
# From so many rows on, two features are counted in one pass.
PAIRED_ROWS = 6_000
# Nodes with so many rows on average are counted one by one.
LARGE_NODE_ROWS = 2_000
# Two sums of whole numbers share one number, which is exact: one of them counts in units of this.
_BOTH = 1 << 26

Model = dict[str, np.ndarray]
# Feature, last bin going left, and value of each node.
Tree = tuple[np.ndarray, np.ndarray, np.ndarray]


def to_bytes(model: Model) -> bytes:
    out = BytesIO()
    np.savez_compressed(out, **model)
    return out.getvalue()


def from_bytes(data: bytes) -> Model:
    with np.load(BytesIO(data)) as found:
        return dict(found)


def balanced_weights(y: np.ndarray) -> np.ndarray:
    """Weights that give both classes the same total."""
    up = y.sum()
    return np.where(y == 1, len(y) / (2 * up), len(y) / (2 * (len(y) - up)))


def fit_logistic(x: np.ndarray, y: np.ndarray, C: float, max_iter: int) -> Model:
    """Balanced, standardized L2 logistic regression by Newton steps, halved while they don't improve."""
    center, scale = x.mean(0), x.std(0)
    scale[scale == 0] = 1
    a = np.hstack([(x - center) / scale, np.ones((len(x), 1))])
    w = C * balanced_weights(y)
    ridge = np.r_[np.ones(x.shape[1]), 0]
    beta = np.zeros(a.shape[1])

    def loss(b: np.ndarray) -> float:
        return float(w @ (np.logaddexp(0, a @ b) - y * (a @ b)) + ridge @ b**2 / 2)

    now = loss(beta)
    for _ in range(max_iter):
        p = _sigmoid(a @ beta)
        curve = (a * (w * p * (1 - p))[:, None]).T @ a + np.diag(ridge + 1e-10)
        step = np.linalg.solve(curve, a.T @ (w * (p - y)) + ridge * beta)
        while (new := loss(beta - step)) > now and np.abs(step).max() > 1e-12:
            step /= 2
        beta, gain, now = beta - step, now - new, new
        if gain < 1e-10 * max(1, abs(now)):
            break
    slope = beta[:-1] / scale
    return {"slope": slope, "level": np.array([beta[-1] - center @ slope])}


def _best_splits(worth: np.ndarray, fits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each node the position of the best column, the last bin going left, and whether the split gains anything."""
    gain = np.where(fits, worth, 0).reshape(len(worth), -1)
    best = gain.argmax(1)
    split = gain[np.arange(len(gain)), best] > 1e-12
    return best // BINS, np.where(split, best % BINS, BINS), split


def _nothing_split(depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    size = 2 ** (depth + 1) - 1
    return np.zeros(size, int), np.full(size, BINS), np.zeros(size)


def _unpacked(packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two whole numbers that share one: the one counted in units of ``_BOTH``, and the rest."""
    high = np.floor(packed / _BOTH)
    return high, packed - high * _BOTH


def _bagged_tree(bins: np.ndarray, times: np.ndarray, y: np.ndarray, weight: tuple[float, float], depth: int, draw, min_leaf: int) -> Tree:
    """One classification tree on rows that count ``times`` each, level by level; ``weight`` is that of class 0 and class 1.

    ``draw(nodes)`` names the features that each node of a level may use, and
    only those are counted.  One number holds both counts, of all rows and
    of class 1, so a single pass sums them exactly.
    """
    count = bins.shape[1]
    feature, cut, value = _nothing_split(depth)
    codes, row = bins.ravel(), np.flatnonzero(times)
    both = (times * (1 + y * float(_BOTH))).take(row)
    node = np.zeros(len(row), int)

    def weights(packed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        up, rows = _unpacked(packed)
        return rows, weight[1] * up, weight[1] * up + weight[0] * (rows - up)

    def sums(drawn: np.ndarray) -> np.ndarray:
        nodes = len(drawn)
        if len(row) < LARGE_NODE_ROWS * nodes:
            place = node * BINS
            found = [np.bincount(codes.take((c * count).take(node) + row) + place, both, nodes * BINS) for c in drawn.T]
            return np.stack([one.reshape(nodes, BINS) for one in found], 1)
        mine = (np.flatnonzero(node == k) for k in range(nodes))
        parts = ((row.take(rows), both.take(rows)) for rows in mine)
        return np.array([[np.bincount(bins[c].take(rows), part, BINS) for c in some] for some, (rows, part) in zip(drawn, parts)])

    for level in range(depth + 1):
        nodes, first = 2**level, 2**level - 1
        _, up, total = weights(np.bincount(node, both, nodes))
        value[first : first + nodes] = up / np.maximum(total, 1e-12)
        if level == depth:
            break
        drawn = draw(nodes)
        rows, ups, totals = weights(sums(drawn).cumsum(2))
        rest, up, total = rows[:, :, -1:] - rows, up[:, None, None], total[:, None, None]
        worth = ups**2 / np.maximum(totals, 1e-12) + (up - ups) ** 2 / np.maximum(total - totals, 1e-12) - up**2 / np.maximum(total, 1e-12)
        column, last, _ = _best_splits(worth, np.minimum(rows, rest) >= max(min_leaf, 1))
        here = slice(first, first + nodes)
        feature[here], cut[here] = drawn[np.arange(nodes), column], last
        node = 2 * node + (codes.take((feature[here] * count).take(node) + row) > last.take(node))
    return feature, cut, value


def _goes_right(columns: np.ndarray, feature: np.ndarray, limit: np.ndarray, split: np.ndarray, node: np.ndarray) -> np.ndarray:
    """Whether each row exceeds the limit of its node; a few passes for each node are faster than a look-up for each row."""
    right = np.zeros(len(node), bool)
    for k in np.flatnonzero(split):
        right |= (columns[feature[k]] > limit[k]) & (node == k)
    return right


def _in_pairs(bins: np.ndarray) -> np.ndarray:
    """One code for the bins of every two features; without a partner, the last feature is paired with zeros."""
    codes = bins[::2].astype(np.uint16) * np.uint16(BINS)
    codes[: len(bins) // 2] += bins[1::2]
    return codes


def _bin_sums(bins: np.ndarray, codes: np.ndarray, weights: np.ndarray, rows: np.ndarray | None = None) -> np.ndarray:
    """Sums of ``weights`` over the ``rows``, or all of them, in every bin of each feature.

    ``codes`` are those of ``_in_pairs``: with many rows, one pass for two features is faster.
    """
    paired = len(weights if rows is None else rows) >= PAIRED_ROWS
    places = codes if paired else bins
    if rows is not None:
        places, weights = (place.take(rows) for place in places), weights.take(rows)
    if not paired:
        return np.array([np.bincount(place, weights, BINS) for place in places])
    sums, ones = np.empty((len(codes), 2, BINS)), np.ones(BINS)
    for out, place in zip(sums, places):
        pair = np.bincount(place, weights, BINS * BINS).reshape(BINS, BINS)
        np.matmul(pair, ones, out=out[0])
        np.matmul(ones, pair, out=out[1])
    return sums.reshape(-1, BINS)[: len(bins)]


def _whole_units(values: np.ndarray, total: int, dither: np.ndarray | float) -> tuple[np.ndarray, float]:
    """``values`` in units that make their sizes add up to ``total`` at most, rounded without bias, and the units in 1."""
    size = np.abs(values).sum()
    units = 2.0 ** np.floor(np.log2(total / size)) if size else 1.0
    return np.floor(values * units + dither), units


def _boosted_tree(bins: np.ndarray, columns: np.ndarray, g: np.ndarray, h: np.ndarray, used: np.ndarray, depth: int,
                  l1: float, l2: float, min_child: float, dither: np.ndarray | float = 0.5) -> tuple[Tree, np.ndarray]:
    """One tree on slopes ``g`` and curvatures ``h``, both 0 for rows left out, and the leaf of every row.

    To choose the splits, both are rounded to small units and share one
    number, and two features share one pass; the leaves' values come from
    ``g`` and ``h`` themselves.  Only the smaller child of each split is
    summed; the other one is the rest of its parent.
    """
    count, width = len(g), len(columns)
    feature, cut, value = _nothing_split(depth)
    (slopes, g_units), (curves, h_units) = _whole_units(g, _BOTH // 2, dither), _whole_units(h, _BOTH // 2, dither)
    both, drawn = slopes * _BOTH + curves, bins[columns]
    codes = _in_pairs(drawn)

    def worth(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.maximum(np.abs(a) - l1, 0) ** 2 / np.maximum(b + l2, 1e-12)

    node, sums = np.zeros(count, np.min_scalar_type(2**depth)), _bin_sums(drawn, codes, both)[None]
    for level in range(depth):
        nodes, first = 2**level, 2**level - 1
        if level:
            small = np.bincount(node, minlength=nodes).reshape(-1, 2).argmin(1)
            mine = [np.flatnonzero((node == 2 * k + side) & used) for k, side in enumerate(small)]
            less, parents, pair = np.array([_bin_sums(drawn, codes, both, rows) for rows in mine]), sums, np.arange(len(small))
            sums = np.empty((len(small), 2, width, BINS))
            sums[pair, small], sums[pair, 1 - small] = less, parents - less
            sums = sums.reshape(nodes, width, BINS)
        g_left, h_left = _unpacked(sums.cumsum(2))
        g_left, h_left = g_left / g_units, h_left / h_units
        g_all, h_all = g_left[:, :, -1:], h_left[:, :, -1:]
        gain = worth(g_left, h_left) + worth(g_all - g_left, h_all - h_left) - worth(g_all, h_all)
        column, last, split = _best_splits(gain, np.minimum(h_left, h_all - h_left) >= min_child)
        here = slice(first, first + nodes)
        feature[here], cut[here] = columns[column], last
        node = 2 * node + _goes_right(bins, feature[here], last, split, node)
    leaves = 2**depth
    total_g, total_h = np.bincount(node, g, leaves), np.bincount(node, h, leaves)
    value[leaves - 1 :] = -np.sign(total_g) * np.maximum(np.abs(total_g) - l1, 0) / np.maximum(total_h + l2, 1e-12)
    return (feature, cut, value), node + np.intp(leaves - 1)


Bins = tuple[np.ndarray, np.ndarray]


def binned(x: np.ndarray) -> Bins:
    """The bin of every value, feature by feature, and the bins' upper edges; fits on the same rows can share them."""
    edges = np.quantile(x, np.arange(1, BINS) / BINS, axis=0, method="lower").T
    return np.stack([np.searchsorted(e, column, "left").astype(np.uint8) for e, column in zip(edges, x.T)]), edges


def _mixed(count: int) -> np.ndarray:
    """A fixed random order of rows.  Neighbours in time share their bins, and adding to one bin again and again is slow."""
    return np.random.default_rng(0).permutation(count)


def _pack(trees: list, edges: np.ndarray, **more: float) -> Model:
    feature, cut, value = map(np.array, zip(*trees))
    limit = np.where(cut < BINS - 1, edges[feature, np.minimum(cut, BINS - 2)], np.inf)
    return {"feature": feature, "limit": limit, "value": value} | {k: np.array([v]) for k, v in more.items()}


def fit_forest(x: np.ndarray, y: np.ndarray, trees: int, depth: int, min_leaf: int, seed: int, shared: Bins | None = None) -> Model:
    """Bagged, balanced classification trees; each split draws the square root of the features.

    Every tree has a random stream of its own, from which the levels draw in
    turn.  So a lower depth limit gives the same trees, cut off (see ``cut_forest``).
    """
    bins, edges = shared or binned(x)
    order = _mixed(len(y))
    bins, y, up = bins.take(order, 1), y[order], int(y.sum())
    weight = len(y) / (2 * (len(y) - up)), len(y) / (2 * up)
    width = x.shape[1]
    some = max(1, int(np.sqrt(width)))

    def grow(random: np.random.Generator) -> Tree:
        def draw(nodes: int) -> np.ndarray:
            return np.nonzero(random.random((nodes, width)).argsort(1) < some)[1].reshape(nodes, some)

        times = np.bincount(random.integers(0, len(y), len(y)), minlength=len(y))
        return _bagged_tree(bins, times, y, weight, depth, draw, min_leaf)

    return _pack([grow(random) for random in np.random.default_rng(seed).spawn(trees)], edges, share=1 / trees)


def cut_forest(model: Model, depth: int) -> Model:
    """The forest that ``fit_forest`` grows from the same rows with a lower depth limit."""
    nodes = 2 ** (depth + 1) - 1
    feature, limit = model["feature"][:, :nodes].copy(), model["limit"][:, :nodes].copy()
    feature[:, nodes // 2 :], limit[:, nodes // 2 :] = 0, np.inf
    return model | {"feature": feature, "limit": limit, "value": model["value"][:, :nodes]}


def _boost(bins: np.ndarray, gradient: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]], rounds: int, depth: int, rate: float,
           order: np.ndarray, row_sample: float, col_sample: float, seed: int, l1: float = 0.01, l2: float = 1.0, min_child: float = 3.0) -> list:
    """Second-order boosted trees; ``gradient`` gives slope and curvature of the loss at each row's margin.

    ``order`` is that of the rows in ``bins``.
    """
    random = np.random.default_rng(seed)
    width, count = bins.shape
    margin, grown, dither = np.zeros(count), [], np.random.default_rng(seed + 1).random(count)
    for _ in range(rounds):
        used = (random.random(count) < row_sample).take(order)
        columns = np.flatnonzero(random.permutation(width) < max(1, int(col_sample * width)))
        g, h = gradient(margin)
        (feature, cut, value), leaf = _boosted_tree(bins, columns, g * used, h * used, used, depth, l1, l2, min_child, dither)
        grown.append((feature, cut, rate * value))
        margin += (rate * value).take(leaf)
    return grown


def fit_boosted(x: np.ndarray, y: np.ndarray, shared: Bins | None = None, **settings: float) -> Model:
    """Boosted trees with logistic loss; positives weigh negatives / positives."""
    bins, edges = shared or binned(x)
    order = _mixed(len(y))
    y = y[order]
    weight = np.where(y == 1, (len(y) - y.sum()) / y.sum(), 1)

    def gradient(margin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        p = _sigmoid(margin)
        return weight * (p - y), weight * p * (1 - p)

    return _pack(_boost(bins.take(order, 1), gradient, order=order, **settings), edges)


def fit_boosted_value(x: np.ndarray, y: np.ndarray, **settings: float) -> Model:
    """Boosted trees with squared error for a number instead of a class.

    The number is standardized first, so that the penalties mean the same
    whatever its unit.
    """
    bins, edges = binned(x)
    center, scale = y.mean(), y.std() or 1.0
    order = _mixed(len(y))
    target, flat = ((y - center) / scale)[order], np.ones(len(y))
    return _pack(_boost(bins.take(order, 1), lambda margin: (margin - target, flat), order=order, **settings), edges, center=center, scale=scale)


def probability_up(model: Model, x: np.ndarray) -> np.ndarray:
    """Probability of class 1; NaN if the model has only seen class 0."""
    if "only" in model:
        return np.full(len(x), 1.0 if model["only"][0] else np.nan)
    if "slope" in model:
        return _sigmoid(x @ model["slope"] + model["level"][0])
    return _vote(model, _leaves(model, _ranked(model, x)))


def ranking_quality(y: np.ndarray, score: np.ndarray) -> float | None:
    """ROC AUC, ties counting one half; None if a class is absent."""
    up, down = np.sort(score[y == 1]), np.sort(score[y == 0])
    if not len(up) or not len(down):
        return None
    below = np.searchsorted(down, up, "left").sum() + np.searchsorted(down, up, "right").sum()
    return float(below / 2 / (len(up) * len(down)))


def value(model: Model, x: np.ndarray) -> np.ndarray:
    """The number that ``fit_boosted_value`` expects for each row."""
    return model["center"][0] + model["scale"][0] * sum(_leaves(model, _ranked(model, x)), np.zeros(len(x)))


def probabilities_with(model: Model, x: np.ndarray, other: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Probability of class 1 when one feature has the values of ``other``, for each feature that the model uses.

    Only the trees that ask for the feature are walked again.  Values that
    don't differ leave the probabilities exactly as they are.
    """
    if "slope" in model:
        margin = x @ model["slope"] + model["level"][0]
        for k in np.flatnonzero(model["slope"]):
            yield int(k), _sigmoid(margin + (other[:, k] - x[:, k]) * model["slope"][k])
    elif "feature" in model:
        (ranks, limits), (others, _) = _ranked(model, x), _ranked(model, other)
        leaves = list(_leaves(model, (ranks, limits)))
        asked = np.where(np.isfinite(model["limit"]), model["feature"], -1)
        for k in np.unique(asked[asked >= 0]):
            changed, trees = ranks.copy(), np.flatnonzero((asked == k).any(1))
            changed[k] = others[k]
            new = dict(zip(trees, _leaves(model, (changed, limits), trees)))
            yield int(k), _vote(model, (new.get(t, old) for t, old in enumerate(leaves)))


Ranked = tuple[np.ndarray, np.ndarray]


def _ranked(model: Model, x: np.ndarray) -> Ranked:
    """The rank of every value, feature by feature, among the limits that the trees ask for, and that of each limit.

    Ranks answer the same questions as the values, and are short.
    """
    asked = np.isfinite(model["limit"])
    known = {k: np.unique(model["limit"][asked & (model["feature"] == k)]) for k in np.unique(model["feature"][asked])}
    kind = np.min_scalar_type(max(map(len, known.values()), default=0))
    ranks, limits = np.zeros(x.shape[::-1], kind), np.zeros(asked.shape, kind)
    for k, values in known.items():
        here = asked & (model["feature"] == k)
        limits[here] = np.searchsorted(values, model["limit"][here])
        ranks[k] = np.where(np.isnan(x[:, k]), 0, np.searchsorted(values, x[:, k]))
    return ranks, limits


def _leaves(model: Model, ranked: Ranked, trees: Iterable[int] | None = None) -> Iterator[np.ndarray]:
    """The values of the leaves that the rows reach, tree by tree."""
    ranks, limits = ranked
    asked = np.isfinite(model["limit"])
    depth = int(np.log2(asked.shape[1] + 1)) - 1
    for tree in range(len(asked)) if trees is None else trees:
        node = np.zeros(ranks.shape[1], np.min_scalar_type(2**depth))
        for first in (2**level - 1 for level in range(depth)):
            here = slice(first, 2 * first + 1)
            node = 2 * node + _goes_right(ranks, model["feature"][tree, here], limits[tree, here], asked[tree, here], node)
        yield model["value"][tree, 2**depth - 1 :].take(node)


def _vote(model: Model, leaves: Iterable[np.ndarray]) -> np.ndarray:
    total = sum(leaves)
    return np.clip(total * model["share"][0], 0, 1) if "share" in model else _sigmoid(total)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))
