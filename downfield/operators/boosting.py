"""The members of the betting ensemble, fitted on the rows of one fold as arrays."""

from __future__ import annotations

import io
from dataclasses import dataclass

import numpy as np

from downfield.operators.logistic import chance, with_constant

BINS = 32
# Numbers handled by one array operation, so that they stay in the processor's cache.
BLOCK = 1 << 15
# Mean rows of a leaf from which pairs of columns are summed up together.
PAIRED_ROWS = 1500


@dataclass(frozen=True)
class Boosting:
    """Settings of one boosted-tree member; rows and features are shares sampled per tree."""
    trees: int
    rate: float
    depth: int
    leaves: int
    rows: float
    features: float
    rows_per_leaf: int
    weight_per_leaf: float
    penalty: float
    seed: int = 42


WEIGHTED = Boosting(900, 0.01, 6, 64, 0.7, 0.7, 1, 1.0, 1.0)
UNWEIGHTED = Boosting(750, 0.02, 30, 30, 0.8, 0.8, 25, 1e-3, 0.0)


def _code_sums(codes, n_codes, leaves, statistics):
    """Sums of each statistic per leaf, row of `codes` and code; `leaves` holds the rows of each leaf."""
    rows = np.concatenate(leaves)
    shift = np.repeat(np.arange(len(leaves)) * n_codes, [len(leaf) for leaf in leaves])
    values = [None if v is None else v[rows] for v in statistics]
    sums = np.empty((len(values), len(leaves), len(codes), n_codes))
    step = max(1, BLOCK // max(1, len(rows)))
    for start in range(0, len(codes), step):
        part = codes[start:start + step].take(rows, axis=1)
        n = len(part)
        at = (part + (shift + np.arange(n)[:, None] * (len(leaves) * n_codes))).ravel()
        for found, v in zip(sums, values, strict=True):
            found[:, start:start + n] = np.bincount(
                at, v if v is None or n == 1 else np.tile(v, n), n * len(leaves) * n_codes,
            ).reshape(n, -1, n_codes).swapaxes(0, 1)
    return sums


def _leaf_sums(codes, pairs, leaves, statistics):
    """Sums of each statistic per leaf, column and bin.

    Large leaves are summed up for two columns at once, by pairs of bins, which then give both.
    """
    if sum(map(len, leaves)) < PAIRED_ROWS * len(leaves):
        return _code_sums(codes, BINS, leaves, statistics)
    both = _code_sums(pairs, BINS * BINS, leaves, statistics)
    both = both.reshape(*both.shape[:3], BINS, BINS)
    sums = np.stack((both.sum(axis=-1), both.sum(axis=-2)), axis=3)
    return sums.reshape(*both.shape[:2], -1, BINS)[:, :, :len(codes)]


def _best_splits(sums, settings):
    """Per leaf the gain, column and bin of its best cut, and slope and curvature below the cut and
    in all; no gain if no cut is allowed."""
    below = sums.cumsum(axis=-1)
    total = below[..., -1:]
    above = total - below
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = (below[0] ** 2 / (below[1] + settings.penalty) + above[0] ** 2 / (above[1] + settings.penalty)
                - total[0] ** 2 / (total[1] + settings.penalty))
    allowed = np.minimum(below[1], above[1]) >= settings.weight_per_leaf
    if len(sums) > 2:
        allowed &= np.minimum(below[2], above[2]) >= settings.rows_per_leaf
    gain = np.where(allowed & np.isfinite(gain), gain, 0.0).reshape(len(gain), -1)
    best = gain.argmax(axis=1)
    every = np.arange(len(gain))
    low = below[:2].reshape(2, len(gain), -1)[:, every, best]
    return list(zip(gain[every, best], best // BINS, best % BINS, low.T, total[:2, :, 0, 0].T, strict=True))


def fit_trees(x: np.ndarray, y: np.ndarray, weights: np.ndarray, settings: Boosting) -> np.ndarray:
    """Boost trees on log loss; returns nodes as `feature, cut, low child, high child, value`.

    The result has one row of nodes per tree. A leaf has feature -1. Cuts lie between the
    quantile bins of the training values. Each tree grows at its best leaf first, or at all leaves
    at once if their number cannot reach its limit.

    Only the smaller side of a cut is summed up; the larger one is what remains of their parent.
    Slopes and curvatures are rounded to a grid so fine that all their sums are exact.
    """
    draw = np.random.default_rng(settings.seed)
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1], method="lower")) for c in x.T]
    codes = np.array([np.searchsorted(c, v) for c, v in zip(cuts, x.T, strict=True)], dtype=np.uint8)
    margin = np.zeros(len(y))
    nodes = np.zeros((settings.trees, 2 * settings.leaves - 1, 5))
    nodes[:, :, 0] = -1
    some_rows = max(1, round(settings.rows * len(y)))
    some_columns = max(1, round(settings.features * x.shape[1]))
    grid = 2.0 ** (51 - np.ceil(np.log2(weights.sum() + 1)))
    all_at_once = settings.leaves >= 2 ** settings.depth
    for tree in nodes:
        p = chance(margin)
        slope, curve = (np.rint(v * grid) / grid for v in (weights * (p - y), weights * p * (1 - p)))
        # A leaf that needs some curvature has a row; only higher numbers of rows must be counted.
        statistics = (slope, curve, None) if settings.rows_per_leaf > 1 else (slope, curve)
        order = draw.permutation(len(y))
        columns = np.sort(draw.permutation(x.shape[1])[:some_columns])
        drawn = codes[columns]
        pairs = drawn[::2].astype(np.uint16) * BINS
        pairs[:some_columns // 2] += drawn[1::2]
        # Rows of each leaf: those that it learns from, and the others, which it only moves.
        held = {0: (np.sort(order[:some_rows]), np.sort(order[some_rows:]))}
        growing: list[tuple] = []

        def consider(leaves, depth, sums):
            for node, leaf_sums, split in zip(leaves, sums.swapaxes(0, 1), _best_splits(sums, settings), strict=True):
                if split[0] > 1e-12:
                    growing.append((*split, node, depth, leaf_sums))

        def value(sums):
            return -settings.rate * sums[0] / (sums[1] + settings.penalty + 1e-12)

        tree[0, 4] = value((slope[held[0][0]].sum(), curve[held[0][0]].sum()))
        if settings.depth and some_rows >= 2 * settings.rows_per_leaf:
            consider([0], 0, _leaf_sums(drawn, pairs, [held[0][0]], statistics))
        used = 1
        while growing and used + 2 <= tree.shape[0]:
            if all_at_once:
                chosen, growing[:] = growing[:], []
            else:
                chosen = [growing.pop(max(range(len(growing)), key=lambda i: growing[i][0]))]
            smaller, larger, parents = [], [], []
            for _, column, cut, low, total, node, depth, sums in chosen:
                feature = columns[column]
                tree[node, :4] = feature, cuts[feature][cut], used, used + 1
                tree[used, 4], tree[used + 1, 4] = value(low), value(total - low)
                sides = [(rows, codes[feature].take(rows) <= cut) for rows in held.pop(node)]
                held[used] = tuple(rows[is_low] for rows, is_low in sides)
                held[used + 1] = tuple(rows[~is_low] for rows, is_low in sides)
                pair = sorted((used, used + 1), key=lambda child: len(held[child][0]))
                if depth + 1 < settings.depth and len(held[pair[1]][0]) >= 2 * settings.rows_per_leaf:
                    smaller.append(pair[0])
                    larger.append(pair[1])
                    parents.append(sums)
                used += 2
            if smaller:
                # Leaves considered together have the same depth.
                sums = _leaf_sums(drawn, pairs, [held[node][0] for node in smaller], statistics)
                rest = np.stack(parents, axis=1) - sums
                consider([*smaller, *larger], depth + 1, np.concatenate((sums, rest), axis=1))
        for node, parts in held.items():
            for rows in parts:
                margin[rows] += tree[node, 4]
    return nodes


def tree_chances(nodes: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Probability of label 1 from boosted trees.

    Some rows at a time go down all trees side by side; a row that has reached a leaf stays there.
    """
    n_trees, size = nodes.shape[:2]
    first = np.arange(n_trees)[:, None] * size
    inner = nodes[:, :, 0] >= 0
    feature = np.where(inner, nodes[:, :, 0], 0).astype(np.int64).ravel()
    cut, value = nodes[:, :, 1].ravel(), nodes[:, :, 4].ravel()
    own = np.arange(size)
    # Of each node the next one for values above its cut, then for those up to it.
    after = np.stack([np.where(inner, nodes[:, :, side], own) + first for side in (3, 2)], axis=-1)
    after = after.astype(np.int64).ravel()
    margin = np.empty(len(x))
    step = max(1, BLOCK // n_trees)
    for start in range(0, len(x), step):
        rows = np.ascontiguousarray(x[start:start + step])
        at = np.arange(len(rows)) * x.shape[1]
        place, before = np.repeat(first, len(rows), axis=1), None
        while before is None or not np.array_equal(place, before):
            before = place
            low = rows.ravel().take(feature.take(place) + at) <= cut.take(place)
            place = after.take(2 * place + low)
        margin[start:start + step] = value.take(place).sum(axis=0)
    return chance(margin)


# Soft-vote weights of the members.
VOTE = {"weighted": 0.50, "logistic": 0.05, "unweighted": 0.45}
TREE_MEMBERS = ("weighted", "unweighted")


def fit_tree_members(x: np.ndarray, y: np.ndarray, members: tuple[str, ...]) -> dict[str, np.ndarray]:
    """Fit those of the named members that are trees, on standardised training rows."""
    model = {}
    if "weighted" in members:
        ratio = (y == 0).sum() / y.sum() if y.sum() else 1.0
        model["weighted"] = fit_trees(x, y, np.where(y == 1, ratio, 1.0), WEIGHTED)
    if "unweighted" in members:
        model["unweighted"] = fit_trees(x, y, np.ones(len(y)), UNWEIGHTED)
    return model


def vote(model: dict[str, np.ndarray], x: np.ndarray) -> np.ndarray:
    """Probability of label 1 for standardised rows: the weighted mean of the members held."""
    found = {name: chance(with_constant(x) @ model[name]) if name == "logistic"
             else tree_chances(model[name], x) for name in VOTE if name in model}
    total = sum(VOTE[name] for name in found)
    return sum(VOTE[name] * p for name, p in found.items()) / total


def to_bytes(model: dict[str, np.ndarray]) -> bytes:
    file = io.BytesIO()
    np.savez_compressed(file, **model)
    return file.getvalue()


def from_bytes(data: bytes) -> dict[str, np.ndarray]:
    with np.load(io.BytesIO(data), allow_pickle=False) as arrays:
        return {name: arrays[name] for name in arrays.files}
