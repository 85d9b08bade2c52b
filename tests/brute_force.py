"""Brute-force reference implementations of the statistics and trees, based on their definitions."""

import math
from itertools import combinations
from statistics import NormalDist

import numpy as np

NORMAL = NormalDist()


def sorted_non_nan(values) -> np.ndarray:
    values = np.asarray(values, float)
    return np.sort(values[~np.isnan(values)])


def varies(values) -> bool:
    return len(values) > 0 and values.min() < values.max()


def fit_normal(x) -> tuple:
    return (len(x), x.mean(), x.std()) if len(x) else (0, None, None)


def skew(x) -> float | None:
    return ((x - x.mean()) ** 3).mean() / x.var() ** 1.5 if varies(x) else None


def pearson(x, y) -> float | None:
    x, y = np.asarray(x, float), np.asarray(y, float)
    valid = ~np.isnan(x + y)
    return (
        np.corrcoef(x[valid], y[valid])[0, 1]
        if varies(x[valid]) and varies(y[valid])
        else None
    )


def shapiro_wilk(x) -> tuple:
    n = len(x)
    if n < 3 or not varies(x):
        return None, None
    w = min(1.0, (_shapiro_weights(n) @ (x - x.mean())) ** 2 / (n * x.var()))
    if n == 3:
        p = 6 / math.pi * (math.asin(math.sqrt(w)) - math.pi / 3)
    elif n <= 11:
        mean = 0.544 - 0.39978 * n + 0.025054 * n**2 - 0.0006714 * n**3
        sigma = math.exp(1.3822 - 0.77857 * n + 0.062767 * n**2 - 0.0020322 * n**3)
        p = _upper_tail((-math.log(0.459 * n - 2.273 - math.log(1 - w)) - mean) / sigma)
    else:
        log_n = math.log(n)
        mean = -1.5861 - 0.31082 * log_n - 0.083751 * log_n**2 + 0.0038915 * log_n**3
        p = _upper_tail(
            (math.log(1 - w) - mean)
            / math.exp(-0.4803 - 0.082676 * log_n + 0.0030302 * log_n**2)
        )
    return w, p if p >= 1e-9 else 0.0


def _shapiro_weights(n: int) -> np.ndarray:
    if n == 3:
        return np.array([-1, 0, 1]) * math.sqrt(0.5)
    m = np.array([NORMAL.inv_cdf((i - 0.375) / (n + 0.25)) for i in range(1, n + 1)])
    powers = n ** (-np.arange(1, 6) / 2)
    corrections = [
        powers @ [0.042981, -0.293762, -1.752461, 5.682633, -3.582633],
        powers @ [0.221157, -0.147981, -2.071190, 4.434685, -2.706056],
    ]
    k = 2 if n > 5 else 1
    outer = m[-k:] / np.linalg.norm(m) + corrections[-k:]
    inner = m[k:-k]
    return np.concatenate(
        [
            -outer[::-1],
            inner / np.linalg.norm(inner) * math.sqrt(1 - 2 * outer @ outer),
            outer,
        ]
    )


def _upper_tail(z: float) -> float:
    return math.erfc(z / math.sqrt(2)) / 2


def ks_distance(x) -> float | None:
    if not varies(x):
        return None
    normal_cdf = np.array([_upper_tail(-z) for z in (x - x.mean()) / x.std()])
    ecdf = np.arange(len(x) + 1) / len(x)
    return max((ecdf[1:] - normal_cdf).max(), (normal_cdf - ecdf[:-1]).max())


def log_likelihood(x, power: float) -> float:
    logs = np.log1p(x)
    offsets = logs - logs[0]
    z = np.expm1(power * offsets) / power if power else offsets
    return (power - 1) * logs.sum() - len(x) / 2 * (
        math.log(z.var()) + 2 * power * logs[0]
    )


def soft_threshold(total: float, l1: float) -> float:
    return math.copysign(max(abs(total) - l1, 0), total)


def weight(residuals, l1: float = 0.0, l2: float = 1.0) -> float:
    return soft_threshold(residuals.sum(), l1) / (len(residuals) + l2)


def goes_left(values, threshold: float, missing_left: bool) -> np.ndarray:
    return np.where(np.isnan(values), missing_left, values <= threshold)


def find_best_split(
    columns: dict,
    residuals,
    min_leaf: int = 1,
    l1: float = 0.0,
    l2: float = 1.0,
    thresholds=None,
):
    """Return (feature, threshold, missing_left, gain) for the best valid split, or None."""

    def score_node(node_residuals) -> float:
        return soft_threshold(node_residuals.sum(), l1) ** 2 / (
            len(node_residuals) + l2
        )

    candidates = []
    for name, values in sorted(columns.items()):
        for threshold in (
            thresholds[name] if thresholds else np.unique(sorted_non_nan(values))[:-1]
        ):
            for missing_left in (True, False):
                left_mask = goes_left(values, threshold, missing_left)
                if min_leaf <= left_mask.sum() <= len(left_mask) - min_leaf:
                    gain = (
                        score_node(residuals[left_mask])
                        + score_node(residuals[~left_mask])
                        - score_node(residuals)
                    ) / 2
                    candidates.append((name, threshold, missing_left, gain))
    best_gain = max((gain for *_, gain in candidates), default=None)
    return next(
        (
            split
            for split in candidates
            if split[3] >= best_gain - 1e-9 * abs(best_gain)
        ),
        None,
    )


def build_tree(
    columns: dict, residuals, depth: int, min_gain: float, node_no: int = 1, **options
) -> tuple[list, np.ndarray]:
    """Return a pruned tree's nodes (node_no, is_leaf, n, weight, *split) and per-row leaf weights."""
    node_weight = weight(residuals, options.get("l1", 0.0), options.get("l2", 1.0))
    no_split = (None,) * 4
    leaf = [(node_no, True, len(residuals), node_weight, *no_split)], np.full(
        len(residuals), node_weight
    )
    split = find_best_split(columns, residuals, **options) if depth else None
    if split is None:
        return leaf
    left_mask = goes_left(columns[split[0]], *split[1:3])
    nodes = [(node_no, False, len(residuals), node_weight, *split)]
    fitted = np.empty(len(residuals))
    for child_no, mask in enumerate((left_mask, ~left_mask), 2 * node_no):
        child_columns = {name: values[mask] for name, values in columns.items()}
        subtree, fitted[mask] = build_tree(
            child_columns, residuals[mask], depth - 1, min_gain, child_no, **options
        )
        nodes += subtree
    return leaf if len(nodes) == 3 and split[3] <= min_gain else (nodes, fitted)


def tree_expected_value(
    nodes, observed: dict, background: dict, node_no: int = 1
) -> float:
    """Return a tree's expected value given `observed` features, averaging others over `background`."""
    node = nodes.loc[node_no]
    if node.feature is None:
        return node.leaf_value
    left_mask = goes_left(background[node.feature], node.threshold, node.missing_left)
    left_prob = left_mask.mean()
    if node.feature in observed:
        left_prob = float(
            goes_left(observed[node.feature], node.threshold, node.missing_left)
        )
    branches = (
        (2 * node_no, left_mask, left_prob),
        (2 * node_no + 1, ~left_mask, 1 - left_prob),
    )
    return sum(
        prob
        * tree_expected_value(
            nodes, observed, {name: x[mask] for name, x in background.items()}, child_no
        )
        for child_no, mask, prob in branches
        if prob
    )


def shapley_values(trees: list, row: dict, background: dict) -> list[float]:
    """Average each feature's marginal contribution to `tree_expected_value` over all orderings."""
    contributions = dict.fromkeys(row, 0.0)
    for nodes in trees:
        split_features = set(nodes.feature.dropna())
        coalition_values = {
            frozenset(names): tree_expected_value(
                nodes, {name: row[name] for name in names}, background
            )
            for size in range(len(split_features) + 1)
            for names in combinations(split_features, size)
        }
        for coalition, value in coalition_values.items():
            for name in split_features - coalition:
                normalizer = len(split_features) * math.comb(
                    len(split_features) - 1, len(coalition)
                )
                contributions[name] += (
                    coalition_values[coalition | {name}] - value
                ) / normalizer
    return list(contributions.values())
