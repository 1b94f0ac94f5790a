"""Fit a rule ensemble on a bounded sample: grow trees, then weight their paths with the lasso."""

from collections.abc import Iterator

import numpy as np

from claimloom.llm.training import sigmoid

# A conjunction of conditions, mapping (feature index, `<=` or `>`) to a threshold.
Rule = dict[tuple[int, str], float]

_FEATURES_PER_SPLIT = 4
_MIN_SAMPLES_LEAF = 2
_LASSO_STEPS = 1500


def extract_forest_rules(
    features: np.ndarray, is_positive: np.ndarray, n_trees: int, max_depth: int
) -> tuple[list[Rule], np.ndarray]:
    """Return the decision paths to all random forest nodes and a row-by-rule indicator matrix.

    Rules that match identical or complementary sets of rows are deduplicated, keeping the shortest.
    """
    rng, unique_rules = np.random.default_rng(0), {}
    bootstrap_samples = (
        rng.integers(len(is_positive), size=len(is_positive)) for _ in range(n_trees)
    )
    rules = [
        rule
        for rows in bootstrap_samples
        for rule in _grow_tree_rules(
            features[rows], is_positive[rows], {}, max_depth, rng
        )
    ]
    for rule in sorted(rules, key=len):
        mask = _matches_rule(features, rule)
        unique_rules.setdefault((mask ^ mask[0]).tobytes(), (rule, mask))
    rule_masks = np.array([mask for _, mask in unique_rules.values()]).reshape(
        -1, len(is_positive)
    )
    return [rule for rule, _ in unique_rules.values()], rule_masks.T


def fit_lasso_logistic(
    features: np.ndarray,
    is_positive: np.ndarray,
    sample_weights: np.ndarray,
    penalty: float,
) -> tuple[float, np.ndarray]:
    """Fit the intercept and sparse coefficients using accelerated proximal gradient descent."""
    normalized_weights = (sample_weights / sample_weights.sum()).astype(np.float32)
    means = normalized_weights @ features
    design = np.column_stack([features - means, np.ones(len(is_positive), np.float32)])
    step_size = 4 / np.linalg.eigvalsh(design.T * normalized_weights @ design)[-1]
    shrinkage = np.append(np.full(len(means), step_size * penalty), 0).astype(
        np.float32
    )
    coefs = lookahead = np.zeros(design.shape[1], np.float32)
    for step in range(_LASSO_STEPS):
        updated = (
            lookahead
            - step_size
            * (normalized_weights * (sigmoid(design @ lookahead) - is_positive))
            @ design
        )
        prev_coefs = coefs
        coefs = updated - updated.clip(-shrinkage, shrinkage)
        lookahead = coefs + step / (step + 3) * (coefs - prev_coefs)
    return float(coefs[-1] - means @ coefs[:-1]), coefs[:-1]


def _grow_tree_rules(
    features: np.ndarray,
    is_positive: np.ndarray,
    rule: Rule,
    max_depth: int,
    rng: np.random.Generator,
) -> Iterator[Rule]:
    """Grow a subtree below the node defined by `rule` and yield a rule for each new node.

    A later threshold for the same feature and operator is always tighter than the one it replaces.
    """
    if not max_depth or is_positive.all() or not is_positive.any():
        return
    candidates = rng.choice(
        features.shape[1], _FEATURES_PER_SPLIT, replace=False
    ).tolist()
    gain, threshold, feature_index = max(
        (*_find_best_split(features[:, i], is_positive), i) for i in candidates
    )
    if gain > 0:
        for op in ("<=", ">"):
            child = rule | {(feature_index, op): threshold}
            mask = _matches_rule(features, child)
            yield child
            yield from _grow_tree_rules(
                features[mask], is_positive[mask], child, max_depth - 1, rng
            )


def _find_best_split(
    values: np.ndarray, is_positive: np.ndarray
) -> tuple[float, float]:
    """Return the largest Gini impurity decrease and its threshold, midway between two values."""
    order = np.argsort(values)
    values, n_left = values[order], np.arange(1, len(values))
    n_right = len(values) - n_left
    residual_sums = np.cumsum(is_positive[order] - is_positive.mean())[:-1]
    is_valid = (values[1:] > values[:-1]) & (
        np.minimum(n_left, n_right) >= _MIN_SAMPLES_LEAF
    )
    gains = residual_sums**2 / (n_left * n_right) * is_valid
    best = gains.argmax()
    return float(gains[best]), float(values[best : best + 2].mean())


def _matches_rule(features: np.ndarray, rule: Rule) -> np.ndarray:
    masks = [
        (features[:, i] > threshold) == (op == ">")
        for (i, op), threshold in rule.items()
    ]
    return np.all(masks, axis=0)
