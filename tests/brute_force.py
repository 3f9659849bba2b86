"""Brute-force reference implementations of tree scoring and Shapley values."""

import math
from collections import defaultdict
from itertools import combinations


def margin(model, row):
    known_features = {feature["name"] for feature in model["features"]}
    values = _feature_values(model, row)
    return model["base_margin"] + sum(
        _expected_value(tree, values, known_features) for tree in _group_trees(model)
    )


def shapley_values(model, row):
    """Compute exact Shapley values over all coalitions. They are additive, so sum them per tree."""
    values = _feature_values(model, row)
    totals = dict.fromkeys(values, 0.0)
    for tree in _group_trees(model):
        features = sorted({node["feature"] for node in tree.values()} - {None})
        for feature in features:
            other_features = [other for other in features if other != feature]
            for size in range(len(features)):
                weight = 1 / (len(features) * math.comb(len(other_features), size))
                for coalition in map(set, combinations(other_features, size)):
                    contribution = _expected_value(tree, values, {*coalition, feature})
                    contribution -= _expected_value(tree, values, coalition)
                    totals[feature] += weight * contribution
    return totals


def roc_auc(pairs):
    """Compute ROC AUC from (label, score) pairs by comparing every positive with every negative."""
    positives = [score for label, score in pairs if label]
    negatives = [score for label, score in pairs if not label]
    concordant_pairs = sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
    return concordant_pairs / (len(positives) * len(negatives))


def _group_trees(model):
    trees = defaultdict(dict)
    for node in model["nodes"]:
        trees[node["tree"]][node["node"]] = node
    return trees.values()


def _feature_values(model, row):
    def get_default_value(feature):
        return "Unknown" if feature["categorical"] else feature["train_median"] or 0.0

    return {
        f["name"]: row.get(f["name"], get_default_value(f)) for f in model["features"]
    }


def _expected_value(tree, values, known_features, node_id=0):
    node = tree[node_id]
    if node["feature"] is None:
        return node["leaf"]
    children = node["yes_node"], node["no_node"]
    if node["feature"] not in known_features:
        weighted = (
            tree[c]["cover"] * _expected_value(tree, values, known_features, c)
            for c in children
        )
        return sum(weighted) / node["cover"]
    value = values[node["feature"]]
    if node["levels"] is not None:
        take_yes_branch = value in node["levels"]
    else:
        take_yes_branch = value is not None and value < node["cut"]
    return _expected_value(
        tree, values, known_features, children[0 if take_yes_branch else 1]
    )
