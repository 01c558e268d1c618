"""Portable representations of trained models, as stored in the saved_models and saved_trees tables.

A model's *output* is the log-odds of phishing, except for decision trees and random forests, which output the
probability. The methods take a matrix with one row per entry of ``features`` and run on executors.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

NAIVE_BAYES = "Naive Bayes"
DECISION_TREE = "Decision Tree"
RANDOM_FOREST = "Random Forest"
GRADIENT_BOOSTING = "Gradient Boosting"
LOGISTIC_REGRESSION = "Logistic Regression"
# Ties between models are broken in this order.
MODEL_NAMES = (
    NAIVE_BAYES,
    DECISION_TREE,
    RANDOM_FOREST,
    GRADIENT_BOOSTING,
    LOGISTIC_REGRESSION,
)


def logistic(log_odds: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-log_odds))


@dataclass(frozen=True)
class Model(ABC):
    model_id: int
    name: str
    features: Sequence[str]
    intercept: float

    @property
    @abstractmethod
    def used(self) -> list[int]:
        """Indices of the features that the output depends on."""

    @abstractmethod
    def output(self, matrix: np.ndarray) -> np.ndarray: ...

    @property
    def outputs_probability(self) -> bool:
        return self.name in (DECISION_TREE, RANDOM_FOREST)

    def probability(self, matrix: np.ndarray) -> np.ndarray:
        return (
            self.output(matrix)
            if self.outputs_probability
            else logistic(self.output(matrix))
        )


class FeatureTerm(NamedTuple):
    """Parameters of one feature's term in an additive model, applied to z = (value - center) / spread."""

    feature: str
    center: float = 0.0
    spread: float = 1.0
    weight: float | None = None
    mean0: float | None = None
    var0: float | None = None
    mean1: float | None = None
    var1: float | None = None


@dataclass(frozen=True)
class AdditiveModel(Model):
    """Logistic regression or Gaussian naive Bayes: the intercept plus one term per feature."""

    terms: Sequence[FeatureTerm]

    @property
    def used(self) -> list[int]:
        return [self.features.index(term.feature) for term in self.terms]

    def term_outputs(self, matrix: np.ndarray) -> np.ndarray:
        """Return each term's contribution to the log-odds, one row per term."""
        outputs = matrix[self.used]
        for values, term in zip(outputs, self.terms):
            z = (values - term.center) / term.spread
            if self.name == LOGISTIC_REGRESSION:
                values[:] = term.weight * z
            else:
                distances = (z - term.mean0) ** 2 / term.var0 - (
                    z - term.mean1
                ) ** 2 / term.var1
                values[:] = (distances + math.log(term.var0 / term.var1)) / 2
        return outputs

    def output(self, matrix: np.ndarray) -> np.ndarray:
        return self.intercept + self.term_outputs(matrix).sum(axis=0)


class Tree:
    """A binary tree stored as arrays indexed by node. Node 0 is the root, and a leaf's children point to itself."""

    def __init__(self, nodes: Sequence[dict], features: Sequence[str]):
        feature_indices = {feature: index for index, feature in enumerate(features)} | {
            None: 0
        }
        self.is_leaf = np.array([node["feature"] is None for node in nodes])
        self.feature = np.array([feature_indices[node["feature"]] for node in nodes])
        self.threshold = np.array([node["threshold"] for node in nodes], float)
        self.children = np.array(
            [(n["left_node"] or i, n["right_node"] or i) for i, n in enumerate(nodes)]
        )
        self.cover = np.array([node["cover"] for node in nodes], float)
        self.value = np.array([node["leaf_value"] for node in nodes], float)
        self.depth, level = 0, np.zeros(1, int)
        while (level := self.children[level[~self.is_leaf[level]]].ravel()).size:
            self.depth += 1

    @property
    def mean_value(self) -> float:
        """The mean leaf value over the training rows."""
        return float(
            self.cover[self.is_leaf] @ self.value[self.is_leaf] / self.cover[0]
        )

    def leaf_values(self, matrix: np.ndarray) -> np.ndarray:
        n_rows = matrix.shape[1]
        row_indices = np.arange(n_rows)
        feature_offsets = self.feature * n_rows
        node_ids = np.zeros(n_rows, int)
        for _ in range(self.depth):
            goes_right = matrix.take(
                feature_offsets.take(node_ids) + row_indices
            ) > self.threshold.take(node_ids)
            node_ids = self.children.take(2 * node_ids + goes_right)
        return self.value.take(node_ids)


@dataclass(frozen=True)
class TreeModel(Model):
    """A tree-based model that outputs the mean of its trees' leaf values, or for boosting their sum plus intercept."""

    trees: Sequence[Tree]

    @property
    def used(self) -> list[int]:
        return sorted(
            {
                int(feature)
                for tree in self.trees
                for feature in tree.feature[~tree.is_leaf]
            }
        )

    @property
    def divisor(self) -> int:
        return len(self.trees) if self.outputs_probability else 1

    def combine(self, tree_values):
        """Aggregate per-tree values (scalars or arrays) into the model output."""
        return sum(tree_values) / self.divisor + (
            0.0 if self.outputs_probability else self.intercept
        )

    def output(self, matrix: np.ndarray) -> np.ndarray:
        matrix = np.ascontiguousarray(matrix)
        return self.combine(tree.leaf_values(matrix) for tree in self.trees)
