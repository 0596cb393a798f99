"""Gradient-boosted trees trained with Spark ML and scored in NumPy, so inference runs in the task that produced the rows."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import SparkSession

from railtide.storage.files import Folder
from railtide.storage.scratch import get_checkpoint_dir


@dataclass(frozen=True)
class BoostedTrees:
    """Tree ensemble stored as flat node arrays. A feature value above a node's threshold selects its right child."""

    roots: np.ndarray
    features: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    values: np.ndarray
    depth: int

    @classmethod
    def of(cls, model: GBTClassificationModel, spark: SparkSession) -> BoostedTrees:
        """Convert a model with continuous features. It is saved first because only that format exposes its nodes."""
        temp_dir = Folder(spark, get_checkpoint_dir(spark)).reserve("railtide-trees")
        try:
            model.save(temp_dir.path)
            nodes = (
                spark.read.parquet(f"{temp_dir.path}/data")
                .select("treeID", "nodeData.*")
                .collect()
            )
        finally:
            temp_dir.remove()
        node_indices = {
            (node.treeID, node.id): index for index, node in enumerate(nodes)
        }
        weights = model.treeWeights
        # Leaves point to themselves so that all rows can take the same number of traversal steps.
        children = [
            [
                node_indices.get((node.treeID, child), index)
                for child in (node.leftChild, node.rightChild)
            ]
            for index, node in enumerate(nodes)
        ]
        return cls(
            roots=np.array(
                [node_indices[tree_id, 0] for tree_id in range(len(weights))]
            ),
            features=np.array([max(node.split.featureIndex, 0) for node in nodes]),
            thresholds=np.array(
                [(node.split.leftCategoriesOrThreshold or [0.0])[0] for node in nodes]
            ),
            children=np.array(children),
            values=np.array([node.prediction * weights[node.treeID] for node in nodes]),
            depth=model.getMaxDepth(),
        )

    def log_odds(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return the log odds of the positive class for a matrix of shape ``(n_features, n_samples)``."""
        n_samples = feature_matrix.shape[1]
        flat_features = feature_matrix.ravel()
        sample_indices = np.arange(n_samples)
        feature_offsets = self.features * n_samples
        margins = np.zeros(n_samples)
        for root in self.roots:
            nodes = np.full(n_samples, root)
            for _ in range(self.depth):
                above_threshold = flat_features.take(
                    feature_offsets.take(nodes) + sample_indices
                ) > self.thresholds.take(nodes)
                nodes = self.children.take(2 * nodes + above_threshold)
            margins += self.values.take(nodes)
        return 2 * margins
