"""Random forest trained with Spark ML and scored as a plain SQL expression."""

import posixpath
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    approx_count_distinct,
    array,
    col,
    expr,
    lit,
    xxhash64,
)

from quorumscope.scratch import new_intermediate_path, materialize

MAX_EXAMPLES = 20_000


@dataclass(frozen=True)
class Forest:
    """A trained forest. Each tree is a SQL expression mapping features to a leaf's positive rate."""

    trees: tuple[str, ...]

    def probability(self) -> Column:
        """Return the positive-class probability, averaged over all trees."""
        scores = array(*map(expr, self.trees))
        return aggregate(scores, lit(0.0), lambda acc, score: acc + score) / len(
            self.trees
        )


def fit_forest(
    examples: DataFrame,
    features: Mapping[str, Column],
    n_trees: int = 32,
    max_depth: int = 9,
    max_examples: int = MAX_EXAMPLES,
    seed: int = 0,
) -> Forest:
    """Train a forest to predict the boolean ``label`` from non-null numeric ``features``.

    Unlabelled rows are ignored. Training uses the ``max_examples`` distinct rows with the smallest
    hashes, a deterministic uniform sample. With no labelled examples, the forest predicts
    probability 1 for every row.
    """
    spark = examples.sparkSession
    labelled_df = examples.filter(col("label").isNotNull())
    sample_key = xxhash64(lit(seed), *examples.columns) / 2.0**64 + 0.5
    (n_labelled,) = labelled_df.agg(approx_count_distinct(sample_key)).first()
    if not n_labelled:
        return Forest(("1.0D",))

    # Pre-filter, or every task would send its local top N rows to the task applying the limit.
    candidates = labelled_df.filter(
        sample_key <= (2 * max_examples + 100) / n_labelled
    ).distinct()
    sample = materialize(candidates.orderBy(sample_key).limit(max_examples))
    sample = sample.withColumns({**features, "label": col("label").cast("double")})
    sample = materialize(sample.select(*features, "label"))

    feature_names = list(features)
    training_df = VectorAssembler(
        inputCols=feature_names, outputCol="features"
    ).transform(sample)
    model = RandomForestClassifier(numTrees=n_trees, maxDepth=max_depth, seed=seed).fit(
        training_df
    )
    # The saved model is a table of nodes, with at most 2 ** (max_depth + 1) per tree.
    model_path = new_intermediate_path(spark)
    model.save(model_path)
    node_rows = spark.read.parquet(posixpath.join(model_path, "data")).collect()
    nodes = {(row.treeID, row.nodeData.id): row.nodeData for row in node_rows}

    def node_to_sql(tree_id: int, node_id: int) -> str:
        node = nodes[tree_id, node_id]
        if node.leftChild < 0:
            return f"{sum(node.impurityStats[1:]) / (sum(node.impurityStats) or 1)!r}D"
        (threshold,) = node.split.leftCategoriesOrThreshold
        condition = f"`{feature_names[node.split.featureIndex]}` <= {threshold!r}D"
        return f"IF({condition}, {node_to_sql(tree_id, node.leftChild)}, {node_to_sql(tree_id, node.rightChild)})"

    return Forest(tuple(node_to_sql(tree_id, 0) for tree_id in range(n_trees)))
