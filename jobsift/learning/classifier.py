"""A Naive Bayes classifier over hashed features, and a deterministic train/test split."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    arrow_udf,
    col,
    collect_list,
    explode,
    floor,
    lit,
    pmod,
    struct,
    transform,
    when,
)

from jobsift.functions.lists import literal_array
from jobsift.sources.scratch import stage_to_parquet
from jobsift.sources.shipping import ship_library
from jobsift.sources.table import Table

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"

FEATURE_BUCKETS = 1 << 21

_HOLDOUT_MODULUS = 5
_BUCKETS_PER_BLOCK = 1 << 12


def train_test_split_column(is_labelled: Column) -> Column:
    """Assign labelled posts to the test split if ``tid`` is divisible by five, else to train."""
    is_holdout = col("tid") % _HOLDOUT_MODULUS == 0
    return when(~is_labelled, UNLABELLED).when(is_holdout, TEST).otherwise(TRAIN)


@dataclass(frozen=True)
class Classifier:
    """Naive Bayes over a ``features`` column of distinct 64-bit hashes.

    Training is a single integer aggregation, so the model does not depend on partitioning. No
    features are pruned: each is hashed into a fixed number of buckets, which bounds the data that
    is collected and broadcast, and prediction needs no shuffle. MLlib's implementation requires a
    vector object per row, which dominates the cost when each row is a token.

    Every row also gets a bias feature, whose counts are the class sizes. Its id is the negated
    number of buckets, so the bucket count can be recovered from a saved model.
    """

    labels: tuple[str, ...]
    features: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        smoothing: float = 1.0,
        complement: bool = False,
        buckets: int = FEATURE_BUCKETS,
    ) -> "Classifier":
        """Train a model to predict ``label``, a low-cardinality string column.

        ``complement`` enables Complement Naive Bayes (Rennie et al., 2003), which scores a class by
        how poorly a row fits all other classes, so ambiguous rows do not go to the majority class.
        """
        exploded_df = train_df.select(
            "label", explode(_hash_features(buckets)).alias("feature")
        )
        counts_df = stage_to_parquet(exploded_df.groupBy("feature", "label").count())
        labels, features, weights = _collect_feature_label_matrix(counts_df, "count")
        # Convert counts to weights in place, as each copy would be the size of the whole model.
        bias, feature_weights = weights[:1], weights[1:]
        if complement:
            np.subtract(
                feature_weights.sum(axis=1, keepdims=True),
                feature_weights,
                out=feature_weights,
            )
        feature_weights += smoothing
        feature_weights /= feature_weights.sum(axis=0)
        np.log(weights, out=weights)
        if complement:
            feature_weights *= -1
            # Class priors only break ties, e.g. for a row with no known features.
            bias *= 1e-9
        return cls(labels, features, weights)

    @classmethod
    def load(cls, table: Table) -> "Classifier":
        """Load a saved model from a model store."""
        if not table.exists():
            raise FileNotFoundError("no model has been saved to this table")
        return cls(*_collect_feature_label_matrix(table.read(), "weight"))

    def save(self, table: Table) -> None:
        """Overwrite a model store with this model."""
        weights = pa.table(
            {
                "feature": np.repeat(self.features, len(self.labels)),
                "label": pa.array(self.labels * len(self.features), pa.string()),
                "weight": self.weights.ravel(),
            }
        )
        table.overwrite(table.spark.createDataFrame(weights))

    def predict(self, df: DataFrame) -> DataFrame:
        """Replace ``features`` with the ``predicted`` label, or null if the model is empty."""
        if not self.labels:
            return df.withColumn("predicted", lit(None).cast("string")).drop("features")
        buckets = -int(self.features.min())
        ship_library(df.sparkSession)
        broadcast_scorer = df.sparkSession.sparkContext.broadcast(
            _Scorer.of(self, buckets)
        )

        @arrow_udf("bigint")
        def predict_label_index(features: pa.Array) -> pa.Array:
            return pa.array(broadcast_scorer.value.scores(features).argmax(axis=0))

        # explode() forces the features to be computed before the UDF. If they were inlined, each
        # row would be buffered for Python with all their inputs, e.g. a token with its full text.
        hashed_df = df.withColumn("features", explode(array(_hash_features(buckets))))
        # Mark the UDF nondeterministic so that a downstream filter does not evaluate it again.
        predicted = literal_array(self.labels)[
            predict_label_index.asNondeterministic()("features")
        ]
        return hashed_df.withColumn("predicted", predicted).drop("features")


@dataclass(frozen=True)
class _Scorer:
    """A losslessly compressed model, held in memory by each Python worker.

    A weight depends only on its label and one count, so each label has few distinct ``weights``,
    which are dictionary-encoded as ``codes`` of usually two bytes. Rare features tend to have
    identical counts, so ``patterns`` maps all buckets with equal weights to one column of codes.
    """

    patterns: np.ndarray
    codes: np.ndarray
    weights: list[np.ndarray]

    @classmethod
    def of(cls, model: Classifier, buckets: int) -> "_Scorer":
        # An extra row of zeros at the end represents unseen features.
        weights = [np.unique(np.append(column, 0)) for column in model.weights.T]
        code_dtype = np.min_scalar_type(max(map(len, weights)))
        codes = np.empty((len(model.features) + 1, len(weights)), code_dtype)
        for label_idx, label_weights in enumerate(weights):
            codes[:, label_idx] = label_weights.searchsorted(
                np.append(model.weights[:, label_idx], 0)
            )

        row_bytes = codes.view(f"V{codes[0].nbytes}").ravel()
        _, unique_idx, inverse_idx = np.unique(
            row_bytes, return_index=True, return_inverse=True
        )
        patterns = np.full(
            buckets + 1, inverse_idx[-1], np.min_scalar_type(len(unique_idx))
        )
        patterns[np.maximum(model.features, -1)] = inverse_idx[:-1]
        return cls(patterns, np.ascontiguousarray(codes[unique_idx].T), weights)

    def scores(self, features: pa.Array) -> np.ndarray:
        """Sum the weights per label for each feature list. The last bucket holds the bias."""
        pattern_ids = self.patterns[
            np.maximum(features.flatten().to_numpy(), -1)
        ].astype(np.intp)
        offsets = features.offsets.to_numpy()
        starts = offsets[:-1] - offsets[0]
        per_label = zip(self.weights, self.codes, strict=True)
        return np.array(
            [
                np.add.reduceat(weights.take(codes[pattern_ids]), starts)
                for weights, codes in per_label
            ]
        )


def _hash_features(buckets: int) -> Column:
    bucket_ids = transform("features", lambda feature: pmod(feature, lit(buckets)))
    return array_append(bucket_ids, lit(-buckets).cast("bigint"))


def _collect_feature_label_matrix(
    df: DataFrame, value_col: str
) -> tuple[tuple[str, ...], np.ndarray, np.ndarray]:
    """Collect the sorted labels and features, and a matrix of ``value_col`` with 0 where missing.

    ``df`` is scanned three times. Rows are streamed to the driver in blocks, one partition at a
    time, so the driver needs little memory beyond the matrix itself, regardless of its density.
    """
    labels = tuple(
        label for (label,) in df.select("label").distinct().sort("label").collect()
    )
    features = np.sort(df.select("feature").distinct().toArrow()["feature"].to_numpy())
    matrix = np.zeros((len(features), len(labels)))
    blocks_df = (
        df.groupBy("label", floor(col("feature") / _BUCKETS_PER_BLOCK))
        .agg(collect_list(struct("feature", value_col)).alias("cells"))
        .select("label", "cells.feature", f"cells.{value_col}")
    )
    for label, block_features, block_values in blocks_df.toLocalIterator():
        matrix[features.searchsorted(block_features), labels.index(label)] = (
            block_values
        )
    return labels, features, matrix
