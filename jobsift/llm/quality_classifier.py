"""Document quality scoring with a byte-level convolutional network.

The network is trained on a bounded sample of labelled documents. Its few thousand weights are
serialised in the task closure, so every document is scored in full without a shuffle.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from jobsift.llm.byte_network import ByteNetwork
from jobsift.llm.tasks import map_texts
from jobsift.llm.training_sample import SampleLimits, collect_labelled_sample

MIN_SCORE = 0.3


@dataclass(frozen=True)
class QualityClassifier:
    """A trained network that scores and filters DataFrames by text quality."""

    network: ByteNetwork

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        limits: SampleLimits = SampleLimits(),
        steps: int = 300,
    ) -> "QualityClassifier":
        """Train on a sample of ``text`` capped by ``limits``, with labels joined on ``doc_id``.

        A ``quality`` of 1 is good and 0 is bad; other values and nulls are ignored. A text with
        conflicting labels is trained on with both. If there are no labels, every text scores 0.5.
        """
        valid_labels = labels.filter(col("quality").isin(0, 1))
        training_labels = valid_labels.select("doc_id", col("quality").alias("label"))
        return cls(
            ByteNetwork.fit(
                collect_labelled_sample(docs, training_labels, limits), steps
            )
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is good. Null is scored as an empty string."""

        def score_batch(texts: list[str]) -> pa.Array:
            return pa.array(map(self.network.probability, texts), pa.float64())

        return map_texts(text, score_batch, "double")

    def keep_good(self, docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
        """Filter to rows whose ``text`` scores at least ``min_score``, preserving all columns."""
        return docs.filter(self.score("text") >= min_score)
