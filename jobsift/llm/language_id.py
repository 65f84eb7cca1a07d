"""Language identification using logistic regression on TF-IDF weighted character n-grams.

Document frequencies are computed over all labelled documents. The weights are fitted on a bounded
sample, part of which is held out for temperature scaling. Feature hashing maps n-grams into a
fixed-size feature space, so the broadcast model does not grow with the corpus.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from jobsift.llm.ftrl import Ftrl, SparseRow, fit_temperature, softmax
from jobsift.llm.hashing import find_equal_runs
from jobsift.llm.tasks import as_strings, bounded_slices, map_texts, prepare_workers
from jobsift.llm.training_sample import SampleLimits, collect_labelled_sample

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 18

_CALIBRATION_STRIDE = 5
_LETTER = regex.compile(r"\p{L}")
_GOLDEN_RATIO = np.uint32(0x9E3779B1)
_PREDICTION_TYPE = pa.struct({"lang": pa.string(), "score": pa.float64()})


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier holding IDF values and one row of ``weights`` per active feature.

    ``weight_rows`` maps each feature to its row; row 0 is all zeros.
    """

    languages: tuple[str, ...]
    idf: np.ndarray
    weight_rows: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        limits: SampleLimits = SampleLimits(),
        trainer: Ftrl = Ftrl(),
    ) -> "LanguageModel":
        """Train on ``doc_id``, ``text`` and ``lang``, ignoring rows where any of them is null."""
        labelled = docs.select("doc_id", "text", col("lang").alias("label")).dropna()
        labelled = labelled.filter(col("text").rlike(_LETTER.pattern))
        sample = collect_labelled_sample(labelled, labelled, limits)
        languages = tuple(sorted({language for _, language in sample}))
        weight_rows = np.zeros(1 << FEATURE_BITS, np.int32)
        idf = inverse_document_frequencies(labelled)
        if not sample:
            return cls(languages, idf, weight_rows, np.zeros((1, 0), np.float32))

        training = []
        calibration = []
        language_counts = Counter()
        for text, language in sample:
            language_counts[language] += 1
            split = (
                training
                if language_counts[language] % _CALIBRATION_STRIDE
                else calibration
            )
            split.append((tf_idf(text, idf), languages.index(language)))
        features, weights = trainer.fit(*zip(*training), classes=len(languages))
        weight_rows[features] = np.arange(1, len(features) + 1)
        model = cls(languages, idf, weight_rows, np.pad(weights, ((1, 0), (0, 0))))
        logits = np.array([model._logits(row) for row, _ in calibration])
        temperature = fit_temperature(logits, [label for _, label in calibration])
        return replace(model, temperature=temperature)

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the full text's predicted ``lang`` and calibrated probability ``score``.

        Ties are broken by language name. Returns ``und`` with a score of 0 if the text is null or
        has no letters, or if the model was trained without labels.
        """
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)

        def predict_batch(texts: list[str]) -> pa.Array:
            return pa.array(
                [broadcast_model.value.guess(text) for text in texts], _PREDICTION_TYPE
            )

        return map_texts(text, predict_batch, "struct<lang: string, score: double>")

    def guess(self, text: str) -> tuple[str, float]:
        """Predict the language and score of a single text. See ``identify``."""
        if not self.languages or not _LETTER.search(text):
            return UNDETERMINED, 0.0
        probabilities = softmax(self._logits(tf_idf(text, self.idf)) / self.temperature)
        return self.languages[probabilities.argmax()], float(probabilities.max())

    def _logits(self, row: SparseRow) -> np.ndarray:
        features, values = row
        return (values @ self.weights.take(self.weight_rows[features], axis=0)).astype(
            float
        )


def ngram_counts(text: str) -> SparseRow:
    """Count the hashed character n-grams (lengths 1 to 3) of the lowercased text."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    hashes = [code_points * _GOLDEN_RATIO]
    for offset in range(1, MAX_NGRAM_LENGTH):
        prefix_hashes = hashes[-1][:-1]
        hashes.append(
            ((prefix_hashes ^ (prefix_hashes >> 15)) + code_points[offset:])
            * _GOLDEN_RATIO
        )
    features = np.sort(np.concatenate(hashes) >> (32 - FEATURE_BITS))
    starts, counts = find_equal_runs(features)
    return features[starts], counts


def tf_idf(text: str, idf: np.ndarray) -> SparseRow:
    """Return the L2-normalised TF-IDF vector of a text, using sublinear term frequency."""
    features, counts = ngram_counts(text)
    values = (1 + np.log(counts.astype(np.float32))) * idf[features]
    return features, values / np.linalg.norm(values)


def inverse_document_frequencies(docs: DataFrame) -> np.ndarray:
    """Compute each feature's smoothed IDF over ``text``, pre-aggregating before the shuffle."""
    prepare_workers(docs.sparkSession)
    # The extra slot after the features holds the document count.
    num_slots = (1 << FEATURE_BITS) + 1

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(num_slots, np.int64)
        for batch in batches:
            totals[-1] += batch.num_rows
            for row_slice in bounded_slices(batch["text"]):
                for text in as_strings(batch["text"][row_slice]):
                    totals[ngram_counts(text)[0]] += 1
        yield pa.record_batch(
            {"place": np.flatnonzero(totals), "n": totals[totals > 0]}
        )

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "place bigint, n bigint"
    )
    merged_counts = partial_counts.groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    totals = np.bincount(
        merged_counts["place"].to_numpy(), merged_counts["n"].to_numpy(), num_slots
    )
    return (1 + np.log((1 + totals[-1]) / (1 + totals[:-1]))).astype(np.float32)
