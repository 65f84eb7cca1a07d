"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All but the last return the ``documents`` schema;
the last returns document chunks with their token ids and positions.
"""

from pyspark.sql import DataFrame, SparkSession

from jobsift.llm import inputs, jaccard_join, packing, quality_rules, secret_scan
from jobsift.llm.best_fit import BestFitPacker
from jobsift.llm.quality_classifier import QualityClassifier
from jobsift.sources.scratch import stage_to_parquet


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a weighted vote of the quality rules, including null texts."""
    return quality_rules.keep_good(inputs.spread(docs))


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents rejected by the neural quality classifier.

    The model is trained on the full dataset's labels, since few negative examples pass the rules.
    """
    corpus, labels = (
        inputs.read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return QualityClassifier.fit(corpus, labels).keep_good(inputs.spread(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (Jaccard threshold 0.8, 5-word shingles)."""
    return jaccard_join.drop_near_duplicates(docs, width=5, threshold=0.8)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact plaintext and encoded secrets. No documents are dropped; clean ones are unchanged."""
    return secret_scan.redact_documents(inputs.spread(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 4,096 tokens and 256 documents."""
    vocab_path = inputs.vocabulary_path(inputs.WORD_VOCABULARY)
    packer = BestFitPacker(tokens=4096, documents=256)
    return packing.pack_documents(
        inputs.spread(docs), vocab_path, inputs.END_OF_DOCUMENT_ID, packer
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a dataset's documents, staging each result as Parquet on shared storage."""
    docs = inputs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stage_to_parquet(stage(spark, docs, sf_dir))
    return docs
