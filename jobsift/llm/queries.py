"""Queries that apply each corpus operator to a full table of a dataset."""

from datetime import UTC, datetime
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from jobsift.llm import (
    inputs,
    jaccard_join,
    neighbours,
    packing,
    quality_rules,
    secret_scan,
    sentence_pieces,
    token_counts,
    warc,
)
from jobsift.llm.best_fit import BestFitPacker
from jobsift.llm.language_id import LanguageModel
from jobsift.llm.quality_classifier import MIN_SCORE, QualityClassifier
from jobsift.operators.joins import lookup_join
from jobsift.sources.scratch import new_scratch_path, stage_to_parquet

TOKEN_LIMIT = 512


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 4,096-token sequences and return their positions and checksums."""
    docs = _read_documents(spark, data_dir)
    packer = BestFitPacker(tokens=4096)
    vocab_path = inputs.vocabulary_path(inputs.WORD_VOCABULARY)
    pieces = packing.split_documents(
        docs, vocab_path, inputs.END_OF_DOCUMENT_ID, packer.longest_piece
    )
    summaries = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.pack_pieces(summaries, packing.estimate_group_count(docs), packer)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed a 512-token context."""
    vocab_path = inputs.vocabulary_path(inputs.BYTE_VOCABULARY)
    counts = _read_documents(spark, data_dir).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("bigint").alias("n_bytes"),
        token_counts.token_count("text", vocab_path).alias("n_tokens"),
    )
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def piece_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's SentencePiece ids and of the text decoded from them."""
    round_trip = sentence_pieces.round_trip(
        "text", inputs.vocabulary_path(inputs.PIECE_VOCABULARY)
    )
    round_trips = _read_documents(spark, data_dir).select(
        "doc_id", round_trip.alias("trip")
    )
    ids_csv = array_join(col("trip.ids").cast("array<string>"), ",")
    return round_trips.select(
        "doc_id",
        size("trip.ids").cast("bigint").alias("n_tokens"),
        sha2(ids_csv, 256).alias("ids_sha256"),
        sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 0.85 on four-word shingles."""
    docs = inputs.read_table(spark, data_dir, "documents")
    return jaccard_join.find_duplicate_groups(docs, width=4, threshold=0.85)


NEAR_DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER text, lead(word, 2) OVER text,
        lead(word, 3) OVER text) AS shingle
    FROM (SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place
          FROM worded)
    WINDOW text AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n - 4, 0)
), sized AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY 1, 2 HAVING 100 * count(*) >= 85 * (max(a.size + b.size) - count(*))
), reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION SELECT other, origin FROM reached JOIN links USING (doc_id))
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = r.doc_id) AS n_shingles,
    min(origin) AS component_id
FROM reached r GROUP BY doc_id"""


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = inputs.read_table(spark, data_dir, "documents")
    held_out = _assign_fold(3) == 1
    pred = LanguageModel.fit(docs.filter(~held_out)).identify("text")
    preds = inputs.spread(docs).select(
        "doc_id", held_out.alias("held_out"), pred.alias("guess")
    )
    return preds.select("doc_id", "held_out", "guess.*").withColumnRenamed(
        "lang", "lang_pred"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back, and summarise each record and payload."""
    archive_dir = new_scratch_path(spark, "archives")
    pages = inputs.spread(inputs.read_table(spark, data_dir, "pages"))
    warc.write_archives(pages, archive_dir, captured_at=datetime.now(UTC))

    fields = col("fields")
    records = stage_to_parquet(
        warc.read_archives(spark, archive_dir).select(
            fields["page-id"].cast("bigint").alias("page_id"),
            "record_type",
            coalesce(fields["warc-refers-to"], fields["warc-record-id"]).alias(
                "response"
            ),
            length("payload").cast("bigint").alias("payload_bytes"),
            sha2("payload", 256).alias("payload_digest"),
        )
    )
    is_revisit = col("record_type") == "revisit"
    responses = records.filter(~is_revisit)
    originals = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    revisits = records.filter(is_revisit).select("page_id", "record_type", "response")
    resolved = lookup_join(
        revisits, originals, ["response"], spread_by="page_id", how="left"
    )
    return responses.unionByName(resolved, allowMissingColumns=True).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
        if(strlen(payload) >= 100, min(page_id) OVER (PARTITION BY payload), page_id) AS response
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages))
SELECT * EXCLUDE (response), if(response = page_id, 'response', 'revisit') AS record_type,
    nullif(response, page_id) AS refers_to
FROM payloads"""


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every fiftieth embedding by cosine similarity."""
    vectors = inputs.read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % 50 == 0), k=5
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents with the quality classifier, holding out a fifth of them from training."""
    docs = inputs.read_table(spark, data_dir, "documents")
    held_out = _assign_fold(5) == 0
    labels = inputs.read_table(spark, data_dir, "labels").filter(~held_out)
    score = QualityClassifier.fit(docs, labels).score("text")
    scores = inputs.spread(docs).select(
        "doc_id", held_out.alias("held_out"), score.alias("score")
    )
    return scores.withColumn("predicted", (col("score") >= MIN_SCORE).cast("int"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts and whether it passes the weighted quality rule vote."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assessed = quality_rules.assess_quality(_read_documents(spark, data_dir))
    return assessed.select("doc_id", *count_cols, "base_failed", "kept", "quality")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's plaintext secrets, and spans of all secrets."""
    secrets = secret_scan.find_secrets("text").alias("secrets")
    scanned = _read_documents(spark, data_dir).select("doc_id", secrets)
    plaintext = F.filter("secrets", lambda secret: size(secret.layers) == 0)

    def count_plaintext(kind: str) -> Column:
        return size(F.filter(plaintext, lambda secret: secret.kind == kind)).cast(
            "bigint"
        )

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    return scanned.select(
        "doc_id",
        *(
            count_plaintext(kind).alias(f"n_{kind}")
            for kind in ("assign", "access", "hex")
        ),
        sha2(format_spans(plaintext), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        (size("secrets") - size(plaintext)).cast("bigint").alias("n_decoded"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.spread(inputs.read_table(spark, data_dir, "documents"))


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds
