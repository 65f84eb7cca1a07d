"""Named entity recognition without a hosted service, using a gazetteer or a custom model."""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    lower,
    posexplode,
    sort_array,
    split,
    struct,
    trim,
    try_divide,
    when,
)

from jobsift import schemas
from jobsift.functions.entities import LOCATION, ORGANIZATION
from jobsift.functions.text import tokens
from jobsift.operators.phrases import PhraseFinder
from jobsift.sources.scratch import stage_to_parquet

EntityModel = Callable[[str | None], Iterable[tuple[str, str]]]

_ENTITY_TYPES = (ORGANIZATION, LOCATION)


class Tagger(Protocol):
    """Interface for tagging named entities in posts."""

    def annotate(self, posts: DataFrame) -> DataFrame:
        """Return at most one ``tid, entities, error`` row per post."""


class GazetteerTagger:
    """Matches gazetteer names against whole tokens, ignoring case and token separators.

    The gazetteer may have any size. It is prepared once and can be reused across batches.
    """

    def __init__(self, gazetteer: DataFrame) -> None:
        names = gazetteer.filter(col("type").isin(*_ENTITY_TYPES)).select(
            tokens("name").alias("tokens"), "type", trim("name").alias("name")
        )
        # Deduplicate by tokens. LOCATION sorts before ORGANIZATION, so it takes precedence.
        deduplicated = names.groupBy("tokens").agg(
            F.min(struct("type", "name")).alias("entry")
        )
        self._names = PhraseFinder(deduplicated.select("tokens", "entry.*"))

    def annotate(self, posts: DataFrame) -> DataFrame:
        """Return a ``tid, entities, error`` row for each post with at least one match.

        Entities are in text order, with overlaps resolved by leftmost-longest matching.
        """
        matches = self._names.occurrences(_tokenise_posts(posts))
        match = struct("start", (-col("length")).alias("shortness"), "name", "type")
        per_post = matches.groupBy("tid").agg(
            sort_array(collect_list(match)).alias("matches")
        )
        return per_post.select(
            "tid",
            _remove_overlapping_matches(col("matches")).alias("entities"),
            lit(None).cast("string").alias("error"),
        )


def explode_entities(responses: DataFrame) -> DataFrame:
    """Explode responses into one row per entity, with a 1-based ``entity_no``."""
    exploded = responses.select("tid", posexplode("entities").alias("index", "entity"))
    return exploded.select("tid", (col("index") + 1).alias("entity_no"), "entity.*")


def annotate_posts(
    posts: DataFrame, load_model: Callable[[], EntityModel]
) -> DataFrame:
    """Annotate every post with a custom model that maps a text to (name, type) pairs.

    ``load_model`` runs once per task. If the model raises or returns invalid output for a text,
    that row gets an ``error`` and null entities instead of failing the job.
    """
    entities_type = pa.list_(pa.struct([("name", pa.string()), ("type", pa.string())]))

    def predict(model: EntityModel, text: str | None) -> tuple[list | None, str | None]:
        try:
            # Encode here so that an invalid string fails only its row, not the whole batch.
            return [
                (str.encode(name), str.encode(entity_type))
                for name, entity_type in model(text)
            ], None
        except Exception as exc:
            return None, ascii(exc)

    def annotate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model()
        for batch in batches:
            results = [predict(model, text) for text in batch["text"].to_pylist()]
            entities = pa.array([predicted for predicted, _ in results], entities_type)
            errors = pa.array([error for _, error in results], pa.string())
            yield pa.record_batch(
                {"tid": batch["tid"], "entities": entities, "error": errors}
            )

    return posts.select("tid", "text").mapInArrow(annotate_batches, schemas.REPLIES)


def build_mention_model(max_length: int = 280) -> EntityModel:
    """Build a simple model that tags every @mention as an organisation.

    Like a hosted service, it rejects empty texts and texts over ``max_length`` characters.
    """
    mention_pattern = re.compile(r"@(\w+)", re.ASCII)

    def find_mentions(text: str | None) -> list[tuple[str, str]]:
        if not text or len(text) > max_length:
            raise ValueError(f"a text must have 1 to {max_length} characters")
        return [(name, ORGANIZATION) for name in mention_pattern.findall(text)]

    return find_mentions


def tagger_agreement(
    predicted: DataFrame, reference: DataFrame, types: Sequence[str] = _ENTITY_TYPES
) -> DataFrame:
    """Compute precision and recall of ``predicted`` against ``reference`` for each entity type.

    Mentions are deduplicated by post, type and lowercased name.
    """
    mentions = (
        _extract_entity_mentions(predicted, lit(True))
        .unionByName(_extract_entity_mentions(reference, lit(False)))
        .filter(col("type").isin(*types))
        .groupBy("tid", "type", "name")
        .agg(
            bool_or("tagged").alias("tagged"), bool_or(~col("tagged")).alias("replied")
        )
    )

    def count_mentions(entity_type: str) -> Column:
        has_type = col("type") == entity_type
        return struct(
            lit(entity_type).alias("type"),
            count_if(has_type & col("tagged")).alias("tagged"),
            count_if(has_type & col("replied")).alias("replied"),
            count_if(has_type & col("tagged") & col("replied")).alias("agreed"),
        )

    totals = mentions.agg(array(*map(count_mentions, types)).alias("rows")).select(
        inline("rows")
    )
    return totals.withColumns(
        {
            "precision": try_divide("agreed", "tagged"),
            "recall": try_divide("agreed", "replied"),
        }
    )


def gazetteer_candidates(
    posts: DataFrame, responses: DataFrame, gazetteer: DataFrame
) -> DataFrame:
    """Find organisations and locations returned by the service but missing from the gazetteer.

    Among successfully annotated posts, ``replied`` counts those whose response has the ``name`` with
    that ``type``, ``mentioned`` those whose text contains it, and ``agreed`` those with both.
    ``precision`` is the share of mentions where a new gazetteer entry would agree with the service.
    """
    successful = responses.filter(col("error").isNull()).select("tid", "entities")
    annotated = stage_to_parquet(posts.select("tid", "text").join(successful, "tid"))
    entities = explode_entities(annotated).filter(col("type").isin(*_ENTITY_TYPES))
    normalized_name = array_join(tokens("name"), " ").alias("name")
    service_entities = stage_to_parquet(
        entities.select("tid", normalized_name, "type").distinct()
    ).filter(col("name") != "")
    known_names = gazetteer.filter(col("type").isin(*_ENTITY_TYPES)).select(
        normalized_name
    )
    new_names = stage_to_parquet(
        service_entities.select("name")
        .distinct()
        .join(known_names, "name", "left_anti")
    )

    finder = PhraseFinder(new_names.withColumn("tokens", split("name", " ")))
    mentions = stage_to_parquet(
        finder.occurrences(_tokenise_posts(annotated)).select("tid", "name").distinct()
    )
    counts = (
        service_entities.join(
            mentions.withColumn("in_text", lit(True)), ["tid", "name"], "left"
        )
        .groupBy("name", "type")
        .agg(count("*").alias("replied"), count("in_text").alias("agreed"))
        .join(new_names, "name")
        .join(
            mentions.groupBy("name").agg(count("*").alias("mentioned")), "name", "left"
        )
    )
    precision = try_divide("agreed", "mentioned").alias("precision")
    return counts.fillna(0).select(
        "name", "type", "replied", "mentioned", "agreed", precision
    )


def _tokenise_posts(posts: DataFrame) -> DataFrame:
    return posts.select("tid", tokens("text").alias("tokens"))


def _extract_entity_mentions(responses: DataFrame, is_predicted: Column) -> DataFrame:
    entities = explode_entities(responses).filter(col("name") != "")
    return entities.select(
        "tid", "type", lower("name").alias("name"), is_predicted.alias("tagged")
    )


def _remove_overlapping_matches(matches: Column) -> Column:
    """Scan a post's sorted matches, greedily keeping each that does not overlap the last one kept."""

    def make_state(next_start: Column, entities: Column) -> Column:
        return struct(next_start.alias("free_from"), entities.alias("kept"))

    def merge(acc: Column, match: Column) -> Column:
        entity = struct(match["name"].alias("name"), match["type"].alias("type"))
        updated = make_state(
            match["start"] - match["shortness"], array_append(acc["kept"], entity)
        )
        return when(match["start"] >= acc["free_from"], updated).otherwise(acc)

    initial_state = make_state(lit(0), array().cast(schemas.ENTITIES_TYPE))
    return aggregate(matches, initial_state, merge, lambda acc: acc["kept"])
