"""A named-entity tagger trained on the replies of a hosted service, which it can then replace.

Each token is classified as beginning, inside or outside an entity of some type (BIO tagging), based
on its text, word shape and neighbouring tokens. This finds names of any length, including names
that the service never returned, and keeps adjacent entities separate.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    get,
    lag,
    lit,
    posexplode_outer,
    regexp_replace,
    replace,
    sort_array,
    struct,
    substring,
    substring_index,
    transform,
    translate,
    trim,
    when,
    xxhash64,
    zip_with,
)

from jobsift.functions.entities import ENTITY_TYPES, ORGANIZATION, last_entity_name
from jobsift.functions.lists import lowercase_elements
from jobsift.functions.text import null_to_empty, split_into_pieces
from jobsift.learning.classifier import (
    TEST,
    TRAIN,
    UNLABELLED,
    Classifier,
    train_test_split_column,
)
from jobsift.operators.tagging import Tagger, tagger_agreement

_OUTSIDE_TAG = "NONE"
_BEGIN_TAG_PREFIX = "BEGINS-"
_SMOOTHING = 0.1
_CHARACTERS = ascii_uppercase + ascii_lowercase + digits
_CHARACTER_CLASSES = "A" * 26 + "a" * 26 + "0" * 10

# Each feature combines the words or shapes at these offsets from the current token.
_FEATURE_TEMPLATES = (
    {0: "words"},
    {-1: "words"},
    {1: "words"},
    {-2: "words"},
    {2: "words"},
    {-1: "shapes", 0: "shapes", 1: "shapes"},
    {-1: "words", 0: "shapes"},
    {0: "shapes", 1: "words"},
    {-2: "words", -1: "shapes", 0: "shapes"},
    {0: "shapes", 1: "shapes", 2: "words"},
)


@dataclass(frozen=True)
class LearnedTagger:
    """A ``Tagger`` backed by a token classifier."""

    classifier: Classifier

    @classmethod
    def fit(
        cls, train_df: DataFrame, entity_types: Sequence[str] = ENTITY_TYPES
    ) -> "LearnedTagger":
        """Train on rows with a ``text`` and the ``entities`` that the service found in it."""
        tagged_df = _add_token_columns(train_df).withColumn(
            "tags", _build_entity_tags(entity_types)
        )
        tokens_df = tagged_df.select(
            "*", posexplode_outer("tags").alias("index", "label")
        )
        return cls(
            Classifier.fit(tokens_df.select("label", _build_features()), _SMOOTHING)
        )

    def annotate(self, posts_df: DataFrame) -> DataFrame:
        """Return a ``tid, entities, error`` reply for each post with at least one entity.

        Entities are listed in text order and keep their original spelling.
        """
        tokens_df = _add_token_columns(posts_df).select(
            "*", posexplode_outer("pieces").alias("index", "piece")
        )
        tagged_df = self.classifier.predict(
            tokens_df.select("tid", "index", "piece", _build_features())
        )
        tagged_df = tagged_df.filter(
            (col("predicted") != _OUTSIDE_TAG) & col("piece").isNotNull()
        )
        tagged_df = tagged_df.withColumn(
            "type", substring_index("predicted", _BEGIN_TAG_PREFIX, -1)
        )

        post_window = Window.partitionBy("tid").orderBy("index")
        previous = lag(struct("index", "type")).over(post_window)
        is_adjacent = (previous["index"] == col("index") - 1) & (
            previous["type"] == col("type")
        )
        is_span_start = col("predicted").startswith(
            _BEGIN_TAG_PREFIX
        ) | ~is_adjacent.eqNullSafe(True)
        sorted_tokens = sort_array(collect_list(struct("index", "piece")))
        name = regexp_replace(array_join(sorted_tokens["piece"], ""), r"(?U)^\s+", "")
        entities_df = (
            tagged_df.withColumn("begins", is_span_start)
            .withColumn("stretch", count_if("begins").over(post_window))
            .groupBy("tid", "type", "stretch")
            .agg(F.min("index").alias("start"), name.alias("name"))
        )
        indexed_entity = struct("start", struct("name", "type").alias("entity"))
        return entities_df.groupBy("tid").agg(
            sort_array(collect_list(indexed_entity))["entity"].alias("entities"),
            lit(None).cast("string").alias("error"),
        )


def label_and_split_posts(posts_df: DataFrame, replies_df: DataFrame) -> DataFrame:
    """Return non-empty posts with their ``split`` and the ``entities`` of any successful reply."""
    successful_df = replies_df.filter(col("error").isNull()).withColumn(
        "answered", lit(True)
    )
    joined_df = posts_df.filter(col("text") != "").join(successful_df, "tid", "left")
    split = train_test_split_column(col("answered").isNotNull())
    return joined_df.select("tid", "text", "entities", split.alias("split"))


def train_tagger(posts_df: DataFrame, replies_df: DataFrame) -> LearnedTagger:
    """Train a tagger on the train split of the posts that have a successful reply."""
    return LearnedTagger.fit(
        label_and_split_posts(posts_df, replies_df).filter(col("split") == TRAIN)
    )


def evaluate_tagger(
    tagger: Tagger, posts_df: DataFrame, replies_df: DataFrame
) -> DataFrame:
    """Compute a tagger's precision and recall per entity type on the test split."""
    test_df = label_and_split_posts(posts_df, replies_df).filter(col("split") == TEST)
    return tagger_agreement(tagger.annotate(test_df), test_df, ENTITY_TYPES)


def predict_companies(posts_df: DataFrame, replies_df: DataFrame) -> DataFrame:
    """Return each post's labelled and predicted last organisation: ``tid, split, label, predicted``."""
    company = last_entity_name("entities", ORGANIZATION)
    predictions_df = (
        train_tagger(posts_df, replies_df)
        .annotate(posts_df)
        .select("tid", company.alias("found"))
    )
    label = when(col("split") != UNLABELLED, company)
    return (
        label_and_split_posts(posts_df, replies_df)
        .select("tid", "split", label.alias("label"))
        .join(predictions_df, "tid", "left")
        .select("tid", "split", "label", null_to_empty("found").alias("predicted"))
    )


def _add_token_columns(df: DataFrame) -> DataFrame:
    """Tokenize ``text`` into ``pieces``, and add their lowercased ``words`` and ``shapes``."""
    tokenized_df = df.withColumns(
        {
            "pieces": split_into_pieces("text", with_gaps=True),
            "bare": split_into_pieces("text"),
        }
    )
    return tokenized_df.withColumns(
        {
            "words": lowercase_elements("bare"),
            "shapes": zip_with("pieces", "bare", _word_shape),
        }
    )


def _word_shape(piece: Column, bare: Column) -> Column:
    """Encode a token's leading whitespace and its first two character classes, e.g. ' Aa'."""
    char_classes = translate(substring(bare, 1, 2), _CHARACTERS, _CHARACTER_CLASSES)
    return concat(when(piece == bare, "").otherwise(" "), char_classes)


def _build_features() -> Column:
    def hash_template(template_id: int, template: dict[int, str]) -> Column:
        values = (
            null_to_empty(get(name, col("index") + offset))
            for offset, name in template.items()
        )
        return xxhash64(lit(template_id), *values)

    return array(
        *(hash_template(*item) for item in enumerate(_FEATURE_TEMPLATES))
    ).alias("features")


def _build_entity_tags(entity_types: Sequence[str]) -> Column:
    """Build each token's BIO tag. Replies have no offsets, so every occurrence of a name is tagged.

    The lowercased words are padded and joined, then entity names are replaced with their uppercase
    tags, longest first so that a city within a company name does not split it.
    """

    def pad_and_join(words: Column) -> Column:
        return concat(lit(" "), array_join(words, "  "), lit(" "))

    def tokenize_entity(entity: Column) -> Column:
        length = F.length(entity["name"])
        words = lowercase_elements(split_into_pieces(entity["name"]))
        return struct(length, words.alias("words"), entity["type"].alias("type"))

    def replace_with_tags(text: Column, entity: Column) -> Column:
        begin_tag = concat(lit(_BEGIN_TAG_PREFIX), entity["type"])
        inside_tag = entity["type"]
        tags = transform(
            entity["words"], lambda _, i: when(i > 0, inside_tag).otherwise(begin_tag)
        )
        return replace(text, pad_and_join(entity["words"]), pad_and_join(tags))

    entities = F.filter(
        coalesce("entities", array()), lambda entity: entity["type"].isin(*entity_types)
    )
    sorted_entities = sort_array(transform(entities, tokenize_entity), asc=False)
    tagged_tokens = F.split(
        trim(aggregate(sorted_entities, pad_and_join(col("words")), replace_with_tags)),
        "  ",
    )
    valid_tags = [
        *entity_types,
        *(_BEGIN_TAG_PREFIX + entity_type for entity_type in entity_types),
    ]
    return transform(
        tagged_tokens,
        lambda token: when(token.isin(valid_tags), token).otherwise(_OUTSIDE_TAG),
    )
