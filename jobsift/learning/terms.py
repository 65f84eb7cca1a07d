"""Discover out-of-vocabulary job titles from the context patterns around known titles.

A slot is a context pattern such as "need a ... in". If many distinct known jobs fill it, and most
of its fillers contain a known job, then its other fillers are probably job titles too (Riloff and
Jones, 1999).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_position,
    arrays_overlap,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    get,
    inline,
    lit,
    posexplode,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from jobsift.functions.lists import literal_array, lowercase_elements
from jobsift.functions.text import (
    build_alternation_regex,
    fold,
    job_terms,
    null_to_empty,
    split_into_pieces,
)
from jobsift.operators.joins import lookup_join
from jobsift.operators.ordering import add_global_position
from jobsift.operators.phrases import PhraseFinder
from jobsift.operators.trends import score_desc
from jobsift.sources.scratch import stage_to_parquet
from jobsift.vocabulary import FULL_VOCABULARY, STOP_WORDS, Vocabulary

_MIN_JOBS_PER_SLOT = 3
_MIN_SLOT_PRECISION = 0.4
# A title's summed slot precision must exceed that of a single perfectly precise slot.
_MIN_SUPPORT = 1
# In a large corpus, even a proper name can fill two slots by chance.
_MAX_WEAK_SUPPORT = 2
_MIN_SHARE_IN_SLOTS = 0.3


def suggest_job_terms(
    posts: DataFrame, vocabulary: Vocabulary = FULL_VOCABULARY
) -> DataFrame:
    """Rank phrases of any length that appear in the contexts of known job terms but contain none.

    Returns ``rank, term, score, share, slots, mentions, is_weak``. ``mentions`` counts all
    occurrences of the phrase, ``slots`` counts the job slots it fills, and ``share`` is the
    fraction of its mentions in those slots. The score is share times support, where support is the
    sum of the slot precisions. The thresholds are absolute: support above 1 and share at least 0.3.
    ``is_weak`` flags a support of 2 or less, which a proper name can reach by chance. Phrases that
    contain a higher-scoring term, such as "next night nurse", are excluded.
    """
    tokenized = stage_to_parquet(
        posts.select(
            "tid", lowercase_elements(split_into_pieces("text")).alias("tokens")
        )
    )
    slots = stage_to_parquet(_find_known_job_slots(posts, vocabulary))
    filler_counts = (
        _extract_slot_fillers(tokenized, slots).groupBy("slot", "term").count()
    )
    fillers = stage_to_parquet(
        filler_counts.withColumn("job", fold(get(job_terms("term", vocabulary), 0)))
    )
    unknown_fillers = lookup_join(
        fillers.filter(col("job").isNull()),
        stage_to_parquet(_select_job_slots(fillers)),
        ["slot"],
        "term",
    )
    candidates = stage_to_parquet(
        unknown_fillers.groupBy("term")
        .agg(
            F.sum("precision").alias("support"),
            count("*").alias("slots"),
            F.sum("count").alias("in_slots"),
        )
        .filter(col("support") > _MIN_SUPPORT)
    )
    mentions = (
        _build_phrase_finder(candidates)
        .occurrences(tokenized)
        .groupBy(col("phrase").alias("term"))
    )
    share = col("in_slots") / col("mentions")
    scored = stage_to_parquet(
        candidates.join(mentions.agg(count("*").alias("mentions")), "term")
        .filter(share >= _MIN_SHARE_IN_SLOTS)
        .withColumns({"score": col("support") * share, "share": share})
        .withColumn("is_weak", col("support") <= _MAX_WEAK_SUPPORT)
        .select("term", "score", "share", "slots", "mentions", "is_weak")
    )
    titles = scored.join(_find_term_extensions(scored), "term", "left_anti")
    return add_global_position(titles, [score_desc("score"), "term"]).withColumnRenamed(
        "position", "rank"
    )


def _find_known_job_slots(posts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Find contexts (two tokens ``before``, one ``after``) shared by several known job terms."""
    term_pattern = rf"\b{build_alternation_regex(vocabulary.jobs)}\b"
    gaps = split("text", term_pattern)
    terms = regexp_extract_all("text", lit(term_pattern), 0)
    segmented = posts.select(
        transform(gaps, lambda gap: lowercase_elements(split_into_pieces(gap))).alias(
            "gaps"
        ),
        "text",
    )
    occurrences = segmented.select("gaps", posexplode(terms).alias("index", "job"))
    left_context = get("gaps", col("index"))
    right_context = get("gaps", col("index") + 1)
    before = concat_ws(
        " ", *(try_element_at(left_context, lit(offset)) for offset in (-2, -1))
    )
    return (
        occurrences.groupBy(
            before.alias("before"), null_to_empty(get(right_context, 0)).alias("after")
        )
        .agg(count_distinct(fold("job")).alias("jobs"))
        .filter(col("jobs") >= _MIN_JOBS_PER_SLOT)
    )


def _extract_slot_fillers(tokenized: DataFrame, slots: DataFrame) -> DataFrame:
    """Extract the alphabetic phrase between each ``before`` match and the next ``after`` token."""
    start = col("start")
    before = concat_ws(" ", get("tokens", start - 2), get("tokens", start - 1))
    positions = tokenized.select("*", posexplode("tokens").alias("start", "first"))
    contexts = positions.select("tid", start, before.alias("before"))
    prefix_matches = lookup_join(contexts, slots, ["before"], spread_by="tid")
    openings = collect_list(struct("start", "before", "after")).alias("openings")
    remaining_tokens = array_append(F.slice("tokens", start + 2, size("tokens")), "")
    words = F.slice(
        "tokens", start + 1, array_position(remaining_tokens, col("after")).cast("int")
    )
    boundary_words = array(get("words", 0), try_element_at("words", lit(-1)))
    return (
        tokenized.join(prefix_matches.groupBy("tid").agg(openings), "tid")
        .select("tokens", inline("openings"))
        .select(
            concat_ws(" ... ", "before", "after").alias("slot"), words.alias("words")
        )
        .filter(array_join("words", "").rlike(r"^\p{L}+$"))
        .filter(~arrays_overlap(boundary_words, literal_array(STOP_WORDS)))
        .select("slot", array_join("words", " ").alias("term"))
    )


def _select_job_slots(fillers: DataFrame) -> DataFrame:
    """Keep slots with sufficient ``precision``, the fraction of fillers containing a known job."""
    precision = F.sum(when(col("job").isNotNull(), col("count"))) / F.sum("count")
    slots = fillers.groupBy("slot").agg(precision.alias("precision"))
    return slots.filter(col("precision") >= _MIN_SLOT_PRECISION)


def _find_term_extensions(scored: DataFrame) -> DataFrame:
    """Return the terms that contain a higher-scoring term."""
    tokenized_terms = scored.selectExpr(
        "struct(term, score) AS tid", "split(term, ' ') AS tokens"
    )
    subphrases = _build_phrase_finder(scored, "score").occurrences(tokenized_terms)
    return subphrases.filter(col("score") > col("tid.score")).select("tid.term")


def _build_phrase_finder(terms: DataFrame, *extra_columns: str) -> PhraseFinder:
    return PhraseFinder(
        terms.select(split("term", " ").alias("tokens"), *extra_columns)
    )
