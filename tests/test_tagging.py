"""Test gazetteer matching and user-supplied entity models on synthetic names and texts."""

import re

from jobsift import schemas
from jobsift.operators.tagging import GazetteerTagger, annotate_posts, explode_entities
from jobsift.queries.enrichment import annotate_with_model
from jobsift.sources.dataset import load
from tests.helpers import collect_column, to_records, to_sorted_tuples
from tests.made_up import frame, post, create_posts_df


def test_gazetteer_prefers_leftmost_longest_match(spark):
    names = ["Acme", "Acme Labs", "Labs West End", "West", " west ", "?!", None]
    entries = [(name, "ORGANIZATION") for name in names] + [
        ("WEST", "LOCATION"),
        ("End", "OTHER"),
    ]
    tagger = GazetteerTagger(frame(spark, schemas.GAZETTEER, entries))
    annotations_df = tagger.annotate(
        create_posts_df(spark, post(1, "ACME -- labs, west end; acmes acme"), post(2))
    )
    assert to_sorted_tuples(explode_entities(annotations_df)) == [
        (1, 1, "Acme Labs", "ORGANIZATION"),
        (1, 2, "WEST", "LOCATION"),
        (1, 3, "Acme", "ORGANIZATION"),
    ]


def test_model_errors_are_isolated_per_row(spark):
    def load_model():
        entities_by_text = {
            "good": [("Acme", "ORGANIZATION")],
            "none": [],
            "wrong type": [(5, object())],
        }
        return lambda text: iter(entities_by_text[text])

    posts_df = create_posts_df(
        spark, *(post(n, t) for n, t in enumerate(["good", None, "wrong type", "none"]))
    )
    annotations_df = annotate_posts(posts_df.coalesce(1), load_model)
    expected = [[{"name": "Acme", "type": "ORGANIZATION"}], None, None, []]
    assert collect_column(annotations_df, "entities") == expected
    assert [bool(error) for error in collect_column(annotations_df, "error")] == [
        False,
        True,
        True,
        False,
    ]


def test_mention_model_stores_entities_or_error_for_each_post(
    spark, small_data, odd_data
):
    for data_dir in (small_data, odd_data):
        text_by_tid = dict(
            to_sorted_tuples(load(spark, data_dir, "posts").select("tid", "text"))
        )
        annotations = to_records(annotate_with_model(spark, data_dir))
        assert sorted(annotation["tid"] for annotation in annotations) == sorted(
            text_by_tid
        )
        for annotation in annotations:
            text = text_by_tid[annotation["tid"]]
            if text and len(text) <= 280:
                mentions = re.findall("@([A-Za-z0-9_]+)", text)
                assert annotation["entities"] == [
                    {"name": n, "type": "ORGANIZATION"} for n in mentions
                ]
                assert not annotation["failed"] and annotation["error"] is None
            else:
                assert (
                    annotation["failed"]
                    and annotation["error"]
                    and annotation["entities"] is None
                )
