"""Test toxicity scoring on held-out documents. The insults here are synthetic test data."""

import zlib
from statistics import fmean

import pytest

from shoptrail.llm import queries
from shoptrail.llm.toxicity import ToxicityModel, train_toxicity_model
from shoptrail.llm.toxicity_features import FEATURES, Featurizer, normalize_words
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_document,
    make_documents_df,
    load_sample_rows,
    random_text,
)
from tests.support import dataset_path, rows


def _featurize(text, lexicon=None):
    return dict(zip(FEATURES, Featurizer(lexicon or {})(text.encode()), strict=True))


def _make_labels_df(spark, label_rows):
    return spark.createDataFrame(label_rows, "doc_id bigint, label int")


@pytest.mark.parametrize(
    "word", ["id1ot", "IDIOOOOT", "i.d.i.o.t", "i d i o t", "id**t!"]
)
def test_obfuscated_words_are_normalized_and_counted(word):
    assert normalize_words(f"an {word} again") == (["an", "idiot", "again"], 1)


def test_features_distinguish_attack_from_mention():
    attack = _featurize("YOU are a grumpkin!!", {"grumpkin": 4.0, "grump-": 3.0})
    mention = _featurize(f"you {random_text(1, 20)} grumpkin", {"grumpkin": 4.0})
    assert (attack["word_density"], attack["stem_top_weight"]) == (0.25, 3.0)
    assert (attack["addressed_share"], mention["addressed_share"]) == (1, 0)
    for name in (
        "second_person_closeness",
        "capital_rate",
        "shouted_rate",
        "exclamation_rate",
    ):
        assert attack[name] > mention[name]
    assert set(_featurize("").values()) == {0}


def test_held_out_predictions_are_accurate_and_calibrated(spark):
    scores = queries.toxicity_scores(spark, dataset_path("sf0.1")).collect()
    labels = {
        row["doc_id"]: row["toxic"] for row in load_sample_rows("labels", "sf0.1")
    }
    held_out = [
        (row, labels[row.doc_id])
        for row in scores
        if row.held_out and row.doc_id in labels
    ]
    assert len(scores) == 10_000 and all(0 <= row.score <= 1 for row in scores)
    assert all(row.predicted == (row.score >= 0.7) for row in scores)
    assert fmean(row.predicted for row, toxic in held_out if toxic) > 0.9
    assert fmean(toxic for row, toxic in held_out if row.predicted) > 0.95
    assert fmean((row.score - toxic) ** 2 for row, toxic in held_out) < 0.01


def test_held_out_labels_do_not_leak_into_training(spark, monkeypatch):
    training_ids = set()

    def capture_training_ids(docs, labels):
        training_ids.update(rows(labels, "doc_id"))
        return ToxicityModel({}, None, 0.0)

    monkeypatch.setattr(queries, "train_toxicity_model", capture_training_ids)
    held_out_ids = rows(
        queries.toxicity_scores(spark, dataset_path("sf0.01")).filter("held_out"),
        "doc_id",
    )
    assert held_out_ids == [
        (n,) for n in range(1000) if zlib.crc32(str(n).encode()) % 3 == 1
    ]
    assert training_ids and training_ids.isdisjoint(held_out_ids)


def test_saved_model_scores_edge_case_documents_using_only_text(spark, tmp_path):
    corpus = [
        make_document(n, random_text(n, 5 + n) + " grumpkin" * (n % 4 == 0))
        for n in range(60)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(60)] + [(None, 1), (1, None), (4, 1)]
    model = train_toxicity_model(
        make_documents_df(spark, corpus), _make_labels_df(spark, labels), trees=3
    )
    assert {"grumpkin", "grump-"} <= model.lexicon.keys()

    model.save(spark, str(tmp_path))
    duplicates = [
        make_document(n, "Such a GRUMPKIN.", lang=lang)
        for n, lang in ((500, "en"), (501, None))
    ]
    docs = make_documents_df(spark, [*EDGE_CASE_DOCUMENTS, *duplicates])
    scores = rows(ToxicityModel.load(spark, str(tmp_path)).score(docs))
    assert (
        scores == rows(model.score(docs))
        and len(scores) == len(EDGE_CASE_DOCUMENTS) + 2
    )
    [(_, first_score, _), (_, second_score, _)] = [row for row in scores if row[2]]
    assert first_score == second_score


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0), ([(4, 0), (5, None)], 0), ([(4, 1)], 1)]
)
def test_single_class_labels_produce_constant_score(spark, labels, score):
    docs = make_documents_df(spark, EDGE_CASE_DOCUMENTS)
    scores = train_toxicity_model(docs, _make_labels_df(spark, labels)).score(docs)
    assert set(rows(scores, "score", "predicted")) == {(score, score)}
