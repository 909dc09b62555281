"""Test held-out accuracy, unseen misspellings and score invariance. The toxic words are invented for these tests."""

from __future__ import annotations

import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from tests.llm.corpus import documents, random_words
from tests.rows import make_df, values
from zonepulse.llm import queries, toxicity
from zonepulse.llm.subword_bags import fit_subword_model, hash_subwords
from zonepulse.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity

LABEL_SCHEMA = "doc_id bigint, toxic int"


def random_text_with_word(rng: Random, word: str) -> str:
    return " ".join(
        [*random_words(rng, rng.randrange(10, 40)), word, *random_words(rng, 10)]
    )


@pytest.fixture(scope="module")
def examples():
    rng = Random(9)
    words = ["grumbleface", "sunny", "snorkwit,", "meadow", "harbour."] * 60
    return [random_text_with_word(rng, word) for word in words], [
        int(word[:2] in ("gr", "sn")) for word in words
    ]


def test_subwords_do_not_cross_word_or_text_boundaries():
    counts = [
        np.diff(offsets).tolist()
        for _, offsets in hash_subwords(pa.array(["Ab, cdé", "", "x"]))
    ]
    assert counts == [[6, 0, 1], [4, 0, 0], [2, 0, 0], [1, 0, 0], [0, 0, 0], [0, 0, 0]]


def test_model_generalizes_to_unseen_misspellings(examples):
    model = fit_subword_model(pa.array(examples[0]), np.array(examples[1]))
    rng = Random(1)
    unseen_words = [
        "grumblefaces",
        "GRUMBLEFACE!",
        "grrumbleface",
        "snorkwitt",
        "surface",
        "daylight",
        "sunny",
    ]
    scores = model.chances(
        pa.array([random_text_with_word(rng, word) for word in unseen_words])
    )
    assert (scores >= 0.5).tolist() == [True] * 4 + [False] * 3


def test_detects_rare_and_common_toxic_words_with_limited_vectors():
    rng = Random(2)
    words = (
        ["grumblefacedsnorkwittedmuddlehead"] * 60
        + ["zibzob zibzob"] * 5
        + ["sunny"] * 300
    )
    texts = pa.array([random_text_with_word(rng, word) for word in words])
    model = fit_subword_model(
        texts, np.array([int(word != "sunny") for word in words]), max_vectors=64
    )
    scores = model.chances(
        pa.array([random_text_with_word(rng, word) for word in dict.fromkeys(words)])
    )
    assert len(model.buckets) <= 64 and (scores >= 0.5).tolist() == [True, True, False]


def test_held_out_accuracy(spark, large_dir):
    scored_df = queries.toxicity_scores(spark, large_dir).join(
        spark.read.parquet(f"{large_dir}/labels.parquet"), "doc_id"
    )
    scored_pdf = scored_df.toPandas()
    assert scored_pdf["held_out"].tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scored_pdf["doc_id"]
    ]
    positive_rate_by_label = (
        scored_pdf[scored_pdf["held_out"]].groupby("toxic")["predicted"].mean()
    )
    assert positive_rate_by_label[0] < 0.01 and positive_rate_by_label[1] > 0.9


def test_scores_are_independent_of_held_out_labels_language_and_source(
    spark, small_dir, tmp_path
):
    docs_df, labels_df = (
        spark.read.parquet(f"{small_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    docs_df.drop("lang", "source").repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    flipped_label = when(queries.is_held_out(), 1 - col("toxic")).otherwise(
        col("toxic")
    )
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert values(queries.toxicity_scores(spark, str(tmp_path))) == values(
        queries.toxicity_scores(spark, small_dir)
    )


def test_training_sample_respects_size_limits_and_drops_near_duplicates(
    spark, examples, monkeypatch
):
    monkeypatch.setattr(
        toxicity, "fit_subword_model", lambda texts, _: texts.to_pylist()
    )
    docs_df = documents(spark, enumerate(examples[0]))
    labels_df = make_df(spark, enumerate(examples[1]), LABEL_SCHEMA)
    assert len(fit_toxicity(docs_df, labels_df, max_rows=7)) == 7
    sample = fit_toxicity(docs_df, labels_df, max_bytes=3000)
    assert set(sample) < set(examples[0]) and 2500 < len("".join(sample)) <= 3000
    shared_prefix = " ".join(examples[0][:9])
    assert (
        len(
            fit_toxicity(
                documents(spark, [(n, f"{shared_prefix} {n}") for n in range(300)]),
                labels_df,
            )
        )
        == 2
    )


def test_handles_edge_case_rows(spark, examples):
    labels_df = make_df(
        spark,
        [*enumerate(examples[1]), (0, 0), (0, None), (None, 1), (9999, 1)],
        LABEL_SCHEMA,
    )
    model = fit_toxicity(
        documents(spark, [*enumerate(examples[0]), (1, None), (None, "x")]), labels_df
    )
    docs_df = documents(
        spark,
        [(None, "sunny"), (1, None), (2, ""), (2, ""), (3, "a snorkwit " * 300_000)],
    )
    assert values(score_toxicity(docs_df, model), "doc_id", "predicted") == [
        (None, 0),
        (1, 0),
        (2, 0),
        (2, 0),
        (3, 1),
    ]
    non_toxic_df = drop_toxic(docs_df, model)
    assert non_toxic_df.columns == docs_df.columns and values(
        non_toxic_df, "doc_id"
    ) == [None, 1, 2, 2]


@pytest.mark.parametrize("labelled", [[], [(1, 0)]])
def test_drops_nothing_without_toxic_training_examples(spark, labelled):
    docs_df = documents(spark, [(1, "sunny"), (2, "grumbleface")])
    model = fit_toxicity(docs_df, make_df(spark, labelled, LABEL_SCHEMA))
    assert (
        drop_toxic(docs_df, model).count() == 2
        and score_toxicity(docs_df.limit(0), model).isEmpty()
    )
