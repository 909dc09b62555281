"""End-to-end tests that each pipeline stage's changes propagate to the next stage."""

from __future__ import annotations

from collections import Counter
from random import Random

import corpus_pipeline
from tests.llm.corpus import documents, random_words, split_words
from tests.rows import make_df, values
from zonepulse.runtime import materialize


def write_corpus(spark, data_dir, rows, labels) -> str:
    documents(spark, rows).write.parquet(str(data_dir / "documents.parquet"))
    make_df(spark, labels, "doc_id bigint, toxic int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    return str(data_dir)


def test_all_stages_handle_edge_case_rows(spark, tmp_path):
    rng = Random(11)
    clean_rows = [
        (doc_id, " ".join(random_words(rng, 60)), rng.choice(["a", "b", None]))
        for doc_id in range(100)
    ]
    # The toxic term is synthetic.
    toxic_rows = [
        (doc_id, " ".join(random_words(rng, 40) + ["grumbleface"] * 2), "a")
        for doc_id in range(100, 140)
    ]
    edge_case_rows = [
        clean_rows[0],
        (200, clean_rows[1][1].replace(" ", "\n"), "b"),
        (201, clean_rows[2][1] + " more", "a"),
    ]
    edge_case_rows += [
        (202, None, "a"),
        (203, "", None),
        (None, "no id", "b"),
        (204, " ".join(random_words(rng, 50_000)), "a"),
    ]
    labels = [(doc_id, int(doc_id >= 100)) for doc_id in range(130)]
    data_dir = write_corpus(
        spark, tmp_path, clean_rows + toxic_rows + edge_case_rows, labels
    )

    stage_dfs = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, non_toxic, exact_deduped, near_deduped, mixed, encoded = (
        Counter(values(df, "doc_id")) for df in stage_dfs
    )
    assert set(raw - non_toxic) == set(range(100, 140))
    assert (set(non_toxic - exact_deduped), set(exact_deduped - near_deduped)) == (
        {0, 200, 203},
        {201},
    )
    words_before, words_after = (
        sum(len(split_words(text)) for text in values(df, "text"))
        for df in stage_dfs[3:5]
    )
    assert (
        abs(words_after - 1.5 * words_before) <= 1.5
        and max(mixed.values()) == 2
        and set(mixed) <= set(near_deduped)
    )
    assert encoded == mixed


def test_handles_empty_corpus(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], []))
    assert result.isEmpty() and result.columns == [
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
        "ids",
    ]
