"""End-to-end tests that each corpus pipeline stage takes effect. All texts and toxic terms are synthetic."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from seriescast.llm.byte_bpe import Vocabulary
from seriescast.sources.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    random_words,
    with_conflicting_columns,
    split_words,
)

CLEAN = range(120)
TOXIC = range(200, 240)
ODD = range(400, 400 + len(EDGE_CASE_TEXTS))
COPY, NEAR_COPY, WITH_FOOTER = 300, 301, 302
FOOTER = "\nhome\ncontact\nimprint"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    generated_ids = [*CLEAN, *TOXIC, WITH_FOOTER]
    texts = {
        doc_id: "\n".join(" ".join(random_words(rng, 40)) for _ in range(4))
        for doc_id in generated_ids
    }
    texts |= {doc_id: texts[doc_id] + " snarg grumblewort flibbet" for doc_id in TOXIC}
    texts |= {doc_id: texts[doc_id] + FOOTER for doc_id in (2, WITH_FOOTER)}
    texts |= {
        COPY: texts[0],
        NEAR_COPY: " ".join(apply_random_edits(rng, split_words(texts[1]), 1)),
    }
    return texts | dict(zip(ODD, EDGE_CASE_TEXTS))


def write_tables(spark, input_dir, rows):
    make_documents_df(spark, rows).write.parquet(f"{input_dir}/documents.parquet")
    label_rows = [
        (doc_id, int(doc_id in TOXIC)) for doc_id in [*CLEAN[:90], *TOXIC[:30]]
    ]
    spark.createDataFrame(label_rows, "doc_id bigint, toxic int").write.parquet(
        f"{input_dir}/labels.parquet"
    )
    return str(input_dir)


def test_stage_outputs_with_edge_case_rows_and_conflicting_columns(
    spark, tmp_path, texts
):
    rows = [
        (doc_id, text, ["a", "b", None][doc_id % 3]) for doc_id, text in texts.items()
    ]
    input_dir = write_tables(
        spark, tmp_path, [*rows, rows[5], (None, "a stray row", "a")]
    )
    docs_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    stage_outputs = {}
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        assert docs_df.columns == corpus_pipeline.DOCUMENT_COLUMNS
        docs_df = materialize(
            stage(spark, with_conflicting_columns(docs_df), input_dir), name
        )
        stage_outputs[name] = docs_df.collect()
    id_counts = {
        name: Counter(row.doc_id for row in stage_rows)
        for name, stage_rows in stage_outputs.items()
    }

    assert id_counts["toxicity"] == Counter(
        [*CLEAN, *ODD, COPY, NEAR_COPY, WITH_FOOTER, 5, None]
    )
    assert id_counts["toxicity"] - id_counts["line_dedup"] == Counter([COPY])
    assert id_counts["line_dedup"] - id_counts["jaccard_join"] == Counter(
        [NEAR_COPY, 5, None]
    )
    expected = texts | {WITH_FOOTER: texts[WITH_FOOTER].removesuffix(FOOTER)}
    assert all(
        (row.text, row.n_chars) == (expected[row.doc_id], len(row.text or ""))
        for row in stage_outputs["jaccard_join"]
    )

    total_words = sum(
        len(split_words(row.text)) for row in stage_outputs["jaccard_join"]
    )
    for source, weight in {"a": 5, "b": 2, None: 1}.items():
        sampled_words = sum(
            len(split_words(row.text))
            for row in stage_outputs["mixing"]
            if row.source == source
        )
        assert sampled_words == pytest.approx(total_words * weight / 8, abs=82)

    decoded = docs_df.select(
        "doc_id", Vocabulary.load().decode("token_ids").cast("string")
    ).collect()
    assert sorted(map(tuple, decoded)) == sorted(
        (row.doc_id, row.text) for row in stage_outputs["mixing"]
    )


def test_cli_handles_empty_corpus(spark, tmp_path, output):
    corpus_pipeline.main([write_tables(spark, tmp_path, []), output])
    result_df = spark.read.parquet(output)
    assert (
        result_df.columns == ["doc_id", "lang", "source", "token_ids", "n_tokens"]
        and result_df.count() == 0
    )
