"""Build a tokenized training mix from raw documents in five stages.

Each stage takes the previous stage's output and the input table directory. All but the last return
``DOCUMENT_COLUMNS`` and drop any other input columns. Empty input produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriescast.llm.byte_bpe import Vocabulary
from seriescast.llm.jaccard_join import drop_near_duplicates
from seriescast.llm.line_dedup import remove_repeated_lines
from seriescast.llm.mixing import apply_mix, compute_document_sizes, plan_mix
from seriescast.llm.queries import assign_weights_round_robin
from seriescast.llm.toxicity import ToxicityModel
from seriescast.session import build_session
from seriescast.sources.readers import load
from seriescast.sources.scratch import materialize

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table. Null text is scored as empty."""
    model = ToxicityModel.train(docs, load(spark, sf_dir, "labels"))
    return (
        model.classify(docs.select(DOCUMENT_COLUMNS))
        .where(F.col("predicted") == 0)
        .select(DOCUMENT_COLUMNS)
    )


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate three-line windows, keeping the first occurrence, and drop documents left blank as a result.

    Documents with no lines removed, such as those with no text or ID, pass through unchanged.
    """
    deduped_df = remove_repeated_lines(docs.select(DOCUMENT_COLUMNS))
    changed = F.col("n_removed") > 0
    n_chars = F.when(changed, F.length("text")).otherwise(F.col("n_chars"))
    return (
        deduped_df.where(~changed | F.col("text").rlike(r"\S"))
        .withColumn("n_chars", n_chars)
        .select(DOCUMENT_COLUMNS)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles).

    Documents with no words are kept. Rows with a null ID are dropped, and the rest are deduplicated by ID.
    """
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including the null source, to match its target weight.

    Documents with no words are dropped. Upsampled copies of a document are identical rows.
    """
    sizes = compute_document_sizes(docs)
    return apply_mix(
        docs.select(DOCUMENT_COLUMNS),
        plan_mix(sizes, assign_weights_round_robin(sizes)),
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with ``token_ids`` and the token count ``n_tokens``. Null text yields no tokens."""
    encoded_df = docs.select(
        "doc_id", "lang", "source", Vocabulary.load().encode("text").alias("token_ids")
    )
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("bigint"))


PIPELINE_STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", cut_repeated_lines),
    ("jaccard_join", keep_one_of_each_group),
    ("mixing", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main(argv: list[str] | None = None) -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    options = parser.parse_args(argv)
    run(SparkSession.getActiveSession() or build_session(), options.data).write.parquet(
        options.output
    )


if __name__ == "__main__":
    main()
