"""Queries that run the corpus operators on a directory of input tables with production settings."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriescast.llm.byte_bpe import Vocabulary
from seriescast.llm.embedding_dedup import find_embedding_components
from seriescast.llm.jaccard_join import find_jaccard_components
from seriescast.llm.licences import LicenceModel
from seriescast.llm.line_dedup import remove_repeated_lines
from seriescast.llm.mixing import compute_document_sizes, plan_mix
from seriescast.llm.permutation_index import PermutationIndex
from seriescast.llm.substring_dedup import remove_repeated_passages
from seriescast.llm.toxicity import ToxicityModel
from seriescast.sources.readers import load

#: Mixing weights, assigned round-robin to the sources in name order.
SOURCE_WEIGHTS = (5, 2, 1)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate three-line windows from the documents, keeping the first occurrence."""
    return remove_repeated_lines(
        load(spark, data_dir, "documents").select("doc_id", "text")
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours in the full table for each embedding whose id is divisible by 100."""
    embeddings = load(spark, data_dir, "embeddings")
    return PermutationIndex.build(embeddings).search(
        embeddings.where(F.col("vec_id") % 100 == 0)
    )


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links and connected component within its label, at a cosine threshold of 0.98."""
    return find_embedding_components(
        load(spark, data_dir, "embeddings"), within="label"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, excluding the labels of the 25% ``held_out`` split from training."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = ToxicityModel.train(
        docs, load(spark, data_dir, "labels").where(~is_held_out)
    )
    return model.classify(docs).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def licence_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document and return them with the matching paragraphs."""
    docs = load(spark, data_dir, "documents")
    return LicenceModel.train(docs).scan(docs)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan how many words to sample from each document for a corpus-sized mix, with at most three copies each."""
    sizes = compute_document_sizes(load(spark, data_dir, "documents"))
    return plan_mix(sizes, assign_weights_round_robin(sizes))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and links, at a Jaccard threshold of 0.85 on four-word shingles."""
    return find_jaccard_components(
        load(spark, data_dir, "documents"), n_words=4, threshold=0.85
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    vocabulary = Vocabulary.load()

    @F.arrow_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    def compute_digests(token_ids: pa.Array) -> pa.Array:
        little_endian = (row.values.to_numpy().astype("<u4") for row in token_ids)
        decoded = (row.as_py() for row in vocabulary.decode_batch(token_ids))
        hashes = (
            [hashlib.sha256(data).hexdigest() for data in buffers]
            for buffers in (little_endian, decoded)
        )
        columns = [
            token_ids.value_lengths().cast(pa.int64()),
            *(pa.array(digests, pa.string()) for digests in hashes),
        ]
        return pa.StructArray.from_arrays(
            columns, ["n_tokens", "ids_sha256", "decoded_sha256"]
        )

    docs = load(spark, data_dir, "documents")
    return docs.select(
        "doc_id", compute_digests(vocabulary.encode("text")).alias("digests")
    ).select("doc_id", "digests.*")


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages found in earlier documents; return word counts and a digest of the remaining words."""
    deduplicated = remove_repeated_passages(load(spark, data_dir, "documents")).fillna(
        "", "text"
    )
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def assign_weights_round_robin(df: DataFrame) -> DataFrame:
    """Assign ``SOURCE_WEIGHTS`` round-robin to the distinct sources, sorted by code point with nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.lit(list(SOURCE_WEIGHTS))[source_index % len(SOURCE_WEIGHTS)]
    return df.select("source").distinct().withColumn("weight", weight)
