"""Corpus queries with production settings. Each query takes a Spark session and an input data directory.

The directory contains ``documents.parquet``, ``embeddings.parquet`` and ``labels.parquet``. Vocabularies are loaded
from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    crc32,
    length,
    lit,
    md5,
    sha2,
    size,
    unhex,
)

from twinshelf.llm import bpe
from twinshelf.llm.embedding_dedup import near_duplicate_vectors
from twinshelf.llm.jaccard_join import cluster_near_duplicates
from twinshelf.llm.mixing import mix_sources, tempered_shares
from twinshelf.llm.neighbours import NeighbourIndex
from twinshelf.llm.quality import fit_quality
from twinshelf.llm.rows import deduplicate_by_key
from twinshelf.llm.sharding import assign_balanced_shards, link_exact_duplicates
from twinshelf.llm.substring_dedup import remove_repeated_passages
from twinshelf.llm.token_files import write_token_files
from twinshelf.llm.toxicity import fit_toxicity
from twinshelf.sources.tables import Tables
from twinshelf.sources.workspace import materialize, scratch_path


def vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the evaluation split, which holds about a third of all ids."""
    return coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in a mixture that weights each source by the square root of its size."""
    docs = Tables(spark, data_dir).read("documents")
    return mix_sources(docs, tempered_shares(docs))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    tables = Tables(spark, data_dir)
    docs = tables.read("documents")
    model = fit_toxicity(docs, tables.read("labels").filter(~is_held_out()))
    return model.score(docs).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and connected component within its label, at cosine similarity >= 0.93."""
    return near_duplicate_vectors(Tables(spark, data_dir).read("embeddings"))


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to compressed token files, read them back, and return each one's offset and checksum."""
    vocabulary = bpe.ByteBpe.from_json(spark, vocabulary_path("byte_bpe_50k.json"))
    docs = Tables(spark, data_dir).read("documents")
    token_files = write_token_files(
        docs, vocabulary, scratch_path(spark, "tokens"), end_id=0
    )
    return token_files.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and Jaccard similarity >= 0.8."""
    return cluster_near_duplicates(Tables(spark, data_dir).read("documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and keep flag, from a model trained on heuristics instead of labels."""
    docs = Tables(spark, data_dir).read("documents")
    return fit_quality(docs).score(docs)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and return digests of its token ids, decoded text and token offsets."""
    vocabulary = bpe.ByteBpe.from_ranks(spark, vocabulary_path("byte_bpe_50k.tiktoken"))
    return bpe.round_trip(Tables(spark, data_dir).read("documents"), vocabulary).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        _digest(col("ids")).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        _digest(concat("starts", "ends")).alias("offsets_sha256"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by byte size, co-locating exact duplicates where capacity allows."""
    text = coalesce("text", lit("")).cast("binary")
    docs = (
        Tables(spark, data_dir)
        .read("documents")
        .select(
            "doc_id",
            (length(text).cast("bigint") + 1).alias("size"),
            crc32(text).alias("text_crc32"),
            unhex(md5(text)).alias("digest"),
        )
    )
    docs = deduplicate_by_key(materialize(docs), "doc_id", "size")
    assignments = assign_balanced_shards(
        docs, link_exact_duplicates(docs, "digest"), shards=8
    )
    return docs.join(assignments.drop("size"), "doc_id").selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of earlier 100-byte substrings; return per-document removal counts and a digest of the rest."""
    return remove_repeated_passages(
        Tables(spark, data_dir).read("documents"), min_bytes=100
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours (excluding self) of each id divisible by 100."""
    embeddings = Tables(spark, data_dir).read("embeddings")
    return NeighbourIndex.build(embeddings).search(
        embeddings.filter("vec_id % 100 = 0"), k=10
    )


def _digest(numbers: Column) -> Column:
    return sha2(array_join(numbers.cast("array<string>"), " "), 256)
