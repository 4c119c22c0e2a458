"""From raw documents to token ids for training: filter, deduplicate, mix and encode.

Each stage takes a SparkSession, the previous stage's output and the input table directory. Every stage except the
last preserves its input schema. Null text is treated as empty, and empty input produces empty output. From the
second stage on, rows with a null ``doc_id`` are dropped and the rest are deduplicated by ``doc_id``.

Run it as ``spark-submit corpus_pipeline.py --tables FOLDER --output FOLDER``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from twinshelf.llm import bpe
from twinshelf.llm.jaccard_join import cluster_near_duplicates
from twinshelf.llm.mixing import mix_sources, tempered_shares
from twinshelf.llm.queries import vocabulary_path
from twinshelf.llm.rows import deduplicate_by_key, with_stored_position
from twinshelf.llm.substring_dedup import remove_repeated_passages
from twinshelf.llm.toxicity import fit_toxicity
from twinshelf.session import build_session
from twinshelf.sources.store import Store
from twinshelf.sources.tables import Tables
from twinshelf.sources.workspace import materialize, scratch_scope

# Earlier stages fill the executor heaps, leaving little memory for the tokenizer's workers.
_MAX_CACHED_PIECES = 250_000


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the ``labels`` table and drop the documents it predicts as toxic."""
    model = fit_toxicity(docs, Tables(spark, sf_dir).read("labels"))
    return (
        model.score(_with_row_struct(docs, "text"), keep=["row"])
        .filter("predicted = 0")
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates."""
    representatives = cluster_near_duplicates(docs).filter("doc_id = component_id")
    unique_docs = deduplicate_by_key(
        _with_row_struct(docs, "doc_id", "text"), "doc_id", "text"
    )
    return unique_docs.join(representatives, "doc_id", "left_semi").select("row.*")


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 100 bytes or more that occurred earlier, dropping documents that become empty."""
    deduped = remove_repeated_passages(
        _with_row_struct(docs, "doc_id", "text"), whole_characters=True, keep=["row"]
    )
    text = col("kept").cast("string")
    row = col("row").withField("text", when(col("row.text").isNotNull(), text))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", length(text).cast("bigint"))
    return (
        deduped.filter("n_bytes = 0 OR length(kept) > 0")
        .select(row.alias("row"))
        .select("row.*")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents, weighting each source by the square root of its size, and return them in mixture order."""
    schedule = (
        mix_sources(docs, tempered_shares(docs))
        .filter("selected")
        .select("doc_id", "slot", "place")
    )
    unique_docs = deduplicate_by_key(
        _with_row_struct(docs, "doc_id", "source"), "doc_id", "source"
    )
    return (
        unique_docs.join(materialize(schedule), "doc_id")
        .orderBy("slot", "place")
        .select("row.*")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning its ``doc_id``, ``source``, ``position``, token ``ids`` and ``n_tokens``.

    ``starts`` and ``ends`` hold the tokens' character offsets in this stage's input text. ``position`` is the row's
    index in the stored mixture and defines the training order. It is null if the input was not read from Parquet.
    """
    tokenizer = bpe.ByteBpe.from_ranks(
        spark, vocabulary_path("byte_bpe_50k.tiktoken"), _MAX_CACHED_PIECES
    )
    indexed_docs = with_stored_position(docs.select("doc_id", "source", "text"))
    encoded = bpe.encode(indexed_docs, tokenizer, keep=["doc_id", "source", "position"])
    return encoded.withColumn("n_tokens", size("ids").cast("bigint"))


STAGES = [
    ("toxicity", drop_toxic),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = Tables(spark, sf_dir).read("documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline, publish the result as the ``tokens`` table, then remove the intermediate tables."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "--tables", required=True, help="folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("--output", required=True, help="folder to publish in")
    args = parser.parse_args()
    spark = SparkSession.getActiveSession() or build_session()
    with scratch_scope(spark), Store(spark, args.output).publish() as draft:
        draft.write_table("tokens", run(spark, args.tables))


def _with_row_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` and pack the full row into a ``row`` struct to avoid name collisions with operator output."""
    return docs.select(*columns, struct("*").alias("row"))


if __name__ == "__main__":
    main()
