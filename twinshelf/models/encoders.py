"""Encoders that embed normalized titles as dense unit vectors.

An encoder is identified by an id of the form ``<kind>:<location>``, which is stored in bundles and caches:

* ``word-vectors:<path>``: a Parquet table of ``word`` and ``vec``; a title is embedded by summing its word vectors.
* ``onnx:<folder>``: a transformer exported as ``model.onnx``, with its ``tokenizer.json``.
* ``sentence-transformers:<name>``: a sentence-transformers model; the package must be installed on the executors.

A digest of the encoder's weights is also stored, so that embeddings from different models are never mixed.
"""

from __future__ import annotations

import hashlib
import os
import warnings
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, explode, expr, length

from twinshelf.functions.similarity import clamp_cosine, dot, l2_normalize
from twinshelf.functions.text import or_empty, text_digest, words
from twinshelf.kernels.matrices import (
    row_dot_products,
    to_lists,
    to_matrix,
    l2_normalize_rows,
)
from twinshelf.kernels.words import sum_word_vectors
from twinshelf.operators.joins import MAX_BROADCAST_BYTES, with_lookup_join_hint
from twinshelf.operators.tfidf import unpivot_texts
from twinshelf.sources.workspace import materialize

VECTOR_SCHEMA = "title_norm string, known_words int, vector array<double>"
SENTENCES_PER_CALL = 256

SentenceModel = Callable[[list[str]], np.ndarray]


def select_distinct_titles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct values of the normalized title columns as ``title_norm``, with '' for a missing title."""
    return unpivot_texts(df, columns).toDF("title_norm").distinct()


def add_cosine_from_vectors(
    pairs: DataFrame, columns: Sequence[str], vectors: DataFrame, output: str
) -> DataFrame:
    """Add the cosine similarity of two title columns by joining to ``vectors``, which must contain every title."""
    joined = pairs
    for title_col, vector_col in zip(columns, ("_a_vector", "_b_vector"), strict=True):
        lookup_df = vectors.selectExpr(
            "title_norm AS _title", f"vector AS {vector_col}"
        )
        joined = joined.join(lookup_df, or_empty(title_col) == col("_title")).drop(
            "_title"
        )
    return joined.select(
        *pairs.columns, clamp_cosine(dot("_a_vector", "_b_vector")).alias(output)
    )


class TitleEncoder(ABC):
    """Base class for title encoders. Subclasses must set ``id`` and ``digest`` and implement :meth:`encode`."""

    id: str
    digest: str
    # Whether add_cosine runs in a single pass over the pairs, without a shuffle.
    works_in_place = False

    @abstractmethod
    def encode(self, titles: DataFrame) -> DataFrame:
        """Encode distinct ``title_norm`` values, returning one ``VECTOR_SCHEMA`` row per title."""

    def add_cosine(
        self, pairs: DataFrame, columns: Sequence[str], output: str
    ) -> DataFrame:
        """Add the cosine similarity of two normalized title columns, encoding each distinct title once."""
        return add_cosine_from_vectors(
            pairs,
            columns,
            materialize(self.encode(select_distinct_titles(pairs, columns))),
            output,
        )


class JoinedWordVectors(TitleEncoder):
    """Sums word vectors using a join, which supports a vector table of any size."""

    def __init__(self, encoder_id: str, digest: str, vectors: DataFrame) -> None:
        self.id = encoder_id
        self.digest = digest
        self._vectors = vectors
        self._dimensions = max((len(row.vec) for row in vectors.take(1)), default=1)

    def encode(self, titles: DataFrame) -> DataFrame:
        keyed_titles = titles.withColumn("key", text_digest("title_norm"))
        sum_exprs = ", ".join(
            f"coalesce(sum(vec[{index}]), 0D)" for index in range(self._dimensions)
        )
        vector_sums = (
            keyed_titles.select("key", explode(words("title_norm")).alias("word"))
            .join(with_lookup_join_hint(self._vectors), "word", "left")
            .groupBy("key")
            .agg(
                expr("int(count(vec)) AS known_words"),
                expr(f"array({sum_exprs}) AS total"),
            )
        )
        return keyed_titles.join(vector_sums, "key").select(
            "title_norm", "known_words", l2_normalize(col("total")).alias("vector")
        )


class BroadcastWordVectors(TitleEncoder):
    """Sums word vectors that are broadcast to every executor, avoiding a shuffle."""

    works_in_place = True

    def __init__(
        self,
        encoder_id: str,
        digest: str,
        spark: SparkSession,
        vocabulary: pd.Index,
        weights: np.ndarray,
    ) -> None:
        self.id, self.digest = encoder_id, digest
        self._weights = spark.sparkContext.broadcast(
            (vocabulary, np.asfortranarray(weights))
        )

    def encode(self, titles: DataFrame) -> DataFrame:
        weights = self._weights

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vectors, known_word_counts = sum_word_vectors(
                    batch["title_norm"], *weights.value
                )
                yield batch.append_column(
                    "known_words", pa.array(known_word_counts)
                ).append_column("vector", to_lists(vectors))

        return titles.select("title_norm").mapInArrow(encode_batches, VECTOR_SCHEMA)

    def add_cosine(
        self, pairs: DataFrame, columns: Sequence[str], output: str
    ) -> DataFrame:
        """Add cosine similarity in a single pass, since recomputing a title's vector is cheaper than shuffling it."""
        weights = self._weights

        @arrow_udf("double")
        def cosine(a: pa.Array, b: pa.Array) -> pa.Array:
            return pa.array(
                row_dot_products(
                    sum_word_vectors(a, *weights.value)[0],
                    sum_word_vectors(b, *weights.value)[0],
                )
            )

        return pairs.withColumn(output, clamp_cosine(cosine(*columns)))


class SentenceEncoder(TitleEncoder):
    """Runs a pretrained sentence model on the executors. ``load_model`` is called once per task."""

    def __init__(
        self, encoder_id: str, digest: str, load_model: Callable[[], SentenceModel]
    ) -> None:
        self.id = encoder_id
        self.digest = digest
        self._load_model = load_model

    def encode(self, titles: DataFrame) -> DataFrame:
        load_model = self._load_model

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            model = load_model()
            for batch in batches:
                for start in range(0, len(batch), SENTENCES_PER_CALL):
                    title_batch = batch["title_norm"].slice(start, SENTENCES_PER_CALL)
                    vectors = to_lists(
                        l2_normalize_rows(
                            np.asarray(model(title_batch.to_pylist()), dtype=np.float64)
                        )
                    )
                    null_word_counts = pa.nulls(len(title_batch), pa.int32())
                    yield pa.record_batch(
                        {
                            "title_norm": title_batch,
                            "known_words": null_word_counts,
                            "vector": vectors,
                        }
                    )

        # Batch titles of similar length together to reduce padding.
        sorted_titles = titles.select("title_norm").sortWithinPartitions(
            length("title_norm")
        )
        return sorted_titles.mapInArrow(encode_batches, VECTOR_SCHEMA)


def read_word_vectors(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("word string, vec array<float>").parquet(path)


def word_vector_encoder(
    spark: SparkSession, path: str, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> TitleEncoder:
    """Create an encoder from a word-vector table, broadcasting it only if it fits within ``max_broadcast_bytes``."""
    encoder_id = f"word-vectors:{path}"
    vectors = read_word_vectors(spark, path)
    size_bytes, content_hash = vectors.agg(
        expr("sum(octet_length(word) + 4 * size(vec))"),
        expr("hex(bit_xor(xxhash64(word, vec)))"),
    ).first()
    digest = f"{size_bytes or 0}-{content_hash or 0}"
    if size_bytes is None or size_bytes > max_broadcast_bytes:
        return JoinedWordVectors(encoder_id, digest, vectors)
    arrow_table = vectors.toArrow()
    return BroadcastWordVectors(
        encoder_id,
        digest,
        spark,
        pd.Index(arrow_table["word"].to_numpy()),
        to_matrix(arrow_table["vec"]),
    )


def onnx_encoder(spark: SparkSession, folder: str, window: int = 256) -> TitleEncoder:
    """Create an ONNX transformer encoder with mean pooling. Titles longer than ``window`` tokens are chunked."""
    spark.sparkContext.addFile(folder, recursive=True)
    name = os.path.basename(folder.rstrip("/"))

    def load_model() -> SentenceModel:
        import onnxruntime
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(
            os.path.join(SparkFiles.get(name), "tokenizer.json")
        )
        tokenizer.enable_truncation(window)
        tokenizer.enable_padding()
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        path = os.path.join(SparkFiles.get(name), "model.onnx")
        session = onnxruntime.InferenceSession(
            path, options, providers=onnxruntime.get_available_providers()
        )

        def embed(texts: list[str]) -> np.ndarray:
            chunks_by_text = [
                (encoding, *encoding.overflowing)
                for encoding in tokenizer.encode_batch(texts)
            ]
            text_indices, chunks = zip(
                *[
                    (index, chunk)
                    for index, text_chunks in enumerate(chunks_by_text)
                    for chunk in text_chunks
                ]
            )
            tensors = {
                "input_ids": np.array([chunk.ids for chunk in chunks], dtype=np.int64),
                "attention_mask": np.array(
                    [chunk.attention_mask for chunk in chunks], dtype=np.int64
                ),
                "token_type_ids": np.array(
                    [chunk.type_ids for chunk in chunks], dtype=np.int64
                ),
            }
            hidden_states = session.run(
                None,
                {
                    model_input.name: tensors[model_input.name]
                    for model_input in session.get_inputs()
                },
            )[0]
            vector_sums = np.zeros((len(texts), hidden_states.shape[-1]))
            np.add.at(
                vector_sums,
                list(text_indices),
                (hidden_states * tensors["attention_mask"][:, :, None]).sum(axis=1),
            )
            return vector_sums

        return embed

    load_model()
    contents = (
        path.read_bytes() for path in sorted(Path(folder).rglob("*")) if path.is_file()
    )
    return SentenceEncoder(
        f"onnx:{folder}", f"{window}-{_compute_digest(contents)}", load_model
    )


def sentence_transformer_encoder(spark: SparkSession, name: str) -> TitleEncoder:
    def load_transformer() -> Any:
        from sentence_transformers import SentenceTransformer

        return SentenceTransformer(name)

    def load_model() -> SentenceModel:
        transformer = load_transformer()
        return lambda texts: transformer.encode(texts, batch_size=len(texts))

    weights = (
        tensor.float().cpu().numpy().tobytes()
        for _, tensor in sorted(load_transformer().state_dict().items())
    )
    return SentenceEncoder(
        f"sentence-transformers:{name}", _compute_digest(weights), load_model
    )


def _compute_digest(chunks: Iterable[bytes]) -> str:
    digest = hashlib.sha256()
    for chunk in chunks:
        digest.update(chunk)
    return digest.hexdigest()[:32]


ENCODER_KINDS: dict[str, Callable[[SparkSession, str], TitleEncoder]] = {
    "word-vectors": word_vector_encoder,
    "onnx": onnx_encoder,
    "sentence-transformers": sentence_transformer_encoder,
}


def load_encoder(spark: SparkSession, encoder_id: str) -> TitleEncoder:
    """Load an encoder by id. An unusable encoder fails fast here rather than in the middle of a job."""
    kind, _, location = encoder_id.partition(":")
    if kind not in ENCODER_KINDS:
        raise ValueError(
            f"unknown kind of encoder {kind!r}; expected one of {sorted(ENCODER_KINDS)}"
        )
    return ENCODER_KINDS[kind](spark, location)


def try_load_encoder(
    spark: SparkSession, encoder_id: str | None
) -> TitleEncoder | None:
    """Load an encoder for training, or warn and return None so that training can continue without it."""
    reason: Any = "none was named"
    if encoder_id:
        try:
            return load_encoder(spark, encoder_id)
        except Exception as error:
            reason = error
    warnings.warn(f"no title encoder, so emb_cos is left out: {reason}", stacklevel=2)
    return None
