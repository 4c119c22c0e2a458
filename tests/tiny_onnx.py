"""A transformer stub for tests: an ONNX model that looks up token states in an embedding table."""

from __future__ import annotations

from pathlib import Path

import numpy as np
from tokenizers import Tokenizer
from tokenizers.models import WordLevel
from tokenizers.pre_tokenizers import Whitespace

_FLOAT, _INT64 = 1, 7


def write_embedding_model(model_dir: Path, vectors: dict[str, list[float]]) -> None:
    tokenizer = Tokenizer(
        WordLevel(
            {word: index for index, word in enumerate(vectors)}, unk_token="[UNK]"
        )
    )
    tokenizer.pre_tokenizer = Whitespace()
    tokenizer.save(str(model_dir / "tokenizer.json"))

    # The first element of each tuple is a field number in the ONNX protobuf schema.
    table = np.array(list(vectors.values()), dtype="<f4")
    weights = _encode_message(
        (1, table.shape[0]),
        (1, table.shape[1]),
        (2, _FLOAT),
        (8, b"table"),
        (9, table.tobytes()),
    )
    node = _encode_message(
        (1, b"table"), (1, b"input_ids"), (2, b"states"), (4, b"Gather")
    )
    input_info = _encode_tensor_info(b"input_ids", _INT64)
    output_info = _encode_tensor_info(b"states", _FLOAT)
    graph = _encode_message(
        (1, node), (2, b"lookup"), (5, weights), (11, input_info), (12, output_info)
    )
    (model_dir / "model.onnx").write_bytes(
        _encode_message((1, 8), (7, graph), (8, _encode_message((2, 13))))
    )


def _encode_tensor_info(name: bytes, element_type: int) -> bytes:
    return _encode_message(
        (1, name), (2, _encode_message((1, _encode_message((1, element_type)))))
    )


def _encode_message(*fields: tuple[int, int | bytes]) -> bytes:
    return b"".join(
        _encode_field(field_number, value) for field_number, value in fields
    )


def _encode_field(field_number: int, value: int | bytes) -> bytes:
    if isinstance(value, int):
        return _encode_varint(field_number << 3) + _encode_varint(value)
    return _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
