"""Test that workers encode with low peak memory and return memory freed by earlier tasks to the OS."""

from __future__ import annotations

import platform
import random
import re
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import prose
from twinshelf.llm import bpe
from twinshelf.llm.kernels.arrays import slice_batches
from twinshelf.llm.queries import vocabulary_path

MB = 2**20


def resident_bytes() -> int:
    return 1024 * int(
        re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]
    )


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc",
    reason="other C libraries can't be asked to return memory",
)
def test_fragmented_free_memory_is_released_when_task_ends():
    arrays = [np.ones(MB // 16, np.uint8) for _ in range(1_000)]
    del arrays[::2]
    rss_before = resident_bytes()
    assert list(slice_batches([], "text")) == []
    assert rss_before - resident_bytes() > 20 * MB


@pytest.mark.parametrize("operator", [bpe.encode, bpe.round_trip])
def test_batch_encoding_with_offsets_has_low_peak_memory(spark, monkeypatch, operator):
    tokenizer = bpe.ByteBpe.from_ranks(spark, vocabulary_path("byte_bpe_50k.tiktoken"))
    batch = pa.record_batch({"text": [prose(random.Random(3), 500)] * 1_000})
    ids, _ = tokenizer.encode(batch["text"][:1])

    def count_tokens_locally(df, source, compute, schema, keep, limit) -> int:
        return sum(
            len(compute(chunk["text"])[0].values)
            for chunk in slice_batches([batch], "text", limit)
        )

    monkeypatch.setattr(bpe, "derive", count_tokens_locally)
    tracemalloc.start()
    try:
        assert operator(None, tokenizer) == len(batch) * len(ids)
        assert tracemalloc.get_traced_memory()[1] < 16 * MB
    finally:
        tracemalloc.stop()
