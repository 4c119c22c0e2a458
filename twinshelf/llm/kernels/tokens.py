"""Byte-level BPE over batches of texts."""

from __future__ import annotations

from array import array
from collections.abc import Callable
from itertools import pairwise
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from twinshelf.llm.kernels.arrays import as_binaries, lengths_to_bounds, from_texts
from twinshelf.llm.kernels.hashing import hash_ranges, is_space

# Maximum number of pieces whose token ids are cached per worker (at most 56 MB).
MAX_CACHED_PIECES = 1_000_000

# Average byte budget for a piece and its ids, and the maximum length to cache (longer pieces rarely recur).
_BYTES_PER_PIECE, _LONGEST_REMEMBERED = 32, 24
# Latin letters with an optional leading space form a single match of the split pattern.
_PLAIN_WORD = r"^ ?[A-Za-zÀ-ÖØ-öø-ɏ]+$"
# Lookup tables for the first and last UTF-8 bytes of whitespace characters; U+3000 (ideographic space) is the highest.
_SPACES = [chr(code).encode() for code in range(0x3001) if chr(code).isspace()]
_MAY_BEGIN_SPACE, _MAY_END_SPACE = (
    np.isin(np.arange(256), [space[idx] for space in _SPACES]) for idx in (0, -1)
)


class PieceCache:
    """Per-worker cache from text pieces to token ids, backed by fixed-size arrays.

    Rows alternate between a piece and its ids, starting with the empty piece. Each piece hashes to a slot holding its
    row index. Lookups compare the stored bytes, so hash collisions cause cache misses but never return wrong ids.
    """

    def __init__(self, capacity: int = MAX_CACHED_PIECES) -> None:
        self._slots = np.zeros(4 * capacity, np.int32)
        self._data = np.zeros(_BYTES_PER_PIECE * capacity, np.uint8)
        self._bounds = np.zeros(2 * capacity + 1, np.int32)
        self._count = 1

    def __len__(self) -> int:
        return self._count

    def ids_of(
        self, pieces: pa.Array, encode_fn: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return each piece's packed token ids, passing only cache misses to ``encode_fn``."""
        data, bounds = from_texts(pieces)
        slots = (hash_ranges(data, bounds[:-1], bounds[1:]) % len(self._slots)).view(
            np.int64
        )
        rows = self._slots[slots]
        cached = as_binaries(self._data, self._bounds[: 2 * self._count + 1])
        is_miss = pc.not_equal(cached.take(rows), pieces)
        ids = pc.replace_with_mask(
            cached.take(rows + 1), is_miss, encode_fn(pieces.filter(is_miss))
        )
        to_cache = np.flatnonzero(
            np.asarray(is_miss) & (np.diff(bounds) <= _LONGEST_REMEMBERED)
        )
        self._add(slots[to_cache], pieces.take(to_cache), ids.take(to_cache))
        return ids

    def _add(self, slots: np.ndarray, pieces: pa.Array, ids: pa.Array) -> None:
        """Insert entries. When the cache is full, evict the newer half, since frequent pieces tend to appear early."""
        interleaved = np.arange(2 * len(pieces)).reshape(2, len(pieces)).T.ravel()
        data, bounds = from_texts(pa.concat_arrays([pieces, ids]).take(interleaved))
        if self._room_for(bounds) < len(pieces):
            self._count = (self._count + 1) // 2
            self._slots[self._slots >= 2 * self._count] = 0
        n_added = self._room_for(bounds)
        row = 2 * self._count
        start = self._bounds[row]
        size = bounds[2 * n_added]
        self._data[start : start + size] = data[:size]
        self._bounds[row : row + 2 * n_added + 1] = start + bounds[: 2 * n_added + 1]
        self._slots[slots[:n_added]] = row + 2 * np.arange(n_added)
        self._count += n_added

    def _room_for(self, bounds: np.ndarray) -> int:
        """Return how many of the entries with these row bounds fit in the remaining capacity."""
        max_by_bytes = np.searchsorted(
            bounds[2::2], len(self._data) - self._bounds[2 * self._count], "right"
        )
        return min(int(max_by_bytes), len(self._bounds) // 2 - self._count)


def byte_characters() -> list[str]:
    """Map each byte to its Latin-1 character if visible, otherwise to the next unused code point from U+0100."""
    substitutes = map(chr, range(0x100, 0x200))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(0x100))
    ]


def encode(
    texts: pa.Array, tokenizer: Tokenizer, cache: PieceCache
) -> tuple[np.ndarray, np.ndarray]:
    """Return token ids and row bounds, identical to the result of tokenizing each full text.

    Texts are split only at guaranteed boundaries of the split pattern, and each distinct piece is tokenized once.
    """
    data, bounds = from_texts(texts)
    split_mask = _find_safe_split_points(data, bounds)
    special_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    special_tokens = [
        special for special in special_tokens if special.encode() in data.tobytes()
    ]
    for special in special_tokens:
        split_mask[:-1] &= ~np.repeat(
            np.asarray(pc.match_substring(texts, special).fill_null(False)),
            np.diff(bounds),
        )
    split_mask[bounds] = True
    piece_bounds = np.flatnonzero(split_mask)
    pieces = as_binaries(data, piece_bounds).dictionary_encode()

    packed_ids = cache.ids_of(
        pieces.dictionary,
        lambda misses: _encode_pieces(misses, tokenizer, bool(special_tokens)),
    )
    ids, id_bounds = from_texts(packed_ids.take(pieces.indices))
    return ids.view(np.int32), id_bounds[np.searchsorted(piece_bounds, bounds)] // 4


def character_offsets(
    texts: pa.Array, ids: np.ndarray, id_bounds: np.ndarray, token_bytes: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's [start, end) character offsets. A character split across tokens is included in each."""
    data, bounds = from_texts(texts)
    char_counts = lengths_to_bounds((data & 0xC0) != 0x80)
    offsets = lengths_to_bounds(np.asarray(pc.binary_length(token_bytes))[ids])
    base = np.repeat(char_counts[bounds[:-1]], np.diff(id_bounds))
    return (char_counts[offsets[:-1] + 1] - 1 - base).astype(np.int32), (
        char_counts[offsets[1:]] - base
    ).astype(np.int32)


def decode(ids: pa.Array, token_bytes: pa.Array) -> pa.Array:
    """Decode each list of token ids to bytes, replacing null or unknown ids with U+FFFD."""
    flat_ids = pc.list_flatten(ids)
    in_vocab = pc.and_(
        pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(token_bytes))
    )
    data, bounds = from_texts(
        token_bytes.take(pc.if_else(in_vocab, flat_ids, None)).fill_null("�".encode())
    )
    return as_binaries(
        data,
        bounds[lengths_to_bounds(np.asarray(pc.list_value_length(ids).fill_null(0)))],
    )


def _find_safe_split_points(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets that are guaranteed boundaries of the split pattern.

    No match continues from non-whitespace into whitespace, or from a letter or digit into ASCII punctuation. The last
    whitespace character before non-whitespace starts a match, and also ends it unless it is a space (0x20).
    """
    lowercased = data | 0x20
    is_alnum = ((lowercased >= ord("a")) & (lowercased <= ord("z"))) | (
        (data >= ord("0")) & (data <= ord("9"))
    )
    split_mask = np.ones(len(data) + 1, bool)
    split_mask[1:-1] = is_alnum[:-1] & ~is_alnum[1:] & (data[1:] < 0x80)
    spaces = np.flatnonzero(is_space(data) & ~(split_mask[:-1] & (data == 0x20)))
    split_mask[spaces] = ~_MAY_END_SPACE[data[spaces - 1]]
    inner_spaces = spaces[~np.isin(spaces + 1, bounds, kind="table")]
    last_spaces = inner_spaces[~_MAY_BEGIN_SPACE[data[inner_spaces + 1]]]
    split_mask[last_spaces] = split_mask[last_spaces[data[last_spaces] != 0x20] + 1] = (
        True
    )
    return split_mask


def _encode_pieces(
    pieces: pa.Array, tokenizer: Tokenizer, has_special_tokens: bool
) -> pa.Array:
    """Return each piece's packed token ids. Plain words need no splitting, so are byte-mapped and passed to BPE."""
    data, bounds = from_texts(pieces)
    plain_mask = np.asarray(
        pc.match_substring_regex(pieces.cast(pa.string()), _PLAIN_WORD)
    ) & (not has_special_tokens)
    raw_bytes = data.tobytes()
    bpe_tokenize = tokenizer.model.tokenize
    get_id = attrgetter("id")
    characters = np.array(byte_characters(), "<U1")[data].tobytes().decode("utf-32-le")
    ids, id_bounds = array("i"), [0]
    for (start, stop), is_plain in zip(pairwise(bounds.tolist()), plain_mask.tolist()):
        if is_plain:
            ids.extend(map(get_id, bpe_tokenize(characters[start:stop])))
        else:
            ids.extend(
                tokenizer.encode(
                    raw_bytes[start:stop].decode(), add_special_tokens=False
                ).ids
            )
        id_bounds.append(len(ids))
    return as_binaries(np.array(ids, np.int32), 4 * np.array(id_bounds))
