"""Reproducible SentencePiece subword sampling and lossless decoding.

A text's lattice has an edge for every vocabulary piece that matches in it. A forward pass sums
the weights of all paths to each position, and a backward pass samples a path edge by edge
(Kudo, "Subword Regularization", 2018). Each random draw is a hash of the row's key and the
position, so the result is deterministic across partitionings and task retries.

A lattice splits into independent segments wherever no piece contains a pair of adjacent bytes.
The forward pass runs once per distinct segment; only the sampling runs per text.
"""

from __future__ import annotations

import os
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64
from sentencepiece import SentencePieceProcessor

from tickerloom.functions.columns import named
from tickerloom.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    expand_groups,
    from_binary_array,
    mix64,
    sizes_to_group_ids,
)
from tickerloom.llm.frames import (
    CHUNK_BYTES,
    ColumnArrays,
    repartition_if_small,
    with_computed_columns,
)

ALPHA = 0.5
DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARK = "▁"
_DRAW_BITS = 30
# Lower bound on a piece's log probability, to avoid precision loss when summing over paths.
_MIN_SCORE = -100.0


class Vocabulary:
    """The bytes and log probability of each piece id.

    ``byte_ids`` are the 256 byte-fallback pieces, used where no other piece matches. Control pieces
    have no bytes. If ``adds_space`` is set, a space is prepended to each text before encoding.
    """

    def __init__(
        self,
        pieces: list[bytes],
        scores: np.ndarray,
        byte_ids: list[int],
        adds_space: bool,
    ):
        self.pieces = pa.array(pieces, pa.binary())
        self.scores = np.maximum(scores, _MIN_SCORE)
        self.byte_ids = np.array(byte_ids, np.int32)
        self.prefix = b" " * adds_space
        # Build a trie. A node id indexes ``transitions``, which packs its parent and last byte.
        nodes = {b"": -1}
        transitions = []
        terminal_ids = []
        self.joinable = np.zeros((256, 256), bool)
        self.joinable[:, 0x80:0xC0] = True
        for piece_id in np.setdiff1d(np.arange(len(pieces)), byte_ids).tolist():
            piece = pieces[piece_id]
            for end in range(1, len(piece) + 1):
                if piece[:end] not in nodes:
                    nodes[piece[:end]] = len(transitions)
                    transitions.append(nodes[piece[: end - 1]] * 256 + piece[end - 1])
                    terminal_ids.append(-1)
                    if end > 1:
                        self.joinable[piece[end - 2], piece[end - 1]] = True
            if piece:
                terminal_ids[nodes[piece]] = piece_id
        self._steps = np.array(transitions, np.int64)
        self.endings = np.array(terminal_ids, np.int32)

    @cached_property
    def steps(self) -> pd.Index:
        return pd.Index(self._steps)

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Load a SentencePiece model with byte fallback, by default from ``TOKENIZER_DIR``.

        Unigram scores are log probabilities. BPE scores are only integer ranks, so they are
        replaced with log probabilities that follow Zipf's law.
        """
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        model = SentencePieceProcessor(model_file=str(path))
        ids = list(range(model.get_piece_size()))
        byte_ids = [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        if not all(model.is_byte(byte_ids)):
            raise ValueError(
                f"{path} has no byte pieces, so it cannot encode every text"
            )
        pieces = [
            piece.replace(_SPACE_MARK, " ").encode() for piece in model.id_to_piece(ids)
        ]
        is_special = (
            np.array(model.is_control(ids))
            | model.is_unknown(ids)
            | model.is_unused(ids)
        )
        for piece_id in np.flatnonzero(is_special):
            pieces[piece_id] = b""
        for value, piece_id in enumerate(byte_ids):
            pieces[piece_id] = bytes([value])
        scores = np.array(model.get_score(ids))
        if np.array_equal(scores, np.round(scores)):
            weights = 1 / np.arange(1, len(ids) + 1)
            scores = np.log(weights / weights.sum())
        adds_space = model.encode("a", out_type=str)[0].startswith(_SPACE_MARK)
        return cls(pieces, scores, byte_ids, adds_space)


def encode_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    key_col: str = "doc_id",
    alpha: float = ALPHA,
    seed: int = 0,
) -> DataFrame:
    """Sample a segmentation of the full ``text`` and add ``piece_ids`` and ``n_pieces``.

    Segmentations are sampled in proportion to their probability raised to ``alpha``: a large value
    picks the most likely one, and 0 samples uniformly. The result is deterministic for a given
    ``key_col`` value, ``seed`` and text, so use a new seed for each epoch. Texts are not
    normalised. Each result is decoded again, and ``lossless`` records whether it round-trips.

    Null text yields null pieces, and empty text an empty array. Null keys are allowed. Returns one
    row per input row, so empty input gives empty output. Other columns are preserved unless an
    added column has the same name.
    """
    added_schema = "piece_ids array<int>, n_pieces long, lossless boolean"
    inputs = col("text").cast("binary"), xxhash64(
        lit(seed).cast("long"), named(key_col)
    )
    encode = partial(_encode, vocabulary, alpha)
    return with_computed_columns(
        repartition_if_small(docs),
        encode,
        added_schema,
        *inputs,
        chunk_size=2 * CHUNK_BYTES,
    )


def decode_pieces(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``piece_ids`` into a ``text`` column, replacing any existing one.

    A null array decodes to null. Control pieces, null elements and out-of-range ids are skipped.
    """

    def decode(piece_ids: pa.ListArray) -> ColumnArrays:
        return {"text": _decode(vocabulary, piece_ids)}

    ids = col("piece_ids").cast("array<long>")
    decoded = with_computed_columns(encoded, decode, "text binary", ids)
    return decoded.withColumn("text", col("text").cast("string"))


class _Lattice(NamedTuple):
    """Lattice edges grouped by last byte; the group for byte ``i`` starts at ``first_edge[i]``.

    ``limits`` holds the cumulative probability, within a group, of each edge being the last on a
    path ending at that byte, scaled to ``2 ** _DRAW_BITS``.
    """

    first_edge: np.ndarray
    lengths: np.ndarray
    piece_ids: np.ndarray
    limits: np.ndarray


def _encode(
    vocabulary: Vocabulary, alpha: float, texts: pa.Array, seeds: pa.Array
) -> ColumnArrays:
    texts = texts.cast(pa.binary())
    filled = texts.fill_null(b"")
    prefixed = pc.binary_join_element_wise(vocabulary.prefix, filled, b"")
    codes, bounds = from_binary_array(
        pc.if_else(pc.equal(filled, b""), filled, prefixed)
    )
    is_boundary = np.ones(len(codes) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.joinable.ravel()[
        codes[:-1].astype(np.uint16) << 8 | codes[1:]
    ]
    is_boundary[bounds] = True
    segment_bounds = np.flatnonzero(is_boundary)
    segments = to_binary_array(codes, segment_bounds).dictionary_encode()
    distinct_codes, distinct_bounds = from_binary_array(segments.dictionary)
    lattice = _filter_forward(vocabulary, alpha, distinct_codes, distinct_bounds)

    # Offset the RNG states so that each segment's positions are relative to the start of its text.
    rng_states = (
        seeds.to_numpy().view(np.uint64) - bounds[:-1].view(np.uint64) * GOLDEN_GAMMA
    )
    rng_states = np.repeat(rng_states, np.diff(np.searchsorted(segment_bounds, bounds)))
    lattice_offsets = distinct_bounds[segments.indices.to_numpy()] - segment_bounds[:-1]
    sampled_ids = _sample_backward(lattice, segment_bounds, lattice_offsets, rng_states)
    end_positions = np.flatnonzero(sampled_ids >= 0)
    ids = to_list_array(
        sampled_ids[end_positions], np.searchsorted(end_positions, bounds)
    )
    ids = pc.if_else(texts.is_valid(), ids, None) if texts.null_count else ids
    lossless = pc.equal(_decode(vocabulary, ids), texts).fill_null(True)
    return {
        "piece_ids": ids,
        "n_pieces": ids.value_lengths().fill_null(0),
        "lossless": lossless,
    }


def _build_lattice_edges(
    vocabulary: Vocabulary, codes: np.ndarray, remaining_bytes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, length and piece id of each edge, longest first.

    ``remaining_bytes`` is the number of bytes from each position to the end of its segment.
    """
    starts = np.arange(len(codes))
    nodes = np.full(len(codes), -1)
    edges = []
    has_piece = np.zeros(len(codes), bool)
    char_lengths = np.searchsorted([0xC0, 0xE0, 0xF0], codes, side="right") + 1
    for length in range(1, remaining_bytes.max(initial=0) + 1):
        nodes = vocabulary.steps.get_indexer(nodes * 256 + codes[starts + (length - 1)])
        starts = starts[nodes >= 0]
        nodes = nodes[nodes >= 0]
        pieces = vocabulary.endings[nodes]
        matched = starts[pieces >= 0]
        edges.append((matched, np.full(len(matched), length), pieces[pieces >= 0]))
        has_piece[
            matched[char_lengths[matched] == length, None] + np.arange(length)
        ] = True
        can_extend = remaining_bytes[starts] > length
        starts = starts[can_extend]
        nodes = nodes[can_extend]
        if not len(starts):
            break
    unmatched = np.flatnonzero(~has_piece)
    edges.insert(
        0, (unmatched, np.ones_like(unmatched), vocabulary.byte_ids[codes[unmatched]])
    )
    return tuple(np.concatenate(column) for column in zip(*reversed(edges)))


def _filter_forward(
    vocabulary: Vocabulary, alpha: float, codes: np.ndarray, bounds: np.ndarray
) -> _Lattice:
    """Build the lattice and run the forward pass byte by byte, vectorised across segments."""
    segment_ids, depth = expand_groups(np.diff(bounds))
    starts, lengths, pieces = _build_lattice_edges(
        vocabulary, codes, np.diff(bounds)[segment_ids] - depth
    )
    last_pos = starts + lengths - 1
    order = np.argsort(depth[last_pos] * len(codes) + last_pos, kind="stable")
    starts = starts[order]
    lengths = lengths[order]
    pieces = pieces[order]
    last_pos = last_pos[order]
    group_bounds = np.flatnonzero(np.diff(last_pos, prepend=-1))
    ends = last_pos[group_bounds]
    group_bounds = np.append(group_bounds, len(last_pos))
    depth_bounds = np.append(
        np.flatnonzero(np.diff(depth[ends], prepend=-1)), len(ends)
    )

    # Log weight of all paths ending at each byte. The extra 0 is every segment's start state.
    forward = np.zeros(len(codes) + 1)
    predecessors = np.where(depth[starts] > 0, starts - 1, len(codes))
    weights = alpha * vocabulary.scores[pieces]
    for low, high in zip(depth_bounds[:-1].tolist(), depth_bounds[1:].tolist()):
        edges = slice(group_bounds[low], group_bounds[high])
        weights[edges] += forward[predecessors[edges]]
        local_offsets = group_bounds[low:high] - group_bounds[low]
        forward[ends[low:high]] = np.logaddexp.reduceat(weights[edges], local_offsets)

    # Use integers so that a group's cumulative sum is independent of the preceding groups.
    scaled_probs = np.rint(
        np.exp(weights - forward[last_pos]) * 2**_DRAW_BITS
    ).astype(np.int64)
    cumulative = sizes_to_offsets(scaled_probs)
    limits = (
        cumulative[1:]
        - cumulative[group_bounds[:-1]][sizes_to_group_ids(np.diff(group_bounds))]
    )
    limits[group_bounds[1:] - 1] = 2**_DRAW_BITS
    first_edge = np.zeros(len(codes), np.int64)
    first_edge[ends] = group_bounds[:-1]
    return _Lattice(first_edge, lengths, pieces, limits)


def _sample_backward(
    lattice: _Lattice,
    segment_bounds: np.ndarray,
    lattice_offsets: np.ndarray,
    rng_states: np.ndarray,
) -> np.ndarray:
    """Return the id of the sampled piece ending at each byte, or -1 if none ends there.

    ``lattice_offsets`` maps each segment's byte positions to positions in the lattice.
    """
    sampled_ids = np.full(segment_bounds[-1], -1, np.int32)
    first = segment_bounds[:-1]
    last = segment_bounds[1:] - 1
    while len(last):
        draws = mix64(rng_states + last.view(np.uint64) * GOLDEN_GAMMA) >> np.uint64(
            64 - _DRAW_BITS
        )
        draws = draws.view(np.int64)
        edges = lattice.first_edge[last + lattice_offsets]
        pending = np.flatnonzero(draws >= lattice.limits[edges])
        while len(pending):
            edges[pending] += 1
            pending = pending[draws[pending] >= lattice.limits[edges[pending]]]
        sampled_ids[last] = lattice.piece_ids[edges]
        last = last - lattice.lengths[edges]
        active = np.flatnonzero(last >= first)
        first = first[active]
        last = last[active]
        lattice_offsets = lattice_offsets[active]
        rng_states = rng_states[active]
    return sampled_ids


def _decode(vocabulary: Vocabulary, ids: pa.ListArray) -> pa.Array:
    flat_ids = ids.flatten()
    in_vocab = pc.and_(
        pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(vocabulary.pieces))
    )
    codes, piece_bounds = from_binary_array(
        vocabulary.pieces.take(pc.if_else(in_vocab, flat_ids, None))
    )
    texts = to_binary_array(
        codes, piece_bounds[sizes_to_offsets(ids.value_lengths().fill_null(0))]
    )
    if vocabulary.prefix:
        stripped = pc.binary_replace_slice(texts, 0, 1, b"")
        texts = pc.if_else(pc.starts_with(texts, " "), stripped, texts)
    return pc.if_else(ids.is_valid(), texts, None)
