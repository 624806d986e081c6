"""Tests for subword sampling: distribution, determinism and round-trip decoding."""

import os
import struct
from collections import Counter
from random import Random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from tests.building import make_df, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_doc_id, make_docs_df, prose
from tickerloom.llm.pieces import (
    DEFAULT_MODEL,
    Vocabulary,
    decode_pieces,
    encode_pieces,
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def processor():
    return SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


def enumerate_segmentations(processor, text):
    if not text:
        yield ()
    for end in range(1, len(text) + 1):
        if not processor.is_unknown(piece_id := processor.piece_to_id(text[:end])):
            yield from (
                (piece_id, *rest)
                for rest in enumerate_segmentations(processor, text[end:])
            )


def make_unigram_model(scores: dict[str, float]) -> bytes:
    """Serialise a protobuf unigram model with the given pieces, byte fallback and no normalisation."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    normal_type, unknown_type, byte_type = 1, 2, 6
    pieces = [
        encode_piece("<unk>", 0, unknown_type),
        *(encode_piece(f"<0x{n:02X}>", 0, byte_type) for n in range(256)),
    ]
    pieces += [encode_piece(text, score, normal_type) for text, score in scores.items()]
    unigram_with_byte_fallback = b"\x18\x01\x98\x02\x01"
    preserve_whitespace = b"\x20\x00"
    return b"".join(
        [
            *pieces,
            encode_field(2, unigram_with_byte_fallback),
            encode_field(3, preserve_whitespace),
        ]
    )


def test_unigram_best_path_matches_sentencepiece(spark, tmp_path):
    # Synthetic pieces and log probabilities.
    rng = Random(3)
    words = sorted(set(prose(rng, 200).split()))
    pieces = [*"▁kalomitunesrp", *words, *(f"▁{word}" for word in words[::2])]
    scores = {piece: rng.uniform(-12, -2) for piece in pieces}
    path = tmp_path / "unigram.model"
    path.write_bytes(make_unigram_model(scores))
    vocabulary = Vocabulary.load(path)
    reference_processor = SentencePieceProcessor(str(path))
    assert vocabulary.scores[257:] == pytest.approx(list(scores.values()))
    texts = [*(prose(rng, 20) for _ in range(50)), "kalo  商 zmi"]
    encoded_df = encode_pieces(make_docs_df(spark, texts), vocabulary, alpha=1e5)
    # Sort the IDs because paths with the same pieces tie, e.g. "ka kaka" and "kaka ka".
    actual = [
        (sorted(ids), lossless)
        for ids, lossless in collect_by_doc_id(encoded_df, "piece_ids", "lossless")
    ]
    assert actual == [(sorted(ids), True) for ids in reference_processor.encode(texts)]


def test_text_round_trips_through_decode_pieces_and_sentencepiece(
    spark, vocabulary, processor
):
    rng = Random(1)
    alphabet = [*map(chr, range(300)), *"▁ ▁  商品梦👩﻿\U0010ffff"]
    texts = ["".join(rng.choices(alphabet, k=rng.randint(1, 60))) for _ in range(200)]
    texts += [" ", "  two  spaces " + " " * 40, "<s> </s> <unk> <0x41>"]
    texts += [prose(rng, 50_000), *EDGE_CASE_TEXTS]
    encoded_df = encode_pieces(make_docs_df(spark, texts), vocabulary)
    rows = collect_by_doc_id(
        decode_pieces(encoded_df.drop("text"), vocabulary),
        "text",
        "lossless",
        "piece_ids",
    )
    assert [row[:2] for row in rows] == [(text, True) for text in texts]
    assert [None if ids is None else processor.decode(ids) for *_, ids in rows] == texts


@pytest.mark.parametrize("alpha", [0.0, 0.2, 50.0])
def test_segmentations_are_sampled_in_proportion_to_weight(
    spark, vocabulary, processor, alpha
):
    paths = list(enumerate_segmentations(processor, "▁tea▁in"))
    scores = np.array([alpha * vocabulary.scores[list(path)].sum() for path in paths])
    expected = np.exp(scores - np.logaddexp.reduce(scores))
    docs_df = spark.range(20_000).selectExpr("id AS doc_id", "'tea in' AS text")
    sample_counts = Counter(
        map(
            tuple,
            collect_by_doc_id(
                encode_pieces(docs_df, vocabulary, alpha=alpha), "piece_ids"
            ),
        )
    )
    assert set(sample_counts) <= set(paths)
    assert [sample_counts[path] / 20_000 for path in paths] == pytest.approx(
        expected, abs=0.012
    )


def test_sampling_depends_on_key_and_seed_but_not_other_rows(spark, vocabulary):
    rng = Random(2)
    docs_df = make_docs_df(
        spark, [prose(rng, 200)] * 2 + [prose(rng, 50) for _ in range(40)]
    )
    baseline = collect_by_doc_id(encode_pieces(docs_df, vocabulary), "piece_ids")
    subset_df = docs_df.where("doc_id % 3 = 1").repartition(2, "text")
    assert (
        collect_by_doc_id(encode_pieces(subset_df, vocabulary), "piece_ids")
        == baseline[1::3]
    )
    assert baseline[0] != baseline[1]
    assert (
        collect_by_doc_id(encode_pieces(docs_df, vocabulary, seed=1), "piece_ids")[0]
        != baseline[0]
    )


def test_handles_null_keys_duplicate_rows_column_collisions_and_empty_input(
    spark, vocabulary
):
    docs_df = make_df(
        spark,
        "doc_id long, text string, n_pieces string",
        [(None, "kalomitu", "x")] * 2,
    )
    first, second = collect_sorted_rows(
        encode_pieces(docs_df, vocabulary), "piece_ids", "n_pieces"
    )
    assert first == second and first[1] == len(first[0])
    assert encode_pieces(docs_df.limit(0), vocabulary).count() == 0


def test_decoding_skips_control_pieces_and_unknown_ids(spark, vocabulary, processor):
    ids = [1, None, -5, *processor.encode("hi there"), 10**6, 2]
    decoded_df = decode_pieces(
        make_df(spark, "piece_ids array<int>", [(ids,)]), vocabulary
    )
    assert collect_sorted_rows(decoded_df, "text") == [("hi there",)]
