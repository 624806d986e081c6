"""Tests for the vectorised text helpers against regex and pure Python references."""

import re
import unicodedata
from itertools import product

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import spaced_words
from tickerloom.llm.frames import rebatch
from tickerloom.llm.words import LETTER, TextBuffer

texts_strategy = st.lists(
    st.none() | st.text() | st.text("aAä \n.\x00", max_size=40), max_size=6
)


def get_words_by_text(words):
    tokens = [
        words.texts.data[start:end].decode()
        for start, end in zip(words.starts, words.ends)
    ]
    return [tokens[start:end] for start, end in zip(words.bounds, words.bounds[1:])]


@settings(deadline=None)
@given(texts_strategy)
def test_word_splitting_matches_regex_reference(texts):
    buffer = TextBuffer.of(pa.array(["skipped", *texts], pa.string()).slice(1))
    assert get_words_by_text(buffer.spaced_words()) == [
        spaced_words(text) for text in texts
    ]
    lowercase_texts = [(text or "").encode().lower().decode() for text in texts]
    expected_words = [
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text) for text in lowercase_texts
    ]
    assert get_words_by_text(buffer.plain_words()) == expected_words


@settings(deadline=None)
@given(st.text())
def test_letters_of_any_script_are_recognised(text):
    buffer = TextBuffer.of(pa.array([text]))
    is_letter = buffer.kinds()[buffer.character_starts()][:-1] >= LETTER
    assert is_letter.tolist() == [unicodedata.category(char)[0] == "L" for char in text]


def test_word_hash_depends_on_every_byte():
    cases = product(range(30), "b\0", range(30))
    words = {
        "a" * prefix_len + marker + "a" * suffix_len
        for prefix_len, marker, suffix_len in cases
    }
    # The same 8-byte blocks in a different order must hash differently.
    words |= {
        "aaaaaaaa" + "bbbbbbbb" + "cccccccc",
        "aaaaaaaa" + "cccccccc" + "bbbbbbbb",
    }
    text = " ".join(sorted(words))
    hashes, shifted_hashes = np.split(
        TextBuffer.of(pa.array([text, f"  {text}"])).spaced_words().hashes(), 2
    )
    assert len(set(hashes)) == len(words) and (hashes == shifted_hashes).all()


def test_rebatch_preserves_rows_and_order_and_approximates_size_limit():
    texts = ["x" * size for size in (10, 5_000, 0, 300, 300, 300, 300, 10)]
    batches = pa.table({"text": texts}).to_batches(max_chunksize=3)
    text_chunks = [
        batch["text"].to_pylist() for batch in rebatch(batches, "text", 1_000)
    ]
    assert sum(text_chunks, []) == texts
    assert (
        all(sum(map(len, text_chunk[:-1])) < 1_000 for text_chunk in text_chunks)
        and len(text_chunks) == 3
    )
