"""Detect benchmark contamination in documents with an Aho-Corasick automaton.

Benchmark texts and documents are both normalised to lower-case words delimited by single spaces.
The automaton holds every benchmark n-gram and scans each document once. Matches are then mapped
back to word and character offsets in the original text.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_sort,
    array_union,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    struct,
    translate,
    try_element_at,
    when,
    xxhash64,
)

from tickerloom.functions.columns import named
from tickerloom.llm.arrays import (
    to_list_array,
    to_struct_array,
    sizes_to_offsets,
    ranges_to_mask,
    expand_groups,
    merge_ranges,
)
from tickerloom.llm.frames import (
    ColumnArrays,
    materialise,
    repartition_if_small,
    make_temp_column_name,
    sanitise_text,
    with_computed_columns,
)
from tickerloom.llm.words import TextBuffer, WordSpans

WINDOW = 10
# An automaton uses about 50 bytes of task memory per byte of n-gram text.
AUTOMATON_BYTES = 4 * 2**20

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SPANS_TYPE = "array<struct<first_word: long, end_word: long, start: long, end: long>>"
_MATCH_SCHEMA = f"n_words long, hit_spans {_SPANS_TYPE}, item_ids array<string>"


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text_columns: Sequence[str] = ("text",),
    window: int = WINDOW,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Flag spans of a document's ``text`` matching ``window`` consecutive benchmark item words.

    ``text_columns`` lists an item's text columns, such as its question and answer. A text shorter
    than ``window`` forms a single n-gram. Words are runs of ASCII letters, digits and non-ASCII
    characters, with A-Z lower-cased. Adds ``n_words``, ``n_hit``, ``contaminated``, ``item_ids``
    (sorted strings) and ``hit_spans`` (merged, zero-based, half-open word and character ranges).

    If the total size of the benchmark n-grams exceeds ``automaton_bytes``, they are sharded across
    automata of about that size, with one scan per shard. Sharding does not change the result.

    Returns one row per input row, regardless of ``doc_id``. Null and empty texts in either input
    have no words, and long texts are not truncated. Duplicate items count once; an item with a
    null id still matches but is not listed. An empty benchmark matches nothing. Other columns pass
    through, unless an added column has the same name.
    """
    if window < 1:
        raise ValueError(f"a window needs at least one word, not {window}")
    ngrams = _extract_benchmark_ngrams(benchmark, text_columns, window)
    row_bytes = octet_length("window") + coalesce(octet_length("item_id"), lit(0))
    n_shards = math.ceil(
        (ngrams.agg(F.sum(row_bytes)).first()[0] or 0) / automaton_bytes
    )
    docs = repartition_if_small(docs)
    scanned = (
        _scan(docs, ngrams)
        if n_shards <= 1
        else _scan_in_shards(docs, ngrams, n_shards)
    )
    zero = lit(0).cast("long")
    n_hit = aggregate(
        "hit_spans", zero, lambda acc, span: acc + span.end_word - span.first_word
    )
    return scanned.withColumns({"n_hit": n_hit, "contaminated": size("hit_spans") > 0})


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    text_columns: Sequence[str] = ("text",),
    window: int = WINDOW,
) -> DataFrame:
    """Drop the rows flagged by :func:`find_benchmark_passages` and return the rest unchanged."""
    wrapped = docs.select("doc_id", "text", struct("*").alias("row"))
    scanned = find_benchmark_passages(wrapped, benchmark, text_columns, window)
    return scanned.where(~col("contaminated")).select("row.*")


def _extract_benchmark_ngrams(
    benchmark: DataFrame, text_columns: Sequence[str], window: int
) -> DataFrame:
    """Return the distinct (normalised n-gram, item id) pairs in the benchmark."""
    texts = explode(array(*(named(column).cast("string") for column in text_columns)))
    items = benchmark.select(col("item_id").cast("string"), texts.alias("text"))
    lowercased = translate(sanitise_text(), _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    items = items.withColumn(
        "words", regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0)
    )
    starts = sequence(lit(1), greatest(size("words") - window + 1, lit(1)))
    exploded = items.where(size("words") > 0).withColumn("start", explode(starts))
    ngram = array_join(F.slice("words", col("start"), window), " ")
    return exploded.select(ngram.alias("window"), "item_id").distinct()


def _scan(docs: DataFrame, ngrams: DataFrame) -> DataFrame:
    return with_computed_columns(
        docs, _NgramScanner(ngrams.toArrow()), _MATCH_SCHEMA, sanitise_text()
    )


def _scan_in_shards(docs: DataFrame, ngrams: DataFrame, n_shards: int) -> DataFrame:
    """Materialise the hits of every shard except shard 0, then merge them into shard 0's hits."""
    ngrams = materialise(ngrams, "windows")
    shard = pmod(xxhash64("window", "item_id"), lit(n_shards))
    join_key = struct(xxhash64("doc_id").alias("id"), xxhash64("text").alias("text"))
    hits = None
    for shard_id in range(1, n_shards):
        shard_hits = _scan(
            docs.select(join_key.alias("key"), "text"), ngrams.where(shard == shard_id)
        )
        shard_hits = materialise(
            shard_hits.where(size("hit_spans") > 0).drop("text"), "hits"
        )
        hits = shard_hits if hits is None else hits.union(shard_hits)
    agg_exprs = (
        flatten(collect_set(name)).alias(name) for name in ("hit_spans", "item_ids")
    )
    temp_name = make_temp_column_name()
    hits = hits.groupBy("key").agg(*agg_exprs).select(struct("*").alias(temp_name))
    other_hits = col(temp_name)
    joined = _scan(
        docs.join(hits, join_key == other_hits.key, "left"), ngrams.where(shard == 0)
    )
    spans = concat("hit_spans", coalesce(other_hits.hit_spans, array()))
    item_ids = array_sort(
        array_union("item_ids", coalesce(other_hits.item_ids, array()))
    )
    return joined.withColumns(
        {"hit_spans": _merge_spans(spans), "item_ids": item_ids}
    ).drop(temp_name)


def _merge_spans(spans: Column) -> Column:
    def merge_or_append(merged: Column, span: Column) -> Column:
        last = try_element_at(merged, lit(-1))
        extended = last.withField("end_word", greatest(last.end_word, span.end_word))
        extended = extended.withField("end", greatest(last.end, span.end))
        updated = array_append(F.slice(merged, 1, size(merged) - 1), extended)
        can_merge = span.first_word <= last.end_word
        return when(can_merge, updated).otherwise(array_append(merged, span))

    return aggregate(array_sort(spans), array().cast(_SPANS_TYPE), merge_or_append)


class _NgramScanner:
    """Matcher serialised as an n-gram list; the much larger automaton is built in each task."""

    def __init__(self, ngrams: pa.Table):
        self.item_ids = ngrams["item_id"].drop_null().unique().sort()
        index_by_id = {
            item_id: i for i, item_id in enumerate(self.item_ids.to_pylist())
        }
        items_by_ngram = defaultdict(list)
        for ngram, item_id in zip(*ngrams.to_pydict().values()):
            items_by_ngram[ngram] += [] if item_id is None else [index_by_id[item_id]]
        self.windows = list(items_by_ngram)
        self.lengths = np.array(
            [ngram.count(" ") + 1 for ngram in items_by_ngram], np.int64
        )
        self.items = np.fromiter(chain.from_iterable(items_by_ngram.values()), np.int64)
        self.item_bounds = sizes_to_offsets(
            [len(items) for items in items_by_ngram.values()]
        )

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for ngram_id, ngram in enumerate(self.windows):
            automaton.add_word(f" {ngram} ".encode().decode("latin-1"), ngram_id)
        automaton.make_automaton()
        return automaton

    def __call__(self, column: pa.Array) -> ColumnArrays:
        words = TextBuffer.of(column).plain_words()
        first, end, ngram_ids = self._matches(words)
        return {
            "n_words": words.counts,
            "hit_spans": _to_original_spans(words, *merge_ranges(first, end)),
            "item_ids": self._items(words.rows_at(first), ngram_ids, len(column)),
        }

    def _matches(self, words: WordSpans) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word range and n-gram id of each match, sorted by start position."""
        normalised, space_offsets = _normalise_words(words)
        matches = self.automaton.iter(normalised) if self.windows else ()
        ends, ngram_ids = (
            np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
        )
        last = np.searchsorted(space_offsets, ends)
        first = last - self.lengths[ngram_ids] + 1
        within_doc = np.flatnonzero(words.rows_at(first) == words.rows_at(last))
        within_doc = within_doc[np.argsort(first[within_doc])]
        return first[within_doc], last[within_doc] + 1, ngram_ids[within_doc]

    def _items(
        self, rows: np.ndarray, ngram_ids: np.ndarray, n_rows: int
    ) -> pa.ListArray:
        rows, ngram_ids = np.unique(np.column_stack([rows, ngram_ids]), axis=0).T
        match_idx, item_offset = expand_groups(np.diff(self.item_bounds)[ngram_ids])
        items = self.items[self.item_bounds[ngram_ids[match_idx]] + item_offset]
        rows, items = np.unique(np.column_stack([rows[match_idx], items]), axis=0).T
        return to_list_array(
            self.item_ids.take(items),
            sizes_to_offsets(np.bincount(rows, minlength=n_rows)),
        )


def _normalise_words(words: WordSpans) -> tuple[str, np.ndarray]:
    """Return space-delimited words (one character per byte) and each trailing space's offset."""
    codes = words.texts.codes.copy()
    codes[words.ends] = ord(" ")
    word_bytes = codes[ranges_to_mask(words.starts, words.ends + 1, len(codes))]
    return " " + word_bytes.tobytes().decode("latin-1"), np.cumsum(
        words.ends - words.starts + 1
    )


def _to_original_spans(
    words: WordSpans, first: np.ndarray, end: np.ndarray
) -> pa.ListArray:
    rows = words.rows_at(first)
    start_character, end_character = words.characters(first, end)
    spans = to_struct_array(
        first_word=first - words.bounds[rows],
        end_word=end - words.bounds[rows],
        start=start_character,
        end=end_character,
    )
    return to_list_array(spans, np.searchsorted(rows, np.arange(len(words.bounds))))
