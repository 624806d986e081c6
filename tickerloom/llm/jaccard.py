"""Exact Jaccard self-join on word shingles, as a T-occurrence search over a sharded inverted index.

A document can only match one that appears in at least T of its shingles' posting lists, where T
is derived from the threshold and the two set sizes.

1. Count all shingles. Drop single-document posting lists, then drop documents left with fewer
   than T lists. Deduplicate identical shingle sets.
2. Partition the remaining sets into bounded shards. Sets whose posting lists mostly start with
   the same document form a *family* and are co-located. An oversized family is split, and its
   most typical set is replicated to every part, so the parts can be connected in linear work.
3. Index the sets in each shard and search them with DivideSkip.
4. Send each set as a probe to every other shard containing one of its shortest posting lists.
   This step makes the result exact regardless of how the sets were partitioned.

Shingles are compared by their 64-bit hashes.
"""

import math
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    flatten,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    to_json,
    xxhash64,
)

from tickerloom.functions.columns import named
from tickerloom.llm.arrays import (
    to_list_array,
    to_struct_array,
    sizes_to_offsets,
    from_list_array,
    mix64,
    factorize_rows,
    sizes_to_group_ids,
    reduce_groups,
)
from tickerloom.llm.components import connected_components
from tickerloom.llm.divide_skip import InvertedIndex
from tickerloom.llm.frames import (
    materialise,
    materialise_with_cleanup,
    repartition_if_small,
    make_temp_column_name,
)
from tickerloom.llm.repeats import (
    KeyBlock,
    RepeatedKeys,
    PartitionSizing,
    map_blocks,
    count_keys,
    partition_documents,
)
from tickerloom.llm.words import TextBuffer, hash_ngrams
from tickerloom.operators.skew import join_skewed, shuffle_partitions

# Fixed cost per set on top of its postings, so the number of sets per shard is also bounded.
_SET_OVERHEAD = 128
_DUPLICATES_PER_SALT = 64

_DOCUMENT_SUMMARY_SCHEMA = (
    "doc_id long, size long, fingerprint struct<high: long, low: long>, family long, "
    "typicality double, shortest_list long, shingles array<long>, list_lengths array<long>"
)
_SEARCH_RESULT_SCHEMA = (
    "doc_id long, reached long, links array<struct<other_id: long, jaccard: double>>"
)
_LOCAL_SEARCH_SCHEMA = (
    f"{_SEARCH_RESULT_SCHEMA}, shard long, rank long, size long, shingles array<long>"
)


class JaccardSettings(NamedTuple):
    """Documents match if their ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    The other two settings control task size and do not affect the result.
    """

    width: int = 5
    threshold: float = 0.8
    shard_postings: int = 250_000
    block_bytes: int | None = None

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, for exact comparisons at the boundary."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()


class SimilarSets(NamedTuple):
    """``pairs`` (``doc_id`` < ``other_id``, ``jaccard``) holds matching representatives of distinct
    sets; ``copies`` (``doc_id``, ``representative``) maps exact duplicates to their representative.
    """

    pairs: DataFrame
    copies: DataFrame


def find_jaccard_components(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its component's minimum id).

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle width
    forms a single shingle; null or blank text has no shingles and matches nothing; long texts are
    not truncated. The threshold is inclusive. Rows sharing an integer ``doc_id`` form one node
    with the union of their edges. A row with a null id matches nothing and has a null component.
    Empty input gives empty output, and only ``doc_id`` and ``text`` are read.

    Documents already known to be connected are not compared, which avoids quadratic cost on large
    clusters of near-duplicates.
    """

    def compute_components() -> DataFrame:
        sizes, duplicates, search_results = _find_similar_sets(
            docs, settings, every_link=False
        )
        roots = connected_components(
            duplicates.union(search_results.select("doc_id", "reached"))
        )
        component = coalesce("root", "doc_id").alias("component_id")
        joined = sizes.join(roots.toDF("doc_id", "root"), "doc_id", "left")
        return joined.select("doc_id", col("size").alias("n_shingles"), component)

    return materialise_with_cleanup(docs.sparkSession, "components", compute_components)


def find_jaccard_pairs(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> SimilarSets:
    """Find all matching pairs of distinct shingle sets. See :func:`find_jaccard_components` for edge cases."""
    _, duplicates, search_results = _find_similar_sets(docs, settings, every_link=True)
    links = search_results.select("doc_id", inline("links")).where("doc_id != other_id")
    ordered_ids = least("doc_id", "other_id"), greatest("doc_id", "other_id")
    pairs = links.select(*ordered_ids, "jaccard").toDF("doc_id", "other_id", "jaccard")
    return SimilarSets(pairs, duplicates.distinct())


def drop_near_duplicates(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Keep the document with the minimum id in each component, preserving all columns.

    Rows with the same id and text are deduplicated. Rows with a null id and documents without
    words are all kept. See :func:`find_jaccard_components` for other edge cases.
    """
    components = find_jaccard_components(docs, settings)
    duplicate_ids = components.where("doc_id != component_id").select("doc_id")
    representatives = docs.where(isnotnull("doc_id")).join(
        duplicate_ids, "doc_id", "left_anti"
    )
    row_num_col = make_temp_column_name()
    tiebreaker = struct(*map(named, docs.drop("text").columns))
    window = Window.partitionBy("doc_id", "text").orderBy(to_json(tiebreaker))
    deduped = representatives.withColumn(row_num_col, row_number().over(window)).where(
        col(row_num_col) == 1
    )
    return deduped.select(*map(named, docs.columns)).union(docs.where(isnull("doc_id")))


def _find_similar_sets(
    docs: DataFrame, settings: JaccardSettings, every_link: bool
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return per-row set sizes, the exact-duplicate mapping and the representatives' search results."""
    if settings.width < 1 or not 0 < settings.threshold <= 1:
        raise ValueError(
            "shingles need a word or more, and a threshold above 0 and at most 1"
        )
    texts = repartition_if_small(docs).select(col("doc_id").cast("long"), "text")
    to_block = partial(_build_shingle_block, settings.width)
    partitioned = partition_documents(
        texts, to_block, PartitionSizing.of(docs, settings.block_bytes)
    )
    shingle_counts = materialise(count_keys(partitioned, with_heads=True), "repeats")
    summaries = map_blocks(
        shingle_counts,
        partial(_summarize_documents, settings.ratio),
        _DOCUMENT_SUMMARY_SCHEMA,
    )
    summaries = materialise(summaries, "shingles")

    candidates = summaries.where(isnotnull("fingerprint"))
    first_aggs = [
        first(name).alias(name)
        for name in summaries.drop("doc_id", "fingerprint").columns
    ]
    sets = candidates.groupBy("fingerprint").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("copies"), *first_aggs
    )
    sets = materialise(sets, "sets")
    duplicates = _map_exact_duplicates(candidates, sets)

    ratio = settings.ratio
    shards = _assign_shards(sets, settings.shard_postings, not every_link).groupBy(
        "shard"
    )
    local_results = shards.applyInArrow(
        lambda rows: _search_shard(rows, ratio, every_link), _LOCAL_SEARCH_SCHEMA
    )
    local_results = materialise(local_results, "shards")
    probes = _build_cross_shard_probes(local_results, settings).groupBy(
        "shard", "visit"
    )
    cross_results = probes.applyInArrow(
        lambda rows: _search_cross_shard(rows, ratio, every_link), _SEARCH_RESULT_SCHEMA
    )
    return (
        summaries.select("doc_id", "size"),
        duplicates,
        local_results.select(cross_results.columns).union(cross_results),
    )


def _map_exact_duplicates(candidates: DataFrame, sets: DataFrame) -> DataFrame:
    """Map each exact duplicate's ``doc_id`` to its ``representative``.

    A set's duplicate count is bounded by the length of its shortest posting list, which is
    available on both sides of the join. Skewed keys can therefore be salted without a count first.
    """
    max_salts = shuffle_partitions(sets.sparkSession)
    n_salts = least(
        floor(col("shortest_list") / _DUPLICATES_PER_SALT) + 1, lit(max_salts)
    )
    salt = pmod(xxhash64("doc_id"), n_salts).alias("salt")
    members = candidates.select("doc_id", "fingerprint", salt)
    representatives = sets.where(col("copies") > 1).select(
        col("doc_id").alias("representative"),
        "fingerprint",
        explode(sequence(lit(0), n_salts - 1)).alias("salt"),
    )
    duplicates = members.join(representatives, ["fingerprint", "salt"])
    return duplicates.select("doc_id", "representative").where(
        "doc_id != representative"
    )


def _estimate_set_cost() -> Column:
    return size("shingles") + _SET_OVERHEAD


def _assign_shards(
    sets: DataFrame, shard_postings: int, with_replicas: bool
) -> DataFrame:
    """Assign each set a ``shard``. Replicas sent to the parts of a split family have ``copies`` = 0."""
    total_cost = sets.agg(F.sum(col("size") + _SET_OVERHEAD)).first()[0] or 0
    n_shards = max(
        math.ceil(total_cost / shard_postings), shuffle_partitions(sets.sparkSession)
    )
    families = sets.groupBy("family").agg(
        ceil(F.sum(col("size") + _SET_OVERHEAD) / shard_postings).alias("parts"),
        max_by("doc_id", "typicality").alias("doc_id"),
    )
    split_families = materialise(families.where(col("parts") > 1), "families")
    part_id = pmod(xxhash64("fingerprint"), coalesce("parts", lit(1)))
    members = join_skewed(sets, split_families.drop("doc_id"), ["family"], "left")
    members = members.withColumns({"part": part_id, "parts": lit(0)})
    replicas = sets.join(split_families, ["family", "doc_id"]).withColumn(
        "copies", lit(0)
    )
    replicas = replicas.withColumn("part", explode(sequence(lit(0), col("parts") - 1)))
    shard = (pmod(xxhash64("family"), lit(n_shards)) + col("part")) % n_shards
    assigned = members.unionByName(replicas) if with_replicas else members
    return assigned.withColumn("shard", shard).drop("fingerprint", "part")


def _build_cross_shard_probes(
    local_results: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Route sets to other shards that may contain a match, in bounded batches keyed by ``visit``.

    Connected sets share a ``rank`` and are routed as a group, only towards higher ranks. The core
    of a split family ranks highest, so it stays in its own shard.
    """
    numerator, denominator = settings.ratio
    sets = local_results.drop("links").where(size("shingles") > 0)
    n_shingles = size("shingles").cast("long")
    # Prefix filter: any match must appear in at least one of this many shortest posting lists.
    prefix_length = n_shingles - ceil(col("size") * numerator / denominator) + 1
    max_match_size = floor(n_shingles * (numerator + denominator) / numerator) - col(
        "size"
    )
    groups = sets.groupBy("shard", "rank").agg(
        _collect_array_union(col("shingles")).alias("held"),
        _collect_array_union(F.slice("shingles", 1, prefix_length.cast("int"))).alias(
            "short"
        ),
        F.min("size").alias("smallest"),
        F.max(max_match_size).alias("largest_partner"),
        F.sum(_estimate_set_cost()).alias("weight"),
    )
    routes = _find_candidate_shards(materialise(groups, "groups"))
    host_window = Window.partitionBy("host").orderBy("shard", "rank")
    preceding_cost = F.sum("weight").over(host_window) - col("weight")
    routes = materialise(
        routes.withColumn("visit", floor(preceding_cost / settings.shard_postings)),
        "routes",
    )
    probes = sets.join(routes, ["shard", "rank"]).withColumn("shard", col("host"))
    targets = sets.join(
        routes.select(col("host").alias("shard"), "visit").distinct(), "shard"
    )
    probes = probes.select(*targets.columns, lit(True).alias("guest"))
    return targets.withColumn("guest", lit(False)).union(probes)


def _collect_array_union(arrays: Column) -> Column:
    return array_distinct(flatten(collect_list(arrays)))


def _find_candidate_shards(groups: DataFrame) -> DataFrame:
    """For each group, find the ``host`` shards where a higher-ranked group has one of its prefix shingles."""
    postings = groups.select(
        explode("held").alias("shingle"), col("shard").alias("host"), "*"
    )
    bound_aggs = F.max("rank").alias("highest"), F.min("smallest").alias("least_size")
    prefixes = groups.withColumn("shingle", explode("short")).drop("held", "short")
    can_match = expr("highest > rank AND least_size <= largest_partner")
    # Prefilter on whole posting lists to avoid joining a list's top-ranked group with all its shards.
    filtered_prefixes = prefixes.join(
        postings.groupBy("shingle").agg(*bound_aggs), "shingle"
    ).where(can_match)
    host_bounds = postings.groupBy("shingle", "host").agg(*bound_aggs)
    candidates = filtered_prefixes.select(prefixes.columns).join(host_bounds, "shingle")
    candidates = candidates.where(can_match & (col("host") != col("shard")))
    return candidates.select("host", "shard", "rank", "weight").distinct()


def _build_shingle_block(width: int, docs: pa.RecordBatch) -> KeyBlock:
    """Build a block of each document's distinct shingles; a slot is the document's index in the block."""
    words = TextBuffer.of(docs["text"]).ascii_lower().spaced_words()
    pad_counts = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], pad_counts), 0)
    shingles, rows, _ = hash_ngrams(padded, words.counts + pad_counts, width)
    _, unique_indices = factorize_rows(shingles + rows.view(np.uint64))
    sizes = np.bincount(rows[unique_indices], minlength=len(docs))
    has_id = docs["doc_id"].is_valid().to_numpy(zero_copy_only=False)
    unique_indices = unique_indices[has_id[rows[unique_indices]]]
    documents = np.column_stack([docs["doc_id"].fill_null(0), has_id, sizes])
    return KeyBlock(shingles[unique_indices], rows[unique_indices], documents)


def _summarize_documents(
    ratio: tuple[int, int], _: int, found: RepeatedKeys
) -> pa.Table:
    """Return one summary row per document. Match candidates include their shared shingles, rarest first."""
    doc_ids, has_id, sizes = found.block.documents.T
    n_shared = np.bincount(found.block.slots, minlength=len(sizes))
    is_candidate = (sizes > 0) & (n_shared * ratio[1] >= sizes * ratio[0])
    indices = np.flatnonzero(is_candidate[found.block.slots])
    indices = indices[
        np.argsort(found.block.slots[indices] << 32 | found.counts[indices])
    ]
    rows = found.block.slots[indices]
    shingles = found.block.keys[indices]
    lengths = found.counts[indices]
    offsets = sizes_to_offsets(n_shared * is_candidate)

    # A set with a unique shingle has no exact duplicate, so mix its id into the fingerprint.
    id_hash = np.where(
        n_shared < sizes, mix64(mix64(doc_ids) + sizes.astype(np.uint64)), np.uint64(0)
    )
    halves = [
        reduce_groups(np.add, half, offsets) + id_hash
        for half in (shingles, mix64(shingles))
    ]
    halves = [half.view(np.int64) for half in halves]
    fingerprint = pa.StructArray.from_arrays(
        halves, ["high", "low"], mask=pa.array(~is_candidate)
    )

    heads = found.heads[indices]
    pair_codes, pair_indices = factorize_rows(rows, heads)
    pair_indices = pair_indices[
        np.lexsort((heads[pair_indices], -np.bincount(pair_codes), rows[pair_indices]))
    ]
    mode_indices = pair_indices[factorize_rows(rows[pair_indices])[1]]
    family = np.zeros(len(sizes), np.int64)
    family[rows[mode_indices]] = heads[mode_indices].view(np.int64)
    return pa.table(
        {
            "doc_id": pa.array(doc_ids, mask=has_id == 0),
            "size": sizes,
            "fingerprint": fingerprint,
            "family": family,
            "typicality": reduce_groups(np.add, np.log(lengths), offsets)
            / np.maximum(sizes, 1),
            "shortest_list": reduce_groups(np.minimum, lengths, offsets),
            "shingles": to_list_array(shingles.view(np.int64), offsets),
            "list_lengths": to_list_array(lengths, offsets),
        }
    )


def _search_shard(rows: pa.Table, ratio: tuple[int, int], every_link: bool) -> pa.Table:
    """Self-join the sets in a shard, and keep the shingles that also occur in other shards."""
    rows = rows.sort_by(
        [(name, "descending") for name in ("parts", "typicality", "doc_id")]
    )
    doc_ids, sizes, copies = (
        rows[name].to_numpy() for name in ("doc_id", "size", "copies")
    )
    shingles, n_shingles = from_list_array(rows["shingles"])
    index = InvertedIndex(shingles, n_shingles)
    row_indices = np.arange(len(rows))
    groups = row_indices.copy()
    search_results = _link_similar_sets(
        index, rows, groups, row_indices, ratio, every_link
    )

    set_ids = sizes_to_group_ids(n_shingles)
    local_counts = np.bincount(index.lists, copies[set_ids])[index.lists]
    is_cross_shard = local_counts != from_list_array(rows["list_lengths"])[0]
    n_shingles = np.bincount(set_ids[is_cross_shard], minlength=len(rows))
    needs_probe = (copies > 0) & (n_shingles * ratio[1] >= sizes * ratio[0])
    probe_shingles = to_list_array(
        shingles[is_cross_shard & needs_probe[set_ids]],
        sizes_to_offsets(n_shingles * needs_probe),
    )
    magnitude = np.frexp(rows["parts"].to_numpy()[groups])[1].astype(np.int64)
    rank = magnitude << 57 | (mix64(doc_ids[groups]) >> np.uint64(7)).astype(np.int64)
    routing_cols = {
        "shard": rows["shard"],
        "rank": rank,
        "size": sizes,
        "shingles": probe_shingles,
    }
    return pa.table(search_results | routing_cols)


def _search_cross_shard(
    rows: pa.Table, ratio: tuple[int, int], every_link: bool
) -> pa.Table:
    """Match each probe (a ``guest`` row) against the shard's higher-ranked local sets."""
    rows = rows.sort_by(
        [("guest", "ascending"), ("rank", "descending"), ("doc_id", "ascending")]
    )
    ranks = rows["rank"].to_numpy()
    is_probe = rows["guest"].to_numpy()
    search_limits = np.searchsorted(-ranks[~is_probe], -ranks) * is_probe
    index = InvertedIndex(*from_list_array(rows["shingles"]))
    return pa.table(
        _link_similar_sets(
            index, rows, factorize_rows(ranks)[0], search_limits, ratio, every_link
        )
    )


def _link_similar_sets(
    index: InvertedIndex,
    rows: pa.Table,
    groups: np.ndarray,
    search_limits: np.ndarray,
    ratio: tuple[int, int],
    every_link: bool,
) -> dict[str, np.ndarray | pa.Array]:
    """Match each set ``i`` against the first ``search_limits[i]`` sets.

    Unless ``every_link`` is set, a match merges two ``groups``, skipping further comparisons between them.
    """
    doc_ids = rows["doc_id"].to_numpy()
    sizes = rows["size"].to_numpy()
    matches = []
    for query in np.flatnonzero(search_limits).tolist():
        min_overlap = -(-(sizes + sizes[query]) * ratio[0] // sum(ratio))
        is_candidate = groups != groups[query]
        is_candidate[search_limits[query] :] = False
        for target, overlap in index.search(query, min_overlap, is_candidate):
            matches.append((query, target, overlap))
            if not every_link:
                low, high = sorted((groups[query], groups[target]))
                groups[groups == high] = low
                is_candidate &= groups != low
    query, target, overlap = np.array(matches, np.int64).reshape(-1, 3).T
    jaccard = overlap / (sizes[query] + sizes[target] - overlap)
    links = to_struct_array(other_id=doc_ids[target], jaccard=jaccard)
    min_doc_ids = np.full(len(rows), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, groups, doc_ids)
    offsets = sizes_to_offsets(np.bincount(query, minlength=len(rows)))
    return {
        "doc_id": doc_ids,
        "reached": min_doc_ids[groups],
        "links": to_list_array(links, offsets),
    }
