"""Near-duplicate detection by Jaccard similarity of word shingle sets.

Implements the grouped prefix join of Bouros, Ge and Mamoulis, "Spatio-textual similarity joins" (2012).
With shingles sorted by ascending document frequency, two similar sets must share at least one shingle
in their *prefix*. Sets with the same prefix and size get the same result from every filter, so they are
indexed and filtered as one *group*. Only group pairs that pass the filters are expanded into candidate
pairs of sets and verified.

A thousand near-duplicates have half a million edges, but a thousand are enough to connect them. The
join therefore runs in passes and skips pairs that are already in the same connected component:

1. Compare each set with its group's representative and the most central group of each posting list.
2. In posting lists that still span multiple components, compare the sets outside the largest component
   with a growing sample of the others, until all have been compared.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftrightunsigned,
    size,
    xxhash64,
)

from tallypost.llm.blocks import (
    Block,
    BlockedCorpus,
    lookup_values_in_key_order,
    build_count_table,
    join_counts,
)
from tallypost.llm.documents import filter_kept_documents
from tallypost.llm.runtime import checkpoint_and_clean_shuffle
from tallypost.llm.words import (
    WHITE_SPACE_AND_CASE,
    Words,
    distinct_per_text,
    offsets,
    concat_ranges,
)
from tallypost.operators.components import connected_components
from tallypost.operators.skew import salted_join

# The number of candidates sampled from each posting list grows by this factor on every pass.
PARTNER_GROWTH = 64
# Posting lists are salted so that each task gets about this many entries from a list.
ENTRIES_PER_SALT = 256

_SHINGLED = """identity struct<no_id: boolean, doc_id: long, text_hash: long>, size long, digest binary,
    shared array<long>"""


@dataclass(frozen=True)
class NearDuplicates:
    """``documents`` has one row per input row, and ``links`` has verified pairs that span every component."""

    documents: DataFrame
    links: DataFrame


@dataclass(frozen=True)
class SimilarPairs:
    """``links`` lists each similar pair of representatives once; ``membership`` maps rows to their ``representative_id``."""

    links: DataFrame
    membership: DataFrame


def find_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, min_percent: int = 75
) -> NearDuplicates:
    """Cluster documents by linking pairs with a Jaccard similarity of at least ``min_percent`` percent.

    Text is split on whitespace, with A-Z lowercased. Each document is represented by its distinct
    shingles of ``shingle_words`` words, compared by 64-bit fingerprint. A shorter text is a single
    shingle. A text that is null or has no words has no shingles and never matches.

    In the result, ``documents`` has ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in
    the connected component), ``kept`` (true for that document) and ``identity``. Duplicate rows get the
    same values. ``component_id`` is null only if the component has no non-null id. ``links`` has ``doc_id``,
    ``other_id`` and ``similarity``; documents with identical sets are represented by their smallest id.
    """
    shingled = checkpoint_and_clean_shuffle(
        _shingle_documents(documents, shingle_words, min_percent)
    )
    sets = checkpoint_and_clean_shuffle(_distinct_sets(shingled, min_percent))
    edges = checkpoint_and_clean_shuffle(_link_to_central_groups(sets, min_percent))
    edges, labels = _link_remaining_components(sets, edges, min_percent)

    labelled = checkpoint_and_clean_shuffle(
        _with_components(sets.select("node", "digest", "first"), labels)
    )
    canonical_docs = checkpoint_and_clean_shuffle(
        labelled.groupBy("component").agg(F.min("first").alias("keeper"))
    )
    canonical_by_digest = salted_join(labelled, canonical_docs, ["component"]).select(
        "digest", "keeper"
    )
    decisions = _assign_canonical_documents(shingled, canonical_by_digest).select(
        "identity.doc_id",
        col("size").alias("n_shingles"),
        col("keeper.doc_id").alias("component_id"),
        (col("keeper") == col("identity")).alias("kept"),
        "identity",
    )
    return NearDuplicates(decisions, _map_edges_to_doc_ids(edges, labelled))


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, min_percent: int = 75
) -> DataFrame:
    """Return exactly one full row per :func:`find_near_duplicates` component, keeping the smallest id."""
    return filter_kept_documents(
        documents, find_near_duplicates(documents, shingle_words, min_percent).documents
    )


def find_similar_pairs(
    documents: DataFrame, shingle_words: int = 5, min_percent: int = 75
) -> SimilarPairs:
    """Find all similar pairs of distinct sets, whereas :func:`find_near_duplicates` finds just enough to connect them.

    Documents with identical sets are not paired; the one with the smallest id represents them. The output
    is still quadratic in the size of a *near*-duplicate cluster, so use this only when every pair is needed.
    """
    shingled = checkpoint_and_clean_shuffle(
        _shingle_documents(documents, shingle_words, min_percent)
    )
    sets = checkpoint_and_clean_shuffle(_distinct_sets(shingled, min_percent))
    groups = _build_prefix_groups(sets, min_percent)
    postings = _index(groups, min_percent).withColumn("component", col("group"))
    filtered = checkpoint_and_clean_shuffle(
        _filter_postings(
            postings,
            checkpoint_and_clean_shuffle(_find_unresolved_posting_lists(postings)),
        )
    )
    self_pairs = groups.filter("members > 1").select("group", "group")
    group_pairs = (
        _generate_candidate_group_pairs(filtered, filtered, tried=sys.maxsize)
        .drop("share")
        .union(self_pairs)
        .distinct()
    )
    candidates = group_pairs.join(
        _select_with_other_prefix(sets, "group", "node", "size", "shared"),
        "other_group",
    ).join(sets, "group")
    edges = _verify_pairs(candidates.filter("node < other_node"), min_percent)

    membership = _assign_canonical_documents(
        shingled, sets.select("digest", col("first").alias("keeper"))
    )
    representative = col("keeper.doc_id").alias("representative_id")
    return SimilarPairs(
        _map_edges_to_doc_ids(edges, sets),
        membership.select("identity.doc_id", representative),
    )


def _assign_canonical_documents(
    rows: DataFrame, canonical_by_digest: DataFrame
) -> DataFrame:
    """Add each row's canonical document as ``keeper``. A document that cannot match any other maps to itself."""
    metadata = rows.drop("shared")
    singletons = metadata.filter("digest IS NULL").withColumn("keeper", col("identity"))
    return salted_join(
        metadata.filter("digest IS NOT NULL"), canonical_by_digest, ["digest"]
    ).unionByName(singletons)


def _map_edges_to_doc_ids(edges: DataFrame, sets: DataFrame) -> DataFrame:
    doc_ids = sets.select("node", "first.doc_id")
    doc_edges = edges.join(doc_ids, "node").join(
        doc_ids.toDF("neighbour", "other_id"), "neighbour"
    )
    return doc_edges.select("doc_id", "other_id", "similarity")


def _shingle_documents(
    documents: DataFrame, shingle_words: int, min_percent: int
) -> DataFrame:
    """Compute each document's shingle set and its ``size``, omitting sets with too few shared shingles to match.

    ``shared`` holds the shingles that also occur in other documents, by ascending document frequency.
    Unique shingles would sort first but can never match. ``digest`` is a 128-bit hash of the full set.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "a shingle needs at least one word, and the similarity must be above 0 and at most 100"
        )
    blocks = BlockedCorpus.of(documents)

    def extract_distinct_shingles_per_doc(block: Block) -> np.ndarray:
        keys, _, key_idx = _shingle_sets(block, shingle_words)
        return keys[key_idx]

    shingles = blocks.explode(extract_distinct_shingles_per_doc)
    frequencies = checkpoint_and_clean_shuffle(
        join_counts(shingles, build_count_table(shingles, min_count=2))
    )
    sort_sets = partial(
        _sort_shingle_sets, shingle_words=shingle_words, min_percent=min_percent
    )
    return blocks.meet(frequencies, sort_sets, _SHINGLED)


def _shingle_sets(
    block: Block, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words = Words(block.texts, WHITE_SPACE_AND_CASE)
    lengths = np.minimum(words.per_text, shingle_words)
    starts = concat_ranges(words.bounds[:-1], words.per_text - lengths + (lengths > 0))
    text_idx = words.text_of[starts]
    return distinct_per_text(text_idx, words.fingerprints(starts, lengths[text_idx]))


def _sort_shingle_sets(
    block: Block, answers: pa.Table, shingle_words: int, min_percent: int
) -> pa.Table:
    keys, text_idx, key_idx = _shingle_sets(block, shingle_words)
    shingles = keys[key_idx].view(np.int64)
    frequencies = lookup_values_in_key_order(answers)[key_idx]
    sizes, n_shared = (
        np.bincount(idx, minlength=len(block.texts))
        for idx in (text_idx, text_idx[frequencies > 0])
    )
    is_eligible = (sizes > 0) & (100 * n_shared >= min_percent * sizes)

    eligible_idx = np.flatnonzero(is_eligible[text_idx])
    eligible_idx = eligible_idx[np.argsort(text_idx[eligible_idx], kind="stable")]
    full_sets = np.split(shingles[eligible_idx], (sizes * is_eligible).cumsum()[:-1])
    digests = [
        xxhash.xxh3_128_digest(full_set) if len(full_set) else None
        for full_set in full_sets
    ]
    shared_idx = eligible_idx[frequencies[eligible_idx] > 0]
    shared_idx = shared_idx[np.lexsort((frequencies[shared_idx], text_idx[shared_idx]))]
    shared = pa.ListArray.from_arrays(
        offsets(n_shared * is_eligible, np.int32), shingles[shared_idx]
    )
    identities = pa.StructArray.from_arrays(
        block.identities.flatten(), block.identities.type.names
    )
    return pa.table(
        {
            "identity": identities,
            "size": sizes,
            "digest": pa.array(digests, pa.binary()),
            "shared": shared,
        }
    )


def _distinct_sets(rows: DataFrame, min_percent: int) -> DataFrame:
    """Deduplicate shingle sets, giving each a ``node`` id, its ``first`` document and its prefix ``group``."""
    sets = (
        rows.filter("digest IS NOT NULL")
        .groupBy("digest", "size")
        .agg(F.min("identity").alias("first"), first("shared").alias("shared"))
    )
    group_key = xxhash64("size", _prefix(min_percent))
    return sets.withColumns({"node": monotonically_increasing_id(), "group": group_key})


def _min_overlap(min_percent: int) -> Column:
    return expr(f"(size * {min_percent} + 99) div 100")


def _prefix(min_percent: int) -> Column:
    """Return the prefix of ``shared``. Any similar set must contain at least one of these shingles."""
    return F.slice(
        "shared", 1, (size("shared") - _min_overlap(min_percent) + 1).cast("int")
    )


def _build_prefix_groups(sets: DataFrame, min_percent: int, *keys: str) -> DataFrame:
    """Return each group's ``prefix``, representative ``node``, ``members`` count and minimum sampling priority (``lot``)."""
    grouped = sets.groupBy("group", "size", _prefix(min_percent).alias("prefix"), *keys)
    representative = F.min("node").alias("node")
    min_priority = F.min(_sampling_priority("node")).alias("lot")
    return checkpoint_and_clean_shuffle(
        grouped.agg(representative, count("*").alias("members"), min_priority)
    )


def _index(groups: DataFrame, min_percent: int) -> DataFrame:
    """Build an inverted index with one posting per group and prefix ``shingle``.

    ``reach`` is the maximum size of a similar set, given that this is the first shingle they share.
    Checking each size against the other's ``reach`` applies both the length and positional filters.
    """
    n_shared = size("prefix") + _min_overlap(min_percent) - 1
    postings = groups.withColumn("last", n_shared).select(
        "*", posexplode("prefix").alias("place", "shingle")
    )
    max_match_size = expr(
        f"(last - place) * {100 + min_percent} div {min_percent} - size"
    )
    return postings.withColumn("reach", max_match_size).drop("prefix", "place", "last")


def _sampling_priority(node: str) -> Column:
    """Return a deterministic pseudo-random value in [0, 1). Sets with lower values are sampled in earlier passes."""
    return shiftrightunsigned(xxhash64(node), 11) / 2**53


def _link_to_central_groups(sets: DataFrame, min_percent: int) -> DataFrame:
    """Run the first pass. A posting list's central group has the smallest fraction of its set before that shingle."""
    groups = _build_prefix_groups(sets, min_percent)
    postings = _index(groups, min_percent)
    centrality = col("reach") / col("size") + _sampling_priority("node") / 2**30
    posting_lists = postings.groupBy("shingle").agg(
        count("*").alias("groups"),
        *(
            max_by(column, centrality).alias(f"other_{column}")
            for column in ("node", "size", "reach")
        ),
    )
    central_pairs = postings.join(
        checkpoint_and_clean_shuffle(posting_lists.filter("groups > 1")), "shingle"
    ).filter(_passes_size_filter())
    pairs = central_pairs.select("group", "other_node").union(
        groups.filter("members > 1").select("group", "node")
    )
    candidates = (
        pairs.distinct()
        .join(_select_with_other_prefix(sets, "node", "size", "shared"), "other_node")
        .join(sets, "group")
    )
    return _verify_pairs(candidates.filter("node != other_node"), min_percent)


def _link_remaining_components(
    sets: DataFrame, edges: DataFrame, min_percent: int
) -> tuple[DataFrame, DataFrame]:
    """Run the remaining passes, returning the accumulated edges and their connected component labels."""
    labels = _connected_components(edges)
    # Split groups by component so that already connected groups can be skipped entirely.
    members = _with_components(sets.drop("digest", "first"), labels)
    members = checkpoint_and_clean_shuffle(
        members.withColumn("group", xxhash64("group", "component"))
    )
    other_members = _select_with_other_prefix(
        members, "group", "node", "size", "shared"
    )
    postings = _index(
        _build_prefix_groups(members, min_percent, "component"), min_percent
    )
    sample_size = 1
    while (
        max_list_size := (
            posting_lists := checkpoint_and_clean_shuffle(
                _find_unresolved_posting_lists(postings)
            )
        )
        .agg(F.max("total"))
        .first()[0]
    ):
        sample_size *= PARTNER_GROWTH
        filtered = checkpoint_and_clean_shuffle(
            _filter_postings(postings, posting_lists)
        )
        group_pairs = _generate_candidate_group_pairs(
            filtered.filter("component != largest"), filtered, sample_size
        )
        candidates = group_pairs.join(other_members, "other_group").filter(
            _sampling_priority("other_node") < col("share")
        )
        new_edges = checkpoint_and_clean_shuffle(
            _verify_pairs(candidates.join(members, "group"), min_percent)
        )
        if not new_edges.isEmpty():
            edges = edges.union(new_edges)
            labels = _connected_components(edges)
        if max_list_size <= sample_size:
            break
        remaining = filtered.filter(col("total") > sample_size).select(
            *postings.columns
        )
        postings = _with_components(remaining.drop("component"), labels)
    return edges, labels


def _select_with_other_prefix(rows: DataFrame, *columns: str) -> DataFrame:
    return rows.select(*(col(column).alias(f"other_{column}") for column in columns))


def _find_unresolved_posting_lists(postings: DataFrame) -> DataFrame:
    """Return posting lists that span multiple components, with their ``total`` set count and ``largest`` component."""
    component_stats = postings.groupBy("shingle", "component").agg(
        F.sum("members").alias("members"),
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
    )
    posting_lists = component_stats.groupBy("shingle").agg(
        count("*").alias("components"),
        F.sum("members").alias("total"),
        max_by("component", "members").alias("largest"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("greatest_reach"),
    )
    return posting_lists.filter("components > 1").drop("components")


def _filter_postings(postings: DataFrame, posting_lists: DataFrame) -> DataFrame:
    """Return the postings in ``posting_lists``, pruning those that their list's size bounds rule out."""
    return postings.join(posting_lists, "shingle").filter(
        "reach >= least_size AND size <= greatest_reach"
    )


def _generate_candidate_group_pairs(
    probes: DataFrame, postings: DataFrame, tried: int
) -> DataFrame:
    """Pair each probe group with groups from other components, sampling up to about ``tried`` sets per posting list."""
    sample_fraction = least(lit(1.0), tried / col("total"))
    n_salts = ceil(least("total", lit(tried)) / ENTRIES_PER_SALT)
    columns = ["group", "component", "size", "reach"]
    probes = probes.select(
        "shingle", explode(sequence(lit(0), n_salts - 1)).alias("salt"), *columns
    )
    sampled = postings.filter(col("lot") < sample_fraction).select(
        "shingle",
        pmod("group", n_salts).alias("salt"),
        sample_fraction.alias("share"),
        *(col(column).alias(f"other_{column}") for column in columns),
    )
    pairs = (
        probes.join(sampled, ["shingle", "salt"])
        .filter("component != other_component")
        .filter(_passes_size_filter())
    )
    return pairs.groupBy("group", "other_group").agg(F.max("share").alias("share"))


def _passes_size_filter() -> Column:
    return expr("size <= other_reach AND other_size <= reach")


def _verify_pairs(pairs: DataFrame, min_percent: int) -> DataFrame:
    """Return the pairs that meet the Jaccard threshold, as ``node``, ``neighbour`` and ``similarity``."""
    # The explode stops the optimiser from inlining the intersection into the filter and computing it twice.
    overlap = explode(
        array(size(array_intersect("shared", "other_shared")).cast("long"))
    )
    with_overlap = pairs.withColumn("overlap", overlap).withColumn(
        "together", expr("size + other_size - overlap")
    )
    matches = with_overlap.filter(f"100 * overlap >= {min_percent} * together")
    return matches.selectExpr(
        "node", "other_node AS neighbour", "overlap / together AS similarity"
    )


def _with_components(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    return nodes.join(labels, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def _connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in ``edges`` with a representative node of its connected ``component``."""
    return connected_components(
        edges.select("node", "neighbour").mapInArrow(
            _union_find, "node long, neighbour long"
        )
    )


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce a partition's edges to one per node while preserving connectivity."""
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = node = parents[parent]
        return node

    for edges in batches:
        for node, neighbour in zip(
            edges["node"].to_pylist(), edges["neighbour"].to_pylist()
        ):
            parents[find_root(node)] = find_root(neighbour)
    nodes = list(parents)
    yield pa.record_batch(
        {
            "node": pa.array(nodes, pa.int64()),
            "neighbour": pa.array(map(find_root, nodes), pa.int64()),
        }
    )
