"""Near-duplicate detection by Jaccard similarity of word shingles, using a grouped prefix join.

See Bouros, Ge and Mamoulis (2012), "Spatio-textual similarity joins". With shingles ordered by ascending
frequency, two similar sets share a shingle in their short prefixes. Sets with the same size and prefix
pass and fail the same filters, so they are joined as one group. Only candidate group pairs are expanded
into members and verified on their full sets. The join is exact: no pairs are lost to sampling or caps.

Shingles are compared by 64-bit hashes, and whole sets by a 128-bit digest.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    inline,
    least,
    monotonically_increasing_id,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from loamstar.llm.arrays import (
    changes,
    columns,
    ngram_hashes,
    argsort_hashes,
    mix64,
    sizes_to_offsets,
    owners,
    concat_ranges,
    find_runs,
    segment_sums,
)
from loamstar.llm.frames import (
    DOC_KEY_COLUMNS,
    join_doc_attributes,
    split_batches,
    identity,
    stored,
    text_bytes,
    total_bytes,
    with_computed_columns,
)
from loamstar.llm.parcels import Batches, add_counts, bucket_count, exchange
from loamstar.llm.words import LOWER_CASE, split_words
from loamstar.operators.graphs import connected_components
from loamstar.operators.joins import lookup
from loamstar.sources.scratch import materialize

# Each word (about six bytes) produces one 20-byte record.
_RECORD_BYTES_PER_BYTE = 20 / 6


def _shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each shingle's hash and text index, duplicates included. A text under ``width`` words is one shingle."""
    words = split_words(texts, LOWER_CASE)
    word_counts = np.diff(words.offsets)
    # Zero-pad each text so that a short one still forms a full shingle.
    starts = words.offsets[:-1] + (width - 1) * np.arange(len(word_counts))
    padded_hashes = np.zeros(
        words.offsets[-1] + (width - 1) * len(word_counts), np.uint64
    )
    padded_hashes[concat_ranges(starts, word_counts)] = words.hashes()
    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    return mix64(
        ngram_hashes(padded_hashes, width)[concat_ranges(starts, shingle_counts)]
    ), owners(shingle_counts)


def _count_unique_shingles(docs: DataFrame, width: int) -> DataFrame:
    """Count the shingles unique to each document as ``lone``. These sort first in the document's prefix."""

    def emit_postings(batches: Batches) -> Batches:
        for batch in split_batches(batches, "text"):
            key, rows = _shingles(batch["text"], width)
            doc, version = columns(batch, *DOC_KEY_COLUMNS)
            yield pa.record_batch(
                [key, doc[rows], version[rows], np.ones(len(key), bool)],
                ["key", *DOC_KEY_COLUMNS, "lone"],
            )

    def deduplicate_postings(records: pa.RecordBatch) -> pa.RecordBatch:
        key, doc, version = columns(records, "key", *DOC_KEY_COLUMNS)
        is_unique = records["lone"].to_numpy(zero_copy_only=False)
        order = argsort_hashes(key)
        is_run_start = changes(key[order])
        run_starts, run_lengths = find_runs(is_run_start)
        first = order[run_starts].repeat(run_lengths - 1)
        dup = order[~is_run_start]
        is_unique[
            first[
                (doc[first] != doc[dup])
                | (version[first] != version[dup])
                | ~is_unique[dup]
            ]
        ] = False
        keep_mask = np.ones(len(key), bool)
        keep_mask[dup] = False
        return pa.record_batch([key, doc, version, is_unique], records.schema).filter(
            keep_mask
        )

    def count_unique_per_doc(bucket: pa.RecordBatch) -> Batches:
        # Record order is preserved, so most of a document's records are contiguous.
        doc, version = columns(bucket.filter(bucket["lone"]), *DOC_KEY_COLUMNS)
        run_starts, run_lengths = find_runs(changes(doc, version))
        doc = doc[run_starts]
        version = version[run_starts]
        key = mix64(doc.view(np.uint64)) + version.astype(np.uint64)
        yield pa.record_batch(
            [key, doc, version, run_lengths], ["key", *DOC_KEY_COLUMNS, "count"]
        )

    num_buckets = bucket_count(
        docs.sparkSession, total_bytes(docs) * _RECORD_BYTES_PER_BYTE
    )
    by_shingle = exchange(
        docs.select(*identity(), text_bytes()),
        emit_postings,
        deduplicate_postings,
        num_buckets,
    )
    by_document = by_shingle.then(count_unique_per_doc, add_counts)
    return by_document.reduce(
        lambda totals: [totals.columns[1:]], "doc long, version int, lone long"
    )


def _build_shingle_sets(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Compute each row's set ``size``, ``digest`` and ``shingles`` (empty if unique shingles fill the prefix)."""

    def compute_sets(texts: pa.Array, unique_counts: pa.Array) -> list:
        hashes, rows = _shingles(texts, width)
        order = argsort_hashes(hashes)
        distinct_mask = np.empty(len(order), bool)
        distinct_mask[order] = changes(hashes[order], rows[order])
        hashes, rows = hashes[distinct_mask], rows[distinct_mask]
        sizes = np.bincount(rows, minlength=len(texts))
        digest_halves = [
            segment_sums(values.view(np.int64), sizes_to_offsets(sizes))
            for values in (hashes, mix64(hashes))
        ]
        can_match = (
            sizes - unique_counts.to_numpy()
        ) * threshold.denominator >= sizes * threshold.numerator
        shingles = pa.LargeListArray.from_arrays(
            sizes_to_offsets(sizes * can_match), hashes[can_match[rows]].view(np.int64)
        )
        return [
            sizes,
            pa.StructArray.from_arrays(digest_halves, ["high", "low"]),
            shingles,
        ]

    docs = docs.select("doc_id", "text")
    with_counts = join_doc_attributes(
        docs, materialize(_count_unique_shingles(docs, width))
    )
    schema = "size long, digest struct<high: long, low: long>, shingles array<long>"
    with_sets = with_computed_columns(
        with_counts, [text_bytes(), expr("nvl(lone, 0)")], compute_sets, schema
    )
    return with_sets.select("doc_id", *identity(), "size", "digest", "shingles")


class _PrefixIndex(NamedTuple):
    """Materialized tables for the prefix join.

    ``rest`` is the number of shingles from a given prefix shingle to the end of its set. ``reach`` is the
    maximum size of a similar set, assuming that shingle is the first one they share.
    """

    rows: DataFrame  # doc_id, doc, version, size, digest
    sets: DataFrame  # set, digest, size, shingles: one row per distinct candidate set
    members: DataFrame  # set, group
    prefixes: DataFrame  # group, size, shingle, rest, reach
    threshold: Fraction


def _build_index(docs: DataFrame, width: int, similarity: float) -> _PrefixIndex:
    threshold = Fraction(similarity).limit_denominator(10_000)
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need at least one word, and the similarity must be above 0 and at most 1"
        )
    rows = materialize(_build_shingle_sets(docs, width, threshold))
    distinct_sets = (
        rows.filter(size("shingles") > 0)
        .select("digest", "size", "shingles")
        .dropDuplicates(["digest"])
    )
    sets = materialize(distinct_sets.withColumn("set", monotonically_increasing_id()))

    postings = sets.select("set", "size", explode("shingles").alias("shingle"))
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(count("*").alias("holders"))
        .filter("holders > 1")
    )
    # Rank by descending frequency so that ranks don't depend on the unshared shingles, which are filtered out.
    suffix_length = row_number().over(
        Window.partitionBy("set", "size").orderBy(desc("holders"), "shingle")
    )
    set_prefixes = materialize(
        lookup(postings, shared_shingles, "shingle", "inner")
        .withColumn("rest", suffix_length.cast("long"))
        .filter(
            col("rest") * threshold.denominator >= col("size") * threshold.numerator
        )
        .groupBy("set", "size")
        .agg(sort_array(collect_list(struct("rest", "shingle"))).alias("prefix"))
    )
    groups = materialize(
        set_prefixes.groupBy("size", "prefix").agg(F.min("set").alias("group"))
    )
    members = materialize(
        lookup(set_prefixes, groups, ["size", "prefix"]).select("set", "group")
    )
    max_match_size = expr(
        f"rest * {threshold.numerator + threshold.denominator} DIV {threshold.numerator} - size"
    )
    prefixes = groups.select("group", "size", inline("prefix")).withColumn(
        "reach", max_match_size
    )
    return _PrefixIndex(rows, sets, members, prefixes, threshold)


def _group_pairs(some: DataFrame, others: DataFrame) -> DataFrame:
    """Join two prefix tables on ``shingle``, suffixing the right-hand columns with ``_b``.

    A pair is a candidate if each set's size is at most the other's ``reach``. This holds at the first
    shingle that similar sets share, and it implies the standard length filter.
    """
    return lookup(some, others, "shingle", "inner", "_b").filter(
        "size <= reach_b AND size_b <= reach"
    )


def _prune_prefixes(prefixes: DataFrame) -> DataFrame:
    """Drop rows that fail the join filter even against their shingle's minimum ``size`` or maximum ``reach``.

    This prunes templated pages with too much unique text up front, instead of rejecting them pair by pair.
    """
    bounds = prefixes.groupBy("shingle").agg(
        F.min("size").alias("smallest"), F.max("reach").alias("farthest")
    )
    candidates = lookup(prefixes, bounds, "shingle").filter(
        "size <= farthest AND smallest <= reach"
    )
    return candidates.select(prefixes.columns)


def _verify(pairs: DataFrame, index: _PrefixIndex) -> DataFrame:
    """Return the distinct set pairs that meet the Jaccard threshold, as ``a``, ``b`` and ``similarity``."""
    left, right = pairs.columns
    pairs = (
        pairs.select(least(left, right).alias("a"), greatest(left, right).alias("b"))
        .filter("a < b")
        .distinct()
    )
    for side in "ab":
        pairs = lookup(
            pairs,
            index.sets.select("set", "shingles").toDF(side, f"shingles_{side}"),
            side,
            "inner",
        )
    overlap = size(array_intersect("shingles_a", "shingles_b")).cast("long")
    total_size = size("shingles_a").cast("long") + size("shingles_b")
    numerator, denominator = index.threshold.as_integer_ratio()
    matches = pairs.filter(
        overlap * (numerator + denominator) >= total_size * numerator
    )
    return matches.select(
        "a", "b", (overlap / (total_size - overlap)).alias("similarity")
    )


def _find_leader_edges(index: _PrefixIndex) -> DataFrame:
    """Find a linear number of edges that connect most of each near-duplicate cluster.

    Each set is compared with its group's first member and the leader of each of its prefix shingles. The
    leader is the set with that shingle and the least unique text, which tends to be the source of the copies.
    """
    leader_rank = struct(col("rest") / col("size"), "size", "group", "reach")
    leaders = index.prefixes.groupBy("shingle").agg(F.max(leader_rank).alias("best"))
    leaders = leaders.select("shingle", "best.group", "best.size", "best.reach")
    pairs = _group_pairs(index.prefixes, leaders).select("group", "group_b").distinct()
    member_pairs = lookup(index.members, pairs, "group", "inner").select(
        "set", "group_b"
    )
    return _verify(member_pairs.union(index.members), index)


def _find_cross_component_edges(index: _PrefixIndex, members: DataFrame) -> DataFrame:
    """Find all similar set pairs in different components, given ``members`` with component ids in ``part``.

    Pairs within a shingle's largest component are never generated: only sets outside it probe the join.
    Pairs where both sets have ``reach < size`` are also skipped, since the smaller of two similar sets
    has ``size <= reach`` (the indexing prefix of Xiao et al., 2008).
    """
    common_component = when(F.min("part") == F.max("part"), F.min("part"))
    group_components = members.groupBy("group").agg(common_component.alias("part"))
    prefixes = materialize(
        lookup(_prune_prefixes(index.prefixes), group_components, "group")
    )
    counts = prefixes.groupBy("shingle", "part").count()
    largest_components = (
        counts.groupBy("shingle")
        .agg(F.max(struct("count", "part"))["part"].alias("part"))
        .dropna()
    )
    probes = materialize(
        lookup(prefixes, largest_components, ["shingle", "part"], "anti")
    )
    in_index_prefix = col("size") <= col("reach")
    pairs = _group_pairs(probes, prefixes.filter(in_index_prefix))
    pairs = pairs.union(
        _group_pairs(probes.filter(in_index_prefix), prefixes.filter(~in_index_prefix))
    )
    pairs = (
        pairs.filter("nvl(part != part_b, true)").select("group", "group_b").distinct()
    )
    pairs = lookup(pairs, members.drop("set").distinct(), "group", "inner")
    pairs = lookup(
        pairs, members.toDF("set_b", "group_b", "part_b"), "group_b", "inner"
    ).filter("part != part_b")
    return _verify(
        lookup(pairs, members, ["group", "part"], "inner").select("set", "set_b"), index
    )


def _merge_components(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the components connected by ``edges``, relabelling each with the minimum ``part`` among them."""
    edges = materialize(edges)
    if edges.isEmpty():
        return members
    merged = lookup(members, connected_components(edges).toDF("part", "least"), "part")
    return materialize(
        merged.withColumn("part", coalesce("least", "part")).drop("least")
    )


def _find_components(index: _PrefixIndex) -> DataFrame:
    members = _merge_components(
        index.members.withColumn("part", col("set")),
        _find_leader_edges(index).select("a", "b"),
    )
    cross_edges = _find_cross_component_edges(index, members)
    for side in "ab":
        cross_edges = lookup(
            cross_edges, members.select("set", "part").toDF(side, f"part_{side}"), side
        )
    members = _merge_components(members, cross_edges.select("part_a", "part_b"))

    digest_components = lookup(
        members, index.sets.select("set", "digest"), "set"
    ).select("digest", "part")
    docs = lookup(index.rows.drop("shingles").distinct(), digest_components, "digest")
    # Identical non-empty sets share a component even when ``part`` is null.
    component_key = struct(
        "part",
        expr("if(part IS NULL, digest, NULL)"),
        expr("if(size = 0, (doc, version), NULL)"),
    )
    docs = materialize(docs.withColumn("family", component_key))
    components = docs.groupBy("family").agg(
        F.min("doc_id").alias("component_id"),
        count("*").alias("component_size"),
        F.min(struct(*DOC_KEY_COLUMNS)).alias("first"),
    )
    return lookup(docs, components, "family").select(
        *DOC_KEY_COLUMNS,
        col("size").alias("n_shingles"),
        "component_id",
        "component_size",
        (struct(*DOC_KEY_COLUMNS) == col("first")).alias("is_first"),
    )


def near_duplicate_components(
    docs: DataFrame, width: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Find connected components of documents whose shingle sets meet the Jaccard ``similarity`` threshold.

    Text is split on ASCII whitespace, with A to Z lowercased. A shingle set contains the distinct
    sequences of ``width`` words, or the whole sequence of a shorter text. Adds ``n_shingles``,
    ``component_id`` (the component's minimum ``doc_id``), ``component_size`` and ``is_first``,
    which is true for one document per component. The cost of a cluster of exact or near duplicates is
    roughly linear in its size, since pairs that are already connected are skipped.

    A text that is null or has no words matches nothing. The threshold is inclusive. Duplicate rows count
    as one document and get the same result. Null ids sort last and are ignored when choosing ``component_id``.
    Existing columns with an output name are overwritten, and empty input gives empty output.
    """
    return join_doc_attributes(
        docs,
        stored(
            docs.sparkSession,
            lambda: _find_components(_build_index(docs, width, similarity)),
        ),
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep one row for the first document of each of the ``near_duplicate_components``, with its columns unchanged."""
    components = stored(
        docs.sparkSession,
        lambda: _find_components(_build_index(docs, width, similarity)),
    )
    distinct_docs = docs.select(*identity(), struct("*").alias("row")).dropDuplicates(
        DOC_KEY_COLUMNS
    )
    return distinct_docs.join(
        components.filter("is_first"), DOC_KEY_COLUMNS, "semi"
    ).select("row.*")


class SimilarPairs(NamedTuple):
    """Join result with duplicates collapsed. Documents with equal sets form a class, keyed by its minimum id."""

    links: DataFrame  # class_a, class_b, similarity
    classes: DataFrame  # doc_id, class_id


def similar_pairs(
    docs: DataFrame, width: int = 5, similarity: float = 0.8
) -> SimilarPairs:
    """Return all similar pairs of distinct shingle sets, using the rules of ``near_duplicate_components``.

    Texts without words belong to no class. The number of links is quadratic in the size of a
    near-duplicate cluster, so prefer the components unless you need the individual pairs.
    """
    index = _build_index(docs, width, similarity)
    non_empty_docs = index.rows.filter("size > 0").select("doc_id", "digest").distinct()
    class_ids = materialize(
        non_empty_docs.groupBy("digest").agg(F.min("doc_id").alias("class_id"))
    )
    set_classes = lookup(index.sets.select("set", "digest"), class_ids, "digest").drop(
        "digest"
    )
    edges = _find_cross_component_edges(
        index, index.members.withColumn("part", col("set"))
    )
    for side in "ab":
        edges = lookup(edges, set_classes.toDF(side, f"id_{side}"), side)
    edges = edges.selectExpr(
        "least(id_a, id_b) AS class_a", "greatest(id_a, id_b) AS class_b", "similarity"
    )
    return SimilarPairs(
        edges, lookup(non_empty_docs, class_ids, "digest").drop("digest")
    )
