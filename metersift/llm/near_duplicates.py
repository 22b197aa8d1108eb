"""Clusters near duplicates: MinHash LSH finds candidates, odd sketches filter them, and exact Jaccard verifies them.

Candidate pairs are never materialised as rows. Documents with identical shingle sets are deduplicated first. Buckets
with the same minimum ``doc_id`` (the *leader*) are then merged into a *candidate group*, so a text is shuffled once per
leader instead of once per band. Each task compares group members, skips pairs that are already connected, and emits
only a spanning forest.

Large groups are split into blocks, which are reconnected through the leader and through other groups. Only members
still outside their group's largest component are then compared with the other blocks. A large cluster of similar
texts therefore takes linear work, and no candidate that could change a component is skipped.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from metersift.functions.sql import aggregate
from metersift.llm.batches import (
    as_bytes,
    to_list_array,
    lengths_to_offsets,
    split_batches,
    bind_arrow_args,
)
from metersift.llm.components import connected_components
from metersift.llm.corpus import KEY, group_totals, with_document_key, with_group_totals
from metersift.llm.odd_sketch import (
    band_keys,
    choose_bands,
    estimate_similarity,
    compute_estimate_cutoff,
    minhash,
    odd_sketches,
    shingle_sets,
)
from metersift.runtime import materialize, temporary_tables

# Fixed cost added to each document's shingle count when sizing blocks. Bounds both text volume and pairs per task.
_DOCUMENT_WEIGHT = 4000


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity criteria and search settings for near-duplicate detection.

    Attributes:
        shingle_words: Number of words per shingle.
        threshold: Minimum Jaccard similarity for two shingle sets to be linked.
        miss_rate: False negative rate for a pair exactly at the threshold, applied separately to LSH and to the
            sketch filter. It drops sharply for more similar pairs. Pairs below the threshold are never linked.
        block_size: Approximate number of short documents per block. Does not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-6
    block_size: int = 320

    @property
    def blocks_needed(self) -> str:
        """SQL aggregate expression for the number of blocks to split a group of documents into."""
        return f"int(ceil(sum(n_shingles + {_DOCUMENT_WEIGHT}) / {self.block_size * _DOCUMENT_WEIGHT}))"


def _compute_signatures(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    n_bands, band_size = choose_bands(config.threshold, config.miss_rate)

    def compute_batch_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            doc_shingles = shingle_sets(as_bytes(batch["text"]), config.shingle_words)
            signatures = minhash(doc_shingles)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "_version": batch["_version"],
                    "n_shingles": [len(shingles) for shingles in doc_shingles],
                    "digest": [
                        xxhash.xxh3_128_digest(shingles.tobytes())
                        for shingles in doc_shingles
                    ],
                    "buckets": to_list_array(
                        band_keys(signatures, n_bands, band_size).ravel(),
                        lengths_to_offsets([n_bands] * len(doc_shingles)),
                    ),
                    "sketch": [sketch.tobytes() for sketch in odd_sketches(signatures)],
                }
            )

    schema = "doc_id long, _version long, n_shingles long, digest binary, buckets array<long>, sketch binary"
    return (
        with_document_key(docs)
        .select("doc_id", "_version", "text")
        .mapInArrow(compute_batch_signatures, schema)
    )


def _build_candidate_groups(signatures_df: DataFrame) -> DataFrame:
    """Return each group member's ``leader``, ``doc_id``, ``n_shingles`` and bitmask of ``bands`` shared with the leader."""
    dedup_aggs = {"doc_id": "min(doc_id)", "buckets": "first(buckets)"}
    deduped_df = aggregate(signatures_df, ["digest", "n_shingles"], dedup_aggs)
    postings_df = deduped_df.selectExpr(
        "doc_id", "n_shingles", "posexplode(buckets) AS (band, bucket)"
    )
    shared_buckets_df = group_totals(
        postings_df, "bucket", {"leader": "min(doc_id)", "size": "count(*)"}
    ).filter("size > 1")
    member_aggs = {
        "bands": "bit_or(shiftleft(1L, band))",
        "n_shingles": "max(n_shingles)",
    }
    return aggregate(
        postings_df.join(shared_buckets_df, "bucket"), ["leader", "doc_id"], member_aggs
    )


def _block_id_expr(count_col: str) -> str:
    return f"int(pmod(xxhash64(leader, doc_id), {count_col}))"


def _build_intra_block_tiles(members_df: DataFrame) -> DataFrame:
    """Build one comparison tile per block, replicating the leader into each."""
    block_expr = f"explode(IF(doc_id = leader, sequence(0, blocks - 1), array({_block_id_expr('blocks')}))) AS block"
    role_exprs = ["true AS asks", "true AS answers", "doc_id AS component"]
    return members_df.selectExpr(
        "leader", block_expr, "0 AS batch", "doc_id", "bands", *role_exprs
    )


def _build_cross_block_tiles(
    members_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Build tiles that compare each batch of a group's ``outside`` members with each of the group's blocks."""
    outside_df = members_df.filter("outside")
    batch_counts_df = group_totals(
        outside_df, "leader", {"batches": config.blocks_needed}
    )
    common_cols = ["leader", "doc_id", "bands", "component"]
    queries_df = outside_df.join(batch_counts_df, "leader").selectExpr(
        *common_cols,
        "explode(sequence(0, blocks - 1)) AS block",
        f"{_block_id_expr('batches')} AS batch",
        "true AS asks",
    )
    targets_df = members_df.join(batch_counts_df, "leader").selectExpr(
        *common_cols,
        f"{_block_id_expr('blocks')} AS block",
        "explode(sequence(0, batches - 1)) AS batch",
        "false AS asks",
    )
    return queries_df.unionByName(targets_df).selectExpr("*", "NOT asks AS answers")


def _with_component(
    df: DataFrame, node_col: str, components_df: DataFrame
) -> DataFrame:
    joined_df = df.join(
        components_df.withColumnRenamed("node", node_col), node_col, "left"
    )
    return joined_df.selectExpr(
        *df.columns, f"coalesce(component, {node_col}) AS component"
    )


def _flag_outside_largest_component(
    members_df: DataFrame, components_df: DataFrame
) -> DataFrame:
    """Add each member's current ``component`` and an ``outside`` flag, set if it is not the largest in the group."""
    assigned_df = _with_component(members_df, "doc_id", components_df)
    sizes_df = aggregate(assigned_df, ["leader", "component"], {"size": "count(*)"})
    largest_df = group_totals(
        sizes_df, "leader", {"largest": "max(struct(size, component)).component"}
    )
    return assigned_df.join(largest_df, "leader").selectExpr(
        "*", "component != largest AS outside"
    )


def _find_spanning_edges(
    width: int, threshold: Fraction, least_estimate: float, tile: pa.Table
) -> pa.Table:
    """Return the verified near-duplicate edges that merge components within a tile."""
    tile = tile.sort_by([("asks", "descending"), ("doc_id", "ascending")])
    doc_ids, band_masks, is_target = (
        tile[name].to_numpy() for name in ("doc_id", "bands", "answers")
    )
    components = tile["component"].to_numpy().copy()
    sketches = np.frombuffer(b"".join(as_bytes(tile["sketch"])), np.uint64).reshape(
        len(tile), -1
    )
    doc_shingles = shingle_sets(as_bytes(tile["text"]), width)
    sizes = np.array([len(shingles) for shingles in doc_shingles])
    encoded = pa.array(np.concatenate(doc_shingles)).dictionary_encode()
    doc_shingles = np.split(encoded.indices.to_numpy(), lengths_to_offsets(sizes)[1:-1])
    in_query = np.zeros(len(encoded.dictionary), bool)
    edges = []

    for query_idx in np.flatnonzero(tile["asks"].to_numpy()):
        is_candidate = (
            is_target
            & (band_masks & band_masks[query_idx] != 0)
            & (components != components[query_idx])
        )
        candidates = query_idx + np.flatnonzero(is_candidate[query_idx:])
        candidates = candidates[
            estimate_similarity(sketches[query_idx], sketches[candidates])
            >= least_estimate
        ]
        if not len(candidates):
            continue
        in_query[doc_shingles[query_idx]] = True
        in_intersection = in_query.take(
            np.concatenate(
                [doc_shingles[candidate_idx] for candidate_idx in candidates]
            )
        )
        in_query[doc_shingles[query_idx]] = False
        intersection_sizes = np.add.reduceat(
            in_intersection, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        union_sizes = sizes[query_idx] + sizes[candidates] - intersection_sizes
        for candidate_idx in candidates[
            intersection_sizes * threshold.denominator
            >= union_sizes * threshold.numerator
        ]:
            if components[candidate_idx] != components[query_idx]:
                components[components == components[candidate_idx]] = components[
                    query_idx
                ]
                edges.append((doc_ids[query_idx], doc_ids[candidate_idx]))
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])


def _find_duplicate_edges(
    tiles_df: DataFrame, texts_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    find_edges = bind_arrow_args(
        _find_spanning_edges,
        config.shingle_words,
        Fraction(config.threshold).limit_denominator(),
        compute_estimate_cutoff(config.threshold, config.miss_rate),
    )
    return (
        tiles_df.join(texts_df, "doc_id")
        .groupBy("leader", "block", "batch")
        .applyInArrow(find_edges, "a long, b long")
    )


def _assign_components(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    with temporary_tables(docs.sparkSession, "near_duplicates") as store:
        signatures_df = store(_compute_signatures(docs, config))
        is_eligible = "n_shingles > 0 AND doc_id IS NOT NULL"
        eligible_df = signatures_df.filter(is_eligible)
        members_df = store(_build_candidate_groups(eligible_df))
        large_groups_df = store(
            aggregate(members_df, ["leader"], {"blocks": config.blocks_needed}).filter(
                "blocks > 1"
            )
        )

        key_cols = ["doc_id", "_version"]
        sketches_df = store(
            eligible_df.join(members_df, "doc_id", "left_semi")
            .select(*key_cols, "sketch")
            .distinct()
        )
        texts_df = store(
            with_document_key(docs)
            .join(sketches_df, key_cols)
            .dropDuplicates(key_cols)
            .select("doc_id", "sketch", "text")
        )

        tiles_df = _build_intra_block_tiles(
            members_df.join(large_groups_df, "leader", "left").fillna(1, ["blocks"])
        )
        components_df = connected_components(
            _find_duplicate_edges(tiles_df, texts_df, config), store
        )
        if not large_groups_df.isEmpty():
            tiles_df = _build_cross_block_tiles(
                store(
                    _flag_outside_largest_component(
                        members_df.join(large_groups_df, "leader"), components_df
                    )
                ),
                config,
            )
            components_df = connected_components(
                components_df.toDF("a", "b").union(
                    _find_duplicate_edges(tiles_df, texts_df, config)
                ),
                store,
            )

        doc_cols = [*key_cols, "n_shingles"]
        canonical_ids_df = with_group_totals(
            eligible_df.select(*doc_cols, "digest"), "digest", {"first": "min(doc_id)"}
        )
        assigned_df = _with_component(canonical_ids_df, "first", components_df).select(
            *doc_cols, "component"
        )
        ineligible_df = signatures_df.filter(f"NOT ({is_eligible})").select(
            *doc_cols, "doc_id"
        )
        output_exprs = [
            *doc_cols,
            "component AS component_id",
            "doc_id <=> component AS kept",
        ]
        return materialize(
            assigned_df.union(ineligible_df).selectExpr(*output_exprs), "components"
        )


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    ``component_id`` is the minimum ``doc_id`` in the connected component, and that document is the one kept.
    Null or blank texts never match. Edges connect ids, so rows with the same ``doc_id`` share their near
    duplicates. Rows with a null ``doc_id`` are excluded from matching: they have no component and are kept.
    """
    return _assign_components(docs, config).drop("_version")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the unmodified rows of ``docs`` that :func:`find_near_duplicates` keeps, deduplicated on ``KEY``."""
    duplicates_df = (
        _assign_components(docs, config)
        .filter("NOT kept")
        .selectExpr("doc_id AS _id", "_version")
    )
    return (
        with_document_key(docs)
        .join(duplicates_df, KEY, "left_anti")
        .dropDuplicates(KEY)
        .select("_row.*")
    )
