"""Near-duplicate document grouping using circulant MinHash, LSH banding, and exact Jaccard verification.

Large buckets are handled without generating all pairs, and no bucket is dropped:

1. Exact duplicates are represented by their smallest id.
2. Each bucket member is compared with the bucket's smallest id (the pivot). This resolves near-duplicate
   groups of any size with a linear number of comparisons.
3. A bucket that still spans several components may contain more edges. In small buckets, members of
   different components are compared pairwise. Members of large buckets, which usually have only one passage
   in common, go through the exact ``prefix_filter``; ``tiled_links`` compares the remaining candidates.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from studyframe.llm.components import connected_components, merge_components
from studyframe.llm.minhash import CirculantMinHash, shingle_overlap, shingle_sets
from studyframe.llm.prefix_filter import possible_partners
from studyframe.llm.tasks import apply_text_udf, broadcast_model
from studyframe.llm.tiled_links import spanning_links
from studyframe.operators.frames import aggregate, with_columns, lookup_join
from studyframe.workspace import materialize

_DIGEST = "unhex(sha2(text, 256))"
_CAN_LINK = "id IS NOT NULL AND size > 0"


@dataclass(frozen=True)
class SimilaritySettings:
    """Two texts match if their ``shingle_words``-word shingle sets have Jaccard similarity >= ``percent`` / 100.

    ``crowded_bucket`` is the size above which a bucket uses the large-bucket strategy. It does not affect recall.
    """

    shingle_words: int = 5
    percent: int = 75
    minhash: CirculantMinHash = CirculantMinHash()
    crowded_bucket: int = 32


def _compute_fingerprints(
    texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    minhash_bc = broadcast_model(similarity.minhash)
    width = similarity.shingle_words

    def to_list_array(matrix: np.ndarray) -> pa.Array:
        return pa.FixedSizeListArray.from_arrays(matrix.ravel(), matrix.shape[1])

    def fingerprint_batch(batch: pa.Array) -> dict:
        sets = shingle_sets(batch, width)
        signatures = minhash_bc.value.signatures(sets)
        return {
            "size": sets.lengths,
            "buckets": to_list_array(minhash_bc.value.buckets(signatures)),
            "sketch": to_list_array(minhash_bc.value.sketches(signatures)),
        }

    result = apply_text_udf(
        fingerprint_batch,
        "size BIGINT, buckets ARRAY<BIGINT>, sketch ARRAY<BIGINT>",
        "text",
    )
    return texts.select(
        "id", expr(f"{_DIGEST} AS digest"), result.alias("found")
    ).select("id", "digest", "found.*")


def _find_bucket_collisions(fingerprints_df: DataFrame) -> DataFrame:
    """Return the members of non-singleton buckets, with each bucket's ``pivot`` and size (``members``).

    Identical texts are deduplicated first, keeping the smallest id.
    """
    deduped_df = aggregate(
        fingerprints_df.where(_CAN_LINK),
        ["digest"],
        id="min(id)",
        buckets="first(buckets)",
    )
    exploded_df = deduped_df.selectExpr("id", "explode(buckets) AS bucket")
    buckets_df = aggregate(
        exploded_df, ["bucket"], pivot="min(id)", members="count(*)"
    ).where("members > 1")
    return lookup_join(exploded_df, buckets_df, ["bucket"], "inner")


def _get_candidates(
    texts: DataFrame, fingerprints_df: DataFrame, members: DataFrame
) -> DataFrame:
    """Return the text, size and sketch of each bucket member, deduplicated by id and text digest."""
    sketches_df = (
        fingerprints_df.drop("buckets").join(members, "id", "left_semi").distinct()
    )
    joined_df = texts.join(sketches_df.hint("shuffle_hash"), "id").where(
        f"digest = {_DIGEST}"
    )
    return joined_df.dropDuplicates(["id", "digest"]).drop("digest")


def _alias_for_pair_side(df: DataFrame, end: str) -> DataFrame:
    """Alias an id-keyed table for the ``low`` or ``high`` side of a pair. Only the low (pivot) side can be skewed."""
    return df.toDF(end, *(f"{end}_{name}" for name in df.columns[1:]))


def _plausible(
    pairs: DataFrame, candidates: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Deduplicate pairs and prefilter them by set size and sketch distance, so that fewer texts are shuffled."""
    minhash = similarity.minhash
    percent = similarity.percent
    xor_exprs = [
        f"(low_sketch[{word}] ^ high_sketch[{word}])"
        for word in range(minhash.sketch_words)
    ]
    distance_expr = " + ".join(
        f"bit_count(({x} | ({x} >> 1) | ({x} >> 2) | ({x} >> 3)) & {0x1111_1111_1111_1111})"
        for x in xor_exprs
    )
    sketches_df = candidates.select("id", "size", "sketch")
    return (
        lookup_join(
            pairs.distinct(), _alias_for_pair_side(sketches_df, "low"), ["low"], "inner"
        )
        .join(_alias_for_pair_side(sketches_df, "high"), "high")
        .where(
            f"100 * least(low_size, high_size) >= {percent} * greatest(low_size, high_size)"
        )
        .where(f"{distance_expr} <= {minhash.tolerated_differences(percent / 100)}")
        .select("low", "high")
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity meets the threshold."""
    compute_overlap = partial(shingle_overlap, width=similarity.shingle_words)
    overlap = apply_text_udf(
        compute_overlap, "intersection BIGINT, union BIGINT", "low_text", "high_text"
    )
    for end in ("high", "low"):
        pairs = lookup_join(pairs, _alias_for_pair_side(texts, end), [end], "inner")
    overlap_df = pairs.select("low", "high", overlap.alias("overlap"))
    return overlap_df.where(
        f"100 * overlap.intersection >= {similarity.percent} * overlap.union"
    ).drop("overlap")


def _find_unresolved_members(members: DataFrame, components_df: DataFrame) -> DataFrame:
    """Return non-pivot members with their ``component``, for buckets where they span multiple components."""
    df = with_columns(
        members.where("id <> pivot").join(components_df, "id", "left"),
        component="coalesce(component, id)",
    )
    unresolved_df = (
        aggregate(df, ["bucket"], mixed="min(component) <> max(component)")
        .where("mixed")
        .select("bucket")
    )
    return lookup_join(df, unresolved_df, ["bucket"], "left_semi").drop("pivot")


def _pairs_in_small_buckets(members: DataFrame) -> DataFrame:
    low_df = members.selectExpr("bucket", "id AS low", "component AS low_component")
    high_df = members.selectExpr("bucket", "id AS high", "component AS high_component")
    return (
        low_df.join(high_df, "bucket")
        .where("low < high AND low_component <> high_component")
        .select("low", "high")
    )


def _links_in_large_buckets(
    members: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame | None:
    """Return edges connecting all mergeable components of ``members``, or None if there are no candidate pairs."""
    if members.isEmpty():
        return None
    similarity_args = similarity.shingle_words, similarity.percent
    docs_df = materialize(
        texts.join(aggregate(members, ["id"], component="min(component)"), "id"),
        "crowded-texts",
    )
    partners_df = materialize(
        possible_partners(docs_df, *similarity_args), "possible-partners"
    )
    return (
        None
        if partners_df.isEmpty()
        else spanning_links(partners_df, docs_df.drop("component"), *similarity_args)
    )


def _find_components(
    texts: DataFrame, fingerprints_df: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Compute the connected components of the similarity graph over distinct texts."""
    members = materialize(_find_bucket_collisions(fingerprints_df), "shared-buckets")
    candidates = materialize(
        _get_candidates(texts, fingerprints_df, members), "candidate-texts"
    )
    texts = candidates.select("id", "text")

    def find_edges(pairs: DataFrame) -> DataFrame:
        return _verify_pairs(
            _plausible(pairs, candidates, similarity), texts, similarity
        )

    components_df = connected_components(
        find_edges(
            members.where("id <> pivot").selectExpr("pivot AS low", "id AS high")
        )
    )
    unresolved_df = materialize(
        _find_unresolved_members(members, components_df), "unsettled-buckets"
    )
    if unresolved_df.isEmpty():
        return components_df
    is_large_bucket = col("members") > similarity.crowded_bucket
    small_edges_df = find_edges(
        _pairs_in_small_buckets(unresolved_df.where(~is_large_bucket))
    )
    large_edges_df = _links_in_large_buckets(
        unresolved_df.where(is_large_bucket), texts, similarity
    )
    edges_df = materialize(
        (
            small_edges_df
            if large_edges_df is None
            else small_edges_df.union(large_edges_df)
        ),
        "links",
    )
    return (
        components_df
        if edges_df.isEmpty()
        else merge_components(components_df, edges_df)
    )


def near_duplicate_groups(
    documents: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    similarity: SimilaritySettings = SimilaritySettings(),
) -> DataFrame:
    """Return each row's id with ``n_shingles``, ``component_id`` (the smallest id in its component) and ``kept``.

    Texts are split on ASCII whitespace and ASCII-lowercased. A text shorter than one shingle counts as a single
    shingle. Rows with a null id, null text or no words never match and are always kept. Duplicate rows are
    preserved; different texts that share an id can cause their groups to merge. Other columns are
    not read.
    """
    texts = documents.select(
        col(id_col).alias("id"), col(text_col).cast("string").alias("text")
    )
    fingerprints_df = materialize(
        _compute_fingerprints(texts, similarity), "fingerprints"
    )
    digests_df = fingerprints_df.selectExpr(
        "id AS own", "size", f"IF({_CAN_LINK}, digest, NULL) AS digest"
    )
    min_ids_df = aggregate(
        digests_df.where("digest IS NOT NULL"), ["digest"], id="min(own)"
    )
    components_df = _find_components(texts, fingerprints_df, similarity)
    groups_df = min_ids_df.join(components_df, "id", "left").selectExpr(
        "digest", "coalesce(component, id) AS component"
    )
    component = coalesce("component", "own")
    return lookup_join(digests_df, groups_df, ["digest"]).select(
        col("own").alias(id_col),
        col("size").alias("n_shingles"),
        component.alias("component_id"),
        component.eqNullSafe(col("own")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, *, id_col: str = "doc_id", **options
) -> DataFrame:
    """Return one row per id kept by ``near_duplicate_groups``, plus rows with a null id, preserving all columns."""
    kept_ids_df = (
        near_duplicate_groups(documents, id_col=id_col, **options)
        .where("kept")
        .select(id_col)
    )
    matched_df = documents.join(
        kept_ids_df.hint("shuffle_hash"),
        documents[id_col] == kept_ids_df[id_col],
        "left_semi",
    )
    return matched_df.dropDuplicates([id_col]).union(
        documents.where(col(id_col).isNull())
    )
