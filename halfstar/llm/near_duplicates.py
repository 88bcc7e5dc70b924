"""Cluster near-duplicate documents using ProbMinHash, LSH banding and exact verification.

Exact duplicates collapse into one node. Nodes whose signatures match in a band share a bucket, and
the clusters are the connected components of all same-bucket pairs that meet the similarity
threshold. Those pairs are never materialized:

1. A bucket's smallest node is its pivot, and buckets with the same pivot form a *candidate group*.
   This reduces the many overlapping buckets of a duplicate cluster to a few groups.
2. Each node is compared with the pivots of its groups, which connects nearly every cluster.
3. Nodes in groups that still span multiple clusters are regrouped by their rarest shingles
   (see ``prefix_filter``). This prunes texts that only share boilerplate or a template.
4. Those groups are split into tiles of bounded size, and each tile emits only the edges that merge
   two of its clusters. No group is truncated, so no edge is lost.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    desc,
    explode,
    first,
    inline,
    isnull,
    length,
    monotonically_increasing_id,
    octet_length,
    size,
    struct,
)

from halfstar.llm import arrays
from halfstar.llm.batches import (
    build_list_array,
    map_groups,
    make_text_udf,
    to_utf8_bytes,
)
from halfstar.llm.components import LINKS, connected_components, with_roots
from halfstar.llm.prefix_filter import compute_slack_budget, circles_of, tiles_of
from halfstar.llm.probminhash import Shingles, probability_jaccard
from halfstar.llm.tables import stage, text_key, pack_row, unpack_row_with_fields
from halfstar.llm.texts import Texts
from halfstar.operators.lookup import attach
from halfstar.storage.scratch import discard
from halfstar.storage.sized import BYTES_PER_VALUE, Sized

# Floating-point tolerances for the exact similarity and for the upper bounds used to prune pairs.
EXACT_SLACK, BOUND_SLACK = 1e-9, 1e-3


@dataclass(frozen=True)
class SimilarityConfig:
    """The similarity threshold and LSH parameters for near-duplicate detection.

    The false negative rate for a pair is ``(1 - similarity ** band_size) ** n_bands``. With the
    defaults, that is 6 in 100,000 at the threshold and 3 in 100 billion at a similarity of 0.9.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 32
    band_size: int = 6

    def buckets(self, texts: Texts) -> pa.Array:
        """Return each text's LSH bucket keys, one hash per signature band."""
        n_registers = self.n_bands * self.band_size
        registers = Shingles.of(texts, self.shingle_words).signatures(n_registers)
        registers += np.arange(n_registers, dtype=np.uint64) * arrays.GOLDEN_RATIO
        bands = arrays.mix64(registers).reshape(-1, self.band_size).sum(axis=1)
        return build_list_array(
            np.arange(len(texts) + 1) * self.n_bands, bands.view(np.int64)
        )

    def holds(self, texts: Texts, other_texts: pa.Array) -> np.ndarray:
        """Return whether each row-aligned pair of texts meets the similarity threshold."""
        left = Shingles.of(texts, self.shingle_words)
        right = Shingles.of(Texts.of(other_texts), self.shingle_words)
        scores = [
            probability_jaccard(left[row], right[row]) for row in range(len(texts))
        ]
        return np.array(scores) >= self.threshold - EXACT_SLACK

    def weighted_sets(self, texts: Texts) -> dict:
        """Return the distinct shingles of each text and their weights."""
        shingles = Shingles.of(texts, self.shingle_words)
        columns = {
            "shingle": shingles.hashes.view(np.int64),
            "weight": shingles.weights,
        }
        return {
            name: build_list_array(shingles.offsets, values)
            for name, values in columns.items()
        }

    def link_tile(self, tile: pa.Table) -> dict:
        """Return a spanning forest of edges between clusters with near duplicates in this tile."""
        hashes, weights = (
            tile[name].combine_chunks() for name in ("shingle", "weight")
        )
        offsets = arrays.sizes_to_offsets(hashes.value_lengths().to_numpy())
        shingles = Shingles(
            hashes.flatten().to_numpy(), weights.flatten().to_numpy(), offsets
        )
        is_candidate = shingles.similarity_ceilings() >= self.threshold - BOUND_SLACK
        cluster_ids = tile["root"].to_numpy().copy()
        edges = []
        for i in range(len(cluster_ids)):
            for j in np.flatnonzero(
                is_candidate[i, :i] & (cluster_ids[:i] != cluster_ids[i])
            ):
                if cluster_ids[i] == cluster_ids[j]:
                    continue
                score = probability_jaccard(shingles[i], shingles[j])
                if score >= self.threshold - EXACT_SLACK:
                    edges.append((cluster_ids[i], cluster_ids[j]))
                    cluster_ids[cluster_ids == cluster_ids[i]] = cluster_ids[j]
        nodes, roots = np.array(edges, np.int64).reshape(-1, 2).T
        return {"node": nodes, "root": roots}


def classify_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``class_id``, the smallest ``doc_id`` in each document's cluster, and ``class_size``.

    A cluster contains all rows transitively connected by near-duplicate pairs. Case and whitespace
    are ignored. Texts shorter than one shingle match only if all their words match, so null, empty
    and blank texts form one cluster. Repeated rows count as exact duplicates. A cluster whose ids
    are all null gets a null id. Texts are never truncated, empty input returns no rows, and
    existing columns with the same name as an output column are overwritten.
    """
    clusters = _assign_duplicate_classes(docs, similarity).select(
        "digest", "class_id", "class_size"
    )
    keyed = docs.select(pack_row(), "doc_id", text_key().alias("digest"))
    joined = attach(keyed, {"digest": clusters})
    return unpack_row_with_fields(joined, struct("class_id", "class_size"))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per ``classify_near_duplicates`` cluster, one with the smallest id."""
    canonical = _assign_duplicate_classes(docs, similarity).rows.filter("leads")
    canonical = canonical.select(
        "digest", struct(col("class_id").alias("doc_id")).alias("id")
    )
    keyed = docs.select(
        pack_row(), text_key().alias("digest"), struct("doc_id").alias("id")
    )
    return (
        keyed.dropDuplicates(["digest", "id"])
        .join(canonical, ["digest", "id"])
        .select("row.*")
    )


def _assign_duplicate_classes(docs: DataFrame, similarity: SimilarityConfig) -> Sized:
    """Return ``digest``, ``class_id``, ``class_size`` and ``leads`` for each distinct text."""
    docs = docs.select("doc_id", text_key().alias("digest"), "text")
    hashed = docs.withColumn(
        "buckets", make_text_udf(similarity.buckets, "array<bigint>")("text")
    )
    distinct_texts = hashed.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        count("*").alias("copies"),
        first("buckets").alias("buckets"),
    )
    # Materialize the nondeterministic node ids so that task retries cannot change them.
    nodes = stage(distinct_texts.withColumn("node", monotonically_increasing_id()))

    members = _build_candidate_groups(nodes.rows)
    node_texts = _get_node_texts(
        docs, nodes.rows.join(members.rows, "node", "left_semi")
    )
    roots = connected_components(
        _find_pivot_links(members.rows, node_texts, similarity)
    )
    unresolved = _get_unresolved_sets(
        with_roots(members.rows, roots), node_texts, similarity
    )
    if unresolved.n_rows:
        roots = _merge_remaining_links(unresolved.rows, roots, similarity)

    labeled_nodes = with_roots(nodes.rows.drop("buckets"), roots)
    cluster_stats = stage(
        labeled_nodes.groupBy("root").agg(
            F.min(struct(isnull("doc_id"), "doc_id", "digest")).alias("first"),
            F.sum("copies").alias("class_size"),
        )
    )
    clusters = stage(
        attach(labeled_nodes, {"root": cluster_stats}).select(
            "digest",
            col("first.doc_id").alias("class_id"),
            "class_size",
            (col("digest") == col("first.digest")).alias("leads"),
        )
    )
    for table in (nodes, members, node_texts, unresolved, cluster_stats):
        discard(table)
    return clusters


def _build_candidate_groups(nodes: DataFrame) -> Sized:
    """Pair each ``node`` with the ``pivot`` of every bucket it shares with another node."""
    entries = nodes.select("node", explode("buckets").alias("bucket"))
    sizes = entries.groupBy("bucket").agg(
        F.min("node").alias("pivot"), count("*").alias("size")
    )
    pivots = stage(sizes.filter("size > 1").drop("size"))
    members = stage(
        attach(entries, {"bucket": pivots}).select("pivot", "node").dropna().distinct()
    )
    discard(pivots)
    return members


def _get_node_texts(docs: DataFrame, nodes: DataFrame) -> Sized:
    """Return each node's ``text``. The join key includes the id to avoid skew from duplicates."""
    join_keys = "digest", struct("doc_id").alias("id")
    texts = docs.select(*join_keys, to_utf8_bytes().cast("string").alias("text"))
    joined = texts.join(nodes.select(*join_keys, "node"), ["digest", "id"]).select(
        "node", "text"
    )
    return stage(
        joined.dropDuplicates(["node"]).withColumn("n_bytes", octet_length("text"))
    )


def _find_pivot_links(
    members: DataFrame, node_texts: Sized, similarity: SimilarityConfig
) -> DataFrame:
    pairs = members.filter("node != pivot").select("node", col("pivot").alias("root"))
    pivots = node_texts.select(col("node").alias("root"), col("text").alias("partner"))
    texts = attach(
        pairs.join(node_texts.rows.drop("n_bytes"), "node"),
        {"root": pivots},
        like=pairs,
    )
    return texts.filter(
        make_text_udf(similarity.holds, "boolean")("text", to_utf8_bytes("partner"))
    )


def _get_unresolved_sets(
    members: DataFrame, node_texts: Sized, similarity: SimilarityConfig
) -> Sized:
    """Return the weighted sets in groups that span multiple clusters and have unchecked pairs."""
    is_mixed = (count("*") > 2) & (F.min("root") != F.max("root"))
    groups = stage(
        members.groupBy("pivot").agg(is_mixed.alias("mixed")).filter("mixed")
    )
    nodes = (
        attach(members, {"pivot": groups})
        .filter("mixed")
        .select("node", "root")
        .distinct()
    )
    shingle_udf = make_text_udf(
        similarity.weighted_sets, "shingle array<bigint>, weight array<double>"
    )
    shingle_sets = nodes.join(node_texts.rows, "node").withColumn(
        "set", shingle_udf("text")
    )
    unresolved = stage(shingle_sets.select("node", "root", "set.*"))
    discard(groups)
    return unresolved


def _merge_remaining_links(
    sets: DataFrame, roots: Sized, similarity: SimilarityConfig
) -> Sized:
    """Return the connected components after adding all edges between these shingle sets.

    Only shingles that occur in at least two clusters can produce a new edge.
    """
    n_bytes = (size("shingle").cast("long") * 2 * BYTES_PER_VALUE).alias("n_bytes")
    entries = sets.select(
        "node", "root", n_bytes, inline(arrays_zip("shingle", "weight"))
    )
    shingle_stats = entries.groupBy("shingle").agg(
        length(F.bin(count("*"))).alias("frequency"),
        (F.min("root") != F.max("root")).alias("spread"),
    )
    shingle_stats = stage(shingle_stats.filter("spread"))
    budget = compute_slack_budget(similarity.threshold)
    suffix_window = Window.partitionBy("node").orderBy(desc("frequency"), "shingle")
    postings = stage(
        attach(entries, {"shingle": shingle_stats})
        .filter("spread")
        .withColumn("slack", 1 / F.sum("weight").over(suffix_window) - 1)
        .filter(col("slack") <= budget)
        .select("node", "n_bytes", "shingle", "slack")
    )
    groups = circles_of(postings.rows, budget)
    tiles = tiles_of(with_roots(groups.rows, roots), budget)
    if tiles.n_rows:
        tiles_with_sets = tiles.rows.join(sets.drop("root"), "node")
        edges = map_groups(tiles_with_sets, "tile", similarity.link_tile, LINKS)
        roots = connected_components(edges.union(roots.rows))
    for table in (shingle_stats, postings, groups, tiles):
        discard(table)
    return roots
