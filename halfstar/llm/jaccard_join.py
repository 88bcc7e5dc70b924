"""An exact Jaccard join of documents on word n-grams, by vertical partitioning (Rong et al. 2017).

1. Equal sets count as one node. A set that shares no mark with another (see ``ShingleSets.marks``)
   has no link, and its shingles never leave their task.
2. The other sets' shingles get one order, the rarest first, which is cut into *fragments*: one for
   each doubling of their frequency. A set's part of a fragment is a *segment*.
3. The overlap of two sets is counted for each fragment on its own, and summed for the pair.

Pairs are listed only between each set and the pivots of its circles (see ``prefix_filter``), which
joins up nearly every family of copies. The remaining pairs are counted and summed within tiles of
bounded size, and a tile returns just enough links to connect its classes. Nothing is capped.

To count links, every pair that can link is compared in a tile, which returns a number for each set.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    when,
    xxhash64,
)

from halfstar.llm import arrays
from halfstar.llm.batches import build_list_array, map_groups, make_text_udf
from halfstar.llm.components import (
    LINKS,
    connected_components,
    local_connected_components,
    with_roots,
)
from halfstar.llm.prefix_filter import (
    compute_slack_budget,
    circles_of,
    build_counting_tiles,
    owned_pair_mask,
    tiles_of,
)
from halfstar.llm.shingle_sets import ShingleSets, accumulate_overlaps
from halfstar.llm.tables import document_key, stage
from halfstar.llm.texts import Texts
from halfstar.operators.bloom import bloom_inner_join
from halfstar.operators.lookup import attach
from halfstar.operators.skew import ROUTE, find_hot_keys
from halfstar.storage.scratch import discard
from halfstar.storage.sized import BYTES_PER_VALUE, Sized

LAST_FRAGMENT = 64


@dataclass(frozen=True)
class JaccardConfig:
    """Two sets of shingles link if their intersection has ``min_percent`` of their union."""

    shingle_words: int = 3
    min_percent: int = 90

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the threshold must be a positive percent"
            )

    @property
    def budget(self) -> float:
        """The most slack that two linked sets can have together."""
        return compute_slack_budget(self.min_percent / 100)

    def links(self, overlap, sizes):
        """Whether sets link that have these ``sizes`` together. It takes columns or arrays."""
        return overlap * (100 + self.min_percent) >= sizes * self.min_percent

    def describe(self, texts: Texts) -> dict:
        """The size, the digest and the marks of each text's set."""
        sets = ShingleSets.of(texts, self.shingle_words)
        return {
            "size": sets.sizes,
            "digest": sets.digests(),
            "marks": sets.marks(self.min_percent),
        }

    def shingles(self, texts: Texts) -> pa.Array:
        """Each text's set."""
        sets = ShingleSets.of(texts, self.shingle_words)
        return build_list_array(sets.offsets, sets.hashes.view(np.int64))

    def link_tile(self, segments: pa.Table) -> dict:
        """Enough links between the classes of a tile to connect all its linked sets."""
        sets, linked = self._compare(segments)
        roots = sets["root"].to_numpy()
        return local_connected_components(
            roots[np.stack((linked & (roots[:, None] != roots)).nonzero())]
        )

    def count_tile(self, segments: pa.Table) -> dict:
        """For each set, the rows that it links with by the pairs that are this tile's."""
        sets, linked = self._compare(segments)
        linked &= owned_pair_mask(sets, self.budget)
        return {
            "digest": sets["digest"],
            "n": (linked | linked.T) @ sets["copies"].to_numpy(),
        }

    def _compare(self, segments: pa.Table) -> tuple[pa.Table, np.ndarray]:
        """A row for each set of a tile, and whether the sets ``[earlier, later]`` link."""
        _, rows, sets = np.unique(
            segments["node"], return_index=True, return_inverse=True
        )
        overlaps = np.zeros((len(rows), len(rows)), np.int64)
        fragments = segments["fragment"]
        for fragment in np.unique(fragments):
            own = np.flatnonzero(np.equal(fragments, fragment))
            shingles = segments["shingles"].take(own).combine_chunks()
            owners = sets[own][
                arrays.sizes_to_segment_ids(shingles.value_lengths().to_numpy())
            ]
            accumulate_overlaps(overlaps, owners, shingles.flatten().to_numpy())
        sizes = segments["size"].to_numpy()[rows]
        linked = np.triu(self.links(overlaps, np.add.outer(sizes, sizes)), 1)
        return segments.drop_columns("shingles").take(rows), linked


def jaccard_components(
    docs: DataFrame, jaccard: JaccardConfig = JaccardConfig(), count_links: bool = False
) -> DataFrame:
    """For each row its ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size``.

    A component holds the rows that chains of links connect, and is named by its smallest id; by
    null only if it has no other. Other columns are neither read nor returned. A text with too few
    words for a shingle has one, made of them all. A null, empty or blank text has none and links
    with nothing. Repeated rows are copies of each other, texts of any length are read whole, and an
    empty table gives no rows. Shingles are told apart by 64-bit hashes.

    ``count_links`` adds ``n_links``: the number of other rows that a row links with directly. Equal
    sets are counted together and no pair is shuffled, but a family of different near copies then
    takes time in the square of its size.
    """
    keyed = docs.select("doc_id", document_key().alias("doc"), "text")
    describe = make_text_udf(
        jaccard.describe, "size bigint, digest binary, marks array<bigint>"
    )
    described = keyed.withColumn("set", describe("text"))
    marked = stage(described.select("doc_id", "doc", "set.*"))
    nodes = _find_candidate_sets(marked.rows)
    sets = stage(marked.rows.drop("doc", "marks"))
    discard(marked)

    segments = _build_segments(keyed, nodes, jaccard)
    circles = _build_candidate_groups(segments, jaccard)
    roots = _cluster_sets(circles, segments, jaccard)
    rooted = stage(with_roots(nodes.rows, roots).select("digest", "root"))
    rows, counts = sets.rows, []
    if count_links:
        n_links = _count_links(sets, nodes, circles, segments, jaccard)
        rows = attach(rows, {"digest": n_links}).fillna({"n_links": 0})
        counts = ["n_links"]
    for table in (nodes, segments, circles):
        discard(table)

    label = coalesce(col("root").cast("string"), F.hex("digest"))
    labelled = attach(rows, {"digest": rooted}, like=sets.rows)
    labelled = stage(
        labelled.select("doc_id", "size", label.alias("label"), *counts)
    ).rows
    totals = labelled.groupBy("label").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("n")
    )
    return attach(labelled, {"label": stage(totals.filter("n > 1"))}).select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("first", "doc_id").alias("component_id"),
        coalesce("n", lit(1)).alias("component_size"),
        *counts,
    )


def _find_candidate_sets(sets: DataFrame) -> Sized:
    """A numbered ``node``, and one ``doc``, for the ``digest`` of each set that may have a link."""
    entries = sets.select("doc", "digest", explode("marks").alias("mark"))
    differ = F.min(xxhash64("digest")) != F.max(xxhash64("digest"))
    marks = stage(entries.groupBy("mark").agg(differ.alias("shared")).filter("shared"))
    found = (
        bloom_inner_join(entries, "mark", marks)
        .groupBy("digest")
        .agg(F.min("doc").alias("doc"))
    )
    # The numbers are only read back from storage, so a repeated task can't change them.
    nodes = stage(found.withColumn("node", monotonically_increasing_id()))
    discard(marks)
    return nodes


def _build_segments(docs: DataFrame, nodes: Sized, jaccard: JaccardConfig) -> Sized:
    """The sorted ``shingles`` of each ``node`` and ``fragment``, but for those that no other has.

    ``size`` is that of the whole set, and ``rest`` counts its shingles from this fragment on.
    """
    texts = bloom_inner_join(docs, "doc", nodes.select("doc", "node")).dropDuplicates(
        ["node"]
    )
    shingles = make_text_udf(jaccard.shingles, "array<bigint>")("text").alias(
        "shingles"
    )
    sets = stage(texts.select("node", shingles))
    size = F.size("shingles").cast("long").alias("size")
    entries = sets.rows.select("node", size, explode("shingles").alias("shingle"))

    own = Window.partitionBy("node")
    segments = stage(
        _assign_fragments(entries)
        .repartition("node")
        .groupBy("node", "size", "fragment")
        .agg(sort_array(collect_list("shingle")).alias("shingles"))
        .withColumn(
            "rest", F.sum(F.size("shingles")).over(own.orderBy(desc("fragment")))
        )
        .withColumn("n_shared", F.max("rest").over(own))
        .filter(100 * col("n_shared") >= jaccard.min_percent * col("size"))
    )
    discard(sets)
    return segments


def _assign_fragments(entries: DataFrame) -> DataFrame:
    """The entries whose shingle is shared, with its ``fragment``, in the shuffle that counts them.

    A shingle that is too common for one task is dealt to many, and belongs to the last fragment.
    """
    hot = find_hot_keys(entries, ["shingle"])
    routed = hot.route(entries) if hot else entries.withColumn(ROUTE, col("shingle"))
    count = F.count("*").over(Window.partitionBy(ROUTE))
    fragment = when(col(ROUTE) == col("shingle"), length(F.bin(count)) - 1)
    return routed.withColumn("fragment", fragment.otherwise(LAST_FRAGMENT)).filter(
        "fragment > 0"
    )


def _build_candidate_groups(segments: Sized, jaccard: JaccardConfig) -> Sized:
    budget = jaccard.budget
    in_prefix = greatest(col("rest") - ceil(col("size") / (1 + budget)) + 1, lit(0))
    prefix = posexplode(F.slice("shingles", 1, in_prefix.cast("int"))).alias(
        "place", "shingle"
    )
    postings = segments.rows.select("*", prefix).select(
        "node",
        "shingle",
        (col("size") / (col("rest") - col("place")) - 1).alias("slack"),
        (col("n_shared") * BYTES_PER_VALUE).alias("n_bytes"),
    )
    return circles_of(postings, budget)


def _cluster_sets(circles: Sized, segments: Sized, jaccard: JaccardConfig) -> Sized:
    """The ``connected_components`` of all links between the sets."""
    members = circles.rows.filter("node != pivot")
    roots = connected_components(
        _find_pivot_links(members.select("node", "pivot"), segments, jaccard)
    )

    tiles = tiles_of(with_roots(members, roots), jaccard.budget)
    if tiles.n_rows:
        filled = tiles.rows.join(segments.rows.drop("rest", "n_shared"), "node")
        links = map_groups(filled, "tile", jaccard.link_tile, LINKS)
        roots = connected_components(links.union(roots.rows))
    discard(tiles)
    return roots


def _count_links(
    sets: Sized, nodes: Sized, circles: Sized, segments: Sized, jaccard: JaccardConfig
) -> Sized:
    """The ``n_links`` of the rows with each ``digest``, unless they have none."""
    filled = sets.rows.filter("digest IS NOT NULL")
    copies = stage(filled.groupBy("digest").agg(F.count("*").alias("copies")))
    weighted = nodes.rows.select("digest", "node").join(copies.rows, "digest")
    tiles = build_counting_tiles(circles.rows, jaccard.budget)
    placed = tiles.rows.join(weighted, "node").join(
        segments.rows.drop("rest", "n_shared"), "node"
    )

    near = map_groups(placed, "tile", jaccard.count_tile, "digest binary, n bigint")
    parts = near.unionByName(
        copies.rows.selectExpr("digest", "copies - 1 AS n")
    ).filter("n > 0")
    counts = stage(parts.groupBy("digest").agg(F.sum("n").alias("n_links")))
    for table in (copies, tiles):
        discard(table)
    return counts


def _find_pivot_links(
    pairs: DataFrame, segments: Sized, jaccard: JaccardConfig
) -> DataFrame:
    names = {"node": "pivot", "size": "pivot_size", "shingles": "pivot_shingles"}
    ours = segments.rows.select(*names, "fragment")
    theirs = segments.derive(ours.withColumnsRenamed(names))
    partial_overlap = array_size(array_intersect("shingles", "pivot_shingles"))
    return (
        attach(pairs.join(ours, "node"), {("pivot", "fragment"): theirs})
        .groupBy("node", col("pivot").alias("root"))
        .agg(
            F.sum(partial_overlap).alias("overlap"),
            expr("max(size + pivot_size) AS sizes"),
        )
        .filter(jaccard.links(col("overlap"), col("sizes")))
    )
