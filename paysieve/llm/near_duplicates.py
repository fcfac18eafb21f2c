"""A Jaccard similarity self-join on word shingles: candidates from an LSH forest, then exact verification.

Document pairs are never materialised as rows. Identical texts are deduplicated first. Texts that share a trie node
are packed into tiles of bounded size, with similar texts co-located, and two tiles are compared if they share a node.
Each comparison verifies its candidates as one matrix product and emits only link counts and a spanning forest. This
splits a huge cluster of near-duplicates into many small comparisons, and each text is shuffled once per tile pair
instead of once per document pair.

Counting the links in such a cluster requires comparing all pairs of its tiles. Deduplication needs only the connected
components, so it compares adjacent tiles first, then runs extra comparisons only for texts that remain disconnected.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.llm import arrays
from paysieve.llm.frames import (
    Store,
    apply_arrow_udf,
    stored,
    text_digest,
    unique_column_name,
    with_fields,
    with_lookup,
    workspace,
)
from paysieve.llm.lsh_forest import LABEL_BYTES, Forest
from paysieve.operators.components import connected_components, find_component_roots
from paysieve.operators.ordered import with_running_aggregates

_TILE_TEXTS = 512
# Each text uses one slot of a tile's capacity, plus one more per this many bytes.
_PLACE_BYTES = 8192
_MATRIX_CELLS = 1 << 22


def similarity_join(
    docs: DataFrame, forest: Forest = Forest(), tile_texts: int = _TILE_TEXTS
) -> DataFrame:
    """Link the rows (``doc_id``, ``text``) whose shingle sets have a Jaccard similarity at or above the threshold.

    Texts are split on ASCII whitespace, with A-Z lower-cased. Adds ``n_links``, the number of other rows linked to
    the row, including exact duplicates; ``class_id``, the minimum ``doc_id`` in its cluster (connected component);
    and ``copy_of``, the minimum ``doc_id`` with identical text. There are no false positives; ``forest.recall``
    bounds the probability of missing a link.

    A text that is null or has no words has no links and forms its own cluster. Repeated rows count as exact
    duplicates. Rows with null ids are linked and counted, but ``class_id`` is null only if the cluster has no other
    id. Empty input gives empty output.
    """

    def add_cluster_columns(df: DataFrame, lookup_row: Column) -> DataFrame:
        ids = {
            name: F.coalesce(lookup_row[name], "doc_id")
            for name in ("class_id", "copy_of")
        }
        return df.withColumns(
            {"n_links": F.coalesce(lookup_row["n_links"], F.lit(0)), **ids}
        )

    return with_lookup(
        docs,
        text_digest("text"),
        _find_linked_texts(docs, forest, tile_texts, all_links=True),
        add_cluster_columns,
    )


def drop_near_duplicates(
    docs: DataFrame, forest: Forest = Forest(), tile_texts: int = _TILE_TEXTS
) -> DataFrame:
    """Keep the row with the minimum ``doc_id``, unchanged, from each :func:`similarity_join` cluster.

    Ties between texts with that id go to the smallest digest. Rows with the same id and text are deduplicated to
    one arbitrary row, even if the text has no words.
    """
    digest_col = unique_column_name(docs, "_digest")

    def deduplicate(df: DataFrame, lookup_row: Column) -> DataFrame:
        is_canonical = lookup_row.isNull() | (
            lookup_row["leads"] & F.col("doc_id").eqNullSafe(lookup_row["class_id"])
        )
        return df.filter(is_canonical).dropDuplicates([digest_col, "doc_id"])

    linked = _find_linked_texts(docs, forest, tile_texts, all_links=False)
    return with_lookup(
        docs.withColumn(digest_col, text_digest("text")),
        digest_col,
        linked,
        deduplicate,
    ).drop(digest_col)


def _find_linked_texts(
    docs: DataFrame, forest: Forest, tile_texts: int, all_links: bool
) -> DataFrame:
    """Return one row per distinct text with at least one link. ``leads`` marks each cluster's canonical text.

    Clusters are always complete, but ``n_links`` is complete only when ``all_links`` is true.
    """
    with workspace(docs.sparkSession) as store:
        texts = store(_compute_signatures(docs, forest), "texts")
        members = store(_find_shared_nodes(texts, forest, store), "members")
        tiles = store(_assign_tiles(texts, members, tile_texts, store), "tiles")
        node_tiles = store(
            members.join(tiles, "lot").groupBy("node", "tile").count(), "visits"
        )
        candidates = _fetch_candidate_texts(docs, texts, tiles, store)

        tile_pairs = store(
            (
                _pair_tiles_by_node(node_tiles, node_tiles)
                if all_links
                else _pair_adjacent_tiles(node_tiles)
            ),
            "meetings",
        )
        links = store(_verify_candidates(candidates, tile_pairs, forest), "links")
        components = _find_components(links)
        if not all_links:
            disconnected = _find_disconnected_from_anchor(
                members, texts, components, store
            ).join(tiles, "lot")
            extra_pairs = store(
                _pair_tiles_by_node(node_tiles, disconnected).subtract(tile_pairs),
                "meetings",
            )
            if not extra_pairs.isEmpty():
                links = links.union(
                    store(_verify_candidates(candidates, extra_pairs, forest), "links")
                )
                components = _find_components(links)

        link_counts = links.groupBy("text_no").agg(F.sum("links").alias("links"))
        linked = texts.join(link_counts, "text_no", "left").join(
            components, "text_no", "left"
        )
        linked = linked.select(
            "digest",
            "copy_of",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "text_no").alias("component"),
        )
        linked = store(linked.filter("n_links > 0"), "linked")
        sort_key = F.struct(F.isnull("copy_of"), "copy_of", "digest")
        canonical_texts = store(
            linked.groupBy("component").agg(F.min(sort_key).alias("leader")), "leaders"
        )
        clusters = linked.join(canonical_texts, "component").selectExpr(
            "digest",
            "n_links",
            "copy_of",
            "leader.copy_of AS class_id",
            "leader.digest = digest AS leads",
        )
        return stored(clusters, "similarity-classes")


def _compute_signatures(docs: DataFrame, forest: Forest) -> DataFrame:
    """Compute a signature for each distinct text with at least one word.

    ``text_no`` is a unique id; ``lot`` is a hash used only for partitioning.
    """
    signature = apply_arrow_udf(forest.signatures, "binary", "text")
    signatures_df = with_fields(
        docs.select("doc_id", "text"), signature, lambda value: {"signature": value}
    )
    by_text = signatures_df.filter(F.length("signature") > 0).groupBy(
        text_digest("text").alias("digest")
    )
    texts = by_text.agg(
        F.min("doc_id").alias("copy_of"),
        F.count("*").alias("copies"),
        F.first(1 + F.floor(F.octet_length("text") / _PLACE_BYTES)).alias("places"),
        F.first("signature").alias("signature"),
    )
    return texts.withColumns(
        {"text_no": F.monotonically_increasing_id(), "lot": F.xxhash64("digest")}
    )


def _find_shared_nodes(texts: DataFrame, forest: Forest, store: Store) -> DataFrame:
    """Return (node, lot, anchor) for the trie nodes at each tree's final prefix length that hold two or more texts."""
    prefixes = [
        F.xxhash64(
            F.lit(tree),
            F.substring(
                "signature", 1 + LABEL_BYTES * tree * forest.depth, LABEL_BYTES * length
            ),
        )
        for tree, length in dict(forest.descent()).items()
    ]
    nodes = texts.select("lot", F.explode(F.array(*prefixes)).alias("node"))
    node_stats = nodes.groupBy("node").agg(
        F.count("*").alias("size"), F.min("lot").alias("anchor")
    )
    return nodes.join(
        store(node_stats.filter("size > 1").drop("size"), "nodes"), "node"
    )


def _assign_tiles(
    texts: DataFrame, members: DataFrame, tile_texts: int, store: Store
) -> DataFrame:
    """Return (lot, tile), grouping texts by their minimum anchor and hash-partitioning large groups into tiles."""
    anchors = members.groupBy("lot").agg(F.min("anchor").alias("anchor"))
    sizes = store(
        anchors.join(texts.groupBy("lot").agg(F.sum("places").alias("places")), "lot"),
        "followers",
    )
    tile_counts = store(
        sizes.groupBy("anchor").agg(
            F.ceil(F.sum("places") / tile_texts).alias("tiles")
        ),
        "shares",
    )
    return sizes.join(tile_counts, "anchor").select(
        "lot", F.xxhash64("anchor", F.pmod("lot", "tiles")).alias("tile")
    )


def _pair_tiles_by_node(node_tiles: DataFrame, probe_tiles: DataFrame) -> DataFrame:
    """Pair each tile in ``probe_tiles`` with every tile at the same node."""
    return _symmetrise_pairs(
        node_tiles.join(
            probe_tiles.select("node", F.col("tile").alias("other")).distinct(), "node"
        )
    )


def _pair_adjacent_tiles(node_tiles: DataFrame) -> DataFrame:
    """Pair each tile with itself and with the previous tile at the same node."""
    lagged = with_running_aggregates(
        node_tiles,
        ["node"],
        ["tile"],
        maxima={"before": F.col("tile")},
        include_current=False,
    )
    return _symmetrise_pairs(
        lagged.withColumn(
            "other", F.explode(F.array_compact(F.array("tile", "before")))
        )
    )


def _symmetrise_pairs(pairs: DataFrame) -> DataFrame:
    """Return distinct (tile, other) pairs in both directions.

    A tile is paired with itself only if at least two of its texts share the node.
    """
    required_pairs = pairs.filter("tile != other OR count > 1")
    return required_pairs.selectExpr(
        "stack(2, tile, other, other, tile) AS (tile, other)"
    ).distinct()


def _find_components(links: DataFrame) -> DataFrame:
    return connected_components(
        links.selectExpr("text_no AS src", "root AS dst")
    ).withColumnRenamed("node", "text_no")


def _find_disconnected_from_anchor(
    members: DataFrame, texts: DataFrame, components: DataFrame, store: Store
) -> DataFrame:
    """Return (node, lot) for the texts that are not yet in the same component as their node's anchor."""
    labels = texts.join(components, "text_no", "left").select(
        "lot", F.coalesce("component", "text_no").alias("own")
    )
    labels = store(labels, "classes")
    labelled_members = members.join(labels, "lot").join(
        labels.toDF("anchor", "anchors"), "anchor"
    )
    return labelled_members.filter("own != anchors").select("node", "lot")


def _fetch_candidate_texts(
    docs: DataFrame, texts: DataFrame, tiles: DataFrame, store: Store
) -> DataFrame:
    metadata = store(
        texts.join(tiles, "lot").select(
            "digest", "text_no", "copies", "signature", "tile"
        ),
        "wanted",
    )
    bodies = docs.select(text_digest("text").alias("digest"), "text").join(
        metadata.select("digest"), "digest", "semi"
    )
    return store(
        bodies.groupBy("digest")
        .agg(F.first("text").alias("text"))
        .join(metadata, "digest"),
        "candidates",
    )


def _verify_candidates(
    candidates: DataFrame, tile_pairs: DataFrame, forest: Forest
) -> DataFrame:
    """Return (text_no, links, root) for each tile pair and linked text.

    ``links`` is the number of rows the text matches within the tile pair, and ``root`` is its local component root.
    """
    replicated = candidates.drop("digest").join(tile_pairs, "tile")
    keyed_by_pair = replicated.withColumns(
        {"low": F.least("tile", "other"), "high": F.greatest("tile", "other")}
    )
    schema = "text_no long, links long, root long"
    return keyed_by_pair.groupBy("low", "high").applyInArrow(
        lambda rows: _compare_tile_pair(forest, rows), schema
    )


def _compare_tile_pair(forest: Forest, rows: pa.Table) -> pa.Table:
    is_self_pair = rows["low"][0] == rows["high"][0]
    rows = rows.filter(
        forest.candidates(
            rows["signature"], rows["text_no" if is_self_pair else "tile"].to_numpy()
        )
    )
    group_ids = rows["text_no" if is_self_pair else "tile"].to_numpy()
    adjacency = (jaccard_matrix(*forest.shingles(rows["text"])) >= forest.threshold) & (
        group_ids[:, None] != group_ids
    )
    text_ids = rows["text_no"].to_numpy()
    roots = text_ids[
        find_component_roots(len(text_ids), np.array(np.nonzero(adjacency)))
    ]
    links = pa.table(
        {
            "text_no": text_ids,
            "links": adjacency @ rows["copies"].to_numpy(),
            "root": roots,
        }
    )
    return links.filter(adjacency.any(axis=1))


def jaccard_matrix(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the exact pairwise Jaccard similarity of non-empty sets from products of their incidence matrix."""
    n_sets = len(offsets) - 1
    entries = np.sort(
        np.unique(elements, return_inverse=True)[1] * n_sets
        + arrays.offsets_to_segment_ids(offsets)
    )
    columns, rows = np.divmod(entries[arrays.run_start_mask(entries)], max(n_sets, 1))
    sizes = np.bincount(rows, minlength=n_sets)

    is_shared = np.bincount(columns)[columns] > 1
    rows = rows[is_shared]
    columns = np.cumsum(arrays.run_start_mask(columns[is_shared])) - 1
    n_columns = columns.max(initial=-1) + 1
    block_width = _MATRIX_CELLS // max(n_sets, 1)
    intersections = np.zeros((n_sets, n_sets))
    for start in range(0, n_columns, block_width):
        block = slice(*np.searchsorted(columns, [start, start + block_width]))
        incidence = np.zeros((n_sets, min(block_width, n_columns - start)), np.float32)
        incidence[rows[block], columns[block] - start] = 1
        intersections += incidence @ incidence.T
    np.fill_diagonal(intersections, sizes)
    return intersections / (sizes[:, None] + sizes - intersections)
