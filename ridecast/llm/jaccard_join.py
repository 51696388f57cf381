"""Group near-duplicate documents by the Jaccard similarity of their word shingles, using PartEnum.

1. Prune texts that have too many private shingles (those found in no other text) to reach the similarity threshold
   (:mod:`ridecast.llm.shingles`).
2. Compute signatures for the remaining texts (:mod:`ridecast.llm.partenum`). Texts that share a signature are
   candidates, and every edge is verified against the two full shingle sets.
3. When many texts share a signature, compare each with a single pivot first. This connects most of a near-duplicate
   group with about one comparison per member. Only texts left outside that component are compared with all other
   members, in tiles that emit spanning edges. Pairs within a group are never materialized, and heavily overlapping
   groups, such as those of templated pages, are merged first to avoid repeating the same comparisons.

Every step preserves connectivity. Texts are identified by 128-bit hashes, and shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridecast.llm.batches import (
    Batches,
    list_column,
    list_values,
    map_partitions,
    numbers,
    owners,
    slice_batches,
)
from ridecast.llm.components import (
    connected_components,
    find_local_roots,
    add_min_component_label,
)
from ridecast.llm.partenum import Signatures
from ridecast.llm.rows import pack_row, text_or_empty, unpack_row
from ridecast.llm.scratch import ScratchDir, with_join_hint
from ridecast.llm.shingles import (
    TEXT_BYTES_PER_BATCH,
    count_private_shingles,
    shingle_sets,
)
from ridecast.llm.tiles import compare_in_tiles

_FEATURES_PER_BATCH = 1 << 17
_FEATURES_PER_PRODUCT = 4096
_TILE_SETS = 512
_TYPICAL_SET_SIZE = 1024

# A trillion texts produce about 30,000 64-bit hash collisions. Far more than that indicates adversarial input.
_MAX_AMBIGUOUS_HASHES = 1 << 20


def group_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    count_links: bool = False,
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id`` to every row of ``docs`` (``doc_id, text, ...``).

    Two documents are linked when the Jaccard similarity of their shingle sets is at least ``threshold``.
    ``component_id`` is the smallest id in the connected component. Null texts and texts without words have no links.
    Duplicate rows are linked like any other identical texts, and a shared id alone does not create a link. A null id is
    used only if the component has no non-null id. Long texts are not truncated, existing columns with the same names
    are overwritten, and empty input produces empty output.

    ``count_links`` adds ``n_links``, the number of other rows linked directly to each row. This requires a tiled
    all-pairs comparison of the distinct texts in each component, which is not needed just to find the components.
    """
    labelled = _join_labels(
        docs, *_label_texts(docs, threshold, shingle_words, count_links)
    )
    link_columns = {"n_links": F.nvl("links", F.lit(0))} if count_links else {}
    component_id = F.coalesce("smallest.doc_id", F.col("row.doc_id"))
    return unpack_row(
        labelled,
        n_shingles=F.nvl("size", F.lit(0)),
        component_id=component_id,
        **link_columns,
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Keep one row with the smallest id per :func:`group_near_duplicates` group, plus all rows without words."""
    node_id, labels = _label_texts(docs, threshold, shingle_words)
    labelled = _join_labels(docs, node_id, labels)
    is_first = (F.col("node") == F.col("smallest.node")) & F.col(
        "row.doc_id"
    ).eqNullSafe(F.col("smallest.doc_id"))
    is_duplicated = F.col("smallest.rows") > 1
    deduplicated = labelled.where(
        F.col("smallest").isNull() | (is_first & ~is_duplicated)
    )
    if not labels.where(is_duplicated).isEmpty():
        deduplicated = deduplicated.unionByName(
            labelled.where(is_first & is_duplicated).dropDuplicates(["smallest"])
        )
    return unpack_row(deduplicated)


def _text_hashes() -> tuple[Column, Column]:
    text = F.coalesce("text", F.lit(""))
    return F.xxhash64(text), F.xxhash64(F.lit(1), text)


def _node_id(
    first_hash: Column, second_hash: Column, ambiguous: Sequence[int]
) -> Column:
    """Use a text's first hash as its node id, falling back to the second hash on a collision."""
    return (
        F.when(first_hash.isin(ambiguous), second_hash).otherwise(first_hash)
        if ambiguous
        else first_hash
    )


def _build_text_catalog(
    docs: DataFrame, scratch: ScratchDir
) -> tuple[Column, DataFrame]:
    """Return the node id expression and a catalog of each node's ``bytes``, ``copies`` and smallest-id ``label``."""
    first_hash, second_hash = _text_hashes()
    text_bytes = F.nvl(F.octet_length("text"), F.lit(0))
    hashed = docs.select(
        first_hash.alias("first"),
        second_hash.alias("second"),
        text_bytes.alias("bytes"),
        "doc_id",
    )
    row_counts = hashed.groupBy(*hashed.columns).agg(F.count("*").alias("rows"))
    label = F.min(
        F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "rows")
    ).alias("label")
    distinct = scratch.store(
        row_counts.groupBy("first", "second", "bytes").agg(
            label, F.sum("rows").alias("copies")
        )
    )
    collisions = (
        distinct.groupBy("first")
        .count()
        .where("count > 1")
        .limit(_MAX_AMBIGUOUS_HASHES + 1)
        .collect()
    )
    if len(ambiguous := [row["first"] for row in collisions]) > _MAX_AMBIGUOUS_HASHES:
        raise ValueError(
            f"more than {_MAX_AMBIGUOUS_HASHES} hashes are shared by different texts"
        )
    nodes = distinct.withColumn(
        "node", _node_id(F.col("first"), F.col("second"), ambiguous)
    )
    label = F.struct("label.unnamed", "label.doc_id", "node", "label.rows")
    return _node_id(first_hash, second_hash, ambiguous), nodes.select(
        "node", "bytes", "copies", label.alias("label")
    )


def _join_labels(docs: DataFrame, node_id: Column, labels: DataFrame) -> DataFrame:
    return pack_row(docs, node=node_id).join(with_join_hint(labels), "node", "left")


def _label_texts(
    docs: DataFrame,
    min_similarity: float,
    shingle_words: int,
    count_links: bool = False,
) -> tuple[Column, DataFrame]:
    """Return the node id expression and component labels (``node``, ``size``, ``smallest``) for texts with words."""
    if not 0 < min_similarity <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and a shingle at least one word"
        )
    threshold = Fraction(min_similarity).limit_denominator(10_000)
    with ScratchDir(docs.sparkSession) as scratch:
        node_id, catalog = _build_text_catalog(docs, scratch)
        texts = docs.select(node_id.alias("node"), text_or_empty())
        text_bytes = catalog.agg(F.sum("bytes")).first()[0] or 0

        profiles = scratch.store(
            count_private_shingles(texts, text_bytes, shingle_words)
        )
        # Upper bound on similarity: a text's best possible match consists of exactly its non-private shingles.
        max_overlap = F.col("size") - F.col("private")
        candidates = profiles.where(
            _meets_threshold(max_overlap, F.col("size") + max_overlap, threshold)
        )
        sets = scratch.store(
            _build_shingle_sets(texts, node_id, candidates, shingle_words)
        )
        components = _find_components(sets, threshold, scratch)
        nodes = catalog.join(profiles, "node").select("node", "size", "copies", "label")
        labels = add_min_component_label(nodes, components, scratch).drop("label")
        result = (
            _with_link_counts(scratch.store(labels), sets, threshold)
            if count_links
            else labels
        )
        return node_id, scratch.export(result)


def _meets_threshold(overlap: Column, size_sum: Column, threshold: Fraction) -> Column:
    """Check whether two sets meet the Jaccard threshold, given their intersection size and the sum of their sizes."""
    return (
        overlap.cast("bigint") * (threshold.numerator + threshold.denominator)
        >= size_sum * threshold.numerator
    )


def _build_shingle_sets(
    texts: DataFrame, node_id: Column, profiles: DataFrame, shingle_words: int
) -> DataFrame:
    """Build one shingle set for each distinct text in ``profiles``."""

    def shingle_batches(batches: Batches) -> Iterator[list]:
        for batch in slice_batches(batches, "text", TEXT_BYTES_PER_BATCH):
            features, offsets = shingle_sets(batch["text"], shingle_words)
            yield [
                batch["node"],
                batch["size"],
                batch["private"],
                list_column(features.view(np.int64), offsets),
            ]

    # Deduplicating without the join key forces a separate shuffle, which lets Spark split a skewed join.
    distinct = (
        texts.join(with_join_hint(profiles), "node")
        .drop("node")
        .distinct()
        .withColumn("node", node_id)
    )
    return map_partitions(
        distinct,
        shingle_batches,
        "node bigint, size bigint, private bigint, features array<bigint>",
    )


def _iter_signatures(
    batches: Batches, threshold: Fraction
) -> Iterator[tuple[pa.RecordBatch, Signatures]]:
    for batch in slice_batches(batches, "features", _FEATURES_PER_BATCH):
        features, offsets = list_values(batch["features"])
        yield batch, Signatures(numbers(features).view(np.uint64), offsets, threshold)


def _explode_signatures(sets: DataFrame, threshold: Fraction) -> DataFrame:
    def emit_signatures(batches: Batches) -> Iterator[list]:
        for batch, signatures in _iter_signatures(batches, threshold):
            row_indices, values = signatures.listed()
            yield [values, batch["node"].take(row_indices)]

    return map_partitions(
        sets.select("node", "features"),
        emit_signatures,
        "signature bigint, node bigint",
    )


def _find_components(
    sets: DataFrame, threshold: Fraction, scratch: ScratchDir
) -> DataFrame:
    """Return the connected components of the similarity graph as ``node, root`` edges."""
    # Signatures shared by the same set of nodes form one bucket, keyed by the XOR of those node ids.
    grouped = _explode_signatures(sets, threshold).groupBy("signature")
    stats = grouped.agg(
        F.count("*").alias("holders"),
        F.bit_xor("node").alias("bucket"),
        F.min("node").alias("low"),
    )
    shared = scratch.store(stats.where("holders > 1"))
    direct_pairs = shared.where("holders = 2").select(
        "low", F.col("bucket").bitwiseXOR(F.col("low")).alias("high")
    )
    members = scratch.store(
        _hot_bucket_members(sets, shared.where("holders > 2"), threshold)
    )

    edges = scratch.store(
        _verify_pairs(
            _pivot_candidate_pairs(members, threshold, scratch).union(direct_pairs),
            sets,
            threshold,
        )
    )
    components = connected_components(edges, scratch)
    cross_edges = scratch.store(
        _find_cross_component_edges(
            _build_cross_component_cells(members, components, threshold, scratch),
            sets,
            threshold,
        )
    )
    return (
        components
        if cross_edges.isEmpty()
        else connected_components(components.union(cross_edges), scratch)
    )


def _hot_bucket_members(
    sets: DataFrame, hot_signatures: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return ``bucket, node, size, private`` rows for the hot signatures each set needs to avoid missing a match."""

    def select_buckets(batches: Batches) -> Iterator[list]:
        for batch, signatures in _iter_signatures(batches, threshold):
            hot_values, node_counts, buckets = batch["crowded"].flatten().flatten()
            frequencies = node_counts.take(
                pc.index_in(signatures.listed()[1], hot_values)
            ).fill_null(0)
            row_indices, values = signatures.rarest(numbers(frequencies))
            selected = batch.select(["node", "size", "private"]).take(row_indices)
            yield selected.add_column(
                0, "bucket", buckets.take(pc.index_in(values, hot_values))
            ).drop_null().columns

    by_node = (
        _explode_signatures(sets, threshold)
        .join(with_join_hint(hot_signatures), "signature")
        .groupBy("node")
    )
    node_signatures = by_node.agg(
        F.collect_list(F.struct("signature", "holders", "bucket")).alias("crowded")
    )
    schema = "bucket bigint, node bigint, size bigint, private bigint"
    return map_partitions(
        sets.join(node_signatures, "node"), select_buckets, schema
    ).distinct()


def _pivot_candidate_pairs(
    members: DataFrame, threshold: Fraction, scratch: ScratchDir
) -> DataFrame:
    """Pair each bucket's pivot with the members that could meet the threshold against it.

    The pivot is the member with the lowest fraction of private shingles, which tends to have the most matches.
    """
    pivot_key = F.struct(
        (F.col("private") / F.col("size")).alias("own_share"), "node", "size", "private"
    )
    pivots = scratch.store(
        members.groupBy("bucket").agg(F.min(pivot_key).alias("pivot"))
    )
    max_overlap = F.least(
        F.col("size") - F.col("private"), F.col("pivot.size") - F.col("pivot.private")
    )
    is_candidate = (F.col("node") != F.col("pivot.node")) & _meets_threshold(
        max_overlap, F.col("size") + F.col("pivot.size"), threshold
    )
    pairs = members.join(with_join_hint(pivots), "bucket").where(is_candidate)
    return pairs.select(
        F.least("node", "pivot.node").alias("low"),
        F.greatest("node", "pivot.node").alias("high"),
    )


def _verify_pairs(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    features = sets.select("node", "features").hint("merge")
    joined = (
        pairs.distinct()
        .join(features.toDF("low", "a"), "low")
        .join(features.toDF("high", "b"), "high")
    )
    overlap = F.size(F.array_intersect("a", "b"))
    size_sum = F.size("a").cast("bigint") + F.size("b")
    return joined.where(_meets_threshold(overlap, size_sum, threshold)).select(
        "low", "high"
    )


def _build_cross_component_cells(
    members: DataFrame, components: DataFrame, threshold: Fraction, scratch: ScratchDir
) -> DataFrame:
    """Assign members of buckets that span several components to a ``cell``, keyed by the bucket's largest component.

    Members that cannot meet the threshold even against their bucket's smallest set are pruned. The rest are flagged
    ``outsider`` if they are not in the largest component. Every missing edge joins an outsider to a member of its cell.
    """
    assigned = scratch.store(
        members.join(components, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
    )
    component_stats = assigned.groupBy("bucket", "root").agg(
        F.count("*").alias("members"), F.min("size").alias("least")
    )
    buckets = component_stats.groupBy("bucket").agg(
        F.count("*").alias("parts"),
        F.max(F.struct("members", "root"))["root"].alias("cell"),
        F.min("least").alias("least"),
    )
    cross_component = assigned.join(
        with_join_hint(scratch.store(buckets.where("parts > 1"))), "bucket"
    )
    candidates = cross_component.where(
        _meets_threshold(
            F.col("size") - F.col("private"), F.col("size") + F.col("least"), threshold
        )
    )
    cells = candidates.select("cell", "node", "root", "size").distinct()
    return _merge_overlapping_cells(
        scratch.store(cells.withColumn("outsider", F.col("root") != F.col("cell"))),
        scratch,
    )


def _merge_overlapping_cells(cells: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Merge each cluster of overlapping cells into one cell when that reduces the number of comparisons.

    This caps a cluster's cost at one comparison per pair, while long chains of cells stay unmerged.
    """
    min_cells = cells.groupBy("node").agg(F.min("cell").alias("home"))
    overlaps = scratch.store(
        cells.join(min_cells, "node")
        .where("cell <> home")
        .select("cell", "home")
        .distinct()
    )
    if overlaps.isEmpty():
        return cells
    clusters = connected_components(overlaps, scratch).toDF("cell", "cluster")
    clustered = scratch.store(
        cells.join(clusters, "cell", "left").withColumn(
            "cluster", F.coalesce("cluster", "cell")
        )
    )

    cell_costs = clustered.groupBy("cluster", "cell").agg(
        F.expr("double(count(*)) * count_if(outsider) AS pairs")
    )
    unmerged_costs = cell_costs.groupBy("cluster").agg(F.sum("pairs").alias("pairs"))
    component_sizes = (
        clustered.select("cluster", "root", "node")
        .distinct()
        .groupBy("cluster", "root")
        .count()
    )
    cluster_stats = component_sizes.groupBy("cluster").agg(
        F.expr("double(sum(count)) AS members"), F.expr("max((count, root)) AS main")
    )
    to_merge = cluster_stats.join(unmerged_costs, "cluster").where(
        "members * (members - main.count) < pairs"
    )
    main_roots = scratch.store(to_merge.selectExpr("cluster", "main.root AS main"))
    merged = clustered.join(with_join_hint(main_roots), "cluster", "left")
    columns = (
        "nvl2(main, cluster, cell) AS cell",
        "node",
        "root",
        "size",
        "root <> nvl(main, cell) AS outsider",
    )
    return scratch.store(merged.selectExpr(*columns).distinct())


def _find_cross_component_edges(
    cells: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Find edges between components by comparing ``outsider`` rows with the other members of their cell."""

    def spanning_edges(left: pa.Table, right: pa.Table, is_similar: np.ndarray) -> list:
        left_indices, right_indices = np.nonzero(is_similar)
        nodes, roots = find_local_roots(
            numbers(left["root"])[left_indices], numbers(right["root"])[right_indices]
        )
        return [nodes[nodes != roots], roots[nodes != roots]]

    members = cells.join(sets.select("node", "features"), "node")
    internal = members.where("NOT outsider")
    external = members.where("outsider")
    schema = "node bigint, root bigint"
    external_edges = _compare_sets(
        external, external, threshold, spanning_edges, schema, symmetric=True
    )
    return _compare_sets(internal, external, threshold, spanning_edges, schema).union(
        external_edges
    )


def _with_link_counts(
    labels: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Add ``links``, the number of other rows linked directly to a row with this text, including exact duplicates."""

    def count_matches(left: pa.Table, right: pa.Table, is_similar: np.ndarray) -> list:
        return [left["node"], is_similar @ numbers(right["copies"])]

    members = sets.join(
        labels.select("node", "copies", F.col("smallest.node").alias("cell")), "node"
    )
    tile_counts = _compare_sets(
        members, members, threshold, count_matches, "node bigint, similar bigint"
    )
    with_counts = labels.join(
        tile_counts.groupBy("node").agg(F.sum("similar").alias("similar")),
        "node",
        "left",
    )
    return with_counts.withColumn("links", F.coalesce("similar", "copies") - 1)


def _compare_sets(
    left_sets: DataFrame,
    right_sets: DataFrame,
    threshold: Fraction,
    process_tile: Callable[..., list],
    schema: str,
    symmetric: bool = False,
) -> DataFrame:
    """Call ``process_tile`` with both sides of each tile and a boolean matrix of the pairs that meet the threshold."""

    def compare_tile(left: pa.Table, right: pa.Table) -> list:
        overlap = _intersection_sizes(
            left["features"].combine_chunks(), right["features"].combine_chunks()
        )
        union = numbers(left["size"])[:, None] + numbers(right["size"]) - overlap
        return process_tile(
            left, right, overlap * threshold.denominator >= union * threshold.numerator
        )

    weight = F.greatest(F.col("size") / _TYPICAL_SET_SIZE, F.lit(1))
    return compare_in_tiles(
        left_sets,
        right_sets,
        "node",
        compare_tile,
        schema,
        _TILE_SETS,
        weight,
        symmetric,
    )


def _intersection_sizes(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Compute pairwise intersection sizes between the left and right sets using matrix multiplication."""
    sides = [
        (numbers(features), offsets)
        for features, offsets in map(list_values, (left, right))
    ]
    shared_features = np.intersect1d(sides[0][0], sides[1][0])
    overlap = np.zeros((len(left), len(right)), np.int64)
    coordinates = [
        (pd.Index(shared_features).get_indexer(features), owners(offsets))
        for features, offsets in sides
    ]
    for start in range(0, len(shared_features), _FEATURES_PER_PRODUCT):
        width = min(_FEATURES_PER_PRODUCT, len(shared_features) - start)
        indicators = [
            np.zeros((len(side), width), np.float32) for side in (left, right)
        ]
        for matrix, (column, row) in zip(indicators, coordinates):
            in_block = (column >= start) & (column < start + width)
            matrix[row[in_block], column[in_block] - start] = 1
        overlap += (indicators[0] @ indicators[1].T).astype(np.int64)
    return overlap
