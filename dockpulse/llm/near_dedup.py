"""Near-duplicate detection using LSH on HyperMinHash sketches, with exact Jaccard verification.

1. Texts with identical shingle sets collapse into one node. Nodes with a matching band share an
   LSH bucket.
2. Each node is compared only with its bucket leaders (the smallest node id in each bucket): first
   by estimated similarity, then exactly. This connects a cluster of any size with linear work.
3. Buckets whose non-leaders still span several components may contain more edges. Nodes that share
   too few shingles with other components are pruned, which resolves buckets caused by a common
   passage. The rest are compared exactly, in tiles of bounded size.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    concat,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from dockpulse.llm import hyperminhash
from dockpulse.llm.arrays import run_start_mask
from dockpulse.llm.batches import Columns, explode_structs, integers, map_slices
from dockpulse.llm.frames import (
    DOC_TYPE,
    filter_repeated_keys,
    select_keyed_texts,
    select_one_row_per_document,
    salted_lookup,
    stored,
    with_group_aggregates,
)
from dockpulse.llm.hyperminhash import NUM_BUCKETS, REGISTER_DTYPE, ShingleSets
from dockpulse.llm.texts import Texts
from dockpulse.operators.components import find_connected_components, with_component

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD_PERCENT = 80

# Probability that a pair exactly at the threshold shares no band. Drops quickly above the threshold.
FALSE_NEGATIVE_RATE = 1e-5
# Verify a pair unless its estimate is more than this many standard deviations below the threshold.
_ESTIMATE_MARGIN = 6

# A tile compares two blocks. A node's weight is its shingle count plus a fixed overhead, which
# bounds both the shingles and the nodes per block.
_BLOCK_WEIGHT, _NODE_WEIGHT = 500_000, 500
_TILE_COLUMNS = 2048

_PAIR_SCHEMA = "node bigint, leader bigint"
_EDGE_SCHEMA = "source bigint, target bigint"


def find_near_duplicates(
    docs: DataFrame,
    percent: int = SIMILARITY_THRESHOLD_PERCENT,
    shingle: int = SHINGLE_WORDS,
) -> DataFrame:
    """Cluster documents transitively connected by a Jaccard similarity of at least ``percent``.

    Text is split on ASCII whitespace, with A-Z lowercased. A text's shingle set holds its distinct
    n-grams of ``shingle`` words; a shorter text forms a single shingle.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the cluster's smallest id) and ``kept``
    (whether the row has that id) for each row. Null texts and texts without words match nothing,
    long texts are not truncated, and empty input returns no rows. Rows that share an id are
    clustered by their own texts, and duplicate rows get identical results. ``component_id`` is
    null only if every id in the cluster is null.
    """
    return _cluster_documents(docs, percent, shingle).select(
        col("doc.id").alias("doc_id"),
        "n_shingles",
        col("keeper.id").alias("component_id"),
        col("doc.id").eqNullSafe(col("keeper.id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    percent: int = SIMILARITY_THRESHOLD_PERCENT,
    shingle: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return exactly one unmodified row per cluster found by :func:`find_near_duplicates`."""
    return select_one_row_per_document(
        docs, _cluster_documents(docs, percent, shingle).filter("doc = keeper")
    )


def _cluster_documents(docs: DataFrame, percent: int, shingle: int) -> DataFrame:
    """Return ``doc``, ``n_shingles`` and ``keeper`` (the cluster representative) for each row."""
    if not 0 < percent <= 100 or shingle < 1:
        raise ValueError(
            "The similarity is a positive percentage, and a shingle needs a word"
        )
    texts = select_keyed_texts(docs)
    schema = f"doc {DOC_TYPE}, n_shingles bigint, digest binary, sketch binary"
    sketches = stored(
        map_slices(texts, partial(_sketch_batch, shingle=shingle), schema)
    )
    non_empty_docs = sketches.filter("n_shingles > 0")
    unique_docs = non_empty_docs.dropDuplicates(["digest"])
    nodes = stored(unique_docs.withColumn("node", monotonically_increasing_id()))

    members = stored(_assign_lsh_buckets(nodes, percent))
    candidates = nodes.join(members, "node", "left_semi").join(
        texts.dropDuplicates(["doc"]), "doc"
    )
    candidates = stored(candidates.select("node", "n_shingles", "sketch", "text"))
    edges = _find_leader_edges(members, candidates, percent, shingle)
    labels = stored(with_component(nodes.select("node", "digest"), edges))

    unresolved = stored(_find_unresolved_members(members, labels))
    if not unresolved.isEmpty():
        edges = _find_cross_component_edges(unresolved, candidates, percent, shingle)
        labels = with_component(
            labels.select(col("component").alias("node"), "digest"), edges
        )

    labelled = salted_lookup(
        non_empty_docs.drop("sketch"), labels.drop("node"), "digest", ["doc"]
    )
    representative = F.min(struct(col("doc.id").isNull(), "doc"))["doc"].alias("keeper")
    clustered = with_group_aggregates(
        stored(labelled), ["component"], representative, spread_by=["doc"]
    )
    empty_docs = sketches.filter("n_shingles = 0").select(
        "doc", "n_shingles", col("doc").alias("keeper")
    )
    return clustered.select(empty_docs.columns).union(empty_docs)


def _assign_lsh_buckets(nodes: DataFrame, percent: int) -> DataFrame:
    """Return ``node``, ``bucket``, ``group_size`` and ``leader`` for buckets with multiple nodes."""
    rows_per_band = hyperminhash.choose_rows_per_band(
        percent / 100, FALSE_NEGATIVE_RATE
    )
    band_bytes = rows_per_band * REGISTER_DTYPE.itemsize
    bands = nodes.withColumn(
        "band", explode(sequence(lit(0), lit(NUM_BUCKETS // rows_per_band - 1)))
    )
    bucket = xxhash64(
        "band", substring("sketch", col("band") * band_bytes + 1, band_bytes)
    )
    bucketed = bands.select("node", bucket.alias("bucket"))
    return filter_repeated_keys(
        bucketed, "bucket", F.min("node").alias("leader"), spread_by=["node"]
    )


def _find_leader_edges(
    members: DataFrame, candidates: DataFrame, percent: int, shingle: int
) -> DataFrame:
    pairs = members.filter("node != leader").select("node", "leader").distinct()
    sketch_pairs = _join_node_and_leader(
        stored(pairs), candidates.select("node", "n_shingles", "sketch")
    )
    candidate_pairs = map_slices(
        sketch_pairs, partial(_filter_candidate_pairs, percent=percent), _PAIR_SCHEMA
    )
    text_pairs = _join_node_and_leader(
        stored(candidate_pairs), candidates.select("node", "text")
    )
    return map_slices(
        text_pairs,
        partial(_verify_pairs, percent=percent, shingle=shingle),
        _EDGE_SCHEMA,
    )


def _join_node_and_leader(pairs: DataFrame, table: DataFrame) -> DataFrame:
    """Join ``table`` on ``node`` and on ``leader``, prefixing leader columns with ``leader_``."""
    leaders = table.toDF("leader", *(f"leader_{name}" for name in table.columns[1:]))
    return salted_lookup(pairs, leaders, "leader", ["node"]).join(table, "node")


def _find_unresolved_members(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the non-leader members of buckets where those members span multiple components."""
    non_leaders = members.filter("node != leader AND group_size > 2").join(
        labels, "node"
    )
    return _filter_mixed_groups(
        non_leaders.select("bucket", "node", "component"), "bucket"
    )


def _filter_mixed_groups(rows: DataFrame, key: str) -> DataFrame:
    is_mixed = (F.min("component") < F.max("component")).alias("mixed")
    return with_group_aggregates(
        rows,
        [key],
        is_mixed,
        spread_by=["node"],
        then=lambda groups: groups.filter("mixed"),
    ).drop("mixed")


def _find_cross_component_edges(
    unresolved: DataFrame, candidates: DataFrame, percent: int, shingle: int
) -> DataFrame:
    """Find edges between components that share an unresolved bucket."""
    nodes = (
        unresolved.select("node", "component")
        .distinct()
        .join(candidates.drop("sketch"), "node")
    )
    schema = "node bigint, component bigint, shingle bigint"
    shingles = stored(
        map_slices(nodes, partial(_explode_shingles, shingle=shingle), schema)
    )
    shared_counts = _filter_mixed_groups(shingles, "shingle").groupBy("node").count()
    has_min_overlap = 100 * col("count") >= percent * col("n_shingles")
    eligible_nodes = shared_counts.join(candidates, "node").filter(has_min_overlap)

    members = stored(
        unresolved.join(eligible_nodes.select("node", "n_shingles"), "node")
    )
    tile_members = _assign_tiles(members).join(
        candidates.select("node", "text"), "node"
    )
    member_struct = struct("component", "asks", "text")
    tiles = tile_members.groupBy("tile").agg(collect_list(member_struct).alias("seats"))
    verify_batch = partial(_verify_tiles, percent=percent, shingle=shingle)
    return tiles.mapInArrow(lambda batches: map(verify_batch, batches), _EDGE_SCHEMA)


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Assign bucket members to tiles so that every cross-component pair is compared.

    Nodes in a bucket's largest component (by weight) need no comparison with each other. Blocks
    of the remaining nodes (the query side, flagged by ``asks``) are therefore paired with blocks
    of all nodes (the reference side). Identical tiles are deduplicated.
    """
    weights = members.groupBy("bucket", "component").agg(
        F.sum(col("n_shingles") + _NODE_WEIGHT).alias("weight")
    )
    grid_shapes = weights.groupBy("bucket").agg(
        F.max(struct("weight", "component"))["component"].alias("heaviest"),
        ceil((F.sum("weight") - F.max("weight")) / _BLOCK_WEIGHT).alias("rows"),
        ceil(F.sum("weight") / _BLOCK_WEIGHT).alias("columns"),
    )
    members_with_grid = salted_lookup(
        members, grid_shapes.filter("rows > 0"), "bucket", ["node"]
    )

    def hash_to_block(count_col: str) -> Column:
        return pmod(xxhash64("node"), col(count_col))

    def list_blocks(count_col: str) -> Column:
        return sequence(lit(0), col(count_col) - 1)

    def build_assignment(row: Column, column: Column, is_query: bool) -> Column:
        return struct(
            row.alias("row"), column.alias("column"), lit(is_query).alias("asks")
        )

    reference_tiles = transform(
        list_blocks("rows"),
        lambda row: build_assignment(row, hash_to_block("columns"), False),
    )
    query_tiles = transform(
        list_blocks("columns"),
        lambda column: build_assignment(hash_to_block("rows"), column, True),
    )
    is_outside_largest = col("component") != col("heaviest")
    assignments = when(
        is_outside_largest, concat(reference_tiles, query_tiles)
    ).otherwise(reference_tiles)
    assigned_members = members_with_grid.select(
        "bucket", "node", "component", inline(assignments)
    )
    tile_members = sort_array(collect_list(struct("node", "component", "asks")))
    tiles = assigned_members.groupBy("bucket", "row", "column").agg(
        tile_members.alias("seats")
    )
    unique_tiles = (
        tiles.select("seats")
        .distinct()
        .withColumn("tile", monotonically_increasing_id())
    )
    return stored(unique_tiles).select("tile", inline("seats"))


def _sketch_batch(batch: pa.RecordBatch, shingle: int) -> Columns:
    shingle_sets = ShingleSets.of(batch["text"], shingle)
    return {
        "doc": batch["doc"],
        "n_shingles": shingle_sets.sizes,
        "digest": [
            xxhash.xxh3_128_digest(shingle_sets[row]) for row in range(len(batch))
        ],
        "sketch": [
            registers.tobytes()
            for registers in hyperminhash.compute_sketches(shingle_sets)
        ],
    }


def _filter_candidate_pairs(batch: pa.RecordBatch, percent: int) -> Columns:
    registers = (
        Texts.of(batch[name]).data.view(REGISTER_DTYPE)
        for name in ("sketch", "leader_sketch")
    )
    sketches = (side.reshape(-1, NUM_BUCKETS) for side in registers)
    sizes = integers(batch, "n_shingles", "leader_n_shingles")
    estimate, bucket_counts = hyperminhash.estimate_jaccard(*sketches, *sizes)
    threshold = percent / 100
    margin = _ESTIMATE_MARGIN * np.sqrt(
        (threshold * (1 - threshold) + 1 / bucket_counts) / bucket_counts
    )
    return {
        name: batch[name].filter(estimate >= threshold - margin)
        for name in ("node", "leader")
    }


def _verify_pairs(batch: pa.RecordBatch, percent: int, shingle: int) -> Columns:
    node_sets, leader_sets = (
        ShingleSets.of(batch[name], shingle) for name in ("text", "leader_text")
    )
    pairs = ((node_sets[row], leader_sets[row]) for row in range(len(batch)))
    intersection_sizes = [
        len(np.intersect1d(*pair, assume_unique=True)) for pair in pairs
    ]
    is_match = _meets_jaccard_threshold(
        np.array(intersection_sizes), node_sets.sizes, leader_sets.sizes, percent
    )
    return {
        "source": batch["leader"].filter(is_match),
        "target": batch["node"].filter(is_match),
    }


def _explode_shingles(batch: pa.RecordBatch, shingle: int) -> Columns:
    shingle_sets = ShingleSets.of(batch["text"], shingle)
    node, component = (
        ids.repeat(shingle_sets.sizes) for ids in integers(batch, "node", "component")
    )
    return {
        "node": node,
        "component": component,
        "shingle": shingle_sets.hashes.view(np.int64),
    }


def _verify_tiles(batch: pa.RecordBatch, percent: int, shingle: int) -> pa.RecordBatch:
    """Return a forest connecting each tile's matching components, with at most one edge per node."""
    forests = [np.empty((2, 0), np.int64)]
    for tile in range(len(batch)):
        _, members = explode_structs(batch["seats"].slice(tile, 1))
        shingle_sets = ShingleSets.of(members["text"], shingle)
        is_query = members["asks"].to_numpy(zero_copy_only=False)
        intersection_sizes = _count_intersections(shingle_sets, is_query)
        is_match = _meets_jaccard_threshold(
            intersection_sizes,
            shingle_sets.sizes[is_query, None],
            shingle_sets.sizes[~is_query],
            percent,
        )
        query_idx, reference_idx = np.nonzero(is_match)
        components = members["component"].to_numpy()
        edges = np.column_stack(
            [components[is_query][query_idx], components[~is_query][reference_idx]]
        )
        forests.append(np.array(find_connected_components(edges)))
    return pa.record_batch(
        list(np.concatenate(forests, axis=1)), names=["source", "target"]
    )


def _count_intersections(shingle_sets: ShingleSets, is_query: np.ndarray) -> np.ndarray:
    """Count the shingles shared by each query/reference pair using matrix multiplication."""
    order = np.argsort(shingle_sets.hashes)
    row_idx = np.repeat(np.arange(len(is_query)), shingle_sets.sizes)[order]
    is_run_start = run_start_mask(shingle_sets.hashes[order])
    is_shared = ~(is_run_start & np.roll(is_run_start, -1))
    row_idx = row_idx[is_shared]
    col_idx = np.cumsum(is_run_start[is_shared]) - 1

    intersection_sizes = np.zeros((is_query.sum(), (~is_query).sum()), np.int64)
    split_points = np.flatnonzero(run_start_mask(col_idx // _TILE_COLUMNS))[1:]
    for rows, columns in zip(
        np.split(row_idx, split_points), np.split(col_idx % _TILE_COLUMNS, split_points)
    ):
        incidence = np.zeros((len(is_query), columns.max(initial=0) + 1), np.float32)
        incidence[rows, columns] = 1
        intersection_sizes += (incidence[is_query] @ incidence[~is_query].T).astype(
            np.int64
        )
    return intersection_sizes


def _meets_jaccard_threshold(
    intersection_sizes: np.ndarray,
    left_sizes: np.ndarray,
    right_sizes: np.ndarray,
    percent: int,
) -> np.ndarray:
    return 100 * intersection_sizes >= percent * (
        left_sizes + right_sizes - intersection_sizes
    )
