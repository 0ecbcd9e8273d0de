"""Near-duplicate detection: MinHash LSH candidates, sequential Bayesian pruning, exact verification.

Identical shingle sets are deduplicated first. Distinct sets that collide in a band share a bucket, and
pairs within a bucket are candidates. Candidates are processed in three passes to avoid generating a
quadratic number of pairs for large groups of near duplicates:

1. Compare each set with the hub (best-connected set) of each of its buckets. This connects most components.
2. Compare all candidates that are still in different components, in tiles of bounded size. Each task emits
   only a spanning forest of the pairs that pass pruning.
3. If a forest edge fails verification, also verify the candidates that were skipped in its favor.

The resulting components are the same as if every candidate pair had been evaluated.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
    substring,
    to_json,
    when,
    xxhash64,
)

from riskweave.llm.batches import (
    bounded_slices,
    find_group_offsets,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    rebatch_by_group,
)
from riskweave.llm.components import UnionFind, connected_components
from riskweave.llm.documents import (
    apply_to_texts,
    document_key,
    broadcast_join_if_small,
    unpack_rows,
    join_document_results,
)
from riskweave.llm.minhash import SKETCH_SCHEMA, MinHasher, MinHashSettings, Sketches
from riskweave.operators.joins import salted_join
from riskweave.workspace import discard_stages, materialize, materialize_with_cleanup

PAIR_SCHEMA = "one long, other long"
TILE_KEY = ["bucket", "low_block", "high_block"]

# A bucket id holds a hash in this many low bits and the band index in the high bits, so buckets sort by band.
BUCKET_HASH_BITS = 52

# Buckets are split into blocks, and a tile compares two blocks. Fewer blocks mean less sketch replication.
TARGET_BLOCKS = 6
MIN_BLOCK_SETS = 256
MAX_BLOCK_SETS = 8192
PAIRS_AT_ONCE = 100_000


def find_near_duplicates(
    documents: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, group_size, kept`` for each input row.

    Each text is represented by its distinct word shingles, with A-Z lowercased; a text shorter than the
    shingle size forms one shingle. Matches are verified on the full sets of 64-bit shingle hashes, and the
    similarity threshold is inclusive. A duplicate group is a connected component of matching documents. Its
    ``component_id`` is its lowest document id, and that document is marked ``kept``.

    Texts that are null or have no words never match. A document with a null id represents a group only if
    all members have null ids. Rows with the same id and text get the same result. If different texts share
    the lowest id, only one is kept. Texts are never truncated, other columns are ignored, and empty input
    returns an empty result.
    """
    groups = _find_duplicate_groups(documents, settings)
    component_id = col("leader.doc_id").alias("component_id")
    return groups.select(
        "document.doc_id", "n_shingles", component_id, "group_size", "kept"
    )


def drop_near_duplicates(
    documents: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return exactly one unchanged row per ``find_near_duplicates`` group, even if that row is duplicated."""
    groups = _find_duplicate_groups(documents, settings)
    row_counts = groups.where("group_size > 1").groupBy("document", "kept").count()
    duplicate_keys = materialize(
        row_counts.where("NOT kept OR count > 1").drop("count")
    )
    discard_stages(groups)
    unique_rows = join_document_results(
        documents, duplicate_keys.select("document"), "left_anti"
    )
    if duplicate_keys.where("kept").isEmpty():
        return unpack_rows(unique_rows)
    repeated_rows = join_document_results(
        documents, duplicate_keys.where("kept").select("document"), "left_semi"
    )
    deduplicated_rows = repeated_rows.groupBy("document").agg(
        min_by("row", to_json("row")).alias("row")
    )
    return unpack_rows(unique_rows).union(unpack_rows(deduplicated_rows))


def _find_duplicate_groups(
    documents: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return a materialized DataFrame of ``document, n_shingles, leader, group_size, kept``."""
    texts = documents.select("doc_id", "text")
    hasher = MinHasher(settings)

    def build_groups() -> DataFrame:
        rows, sets = _deduplicate_shingle_sets(texts, hasher)
        members = materialize_with_cleanup(lambda: _assign_lsh_buckets(sets, settings))
        candidate_sets = materialize(
            broadcast_join_if_small(
                sets, materialize(members.select("node").distinct()), ["node"], "inner"
            )
        )
        return _with_group_representatives(
            rows, sets, _cluster_similar_sets(members, candidate_sets, texts, hasher)
        )

    return materialize_with_cleanup(build_groups)


def _cluster_similar_sets(
    members: DataFrame, sets: DataFrame, texts: DataFrame, hasher: MinHasher
) -> DataFrame:
    """Run the three comparison passes and return ``node, component``."""
    verify_pairs = partial(_confirmed, sets=sets, texts=texts, hasher=hasher)
    hub_edges = verify_pairs(_hub_survivors(members, sets, hasher))
    candidate_edges = _find_tile_candidates(
        _find_unresolved_members(members, connected_components(hub_edges)),
        sets,
        hasher,
        forest_only=True,
    )
    verified_edges = verify_pairs(candidate_edges)
    tentative_components = connected_components(hub_edges.union(candidate_edges))
    if verified_edges.count() == candidate_edges.count():
        return tentative_components

    # Every pair that passed pruning lies within one tentative component, so buckets can be split by component.
    edges = hub_edges.union(verified_edges)
    rebucketed = members.join(tentative_components, "node").select(
        "node", _bucket_id(_band_from_bucket(), "bucket", "component")
    )
    remaining_pairs = _find_tile_candidates(
        _find_unresolved_members(rebucketed, connected_components(edges)),
        sets,
        hasher,
        forest_only=False,
    )
    return connected_components(edges.union(verify_pairs(remaining_pairs)))


def _deduplicate_shingle_sets(
    texts: DataFrame, hasher: MinHasher
) -> tuple[DataFrame, DataFrame]:
    """Return per-row digests, and one ``node`` per distinct non-empty set with its sketch and first document."""
    sketch_struct = apply_to_texts(hasher.sketch, SKETCH_SCHEMA).alias("set")
    sketches = materialize(
        texts.select(document_key().alias("document"), sketch_struct).select(
            "document", "set.*"
        )
    )
    distinct_sets = (
        sketches.where("n_shingles > 0")
        .groupBy("digest", "n_shingles")
        .agg(
            F.min("document").alias("document"),
            count("*").alias("n_rows"),
            first("sketch").alias("sketch"),
        )
    )
    sets = materialize(distinct_sets.withColumn("node", monotonically_increasing_id()))
    rows = materialize(sketches.drop("sketch"))
    discard_stages(sketches)
    return rows, sets


def _assign_lsh_buckets(sets: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Return ``bucket, node, hub`` for buckets with multiple sets, deduplicating buckets with identical members."""
    exploded = sets.select(
        "node",
        "sketch",
        explode(sequence(lit(0), lit(settings.bands - 1))).alias("band"),
    )
    band_values = substring(
        "sketch", col("band") * settings.band_length + 1, lit(settings.band_length)
    )
    node_buckets = exploded.select("node", _bucket_id(col("band"), band_values))
    shared_buckets = materialize(
        node_buckets.groupBy("bucket").agg(count("*").alias("size")).where("size > 1")
    )
    members = salted_join(
        node_buckets, shared_buckets, ["bucket"], "inner", rows_per_key="size"
    )
    members = materialize(
        members.withColumn("reach", F.sum("size").over(Window.partitionBy("node")))
    )
    hub = F.max(struct("reach", "node"))["node"].alias("hub")
    members_hash = bit_xor(xxhash64("node")).alias("content")
    buckets = members.groupBy("bucket", "size").agg(hub, members_hash)
    distinct_buckets = materialize(
        buckets.groupBy("hub", "size", "content").agg(F.min("bucket").alias("bucket"))
    )
    assignments = salted_join(
        members.select("bucket", "node"),
        distinct_buckets,
        ["bucket"],
        "inner",
        rows_per_key="size",
    )
    return assignments.select("bucket", "node", "hub")


def _bucket_id(band: Column, *hash_columns: Column | str) -> Column:
    bucket_hash = shiftrightunsigned(xxhash64(*hash_columns), 64 - BUCKET_HASH_BITS)
    return (shiftleft(band.cast("long"), BUCKET_HASH_BITS) + bucket_hash).alias(
        "bucket"
    )


def _band_from_bucket() -> Column:
    return shiftright("bucket", BUCKET_HASH_BITS)


def _hub_survivors(members: DataFrame, sets: DataFrame, hasher: MinHasher) -> DataFrame:
    pairs = materialize(
        members.where("node != hub")
        .select("node", "hub")
        .distinct()
        .toDF("one", "other")
    )
    node_sketches, hub_sketches = (
        _prefix_node_columns(sets, side, "n_shingles", "sketch")
        for side in pairs.columns
    )
    pair_sketches = salted_join(pairs, hub_sketches, ["other"], "inner").join(
        node_sketches, "one"
    )
    return materialize(
        pair_sketches.mapInArrow(partial(_prune_pairs, hasher), PAIR_SCHEMA)
    )


def _prune_pairs(
    hasher: MinHasher, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of the pairs that pass pruning.

    If an edge later fails verification, the second pass recovers any matches skipped because of it.
    """
    forest = UnionFind()
    for batch in filter(len, batches):
        sizes = np.concatenate([batch["one_n_shingles"], batch["other_n_shingles"]])
        rows = np.arange(len(batch))
        sketches = Sketches(
            hasher,
            pa.concat_arrays([batch["one_sketch"], batch["other_sketch"]]),
            sizes,
        )
        pairs = batch.select(["one", "other"]).take(
            sketches.survivors(rows, rows + len(batch))
        )
        yield pairs.filter(
            forest.connect(pairs["one"].to_numpy(), pairs["other"].to_numpy())
        )


def _find_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components, each assigned to a ``block``.

    ``meets`` is the number of blocks to compare the member against. Minority sets, those outside the
    bucket's largest component, are assigned to the first blocks. Every unresolved pair includes a minority
    set, so the later blocks need not be compared with each other.
    """
    labelled = members.drop("hub").join(components, "node", "left")
    labelled = materialize(
        labelled.withColumn("component", coalesce("component", "node"))
    )
    component_sizes = labelled.groupBy("bucket", "component").count()
    largest_component = F.max(struct("count", "component")).alias("main")
    bucket_size = F.sum("count").alias("size")
    unresolved_buckets = materialize(
        component_sizes.groupBy("bucket")
        .agg(largest_component, bucket_size)
        .where("main.count < size")
    )
    block_size = least(
        greatest(col("size") / TARGET_BLOCKS, lit(MIN_BLOCK_SETS)), lit(MAX_BLOCK_SETS)
    )
    n_blocks = ceil(col("size") / block_size)
    n_minority_blocks = ceil((col("size") - col("main.count")) / block_size)
    n_eligible_blocks = when(
        col("component") == col("main.component"), n_blocks
    ).otherwise(n_minority_blocks)
    block = pmod(xxhash64("node"), n_eligible_blocks)
    n_blocks_to_compare = when(block < n_minority_blocks, n_blocks).otherwise(
        n_minority_blocks
    )
    joined = salted_join(
        labelled, unresolved_buckets, ["bucket"], "inner", rows_per_key="size"
    )
    return joined.select(
        "bucket",
        "node",
        "component",
        block.alias("block"),
        n_blocks_to_compare.alias("meets"),
    )


def _find_tile_candidates(
    unresolved_members: DataFrame, sets: DataFrame, hasher: MinHasher, forest_only: bool
) -> DataFrame:
    member_sketches = unresolved_members.join(
        sets.select("node", "n_shingles", "sketch"), "node"
    )
    replicated = member_sketches.withColumn(
        "met", explode(sequence(lit(0), col("meets") - 1))
    )
    tile_columns = {
        "low_block": least("block", "met"),
        "high_block": greatest("block", "met"),
    }
    tiles = replicated.withColumns(tile_columns).drop("meets", "met")
    # Fix the partition count, because a tile takes far more compute than its size in bytes suggests.
    n_partitions = int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Use hash partitioning: sampling for range partitioning would join and replicate all sketches a second time.
    sorted_tiles = tiles.repartition(n_partitions, *TILE_KEY).sortWithinPartitions(
        *TILE_KEY, "block", "component"
    )
    return materialize(
        sorted_tiles.mapInArrow(
            partial(_prune_tiles, hasher, forest_only), PAIR_SCHEMA
        ).distinct()
    )


def _prune_tiles(
    hasher: MinHasher, forest_only: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the cross-component pairs that pass pruning. With ``forest_only``, yield only a spanning forest."""
    forest = UnionFind()
    for batch in rebatch_by_group(batches, TILE_KEY):
        sketches = Sketches(hasher, batch["sketch"], batch["n_shingles"].to_numpy())
        nodes = batch["node"].to_numpy()
        components = forest.roots(batch["component"].to_numpy())
        bands = batch["bucket"].to_numpy() >> BUCKET_HASH_BITS
        for pairs in _iter_tile_pairs(batch):
            pairs = pairs.compress(components[pairs[0]] != components[pairs[1]], axis=1)
            pairs = pairs.take(sketches.first_met(*pairs, bands[pairs[0]]), axis=1)
            pairs = pairs.take(sketches.survivors(*pairs), axis=1)
            if forest_only and pairs.size:
                pairs = pairs.compress(forest.connect(*components[pairs]), axis=1)
                components = forest.roots(components)
            yield pa.record_batch(list(np.sort(nodes[pairs], axis=0)), ["one", "other"])


def _iter_tile_pairs(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Yield bounded chunks of row pairs across a tile's two blocks, or across components in a single-block tile."""
    bucket, low_block, high_block, block, component = (
        batch[name].to_numpy() for name in (*TILE_KEY, "block", "component")
    )
    tile_offsets = find_group_offsets(bucket, low_block, high_block)
    segment_offsets = find_group_offsets(
        bucket,
        low_block,
        high_block,
        np.where(low_block == high_block, component, block),
    )
    right_starts = segment_offsets[1:][offsets_to_segment_ids(segment_offsets)]
    pair_counts = tile_offsets[1:][offsets_to_segment_ids(tile_offsets)] - right_starts
    for rows in bounded_slices(lengths_to_offsets(pair_counts), PAIRS_AT_ONCE):
        left_rows = np.repeat(np.arange(rows.start, rows.stop), pair_counts[rows])
        yield np.stack(
            [left_rows, concat_ranges(right_starts[rows], pair_counts[rows])]
        )


def _confirmed(
    pairs: DataFrame, sets: DataFrame, texts: DataFrame, hasher: MinHasher
) -> DataFrame:
    """Return a materialized DataFrame of the pairs whose exact Jaccard similarity meets the threshold.

    Full shingle sets are computed only for the nodes that appear in ``pairs``.
    """

    def verify() -> DataFrame:
        pair_nodes = pairs.select(
            explode(array("one", "other")).alias("node")
        ).distinct()
        node_texts = join_document_results(
            texts,
            materialize(sets.select("node", "document").join(pair_nodes, "node")),
            "inner",
        )
        shingles = apply_to_texts(hasher.shingle_sets, "array<bigint>").alias(
            "shingles"
        )
        node_shingles = materialize(
            node_texts.select("node", "row.text").distinct().select("node", shingles)
        )
        joined = pairs
        for side in pairs.columns:
            side_shingles = _prefix_node_columns(node_shingles, side, "shingles")
            joined = salted_join(
                joined,
                side_shingles,
                [side],
                "inner",
                keys_from=pairs,
                spread_by=pairs.columns,
            )
        return joined.where(_is_similar(hasher.settings)).select("one", "other")

    return pairs if pairs.isEmpty() else materialize_with_cleanup(verify)


def _is_similar(settings: MinHashSettings) -> Column:
    intersection_size = size(array_intersect("one_shingles", "other_shingles")).cast(
        "long"
    )
    total_size = size("one_shingles").cast("long") + size("other_shingles")
    threshold = settings.exact_threshold
    return (
        intersection_size * (threshold.numerator + threshold.denominator)
        >= total_size * threshold.numerator
    )


def _with_group_representatives(
    rows: DataFrame, sets: DataFrame, components: DataFrame
) -> DataFrame:
    """Add each group's representative (its first document) to its rows.

    Most rows are singletons, which are left out of the lookup table and represent themselves.
    """
    labelled = sets.select("node", "digest", "document", "n_rows").join(
        components, "node", "left"
    )
    duplicate_sets = labelled.where("n_rows > 1 OR component IS NOT NULL")
    duplicate_sets = materialize(
        duplicate_sets.withColumn("component", coalesce("component", "node"))
    )
    representatives = duplicate_sets.groupBy("component").agg(
        F.min("document").alias("leader"), F.sum("n_rows").alias("group_size")
    )
    group_lookup = salted_join(
        duplicate_sets,
        representatives,
        ["component"],
        "inner",
        rows_per_key="group_size",
    )
    group_lookup = materialize(
        group_lookup.select("digest", "n_rows", "leader", "group_size")
    )
    representative = coalesce("leader", "document")
    return salted_join(rows, group_lookup, ["digest"], rows_per_key="n_rows").select(
        "document",
        "n_shingles",
        representative.alias("leader"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (representative == col("document")).alias("kept"),
    )


def _prefix_node_columns(nodes: DataFrame, prefix: str, *columns: str) -> DataFrame:
    return nodes.select(
        col("node").alias(prefix),
        *[col(name).alias(f"{prefix}_{name}") for name in columns],
    )
