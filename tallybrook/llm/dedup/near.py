"""Exact Jaccard self-join on word shingles, using size-banded tiles and bitmap signatures.

1. Sketch each text's shingle set and collapse documents with identical sets into a single node.
2. Bucket nodes by size band. Bands alone would pair each document with a fixed fraction of the
   corpus, so they are subdivided by prefix shingle, which introduces no false negatives.
3. Split buckets into size-bounded tiles. Within a tile, bitmaps give an upper bound on each pair's
   overlap. Only members that pass are joined to their text for an exact sorted-array intersection.
4. Compute connected components over the matching pairs.

Large buckets have two causes, and neither requires an all-pairs comparison. A cluster of near
duplicates is connected by chaining adjacent blocks into tiles; only the few members outside the
bucket's largest component must then be compared with all the others. If many remain outside, they
are unrelated texts that share a long passage. These are rebucketed by the rarest shingles of their
full sets, which separates them unless the shared passage makes up nearly all of their content.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_distinct,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallybrook.llm.core.documents import select_rows_by_key, row_key, sanitize_text
from tallybrook.llm.core.steps import store, stored
from tallybrook.llm.core.tasks import map_chunks
from tallybrook.llm.dedup import tiles
from tallybrook.llm.dedup.components import connected_components
from tallybrook.llm.dedup.shingles import (
    PREFIX_SCHEMA,
    SKETCH_SCHEMA,
    Similarity,
    compute_full_prefixes,
    compute_sketches,
)

# Target number of members per block; blocks hold fewer when shingle sets are large.
BLOCK_MEMBERS = 1024
_SHINGLES_PER_MEMBER = 512
_BLOCKS_PER_TILE = 2
_BAND_RATIO = 1.25


def cluster_near_duplicates(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    block_members: int = BLOCK_MEMBERS,
) -> DataFrame:
    """Assign each row to a connected component of near duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id``, ``component_size`` and ``kept``.
    ``component_id`` is the smallest ID in the row's component, and is null only if all its IDs are
    null. Exactly one row per component is ``kept``: the one with that ID, with ties broken
    arbitrarily. A row whose text is null or has no words forms a singleton component. Rows are
    matched on text only, never on ID.
    """
    return _assign_clusters(documents, similarity, block_members).drop("key")


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the rows retained by :func:`cluster_near_duplicates`, preserving all columns.

    Rows with the same ID and text are deduplicated even if the text has no words.
    """
    return select_rows_by_key(
        documents, _assign_clusters(documents, similarity, BLOCK_MEMBERS).filter("kept")
    )


@stored
def _assign_clusters(
    documents: DataFrame, similarity: Similarity, block_members: int
) -> DataFrame:
    texts = documents.select(row_key().alias("key"), sanitize_text())
    sketches = map_chunks(
        texts, lambda chunk: compute_sketches(chunk["text"], similarity), SKETCH_SCHEMA
    )
    sketches = store(sketches.withColumn("row", monotonically_increasing_id()))
    nodes = _deduplicate_sketches(sketches)
    return _join_component_stats(
        sketches,
        _with_component_labels(
            nodes, _find_components(nodes, texts, similarity, block_members)
        ),
    )


def _find_components(
    nodes: DataFrame, texts: DataFrame, similarity: Similarity, block_members: int
) -> DataFrame:
    """Compute the connected components of the similarity graph over ``nodes``."""
    members = _assign_buckets(nodes, similarity, block_members)
    candidates = _fetch_candidates(nodes.join(members, "node", "semi"), texts)
    find_edges = partial(_links, candidates=candidates, similarity=similarity)
    roots = connected_components(
        find_edges(_build_chained_tiles(members.withColumn("label", col("node"))))
    )

    unresolved = _find_unresolved_members(members, roots)
    needs_rebucketing = col("outer_blocks") > _BLOCKS_PER_TILE
    if not unresolved.filter(needs_rebucketing).isEmpty():
        texts_to_rebucket = candidates.select("node", "text").join(
            unresolved.filter(needs_rebucketing), "node", "semi"
        )
        full_prefixes = map_chunks(
            texts_to_rebucket,
            lambda chunk: compute_full_prefixes(chunk["text"], similarity),
            PREFIX_SCHEMA,
        )
        members = _assign_buckets(store(full_prefixes), similarity, block_members)
        chained_tiles = _build_chained_tiles(_with_component_labels(members, roots))
        roots = connected_components(roots.union(find_edges(chained_tiles)))
        unresolved = unresolved.filter(~needs_rebucketing).union(
            _find_unresolved_members(members, roots)
        )
    if not unresolved.isEmpty():
        roots = connected_components(
            roots.union(find_edges(_build_remaining_tiles(unresolved)))
        )
    return roots


def _deduplicate_sketches(sketches: DataFrame) -> DataFrame:
    """Return one ``node`` per distinct shingle set with its sketch, row count and ``first`` row."""
    sort_key = struct(col("key.doc_id").isNull().alias("unnamed"), "key", "row")
    sketch_columns = (
        any_value(name).alias(name) for name in ("size", "prefix", "spare", "bitmap")
    )
    return store(
        sketches.filter(col("size") > 0)
        .groupBy("digest")
        .agg(F.min(sort_key).alias("first"), count("*").alias("rows"), *sketch_columns)
        .withColumn("node", col("first.row"))
    )


@stored
def _assign_buckets(
    nodes: DataFrame, similarity: Similarity, block_members: int
) -> DataFrame:
    """Assign nodes to buckets so that every matching pair shares at least one bucket.

    Each row has a ``bucket``, its number of ``blocks``, a member ``node`` and that node's ``share``
    of a block. A node belongs to its own size band and every lower band that could contain a match.
    Buckets with identical membership are deduplicated.
    """
    min_match_size = ceil(col("size") * similarity.percent / 100)
    bands = sequence(_size_band(min_match_size), _size_band(col("size")))
    block_share = greatest(col("size") / _SHINGLES_PER_MEMBER, lit(1)) / block_members
    members = store(
        _find_hubs(nodes)
        .withColumn("band", explode(bands))
        .select(
            xxhash64("hub", "band").alias("bucket"), "node", block_share.alias("share")
        )
    )
    membership_hash = struct(
        *(bit_xor(xxhash64("node", lit(seed))) for seed in range(2))
    )
    buckets = (
        members.groupBy("bucket")
        .agg(
            membership_hash.alias("roster"),
            count("*").alias("count"),
            F.sum("share").alias("blocks"),
        )
        .filter(col("count") > 1)
        .groupBy("roster")
        .agg(F.min("bucket").alias("bucket"), ceil(F.max("blocks")).alias("blocks"))
    )
    return members.join(store(buckets.drop("roster")), "bucket")


def _find_hubs(nodes: DataFrame) -> DataFrame:
    """Return ``node``, ``size`` and ``hub`` for the shared prefix shingles left after pruning.

    A shingle's hub is the smallest node with that shingle in its prefix. Near duplicates share many
    shingles but few hubs, so they are compared a few times rather than once per shingle. The
    ``spare`` most frequent shingles are pruned so boilerplate does not group unrelated documents.
    """
    postings = nodes.select("node", explode("prefix").alias("shingle"))
    shingle_stats = postings.groupBy("shingle").agg(
        count("*").alias("count"), F.min("node").alias("hub")
    )
    rarest_first = sort_array(collect_list(struct("count", "shingle", "hub")))
    required_hubs = F.slice("hubs", 1, greatest(F.size("hubs") - col("spare"), lit(0)))
    return (
        postings.join(store(shingle_stats.filter(col("count") > 1)), "shingle")
        .groupBy("node")
        .agg(rarest_first["hub"].alias("hubs"))
        .join(nodes.select("node", "size", "spare"), "node")
        .select("node", "size", explode(array_distinct(required_hubs)).alias("hub"))
    )


def _build_chained_tiles(members: DataFrame) -> DataFrame:
    """Assign blocks i and i + 1 to tile i, so a bucket of up to two blocks fits in one tile."""
    block = _block_id(col("blocks"))
    last_tile = greatest(col("blocks") - _BLOCKS_PER_TILE, lit(0))
    tile_indices = sequence(greatest(block - 1, lit(0)), least(block, last_tile))
    tiled = members.withColumn("number", explode(tile_indices))
    return tiled.select(xxhash64("bucket", "number").alias("tile"), "node", "label")


def _find_unresolved_members(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the labelled members of buckets where chained tiles may have missed a match.

    Each bucket's ``largest`` component occupies ``inner_blocks``; the rest occupy ``outer_blocks``.
    """
    members = store(
        _with_component_labels(members.filter(col("blocks") > _BLOCKS_PER_TILE), roots)
    )
    component_shares = members.groupBy("bucket", "label").agg(
        F.sum("share").alias("share")
    )
    bucket_stats = component_shares.groupBy("bucket").agg(
        max_by("label", "share").alias("largest"),
        ceil(F.sum("share") - F.max("share")).alias("outer_blocks"),
        ceil(F.max("share")).alias("inner_blocks"),
    )
    return store(
        members.join(store(bucket_stats.filter(col("outer_blocks") > 0)), "bucket")
    )


def _build_remaining_tiles(unresolved: DataFrame) -> DataFrame:
    """Build tiles pairing each member outside its bucket's largest component with all others."""
    outer_blocks = col("outer_blocks")
    inner_blocks = col("inner_blocks")
    in_largest = col("label") == col("largest")
    block = when(in_largest, outer_blocks + _block_id(inner_blocks)).otherwise(
        _block_id(outer_blocks)
    )
    paired_blocks = sequence(
        lit(0),
        when(in_largest, outer_blocks).otherwise(outer_blocks + inner_blocks) - 1,
    )
    tile = xxhash64("bucket", least("block", "met"), greatest("block", "met"))
    return (
        unresolved.select(
            "*", block.alias("block"), explode(paired_blocks).alias("met")
        )
        .filter(col("block") != col("met"))
        .select(tile.alias("tile"), "node", "label")
    )


def _fetch_candidates(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Materialize each node's ``size``, ``bitmap`` and ``text`` once for reuse across tiles."""
    candidates = nodes.select("node", "first.key", "size", "bitmap").join(texts, "key")
    return store(candidates.dropDuplicates(["key"]).drop("key"))


def _links(
    tiled: DataFrame, candidates: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return edges between component labels that connect all matching members of each tile."""
    members = tiled.join(candidates.drop("text"), "node")
    filtered = members.groupBy("tile").applyInArrow(
        lambda tile: tiles.filter_candidates(tile, similarity),
        StructType([*members.schema, *StructType.fromDDL("cell bigint")]),
    )
    return (
        filtered.join(candidates.select("node", "text"), "node")
        .groupBy("tile", "cell")
        .applyInArrow(
            lambda cell: tiles.verify_candidates(cell, similarity),
            "label bigint, other bigint",
        )
    )


def _with_component_labels(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return rows.join(roots, "node", "left").withColumn(
        "label", coalesce("root", "node")
    )


def _join_component_stats(sketches: DataFrame, nodes: DataFrame) -> DataFrame:
    nodes = store(nodes.select("digest", "label", "first", "rows"))
    aggregates = F.min("first").alias("keeper"), F.sum("rows").alias("component_size")
    components = store(nodes.groupBy("label").agg(*aggregates))
    return sketches.join(nodes.join(components, "label"), "digest", "left").select(
        "key",
        "key.doc_id",
        col("size").alias("n_shingles"),
        coalesce("keeper.key.doc_id", "key.doc_id").alias("component_id"),
        coalesce("component_size", lit(1)).alias("component_size"),
        (coalesce("keeper.row", "row") == col("row")).alias("kept"),
    )


def _size_band(size: Column) -> Column:
    return floor(log(_BAND_RATIO, size))


def _block_id(blocks: Column) -> Column:
    return pmod(xxhash64("bucket", "node"), blocks)
