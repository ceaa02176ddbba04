"""Group near-duplicate documents with MinHash LSH, verifying every edge on the full shingle sets.

1. Documents with identical shingle sets collapse into one node, so exact duplicates add no work.
2. Nodes whose signatures match on an entire band share a bucket.
3. Each bucket yields a star of candidate edges instead of all pairs: one edge from each member to
   the most central member.
4. Members that the star leaves unconnected may still be similar to other members. These are
   compared exactly, in tiles of bounded size that return only a spanning forest.
5. The connected components of the verified edges form the groups.

Any two documents that share a bucket and meet the similarity threshold therefore end up in the same
group. With the default 48 bands of 7 rows, a pair with similarity 0.8 shares no bucket with a
probability of about 1e-5.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.columns import alias_columns
from loanbook.llm import arrays, one_permutation
from loanbook.llm.components import connected_components
from loanbook.llm.frames import (
    DOC_KEY,
    distinct_documents,
    with_document_key,
    store,
    store_small,
    join_group_aggregates,
)
from loanbook.llm.texts import text_udf
from loanbook.operators.joins import broadcast_if_small

# The low bits of a node id hold its serial number; the high bits make central nodes sort first.
_SERIAL_BITS = 56
_MIN_WEIGHT = 512
_MATRIX_COLUMNS = 4096


@dataclass(frozen=True)
class MinHashSettings:
    """Documents are linked if the Jaccard similarity of their shingles is at least ``min_percent``."""

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 48
    band_rows: int = 7
    # Shingles per side of a tile. Controls task size and does not affect the result.
    block_shingles: int = 1 << 18

    def similar(
        self, intersection_size: Column | np.ndarray, size_sum: Column | np.ndarray
    ) -> Column | np.ndarray:
        return 100 * intersection_size >= self.min_percent * (
            size_sum - intersection_size
        )


DEFAULT_MINHASH_SETTINGS = MinHashSettings()


def near_duplicate_groups(
    docs: DataFrame, settings: MinHashSettings = DEFAULT_MINHASH_SETTINGS
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Shingles are word n-grams with A-Z lowercased; a text with fewer than n words is one shingle.
    Each group is identified by its smallest id, and that document is kept. Null, empty or blank text
    has no shingles and forms its own group. Null and duplicate ids are handled as in
    ``frames.with_document_key``: duplicate rows get the same result. Other columns are ignored, and
    empty input returns no rows.
    """
    groups = _assign_groups(with_document_key(docs), settings)
    return groups.select(
        "doc_id", "n_shingles", F.col("head.doc_id").alias("component_id"), "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = DEFAULT_MINHASH_SETTINGS
) -> DataFrame:
    """Return exactly one row per :func:`near_duplicate_groups` group, preserving all columns."""
    keyed_docs = with_document_key(docs)
    duplicates = (
        _assign_groups(keyed_docs, settings).filter(~F.col("kept")).select(*DOC_KEY)
    )
    duplicates = store_small(duplicates, "duplicates")
    retained_docs = keyed_docs.select(*DOC_KEY, "row").join(
        broadcast_if_small(duplicates), DOC_KEY, "left_anti"
    )
    return distinct_documents(retained_docs).select("row.*")


def _assign_groups(docs: DataFrame, settings: MinHashSettings) -> DataFrame:
    sketch_udf = text_udf(
        partial(_compute_sketches, settings),
        "n_shingles long, fingerprint binary, buckets array<long>",
    )
    sketched_docs = docs.select("doc_id", *DOC_KEY, sketch_udf("text").alias("sketch"))
    sketches = store(sketched_docs.select("doc_id", *DOC_KEY, "sketch.*"), "sketches")
    doc_key = F.struct(*DOC_KEY, "doc_id")
    set_aggs = alias_columns(
        first=F.min(doc_key), size=F.first("n_shingles"), buckets=F.first("buckets")
    )
    distinct_sets = (
        sketches.filter("n_shingles > 0").groupBy("fingerprint").agg(*set_aggs)
    )
    sets = store(
        distinct_sets.withColumn("serial", F.monotonically_increasing_id()), "sets"
    )

    stars = _star_edges(sets)
    nodes = stars.select("node").distinct()
    nodes = nodes.join(sets, F.col("node") % (1 << _SERIAL_BITS) == F.col("serial"))
    nodes = store_small(nodes.select("node", "size", "first"), "nodes")
    shingles = _compute_candidate_shingles(nodes, docs, settings)
    candidates = stars.filter("node != centre")
    links = store_small(_verify_edges(candidates, shingles, settings), "links")
    member_links = store_small(
        _links_between_members(candidates, nodes, links, shingles, settings), "links"
    )

    components = nodes.join(
        connected_components(links.union(member_links)), "node", "left"
    )
    components = components.withColumn("component", F.coalesce("component", "node"))
    representatives = components.groupBy("component").agg(F.min("first").alias("head"))
    representatives = join_group_aggregates(
        components, representatives, "component"
    ).select("first", "head")
    set_representatives = sets.select("fingerprint", "first").join(
        representatives, "first", "left"
    )
    return (
        sketches.drop("buckets")
        .join(set_representatives, "fingerprint", "left")
        .withColumn("head", F.coalesce("head", "first", doc_key))
        .withColumn("kept", F.col("head") == doc_key)
    )


def _compute_sketches(settings: MinHashSettings, texts: pa.Array) -> pa.StructArray:
    hashes, offsets = one_permutation.shingle_sets(texts, settings.shingle_words)
    probes = one_permutation.probe_orders(settings.bands * settings.band_rows)
    signatures = one_permutation.minhash_signatures(hashes, offsets, probes)
    buckets = one_permutation.band_buckets(signatures, settings.bands)
    digests = [
        xxhash.xxh3_128_digest(hashes[start:end]) for start, end in pairwise(offsets)
    ]
    return arrays.struct_array(
        n_shingles=np.diff(offsets),
        fingerprint=pa.array(digests, pa.binary()),
        buckets=arrays.list_array(
            buckets.ravel(), np.arange(len(offsets)) * settings.bands
        ),
    )


def _star_edges(sets: DataFrame) -> DataFrame:
    """Return the distinct (``node``, ``centre``) edges of all shared buckets, including self-loops.

    The centre is the member with the most bucket collisions across all bands. Among edited copies,
    that is the one closest to the original, so the most edges pass verification.
    """
    members = sets.select("serial", F.explode("buckets").alias("bucket"))
    shared_buckets = members.groupBy("bucket").count().filter(F.col("count") > 1)
    collision_count = F.sum("count").over(Window.partitionBy("serial"))
    node_id = F.shiftleft(
        127 - F.floor(3 * F.log2(collision_count)), _SERIAL_BITS
    ) + F.col("serial")
    ranked = join_group_aggregates(members, shared_buckets, "bucket").select(
        "bucket", node_id.alias("node")
    )
    ranked = store_small(ranked, "members")
    centres = ranked.groupBy("bucket").agg(F.min("node").alias("centre"))
    stars = join_group_aggregates(ranked, centres, "bucket").drop("bucket").distinct()
    return store_small(stars, "stars")


def _compute_candidate_shingles(
    nodes: DataFrame, docs: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Recompute the full shingle sets, only for documents in a candidate pair."""

    def compute_shingles(texts: pa.Array) -> pa.ListArray:
        hashes, offsets = one_permutation.shingle_sets(texts, settings.shingle_words)
        return arrays.list_array(hashes.view(np.int64), offsets)

    candidate_keys = broadcast_if_small(
        nodes.select("node", "first.id", "first.variant")
    )
    texts = (
        docs.join(candidate_keys, DOC_KEY)
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    shingles = text_udf(compute_shingles, "array<long>")("text")
    return store(texts.select("node", shingles.alias("shingles")), "shingles")


def _verify_edges(
    edges: DataFrame, shingles: DataFrame, settings: MinHashSettings
) -> DataFrame:
    pairs = edges.join(shingles, "node").join(
        shingles.toDF("centre", "central"), "centre"
    )
    intersection_size = F.size(F.array_intersect("shingles", "central")).cast("long")
    is_similar = settings.similar(
        intersection_size, F.size("shingles") + F.size("central")
    )
    return pairs.filter(is_similar).select("node", "centre")


def _links_between_members(
    edges: DataFrame,
    nodes: DataFrame,
    links: DataFrame,
    shingles: DataFrame,
    settings: MinHashSettings,
) -> DataFrame:
    """Return links that give each star's members the same connectivity as an all-pairs comparison.

    Nodes with the same ``label`` (their smallest verified centre) are already connected. Only members
    whose label differs from their centre's, flagged ``loose``, need to be compared with the others.
    """
    label = F.min(F.coalesce("centre", "node")).alias("label")
    labels = nodes.join(links, "node", "left").groupBy("node", "size").agg(label)
    labels = store_small(labels, "labels")
    members = (
        edges.join(labels, "node")
        .join(labels.drop("size").toDF("centre", "centre_label"), "centre")
        .withColumn("loose", F.col("label") != F.col("centre_label"))
    )
    members = store_small(members, "members")
    is_loose = F.col("loose")

    def n_blocks(condition: Column) -> Column:
        weight = F.when(condition, F.greatest("size", F.lit(_MIN_WEIGHT))).otherwise(0)
        return F.ceil(F.sum(weight) / settings.block_shingles)

    aggs = alias_columns(
        members=F.count("*"),
        loose_blocks=n_blocks(is_loose),
        firm_blocks=n_blocks(~is_loose),
    )
    unresolved_stars = (
        members.groupBy("centre").agg(*aggs).filter("members > 1 AND loose_blocks > 0")
    )
    node_hash = F.xxhash64("node")
    loose_blocks = F.col("loose_blocks")
    block_id = F.when(is_loose, F.pmod(node_hash, loose_blocks))
    block_id = block_id.otherwise(loose_blocks + F.pmod(node_hash, "firm_blocks"))
    num_partners = loose_blocks + F.when(is_loose, F.col("firm_blocks")).otherwise(0)
    tile_members = (
        join_group_aggregates(members, unresolved_stars, "centre")
        .withColumn("block", block_id)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_partners - 1)))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .select("centre", "low", "high", "block", "node", "label")
    )

    def compute_tile_links(tile: pa.Table) -> pa.Table:
        return _spanning_links(tile, settings)

    tiles = tile_members.join(shingles, "node").groupBy("centre", "low", "high")
    return tiles.applyInArrow(compute_tile_links, "node long, centre long")


def _spanning_links(tile: pa.Table, settings: MinHashSettings) -> pa.Table:
    """Compare a tile's two blocks and link each label to the smallest label in its component."""
    left, right = (
        tile.filter(pc.equal(tile["block"], tile[side])) for side in ("low", "high")
    )
    sizes = [
        pc.list_value_length(side["shingles"]).to_numpy() for side in (left, right)
    ]
    intersection_sizes = _intersection_sizes(left["shingles"], right["shingles"])
    rows, columns = np.nonzero(
        settings.similar(intersection_sizes, np.add.outer(*sizes))
    )
    labels = np.unique(tile["label"].to_numpy())
    src = np.searchsorted(labels, left["label"].to_numpy())[rows]
    dst = np.searchsorted(labels, right["label"].to_numpy())[columns]
    min_labels = labels.copy()
    while np.any(min_labels[src] != min_labels[dst]):
        np.minimum.at(min_labels, src, min_labels[dst])
        np.minimum.at(min_labels, dst, min_labels[src])
    return pa.table({"node": labels, "centre": min_labels}).filter(labels != min_labels)


def _intersection_sizes(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices of the shared shingles."""
    sides = [side.combine_chunks() for side in (left, right)]
    hashes = [side.flatten().to_numpy() for side in sides]
    sorted_hashes = [np.sort(values) for values in hashes]
    shared_hashes = np.intersect1d(
        *(values[arrays.run_starts(values)] for values in sorted_hashes), True
    )
    col_indices = [
        pc.index_in(values, pa.array(shared_hashes)).fill_null(-1).to_numpy()
        for values in hashes
    ]
    row_indices = [pc.list_parent_indices(side).to_numpy() for side in sides]
    intersection_sizes = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(shared_hashes), _MATRIX_COLUMNS):
        width = min(_MATRIX_COLUMNS, len(shared_hashes) - start)
        matrices = [np.zeros((len(side), width), np.float32) for side in sides]
        for matrix, rows, columns in zip(matrices, row_indices, col_indices):
            in_chunk = (start <= columns) & (columns < start + width)
            matrix[rows[in_chunk], columns[in_chunk] - start] = 1
        intersection_sizes += (matrices[0] @ matrices[1].T).astype(np.int64)
    return intersection_sizes
