"""Cluster near-duplicate documents using LSH banding of HyperMinHash sketches.

Documents with the same shingle set collapse into one node, and nodes that match on a band of
registers share a bucket. Each node is first compared with the most central node in its buckets,
which connects a duplicate cluster of any size in linear time. Buckets that still span several
components are then processed in tiles of bounded size, so no candidate is dropped and their pairs
are never materialized as rows. Each comparison uses a collision-corrected estimate, followed by
verification against the full sets.

Tiling is quadratic in the number of members that are still unconnected. When there are many, as
with pages that share a template, an exact prefix filter first rebuckets them and prunes those that
cannot match.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    every,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from quorumscope.llm import hyperminhash
from quorumscope.llm.batches import (
    to_record_batch,
    batch_rows_by_size,
    iter_rows,
    to_spark_schema,
)
from quorumscope.llm.linking import LINK_SCHEMA, JaccardLinker
from quorumscope.llm.prefix_filter import bucket_by_rare_shingles
from quorumscope.llm.text import text_hash, text_or_empty
from quorumscope.operators.components import connected_components
from quorumscope.operators.joins import broadcast_if_small, lookup_join
from quorumscope.operators.tiles import TILE_KEYS, tiles_across_components
from quorumscope.scratch import (
    early_shuffle_cleanup,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# Approximate maximum number of shingles per block. A tile consists of two blocks.
BLOCK_SHINGLES = 1 << 20
# Buckets with more members than this outside their largest component are prefix-filtered.
MAX_UNMATCHED_NODES = 32
# Salting spreads the comparisons against one central set over up to this many tasks.
_NUM_SALTS = 1024
_BATCH_BYTES = 1 << 22

_SKETCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "n_shingles": pa.int64(),
        "digest": pa.binary(),
        "registers": pa.binary(),
    }
)
_SHINGLE_SET_SCHEMA = pa.schema({"digest": pa.binary(), "shingles": pa.binary()})


def near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-5,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``text_hash`` for each row.

    A document's shingles are its distinct n-grams of ``shingle_words`` words, with ASCII letters
    lowercased; a shorter text is a single shingle. Shingle sets are linked if their Jaccard
    similarity is at least ``threshold``; see ``JaccardLinker`` for ``miss_rate``. ``component_id``
    is the smallest id in the connected component, and that document is marked ``kept``.

    Rows with no words or a null id are never linked and always kept. Duplicate rows get the same
    result, and rows that only share an id are separate documents. Other columns are ignored, and
    empty input returns no rows. A text is limited to 250 million words.
    """
    linker = JaccardLinker(threshold, miss_rate)
    texts = documents.select(
        col("doc_id").cast("long"),
        text_hash(),
        text_or_empty().cast("binary").alias("text"),
    )
    with early_shuffle_cleanup(documents.sparkSession):
        sketches = materialize(_compute_sketches(texts, shingle_words))
        nodes = materialize(_build_nodes(sketches, linker))
        members = materialize(_get_shared_bucket_members(nodes))
        candidates = materialize(
            _with_shingle_sets(nodes, members, texts, shingle_words)
        )

        members = materialize(_with_central_nodes(members))
        components = _compute_components(
            _link_to_central_sets(members.filter("tried"), candidates, linker)
        )
        members, components = _prune_large_buckets(
            members, components, candidates, linker
        )
        remaining_links = _link_across_components(
            members, components, candidates, linker, block_shingles
        )
        components = _merge_components(components, remaining_links)
        labelled = lookup_join(
            sketches.drop("registers"),
            _get_component_min_ids(nodes, components),
            "digest",
        )

    doc_id = col("doc_id")
    component_id = when(doc_id.isNotNull(), coalesce("smallest_id", doc_id))
    return labelled.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(doc_id).alias("kept"),
        "text_hash",
    )


def _compute_sketches(texts: DataFrame, shingle_words: int) -> DataFrame:
    def sketch_text(text: bytes) -> tuple[int, bytes, bytes]:
        shingles = hyperminhash.build_shingle_set(text, shingle_words)
        registers = hyperminhash.compute_sketch(shingles)
        return len(shingles), xxhash.xxh3_128_digest(shingles), registers.tobytes()

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batch_rows_by_size(iter_rows(batches), _BATCH_BYTES):
            yield to_record_batch(
                [(*key, *sketch_text(text)) for *key, text in rows], _SKETCH_SCHEMA
            )

    return texts.mapInArrow(sketch_batches, to_spark_schema(_SKETCH_SCHEMA))


def _build_nodes(sketches: DataFrame, linker: JaccardLinker) -> DataFrame:
    """Assign a ``node`` id and LSH ``buckets`` to each distinct non-empty shingle set."""

    @arrow_udf("array<long>")
    def band_keys(registers: pa.Array) -> pa.Array:
        keys = [
            linker.band_keys(np.frombuffer(row, np.uint16))
            for row in registers.to_pylist()
        ]
        return pa.array(keys, pa.list_(pa.int64()))

    return (
        sketches.filter(col("doc_id").isNotNull() & (col("n_shingles") > 0))
        .groupBy("digest", "n_shingles", "registers")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
        .withColumn("buckets", band_keys("registers"))
        .withColumn("node", monotonically_increasing_id())
    )


def _get_shared_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return a row per shared ``bucket`` and ``node``. ``centrality`` counts a node's collisions."""
    entries = nodes.select(
        "node", "doc_id", "n_shingles", explode("buckets").alias("bucket")
    )
    shared_buckets = entries.groupBy("bucket").count().filter(col("count") > 1)
    return (
        lookup_join(entries, shared_buckets, "bucket")
        .filter(col("count").isNotNull())
        .withColumn(
            "centrality", F.sum(col("count") - 1).over(Window.partitionBy("node"))
        )
        .drop("count")
    )


def _with_central_nodes(members: DataFrame) -> DataFrame:
    """Add each bucket's ``central`` node and a ``tried`` flag marking first-pass comparisons."""
    central = F.max(struct("centrality", "node")).alias("central")
    is_most_central = col("central") == F.max("central").over(
        Window.partitionBy("node")
    )
    return lookup_join(
        members, members.groupBy("bucket").agg(central), "bucket"
    ).select(
        "bucket",
        "node",
        "n_shingles",
        col("central.node").alias("central"),
        (is_most_central | (col("node") == col("central.node"))).alias("tried"),
    )


def _with_shingle_sets(
    nodes: DataFrame, members: DataFrame, texts: DataFrame, shingle_words: int
) -> DataFrame:
    """Return ``registers`` and ``shingles`` per member ``node``, reshingling only their texts."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batch_rows_by_size(iter_rows(batches), _BATCH_BYTES):
            shingle_sets = (
                hyperminhash.build_shingle_set(text, shingle_words).tobytes()
                for (text,) in rows
            )
            yield to_record_batch(
                [
                    (xxhash.xxh3_128_digest(shingles), shingles)
                    for shingles in shingle_sets
                ],
                _SHINGLE_SET_SCHEMA,
            )

    candidate_ids = broadcast_if_small(members.select("node", "doc_id").distinct())
    return (
        texts.join(candidate_ids, "doc_id", "left_semi")
        .select("text")
        .mapInArrow(shingle_batches, to_spark_schema(_SHINGLE_SET_SCHEMA))
        .dropDuplicates(["digest"])
        .join(nodes.join(candidate_ids, "node", "left_semi"), "digest")
        .select("node", "registers", "shingles")
    )


def _link_to_central_sets(
    members: DataFrame, candidates: DataFrame, linker: JaccardLinker
) -> DataFrame:
    salt = pmod(xxhash64("node"), lit(_NUM_SALTS)).alias("salt")
    pairs = members.filter("node != central").select("node", "central", salt).distinct()
    central_sets = candidates.toDF("central", "central_registers", "central_shingles")
    salted_sets = (
        pairs.select("central", "salt").distinct().join(central_sets, "central")
    )
    return (
        pairs.join(candidates, "node")
        .join(salted_sets, ["central", "salt"])
        .select(*candidates.columns, *central_sets.columns)
        .mapInArrow(linker.link_pairs, to_spark_schema(LINK_SCHEMA))
    )


def _prune_large_buckets(
    members: DataFrame,
    components: DataFrame,
    candidates: DataFrame,
    linker: JaccardLinker,
) -> tuple[DataFrame, DataFrame]:
    """Prefix-filter large buckets. Return the members left to tile and the updated components."""
    unresolved_buckets = (
        members.join(components, "node", "left")
        .groupBy("bucket", coalesce("component", "node"))
        .agg(count("*").alias("n"), every("tried").alias("tried"))
        .groupBy("bucket")
        .agg(
            (F.sum("n") - F.max("n")).alias("strays"), every("tried").alias("all_tried")
        )
        .filter(col("strays") > 0)
    )
    in_large_bucket = col("strays") > MAX_UNMATCHED_NODES
    unresolved_members, metrics = materialize_with_metrics(
        lookup_join(members, unresolved_buckets, "bucket").filter(col("strays") > 0),
        crowd=count_if(in_large_bucket),
    )
    # Drop a central node from its bucket once it has been compared with every other member.
    members = unresolved_members.filter(~in_large_bucket).filter(
        "node != central OR NOT all_tried"
    )
    members = members.select("bucket", "node", "n_shingles", "central")
    if not metrics["crowd"]:
        return members, components

    # The prefix filter covers all pairs of large-bucket nodes, even those sharing a small bucket.
    large_bucket_nodes = broadcast_if_small(
        unresolved_members.filter(in_large_bucket).select("node").distinct()
    )
    other_node_counts = (
        members.join(large_bucket_nodes, "node", "left_anti").groupBy("bucket").count()
    )
    members = (
        lookup_join(members, other_node_counts, "bucket")
        .filter(col("count") > 0)
        .drop("count")
    )
    large_bucket_sets = candidates.join(large_bucket_nodes, "node", "left_semi")
    rebucketed = bucket_by_rare_shingles(large_bucket_sets, linker.threshold)
    rebucketed = materialize(rebucketed.filter("node != central"))
    links = _link_to_central_sets(rebucketed, large_bucket_sets, linker)
    return materialize(members.unionByName(rebucketed)), _merge_components(
        components, links
    )


def _link_across_components(
    members: DataFrame,
    components: DataFrame,
    candidates: DataFrame,
    linker: JaccardLinker,
    block_shingles: int,
) -> DataFrame:
    weight = col("n_shingles") + hyperminhash.NUM_BUCKETS
    weighted_members = _merge_overlapping_buckets(members).withColumn("weight", weight)
    return (
        tiles_across_components(weighted_members, components, block_shingles)
        .join(candidates, "node")
        .groupBy(*TILE_KEYS)
        .applyInArrow(lambda tile: linker.link_tile(tile), to_spark_schema(LINK_SCHEMA))
    )


def _merge_overlapping_buckets(members: DataFrame) -> DataFrame:
    """Merge buckets that share a central node when doing so reduces the number of comparisons.

    A large duplicate cluster fills a bucket in every band. The merged bucket sorts before all
    bands, so none of its pairs is skipped as already compared in an earlier band.
    """
    n_pairs = F.pow("count", 2)
    bucket_costs = (
        members.groupBy("central", "bucket").count().select("central", n_pairs)
    )
    negated_merged_costs = members.groupBy("central").agg(
        -F.pow(count_distinct("node"), 2)
    )
    merged_buckets = (
        bucket_costs.union(negated_merged_costs)
        .toDF("central", "saved")
        .groupBy("central")
        .agg(F.sum("saved").alias("saved"))
        .filter(col("saved") > 0)
        .select("central", (-1 - col("central")).alias("merged"))
    )
    bucket = coalesce("merged", "bucket").alias("bucket")
    return (
        lookup_join(members, merged_buckets, "central")
        .select(bucket, "node", "n_shingles")
        .distinct()
    )


def _get_component_min_ids(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Return the component's ``smallest_id`` for each ``digest`` that has duplicates or links."""
    duplicate_nodes = materialize(
        nodes.join(components, "node", "left")
        .filter(col("component").isNotNull() | (col("copies") > 1))
        .select("digest", "doc_id", coalesce("component", "node").alias("component"))
    )
    min_ids = duplicate_nodes.groupBy("component").agg(
        F.min("doc_id").alias("smallest_id")
    )
    return lookup_join(duplicate_nodes, min_ids, "component").select(
        "digest", "smallest_id"
    )


def _merge_components(components: DataFrame, links: DataFrame) -> DataFrame:
    return _compute_components(components.toDF("a", "b").unionByName(links))


def _compute_components(links: DataFrame) -> DataFrame:
    materialized_links, n_links = materialize_with_count(links)
    return connected_components(materialized_links, n_edges=n_links)
