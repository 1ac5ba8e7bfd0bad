"""Near-duplicate detection using a Hamming join on MinHash signatures.

Documents with identical shingle sets collapse into one node. The join generates candidate pairs,
each pair is verified against the full shingle sets, and each connected component of the verified
edges is a duplicate group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordkin.llm import minhash
from wordkin.llm.batches import rebatch_by_text_size
from wordkin.llm.documents import (
    DOCUMENT_KEY,
    document_key,
    join_on_document_key,
    sanitized_text,
)
from wordkin.llm.hamming_join import SKETCH, HammingIndex
from wordkin.llm.linking import find_connected_components, relabel
from wordkin.llm.minhash import SKETCH_SCHEMA, SimilarityConfig
from wordkin.operators.lookup import Lookup
from wordkin.runtime.scratch import checkpoint, checkpoint_with_metrics

SLICE_BYTES = 1 << 20


def _build_sketches_df(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(
            batches, SLICE_BYTES, 2 * SLICE_BYTES >> minhash.ROW_BITS
        ):
            key_columns = {name: batch[name] for name in DOCUMENT_KEY}
            yield pa.record_batch(
                key_columns | minhash.compute_sketches(batch["text"], similarity.width)
            )

    schema = f"doc_id long, text_hash long, {SKETCH_SCHEMA}, fingerprint binary"
    return texts.withColumn("doc_id", F.col("doc_id").cast("long")).mapInArrow(
        sketch_batches, schema
    )


def _confirm(
    candidates: DataFrame,
    nodes: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return the candidate pairs ``(a, b)`` whose full shingle sets meet the similarity threshold.

    Only the texts of candidates are shuffled or broadcast.
    """

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_shingles = lru_cache(maxsize=2)(similarity.shingles)
        for batch in batches:
            pairs = zip(batch["text_a"], batch["text_b"])
            is_similar = [
                similarity.links(get_shingles(a.as_py()), get_shingles(b.as_py()))
                for a, b in pairs
            ]
            yield batch.select(["a", "b"]).filter(pa.array(is_similar, pa.bool_()))

    pairs, metrics = checkpoint_with_metrics(candidates, n="count(*)")
    if not metrics["n"]:
        return pairs
    degrees = pairs.selectExpr("explode(array(a, b)) AS node").groupBy("node").count()
    # A single integer join key needs a much smaller hash table than a two-column key.
    join_key = F.xxhash64(F.col("doc_id").cast("long"), "text_hash").alias("key")
    candidate_nodes = Lookup.of(nodes.select("node", join_key).join(degrees, "node"))
    candidate_texts = candidate_nodes.join(
        texts.select(join_key, "text"), "key", spread_by=["key"]
    )
    text_lookup = Lookup.of(
        candidate_texts.select("node", "text", "count").distinct(), load="count"
    )
    for side, other_side in ("ba", "ab"):
        side_lookup = text_lookup.select(
            f"node AS {side}", f"binary(text) AS text_{side}"
        )
        pairs = side_lookup.join(pairs, side, spread_by=[other_side])
    return pairs.mapInArrow(verify_pairs, "a long, b long")


def find_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each input row to a near-duplicate group.

    Returns ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` and ``is_first``.
    ``component_id`` is the lowest id in the group, and is null only if all of its ids are null.
    ``is_first`` flags one document per group, plus any exact duplicates of its id and text. A row
    without words forms its own group.
    """
    texts = docs.select(*document_key(), sanitized_text().alias("text"))
    sketches = checkpoint(_build_sketches_df(texts, similarity))
    sort_key = F.struct(F.isnull("doc_id").alias("lacks_id"), *DOCUMENT_KEY)
    # Low node ids become bucket leaders, so give them to heavily duplicated texts, which tend to be
    # central to their group.
    node_id = F.expr(
        "shiftleft(64L - length(bin(copies)), 56) + monotonically_increasing_id()"
    )
    nodes, metrics = checkpoint_with_metrics(
        sketches.filter("n_shingles > 0")
        .groupBy("fingerprint", *SKETCH)
        .agg(F.min(sort_key).alias("first"), F.count("*").alias("copies"))
        .select("*", "first.doc_id", "first.text_hash", node_id.alias("node")),
        n="count(*)",
    )
    index = HammingIndex.of(nodes, metrics["n"])
    leader_edges = _confirm(
        index.leader_pairs(similarity.percent), nodes, texts, similarity
    )
    components = find_connected_components(leader_edges)
    cross_edges = _confirm(
        index.crossing_pairs(components, similarity.percent), nodes, texts, similarity
    )
    merges = find_connected_components(
        relabel(relabel(cross_edges, "a", components), "b", components).distinct()
    )

    members = nodes.selectExpr("fingerprint", "first", "node AS component")
    members = checkpoint(
        relabel(relabel(members, "component", components), "component", merges)
    )
    # Spark only splits a skewed join partition if the other side is not aggregated in that stage.
    representatives = checkpoint(
        members.groupBy("component").agg(F.min("first").alias("first"))
    )
    groups = members.drop("first").join(representatives, "component")
    representative = F.coalesce("first", sort_key)
    return sketches.join(groups, "fingerprint", "left").select(
        *DOCUMENT_KEY,
        "n_shingles",
        representative["doc_id"].alias("component_id"),
        (representative == sort_key).alias("is_first"),
    )


def deduplicate(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate group, with all of its columns.

    Ties between rows with the same id and text go to the row whose JSON representation sorts first.
    """
    duplicate_keys = Lookup.of(
        find_duplicate_groups(docs, similarity)
        .groupBy(*DOCUMENT_KEY, "is_first")
        .count()
        .filter("NOT is_first OR count > 1"),
        n_repeated="count_if(is_first)",
    )
    deduplicated = join_on_document_key(docs, duplicate_keys, "left_anti").select(
        "document"
    )
    if duplicate_keys.measures["n_repeated"]:
        tied_rows = (
            join_on_document_key(docs, duplicate_keys, "inner")
            .filter("is_first")
            .groupBy(*DOCUMENT_KEY)
        )
        first_by_json = F.min_by("document", F.to_json("document")).alias("document")
        deduplicated = deduplicated.union(
            tied_rows.agg(first_by_json).select("document")
        )
    return deduplicated.select("document.*")
