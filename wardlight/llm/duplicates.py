"""Near-duplicate document clustering using MinHash buckets and star-shaped candidate edges.

1. Documents with identical shingle sets are collapsed into one node.
2. The nodes in a bucket are compared with its hub (the smallest ID) instead of pairwise, so a node
   has at most one edge per band regardless of cluster size.
3. Two nodes in a bucket can be similar while neither is similar to the hub. Nodes in buckets that
   still span multiple components are compared with additional hubs, using prefix-filter buckets
   that are guaranteed not to miss a similar pair.

Every edge is verified against the full shingle sets. No step collects a whole bucket or cluster in
a single task.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlight.llm.blocks import temp_column_name
from wardlight.llm.components import ConnectedComponents
from wardlight.llm.minhash import MinHash
from wardlight.llm.steps import CheckpointStore
from wardlight.session import materialize

# An unresolved bucket gets about this many hubs in the first iteration, and the number grows by
# this factor in each subsequent iteration.
_HUB_GROWTH_FACTOR = 16


def find_near_duplicates(
    documents: DataFrame,
    threshold_pct: int = 75,
    minhash: MinHash = MinHash(),
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``threshold_pct``.

    Returns one row per input row with the integer ``key_col``, ``n_shingles``, ``component_id``
    (the smallest key in the connected component) and ``kept`` (whether that is the row's own key).
    Texts that are null or have no words never match. Rows with the same key are treated as one
    document. Rows with a null key are not compared: they are kept and have a null component.
    """
    if not 0 < threshold_pct <= 100:
        raise ValueError("percent must be between 1 and 100")
    texts = documents.select(
        F.col(key_col).cast("bigint").alias("id"), F.col(text_col).alias("text")
    )
    with CheckpointStore(documents.sparkSession, "duplicates") as steps:
        sketches = steps.store(minhash.add_sketches(texts).drop("text"))
        nodes = steps.store(
            sketches.filter("size > 0 AND id IS NOT NULL")
            .groupBy("digest", "size")
            .agg(F.min("id").alias("node"), F.first("buckets").alias("buckets"))
        )
        hub_pairs = _pair_with_hubs(nodes, steps)
        candidates = hub_pairs.select(
            F.explode(F.array("node", "hub")).alias("id")
        ).distinct()
        shingle_sets = minhash.add_sets(
            texts.join(steps.store(candidates), "id", "left_semi")
        )
        graph = _SimilarityGraph(
            steps,
            steps.store(shingle_sets.selectExpr("id AS node", "shingles")),
            threshold_pct,
        )
        graph.link_stars(hub_pairs)
        graph.link_rest(hub_pairs)

        members = sketches.join(nodes.drop("buckets"), ["digest", "size"], "left")
        component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
        return materialize(
            graph.components.label(members, "node", "component").select(
                F.col("id").alias(key_col),
                F.col("size").alias("n_shingles"),
                component.alias("component_id"),
                component.eqNullSafe(F.col("id")).alias("kept"),
            )
        )


def drop_near_duplicates(
    documents: DataFrame,
    threshold_pct: int = 75,
    minhash: MinHash = MinHash(),
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the documents that ``find_near_duplicates`` marks as kept, with all their columns.

    Rows with the same key are deduplicated to the one whose text sorts first. All rows with a null
    key are kept.
    """
    duplicates = find_near_duplicates(
        documents, threshold_pct, minhash, key_col, text_col
    ).filter("NOT kept")
    row_num_col = temp_column_name()
    has_key = F.col(key_col).isNotNull()
    window = Window.partitionBy(key_col).orderBy(F.col(text_col).asc_nulls_last())
    numbered = documents.filter(has_key).withColumn(
        row_num_col, F.row_number().over(window)
    )
    deduplicated = (
        numbered.filter(F.col(row_num_col) == 1)
        .drop(row_num_col)
        .join(duplicates.select(key_col), key_col, "left_anti")
    )
    return documents.filter(~has_key).unionByName(deduplicated)


def _pair_with_hubs(nodes: DataFrame, steps: CheckpointStore) -> DataFrame:
    """Pair each non-hub node in a bucket with that bucket's hub."""
    entries = nodes.select("node", "size", F.explode("buckets").alias("bucket"))
    hubs = entries.groupBy("bucket").agg(
        F.min("node").alias("hub"),
        F.min_by("size", "node").alias("hub_size"),
        F.count("*").alias("nodes"),
    )
    hubs = steps.store(hubs.filter("nodes > 1").drop("nodes"))
    return steps.store(entries.join(hubs, "bucket").filter("node != hub"))


class _SimilarityGraph:
    """Tracks the connected components formed by verified edges between ``shingle_sets`` nodes."""

    def __init__(
        self, steps: CheckpointStore, shingle_sets: DataFrame, threshold_pct: int
    ):
        self.components = ConnectedComponents(steps)
        self._store = steps.store
        self._sets = shingle_sets
        self._percent = threshold_pct

    def link_stars(self, hub_pairs: DataFrame) -> None:
        """Compare every node with its hubs and merge the matches.

        Each node is first compared with the hub it shares the most buckets with. This merges most
        of a cluster, and the remaining edges within a component can then be skipped.
        """
        min_size = F.least("size", "hub_size")
        max_size = F.greatest("size", "hub_size")
        edges = (
            hub_pairs.filter(100 * min_size >= self._percent * max_size)
            .groupBy("node", "hub")
            .count()
        )
        window = Window.partitionBy("node").orderBy(F.desc("count"), "hub")
        edges = self._store(
            edges.withColumn("likeliest", F.row_number().over(window) == 1)
        )
        for batch in (edges.filter("likeliest"), edges.filter("NOT likeliest")):
            labelled = self.components.label(batch, "node", "component")
            self._confirm(self.components.label(labelled, "hub", "hub_component"))

    def link_rest(self, hub_pairs: DataFrame) -> None:
        """Find all remaining matches among non-hub nodes in buckets that span multiple components.

        Each iteration picks hubs in every unresolved bucket, compares them with nodes in other
        components and then removes them. A bucket is resolved once its remaining nodes are in one
        component or are too dissimilar to match.
        """
        hub_pairs = self.components.label(
            hub_pairs.select("bucket", "node"), "node", "component"
        )
        unresolved = self._store(_multi_component_buckets(hub_pairs))
        if unresolved.isEmpty():
            return
        nodes = (
            hub_pairs.join(unresolved, "bucket", "left_semi")
            .select("node", "component")
            .distinct()
        )
        entries = self._rare_shingles(nodes)
        for iteration in count(1):
            entries = self.components.label(entries, "node", "component")
            buckets = self._store(_unresolved_buckets(entries))
            if buckets.isEmpty():
                return
            entries = self._store(_choose_hubs(entries, buckets, iteration))
            hubs = entries.filter("is_hub").select(
                "bucket", "node", "component", "size", "reach"
            )
            hubs = hubs.toDF("bucket", "hub", "hub_component", "hub_size", "hub_reach")
            edges = entries.join(hubs, "bucket").filter(
                "size <= hub_reach AND hub_size <= reach"
            )
            self._confirm(
                edges.select("node", "hub", "component", "hub_component").distinct()
            )
            entries = entries.filter("NOT is_hub").select(
                "bucket", "node", "size", "reach"
            )

    def _rare_shingles(self, nodes: DataFrame) -> DataFrame:
        """Bucket nodes by shingle so that any two similar nodes in different components share one.

        This is prefix filtering. If the rarest shingle shared by two sets is the ``k``-th most
        frequent in one of them, they share at most ``k`` shingles. Each set is therefore indexed
        only under its rarest few, each with a ``reach``: the size of the largest set it could match
        with ``k`` shared shingles. A passage quoted by many documents is not among their rarest
        shingles unless they contain little else.
        See Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).
        """
        postings = self._store(self._sets.join(nodes, "node")).select(
            "node",
            "component",
            F.size("shingles").cast("bigint").alias("size"),
            F.explode("shingles").alias("bucket"),
        )
        frequency_window = Window.partitionBy("node").orderBy(
            F.desc("entries"), "bucket"
        )
        shared_postings = postings.join(
            self._store(_multi_component_buckets(postings)), "bucket"
        )
        ranked = shared_postings.withColumn(
            "k", F.row_number().over(frequency_window).cast("bigint")
        )
        max_match_size = F.expr(f"{100 + self._percent} * k DIV {self._percent} - size")
        prefix_postings = ranked.filter(
            100 * F.col("k") >= self._percent * F.col("size")
        )
        return self._store(
            prefix_postings.select(
                "bucket", "node", "size", max_match_size.alias("reach")
            )
        )

    def _confirm(self, edges: DataFrame) -> None:
        """Verify cross-component edges against the full shingle sets and merge the matches."""
        pairs = (
            edges.filter("component != hub_component")
            .join(self._sets, "node")
            .join(self._sets.toDF("hub", "hub_shingles"), "hub")
        )
        is_similar = self._alike(F.col("shingles"), F.col("hub_shingles"))
        self.components.merge(
            pairs.filter(is_similar).select("component", "hub_component")
        )

    def _alike(self, left: Column, right: Column) -> Column:
        intersection_size = F.size(F.array_intersect(left, right)).cast("bigint")
        total_size = F.size(left).cast("bigint") + F.size(right)
        return (100 + self._percent) * intersection_size >= self._percent * total_size


def _multi_component_buckets(entries: DataFrame) -> DataFrame:
    """Return the buckets that span multiple components, with their row count as ``entries``."""
    is_multi_component = (F.min("component") != F.max("component")).alias("several")
    buckets = entries.groupBy("bucket").agg(
        F.count("*").alias("entries"), is_multi_component
    )
    return buckets.filter("several").drop("several")


def _unresolved_buckets(entries: DataFrame) -> DataFrame:
    """Return the buckets that may still contain a match, with the statistics for hub selection."""
    component_stats = entries.groupBy("bucket", "component").agg(
        F.count("*").alias("nodes"),
        F.min(F.struct("size", "node")).alias("smallest"),
        F.max("reach").alias("reach"),
    )
    buckets = component_stats.groupBy("bucket").agg(
        F.max(F.struct("nodes", "component"))["component"].alias("main_component"),
        (F.sum("nodes") - F.max("nodes")).alias("outsiders"),
        F.min("smallest").alias("smallest"),
        F.max("reach").alias("longest_reach"),
    )
    return buckets.filter("outsiders > 0 AND smallest.size <= longest_reach")


def _choose_hubs(entries: DataFrame, buckets: DataFrame, iteration: int) -> DataFrame:
    """Filter to the entries that can still match, and flag the hubs for this ``iteration``.

    The smallest set is always a hub, since it is within every remaining entry's ``reach``. The
    other hubs are sampled from outside the bucket's largest component, because the bucket is
    resolved once those nodes are removed.
    """
    sample_hash = F.pmod(F.xxhash64("node", F.lit(iteration)), F.col("outsiders"))
    is_sampled = (F.col("component") != F.col("main_component")) & (
        sample_hash < _HUB_GROWTH_FACTOR**iteration
    )
    is_hub = is_sampled | (F.col("node") == F.col("smallest.node"))
    candidates = entries.join(buckets, "bucket").filter(
        "smallest.size <= reach AND size <= longest_reach"
    )
    return candidates.select(*entries.columns, is_hub.alias("is_hub"))
