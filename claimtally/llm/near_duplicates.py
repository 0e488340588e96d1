"""Cluster near duplicates using MinHash LSH buckets, star-shaped candidate graphs and exact verification.

Documents with identical shingle sets collapse to one node, so exact duplicates add no comparisons. Each
bucket yields a star of candidate pairs: one centre paired with every other member. That resolves nearly every
bucket. However, two members can match each other without matching the centre, so buckets that still span
several components get further rounds. Their members are regrouped by their rarest shingles (prefix
filtering), which loses no matches and produces few false candidates.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimtally.llm.components import find_connected_components
from claimtally.llm.minhash import MinHash, compute_set_digests
from claimtally.llm.tables import (
    MAX_BROADCAST_DOCS,
    DOC_KEY_TYPE,
    Store,
    join_doc_attributes,
    doc_key,
    find_hot_groups,
    select_keyed_text,
    repeat_rows,
    materialize,
    with_totals,
    workspace,
)
from claimtally.llm.words import map_texts
from claimtally.operators.skew import GroupSizes, broadcast_if_small, fits_broadcast

# A few extra centres find most remaining matches. The rest rarely match, so they are ruled out with many
# centres per round. At 1,000 or more, Spark no longer applies the window group limit before the shuffle.
_FEW_CENTRES, _MANY_CENTRES = 64, 999


def cluster_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return each row's doc_id, n_shingles, component_id (the lowest id in its cluster) and kept flag.

    Matching is ASCII case-insensitive. A text without words matches nothing. Duplicate rows get the same
    result. Null ids sort last, so a row with a null id is kept only if every id in its cluster is null.
    """
    return _assign_clusters(docs, minhash).select(
        "doc.doc_id",
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        F.col("doc.doc_id").eqNullSafe(F.col("first.doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep exactly one row per cluster, the one with the lowest id, preserving all columns."""
    changes = (
        _assign_clusters(docs, minhash)
        .groupBy("doc", (F.col("doc") == F.col("first")).cast("int").alias("copies"))
        .agg(F.count("*").alias("given"))
        .filter("copies != given")
    )
    return repeat_rows(docs, doc_key(), changes)


def _assign_clusters(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each row's `doc`, `n_shingles`, and its cluster's representative document as `first`."""
    texts = select_keyed_text(docs)
    with workspace(docs.sparkSession) as store:
        schema = (
            f"doc {DOC_KEY_TYPE}, n_shingles long, node binary, buckets array<long>"
        )
        signatures = store(
            map_texts(texts, partial(_compute_signatures, minhash), schema)
        )
        non_empty = signatures.filter("n_shingles > 0")
        labels = _BucketLinker(
            texts, store(non_empty.dropDuplicates(["node"])), minhash, store
        ).link()

        labelled = find_hot_groups(non_empty, "node").join(
            non_empty, labels, "left", spread_by="doc"
        )
        labelled = store(
            labelled.select(
                "doc", "n_shingles", F.coalesce("component", "node").alias("class")
            )
        )
        representative = F.min(F.struct(F.col("doc.doc_id").isNull(), "doc"))
        clusters = with_totals(
            labelled, find_hot_groups(labelled, "class"), lowest=representative
        )
        empty_docs = signatures.filter("n_shingles = 0").select(
            "doc", "n_shingles", F.col("doc").alias("first")
        )
        return materialize(
            empty_docs.union(clusters.select("doc", "n_shingles", "lowest.doc"))
        )


def _compute_signatures(minhash: MinHash, batch: pa.RecordBatch) -> dict:
    shingle_sets = minhash.shingle_sets(batch["text"])
    return {
        "doc": batch["doc"],
        "n_shingles": [len(shingles) for shingles in shingle_sets],
        "node": compute_set_digests(shingle_sets),
        "buckets": list(minhash.buckets(shingle_sets)),
    }


def _shingle_batch(minhash: MinHash, batch: pa.RecordBatch) -> dict:
    shingle_sets = minhash.shingle_sets(batch["text"])
    return {
        "node": compute_set_digests(shingle_sets),
        "shingles": [shingles.view("int64") for shingles in shingle_sets],
    }


class _BucketLinker:
    """Finds connected components, linking at least the nodes that all-pairs verification per bucket would.

    A member row has a `node`, its shingle set `size`, a `bucket` and its current `component`. Within that
    bucket, `shared` is treated as an upper bound on its shingle overlap with any other member.
    """

    def __init__(
        self, texts: DataFrame, nodes: DataFrame, minhash: MinHash, store: Store
    ):
        self._percent = minhash.percent
        self._store = store
        self._labels = nodes.selectExpr("node", "node AS component").limit(0)
        members = nodes.selectExpr(
            "explode(buckets) AS bucket",
            "node",
            "n_shingles AS size",
            "n_shingles AS shared",
        )
        self._first_stars = self._stars(
            members.withColumn("component", F.col("node")), -F.col("size")
        )

        candidate_nodes = self._first_stars.select(
            F.explode(F.array_append("centres", F.col("node"))).alias("node")
        )
        candidate_keys = store(
            nodes.join(candidate_nodes.distinct(), "node").select("doc")
        )
        candidates = join_doc_attributes(texts, candidate_keys)
        shingle_sets = map_texts(
            candidates,
            partial(_shingle_batch, minhash),
            "node binary, shingles array<long>",
        )
        self._sets = store(shingle_sets.dropDuplicates(["node"]))

    def link(self) -> DataFrame:
        members = self._settle(self._first_stars)
        if not members.isEmpty():
            # Centre on the member with the fewest rare shingles: it is the most typical and matches the most.
            members = self._settle(
                self._stars(self._regrouped(members), F.col("size") - F.col("shared"))
            )
        n_centres = _FEW_CENTRES
        while not members.isEmpty():
            members = self._settle(self._stars_of_minorities(members, n_centres))
            n_centres = _MANY_CENTRES
        return self._labels

    def _stars(self, members: DataFrame, priority: Column) -> DataFrame:
        """Build one star per bucket, centred on the member with the lowest `priority`.

        A member is pruned from a bucket if its overlap bound is too low to match even the smallest set there.
        """
        prioritised = members.withColumn("member", _member_struct(priority))
        with_hub = with_totals(
            prioritised,
            find_hot_groups(members, "bucket"),
            hub=F.min("member"),
            smallest=F.min("size"),
        )
        candidates = with_hub.filter(
            _is_similar(
                F.col("shared"), F.col("size"), F.col("smallest"), self._percent
            )
        )
        return self._with_centres(candidates.withColumn("hubs", F.array("hub")))

    def _stars_of_minorities(self, members: DataFrame, n_centres: int) -> DataFrame:
        """Build up to `n_centres` stars per bucket. A bucket's majority component needs no centres."""
        with_counts = with_totals(
            members, find_hot_groups(members, "bucket", "component"), peers=F.count("*")
        )
        prioritised = self._store(
            with_counts.withColumn("member", _member_struct(F.col("peers")))
        )
        hubs = (
            prioritised.filter("2 * peers <= n_members")
            .withColumn(
                "rank",
                F.row_number().over(Window.partitionBy("bucket").orderBy("member")),
            )
            .filter(F.col("rank") <= n_centres)
            .groupBy("bucket")
            .agg(F.collect_list("member").alias("hubs"))
        )
        return self._with_centres(
            find_hot_groups(members, "bucket").join(prioritised, hubs, spread_by="node")
        )

    def _with_centres(self, members: DataFrame) -> DataFrame:
        """Add each member's candidate `centres`: the bucket's `hubs` that sort before it and could match it.

        Members flagged `is_hub` are also paired only with earlier hubs, so each pair of hubs is considered once.
        """
        member = F.col("member")

        def is_candidate(hub: Column) -> Column:
            passes_bound = _is_similar(
                F.least("shared", hub.shared), F.col("size"), hub["size"], self._percent
            )
            return passes_bound & (hub.component != F.col("component")) & (hub < member)

        after_first_hub = members.filter(member > F.array_min("hubs"))
        centres = F.filter("hubs", is_candidate)["node"].alias("centres")
        is_hub = (member <= F.array_max("hubs")).alias("is_hub")
        return self._store(
            after_first_hub.select("bucket", "node", "size", "shared", centres, is_hub)
        )

    def _settle(self, stars: DataFrame) -> DataFrame:
        """Verify candidate pairs and return the non-hub members of buckets that still span several components."""
        self._confirm(
            self._store(
                stars.select("node", F.explode("centres").alias("centre")).distinct()
            )
        )
        members = (
            stars.filter("NOT is_hub")
            .drop("centres", "is_hub")
            .join(
                broadcast_if_small(self._labels, limit=MAX_BROADCAST_DOCS),
                "node",
                "left",
            )
            .withColumn("component", F.coalesce("component", "node"))
        )
        return self._store(
            _filter_multi_component_groups(members, find_hot_groups(stars, "bucket"))
        )

    def _confirm(self, pairs: DataFrame) -> None:
        pairs_with_shingles = pairs.join(self._sets_of(pairs, "node"), "node")
        centre_shingles = self._sets_of(pairs, "centre").withColumnRenamed(
            "shingles", "others"
        )
        overlap = F.size(F.array_intersect("shingles", "others"))
        edges = self._store(
            find_hot_groups(pairs, "centre")
            .join(pairs_with_shingles, centre_shingles, spread_by="node")
            .filter(
                _is_similar(
                    overlap, F.size("shingles"), F.size("others"), self._percent
                )
            )
            .select("node", "centre")
        )
        if not edges.isEmpty():
            self._labels = self._store(
                find_connected_components(self._labels.union(edges))
            )

    def _sets_of(self, df: DataFrame, node_col: str) -> DataFrame:
        """Return the shingle sets. If `df` can be broadcast, pre-filter to its nodes to reduce the shuffle."""
        shingle_sets = self._sets.withColumnRenamed("node", node_col)
        if not fits_broadcast(df, MAX_BROADCAST_DOCS):
            return shingle_sets
        return shingle_sets.join(
            F.broadcast(df.select(node_col)), node_col, "left_semi"
        )

    def _regrouped(self, members: DataFrame) -> DataFrame:
        """Regroup the nodes into one bucket per rare shingle (the prefix filter of Xiao et al., 2008).

        Only shingles that occur in several components can create a new edge. With shingles ordered rarest
        first, the overlap of two sets is bounded by each set's suffix length at their first common shingle.
        """
        nodes = members.select("node", "component").distinct()
        shingle_sets = self._store(self._sets_of(members, "node").join(nodes, "node"))
        shingles = shingle_sets.selectExpr(
            "node", "component", "size(shingles) AS size", "shingles"
        )
        shingles = shingles.withColumn("shingle", F.explode("shingles"))
        suffix_length = F.row_number().over(
            Window.partitionBy("node").orderBy(F.desc("n_members"), "shingle")
        )
        return self._store(
            _filter_multi_component_groups(
                shingles, find_hot_groups(shingles, "shingle")
            )
            .select(
                F.col("shingle").alias("bucket"),
                "node",
                "size",
                suffix_length.alias("shared"),
                "component",
            )
            .filter(
                _is_similar(
                    F.col("shared"), F.col("size"), F.col("shared"), self._percent
                )
            )
        )


def _member_struct(priority: Column) -> Column:
    return F.struct(priority.alias("priority"), "node", "size", "shared", "component")


def _filter_multi_component_groups(members: DataFrame, groups: GroupSizes) -> DataFrame:
    """Keep the members of groups that span several components, adding the group size as `n_members`."""
    aggregates = {
        "low": F.min("component"),
        "high": F.max("component"),
        "n_members": F.count("*"),
    }
    return (
        with_totals(members, groups, **aggregates)
        .filter("low != high")
        .drop("low", "high")
    )


def _is_similar(
    overlap: Column, size: Column, other_size: Column, percent: int
) -> Column:
    """Check whether the Jaccard similarity of two sets is at least `percent`, using integer arithmetic."""
    return (
        overlap.cast("long") * (100 + percent)
        >= (size.cast("long") + other_size) * percent
    )
