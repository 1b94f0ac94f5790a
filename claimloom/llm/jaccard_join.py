"""Exact Jaccard self-join on word shingles, using prefix filtering with multiple global orderings.

Two sets can meet the threshold only if their prefixes overlap under every global ordering of the
shingles. A pair is verified only if it passes the prefix filter for several orderings (Rong et
al., "Efficient and Scalable Processing of String Similarity Join", 2013). The first ordering,
ascending frequency, generates candidates with a join; the others use seeded hashes to prune
candidates within a task.

Candidate pairs are never materialized. Instead, sets are assigned to blocks (the `meeting` column),
which are split into tiles. Each set is first compared with one hub set per prefix shingle, which
connects most near-duplicate groups. A second pass compares all candidates that are still in
different groups, so no edge that could change a connected component is missed.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from claimloom.llm.frames import (
    join_annotations,
    filter_by_verdict,
    join_lookup,
    row_key,
    store,
)
from claimloom.llm.prefix_filters import LINK_SCHEMA, links_in_tile, meets_threshold
from claimloom.llm.shingles import count_shared_shingles, shingle_set
from claimloom.operators.graphs import connected_components
from claimloom.sources.storage import scratch_space


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    A shingle has `words` words, and a shorter text is a single shingle. Null and blank texts have
    no shingles and never match. Duplicate rows match like any other identical texts, the threshold
    is inclusive, and long texts are not truncated. Shingles are compared by 64-bit hashes.

    `orders` is the number of global orderings, and `tile_shingles` is the approximate number of
    shingles on each side of a tile. Neither affects the result.
    """

    threshold: float = 0.75
    words: int = 5
    orders: int = 3
    tile_shingles: int = 400_000

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.words, self.orders, self.tile_shingles) < 1
        ):
            raise ValueError(
                "the threshold must be in (0, 1], and the other settings positive"
            )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Assign each document to a connected component of near-duplicates.

        Returns one row per document with `doc_id`, `n_shingles`, `component_id`,
        `representative_id`, `kept` and `row_key`. `component_id` is the smallest id in the
        component, nulls last, and `kept` marks exactly one row with that id per component.
        `representative_id` is the smallest id with an identical shingle set, and identifies the
        document in the output of `pairs`.
        """
        with scratch_space(docs.sparkSession) as persist:
            rows = store(count_shared_shingles(docs, self.words))
            nodes = self._linkable_classes(rows)
            sets = self._sets(docs, nodes)
            grouped = store(
                _with_groups(nodes, self._connect(sets, self._prefixes(sets)))
            )
            survivors = store(
                grouped.groupBy("group").agg(F.min("leader").alias("head"))
            )
            mapping = store(
                join_lookup(grouped, survivors, "group").select(
                    "digest", "leader", "head"
                )
            )
            survivor = coalesce("head", _survivor_sort_key())
            return persist(
                join_lookup(rows, mapping, "digest", "left").select(
                    "row_key.doc_id",
                    "n_shingles",
                    survivor.row_key.doc_id.alias("component_id"),
                    coalesce("leader", _survivor_sort_key()).row_key.doc_id.alias(
                        "representative_id"
                    ),
                    (survivor.row_no == col("row_no")).alias("kept"),
                    "row_key",
                )
            )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Return the rows of `docs` that `groups` marks as `kept`, one per component."""
        return filter_by_verdict(docs, self.groups(docs))

    def pairs(self, docs: DataFrame) -> DataFrame:
        """Return all matching pairs of distinct sets as `left_id`, `right_id` and `similarity`.

        Unlike `groups`, the output is quadratic in the size of a near-duplicate group.
        """
        with scratch_space(docs.sparkSession) as persist:
            nodes = self._linkable_classes(count_shared_shingles(docs, self.words))
            sets = self._sets(docs, nodes)
            prefixes = self._prefixes(sets)
            members = _within_group_blocks(
                _with_group_sizes(prefixes, self._connect(sets, prefixes))
            )
            edges = store(
                self._verify(members, members, sets, every_link=True).distinct()
            )
            for node_col, id_col in (("node", "left_id"), ("other", "right_id")):
                doc_ids = nodes.select("node", "leader.row_key.doc_id").toDF(
                    node_col, id_col
                )
                edges = join_lookup(edges, doc_ids, node_col)
            sorted_ids = array_sort(array("left_id", "right_id"))
            pairs = edges.select(
                sorted_ids[0], sorted_ids[1], col("common") / col("total")
            )
            return persist(pairs.toDF("left_id", "right_id", "similarity"))

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def _linkable_classes(self, rows: DataFrame) -> DataFrame:
        """Return one `node` per distinct set, skipping sets whose prefix has no shared shingle."""
        size = col("n_shingles")
        candidates = rows.filter(
            (size > 0) & meets_threshold(col("shared"), size, self._ratio)
        )
        nodes = candidates.groupBy("digest").agg(
            F.min(_survivor_sort_key()).alias("leader")
        )
        return store(nodes.withColumn("node", col("leader.row_no")))

    def _sets(self, docs: DataFrame, nodes: DataFrame) -> DataFrame:
        node_keys = nodes.select("leader.row_key", "node")
        texts = join_annotations(
            docs.select(row_key(), "text"), node_keys, "inner"
        ).dropDuplicates(["node"])
        sets = texts.select("node", shingle_set("text", self.words).alias("shingles"))
        return store(sets.withColumn("size", F.size("shingles").cast("long")))

    def _prefixes(self, sets: DataFrame) -> DataFrame:
        """Return one row per shared `token` in each set's prefix, under ascending frequency order.

        `reach` is the maximum size of a matching set, assuming this is the first token the two
        sets share. A token's `hub` is the set with the fewest rarer tokens.
        """
        tokens = sets.select("node", "size", explode("shingles").alias("token"))
        frequencies = store(tokens.groupBy("token").count().filter("count > 1"))
        suffix_window = Window.partitionBy("node").orderBy(desc("count"), desc("token"))
        numerator, denominator = self._ratio.as_integer_ratio()
        prefixes = store(
            join_lookup(tokens, frequencies, "token")
            .withColumn("rest", row_number().over(suffix_window).cast("long"))
            .filter(meets_threshold(col("rest"), col("size"), self._ratio))
            .withColumn(
                "reach",
                expr(f"rest * {numerator + denominator} div {numerator} - size"),
            )
        )
        hub = F.min(struct(col("size") - col("rest"), "node", "size", "reach")).alias(
            "hub"
        )
        buckets = (
            prefixes.groupBy("token")
            .agg(_size_bounds().alias("all"), hub)
            .filter("all.sets > 1")
        )
        filtered = join_lookup(prefixes, store(buckets), "token").filter(
            _passes_size_filter("all")
        )
        return store(filtered.select("token", "node", "size", "reach", "hub"))

    def _connect(self, sets: DataFrame, prefixes: DataFrame) -> DataFrame:
        """Return the connected component (`group`) of each `node` with at least one edge."""
        hub_candidates = prefixes.filter("node != hub.node").filter(
            _passes_size_filter("hub")
        )
        probes = _assign_to_blocks(
            hub_candidates.withColumn("group", col("node")), "hub.node"
        )
        hubs = sets.selectExpr("node", "size", "node AS group", "node AS meeting")
        groups = _find_components(self._verify(probes, hubs, sets))

        probes, members, residual_blocks = _cross_group_blocks(
            _with_group_sizes(prefixes, groups)
        )
        if probes.isEmpty() and residual_blocks.isEmpty():
            return groups
        edges = self._verify(probes, members, sets)
        if not residual_blocks.isEmpty():
            edges = edges.union(self._verify(residual_blocks, residual_blocks, sets))
        all_edges = edges.select("node", "other").union(groups)
        return groups if edges.isEmpty() else _find_components(all_edges)

    def _verify(
        self,
        probes: DataFrame,
        members: DataFrame,
        sets: DataFrame,
        every_link: bool = False,
    ) -> DataFrame:
        """Compare each probe with the members of its block, in tiles of bounded size."""
        sides = probes.withColumn("probing", lit(True))
        sides = sides.unionByName(members.withColumn("probing", lit(False)))
        axes = {"row": col("probing"), "column": ~col("probing")}
        tile_counts = [
            ceil(F.sum(when(side, col("size"))) / self.tile_shingles).alias(
                f"{axis}_count"
            )
            for axis, side in axes.items()
        ]
        grid_sizes = store(sides.groupBy("meeting").agg(*tile_counts).dropna())
        tiles = join_lookup(sides, grid_sizes, "meeting").join(
            sets.drop("size"), "node"
        )
        for axis, side in axes.items():
            tile_count = col(f"{axis}_count")
            hash_bucket = array(pmod(xxhash64("node"), tile_count))
            tile_indices = when(side, hash_bucket).otherwise(
                sequence(lit(0), tile_count - 1)
            )
            tiles = tiles.withColumn(axis, explode(tile_indices))
        verify_tile = partial(
            links_in_tile,
            threshold=self._ratio,
            orders=self.orders - 1,
            mirrored=probes is members,
            every_link=every_link,
        )
        by_tile = tiles.groupBy("meeting", *axes)
        return store(by_tile.applyInArrow(lambda tile: verify_tile(tile), LINK_SCHEMA))


def _cross_group_blocks(prefixes: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Build the blocks that compare sets from different groups that share a prefix token.

    Returns the probes against each token's largest group, the members of that group, and residual
    blocks that compare the remaining groups with each other. A residual block is keyed by its
    minimum node, so the many tokens shared by one cluster of sets produce only a few blocks.
    """
    largest_group = F.max(struct("of.*", "group", "venue")).alias("largest")
    cross_group_tokens = store(
        prefixes.groupBy("token", "group")
        .agg(_size_bounds().alias("of"), _blocking_key())
        .groupBy("token")
        .agg(count("*").alias("groups"), largest_group)
        .filter("groups > 1")
    )
    postings = store(join_lookup(prefixes, cross_group_tokens, "token"))
    outside_largest = postings.filter("group != largest.group")
    residual = outside_largest.filter("groups > 2")
    blocks = residual.groupBy("token").agg(
        F.min("node").alias("pool"), _size_bounds().alias("all")
    )
    return (
        _assign_to_blocks(
            outside_largest.filter(_passes_size_filter("largest")), "largest.venue"
        ),
        _assign_to_blocks(postings.filter("group = largest.group"), "largest.venue"),
        _assign_to_blocks(
            join_lookup(residual, blocks, "token").filter(_passes_size_filter("all")),
            "pool",
        ),
    )


def _within_group_blocks(prefixes: DataFrame) -> DataFrame:
    """Build blocks covering every pair of sets in the same group that share a prefix token."""
    postings = prefixes.withColumn("token", xxhash64("token", "group"))
    return _assign_to_blocks(
        join_lookup(postings, postings.groupBy("token").agg(_blocking_key()), "token"),
        "venue",
    )


def _blocking_key() -> Column:
    """Return an aggregate that picks the blocking key for a group's sets that share a token.

    A group's frequent tokens share one block, so a pair is not compared once per token. Rare
    tokens are keyed by their minimum node; otherwise one shared phrase would force a scan of the
    whole group.
    """
    is_rare = F.sum("size") < F.max("members")
    return when(is_rare, F.min("node")).otherwise(F.min("group")).alias("venue")


def _assign_to_blocks(prefixes: DataFrame, block_key: str) -> DataFrame:
    return store(
        prefixes.selectExpr(
            "node", "size", "group", f"{block_key} AS meeting"
        ).distinct()
    )


def _with_group_sizes(prefixes: DataFrame, groups: DataFrame) -> DataFrame:
    """Add each set's `group` and the group size, `members`, which is null for unmatched sets."""
    group_sizes = groups.groupBy("group").agg(count("*").alias("members"))
    return store(
        _with_groups(prefixes.drop("hub"), join_lookup(groups, group_sizes, "group"))
    )


def _find_components(edges: DataFrame) -> DataFrame:
    return connected_components(edges.select("node", "other")).toDF("node", "group")


def _with_groups(rows: DataFrame, groups: DataFrame) -> DataFrame:
    return rows.join(groups, "node", "left").withColumn(
        "group", coalesce("group", "node")
    )


def _survivor_sort_key() -> Column:
    return struct(isnull("row_key.doc_id").alias("unnamed"), "row_key", "row_no")


def _size_bounds() -> Column:
    """Aggregate the set count and the loosest size filter bounds: min `size` and max `reach`."""
    return struct(
        count("*").alias("sets"),
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
    )


def _passes_size_filter(bounds_col: str) -> Column:
    return expr(f"size <= {bounds_col}.reach AND {bounds_col}.size <= reach")
