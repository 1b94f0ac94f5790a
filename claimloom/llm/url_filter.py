"""URL filtering by allow and block rules, falling back to host reputation when no rule matches.

Trust propagates from trusted hosts along links, as personalised PageRank (Gyöngyi et al., "Combating
Web Spam with TrustRank", 2004). Distrust propagates backwards from blocked hosts to the hosts
that link to them (Krishnan and Raj, "Web Spam Detection with Anti-Trust Rank", 2006).
This module uses only built-in Spark functions.
"""

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    flatten,
    inline,
    inline_outer,
    isnotnull,
    left,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from claimloom.llm.frames import join_lookup, store
from claimloom.operators.skew import detect_hot_keys, salted_join
from claimloom.sources.storage import scratch_space

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a(?=\s)[^<>]*?\shref\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)
_PARENT_DOMAIN_PATTERN = r"^[^.]*\.([^.]+\..+)"
_CHECKPOINT_INTERVAL = 5


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """Build a `(host, path, verdict)` table from pairs like `("block", "example.org/ads/")`."""
    rows = []
    for verdict, rule in rules:
        if verdict not in ("allow", "block"):
            raise ValueError(f"a rule must allow or block, not {verdict!r}")
        host, slash, path = rule.partition("/")
        rows.append(struct(lit(host), lit(slash + path), lit(verdict)))
    rule_array = array(*rows).cast(
        "array<struct<host: string, path: string, verdict: string>>"
    )
    return spark.range(1, numPartitions=1).select(inline(rule_array))


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    *,
    min_distrust: float = 0.01,
    distrust_ratio: float = 2.0,
    domain_weight: float = 0.1,
    damping: float = 0.85,
    steps: int = 20,
) -> DataFrame:
    """Allow or block each row of `pages`, which has `page_id`, `url` and `html` columns.

    A rule matches its host and all subdomains if its path is a prefix of the URL's. The longest
    rule takes precedence, then the longer host, then `block`. Unmatched pages are blocked if their
    host's distrust is at least `min_distrust` and exceeds `distrust_ratio` times its trust.

    A host's seed trust and distrust are the fractions of its pages that rules allow and block. An
    edge between hosts is weighted by the number of pages containing the link. A host and its parent
    domain are also connected in both directions with weight `domain_weight`.

    Returns `page_id`, `host`, `path`, `rule`, `verdict`, `trust` and `distrust` for every row,
    including duplicates. A null URL or one without `://` has an empty host and path, propagates no
    score, and is allowed. Null or empty HTML has no links; long HTML is never truncated.
    """
    linked_hosts = regexp_extract_all("html", lit(_LINKED_HOST_PATTERN))
    with scratch_space(pages.sparkSession) as persist_result:
        parsed_pages = store(
            pages.select(
                "page_id",
                _lower_ascii(_extract_url_part(1)).alias("host"),
                _extract_url_part(2).alias("path"),
                array_distinct(transform(linked_hosts, _lower_ascii)).alias("linked"),
                monotonically_increasing_id().alias("row_no"),
            )
        )
        rule_results = persist_result(
            _apply_rules(parsed_pages.drop("linked"), rules).drop("row_no")
        )
        seeds = (
            rule_results.filter("host != ''")
            .groupBy("host")
            .agg(
                _verdict_share("allow").alias("trust"),
                _verdict_share("block").alias("distrust"),
            )
        )
        host_scores = persist_result(
            propagate_trust(
                _build_host_edges(parsed_pages, domain_weight), seeds, damping, steps
            )
        )
    distrust = col("distrust")
    is_distrusted = (distrust >= min_distrust) & (
        distrust > distrust_ratio * col("trust")
    )
    verdict = coalesce("verdict", when(is_distrusted, "block").otherwise("allow"))
    return (
        join_lookup(rule_results, host_scores, "host", "left")
        .fillna(0.0, ["trust", "distrust"])
        .select(
            "page_id",
            "host",
            "path",
            "rule",
            verdict.alias("verdict"),
            "trust",
            "distrust",
        )
    )


def propagate_trust(
    edges: DataFrame, seeds: DataFrame, damping: float, steps: int
) -> DataFrame:
    """Propagate the `trust` and `distrust` of each seed `host` over edges `(src, dst, weight)`.

    Each step computes `score = (1 - damping) * seed + damping * inflow`, on forward edges for trust
    and reversed edges for distrust. Scores keep the scale of the seeds and are not normalized to
    sum to 1, so thresholds are independent of graph size. Hosts that neither score reaches are
    omitted.
    """
    forward = struct(
        _node_key("src", True).alias("node"), _node_key("dst", True).alias("next")
    )
    backward = struct(
        _node_key("dst", False).alias("node"), _node_key("src", False).alias("next")
    )
    transitions = store(
        edges.filter("weight > 0").select(inline(array(forward, backward)), "weight")
    )
    hot_keys = detect_hot_keys(transitions, ["node"])
    out_weights = transitions.groupBy("node").agg(F.sum("weight").alias("outflow"))
    damped_weight = (damping * col("weight") / col("outflow")).alias("share")
    transitions = store(
        salted_join(transitions, out_weights, ["node"], hot_keys).select(
            "node", "next", damped_weight
        )
    )

    seed_scores = array(
        struct(_node_key("host", True).alias("node"), col("trust").alias("score")),
        struct(_node_key("host", False).alias("node"), col("distrust").alias("score")),
    )
    scores = store(seeds.select(inline(seed_scores)).filter("score > 0"))
    restart_scores = scores.withColumn("score", (1 - damping) * col("score"))
    for step in range(1, steps + 1):
        inflow = salted_join(transitions, scores, ["node"], hot_keys).selectExpr(
            "next", "share * score"
        )
        scores = (
            restart_scores.union(inflow)
            .groupBy("node")
            .agg(F.sum("score").alias("score"))
        )
        if step % _CHECKPOINT_INTERVAL == 0 and step < steps:
            scores = store(scores)
    is_trust = col("node.trusting")
    score = col("score")
    return scores.groupBy("node.host").agg(
        F.sum(when(is_trust, score).otherwise(0.0)).alias("trust"),
        F.sum(when(~is_trust, score).otherwise(0.0)).alias("distrust"),
    )


def _apply_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the best matching `rule` and its `verdict` to pages, which must have a unique `row_no`.

    Each URL is truncated to every rule length for its host, and these prefixes are the join keys.
    The cost per page therefore depends on the number of distinct lengths, not the number of rules.
    """
    rules = rules.select(
        _lower_ascii(col("host")).alias("suffix"), "path", "verdict"
    ).dropna()
    # `block` sorts after `allow`, so max resolves conflicting verdicts on a rule to `block`.
    verdicts = rules.groupBy(concat("suffix", "path").alias("rule")).agg(
        F.max("verdict").alias("verdict")
    )
    url_prefixes = store(
        join_lookup(pages, _get_rule_shapes(pages, rules), "host", "left")
        .select(*pages.columns, inline_outer("shapes"))
        .withColumn("rule", concat("suffix", left("path", "length")))
    )
    precedence = struct(length("rule"), length("suffix"), "rule", "verdict")
    return (
        join_lookup(url_prefixes, verdicts, "rule", "left")
        .groupBy(*pages.columns)
        .agg(F.max(when(isnotnull("verdict"), precedence)).alias("best"))
        .select(*pages.columns, "best.rule", "best.verdict")
    )


def _get_rule_shapes(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the rule `shapes` (host `suffix`, path `length`) for each `host` that rules cover."""
    max_labels = rules.agg(F.max(size(split("suffix", r"\.")))).first()[0] or 1
    suffixes = array(
        *(substring_index("host", ".", -n) for n in range(1, max_labels + 1))
    )
    hosts = pages.select("host").distinct()
    hosts = store(hosts.withColumn("suffix", explode(array_distinct(suffixes))))
    shape = struct("suffix", length("path").alias("length"))
    shapes = rules.groupBy("suffix").agg(collect_set(shape).alias("shapes"))
    by_host = join_lookup(hosts, shapes, "suffix").groupBy("host")
    return store(by_host.agg(flatten(collect_list("shapes")).alias("shapes")))


def _build_host_edges(pages: DataFrame, domain_weight: float) -> DataFrame:
    pages = pages.filter("host != ''")
    link_edges = pages.select("host", explode("linked"), lit(1.0))
    parent = regexp_extract("host", _PARENT_DOMAIN_PATTERN, 1).alias("parent")
    domain_edges = pages.select("host", parent).filter("parent != ''").distinct()
    domain_edges = domain_edges.union(domain_edges.select("parent", "host")).withColumn(
        "weight", lit(domain_weight)
    )
    edges = (
        link_edges.union(domain_edges).toDF("src", "dst", "weight").filter("src != dst")
    )
    return edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))


def _node_key(host_col: str, is_trust: bool) -> Column:
    """Build a node key. Each host has a trust and a distrust node, so both propagate in one graph."""
    return struct(col(host_col).alias("host"), lit(is_trust).alias("trusting"))


def _verdict_share(verdict: str) -> Column:
    return count_if(col("verdict") == verdict) / count("*")


def _extract_url_part(group: int) -> Column:
    return regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH_PATTERN, group)


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
