"""Pack documents into fixed-length training sequences using best-fit bin packing with conflicts."""

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Hashable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from claimloom.llm.frames import schema_ddl, join_lookup, with_running_total, store
from claimloom.llm.texts import word_count, word_list
from claimloom.operators.ordered import row_count, with_preceding
from claimloom.sources.storage import scratch_space

# A cluster is large if it has more pieces than this and needs over 1 / _FEW_COPIES of the bins.
_FEW_COPIES = 8
_DOC_KEY_COLUMNS = ("doc_id", "source", "cluster", "size")
_PIECE_ORDER = (*_DOC_KEY_COLUMNS, "copy", "start")


def pack_documents(
    docs: DataFrame,
    capacity: int = 2048,
    *,
    max_sources: int = 4,
    size: Column | None = None,
    cluster: Column | None = None,
    lot_pieces: int = 4096,
) -> DataFrame:
    """Assign all tokens of all documents to bins of `capacity` tokens.

    A bin holds at most `max_sources` sources and never two pieces from the same duplicate
    `cluster`, since a model could copy one from the other. By default, identical texts form a
    cluster and `size` is the word count. Only documents longer than `capacity` are split, into
    full-length pieces plus a remainder.

    Pieces are hash-partitioned into batches of about `lot_pieces`, regardless of source or cluster.
    Each batch is packed in one task: large clusters first, then by descending length, then by id.

    Returns one row per piece: `doc_id`, `copy` (0-based index among duplicate rows), `source`,
    `size`, `start` (offset in the document), `length`, `bin` (consecutive from 0) and `bin_offset`.
    A document without tokens has one row with length 0 and a null bin. Null clusters never
    conflict, and a null source counts as a source of its own.
    """
    if min(capacity, max_sources, lot_pieces) < 1:
        raise ValueError("capacity, max_sources and lot_pieces must be positive")
    size = word_count("text") if size is None else greatest(size.cast("long"), lit(0))
    cluster = xxhash64("text") if cluster is None else cluster
    rows = docs.select("doc_id", "source", size.alias("size"), cluster.alias("cluster"))
    with scratch_space(docs.sparkSession) as persist:
        rows = store(rows.withColumn("row_no", monotonically_increasing_id()))
        pieces = persist(
            with_preceding(rows, _DOC_KEY_COLUMNS, ["row_no"], {"copy": row_count()})
            .drop("row_no")
            .withColumn("start", _explode_piece_offsets(capacity))
            .withColumn("length", least(lit(capacity), col("size") - col("start")))
        )
    non_empty = pieces.filter("length > 0")
    num_batches = max(1, math.ceil(non_empty.count() / lot_pieces))
    batched = non_empty.withColumn(
        "lot", pmod(xxhash64(*_PIECE_ORDER), lit(num_batches))
    )
    packed = batched.groupBy("lot").applyInArrow(
        lambda batch: _pack_batch(batch, capacity, max_sources),
        f"{schema_ddl(batched)}, bin long, bin_offset long",
    )
    plan = _assign_global_bin_ids(store(packed), num_batches)
    return plan.unionByName(
        pieces.filter("length = 0"), allowMissingColumns=True
    ).select("doc_id", "copy", "source", "size", "start", "length", "bin", "bin_offset")


def build_sequences(
    docs: DataFrame,
    capacity: int = 2048,
    *,
    tokens: Column | None = None,
    cluster: Column | None = None,
    **options,
) -> DataFrame:
    """Build the packed sequences: one row per `bin` from `pack_documents`, with its `tokens`.

    `tokens` is an array column, such as tokenizer ids, and defaults to the document's words. Each
    sequence's `pieces` lists the `doc_id`, `source`, `start`, `length` and `bin_offset` of its
    pieces in order, for masking attention across documents. Sequences are not padded.

    Documents with null or empty tokens are skipped, and duplicate rows are all packed. Documents
    are split before their tokens are shuffled, so no shuffled row is longer than a sequence.
    """
    tokens = word_list("text") if tokens is None else tokens
    cluster = xxhash64("text") if cluster is None else cluster
    rows = docs.select(
        "doc_id", "source", cluster.alias("cluster"), tokens.alias("tokens")
    )
    # Rows with the same id but different tokens must join back to their own pieces.
    doc_key = struct("doc_id", xxhash64("tokens").alias("content"))
    rows = rows.withColumns(
        {"doc_id": doc_key, "size": array_size("tokens").cast("long")}
    )
    piece_key = struct("doc_id", "start").alias("piece")
    with scratch_space(docs.sparkSession) as persist:
        pieces = rows.withColumn("start", _explode_piece_offsets(capacity))
        pieces = store(
            pieces.withColumn("tokens", F.slice("tokens", col("start") + 1, capacity))
        )
        settings = {"size": col("size"), "cluster": col("cluster"), **options}
        plan = pack_documents(pieces.filter("start = 0"), capacity, **settings).filter(
            "length > 0"
        )
        piece_tokens = pieces.select(piece_key, "tokens").dropDuplicates(["piece"])
        plan_with_tokens = join_lookup(
            store(plan.select("*", piece_key)), piece_tokens, "piece"
        )
        metadata = struct("doc_id.doc_id", "source", "start", "length", "bin_offset")
        parts = collect_list(struct("bin_offset", metadata.alias("origin"), "tokens"))
        bins = plan_with_tokens.groupBy("bin").agg(sort_array(parts).alias("parts"))
        return persist(
            bins.selectExpr(
                "bin", "flatten(parts.tokens) tokens", "parts.origin pieces"
            )
        )


@dataclass
class _Bin:
    """Bitmaps of the sources and duplicate clusters in a bin."""

    sources: int = 0
    clusters: int = 0


def pack_best_fit(
    items: Iterable[tuple[int, Hashable, Hashable]], capacity: int, max_sources: int
) -> Iterator[tuple[int, int]]:
    """Yield `(bin_id, offset)` for each `(length, source, cluster)` item.

    Open bins are sorted by remaining capacity. The search starts at the first bin with enough
    space and scans forward to the first one without a conflict, which is the best fit.
    """
    bins: list[_Bin] = []
    open_bins: list[tuple[int, int]] = []
    source_bits: dict[Hashable, int] = {}
    cluster_bits: dict[Hashable, int] = {None: 0}
    for length, source, cluster in items:
        source_bit = source_bits.setdefault(source, 1 << len(source_bits))
        cluster_bit = cluster_bits.setdefault(cluster, 1 << len(cluster_bits))
        for index in range(bisect_left(open_bins, (length, 0)), len(open_bins)):
            candidate = bins[open_bins[index][1]]
            exceeds_max_sources = (
                candidate.sources | source_bit
            ).bit_count() > max_sources
            if not exceeds_max_sources and not candidate.clusters & cluster_bit:
                free_space, bin_id = open_bins.pop(index)
                break
        else:
            free_space, bin_id = capacity, len(bins)
            bins.append(_Bin())
        bins[bin_id].sources |= source_bit
        bins[bin_id].clusters |= cluster_bit
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
        yield bin_id, capacity - free_space


def _explode_piece_offsets(capacity: int) -> Column:
    """Explode a document of `size` tokens into piece start offsets. Empty documents get one row."""
    if capacity < 1:
        raise ValueError("capacity must be positive")
    return explode(sequence(lit(0), greatest(col("size") - 1, lit(0)), lit(capacity)))


def _pack_batch(batch: pa.Table, capacity: int, max_sources: int) -> pa.Table:
    """Pack one batch of pieces into bins, starting with large clusters.

    A large cluster needs many bins, so packing it last would open bins that stay mostly empty.
    """
    clusters = batch["cluster"].to_pylist()
    cluster_sizes = Counter(clusters)
    min_bins = sum(batch["length"].to_pylist()) / capacity
    threshold = max(_FEW_COPIES, min_bins / _FEW_COPIES)
    is_large = [
        cluster is not None and cluster_sizes[cluster] > threshold
        for cluster in clusters
    ]
    sort_keys = [("large", "descending"), ("length", "descending")]
    sort_keys += [(name, "ascending") for name in _PIECE_ORDER]
    batch = (
        batch.append_column("large", [is_large])
        .sort_by(sort_keys)
        .drop_columns("large")
    )
    items = zip(*(batch[name].to_pylist() for name in ("length", "source", "cluster")))
    bin_ids, offsets = zip(*pack_best_fit(items, capacity, max_sources))
    return batch.append_column("bin", [list(bin_ids)]).append_column(
        "bin_offset", [list(offsets)]
    )


def _assign_global_bin_ids(packed: DataFrame, num_batches: int) -> DataFrame:
    """Convert per-batch bin ids into consecutive global ids."""
    bin_counts = packed.groupBy("lot").agg((F.max("bin") + 1).alias("bins"))
    slice_id = floor(col("lot") / math.isqrt(num_batches))
    batch_offsets = with_running_total(bin_counts, col("bins"), [], slice_id, ["lot"])
    return packed.join(batch_offsets, "lot").withColumn(
        "bin", col("before") + col("bin")
    )
