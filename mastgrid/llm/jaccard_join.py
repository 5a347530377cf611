"""Exact Jaccard self-join of word shingles by universe partitioning (Deng, Li, Wen and Feng, PVLDB 2015).

Shingles are hashed to 64-bit tokens, and each band of set sizes partitions the tokens into segments. By the
pigeonhole principle, a set finds every set that differs by at most ``d`` tokens if it allocates ``d + 1`` probe steps
across its segments. A segment's first step looks up equal subsets, and its second looks up subsets one deletion away.

1. Prune sets that can allocate all their steps to subsets that occur in no other text, as they have no matches.
   A single count of the subsets identifies them, and they make up most of a corpus.
2. Deduplicate the remaining sets and index their subsets. Sets with too few rare subsets for their steps are flagged
   ``hemmed_in``: they also index their one-deletion neighbourhoods and may use second steps. They do not need to
   find unflagged sets, because those pairs are found from the other side.
3. Allocate each set's steps to the shortest posting lists, which avoids boilerplate.
4. Pack the sets into size-bounded blocks and verify candidates in tiles, one per block pair. Each pair is verified
   once, large clusters of near-duplicates are spread over many tasks, and pairs are never materialised as rows.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    expr,
    first,
    flatten,
    greatest,
    inline,
    lit,
    mode,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from mastgrid.llm.arrays import sizes_to_offsets, run_start_mask, mix64, slice_batches
from mastgrid.llm.documents import KEY_TYPE, document_key, temp_column_name
from mastgrid.llm.links import (
    LINK_SUMMARY_SCHEMA,
    summarize_links,
    with_connected_components,
)
from mastgrid.llm.shingle_sets import JaccardPartitioning, TokenSets
from mastgrid.operators.skew import (
    broadcast_if_small,
    repartition_fixed,
    skew_join,
    repartition_small_scan,
)
from mastgrid.scratch import Materializer, stored, workspace

SETS_PER_BLOCK = 1024

# Larger sets occupy multiple slots in their block, which limits a block to about 8 MB of tokens.
_TOKENS_PER_PLACE = 1024

# A subset is rare if it occurs in at most this many texts. This only affects performance, never the result.
_RARE_SUBSET_THRESHOLD = 32


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    sets_per_block: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Group near-duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for every row.

    Text is split into words on ASCII whitespace, with A-Z lowercased. A text of fewer than ``shingle_words`` words
    is a single shingle. Two rows are linked if the Jaccard similarity of their shingle sets is at least
    ``threshold``, and ``component_id`` is the smallest id in the connected component. Null or blank text has no
    shingles and no links. Duplicate rows are linked to each other, rows that share an id are each compared by their
    own text, and ``component_id`` is null only if the group has no non-null id. Other columns are ignored.
    """
    groups = _compute_groups(
        docs, shingle_words, JaccardPartitioning(threshold), sets_per_block
    )
    return groups.select("doc_id", "n_shingles", "component_id", "n_links")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each group from :func:`find_near_duplicate_groups`, with all its columns.

    Null ids sort last, ties are broken by a hash of the text, and only one copy of a duplicate row is kept.
    """
    key_col = temp_column_name()
    groups = _compute_groups(
        docs, shingle_words, JaccardPartitioning(threshold), SETS_PER_BLOCK
    )
    canonical_keys = groups.where("leads").select(col("key").alias(key_col))
    return (
        docs.withColumn(key_col, document_key())
        .dropDuplicates([key_col])
        .join(canonical_keys.distinct(), key_col)
        .drop(key_col)
    )


def _compute_groups(
    docs: DataFrame,
    shingle_words: int,
    partitioning: JaccardPartitioning,
    sets_per_block: int,
) -> DataFrame:
    texts = docs.select(
        "doc_id",
        "text",
        document_key().alias("key"),
        xxhash64("text").alias("text_hash"),
    )
    with workspace(docs.sparkSession) as materialize:
        subset_counts = broadcast_if_small(
            materialize(_count_shared_subsets(texts, shingle_words, partitioning))
        )
        doc_sets = materialize(
            _build_shingle_sets(
                texts.join(subset_counts, "text_hash", "left"),
                shingle_words,
                partitioning,
            )
        )
        sets = materialize(
            doc_sets.where("n_shingles > 0")
            .groupBy("digest", "n_shingles")
            .agg(
                count("*").alias("copies"),
                F.min(struct("key", "doc_id")).alias("first"),
                first("tokens", ignorenulls=True).alias("tokens"),
                bool_or("hemmed_in").alias("hemmed_in"),
            )
            .withColumn("node", monotonically_increasing_id())
        )
        candidate_sets = sets.where("tokens IS NOT NULL").select(
            "node", "copies", "n_shingles", "tokens", "hemmed_in"
        )
        entries = materialize(
            _build_index_entries(
                repartition_small_scan(candidate_sets), partitioning, materialize
            )
        )
        candidate_blocks = _find_candidate_blocks(
            entries,
            _blocks(entries, candidate_sets, sets_per_block, materialize),
            materialize,
        )
        summaries = materialize(
            _verify_candidates(
                candidate_sets.join(candidate_blocks, "node"), partitioning
            )
        )

        grouped = materialize(
            with_connected_components(
                sets.select("node", "digest", "copies", "first"), summaries
            )
        )
        canonical_docs = grouped.groupBy("component").agg(
            F.min("first").alias("leader")
        )
        groups_by_digest = skew_join(grouped, canonical_docs, ["component"]).select(
            "digest", "n_links", "leader"
        )
        return stored(
            skew_join(
                doc_sets.drop("tokens"), groups_by_digest, ["digest"], "left"
            ).select(
                "doc_id",
                "key",
                "n_shingles",
                coalesce("leader.doc_id", "doc_id").alias("component_id"),
                coalesce("n_links", lit(0)).alias("n_links"),
                (coalesce("leader.key", "key") == col("key")).alias("leads"),
            )
        )


def _count_shared_subsets(
    texts: DataFrame, shingle_words: int, partitioning: JaccardPartitioning
) -> DataFrame:
    """Count non-empty subsets per ``text_hash``: ``shared`` is an upper bound and ``common`` is an estimate."""

    def emit_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            text_hashes, first_rows = np.unique(
                batch["text_hash"].to_numpy(), return_index=True
            )
            bands = list(
                partitioning.cut(
                    TokenSets.of_texts(batch["text"].take(first_rows), shingle_words)
                )
            )
            signatures = np.concatenate(
                [band.signatures[band.filled] for band in bands]
            )
            owners = np.concatenate(
                [text_hashes[band.members][band.owner[band.filled]] for band in bands]
            )

            # A subset that repeats within this slice is known to be shared. One row keeps the original signature so
            # that other slices can match it, and the rest are salted so that common subsets do not cause skew.
            order = np.argsort(signatures)
            duplicates = np.flatnonzero(~run_start_mask(signatures[order]))
            is_shared = np.zeros(len(order), bool)
            is_shared[order[duplicates]] = is_shared[order[duplicates - 1]] = True
            signatures[order[duplicates]] += mix64(duplicates)
            yield pa.record_batch(
                {
                    "signature": signatures.view(np.int64),
                    "text_hash": owners,
                    "known": is_shared,
                }
            )

    signature_window = Window.partitionBy("signature")
    in_multiple_texts = F.min("text_hash").over(signature_window) != F.max(
        "text_hash"
    ).over(signature_window)
    return (
        texts.select("text_hash", "text")
        .mapInArrow(emit_signatures, "signature long, text_hash long, known boolean")
        .withColumns(
            {
                "several_texts": in_multiple_texts,
                "holders": count("*").over(signature_window),
            }
        )
        .where("known OR several_texts")
        .groupBy("text_hash")
        .agg(
            count("*").alias("shared"),
            expr(f"count_if(known OR holders > {_RARE_SUBSET_THRESHOLD}) AS common"),
        )
    )


def _build_shingle_sets(
    texts: DataFrame, shingle_words: int, partitioning: JaccardPartitioning
) -> DataFrame:
    """Return each row's set size and digest, plus its ``tokens`` if it shares enough subsets to match another text."""

    def build_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = TokenSets.of_texts(batch["text"], shingle_words)
            n_shared, n_common = (
                batch[name].fill_null(0).to_numpy() for name in ("shared", "common")
            )
            is_pruned = np.ones(len(batch), bool)
            needs_deletions = np.zeros(len(batch), bool)
            for band in partitioning.cut(sets):
                slack = (
                    np.bincount(band.owner, band.filled, len(band.members))
                    - band.max_distance
                    - 1
                )
                is_pruned[band.members] &= n_shared[band.members] <= slack
                needs_deletions[band.members] |= n_common[band.members] > slack
            packed = sets.pack()
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "key": batch["key"],
                    "n_shingles": sets.sizes,
                    "digest": [
                        hashlib.sha256(tokens).digest()[:16] for tokens in packed
                    ],
                    "tokens": pa.array(packed, pa.binary(), mask=is_pruned),
                    "hemmed_in": needs_deletions,
                }
            )

    return texts.select(
        col("doc_id").cast("long"), "key", "text", "shared", "common"
    ).mapInArrow(
        build_sets,
        f"doc_id long, key {KEY_TYPE}, n_shingles long, digest binary, tokens binary, hemmed_in boolean",
    )


def _build_index_entries(
    sets: DataFrame, partitioning: JaccardPartitioning, materialize: Materializer
) -> DataFrame:
    """Build the index entries that can match another entry, with the lengths of each signature's two posting lists.

    ``wholes`` counts the sets that have the subset, and ``deletions`` those that have it after one deletion.
    ``anchor`` is the smallest node in either list, and ``spare`` is the number of steps a set may skip in a band.
    Segments are numbered within their set, so a retried task produces the same entries regardless of batching.
    """

    def emit_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "tokens"):
            nodes = batch["node"].to_numpy()
            deletion_flags = np.asarray(batch["hemmed_in"])
            for band_id, band in enumerate(
                partitioning.cut(TokenSets.unpack(batch["tokens"]))
            ):
                needs_deletions = deletion_flags[band.members]
                deletion_mask = needs_deletions[band.owner[band.token_segment]]
                segment = np.concatenate(
                    [np.arange(len(band.owner)), band.token_segment[deletion_mask]]
                )
                signatures = band.signatures[segment]
                signatures[len(band.owner) :] -= band.tokens[deletion_mask]
                owner = band.owner[segment]
                yield pa.record_batch(
                    {
                        "signature": signatures.view(np.int64),
                        "segment": segment
                        - sizes_to_offsets(band.segment_counts)[owner],
                        "node": nodes[band.members][owner],
                        "band": np.full(len(segment), band_id),
                        "spare": (
                            (1 + needs_deletions) * band.segment_counts
                            - band.max_distance
                            - 1
                        )[owner],
                        "hemmed_in": needs_deletions[owner],
                        "whole": np.arange(len(segment)) < len(band.owner),
                        "filled": band.filled[segment],
                    }
                )

    entries = sets.select("node", "tokens", "hemmed_in").mapInArrow(
        emit_entries,
        "signature long, segment long, node long, band long, spare long, "
        "hemmed_in boolean, whole boolean, filled boolean",
    )
    posting_stats = (
        entries.groupBy("signature")
        .agg(
            count_if("whole").alias("wholes"),
            count_if(~col("whole")).alias("deletions"),
            F.min("node").alias("anchor"),
        )
        .where("wholes > 0 AND wholes + deletions > 1")
    )
    # Materialise the aggregate so that adaptive query execution can split skewed signatures in this join.
    return entries.join(materialize(posting_stats), "signature")


def _select_probes(entries: DataFrame) -> DataFrame:
    """Select the posting lists (``signature``, ``whole``) that each ``node`` probes, skipping its costliest steps."""
    lookups = expr("""IF(whole,
              array(struct(1 AS step, true AS whole, wholes - 1 AS cost),
                    struct(2 AS step, false AS whole, deletions AS cost)),
              array(struct(2 AS step, true AS whole, wholes AS cost)))""")
    segments = (
        entries.select(
            "node",
            "band",
            "spare",
            "hemmed_in",
            "segment",
            "signature",
            inline(lookups),
        )
        .where("cost > 0 AND (step = 1 OR hemmed_in)")
        .repartition("node", "band")
        .groupBy("node", "band", "spare", "hemmed_in", "segment")
        .agg(
            expr("sum(IF(step = 1, cost, 0))").alias("equal_cost"),
            expr("sum(IF(step = 2, cost, 0))").alias("near_cost"),
            collect_list(struct("step", "signature", "whole")).alias("lookups"),
        )
    )
    # The second step depends on the first, so it must never rank as the cheaper of the two.
    costs = array("equal_cost", greatest("equal_cost", "near_cost"))
    cost_window = Window.partitionBy("node", "band").orderBy(
        desc("cost"), desc("steps_before"), "segment"
    )
    return (
        segments.select("*", posexplode(costs).alias("steps_before", "cost"))
        .where("steps_before = 0 OR hemmed_in")
        .withColumn("rank", row_number().over(cost_window))
        .where("rank > spare")
        .select(
            "node",
            inline(expr("filter(lookups, lookup -> lookup.step = steps_before + 1)")),
        )
        .drop("step")
    )


def _blocks(
    entries: DataFrame, sets: DataFrame, sets_per_block: int, materialize: Materializer
) -> DataFrame:
    """Assign each ``node`` a ``block`` by the most frequent anchor of its subsets, splitting oversized groups."""
    node_anchors = materialize(
        entries.groupBy("node")
        .agg(
            coalesce(
                mode(expr("IF(whole AND filled, anchor, NULL)"), deterministic=True),
                "node",
            ).alias("home")
        )
        .join(
            sets.select(
                "node", ceil(col("n_shingles") / _TOKENS_PER_PLACE).alias("places")
            ),
            "node",
        )
    )
    block_counts = node_anchors.groupBy("home").agg(
        ceil(F.sum("places") / sets_per_block).alias("parts")
    )
    block_id = xxhash64("home", pmod(xxhash64("node"), "parts"))
    return skew_join(node_anchors, block_counts, ["home"]).select(
        "node", block_id.alias("block")
    )


def _find_candidate_blocks(
    entries: DataFrame, blocks: DataFrame, materialize: Materializer
) -> DataFrame:
    """Return each ``node`` with its ``block`` and ``others``, the blocks of sets that it probes or is probed by."""
    indexed = entries.select("node", "signature", "whole", lit(False).alias("probes"))
    postings = materialize(
        _select_probes(entries)
        .withColumn("probes", lit(True))
        .unionByName(indexed)
        .join(blocks, "node")
    )
    matching_blocks = postings.groupBy(
        "signature", "whole", (~col("probes")).alias("probes")
    ).agg(sort_array(collect_set("block")).alias("others"))
    return (
        skew_join(postings, matching_blocks, ["signature", "whole", "probes"])
        .groupBy("node", "block")
        .agg(array_distinct(flatten(collect_set("others"))).alias("others"))
    )


def _verify_candidates(
    candidates: DataFrame, partitioning: JaccardPartitioning
) -> DataFrame:
    """Verify the candidates in each tile (block pair) by exact set overlap and return the link summaries."""

    def verify_tile(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        sets = TokenSets.unpack(tile["tokens"].combine_chunks())
        block_ids = tile["block"].to_numpy()
        rows, columns = (
            np.flatnonzero(block_ids == block_id.as_py()) for block_id in key
        )
        is_similar = partitioning.similar(
            sets.overlaps(rows, columns), sets.sizes[rows, None] + sets.sizes[columns]
        )
        src, dst = np.nonzero(
            np.triu(is_similar, 1) if key[0] == key[1] else is_similar
        )
        return summarize_links(
            tile["node"].to_numpy(), tile["copies"].to_numpy(), rows[src], columns[dst]
        )

    tiles = candidates.withColumn("other", explode("others")).selectExpr(
        "least(block, other) AS low",
        "greatest(block, other) AS high",
        "block",
        "node",
        "copies",
        "tokens",
    )
    return (
        repartition_fixed(tiles, "low", "high")
        .groupBy("low", "high")
        .applyInArrow(verify_tile, LINK_SUMMARY_SCHEMA)
    )
