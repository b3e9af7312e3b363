"""Exact Jaccard similarity self-join over word shingles, using prefix trees.

1. **Order by frequency.** Shingles are counted across the corpus and sorted rarest first. Texts with too many
   unshared shingles to reach the threshold are pruned. Identical texts within a block form one *node*.
2. **Pre-cluster by MinHash.** Nodes with the same MinHash are compared in small *tiles* (bounded join groups), each
   including the group's centre node. This connects even a huge cluster of near-duplicates with linear work.
3. **Prefix filter.** Sets that reach the threshold must share a prefix shingle. Nodes that share one and aren't yet
   connected are compared in a tile. This step alone guarantees an exact result.

Both joins use the prefix tree in ``set_trie``. Shingles are compared as 57-bit hashes. Only collisions within
a pair of documents matter, so that risk doesn't grow with corpus size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    ceil,
    coalesce,
    col,
    concat,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from watchfloor.functions.numbers import sum_where
from watchfloor.llm.blocks import BLOCK_BYTES, Block, BlockedCorpus, lists, with_columns
from watchfloor.llm.components import label_components
from watchfloor.llm.frames import pack_row, save_step, unpack_row, with_group_aggregates
from watchfloor.llm.set_trie import TokenSet, links_among
from watchfloor.llm.words import (
    TokenizedTexts,
    changes,
    lengths_to_offsets,
    mix64,
    rolling_hashes,
)
from watchfloor.shipping import distribute_package

# A tile's weight is its shingle count plus a fixed overhead per set, which bounds both shingles and sets.
TILE_WEIGHT = 400_000
_SET_OVERHEAD_WEIGHT = 1_000

# Small tiles per full tile, by weight. Each needs a minimum number of sets, or replicating the centre would dominate.
_SMALL_TILES = 8
_MIN_SETS = 8

_HASH_BITS = 57
_NUM_SKETCHES = 2
_NODES_SCHEMA = "node long, first_id long, is_first boolean, n_shingles long, shared array<long>, sketches array<long>"
_RESULT_COLUMNS = ("n_shingles", "component_id", "kept")


class JaccardJoin:
    """Matches documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Texts are split on ASCII whitespace, and A-Z are lowercased. A text shorter than ``width`` words is one shingle.
    Null or blank texts have an empty set and match nothing. Each row is a separate document, even if its
    ``doc_id`` is duplicated or null; null ids sort last. Results retain the input columns, including ``text``
    only if ``keep_text`` is set. ``block_bytes`` and ``tile_weight`` limit memory use without affecting results.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        keep_text: bool = False,
        block_bytes: int = BLOCK_BYTES,
        tile_weight: int = TILE_WEIGHT,
    ):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "width must be at least 1, and threshold above 0 and at most 1"
            )
        distribute_package(docs.sparkSession)
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        self._tile_weight = tile_weight
        self._docs = docs
        self._dropped = [] if keep_text else ["text"]
        passthrough_cols = ["doc_id", "row", "text"] if keep_text else ["doc_id", "row"]
        corpus = BlockedCorpus(docs, block_bytes)
        build_nodes = partial(
            _build_nodes, threshold=self._threshold, carried=passthrough_cols
        )
        build_sets = partial(_ShingleSets, width=width)
        self._rows = save_step(
            corpus.visit_with_frequencies(
                build_sets,
                build_nodes,
                corpus.schema_with(passthrough_cols, _NODES_SCHEMA),
            )
        )
        self._sets = self._rows.filter(F.size("sketches") > 0).select(
            "node", "n_shingles", "shared", "sketches"
        )

    def components(self) -> DataFrame:
        """Add ``n_shingles``, ``component_id`` (the smallest id in the connected component) and ``kept``.

        ``kept`` is true for exactly one row per component, whose ``doc_id`` is that smallest id.
        """
        initial_components = label_components(
            self._links_in_tiles(self._seats_by_sketch())
        )
        labelled = self._sets.join(initial_components, "node", "left").withColumn(
            "label", coalesce("component", "node")
        )
        prefix_edges = self._links_in_tiles(self._seats_by_prefix(labelled))
        final_components = label_components(
            initial_components.toDF("a", "b").unionByName(prefix_edges)
        )

        members = (
            self._rows.filter("is_first")
            .select("node", "doc_id")
            .join(final_components, "node")
        )
        sort_key = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "node")
        representatives = with_group_aggregates(
            members, "component", "node", head=F.min(sort_key)
        ).select("node", "head")
        return self._rows.join(save_step(representatives), "node", "left").select(
            *self._input_columns(_RESULT_COLUMNS),
            "n_shingles",
            coalesce("head.doc_id", "first_id").alias("component_id"),
            (col("is_first") & (coalesce("head.node", "node") == col("node"))).alias(
                "kept"
            ),
        )

    def nodes(self) -> DataFrame:
        """Add ``n_shingles`` and each document's ``node`` id. Documents that share a node have identical text."""
        return self._rows.select(
            *self._input_columns(["n_shingles", "node"]), "n_shingles", "node"
        )

    def links(self) -> DataFrame:
        """Return all edges as node pairs with ``a < b``. Unlike ``components``, this is quadratic in cluster size."""
        edges = self._links_in_tiles(
            self._seats_by_prefix(self._sets.withColumn("label", col("node"))), True
        )
        return edges.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        ).distinct()

    def _input_columns(self, replaced_cols: Iterable[str]) -> list[Column]:
        return unpack_row(
            self._docs, without=[*self._dropped, *replaced_cols], beside=["text"]
        )

    def _links_in_tiles(
        self, assignments: DataFrame, every_link: bool = False
    ) -> DataFrame:
        """Join the sets within each tile. Each assignment has a ``tile``, a ``node`` and its output ``label``."""
        tiled_df = assignments.join(self._sets, "node").select(
            "tile", "label", "n_shingles", "shared"
        )
        join_tiles = partial(
            _join_tiles, threshold=self._threshold, every_link=every_link
        )
        return (
            tiled_df.repartition("tile")
            .sortWithinPartitions("tile")
            .mapInArrow(join_tiles, "a long, b long")
        )

    def _seats_by_sketch(self) -> DataFrame:
        """Split each MinHash group into tiles, replicating its centre (fewest unshared shingles) to all of them."""
        sketches_df = self._sets.select(
            "node",
            (F.size("shared") + _SET_OVERHEAD_WEIGHT).alias("weight"),
            (col("n_shingles") - F.size("shared")).alias("own"),
            explode("sketches").alias("sketch"),
        )
        groups = with_group_aggregates(
            save_step(sketches_df),
            "sketch",
            "node",
            parts=ceil(F.sum("weight") * _SMALL_TILES / self._tile_weight),
            members=F.count("*"),
            centre=F.min(struct("own", "node"))["node"],
        )
        num_buckets = least("parts", ceil(col("members") / _MIN_SETS))
        hash_bucket = F.array(pmod(xxhash64("sketch", "node"), num_buckets))
        buckets = when(
            col("node") == col("centre"), sequence(lit(0), num_buckets - 1)
        ).otherwise(hash_bucket)
        assignments = groups.filter("members > 1").withColumn("part", explode(buckets))
        return assignments.select(
            "node", col("node").alias("label"), xxhash64("sketch", "part").alias("tile")
        )

    def _seats_by_prefix(self, sets: DataFrame) -> DataFrame:
        """Assign nodes to tiles so that every candidate pair with different labels shares a tile.

        A group's nodes are hosts (see ``_groups_by_prefix``), weak (non-hosts that can only match smaller sets) or
        strong (the rest). Each category is hashed into buckets of bounded weight, and a tile is a pair of buckets.
        Host-host pairs are already connected and weak-weak pairs can't match, so neither needs a tile. Categories
        with few candidates to compare against get smaller buckets, since those candidates are cheap to replicate.
        """
        is_host = col("is_host")
        is_strong = col("is_strong") & ~col("is_host")
        is_weak = ~is_host & ~is_strong
        max_weight = lit(self._tile_weight)

        def count_buckets(in_category: Column, is_candidate: Column) -> Column:
            bucket_weight = least(
                greatest(sum_where(is_candidate, "weight"), max_weight / _SMALL_TILES),
                max_weight,
            )
            return ceil(sum_where(in_category, "weight") / bucket_weight)

        groups = with_group_aggregates(
            save_step(self._groups_by_prefix(sets)),
            "group",
            "node",
            strong=count_buckets(is_strong, lit(True)),
            weak=count_buckets(is_weak, ~is_weak),
            hosts=greatest(count_buckets(is_host, ~is_host), lit(1)),
            mixed=F.min("label") != F.max("label"),
        )
        num_strong = col("strong")
        num_weak = col("weak")
        num_host = col("hosts")
        node_hash = xxhash64("node")
        host_offset = num_strong + num_weak
        num_buckets = num_strong + num_weak + num_host
        bucket = (
            when(is_strong, pmod(node_hash, num_strong))
            .when(is_weak, num_strong + pmod(node_hash, num_weak))
            .otherwise(host_offset + pmod(node_hash, num_host))
        )
        paired_buckets = (
            when(is_strong, array_remove(_range_array(lit(0), num_buckets), bucket))
            .when(
                is_weak,
                concat(
                    _range_array(lit(0), num_strong),
                    _range_array(host_offset, num_buckets),
                ),
            )
            .otherwise(_range_array(lit(0), host_offset))
        )
        tiles = transform(
            paired_buckets,
            lambda other: xxhash64(
                "group", least(bucket, other), greatest(bucket, other)
            ),
        )
        return groups.filter("mixed").select(
            "node", "label", explode(tiles).alias("tile")
        )

    def _groups_by_prefix(self, sets: DataFrame) -> DataFrame:
        """Group candidate nodes by prefix shingle. *Hosts* are the nodes of the largest component with that shingle.

        Shingles common to most of a component are merged into one group, to avoid replicating its sets per shingle.
        """
        size = col("n_shingles")
        max_match_size = col("reach")
        is_host = col("label") == col("host.label")
        postings_df = with_group_aggregates(
            self._postings(sets),
            "shingle",
            "node",
            host=F.max(struct("members", "label")),
            mixed=F.min("label") != F.max("label"),
        )
        bounds_df = with_group_aggregates(
            save_step(postings_df.filter("mixed")),
            "shingle",
            "node",
            holders=F.count("*"),
            first_holder=F.min("node"),
            smallest=F.array(F.min(size), F.min(when(~is_host, size))),
            farthest=F.array(
                F.max(max_match_size), F.max(when(~is_host, max_match_size))
            ),
        )
        # Non-hosts are checked against the size bounds of all nodes (index 0), hosts against non-hosts only (index 1).
        bound_index = is_host.cast("int")
        candidates = bounds_df.filter(
            (max_match_size >= col("smallest")[bound_index])
            & (size <= col("farthest")[bound_index])
        )
        is_rare = 2 * col("holders") <= col("host.members")
        group_key = xxhash64("host.label", when(is_rare, col("first_holder")))
        return candidates.groupBy(
            group_key.alias("group"), "node", "label", is_host.alias("is_host")
        ).agg(
            F.max(max_match_size >= size).alias("is_strong"),
            (F.max("length") + _SET_OVERHEAD_WEIGHT).alias("weight"),
        )

    def _postings(self, sets: DataFrame) -> DataFrame:
        """Return one row per node and prefix ``shingle``, with the node's component size as ``members``.

        ``reach`` is the size of the largest set the node could match if this were their first shared shingle.
        """
        numer = self._threshold.numerator
        denom = self._threshold.denominator
        prefix_length = expr(
            f"size(shared) - (n_shingles * {numer} + {denom - 1}) div {denom} + 1"
        ).cast("int")
        prefix_cols = {
            "prefix": F.slice("shared", 1, prefix_length),
            "length": F.size("shared").cast("long"),
        }
        prefixes = save_step(
            sets.withColumns(prefix_cols).select(
                "node", "label", "n_shingles", *prefix_cols
            )
        )
        return (
            with_group_aggregates(prefixes, "label", "node", members=F.count("*"))
            .select("*", posexplode("prefix").alias("place", "shingle"))
            .withColumn(
                "reach",
                expr(f"(length - place) * {numer + denom} div {numer} - n_shingles"),
            )
            .drop("prefix", "place")
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row per ``JaccardJoin`` component, choosing the smallest ``doc_id``. Rows are returned unchanged."""
    packed_df = docs.select("doc_id", "text", pack_row(docs, without=["text"]))
    components_df = JaccardJoin(
        packed_df, width, threshold, keep_text=True
    ).components()
    return components_df.filter("kept").select(*unpack_row(docs, beside=["text"]))


def _range_array(start: Column, stop: Column) -> Column:
    return when(start < stop, sequence(start, stop - 1)).otherwise(F.array())


class _ShingleSets:
    """The deduplicated shingle hashes of each distinct text in a block, concatenated into one array."""

    def __init__(self, block: Block, width: int):
        words = TokenizedTexts(block.texts, lower=True)
        hashes = words.hashes()
        shingles = rolling_hashes(hashes, width)
        sets = []
        for start, count in zip(words.bounds.tolist(), words.counts.tolist()):
            if count >= width:
                sorted_shingles = np.sort(shingles[start : start + count - width + 1])
                sets.append(sorted_shingles[changes(sorted_shingles)])
            else:
                sets.append(
                    rolling_hashes(hashes[start : start + count], max(count, 1))
                )
        self.block = block
        self.fingerprints = np.concatenate(sets)
        self.sizes = np.array([len(shingle_set) for shingle_set in sets], np.int64)


def _build_nodes(
    sets: _ShingleSets, frequencies: np.ndarray, threshold: Fraction, carried: list[str]
) -> pa.Table:
    """Assign rows to nodes. The first row of each candidate node also gets its sorted shared shingles and MinHashes."""
    block = sets.block
    offsets = lengths_to_offsets(sets.sizes)
    is_shared = frequencies > 0
    shared_counts = np.diff(lengths_to_offsets(is_shared)[offsets])
    is_candidate = (sets.sizes > 0) & (
        shared_counts * threshold.denominator >= sets.sizes * threshold.numerator
    )

    empty = np.empty(0, np.uint64)
    shared = [empty] * len(block.rows)
    sketches = [empty] * len(block.rows)
    seeds = np.arange(_NUM_SKETCHES, dtype=np.uint64)[:, None]
    for text_index in np.flatnonzero(is_candidate):
        indices = offsets[text_index] + np.flatnonzero(
            is_shared[offsets[text_index] : offsets[text_index + 1]]
        )
        hashes = sets.fingerprints[indices] >> np.uint64(64 - _HASH_BITS)
        tokens = np.sort(
            frequencies[indices].astype(np.uint64) << np.uint64(_HASH_BITS) | hashes
        )
        shared[block.first_rows[text_index]] = tokens
        sketches[block.first_rows[text_index]] = mix64(tokens + seeds).min(axis=1)

    def to_list_array(arrays: list[np.ndarray]) -> pa.Array:
        return lists(
            np.concatenate(arrays).view(np.int64), [len(array) for array in arrays]
        )

    row_indices = np.arange(len(block.rows))
    sizes = sets.sizes[block.text_of_row]
    first_rows = np.where(sizes > 0, block.first_rows[block.text_of_row], row_indices)
    return with_columns(
        block.rows.select(carried),
        node=(block.number << 32) + first_rows,
        first_id=block.rows["doc_id"].take(first_rows).combine_chunks(),
        is_first=first_rows == row_indices,
        n_shingles=sizes,
        shared=to_list_array(shared),
        sketches=to_list_array(sketches),
    )


def _join_tiles(
    batches: Iterator[pa.RecordBatch], threshold: Fraction, every_link: bool
) -> Iterator[pa.RecordBatch]:
    tiles = (
        [token_set for _, token_set in group]
        for _, group in groupby(_iter_tile_sets(batches), key=itemgetter(0))
    )
    edges = (
        edge
        for tile in tiles
        if len(tile) > 1
        for edge in links_among(tile, threshold, every_link)
    )
    while chunk := list(islice(edges, 10_000)):
        yield pa.record_batch(list(np.array(chunk, np.int64).T), names=["a", "b"])


def _iter_tile_sets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, TokenSet]]:
    for batch in batches:
        tiles, labels, sizes = (
            batch[name].to_pylist() for name in ("tile", "label", "n_shingles")
        )
        shared = (tokens.values.to_numpy() for tokens in batch["shared"])
        yield from zip(tiles, map(TokenSet, labels, sizes, shared))
