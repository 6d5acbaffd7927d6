"""Exact Jaccard self-join on word n-grams, computed as a blocked sparse product of the incidence matrix with itself.

The matrix has a row per document and a column per shingle, so its product with its transpose gives all pairwise
overlaps. Only the tiles of that product that can contain a link (a pair meeting the threshold) are computed:

1. Columns with a single entry contribute to no overlap and are pruned, as are rows left with too few entries for
   their size.
2. Rows that are equal after pruning, such as duplicates and templated documents, collapse into one weighted *pattern*.
3. Prefix filtering: with columns ordered rarest first, two linked rows must share a prefix column (Bayardo, Ma and
   Srikant, 2007). Each such column, with all its patterns, is assigned to the *block* of the first pattern that has it.
4. Patterns close to the consensus of a large block form a *clique*. Their sizes alone prove that they all link, so a
   huge group of near duplicates is counted and connected without pairwise comparison.
5. Large blocks are split into stripes, and each pair of stripes is a tile processed by its own task. A tile
   accumulates overlap counts, discards pairs below the bound implied by their sizes, and returns a link count and
   one edge per row rather than the pairs themselves.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from spendmart.llm.batches import distinct_per_segment, lengths_to_offsets, segment_sums
from spendmart.llm.corpus import row_key, select_rows_by_key, stage
from spendmart.llm.grid import Grid, holders, get_texts
from spendmart.llm.overlaps import label_connected_components, overlap_counts
from spendmart.llm.words import TokenizedTexts
from spendmart.operators.graph import connected_components, edges_by_shared_value
from spendmart.operators.joins import lookup_join
from spendmart.operators.sizing import get_shuffle_partitions

STRIPE_ROWS = 1_024
STRIPE_ENTRIES = 500_000

_COLUMN_BYTES = 8
_PRUNED_ROW_SCHEMA = "n_shingles bigint, pattern binary, n_shared bigint, columns binary, prefix array<bigint>"


def jaccard_join(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each ``(doc_id, text)`` row.

    A document's shingles are its distinct n-grams of ``shingle_words`` words after ASCII lowercasing; a shorter text
    is a single shingle. Two rows are linked if their Jaccard similarity is at least ``min_percent`` percent.
    ``n_links`` counts a row's links, including those to duplicates, and ``component_id`` is the smallest id in its
    connected component. Shingles are compared by their 64-bit hashes.

    Null, empty or blank text has no shingles and no links. Duplicate rows each get a result and link to each other.
    Rows with a null id are linked normally, and a component of only such rows has a null id. Other columns are ignored.
    """
    assignments = _assign_components(docs, shingle_words, min_percent)
    return assignments.select(
        "key.doc_id",
        "n_shingles",
        col("keeper.doc_id").alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Keep only the row with the smallest id in each ``jaccard_join`` component, with all its columns.

    Ties are broken by row hash. Identical rows are deduplicated even if they contain no words.
    """
    canonical_keys = (
        _assign_components(docs, shingle_words, min_percent).select("keeper").distinct()
    )
    return select_rows_by_key(docs, stage(canonical_keys, "keepers"))


def _assign_components(
    docs: DataFrame, shingle_words: int, min_percent: int
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and ``n_links``, with its component's minimum key as ``keeper``."""
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "A shingle needs a word at least, and the similarity must be from 1 to 100 percent."
        )
    grid = Grid.of(docs, row_key().alias("key"))
    matrix = _IncidenceMatrix(shingle_words, min_percent, grid.size)
    schema = StructType(
        [grid.rows.schema["key"], *StructType.fromDDL(_PRUNED_ROW_SCHEMA)]
    )
    shared_counts = grid.shared(lambda texts: matrix.shingle_sets(texts)[0])
    pruned_df = stage(
        grid.visit(
            shared_counts,
            lambda documents, counts: matrix.pruned(documents, counts),
            schema,
        ),
        "incidence",
    )

    patterns = _distinct_patterns(pruned_df.where(col("pattern").isNotNull()))
    members = _block_members(patterns)
    cliques = _find_cliques(patterns, members, min_percent)
    tiles = _tiles(patterns, members, cliques).groupBy(
        "block", "first_stripe", "second_stripe"
    )
    products = tiles.applyInArrow(
        lambda tile: matrix.multiplied(tile), "node bigint, links bigint, root bigint"
    )
    linked_df = _linked_patterns(
        patterns,
        stage(products.union(_intra_clique_links(cliques)), "tile-products"),
        min_percent,
    )
    return lookup_join(
        pruned_df.select("key", "n_shingles", "pattern"), linked_df, "pattern", "left"
    ).select(
        "key",
        "n_shingles",
        coalesce("keeper", "key").alias("keeper"),
        zeroifnull("n_links").alias("n_links"),
    )


def _distinct_patterns(pruned_df: DataFrame) -> DataFrame:
    """Deduplicate the pruned matrix rows, adding a document count (``weight``) and a unique id (``node``)."""
    pattern_cols = [
        any_value(name).alias(name)
        for name in ("n_shingles", "n_shared", "columns", "prefix")
    ]
    patterns = pruned_df.groupBy("pattern").agg(
        count("*").alias("weight"), F.min("key").alias("first_key"), *pattern_cols
    )
    return stage(patterns.withColumn("node", monotonically_increasing_id()), "patterns")


def _block_members(patterns: DataFrame) -> DataFrame:
    """Return a ``(node, block, n_shared)`` row for each block a pattern belongs to."""
    prefixes = patterns.select("node", explode("prefix").alias("column"))
    members = (
        edges_by_shared_value(prefixes, "node", "column")
        .toDF("node", "block")
        .distinct()
    )
    return stage(
        members.join(patterns.select("node", "n_shared"), "node"), "block-members"
    )


def _fractional_stripe_count() -> Column:
    """Return an aggregate expression for the fractional number of stripes a group of patterns fills."""
    return greatest(count("*") / STRIPE_ROWS, F.sum("n_shared") / STRIPE_ENTRIES).alias(
        "filled"
    )


def _find_cliques(
    patterns: DataFrame, members: DataFrame, min_percent: int
) -> DataFrame:
    """Return ``(node, clique, weight)`` for the patterns guaranteed to link to all others in their clique.

    Each pattern is tested against the consensus C of its largest block: the columns present in a majority of that
    block's candidates. Two rows with a and b columns of C overlap in at least a + b - |C| columns, so each row's
    half of the bound can be checked independently.
    """
    large_blocks = (
        members.groupBy("block")
        .agg(_fractional_stripe_count())
        .where(col("filled") > 1)
    )
    largest_block = max_by("block", struct("filled", "block")).alias("clique")
    assignments = (
        lookup_join(members, stage(large_blocks, "large-blocks"), "block")
        .groupBy("node")
        .agg(largest_block)
    )
    starts = sequence(lit(1), length("columns"), lit(_COLUMN_BYTES))
    columns = transform(
        starts, lambda start: xxhash64(substring("columns", start, _COLUMN_BYTES))
    )
    candidates = patterns.join(assignments, "node").select(
        "node", "clique", "weight", "n_shingles", columns.alias("columns")
    )
    candidates = stage(candidates, "clique-candidates")

    column_counts = (
        candidates.select("clique", explode("columns").alias("column"))
        .groupBy("clique", "column")
        .count()
    )
    candidate_counts = candidates.groupBy("clique").agg(count("*").alias("voters"))
    majority_columns = lookup_join(column_counts, candidate_counts, "clique").where(
        2 * col("count") > col("voters")
    )
    consensus = majority_columns.groupBy("clique").agg(
        collect_list("column").alias("consensus")
    )
    overlap_bound = 2 * size(array_intersect("columns", "consensus")).cast(
        "bigint"
    ) - size("consensus")
    is_close = (100 + min_percent) * overlap_bound >= 2 * min_percent * col(
        "n_shingles"
    )
    return stage(
        lookup_join(candidates, consensus, "clique")
        .where(is_close)
        .select("node", "clique", "weight"),
        "cliques",
    )


def _intra_clique_links(cliques: DataFrame) -> DataFrame:
    """Return ``(node, links, root)`` for the links within each clique, matching the tile output schema."""
    totals = cliques.groupBy("clique").agg(
        F.sum("weight").alias("total"), F.min("node").alias("root")
    )
    return lookup_join(cliques, totals, "clique").select(
        "node", (col("total") - col("weight")).alias("links"), "root"
    )


def _tiles(patterns: DataFrame, members: DataFrame, cliques: DataFrame) -> DataFrame:
    """Replicate each pattern to every tile it belongs to, and repartition by tile.

    A large block's main clique gets the last stripes, which are paired only with the regular stripes before them.
    """
    members = members.join(cliques.drop("weight"), "node", "left")
    main_clique = F.max(when(isnotnull("clique"), struct("filled", "clique")))
    layouts = (
        members.groupBy("block", "clique")
        .agg(_fractional_stripe_count())
        .groupBy("block")
        .agg(F.sum("filled").alias("filled"), main_clique.alias("main"))
        .where(col("filled") > 1)
    )
    main_clique_size = zeroifnull("main.filled")
    n_regular_stripes = ceil(coalesce("filled", lit(1)) - main_clique_size)
    n_clique_stripes = ceil(main_clique_size)
    in_main_clique = col("clique") == col("main.clique")
    node_hash = xxhash64("node")
    placement = struct(
        "block",
        when(in_main_clique, n_regular_stripes + pmod(node_hash, n_clique_stripes))
        .otherwise(pmod(node_hash, n_regular_stripes))
        .alias("stripe"),
        when(in_main_clique, n_regular_stripes)
        .otherwise(n_regular_stripes + n_clique_stripes)
        .alias("partners"),
    )
    members_by_node = lookup_join(
        members, stage(layouts, "block-layouts"), "block", "left"
    ).groupBy("node", "clique")

    stripe = col("stripe")
    other_stripe = col("other_stripe")
    tiled_df = (
        patterns.join(
            members_by_node.agg(collect_list(placement).alias("places")), "node"
        )
        .select("*", inline("places"))
        .withColumn("other_stripe", explode(sequence(lit(-1), col("partners") - 1)))
        .where(other_stripe >= 0)
        .select(
            *["block", "stripe", "node", "clique", "weight", "n_shingles", "columns"],
            least(stripe, other_stripe).alias("first_stripe"),
            greatest(stripe, other_stripe).alias("second_stripe"),
            F.filter("places.block", lambda block: block < col("block")).alias(
                "earlier_blocks"
            ),
        )
    )
    # Tiles are compute-heavy for their byte size, so set the partition count explicitly instead of relying on AQE.
    return tiled_df.repartition(
        get_shuffle_partitions(tiled_df), "block", "first_stripe", "second_stripe"
    )


def _linked_patterns(
    patterns: DataFrame, products: DataFrame, min_percent: int
) -> DataFrame:
    """Return ``(pattern, n_links, keeper)`` for the patterns whose documents have links."""
    link_counts = products.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(products.select("node", "root"))
    # Documents with the same pattern overlap in exactly its columns; their other shingles are unique to each.
    has_internal_links = 100 * col("n_shared") >= min_percent * (
        2 * col("n_shingles") - col("n_shared")
    )
    n_links = zeroifnull("links") + when(
        has_internal_links, col("weight") - 1
    ).otherwise(0)
    linked_df = (
        patterns.join(link_counts, "node", "left")
        .join(components, "node", "left")
        .select(
            "pattern",
            "first_key",
            n_links.alias("n_links"),
            coalesce("component", "node").alias("component"),
        )
    )
    linked_df = stage(linked_df.where(col("n_links") > 0), "linked-patterns")
    canonical_keys = linked_df.groupBy("component").agg(
        F.min("first_key").alias("keeper")
    )
    return stage(
        lookup_join(linked_df, canonical_keys, "component").select(
            "pattern", "n_links", "keeper"
        ),
        "classes",
    )


@dataclass(frozen=True)
class _IncidenceMatrix:
    """Executor-side operations on document buckets and tiles."""

    shingle_words: int
    min_percent: int
    grid_size: int

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted distinct shingle hashes as one flat array, with per-text offsets."""
        words = TokenizedTexts(pc.ascii_lower(texts))
        is_start = (words.remaining() >= self.shingle_words) | (words.positions() == 0)
        shingles = words.grams(words.hashes(), self.shingle_words)[is_start]
        return distinct_per_segment(
            shingles, lengths_to_offsets(words.per_text(is_start))
        )

    def pruned(self, documents: pa.Table, shared_counts: pa.Table) -> pa.Table:
        """Return each document's shingle count and, if it can have a link, its shared ``columns`` and ``prefix``."""
        shingles, offsets = self.shingle_sets(get_texts(documents))
        doc_freqs = holders(shingles, shared_counts, self.grid_size)
        sizes = np.diff(offsets)
        n_shared = segment_sums(doc_freqs > 1, offsets)
        min_overlap = np.maximum(-(-self.min_percent * sizes // 100), 1)
        patterns, columns, prefixes = ([None] * len(sizes) for _ in range(3))
        for row in np.flatnonzero(n_shared >= min_overlap):
            row_slice = slice(offsets[row], offsets[row + 1])
            rarest_first = shingles[row_slice][
                np.argsort(doc_freqs[row_slice], kind="stable")
            ][-n_shared[row] :]
            columns[row] = rarest_first.tobytes()
            patterns[row] = xxhash.xxh3_128_digest(columns[row], seed=int(sizes[row]))
            prefixes[row] = rarest_first[: n_shared[row] - min_overlap[row] + 1].view(
                np.int64
            )
        return pa.table(
            {
                "key": documents["key"],
                "n_shingles": sizes,
                "pattern": pa.array(patterns, pa.binary()),
                "n_shared": n_shared,
                "columns": pa.array(columns, pa.binary()),
                "prefix": pa.array(prefixes, pa.list_(pa.int64())),
            }
        )

    def multiplied(self, tile: pa.Table) -> pa.Table:
        """Return the linked document count and smallest reachable node for each pattern with a link in the tile.

        Patterns can co-occur in several blocks, so a pair is counted only in the first block that contains both.
        Pairs within a clique are skipped.
        """
        tile = tile.sort_by("node")
        nodes, weights, sizes, stripes = (
            tile[name].to_numpy() for name in ("node", "weight", "n_shingles", "stripe")
        )
        left, right = (
            np.flatnonzero(stripes == tile[name][0].as_py())
            for name in ("first_stripe", "second_stripe")
        )
        cliques = tile["clique"].fill_null(-1).to_numpy()
        columns = [np.frombuffer(row, np.uint64) for row in tile["columns"].to_pylist()]
        earlier_blocks = [
            np.array(blocks, np.int64) for blocks in tile["earlier_blocks"].to_pylist()
        ]

        def count_overlaps(rows: list[np.ndarray]) -> np.ndarray:
            return overlap_counts([rows[i] for i in left], [rows[i] for i in right])

        adjacency = np.zeros((len(nodes), len(nodes)), bool)
        if len(left) and len(right):
            size_sums = sizes[left, None] + sizes[right]
            meets_threshold = (100 + self.min_percent) * count_overlaps(
                columns
            ) >= self.min_percent * size_sums
            already_counted = (count_overlaps(earlier_blocks) > 0) | (
                cliques[left, None] == cliques[right]
            ) & (cliques[right] >= 0)
            adjacency[np.ix_(left, right)] = meets_threshold & ~already_counted
        adjacency |= adjacency.T
        np.fill_diagonal(adjacency, False)
        link_counts = adjacency @ weights
        return pa.table(
            {
                "node": nodes,
                "links": link_counts,
                "root": nodes[label_connected_components(adjacency)],
            }
        ).filter(link_counts > 0)
