"""Mix sources to target weights using a low-discrepancy schedule of fixed-size blocks.

Each source's documents are shuffled once per epoch, concatenated, and split into fixed-size blocks. Slot i of the
schedule takes the i-th point of the van der Corput sequence, and the cumulative weights map that point to a
source. A source's n-th slot reads its n-th block. As a result, every contiguous range of the schedule, not just
the schedule as a whole, approximates the target proportions.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from spendmart.llm.corpus import (
    WORD_PATTERN,
    row_key,
    select_rows_by_key,
    stage,
    text_or_empty,
)
from spendmart.operators.joins import lookup_join
from spendmart.operators.running import with_running_totals

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default: float = 0
) -> WeightFunction:
    """Assign weights by source name. The ``None`` key matches documents with a null source."""
    weight_cases = [
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources_df: sources_df.withColumn(
        "weight", coalesce(*weight_cases, lit(float(default)))
    )


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        numbered_df = with_running_totals(
            sources_df, [], [asc_nulls_last("source")], sources=lit(1)
        )
        weight = lit([float(value) for value in weights])[
            ((col("sources_so_far") - 1) % len(weights)).cast("int")
        ]
        return numbered_df.select(*sources_df.columns, weight.alias("weight"))

    return assign_weights


@dataclass(frozen=True)
class Mixture:
    """A mixture plan, holding sizes and offsets but no text.

    ``targets`` has one row per source, with its ``source_size``, ``weight`` and ``target``. ``schedule`` lists the
    segments to read, to be ordered by ``slot`` and ``block_offset``: ``n_words`` words of ``doc_id``, starting at
    ``first_word``. Slot numbers are increasing but not contiguous.
    """

    sizes: DataFrame
    targets: DataFrame
    schedule: DataFrame

    def taken(self) -> DataFrame:
        """Return ``doc_id, size, source_size, target, taken, source`` for each input row.

        ``taken`` is the number of words scheduled across all epochs.
        """
        taken_df = self.schedule.groupBy("row").agg(F.sum("n_words").alias("taken"))
        joined_df = lookup_join(self.sizes, self.targets, "origin").join(
            taken_df, "row", "left"
        )
        return joined_df.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            zeroifnull("taken").alias("taken"),
            "source",
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return the mixture as full rows of ``docs``, one for each time a document is read.

        ``docs`` must contain the rows the plan was built from. Each source's target can truncate one read, which
        is included if at least half of the document is scheduled.
        """
        reads_df = self.schedule.groupBy("row", "epoch", "key", "size").agg(
            F.sum("n_words").alias("taken")
        )
        return select_rows_by_key(
            docs,
            stage(
                reads_df.where(2 * col("taken") >= col("size")).select("key"),
                "readings",
            ),
        )


def mix_sources(
    docs: DataFrame,
    weight_fn: WeightFunction,
    budget: float = 1.5,
    max_epochs: int = 2,
    block_words: int = 2048,
    seed: int = 0,
    size: Column | None = None,
) -> Mixture:
    """Plan a weighted mixture of ``budget`` times the corpus size, reading each document at most ``max_epochs`` times.

    ``size`` is the size of a row and defaults to the word count of ``text``. Any shortfall in one source is
    redistributed among the others. Each source contributes exactly its target, rounded to the nearest word; only
    its last block may be partial.

    A null ``source`` is treated as a regular source, and sources without a positive weight contribute nothing. Null
    and empty texts have size 0 and are never read. Long documents span multiple blocks. Duplicate rows and rows
    with a null ``doc_id`` are treated as separate documents. The result is deterministic for the same rows and
    ``seed``, regardless of partitioning. Other columns are only used to distinguish rows, and empty input produces
    an empty mixture.
    """
    if budget < 0 or max_epochs < 1 or block_words < 1:
        raise ValueError(
            "The budget must not be negative, and epochs and blocks must be at least 1."
        )
    size = (
        regexp_count(text_or_empty(), lit(WORD_PATTERN))
        if size is None
        else zeroifnull(size)
    )
    sizes_df = docs.select(
        row_key().alias("key"),
        "doc_id",
        # Wrap the source in a struct to get a null-safe join key.
        struct("source").alias("origin"),
        size.cast("bigint").alias("size"),
        monotonically_increasing_id().alias("row"),
    )
    sizes_df = stage(sizes_df, "sizes")
    sources_df = (
        sizes_df.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .select("*", "origin.source")
    )
    targets_df = stage(
        _compute_capped_targets(weight_fn(sources_df), budget, max_epochs), "targets"
    )
    quotas_df = targets_df.select(
        "origin", "source", F.round("target").cast("bigint").alias("quota")
    ).where("quota > 0")

    segments_df = _split_into_blocks(
        lookup_join(sizes_df, quotas_df, "origin"), max_epochs, block_words, seed
    )
    schedule_df = segments_df.join(
        _assign_block_slots(quotas_df, block_words), ["origin", "block"]
    )
    return Mixture(sizes_df, targets_df, schedule_df.drop("origin"))


def _compute_capped_targets(
    sources_df: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Compute each source's target, ``min(cap, water_level * weight)``, by non-iterative water-filling.

    With sources sorted by cap / weight, each one gives a candidate level by assuming that all preceding sources are
    capped and the rest share the remaining budget. No candidate exceeds the true level and one equals it, so the
    true level is their maximum.
    """
    weight, cap = col("weight"), col("cap")
    sources_df = sources_df.withColumn(
        "weight", greatest(weight.cast("double"), lit(0.0))
    )
    sources_df = sources_df.withColumn(
        "cap", when(weight > 0, max_epochs * col("source_size")).otherwise(0)
    )
    order_by = [try_divide(cap, weight).asc(), asc("origin")]
    cumulative_df = with_running_totals(
        sources_df, [], order_by, weight=weight, cap=cap, corpus=col("source_size")
    )
    remaining_budget = budget * col("corpus_total") - (col("cap_so_far") - cap)
    remaining_weight = col("weight_total") - (col("weight_so_far") - weight)
    water_level = (
        cumulative_df.where(weight > 0)
        .agg(F.max(try_divide(remaining_budget, remaining_weight)))
        .first()[0]
        or 0.0
    )
    return sources_df.select(
        "origin",
        "source",
        "source_size",
        "weight",
        least(cap, water_level * weight).alias("target"),
    )


def _split_into_blocks(
    sizes_df: DataFrame, max_epochs: int, block_words: int, seed: int
) -> DataFrame:
    """Split documents into the segments that fill each source's blocks, up to its quota."""
    size, block = col("size"), col("block")
    reads_df = sizes_df.where(size > 0).withColumn(
        "epoch", explode(sequence(lit(0), lit(max_epochs - 1)))
    )
    shuffle_order = [
        asc("epoch"),
        xxhash64(lit(seed), "epoch", "key").asc(),
        asc("key"),
        asc("row"),
    ]
    cumulative_df = with_running_totals(reads_df, ["origin"], shuffle_order, words=size)
    start = col("words_so_far") - size
    end = least("words_so_far", "quota")
    block_ids = sequence(
        _integer_divide(start, block_words), _integer_divide(end - 1, block_words)
    )
    segment_start = greatest(start, block * block_words)
    return (
        cumulative_df.where(start < end)
        .withColumn("block", explode(block_ids))
        .select(
            *["origin", "source", "block", "doc_id", "key", "row", "size", "epoch"],
            (segment_start - block * block_words).alias("block_offset"),
            (segment_start - start).alias("first_word"),
            (least(end, (block + 1) * block_words) - segment_start).alias("n_words"),
        )
    )


def _assign_block_slots(quotas_df: DataFrame, block_words: int) -> DataFrame:
    """Assign a schedule slot to each block and return ``(origin, block, slot)``.

    The first 2^m van der Corput points are a permutation of the multiples of 2^-m in [0, 1). Each block takes up
    one cell of that width, so a source gets exactly as many slots as it has blocks. Points beyond the last
    source's range are unused.
    """
    n_blocks = _integer_divide(col("quota") + block_words - 1, block_words)
    totals_df = with_running_totals(
        quotas_df, [], [asc_nulls_last("source")], cells=n_blocks
    )
    ranges_df = totals_df.select(
        "origin",
        (totals_df.cells_so_far - n_blocks).alias("low"),
        totals_df.cells_so_far.alias("high"),
    )
    ranges_df = stage(ranges_df, "shares")
    n_sources, n_cells = ranges_df.agg(count("*"), zeroifnull(F.max("high"))).first()

    n_bits = max(n_cells - 1, 1).bit_length()
    slot = col("id")
    point = sum(
        shiftleft(shiftright(slot, bit).bitwiseAND(1), n_bits - 1 - bit)
        for bit in range(n_bits)
    )
    # Bin the cells into as many bins as there are sources, turning the range join into an equi-join.
    bin_size = max(math.ceil(n_cells / max(n_sources, 1)), 1)
    points_df = quotas_df.sparkSession.range(1 << n_bits).select(
        slot.alias("slot"), point.alias("point")
    )
    points_df = points_df.withColumn("stretch", _integer_divide(col("point"), bin_size))
    overlapping_bins = sequence(
        _integer_divide(col("low"), bin_size),
        _integer_divide(col("high") - 1, bin_size),
    )
    slots_df = lookup_join(
        points_df, ranges_df.withColumn("stretch", explode(overlapping_bins)), "stretch"
    )
    slots_df = slots_df.where("low <= point AND point < high").select("origin", "slot")
    ranked_df = with_running_totals(slots_df, ["origin"], [asc("slot")], slots=lit(1))
    return ranked_df.select("origin", (col("slots_so_far") - 1).alias("block"), "slot")


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))
