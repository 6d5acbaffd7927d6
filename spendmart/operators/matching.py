"""Entity resolution for catalogue entries, using fuzzy matching on all words in their names and descriptions.

Words are weighted by inverse document frequency (IDF). A text *covers* a word fully on an exact match, and all but
one letter of it at edit distance 1, so typos cost more in shorter words. *Variant markers* distinguish sizes and grades:
numbers, roman numerals, short codes and units. An entry's *core* is its description, falling back to its name.

* Two entries are the same product if each covers nearly all of the other's core and half of all its words, and their
  variant markers match.
* A less specific entry, which has only a shortened name or lacks a marker that the other's name adds, is merged into
  its best-matching product if it has half of that product's words or its rarest one. A name that matches several
  products equally well is generic, and its ids are not grouped even with each other.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_position,
    array_union,
    bit_count,
    bitwise_not,
    bool_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    exists,
    explode,
    explode_outer,
    flatten,
    floor,
    get,
    least,
    length,
    levenshtein,
    lit,
    log1p,
    max_by,
    nullif,
    overlay,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from spendmart.functions.text import fold
from spendmart.operators.graph import connected_components
from spendmart.operators.joins import join_many_to_many, lookup_join, apply_lookups
from spendmart.operators.rows import with_computed_columns
from spendmart.operators.sizing import repartition_if_small
from spendmart.sources.scratch import materialize

MIN_CORE_COVERAGE = 0.9
MIN_FULL_COVERAGE = 0.5

# Number of most frequent words that get a bit in each entry's bitmasks. Affects performance only.
NUM_COMMON_WORDS = 256
_MASK_BITS, _LANE_BITS = 64, 16
# Tolerance so that floating-point error never prunes a pair that is exactly at the threshold.
_EPSILON = 1e-6

# Portuguese articles and prepositions, plus words that only introduce a grade.
STOP_WORDS = "ao as da de do em na no os ou um classe grau modelo nivel tipo".split()
_VARIANT_MARKER_PATTERN = r"\A(\p{N}+|\p{L}{1,2}|[ivx]+|(\p{L})\2+)\z"
# A trailing II after a regular word indicates a revised entry, not a second grade.
_REVISION_PATTERN = (
    r"(?<=\p{L}{3}|\p{N}\p{L}{1,2})(?<!classe|grau|modelo|nivel|tipo) ii\z"
)


def match_products(products: DataFrame) -> DataFrame:
    """Return ``(id, good)`` for each id in an ``(id, name, description)`` table. ``good`` is its cluster's representative id.

    All historical names and descriptions of an id are combined. An id with no words forms its own cluster.
    """
    tokenized = materialize(
        _tokenize_by_id(products.toDF("id", "name", "description").distinct()),
        "product-words",
    )
    entries = (
        tokenized.groupBy("words", "core", "described")
        .agg(F.min("id").alias("entry"))
        .where(size("core") > 0)
    )
    entries = materialize(entries, "entries")
    matches = _find_covering_pairs(entries)

    mutual_matches = matches.where("is_equal").join(
        matches.where("is_equal").selectExpr("a AS b", "b AS a"), ["a", "b"]
    )
    components = connected_components(mutual_matches.select("a", "b"))
    cluster_lookups = [
        (components.toDF(side, f"{side}_good"), side, "left") for side in ("a", "b")
    ]
    a_cluster = coalesce("a_good", "a")
    b_cluster = coalesce("b_good", "b")
    # The best match is unique if breaking ties in either direction gives the same result.
    best, best_reversed = (
        max_by(b_cluster, struct("coverage", tiebreaker))
        for tiebreaker in (b_cluster, bitwise_not(b_cluster))
    )
    partial_matches = (
        apply_lookups(matches, cluster_lookups)
        .where(a_cluster != b_cluster)
        .groupBy(a_cluster.alias("good"))
        .agg(
            when((best == best_reversed) & bool_or("is_telling"), best).alias("target"),
            ((best != best_reversed) & ~bool_or("described")).alias("is_generic"),
        )
    )
    partial_matches = materialize(partial_matches, "vaguer-goods")
    merged_clusters = connected_components(
        partial_matches.select("good", "target").dropna()
    )

    ids = lookup_join(
        tokenized, entries, ["words", "core", "described"], "left"
    ).select("id", "entry")
    ids = lookup_join(
        materialize(ids, "entry-ids"), components.toDF("entry", "good"), "entry", "left"
    )
    ids = ids.select("id", coalesce("good", "entry", "id").alias("good"))
    ids = apply_lookups(
        ids,
        [
            (partial_matches, "good", "left"),
            (merged_clusters.toDF("good", "joined"), "good", "left"),
        ],
    )
    return ids.select(
        "id",
        coalesce(when(col("is_generic"), col("id")), "joined", "good").alias("good"),
    )


def _tokenize_by_id(products: DataFrame) -> DataFrame:
    def tokenize(normalized_text: Column) -> Column:
        return array_except(
            regexp_extract_all(normalized_text, lit(r"\p{L}+|\p{N}+"), 0),
            lit(STOP_WORDS),
        )

    fields = array(
        tokenize(regexp_replace(fold("name"), _REVISION_PATTERN, "")),
        tokenize(fold("description")),
    )
    tokens = products.select(
        "id", posexplode(fields).alias("field", "words")
    ).withColumn("word", explode_outer("words"))
    all_words = sort_array(collect_set("word"))
    description_words = sort_array(collect_set(when(col("field") == 1, col("word"))))
    return tokens.groupBy("id").agg(
        all_words.alias("words"),
        when(size(description_words) > 0, description_words)
        .otherwise(all_words)
        .alias("core"),
        (size(description_words) > 0).alias("described"),
    )


def _find_covering_pairs(entries: DataFrame) -> DataFrame:
    """Return the pairs where entry ``b`` covers the core of entry ``a`` and has its variant markers."""
    tokens = entries.select(
        "entry", "described", "core", explode("words").alias("word")
    )
    tokens = tokens.withColumn("in_core", array_contains("core", col("word"))).drop(
        "core"
    )
    idf = log1p(lit(entries.count()) / col("count"))
    weights = materialize(
        tokens.groupBy("word").count().withColumn("weight", idf), "word-weights"
    )
    common_weights = dict(
        weights.orderBy("weight", "word")
        .select("word", "weight")
        .take(NUM_COMMON_WORDS)
    )
    profiles = materialize(
        _build_profiles(
            lookup_join(
                tokens, _build_vocabulary(weights, list(common_weights)), "word"
            )
        ),
        "profiles",
    )

    pairs = repartition_if_small(
        materialize(_candidates(profiles, common_weights), "candidates"), "a", "b"
    )
    profiles = profiles.select("entry", "profile")
    pairs = apply_lookups(
        pairs,
        [
            (profiles.toDF(side, f"{side}_profile"), side, "inner")
            for side in ("a", "b")
        ],
    )

    a, b = col("a_profile"), col("b_profile")
    b_name_adds_markers = (
        a.described
        & (a.core_marks == b.core_marks)
        & (size(array_except(a.marks, b.marks)) == 0)
    )
    coverage = when(
        (a.marks == b.marks) | b_name_adds_markers, _coverage(a.core, b.terms.word)
    )
    pairs = with_computed_columns(pairs, coverage=coverage).where(
        col("coverage") >= MIN_CORE_COVERAGE
    )
    half_covered = (
        least(_coverage(a.terms, b.terms.word), _coverage(b.terms, a.terms.word))
        >= MIN_FULL_COVERAGE
    )
    matches = with_computed_columns(pairs, half_covered=half_covered).select(
        "a",
        "b",
        "coverage",
        a.described.alias("described"),
        (col("half_covered") & (a.marks == b.marks)).alias("is_equal"),
        (
            col("half_covered")
            | ~a.described & array_contains(a.terms.word, b.core[0].word)
        ).alias("is_telling"),
    )
    return materialize(matches, "fits")


def _build_vocabulary(weights: DataFrame, common_words: Sequence[str]) -> DataFrame:
    """Return each word's weight, ``bit`` (if common), bits of similar common words (``near``) and candidate count (``meet``)."""
    word = col("word")
    words = weights.withColumn(
        "bit",
        nullif(array_position(_string_array_literal(common_words), word), lit(0)).cast(
            "int"
        )
        - 1,
    )
    deletions = words.select(word, "bit", explode(_deletion_hashes(word)).alias("stem"))
    near_bits = deletions.drop("bit").join(
        broadcast(deletions.select("stem", "bit").dropna()), "stem"
    )
    near_bits = near_bits.groupBy(word).agg(collect_set("bit").alias("near"))
    words = materialize(
        words.join(near_bits, "word", "left").withColumn(
            "near", coalesce("near", array())
        ),
        "words",
    )

    index_side = words.select(
        "count", explode(_index_keys(word, col("bit"))).alias("key")
    )
    probe_side = words.select(
        word, explode(_probe_keys(word, col("near"), common_words)).alias("key")
    )
    hit_counts = probe_side.join(
        index_side.groupBy("key").agg(F.sum("count").alias("count")), "key"
    )
    return materialize(
        words.drop("count").join(
            hit_counts.groupBy(word).agg(F.sum("count").alias("meet")), "word"
        ),
        "lexicon",
    )


def _build_profiles(tokens: DataFrame) -> DataFrame:
    """Build each entry's ``profile`` for pair scoring, plus the probe terms and bitmasks for candidate generation."""
    term = struct("weight", "word", "in_core", "bit", "near", "meet")
    entries = tokens.groupBy("entry", "described").agg(
        sort_array(collect_list(term), asc=False).alias("terms")
    )
    entries = with_computed_columns(
        entries, core=F.filter("terms", lambda term: term.in_core)
    )

    def to_weighted_words(terms_col: str) -> Column:
        return transform(
            terms_col,
            lambda term: struct(term.weight.alias("weight"), term.word.alias("word")),
        )

    def with_cost(term: Column) -> Column:
        return struct(
            term.meet / term.weight,
            *[term[name].alias(name) for name in ("word", "weight", "near")],
        )

    term_arrays = [
        to_weighted_words(terms_col).alias(terms_col) for terms_col in ("terms", "core")
    ]
    profile = struct(
        "described",
        *term_arrays,
        _variant_markers("terms").alias("marks"),
        _variant_markers("core").alias("core_marks"),
    )
    return entries.select(
        "entry",
        profile.alias("profile"),
        _prefix_filter_terms(sort_array(transform("core", with_cost))).alias("probes"),
        col("terms.bit").alias("bits"),
        *_to_bitmasks(array_compact("core.bit"), "needs"),
        *_to_bitmasks(flatten("terms.near"), "has"),
    )


def _candidates(profiles: DataFrame, common_weights: dict[str, float]) -> DataFrame:
    """Return distinct candidate pairs ``(a, b)``, a superset of those where ``b`` covers the core of ``a`` and has its markers.

    Uses prefix filtering: any text that covers a core must contain one of its prefix terms, within edit distance 1. Each
    term produces only a few blocking keys, however many similar words exist. The join itself prunes pairs where ``b`` is
    missing more common-word weight than ``a`` allows, so those pairs are never shuffled or materialized.
    """
    profile = col("profile")
    probe = col("probe")
    key = col("key")
    marker_hashes = array_distinct(
        array(xxhash64(profile.marks), xxhash64(profile.core_marks))
    )
    needs_cols, has_cols = (
        [name for name in profiles.columns if name.startswith(prefix)]
        for prefix in ("needs_", "has_")
    )

    # Exact matches join on the hash of the whole word, so every other key implies a typo.
    typo_penalty = when(key == xxhash64(probe.word), 0).otherwise(
        probe.weight / length(probe.word)
    )
    probe_side = (
        with_computed_columns(
            profiles,
            spare=_max_missing_weight(profile.core) + _EPSILON,
            marks=marker_hashes,
        )
        .withColumn("marks", explode("marks"))
        .withColumn("probe", explode("probes"))
        .withColumn(
            "key", explode(_probe_keys(probe.word, probe.near, list(common_weights)))
        )
        .withColumn("spare", col("spare") - typo_penalty)
        .where(col("spare") >= 0)
        .select(
            xxhash64(key, "marks").alias("key"),
            col("entry").alias("a"),
            "spare",
            *needs_cols,
        )
    )
    index_side = (
        profiles.withColumn("marks", explode(marker_hashes))
        .withColumn(
            "key", explode(flatten(zip_with(profile.terms.word, "bits", _index_keys)))
        )
        .select(xxhash64(key, "marks").alias("key"), col("entry").alias("b"), *has_cols)
    )
    may_cover = (col("a") != col("b")) & (
        _missing_weight_lower_bound(list(common_weights.values())) <= col("spare")
    )
    return (
        join_many_to_many(probe_side, index_side, ["key"])
        .where(may_cover)
        .select("a", "b")
        .distinct()
    )


def _to_bitmasks(bit_positions: Column, prefix: str) -> list[Column]:
    """Encode an array of bit positions as 64-bit bitmask columns."""

    def build_mask(mask_index: int) -> Column:
        mask_positions = F.filter(
            bit_positions, lambda bit: floor(bit / _MASK_BITS) == mask_index
        )
        zero, one = (lit(value).cast("bigint") for value in (0, 1))
        bit_values = transform(
            mask_positions,
            lambda bit: call_function("shiftleft", one, bit % _MASK_BITS),
        )
        return aggregate(bit_values, zero, lambda acc, value: acc.bitwiseOR(value))

    return [
        build_mask(mask_index).alias(f"{prefix}_{mask_index}")
        for mask_index in range(NUM_COMMON_WORDS // _MASK_BITS)
    ]


def _missing_weight_lower_bound(weights: Sequence[float]) -> Column:
    """Return a lower bound on the weight of the missing required words, using the minimum weight in each bitmask lane."""
    missing_weight = lit(0.0)
    for lane_start in range(0, len(weights), _LANE_BITS):
        mask_index, shift = divmod(lane_start, _MASK_BITS)
        missing_bits = col(f"needs_{mask_index}").bitwiseAND(
            bitwise_not(f"has_{mask_index}")
        )
        missing_weight += (
            bit_count(shiftright(missing_bits, shift).bitwiseAND(2**_LANE_BITS - 1))
            * weights[lane_start]
        )
    return missing_weight


def _string_array_literal(words: Sequence[str]) -> Column:
    return split(lit(" ".join(words)), " ")


def _variant_markers(terms_col: str) -> Column:
    return sort_array(
        F.filter(col(terms_col).word, lambda word: word.rlike(_VARIANT_MARKER_PATTERN))
    )


def _total(weights: Column) -> Column:
    return aggregate(weights, lit(0.0), lambda acc, weight: acc + weight)


def _coverage(terms: Column, words: Column) -> Column:
    """Return the fraction of the terms' total weight that ``words`` covers."""

    def covered_weight(term: Column) -> Column:
        has_fuzzy_match = exists(
            words, lambda word: levenshtein(word, term.word, 1) == 1
        )
        similarity = when(array_contains(words, term.word), 1).when(
            has_fuzzy_match, 1 - 1 / length(term.word)
        )
        return term.weight * similarity.otherwise(0)

    return _total(transform(terms, covered_weight)) / _total(terms.weight)


def _max_missing_weight(terms: Column) -> Column:
    """Return the maximum weight a text can be missing while still meeting ``MIN_CORE_COVERAGE``."""
    return (1 - MIN_CORE_COVERAGE) * _total(terms.weight)


def _prefix_filter_terms(terms: Column) -> Column:
    """Return the shortest prefix of ``terms`` whose total weight exceeds the maximum missing weight."""

    def accumulate(acc: Column, weight: Column) -> Column:
        prefix_length = acc.taken + (acc.spare >= 0).cast("int")
        return struct((acc.spare - weight).alias("spare"), prefix_length.alias("taken"))

    initial = struct(
        (_max_missing_weight(terms) + _EPSILON).alias("spare"), lit(0).alias("taken")
    )
    return F.slice(terms, 1, aggregate(terms.weight, initial, accumulate).taken)


def _deletion_hashes(word: Column) -> Column:
    """Hash the word and each of its single-character deletions. Words within edit distance 1 share at least one hash."""
    positions = sequence(lit(1), length(word) + 1)
    return array_distinct(
        transform(positions, lambda pos: xxhash64(overlay(word, lit(""), pos, 1)))
    )


def _index_keys(word: Column, bit: Column) -> Column:
    """Return a word's index keys: only the exact hash for a common word, otherwise all its deletion hashes."""
    return when(bit.isNull(), _deletion_hashes(word)).otherwise(array(xxhash64(word)))


def _probe_keys(word: Column, near_bits: Column, common_words: Sequence[str]) -> Column:
    """Return the probe keys that match every indexed word within edit distance 1."""
    return array_union(
        _deletion_hashes(word),
        transform(
            near_bits,
            lambda bit: xxhash64(get(_string_array_literal(common_words), bit)),
        ),
    )
