"""Exact Jaccard similarity self-join of documents on their word shingles, using prefix trees.

1. Documents with identical shingle sets form an equivalence *class*. Classes with too many unique
   shingles to reach the threshold are filtered out.
2. The remaining sets are sorted by a global token order, rare shingles first.
3. Similar sets share a shingle in their prefixes. Each such shingle is assigned to the candidate group of
   the first set that has it, so near duplicates are compared in a few groups rather than once per shingle.
4. Each group is partitioned into blocks of bounded size. A task indexes one block in a trie and probes it
   with another; see ``prefix_tree``.

Text is tokenized on ASCII whitespace and A to Z are lowercased. A text shorter than a shingle yields one
shingle. A null text, or one without words, has no shingles and matches nothing. Shingles are compared by
57-bit hashes: for two given 10,000-word texts, a collision changes the overlap by one with probability 1e-9.
Rows are identified by ``document_key``, and only ``doc_id`` and ``text`` are read.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    array_union,
    arrow_udf,
    bool_or,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    log2,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from groundswell.llm.corpus import (
    document_key,
    doc_id_from_key,
    settle,
    settled,
    encode_utf8,
)
from groundswell.llm.prefix_tree import OrderedSets, build_tree, find_similar_sets
from groundswell.llm.ragged import to_list_array, values_of
from groundswell.operators.components import connected_components, find_component_roots

_HASH_BITS = 57

# The prefilter samples this multiple of (1 - threshold), the fraction of a set that a match may lack.
_SCREEN_MARGIN = 1.4


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria, and limits on the average number of sets and shingles per block."""

    threshold: float = 0.75
    shingle_words: int = 5
    block_sets: int = 512
    block_shingles: int = 1 << 18

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "the threshold must be above 0 and at most 1, and a shingle needs a word"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that comparisons use integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(1_000_000)


def jaccard_join(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all pairs of similar classes, and the class assignment of each row.

    The pairs have ``left_id``, ``right_id``, ``intersection`` and ``union``; a class is identified by its
    smallest document id. The assignments have ``doc_id``, ``n_shingles`` and ``class_id``.
    """
    rows, classes, sets = _build_ordered_sets(docs, config)
    pairs = _find_similar_pairs(
        _build_candidate_groups(sets, config), sets, config, spanning=False
    ).distinct()
    for side in ("left", "right"):
        pairs = pairs.join(
            classes.select(
                col("set_id").alias(side), col("leader").alias(f"{side}_key")
            ),
            side,
        )
    ordered_keys = {
        "left_key": least("left_key", "right_key"),
        "right_key": greatest("left_key", "right_key"),
    }
    ids = [
        doc_id_from_key(f"{side}_key").alias(f"{side}_id") for side in ("left", "right")
    ]
    return pairs.withColumns(ordered_keys).select(
        *ids, "intersection", "union"
    ), _label_rows(rows, classes, "class_id")


def find_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component."""
    return _label_rows(*_find_components(docs, config), "component_id")


def deduplicate_by_similarity(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest document key in each group of near duplicates, preserving all columns."""
    rows, classes = _find_components(docs, config)
    canonical_keys = classes.select("leader").union(
        rows.filter(col("size") == 0).select("key")
    )
    keyed_docs = docs.select(
        document_key().alias("leader"), struct("*").alias("row")
    ).dropDuplicates(["leader"])
    return keyed_docs.join(canonical_keys, "leader", "left_semi").select("row.*")


def shingle_set(text: bytes, multipliers: np.ndarray) -> np.ndarray:
    """Return the sorted, distinct hashes of a text's shingles, each ``len(multipliers)`` words long."""
    words = text.lower().split()
    if not words:
        return np.empty(0, np.int64)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    hashes = (
        np.correlate(word_hashes, multipliers[: len(words)]) >> (64 - _HASH_BITS)
    ).view(np.int64)
    hashes.sort()
    return hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])]


def _find_components(
    docs: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the rows, and each class with the canonical key (``leader``) of its connected component.

    Comparing all blocks of a large group is quadratic in its size. Its sets therefore probe a single block
    first, which connects most near duplicates. The full search then covers only the pairs that are not
    already connected through the group's largest component.
    """
    rows, classes, sets = _build_ordered_sets(docs, config)
    members = _build_candidate_groups(sets, config)
    first_blocks = members.withColumns(
        {
            "is_stored": col("is_stored") & (_block_id("stored") == 0),
            "stored_blocks": lit(1),
        }
    )
    edges = settle(_find_similar_pairs(first_blocks, sets, config, spanning=True))
    components = connected_components(edges).withColumnRenamed("node", "set_id")

    multi_block_members = members.filter(col("stored_blocks") > 1)
    if not multi_block_members.isEmpty():
        remaining_members = _with_block_counts(
            _prune_connected_pairs(multi_block_members, components), config
        )
        new_edges = settle(
            _find_similar_pairs(remaining_members, sets, config, spanning=True)
        )
        if not new_edges.isEmpty():
            components = connected_components(edges.union(new_edges)).withColumnRenamed(
                "node", "set_id"
            )

    assigned = classes.join(components, "set_id", "left").withColumn(
        "component", coalesce("component", "set_id")
    )
    min_keys = assigned.groupBy("component").agg(F.min("leader").alias("leader"))
    return rows, settle(
        assigned.drop("leader")
        .join(settle(min_keys), "component")
        .select("fingerprint", "leader")
    )


def _label_rows(rows: DataFrame, classes: DataFrame, label_col: str) -> DataFrame:
    joined = rows.join(classes.select("fingerprint", "leader"), "fingerprint", "left")
    return joined.withColumn("leader", coalesce("leader", "key")).select(
        doc_id_from_key("key").alias("doc_id"),
        col("size").alias("n_shingles"),
        doc_id_from_key("leader").alias(label_col),
    )


def _shingle_struct(config: SimilarityConfig, fraction: float) -> Column:
    """Build a struct of a set's ``fingerprint``, ``size`` and ``tokens`` in the lowest ``fraction`` of hash space."""
    multipliers = np.array(
        [
            xxhash.xxh3_64_intdigest(b"", seed) | 1
            for seed in range(config.shingle_words)
        ],
        "u8",
    )
    hash_cutoff = int(fraction * 2**_HASH_BITS)

    @arrow_udf("fingerprint BINARY, size BIGINT, tokens ARRAY<BIGINT>")
    def compute_shingle_sets(texts: pa.Array) -> pa.Array:
        fingerprints, sizes, samples = [], [], []
        for text in values_of(texts):
            tokens = shingle_set(text, multipliers)
            fingerprints.append(xxhash.xxh3_128_digest(tokens))
            sizes.append(len(tokens))
            samples.append(tokens[tokens < hash_cutoff])
        fields = [
            pa.array(fingerprints),
            pa.array(sizes),
            to_list_array(np.concatenate(samples), list(map(len, samples))),
        ]
        return pa.StructArray.from_arrays(fields, ["fingerprint", "size", "tokens"])

    return compute_shingle_sets.asNondeterministic()(encode_utf8("text")).alias(
        "shingles"
    )


def _build_ordered_sets(
    docs: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the rows, the classes, and each candidate class's shared ``tokens``, sorted rarest first."""
    keyed_docs = docs.select(document_key().alias("key"), "text")
    rows, classes = _prefilter_classes(keyed_docs, config)
    candidates = classes.filter(
        col("size") - zeroifnull("own") >= _min_overlap(config.ratio)
    )
    texts = keyed_docs.join(
        candidates.select(col("leader").alias("key"), "set_id"), "key"
    ).dropDuplicates(["set_id"])

    with settled(
        texts.select("set_id", _shingle_struct(config, 1)).select(
            "set_id", "shingles.*"
        )
    ) as full_sets:
        shared = settle(
            _build_postings(full_sets)
            .groupBy("token")
            .agg(count("*").alias("n"))
            .filter(col("n") > 1)
        )
        # Pack a frequency bucket above the hash bits so that sorting tokens numerically gives the global order.
        ranked_token = shiftleft(
            least(floor(2 * log2("n")), lit(63)), _HASH_BITS
        ) + col("token")
        grouped = (
            _build_postings(full_sets).join(shared, "token").groupBy("set_id", "size")
        )
        sets = grouped.agg(sort_array(collect_list(ranked_token)).alias("tokens"))
        return (
            rows,
            classes,
            settle(sets.filter(array_size("tokens") >= _min_overlap(config.ratio))),
        )


def _prefilter_classes(
    keyed_docs: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the rows and the classes, with a lower bound (``own``) on the shingles unique to each class.

    Exact document frequencies over a fixed hash range show that most sets have too many unique shingles to match.
    """
    shingled = keyed_docs.select(
        "key", _shingle_struct(config, _SCREEN_MARGIN * (1 - config.threshold))
    )
    with settled(
        shingled.select(
            "key", "shingles.*", monotonically_increasing_id().alias("set_id")
        )
    ) as rows:
        doc_freqs = (
            _build_postings(rows)
            .groupBy("token")
            .agg(count("*").alias("n"), F.min("set_id").alias("set_id"))
        )
        unique_counts = (
            doc_freqs.filter(col("n") == 1)
            .groupBy("set_id")
            .agg(count("*").alias("own"))
        )
        grouped = rows.filter(col("size") > 0).groupBy("fingerprint", "size")
        classes = grouped.agg(
            F.min("key").alias("leader"), F.min("set_id").alias("set_id")
        )
        return settle(rows.select("key", "fingerprint", "size")), settle(
            classes.join(unique_counts, "set_id", "left")
        )


def _build_postings(sets: DataFrame) -> DataFrame:
    return sets.select("set_id", "size", explode("tokens").alias("token"))


def _min_overlap(ratio: Fraction) -> Column:
    """Compute ``ceil(size * ratio)`` using integer arithmetic."""
    return call_function(
        "div",
        col("size") * ratio.numerator + ratio.denominator - 1,
        lit(ratio.denominator),
    )


def _build_candidate_groups(sets: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Build candidate groups so that every similar pair shares a group in which the smaller set is indexed.

    This uses prefix filtering: the rest of a pair's overlap follows its first shared token, so that token
    must be in the probe prefix of both sets and in the shorter index prefix of the smaller set.
    """
    threshold = config.ratio
    probe_prefix_len, index_prefix_len = (
        (array_size("tokens") - _min_overlap(ratio) + 1).cast("int")
        for ratio in (threshold, 2 * threshold / (1 + threshold))
    )
    prefixes = sets.select(
        "set_id",
        array_size("tokens").alias("length"),
        index_prefix_len.alias("short_prefix"),
        F.slice("tokens", 1, probe_prefix_len).alias("prefix"),
    )
    postings = prefixes.select(
        "set_id", "length", "short_prefix", posexplode("prefix").alias("place", "token")
    )
    is_stored = col("place") < col("short_prefix")
    group_id = F.min(when(is_stored, col("set_id"))).alias("group")
    token_groups = postings.groupBy("token").agg(group_id, count("*").alias("n"))
    shared_tokens = settle(token_groups.filter(isnotnull("group") & (col("n") > 1)))
    members = postings.join(shared_tokens, "token").groupBy("group", "set_id", "length")
    roles = bool_or(is_stored).alias("is_stored"), lit(True).alias("is_probe")
    return _with_block_counts(members.agg(*roles), config)


def _prune_connected_pairs(members: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each group with two that cover all its pairs except those within its largest component."""
    assigned = members.join(components, "set_id", "left").withColumn(
        "component", coalesce("component", "set_id")
    )
    component_sizes = assigned.groupBy("group", "component").count()
    largest = component_sizes.groupBy("group").agg(
        max_by("component", "count").alias("core")
    )
    in_largest = col("component") == col("core")
    stores_largest = col("stores_core")
    replicated = assigned.join(settle(largest), "group").withColumn(
        "stores_core", explode(lit([False, True]))
    )
    return replicated.select(
        (2 * col("group") + stores_largest.cast("long")).alias("group"),
        "set_id",
        "length",
        (col("is_stored") & (in_largest == stores_largest)).alias("is_stored"),
        (~(in_largest & stores_largest)).alias("is_probe"),
    )


def _with_block_counts(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Add the number of stored blocks and probe blocks that each group needs."""
    members = settle(members)
    load = least(
        greatest(col("length") / config.block_shingles, lit(1 / config.block_sets)),
        lit(1),
    )
    counts = [
        ceil(F.sum(when(col(f"is_{role}"), load))).alias(f"{role}_blocks")
        for role in ("stored", "probe")
    ]
    return members.join(settle(members.groupBy("group").agg(*counts).dropna()), "group")


def _block_id(role: str) -> Column:
    return pmod(xxhash64("set_id"), col(f"{role}_blocks"))


def _find_similar_pairs(
    members: DataFrame, sets: DataFrame, config: SimilarityConfig, spanning: bool
) -> DataFrame:
    """Find similar pairs by probing the trie of each stored block with every probe block in its group.

    With ``spanning``, each task emits only enough edges to connect the components it found.
    """
    threshold = config.ratio
    columns = (
        ["left", "right"] if spanning else ["left", "right", "intersection", "union"]
    )

    def join_block_pair(table: pa.Table) -> pa.Table:
        table = table.sort_by([("size", "ascending"), ("set_id", "ascending")])
        ids = table["set_id"].to_numpy()
        sizes = table["size"].to_numpy()
        tokens = table["tokens"].combine_chunks()
        block_sets = OrderedSets(
            tokens.flatten().to_numpy(), tokens.value_lengths().to_numpy(), sizes
        )
        stored, probes = (
            np.flatnonzero(table[role]) for role in ("is_stored", "is_probe")
        )
        matches = (
            find_similar_sets(
                build_tree(block_sets, stored), block_sets, probes, threshold
            )
            if len(stored)
            else []
        )
        triples = (
            np.stack(np.broadcast_arrays(*pairs)) for pairs in matches if len(pairs[1])
        )
        left, right, overlaps = np.hstack([np.empty((3, 0), np.int64), *triples])
        if spanning:
            roots = ids[find_component_roots(len(ids), left, right)]
            return pa.table([roots[roots != ids], ids[roots != ids]], columns)
        return pa.table(
            [ids[left], ids[right], overlaps, sizes[left] + sizes[right] - overlaps],
            columns,
        )

    def list_block_ids(role: str) -> Column:
        return sequence(lit(0), col(f"{role}_blocks") - 1)

    n_probe_blocks = col("probe_blocks")
    empty = array().cast("array<bigint>")
    as_stored = transform(
        list_block_ids("probe"),
        lambda probe: _block_id("stored") * n_probe_blocks + probe,
    )
    as_probe = transform(
        list_block_ids("stored"),
        lambda stored: stored * n_probe_blocks + _block_id("probe"),
    )
    block_pair_ids = array_union(
        when(col("is_stored"), as_stored).otherwise(empty),
        when(col("is_probe"), as_probe).otherwise(empty),
    )
    replicated = members.join(sets, "set_id").withColumn(
        "meeting", explode(block_pair_ids)
    )
    roles = {
        "is_stored": col("is_stored")
        & (floor(col("meeting") / n_probe_blocks) == _block_id("stored")),
        "is_probe": col("is_probe")
        & (col("meeting") % n_probe_blocks == _block_id("probe")),
    }
    projected = replicated.withColumns(roles).select(
        "group", "meeting", "set_id", "size", "tokens", *roles
    )
    schema = ", ".join(f"`{name}` BIGINT" for name in columns)
    return projected.groupBy("group", "meeting").applyInArrow(join_block_pair, schema)
