"""Exact Jaccard similarity self-join on word shingles, using prefix filtering with multiple global orderings.

Two matching sets share a prefix token under any global token ordering, so each additional ordering prunes
false positives without losing a true match (Rong et al., "Efficient and Scalable Processing of String
Similarity Join", 2013). Identical sets are deduplicated first. The distinct sets then go through three stages:

1. Hash ordering prunes sets whose prefix has too few shared tokens, using counts only.
2. Rarest-first ordering, based on exact token frequencies, generates candidates. Boilerplate sorts last.
3. Tiles (pairs of size-bounded blocks of sets) intersect that filter with those of additional random orderings
   and verify the remaining candidates. Candidate pairs are only materialised as a small matrix within a tile.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    log2,
    monotonically_increasing_id,
    row_number,
    struct,
)

from caregrid.llm.arrays import (
    enumerate_runs,
    from_lists,
    splitmix64,
    offsets,
    to_lists,
)
from caregrid.llm.frames import (
    KEY_COLUMNS,
    document_key,
    select_document_columns,
    map_texts,
    pack_documents,
)
from caregrid.llm.shingles import (
    SimilarityRule,
    ShingleSet,
    find_similar_pairs,
    shingle_sets,
)
from caregrid.operators.graph import star_forest, with_component
from caregrid.operators.joins import group_join, skew_join, union_by_name
from caregrid.sources.scratch import keeps_only_its_result, store

# Target tokens per block, and the minimum token count charged per set. Together they bound a tile's matrix sizes.
BLOCK_TOKENS = 2**17
LEAST_SET_TOKENS = 256

# The two columns holding a set's 128-bit digest. Identical sets have the same digest.
_DIGEST = ["high", "low"]


@keeps_only_its_result
def near_duplicate_classes(
    documents: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``n_shingles`` and ``component_id`` for each input row.

    ``component_id`` is the smallest id in the row's connected component. A text shorter than the shingle size
    has one shingle. A null or blank text has none and matches nothing. Rows are compared by text only, even if
    their ids are duplicated; a null ``doc_id`` never identifies a cluster.
    """
    return _assign_classes(documents, rule).selectExpr(
        "doc_id", "size AS n_shingles", "component_id"
    )


@keeps_only_its_result
def near_duplicate_links(
    documents: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Return near-duplicate pairs with ``doc_id`` < ``other_id``, without expanding identical sets into all pairs.

    Each distinct set is represented by its smallest id. That id is paired with the representative of each
    matching set, and with every other document that has the same set (``same_set`` is true). Rows with a null id
    or no words are excluded. The output is quadratic in cluster size, unlike :func:`near_duplicate_classes`.
    """
    documents = documents.filter("doc_id IS NOT NULL")
    profiles, distinct_sets = _build_shingle_profiles(documents, rule)
    prefix_index = _build_prefix_index(
        _filter_candidate_sets(documents, distinct_sets, rule), rule
    )
    edges = store(
        _links(
            _build_block_pairs(
                prefix_index.selectExpr("*", "set_id AS label", "0 AS family")
            ),
            rule,
            spanning=False,
        )
    )
    for endpoint in "ab":
        edges = skew_join(
            edges,
            prefix_index.selectExpr(
                f"set_id AS {endpoint}", f"first_id AS {endpoint}_id"
            ),
            endpoint,
        )
    set_members = group_join(profiles.drop("size"), distinct_sets, _DIGEST, "copies")
    pairs = edges.selectExpr(
        "least(a_id, b_id) AS doc_id",
        "greatest(a_id, b_id) AS other_id",
        "false AS same_set",
    )
    return (
        pairs.union(set_members.selectExpr("first_id", "doc_id", "true"))
        .filter("doc_id < other_id")
        .distinct()
    )


def drop_near_duplicates(
    documents: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id``, unchanged, from each :func:`near_duplicate_classes` cluster."""
    representatives = pack_documents(documents).join(
        _select_representative_keys(documents, rule), list(KEY_COLUMNS), "left_semi"
    )
    return representatives.dropDuplicates(list(KEY_COLUMNS)).select("document.*")


@keeps_only_its_result
def _select_representative_keys(
    documents: DataFrame, rule: SimilarityRule
) -> DataFrame:
    return (
        _assign_classes(documents, rule)
        .filter("first IS NULL OR first = struct(id_key, content_key)")
        .select(*KEY_COLUMNS)
    )


def _assign_classes(documents: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return profiles with ``component_id`` and ``first``, the cluster representative's key (null if no words)."""
    profiles, distinct_sets = _build_shingle_profiles(documents, rule)
    prefix_index = _build_prefix_index(
        _filter_candidate_sets(documents, distinct_sets, rule), rule
    )
    sets = prefix_index.select("set_id", *_DIGEST, "first", "first_id")
    components = with_component(
        sets, "set_id", _find_spanning_edges(prefix_index, rule)
    )
    representatives = _aggregate_by(
        components,
        "component",
        first="min(first)",
        first_id="min(first_id)",
        sets="count(*)",
    )
    clustered_sets = group_join(
        components.drop("first", "first_id"), representatives, "component", "sets"
    )

    clusters = _aggregate_by(
        union_by_name(distinct_sets, clustered_sets),
        *_DIGEST,
        first="min(first)",
        first_id="min(first_id)",
        rows="sum(copies)",
    )
    labelled = group_join(profiles, clusters, _DIGEST, "rows", "left")
    return labelled.withColumn("component_id", coalesce("first_id", "doc_id"))


def _build_shingle_profiles(
    documents: DataFrame, rule: SimilarityRule
) -> tuple[DataFrame, DataFrame]:
    """Return each row's shingle set size and digest, and the distinct non-empty sets with their smallest row keys."""

    def profile_batch(batch: pa.RecordBatch) -> list:
        tokens, sizes = shingle_sets(batch["text"], rule.words)
        return [
            *batch.drop_columns("text").columns,
            sizes,
            _hash_sets(tokens, sizes, 1),
            _hash_sets(tokens, sizes, 2),
        ]

    schema = (
        "doc_id long, id_key long, content_key long, size long, high long, low long"
    )
    profiles = store(
        map_texts(
            select_document_columns(documents, *document_key()), profile_batch, schema
        )
    )
    non_empty = profiles.filter("size > 0").withColumn("key", struct(*KEY_COLUMNS))
    return profiles, _aggregate_by(
        non_empty,
        *_DIGEST,
        "size",
        first="min(key)",
        first_id="min(doc_id)",
        copies="count(*)",
    )


def _hash_sets(tokens: np.ndarray, sizes: np.ndarray, seed: int) -> np.ndarray:
    """Hash each set by summing the seeded hashes of its tokens."""
    running_sums = offsets(
        splitmix64(tokens.view(np.uint64) + np.uint64(seed)).view(np.int64)
    )
    return np.diff(running_sums[offsets(sizes)])


def _filter_candidate_sets(
    documents: DataFrame, distinct_sets: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Return the distinct sets that pass the hash-ordered prefix filter, with a ``set_id`` and their ``tokens``.

    If two sets match, extending their prefixes by k tokens guarantees k more shared tokens. With k set to one
    eighth of the minimum overlap, a single shared line or passage is not enough to pass.
    """

    def extract_prefixes(batch: pa.RecordBatch) -> list:
        tokens, sizes = shingle_sets(batch["text"], rule.words)
        min_overlaps = rule.least_overlap(sizes)
        set_indices, positions = enumerate_runs(
            np.minimum(sizes - min_overlaps + 1 + min_overlaps // 8, sizes)
        )
        return [
            tokens[offsets(sizes)[set_indices] + positions],
            _hash_sets(tokens, sizes, 1)[set_indices],
        ]

    def extract_shingle_sets(batch: pa.RecordBatch) -> list:
        tokens, sizes = shingle_sets(batch["text"], rule.words)
        return [*batch.drop_columns("text").columns, sizes, to_lists(sizes, tokens)]

    prefix_tokens = map_texts(
        select_document_columns(documents).select("text"),
        extract_prefixes,
        "token long, high long",
    )
    unshared_tokens = _aggregate_by(
        prefix_tokens, "token", high="min(high)", last="max(high)"
    ).filter("high = last")
    sets_with_counts = distinct_sets.join(
        _aggregate_by(unshared_tokens, "high", unshared="count(*)"), "high", "left"
    )

    min_overlap = f"((size * {rule.percent} + 99) DIV 100)"
    prefix_length = f"size - {min_overlap} + 1 + {min_overlap} DIV 8"
    # The threshold uses the k of the smallest possible match, which has ``min_overlap`` tokens.
    min_shared_tokens = f"1 + ({min_overlap} * {rule.percent} + 99) DIV 100 DIV 8"
    # Using half the digest keeps rows narrow in the largest shuffle. If two sets collide on it, both pass.
    passes_filter = expr(
        f"{prefix_length} - zeroifnull(unshared) >= {min_shared_tokens} OR count(*) OVER (PARTITION BY high) > 1"
    )
    candidates = store(
        sets_with_counts.withColumn("passes", passes_filter)
        .filter("passes")
        .select("first.*", *_DIGEST, "first_id")
    )

    texts = (
        documents.select(*document_key(), "text")
        .join(candidates, list(KEY_COLUMNS))
        .dropDuplicates(list(KEY_COLUMNS))
    )
    schema = "id_key long, content_key long, high long, low long, first_id long, size int, tokens array<long>"
    id_columns = {
        "set_id": monotonically_increasing_id(),
        "first": struct(*KEY_COLUMNS),
    }
    return store(
        map_texts(texts, extract_shingle_sets, schema)
        .withColumns(id_columns)
        .drop(*KEY_COLUMNS)
    )


def _rarest_first_prefixes(sets: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return a posting for each token in a set's rarest-first prefix that also occurs in another set.

    ``reach`` is the maximum size of a matching set if this is the first token the two share. ``edits`` is the
    number of tokens in the set that are less than half as frequent as this one.
    """
    tokens = sets.selectExpr("set_id", "size", "explode(tokens) AS token")
    shared_tokens = group_join(
        tokens,
        _aggregate_by(tokens, "token", sets="count(*)").filter("sets > 1"),
        "token",
        "sets",
    )
    set_window = Window.partitionBy("set_id")
    frequency_window = set_window.orderBy("rarity").rangeBetween(
        Window.unboundedPreceding, 1
    )
    reach_expr = f"{100 + rule.percent}L * remaining DIV {rule.percent} - size AS reach"
    return store(
        shared_tokens.withColumn("rarity", -log2("sets"))
        .withColumn(
            "remaining", row_number().over(set_window.orderBy("rarity", "token"))
        )
        .withColumn("edits", col("size") - count("*").over(frequency_window))
        .filter(f"100L * remaining >= {rule.percent}L * size")
        .selectExpr("token", "set_id", "size", "edits", reach_expr)
    )


def _build_prefix_index(sets: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return the sets whose rarest-first prefix can yield a match, with those ``postings`` and a ``leader``.

    ``crowd`` is the length of a token's posting list. A list's leader is the set with the fewest edits, which
    among edited copies is the original. Each set is assigned the leader of its longest posting list.
    """
    postings = _rarest_first_prefixes(sets, rule)
    leader_expr = "min(struct(edits, -reach, set_id)).set_id"
    token_stats = _aggregate_by(
        postings,
        "token",
        crowd="count(*)",
        smallest="min(size)",
        widest="max(reach)",
        leader=leader_expr,
    )
    shared_postings = group_join(
        postings, token_stats.filter("crowd > 1"), "token", "crowd"
    )
    candidate_postings = shared_postings.filter("reach >= smallest AND size <= widest")
    postings_by_set = _aggregate_by(
        candidate_postings,
        "set_id",
        postings="collect_list(struct(token, reach))",
        best="max(struct(crowd, leader))",
    )
    return store(
        sets.join(
            postings_by_set.select("set_id", "postings", "best.*").hint("merge"),
            "set_id",
        )
    )


def _find_spanning_edges(prefix_index: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return enough edges (``a``, ``b``) to preserve the connected components of the full similarity graph.

    Each set is first compared only with its leader, which connects a group of near duplicates in linear time.
    Matching sets take the leader's label, so only sets with different labels still need to be compared.
    """
    singleton_block = "array(struct(set_id AS label, tokens, postings.token AS rare))"
    followers = prefix_index.filter("leader != set_id").selectExpr(
        "leader", "set_id", f"{singleton_block} AS left"
    )
    tiles = skew_join(
        followers,
        prefix_index.selectExpr("set_id AS leader", f"{singleton_block} AS right"),
        "leader",
    )
    leader_edges = store(_links(tiles, rule, spanning=False))

    labelled = (
        prefix_index.join(leader_edges.toDF("set_id", "label"), "set_id", "left")
        .withColumn("label", coalesce("label", "set_id"))
        .withColumn("family", expr("if(label = leader, crowd, 0)"))
    )
    return leader_edges.union(_links(_build_block_pairs(labelled), rule, spanning=True))


def _build_block_pairs(labelled: DataFrame) -> DataFrame:
    """Return block pairs (``left``, ``right``) covering every candidate pair of sets with different labels.

    For each token, only blocks containing a label other than the main one probe for matches. This avoids pairing
    the members of a large near-duplicate group with each other.
    """
    assignments = _assign_blocks(labelled)
    sets_with_tokens = assignments.join(
        labelled.select("set_id", "tokens").hint("merge"), "set_id"
    )
    blocks = store(
        _aggregate_by(
            sets_with_tokens,
            "block",
            sets="collect_list(struct(label, tokens, postings.token AS rare))",
        )
    )

    postings = assignments.selectExpr("block", "size", "label", "inline(postings)")
    aggregates = {
        "size": "min(size)",
        "reach": "max(reach)",
        "looking": "bool_or(label != main)",
        "label": "if(min(label) = max(label), min(label), NULL)",
    }
    block_postings = store(_aggregate_by(postings, "token", "block", **aggregates))
    token_matches = skew_join(
        block_postings,
        block_postings.filter("looking").selectExpr("token", "struct(*) AS other"),
        "token",
    )
    candidates = token_matches.filter(
        "reach >= other.size AND other.reach >= size AND coalesce(label != other.label, true)"
    )
    pairs = store(
        candidates.select(
            least("block", "other.block"), greatest("block", "other.block")
        )
        .toDF("a", "b")
        .distinct()
    )
    pairs_with_left = skew_join(pairs, blocks.toDF("a", "left"), "a")
    return skew_join(pairs_with_left, blocks.toDF("b", "right"), "b", sample_from=pairs)


def _assign_blocks(labelled: DataFrame) -> DataFrame:
    """Assign a ``block``, grouped by leader, to each set that shares a token with a differently labelled set.

    Only the ``postings`` for those tokens are kept. A token's ``main`` label is the one with the largest ``family``.
    """
    postings = labelled.selectExpr(
        "set_id",
        "size",
        "label",
        "family",
        "xxhash64(leader, family > 0) AS kin",
        "inline(postings)",
    )
    token_stats = _aggregate_by(
        postings,
        "token",
        sets="count(*)",
        mixed="min(label) < max(label)",
        main="max(struct(family, label)).label",
    )
    mixed_label_postings = group_join(
        postings, token_stats.filter("mixed"), "token", "sets"
    )
    members = store(
        _aggregate_by(
            mixed_label_postings,
            "set_id",
            "size",
            "label",
            "kin",
            postings="collect_list(struct(token, reach, main))",
        )
    )
    num_blocks_expr = f"ceil(sum(greatest(size, {LEAST_SET_TOKENS})) / {BLOCK_TOKENS})"
    members_with_counts = group_join(
        members,
        _aggregate_by(members, "kin", sets="count(*)", blocks=num_blocks_expr),
        "kin",
        "sets",
    )
    return store(
        members_with_counts.withColumn(
            "block", expr("xxhash64(kin, pmod(xxhash64(set_id), blocks))")
        )
    )


def _links(tiles: DataFrame, rule: SimilarityRule, spanning: bool) -> DataFrame:
    """Return the label pairs (``a``, ``b``) of matching sets in each tile, or a spanning forest if ``spanning``."""

    def unpack_block(members: pa.StructArray) -> tuple[np.ndarray, list[ShingleSet]]:
        columns = (from_lists(members.field(name)) for name in ShingleSet._fields)
        return members.field("label").to_numpy(), list(map(ShingleSet, *columns))

    def compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edge_batches = []
            for tile in zip(batch["left"], batch["right"], strict=True):
                (left_labels, left), (right_labels, right) = (
                    unpack_block(block.values) for block in tile
                )
                rows, columns = find_similar_pairs(
                    left, right, left_labels[:, None] != right_labels, rule
                ).nonzero()
                endpoints = [
                    pa.array(left_labels[rows]),
                    pa.array(right_labels[columns]),
                ]
                edge_batches.append(
                    pa.record_batch(
                        star_forest(*endpoints) if spanning else endpoints,
                        names=["a", "b"],
                    )
                )
            yield pa.concat_batches(edge_batches)

    return tiles.select("left", "right").mapInArrow(compare_blocks, "a long, b long")


def _aggregate_by(df: DataFrame, /, *keys: str, **aggregates: str) -> DataFrame:
    """Group by ``keys`` and compute the named SQL aggregates."""
    return df.groupBy(*keys).agg(
        *(expr(aggregate).alias(name) for name, aggregate in aggregates.items())
    )
