"""Near-duplicate detection: fast similarity sketches, LSH banding, and exact verification on the full shingle sets.

1. Sketch every text in one pass. Documents with identical shingle sets are then represented by the smallest id.
2. Bucket documents whose sketches match on a whole band. Each is verified only against the bucket's smallest id,
   which connects a cluster of near duplicates with a number of comparisons linear in its size.
3. A bucket is resolved once all its members are in one connected component. Frequently quoted passages and heavily
   edited templates produce large unresolved buckets. Rebucket their members by their rarest shingles, using an
   exact filter that prunes pairs with too little overlap.
4. In the remaining buckets, select pivots in rounds from outside the largest component, starting with a few, and
   verify them against the members of other components until every bucket is resolved.

No bucket is capped or collected into a single task. A matching pair can be missed only if its documents share no
band, which happens with probability at most ``NearDuplicateSettings.miss_chance``.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import min_by, struct

from shelfledger.functions.columns import with_columns, aliased_columns
from shelfledger.llm.components import ConnectedComponents
from shelfledger.llm.frames import Stored
from shelfledger.llm.ragged import Ragged, lengths_to_offsets
from shelfledger.llm.runtime import Columns, map_batches
from shelfledger.llm.sketching import (
    compute_band_keys,
    shingle_sets,
    compute_similarity_sketches,
)
from shelfledger.llm.tables import select_texts

# Approximate number of pivots per bucket in the first round, and the growth factor for each later round.
_NUM_PIVOTS = 8
_MEMBER_COLUMNS = ["bucket", "node", "size", "sharable"]


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Shingling and LSH settings. Documents match if their shingles' Jaccard similarity is at least ``percent``%."""

    words_per_shingle: int = 5
    percent: int = 75
    bands: int = 48
    rows_per_band: int = 5

    @property
    def miss_chance(self) -> float:
        """Approximate probability that a pair exactly at the threshold shares no band (2e-6 by default)."""
        return (1 - (self.percent / 100) ** self.rows_per_band) ** self.bands

    def suffices(self, overlap: str, size: str, other_size: str) -> str:
        """Build a SQL predicate for whether two sets sharing ``overlap`` shingles meet the Jaccard threshold."""
        return f"{100 + self.percent}L * {overlap} >= {self.percent}L * ({size} + {other_size})"


def find_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest id) and ``kept`` per row.

    Null texts and texts without words have no shingles and no matches. Rows with a null id also have no matches
    and are kept with a null component. Rows sharing an id are all returned and treated as one document with the
    matches of all its texts. Shingles are compared by 64-bit hash. Texts are read twice, and full texts are only
    shuffled if they have a candidate match or there are too many candidates to broadcast.
    """
    texts = select_texts(docs)
    sketches = Stored.of(_compute_lsh_buckets(texts, settings), "sketches").rows
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    digest_id_ranges = valid_sketches.groupBy("set_digest").agg(
        *aliased_columns(original="min(doc_id)", last="max(doc_id)")
    )
    canonical_ids = Stored.of(
        digest_id_ranges.filter("original < last").drop("last"), "originals"
    )
    with_canonical_id = with_columns(
        valid_sketches.join(canonical_ids.for_lookup, "set_digest", "left"),
        original="coalesce(original, doc_id)",
    )

    bucketed = with_canonical_id.filter("doc_id = original").selectExpr(
        "explode(buckets) bucket", "doc_id node", "n_shingles size"
    )
    bucket_id_ranges = bucketed.groupBy("bucket").agg(
        *aliased_columns(pivot="min(node)", last="max(node)")
    )
    candidate_buckets = Stored.of(
        bucket_id_ranges.filter("pivot < last").drop("last"), "buckets"
    )
    members = Stored.of(
        bucketed.join(candidate_buckets.for_lookup, "bucket"), "members"
    ).rows
    sets = _build_shingle_sets(
        _semi_join(texts.withColumnRenamed("doc_id", "node"), members).distinct(),
        settings,
    )

    components = ConnectedComponents()
    pivot_edges = _verified(
        members.filter("node <> pivot").select("node", "pivot"), sets, settings
    )
    components.link(
        pivot_edges.union(
            with_canonical_id.filter("doc_id <> original").select("doc_id", "original")
        )
    )
    _link_bucket_components(
        with_columns(members, sharable="size"), sets, components, settings
    )

    labelled = components.label(
        sketches.select("doc_id", "n_shingles"), "doc_id", "component_id"
    )
    return with_columns(labelled, kept="doc_id <=> component_id")


def drop_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, preserving all columns.

    If several rows share that id, the one whose text sorts first is kept. Rows with a null id are always kept.
    """
    id_counts = (
        find_near_duplicates(docs, settings)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id", "kept")
        .count()
    )
    duplicate_ids = Stored.of(
        id_counts.filter("NOT kept OR count > 1").drop("count"), "surplus"
    )
    unique_docs = docs.join(
        duplicate_ids.for_lookup, docs["doc_id"] == duplicate_ids.rows["doc_id"], "anti"
    )
    if duplicate_ids.rows.filter("kept").isEmpty():
        return unique_docs
    repeated_id_docs = docs.join(
        duplicate_ids.for_lookup.filter("kept"),
        docs["doc_id"] == duplicate_ids.rows["doc_id"],
        "semi",
    )
    first_row = min_by(struct("*"), struct("text")).alias("first")
    return unique_docs.union(
        repeated_id_docs.groupBy("doc_id").agg(first_row).select("first.*")
    )


def _compute_lsh_buckets(
    texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        sets = shingle_sets(batch["text"], settings.words_per_shingle)
        band_keys = compute_band_keys(
            compute_similarity_sketches(sets, settings.bands * settings.rows_per_band),
            settings.bands,
        )
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": sets.lengths,
            "set_digest": [xxhash.xxh3_128_digest(hashes) for hashes in sets],
            "buckets": Ragged(
                band_keys.ravel(),
                lengths_to_offsets(np.full(len(sets), settings.bands)),
            ).to_lists(),
        }

    return map_batches(
        texts,
        sketch_batch,
        "doc_id bigint, n_shingles bigint, set_digest binary, buckets array<bigint>",
    )


def _build_shingle_sets(texts: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    def shingle_batch(batch: pa.RecordBatch) -> Columns:
        sets = shingle_sets(batch["text"], settings.words_per_shingle)
        return {
            "node": batch["node"],
            "shingles": Ragged(sets.values.view(np.int64), sets.offsets).to_lists(),
        }

    return Stored.of(
        map_batches(texts, shingle_batch, "node bigint, shingles array<bigint>"),
        "shingle-sets",
    ).rows


def _semi_join(rows: DataFrame, lookup: DataFrame, key: str = "node") -> DataFrame:
    """Return the ``rows`` whose ``key`` occurs in ``lookup``."""
    return rows.join(
        Stored.of(lookup.select(key).distinct(), "wanted").for_lookup, key, "semi"
    )


def _verified(
    pairs: DataFrame, sets: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return the distinct ``pairs`` of ``node`` and ``pivot`` that meet the Jaccard threshold.

    The pivot's set is joined last, so a pivot with many candidates appears as a skewed partition that Spark splits.
    """
    candidates = Stored.of(pairs.distinct(), "candidates")
    if not candidates.count:
        return candidates.rows
    node_sets = sets.join(candidates.for_lookup, "node")
    paired_sets = node_sets.join(sets.toDF("pivot", "pivot_shingles"), "pivot")
    overlap = "size(array_intersect(shingles, pivot_shingles))"
    edges = paired_sets.filter(
        settings.suffices(overlap, "size(shingles)", "size(pivot_shingles)")
    )
    return Stored.of(edges.select("node", "pivot"), "verified").rows


def _link_bucket_components(
    members: DataFrame,
    sets: DataFrame,
    components: ConnectedComponents,
    settings: NearDuplicateSettings,
) -> None:
    """Merge all remaining components that have a matching pair within a bucket."""
    unresolved = _find_unresolved_members(members, components)
    large_buckets = unresolved.rows.filter(f"crowd > {_NUM_PIVOTS}")
    small_buckets = unresolved.rows.filter(f"crowd <= {_NUM_PIVOTS}")
    if not large_buckets.isEmpty():
        unresolved = _find_unresolved_members(
            _rebucket_by_rarest_shingles(large_buckets, sets, settings).union(
                small_buckets.select(*_MEMBER_COLUMNS)
            ),
            components,
        )
    num_pivots = _NUM_PIVOTS
    while unresolved.count:
        pivot_condition = f"label <> largest AND pmod(xxhash64(node), ceil(strays / {num_pivots})) = 0"
        members = with_columns(unresolved.rows, is_pivot=pivot_condition)
        pivots = members.filter("is_pivot").select(*_MEMBER_COLUMNS, "label")
        pivots = pivots.toDF(
            "bucket", "pivot", "pivot_size", "pivot_sharable", "pivot_label"
        )
        can_meet_threshold = settings.suffices(
            "least(sharable, pivot_sharable)", "size", "pivot_size"
        )
        pairs = members.join(pivots, "bucket").filter(
            f"label <> pivot_label AND {can_meet_threshold}"
        )
        pairs = pairs.selectExpr(
            "greatest(node, pivot) AS node", "least(node, pivot) AS pivot"
        )
        components.link(_verified(pairs, sets, settings))
        unresolved = _find_unresolved_members(
            members.filter("NOT is_pivot"), components
        )
        num_pivots *= _NUM_PIVOTS


def _find_unresolved_members(
    members: DataFrame, components: ConnectedComponents
) -> Stored:
    """Return the members of buckets that span multiple components, with their ``label`` and bucket statistics."""
    labelled = components.label(members.select(*_MEMBER_COLUMNS), "node", "label")
    component_stats = labelled.groupBy("bucket", "label").agg(
        *aliased_columns(n="count(*)", size="min(size)")
    )
    bucket_aggs = aliased_columns(
        crowd="sum(n)",
        largest="max_by(label, struct(n, label))",
        strays="sum(n) - max(n)",
        least_size="min(size)",
    )
    unresolved_buckets = Stored.of(
        component_stats.groupBy("bucket").agg(*bucket_aggs).filter("strays > 0"),
        "mixed-buckets",
    )
    return Stored.of(labelled.join(unresolved_buckets.for_lookup, "bucket"), "members")


def _rebucket_by_rarest_shingles(
    members: DataFrame, sets: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Rebucket ``members`` by individual shingles so that every matching pair still shares a bucket.

    Only shingles that occur in multiple components are used, ordered rarest first. The overlap of two sets is
    bounded by the number of shingles each has from their first shared one onward (``sharable``). A member therefore
    only needs buckets where that bound meets the threshold (the prefix and positional filters of Xiao et al., 2008).
    """
    nodes = Stored.of(
        members.groupBy("node", "label").agg(
            *aliased_columns(least_size="min(least_size)")
        ),
        "crowded",
    )
    node_sets = sets.join(nodes.for_lookup, "node")
    postings = node_sets.selectExpr(
        *nodes.rows.columns,
        "BIGINT(size(shingles)) AS size",
        "explode(shingles) AS bucket",
    )
    shingle_stats = postings.groupBy("bucket").agg(
        *aliased_columns(frequency="count(*)", crosses="min(label) < max(label)")
    )
    cross_component_shingles = Stored.of(
        shingle_stats.filter("crosses").drop("crosses"), "crossing-shingles"
    )
    suffix_length = (
        "row_number() OVER (PARTITION BY node ORDER BY frequency DESC, bucket)"
    )
    ranked = with_columns(
        postings.join(cross_component_shingles.for_lookup, "bucket"),
        sharable=f"least(size, {suffix_length})",
    )
    return ranked.filter(
        settings.suffices("sharable", "size", "greatest(least_size, sharable)")
    ).select(*_MEMBER_COLUMNS)


# DuckDB reference query that computes the components for the default settings from all pairs sharing a shingle.
COMPONENTS_SQL = r"""
WITH RECURSIVE parts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
placed AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts),
windows AS (
    SELECT doc_id, n, place, concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w,
                                       lead(word, 4) OVER w) AS shingle
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)),
shingles AS (SELECT DISTINCT doc_id, shingle FROM windows WHERE place <= greatest(n - 4, 1)),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM parts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL),
links AS (
    SELECT one, other FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n >= 75 * (a.n_shingles + b.n_shingles - n)),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM parts UNION SELECT doc_id, other FROM reach JOIN links ON one = reached)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""
