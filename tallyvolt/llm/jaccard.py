"""Exact Jaccard similarity self-join on word n-grams, using vertical partitioning.

The globally ordered n-grams are partitioned into fragments (``fragments.py``). Each fragment
computes partial overlaps per group of texts rather than per pair, so a passage shared by a million
texts costs a million rows. A pair's overlap is the sum over the groups that contain both texts.
Based on Rong et al., "Fast and scalable distributed set similarity joins" (ICDE 2017).

Only candidate pairs that pass the prefix and positional filters are verified, and clustering needs
few of them. Texts in exactly the same groups, such as duplicates, are collapsed to one
representative. Each text is then compared with the pivot (most typical member) of its rarest
groups, repeating with new pivots while that makes progress. This connects families (large
components of near duplicates) in linear work. Finally, every remaining pair that could merge two
components is verified, so none is missed; a text is compared with the members of a family only if
it overlaps enough with that family as a whole.
"""

from __future__ import annotations

from functools import partial
from math import inf

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    map_from_entries,
    map_keys,
    map_values,
    map_zip_with,
    max_by,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyvolt.llm.components import connected_components
from tallyvolt.llm.fragments import find_shared_keys
from tallyvolt.llm.parcels import run_starts
from tallyvolt.llm.steps import (
    CheckpointStore,
    job_steps,
    materialize_result,
    temp_column_name,
)
from tallyvolt.llm.texts import scrambled, text_hash, total_text_bytes, ngram_hashes
from tallyvolt.operators.joins import skew_lookup_join, skew_inner_join

# Approximate number of members per bucket when a group is split for pairwise comparison.
MEMBERS_PER_PART = 500
# Minimum number of distinct texts for a component to count as a family.
FAMILY_MEMBERS = 16

_BYTES_PER_WORD = 6
_NO_FAMILY = -1


def find_near_duplicates(
    docs: DataFrame, min_percent: int = 75, width: int = 5
) -> DataFrame:
    """Return ``n_shingles``, ``component_id``, ``component_size`` and ``representative`` per row.

    A text's shingles are its distinct n-grams of ``width`` whitespace-separated words, after ASCII
    lowercasing; a shorter text is a single shingle. Two rows are linked when their Jaccard
    similarity is at least ``min_percent`` percent. ``component_id`` is the minimum id in the
    connected component. Shingles are compared by 64-bit hashes.

    Null and empty texts have no shingles and no links; long texts are not truncated. Duplicate rows
    are linked like any identical texts. Rows with a null id are linked too, and a component of only
    such rows has a null id. Empty input returns no rows, and other columns are ignored.
    """
    with job_steps(docs.sparkSession) as steps:
        join = _SimilarityJoin(docs, min_percent, width, steps)
        texts, roots = join.texts, join.roots()
        linked = texts.join(roots, "node")
        components = linked.groupBy("root").agg(
            F.min("doc_id").alias("least_id"),
            F.min(struct(isnull("doc_id"), "doc_id", "text_hash")).alias("first"),
            count("*").alias("members"),
        )
        labelled = texts.join(
            skew_lookup_join(roots, components, "root"), "node", "left"
        )
        is_first = col("first.doc_id").eqNullSafe(col("doc_id")) & (
            col("first.text_hash") == col("text_hash")
        )
        result = labelled.select(
            "doc_id",
            col("size").alias("n_shingles"),
            coalesce("least_id", "doc_id").alias("component_id"),
            coalesce("members", lit(1)).alias("component_size"),
            (isnull("root") | is_first).alias("representative"),
            "text_hash",
        )
        return materialize_result(result, "near-duplicates")


def find_similar_pairs(
    docs: DataFrame, min_percent: int = 75, width: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts, and a mapping from each row to its text.

    Identical texts are identified by their minimum id. The pairs have ``text_id``, ``other_id``
    (the greater id) and ``jaccard``. The mapping has each row's ``doc_id``, ``text_id`` and
    ``n_links``, its number of linked rows. Edge cases are handled as in ``find_near_duplicates``.
    Prefer that function for clustering: a large cluster of near duplicates has very many pairs.
    """
    with job_steps(docs.sparkSession) as steps:
        join = _SimilarityJoin(docs, min_percent, width, steps)
        min_ids = F.min("node").alias("node"), F.min("doc_id").alias("text_id")
        by_text = join.texts.groupBy("text_hash", "size")
        distinct_texts = steps.keep(by_text.agg(*min_ids, count("*").alias("rows")))
        left = distinct_texts.select("node", "text_id", "rows")
        right = left.toDF("other", "other_id", "other_rows")
        links = steps.keep(
            join.links_among(left).join(left, "node").join(right, "other")
        )
        ids = sort_array(array("text_id", "other_id"))
        pairs = links.select(
            ids[0].alias("text_id"), ids[1].alias("other_id"), "jaccard"
        )

        endpoints = links.select("node", "other_rows").union(
            links.select("other", "rows")
        )
        link_counts = endpoints.groupBy("node").agg(F.sum("other_rows").alias("linked"))
        n_duplicates = when(col("size") > 0, col("rows") - 1).otherwise(0)
        members = join.texts.drop("node").join(distinct_texts, ["text_hash", "size"])
        members = members.join(link_counts, "node", "left").select(
            "doc_id",
            "text_id",
            (n_duplicates + coalesce("linked", lit(0))).alias("n_links"),
        )
        return materialize_result(pairs, "similar-pairs"), materialize_result(
            members, "similar-members"
        )


def drop_near_duplicates(
    docs: DataFrame, min_percent: int = 75, width: int = 5
) -> DataFrame:
    """Keep the row with the minimum id (nulls last) in each component, with all its columns."""
    id_key = temp_column_name()
    text_key = temp_column_name()
    id_hash = xxhash64(col("doc_id").cast("long"))
    representatives = find_near_duplicates(docs, min_percent, width).filter(
        "representative"
    )
    keys = representatives.select(
        id_hash.alias(id_key), col("text_hash").alias(text_key)
    )
    keyed = docs.withColumns({id_key: id_hash, text_key: text_hash()})
    deduplicated = keyed.dropDuplicates([id_key, text_key]).join(
        keys, [id_key, text_key], "left_semi"
    )
    return deduplicated.drop(id_key, text_key)


def _hash_shingles(text: bytes, width: int) -> np.ndarray:
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.sort(scrambled(ngram_hashes(words, min(width, len(words)))))
    return hashes[run_starts(hashes)]


def _postings(sets: DataFrame) -> DataFrame:
    return sets.select("node", "size", inline("prefix"))


def _get_large_components(roots: DataFrame) -> DataFrame:
    """Return each ``node`` in a large component, with its root as ``family``."""
    large_roots = roots.groupBy("root").count().filter(col("count") >= FAMILY_MEMBERS)
    return skew_lookup_join(roots, large_roots, "root", "left_semi").select(
        "node", col("root").alias("family")
    )


def _root_or_self() -> Column:
    return coalesce("root", "node")


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)


class _SimilarityJoin:
    """Prefix-filtered Jaccard self-join.

    Groups are ordered by ascending frequency. ``rest`` is a text's suffix weight: its total weight
    from a given group onwards.
    """

    def __init__(
        self, docs: DataFrame, percent: int, width: int, steps: CheckpointStore
    ):
        if not 0 < percent <= 100 or width < 1:
            raise ValueError("min_percent must be from 1 to 100, and width positive")
        shingle_fn = partial(_hash_shingles, width=width)
        estimated_shingles = total_text_bytes(docs) // _BYTES_PER_WORD
        texts, shared_keys = find_shared_keys(
            docs, shingle_fn, estimated_shingles, steps, merge_alike=True
        )
        self.texts = texts
        self.percent = percent
        self.steps = steps
        rarest_last = Window.partitionBy("node").orderBy(desc("frequency"), desc("key"))
        ranked = shared_keys.join(texts.select("node", "size"), "node").withColumn(
            "rest",
            F.sum("weight").over(rarest_last.rowsBetween(Window.unboundedPreceding, 0)),
        )
        # A pair's first common group must leave both texts enough weight to reach the threshold.
        in_prefix = 100 * col("rest") >= percent * col("size")
        sets = ranked.groupBy("node", "size").agg(
            map_from_entries(collect_list(struct("key", "weight"))).alias("weights"),
            collect_list(when(in_prefix, struct("key", "rest"))).alias("prefix"),
        )
        self.sets = steps.keep(sets.filter(size("prefix") > 0))

    def roots(self) -> DataFrame:
        """Return the component ``root`` of each ``node`` that has at least one link."""
        duplicates = self._copies()
        sets = self.sets.join(duplicates, "node", "left_anti")
        postings = self.steps.keep(_postings(sets))
        groups = self._groups(postings, 2)
        pivot_links, _ = self._links(skew_lookup_join(postings, groups, "key"))
        roots = connected_components(pivot_links.select("node", "other"), self.steps)
        roots = self._with_more_families(roots, postings, groups)
        cross_links, n_links = self._links(self._pairs_across(postings, groups, roots))
        roots = self._merged(roots, cross_links) if n_links else roots

        representatives = duplicates.select(col("other").alias("node")).distinct()
        roots = roots.join(representatives, "node", "full").withColumn(
            "root", _root_or_self()
        )
        duplicate_roots = skew_lookup_join(
            duplicates, roots.withColumnRenamed("node", "other"), "other"
        ).drop("other")
        return self.steps.keep(roots.unionByName(duplicate_roots))

    def links_among(self, nodes: DataFrame) -> DataFrame:
        """Return all links between the given nodes."""
        postings = _postings(self.sets.join(nodes, "node", "left_semi"))
        empty_roots = nodes.select("node", col("node").alias("root")).limit(0)
        return self._links(
            self._pairs_across(postings, self._groups(postings, 2), empty_roots)
        )[0]

    def _copies(self) -> DataFrame:
        """Return each ``node`` linked to the smallest ``other`` text in exactly the same groups.

        Both have the same overlap with any third text, so ``other`` has every link ``node`` has.
        """
        signatures = self.sets.select(
            "node",
            "size",
            xxhash64(sort_array(map_keys("weights"))).alias("groups"),
            _array_sum(map_values("weights")).alias("overlap"),
        )
        signatures = self.steps.keep(signatures)
        keys = ["groups", "overlap"]
        smallest = signatures.groupBy(*keys).agg(
            F.min(struct("size", "node")).alias("first")
        )
        is_similar = self._suffices(col("overlap"), col("size") + col("first.size"))
        duplicates = skew_lookup_join(signatures, smallest, keys).filter(
            is_similar & (col("node") != col("first.node"))
        )
        return self.steps.keep(
            duplicates.select("node", col("first.node").alias("other"))
        )

    def _groups(self, postings: DataFrame, min_members: int) -> DataFrame:
        """Return the size and pivot (``partner``) of groups with at least ``min_members`` texts."""
        member = struct("node", "size", "rest")
        pivot_score = struct(col("rest") / col("size"), "node")
        groups = postings.groupBy("key").agg(
            max_by(member, pivot_score).alias("partner"), count("*").alias("members")
        )
        return self.steps.keep(groups.filter(col("members") >= min_members))

    def _with_more_families(
        self, roots: DataFrame, postings: DataFrame, groups: DataFrame
    ) -> DataFrame:
        """Link large groups through new pivots while each round shrinks them by at least 25%."""
        remaining = postings.filter(self._is_tight())
        n_members = inf
        while True:
            processed = (
                _get_large_components(roots)
                .select("node")
                .union(groups.select("partner.node"))
            )
            remaining = self.steps.keep(
                remaining.join(processed.distinct(), "node", "left_anti")
            )
            groups = self._groups(remaining, FAMILY_MEMBERS)
            prev_n_members = n_members
            n_members = groups.agg(F.sum("members")).first()[0]
            if not n_members or n_members > 0.75 * prev_n_members:
                return roots
            links, n_links = self._links(skew_lookup_join(remaining, groups, "key"))
            if n_links < FAMILY_MEMBERS - 1:
                return roots
            roots = self._merged(roots, links)

    def _merged(self, roots: DataFrame, links: DataFrame) -> DataFrame:
        root_links = roots.filter("node != root").selectExpr("node", "root AS other")
        all_links = root_links.union(links.select("node", "other")).distinct()
        return connected_components(self.steps.keep(all_links), self.steps)

    def _families_in_reach(self, labelled: DataFrame, families: DataFrame) -> DataFrame:
        """Pair each probe ``node`` with every ``family`` whose combined keys overlap it enough."""
        family_bounds = labelled.filter(col("family") != _NO_FAMILY).groupBy(
            "key", "family"
        )
        family_bounds = family_bounds.agg(
            F.max("rest").alias("most"), F.min("size").alias("smallest")
        )
        positional_filter = self._suffices(
            least("rest", "most"), col("size") + col("smallest")
        )
        probes = labelled.filter("root != home").drop("family")
        candidates = skew_inner_join(probes, self.steps.keep(family_bounds), ["key"])
        candidates = candidates.filter(
            positional_filter & (col("root") != col("family"))
        )
        candidates = candidates.groupBy("node", "family").agg(
            F.min("smallest").alias("smallest")
        )

        weights = explode("weights").alias("key", "weight")
        family_keys = (
            families.join(self.sets, "node")
            .select("family", weights)
            .drop("weight")
            .distinct()
        )
        probe_keys = candidates.join(self.sets, "node").select(
            "node", "size", "family", "smallest", weights
        )
        shared = probe_keys.join(family_keys, ["family", "key"]).groupBy(
            "node", "size", "family", "smallest"
        )
        meets_threshold = self._suffices(F.sum("weight"), col("size") + col("smallest"))
        return (
            shared.agg(meets_threshold.alias("enough"))
            .filter("enough")
            .select("node", "family")
        )

    def _pairs_across(
        self, postings: DataFrame, groups: DataFrame, roots: DataFrame
    ) -> DataFrame:
        """Generate candidate pairs that share a group but are still in different components.

        One text must be outside the component of the group's pivot, and the smaller text must be
        able to link with a text of its own size. Pairs that fail either test are never generated.
        """
        families = _get_large_components(roots)
        pivot_roots = groups.select("key", "partner.node").join(roots, "node", "left")
        pivot_roots = pivot_roots.select("key", _root_or_self().alias("home"))
        labelled = postings.join(roots, "node", "left").withColumn(
            "root", _root_or_self()
        )
        labelled = labelled.join(families, "node", "left").fillna(
            {"family": _NO_FAMILY}
        )
        labelled = self.steps.keep(
            skew_lookup_join(labelled, pivot_roots, "key", keys_like=postings)
        )

        is_outside = col("root") != col("home")
        is_tight = self._is_tight()
        block_keys = ["key", "family"]
        bucket_counts = labelled.groupBy(*block_keys).agg(
            ceil(count("*") / MEMBERS_PER_PART).alias("parts")
        )
        probes = labelled.filter(is_outside).drop("family")
        family_probes = probes.join(self._families_in_reach(labelled, families), "node")
        probes = probes.withColumn("family", lit(_NO_FAMILY)).unionByName(family_probes)
        probes = skew_lookup_join(
            self.steps.keep(probes), bucket_counts, block_keys
        ).select(
            *block_keys,
            (~is_tight).alias("needs_tight"),
            explode(sequence(lit(0), col("parts") - 1)).alias("part"),
            *("node", "size", "rest", "root"),
        )
        needs_tight_values = when(is_tight & ~is_outside, lit([False, True])).otherwise(
            lit([False])
        )
        targets = skew_lookup_join(labelled, bucket_counts, block_keys).select(
            *block_keys,
            explode(needs_tight_values).alias("needs_tight"),
            pmod(xxhash64("node"), col("parts")).alias("part"),
            struct("node", "size", "rest", "root").alias("partner"),
        )
        pairs = probes.join(targets, [*block_keys, "needs_tight", "part"])
        return pairs.filter(col("root") != col("partner.root"))

    def _links(self, pairs: DataFrame) -> tuple[DataFrame, int]:
        """Verify each text's overlap with its ``partner``; return the links and their count."""
        endpoints = col("node"), col("partner.node")
        positional_filter = self._suffices(
            least("rest", "partner.rest"), col("size") + col("partner.size")
        )
        candidates = (
            pairs.filter(positional_filter & (endpoints[0] != endpoints[1]))
            .select(
                greatest(*endpoints).alias("node"), least(*endpoints).alias("other")
            )
            .distinct()
        )
        left = self.sets.select("node", "size", "weights")
        right = left.toDF("other", "other_size", "other_weights")
        shared_weights = map_zip_with(
            "weights", "other_weights", lambda _, a, b: when(a == b, a).otherwise(0)
        )
        overlap = _array_sum(map_values(shared_weights))
        joined = candidates.join(left, "node").join(right, "other")
        total_size = col("size") + col("other_size")
        links = joined.filter(self._suffices(overlap, total_size))
        jaccard = (overlap / (total_size - overlap)).alias("jaccard")
        return self.steps.keep_counted(links.select("node", "other", jaccard))

    def _is_tight(self) -> Column:
        """Check whether a posting's suffix weight is enough to link with an equal-sized text."""
        return self._suffices(col("rest"), 2 * col("size"))

    def _suffices(self, overlap: Column, total_size: Column) -> Column:
        return (100 + self.percent) * overlap >= self.percent * total_size
