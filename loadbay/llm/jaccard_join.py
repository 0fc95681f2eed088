"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix.

The matrix follows Li, Yu and Koudas, "LES3: Learning-based Exact Set Similarity Search" (2021). Similar sets are
partitioned into groups of bounded size, and each group stores the union of its members' tokens. A query's overlap with
the union is an upper bound on its overlap with any member, so groups that fail this bound are pruned.

To avoid comparing each query with every group, the matrix also serves as an inverted index: a query probes only the
groups indexed under its rarest tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from loadbay.llm.documents import (
    HOT_DOCUMENTS,
    ROW_KEY,
    read_documents,
    row_key,
    map_text_blocks,
)
from loadbay.llm.token_groups import (
    MATCH_SCHEMA,
    to_list_array,
    probe_group,
    build_shingle_sets,
)
from loadbay.operators.graphs import connected_components
from loadbay.operators.joins import lookup_join, with_group_totals
from loadbay.operators.ordered import with_window_columns, running_sum
from loadbay.operators.versions import latest
from loadbay.staging import stage, stage_with_metrics

# Fixed cost per member in addition to its tokens, which also caps the number of members in a group.
_MEMBER_OVERHEAD = 64
# The token sampling rate is this multiple of the fraction of a set's tokens that a matching set may lack.
_SAMPLE_MARGIN = 1.6


def cluster_similar_documents(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    *,
    count_links: bool = False,
    group_tokens: int = 65_536,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `component_size` for each input row.

    Documents are linked if the Jaccard similarity of their shingle sets is at least `percent` percent. Each connected
    component is identified by its smallest `doc_id`, or null if all its ids are null. Only A to Z are lower-cased, and
    shingles are compared by 64-bit hash. Texts are never truncated, and one with too few words forms a single shingle.
    Null, empty and blank texts have no links. Duplicate rows are preserved and linked to each other. Other columns are
    not read, and empty input returns no rows.

    Identical sets are deduplicated and links within a known component are skipped, so cost is linear in the size of a
    large cluster of duplicates or near-duplicates. `count_links` adds `n_links`, the number of other rows linked to
    each row; this requires every set in a cluster to probe all of that cluster's groups.
    """
    if shingle_words < 1 or not 0 < percent <= 100 or group_tokens < 1:
        raise ValueError(
            "A shingle needs a word and a group a token, and the similarity is 1 to 100 percent."
        )
    texts = docs.select("doc_id", "text")
    texts = texts.select(row_key(texts).alias(ROW_KEY), "text")
    profiles = _build_set_profiles(texts, shingle_words, percent)
    sets = stage(
        profiles.filter("size > 0")
        .groupBy("digest", "size", "sampled")
        .agg(
            F.min("serial").alias("node"),
            F.min(ROW_KEY).alias(ROW_KEY),
            F.count("*").alias("copies"),
        )
    )
    assignments = _group_by_minhash(
        _filter_candidate_sets(sets, profiles, percent), group_tokens
    )
    matrix = TokenGroupMatrix.of(
        texts, assignments, shingle_words, percent, group_tokens
    )
    if not count_links:
        return _assign_document_components(profiles, sets, matrix.components()).drop(
            "n_links"
        )
    matches = matrix.all_findings()
    with_link_counts = sets.join(
        matches.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    return _assign_document_components(
        profiles,
        with_link_counts,
        connected_components(matches.select("node", "other")),
    )


def _build_set_profiles(
    texts: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Compute each row's shingle set `size` and `digest`, and a `sample` of its tokens within a fixed hash range."""
    sample_fraction = min(1.0, _SAMPLE_MARGIN * max(100 - percent, 1) / 100)
    max_sampled_hash = int(sample_fraction * 2**64) - 2**63 - 1

    def profile_block(block: pa.Array) -> list:
        sets = build_shingle_sets(block, shingle_words)
        samples = to_list_array(
            [
                tokens[: np.searchsorted(tokens, max_sampled_hash, "right")]
                for tokens in sets
            ]
        )
        return [
            list(map(len, sets)),
            list(map(xxh3_128_digest, sets)),
            samples.value_lengths(),
            samples,
        ]

    profiles = map_text_blocks(
        texts,
        profile_block,
        "size bigint, digest binary, sampled int, sample array<bigint>",
    )
    return stage(
        profiles.drop("text").withColumn("serial", F.monotonically_increasing_id())
    )


def _min_overlap(percent: int) -> Column:
    """Return the minimum number of tokens a set of `size` must share with any matching set."""
    return F.call_function("div", percent * F.col("size") + 99, F.lit(100))


def _filter_candidate_sets(
    sets: DataFrame, profiles: DataFrame, percent: int
) -> DataFrame:
    """Prune sets whose sample alone has too many unshared tokens to meet the similarity threshold.

    The remaining sets get two min-hashes, `lowest` and `highest`. These use only shared tokens, so an edit unique to
    one document does not affect them.
    """
    duplicate_sets = sets.filter("copies > 1").select("digest", "node")
    duplicates = lookup_join(
        profiles.select("digest", "serial"),
        duplicate_sets,
        ["digest"],
        "inner",
        stored=True,
    )
    redundant_rows = duplicates.filter("serial <> node").select("serial")
    representatives = lookup_join(
        profiles.select("serial", "sample"), redundant_rows, ["serial"], "left_anti"
    )
    tokens = representatives.select(
        F.col("serial").alias("node"), F.explode("sample").alias("token")
    )
    shared_tokens = tokens.groupBy("token").count().filter("count > 1").select("token")
    overlaps = (
        lookup_join(tokens, shared_tokens, ["token"], "left_semi")
        .groupBy("node")
        .agg(
            F.count("*").alias("shared"),
            F.min("token").alias("lowest"),
            F.max("token").alias("highest"),
        )
    )
    num_unshared = F.col("sampled") - F.zeroifnull("shared")
    return (
        sets.drop("digest")
        .join(overlaps, "node", "left")
        .filter(F.col("size") - num_unshared >= _min_overlap(percent))
    )


def _group_by_minhash(sets: DataFrame, group_tokens: int) -> DataFrame:
    """Sort sets by min-hash so that similar sets are adjacent, then split them into groups of bounded size."""
    member_size = F.col("size") + _MEMBER_OVERHEAD
    sort_cols = ["lowest", "highest", "size", "node"]
    with_running_size = with_window_columns(
        sets, [], sort_cols, hot_rows=HOT_DOCUMENTS, so_far=running_sum(member_size)
    )
    group_id = F.call_function(
        "div", F.col("so_far") - member_size, F.lit(group_tokens)
    )
    return with_running_size.select(ROW_KEY, "node", "copies", group_id.alias("group"))


@dataclass(frozen=True)
class TokenGroupMatrix:
    """An index of staged `groups`, each with its `members` and the `union` of their tokens.

    A group holds about `group_tokens` tokens and may exceed that by one set.
    """

    groups: DataFrame
    percent: int
    group_tokens: int

    @classmethod
    def of(
        cls,
        texts: DataFrame,
        assignments: DataFrame,
        shingle_words: int,
        percent: int,
        group_tokens: int,
    ) -> TokenGroupMatrix:
        """Build the matrix by joining texts to their group `assignments` and collecting tokens by group."""
        members = map_text_blocks(
            lookup_join(texts, assignments, [ROW_KEY], "inner"),
            lambda block: [to_list_array(build_shingle_sets(block, shingle_words))],
            "tokens array<bigint>",
        )
        groups = members.groupBy("group").agg(
            F.collect_set(F.struct("node", "copies", "tokens")).alias("members")
        )
        token_union = F.sort_array(F.array_distinct(F.flatten("members.tokens")))
        return cls(
            stage(groups.withColumn("union", token_union)), percent, group_tokens
        )

    def all_findings(self) -> DataFrame:
        """Return each set's matches in its own group and in all other candidate groups."""
        probes = _explode_probe_tokens(self._outward_queries())
        return self._findings_at_home().union(self._findings_abroad(probes, probes)[0])

    def components(self) -> DataFrame:
        """Return the `connected_components` of all links, skipping probes for sets that are already connected.

        After intra-group matching, the set with the most links for each token probes that token's other groups, which
        connects most of a large cluster. Any remaining link between two components has an endpoint in the smaller one,
        so the final round probes only from that side.
        """
        intra_group_matches = self._findings_at_home()
        queries = self._outward_queries()
        with_link_counts = queries.join(
            intra_group_matches.filter("node = other").select("node", "links"), "node"
        )
        representatives = latest(
            _explode_probe_tokens(with_link_counts), ["token"], ["links", "node"]
        ).drop("links")
        representative_matches, _ = self._findings_abroad(
            representatives, _explode_probe_tokens(queries)
        )
        components = connected_components(
            intra_group_matches.union(representative_matches).drop("links")
        )

        labelled = queries.join(components, "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )
        weighted = with_group_totals(
            stage(labelled), ["component"], weight=F.count("*")
        )
        probes = _explode_probe_tokens(
            weighted.withColumn("standing", F.struct("weight", "component"))
        )
        remaining_matches, has_links = self._findings_abroad(probes, probes)
        return (
            connected_components(components.union(remaining_matches.drop("links")))
            if has_links
            else components
        )

    def _findings_at_home(self) -> DataFrame:
        return stage(self._opened(self.groups))

    def _outward_queries(self) -> DataFrame:
        """Return sets that may match in other groups, with their `probes` and `reach` (maximum size of a match).

        Uses prefix filtering, with tokens ordered by the number of groups that contain them. The first token shared by
        two linked sets is among the probes of both, since the rest of the required overlap must follow it in each set.
        """
        token_counts = (
            self.groups.select(F.explode("union").alias("token"))
            .groupBy("token")
            .count()
        )
        tokens = self.groups.select("group", F.inline("members")).select(
            "group",
            "node",
            F.size("tokens").cast("bigint").alias("size"),
            F.explode("tokens").alias("token"),
        )
        num_shared = F.count("*")
        rarest_first = F.sort_array(F.collect_list(F.struct("count", "token")))["token"]
        slack = num_shared - _min_overlap(self.percent)
        max_match_size = F.call_function(
            "div", num_shared * (100 + self.percent), F.lit(self.percent)
        ) - F.col("size")
        return stage(
            lookup_join(tokens, token_counts.filter("count > 1"), ["token"], "inner")
            .groupBy("group", "node", "size")
            .agg(
                F.when(slack >= 0, F.slice(rarest_first, 1, slack + 1)).alias("probes"),
                max_match_size.alias("reach"),
            )
            .dropna(subset="probes")
        )

    def _findings_abroad(
        self, asking: DataFrame, probes: DataFrame
    ) -> tuple[DataFrame, bool]:
        """Return cross-group matches for the query sets in `asking`, and whether any link was found.

        Hot groups are salted and replicated, so no task handles more than about one group's worth of queries at once.
        """
        candidates, metrics = stage_with_metrics(_candidates(asking, probes))
        if not metrics["rows"]:
            return self._opened(self.groups.limit(0)), False
        num_salts = F.ceil(F.sum(F.col("size") + _MEMBER_OVERHEAD) / self.group_tokens)
        salt = F.pmod(F.xxhash64("node"), F.col("lanes")).alias("lane")
        candidates = stage(
            with_group_totals(candidates, ["group"], lanes=num_salts).select(
                "node", "group", salt
            )
        )

        sets = self.groups.select(F.inline("members")).drop("copies")
        query_sets = lookup_join(sets, candidates, ["node"], "inner", stored=True)
        batches = query_sets.groupBy("group", "lane").agg(
            F.collect_list(F.struct("node", "tokens")).alias("queries")
        )
        target_groups = lookup_join(
            self.groups,
            candidates.select("group", "lane").distinct(),
            ["group"],
            "inner",
        )
        joined = target_groups.join(batches.hint("merge"), ["group", "lane"])
        matches, metrics = stage_with_metrics(
            self._opened(joined), links=F.max("links")
        )
        return matches, bool(metrics["links"])

    def _opened(self, groups: DataFrame) -> DataFrame:
        """Probe each group with its `queries`, or with its own members if that column is absent."""
        percent = self.percent
        query_col = "queries" if "queries" in groups.columns else "members"

        def probe_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for queries, token_union, members in zip(
                    batch[query_col], batch["union"], batch["members"]
                ):
                    yield probe_group(
                        queries.values,
                        token_union.values.to_numpy(),
                        members.values,
                        percent,
                    )

        return groups.mapInArrow(probe_batches, MATCH_SCHEMA)


def _explode_probe_tokens(queries: DataFrame) -> DataFrame:
    return queries.withColumn("token", F.explode("probes")).drop("probes")


def _candidates(asking: DataFrame, probes: DataFrame) -> DataFrame:
    """Pair each `node` in `asking` with every other `group` where a set of compatible size shares a probe token.

    If `probes` has a `standing` column, that set must also rank higher by it. The filter is applied per token before
    it is applied per group, so a probe on a common token that cannot match never fans out in the join.
    """
    bound_funcs = {"size": F.min, "reach": F.max}
    may_link = (F.col("reach") >= F.col("their_size")) & (
        F.col("size") <= F.col("their_reach")
    )
    if "standing" in probes.columns:
        bound_funcs["standing"] = F.max
        may_link &= F.col("standing") < F.col("their_standing")
    bounds = [
        agg_func(name).alias(f"their_{name}") for name, agg_func in bound_funcs.items()
    ]

    candidate_probes = lookup_join(
        asking, probes.groupBy("token").agg(*bounds), ["token"], "inner"
    ).filter(may_link)
    inverted_index = probes.groupBy("token", F.col("group").alias("host")).agg(*bounds)
    return (
        lookup_join(
            candidate_probes.select(*asking.columns), inverted_index, ["token"], "inner"
        )
        .filter(may_link & (F.col("host") != F.col("group")))
        .select("node", "size", F.col("host").alias("group"))
        .distinct()
    )


def _assign_document_components(
    profiles: DataFrame, sets: DataFrame, components: DataFrame
) -> DataFrame:
    links = (
        F.coalesce("links", "copies") if "links" in sets.columns else F.col("copies")
    )
    labelled = stage(
        sets.join(components, "node", "left").select(
            "digest",
            f"{ROW_KEY}.doc_id",
            "copies",
            links.alias("links"),
            F.coalesce("component", "node").alias("root"),
        )
    )
    component_stats = labelled.groupBy("root").agg(
        F.min("doc_id").alias("least_id"), F.sum("copies").alias("members")
    )
    linked_sets = lookup_join(
        labelled, component_stats.filter("members > 1"), ["root"], "inner"
    )
    docs = profiles.select(f"{ROW_KEY}.doc_id", "size", "digest")
    return lookup_join(
        docs, linked_sets.select("digest", "least_id", "members", "links"), ["digest"]
    ).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("least_id", "doc_id").alias("component_id"),
        F.coalesce("members", F.lit(1)).alias("component_size"),
        F.zeroifnull(F.col("links") - 1).alias("n_links"),
    )


def similar_text_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a connected component, using four-word shingles and an 85% Jaccard threshold."""
    return cluster_similar_documents(
        read_documents(spark, data_dir), shingle_words=4, percent=85
    )
