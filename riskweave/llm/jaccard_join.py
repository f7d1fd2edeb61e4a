"""Exact Jaccard self-join on word shingles, using the grouped prefix join (Bouros et al., 2012).

With shingles sorted by ascending frequency, two similar sets must share a shingle in their short
prefixes. Sets with the same size and prefix form a *group*. Candidate pairs are generated and
filtered at the group level, then expanded into bounded-size blocks to verify their members.

Four optimizations keep the cost near linear without missing a match:

- Texts with too many shingles that occur in no other text are pruned up front.
- Texts with identical sets are deduplicated to one representative.
- The smaller set of a matching pair has its first common shingle in its *head*, an even shorter
  prefix (Xiao et al., 2008). Pages that share only a template are therefore never compared.
- For connected components, each group is first verified against the *anchor* (most typical group)
  of each of its prefix shingles. Pairs connected by this pass are never generated, so a cluster of
  near-duplicates costs one comparison per member. Only clusters that share their rarest shingles
  *without* being connected are compared exhaustively, in bounded-size tiles.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.execution import aggregate, broadcast_if_small
from riskweave.llm.components import LABELS_SCHEMA, local_labels, merge_component_labels
from riskweave.llm.corpus import materialize, select_texts
from riskweave.llm.joins import semi_join, lookup_join, replicate_rows, salted_join
from riskweave.llm.shingles import intersection_sizes, build_shingle_sets

MAX_BLOCK_SETS = 128
MAX_BLOCK_SHINGLES = 1 << 15
# Tile sizes for splitting joins on a large group's blocks or a frequent shingle's postings.
BLOCKS_PER_TILE = 128
POSTINGS_PER_TILE = 10_000
# Screening sample size, as a multiple of the number of a set's shingles that a match may lack.
SCREEN_MARGIN = 1.6


class JaccardJoin:
    """Find pairs of ``documents`` whose Jaccard similarity is at least ``threshold``.

    Each full text is converted to its set of distinct ``width``-word shingles, with A-Z lowercased.
    A shorter text has one shingle; a text that is null or has no words has none and never matches.
    Rows that share a ``doc_id`` are treated as one document. A row with a null id creates no links,
    but joins the component of a document with the same set. The threshold is inclusive. Other
    columns are ignored, and empty input produces empty output.
    """

    def __init__(self, documents: DataFrame, width: int = 5, threshold: float = 0.8):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "Shingles need a word, and the threshold must lie in (0, 1]."
            )
        self._threshold = Fraction(threshold).limit_denominator(10_000)
        texts = select_texts(documents)
        sampled = build_shingle_sets(texts, width, SCREEN_MARGIN * (1 - threshold))
        self._rows = materialize(
            sampled.withColumn("row", F.monotonically_increasing_id())
        )
        classes = aggregate(
            self._not_alone(), ["digest"], doc_id="min(doc_id)", n="count(*)"
        )
        self._classes = materialize(classes)

        sets = build_shingle_sets(
            semi_join(texts, self._classes, "doc_id"), width
        ).drop("digest")
        sets = materialize(sets.withColumn("set_id", F.monotonically_increasing_id()))
        members = materialize(self._with_prefixes(sets))
        self._groups = materialize(_groups(members))
        self._blocks = materialize(_blocks(sets, members, self._groups))

    def membership(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and the ``representative`` of its set."""
        return self._per_row(
            self._classes.withColumnRenamed("doc_id", "label"), "representative"
        )

    def links(self) -> DataFrame:
        """Return distinct matching representative pairs: ``left_id``, ``right_id``, ``jaccard``."""
        unlabelled = self._groups.withColumn("label", F.lit(None).cast("long"))
        matches = self._block_pairs(self._open_pairs(unlabelled)).mapInArrow(
            partial(_verify_candidate_pairs, self._threshold),
            "left_id long, right_id long, jaccard double",
        )
        return matches.where("left_id < right_id")

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` (minimum reachable id) per row."""
        labels = merge_component_labels(
            self._connect(self._anchor_pairs(), first_block_only=True)
        )
        members = self._blocks.select("group", F.explode("doc_ids").alias("node"))
        members = members.join(broadcast_if_small(labels), "node", "left")
        min_label = "min(coalesce(label, node))"
        max_label = "max(coalesce(label, node))"
        group_labels = aggregate(
            members,
            ["group"],
            label=f"if({min_label} = {max_label}, {min_label}, NULL)",
        )
        remaining_pairs = self._open_pairs(
            materialize(self._groups.join(group_labels, "group"))
        )
        if not remaining_pairs.isEmpty():
            labels = merge_component_labels(
                labels.unionByName(self._connect(remaining_pairs))
            )

        classes = self._classes.join(
            broadcast_if_small(labels), F.expr("doc_id = node"), "left"
        )
        labelled = classes.selectExpr("digest", "n", "coalesce(label, doc_id) AS label")
        return self._per_row(materialize(labelled), "component_id")

    def _per_row(self, classes: DataFrame, output_col: str) -> DataFrame:
        """Return each row with its set's ``label`` as ``output_col``, defaulting to its own id."""
        rows = self._rows.select("doc_id", "size", "digest")
        # Empty sets bypass the join: they share one digest but have no class to flag it as a hot key.
        labelled = lookup_join(rows.where("size > 0"), classes, "digest", "n", "left")
        return labelled.unionByName(
            rows.where("size = 0"), allowMissingColumns=True
        ).selectExpr(
            "doc_id", "size AS n_shingles", f"coalesce(label, doc_id) AS {output_col}"
        )

    def _not_alone(self) -> DataFrame:
        """Return candidate rows, pruning those with too many unshared shingles to have a match.

        All texts sample the same range of shingles, so one that is sampled once occurs nowhere else.
        """
        exploded = self._rows.select("row", F.explode("shingles").alias("shingle"))
        frequencies = aggregate(exploded, ["shingle"], n="count(*)", row="min(row)")
        unshared_counts = aggregate(
            frequencies.where("n = 1"), ["row"], n_private="count(*)"
        )
        rows = self._rows.where("size > 0").join(unshared_counts, "row", "left")
        return rows.where(f"size - coalesce(n_private, 0) >= {self._least_overlap}")

    @property
    def _least_overlap(self) -> str:
        """SQL expression for the minimum overlap that a set of ``size`` shingles needs to match."""
        numerator, denominator = self._threshold.as_integer_ratio()
        return f"(({numerator} * size + {denominator - 1}) DIV {denominator})"

    def _with_prefixes(self, sets: DataFrame) -> DataFrame:
        """Compute the ``group`` and ``prefix`` of each set with enough shared shingles to match.

        Shingles unique to one set would sort first and match nothing. They are excluded from the
        prefix so that near-duplicates with different edits still fall into the same group.
        """
        exploded = sets.select("set_id", "size", F.explode("shingles").alias("shingle"))
        frequencies = materialize(
            aggregate(exploded, ["shingle"], n="count(*)").where("n > 1")
        )
        shared = aggregate(
            lookup_join(exploded, frequencies, "shingle", "n"),
            ["set_id", "size"],
            by_rarity="sort_array(collect_list(struct(n, shingle)))",
            n_shared="count(*)",
            typicality="sum(ln(n)) / size",
        )
        prefix = f"slice(by_rarity.shingle, 1, int(n_shared - {self._least_overlap} + 1)) AS prefix"
        return shared.where(f"n_shared >= {self._least_overlap}").selectExpr(
            "set_id",
            "size",
            "n_shared",
            "typicality",
            prefix,
            "xxhash64(size, prefix) AS group",
        )

    def _may_link(self, left: str = "a", right: str = "b") -> Column:
        """Build the length and positional filter for two postings of the same shingle.

        If this is the first shingle that two sets share, their overlap is at most the smaller
        ``rest``. A posting that passes the filter against itself is in its set's head.
        """
        numerator, denominator = self._threshold.as_integer_ratio()
        return F.expr(
            f"{numerator + denominator} * least({left}.rest, {right}.rest) >= {numerator} * ({left}.size + {right}.size)"
        )

    def _anchor_pairs(self) -> DataFrame:
        """Pair each group with itself and with the anchor of each of its prefix shingles."""
        postings = _build_prefix_postings(self._groups, "typicality")
        anchors = aggregate(postings, ["shingle"], b="max(a)", n="count(*)").where(
            "n > 1"
        )
        pairs = lookup_join(postings, materialize(anchors), "shingle", "n").where(
            "a.group != b.group"
        )
        return self._group_pairs(pairs, self._groups)

    def _open_pairs(self, groups: DataFrame) -> DataFrame:
        """Generate all candidate pairs of ``groups``, skipping those with the same ``label``.

        Postings that share the label of their shingle's anchor are already connected. Only the
        others (``is_stray``) probe for candidates, and probes outside their own head are joined
        only to head postings.
        """
        postings = _build_prefix_postings(groups, "typicality", "label")
        postings = postings.withColumn("in_head", self._may_link("a", "a"))
        component_key = "struct(a.label, if(a.label IS NULL, a.group, 0))"
        is_unresolved = f"min({component_key}) != max({component_key}) AND any(in_head)"
        anchors = aggregate(
            postings,
            ["shingle"],
            anchor="max(a).label",
            n="count(*)",
            is_open=is_unresolved,
        )
        anchors = materialize(anchors.where("is_open"))
        unresolved = lookup_join(postings, anchors, "shingle", "n")
        unresolved = unresolved.withColumn(
            "is_stray", F.expr("coalesce(a.label != anchor, true)")
        )

        probes = unresolved.where("is_stray").selectExpr(
            "shingle", "a", "in_head AS from_head"
        )
        candidates = unresolved.selectExpr(
            "shingle",
            "a AS b",
            "is_stray",
            "explode(if(in_head, array(true, false), array(true))) AS for_head",
        )
        joined = salted_join(
            candidates, probes, anchors.select("shingle", "n"), POSTINGS_PER_TILE
        )
        pairs = joined.where(
            "from_head = for_head AND coalesce(a.label != b.label, true)"
        )
        deduplicated = pairs.where("NOT is_stray OR a.group < b.group")
        return self._group_pairs(deduplicated, groups.where("label IS NULL"))

    def _group_pairs(
        self, posting_pairs: DataFrame, self_join_groups: DataFrame
    ) -> DataFrame:
        """Materialize the distinct group pairs that pass the filter, with their block counts."""
        self_postings = self_join_groups.where("n_members > 1").select(
            _posting_struct(F.lit(0))
        )
        pairs = posting_pairs.unionByName(
            self_postings.withColumn("b", F.col("a")), allowMissingColumns=True
        )
        candidates = pairs.where(self._may_link()).selectExpr(
            "a.group AS left_group",
            "a.n_blocks AS left_blocks",
            "b.group AS right_group",
            "b.n_blocks AS right_blocks",
        )
        return materialize(candidates.distinct())

    def _block_pairs(
        self, group_pairs: DataFrame, first_block_only: bool = False
    ) -> DataFrame:
        """Expand group pairs into block pairs.

        Each left block is joined to one tile of right blocks at a time, so no task gets a whole
        group. The joins are salted to replicate hot blocks and tiles across several tasks.
        """

        def build_join_side(side: str, blocks_per_key: int) -> DataFrame:
            renamed = self._blocks.toDF(
                *(f"{side}_{column}" for column in self._blocks.columns)
            )
            key = _partition_key(f"{side}_group", f"{side}_block DIV {blocks_per_key}")
            return renamed.withColumn(f"{side}_key", key)

        left = build_join_side("left", 1)
        right = build_join_side("right", BLOCKS_PER_TILE)
        if first_block_only:
            right = right.where("right_block = 0")
            group_pairs = group_pairs.withColumn("right_blocks", F.lit(1))
        pairs = tile_keys = _build_tile_keys(group_pairs)
        for key, blocks in (("left_key", left), ("right_key", right)):
            pairs = salted_join(
                pairs, blocks, tile_keys.groupBy(key).count(), BLOCKS_PER_TILE
            )
        return pairs.where(
            "left_group != right_group OR right_block <= left_block"
        ).selectExpr(
            "left_group = right_group AND left_block = right_block AS is_one_block",
            *("left_doc_ids", "left_shingles", "right_doc_ids", "right_shingles"),
        )

    def _connect(
        self, group_pairs: DataFrame, first_block_only: bool = False
    ) -> DataFrame:
        """Verify member pairs, merging links into labels within each task to avoid shuffling them."""
        threshold = self._threshold

        def label_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return local_labels(
                links.drop_columns("jaccard")
                for links in _verify_candidate_pairs(threshold, batches)
            )

        return materialize(
            self._block_pairs(group_pairs, first_block_only).mapInArrow(
                label_partition, LABELS_SCHEMA
            )
        )


def deduplicate_by_component(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row, with all its columns, for the smallest ``doc_id`` in each connected component.

    Rows with a null id and documents with no words are also kept.
    """
    components = (
        JaccardJoin(documents, width, threshold)
        .components()
        .where("doc_id IS NOT NULL")
    )
    key = F.col("doc_id").alias("key")
    copy_counts = aggregate(
        components,
        [key],
        rows="count(*)",
        copies="int(min(component_id) = min(doc_id))",
    )
    return replicate_rows(documents, key, copy_counts)


def _groups(members: DataFrame) -> DataFrame:
    sets_per_block = (
        f"greatest(1, least({MAX_BLOCK_SETS}, {MAX_BLOCK_SHINGLES} DIV size))"
    )
    return aggregate(
        members,
        ["group", "size", "n_shared", "prefix"],
        n_members="count(*)",
        n_blocks=f"ceil(count(*) / {sets_per_block})",
        typicality="max(typicality)",
        leader="max_by(set_id, typicality)",
    )


def _blocks(sets: DataFrame, members: DataFrame, groups: DataFrame) -> DataFrame:
    """Hash-partition each group's members into blocks, with the most typical member in block 0."""
    layout = groups.select("group", "n_members", "n_blocks", "leader")
    member_sets = lookup_join(
        members.select("set_id", "group"), layout, "group", "n_members"
    )
    member_sets = member_sets.join(sets, "set_id")
    block_id = F.expr("pmod(bigint(hash(set_id)) - hash(leader), n_blocks) AS block")
    blocks = aggregate(
        member_sets,
        ["group", block_id, "size"],
        sets="collect_list(struct(doc_id, shingles))",
    )
    return blocks.selectExpr(
        "group", "block", "sets.doc_id AS doc_ids", "flatten(sets.shingles) AS shingles"
    )


def _build_prefix_postings(groups: DataFrame, *fields: str) -> DataFrame:
    """Explode each group's prefix into one row per ``shingle``, with its posting."""
    exploded = groups.select("*", F.posexplode("prefix").alias("position", "shingle"))
    return exploded.select("shingle", _posting_struct(F.col("position"), *fields))


def _posting_struct(position: Column, *fields: str) -> Column:
    """Build the posting struct ``a``, where ``rest`` counts shingles from ``position`` onward."""
    remaining = (F.col("n_shared") - position).alias("rest")
    return F.struct(*fields, "group", "size", "n_blocks", remaining).alias("a")


def _build_tile_keys(group_pairs: DataFrame) -> DataFrame:
    """Build the join keys for every (left block, right tile) combination of each group pair."""
    blocks = F.expr("explode(sequence(0, left_blocks - 1))")
    tiles = F.expr(f"explode(sequence(0, (right_blocks - 1) DIV {BLOCKS_PER_TILE}))")
    expanded = group_pairs.withColumn("block", blocks).withColumn("tile", tiles)
    return expanded.select(
        _partition_key("left_group", "block").alias("left_key"),
        _partition_key("right_group", "tile").alias("right_key"),
    )


def _partition_key(group_col: str, part_expr: str) -> Column:
    return F.expr(f"struct({group_col} AS group, {part_expr} AS part)")


def _verify_candidate_pairs(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the member pairs of each block pair that meet ``threshold``, smaller id first."""
    for batch in batches:
        columns = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
        for is_same_block, left_ids, left, right_ids, right in zip(*columns):
            left = left.reshape(len(left_ids), -1)
            right = right.reshape(len(right_ids), -1)
            overlap = intersection_sizes(left, right)
            union = left.shape[1] + right.shape[1] - overlap
            is_match = threshold.denominator * overlap >= threshold.numerator * union
            left_idx, right_idx = (
                np.triu(is_match, 1) if is_same_block else is_match
            ).nonzero()
            if len(left_idx):
                min_ids, max_ids = np.sort(
                    [left_ids[left_idx], right_ids[right_idx]], axis=0
                )
                jaccard = overlap[left_idx, right_idx] / union[left_idx, right_idx]
                yield pa.record_batch(
                    {"left_id": min_ids, "right_id": max_ids, "jaccard": jaccard}
                )
