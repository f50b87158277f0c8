"""Prune oversized buckets with exact Jaccard upper bounds before pairwise comparison.

A shingle is *exclusive* to a document if no candidate match contains it. It adds to every union
but no intersection, so a document with many exclusive shingles cannot match anything. The smaller
the candidate set, the more shingles are exclusive. They are counted at three levels:

- Against all other documents. This prunes documents that only share a passage.
- Against other components. This also prunes such documents when they have near-duplicates.
- Against other large components. This separates large groups that are similar but below the
  threshold, even when an outlier document contains the shingles of both.

Each member has a ``bucket``, ``doc_id``, ``component``, ``n_shingles`` and the number of ``rows``
with its id. Members with the same ``side`` need not be compared. Initially, each component is its
own side.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    size,
    struct,
    when,
    zeroifnull,
)

from railwait.llm.arrays import Ragged, split_batches_by_text_bytes
from railwait.llm.superminhash import build_shingle_sets
from railwait.operators.lookup import join_salted
from railwait.operators.ordering import top_rows_per_key
from railwait.sources.scratch import write_and_reload


@dataclass(frozen=True)
class CandidatePruner:
    """Prunes pairs of ``texts`` whose Jaccard similarity cannot reach ``percent``.

    Shingles are ``width`` words long. A component is large if it has at least ``large_from``
    members in one bucket. Intermediate tables are written to ``folder``.
    """

    texts: DataFrame
    width: int
    percent: int
    large_from: int
    folder: str

    def by_text(self, members: DataFrame) -> DataFrame:
        """Return the members that may still match, given the shingles unique to each document."""
        texts = self.texts.join(members.select("doc_id").distinct(), "doc_id")
        with_counts = members.join(
            _count_unique_shingles(texts, self.width), "doc_id", "left"
        )
        flagged = self._with_verdict(
            self._stored(with_counts, "unique"), zeroifnull("unique")
        )
        return self._stored(
            flagged.where("may_link").select(members.columns), "by-text"
        )

    def by_component(self, members: DataFrame) -> DataFrame:
        """Return the members that may still match another component.

        A member of a large component that cannot match any other large component is assigned the
        ``side`` of its bucket's largest component, so it is only compared with small components.
        """
        component_sizes = members.groupBy("bucket", "component").count()
        component_sizes = self._stored(
            component_sizes.where(col("count") >= self.large_from), "large"
        )
        large_components = component_sizes.select(
            "component", col("component").alias("large")
        ).distinct()
        labeled = join_salted(
            members, large_components, ["component"], "doc_id", "left"
        )

        texts = self.texts.join(
            labeled.select("doc_id", "component", "large").distinct(), "doc_id"
        )
        shared_counts = _count_shared_shingles(
            self._stored(_build_postings(texts, self.width), "postings")
        )
        with_counts = self._stored(labeled.join(shared_counts, "doc_id"), "shared")
        flagged = self._with_verdict(with_counts, col("n_shingles") - col("shared"))
        candidates = self._stored(flagged.where("may_link").drop("may_link"), "left")

        exclusive_count = col("n_shingles") - col("shared_with_large")
        large_members = self._with_verdict(
            candidates.where("large IS NOT NULL"), exclusive_count
        )
        largest = F.max(struct("count", "component")).component.alias("largest")
        largest_per_bucket = component_sizes.groupBy("bucket").agg(largest)
        large_members = join_salted(
            large_members, largest_per_bucket, ["bucket"], "doc_id", "left"
        )
        side = coalesce(when(~col("may_link"), col("largest")), "side")
        reassigned = large_members.withColumn("side", side).select(members.columns)
        return self._stored(
            reassigned.union(
                candidates.where("large IS NULL").select(reassigned.columns)
            ),
            "sided",
        )

    def _with_verdict(self, members: DataFrame, exclusive_count: Column) -> DataFrame:
        """Add ``may_link``, which is true if the member's Jaccard upper bound meets the threshold.

        The bound assumes the candidate match with the fewest exclusive shingles. It only holds for
        a single text, so an id with multiple rows is treated as having no exclusive shingles.
        """
        with_counts = members.withColumn(
            "own", when(col("rows") == 1, exclusive_count).otherwise(0)
        )
        component_mins = with_counts.groupBy("bucket", "component").agg(
            F.min("own").alias("own")
        )
        lowest_two = top_rows_per_key(
            component_mins, ["bucket"], ["own", "component"], 2
        ).groupBy("bucket")
        candidates = lowest_two.agg(
            collect_list(struct("component", "own")).alias("partners")
        )
        other_components = F.filter(
            "partners", lambda candidate: candidate.component != col("component")
        )
        max_intersection = col("n_shingles") - col("own")
        min_union = col("n_shingles") + array_min(other_components.own)
        may_link = (size(other_components) > 0) & (
            100 * max_intersection >= self.percent * min_union
        )
        joined = join_salted(with_counts, candidates, ["bucket"], "doc_id")
        return joined.select(*members.columns, may_link.alias("may_link"))

    def _stored(self, df: DataFrame, name: str) -> DataFrame:
        return write_and_reload(df, f"{self.folder}/{name}")[0]


def _count_unique_shingles(texts: DataFrame, shingle_size: int) -> DataFrame:
    """Count each document's ``unique`` shingles, which appear in no other text."""

    def explode_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_bytes(batches):
            shingle_sets = build_shingle_sets(batch["text"], shingle_size)
            shingles, first_indices, counts = np.unique(
                shingle_sets.values, return_index=True, return_counts=True
            )
            doc_ids = batch["doc_id"].take(shingle_sets.owners()[first_indices])
            columns = {
                "shingle": shingles.view(np.int64),
                "texts": counts,
                "doc_id": doc_ids,
            }
            yield pa.record_batch(columns)

    partial_counts = texts.mapInArrow(
        explode_shingles, "shingle bigint, texts bigint, doc_id bigint"
    )
    doc_freqs = (
        partial_counts.groupBy("shingle")
        .agg(F.sum("texts"), F.min("doc_id"))
        .toDF(*partial_counts.columns)
    )
    return (
        doc_freqs.where("texts = 1").groupBy("doc_id").agg(count("*").alias("unique"))
    )


def _build_postings(texts: DataFrame, shingle_size: int) -> DataFrame:
    """Build posting lists of ``doc_ids``, one per ``shingle``, component and batch slice."""

    def emit_postings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_bytes(batches):
            shingle_sets = build_shingle_sets(batch["text"], shingle_size)
            row_indices = shingle_sets.owners()
            keys = np.stack(
                [
                    shingle_sets.values.view(np.int64),
                    batch["component"].to_numpy()[row_indices],
                ]
            )
            order = np.lexsort(keys)
            keys = keys[:, order]
            row_indices = row_indices[order]
            is_boundary = np.ones(len(row_indices) + 1, bool)
            is_boundary[1:-1] = (keys[:, 1:] != keys[:, :-1]).any(axis=0)
            doc_ids = Ragged(
                batch["doc_id"].to_numpy()[row_indices], np.flatnonzero(is_boundary)
            )
            group_starts = doc_ids.offsets[:-1]
            yield pa.record_batch(
                {
                    "shingle": keys[0, group_starts],
                    "component": keys[1, group_starts],
                    "large": batch["large"].take(row_indices[group_starts]),
                    "doc_ids": doc_ids.to_lists(),
                }
            )

    schema = "shingle bigint, component bigint, large bigint, doc_ids array<bigint>"
    return texts.mapInArrow(emit_postings, schema)


def _count_shared_shingles(postings: DataFrame) -> DataFrame:
    """Count each document's shingles found in multiple components, and in multiple large ones.

    Documents with no shared shingles are omitted.
    """
    shingle_flags = postings.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("in_several"),
        (F.min("large") < F.max("large")).alias("in_several_large"),
    )
    shared_postings = join_salted(
        postings, shingle_flags.where("in_several"), ["shingle"], "doc_ids"
    )
    occurrences = shared_postings.select(
        explode("doc_ids").alias("doc_id"), "in_several_large"
    )
    return occurrences.groupBy("doc_id").agg(
        count("*").alias("shared"),
        count_if("in_several_large").alias("shared_with_large"),
    )
