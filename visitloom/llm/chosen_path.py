"""Set similarity join using the Chosen Path algorithm (Christiani, Pagh and Sivertsen, ICDE 2018).

Each set is represented by the tokens of its MinHash signature. Each bucket samples 1 / threshold signature positions
on average and partitions its sets by the token at each one, so a pair at the threshold shares one child bucket in
expectation. Small buckets are compared by brute force, and large ones are split again unless their sets are all highly
similar. Independent runs raise the recall to its target. All runs and buckets at one depth share the same Spark job.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    collect_list,
    explode,
    floor,
    get,
    getbit,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from visitloom.llm.arrays import concat_ranges
from visitloom.llm.batches import flatten_bytes, value_lengths, map_slices
from visitloom.llm.components import local_roots
from visitloom.llm.documents import checkpoint_and_cleanup
from visitloom.llm.shingles import SIGNATURE_SIZE

_MAX_RUNS = 1000
_MEMBERS_PER_BATCH = 100_000
_BITS = 64

# A bucket is dense if its mean similarity reaches this fraction of the threshold. Splitting would only duplicate it.
_DENSE_FRACTION = 0.75


@dataclass(frozen=True)
class PathSearchConfig:
    """Parameters of the Chosen Path join.

    `recall` is the probability of finding a pair exactly at `threshold`; it is higher for more similar pairs.
    Buckets with at most `bucket_size` sets are compared by brute force. A larger bucket is emitted as one candidate
    group if it is dense, or if its sets still share a path after `depth` splits.
    """

    threshold: float = 0.8
    recall: float = 0.999
    bucket_size: int = 64
    depth: int = 6

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "The threshold must be in (0, 1] and the recall in (0, 1)."
            )

    def least_agreement(self) -> int:
        """Return the minimum number of matching tokens per pair. This filter may use 10% of the allowed misses."""
        return int(
            np.searchsorted(
                np.cumsum(self._agreement_chances()), (1 - self.recall) / 10
            )
        )

    def runs(self) -> int:
        """Return the fewest runs that reach `recall`, given the probability that a pair shares a full-depth path."""
        match_rate = np.arange(SIGNATURE_SIZE + 1) / SIGNATURE_SIZE
        num_children, extra_child_prob = divmod(1 / self.threshold, 1)
        survival = (np.arange(SIGNATURE_SIZE + 1) >= self.least_agreement()).astype(
            float
        )
        for _ in range(self.depth):
            survival = 1 - (1 - match_rate * survival) ** num_children * (
                1 - extra_child_prob * match_rate * survival
            )
        match_pmf = self._agreement_chances()
        sufficient_runs = (
            n
            for n in range(1, _MAX_RUNS)
            if match_pmf @ (1 - (1 - survival) ** n) >= self.recall
        )
        if (num_runs := next(sufficient_runs, None)) is None:
            raise ValueError(
                f"A recall of {self.recall} is out of reach at depth {self.depth}."
            )
        return num_runs

    def _agreement_chances(self) -> np.ndarray:
        n, p = SIGNATURE_SIZE, self.threshold
        return np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        )


def find_candidate_edges(signatures: DataFrame, config: PathSearchConfig) -> DataFrame:
    """Return edges (`doc_id`, `linked_id`) between similar sets: just enough to connect them, rather than all pairs.

    `signatures` must be materialized and contain `doc_id`, `signature`, `sketch` (one byte per token) and `bits`
    (one bit from each of 64 tokens).
    """
    paths = signatures.select(
        "doc_id",
        "signature",
        "bits",
        sequence(lit(1), lit(config.runs())).alias("paths"),
    )
    small_buckets, terminal_edges = [], []
    for depth in range(1, config.depth + 1):
        child_paths = _split(paths, config.threshold)
        bucket_sizes = child_paths.groupBy("path").count().filter(col("count") > 1)
        bucketed_df = checkpoint_and_cleanup(
            child_paths.join(checkpoint_and_cleanup(bucket_sizes), "path")
        )
        small_buckets.append(bucketed_df.filter(col("count") <= config.bucket_size))
        large_buckets = bucketed_df.filter(col("count") > config.bucket_size)
        if large_buckets.isEmpty():
            break
        is_terminal = (_mean_similarity() >= _DENSE_FRACTION * config.threshold) | lit(
            depth == config.depth
        )
        bucket_stats = large_buckets.groupBy("path").agg(
            F.min("doc_id").alias("linked_id"), is_terminal.alias("ends")
        )
        large_buckets = checkpoint_and_cleanup(
            large_buckets.join(checkpoint_and_cleanup(bucket_stats), "path")
        )
        terminal_edges.append(
            large_buckets.filter("ends").select("doc_id", "linked_id")
        )
        active_paths = (
            large_buckets.filter(~col("ends"))
            .groupBy("doc_id")
            .agg(collect_list("path").alias("paths"))
        )
        paths = checkpoint_and_cleanup(active_paths.join(paths.drop("paths"), "doc_id"))

    members = reduce(DataFrame.union, small_buckets).join(
        signatures.select("doc_id", "sketch"), "doc_id"
    )
    buckets = members.groupBy("path").agg(
        collect_list(struct("doc_id", "sketch")).alias("members")
    )
    compare = partial(_compare_within_buckets, least_agreement=config.least_agreement())
    edges = map_slices(
        buckets,
        compare,
        "doc_id bigint, linked_id bigint",
        "members",
        _MEMBERS_PER_BATCH,
    )
    return reduce(DataFrame.union, terminal_edges, edges)


def _mean_similarity() -> Column:
    """Build an aggregate that estimates mean similarity from the match rate of `bits` (50% for unrelated sets)."""
    bit_means = array(*[avg(getbit("bits", lit(bit))) for bit in range(_BITS)])
    return aggregate(bit_means, lit(0.0), lambda acc, p: acc + (2 * p - 1) ** 2) / _BITS


def _split(paths: DataFrame, threshold: float) -> DataFrame:
    """Assign sets to child buckets. Sampled positions depend only on the path, so all sets in a bucket share them."""
    jitter = pmod(xxhash64("path"), 1024) / 1024
    child = explode(sequence(lit(1), floor(1 / threshold + jitter)))
    token = get("signature", pmod(F.hash("path", "child"), SIGNATURE_SIZE))
    exploded_df = paths.withColumn("path", explode("paths")).withColumn("child", child)
    return exploded_df.select(
        "doc_id", "bits", xxhash64("path", "child", token).alias("path")
    )


def _compare_within_buckets(batch: pa.RecordBatch, least_agreement: int) -> tuple:
    members = pc.list_flatten(batch["members"])
    bucket_sizes = value_lengths(batch["members"])
    sketches = flatten_bytes(members.field("sketch")).reshape(-1, SIGNATURE_SIZE)
    doc_ids, node_ids = np.unique(
        members.field("doc_id").to_numpy(), return_inverse=True
    )
    positions = concat_ranges(0, bucket_sizes)
    pairs = []
    for lag in range(1, bucket_sizes.max()):
        indices = np.flatnonzero(positions >= lag)
        indices = indices[
            np.count_nonzero(sketches[indices] == sketches[indices - lag], axis=1)
            >= least_agreement
        ]
        pairs.append(node_ids[[indices, indices - lag]])
    roots = doc_ids[local_roots(*np.concatenate(pairs, axis=1), len(doc_ids))]
    return doc_ids[roots != doc_ids], roots[roots != doc_ids]
