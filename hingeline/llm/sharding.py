"""Shuffle rows uniformly at random into equal-sized shards.

Rows are grouped into *senders* and routed to *receivers*, where each receiver is a range of slots
in one shard. The row count for each sender-receiver pair is sampled from the multivariate
hypergeometric distribution, which those counts follow under a uniform permutation (Gustedt,
"Efficient sampling of random permutations", 2008). Senders permute their rows and distribute them
according to these counts, then receivers permute the rows they receive.

There are about sqrt(n) senders and receivers for n rows, so no task holds a whole shard. The
transfer count matrix is never materialised: each sender derives its own row from the seed.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    xxhash64,
)

from hingeline.functions.randomness import DEFAULT_SEED
from hingeline.llm.batches import is_run_start
from hingeline.llm.documents import unwrap_rows, wrap_rows
from hingeline.operators.ordering import row_number_per_key
from hingeline.operators.partitioning import task_count
from hingeline.workspace import write_and_reread

# Skew threshold: a sender above this multiple of the mean row count is dominated by duplicates.
_FLOODED = 4


def shuffle_into_shards(
    rows: DataFrame,
    num_shards: int,
    key_cols: Sequence[str] = ("doc_id", "text"),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a consecutive, zero-based ``slot`` within it.

    Shard sizes differ by at most one. The order depends only on ``seed`` and the values in
    ``key_cols``, not on input partitioning, and ``rows`` must be deterministic. Nulls and texts of
    any length are supported. Any number of duplicate rows are distributed like distinct rows, but
    which duplicate gets which position is unspecified. With fewer rows than shards, the trailing
    shards are empty. Existing ``shard`` and ``slot`` columns are replaced.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    total = rows.count()
    num_senders = max(1, round(total**0.5))
    receivers_per_shard = -(-num_senders // num_shards)
    receiver_sizes = np.array(
        [
            _even_split_sizes(size, receivers_per_shard)
            for size in _even_split_sizes(total, num_shards)
        ]
    )

    wrapped_df = wrap_rows(
        rows,
        pmod(xxhash64(lit(f"{seed}:sender"), *key_cols), num_senders)
        .cast("int")
        .alias("sender"),
        xxhash64(lit(f"{seed}:send"), *key_cols).alias("draw"),
    )
    sender_sizes = np.zeros(num_senders, np.int64)
    for sender, count in wrapped_df.groupBy("sender").count().collect():
        sender_sizes[sender] = count
    wrapped_df, sender_sizes = _rebalance_skewed_senders(wrapped_df, sender_sizes)

    permuted_df = _permute(wrapped_df, "sender", num_senders)
    routed_df = permuted_df.select(
        "row",
        xxhash64(lit(f"{seed}:receive"), "sender", "place").alias("draw"),
        _assign_receiver(
            col("sender"), col("place"), sender_sizes, receiver_sizes, seed
        ).alias("address"),
    )
    shuffled_df = _permute(
        routed_df.select("row", "draw", "address.*"), "receiver", receiver_sizes.size
    )
    return unwrap_rows(
        shuffled_df,
        floor(col("receiver") / receivers_per_shard).cast("int").alias("shard"),
        (col("first_slot") + col("place")).alias("slot"),
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write shuffled rows to a new directory as Parquet, partitioned by shard, sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def sample_transfer_counts(
    sender: int, sender_sizes: np.ndarray, receiver_sizes: np.ndarray, seed: int
) -> np.ndarray:
    """Sample the number of rows that ``sender`` sends to each receiver.

    Receiver capacity is split between two halves of the senders, then repeatedly within the half
    containing ``sender``. All senders in a range use the same seed for its split, so their counts
    are consistent without any communication.
    """
    low, high = 0, len(sender_sizes)
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed % 2**64, low, high])
        lower_counts = sample_hypergeometric(
            receiver_sizes, int(sender_sizes[low:middle].sum()), rng
        )
        if sender < middle:
            receiver_sizes, high = lower_counts, middle
        else:
            receiver_sizes = receiver_sizes - lower_counts
            low = middle
    return receiver_sizes


def sample_hypergeometric(
    population: np.ndarray, sample_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample ``sample_size`` items without replacement and return the count per category.

    Exact at any size, whereas NumPy's sampler is limited to a billion items. Bernoulli sampling
    gives a uniform sample of nearly the right size, which is then corrected by removing or adding
    a much smaller uniform sample.
    """
    if not sample_size:
        return np.zeros_like(population)
    counts = rng.binomial(population, sample_size / population.sum())
    excess = int(counts.sum()) - sample_size
    if excess > 0:
        return counts - sample_hypergeometric(counts, excess, rng)
    return counts + sample_hypergeometric(population - counts, -excess, rng)


def _rebalance_skewed_senders(
    rows: DataFrame, sender_sizes: np.ndarray
) -> tuple[DataFrame, np.ndarray]:
    """Redistribute skewed senders' rows round-robin; return all rows and the new sender sizes."""
    num_senders = len(sender_sizes)
    is_skewed = sender_sizes > _FLOODED * sender_sizes.mean()
    if not is_skewed.any():
        return rows, sender_sizes
    has_skewed_sender = col("sender").isin(np.flatnonzero(is_skewed).tolist())
    # Hashes cannot distinguish duplicate rows. A materialised ID can, and is stable across retries.
    skewed_df = rows.filter(has_skewed_sender).withColumn(
        "serial", monotonically_increasing_id()
    )
    skewed_df = write_and_reread(skewed_df.withColumn("sender", lit(0)))
    new_sender = ((col("place") - 1) % num_senders).cast("int")
    rebalanced_df = row_number_per_key(
        skewed_df, "sender", ["draw", "serial"]
    ).withColumn("sender", new_sender)
    new_sizes = np.where(is_skewed, 0, sender_sizes) + _even_split_sizes(
        sender_sizes[is_skewed].sum(), num_senders
    )
    return (
        rows.filter(~has_skewed_sender).unionByName(
            rebalanced_df.select(*rows.columns)
        ),
        new_sizes,
    )


def _permute(rows: DataFrame, holder: str, holders: int) -> DataFrame:
    """Range-partition by ``holder`` and add ``place``, a zero-based group index by ``draw``."""
    num_tasks = task_count(rows)
    assigned_df = rows.withColumn(
        "task", floor(col(holder) / holders * num_tasks).cast("int")
    )
    place = row_number().over(Window.partitionBy("task", holder).orderBy("draw")) - 1
    return assigned_df.repartitionById(num_tasks, "task").withColumn("place", place)


def _assign_receiver(
    sender: Column,
    place: Column,
    sender_sizes: np.ndarray,
    receiver_sizes: np.ndarray,
    seed: int,
) -> Column:
    """Return the receiver and its first slot for the row at index ``place`` within ``sender``.

    Duplicate rows are adjacent after sorting, so each sender permutes its receiver assignments.
    """
    first_slots = (receiver_sizes.cumsum(axis=1) - receiver_sizes).ravel()

    def sample_assignments(sender: int) -> np.ndarray:
        receiver_ids = np.repeat(
            np.arange(receiver_sizes.size),
            sample_transfer_counts(sender, sender_sizes, receiver_sizes.ravel(), seed),
        )
        return np.random.default_rng([seed % 2**64, sender, sender + 1]).permutation(
            receiver_ids
        )

    def lookup_receivers(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        current_sender, assignments = None, None
        for batch in batches:
            senders, positions = (column.to_numpy() for column in batch)
            receivers = np.empty(len(positions), np.int32)
            bounds = np.append(np.flatnonzero(is_run_start(senders)), len(senders))
            for start, stop in zip(bounds, bounds[1:]):
                if senders[start] != current_sender:
                    current_sender = senders[start]
                    assignments = sample_assignments(int(current_sender))
                receivers[start:stop] = assignments[positions[start:stop]]
            fields = [receivers, first_slots[receivers]]
            yield pa.StructArray.from_arrays(fields, ["receiver", "first_slot"])

    return arrow_udf(lookup_receivers, "receiver int, first_slot long")(sender, place)


def _even_split_sizes(total: int, num_parts: int) -> np.ndarray:
    return total // num_parts + (np.arange(num_parts) < total % num_parts)
