"""Mix sources to target weights by upsampling and downsampling whole documents.

Word counts are summed per source in one partial aggregation, and the sampling rates are attached
with a lookup join. No source is collected into one task, whatever its size, and with up to about
200,000 sources the documents are not shuffled at all.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    explode,
    floor,
    least,
    lit,
    md5,
    regexp_count,
    try_divide,
    when,
    zeroifnull,
)

from hingeline.functions.randomness import DEFAULT_SEED, uniform
from hingeline.llm.documents import null_safe_key, text, unwrap_rows, wrap_rows
from hingeline.operators.ordering import row_number_per_key
from hingeline.operators.partitioning import lookup_join
from hingeline.workspace import scratch_tables, write_and_reread

MAX_REPEATS = 3.0

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> WeightFunction:
    """Return a function that weights sources by name, falling back to ``default_weight``."""
    _validate_amounts([*weights.values(), default_weight])

    def add_weights(sources: DataFrame) -> DataFrame:
        weight_cases = [
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn(
            "weight", coalesce(*weight_cases, lit(float(default_weight)))
        )

    return add_weights


def cycling_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a function that weights sources round-robin, in code point order with nulls last."""
    _validate_amounts(weights)

    def add_weights(sources: DataFrame) -> DataFrame:
        single_group = sources.withColumn("all", lit(0))
        ranked = row_number_per_key(single_group, "all", [asc_nulls_last("source")])
        weight_array = lit([float(weight) for weight in weights])
        weight = weight_array[((col("place") - 1) % len(weights)).cast("int")]
        return ranked.select(*sources.columns, weight.alias("weight"))

    return add_weights


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    budget: float = 1.0,
    max_repeats: float = MAX_REPEATS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``size`` (word count), ``source_size``, ``target``, ``rate`` and ``copies``.

    A total of ``budget`` times the corpus word count is allocated to sources by weight. Each target
    is capped at ``max_repeats`` times its source size; the excess is redistributed by weight, or
    dropped if every source is capped. ``copies`` is the integer part of the source's rate, plus one
    with probability equal to the fractional part. The random draw is a hash of the document's id
    and text, so it is deterministic across reruns and task retries.

    Null is treated as a regular source. Null or blank text has size 0, long texts are not
    truncated, and a source with no words has rate 0. Duplicate rows are each counted and get the
    same draw. Empty input produces empty output, and existing columns with the output names are
    overwritten.
    """
    mix_plan = _build_mix_plan(docs, weight_fn, budget, max_repeats, seed)
    return unwrap_rows(mix_plan, "size", "source_size", "target", "rate", "copies")


def mix_sources(
    docs: DataFrame,
    weight_fn: WeightFunction,
    budget: float = 1.0,
    max_repeats: float = MAX_REPEATS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Emit each row unchanged ``copies`` times, as computed by ``plan_mix``."""
    mix_plan = _build_mix_plan(docs, weight_fn, budget, max_repeats, seed)
    return mix_plan.select("row", explode(array_repeat(lit(0), "copies"))).select(
        "row.*"
    )


def _build_mix_plan(
    docs: DataFrame,
    weight_fn: WeightFunction,
    budget: float,
    max_repeats: float,
    seed: int,
) -> DataFrame:
    _validate_amounts([budget, max_repeats])
    sampling_key = concat_ws(":", col("doc_id").cast("string"), md5(text()))
    wrapped_df = wrap_rows(
        docs,
        null_safe_key(col("source").cast("string")).alias("key"),
        _word_count(text()).alias("size"),
        uniform(sampling_key, "mix", seed).alias("draw"),
    )
    with scratch_tables(docs.sparkSession) as store:
        source_sizes = store(
            wrapped_df.groupBy("key").agg(F.sum("size").alias("source_size"))
        )
        sources = store(weight_fn(source_sizes.withColumn("source", col("key.value"))))
        allocation = col("weight") * _words_per_weight(sources, budget, max_repeats)
        size = col("source_size")
        rates = sources.select(
            "key",
            size,
            least(allocation, size * float(max_repeats)).alias("target"),
            least(zeroifnull(try_divide(allocation, size)), lit(max_repeats)).alias(
                "rate"
            ),
        )
        rates = write_and_reread(rates)
    base_copies = floor("rate")
    copies = base_copies + (col("draw") < col("rate") - base_copies).cast("int")
    return lookup_join(wrapped_df, rates, ["key"]).withColumn(
        "copies", copies.cast("int")
    )


def _words_per_weight(sources: DataFrame, budget: float, max_repeats: float) -> float:
    """Compute words per unit of weight by water-filling, until no more sources reach their cap."""
    cap = col("source_size") * float(max_repeats)
    level = 0.0
    while True:
        is_capped = cap < col("weight") * level
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        next_level = (
            (budget * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return level
        level = next_level


def _word_count(text_col: Column) -> Column:
    return regexp_count(text_col, lit(r"[^\x20\x09-\x0D]+")).cast("long")


def _validate_amounts(amounts: Sequence[float]) -> None:
    if not amounts or not all(0 <= amount < float("inf") for amount in amounts):
        raise ValueError(
            "weights, budget and max_repeats must be given, finite and not negative"
        )
