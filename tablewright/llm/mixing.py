"""Mix data sources to target weights using pivotal sampling (dependent rounding).

A source whose target is 1.4 times its size needs 1.4 copies of each document: one guaranteed and
another with probability 0.4. Independent sampling would only hit the target in expectation.
Pivotal sampling instead pairs two documents with fractional probabilities and randomly transfers
mass (expected word count) between them until one has probability 0 or 1. This preserves each
document's inclusion probability and the total mass. The residual document is carried up a tree
reduction, so each source deviates from its target by less than one document.

All logic uses native Spark expressions; no Python runs on the executors.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.catalog import read_table
from tablewright.llm.rows import with_duplicate_index, row_digest, nest_columns
from tablewright.llm.steps import materialize_lookup, materialize_step
from tablewright.llm.texts import let, word_count
from tablewright.operators.positions import number_rows

MAX_EPOCHS = 3
FAN_IN = 128

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str | None, float]) -> Weighting:
    """Assign weights by source name. Unlisted sources get weight 0 and are excluded."""
    cases = [
        F.when(F.col("source").eqNullSafe(name), weight)
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))


def cyclic_weights(cycle: Sequence[float] = (1, 2, 3)) -> Weighting:
    """Assign weights round-robin to sources in code point order, nulls last."""
    weight = F.get(
        F.array(*map(F.lit, cycle)), (F.col("rank") % len(cycle)).cast("int")
    )
    return lambda sources: number_rows(sources, "source", "rank").withColumn(
        "weight", weight
    )


def plan_mixture(
    docs: DataFrame,
    weighting: Weighting,
    share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Compute the ``copies`` of each row for a mixture of ``share`` times the total word count.

    Returns ``doc_id``, ``source``, ``size`` in words, ``source_size``, the source's ``target``,
    ``copies`` and the row key (``digest``, ``copy``). Targets are capped at ``max_epochs`` times
    the source size; the excess is redistributed to the other sources by weight. Null is treated as
    its own source. Texts without words are excluded from sampling and get the floor of their
    source's epoch count. Duplicate rows are sampled separately, and the plan depends only on row
    content and the arguments.
    """
    if fan_in < 2:
        raise ValueError("the tree needs a fan-in of at least 2")
    doc_sizes = docs.select(
        row_digest(docs).alias("digest"), "doc_id", "source", word_count().alias("size")
    )
    doc_sizes = materialize_step(doc_sizes)
    sources = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_rows")
    )
    sources = materialize_step(weighting(materialize_step(sources)))
    targets = _allocate_targets(sources, share, max_epochs).withColumnRenamed(
        "source", "name"
    )
    epochs = F.zeroifnull(F.try_divide("target", "source_size"))
    join_condition = F.col("source").eqNullSafe(F.col("name"))
    units = with_duplicate_index(doc_sizes).join(
        materialize_lookup(targets), join_condition
    )

    row_hash = F.xxhash64(F.lit(seed), "digest", "copy")
    mass = (epochs - F.floor(epochs)) * F.col("size")
    leaves = units.where(mass > 0).select(
        "source",
        F.pmod(row_hash, F.ceil(F.col("n_rows") / fan_in)).alias("node"),
        F.struct(
            row_hash.alias("draw"), "digest", "copy", "size", mass.alias("mass")
        ).alias("unit"),
    )
    (max_source_rows,) = sources.agg(F.zeroifnull(F.max("n_rows"))).first()
    rounded_up = _tree_pivotal_sample(leaves, max_source_rows, fan_in).withColumn(
        "extra", F.lit(1)
    )
    return units.join(rounded_up, ["digest", "copy"], "left").select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        (F.floor(epochs) + F.zeroifnull("extra")).alias("copies"),
        "digest",
        "copy",
    )


def apply_mixture(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row, unchanged, ``copies`` times. ``plan`` must be built from ``docs``."""
    copy_counts = plan.where("copies > 0").select("digest", "copy", "copies")
    keyed_rows = with_duplicate_index(nest_columns(docs, digest=row_digest(docs)))
    joined = keyed_rows.join(materialize_lookup(copy_counts), ["digest", "copy"])
    return joined.select(F.inline(F.array_repeat("row", F.col("copies").cast("int"))))


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count with round-robin source weights of 1, 2 and 3."""
    plan = plan_mixture(read_table(spark, data_dir, "documents"), cyclic_weights())
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def _allocate_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Add ``target`` by water-filling: raise words per unit weight until no new cap is reached."""
    weight = F.col("weight")
    cap = F.col("source_size") * max_epochs
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        total, capped, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.zeroifnull(F.sum(F.when(is_capped, cap))),
            F.sum(F.when(~is_capped, weight).cast("decimal(28, 12)")),
        ).first()
        next_level = (
            (share * total - capped) / float(uncapped_weight)
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn(
                "target", F.least(weight * level, cap.cast("double"))
            )
        level = next_level


def _tree_pivotal_sample(
    candidates: DataFrame, max_source_rows: int, fan_in: int
) -> DataFrame:
    """Return the keys of the rounded-up units. Each tree node reduces about ``fan_in`` units."""
    selected = []
    while max_source_rows > 1:
        nodes = candidates.groupBy("source", "node").agg(
            _pivotal_reduce(F.sort_array(F.collect_list("unit"))).alias("outcome")
        )
        nodes = materialize_step(nodes)
        selected.append(nodes.select(F.inline("outcome.winners")))
        parent = F.floor(F.col("node") / fan_in).alias("node")
        candidates = nodes.select(
            "source", parent, F.col("outcome.residual").alias("unit")
        )
        max_source_rows = -(-max_source_rows // fan_in)
    unit = F.col("unit")
    selected.append(
        candidates.where(
            _deterministic_uniform(unit.draw) * unit.size < unit.mass
        ).select("unit.*")
    )
    return reduce(DataFrame.unionByName, selected).select("digest", "copy")


def _pivotal_reduce(units: Column) -> Column:
    """Reduce the units pairwise to the selected ``winners`` and one fractional ``residual``."""

    def reduce_units(unit_array: Column) -> Column:
        initial_state = _make_pivotal_state(F.slice(unit_array, 1, 0), unit_array[0])
        return F.aggregate(
            F.slice(unit_array, 2, F.size(unit_array)), initial_state, _pivotal_step
        )

    return let(units, reduce_units)


def _pivotal_step(state: Column, newcomer: Column) -> Column:
    """Move the residual's mass to its lower or upper bound, preserving its expected value."""
    residual = state.residual
    total = residual.mass + newcomer.mass
    low = F.greatest(total - newcomer.size, F.lit(0.0))
    high = F.least(total, residual.size)

    def transfer(receiver: Column, donor: Column) -> Column:
        receiver_selected = _make_pivotal_state(
            F.concat(state.winners, F.array(receiver)),
            donor.withField("mass", total - receiver.size),
        )
        donor_dropped = _make_pivotal_state(
            state.winners, receiver.withField("mass", total)
        )
        return F.when(total >= receiver.size, receiver_selected).otherwise(
            donor_dropped
        )

    residual_gains = (
        _deterministic_uniform(residual.draw, newcomer.draw) * (high - low)
        < residual.mass - low
    )
    return F.when(residual_gains, transfer(residual, newcomer)).otherwise(
        transfer(newcomer, residual)
    )


def _make_pivotal_state(selected: Column, residual: Column) -> Column:
    return F.struct(selected.alias("winners"), residual.alias("residual"))


def _deterministic_uniform(*seeds: Column) -> Column:
    """Hash the seed columns to a uniform value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*seeds), 11) / float(1 << 53)
