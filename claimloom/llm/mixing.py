"""Resample sources to target weights using capped water-filling.

Each source is allocated a share of the word budget proportional to its weight. A source that would be repeated more
than ``max_epochs`` times is capped, and the excess is redistributed by weight until no source exceeds its cap.

If a source's target is 2.4 times its size, every document is emitted twice, and documents are then sampled a third
time in seeded random order until the target is reached. This bounds the error to half a document, which Bernoulli
sampling would not guarantee. To avoid a sort, the sampling threshold is found from histograms of the sampling hashes.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    floor,
    least,
    lit,
    regexp_count,
    shiftrightunsigned,
    spark_partition_id,
    try_divide,
    xxhash64,
)

from claimloom.functions.frames import union_all
from claimloom.functions.money import total
from claimloom.functions.values import translate
from claimloom.llm.documents import doc_id, tie_breaker, text_bytes, wrap_in_struct
from claimloom.operators.ordering import with_row_numbers
from claimloom.operators.skew import SkewAwareJoin
from claimloom.runtime import IterationCheckpointer, materialize

_DRAW_BITS, _HISTOGRAM_BITS = 62, 12
_NAMED, _UNNAMED = "0", "1"


@dataclass(frozen=True)
class MixConfig:
    """Source mixing settings. The output has ``budget`` times the corpus word count, subject to the epoch cap.

    ``weights`` is either a mapping from source to weight (None denotes the null source, and missing sources default
    to 0) or a sequence that is cycled over the sources in code point order, nulls last.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    max_epochs: float = 3
    budget: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.max_epochs, self.budget) < 0:
            raise ValueError(
                "A recipe needs weights, and no weight, cap or budget may be negative."
            )


def count_repetitions(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row's ``doc_id``, ``size`` in words, ``source_size``, ``target`` and ``repetitions``.

    The full text is split into words on ASCII whitespace; a null text has zero words. The null source is treated like
    any other, and a source with no words contributes no documents. The sampling hash depends only on the seed, id and
    text, so results are deterministic. Rows with the same id and text share a hash; if it equals the threshold, only
    as many as the target requires get an extra repetition. Other columns are ignored, and empty input returns no rows.
    """
    sizes = materialize(
        docs.select(doc_id(), _source_key(), _sampling_hash(config), _size())
    )
    return (
        _MixPlan(sizes, config)
        .apply(sizes)
        .select("doc_id", "size", "source_size", "target", "repetitions")
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Repeat each row, with all its columns, the number of times given by :func:`count_repetitions`.

    Ties at the threshold between rows with the same id and text are broken deterministically by the other columns.
    """
    plan = _MixPlan(
        materialize(docs.select(_source_key(), _sampling_hash(config), _size())), config
    )
    with_counts = plan.apply(
        wrap_in_struct(docs, _source_key(), _sampling_hash(config)), tie_breaker()
    )
    return with_counts.selectExpr(
        "row", "explode(array_repeat(0, int(repetitions)))"
    ).select("row.*")


def _source_key() -> Column:
    """Return a non-null source key that sorts the null source last."""
    return coalesce(concat(lit(_NAMED), "source"), lit(_UNNAMED)).alias("source_key")


def _sampling_hash(config: MixConfig) -> Column:
    return shiftrightunsigned(
        xxhash64(lit(config.seed), doc_id(), text_bytes()), 64 - _DRAW_BITS
    ).alias("draw")


def _size() -> Column:
    return (
        regexp_count(coalesce("text", lit("")), lit(r"\S+")).cast("long").alias("size")
    )


class _MixPlan:
    """Per-source sampling plan: the full epoch count and the hash threshold for one extra repetition.

    There may be as many sources as documents, so the plan is never collected to the driver.
    """

    def __init__(self, sizes: DataFrame, config: MixConfig):
        agg_exprs = F.sum("size").alias("source_size"), count("*").alias("documents")
        sources = materialize(sizes.groupBy("source_key").agg(*agg_exprs))
        num_sources, max_documents = sources.agg(count("*"), F.max("documents")).first()
        self._sizes = sizes
        self._by_source = SkewAwareJoin(
            ["source_key"], sources, num_sources, weight="documents"
        )

        targets = _allocate_by_water_filling(
            _with_weights(sources, config.weights), config
        )
        epochs = coalesce(floor(try_divide("target", "source_size")), lit(0)).alias(
            "epochs"
        )
        plan = targets.select("source_key", "source_size", "target", epochs)
        self._plan = plan.selectExpr(
            "*",
            "0L AS low",
            "target - epochs * source_size AS rest",
            "source_size AS words",
        )

        # Each pass narrows the hash range around the threshold; the last pass resolves individual hash values.
        coarse_passes = math.ceil(math.log2(max_documents or 1) / _HISTOGRAM_BITS) - 1
        checkpointer = IterationCheckpointer()
        range_bits = _DRAW_BITS
        for bin_bits in [
            *(
                _DRAW_BITS - _HISTOGRAM_BITS * (step + 1)
                for step in range(coarse_passes)
            ),
            0,
        ]:
            self._plan = checkpointer.materialize(self._narrowed(range_bits, bin_bits))
            range_bits = bin_bits

    def apply(self, df: DataFrame, *tie_breakers: Column) -> DataFrame:
        """Add ``repetitions``. Rows at the threshold are sampled in order while that reduces the gap to the target."""
        joined = self._by_source.join(df, self._plan, spark_partition_id())
        ranked = joined.withColumn("position", lit(1))
        if not self._plan.filter("ties > 1").isEmpty():
            is_tied = expr("draw = low AND ties > 1")
            # Ordering identical rows by input partition lets a heavily duplicated row span several range partitions.
            tied = joined.filter(is_tied).withColumn("split", spark_partition_id())
            ranked = union_all(
                [
                    ranked.filter(~is_tied),
                    with_row_numbers(tied, [*tie_breakers, "split"], ["source_key"]),
                ]
            )
        is_sampled = (
            "draw < low OR draw = low AND rest * ties > (position - 0.5D) * words"
        )
        return ranked.withColumn("repetitions", expr(f"epochs + int({is_sampled})"))

    def _narrowed(self, range_bits: int, bin_bits: int) -> DataFrame:
        """Narrow the plan to the histogram bin that exhausts the remaining word budget (``rest``).

        The bin starts at hash ``low`` and contains ``ties`` rows with a total of ``words`` words.
        """
        bins = (
            self._by_source.join(
                self._sizes,
                self._plan.select("source_key", "low", "rest"),
                spark_partition_id(),
            )
            .filter(f"draw >> {range_bits} = low >> {range_bits}")
            .groupBy(
                "source_key", "rest", expr(f"draw >> {bin_bits} << {bin_bits} AS low")
            )
            .agg(F.sum("size").alias("words"), count("*").alias("ties"))
        )
        preceding_words = F.sum("words").over(
            Window.partitionBy("source_key").orderBy("low")
        ) - col("words")
        threshold_bins = bins.withColumn("rest", col("rest") - preceding_words).filter(
            "rest >= 0 AND rest < words"
        )
        return (
            self._plan.drop("low", "rest", "words", "ties")
            .join(threshold_bins, "source_key", "left")
            .fillna(0)
        )


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        by_key = {
            _UNNAMED if name is None else _NAMED + name: float(weight)
            for name, weight in weights.items()
        }
        return sources.withColumn(
            "weight", coalesce(translate(col("source_key"), by_key), lit(0.0))
        )
    index = (col("position") - 1) % len(weights)
    return with_row_numbers(sources, ["source_key"]).withColumn(
        "weight", lit(list(map(float, weights)))[index]
    )


def _allocate_by_water_filling(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's ``target`` by raising the level (words per unit weight) until no new source hits its cap."""
    sources = materialize(
        sources.withColumn("cap", col("source_size") * float(config.max_epochs))
    )
    level, prev_num_capped = 0.0, -1
    while True:
        is_capped = col("weight") * level > col("cap")
        agg_exprs = (
            count_if(is_capped),
            total("source_size"),
            total("cap", is_capped),
            total("weight", ~is_capped),
        )
        num_capped, total_words, capped_words, uncapped_weight = sources.agg(
            *agg_exprs
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", least(col("weight") * level, "cap"))
        level = max(
            level, (config.budget * total_words - capped_words) / uncapped_weight
        )
        prev_num_capped = num_capped
