"""Mix the sources of a corpus to target weights using systematic sampling.

Each document's expected number of copies is its source's target / size. These values are summed
cumulatively within the source, starting from a random offset, and a document is sampled once for
each integer its interval crosses. Its copy count is therefore the expected value rounded up or
down. Documents are ordered by size, which keeps each source's sampled word count within one
document of its target.
"""

from __future__ import annotations

import math
import random
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    floor,
    isnull,
    lit,
    sequence,
    size,
    struct,
    xxhash64,
)

from crawlframe.llm.core.ranks import with_rank
from crawlframe.llm.core.staging import stage, staged
from crawlframe.llm.core.texts import extract_words
from crawlframe.settings import ConfigError

# A mix lists its sources, so few are expected. This limit bounds what is collected and broadcast.
MAX_SOURCES = 200_000

Source = str | None


@dataclass(frozen=True)
class MixConfig:
    """Settings for allocating `budget` times the corpus word count across its sources.

    `weights` maps sources to weights, with missing sources defaulting to zero. It may also be a
    function that takes all sources, sorted by code point with null last, and returns their weights.
    Each source is capped at `max_epochs` epochs, and the excess is redistributed to the others by
    weight. `seed` determines the sampling offsets.
    """

    weights: Mapping[Source, float] | Callable[[Sequence[Source]], Sequence[float]]
    budget: float = 1.0
    max_epochs: float = 3.0
    seed: int = 0

    def targets(self, sizes: Mapping[Source, int]) -> dict[Source, Fraction]:
        """Compute the target word count for each source, given the source sizes in words."""
        sources = sorted(sizes, key=lambda source: (source is None, source))
        if callable(self.weights):
            raw_weights = self.weights(sources)
        else:
            raw_weights = [self.weights.get(source, 0) for source in sources]
        if not all(
            0 <= value < math.inf
            for value in (*raw_weights, self.budget, self.max_epochs)
        ):
            raise ConfigError(
                "weights, budget and max_epochs must be finite and not negative"
            )

        weights = {
            source: Fraction(w)
            for source, w in zip(sources, raw_weights, strict=True)
            if w
        }
        targets = dict.fromkeys(sources, Fraction(0))
        remaining_words = Fraction(self.budget) * sum(sizes.values())
        remaining_weight = sum(weights.values())
        # Start with the lowest size-to-weight ratios, since those sources hit the epoch cap first.
        for source in sorted(
            weights, key=lambda source: sizes[source] / weights[source]
        ):
            max_words = Fraction(self.max_epochs) * sizes[source]
            targets[source] = min(
                remaining_words * weights[source] / remaining_weight, max_words
            )
            remaining_words = remaining_words - targets[source]
            remaining_weight = remaining_weight - weights[source]
        return targets


def _fingerprint() -> Column:
    return xxhash64(isnull("source"), "source", isnull("text"), "text")


@staged
def plan_mix(docs: DataFrame, mix: MixConfig) -> DataFrame:
    """Compute the number of `copies` to sample for each (doc_id, text, source) row.

    Also returns the row's `size` in words and `fingerprint`, and its source's `source_size` and
    `target`. Null is treated as a separate source, null text has zero words, and sources with no
    words are not sampled. Duplicate rows and null IDs are handled like any other row. Other columns
    are ignored, empty input gives empty output, and the result does not depend on input order or
    partitioning.
    """
    doc_sizes = stage(
        docs.select(
            "doc_id",
            col("source").cast("string"),
            size(extract_words("text")).cast("long").alias("size"),
            _fingerprint().alias("fingerprint"),
        )
    )
    sources = _build_source_table(doc_sizes, mix)
    joined = doc_sizes.join(
        sources.select("name", "number"), col("source").eqNullSafe(col("name"))
    )
    ranked = with_rank(joined.drop("name"), "number", "size", "fingerprint", "doc_id")

    def count_cumulative_samples(num_docs: Column) -> Column:
        return floor(col("offset") + num_docs * col("fraction"))

    # Add whole epochs separately, so rounding error in a large sum cannot produce an extra copy.
    copies = (
        col("epochs")
        + count_cumulative_samples(col("_rank") + 1)
        - count_cumulative_samples(col("_rank"))
    )
    return ranked.join(sources, "number").select(
        *doc_sizes.columns, "source_size", "target", copies.alias("copies")
    )


def mix_sources(docs: DataFrame, mix: MixConfig) -> DataFrame:
    """Build the mixed corpus by resampling `docs` according to `plan_mix`, keeping all columns.

    Among rows with the same doc_id, source and text, one arbitrary row is used for all copies.
    """
    join_key = struct("doc_id", "fingerprint").alias("key")
    plan = (
        plan_mix(docs, mix)
        .filter("copies > 0")
        .groupBy(join_key)
        .agg(F.sum("copies").alias("copies"))
    )
    join_key = struct("doc_id", _fingerprint().alias("fingerprint")).alias("key")
    sampled = (
        docs.select(join_key, struct("*").alias("row"))
        .join(plan, "key")
        .dropDuplicates(["key"])
    )
    return sampled.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def _build_source_table(doc_sizes: DataFrame, mix: MixConfig) -> DataFrame:
    """Build a broadcast table of each source's size, target, offset, whole and fractional epochs."""
    source_sizes = dict(
        doc_sizes.groupBy("source").agg(F.sum("size")).limit(MAX_SOURCES + 1).collect()
    )
    if len(source_sizes) > MAX_SOURCES:
        raise ConfigError(f"a mix can have at most {MAX_SOURCES} sources")
    rows = []
    for source_id, (source, target) in enumerate(mix.targets(source_sizes).items()):
        epochs, fraction = divmod(target / max(source_sizes[source], 1), 1)
        offset = random.Random(repr((mix.seed, source))).random()
        rows.append(
            (
                source,
                source_id,
                source_sizes[source],
                float(target),
                epochs,
                float(fraction),
                offset,
            )
        )
    fields = {
        "name": pa.string(),
        "number": pa.int64(),
        "source_size": pa.int64(),
        "target": pa.float64(),
        "epochs": pa.int64(),
        "fraction": pa.float64(),
        "offset": pa.float64(),
    }
    table = pa.Table.from_pylist(
        [dict(zip(fields, row)) for row in rows], pa.schema(fields)
    )
    return broadcast(doc_sizes.sparkSession.createDataFrame(table))
