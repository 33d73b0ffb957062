"""Score texts with a word n-gram model whose counts are stored in a log-frequency Bloom filter.

All n-grams in the training texts are counted, without pruning. Each hash bucket builds its own
block of the filter, using a little over one byte per n-gram. The filter is broadcast to workers,
which look up the counts of each token's n-grams. If it is too large to broadcast, the lookups are
shuffled to its blocks instead, with the same result. Rows with pending lookups are staged in
compressed batches ("parcels"). Keys are deduplicated per batch, and batches are run in rounds.

Tokens are ASCII-lowercased words followed by an end token, and are identified by 63-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from crawlframe.llm.core.arrays import (
    GOLDEN_GAMMA,
    HashCountTable,
    lengths_to_offsets,
    column,
    to_list_array,
    flatten_list_array,
    mix,
    segment_sums,
    count_unique,
)
from crawlframe.llm.core.bloom import LogFrequencyFilter, build_block, expected_counts
from crawlframe.llm.core.buckets import (
    KEY_COUNT_DTYPE,
    PACKED_SCHEMA,
    Buckets,
    assign_buckets,
    concat_into_blocks,
    build_records,
    sum_counts,
    unpack,
)
from crawlframe.llm.core.sharing import share
from crawlframe.llm.core.staging import stage, staged
from crawlframe.llm.core.texts import (
    to_binary_array,
    flatten_bytes,
    slice_batches,
    iter_text_slices,
    split_words,
    total_bytes,
)
from crawlframe.session import configured
from crawlframe.settings import ConfigError

# The lowest bit of a key is 1 for unigrams and 0 for higher-order n-grams.
_END_TOKEN = np.uint64(GOLDEN_GAMMA | 1)
_TEXT_BYTES_PER_TOKEN = 6
_LOOKUP_DTYPE = np.dtype([("value", "u8"), ("parcel", "u8"), ("place", "u4")])
# A lookup result has the filter level in its low bits and, for unigrams, the exact count above.
_LEVEL_BITS = 8

_PARCEL_BYTES = 4 << 20
_BATCH_SCHEMA = "content binary, text_bytes long, questions long"
# Size each round's lookups to about this fraction of the text size, unless they fill few buckets.
_LOOKUP_ROUND_FRACTION = 0.5
_MIN_BUCKETS_PER_ROUND = 16

_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, log_counts double, score double"
)


@dataclass(frozen=True)
class NgramModel:
    """An n-gram model fitted on `tokens` training tokens, of which `vocabulary` are distinct.

    `blocks` has one row per non-empty bucket, holding its filter `block` and the exact `counts` of
    its unigrams (`words`), which are used for the unigram baseline.
    """

    order: int
    buckets: int
    blocks: DataFrame
    tokens: int
    vocabulary: int


def fit_ngram_model(
    docs: DataFrame, order: int = 2, bits_per_entry: int = 10
) -> NgramModel:
    """Fit a model by counting the n-grams of up to `order` tokens in the `text` column.

    Every row is counted, null text is treated as empty, and empty input gives an empty model. With
    `bits_per_entry=10`, about 2% of lookups overestimate the frequency level.
    """
    if order < 1 or bits_per_entry < 4:
        raise ConfigError("the order must be at least 1 and bits_per_entry at least 4")
    estimated_ngrams = order * total_bytes(docs) / _TEXT_BYTES_PER_TOKEN
    buckets = Buckets.for_bytes(
        docs.sparkSession, estimated_ngrams * KEY_COUNT_DTYPE.itemsize / 2
    )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = (
            _ngram_keys(batch["text"], order)[0].ravel()
            for batch in slice_batches(batches)
        )
        for block in concat_into_blocks(keys):
            yield buckets.send_counts(block)

    def build_filter_block(
        bucket: int, records: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        keys, counts = sum_counts(records)
        is_unigram = keys & 1 == 1
        yield pa.record_batch(
            {
                "bucket": [bucket],
                "block": [build_block(keys, counts, bits_per_entry)],
                "words": to_list_array(
                    keys[is_unigram].view(np.int64), [is_unigram.sum()]
                ),
                "counts": to_list_array(counts[is_unigram], [is_unigram.sum()]),
            }
        )

    schema = "bucket long, block binary, words array<long>, counts array<long>"
    blocks = stage(
        buckets.each(
            docs.select("text").mapInArrow(count_ngrams, PACKED_SCHEMA),
            KEY_COUNT_DTYPE,
            build_filter_block,
            schema,
        )
    )
    counts = blocks.select(explode("counts").alias("count"))
    num_tokens, vocab_size = counts.agg(F.sum("count"), count("*")).first()
    return NgramModel(order, buckets.count, blocks, num_tokens or 0, vocab_size)


@staged
def score_texts(
    docs: DataFrame,
    model: NgramModel,
    prior_weight: float = 200.0,
    max_broadcast_bytes: int = 256 << 20,
    max_broadcast_words: int = 1 << 22,
) -> DataFrame:
    """Compute `score`, the log10 probability of the text, for each (doc_id, text) row.

    The probability of token w given context h is (c(h w) + k p) / (c(h) + k), where p is its
    probability given a context one token shorter and k is `prior_weight`. Unigrams use add-one
    smoothing. `base_score` is the unigram score from exact counts, `n_tokens` is the token count,
    `n_known` is the number of in-vocabulary tokens, and `perplexity` is per token.

    Every row is scored regardless of doc_id, and null text is a single end token. Other columns are
    ignored, and empty input gives empty output. The two broadcast limits do not affect the result.
    """
    if prior_weight <= 0:
        raise ConfigError("prior_weight must be positive")
    smoothing = _Smoothing(model.order, model.tokens, model.vocabulary, prior_weight)
    texts = docs.select(col("doc_id").cast("long"), "text")
    if (bloom := _broadcast_filter(model, max_broadcast_bytes)) is None:
        scores = _score_by_shuffle(texts, model, smoothing)
    else:
        frequent_words = _broadcast_frequent_words(model, max_broadcast_words)
        scores = _score_by_broadcast(texts, model, smoothing, frequent_words, bloom)
    log_total = math.log10(model.tokens + model.vocabulary + 1)
    return scores.select(
        "doc_id",
        "n_tokens",
        "n_known",
        (col("log_counts") - col("n_tokens") * log_total).alias("base_score"),
        "score",
        F.pow(10.0, -col("score") / col("n_tokens")).alias("perplexity"),
    )


def _lag_values(
    values: np.ndarray, lengths: np.ndarray, fill_values: np.ndarray
) -> np.ndarray:
    """Return the previous token's value for each token, or `fill_values` at the start of a text."""
    lagged = np.roll(values, 1)
    lagged[lengths_to_offsets(lengths)[:-1]] = fill_values
    return lagged


def _ngram_keys(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys of the 1- to n-grams ending at each token, and the token count per text.

    The end token is also the context of a text's first token, since both occur once per text.
    """
    words = split_words(texts)
    lengths = words.counts + 1
    keys = [
        np.insert(words.hashes() | 1, lengths_to_offsets(words.counts)[1:], _END_TOKEN)
    ]
    for n in range(2, order + 1):
        keys.append(
            mix(
                (_lag_values(keys[-1], lengths, _END_TOKEN) + n) * GOLDEN_GAMMA
                + keys[0]
            )
            << 1
        )
    return np.stack(keys, axis=1), lengths


@dataclass(frozen=True)
class _Smoothing:
    order: int
    tokens: int
    vocabulary: int
    prior_weight: float

    def log_probabilities(self, levels: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute each text's log10 probability from the filter levels of its `_ngram_keys`."""
        counts = np.minimum(expected_counts(levels[:, 0]), self.tokens)
        end_token_counts = counts[lengths_to_offsets(lengths)[1:] - 1]
        probability = (counts + 1) / (self.tokens + self.vocabulary + 1)
        for context_len in range(1, self.order):
            context_counts = _lag_values(counts, lengths, end_token_counts)
            # An n-gram is never more frequent than its parts; this cap fixes most false positives.
            counts = np.minimum(
                expected_counts(levels[:, context_len]),
                np.minimum(counts, context_counts),
            )
            probability = (counts + self.prior_weight * probability) / (
                context_counts + self.prior_weight
            )
        return segment_sums(np.log10(probability), lengths)


def _unigram_sums(counts: np.ndarray, lengths: np.ndarray) -> dict[str, np.ndarray]:
    n_known = segment_sums(counts > 0, lengths)
    log_counts = segment_sums(np.log10(counts + 1), lengths)
    return {"n_known": n_known, "log_counts": log_counts}


def _score_by_broadcast(
    texts: DataFrame,
    model: NgramModel,
    smoothing: _Smoothing,
    frequent_words: Broadcast,
    bloom: Broadcast,
) -> DataFrame:
    """Score texts map-side. Only rare-word count lookups are shuffled to the model's blocks."""

    def get_rare_word_keys(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        data, byte_lengths = flatten_bytes(table["rare_words"].combine_chunks())
        return data.view(np.uint64), byte_lengths // 8

    def score_and_serialize(batch: pa.RecordBatch) -> pa.RecordBatch:
        scored = pa.Table.from_batches(
            _score_slice(chunk, smoothing, frequent_words.value, bloom.value)
            for chunk in slice_batches([batch])
        )
        return _serialize_batch(
            scored, batch["text"].nbytes, len(get_rare_word_keys(scored)[0])
        )

    def finalize_scores(
        table: pa.Table, lookup_results: np.ndarray, lengths: np.ndarray
    ) -> dict:
        rare_sums = _unigram_sums(lookup_results >> _LEVEL_BITS, lengths)
        sums = {
            name: column(table, name) + values for name, values in rare_sums.items()
        }
        return {"n_tokens": table["n_tokens"], **sums, "score": table["score"]}

    staged_batches = _stage_batches(texts, score_and_serialize)
    frequent_words.destroy()
    bloom.destroy()
    return _score_batches(staged_batches, model, get_rare_word_keys, finalize_scores)


def _score_slice(
    batch: pa.RecordBatch,
    smoothing: _Smoothing,
    frequent_words: HashCountTable,
    bloom: LogFrequencyFilter,
) -> pa.RecordBatch:
    """Compute partial scores from the broadcast data and list the rare-word keys to look up."""
    keys, lengths = _ngram_keys(batch["text"], smoothing.order)
    unique_words, inverse = np.unique(keys[:, 0], return_inverse=True)
    counts = frequent_words[unique_words][inverse]
    higher_order_levels = bloom.levels(keys[:, 1:].ravel()).reshape(
        len(keys), smoothing.order - 1
    )
    levels = np.column_stack([bloom.levels(unique_words)[inverse], higher_order_levels])
    is_rare = (counts == 0) & (levels[:, 0] > 0)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_tokens": lengths,
            **_unigram_sums(counts, lengths),
            "score": smoothing.log_probabilities(levels, lengths),
            "rare_words": to_binary_array(
                keys[is_rare, 0], segment_sums(is_rare, lengths)
            ),
        }
    )


def _score_by_shuffle(
    texts: DataFrame, model: NgramModel, smoothing: _Smoothing
) -> DataFrame:
    """Score texts without a broadcast. Keys are larger than the texts, so they are never staged."""
    order = smoothing.order

    def compute_ngram_keys(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        keys, lengths = zip(
            *(
                _ngram_keys(chunk["text"], order)
                for chunk in slice_batches(table.to_batches())
            )
        )
        return np.concatenate(keys), np.concatenate(lengths)

    def serialize(batch: pa.RecordBatch) -> pa.RecordBatch:
        text_bytes = batch["text"].nbytes
        return _serialize_batch(
            batch, text_bytes, order * text_bytes // _TEXT_BYTES_PER_TOKEN // 2
        )

    def finalize_scores(
        _: pa.Table, lookup_results: np.ndarray, lengths: np.ndarray
    ) -> dict:
        score = smoothing.log_probabilities(
            lookup_results & (1 << _LEVEL_BITS) - 1, lengths
        )
        sums = _unigram_sums(lookup_results[:, 0] >> _LEVEL_BITS, lengths)
        return {"n_tokens": lengths, **sums, "score": score}

    return _score_batches(
        _stage_batches(texts, serialize), model, compute_ngram_keys, finalize_scores
    )


def _broadcast_frequent_words(model: NgramModel, limit: int) -> Broadcast:
    """Broadcast exact counts of words with relative frequency >= 1/limit (at most `limit` words)."""
    words = model.blocks.select(inline(arrays_zip("words", "counts")))
    words = words.filter(col("counts") >= model.tokens / limit).toArrow()
    table = HashCountTable(column(words, "words"), column(words, "counts"))
    return share(model.blocks.sparkSession, table)


def _broadcast_filter(model: NgramModel, max_bytes: int) -> Broadcast | None:
    """Broadcast the full Bloom filter, or return None if it is larger than `max_bytes`."""
    if total_bytes(model.blocks, "block") + 8 * model.buckets > max_bytes:
        return None
    block_sizes = dict(model.blocks.select("bucket", octet_length("block")).collect())
    bloom = LogFrequencyFilter(
        [block_sizes.get(bucket, 0) for bucket in range(model.buckets)]
    )
    for bucket, block in model.blocks.select("bucket", "block").toLocalIterator(True):
        bloom.fill(bucket, block)
    return share(model.blocks.sparkSession, bloom)


def _serialize_batch(
    batch: pa.Table | pa.RecordBatch, text_bytes: int, questions: int
) -> pa.RecordBatch:
    """Serialize a batch to one compressed row, with its text size and estimated lookup count."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write(batch)
    content = sink.getvalue().to_pybytes()
    return pa.record_batch(
        {"content": [content], "text_bytes": [text_bytes], "questions": [questions]}
    )


def _deserialize_batches(
    parcels: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[np.uint64, pa.Table]]:
    for batch_id, content in zip(
        column(parcels, "parcel").view(np.uint64), parcels["content"]
    ):
        yield batch_id, pa.ipc.open_stream(content.as_buffer()).read_all()


def _stage_batches(
    texts: DataFrame, serialize: Callable[[pa.RecordBatch], pa.RecordBatch]
) -> DataFrame:
    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                serialize(batch[span])
                for span in iter_text_slices(batch["text"], _PARCEL_BYTES, len(batch))
            )

    # Hashing a single long is a bijection, so batch IDs are unique and uniformly distributed.
    batch_id = xxhash64(monotonically_increasing_id())
    with configured(texts.sparkSession, {"parquet.page.size.row.check.min": 1}):
        return stage(
            texts.mapInArrow(serialize_partition, _BATCH_SCHEMA).withColumn(
                "parcel", batch_id
            )
        )


def _lookup_keys(block: pa.Table, keys: np.ndarray) -> np.ndarray:
    bits = block["block"][0].as_py()
    bloom = LogFrequencyFilter([len(bits)])
    bloom.fill(0, bits)
    counts = HashCountTable(
        flatten_list_array(block["words"])[0], flatten_list_array(block["counts"])[0]
    )[keys]
    return counts << _LEVEL_BITS | bloom.levels(keys)


def _score_batches(
    parcels: DataFrame,
    model: NgramModel,
    keys_of: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
    finish: Callable[[pa.Table, np.ndarray, np.ndarray], dict],
) -> DataFrame:
    """Look up each staged batch's keys in the model's blocks and return `_SCORES_SCHEMA` rows.

    `keys_of` returns a batch's keys and the key count per row. `finish` receives the rows, the
    lookup results in the same shape as the keys, and those counts. Lookups run in rounds, each of
    which releases its shuffle data before the next.
    """
    spark = parcels.sparkSession
    text_bytes, num_lookups = parcels.agg(
        F.sum("text_bytes"), F.sum("questions")
    ).first()
    lookup_bytes = (num_lookups or 0) * _LOOKUP_DTYPE.itemsize
    max_rounds = Buckets.for_bytes(spark, lookup_bytes).count // _MIN_BUCKETS_PER_ROUND
    num_rounds = max(
        min(
            math.ceil(lookup_bytes / (text_bytes or 1) / _LOOKUP_ROUND_FRACTION),
            max_rounds,
        ),
        1,
    )
    run_round = partial(
        _run_lookup_round,
        model,
        Buckets.for_bytes(spark, lookup_bytes / num_rounds),
        keys_of,
        finish,
    )
    round_id = pmod("parcel", lit(num_rounds))
    # Each staged row holds megabytes, so avoid reading thousands of them at once.
    with configured(spark, {"spark.sql.parquet.columnarReaderBatchSize": 8}):
        round_scores = [
            stage(run_round(parcels.filter(round_id == i))) for i in range(num_rounds)
        ]
    return reduce(DataFrame.unionByName, round_scores)


def _run_lookup_round(
    model: NgramModel,
    back: Buckets,
    keys_of: Callable,
    finish: Callable,
    parcels: DataFrame,
) -> DataFrame:
    """Shuffle each batch's distinct keys to the model's blocks, then score it from the responses."""
    num_blocks = model.buckets
    # If a block would get more lookups than fit in a task, replicate it and salt by batch ID.
    num_replicas = math.ceil(back.count / num_blocks)
    request_buckets = replace(back, count=num_blocks * num_replicas)

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_id, table in (
            decoded for batch in batches for decoded in _deserialize_batches(batch)
        ):
            keys = count_unique(keys_of(table)[0].ravel())[0]
            records = build_records(
                _LOOKUP_DTYPE, value=keys, parcel=batch_id, place=np.arange(len(keys))
            )
            yield request_buckets.send(
                records,
                assign_buckets(keys, num_blocks) * num_replicas
                + assign_buckets(batch_id, num_replicas),
            )

    def resolve_requests(questions: pa.Table, block: pa.Table) -> pa.Table:
        records = unpack(questions.to_batches(), _LOOKUP_DTYPE)
        records["value"] = (
            _lookup_keys(block, records["value"].copy()) if len(block) else 0
        )
        return pa.table(back.spread(records, records["parcel"]))

    def score_bucket(bucket_responses: pa.Table, bucket_batches: pa.Table) -> pa.Table:
        records = unpack(bucket_responses.to_batches(), _LOOKUP_DTYPE)
        scored = []
        for batch_id, table in _deserialize_batches(bucket_batches):
            keys, lengths = keys_of(table)
            unique_keys, inverse = np.unique(keys.ravel(), return_inverse=True)
            batch_records = records[records["parcel"] == batch_id]
            values = np.empty(len(unique_keys), np.int64)
            values[batch_records["place"]] = batch_records["value"]
            scores = finish(table, values[inverse].reshape(keys.shape), lengths)
            scored.append(pa.table({"doc_id": table["doc_id"], **scores}))
        return pa.concat_tables(scored)

    parcels = parcels.select("parcel", "content")
    first_replica = col("bucket") * num_replicas
    replicated_blocks = model.blocks.withColumn(
        "bucket", explode(sequence(first_replica, first_replica + num_replicas - 1))
    )
    requests = request_buckets.relayed(
        parcels.mapInArrow(emit_requests, PACKED_SCHEMA)
    ).groupBy("bucket")
    responses = requests.cogroup(replicated_blocks.groupBy("bucket")).applyInArrow(
        resolve_requests, PACKED_SCHEMA
    )
    # Must match `assign_buckets`, which partitions the responses.
    response_bucket = shiftright(shiftrightunsigned("parcel", 32) * back.count, 32)
    pending_batches = parcels.withColumn("bucket", response_bucket).groupBy("bucket")
    return (
        back.relayed(responses)
        .groupBy("bucket")
        .cogroup(pending_batches)
        .applyInArrow(score_bucket, _SCORES_SCHEMA)
    )
