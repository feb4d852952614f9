"""Phrase counting with the MapReduce stripes pattern: one row per prefix, with a counter of its next words.

Each task builds partial stripes from its texts, and Spark sums them element-wise by prefix. The
``OTHER_WORD`` entry counts segment ends and all rare words, so a stripe sums to its prefix's frequency.
Counters are shuffled as strings such as ``of:3 and the:2``, which are half the size of a map.

One pass runs per prefix length, starting from the empty prefix. A phrase cannot be more frequent than its
subphrases, so each pass prunes what the previous pass found to be rare (Apriori pruning). To do so, a
size-bounded bitmap of frequent phrase hashes is broadcast. A hash collision only causes a rare phrase to be
counted unnecessarily. To limit skew, stripes of hot prefixes are sharded by next word and merged per shard.
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rosterlake.functions.columns import alias_columns
from rosterlake.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    iter_slices_by_bytes,
)
from rosterlake.operators.execution import materialize, session_settings
from rosterlake.operators.relational import union_all

OTHER_WORD = ""

_IS_BREAK = np.array(
    [bool(re.match(rb"[.,;:!?\x0A-\x0D]", bytes([byte]))) for byte in range(256)]
)
_IS_WORD_BYTE = ~_IS_BREAK & ~np.isin(np.arange(256), list(b" \t"))

# A phrase hash is seeded with the language hash, then rotated and XORed with each word hash.
_SPARK_SEED = 42
_ROTATION = 13
_PHRASE_HASH = f"""aggregate(split(phrase, ' '), xxhash64(lang), (hash, word) ->
    (shiftleft(hash, {_ROTATION}) | shiftrightunsigned(hash, {64 - _ROTATION})) ^ xxhash64(word))"""
_FILTER_BITS_PER_PHRASE = 64
_SHARDS_PER_PARTITION = 4
_COMBINER_BATCH_BYTES = 10 * 2**20
_STRIPE_KEY = ["lang", "prefix", "shard"]
# Delete each pass's shuffle files once its result is materialized instead of waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class PrefixFilter(NamedTuple):
    """Broadcast state for prefixes of one ``length``: a bitmap of frequent candidates and their shard counts."""

    length: int
    bitmap: np.ndarray
    sharded_hashes: np.ndarray
    shards: np.ndarray
    usual_shards: int = 1

    def may_be_frequent(self, hashes: np.ndarray) -> np.ndarray:
        """Test phrase hashes against the bitmap. False positives are possible, but false negatives are not."""
        bit_indices = (hashes & np.uint64(8 * len(self.bitmap) - 1)).view(np.int64)
        return (
            self.bitmap[bit_indices >> 3] >> (bit_indices & 7).astype(np.uint8) & 1
        ).view(bool)

    def shards_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the number of shards for each prefix's stripe."""
        indices = (
            pc.index_in(hashes, pa.array(self.sharded_hashes)).fill_null(-1).to_numpy()
        )
        return np.append(self.shards, self.usual_shards).astype(np.uint64)[indices]


def _hash_strings(values: pa.DictionaryArray) -> np.ndarray:
    distinct_values = values.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    return np.fromiter(
        map(xxh64_intdigest, distinct_values, repeat(_SPARK_SEED)), np.uint64
    )[values.indices.to_numpy()]


def _words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """Return the lowercased words in order, with each word's segment id and text index.

    Segments are delimited by punctuation, line breaks and text boundaries.
    """
    data, offsets = flatten_bytes(pc.ascii_lower(texts))
    data = np.insert(data, offsets, ord("."))
    is_in_word = _IS_WORD_BYTE[data]
    starts, stops = (
        (np.flatnonzero(is_in_word[1:] != is_in_word[:-1]) + 1).reshape(-1, 2).T
    )
    words = to_binary_array(
        data[is_in_word], lengths_to_offsets(stops - starts)
    ).dictionary_encode()
    segment_ids = np.searchsorted(np.flatnonzero(_IS_BREAK[data]), starts)
    return (
        words,
        segment_ids,
        np.searchsorted(offsets + np.arange(len(offsets)), starts) - 1,
    )


def _find_prefix_occurrences(
    docs: pa.RecordBatch, prefixes: PrefixFilter
) -> tuple[list[np.ndarray], pa.Array, pa.Array]:
    """Return integer-coded columns for each prefix occurrence, plus the language and word dictionaries.

    The columns are the language, each prefix word, the shard and the next word.
    """
    (words, segment_ids, text_indices), langs = (
        _words(docs["text"]),
        docs["lang"].dictionary_encode(),
    )
    length, num_words = prefixes.length, len(words)
    word_ids, word_hashes = (
        np.pad(values, (0, length))
        for values in (words.indices.to_numpy(), _hash_strings(words))
    )
    segment_ids = np.pad(segment_ids, (0, length), constant_values=-1)

    hashes = _hash_strings(langs)[text_indices]
    for position in range(length):
        hashes = (
            hashes << np.uint64(_ROTATION) | hashes >> np.uint64(64 - _ROTATION)
        ) ^ word_hashes[position:][:num_words]
    is_prefix = prefixes.may_be_frequent(hashes) & (
        segment_ids[max(length - 1, 0) :][:num_words] == segment_ids[:num_words]
    )
    starts = np.flatnonzero(is_prefix)
    # The extended phrase can be frequent only if its suffix (without the first word) is also frequent.
    is_extendable = np.append(is_prefix, length == 0)[starts + 1] & (
        segment_ids[starts + length] == segment_ids[starts]
    )
    columns = [
        langs.indices.to_numpy()[text_indices[starts]],
        *(word_ids[starts + position] for position in range(length)),
        (word_hashes[starts + length] % prefixes.shards_of(hashes[starts])).astype(
            np.int32
        ),
        np.where(is_extendable, word_ids[starts + length], len(words.dictionary)),
    ]
    return (
        columns,
        langs.dictionary,
        pa.concat_arrays([words.dictionary.cast("string"), pa.array([OTHER_WORD])]),
    )


def _factorize_rows(columns: list[np.ndarray]) -> np.ndarray:
    """Assign a dense, zero-based code to each distinct row of non-negative integer columns."""
    codes = np.zeros(len(columns[0]), np.int64)
    for column in columns:
        base = int(column.max()) + 1
        codes = (
            codes if (int(codes.max()) + 1) * base < 2**63 else _factorize_rows([codes])
        ) * base + column
    return pa.array(codes).dictionary_encode().indices.to_numpy().astype(np.int64)


def _build_stripes(
    docs: pa.RecordBatch, prefixes: PrefixFilter
) -> Iterator[pa.RecordBatch]:
    (*key_columns, next_word_ids), langs, words = _find_prefix_occurrences(
        docs, prefixes
    )
    if not len(next_word_ids):
        return
    stripe_ids = _factorize_rows(key_columns)
    representative_rows = np.empty(stripe_ids.max() + 1, np.int64)
    representative_rows[stripe_ids] = np.arange(len(stripe_ids))
    lang, *prefix, shard = (column[representative_rows] for column in key_columns)

    entry_keys, counts = np.unique(
        stripe_ids * len(words) + next_word_ids, return_counts=True
    )
    entry_stripe_ids, next_word_ids = np.divmod(entry_keys, len(words))
    count_suffixes = pa.array(counts, mask=counts == 1).cast("string")
    serialized_entries = pc.binary_join_element_wise(
        words.take(next_word_ids), count_suffixes, ":", null_handling="skip"
    )
    counter = pc.binary_join(
        pa.LargeListArray.from_arrays(
            lengths_to_offsets(np.bincount(entry_stripe_ids)), serialized_entries
        ),
        " ",
    )
    prefix = (
        pc.binary_join_element_wise(*map(words.take, prefix), " ")
        if prefix
        else pa.repeat("", len(lang))
    )
    yield pa.record_batch(
        {"lang": langs.take(lang), "prefix": prefix, "shard": shard, "counter": counter}
    )


def _build_partial_stripes(
    prefixes: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_slices_by_bytes(batch["text"], _COMBINER_BATCH_BYTES):
            yield from _build_stripes(batch[row_slice], prefixes.value)


def _merge_stripes(partial_stripes: DataFrame, min_count: int) -> DataFrame:
    """Sum the partial stripes of each prefix shard into a ``total`` and a ``counter`` of frequent next words."""
    frequent_entry_expr = f"if(word != '{OTHER_WORD}', struct(word, count), NULL)"
    return (
        partial_stripes.repartition(*_STRIPE_KEY)
        .select(*_STRIPE_KEY, F.explode(F.split("counter", " ")).alias("entry"))
        .groupBy(*_STRIPE_KEY, F.substring_index("entry", ":", 1).alias("word"))
        .agg(
            *alias_columns(
                count="sum(if(contains(entry, ':'), bigint(substring_index(entry, ':', -1)), 1))"
            )
        )
        .groupBy(
            *_STRIPE_KEY,
            *alias_columns(word=f"if(count >= {min_count}, word, '{OTHER_WORD}')"),
        )
        .agg(F.sum("count").alias("count"))
        .groupBy(*_STRIPE_KEY)
        .agg(
            *alias_columns(
                total="sum(count)",
                counter=f"map_from_entries(collect_list({frequent_entry_expr}))",
            )
        )
    )


def extract_frequent_phrases(stripes: DataFrame) -> DataFrame:
    """Explode stripes into frequent phrases with ``lang``, ``phrase``, ``words`` (phrase length) and ``count``."""
    return stripes.select("*", F.explode("counter").alias("word", "count")).select(
        "lang",
        *alias_columns(
            phrase="concat_ws(' ', nullif(prefix, ''), word)", words="words + 1"
        ),
        "count",
    )


def _build_next_prefix_filter(
    stripes: DataFrame, length: int, max_shards: int, filter_bytes: int
) -> PrefixFilter:
    """Build the next pass's filter from the frequent phrases in ``stripes``. At most ``max_shards`` are sharded."""
    frequent_phrases = extract_frequent_phrases(stripes).select(
        "count", F.expr(_PHRASE_HASH).alias("hash")
    )
    num_phrases, num_occurrences = frequent_phrases.agg(
        F.count("*"), F.coalesce(F.sum("count"), F.lit(0))
    ).first()
    num_blocks = 1 << (
        max(
            min(num_phrases * _FILTER_BITS_PER_PHRASE, filter_bytes * 8) // 64, 1
        ).bit_length()
        - 1
    )
    nonzero_blocks = (
        frequent_phrases.groupBy(
            F.expr(f"shiftrightunsigned(hash, 6) & {num_blocks - 1}").alias("block")
        )
        .agg(*alias_columns(bits="bit_or(shiftleft(1L, int(hash & 63)))"))
        .toArrow()
    )
    bitmap = np.zeros(num_blocks, "<i8")
    bitmap[nonzero_blocks["block"].to_numpy()] = nonzero_blocks["bits"].to_numpy()
    shard_size = num_occurrences // max_shards + 1
    hot_prefixes = frequent_phrases.filter(F.col("count") > shard_size).toArrow()
    hashes = hot_prefixes["hash"].to_numpy().view(np.uint64)
    counts = hot_prefixes["count"].to_numpy()
    return PrefixFilter(length, bitmap.view(np.uint8), hashes, -(-counts // shard_size))


def build_phrase_stripes(
    docs: DataFrame, *, longest: int, min_count: int, filter_bytes: int = 2**24
) -> DataFrame:
    """Build merged stripes for phrases of up to ``longest`` words. ``lang`` and ``text`` must be non-null.

    Each row is one ``shard`` of the stripe for a space-joined ``prefix`` of length ``words``. Its ``counter``
    holds the words that follow the prefix at least ``min_count`` times. Summing ``total`` across shards gives
    the prefix's frequency, or the corpus word count for the empty prefix. Every prefix that occurs at least
    ``min_count`` times is included, and some rarer ones may be. ``filter_bytes`` caps the broadcast bitmap:
    a larger one reduces shuffle on a large corpus but does not affect the counts.
    """
    spark = docs.sparkSession
    max_shards = _SHARDS_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    prefixes = PrefixFilter(
        0,
        np.array([0xFF], np.uint8),
        np.empty(0, np.uint64),
        np.empty(0, np.int64),
        max_shards,
    )
    pass_results = []
    for length in range(longest):
        if pass_results:
            prefixes = _build_next_prefix_filter(
                pass_results[-1], length, max_shards, filter_bytes
            )
        broadcast_prefixes = spark.sparkContext.broadcast(prefixes)
        partial_stripes = docs.select("lang", "text").mapInArrow(
            partial(_build_partial_stripes, broadcast_prefixes),
            "lang string, prefix string, shard int, counter string",
        )
        with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
            pass_results.append(
                materialize(_merge_stripes(partial_stripes, min_count)).withColumn(
                    "words", F.lit(length)
                )
            )
        broadcast_prefixes.unpersist()
    return union_all(pass_results)
