"""Language identification using prediction by partial matching (PPM).

Each language has a context tree that counts how often each byte follows each byte context. A byte is
encoded in the longest context in which it was observed. Every longer context costs an escape, weighted
by its number of distinct symbols (method C), and excludes those symbols from shorter contexts. The model
is static, so a text's code length under each language is exact. The language with the shortest code wins.

Training uses a bounded sample of labelled texts per language and pre-aggregates counts in each task before
the shuffle, so the model shipped to every task doesn't grow with the corpus. Scoring needs no shuffle.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterlake.functions.columns import alias_columns
from rosterlake.llm.batches import (
    flatten_bytes,
    reduce_segments,
    iter_slices_by_bytes,
    text_or_empty,
    with_arrow_columns,
)
from rosterlake.llm.ordering import top_n_per_group
from rosterlake.operators.execution import materialize

UNDETERMINED = "und"
ROWS_PER_LANGUAGE = 4000

# An n-gram packs up to seven bytes into one integer, last byte lowest, below a marker bit that encodes its length.
_MAX_NGRAM_LENGTH = 7
_DEFAULT_ORDER = 3
# Padding prepended to each text as the context for its first bytes. This byte never occurs in UTF-8.
_START_MARKER = 0xFF
_BYTES_AT_ONCE = 2**21
_LETTER_PATTERN = r"\p{L}"
# Per-text allowance on top of the bits-per-byte limit, so a name or URL doesn't get a short text rejected.
_SPARE_BITS = 256
_NGRAM_COUNT_SCHEMA = pa.schema(
    {"lang": pa.string(), "gram": pa.int64(), "count": pa.int64()}
)


def _ngram_suffixes(ngrams: np.ndarray, length: int) -> np.ndarray:
    marker = 1 << 8 * length
    return ngrams & (marker - 1) | marker


def _grams(texts: pa.Array, order: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield n-grams of ``order`` + 1 bytes in bounded chunks, with each text's offsets within the chunk."""
    data, offsets = flatten_bytes(texts)
    data = np.insert(data, np.repeat(offsets[:-1], _MAX_NGRAM_LENGTH), _START_MARKER)
    offsets = offsets + _MAX_NGRAM_LENGTH * np.arange(len(offsets))
    for start in range(_MAX_NGRAM_LENGTH, len(data), _BYTES_AT_ONCE):
        chunk_size = min(_BYTES_AT_ONCE, len(data) - start)
        sliding_windows = np.ndarray(
            chunk_size, ">i8", data, start - _MAX_NGRAM_LENGTH, strides=1
        ).astype(np.int64)
        yield pa.array(_ngram_suffixes(sliding_windows, order + 1)), np.clip(
            offsets - start, 0, chunk_size
        )


def _lookup_sorted(
    keys: np.ndarray, values: np.ndarray, wanted: np.ndarray
) -> np.ndarray:
    """Look up ``wanted`` in the sorted ``keys`` and return the matching values, or zero for missing keys."""
    indices = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return values[..., indices] * (keys[indices] == wanted)


class ContextTree:
    """PPM statistics for one language, built from n-gram counts that must include every n-gram's suffixes."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray) -> None:
        sort_indices = np.argsort(ngrams)
        self._grams = ngrams[sort_indices]
        self._counts = counts[sort_indices]
        lengths = np.searchsorted(
            256 ** np.arange(1, _MAX_NGRAM_LENGTH + 1), self._grams, side="right"
        )
        lower_order_counts = _lookup_sorted(
            self._grams, self._counts, _ngram_suffixes(self._grams, lengths - 1)
        )
        self._contexts, starts, num_symbols = np.unique(
            self._grams >> 8, return_index=True, return_counts=True
        )
        totals, lower_order_totals = np.add.reduceat(
            [self._counts, lower_order_counts], starts, axis=1
        )
        self._nodes = np.stack([totals, num_symbols, lower_order_totals])

    def rows(self, lang: str) -> pa.RecordBatch:
        """Return the tree's n-gram counts as a record batch labelled with ``lang``."""
        return pa.record_batch(
            [pa.repeat(lang, len(self._grams)), self._grams, self._counts],
            schema=_NGRAM_COUNT_SCHEMA,
        )

    def code_lengths(self, ngrams: np.ndarray, order: int) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given the preceding ``order`` bytes."""
        bits = np.zeros(len(ngrams))
        pending = np.flatnonzero(ngrams & 0xFF != _START_MARKER)
        excluded_symbols = excluded_count = np.zeros(len(pending), np.int64)
        for length in range(order + 1, 0, -1):
            suffixes = _ngram_suffixes(ngrams[pending], length)
            count = _lookup_sorted(self._grams, self._counts, suffixes)
            total, num_symbols, lower_order_total = _lookup_sorted(
                self._contexts, self._nodes, suffixes >> 8
            )
            # If no symbols remain after exclusion, the escape probability is 1.
            escape_count = np.maximum(num_symbols - excluded_symbols, 1)
            is_escape = count == 0
            bits[pending] += np.log2(
                (total - excluded_count + escape_count)
                / np.where(is_escape, escape_count, count)
            )
            pending = pending[is_escape]
            excluded_symbols = num_symbols[is_escape]
            excluded_count = lower_order_total[is_escape]
        bits[pending] += np.log2(256 - excluded_symbols)
        return bits


class LanguageModel(NamedTuple):
    """Context trees keyed by language in alphabetical order, and their maximum context length."""

    trees: dict[str, ContextTree]
    order: int

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return code lengths in bits, with one row per language and one column per text."""
        bits = np.zeros((len(self.trees), len(texts)))
        for ngrams, offsets in _grams(texts, self.order):
            ngrams = ngrams.dictionary_encode()
            unique_ngrams = ngrams.dictionary.to_numpy()
            indices = ngrams.indices.to_numpy().astype(np.intp)
            for row, tree in zip(bits, self.trees.values()):
                row += reduce_segments(
                    np.add,
                    tree.code_lengths(unique_ngrams, self.order)[indices],
                    offsets,
                )
        return bits


class CrossFittedModel(NamedTuple):
    """Models of the same languages for texts of even and odd byte length, each trained on the opposite fold."""

    for_even: LanguageModel
    for_odd: LanguageModel

    @property
    def trees(self) -> dict[str, ContextTree]:
        """One context tree per language, in alphabetical order."""
        return self.for_even.trees

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return out-of-fold code lengths in bits, with one row per language and one column per text."""
        bits = np.zeros((len(self.trees), len(texts)))
        parities = pc.binary_length(texts).to_numpy() % 2
        for parity, model in enumerate(self):
            bits[:, parities == parity] = model.code_lengths(
                texts.filter(parities == parity)
            )
        return bits


def _sample_training_examples(labelled: DataFrame, rows_per_language: int) -> DataFrame:
    """Sample the distinct texts with the ``rows_per_language`` smallest hashes for each ``lang``."""
    texts = labelled.filter("lang IS NOT NULL").select(
        *alias_columns(lang="string(lang)", text=text_or_empty())
    )
    hashes = texts.select("lang", F.xxhash64("text").alias("draw")).distinct()
    smallest_hashes = top_n_per_group(
        hashes, "lang", ["draw"], rows_per_language, spread_by="draw"
    )
    hash_thresholds = smallest_hashes.groupBy("lang").agg(
        F.max("draw").alias("last_draw")
    )
    sampled = texts.join(F.broadcast(hash_thresholds), "lang").filter(
        "xxhash64(text) <= last_draw"
    )
    return sampled.select("lang", "text").distinct()


def _count_ngrams(examples: DataFrame, order: int) -> DataFrame:
    """Count n-grams of up to ``order`` + 1 bytes for each language."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for ngrams, _ in (
                    chunk
                    for text_slice in iter_slices_by_bytes(texts)
                    for chunk in _grams(texts[text_slice], order)
                ):
                    unique_ngrams, counts = ngrams.value_counts().flatten()
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(counts)),
                            "gram": unique_ngrams,
                            "count": counts,
                        }
                    )

    markers = [1 << 8 * length for length in range(1, order + 2)]
    suffixes = F.array(
        *(F.col("gram").bitwiseAND(marker - 1) + marker for marker in markers)
    )
    return (
        examples.mapInArrow(count_partition, "lang string, gram long, count long")
        .filter(F.col("gram").bitwiseAND(0xFF) != _START_MARKER)
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .withColumn("gram", F.explode(suffixes))
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
    )


def _build_context_trees(pruned_counts: DataFrame) -> dict[str, ContextTree]:
    counts = pruned_counts.select(_NGRAM_COUNT_SCHEMA.names).toArrow()
    trees = {}
    for lang in sorted(counts["lang"].unique().to_pylist()):
        lang_counts = counts.filter(pc.equal(counts["lang"], lang))
        trees[lang] = ContextTree(
            lang_counts["gram"].to_numpy(), lang_counts["count"].to_numpy()
        )
    return trees


def train_language_model(
    labelled: DataFrame,
    *,
    rows_per_language: int = ROWS_PER_LANGUAGE,
    order: int = _DEFAULT_ORDER,
    grams_per_language: int | None = None,
    grams_in_all: int | None = None,
) -> LanguageModel:
    """Train a model on up to ``rows_per_language`` full texts per ``lang``, sampled by hash.

    Rows with a missing ``lang`` or ``text`` are skipped, and duplicate texts count once.

    All n-grams are kept unless a limit is set. With a limit, each tree is pruned to its most frequent n-grams:
    at most ``grams_per_language`` or an equal share of ``grams_in_all``, whichever is smaller. Pruning bounds
    the model shipped to each task but changes code lengths, as pruned n-grams back off to a shorter context.
    """
    if not 0 <= order < _MAX_NGRAM_LENGTH:
        raise ValueError(
            f"order must be from 0 to {_MAX_NGRAM_LENGTH - 1}, not {order}"
        )
    examples = _sample_training_examples(labelled, rows_per_language)
    if grams_per_language is None and grams_in_all is None:
        return LanguageModel(
            _build_context_trees(_count_ngrams(examples, order)), order
        )
    # Bucket counts on a log scale (eight buckets per doubling), so a language has at most a few hundred buckets.
    counts = materialize(_count_ngrams(examples, order)).withColumn(
        "grade", F.floor(8 * F.log2("count"))
    )
    language_quota = (
        None
        if grams_in_all is None
        else grams_in_all // max(counts.select("lang").distinct().count(), 1)
    )
    cumulative_ngrams = F.sum("grams").over(
        Window.partitionBy("lang").orderBy(F.desc("grade"))
    )
    bucket_thresholds = (
        counts.groupBy("lang", "grade")
        .agg(F.count("*").alias("grams"))
        .withColumn("as_frequent", cumulative_ngrams)
        .filter(
            F.col("as_frequent")
            <= min(
                limit
                for limit in (grams_per_language, language_quota)
                if limit is not None
            )
        )
        .groupBy("lang")
        .agg(F.min("grade").alias("least_grade"))
    )
    pruned_counts = counts.join(F.broadcast(bucket_thresholds), "lang").filter(
        "grade >= least_grade"
    )
    return LanguageModel(_build_context_trees(pruned_counts), order)


def save_language_model(spark: SparkSession, model: LanguageModel, folder: str) -> None:
    """Write the model's n-gram counts as Parquet for reuse on other corpora. ``folder`` must not already exist."""
    counts = pa.Table.from_batches(
        [tree.rows(lang) for lang, tree in model.trees.items()], _NGRAM_COUNT_SCHEMA
    )
    spark.createDataFrame(counts).withColumn("order", F.lit(model.order)).write.parquet(
        folder
    )


def load_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Load a model written by ``save_language_model``."""
    counts = spark.read.parquet(folder)
    (order,) = counts.agg(F.max("order")).first()
    return LanguageModel(_build_context_trees(counts), order or 0)


def identify_languages(
    docs: DataFrame, model: LanguageModel | CrossFittedModel
) -> DataFrame:
    """Add the predicted language ``lang_pred``, its probability ``score`` and ``bits_per_byte`` for each full text.

    Only ``text`` is read, so other columns may be null and rows may be duplicated. Ties go to the
    alphabetically first language. If the text is null or has no letters, or the model has no languages,
    the result is ``und`` with score 0 and null ``bits_per_byte``. Existing columns with the output names
    are overwritten and all others are preserved. Empty input yields empty output.
    """
    languages = np.array([*model.trees, UNDETERMINED])

    def predict_batch(texts: pa.Array) -> list:
        if not model.trees:
            return [[value] * len(texts) for value in (UNDETERMINED, 0.0, None)]
        bits = model.code_lengths(texts)
        min_bits = bits.min(axis=0)
        has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        return [
            languages[np.where(has_letter, bits.argmin(axis=0), -1)],
            has_letter / np.exp2(min_bits - bits).sum(axis=0),
            pa.array(
                min_bits / np.maximum(pc.binary_length(texts).to_numpy(), 1),
                mask=~has_letter,
            ),
        ]

    output_schema = "lang_pred string, score double, bits_per_byte double"
    return with_arrow_columns(docs, output_schema, predict_batch, text_or_empty())


def drop_unidentified(
    docs: DataFrame,
    model: LanguageModel,
    *,
    min_score: float = 0.5,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Return the documents whose language is confidently identified, unchanged.

    A document is dropped if it is ``und``, if no language reaches ``min_score``, or if the best language
    needs more than ``max_bits_per_byte`` (by default, worse than uncompressed). If the model has no
    languages, every document that contains a letter is kept.
    """
    if not model.trees:
        return docs.filter(F.col("text").rlike(_LETTER_PATTERN))
    predictions = identify_languages(
        docs.select("text", F.struct("*").alias("row")), model
    )
    is_confident = (F.col("score") >= min_score) & (
        F.col("bits_per_byte") <= max_bits_per_byte
    )
    return predictions.filter(is_confident).select("row.*")


def _train_cross_fitted_model(examples: DataFrame) -> CrossFittedModel:
    even, odd = (
        _build_context_trees(
            _count_ngrams(
                examples.filter(F.octet_length("text") % 2 == parity), _DEFAULT_ORDER
            )
        )
        for parity in (0, 1)
    )
    # A language present in only one fold uses that fold's tree in both models.
    return CrossFittedModel(
        *(
            LanguageModel(dict(sorted(trees.items())), _DEFAULT_ORDER)
            for trees in (even | odd, odd | even)
        )
    )


def relabel_languages(
    docs: DataFrame,
    *,
    rows_per_language: int = ROWS_PER_LANGUAGE,
    min_score: float = 0.5,
) -> DataFrame:
    """Train on the existing labels and return confidently identified documents with ``lang`` set to the prediction.

    To avoid label leakage, each text is scored by a model trained on the other fold. A document is dropped
    if it is ``und``, if no language reaches ``min_score``, or if it is noise: its bits per byte exceed both
    the midpoint between its language's held-out median and 8, and that median plus one.

    A null ``lang`` is filled in. If no labelled text contains a letter, all documents that contain one are
    returned unchanged. Duplicate rows are treated identically and all other columns are preserved. Empty
    input yields empty output.
    """
    examples = materialize(
        _sample_training_examples(
            docs.filter(F.col("text").rlike(_LETTER_PATTERN)), rows_per_language
        )
    )
    model = _train_cross_fitted_model(examples)
    if not model.trees:
        return drop_unidentified(docs, model.for_even)
    medians = (
        identify_languages(examples, model)
        .groupBy("lang")
        .agg(F.median("bits_per_byte"))
        .collect()
    )
    limits = F.create_map(
        *(
            F.lit(value)
            for lang, bits in medians
            for value in (lang, max((bits + 8) / 2, bits + 1))
        )
    )
    limit = limits[F.col("lang_pred")] + F.try_divide(
        F.lit(_SPARE_BITS), F.octet_length("text")
    )
    predictions = identify_languages(
        docs.select("text", F.struct("*").alias("row")), model
    )
    confident_docs = predictions.filter(
        (F.col("score") >= min_score) & (F.col("bits_per_byte") <= limit)
    )
    return confident_docs.select(
        F.col("row").withField("lang", F.col("lang_pred")).alias("row")
    ).select("row.*")
