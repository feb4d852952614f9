"""Toxicity scoring with gradient-boosted trees over dense features, calibrated by isotonic regression.

In addition to a fixed list of insults, a lexicon of words and stems is learned from the labels, so the model
supports any language they cover. Training features are computed out-of-fold; otherwise target leakage would
make the trees rely on the lexicon far more than unseen texts justify. Every fifth example of each label is
held out from tree training for calibration. Scoring is a single pass with no shuffle.
"""

import json
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterlake.filesystem import FileSystem
from rosterlake.functions.columns import alias_columns, sum_columns
from rosterlake.llm.batches import (
    iter_slices_by_bytes,
    text_or_empty,
    with_arrow_columns,
)
from rosterlake.llm.toxicity_features import (
    NUM_FOLDS,
    MAX_COUNT_PER_TEXT,
    STRENGTH_THRESHOLDS,
    Lexicon,
    compute_dense_features,
    count_terms,
)
from rosterlake.operators.execution import materialize
from rosterlake.operators.relational import union_all

_GBT_PARAMS = {
    "maxIter": 20,
    "maxDepth": 3,
    "stepSize": 0.2,
    "minInstancesPerNode": 3,
    "seed": 0,
}
_ROWS_PER_TRAINING_TASK = 50_000
# Isotonic calibration has flat regions, so blend in the raw score with this weight to break ties.
_TIE_BREAK_WEIGHT = 0.02


class ToxicityModel(NamedTuple):
    """Model fitted by ``train_toxicity``. If either class had no examples, every text scores ``only_label``."""

    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None
    only_label: float = 0.0


def _sample_labels(labels: DataFrame, rows_per_class: int) -> DataFrame:
    """Sample up to ``rows_per_class`` ids per label by hash, with the inverse sampling rate as ``weight``."""
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
    valid_labels = valid_labels.groupBy("doc_id").agg(
        *alias_columns(label="int(bool_or(boolean(toxic)))")
    )
    class_counts = dict(valid_labels.groupBy("label").count().collect())
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(2**40)) / 2**40
    return union_all(
        # Pre-filter to about twice the sample size so that the limit never collects a large table.
        valid_labels.filter(
            (F.col("label") == label)
            & (sample_key * class_counts.get(label, 0) < 2 * rows_per_class)
        )
        .orderBy(sample_key, "doc_id")
        .limit(rows_per_class)
        .withColumn(
            "weight", F.lit(max(1.0, class_counts.get(label, 0) / rows_per_class))
        )
        for label in (0, 1)
    )


def _build_lexicon(selected_terms: DataFrame) -> Lexicon:
    rows = selected_terms.collect()
    strengths = np.array([row.strengths for row in rows], np.float32).reshape(
        -1, NUM_FOLDS + 1
    )
    return Lexicon(pa.array([row.term for row in rows], pa.string()), strengths.T)


def _learn_lexicon(
    examples: DataFrame, byte_counts: dict[tuple[int, int], int]
) -> Lexicon:
    """Learn the terms strongly overrepresented in toxic texts. ``byte_counts`` has the text size per (label, fold)."""
    count_columns = {
        (label, fold): f"count_{label}_{fold}"
        for label in (0, 1)
        for fold in range(NUM_FOLDS)
    }

    def count_batch_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in iter_slices_by_bytes(batch["text"])
        ):
            for columns in count_terms(
                chunk["text"], chunk["group"].to_numpy(), len(count_columns)
            ):
                yield pa.record_batch(columns, ["term", *count_columns.values()])

    def compute_strength(held_out_fold: int) -> Column:
        folds = [fold for fold in range(NUM_FOLDS) if fold != held_out_fold]
        clean_count, toxic_count = (
            F.expr(" + ".join(count_columns[label, fold] for fold in folds))
            for label in (0, 1)
        )
        clean_bytes, toxic_bytes = (
            1 + sum(byte_counts.get((label, fold), 0) for fold in folds)
            for label in (0, 1)
        )
        odds_ratio = (
            toxic_count
            / (clean_count + MAX_COUNT_PER_TEXT / 2)
            * (clean_bytes / toxic_bytes)
        )
        return F.when(toxic_count > MAX_COUNT_PER_TEXT, F.ln(odds_ratio)).otherwise(0.0)

    return _build_lexicon(
        examples.select("text", *alias_columns(group=f"label * {NUM_FOLDS} + fold"))
        .mapInArrow(
            count_batch_terms,
            ", ".join(
                ["term string", *(f"{name} long" for name in count_columns.values())]
            ),
        )
        .groupBy("term")
        .agg(*sum_columns(count_columns.values()))
        .select(
            "term",
            F.array(*map(compute_strength, range(NUM_FOLDS + 1))).alias("strengths"),
        )
        .filter(F.array_max("strengths") >= STRENGTH_THRESHOLDS[0])
    )


def _with_features(df: DataFrame, lexicon: Lexicon, fold: Column) -> DataFrame:
    def compute_features(texts: pa.Array, folds: pa.Array) -> list[pa.Array]:
        matrix = np.column_stack(
            list(compute_dense_features(texts, lexicon, folds.to_numpy()).values())
        )
        return [pa.FixedSizeListArray.from_arrays(matrix.ravel(), matrix.shape[1])]

    featurized = with_arrow_columns(
        df, "features array<double>", compute_features, text_or_empty(), fold
    )
    return featurized.withColumn("features", array_to_vector("features"))


def _with_raw_score(df: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    return trees.transform(df).withColumn(
        "raw_score", vector_to_array("probability")[1]
    )


def train_toxicity(
    docs: DataFrame, labels: DataFrame, *, rows_per_class: int = 10_000
) -> ToxicityModel:
    """Train a model on the ``docs`` whose ``doc_id`` has a non-null ``toxic`` value in ``labels``.

    Up to ``rows_per_class`` ids are sampled per class and reweighted to the original class distribution.
    This also bounds the broadcast labels and the texts used to learn the lexicon. Texts are deduplicated
    within each class, and an id with conflicting labels is treated as toxic. The first example of each class
    is used for both training and calibration, so both see every class even with very few examples.
    """
    examples = materialize(
        docs.select("doc_id", "text")
        .join(F.broadcast(_sample_labels(labels, rows_per_class)), "doc_id")
        .select("label", "weight", text_or_empty().alias("text"))
        .distinct()
        .withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(NUM_FOLDS)))
    )
    totals = (
        examples.groupBy("label", "fold").agg(F.sum(F.octet_length("text"))).collect()
    )
    byte_counts = {(label, fold): size for label, fold, size in totals}
    classes = {label for label, _ in byte_counts}
    if len(classes) < 2:
        return ToxicityModel(only_label=float(1 in classes))

    lexicon = _learn_lexicon(examples, byte_counts)
    num_partitions = 2 * rows_per_class // _ROWS_PER_TRAINING_TASK + 1
    featurized = (
        _with_features(examples, lexicon, F.col("fold"))
        .withColumn("draw", F.xxhash64("text"))
        .drop("text")
    )
    row_index = F.row_number().over(Window.partitionBy("label").orderBy("draw")) - 1
    features = materialize(featurized.withColumn("number", row_index)).coalesce(
        num_partitions
    )
    is_calibration = F.col("number") % NUM_FOLDS == 0
    trees = GBTClassifier(weightCol="weight", **_GBT_PARAMS).fit(
        features.filter(~is_calibration | (F.col("number") == 0))
    )
    isotonic = IsotonicRegression(
        featuresCol="raw_score", weightCol="weight", predictionCol="calibrated"
    )
    return ToxicityModel(
        lexicon,
        trees,
        isotonic.fit(_with_raw_score(features.filter(is_calibration), trees)),
    )


def save_toxicity_model(spark: SparkSession, model: ToxicityModel, folder: str) -> None:
    """Save a model for scoring unlabelled corpora later. ``folder`` must not already exist.

    The manifest is written last, so a partially saved model cannot be loaded.
    """
    if model.trees is not None:
        terms = list(
            zip(model.lexicon.terms.to_pylist(), model.lexicon.strengths.T.tolist())
        )
        spark.createDataFrame(
            terms, "term string, strengths array<float>"
        ).write.parquet(f"{folder}/lexicon")
        model.trees.save(f"{folder}/trees")
        model.calibration.save(f"{folder}/calibration")
    parts = [
        name
        for name in ("lexicon", "trees", "calibration")
        if getattr(model, name) is not None
    ]
    manifest = json.dumps({"parts": parts, "only_label": model.only_label})
    FileSystem(spark, folder).create_text(f"{folder}/contents.json", manifest)


def load_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Load a model saved by ``save_toxicity_model``."""
    manifest = json.loads(
        FileSystem(spark, folder).read_text(f"{folder}/contents.json")
    )
    readers = {
        "lexicon": lambda path: _build_lexicon(spark.read.parquet(path)),
        "trees": GBTClassificationModel.load,
        "calibration": IsotonicRegressionModel.load,
    }
    parts = {name: readers[name](f"{folder}/{name}") for name in manifest["parts"]}
    return ToxicityModel(**parts, only_label=manifest["only_label"])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column with the probability, from 0 to 1, that the full text would be labelled toxic.

    Only ``text`` is read, so identical texts get the same score, and nulls in other columns and duplicate
    rows are allowed. Null texts are scored as empty strings. An existing ``score`` column is overwritten,
    and empty input produces empty output.
    """
    if model.trees is None:
        return docs.withColumn("score", F.lit(model.only_label))
    rows = docs.drop("score").select("text", F.struct("*").alias("row"))
    scored = _with_raw_score(
        _with_features(rows, model.lexicon, F.lit(NUM_FOLDS)), model.trees
    )
    score_expr = f"calibrated + {_TIE_BREAK_WEIGHT}D * (raw_score - calibrated)"
    return model.calibration.transform(scored).select(
        "row.*", *alias_columns(score=score_expr)
    )
