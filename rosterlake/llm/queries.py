"""Queries that run the operators with production settings on a data directory's ``documents`` table.

Reports contain checksums instead of texts and token IDs, so that runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.functions.columns import alias_columns
from rosterlake.llm import (
    bpe,
    collocations,
    edit_copies,
    exact_dedup,
    language,
    packing,
    quality_rules,
    secret_scan,
    sharding,
    simhash,
    token_alignment,
    token_links,
    token_streams,
    toxicity,
)
from rosterlake.llm.quality_measures import BASE_RULES
from rosterlake.llm.settings import (
    OWNERSHIP_COLUMNS,
    PACKING_OPTIONS,
    PHRASES_PER_LANGUAGE,
    NUM_SHARDS,
    DEDUP_KEEP_STRATEGY,
    read_table,
)
from rosterlake.operators.execution import materialize


def _is_in_fold(fold: int, num_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    pieces = packing.pack_documents(
        read_table(spark, data_dir), bpe.Vocabulary.load(), **PACKING_OPTIONS
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token IDs and decoded text."""
    return bpe.encode_and_decode(
        read_table(spark, data_dir), bpe.Vocabulary.load()
    ).select(
        "doc_id",
        *alias_columns(
            n_tokens=f"length(ids) div {bpe.TOKEN_ID_DTYPE.itemsize}",
            ids_sha256="sha2(ids, 256)",
            decoded_sha256="sha2(decoded, 256)",
        ),
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's candidate credentials and their classification, such as live or example."""
    general_kinds = list(secret_scan.GENERAL_PATTERNS)
    kinds = [*secret_scan.PATTERNS, "live", "example", "placeholder", "digest"]

    def build_span(kind: Column, start: Column, end: Column) -> Column:
        return F.struct(
            *alias_columns(
                start=start,
                rank=F.array_position(F.lit(kinds), kind),
                end=end,
                kind=kind,
            )
        )

    def format_spans(spans: Column) -> Column:
        sorted_spans = F.sort_array(F.array_distinct(spans))
        return F.array_join(
            F.transform(
                sorted_spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)
            ),
            ",",
        )

    match_spans = F.transform("secrets", lambda s: build_span(s.kind, s.start, s.end))
    value_spans = F.transform(
        "secrets", lambda s: build_span(s.verdict, s.value_start, s.value_end)
    )
    general_spans = F.filter(match_spans, lambda s: s.kind.isin(general_kinds))
    return secret_scan.scan_secrets(
        read_table(spark, data_dir), **OWNERSHIP_COLUMNS
    ).select(
        "doc_id",
        *alias_columns(
            **{
                f"n_{kind}": f"bigint(size(filter(secrets, s -> s.kind = '{kind}')))"
                for kind in general_kinds
            },
            base_sha256=F.sha2(format_spans(general_spans), 256),
            spans=format_spans(F.concat(match_spans, value_spans)),
            has_live_secret="array_contains(secrets.verdict, 'live')",
            most_owners="array_max(secrets.owners)",
        ),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on 75% of the documents and marking the rest ``held_out``."""
    docs = read_table(spark, data_dir).select(
        "doc_id", "text", "lang", _is_in_fold(2, 4).alias("held_out")
    )
    model = language.train_language_model(docs.filter("NOT held_out"))
    return language.identify_languages(docs, model).drop("text", "lang")


def edit_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, based on relative edit distance."""
    groups = edit_copies.cluster_by_edit_distance(read_table(spark, data_dir))
    return groups.withColumn("fingerprint", F.lower(F.hex("fingerprint")))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    groups = simhash.find_near_duplicates(read_table(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by bytes and co-locating identical texts."""
    text = F.coalesce("text", F.lit(""))
    summaries = read_table(spark, data_dir).select(
        "doc_id",
        *alias_columns(
            group=F.xxhash64(text),
            size=F.octet_length(text) + 1,
            text_crc32=F.crc32(text),
        ),
    )
    # Materialize so that sampling for range partitioning does not scan the texts a second time.
    sharded = sharding.shard_documents(
        materialize(summaries), NUM_SHARDS, group=F.col("group"), size=F.col("size")
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, training on 80% of the labels and marking the rest ``held_out``."""
    held_out = _is_in_fold(0, 5)
    docs = read_table(spark, data_dir).select("doc_id", "text")
    model = toxicity.train_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        *alias_columns(predicted="int(score >= 0.5)"),
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring ASCII case, and the document to keep."""
    return exact_dedup.exact_copies(
        read_table(spark, data_dir), keep=DEDUP_KEEP_STRATEGY
    )


def strongest_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-scoring collocations of two to four words for each language."""
    return collocations.strongest(
        collocations.mine_collocations(read_table(spark, data_dir)),
        PHRASES_PER_LANGUAGE,
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's basic counts, whether it is too short or repetitive, and whether it passes all rules."""
    docs = read_table(spark, data_dir).select("doc_id", "text")
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = quality_rules.apply_quality_rules(
        docs, quality_rules.plan_cascade(docs), report=count_columns
    )
    return evaluated.select(
        "doc_id",
        *count_columns,
        *alias_columns(base_failed=" OR ".join(BASE_RULES.values())),
        "kept",
    )


def tokenizer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score the links by corpus frequency."""
    encoders = token_streams.load_byte_level(), token_streams.load_sentencepiece()
    aligned = token_alignment.align_tokens(
        read_table(spark, data_dir).select("doc_id", "text"), *encoders
    )
    # Packed token IDs are mostly zero bytes, which the default codec compresses poorly.
    aligned = materialize(aligned.drop("text"), compression="zstd")
    return token_links.score_links(aligned, token_links.count_links(aligned))
