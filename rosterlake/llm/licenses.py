"""Detect each file's license from its own notice, falling back to the nearest ancestor license file.

Notices and license files are matched to templates by cosine similarity of TF-IDF vectors over unigrams
and bigrams. Vectors are stored as sparse rows and joined through an inverted index of the templates.
Passages are deduplicated, so each is scored once however many files contain it. Directories then inherit
licenses through a join on ancestor paths. The implementation uses only native Spark expressions.

A single rare word, such as the German "mit", can give a short line a high similarity. A match therefore
also requires more than half of the template's *anchors*: its bigrams, or its only word. This lets the scan
prefilter ordinary prose with no false negatives, so only candidate notices are materialized or shuffled.
"""

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterlake.functions.columns import alias_columns
from rosterlake.llm.license_templates import TEMPLATES
from rosterlake.operators.execution import materialize
from rosterlake.operators.relational import skewed_join

UNKNOWN_LICENSE = "NOASSERTION"

_LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)(un)?(licen[cs]e|copying)([-_][^/]*|\.(txt|md|rst|lesser))?$"
)
# Matches a line containing only whitespace and comment markers.
_PARAGRAPH_BREAK_PATTERN = r"\n[ \t\r#*/;%-]*\n"


def _words(text: Column) -> Column:
    normalised = F.replace(text, F.lit("licenc"), F.lit("licens"))
    return F.regexp_extract_all(normalised, F.lit("[a-z]+|[0-9]+([.][0-9]+)?"), 0)


def _unigrams_and_bigrams(words: Column) -> Column:
    bigrams = F.transform(
        words, lambda word, i: F.concat(word, F.lit(" "), F.get(words, i + 1))
    )
    return F.concat(words, F.array_compact(bigrams))


def _select_prefilter_anchors(index: DataFrame) -> dict[str, str]:
    """Select anchors such that every matching passage contains at least one; map each to its most selective word.

    Anchors are dropped greedily, short and common ones first, as long as no template loses more than half of its own.
    """
    entries = index.select(
        "term", "idf", F.expr("filter(postings, posting -> posting.is_anchor)")
    ).collect()
    selectivity = {term: (len(term) * idf, term) for term, idf, _ in entries}
    anchor_keywords, dropped_counts = {}, Counter()
    for term, _, postings in sorted(entries, key=lambda entry: selectivity[entry.term]):
        if all(
            2 * (dropped_counts[posting.template] + 1) <= posting.anchors
            for posting in postings
        ):
            dropped_counts.update(posting.template for posting in postings)
        else:
            anchor_keywords[term] = max(term.split(), key=selectivity.get)
    return anchor_keywords


def _passages(
    text: Column, is_license_file: Column, anchor_keywords: Mapping[str, str]
) -> Column:
    """Extract candidate notice lines and paragraphs from lowercased text, plus the full text of a license file."""

    def has_anchor(passage: Column) -> Column:
        terms = F.transform(F.array(_words(passage)), _unigrams_and_bigrams)[0]
        return F.exists(terms, lambda term: term.isin(*anchor_keywords))

    segments = F.array_union(
        F.split(text, "\n"), F.split(text, _PARAGRAPH_BREAK_PATTERN)
    )
    has_keyword = F.exists(
        _words(text), lambda word: word.isin(*set(anchor_keywords.values()))
    )
    notices = F.when(has_keyword, F.filter(segments, has_anchor)).otherwise(F.array())
    return F.array_union(
        notices, F.array_compact(F.array(F.when(is_license_file, text)))
    )


def _compute_term_frequencies(passages: DataFrame, *keys: str) -> DataFrame:
    """Compute the sublinear term frequency ``tf`` of each unigram and bigram in each ``passage``."""
    return (
        passages.select(*keys, _words(F.col("passage")).alias("words"))
        .select(*keys, F.explode(_unigrams_and_bigrams(F.col("words"))).alias("term"))
        .groupBy(*keys, "term")
        .agg(*alias_columns(tf="1 + ln(count(*))"))
    )


def _build_template_index(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Build an inverted index of the templates, with the ``idf`` and ``postings`` of each ``term``."""
    license_texts = [
        (name, text.lower()) for name, texts in templates.items() for text in texts
    ]
    template_array = F.array(
        *(
            F.struct(F.lit(name).alias("license"), F.lit(text).alias("passage"))
            for name, text in license_texts
        )
    )
    template_rows = spark.range(1, numPartitions=1).select(
        F.posexplode(template_array).alias("template", "listed")
    )
    term_window = Window.partitionBy("term")
    template_window = Window.partitionBy("template")
    licenses_with_term = F.size(F.collect_set("license").over(term_window))
    return (
        _compute_term_frequencies(
            template_rows.select("template", "listed.*"), "template", "license"
        )
        .withColumn("idf", 1 + F.ln(len(templates) / licenses_with_term))
        .withColumn("weight", F.expr("tf * idf"))
        .withColumn(
            "norm", F.sqrt(F.sum(F.expr("weight * weight")).over(template_window))
        )
        .withColumn(
            "is_anchor",
            F.col("term").contains(" ") | (F.count("*").over(template_window) == 1),
        )
        .withColumn("anchors", F.count_if("is_anchor").over(template_window))
        .groupBy("term", "idf")
        .agg(
            *alias_columns(
                postings="collect_list(struct(template, license, weight, norm, is_anchor, anchors))"
            )
        )
    )


def _matches(passages: DataFrame, index: DataFrame, min_cosine: float) -> DataFrame:
    """Return the best template ``match`` per ``passage_key``, requiring ``min_cosine`` and a majority of its anchors.

    The first field of ``match`` ranks matches by weighted term overlap, so a license grant outranks
    the "all rights reserved" line above it.
    """
    # Out-of-vocabulary terms, such as a copyright holder's name, don't distinguish licenses and get the minimum IDF.
    weighted_terms = (
        _compute_term_frequencies(
            passages.distinct().repartition("passage_key"), "passage_key"
        )
        .join(F.broadcast(index), "term", "left")
        .withColumn("own_weight", F.expr("tf * coalesce(idf, 1)"))
        .withColumn(
            "own_norm",
            F.expr(
                "sqrt(sum(own_weight * own_weight) OVER (PARTITION BY passage_key))"
            ),
        )
    )
    return (
        weighted_terms.select(
            "passage_key", "own_weight", "own_norm", F.inline("postings")
        )
        .groupBy("passage_key", "template", "license", "norm", "anchors")
        .agg(
            *alias_columns(
                cosine="round(sum(own_weight * weight / own_norm) / norm, 9)",
                anchored="count_if(is_anchor)",
            )
        )
        .filter((F.col("cosine") >= min_cosine) & F.expr("2 * anchored > anchors"))
        .groupBy("passage_key")
        .agg(*alias_columns(best="max(struct(cosine, license, norm))"))
        .withColumn("shared", F.expr("round(best.cosine * best.norm, 6)"))
        .select(
            "passage_key",
            *alias_columns(match="struct(shared, best.license, best.cosine)"),
        )
    )


def _find_nearest_license_files(files: DataFrame) -> DataFrame:
    """Find the ``nearest`` license file in each ``folder`` or its ancestors, omitting folders that have none."""
    license_files = (
        files.filter("is_license_file")
        .groupBy(F.col("folder").alias("ancestor"))
        .agg(*alias_columns(file="max(struct(match, path))"))
    )
    ancestors = (
        files.select("folder")
        .distinct()
        .withColumn("depth", F.explode(F.expr("sequence(0, size(folder.names))")))
        .withColumn(
            "ancestor",
            F.col("folder").withField("names", F.expr("slice(folder.names, 1, depth)")),
        )
    )
    ancestor_licenses = skewed_join(ancestors, license_files, "ancestor", "inner")
    return ancestor_licenses.groupBy("folder").agg(
        *alias_columns(nearest="max_by(file, depth)")
    )


def scan_licenses(
    files: DataFrame,
    *,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_cosine: float = 0.6,
) -> DataFrame:
    """Detect the license of each file.

    Returns ``doc_id``, ``repository``, ``path``, ``license``, ``basis``, ``cosine`` and ``license_path``.

    The full ``text`` is searched for notices, not just the header. ``basis`` is ``notice`` or
    ``license_file`` if the result comes from the file's own text, ``inherited`` if it comes from the
    file at ``license_path`` in the same or nearest ancestor folder, and otherwise ``none``, with null
    results. A license file that matches no template is ``NOASSERTION`` and shadows those above it.

    Among multiple matches, the highest term overlap wins, with ties going to the alphabetically last
    license. Null text is treated as empty, a null path as being in the repository root, and a null
    repository as a separate repository. Duplicate rows are preserved and ``doc_id`` may be null. Other
    columns are ignored. Empty input yields empty output. The templates, already in driver memory, are broadcast.
    """
    path = F.coalesce("path", F.lit(""))
    folder_names = F.array_remove(F.split(F.regexp_extract(path, "^(.*)/", 1), "/"), "")
    files_with_folder = files.select(
        "doc_id",
        "path",
        *alias_columns(
            folder=F.struct("repository", folder_names.alias("names")),
            is_license_file=path.rlike(_LICENSE_FILE_PATTERN),
        ),
        F.lower("text").alias("text"),
    )
    index = materialize(_build_template_index(files.sparkSession, templates))
    candidate_passages = _passages(
        F.col("text"), F.col("is_license_file"), _select_prefilter_anchors(index)
    )
    files_with_passages = files_with_folder.withColumn(
        "passages", candidate_passages
    ).drop("text")
    files_with_id = materialize(
        files_with_passages.withColumn("number", F.monotonically_increasing_id())
    )

    passages = files_with_id.select("number", F.explode("passages").alias("passage"))
    passages = passages.withColumn("passage_key", F.unhex(F.sha2("passage", 256)))
    matches = _matches(passages.drop("number"), index, min_cosine)
    best_matches = (
        skewed_join(passages, matches, "passage_key", "inner")
        .groupBy("number")
        .agg(*alias_columns(match="max(match)"))
    )
    files_with_match = materialize(
        files_with_id.drop("passages").join(best_matches, "number", "left")
    )

    license_source_sql = (
        "IF(is_license_file OR match IS NOT NULL, struct(match, path), nearest)"
    )
    return (
        skewed_join(
            files_with_match, _find_nearest_license_files(files_with_match), "folder"
        )
        .withColumn("decisive", F.expr(license_source_sql))
        .select(
            "doc_id",
            "folder.repository",
            "path",
            *alias_columns(
                license=f"CASE WHEN decisive IS NOT NULL THEN coalesce(decisive.match.license, '{UNKNOWN_LICENSE}') END",
                basis="""CASE WHEN is_license_file THEN 'license_file' WHEN match IS NOT NULL THEN 'notice'
                    WHEN nearest IS NOT NULL THEN 'inherited' ELSE 'none' END""",
                cosine="decisive.match.cosine",
                license_path="decisive.path",
            ),
        )
    )
