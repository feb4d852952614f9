"""Collocation mining: find the most strongly associated phrases in each language.

All statistics come from a single ``stripes`` table. A stripe's entries are the candidates that extend its
prefix, its total is the frequency of that prefix as part of a candidate, and its largest entry determines
whether the prefix is subsumed by a longer phrase.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.columns import alias_columns, explode_rows
from rosterlake.llm.batches import text_or_empty
from rosterlake.llm.language import UNDETERMINED
from rosterlake.llm.ordering import top_n_per_group
from rosterlake.llm.stripes import extract_frequent_phrases, build_phrase_stripes
from rosterlake.operators.relational import skewed_join, union_all

# Scores are the Dice coefficient of a phrase's two parts, in parts per million.
_SCORE_SCALE = 1_000_000


def _to_decimal_sql(count_expr: str) -> str:
    """Return SQL that casts a count to decimal so that multiplying it doesn't overflow."""
    return f"CAST({count_expr} AS DECIMAL(20, 0))"


def _drop_subsumed_phrases(stripes: DataFrame, subsumed_percent: int) -> DataFrame:
    """Return the candidates not subsumed by a longer candidate, with their frequency ``a``.

    A phrase is never more frequent than its parts, so only one-word extensions need to be checked.
    """
    candidates = extract_frequent_phrases(stripes).filter("words > 1")
    count_dfs = [
        candidates.selectExpr("lang", "phrase", "count AS a"),
        stripes.filter("words > 1").selectExpr(
            "lang", "prefix AS phrase", "array_max(map_values(counter)) AS longer"
        ),
        candidates.filter("words > 2").selectExpr(
            "lang",
            "substring_index(phrase, ' ', 1 - words) AS phrase",
            "count AS longer",
        ),
    ]
    return (
        union_all(count_dfs)
        .groupBy("lang", "phrase")
        .agg(*alias_columns(a="max(a)", longer="max(longer)"))
        .filter(
            f"a IS NOT NULL AND (100 * {_to_decimal_sql('longer')} >= {subsumed_percent} * {_to_decimal_sql('a')}) IS NOT TRUE"
        )
        .drop("longer")
    )


def _with_min_split_score(candidates: DataFrame, stripes: DataFrame) -> DataFrame:
    """Add ``l``, ``r`` and ``score`` for each candidate's lowest-scoring split, and ``n``, the empty prefix's total."""
    prefix_totals = stripes.groupBy("lang", "prefix").agg(F.sum("total").alias("total"))
    join_key = F.struct("lang", "prefix").alias("key")
    split_parts = explode_rows(
        {"role": "'l'", "prefix": "substring_index(phrase, ' ', cut)"},
        {"role": "'r'", "prefix": "substring_index(phrase, ' ', cut - words)"},
        {"role": "'n'", "prefix": "''"},
    )
    splits = (
        candidates.withColumn("words", F.size(F.split("phrase", " ")))
        .withColumn("cut", F.explode(F.expr("sequence(1, words - 1)")))
        .select("lang", "phrase", "a", "cut", split_parts)
    )
    return (
        skewed_join(
            splits.select("*", join_key),
            prefix_totals.select(join_key, "total"),
            "key",
            "inner",
        )
        .groupBy("lang", "phrase", "a", "cut")
        .agg(
            *alias_columns(
                **{role: f"max(total) FILTER (WHERE role = '{role}')" for role in "lrn"}
            )
        )
        .withColumn(
            "score",
            F.expr(
                f"({2 * _SCORE_SCALE} * {_to_decimal_sql('a')}) div ({_to_decimal_sql('l')} + r)"
            ),
        )
        .groupBy("lang", "phrase", "a")
        .agg(*alias_columns(weakest="min(struct(score, cut, l, r, n))"))
        .select("lang", "phrase", "a", "weakest.*")
    )


def mine_collocations(
    docs: DataFrame,
    *,
    max_words: int = 4,
    min_count: int = 30,
    subsumed_percent: int = 80,
    filter_bytes: int = 2**24,
) -> DataFrame:
    """Find and score all phrases of 2 to ``max_words`` words that occur at least ``min_count`` times per ``lang``.

    ASCII letters are lowercased, words are split on spaces and tabs, and phrases never span a line break or any
    of ``.,;:!?``. ``a`` is the frequency of ``phrase``, including overlaps, and ``n`` is the language's word count.
    Each phrase is scored by its lowest-scoring two-way split (the first on ties): ``l`` and ``r`` are the
    frequencies of the two parts, and ``score`` is floor(2,000,000 * a / (l + r)). A phrase is dropped if it is
    contained in a longer frequent phrase that accounts for at least ``subsumed_percent`` of its occurrences.

    Null text is treated as empty and null ``lang`` as ``und``. Texts are never truncated, and duplicate rows are
    all counted. Other columns, including ``doc_id``, are ignored. Empty input produces empty output.
    """
    if max_words < 2 or min_count < 1:
        raise ValueError("a phrase has at least two words, and occurs at least once")
    lang = F.coalesce(
        F.make_valid_utf8(F.col("lang").cast("string")), F.lit(UNDETERMINED)
    )
    texts = docs.select(*alias_columns(lang=lang, text=text_or_empty()))
    stripes = build_phrase_stripes(
        texts, longest=max_words, min_count=min_count, filter_bytes=filter_bytes
    )
    scored = _with_min_split_score(
        _drop_subsumed_phrases(stripes, subsumed_percent), stripes
    )
    return scored.select("lang", "phrase", "a", "l", "r", "n", "score")


def strongest(collocations: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` collocations per language with their ``rank``, by score, frequency, then phrase bytes."""
    ranked = top_n_per_group(
        collocations, "lang", [F.desc("score"), F.desc("a"), "phrase"], top_n, "phrase"
    )
    return ranked.select(
        "lang", F.col("rank").cast("long"), *collocations.drop("lang").columns
    )
