"""Small test corpora. All texts, names and credentials are synthetic."""

import random
from collections.abc import Hashable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

# Output and intermediate column names used by the operators, plus one name that needs escaping.
CLASHING_COLUMNS = """row content key range run leads is_cut place keep_id kept fingerprint identity component
    ids decoded pool start length offset size shard slot _key _position _computed _rank number score
    lang_pred features probability label weight fold owner candidates secrets digest node folder match
    license count words windows phrase prefix rank pair rare ids_a _split a.b""".split()


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame of document IDs and texts with three partitions."""
    return make_df(spark, "doc_id long, text string", list(rows)).repartition(3)


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.select("*", *(F.lit("extra").alias(name) for name in CLASHING_COLUMNS))


def get_preserved_columns(df: DataFrame) -> set[str]:
    """Return the names of the clashing columns that remain in ``df`` with their values unchanged."""
    table = df.select(
        *(f"`{name}`" for name in CLASHING_COLUMNS if name in df.columns)
    ).toArrow()
    return {
        name for name in table.column_names if set(table[name].to_pylist()) == {"extra"}
    }


def make_random_text(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate reproducible text made of random words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def make_edge_case_rows(
    long_words: int = 60_000,
) -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, empty and very long texts, duplicate rows and IDs, and int64 boundary IDs."""
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\n"),
        (None, "a text without an id"),
        (None, None),
        (-4, "a row that comes twice"),
        (-4, "a row that comes twice"),
        (-5, "one id"),
        (-5, "and two texts"),
        (2**63 - 1, "Ünïcödé 🙂 文字 and a \x00 byte"),
        (-(2**63), make_random_text(99, long_words)),
    ]


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the minimum node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        min_root, max_root = sorted((find_root(src), find_root(dst)))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}


def get_min_id_by_group(ids_and_groups: list[tuple[int | None, Hashable]]) -> dict:
    """Return the minimum ID per group, or None for groups with only null IDs."""
    ids_by_group = {group: [] for _, group in ids_and_groups}
    for doc_id, group in ids_and_groups:
        ids_by_group[group] += [] if doc_id is None else [doc_id]
    return {group: min(ids, default=None) for group, ids in ids_by_group.items()}


@contextmanager
def settings(spark: SparkSession, changes: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in changes}
    try:
        for key, value in changes.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
