"""Detect credentials and distinguish live secrets from widely copied examples.

Regular expressions find candidate values. Distinct repositories and owners are then counted per value
hash across the corpus. A value shared by many unrelated owners is assumed to come from documentation
or a template. A value confined to one owner is treated as live, however many repositories contain it.

The aggregation uses only hashes and locations, and only documents with a candidate are shuffled.
"""

import re
from hashlib import blake2b

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.columns import alias_columns
from rosterlake.llm.batches import text_or_empty, with_arrow_columns
from rosterlake.operators.execution import materialize
from rosterlake.operators.relational import skewed_join

# Patterns by candidate kind. Group 1 captures the value; matches whose value is too short are dropped.
GENERAL_PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"(AKIA[A-Z0-9]{12,})",
    "hex": r"([0-9a-f]{32,})",
}
PATTERNS = GENERAL_PATTERNS | {
    "service": r"\b((?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|AIza)[A-Za-z0-9_-]{20,})",
    # The second alternative captures nothing. It consumes an incomplete JWT's header to keep matching linear-time.
    "jwt": r"\b(eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]{16,})|\beyJ[A-Za-z0-9_-]{8,}",
    "url": r"://[^\s:/@]+:([^\s:/@]+)@",
    "key": r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:\s|\\[rn])([A-Za-z0-9+/=\s\\]{63,}[A-Za-z0-9+/=])",
}
REDACTION_TOKEN = "<SECRET>"

_MIN_VALUE_LENGTH = 8
# Heuristics for detecting placeholder values.
_PLACEHOLDER_PATTERN = (
    r"(?i)example|change_?me|placeholder|dummy|your[_-]|x{5}|^[<${].*[>}]$"
)
_MIN_DISTINCT_CHARS = 3
# A hex string is not a secret if the preceding text labels it as a checksum and mentions no credential.
_DIGEST_LABEL_PATTERN = r"(?i)\b(sha-?\d+(sum)?|md5(sum)?|blake\w+|checksum|commit|digest|etag|revision)\W{1,4}$"
_CREDENTIAL_LABEL_PATTERN = r"(?i)pass|pwd|secret|token|key|auth"
_LABEL_CONTEXT_CHARS = 40

_CANDIDATES_SCHEMA = (
    "candidates array<struct<kind string, start long, end long, value_start long, value_end long,"
    " value_hash binary, looks string>>"
)


def _classify_match(kind: str, match: re.Match) -> str:
    """Classify a match from its value and preceding text, before corpus-wide counts are available."""
    if len(set(match[1])) < _MIN_DISTINCT_CHARS or re.search(
        _PLACEHOLDER_PATTERN, match[1]
    ):
        return "placeholder"
    label = match.string[max(match.start() - _LABEL_CONTEXT_CHARS, 0) : match.start()]
    is_digest = (
        kind == "hex"
        and re.search(_DIGEST_LABEL_PATTERN, label)
        and not re.search(_CREDENTIAL_LABEL_PATTERN, label)
    )
    return "digest" if is_digest else "live"


def _find_candidates_in_text(text: str) -> list[tuple]:
    """Return each pattern's leftmost non-overlapping matches, sorted by start offset and then pattern order."""
    candidates = []
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text, re.ASCII):
            if len(value := match[1] or "") >= _MIN_VALUE_LENGTH:
                value_hash = blake2b(value.encode(), digest_size=16).digest()
                candidates.append(
                    (
                        kind,
                        *match.span(),
                        *match.span(1),
                        value_hash,
                        _classify_match(kind, match),
                    )
                )
    return sorted(candidates, key=lambda candidate: candidate[1])


def _find_candidates(texts: pa.Array) -> list[list]:
    # Prefilter with one combined regex in Arrow, so that most texts are never copied into Python.
    match_mask = pc.match_substring_regex(
        texts, "|".join(PATTERNS.values())
    ).to_pylist()
    return [
        [
            _find_candidates_in_text(texts[index].as_py()) if has_match else []
            for index, has_match in enumerate(match_mask)
        ]
    ]


def _with_candidates(docs: DataFrame, owner: str, repository: str) -> DataFrame:
    projected = docs.select(
        "text",
        *alias_columns(
            owner=F.col(owner), repository=F.col(repository), row=F.struct("*")
        ),
    )
    return with_arrow_columns(
        projected, _CANDIDATES_SCHEMA, _find_candidates, text_or_empty()
    ).drop("text")


def _materialize_with_row_ids(df: DataFrame) -> DataFrame:
    return materialize(df.withColumn("number", F.monotonically_increasing_id()))


def _with_secret_classification(
    flagged_docs: DataFrame, min_owners: int, min_repositories: int
) -> DataFrame:
    """Add ``secrets``: each row's ``candidates`` with their owner and repository counts and a verdict.

    Rows must have a unique ID in ``number``, which is used as the join key.
    """
    candidates = flagged_docs.select(
        "number",
        "owner",
        "repository",
        F.posexplode("candidates").alias("place", "candidate"),
    ).select("number", "owner", "repository", "place", "candidate.*")
    ownership_counts = (
        candidates.select("value_hash", "owner", "repository")
        .distinct()
        .groupBy("value_hash", "owner")
        .count()
        .groupBy("value_hash")
        .agg(*alias_columns(owners="count(*)", repositories="sum(count)"))
    )
    verdict_sql = f"IF(owners >= {min_owners} AND repositories >= {min_repositories}, 'example', looks)"
    fields = "place kind start end value_start value_end owners repositories".split()
    secret = F.struct(*fields, *alias_columns(verdict=verdict_sql))
    sorted_secrets = F.transform(
        F.sort_array(F.collect_list(secret)), lambda s: s.dropFields("place")
    )
    secrets = (
        skewed_join(candidates, ownership_counts, "value_hash")
        .groupBy("number")
        .agg(sorted_secrets.alias("secrets"))
    )
    return flagged_docs.join(secrets, "number")


def scan_secrets(
    docs: DataFrame,
    *,
    owner: str,
    repository: str,
    min_owners: int = 3,
    min_repositories: int = 5,
) -> DataFrame:
    """Return each row's ``doc_id`` and the ``secrets`` in its full text, sorted by start offset and then kind.

    Each secret has a ``kind``, the ``start`` and ``end`` offsets of its match and of its value (in
    code points, end exclusive), the number of ``owners`` and ``repositories`` that contain the value,
    and a ``verdict``. The verdict is ``example`` if both counts reach their thresholds. Otherwise it
    is ``live``, unless heuristics identify a ``placeholder`` or a ``digest`` (a labelled checksum or
    commit hash). The secret values themselves are not returned.

    ``owner`` and ``repository`` are column names; null counts as a distinct value in both. Null text
    is treated as empty. Duplicate rows are all returned but counted once, and ``doc_id`` may be null.
    Other columns are ignored, and empty input produces empty output.
    """
    scanned = _with_candidates(docs, owner, repository)
    materialized = _materialize_with_row_ids(
        scanned.select("row.doc_id", "owner", "repository", "candidates")
    )
    flagged_docs = _with_secret_classification(
        materialized.filter("size(candidates) > 0"), min_owners, min_repositories
    )
    clean_docs = materialized.filter("size(candidates) = 0").select("doc_id", F.array())
    return flagged_docs.select("doc_id", "secrets").union(clean_docs)


def _redact(texts: pa.Array, secrets: pa.Array) -> list[list[str]]:
    redacted = []
    for text, doc_secrets in zip(texts.to_pylist(), secrets.to_pylist()):
        parts, cursor = [], 0
        for start, end in sorted(
            (s["value_start"], s["value_end"])
            for s in doc_secrets
            if s["verdict"] == "live"
        ):
            if start >= cursor:
                parts += [text[cursor:start], REDACTION_TOKEN]
            cursor = max(cursor, end)
        redacted.append("".join([*parts, text[cursor:]]))
    return [redacted]


def redact_secrets(
    docs: DataFrame,
    *,
    owner: str,
    repository: str,
    min_owners: int = 3,
    min_repositories: int = 5,
) -> DataFrame:
    """Redact every value that ``scan_secrets`` classifies as live, preserving all rows and columns.

    Overlapping values are merged into one ``<SECRET>``. Texts without live secrets, including nulls,
    are unchanged. Documents without candidates are read in a separate scan, so they are never shuffled.
    """
    scanned = _with_candidates(docs, owner, repository)
    flagged_docs = _with_secret_classification(
        _materialize_with_row_ids(scanned.filter("size(candidates) > 0")),
        min_owners,
        min_repositories,
    )
    redacted = with_arrow_columns(
        flagged_docs,
        "text string",
        _redact,
        text_or_empty("row.text"),
        F.col("secrets"),
    )
    updated_rows = redacted.select(F.col("row").withField("text", F.col("text")))
    return (
        scanned.filter("size(candidates) = 0")
        .select("row")
        .union(updated_rows)
        .select("row.*")
    )
