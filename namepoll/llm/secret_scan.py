"""Detect credentials and distinguish leaks from examples using corpus-wide owner counts.

A key held by many unrelated owners is assumed to come from documentation. A random-looking key with
a single owner is probably live, however many of their repositories contain it, and one shared by a
few owners may be live too. Scan tasks emit only hashes, never the raw values.
"""

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namepoll.llm.batches import Columns, batch_to_columns, map_batches
from namepoll.llm.rows import deduplicate_by_key, unique_column_name
from namepoll.operators.skew import skew_safe_join
from namepoll.sources.scratch import store


@dataclass(frozen=True)
class Detector:
    """A regex rule whose last group captures a value of at least `min_length` characters.

    The pattern must be valid in both `re` and RE2. A `certain` detector always reports the full
    match. Other detectors report only the value, and only if its verdict is live or shared.
    """

    kind: str
    pattern: str
    min_length: int
    certain: bool = False


# Credential patterns: assignments, access key ids and long hexadecimal strings, followed by
# lower-confidence patterns for URL passwords, bearer tokens, private keys and other long tokens.
DETECTORS = (
    Detector(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
        certain=True,
    ),
    Detector("access", r"(AKIA[A-Z0-9]+)", 20, certain=True),
    Detector("hex", r"([0-9a-f]{24,})", 24, certain=True),
    Detector("url", r"://[^\s/:@]+:([^\s/@]+)@", 6),
    Detector("bearer", r"Bearer ([A-Za-z0-9._~+/-]+=*)", 16),
    Detector(
        "key", r"PRIVATE KEY-----\s+([A-Za-z0-9+/=]{40,}(?:\r?\n[A-Za-z0-9+/=]+)*)", 40
    ),
    Detector("random", r"([A-Za-z0-9+_-]{32,}=*)", 32),
)

# Substrings that identify a value as a placeholder.
_PLACEHOLDER = re.compile(
    "example|sample|dummy|changeme|placeholder|redacted|password|your|xxxx|123456",
    re.IGNORECASE,
)
_MIN_ENTROPY_BITS = 2.5
_FINDING_COLUMNS = [
    "row",
    "kind",
    "value_start",
    "end",
    "certain",
    "start",
    "value_hash",
    "looks_random",
]


def scan_secrets(
    docs: DataFrame, owner: Column, repository: Column, min_example_owners: int = 3
) -> DataFrame:
    """Return the candidate secrets in `text` with their `doc_id, kind, start, end` and verdict.

    Offsets are in code points. The value spans `value_start` to `end`; an assignment's `start` is
    earlier, at its keyword. `n_owners` and `n_repositories` are corpus-wide counts for the value.
    The `verdict` is `example` if it has at least `min_example_owners` owners, otherwise `weak` if
    it does not look random, otherwise `live` for one owner and `shared` for several. Candidates
    are `reported` if their detector is `certain` or their verdict is `live` or `shared`. The
    repository count does not affect the verdict: reuse by one owner does not imply an example.

    Null and empty texts yield no candidates. All null owners count as one owner, and an owner's
    null repositories count as one repository. Rows are deduplicated with `deduplicate_by_key`.
    """
    ownership_cols = [
        owner.cast("string").alias("owner"),
        repository.cast("string").alias("repository"),
    ]
    texts = docs.select(F.col("doc_id").cast("long"), *ownership_cols, "text")
    texts = deduplicate_by_key(texts, "doc_id", "text")
    schema = (
        "doc_id long, owner string, repository string, kind string, start long, end long,"
        " certain boolean, value_hash string, looks_random boolean, value_start long"
    )
    candidates = store(map_batches(texts, "text", _scan_batch, schema))
    ownership = (
        candidates.select("value_hash", "owner", "repository")
        .distinct()
        .groupBy("value_hash", "owner")
        .count()
        .groupBy("value_hash")
        .agg(F.count("*").alias("n_owners"), F.sum("count").alias("n_repositories"))
    )
    verdict = (
        F.when(F.col("n_owners") >= min_example_owners, "example")
        .when(~F.col("looks_random"), "weak")
        .when(F.col("n_owners") == 1, "live")
        .otherwise("shared")
    )
    classified = skew_safe_join(candidates, ownership, ["value_hash"]).withColumn(
        "verdict", verdict
    )
    return classified.withColumn(
        "reported", F.col("certain") | F.col("verdict").isin("live", "shared")
    )


def with_spans(docs: DataFrame, findings: DataFrame, output_col: str) -> DataFrame:
    """Add each document's reported findings as an array, ordered by start and then by detector."""
    order = F.array_position(
        F.lit([detector.kind for detector in DETECTORS]), F.col("kind")
    )
    span = F.struct("start", order.alias("order"), "end", "kind", "certain", "verdict")
    spans = findings.filter("reported").groupBy("doc_id")
    spans = spans.agg(F.sort_array(F.collect_list(span)).alias(output_col))
    joined = docs.join(spans, "doc_id", "left")
    return joined.withColumn(output_col, F.coalesce(output_col, F.array()))


def redact_secrets(
    docs: DataFrame, findings: DataFrame, mask: str = "[secret]"
) -> DataFrame:
    """Replace each reported value in `text` with `mask`, merging overlapping spans."""
    spans_col = unique_column_name(docs, "spans")
    text = F.col("text")

    def mask_span(acc: Column, span: Column) -> Column:
        prefix = F.substring(
            text, (acc.end + 1).cast("int"), (span.start - acc.end).cast("int")
        )
        segment = F.when(
            span.start >= acc.end, F.concat(prefix, F.lit(mask))
        ).otherwise("")
        return F.struct(F.concat(acc.text, segment), F.greatest(acc.end, span.end))

    masked = F.aggregate(
        spans_col,
        F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("end")),
        mask_span,
        lambda acc: F.concat(acc.text, F.substr(text, (acc.end + 1).cast("int"))),
    )
    value_spans = findings.withColumn("start", F.col("value_start"))
    annotated = with_spans(
        deduplicate_by_key(docs, "doc_id", "text"), value_spans, spans_col
    )
    return annotated.withColumn("text", masked).drop(spans_col)


def _scan_batch(bite: pa.RecordBatch) -> Columns:
    """Prefilter texts with RE2 in linear time, then extract spans from the few that match."""
    findings = []
    for detector in DETECTORS:
        has_match = pc.match_substring_regex(bite["text"], detector.pattern)
        for row in pc.indices_nonzero(has_match).to_pylist():
            findings += (
                (row, *finding)
                for finding in _run_detector(detector, bite["text"][row].as_py())
            )
    findings = _drop_overlapping_findings(findings)
    columns = {
        name: [finding[i] for finding in findings]
        for i, name in enumerate(_FINDING_COLUMNS)
    }
    doc_metadata = bite.drop_columns("text").take(
        pa.array(columns.pop("row"), pa.int64())
    )
    return batch_to_columns(doc_metadata) | columns


def _run_detector(detector: Detector, text: str) -> Iterator[tuple]:
    for match in re.finditer(detector.pattern, text, re.ASCII):
        if len(value := match[match.lastindex]) >= detector.min_length:
            digest = hashlib.sha256(value.encode()).hexdigest()
            span = match.span(match.lastindex)
            start = match.start() if detector.certain else span[0]
            yield detector.kind, *span, detector.certain, start, digest, _looks_random(
                value
            )


def _drop_overlapping_findings(findings: list[tuple]) -> list[tuple]:
    """Drop low-confidence findings that overlap a finding from an earlier detector."""
    retained, offsets_by_row = [], {}
    for finding in findings:
        row, _, start, end, certain = finding[:5]
        covered_offsets = offsets_by_row.setdefault(row, set())
        if certain or covered_offsets.isdisjoint(range(start, end)):
            covered_offsets.update(range(start, end))
            retained.append(finding)
    return retained


def _looks_random(value: str) -> bool:
    """Check if a value has enough entropy, mixes letters and digits, and is not a placeholder."""
    probabilities = [count / len(value) for count in Counter(value).values()]
    return (
        -sum(p * math.log2(p) for p in probabilities) >= _MIN_ENTROPY_BITS
        and len(re.findall("[0-9][A-Za-z]|[A-Za-z][0-9]", value)) > len(value) // 16
        and not _PLACEHOLDER.search(value)
    )
