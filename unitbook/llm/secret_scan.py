"""Detect passwords, keys and tokens in text.

Three regex rules match the most common formats. A conditional random field, Viterbi-decoded over
every token, detects secrets that the rules miss. Scanning does not shuffle the corpus.
"""

import re
from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitbook.llm.documents import document_id, text_or_empty
from unitbook.llm.secret_examples import generate_synthetic_examples
from unitbook.llm.secret_tagger import SecretTagger
from unitbook.llm.tasks import Columns, make_text_udf

LEARNED = "learned"
TRAINING_EXAMPLES = 4000

_SNIPPET_CHARACTERS = 120
_FINDINGS_SCHEMA = "findings array<struct<kind: string, start: bigint, end: bigint>>"


class Rule(NamedTuple):
    """A regex whose single capture group is a secret if it has at least ``shortest`` characters.

    ``hint`` is a cheap prefilter regex that matches every text containing such a secret.
    """

    kind: str
    pattern: str
    shortest: int
    hint: str


_SECRET_NAME_PATTERN = r"(?i:password|passwd|secret|token|api_?key)"
RULES = (
    Rule(
        "assign",
        rf"""{_SECRET_NAME_PATTERN}["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
        _SECRET_NAME_PATTERN,
    ),
    Rule("access", "(AKIA[A-Z0-9]+)", 20, "AKIA"),
    Rule("hex", "([0-9a-f]+)", 24, "[0-9a-f]{24}"),
)


class Finding(NamedTuple):
    """A detected secret, located by a half-open code point range."""

    kind: str
    start: int
    end: int


def train_secret_tagger(
    docs: DataFrame, num_examples: int = TRAINING_EXAMPLES, seed: int = 0
) -> SecretTagger:
    """Train a tagger on synthetic secrets inserted into at most ``num_examples`` corpus snippets.

    The snippets provide in-domain non-secret text, so any that match a rule's prefilter are
    excluded. If you have labelled data, use :meth:`SecretTagger.fit` instead.
    """
    sample_hash = F.xxhash64(F.lit(seed), "doc_id", "text")
    start = F.pmod(
        F.hash(sample_hash),
        F.greatest(F.length("text") - _SNIPPET_CHARACTERS, F.lit(1)),
    )
    snippet = F.substring("text", start + 1, _SNIPPET_CHARACTERS)
    sample_df = (
        docs.select(document_id(), text_or_empty())
        .filter(F.pmod(sample_hash, F.lit(max(docs.count(), 1))) < num_examples)
        .select(sample_hash.alias("draw"), snippet.alias("text"))
        .filter(~F.col("text").rlike("|".join(rule.hint for rule in RULES)))
        .orderBy("draw")
        .limit(num_examples)
    )
    # Drop the first and last words, which may be truncated secrets.
    snippets = [" ".join(row.text.split(" ")[1:-1]) for row in sample_df.collect()]
    return SecretTagger.fit(generate_synthetic_examples(snippets, num_examples, seed))


def find_secrets(
    docs: DataFrame, tagger: SecretTagger, *, whole_matches: bool = False
) -> DataFrame:
    """Return each row's ``doc_id`` and ``findings``, each with ``kind``, ``start`` and ``end``.

    Each rule in ``RULES`` yields its leftmost non-overlapping matches. Tagger spans are added as
    ``learned`` unless a rule match already covers them. Findings are sorted by start offset, with
    ties broken by rule order.

    An assignment's span covers only the value, or starts at the name if ``whole_matches`` is set.

    Null or empty text has no findings, and long text is scanned in full. Duplicate rows and null
    IDs are preserved, other columns are ignored, and empty input produces empty output.
    """
    broadcast_tagger = docs.sparkSession.sparkContext.broadcast(tagger)

    def scan_batch(texts: pa.Array) -> Columns:
        return {"findings": _scan(texts, broadcast_tagger.value, whole_matches)}

    scan_udf = make_text_udf(docs.sparkSession, scan_batch, _FINDINGS_SCHEMA)
    return docs.select(
        document_id(), scan_udf(text_or_empty()).findings.alias("findings")
    )


def redact_secrets(
    docs: DataFrame, tagger: SecretTagger, mask: str = "[SECRET]"
) -> DataFrame:
    """Replace each ``text`` span found by :func:`find_secrets` with ``mask``, keeping all rows."""
    broadcast_tagger = docs.sparkSession.sparkContext.broadcast(tagger)

    def redact_batch(texts: pa.Array) -> Columns:
        scanned = zip(texts.to_pylist(), _scan(texts, broadcast_tagger.value))
        return {
            "text": [_mask_findings(text, findings, mask) for text, findings in scanned]
        }

    redacted = make_text_udf(docs.sparkSession, redact_batch, "text string")(
        text_or_empty()
    ).text
    return docs.withColumn("text", F.when(F.isnotnull("text"), redacted))


def _scan(
    texts: pa.Array, tagger: SecretTagger, whole_matches: bool = False
) -> list[list[Finding]]:
    group = 0 if whole_matches else 1
    findings: list[list[Finding]] = [[] for _ in range(len(texts))]
    for rule in RULES:
        for index in pc.indices_nonzero(
            pc.match_substring_regex(texts, rule.hint)
        ).to_pylist():
            for match in re.finditer(rule.pattern, texts[index].as_py(), re.ASCII):
                if len(match[1]) >= rule.shortest:
                    findings[index].append(Finding(rule.kind, *match.span(group)))
    return [
        _merge_learned_findings(rule_findings, spans)
        for rule_findings, spans in zip(findings, tagger.find(texts))
    ]


def _merge_learned_findings(
    rule_findings: list[Finding], spans: Iterable[tuple[int, int]]
) -> list[Finding]:
    merged, max_end = [], 0
    learned_findings = [Finding(LEARNED, *span) for span in spans]
    for finding in sorted(
        rule_findings + learned_findings, key=lambda finding: finding.start
    ):
        if finding.kind != LEARNED or finding.end > max_end:
            merged.append(finding)
            max_end = max(max_end, finding.end)
    return merged


def _mask_findings(text: str, findings: Iterable[Finding], mask: str) -> str:
    parts, cursor = [], 0
    for _, start, end in findings:
        if start >= cursor:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
