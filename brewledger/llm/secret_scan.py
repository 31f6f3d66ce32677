"""Detect and redact credentials in text.

Matches of three fixed rules are always reported: `assign` (a value assigned to a name such as `password`), `access`
(a cloud access key id) and `hex` (a long hexadecimal string). Looser contexts, such as URLs, headers, command lines
and prose, mostly contain placeholders, so their values are reported as a `credential` only if they are hard to guess.
"""

import re
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from brewledger.llm.guess_cost import COMMON_WORDS, GuessCostEstimator
from brewledger.llm.tasks import per_text

SECRET_KINDS = ("assign", "access", "hex", "credential")
# The last matched capture group is the secret value. Fixed rules report the span of the entire match.
FIXED_RULES = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]{6,})""",
    "access": r"(AKIA[A-Z0-9]{16,})",
    "hex": r"([0-9a-f]{24,})",
}
SECRET_NAME_PATTERN = r"(?i:pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?|(?:api|access|private|secret|auth)[_ -]?key)"
QUOTED = r""""([^"\n]+)"|'([^'\n]+)'"""
BARE = r"""([^\s"'<>(){}\[\],;]*[^\s"'<>(){}\[\],;.:])"""
NON_WORD_VALUE_PATTERN = r"""([A-Za-z]*[0-9@#$%^&*_+=][^\s"',;.]*)"""
CREDENTIAL_CONTEXTS = (
    rf"""{SECRET_NAME_PATTERN}["']?[ \t]*(?:=>|:=|[:=])[ \t]*(?:{QUOTED}|{BARE})""",
    rf"{SECRET_NAME_PATTERN} (?i:is|was):? (?:{QUOTED}|{NON_WORD_VALUE_PATTERN})",
    rf"--{SECRET_NAME_PATTERN} +(?:{QUOTED}|{BARE})",
    r"://[^\s/:@]*:([^\s/@]+)@",
    r"(?i:authorization: *(?:bearer|basic)) +([A-Za-z0-9+/_.=~-]+)",
)
RULES = [
    (kind, re.compile(pattern, re.ASCII))
    for kind, pattern in (
        *FIXED_RULES.items(),
        *(("credential", context) for context in CREDENTIAL_CONTEXTS),
    )
]
# Every rule match contains one of these patterns. Prefiltering in Arrow avoids scanning most texts in Python.
PREFILTER_PATTERN = (
    rf"{SECRET_NAME_PATTERN}|AKIA|[0-9a-f]{{24}}|://[^ /@]*@|(?i:authorization)"
)
FINDINGS_SCHEMA = "array<struct<kind: string, start: long, end: long, value_start: long, bits: double>>"
MIN_BITS = 30.0


class Finding(NamedTuple):
    """A detected secret, with offsets in code points and `end` exclusive.

    The secret value begins at `value_start`, and `bits` is its estimated guess cost.
    """

    kind: str
    start: int
    end: int
    value_start: int
    bits: float


def scan_secrets(
    docs: DataFrame, min_bits: float = MIN_BITS, words: Sequence[str] = COMMON_WORDS
) -> DataFrame:
    """Return `doc_id` and `findings` (see `Finding`) per document, with findings in start, then `SECRET_KINDS`, order.

    A `credential` is reported only if an attacker who tries `words` first needs at least 2 ** `min_bits` guesses.
    Spans of different kinds may overlap. Null and empty texts have no findings. Rows are scanned independently,
    regardless of `doc_id`.
    """
    scan = partial(_scan_texts, guesser=GuessCostEstimator(words), min_bits=min_bits)
    return docs.select(
        "doc_id", per_text(docs, scan, FINDINGS_SCHEMA).alias("findings")
    )


def redact_secrets(
    docs: DataFrame,
    mask: str = "[SECRET]",
    min_bits: float = MIN_BITS,
    words: Sequence[str] = COMMON_WORDS,
) -> DataFrame:
    """Replace each secret value that `scan_secrets` finds in `text` with `mask`, preserving all rows and columns.

    Overlapping values are replaced by a single mask, and the key names before them are kept. Null texts stay null.
    """
    guesser = GuessCostEstimator(words)

    def redact_batch(texts: pa.Array) -> list[str | None]:
        texts_with_findings = zip(texts, _scan_texts(texts, guesser, min_bits))
        return [
            _mask_findings(text.as_py(), findings, mask) if findings else None
            for text, findings in texts_with_findings
        ]

    return docs.withColumn(
        "text", coalesce(per_text(docs, redact_batch, "string"), "text")
    )


def find_secrets(
    text: str, guesser: GuessCostEstimator, min_bits: float = MIN_BITS
) -> list[Finding]:
    """Return the deduplicated, sorted findings for a single text."""
    findings = set()
    for kind, pattern in RULES:
        for match in pattern.finditer(text):
            (start, end), bits = match.span(match.lastindex), guesser.bits(
                match[match.lastindex]
            )
            if kind in FIXED_RULES:
                findings.add(Finding(kind, match.start(), end, start, bits))
            elif bits >= min_bits:
                findings.add(Finding(kind, start, end, start, bits))
    return sorted(
        findings,
        key=lambda finding: (
            finding.start,
            SECRET_KINDS.index(finding.kind),
            finding.end,
        ),
    )


def _scan_texts(
    texts: pa.Array, guesser: GuessCostEstimator, min_bits: float
) -> list[list[Finding]]:
    candidate_mask = pc.match_substring_regex(texts, PREFILTER_PATTERN).to_pylist()
    return [
        find_secrets(texts[i].as_py(), guesser, min_bits) if is_candidate else []
        for i, is_candidate in enumerate(candidate_mask)
    ]


def _mask_findings(text: str, findings: Sequence[Finding], mask: str) -> str:
    parts, position = [], 0
    for start, end in sorted(
        (finding.value_start, finding.end) for finding in findings
    ):
        if start >= position:
            parts += [text[position:start], mask]
        position = max(position, end)
    return "".join([*parts, text[position:]])
