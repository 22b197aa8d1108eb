"""Detect credentials and distinguish live secrets from copied examples by their number of distinct owners.

An example key from documentation appears under many unrelated owners, while a leaked key is confined to its owner,
however many of that owner's repositories contain it. The scan task emits only hashes and offsets, never raw secrets.
"""

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from metersift.functions.sql import aggregate, quote
from metersift.llm.corpus import KEY, with_document_key, with_group_totals
from metersift.runtime import materialize


@dataclass(frozen=True)
class Detector:
    """A regex detection rule for one kind of secret.

    Attributes:
        pattern: A regex valid in both Python and RE2. The secret is its last group, or the whole match if it has none.
        min_length: Matches with a shorter secret are dropped.
        certain: If true, report every match; otherwise report only those classified as live.
    """

    kind: str
    pattern: str
    min_length: int = 1
    certain: bool = False


# Published formats of common credentials. Findings with the same start offset are listed in this order.
DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
        certain=True,
    ),
    Detector("access", r"AKIA[A-Z0-9]{16,}", certain=True),
    Detector("hex", r"[0-9a-f]{24,}", certain=True),
    Detector(
        "vendor",
        r"\b(?:gh[opsur]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|sk-|AIza|npm_)[A-Za-z0-9_-]{20,}",
    ),
    Detector(
        "jwt", r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{16,}"
    ),
    Detector("bearer", r"\b[Bb]earer\x20+([A-Za-z0-9+/_.=-]{20,})"),
    Detector("url", r"://[A-Za-z0-9_.%+-]+:([^\s:/@]{6,})@"),
    Detector(
        "pem",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\s]{40,})-----END [A-Z ]*PRIVATE KEY-----",
    ),
)

# Common placeholders used instead of a real secret.
PLACEHOLDER = re.compile(
    r"example|sample|dummy|placeholder|change_?me|your[_-]|redacted|password|xxxx|123456",
    re.I,
)

_CANDIDATES_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int32(),
            "detector": pa.int32(),
            "end": pa.int32(),
            "sha256": pa.string(),
            "random": pa.bool_(),
        }
    )
)


def looks_random(secret: str) -> bool:
    """Return whether a value has mixed character classes, high Shannon entropy and no placeholder text."""
    entropy = -sum(
        n / len(secret) * math.log2(n / len(secret)) for n in Counter(secret).values()
    )
    n_char_classes = sum(
        any(map(predicate, secret))
        for predicate in (str.islower, str.isupper, str.isdigit)
    )
    return n_char_classes >= 2 and entropy >= 2.5 and not PLACEHOLDER.search(secret)


def _find_matches(text: str, detector_id: int, detector: Detector) -> Iterator[tuple]:
    for match in re.finditer(detector.pattern, text, re.ASCII):
        secret = match[match.re.groups]
        if len(secret) >= detector.min_length:
            yield match.start(), detector_id, match.end(), hashlib.sha256(
                secret.encode()
            ).hexdigest(), looks_random(secret)


def _extract_candidates(
    docs: DataFrame, owner: str, repository: str, detectors: Sequence[Detector]
) -> DataFrame:
    @F.arrow_udf(from_arrow_type(_CANDIDATES_TYPE))
    def scan(texts: pa.Array) -> pa.Array:
        matches = [[] for _ in range(len(texts))]
        for detector_id, detector in enumerate(detectors):
            # Prefilter with RE2, which skips the many non-matching texts much faster than Python's re.
            for row in pc.indices_nonzero(
                pc.match_substring_regex(texts, detector.pattern)
            ).to_pylist():
                matches[row].extend(
                    _find_matches(texts[row].as_py(), detector_id, detector)
                )
        return pa.array(matches, _CANDIDATES_TYPE)

    return with_document_key(docs).select(
        "doc_id",
        *KEY,
        F.col(f"_row.{quote(owner)}").alias("owner"),
        F.col(f"_row.{quote(repository)}").alias("repository"),
        F.inline(scan("text")),
    )


def classify_candidates(
    docs: DataFrame,
    owner: str,
    repository: str,
    min_example_owners: int = 3,
    detectors: Sequence[Detector] = DETECTORS,
) -> DataFrame:
    """Return one row per match in each full text, with corpus-wide owner and repository counts and a ``verdict``.

    The verdict is ``example`` if at least ``min_example_owners`` owners have the secret. Otherwise it is ``live`` if
    the secret looks randomly generated, and ``placeholder`` if not.

    Args:
        owner, repository: Names of the columns that identify a document's origin. Repository names are scoped to
            their owner. Null counts as a distinct value.
    """
    candidates = materialize(
        _extract_candidates(docs, owner, repository, detectors), "secret_candidates"
    )
    distinct_counts = {
        "n_owners": "count(DISTINCT struct(owner))",
        "n_repositories": "count(DISTINCT struct(owner, repository))",
    }
    verdict = f"CASE WHEN n_owners >= {min_example_owners} THEN 'example' WHEN random THEN 'live' ELSE 'placeholder' END"
    return with_group_totals(candidates, "sha256", distinct_counts).withColumns(
        {
            "kind": F.get(F.lit([detector.kind for detector in detectors]), "detector"),
            "certain": F.get(
                F.lit([detector.certain for detector in detectors]), "detector"
            ),
            "verdict": F.expr(verdict),
        }
    )


def scan_secrets(
    docs: DataFrame,
    owner: str,
    repository: str,
    min_example_owners: int = 3,
    detectors: Sequence[Detector] = DETECTORS,
) -> DataFrame:
    """Return ``doc_id`` and ``secrets`` per row: all matches from ``certain`` detectors, and live ones from the rest.

    Each secret has the ``start`` and exclusive ``end`` of its match in code points, ``kind``, ``sha256``, ``n_owners``,
    ``n_repositories`` and the ``verdict`` from :func:`classify_candidates`. The list is sorted by start, then by
    detector, and is empty for a null or empty text. Duplicate rows do not inflate the owner or repository counts.
    """
    findings = classify_candidates(
        docs, owner, repository, min_example_owners, detectors
    ).where("certain OR verdict = 'live'")
    secret_struct = (
        "struct(start, detector, end, kind, sha256, n_owners, n_repositories, verdict)"
    )
    doc_secrets = aggregate(
        findings, KEY, {"secrets": f"sort_array(collect_set({secret_struct}))"}
    )
    return (
        with_document_key(docs)
        .join(doc_secrets, KEY, "left")
        .selectExpr("doc_id", "coalesce(secrets, array()) AS secrets")
    )
