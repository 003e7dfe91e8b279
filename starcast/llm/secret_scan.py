"""Detect credentials using regex patterns and a compression-based novelty score.

Three patterns match well-known credential formats. In addition, any long or quoted string after a
sensitive keyword, and the body of a private key block, is compressed with zstandard using a
dictionary of common identifiers and the surrounding text. Names, paths and placeholders compress
well against that dictionary; a random credential does not.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.llm.texts import map_texts, row_struct, text_or_empty, with_replaced_text

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "novel")

ASSIGNMENT_PATTERN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
MIN_ASSIGNED_CHARS = 6
ACCESS_KEY_PATTERN = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX_RUN_PATTERN = re.compile(r"[0-9a-f][0-9a-f]{23,}")

# Keywords that indicate a credential, matched as whole words or whole identifier segments.
SENSITIVE_WORDS = tuple(
    """apikey auth authorization bearer cookie credential key oauth pass passphrase passwd password
    private pwd secret session signature token""".split()
)
WORD_BOUNDARY_PATTERN = (
    r"(?:(?<![A-Za-z])|(?![A-Za-z])|(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z]))"
)
SENSITIVE_WORD_PATTERN = re.compile(
    f"{WORD_BOUNDARY_PATTERN}(?i:(?:{'|'.join(SENSITIVE_WORDS)})s?){WORD_BOUNDARY_PATTERN}",
    re.ASCII,
)
# A quoted string without whitespace, or an unquoted run of typical token characters.
CANDIDATE_PATTERN = re.compile(
    r"""(?<=["'`])[!#-&(-_a-~]{12,}+(?=["'`])"""
    r"|[A-Za-z0-9+/_-][A-Za-z0-9+/_.-]{10,}[A-Za-z0-9+/_-]={0,2}"
)
# Words and numbers separated by punctuation, as in paths, dates and catalogue numbers.
PLAIN_WORDS_PATTERN = re.compile(
    r"[\W_]*+(?:(?:[A-Z]?[a-z]++|[A-Z]++|(?:[0-9]++[TZ]?)++)(?:[\W_]++|\Z))++"
)
# Captures the body of a PEM-style private key, after the BEGIN line and any headers.
PRIVATE_KEY_PATTERN = re.compile(
    r"-----BEGIN [A-Z0-9 ]{0,24}PRIVATE KEY(?: BLOCK)?-----(?:\s++[\w-]++: .*+)*+(?:\s|\\n)*+"
    r"([A-Za-z0-9+/=]{16,}+(?:(?:\s|\\n)++(?:[A-Za-z0-9+/=]{16,}+|[A-Za-z0-9+/=]++(?! \w)))*+)"
)
OPENING_BYTES = 64
MASK = "[SECRET]"

# Words commonly used in identifiers and placeholders in code and config files.
IDENTIFIER_WORDS = tuple(
    """access account address admin algorithm application authentication authorization bucket
    builder cache callback certificate change client config configuration connection context
    create credentials current database default development dummy encoded encryption endpoint
    environment example expiration factory file from generate handler header here identifier
    insert instance internal local manager message name object options parameter password path
    placeholder private process production property provider public read redacted refresh replace
    request resource response sample secret server service session settings signature storage
    store string system test token update user username validate value variable version your
    0123456789 1234567890 abcdefghijklmnopqrstuvwxyz""".split()
)

FINDINGS_SCHEMA = (
    "findings array<struct<kind: string, start: bigint, end: bigint, novelty: double>>"
)


@dataclass(frozen=True)
class ScanSettings:
    """Thresholds for novelty-based detection and reporting options for pattern matches.

    Attributes:
        identifiers: words added to the compression dictionary along with the surrounding text.
        context_chars: number of characters on each side of a candidate to use as context.
        reach: maximum distance from the start of a keyword to a candidate on the same line.
        min_bytes: minimum number of compressed bytes that a candidate must add.
        min_novelty: minimum ratio of those bytes to the bytes added by the shuffled candidate.
        score_patterns: whether to also compute novelty for pattern matches, which is slow.
        with_names: whether an assignment's span starts at its keyword instead of its value.
    """

    identifiers: tuple[str, ...] = IDENTIFIER_WORDS
    context_chars: int = 2048
    reach: int = 48
    min_bytes: int = 12
    min_novelty: float = 0.93
    score_patterns: bool = False
    with_names: bool = False

    @cached_property
    def primer(self) -> str:
        """Base compression dictionary: the identifiers in lower, title and upper case."""
        case_funcs = (str.lower, str.title, str.upper)
        return "_".join(
            to_case(word) for to_case in case_funcs for word in self.identifiers
        )


def scan_secrets(docs: DataFrame, settings: ScanSettings = ScanSettings()) -> DataFrame:
    """Return each ``doc_id`` with its ``findings``, sorted by start offset, then ``KINDS`` order.

    A finding spans the secret itself, as end-exclusive code point offsets. Its ``novelty`` ranges
    from 0 to 1 and is null for unscored pattern matches. Null and empty texts have no findings,
    long texts are scanned in full, and duplicate rows are each reported. Empty input returns no
    rows.
    """

    def scan_batch(texts):
        return ((find_secrets(text, settings),) for text in texts)

    return map_texts(docs, [text_or_empty()], scan_batch, FINDINGS_SCHEMA)


def mask_secrets(docs: DataFrame, settings: ScanSettings = ScanSettings()) -> DataFrame:
    """Replace every secret in ``text`` with ``MASK`` and update ``n_chars`` if present.

    Overlapping findings are merged into one mask. All rows are kept, and null texts stay null.
    """

    def mask_text(text: str) -> str:
        parts, cursor = [], 0
        for _, start, end, _ in find_secrets(text, settings):
            if start >= cursor:
                parts += text[cursor:start], MASK
            cursor = max(cursor, end)
        return "".join(parts) + text[cursor:]

    def mask_batch(texts):
        return ((text and mask_text(text),) for text in texts)

    input_cols = [F.col("text").cast("string")]
    return with_replaced_text(
        map_texts(docs, input_cols, mask_batch, "text string", [row_struct()])
    )


def find_secrets(text: str, settings: ScanSettings = ScanSettings()) -> list[tuple]:
    """Return a ``(kind, start, end, novelty)`` tuple for each secret in ``text``."""

    def score_span(start: int, end: int) -> tuple[int, float]:
        before = text[max(0, start - settings.context_chars) : start]
        after = text[end : end + settings.context_chars]
        # Remove copies of the candidate so that a repeated secret cannot compress against itself.
        context = (before + after).replace(text[start:end], "")
        return _compute_novelty(
            text[start:end].encode(), (settings.primer + context).encode()
        )

    lowered = text.encode().lower()
    has_keyword = any(word.encode() in lowered for word in SENSITIVE_WORDS)
    spans = [("access", *match.span()) for match in ACCESS_KEY_PATTERN.finditer(text)]
    spans += [("hex", *match.span()) for match in HEX_RUN_PATTERN.finditer(text)]
    reported_spans = list(spans)
    for match in ASSIGNMENT_PATTERN.finditer(text) if has_keyword else ():
        if len(match[1]) >= MIN_ASSIGNED_CHARS:
            spans.append(("assign", *match.span(1)))
            reported_spans.append(
                ("assign", *match.span(0 if settings.with_names else 1))
            )
    findings = [
        (*reported_span, score_span(*span[1:])[1] if settings.score_patterns else None)
        for reported_span, span in zip(reported_spans, spans)
    ]
    for span, samples in (
        _find_candidates(text, spans, settings.reach) if has_keyword else ()
    ):
        for n_bytes, novelty in (score_span(*sample.span()) for sample in samples):
            if n_bytes >= settings.min_bytes and novelty >= settings.min_novelty:
                findings.append(("novel", *span, novelty))
                break
    return sorted(findings, key=lambda finding: (finding[1], KINDS.index(finding[0])))


def _find_candidates(
    text: str, pattern_spans: list[tuple], max_distance: int
) -> Iterator[tuple[tuple[int, int], Iterable[re.Match]]]:
    """Yield each candidate span with the matches to score, at least one of which must be novel.

    Private keys contain fixed and repeated parts, so one novel line flags the whole block.
    """
    covered = bytearray(len(text))
    key_blocks = [match.span(1) for match in PRIVATE_KEY_PATTERN.finditer(text)]
    for *_, start, end in (*pattern_spans, *key_blocks):
        covered[start:end] = b"\1" * (end - start)
    yield from ((span, CANDIDATE_PATTERN.finditer(text, *span)) for span in key_blocks)
    keyword_starts = [match.start() for match in SENSITIVE_WORD_PATTERN.finditer(text)]
    for match in CANDIDATE_PATTERN.finditer(text) if keyword_starts else ():
        start, end = match.span()
        n_before = bisect_left(keyword_starts, start)
        if (
            not n_before
            or start - (keyword_start := keyword_starts[n_before - 1]) > max_distance
        ):
            continue
        is_candidate = not (
            all(covered[start:end]) or PLAIN_WORDS_PATTERN.fullmatch(match[0])
        )
        if is_candidate and "\n" not in text[keyword_start:start]:
            yield (start, end), [match]


def _compute_novelty(candidate: bytes, dictionary: bytes) -> tuple[int, float]:
    """Return the compressed bytes that ``candidate`` adds and their ratio to a random baseline."""
    compressor = zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(
            dictionary, zstandard.DICT_TYPE_RAWCONTENT
        ),
        compression_params=zstandard.ZstdCompressionParameters.from_level(
            19, source_size=len(candidate), dict_size=len(dictionary), min_match=3
        ),
    )
    # Prepend dictionary content so that short strings are not charged the compressed block overhead.
    prefix = dictionary[:OPENING_BYTES] + b"\n"
    shuffled = bytes(random.Random(0).sample(candidate, len(candidate)))
    prefix_size, *sizes = (
        len(compressor.compress(prefix + data)) for data in (b"", candidate, shuffled)
    )
    added_bytes, shuffled_bytes = (size - prefix_size for size in sizes)
    # A repeated character compresses even when shuffled, so floor the baseline at the cost of random digits.
    return added_bytes, min(
        1.0,
        added_bytes
        / max(shuffled_bytes, min(len(candidate), 0.4 * len(candidate) + 12)),
    )
