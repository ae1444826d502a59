"""Detect credentials in text: a few fixed formats, plus any incompressible string in a sensitive context.

Each candidate is appended to its surrounding text and compressed with zstandard, using a dictionary of identifiers.
Names and placeholders reuse substrings the compressor has seen and add few bytes, whereas a real secret adds many.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.columns import column, clean_text

NOVEL = "novel"
PLACEHOLDER = "[SECRET]"
SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, novelty: double, match_start: long>>"

# Fixed formats: a regex whose last group captures the secret, and that group's minimum length.
SECRET_FORMATS = {
    "assign": (
        rb"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (rb"(AKIA[A-Z0-9]+)", 20),
    "hex": (rb"([0-9a-f]{24,})", 24),
}

# Short strings compress poorly regardless of content, so a candidate's threshold rises by the penalty for each
# character it falls short of LONG_VALUE_LENGTH.
LONG_VALUE_LENGTH = 12
SHORT_VALUE_PENALTY_BYTES = 0.25

# Match the value after a sensitive name, URL scheme, vendor prefix or key header in lowercased text; the last group is
# the candidate. Short values use a lookahead, since they may be the name of the next value.
_LONG_VALUE_PATTERN = (
    rb"([a-z0-9+/_~!@#$%^&*-][a-z0-9+/_~!@#$%^&*.=-]{10,}[a-z0-9+/_=-])"
)
_SHORT_VALUE_PATTERN = (
    rb"([a-z0-9+/_~!@#$%^&*-][a-z0-9+/_~!@#$%^&*.=-]{4,}[a-z0-9+/_~!@#$%^&*=-])"
)
_VALUE_PATTERN = (
    rb"(?:" + _LONG_VALUE_PATTERN + rb"|(?=" + _SHORT_VALUE_PATTERN + rb"))"
)
SENSITIVE_CONTEXT_PATTERNS = (
    rb"(?:pass|pwd|secret|token|key|credential|auth|bearer|signature|session|cookie|salt)[\w.-]{0,40}"
    rb"""["'\]]{0,2}(?:[ \t]{0,40}[:=(,>]{1,2}[ \t]{0,40}| is | )["'`]?(?:bearer |basic |token )?"""
    + _VALUE_PATTERN,
    rb"://[^\s:/@]{0,64}:([^\s/@]{6,})@",
    rb"\b((?:gh[opsu]_|github_pat_|glpat-|sk[-_]|xox[abp]-|aiza|eyj)[\w.-]{16,}\w)",
    rb"private key-----\s+([a-z0-9+/=][a-z0-9+/=\s]{30,}[a-z0-9+/=])",
)

# Words commonly found in identifiers and placeholders in code and configuration.
IDENTIFIER_WORDS = """
    access account admin application authentication authorization bearer build cache certificate change client config
    configuration connection context cookie create credential credentials current database default development dummy
    encryption environ environment example factory file from generate getenv handler hash header here identifier insert
    instance key load local manager name object options parameter password path placeholder private process production
    property provider public read redacted refresh replace request required response sample secret security server
    service session settings signature signing store string system test this token update user username value variable
    with your
""".split()

# zstandard stores very short inputs uncompressed and skips matching in the last bytes, so inputs are padded. The plain
# words also bias its entropy coder toward short codes for letters.
_PLAIN_WORDS = b"the quick brown fox jumps over a lazy dog, and then it rests in its nest under an old alder tree\n"
_COMPRESSION_PREFIX = bytes(64) + _PLAIN_WORDS
_COMPRESSION_SUFFIX = bytes(16)


class Span(NamedTuple):
    """A secret's offsets in code points, end exclusive. ``novelty`` is set only for compression-based detections.

    ``match_start`` is the start of the full match: the variable name for an assignment, otherwise ``start``.
    """

    kind: str
    start: int
    end: int
    novelty: float | None
    match_start: int


class SecretScanner:
    """Flags candidates that add at least ``min_novelty`` compressed bytes per character; short ones need more."""

    def __init__(
        self,
        identifiers: Sequence[str] = (),
        min_novelty: float = 0.72,
        context_chars: int = 1024,
    ):
        self._min_novelty = min_novelty
        self._context_chars = context_chars
        words = dict.fromkeys([*identifiers, *IDENTIFIER_WORDS])
        variants = "".join(
            f"{word.title()}.{word}_{word}_{word.upper()}_-{word}-" for word in words
        ).encode()
        dictionary = zstandard.ZstdCompressionDict(
            variants, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        # Allow three-byte matches, and omit the frame's content size field, which would vary with the candidate.
        parameters = zstandard.ZstdCompressionParameters.from_level(
            16,
            source_size=2 * context_chars,
            dict_size=len(variants),
            min_match=3,
            write_content_size=False,
        )
        self._compressor = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=parameters
        )

    def spans(self, text: str) -> list[Span]:
        """Return all secret spans, sorted by start and then by kind in ``SECRET_FORMATS`` order, ``novel`` last.

        Spans of different kinds may overlap.
        """
        # One byte per code point preserves the offsets, and secrets are ASCII.
        ascii_text = text.encode("ascii", "replace")
        detected = [
            Span(kind, *match.span(match.lastindex), None, match.start())
            for kind, (pattern, min_length) in SECRET_FORMATS.items()
            for match in re.finditer(pattern, ascii_text)
            if len(match[match.lastindex]) >= min_length
        ]
        candidates = _find_candidates(ascii_text)
        scored = (
            Span(NOVEL, start, end, self.novelty(ascii_text, start, end), start)
            for start, end in candidates
        )
        detected += [
            span
            for span in scored
            if span.novelty >= self._threshold(span.end - span.start)
        ]
        return sorted(detected, key=lambda span: span.start)

    def novelty(self, text: bytes, start: int, end: int) -> float:
        """Return the compressed bytes per character that a candidate adds to its context."""
        candidate = text[start:end]
        surrounding_text = (
            text[end : end + self._context_chars]
            + text[max(0, start - self._context_chars) : start]
        )
        # Remove other occurrences so that a repeated secret does not compress against itself.
        context = surrounding_text.replace(candidate, b"")
        return (
            self._compressed_size(context + candidate) - self._compressed_size(context)
        ) / len(candidate)

    def _threshold(self, length: int) -> float:
        return (
            self._min_novelty
            + SHORT_VALUE_PENALTY_BYTES * max(LONG_VALUE_LENGTH - length, 0) / length
        )

    def _compressed_size(self, data: bytes) -> int:
        return len(
            self._compressor.compress(_COMPRESSION_PREFIX + data + _COMPRESSION_SUFFIX)
        )


def learn_identifiers(
    documents: DataFrame, vocab_size: int = 2000, text_column: str = "text"
) -> list[str]:
    """Return the ``vocab_size`` words found in the most distinct compound identifiers, most frequent last.

    A word must occur in at least three identifiers, so a secret stays out of the dictionary however often it is copied.
    """
    compound_pattern = r"\b(?=[A-Za-z0-9]*?(?:_|[a-z][A-Z]))\w++"
    names = documents.select(
        F.explode(
            F.regexp_extract_all(clean_text(text_column), F.lit(compound_pattern), 0)
        ).alias("name")
    )
    parts = F.array_distinct(
        F.regexp_extract_all("name", F.lit("[A-Z]?[a-z]{4,24}|[A-Z]{5,24}"), 0)
    )
    word_counts = (
        names.distinct()
        .select(F.explode(parts).alias("word"))
        .groupBy(F.lower("word").alias("word"))
        .count()
    )
    top_words = (
        word_counts.filter("count >= 3")
        .orderBy(F.desc("count"), "word")
        .take(vocab_size)
    )
    return [row.word for row in reversed(top_words)]


def scan_secrets(
    documents: DataFrame,
    identifiers: Sequence[str] = (),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's id and the ``spans`` that ``SecretScanner`` detects with the given identifiers.

    Null or empty text has no spans, duplicate rows are preserved, and empty input returns no rows.
    """

    @F.arrow_udf(SPANS_SCHEMA)
    def find_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = SecretScanner(identifiers)
        span_type = pa.struct(
            zip(
                Span._fields,
                (pa.string(), pa.int64(), pa.int64(), pa.float64(), pa.int64()),
            )
        )
        for texts in batches:
            yield pa.array(
                [scanner.spans(text.as_py()) for text in texts], pa.list_(span_type)
            )

    return documents.select(
        column(id_column), find_spans(clean_text(text_column)).alias("spans")
    )


def redact_secrets(
    documents: DataFrame, identifiers: Sequence[str] = (), *, text_column: str = "text"
) -> DataFrame:
    """Replace each run of overlapping secrets with ``[SECRET]``, keeping all rows and columns. Null text stays null."""

    @F.arrow_udf("string")
    def redact_or_null(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = SecretScanner(identifiers)
        for texts in batches:
            yield pa.array(
                [_redact_text(text.as_py(), scanner) for text in texts], pa.string()
            )

    return documents.withColumn(
        text_column,
        F.coalesce(redact_or_null(clean_text(text_column)), column(text_column)),
    )


def _find_candidates(text: bytes) -> list[tuple[int, int]]:
    lowered = text.lower()
    spans = {
        match.span(match.lastindex)
        for pattern in SENSITIVE_CONTEXT_PATTERNS
        for match in re.finditer(pattern, lowered)
    }
    return sorted(span for span in spans if not _is_prose(text, *span))


def _is_prose(text: bytes, start: int, end: int) -> bool:
    """Return whether a candidate is an ordinary word following another word, as in "the key consideration"."""
    follows_word = re.fullmatch(rb"[\w,] ", text[max(0, start - 2) : start])
    return bool(
        follows_word
        and re.fullmatch(rb"(?:[A-Z]?[a-z-]++|[A-Z-]++)\W*+", text[start:end])
    )


def _redact_text(text: str, scanner: SecretScanner) -> str | None:
    segments, cursor = [], 0
    for span in scanner.spans(text):
        if span.start >= cursor:
            segments.append(text[cursor : span.start])
        cursor = max(cursor, span.end)
    return PLACEHOLDER.join([*segments, text[cursor:]]) if segments else None
