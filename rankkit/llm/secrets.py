"""Find credentials in document texts: known forms, and random strings."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankkit.llm.byte_bpe import encoding

#: Known forms by kind: a pattern, the group whose length counts, its minimum.
FORMS = {
    "assign": (re.compile(r"(?ai:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
                          r"([A-Za-z0-9+/_.=-]+)"), 1, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}
KINDS = (*FORMS, "random")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
#: Strings that look random but are public: digests of the usual lengths,
#: UUIDs, plain numbers, and paths or words joined by hyphens or slashes. Words
#: are in lower case, in upper case or capitalized; other letters may be a key.
_PUBLIC = re.compile(r"(?i:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}"
                     r"|[0-9a-f]{128}|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})"
                     r"|[0-9_+=/-]+|(?:[/_=+-]|(?:[A-Z]?[a-z]+|[A-Z]+)(?![A-Za-z]))*")


def find_secrets(text: str, chars_per_token, max_ratio: float) -> Iterator[tuple[int, int, str]]:
    """Spans (start, end, kind) in code points, end exclusive."""
    for kind, (pattern, group, least) in FORMS.items():
        for m in pattern.finditer(text):
            if m.end(group) - m.start(group) >= least:
                yield m.start(), m.end(), kind
    for m in _CANDIDATE.finditer(text):
        if not _PUBLIC.fullmatch(m[0]) and chars_per_token(m[0]) <= max_ratio:
            yield m.start(), m.end(), "random"


def scan_secrets(docs: DataFrame, rank_file: str, text_col: str = "text",
                 max_ratio: float = 2.0) -> DataFrame:
    """Add ``secrets``: array of (start, end, kind) ordered by start, then kind.

    Kinds ``assign`` (a value set to a password-like name), ``access`` (access
    key ids) and ``hex`` (long hexadecimal runs) are known forms. Kind
    ``random`` marks strings that a tokenizer's vocabulary compresses badly, to
    at most ``max_ratio`` characters a token: words and names are made of known
    pieces, keys are not. Digests, UUIDs, numbers and joined words are left
    out. ``rank_file`` must exist on every executor. Null texts hold none.
    """
    def scan(texts: pa.Array) -> pa.Array:
        bpe = encoding(rank_file)

        def chars_per_token(string: str) -> float:
            return len(string) / len(bpe.encode_ordinary(string))

        out = []
        for text in texts.to_pylist():
            spans = find_secrets(text or "", chars_per_token, max_ratio)
            out.append([{"start": s, "end": e, "kind": k} for s, e, k in
                        sorted(spans, key=lambda x: (x[0], KINDS.index(x[2])))])
        return pa.array(out, pa.list_(pa.struct(
            [("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())])))

    return docs.withColumn("secrets", F.arrow_udf(
        scan, "array<struct<start int, end int, kind string>>")(text_col))
