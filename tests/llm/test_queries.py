"""The jobs over whole tables against their libraries or plain Python."""

import base64
import collections
import hashlib
import os
import re
import zlib

import numpy as np
import pytest

import corpus_pipeline
from rankkit.llm import queries

SPACE = " \t\n\v\f\r"


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sha(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def docs(spark, base):
    rows = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text").collect()
    return sorted((r.doc_id, r.text or "") for r in rows)


def result(df, columns):
    assert df.columns == columns.split()
    return sorted(tuple(r) for r in df.collect())


def test_token_ids_counts_and_round_trip(spark, base, docs):
    import tiktoken
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    ids = {i: library.encode(text, add_special_tokens=False).ids for i, text in docs}
    want, start = [], 0
    for i, _ in docs:
        data = np.array([*ids[i], 2], "<u4").tobytes()
        want.append((i, start, len(ids[i]) + 1, zlib.crc32(data)))
        start += len(ids[i]) + 1
    assert result(queries.archived_token_ids(spark, base), "doc_id start n_tokens ids_crc32") == want
    assert result(queries.document_token_counts(spark, base), "doc_id n_bytes n_tokens over_limit") == [
        (i, len(text.encode()), len(ids[i]), len(ids[i]) > 1024) for i, text in docs]

    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    with open(tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    plain = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    own = {i: plain.encode_ordinary(text) for i, text in docs}
    assert result(queries.byte_bpe_round_trip(spark, base), "doc_id n_tokens ids_sha256 decoded_sha256") == [
        (i, len(own[i]), sha(" ".join(map(str, own[i]))), sha(text)) for i, text in docs]


def test_common_lines(spark, base, docs):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(SPACE))

    found = collections.Counter(k for _, text in docs for k in {key(line) for line in text.split("\n")})
    want = []
    for i, text in docs:
        lines = text.split("\n")
        kept = [line for line in lines if not key(line) or found[key(line)] < 10]
        want.append((i, len(lines), len(lines) - len(kept), sha("\n".join(kept))))
    assert result(queries.common_line_removal(spark, base), "doc_id n_lines n_dropped kept_sha256") == want
    assert any(row[2] for row in want)


def test_repeated_strings(spark, base, docs):
    starts = collections.Counter(text[i:i + 400] for _, t in docs if (text := t.encode())
                                 for i in range(len(text) - 399))
    want = []
    for i, t in docs:
        text = t.encode()
        gone = np.zeros(len(text) + 1, int)
        for at in range(len(text) - 399):
            if starts[text[at:at + 400]] > 1:
                gone[at] += 1
                gone[at + 400] -= 1
        gone = np.cumsum(gone)[:-1] > 0
        kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
        spans = int((gone & ~np.concatenate([[False], gone])[:-1]).sum())
        want.append((i, len(text), int(gone.sum()), spans, sha(kept)))
    assert result(queries.repeated_string_removal(spark, base),
                  "doc_id n_bytes n_removed n_spans kept_sha256") == want


def test_known_secrets(spark, base, docs):
    kinds = {
        "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
        "access": (r"(AKIA[A-Z0-9]+)", 1, 18), "hex": (r"([0-9a-f]+)", 1, 16)}
    want = {}
    for i, text in docs:
        spans = [(m.start(), n, kind, m.end()) for n, (kind, (pattern, group, least)) in enumerate(kinds.items())
                 for m in re.finditer(pattern, text) if len(m[group]) >= least]
        count = collections.Counter(kind for *_, kind, _ in spans)
        want[i] = (*(count[kind] for kind in kinds),
                   sha(",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))))
    got = result(queries.secret_spans(spark, base), "doc_id n_assign n_access n_hex base_sha256 spans")
    assert {row[0]: row[1:5] for row in got} == want


def test_near_duplicate_documents(spark, base, docs):
    sets = {}
    for i, text in docs:
        words = re.sub("[A-Z]", lambda m: m[0].lower(), text).encode().split()
        sets[i] = {tuple(words[j:j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and (common := len(sets[a] & sets[b])) and 100 * common >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                root[high] = low
    assert result(queries.document_components(spark, base), "doc_id n_shingles component_id") == [
        (i, len(sets[i]), top(i)) for i, _ in docs]


def test_pipeline_keeps_clean_documents(spark, base, docs):
    kept = corpus_pipeline.run(spark, base)
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars", "token_ids"]
    rows = kept.collect()
    assert len(docs) / 2 < len(rows) <= len(docs)
    assert len({r.doc_id for r in rows}) == len(rows) and {r.doc_id for r in rows} <= {i for i, _ in docs}
    import tokenizers
    library = tokenizers.Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    for r in rows[:50]:
        assert r.token_ids == library.encode(r.text or "", add_special_tokens=False).ids and r.n_chars == len(r.text or "")
