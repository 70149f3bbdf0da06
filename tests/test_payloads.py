"""Payload parsers against plain-Python readings of the same rows."""

from __future__ import annotations

import json
import math
import os
import re
import struct

import pandas as pd
import pyarrow as pa
import pytest

from daybook.sources import remote_write

FLOAT_TOKEN = re.compile(r"[-+]?(\d+(\.\d*)?([eE][-+]?\d+)?|\.\d+([eE][-+]?\d+)?|NaN|Inf|Infinity)")
NAME = re.compile(r"[a-zA-Z_:][a-zA-Z0-9_:]*")


def parse_line(line: str):
    """Character-level reading of one exposition line; None when it does not parse."""
    s = line.strip()
    if not s or s.startswith("#"):
        return None
    m = NAME.match(s)
    if not m:
        return None
    name, pos, labels = m.group(0), m.end(), {}
    if pos < len(s) and s[pos] == "{":
        pos += 1
        while True:
            while pos < len(s) and s[pos] == " ":
                pos += 1
            if pos < len(s) and s[pos] == "}":
                pos += 1
                break
            km = NAME.match(s, pos)
            if not km or s[km.end():km.end() + 2] != '="':
                return None
            key, pos, val = km.group(0), km.end() + 2, []
            while True:
                if pos >= len(s):
                    return None
                c = s[pos]
                if c == "\\":
                    if pos + 1 >= len(s):
                        return None
                    nxt = s[pos + 1]
                    val.append({"n": "\n", "\\": "\\", '"': '"'}.get(nxt, "\\" + nxt))
                    pos += 2
                elif c == '"':
                    pos += 1
                    break
                else:
                    val.append(c)
                    pos += 1
            labels[key] = "".join(val)
            while pos < len(s) and s[pos] == " ":
                pos += 1
            if pos < len(s) and s[pos] == ",":
                pos += 1
            elif pos < len(s) and s[pos] == "}":
                pos += 1
                break
            else:
                return None
    rest = s[pos:]
    if not rest or not rest[0].isspace():
        return None
    parts = rest.split()
    if len(parts) not in (1, 2) or not FLOAT_TOKEN.fullmatch(parts[0]):
        return None
    if len(parts) == 2 and not re.fullmatch(r"-?\d+", parts[1]):
        return None
    tok = parts[0].replace("Infinity", "inf").replace("Inf", "inf")
    ts = int(parts[1]) if len(parts) == 2 else None
    job = labels.pop("job", None)
    return name, job, labels, float(tok), ts


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if isinstance(v, list):
        return tuple(v)
    return v


def _table(sf_small, name):
    return pd.read_parquet(os.path.join(sf_small, f"{name}.parquet"))


ODD_LINES = [
    # Made-up lines for the test: escapes, repeated keys, spacing and junk.
    (1, 'm_a{job="j",k="a\\"b\\\\c\\nd"} 1.5 1700000000000'),
    (2, "  m_b 2e3  "),
    (3, 'm_c{k="1",k="2"} NaN'),
    (4, "m_d{} +Inf 5"),
    (5, "# HELP m_e text"),
    (6, "m_f{k=1} 3"),
    (7, "m_g -Inf"),
    (8, 'm_h{a="x",} 7 -3'),
    (9, "m_i 1 2 3"),
    (10, ""),
]


def _float_or_none(x):
    try:
        return float(x)
    except (TypeError, ValueError):
        return None


# --- push bodies -------------------------------------------------------------

def _varint(n: int) -> bytes:
    n &= (1 << 64) - 1
    out = bytearray()
    while True:
        b = n & 0x7F
        n >>= 7
        out.append(b | (0x80 if n else 0))
        if not n:
            return bytes(out)


def _ld(field: int, payload: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(payload)) + payload


def encode_write_request(series) -> bytes:
    body = b""
    for labels, samples in series:
        ts = b""
        for k, v in labels:
            ts += _ld(1, _ld(1, k.encode()) + _ld(2, v.encode()))
        for value, t in samples:
            ts += _ld(2, _varint(1 << 3 | 1) + struct.pack("<d", value) + _varint(2 << 3) + _varint(t))
        body += _ld(1, ts)
    return body


def snappy_block(raw: bytes) -> bytes:
    """A valid snappy block made of literal runs (no back references)."""
    out = bytearray(_varint(len(raw)))
    for i in range(0, len(raw), 60):
        chunk = raw[i:i + 60]
        out.append((len(chunk) - 1) << 2)
        out += chunk
    return bytes(out)


def test_remote_write_round_trip_and_failures(spark):
    series = [
        ([("__name__", "m1"), ("job", "j"), ("biz_date", "01/02/2025"), ("k", "a"), ("k", "b")],
         [(1.5, 1738368000000), (float("nan"), -5)]),
        ([("__name__", "m2")], [(2.0, 7)]),
        ([("job", "j2")], []),
    ]
    raw = encode_write_request(series)
    # Made-up bodies for the test: valid snappy, plain, truncated and random bytes.
    rows = [
        (1, "snappy", snappy_block(raw)),
        (2, None, raw),
        (3, "snappy", snappy_block(raw)[:-7]),
        (4, "snappy", bytes(range(7, 200, 3))),
        (5, None, b""),
    ]
    df = spark.createDataFrame(rows, "request_id long, content_encoding string, body binary")
    out = remote_write.decode_requests(df).collect()
    by_req = {}
    for r in out:
        by_req.setdefault(r.request_id, []).append(r)
    assert all(r.decoded for r in by_req[1]) and all(r.decoded for r in by_req[2])
    assert [r.decoded for r in by_req[3]] == [False]
    assert [r.decoded for r in by_req[4]] == [False]
    assert [(r.decoded, r.sample_index) for r in by_req[5]] == [(True, None)]
    samples = sorted(
        (r.series_index, r.sample_index, r.metric_name, r.job, tuple(sorted(r.labels.items())), _norm(r.value),
         r.timestamp_ms)
        for r in by_req[1]
    )
    assert samples == [
        (0, 0, "m1", "j", (("biz_date", "01/02/2025"), ("k", "b")), 1.5, 1738368000000),
        (0, 1, "m1", "j", (("biz_date", "01/02/2025"), ("k", "b")), "NaN", -5),
        (1, 0, "m2", None, (), 2.0, 7),
    ]


def test_snappy_block_matches_arrow_codec():
    raw = b"abc" * 50
    assert remote_write.decompress_snappy_block(snappy_block(raw)) == raw
    compressed = pa.compress(raw, codec="snappy", asbytes=True)
    assert remote_write.decompress_snappy_block(compressed) == raw


@pytest.mark.parametrize("bad", [b"\x05\x01", b"\xff" * 11])
def test_decode_errors(bad):
    with pytest.raises(remote_write.DecodeError):
        remote_write.decode_body(bad, "snappy")
