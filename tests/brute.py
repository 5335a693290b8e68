"""Plain-Python versions of the jobs' rules, applied row by row to small inputs.

They restate each rule directly (``json.loads``, ``str`` methods, ``datetime``)
so the Spark jobs can be compared with an independent computation.
"""

from __future__ import annotations

import json
import math
import re
import unicodedata
from collections import Counter
from datetime import datetime

VOWELS = "aăâeêioôơuưy"
TONES = ("̀", "́", "̉", "̃", "̣")
VI = {unicodedata.normalize("NFC", v + t) for v in VOWELS for t in TONES} | set(VOWELS) | {"đ"}
VI = {c for c in VI if not c.isascii()}
VI_UP = {c.upper() for c in VI}
ASCII_LETTERS = set("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")
DIGITS = set("0123456789")

ALNUM = ASCII_LETTERS | DIGITS | VI | VI_UP
LETTERS = ASCII_LETTERS | VI | VI_UP
CLUSTER = ASCII_LETTERS | DIGITS | VI


def parse(text):
    none = (None, None, None, None, None)
    if text is None:
        return none
    try:
        d = json.loads(text)
    except ValueError:
        return none
    if not isinstance(d, dict):
        return none
    iq = d.get("index_question")
    if not (type(iq) is int and -2 ** 31 <= iq < 2 ** 31):
        iq = None

    def s(k):
        v = d.get(k)
        return v if isinstance(v, str) else None

    tags = d.get("tags")
    if isinstance(tags, list):
        tags = [t if t is None or isinstance(t, str) else json.dumps(t) for t in tags]
    else:
        tags = None
    return (iq, s("question"), s("url"), tags, s("created_date"))


def squash(text, allowed):
    out, gap = [], False
    for ch in text:
        if ch in allowed:
            out.append(ch)
            gap = False
        elif not gap:
            out.append(" ")
            gap = True
    return "".join(out).lower().strip(" ")


def clean_alnum(q):
    return squash(q or "", ALNUM)


def clean_letters(q):
    return squash(q or "", LETTERS)


def clean_cluster(q):
    return None if q is None else squash(q, CLUSTER)


def words(q, stops):
    return [t for t in clean_alnum(q).split(" ") if t and t not in stops]


def word_counts(questions, stops):
    c = Counter()
    for q in questions:
        c.update(words(q, stops))
    return c


def norm_tag(t):
    return None if t is None else t.strip(" ").lower()


def tag_counts(tag_lists, normalize=True):
    c = Counter()
    for tags in tag_lists:
        for t in tags or []:
            c[norm_tag(t) if normalize else t] += 1
    return c


STRICT = re.compile(r"^\d{2}:\d{2} \| \d{2}/\d{2}/\d{4}")
LENIENT = re.compile(r"^\d{1,2}:\d{1,2} \| \d{1,2}/\d{1,2}/\d{4}")


def read_date(text, lenient=False):
    if text is None:
        return None
    if lenient:
        text = text.strip()
    if not (LENIENT if lenient else STRICT).fullmatch(text):
        return None
    h, m, d, mo, y = (int(x) for x in re.split(r"\D+", text))
    try:
        return datetime(y, mo, d, h, m)
    except ValueError:
        return None


def month_year(text):
    ts = read_date(text)
    return None if ts is None else f"{ts.year:04d}-{ts.month:02d}"


def _sort_key(v):
    """Order with nulls lowest, as the jobs compare records."""
    if v is None:
        return (0,)
    if isinstance(v, list):
        return (1, [_sort_key(x) for x in v])
    return (1, v)


def latest_per_url(recs):
    best, copies = {}, Counter()
    for r in recs:
        iq, q, url, tags, cd = r
        if url is None:
            continue
        copies[url] += 1
        key = (_sort_key(iq), _sort_key(q), _sort_key(tags), _sort_key(cd))
        if url not in best or key > best[url][0]:
            best[url] = (key, r)
    return {u: (v[1], copies[u]) for u, v in best.items()}


def tfidf_terms(q, stops):
    return [t for t in clean_letters(q).split(" ") if t not in stops]


def mean_tfidf(questions, stops, cap=22_300, min_df=3):
    n = len(questions)
    df, cf = Counter(), Counter()
    for q in questions:
        toks = [t for t in tfidf_terms(q, stops) if t != ""]
        cf.update(toks)
        df.update(set(toks))
    cand = sorted((w for w in df if df[w] >= min_df), key=lambda w: (-cf[w], w))[:cap]
    return {w: (cf[w] / df[w]) * math.log((n + 1) / (df[w] + 1)) for w in cand}, cand, df, cf


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """MurmurHash3 x86 32-bit, as a signed int."""
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed & 0xFFFFFFFF
    n = len(data) // 4
    for i in range(n):
        k = int.from_bytes(data[4 * i:4 * i + 4], "little")
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail = data[4 * n:]
    k = 0
    if len(tail) >= 3:
        k ^= tail[2] << 16
    if len(tail) >= 2:
        k ^= tail[1] << 8
    if len(tail) >= 1:
        k ^= tail[0]
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= (1 << 31) else h


def bucket(token: str, n: int = 10_000) -> int:
    return murmur3_32(token.encode("utf-8")) % n
