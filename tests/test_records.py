from collections import Counter

from pyspark.sql import functions as F

import brute
from conftest import archive_texts
from asklens.functions.records import ARCHIVE_SCHEMA, encode_record, parse_records
from asklens.operators.records import quality_summary, unparsable_rows
from asklens.plans import archive

# Made-up messages for the test: one good record per rule plus malformed text.
GOLDEN = [
    '{"index_question":0,"question":"Giá đất năm 2025 là bao nhiêu?","url":"https://example.com/q/0",'
    '"tags":["Giá đất"," Đất đai "],"created_date":"08:30 | 23/05/2025"}',
    '{"index_question":"5","question":7,"url":"u","tags":"Thuế","created_date":null}',
    '{"index_question":3000000000,"tags":["a",null],"extra":{"k":1}}',
    '{"question":"x\\u00e1","index_question":2}',
    "[1, 2]", "42", "null", "{}", "", "   ", "{bad", None, '"text"', '{"question": "a"} trailing',
]


def _norm(t):
    return tuple(tuple(x) if isinstance(x, list) else x for x in t)


def _parsed(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], ARCHIVE_SCHEMA)
    return parse_records(df, "json_str")


def test_parse_golden(spark):
    got = [_norm(tuple(r)) for r in _parsed(spark, GOLDEN).collect()]
    assert got == [_norm(brute.parse(t)) for t in GOLDEN]
    assert got[1] == (None, None, "u", None, None)
    assert got[2] == (None, None, None, ("a", None), None)
    assert got[3] == (2, "xá", None, None, None)


def test_parse_matches_json_module(spark, tables_dir):
    texts = archive_texts(tables_dir)
    got = Counter(_norm(tuple(r)) for r in _parsed(spark, texts).collect())
    exp = Counter(_norm(brute.parse(t)) for t in texts)
    assert got == exp


def test_encode_round_trip(spark, tables_dir):
    recs = archive.parse_archive_records(spark, tables_dir)
    enc = recs.select("*", encode_record().alias("value"))
    back = parse_records(enc.select("value", *recs.columns), "value", keep=tuple(
        f"_{c}" for c in []))
    left = Counter(_norm(tuple(r)) for r in recs.collect())
    right = Counter(_norm(tuple(r)) for r in back.collect())
    assert left == right
    sample = enc.where(F.col("question").contains("đ")).select("value").first()
    if sample:
        assert "đ" in sample["value"] and "\\u" not in sample["value"]
    nulls = enc.where(F.col("url").isNull() & F.col("question").isNotNull()).select("value").first()
    if nulls:
        assert '"url":null' in nulls["value"]


def test_encode_escapes_survive(spark):
    # Made-up record with quotes, backslashes, tabs and newlines.
    rows = [(1, 'a "q" \\ b\tc\nd', None, ["x", None], "N/A")]
    df = spark.createDataFrame(rows, "index_question int, question string, url string, "
                                     "tags array<string>, created_date string")
    enc = df.select(encode_record().alias("value"))
    value = enc.first()["value"]
    assert value.startswith('{"index_question":1,"question":')
    back = parse_records(enc, "value").first()
    assert _norm(tuple(back)) == _norm(rows[0])


def _reason(t):
    if t is None:
        return None
    if t.strip() == "":
        return "blank"
    import json
    try:
        v = json.loads(t)
    except ValueError:
        return "malformed"
    return None if isinstance(v, dict) else "not_object"


def test_unparsable_rows(spark, tables_dir):
    texts = archive_texts(tables_dir) + GOLDEN
    df = spark.createDataFrame([(t,) for t in texts], ARCHIVE_SCHEMA)
    got = Counter((r["json_str"], r["reason"]) for r in unparsable_rows(df).collect())
    exp = Counter((t, _reason(t)) for t in texts if t is None or _reason(t) is not None)
    assert got == exp


def test_quality_summary(spark, tables_dir):
    texts = archive_texts(tables_dir)
    df = spark.createDataFrame([(t,) for t in texts], ARCHIVE_SCHEMA)
    got = quality_summary(df).first().asDict()
    recs = [brute.parse(t) for t in texts]
    assert got["rows"] == len(texts)
    assert got["unparsable"] == sum(1 for t in texts if t is None or _reason(t) is not None)
    assert got["null_question"] == sum(r[1] is None for r in recs)
    assert got["empty_question"] == sum(r[1] is not None and "".join(r[1].split()) == "" for r in recs)
    assert got["null_url"] == sum(r[2] is None for r in recs)
    assert got["null_tags"] == sum(r[3] is None for r in recs)
    assert got["empty_tags"] == sum(r[3] == [] for r in recs)
    assert got["na_date"] == sum(r[4] == "N/A" for r in recs)
    assert got["bad_date"] == sum(r[4] is not None and r[4] != "N/A" and brute.read_date(r[4]) is None
                                  for r in recs)
    assert got["distinct_urls"] == len({r[2] for r in recs if r[2] is not None})


def test_latest_record_per_url(spark, tables_dir):
    got = {r["url"]: r for r in archive.latest_record_per_url(spark, tables_dir).collect()}
    exp = brute.latest_per_url([brute.parse(t) for t in archive_texts(tables_dir)])
    assert set(got) == set(exp)
    for url, (rec, copies) in exp.items():
        g = got[url]
        assert (g["index_question"], g["question"], g["tags"], g["created_date"]) == (
            rec[0], rec[1], rec[3], rec[4])
        assert g["copies"] == copies


def test_duplicate_url_report(spark, tables_dir):
    texts = archive_texts(tables_dir)
    by_url = {}
    for t in texts:
        r = brute.parse(t)
        if r[2] is not None:
            by_url.setdefault(r[2], []).append((t, r))
    exp = {}
    for url, rows in by_url.items():
        if len(rows) >= 2:
            exp[url] = (len(rows), len(rows) - len({t for t, _ in rows}),
                        len({r[1] for _, r in rows if r[1] is not None}),
                        len({r[4] for _, r in rows if r[4] is not None}))
    got = {r["url"]: (r["rows"], r["exact_repeats"], r["distinct_questions"], r["distinct_dates"])
           for r in archive.duplicate_url_report(spark, tables_dir).collect()}
    assert got == exp
