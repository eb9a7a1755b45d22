"""Golden cases for the column expressions: tokens, words, clients, fields."""

import datetime as dt

from pyspark.sql import functions as F

from linetally.functions import (
    client_key,
    event_time,
    java_double_text,
    normalize_word,
    request_fields,
    token_array,
    well_formed_access_line,
)
from linetally.sources import tsv


def one_col(spark, values, name="value"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_tokens_split_on_five_delimiters_only(spark):
    lines = [" a\tb\f a ", "", "x\x0by x\xa0y", "a\rb\nc", "   "]
    got = [r[0] for r in one_col(spark, lines).select(token_array(F.col("value"))).collect()]
    assert got == [["a", "b", "a"], [], ["x\x0by", "x\xa0y"], ["a", "b", "c"], []]


def test_normalize_words(spark):
    cases = {
        "Hello,": "hello",
        "HELLO!": "hello",
        "why?": "why?",
        "wait...": "wait..",
        ".": "",
        "Été.": "été",
        "a. ": "a. ",
        "ΟΔΟΣ": "οδος",
        "ΟΔΟΣ,": "οδος",
        "İ": "i̇",
        "ﬁne": "ﬁne",
        "!!": "!",
    }
    df = one_col(spark, list(cases), "token")
    got = dict(df.select("token", normalize_word(F.col("token"))).collect())
    assert got == cases


def test_client_key(spark):
    cases = {
        "1.1.1.1": "1.1.1.1",
        "not-an-ip x": "not-an-ip",
        "a\tb c": "a\tb",
        "": "",
        " 2.2.2.2 x": "",
        "   ": "",
        "10.0.0.1  - x": "10.0.0.1",
    }
    df = one_col(spark, list(cases))
    assert dict(df.select("value", client_key(F.col("value"))).collect()) == cases


def test_customer_lines_parse_and_reject(spark):
    # Made-up customer lines, valid and broken.
    lines = [
        ("01\tAnn\textra", (1, "Ann")),
        ("1\t\tx", (1, "")),
        ('1\t "Ann" ', (1, ' "Ann" ')),
        ("1\tAnn\t\t", (1, "Ann")),
        ("+5\tPlus", (5, "Plus")),
        ("-5\tMinus", (-5, "Minus")),
        ("1\t", None),
        ("1 Ann", None),
        ("id\tname", None),
        ("", None),
        (" 12\tLead space", None),
        ("C12\tLetter", None),
        ("99999999999999999999\tToo big", None),
        ("9223372036854775807\tMax", (9223372036854775807, "Max")),
    ]
    df = spark.createDataFrame(
        [(i, "f.tsv", i + 1, v) for i, (v, _) in enumerate(lines)],
        "line_id long, file_name string, line_no long, value string",
    )
    parsed = {r.line_id: (r.id, r.name) for r in tsv.parse_customer_lines(df).collect()}
    rejected = {r.line_id for r in tsv.reject_customer_lines(df).collect()}
    for i, (_, want) in enumerate(lines):
        if want is None:
            assert i in rejected and i not in parsed
        else:
            assert parsed[i] == want and i not in rejected


def test_purchase_amounts(spark):
    # Made-up purchase lines covering the amount spellings.
    lines = [
        ("1\t10.50\t2026-03-01", 10.5, "10.50", dt.date(2026, 3, 1)),
        ("1\t1.0e+01", 10.0, "1.0e+01", None),
        ("2\t-0.0\t2026-02-30", 0.0, "-0.0", None),
        ("3\t 2.46\t05/03/2026", 2.46, " 2.46", None),
        ("4\t.5\t2026-03-02\textra", 0.5, ".5", dt.date(2026, 3, 2)),
        ("5\t-28.91\t", -28.91, "-28.91", None),
        ("6\tinf\t2026-03-01", None, None, None),
        ("7\tN/A", None, None, None),
        ("8\t15,43", None, None, None),
        ("9\t\t2026-03-01", None, None, None),
        ("10\t", None, None, None),
        ("id\tamount\tdate", None, None, None),
        ("11 5.0 2026-03-01", None, None, None),
        ("12\tnan", None, None, None),
    ]
    df = spark.createDataFrame(
        [(i, "p.tsv", i + 1, v[0]) for i, v in enumerate(lines)],
        "line_id long, file_name string, line_no long, value string",
    )
    rec = {r.line_id: r for r in tsv.purchase_records(df).collect()}
    for i, (_, amount, text, day) in enumerate(lines):
        r = rec[i]
        if amount is None:
            assert not r.valid
        else:
            assert r.valid and r.amount == amount and r.amount_text == text and r.day == day
    neg_zero = rec[2].amount
    assert str(neg_zero) == "0.0"


def test_count_lines(spark):
    lines = [
        ("10.0.0.1\t0004", 4),
        ("10.0.0.1\t-3", -3),
        ("\t5", 5),
        ("x\t2147483647\textra", 2147483647),
        ("x\t2147483648", None),
        ("x\tn/a", None),
        ("x\t", None),
        ("x 3", None),
        ("", None),
    ]
    df = spark.createDataFrame(
        [(i, "c", i + 1, v) for i, (v, _) in enumerate(lines)],
        "line_id long, file_name string, line_no long, value string",
    )
    got = {r.line_id: r.cnt for r in tsv.parse_count_lines(df).collect()}
    want = {i: c for i, (_, c) in enumerate(lines) if c is not None}
    assert got == want


def test_event_time_and_request(spark):
    # Made-up access log lines.
    lines = [
        '1.2.3.4 - - [01/Mar/2026:07:31:27 +0800] "GET /a HTTP/1.1" 200 123 "-" "ua"',
        '1.2.3.4 - - [01/Mar/2026:23:00:00 -0500] "POST /b?x=1 HTTP/2.0" 404 - "r" "u"',
        '1.2.3.4 - - [01/mar/2026:07:31:27 +0800] "GET /a HTTP/1.1" 200 1 "-" "ua"',
        '1.2.3.4 - - [31/Feb/2026:07:31:27 +0000] "GET /a HTTP/1.1" 200 1 "-" "ua"',
        '1.2.3.4 - - [01/Mar/2026:07:31:27 +0000] "GET /a b HTTP/1.1" 200 1 "-" "ua"',
        '1.2.3.4 - - [01/Mar/2026:07:31:27 +0000] "GET /trunc',
        '[02/Mar/2026:00:00:00 +0000] "GET /c HTTP/1.0" 301 7',
        "",
    ]
    df = one_col(spark, lines).select(
        event_time(F.col("value")).alias("ts"), request_fields(F.col("value")).alias("r")
    )
    rows = df.collect()
    utc = dt.datetime
    assert rows[0].ts == utc(2026, 2, 28, 23, 31, 27)
    assert (rows[0].r.method, rows[0].r.path, rows[0].r.status, rows[0].r.bytes) == (
        "GET", "/a", 200, 123,
    )
    assert rows[1].ts == utc(2026, 3, 2, 4, 0, 0)
    assert rows[1].r.bytes == 0 and rows[1].r.path == "/b?x=1"
    assert rows[2].ts is None
    assert rows[3].ts is None
    assert rows[4].ts is not None and rows[4].r is None
    assert rows[5].r is None
    assert rows[6].r.status == 301 and rows[6].r.bytes == 7
    assert rows[7].ts is None and rows[7].r is None


def test_well_formed_access_line(spark):
    good = '10.0.0.1 - bob [01/Mar/2026:07:31:27 +0800] "GET /a HTTP/1.1" 200 12 "ref" "agent x"'
    cases = {
        good: True,
        good.replace("200 12", "200 -"): True,
        good.replace(' "GET', '  "GET'): False,
        good + " extra": False,
        good.replace("Mar", "mar"): False,
        good.replace('"agent x"', '"agent "x"'): False,
        good.replace("10.0.0.1 ", "10.0.0.1\t"): False,
        "": False,
    }
    df = one_col(spark, list(cases))
    got = dict(df.select("value", well_formed_access_line(F.col("value"))).collect())
    assert got == cases


def test_java_double_text(spark):
    df = spark.createDataFrame([(50.0,), (1e7,), (0.001,), (0.0001,), (10.5,), (-5.0,)], "d double")
    got = [r[0] for r in df.select(java_double_text(F.col("d"))).collect()]
    assert got == ["50.0", "1.0E7", "0.001", "1.0E-4", "10.5", "-5.0"]


def test_only_the_first_stamp_counts(spark):
    # Made-up line with two stamps; only the second is followed by a request.
    line = (
        "h - - [01/Mar/2026:00:00:00 +0000] x "
        '[02/Mar/2026:00:00:00 +0000] "GET / HTTP/1.1" 200 1'
    )
    row = one_col(spark, [line]).select(
        event_time(F.col("value")).alias("ts"), request_fields(F.col("value")).alias("r")
    ).first()
    assert row.ts == dt.datetime(2026, 3, 1) and row.r is None


def test_null_lines_go_to_quarantine(spark):
    # Made-up rows including a NULL line, which the stored tables never hold.
    df = spark.createDataFrame(
        [(1, "f", 1, None), (2, "f", 2, "1\tAnn"), (3, "f", 3, "5\t2.5"), (4, "f", 4, "ip\t3")],
        "line_id long, file_name string, line_no long, value string",
    )
    for parse, reject in (
        (tsv.parse_customer_lines, tsv.reject_customer_lines),
        (tsv.parse_purchase_lines, tsv.reject_purchase_lines),
        (tsv.parse_count_lines, tsv.reject_count_lines),
    ):
        kept = {r.line_id for r in parse(df).collect()}
        rejected = {r.line_id for r in reject(df).collect()}
        assert 1 in rejected and not kept & rejected and kept | rejected == {1, 2, 3, 4}
    flags = df.select(well_formed_access_line(F.col("value"))).collect()
    assert [r[0] for r in flags] == [False, False, False, False]


def test_words_match_a_plain_python_version(spark):
    import random
    import re

    # Random made-up lines over an alphabet of delimiters, punctuation and
    # letters whose lower-casing depends on context.
    alphabet = list("aZ .,!?\t\n\r\f\x0b\xa0 ") + ["Σ", "ΑΣ", "İ", "É", "ﬁ", "...", "  "]
    rng = random.Random(99)
    lines = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12))) for _ in range(3000)]

    def words_of(text):
        out = []
        for token in re.findall(r"[^ \t\n\r\f]+", text):
            low = token.lower()
            out.append(low[:-1] if low[-1:] in (",", ".", "!") else low)
        return out

    df = spark.createDataFrame(list(enumerate(lines)), "i long, value string")
    words = F.transform(token_array(F.col("value")), normalize_word).alias("w")
    got = {r.i: r.w for r in df.select("i", words).collect()}
    for i, text in enumerate(lines):
        assert got[i] == words_of(text), (text, got[i])


def test_purchase_parsing_matches_a_plain_python_version(spark):
    import random
    import re

    # Random made-up purchase lines built from field-like pieces.
    pieces = ["1", "07", "-3", "+4", "9223372036854775808", "x", "", " ", "\t", "\t\t",
              "10.50", ".5", "5.", "1e3", "-0.0", "1,5", "N/A", "inf", " 2.5 ", "2026-03-01"]
    rng = random.Random(7)
    lines = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 6))) for _ in range(3000)]

    def parse(text):
        fields = re.sub(r"\t+\Z", "", text).split("\t")
        if len(fields) < 2 or not re.fullmatch(r"[+-]?[0-9]+", fields[0]):
            return None
        ident = int(fields[0])
        if not -(2**63) <= ident < 2**63:
            return None
        amount_text = fields[1].strip(" ")
        if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", amount_text):
            return None
        amount = float(amount_text)
        return ident, (0.0 if amount == 0 else amount), fields[1]

    df = spark.createDataFrame(
        [(i, "p", i, v) for i, v in enumerate(lines)],
        "line_id long, file_name string, line_no long, value string",
    )
    got = {r.line_id: (r.id, r.amount, r.amount_text) for r in tsv.parse_purchase_lines(df).collect()}
    for i, text in enumerate(lines):
        assert got.get(i) == parse(text), (text, got.get(i))


def test_log_fields_match_a_plain_python_version(spark):
    import random
    import re

    # Random made-up log lines assembled from valid and invalid parts.
    rng = random.Random(5)
    parts = {
        "client": ["10.0.0.1", "", "-", "a\tb", "[::1]"],
        "day": ["01", "31", "29", "1"],
        "mon": ["Mar", "Feb", "mar", "Foo"],
        "hms": ["07:31:27", "23:59:59", "24:00:00", "12:60:00", "00:00:60"],
        "off": ["+0000", "+0800", "-0530", "+1900", "0800"],
        "gap": [" ", "  ", ""],
        "req": ['"GET /a HTTP/1.1"', '"GET /a b HTTP/1.1"', '"POST /x?y=1 HTTP/2.0"', '"GET"'],
        "status": ["200", "404", "20", "2000"],
        "bytes": ["123", "-", "", "12a"],
        "tail": ["", " ", ' "-" "ua"', "x"],
    }
    lines = []
    for _ in range(3000):
        p = {k: rng.choice(v) for k, v in parts.items()}
        lines.append(
            f"{p['client']} - - [{p['day']}/{p['mon']}/2026:{p['hms']} {p['off']}]{p['gap']}"
            f"{p['req']} {p['status']} {p['bytes']}{p['tail']}"
        )
    months = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()
    stamp_re = re.compile(
        r"\[([0-9]{2})/(" + "|".join(months) + r")/([0-9]{4}):([0-9]{2}):([0-9]{2}):([0-9]{2}) "
        r"([+-])([0-9]{2})([0-9]{2})\]"
    )
    request_re = re.compile(r' "([^ ]+) ([^ ]+) ([^ ]+)" ([0-9]{3}) ([0-9]+|-)(?= |\Z)')

    def reference(text):
        m = stamp_re.search(text)
        if not m:
            return None, None
        d, mon, y, hh, mi, ss, sign, oh, om = m.groups()
        try:
            if int(ss) > 59 or int(oh) > 18 or int(om) > 59:
                raise ValueError
            local = dt.datetime(int(y), months.index(mon) + 1, int(d), int(hh), int(mi), int(ss))
        except ValueError:
            return None, None
        offset = dt.timedelta(hours=int(oh), minutes=int(om)) * (1 if sign == "+" else -1)
        r = request_re.match(text, m.end())
        req = None
        if r:
            method, path, proto, status, size = r.groups()
            req = (method, path, proto, int(status), 0 if size == "-" else int(size))
        return local - offset, req

    df = one_col(spark, lines).select(
        "value", event_time(F.col("value")).alias("ts"), request_fields(F.col("value")).alias("r")
    )
    for row in df.collect():
        ts, req = reference(row.value)
        got_req = None if row.r is None else tuple(row.r)
        assert row.ts == ts, row.value
        if ts is not None:
            assert got_req == req, row.value


def test_well_formed_matches_a_plain_python_version(spark):
    import random
    import re

    # Random made-up log lines: a valid skeleton with parts swapped for
    # spaced, empty, quoted or truncated ones.
    rng = random.Random(13)
    options = [
        ["10.0.0.1", "", "a b", "h\tx"], [" - ", "  - ", " -"], ["- ", "bob "],
        ["[01/Mar/2026:07:31:27 +0800]", "[01/mar/2026:07:31:27 +0800]", "[1/Mar/2026:07:31:27 +0800]"],
        [' "GET /a HTTP/1.1"', ' "GET /a  HTTP/1.1"', ' "GET /a"'],
        [" 200 12", " 200 -", " 20 12", " 200 "],
        [' "ref" "agent x"', ' "" ""', ' "r"e" "a"', ' "ref" "agent" extra', ""],
    ]
    lines = ["".join(rng.choice(o) for o in options) for _ in range(2000)]
    pattern = re.compile(
        r"[^ \t]+ [^ \t]+ [^ \t]+ \[[0-9]{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/"
        r"[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}\] "
        r'"[^ \t]+ [^ \t]+ [^ \t]+" [0-9]{3} ([0-9]+|-) "[^"]*" "[^"]*"'
    )
    df = one_col(spark, lines).select("value", well_formed_access_line(F.col("value")).alias("ok"))
    for row in df.collect():
        assert row.ok == bool(pattern.fullmatch(row.value)), row.value
