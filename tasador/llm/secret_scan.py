"""Search for credentials in texts: fixed patterns, and strings that look random.

Besides assignments of passwords or tokens, access keys and long hex strings,
every long string that mixes letters and digits is a candidate. Its encoding
is inferred and three tests are made of whether it could be random characters
of that alphabet: a chi-squared test of uniform use, a runs test and a test of
serial correlation. Where separators or a prefix break a string up, the same tests
are made of what lies between, so they do not pass for characters of the key.
A candidate is cleared only where randomness is rejected for every reading.
Within a document, rejections follow a Benjamini-Hochberg procedure in which
long strings, on which the tests have more power, weigh more. It bounds the
expected share of random keys among the cleared strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasador.llm.text_columns import bound, computed_once, running, starts_from_lengths

ASSIGN = (r"""((?i:password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = "AKIA[A-Z0-9]{12,}"
HEX = "[0-9a-f]{32,}"
CANDIDATE = "[A-Za-z0-9+/_=-]{20,}"
#: In the order in which spans with one start are listed.
KINDS = ["assign", "access", "hex", "random"]
#: Expected share of random strings among those cleared as not random.
CLEARED_RATE = 0.01
DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Encodings by the strings they allow, narrowest first, each with its alphabet in order of value.
ENCODINGS = [
    ("^[0-9a-f]+$", DIGITS + "abcdef"),
    ("^[0-9A-F]+$", DIGITS + "ABCDEF"),
    ("^[A-Z2-7]+=*$", UPPER + "234567"),
    ("^[a-z0-9]+$", DIGITS + LOWER),
    ("^[A-Z0-9]+$", DIGITS + UPPER),
    ("^[A-Za-z0-9]+$", DIGITS + UPPER + LOWER),
    ("", UPPER + LOWER + DIGITS + "+/-_"),
]
#: A reading of a string without its separators needs so many characters for the tests to tell anything.
LEAST_BODY = 16
_SPAN = "array<struct<start:long,rank:int,end:long>>"


def _located(text: Column, pattern: str) -> Column:
    """(start, end, match) of each match of a pattern, in code points; the gaps between matches give the positions."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    lengths = F.zip_with(F.slice(gaps, 1, F.size(matches)), matches, lambda g, m: (F.length(g) + F.length(m)).cast("long"))
    ends = F.slice(starts_from_lengths(lengths), 2, F.size(matches))
    found = F.zip_with(ends, matches, lambda e, m: F.struct((e - F.length(m)).alias("start"), e.alias("end"), m.alias("match")))
    return F.when(F.size(matches) > 0, found).otherwise(F.array().cast("array<struct<start:long,end:long,match:string>>"))


def _spans(found: Column, kind: str) -> Column:
    return F.transform(found, lambda x: F.struct(x["start"], F.lit(KINDS.index(kind)).alias("rank"), x["end"])).cast(_SPAN)


def _tail(z: Column) -> Column:
    """Chance that a standard normal variable exceeds z (logistic approximation)."""
    return 1 / (1 + F.exp(F.least(F.lit(700.0), 1.5976 * z + 0.070565992 * F.pow(z, F.lit(3)))))


def _mixed(text: Column) -> Column:
    return text.rlike("[0-9]") & text.rlike("[A-Za-z]")


def _readings(token: Column) -> Column:
    """What may be the key in a string: all of it, a part between separators, or the parts of one encoding together.

    Words and numbers alone, as in titles and dates, make no key: one part has to mix letters and digits.
    """
    def bodies(parts: Column) -> Column:
        fits = lambda pattern: lambda x: x.rlike(pattern)
        same = [F.filter(parts, fits(pattern)) for pattern, _ in ENCODINGS[:-1]]
        joined = F.transform(F.filter(F.array(*same), lambda a: F.exists(a, _mixed)), lambda a: F.array_join(a, ""))
        return F.filter(F.concat(F.filter(parts, _mixed), joined), lambda x: F.length(x) >= LEAST_BODY)

    inner = F.transform(F.array(F.split(token, "[^A-Za-z0-9]+")), bodies)[0]
    return F.array_distinct(F.concat(F.array(F.rtrim(token, F.lit("="))), inner))


def randomness(token: Column) -> Column:
    """How well a string agrees with random characters, in the reading that agrees best."""
    return F.array_max(F.transform(_readings(token), _agreement))


def _agreement(body: Column) -> Column:
    """Smallest of the three tests' p values, times three."""
    alphabet = F.lit(ENCODINGS[-1][1])
    for pattern, letters in reversed(ENCODINGS[:-1]):
        alphabet = F.when(body.rlike(pattern), F.lit(letters)).otherwise(alphabet)

    def tests(x: Column) -> Column:
        letters, k = F.split(x["body"], ""), F.length(x["alphabet"]).cast("double")
        values = F.transform(letters, lambda c: (F.instr(x["alphabet"], c) - 1).cast("double"))
        return F.transform(F.array(F.struct(values.alias("v"), k.alias("k"), F.size(values).cast("double").alias("n"),
                                            x["body"].alias("body"), letters.alias("c"))), combined)[0]

    def combined(x: Column) -> Column:
        v, k, n, zero = x["v"], x["k"], x["n"], F.lit(0.0)
        total = lambda a: F.aggregate(a, zero, lambda s, y: s + y)
        squares = total(F.transform(F.array_distinct(x["c"]), lambda c: F.pow(n - F.length(F.replace(x["body"], c, F.lit(""))), F.lit(2))))
        df = k - 1
        chi = F.greatest(F.lit(1e-9), squares * k / n - n)
        uniform = _tail((F.pow(chi / df, F.lit(1 / 3)) - (1 - 2 / (9 * df))) / F.sqrt(2 / (9 * df)))
        high = lambda y: F.when(y * 2 >= k, 1.0).otherwise(0.0)
        n1 = total(F.transform(v, high))
        changes = total(F.transform(v, lambda y, i: F.when(i == 0, 1.0).otherwise(F.abs(high(y) - high(F.get(v, i - 1))))))
        mean_runs = 2 * n1 * (n - n1) / n + 1
        runs = 2 * _tail(F.abs(changes - mean_runs) / F.sqrt(F.greatest(F.lit(0.25), (mean_runs - 1) * (mean_runs - 2) / (n - 1))))
        mean, spread = (k - 1) / 2, (k * k - 1) / 12
        serial = total(F.transform(v, lambda y, i: F.when(i == 0, 0.0).otherwise((y - mean) * (F.get(v, i - 1) - mean))))
        return F.least(F.lit(1.0), 3 * F.least(uniform, runs, 2 * _tail(F.abs(serial) / (spread * F.sqrt(n - 1)))))

    return F.transform(F.array(F.struct(body.alias("body"), alphabet.alias("alphabet"))), tests)[0]


def _random_spans(found: Column) -> Column:
    """Spans of the candidates that the weighted Benjamini-Hochberg procedure does not clear."""
    tested = F.transform(found, lambda x: F.struct(
        (randomness(x["match"]) / F.length(x["match"])).alias("p"), x["start"].alias("start"), x["end"].alias("end")))

    def remaining(t: Column) -> Column:
        total = F.aggregate(t, F.lit(0).cast("long"), lambda s, x: s + x["end"] - x["start"])
        cleared = bound(total, lambda chars: F.aggregate(F.transform(t, lambda x, i: F.when(
            x["p"] * chars <= CLEARED_RATE * (i + 1), i + 1).otherwise(0)), F.lit(0), lambda a, b: F.greatest(a, b)))
        return F.slice(t, cleared + 1, F.greatest(F.size(t) - cleared, F.lit(0)))

    return _spans(bound(F.array_sort(tested), remaining), "random")


def find_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``secrets``: (start, rank, end) of each span by start, then kind (``KINDS[rank]``).

    Positions are code points, the end exclusive. Spans of different kinds may
    overlap, but a random string is listed only where no other span touches
    it. A null text has none. An existing column ``secrets`` is replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "secrets"])
    out = docs.select(row.alias("row"), _located(text, ASSIGN).alias("assign"), _located(text, ACCESS).alias("access"),
                      _located(text, HEX).alias("hex"), _located(text, CANDIDATE).alias("long"))
    assign = F.filter("assign", lambda x: F.length(F.regexp_extract(x["match"], ASSIGN, 2)) >= 8)
    out = out.select("row", "long", F.concat(_spans(assign, "assign"), _spans(F.col("access"), "access"),
                                             _spans(F.col("hex"), "hex")).alias("base"))
    mixed = F.filter("long", lambda x: _mixed(x["match"]) & ~F.exists(
        "base", lambda b: (b["start"] < x["end"]) & (x["start"] < b["end"])))
    out = out.select("row", "base", mixed.alias("mixed"))
    added = F.when(F.size("mixed") > 0, _random_spans(F.col("mixed"))).otherwise(F.array().cast(_SPAN))
    return out.select("row.*", computed_once(F.array_sort(F.concat("base", added))).alias("secrets"))


def listed(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(
        ":", F.get(kinds, x["rank"]), x["start"].cast("string"), x["end"].cast("string"))), ",")


def redact(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with each secret in ``text``, overlapping ones as one, replaced by a mark."""
    found = find_secrets(docs)
    # With how far the spans before each one reach.
    reach = running(F.transform("secrets", lambda x: x["end"]), F.greatest)
    found = found.withColumn("secrets", computed_once(F.struct(F.col("secrets").alias("spans"), reach.alias("reach"))))
    spans, reach = F.col("secrets.spans"), F.col("secrets.reach")
    pieces = F.zip_with(spans, F.slice(reach, 1, F.size(spans)), lambda x, end: F.struct(end.alias("from"), x["start"].alias("to")))
    pieces = F.filter(pieces, lambda x: (x["to"] >= x["from"]) & ((x["to"] > x["from"]) | (x["from"] == 0)))
    cut = lambda a, n: F.col("text").substr((a + 1).cast("int"), n.cast("int"))
    text = F.array_join(F.transform(pieces, lambda x: cut(x["from"], x["to"] - x["from"])), mark)
    end = F.element_at(reach, -1)
    text = F.concat(text, F.lit(mark), cut(end, F.length("text") - end))
    return found.withColumn("text", F.when(F.size(spans) > 0, text).otherwise(F.col("text"))).drop("secrets")
