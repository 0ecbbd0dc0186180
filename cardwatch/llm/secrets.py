"""Find credentials in texts: known forms, and strings that look random.

Known forms are assignments to a name like ``password``, access key ids, and
long runs of hex digits. Other long tokens are tested for randomness. The
characters used tell the encoding (hex digits, also as a UUID, base32, base64),
and for each there is an idea of what an ordinary name or path looks like in it.
A key differs from that:

- no character is preferred, so equal ones are rare: a chi-squared test of the
  alphabet's uniformity, which only needs the number of equal pairs;
- capitals, small letters and digits change more often: a runs test;
- neighbours do not depend on each other: a serial correlation test.

The three together give the chance that an ordinary string looks this random.
Many tokens are tested in a text, so those to report are picked by the
Benjamini-Hochberg rule, which bounds the share of ordinary strings among them. A
token weighs as its length, because longer ones are tested more sharply.
Everything is a column function of the row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Known forms in order: pattern, the group that holds the secret, and its smallest length.
FORMS = {
    "assign": ("(?i:(password|passwd|secret|token|api_?key))[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 12),
    "access": ("AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": ("[0-9a-f]{16,}", 0, 16),
}
#: Tokens that are tested for randomness, and the largest share of ordinary strings among those reported.
TOKEN, FALSE_SHARE = "[A-Za-z0-9+/_=-]{20,}", 0.05
UUID = "^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$"
#: Encodings: pattern, size of the alphabet, and for ordinary strings the share of neighbours of different kinds
#: and how many times more often two characters are equal than in random ones. Set on the random side of what names, paths and numbers have.
ENCODINGS = [("^([0-9a-f]+|[0-9A-F]+)$", 16, 0.10, 1.6), ("^[A-Z2-7]+=*$", 32, 0.05, 2.0), ("", 64, 0.38, 2.7)]

#: Matches whose lengths are added up together, and spans that are searched together.
CHUNK = 128
SPAN = "struct<begin:int,rank:int,end:int,kind:string>"


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def _no_spans() -> Column:
    return F.array().cast(f"array<{SPAN}>")


def _chunks(items: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of every CHUNK items in a row; one empty chunk if there are none."""
    return F.transform(F.sequence(F.lit(0), ((F.size(items) - 1) / CHUNK).cast("int")), lambda k: _bound(F.slice(items, k * CHUNK + 1, F.lit(CHUNK)), use))


def _sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda a, x: a + x)


def _spans(text: Column, kind: str, rank: int, pattern: str, group: int, shortest: int) -> Column:
    """Matches from the left whose ``group`` has at least ``shortest`` characters, as code point spans.

    Where a match begins follows from the lengths of all parts before it. These are added up by chunks,
    as a list that grows match by match would be copied each time.
    """
    found = [F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))]
    parts = F.arrays_zip(*found, *([F.regexp_extract_all(text, F.lit(pattern), F.lit(group))] if group else []))

    def of(x: Column) -> Column:
        def span(part: Column, k: Column) -> Column:
            begin = F.get(x["before"], (k / CHUNK).cast("int")) + _sum(F.slice(x["lengths"], k - k % CHUNK + 1, k % CHUNK)) + F.length(part["0"])
            return F.when(F.length(part["2" if group else "1"]) >= shortest, F.struct(
                begin.alias("begin"), F.lit(rank).alias("rank"), (begin + F.length(part["1"])).alias("end"), F.lit(kind).alias("kind")))
        return F.array_compact(F.transform(x["parts"], span))

    def placed(x: Column) -> Column:
        before = _bound(_chunks(x["lengths"], _sum), lambda sums: F.transform(sums, lambda _, k: _sum(F.slice(sums, F.lit(1), k))))
        return _bound(F.struct(x["parts"].alias("parts"), x["lengths"].alias("lengths"), before.alias("before")), of)

    lengths = lambda parts: F.transform(parts, lambda part: F.length(part["0"]) + F.coalesce(F.length(part["1"]), F.lit(0)))
    all_parts = _bound(parts, lambda x: _bound(F.struct(x.alias("parts"), lengths(x).alias("lengths")), placed))
    return F.when(text.rlike(pattern), all_parts).otherwise(_no_spans())


def _upper_tail(z: Column) -> Column:
    """Chance that a standard normal value exceeds ``z`` (logistic approximation)."""
    return 1 / (1 + F.exp(F.greatest(F.lit(-700.0), F.least(F.lit(700.0), 1.5976 * z + 0.070566 * z * z * z))))


def ordinary(token: Column) -> Column:
    """Chance that an ordinary string of this encoding looks as random as ``token``."""
    def of(index: int, token: Column) -> Column:
        value = F.lit(float(ENCODINGS[-1][index]))
        for encoding in reversed(ENCODINGS[:-1]):
            value = F.when(token.rlike(encoding[0]), float(encoding[index])).otherwise(value)
        return value

    def kind(code: Column) -> Column:
        return F.when(code >= 97, 1).when((code >= 65) & (code <= 90), 2).when((code >= 48) & (code <= 57), 3).otherwise(4)

    def passed(s: Column, c: Column) -> Column:
        return F.struct((s["sum"] + c).alias("sum"), (s["squares"] + c * c).alias("squares"), (s["pairs"] + s["last"] * c).alias("pairs"), c.alias("last"),
                        F.when(s["last"] == 0, c).otherwise(s["first"]).alias("first"),
                        (s["changes"] + ((s["last"] > 0) & (kind(c) != kind(s["last"]))).cast("double")).alias("changes"))

    def counted(s: Column, c: Column) -> Column:
        run = F.when(c == s["last"], s["run"] + 1).otherwise(0.0)
        return F.struct(c.alias("last"), run.alias("run"), (s["equal"] + run).alias("equal"))

    def zeros(*names: str) -> Column:
        return F.struct(*[F.lit(0.0).alias(x) for x in names])

    def chance(x: Column) -> Column:
        n, s = x["n"], x["sums"]
        mean = s["sum"] / n
        spread = s["squares"] - n * mean * mean
        together = s["pairs"] - mean * (2 * s["sum"] - s["first"] - s["last"]) + (n - 1) * mean * mean
        runs = (s["changes"] / (n - 1) - x["changes"]) * F.sqrt((n - 1) / (x["changes"] * (1 - x["changes"])))
        expected = x["equal"] / x["size"] * n * (n - 1) / 2
        uniform = (expected - x["same"]) / F.sqrt(expected)
        serial = 1 - F.when(spread > 1e-6, F.abs(together / spread)).otherwise(1.0) * F.sqrt(n)
        return _upper_tail((runs + uniform + serial) / 3**0.5)

    def tested(plain: Column) -> Column:
        codes = F.transform(F.filter(F.split(plain, ""), lambda c: c != ""), lambda c: F.ascii(c).cast("double"))
        return _bound(codes, lambda codes: _bound(F.struct(
            F.size(codes).cast("double").alias("n"), of(1, plain).alias("size"), of(2, plain).alias("changes"), of(3, plain).alias("equal"),
            F.aggregate(codes, zeros("sum", "squares", "pairs", "last", "first", "changes"), passed).alias("sums"),
            F.aggregate(F.sort_array(codes), zeros("last", "run", "equal"), counted)["equal"].alias("same")), chance))

    return _bound(F.when(token.rlike(UUID), F.replace(token, F.lit("-"), F.lit(""))).otherwise(token), tested)


def _random_spans(text: Column) -> Column:
    """Spans of long tokens that look random, by a length-weighted Benjamini-Hochberg rule within the text."""
    chances = F.transform(F.regexp_extract_all(text, F.lit(TOKEN), F.lit(0)), ordinary)
    spans = _spans(text, "random", len(FORMS), TOKEN, 0, 0)

    def length(span: Column) -> Column:
        return span["end"] - span["begin"]

    def weighed(x: Column) -> Column:
        return F.array_sort(F.transform(F.arrays_zip(x["spans"], x["chances"]), lambda t: F.struct(
            (t["chances"] * x["mean"] / length(t["spans"])).alias("p"), t["spans"].alias("span"))))

    def picked(sorted_spans: Column) -> Column:
        def step(s: Column, t: Column) -> Column:
            k = s["k"] + 1
            return F.struct(k.alias("k"), F.when(t["p"] <= FALSE_SHARE * k / s["n"], k).otherwise(s["last"]).alias("last"), s["n"].alias("n"))
        start = F.struct(F.lit(0).alias("k"), F.lit(0).alias("last"), F.size(sorted_spans).alias("n"))
        return F.transform(F.slice(sorted_spans, F.lit(1), F.aggregate(sorted_spans, start, step)["last"]), lambda t: t["span"])

    mean = _bound(spans, lambda x: F.struct(x.alias("spans"), (_sum(F.transform(x, length)) / F.size(x)).alias("mean")))
    return _bound(mean, lambda x: _bound(weighed(F.struct(x["spans"].alias("spans"), x["mean"].alias("mean"), chances.alias("chances"))), picked))


def _merged(known: Column, random: Column) -> Column:
    """All spans in order, without random ones that overlap a known one."""
    def free(chunks: Column) -> Column:
        def hidden(x: Column) -> Column:
            return F.exists(chunks, lambda c: (c["low"] < x["end"]) & (x["begin"] < c["high"]) & F.exists(
                c["part"], lambda k: (k["begin"] < x["end"]) & (x["begin"] < k["end"])))
        return F.filter(random, lambda x: ~F.coalesce(hidden(x), F.lit(False)))

    reach = _chunks(known, lambda part: F.struct(
        part.alias("part"), F.get(part, F.lit(0))["begin"].alias("low"), F.array_max(F.transform(part, lambda k: k["end"])).alias("high")))
    return F.when(F.size(random) > 0, F.array_sort(F.concat(known, _bound(reach, free)))).otherwise(known)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add ``spans`` to documents with a ``text`` column: begin, rank, end and kind of each secret, in order.

    Positions count code points from 0, the end excluded. Kinds are those of
    ``FORMS`` and ``random`` for other tokens that look random and do not overlap
    one of those. A NULL text counts as empty and has no spans. A column named
    spans is replaced, others stay.
    """
    text = F.coalesce("text", F.lit(""))
    known = F.concat(*[_spans(text, kind, rank, *form) for rank, (kind, form) in enumerate(FORMS.items())])
    random = F.when(text.rlike(TOKEN), _random_spans(text)).otherwise(_no_spans())
    spans = _bound(F.struct(F.array_sort(known).alias("known"), random.alias("random")), lambda x: _merged(x["known"], x["random"]))
    return docs.select(*[F.col(f"`{c}`") for c in docs.columns if c != "spans"], spans.alias("spans"))


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every span replaced by ``mark``; spans that overlap are replaced together."""
    state = F.aggregate(
        spans, F.struct(F.lit("").alias("done"), F.lit(0).alias("at")),
        lambda s, x: F.struct(F.when(x["begin"] < s["at"], s["done"]).otherwise(
            F.concat(s["done"], F.substring(text, s["at"] + 1, x["begin"] - s["at"]), F.lit(mark))).alias("done"),
            F.greatest(s["at"], x["end"]).alias("at")))
    return F.when(F.size(spans) > 0, F.concat(state["done"], F.substring(text, state["at"] + 1, F.length(text)))).otherwise(text)


def _digest(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["begin"], s["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in the documents table: how many of each known form, and where all of them stand."""
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return found.select(
        "doc_id", *[_count(kind).alias(f"n_{kind}") for kind in FORMS],
        F.sha2(_digest(F.filter("spans", lambda s: s["kind"] != "random")), 256).alias("base_sha256"), _digest(F.col("spans")).alias("spans"))
