"""Search for credentials in whole texts, with column expressions only.

Known forms are found by pattern. Beyond them, every long run of key characters
is a candidate. Its encoding is inferred from its characters, and a battery of
tests measures how far it is from random text of that encoding: chi-squared for
the uniform use of the alphabet, a runs test around the alphabet's middle and
the serial correlation of neighbours. Runs that random text hardly ever gives
are no keys. For the others, a model of written words and names says how much
likelier the run is as random text. Under the model, this ratio exceeds x with a
chance of 1 / x at most, for every length and encoding, which makes 1 / x a
p-value that needs no other text: one key in one document can be found. From the
p-values, candidates are accepted with a bounded share of false discoveries.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.common import documents, unused_name

#: Patterns of known forms, in the order in which equal positions are listed.
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]+"
KINDS = ["assign", "access", "hex", "random"]
#: Least length of an assigned value, an access key and a hexadecimal run.
LEAST_CHARS = {"assign": 6, "access": 20, "hex": 24}

#: Candidates for the test battery: runs of base64 characters, plain or for URLs.
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
ALPHABET = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ+/"
#: Share of false discoveries accepted.
FALSE_DISCOVERIES = 0.02
#: The battery's sum that one random run in a thousand exceeds, nearly the same for all lengths and encodings.
MOST_RANDOM_SCORE = 25.0
#: Evidence is counted in whole bits up to this number.
MAX_BITS = 500

#: Model of writing: how often letters stand in western European texts, in percent from a to z.
LETTERS = [7.9, 1.4, 3.2, 4.3, 15, 1.4, 1.7, 3.1, 7.4, 0.4, 0.8, 4.4, 2.7, 8.3, 5.9, 2.4, 0.6, 6.8, 6.9, 7.4, 4.1, 1.2, 1.2, 0.3, 1.0, 0.6]
#: Classes of characters, and the chance of each class (column) after each class (row) in words, names and paths.
CLASSES = ["aeiouy", "bcdfghjklmnpqrstvwxz", "AEIOUY", "BCDFGHJKLMNPQRSTVWXZ", "0123456789", "+/"]
FOLLOWING = [
    [0.20, 0.70, 0.01, 0.03, 0.02, 0.04],
    [0.48, 0.42, 0.01, 0.03, 0.02, 0.04],
    [0.20, 0.40, 0.10, 0.25, 0.02, 0.03],
    [0.35, 0.20, 0.20, 0.20, 0.02, 0.03],
    [0.05, 0.08, 0.03, 0.05, 0.69, 0.10],
    [0.25, 0.42, 0.05, 0.10, 0.13, 0.05],
]


def _found(text: Column, pattern: str, group: int = 0) -> Column:
    """Every match as ``start``, ``end`` (code points, end exclusive) and ``part``, the group's text."""
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    gaps = F.split(text, pattern, -1)  # the text between matches
    none = F.array().cast("array<struct<start:int,end:int,part:string>>")

    def add(state: Column, match: Column) -> Column:
        start = state["at"] + F.length(match["gap"])
        end = start + F.length(match["whole"])
        row = F.struct(start.alias("start"), end.alias("end"), match["part"].alias("part"))
        return F.struct(end.alias("at"), F.concat(state["rows"], F.array(row)).alias("rows"))

    matches = F.arrays_zip(whole.alias("whole"), parts.alias("part"), F.slice(gaps, 1, F.size(whole)).alias("gap"))
    start = F.struct(F.lit(0).alias("at"), none.alias("rows"))
    return F.when(F.regexp_like(text, F.lit(pattern)), F.aggregate(matches, start, add, lambda s: s["rows"])).otherwise(none)


def _spans(found: Column, kind: str) -> Column:
    return F.transform(found, lambda m: F.struct(m["start"], F.lit(KINDS.index(kind)).alias("kind"), m["end"]))


def known_spans(text: Column) -> dict[str, Column]:
    """Spans (start, kind number, end) of each known form, leftmost and without overlap."""
    assign = F.filter(_found(text, ASSIGN, 2), lambda m: F.length(m["part"]) >= LEAST_CHARS["assign"])
    # a longer run holds no earlier start, so the least length may stand in the pattern
    access = _found(text, ACCESS.replace("+", f"{{{LEAST_CHARS['access'] - 4},}}"))
    hexes = _found(text, HEX.replace("+", f"{{{LEAST_CHARS['hex']},}}"))
    return {"assign": _spans(assign, "assign"), "access": _spans(access, "access"), "hex": _spans(hexes, "hex")}


def evidence(run: Column) -> Column:
    """Whole bits by which a run of key characters is likelier as random text than as writing.

    It is -1 if writing is likelier or if the test battery finds the run unlike random text.

    The encoding is hexadecimal, letters of one case, letters of one case with
    digits, or base64, whichever is the smallest that has all characters.
    """
    plain = F.translate(run, "-_", "+/")
    one_case = (F.lower(plain) == plain) | (F.upper(plain) == plain)
    signs = plain.rlike("[+/]")
    base, size = (
        F.when(plain.rlike("^([0-9a-f]+|[0-9A-F]+)$"), F.lit(pair[0]))
        .when(one_case & ~signs & ~plain.rlike("[0-9]"), F.lit(pair[1]))
        .when(one_case & ~signs, F.lit(pair[2]))
        .otherwise(F.lit(pair[3]))
        for pair in ([1, 11, 1, 1], [16.0, 26.0, 36.0, 64.0])
    )
    folded = F.when(one_case & ~signs, F.lower(plain)).otherwise(plain)
    # bound to lambda variables, so that they are worked out once a run and not once a character
    encoding = F.struct(base.alias("base"), size.alias("size"), folded.alias("text"))

    def tested(e: Column) -> Column:
        bits = _once(_codes(plain, F.lit(1)), lambda codes: _bits_over_writing(codes, e["size"]))
        random = _once(_codes(e["text"], e["base"]), lambda codes: _battery(codes, e["size"])) <= MOST_RANDOM_SCORE
        return _once(bits, lambda b: F.when((b >= 0) & random, F.least(F.floor(b), F.lit(MAX_BITS))).otherwise(-1).cast("int"))

    return _once(encoding, tested)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    return F.transform(F.array(value), use)[0]


def _codes(text: Column, base: Column) -> Column:
    return F.transform(F.split(text, "(?!^)(?!$)"), lambda c: (F.instr(F.lit(ALPHABET), c) - base).cast("double"))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, x: a + x)


def _bits_over_writing(codes: Column, size: Column) -> Column:
    """Base-2 logarithm of a run's chance as random text, divided by its chance as writing after its first character.

    ``codes`` are places in ``ALPHABET``; random text uses ``size`` characters alike.
    """
    class_of = [next(k for k, c in enumerate(CLASSES) if letter in c) for letter in ALPHABET]
    weights = [LETTERS[ord(c.lower()) - ord("a")] if c.isalpha() else 1.0 for c in ALPHABET]
    totals = [sum(w for w, k in zip(weights, class_of) if k == n) for n in range(len(CLASSES))]
    within = F.array(*[F.lit(log2(w / totals[k])) for w, k in zip(weights, class_of)])
    classes = F.array(*map(F.lit, class_of))
    following = F.array(*[F.lit(log2(share)) for row in FOLLOWING for share in row])

    def bits(earlier: Column, later: Column) -> Column:
        a, b = earlier.cast("int"), later.cast("int")
        return following[classes[a] * len(CLASSES) + classes[b]] + within[b]

    later, earlier = F.slice(codes, F.lit(2), F.size(codes) - 1), F.slice(codes, F.lit(1), F.size(codes) - 1)
    return -(F.size(codes) - 1) * F.log2(size) - _total(F.zip_with(earlier, later, bits))


def _battery(x: Column, size: Column) -> Column:
    """Sum of the tests' squared statistics for codes from 0 to ``size`` - 1; about 3 if they are random."""
    n = F.size(x).cast("double")
    times = F.transform(F.array_distinct(x), lambda v: F.size(F.filter(x, lambda y: y == v)).cast("double"))
    uniform = (size * _total(F.transform(times, lambda t: t * t)) / n - n - (size - 1)) / F.sqrt(2 * (size - 1))

    later, earlier = F.slice(x, F.lit(2), F.size(x) - 1), F.slice(x, F.lit(1), F.size(x) - 1)
    high = _total(F.transform(x, lambda v: (v >= size / 2).cast("double")))
    changes = _total(F.zip_with(earlier, later, lambda a, b: ((a >= size / 2) != (b >= size / 2)).cast("double")))
    mixed = 2 * high * (n - high) / n
    runs = F.when(mixed > 1, (changes - mixed) / F.sqrt(mixed * (mixed - 1) / (n - 1))).otherwise(F.sqrt(n))

    mean, spread = (size - 1) / 2, (size * size - 1) / 12
    serial = _total(F.zip_with(earlier, later, lambda a, b: (a - mean) * (b - mean))) / (spread * F.sqrt(n - 1))
    uniform = F.greatest(uniform, F.lit(0.0))
    return uniform * uniform + runs * runs + serial * serial


def _tested(text: Column, known: Column) -> Column:
    """Candidates that no ``known`` span touches, with their evidence in bits."""

    def free(spans: Column) -> Column:
        return F.filter(
            _found(text, CANDIDATE),
            lambda m: m["part"].rlike("[A-Za-z]") & ~F.exists(spans, lambda k: (k["start"] < m["end"]) & (m["start"] < k["end"])),
        )

    return F.transform(_once(known, free), lambda m: F.struct(m["start"], m["end"], evidence(m["part"]).alias("bits")))


def least_evidence(tested: DataFrame) -> int | None:
    """The least ``bits`` of an accepted candidate; None if none is accepted.

    The least number is taken at which the p-value times the candidates, divided
    by those accepted, stays within ``FALSE_DISCOVERIES``.
    """
    counts = {r["bits"]: r["count"] for r in tested.groupBy("bits").count().collect()}  # MAX_BITS + 2 rows at most
    candidates, accepted, least = sum(counts.values()), 0, None
    for bits in sorted(counts, reverse=True):
        accepted += counts[bits]
        if candidates * 2.0**-bits / accepted <= FALSE_DISCOVERIES:
            least = bits
    return least


def find_secrets(docs: DataFrame, text_col: str = "text", spans_col: str = "spans") -> DataFrame:
    """Add ``spans_col``: every span found in the text, by start and then kind.

    A span is a struct of ``start``, ``kind`` (position in ``KINDS``) and
    ``end``, in code points with the end exclusive. Known forms are always
    listed; the test battery adds spans of kind ``random`` where no known one
    lies. Null and empty texts have none. Every row and column is kept; a column
    called ``spans_col`` is replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    spans = F.concat(*known_spans(text).values())
    least = least_evidence(docs.select(F.inline(_tested(text, spans))).select("bits"))
    if least is None:
        return docs.withColumn(spans_col, F.array_sort(spans))
    known = unused_name(docs.columns, "known")
    random = F.filter(_tested(text, F.col(known)), lambda t: t["bits"] >= least)
    found = docs.withColumn(known, spans)
    return found.withColumn(spans_col, F.array_sort(F.concat(known, _spans(random, "random")))).drop(known)


def redact(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """``text`` with every span replaced by ``mask``; spans that overlap share one."""

    def add(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        new = F.when(span["start"] >= state["at"], F.concat(gap, F.lit(mask))).otherwise(F.lit(""))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["out"], new).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    masked = F.aggregate(spans, start, add, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, masked).otherwise(text)


def _listed(spans: Column) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"], s["end"])), ",")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")


def secrets_in_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in the documents of a folder: counts by known form, their digest, and all spans."""
    found = find_secrets(documents(spark, folder).select("doc_id", "text"))
    counts = [_count(F.col("spans"), kind).alias(f"n_{kind}") for kind in LEAST_CHARS]
    known = F.filter("spans", lambda s: s["kind"] < 3)
    return found.select("doc_id", *counts, F.sha2(_listed(known), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
