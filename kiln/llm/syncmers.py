"""Text fingerprints from closed syncmers, with column expressions only.

Words are read in units of up to ``UNIT_CHARS`` characters. A run of ``RUN_UNITS``
units is a closed syncmer if the smallest unit hash in it stands first or last. Whether
a run is chosen depends on its own characters alone, so texts that share a passage
choose the same runs in it wherever it stands. The start of a text counts as a unit
smaller than all others, so that even short texts have an anchor.

A fingerprint keeps the chosen runs with the smallest hashes and where they stand.
Two texts are alike as far as their common runs follow each other in the same order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNIT_CHARS = 2
UNIT = rf"[^\x20\x09-\x0D]{{1,{UNIT_CHARS}}}"
RUN_UNITS = 4
#: Runs kept in a fingerprint, each as ANCHOR_DIGITS hexadecimal digits: 40 bits of hash and 23 of its place.
KEPT_RUNS = 64
ANCHOR_DIGITS = 16
PLACE_BITS = 23
START = -(2**63)


def _once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` worked out only once."""
    return F.transform(F.array(value), use)[0]


def _anchor(run: Column, place: Column) -> Column:
    return F.shiftleft(F.shiftrightunsigned(run, 64 - 40), PLACE_BITS) + F.least(place, F.lit(2**PLACE_BITS - 1))


def anchors(text: Column) -> Column:
    """The closed syncmers of a text, in order; one with too few units for any counts as a whole."""
    hashes = F.concat(F.array(F.lit(START)), F.transform(F.regexp_extract_all(text, F.lit(UNIT), F.lit(0)), lambda u: F.xxhash64(u)))

    def chosen(h: Column) -> Column:
        inner = F.sequence(F.lit(0), F.size(h) - RUN_UNITS)
        closed = F.filter(inner, lambda i: F.least(h[i], h[i + RUN_UNITS - 1]) <= F.least(*[h[i + j] for j in range(1, RUN_UNITS - 1)]))
        runs = F.transform(closed, lambda i: _anchor(F.xxhash64(*[h[i + j] for j in range(RUN_UNITS)]), i))
        return F.when(F.size(h) >= RUN_UNITS, runs).otherwise(F.array(_anchor(F.xxhash64(h), F.lit(0))))

    return _once(hashes, chosen)


def _run(anchor: Column) -> Column:
    return F.shiftright(anchor, PLACE_BITS)


def sketch(text: Column) -> Column:
    """The ``KEPT_RUNS`` different runs with the smallest hashes, ascending, each where it first stands. Null counts as an empty text."""
    in_order = F.array_sort(anchors(F.coalesce(text, F.lit(""))))
    first = _once(in_order, lambda a: F.filter(a, lambda x, i: (i == 0) | (_run(x) != _run(a[F.greatest(i - 1, F.lit(0))]))))
    return F.slice(first, 1, KEPT_RUNS)


def _in_order(places: Column) -> Column:
    """Length of the longest part of ``places`` that never falls."""
    none = F.array().cast("array<struct<place:bigint,length:int>>")

    def add(chains: Column, place: Column) -> Column:
        before = F.transform(F.filter(chains, lambda c: c["place"] <= place), lambda c: c["length"])
        return F.concat(chains, F.array(F.struct(place.alias("place"), (F.coalesce(F.array_max(before), F.lit(0)) + 1).alias("length"))))

    return F.aggregate(places, none, add, lambda chains: F.coalesce(F.array_max(F.transform(chains, lambda c: c["length"])), F.lit(0)))


def likeness(a: Column, b: Column) -> Column:
    """Share of the runs of two sketches' texts that both have in the same order, 0 to 1; estimated for long texts."""
    place = F.lit(2**PLACE_BITS - 1)

    def shared(runs: Column) -> Column:
        union = F.slice(F.array_sort(F.array_union(runs["a"], runs["b"])), 1, KEPT_RUNS)
        found = _once(union, lambda u: F.struct(F.array_intersect(F.array_intersect(runs["a"], runs["b"]), u).alias("common"), F.size(u).alias("all")))
        return F.when(F.arrays_overlap(runs["a"], runs["b"]), _once(found, share)).otherwise(0.0)

    def share(found: Column) -> Column:
        own, other = (F.filter(x, lambda y: F.array_contains(found["common"], _run(y))) for x in (a, b))  # both by hash
        pairs = F.zip_with(own, other, lambda x, y: F.struct(x.bitwiseAND(place).alias("a"), y.bitwiseAND(place).alias("b")))
        return _in_order(F.transform(F.array_sort(pairs), lambda p: p["b"])) / found["all"]

    return F.when(a == b, 1.0).otherwise(_once(F.struct(F.transform(a, _run).alias("a"), F.transform(b, _run).alias("b")), shared))


def fingerprint(kept: Column) -> Column:
    """A sketch as a string: ``ANCHOR_DIGITS`` hexadecimal digits for each run."""
    return F.array_join(F.transform(kept, lambda a: F.lower(F.lpad(F.hex(a), ANCHOR_DIGITS, "0"))), "")


def compare_versions(pairs: DataFrame) -> DataFrame:
    """Fingerprints of texts and of their edited versions, with likenesses.

    ``pairs`` has ``doc_id``, ``text``, ``edited`` and the sketches ``kept`` of the text
    and ``next_kept`` of another one. Null texts count as empty; texts that differ only in
    white space between units may be alike.
    """
    sketched = pairs.select(
        "doc_id",
        F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"),
        F.sha2(F.coalesce("edited", F.lit("")), 256).alias("edited_sha256"),
        "kept",
        "next_kept",
        sketch(F.col("edited")).alias("edited_kept"),
    )
    return sketched.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        fingerprint(F.col("kept")).alias("fingerprint"),
        fingerprint(F.col("edited_kept")).alias("edited_fingerprint"),
        likeness(F.col("kept"), F.col("edited_kept")).alias("near_edited"),
        likeness(F.col("kept"), F.col("next_kept")).alias("near_next"),
    )
