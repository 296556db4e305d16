"""Fingerprints that tell how much two versions of a text share, and where they differ.

A text is cut into short passages, and their digests go into an invertible Bloom
lookup sketch: every digest is added to three cells, each with a count, the xor of
its digests and the xor of their checks.  That sketch is the text's fingerprint.
Subtracting the fingerprints of two versions cancels what they share.  Peeling then
reads the differing digests from cells that hold a single one, and takes each out of
its other cells.

Texts that differ in more passages than a fingerprint can give back are compared
again by larger sketches: digests are dealt into parts by hash, one small sketch a
part, so long texts cost in proportion to their length.  Everything is DataFrame
expressions; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A passage: some characters of a line, then on to a sentence's end, within limits.
PASSAGE = r"[^\n]{1,80}[^.!?\n]{0,60}[.!?\n]*|\n+"
#: A text's start is cut finer, so that short texts have several passages, too:
#: first character, number of characters and pattern.
ZONES = ((1, 32, r"[\s\S]{1,8}"), (33, 96, r"[\s\S]{1,32}"), (129, (1 << 31) - 1, PASSAGE))
FINGERPRINT_CELLS = 48
PART_DIGESTS = 3
CELLS = (12, 48, 192)  # sizes tried in turn in each part; multiples of three
ROUNDS = 8
_LENGTH = 255  # the bits of a digest that hold its passage's length


def _digest(hashed: Column, length: Column) -> Column:
    return hashed.bitwiseAND(F.lit(~_LENGTH)).bitwiseOR(length)


def passage_digests(text: Column) -> Column:
    """Distinct digests of the passages of ``text``.  The last byte is the passage's
    length, at most 255.  Where a passage occurs again, its digest is that of the
    passage and the number of times it came before."""
    steps = F.array(*(F.lit(1 << k) for k in reversed(range(30))))

    def numbered(ordered: Column) -> Column:
        def first(digest: Column) -> Column:
            return F.aggregate(
                steps, F.lit(0), lambda at, step: F.when(F.get(ordered, at + step - 1) < digest, at + step).otherwise(at)
            )

        def number(digest: Column, place: Column) -> Column:
            again = F.get(ordered, place - 1) == digest
            other = _digest(F.xxhash64(digest, place - first(digest)), digest.bitwiseAND(F.lit(_LENGTH)))
            return F.when(again, other).otherwise(digest)

        return F.transform(ordered, number)

    passages = F.concat(
        *(F.regexp_extract_all(F.substring(text, start, size), F.lit(pattern), F.lit(0)) for start, size, pattern in ZONES)
    )
    found = F.transform(passages, lambda p: _digest(F.xxhash64(p), F.least(F.length(p), F.lit(_LENGTH)).cast("long")))
    return _bound(F.array_sort(found), numbered)


def passage_lengths(digests: Column) -> Column:
    """Characters in the passages of ``digests``."""
    return F.aggregate(digests, F.lit(0).cast("long"), lambda total, d: total + d.bitwiseAND(F.lit(_LENGTH)))


def _check(key: Column) -> Column:
    return F.hash(key, F.lit(99))


def _layout(cells: int) -> Column:
    """Where each cell stands: the digest bits that its third goes by, and its place there."""
    third = cells // 3
    return F.expr("array(" + ", ".join(f"struct({16 * (c // third + 1)} AS shift, {c % third}L AS place)" for c in range(cells)) + ")")


def _in_cell(key: Column, cell: Column, cells: int) -> Column:
    """Whether ``key`` belongs to ``cell``; it has one place in each third of the cells."""
    bits = F.call_function("shiftrightunsigned", key, cell["shift"]).bitwiseAND(F.lit(65535))
    return bits % (cells // 3) == cell["place"]


def _cell(at: Column, n: Column, key: Column, check: Column) -> Column:
    return F.struct(
        at["shift"].alias("shift"), at["place"].alias("place"), n.cast("int").alias("n"), key.alias("key"), check.alias("check")
    )


def _add(cell: Column, key: Column, n: Column) -> Column:
    return _cell(cell, cell["n"] + n, cell["key"].bitwiseXOR(key), cell["check"].bitwiseXOR(_check(key)))


def sketch(digests: Column, cells: int) -> Column:
    """The sketch of a set of digests, as an array of cells."""
    nothing = F.lit(0).cast("long")
    return F.transform(
        _layout(cells),
        lambda at: F.aggregate(
            F.filter(digests, lambda d: _in_cell(d, at, cells)),
            _cell(at, F.lit(0), nothing, F.lit(0)),
            lambda cell, d: _add(cell, d, F.lit(1)),
        ),
    )


def subtract(a: Column, b: Column) -> Column:
    """The sketch of what only one of two sketched sets has; counts are signed."""
    return F.zip_with(
        a, b, lambda x, y: _cell(x, x["n"] - y["n"], x["key"].bitwiseXOR(y["key"]), x["check"].bitwiseXOR(y["check"]))
    )


def _single(cells: Column) -> Column:
    """Digests that stand alone in some cell, with their sign."""
    alone = F.filter(cells, lambda c: (F.abs(c["n"]) == 1) & (_check(c["key"]) == c["check"]))
    return F.array_distinct(F.transform(alone, lambda c: F.struct(c["key"].alias("key"), c["n"].alias("n"))))


def _all_of(items: Column) -> Column:
    """The xor of all keys."""
    return F.aggregate(items, F.lit(0).cast("long"), lambda total, c: total.bitwiseXOR(c["key"]))


def peel(difference: Column, cells: int) -> Column:
    """Digests recovered from a difference, as ``key`` and ``n`` (1: only the first
    set has it, -1: only the second); null if some remain.

    Mostly every digest stands alone in one of its cells, so that the first look
    finds them all; their xor then equals that of a whole third of the cells.
    """

    def one_round(state: Column, _: Column) -> Column:
        def without(keys: Column) -> Column:
            left = F.transform(
                state["cells"],
                lambda c: F.aggregate(
                    F.filter(keys, lambda k: _in_cell(k["key"], c, cells)), c, lambda cell, k: _add(cell, k["key"], -k["n"])
                ),
            )
            more = F.struct(left.alias("cells"), F.concat(state["found"], keys).alias("found"))
            return F.when(F.size(keys) > 0, more).otherwise(state)

        return F.when(F.exists(state["cells"], lambda c: c["n"] != 0), _bound(_single(state["cells"]), without)).otherwise(state)

    def result(state: Column) -> Column:
        rest = F.exists(state["cells"], lambda c: (c["n"] != 0) | (c["key"] != 0))
        return F.when(~rest, state["found"])

    def settle(diff: Column) -> Column:
        start = F.struct(diff.alias("cells"), F.expr("slice(array(struct(0L AS key, 0 AS n)), 1, 0)").alias("found"))
        rounds = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, one_round, result)
        whole = _all_of(F.slice(diff, 1, cells // 3))
        return _bound(_single(diff), lambda found: F.when(_all_of(found) == whole, found).otherwise(rounds))

    return _bound(difference, settle)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def differing(a: Column, b: Column) -> Column:
    """The digests that only one of the sets ``a`` and ``b`` has, by sketches of
    growing size; sets that no size settles are compared directly."""

    def only(x: Column, y: Column, n: int) -> Column:
        return F.transform(F.array_except(x, y), lambda d: F.struct(d.alias("key"), F.lit(n).alias("n")))

    def attempt(sizes: tuple[int, ...]) -> Column:
        if not sizes:
            return F.concat(only(a, b, 1), only(b, a, -1))
        peeled = peel(subtract(sketch(a, sizes[0]), sketch(b, sizes[0])), sizes[0])
        return _bound(peeled, lambda found: F.when(found.isNotNull(), found).otherwise(attempt(sizes[1:])))

    return attempt(CELLS)


def fingerprint(text: Column, cells: Column) -> Column:
    """A text's sketch as Base64, each cell as count (4 bytes), digests (8) and checks
    (4), then a hash of the text, which tells the order of its passages."""

    def digits(value: Column, n: int) -> Column:
        return F.right(F.lpad(F.hex(value.cast("long")), 16, "0"), F.lit(n))

    packed = F.transform(cells, lambda c: F.concat(digits(c["n"], 8), digits(c["key"], 16), digits(c["check"], 8)))
    return F.concat_ws("-", F.base64(F.unhex(F.array_join(packed, ""))), F.lower(F.hex(F.xxhash64(text))))


def fingerprint_cells(printed: Column) -> Column:
    """The sketch in a fingerprint."""

    def unpack(digits: Column) -> Column:
        def number(at: Column, start: int, n: int) -> Column:
            return F.conv(F.substring(digits, at + start, F.lit(n)), 16, -10).cast("long")

        def cell(layout: Column, i: Column) -> Column:
            at = i * 32
            # Casting a long to int keeps its low 32 bits, sign included.
            check = F.shiftright(F.shiftleft(number(at, 25, 8), 32), 32)
            return _cell(layout, number(at, 1, 8), number(at, 9, 16), check.cast("int"))

        return F.transform(_layout(FINGERPRINT_CELLS), cell)

    return _bound(F.hex(F.unbase64(F.substring_index(printed, "-", 1))), unpack)


def fingerprint_difference(a: Column, b: Column) -> Column:
    """The passage digests in which the texts of two fingerprints differ, as in
    ``peel``; null if they are too many for fingerprints to tell."""
    return peel(subtract(fingerprint_cells(a), fingerprint_cells(b)), FINGERPRINT_CELLS)


def with_next(docs: DataFrame, ranges: int) -> DataFrame:
    """Add ``next_text``, the text of the next lower ``doc_id`` (of the highest,
    after the lowest), with ``range`` and ``place`` that number the rows.

    Ids are cut into ranges at about even ranks.  A range's first document also
    goes to the range before, as the one that follows its last.
    """
    ranks = [k / ranges for k in range(1, ranges + 1)]
    heads = docs.agg(F.percentile_approx("doc_id", F.array(*map(F.lit, ranks)), F.lit(100 * ranges))).first()[0]
    top = docs.agg(F.max("doc_id")).first()[0]
    heads = sorted({*(heads or []), *([] if top is None else [top])}, reverse=True)
    bounds = F.array(*(F.lit(h).cast("long") for h in heads)) if heads else F.expr("array(0L)")
    steps = F.array(*(F.lit(1 << k) for k in reversed(range(max(1, len(heads)).bit_length()))))
    own = F.aggregate(
        steps,
        F.lit(0),
        lambda at, step: F.when(F.get(bounds, at + step) >= F.col("doc_id"), at + step).otherwise(at),
    )
    before = F.pmod(F.col("range") - 1, F.lit(max(1, len(heads))))
    here = F.struct(F.col("range").alias("range"), F.lit(0).alias("guest"))
    guest = F.struct(before.alias("range"), F.lit(1).alias("guest"))
    dealt = docs.withColumn("range", own).withColumn(
        "at", F.explode(F.when(F.get(bounds, F.col("range")) == F.col("doc_id"), F.array(here, guest)).otherwise(F.array(here)))
    )
    order = Window.partitionBy("range").orderBy("guest", F.desc("doc_id"))
    return (
        dealt.select("doc_id", "text", "at.range", "at.guest")
        .withColumn("next_text", F.lead("text").over(order))
        .withColumn("place", F.row_number().over(order))
    )


def compare_versions(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text and an edited version of it, and compare them.

    The edit replaces the last third of a text's characters by the first ones of
    the next document in descending id order.  Columns: ``doc_id``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited``
    and ``near_next``: characters in passages shared with the edited and the next
    text, as a part of those in passages that either has; ``removed`` and ``added``:
    digests of the passages that only the text or only its edited version has.
    Null texts are empty; two empty texts are alike (1).  Rows with a null id are
    left out; those that repeat an id follow each other.  Other columns are ignored.
    """
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")
    ).where("doc_id IS NOT NULL")
    order = Window.partitionBy("range").orderBy("guest", F.desc("doc_id"), "place")
    third = F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - third), F.substring("next_text", F.lit(1), third))

    def by_fingerprint(other: str) -> Column:
        settled = peel(subtract(F.col("own_cells"), sketch(F.col(other), FINGERPRINT_CELLS)), FINGERPRINT_CELLS)
        return F.when(F.abs(F.size("own") - F.size(other)) <= FINGERPRINT_CELLS, settled)

    read = (
        with_next(texts, ranges)
        .withColumn("own", passage_digests(F.col("text")))
        .withColumn("next", F.lead("own").over(order))
        .where("guest = 0")
        .withColumn("edited", edited)
        .withColumn("changed", passage_digests(F.col("edited")))
        .withColumn("own_cells", sketch(F.col("own"), FINGERPRINT_CELLS))
        .withColumn("found0", by_fingerprint("changed"))
        .withColumn("found1", by_fingerprint("next"))
    )
    about = F.struct(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint(F.col("text"), F.col("own_cells")).alias("fingerprint"),
        fingerprint(F.col("edited"), sketch(F.col("changed"), FINGERPRINT_CELLS)).alias("edited_fingerprint"),
        *(passage_lengths(F.col(c)).alias(f"in_{c}") for c in ("own", "changed", "next")),
        "found0",
        "found1",
    )

    def row(pair: int, part: Column, left: bool, digest: Column) -> Column:
        values = {"pair": F.lit(pair), "part": part.cast("int"), "left": F.lit(left), "digest": digest}
        return F.struct(*(v.alias(k) for k, v in values.items()))

    nothing = F.lit(None)
    head = F.array(row(-1, nothing, True, nothing.cast("long")))

    def rows(pair: int, other: str) -> Column:
        """What larger sketches need, if the fingerprints did not settle the pair."""
        parts = F.ceil((F.size("own") + F.size(other)) / PART_DIGESTS).cast("int")

        def part(digest: Column) -> Column:
            return F.pmod(F.xxhash64(digest, F.lit(7)), parts)

        dealt = F.concat(
            F.transform("own", lambda d: row(pair, part(d), True, d)),
            F.transform(other, lambda d: row(pair, part(d), False, d)),
        )
        return F.when(F.col(f"found{pair}").isNull(), dealt).otherwise(F.slice(head, 1, 0))

    dealt = read.select(
        "range", "place", about.alias("about"), F.concat(head, rows(0, "changed"), rows(1, "next")).alias("rows")
    ).select("range", "place", "about", F.explode_outer("rows").alias("r"))
    parts = (
        dealt.select("range", "place", "r.*", F.when(F.col("r.pair") == -1, F.col("about")).alias("about"))
        .groupBy("range", "place", "pair", "part")
        .agg(
            F.collect_list(F.when(F.col("left"), F.col("digest"))).alias("a"),
            F.collect_list(F.when(~F.col("left"), F.col("digest"))).alias("b"),
            F.first("about", ignorenulls=True).alias("about"),
        )
        .select("range", "place", "pair", "about", F.when(F.col("pair") >= 0, differing(F.col("a"), F.col("b"))).alias("found"))
    )
    whole = (
        parts.groupBy("range", "place")
        .agg(
            F.first("about", ignorenulls=True).alias("about"),
            *(F.flatten(F.collect_list(F.when(F.col("pair") == k, F.col("found")))).alias(f"larger{k}") for k in (0, 1)),
        )
        .select("about", *(F.coalesce(f"about.found{k}", f"larger{k}").alias(f"found{k}") for k in (0, 1)))
    )

    def likeness(other: str, found: str) -> Column:
        total = F.col("about.in_own") + F.col(f"about.in_{other}")
        different = passage_lengths(F.col(found)["key"])
        return _bound(different, lambda d: F.when(total == 0, 1.0).otherwise((total - d) / (total + d)))

    def side(n: int) -> Column:
        return F.array_sort(F.transform(F.filter("found0", lambda f: f["n"] == n), lambda f: f["key"]))

    return whole.select(
        *(f"about.{c}" for c in ("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint")),
        likeness("changed", "found0").alias("near_edited"),
        likeness("next", "found1").alias("near_next"),
        side(1).alias("removed"),
        side(-1).alias("added"),
    )
