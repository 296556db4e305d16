"""Delivered report files: line-numbered reading, dialect choice, header
aliases and tokenising of data lines into canonical text columns.

Files are read with Spark's text source, which keeps each line's raw bytes.
That makes the per-file encoding choice exact (UTF-8 when every line is valid
UTF-8, Latin-1 otherwise) and lets one read serve files of either encoding.
Line numbers are exact and need no single-task pass: each file block's lines
are ranked in read order, and block offsets come from a running total of line
counts over the small table of (file, block) pairs.

Data lines are split with a CSV-aware regular expression (double quotes,
doubled inner quotes) so quoted fields may hold the separator; everything
stays inside JVM expressions.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.config import HEADER_ALIASES, HEADER_RENAMES
from panelcast.functions.text import classify, coerce_numeric, parse_month, strip_ws

log = logging.getLogger(__name__)

CANONICAL_TEXT = (("mes_ano", "data"), ("uf", "uf"), ("categoria", "especie_original"),
                  ("qtd", "quantidade_cabecas"))


def read_lines(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Lines of every file under ``path`` as (file_name, line_no, line, utf8).

    ``line`` keeps the raw bytes as read; ``utf8`` says whether the line is
    valid UTF-8.  Line numbers start at 1 in each file.
    """
    reader = spark.read.option("lineSep", "\n")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    raw = reader.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
    )
    w = Window.partitionBy("_path", "_block").orderBy("_seq")
    ranked = raw.withColumn("_pos", F.row_number().over(w))
    blocks = ranked.groupBy("_path", "_block").agg(F.count(F.lit(1)).alias("_n"))
    ow = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("_path", "_block", F.coalesce(F.sum("_n").over(ow), F.lit(0)).alias("_off"))
    numbered = ranked.join(offsets, ["_path", "_block"])
    return numbered.select(
        F.regexp_extract("_path", r"([^/]*)$", 1).alias("file_name"),
        (F.col("_off") + F.col("_pos")).cast("bigint").alias("line_no"),
        "line",
        F.is_valid_utf8("line").alias("utf8"),
    )


def decode_files(lines: DataFrame) -> DataFrame:
    """Decode each file as UTF-8 when all its lines are valid, else Latin-1."""
    enc = lines.groupBy("file_name").agg(F.bool_and("utf8").alias("_valid"))
    joined = lines.join(enc, "file_name")
    return joined.select(
        "file_name", "line_no",
        F.when(F.col("_valid"), F.col("line"))
        .otherwise(F.decode(F.col("line").cast("binary"), "ISO-8859-1")).alias("line"),
        F.when(F.col("_valid"), "UTF-8").otherwise("ISO-8859-1").alias("encoding"),
    )


def _escaped(sep: str) -> str:
    return "\\" + sep if sep in ".^$|?*+()[]{}\\" else sep


def _field_pattern(sep: str) -> str:
    s = _escaped(sep)
    # Possessive, so that a long quoted field needs no stack to go back over.
    return f'{s}("(?:[^"]++|"")*+"|[^{s}]*)'


def split_fields(line: Column, sep: str) -> Column:
    """CSV fields of ``line`` for a fixed separator, quotes removed.

    A line without any quote is simply cut at its separators.  For the others
    the separator is prefixed to the line so that every field match starts
    with one and is never empty, which keeps leading empty fields.
    """
    toks = F.regexp_extract_all(F.concat(F.lit(sep), line), F.lit(_field_pattern(sep)), 1)
    unquoted = F.transform(
        toks,
        lambda t: F.when(t.rlike(r'(?s)^".*"$'),
                         F.regexp_replace(F.substring(t, 2, F.length(t) - 2), '""', '"'))
        .otherwise(t),
    )
    return F.when(line.contains('"'), unquoted).otherwise(F.split(line, _escaped(sep)))


def split_by(line: Column, sep: Column) -> Column:
    """Fields of ``line`` with the separator chosen per row (';' or ',')."""
    return F.when(sep == ",", split_fields(line, ",")).otherwise(split_fields(line, ";"))


def drop_cr(line: Column) -> Column:
    return F.regexp_replace(line, "\r$", "")


def header_separator(header: Column) -> Column:
    """';' unless the header has no ';' and has ','."""
    return F.when(~header.contains(";") & header.contains(","), ",").otherwise(";")


def headers(lines: DataFrame) -> DataFrame:
    """Per file: separator and header fields (line 1), as read."""
    h = lines.where(F.col("line_no") == 1).select("file_name", drop_cr(F.col("line")).alias("_h"))
    sep = header_separator(F.col("_h"))
    return h.select("file_name", sep.alias("separator"), split_by(F.col("_h"), sep).alias("fields"))


def resolve_aliases(hdr: DataFrame,
                    aliases: Sequence[tuple[str, Sequence[str]]] = HEADER_ALIASES) -> DataFrame:
    """One row per file and canonical name: the first alias present, compared
    upper-cased and trimmed, its original text and 0-based position."""
    norm = F.transform("fields", lambda f: F.upper(strip_ws(f)))
    parts = []
    for canon, names in aliases:
        # array_position is 1-based and 0 when absent
        pos = F.lit(0)
        for n in reversed(names):
            p = F.array_position(F.col("_norm"), F.lit(n.upper()))
            pos = F.when(p > 0, p).otherwise(pos)
        parts.append(F.struct(F.lit(canon).alias("canonical"), pos.cast("int").alias("_p")))
    exploded = hdr.withColumn("_norm", norm).select(
        "file_name", "fields", F.explode(F.array(*parts)).alias("c"))
    p = F.col("c._p")
    return exploded.select(
        "file_name",
        F.col("c.canonical").alias("canonical"),
        F.when(p > 0, F.element_at("fields", p)).alias("source_column"),
        F.when(p > 0, (p - 1).cast("int")).alias("position"),
    )


def require_columns(resolved: DataFrame,
                    required: Sequence[str] = tuple(c for c, _ in HEADER_ALIASES)) -> DataFrame:
    """Per file: accepted when every required canonical name resolves, and
    the missing names in required order."""
    order = F.create_map(*[x for i, c in enumerate(required) for x in (F.lit(c), F.lit(i))])
    r = resolved.where(F.col("canonical").isin(*required))
    per = r.groupBy("file_name").agg(
        F.sort_array(F.collect_list(F.when(F.col("position").isNull(),
                                           F.struct(order[F.col("canonical")].alias("o"),
                                                    F.col("canonical").alias("c"))))).alias("_m"))
    missing = F.transform("_m", lambda s: s["c"])
    return per.select("file_name", (F.size("_m") == 0).alias("accepted"), missing.alias("missing"))


def rename_columns(hdr: DataFrame,
                   renames: Sequence[tuple[str, str]] = HEADER_RENAMES) -> DataFrame:
    """Header fields renamed by exact match after trimming; others unchanged."""
    mapping = F.create_map(*[x for a, b in renames for x in (F.lit(a), F.lit(b))])
    ex = hdr.select("file_name", F.posexplode("fields").alias("_i", "raw_name"))
    trimmed = strip_ws(F.col("raw_name"))
    new = mapping[trimmed]
    return ex.select(
        "file_name",
        (F.col("_i") + 1).cast("int").alias("position"),
        "raw_name",
        F.coalesce(new, trimmed).alias("name"),
        new.isNotNull().alias("renamed"),
    )


def ingest_lines(lines: DataFrame) -> DataFrame:
    """Canonical text rows of accepted data lines of accepted files.

    Per file the header picks the separator and the position of each
    canonical column.  Blank lines are skipped, lines with more fields than
    the header are dropped, short lines get nulls, a trailing carriage return
    is removed.  Files lacking a required column contribute nothing.
    """
    hdr = headers(lines)
    res = resolve_aliases(hdr)
    req = require_columns(res)
    rejected = req.where(~F.col("accepted"))
    for row in rejected.collect():
        log.warning("skipping %s: missing %s", row["file_name"], ", ".join(row["missing"]))
    pos = res.groupBy("file_name").agg(
        *[F.max(F.when(F.col("canonical") == canon, F.col("position"))).alias(f"_p_{out}")
          for out, canon in CANONICAL_TEXT])
    meta = hdr.join(req.where(F.col("accepted")).select("file_name"), "file_name") \
        .join(pos, "file_name") \
        .select("file_name", "separator", F.size("fields").alias("_nh"),
                *[f"_p_{out}" for out, _ in CANONICAL_TEXT])
    body = lines.where(F.col("line_no") > 1).select(
        "file_name", "line_no", drop_cr(F.col("line")).alias("_l"))
    body = body.where(F.col("_l") != "")
    joined = body.join(meta, "file_name")
    fields = split_by(F.col("_l"), F.col("separator"))
    parsed = joined.select("file_name", "line_no", fields.alias("_f"), "_nh",
                           *[f"_p_{out}" for out, _ in CANONICAL_TEXT])
    kept = parsed.where(F.size("_f") <= F.col("_nh"))
    return kept.select(
        "file_name", "line_no",
        *[F.get(F.col("_f"), F.col(f"_p_{out}")).alias(out) for out, _ in CANONICAL_TEXT],
    )


def read_report_csv(spark: SparkSession, path: str, sep: str = ";",
                    encoding: str = "ISO-8859-1",
                    columns: Sequence[str] = ("mes_ano", "uf_procedencia", "categoria", "qtd"),
                    ) -> DataFrame:
    """Read a delimited report file with a header into text columns.

    Spark's CSV reader decodes the file and drops each file's header line,
    but with quoting off and a separator that never occurs it returns every
    line whole; the fields are then split with the CSV-aware tokenizer, so
    the field count is exact: over-long lines (an empty extra field
    included) are dropped, short lines padded with nulls, empty fields null.
    """
    raw = (spark.read.option("header", True).option("sep", "\u0000").option("quote", "")
           .option("encoding", encoding).option("ignoreLeadingWhiteSpace", False)
           .option("ignoreTrailingWhiteSpace", False).schema("line string").csv(path))
    fields = raw.select(split_fields(F.col("line"), sep).alias("_f"))
    kept = fields.where(F.size("_f") <= F.lit(len(columns)))
    return kept.select(*[F.nullif(F.get(F.col("_f"), F.lit(i)), F.lit("")).alias(c)
                         for i, c in enumerate(columns)])


def dialects(lines: DataFrame) -> DataFrame:
    """Per file: chosen encoding, separator and trimmed header fields."""
    dec = decode_files(lines)
    h = dec.where(F.col("line_no") == 1).select("file_name", "encoding",
                                                 drop_cr(F.col("line")).alias("_h"))
    sep = header_separator(F.col("_h"))
    return h.select("file_name", "encoding", sep.alias("separator"),
                    F.transform(split_by(F.col("_h"), sep), lambda f: strip_ws(f)).alias("header"))


def checked_lines(lines: DataFrame) -> DataFrame:
    """Every data line that is not blank, with the first reason to reject it.

    The reasons, in order: missing_columns (the file's header lacks a required
    column), overlong (more fields than the header), bad_month, no_class,
    bad_quantity; null for a valid line.
    """
    hdr = headers(lines).dropDuplicates(["file_name"])
    at = resolve_aliases(hdr).groupBy("file_name").agg(*[
        F.max(F.when(F.col("canonical") == canon, F.col("position"))).alias(f"_p_{out}")
        for out, canon in CANONICAL_TEXT])
    files = hdr.select("file_name", "separator", F.size("fields").alias("_nh")).join(at, "file_name")
    body = lines.where(F.col("line_no") > 1).select(
        "file_name", "line_no", drop_cr(F.col("line")).alias("_l")).where(strip_ws(F.col("_l")) != "")
    fields = body.join(files, "file_name", "left").withColumn(
        "_f", split_by(F.col("_l"), F.col("separator")))
    lacking = reduce(or_, [F.col(f"_p_{out}").isNull() for out, _ in CANONICAL_TEXT])
    values = fields.select(
        "file_name", "line_no", F.col("_l").alias("line"), lacking.alias("_lacking"), (F.size("_f") > F.col("_nh")).alias("_long"),
        *[F.get(F.col("_f"), F.col(f"_p_{out}")).alias(out) for out, _ in CANONICAL_TEXT])
    return values.select("file_name", "line_no", "line", (
        F.when(F.col("_lacking"), "missing_columns").when(F.col("_long"), "overlong")
        .when(parse_month("mes_ano").isNull(), "bad_month")
        .when(classify("categoria").isNull(), "no_class")
        .when(coerce_numeric("qtd").isNull(), "bad_quantity")).alias("reason"))


def rejected_by_file(checked: DataFrame) -> DataFrame:
    """Rejected lines per file and reason, and their share of the file's lines."""
    counts = checked.groupBy("file_name", "reason").agg(F.count(F.lit(1)).alias("rejected"))
    of_file = Window.partitionBy("file_name")
    return counts.withColumn("lines", F.sum("rejected").over(of_file)) \
        .where(F.col("reason").isNotNull()) \
        .withColumn("share", F.col("rejected") / F.col("lines"))
