"""URL verdicts from rules, else from naive Bayes over the words of a URL.

Host names often run words together.  A unigram model splits every distinct
name into its likeliest words (Viterbi); a multinomial naive Bayes classifier
then weighs the words of host and path.  Hosts with a word of a seed list are
its examples of unwanted ones, all other hosts its examples of wanted ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.tables import keep, lookup
from panelcast.session import ship_package

#: Words whose hosts serve as examples of unwanted pages.
SEED_WORDS = (
    "ads", "adult", "bet", "bets", "betting", "casino", "escort", "gambling", "jackpot", "lottery", "payday",
    "pharma", "pill", "pills", "poker", "porn", "replica", "sex", "slots", "spam", "viagra", "warez", "xxx",
)
#: Least chance of a seed word, and chance of an unknown word before its length
#: counts.  Both are shares, so that names split alike in tables of any size.
WORD_SHARE = 0.002
LONGEST_WORD = 20
SMOOTHING = 0.5

Rule = tuple[str, str, str]  # host, path, verdict


def host_of(url: Column) -> Column:
    """What stands after the first ``://``, up to ``/``, ``?``, ``#`` or the end."""
    host = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What stands after the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def match_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; else null."""
    fitting = F.lit(None)
    for rule_host, rule_path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        found = F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))
        fitting = F.when(fits, found).otherwise(fitting)
    return fitting


def split_name(name: str, counts: dict[str, int], total: int) -> list[str]:
    """The likeliest words of ``name``.  An unknown word's chance falls tenfold
    with each letter, so unknown names stay whole."""
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        options = []
        for start in range(end):
            word = name[start:end]
            log = math.log(WORD_SHARE) - (0 if word in SEED_WORDS else len(word) * math.log(10))
            if word in counts:
                log = max(log, math.log(counts[word] / total))
            options.append((best[start][0] + log, start))
        best.append(max(options))
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]


def _parts(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}]+"), F.lit(0))


def split_names(names: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``part`` and its ``words`` for distinct names ``part``.

    Only the vocabulary's words that occur in a name are brought to it, so the
    vocabulary itself may have any size.
    """
    ship_package(names.sparkSession)
    total = max(1, vocabulary.agg(F.sum("n")).first()[0] or 0)

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = [
                split_name(part, {k["word"]: k["n"] for k in known}, total)
                for part, known in zip(batch["part"], batch["known"], strict=True)
            ]
            yield pd.DataFrame({"part": batch["part"], "words": words})

    starts = names.select("part", F.explode(F.expr("sequence(1, length(part))")).alias("start"))
    pieces = starts.select(
        "part",
        F.explode(
            F.expr(f"transform(sequence(1, least({LONGEST_WORD}, length(part) - start + 1)), k -> substring(part, start, k))")
        ).alias("word"),
    ).distinct()
    known = (
        pieces.join(vocabulary, "word", "left")
        .groupBy("part")
        .agg(F.collect_list(F.when(F.col("n").isNotNull(), F.struct("word", "n"))).alias("known"))
    )
    return known.mapInPandas(split, "part string, words array<string>")


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = (), id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``score``.

    The longest fitting rule decides; without one, the classifier: a positive
    ``score`` (log-odds) blocks.  A URL that is null or has no ``://`` has an
    empty host and path and is judged by the classifier's prior alone.  Other
    columns are ignored; repeated rows are judged alike.
    """
    host, path = host_of(F.col(url_col)), path_of(F.col(url_col))
    urls = keep(
        pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path")), "page-urls"
    )
    hosts = urls.groupBy("host").agg(F.count("*").alias("pages"))
    paths = urls.groupBy("path").agg(F.count("*").alias("pages"))

    # Words: parts that hyphens set apart and path parts.
    labels = hosts.select(F.explode(F.split("host", r"\.")).alias("label")).distinct()
    apart = labels.where("label LIKE '%-%'").select(F.explode(_parts(F.col("label"))).alias("word"))
    in_paths = paths.select(F.explode(_parts(F.col("path"))).alias("word"))
    vocabulary = keep(
        apart.unionByName(in_paths)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
        .where("length(word) > 1"),
        "url-words",
    )
    names = labels.select(F.explode(_parts(F.col("label"))).alias("part")).distinct()
    words = keep(split_names(names, vocabulary), "split-names")
    host_words = keep(
        hosts.select("host", "pages", F.explode(_parts(F.col("host"))).alias("part"))
        .join(words, "part")
        .groupBy("host", "pages")
        .agg(F.flatten(F.collect_list("words")).alias("words"))
        .withColumn("unwanted", F.arrays_overlap("words", F.array(*map(F.lit, SEED_WORDS)))),
        "host-words",
    )

    flagged = lookup(host_words.where("unwanted").select("host"), 64)
    marked = urls.join(flagged.withColumn("unwanted", F.lit(1)), "host", "left").select(
        "path", F.coalesce("unwanted", F.lit(0)).alias("bad")
    )
    by_path = marked.groupBy("path").agg(F.sum("bad").alias("bad"), F.count("*").alias("pages"))
    counted = (
        host_words.select(F.explode("words").alias("word"), (F.col("unwanted").cast("long") * F.col("pages")).alias("bad"), "pages")
        .unionByName(by_path.select(F.explode(_parts(F.col("path"))).alias("word"), "bad", "pages"))
        .groupBy("word")
        .agg(F.sum("bad").alias("bad"), F.sum("pages").alias("pages"))
    )
    counted = keep(counted, "word-counts")
    all_bad, all_pages, kinds = counted.agg(F.sum("bad"), F.sum("pages"), F.count("*")).first()
    bad_pages, n_pages = marked.agg(F.sum("bad"), F.count("*")).first()
    all_bad, all_pages, bad_pages = all_bad or 0, all_pages or 0, bad_pages or 0
    prior = math.log((bad_pages + 1) / (n_pages - bad_pages + 1))
    smooth = SMOOTHING * max(1, kinds)
    weight = F.log((F.col("bad") + SMOOTHING) / (all_bad + smooth)) - F.log(
        (F.col("pages") - F.col("bad") + SMOOTHING) / (all_pages - all_bad + smooth)
    )
    weights = lookup(keep(counted.select("word", weight.alias("weight")), "word-weights"), 64)

    def scored(table: DataFrame, key: str, words: Column) -> DataFrame:
        found = table.select(key, F.explode(words).alias("word")).join(weights, "word")
        return lookup(keep(found.groupBy(key).agg(F.sum("weight").alias(f"{key}_score")), f"{key}-scores"), 128)

    judged = (
        urls.join(scored(host_words, "host", F.col("words")), "host", "left")
        .join(scored(paths, "path", _parts(F.col("path"))), "path", "left")
        .withColumn("score", prior + F.coalesce("host_score", F.lit(0.0)) + F.coalesce("path_score", F.lit(0.0)))
        .withColumn("match", match_rule(F.col("host"), F.col("path"), rules) if rules else F.lit(None))
    )
    rule, verdict = (F.col(f"match.{c}") if rules else F.lit(None).cast("string") for c in ("rule", "verdict"))
    by_words = F.when(F.col("score") > 0, "block").otherwise("allow")
    return judged.select(
        "page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, by_words).alias("verdict"), "score"
    )
