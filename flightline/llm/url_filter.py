"""Verdicts on page addresses from a weighted vocabulary and from host and path rules.

One Aho-Corasick automaton finds every term in an address in a single pass. A strict
term blocks the page by itself; soft terms block it once several different ones occur.
A term counts only as a whole word: letters and digits may not touch it. Escapes such as
``%63`` are read as the characters that they stand for.

``url_terms.csv`` holds a general vocabulary for English, German, French and Spanish
addresses; ``read_vocabulary`` takes any other one from a table.
"""

from __future__ import annotations

import csv
from collections.abc import Iterable, Iterator, Mapping
from pathlib import Path
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TERMS_FILE = Path(__file__).with_name("url_terms.csv")
BLOCK_WEIGHT = 2  # summed weight of different terms that blocks an address: a strict term has it alone, two soft ones together
TERM_LIMIT = 200_000  # terms of a vocabulary, which travels to every worker

Rule = tuple[str, str]


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), upper, lower)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Iterable[Rule]) -> Column:
    """The longest (host, path) rule that fits, written as one text; null if none does.

    A rule fits its own host and every subdomain of it, if the path starts with the rule's.
    """
    found = F.lit(None).cast("string")
    for rule_host, rule_path in sorted(rules, key=lambda rule: (len(rule[0]) + len(rule[1]), rule)):
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)
        found = F.when(fits, F.lit(rule_host + rule_path)).otherwise(found)
    return found


def general_vocabulary() -> dict[str, float]:
    """Weights of the terms that come with the library."""
    with TERMS_FILE.open(encoding="utf-8", newline="") as file:
        return {row["term"]: float(row["weight"]) for row in csv.DictReader(file)}


def read_vocabulary(terms: DataFrame) -> dict[str, float]:
    """Weights by term from a table with the columns ``term`` and ``weight``.

    Case doesn't matter; a term listed twice takes its higher weight. Rows without a term or
    weight are left out. More than TERM_LIMIT terms are an error.
    """
    listed = terms.select(F.lower("term").alias("term"), F.col("weight").cast("double").alias("weight"))
    listed = listed.where("term != '' AND weight IS NOT NULL").groupBy("term").agg(F.max("weight").alias("weight"))
    found = {row.term: row.weight for row in listed.limit(TERM_LIMIT + 1).collect()}
    if len(found) > TERM_LIMIT:
        raise ValueError(f"a vocabulary may hold {TERM_LIMIT:,} terms at most")
    return found


def term_weight(url: Column, vocabulary: Mapping[str, float]) -> Column:
    """Summed weight of the different terms that an address holds as whole words; 0 for null."""
    terms = dict(vocabulary)

    @F.arrow_udf("double")
    def weighed(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for term in terms:
            automaton.add_word(term, term)
        automaton.make_automaton()

        def weight(address: str | None) -> float:
            text, found = unquote(address or "").lower(), set()
            for last, term in automaton.iter(text) if terms else ():
                first = last + 1 - len(term)
                if not (text[last + 1 : last + 2].isalnum() or first and text[first - 1].isalnum()):
                    found.add(term)
            return float(sum(terms[term] for term in found))

        for column in columns:
            yield pa.array(map(weight, column.to_pylist()), pa.float64())

    return weighed(url)


def filter_urls(
    pages: DataFrame,
    allow: Iterable[Rule] = (),
    block: Iterable[Rule] = (),
    url: str = "url",
    vocabulary: Mapping[str, float] | None = None,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to the pages, in place of columns so named.

    The longest fitting rule decides; pages that no rule fits are blocked if their terms weigh
    BLOCK_WEIGHT or more. ``vocabulary`` has weights by lower-case term, the library's own by default.
    A null address, or one without ``://``, has an empty host and path. Repeated rows stay, and
    addresses of any length are searched whole.
    """
    allow, block = list(allow), list(block)
    host, path = host_of(F.col(url)), path_of(F.col(url))
    allowed = [h + p for h, p in allow]
    found = longest_rule(F.col("host"), F.col("path"), allow + block)
    weight = term_weight(F.col("_address"), general_vocabulary() if vocabulary is None else vocabulary)
    by_terms = F.when(weight >= BLOCK_WEIGHT, "block").otherwise("allow")
    by_rule = F.when(F.col("rule").isin(allowed), "allow").otherwise("block")
    return (
        pages.withColumn("_address", F.col(url))
        .withColumns({"host": host, "path": path})
        .withColumn("rule", found)
        .withColumn("verdict", F.when(F.col("rule").isNull(), by_terms).otherwise(by_rule))
        .drop("_address")
    )
