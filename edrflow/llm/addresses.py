"""Judge page addresses by host rules and, where none fits, by a weighted vocabulary.

A strict term rejects an address by itself, a soft one only together with other soft
terms. All terms are found in one pass by an Aho-Corasick automaton and count only where
no letter stands next to them, so ``essex`` does not hold ``sex``.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import accumulate

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Terms that reject an address wherever they stand.
STRICT_TERMS = frozenset(
    "casino casinos cialis escorts hentai jackpot malware phishing porn porno pornos spam viagra warez xxx".split()
)
# Terms that honest addresses hold as well; several different ones together reject.
SOFT_TERMS = frozenset(
    "ad ads adult affiliate bet bets betting bonus cams cheap click clicks crack dating discount erotic escort farm "
    "free gambling keygen loan loans lottery meds nude pharmacy pills poker popup prize replica sex sexy slots torrent "
    "track tracker tracking win winner x".split()
)
SOFT_LIMIT = 2

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of an address; both empty where it is null or has no ``://``."""
    host, path = (F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", part), F.lit("")) for part in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def longest_rule(host: Column, path: Column, rules: Iterable[str]) -> Column:
    """The longest of ``rules`` (``host/path``) that fits; null where none does.

    A rule fits its host and the hosts below it when the path starts with the rule's."""
    fitting = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        slash = rule.index("/")
        same_host = (host == rule[:slash]) | host.endswith(f".{rule[:slash]}")
        fitting = F.when(same_host & path.startswith(rule[slash:]), F.lit(rule)).otherwise(fitting)
    return fitting


def term_automaton(terms: Iterable[str]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for term in terms:
        automaton.add_word(term, term)
    automaton.make_automaton()
    return automaton


def terms_in(texts: list[str], automaton: ahocorasick.Automaton) -> list[set[str]]:
    """The terms that stand free of neighbouring letters in each text. The texts are searched as one."""
    joined = "\n".join(texts)
    starts = [0, *accumulate(len(text) + 1 for text in texts)]
    found: list[set[str]] = [set() for _ in texts]
    for last, term in automaton.iter(joined):
        before, after = last - len(term), last + 1
        if (before < 0 or not joined[before].isalpha()) and (after == len(joined) or not joined[after].isalpha()):
            found[bisect_right(starts, last) - 1].add(term)
    return found


def judge_addresses(
    pages: DataFrame,
    rules: dict[str, str],
    strict: Iterable[str] = STRICT_TERMS,
    soft: Iterable[str] = SOFT_TERMS,
    soft_limit: int = SOFT_LIMIT,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """One row per page: ``id_col``, ``host``, ``path``, ``rule``, ``verdict``, ``strict_terms``, ``soft_terms``.

    ``rules`` maps ``host/path`` to the verdict of all addresses below it, the longest rule
    first; it becomes one expression, so it suits some hundred rules. Other addresses get
    ``block`` when host and path hold a ``strict`` term or ``soft_limit`` different ``soft``
    ones, else ``allow``. Terms are in lower case; A-Z is lowered before the search. A null
    address, or one without ``://``, has an empty host and path and is allowed. Ids may be
    null or repeat: every row is judged by itself. Columns other than the two are ignored."""
    strict, soft = frozenset(strict), frozenset(soft) - frozenset(strict)
    host, path = address_parts(F.col(url_col))
    parts = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    ruled = parts.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
    searched = ruled.withColumn("text", F.translate(F.concat("host", "path"), UPPER, LOWER))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = term_automaton(strict | soft)
        for batch in batches:
            found = terms_in(batch.column("text").to_pylist(), automaton)
            counts = [pa.array([len(terms & kind) for terms in found], pa.int32()) for kind in (strict, soft)]
            kept = ["id", "host", "path", "rule"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *counts], [*kept, "strict_terms", "soft_terms"])

    id_type = pages.schema[id_col].dataType.simpleString()
    judged = searched.mapInArrow(count, f"id {id_type}, host string, path string, rule string, strict_terms int, soft_terms int")
    by_terms = F.when((F.col("strict_terms") > 0) | (F.col("soft_terms") >= soft_limit), "block").otherwise("allow")
    by_rule = F.lit(None).cast("string")
    for verdict in set(rules.values()):
        by_rule = F.when(F.col("rule").isin([r for r, v in rules.items() if v == verdict]), F.lit(verdict)).otherwise(by_rule)
    verdict = F.coalesce(by_rule, by_terms).alias("verdict")
    return judged.select(F.col("id").alias(id_col), "host", "path", "rule", verdict, "strict_terms", "soft_terms")
