"""Host to language display name, by two rules.

``first match`` walks the dictionary in priority order and takes the first
entry whose code, with a dot after or before it, occurs anywhere in the host
(case-sensitive). Because it matches substrings, a short code such as the
empty one can shadow everything after it; it is kept for compatibility with
feeds labelled that way.

``by subdomain`` compares the host's first label, lower-cased and without
a port, with the codes; the empty code is dropped and a code listed twice
keeps its earliest entry. It is the rule to use for new data.

Both fall back to English. The dictionary is a dimension table. When it is
small (checked by a bounded collect) the first-match rule becomes one
``CASE WHEN`` chain evaluated per row inside the scan stage. A larger one
labels each distinct host of a batch through an equi-join of the host's
candidate substrings with the dictionary; a stream instead looks its
hosts' candidates up in the dictionary folded into one constant map.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FALLBACK_LANGUAGE = "English"

# Largest dictionary turned into a CASE chain (a longer chain overflows the
# generated-code method size).
INLINE_DICTIONARY_LIMIT = 300

# Largest dictionary carried as one constant map; larger ones are joined.
MAP_DICTIONARY_LIMIT = 100_000

MAP_TYPE = "map<string, struct<priority: int, language: string>>"


def dictionary_entries(languages: DataFrame, limit: int = INLINE_DICTIONARY_LIMIT) -> list[tuple[str, str]] | None:
    """(code, language) in priority order if the dictionary has at most ``limit`` rows, else None."""
    head = languages.select("priority", "code", "language").orderBy("priority").limit(limit + 1).collect()
    if len(head) > limit:
        return None
    return [(r["code"], r["language"]) for r in head]


def dictionary_map(languages: DataFrame, limit: int = MAP_DICTIONARY_LIMIT) -> Column | None:
    """The dictionary as one constant map code -> (priority, language), or None above ``limit`` rows.

    A repeated code keeps its earliest entry, the only one that can win. The
    map is folded into a literal when the plan is built, so it costs no join
    and works in streams as well as batch jobs.
    """
    first = (
        languages.groupBy("code")
        .agg(F.min_by(F.struct("priority", "language"), "priority").alias("entry"))
        .limit(limit + 1)
        .collect()
    )
    if len(first) > limit:
        return None
    mapping = {r["code"]: {"priority": r["entry"]["priority"], "language": r["entry"]["language"]} for r in first}
    return F.from_json(F.lit(json.dumps(mapping)), MAP_TYPE)


def first_match_by_map(host: Column, mapping: Column) -> Column:
    """First-match label of ``host``: the lowest-priority dictionary code among its candidates."""
    hits = F.filter(F.transform(_host_candidates(host), lambda code: F.try_element_at(mapping, code)),
                    lambda entry: entry.isNotNull())
    return F.coalesce(F.array_min(hits)["language"], F.lit(FALLBACK_LANGUAGE))


def first_match_expression(host: Column, entries: list[tuple[str, str]]) -> Column:
    """First-match label of ``host`` against an inline, priority-ordered dictionary.

    A ``CASE WHEN`` chain in priority order: code-generated, and it stops
    at the first entry that matches.
    """
    label = None
    for code, language in entries:
        matches = F.contains(host, F.lit(code + ".")) | F.contains(host, F.lit("." + code))
        label = F.when(matches, F.lit(language)) if label is None else label.when(matches, F.lit(language))
    return F.lit(FALLBACK_LANGUAGE) if label is None else label.otherwise(F.lit(FALLBACK_LANGUAGE))


def _host_candidates(host: Column) -> Column:
    """Every substring s of host such that s + '.' or '.' + s occurs in it."""
    n = F.length(host)
    dots = F.filter(F.sequence(F.lit(1), F.greatest(n, F.lit(1))), lambda i: host.substr(i, F.lit(1)) == ".")
    before = F.flatten(
        F.transform(dots, lambda p: F.transform(F.sequence(F.lit(1), p), lambda i: host.substr(i, p - i)))
    )
    after = F.flatten(
        F.transform(dots, lambda p: F.transform(F.sequence(p + 1, n + 1), lambda j: host.substr(p + 1, j - p - 1)))
    )
    return F.array_distinct(F.concat(before, after))


def first_match_by_join(hosts: DataFrame, languages: DataFrame, host_col: str = "host") -> DataFrame:
    """(host, language) for each distinct host, for dictionaries of any size."""
    distinct_hosts = hosts.select(host_col).distinct()
    candidates = distinct_hosts.select(host_col, F.explode(_host_candidates(F.col(host_col))).alias("code"))
    matched = (
        candidates.join(languages.select("priority", "code", "language"), "code")
        .groupBy(host_col)
        .agg(F.min_by("language", "priority").alias("language"))
    )
    return distinct_hosts.join(matched, host_col, "left").select(
        host_col, F.coalesce(F.col("language"), F.lit(FALLBACK_LANGUAGE)).alias("language")
    )


def with_first_match_language(df: DataFrame, languages: DataFrame, host_col: str = "host",
                              out_col: str = "language") -> DataFrame:
    """Add the first-match label of ``host_col``.

    Up to 300 dictionary entries: a code-generated CASE chain. Larger
    dictionaries label the distinct hosts of a batch with an equi-join and
    join the labels back (hosts are few, so Spark broadcasts them); a
    stream cannot take distinct values, so it probes one constant map of up
    to 100,000 codes with each host's candidate codes instead.
    """
    entries = dictionary_entries(languages)
    if entries is not None:
        return df.withColumn(out_col, first_match_expression(F.col(host_col), entries))
    if df.isStreaming:
        mapping = dictionary_map(languages)
        if mapping is None:
            raise ValueError("a dictionary of more than 100,000 codes cannot label a stream; label a batch table instead")
        return df.withColumn(out_col, first_match_by_map(F.col(host_col), mapping))
    labels = first_match_by_join(df.select(host_col), languages, host_col).withColumnRenamed("language", out_col)
    return df.join(labels, host_col, "left")


def first_label(host: Column) -> Column:
    """The host's text before its first '.', lower-cased, without a trailing ':port'."""
    label = F.substring_index(host, ".", 1)
    return F.lower(F.regexp_replace(label, ":[0-9]*$", ""))


def subdomain_dictionary(languages: DataFrame) -> DataFrame:
    """Lower-cased codes, the empty code dropped, each code's earliest entry kept."""
    return (
        languages.where(F.length("code") > 0)
        .groupBy(F.lower("code").alias("code"))
        .agg(F.min_by("language", "priority").alias("language"))
    )


def with_subdomain_language(df: DataFrame, languages: DataFrame, host_col: str = "host",
                            out_col: str = "language") -> DataFrame:
    """Add the by-subdomain label of ``host_col`` with an equi-join on the code.

    The dictionary side is small, so Spark's size-checked join planning
    broadcasts it; a large dictionary falls back to a shuffle join.
    """
    dictionary = subdomain_dictionary(languages).select(
        F.col("code").alias("_label"), F.col("language").alias("_dict_language")
    )
    joined = df.withColumn("_label", first_label(F.col(host_col))).join(dictionary, "_label", "left")
    return joined.withColumn(out_col, F.coalesce(F.col("_dict_language"), F.lit(FALLBACK_LANGUAGE))).drop(
        "_label", "_dict_language"
    )
