"""Rule-based URL filtering (allow or block) using only built-in Spark functions.

A rule is a regex over a URL's host and path, plus the literal tokens that any match must contain.
Each rule is indexed by whichever of its tokens appears in the fewest URLs. Joining a URL's tokens
to this index yields a few candidate rules however large the rule table is, and only those are
evaluated.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_union,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    min_by,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    struct,
    translate,
)

from matchledger.llm.frames import unique_column_name
from matchledger.operators.skew import lookup
from matchledger.session import checkpoint_as_table

ALLOW, BLOCK = "allow", "block"
SITE, PATTERN = "site", "pattern"

# Catch-all token added to every URL. Rules with no literal tokens are indexed under it.
_ANY_TOKEN = ""


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, or an empty string if there is none.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``.
    """
    return _fold_case(regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1))


def url_path(url: Column | str) -> Column:
    """Extract the path (after the host, up to ``?`` or ``#``), or an empty string if absent."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def build_site_rules(sites: DataFrame) -> DataFrame:
    """Build rules from ``host``, ``path`` and ``verdict`` rows, naming each by its host and path.

    A site rule matches its host and all subdomains when its path is a prefix of the URL's path.
    Paths are case-sensitive. A null path matches every path, and a null host matches nothing.
    """
    host = _fold_case(col("host"))
    path = coalesce("path", lit(""))
    regex = concat(
        lit(r"\A(?:[^/]*\.)?"), _escape(host), lit("(?![^/])"), _escape(path)
    )
    tokens = concat(
        _extract_tokens(host), _extract_tokens(path, "[a-z0-9]+(?=[^a-z0-9])")
    )
    return _build_rules(sites, SITE, concat(host, path), regex, tokens)


def build_pattern_rules(patterns: DataFrame) -> DataFrame:
    """Build rules from ``pattern`` and ``verdict`` rows, matching anywhere in the host and path.

    ``*`` matches any text, and ``^`` matches the start, the end, or one character other than A-Z,
    a-z and 0-9. Everything else is a case-insensitive literal. A null pattern matches nothing.
    """
    escaped = _escape(col("pattern"), r"[\p{Punct}&&[^*^]]")
    with_boundaries = replace(escaped, lit("^"), lit(r"(?:[^a-z0-9]|\A|\z)"))
    regex = concat(lit("(?is)"), replace(with_boundaries, lit("*"), lit(".*")))
    tokens = _extract_tokens(col("pattern"), "(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])")
    return _build_rules(patterns, PATTERN, col("pattern"), regex, tokens)


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Index each distinct rule by its least frequent ``token`` in ``url_tokens``."""
    frequencies = url_tokens.groupBy("token").count()
    rule_tokens = rules.withColumn("token", explode(array_append("tokens", _ANY_TOKEN)))
    sort_key = struct(coalesce("count", lit(0)), -length("token"), "token")
    return (
        lookup(rule_tokens, frequencies, ["token"], "left")
        .groupBy("kind", "rule", "verdict", "expression")
        .agg(min_by("token", sort_key).alias("token"))
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``rule_kind`` and ``verdict`` for each page's ``url``.

    ``rules`` is any union of ``build_site_rules`` and ``build_pattern_rules`` outputs. When several
    rules match, site rules take precedence over pattern rules, then longer over shorter, then block
    over allow. If none match, ``rule`` and ``rule_kind`` are null and the verdict is ``default``.

    A URL that is null or lacks ``://`` has an empty host and path. Each distinct host and path is
    evaluated once, and the output has one row per input row.
    """
    address = concat(url_host("url"), url_path("url"))
    tokens = array_union(_extract_tokens(col("address")), array(lit(_ANY_TOKEN)))
    addresses = pages.select(address.alias("address")).distinct()
    url_tokens = addresses.withColumn("token", explode(tokens))
    rule_index = checkpoint_as_table(index_rules(rules, url_tokens))

    precedence = [col("kind") == SITE, length("rule"), col("verdict") == BLOCK]
    best_rules = (
        lookup(url_tokens, rule_index, ["token"])
        .filter(regexp_like("address", "expression"))
        .groupBy("address")
        .agg(F.max(struct(*precedence, "rule", "kind", "verdict")).alias("winner"))
    )
    key = unique_column_name(pages, "address")
    rule_col = unique_column_name(pages, "winner")
    joined = lookup(
        pages.withColumn(key, address), best_rules.toDF(key, rule_col), [key], "left"
    )
    output_columns = {
        "host": url_host("url"),
        "path": url_path("url"),
        "rule": col(rule_col)["rule"],
        "rule_kind": col(rule_col)["kind"],
        "verdict": coalesce(col(rule_col)["verdict"], lit(default)),
    }
    return joined.withColumns(output_columns).drop(key, rule_col)


def _build_rules(
    df: DataFrame, kind: str, name: Column, regex: Column, tokens: Column
) -> DataFrame:
    rules = df.select(lit(kind), name, "verdict", regex, tokens)
    return rules.toDF("kind", "rule", "verdict", "expression", "tokens").dropna()


def _fold_case(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _escape(text: Column, special_chars: str = r"\p{Punct}") -> Column:
    return regexp_replace(text, special_chars, r"\\$0")


def _extract_tokens(text: Column, token_pattern: str = "[a-z0-9]+") -> Column:
    return regexp_extract_all(_fold_case(text), lit(token_pattern), 0)
