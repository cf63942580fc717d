"""Classify URLs against allowlists and blocklists of any size.

Rules are rows of ``action`` (``allow`` or ``block``), ``scope`` and ``rule``:

``site``  ``example.org/docs/`` matches that host and its subdomains when the path starts with ``/docs/``.
``host``  A pattern matched anywhere in the host.
``url``   A pattern matched anywhere in the concatenated host, path and query.

Patterns are ASCII case-insensitive. ``*`` matches any text, and ``^`` matches one character other than an ASCII
letter or digit, or the start or end of the string. Each rule is indexed by its literal token that occurs in the
fewest URLs. Candidate rules are looked up by a URL's tokens, and only those are evaluated as regular expressions.
"""

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from rowmend.functions.columns import column
from rowmend.llm.expressions import ascii_lower, make_struct
from rowmend.llm.passthrough import Passthrough
from rowmend.scaling.lookup import Lookup

ACTIONS = ("allow", "block")
SCOPES = ("site", "host", "url")
# An index up to this measured size (about 20,000 rules) is inlined in the query plan instead of joined.
MAX_INLINE_BYTES = 4 << 20

_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"
# Fallback index key for rules without a complete literal token. It is added to every URL's tokens.
_ANY_TOKEN = ""

# Hostname keywords that indicate gambling, adult, pharma, spam and advertising sites.
_UNWANTED_HOST_WORDS = (
    *("casino", "bets", "betting", "poker", "slots"),
    *("adult", "porn", "xxx", "escort"),
    *("pills", "viagra"),
    *("spam", "ads", "adserver"),
)
# Pages without prose content: login forms, shopping carts and click trackers.
_UNWANTED_PAGES = (
    "/wp-login.php^",
    "/wp-admin/",
    "^add-to-cart=",
    "/checkout/*^step=",
    "/click?*^redirect=",
)
UNWANTED = (
    *[("block", "host", f"^{word}^") for word in _UNWANTED_HOST_WORDS],
    *[("block", "url", pattern) for pattern in _UNWANTED_PAGES],
)


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a few ``(action, scope, rule)`` tuples. Load large lists with a Spark reader instead."""
    rows = F.array(
        *[
            make_struct(action=action, scope=scope, rule=rule)
            for action, scope, rule in rules
        ]
    )
    typed_rows = rows.cast("array<struct<action: string, scope: string, rule: string>>")
    return spark.range(1, numPartitions=1).select(F.inline(typed_rows))


def _escape_regex(text: Column, but: str = "") -> Column:
    return F.regexp_replace(text, rf"[\p{{Punct}}&&[^_{but}]]", r"\\$0")


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Return each distinct rule with its ``regex`` and the ``tokens`` that any matching URL must contain."""
    rule = F.col("rule")
    is_site = F.col("scope") == "site"
    host = ascii_lower(F.substring_index(rule, "/", 1))
    path = F.regexp_extract(rule, "(?s)/.*", 0)
    site_regex = F.concat(
        F.lit(r"\A(?:[^/?]*\.)?"),
        _escape_regex(host),
        F.lit("(?![^/?])"),
        _escape_regex(path),
    )
    wildcard_regex = F.regexp_replace(_escape_regex(rule, but="*^"), r"\*+", ".*")
    pattern_regex = F.concat(
        F.lit("(?is)"),
        F.replace(wildcard_regex, F.lit("^"), F.lit(r"(?:[^a-z0-9]|\A|\z)")),
    )

    # Skip tokens next to a wildcard or at an unanchored end, since they may match only part of a URL token.
    literal = ascii_lower(
        F.when(is_site, F.concat(F.lit("^"), host, F.lit("^"), path)).otherwise(rule)
    )
    tokens = F.array_distinct(
        F.regexp_extract_all(
            literal, F.lit("(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])"), 0
        )
    )

    is_valid = F.col("action").isin(*ACTIONS) & F.col("scope").isin(*SCOPES)
    error = F.raise_error(
        F.concat(F.lit("unknown action or scope for the rule "), rule)
    )
    return (
        rules.filter(rule != "")
        .select("action", "scope", "rule")
        .distinct()
        .withColumn(
            "regex",
            F.when(
                is_valid, F.when(is_site, site_regex).otherwise(pattern_regex)
            ).otherwise(error),
        )
        .withColumn(
            "tokens",
            F.when(F.size(tokens) > 0, tokens).otherwise(F.array(F.lit(_ANY_TOKEN))),
        )
    )


def _tokenize_address() -> Column:
    return F.array_union(
        F.split(ascii_lower(F.col("address")), "[^a-z0-9]+"), F.array(F.lit(_ANY_TOKEN))
    )


def _explode_address_tokens(addresses: DataFrame) -> DataFrame:
    return addresses.select("address", F.explode(_tokenize_address()).alias("token"))


def index_rules(rules: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return each rule with its ``regex`` and its least frequent ``token`` in the ``address`` column.

    Ties are broken in favour of the longest token.
    """
    rule_tokens = (
        _compile_rules(rules).withColumn("token", F.explode("tokens")).drop("tokens")
    )
    address_tokens = Lookup(rule_tokens.select("token").distinct(), ["token"]).sieve(
        _explode_address_tokens(addresses)
    )
    frequencies = Lookup(
        address_tokens.groupBy("token").agg(F.count("*").alias("addresses")), ["token"]
    )
    rarest_token = F.min(
        F.struct(F.coalesce("addresses", F.lit(0)), -F.length("token"), "token")
    )["token"]
    return (
        frequencies.attach(rule_tokens)
        .groupBy("action", "scope", "rule", "regex")
        .agg(rarest_token.alias("token"))
    )


def _matches_rule(rule: Column) -> Column:
    target = F.when(
        rule["scope"] == "host", F.regexp_extract("address", "[^/?]*", 0)
    ).otherwise(F.col("address"))
    return F.regexp_like(target, rule["regex"])


def _precedence(rule: Column) -> Column:
    return make_struct(
        is_site=rule["scope"] == "site",
        length=F.length(rule["rule"]),
        action=rule["action"],
        rule=rule["rule"],
    )


def _match_rules_inline(rows: DataFrame, index: DataFrame, size: int) -> DataFrame:
    """Match against a small index by embedding it in the query plan as a hash table, avoiding a shuffle."""

    def hash_bucket(token: Column) -> Column:
        return F.pmod(F.hash(token), F.lit(size))

    buckets = [[] for _ in range(size)]
    for bucket, rule in index.select(
        hash_bucket(F.col("token")), F.struct("*")
    ).collect():
        buckets[bucket].append(rule.asDict())
    hash_table = F.from_json(
        F.lit(json.dumps(buckets)), ArrayType(ArrayType(index.schema))
    )
    candidates = F.transform(
        _tokenize_address(),
        lambda token: F.filter(
            hash_table[hash_bucket(token)], lambda rule: rule["token"] == token
        ),
    )
    return rows.withColumn(
        "winner",
        F.array_max(
            F.transform(F.filter(F.flatten(candidates), _matches_rule), _precedence)
        ),
    )


def _match_rules_by_join(rows: DataFrame, index: Lookup) -> DataFrame:
    """Join a large index to the tokens of the distinct URLs, then join each URL's best match back to the rows.

    Most tokens have no indexed rule, so they are filtered out first to avoid shuffling their URLs in the join.
    """
    tokens = index.sieve(_explode_address_tokens(rows.select("address").distinct()))
    candidates = index.attach(tokens)
    rule = F.struct(*index.table.columns)
    best_matches = (
        candidates.filter(_matches_rule(rule))
        .groupBy("address")
        .agg(F.max(_precedence(rule)).alias("winner"))
    )
    return Lookup(best_matches, ["address"]).attach(rows)


def classify_urls(
    pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow"
) -> DataFrame:
    """Add each page's ``host``, ``path`` and ``verdict``, and the site ``rule`` or ``pattern`` that determined it.

    The host spans from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased. The path
    spans from there to ``?`` or ``#``. Site rules take precedence over patterns, then longer rules over shorter
    ones, then ``block`` over ``allow``. If no rule matches, the verdict is ``default``.

    A null URL, or one without ``://``, has an empty host and path. Null and empty rules are ignored. Each input row,
    including duplicates, produces one output row, and empty input gives empty output. Other columns pass through,
    including nulls; columns with the same name as an output column are overwritten.
    """
    if default not in ACTIONS:
        raise ValueError(f"the default must be one of {ACTIONS}")
    host, path, query = (
        F.regexp_extract(F.coalesce(column(url_col), F.lit("")), _PARTS, group)
        for group in (1, 2, 3)
    )
    host = ascii_lower(host)
    passthrough = Passthrough(
        pages, host=host, path=path, address=F.concat(host, path, query)
    )
    index = Lookup(index_rules(rules, passthrough.rows), ["token"], rules=F.count("*"))
    if index.measured["bytes"] <= MAX_INLINE_BYTES:
        classified_df = _match_rules_inline(
            passthrough.rows, index.table, index.measured["rules"] + 1
        )
    else:
        classified_df = _match_rules_by_join(passthrough.rows, index)
    best_match = F.col("winner")
    outputs = {
        "host": "host",
        "path": "path",
        "rule": F.when(best_match["is_site"], best_match["rule"]),
        "verdict": F.coalesce(best_match["action"], F.lit(default)),
        "pattern": F.when(~best_match["is_site"], best_match["rule"]),
    }
    return passthrough.restore(classified_df, outputs)
