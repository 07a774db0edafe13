"""Allow and block rules for urls, looked up by their rarest token.

A rule names a host and the start of a path, like ``example.com/de/``.  Each rule is filed under the
one of its literal tokens (host labels and path segments) that is rarest among the urls.  A url fetches
only the rules filed under its own tokens, and only those run as regular expressions.
"""

from __future__ import annotations

import re
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_TOKEN = r"[./]+"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a url; both are empty without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), _UPPER, _LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _tokens(rule: str) -> list[str]:
    return [t for t in re.split(_TOKEN, rule) if t]


def _literal_tokens(rule: str) -> list[str]:
    """Tokens that every fitting url has whole.  A path that does not end in a slash may continue
    within its last segment, so that one is left out."""
    host, slash, path = rule.partition("/")
    return _tokens(host) + _tokens(path if path.endswith("/") else path.rpartition("/")[0])


def _pattern(rule: str) -> re.Pattern:
    host, slash, path = rule.partition("/")
    return re.compile(rf"(?:[^/]*\.)?{re.escape(host)}{re.escape(slash + path)}", re.DOTALL)


def judge_urls(pages: DataFrame, rules: dict[str, str], url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    ``rules`` maps a rule to its verdict.  A rule fits its host and all subdomains, if the url's path
    starts with the rule's path; the longest fitting rule decides.  Without one, ``rule`` is null and
    ``verdict`` is ``default``.  A null url, or one without ``://``, has an empty host and path and fits no
    rule.  Input columns that have the name of a new column are replaced.  The rule list is configuration
    and travels to every task; rows are judged where they are read.
    """
    host, path = url_parts(F.col(url_col).cast("string"))
    rows = pages.withColumns({"host": host, "path": path})
    wanted = sorted({t for rule in rules for t in _literal_tokens(rule)})
    count = defaultdict(int)
    if wanted:
        seen = (rows.select(F.explode(F.array_distinct(F.split(F.concat("host", "path"), _TOKEN))).alias("t"))
                .where(F.col("t").isin(wanted)).groupBy("t").count())
        count.update((r["t"], r["count"]) for r in seen.collect())  # at most one row for each rule token
    filed = defaultdict(list)
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        tokens = _literal_tokens(rule)
        filed[min(tokens, key=lambda t: (count[t], t)) if tokens else ""].append((rule, _pattern(rule)))
    filed = dict(filed)

    @F.pandas_udf("string")
    def fitting_rule(host, path):
        def longest(host: str, path: str) -> str | None:
            fits = [rule for token in {"", *re.split(_TOKEN, host + path)}
                    for rule, pattern in filed.get(token, ()) if pattern.match(host + path)
                    and ("/" not in rule or path)]
            return max(fits, key=lambda r: (len(r), r)) if fits and host else None

        return host.combine(path, longest)

    verdicts = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair)) if rules else None
    rows = rows.withColumn("rule", fitting_rule("host", "path") if rules else F.lit(None).cast("string"))
    verdict = F.coalesce(verdicts[F.col("rule")], F.lit(default)) if rules else F.lit(default)
    return rows.withColumn("verdict", verdict)
