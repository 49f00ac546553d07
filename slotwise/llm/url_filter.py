"""Allow or block pages by URL. All rules are compiled to globs and matched by one automaton in a single pass."""

from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.llm.corpus import sanitize_text
from slotwise.llm.wildcards import WildcardAutomaton, escape_glob

ALLOW, BLOCK = "allow", "block"

# Default blocklist: gambling, adult and pharma spam hosts, and paths with no natural-language content.
BLOCKED_GLOBS = (
    "*casino**",
    "*poker**",
    "*porn**",
    "*viagra**",
    "*cheap?pills**",
    "*.xxx",
    "*.xxx/**",
    "**/wp-admin/**",
    "**/wp-login.php",
    "**/cgi-bin/**",
    "*/**.apk",
    "*/**.exe",
)

# The masks use 64 bytes per pattern byte and are serialized with the tasks, so this caps them at 64 MB.
MAX_PATTERN_BYTES = 1 << 20

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class SiteRule(NamedTuple):
    """An allow or block rule for a lowercase host and its subdomains, limited to the ``path`` prefix."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def glob(self) -> str:
        return f"*.{escape_glob(self.name)}**"


def evaluate_urls(
    pages_df: DataFrame,
    rules: Sequence[SiteRule],
    blocked_globs: Sequence[str] = BLOCKED_GLOBS,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the matched site ``rule``, ``verdict`` and ``glob`` for each row.

    The host follows the first ``://`` and is lowercased (ASCII only). The path excludes any query or
    fragment. Globs match the canonical form ``.host/path``, whose leading dot lets ``*.example.com`` match
    the bare domain too. The longest matching site rule applies, and block rules win ties. If no site rule
    matches, a page is blocked if it matches any of ``blocked_globs`` and allowed otherwise. A null URL, or
    one without ``://``, has an empty host and path. IDs, duplicate rows and other columns do not affect
    the verdict.
    """
    if any(
        rule.verdict not in (ALLOW, BLOCK) or not rule.path.startswith("/")
        for rule in rules
    ):
        raise ValueError(
            f"a site rule needs the verdict {ALLOW} or {BLOCK}, and a path that starts with /"
        )
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    decisions = [(rule.name, rule.verdict, rule.glob) for rule in sorted_rules] + [
        (None, BLOCK, glob) for glob in blocked_globs
    ]
    globs = [glob for _, _, glob in decisions]
    if sum(len(glob.encode()) for glob in globs) > MAX_PATTERN_BYTES:
        raise ValueError(
            f"the rules exceed {MAX_PATTERN_BYTES} bytes; join a list that long on the host instead"
        )
    automaton = WildcardAutomaton(globs)
    decisions.append((None, ALLOW, None))
    decision_type = pa.struct(dict.fromkeys(("rule", "verdict", "glob"), pa.string()))

    @F.arrow_udf("rule string, verdict string, glob string")
    def match_rules(canonical_urls: pa.Array) -> pa.Array:
        return pa.array(
            [
                decisions[index]
                for index in automaton.first_matches(canonical_urls.to_pylist())
            ],
            decision_type,
        )

    host, path = (
        F.regexp_extract(sanitize_text("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return (
        pages_df.select(
            "page_id",
            F.translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()).alias("host"),
            path.alias("path"),
        )
        .withColumn(
            "decision", match_rules(F.concat(F.lit("."), "host", "path").cast("binary"))
        )
        .select("page_id", "host", "path", "decision.*")
    )
