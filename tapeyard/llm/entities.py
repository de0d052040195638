"""Detect PII and secrets in text using Spark's built-in regex functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_except,
    coalesce,
    col,
    expr,
    flatten,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from tapeyard.llm.names import TITLES, NameStyle

_WORD_START = r"(?<![\p{L}\p{N}])"
_WORD_END = r"(?![\p{L}\p{N}])"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = r"(?:\p{XDigit}{1,4}+:)"
# Access key prefixes of widely used services.
_KEY_PREFIX = r"AKIA|ASIA|AIza|gh[oprsu]_|[ps]k_(?:live|test)_|sk-|xox[abprs]-"
_SECRET_ASSIGNMENT_LOOKBEHIND = (
    r"""(?<=[=:"'] ?)(?<=(?i:api_?key|password|secret|token)["']? ?[=:] ?["']?)"""
)

# If several patterns match at the same position, the first takes precedence. Only secrets are unbounded in length.
# Matching is still linear: an unbounded run either cannot fail once it reaches its minimum length, or follows a quote
# or assignment operator that it cannot itself contain.
PATTERNS = {
    "email": r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
    "ipv4": rf"(?=\d)(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
    "ipv6": rf"{_HEXTET}{{2}}(?:{_HEXTET}{{5}}|{_HEXTET}{{0,4}}:{_HEXTET}{{0,4}})\p{{XDigit}}{{1,4}}",
    "card": r"\d{4}(?:[ -]?\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5}",
    "national_id": r"\d{3}-\d\d-\d{4}",
    "phone": r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|\+1 ?\d{3} ?\d{3} ?\d{4}"
    r"|\+[2-9]\d{0,2}[ -]?(?:\(\d{1,4}\)[ -]?)?\d(?:[ -]?\d){6,10}(?!\.\d)",
    "iban": r"[A-Z]{2}\d\d ?[A-Z\d]{4}(?: ?\d[A-Z\d]{3}){2,6}(?: ?\d{1,3})?",
    "secret": rf"(?:AKIA|ASIA)[A-Z\d]{{16}}{_WORD_END}|(?:{_KEY_PREFIX})[\w-]{{20,}}+"
    rf"""|(?<=["'])\p{{XDigit}}{{32,}}+(?=["'])|{_SECRET_ASSIGNMENT_LOOKBEHIND}(?=[A-Za-z_+/-]*+\d)[\w+/-]{{8,}}+""",
}
# Entity types whose values are compared ignoring spaces and punctuation.
GROUPED_KINDS = ("card", "national_id", "phone", "iban")

# Non-identifying parts of a mention that are preserved: country codes, key prefixes and top-level domains.
_PREFIX_PATTERNS = {
    "phone": r"^(?:\+?1(?=\D)|\+[17]|\+\d{3}(?=\D)|\+\d\d)",
    "secret": rf"^(?:{_KEY_PREFIX})(?=.{{16}})",
}
_SUFFIX_PATTERNS = {"email": r"\.\p{L}+$"}

_NAME_PART = r"(?:\p{Lu}['’])?\p{Lu}\p{Ll}{1,30}+(?:\p{Lu}\p{Ll}{1,30}+)?"
_NAME = rf"{_NAME_PART}(?:-{_NAME_PART})?"


def has_mentions(styles: Sequence[NameStyle]) -> Column:
    """Return a non-null boolean column indicating whether `text` mentions any entity."""
    return coalesce(
        col("text").rlike(
            _build_whole_word_pattern(*PATTERNS.values(), _build_person_pattern(styles))
        ),
        lit(False),
    )


def find_mentions(docs: DataFrame, styles: Sequence[NameStyle]) -> DataFrame:
    """Replace `text` with `mentions` and the surrounding `gaps`. Interleaving the two reconstructs the text.

    Each mention has a `kind` (entity type) and a `spelling` (matched text). A person is detected as a known given
    name or title followed by a capitalised word. Each word of that name then counts as a `given_name` or `surname`
    mention throughout the same text. Other capitalised words in that text are included with a null `kind`.
    """
    persons = regexp_extract_all(
        "text", lit(_build_whole_word_pattern(_build_person_pattern(styles))), 0
    )
    names = array_except(
        flatten(transform(persons, lambda person: split(person, r"\.? "))), lit(TITLES)
    )
    pattern = when(
        size("names") > 0, _build_whole_word_pattern(*PATTERNS.values(), _NAME)
    ).otherwise(_build_whole_word_pattern(*PATTERNS.values()))

    def classify_mention(spelling: Column) -> Column:
        is_given = substring_index(spelling, "-", 1).isin(_get_given_names(styles))
        name_kind = when(
            array_contains("names", spelling),
            when(is_given, "given_name").otherwise("surname"),
        )
        kind = when(
            spelling.rlike(f"^{_NAME}$")
            & ~spelling.rlike(f"^(?:{PATTERNS['secret']})$"),
            name_kind,
        )
        for name, regex in PATTERNS.items():
            kind = kind.when(spelling.rlike(f"^(?:{regex})$"), name)
        # Only secrets need surrounding context to match, so anything still unclassified is a secret.
        return struct(
            kind.otherwise("secret").alias("kind"), spelling.alias("spelling")
        )

    output_columns = {
        "mentions": transform(
            regexp_extract_all("text", "pattern", 0), classify_mention
        ),
        "gaps": split("text", col("pattern")),
    }
    prepared = docs.withColumn("names", names).withColumn("pattern", pattern)
    return prepared.withColumns(output_columns).drop("text", "names", "pattern")


def normalize_mentions(mentions: DataFrame) -> DataFrame:
    """Split each `spelling` into `head`, `body` and `tail`, and add its canonical form as `value`."""
    kind, body = col("kind"), col("body")

    def extract_affix(patterns: dict[str, str]) -> Column:
        matches = (
            when(kind == name, regexp_extract("spelling", regex, 0))
            for name, regex in patterns.items()
        )
        return coalesce(*matches, lit(""))

    body_expr = expr(
        "substr(spelling, length(head) + 1, length(spelling) - length(head) - length(tail))"
    )
    value = when(kind.isin(*GROUPED_KINDS), regexp_replace(body, "[^0-9A-Z]", ""))
    value = value.when(kind.isin("email", "ipv6"), lower(body)).otherwise(body)
    parsed = mentions.withColumns(
        {
            "head": extract_affix(_PREFIX_PATTERNS),
            "tail": extract_affix(_SUFFIX_PATTERNS),
        }
    ).withColumn("body", body_expr)
    return parsed.withColumn("value", value)


def _build_whole_word_pattern(*patterns: str) -> str:
    """Build a regex that matches any of `patterns` on word boundaries.

    Secrets have no trailing boundary, so they match even when followed by a non-ASCII letter.
    """
    alternatives = (
        regex if regex == PATTERNS["secret"] else f"(?:{regex}){_WORD_END}"
        for regex in patterns
    )
    return f"{_WORD_START}(?:{'|'.join(alternatives)})"


def _get_given_names(styles: Sequence[NameStyle]) -> list[str]:
    return [name for style in styles for name in style.given_names.split()]


def _build_person_pattern(styles: Sequence[NameStyle]) -> str:
    """Build a regex for person names. The lookaheads avoid testing every word against the full name list."""
    given_name = rf"(?:{'|'.join(_get_given_names(styles))})(?:-{_NAME_PART})?"
    titled_name = rf"(?:{'|'.join(TITLES)})\.? {_NAME}(?: {_NAME})?"
    return rf"(?=\p{{Lu}})(?:{titled_name}|(?=\S{{2,64}}+ \p{{Lu}}){given_name}(?: {given_name})?(?: \p{{Lu}}\.)? {_NAME})"
