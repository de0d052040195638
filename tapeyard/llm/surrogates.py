"""Pseudonymization of personal data (PII) with format-preserving surrogates, using only DataFrame functions.

An entity is identified by its kind and normalized value. Each entity maps to one surrogate across the corpus, so
references to the same person or account stay consistent. Surrogates are unique per entity and never collide with
a real value in the corpus.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    conv,
    decode,
    element_at,
    explode,
    expr,
    format_string,
    initcap,
    length,
    lit,
    lower,
    lpad,
    monotonically_increasing_id,
    pmod,
    repeat,
    reverse,
    sequence,
    sha2,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from tapeyard.llm.corpus import transform_preserving_columns
from tapeyard.llm.entities import (
    GROUPED_KINDS,
    find_mentions,
    has_mentions,
    normalize_mentions,
)
from tapeyard.llm.names import STYLES, NameStyle
from tapeyard.operators.keyed import lookup_join, union_all
from tapeyard.sources.files import materialize

_ENTITY_KEY = ["kind", "value"]
_CANDIDATES_PER_PASS = 4
# After this many passes, an unassigned entity's format is considered exhausted and extra digits are appended.
_FORMAT_PRESERVING_PASSES = 8

# A character matching a pattern is replaced with one from the corresponding range. Other characters are unchanged.
_ALPHABETS = {
    r"[a-z]": "az",
    r"\p{N}": "09",
    r"[A-Z]": "AZ",
    r"\p{IsGreek}": "αρ",
    r"\p{IsCyrillic}": "ая",
    r"\p{IsArmenian}": "աֆ",
    r"\p{IsHebrew}": "את",
    r"\p{IsArabic}": "اغ",
    r"\p{IsDevanagari}": "कह",
    r"\p{IsThai}": "กฮ",
    r"\p{IsHiragana}": "あん",
    r"\p{IsKatakana}": "アン",
    r"\p{IsHan}": "一龥",
    r"\p{IsHangul}": "가힣",
    r"\p{L}": "az",
}
_HEX_ALPHABETS = {r"[0-9]": "09", r"[a-f]": "af", r"[A-F]": "AF"}


def replace_entities(
    docs: DataFrame, key: str, styles: Sequence[NameStyle] = STYLES
) -> DataFrame:
    """Replace every entity in `text` with its surrogate, and add the `n_entities` and `kinds` columns.

    Surrogates preserve the mention's length, punctuation, case and script. Card numbers keep their first digit and
    Luhn checksum, IBANs keep their country code and get a valid checksum, and IP addresses have valid octets. Names
    preserve script and gender rather than length. All other text, including documents with no entities, is
    unchanged. Duplicate rows and rows with a null ID are processed like any other row.

    Without the secret `key`, a surrogate reveals only its format. A digest of the key appears in query plans and
    scratch tables contain the original values, so secure the logs and checkpoint directory like the corpus itself.
    Only documents containing an entity are materialized and shuffled.
    """

    def pseudonymize(df: DataFrame) -> DataFrame:
        matched_df = find_mentions(df.filter(has_mentions(styles)), styles)
        indexed_df = materialize(
            matched_df.withColumn("row", monotonically_increasing_id())
        )
        exploded_df = indexed_df.selectExpr(
            "row", "posexplode(mentions) AS (place, mention)"
        )
        mentions_df = normalize_mentions(
            exploded_df.select("row", "place", "mention.*").filter("kind IS NOT NULL")
        )
        surrogates_df = lookup_join(
            mentions_df, assign_surrogates(mentions_df, key, styles), _ENTITY_KEY
        )
        replacements_df = surrogates_df.groupBy("row").agg(
            collect_list(struct("place", _format_surrogate().alias("spelling"))).alias(
                "changed"
            ),
            sort_array(collect_set("kind")).alias("kinds"),
        )
        unchanged_expr = "transform(mentions, (it, place) -> IF(it.kind IS NULL, struct(place, it.spelling), NULL))"
        mention_texts = sort_array(
            concat("changed", array_compact(expr(unchanged_expr)))
        ).spelling
        pseudonymized_df = indexed_df.join(replacements_df, "row", "left").select(
            "rest",
            _interleave(
                col("gaps"), coalesce(mention_texts, "mentions.spelling")
            ).alias("text"),
            coalesce(array_size("changed"), lit(0)).cast("long").alias("n_entities"),
            coalesce("kinds", array()).alias("kinds"),
        )
        return pseudonymized_df.union(
            df.filter(~has_mentions(styles)).select("rest", "text", lit(0), array())
        )

    return transform_preserving_columns(docs, pseudonymize, "n_entities", "kinds")


def assign_surrogates(
    entities: DataFrame, key: str, styles: Sequence[NameStyle] = STYLES
) -> DataFrame:
    """Assign each distinct (`kind`, `value`) pair a unique `surrogate` that differs from every original value.

    Each pass generates a few candidates per entity and drops those already in use. Collisions are resolved by lowest
    `draw`, then lowest entity key, and each entity takes its earliest remaining candidate. Unassigned entities are
    retried, with names gaining one part per pass. A surrogate therefore differs between corpora only on a collision.
    """
    if not key:
        raise ValueError("the key must not be empty")
    key_digest = lit(hashlib.sha256(key.encode()).hexdigest())
    seed = sha2(
        concat(
            key_digest, sha2(concat_ws(" ", key_digest, "kind", "draw", "value"), 256)
        ),
        256,
    )
    pending_df = materialize(entities.select(_ENTITY_KEY).distinct())
    reserved_df = pending_df.selectExpr("value AS surrogate")
    assigned_dfs = []
    for pass_index in itertools.count():
        draws = sequence(
            lit(pass_index * _CANDIDATES_PER_PASS),
            lit((pass_index + 1) * _CANDIDATES_PER_PASS - 1),
        )
        seeded_df = pending_df.withColumn("draw", explode(draws)).withColumn(
            "seed", seed
        )
        available_df = materialize(
            _generate_candidates(seeded_df, pass_index, styles)
        ).join(reserved_df, "surrogate", "left_anti")
        deduplicated_df = available_df.groupBy("surrogate").agg(
            expr("min(struct(draw, kind, value)) AS winner")
        )
        selected_df = deduplicated_df.groupBy("winner.kind", "winner.value").agg(
            expr("min_by(surrogate, winner.draw) AS surrogate")
        )
        assigned_dfs.append(materialize(selected_df))
        if assigned_dfs[-1].count() == pending_df.count():
            return union_all(assigned_dfs)
        pending_df = materialize(
            pending_df.join(assigned_dfs[-1], _ENTITY_KEY, "left_anti")
        )
        reserved_df = reserved_df.union(assigned_dfs[-1].select("surrogate"))


def _generate_candidates(
    seeded_df: DataFrame, pass_index: int, styles: Sequence[NameStyle]
) -> DataFrame:
    kind = col("kind")
    base_candidate = (
        when(kind == "ipv4", _generate_ipv4_address())
        .when(kind == "card", _generate_card_number())
        .when(kind == "iban", _generate_iban())
        .otherwise(col("scrambled"))
    )
    suffix_digits = (
        _number(lit(-position), 10).cast("string")
        for position in range(_FORMAT_PRESERVING_PASSES, pass_index + 1)
    )
    surrogate = (
        when(kind == "given_name", _generate_given_name(pass_index + 1, styles))
        .when(kind == "surname", _generate_surname(pass_index + 1, styles))
        .otherwise(concat(base_candidate, *suffix_digits))
    )
    return seeded_df.withColumn("scrambled", _scramble_characters()).select(
        *_ENTITY_KEY, "draw", surrogate.alias("surrogate")
    )


def _number(position: Column, upper_bound: Column | int) -> Column:
    """Return a pseudorandom integer in `[0, upper_bound)` derived from the candidate's keyed seed and `position`."""
    return pmod(xxhash64("seed", position), lit(upper_bound)).cast("int")


def _choose_word(words: str, position: int) -> Column:
    return split(lit(words), " ")[_number(lit(position), len(words.split()))]


def _map_characters(
    text: Column | str, func: Callable[[Column, Column], Column]
) -> Column:
    return transform(split(text, ""), func)


def _scramble_characters() -> Column:
    def scramble_with(alphabets: dict[str, str]) -> Column:
        def replace_character(character: Column, position: Column) -> Column:
            def sample_character(first: str, last: str) -> Column:
                code_point = ord(first) + _number(position, ord(last) - ord(first) + 1)
                return decode(unhex(lpad(F.hex(code_point), 4, "0")), "UTF-16BE")

            cases = (
                when(character.rlike(pattern), sample_character(*bounds))
                for pattern, bounds in alphabets.items()
            )
            return coalesce(*cases, character)

        return array_join(_map_characters("value", replace_character), "")

    # Check once per value rather than per character, since secrets can be arbitrarily long.
    is_hex = col("value").rlike("^[0-9a-f:]+$|^[0-9A-F]+$")
    return when(is_hex, scramble_with(_HEX_ALPHABETS)).otherwise(
        scramble_with(_ALPHABETS)
    )


def _generate_ipv4_address() -> Column:
    def generate_octet(original: Column, position: Column) -> Column:
        min_value, max_value = (
            element_at(lit(bounds), length(original))
            for bounds in ([1, 10, 100], [9, 99, 254])
        )
        return (min_value + _number(position, max_value - min_value + 1)).cast("string")

    return array_join(transform(split("value", r"\."), generate_octet), ".")


def _generate_card_number() -> Column:
    def luhn_sum(number: Column) -> Column:
        def weight_digit(digit: Column, position: Column) -> Column:
            return (
                when(position % 2 == 0, digit)
                .otherwise(translate(digit, "0123456789", "0246813579"))
                .cast("int")
            )

        return aggregate(
            _map_characters(reverse(number), weight_digit),
            lit(0),
            lambda acc, x: acc + x,
        )

    payload = expr("concat(left(value, 1), substr(scrambled, 3))")
    check_digit = pmod(
        luhn_sum(col("value")) - luhn_sum(concat(payload, lit("0"))), lit(10)
    )
    return concat(payload, check_digit.cast("string"))


def _generate_iban() -> Column:
    digits = _map_characters(
        expr("concat(substr(scrambled, 5), left(value, 2), '00')"),
        lambda char, _: conv(char, 36, 10).cast("int"),
    )
    remainder = aggregate(
        digits, lit(0), lambda acc, x: (acc * when(x > 9, 100).otherwise(10) + x) % 97
    )
    return format_string(
        "%s%02d%s", expr("left(value, 2)"), 98 - remainder, expr("substr(scrambled, 5)")
    )


def _generate_given_name(n_parts: int, styles: Sequence[NameStyle]) -> Column:
    def generate_for_style(style: NameStyle) -> Column:
        matches_style = array_contains(
            split(lit(style.given_names), " "), substring_index("value", "-", 1)
        )
        return when(
            matches_style,
            concat_ws(
                "-",
                *(
                    _choose_word(style.given_names, position)
                    for position in range(n_parts)
                ),
            ),
        )

    return coalesce(*map(generate_for_style, styles), "scrambled")


def _generate_surname(n_parts: int, styles: Sequence[NameStyle]) -> Column:
    def generate_for_style(style: NameStyle) -> Column:
        matches_style = col("value").rlike(rf"^\p{{Is{style.script}}}") & col(
            "value"
        ).rlike(style.surname_pattern)
        stems = (_choose_word(style.stems, position) for position in range(n_parts))
        return when(matches_style, concat(*stems, _choose_word(style.endings, n_parts)))

    return initcap(
        coalesce(*map(generate_for_style, styles), repeat("scrambled", n_parts))
    )


def _format_surrogate() -> Column:
    """Format the surrogate to match the original mention's case, separators, prefix and suffix."""
    kind = col("kind")
    characters = split("surrogate", "")
    case_matched = zip_with(
        split("body", ""),
        characters,
        lambda old, new: when(old != lower(old), upper(new)).otherwise(new),
    )
    body = (
        when(col("body") == col("value"), col("surrogate"))
        .when(
            kind.isin(*GROUPED_KINDS),
            _interleave(split("body", "[0-9A-Z]"), characters),
        )
        .otherwise(array_join(case_matched, ""))
    )
    return concat("head", body, "tail")


def _interleave(separators: Column, values: Column) -> Column:
    return array_join(
        zip_with(
            separators, values, lambda separator, value: concat_ws("", separator, value)
        ),
        "",
    )
