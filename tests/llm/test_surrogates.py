"""Tests for PII surrogates: format, script, gender, coreference and collisions. All PII and keys are synthetic."""

from __future__ import annotations

import ipaddress
import re

import pytest

from tapeyard.llm import jobs
from tapeyard.llm.names import STYLES
from tapeyard.llm.surrogates import assign_surrogates, replace_entities
from tapeyard.session import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    documents,
    prose,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import data_folder, values

KEY = "a key made up for the test"
# Maps each synthetic mention to its entity kind and a regex its surrogate must match.
FORMATS = {
    "Jo.Doe7@Mail.example.com": (
        "email",
        r"[A-Z][a-z]\.[A-Z][a-z]{2}\d@[A-Z][a-z]{3}\.[a-z]{7}\.com",
    ),
    "иван@пример.рф": ("email", r"[а-я]{4}@[а-я]{6}\.рф"),
    "豆粕@example.cn": ("email", r"[一-龥]{2}@[a-z]{7}\.cn"),
    "+1 (212) 555-0147": ("phone", r"\+1 \(\d{3}\) \d{3}-\d{4}"),
    "212.555.0147": ("phone", r"\d{3}\.\d{3}\.\d{4}"),
    "+44 20 7946 0958": ("phone", r"\+44 \d\d \d{4} \d{4}"),
    "4111 1111 1111 1111": ("card", r"4\d{3}( \d{4}){3}"),
    "4111111111111111": ("card", r"4\d{15}"),
    "378282246310005": ("card", r"3\d{14}"),
    "000-12-3456": ("national_id", r"\d{3}-\d\d-\d{4}"),
    "GB82 WEST 1234 5698 7654 32": ("iban", r"GB\d\d [A-Z]{4}( \d{4}){3} \d\d"),
    "192.0.2.45": ("ipv4", r"\d{3}\.\d\.\d\.\d\d"),
    "2001:DB8::7a": ("ipv6", r"\d{4}:[A-F]{2}\d::\d[a-f]"),
    "AKIA" + "MADEUP0123456789": ("secret", r"AKIA[A-Z]{6}\d{10}"),
    'token = "' + "0a" * 20 + '"': ("secret", r'token = "(\d[a-f]){20}"'),
    "password: madeUp123": ("secret", r"password: [a-z]{4}[A-Z][a-z]\d{3}"),
}


def get_replaced_texts(spark, rows, key: str = KEY) -> list[str]:
    return [
        text
        for _, text in values(
            replace_entities(documents(spark, rows), key), "doc_id", "text"
        )
    ]


def get_name_styles(given_name: str) -> set[tuple]:
    return {
        (s.script, s.gender)
        for part in given_name.split("-")
        for s in STYLES
        if part in s.given_names.split()
    }


@pytest.fixture(scope="module")
def surrogates(spark):
    """Map each mention in `FORMATS` to its surrogate and detected entity kinds."""
    rows = values(
        replace_entities(documents(spark, [f"See ({old})." for old in FORMATS]), KEY),
        "doc_id",
        "text",
        "kinds",
    )
    return {
        old: (text.removeprefix("See (").removesuffix(")."), kinds)
        for old, (_, text, kinds) in zip(FORMATS, rows)
    }


@pytest.mark.parametrize("old", FORMATS)
def test_surrogate_preserves_original_format(surrogates, old):
    (new, kinds), (expected_kind, pattern) = surrogates[old], FORMATS[old]
    assert new != old and kinds == [expected_kind] and re.fullmatch(pattern, new)


def test_long_secrets_are_fully_replaced(spark):
    # Synthetic secrets, as (prefix, secret, suffix) tuples.
    cases = [
        ('token = "', "madeUp1234" * 25, '"'),
        *(
            ("secret: ", f"{'madeUp1234' * 20}{separator}{'madeUp5678' * 30}", " ends")
            for separator in "+/-_"
        ),
        ("password=", "madeUpWord" * 40 + "7", ""),
        ("See ghp_", "madeUp1234" * 60, "."),
        ("See sk-", "madeUp1234" * 60, "豆粕"),
        ("See '", "0a1b2c3d4e" * 10_000, "'"),
    ]
    for (prefix, old, suffix), text in zip(
        cases, get_replaced_texts(spark, ["".join(case) for case in cases]), strict=True
    ):
        new = text[len(prefix) :][: len(old)]
        assert text == prefix + new + suffix and len(new) == len(old)
        assert all(new[n : n + 10] != old[n : n + 10] for n in range(len(old) - 9))


def test_surrogates_have_valid_checksums_and_are_consistent_across_formats(surrogates):
    normalized = {old: re.sub(r"\W", "", new) for old, (new, _) in surrogates.items()}
    assert normalized["4111 1111 1111 1111"] == normalized["4111111111111111"]
    assert normalized["+1 (212) 555-0147"] == "1" + normalized["212.555.0147"]
    for card in ("4111111111111111", "378282246310005"):
        assert (
            sum(
                sum(divmod(int(digit) << n % 2, 10))
                for n, digit in enumerate(reversed(normalized[card]))
            )
            % 10
            == 0
        )
    iban = normalized["GB82 WEST 1234 5698 7654 32"]
    assert (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )
    assert [
        ipaddress.ip_address(surrogates[old][0]).version
        for old in ("192.0.2.45", "2001:DB8::7a")
    ] == [4, 6]


def test_name_surrogates_preserve_gender_script_and_coreference(spark):
    texts = [
        "Maria Quill met John O'Tarn in Paris. Later Ms. Quill thanked John. Quill left.",
        "Dr. Quill",
        "Анна Петрова и Иван Петров",
        "Ελένη Παππά",
    ]
    english, titled_name, russian, greek = get_replaced_texts(spark, texts)
    female_name, female_surname, male_name, male_surname = re.fullmatch(
        r"(\S+) (\w+) met (\S+) (\w+) in Paris. Later Ms. \2 thanked \3. \2 left.",
        english,
    ).groups()
    assert (
        len(
            {
                female_name,
                female_surname,
                male_name,
                male_surname,
                "Maria",
                "Quill",
                "John",
                "O'Tarn",
            }
        )
        == 8
        and titled_name == f"Dr. {female_surname}"
    )
    ru_female_name, ru_male_name = re.fullmatch(
        r"(\S+) [А-Я][а-я]+(?:ва|на|ая) и (\S+) [А-Я][а-я]+(?:в|н|ий)", russian
    ).groups()
    assert [
        get_name_styles(name)
        for name in (
            female_name,
            male_name,
            ru_female_name,
            ru_male_name,
            re.fullmatch(r"(\S+) [Α-Ω]\w+[ηυ]", greek)[1],
        )
    ] == [
        {("Latin", "female")},
        {("Latin", "male")},
        {("Cyrillic", "female")},
        {("Cyrillic", "male")},
        {("Greek", "female")},
    ]


def test_surrogate_depends_on_key_but_not_case_or_other_documents(spark, surrogates):
    expected = surrogates["Jo.Doe7@Mail.example.com"][0].lower()
    assert (
        get_replaced_texts(spark, ["jo.doe7@mail.example.com"])
        == [expected]
        != get_replaced_texts(spark, ["jo.doe7@mail.example.com"], "other")
    )


def test_surrogates_are_unique_and_disjoint_from_originals_in_small_value_spaces(spark):
    """Force collisions by using 2,000 of 6,561 single-digit-octet addresses and 8 of 10 single-digit secrets."""
    addresses = [
        ("ipv4", ".".join(str(n))) for n in range(1111, 9999) if "0" not in str(n)
    ][:2000]
    entities = addresses + [("secret", str(n)) for n in range(8)]
    mentions_df = create_small_df(spark, entities * 2, "kind string, value string")
    surrogate_by_value = dict(
        values(assign_surrogates(mentions_df, KEY), "value", "surrogate")
    )
    assert len({*surrogate_by_value, *surrogate_by_value.values()}) == 2 * len(entities)
    assert all(
        re.fullmatch(r"\d\.\d\.\d\.\d", surrogate_by_value[address])
        for _, address in addresses
    )


def test_preserves_texts_without_pii_and_rewrites_long_and_duplicate_texts(
    spark, capsys
):
    non_pii_text = "Version 1.2.3.4.5 of 2024-01-02 10:30:15 costs 1,234.50. Maria sang. General Public License"
    clean_texts = [*EDGE_CASE_TEXTS, non_pii_text, "a" * 200_000]
    long_text = f"{prose(0, 100_000)} " + "a@example.org, " * 3000
    rows = [
        *clean_texts,
        (90, long_text),
        (91, "a@example.org"),
        (91, "a@example.org"),
        (None, "a@example.org"),
    ]
    result = replace_entities(with_clashing_columns(documents(spark, rows)), KEY)
    (_, new, _), *remaining_rows = values(result, "doc_id", "text", "n_entities")
    assert new != "a@example.org"
    assert remaining_rows[:-3] == [(n, text, 0) for n, text in enumerate(clean_texts)]
    assert remaining_rows[-3:] == [
        (90, long_text.replace("a@example.org", new), 3000),
        (91, new, 1),
        (91, new, 1),
    ]
    assert_clashing_columns_preserved(result)
    result.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
    assert replace_entities(documents(spark, []), KEY).isEmpty()


def test_replaces_all_pii_in_sample_corpus_and_preserves_other_text(spark):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\d{16}|\d+\.\d+\.\d+\.\d+|\(\d+\) \d+-\d+|AKIA\w{16}|\b[0-9a-fA-F]{40}\b"
    )
    pseudonymized = dict(
        values(
            jobs.pseudonymize_documents(spark, data_folder("sf0.01")), "doc_id", "text"
        )
    )
    pairs = set()
    for row in read_table_rows(data_folder("sf0.01"), "documents"):
        old = row["text"]
        new = pseudonymized[row["doc_id"]]
        assert pii_pattern.split(old) == pii_pattern.split(new)
        pairs |= set(zip(pii_pattern.findall(old), pii_pattern.findall(new)))
    assert len({value for pair in pairs for value in pair}) == 2 * len(pairs) > 0
