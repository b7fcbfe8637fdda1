"""All personal data and keys in these tests are synthetic."""

import re
from datetime import date, datetime, timedelta
from ipaddress import IPv4Address

import pytest
from pyspark.sql import functions as F

from hailgrid.llm.feistel import FeistelCipher, make_symbol
from hailgrid.llm.pseudonyms import pseudonym_report, pseudonymize
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    uses_python_udf,
)

KEY = "test key"
PII_VALUES = {
    "email": ["jo.doe_7+x@mail.example.com", "JO.DOE_7+X@MAIL.EXAMPLE.COM"],
    "card": [
        "4111111111111111",
        "4111 1111 1111 1111",
        "3782-822463-10005",
        "9792000000000003",
    ],
    "iban": ["GB82WEST12345698765432", "GB82 WEST 1234 5698 7654 32"],
    "phone": ["+1 (017) 555-0123", "017.555.0123", "+49 30 5550123"],
    "ssn": ["667-45-6789", "001-01-0001"],
    "ipv4": ["192.0.2.55", "255.255.10.0"],
    "date": ["2024-02-29", "29.02.2024", "02/29/2024"],
}
INVALID_PII_TEXT = "4111111111111112 GB83WEST12345698765432 666-45-6789 256.1.1.1 1.2.3.4.5 2023-02-29 12345"


def transform_texts(spark, texts, key=KEY, restore=False) -> list[str]:
    result_df = pseudonymize(documents(spark, enumerate(texts)), key, restore)
    return [text for _, text in collect_sorted_rows(result_df.select("doc_id", "text"))]


def shape(text: str) -> str:
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "0", text)))


@pytest.fixture(scope="module")
def pseudonyms(spark) -> dict[str, list[str]]:
    lines = transform_texts(
        spark, [", ".join(values) for values in PII_VALUES.values()]
    )
    return {pii_type: line.split(", ") for pii_type, line in zip(PII_VALUES, lines)}


def test_replaces_every_value_and_preserves_format(pseudonyms):
    for pii_type, values in PII_VALUES.items():
        for original, pseudonym in zip(values, pseudonyms[pii_type], strict=True):
            assert pseudonym != original and shape(pseudonym) == shape(original)


def test_pseudonyms_pass_checksum_and_format_validation(pseudonyms):
    for card in pseudonyms["card"]:
        digits = map(int, reversed(re.findall(r"\d", card)))
        assert (
            sum(sum(divmod(d * (1 + n % 2), 10)) for n, d in enumerate(digits)) % 10
            == 0
        )
    iban = pseudonyms["iban"][0]
    assert int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
    assert all(map(IPv4Address, pseudonyms["ipv4"]))


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    assert pseudonyms["email"][0].upper() == pseudonyms["email"][1]
    for pii_type in ("card", "iban", "phone"):
        first, second = (re.sub(r"\W", "", value) for value in pseudonyms[pii_type][:2])
        assert first.endswith(second)
    date_formats = ("%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y")
    assert len(set(map(datetime.strptime, pseudonyms["date"], date_formats))) == 1


def test_pseudonymization_is_reversible_and_key_dependent(spark):
    values = [value for type_values in PII_VALUES.values() for value in type_values]
    values += [
        str(date(1900, 1, 1) + timedelta(days))
        for days in (*range(0, 73_049, 211), 73_048)
    ]
    texts = [
        f"{value} é {generate_text(n, 9)} ({value})." for n, value in enumerate(values)
    ]
    texts.append(f"{generate_text(1, 50_000)} {', '.join(values)}")
    pseudonymized = transform_texts(spark, texts)
    assert all(
        text.count(text[: len(value)]) == 2
        for text, value in zip(pseudonymized, values)
    )
    assert transform_texts(spark, pseudonymized, restore=True) == texts != pseudonymized
    assert transform_texts(spark, texts[:1], key="another") != pseudonymized[:1]


def test_feistel_cipher_is_a_permutation(spark):
    symbols = F.array(
        *(make_symbol(F.col("id") % radix, radix) for radix in (7, 10, 9))
    )
    permuted = (
        spark.range(630)
        .select(FeistelCipher(KEY).permute(symbols, F.lit("tweak")))
        .collect()
    )
    assert sorted(row[0] for row in permuted) == sorted(
        [n % 7, n % 10, n % 9] for n in range(630)
    )


def test_invalid_pii_and_edge_case_rows_are_unchanged(spark):
    docs = documents(
        spark,
        [
            (1, INVALID_PII_TEXT),
            (2, "1" * 50_000),
            (3, "a." * 50_000 + "@"),
            *make_edge_case_rows(),
        ],
    )
    result_df = pseudonymize(docs, KEY)
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        docs
    ) and not uses_python_udf(result_df)
    assert pseudonymize(documents(spark, []), KEY).collect() == []


def test_report_counts_valid_values_by_pii_type(spark):
    text = f"für.3@example.org {INVALID_PII_TEXT}, 192.0.2.1 192.0.2.1 +1 (017) 555-0123 192.0.2.9"
    pii_row, null_row = collect_sorted_rows(
        pseudonym_report(documents(spark, [(1, text), (2, None)]), KEY)
    )
    assert pii_row[2:] == (1, 0, 0, 1, 0, 3, 0) and pii_row[1].isascii()
    assert null_row == (2, None, 0, 0, 0, 0, 0, 0, 0)
