"""Replacing personal data by keyed pseudonyms of the same format, entirely in the JVM.

One pattern finds candidates. Each is validated, read as a sequence of symbols, permuted by a
Feistel network and written back into its own layout. A card number still passes its check, a date
is still a date, and the text keeps its length. Equal values get equal pseudonyms in every document
and every layout, without a table of values and without a shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailgrid.functions.columns import expand_struct_once
from hailgrid.llm.expressions import let
from hailgrid.llm.feistel import FeistelCipher, make_symbol

# The years 1900 to 2099 have 73,049 days, which is 17 times 4,297.
_MIN_DATE = "1900-01-01"
_ERAS, _DAYS_PER_ERA = 17, 4297
_DATE_FORMATS = {"-": "yyyy-MM-dd", ".": "dd.MM.yyyy", "/": "MM/dd/yyyy"}

_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_MONTH = r"(?:0[1-9]|1[0-2])"
_DAY = r"(?:0[1-9]|[12]\d|3[01])"
_YEAR = r"(?:19|20)\d\d"
_DATE_PATTERN = (
    rf"{_YEAR}-{_MONTH}-{_DAY}|{_DAY}\.{_MONTH}\.{_YEAR}|{_MONTH}/{_DAY}/{_YEAR}"
)
_LOCAL_PART_PATTERN = r"[\p{L}\p{M}\p{N}._%+-]"
_NUMBER_STARTS = r"(?<![A-Za-z0-9])(?<!\d\.)"
_NUMBER_ENDS = r"(?![A-Za-z0-9]|\.\d)"


@dataclass(frozen=True)
class PiiFormat:
    """A kind of value. `read` gives its symbols, null if invalid; `write` puts new ones in."""

    name: str
    pattern: str
    read: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit(r"\d"), 0).cast("array<bigint>")


def _decimal_symbols(digits: Column) -> Column:
    return F.transform(digits, lambda digit: make_symbol(digit, 10))


def _interleave(gaps: Column, fillings: Column) -> Column:
    return F.array_join(
        F.zip_with(gaps, fillings, lambda gap, new: F.concat_ws("", gap, new)), ""
    )


def _replace_digits(value: Column, digits: Column) -> Column:
    """The value with its separators where they were and other digits between."""
    return _interleave(F.split(value, r"\d"), digits)


def _luhn_sum(digits: Column) -> Column:
    weighted = F.transform(
        F.reverse(digits), lambda digit, place: digit * (1 + place % 2)
    )
    return F.aggregate(
        weighted, F.lit(0).cast("long"), lambda s, d: s + d % 10 + (d > 9).cast("int")
    )


def _parse_card(card: Column) -> Column:
    """The network's digit stays and the check digit is computed anew, so neither is a symbol."""
    digits = _extract_digits(card)
    body = F.slice(digits, 2, F.size(digits) - 2)
    return F.when(_luhn_sum(digits) % 10 == 0, _decimal_symbols(body))


def _format_card(card: Column, values: Column) -> Column:
    digits = F.array_prepend(values, _extract_digits(card)[0])
    check = F.pmod(-_luhn_sum(F.array_append(digits, 0)), 10)
    return _replace_digits(card, F.array_append(digits, check))


def _iban_mod97(rotated: Column) -> Column:
    """The number that the characters spell, with A as 10 up to Z as 35, modulo 97."""
    numbers = F.transform(
        F.regexp_extract_all(rotated, F.lit(r"\w"), 0),
        lambda c: F.conv(c, 36, 10).cast("int"),
    )
    return F.aggregate(
        numbers, F.lit(0), lambda r, n: (r * F.when(n > 9, 100).otherwise(10) + n) % 97
    )


def _parse_iban(iban: Column) -> Column:
    account = F.substr(iban, F.lit(5))
    is_valid = _iban_mod97(F.concat(account, iban.substr(1, 4))) == 1
    return F.when(is_valid, _decimal_symbols(_extract_digits(account)))


def _format_iban(iban: Column, values: Column) -> Column:
    country = iban.substr(1, 2)
    account = _replace_digits(F.substr(iban, F.lit(5)), values)
    check = 98 - _iban_mod97(F.concat(account, country, F.lit("00")))
    return F.concat(country, F.lpad(check, 2, "0"), account)


def _parse_phone(phone: Column) -> Column:
    """The ten digits of a North American number; of others, all after the first two."""
    digits = _extract_digits(phone)
    changed = F.when(phone.rlike(r"^\+[2-9]"), F.size(digits) - 2).otherwise(10)
    return _decimal_symbols(F.slice(digits, -changed, changed))


def _format_phone(phone: Column, values: Column) -> Column:
    digits = _extract_digits(phone)
    country = F.slice(digits, 1, F.size(digits) - F.size(values))
    return _replace_digits(phone, F.concat(country, values))


def _parse_ssn(ssn: Column) -> Column:
    """Areas run from 1 to 899 without 666, groups from 1 to 99 and serials from 1 to 9999."""
    area, group, serial = (F.split(ssn, "-")[place].cast("int") for place in range(3))
    areas = make_symbol(area - 1 - (area > 666).cast("int"), 898)
    return F.array(areas, make_symbol(serial - 1, 9999), make_symbol(group - 1, 99))


def _format_ssn(_: Column, values: Column) -> Column:
    area = values[0] + 1 + (values[0] >= 665).cast("int")
    return F.format_string("%03d-%02d-%04d", area, values[2] + 1, values[1] + 1)


def _parse_ipv4(address: Column) -> Column:
    """An octet stays among those of its length: 0 to 9, 10 to 99, or 100 to 255."""

    def read(octet: Column) -> Column:
        of_its_length = F.lit([10, 90, 156])[F.length(octet) - 1]
        return make_symbol(
            octet.cast("int") - _min_octet_for_length(octet), of_its_length
        )

    return F.transform(F.split(address, r"\."), read)


def _format_ipv4(address: Column, values: Column) -> Column:
    octets = F.zip_with(
        F.split(address, r"\."),
        values,
        lambda old, new: _min_octet_for_length(old) + new,
    )
    return F.array_join(octets.cast("array<string>"), ".")


def _min_octet_for_length(octet: Column) -> Column:
    return F.lit([0, 10, 100])[F.length(octet) - 1]


def _convert_by_date_format(date: Column, convert: Callable[[str], Column]) -> Column:
    return F.coalesce(
        *(F.when(date.contains(s), convert(f)) for s, f in _DATE_FORMATS.items())
    )


def _parse_date(date: Column) -> Column:
    def parse(layout: str) -> Column:
        year, month, day = (
            date.substr(layout.index(field) + 1, len(field)).cast("int")
            for field in ("yyyy", "MM", "dd")
        )
        first = F.make_date(year, month, F.lit(1))
        exists = day <= F.day(F.last_day(first))
        return F.when(exists, F.date_diff(first, F.lit(_MIN_DATE)) + day - 1)

    def symbols(days: Column) -> Column:
        era = make_symbol(F.floor(days / _DAYS_PER_ERA), _ERAS)
        return F.when(
            days.isNotNull(),
            F.array(era, make_symbol(days % _DAYS_PER_ERA, _DAYS_PER_ERA)),
        )

    return let(_convert_by_date_format(date, parse), symbols)


def _format_date(date: Column, values: Column) -> Column:
    day = F.date_add(
        F.lit(_MIN_DATE), (values[0] * _DAYS_PER_ERA + values[1]).cast("int")
    )
    return _convert_by_date_format(date, lambda layout: F.date_format(day, layout))


def _extract_local_part_characters(email: Column) -> Column:
    return F.regexp_extract_all(F.substring_index(email, "@", 1), F.lit(r"[^._%+-]"), 0)


def _parse_email(email: Column) -> Column:
    """Letters and digits before the @. A letter outside A-Z is folded into it, for good."""

    def read(character: Column) -> Column:
        letter = make_symbol(F.pmod(F.ascii(F.lower(character)) - ord("a"), 26), 26)
        return F.when(
            character.between("0", "9"), make_symbol(character, 10)
        ).otherwise(letter)

    return F.transform(_extract_local_part_characters(email), read)


def _format_email(email: Column, values: Column) -> Column:
    def write(old: Column, value: Column) -> Column:
        first = (
            F.when(old.between("0", "9"), "0")
            .when(old == F.lower(old), "a")
            .otherwise("A")
        )
        return F.char(F.ascii(first) + value)

    gaps = F.split(email, F.lit(r"[^._%+-]"), F.size(values) + 1)
    return _interleave(
        gaps, F.zip_with(_extract_local_part_characters(email), values, write)
    )


def _build_number_pattern(*layouts: str) -> str:
    return f"{_NUMBER_STARTS}(?:{'|'.join(layouts)}){_NUMBER_ENDS}"


PII_FORMATS = (
    PiiFormat(
        "email",
        rf"(?<!{_LOCAL_PART_PATTERN}){_LOCAL_PART_PATTERN}++@(?:[\p{{L}}\d-]{{1,63}}\.){{1,8}}\p{{L}}{{2,63}}",
        _parse_email,
        _format_email,
    ),
    PiiFormat(
        "card",
        _build_number_pattern(
            r"\d{16}|[2-6]\d{12,18}",
            r"\d{4}(?:[ -]\d{4}){3}",
            r"3\d{3}[ -]\d{6}[ -]\d{5}",
        ),
        _parse_card,
        _format_card,
    ),
    PiiFormat(
        "iban",
        _build_number_pattern(
            r"[A-Z]{2}\d\d[A-Z\d]{11,30}",
            r"[A-Z]{2}\d\d [A-Z\d]{4}(?: \d{4}){1,6}(?: \d{1,3})?",
        ),
        _parse_iban,
        _format_iban,
    ),
    PiiFormat(
        "phone",
        _build_number_pattern(
            r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
            r"\+1 ?\d{10}",
            r"\+[2-9](?:[ ()-]{0,2}\d){7,14}",
        ),
        _parse_phone,
        _format_phone,
    ),
    PiiFormat(
        "ssn",
        _build_number_pattern(r"(?!000|666)[0-8]\d\d-(?!00)\d\d-(?!0000)\d{4}"),
        _parse_ssn,
        _format_ssn,
    ),
    PiiFormat(
        "ipv4",
        _build_number_pattern(rf"{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}"),
        _parse_ipv4,
        _format_ipv4,
    ),
    PiiFormat(
        "date",
        rf"{_NUMBER_STARTS}(?:{_DATE_PATTERN})(?!\.?\d)",
        _parse_date,
        _format_date,
    ),
)


def _build_pii_pattern() -> str:
    """Most places in a text fail the first character's test, before any alternative is tried."""
    email, *numbers = (form.pattern for form in PII_FORMATS)
    return (
        rf"(?<![A-Za-z0-9])(?:{email}|(?=[\d+(]|[A-Z]{{2}}\d)(?:{'|'.join(numbers)}))"
    )


def _build_replacement(candidate: Column, cipher: FeistelCipher) -> Column:
    """The `kind` and new `text` of a candidate. An invalid one has no kind and stays as it is."""

    def by_kind(kind: Column, action: Callable[[PiiFormat], Column]) -> Column:
        return F.coalesce(
            *(F.when(kind == form.name, action(form)) for form in PII_FORMATS)
        )

    def replaced(kind: Column) -> Column:
        def written(values: Column) -> Column:
            text = by_kind(kind, lambda form: form.write(candidate, values))
            return F.struct(
                F.when(values.isNotNull(), kind).alias("kind"),
                F.when(values.isNotNull(), text).otherwise(candidate).alias("text"),
            )

        return let(
            cipher.permute(by_kind(kind, lambda form: form.read(candidate)), kind),
            written,
        )

    kinds = (
        F.when(candidate.rlike(rf"^(?:{form.pattern})\z"), form.name)
        for form in PII_FORMATS
    )
    return let(F.coalesce(*kinds), replaced)


def pseudonymize_text(text: Column, key: str, restore: bool = False) -> Column:
    """A struct of the new `text` and the `kinds` of the values replaced in it, in their order.

    With `restore`, the same key turns pseudonyms back into the values. The key is part of the query
    plan, so plans and event logs must be guarded like the key itself.
    """
    if not key:
        raise ValueError("pseudonyms need a key")
    cipher = FeistelCipher(key, restore)
    pattern = F.lit(_build_pii_pattern())
    unchanged = F.struct(
        text.alias("text"), F.array().cast("array<string>").alias("kinds")
    )

    def rebuilt(replacements: Column) -> Column:
        changed = F.struct(
            _interleave(F.split(text, pattern), replacements["text"]).alias("text"),
            F.array_compact(replacements["kind"]).alias("kinds"),
        )
        return F.when(F.size(replacements) > 0, changed).otherwise(unchanged)

    found = F.transform(
        F.regexp_extract_all(text, pattern, 0), lambda c: _build_replacement(c, cipher)
    )
    return F.when(text.rlike("[0-9@]"), let(found, rebuilt)).otherwise(unchanged)


def pseudonymize(docs: DataFrame, key: str, restore: bool = False) -> DataFrame:
    """`docs` with all its columns, and with the valid values of `FORMATS` replaced in `text`.

    Cards must pass the Luhn check and IBANs modulo 97; dates must exist, in 1900 to 2099. Values
    that fail stay as they are, as does all other text. Of an e-mail address the domain stays. As in
    any permutation, a value maps to itself with a chance of one in the size of its format.

    Null stays null and empty stays empty; long texts are scanned whole. Each row is handled alone,
    so repeated rows stay equal, other columns may hold anything, and no rows give no rows.
    """
    return docs.withColumn(
        "text", pseudonymize_text(F.col("text"), key, restore)["text"]
    )


def pseudonym_report(docs: DataFrame, key: str) -> DataFrame:
    """For every row of `pseudonymize`: `doc_id`, `text`, and `n_<kind>` for each of `FORMATS`."""
    replaced = docs.select(
        "doc_id", expand_struct_once(pseudonymize_text(F.col("text"), key))
    )

    def counted(kind: str) -> Column:
        others = F.size(F.array_remove("kinds", kind))
        return (F.size("kinds") - others).cast("long").alias(f"n_{kind}")

    return replaced.select(
        "doc_id", "text", *(counted(form.name) for form in PII_FORMATS)
    )
