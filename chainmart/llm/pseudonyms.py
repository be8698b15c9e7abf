"""Replace personally identifiable information (PII) with format-preserving pseudonyms.

A card number maps to another Luhn-valid card number, and a date to another valid date. The mapping is a keyed
permutation, so it is consistent across documents and collision-free without a lookup table or a shuffle. Anyone with
the key can reverse it; treat the result as pseudonymous, not anonymous.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from string import ascii_lowercase, digits

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull

from chainmart.llm.corpus import apply_text_udf
from chainmart.llm.feistel import FeistelCipher

# Regex for each kind of PII. If several match at the same offset, the first that validates takes precedence.
PII_PATTERNS = {
    "email": r"(?<![.%+-])[\w.%+-]{1,64}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
    "iban": r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)",
    "card": r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
    "ssn": r"\d{3}-\d\d-\d{4}",
    "phone": r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1\d{10}|\+[2-9](?:[ .-]?\d){7,14}",
    "ipv4": r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)",
    "date": r"\d{4}[-/]\d\d[-/]\d\d|\d\d/\d\d/\d{4}|\d\d\.\d\d\.\d{4}",
}

# Allow overlapping matches so that an invalid match doesn't hide a valid value starting inside it.
_COMPILED_PATTERNS = {
    kind: re.compile(rf"(?<!\w)(?=({pattern})(?:(?!\w)|T\d))", re.ASCII)
    for kind, pattern in PII_PATTERNS.items()
}
# Possessive quantifiers avoid storing backtracking state for every digit in a long numeric table.
_CANDIDATE_REGION_PATTERN = re.compile(r"[0-9@](?:[^0-9@]{0,200}+[0-9@]++)*+")
# Maximum number of characters a value can extend before and after its candidate region.
_BEFORE, _AFTER = 64, 540
_DATE_ORDINALS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
_OCTET_RANGES = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_SSN_AREAS = [area for area in range(1, 900) if area != 666]


@dataclass(frozen=True)
class Pseudonymiser:
    """Replaces PII in text. Each kind has a method that returns the pseudonym, or None if the value is invalid."""

    cipher: FeistelCipher

    def rewrite(self, data: bytes) -> tuple[bytes, list[tuple[str, int, int]]]:
        """Return the pseudonymised text and the kind, start and exclusive end of each replacement."""
        text = data.decode(errors="surrogateescape")
        candidates = sorted(
            {
                (match.start(), priority, match.end(1), kind)
                for region in _CANDIDATE_REGION_PATTERN.finditer(text)
                for priority, (kind, pattern) in enumerate(_COMPILED_PATTERNS.items())
                for match in pattern.finditer(
                    text, max(region.start() - _BEFORE, 0), region.end() + _AFTER
                )
                if match.start() < region.end()
            }
        )
        parts, spans, cursor = [], [], 0
        for start, _, end, kind in candidates:
            if start >= cursor and (pseudonym := getattr(self, kind)(text[start:end])):
                parts += [text[cursor:start], pseudonym]
                spans.append((kind, start, end))
                cursor = end
        return "".join([*parts, text[cursor:]]).encode(errors="surrogateescape"), spans

    def email(self, value: str) -> str:
        """Pseudonymise an email address, preserving character classes and the TLD. Domains are mapped consistently."""
        local_part, _, domain = value.partition("@")
        host, _, tld = domain.rpartition(".")
        return f"{self._scramble(local_part, 'mailbox')}@{self._scramble(host, 'host')}.{tld}"

    def iban(self, value: str) -> str | None:
        """Pseudonymise an IBAN, preserving the country code and recomputing the check digits."""
        country = value[:2]
        check_digits = value[2:4]
        account = value[4:]
        if check_digits != _iban_check_digits(country, account):
            return None
        account = self._scramble(account, f"iban {country}")
        return country + _iban_check_digits(country, account) + account

    def card(self, value: str) -> str | None:
        """Pseudonymise a card number, preserving the leading network digit and recomputing the Luhn check digit."""
        network, *account, check_digit = _extract_digits(value)
        if check_digit != _luhn_check_digit([network, *account]):
            return None
        number = [
            network,
            *self.cipher.permute_each(
                account, [digits] * len(account), f"card {network}"
            ),
        ]
        return _replace_digits(value, [*number, _luhn_check_digit(number)])

    def ssn(self, value: str) -> str | None:
        return self._numbers(
            value, (3, 2, 4), (_SSN_AREAS, range(1, 100), range(1, 10_000)), "ssn"
        )

    def phone(self, value: str) -> str | None:
        """Pseudonymise a phone number. North American (NANP) numbers stay valid; others keep a 2-digit country prefix.

        A number that violates the NANP is accepted only if a plus sign or parentheses mark it as a phone number. Its
        pseudonym then also violates the NANP.
        """
        if value.startswith("+") and not value.startswith("+1"):
            length = len(_extract_digits(value)) - 2
            return self._numbers(
                value,
                (length,),
                (range(10**length),),
                f"phone {_extract_digits(value)[:2]}",
            )
        has_marker = "+" in value or "(" in value
        code_ranges = [
            range(200) if has_marker and first in "01" else range(200, 1000)
            for first in _extract_digits(value)[-10:-4:3]
        ]
        return self._numbers(value, (3, 3, 4), (*code_ranges, range(10_000)), "phone 1")

    def ipv4(self, value: str) -> str | None:
        """Pseudonymise an IPv4 address, preserving the number of digits in each octet."""
        widths = [len(octet) for octet in value.split(".")]
        return self._numbers(
            value, widths, [_OCTET_RANGES[width] for width in widths], f"ipv4 {widths}"
        )

    def date(self, value: str) -> str | None:
        """Pseudonymise a date within the years 1900 to 2099, in year-first, ``MM/DD/YYYY`` or ``DD.MM.YYYY`` format."""
        field_order = {"/": "mdY", ".": "dmY"}.get(value[2], "Ymd")
        parts = dict(zip(field_order, map(int, re.findall(r"\d+", value))))
        try:
            [ordinal] = self.cipher.permute_each(
                [date(parts["Y"], parts["m"], parts["d"]).toordinal()],
                [_DATE_ORDINALS],
                "date",
            )
        except ValueError:
            return None
        return _replace_digits(
            value,
            date.fromordinal(ordinal).strftime(
                "".join(f"%{part}" for part in field_order)
            ),
        )

    def _numbers(self, value: str, widths, ranges, tweak: str) -> str | None:
        """Permute the trailing digits of `value` as fixed-width numeric fields. Return None if any is out of range."""
        prefix, *parts = re.fullmatch(
            "(.*)" + "".join(f"(.{{{width}}})" for width in widths),
            _extract_digits(value),
        ).groups()
        numbers = list(map(int, parts))
        if any(
            number not in valid_range for number, valid_range in zip(numbers, ranges)
        ):
            return None
        permuted = self.cipher.permute_each(numbers, ranges, tweak)
        return _replace_digits(
            value,
            prefix
            + "".join(f"{number:0{width}}" for number, width in zip(permuted, widths)),
        )

    def _scramble(self, value: str, tweak: str) -> str:
        """Encrypt letters and digits case-insensitively, then restore the original case and punctuation."""
        chars = [char for char in value.lower() if char.isalnum()]
        alphabets = [digits if char in digits else ascii_lowercase for char in chars]
        permuted = iter(self.cipher.permute_each(chars, alphabets, tweak))
        return re.sub(
            "[A-Za-z0-9]",
            lambda m: next(permuted).upper() if m[0].isupper() else next(permuted),
            value,
        )


def pseudonymise(docs: DataFrame, key: bytes, *, undo: bool = False) -> DataFrame:
    """Return each row's ``doc_id``, pseudonymised ``text`` and replaced ``spans`` (``kind``, ``start``, ``end``).

    `PII_PATTERNS` defines the supported kinds. Values that fail checksum, numbering plan or date validation are left
    unchanged. Offsets are in code points and apply to both input and output, since pseudonyms preserve length. Set
    `undo` with the same `key` to restore the original values. Null text stays null. IDs, including null or duplicate
    ones, do not affect the result.
    """
    if not key:
        raise ValueError("Pseudonyms need a secret key.")
    rewrite = Pseudonymiser(FeistelCipher(key, -1 if undo else 1)).rewrite
    result = apply_text_udf(
        rewrite,
        "text binary, spans array<struct<kind: string, start: long, end: long>>",
    )
    rewritten = docs.select(
        "doc_id", isnull("text").alias("missing"), result.alias("result")
    )
    return rewritten.selectExpr(
        "doc_id", "if(missing, NULL, string(result.text)) AS text", "result.spans"
    )


def _extract_digits(value: str) -> str:
    return re.sub(r"\D", "", value)


def _replace_digits(value: str, replacements: Iterable[str]) -> str:
    replacements = iter(replacements)
    return re.sub(r"\d", lambda _: next(replacements), value)


def _luhn_check_digit(number: list[str]) -> str:
    weighted = (
        int(digit) * (2 - index % 2) for index, digit in enumerate(reversed(number))
    )
    return str(-sum(product // 10 + product % 10 for product in weighted) % 10)


def _iban_check_digits(country: str, account: str) -> str:
    numeric = "".join(str(int(char, 36)) for char in account.replace(" ", "") + country)
    return f"{98 - int(numeric + '00') % 97:02}"
