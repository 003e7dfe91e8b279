"""Replace personally identifiable information (PII) with format-preserving pseudonyms.

Each value is validated, ranked among the valid values of its kind, and mapped through a keyed
permutation of them. Card numbers and dates therefore stay valid, equal values get the same
pseudonym in every document without a lookup table or shuffle, and distinct values never collide.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from datetime import date
from string import digits as DIGITS

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm.feistel import FeistelCipher
from starcast.llm.texts import map_texts, row_struct, with_replaced_text

MONTHS = """January February March April May June July August September October November
    December""".split()
MONTH_PATTERN = (
    "(?:" + "|".join(f"{name[:3]}(?:{name[3:]}|\\.)?" for name in MONTHS) + ")"
)
DAY_PATTERN = "[0-9]{1,2}(?:st|nd|rd|th)?"
# Lookarounds that stop a short format from matching inside a longer sequence of delimited numbers.
UNCHAINED_START = r"(?<![0-9][-/.:])"
UNCHAINED_END = r"(?![-/.][0-9])"

# Regex for each kind of PII. When two valid matches overlap, the kind listed first takes priority.
PII_FORMATS = {
    "email": r"[\w.%+-]{1,64}+@(?:[\w-]{1,63}+\.){1,8}[^\W\d_]{2,24}",
    "iban": r"[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)",
    "ip": r"(?<![0-9]\.)[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\.[0-9])",
    "date": (
        r"[0-9]{4}[-/.][0-9]{1,2}[-/.][0-9]{1,2}|[0-9]{1,2}[-/.][0-9]{1,2}[-/.][0-9]{4}"
        rf"|{UNCHAINED_START}(?:(?:[0-9]{{1,2}}/){{2}}|(?:[0-9]{{2}}[-.]){{2}})"
        rf"[0-9]{{2}}{UNCHAINED_END}"
        rf"|(?:{MONTH_PATTERN} {DAY_PATTERN}|{DAY_PATTERN} (?:of )?{MONTH_PATTERN}),? [0-9]{{4}}"
    ),
    "ssn": r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
    "card": r"[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}",
    "phone": (
        r"(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
        r"|\+[1-9](?:[ .-]?\(?[0-9]\)?){6,13}[0-9]"
    ),
    "national_phone": (
        rf"{UNCHAINED_START}(?:\(0[1-9][0-9]{{0,3}}\) ?|0[1-9][0-9]{{0,3}}[ ./-])[0-9]{{2,8}}"
        r"(?:(?: [0-9]{2,4}){1,3}|(?:\.[0-9]{2,4}){1,3}|(?:-[0-9]{2,4}){1,3})?"
    ),
}
VALUE_END_PATTERN = re.compile("(?![A-Za-z0-9])|(?=T[0-9]{2}:)")
PII_PATTERNS = {
    kind: re.compile(f"(?:{regex})(?:{VALUE_END_PATTERN.pattern})")
    for kind, regex in PII_FORMATS.items()
}
VALUE_START_PATTERN = re.compile(
    f"(?<![A-Za-z0-9])(?={'|'.join(pattern.pattern for pattern in PII_PATTERNS.values())})"
)
CANDIDATE_LINE_PATTERN = re.compile(r"^[^\n0-9@]*+[0-9@].*", re.MULTILINE)
NUMBER_PATTERN = re.compile(r"[0-9]+")

# Dates outside 1900-2099 are assumed not to relate to a living person.
DATE_ORDINALS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
# The range that two-digit years are expanded into.
TWO_DIGIT_YEAR_RANGE = range(1940, 2040)
# Valid digit counts for a national phone number, including the trunk prefix 0.
NATIONAL_PHONE_LENGTHS = range(10, 12)
# Issuable area, group and serial numbers of a social security number.
SSN_PART_RANGES = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)

RESULT_SCHEMA = (
    "text string, spans array<struct<kind: string, start: bigint, end: bigint>>"
)


def pseudonymise(
    docs: DataFrame,
    key: bytes,
    keep: Sequence[str | Column] = ("doc_id",),
    undo: bool = False,
) -> DataFrame:
    """Return the ``keep`` columns, the pseudonymised ``text`` and the pseudonyms' ``spans`` in it.

    Values that fail validation, such as 30 February or a card number with a wrong check digit, are
    left unchanged. If adjacent numbers parse as overlapping valid values, one is replaced and the
    remaining digits of the others are permuted and reported as an ``overlap``. Null and empty texts
    pass through with no spans, long texts are not truncated, and duplicate rows get identical
    results. Empty input returns no rows.

    With ``undo``, the same key restores the original values, unless a pseudonym happens to form
    such an overlap. A restored date may have different zero padding or an unabbreviated month.
    """
    cipher = FeistelCipher(key, undo)

    def pseudonymise_batch(texts):
        return (
            _pseudonymise_text(text, cipher) if text else (text, []) for text in texts
        )

    return map_texts(
        docs, [F.col("text").cast("string")], pseudonymise_batch, RESULT_SCHEMA, keep
    )


def with_pseudonyms(docs: DataFrame, key: bytes) -> DataFrame:
    """Return ``docs`` with ``text`` pseudonymised and ``n_chars``, if present, recomputed.

    All rows are kept, including duplicates. Null texts stay null and long texts are not truncated.
    """
    return with_replaced_text(pseudonymise(docs, key, [row_struct()]))


def _pseudonymise_text(text: str, cipher: FeistelCipher) -> tuple[str, list[tuple]]:
    parts, spans, cursor, shift = [], [], 0, 0
    for line in (
        CANDIDATE_LINE_PATTERN.finditer(text)
        if any(char in text for char in DIGITS + "@")
        else ()
    ):
        for start, end, kind, pseudonym in sorted(_find_replacements(line[0], cipher)):
            start = line.start() + start
            end = line.start() + end
            parts += text[cursor:start], pseudonym
            spans.append((kind, start + shift, start + shift + len(pseudonym)))
            cursor = end
            shift = shift + len(pseudonym) - (end - start)
    return "".join(parts) + text[cursor:], spans


def _find_replacements(
    line: str, cipher: FeistelCipher
) -> Iterator[tuple[int, int, str, str]]:
    """Yield disjoint ``(start, end, kind, pseudonym)`` spans, trying every kind at every start."""
    starts = [match.start() for match in VALUE_START_PATTERN.finditer(line)]
    replaced_mask = bytearray(len(line))
    overlap_positions = set()
    for kind in PII_FORMATS:
        for start in starts:
            for end in _ends(PII_PATTERNS[kind], line, start):
                if all(replaced_mask[start:end]):
                    break
                if (pseudonym := REPLACERS[kind](line[start:end], cipher)) is None:
                    continue
                if any(replaced_mask[start:end]):
                    overlap_positions.update(range(start, end))
                else:
                    replaced_mask[start:end] = b"\1" * (end - start)
                    yield start, end, kind, pseudonym
                break
    for match in NUMBER_PATTERN.finditer(line) if overlap_positions else ():
        if match.start() in overlap_positions and not replaced_mask[match.start()]:
            digits = cipher.permute_symbols(
                match[0], [DIGITS] * len(match[0]), "overlap"
            )
            yield *match.span(), "overlap", "".join(digits)


def _ends(pattern: re.Pattern, line: str, start: int) -> Iterator[int]:
    """Yield the candidate end offsets of a match beginning at ``start``, longest match first."""
    match = pattern.match(line, start)
    while match:
        if VALUE_END_PATTERN.match(line, match.end()):
            yield match.end()
        match = pattern.match(line, start, match.end() - 1)


def _replace_matches(value: str, pattern: str, replacements: Iterable[str]) -> str:
    """Replace each match of ``pattern`` in ``value`` with the next item of ``replacements``."""
    remaining = iter(replacements)
    return re.sub(pattern, lambda _: next(remaining), value)


def _get_alphabet(character: str) -> list[str]:
    """Return the characters with the same Unicode category and roughly the same script.

    Examples are the ASCII digits or the lowercase Latin letters.
    """
    block_start = ord(character) // 128 * 128
    category = unicodedata.category(character)
    block = map(chr, range(block_start, block_start + 128))
    return [
        candidate for candidate in block if unicodedata.category(candidate) == category
    ]


def _luhn_remainder(digits: Sequence[str]) -> int:
    weighted = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return sum(value // 10 + value % 10 for value in weighted) % 10


def _pseudonymise_card(value: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymise a card number and recompute its check digit.

    The Luhn check distinguishes card numbers from order or serial numbers.
    """
    digits = re.findall("[0-9]", value)
    if _luhn_remainder(digits):
        return None
    payload = cipher.permute_symbols(digits[:-1], [DIGITS] * (len(digits) - 1), "card")
    check_digit = -_luhn_remainder([*payload, "0"]) % 10
    return _replace_matches(value, "[0-9]", [*payload, str(check_digit)])


def _pseudonymise_phone(value: str, cipher: FeistelCipher) -> str:
    """Pseudonymise a phone number, preserving the world zone (first digit of the country code).

    A North American number therefore maps to the same digits with or without its +1.
    """
    digits = re.findall("[0-9]", value)
    prefix_len = int(value.startswith("+") or len(digits) > 10)
    permuted = cipher.permute_symbols(
        digits[prefix_len:], [DIGITS] * (len(digits) - prefix_len), "phone"
    )
    return _replace_matches(value, "[0-9]", digits[:prefix_len] + permuted)


def _pseudonymise_national_phone(value: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymise a national phone number, preserving the trunk prefix and the next digit.

    That digit distinguishes mobile numbers from other numbers.
    """
    digits = re.findall("[0-9]", value)
    if len(digits) not in NATIONAL_PHONE_LENGTHS:
        return None
    permuted = cipher.permute_symbols(digits[2:], [DIGITS] * (len(digits) - 2), "phone")
    return _replace_matches(value, "[0-9]", digits[:2] + permuted)


def _pseudonymise_ssn(value: str, cipher: FeistelCipher) -> str:
    """Pseudonymise an SSN, using cycle walking to preserve whether it is issuable.

    Non-issuable numbers, such as taxpayer IDs, never map to issuable ones, and vice versa.
    """

    def is_issuable(ssn: str) -> bool:
        return all(
            int(part) in valid_range
            for part, valid_range in zip(ssn.split("-"), SSN_PART_RANGES)
        )

    pseudonym = value
    while True:
        digits = cipher.permute_symbols(pseudonym.replace("-", ""), [DIGITS] * 9, "ssn")
        pseudonym = _replace_matches(value, "[0-9]", digits)
        if is_issuable(pseudonym) == is_issuable(value):
            return pseudonym


def _pseudonymise_ip(value: str, cipher: FeistelCipher) -> str | None:
    octets = [int(part) for part in value.split(".")]
    if max(octets) > 255:
        return None
    # Preserve each octet's digit count so that the address length does not change.
    octet_ranges = (range(10), range(10, 100), range(100, 256))
    permuted = cipher.permute_symbols(
        octets, [octet_ranges[len(str(octet)) - 1] for octet in octets], "ip"
    )
    return ".".join(
        str(new).zfill(len(old)) for old, new in zip(value.split("."), permuted)
    )


def _pseudonymise_date(value: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymise a date, parsed as year-month-day, month/day/year or day.month.year.

    If the year comes last and the date is invalid, retry with day and month swapped.
    """
    parts = NUMBER_PATTERN.findall(value)
    if len(parts) == 2:
        return _pseudonymise_written_date(value, *parts, cipher)
    orders = (
        ["ymd"]
        if len(parts[0]) == 4
        else ["mdy", "dmy"] if "/" in value else ["dmy", "mdy"]
    )
    has_short_year = max(map(len, parts)) == 2
    width = min(map(len, parts))
    for order in orders:
        year, month, day = (int(parts[order.index(field)]) for field in "ymd")
        year = (
            TWO_DIGIT_YEAR_RANGE[(year - TWO_DIGIT_YEAR_RANGE.start) % 100]
            if has_short_year
            else year
        )
        if permuted := _permute_date(year, month, day, cipher):
            fields = {
                "y": str(permuted.year)[2 * has_short_year :],
                "m": permuted.month,
                "d": permuted.day,
            }
            return _replace_matches(
                value, "[0-9]+", (str(fields[field]).zfill(width) for field in order)
            )
    return None


def _pseudonymise_written_date(
    value: str, day: str, year: str, cipher: FeistelCipher
) -> str | None:
    month_name = re.search("[A-Z][a-z]+", value)[0]
    month = 1 + [full_name[:3] for full_name in MONTHS].index(month_name[:3])
    if not (permuted := _permute_date(int(year), month, int(day), cipher)):
        return None
    suffix = {1: "st", 2: "nd", 3: "rd"}.get(
        permuted.day % 10 * (permuted.day // 10 != 1), "th"
    )
    value = re.sub("(?<=[0-9])[a-z]{2}", suffix, value)
    value = value.replace(
        month_name, MONTHS[permuted.month - 1][: None if month_name in MONTHS else 3]
    )
    new_day = str(permuted.day).zfill(2 * day.startswith("0"))
    return _replace_matches(value, "[0-9]+", [new_day, str(permuted.year)])


def _permute_date(
    year: int, month: int, day: int, cipher: FeistelCipher
) -> date | None:
    """Return the permuted date, or None if the input is invalid or out of range.

    Cycle walking ensures that the result can be written in every format the original can.
    """

    def get_format_flags(dt: date) -> tuple[bool, bool]:
        return dt.day <= 12, dt.year in TWO_DIGIT_YEAR_RANGE

    try:
        permuted = original = date(year, month, day)
    except ValueError:
        return None
    while original.toordinal() in DATE_ORDINALS:
        permuted = date.fromordinal(
            *cipher.permute_symbols([permuted.toordinal()], [DATE_ORDINALS], "date")
        )
        if get_format_flags(permuted) == get_format_flags(original):
            return permuted
    return None


def _pseudonymise_iban(value: str, cipher: FeistelCipher) -> str | None:
    def mod97(characters: str) -> int:
        return int("".join(str(int(character, 36)) for character in characters)) % 97

    compact = value.replace(" ", "")
    country, account = compact[:2], compact[4:]
    if mod97(account + compact[:4]) != 1:
        return None
    permuted = "".join(
        cipher.permute_symbols(account, list(map(_get_alphabet, account)), country)
    )
    return _replace_matches(
        value, r"\S", f"{country}{98 - mod97(permuted + country + '00'):02}{permuted}"
    )


def _pseudonymise_email(value: str, cipher: FeistelCipher) -> str:
    """Pseudonymise an email address, preserving punctuation, case and the top-level domain."""
    address, dot, tld = value.rpartition(".")
    alnum_chars = re.findall(r"[^\W_]", address)
    lowercased = [
        character.lower() if character.isascii() else character
        for character in alnum_chars
    ]
    permuted = cipher.permute_symbols(
        lowercased, list(map(_get_alphabet, lowercased)), "email"
    )
    recased = (
        new.upper() if "A" <= old <= "Z" else new
        for old, new in zip(alnum_chars, permuted)
    )
    return _replace_matches(address, r"[^\W_]", recased) + dot + tld


REPLACERS = {
    "email": _pseudonymise_email,
    "iban": _pseudonymise_iban,
    "ip": _pseudonymise_ip,
    "date": _pseudonymise_date,
    "ssn": _pseudonymise_ssn,
    "card": _pseudonymise_card,
    "phone": _pseudonymise_phone,
    "national_phone": _pseudonymise_national_phone,
}
