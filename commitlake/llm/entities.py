"""PII entity kinds, with their detection patterns and surrogate generators.

All functions build column expressions. Patterns use Java regex syntax, without capturing groups.
"""

import hashlib
import hmac
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from commitlake.llm.names import (
    ALPHABETS,
    FUNCTION_WORDS,
    GIVEN_NAMES,
    PARTICLES,
    STREET_SUFFIXES,
    STREETS_AFTER_NAME,
    STREETS_AFTER_NUMBER,
    STREETS_BEFORE_NAME,
    SURNAME_ENDINGS,
    TITLES,
)

# Starting with this attempt, surrogate IPv4 octets need not preserve the original digit count.
ANY_OCTET_ATTEMPT = 4

_START = r"(?<![\p{L}\p{N}])"
_END = r"(?![\p{L}\p{N}])"
_CAPITALIZED = r"\p{Lu}\p{Ll}{1,40}+"
_SURNAME = rf"(?:O['’]|Mc|Mac)?{_CAPITALIZED}"
_GIVEN = "|".join(name for names in GIVEN_NAMES.values() for name in names)
_PARTICLES = rf"(?:(?:{'|'.join(PARTICLES)}) ){{0,2}}"
_STREET_NAME = rf"{_PARTICLES}{_SURNAME}(?:[ -]{_SURNAME}){{0,2}}"
_STREET_SUFFIX = "|".join(STREET_SUFFIXES)
_HOUSE_NUMBER = r"[1-9]\d{0,4}+[A-Za-z]?(?![.-]\d| \d{4}[ -]\d)"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = "[0-9A-Fa-f]{1,4}"
_KEY_PREFIX = "A[KS]IA|gh[opsu]_|sk_live_|xox[bp]-"
_SECRET_LABEL = r"""(?i:token|secret|passw(?:or)?d|(?:api|access|private)[_-]?key)["']? {0,3}[:=] {0,3}["']?"""


@dataclass(frozen=True)
class SurrogateInput:
    """Inputs to a surrogate generator, including the entity `value` and a per-`attempt` `seed`."""

    secret: bytes
    value: Column
    seed: Column
    attempt: Column


def hmac_sha256(secret: bytes, message: Column) -> Column:
    """Return the hex-encoded HMAC-SHA-256 of a string column."""
    key = (hashlib.sha256(secret).digest() if len(secret) > 64 else secret).ljust(
        64, b"\0"
    )
    inner, outer = (F.lit(bytes(byte ^ pad for byte in key)) for pad in (0x36, 0x5C))
    digest = F.unhex(F.sha2(F.concat(inner, message.cast("binary")), 256))
    return F.sha2(F.concat(outer, digest), 256)


def split_characters(text: Column) -> Column:
    """Split a string into an array of code points."""
    return F.regexp_extract_all(text, F.lit("(?s)."), 0)


def scramble(
    text: Column, seed: Column, alphabets: tuple[str, ...] = ALPHABETS
) -> Column:
    """Substitute characters within their alphabets; other alphanumerics get a nearby code point."""
    char_to_alphabet = F.lit(
        ",".join(f"{char}:{index}" for index, a in enumerate(alphabets) for char in a)
    )

    def replace(character: Column, index: Column) -> Column:
        position_hash = F.xxhash64(seed, index)
        alphabet = F.lit(list(alphabets))[
            F.str_to_map(char_to_alphabet)[character].cast("int")
        ]
        code = F.ascii(character)
        fallback = F.unhex(
            F.format_string("%08x", code - code % 16 + F.pmod(position_hash, F.lit(16)))
        )
        return F.coalesce(
            alphabet.substr(
                F.pmod(position_hash, F.length(alphabet)).cast("int") + 1, F.lit(1)
            ),
            F.when(
                character.rlike(r"[\p{L}\p{N}]"), F.lower(F.decode(fallback, "UTF-32"))
            ),
            character,
        )

    return F.array_join(F.transform(split_characters(text), replace), "")


def _generate_text_surrogate(draw: SurrogateInput) -> Column:
    return scramble(draw.value, draw.seed)


def _generate_code_surrogate(draw: SurrogateInput) -> Column:
    hex_surrogate = scramble(draw.value, draw.seed, ("0123456789", "abcdef"))
    return F.when(draw.value.rlike("^[0-9a-f:-]+$"), hex_surrogate).otherwise(
        _generate_text_surrogate(draw)
    )


def _generate_number_surrogate(draw: SurrogateInput) -> Column:
    """Randomize the digits, preserving a leading 0 or 1 and never introducing one."""
    first_digit = scramble(
        F.left(draw.value, F.lit(1)), draw.seed, ("0", "1", "23456789")
    )
    return F.overlay(_generate_text_surrogate(draw), first_digit, 1)


def _generate_email_surrogate(draw: SurrogateInput) -> Column:
    """Generate an email address, mapping each domain to a consistent surrogate domain."""
    local, domain = (F.substring_index(draw.value, "@", side) for side in (1, -1))
    seeds = F.array(draw.seed, hmac_sha256(draw.secret, domain))
    parts = F.zip_with(
        F.array(local, domain), seeds, lambda part, seed: scramble(part, seed)
    )
    return F.array_join(parts, "@")


def _generate_street_surrogate(draw: SurrogateInput) -> Column:
    """Randomize the house number and street name, preserving the street type."""
    street_types = "|".join(
        [*STREETS_AFTER_NAME, *STREETS_AFTER_NUMBER, *STREETS_BEFORE_NAME]
    ).lower()
    type_pattern = F.lit(
        rf"{_START}(?:{street_types})(?:$| {_PARTICLES})|(?:{_STREET_SUFFIX})(?= \d)"
    )
    scrambled = scramble(
        draw.value, draw.seed, ("0", "123456789", *filter(str.isalpha, ALPHABETS))
    )
    return F.overlay(
        scrambled,
        F.regexp_substr(draw.value, type_pattern),
        F.regexp_instr(draw.value, type_pattern),
    )


def _ipv4_surrogate(draw: SurrogateInput) -> Column:
    def generate_octet(original: Column, index: Column) -> Column:
        n_digits = F.when(
            draw.attempt < ANY_OCTET_ATTEMPT, F.length(original)
        ).otherwise(0)
        low = F.lit([0, 0, 10, 100])[n_digits]
        count = F.lit([256, 10, 90, 156])[n_digits]
        return (low + F.pmod(F.xxhash64(draw.seed, index), count)).cast("string")

    return F.array_join(F.transform(F.split(draw.value, r"\."), generate_octet), ".")


def _luhn_checksum(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 1, doubled).otherwise(digit).try_cast("int")

    terms = F.transform(split_characters(F.reverse(digits)), weight_digit)
    return F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10


def _card_surrogate(draw: SurrogateInput) -> Column:
    """Generate a card number with the same leading network digit and a valid Luhn check digit."""
    digits = F.overlay(_generate_text_surrogate(draw), F.left(draw.value, F.lit(1)), 1)
    payload = F.left(digits, F.length(draw.value) - 1)
    return F.concat(
        payload,
        F.pmod(-_luhn_checksum(F.concat(payload, F.lit("0"))), F.lit(10)).cast(
            "string"
        ),
    )


def _iban_remainder(iban: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(character, 36, 10)).cast("int")
            % 97
        )

    rotated = F.regexp_replace(iban, "^(....)(.*)", "$2$1")
    return F.aggregate(split_characters(rotated), F.lit(0), update_remainder)


def _iban_surrogate(draw: SurrogateInput) -> Column:
    """Generate an IBAN with the same country code, a new account number and valid check digits."""
    base_iban = F.overlay(
        _generate_text_surrogate(draw),
        F.concat(F.left(draw.value, F.lit(2)), F.lit("00")),
        1,
    )
    return F.overlay(
        base_iban, F.format_string("%02d", 98 - _iban_remainder(base_iban)), 3
    )


def _given_name_surrogate(draw: SurrogateInput) -> Column:
    """Map a name to another of the same script and gender using a keyed cyclic permutation."""
    successors = []
    for names in GIVEN_NAMES.values():
        cycle = sorted(
            names, key=lambda name: hmac.digest(draw.secret, name.encode(), "sha256")
        )
        successors += map(":".join, zip(cycle, cycle[1:] + cycle[:1]))
    return F.str_to_map(F.lower(F.lit(",".join(successors))))[draw.value]


@dataclass(frozen=True)
class EntityKind:
    """Detection and replacement rules for one kind of PII. A mention is a match of `pattern`.

    The prefix matching `lead` and the suffix matching `ending` are preserved. The remainder is
    lowercased and stripped of `separators` to give the normalized value, which must pass
    `is_valid`. Mentions with equal values refer to the same entity. `is_permuted` marks kinds
    whose surrogates are collision-free by construction.
    """

    name: str
    pattern: str
    surrogate: Callable[[SurrogateInput], Column]
    lead: str = ""
    ending: str = ""
    separators: str = ""
    is_valid: Callable[[Column], Column] = lambda value: F.lit(True)
    is_permuted: bool = False


STRUCTURED_KINDS = (
    EntityKind(
        "email",
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,127}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
        _generate_email_surrogate,
        ending=r"\.\p{L}+",
    ),
    EntityKind(
        "secret",
        rf"(?:{_KEY_PREFIX})[A-Za-z0-9-]{{16,}}+"
        rf"""|{_SECRET_LABEL}(?:(?<=["'=])|(?=\S{{0,40}}\d))[^\s"',;<>]{{7,}}[\w=]""",
        _generate_code_surrogate,
        lead=f"(?:{_SECRET_LABEL})?(?:{_KEY_PREFIX})?",
    ),
    EntityKind(
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4})(?: \d{4}){1,6}(?: \d{1,3})?)",
        _iban_surrogate,
        separators=" ",
        is_valid=lambda value: _iban_remainder(value) == 1,
    ),
    EntityKind(
        "card",
        r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5})",
        _card_surrogate,
        separators=" -",
        is_valid=lambda value: _luhn_checksum(value) == 0,
    ),
    EntityKind(
        "ipv4", rf"(?=\d)(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)", _ipv4_surrogate
    ),
    EntityKind(
        "ipv6",
        rf"{_HEXTET}+(?=:)(?:(?::{_HEXTET}){{7}}|(?::{_HEXTET}){{1,5}}:(?::{_HEXTET}){{1,5}})",
        _generate_code_surrogate,
    ),
    EntityKind("ssn", r"\d{3}-\d\d-\d{4}", _generate_number_surrogate, separators="-"),
    EntityKind(
        "phone",
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
        r"|\+\d{1,3}[ .-]?(?:\(\d{1,4}\) ?)?\d{1,12}(?:[ .-]\d{2,8}){0,4}",
        _generate_number_surrogate,
        lead=r"\+(?:[17]|\d{2,3}(?=\D)|\d\d)",
        separators=" ().-",
        is_valid=lambda value: F.length(value) >= 8,
    ),
    EntityKind(
        "street_address",
        rf"{_HOUSE_NUMBER} {_STREET_NAME} (?:{'|'.join(STREETS_AFTER_NAME)})"
        rf"|{_HOUSE_NUMBER},? (?:{'|'.join(STREETS_AFTER_NUMBER)}) {_STREET_NAME}"
        rf"|(?=\p{{Lu}})(?:(?:{'|'.join(STREETS_BEFORE_NAME)}) {_STREET_NAME},?"
        rf"|\p{{Lu}}\p{{Ll}}{{2,40}}(?:{_STREET_SUFFIX})) {_HOUSE_NUMBER}",
        _generate_street_surrogate,
        separators=",",
    ),
)

ENTITY_KINDS = (
    *STRUCTURED_KINDS,
    EntityKind("given_name", _GIVEN, _given_name_surrogate, is_permuted=True),
    EntityKind(
        "surname",
        _SURNAME,
        _generate_text_surrogate,
        ending=rf"(?<=...)(?:{'|'.join(SURNAME_ENDINGS)})",
    ),
)


def dispatch_by_kind(get_value: Callable[[EntityKind], Column | str | bool]) -> Column:
    """Select the result of `get_value` that corresponds to each row's `kind`."""
    return F.coalesce(
        *(F.when(F.col("kind") == kind.name, get_value(kind)) for kind in ENTITY_KINDS)
    )


def classify_mention(mention: Column) -> Column:
    """Return the name of the first entity kind whose pattern fully matches the mention."""
    return F.coalesce(
        *(F.when(mention.rlike(f"^(?:{k.pattern})$"), k.name) for k in ENTITY_KINDS)
    )


def extract_name_words(text: Column) -> Column:
    """Extract the distinct capitalized words of the person names in a text.

    A name starts with a title or a known given name. More given names, initials and particles may
    follow, and then one or two other words, so a surname still matches after an unknown given name.
    """
    stop_words = "|".join([*TITLES, *FUNCTION_WORDS, *STREETS_BEFORE_NAME])
    surname = rf"{_SURNAME}(?:-{_SURNAME})?{_END}"
    word = rf"(?:\p{{Lu}}\. ){{0,2}}{_PARTICLES}(?!(?:{stop_words}){_END}){surname}"
    name_pattern = (
        rf"(?={_CAPITALIZED}\.? {_PARTICLES}\p{{Lu}}){_START}"
        rf"(?:(?:(?:{'|'.join(TITLES)})\.? ){{1,3}}+|(?=(?:{_GIVEN}) ))"
        rf"((?:(?:{_GIVEN}) ){{0,3}}+(?!(?:{_GIVEN}){_END}){word}(?: (?!(?:{_GIVEN}) ){word})?)"
    )
    matched_names = F.array_join(
        F.regexp_extract_all(text, F.lit(name_pattern), 1), " "
    )
    return F.array_distinct(F.regexp_extract_all(matched_names, F.lit(_SURNAME), 0))


def build_mention_pattern(name_words: Column) -> Column:
    """Build a regex for structured PII and words from `extract_name_words`, even in isolation."""
    structured = F.lit("|".join(kind.pattern for kind in STRUCTURED_KINDS))
    return F.concat(
        F.lit(f"{_START}(?:"),
        F.concat_ws("|", structured, name_words),
        F.lit(f"){_END}"),
    )
