"""Column expressions that generate keyed surrogates for PII, preserving its type, format, script and gender."""

import hashlib
import hmac
import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from docketry.functions.arrays import let
from docketry.llm.entities import GIVEN_NAMES

# Entity kinds whose separators are only formatting, and kinds that are case-insensitive.
KINDS_WITH_SEPARATORS = ("card", "iban", "national_id", "phone")
CASE_INSENSITIVE_KINDS = ("email", "hex_address")
# After this many collisions a format is considered exhausted, and each further attempt appends one more digit.
MAX_FORMAT_PRESERVING_ATTEMPTS = 12

# Replacement alphabets. Each character uses the first one whose pattern it matches.
ALPHABETS = (
    (r"\p{N}", string.digits),
    (r"\p{IsCyrillic}", "абвгдежзиклмнопрстуфхцчшэюя"),
    (r"\p{IsGreek}", "αβγδεζηθικλμνξοπρστυφχψω"),
    (r"\p{IsArabic}", "ابتثجحخدذرزسشصضطظعغفقكلمنهوي"),
    (r"\p{IsHebrew}", "אבגדהוזחטיכלמנסעפצקרשת"),
    (r"\p{IsHan}", "王李张刘陈杨黄赵吴周徐孙马朱胡郭何林高罗"),
    (r"\p{L}", string.ascii_lowercase),
)
# Consonants and vowels for synthetic surnames, by script.
SYLLABLES = {
    "Cyrillic": ("бвгдзклмнпрстх", "аеиоу"),
    "Greek": ("βγδζθκλμνπρστφ", "αειου"),
    "Latin": ("bdfghklmnprstvw", "aeiou"),
}
# Surname suffixes that indicate gender.
GENDERED_SUFFIX_PATTERN = (
    r"(?<=..)(?:[оеё]ва?|ина?|ск(?:ий|ая)|[oe]va?|ová|sk[ia]|[οηάαή]ς|ου|[ηάαή])$"
)


def canonicalize(kind: Column, value: Column) -> Column:
    """Normalize `value` to the canonical form shared by all spellings of the same entity."""
    stripped = F.regexp_replace(value, "[^0-9A-Z]", "")
    return (
        F.when(kind.isin(*KINDS_WITH_SEPARATORS), stripped)
        .when(kind.isin(*CASE_INSENSITIVE_KINDS), F.lower(value))
        .otherwise(value)
    )


def given_name_mapping(key: bytes) -> Column:
    """Build a one-to-one map from each known given name to another of the same script and gender."""
    map_items = []
    for names in GIVEN_NAMES.values():
        permuted = sorted(
            names.split(), key=lambda name: hmac.digest(key, name.encode(), "sha256")
        )
        map_items += [
            name for pair in zip(permuted, permuted[1:] + permuted[:1]) for name in pair
        ]
    return F.create_map(*map(F.lit, map_items))


def generate_surrogate(
    key: bytes, kind: Column, entity: Column, attempt: int
) -> Column:
    """Generate a surrogate for a canonical `entity`. Each `attempt` produces a new candidate."""

    def with_seed(message: Column, build: Callable[[Column], Column]) -> Column:
        return let(hmac_sha256(key, F.concat_ws(" ", kind, message)), build)

    def build_surrogate(seed: Column) -> Column:
        domain = F.substring_index(entity, "@", -1)
        tld = F.substring_index(domain, ".", -1)
        domain_prefix = F.left(domain, F.length(domain) - F.length(tld))
        email = F.concat(
            _randomize_chars(F.substring_index(entity, "@", 1), seed),
            F.lit("@"),
            with_seed(
                domain, lambda domain_seed: _randomize_chars(domain_prefix, domain_seed)
            ),
            tld,
        )
        octets = [
            _random_index(seed, position, 223 if position == 0 else 254) + 1
            for position in range(4)
        ]
        surrogate = (
            F.when(kind == "email", email)
            .when(
                kind == "ipv4",
                F.concat_ws(".", *(octet.cast("string") for octet in octets)),
            )
            .when(
                kind == "hex_address",
                _randomize_chars(entity, seed, (("[0-9a-f]", "0123456789abcdef"),)),
            )
            .when(kind == "card", _card_surrogate(entity, seed))
            .when(kind == "iban", _iban_surrogate(entity, seed))
            .when(kind.isin("phone", "national_id"), _number_surrogate(entity, seed))
            .otherwise(_randomize_chars(entity, seed))
        )
        extra_digits = [
            _random_char(string.digits, seed, -position - 1)
            for position in range(attempt + 1 - MAX_FORMAT_PRESERVING_ATTEMPTS)
        ]
        return F.when(
            kind == "name", _surname_surrogate(entity, stem, seed, attempt)
        ).otherwise(F.concat(surrogate, *extra_digits))

    # Seed on the stem so that the gendered forms of a surname get surrogates with a common stem.
    stem = F.when(
        kind == "name", F.regexp_replace(entity, GENDERED_SUFFIX_PATTERN, "")
    ).otherwise(entity)
    return with_seed(F.concat(F.lit(f"{attempt} "), stem), build_surrogate)


def format_surrogate(kind: Column, value: Column, surrogate: Column) -> Column:
    """Apply the separators or letter case of the original `value` to a canonical `surrogate`."""

    def substitute_char(char: Column, position: Column) -> Column:
        canonical_position = F.length(canonicalize(kind, F.left(value, position + 1)))
        return F.when(
            char.rlike("[0-9A-Z]"), F.substr(surrogate, canonical_position, F.lit(1))
        ).otherwise(char)

    def restore_case(is_all_upper: Column) -> Column:
        def match_case(old: Column, new: Column) -> Column:
            return F.when(is_all_upper | (old != F.lower(old)), F.upper(new)).otherwise(
                new
            )

        return F.concat_ws("", F.zip_with(_chars(value), _chars(surrogate), match_case))

    extra_digits = F.substr(surrogate, F.length(canonicalize(kind, value)) + 1)
    return (
        F.when(
            kind.isin(*KINDS_WITH_SEPARATORS),
            F.concat_ws("", F.transform(_chars(value), substitute_char), extra_digits),
        )
        .when(
            kind.isin(*CASE_INSENSITIVE_KINDS),
            let((value == F.upper(value)) & (value != F.lower(value)), restore_case),
        )
        .otherwise(surrogate)
    )


def hmac_sha256(key: bytes, message: Column) -> Column:
    """Compute the HMAC-SHA256 of `message`."""
    padded_key = (key if len(key) <= 64 else hashlib.sha256(key).digest()).ljust(
        64, b"\0"
    )
    digest = message.cast("binary")
    for pad in (0x36, 0x5C):
        digest = F.unhex(
            F.sha2(
                F.concat(F.lit(bytes(byte ^ pad for byte in padded_key)), digest), 256
            )
        )
    return digest


def _chars(text: Column) -> Column:
    return F.split(text, "")


def _random_index(seed: Column, position: Column | int, num_choices: int) -> Column:
    return F.pmod(F.xxhash64(seed, F.lit(position)), F.lit(num_choices)).cast("int")


def _random_char(alphabet: str, seed: Column, position: Column | int) -> Column:
    return F.substr(
        F.lit(alphabet), _random_index(seed, position, len(alphabet)) + 1, F.lit(1)
    )


def _randomize_chars(
    text: Column, seed: Column, alphabets: Sequence[tuple[str, str]] = ALPHABETS
) -> Column:
    """Replace each letter and digit with one of the same script and case, leaving other characters unchanged."""

    def replace_char(char: Column, position: Column) -> Column:
        replacement = F.coalesce(
            *(
                F.when(char.rlike(pattern), _random_char(alphabet, seed, position))
                for pattern, alphabet in alphabets
            ),
            char,
        )
        return let(
            replacement,
            lambda lower: F.when(char.rlike(r"\p{Lu}"), F.upper(lower)).otherwise(
                lower
            ),
        )

    return F.concat_ws("", F.transform(_chars(text), replace_char))


def _number_surrogate(digits: Column, seed: Column) -> Column:
    """Randomize the digits, preserving a leading zero. Otherwise the first digit is 2 to 8, as in an area code."""
    first_digit = F.when(digits.startswith("0"), "0").otherwise(
        _random_char("2345678", seed, "first")
    )
    return F.concat(first_digit, _randomize_chars(F.substr(digits, F.lit(2)), seed))


def _card_surrogate(digits: Column, seed: Column) -> Column:
    """Generate a card number on the same network that passes the Luhn check if and only if the original does."""

    def luhn_sum(number: Column) -> Column:
        def luhn_term(char: Column, position: Column) -> Column:
            return (
                F.when(
                    position % 2 == 1, F.translate(char, string.digits, "0246813579")
                )
                .otherwise(char)
                .cast("int")
            )

        return F.aggregate(
            F.transform(_chars(F.reverse(number)), luhn_term),
            F.lit(0),
            lambda acc, x: acc + x,
        )

    def append_check_digit(payload: Column) -> Column:
        check_digit = F.pmod(
            luhn_sum(digits) - luhn_sum(F.concat(payload, F.lit("0"))), F.lit(10)
        )
        return F.concat(payload, check_digit.cast("string"))

    middle_digits = F.substr(digits, F.lit(2), F.length(digits) - 2)
    return let(
        F.concat(F.left(digits, F.lit(1)), _randomize_chars(middle_digits, seed)),
        append_check_digit,
    )


def _iban_surrogate(iban: Column, seed: Column) -> Column:
    """Generate an IBAN with the same country code and valid check digits."""
    country = F.left(iban, F.lit(2))

    def mod97_step(remainder: Column, char: Column) -> Column:
        value = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    def build_iban(account: Column) -> Column:
        check_digits = 98 - F.aggregate(
            _chars(F.concat(account, country, F.lit("00"))), F.lit(0), mod97_step
        )
        return F.concat(country, F.lpad(check_digits.cast("string"), 2, "0"), account)

    return let(_randomize_chars(F.substr(iban, F.lit(5)), seed), build_iban)


def _surname_surrogate(
    name: Column, stem: Column, seed: Column, attempt: int
) -> Column:
    """Generate a surname of similar length with the script and suffix of `name`. Each retry adds one letter."""
    positions = F.sequence(F.lit(1), F.greatest(F.length(stem), F.lit(5)) + attempt)

    def generate_stem(consonants: str, vowels: str) -> Column:
        def random_letter(position: Column) -> Column:
            return F.when(
                position % 2 == 1, _random_char(consonants, seed, position)
            ).otherwise(_random_char(vowels, seed, position))

        return F.initcap(
            F.reverse(F.concat_ws("", F.transform(positions, random_letter)))
        )

    script_stems = (
        F.when(name.rlike(rf"^\p{{Is{script}}}"), generate_stem(*letters))
        for script, letters in SYLLABLES.items()
    )
    return F.concat(
        F.coalesce(*script_stems, generate_stem(*SYLLABLES["Latin"])),
        F.substr(name, F.length(stem) + 1),
    )
