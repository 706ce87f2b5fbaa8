"""PII identifier types: detection, normalisation, surrogate generation and formatting with built-in expressions."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Thai, Kana and Han are written without spaces, so a mention can begin or end at any of their characters.
UNSPACED_SCRIPT_CHARACTER = r"[\x{0e00}-\x{0e7f}\x{3040}-\x{30ff}\x{3400}-\x{9fff}]"
WORD_CHARACTER = rf"[\p{{L}}\p{{N}}&&[^{UNSPACED_SCRIPT_CHARACTER}]]"

_HEX_LETTERS = ["abcdef", "ABCDEF"]
_LOWER_CASE = [
    string.ascii_lowercase,
    "абвгдежзийклмнопрстуфхцчшщъыьэюяё",
    "αβγδεζηθικλμνξοπρστυφχψωάέήίόύώ",
]
_ALPHABETS = [string.digits, *_LOWER_CASE, *map(str.upper, _LOWER_CASE)]


def interleave_strings(left: Column, right: Column) -> Column:
    """Interleave two string arrays into one string. Extra elements of the longer array are appended."""
    return F.array_join(F.zip_with(left, right, lambda x, y: F.concat_ws("", x, y)), "")


def _split_characters(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("(?s)."), 0)


def _seeded_random_index(
    seed: Column, position: Column | int, size: Column | int
) -> Column:
    return F.pmod(F.xxhash64(seed, F.lit(position)), F.lit(size)).cast("int")


def _scramble(text: Column, seed: Column) -> Column:
    """Replace each letter and digit with a seeded random one of the same alphabet and case. Hex strings stay hex."""

    def replace_char(char: Column, position: Column) -> Column:
        alphabets = F.when(
            text.rlike("^[0-9a-fA-F:]+$"), F.lit(_HEX_LETTERS + _ALPHABETS)
        ).otherwise(F.lit(_ALPHABETS))
        alphabet = F.coalesce(
            F.get(F.filter(alphabets, lambda letters: letters.contains(char)), 0),
            F.when(char.rlike(r"[\p{L}\p{N}]"), string.ascii_lowercase),
            char,
        )
        return alphabet.substr(
            _seeded_random_index(seed, position, F.length(alphabet)) + 1, F.lit(1)
        )

    return F.array_join(F.transform(_split_characters(text), replace_char), "")


class Identifier:
    """A PII entity type. A mention matches `pattern`; its `lead` prefix is preserved and the rest is replaced."""

    pattern: str
    lead = ""

    @property
    def name(self) -> str:
        """The name of this type in the entity table."""
        return type(self).__name__.lower()

    def canonical(self, raw_value: Column) -> Column:
        """Return the normalised value shared by all mentions of an entity, or null if the match fails validation."""
        return raw_value

    def invent(self, value: Column, seed: Column, extra_length: int) -> Column:
        """Generate a seeded surrogate in the same format as `value`, with `extra_length` additional characters."""
        return _scramble(F.concat(value, F.lit("0" * extra_length)), seed)

    def render(self, raw_value: Column, surrogate: Column) -> Column:
        """Format the surrogate to match the original mention."""
        return surrogate


class _GroupedNumberIdentifier(Identifier):
    """A number whose grouping and separators can vary between mentions."""

    def canonical(self, raw_value: Column) -> Column:
        return F.regexp_replace(raw_value, "[^0-9A-Z]", "")

    def render(self, raw_value: Column, surrogate: Column) -> Column:
        return interleave_strings(
            F.split(raw_value, "[0-9A-Z]"), _split_characters(surrogate)
        )


class _CaseInsensitiveIdentifier(Identifier):
    """An identifier that is compared case-insensitively."""

    def canonical(self, raw_value: Column) -> Column:
        return F.lower(raw_value)

    def render(self, raw_value: Column, surrogate: Column) -> Column:
        def copy_case(old: Column, new: Column) -> Column:
            return F.when(old != F.lower(old), F.upper(new)).otherwise(new)

        return F.array_join(
            F.zip_with(
                _split_characters(raw_value), _split_characters(surrogate), copy_case
            ),
            "",
        )


class Email(_CaseInsensitiveIdentifier):
    """An email address. Only the top-level domain is preserved, since a domain can also identify a person."""

    pattern = (
        rf"(?:{WORD_CHARACTER}[{WORD_CHARACTER}._%+'-]{{0,63}}+|{UNSPACED_SCRIPT_CHARACTER}{{1,64}}+)"
        r"@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}"
        rf"(?:[\p{{L}}&&[^{UNSPACED_SCRIPT_CHARACTER}]]{{2,24}}|{UNSPACED_SCRIPT_CHARACTER}{{2,3}})"
    )

    def invent(self, value: Column, seed: Column, extra_length: int) -> Column:
        without_tld = F.regexp_replace(value, r"\.[^.]+$", "")
        return F.concat_ws(
            ".",
            super().invent(without_tld, seed, extra_length),
            F.substring_index(value, ".", -1),
        )


class Credential(Identifier):
    """A value assigned to a key such as "password". After a colon it needs quotes or a digit, to exclude prose."""

    lead = (
        r"(?i:password|passwd|pwd|secret|token|(?:api|access|secret)[_-]?key)[\"']? {0,3}"
        r"(?:=|:(?= {0,3}(?:[\"']|\S{0,64}\d))) {0,3}[\"']?"
    )
    pattern = lead + r"(?=\S{0,8}[0-9A-Za-z])[^\s\"',;&<>]{5,}[^\s\"',;&<>.)]"


class AccessKey(Identifier):
    """An API key or access token with a known provider prefix."""

    lead = r"(?:A[KS]IA(?=[A-Z0-9]{16})|AIza|gh[pousr]_|[sp]k_(?:live|test)_|sk-|xox[abp]-)"
    pattern = lead + r"[A-Za-z0-9][\w-]{15,}+"


class Iban(_GroupedNumberIdentifier):
    """A bank account number. The surrogate preserves the country code and has valid check digits."""

    pattern = (
        r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)"
    )

    @staticmethod
    def _remainder(text: Column) -> Column:
        numbers = F.transform(
            _split_characters(text), lambda char: F.conv(char, 36, 10).cast("int")
        )
        return F.aggregate(
            numbers,
            F.lit(0),
            lambda acc, number: (acc * F.when(number > 9, 100).otherwise(10) + number)
            % 97,
        )

    def canonical(self, raw_value: Column) -> Column:
        value = super().canonical(raw_value)
        return F.when(
            self._remainder(F.regexp_replace(value, "^(.{4})(.*)", "$2$1")) == 1, value
        )

    def invent(self, value: Column, seed: Column, extra_length: int) -> Column:
        country, account = value.substr(1, 2), super().invent(
            value.substr(5, 64), seed, extra_length
        )
        check_digits = 98 - self._remainder(F.concat(account, country, F.lit("00")))
        return F.concat(country, F.lpad(check_digits.cast("string"), 2, "0"), account)


class Card(_GroupedNumberIdentifier):
    """A payment card number. The surrogate preserves the first digit (the card network) and the Luhn checksum.

    Sixteen-digit numbers match even if they fail the Luhn check, since a mistyped number still identifies its holder.
    """

    pattern = (
        r"\d{16}|\d{4}(?:[ -]\d{4}){3}|[2-6]\d{3}(?:\d{9,15}|[ -]\d{6}[ -]\d{4,5})"
    )

    @staticmethod
    def _luhn(digits: Column) -> Column:
        def weight_digit(digit: Column, index: Column) -> Column:
            return (
                F.when(index % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
                .otherwise(digit)
                .cast("int")
            )

        return (
            F.aggregate(
                F.transform(_split_characters(F.reverse(digits)), weight_digit),
                F.lit(0),
                lambda a, b: a + b,
            )
            % 10
        )

    def canonical(self, raw_value: Column) -> Column:
        value = super().canonical(raw_value)
        return F.when((F.length(value) == 16) | (self._luhn(value) == 0), value)

    def invent(self, value: Column, seed: Column, extra_length: int) -> Column:
        payload = F.concat(
            value.substr(1, 1), super().invent(value.substr(3, 64), seed, extra_length)
        )
        check_digit = F.pmod(
            self._luhn(value) - self._luhn(F.concat(payload, F.lit("0"))), F.lit(10)
        )
        return F.concat(payload, check_digit.cast("string"))


class SocialSecurityNumber(_GroupedNumberIdentifier):
    """A nine-digit US Social Security number. The surrogate has a valid area number."""

    pattern = r"\d{3}-\d\d-\d{4}"

    def invent(self, value: Column, seed: Column, extra_length: int) -> Column:
        return F.overlay(
            super().invent(value, seed, extra_length),
            (_seeded_random_index(seed, -1, 5) + 1).cast("string"),
            1,
        )


class Ipv4(Identifier):
    """An IPv4 address. The surrogate is a valid unicast address."""

    _OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
    pattern = rf"(?=\d)(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)"

    def canonical(self, raw_value: Column) -> Column:
        return F.regexp_replace(raw_value, r"(?<!\d)0+(?=\d)", "")

    def invent(self, value: Column, seed: Column, extra_length: int) -> Column:
        octets = [
            _seeded_random_index(seed, 0, 223) + 1,
            _seeded_random_index(seed, 1, 256),
            _seeded_random_index(seed, 2, 256),
            _seeded_random_index(seed, 3, 256 << extra_length),
        ]
        return F.concat_ws(".", *octets)


class Ipv6(_CaseInsensitiveIdentifier):
    """An IPv6 address, in full or compressed form, whose first group has four hex digits."""

    _GROUP = "[0-9a-fA-F]{1,4}+"
    pattern = rf"[0-9a-fA-F]{{4}}:(?:(?:{_GROUP}:){{6}}{_GROUP}|(?:{_GROUP}:){{0,5}}(?::{_GROUP}){{1,6}})"


class Phone(_GroupedNumberIdentifier):
    """A North American, international or national phone number. The country code or trunk prefix is preserved."""

    lead = r"(?:\+(?:\d{1,3}(?=\D)|[17]|\d\d)(?: ?\(0\))?|1(?=\D)|0)?"
    pattern = (
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\)[ -]?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d(?:[ .-]?\d){6,11}"
        r"|0[1-9](?:[ .]\d\d){4}|0[1-9]\d{1,3}[ /-]\d{3,4} ?\d{3,4}"
    )

    def invent(self, value: Column, seed: Column, extra_length: int) -> Column:
        # Area codes and exchange codes cannot start with 0 or 1.
        number = super().invent(value, seed, extra_length)
        for position in (1, 4):
            number = F.overlay(
                number,
                (_seeded_random_index(seed, -position, 8) + 2).cast("string"),
                position,
            )
        return number


# In priority order: if several patterns match at the same position, the first takes precedence.
IDENTIFIERS = (
    Email(),
    Credential(),
    AccessKey(),
    Iban(),
    Card(),
    SocialSecurityNumber(),
    Ipv4(),
    Ipv6(),
    Phone(),
)
