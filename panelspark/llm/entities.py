"""Detect PII and secrets in text using Spark's native regular expression functions."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelspark.llm.person_names import GIVEN_NAMES, NamePools, build_span_pattern

NAME_KIND = "name"

# In scripts that separate words with spaces, an entity cannot start or end mid-word.
_WORD_CHARACTER = r"0-9A-Za-zÀ-ԯ"
_START = f"(?<![{_WORD_CHARACTER}])"
_END = f"(?![{_WORD_CHARACTER}])"
# The common case: a standalone lowercase word that is not being assigned a value. No mention starts with one.
_PLAIN_WORD = r"\p{Ll}++[,.]?+\s(?! {0,2}[:=])"
_OCTET = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_HEXTET = "[0-9A-Fa-f]{1,4}+"
# Prefixes of JSON web tokens and of access keys for well-known public services.
_API_KEY_PREFIX = "(?:(?:Bearer )?(?:AKIA|AIza|gh[opsu]_|xox[abp]-|sk[_-](?:live_|test_)?|eyJ)|Bearer )"
_API_KEY_BODY = r"[\w-]{16,}+(?:\.[\w-]{8,}+){0,2}"
_SECRET_ASSIGNMENT = r"""(?i:token|secret|passw(?:or)?d|(?:api|access|secret|private)[_-]?key)["']? {0,3}[:=] {0,3}["']?"""
# One- and two-digit country calling codes. All others have three digits.
_SHORT_CALLING_CODES = "[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]"
_COMPRESSED_IPV6 = f"[23Ff][0-9A-Fa-f]{{3}}(?::{_HEXTET}){{0,5}}:(?::{_HEXTET}){{1,6}}"
_LOCAL_PHONE = r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"

# UK and French phone numbers in national format, after the trunk prefix 0.
_NATIONAL_PHONE = r"[1-9][0-9]{1,2} [0-9]{3,4} [0-9]{4}|[17][0-9]{3} [0-9]{6}|[1-9](?:[ .][0-9]{2}){4}"
_TIMESTAMP = "(?:19|20)[0-9]{2}(?:0[1-9]|1[0-2])(?:[0-2][0-9]|3[01])(?:[01][0-9]|2[0-3])(?:[0-5][0-9]){2}"
# In caseless scripts, names are detected only by an honorific: after a common Chinese surname or before an Arabic name.
_HAN_NAME = r"[王李张張刘劉陈陳杨楊黄黃赵趙吴吳周徐孙孫马馬朱胡林郭何高]\p{IsHan}{0,2}?"
_HAN_TITLE = "先生|女士|小姐|教授|博士"
_ARABIC_TITLE = r"(?<!\p{IsArabic})(?:السيد|الدكتور|الأستاذ)ة? "
_ALPHANUMERIC = r"[\p{L}\p{N}]"


class EntityPattern(NamedTuple):
    """A regex for one ``kind`` of entity. Only ``value`` is sensitive; ``lead`` and ``tail`` are preserved."""

    kind: str
    lead: str
    value: str
    tail: str = ""

    def parts(self) -> str:
        """Return a regex that matches a full mention, with ``lead``, ``value`` and ``tail`` as capture groups."""
        return rf"\A({self.lead})({self.value})({self.tail})\z"


# The first matching pattern takes precedence. Group repetitions are bounded to keep matching linear in time.
ENTITY_PATTERNS = (
    EntityPattern(
        "email",
        "",
        rf"[\p{{L}}\p{{N}}_][\p{{L}}\p{{N}}._%+-]{{0,127}}+@(?:[\p{{L}}\p{{N}}-]{{1,63}}+\.){{1,8}}",
        f"[{_WORD_CHARACTER}&&[^0-9]]{{2,24}}+",
    ),
    EntityPattern(
        "secret",
        _SECRET_ASSIGNMENT + _API_KEY_PREFIX,
        rf"""{_API_KEY_BODY}(?![^\s"'])""",
    ),
    EntityPattern(
        "secret",
        _SECRET_ASSIGNMENT,
        r"""(?<=")[^\s"]{6,}+(?=")|(?<=')[^\s']{6,}+(?=')|(?=[\w+/=-]{0,63}[0-9])[\w+/=-]{8,}+""",
        """["']?""",
    ),
    EntityPattern("secret", _API_KEY_PREFIX, _API_KEY_BODY),
    EntityPattern(
        "secret",
        "BEGIN (?:[A-Z]{2,12} )?PRIVATE KEY-----",
        r"[A-Za-z0-9+/=\s]{16,}+",
        "-----END",
    ),
    EntityPattern(
        "iban",
        "",
        "[A-Z]{2}[0-9]{2}(?=[A-Z ]{0,6}[0-9]{3})(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?",
    ),
    EntityPattern(
        "ipv4",
        "",
        rf"(?<![0-9]\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.[0-9]{{1,3}}(?![\w@]))",
    ),
    EntityPattern("ipv6", "", f"{_HEXTET}(?::{_HEXTET}){{7}}|{_COMPRESSED_IPV6}"),
    EntityPattern("mac", "", "[0-9A-Fa-f]{2}(?::[0-9A-Fa-f]{2}){5}"),
    EntityPattern(
        "card", "", rf"(?<![0-9]\.)(?:[0-9]{{16}}|(?!{_TIMESTAMP})[0-9]{{14,19}}+)"
    ),
    EntityPattern(
        "card", "", "[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5}"
    ),
    EntityPattern("national_id", "", "[0-9]{3}-[0-9]{2}-[0-9]{4}"),
    EntityPattern("phone", r"(?:\+?1[ .-]?)?", _LOCAL_PHONE),
    EntityPattern(
        "phone",
        rf"\+(?:[0-9]{{1,3}}[ .-]|{_SHORT_CALLING_CODES}|[0-9]{{1,3}})",
        r"\(?[0-9](?:[ .()-]{0,2}[0-9]){6,13}",
    ),
    EntityPattern("phone", "(?<![0-9][ .])0", f"(?:{_NATIONAL_PHONE})(?![ .][0-9])"),
    EntityPattern(NAME_KIND, "", _HAN_NAME, _HAN_TITLE),
    EntityPattern(NAME_KIND, _ARABIC_TITLE, r"[\p{IsArabic}&&\p{L}]{2,20}+"),
)
# A name's suffix is preserved because it often marks gender: Ivanov and Ivanova are the same family name.
NAME_ENTITY_PATTERN = EntityPattern(
    NAME_KIND,
    "",
    r"\P{Z}{2,}?",
    "(?iu:ова?|ева?|ина?|ск(?:ий|ая)|ος|ου|ης|sk[ia]|ova?|[aoаяαη])?",
)


def build_mention_pattern(pools: NamePools = GIVEN_NAMES) -> Column:
    """Build a regex that matches any of ``ENTITY_PATTERNS`` or a span of capitalized words that may be a person's name.

    A mid-sentence span includes the preceding space.
    """
    any_entity = (
        "(?:"
        + "|".join(
            f"(?:{pattern.lead})(?:{pattern.value})(?:{pattern.tail})"
            for pattern in ENTITY_PATTERNS
        )
        + f"){_END}"
    )
    name_span = build_span_pattern(pools, any_entity) + _END
    mid_sentence = rf" (?=\p{{Lu}})(?<=[\p{{Ll}},;] )(?!{any_entity}){name_span}"
    return F.lit(
        rf"{mid_sentence}|(?:{_START}|(?=[+(]))(?!{_PLAIN_WORD})(?:{any_entity}|{name_span})"
    )


def extract_alphanumerics(text: Column) -> Column:
    """Return the letters and digits of ``text`` as an array of characters."""
    return F.regexp_extract_all(text, F.lit(_ALPHANUMERIC), 0)


def extract_separators(text: Column) -> Column:
    """Return the substrings before, between and after the alphanumeric characters of ``text``."""
    return F.split(text, _ALPHANUMERIC)


def luhn_check_digit(digits: Column) -> Column:
    """Compute the Luhn check digit that completes a card number."""

    def weight_digit(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (2 - index % 2)
        return product - F.when(product > 9, 9).otherwise(0)

    total = F.aggregate(
        F.transform(F.reverse(extract_alphanumerics(digits)), weight_digit),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.pmod(-total, 10).cast("string")


def iban_check_digits(country: Column, account: Column) -> Column:
    """Compute the two mod-97 check digits of an IBAN."""
    values = F.transform(
        extract_alphanumerics(F.concat(account, country, F.lit("00"))),
        lambda x: F.conv(x, 36, 10).cast("int"),
    )
    remainder = F.aggregate(
        values,
        F.lit(0),
        lambda acc, x: (acc * F.when(x > 9, 100).otherwise(10) + x) % 97,
    )
    return F.lpad((98 - remainder).cast("string"), 2, "0")


def has_valid_checksum(kind: Column, value: Column) -> Column:
    """Return whether a card number or IBAN has valid check digits. 16-digit card numbers pass even if mistyped."""
    passes_luhn = luhn_check_digit(F.left(value, F.length(value) - 1)) == F.right(
        value, F.lit(1)
    )
    is_iban = iban_check_digits(
        value.substr(1, 2), F.substr(value, F.lit(5))
    ) == value.substr(3, 2)
    is_card = (F.array_size(extract_alphanumerics(value)) == 16) | passes_luhn
    return F.when(kind == "card", is_card).when(kind == "iban", is_iban).otherwise(True)


def fields(mention: Column, pattern: EntityPattern) -> Column:
    """Parse a mention into a struct with the fields of ``EntityPattern``."""
    parts = [F.regexp_extract(mention, pattern.parts(), group) for group in (1, 2, 3)]
    return F.struct(
        *[
            part.alias(name)
            for name, part in zip(EntityPattern._fields, [F.lit(pattern.kind), *parts])
        ]
    )


def parse_mention(mention: Column) -> Column:
    """Parse a mention into ``fields`` using the first matching entity pattern. Return null for a name span."""
    return F.coalesce(
        *[
            F.when(mention.rlike(pattern.parts()), fields(mention, pattern))
            for pattern in ENTITY_PATTERNS
        ]
    )
