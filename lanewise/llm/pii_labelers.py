"""PII type definitions: the patterns that extract candidates and the labelers that vote on them.

Patterns use possessive quantifiers and only match from the start of a character run, so that
matching takes linear time and constant stack space on any text.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanewise.llm.array_functions import let

LABELERS = ("format", "repetition", "gazetteer", "common_noun", "cue", "counter_cue")

# Gazetteers: common names, street types, and prefixes or suffixes of well-known identifiers.
_GIVEN_NAMES = (
    "Ahmed Alice Ana Andreas Anna Antonio Carlos Carmen Claire Daniel David Elizabeth Emma Fatima "
    "Hans James Jane Jean Jennifer John José Juan Julia Klaus Laura Linda Luis Maria María Marie "
    "Mary Michael Mohammed Paul Peter Pierre Priya Robert Sarah Sophie Stefan Thomas Wei William"
)
_SURNAMES = (
    "Bernard Brown Chen Davis Doe Dubois Dupont Fernández Fischer Garcia García González Johnson "
    "Jones Khan Kim Lee López Martin Martínez Meyer Miller Moreau Müller Nguyen Patel Pérez "
    "Rodríguez Schmidt Schneider Singh Smith Taylor Wang Weber Williams Wilson"
)
_COMMON_NOUNS = (
    "Agreement Association Bank City College Commons Company Corporation County Foundation Group "
    "Hospital Hotel Inc Institute Licence License Ltd Museum Policy Press School States University"
)
_STREET_TYPES = (
    "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road Square St Street Way"
)
_EMAIL_TLDS = "ca com de edu es eu fr gov info io it net nl org uk"
_CARD_ISSUER_PREFIXES = "2[2-7] 3[47] 35 4 5[1-5] 6011 62 65"
_CALLING_CODES = "1 33 34 39 44 49 52 55 61 7 81 86 91"
_IBAN_COUNTRIES = "AT BE CH DE DK ES FI FR GB IE IT LU NL NO PL PT SE"
_KEY_PREFIXES = "AIza AKIA ASIA ghp_ glpat- sk- sk_live_ xox[bp]-"

# Context cues: words indicating that the following name or number is, or is not, PII.
_TITLES = (
    "Contact Dear Dr Frau Hello Herr Hi Madame Monsieur Mr Mrs Ms Prof Señor Señora"
)
_COUNTER_CUES = (
    "build chapter checksum commit example invoice isbn item model order release revision section "
    "serial sha sku version"
)
_EMAIL_CUES = "contact correo courriel email mail mailto write"
_PHONE_CUES = "call cell fax mobile phone tel telefon teléfono téléphone"

_EMAIL_LOCAL_PART_CHAR = "[A-Za-z0-9._%+-]"


def _regex_alternation(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column, min_len: int, max_len: int) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    def validate_digits(digits: Column) -> Column:
        terms = F.transform(F.split(F.reverse(digits), ""), weight_digit)
        total = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
        return F.when(
            F.length(digits).between(min_len, max_len), total % 10 == 0
        ).otherwise(False)

    return let(_extract_digits(value), validate_digits)


def _passes_mod_97(value: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)$", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _has_valid_octets(value: Column) -> Column:
    octets = F.split(value, r"\.")
    return F.forall(
        octets, lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False))
    )


def _make_regex_labeler(pattern: str) -> Callable[[Column], Column]:
    return lambda value: F.when(value.rlike(pattern), True)


def _abstain(value: Column) -> Column:
    return F.lit(None).cast("boolean")


@dataclass(frozen=True)
class PiiType:
    """A PII type. `pattern` extracts candidates and only runs on texts that match `trigger`.

    `well_formed` returns true, false, or null to abstain. For a `base` type, a well-formed match is
    always PII regardless of the votes, and a malformed one never is.
    """

    name: str
    trigger: str
    pattern: str
    cues: str
    well_formed: Callable[[Column], Column] = _abstain
    gazetteer: str | None = None
    base: bool = False


PII_TYPES = (
    PiiType(
        "email",
        trigger="@",
        pattern=rf"(?:\G|(?<!{_EMAIL_LOCAL_PART_CHAR})){_EMAIL_LOCAL_PART_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        cues=_EMAIL_CUES,
        well_formed=lambda value: F.lit(True),
        gazetteer=rf"(?i)\.{_regex_alternation(_EMAIL_TLDS)}$",
        base=True,
    ),
    PiiType(
        "ip",
        trigger="[0-9]",
        pattern=r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        cues="address client host ip login server",
        well_formed=_has_valid_octets,
        base=True,
    ),
    PiiType(
        "card",
        trigger="[0-9]",
        pattern=r"[0-9](?:[ -]?[0-9])++",
        cues="card carte karte mastercard tarjeta visa",
        well_formed=lambda value: _passes_luhn(value, 16, 19),
        gazetteer=f"^(?=.{{16}}){_regex_alternation(_CARD_ISSUER_PREFIXES)}",
        base=True,
    ),
    PiiType(
        "phone",
        trigger="[0-9]",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        cues=_PHONE_CUES,
        well_formed=lambda value: F.length(_extract_digits(value)).between(8, 15),
        gazetteer=rf"^\+{_regex_alternation(_CALLING_CODES)}",
        base=True,
    ),
    PiiType(
        "short_card",
        trigger="[0-9]",
        pattern=r"\d(?<![\w+].)(?<!\d[ -].)(?:[ -]?\d){12,14}(?![ -]?\d|\w)",
        cues="amex card carte karte tarjeta visa",
        well_formed=lambda value: _passes_luhn(value, 13, 15),
        gazetteer=f"^{_regex_alternation(_CARD_ISSUER_PREFIXES)}",
    ),
    PiiType(
        "local_phone",
        trigger="[0-9]",
        pattern=r"[(\d](?<![\w+.-].)\d{1,4}(?:\) ?|[ .-])\d{2,8}(?:[ .-]\d{2,4}){0,3}(?![\w-])",
        cues=_PHONE_CUES,
        well_formed=lambda value: F.when(
            ~F.length(_extract_digits(value)).between(7, 12), False
        ).when(value.rlike(r"^\(?[2-9]\d\d\)?[ .-]?\d{3}[.-]\d{4}$"), True),
    ),
    PiiType(
        "national_id",
        trigger="[0-9]",
        pattern=r"\d(?<![\w-].)\d\d-\d\d-\d{4}(?![\w-])",
        cues="security social ssn taxpayer",
        well_formed=lambda value: ~value.rlike("^(?:000|666|9)|-00-|0000$"),
    ),
    PiiType(
        "iban",
        trigger="[0-9]",
        pattern=r"[A-Z](?<!\w.)[A-Z]\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        cues="account compte cuenta iban konto",
        well_formed=_passes_mod_97,
        gazetteer=f"^{_regex_alternation(_IBAN_COUNTRIES)}",
    ),
    PiiType(
        "birth_date",
        trigger="[0-9]",
        pattern=r"\d(?<![\w.].)(?:\d{3}-\d\d-\d\d|\d?[./]\d\d?[./]\d{4})(?!\w)",
        cues="birth birthday born dob geboren nacido naissance",
    ),
    PiiType(
        "address",
        trigger="[0-9]",
        pattern=r"\d(?<![\w.-].)\d{0,4}(?: \p{Lu}\p{Ll}++){2,4}",
        cues="address adresse dirección live lives resides",
        gazetteer=f" {_regex_alternation(_STREET_TYPES)}(?: |$)",
    ),
    PiiType(
        "credential",
        trigger="[0-9]",
        pattern=r"(?<![\w-])(?=[\w-]{12})(?=[A-Za-z_-]*+\d)(?=[\d_-]*+[A-Za-z])[\w-]++",
        cues="apikey bearer key passwd password pwd secret token",
        well_formed=_make_regex_labeler(r"^(?:[A-Z0-9]{20}|[a-z]{2,5}[_-][\w-]{20,})$"),
        gazetteer=f"^{_regex_alternation(_KEY_PREFIXES)}",
    ),
    PiiType(
        "spelled_email",
        trigger=r"at[\])]",
        pattern=(
            rf"(?<!{_EMAIL_LOCAL_PART_CHAR}){_EMAIL_LOCAL_PART_CHAR}++ ?[\[(]at[\])] ?"
            r"[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)++"
        ),
        cues=_EMAIL_CUES,
        well_formed=_make_regex_labeler(r"dot[\])]"),
        gazetteer=rf"(?i)\W{_regex_alternation(_EMAIL_TLDS)}$",
    ),
    PiiType(
        "name",
        trigger=" ",
        pattern=(
            rf"\p{{Lu}}\p{{Ll}}++(?= \p{{Lu}})(?<!{_regex_alternation(_TITLES)})"
            r"(?: \p{Lu}\.)?(?: \p{Lu}\p{Ll}++){1,2}"
        ),
        cues=f"{_TITLES} author name named nom nombre patient regards signed sincerely",
        gazetteer=f"(?:^| ){_regex_alternation(_GIVEN_NAMES)} | {_regex_alternation(_SURNAMES)}$",
    ),
)


def votes(pii_type: PiiType, value: Column, context: Column) -> Column:
    """Return the vote of each of `LABELERS` on a candidate: 1 for PII, -1 against, 0 to abstain.

    Two labelers check the format of `value`, two look it up in word lists, and two check the
    preceding `context` for cues.
    """

    def is_preceded_by(words: str, max_gap_words: int) -> Column:
        gap = rf"(?:\P{{L}}++\p{{L}}++){{0,{max_gap_words}}}\P{{L}}*+$"
        return context.rlike(rf"(?iu)(?<!\p{{L}}){_regex_alternation(words)}{gap}")

    labels = {
        "format": pii_type.well_formed(value),
        "repetition": F.when(value.rlike(r"^(\w++) \1\b|^\W?(\w)(?:\W*+\2)++$"), False),
        "gazetteer": (
            _make_regex_labeler(pii_type.gazetteer) if pii_type.gazetteer else _abstain
        )(value),
        "common_noun": F.when(
            value.rlike(f"(?:^| ){_regex_alternation(_COMMON_NOUNS)}(?: |$)"), False
        ),
        "cue": F.when(is_preceded_by(pii_type.cues, 2), True),
        "counter_cue": F.when(is_preceded_by(_COUNTER_CUES, 0), False),
    }
    return F.array(
        *(F.coalesce(labels[name].cast("int") * 2 - 1, F.lit(0)) for name in LABELERS)
    )
