"""PII detection patterns: high-precision rules, high-recall candidate patterns, and candidate feature extraction.

The patterns use possessive quantifiers and lookbehinds so that arbitrarily long runs match in linear time without
overflowing the stack.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from realyield.llm.columns import total
from realyield.llm.spans import Rule


def _count_chars(value: Column, char_class: str) -> Column:
    return F.length(F.regexp_replace(value, f"[^{char_class}]+", ""))


def _passes_luhn(value: Column) -> Column:
    digits = F.split(F.reverse(F.regexp_replace(value, "[^0-9]+", "")), "").cast(
        "array<int>"
    )
    doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    return (
        total(
            F.transform(
                digits,
                lambda digit, i: F.when(i % 2 == 1, doubled[digit]).otherwise(digit),
            )
        )
        % 10
        == 0
    )


def _is_valid_mod_97(value: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        return F.concat(remainder.cast("string"), F.conv(char, 36, 10)).cast("int") % 97

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _has_valid_octets(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\[?\.\]?"),
        lambda octet: octet.rlike("^0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})$"),
    )


def _regex_validator(pattern: str) -> Callable[[Column], Column]:
    return lambda value: value.rlike(pattern)


def _starts_with_given_name(value: Column) -> Column:
    return value.rlike(rf"^(?:{'|'.join(GIVEN_NAMES)})[ -]")


RULES = (
    Rule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    Rule("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _has_valid_octets),
    Rule(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        lambda value: _count_chars(value, "0-9").between(14, 19) & _passes_luhn(value),
    ),
    Rule(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: _count_chars(value, "0-9").between(10, 15),
    ),
)

# Titles and salutations in English, German, French and Spanish. A single capitalized word after one is treated as a name.
TITLES = """
    mr mrs ms miss dr prof professor dear hi hello herr frau liebe lieber monsieur madame mme señor señora sr sra
""".split()
# Context keywords for each PII kind, then keywords and unit suffixes that indicate a false positive.
CONTEXT_KEYWORDS = {
    "email": "email mail contact write reach kontakt courriel correo".split(),
    "ip": "ip host server client from address adresse servidor".split(),
    "card": "card visa mastercard amex credit kreditkarte carte tarjeta".split(),
    "phone": "phone tel call text mobile cell fax telefon handy téléphone portable teléfono móvil".split(),
    "identity": "ssn security passport taxpayer license licence ausweis reisepass passeport dni pasaporte".split(),
    "account": "iban account transfer konto compte cuenta".split(),
    "birthday": "born birth birthday dob geboren geburtsdatum naissance né née nacimiento nació".split(),
    "address": "lives live address resides deliver wohnt adresse habite vive dirección".split(),
    "name": [
        *TITLES,
        *"name named signed patient applicant employee tenant regards sincerely nom nombre".split(),
    ],
}
NON_PII_KEYWORDS = """
    version release build section chapter order invoice ticket serial isbn sku tracking total price timestamp
    published updated bestellung rechnung commande facture pedido factura
""".split()
UNITS = "usd eur dollars euros people units items bytes kg km miles views".split()

# Common given names from several regions.
GIVEN_NAMES = """
    Ahmed Aisha Alejandro Alex Ali Alice Amanda Amy Ana Andrea Andreas Andrew Anna Anne Anthony Antonio Barbara Ben
    Brian Camille Carlos Carmen Catherine Charles Charlotte Chris Christian Claire Claudia Daniel David Diego Elena
    Elizabeth Emily Emma Eric Fatima Francisco Frank George Giovanni Hannah Hans Helen Hiroshi Isabel Ivan Jack James
    Jane Jason Javier Jean Jennifer Jessica John Jorge Jose José Joseph Juan Julia Julie Karen Kevin Klaus Laura Linda
    Lisa Lucas Lucía Luis Manuel Marco Margaret Maria María Marie Mark Martin Mary Matthew Michael Michelle Miguel
    Mohammed Nancy Natalia Nicolas Nicole Olga Oliver Olivia Omar Pablo Patricia Paul Pedro Peter Pierre Priya Rachel
    Rahul Rebecca Richard Robert Ryan Sabine Samuel Sandra Sara Sarah Sofia Sophie Stefan Stephen Steven Susan Thomas
    Tom Wei William Wolfgang Yuki
""".split()
# Words that mark a capitalized phrase as a role, organization or place, then words that often precede a non-email "at".
NON_PERSON_WORDS = """
    All Avenue Bank Care Center Colleague Colleagues College Committee Company Customer Customers Department Director
    Editor Everyone Foundation Friend Friends Group Hospital Institute Madam Manager Member Members Office Officer
    Park Portal Reader Readers Road School Service Services Sir Sirs Staff Street Support Team There University User
    World
""".split()
WORDS_BEFORE_AT = "available found her here him it look me more now online out them today up us".split()


@dataclass(frozen=True)
class CandidatePattern:
    """A high-recall regex for one PII kind, with a validator for the checksum or typical format of a match."""

    kind: str
    pattern: str
    is_well_formed: Callable[[Column], Column]


_AT = r"(?: ?@ ?| ?[\[(](?i:at)[\])] ?| (?:at|AT) )"
_DOT = r"(?:\.| ?[\[(](?i:dot)[\])] ?| (?:dot|DOT) )"
# Letters of the Latin, Greek and Cyrillic alphabets, digits and the underscore.
_LETTERS = r"\w\x{C0}-\x{4FF}"
_CAPITALIZED_WORD = r"\p{Lu}\p{Ll}{1,30}+"
_NAME = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}{1,30}+(?:-?\p{Lu}\p{Ll}{1,30}+)?"
_SURNAMES = (
    rf"(?: \p{{Lu}}\.)?(?: (?:(?:van|von|der|de|del|la|di) ){{0,2}}{_NAME}){{1,2}}"
)
_WORD_START = r"(?=\p{Lu})(?<!\p{L})"
_DAY = r"\d{1,2}(?:st|nd|rd|th|er|\.)?"
_STREET_PREFIXES = "Calle|Avenida|Plaza|Via"
_STREET_SUFFIXES = (
    "Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Blvd|Way|Court|Place|Terrace"
)
CANDIDATE_PATTERNS = (
    CandidatePattern(
        "email",
        rf"(?<![{_LETTERS}.+-])[{_LETTERS}.+-]{{1,64}}+"
        rf"{_AT}[{_LETTERS}-]{{1,63}}+(?:{_DOT}[{_LETTERS}-]{{1,63}}+){{1,4}}",
        _regex_validator(r"(?i)\W(?:com|org|net|edu|gov|info|de|fr|es|uk|io)$"),
    ),
    CandidatePattern(
        "ip", r"(?<![\d.])\d{1,3}(?:\[?\.\]?\d{1,3}){3}(?!\d)", _has_valid_octets
    ),
    CandidatePattern(
        "ip",
        r"(?<![\w:])\p{XDigit}{1,4}+(?::\p{XDigit}{0,4}+){2,7}(?![\w:])",
        _regex_validator(r"::\w|^(?:\w+:){7}\w"),
    ),
    CandidatePattern(
        "card",
        r"(?<!\d)(?:\d{13,19}|\d{4}([ .-])\d{4,6}(?:\1\d{4,5}){1,2})(?!\d)",
        _passes_luhn,
    ),
    CandidatePattern(
        "phone",
        r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{2,4}[ ./-]?)\d{2,4}(?:[ .-]?\d{2,4}){1,3}(?!\d)",
        _regex_validator(r"^[+(0]|^\d{3}[.-]\d{3}[.-]\d{4}$"),
    ),
    CandidatePattern(
        "identity",
        r"(?<!\w)(?:\d{3}[ -]?\d{2}[ -]?\d{4}|[A-Z]{1,2}\d{7,8}|\d{8}[A-Z])(?!\w)",
        _regex_validator(r"^(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}$"),
    ),
    CandidatePattern(
        "account",
        r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){2,7}(?: ?\d{1,3})?(?!\w)",
        _is_valid_mod_97,
    ),
    CandidatePattern(
        "birthday",
        r"(?=[\dA-Z])(?<!\w)(?:\d{1,2}[./-]\d{1,2}[./-](?:\d\d){1,2}|\d{4}-\d{2}-\d{2}"
        rf"|(?:{_CAPITALIZED_WORD}\.? {_DAY}|{_DAY} (?:of |de )?\p{{L}}{{3,10}}+\.?(?: de)?),? \d{{4}})(?!\d)",
        _regex_validator(r"(?:19|20)\d\d"),
    ),
    CandidatePattern(
        "address",
        rf"(?=[\p{{Lu}}\d])(?<![\p{{L}}\d])(?:\d{{1,5}}[A-Z]? (?:(?:rue|avenue) (?:\p{{Ll}}{{2,3}} ){{0,2}})?"
        rf"{_CAPITALIZED_WORD}(?: {_CAPITALIZED_WORD}){{0,2}}|(?:(?:{_STREET_PREFIXES}) )?{_CAPITALIZED_WORD}(?: Straße)? \d{{1,4}}(?!\w))",
        _regex_validator(
            rf" (?:{_STREET_SUFFIXES})$| (?:rue|avenue) |^(?:{_STREET_PREFIXES}) |(?:[Ss]traße|weg|platz|allee) "
        ),
    ),
    CandidatePattern(
        "name",
        rf"{_WORD_START}(?={_NAME} )(?!(?i:{'|'.join(CONTEXT_KEYWORDS['name'])}) ){_NAME}{_SURNAMES}",
        _starts_with_given_name,
    ),
    CandidatePattern(
        "name",
        rf"{_WORD_START}(?:(?={_NAME}{_SURNAMES})(?:{'|'.join(GIVEN_NAMES)}){_SURNAMES}"
        rf"|(?<=\b(?i:{'|'.join(TITLES)})\.? )(?!(?i:{'|'.join(TITLES)})\b)(?>{_NAME})(?!{_SURNAMES}))",
        _starts_with_given_name,
    ),
)
KINDS = tuple(CONTEXT_KEYWORDS)


def _has_preceding_keyword(
    left_context: Column, keywords: list[str], max_words_between: int
) -> Column:
    separator = r"[^\p{L}\d]"
    return left_context.rlike(
        rf"(?iu)(?<!\p{{L}})(?:{'|'.join(keywords)})(?:{separator}++\p{{L}}++){{0,{max_words_between}}}{separator}*+\z"
    )


def features(match: Column, candidate_pattern: CandidatePattern) -> Column:
    """Build the tree classifier's feature vector for a `candidate_pattern` match: one-hot kind, format and context."""
    value = match["value"]
    left_context = match["before"]
    right_context = match["after"]
    kind_features = [F.lit(candidate_pattern.kind == kind) for kind in KINDS]
    format_features = [
        candidate_pattern.is_well_formed(value),
        F.length(value),
        *(
            _count_chars(value, char_class)
            for char_class in ("0-9", " ", ".", "-", r"(\[")
        ),
        value.rlike("(?i)@| dot "),
        value.rlike(
            rf"\b(?:{'|'.join(NON_PERSON_WORDS)})\b|^(?:{'|'.join(WORDS_BEFORE_AT)}) at "
        ),
    ]
    context_features = [
        _has_preceding_keyword(
            left_context, CONTEXT_KEYWORDS[candidate_pattern.kind], 0
        ),
        _has_preceding_keyword(
            left_context, CONTEXT_KEYWORDS[candidate_pattern.kind], 2
        ),
        _has_preceding_keyword(left_context, NON_PII_KEYWORDS, 1),
        left_context.rlike(r"(?:[$€£#/=]|\d[.,:-])\z"),
        right_context.rlike(r"^[.,:/-]?\w"),
        right_context.rlike(rf"(?i)^ ?(?:[%€]|(?:{'|'.join(UNITS)})\b)"),
    ]
    return F.array(
        *(
            feature.cast("double")
            for feature in (*kind_features, *format_features, *context_features)
        )
    )
