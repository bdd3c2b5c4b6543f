"""Generate labelled sentences for training the PII detector when no annotated corpus is available.

All data is synthetic and template-based: PII in many formats, and hard negatives such as order numbers,
versions, amounts and titles, each with and without preceding context keywords.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from random import Random
from string import ascii_uppercase, digits

from realyield.llm.personal_data_patterns import (
    CONTEXT_KEYWORDS,
    GIVEN_NAMES,
    NON_PERSON_WORDS,
    NON_PII_KEYWORDS,
    TITLES,
    UNITS,
    WORDS_BEFORE_AT,
)

# In a template, # is a digit, N a digit from 2 to 8, O an octet, X a capital, H a hex digit, D a day or month,
# Y a year, ~ a word, ^ a capitalised word, G a given name, R a role or place and P a word like "us". Text in
# braces is literal.
_UNAMBIGUOUS_TEMPLATES = {
    "email": [
        "~ [at] ~ [dot] com",
        "~.~(at)~.de",
        "~ at ~ dot org",
        "~## @ ~.net",
        "~ {AT} ~ {DOT} fr",
        "~[at]~.~",
    ],
    "ip": [
        "O.O.O.O",
        "O[.]O[.]O[.]O",
        "O.O.O[.]O",
        "2001:db8::HHHH:HHH",
        "2001:HHH:HHHH:H:HHHH:HH:HHHH:HHHH",
    ],
    "card": [
        *(
            separator.join(["N###", "####", "####", "####"])
            for separator in ("", " ", "-", ".")
        ),
        "37## ###### #####",
    ],
    "phone": [
        "(N##) N##-####",
        "N##-N##-####",
        "N##.N##.####",
        "0N ## ## ## ##",
        "0N#/#######",
        "+N# ### ####",
    ],
    "identity": ["N#N-N#-N###"],
    "account": [
        "{DE}## #### #### #### #### ##",
        "{ES}######################",
        "{GB}## XXXX #### #### #### ##",
    ],
    "address": [
        "N## ^ {Street}",
        "N# ^ ^ {Avenue}",
        "N ^ {Road}",
        "N# rue ^",
        "{Calle} ^ N#",
        "^straße N#",
    ]
    + ["N##X ^ {St}", "N# rue de la ^", "{Avenida} ^ N###", "^ {Straße} N"],
    "name": ["G ^", "G ^ ^", "G X. ^", "G ^-^", "G de ^"],
}
_CONTEXT_DEPENDENT_TEMPLATES = {
    "email": ["~ at ~.com"],
    "phone": ["N#########", "N##-####", "N## ### ###", "N## ### ####"],
    "identity": ["N########", "N## ## ####", "X########", "########X"],
    "birthday": [
        "D/D/Y",
        "D.D.Y",
        "Y-D-D",
        "D/D/##",
        "^ D, Y",
        "^. Nth Y",
        "D ^ Y",
        "N. ^ Y",
        "D de ~ de Y",
    ],
    "name": ["^ ^", "^ ^ ^", "^ X. ^", "^ van ^", "^ ^-^"],
}
# Values that are not PII even when they follow a context keyword for the kind.
_NEGATIVE_IN_CONTEXT_TEMPLATES = {
    "email": ["P at ~.com", "P at ~.~.org"],
    "name": ["R", "^ R", "R ^", "R R", "G ^ R"],
}
_HARD_NEGATIVE_TEMPLATES = [
    *(
        template
        for templates in _CONTEXT_DEPENDENT_TEMPLATES.values()
        for template in templates
    ),
    *[
        "~ at ~.~",
        "N.#.##.9##",
        "N.#.#.#.#",
        "D:D:D",
        "add::~",
        "N#####",
        "N######",
        "Y-Y",
        "Y Y Y",
        "N##.####",
    ],
    *[
        "N###############",
        "N###-####-####-####",
        "978-#-###-#####-#",
        "N############",
        "N#.###.###",
        "## ## ## ##",
    ],
    *[
        "XX##XXXX########",
        "^ N#",
        "N## ^",
        "Y ^ ^",
        "^ Y",
        "N#.######",
        "N###-N###",
        "^ ^ ^ ^",
    ],
]
_CONNECTORS = ["", "", "", ":", ".", " is", " number", " on", " me on", " no."]


def _random_word(rng: Random) -> str:
    syllables = (
        rng.choice("bcdfghklmnprstvwz") + rng.choice("aeiou")
        for _ in range(rng.randint(1, 6))
    )
    return "".join(syllables)


def _fill_template(template: str, rng: Random) -> str:
    generators = {
        "#": lambda: rng.choice(digits),
        "N": lambda: rng.choice("2345678"),
        "O": lambda: str(rng.randint(1, 255)),
        "X": lambda: rng.choice(ascii_uppercase),
        "H": lambda: rng.choice(digits + "abcdef"),
        "D": lambda: f"{rng.randint(1, 12):02}",
        "Y": lambda: str(rng.randint(1930, 2029)),
        "G": lambda: rng.choice(GIVEN_NAMES),
        "R": lambda: rng.choice(NON_PERSON_WORDS),
        "P": lambda: rng.choice(WORDS_BEFORE_AT),
        "~": lambda: _random_word(rng),
        "^": lambda: _random_word(rng).capitalize(),
    }
    return re.sub(
        r"\{(.*?)\}|[#NOXHDYGRP~^]",
        lambda match: match[1] or generators[match[0]](),
        template,
    )


def _with_checksum(kind: str | None, value: str) -> str:
    """Set valid check digits on cards (Luhn) and accounts (IBAN), and an invalid one on card-like negatives."""
    if kind == "card" or kind is None and re.fullmatch(r"[\d-]{13,}", value):
        payload = [int(digit) for digit in re.findall(r"\d", value)[-2::-1]]
        checksum = -sum(
            sum(divmod(digit * (2 - i % 2), 10)) for i, digit in enumerate(payload)
        )
        return value[:-1] + str((checksum if kind else checksum + 1) % 10)
    if kind == "account":
        number = "".join(
            str(int(character, 36))
            for character in value[4:].replace(" ", "") + value[:2] + "00"
        )
        return f"{value[:2]}{98 - int(number) % 97:02}{value[4:]}"
    return value


def _sample_case(rng: Random) -> tuple[str | None, str, str, str]:
    """Sample a kind (None for a negative example), a template, and the words before and after it."""
    draw = rng.random()
    if draw < 0.4:
        templates = (
            _UNAMBIGUOUS_TEMPLATES if draw < 0.25 else _CONTEXT_DEPENDENT_TEMPLATES
        )
        kind = rng.choice(list(templates))
        context = (
            rng.choice(CONTEXT_KEYWORDS[kind]) + rng.choice(_CONNECTORS)
            if draw >= 0.15
            else ""
        )
        return kind, rng.choice(templates[kind]), context, ""
    if draw < 0.42:
        return "name", "^", rng.choice(TITLES) + rng.choice(["", "."]), ""
    if draw < 0.47:
        kind = rng.choice(["ip", "phone", "identity"])
        return (
            None,
            _UNAMBIGUOUS_TEMPLATES[kind][kind == "phone"],
            rng.choice(NON_PII_KEYWORDS),
            "",
        )
    if draw < 0.53:
        kind = rng.choice(list(_NEGATIVE_IN_CONTEXT_TEMPLATES))
        return (
            None,
            rng.choice(_NEGATIVE_IN_CONTEXT_TEMPLATES[kind]),
            rng.choice([*CONTEXT_KEYWORDS[kind], *[""] * 5]),
            "",
        )
    context = (
        rng.choice(NON_PII_KEYWORDS) + rng.choice(_CONNECTORS[:-2])
        if draw < 0.65
        else ""
    )
    return (
        None,
        rng.choice(_HARD_NEGATIVE_TEMPLATES),
        context,
        f" {rng.choice(UNITS)}" if draw > 0.92 else "",
    )


def generate_labelled_sentences(count: int, seed: int = 0) -> Iterator[dict]:
    """Yield `count` records, each with a ``text`` and the ``spans`` of PII in it."""
    rng = Random(seed)
    for _ in range(count):
        kind, template, context, unit = _sample_case(rng)
        prefix_words = [
            _random_word(rng) for _ in range(rng.randint(0, 4))
        ] + rng.choice([context, context.capitalize()]).split()
        prefix = "".join(f"{word} " for word in prefix_words)
        value = _with_checksum(kind, _fill_template(template, rng))
        suffix = unit + rng.choice(
            [
                "",
                ".",
                f", {_random_word(rng)}",
                f" {_random_word(rng)} {_random_word(rng)}.",
            ]
        )
        spans = (
            [{"start": len(prefix), "end": len(prefix) + len(value), "kind": kind}]
            if kind
            else []
        )
        yield {"text": prefix + value + suffix, "spans": spans}
