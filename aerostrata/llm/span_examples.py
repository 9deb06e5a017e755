"""Synthetic sentences with labelled PII, used to train the default span model.

Template placeholders: ``#`` is a digit, ``^`` an uppercase letter, ``~`` a pseudo-word, ``%`` an
integer up to 255, ``&`` a lowercase hex digit and ``?`` an uppercase one. No real personal data is
used.
"""

import random
import string

from aerostrata.llm.span_features import passes_luhn
from aerostrata.llm.span_model import Entity

_TITLES = ("Mr", "Mrs", "Ms", "Dr", "Prof", "Herr", "Frau", "Mme", "Sr", "Sra")

# For each entity kind: the cue words that may precede it, and its value templates.
_ENTITY_TEMPLATES = {
    "email": (
        ("", "", "", "email:", "contact", "write to"),
        (
            "~@~.com",
            "~.~@~.org",
            "~.##@~#.~.com",
            "~_~@~.~",
            "^~.^~@~.de",
            "~ [at] ~ [dot] com",
        ),
    ),
    "ip": (
        ("", "", "host", "IP:", "from"),
        (
            "%.%.%.%",
            "%.%.%.%",
            "2001:db8:&&&&:&&&&:&&&&:&&&&:&&&&:&&&&",
            "fe80::&&&&:&&&&:&&&&",
        ),
    ),
    "card": (
        ("", "", "card", "Visa:", "paid with"),
        (
            "################",
            "#### #### #### ####",
            "####-####-####-####",
            "#### ###### #####",
        ),
    ),
    "phone": (
        ("", "", "", "call", "phone:", "Tel.", "fax"),
        (
            "+# (###) ###-####",
            "+## ## #### ####",
            "+## ### #######",
            "+###########",
            "+#-###-###-####",
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
        ),
    ),
    "account": (
        ("", "", "account", "IBAN:"),
        (
            "#" * 16,
            "#### #### #### ####",
            "^^" + "#" * 20,
            "^^## #### #### #### #### ##",
        ),
    ),
    "ssn": (("", "SSN:", "social security number"), ("###-##-####",)),
    "address": (
        ("", "at", "address:", "lives at"),
        (
            "## ^~ Street",
            "### ^~ Avenue",
            "#### ^~ ^~ Road",
            "# ^~ Lane",
            "### ^~ Drive",
        ),
    ),
    "name": ((*_TITLES, *(f"{title}." for title in _TITLES)), ("^~", "^~ ^~", "^~ ^~")),
}
# Hard negatives: strings that resemble PII but are not.
_HARD_NEGATIVE_TEMPLATES = (
    *(
        "#",
        "##",
        "###",
        "####",
        "#####",
        "######",
        "########",
        "#.#",
        "#.#.",
        "##.##",
        "#,###",
    ),
    *(
        "####-##-##",
        "##/##/####",
        "##.##.####",
        "##:##",
        "##:##:##",
        "####-####",
        "(####)",
    ),
    *(
        "version #.#.#",
        "Version #.#",
        "^^ ^^-^^ #.#",
        "+##",
        "## ## ##",
        "#### #### ####",
    ),
    *(
        "3##.%.4##.%",
        "#.#.#.#.#",
        "## ^~",
        "# ^~ ^~",
        "^~ ^~",
        "@~",
        "ISBN 978-#-###-#####-#",
    ),
    *(
        '~ = "' + "&" * 40 + '"',
        "&" * 32,
        "~.com/~",
        "~_#",
        "$ ###.##",
        "page ##",
        "^##",
    ),
    *(
        "~-~",
        "^~-~-~",
        "~/~",
        "~.~",
        "~_~",
        "~:~",
        "~'s",
        "^~^~^~",
        "^.^.",
        "https://~.~/~/~-~",
    ),
    *(
        "~(~, ~)",
        "<~>~</~>",
        "[~]",
        "~ ~ ~ ~ ~ ~ ~ ~",
        "^~ ^~ ^~ ^~ ^~",
        "^^^ ^^ ^^^^ ^^^",
    ),
    *('^^^ = "' + "?" * 40 + '"', "?" * 12),
)
_SYLLABLES = (
    "an",
    "ber",
    "ch",
    "do",
    "el",
    "fi",
    "ga",
    "ho",
    "in",
    "ju",
    "lo",
    "mé",
    "ñ",
    "st",
)
_COMMON_WORDS = (
    "the",
    "of",
    "and",
    "to",
    "in",
    "is",
    "at",
    "from",
    "with",
    "de",
    "la",
    "und",
)
_ENDINGS = ("",) * 14 + (",", ",", ".", ".", ";", " |", ")")
_PUNCTUATION = f"{string.punctuation}«»—…©"


def generate_synthetic_examples(
    count: int, seed: int = 0
) -> list[tuple[str, list[Entity]]]:
    """Return ``count`` short labelled texts that mix entities, hard negatives and filler words."""
    rng = random.Random(seed)
    examples = []
    for _ in range(count):
        text, entities = _random_filler(rng), []
        for _ in range(rng.randint(1, 2)):
            if rng.random() < 0.4:
                text += _fill_template(rng.choice(_HARD_NEGATIVE_TEMPLATES), rng)
            else:
                kind = rng.choice(list(_ENTITY_TEMPLATES))
                cues, templates = _ENTITY_TEMPLATES[kind]
                text += f"{rng.choice(cues)} ".lstrip()
                value = _generate_value(kind, rng.choice(templates), rng)
                entities.append(Entity(kind, len(text), len(text) + len(value)))
                text += value + ("," if kind == "name" and rng.random() < 0.5 else "")
            text += f"{_random_ending(rng)} {_random_filler(rng)}"
        examples.append((text.rstrip(), entities))
    return examples


def _random_filler(rng: random.Random) -> str:
    templates = [
        rng.choice(("~", "~", "^~", "^^^", rng.choice(_COMMON_WORDS))) for _ in range(3)
    ]
    words = [
        _fill_template(template, rng) + _random_ending(rng) for template in templates
    ]
    return "".join(f"{word} " for word in words[: rng.choice((0, 1, 2, 2, 3, 3))])


def _random_ending(rng: random.Random) -> str:
    """Return a word suffix: usually empty or a common delimiter, sometimes a run of any symbol."""
    if rng.random() < 0.15:
        return rng.choice(("", "", " ")) + rng.choice(_PUNCTUATION) * rng.choice(
            (1, 2, 3, 3, 9)
        )
    return rng.choice(_ENDINGS)


def _generate_value(kind: str, template: str, rng: random.Random) -> str:
    """Fill a template, retrying until card numbers pass the Luhn check and account numbers fail."""
    while True:
        value = _fill_template(template, rng)
        is_luhn_valid = passes_luhn("".join(filter(str.isdigit, value)))
        if kind not in ("card", "account") or is_luhn_valid == (kind == "card"):
            return value


def _fill_template(template: str, rng: random.Random) -> str:
    generators = {
        "#": lambda: rng.choice(string.digits),
        "^": lambda: rng.choice(string.ascii_uppercase),
        "~": lambda: "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))),
        "%": lambda: str(rng.randrange(256)),
        "&": lambda: rng.choice("0123456789abcdef"),
        "?": lambda: rng.choice("0123456789ABCDEF"),
    }
    return "".join(
        generators[char]() if char in generators else char for char in template
    )
