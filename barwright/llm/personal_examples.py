"""Generate annotated training examples by inserting synthetic PII into unlabelled corpus text."""

import random
import string
from collections.abc import Sequence

from barwright.llm.mentions import CUES

Span = tuple[str, int, int]
Fragment = list[tuple[str, str | None]]

# Hard negatives: phrases with capitals, numbers or cue words but no PII.
NEGATIVE_TEMPLATES = (
    "in {Word} {Word}",
    "the {Word} {Word} {Word}",
    "at {Word}",
    "{word}. {Word} {Word}",
    "{word}\n{Word}",
    "{word}\n{Word} {Word}",
    "{word} | {Word} | {Word}",
    "{word}: {Word}",
    "plan {Letter}",
    "{Letter}. {Word}",
    "{word}. {Letter}.\n{Word}",
    "{word} | {year}{year}",
    "{word}, {year}-{year}",
    "{word} = {word}{digit}",
    "the {WORD} {Word}",
    "in {year}",
    "version {digit}.{digit}",
    "about {year}{year} units",
    "model {WORD}-{year}",
    "the {word}{digit} file",
    "call {word}_{word}",
    "the key {Word}",
    "a token {WORD}",
    "account {Word}",
    "account {year}",
    "key {digit}",
    "signed {year}",
    "the name. {Word}",
    "a secret. {Word}",
    "{cue} {word}",
    "{cue} is {word}",
    "{cue}, {word}",
)
# Only these mark an ordinary word as a value: "password: tulip", but not "the password is wrong".
ASSIGNMENT_SEPARATORS = (": ", "=", ' = "')


def generate_synthetic_examples(
    passages: Sequence[str], n_examples: int
) -> list[tuple[str, list[Span]]]:
    """Generate ``n_examples`` texts with their PII spans, deterministically for the given passages.

    Each synthetic value appears once with a cue and may repeat without one. Non-PII capitalised
    words and numbers also repeat, so only the skip edges can distinguish the two cases.
    """
    chance = random.Random(0)
    return [_generate_example(chance, passages, index) for index in range(n_examples)]


def _generate_example(
    chance: random.Random, passages: Sequence[str], index: int
) -> tuple[str, list[Span]]:
    passage = passages[index] if index < len(passages) else _generate_filler(chance)
    fragments: list[Fragment] = [[(word, None)] for word in passage.split(" ")]
    insertions = [
        [(_generate_negative(chance), None)] for _ in range(5)
    ] * chance.choice((1, 1, 2, 6))
    for _ in range(chance.choice((0, 1, 2))):
        insertions += chance.choice(
            (
                _generate_name_fragments,
                _generate_name_fragments,
                _generate_secret_fragments,
                _generate_account_fragments,
            )
        )(chance)
    if index % 10 == 0:
        uppercase_text = " ".join(_random_word(chance).upper() for _ in range(6))
        insertions += [[(uppercase_text, None)]] * 4 + [
            [(f"{_random_word(chance).title()} " * 12, None)]
        ]
    for insertion in insertions:
        suffix = chance.choice(
            (f" {_random_word(chance)}", f" {_random_word(chance)}", ",", ".")
        )
        fragments.insert(
            chance.randint(0, len(fragments)), [*insertion, (suffix, None)]
        )
    text, spans = "", []
    for fragment in fragments:
        for part, kind in fragment:
            if kind:
                spans.append((kind, len(text), len(text) + len(part)))
            text += part
        text += " "
    return text, spans


def _random_word(chance: random.Random) -> str:
    syllables = range(chance.randint(1, 4))
    return "".join(
        chance.choice("bdfghklmprtvz") + chance.choice("aeiou") for _ in syllables
    )


def _random_string(
    chance: random.Random, alphabet: str, min_length: int, max_length: int
) -> str:
    return "".join(chance.choices(alphabet, k=chance.randint(min_length, max_length)))


def _generate_filler(chance: random.Random) -> str:
    sentences = (
        " ".join(_random_word(chance) for _ in range(chance.randint(3, 12)))
        for _ in range(6)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def _generate_negative(chance: random.Random) -> str:
    factories = {
        "word": lambda: _random_word(chance),
        "Word": lambda: _random_word(chance).title(),
        "WORD": lambda: _random_word(chance).upper(),
        "cue": lambda: chance.choice(chance.choice(list(CUES.values()))),
        "Letter": lambda: chance.choice(string.ascii_uppercase),
        "year": lambda: str(chance.randint(1900, 2030)),
        "digit": lambda: str(chance.randint(0, 9)),
        None: str,
    }
    parts = string.Formatter().parse(chance.choice(NEGATIVE_TEMPLATES))
    return "".join(literal + factories[field]() for literal, field, _, _ in parts)


def _generate_name_fragments(chance: random.Random) -> list[Fragment]:
    names = [
        _random_word(chance).title() + _random_word(chance)
        for _ in range(chance.choice((1, 2, 2, 2, 3)))
    ]
    if len(names) == 3 and chance.random() < 0.5:
        names[1] = f"{names[1][0]}."
    cue_kind, separators = chance.choice(
        (
            ("title", (". ", " ")),
            ("greeting", (" ", ", ", ",\n")),
            ("naming", (": ", " is ")),
        )
    )
    separator = chance.choice(separators)
    if separator in ASSIGNMENT_SEPARATORS and chance.random() < 0.4:
        names = [name.lower() for name in names if not name.endswith(".")]
    full_name = " ".join(names)
    variants = (
        full_name,
        full_name,
        names[0],
        names[-1],
        names[-1],
        names[-1].upper(),
        names[-1].lower(),
    )
    prefixes = ("", "", f"{_random_word(chance)}. ", "\n")
    repeats = [
        [(chance.choice(prefixes), None), (chance.choice(variants), "name")]
        for _ in range(chance.choice((0, 1, 2, 5)))
    ]
    return [
        [(chance.choice(CUES[cue_kind]) + separator, None), (full_name, "name")],
        *repeats,
    ]


def _generate_cued_fragments(
    chance: random.Random, kind: str, value: str
) -> list[Fragment]:
    separators = (
        ASSIGNMENT_SEPARATORS
        if value.isalpha()
        else (*ASSIGNMENT_SEPARATORS, " is ", " ")
    )
    cue = chance.choice(CUES[kind]) + chance.choice(separators)
    return [
        [(cue, None), (value, kind)],
        *[[(value, kind)]] * chance.choice((0, 0, 1, 3)),
    ]


def _generate_secret_fragments(chance: random.Random) -> list[Fragment]:
    values = (
        _random_string(chance, string.hexdigits.lower(), 32, 40),
        _random_string(chance, string.ascii_letters + string.digits * 2, 24, 48) + "7",
        _random_string(chance, string.ascii_uppercase + string.digits, 15, 39) + "7",
        _random_word(chance) + _random_string(chance, string.digits, 1, 4),
        _random_word(chance) + _random_word(chance),
    )
    return _generate_cued_fragments(chance, "secret", chance.choice(values))


def _generate_account_fragments(chance: random.Random) -> list[Fragment]:
    digits = _random_string(chance, string.digits, 7, 12)
    values = (
        digits,
        f"{digits[:3]}-{digits[3:5]}-{digits[5:]}",
        _random_string(chance, string.ascii_uppercase, 1, 2) + digits,
        f"{_random_word(chance)}_{_random_word(chance)}",
        _random_word(chance) + _random_word(chance),
    )
    return _generate_cued_fragments(chance, "account", chance.choice(values))
