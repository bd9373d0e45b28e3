"""Generate training examples for PII detection from unlabelled text.

Pattern matches are labelled automatically. For PII that patterns cannot detect, synthetic mentions
are inserted: an anchor mention that follows a cue word or matches a pattern, plus repeat mentions
with no such evidence. Half of the time the anchor is omitted and the repeats are labelled non-PII,
so that only a skip edge distinguishes positive from negative examples.
"""

from __future__ import annotations

import re
from random import Random
from string import digits

from booktally.llm.pii_graph import CUE_WORDS
from booktally.llm.pii_patterns import PII_KINDS, Span, is_card, find_pattern_spans

# (prefix, mention, kind). The kind is None for non-PII and for mentions that patterns will label.
_Mention = tuple[str, str, str | None]
_WORD_GAP_PATTERN = re.compile(r"(?<=[a-z,.]) (?=[a-z])")


def generate_labelled_example(text: str, random: Random) -> tuple[str, list[Span]]:
    """Insert synthetic mentions into the text and return it with all of its PII spans."""
    mentions: list[_Mention] = []
    for generate in random.choices(
        [
            _generate_person_mentions,
            _generate_person_mentions,
            _generate_email_mentions,
            _generate_phone_mentions,
            _generate_card_mentions,
        ],
        k=3,
    ):
        anchor, repeats = generate(random)
        if random.random() < 0.5:
            mentions += [
                anchor,
                *random.choices(repeats, k=random.choice([0, 1, 1, 2, 3, 6])),
            ]
        else:
            # Long runs of negatives teach the model that repetition alone is not evidence of PII.
            negatives = random.choices(
                repeats, k=random.choice([1, 1, 1, 2, 2, 3, 6, 40])
            )
            mentions += [(prefix, mention, None) for prefix, mention, _ in negatives]
    random.shuffle(mentions)

    gaps = [0, *(gap.end() for gap in _WORD_GAP_PATTERN.finditer(text))]
    augmented, spans, cursor = "", [], 0
    for gap, (prefix, mention, kind) in zip(
        sorted(random.choices(gaps, k=len(mentions))), mentions
    ):
        augmented += text[cursor:gap] + prefix
        if kind:
            spans.append(
                Span(
                    len(augmented), PII_KINDS.index(kind), len(augmented) + len(mention)
                )
            )
        suffix = random.choice([" {}", " {}", ", {}", ". {}", "\n{}"]).format(
            _random_word(random)
        )
        augmented += mention + (suffix.title() if suffix[0] in ".\n" else suffix)
        augmented += f" {_random_word(random)}" + random.choice(
            [" ", " ", " ", ". ", ", ", "\n"]
        )
        cursor = gap
    augmented += text[cursor:]
    return augmented, spans + find_pattern_spans(augmented)


def _generate_person_mentions(random: Random) -> tuple[_Mention, list[_Mention]]:
    given_name = _random_word(random).title()
    family_name = _random_word(random).title()
    if random.random() < 0.5:
        prefix = random.choice(CUE_WORDS["title"]) + random.choice([" ", ". "])
        name = random.choice([family_name, f"{given_name} {family_name}"])
    else:
        prefix = random.choice(CUE_WORDS["address"]) + random.choice(
            [" ", ". ", ", ", ": "]
        )
        name = f"{given_name} {family_name}"
    # After an address cue and a full stop, a single capitalised word usually just starts the next
    # sentence, unless a cue elsewhere in the text identifies it as a name.
    ambiguous_prefix = random.choice(CUE_WORDS["address"]) + ". "
    repeats = [
        ("", variant, "name") for variant in (name, *name.split(), family_name.upper())
    ]
    repeats += [
        (ambiguous_prefix, family_name, "name"),
        (ambiguous_prefix, _random_word(random).title(), None),
    ]
    return (prefix, name, "name"), repeats


def _generate_email_mentions(random: Random) -> tuple[_Mention, list[_Mention]]:
    given_name = _random_word(random)
    family_name = _random_word(random)
    address = (
        f"{given_name}{random.choice('._')}{family_name}@{_random_word(random)}.example"
    )
    variants = [f"{given_name} {family_name}", given_name, family_name]
    return ("", address, None), [("", variant.title(), "name") for variant in variants]


def _generate_phone_mentions(random: Random) -> tuple[_Mention, list[_Mention]]:
    area, exchange, line = (_random_digits(random, length) for length in (3, 3, 4))
    separator = random.choice("-- .")
    local = f"{exchange}{separator}{line}"
    national = random.choice([f"({area}) {local}", f"{area}{separator}{local}"])
    cued = (
        random.choice(CUE_WORDS["phone"]) + random.choice([" ", ": "]),
        national,
        "phone",
    )
    international = ("", f"+{random.randint(1, 99)} {national}", None)
    repeats = [("", local, "phone"), ("", national, "phone")]
    return random.choice([cued, international]), repeats


def _generate_card_mentions(random: Random) -> tuple[_Mention, list[_Mention]]:
    payload = _random_digits(random, 15)
    number = next(
        payload + check_digit
        for check_digit in digits
        if is_card(payload + check_digit)
    )
    groups = [number[start : start + 4] for start in range(0, 16, 4)]
    mistyped = str((int(number[0]) + 1) % 10) + number[1:]
    last_four = (
        random.choice(["", *(f"{cue} " for cue in CUE_WORDS["card"])]),
        groups[-1],
        "card",
    )
    formatted = random.choice(["", "", " ", "-"]).join(groups)
    return ("", formatted, None), [last_four, ("", mistyped, "card")]


def _random_word(random: Random) -> str:
    syllables = range(random.randint(2, 4))
    return "".join(
        random.choice("bdfgklmnprstvz") + random.choice("aeiou") for _ in syllables
    )


def _random_digits(random: Random, length: int) -> str:
    return "".join(random.choices(digits, k=length))
