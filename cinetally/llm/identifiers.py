"""Regex-based detection of direct identifiers (PII), in time linear in the text length."""

import re
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class EntityType(NamedTuple):
    """Detection rules for one entity type.

    ``clue`` is a cheap prefilter regex: only texts that match it are searched for ``pattern``. ``canonical``
    returns the normalised form used to count a match, or None if the match is invalid.
    """

    name: str
    clue: str
    pattern: str
    canonical: Callable[[str], str | None]


class Mention(NamedTuple):
    kind: str
    start: int
    end: int
    entity: str


def _normalise_email(match: str) -> str | None:
    return match.lower() if "@" in match else None


def _normalise_ip(match: str) -> str | None:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    return (
        ".".join(octets)
        if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
        else None
    )


def _normalise_card(match: str) -> str | None:
    digits = re.sub("[^0-9]", "", match)
    if not 14 <= len(digits) <= 19:
        return None
    luhn_sum = sum(
        sum(divmod(int(digit) << i % 2, 10)) for i, digit in enumerate(reversed(digits))
    )
    return digits if luhn_sum % 10 == 0 else None


def _normalise_phone(match: str) -> str | None:
    digits = re.sub("[^0-9]", "", match)
    return digits if 10 <= len(digits) <= 15 else None


DIRECT_IDENTIFIERS = (
    # A local part without a domain is matched and then rejected, to avoid rescanning it from every offset.
    EntityType(
        "email",
        "@",
        r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?",
        _normalise_email,
    ),
    EntityType(
        "ip", r"[0-9](\.[0-9]+){3}", r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}", _normalise_ip
    ),
    EntityType(
        "card", r"[0-9]([ -]?[0-9]){13}", r"[0-9](?:[ -]?[0-9])+", _normalise_card
    ),
    EntityType("phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", _normalise_phone),
)


def get_protected_entity_types(terms: Collection[str]) -> tuple[EntityType, ...]:
    """Return the direct identifiers, plus a case-insensitive, whole-word ``protected`` type for any ``terms``."""
    alternation = "|".join(
        map(re.escape, sorted(filter(None, terms), key=len, reverse=True))
    )
    if not alternation:
        return DIRECT_IDENTIFIERS
    return (
        *DIRECT_IDENTIFIERS,
        EntityType(
            "protected",
            f"(?i){alternation}",
            rf"(?i)(?<!\w)(?:{alternation})(?!\w)",
            str.lower,
        ),
    )


def find_mentions(
    texts: pa.Array, entity_types: Sequence[EntityType]
) -> list[list[Mention]]:
    """Return each text's mentions with code point offsets, sorted by start and then ``entity_types`` order.

    Matches of the same type are leftmost and non-overlapping. Rejected matches are not rescanned.
    """
    mentions: list[list[Mention]] = [[] for _ in range(len(texts))]
    for entity_type in entity_types:
        for row in np.flatnonzero(pc.match_substring_regex(texts, entity_type.clue)):
            for match in re.finditer(entity_type.pattern, texts[row].as_py()):
                if value := entity_type.canonical(match[0]):
                    mentions[row].append(
                        Mention(
                            entity_type.name,
                            *match.span(),
                            f"{entity_type.name}:{value}",
                        )
                    )
    return [
        sorted(row_mentions, key=lambda mention: mention.start)
        for row_mentions in mentions
    ]
