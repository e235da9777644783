"""Personal data in made-up texts: plain identifiers against their definitions, disguises, and ordinary sentences."""

import random
import re
import time

import pytest

from flightstats.llm.personal_data import KINDS, all_spans, masked, plain_spans

DEFINED = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _holds(kind, found):
    digits = [int(c) for c in found if c in "0123456789"]
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        return 16 <= len(digits) <= 19 and sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(reversed(digits))) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def test_plain_identifiers_equal_their_definitions():
    draw = random.Random(3)
    pieces = ["4111 1111 1111 1111", "5500-0000-0000-0004", "+49 (30) 1234-567", "10.0.0.1", "jo@mail.example", "a", "@", ".", "-", "+", " ", "%", "256", "0", "7", "é", "\n", "b.c", "("]
    for _ in range(20_000):
        text = "".join(draw.choices(pieces, k=draw.randrange(1, 14)))
        wanted = [(kind, *m.span()) for kind in KINDS for m in re.finditer(DEFINED[kind], text) if _holds(kind, m[0])]
        assert sorted(plain_spans(text)) == sorted(wanted), text


@pytest.mark.parametrize(
    "text",
    ["Inflation stood at 3.5 percent in May.", "look at node.js docs", "She was born at St.Mary in 1950.", "We met at noon. Then we left.", "one dot two", "arrive at gate 4.B"],
)
def test_ordinary_sentences_stay(text):
    assert masked(text) == text


@pytest.mark.parametrize(
    "text",
    ["jo at mail.example", "jo at mail dot example", "jo (at) mail (dot) org", "jo[at]mail.com", "jo at post.mail.co.uk", "jо@mail.example", "jo AT mail.example."],
)
def test_disguised_addresses_are_found(text):
    assert masked(f"write to {text}").rstrip(".") == "write to <email>"


@pytest.mark.parametrize("unit", ["7", "a", " ", ".", "@", "+1 ", "1.", "a@", "at ", "one ", "a at b.", "jo@mail.example "])
def test_time_grows_with_the_length(unit):
    begun = time.perf_counter()
    all_spans(unit * (1_000_000 // len(unit)) + "@")
    assert time.perf_counter() - begun < 5
