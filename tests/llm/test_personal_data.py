"""Personal data written next to other personal data."""

from __future__ import annotations

import hashlib
import random
import re
import time

import pytest

from shoplake.llm.personal_data import find_personal_data, format_spans, luhn_valid, mask_text, trained_field

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    """Spans by the plain patterns, which take long on long runs."""
    found = []
    for kind, pattern in PLAIN.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            good = {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in match[0].split(".")), "card": 13 <= len(digits) <= 19 and luhn_valid(digits), "phone": 9 <= len(digits) <= 15}
            found += [(kind, match.start(), match.end())] if good[kind] else []
    return found


def test_formats_equal_the_plain_patterns_on_random_texts(spark):
    draw = random.Random(1)  # made-up characters and numbers
    texts = ["".join(draw.choices(["a", "b-", ".", "@", "1", "25", "192.168.0.1", " ", "+1 555", "4111 1111 1111 1111", "%", "("], k=draw.randint(1, 30))) for _ in range(20_000)]
    assert all(format_spans(text) == plain_spans(text) for text in texts)
    rows = {r.doc_id: r for r in find_personal_data(spark.createDataFrame(list(enumerate(texts[:300])), "doc_id long, text string")).collect()}
    for k, text in enumerate(texts[:300]):
        assert rows[k].base_sha256 == hashlib.sha256(",".join(f"{kind}:{start}:{end}" for kind, start, end in plain_spans(text)).encode()).hexdigest()
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("text", [". " + "7" * 1_000_000, "@ " + "x" * 1_000_000, "1.2 " + "x1" * 500_000], ids=["digits", "letters", "both"])
def test_long_runs_take_no_longer_than_their_length(text):
    start = time.process_time()
    assert mask_text(text, trained_field()) == text
    assert time.process_time() - start < 20


# Made-up numbers and addresses.
@pytest.mark.parametrize(
    ("text", "masked"),
    [
        ("+1 555 123 4567, (555) 123-4567", "[phone], [phone]"),
        ("192.168.0.1, 555-123-4567", "[ip], [phone]"),
        ("a@b.com,555-123-4567", "[email],[phone]"),
        ("555-123-4567,a@b.com,(555) 123-4567", "[phone],[email],[phone]"),
        ("ann(at)example.com,(555) 123-4567", "[email],[phone]"),
        ("555-123-4567, 10.0.0.1, 555-123-4568", "[phone], [ip], [phone]"),
        ("10.0.0.1, 2024-05-01 10:20:30", "[ip], 2024-05-01 10:20:30"),
    ],
)
def test_every_item_of_a_list_is_masked(text, masked):
    assert mask_text(text, trained_field()) == masked
