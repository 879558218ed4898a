"""Personal data in texts: fixed formats, and a semi-Markov conditional random field.

Formats find e-mail addresses, IP addresses, card numbers and phone numbers that
are written as they should be. The random field adds what is written otherwise,
such as a phone number without its country code: it scores whole candidate spans,
and dynamic programming over spans of bounded length picks boundaries and kinds
together. It is trained by maximum likelihood on examples made from templates.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
import hashlib
import random
import re
import string

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
#: What may stand before the @ of an e-mail address, and the pattern of what follows it.
LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
HOST = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
#: An IP address starts only where a run of digits does: if it fails there, it fails at every later digit of the run.
FORMATS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
DIGIT = re.compile("[0-9]")
#: An address sign or a run of digits and separators that no letter touches.
CANDIDATE = re.compile(r"[^\s@]{1,64}[ ]?(?:@|\(at\)|\[at\])[ ]?[^\s@,;]{1,255}|(?<![A-Za-z0-9.])[+(]{0,2}[0-9](?:[\x20().,:/+-]{0,3}[0-9])*+(?![A-Za-z0-9])")
TOKEN = re.compile(r"[0-9]+|[^\W\d_]+|[^\w\s]|_")
MAX_TOKENS = 20
MIN_DIGITS = 7

Span = tuple[str, int, int]


def luhn_valid(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = [int(d) for d in digits[::-1]]
    return sum(d if k % 2 == 0 else 2 * d - 9 * (d > 4) for k, d in enumerate(doubled)) % 10 == 0


def _accepted(kind: str, text: str) -> bool:
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in text.split("."))
    digits = "".join(DIGIT.findall(text))
    return 13 <= len(digits) <= 19 and luhn_valid(digits) if kind == "card" else 9 <= len(digits) <= 15


def _email_bounds(text: str) -> Iterator[tuple[int, int]]:
    """Bounds of the leftmost e-mail addresses, found outwards from each @, so that long runs of letters cost no repeated scans."""
    end, sign = 0, text.find("@")
    while sign >= 0:
        start = end + len(text[end:sign].rstrip(LOCAL_PART))
        host = HOST.match(text, sign + 1) if start < sign else None
        if host:
            end = host.end()
            yield start, end
        else:
            end = sign + 1
        sign = text.find("@", max(end, sign + 1))


def format_spans(text: str) -> list[Span]:
    """Spans that match a format: leftmost and non-overlapping for each kind, by kind and then start."""
    spans = [("email", start, end) for start, end in _email_bounds(text)]
    if DIGIT.search(text):
        present = {"ip": "." in text, "card": True, "phone": "+" in text}
        spans += [(kind, m.start(), m.end()) for kind in present if present[kind] for m in FORMATS[kind].finditer(text) if _accepted(kind, m[0])]
    return spans


#: What a candidate span as a whole can look like.
FEATURES = (
    lambda s, d, groups: True,
    lambda s, d, groups: "@" in s,
    lambda s, d, groups: "(at)" in s or "[at]" in s,
    lambda s, d, groups: re.fullmatch(r"[\w.%+-]+ ?(@|[(\[]at[)\]]) ?[\w-]+(\.[\w-]+)+", s) is not None,
    lambda s, d, groups: re.fullmatch(r"[0-9]{1,3}(\.[0-9]{1,3}){3}", s) is not None,
    lambda s, d, groups: s.count(".") == 3,
    lambda s, d, groups: s[0] == "+",
    lambda s, d, groups: "(" in s and ")" in s and s.count("(") == s.count(")"),
    lambda s, d, groups: s.count("(") != s.count(")"),
    lambda s, d, groups: not (s[0].isalnum() or s[0] in "+("),
    lambda s, d, groups: not s[-1].isalnum(),
    lambda s, d, groups: d < 7,
    lambda s, d, groups: 7 <= d <= 8,
    lambda s, d, groups: 9 <= d <= 11,
    lambda s, d, groups: d == 12,
    lambda s, d, groups: 13 <= d <= 16,
    lambda s, d, groups: d > 16,
    lambda s, d, groups: len(groups) == 1,
    lambda s, d, groups: len(groups) > 2,
    lambda s, d, groups: len(groups) > 1 and groups[0] == 4 and set(groups) == {4},
    lambda s, d, groups: tuple(groups[-2:]) == (3, 4),
    lambda s, d, groups: re.search(r"(?:^|\D)(?:19|20)\d\d[-/.](?:0\d|1[0-2])|[-/.](?:19|20)\d\d(?:\D|$)", s) is not None,
    lambda s, d, groups: ":" in s,
    lambda s, d, groups: "/" in s,
    lambda s, d, groups: "," in s,
    lambda s, d, groups: "-" in s,
    lambda s, d, groups: " " in s,
    lambda s, d, groups: bool(re.search(r"[^\W\d_]", s)),
    lambda s, d, groups: 13 <= d <= 16 and (len(groups) == 1 or set(groups[:-1]) == {4} or groups == [4, 6, 5]),
    lambda s, d, groups: 9 <= d <= 13 and len(groups) > 1 and len(groups[-1:]) == 1 and set(groups) <= {1, 2, 3, 4, 7} and "," not in s and ":" not in s,
    lambda s, d, groups: s.startswith(("978", "979")) and d == 13,
    lambda s, d, groups: len(set(groups)) == 1 and len(groups) > 3 and groups[0] > 4,
)
#: Features of the characters just before and after a span: a letter, digit or sign there means that it was cut short.
EDGES = 2


class SpanField:
    """Semi-Markov conditional random field whose segments are one plain token or a whole entity."""

    def __init__(self) -> None:
        self.weights = np.zeros((len(FEATURES) + EDGES, len(KINDS)))

    @staticmethod
    def segments(text: str) -> tuple[list[tuple[int, int]], list[tuple[int, int]], np.ndarray]:
        """Token bounds, candidate entities as token ranges of at most MAX_TOKENS, and their features."""
        tokens = [m.span() for m in TOKEN.finditer(text)]
        ranges = [(i, j) for j in range(1, len(tokens) + 1) for i in range(max(0, j - MAX_TOKENS), j)]
        rows = []
        for i, j in ranges:
            start, end = tokens[i][0], tokens[j - 1][1]
            span = text[start:end]
            groups = [len(x) for x in re.findall(r"[0-9]+", span)]
            cut = start > 0 and not text[start - 1].isspace(), re.match(r"[^\s,;:.!?)]|[.,:][^\s]", text[end : end + 2]) is not None
            rows.append([*(bool(f(span, sum(groups), groups)) for f in FEATURES), *cut])
        return tokens, ranges, np.array(rows, float).reshape(-1, len(FEATURES) + EDGES)

    def gradient(self, size: int, ranges: list[tuple[int, int]], features: np.ndarray, gold: np.ndarray) -> np.ndarray:
        """Gradient of the log likelihood; `gold` marks the true (range, kind) pairs. A plain token scores 0."""
        scores = features @ self.weights
        forward, backward = np.full(size + 1, -np.inf), np.full(size + 1, -np.inf)
        forward[0] = backward[size] = 0
        best = np.logaddexp.reduce(scores, 1)
        for (i, j), score in zip(ranges, best, strict=True):  # ordered by end
            if i == j - 1:
                forward[j] = np.logaddexp(forward[j], forward[i])
            forward[j] = np.logaddexp(forward[j], forward[i] + score)
        for (i, j), score in sorted(zip(ranges, best, strict=True), key=lambda x: -x[0][0]):
            if i == j - 1:
                backward[i] = np.logaddexp(backward[i], backward[j])
            backward[i] = np.logaddexp(backward[i], backward[j] + score)
        starts, ends = np.array(ranges).T
        expected = np.exp(forward[starts, None] + scores + backward[ends, None] - forward[size])
        return features.T @ (gold - expected)

    def fit(self, examples: list[tuple[str, list[Span]]], rounds: int = 60, rate: float = 0.6) -> None:
        prepared = []
        for text, spans in examples:
            tokens, ranges, features = self.segments(text)
            gold = np.zeros((len(ranges), len(KINDS)))
            for kind, start, end in spans:
                gold[[(tokens[i][0], tokens[j - 1][1]) == (start, end) for i, j in ranges].index(True), KINDS.index(kind)] = 1
            prepared.append((len(tokens), ranges, features, gold))
        squares = np.full_like(self.weights, 1e-6)
        for _ in range(rounds):
            gradient = sum(self.gradient(*example) for example in prepared) / len(prepared) - 1e-4 * self.weights
            squares += gradient**2
            self.weights += rate * gradient / np.sqrt(squares)

    def decode(self, text: str) -> list[Span]:
        """The likeliest division of a candidate region into entities and plain tokens; returns the entities."""
        tokens, ranges, features = self.segments(text)
        scores = features @ self.weights
        best: list[tuple[float, int, int]] = [(0.0, 0, -1)] + [(-np.inf, 0, -1)] * len(tokens)
        for (i, j), score, kind in zip(ranges, scores.max(1), scores.argmax(1), strict=True):
            best[j] = max(best[j], (best[i][0] + score, i, int(kind)), *([(best[i][0], i, -1)] if i == j - 1 else []))
        spans, j = [], len(tokens)
        while j:
            _, i, kind = best[j]
            if kind >= 0:
                spans.append((KINDS[kind], tokens[i][0], tokens[j - 1][1]))
            j = i
        return spans[::-1]


#: Ways to write each kind of data, and numbers that are not personal; 0 stands for any digit, a for a letter.
TEMPLATES = {
    "email": ("aaa.aa@aaaaa.aaa", "aaaa00@aaa.aaaa.aaa", "aaaaa (at) aaaa.aaa", "aa-aaa@aaaa0.aaaaaaa.aaa", "aaaa[at]aaaaa.aa", "aaaaa @ aaaaa.aaa"),
    "ip": ("10.0.0.1", "192.168.00.20", "100.00.0.100", "200.100.10.00"),
    "card": ("0000 0000 0000 0000", "0000-0000-0000-0000", "0000000000000000", "0000 000000 00000"),
    "phone": ("+0 (000) 000-0000", "(000) 000-0000", "000-000-0000", "+00 000 0000000", "000 000 0000", "+00 00 00 00 00 00", "(000)000-0000", "000.000.0000"),
    "": ("2000-00-00", "2000-00-00 00:00", "00/00/2000 00:00:00", "0,000,000", "00,000,000.00", "0000000", "00000000", "2000 2000 2000", "2000-2000", "00:00:00.000", "000 00 00", "1.0.0.0000", "978-0-00-000000-0",
        "10 000 000", "00000 00000 00000 00000 00000", "0000000000000000000000000", "1 2 3 4 5 6 7 8 9 10", "00.00.2000, 00.00.2000"),
}


def template_examples(count: int, seed: int) -> list[tuple[str, list[Span]]]:
    """Made-up examples with their spans, sometimes with words or another entity around them."""
    draw, examples = random.Random(seed), []
    fill = lambda template: "".join(draw.choice("0123456789") if c == "0" else draw.choice("abcdefghilmnoprstuvz") if c == "a" and "(at)" not in template and "[at]" not in template else c for c in template)
    for _ in range(count):
        text, spans = draw.choice(["", "", "aaa ", "aa, "]).replace("a", draw.choice("enrst")), []
        for kind in draw.choices([*KINDS, "", ""], k=draw.choice([1, 1, 1, 2])):
            value = fill(draw.choice(TEMPLATES[kind]))
            if kind:
                spans.append((kind, len(text), len(text) + len(value)))
            text += value + draw.choice([" ", " on ", ", ", "; "])
        examples.append((text, spans))
    return examples


@cache
def trained_field(count: int = 160, seed: int = 0) -> SpanField:
    """The field trained on template examples; each Python process trains it once."""
    field = SpanField()
    field.fit(template_examples(count, seed))
    return field


def all_spans(text: str, field: SpanField) -> tuple[list[Span], list[Span]]:
    """Spans found by format, and all spans: those and what the field adds outside them, by kind and then start."""
    base = format_spans(text)
    if not ("@" in text or "at)" in text or "at]" in text or DIGIT.search(text)):
        return base, base
    added, position = [], 0
    for start, end in [*sorted((start, end) for _, start, end in base), (len(text), len(text))]:
        # Only the text between the spans found by format is searched, so what stands right beside one is seen on its own.
        for region in CANDIDATE.finditer(text, position, max(position, start)):
            if "@" in region[0] or "at)" in region[0] or "at]" in region[0] or sum(c.isdigit() for c in region[0]) >= MIN_DIGITS:
                added += [(kind, region.start() + first, region.start() + last) for kind, first, last in field.decode(region[0])]
        position = max(position, end)
    return base, sorted(base + added, key=lambda s: (KINDS.index(s[0]), s[1]))


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every whole text, positions in code points, ends exclusive.

    Returns doc_id, the number of spans of each kind found by format (n_email,
    n_ip, n_card, n_phone), base_sha256 over those spans, and spans: all spans
    with the field's. A null or empty text has none. Repeated rows are all returned.
    """
    field = trained_field()

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for text in frame["text"]:
                base, spans = all_spans(text or "", field)
                rows.append([*(sum(s[0] == kind for s in base) for kind in KINDS), hashlib.sha256(_joined(base).encode()).hexdigest(), _joined(spans)])
            out = pd.DataFrame(rows, columns=[*(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"])
            out.insert(0, "doc_id", frame["doc_id"].to_numpy())
            yield out

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(find, f"doc_id {kind}, {', '.join(f'n_{k} long' for k in KINDS)}, base_sha256 string, spans string")


def mask_text(text: str, field: SpanField) -> str:
    """The text with each stretch of personal data replaced by its kind in brackets; overlapping spans give one mask."""
    pieces, position = [], 0
    for start, end, kind in sorted((start, end, kind) for kind, start, end in all_spans(text, field)[1]):
        if start >= position:
            pieces += [text[position:start], f"[{kind}]"]
        position = max(position, end)
    return "".join([*pieces, text[position:]])


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """All rows and columns of `docs` with personal data masked in text; null stays null."""
    field = trained_field()

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: mask_text(text, field), na_action="ignore")

    return docs.withColumn("text", masked("text"))
