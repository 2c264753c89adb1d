"""Find and mask personal data: e-mail and IP addresses, card and phone numbers, and secrets.

Exact patterns find the standard forms.  Their spans also label a sample of text windows, on
which a character tagger (a bidirectional LSTM with a CRF) is trained; some labelled spans are
rewritten without their plus sign or with other separators, so that the tagger learns the
shape of the data rather than the pattern.  It then adds spans that the patterns miss.

A secret is a long value assigned to a name such as ``token``; from these the tagger also learns
what secrets look like elsewhere.

Every kind of personal data here holds a digit or an at sign, so all text around one of these
characters is tagged, in overlapping windows.  Each character takes its tag from the window in
which it is further from the edge; spans are read from these tags over the whole text, so a
span may be longer than a window.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rill.llm.arrow import in_small_batches, text_blocks
from rill.llm.tagger import Tagger

#: Kinds with a standard form.
KINDS = ("email", "ip", "card", "phone")
SECRET = len(KINDS)
NAMES = (*KINDS, "secret")
Span = tuple[int, int, int]  # start, number of the kind, end

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SECRET = re.compile(r"""(?i:token|secret|password|passwd|api[_-]?key) ?[=:] ?["']?([A-Za-z0-9+/_=-]{16,})(?![A-Za-z0-9+/_=-])""")
_TELLING = re.compile(r"[0-9@]")


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + i % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def pattern_spans(text: str) -> list[Span]:
    """Spans of the standard forms, by start, then kind; per kind they don't overlap."""
    spans: list[Span] = []
    free, at = 0, text.find("@")
    last_at = -1
    while at >= 0:
        before = text[max(free, last_at + 1) : at]
        local = len(before) - len(before.rstrip(_LOCAL))
        if local and (domain := _DOMAIN.match(text, at + 1)):
            spans.append((at - local, 0, domain.end()))
            free = domain.end()
        last_at, at = at, text.find("@", at + 1)
    if _TELLING.search(text):
        for match in _IP.finditer(text):
            parts = [part.lstrip("0") or "0" for part in match[0].split(".")]
            if all(len(part) <= 3 and int(part) <= 255 for part in parts):
                spans.append((match.start(), 1, match.end()))
        for match in _CARD.finditer(text):
            digits = _digits(match[0])
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append((match.start(), 2, match.end()))
        for match in _PHONE.finditer(text):
            if 10 <= len(_digits(match[0])) <= 15:
                spans.append((match.start(), 3, match.end()))
    return sorted(spans)


def secret_spans(text: str) -> list[Span]:
    """Long values of letters and digits that are assigned to a name such as ``token``."""
    return [(m.start(1), SECRET, m.end(1)) for m in _SECRET.finditer(text) if _mixed(m[1])]


def _mixed(value: str) -> bool:
    """Whether a value mixes letters and digits as random ones do, unlike words and numbers."""
    digits = len(_digits(value))
    return 2 <= digits <= len(value) - 2


# The tagger.

WINDOW, STRIDE, CONTEXT = 64, 32, 20
HIDDEN = 12
# Training windows: those drawn for each kind, and those without any.
KIND_WINDOWS, OTHER_WINDOWS = 400, 2_400
TRAINING_STEPS = 250
# Tag 0 is outside; kind k begins with tag 2k + 1 and goes on with tag 2k + 2.
_TAGS = 1 + 2 * len(NAMES)
_ALLOWED = np.array([[b == 0 or b % 2 == 1 or a in (b, b - 1) for b in range(_TAGS)] for a in range(_TAGS)])
_FEWEST_DIGITS = (0, 4, 13, 9, 2)
_MOST_DIGITS = (99, 12, 19, 15, 999)

_SHAPES = "@.-+()_%/:, \n"


def _symbol(c: int) -> int:
    char = chr(c)
    if char in _SHAPES:
        return 6 + _SHAPES.index(char)
    return 1 if char.isdigit() else 2 if char.islower() else 3 if char.isupper() else 4


_SYMBOLS = np.array([_symbol(c) for c in range(128)] + [5], np.int16)


def _encode(text: str) -> np.ndarray:
    """The shape of each character, as a small number; 0 is left for padding."""
    return _SYMBOLS[np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4"), 128)]


def telling_windows(text: str) -> list[tuple[int, int]]:
    """Overlapping windows over all text within CONTEXT of a digit or at sign."""
    regions: list[list[int]] = []
    for match in _TELLING.finditer(text):
        start, end = max(0, match.start() - CONTEXT), min(len(text), match.end() + CONTEXT)
        if regions and start <= regions[-1][1]:
            regions[-1][1] = end
        else:
            regions.append([start, end])
    return [(at, min(at + WINDOW, end)) for start, end in regions
            for at in range(start, max(start + 1, end - STRIDE), STRIDE)]


def _padded(windows: list[np.ndarray]) -> np.ndarray:
    out = np.zeros((len(windows), WINDOW), np.int16)
    for row, window in zip(out, windows, strict=True):
        row[: len(window)] = window
    return out


def _vary(text: str, rng: np.random.Generator) -> tuple[str, list[Span]]:
    """The window with some of its labelled spans written in another form, and the spans."""
    out, spans, at = "", [], 0
    for start, kind, end in sorted(pattern_spans(text) + secret_spans(text)):
        if start < at:
            continue
        out += text[at:start]
        value, change = text[start:end], rng.random()
        if kind == 3 and change < 0.3:
            value = re.sub(r"^\+[0-9]+ ?", "", value)
            value = value if len(_digits(value)) >= _FEWEST_DIGITS[3] else text[start:end]
        elif kind in (2, 3) and change < 0.5:
            value = re.sub(r"[ -]", str(rng.choice(["-", " ", "."])), value)
        spans.append((len(out), kind, len(out) + len(value)))
        out, at = out + value, end
    return out + text[at:], spans


def train_tagger(windows: list[str], seed: int = 0, steps: int = TRAINING_STEPS) -> Tagger | None:
    """Train on windows labelled by the patterns; None if no window holds personal data."""
    rng = np.random.default_rng(seed)
    xs, ys, found = [], [], False
    for window in windows:
        text, spans = _vary(window, rng)
        found = found or bool(spans)
        tags = np.zeros(WINDOW, np.int8)
        for start, kind, end in spans:
            tags[start:end] = 2 * kind + 2
            tags[start : start + 1] = 2 * kind + 1
        xs.append(_encode(text)[:WINDOW])
        ys.append(tags)
    if not found:
        return None
    tagger = Tagger.new(6 + len(_SHAPES), HIDDEN, _ALLOWED, seed)
    tagger.train(_padded(xs), np.array(ys), steps, seed=seed)
    return tagger


def _tagged_spans(windows: list[tuple[int, int, np.ndarray | None]]) -> list[Span]:
    """Spans in the tags of one text's windows (start, end, tags), in order; None has no tags."""
    spans: list[Span] = []
    for i, (start, end, tags) in enumerate(windows):
        if tags is None:
            continue
        before = windows[i - 1][1] if i else start
        after = windows[i + 1][0] if i + 1 < len(windows) else end
        first, last = (start + max(start, before)) // 2 - start, (end + min(end, after)) // 2 - start
        for at in np.flatnonzero(tags[first:last]).tolist():
            place, tag = start + first + at, int(tags[first + at])
            kind = (tag - 1) // 2
            if spans and tag == 2 * kind + 2 and spans[-1][1:] == (kind, place):
                spans[-1] = (spans[-1][0], kind, place + 1)
            else:
                spans.append((place, kind, place + 1))
    return spans


def _plausible(text: str, span: Span) -> bool:
    start, kind, end = span
    value = text[start:end]
    digits = len(_digits(value))
    return (_FEWEST_DIGITS[kind] <= digits <= _MOST_DIGITS[kind] and value.strip() == value
            and (kind != 0 or "@" in value[1:-1]) and (kind != 1 or value.count(".") == 3)
            and (kind != 2 or passes_luhn(_digits(value)))
            and (kind != SECRET or len(value) >= 16 and value.isalnum() and _mixed(value))
            and not text[end : end + 1].isalnum() and not text[max(0, start - 1) : start].isalnum())


def _add_tagged(texts: list[str], found: list[list[Span]], tagger: Tagger) -> None:
    """Add the tagger's spans to the pattern spans of each text."""
    where = [(row, a, b) for row, text in enumerate(texts) for a, b in telling_windows(text)]
    windows: dict[int, list] = {}
    for at in range(0, len(where), 1024):
        part = where[at : at + 1024]
        tags = tagger.tags(_padded([_encode(texts[row][a:b]) for row, a, b in part]))
        for (row, a, b), line in zip(part, tags, strict=True):
            windows.setdefault(row, []).append((a, b, line[: b - a].astype(np.int8) if line.any() else None))
    for row, tagged in windows.items():
        merged: list[tuple[int, int]] = []
        for start, _, end in found[row]:
            if merged and start < merged[-1][1]:
                merged[-1] = (merged[-1][0], max(merged[-1][1], end))
            else:
                merged.append((start, end))
        for span in _tagged_spans(tagged):
            i = bisect_left(merged, (span[2],))
            if (i == 0 or merged[i - 1][1] <= span[0]) and _plausible(texts[row], span):
                merged.insert(i, (span[0], span[2]))
                found[row].append(span)
        found[row].sort()


def find_spans(texts: list[str], tagger: Tagger | None) -> tuple[list[list[Span]], list[list[Span]]]:
    """Pattern spans of the standard kinds, and all spans, of each text."""
    base = [pattern_spans(text) for text in texts]
    every = [sorted(spans + secret_spans(text)) for spans, text in zip(base, texts, strict=True)]
    if tagger is not None:
        _add_tagged(texts, every, tagger)
    return base, every


def mask(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in angle brackets; overlaps are one mask."""
    out, at = [], 0
    for start, kind, end in sorted(spans, key=lambda s: (s[0], -s[2])):
        if start >= at:
            out += [text[at:start], f"<{NAMES[kind]}>"]
        at = max(at, end)
    return "".join(out) + text[at:]


_WINDOWS = pa.list_(pa.struct([("kind", pa.int32()), ("text", pa.string())]))


@F.arrow_udf(T.ArrayType(T.StructType([T.StructField("kind", T.IntegerType()), T.StructField("text", T.StringType())])))
def _window_texts(text: pa.Array) -> pa.Array:
    """Each text's windows with the kind of the first span in them, or -1."""
    done = []
    for _, _, texts in text_blocks(text):
        rows = []
        for t in texts:
            windows = [t[a:b] for a, b in telling_windows(t or "")]
            rows.append([{"kind": min(pattern_spans(w) + secret_spans(w), default=(0, -1, 0))[1], "text": w} for w in windows])
        done.append(pa.array(rows, _WINDOWS))
    return pa.concat_arrays(done)


def learn_tagger(documents: DataFrame) -> Tagger | None:
    """Train the tagger on KIND_WINDOWS windows of each kind and OTHER_WINDOWS without any.

    Windows are dealt to that many slots by their hash, and the one of the smallest hash is taken
    from each slot.  So the choice is even over different windows, however often one repeats, and
    each task hands on one window a slot at most.
    """
    windows = in_small_batches(documents).where(F.col("text").rlike("[0-9@]")).select(F.explode(_window_texts("text")).alias("w")).select("w.*")
    slots = F.when(F.col("kind") < 0, OTHER_WINDOWS).otherwise(KIND_WINDOWS)
    hashed = F.xxhash64("text")
    sample = windows.groupBy("kind", F.pmod(hashed, slots).alias("slot")).agg(F.min(F.struct(hashed, "text")).alias("least"))
    return train_tagger([row["text"] for row in sample.select("kind", "slot", "least.text").orderBy("kind", "slot").collect()])


_SPANS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("kind", T.StringType()),
                                   T.StructField("end", T.LongType())]))
_ARROW_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64())]))


def _rows(spans: list[list[Span]]) -> pa.Array:
    return pa.array([[{"start": a, "kind": NAMES[k], "end": b} for a, k, b in s] for s in spans], _ARROW_SPANS)


def span_finder(tagger: Tagger | None) -> Callable[[Column], Column]:
    """A column function: struct of ``base`` (pattern) and ``spans`` (all), by start, then kind."""

    @F.arrow_udf(T.StructType([T.StructField("base", _SPANS), T.StructField("spans", _SPANS)]))
    def find(text: pa.Array) -> pa.Array:
        found = [map(_rows, find_spans([t or "" for t in texts], tagger)) for _, _, texts in text_blocks(text)]
        return pa.StructArray.from_arrays([pa.concat_arrays(part) for part in zip(*found, strict=True)], ["base", "spans"])

    return find


def private_spans(documents: DataFrame) -> DataFrame:
    """Personal data in every whole text: ``doc_id``, ``base`` and ``spans``.

    Both are arrays of (start, kind, end) in code points, the end exclusive, by start, then
    kind in the order of KINDS.  ``spans`` holds ``base`` and what the tagger adds.  One row
    comes back per input row; null texts are empty.  Other columns are ignored.
    """
    find = span_finder(learn_tagger(documents))
    return documents.select("doc_id", find(F.col("text")).alias("found")).select("doc_id", "found.*")


def without_private_data(documents: DataFrame) -> DataFrame:
    """All rows and columns of ``documents`` with personal data in ``text`` masked by its kind.

    A null text stays null.
    """
    tagger = learn_tagger(documents)

    @F.arrow_udf(T.StringType())
    def masked(text: pa.Array) -> pa.Array:
        done = []
        for _, _, texts in text_blocks(text):
            _, spans = find_spans([t or "" for t in texts], tagger)
            done.append(pa.array([t and mask(t, s) for t, s in zip(texts, spans, strict=True)], pa.string()))
        return pa.concat_arrays(done)

    return documents.withColumn("text", masked("text"))


def find_private_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and digests of the personal data in every document."""
    found = private_spans(spark.read.parquet(f"{root}/documents.parquet"))

    def joined(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(number, KINDS), F.sha2(joined("base"), 256).alias("base_sha256"), joined("spans").alias("spans"))
