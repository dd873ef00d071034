"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Patterns find the plain forms. A tagger (bidirectional LSTM with CRF transitions) finds disguised ones,
such as `name (at) host dot com` or a phone number without its plus. It is trained on places where the
patterns match, a part of them rewritten into such forms. Texts are read in overlapping windows; what is
found near an edge counts in the window that sees more around it, and pieces of one find are joined.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.llm.rows import emit_rows, map_rows
from landfall.llm.tagger import OTHER, PAD, Tagger
from landfall.llm.words import Texts, slices
from landfall.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
#: Characters of a window, and how many of them the next one sees again.
WINDOW, OVERLAP = 192, 48
#: Windows that are tagged at once.
TILE = 4096
#: Training texts taken around one document's finds.
PER_DOCUMENT = 4

_LOCAL_REVERSED = re.compile(rb"[A-Za-z0-9._%+-]+")
_HOST = re.compile(rb"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(rb"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(rb"(?<![0-9])[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(rb"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(rb"[0-9]+")
#: What a disguised e-mail address still has: a name, an "at", and a host with a dot.
_SPELLED_EMAIL = re.compile(r"[^@]*\w\W*(?:@|\bat\b)\W*\w[^@]*(?:\.|\bdot\b)\W*\w+", re.IGNORECASE)

SPAN = T.StructType(
    [T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]
)
FOUND = T.StructType([T.StructField("plain", T.ArrayType(SPAN)), T.StructField("disguised", T.ArrayType(SPAN))])
SAMPLE = T.StructType([T.StructField("text", T.StringType()), T.StructField("tags", T.BinaryType())])

Spans = list[tuple[int, int, int]]


def _emails(text: bytes) -> Iterator[tuple[int, int]]:
    """From each @ the name before it and the host after it, so that long words are read once."""
    at, end, reverse = text.find(b"@"), 0, None
    while at >= 0:
        if host := _HOST.match(text, at + 1):
            reverse = text[::-1] if reverse is None else reverse
            name = _LOCAL_REVERSED.match(reverse, len(text) - at, len(text) - end)
            if name:
                end = host.end()
                yield len(text) - name.end(), end
        at = text.find(b"@", max(at + 1, end))


def passes_luhn(digits: bytes) -> bool:
    """The check digit rule of card numbers."""
    values = [d - 48 for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def _is_valid(kind: int, found: bytes) -> bool:
    """Whether what was found can be an address or number of its kind, separators aside."""
    parts = _DIGITS.findall(found)
    digits = b"".join(parts)
    if KINDS[kind] == "ip":
        return len(parts) == 4 and all(len(p.lstrip(b"0")) <= 3 and int(p[-4:]) <= 255 for p in parts)
    if KINDS[kind] == "card":
        return 12 <= len(digits) <= 19 and passes_luhn(digits)
    return KINDS[kind] != "phone" or 9 <= len(digits) <= 15


def _is_disguised(kind: int, text: str, start: int, end: int) -> bool:
    """Whether a tagged stretch is a whole address or number of its kind, not a piece of a longer one."""
    around = text[max(0, start - 1) : start] + text[end : end + 1]
    if KINDS[kind] == "email":
        return end - start <= OVERLAP * 2 and bool(_SPELLED_EMAIL.fullmatch(text[start:end]))
    return not re.search("[0-9]", around) and _is_valid(kind, text[start:end].encode())


def plain_spans(text: bytes) -> Spans:
    """(start, kind, end) of the plain forms, in bytes, in order."""
    found = [(a, 0, b) for a, b in _emails(text)]
    for kind, pattern in enumerate((_IP, _CARD, _PHONE), 1):
        found += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if _is_valid(kind, m.group())]
    return sorted(found)


def _disguise(kind: int, text: str, pick: random.Random) -> str:
    """Another way to write an address or number."""
    if KINDS[kind] == "email":
        name, host = text.rsplit("@", 1)
        at, dot = pick.choice([" at ", " (at) ", " [at] ", "(at)", "[at]", " AT "]), pick.choice([".", " dot ", " (dot) ", "[.]"])
        return name + at + host.replace(".", dot)
    if KINDS[kind] == "ip":
        return text.replace(".", pick.choice([" . ", "[.]", "(.)", " dot "]))
    digits = re.sub("[^0-9]", "", text)
    if KINDS[kind] == "card":
        return pick.choice([".", "/", "_", " . "]).join(digits[k : k + 4] for k in range(0, len(digits), 4))
    area, line, rest = digits[-10:-7], digits[-7:-4], digits[-4:]
    return pick.choice(["({}) {}-{}", "{}-{}-{}", "{}.{}.{}", "001 {} {} {}", "00 1 {}/{}{}"]).format(area, line, rest)


def _symbols(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The characters of UTF-8 bytes as tagger symbols, and how many begin before each byte."""
    begins = (data & 0xC0) != 0x80
    return np.minimum(data[begins], OTHER), np.append(0, np.cumsum(begins))


def _training_texts(doc_ids: pa.Array, texts: pa.Array) -> Iterator[dict]:
    """Stretches of text with the tag of each character: around finds, around digits, and anywhere."""
    found = []
    for doc_id, text in zip(doc_ids.to_pylist(), texts.to_pylist()):
        pick, data = random.Random(doc_id), (text or "").encode()
        tags = np.zeros(len(data), np.uint8)
        spans = plain_spans(data)
        for start, kind, end in reversed(spans):
            tags[start:end] = kind + 1
        tags = tags[(np.frombuffer(data, np.uint8) & 0xC0) != 0x80].tobytes()
        places = [len(data[:s].decode()) for s, _, _ in pick.sample(spans, min(len(spans), PER_DOCUMENT))]
        digits = [m.start() for m in re.finditer("[0-9]+", text or "")]
        places += pick.sample(digits, min(1, len(digits))) + [pick.randrange(len(tags) + 1)]
        for place in places:
            begin = max(0, place - pick.randrange(10, 60))
            found.append((text[begin : begin + 100] if text else "", tags[begin : begin + 100]))
    if found:
        yield dict(zip(SAMPLE.names, zip(*found)))


def _windows(samples: list[tuple[str, bytes]], seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Symbols and tags of training texts, a row per place; finds are disguised in every second one."""
    pick, length = random.Random(seed), 128
    windows, tagged = np.full((length, len(samples)), PAD, np.uint8), np.zeros((length, len(samples)), np.uint8)
    for k, (text, tags) in enumerate(samples):
        if pick.random() < 0.5:
            parts, new = [], []
            for run in re.finditer(rb"(.)\1*", tags, re.DOTALL):
                part, kind = text[run.start() : run.end()], run.group()[0]
                whole = run.start() > 0 and run.end() < len(tags)
                if kind and whole:
                    part = _disguise(kind - 1, part, pick)
                parts.append(part)
                new.append(bytes([kind]) * len(part))
            text, tags = "".join(parts), b"".join(new)
        symbols = [min(ord(c), OTHER) for c in text[: length - 1]]
        windows[: len(symbols), k] = symbols
        tagged[: len(symbols), k] = np.frombuffer(tags[: len(symbols)], np.uint8)
    return windows, tagged


def train_tagger(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = 4000, hidden: int = 12, steps: int = 200
) -> Tagger:
    """A tagger of personal data, learnt from the plain finds in at most `sample` documents.

    The documents are those with the smallest hashes of their ids. Without any, the tagger is untrained
    and finds nothing.
    """
    ids = docs.select(docs[id_col].cast("long").alias("id")).where("id is not null").distinct()
    chosen = ids.orderBy(F.xxhash64("id"), "id").limit(sample)
    texts = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("text"))
    rows = emit_rows(texts.join(F.broadcast(chosen), "id"), ["id", "text"], SAMPLE, _training_texts)
    samples = sorted((r.text, bytes(r.tags)) for r in rows.toLocalIterator())
    tagger = Tagger(len(KINDS) + 1, hidden)
    if samples:
        tagger.fit(*_windows(samples), steps)
    else:
        tagger.weights["bias"][0] = 100
    return tagger


def _tagged_spans(tagger: Tagger, symbols: np.ndarray, bounds: np.ndarray) -> dict[int, Spans]:
    """By text, (start, kind, end) of what the tagger finds, in characters of the text."""
    size, step = np.diff(bounds), WINDOW - OVERLAP
    count = np.where(size > 0, np.maximum(1, -(-(size - OVERLAP) // step)), 0)
    text = np.repeat(np.arange(len(size)), count)
    turn = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    begin = turn * step
    used = np.minimum(WINDOW, size[text] - begin)
    # A window decides on what lies between the middles of its overlaps with its neighbours.
    low = np.where(turn > 0, begin + OVERLAP // 2, 0)
    high = np.where(turn < count[text] - 1, begin + WINDOW - OVERLAP // 2, size[text])
    order, found = np.argsort(used, kind="stable"), {}
    for some in np.split(order, range(TILE, len(order), TILE)) if len(order) else ():
        place = np.arange(used[some].max() + 1)[:, None]
        at = np.minimum(bounds[text[some]] + begin[some] + place, len(symbols) - 1)
        tags = tagger.decode(np.where(place < used[some], symbols[at], PAD)).T
        edge = np.pad(tags, ((0, 0), (1, 1)))
        changed = edge[:, 1:] != edge[:, :-1]
        row, start = np.nonzero(changed[:, :-1] & (tags > 0))
        end = np.nonzero(changed[:, 1:] & (tags > 0))[1] + 1
        kind, row = tags[row, start] - 1, some[row]
        start, end = start + begin[row], end + begin[row]
        mine = ((start + end) // 2 >= low[row]) & ((start + end) // 2 < high[row])
        for t, span in zip(text[row[mine]].tolist(), zip(*(x[mine].tolist() for x in (start, kind, end)))):
            found.setdefault(t, []).append(span)
    return found


def _reconciled(found: Spans, plain: Spans) -> Spans:
    """Overlapping finds of one kind become one; of others the longer stays. None overlaps a plain find."""
    done: Spans = []
    for start, kind, end in sorted(found):
        if done and start < done[-1][2]:
            last = done[-1]
            if last[1] == kind:
                done[-1] = (last[0], kind, max(last[2], end))
            elif end - start > last[2] - last[0]:
                done[-1] = (start, kind, end)
        else:
            done.append((start, kind, end))
    return [s for s in done if not any(s[0] < p[2] and p[0] < s[2] for p in plain)]


@cache
def _loaded(hidden: int, weights: tuple[tuple[str, tuple[int, ...], bytes], ...]) -> Tagger:
    tagger = Tagger(len(KINDS) + 1, hidden)
    tagger.weights = {name: np.frombuffer(data, np.float32).reshape(shape) for name, shape, data in weights}
    return tagger


def _listed(spans: list[Spans]) -> pa.Array:
    rows = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in own] for own in spans]
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    return pa.array(rows, pa.list_(kind))


def find_personal_data(
    docs: DataFrame, tagger: Tagger, text_col: str = "text", keep: list[str] | None = None, into: str = "personal"
) -> DataFrame:
    """The `keep` columns (all by default) and a struct `into`: lists of spans `plain` and `disguised`.

    A span has its kind and its start and end in characters, end exclusive; lists are in the order of
    starts, then kinds. Plain finds of different kinds can overlap; disguised ones overlap nothing and
    keep to the digits that their kind asks for. NULL and empty texts have no
    spans. Each row is searched by itself.
    """
    hidden = tagger.hidden
    weights = tuple((k, v.shape, v.tobytes()) for k, v in tagger.weights.items())

    def search(part: Texts, model: Tagger) -> Iterator[tuple[Spans, Spans]]:
        symbols, before = _symbols(part.data)
        bounds = before[part.offsets]
        tagged, data = _tagged_spans(model, symbols, bounds), part.data.tobytes()
        for k, (a, b) in enumerate(zip(part.offsets.tolist(), part.offsets[1:].tolist())):
            text, first = data[a:b], int(bounds[k])
            plain = [(int(before[a + s]) - first, kind, int(before[a + e]) - first) for s, kind, e in plain_spans(text)]
            more = _reconciled(tagged[k], plain) if k in tagged else []
            if more:
                spelled = text.decode()
                more = [s for s in more if _is_disguised(s[1], spelled, s[0], s[2])]
            yield plain, more

    def find(texts: pa.Array) -> dict[str, pa.Array]:
        model = _loaded(hidden, weights)
        rows = [found for part in slices(texts) for found in search(part, model)]
        plain, disguised = zip(*rows) if rows else ((), ())
        return {"plain": _listed(plain), "disguised": _listed(disguised)}

    return map_rows(docs, [text_col], FOUND, find, keep=docs.columns if keep is None else keep, into=into)


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Per document: plain finds by kind, a digest of their spans, and the spans of all finds.

    A span is written as kind:start:end; spans are joined by commas.
    """
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = find_personal_data(docs, train_tagger(docs), keep=["doc_id"])

    def written(spans: Column) -> Column:
        texts = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
        return F.array_join(texts, ",")

    def order(a: Column, b: Column) -> Column:
        place = F.array_position(F.array(*map(F.lit, KINDS)), a["kind"]) - F.array_position(F.array(*map(F.lit, KINDS)), b["kind"])
        return F.when(a["start"] == b["start"], place).otherwise(a["start"] - b["start"]).cast("int")

    plain, both = F.col("personal.plain"), F.concat("personal.plain", "personal.disguised")
    kinds = F.col("personal.plain.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(written(plain), 256).alias("base_sha256"), written(F.array_sort(both, order)).alias("spans")
    )
