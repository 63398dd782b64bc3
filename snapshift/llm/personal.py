"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Patterns find the usual ways to write them.  A character tagger (a
bidirectional LSTM with CRF transitions) finds further ones: a phone number
without country code, a card number with dots, an address with a blank before
its @.  It learns from windows of the corpus in which the patterns mark what
they find, with made-up data written in many ways put between their words.
What it finds must still hold what its kind needs (as many digits, a valid
check digit), and never replaces what the patterns found.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshift.llm.batches import array_slices
from snapshift.llm.tagger import Tagger, symbols

KINDS = ("email", "ip", "card", "phone")
LOCAL = r"[A-Za-z0-9._%+-]"
EMAIL = re.compile(LOCAL + r"++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
#: A word that begins before a match can't match where its beginning doesn't, so other places need no trial.
EMAIL_START = re.compile(rf"(?<!{LOCAL})" + EMAIL.pattern)
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def sound(kind: str, text: str) -> bool:
    """Whether text of the right form can be what it looks like."""
    if kind == "email":
        return True
    if kind == "ip":
        parts = [p.lstrip("0") for p in re.findall("[0-9]+", text)]
        return len(parts) == 4 and all(len(p) < 4 and int(p or 0) <= 255 for p in parts)
    digits = "".join(DIGIT.findall(text))
    return 13 <= len(digits) <= 19 and passes_luhn(digits) if kind == "card" else 9 <= len(digits) <= 15


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find, leftmost first and without overlap within a kind; by kind, then place."""
    spans = []
    if "@" in text:
        found = EMAIL_START.search(text)
        while found:
            spans.append(("email", *found.span()))
            found = EMAIL.match(text, found.end()) or EMAIL_START.search(text, found.end())
    if DIGIT.search(text):
        for kind, pattern in (("ip", IP), ("card", CARD), ("phone", PHONE)):
            spans += [(kind, *m.span()) for m in pattern.finditer(text) if sound(kind, m[0])]
    return spans


def likely(kind: str, text: str) -> bool:
    """Whether a tagged piece of text holds what its kind needs."""
    if kind == "email":
        return re.fullmatch(r"[^\s@]+ ?@ ?[^\s@.]+(?: ?\. ?[^\s@.]+)+", text) is not None
    allowed = {"ip": r"[0-9]+(?: ?\[?\.\]? ?[0-9]+){3}", "card": r"[0-9]+(?:[ ./_-]{1,3}[0-9]+)*", "phone": r"[(+]?[0-9][0-9 ()./-]+[0-9]"}
    return re.fullmatch(allowed[kind], text) is not None and sound(kind, text)


def made_up(kind: str | None, draw: random.Random) -> str:
    """Personal data of a kind in one of many forms, or (None) a number that is none; all invented."""
    digits = lambda n: "".join(draw.choice("0123456789") for _ in range(n))
    word = lambda: "".join(draw.choice("abcdefghijklmnopqrstuvwxyzéüñ") for _ in range(draw.randint(2, 8)))
    if kind == "email":
        at, dot = draw.choice(["@", "@", " @ ", "@ "]), draw.choice([".", ".", " . "])
        name = draw.choice([word(), digits(2), word() + "." + word(), word() + digits(2)])
        return name + at + dot.join([draw.choice([word(), word() + digits(1)]), *([word()] if draw.random() < 0.5 else []), draw.choice(["com", "org", "net", "de"])])
    if kind == "ip":
        return draw.choice([".", ".", "[.]", " . "]).join(str(draw.randint(0, 255)) for _ in range(4))
    if kind == "card":
        number = digits(15)
        number += next(d for d in "0123456789" if passes_luhn(number + d))
        return draw.choice(["", "", " ", "-", ".", "/", "  "]).join(number[i : i + 4] for i in range(0, 16, 4))
    if kind == "phone":
        country = draw.choice(["+1 ", "+1 ", "", "", "1-", "001 "])
        return country + draw.choice(["({}) {}-{}", "{}-{}-{}", "{}.{}.{}", "{} {} {}", "{}/{}-{}"]).format(digits(3), digits(3), digits(4))
    shape = draw.choice(["{4}", "{2}", "{3},{3}", "{1}.{2}", "{1}.{1}.{1}", "{2}:{2}", "{4}-{2}-{2}", "{2}/{2}/{4}", "{7}", "{12}", "${3}.{2}", "#{5}", "{3}-{4}", "{2} %", "@{2}"])
    return re.sub(r"\{([0-9]+)\}", lambda m: digits(int(m[1])), shape)


def labelled_windows(docs: DataFrame, text: str, windows: int, length: int = 160) -> list[str]:
    """Up to ``windows`` pieces of text: half from the first digit or @ of a text on, half from anywhere."""
    texts = docs.select(F.col(text).alias("text")).where("text != ''")
    draw = F.xxhash64("text")
    first = F.greatest(F.regexp_instr("text", F.lit("[0-9@]")) - length // 3, F.lit(1))
    somewhere = 1 + F.pmod(F.xxhash64(draw), F.greatest(F.length("text") - length, F.lit(1)))
    found = []
    for place, some in ((first, texts.where(F.col("text").rlike("[0-9@]"))), (somewhere, texts)):
        pieces = some.select(draw.alias("draw"), F.substring("text", place.cast("int"), F.lit(length)).alias("piece")).distinct()
        found += [r.piece for r in pieces.orderBy("draw", "piece").limit(windows // 2).collect()]
    return found


def fit_tagger(docs: DataFrame, text: str = "text", windows: int = 2000, seed: int = 0) -> Tagger:
    """Train the tagger on ``windows`` pieces of the corpus at most, with labelled spans.

    The patterns label each piece.  Most get one or two more spans or harmless
    numbers, invented from the seed, at blanks.  A small corpus' pieces serve
    several times, with other inventions; without texts there are only these.
    """
    draw = random.Random(seed)
    texts, tags = [], []
    for piece in islice(cycle(labelled_windows(docs, text, windows) or [" . "]), windows):
        labels = np.zeros(len(piece), np.uint8)
        for kind, a, b in reversed(pattern_spans(piece)):
            labels[a:b] = 1 + KINDS.index(kind)
        for _ in range(draw.choice([0, 1, 1, 2])):
            gaps = [i for i, c in enumerate(piece) if c == " " and not labels[i]]
            if gaps:
                at, kind = draw.choice(gaps) + 1, draw.choice([*KINDS, None, None])
                new = made_up(kind, draw)
                piece = f"{piece[:at]}{new} {piece[at:]}"
                labels = np.concatenate([labels[:at], np.full(len(new), 1 + KINDS.index(kind) if kind else 0, np.uint8), [0], labels[at:]]).astype(np.uint8)
        texts.append(symbols(piece))
        tags.append(labels)
    tagger = Tagger(1 + len(KINDS), seed=seed)
    tagger.fit(texts, tags, seed=seed)
    return tagger


def tagged_spans(tagger: Tagger, texts: list[str]) -> Iterator[list[Span]]:
    """Per text what the tagger finds and ``likely`` accepts, in order of place."""
    ids = [symbols(t) for t in texts]
    ends = np.cumsum([len(i) for i in ids], dtype=np.int64)
    joined = np.concatenate([*ids, np.zeros(0, np.uint8)])
    tags = tagger.tag_texts(joined, ends, (joined == ord("@")) | (joined >= ord("0")) & (joined <= ord("9")))
    begins = np.append(0, ends)
    cuts = np.union1d(np.flatnonzero(np.diff(tags, prepend=0)), begins)
    spans: list[list[Span]] = [[] for _ in texts]
    for a, b in zip(cuts.tolist(), cuts[1:].tolist()):
        if tags[a]:
            k = int(np.searchsorted(ends, a, "right"))
            a, b = a - int(begins[k]), b - int(begins[k])
            piece = texts[k][a:b]
            a, b = a + len(piece) - len(piece.lstrip(" .,;:-")), b - len(piece) + len(piece.rstrip(" .,;:-("))
            if a < b and likely(KINDS[tags[begins[k] + a] - 1], texts[k][a:b]):
                spans[k].append((KINDS[tags[begins[k] + a] - 1], a, b))
    yield from spans


def personal_spans(tagger: Tagger, text: str = "text") -> Column:
    """All personal data of a text column: an array of ``kind``, ``start``, ``end`` (code points, end exclusive) and ``pattern``.

    Ordered by kind, as in ``KINDS``, and place.  ``pattern`` tells what the
    patterns found from what only the tagger did; the latter never overlaps
    the former.  Null and empty texts have none.
    """

    @F.arrow_udf("array<struct<kind:string,start:int,end:int,pattern:boolean>>")
    def found(texts: pa.Array) -> pa.Array:
        out = []
        for some in array_slices(texts, 1 << 20):
            whole = [t or "" for t in some.to_pylist()]
            for text, more in zip(whole, tagged_spans(tagger, whole)):
                spans = pattern_spans(text)
                more = [s for s in more if all(s[2] <= a or b <= s[1] for _, a, b in spans)]
                rows = [(KINDS.index(k), a, b, True) for k, a, b in spans] + [(KINDS.index(k), a, b, False) for k, a, b in more]
                out.append([{"kind": KINDS[k], "start": a, "end": b, "pattern": p} for k, a, b, p in sorted(rows)])
        return pa.array(out, pa.list_(pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "pattern": pa.bool_()})))

    return found.asNondeterministic()(text)


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data of every document: counts and digest of what the patterns find, and all ``spans`` as text."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    found = docs.select("doc_id", personal_spans(fit_tagger(docs)).alias("found"))
    base = F.filter("found", lambda s: s["pattern"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("bigint")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in KINDS], F.sha2(listed(base), 256).alias("base_sha256"), listed("found").alias("spans"))
