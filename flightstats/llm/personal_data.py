"""Personal data in texts, plain or disguised, with its place in the original text.

Plain identifiers are matched in the text as it stands. For disguised ones, small transducers rewrite the text:
look-alike letters and full-width signs become ASCII, spelled digits become digits, "(at)" and " dot " become
signs. Each written character keeps the place it came from, so spans found in the rewritten text map back to
the original's characters.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightstats.llm.tasks import map_slices

KINDS = ("email", "ip", "card", "phone")
#: No pattern tries the same characters again and again, so the time grows with the text's length. An address is found
#: from its "@", and takes the run of `_LOCAL` before it.
_PATTERNS = {
    "email": re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"),
    "ip": re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    "card": re.compile(r"[0-9](?:[\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
#: Every match of the other patterns lies in one such run of characters.
_NUMBER_RUN = re.compile(r"[0-9+][0-9\x20().-]{6,}")

#: Letters that look like an ASCII letter, and that letter.
LOOK_ALIKES = {
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "х": "x", "у": "y", "і": "i", "ј": "j", "ѕ": "s", "ԁ": "d", "һ": "h",
    "А": "A", "В": "B", "Е": "E", "К": "K", "М": "M", "Н": "H", "О": "O", "Р": "P", "С": "C", "Т": "T", "Х": "X",
    "α": "a", "ο": "o", "ν": "v", "ι": "i", "κ": "k", "ρ": "p", "τ": "t", "․": ".", "‐": "-", "‑": "-", "–": "-", "\u00a0": " ",
}
_FOLDED = str.maketrans(LOOK_ALIKES | {chr(0xFEE0 + c): chr(c) for c in range(0x21, 0x7F)})
DIGIT_WORDS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}

#: Ends of host names that make a plain "at" part of an address: common domains, countries, and names kept for examples.
TOP_DOMAINS = (
    "com org net edu gov mil int info biz name pro app dev online shop site cloud tech blog eu"
    " ar at au be bg br ca ch cl cn co cz de dk ee es fi fr gr hk hr hu id ie il in io is it jp kr lt lu lv mx my nl no nz pe ph pl pt ro rs ru se sg"
    " si sk th tr tw ua uk us vn za"
    " example invalid localhost test"
).split()

_DIGIT = "|".join(DIGIT_WORDS)
_HOST = rf"(?:[a-z0-9-]{{1,63}}(?:\s{{1,3}}dot\s{{1,3}}|\.)){{1,5}}(?:{'|'.join(TOP_DOMAINS)})(?![a-z0-9-]|\.[a-z0-9])"
_SIGN = r"[\[({<]\s{0,3}(?:at|dot|@|\.|punkt|punto|arroba)\s{0,3}[\])}>]"
#: Something a transducer would change: a sign in brackets, "at" before a host name, "dot", a spelled digit.
_DISGUISE = re.compile(
    rf"(?i:\s{{0,3}}{_SIGN}\s{{0,3}})"
    rf"|(?i:(?<=[a-z0-9])\s{{1,3}}at\s{{1,3}}(?={_HOST}))|(?i:(?<=[a-z0-9])\s{{1,3}}dot\s{{1,3}}(?=[a-z0-9-]))"
    rf"|(?i:\b(?:{_DIGIT})\b(?:[\s-]{{1,3}}(?=(?:{_DIGIT})\b))?)"
)


def _luhn(digits: str) -> bool:
    doubled = [int(c) * 2 for c in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _valid(kind: str, found: str) -> bool:
    digits = re.sub("[^0-9]", "", found) if kind != "email" else ""
    if kind == "ip":
        return all(int(part[-400:]) <= 255 and not part[:-400].strip("0") for part in found.split("."))
    return kind == "email" or (16 <= len(digits) <= 19 and _luhn(digits) if kind == "card" else 8 <= len(digits) <= 15)


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of every identifier written plainly: leftmost, without overlaps within a kind."""
    spans, last = [], 0
    for m in _PATTERNS["email"].finditer(text):
        if m.start() > last and text[m.start() - 1] in _LOCAL:
            spans.append(("email", last + len(text[last : m.start()].rstrip(_LOCAL)), m.end()))
            last = m.end()
    runs = [(kind, *m.span()) for m in _NUMBER_RUN.finditer(text) for kind in KINDS[1:]]
    return spans + [(kind, *m.span()) for kind, start, end in runs for m in _PATTERNS[kind].finditer(text, start, end) if _valid(kind, m[0])]


def rewritten(text: str) -> tuple[str, Sequence[int]]:
    """The text without disguises, and for each of its characters the place in `text` it came from (and the
    end of `text`)."""
    folded = text.translate(_FOLDED)
    out, places, last = [], [], 0
    for m in _DISGUISE.finditer(folded):
        word = m[0].strip("[](){}<> \t\r\n-").lower()
        sign = DIGIT_WORDS.get(word) or ("@" if word in ("at", "@", "arroba") else ".")
        out += [folded[last : m.start()], sign]
        places += [*range(last, m.start()), m.start()]
        last = m.end()
    return "".join(out) + folded[last:], [*places, *range(last, len(text) + 1)] if places else range(len(text) + 1)


def disguised_spans(text: str) -> list[tuple[str, int, int]]:
    """Identifiers that show only in the rewritten text, as places of the original."""
    clear, places = rewritten(text)
    if clear == text:
        return []
    spans = []
    for kind, start, end in plain_spans(clear):
        first, last = places[start], places[end]
        while last > first and text[last - 1].isspace():
            last -= 1
        while text[first].isspace():
            first += 1
        spans.append((kind, first, last))
    return spans


def all_spans(text: str | None) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """Plain spans, and disguised ones that overlap no plain one of their kind; by kind, then start."""
    order = lambda s: (KINDS.index(s[0]), s[1])
    plain = sorted(plain_spans(text or ""), key=order)
    ends = {kind: [p[2] for p in plain if p[0] == kind] for kind in KINDS}
    starts = {kind: [p[1] for p in plain if p[0] == kind] + [len(text or "") + 1] for kind in KINDS}
    # The first plain span that ends behind a disguised one's start must also begin behind its end.
    more = [s for s in disguised_spans(text or "") if starts[s[0]][bisect_left(ends[s[0]], s[1] + 1)] >= s[2]]
    return plain, sorted(more, key=order)


def masked(text: str) -> str:
    """The text with every identifier replaced by its kind in angle brackets."""
    out, last = [], 0
    for kind, start, end in sorted(sum(all_spans(text), []), key=lambda s: (s[1], -s[2])):
        if start >= last:
            out += [text[last:start], f"<{kind}>"]
        last = max(last, end)
    return "".join(out) + text[last:]


def find_personal_data(documents: DataFrame) -> DataFrame:
    """`doc_id` and `spans`, an array of (kind, start, end, disguised) in code points, end exclusive, for every
    row; an empty array where the text is null or holds nothing."""
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("disguised", pa.bool_())])

    def find(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = []
        for text in batch.column("text").to_pylist():
            plain, more = all_spans(text)
            found.append([{"kind": k, "start": a, "end": b, "disguised": d} for d, some in ((False, plain), (True, more)) for k, a, b in some])
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(kind))], ["doc_id", "spans"])

    return map_slices(documents.select("doc_id", F.col("text").cast("string")), find,
        f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, spans array<struct<kind: string, start: bigint, end: bigint, disguised: boolean>>")


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """`documents` with identifiers in `text` replaced by their kind; null texts stay null and every other
    column is passed on."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = [t if t is None else masked(t) for t in batch.column(at).to_pylist()]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return documents.mapInArrow(run, documents.schema)


def document_identifiers(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and places of personal data in every document; `base_sha256` is the digest of the plain spans."""
    found = find_personal_data(spark.read.parquet(f"{tables}/documents.parquet"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    plain = F.filter("spans", lambda s: ~s["disguised"])
    rank = lambda s: F.array_position(F.array(*map(F.lit, KINDS)), s["kind"])
    ordered = F.array_sort(F.transform("spans", lambda s: F.struct(rank(s).alias("rank"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return found.select(
        "doc_id",
        *[F.size(F.array_remove(F.transform(plain, lambda s: s["kind"] == kind), False)).cast("long").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(listed(plain), 256).alias("base_sha256"),
        listed(ordered).alias("spans"),
    )
