"""Personal data in texts.

Patterns propose spans.  Validators confirm them where numbers carry a checksum:
Luhn's for payment cards, the remainder by 97 for bank accounts.  Words near a
span then raise or lower its score, so that a number without a checksum counts
only beside a word that says what it is.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# In the order in which spans are listed.  The first four stand on their own; the others need a
# checksum or a telling word, and never overlap one of the first.
KINDS = ("email", "ip", "card", "phone", "iban", "local_phone", "national_id")
CERTAIN = KINDS[:4]

# Every pattern takes time in step with the text: no run of characters is tried from more than one start.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
_LOCAL_PHONE = re.compile(r"(?<![0-9(])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])")
_NATIONAL_ID = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")

# Words that speak for and against a kind when they stand within NEAR characters.
NEAR = 40
_CUES = {
    "email": (r"e-?mail|contact|write", r"example"),
    "ip": (r"\bip\b|address|server|host|login", r"version|release|section|chapter"),
    "card": (r"card|visa|credit|debit|payment|cvv", r"order|tracking|serial|isbn"),
    "phone": (r"phone|\btel|call|mobile|fax|whatsapp", r"order|serial"),
    "iban": (r"iban|account|bank|transfer", r"serial"),
    "local_phone": (r"phone|\btel|call|mobile|fax|whatsapp", r"order|serial|isbn"),
    "national_id": (r"\bssn\b|social security|national id|insurance", r"order|serial|isbn"),
}
_CUES = {kind: (re.compile(good, re.I), re.compile(bad, re.I)) for kind, (good, bad) in _CUES.items()}
# Scores without any word; one that speaks for the kind adds 0.3, one against it takes 0.1.
_SCORES = {"email": 0.7, "ip": 0.6, "card": 0.7, "phone": 0.6, "iban": 0.7, "local_phone": 0.3, "national_id": 0.3}

_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of those before it."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def passes_mod97(account: str) -> bool:
    """Whether an international bank account number leaves 1 when divided by 97."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    low = 0  # a name before "@" begins after the last "@" or address
    for match in _DOMAIN.finditer(text):
        at = match.start()
        low = max(low, text.rfind("@", low, at) + 1)
        name = text[low:at]
        size = len(name) - len(name.rstrip(_LOCAL))
        low = at + 1
        if size:
            low = match.end()
            yield at - size, low


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    for match in _IBAN.finditer(text):
        found, end = match[0], len(match[0])
        while end >= 15:  # words in capitals may follow the number
            if passes_mod97(found[:end].replace(" ", "")):
                yield match.start(), match.start() + end
                break
            end = found.rfind(" ", 0, end)


def _proposals(text: str) -> Iterator[tuple[str, int, int]]:
    """Confirmed spans of each kind, by kind and start."""
    yield from (("email", *span) for span in _emails(text))
    for match in _IP.finditer(text):
        parts = [part.lstrip("0") for part in match[0].split(".")]
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            yield "ip", *match.span()
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 13:
            digits = _digits(match[0])
            if 13 <= len(digits) <= 19 and passes_luhn(digits):
                yield "card", *match.span()
    for match in _PHONE.finditer(text):
        if 9 <= len(_digits(match[0])) <= 15:
            yield "phone", *match.span()
    yield from (("iban", *span) for span in _accounts(text))
    yield from (("local_phone", *match.span()) for match in _LOCAL_PHONE.finditer(text))
    yield from (("national_id", *match.span()) for match in _NATIONAL_ID.finditer(text))


def _score(kind: str, text: str, start: int, end: int) -> float:
    around = text[max(0, start - NEAR):start] + "\n" + text[end:end + NEAR]
    good, bad = _CUES[kind]
    return round(_SCORES[kind] + 0.3 * bool(good.search(around)) - 0.1 * bool(bad.search(around)), 1)


def personal_spans(text: str, least: float = 0.5) -> list[dict]:
    """Spans of ``text`` that score at least ``least``, by kind and start."""
    spans, taken = [], None
    for kind, start, end in _proposals(text):
        if kind not in CERTAIN:
            if taken is None:
                certain = sorted((s["start"], s["end"]) for s in spans)
                taken = [s for s, _ in certain], [0, *accumulate((e for _, e in certain), max)]
            if taken[1][bisect_left(taken[0], end)] > start:
                continue
        score = _score(kind, text, start, end)
        if score >= least:
            spans.append({"kind": kind, "start": start, "end": end, "score": score})
    return spans


def find_personal_data(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """``doc_id`` and ``spans`` of each row's whole ``text``: an array of (kind, start, end,
    score), by kind as in ``KINDS``, then start; in code points, the end exclusive.

    At the default ``least`` every confirmed span of the kinds in ``CERTAIN`` is
    reported, whatever stands beside it.  A null or empty text has no spans.
    Rows that repeat an id, or have none, each keep a row of their own.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [personal_spans(text.as_py() or "", least) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, _SPANS)], ["doc_id", "spans"])

    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, spans array<struct<kind:string,start:long,end:long,score:double>>")


def span_text(spans: Column) -> Column:
    """The spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
