"""Personal data against the plain patterns, and the checks beside them.  All addresses and numbers are made up."""

from __future__ import annotations

import random
import re
import time

from estatelake.llm.personal_data import CERTAIN, find_personal_data, passes_luhn, passes_mod97, personal_spans
from estatelake.llm.queries import personal_data

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _valid(kind, text):
    digits = [int(c) for c in text if c in "0123456789"]
    if kind == "ip":
        return all(int(x) <= 255 for x in text.split("."))
    if kind == "card":
        total = sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(reversed(digits)))
        return 13 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def _plain(text):
    return [(kind, m.start(), m.end()) for kind in CERTAIN for m in re.finditer(PLAIN[kind], text or "") if _valid(kind, m[0])]


def _certain(spans):
    return [(s["kind"], s["start"], s["end"]) for s in spans if s["kind"] in CERTAIN]


def test_certain_kinds_match_the_plain_patterns():
    rng = random.Random(1)
    pieces = ["a", "b_c", "@", "@x.y", ".", "-", " ", "+", "1", "25", "300", "0255", "4111 1111 1111 1111", "4111-1111-1111-1112",
              "+1 (509) 555-6973", "(", ")", "é", "٣", "\n", "bob@mail.example.com", "10.0.0.1", "order ", "version "]
    for _ in range(20_000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 14)))
        assert _certain(personal_spans(text)) == _plain(text), text


def test_checksums():
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")
    assert passes_mod97("GB82WEST12345698765432") and not passes_mod97("GB82WEST12345698765433")


def test_words_nearby_decide_about_numbers_without_a_checksum():
    kinds = lambda text: [s["kind"] for s in personal_spans(text)]
    assert kinds("call 509-555-6973 now") == ["local_phone"] and kinds("part 509-555-6973 sold") == []
    assert kinds("her SSN is 078-05-1120") == ["national_id"] and kinds("order 078-05-1120") == []
    assert kinds("call +1 509-555-6973") == ["phone"]  # not the part without the country as well
    found = personal_spans("to GB82 WEST 1234 5698 7654 32 AND MORE")
    assert [(s["kind"], s["start"], s["end"]) for s in found] == [("iban", 3, 30)]
    assert kinds("to GB82 WEST 1234 5698 7654 33") == []
    near, far = personal_spans("server 10.0.0.1")[0], personal_spans("version 10.0.0.1")[0]
    assert near["score"] > far["score"] >= 0.5


def test_long_texts_take_time_in_step_with_their_length():
    start = time.monotonic()
    for piece in ("a", "1", "1.", "@", "a@b", "+1", "+", "1 ", "A1", "(555) ", "a@b.c "):
        personal_spans(piece * (600_000 // len(piece)))
    assert time.monotonic() - start < 60


def test_every_row_has_its_spans(spark, scratch_dir):
    texts = [None, "", "é bob@mail.example.com", "bob@mail.example.com 4111 1111 1111 1111, 10.1.2.3", "x" * 200_000]
    rows = [*enumerate(texts), (3, texts[3]), (None, texts[2])]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, spans string")
    got = sorted((repr(r.doc_id), _certain(r.spans)) for r in find_personal_data(docs).collect())
    assert got == sorted((repr(i), _plain(t)) for i, t in rows)
    assert find_personal_data(docs.limit(0)).count() == 0
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    out = {r.doc_id: r for r in personal_data(spark, scratch_dir).collect()}
    assert out[3].asDict() | {"base_sha256": ""} == {
        "doc_id": 3, "n_email": 1, "n_ip": 1, "n_card": 1, "n_phone": 0, "base_sha256": "", "spans": "email:0:20,ip:42:50,card:21:40"}
    assert out[0].spans == "" and out[0].base_sha256.startswith("e3b0c442")
