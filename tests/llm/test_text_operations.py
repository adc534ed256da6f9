"""Each text operation against a plain version, on small invented texts with odd rows."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from estatelake.llm import line_chunks
from estatelake.llm.credentials import find_credentials
from estatelake.llm.decontamination import find_leaks
from estatelake.llm.host_reputation import Rule, host_reputation, judge_urls
from estatelake.llm.line_chunks import remove_repeated_chunks
from estatelake.llm.near_duplicates import near_duplicate_groups
from estatelake.llm.nearest import nearest_vectors
from estatelake.llm.pieces import decode_texts, encode_texts
from estatelake.llm.quality import TreeSettings, score_quality, text_statistics, train_quality, train_trees
from estatelake.llm.token_counts import count_tokens
from estatelake.llm.toxicity import score_toxicity, train_toxicity

DOCS = "doc_id long, text string, score string, node string"  # with columns that operations use inside
ODD = [None, "", " \n\t ", "a", "Ünï ▁   \U0001F600 Σ", "word " * 40_000]


def _text(rng: random.Random, words: int) -> list[str]:
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 6))) for _ in range(words)]


def _frame(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], DOCS)


def test_near_duplicates_match_all_pairs(spark):
    rng, texts = random.Random(1), list(ODD)
    for _ in range(12):
        base = _text(rng, rng.randint(6, 120))
        for _ in range(rng.randint(1, 9)):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = "changed" + str(rng.random())
            texts.append(" ".join(copy))
    texts += texts[-3:]
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    got = {r.doc_id: r for r in near_duplicate_groups(_frame(spark, texts)).collect()}
    assert [got[i].component_id for i in range(len(texts))] == group
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert all(got[i].kept == (group[i] == i) for i in range(len(texts)))


def test_near_duplicates_within_a_crowd_on_one_template(spark):
    rng = random.Random(11)
    template, texts = _text(rng, 204), []
    for _ in range(200):  # 0.735 alike across pairs, 0.768 within
        both = _text(rng, 5)
        texts += [" ".join(template + both + _text(rng, 31)) for _ in range(2)]
    got = {r.doc_id: r.component_id for r in near_duplicate_groups(_frame(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == [i - i % 2 for i in range(len(texts))]


def test_repeated_passages_stay_once(spark):
    rng = random.Random(2)
    line = lambda n: " ".join(_text(rng, n))
    long, passage = line(60), [line(8) for _ in range(12)]
    texts = ["\n".join([line(5), long, line(5)]), "\n".join([long, line(6)]),
             "\n".join([line(9), *passage]), "\n".join([line(7), line(4), *passage]), "short\nline", "short", *ODD]
    out = {r.doc_id: r for r in remove_repeated_chunks(_frame(spark, texts)).collect()}
    assert out[0].text == texts[0] and out[2].text == texts[2] and long not in out[1].text
    assert len(out[3].text) < len(texts[3]) / 2 and out[3].text.startswith(texts[3].split("\n")[0])
    assert [out[i].text for i in range(4, len(texts))] == texts[4:]


def test_chunks_end_with_the_content(spark):
    rng = random.Random(3)
    passage = [" ".join(_text(rng, 6)) for _ in range(60)]
    starts = []
    for before in (["one"], ["two", "three", "four"]):
        chunks = line_chunks._chunks(F.lit("\n".join(before + passage)), line_chunks.ChunkSettings())
        rows = spark.range(1).select(F.inline(chunks)).collect()
        starts.append([r["at"] - len(before) for r in rows if r["at"] >= len(before) + 2])
    assert starts[0] == starts[1] and 5 < len(starts[0]) < 40


def test_only_equal_text_is_removed(spark, monkeypatch):
    rng = random.Random(4)
    texts = [" ".join(_text(rng, 60)) for _ in range(2)]
    docs = _frame(spark, [*texts, texts[0]])

    def same_hash(keyed, settings):  # as if the hashes of all lines were equal
        first = keyed.where("doc_id = 0").select(F.struct("doc_id", "row_key", F.lit(0).alias("at")).alias("source"))
        return keyed.where("doc_id > 0").select("doc_id", "row_key", F.lit(0).alias("at")).crossJoin(first)

    monkeypatch.setattr(line_chunks, "repeated_lines", same_hash)
    assert {r.doc_id: r.text for r in remove_repeated_chunks(docs).collect()} == {0: texts[0], 1: texts[1], 2: ""}


def test_passages_of_few_lines_go_whole(spark):
    rng = random.Random(12)
    line = lambda n: " ".join(_text(rng, n))
    texts, want = [], []
    for lines in (2, 3, 4, 6, 20):
        passage = [line(60 // lines + 1) for _ in range(lines)]
        for copy in range(6):
            above, below = [line(7), line(8)], [line(9)]
            texts.append("\n".join(above + passage + below))
            want.append("\n".join(above + below) if copy else texts[-1])
    texts += ["\n\n" + texts[0] + "\n\n", "a\n\nb", "b\n\na"]
    want += ["", "a\n\nb", "b\n\na"]
    out = remove_repeated_chunks(_frame(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in out] == want
    assert [r.removed_chunks for r in out] == [int(t != w) for t, w in zip(texts, want)]


def _without_repeats(texts, least):
    """Each text without the stretches of lines that occur earlier pair by pair, if they have enough words."""
    seen, out = set(), []
    for text in texts:
        lines = text.split("\n")
        pairs = [tuple(lines[i:i + 2]) for i in range(len(lines) - 1)]
        gone = [False] * len(lines)
        for i, line in enumerate(lines):
            if len(line.split()) >= least:
                gone[i] |= line in seen
                seen.add(line)
        for i, pair in enumerate(pairs):
            if pair in seen:
                gone[i] = gone[i + 1] = True
            seen.add(pair)
        kept, i = [], 0
        while i < len(lines):
            j = i
            while j < len(lines) and gone[j] == gone[i]:
                j += 1
            if not gone[i] or len(" ".join(lines[i:j]).split()) < least:
                kept += lines[i:j]
            i = j
        out.append("\n".join(kept))
    return out


def test_removed_passages_match_a_plain_version(spark):
    rng = random.Random(21)
    lines = [" ".join(_text(rng, rng.choice([1, 2, 9, 20, 49, 50, 60]))) for _ in range(60)]
    texts = []
    for _ in range(250):
        start = rng.randrange(60)
        texts.append("\n".join(rng.choices(lines, k=rng.randint(0, 4)) + lines[start:start + rng.randint(1, 9)] + [" ".join(_text(rng, 5))]))
    out = remove_repeated_chunks(_frame(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in out] == _without_repeats(texts, 50)
    assert [r.removed_chunks > 0 for r in out] == [r.text != t for r, t in zip(out, texts)]


def test_short_lines_that_many_texts_have_stay(spark):
    texts = ["Is it open?\nYes.\nNo.", "Is it far?\nYes.\nNo.", "if (a) {\n}\n}\n", "if (b) {\n}\n}\n"]
    out = remove_repeated_chunks(_frame(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in out] == texts and not any(r.removed_chunks for r in out)
    assert remove_repeated_chunks(_frame(spark, texts).limit(0)).count() == 0


def test_credentials_alone_and_in_parts(spark):
    # Made-up credentials.
    texts = ["é token = 'abcdefghijkl' AKIAABCDEFGHIJKLMN0 0123456789abcdef", "token = secret = abcdefghijklmnop",
             "user: bob password: hunter2 at db://host", "password: hunter2", "user: bob" + " " * 900 + "password: hunter2", *ODD]
    out = {r.doc_id: r for r in find_credentials(_frame(spark, texts)).collect()}
    spans = lambda kind, i: [texts[i][s["from"]:s["to"]] for s in out[i][kind]]
    assert spans("assign", 0) == ["token = 'abcdefghijkl"] and spans("access", 0) == ["AKIAABCDEFGHIJKLMN0"]
    assert spans("hex", 0) == ["0123456789abcdef"] and not out[1].assign
    assert spans("linked", 2) == ["password: hunter2"] and not out[3].linked and not out[4].linked
    assert len(out) == len(texts)


def test_credential_spans_match_the_plain_patterns(spark):
    rng = random.Random(22)  # made-up credentials
    pieces = ["token=", "Secret : '", "api_key=", "abc123", "AKIA", "AKIAQ", "0123456789abcdef", "ABCDEFGHIJKLMNOP", " ", "\n", "é", "\U0001F600", '"', "=", "passwd"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(1, 30))) for _ in range(300)] + ["token=abcdefghijklmn\n" * 5000]
    out = {r.doc_id: r for r in find_credentials(_frame(spark, texts)).collect()}
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for i, text in enumerate(texts):
        spans = lambda kind: [(s["from"], s["to"]) for s in out[i][kind]]
        assert spans("assign") == [m.span() for m in re.finditer(assign, text, re.I | re.A) if len(m[2]) >= 12]
        assert spans("access") == [m.span() for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        assert spans("hex") == [m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]


def test_rows_without_an_id_keep_their_linked_credentials(spark):
    text = "user: bob password: hunter2 at db://host"  # made up
    docs = spark.createDataFrame([(None, text), (None, "nothing"), (1, text), (1, text)], "doc_id long, text string")
    assert sorted((str(r.doc_id), len(r.linked)) for r in find_credentials(docs).collect()) == [("1", 1), ("1", 1), ("None", 0), ("None", 1)]
    assert find_credentials(docs.limit(0)).count() == 0


def test_pieces_and_counts(spark):
    folder = os.environ["TOKENIZER_DIR"]
    texts = [*ODD, "<|endoftext|>It's 12 o'clock.  Two  spaces\n\nand lines"]
    model = f"{folder}/piece_bpe_32k.model"
    back = decode_texts(encode_texts(_frame(spark, texts), model), model).orderBy("doc_id").collect()
    assert [r.decoded for r in back] == texts and back[0].token_ids is None and back[1].token_ids == []
    from tokenizers import Tokenizer
    exact = Tokenizer.from_file(f"{folder}/word_bpe_49k.json")
    counted = count_tokens(_frame(spark, texts), f"{folder}/word_bpe_49k.json").orderBy("doc_id").collect()
    assert [r.n_tokens for r in counted] == [len(exact.encode(t or "", add_special_tokens=False).ids) for t in texts]
    assert [r.n_bytes for r in counted] == [len((t or "").encode()) for t in texts]


def test_nearest_vectors_match_all_scores(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(300, 8)).tolist()
    vectors[5] = vectors[6] = vectors[7]
    odd = [(900, None), (950, [None] * 8), (951, [float("nan")] * 8), (952, [])]
    rows = spark.createDataFrame([*enumerate(vectors), *odd], "vec_id long, embedding array<double>")
    whole = np.floor(np.array(vectors) * 256)
    want = set()
    for q in range(0, 300, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        want |= {(q, n + 1, int(i), int(scores[i])) for n, i in enumerate(best)}
    assert {tuple(r) for r in nearest_vectors(rows.where("vec_id % 50 = 0"), rows).collect()} == want
    assert nearest_vectors(rows.limit(0), rows.limit(0)).count() == 0


def test_urls_by_rule_and_reputation(spark):
    rules = (Rule("org", "/", "allow"), Rule("a.org", "/x/", "block"))
    pages = [("http://WWW.a.org/x/1?q", "block"), ("http://a.org/y", "allow"), ("http://bad.com/1", "block"),
             ("http://new.com", "allow"), ("none", "allow"), (None, "allow"), ("", "allow")]
    outcomes = [(f"http://bad.com/{i}", False) for i in range(60)] + [(f"http://good{i % 6}.com/{i}", True) for i in range(90)]
    outcomes = spark.createDataFrame([*outcomes, (None, None)], "url string, good boolean")
    frame = spark.createDataFrame([(i, u) for i, (u, _) in enumerate(pages)], "page_id long, url string")
    out = judge_urls(frame, outcomes, rules).orderBy("page_id").collect()
    assert [r.verdict for r in out] == [v for _, v in pages] and out[0].host == "www.a.org" and out[0].path == "/x/1"
    assert host_reputation(spark.createDataFrame([], "host string, good boolean")).count() == 0


def test_leaks_survive_edits(spark):
    rng = random.Random(5)
    items = [_text(rng, 30) for _ in range(20)]
    edited = list(items[1])
    edited[9], edited[20] = "other", "words here"
    texts = [" ".join(_text(rng, 200) + items[0] + _text(rng, 50)), " ".join(_text(rng, 9) + edited), " ".join(_text(rng, 400)), *ODD]
    bench = spark.createDataFrame([*((i, " ".join(x)) for i, x in enumerate(items)), (90, None), (91, "two words")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(_frame(spark, texts), bench).collect()} == {(0, 0), (1, 1)}
    assert find_leaks(_frame(spark, texts), bench.limit(0)).count() == 0


def test_leaks_survive_a_change_in_every_fifth_word(spark):
    rng = random.Random(15)
    items = [_text(rng, 40) for _ in range(20)]
    copies = [" ".join(f"other{i}" if i % 5 == 2 else w for i, w in enumerate(item)) for item in items]
    bench = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    for texts in (copies, copies + [" ".join(x) for x in items]):  # without and with exact copies elsewhere
        found = {(r.doc_id, r.item_id): r.score for r in find_leaks(_frame(spark, texts), bench).collect()}
        assert set(found) == {(i, i % 20) for i in range(len(texts))}
        assert all(found[i, i] == 0.6 for i in range(20))


def test_trees_learn_an_interaction():
    rng = np.random.default_rng(6)
    rows = rng.uniform(size=(4000, 3)).astype(np.float32)
    labels = ((rows[:, 0] > 0.5) ^ (rows[:, 2] > 0.3)).astype(float)
    score = train_trees(rows[:3000], labels[:3000], TreeSettings()).score(rows[3000:])
    assert ((score > 0.5) == labels[3000:]).mean() > 0.95
    assert (text_statistics(pa.array([None, ""], pa.string())) == 0).all()


@pytest.mark.parametrize("column, train, score, least", [("quality", train_quality, score_quality, 0.98),
                                                         ("toxic", train_toxicity, score_toxicity, 0.93)])
def test_classifiers_on_held_out_documents(spark, data_dir, column, train, score, least):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet").selectExpr("doc_id", f"{column} AS label")
    model = train(docs, labels.where("doc_id % 4 > 0"))
    rows = score(docs.select("doc_id", "text"), model).join(labels.where("doc_id % 4 = 0"), "doc_id").select("score", "label").collect()
    assert sum((r.score >= 0.3) == r.label for r in rows) / len(rows) > least
    odd = score(_frame(spark, ODD), model).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score <= 1 for r in odd)
    assert score(docs.limit(0), train(docs.limit(0), labels.limit(0))).count() == 0
