"""Rule figures, archives, decoded texts and the whole pipeline against plain Python. All rows are made up."""

import hashlib
import os
import random
import re

import corpus_pipeline
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aerocast.llm import exact_dedup, host_rules, near_duplicates, repeated_passages, text_quality, web_archive
from aerocast.llm.chunk_encoding import decode_ids, encode_texts
from tests.llm.conftest import ODD, SCHEMA, prose
from tests.llm.test_tokens import PIECES, ids_of

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_rule_figures(documents):
    rng = random.Random(6)
    words = ["a", "bb", "#1", "é|", "<x>", "😀", "\xa0", "w"]
    rows = [*ODD, (8, "a " * 5000 + prose(1, 3000)), *[(i, "".join(
        rng.choice(words) + rng.choice([" ", " ", "\n", "\t\r", "  "]) for _ in range(rng.randint(1, 60)))) for i in range(20, 300)]]
    want = {}
    for i, text in rows:
        text = text or ""
        w = WORD.findall(text)
        lines = [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(w[k : k + 8]) for k in range(len(w) - 7)]
        seen = {x for x in windows if windows.count(x) > 1} if len(windows) < 500 else {tuple(["a"] * 8)}
        repeated = len({j for k, x in enumerate(windows) if x in seen for j in range(k, k + 8)})
        want[i] = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated,
                   len(w) < 20 or 100 * repeated > 30 * len(w))
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in host_rules.judge(documents(rows)).collect()}
    assert got == {i: x for i, x in want.items() if i is not None}


def test_archived_records(spark, scratch):
    rng = random.Random(7)
    rows = [(i, "u", rng.choice(["", "x" * 999, "x" * 1000, "é" * 500, "é" * 499, "y" * 5000, f"{i}" * 400, None])) for i in range(200)]
    web_archive.write_archives(spark.createDataFrame(rows, "page_id bigint, url string, html string").repartition(5), f"{scratch}/warc")
    payloads = {i: (t or "").encode() for i, _, t in rows}
    last = {p: i for i, p in sorted(payloads.items())}
    want = {i: (len(p), hashlib.sha1(p).hexdigest(), *(("revisit", last[p]) if len(p) >= 1000 and last[p] != i else ("response", None)))
            for i, p in payloads.items()}
    got = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in web_archive.read_archives(spark, f"{scratch}/warc", 3000).collect()}
    assert got == want


def test_decoded_texts(documents, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    tokenizer, rng = Tokenizer.from_file(path), random.Random(8)
    rows = [r for r in ODD if r[0] is not None] + [(i, "".join(rng.choices(PIECES, k=30))) for i in range(20, 200)] + [(300, prose(3, 5000)), (301, prose(3, 5000))]
    got = {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded) for r in decode_ids(encode_texts(documents(rows), path), path).collect()}
    for i, text in rows:
        ids = ids_of(tokenizer, text)
        plain = tokenizer.decode(tokenizer.encode(text or "", add_special_tokens=False).ids, skip_special_tokens=False)
        assert got[i] == (len(ids) // 4, hashlib.sha256(ids).hexdigest(), plain)


def test_pipeline(spark, scratch, tokenizers_dir):
    """Junk, an exact copy and a near copy go; a shared passage is cut out; all that is left is packed."""
    passage = prose(50, 80)
    near = prose(4, 300).split()
    texts = {1: prose(1, 90), 2: prose(2, 90), 3: prose(2, 90), 4: " ".join(near), 5: " ".join([*near[:-3], "other", "end"]), 6: "short", 7: None,
             8: f"{prose(8, 60)} {passage} {prose(9, 60)}", 9: f"{prose(10, 60)} {passage}"}
    rows = [(i, t, "en", "host", len(t or ""), "own") for i, t in texts.items()]
    frame = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("kept", "new_text")
    frame.write.parquet(f"{scratch}/documents.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    left = []
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == frame.columns
        left.append({r.doc_id for r in docs.select("doc_id").collect()})
    assert left == [{1, 2, 3, 4, 5, 8, 9}, {1, 3, 4, 5, 8, 9}, {1, 3, 4, 8, 9}, {1, 3, 4, 8, 9}]
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert kept == {1: texts[1], 3: texts[3], 4: texts[4], 8: f"{prose(8, 60)} {prose(9, 60)}", 9: prose(10, 60)}
    tokenizer = Tokenizer.from_file(os.path.join(tokenizers_dir, "word_bpe_49k.json"))
    packed = corpus_pipeline.run(spark, scratch).groupBy("doc_id").agg(F.sum("length").alias("n")).collect()
    assert {r.doc_id: r.n for r in packed} == {i: len(tokenizer.encode(t, add_special_tokens=False).ids) + 1 for i, t in kept.items()}


def test_empty_tables(spark, documents, tokenizers_dir, scratch):
    none = documents([])
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    for found in (host_rules.judge(none), exact_dedup.resolve_copies(none), near_duplicates.near_duplicate_groups(none),
                  repeated_passages.remove_repeats(none), text_quality.classify(none, labels), decode_ids(encode_texts(none, path), path)):
        assert found.collect() == []
