"""Token alignment, window packing and the filter audit against brute-force versions, over texts made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import uuid
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from pulsekit.llm import filter_audit, token_alignment, window_packing
from pulsekit.llm.jobs import tokenizer_file
from pulsekit.llm.segments import SegmentEncoder

BYTES, PIECES = tokenizer_file(name="byte_bpe_50k.json"), tokenizer_file(name="piece_bpe_32k.model")
SCHEMA = "doc_id long, text string, lang string, a int, b int, block long, length long, digest string"


def _texts() -> list[str | None]:
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdefghijéñß", k=rng.randint(1, 9))) for _ in range(500)]
    prose = lambda n: " ".join(rng.choice(words) + rng.choice(["", "", "", ",", ".", "!\n", "'s"]) for _ in range(n))
    odd = ["", None, "a", " ", "\n", "  a", " a  ", "a \n b\n\n c  \n", "x<|endoftext|> y", "x <|endoftext|>  y", "a  b", "a　 　b", "é à  ß",
           "a\r\n b\x1c c\x85 d;\r\n e", "don't 'tis 12 34.5 !! ?? \t\t z", "中文 测试 。 ok", "“quote” – x…  y  z", "a" * 5000, "- " * 3000,
           "lower ▁ one", "x▁y z", "<s> </s> <0x41> <unk>", "-" * 3000, "\0 a\0", "a" + " " * 77 + "b", "same text", "same text"]
    return odd + [prose(rng.choice([3, 40, 300])) for _ in range(60)] + [prose(9000)]


TEXTS = _texts()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(None if i == 3 else i, t, ("en", "fr", None, "")[i % 4], 1, 2, 3, 4, "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows + [rows[4]], SCHEMA).repartition(4)


def test_known_segments_give_the_tokenizers_own_ids():
    encoder, tokenizer = SegmentEncoder(BYTES), Tokenizer.from_file(BYTES)
    for texts in (TEXTS[::2], TEXTS[1::2], TEXTS):
        ids, bounds = encoder.encode(pa.array(texts, pa.string()), 1)
        for i, text in enumerate(texts):
            assert ids[bounds[i]:bounds[i + 1]].tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]


def test_windows_are_full_and_hold_every_token(docs):
    pieces = window_packing.pack_windows(docs, BYTES).toPandas().sort_values(["sequence_id", "offset"])
    assert (pieces.groupby("sequence_id")["length"].cumsum() - pieces["length"] == pieces["offset"]).all()
    sizes = pieces.groupby("sequence_id")["length"].sum()
    assert all(n <= 2048 and n & n - 1 == 0 for n in sizes)
    tokenizer, joined = Tokenizer.from_file(BYTES), defaultdict(list)
    for p in pieces.sort_values("start").itertuples():
        assert p.doc_id in (3, 4) or p.doc_id != p.doc_id or len(joined[p.doc_id]) == p.start
        joined[p.doc_id] += np.frombuffer(p.ids, "<u4").tolist()
    for i, text in enumerate(TEXTS):
        if i not in (3, 4):
            assert joined[i] == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    assert pieces["length"].sum() == sum(len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for t in [*TEXTS, TEXTS[4]])
    report = window_packing.window_report(docs, BYTES).collect()
    sums = {(p.doc_id, p.start): zlib.crc32(p.ids) for p in pieces.itertuples() if p.doc_id == p.doc_id}
    assert {(r.doc_id, r.start): r.ids_crc32 for r in report if r.doc_id is not None}.keys() >= {(i, 0) for i in range(5, len(TEXTS))}
    assert all(sums.get((r.doc_id, r.start), r.ids_crc32) == r.ids_crc32 for r in report)
    assert window_packing.window_report(docs.limit(0), BYTES).count() == 0


def test_the_fullest_window_is_found():
    rng = random.Random(1)
    for _ in range(50):
        lengths = Counter(rng.choices(range(5, 60), k=9))
        fill = window_packing.closest_fill(100, sorted(lengths.items(), reverse=True))
        sums = {sum(c) for n in range(10) for c in itertools.combinations(list(lengths.elements()), n)}
        assert sum(n * k for n, k in fill.items()) == max(s for s in sums if s <= 100)
        assert all(k <= lengths[n] for n, k in fill.items())


def _aligned(texts):
    a, b = Tokenizer.from_file(BYTES), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    a.encode_special_tokens = True
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(x): x for x in printable} | {chr(256 + n): x for n, x in enumerate(x for x in range(256) if x not in printable)}
    value_b = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    out, count = [], Counter()
    for text in texts:
        ids = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        values = [bytes(byte[c] for c in a.id_to_token(i)) for i in ids[0]], [value_b(i) for i in ids[1]]
        if not text or any(b"".join(v) != (" " + text).encode() for v in values):
            out.append(([], Counter()))
            continue
        ends = [np.cumsum([len(x) for x in v]) for v in values]
        both = sorted(set(ends[0]) & set(ends[1]))
        groups = [([], []) for _ in both]
        for side in (0, 1):
            for i, g in zip(ids[side], np.searchsorted(both, ends[side])):
                groups[g][side].append(i)
        links = Counter()
        for left, right in groups:
            for (i, m), (j, n) in itertools.product(Counter(left).items(), Counter(right).items()):
                links[i, j] += m * n
        count.update(links.keys())
        out.append((groups, links))
    return out, count


def test_aligned_tokens_match_brute_force(docs):
    aligned, count = _aligned([*TEXTS, TEXTS[4]])
    most = defaultdict(int)
    for (i, _), n in count.items():
        most[i] = max(most[i], n)
    want = []
    for i, (groups, links) in enumerate(aligned):
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        want.append((None if i == 3 else 4 if i == len(TEXTS) else i, sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), sum(links.values()),
                     sum(n for k, n in links.items() if count[k] == most[k[0]]), sum(n * count[k] for k, n in links.items()),
                     hashlib.sha256(text.encode()).hexdigest() if groups else ""))
    got = token_alignment.alignment_report(docs, BYTES, PIECES)
    assert sorted(map(str, (tuple(r) for r in got.collect()))) == sorted(map(str, want))
    index = token_alignment.pair_index(docs, BYTES, PIECES)
    pairs = {(r.a, r.b): (r.documents, r.links) for r in token_alignment.linked_pairs(index).collect()}
    total = sum((links for _, links in aligned), Counter())
    assert pairs == {k: (n, total[k]) for k, n in count.items()}
    assert token_alignment.alignment_report(docs.limit(0), BYTES, PIECES).count() == 0


def test_postings_keep_documents_and_links():
    rng, size = np.random.default_rng(4), 3000
    entries = Counter()
    for pair, documents in enumerate((1, 3, 186, 187, 188, 2999, 40)):
        for d in rng.choice(size, documents, replace=False):
            entries[pair, int(d)] = int(rng.choice([1, 1, 2, 7, 8, 20_000]))
    keys = [(p << 16 | d) << 13 | part for (p, d), n in entries.items() for part in [8191] * (n // 8191) + [n % 8191]]
    written = token_alignment.write_postings(np.array(keys), size)
    row, document, links = token_alignment.read_postings(written["documents"], written["bitmap"], written["planes"], size)
    assert dict(zip(zip(written["pair"][row].tolist(), document.tolist()), links.tolist())) == dict(entries)


def _audit(rows, labels):
    least, cells = {}, Counter()
    for i, text, _ in rows:
        if i is not None:
            least[text or ""] = min(i, least.get(text or "", 2**63))
    for i, text, lang in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
                 "D": bool(re.search("[#$%&*|]", text)), "E": i is not None and least[text] < i}
        good, toxic = (any(i is not None and x[0] == i and x[k] == 1 for x in labels) for k in (1, 2))
        cells[lang or "", frozenset(k for k, v in fails.items() if v), good, toxic] += 1
    out = {}
    for part in {c[0] for c in cells}:
        own, share = [(c[1:], n) for c, n in cells.items() if c[0] == part], Counter()
        for order in map("".join, itertools.permutations("ABCDE")):
            for k, f in enumerate(order):
                before = set(order[:k])
                gone = [(c, n) for c, n in own if f in c[0] and not c[0] & before]
                share[f] += sum(n for _, n in gone)
                out[part, order, k + 1] = [sum(n for c, n in own if not c[0] & (before | {f})), sum(n for _, n in gone),
                                           sum(n for c, n in own if f in c[0] and c[0] & before), sum(n for c, n in own if c[0] == {f}),
                                           sum(n for c, n in gone if c[1]), sum(n for c, n in gone if c[2])]
        for (p, order, k), values in out.items():
            if p == part:
                values.append(share[order[k - 1]])
    return out


def test_filter_audit_retracts_when_smaller_ids_arrive(spark, scratch):
    rng = random.Random(3)
    long = [" ".join(str(rng.random()) for _ in range(250)) for _ in range(3)]
    texts = [*long, "SHOUT", "a & b", None, "", "word " * 300, long[0] + " #"]
    rows = [(i, rng.choice(texts), rng.choice(["en", "de", None, ""])) for i in range(90, 0, -1)]
    rows += [(None, long[0], "en"), (None, None, None), (-5, long[0], "de"), (-5, long[0], "de"), (-5, long[0], "en")]
    labels = [(i, i % 2, i % 3 == 0 and 1 or None) for i in range(1, 91)] + [(2, 1, 0), (None, 1, 1)]
    path, out = os.path.join(scratch, "docs"), os.path.join(scratch, uuid.uuid4().hex)
    for start in range(0, len(rows), 12):  # ids fall from one batch of files to the next
        spark.createDataFrame([(*r, "clash") for r in rows[start:start + 12]], "doc_id long, text string, lang string, digest string").coalesce(1).write.mode("append").parquet(path)
    frame = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")

    def got(files):
        return {(r.part, r.filter_order, r.step): [r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r.shapley]
                for r in filter_audit.filter_interactions(spark, path, frame, out, files).collect()}

    assert got(2) == _audit(rows, labels)
    spark.createDataFrame([(-9, long[0], "fr", "")], "doc_id long, text string, lang string, digest string").write.mode("append").parquet(path)
    assert got(2) == _audit([*rows, (-9, long[0], "fr")], labels)
    empty = os.path.join(scratch, "none")
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(empty)
    assert filter_audit.filter_interactions(spark, empty, frame, os.path.join(scratch, "no_audit")).count() == 0
