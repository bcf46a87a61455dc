"""Corpus operators against brute-force versions and exact round trips, over small texts made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import uuid

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pulsekit.llm import archives, decontamination, exact_dedup, language_model, near_dedup, packing, passage_dedup, repeats, suffix_dedup, token_output, toxicity
from pulsekit.llm.exact_dedup import DigestIndex
from pulsekit.llm.jobs import tokenizer_file

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, doc string, digest int, row int, node int, registers string, lang string"


def _texts() -> list[tuple[int | None, str | None]]:
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefgéñ", k=rng.randint(1, 7))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    passage, base = prose(70), prose(200)
    rows = [(i, prose(rng.randint(1, 150))) for i in range(30)]
    rows += [(100 + i, prose(20) + "\n" + passage + " " + prose(30)) for i in range(6)]
    for i in range(12):  # near copies, each with words of its own
        words = base.split()
        for k in rng.sample(range(200), 5):
            words[k] = f"own{i}"
        rows.append((200 + i, " ".join(words)))
    rows += [(300, rows[3][1]), (301, rows[3][1]), (302, rows[3][1]), (302, rows[3][1]), (302, "another text"), (None, rows[3][1]), (None, None),
             (303, None), (304, ""), (305, " \t\n"), (306, "ha " * 500), (307, "x" * 5000), (308, "two words"), (309, "TWO words"), (310, prose(9000))]
    return rows


TEXTS = _texts()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "clash", 1, 2, 3, "clash", None) for i, t in TEXTS], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _rows(frame, *columns):
    return sorted(map(str, (tuple(r[c] for c in columns) for r in frame.collect())))


def _lower(text: str | None) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def _order(doc_id: int | None) -> int:
    return -2**63 if doc_id is None else doc_id


def test_exact_copies(docs, nothing):
    largest, copies = {}, {}
    for i, t in TEXTS:
        largest[t or ""] = max(_order(i), largest.get(t or "", -2**63))
        copies[t or ""] = copies.get(t or "", 0) + 1
    want = [(i, largest[t or ""] if largest[t or ""] > -2**63 else None, copies[t or ""], _order(i) == largest[t or ""],
             hashlib.sha256((t or "").encode()).hexdigest()) for i, t in TEXTS]
    assert _rows(exact_dedup.exact_duplicates(docs), "doc_id", "keep_id", "group_size", "kept", "text_sha256") == sorted(map(str, want))
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and kept.select("text").where("text <> ''").distinct().count() == len({t for _, t in TEXTS if t})
    assert kept.count() == len(largest)
    assert exact_dedup.exact_duplicates(nothing).count() == 0


def test_digest_index_inserts_deletes_and_grows():
    index, rng = DigestIndex(buckets=2), np.random.default_rng(1)
    digests = rng.integers(0, 2**63, (5000, 4)).astype(np.uint64)
    index.insert(digests[:3000], np.arange(3000), np.ones(3000, np.int64))
    index.delete(digests[1000:2000])
    index.insert(digests[2500:], np.arange(2500, 5000), np.ones(2500, np.int64))
    live = index.find(digests)[1] >= 0
    assert live[:1000].all() and not live[1000:2000].any() and live[2000:].all()
    assert index.copies[index.find(digests[2500:3000])[1]].tolist() == [2] * 500


def test_index_changes_between_runs(docs, spark):
    index = exact_dedup.live_digests(docs)
    gone = spark.createDataFrame([(bytearray(hashlib.sha256(b"two words").digest()),)], "digest binary")
    after = exact_dedup.live_digests(docs.limit(0), index, gone)
    assert after.count() == index.count() - 1


def _near_copies(rows):
    """(doc_id, set size, smallest linked doc_id) of every row, by comparing all pairs."""
    sets = []
    for _, t in rows:
        w = WORDS.findall(_lower(t))
        sets.append({tuple(w[k:k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()})
    group = list(range(len(rows)))
    for a, x in enumerate(sets):
        for b in range(a):
            if x and sets[b] and 100 * len(x & sets[b]) >= 75 * len(x | sets[b]) and group[a] != group[b]:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    smallest = {}
    for (i, _), g in zip(rows, group):
        smallest[g] = min(smallest.get(g, 2**63), 2**63 if i is None else i)
    return sorted(str((i, len(s), smallest[g] if smallest[g] < 2**63 else None)) for (i, _), s, g in zip(rows, sets, group))


def test_near_copies(docs, nothing):
    assert _rows(near_dedup.near_duplicates(docs), "doc_id", "n_shingles", "component_id") == _near_copies(TEXTS)
    assert near_dedup.near_duplicates(nothing).count() == 0


def test_a_large_group_around_the_required_similarity(spark):
    rng = random.Random(3)
    base = [f"w{k}" for k in range(150)]
    rows = []
    for i in range(250):  # variants that share their changes, so that most are 60 to 80 % similar
        words = list(base)
        for k in rng.sample(range(2, 150, 5), rng.choice([1, 2, 6, 7])):
            words[k] = f"other{k}"
        rows.append((i, " ".join(words)))
    want = _near_copies(rows)
    assert 10 < len({w.split(", ")[2] for w in want}) < 200
    assert _rows(near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")), "doc_id", "n_shingles", "component_id") == want


def test_sets_differ_in_at_least_as_many_items_as_parity_bits():
    items = np.random.default_rng(4).integers(0, 2**63, 400).astype(np.uint64)
    parts = [items[:300], items[40:], items[:0]]
    left, right, none = near_dedup.parity(np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])]))
    assert 110 < np.bitwise_count(left ^ right).sum() <= 140
    assert not none.any()


def test_a_dropped_text_takes_no_other_with_its_id_along(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(300)]
    prose = lambda: " ".join(rng.choices(words, k=60))
    good, bad = [prose() for _ in range(4)], prose()
    ids = [None, None, 5, 5]
    table = lambda rows: spark.createDataFrame(rows, "doc_id long, text string")
    kept = lambda frame: sorted(str(tuple(r)) for r in frame.collect() if r.doc_id is None or r.doc_id < 10)
    want = sorted(map(str, zip(ids, good)))

    rows = [*zip(ids, good), (None, bad + " one"), (5, bad + " two")]
    assert kept(near_dedup.drop_near_duplicates(table([*rows, (2, bad)]))) == sorted([*want, str((2, bad))])
    assert len(kept(near_dedup.drop_near_duplicates(table([*rows[:-1], (None, bad)])))) == len(want) + 1
    benchmark = spark.createDataFrame([("b", bad)], "item_id string, text string")
    assert kept(decontamination.drop_contaminated(table(rows), benchmark)) == want

    labelled = [(i, prose() + " vilescum" * (i % 5 == 0)) for i in range(10, 610)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i, _ in labelled], "doc_id long, toxic int")
    rows = [*zip(ids, good), (None, bad + " vilescum"), (5, bad + " vilescum")]
    assert kept(toxicity.drop_toxic(table(labelled + rows), labels)) == want


def test_sketches_merge_and_estimate():
    rng = np.random.default_rng(2)
    items = rng.integers(0, 2**63, 1500).astype(np.uint64)
    parts = [items[:1000], items[500:], items]
    first = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
    left, right, both = near_dedup.sketch(np.concatenate(parts), first, 512)
    assert (np.maximum(left, right) == both).all()
    assert abs((left == right).mean() - 1 / 3) < 0.1


@pytest.fixture(params=[repeats.CROWD, 1])
def crowd(request, monkeypatch):
    """Few runs of a minimiser are compared in its bucket, and many are spread by their windows."""
    monkeypatch.setattr(repeats, "CROWD", request.param)


def test_a_phrase_in_many_surroundings_fills_no_bucket(spark, monkeypatch):
    monkeypatch.setattr(repeats, "CROWD", 50)
    rng = random.Random(6)
    other = lambda: " ".join(str(rng.random()) for _ in range(8))
    texts = [(i, f"{other()} one short phrase that all of these texts have in common {other()}") for i in range(400)]
    texts.append((400, texts[7][1] + " and more"))

    def groups(windows):
        runs = np.unique(np.stack([windows.minimiser, windows.run]), axis=1)[0]
        assert np.bincount(runs).max() <= 50
        return passage_dedup.sorted_groups(windows.units.values, windows.starts, windows.minimiser, 12)

    found = repeats.repeats(spark.createDataFrame(texts, "doc_id long, text string"), passage_dedup._words, groups, 12, 6, within=False, unit_bytes=8)
    first, want = {}, set()
    for i, text in texts:
        words = text.split()
        want |= {(i, k) for k in range(len(words) - 11) if first.setdefault(tuple(words[k:k + 12]), i) < i}
    assert {(r.doc_id, k) for r in found.collect() for x in r.ranges for k in range(x.start, x.start + x.n)} == want and want


def test_repeated_passages(docs, nothing, crowd):
    first, want = {}, []
    words = [WORDS.findall(t or "") for _, t in TEXTS]
    for (i, _), w in zip(TEXTS, words):
        for k in range(len(w) - 49):
            first[tuple(w[k:k + 50])] = min(_order(i), first.get(tuple(w[k:k + 50]), 2**63))
    for (i, _), w in zip(TEXTS, words):
        gone = {j for k in range(len(w) - 49) if first[tuple(w[k:k + 50])] < _order(i) for j in range(k, k + 50)}
        want.append((i, len(w), len(gone), hashlib.sha256(" ".join(x for j, x in enumerate(w) if j not in gone).encode()).hexdigest()))
    assert any(n for _, _, n, _ in want)
    assert _rows(passage_dedup.repeated_passages_report(docs), "doc_id", "n_words", "n_removed", "kept_sha256") == sorted(map(str, want))
    assert passage_dedup.repeated_passages_report(nothing).count() == 0


def test_repeated_bytes(docs, nothing, crowd):
    first, want = {}, []
    texts = [(i, (t or "").encode()) for i, t in TEXTS]
    for i, b in texts:
        for k in range(len(b) - 99):
            first[b[k:k + 100]] = min((_order(i), k), first.get(b[k:k + 100], (2**63, 0)))
    for i, b in texts:
        gone = np.zeros(len(b), bool)
        for k in range(len(b) - 99):
            if first[b[k:k + 100]] < (_order(i), k):
                gone[k:k + 100] = True
        spans = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        want.append((i, len(b), int(gone.sum()), spans, hashlib.sha256(np.frombuffer(b, np.uint8)[~gone].tobytes()).hexdigest()))
    assert _rows(suffix_dedup.repeated_bytes_report(docs), "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256") == sorted(map(str, want))
    assert suffix_dedup.repeated_bytes_report(nothing).count() == 0


def test_benchmark_passages(docs, nothing, spark):
    items = [("b1", " ".join((TEXTS[30][1] or "").split()[5:40])), ("b2", "Two, words!"), ("b3", None), ("b4", "..."), ("b2", "two words"), (None, "ha")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    split = lambda t: re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(t).encode())
    windows = {}
    for item, t in items:
        w = split(t)
        for k in range(max(len(w) - 10, 0) + 1 if w else 0):
            windows.setdefault(tuple(w[k:k + 10]), set()).add(item)
    want = []
    for i, t in TEXTS:
        w, hit, found = split(t), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if tuple(w[k:k + n]) in windows:
                    hit |= set(range(k, k + n))
                    found |= windows[tuple(w[k:k + n])]
        want.append((i, len(w), len(hit), sorted(found - {None})))
    assert _rows(decontamination.contamination(docs, benchmark), "doc_id", "n_words", "n_hit", "items") == sorted(map(str, want))
    assert decontamination.contamination_report(nothing, benchmark).count() == 0
    assert decontamination.contamination_report(docs, benchmark.limit(0)).where("contaminated").count() == 0


def test_packing_and_matrices_hold_every_token(docs, nothing):
    pieces = packing.pack_documents(docs, tokenizer_file()).toPandas().sort_values(["sequence_id", "offset"])
    before = pieces.groupby("sequence_id")["length"].cumsum() - pieces["length"]
    assert (before == pieces["offset"]).all() and pieces.groupby("sequence_id")["length"].sum().max() <= 4096
    assert pieces["sequence_id"].nunique() == -(-pieces["length"].sum() // 4096)
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(tokenizer_file())
    want = sorted((str(i), tokenizer.encode(t or "", add_special_tokens=False).ids + [1]) for i, t in TEXTS if i != 302 and i is not None)
    joined = {}
    for p in pieces.sort_values("start").itertuples():
        joined.setdefault(str(None if p.doc_id != p.doc_id else int(p.doc_id)), []).extend(np.frombuffer(p.ids, "<u4").tolist())
    assert [(i, joined[i]) for i, _ in want] == want
    total = 0
    for row in token_output.token_matrices(docs, tokenizer_file()).collect():
        ids, positions, begin = np.frombuffer(row.input_ids, "<u4"), np.frombuffer(row.position_ids, "<u4"), 0
        assert len(ids) == 4096 and not ids[row.n_tokens:].any()
        for doc, start, end in zip(row.doc_ids, row.starts, row.segment_ends):
            assert positions[begin:end].tolist() == list(range(end - begin))
            if doc not in (None, 302):
                assert joined[str(doc)][start:start + end - begin] == ids[begin:end].tolist()
            total, begin = total + end - begin, end
    assert total == pieces["length"].sum()
    assert packing.packing_report(nothing, tokenizer_file()).count() == 0 == token_output.token_matrices(nothing, tokenizer_file()).count()


def test_archives_refer_to_the_smallest_equal_page(spark, scratch):
    long = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 9
    pages = [(5, "http://a/ b", long), (2, None, long), (9, "http://c", long), (1, "http://d", "short"), (3, "http://d", "short"), (4, "x", None), (None, "y", long),
             (6, "http://e/" + "u" * 70_000, "short")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = archives.archive_report(frame, os.path.join(scratch, uuid.uuid4().hex))
    want = []
    for i, _, html in pages:
        payload = (html or "").encode()
        again = len(payload) >= 100 and i != 2
        want.append((i, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if again else "response", 2 if again else None))
    assert _rows(got, "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to") == sorted(map(str, want))
    assert archives.archive_report(frame.limit(0), os.path.join(scratch, uuid.uuid4().hex)).count() == 0


def test_language_model_counts_and_predicts(docs, nothing, spark):
    scores = language_model.language_model_report(docs)
    tokens = {(i, len(WORDS.findall(t or "")) + 1) for i, t in TEXTS}
    assert {(r.doc_id, r.n_tokens) for r in scores.collect()} == tokens
    assert language_model.language_model_report(nothing).count() == 0
    train = [(i, "the cat sat on the mat and the dog sat on the log ") for i in range(40)]
    known, unknown = (1000, "the dog sat on the mat"), (1001, "qzx vkj wpq zzx jjk qq")
    by_id = {r.doc_id: r for r in language_model.score_texts(spark.createDataFrame([*train, known, unknown], "doc_id long, text string"), F.col("doc_id") < 1000).collect()}
    assert by_id[1000].score > by_id[1001].score + 10 and by_id[1000].n_known == 7 and by_id[1001].n_known == 1


def test_the_sixth_byte_back_decides(spark):
    train = [(i, ("a12345x", "b12345y")[i % 2]) for i in range(80)]
    frame = spark.createDataFrame([*train, (1000, "a12345x"), (1001, "a12345y")], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in language_model.score_texts(frame, F.col("doc_id") < 1000).collect()}
    assert scores[1000] > scores[1001] + 0.5


def test_counts_of_a_task_take_little_room():
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(2000)]
    texts = [" ".join(rng.choices(words, k=200)) for _ in range(400)]
    batch = pa.RecordBatch.from_pydict({"learn": [True] * len(texts), "text": texts})
    tallied = list(language_model._tally(iter([batch])))
    assert sum(b.nbytes for b in tallied) < 2 * sum(map(len, texts))


def test_scores_do_not_depend_on_what_is_sent_to_all_tasks(docs, monkeypatch):
    scores = lambda: sorted((str(r.doc_id), r.n_tokens, r.n_known, round(r.base_score, 6), round(r.score, 6)) for r in language_model.language_model_report(docs).collect())
    sent = scores()
    for common in (0, 50):
        monkeypatch.setattr(language_model, "COMMON", common)
        assert scores() == sent


def test_context_weights_sum_to_one():
    rng = np.random.default_rng(3)
    grams = np.arange(256) | 97 << 8 | 98 << 16
    _, mixed, _ = language_model._subtree(grams, rng.integers(0, 9, 256))
    assert abs(mixed.reshape(-1, 8).prod(axis=1).sum() - 1) < 1e-9


def test_toxicity_generalises_to_unseen_labels(spark, nothing):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(300)]
    rows = [(i, " ".join(rng.choices(words, k=40) + ["vilescum"] * (i % 5 == 0)), i % 5 == 0) for i in range(600)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(None, None), (9999, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(toxic)) for i, _, toxic in rows] + [(7, None), (None, 1)], "doc_id long, toxic int")
    held = [r for r in toxicity.toxicity_report(docs, labels).collect() if r.held_out and r.doc_id != 9999]
    assert sum(r.predicted == (r.doc_id % 5 == 0) for r in held) >= 0.98 * len(held)
    assert toxicity.drop_toxic(docs, labels).columns == docs.columns
    assert toxicity.toxicity_report(nothing, labels).count() == 0
