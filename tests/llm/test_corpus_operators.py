"""Corpus operators against plain statements of their rules, on made-up rows."""

from __future__ import annotations

import os
import re
import time
import zlib
from pathlib import Path

import numpy as np
import pytest

from callstream import session
from callstream.llm import (
    byte_bpe,
    exact_dedup,
    language,
    packing,
    quality,
    repeats,
    shingle_join,
    toxicity,
    vectors,
)

WHITE = r"[\x20\x09-\x0D]+"
SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"


def prose(seed: int, words: int) -> str:
    """Made-up words, so that long texts share nothing by chance."""
    rng = np.random.default_rng(seed)
    parts = "ba ko li mu ne ra so tu vi we".split()
    return " ".join("".join(rng.choice(parts, rng.integers(2, 6))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, a shared passage, and odd rows (made up)."""
    base, shared = prose(1, 300), prose(2, 80)
    edited = base.split()
    edited[150] = "changed"
    texts = [base, base.replace(" ", "\n\t", 5), " ".join(edited), f"{prose(3, 90)} {shared}",
             f"{shared} {prose(4, 90)}", prose(5, 6000), "ko " * 900, "a b", "A  B", "", None, " \n ",
             "é漢字 \U0001f642", f"{prose(6, 30)} {shared[:199]}"]
    rows = [(i, t, "xx", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def test_exact_copies(docs, texts):
    same: dict[str, list[int]] = {}
    for i, t in texts.items():
        same.setdefault(re.sub(WHITE, " ", t), []).append(i)
    want = {i: (min(g), len(g), i == min(g)) for g in same.values() for i in g}
    for digest in (exact_dedup.F.xxhash64, lambda c: exact_dedup.F.length(c) % 3):
        rows = exact_dedup.mark_copies(docs, digest).collect()
        assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in rows} == want
    assert exact_dedup.drop_copies(docs).count() == len(same)


def test_repeated_rows_leave_one(spark, tmp_path):
    spark.createDataFrame([(1, "x y"), (1, "x y"), (None, "x y")], "doc_id BIGINT, text STRING") \
        .write.parquet(str(tmp_path / "t"))
    left = exact_dedup.drop_copies(spark.read.parquet(str(tmp_path / "t"))).collect()
    assert [tuple(r) for r in left] == [(1, "x y")]


def test_shingle_groups(docs, texts):
    sets = {}
    for i, t in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(len(w) - 4, 1))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id)
           for r in shingle_join.similar_groups(docs).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}


def test_documents_unlike_a_group_are_not_compared_with_it(spark, monkeypatch):
    """Made-up copies of one text: 40 with one other word, 40 with too many."""
    base, other = prose(7, 300).split(), iter(prose(8, 400).split())
    rows = []
    for i in range(80):
        changed = list(base)
        for k in range(1) if i < 40 else range(9):
            changed[(7 * i + 31 * k) % 290 + 5] = f"{next(other)}{i}"
        rows.append((i, " ".join(changed)))
    compared = []
    similar = shingle_join._similar
    monkeypatch.setattr(shingle_join, "_similar", lambda pairs, *rest: (
        compared.append(pairs.count()), similar(pairs, *rest))[1])
    found = shingle_join.similar_groups(spark.createDataFrame(rows, "doc_id BIGINT, text STRING")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: 0 if i < 40 else i for i in range(80)}
    assert sum(compared) < 200


def test_repeated_strings(docs, texts):
    data = {i: t.encode() for i, t in texts.items()}
    starts: dict[bytes, list[tuple[int, int]]] = {}
    for i, t in data.items():
        for k in range(len(t) - 199):
            starts.setdefault(t[k:k + 200], []).append((i, k))
    gone = {i: np.zeros(len(t), bool) for i, t in data.items()}
    for places in starts.values():
        for i, k in places if len(places) > 1 else ():
            gone[i][k:k + 200] = True
    for r in repeats.remove_repeats(docs).collect():
        mask = gone[r.doc_id]
        left = bytes(b for b, x in zip(data[r.doc_id], mask) if not x)
        runs = int(np.sum(np.diff(np.concatenate([[0], mask.astype(int)])) == 1))
        assert (bytes(r.kept), r.n_removed, r.n_spans) == (left, int(mask.sum()), runs), r.doc_id


def test_frequent_anchors_are_not_scanned_by_one_task(spark, docs, monkeypatch):
    """Made-up texts share a passage, each with other words around it."""
    shared = prose(20, 60)
    rows = [(100 + i, f"{prose(30 + i, 40)} {shared[i % 5:]} {prose(60 + i, 40)}") for i in range(30)]
    texts = docs.where("text IS NOT NULL").select("doc_id", "text").union(
        spark.createDataFrame(rows, "doc_id BIGINT, text STRING"))

    def covered(spans):
        found = {}
        for r in spans.collect():
            found.setdefault(r.doc_id, set()).update(range(r.first, r.last))
        return found

    want = covered(repeats.repeated_spans(texts))
    scan = repeats.maximal_repeats

    def bounded(suffixes, *rest):
        assert 1 < len(suffixes) <= 10
        return scan(suffixes, *rest)

    monkeypatch.setattr(repeats, "maximal_repeats", bounded)
    assert covered(repeats.repeated_spans(texts, many=10)) == want
    assert covered(repeats.repeated_spans(texts, many=1)) == want


def test_hashes_of_strings():
    data = np.frombuffer(b"abcabcab" * 9 + b"x" + b"abcabcab" * 9, np.uint8)
    found: dict[bytes, set] = {}
    for k, value in enumerate(repeats.string_hashes(data, 20, 51)):
        found.setdefault(data[k:k + 20].tobytes(), set()).add(int(value))
    assert k == len(data) - 20 and all(len(v) == 1 for v in found.values())
    assert len(set.union(*found.values())) == len(found)


def test_stored_tables_leave_no_shuffle_files(spark, tmp_path):
    def shuffles():
        blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager()
        files = blocks.diskBlockManager().getAllFiles()
        return {name for name in (files.apply(k).getName() for k in range(files.size())) if "shuffle_" in name}

    before = shuffles()
    table = session.store(spark.range(1000).selectExpr("id % 7 AS k").groupBy("k").count(), str(tmp_path), "t")
    for _ in range(10):  # files are removed by another thread
        if shuffles() <= before:
            break
        time.sleep(0.1)
    assert shuffles() <= before and table.count() == 7


def test_byte_bpe(docs, texts):
    folder = os.environ["TOKENIZER_DIR"]
    file = os.path.join(folder, "byte_bpe_multi_50k.tiktoken")
    tiktoken = pytest.importorskip("tiktoken")
    with open(file) as f:
        ranks = byte_bpe.read_ranks(f.read())
    own = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    for r in byte_bpe.encode_texts(docs, file, ["doc_id"]).collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == own.encode_ordinary(texts[r.doc_id])
        assert bytes(r.decoded).decode() == texts[r.doc_id]
    encoder = byte_bpe.PrefixEncoder(ranks)
    for text in ("abcdefgh", "abcdefghij", "abcxefghij"):  # an append and an edit
        encoder.replace(text.encode())
        assert b"".join(byte_bpe.merge(text.encode(), ranks)) == text.encode()
        assert encoder.tokens() == [ranks[t] for t in byte_bpe.merge(text.encode(), ranks)]


def test_packing(docs, texts):
    from tokenizers import Tokenizer
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    want = {}
    for i, t in texts.items():
        ids = [*tokenizer.encode(t, add_special_tokens=False).ids, 1]
        for n, at in enumerate(range(0, len(ids), 4096)):
            part = ids[at:at + 4096]
            want[i, n] = (at, len(part), zlib.crc32(np.array(part, "<u4").tobytes()))
    rows = packing.pack_documents(docs).collect()
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == want
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 4096


def test_packing_plan_uses_every_piece():
    rng = np.random.default_rng(3)
    histogram = np.bincount(rng.integers(1, 101, 5000), minlength=101)
    plan = packing.pack_counts(histogram, 100)
    used = np.zeros(101, int)
    for pattern, times in plan:
        assert sum(pattern) <= 100 and times > 0
        np.add.at(used, list(pattern), times)
    assert (used == histogram).all()
    assert sum(t for _, t in plan) <= 1.02 * (histogram * np.arange(101)).sum() / 100


def test_embedding_links(spark):
    rng = np.random.default_rng(4)  # made-up vectors: groups of near copies and odd rows
    centre = rng.standard_normal((40, 16))
    x = np.concatenate([centre.repeat(5, 0) + rng.standard_normal((200, 16)) * 0.08, centre[:1].repeat(90, 0)])
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(x)]
    rows += [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, rows[0][1], None)]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.98) & (np.arange(290)[:, None] % 2 == np.arange(290) % 2)
    np.fill_diagonal(links, False)
    df = spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT")
    got = {r.vec_id: r.n_links for r in vectors.link_vectors(df).collect()}
    assert got == {i: int(n) for i, n in enumerate(links.sum(1))} | dict.fromkeys(range(900, 904), 0)


def test_links_of_large_groups_are_counted_not_listed(spark):
    rng = np.random.default_rng(8)  # made-up vectors: one group of near copies, one of copies
    near = rng.standard_normal(16) + rng.standard_normal((300, 16)) * 0.01
    x = np.concatenate([near, rng.standard_normal((1, 16)).repeat(400, 0), rng.standard_normal((300, 16))])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    count, root = vectors.cell_links(unit, np.ones(1000), np.zeros((1000, 0), np.int64))
    want = (unit @ unit.T >= 0.98).sum(1) - 1
    assert count.tolist() == want.tolist() and set(root[:300]) == {0} and set(root[300:700]) == {300}
    df = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)],
                               "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT")
    for cell in (8192, 100):  # with small cells, pairs meet several times and count once
        rows = {r.vec_id: r for r in vectors.link_vectors(df, cell=cell).collect()}
        assert [rows[i].n_links for i in range(1000)] == want.tolist()
        assert [rows[i].component_id for i in range(700)] == [0] * 300 + [300] * 400
    folder = max(Path(spark.conf.get("spark.checkpoint.dir")).glob("vectors-*"), key=os.path.getmtime)
    links = spark.read.parquet(f"{folder}/links")
    assert "array" not in links.schema.simpleString() and links.where("first_id > 300 AND first_id < 700").isEmpty()


def test_grammar():
    weigh = toxicity.clause_weight
    insults = {"fool": 4.0}
    assert weigh("you fool", insults) > weigh("what a fool", insults) > 0
    assert weigh("you are not a fool", insults) < weigh("what a fool", insults)
    assert weigh("he said you are a fool", insults) < weigh("what a fool", insults)
    assert weigh("i will kill you", insults) > 0 == weigh("i will kill the process", insults)


@pytest.mark.parametrize("plain,denied,reported,threat,harmless", [
    ("you idiot", "you are not an idiot", "he said you are an idiot", "i will kill you", "kill the process"),
    ("toi, abruti", "tu n'es pas un abruti", "il a dit que tu es un abruti", "je vais te tuer", "tuer le temps"),
    ("du trottel", "du bist kein trottel", "er sagte du bist ein trottel", "ich töte dich", "bakterien töten"),
    ("tú, imbécil", "tú nunca eres imbécil", "dijo que tú eres imbécil", "te voy a matar", "matar el tiempo"),
])
def test_grammar_in_four_languages(plain, denied, reported, threat, harmless):
    """Made-up clauses: plain, negated and reported insults, threats with and without a target."""
    plain, denied, reported, threat, harmless = (
        toxicity.clause_weight(c, toxicity.INSULTS) for c in (plain, denied, reported, threat, harmless))
    assert toxicity.score_of(plain) >= toxicity.TOXIC > toxicity.score_of(reported)
    assert plain > denied > 0 and plain > reported > 0
    assert toxicity.score_of(threat) >= toxicity.TOXIC and harmless == 0


def test_stems_of_a_very_long_word():
    assert toxicity.clause_weight("idiot" + "a" * 1_000_000, toxicity.INSULTS) == 4.0
    lexicon = [*toxicity.INSULTS, *toxicity.THREATS]
    assert all(3 <= len(stem) <= toxicity.LONGEST_STEM for stem in lexicon)


def test_odd_vectors(spark):
    """Made-up vectors: one id with two vectors, different lengths in a label."""
    rows = [(1, [1.0, 0.0], 7), (1, [0.0, 1.0], 7), (2, [1.0, 0.001], 7), (3, [0.001, 1.0], 7),
            (4, [1.0, 0.0, 0.0], 7), (5, [2.0, 0.0, 0.0], 7), (None, [1.0, 0.0], 7), (6, [], 7)]
    df = spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT")
    got = vectors.link_vectors(df).select("vec_id", "n_links", "component_id").collect()
    assert sorted(map(tuple, got), key=str) == [
        (1, 2, 1), (1, 2, 1), (2, 1, 1), (3, 1, 1), (4, 1, 4), (5, 1, 4), (6, 0, 6), (None, 0, None)]


def test_held_out_accuracy(spark, small_dir):
    folder = small_dir.replace("sf0.001", "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    for job, label, least in ((quality.quality_scores, "quality", 0.95),
                              (toxicity.toxicity_scores, "toxic", 0.9)):
        held = job(spark, folder).join(labels, "doc_id").where("held_out")
        right = held.selectExpr(f"avg(int(predicted = {label}))").first()[0]
        assert right >= least, label
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    held = language.document_languages(spark, folder).join(truth, "doc_id").where("held_out")
    assert held.selectExpr("avg(int(lang_pred = lang))").first()[0] >= 0.93


def test_languages_of_odd_texts(spark):
    """Made-up texts; digits, fractions and Roman numerals are no letters."""
    rows = [(n, "la casa de la montaña " * 20 if n % 2 else "the house on the old hill " * 20,
             "es" if n % 2 else "en") for n in range(20)]
    df = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING")
    books = language.dictionaries(df, df.doc_id >= 0, per_language=5)
    assert list(books) == ["en", "es"] and max(map(len, books.values())) <= language.DICTIONARY_BYTES
    odd = ["½ ² 7", "Ⅷ", "", None, "_!", "the old house", "la montaña", "漢"]
    got = language.identify(spark.createDataFrame(list(enumerate(odd)), "doc_id BIGINT, text STRING"),
                            books, ["doc_id"]).collect()
    assert [r.lang_pred for r in sorted(got)][:7] == ["und"] * 5 + ["en", "es"]
    assert sorted(got)[7].lang_pred in books


def test_every_labelled_text_is_compared(spark):
    """Made-up features; two documents of the rare label meet all others."""
    size = 4 * quality.N_FEATURES
    rows = [(n, n.to_bytes(4, "little") * quality.N_FEATURES, n >= 2) for n in range(100)]
    found = spark.createDataFrame(rows, "doc_id BIGINT, x BINARY, good BOOLEAN")
    groups = quality.comparison_groups(found, 98, 2, size=20).collect()

    def documents(data):
        return [int.from_bytes(data[at:at + 4], "little") for at in range(0, len(data), size)]

    assert len(groups) == 5
    assert sorted(n for g in groups for n in documents(g.good)) == list(range(2, 100))
    assert all(sorted(documents(g.bad)) == [0, 1] for g in groups)
