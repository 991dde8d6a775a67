"""Text operators on small invented tables, odd rows included."""

import os
import random
import zlib

import numpy as np
import pytest

import corpus_pipeline
from cadenza.llm import benchmark_leaks, exact_duplicates, language, language_model, line_duplicates, packing, quality
from tests.compare import assert_same
from tests.llm.tables import in_duckdb

ODD = [(1, None), (2, ""), (3, "Same Text\nline"), (4, "same text\nLINE"), (5, "É"), (6, "é"), (7, "x" * 100_000), (8, " a \n\nA\t")]


def documents(spark, rows):
    """Rows of doc_id and text beside columns whose names operators use themselves."""
    return spark.createDataFrame(rows, "doc_id long, text string").selectExpr("1 AS kept", "*", "'z' AS n_lines2")


def test_exact_duplicates(spark):
    docs = documents(spark, ODD)
    assert_same(exact_duplicates.duplicate_groups(docs), in_duckdb(documents=docs), exact_duplicates.DUPLICATE_GROUPS_SQL)
    repeated = documents(spark, ODD + [(4, "same text\nLINE"), (None, "same text\nline"), (None, "alone")])
    kept = exact_duplicates.drop_duplicates(repeated)
    assert kept.columns == repeated.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted([2, 4, 5, 6, 7, 8, None], key=str)
    assert exact_duplicates.duplicate_groups(docs.limit(0)).count() == 0


def test_frequent_lines_go_and_come_back(spark):
    rows = ODD + [(100 + i, f"Common line \nown {i}\n\nrare {i % 5}") for i in range(30)]
    docs = documents(spark, rows)
    index = line_duplicates.LineIndex.empty(spark).add(docs)
    assert {r.n_dropped for r in index.strip(docs).where("doc_id >= 100").collect()} == {1}
    some = docs.where("doc_id BETWEEN 100 AND 120")
    fewer = index.remove(some)
    assert {r.n_dropped for r in fewer.strip(docs).collect()} == {0}
    again = fewer.add(some)
    assert sorted(map(tuple, again.counts.collect())) == sorted(map(tuple, index.counts.collect()))
    assert {r.text for r in again.strip(docs).where("doc_id = 103").collect()} == {"own 3\n\nrare 3"}
    assert index.strip(docs.limit(0)).count() == 0


def test_cuckoo_filter_holds_what_it_was_given():
    rng = np.random.default_rng(0)
    keys = [rng.bytes(16) for _ in range(3000)]
    kept = line_duplicates.CuckooFilter()
    for key in keys:
        kept.insert(key)
    for key in keys[:1500]:
        kept.delete(key)
    found = line_duplicates.FilterBank(0, 1, [(0, *line_duplicates.CuckooFilter(*kept.state()).state())]).contains(keys)
    assert found[1500:].all() and not found[:1500].any()


@pytest.fixture(scope="module")
def ranks_file(tmp_path_factory):
    """A vocabulary of single bytes."""
    import base64
    path = tmp_path_factory.mktemp("ranks") / "bytes.tiktoken"
    path.write_bytes(b"\n".join(base64.b64encode(bytes([b])) + b" " + str(b).encode() for b in range(256)))
    return str(path)


def test_packing_round_trip(spark, ranks_file):
    rng = random.Random(1)
    rows = ODD[:6] + [(10 + i, "w" * rng.randrange(1, 300)) for i in range(200)] + [(None, "n"), (10, "again")]
    pieces = packing.pack(documents(spark, rows), ranks_file, window=64, with_ids=True).toPandas()
    pieces = pieces.sort_values(["sequence_id", "offset"])
    ends = pieces.groupby("sequence_id").length.cumsum()
    assert (pieces.offset == ends - pieces.length).all() and ends.max() <= 64
    assert all(zlib.crc32(np.array(i, "<u4")) == c for i, c in zip(pieces.ids, pieces.ids_crc32))
    assert sum(pieces.length) == sum(len((t or "").encode()) + 1 for _, t in rows)
    own = pieces[pieces.doc_id == 3].sort_values("start")
    assert np.concatenate(own.ids.tolist()).tolist() == [*b"Same Text\nline", 1]
    assert 1 - pieces.length.sum() / (64 * pieces.sequence_id.nunique()) < 0.1
    assert packing.pack(documents(spark, rows).limit(0), ranks_file).count() == 0


def test_packed_corpus_holds_the_texts(spark, ranks_file, monkeypatch):
    folder, name = os.path.split(ranks_file)
    monkeypatch.setenv("TOKENIZER_DIR", folder)
    monkeypatch.setattr(packing, "RANKS", name)
    docs = documents(spark, [(1, "one text"), (2, "long " * 1000), (3, None)])
    packed = corpus_pipeline.packed(spark, docs, "")
    texts = {}
    for r in sorted(packed.collect(), key=lambda r: r.start):
        texts[r.doc_id] = texts.get(r.doc_id, []) + r.ids
    assert texts == {1: [*b"one text", 1], 2: [*b"long " * 1000, 1], 3: [1]}
    assert sorted(packing.pack(docs, ranks_file).collect()) == sorted(packed.drop("ids").collect())


def test_leaks_are_found_and_clean_documents_stay(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 8)))
    items = [(i, " ".join(word() for _ in range(n))) for i, n in enumerate([6, 15, 33, 60])] + [(9, None), (10, "")]
    fill = lambda n: " ".join(word() for _ in range(n))
    rows = ODD + [(100 + 10 * i + k, f"{fill(k)} {text.upper()}, {fill(30)}") for i, text in items[:4] for k in range(5)]
    edited = items[3][1].split()
    edited[30] = "changed"
    rows += [(500, fill(7) + " " + " ".join(edited)), (501, fill(400)), (502, items[0][1])]
    short = "zebra quagga okapi"
    items.append((20, short))
    rows += [(503, f"{fill(20)} {short}"), (504, short), (505, None), (506, fill(3))]
    docs, benchmark = documents(spark, rows).repartition(1), spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_leaks.benchmark_leaks(docs, benchmark).collect()}
    assert found == {(100 + 10 * i + k, i) for i in range(4) for k in range(5)} | {(500, 3), (502, 0), (503, 20), (504, 20)}
    kept = benchmark_leaks.without_leaks(docs, benchmark)
    assert {r.doc_id for r in kept.collect()} == {1, 2, 3, 4, 5, 6, 7, 8, 501, 505, 506} and kept.columns == docs.columns
    assert benchmark_leaks.benchmark_leaks(docs, benchmark.limit(0)).count() == 0


def test_cut_and_edited_passages_are_found(spark):
    rng = random.Random(6)
    fill = lambda n: ["".join(rng.choices("abcdefghij", k=6)) for _ in range(n)]
    items, rows, leaks = [], [], set()
    for size in [20, 50, 100, 200, 500] * 8:
        item, cut = fill(size), int(0.15 * size)
        edited, longer = list(item), list(item)
        for k in range(size // 30):
            edited[30 * k + 15] = "changed"
            longer.insert(31 * k + 15, "added")
        variants = [item[:-cut] + fill(cut), fill(cut) + item[cut:], item[:-cut], item[cut:], edited, longer]
        far = [item[: -2 * cut] + fill(2 * cut), item[: size // 2]]
        for k, passage in enumerate(variants + far):
            rows.append((len(rows), " ".join(fill(k) + passage + fill(30))))
            if k < len(variants):
                leaks.add((len(rows) - 1, len(items)))
        items.append((len(items), " ".join(item)))
    found = benchmark_leaks.benchmark_leaks(documents(spark, rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == leaks
    assert all(r.start_word == r.doc_id % 8 for r in found if r.doc_id % 8 in (0, 4, 5))


def test_same_words_in_another_order_are_no_leak(spark):
    words = "zebra quagga okapi tapir gnu eland kudu".split()
    item = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    docs = documents(spark, [(1, " ".join(words)), (2, " ".join(reversed(words)))])
    assert [(r.doc_id, r.similarity) for r in benchmark_leaks.benchmark_leaks(docs, item).collect()] == [(1, 1.0)]


def test_grades_hold_on_unseen_documents(spark):
    rng = random.Random(2)
    plain = [f"w{i}" for i in range(300)]

    def text(grade):
        words = [rng.choice(plain) for _ in range(60)]
        return " ".join(words + ["nasty"] * 2 if grade == 0 else [w + "!!" for w in words] if grade == 1 else words)

    grades = [rng.choice([0, 1, 2, 2]) for _ in range(2100)]
    docs = documents(spark, [(i, text(g)) for i, g in enumerate(grades)] + [(-1, None), (None, "w1")])
    labels = spark.createDataFrame([(i, int(g == 2), int(g == 0)) for i, g in enumerate(grades[:1800])] + [(None, 1, 0), (5000, None, None)],
                                   "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in quality.good_documents(docs, labels).collect()}
    assert np.mean([(i in kept) == (grades[i] == 2) for i in range(1800, 2100)]) > 0.95
    assert quality.good_documents(docs, labels.limit(0)).count() == docs.count()
    named = docs.withColumn("p_good", docs.doc_id).withColumn("row", docs.doc_id)
    same = quality.good_documents(named, labels)
    assert same.columns == named.columns and {r.p_good for r in same.collect()} == kept


def test_language_of_unseen_texts(spark):
    rng = random.Random(3)
    alphabet = {"aa": "abcde", "bb": "defgh", "cc": "éèàüö"}
    rows = [(i, " ".join("".join(rng.choices(alphabet[k], k=5)) for _ in range(12)), k) for i, k in enumerate(list(alphabet) * 150)]
    docs = spark.createDataFrame(rows + [(-1, None, "aa"), (-2, "12² !", None)], "doc_id long, text string, lang string")
    model = language.train(docs.where("doc_id < 300"))
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.identify(docs, model).collect()}
    assert got[-1] == got[-2] == ("und", 0.0)
    assert np.mean([got[i][0] == k for i, _, k in rows[300:]]) > 0.95
    assert language.identify(docs, language.train(docs.limit(0))).where("lang_pred <> 'und'").count() == 0


@pytest.mark.parametrize("table", [1 << 20, 20])
def test_likelihoods(spark, monkeypatch, table):
    monkeypatch.setattr(language_model, "TABLE_WORDS", table)
    rng = random.Random(4)
    rows = [(i, " ".join(f"{k}{(j * (i % 2 + 1)) % 7}" for j, k in enumerate("abcdef" * 20))) for i in range(80)]
    rows += [(100 + i, f"rare{rng.randrange(60)} Word") for i in range(60)]
    training = documents(spark, rows)
    docs = documents(spark, rows[:3] + [(500, None), (501, "unseen WORD"), (None, "word")])
    counts, total = {"\0": len(rows)}, 0
    for _, text in rows:
        for w in text.lower().split():
            counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    for r, (name, text) in zip(sorted(language_model.log_likelihoods(docs, training).collect(), key=lambda r: 999 if r.doc_id is None else r.doc_id),
                               rows[:3] + [(500, None), (501, "unseen WORD"), (None, "word")]):
        own = (text or "").lower().split() + ["\0"]
        assert (r.doc_id, r.n_tokens, r.n_known, r.train_tokens) == (name, len(own), sum(w in counts for w in own), total)
        assert r.base_score == pytest.approx(sum(np.log10((counts.get(w, 0) + 1) / (total + len(counts) + 1)) for w in own))
        assert r.score < 0 and (name is None or name > 2 or r.score > r.base_score)


def test_every_context_is_normalised():
    chances = language_model.LogBilinear(np.full(language_model.CLASSES, 1 / language_model.CLASSES)).log_probabilities()
    assert np.allclose((10.0 ** chances[:3].astype(float)).sum(axis=2), 1, atol=1e-4)
