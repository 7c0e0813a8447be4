"""Corpus operators on small made-up texts, against plain Python versions of what they promise."""

from __future__ import annotations

import hashlib
import math
import os
import re
import struct
import zlib
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import GroupedData
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from stormgrid.llm import decontamination, exact_dedup, language_id, near_dedup, packing, records, repeats, sharding, tokens, toxicity, url_filter
from stormgrid.llm.checksum import crc32c
from stormgrid.llm.queries import PIECES, URL_RULES, tokenizer_path
from stormgrid.operators.graph import components
from stormgrid.session import BATCH_BYTES, cut_lineage, work_path

random = np.random.default_rng(3)
VOCABULARY = ["".join(random.choice(list("abcdeéñ"), random.integers(1, 8))) for _ in range(400)]


def prose(n: int) -> str:
    return " ".join(random.choice(VOCABULARY, n))


PASSAGE, LONG = prose(40), prose(9000)
TEXTS = [
    None, "", " \t\n", "one", "One", "two words", PASSAGE, PASSAGE.replace(" ", "  \n"), PASSAGE + " end", LONG, LONG + " more.",
    prose(30) + " " + PASSAGE + ". " + prose(30), PASSAGE + " " + prose(5) + " " + PASSAGE, "x" * 120, "x" * 70, "日本語テキスト。" * 12,
    "don't! <|endoftext|> “hi” x²3 café́ 12ab", *(prose(60) for _ in range(12)),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, with extra columns whose names the operators use themselves."""
    rows = [(i, t, "kept", i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, component_id string, n bigint").repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id bigint, text string")


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


def test_exact_copies_keep_the_smallest_id(docs, empty):
    found, groups = by_id(exact_dedup.mark_copies(docs)), {}
    for i, text in enumerate(TEXTS):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    for text, ids in groups.items():
        for i in ids:
            assert found[i][1:] == (ids[0], len(ids), i == ids[0], hashlib.sha256(text.encode()).hexdigest())
    assert exact_dedup.drop_copies(docs).count() == len(groups)
    assert exact_dedup.mark_copies(empty).count() == 0


@pytest.mark.parametrize("size", [2, 5])
def test_near_copies_match_all_pairs(docs, empty, size):
    sets = []
    for text in TEXTS:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    group = list(range(len(sets)))
    for j, two in enumerate(sets):
        for i, one in enumerate(sets[:j]):
            if one and two and 100 * len(one & two) >= 80 * len(one | two):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    found = by_id(near_dedup.group_near_copies(docs, size))
    assert [found[i][1:] for i in range(len(sets))] == [(len(s), g, g == i) for i, (s, g) in enumerate(zip(sets, group))]
    assert near_dedup.group_near_copies(empty).count() == 0


def test_rows_without_an_id_of_their_own_are_judged_one_by_one(spark):
    one, two, near, other = prose(60), prose(60), prose(60), prose(60)
    rows = [(None, one), (None, one), (9, one), (8, one), (8, one), (8, two), (None, near), (None, near + " end"), (7, other), (7, other)]
    docs = spark.createDataFrame([(*r, "xx") for r in rows], "doc_id bigint, text string, lang string").repartition(3)
    left = lambda df: sorted(((r["doc_id"], r["text"]) for r in df.collect()), key=str)
    alone = sorted([(8, one), (8, two), (None, near), (None, near + " end"), (7, other)], key=str)
    assert left(exact_dedup.drop_copies(docs)) == alone
    found = left(exact_dedup.drop_copies(near_dedup.drop_near_copies(docs)))
    assert len(found) == 4 and {(8, one), (8, two), (7, other)} < set(found)
    assert near_dedup.drop_near_copies(docs).count() == 4
    items = spark.createDataFrame([(1, one), (2, near)], "item_id int, text string")
    assert left(decontamination.drop_contaminated(docs, items)) == sorted([(8, two), (7, other), (7, other)], key=str)
    odd = docs.union(spark.createDataFrame([(None, "12 !?", None), (8, "34", None)], docs.schema))
    assert left(corpus_pipeline.known_language(spark, odd, "")) == left(docs)


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(80, 70), (5, 5)], "a bigint, b bigint")
    assert {r["id"]: r["component"] for r in components(links).collect()} == {**{i: 0 for i in range(1, 61)}, 80: 70}


def test_repeats_are_exact_to_the_byte(docs, empty):
    found, seen = by_id(repeats.remove_repeats(docs)), set()
    for i, text in enumerate(TEXTS):
        data = (text or "").encode()
        gone, own = np.zeros(len(data), bool), [data[k : k + 50] for k in range(len(data) - 49)]
        for k, string in enumerate(own):
            gone[k : k + 50] |= string in seen
        seen.update(own)
        assert bytes(found[i]["kept"]) == bytes(b for b, g in zip(data, gone) if not g)
        assert sum(s["end"] - s["start"] for s in found[i]["spans"]) == gone.sum()
    assert repeats.remove_repeats(empty).count() == 0


def test_repeats_around_a_common_line_are_not_gathered(spark, monkeypatch):
    own, line = np.random.default_rng(8), "All rights reserved, see the last page for the terms of use."
    letters = lambda: "".join(own.choice(list("abcdefgh "), 80))
    texts = [letters() + line + letters() for _ in range(400)]
    texts += [texts[7][40:200] + letters(), texts[300][:130]]
    groups, apply = [], GroupedData.applyInArrow

    def watched(self, *args):
        groups.append(max((r["count"] for r in self.count().collect()), default=0))
        return apply(self, *args)

    monkeypatch.setattr(GroupedData, "applyInArrow", watched)
    monkeypatch.setattr(repeats, "BUCKET_PIECES", 50)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(7)
    found, seen = by_id(repeats.remove_repeats(docs)), set()
    for i, text in enumerate(texts):
        strings = [text[k : k + 50] for k in range(len(text) - 49)]
        gone = {k + j for k, string in enumerate(strings) if string in seen for j in range(50)}
        seen.update(strings)
        assert bytes(found[i]["kept"]).decode() == "".join(c for k, c in enumerate(text) if k not in gone)
    assert groups and max(groups) <= 100


def test_repeats_tell_large_ids_apart(spark):
    own = np.random.default_rng(9)
    letters = lambda n: "".join(own.choice(list("abcdefgh "), n))
    one, two, first, later = letters(300), letters(300), (1 << 60) + 1, (1 << 60) + 3
    rows = [(i, f"{one}{i:02}{letters(60)}") for i in range(24)]
    rows += [(first, f"{two}1{letters(2_200_000)}"), (later, f"{two}2{letters(2_200_000)}")]  # too long for a common block
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1)
    found = by_id(repeats.remove_repeats(docs).select("doc_id", "spans"))
    assert [tuple(s) for s in found[first]["spans"]] == [] and [tuple(s) for s in found[later]["spans"]] == [(0, 300)]


def test_benchmark_windows_match_plain_search(spark, docs, empty):
    items = [(1, PASSAGE), (1, PASSAGE), (2, "two words"), (3, None), (4, "..."), (5, " ".join(PASSAGE.split()[4:20])), (None, PASSAGE), (6, prose(30))]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {(i, tuple(w[k : k + 10])) for i, t in items if i and (w := split(t)) for k in range(max(1, len(w) - 9))}
    found = decontamination.find_benchmarks(decontamination.build_index(docs), benchmark)
    found = by_id(found.withColumn("hit", decontamination.words_hit()))
    for i, text in enumerate(TEXTS):
        words, hit, ids = split(text), set(), set()
        for item, window in windows:
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k : k + len(window)]) == window:
                    hit |= {*range(k, k + len(window))}
                    ids.add(item)
        assert (found[i]["n_words"], found[i]["hit"], set(found[i]["items"])) == (len(words), len(hit), ids)
    assert decontamination.find_benchmarks(decontamination.build_index(empty), benchmark).count() == 0


def test_near_matches_allow_shifted_words(spark):
    docs = spark.createDataFrame([(1, "a b c x d e"), (2, "a b c d e"), (3, "a b x y z c d e")], "doc_id int, text string")
    item = spark.createDataFrame([(7, "a b c d e")], "item_id int, text string")
    found = by_id(decontamination.find_benchmarks(decontamination.build_index(docs), item, slack=1))
    assert {i: (r["items"], r["near_items"]) for i, r in found.items()} == {1: ([], [7]), 2: ([7], []), 3: ([], [])}


def test_packed_pieces_and_records_hold_the_library_ids(spark, docs, empty):
    path = tokenizer_path()
    library = Tokenizer.from_file(path)
    ids = [library.encode(t or "", add_special_tokens=False).ids for t in TEXTS]
    raw = lambda x: struct.pack(f"<{len(x)}I", *x)
    packed = sorted(packing.pack(docs.coalesce(2), path, end_id=2, window=256).collect(), key=lambda r: (r["sequence_id"], r["offset"]))
    whole, fill = {}, {}
    for r in sorted(packed, key=lambda r: (r["doc_id"], r["start"])):
        assert r["start"] * 4 == len(whole.get(r["doc_id"], b"")) and r["length"] * 4 == len(r["ids"])
        whole[r["doc_id"]] = whole.get(r["doc_id"], b"") + bytes(r["ids"])
    for r in packed:
        assert r["offset"] == fill.get(r["sequence_id"], 0)
        fill[r["sequence_id"]] = r["offset"] + r["length"]
    assert whole == {i: raw([*x, 2]) for i, x in enumerate(ids)} and max(fill.values()) <= 256
    folder, start = work_path(spark, "records"), 0
    found = by_id(records.read_records(records.write_records(docs, folder, path, end_id=1), folder))
    for i, x in enumerate(ids):
        assert (found[i]["start"], bytes(found[i]["ids"])) == (start, raw([*x, 1]))
        start += len(x) + 1
    assert packing.pack(empty, path, end_id=2).count() == 0
    folder = work_path(spark, "records")
    assert records.read_records(records.write_records(empty, folder, path, end_id=1), folder).count() == 0


@pytest.mark.parametrize("text", [" ".join(VOCABULARY * 8), "日本語の文。" * 900, "x" * 9000])
def test_little_padding_without_sentence_marks(spark, text):
    docs = spark.createDataFrame([(i, text) for i in range(12)], "doc_id bigint, text string").coalesce(1)
    pieces = packing.pack(docs, tokenizer_path(), end_id=2).collect()
    total, sequences = sum(r["length"] for r in pieces), len({r["sequence_id"] for r in pieces})
    assert total > 4 * 4096 and sequences <= 1 + 1.02 * total / 4096


def test_cuts_cost_the_least():
    places, penalties = np.array([0, 3, 5, 8, 9, 14]), np.array([0, 4, 0, 1, 9, 0])

    def cost(cuts):
        return sum(8 - (b - a) + penalties[places.tolist().index(b)] for a, b in zip(cuts, cuts[1:]))

    options = [[0, *(p for i, p in enumerate(places[1:-1].tolist()) if bits >> i & 1), 14] for bits in range(16)]
    best = min(cost(c) for c in options if max(np.diff(c)) <= 8)
    assert cost(packing.choose_cuts(places, penalties, 8)) == best


def test_checksums_and_damage():
    assert crc32c([b"123456789", b"", b"\0" * 32]).tolist() == [0xE3069283, 0, 0x8A9136AA]
    record = records.frame([b"payload"])[0]
    assert records.unframe(record, [0]) == [b"payload"]
    with pytest.raises(ValueError):
        records.unframe(record.replace(b"pay", b"pax"), [0])


def test_shards_are_even_despite_one_hot_text(spark, docs, empty):
    hot = spark.createDataFrame([(1000 + i, PASSAGE) for i in range(900)] + [(5000 + i, prose(40)) for i in range(900)], "doc_id bigint, text string")
    rows = sharding.assign_shards(hot, shards=4).toPandas()
    sizes = rows.groupby("shard")["size"].sum()
    assert len(rows) == 1800 and sizes.max() - sizes.min() <= rows["size"].max()
    assert all(sorted(own) == list(range(len(own))) for _, own in rows.groupby("shard")["slot"])
    odd = by_id(sharding.assign_shards(docs))
    assert {i: (r["size"], r["text_crc32"]) for i, r in odd.items()} == {i: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in enumerate(TEXTS)}
    assert sharding.assign_shards(empty).count() == 0


def test_url_rules(spark):
    cases = {
        None: ("", "", None, "allow"), "no scheme": ("", "", None, "allow"), "http://Example.ORG/es/1?q": ("example.org", "/es/1", "example.org/es/", "block"),
        "http://a.example.org/en/12": ("a.example.org", "/en/12", "example.org/en/1", "block"), "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "https://x.com/de/#a": ("x.com", "/de/", "com/de/", "block"), "https://x.com?u=http://y.org/": ("x.com", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "rule") for i, u in enumerate(cases)], "page_id int, url string, verdict string")
    found = url_filter.judge_urls(pages, URL_RULES).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in found] == list(cases.values())


def test_languages_of_made_up_texts(spark, empty):
    north, south = ["und der", "ich nicht", "schön wald"], ["que los", "el niño", "para una"]
    rows = [(i, " ".join(random.choice(words, 20)), name) for i, (name, words) in enumerate([("no", north), ("so", south)] * 30)]
    labelled = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language_id.train(labelled, tokenizer_path(PIECES))
    odd = spark.createDataFrame([(1, "DER WALD, schön!", "x"), (2, "el niño " * 9000, "x"), (3, None, "x"), (4, "12 !?", "x"), (5, "que" * 100, None)], "doc_id bigint, text string, lang string")
    assert {i: r["lang_pred"] for i, r in by_id(language_id.identify(odd, model)).items()} == {1: "no", 2: "so", 3: "und", 4: "und", 5: "so"}
    assert language_id.identify(empty, model).count() == 0


@pytest.mark.parametrize("crossing", [{}, {"ba": 0.05}])
def test_word_probability_sums_all_segmentations(crossing):
    """Long words too, whether or not they can be cut where no piece crosses."""
    pieces = {" ": 0.1, "a": 0.2, "b": 0.3, " a": 0.15, "ab": 0.25} | crossing
    hashes = [language_id.hash_runs(language_id.VALUES[np.frombuffer(p.encode(), np.uint8)], np.zeros(1, np.int64))[0] for p in pieces]
    model = language_id.Model(["x"], language_id.Pieces(np.array(hashes), 2), np.array([*pieces.values()])[np.argsort(hashes)][:, None])
    for word in ("ab", "ab" * 40, "abba" * 300, "b" * 70 + "ab" * 9):
        total = [Fraction(1)]
        for end in range(1, len(word) + 2):
            last = {n: f" {word}"[end - n : end] for n in (1, 2) if n <= end}
            total.append(sum(total[end - n] * Fraction(pieces.get(piece, 0)) for n, piece in last.items()))
        wanted = math.log(total[-1].numerator) - math.log(total[-1].denominator)
        parts = language_id.split_word(word.encode(), model)
        assert b"".join(parts).decode() == f" {word}" and (len(parts) == 1) == (word == "ab" or bool(crossing) and word == "ab" * 40)
        assert language_id.word_scores(parts, model).sum() == pytest.approx(wanted)


def test_rare_languages_are_learned(spark):
    rows = [(i, "the cat and the dog", "en") for i in range(400)] + [(1000 + i, "el niño que come", "es") for i in range(3)]
    model = language_id.train(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"), tokenizer_path(PIECES), max_docs=20)
    assert model.languages == ["en", "es"]


def test_toxicity_learns_telling_words(spark, empty):
    rows = [(i, prose(30) + (" zounds " if i % 3 == 0 else " ") + prose(30), int(i % 3 == 0)) for i in range(600)]
    weights = toxicity.train(spark.createDataFrame(rows, "doc_id bigint, text string, toxic int"))
    odd = spark.createDataFrame([(1, "Zounds! " + prose(50)), (2, prose(50)), (3, None), (4, "")], "doc_id bigint, text string")
    found = {i: r["score"] for i, r in by_id(toxicity.score(odd, weights)).items()}
    assert found[1] > 0.5 and max(found[2], found[3], found[4]) < 0.5
    assert toxicity.score(empty, weights).count() == 0


def test_long_benchmark_items_are_searched_in_parts(spark, monkeypatch):
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(1, "x " + text), (2, " ".join(f"W{i}" for i in range(33, 44))), (3, "w1 w2 w4")], "doc_id long, text string")
    items = spark.createDataFrame([(7, text), (8, "w1 W2"), (9, None), (10, "-" * 90)], "item_id long, text string")
    search = lambda: sorted((r["doc_id"], r["n_words"], r["hit"], sorted(r["items"])) for r in decontamination.find_benchmarks(
        decontamination.build_index(docs), items).withColumn("hit", decontamination.words_hit()).collect())
    whole = search()
    assert whole == [(1, 61, 60, [7, 8]), (2, 11, 11, [7]), (3, 3, 2, [8])]
    monkeypatch.setattr(decontamination, "WORDS_AT_ONCE", 12)
    assert search() == whole


def test_groups_of_items_keep_all_windows():
    text = " ".join(map(str, range(100)))
    found = list(decontamination.groups([(1, text), (2, "a b"), (3, None)], 10, 8))
    parts = [part.split() for group in found for item, part in group if item == 1]
    assert [p[i : i + 10] for p in parts for i in range(len(p) - 9)] == [list(map(str, range(i, i + 10))) for i in range(91)]
    assert list(decontamination.groups([], 10, 8)) == [[]]


def test_folders_under_any_scheme():
    found = [records.folder_uri(p) for p in ("/a/b", "file:/a/b", "s3a://bucket/a", "s3n://bucket/a", "hdfs://host/a")]
    assert found == ["file:///a/b", "file:///a/b", "s3://bucket/a", "s3://bucket/a", "hdfs://host/a"]


def test_long_texts_travel_and_are_stored_in_small_portions(spark, tmp_path):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"bytes": [batch.nbytes], "rows": [batch.num_rows]})

    texts = spark.range(0, 1500, 1, 1).select(F.expr("repeat(sha2(string(id), 512), 160)").alias("text"))
    before = spark.conf.get(BATCH_BYTES)
    found = cut_lineage(texts.mapInArrow(sizes, "bytes long, rows long")).collect()
    assert sum(r["rows"] for r in found) == 1500 and max(r["bytes"] for r in found) < 5 << 20
    assert spark.conf.get(BATCH_BYTES) == before
    assert cut_lineage(texts, path=str(tmp_path / "texts")).distinct().count() == 1500


def test_texts_encoded_in_parts_keep_the_library_ids(monkeypatch):
    monkeypatch.setattr(tokens, "PART", 300)
    monkeypatch.setattr(tokens, "LEARNED_AT_ONCE", 7)
    library = Tokenizer.from_file(tokenizer_path())
    texts = [t for t in TEXTS if "<|" not in (t or "")]
    for _, ids, ends in tokens.WordEncoder(tokenizer_path(), 500).encode(pa.array(texts)):
        assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == [library.encode(t or "", add_special_tokens=False).ids for t in texts]


class OnlyManyWords:
    """A tokenizer that takes no text of a single word."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer

    def encode_batch_fast(self, texts, **options):
        assert all(max(t) > "ÿ" or set(t) & set("'×÷") for t in texts)
        return self.tokenizer.encode_batch_fast(texts, **options)


def test_single_words_need_no_normalising():
    library = Tokenizer.from_file(tokenizer_path())
    signs = [chr(i) for i in [*range(128), *range(0xC0, 0x100)]]
    texts = [*signs, *(f"Ab{c}{c.upper()}d" for c in signs if c != "ÿ"), "DÉJÀ vu, 12!!", "l'été d'Ötzi", "Ġa привет"]
    encoder = tokens.WordEncoder(tokenizer_path())
    encoder.tokenizer = OnlyManyWords(encoder.tokenizer)
    found = [ids[a:b].tolist() for _, ids, ends in encoder.encode(pa.array(texts)) for a, b in zip(ends, ends[1:])]
    assert found == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_most_pieces_of_a_large_vocabulary_are_encoded_once(monkeypatch):
    learned, learn = [], tokens.WordEncoder._learn
    monkeypatch.setattr(tokens.WordEncoder, "_learn", lambda self, first, *rest: learned.append(len(first)) or learn(self, first, *rest))
    letters = np.array(list("abcdefghijklmnopqrst"))
    text = " ".join("".join(letters[[i % 20, i // 20 % 20, i // 400 % 20, i // 8000]]) for i in range(160_000))
    encoder = tokens.WordEncoder(tokenizer_path())
    first, second = [[ids.tolist() for _, ids, _ in encoder.encode(pa.array([text[i : i + 100_000] for i in range(0, len(text), 100_000)]))] for _ in range(2)]
    assert first == second and sum(learned) < 1.3 * 160_000


def test_records_hold_the_library_ids_when_few_pieces_are_kept(monkeypatch):
    monkeypatch.setattr(tokens, "MAX_IDS", 90)
    monkeypatch.setattr(tokens, "PART", 200)
    library = Tokenizer.from_file(tokenizer_path())
    texts = [prose(40) for _ in range(60)]
    encoder = tokens.WordEncoder(tokenizer_path(), 16)
    for _ in range(2):
        found = [ids[a:b].tolist() for _, ids, ends in encoder.encode(pa.array(texts)) for a, b in zip(ends, ends[1:])]
        assert found == [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert len(encoder.hashes) == 16 and encoder.n_ids < 1000
