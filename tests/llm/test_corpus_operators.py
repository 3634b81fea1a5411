"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts are made up for the tests.
"""

import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from demandlens.llm import jobs, language, mixing, neighbours, quality_model, quality_rules, simhash, token_counts
from demandlens.llm import token_store, url_filter, word_bpe
from demandlens.llm.byte_bpe import PieceEncoder, load_piece_encoder

SCHEMA = "doc_id long, text string, lang string, source string, row string, fingerprint string"
ODD_TEXTS = [
    None, "", "  ", "one", "a  b   c", " a \n b\n\n c\n", "x<|endoftext|> y <|startoftext|>z", "ΟΔΥΣΣΕΥΣ é ½ 中文",
    "it's 'S we'll", "a\x1cb \x85 d", "w" * 500, "word " * 4000, "word " * 4000,
]


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def library_tokenizer(name):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(vocabulary(name))


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, very long and repeated texts, with columns named like internal ones."""
    rows = [(k, text, None, "s", "r", "f") for k, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[-1], (None, "no id", "en", None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def corpus(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")


def test_near_duplicate_groups_equal_brute_force(spark, corpus):
    draw = random.Random(1)
    near = [0, *(1 << k for k in range(0, 60, 7))] + [draw.getrandbits(64) for _ in range(150)]
    near += [x ^ sum(1 << b for b in draw.sample(range(64), 3)) for x in near[:80]]
    signed = [int(np.uint64(x).view(np.int64)) for x in set(near)]
    links = simhash.fingerprint_links(spark.createDataFrame([(x,) for x in signed], "fingerprint long"), 3)
    found = {r["vertex"]: r["component"] for r in simhash.connected_components(links).collect()}
    expected = {x: x for x in signed}
    changed = True
    while changed:
        changed = False
        for a in signed:
            for b in signed:
                if bin((a ^ b) & (2**64 - 1)).count("1") <= 3 and expected[b] < expected[a]:
                    expected[a], changed = expected[b], True
    assert {x: found.get(x, x) for x in signed} == expected


def test_crowded_buckets_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 3)
    values = [(1 << k,) for k in range(20)]  # every two differ in two bits
    links = simhash.fingerprint_links(spark.createDataFrame(values, "fingerprint long"), 3)
    assert {r["component"] for r in simhash.connected_components(links).collect()} == {1}


def test_near_duplicates_of_odd_rows(odd, empty):
    rows = {r["doc_id"]: r for r in simhash.near_duplicates(odd).collect()}
    assert rows[0]["fingerprint"] == "0" * 16 and {rows[k]["component_id"] for k in (0, 1, 2)} == {0}
    assert rows[12]["component_id"] == 11
    kept = simhash.drop_near_duplicates(odd)
    assert kept.columns == odd.columns
    assert sorted(r["doc_id"] for r in kept.where("doc_id in (0, 1, 2, 11, 12)").collect()) == [0, 11]
    assert simhash.near_duplicates(empty).count() == 0


def test_one_row_of_each_group_stays(spark):
    """Ids that repeat or are missing neither cost a document nor save a copy."""
    river = "the river runs past the old mill and turns its wheel all day long"
    train = "a late train left the station before anyone had closed its doors"
    rows = [(1, river, "a"), (1, train, "a"), (2, river, "b"), (None, river, "a")]
    rows += [(None, "three copies of a text that nobody gave an id", None)] * 3 + [(3, "twice the same row in full", "a")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = simhash.drop_near_duplicates(docs)
    assert sorted(map(tuple, kept.collect()), key=str) == sorted({rows[0], rows[1], rows[4], rows[7]}, key=str)
    mixed = mixing.mix_sources(docs, mixing.MixTarget())
    assert sorted(map(tuple, mixed.collect()), key=str) == sorted(rows, key=str)


def test_languages_of_held_out_documents(spark, data_dir, odd, empty):
    found = jobs.document_languages(spark, f"{data_dir}/sf0.01").where("held_out")
    known = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "lang")
    right = found.join(known, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right > 0.98
    learned = language.identify_languages(odd, odd).collect()
    assert {r["lang_pred"] for r in learned if r["doc_id"] in (0, 1, 2)} == {"und"}
    assert {r["lang_pred"] for r in language.identify_languages(odd, empty).collect()} == {"und"}


def test_stored_tokens_equal_the_library(spark, odd, empty, tmp_path):
    tokenizer = library_tokenizer("byte_bpe_50k.json")
    path = str(tmp_path / "tokens")
    rows = token_store.token_digests(odd, vocabulary("byte_bpe_50k.json"), 2, path).orderBy("start").collect()
    at = 0
    for row, doc in zip(rows, sorted(odd.collect(), key=lambda r: -1 if r["doc_id"] is None else r["doc_id"])):
        ids = [*tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids, 2]
        assert tuple(row) == (doc["doc_id"], at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)
    assert len(rows) == odd.count()
    assert {r["doc_id"] for r in token_store.read_tokens(spark, path, [4, 5]).collect()} == {4, 5}
    spans = {5: (0, 3), 8: (2, 100), 11: (1500, 700), 12: (9_999, 5), 3: (1, 0)}
    texts = {doc["doc_id"]: doc["text"] for doc in odd.collect()}
    for row in token_store.read_spans(spark, path, spans).collect():
        start, count = spans[row["doc_id"]]
        ids = [*tokenizer.encode(texts[row["doc_id"]], add_special_tokens=False).ids, 2]
        assert row["ids"] == ids[start : start + count]
    assert token_store.token_digests(empty, vocabulary("byte_bpe_50k.json"), 2, str(tmp_path / "none")).count() == 0


def test_compression_round_trip():
    draw = np.random.default_rng(0)
    for size in (0, 1, 2, 5000):
        ids = draw.integers(0, 5, size).astype(np.uint32)
        ends = np.array([0, size // 3, size // 3, size])
        symbols, per_document, rules, base = token_store.compress(ids, ends)
        stands = token_store.expansions(rules, base)
        parts = np.split(symbols, np.cumsum(per_document)[:-1])
        assert [b"".join(stands[s] for s in p) for p in parts] == [p.tobytes() for p in np.split(ids, ends[:-1])]
        assert size < 5000 or symbols.size <= size / 2  # every pair of the five ids is frequent
        lengths = np.array([len(x) // 4 for x in stands[base:]], np.int64)
        for start, count in ((0, 7), (size // 7, 100), (size - 3, 50)):
            last = parts[-1].size and token_store.expand_span(parts[-1], rules, lengths, base, max(0, start - size // 3), count)
            assert not parts[-1].size or last.tolist() == ids[size // 3 :][max(0, start - size // 3) :][:count].tolist()


def test_copies_shrink_to_few_symbols():
    text = np.random.default_rng(1).integers(0, 50_000, 3_000).astype(np.uint32)
    ends = np.arange(1, 41) * text.size
    symbols, per_document, rules, base = token_store.compress(np.tile(text, 40), ends)
    assert set(per_document) == {per_document[0]} and per_document[0] <= 3 and len(rules) < 0xFFFF - base


def test_pieces_equal_the_library():
    encoder, tokenizer = load_piece_encoder(vocabulary("byte_bpe_50k.json")), library_tokenizer("byte_bpe_50k.json")
    parts = ["a", " ", "  ", "\n", "the", "'s", "\u00e9", "\u0141\u0101", "12", "##", ".", ",", "\x1c", "\u4e2d", "\u00d7", "<|endoftext|>"]
    draw = random.Random(8)
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 30))) for _ in range(3_000)] + ["a\n" * 5_000 + "b", None]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids
    with pytest.raises(ValueError):
        load_piece_encoder(vocabulary("word_bpe_49k.json"))


def test_columns_equal_the_library():
    encoder, tokenizer = load_piece_encoder(vocabulary("byte_bpe_50k.json")), library_tokenizer("byte_bpe_50k.json")
    parts = ["a", " ", " ", "  ", "\n", "\n\n", "\t", "\r\n", "the", "'s", "'", "\u00e9", "e\u0301", "\u0141", "\u041a", "12", "\u00bd", ".", ",", "("]
    parts += ["\u00a0", " \u00a0", "\u0085", "\x1c", "\u2003", "\u201d", "\u3000", "\u4e2d", "\U0001f600", "<|endoftext|>", "<|", "|>"]
    draw = random.Random(9)
    texts = ["", *("".join(draw.choices(parts, k=draw.randint(0, 30))) for _ in range(5_000)), None]
    for column in (pa.array(texts), pa.array(texts)[7:90], pa.array([None], pa.string()), pa.array([], pa.string())):
        found = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode_column(column)]
        assert found == [tokenizer.encode(text or "", add_special_tokens=False).ids for text in column.to_pylist()]


def test_a_word_is_encoded_once_whatever_follows_it():
    encoder = PieceEncoder(vocabulary("byte_bpe_50k.json"))
    encoder.encode_column(pa.array(["the river, a river. No river; one river\nand (river) river: river2"]))
    assert [piece for piece in encoder.pieces if "river" in piece] == [" river", "river"]


def test_stored_tokens_keep_runs_of_no_break_spaces(spark, tmp_path):
    text = "a \u00a0 \u00a0 b"  # the library joins both no-break spaces and the spaces before them
    ids = [*library_tokenizer("byte_bpe_50k.json").encode(text, add_special_tokens=False).ids, 2]
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    row = token_store.token_digests(docs, vocabulary("byte_bpe_50k.json"), 2, str(tmp_path / "tokens")).first()
    assert tuple(row) == (1, 0, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))


def test_word_tokens_equal_the_library(odd):
    tokenizer, path = library_tokenizer("word_bpe_49k.json"), vocabulary("word_bpe_49k.json")
    encoded = odd.select("text", word_bpe.encode_words(F.col("text"), path).alias("ids"))
    for row in encoded.select("text", "ids", word_bpe.decode_words(F.col("ids"), path).alias("back")).collect():
        ids = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["ids"] == ids and row["back"] == tokenizer.decode(ids, skip_special_tokens=False)


def test_long_words_merge_like_short_ones():
    bpe, draw = word_bpe.load_word_bpe(vocabulary("word_bpe_49k.json")), random.Random(3)
    for _ in range(200):
        parts = [bpe.inner[draw.choice(b"aentrshio")] for _ in range(draw.randint(1, 40))]
        assert bpe.merge(list(parts)) == bpe.merge_long(list(parts))


def test_quality_scores_of_held_out_labels(spark, data_dir, odd, empty):
    scored = jobs.quality_scores(spark, f"{data_dir}/sf0.01").where("held_out")
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet").where("quality is not null")
    right = scored.join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("quality")).cast("double"))).first()[0]
    assert right > 0.95
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {r["score"] for r in quality_model.score_quality(odd, none).collect()} == {0.5}
    assert quality_model.score_quality(empty, none).count() == 0


def test_url_rules(spark):
    urls = {
        "HTTP://WWW.Example.COM/en/x?y": ("www.example.com", "/en/x", "www.example.com/en/", "allow"),
        "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "https://a.net/fr/1#t": ("a.net", "/fr/1", "net/fr/", "block"),
        "http://a.com": ("a.com", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(k, u, "x") for k, u in enumerate(urls)], "page_id long, url string, host string")
    found = url_filter.judge_urls(spark, pages, jobs.URL_RULES).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in found] == [*urls.values()]
    assert {r["verdict"] for r in url_filter.judge_urls(spark, pages, [], default="block").collect()} == {"block"}


def test_mix_meets_its_limits(spark, odd, empty):
    sizes = {"big": 600, "mid": 100, "small": 20, None: 40}
    rows = [("two words", source) for source, n in sizes.items() for _ in range(n * 10)]
    docs = spark.createDataFrame([(k, *row) for k, row in enumerate(rows)], "doc_id long, text string, source string")
    plan = mixing.mix_plan(docs, mixing.MixTarget(max_repeats=3.0), block_tokens=2_000).cache()
    uses = {r["source"]: r["n"] / sizes[r["source"]] / 10 for r in plan.groupBy("source").agg(F.count("*").alias("n")).collect()}
    assert uses["big"] == 1 and uses["small"] == pytest.approx(3, abs=0.02)
    assert plan.select("doc_id").distinct().count() == docs.count()
    big = F.avg((F.coalesce("source", F.lit("")) == "big").cast("int"))
    shares = [r[1] for r in plan.groupBy("block").agg(big).collect()]
    assert len(shares) > 5 and max(shares) - min(shares) < 0.25
    tokens = {"a": 900.0, "b": 90.0, "c": 10.0}
    even = mixing.mixing_weights(tokens, mixing.find_exponent(tokens, mixing.MixTarget(entropy=0.9)))
    assert mixing._share_of_full_entropy(even) == pytest.approx(0.9, abs=1e-6)
    mixed = mixing.mix_sources(odd.dropDuplicates(["doc_id"]), jobs.MIX)
    assert mixed.columns == odd.columns and mixed.select("doc_id").distinct().count() == len(ODD_TEXTS) + 1
    assert mixing.mix_plan(empty, jobs.MIX).count() == 0


def test_edited_counts_equal_a_full_count():
    encoder, tokenizer = load_piece_encoder(vocabulary("byte_bpe_50k.json")), library_tokenizer("byte_bpe_50k.json")
    draw, parts = random.Random(5), ["a", " ", "  ", "\n", "the", "'s", "é", "12", "##", "word", " ", "<|endoftext|>"]
    some = lambda most: "".join(draw.choice(parts) for _ in range(draw.randint(0, most)))
    for _ in range(150):
        text = some(400)
        tree = token_counts.CountTree.build(text, encoder)
        for _ in range(5):
            at, removed, inserted = draw.randint(0, len(text)), draw.choice([0, 1, 5, 300]), some(20)
            text = text[:at] + inserted + text[at + removed :]
            tree.replace(at, removed, inserted, encoder)
            assert tree.text == text and tree.sums[1] == len(tokenizer.encode(text, add_special_tokens=False).ids)


def test_edited_documents(odd, empty):
    path = vocabulary("byte_bpe_50k.json")
    stored = token_counts.store_trees(odd, path)
    edits = F.expr("array(named_struct('start', 0, 'removed', 0, 'inserted', 'new '))")
    rows = token_counts.count_edited(stored.withColumn("edits", edits), path).collect()
    assert len(rows) == odd.count() and all(r["n_tokens"] > r["n_tokens_before"] or r["n_tokens_before"] > 0 for r in rows)
    long = next(r for r in rows if r["doc_id"] == 11)
    assert long["encoded_chars"] < long["n_chars"] / 10
    same = token_counts.count_edited(stored.withColumn("edits", F.expr("null").cast(edits_type())), path)
    assert same.where("n_tokens <> n_tokens_before").count() == 0
    assert token_counts.count_edited(token_counts.store_trees(empty, path).withColumn("edits", edits), path).count() == 0


def test_edits_go_on_from_the_stored_version(odd):
    path = vocabulary("byte_bpe_50k.json")
    tokenizer = library_tokenizer("byte_bpe_50k.json")
    edit = "array(named_struct('start', {}, 'removed', {}, 'inserted', '{}'))"
    stored = token_counts.store_trees(odd, path)
    second = token_counts.apply_edits(stored.withColumn("edits", F.expr(edit.format(2, 3, "first edit"))), path)
    third = token_counts.apply_edits(second.withColumn("edits", F.expr(edit.format(6, 1, " 2nd "))), path)
    texts = {r["doc_id"]: r["text"] or "" for r in odd.collect()}
    for row in third.collect():
        text = texts[row["doc_id"]]
        text = text[:2] + "first edit" + text[5:]
        text = text[:6] + " 2nd " + text[7:]
        assert row["text"] == text
        assert row["tree"]["sums"][1] == len(tokenizer.encode(text, add_special_tokens=False).ids)


def edits_type():
    return "array<struct<start: int, removed: int, inserted: string>>"


def test_neighbours_recall_ties_and_unusable_vectors(spark):
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(1500, 16)) * draw.uniform(0.5, 2, (1500, 1))
    vectors[200:700] = vectors[200]  # a third are copies
    rows = [(k, [float(x) for x in v]) for k, v in enumerate(vectors)]
    odd_rows = [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (5060, [None] * 16), (None, rows[0][1])]
    frame = spark.createDataFrame(rows + odd_rows, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in neighbours.nearest_neighbours(frame, F.col("vec_id") % 20 == 0, 20).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append(r["vec_id"])
    hits = 0
    for query in range(0, 1500, 20):
        scores = (vectors * vectors[query]).sum(axis=1)
        scores[query] = -np.inf
        hits += len(set(np.lexsort([np.arange(1500), -scores])[:20]) & set(found[query]))
    assert sorted(found) == [*range(0, 1500, 20)] and hits / 75 / 20 > 0.9
    assert found[400] == [k for k in range(200, 221)][:20]
    assert neighbours.nearest_neighbours(frame.where("vec_id >= 5000"), F.lit(True)).count() == 0


def test_every_query_gets_its_neighbours(spark):
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(25, 16))
    clustered = centres[np.minimum(24, draw.geometric(0.12, 500) - 1)] + 0.02 * draw.normal(size=(500, 16))
    for vectors in (draw.normal(size=(15, 16)), clustered):
        total, hits = len(vectors), 0
        rows = [(k, [float(x) for x in v]) for k, v in enumerate(vectors)]
        frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
        found = defaultdict(set)
        for r in neighbours.nearest_neighbours(frame, F.col("vec_id") % 5 == 0, 20).collect():
            found[r["query_id"]].add(r["vec_id"])
        for query in range(0, total, 5):
            scores = vectors @ vectors[query]
            scores[query] = -np.inf
            assert len(found[query]) == min(20, total - 1)
            hits += len(set(np.argsort(-scores)[: min(20, total - 1)].tolist()) & found[query])
        assert hits / sum(map(len, found.values())) > 0.95


@pytest.mark.parametrize("length", [1e-7, 1.0, 1e6])
def test_neighbours_do_not_depend_on_vector_length(length):
    vectors = np.random.default_rng(6).normal(size=(80, 16))
    vectors[30:60] = vectors[30]
    vectors *= length / np.linalg.norm(vectors, axis=1).max()
    held = {"rows": [{"vec_id": k, "vector": v, "lists": [0]} for k, v in enumerate(vectors)]}
    neighbours._settle(held)
    queries = [{"vec_id": k, "vector": vectors[k], "lists": [0]} for k in (0, 30)]
    found = neighbours._search_bin(held, queries, 5, length).to_pylist()
    nearest = sorted(range(1, 80), key=lambda k: (-round(float(vectors[k] @ vectors[0]) / length**2, 12), k))[:5]
    assert {r["vec_id"] for r in found if r["query_id"] == 0} == set(nearest)
    copies = neighbours._search_bin(held, queries[1:], 20, length).to_pylist()
    scores = vectors @ vectors[30]
    longer = {k for k in range(80) if scores[k] > scores[30] * (1 + 1e-9)}
    assert {r["vec_id"] for r in copies} == longer | set(range(31, 51 - len(longer)))


def brute_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    places = defaultdict(list)
    for i in range(len(words) - 7):
        places[" ".join(words[i : i + 8])].append(i)
    repeated = {j for own in places.values() if len(own) > 1 for i in own for j in range(i, i + 8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = len(re.findall(r"[#*$%&|<>]", " ".join(words)))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_quality_rules(corpus, odd, empty):
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    for frame in (corpus, odd):
        for row in quality_rules.judge_quality(frame).collect():
            assert tuple(row[c] for c in columns) == brute_measures(row["text"])
            failed = row["n_words"] < 20 or 100 * row["n_repeat_words"] > 30 * row["n_words"]
            assert row["base_failed"] == failed and not (failed and row["kept"])
    kept = quality_rules.keep_good(corpus)
    assert kept.columns == corpus.columns and 0 < kept.count() < corpus.count()
    assert quality_rules.keep_good(odd).columns == odd.columns
    assert quality_rules.judge_quality(empty).count() == 0


def test_noise_is_far_from_every_language(spark, data_dir):
    judged = quality_rules.judge_quality(spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet"))
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet").where("quality is not null")
    rates = {
        r["quality"]: r["kept"]
        for r in judged.where("not base_failed").join(labels, "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()
    }
    assert rates[1] > 0.98 and rates[0] < 0.5


def test_noise_without_a_usual_language_is_no_measure_of_itself(spark):
    draw = random.Random(5)
    common = quality_rules.COMMON_WORDS["en"]
    prose = lambda: " ".join(draw.choice(common) if draw.random() < 0.25 else draw.choice(["river", "stone", "walked", "morning"]) + "abcdefgh"[draw.randrange(8)] for _ in range(300))
    # Made-up shouted noise.
    noise = lambda: " ".join("".join(draw.choices("QXZ#%|0123456789", k=6)) for _ in range(400))
    good = [(k, prose(), "en") for k in range(30)] + [(40, prose(), None), (41, prose(), "xx")]
    copied = noise()
    bad = [(100 + k, noise(), None) for k in range(30)] + [(200, noise(), "yy")] + [(300 + k, copied, "zz") for k in range(30)]
    for rows in (good + bad, bad):
        judged = quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
        assert {r["doc_id"] for r in judged if r["kept"]} == {r[0] for r in rows if r[0] < 100}


def test_prose_in_small_languages_stays(spark):
    """Made-up Polish and Hindi prose, too little for shares of its own."""
    polish = [
        "Pociąg do miasta odjeżdża codziennie rano o siódmej i przyjeżdża przed południem.",
        "Kiedy pada deszcz, wielu podróżnych woli zostać w domu i napić się gorącej herbaty.",
        "Stary młyn nad rzeką od dawna nie pracuje, ale dzieci chętnie bawią się w jego cieniu.",
        "Sąsiadka przyniosła wczoraj koszyk jabłek, które zebrała w ogrodzie za kościołem.",
        "Nauczyciel opowiadał uczniom o wyprawie przez góry, która trwała prawie trzy tygodnie.",
        "Wieczorem na rynku grała orkiestra, a ludzie tańczyli aż do późnej nocy.",
        "Nikt nie pamiętał już, kto pierwszy zasadził lipy wzdłuż drogi do stacji.",
        "Piekarz wstaje o trzeciej, żeby chleb był gotowy, zanim otworzą się pierwsze sklepy.",
    ]
    hindi = [
        "गाड़ी हर सुबह सात बजे शहर के लिए निकलती है और दोपहर से पहले पहुँच जाती है।",
        "जब बारिश होती है तब बहुत से यात्री घर पर रहना और गरम चाय पीना पसंद करते हैं।",
        "नदी के किनारे की पुरानी चक्की अब नहीं चलती, पर बच्चे उसकी छाया में खेलते हैं।",
        "पड़ोसी कल बगीचे से सेब की एक टोकरी लेकर आए और सबने मिलकर उन्हें खाया।",
        "शिक्षक ने छात्रों को पहाड़ों की उस यात्रा के बारे में बताया जो तीन सप्ताह चली।",
    ]
    draw = random.Random(9)
    rows = [(k, " ".join(draw.sample(polish, 7)), "pl") for k in range(15)]
    rows += [(20 + k, " ".join(draw.sample(hindi, 5)), "hi") for k in range(3)]
    noise = " ".join("".join(draw.choices("QXZ#%|0123456789", k=6)) for _ in range(400))
    rows += [(100, noise, None), (101, noise[1:], "pl")]
    judged = quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert {r["doc_id"] for r in judged if r["kept"]} == {r[0] for r in rows if r[0] < 100}


def test_texts_in_other_languages_go(spark, data_dir):
    foreign = [
        "Il treno per la città parte ogni mattina alle sette e arriva prima di mezzogiorno, ma quando piove molti viaggiatori preferiscono restare a casa.",
        "De trein naar de stad vertrekt elke ochtend om zeven uur en komt voor de middag aan, maar wanneer het regent blijven veel reizigers liever thuis.",
        "Pociąg do miasta odjeżdża codziennie rano o siódmej i przyjeżdża przed południem, ale kiedy pada deszcz, wielu podróżnych woli zostać w domu.",
        "Поезд в город отправляется каждое утро в семь часов и прибывает до полудня, но когда идёт дождь, многие пассажиры предпочитают остаться дома.",
    ]
    own = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text", "lang").where("size(split(text, ' ')) >= 20")
    added = spark.createDataFrame([(-1 - k, text, None) for k, text in enumerate(foreign)], own.schema)
    for learned in (own, own.where("lang = 'en'")):
        kept = corpus_pipeline.keep_known_languages(spark, learned.union(added), "")
        assert sorted(r["doc_id"] for r in kept.collect()) == sorted(r["doc_id"] for r in learned.collect())


def test_documents_stay_where_no_language_is_known(spark):
    rows = [(1, "The river runs past the old mill.", None), (2, "Été", None), (3, "12 + 30 = 42", None), (4, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {1, 2}
