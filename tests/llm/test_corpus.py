"""Operators over whole corpora, against brute force on small made-up tables."""

import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from ecopanel.llm import arrays, mixing, neighbours, passages, simhash, substring_dedup, suffix_dedup, toxicity
from ecopanel.llm.components import connected_components
from ecopanel.llm.storage import written

SCHEMA = "doc_id long, text string, id string, tag string, source string"


@pytest.fixture(scope="module")
def corpus():
    """Made-up documents with copies, shared passages, runs of one word, nulls and repeats."""
    rng = random.Random(7)
    vocabulary = [f"{a}{b}" for a in "abcdefghijklmno" for b in ("ra", "né", "tio")]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    shared = [text(n) for n in (13, 14, 30, 12)]
    rows = [(i, f"{text(rng.randint(0, 40))} {rng.choice(shared)} {text(rng.randint(0, 40))}") for i in range(60)]
    rows += [(100 + i, rows[3][1]) for i in range(20)]
    rows += [(200, "na " * 300), (201, "na " * 40), (202, ""), (203, None), (204, " \n ")]
    rows += [(5, rows[5][1]), (5, rows[6][1]), (None, rows[7][1]), (300, text(3000)), (301, "x")]
    return [(i, t, "a", "b", f"s{k % 3}" if k % 7 else None) for k, (i, t) in enumerate(rows)]


def remains(corpus, split, length):
    """What each row loses, by comparing every run with all documents of smaller id."""
    order = lambda i: float("inf") if i is None else i
    first = {}
    for i, text, *_ in corpus:
        units = split((text or "").encode())
        for k in range(len(units) - length + 1):
            run = tuple(units[k : k + length])
            first[run] = min(first.get(run, order(i)), order(i))
    out = []
    for i, text, *_ in corpus:
        units = split((text or "").encode())
        gone = [False] * len(units)
        for k in range(len(units) - length + 1):
            if first[tuple(units[k : k + length])] < order(i):
                gone[k : k + length] = [True] * length
        out.append((i, len(units), sum(gone), [u for u, g in zip(units, gone) if not g]))
    return sorted(out, key=str)


@pytest.mark.parametrize("partitions", [1, 7])
def test_repeated_passages_equal_brute_force(spark, corpus, partitions):
    docs = spark.createDataFrame(corpus, SCHEMA).repartition(partitions)
    got = substring_dedup.remove_repeated_words(docs).collect()
    want = remains(corpus, bytes.split, 13)
    assert sorted(((r.doc_id, r.n_words, r.n_removed, r.kept_text.encode().split()) for r in got), key=str) == want
    got = suffix_dedup.remove_repeated_bytes(docs).collect()
    want = remains(corpus, list, 50)
    assert sorted(((r.doc_id, r.n_bytes, r.n_removed, list(r.kept)) for r in got), key=str) == want
    assert substring_dedup.remove_repeated_words(docs.limit(0)).count() == 0


def test_common_phrase_in_many_surroundings(spark):
    """Made-up texts that share a phrase, and by chance some of the few words around it."""
    rng = random.Random(3)
    few = lambda n: " ".join(rng.choices("abc", k=n))
    texts = [f"{few(rng.randint(0, 9))} at the end of the {few(rng.randint(0, 9))}" for _ in range(3000)]
    rows = [(i, text, "a", "b", None) for i, text in enumerate(texts)]
    got = substring_dedup.remove_repeated_words(spark.createDataFrame(rows, SCHEMA)).collect()
    want = remains(rows, bytes.split, 13)
    assert 0 < sum(w[2] for w in want) < sum(w[1] for w in want)
    assert sorted(((r.doc_id, r.n_words, r.n_removed, r.kept_text.encode().split()) for r in got), key=str) == want


def test_passage_shared_by_more_documents_than_fit_one_task(spark, monkeypatch):
    """Made-up texts with one licence line each, beside other words in every text."""
    monkeypatch.setattr(passages, "KEY_PIECES", 40)
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch)
    rng = random.Random(4)
    few = lambda: " ".join(f"w{rng.randint(0, 9)}" for _ in range(15))
    line = "this made up text may be copied and changed by anyone who names its first author here"
    rows = [(i // 2, f"{few()} {line} {few()}", "a", "b", None) for i in range(600)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    try:
        spark.conf.set(batch, 25)
        words = substring_dedup.remove_repeated_words(docs).collect()
        data = suffix_dedup.remove_repeated_bytes(docs).collect()
    finally:
        spark.conf.set(batch, before)
    got = sorted(((r.doc_id, r.n_words, r.n_removed, r.kept_text.encode().split()) for r in words), key=str)
    assert got == remains(rows, bytes.split, 13)
    got = sorted(((r.doc_id, r.n_bytes, r.n_removed, list(r.kept)) for r in data), key=str)
    assert got == remains(rows, list, 50)


def test_stored_step_leaves_no_shuffle_files(spark):
    env = spark._jvm.org.apache.spark.SparkEnv.get()

    def shuffle_files():
        files = env.blockManager().diskBlockManager().getAllFiles().mkString("\n").split("\n")
        return {f for f in files if f.endswith(".data") and "shuffle_" in f}

    before = shuffle_files()
    stored = written(spark.range(10_000).repartition(4, "id"), "shuffled")
    assert not shuffle_files() - before
    assert stored.count() == 10_000


def test_parts_share_out_all_triggers():
    rng = np.random.default_rng(1)
    texts = ["".join(map(chr, rng.integers(97, 123, 20_000))) for _ in range(3)]
    batch = pa.RecordBatch.from_pydict({"id": [1, 2, 3], "tag": [4, 5, 6], "text": texts})

    def found(*part):
        (keys,) = passages._keys(suffix_dedup.byte_values, 16, 50, *part)(iter([batch]))
        return {tuple(row.values()) for row in keys.to_pylist()}

    whole, parts = found(), [found(part, 2) for part in range(2)]
    assert parts[0] | parts[1] == whole
    assert not parts[0] & parts[1]
    assert max(map(len, parts)) < 0.6 * len(whole)


def test_large_groups_come_in_bounded_tables():
    keys = np.sort(np.random.default_rng(1).choice([1, 2, 3, 4, 5, 6], 2000, p=[0.01, 0.6, 0.01, 0.01, 0.36, 0.01]))
    table = pa.table({"key": keys, "at": np.arange(2000)})
    got = list(arrays.bounded_groups(iter(table.to_batches(max_chunksize=30)), "key", 100))
    assert pa.concat_tables([t for t, _ in got]).equals(table) and max(len(t) for t, _ in got) <= 130
    assert {k for t, whole in got if not whole for k in t["key"].to_pylist()} == {2, 5}
    assert not {2, 5} & {k for t, whole in got if whole for k in t["key"].to_pylist()}


def test_near_duplicates_equal_brute_force(spark, corpus):
    docs = spark.createDataFrame(corpus, SCHEMA)
    got = simhash.near_duplicates(docs).collect()
    prints = {}
    for i, text, *_ in corpus:
        words = (text or "").encode().lower().split()
        runs = [b" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
        value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        prints.setdefault(value, []).append(i)
    groups = {p: {p} for p in prints}
    for p in prints:
        for q in prints:
            if (p ^ q).bit_count() <= 3 and groups[p] is not groups[q]:
                groups[p] |= groups[q]
                for r in groups[p]:
                    groups[r] = groups[p]
    want = []
    for p, ids in prints.items():
        name = min(i for r in groups[p] for i in prints[r] if i is not None)
        want += [(i, f"{p:016x}", name) for i in ids]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_close_fingerprints_link_across_chains(spark):
    rng = random.Random(3)
    prints = np.array([rng.getrandbits(64) for _ in range(40)], np.uint64)
    prints = np.concatenate([prints, prints ^ np.uint64(0b111), prints ^ np.uint64(0b111 << 60)])
    links = list(simhash.spanning_links(prints, 3))
    assert len(links) == 80 and all((int(prints[a]) ^ int(prints[b])).bit_count() <= 3 for a, b in links)


def test_components_of_long_paths_and_stars(spark):
    path = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(200, 260)] + [(7, 7), (8, 7), (7, 8)]
    links = spark.createDataFrame(path + star, "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, 7: 7, 8: 7, **{i: 7 for i in range(200, 260)}}
    assert connected_components(links.limit(0)).count() == 0


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (1 + i % 9), f"s{min(i % 50, 3)}") for i in range(3000)] + [(1, None, None), (2, "a b", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_sources(docs).collect()
    assert len(got) == len(rows) and all(r.taken in (0, r.size, 2 * r.size) for r in got)
    total = sum(r.size for r in got)
    targets = {r.source: r.target for r in got}
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    for source, target in targets.items():
        assert abs(sum(r.taken for r in got if r.source == source) - target) <= 18
    again = mixing.mix_sources(docs.repartition(5)).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_neighbours_find_the_nearest(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(1500, 16)) + 3 * rng.normal(size=(10, 16))[rng.integers(0, 10, 1500)]
    vectors[900:940] = vectors[0]  # copies of a query
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5050, [0.0] * 16), (5100, [float("nan")] * 16), (5150, [None] * 16), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    found = {}
    for r in got:
        found.setdefault(r.query_id, []).append(r.vec_id)
        assert r.score == pytest.approx(float(unit[r.query_id] @ unit[r.vec_id]), abs=1e-12)
    assert found[0] == [900, 901, 902, 903, 904] and set(found) == set(range(0, 1500, 50))
    hits = 0
    for q, ids in found.items():
        near = unit @ unit[q]
        near[q] = -2
        hits += sum(near[i] >= np.sort(near)[-5] - 1e-12 for i in ids)
    assert hits >= 0.9 * 5 * len(found)
    assert neighbours.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_many_queries_are_dealt_into_bounded_groups(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "PART_ROWS", 300)
    rng = np.random.default_rng(6)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(1200, 8)))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    search = lambda: sorted(map(tuple, neighbours.nearest_neighbours(table, F.col("vec_id") % 2 == 0).collect()))
    whole = search()
    monkeypatch.setattr(neighbours, "QUERY_ROWS", 100)
    assert search() == whole and len(whole) == 600 * 5
    asked = table.select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("query"), F.lit(0).alias("branch"))
    sides = neighbours.dealt(asked, table.withColumn("branch", F.lit(0)), len(rows))
    for side, most, copies in zip(sides, (100, 300), (4, 12)):
        sizes = [r["count"] for r in side.groupBy("branch", "part", "block").count().collect()]
        assert len(sizes) == 48 and max(sizes) < 1.5 * most and sum(sizes) == copies * len(rows)


def test_toxicity_on_held_out_texts(spark):
    # Harmless made-up words stand for toxic ones.
    rng = random.Random(11)
    plain, bad = [f"w{i}" for i in range(400)], ["grumble", "snarl", "hissfit", "hisswit", "hissing"]
    data = []
    for i in range(600):
        words, toxic = rng.choices(plain, k=rng.randint(5, 200)), int(i % 5 == 0)
        for _ in range(4 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(bad))
        data.append((i, " ".join(words), toxic))
    model = toxicity.fit([t for i, t, _ in data if i < 400], [y for i, _, y in data if i < 400])
    docs = spark.createDataFrame(data + [(900, None, None), (901, "", None)], "doc_id long, text string, score int")
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs, model).collect()}
    right = sum((got[i].score >= 0.7) == bool(y) for i, _, y in data if i >= 400)
    assert right >= 195 and got[900].score == got[901].score < 0.7
    text = data[405][1]
    assert {w for a, b in got[405].spans for w in text[a:b].split()} <= set(bad) and got[405].spans
    assert 0 < toxicity.fit(["a", "b"], [0, 0]).document[0] + 5 < 5


def test_pipeline_stages_keep_the_columns(spark, corpus, data_dir):
    docs = written(
        spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").withColumn("size", F.lit("extra")), "docs"
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        new = written(stage(spark, docs, data_dir), "stage")
        assert new.dtypes == docs.dtypes and new.count() > 0
        assert written(stage(spark, docs.limit(0), data_dir), "stage").count() == 0
        docs = new
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert sorted(r.text for r in tokens.collect()) == sorted(r.text for r in docs.collect())
