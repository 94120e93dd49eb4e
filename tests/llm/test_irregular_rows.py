"""Rows that a large corpus has somewhere: ids missing or given twice, names taken, few labels."""

import random
import string

import pytest
from pyspark.sql import functions as F
from test_corpus import SCHEMA, remains

import corpus_pipeline
from ecopanel.llm import mixing, neighbours, pii, substring_dedup, suffix_dedup, toxicity
from ecopanel.llm.storage import written

KEY = b"made up for the test"


@pytest.mark.parametrize("doc_id", [None, 7])
def test_texts_without_an_id_of_their_own_lose_nothing_to_each_other(spark, doc_id):
    """2,000 made-up texts under one id; every third holds a passage of an earlier document."""
    rng = random.Random(6)
    few = lambda n: " ".join(f"w{rng.randint(0, 9999)}" for _ in range(n))
    shared = few(20)
    rows = [(1, f"{few(3)} {shared}", "a", "b", None)]
    rows += [(doc_id, f"{few(20)} {shared if i % 3 == 0 else few(20)}", "a", "b", None) for i in range(2000)]
    rows += [rows[1]] * 200
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    words = substring_dedup.remove_repeated_words(docs).collect()
    got = sorted(((r.doc_id, r.n_words, r.n_removed, r.kept_text.encode().split()) for r in words), key=str)
    assert got == remains(rows, bytes.split, 13)
    data = suffix_dedup.remove_repeated_bytes(docs).collect()
    got = sorted(((r.doc_id, r.n_bytes, r.n_removed, list(r.kept)) for r in data), key=str)
    assert got == remains(rows, list, 50)


def test_repeated_queries_are_answered_once(spark):
    rng = random.Random(8)
    vector = lambda: [rng.gauss(0, 1) for _ in range(8)]
    rows = [(i, vector()) for i in range(300)]
    table = lambda rows: spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    answers = lambda rows: sorted(map(tuple, neighbours.nearest_neighbours(table(rows), F.col("vec_id") % 50 == 0).collect()))
    once = answers(rows)
    assert len(once) == 6 * 5 and answers(rows + [rows[0]] * 3 + [rows[50]]) == once
    # Another vector under a query's id is a query of its own.
    both = answers([*rows, (0, vector())])
    assert len(both) == 7 * 5 and [r[1] for r in both if r[0] == 0] == [1, 1, 2, 2, 3, 3, 4, 4, 5, 5]


def test_labels_that_no_word_explains_give_the_toxic_share():
    model = toxicity.fit(["a b", "c d", "a d", "b c"], [0, 1, 0, 0])
    scores = [toxicity.Tagger(model).tag(text)[0] for text in ("a b", "", "other words")]
    assert scores == pytest.approx([1.5 / 5] * 3)


def test_only_valid_numbers_get_pseudonyms():
    # A book number, a time in milliseconds and numbers with a wrong check digit.
    for text in ("9780306406158", "1700000000001", "4111 1111 1111 1112", "9807915762804491"):
        assert pii.pseudonymise(text, KEY) == (text, [])


def test_pseudonyms_of_a_small_format_are_one_to_one():
    names = [a + b for a in string.ascii_lowercase for b in string.ascii_lowercase]
    assert sorted(pii.permute_text(n, KEY, "email") for n in names) == names
    secret = "0a" * 16  # made up
    capital, small = (pii.pseudonym("secret", s, KEY) for s in (secret.upper(), secret))
    assert capital.isupper() and small.islower() and len(small) == 32


def test_digits_of_other_scripts_stay_in_theirs():
    phone = "+1 555 123 4567"  # made up
    arabic = phone.translate({ord("0") + i: 0x660 + i for i in range(10)})
    new, ((kind, start, end),) = pii.pseudonymise(f"té {arabic}.", KEY)
    plain, _ = pii.pseudonymise(f"té {phone}.", KEY)
    assert kind == "phone" and new != plain and new[start:end] != arabic
    assert new.translate({0x660 + i: ord("0") + i for i in range(10)}) == plain


def test_documents_without_ids_are_mixed_whatever_their_length(spark):
    rows = [(None, " ".join(["w"] * (1 + i % 100)) + f" {i}", "a" if i % 2 else "b") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mixing.mix_sources(docs, share=0.5).withColumn("in", F.col("taken") > 0)
    taken, left = (r.size for r in mix.groupBy("in").agg(F.avg("size").alias("size")).orderBy(F.desc("in")).collect())
    assert taken == pytest.approx(left, rel=0.15)


def test_pipeline_keeps_columns_with_the_names_it_would_use(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    for name in ("copies", "row_number", "pii", "size", "label", "carried"):
        docs = docs.withColumn(name, F.concat(F.lit(name), F.col("doc_id").cast("string")))
    docs = written(docs, "docs")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        new = written(stage(spark, docs, data_dir), "stage")
        assert new.dtypes == docs.dtypes and new.count() > 0
        assert not new.filter("copies <> concat('copies', doc_id) or row_number <> concat('row_number', doc_id)").count()
        docs = new
    assert corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).count() == docs.count()
