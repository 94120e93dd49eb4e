"""Operators on single texts, against plain Python over made-up rows."""

import os
import re
from collections import Counter

import pytest
import tiktoken

from ecopanel.llm import bpe, pii, quality, url_filter

SENTENCE = "the quick brown fox jumps over the lazy dog near a quiet river bank today. "
# Made-up texts: nulls, blanks only, repeated lines and windows, other scripts, odd white space.
TEXTS = [
    None,
    "",
    " \t\n\x0b ",
    "one",
    SENTENCE * 3,
    "\n".join([SENTENCE, "Home | News | Sport | Shop", SENTENCE.upper(), SENTENCE, ""]),
    " ".join(f"word{i}" for i in range(60)) + ".",
    "Home | News | Sport | Shop | Help\n" * 9,
    "l'été déjà 漢字テスト 𝒳²'s we'll 'tis \r\n\u3000 \x1c  end  ",
    " ".join(f"w{i % 500}" for i in range(20_000)),
    "noise### more%%% $$$ &&& " * 12,
]
DOCS = "doc_id long, text string, n_words string, kept int, lost string"


def rows(texts):
    return [(i, t, "x", 1, None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([*rows(TEXTS), (4, TEXTS[4], None, None, "y"), (None, "a b", "", 0, "")], DOCS)


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen, covered = Counter(windows), set()
    for i, w in enumerate(windows):
        if seen[w] > 1:
            covered.update(range(i, i + 8))
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    return (len(words), sum(map(len, words)), n_symbols, len(lines) - len(set(lines)), len(covered), failed)


def test_quality_counts_equal_plain_python(docs):
    got = quality.quality_rules(docs).collect()
    want = Counter((r.doc_id, *counts(r.text)) for r in docs.collect())
    assert Counter(tuple(r)[:7] for r in got) == want


def test_quality_keeps_prose_and_drops_decorated_text(docs):
    kept = {r.doc_id for r in quality.quality_rules(docs).collect() if r.kept}
    assert 6 in kept and not kept & {0, 1, 2, 3, 7, 10}


def test_navigation_line_goes_and_prose_stays(spark):
    prose = " ".join(f"word{i}" for i in range(40)) + "."
    df = spark.createDataFrame([(1, f"A | B | C | D | E\n{prose}", "en")], "doc_id long, text string, lang string")
    row = quality.keep_good_documents(df).first()
    assert row.text == prose and row.lang == "en"


@pytest.mark.parametrize("separator", "|»›•·>")
def test_every_separator_makes_a_navigation_line(spark, separator):
    prose = " ".join(f"word{i}" for i in range(40)) + "."
    menu = f" {separator} ".join(["Home page", "Shop for everyone", "Shoes and boots", "Men and boys"])
    df = spark.createDataFrame([(1, f"{menu}\n{prose}")], "doc_id long, text string")
    assert quality.keep_good_documents(df).first().text == prose


def test_bpe_equals_whole_text_encoding_and_decodes_back(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    whole = tiktoken.Encoding(
        "whole", pat_str=bpe.PATTERN, mergeable_ranks=bpe.read_ranks(path), special_tokens={}
    )
    texts = docs.select("doc_id", "text").collect()
    got = bpe.decode(bpe.encode(docs, path), path).collect()
    want = Counter((r.doc_id, tuple(whole.encode_ordinary(r.text or "")), (r.text or "").encode()) for r in texts)
    assert Counter((r.doc_id, tuple(r.ids), bytes(r.decoded)) for r in got) == want
    assert bpe.encode(docs.limit(0), path).count() == 0


def test_bpe_keeps_one_word_texts_of_one_id_apart(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    one, two = (spark.createDataFrame([(1, t)], "doc_id long, text string").coalesce(1) for t in ("river", "bank"))
    got = bpe.decode(bpe.encode(one.union(two), path), path).collect()
    assert sorted(bytes(r.decoded) for r in got) == [b"bank", b"river"]


def test_decoding_keeps_other_columns_and_null_ids(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    rows = [("a", [5, 5, 300], 1), ("b", None, 2), (None, [], 3), ("a", [5, 5, 300], 1)]
    ids = spark.createDataFrame(rows, "value string, ids array<int>, block int")
    token = {at: word for word, at in bpe.read_ranks(path).items()}
    want = [(v, i, b, None if i is None else b"".join(token[t] for t in i)) for v, i, b in rows]
    got = bpe.decode(ids, path)
    assert got.columns == ["value", "ids", "block", "decoded"]
    found = [(r.value, r.ids, r.block, None if r.decoded is None else bytes(r.decoded)) for r in got.collect()]
    assert sorted(found, key=repr) == sorted(want, key=repr)
    with pytest.raises(Exception, match="out of bounds"):
        bpe.decode(spark.createDataFrame([([10**9],)], "ids array<int>"), path).collect()


KEY = b"key made up for the test"


@pytest.mark.parametrize(
    ("kind", "value"),  # all made up for the test
    [
        ("phone", "+1 (743) 555-3824"),
        ("email", "some.one@mail7.example.com"),
        ("ip", "227.5.221.1"),
        ("card", "4111 1111 1111 1111"),
        ("card", "9807915762804495"),
        ("iban", "DE89 3704 0044 0532 0130 00"),
        ("card", "3782 822463 10005"),
        ("date", "1987-02-03"),
        ("date", "1990/5/3"),
        ("date", "5/3/1990"),
        ("date", "5.13.1990"),
        ("date", "12-05-1990"),
        ("phone", "555 123 4567"),
        ("phone", "1-555-123-4567"),
        ("phone", "020 7123 4567"),
        ("phone", "01 23 45 67 89"),
        ("national_id", "123-45-6789"),
        ("secret", "04dbebab91ab85687d33eeaaf9ac699e1188f962"),
    ],
)
def test_pseudonyms_keep_their_format(kind, value):
    text, spans = pii.pseudonymise(f"Before {value}, after. {value}!", KEY)
    assert [k for k, _, _ in spans] == [kind] * 2
    new, again = (text[a:b] for _, a, b in spans)
    assert new == again != value and text == f"Before {new}, after. {new}!"
    if kind not in ("ip", "secret"):
        shape = lambda v: re.sub(r"\d", "9", re.sub(r"[a-z]", "a", v))
        assert shape(new) == shape(value)
    if value.startswith(("4111", "3782")):
        digits = new.replace(" ", "")
        assert pii.luhn_digit(digits[:-1]) == digits[-1]


def test_signed_numbers_are_no_phone_numbers():
    for text in ("+0.1234", "+3.1415", "+3.14159265", "+5 100 200", "from +1.25 300 to +1.2345 1.3456"):
        assert pii.pseudonymise(text, KEY) == (text, [])
    for phone in ("+44.2071234567", "+1.555.123.4567", "+1.555 123 4567"):  # made up for the test
        assert pii.pseudonymise(phone, KEY)[1] == [("phone", 0, len(phone))]


def test_permutation_is_one_to_one():
    assert sorted(pii.permute(i, 1000, KEY, "t") for i in range(1000)) == list(range(1000))


def test_texts_without_personal_data_and_other_columns_stay(spark, docs):
    new = pii.replace_personal_data(docs.withColumnRenamed("lost", "pii"), KEY).collect()
    assert Counter((r.doc_id, r.text, r.n_words) for r in new) == Counter(
        (r.doc_id, r.text, r.n_words) for r in docs.collect()
    )
    for text in ("Version 2.0.1.", "999.1.1.1", "in 1999, 20 of 300", "2021-13-45", "13/13/1990", "31-2-2001"):
        assert pii.pseudonymise(text, KEY) == (text, [])


def test_url_rules_and_terms(spark):
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow")]
    cases = {
        "http://Casino.Example.com/EN/": ("casino.example.com", "/EN/", "com/", "allow"),
        "https://a.example.com/en/1?x#y": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "https://www.example.com/en/1": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "https://notexample.com": ("notexample.com", "", None, "allow"),
        "http://best-casino.org/": ("best-casino.org", "/", None, "block"),
        "http://casinova.org/": ("casinova.org", "/", None, "allow"),
        "http://free.org/free": ("free.org", "/free", None, "allow"),
        "http://free.org/cheap?a://b": ("free.org", "/cheap", None, "block"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(cases)], "page_id long, url string, host string")
    got = url_filter.filter_urls(pages, rules).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in got] == list(cases.values())
