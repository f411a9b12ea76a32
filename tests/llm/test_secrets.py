"""The secret scanner on made-up credentials; none of them ever opened anything."""

import random
import string

import pytest

from shoplens.llm import secrets


@pytest.fixture(scope="module")
def dictionary(spark, prose):
    docs = spark.createDataFrame([(i, prose(i, 200)) for i in range(30)], "doc_id long, text string")
    return secrets.identifier_dictionary(docs)


def found(spark, dictionary, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    rows = secrets.find_secrets(docs, dictionary).orderBy("doc_id").collect()
    return [[(s.kind, texts[r.doc_id][s.start:s.end]) for s in r.spans] for r in rows]


def test_known_forms(spark, dictionary):
    hexa = "0123456789abcdef" * 2
    texts = [f'é token = "{hexa}" end', "API_KEY: 'Abc.123+/=' x", "passwd=short7c", "secret: token: abcdefghij", "AKIA" + "Z9" * 6, "AKIA" + "Z9" * 5 + "Z",
             hexa[:31], hexa.upper(), None, "", "ſecret=abcdefgh1"]
    assert found(spark, dictionary, texts) == [
        [("assign", f'token = "{hexa}'), ("hex", hexa)], [("assign", "API_KEY: 'Abc.123+/=")], [], [], [("access", "AKIA" + "Z9" * 6)], [],
        [], [], [], [], []]


def test_random_strings_near_sensitive_words_are_novel(spark, dictionary, prose):
    rng = random.Random(4)
    keys = ["".join(rng.choices(string.ascii_letters + string.digits, k=40)) for _ in range(50)]
    names = ["customer_session_expiry_interval2", "getAuthenticationProvider2", "your-api-key-1-goes-here", "REPLACE_WITH_YOUR_KEY_1", "2024-01-02T10-00-00"]

    def spans(strings, lead):
        return [s for row in found(spark, dictionary, [f"{prose(i, 40)}\n{lead} {s} {prose(i, 9)}" for i, s in enumerate(strings)]) for s in row]

    caught = spans(keys, "the private signing credential is")
    assert len(caught) >= 45
    assert {s for _, s in caught} <= set(keys)
    assert {kind for kind, _ in caught} == {"novel"}
    assert spans(keys, "this parcel has the number") == []
    assert spans(names * 4, "the private signing credential is") == []


def test_empty_tables_and_long_texts(spark, prose):
    none = spark.createDataFrame([], "doc_id long, text string")
    dictionary = secrets.identifier_dictionary(none)
    assert secrets.find_secrets(none, dictionary).collect() == []
    text = prose(0, 50_000) + " secret=abcdefgh1"
    assert found(spark, dictionary, [text, text]) == [[("assign", "secret=abcdefgh1")]] * 2
