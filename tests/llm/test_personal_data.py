import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadpulse.llm.personal_data import (find_personal_data, luhn, personal_data_spans, redact, redact_documents)
from tests.llm.conftest import ODD_TEXTS

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def by_regex(text):
    """Every pattern over the whole text, then the value checks."""
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else True,
                "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                found.append((kind, m.start(), m.end()))
    return sorted(found, key=lambda s: (s[1], list(PATTERNS).index(s[0])))


@settings(max_examples=800, deadline=None)
@given(st.text(st.sampled_from("ab.@+-() 0123456789%İé\n"), max_size=60))
def test_base_spans_equal_whole_text_patterns(text):
    assert [s for s in find_personal_data(text) if s[0] in PATTERNS] == by_regex(text)


def test_added_spans_and_redaction():
    # Made-up credentials and account numbers.
    text = "see https://ann:secret@host.example/x or IBAN: DE89 3704 0044 0532 0130 00, card 4111 1111 1111 1111"
    assert [(k, text[s:e]) for k, s, e in find_personal_data(text)] == [
        ("login", "ann:secret@host.example"), ("email", "secret@host.example"),
        ("account", "DE89 3704 0044 0532 0130 00"), ("card", "4111 1111 1111 1111")]
    assert redact(text, find_personal_data(text)) == (
        "see https://<login>/x or IBAN: <account>, card <card>")
    assert find_personal_data("accountant 123456789, account 12, https://host.example/a:b") == []


@pytest.mark.parametrize("text, number", [
    # Made-up account numbers and the usual examples of IBANs.
    ("account 12345678 was closed in 2019", "12345678"),
    ("Account no. 1234 5678 90 and invoice 4411 of 2020", "1234 5678 90"),
    ("ACCOUNT 12345678 WAS CLOSED IN 2019", "12345678"),
    ("acct 12345678 14th week of 2019", "12345678"),
    ("account 12345678 paid " + "on 2019 and " * 20, "12345678"),
    ("account 12345678 " + "1500 " * 20, "12345678 1500 1500 1500 1500 1500"),
    ("user id ab12cd34-abcd-5678 since 2019", "ab12cd34-abcd-5678"),
    ("iban gb29 nwbk 6016 1331 9268 19 was used in 2019", "gb29 nwbk 6016 1331 9268 19"),
    ("IBAN GB00 NWBK 6016 1331 9268 19 was used in 2019", "GB00 NWBK 6016 1331 9268 19"),
    ("IBAN MT84 MALT 0110 0001 2345 MTLC AST0 01S from 2019", "MT84 MALT 0110 0001 2345 MTLC AST0 01S"),
    ("IBAN AT61 1904 3002 3457 3201 was used in 2019", "AT61 1904 3002 3457 3201"),
    ("account 123 was closed in 2019", None),
])
def test_account_number_ends_before_plain_words(text, number):
    assert [text[s:e] for k, s, e in find_personal_data(text) if k == "account"] == [number] * (number is not None)


def test_columns(spark, odd_docs):
    assert odd_docs.select(personal_data_spans("text")).count() == len(ODD_TEXTS)
    docs = spark.createDataFrame([(1, "mail a@b.example now"), (2, None), (3, "")], "doc_id int, text string")
    assert [tuple(r) for r in redact_documents(docs).orderBy("doc_id").collect()] == [
        (1, "mail <email> now"), (2, None), (3, "")]
    assert redact_documents(odd_docs).schema == odd_docs.schema
    assert redact_documents(odd_docs.limit(0)).count() == 0
