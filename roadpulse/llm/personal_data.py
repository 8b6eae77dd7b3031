"""Personal data in texts, found by expanding from anchors.

One Aho-Corasick pass finds the places where personal data can begin: digits,
plus signs, at-signs, address schemes and identifier cues.  A small parser for
each kind then fixes the boundaries around the anchor and validates the value.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.llm.tables import read_table

#: Kinds in the order in which spans with one start are listed.
KINDS = ["email", "ip", "card", "phone", "login", "account"]
BASE_KINDS = KINDS[:4]

#: Words that announce an account or identity number.
CUES = ["account", "acct", "iban", "konto", "cuenta", "compte", "passport", "ssn", "customer id", "user id"]
SCHEMES = ["http://", "https://", "ftp://", "ssh://"]

_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LOGIN = re.compile(r"[^\s/@:\"'<>]+:[^\s/@\"'<>]+@[A-Za-z0-9.-]+[A-Za-z0-9]")
#: Announced numbers: words parted by single spaces, each with a digit, the later ones without small letters.  The
#: bank code that comes second in many IBANs may lack digits.
_ACCOUNT = re.compile(
    r"(?:\s?(?i:number|no\.?|nr\.?))?\s?[:=#]?\s?"
    r"((?:[A-Za-z]{2}[0-9]{2}[\x20-][A-Za-z]{4}(?=(?:[\x20-][0-9][A-Za-z0-9]{3}){2})|[A-Za-z]{0,2}[0-9][A-Za-z0-9]*)"
    r"(?:-[A-Za-z0-9]+|\x20[A-Z]*[0-9][A-Z0-9]*(?![A-Za-z0-9]))*)")
_LAST_DIGIT = re.compile(r"[0-9]((?![A-Za-z0-9]))?")
_IBAN = re.compile(r"[A-Za-z]{2}[0-9]{2}(?:[A-Za-z0-9]{11,30}|(?:[\x20-][A-Za-z0-9]{4}){2,7}(?:[\x20-][A-Za-z0-9]{1,3})?)"
                   r"(?![A-Za-z0-9])")


def luhn(digits: str) -> bool:
    """Whether the check digit at the end of a card number fits."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _valid(kind: str, value: str) -> bool:
    if kind == "ip":
        return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in value.split("."))
    if kind == "card":
        return 12 <= len(d := _digits(value)) <= 19 and luhn(d)
    if kind == "phone":
        return 9 <= len(_digits(value)) <= 15
    return True


def _iban_end(text: str, start: int) -> int | None:
    """Where an IBAN that starts here ends: after the last group with which its check digits fit."""
    if not (m := _IBAN.match(text, start)):
        return None
    value = m[0]
    while len(plain := re.sub("[\x20-]", "", value)) >= 15:
        if int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1:
            return start + len(value)
        value = re.sub("[\x20-]?[A-Za-z0-9]+$", "", value)
    return None


def _account_end(text: str, start: int, end: int) -> int | None:
    """Where an account number in this run of words ends: at a word's last digit, the last with 6 to 30 digits so far."""
    found = _iban_end(text, start)
    if found is None:
        for n, digit in enumerate(islice(_LAST_DIGIT.finditer(text, start, end), 30), 1):
            if n >= 6 and digit[1] is not None:
                found = digit.end()
    return found


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, texts in (("digit", "0123456789"), ("phone", "+"), ("email", "@"), ("login", SCHEMES), ("account", CUES)):
        for t in texts:
            automaton.add_word(t, kind)
    automaton.make_automaton()
    return automaton


def find_personal_data(text: str | None) -> list[tuple[str, int, int]]:
    """The spans (kind, start, end) of one text, in code points, end exclusive."""
    if not text:
        return []
    spans: list[tuple[str, int, int]] = []
    done = dict.fromkeys(KINDS, 0)

    def take(kind: str, match: re.Match | None, start: int | None = None) -> None:
        if match:
            done[kind] = match.end()
            begin = match.start() if start is None else start
            if _valid(kind, text[begin:match.end()]):
                spans.append((kind, begin, match.end()))

    # A letter whose lower case has another length would shift the places.
    lowered = text.lower()
    if len(lowered) != len(text):
        lowered = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    run_end = 0
    for last, kind in _anchors().iter(lowered):
        if kind == "digit":
            if last < run_end:
                continue
            run_end = last + 1
            while run_end < len(text) and text[run_end] in "0123456789":
                run_end += 1
            for number, pattern in (("ip", _IP), ("card", _CARD)):
                if last >= done[number]:
                    take(number, pattern.match(text, last))
        elif kind == "phone":
            if last >= done[kind]:
                take(kind, _PHONE.match(text, last))
        elif kind == "email":
            start = last
            while start > done[kind] and text[start - 1] in _LOCAL_CHARS:
                start -= 1
            if start < last:
                take(kind, _DOMAIN.match(text, last), start)
        elif kind == "login":
            if last + 1 >= done[kind]:
                take(kind, _LOGIN.match(text, last + 1))
        elif last + 1 >= done[kind] and (m := _ACCOUNT.match(text, last + 1)) and (end := _account_end(text, *m.span(1))):
            done[kind] = end
            spans.append((kind, m.start(1), end))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                                  T.StructField("end", T.IntegerType())]))


@F.pandas_udf(SPANS)
def personal_data_spans(texts):
    """``find_personal_data`` over a column of texts."""
    return texts.map(lambda t: [{"kind": k, "start": s, "end": e} for k, s, e in find_personal_data(t)])


def redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    """Replace each span by its kind in angle brackets; overlapping spans become one."""
    parts, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            parts += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The same rows and columns, with personal data in the texts replaced by its kind.

    Everything else in the texts stays as it is, and so do NULL texts.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text_col)
            texts = [t and redact(t, find_personal_data(t)) for t in batch.column(at).to_pylist()]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(run, docs.schema)


def _listed(spans: str) -> str:
    return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and places of personal data in every document.

    ``base_sha256`` covers email, ip, card and phone spans; ``spans`` lists
    all, with logins in addresses and announced account numbers.
    """
    docs = read_table(spark, tables, "documents").select("doc_id", personal_data_spans("text").alias("found"))
    base = f"filter(found, s -> s.kind in ({', '.join(map(repr, BASE_KINDS))}))"
    return docs.selectExpr(
        "doc_id", *[f"cast(size(filter(found, s -> s.kind = '{k}')) as long) as n_{k}" for k in BASE_KINDS],
        f"sha2({_listed(base)}, 256) as base_sha256", f"{_listed('found')} as spans")
