"""Personal data in texts: spans found from anchors.

One Aho-Corasick pass finds the characters and cues that every kind needs: at-signs, plus
signs, digits, URL schemes and the names of account numbers. At each anchor a small parser
finds where the value begins and ends, and checks it. Spans of one kind never overlap and
are found from left to right; a failed value is passed over, not searched again.

Kinds, in the order in which spans are listed:

- ``email``, ``ip``, ``card``, ``phone``: ASCII forms; address parts are at most 255, cards
  have 13 to 19 digits and a right Luhn digit, phones 9 to 15 digits after a plus sign;
- ``mailbox``: an email address whose local part begins with other letters, whole;
- ``login``: user name and password in a URL;
- ``account``: after a cue such as "account no" in any letter case, an IBAN with right check digits, or 8 to 17 digits.

Offsets count code points, ends are exclusive. Null and empty texts have no spans.
"""

from __future__ import annotations

import re
from functools import cache
from itertools import product

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.tables import read_documents

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "mailbox", "login", "account")

_DIGITS = "0123456789"
_SCHEMES = ("http://", "https://", "ftp://", "ssh://")
_CUES = ("iban", "account no", "account number", "acct")

_NOT_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")
_NOT_WIDE_LOCAL = re.compile(r"[^\w.%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_ADDRESS = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_CHAIN = re.compile(r"[0-9](?:[ -]?[0-9])*")
_RUN = re.compile(r"[0-9]+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"[^\s/@:]+:[^\s/@]+(?=@)")
_ACCOUNT = re.compile(r"[\s.:#=]{0,4}(?:([A-Za-z]{2}[0-9]{2}(?: ?[A-Za-z0-9]{4}){2,7}(?: ?[A-Za-z0-9]{1,3})?)\b|([0-9]{8,17})\b)")


@cache
def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for word, kind in [("@", "@"), ("+", "+"), *((d, "0") for d in _DIGITS), *((s, "/") for s in _SCHEMES)]:
        automaton.add_word(word, (kind, len(word)))
    for cue in _CUES:
        for form in product(*({c, c.upper()} for c in cue)):
            automaton.add_word("".join(form), ("#", len(cue)))
    automaton.make_automaton()
    return automaton


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    twice = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(twice)) % 10 == 0


def iban(value: str) -> bool:
    """Whether an account number's check digits are right."""
    value = value.replace(" ", "").upper()
    return int("".join(str(int(c, 36)) for c in value[4:] + value[:4])) % 97 == 1


def _local_start(text: str, at: int, least: int, other: re.Pattern) -> int:
    """Where the local part that ends at ``at`` begins: after the last ``other`` character."""
    step = 64
    while True:
        low = max(least, at - step)
        breaks = [m.end() for m in other.finditer(text, low, at)]
        if breaks or low == least:
            return breaks[-1] if breaks else low
        step *= 8


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """All spans of a text as (kind, start, end), by kind and then start."""
    found: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    done = dict.fromkeys((*KINDS, "run"), 0)

    def take(kind: str, start: int, end: int, good: bool = True) -> None:
        done[kind] = end
        if good:
            found[kind].append((start, end))

    for last, (anchor, length) in _anchors().iter(text):
        at = last + 1 - length
        if anchor == "0":
            if at >= done["card"]:
                chain = _CHAIN.match(text, at)
                digits = chain[0].replace(" ", "").replace("-", "")
                take("card", at, chain.end(), 13 <= len(digits) <= 19 and luhn(digits))
            if at >= done["run"] and at >= done["ip"]:
                if value := _ADDRESS.match(text, at):
                    take("ip", at, value.end(), all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in value[0].split(".")))
                else:
                    done["run"] = _RUN.match(text, at).end()
        elif anchor == "@":
            if domain := _DOMAIN.match(text, at + 1):
                start = _local_start(text, at, done["email"], _NOT_LOCAL)
                if start < at:
                    wide = _local_start(text, at, done["mailbox"], _NOT_WIDE_LOCAL)
                    take("email", start, domain.end())
                    take("mailbox", wide, domain.end(), wide < start)
        elif anchor == "+":
            if at >= done["phone"] and (value := _PHONE.match(text, at)):
                take("phone", at, value.end(), 9 <= sum(c in _DIGITS for c in value[0]) <= 15)
        elif anchor == "/":
            if value := _LOGIN.match(text, last + 1):
                take("login", value.start(), value.end())
        elif last + 1 >= done["account"] and (value := _ACCOUNT.match(text, last + 1)):
            group = value.lastindex
            take("account", value.start(group), value.end(group), group == 2 or iban(value[1]))
    return [(kind, start, end) for kind in KINDS for start, end in found[kind]]


SPANS = "array<struct<kind:string,start:int,end:int>>"


def personal_spans(text: Column) -> Column:
    """Spans of each whole text, by kind and then start."""
    def find(texts: pa.Array) -> pa.Array:
        rows = [[{"kind": k, "start": a, "end": b} for k, a, b in find_spans(t.as_py() or "")] for t in texts]
        return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))
    return F.arrow_udf(find, SPANS)(text)


def masked(text: Column) -> Column:
    """Each text with every span replaced by its kind in brackets; null stays null."""
    def mask(value: str) -> str:
        parts, at = [], 0
        for start, end, kind in sorted((a, -b, k) for k, a, b in find_spans(value)):
            if -end <= at:
                continue
            if start >= at:
                parts += [value[at:start], f"[{kind.upper()}]"]
            at = -end
        return "".join([*parts, value[at:]])

    def replace(texts: pa.Array) -> pa.Array:
        return pa.array([None if (v := t.as_py()) is None else mask(v) for t in texts], pa.string())
    return F.arrow_udf(replace, "string")(text)


def span_report(docs: DataFrame) -> DataFrame:
    """Per document: the number of spans of each base kind, a digest of these, and all spans as text."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    found = docs.select("doc_id", personal_spans(F.col("text")).alias("found"))
    base = F.filter("found", lambda s: s.kind.isin(*BASE_KINDS))
    kinds = F.transform("found", lambda s: s.kind)
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))


def span_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document."""
    return span_report(read_documents(spark, root))
