import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from courtline.llm import personal_data as pii

#: Invented values in the form of personal data.
PARTS = [*"0123456789@.-+ ()aé_", "4111 1111 1111 1111", "10.0.0.7", "ann@mail.example.com", "+1 (555) 010-7788", "256."]


def by_pattern(text):
    def found(kind, pattern, good=lambda value: True):
        return [(kind, *m.span()) for m in re.finditer(pattern, text) if good(m[0])]
    def digits(value):
        return re.sub("[^0-9]", "", value)

    return [
        *found("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
        *found("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
        *found("card", r"[0-9]([\x20-]?[0-9])+", lambda v: 13 <= len(digits(v)) <= 19 and pii.luhn(digits(v))),
        *found("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(digits(v)) <= 15)]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(PARTS), max_size=14).map("".join))
def test_base_kinds_equal_a_search_by_pattern(text):
    assert [s for s in pii.find_spans(text) if s[0] in pii.BASE_KINDS] == by_pattern(text)


def test_masking_and_report(make_docs):
    texts = [None, "", "write to jörg.b@mail.example.com or 10.0.0.7", "IBAN DE89 3704 0044 0532 0130 00.",
             "https://me:secret@host.example/", "1" * 3000]
    docs = make_docs(texts)
    assert [r[0] for r in docs.select(pii.masked(F.col("text"))).collect()] == [
        None, "", "write to [MAILBOX] or [IP]", "IBAN [ACCOUNT].", "https://[LOGIN]/", "1" * 3000]
    rows = {r["doc_id"]: r for r in pii.span_report(docs).collect()}
    assert (rows[2]["n_email"], rows[2]["n_ip"], rows[2]["n_card"], rows[2]["n_phone"]) == (1, 1, 0, 0)
    assert rows[2]["spans"] == "email:11:32,ip:36:44,mailbox:9:32" and rows[0]["spans"] == ""


def test_account_cues_in_any_letter_case(make_docs):
    """The numbers are made up for the test."""
    cues = ["Account No", "Account Number", "account No", "ACCOUNT number", "account no", "Acct", "Iban"]
    docs = make_docs([f"{cue}: 12345678" for cue in cues])
    assert [r[0] for r in docs.orderBy("doc_id").select(pii.masked(F.col("text"))).collect()] == [f"{cue}: [ACCOUNT]" for cue in cues]
    assert [r["spans"] for r in pii.span_report(docs).orderBy("doc_id").collect()] == [
        f"account:{len(cue) + 2}:{len(cue) + 10}" for cue in cues]
